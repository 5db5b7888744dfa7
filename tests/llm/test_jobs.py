"""The jobs over stored tables against plain Python and the tokenizers library."""

from __future__ import annotations

import hashlib
import random
import re
import time
from collections import defaultdict
from zlib import crc32

import duckdb
import numpy as np
import pytest
from tokenizers import Tokenizer

from tripscope.llm import jobs, personal_data
from tripscope.llm.encoding import tokenizer_path


@pytest.fixture(scope="module")
def texts(sf0001):
    rows = duckdb.sql(f"SELECT doc_id, coalesce(text, '') FROM '{sf0001}/documents.parquet' ORDER BY doc_id").fetchall()
    return dict(rows)


def _ids(name, texts, end):
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    tokenizer.encode_special_tokens = True
    return {i: np.array([*tokenizer.encode(t, add_special_tokens=False).ids, end], "<u4") for i, t in texts.items()}


def test_packed_pieces(spark, sf0001, texts):
    ids = _ids("byte_bpe_50k.json", texts, 2)
    sequences = defaultdict(list)
    for r in jobs.pack_documents(spark, sf0001).collect():
        own = ids[r["doc_id"]][r["start"] : r["start"] + r["length"]]
        assert (r["length"], r["ids_crc32"]) == (len(own), crc32(own.tobytes()))
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    assert sum(n for own in sequences.values() for _, n in own) == sum(map(len, ids.values()))
    for own in sequences.values():
        ends = np.cumsum([n for _, n in sorted(own)])
        assert [at for at, _ in sorted(own)] == [0, *ends[:-1]] and ends[-1] <= 1024


def test_token_files(spark, sf0001, texts):
    start, want = 0, set()
    for i, ids in _ids("word_bpe_49k.json", texts, 1).items():
        want.add((i, start, len(ids), crc32(ids.tobytes())))
        start += len(ids)
    found = jobs.token_file_roundtrip(spark, sf0001)
    assert set(map(tuple, found.select("doc_id", "start", "n_tokens", "ids_crc32").collect())) == want


def test_shards(spark, sf0001, texts):
    loads, slots, homes = defaultdict(int), defaultdict(list), defaultdict(set)
    rows = jobs.shard_documents(spark, sf0001, 10).collect()
    for r in rows:
        text = texts[r["doc_id"]].encode()
        assert (r["size"], r["text_crc32"], r["law"], r["grown_shard"]) == (len(text) + 16, crc32(text), "bytes", None)
        loads[r["shard"]] += r["size"]
        slots[r["shard"]].append(r["slot"])
        homes[text].add(r["shard"])
    assert len(rows) == len(texts) and all(len(own) == 1 for own in homes.values())
    assert all(sorted(own) == list(range(len(own))) for own in slots.values())
    largest = max(r["size"] for r in rows)
    assert max(loads.values()) - min(loads.values()) <= largest


PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _is_sound(kind, text):
    digits = [int(c) for c in text if c in "0123456789"]
    if kind == "ip":
        return all(len(p.lstrip("0")) < 4 and int(p[-3:]) <= 255 for p in text.split("."))
    if kind == "card":
        total = sum(d if k % 2 == 0 else sum(divmod(2 * d, 10)) for k, d in enumerate(reversed(digits)))
        return 16 <= len(digits) <= 19 and total % 10 == 0
    return kind == "email" or 8 <= len(digits) <= 15


def _spans(text):
    return [(kind, *m.span()) for kind, p in PATTERNS.items() for m in re.finditer(p, text) if _is_sound(kind, m[0])]


def test_personal_data_digests(spark, sf0001, texts):
    for r in jobs.find_personal_data(spark, sf0001).collect():
        spans = _spans(texts[r["doc_id"]])
        joined = ",".join(":".join(map(str, span)) for span in spans)
        assert r["base_sha256"] == hashlib.sha256(joined.encode()).hexdigest()
        assert [r[f"n_{kind}"] for kind in PATTERNS] == [sum(s[0] == kind for s in spans) for kind in PATTERNS]
        assert set(joined.split(",")) - {""} <= set(r["spans"].split(","))


def test_patterns_on_random_strings():
    draw = random.Random(6)
    for _ in range(30_000):
        text = "".join(draw.choices("0012459.-@ +()a_é", k=draw.randrange(40)))
        assert personal_data.base_spans(text) == _spans(text)


def test_long_and_crowded_texts_take_linear_time():
    # Made-up addresses: one with very many zeros, and a megabyte of them.
    assert personal_data.base_spans("1.2.3." + "0" * 5000) == [("ip", 0, 5006)]
    crowded = "10.20.30.40 " * 80_000
    begin = time.process_time()
    base = personal_data.base_spans(crowded)
    tokens, labels, _, _ = personal_data.describe(crowded, base)
    assert len(base) == len(tokens) == sum(map(bool, labels)) == 80_000
    assert personal_data._added_spans(crowded, tokens, np.ones(80_000, int), base) == []
    assert time.process_time() - begin < 60


def test_toxicity_columns(spark, sf0001, texts):
    rows = jobs.score_documents(spark, sf0001).collect()
    assert sorted(r["doc_id"] for r in rows) == sorted(texts)
    for r in rows:
        assert r["held_out"] == (crc32(str(r["doc_id"]).encode()) % 4 == 2)
        assert 0 <= r["score"] <= 1 and r["predicted"] == int(r["score"] >= 0.3)
