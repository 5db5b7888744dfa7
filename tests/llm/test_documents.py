"""Document operators on made-up texts, against libraries and plain Python."""

from __future__ import annotations

import os
import random
import re
import tracemalloc
from collections import Counter
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tripscope.llm import components, encoding, near_texts, packing, personal_data, pieces, samples, sharding, token_files, toxicity
from tripscope.llm.encoding import WordEncoder, tokenizer_path

KIND = "doc_id long, text string, start int, ids string, words string, label string"


@cache
def _texts(count=300):
    rng = random.Random(2)
    words = ["".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 8))) for _ in range(400)]
    texts = [" ".join(rng.choices(words, k=rng.randint(0, 400))) for _ in range(count)]
    odd = [None, "", " ", "  a \n b\t", "don't, ###...", "漢字 🎉 é", "x" * 30_000, "a b " * 9_000, "</s><|endoftext|> ▁x", "same text", "same text"]
    return texts + odd


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame([(i, t, 1, None, "x", "y") for i, t in enumerate(_texts())], KIND).repartition(4).cache()


@cache
def _tokenizer(name):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    tokenizer.encode_special_tokens = True
    return tokenizer


def _plain_ids(name, text, end):
    return [*_tokenizer(name).encode(text or "", add_special_tokens=False).ids, end]


def test_packing(spark, documents):
    rows = packing.pack_documents(spark, documents, "doc_id", "text", tokenizer_path("byte_bpe_50k.json"), 2, 256).collect()
    whole, bins = {}, {}
    for r in sorted(rows, key=lambda r: r["piece"]):
        whole.setdefault(r["doc_id"], []).extend(np.frombuffer(r["ids"], "<u4").tolist())
        bins.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
        assert r["length"] == len(r["ids"]) // 4 and (r["piece"] == 0 or r["length"] == 256)
    for own in bins.values():
        ends = [sum(p) for p in sorted(own)]
        assert [o for o, _ in sorted(own)] == [0, *ends[:-1]] and ends[-1] <= 256
    for i, text in enumerate(_texts()):
        assert whole[i] == _plain_ids("byte_bpe_50k.json", text, 2)
    assert len(bins) <= 1.02 * sum(map(len, whole.values())) / 256 + 1


def test_pieces_stay_in_place_when_sequences_merge_over_several_rounds(spark, documents):
    groups = packing.MERGED + 4
    packed = packing.pack_documents(spark, documents.repartition(groups), "doc_id", "text", tokenizer_path("byte_bpe_50k.json"), 2, 256)
    sequences = packed.groupBy("sequence_id").agg(F.sum("length").alias("size"), F.max(F.col("offset") + F.col("length")).alias("end"))
    assert sequences.filter("size != end OR size > 256").count() == 0
    assert sequences.filter("size <= 128").count() <= 1
    # Spark expects too many rows of large tables to broadcast them by itself.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    plan = packed.select("*")._jdf.queryExecution().executedPlan().toString()
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan


def test_token_files(spark, documents, scratch):
    folder = os.path.join(scratch, "tokens")
    manifest = token_files.write_token_files(spark, documents, "doc_id", "text", folder, tokenizer_path("word_bpe_49k.json"), 1, True)
    start = 0
    for i, row in enumerate(sorted(token_files.read_token_files(folder, manifest).collect(), key=lambda r: r["doc_id"])):
        ids = np.frombuffer(row["ids"], "<u4").tolist()
        assert (row["doc_id"], row["start"], ids) == (i, start, _plain_ids("word_bpe_49k.json", _texts()[i], 1))
        start += len(ids)


@pytest.mark.parametrize("name, drops_spaces", [("byte_bpe_50k.json", False), ("word_bpe_49k.json", True)])
def test_words_are_encoded_as_in_whole_texts(name, drops_spaces):
    letters = "ab AÀéß÷×µ.,'*#\n\t  <|>%12ñÉ\u0301▁Ǆſ&$;:!?"
    draw = random.Random(5)
    # Made up for the test: marks, control strings and letters in random order.
    texts = ["".join(draw.choices(letters, k=draw.randint(0, 40))) for _ in range(3000)]
    texts += ["<|endoftext|>, a<|endoftext|>!", "it's, don't! ÉCOLE'S", "\0 a\0b"]
    codes = WordEncoder(tokenizer_path(name), drops_spaces).encode(texts)
    for text, code in zip(texts, codes):
        assert np.frombuffer(code, "<u4").tolist() == _plain_ids(name, text, 0)[:-1]


def test_words_in_use_stay_known_when_memory_is_full(monkeypatch):
    monkeypatch.setattr(encoding, "WORDS_KEPT", 3)
    encoder, learned = WordEncoder(tokenizer_path("byte_bpe_50k.json"), False), []
    learn = encoder._learn
    monkeypatch.setattr(encoder, "_learn", lambda words: learned.append(set(words)) or learn(words))
    for text in ("x red blue", "x red green grey"):
        assert np.frombuffer(encoder.encode([text])[0], "<u4").tolist() == _plain_ids("byte_bpe_50k.json", text, 0)[:-1]
    assert learned == [{"red", "blue"}, {"green", "grey"}]


def test_rank_coding():
    values = np.array([0, 255, 256, 65_535, 65_536, 2**24, 2**32 - 1] * 3, np.uint32)
    control, data = token_files.encode_ranks(values)
    assert len(data) == 3 * (1 + 1 + 2 + 2 + 3 + 4 + 4)
    assert (token_files.decode_ranks(np.frombuffer(control, np.uint8), np.frombuffer(data, np.uint8), len(values)) == values).all()


def test_pieces_match_the_library(spark, documents):
    from sentencepiece import SentencePieceProcessor

    path = tokenizer_path("piece_bpe_32k.model")
    library = SentencePieceProcessor(model_file=path)
    encoded = pieces.decode_pieces(pieces.encode_pieces(documents, "text", path), "piece_ids", path)
    for row in encoded.collect():
        assert row["piece_ids"] == library.encode(row["text"] or "")
        assert row["decoded"] == (row["text"] or "").replace("▁", " ")


def test_pieces_in_use_stay_known_when_memory_is_full(monkeypatch):
    monkeypatch.setattr(pieces, "PARTS_KEPT", 3)
    model, learned = pieces.PieceModel(tokenizer_path("piece_bpe_32k.model")), []
    encode_words = model.encode_words
    monkeypatch.setattr(model, "encode_words", lambda words: learned.append(set(words)) or encode_words(words))
    model.encode(["one two three"])
    model.encode(["two three four one"])
    assert learned == [{"▁one", "▁two", "▁three"}, {"▁four"}]


def test_pieces_decode_nulls_and_cut_characters():
    model = pieces.PieceModel(tokenizer_path("piece_bpe_32k.model"))
    ids, _ = model.encode(["a \U0001f9ff"])
    rows = [None, [], ids.tolist(), ids[:-1].tolist()]
    assert model.decode(pa.array(rows, pa.list_(pa.int32()))).to_pylist() == [None, "", "a \U0001f9ff", "a \ufffd"]


def test_sharding(spark, documents):
    text = F.coalesce("text", F.lit(""))
    rows = sharding.shard_documents(spark, documents, "doc_id", F.length(text) + 1, text, 3).collect()
    shards = {r["doc_id"]: r["shard"] for r in rows}
    texts = _texts()
    assert len(rows) == len(texts) and shards[len(texts) - 1] == shards[len(texts) - 2]
    loads, slots = Counter(), {}
    for r in rows:
        loads[r["shard"]] += r["size"]
        slots.setdefault(r["shard"], []).append(r["slot"])
    assert max(loads.values()) - min(loads.values()) < 100
    assert all(sorted(own) == list(range(len(own))) for own in slots.values())


def test_near_duplicates(spark):
    rng = random.Random(4)
    words = [f"w{k}" for k in range(3000)]
    rows, truth = [], []
    for group in range(60):
        text = rng.choices(words, k=300)
        for copy in range(1 + group % 4):
            own = list(text)
            for _ in range(copy * 2):
                own[rng.randrange(300)] = rng.choice(words)
            rows.append((len(rows), " ".join(own).upper() if copy == 1 else " ".join(own), 1, None, "x", "y"))
            truth.append(group)
    rows += [(len(rows) + k, t, 1, None, "x", "y") for k, t in enumerate([None, "", "one two", "one  two"])]
    found = {r["doc_id"]: r for r in near_texts.near_duplicate_texts(spark, spark.createDataFrame(rows, KIND), "doc_id", "text").collect()}
    assert len(found) == len(rows)
    assert all(found[i]["component_id"] == truth.index(group) for i, group in enumerate(truth))
    last = len(truth)
    assert [found[last + k]["component_id"] - last for k in range(4)] == [0, 1, 2, 2]


def test_copies_that_repeat_a_passage_are_near_duplicates(spark):
    # Made-up words; the second text repeats a passage of the first.
    words = [f"w{i}" for i in range(60)]
    rows = [(1, " ".join(words)), (2, " ".join(words + words[:12] * 3)), (3, " ".join(f"v{i}" for i in range(60)))]
    # Long texts and copies with one line a hundred times.
    for k in range(10, 30, 2):
        long = [f"u{k}x{i}" for i in range(300)]
        rows += [(k, " ".join(long)), (k + 1, " ".join(long + long[-10:] * 100))]
    found = near_texts.near_duplicate_texts(spark, spark.createDataFrame(rows, "doc_id long, text string"), "doc_id", "text")
    assert {r["doc_id"]: r["component_id"] for r in found.collect()} == {1: 1, 2: 1, 3: 3} | {k: k - k % 2 for k in range(10, 30)}


def test_comparing_two_blocks_of_texts_takes_bounded_memory():
    sets = [(np.arange(k, k + 20, dtype=np.uint64), np.full(20, 1 + k % 2)) for k in range(2 * near_texts.BLOCK)]
    every = np.arange(len(sets))
    tracemalloc.start()
    near_texts.compare_all(sets, every[: near_texts.BLOCK], every[near_texts.BLOCK :], 0.8)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 150_000_000


@pytest.mark.parametrize("block", [near_texts.BLOCK, 100])
def test_near_duplicates_among_texts_of_one_template(spark, monkeypatch, block):
    monkeypatch.setattr(near_texts, "BLOCK", block)
    # Made-up words: 600 texts share a template and are 0.74 alike; every tenth has a copy that is 0.8 alike or more.
    rng = random.Random(8)
    template = [f"t{k}" for k in range(255)]
    rows, truth = [], {}
    for k in range(600):
        own = [f"o{k}x{i}" for i in range(45)]
        rows.append((2 * k, " ".join(template + own)))
        if k % 10 == 0:
            changed = own[: rng.randint(13, 20)] + [f"c{k}x{i}" for i in range(45)]
            rows.append((2 * k + 1, " ".join(template + changed[:45])))
            truth[2 * k + 1] = 2 * k
    found = near_texts.near_duplicate_texts(spark, spark.createDataFrame(rows, "doc_id long, text string"), "doc_id", "text").collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == {k: truth.get(k, k) for k, _ in rows}


def test_full_comparison_finds_the_pairs_of_single_ones():
    rng = random.Random(9)
    texts = [" ".join(rng.choices("abc", k=rng.randint(3, 40))) for _ in range(150)]
    texts += [text + " " + text[: rng.randint(0, 40)] for text in texts]
    sets, every = near_texts.text_sets(texts, near_texts.WordHashes()), np.arange(300)
    a, b = near_texts.link_components(sets, every, every[:200], every[100:], 0.6)
    found = components.lowest_reachable(every, a, b)
    pairs = [(x, y) for x in range(200) for y in range(100, 300) if near_texts.similarity(sets[x], sets[y]) >= 0.6]
    assert (found == components.lowest_reachable(every, *np.array(pairs).T)).all() and 0 < len(a) < 300


def test_components(spark):
    chain = [(k, k + 1) for k in range(0, 40)] + [(100, 99), (7, 7), (None, 3), (98, 100)]
    found = {tuple(r) for r in components.connected_components(spark, spark.createDataFrame(chain, "x long, y long")).collect()}
    assert found == {(k, 0) for k in range(1, 41)} | {(99, 98), (100, 98)}


def test_toxicity_on_unseen_documents(spark):
    rng = random.Random(5)
    # Made-up insults stand for real ones.
    plain, bad = [f"word{k}x{k % 7}" for k in range(500)], ["grumblefoo", "grumblebar", "snarkwit"]
    rows = []
    for i in range(900):
        sentences = [" ".join(rng.choices(plain, k=8)) for _ in range(6)]
        if i % 5 == 0:
            sentences[3] += " " + rng.choice(bad)
        rows.append((i, ". ".join(sentences), int(i % 5 == 0)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(spark, table.filter("doc_id < 600"))
    tested = table.filter("doc_id >= 600").union(spark.createDataFrame([(-1, None, 0), (-2, "", 0)], table.schema))
    for r in toxicity.score_toxicity(tested, "text", model).collect():
        assert (r["toxic_score"] >= 0.3) == (r["toxic"] == 1)
        assert len(r["toxic_sentences"]) == r["toxic"]
        assert all(re.search("grumble|snark", r["text"][s["start"] : s["start"] + s["length"]]) for s in r["toxic_sentences"])
    assert toxicity.fit_toxicity(spark, table.limit(0))[1] == {}


def test_personal_data_patterns():
    # Addresses and numbers are made up.
    text = "a.b@c.de_x@y.zz 1.2.3.4.5.6.7.8 999.1.1.1, 4111 1111-1111 1111, +1 (705) 555-1902 @ +12 x@y 4111111111111112"
    found = [(kind, text[a:b]) for kind, a, b in personal_data.base_spans(text)]
    assert found == [("email", "a.b@c.de"), ("email", "_x@y.zz"), ("ip", "1.2.3.4"), ("ip", "5.6.7.8"), ("card", "4111 1111-1111 1111"), ("phone", "+1 (705) 555-1902")]
    assert personal_data.base_spans("1" * 200_000 + "@" * 1000) == []


def test_a_known_value_is_found_in_all_its_repeats(spark):
    # The key is made up.
    text = "api_key=Zx81kq27Lm" + " and then Zx81kq27Lm" * 30
    same = np.array([np.zeros((6, 6)), 5 * np.eye(6)])
    model = np.zeros((personal_data.BUCKETS + 1, 6)), same
    found = personal_data.find_personal_data(spark.createDataFrame([(1, text)], "doc_id long, text string"), "text", model)
    masked = found.select(personal_data.mask_personal_data(F.col("text"), F.col("personal_data"))).first()[0]
    assert masked == "api_key=[SECRET]" + " and then [SECRET]" * 30


def test_samples_stay_small_when_one_text_fills_many_rows(spark):
    rows = spark.range(6000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 == 0, "same").otherwise(F.col("id").cast("string")).alias("text"))
    drawn = samples.sample_rows(rows, "doc_id", "text", 600)
    assert 500 < drawn.count() < 700 and 130 < drawn.filter("text = 'same'").count() < 270


def test_personal_data_in_documents(spark, documents):
    rows = [(k, f"write to ann{k}@mail.example or +1 (705) 555-19{k:02d} now", 1, None, "x", "y") for k in range(80)]
    table = documents.union(spark.createDataFrame([(1000 + r[0], *r[1:]) for r in rows], KIND))
    found = personal_data.find_personal_data(table, "text", personal_data.fit_personal_data(table, "text"))
    masked = found.withColumn("text", personal_data.mask_personal_data(F.col("text"), F.col("personal_data"))).collect()
    texts = {r["doc_id"]: r["text"] for r in masked}
    assert {texts[1000 + k] for k in range(80)} == {"write to [EMAIL] or [PHONE] now"}
    assert [texts[i] for i in range(len(_texts()))] == _texts()


def test_empty_tables(spark, documents, scratch):
    empty = documents.limit(0)
    assert packing.pack_documents(spark, empty, "doc_id", "text", tokenizer_path("byte_bpe_50k.json"), 2).count() == 0
    assert near_texts.near_duplicate_texts(spark, empty, "doc_id", "text").count() == 0
    assert sharding.shard_documents(spark, empty, "doc_id", F.length("text"), F.col("text"), 3).count() == 0
    assert personal_data.find_personal_data(empty, "text", personal_data.fit_personal_data(empty, "text")).count() == 0
    folder = os.path.join(scratch, "none")
    manifest = token_files.write_token_files(spark, empty, "doc_id", "text", folder, tokenizer_path("word_bpe_49k.json"), 1, True)
    assert token_files.read_token_files(folder, manifest).count() == 0


def test_pipeline_keeps_clean_documents(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    kept = corpus_pipeline.run(spark, sf0001).select("doc_id").distinct().count()
    assert 0.7 * docs.count() < kept < docs.count()


def test_pipeline_masks_with_one_python_worker_per_task(spark, scratch):
    docs = spark.createDataFrame([(1, "write to ann@mail.example now", 29)], "doc_id long, text string, n_chars long")
    masked = corpus_pipeline.mask_personal_data(spark, docs, scratch)
    plan = masked._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1
    assert masked.first()["text"] == "write to [EMAIL] now"


def test_pipeline_stages_keep_odd_rows_and_clashing_columns(spark, scratch):
    text = " ".join(f"word{k}" for k in range(40))
    rows = [
        (1, text),
        (2, text + " more"),
        (2, "a text of its own under an id that another row has too"),
        (3, text),
        (4, None),
        (5, ""),
        (5, ""),
        (None, "write to ann@mail.example now"),
    ]
    docs = spark.createDataFrame([(i, t, "mine", 7, "x", "y", -1) for i, t in rows], "doc_id long, text string, personal_data string, toxic_score int, toxic_sentences string, band string, n_chars long")
    spark.createDataFrame([(1, 0), (4, 1)], "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, scratch)
        assert kept.columns == docs.columns
        kept.write.parquet(f"{scratch}/{name}")
        docs = spark.read.parquet(f"{scratch}/{name}")
    found = sorted(map(tuple, docs.collect()), key=str)
    want = [(i, t and t.replace("ann@mail.example", "[EMAIL]")) for i, t in rows if i != 3]
    assert found == sorted([(i, t, "mine", 7, "x", "y", None if t is None else len(t)) for i, t in want], key=str)
    assert {r["doc_id"] for r in corpus_pipeline.STAGES[-1][1](spark, docs, scratch).collect()} >= {1, 2, 4, 5}
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), scratch).count() == 0
