"""Personal data in texts: exact patterns, extended by a skip-chain conditional random field.

Patterns find e-mail and network addresses, card and phone numbers.  A
random field over the tokens that hold digits or an at sign then labels what
the patterns miss: neighbouring tokens form a chain, and repeated or similar
tokens anywhere in a document are linked, so that a value recognised once is
recognised everywhere.  Loopy message passing runs over all documents of a
batch at once, as one graph without links between documents.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripscope.llm.memory import frees_memory
from tripscope.llm.samples import sample_rows

KINDS = ("email", "ip", "card", "phone", "secret")
BASE = KINDS[:4]
LABELS = ("", *KINDS)

EMAIL_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
EMAIL_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# A match can only begin where a run of digits does, which keeps long runs cheap.
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

MARKED = re.compile(r"[0-9@]")
SPACE = re.compile(r"\s")
CREDENTIAL = re.compile(r"(?i)(?:(?:password|passwd|secret|token|api[_-]?key)\s{0,3}[=:]\s{0,3}[\"']?[^\s\"']{8,}|\bA[KS]IA[A-Z0-9]{16}\b)")
VALUE_SIGN = re.compile("[=:]")
EDGES = ".,;:!?\"'()[]{}<>"

BUCKETS = 4096
SLOTS = 10
ROUNDS = 8
#: Score of a pattern's label, more than any number of linked tokens can outweigh.
CERTAIN = 1e6

Span = tuple[str, int, int]


def luhn(digits: str) -> bool:
    """Whether a number's check digit is right."""
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def is_byte(digits: str) -> bool:
    """Whether a number is at most 255, however many zeros it begins with."""
    digits = digits.lstrip("0")
    return len(digits) <= 3 and int(digits or "0") <= 255


def find_emails(text: str) -> Iterator[tuple[int, int]]:
    """E-mail addresses, leftmost first and never overlapping."""
    done, at = 0, text.find("@")
    while at >= 0:
        begin = at
        while begin > done and text[begin - 1] in EMAIL_LOCAL:
            begin -= 1
        match = EMAIL_DOMAIN.match(text, at) if begin < at else None
        done = match.end() if match else at + 1
        if match:
            yield begin, done
        at = text.find("@", done)


def base_spans(text: str) -> list[Span]:
    """Spans (kind, start, end) of the exact patterns, by kind and start."""
    out = [("email", *span) for span in find_emails(text)]
    out += [("ip", *m.span()) for m in IP.finditer(text) if all(is_byte(p) for p in m[0].split("."))]
    for match in CARD.finditer(text):
        if match.end() - match.start() >= 16:
            digits = match[0].replace(" ", "").replace("-", "")
            if 16 <= len(digits) <= 19 and luhn(digits):
                out.append(("card", *match.span()))
    for match in PHONE.finditer(text):
        if 8 <= sum(map(str.isdigit, match[0])) <= 15:
            out.append(("phone", *match.span()))
    return out


def marked_tokens(text: str) -> list[tuple[int, int]]:
    """Tokens between white space that hold a digit or an at sign."""
    out, done = [], 0
    match = MARKED.search(text)
    while match:
        begin = match.start()
        while begin > done and not text[begin - 1].isspace():
            begin -= 1
        after = SPACE.search(text, match.end())
        done = after.start() if after else len(text)
        out.append((begin, done))
        match = MARKED.search(text, done)
    return out


def _bucket(kind: int, value: str) -> int:
    return crc32(f"{kind}:{value}".encode("utf-8", "surrogatepass")) % BUCKETS


def token_features(text: str, begin: int, end: int) -> list[int]:
    """Hashed features of a token: its shape, lengths, signs and the words beside it."""
    token = text[begin : min(end, begin + 200)]
    plain = token.strip(EDGES)
    shape = re.sub(r"[0-9]+", "9", re.sub(r"[A-Z]+", "A", re.sub(r"[^\W\dA-Z_]+", "a", plain)))
    digits = sum(map(str.isdigit, plain))
    before = text[max(0, begin - 30) : begin].split()
    after = text[end : end + 30].split()
    values = (
        shape[:40],
        re.sub(r"(.+?)\1+", r"\1", shape[:40]),
        str(min(len(plain), 50)),
        str(digits),
        "".join(sorted(set(re.sub(r"[\w\s]", "", token)))),
        str(digits and len(plain) >= 16 and re.fullmatch(r"[0-9a-f]+", plain) is not None),
        token[:1] + plain[:1] if not plain[:1].isalpha() or plain[:4].isupper() else "a",
        before[-1].lower() if before else "",
        " ".join(before[-2:]).lower(),
        after[0][:1] if after else "",
    )
    return [_bucket(k, value) for k, value in enumerate(values)]


def token_values(token: str) -> set[str]:
    """Letters and digits of a token, and of the value behind its first and its last ``=`` or ``:``."""
    bare = token.lower().strip(EDGES + "=")
    parts = VALUE_SIGN.split(bare)
    values = ("".join(filter(str.isalnum, part)) for part in (bare, bare[len(parts[0]) :], parts[-1]))
    return {value for value in values if len(value) >= 5}


def describe(text: str, base: list[Span]) -> tuple[list[tuple[int, int]], list[int], list[list[int]], list[tuple[int, int, int]]]:
    """Tokens, their pattern labels, features and links (kind 0: neighbours, 1: alike).

    All tokens with a common value are linked to one of them, the first that
    a pattern labels if there is any, so what is known of one reaches all.
    """
    tokens = marked_tokens(text)
    spans = base + [("secret", *m.span()) for m in CREDENTIAL.finditer(text)] if tokens else []
    labels = [0] * len(tokens)
    ends = [end for _, end in tokens]
    for kind, start, end in reversed(spans):
        for k in range(bisect_right(ends, start), len(tokens)):
            if tokens[k][0] >= end:
                break
            labels[k] = LABELS.index(kind)
    links, places = [], {}
    for k, (begin, end) in enumerate(tokens):
        if k and begin - tokens[k - 1][1] == 1:
            links.append((k - 1, k, 0))
        for value in token_values(text[begin:end]):
            places.setdefault(value, []).append(k)
    alike = set()
    for own in places.values():
        hub = next((k for k in own if labels[k]), own[0])
        alike.update((hub, k, 1) for k in own if k != hub)
    links += sorted(alike)
    return tokens, labels, [token_features(text, *token) for token in tokens], links


def spread_labels(labels: list[int], links: list[tuple[int, int, int]]) -> list[int]:
    """Labels in which unlabelled repeats of a labelled value have its label too."""
    out = list(labels)
    for hub, k, kind in links:
        if kind == 1 and not out[k]:
            out[k] = labels[hub]
    return out


def infer(scores: np.ndarray, links: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """Label chances of every token by loopy message passing.

    ``scores`` holds each token's own label scores, ``links`` (from, to,
    kind) and ``pairs`` the label-pair scores of each kind of link.
    """
    if len(links):
        source, target = np.r_[links[:, 0], links[:, 1]], np.r_[links[:, 1], links[:, 0]]
        pair = np.concatenate([pairs[links[:, 2]], pairs[links[:, 2]].transpose(0, 2, 1)])
        back = np.r_[np.arange(len(links), 2 * len(links)), np.arange(len(links))]
        messages = np.zeros((len(source), len(LABELS)))
        for _ in range(ROUNDS):
            belief = scores.copy()
            np.add.at(belief, target, messages)
            out = (belief[source] - messages[back])[:, :, None] + pair
            top = out.max(axis=1, keepdims=True)
            messages = np.log(np.exp(out - top).sum(axis=1)) + top[:, 0]
            messages -= messages.max(axis=1, keepdims=True)
        scores = scores.copy()
        np.add.at(scores, target, messages)
    chances = np.exp(scores - scores.max(axis=1, keepdims=True))
    return chances / chances.sum(axis=1, keepdims=True)


def fit_field(features: np.ndarray, labels: np.ndarray, links: np.ndarray, steps: int = 200, hidden: float = 0.3) -> tuple[np.ndarray, np.ndarray]:
    """Feature and label-pair weights by pseudo-likelihood.

    Each token is predicted from its features and its linked tokens' labels.
    The features of a share of tokens are hidden, so that links learn to
    speak for tokens whose own form says little.
    """
    k = len(LABELS)
    weights, pairs = np.zeros((BUCKETS + 1, k)), np.zeros((2, k, k))
    features = np.where(np.random.default_rng(7).random(len(labels))[:, None] < hidden, BUCKETS, features)
    truth = np.eye(k)[labels]
    a, b, kind = links.T if len(links) else np.zeros((3, 0), int)
    for step in range(steps):
        scores = weights[features].sum(axis=1)
        np.add.at(scores, b, pairs[kind, labels[a]])
        np.add.at(scores, a, pairs[kind, :, labels[b]])
        chances = np.exp(scores - scores.max(axis=1, keepdims=True))
        error = truth - chances / chances.sum(axis=1, keepdims=True)
        rate = 2.0 / (1 + step / 50)
        grad = np.zeros_like(weights)
        for slot in range(features.shape[1]):
            np.add.at(grad, features[:, slot], error)
        seen = np.bincount(features.ravel(), minlength=BUCKETS + 1)[:, None]
        weights += rate * grad / (seen + 5) / features.shape[1]
        change, count = np.zeros_like(pairs), np.ones_like(pairs)
        np.add.at(change, (kind, labels[a]), error[b])
        np.add.at(change.transpose(0, 2, 1), (kind, labels[b]), error[a])
        np.add.at(count, (kind, labels[a]), 1)
        np.add.at(count.transpose(0, 2, 1), (kind, labels[b]), 1)
        pairs += rate * change / (count + 5)
    return weights, pairs


def fit_personal_data(documents: DataFrame, text_column: str, most_documents: int = 20_000, id_column: str = "doc_id") -> tuple[np.ndarray, np.ndarray]:
    """Train the random field on tokens that the patterns label.

    At most about ``most_documents`` documents are used, drawn by a hash of
    id and text; they pass through one task as short token descriptions.
    """
    texts = documents.select(F.col(f"`{id_column}`").alias("id"), F.col(f"`{text_column}`").cast("string").alias("text")).filter("text RLIKE '[0-9@]'")

    def gather(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = [describe(text, base_spans(text))[1:] for text in frame["text"]]
            yield pd.DataFrame({"labels": [spread_labels(r[0], r[2]) for r in rows], "features": [sum(r[1], []) for r in rows], "links": [[x for link in r[2] for x in link] for r in rows]})

    def train(frame: pd.DataFrame) -> pd.DataFrame:
        labels = np.concatenate([np.array(own, int) for own in frame["labels"]])
        features = np.concatenate([np.array(own, int) for own in frame["features"]]).reshape(-1, SLOTS)
        first = np.cumsum(frame["labels"].map(len)) - frame["labels"].map(len)
        links = [np.array(own, int).reshape(-1, 3) + [at, at, 0] for own, at in zip(frame["links"], first)]
        weights, pairs = fit_field(features, labels, np.concatenate(links))
        return pd.DataFrame({"weights": [weights.tobytes()], "pairs": [pairs.tobytes()]})

    sample = sample_rows(texts, "id", "text", most_documents).select("text").mapInPandas(gather, "labels array<int>, features array<int>, links array<int>")
    fitted = sample.groupBy().applyInPandas(train, "weights binary, pairs binary").collect()
    k = len(LABELS)
    if not fitted:
        return np.zeros((BUCKETS + 1, k)), np.zeros((2, k, k))
    return np.frombuffer(fitted[0]["weights"]).reshape(-1, k), np.frombuffer(fitted[0]["pairs"]).reshape(2, k, k)


def _added_spans(text: str, tokens: list[tuple[int, int]], labels: np.ndarray, base: list[Span]) -> list[Span]:
    """Spans of labelled tokens that touch no pattern span; neighbours of one label form one span."""
    out: list[Span] = []
    # Spans of one kind never overlap, so the last one that begins before a token's end decides.
    begins, ends = ({kind: [span[at] for span in base if span[0] == kind] for kind in BASE} for at in (1, 2))
    for (begin, end), label in zip(tokens, labels):
        if not label:
            continue
        last = {kind: bisect_left(begins[kind], end) - 1 for kind in BASE}
        if any(at >= 0 and ends[kind][at] > begin for kind, at in last.items()):
            continue
        value = text[begin:end]
        left = value.rfind("=", 0, -1) + 1
        left += len(value[left:]) - len(value[left:].lstrip(EDGES))
        right = len(value.rstrip(EDGES))
        if left >= right:
            continue
        if out and out[-1][0] == LABELS[label] and text[out[-1][2] : begin + left] in (" ", " ("):
            out[-1] = (LABELS[label], out[-1][1], begin + right)
        else:
            out.append((LABELS[label], begin + left, begin + right))
    return out


def find_personal_data(documents: DataFrame, text_column: str, model: tuple[np.ndarray, np.ndarray], least: float = 0.8) -> DataFrame:
    """Documents with ``personal_data``: an array of (kind, start, end, base), by kind and start.

    Places count code points, ends are exclusive, and ``base`` tells spans
    of the exact patterns, which always stay.  The random field adds spans
    that touch none of them where a label's chance is at least ``least``.
    All other columns stay.  A NULL or empty text has no spans.
    """
    weights, pairs = model

    @frees_memory
    def find(columns: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in columns:
            found, parts, scores, links, at = [], [], [], [], 0
            for text in texts:
                text = text or ""
                base = base_spans(text) if MARKED.search(text) or "+" in text else []
                tokens, known, features, own = describe(text, base)
                found.append((text, base, tokens))
                if tokens:
                    score = weights[np.array(features)].sum(axis=1)
                    score[np.arange(len(known)), known] += np.where(np.array(known) > 0, CERTAIN, 0.0)
                    scores.append(score)
                    parts.append(at)
                    links += [(a + at, b + at, kind) for a, b, kind in own]
                    at += len(tokens)
            chances = infer(np.concatenate(scores), np.array(links, int).reshape(-1, 3), pairs) if scores else np.zeros((0, len(LABELS)))
            labels = np.where(chances.max(axis=1) >= least, chances.argmax(axis=1), 0)
            out, at = [], 0
            for text, base, tokens in found:
                added = _added_spans(text, tokens, labels[at : at + len(tokens)], base)
                at += len(tokens)
                spans = [(*s, True) for s in base] + [(*s, False) for s in added]
                spans.sort(key=lambda s: (KINDS.index(s[0]), s[1]))
                out.append([dict(zip(("kind", "start", "end", "base"), s)) for s in spans])
            yield pd.Series(out)

    kind = "array<struct<kind:string,start:int,end:int,base:boolean>>"
    return documents.withColumn("personal_data", F.pandas_udf(find, kind)(F.col(f"`{text_column}`").cast("string")))


def mask_personal_data(text, spans):
    """A text column with every span of ``personal_data`` replaced by its kind in brackets."""

    def mask(texts: pd.Series, found: pd.Series) -> pd.Series:
        out = []
        for text, own in zip(texts, found):
            if text is not None and own is not None and len(own):
                pieces, done = [], 0
                for span in sorted(own, key=lambda s: (s["start"], -s["end"])):
                    if span["start"] >= done:
                        pieces += [text[done : span["start"]], f"[{span['kind'].upper()}]"]
                    done = max(done, span["end"])
                text = "".join([*pieces, text[done:]])
            out.append(text)
        return pd.Series(out, dtype=object)

    return F.pandas_udf(mask, "string")(text, spans)
