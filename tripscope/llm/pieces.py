"""Encoding texts to the pieces of a SentencePiece model, and decoding them.

The distinct words of a batch are sorted, which makes them a trie read depth
first: neighbours share prefixes, and the forward states of a shared prefix
are computed once.  For a byte-pair model the forward state of a prefix is
the one piece its encoding ends with, so a piece may follow another only if
merging both texts together would leave the border between them in place.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from tripscope.llm.encoding import joined_ids, size_groups
from tripscope.llm.memory import frees_memory

MARK = "\u2581"
MARKED_WORD = re.compile(f"{MARK}*[^{MARK}]+|{MARK}+")
#: Characters encoded at once; more take more memory.
CHARS = 2_000_000
PARTS_KEPT = 200_000
BORDERS_KEPT = 500_000
#: Marks that often stand right behind a word.
MARKS = ".,;:!?*#%&$\n"
NEVER = float("inf")


class PieceModel:
    """The pieces of a byte-pair SentencePiece model, with their merge order."""

    def __init__(self, path: str) -> None:
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        every = range(model.get_piece_size())
        self.bytes = {int(model.id_to_piece(i)[3:5], 16): i for i in every if model.is_byte(i)}
        self.unknown = model.unk_id()
        ordinary = [i for i in every if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
        self.ids = {model.id_to_piece(i): i for i in ordinary}
        self.order = {piece: (-model.get_score(i) if len(piece) > 1 else -1.0) for piece, i in self.ids.items()}
        #: Lengths of the pieces that a text can end with, the longest first, by its last five characters (fewer if no longer piece fits).
        self.lengths: dict[str, list[int]] = {}
        for piece in self.ids:
            if len(piece) > 1:
                self.lengths.setdefault(piece[-5:], []).append(len(piece))
        for ending, sizes in self.lengths.items():
            sizes[:] = sorted({*sizes, *(size for size in range(2, len(ending)) if ending[-size:] in self.ids)}, reverse=True)
        pairs = {(a, b) for piece in self.ids for a, b in zip(piece, piece[1:])}
        behind = {b for a, b in pairs if a.isalpha()}
        never = re.escape("".join(mark for mark in MARKS if mark not in behind))
        places = [rf"(?<=[^\W\d_])(?=[{never}])"] if never else []
        if not any(a == "\n" for a, _ in pairs):
            places.append(r"(?<=\n)(?=.)")
        #: Places in a word that no piece can span, so that its parts are encoded apart.
        self.cuts = re.compile("|".join(places)) if places else None
        self.parts: dict[str, tuple[str, str] | None] = {}
        self.edges: tuple[dict, dict] = ({}, {})
        self.borders: dict[tuple[str, str], bool] = {}
        self.known: dict[str, bytes] = {}
        byte_of = {i: bytes([b]) for b, i in self.bytes.items()}
        raw = [byte_of.get(i, b"") for i in every]
        for piece, i in self.ids.items():
            raw[i] = piece.replace(MARK, " ").encode()
        self.raw = pa.array(raw, pa.binary())

    def last_merge(self, piece: str) -> tuple[str, str] | None:
        """The two pieces whose merge makes ``piece``; None if merging never makes it."""
        if piece not in self.parts:
            parts = list(piece)
            while len(parts) > 2:
                ranks = [self.order.get(a + b, NEVER) for a, b in zip(parts, parts[1:])]
                at = ranks.index(min(ranks))
                if ranks[at] == NEVER:
                    break
                parts[at : at + 2] = [parts[at] + parts[at + 1]]
            self.parts[piece] = (parts[0], parts[1]) if len(parts) == 2 else None
        return self.parts[piece]

    def _edge(self, piece: str, side: int) -> list[tuple[str, float]]:
        """The parts that ever lay at one end of ``piece``, each with the merge that ended it."""
        if piece not in self.edges[side]:
            part, out, until = piece, [], NEVER
            while len(part) > 1:
                out.append((part, until))
                until = self.order[part]
                part = self.last_merge(part)[side]
            if piece not in self.ids:
                return [(part, until)]
            self.edges[side][piece] = [*out, (part, until)]
        return self.edges[side][piece]

    def may_follow(self, left: str, right: str) -> bool:
        """Whether the border between two neighbouring pieces survives all merges.

        It falls if two parts beside it could merge before either of them
        goes into a merge of its own; of equal merges the leftmost is first.
        """
        if (left, right) not in self.borders:
            if len(self.borders) >= BORDERS_KEPT:
                self.borders.clear()
            order, starts = self.order.get, self._edge(right, 0)
            self.borders[left, right] = True
            for a, a_until in self._edge(left, 1):
                for b, b_until in starts:
                    merge = order(a + b)
                    if merge is not None and merge < a_until and merge <= b_until:
                        self.borders[left, right] = False
                        return False
        return self.borders[left, right]

    def encode_words(self, words: Iterable[str]) -> dict[str, bytes]:
        """Ids (four bytes each) of marked words, sharing the work of common prefixes."""
        out, path, before = {}, [""], ""
        ids, lengths, merged, border = self.ids, self.lengths.get, self.parts.get, self.borders.get
        for word in sorted(words):
            shared = 0
            for a, b in zip(before, word):
                if a != b:
                    break
                shared += 1
            del path[shared + 1 :]
            for end in range(shared + 1, len(word) + 1):
                near = word[max(0, end - 5) : end]
                for size in lengths(near) or lengths(near[-4:]) or lengths(near[-3:]) or lengths(near[-2:], ()):
                    begin = end - size
                    piece = word[begin:end] if begin >= 0 else ""
                    if piece not in ids or not (merged(piece) or self.last_merge(piece)):
                        continue
                    follows = not begin or border((path[begin], piece))
                    if follows or follows is None and self.may_follow(path[begin], piece):
                        path.append(piece)
                        break
                else:
                    path.append(word[end - 1])
            found, end = [], len(word)
            while end:
                piece = path[end]
                end -= len(piece)
                if piece in ids:
                    found.append(ids[piece])
                elif self.bytes:
                    found += [self.bytes[b] for b in reversed(piece.encode("utf-8", "replace"))]
                else:
                    found.append(self.unknown)
            found.reverse()
            out[word] = array("i", found).tobytes()
            before = word
        return out

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of whole texts in a row, and where each text's ids end."""
        spaced: list[str | None] = []
        for text in texts:
            if "  " in text or MARK in text or text[:1] == " " or text[-1:] == " ":
                text = " ".join([word[1:] for word in MARKED_WORD.findall(MARK + text.replace(" ", MARK))])
            spaced.append(text or None)
        words = pc.split_pattern(pa.array(spaced, pa.string()), " ")
        coded = words.flatten().dictionary_encode()
        # Parts are remembered, not words: a word returns with ever new marks behind it.
        parts = [(MARK + word,) if word.isalpha() or not self.cuts else self.cuts.split(MARK + word) for word in coded.dictionary.to_pylist()]
        every = {part for own in parts for part in own}
        new = every - self.known.keys()
        if len(new) + len(self.known) > PARTS_KEPT:
            self.known = {part: self.known[part] for part in every - new}
        self.known.update(self.encode_words(new))
        known = self.known.__getitem__
        return joined_ids(words, coded.indices, [known(own[0]) if len(own) == 1 else b"".join(map(known, own)) for own in parts])

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The texts of lists of ids; NULL stays NULL."""
        ends = np.cumsum(pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False))
        pieces = pa.ListArray.from_arrays(pa.array(np.r_[0, ends].astype(np.int32)), self.raw.take(ids.flatten()))
        joined = pc.if_else(ids.is_valid(), pc.binary_join(pieces, b""), None)
        try:
            texts = joined.cast(pa.string())
        except pa.ArrowInvalid:  # some ids are no whole characters
            texts = pa.array([None if text is None else text.decode("utf-8", "replace") for text in joined.to_pylist()], pa.string())
        return pc.utf8_slice_codeunits(texts, 1)


@cache
def piece_model(path: str) -> PieceModel:
    """The model at ``path``, which a worker process keeps with all it has learned for its later tasks."""
    return PieceModel(path)


def _with_column(documents: DataFrame, source: str, name: str, kind, make) -> DataFrame:
    """``documents`` with a column made from another by ``make(batch column) -> arrow array``."""
    kept = [c for c in documents.columns if c != name]
    schema = StructType([*documents.select(*[f"`{c}`" for c in kept]).schema.fields, StructField(name, kind)])

    @frees_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = make()
        for batch in batches:
            at = 0
            made = work(batch.column(batch.schema.get_field_index(source)))
            for array in made:
                part = batch.slice(at, len(array))
                at += len(array)
                yield pa.RecordBatch.from_arrays([*[part.column(batch.schema.get_field_index(c)) for c in kept], array], kept + [name])

    return documents.mapInArrow(run, schema)


def encode_pieces(documents: DataFrame, text_column: str, model: str, ids_column: str = "piece_ids") -> DataFrame:
    """Documents with the piece ids of their whole texts, as the model at path ``model`` encodes them.

    All columns stay; one already named ``ids_column`` is replaced.  A NULL
    or empty text has no ids.  An empty table gives an empty result.
    """

    def make():
        pieces = piece_model(model)

        def encode(column: pa.Array) -> Iterator[pa.Array]:
            for part in size_groups(pc.fill_null(pc.utf8_length(column), 0).to_pylist(), CHARS):
                texts = column.slice(part.start, part.stop - part.start).to_pylist()
                ids, ends = pieces.encode([text or "" for text in texts])
                yield pa.ListArray.from_arrays(pa.array(np.r_[0, ends].astype(np.int32)), pa.array(ids.view("<i4")))

        return encode

    return _with_column(documents, text_column, ids_column, ArrayType(IntegerType()), make)


def decode_pieces(documents: DataFrame, ids_column: str, model: str, text_column: str = "decoded") -> DataFrame:
    """Documents with the text of their piece ids; NULL ids give NULL.

    Decoding restores encoded texts exactly, except that the word mark
    itself (U+2581) comes back as a space.
    """
    from pyspark.sql.types import StringType

    def make():
        pieces = piece_model(model)

        def decode(column: pa.Array) -> Iterator[pa.Array]:
            for at in range(0, len(column), 1000):
                yield pieces.decode(column.slice(at, 1000))

        return decode

    return _with_column(documents, ids_column, text_column, StringType(), make)
