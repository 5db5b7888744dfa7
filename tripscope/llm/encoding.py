"""Token ids of whole texts from a tokenizer file, remembered word by word.

Both supported splitters never join text across the places where
:meth:`WordEncoder.encode` cuts, so encoding the pieces on their own gives
exactly the ids of the whole text, and a repeated word is encoded once.
"""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WORDS_KEPT = 300_000
WORDS_JOINED = 2_000
STRINGS_AT_ONCE = 16

#: Byte-level tokenizers keep a space with the word behind it: cut before such a space.
SPACE_BEFORE_WORD = re.compile(r" (?=\S)")
#: A space that begins no word.
LOOSE_SPACE = re.compile(r" (?!\S)")
#: Letters, then marks: both splitters part these, and no normal form changes them but for their case.
PLAIN_WORD = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,;:!?*#%&$]*)")
#: The bytes that byte-level tokenizers show as themselves; the others follow from character 256 on.
SHOWN_BYTES = [*range(33, 127), *range(161, 173), *range(174, 256)]
#: Stands between words that are encoded as one string.
BREAK = "\x00"


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder`` (default: the folder in ``TOKENIZER_DIR``)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def joined_ids(words: pa.ListArray, kinds: pa.Array, codes: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all texts in a row, and where each text's ids end.

    ``words`` lists the words of every text, ``kinds`` numbers them, and
    ``codes`` holds the ids of each number, four bytes each.
    """
    # All ids of the distinct words in a row, and from where each word of the texts takes its own.
    ids = np.frombuffer(b"".join(codes), "<u4")
    sizes = np.array([len(code) // 4 for code in codes], np.int64)
    begins, of = np.cumsum(sizes) - sizes, kinds.to_numpy()
    size = sizes[of]
    ends = np.cumsum(size)
    found = ids[np.repeat(begins[of] - ends + size, size) + np.arange(size.sum())]
    last = np.cumsum(pc.fill_null(pc.list_value_length(words), 0).to_numpy())
    return found, np.r_[0, ends][last]


class WordEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids with a remembered vocabulary of words.

    ``drops_spaces`` tells that the tokenizer discards white space (and so
    treats every word on its own); otherwise a space belongs to the word
    behind it.  Control strings in a text are ordinary text.
    """

    def __init__(self, path: str, drops_spaces: bool) -> None:
        # A task owns one core; set before the library is first used.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.drops_spaces = drops_spaces
        self.known: dict[str, bytes] = {}
        size = self.tokenizer.get_vocab_size()
        # A byte-level token has one character for each byte.
        self.widths = np.array([len(self.tokenizer.id_to_token(i) or "") for i in range(size)])
        self.break_id = self.tokenizer.encode(BREAK, add_special_tokens=False).ids
        self.ignores_case = self._ids(["A"])[0].tolist() == self._ids(["a"])[0].tolist()
        hidden = [byte for byte in range(256) if byte not in SHOWN_BYTES]
        self.shown = {byte: 256 + place for place, byte in enumerate(hidden)}
        self.merge = self.tokenizer.model.tokenize

    def _mark(self, text: str) -> str:
        """The text with a break in place of each space between two words."""
        if self.drops_spaces:
            return text.replace("\n", BREAK).replace(" ", BREAK)
        return SPACE_BEFORE_WORD.sub(BREAK, text) if LOOSE_SPACE.search(text) else text.replace(" ", BREAK)

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(code.ids, "<u4") for code in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _merged(self, part: str, before: str = "") -> bytes:
        """The ids of a part of text that the tokenizer would not split before merging."""
        if not part.isascii():
            part = part.encode().decode("latin-1").translate(self.shown)
        return array("I", [token.id for token in self.merge(before + part)]).tobytes()

    def _learn(self, words: list[str]) -> None:
        """Encode new words: plain ones by merging alone, which is much faster, the others as text."""
        known, ends, others = self.known, {"": b""}, []
        space = "" if self.drops_spaces else chr(self.shown[ord(" ")])
        for word in words:
            plain = PLAIN_WORD.fullmatch(word)
            if not plain:
                others.append(word)
                continue
            letters, marks = plain.groups()
            code = known.get(letters)
            if code is None:
                code = self._merged(letters.lower() if self.ignores_case else letters, space)
            if marks not in ends:
                ends[marks] = self._merged(marks)
            known[word] = code + ends[marks]
        self._learn_as_text(others)

    def _learn_as_text(self, words: list[str]) -> None:
        """Encode words many at a time and cut the ids where the words end."""
        groups = [words[at : at + WORDS_JOINED] for at in range(0, len(words), WORDS_JOINED)]
        for at in range(0, len(groups), STRINGS_AT_ONCE):
            some = groups[at : at + STRINGS_AT_ONCE]
            joined = [f" {BREAK} ".join(own) if self.drops_spaces else " " + " ".join(own) for own in some]
            for own, ids in zip(some, self._ids(joined)):
                if self.drops_spaces:
                    ends = np.flatnonzero(np.r_[ids, self.break_id] == self.break_id[0])
                    begins = np.r_[0, ends[:-1] + 1]
                else:
                    places = np.cumsum([len(word.encode("utf-8", "replace")) + 1 for word in own])
                    ends = np.searchsorted(np.cumsum(self.widths[ids]), places) + 1
                    begins = np.r_[0, ends[:-1]]
                code = ids.tobytes()
                self.known.update(zip(own, [code[b:e] for b, e in zip((4 * begins).tolist(), (4 * ends).tolist())]))

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of every text, four bytes each."""
        # A text that holds the break itself is encoded in one go, as the head of its words.
        whole = [BREAK in text for text in texts]
        marked = ["" if w else self._mark(text) for w, text in zip(whole, texts)]
        if self.drops_spaces:
            heads, rest = ["" for _ in texts], marked
        else:
            split = [text.partition(BREAK) for text in marked]
            heads, rest = [head for head, _, _ in split], [words if mark else None for _, mark, words in split]
        heads = self._ids([text if w else head for w, text, head in zip(whole, texts, heads)])

        words = pc.split_pattern(pa.array(rest, pa.string()), BREAK)
        coded = words.flatten().dictionary_encode()
        kinds = coded.dictionary.to_pylist()
        new = [word for word in kinds if word not in self.known]
        if len(new) + len(self.known) > WORDS_KEPT:
            # Words that these texts share with earlier ones are the likeliest to come again.
            self.known = {word: self.known[word] for word in kinds if word in self.known}
        self._learn(new)
        codes = [self.known[word] for word in kinds]
        ids, ends = joined_ids(words, coded.indices, codes)
        found, bounds = ids.tobytes(), [0, *(4 * ends).tolist()]
        return [head.tobytes() + found[begin:end] for head, begin, end in zip(heads, bounds, bounds[1:])]


@lru_cache(maxsize=1)
def word_encoder(path: str, drops_spaces: bool) -> WordEncoder:
    """The encoder last asked for, which a worker process keeps with all its words for later tasks."""
    return WordEncoder(path, drops_spaces)


def size_groups(sizes: list[int], most: int = 4_000_000) -> list[slice]:
    """Consecutive runs of items with a total size of about ``most`` each."""
    runs, begin, total = [], 0, 0
    for at, size in enumerate(sizes):
        total += size
        if total >= most:
            runs.append(slice(begin, at + 1))
            begin, total = at + 1, 0
    return [*runs, slice(begin, len(sizes))] if begin < len(sizes) else runs


def text_groups(texts: list[str], most_chars: int = 4_000_000) -> list[slice]:
    """Consecutive runs of texts with about ``most_chars`` characters each."""
    return size_groups([len(text) for text in texts], most_chars)
