"""Token ids of many texts at once, with each distinct stretch of text given to the tokenizer once.

Texts are cut where no token can reach across, equal stretches are found by
Arrow, and only those not met before go to the tokenizer. What a worker has
learnt stays for its next tasks, up to CACHED stretches.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from callwire.llm import textscan

CHUNK_BYTES = 1 << 22
CACHED = 600_000


def distinct_stretches(data: np.ndarray, begin: np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """(which, distinct): stretch i, from begin[i] to the next, has the bytes distinct[which[i]]."""
    offsets = np.append(begin, len(data)).astype(np.int32)
    cut = pa.Array.from_buffers(pa.binary(), len(begin), [None, pa.py_buffer(offsets), pa.py_buffer(data)])
    coded = cut.dictionary_encode()
    return np.asarray(coded.indices), coded.dictionary


def take_ranges(values: np.ndarray, first: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(values[first[i]:first[i] + sizes[i]] of every i in one array, where each of them ends)."""
    ends = np.cumsum(sizes)
    at = np.repeat(first - ends + sizes, sizes)
    at += np.arange(len(at))
    return values[at], ends


class Lexicon:
    """The ids of every stretch met so far."""

    def __init__(self):
        self.clear()

    def clear(self) -> None:
        self.places: dict[bytes, int] = {}
        self.ids, self.first, self.sizes = np.zeros(1 << 16, np.uint32), np.zeros(1 << 12, np.int64), np.zeros(1 << 12, np.int64)
        self.used = 0

    def numbers(self, distinct: pa.Array, encode) -> np.ndarray:
        """The number of each stretch; `encode(new stretches)` gives (their ids in one array, where each ends)."""
        if len(self.places) > CACHED:
            self.clear()
        found = np.fromiter(map(self.places.get, distinct.to_pylist(), _minus_ones()), np.int64, len(distinct))
        new = np.flatnonzero(found < 0)
        if len(new):
            stretches = distinct.take(pa.array(new))
            ids, ends = encode(stretches)
            low, count = len(self.places), len(new)
            found[new] = np.arange(low, low + count)
            self.places.update(zip(stretches.to_pylist(), range(low, low + count)))
            self.ids = _room(self.ids, self.used + len(ids))
            self.first, self.sizes = _room(self.first, low + count), _room(self.sizes, low + count)
            self.ids[self.used:self.used + len(ids)] = ids
            self.sizes[low:low + count] = np.diff(ends, prepend=0)
            self.first[low:low + count] = self.used + ends - self.sizes[low:low + count]
            self.used += len(ids)
        return found


def _minus_ones():
    while True:
        yield -1


def _room(values: np.ndarray, size: int) -> np.ndarray:
    return values if size <= len(values) else np.concatenate([values, np.zeros(max(size, 2 * len(values)) - len(values), values.dtype)])


# Kinds of bytes: ASCII letters, bytes of other characters, white space, apostrophes, other signs and digits.
_LETTER, _HIGH, _SPACE, _APOSTROPHE, _SIGN = range(5)
_KIND = np.full(256, _SIGN, np.uint8)
_KIND[[*range(65, 91), *range(97, 123)]] = _LETTER
_KIND[128:] = _HIGH
_KIND[list(b" \t\n\r")] = _SPACE
_KIND[ord("'")] = _APOSTROPHE
# Between these no token, no case rule and no composed character can reach across.
_CUT = np.zeros(64, bool)
_CUT[[a * 8 + b for a, b in [(_LETTER, _SIGN), (_SIGN, _LETTER), (_LETTER, _SPACE), (_SPACE, _LETTER),
                             (_HIGH, _SPACE), (_SPACE, _HIGH)]]] = True
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_MARK = "\x01"


def byte_signs() -> dict[int, str]:
    """The sign that byte-level vocabularies write for each byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = (b for b in range(256) if b not in plain)
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(rest)}


class WordTokenizer:
    """A tokenizer that drops case and white space, joins letters with letters only, and marks the ends of words."""

    def __init__(self, tokenizer_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on every core already
        from tokenizers import Tokenizer, normalizers, pre_tokenizers

        self.whole, self.letters = Tokenizer.from_file(tokenizer_file), Tokenizer.from_file(tokenizer_file)
        self.special = [t.content.lower().encode() for t in self.whole.get_added_tokens_decoder().values()]
        # Words of plain letters need no more than a cut at blanks before their parts are merged.
        self.letters.normalizer = normalizers.Sequence([])
        self.letters.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
        self.closes = np.zeros(self.whole.get_vocab_size(), bool)
        self.closes[[i for token, i in self.whole.get_vocab().items() if token.endswith("</w>")]] = True
        [self.mark] = self.whole.encode(_MARK, add_special_tokens=False).ids
        self.signs = byte_signs()
        self.known = Lexicon()

    def _ids(self, tokenizer, text: str) -> np.ndarray:
        return np.array(tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint32)

    def _learn(self, stretches: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = stretches.cast(pa.string())
        plain = np.asarray(pc.match_substring_regex(words, r"\A[A-Za-zÀ-ÖØ-öø-ÿ]+\z"))
        parts, sizes = [], np.zeros(len(words), np.int64)
        if plain.any():
            lowered = pc.utf8_lower(words.filter(pa.array(plain))).cast(pa.binary())
            text = b" ".join(lowered.to_pylist()).decode("latin-1")
            ids = self._ids(self.letters, text.translate(self.signs | {32: " "}))
            sizes[plain] = np.diff(np.flatnonzero(self.closes[ids]) + 1, prepend=0)
            parts.append((np.flatnonzero(plain), ids))
        if not plain.all():
            others = words.filter(pa.array(~plain)).to_pylist()
            ids = self._ids(self.whole, "".join(f"{w} {_MARK} " for w in others))
            marks = np.flatnonzero(ids == self.mark)
            if len(marks) == len(others):
                sizes[~plain] = np.diff(marks, prepend=-1) - 1
                ids = np.delete(ids, marks)
            else:  # a text holds the mark itself
                each = [self._ids(self.whole, w) for w in others]
                sizes[~plain], ids = [len(x) for x in each], np.concatenate(each)
            parts.append((np.flatnonzero(~plain), ids))
        order = np.concatenate([rows for rows, _ in parts])
        own = sizes[order]
        first = np.zeros(len(words), np.int64)
        first[order] = np.cumsum(own) - own
        return take_ranges(np.concatenate([ids for _, ids in parts]), first, sizes)

    def _special_places(self, text: bytes) -> Iterator[tuple[int, int]]:
        for token in self.special:
            at = text.find(token)
            while at >= 0:
                yield at, at + len(token)
                at = text.find(token, at + 1)

    def encode(self, texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """(first row, ids, bounds) of runs of rows; row first + i has ids[bounds[i]:bounds[i + 1]]."""
        for low, data, bounds in textscan.chunks(texts, CHUNK_BYTES):
            if not len(data):
                yield low, np.zeros(0, np.uint32), np.zeros(len(bounds), np.int64)
                continue
            kind = _KIND[data]
            cut = np.ones(len(data), bool)
            cut[1:] = _CUT[kind[:-1] * np.uint8(8) + kind[1:]]
            lowered = _FOLD[data]
            for low_at, high_at in self._special_places(lowered.tobytes()):
                # Special tokens are matched as they are written, before anything else.
                cut[low_at + 1:high_at] = False
                lowered[low_at:high_at] = data[low_at:high_at]
            cut[bounds[bounds < len(data)]] = True
            begin = np.flatnonzero(cut)
            which, distinct = distinct_stretches(lowered, begin)
            numbers = self.known.numbers(distinct, self._learn)
            sizes = self.known.sizes[numbers][which]
            ids, ends = take_ranges(self.known.ids, self.known.first[numbers][which], sizes)
            yield low, ids, np.append(0, ends)[np.searchsorted(begin, bounds)]


def with_end_ids(ids: np.ndarray, bounds: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """The ids with `end_id` after each document, and the documents' new bounds."""
    return np.insert(ids, bounds[1:], np.uint32(end_id)), bounds + np.arange(len(bounds))


@functools.lru_cache(maxsize=2)
def word_tokenizer(tokenizer_file: str) -> WordTokenizer:
    """The tokenizer of this worker, with what it has learnt."""
    return WordTokenizer(tokenizer_file)
