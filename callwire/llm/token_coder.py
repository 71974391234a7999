"""Adaptive context-mixing range coder for token ids.

A block of ids is laid out in lanes that are coded side by side, one id of
every lane at a time, from one model that learns from all of them. Its
predictions are of order 2 (the id that last followed the same two), order 1
(the id that last followed the same one) and order 0 (how often each id
occurred). How far each is trusted is learnt for every combination of their
recent successes. Nothing is carried from one block to the next.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

# Ids a lane holds before another is opened, up to LANES of them.
LANE_IDS = 256
LANES = 8192
# Order-0 counts grow by STEP and are halved once they add up to LIMIT.
STEP = 24
LIMIT = 1 << 26
_SURE = 3  # successes in a row that are told apart
_SURER = np.array([1, 2, 3, 3])
_STATES = (_SURE + 1) ** 2
_PAIR_BITS = 17
_SHARE_BITS = 16
_HEADER = struct.Struct("<4sIIII")  # mark, ids, lanes, distinct ids, bytes of the list of them
_CHECKSUM = struct.Struct("<I")  # of all that is before it, at the end
_MARK = b"TKB1"
_FULL = np.uint64(0xFFFFFFFFFFFFFFFF)
_WORD = np.uint64(32)
_LEAST = np.uint64(1 << 32)
_SHARE = np.uint64(_SHARE_BITS)


class _Model:
    """What has been learnt from the ids coded so far; both directions keep it alike."""

    def __init__(self, distinct: int, lanes: int):
        self.distinct = distinct
        self.counts = np.ones(distinct, np.int64)
        self.total = distinct
        # For each context the id that came last, times 4, plus how often in a row it was right.
        self.after_one = np.zeros(distinct + 1, np.int64)
        self.after_two = np.zeros(1 << _PAIR_BITS, np.int64)
        # Uses of order 2, order 1 and order 0 for each pair of successes; the second half is for equal predictions.
        self.uses = np.ones((2 * _STATES, 3), np.int64)
        self.uses[:, 2] = 4
        self.uses[_STATES:, 1] = 0
        self.one = np.full(lanes, distinct, np.int64)
        self.pair = np.zeros(lanes, np.int64)

    def predict(self, lanes: int) -> None:
        """Look up the predictions for the next id of the first `lanes` lanes."""
        self.one, self.pair = self.one[:lanes], self.pair[:lanes]
        one, two = self.after_one.take(self.one), self.after_two.take(self.pair)
        self.guess_one, self.guess_two = one >> 2, two >> 2
        self.sure_one, self.sure_two = one & _SURE, two & _SURE
        self.state = (self.guess_one == self.guess_two) * _STATES + self.sure_two * (_SURE + 1) + self.sure_one
        # Where each order's share of a range of 2**_SHARE_BITS begins and ends; an order in use keeps one at least.
        ends = np.cumsum(self.uses, axis=1)
        shares = np.zeros((2 * _STATES, 4), np.int64)
        shares[:, 1:] = ends * ((1 << _SHARE_BITS) - 3) // ends[:, 2:] + np.cumsum(self.uses > 0, axis=1)
        shares[:, 3] = 1 << _SHARE_BITS
        self.shares = shares.astype(np.uint64)
        self.ends = np.cumsum(self.counts).astype(np.uint64)

    def learn(self, ids: np.ndarray, order: np.ndarray) -> None:
        """Take in the ids that came, and the order (0: two, 1: one, 2: none) whose prediction gave each."""
        self.uses += np.bincount(self.state * 3 + order, minlength=self.uses.size).reshape(self.uses.shape) * 4
        if self.uses.max() > 1 << 20:
            self.uses = (self.uses + 1) >> 1
        self.after_two[self.pair] = ids * 4 + _SURER.take(self.sure_two) * (self.guess_two == ids)
        self.after_one[self.one] = ids * 4 + _SURER.take(self.sure_one) * (self.guess_one == ids)
        self.counts += np.bincount(ids, minlength=self.distinct) * STEP
        self.total += len(ids) * STEP
        if self.total > LIMIT:
            self.counts = (self.counts + 1) >> 1
            self.total = int(self.counts.sum())
        self.pair = (self.one * 0x9E3779B1 + ids * 0x85EBCA6B >> 9) & ((1 << _PAIR_BITS) - 1)
        self.one = ids


class _Writer:
    def __init__(self, lanes: int, steps: int):
        self.low, self.range = np.zeros(lanes, np.uint64), np.full(lanes, _FULL)
        self.words, self.used = np.zeros((2 * steps + 2, lanes), np.uint64), np.zeros(lanes, np.int64)

    def narrow(self, lanes: np.ndarray, unit: np.ndarray, begin: np.ndarray, end: np.ndarray) -> None:
        """Keep the part of each lane's range from `begin` to `end` units."""
        before = self.low.take(lanes)
        low, width = before + unit * begin, unit * (end - begin)
        carried = lanes[low < before]
        self.words[self.used[carried] - 1, carried] += np.uint64(1)
        short = np.flatnonzero(width < _LEAST)
        out = lanes.take(short)
        self.words[self.used[out], out] = low[short] >> _WORD
        self.used[out] += 1
        low[short] <<= _WORD
        width[short] <<= _WORD
        self.low[lanes], self.range[lanes] = low, width

    def close(self) -> tuple[np.ndarray, np.ndarray]:
        """(32-bit words of all lanes, how many each has)."""
        # The range holds a multiple of 2**32; what follows it reads as zeros.
        self.words[self.used, np.arange(len(self.low))] = (self.low >> _WORD) + ((self.low & np.uint64(0xFFFFFFFF)) > 0)
        self.used += 1
        words = self.words[:self.used.max(initial=0)]
        for row in range(len(words) - 1, 0, -1):
            words[row - 1] += words[row] >> _WORD
        inside = np.arange(len(words)) < self.used[:, None]
        return words.T[inside].astype("<u4"), self.used


class _Reader:
    def __init__(self, words: np.ndarray, used: np.ndarray):
        self.words = np.append(words, 0).astype(np.uint64)
        self.end = np.cumsum(used)
        self.at = self.end - used
        self.range = np.full(len(used), _FULL)
        self.over = np.zeros(len(used), np.uint64)
        for _ in range(2):
            self.over = self.over << _WORD | self._next(np.arange(len(used)))

    def _next(self, lanes: np.ndarray) -> np.ndarray:
        at = self.at.take(lanes)
        self.at[lanes] = at + 1
        return self.words.take(np.where(at < self.end.take(lanes), at, len(self.words) - 1))

    def narrow(self, lanes: np.ndarray, unit: np.ndarray, begin: np.ndarray, end: np.ndarray) -> None:
        over, width = self.over.take(lanes) - unit * begin, unit * (end - begin)
        short = np.flatnonzero(width < _LEAST)
        over[short] = over[short] << _WORD | self._next(lanes.take(short))
        width[short] <<= _WORD
        self.over[lanes], self.range[lanes] = over, width


def _layout(count: int, lanes: int) -> tuple[int, np.ndarray]:
    """(ids of a full lane, how many lanes are still open at each step)."""
    steps = -(-count // lanes)
    last = count - (lanes - 1) * steps
    return steps, np.where(np.arange(steps) < last, lanes, lanes - 1)


def encode_block(ids: np.ndarray) -> bytes:
    """Unsigned 32-bit ids as one block of the format."""
    ids = np.ascontiguousarray(ids, "<u4")
    count = len(ids)
    if not count:
        return _sealed(_HEADER.pack(_MARK, 0, 0, 0, 0))
    distinct, dense = _distinct(ids)
    lanes = min(LANES, -(-count // LANE_IDS))
    lanes = -(-count // -(-count // lanes))  # none stays empty
    steps, open_ = _layout(count, lanes)
    grid = np.zeros(lanes * steps, np.int64)
    grid[:count] = dense
    grid = np.ascontiguousarray(grid.reshape(lanes, steps).T)
    model, writer, every = _Model(len(distinct), lanes), _Writer(lanes, steps), np.arange(lanes)
    for now, n in zip(grid, open_):
        now = now[:n]
        model.predict(n)
        order = np.where(now == model.guess_two, 0, np.where(now == model.guess_one, 1, 2))
        at = model.state * 4 + order
        writer.narrow(every[:n], writer.range[:n] >> _SHARE, model.shares.take(at), model.shares.take(at + 1))
        rest = np.flatnonzero(order == 2)
        missed = now.take(rest)
        end = model.ends.take(missed)
        writer.narrow(rest, writer.range.take(rest) // np.uint64(model.total), end - model.counts.take(missed).view(np.uint64), end)
        model.learn(now, order)
    words, used = writer.close()
    listed = zlib.compress(np.diff(distinct, prepend=np.uint32(0)).astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes(), 6)
    return _sealed(b"".join([_HEADER.pack(_MARK, count, lanes, len(distinct), len(listed)), listed,
                             used.astype("<u4").tobytes(), words.tobytes()]))


def _sealed(block: bytes) -> bytes:
    return block + _CHECKSUM.pack(zlib.crc32(block))


def _distinct(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    top = int(ids.max()) + 1
    if top > 1 << 22:
        return np.unique(ids, return_inverse=True)
    seen = np.zeros(top, bool)
    seen[ids] = True
    distinct = np.flatnonzero(seen).astype(np.uint32)
    place = np.zeros(top, np.int64)
    place[distinct] = np.arange(len(distinct))
    return distinct, place[ids]


def decode_block(block: bytes) -> np.ndarray:
    """The ids of a block; a damaged one raises ValueError."""
    if len(block) < _HEADER.size + _CHECKSUM.size or _sealed(block[:-_CHECKSUM.size]) != block:
        raise ValueError("damaged block of token ids")
    mark, count, lanes, kinds, listed = _HEADER.unpack_from(block)
    if mark != _MARK:
        raise ValueError("not a block of token ids")
    return _decode(block, count, lanes, kinds, listed) if count else np.zeros(0, np.uint32)


def _decode(block: bytes, count: int, lanes: int, kinds: int, listed: int) -> np.ndarray:
    at = _HEADER.size
    steps_between = np.frombuffer(zlib.decompress(block[at:at + listed]), np.uint8).reshape(4, kinds).T
    distinct = np.cumsum(np.ascontiguousarray(steps_between).view("<u4").ravel(), dtype=np.uint32)
    used = np.frombuffer(block, "<u4", lanes, at + listed).astype(np.int64)
    words = np.frombuffer(block, "<u4", int(used.sum()), at + listed + 4 * lanes)
    steps, open_ = _layout(count, lanes)
    grid = np.zeros((steps, lanes), np.int64)
    model, reader, every = _Model(kinds, lanes), _Reader(words, used), np.arange(lanes)
    for now, n in zip(grid, open_):
        model.predict(n)
        unit, at = reader.range[:n] >> _SHARE, model.state * 4
        order = ((reader.over[:n] >= unit * model.shares.take(at + 1)).astype(np.int64)
                 + (reader.over[:n] >= unit * model.shares.take(at + 2)))
        at += order
        reader.narrow(every[:n], unit, model.shares.take(at), model.shares.take(at + 1))
        now[:n] = np.where(order == 0, model.guess_two, model.guess_one)
        rest = np.flatnonzero(order == 2)
        unit = reader.range.take(rest) // np.uint64(model.total)
        missed = np.searchsorted(model.ends, np.minimum(reader.over.take(rest) // unit, np.uint64(model.total - 1)), "right")
        end = model.ends.take(missed)
        reader.narrow(rest, unit, end - model.counts.take(missed).view(np.uint64), end)
        now[rest] = missed
        model.learn(now[:n], order)
    return distinct[grid.T.ravel()[:count]]
