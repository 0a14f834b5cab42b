"""Vectorised word splitting and hashing over Arrow string columns.

The text operators see millions of words per task.  These helpers work on the
UTF-8 buffer of a whole batch at once: a 256-entry table says which bytes
belong to words and which byte each is compared as, so no Python object is made
per word.  Every character above U+007F is made of bytes from 0x80 up, so byte
tables express these word rules exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Space, tab, line feed, vertical tab, form feed and carriage return.
BLANKS = b" \t\n\x0b\x0c\r"
#: Maps A-Z to a-z and every other byte to itself.
LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
#: Bytes of text worked on at once; temporary arrays take about 60 times as much.
SLICE_BYTES = 512 << 10

_ODD = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xBF58476D1CE4E5B9)
_POWERS = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


@dataclass(frozen=True)
class WordRule:
    """Which bytes form words, and how bytes compare."""

    in_word: np.ndarray
    value: np.ndarray


def word_rule(separators: bytes, lower: bool) -> WordRule:
    in_word = np.ones(256, bool)
    in_word[list(separators)] = False
    return WordRule(in_word, np.frombuffer(LOWER if lower else bytes(range(256)), np.uint8))


@dataclass
class Words:
    """Words of consecutive texts: byte ranges in ``data``, hashes, and where each text's words begin."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray  # text i has words first[i] to first[i + 1] - 1

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def pieces(batch: pa.RecordBatch, column: str, max_bytes: int = 2 * SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cuts a batch between rows so that each piece holds about ``max_bytes`` of text, or one row."""
    ends = _text_buffers(batch.column(column))[1][1:]
    at = 0
    while at < batch.num_rows:
        base = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, base + max_bytes, "right")))
        yield batch.slice(at, to - at)
        at = to


def _text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes and row offsets of a string column; null rows are empty."""
    if column.null_count:
        column = column.fill_null("")
    width = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    if offsets is None or not len(column):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    at = np.frombuffer(offsets, width)[column.offset: column.offset + len(column) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[at[0]: at[-1]], at - at[0]


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse modulo 2**64."""
    if len(_POWERS[0]) < n:
        inverse = np.uint64(pow(int(_ODD), -1, 1 << 64))
        for i, base in enumerate((_ODD, inverse)):
            steps = np.full(max(n, SLICE_BYTES + 4096), base, np.uint64)
            steps[0] = 1
            _POWERS[i] = np.multiply.accumulate(steps)
    return _POWERS[0], _POWERS[1]


def split_words(column: pa.Array, rule: WordRule) -> Words:
    """Finds and hashes all words of a string column; null texts have none."""
    data, offsets = _text_buffers(column)
    inside = rule.in_word[data]
    full = offsets[:-1] < offsets[1:]
    opens, closes = inside.copy(), inside.copy()
    if len(inside):
        before = inside[:-1].copy()
        cuts = offsets[:-1][full]
        before[cuts[cuts > 0] - 1] = False
        opens[1:] &= ~before
        after = inside[1:].copy()
        ends = offsets[1:][full]
        after[ends[ends < len(inside)] - 1] = False
        closes[:-1] &= ~after
    start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    return Words(data, start, end, _hashes(data, start, end, rule.value), np.searchsorted(start, offsets))


def spaced_words(words: Words, rule: WordRule) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All words as they are compared, one space after each, and where each starts and ends.

    Consecutive words are then one range of bytes, whatever stood between them.
    """
    size = words.end - words.start
    plain = np.full(int(size.sum()) + len(size), 32, np.uint8)
    end = np.cumsum(size + 1) - 1
    letters = np.ones(len(plain), bool)
    letters[end] = False
    plain[letters] = rule.value[words.data[rule.in_word[words.data]]]
    return plain, end - size, end


def _hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray, value: np.ndarray) -> np.ndarray:
    """A 64-bit polynomial hash of each word's compared bytes, finally mixed."""
    out, at = np.empty(len(start), np.uint64), 0
    while at < len(start):
        base = start[at]
        to = max(at + 1, int(np.searchsorted(end, base + SLICE_BYTES, "right")))
        size = int(end[to - 1] - base)
        up, down = _powers(size + 1)
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum((value[data[base: base + size]].astype(np.uint64) + np.uint64(1)) * up[:size], out=sums[1:])
        s, e = start[at:to] - base, end[at:to] - base
        out[at:to] = mix((sums[e] - sums[s]) * down[s] + (e - s).astype(np.uint64) * _MIX)
        at = to
    return out


def mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * _MIX
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` consecutive words, by joining runs of doubling length.

    Runs may cross from one text into the next; the caller ignores those.
    """
    if len(hashes) < length:
        return np.zeros(0, np.uint64)
    whole, done, run, size = None, 0, hashes, 1
    while True:
        if length & size:
            part = run[done: done + len(hashes) - length + 1]
            whole = part if whole is None else mix(whole * _ODD + part)
            done += size
        if done == length:
            return whole
        run = mix(run[:-size] * _ODD + run[size:])
        size *= 2
