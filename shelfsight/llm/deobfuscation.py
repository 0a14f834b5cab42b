"""Restores disguised words ("1d10t", "i d i o t", "idiooooot") as a noisy channel.

A suspicious stretch of text becomes a lattice: a digit or sign may stand for a
letter, a run of one letter for one or two of it, and a space between single letters
for nothing.  Viterbi search picks the path that a character language model and the
channel together find likeliest.  The model is made of byte 4-gram counts over the
whole corpus, hashed into tables of fixed size so that it fits in every task.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .words import pieces, split_words, word_rule

TABLE_BITS = 20

#: Letters that a digit or sign may stand for.
STANDS_FOR = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g",
              "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "€": "e"}
_KEPT, _DISGUISED = math.log(0.6), math.log(0.2)

_SIGNS = "".join(STANDS_FOR)
#: A word with a letter beside a digit or sign, or with a letter three times in a row.
SUSPICIOUS = re.compile(rf"[^\W\d_][{re.escape(_SIGNS)}]|[{re.escape(_SIGNS)}][^\W\d_]|([^\W\d_])\1\1")
#: Four or more single characters with one space between.
SPACED = re.compile(r"(?<!\S)(?:\S ){3,}\S(?!\S)")

_RULE = word_rule(bytes(b for b in range(128) if not chr(b).isalnum()), lower=True)
#: Lower-case letters and digits as they are, all else as a space.
_PLAIN = np.where(_RULE.in_word, _RULE.value, 32).astype(np.uint8)


def _slot(gram: np.ndarray | int, size: int):
    """Table position of a gram of ``size`` bytes, packed with the first byte lowest."""
    return (gram * 2654435761 + size * 40503 & 0xFFFFFFFF) >> (32 - TABLE_BITS)


def _count(texts: pa.Array, counts: np.ndarray) -> None:
    words = split_words(texts, _RULE)
    data = np.concatenate([_PLAIN[words.data], np.full(4, 32, np.uint8)])
    for size in (3, 4):
        grams = np.ndarray(len(words.data), "<u4", data, strides=(1,)).astype(np.int64) & ((1 << 8 * size) - 1)
        counts[size - 3] += np.bincount(_slot(grams, size), minlength=1 << TABLE_BITS)


class CharacterModel:
    """Probability of a byte after the three before it."""

    def __init__(self, counts: np.ndarray):
        self.contexts, self.grams = counts.astype(np.float32)

    def cost(self, before: bytes, byte: int) -> float:
        context = int.from_bytes(before[-3:], "little")
        seen = float(self.contexts[_slot(context, 3)])
        hits = float(self.grams[_slot(context | byte << 24, 4)])
        return math.log((min(hits, seen) + 0.02) / (seen + 1.0))


def character_model(docs: DataFrame) -> CharacterModel:
    """Counts 3- and 4-grams over every text; only tables of 2**TABLE_BITS sums reach the driver."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, 1 << TABLE_BITS), np.int64)
        for part in (p for b in batches for p in pieces(b, "text")):
            _count(part.column("text"), counts)
        flat = counts.ravel()
        at = np.flatnonzero(flat)
        yield pa.RecordBatch.from_arrays([pa.array(at, pa.int32()), pa.array(flat[at], pa.int64())], ["slot", "n"])

    sums = docs.select("text").mapInArrow(scan, "slot int, n long").groupBy("slot").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(2 << TABLE_BITS)
    counts[sums["slot"].to_numpy()] = sums["n"].to_numpy()
    return CharacterModel(counts.reshape(2, -1))


def lattice(text: str) -> Iterator[list[tuple[str, float]]]:
    """For each step of a stretch of text, what may be meant and the channel's cost."""
    for run in re.finditer(r"(.)\1*", text, re.DOTALL):
        char, length = run[1], len(run[0])
        if char == " ":
            yield [(" ", _KEPT), ("", _DISGUISED)]
        elif char in STANDS_FOR:
            for _ in range(length):
                yield [(char, _KEPT), *((letter, _DISGUISED) for letter in STANDS_FOR[char])]
        elif length > 2:
            yield [(char, _KEPT), (2 * char, _KEPT)]
        else:
            yield [(run[0], 0.0)]


def restore(text: str, model: CharacterModel) -> str:
    """The likeliest plain text behind a suspicious stretch, in lower case."""
    paths: dict[bytes, tuple[float, bytes]] = {b"   ": (0.0, b"   ")}
    for choices in lattice(text.lower() + "\n"):
        step: dict[bytes, tuple[float, bytes]] = {}
        for cost, out in paths.values():
            for meant, channel in choices:
                total, longer = cost + channel, out
                for byte in meant.encode():
                    plain = int(_PLAIN[byte])
                    total += model.cost(longer[-3:], plain)
                    longer += bytes([plain if meant != "\n" else 32])
                if longer[-3:] not in step or total > step[longer[-3:]][0]:
                    step[longer[-3:]] = (total, longer)
        paths = step
    return max(paths.values())[1].decode(errors="replace").strip()
