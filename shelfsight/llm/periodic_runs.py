"""Finds runs, stretches of words that repeat with a fixed period, and cuts the repeats.

A run with period q is at least ``REPEATS`` * q and ``SHORTEST`` words long, q is its smallest
period, and no neighbouring word extends it.  For each period the places at every (``REPEATS`` - 1) * q
words are candidates: one of them lies in each run.  A run-length grammar of the words (see
``recompression``) tells how far each candidate and the place one period later agree, to
the right and to the left, which gives the run's exact ends.

Words are divided by blanks and compared exactly.  Null and empty texts have no words and no runs, and become empty
texts.  Runs never cross documents.  Rows with equal or no ids are each treated for themselves.
A text is compressed whole in one task, which takes some 150 bytes of memory for each of its words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .recompression import common_extensions, compress
from .words import BLANKS, Words, pieces, split_words, word_rule

REPEATS = 4
SHORTEST = 6
PIECE_BYTES = 2 << 20
_CANDIDATES_AT_A_TIME = 1 << 20
_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def _word_array(words: Words) -> pa.BinaryArray:
    """The words as an array: every other range between the words' ends."""
    edges = np.column_stack([words.start, words.end]).ravel().astype(np.int32)
    if not len(edges):
        return pa.array([], pa.binary())
    ranges = pa.Array.from_buffers(pa.binary(), len(edges) - 1, [None, pa.py_buffer(edges), pa.py_buffer(np.ascontiguousarray(words.data))])
    return ranges.take(pa.array(np.arange(0, len(edges) - 1, 2)))


def _candidates(first: np.ndarray, count: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and periods to try, for texts of ``count`` words from ``first`` on."""
    periods = count // REPEATS
    text = np.repeat(np.arange(len(count)), periods)
    period = np.arange(len(text)) - np.repeat(np.cumsum(periods) - periods, periods) + 1
    step = (REPEATS - 1) * period
    places = (count[text] - period - 1) // step + 1
    ends, at = np.cumsum(places), 0
    while at < len(text):
        before = ends[at] - places[at]
        to = max(at + 1, int(np.searchsorted(ends, before + _CANDIDATES_AT_A_TIME, "right")))
        which = np.repeat(np.arange(at, to), places[at:to])
        turn = np.arange(len(which)) + before - (ends - places)[which]
        yield first[text[which]] + turn * step[which], period[which]
        at = to


def find_runs(words: np.ndarray, count: np.ndarray) -> np.ndarray:
    """Rows of (place of the first word, length, period), in that order; ``count`` is the number of words of each text."""
    # Every text stands between marks that occur nowhere else.
    text = np.repeat(np.arange(len(count)), count)
    marked = np.empty(len(words) + len(count) + 1, np.int64)
    place = np.arange(len(words)) + text + 1
    known = int(words.max(initial=-1)) + 1
    marked[place] = words
    marks = np.append(0, np.cumsum(count + 1))
    marked[marks] = known + np.arange(len(marks))
    levels = compress(marked)
    mirrored = [level.mirrored() for level in levels]
    found = [np.zeros((0, 3), np.int64)]
    for at, period in _candidates(marks[:-1] + 1, count):
        agree = marked[at] == marked[at + period]
        at, period = at[agree], period[agree]
        right = common_extensions(levels, at, at + period)
        left = common_extensions(mirrored, len(marked) - at, len(marked) - at - period)
        length = left + right + period
        long = length >= np.maximum(SHORTEST, REPEATS * period)
        found.append(np.unique(np.column_stack([at - left, length, period])[long], axis=0))
    runs = np.unique(np.concatenate(found), axis=0)
    # A run is also found by multiples of its period, after the period itself.
    again = (runs[1:, :2] == runs[:-1, :2]).all(1)
    runs = runs[np.append(True, ~again)[:len(runs)]]
    runs[:, 0] -= np.searchsorted(marks, runs[:, 0])
    return runs[np.lexsort([runs[:, 2], runs[:, 0]])]


def _collapsed(texts: pa.Array) -> tuple[pa.Array, pa.Array]:
    """Texts without their repeats, and their runs."""
    words = split_words(texts, word_rule(BLANKS, lower=False))
    plain = _word_array(words)
    runs = find_runs(plain.dictionary_encode().indices.to_numpy(zero_copy_only=False), words.counts)
    covered = np.zeros(len(plain) + 1, np.int64)
    np.add.at(covered, runs[:, 0] + runs[:, 2], 1)
    np.add.at(covered, runs[:, 0] + runs[:, 1], -1)
    kept = np.flatnonzero(np.cumsum(covered)[:-1] == 0)
    lists = pa.ListArray.from_arrays(np.searchsorted(kept, words.first).astype(np.int32), plain.take(pa.array(kept)))
    owner = np.searchsorted(words.first, runs[:, 0], "right") - 1
    spans = pa.StructArray.from_arrays([pa.array(runs[:, 0] - words.first[owner]), pa.array(runs[:, 1]), pa.array(runs[:, 2])], fields=list(_RUN))
    ends = np.searchsorted(owner, np.arange(len(texts) + 1)).astype(np.int32)
    return pc.binary_join(lists, b" ").cast(pa.string()), pa.ListArray.from_arrays(ends, spans)


def collapse_runs(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, ``runs`` by start and period, and ``text``: its words, joined by spaces, without the repeats.

    Of each run its first period stays, unless another run repeats it.  Starts are word numbers from 0.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for b in batches for p in pieces(b, "text", PIECE_BYTES)):
            text, runs = _collapsed(part.column("text"))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), runs, text], ["doc_id", "runs", "text"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        scan, "doc_id long, runs array<struct<start:long,length:long,period:long>>, text string")


def describe_runs(docs: DataFrame) -> DataFrame:
    """Per document: how many runs it has, the longest one, and digests of all runs and of the text without repeats."""
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    order = F.transform("runs", lambda r: F.struct((-r["length"]).alias("shorter"), r["start"].alias("start"), r["period"].alias("period")))
    found = collapse_runs(docs).withColumn("longest", F.array_min(order))
    length = -F.col("longest.shorter")
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), F.col("longest.start").alias("start"), length.alias("length"),
        F.col("longest.period").alias("period"), F.expr("-1000 * longest.shorter div longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256"))
