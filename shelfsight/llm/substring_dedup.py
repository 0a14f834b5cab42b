"""Removes long passages that an earlier document already has, word for word.

Every run of ``length`` words is an edge of a De Bruijn graph over the corpus.  Most
edges lie on paths without branches, so they are never written out one by one.  All
runs that share the same smallest ``SEED_WORDS``-word hash (their anchor) follow each
other in a document, and such a path is one row.  Paths whose anchor occurs in one
document only can't repeat and are dropped.  If the same path occurs again, all its
edges repeat, and later documents lose the whole path at once.  Only where different
paths share an anchor, that is, where the graph branches, is one copy of each path
opened: its edges are read again at their source coordinates, document and word, and
compared one by one.  What repeats in the copy that was opened is
cut from every copy of that path in the same document.

The fast word hashes only choose anchors.  Whether paths or edges are equal is judged by
a BLAKE2b digest of their words as they stand in the text, so words that share a fast
hash are never taken for each other.  Null and empty texts have no words.  Documents without an id keep everything and take
nothing from others.  ``doc_id`` names a document: rows that repeat one are cut alike.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import materialize
from ..sources.tables import read_table
from .words import BLANKS, Words, pieces, spaced_words, split_words, window_hashes, word_rule

LENGTH = 50
SEED_WORDS = 10
RULE = word_rule(BLANKS, lower=False)


def smallest_in_window(values: np.ndarray, width: int) -> np.ndarray:
    """Position of the first smallest value of every ``width`` consecutive ones, by joining windows of doubling width."""
    place, size = np.arange(len(values)), 1
    while size < width:
        step = min(size, width - size)
        left, right = place[:-step], place[step:]
        place = np.where(values[right] < values[left], right, left)
        size += step
    return place


def digests(words: Words, first: np.ndarray, count: np.ndarray) -> np.ndarray:
    """A 64-bit BLAKE2b digest of each stretch of ``count`` words, joined by one space."""
    plain, start, end = spaced_words(words, RULE)
    raw = memoryview(plain)
    found = (blake2b(raw[s:e], digest_size=8).digest() for s, e in zip(start[first].tolist(), end[first + count - 1].tolist()))
    return np.frombuffer(b"".join(found), np.int64)


def paths(words: Words, length: int = LENGTH) -> tuple[np.ndarray, ...]:
    """Runs of edges with the same anchor: (text, first word in the text, edges, anchor hash, digest)."""
    edges = len(words.hash) - length + 1
    if edges < 1:
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.int64, np.uint64, np.int64))
    seeds = window_hashes(words.hash, SEED_WORDS)
    anchor = smallest_in_window(seeds, length - SEED_WORDS + 1)
    text = np.repeat(np.arange(len(words.first) - 1), words.counts)[:edges]
    whole = np.arange(edges) + length <= words.first[text + 1]
    changes = np.r_[True, (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1]) | (whole[1:] != whole[:-1])]
    start = np.flatnonzero(changes)
    count = np.diff(np.r_[start, edges])
    start, count = start[whole[start]], count[whole[start]]
    return text[start], start - words.first[text[start]], count, seeds[anchor[start]], digests(words, start, count + length - 1)


def repeated_spans(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Per affected document: doc_id and ``spans`` of (start, end) words that an earlier document has."""
    docs = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for b in batches for p in pieces(b, "text")):
            text, first, count, anchor, path = paths(split_words(part.column("text"), RULE), length)
            yield pa.RecordBatch.from_arrays([
                pa.array(anchor.view(np.int64)), pa.array(path), part.column("doc_id").take(pa.array(text)),
                pa.array(first.astype(np.int32)), pa.array(count.astype(np.int32))], ["anchor", "path", "doc_id", "first", "edges"])

    found = materialize(docs.mapInArrow(scan, "anchor long, path long, doc_id long, first int, edges int"), "paths")
    # Stored, so that the join below has a shuffle of its own and can split the paths of a very common anchor.
    shared = materialize(found.groupBy("anchor").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
                         .where("low < high").select("anchor"), "anchors")
    found = materialize(found.join(shared.hint("shuffle_hash"), "anchor"), "shared-paths")

    # One copy of each path, in the earliest document that has it; later documents lose it whole.
    held = materialize(found.groupBy("anchor", "path").agg(F.min(F.struct("doc_id", "first", "edges")).alias("source")), "held-paths")
    copies = found.join(held, ["anchor", "path"]).where(F.col("doc_id") > F.col("source.doc_id"))
    whole = copies.select("doc_id", F.col("first").alias("start"), (F.col("first") + F.col("edges") + length - 1).alias("end"))

    # Stored for the same reason as the anchors above.
    branching = materialize(held.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor"), "branching")
    sources = held.join(branching, "anchor").select("source.*", "anchor", "path").groupBy("doc_id").agg(
        F.collect_list(F.struct("first", "edges", "anchor", "path")).alias("sources"))

    def open_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for b in batches for p in pieces(b, "text")):
            words = split_words(part.column("text"), RULE)
            owner = part.column("sources")
            row = np.repeat(np.arange(part.num_rows), owner.value_lengths().to_numpy())
            first, count, anchor, path = (c.to_numpy() for c in owner.flatten().flatten())
            # An id may name several texts: only those with this path at these coordinates are meant.
            fits = np.flatnonzero(first + count + length - 1 <= words.counts[row])
            start, count = words.first[row[fits]] + first[fits], count[fits].astype(np.int64)
            same = digests(words, start, count + length - 1) == path[fits]
            fits, start, count = fits[same], start[same], count[same]
            owned = np.repeat(np.arange(len(fits)), count)
            step = np.arange(len(owned)) - (np.cumsum(count) - count)[owned]
            source = fits[owned]
            yield pa.RecordBatch.from_arrays([
                pa.array(anchor[source]), pa.array(path[source]), pa.array(digests(words, start[owned] + step, np.full(len(owned), length))),
                part.column("doc_id").take(pa.array(row[source])), pa.array(step.astype(np.int32))], ["anchor", "path", "edge", "doc_id", "step"])

    # Coordinates are the side held in memory; texts are streamed past them.
    edges = materialize(docs.join(sources.hint("shuffle_hash"), "doc_id").mapInArrow(
        open_paths, "anchor long, path long, edge long, doc_id long, step int"), "edges")
    first = materialize(edges.groupBy("anchor", "edge").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
                        .where("low < high").select("anchor", "edge", "low"), "first-edges")
    # The document that holds a path may have it several times; each copy loses the same edges.
    repeated = materialize(edges.join(first, ["anchor", "edge"]).where("doc_id > low")
                           .groupBy("anchor", "path", "doc_id").agg(F.collect_set("step").alias("steps")), "repeated-edges")
    single = (found.join(repeated, ["anchor", "path", "doc_id"]).select("doc_id", "first", F.explode("steps").alias("step"))
              .select("doc_id", (F.col("first") + F.col("step")).alias("start"), (F.col("first") + F.col("step") + length).alias("end")))
    return whole.unionAll(single).groupBy("doc_id").agg(F.collect_set(F.struct("start", "end")).alias("spans"))


def cut_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Per document: doc_id, n_words, n_removed, and ``text``, the words that stay, joined by one space."""
    joined = docs.select(F.col("doc_id").cast("long"), "text").join(spans.hint("shuffle_hash"), "doc_id", "left")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for b in batches for p in pieces(b, "text")):
            counts, removed, texts = [], [], []
            for text, gone in zip(part.column("text").to_pylist(), part.column("spans").to_pylist()):
                words = (text or "").encode().split()
                counts.append(len(words))
                if gone:
                    keep = np.ones(len(words), bool)
                    for span in gone:
                        keep[span["start"]: span["end"]] = False
                    words = [words[i] for i in np.flatnonzero(keep)]
                removed.append(counts[-1] - len(words))
                texts.append(b" ".join(words))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()),
                                              pa.array(texts, pa.binary()).cast(pa.string())], ["doc_id", "n_words", "n_removed", "text"])

    return joined.mapInArrow(cut, "doc_id long, n_words long, n_removed long, text string")


def drop_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Removes words in any run of 50 that also starts in an earlier document; returns counts and a digest."""
    docs = read_table(spark, data_dir, "documents")
    kept = cut_spans(docs, repeated_spans(docs))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
