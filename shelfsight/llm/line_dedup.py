"""Removes lines that many documents share, such as menus, footers and licence notes.

Lines are compared without surrounding ASCII white space and with A-Z in lower
case.  Their 64-bit hashes are range-partitioned by (hash, document) and sorted by
(hash, document, position), so that equal lines form one run that a task reads as
a stream.  Ranges may split a very common line over many tasks: only the first and
last run of each partition can be incomplete, and their counts are added up in a
small table.  What comes back is one compressed bitmap per affected document, not text.

Null and empty texts are one empty line.  Documents without an id keep all their
lines.  Repeated rows of one id count as one document and share one bitmap.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import materialize
from ..sources.tables import read_table
from .words import BLANKS, LOWER, pieces

MIN_DOCUMENTS = 10
MIN_CHARS = 1


def line_keys(text: str | None) -> list[bytes]:
    return [line.strip(BLANKS) for line in (text or "").encode().translate(LOWER).split(b"\n")]


def _hash_lines(min_chars: int):
    def lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for b in batches for p in pieces(b, "text")):
            hashes, docs, positions = [], [], []
            for doc, text in zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist()):
                for position, key in enumerate(line_keys(text)):
                    if key and (len(key) >= 4 * min_chars or len(key.decode()) >= min_chars):
                        hashes.append(xxhash.xxh3_64_intdigest(key) - (1 << 63))
                        docs.append(doc)
                        positions.append(position)
            yield pa.RecordBatch.from_arrays([pa.array(hashes, pa.int64()), pa.array(docs, pa.int64()),
                                              pa.array(positions, pa.int32())], ["line", "doc_id", "position"])
    return lines


def _stream_runs(min_documents: int, keep_first: bool):
    """Reads one sorted partition; passes on lines of common runs, and of the two runs at its ends."""

    def emit(line: int, docs: list[np.ndarray], positions: list[np.ndarray], open_run: bool):
        doc, position = np.concatenate(docs), np.concatenate(positions)
        count = int(np.count_nonzero(doc[1:] != doc[:-1])) + 1
        if open_run or count >= min_documents:
            head = np.zeros(len(doc), np.int64)
            head[0] = count
            keep = slice(1 if keep_first and not open_run else 0, None)
            yield pa.RecordBatch.from_arrays([
                pa.array(np.full(len(doc), line)[keep], pa.int64()), pa.array(doc[keep], pa.int64()), pa.array(position[keep], pa.int32()),
                pa.array(head[keep], pa.int64()), pa.array(np.full(len(doc), open_run)[keep], pa.bool_())],
                ["line", "doc_id", "position", "documents", "open"])

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, docs, positions, first = None, [], [], True
        for batch in batches:
            if not batch.num_rows:
                continue
            line, doc, position = (batch.column(c).to_numpy() for c in ("line", "doc_id", "position"))
            cuts = np.flatnonzero(line[1:] != line[:-1]) + 1
            starts, ends = np.r_[0, cuts], np.r_[cuts, len(line)]
            # Inside a batch, runs of fewer rows than the limit of documents can't be common.
            large = np.flatnonzero(ends - starts >= min_documents)
            for r in np.unique(np.r_[0, large, len(starts) - 1]):
                s, e = starts[r], ends[r]
                if r or line[s] != current:
                    if current is not None:
                        yield from emit(current, docs, positions, first)
                        first = False
                    current, docs, positions = int(line[s]), [], []
                docs.append(doc[s:e])
                positions.append(position[s:e])
        if current is not None:
            yield from emit(current, docs, positions, True)
    return runs


def repeated_line_bitmaps(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, min_chars: int = MIN_CHARS,
                          keep_first: bool = False) -> DataFrame:
    """Per affected document: doc_id and ``keep``, a compressed bitmap of the lines that stay.

    A line goes if at least ``min_documents`` documents have it and its key has
    ``min_chars`` characters or more.  ``keep_first`` spares its first occurrence,
    in the document with the smallest id.  Lines beyond the bitmap's end stay.
    """
    lines = docs.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long"), "text").mapInArrow(
        _hash_lines(min_chars), "line long, doc_id long, position int")
    # Written once: choosing the ranges reads the lines, and so does dealing them out.
    lines = materialize(lines, "lines")
    runs = materialize(
        lines.repartitionByRange("line", "doc_id").sortWithinPartitions("line", "doc_id", "position")
        .mapInArrow(_stream_runs(min_documents, keep_first), "line long, doc_id long, position int, documents long, open boolean"),
        "line-runs")
    ends = runs.where("open").groupBy("line").agg(F.sum("documents").alias("total"), F.min(F.struct("doc_id", "position")).alias("start"))
    # Each range has at most two open lines, its first and its last, so this table is as small as their number.
    split = runs.where("open").join(F.broadcast(ends.where(F.col("total") >= min_documents)), "line")
    if keep_first:
        split = split.where(F.struct("doc_id", "position") > F.col("start"))
    drop = runs.where("not open").select("doc_id", "position").unionAll(split.select("doc_id", "position"))

    @F.pandas_udf("binary")
    def bitmap(positions):
        def pack(dropped):
            keep = np.ones(8 * (max(dropped) // 8 + 1), bool)
            keep[dropped] = False
            return zlib.compress(np.packbits(keep).tobytes())
        return positions.map(pack)

    return drop.groupBy("doc_id").agg(F.collect_set("position").alias("positions")).select("doc_id", bitmap("positions").alias("keep"))


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Per document: doc_id, n_lines before, n_dropped, and the kept lines as ``text``."""
    joined = docs.select(F.col("doc_id").cast("long"), "text").join(bitmaps.hint("shuffle_hash"), "doc_id", "left")

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for b in batches for p in pieces(b, "text")):
            counts, dropped, texts = [], [], []
            for text, keep in zip(part.column("text").to_pylist(), part.column("keep").to_pylist()):
                text = text or ""
                if keep is None:
                    counts.append(text.count("\n") + 1)
                    dropped.append(0)
                else:
                    lines = text.split("\n")
                    bits = np.unpackbits(np.frombuffer(zlib.decompress(keep), np.uint8))
                    counts.append(len(lines))
                    kept = [x for i, x in enumerate(lines) if i >= len(bits) or bits[i]]
                    dropped.append(len(lines) - len(kept))
                    text = "\n".join(kept)
                texts.append(text)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(counts, pa.int64()), pa.array(dropped, pa.int64()),
                                              pa.array(texts, pa.string())], ["doc_id", "n_lines", "n_dropped", "text"])

    return joined.mapInArrow(apply, "doc_id long, n_lines long, n_dropped long, text string")


def drop_shared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drops lines found in ten or more documents; returns line counts and a digest of what stays."""
    docs = read_table(spark, data_dir, "documents")
    kept = apply_bitmaps(docs, repeated_line_bitmaps(docs))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
