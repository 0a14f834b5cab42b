"""Finds passages of benchmark items in training documents and takes them out.

Items and documents are compared as lower-case words of letters and digits
(anything above U+007F counts as a letter).  A window is ``length`` consecutive
words of an item, or the whole of a shorter item.  The hashes of all windows are
sent to every task, which tests the windows of its own documents against them
and then compares the words themselves, so documents are never shuffled.

Items reach the tasks in blocks of bounded size.  A larger benchmark takes more
passes over the documents, not more memory.

Null and empty texts have no words and no hits.  An item without an id still
marks words but is not listed.  Repeated items and repeated documents each count
as they stand; an empty benchmark hits nothing.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import materialize
from ..sources.tables import read_table
from .numbering import numbered
from .words import Words, pieces, split_words, window_hashes, word_rule

WINDOW = 10
#: Characters of item text that one pass over the documents carries to each task.
BLOCK_CHARS = 32 << 20
_FILTER_BITS = 20

#: Words are runs of digits, ASCII letters and everything above U+007F.
RULE = word_rule(bytes(b for b in range(128) if not chr(b).isalnum()), lower=True)


@dataclass
class ItemBlock:
    """Windows of some items: by their length, hashes to test and words to compare."""

    hashes: dict[int, np.ndarray] = field(default_factory=dict)
    filters: dict[int, np.ndarray] = field(default_factory=dict)
    owners: dict[bytes, list[str]] = field(default_factory=lambda: defaultdict(list))


def _window_text(compared: bytes, words: Words, at: int, length: int) -> bytes:
    return b" ".join(compared[s:e] for s, e in zip(words.start[at: at + length].tolist(),
                                                   words.end[at: at + length].tolist()))


def build_block(items: list[tuple[str | None, str | None]], length: int = WINDOW) -> ItemBlock:
    block, found = ItemBlock(), defaultdict(list)
    words = split_words(pa.array([text for _, text in items], pa.string()), RULE)
    compared = RULE.value[words.data].tobytes()
    for size in {min(length, int(n)) for n in words.counts if n}:
        hashes = window_hashes(words.hash, size)
        for i, n in enumerate(words.counts):
            if min(length, n) == size:
                for at in range(words.first[i], words.first[i + 1] - size + 1):
                    found[size].append(hashes[at])
                    block.owners[_window_text(compared, words, at, size)].append(items[i][0])
    for size, hashes in found.items():
        block.hashes[size] = np.unique(np.array(hashes, np.uint64))
        block.filters[size] = np.zeros(1 << _FILTER_BITS, bool)
        block.filters[size][block.hashes[size] >> np.uint64(64 - _FILTER_BITS)] = True
    block.owners = dict(block.owners)
    return block


def item_blocks(items: DataFrame, length: int = WINDOW, block_chars: int = BLOCK_CHARS) -> Iterator[ItemBlock]:
    """Reads (item_id, text) row by row and groups them into blocks of bounded size."""
    held, size = [], 0
    for item, text in items.select(F.col("item_id").cast("string"), "text").toLocalIterator():
        held.append((item, text))
        size += len(text or "")
        if size >= block_chars:
            yield build_block(held, length)
            held, size = [], 0
    yield build_block(held, length)


def find_windows(words: Words, block: ItemBlock) -> Iterator[tuple[int, int, int, list[str]]]:
    """Yields (text, first word, end word, item ids) of every occurrence of a window."""
    compared = None
    for size, known in block.hashes.items():
        hashes = window_hashes(words.hash, size)
        at = np.flatnonzero(block.filters[size][hashes >> np.uint64(64 - _FILTER_BITS)])
        at = at[np.isin(hashes[at], known)]
        text = np.searchsorted(words.first, at, "right") - 1
        whole = at + size <= words.first[text + 1]
        for i, start in zip(text[whole].tolist(), at[whole].tolist()):
            if compared is None:
                compared = RULE.value[words.data].tobytes()
            owners = block.owners.get(_window_text(compared, words, start, size))
            if owners:
                first = int(words.first[i])
                yield i, start - first, start - first + size, owners


def _merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def _block_overlaps(docs: DataFrame, block: ItemBlock) -> DataFrame:
    """What ``overlaps`` returns, for the items of one block."""
    spans = T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]))
    schema = T.StructType([T.StructField("doc_id", docs.schema["doc_id"].dataType), T.StructField("n_words", T.LongType()),
                           T.StructField("spans", spans), T.StructField("items", T.ArrayType(T.StringType()))])
    arrow_spans = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for b in batches for p in pieces(b, "text")):
            words = split_words(part.column("text"), RULE)
            hit, ids = defaultdict(list), defaultdict(set)
            for i, start, end, owners in find_windows(words, block):
                hit[i].append((start, end))
                ids[i].update(o for o in owners if o is not None)
            rows = range(part.num_rows)
            yield pa.RecordBatch.from_arrays([
                part.column("doc_id"), pa.array(words.counts, pa.int64()),
                pa.array([[{"start": s, "end": e} for s, e in _merged(hit[i])] if i in hit else [] for i in rows], arrow_spans),
                pa.array([sorted(ids[i]) if i in ids else [] for i in rows], pa.list_(pa.string()))], schema.names)

    return docs.select("doc_id", "text").mapInArrow(scan, schema)


def overlaps(docs: DataFrame, items: DataFrame, length: int = WINDOW, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Per row: doc_id, n_words, the word ranges ``spans`` that items cover, and those items' ids."""
    blocks = item_blocks(items, length, block_chars)
    first, second = next(blocks), next(blocks, None)
    if second is None:
        return _block_overlaps(docs, first)
    rows = numbered(docs.select("doc_id", "text"), "_row")
    texts = rows.select(F.col("_row").alias("doc_id"), "text")
    # Each pass is stored before the next block is read, so the blocks are never held all at once.
    union = None
    for block in chain((first, second), blocks):
        found = materialize(_block_overlaps(texts, block), "overlaps")
        union = found if union is None else union.unionAll(found)
    merged = union.groupBy(F.col("doc_id").alias("_row")).agg(
        F.max("n_words").alias("n_words"), F.flatten(F.collect_list("spans")).alias("spans"),
        F.array_distinct(F.flatten(F.collect_list("items"))).alias("items"))
    return rows.select("_row", "doc_id").join(merged, "_row").select("doc_id", "n_words", "spans", "items")


def covered_words(spans: str) -> F.Column:
    """Number of different words in a column of (start, end) ranges that may overlap."""
    return F.expr(f"""aggregate(array_sort({spans}), struct(0L AS upto, 0L AS total),
        (a, s) -> struct(greatest(a.upto, s.end) AS upto, a.total + greatest(0L, s.end - greatest(a.upto, s.start)) AS total),
        a -> a.total)""")


def decontaminate(docs: DataFrame, items: DataFrame, remove: str = "documents", length: int = WINDOW,
                  block_chars: int = BLOCK_CHARS) -> DataFrame:
    """The same columns without benchmark text.

    ``remove="documents"`` drops every document with a hit; ``remove="spans"``
    keeps it and cuts each hit passage, from its first word to its last, out of
    ``text``.  Other documents pass through unchanged.
    """
    if remove not in ("documents", "spans"):
        raise ValueError("remove must be 'documents' or 'spans'")

    def cleaner(block: ItemBlock):
        def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for part in (p for b in batches for p in pieces(b, "text")):
                words, hit = split_words(part.column("text"), RULE), defaultdict(list)
                for i, start, end, _ in find_windows(words, block):
                    hit[i].append((start, end))
                if hit and remove == "documents":
                    keep = np.ones(part.num_rows, bool)
                    keep[list(hit)] = False
                    part = part.filter(pa.array(keep))
                elif hit:
                    column = part.schema.get_field_index("text")
                    texts = part.column(column).to_pylist()
                    for i, spans in hit.items():
                        texts[i] = _cut(texts[i], words, i, _merged(spans))
                    part = part.set_column(column, part.schema.field(column), pa.array(texts, part.schema.field(column).type))
                yield part
        return clean

    for block in item_blocks(items, length, block_chars):
        docs = docs.mapInArrow(cleaner(block), docs.schema)
    return docs


def _cut(text: str, words: Words, i: int, spans: list[tuple[int, int]]) -> str:
    raw, first = text.encode(), int(words.first[i])
    # Word positions count from the first text of the piece; the text's own start is found from its first word.
    lead = len(raw) - len(raw.lstrip(bytes(b for b in range(128) if not RULE.in_word[b])))
    base, out, at = int(words.start[first]) - lead, [], 0
    for start, end in spans:
        out.append(raw[at: int(words.start[first + start]) - base])
        at = int(words.end[first + end - 1]) - base
    return b"".join([*out, raw[at:]]).decode()


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats a benchmark item: words, hit words, items and their digest."""
    found = overlaps(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    hit = covered_words("spans")
    return found.select("doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"),
                        (hit > 0).alias("contaminated"))
