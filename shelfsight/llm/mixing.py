"""Mixes sources to target weights from fixed-length blocks of words.

Each source's documents are laid end to end, in an order that depends on their ids
alone, and cut into blocks of ``BLOCK_WORDS`` words.  A source's target buys it that
many block slots.  Every output shard draws how many slots it gives to each source
from a multinomial distribution over what the sources still have to give, so the
last shard completes the totals.  Slots are numbered through; a pseudorandom
permutation of each source's block numbers, new for each pass over the source, says
which block fills which slot, and a join by source and block number fetches it.

The same input gives the same mix.  Null and empty texts have no words and are never
taken.  A null source is a source of its own, last in order.  Every row is a document
of its own, also without a ``doc_id`` or with one that other rows have: its source and
its first word's place there name it.  Such rows are laid out by their texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import materialize
from ..sources.tables import read_table
from .numbering import numbered, with_offsets
from .words import BLANKS, mix, pieces, split_words, word_rule

BLOCK_WORDS = 64
OUTPUT_SHARDS = 64
WEIGHTS = (1, 2, 3)
MAX_REPEATS = 3
SEED = 42
#: Slots made from one row of the slot plan, and by one task.
_SLOT_RUN = 16_384
_SLOTS_PER_TASK = 1 << 18


def water_fill(sizes: list[int], weights: list[float], most: float = MAX_REPEATS) -> list[float]:
    """Shares the sum of all sizes by weight, up to ``most`` times each size; the excess is shared again."""
    targets, free, left = [0.0] * len(sizes), set(range(len(sizes))), float(sum(sizes))
    while free:
        unit = left / sum(weights[i] for i in free)
        full = {i for i in free if unit * weights[i] > most * sizes[i]}
        for i in full or free:
            targets[i] = float(most * sizes[i]) if full else unit * weights[i]
        left -= sum(targets[i] for i in full)
        free -= full or free
    return targets


def draw_counts(slots: np.ndarray, shards: int, seed: int = SEED) -> np.ndarray:
    """Slots that each output shard takes from each source: multinomial draws that add up to ``slots``."""
    random, left = np.random.default_rng(seed), slots.copy()
    out = np.zeros((shards, len(slots)), np.int64)
    for shard in range(shards):
        need = int(left.sum()) // (shards - shard) if shard < shards - 1 else int(left.sum())
        while need:
            drawn = np.minimum(random.multinomial(need, left / left.sum()), left)
            out[shard] += drawn
            left -= drawn
            need -= int(drawn.sum())
    return out


def permuted(index: np.ndarray, size: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Where a keyed permutation of 0..size-1 sends each index: a Feistel network, walked until inside."""
    half = np.maximum(1, (np.ceil(np.log2(np.maximum(size, 2))).astype(np.uint64) + np.uint64(1)) // np.uint64(2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    out, open_rows = index.astype(np.uint64), np.arange(len(index))
    while len(open_rows):
        h, m, k = half[open_rows], mask[open_rows], key[open_rows].astype(np.uint64)
        left, right = out[open_rows] >> h, out[open_rows] & m
        for turn in range(4):
            left, right = right, left ^ (mix(right + (k << np.uint64(3)) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(turn)) & m)
        out[open_rows] = left << h | right
        open_rows = open_rows[out[open_rows] >= size[open_rows].astype(np.uint64)]
    return out.astype(np.int64)


@dataclass
class Mix:
    """What a mix is made of.

    ``rows``: row, doc_id, size, source_no and start (its first word's place in the source) per document.
    ``sources``: source_no, source, source_size and target.
    ``taken``: one row per piece of a document in a slot: output_shard, source_no, slot, start, first_word, n_words.
    """

    rows: DataFrame
    sources: DataFrame
    taken: DataFrame


def word_count(text: str = "text") -> F.Column:
    return F.coalesce(F.regexp_count(text, F.lit("[^ \\t-\\r]+")), F.lit(0)).cast("long")


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, block_words: int = BLOCK_WORDS,
                shards: int = OUTPUT_SHARDS, seed: int = SEED, row: str | None = None) -> Mix:
    """Plans a mix of all words, with ``weights`` repeating over the sources in code-point order.

    ``row`` names a column that tells the rows of ``docs`` apart, for joining them to ``Mix.rows``.
    """
    spark = docs.sparkSession
    sizes = materialize(docs.select((F.col(row) if row else F.lit(None)).cast("long").alias("row"), F.col("doc_id").cast("long"), "source",
                                    word_count().alias("size"), F.xxhash64("text").alias("digest")), "sizes")
    # One row per source.
    found = sorted(((s, int(n)) for s, n in sizes.groupBy("source").agg(F.sum("size")).collect()), key=lambda r: (r[0] is None, r[0] or ""))
    total = np.array([n for _, n in found], np.int64)
    targets = water_fill(total.tolist(), [weights[i % len(weights)] for i in range(len(found))])
    blocks = -(-total // block_words)
    passes = np.array([int(t // n) if n else 0 for t, n in zip(targets, total.tolist())], np.int64)
    rest = np.array([round(t) for t in targets], np.int64) - passes * total
    slots = passes * blocks + -(-rest // block_words)
    ends = np.cumsum(draw_counts(slots, shards, seed), axis=0)
    plan = [(i, name, int(total[i]), targets[i], int(blocks[i]), int(slots[i]),
             int(rest[i] - (-(-rest[i] // block_words) - 1) * block_words) if rest[i] else block_words, ends[:, i].tolist())
            for i, (name, _) in enumerate(found)]
    sources = spark.createDataFrame(plan, "source_no int, source string, source_size long, target double, blocks long, "
                                          "slots long, last_words long, ends array<long>")
    rows = sizes.join(sources.select("source_no", F.col("source").alias("name")), F.col("source").eqNullSafe(F.col("name"))).select(
        "row", "doc_id", "size", "source_no", "digest", F.coalesce("doc_id", "digest").alias("place"))
    rows = with_offsets(materialize(rows, "sized"), "source_no", "place", F.col("size"), "start", ties=("doc_id", "digest"))
    rows = materialize(rows.drop("place", "digest"), "laid-out")

    def fill(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for runs in batches:
            for r in runs.itertuples():
                slot = np.arange(r.first, min(r.first + _SLOT_RUN, r.slots))
                turn, size = slot // r.blocks, np.full(len(slot), r.blocks)
                yield pd.DataFrame({
                    "source_no": r.source_no, "slot": slot, "block": permuted(slot % r.blocks, size, turn * 1_000_003 + r.source_no * 31 + seed),
                    "limit": np.where(slot == r.slots - 1, r.last_words, block_words), "output_shard": np.searchsorted(r.ends, slot, "right")})

    runs = sources.where("slots > 0").withColumn("first", F.explode(F.sequence(F.lit(0), F.col("slots") - 1, F.lit(_SLOT_RUN))))
    # The planner would give the small table of runs to one task, which would then make every slot.
    tasks = max(1, int(slots.sum()) // _SLOTS_PER_TASK)
    filled = runs.repartition(tasks, "source_no", "first").mapInPandas(fill, "source_no int, slot long, block long, limit long, output_shard int")
    last = F.col("start") + F.col("size")
    held = rows.where("size > 0").withColumn("block", F.explode(F.sequence(F.floor(F.col("start") / block_words), F.floor((last - 1) / block_words))))
    begin = F.greatest("start", F.col("block") * block_words)
    end = F.least(last, F.col("block") * block_words + F.col("limit"))
    # The slots grow from a small plan, which the planner would take for their own size and broadcast.
    taken = filled.join(held.hint("merge"), ["source_no", "block"]).where(end > begin).select(
        "output_shard", "source_no", "slot", "doc_id", "start", (begin - F.col("start")).alias("first_word"), (end - begin).alias("n_words"))
    return Mix(rows, sources, taken)


def mixed_documents(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS) -> DataFrame:
    """The mix as documents: the same columns, one row for each document with words in the mix.

    ``text`` holds the words taken, in document order with their spacing; further passes over
    the source follow after an empty line.  ``n_chars``, where present, is counted anew.
    """
    texts = numbered(docs, "_row")
    mixed = mix_sources(texts, weights, row="_row")
    turns = mixed.taken.join(mixed.sources.select("source_no", "blocks"), "source_no").select(
        "source_no", "start", F.struct(F.floor(F.col("slot") / F.col("blocks")).alias("turn"), "first_word", "n_words").alias("span"))
    spans = turns.groupBy("source_no", "start").agg(F.array_sort(F.collect_list("span")).alias("_spans"))
    # Rows without words share the place of the next row.
    spans = spans.join(mixed.rows.where("size > 0"), ["source_no", "start"]).select(F.col("row").alias("_row"), "_spans")
    rule, names = word_rule(BLANKS, lower=False), docs.columns

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for b in batches for p in pieces(b, "text")):
            words, texts = split_words(part.column("text"), rule), []
            for i, spans in enumerate(part.column("_spans").to_pylist()):
                first, out, before = int(words.first[i]), [], None
                for s in spans:
                    begin, end = first + s["first_word"], first + s["first_word"] + s["n_words"]
                    if before == (s["turn"], begin):
                        out[-1][1] = end
                    else:
                        out.append([begin, end, before is not None and before[0] != s["turn"]])
                    before = (s["turn"], end)
                data = words.data
                texts.append("".join(("\n\n" if new else "\n" if n else "") + data[words.start[a]: words.end[b - 1]].tobytes().decode()
                                     for n, (a, b, new) in enumerate(out)))
            columns = {name: part.column(name) for name in names}
            columns["text"] = pa.array(texts, part.schema.field("text").type)
            yield pa.RecordBatch.from_arrays(list(columns.values()), schema=pa.schema([part.schema.field(n) for n in names]))

    # Spans are the side held in memory; texts are streamed past them.
    out = texts.join(spans.hint("shuffle_hash"), "_row").mapInArrow(cut, docs.schema)
    return out.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else out


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mixes all documents with source weights 1, 2, 3, repeating, and returns the words taken from each."""
    mixed = mix_sources(read_table(spark, data_dir, "documents"))
    taken = mixed.taken.groupBy("source_no", "start").agg(F.sum("n_words").alias("taken"))
    size = F.col("size") > 0
    return (mixed.rows.join(taken, ["source_no", "start"], "left")
            .join(mixed.sources.select("source_no", "source_size", "target"), "source_no")
            .select("doc_id", "size", "source_size", "target", F.when(size, F.coalesce("taken", F.lit(0))).otherwise(0).alias("taken")))
