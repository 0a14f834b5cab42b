"""Mines hard negatives: rows of another label that score nearly as high as an anchor's positives.

Vectors become integers, and every score is an exact inner product.  Several rows' components are
made non-negative and laid side by side in separate fields of one 64-bit integer, as wide as the
largest score needs, so that one multiplication by an anchor's component serves them all
(Kronecker packing).  What was added to the components is taken off the unpacked sums.

Anchors and rows are dealt into blocks of bounded bytes, each pair of blocks is scored in one task, and
only the best of a block leave it.  A first pass finds each anchor's positives, a second its negatives.

Rows take no part if their id, label or vector is null, or their vector holds a null, NaN or
infinite component.  Shorter vectors count as zero in the dimensions they lack.  Ties go to the smaller
id.  Repeated rows are anchors, positives and negatives each for itself, but a row with the
anchor's id is never its positive.  Scores beyond 64 bits wrap around.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize
from .exact_topk import integer_weights
from .numbering import numbered

POSITIVES = 5
NEGATIVES = 10
#: A negative's score lies between these hundredths of the positive's.
LOWEST, HIGHEST = 30, 90
ANCHOR_STRIDE = 100
#: Most bytes of components in a block, and how many blocks to make of small tables.
BLOCK_BYTES = 16 << 20
TASKS = 32
_ANCHORS_AT_A_TIME = 64
_WORDS_AT_A_TIME = 1024


def _modular(number: int) -> np.ndarray:
    """An array of one, so that sums wrap around silently."""
    return np.array([number], np.int64).view(np.uint64)


def packed_scores(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Inner product of each of ``anchors`` with each of ``rows``, both of 64-bit integers."""
    low_a, low_r = int(anchors.min(initial=0)), int(rows.min(initial=0))
    a, r = (anchors - low_a).view(np.uint64), (rows - low_r).view(np.uint64)
    bits = max(1, (int(a.max(initial=0)) * int(r.max(initial=0)) * a.shape[1]).bit_length())
    fields = max(1, 64 // bits)
    columns = -(-len(r) // fields)
    packed = np.zeros((r.shape[1], columns), np.uint64)
    for f in range(fields):
        part = r[f * columns: (f + 1) * columns]
        packed[:, :len(part)] += part.T << np.uint64(f * bits)
    sums = np.zeros((len(a), columns), np.uint64)
    for at in range(0, columns, _WORDS_AT_A_TIME):
        here = sums[:, at: at + _WORDS_AT_A_TIME]
        product = np.empty_like(here)
        for component, word in zip(a.T, packed[:, at: at + _WORDS_AT_A_TIME]):
            here += np.multiply(component[:, None], word, out=product)
    scores = np.empty((len(a), len(r)), np.uint64)
    field = np.uint64((1 << min(64, bits)) - 1)
    for f in range(fields):
        part = scores[:, f * columns: (f + 1) * columns]
        part[:] = (sums >> np.uint64(f * bits))[:, :part.shape[1]] & field
    scores += (a.sum(1, dtype=np.uint64) * _modular(low_r))[:, None] + r.sum(1, dtype=np.uint64) * _modular(low_a)
    scores += _modular(low_a) * _modular(low_r) * np.uint64(a.shape[1])
    return scores.view(np.int64)


def _dense(column: pa.ChunkedArray, width: int) -> np.ndarray:
    lists = column.combine_chunks()
    lengths = pc.list_value_length(lists).to_numpy(zero_copy_only=False)
    out = np.zeros((len(lengths), width), np.int64)
    out[np.arange(width) < lengths[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
    return out


def _width(*tables: pa.Table) -> int:
    return max((pc.max(pc.list_value_length(t["weights"])).as_py() or 0 for t in tables), default=0)


def highest(scores: np.ndarray, at: np.ndarray, most: int) -> np.ndarray:
    """Of the places ``at``, the ``most`` with the highest scores, earlier places first among equals."""
    own = scores[at]
    if len(at) > most:
        keep = own >= np.partition(own, len(own) - most)[len(own) - most]
        at, own = at[keep], own[keep]
    return at[np.argsort(-own, kind="stable")[:most]]


def _scored(anchors: pa.Table, rows: pa.Table) -> Iterator[tuple[dict, np.ndarray]]:
    """Each anchor with the scores of all rows."""
    width = _width(anchors, rows)
    a, r = _dense(anchors["weights"], width), _dense(rows["weights"], width)
    about = anchors.drop_columns(["weights"]).to_pylist()
    for at in range(0, len(a), _ANCHORS_AT_A_TIME):
        yield from zip(about[at: at + _ANCHORS_AT_A_TIME], packed_scores(a[at: at + _ANCHORS_AT_A_TIME], r))


def _found(rows: list[tuple], names: list[str]) -> pa.Table:
    values = np.array(rows, np.int64).reshape(len(rows), len(names))
    return pa.table({name: values[:, i] for i, name in enumerate(names)})


def _alike(anchors: pa.Table, rows: pa.Table, most: int) -> pa.Table:
    """The highest scores of rows with the anchor's label."""
    ids, labels = rows["vec_id"].to_numpy(), rows["label"].to_numpy()
    found = []
    for anchor, scores in _scored(anchors, rows):
        best = highest(scores, np.flatnonzero((labels == anchor["label"]) & (ids != anchor["vec_id"])), most)
        found += [(anchor["anchor"], i, s) for i, s in zip(ids[best].tolist(), scores[best].tolist())]
    return _found(found, ["anchor", "vec_id", "score"])


def _confusing(anchors: pa.Table, rows: pa.Table, most: int, lowest: int, highest_share: int) -> pa.Table:
    """For each positive, the highest scores of rows with another label within its limits."""
    ids, labels = rows["vec_id"].to_numpy(), rows["label"].to_numpy()
    found = []
    for anchor, scores in _scored(anchors, rows):
        other = np.flatnonzero(labels != anchor["label"])
        own = scores[other]
        for positive in anchor["positives"]:
            # Rounded inwards: the least and the greatest whole score within the limits.
            least, greatest = -(-lowest * positive["score"] // 100), highest_share * positive["score"] // 100
            best = highest(scores, other[(own >= least) & (own <= greatest)], most)
            found += [(anchor["anchor"], positive["place"], i, s) for i, s in zip(ids[best].tolist(), scores[best].tolist())]
    return _found(found, ["anchor", "place", "vec_id", "score"])


def _in_blocks(anchors: DataFrame, rows: DataFrame, width: int, choose: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    """Calls ``choose`` with every block of anchors and every block of rows, rows being in order of their ids."""
    size = max(1, BLOCK_BYTES // (8 * max(1, width)))
    n_rows = rows.count()
    a_blocks = max(1, math.ceil(anchors.count() / size))
    r_blocks = max(1, math.ceil(n_rows / size), min(TASKS, math.ceil(n_rows / 1024)))
    dealt = lambda n: F.pmod(F.xxhash64("vec_id", F.monotonically_increasing_id()), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = anchors.withColumn("a", dealt(a_blocks)).withColumn("r", every(r_blocks))
    right = rows.withColumn("r", dealt(r_blocks)).withColumn("a", every(a_blocks))
    return left.groupBy("a", "r").cogroup(right.groupBy("a", "r")).applyInArrow(
        lambda one, other: choose(one, other.sort_by("vec_id")), schema)


def _ranked(found: DataFrame, keys: list[str], most: int, name: str) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "vec_id")
    return found.withColumn(name, F.row_number().over(order)).where(F.col(name) <= most)


def mine_hard_negatives(vectors: DataFrame, is_anchor: str = f"vec_id % {ANCHOR_STRIDE} = 0", positives: int = POSITIVES,
                        negatives: int = NEGATIVES, lowest: int = LOWEST, highest: int = HIGHEST) -> DataFrame:
    """Per anchor and positive, ranked negatives whose score is ``lowest`` to ``highest`` hundredths of the positive's.

    ``vectors`` has vec_id, embedding and an integer label.  Returns anchor_id, positive_id, rank from 1,
    negative_id, positive_score and negative_score.
    """
    rows = materialize(integer_weights(vectors.where("label is not null"), keep=[F.col("label").cast("long")]), "weights")
    width = rows.agg(F.max(F.size("weights"))).first()[0] or 0
    anchors = numbered(rows.where(is_anchor), "anchor")
    alike = _in_blocks(anchors, rows, width, lambda a, r: _alike(a, r, positives), "anchor long, vec_id long, score long")
    best = materialize(_ranked(alike, ["anchor"], positives, "place"), "positives")
    targets = best.groupBy("anchor").agg(F.collect_list(F.struct("place", "score")).alias("positives"))
    confusing = _in_blocks(anchors.join(targets, "anchor"), rows, width, lambda a, r: _confusing(a, r, negatives, lowest, highest),
                           "anchor long, place long, vec_id long, score long")
    pairs = best.join(anchors.select("anchor", F.col("vec_id").alias("anchor_id")), "anchor").select(
        "anchor", "place", "anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    return _ranked(confusing, ["anchor", "place"], negatives, "rank").join(pairs, ["anchor", "place"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
