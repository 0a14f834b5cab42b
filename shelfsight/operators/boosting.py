"""Gradient-boosted regression trees over a few numeric columns and many indicators.

A row has one level of each categorical column, so a split on an indicator sends that level one way and all others the
other.  The sums of a level's rows therefore judge its indicator, and no row is ever widened to one value per
indicator: each task adds up its rows by node and level, and these sums are brought together by node to choose its split.
Squared error is the loss; the first tree fits the label and the others what is left of it.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BINS = 32
LEARNING_RATE = 0.1


def thresholds(rows: DataFrame, column: str, bins: int = BINS) -> list[float]:
    """Where a numeric column may be split: between all its values if they are at most ``bins``, else at quantiles."""
    values = sorted(r[0] for r in rows.where(F.col(column).isNotNull()).select(column).distinct().limit(bins + 1).collect())
    if len(values) <= bins:
        return [(a + b) / 2 for a, b in zip(values, values[1:])]
    return sorted(set(rows.agg(F.percentile_approx(column, [i / bins for i in range(1, bins)])).first()[0]))


def _place(value: Column, limits: list[float]) -> Column:
    """How many of the limits lie below a value."""
    return F.size(F.filter(F.array(*map(F.lit, limits)).cast("array<double>"), lambda limit: limit < value))


def predict_boosted(rows: DataFrame, numeric: list[str], levels: dict[str, int], trees: int, depth: int) -> DataFrame:
    """Adds ``prediction`` to all rows, from trees fitted on those that are not ``is_test``; null if there are none.

    Each row stands for ``rows`` rows with the mean label ``label``.  ``levels`` names the categorical columns, which hold
    the numbers of their levels from 0, and their last number, which has no indicator.
    """
    training = rows.where(~F.col("is_test"))
    limits = {c: thresholds(training, c) for c in numeric}
    places = [_place(F.col(c), limits[c]) for c in numeric] + [F.col(c).cast("int") for c in levels]
    last = np.array([len(limits[c]) for c in numeric] + list(levels.values()))
    # A column's places stand one after another in a node's sums, from ``first`` on.
    first, width, n_numeric = np.cumsum([0, *last + 1])[:-1], int((last + 1).sum()), len(numeric)

    def block(part):
        found = np.array([(*r[0], r[1], r[2]) for r in part], dtype=float)
        if len(found):
            yield found[:, :-2].astype("int32"), found[:, -2], found[:, -1], np.zeros(len(found))

    def descend(x: np.ndarray, tree: dict) -> np.ndarray:
        """The node that each row ends in; below node n, which counts from 1, are 2n and 2n + 1."""
        node = np.ones(len(x), dtype=int)
        for parent, (column, place) in sorted(tree.items()):
            left = x[:, column] <= place if column < n_numeric else x[:, column] == place
            node = np.where(node == parent, 2 * node + ~left, node)
        return node

    def sums(x, target, n, tree: dict, level: int):
        """For each node of this level, the rows and targets of every place of every column."""
        node = descend(x, tree)
        for k in np.unique(node[node >= 1 << level]):
            at = node == k
            where, times = (x[at] + first).ravel(), x.shape[1]
            yield int(k), np.stack([np.bincount(where, np.repeat(v[at], times), width) for v in (n, n * target)])

    def best_split(found: np.ndarray) -> tuple:
        """Number and sum of targets of a node's rows and of those to its left, the gain, the column and the place."""
        all_n, all_total = found[:, :last[0] + 1].sum(axis=1)
        left = found.copy()
        for c in range(n_numeric):
            left[:, first[c]:first[c] + last[c] + 1] = found[:, first[c]:first[c] + last[c] + 1].cumsum(axis=1)
        n, total = left
        allowed = (n > 0) & (n < all_n)
        allowed[first + last] = False
        n = np.where(allowed, n, all_n / 2)
        gain = np.where(allowed, total ** 2 / n + (all_total - total) ** 2 / (all_n - n) - all_total ** 2 / all_n, 0.0)
        k = int(gain.argmax())
        column = int(np.searchsorted(first, k, side="right")) - 1
        return (float(all_n), float(all_total)), (float(n[k]), float(total[k])), float(gain[k]), column, int(k - first[column])

    data = training.select(F.array(*places), "label", "rows").rdd.mapPartitions(block).persist(StorageLevel.MEMORY_AND_DISK)
    forest: list[tuple[dict, dict]] = []
    for i in range(trees):
        tree, means = {}, {}
        # The first tree counts in full; the others' share is twice the rate, as the slope of the squared error is twice the rest.
        share = 1.0 if i == 0 else 2 * LEARNING_RATE
        for level in range(depth):
            by_node = data.flatMap(lambda b, tree=dict(tree), level=level: sums(b[0], b[1] - b[3], b[2], tree, level))
            for node, ((n, total), (left_n, left_total), gain, column, place) in by_node.reduceByKey(np.add, 1 << level).mapValues(best_split).collect():
                means[node] = share * total / n
                if gain > 0:
                    tree[node] = column, place
                    means |= {2 * node: share * left_total / left_n, 2 * node + 1: share * (total - left_total) / (n - left_n)}
        if not means:
            break
        forest.append((tree, means))
        value = lambda x, tree=tree, means=means: np.array([means.get(k, 0.0) for k in range(2 << depth)])[descend(x, tree)]
        before, data = data, data.map(lambda b, value=value: (*b[:3], b[3] + value(b[0]))).persist(StorageLevel.MEMORY_AND_DISK)
        data.count()
        before.unpersist()
    data.unpersist()

    def score(parts):
        for part in parts:
            x = np.stack(part.pop("_places")) if len(part) else np.zeros((0, len(last)), dtype=int)
            predicted = np.zeros(len(x)) if forest else np.full(len(x), np.nan)
            for tree, means in forest:
                predicted += np.array([means.get(k, 0.0) for k in range(2 << depth)])[descend(x, tree)]
            yield part.assign(prediction=pd.Series(predicted, index=part.index))

    scored = rows.withColumn("_places", F.array(*places)).mapInPandas(score, ", ".join(f"`{c}` {t}" for c, t in [*rows.dtypes, ("prediction", "double")]))
    return scored.withColumn("prediction", F.nanvl("prediction", F.lit(None).cast("double")))
