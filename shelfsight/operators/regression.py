"""Ordinary least squares over dense and one-hot features, by normal equations.

The design matrix is a few dense columns plus one indicator per non-baseline
level of a handful of categorical columns.  Instead of expanding rows into
wide vectors, the fit aggregates *cells*: rows sharing the same categorical
values are summed once (count, sums of dense values, their cross products,
label sums).  This single aggregate is partially combined on the map side,
so a hot cell never gathers its rows in one task.  Every block of X'X and
X'y then follows from the much smaller cell table:

* dense x dense and dense x label blocks: one global sum over cells;
* level x dense and level x label: cells exploded to their levels, summed;
* level x level: cells exploded to their level pairs, counts summed.

All blocks come from one aggregate over the cells' expanded records.
Only those blocks come to the driver.

The item column has as many levels as the catalogue, so it never takes part in
that system.  A row has one item, which makes the item block of X'X diagonal:
given the other coefficients, each item's own is its mean label less what the
others explain.  Eliminating it leaves a system over the few remaining features,
and item coefficients are computed, stored and joined to rows as a table.  The
result is the minimum-norm solution with an unpenalised intercept, as if all
columns had been solved at once.  Adding a grouping column (for example a
cross-validation fold) yields one model per group from the same pass.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import materialize
from .encoding import Levels

# Relative eigenvalue cut-off for rank decisions on the correlation-scaled system.
RANK_TOLERANCE = 1e-10

# The categorical column with one level per catalogue entry.
ITEM = "item"


@dataclass
class NormalEquations:
    """Sufficient statistics of a least-squares fit (intercept column excluded)."""

    names: list[str]
    n: float
    sx: np.ndarray
    xtx: np.ndarray
    sxy: np.ndarray
    sy: float
    syy: float

    def __sub__(self, other: "NormalEquations") -> "NormalEquations":
        return NormalEquations(self.names, self.n - other.n, self.sx - other.sx,
                               self.xtx - other.xtx, self.sxy - other.sxy,
                               self.sy - other.sy, self.syy - other.syy)

    def __add__(self, other: "NormalEquations") -> "NormalEquations":
        return NormalEquations(self.names, self.n + other.n, self.sx + other.sx,
                               self.xtx + other.xtx, self.sxy + other.sxy,
                               self.sy + other.sy, self.syy + other.syy)


def _cell_sums(rows: DataFrame, dense: list[str], categorical: list[str], label: str,
               by: str | None) -> DataFrame:
    keys = ([by] if by else []) + categorical
    x = [F.col(a).cast("double") for a in dense]
    y = F.col(label).cast("double")
    aggs = [F.count(F.lit(1)).cast("double").alias("n"), F.sum(y).alias("sy"),
            F.sum(y * y).alias("syy")]
    for i in range(len(dense)):
        aggs.append(F.sum(x[i]).alias(f"s{i}"))
        aggs.append(F.sum(x[i] * y).alias(f"sy{i}"))
        for j in range(i, len(dense)):
            aggs.append(F.sum(x[i] * x[j]).alias(f"p{i}_{j}"))
    return rows.groupBy(*keys).agg(*aggs)


def normal_equations(rows: DataFrame, dense: list[str], levels: Levels, label: str,
                     by: str | None = None) -> dict:
    """X'X, X'y and moments per value of ``by`` (key None when ungrouped).

    ``rows`` holds the dense feature columns, the categorical columns of
    ``levels`` and the label.  Values absent from ``levels`` (or baseline
    values) contribute no indicator.  Cells are expanded once into three
    kinds of record -- the cell's dense sums, one record per level, one per
    pair of levels -- and a single aggregate sums them, so the whole system
    comes from one job.
    """
    cells = _cell_sums(rows, dense, levels.columns, label, by)
    return _assemble(cells, dense, levels, by)


def _assemble(cells: DataFrame, dense: list[str], levels: Levels, by: str | None) -> dict:
    k = len(dense)
    indicator_index = {pair: k + i for i, pair in enumerate(levels.non_baseline())}
    names = list(dense) + levels.indicators()
    p = len(names)
    group_cols = [by] if by else []
    sum_cols = ["n", "sy", "syy"] + [f"s{i}" for i in range(k)] + [f"sy{i}" for i in range(k)] + [
        f"p{i}_{j}" for i in range(k) for j in range(i, k)]

    none = F.lit(None).cast("string")

    def record(kind: int, ca, la, cb, lb):
        return F.struct(F.lit(kind).alias("kind"), ca.alias("ca"), la.alias("la"), cb.alias("cb"),
                        lb.alias("lb"))

    records = [record(0, none, none, none, none)]
    records += [record(1, F.lit(c), F.col(c).cast("string"), none, none) for c in levels.columns]
    records += [record(2, F.lit(a), F.col(a).cast("string"), F.lit(b), F.col(b).cast("string"))
                for a, b in combinations(levels.columns, 2)]
    expanded = cells.select(*group_cols, F.explode(F.array(*records)).alias("r"), *sum_cols)
    totals = (expanded.groupBy(*group_cols, "r.kind", "r.ca", "r.la", "r.cb", "r.lb")
              .agg(*[F.sum(c).alias(c) for c in sum_cols]))

    systems: dict = {}

    def system(g):
        if g not in systems:
            systems[g] = NormalEquations(names, 0.0, np.zeros(p), np.zeros((p, p)), np.zeros(p), 0.0, 0.0)
        return systems[g]

    for r in totals.collect():
        s = system(r[by] if by else None)
        if r["kind"] == 0:
            # Dense x dense and dense x label blocks.
            s.n, s.sy, s.syy = r["n"], r["sy"], r["syy"]
            for i in range(k):
                s.sx[i] = r[f"s{i}"]
                s.sxy[i] = r[f"sy{i}"]
                for j in range(i, k):
                    s.xtx[i, j] = s.xtx[j, i] = r[f"p{i}_{j}"]
        elif r["kind"] == 1:
            # Level x dense and level x label blocks.
            idx = indicator_index.get((r["ca"], r["la"]))
            if idx is None:
                continue
            s.sx[idx] = s.xtx[idx, idx] = r["n"]
            s.sxy[idx] = r["sy"]
            for i in range(k):
                s.xtx[idx, i] = s.xtx[i, idx] = r[f"s{i}"]
        else:
            # Level x level block.
            ia = indicator_index.get((r["ca"], r["la"]))
            ib = indicator_index.get((r["cb"], r["lb"]))
            if ia is not None and ib is not None:
                s.xtx[ia, ib] = s.xtx[ib, ia] = r["n"]
    return systems


def _item_profiles(cells: DataFrame, dense: list[str], small: Levels, by: list[str]) -> DataFrame:
    """Per item: rows ``n``, mean label ``y`` and the means ``x`` of all features but the item's."""
    n = F.sum("n")
    means = [F.sum(f"s{i}") / n for i in range(len(dense))]
    means += [F.sum(F.when(F.col(c) == F.lit(lv), F.col("n")).otherwise(0.0)) / n for c, lv in small.non_baseline()]
    return cells.groupBy(*by, ITEM).agg(n.alias("n"), (F.sum("sy") / n).alias("y"), F.array(*means).alias("x"))


def _between_items(profiles: DataFrame, baseline: str | None, by: list[str]) -> dict:
    """Per model: outer products of (x, y, 1) summed over items, by rows and once per non-baseline item, and the baseline's own."""
    def sums(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            for key, group in part.groupby(by[0]) if by else [(0, part)]:
                u = np.column_stack([np.stack(group["x"]), group["y"], np.ones(len(group))])
                weighted, other = (u * group["n"].to_numpy()[:, None]).T @ u, group[ITEM].to_numpy() != baseline
                own = u[~other].sum(axis=0) if (~other).any() else np.zeros(u.shape[1])
                flat = np.concatenate([weighted.ravel(), (u[other].T @ u[other]).ravel(), own])
                yield pd.DataFrame({"model": int(key), "place": np.arange(len(flat)), "value": flat})

    total: dict = {}
    for r in profiles.mapInPandas(sums, "model int, place int, value double").groupBy("model", "place").agg(F.sum("value").alias("value")).collect():
        total.setdefault(r["model"], {})[r["place"]] = r["value"]
    out = {}
    for key, values in total.items():
        flat = np.array([values[i] for i in range(len(values))])
        width = int((np.sqrt(1 + 8 * len(flat)) - 1) / 4)
        square = width * width
        out[key if by else None] = flat[:square].reshape(width, width), flat[square:2 * square].reshape(width, width), flat[2 * square:]
    return out


def solve_with_items(eq: NormalEquations, between: tuple[np.ndarray, np.ndarray, np.ndarray],
                     tolerance: float = RANK_TOLERANCE) -> tuple[float, np.ndarray]:
    """Intercept and coefficients of all features but items, for the minimum-norm fit that includes items.

    Differences within items decide the coefficients where they can.  What they
    leave open (a feature that an item determines) is chosen so that the sum of
    squares of all coefficients, items' included, is smallest.
    """
    p = len(eq.names)
    by_rows, by_items, base = between
    spread = np.diag(eq.xtx) - eq.sx ** 2 / eq.n
    active = np.flatnonzero(spread > 1e-14 * max(1.0, float(np.max(spread, initial=0.0))))
    scale = 1.0 / np.sqrt(spread[active])
    within = (eq.xtx - by_rows[:p, :p])[np.ix_(active, active)] * np.outer(scale, scale)
    values, vectors = np.linalg.eigh((within + within.T) / 2)
    keep = values > tolerance
    known, free = np.zeros(p), np.zeros((p, int((~keep).sum()) + 1))
    right = (eq.sxy - by_rows[:p, p])[active] * scale
    known[active] = vectors[:, keep] @ ((vectors[:, keep].T @ right) / values[keep]) * scale
    free[active, :-1] = np.linalg.qr(vectors[:, ~keep] * scale[:, None])[0]
    # An item's coefficient is (x, y, 1) . (-b, 1, -intercept); b = known + free @ t, and the last t is the intercept.
    start, move = np.concatenate([-known, [1.0, 0.0]]), np.vstack([-free, np.zeros((1, free.shape[1])), np.zeros((1, free.shape[1]))])
    move[-1, -1] = -1.0
    if base[-1]:
        # The baseline item has no coefficient of its own, so its mean fixes the intercept.
        start[-1] = -(base[:-1] @ start[:-1])
        move[-1] = -(base[:-1] @ move[:-1])
        move, free = move[:, :-1], free[:, :-1]
    t = np.linalg.lstsq(move.T @ by_items @ move + free.T @ free, -(move.T @ by_items @ start + free.T @ known), rcond=None)[0]
    return float(-(start[-1] + move[-1] @ t)), known + free @ t


@dataclass
class LinearModel:
    """A fitted linear model: coefficients of dense columns and small categorical ones, and a table of the items'."""

    intercept: float
    dense: dict[str, float]
    levels: dict[str, dict[str, float]] = field(default_factory=dict)
    items: DataFrame | None = None  # item, coefficient

    def without_items(self) -> Column:
        """The prediction but for the item's coefficient; unknown levels contribute 0 (baseline)."""
        expr = F.lit(self.intercept)
        for name, b in self.dense.items():
            expr = expr + F.col(name).cast("double") * F.lit(b)
        for column, coefs in self.levels.items():
            if coefs:
                lookup = F.create_map(*[x for lv, b in coefs.items() for x in (F.lit(lv), F.lit(b))])
                expr = expr + F.coalesce(F.element_at(lookup, F.col(column).cast("string")), F.lit(0.0))
        return expr

    def score(self, rows: DataFrame, name: str = "predicted_total") -> DataFrame:
        """Adds the prediction; the items' table is broadcast or shuffled as its size allows."""
        return rows.join(self.items.withColumnRenamed("coefficient", "_item"), ITEM, "left").withColumn(
            name, self.without_items() + F.coalesce("_item", F.lit(0.0))).select(*rows.columns, name)

    def to_frame(self, spark: SparkSession) -> DataFrame:
        rows = [("intercept", None, None, self.intercept)]
        rows += [("dense", name, None, b) for name, b in self.dense.items()]
        rows += [("level", c, lv, b) for c, coefs in self.levels.items() for lv, b in coefs.items()]
        small = spark.createDataFrame(rows, "kind string, name string, level string, coefficient double")
        return small.unionAll(self.items.select(F.lit("level"), F.lit(ITEM), ITEM, "coefficient"))

    @classmethod
    def from_frame(cls, frame: DataFrame) -> "LinearModel":
        intercept, dense, levels, of_item = 0.0, {}, {}, F.coalesce(F.col("name") == ITEM, F.lit(False))
        for r in frame.where(~of_item).collect():
            if r["kind"] == "intercept":
                intercept = r["coefficient"]
            elif r["kind"] == "dense":
                dense[r["name"]] = r["coefficient"]
            else:
                levels.setdefault(r["name"], {})[r["level"]] = r["coefficient"]
        return cls(intercept, dense, levels, frame.where(of_item).select(F.col("level").alias(ITEM), "coefficient"))


def without_items_by(models: dict[int, LinearModel], by: Column) -> Column:
    """The prediction but for the item's coefficient, by the model whose number is ``by``; null if there is none.

    Coefficients are looked up by model, so the expression does not grow with the number of models.
    """
    if not models:
        return F.lit(None).cast("double")
    chosen = lambda value: F.element_at(F.create_map(*[x for key, m in models.items() for x in (F.lit(key), value(m))]), by)
    expr = chosen(lambda m: F.lit(m.intercept))
    for name in next(iter(models.values())).dense:
        expr = expr + F.col(name).cast("double") * chosen(lambda m: F.lit(m.dense[name]))
    for column in dict.fromkeys(c for m in models.values() for c in m.levels):
        known = dict.fromkeys(lv for m in models.values() for lv in m.levels.get(column, {}))
        lookup = chosen(lambda m: F.create_map(*[x for lv in known for x in (F.lit(lv), F.lit(m.levels.get(column, {}).get(lv, 0.0)))]))
        expr = expr + F.coalesce(F.element_at(lookup, F.col(column).cast("string")), F.lit(0.0))
    return expr


def _fit_cells(cells: DataFrame, dense: list[str], levels: Levels, by: str | None) -> tuple[dict, DataFrame]:
    """Models without their items, and one table of item coefficients, keyed by ``by`` too if given."""
    spark, keys, small = cells.sparkSession, [by] if by else [], levels.without(ITEM)
    profiles = materialize(_item_profiles(cells, dense, small, keys), "item-profiles")
    between = _between_items(profiles, levels.baseline(ITEM), keys)
    models, solved = {}, []
    for key, eq in _assemble(cells, dense, small, by).items():
        if key not in between:
            models[key] = LinearModel(float("nan"), dict.fromkeys(dense, 0.0))
            continue
        intercept, beta = solve_with_items(eq, between[key])
        by_column: dict[str, dict[str, float]] = {}
        for (c, lv), b in zip(small.non_baseline(), beta[len(dense):]):
            by_column.setdefault(c, {})[lv] = float(b)
        models[key] = LinearModel(intercept, {d: float(b) for d, b in zip(dense, beta)}, by_column)
        solved.append((key, intercept, beta.tolist()))
    solutions = spark.createDataFrame(solved, "model int, intercept double, beta array<double>")
    same = F.col(by) == F.col("model") if by else F.lit(True)
    explained = F.aggregate(F.zip_with("x", "beta", lambda x, b: x * b), F.lit(0.0), lambda a, v: a + v)
    items = profiles.where(F.col(ITEM) != F.lit(levels.baseline(ITEM))).join(F.broadcast(solutions), same).select(
        *keys, ITEM, (F.col("y") - F.col("intercept") - explained).alias("coefficient"))
    return models, materialize(items, "item-coefficients")


def fit(rows: DataFrame, dense: list[str], levels: Levels, label: str) -> LinearModel:
    cells = materialize(_cell_sums(rows, dense, levels.columns, label, None), "cells")
    models, items = _fit_cells(cells, dense, levels, None)
    model = models[None]
    model.items = items
    return model


def fit_leaving_out(rows: DataFrame, dense: list[str], levels: Levels, label: str, by: str, groups: int) -> tuple[dict, DataFrame]:
    """For each group 0..groups-1 of ``by``, a model fitted on all *other* groups, and their item coefficients."""
    cells = materialize(_cell_sums(rows, dense, levels.columns, label, by), "cells")
    others = F.explode(F.filter(F.array(*map(F.lit, range(groups))), lambda g: g != F.col(by)))
    return _fit_cells(cells.withColumn("_other", others).drop(by).withColumnRenamed("_other", by), dense, levels, by)


def fit_summary(scored: DataFrame, label: str, prediction: str, rows: str | None = None, spread: str | None = None) -> DataFrame:
    """n, mse, rmse and r2 (1 - SSE/SST, with SST = 0 giving 1 for a perfect fit, else 0).

    With ``rows`` and ``spread``, each row stands for that many with equal predictions, whose mean is ``label`` and
    whose squares around it add up to ``spread``.
    """
    err = F.col(label) - F.col(prediction)
    if rows is None:
        agg = scored.agg(
            F.count(F.lit(1)).alias("n"),
            F.avg(err * err).alias("mse"),
            F.sum(err * err).alias("sse"),
            (F.var_pop(label) * F.count(F.lit(1))).alias("sst"),
        )
    else:
        mean = scored.agg((F.sum(F.col(label) * F.col(rows)) / F.sum(rows)).alias("_mean"))
        squares = lambda distance: F.sum(F.col(spread) + F.col(rows) * distance * distance)
        agg = scored.join(F.broadcast(mean)).agg(
            F.coalesce(F.sum(rows), F.lit(0.0)).alias("n"), squares(err).alias("sse"),
            squares(F.col(label) - F.col("_mean")).alias("sst")).withColumn("mse", F.try_divide("sse", "n"))
    r2 = (F.when(F.col("n") == 0, F.lit(None).cast("double"))
          .when(F.col("sst") == 0, F.when(F.col("sse") == 0, F.lit(1.0)).otherwise(F.lit(0.0)))
          .otherwise(1 - F.col("sse") / F.col("sst")))
    return agg.select(F.col("n").cast("bigint").alias("n"), "mse", F.sqrt("mse").alias("rmse"),
                      r2.alias("r2"))
