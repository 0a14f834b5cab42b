"""Indicator encoding and standardisation of the clean table.

Levels are the distinct values of each categorical column in code-point
order; the first is the baseline and gets no indicator.  All four columns'
levels come from one pass: each row is expanded to four (column, value)
pairs before a partially aggregated count, so the shuffle carries only
distinct levels.  Fitting and scoring read only each column's baseline and number of
levels; rows find their levels' places by joins.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..schema import CATEGORICAL_COLUMNS
from ..session import materialize, spread
from .ordering import numbered_in_order


def indicator_name(column: str, level: str) -> str:
    return f"{column}_{level}"


def level_table(clean: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per (column_name, level) with level_index, is_baseline, indicator, rows."""
    columns = columns or CATEGORICAL_COLUMNS
    pairs = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("level")) for c in columns
    ])).alias("pair")
    counts = (clean.select(pairs).select("pair.column_name", "pair.level")
              .where(F.col("level").isNotNull())
              .groupBy("column_name", "level").agg(F.count(F.lit(1)).alias("rows")))
    return (numbered_in_order(counts, "column_name", [F.col("level")], "level_index")
            .select("column_name", "level", "level_index",
                    (F.col("level_index") == 0).alias("is_baseline"),
                    F.when(F.col("level_index") > 0,
                           F.concat(F.col("column_name"), F.lit("_"), F.col("level"))).alias("indicator"),
                    "rows"))


@dataclass(frozen=True)
class Levels:
    """The encoding learned from a table: per column, its sorted levels."""

    columns: list[str]
    table: DataFrame
    baselines: dict[str, str]
    counts: dict[str, int]

    @classmethod
    def from_table(cls, table: DataFrame, columns: list[str] | None = None) -> "Levels":
        rows = table.groupBy("column_name").agg(F.min("level").alias("baseline"), F.count("*").alias("n")).collect()
        return cls(columns or CATEGORICAL_COLUMNS, table, {r["column_name"]: r["baseline"] for r in rows},
                   {r["column_name"]: r["n"] for r in rows})

    def without(self, column: str) -> "Levels":
        return Levels([c for c in self.columns if c != column], self.table.where(F.col("column_name") != column), self.baselines, self.counts)

    @cached_property
    def by_column(self) -> dict[str, list[str]]:
        """Every level of every column, in code-point order."""
        found: dict[str, list[tuple[int, str]]] = {c: [] for c in self.columns}
        for r in self.table.where(F.col("column_name").isin(self.columns)).select("column_name", "level", "level_index").collect():
            found[r["column_name"]].append((r["level_index"], r["level"]))
        return {c: [lv for _, lv in sorted(v)] for c, v in found.items()}

    def baseline(self, column: str) -> str | None:
        return self.baselines.get(column)

    @property
    def width(self) -> int:
        """Number of indicators."""
        return sum(self.counts.get(c, 1) - 1 for c in self.columns)

    def non_baseline(self) -> list[tuple[str, str]]:
        """(column, level) of every indicator, in feature order."""
        return [(c, lv) for c in self.columns for lv in self.by_column.get(c, [])[1:]]

    def indicators(self) -> list[str]:
        return [indicator_name(c, lv) for c, lv in self.non_baseline()]

    def active_levels(self) -> Column:
        """Sorted names of the non-baseline levels of a row of the table they were learned from."""
        parts = [F.when(F.col(c) != F.lit(self.baseline(c)), F.concat(F.lit(c + "_"), F.col(c))) for c in self.columns]
        return F.array_sort(F.array_compact(F.array(*parts)))

    def indicator_row(self, rows: DataFrame, name: str, some: Callable[[bool, Column | int], Column], joined: Callable[..., Column]) -> DataFrame:
        """Adds ``name``: every indicator of a row, in feature order.

        ``some(flag, n)`` makes n equal indicators and ``joined`` puts such stretches together, so the work for a
        row is copying, not comparing its values with each level.  Unknown values count as the baseline.
        """
        columns, stretches = rows.columns, []
        rows = spread(rows, self.width)
        for c in self.columns:
            width = self.counts.get(c, 1) - 1
            if width > 0:
                places = self.table.where((F.col("column_name") == c) & (F.col("level_index") > 0)).select(
                    F.col("level").alias(c), F.col("level_index").alias(f"_{c}_place"))
                rows, place = rows.join(places, c, "left"), F.col(f"_{c}_place")
                stretches.append(F.when(place.isNull(), some(False, width)).otherwise(
                    joined(some(False, place - 1), some(True, 1), some(False, width - place))))
        return rows.select(*columns, joined(*stretches).alias(name))


def fit_levels(clean: DataFrame, columns: list[str] | None = None) -> tuple[DataFrame, Levels]:
    """The level table, written once, and the encoding that reads it."""
    table = materialize(level_table(clean, columns), "levels")
    return table, Levels.from_table(table, columns)


@dataclass(frozen=True)
class Moments:
    """Mean and population deviation per standardised column."""

    mean: dict[str, float]
    std_pop: dict[str, float]

    def scale(self, column: str) -> float:
        s = self.std_pop[column]
        return 1.0 if (s is None or s == 0.0) else s

    def z(self, column: str) -> Column:
        mean = self.mean[column]
        if mean is None:
            return F.lit(None).cast("double")
        return (F.col(column) - F.lit(mean)) / F.lit(self.scale(column))

    def rows(self) -> list[tuple[str, float, float, float]]:
        return [(c, self.mean[c], self.std_pop[c], self.scale(c)) for c in self.mean]


def fit_moments(clean: DataFrame, columns: list[str]) -> Moments:
    """Mean and population standard deviation of each column, in one aggregate."""
    aggs = []
    for c in columns:
        aggs += [F.avg(c).alias(f"m_{c}"), F.stddev_pop(c).alias(f"s_{c}")]
    row = clean.agg(*aggs).first()
    return Moments({c: row[f"m_{c}"] for c in columns}, {c: row[f"s_{c}"] for c in columns})
