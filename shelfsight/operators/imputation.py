"""Group-statistic lookups and the fill rules of the cleaning job.

Group statistics are computed with aggregates (partial aggregation on the map
side, so a hot group never lands whole in one task) and attached back with
left equi-joins.  Nothing here uses a window over the fact table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.parsing import safe_divide


def group_mode(df: DataFrame, keys: list[str], value: str, name: str = "mode_item",
               rows: str | None = None) -> DataFrame:
    """Most frequent non-null ``value`` per group of non-null ``keys``.

    Ties go to the smallest value by code point; a group whose values are
    all null gets a null mode.  Two aggregates: counts per (keys, value) are
    combined map-side, then each group keeps the value with the greatest
    count (``min`` over (-count, value) skips the null-value entries).  With
    ``rows``, that column says how many rows each row of ``df`` stands for.
    """
    present = df
    for k in keys:
        present = present.where(F.col(k).isNotNull())
    counts = present.groupBy(*keys, value).agg((F.sum(rows) if rows else F.count(F.lit(1))).alias("_n"))
    best = F.min(F.when(F.col(value).isNotNull(),
                        F.struct(F.negative(F.col("_n")).alias("neg_n"), F.col(value).alias("v"))))
    return counts.groupBy(*keys).agg(best.getField("v").alias(name))


def attach_lookup(df: DataFrame, table: DataFrame, keys: list[str]) -> DataFrame:
    """Left equi-join of a per-group statistic; row count is unchanged.

    Null keys never match, so their statistic is null.  The join strategy is
    left to the planner: a small statistics table (its file size is known when
    it has been materialised) is broadcast, a large one is sort-merge joined
    with adaptive skew splitting.
    """
    return df.join(table, on=keys, how="left")


def replace_where_invalid(value: Column, valid_flag: Column, replacement: Column) -> Column:
    """The replacement wherever the flag is false (even a null replacement)."""
    return F.when(valid_flag, value).otherwise(replacement)


def implied_discount(total: Column, price: Column, quantity: Column) -> Column:
    """Whether less than price x quantity was paid; false if any operand is null."""
    return F.coalesce(total < price * quantity, F.lit(False))


def fill_discount(discount: Column, total: Column, price: Column, quantity: Column) -> Column:
    return F.coalesce(discount, implied_discount(total, price, quantity))


def group_mean(df: DataFrame, key: str, value: str, name: str, rows: str) -> DataFrame:
    """Mean of the non-null values per non-null key, each counted ``rows`` times (one row per key)."""
    held = F.when(F.col(value).isNotNull(), F.col(rows))
    return df.where(F.col(key).isNotNull()).groupBy(key).agg((F.sum(F.col(value) * held) / F.sum(held)).alias(name))


def fill_from_group_mean(value: Column, key: Column, mean: Column) -> Column:
    """A null value takes its group's mean; a null key makes the value null."""
    return F.when(key.isNotNull(), F.coalesce(value, mean))


def derive_quantity(quantity: Column, total: Column, price: Column) -> Column:
    """A null quantity becomes total / price (null on a zero or null price)."""
    return F.coalesce(quantity, safe_divide(total, price))


def derive_total(total: Column, price: Column, quantity: Column) -> Column:
    """A null total becomes price x quantity."""
    return F.coalesce(total, price * quantity)


def any_null(columns: list[str]) -> Column:
    """Whether a row holds a null in any of the columns; NaN is a value."""
    return F.exists(F.array(*[F.col(c).isNull() for c in columns]), lambda missing: missing)


def drop_rows_with_nulls(df: DataFrame, columns: list[str]) -> DataFrame:
    return df.where(~any_null(columns))
