"""Numbers that tell rows apart, and running totals within keys that may hold a large share of all rows."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize


def numbered(rows: DataFrame, name: str) -> DataFrame:
    """Adds ``name``, a different number for each row, even where rows are equal or have no id.

    The rows are stored with their numbers, since Spark could number them otherwise when it reads them again.
    """
    return materialize(rows.withColumn(name, F.monotonically_increasing_id()), "numbered")


def with_offsets(rows: DataFrame, key: str, order: str, amount: Column, name: str, ties: tuple[str, ...] = ()) -> DataFrame:
    """Adds ``name``: the sum of ``amount`` over the rows of the same ``key`` that come before.

    Rows are dealt into hashed buckets, about as many as the root of their number.
    Each bucket is summed on its own and starts where the buckets before it end, so no
    task ever holds a whole key.  Rows are in an order that depends on ``order`` alone,
    and on ``ties`` where that is equal; ``key`` must not be null, and ``rows`` should be stored since they are read three times.
    """
    buckets = max(1, math.isqrt(rows.count()))
    rows = rows.withColumns({"_amount": amount.cast("long"), "_bucket": F.pmod(F.xxhash64(order), F.lit(buckets))})
    before = Window.partitionBy(key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy(key, "_bucket").agg(F.sum("_amount").alias("_sum")).select(
        key, "_bucket", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_start"))
    inside = Window.partitionBy(key, "_bucket").orderBy(order, *ties).rowsBetween(Window.unboundedPreceding, -1)
    offset = F.col("_start") + F.coalesce(F.sum("_amount").over(inside), F.lit(0))
    return rows.join(starts, [key, "_bucket"]).withColumn(name, offset).drop("_amount", "_bucket", "_start")
