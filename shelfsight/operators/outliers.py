"""Interquartile-range outlier bounds per group, exact and approximate."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize

# Width of the fences in interquartile ranges.
IQR_FACTOR = 1.5
# Accuracy of the approximate quantile sketch (relative rank error 1 / accuracy).
APPROX_ACCURACY = 10000


def _bounds(q1: F.Column, q3: F.Column, k: float) -> tuple[F.Column, F.Column]:
    iqr = q3 - q1
    return q1 - F.lit(k) * iqr, q3 + F.lit(k) * iqr


def exact_quantiles(df: DataFrame, value: str, by: str, probabilities: list[float]) -> DataFrame:
    """Exact, linearly interpolated quantiles per group, without gathering a group in one task.

    For probability p over a group of n values, the quantile sits at 0-based
    position p x (n - 1) of the sorted values, interpolating between the
    values at its floor and ceiling ranks.

    1. Distinct (group, value) pairs are counted (combined map-side, so a
       value repeated a billion times is one row).
    2. The pairs are range-partitioned on (group, value): every task holds a
       contiguous, size-bounded run, even when one group holds most pairs.
       The partitioned pairs are written once so the ranges stay fixed.
    3. A small table of rows per (group, partition) gives each partition the
       rank at which its run of the group starts.
    4. Within a partition a running count gives each value its rank span;
       only the values covering the needed ranks are kept and combined.
    """
    spark = df.sparkSession
    counts = (df.where(F.col(value).isNotNull() & ~F.isnan(F.col(value)))
              .groupBy(by, value).agg(F.count(F.lit(1)).alias("_c")))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = materialize(counts.repartitionByRange(parts, by, value)
                         .withColumn("_part", F.spark_partition_id()), "quantile-runs")
    per_part = ranged.groupBy(by, "_part").agg(F.sum("_c").alias("_part_rows"))
    earlier = Window.partitionBy(by).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select(
        by, "_part",
        F.coalesce(F.sum("_part_rows").over(earlier), F.lit(0)).alias("_offset"),
        F.sum("_part_rows").over(Window.partitionBy(by)).alias("_n"))
    running = Window.partitionBy("_part", by).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    spans = (ranged.join(offsets, on=[by, "_part"])
             .withColumn("_end", F.col("_offset") + F.sum("_c").over(running))
             .withColumn("_start", F.col("_end") - F.col("_c")))
    picks, finals = [], []
    for i, p in enumerate(probabilities):
        pos = F.lit(p) * (F.col("_n") - 1)
        lo, hi = F.floor(pos), F.ceil(pos)
        covers_lo = (F.col("_start") <= lo) & (lo < F.col("_end"))
        covers_hi = (F.col("_start") <= hi) & (hi < F.col("_end"))
        picks += [F.max(F.when(covers_lo, F.col(value))).alias(f"_lo{i}"),
                  F.max(F.when(covers_hi, F.col(value))).alias(f"_hi{i}"),
                  F.max(pos - lo).alias(f"_frac{i}")]
        finals.append((F.col(f"_lo{i}") + F.col(f"_frac{i}") * (F.col(f"_hi{i}") - F.col(f"_lo{i}")))
                      .alias(f"q{i}"))
    needed = None
    for p in probabilities:
        pos = F.lit(p) * (F.col("_n") - 1)
        test = ((F.col("_start") <= F.ceil(pos)) & (F.floor(pos) < F.col("_end")))
        needed = test if needed is None else (needed | test)
    chosen = spans.where(needed).groupBy(by).agg(F.max("_n").cast("bigint").alias("rows"), *picks)
    return chosen.select(by, "rows", *finals)


def exact_bounds(df: DataFrame, value: str, by: str, k: float = IQR_FACTOR) -> DataFrame:
    """Per group: exact interpolated quartiles (position p x (n - 1)) and the fences.

    Built on :func:`exact_quantiles`, so no task ever holds a whole group.
    Groups whose values are all null have no row.
    """
    q = exact_quantiles(df, value, by, [0.25, 0.75])
    lower, upper = _bounds(F.col("q0"), F.col("q1"), k)
    return q.select(by, "rows", F.col("q0").alias("q1"), F.col("q1").alias("q3"),
                    lower.alias("lower"), upper.alias("upper"))


def approx_bounds(df: DataFrame, value: str, by: str, k: float = IQR_FACTOR,
                  accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """Per group: quartiles from a mergeable quantile sketch, and the fences."""
    q = df.groupBy(by).agg(
        F.percentile_approx(F.col(value), [0.25, 0.75], accuracy).alias("_q"),
        F.count(F.lit(1)).cast("bigint").alias("rows"))
    lower, upper = _bounds(F.col("_q")[0], F.col("_q")[1], k)
    return q.select(by, "rows", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("q3"),
                    lower.alias("lower"), upper.alias("upper"))


def flag_outliers(df: DataFrame, bounds: DataFrame, value: str, by: str) -> DataFrame:
    """Each row with its group's fences and is_outlier (strictly outside them).

    The fences (one row per group) are written once before the join, so the
    planner broadcasts them by their real size and the rows are not shuffled
    by group.
    """
    fences = materialize(bounds.select(by, "lower", "upper"), "outlier-fences")
    joined = df.join(fences, on=by, how="left")
    v = F.col(value)
    return joined.withColumn("is_outlier", F.coalesce((v < F.col("lower")) | (v > F.col("upper")),
                                                      F.lit(False)))


def apply_outlier_action(df: DataFrame, bounds: DataFrame, value: str, by: str,
                         action: str = "flag") -> DataFrame:
    """Handle values outside their group's fences: ``flag`` them, ``clip`` them to the
    fences, or ``drop`` their rows.  Bounds, is_outlier and the original rows
    are kept for ``flag``; ``clip`` and ``drop`` return the input columns only.
    """
    flagged = flag_outliers(df, bounds, value, by)
    if action == "flag":
        return flagged
    if action == "clip":
        v = F.col(value)
        clipped = F.when(v < F.col("lower"), F.col("lower")).when(v > F.col("upper"), F.col("upper")).otherwise(v)
        return flagged.withColumn(value, clipped).select(*df.columns)
    if action == "drop":
        return flagged.where(~F.col("is_outlier")).select(*df.columns)
    raise ValueError(f"unknown outlier action {action!r}; use flag, clip or drop")


def _outlier_sql() -> str:
    from ..plans.cleaning import CLEANING_STAGES_SQL
    return CLEANING_STAGES_SQL + """
, q AS (SELECT category, quantile_cont(total_spent, 0.25) AS q1, quantile_cont(total_spent, 0.75) AS q3
        FROM clean GROUP BY category)
SELECT c.transaction_id, c.category, c.total_spent, q.q1 - 1.5 * (q.q3 - q.q1) AS lower,
       q.q3 + 1.5 * (q.q3 - q.q1) AS upper,
       c.total_spent < q.q1 - 1.5 * (q.q3 - q.q1) OR c.total_spent > q.q3 + 1.5 * (q.q3 - q.q1) AS is_outlier
FROM clean c JOIN q ON c.category = q.category
"""


# Reference SQL (DuckDB dialect): exact interquartile outlier flags per category of the clean table.
OUTLIER_FLAGS_SQL = _outlier_sql()
