"""Places in a sorted order, without sorting a whole group in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize


def numbered_in_order(rows: DataFrame, group: str, order: list[Column], name: str) -> DataFrame:
    """Adds ``name``: each row's place within its group, from 0.

    Rows are divided into ranges of (group, order), which are stored so that they stay as they are.  Each range
    is numbered on its own and starts where the group's earlier ranges end.
    """
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranges = materialize(rows.repartitionByRange(parts, group, *order).withColumn("_range", F.spark_partition_id()), "ranges")
    earlier = Window.partitionBy(group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranges.groupBy(group, "_range").agg(F.count("*").alias("_rows")).select(
        group, "_range", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_start"))
    inside = F.row_number().over(Window.partitionBy(group, "_range").orderBy(*order)) - 1
    return ranges.join(starts, [group, "_range"]).withColumn(name, (F.col("_start") + inside).cast("int")).drop("_range", "_start")
