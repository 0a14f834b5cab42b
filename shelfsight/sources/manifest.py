"""The landing manifest: reconciliation of declared rows and once-per-file loading."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from ..schema import RAW_COLUMNS
from ..session import materialize

# Files loaded per round of the incremental ingest: None loads every pending
# file in one round, so the landed rows are scanned once per run.  The list
# of chosen files is written to the scratch area, never held on the driver.
FILES_PER_ROUND: int | None = None


def reconcile(manifest: DataFrame, row_sources: list[DataFrame], lines: DataFrame | None) -> DataFrame:
    """Per manifest file: landings, declared rows of its latest landing, rows received, status."""
    latest = manifest.groupBy("source_file").agg(
        F.count(F.lit(1)).cast("bigint").alias("landings"),
        F.max(F.struct("landed_at", "landing_id", "declared_rows")).alias("_latest"))
    received = [s.select("source_file") for s in row_sources]
    if lines is not None:
        received.append(lines.where(F.col("line_no") != 1).select("source_file"))
    actual = received[0]
    for r in received[1:]:
        actual = actual.unionByName(r)
    counts = actual.groupBy("source_file").agg(F.count(F.lit(1)).cast("bigint").alias("actual_rows"))
    joined = latest.join(counts, on="source_file", how="left")
    declared = F.col("_latest.declared_rows").cast("bigint")
    actual_rows = F.coalesce(F.col("actual_rows"), F.lit(0).cast("bigint"))
    status = (F.when(declared.isNull(), F.lit("undeclared"))
              .when(declared == actual_rows, F.lit("match")).otherwise(F.lit("mismatch")))
    return joined.select("source_file", "landings", declared.alias("declared_rows"),
                         actual_rows.alias("actual_rows"), status.alias("status"))


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def first_landings(manifest: DataFrame) -> DataFrame:
    """The first landing of each file (a relanded file keeps its first landing)."""
    first = manifest.groupBy("source_file").agg(
        F.min(F.struct("landed_at", "landing_id")).alias("_first"))
    return first.select("source_file", F.col("_first.landed_at").alias("first_landed_at"),
                        F.col("_first.landing_id").alias("landing_id"))


def ingest_round(spark: SparkSession, manifest: DataFrame, rows: DataFrame, table_path: str,
                 ledger_path: str, max_files: int | None = FILES_PER_ROUND) -> int:
    """Load not-yet-loaded files (up to ``max_files``), oldest landing first; returns files loaded.

    Rows are written into the table partitioned by source_file with dynamic
    partition overwrite, so replaying a round after a failure rewrites the
    same partitions instead of appending twice; the ledger entry is appended
    only after the rows are safely written.  Files whose rows do not exist
    are not loaded.
    """
    ledger = _read_or_none(spark, ledger_path)
    candidates = first_landings(manifest).join(
        rows.select("source_file").distinct(), on="source_file", how="left_semi")
    if ledger is not None:
        candidates = candidates.join(ledger.select("source_file"), on="source_file", how="left_anti")
    ordered = candidates.orderBy("first_landed_at", "landing_id")
    chosen = materialize(ordered if max_files is None else ordered.limit(max_files), "ingest-round")
    n_files = chosen.count()
    if not n_files:
        return 0
    loaded = rows.join(chosen.select("source_file"), on="source_file", how="left_semi")
    # Brought together by file, large files in several parts, so that no task sorts many rows and few files are written.
    (loaded.select(*RAW_COLUMNS).hint("rebalance", "source_file").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("source_file").parquet(table_path))
    written = spark.read.parquet(table_path).join(
        chosen.select("source_file"), on="source_file", how="left_semi")
    counts = written.groupBy("source_file").agg(F.count(F.lit(1)).cast("bigint").alias("rows_loaded"))
    entries = chosen.join(counts, on="source_file", how="left").select(
        "source_file", "first_landed_at",
        F.coalesce("rows_loaded", F.lit(0).cast("bigint")).alias("rows_loaded"))
    entries.write.mode("append").parquet(ledger_path)
    return n_files


def ingest_all(spark: SparkSession, manifest: DataFrame, rows: DataFrame, table_path: str,
               ledger_path: str, max_files: int | None = FILES_PER_ROUND) -> DataFrame:
    """Run rounds until every landed file with rows is loaded; returns the ledger."""
    while ingest_round(spark, manifest, rows, table_path, ledger_path, max_files):
        pass
    return spark.read.parquet(ledger_path).select("source_file", "first_landed_at", "rows_loaded")


# Reference SQL (DuckDB dialect): declared against received rows per manifest file.
MANIFEST_RECONCILIATION_SQL = """
WITH latest AS (
  SELECT source_file, count(*) OVER (PARTITION BY source_file) AS landings, declared_rows,
         row_number() OVER (PARTITION BY source_file ORDER BY landed_at DESC, landing_id DESC) AS rn
  FROM file_manifest),
received AS (
  SELECT source_file FROM store_txn UNION ALL SELECT source_file FROM txn_arrivals
  UNION ALL SELECT source_file FROM landing_lines WHERE line_no <> 1),
actual AS (SELECT source_file, count(*) AS n FROM received GROUP BY source_file)
SELECT l.source_file, CAST(l.landings AS BIGINT) AS landings, CAST(l.declared_rows AS BIGINT) AS declared_rows,
       CAST(coalesce(a.n, 0) AS BIGINT) AS actual_rows,
       CASE WHEN l.declared_rows IS NULL THEN 'undeclared'
            WHEN l.declared_rows = coalesce(a.n, 0) THEN 'match' ELSE 'mismatch' END AS status
FROM latest l LEFT JOIN actual a ON a.source_file = l.source_file
WHERE l.rn = 1
"""

# Reference SQL: files loaded once each, with their first landing and row count.
FILE_INGEST_SQL = """
WITH rows AS (SELECT source_file FROM store_txn UNION ALL SELECT source_file FROM txn_arrivals),
counts AS (SELECT source_file, count(*) AS n FROM rows GROUP BY source_file),
first AS (SELECT source_file, min(landed_at) AS first_landed_at FROM file_manifest GROUP BY source_file)
SELECT f.source_file, CAST(f.first_landed_at AS TIMESTAMP) AS first_landed_at,
       CAST(c.n AS BIGINT) AS rows_loaded
FROM first f JOIN counts c ON c.source_file = f.source_file
"""
