"""Streaming jobs over landed transaction files.

Each job reads a landed table as a file stream -- ``source`` is a (folder,
name pattern) pair that matches files or folders of files, which are read in
landing order -- keeps its progress in a checkpoint folder, and writes
through an exactly-once or idempotent sink.  ``run_available`` drains what
has landed so far (``availableNow``) and stops; running it again with the
same checkpoint resumes where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.parsing import parse_date
from ..functions.rules import violations
from ..operators.validation import parse_and_flag
from ..plans.modelling import FrozenState, score_raw
from ..schema import RAW_COLUMNS
from ..sources.keyed_table import KeyedTable


# A micro-batch takes files until they reach this size, so that a table in many small files needs few batches.
BATCH_BYTES = 1 << 30


def read_stream(spark: SparkSession, folder: str, pattern: str = "*.parquet",
                batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Landed Parquet tables of ``folder`` whose names match ``pattern``, as a stream of raw rows.

    A table is one file or a folder of files.
    """
    # Braces make even a plain name a pattern, which may then stand for a file.
    tables = f"{folder.rstrip('/')}/{{{pattern}}}"
    schema = spark.read.parquet(tables).schema
    stream = spark.readStream.schema(schema).option("maxBytesPerTrigger", batch_bytes).parquet(tables)
    return stream.select(*RAW_COLUMNS).withColumn("loaded_at", F.col("loaded_at").cast("timestamp"))


def run_available(writer) -> None:
    """Start a stream writer with the available-now trigger and wait for it to drain."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def validated(raw_stream: DataFrame) -> DataFrame:
    """Parsed, flagged rows with their sorted rule violations (stateless)."""
    with_rules = raw_stream.withColumn("violations", violations())
    return parse_and_flag(with_rules, extra=["violations"])


def validate_to_table(spark: SparkSession, source: tuple[str, str], table: str,
                      checkpoint: str) -> DataFrame:
    """Append every landed row, parsed and flagged, to the validated raw table."""
    out = validated(read_stream(spark, *source))
    run_available(out.writeStream.format("parquet").option("path", table)
                  .option("checkpointLocation", checkpoint).outputMode("append"))
    return spark.read.parquet(table)


def daily_revenue(spark: SparkSession, source: tuple[str, str], table: str,
                  checkpoint: str) -> DataFrame:
    """Running revenue per sale day; late rows update their day's totals.

    The running totals live in the stream's state (one entry per sale day,
    no watermark, so arbitrarily late rows still count).  Each micro-batch
    overwrites the daily table with the complete current totals, which is
    idempotent if a batch is replayed.
    """
    raw = read_stream(spark, *source)
    days = raw.select(parse_date("transaction_date").alias("sale_day"), "total_spent").where(
        F.col("sale_day").isNotNull() & F.col("total_spent").isNotNull())
    totals = days.groupBy("sale_day").agg(F.count(F.lit(1)).cast("bigint").alias("rows"),
                                         F.sum("total_spent").alias("revenue"))

    def publish(batch: DataFrame, _epoch: int) -> None:
        batch.write.mode("overwrite").parquet(table)

    run_available(totals.writeStream.outputMode("complete").foreachBatch(publish)
                  .option("checkpointLocation", checkpoint))
    return spark.read.parquet(table)


def upsert_stream(spark: SparkSession, source: tuple[str, str], table: KeyedTable,
                  checkpoint: str) -> DataFrame:
    """Merge each micro-batch of arriving records into the keyed table."""
    def merge(batch: DataFrame, _epoch: int) -> None:
        table.merge(batch)

    run_available(read_stream(spark, *source).writeStream.foreachBatch(merge)
                  .option("checkpointLocation", checkpoint))
    return table.read()


def score_to_table(spark: SparkSession, source: tuple[str, str], state: FrozenState, table: str,
                   checkpoint: str) -> DataFrame:
    """Score arriving rows with a frozen model and statistics; checkpointed append."""
    scored = score_raw(read_stream(spark, *source), state)
    run_available(scored.writeStream.format("parquet").option("path", table)
                  .option("checkpointLocation", checkpoint).outputMode("append"))
    return spark.read.parquet(table)


def _daily_revenue_sql() -> str:
    from ..operators.validation import DATE_PARSE_SQL
    return f"""
SELECT sale_day, CAST(count(*) AS BIGINT) AS rows, sum(total_spent) AS revenue
FROM (SELECT {DATE_PARSE_SQL} AS sale_day, total_spent FROM store_txn)
WHERE sale_day IS NOT NULL AND total_spent IS NOT NULL
GROUP BY sale_day
"""


# Reference SQL (DuckDB dialect): the final daily revenue table of the stream over store_txn.
DAILY_REVENUE_SQL = _daily_revenue_sql()
