"""Prepares a training corpus: filters, near-duplicate removal, decontamination, mixing and sharding.

Each stage is a function of (spark, docs, data_dir).  Every stage but the last returns
the columns of ``documents``; ``run`` writes each result to the shared folder and reads it
back as the next stage's input, so a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfsight.llm import decontamination, mixing, sharding, simhash, toxicity
from shelfsight.llm.numbering import numbered
from shelfsight.session import materialize
from shelfsight.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity classifier does not reject."""
    labels = read_table(spark, data_dir, "labels").where(~toxicity.held_out())
    return toxicity.drop_toxic(docs, toxicity.fit(docs, labels))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One row of each group of near duplicates: the one with the smallest id.

    Rows with equal ids are told apart by their texts; rows without an id stay only if no other in the group has one.
    """
    rows = numbered(docs, "_row")
    groups = simhash.near_duplicate_groups(rows.select(F.col("_row").alias("doc_id"), "text"))
    order = F.struct(F.col("doc_id").isNull(), "doc_id", F.xxhash64("text").alias("digest"), "_row")
    kept = (rows.select("_row", order.alias("order")).join(groups.select(F.col("doc_id").alias("_row"), "component_id"), "_row")
            .groupBy("component_id").agg(F.min("order").alias("first")).select(F.col("first._row").alias("_row")))
    return rows.join(kept.hint("shuffle_hash"), "_row", "left_semi").select(docs.columns)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without any passage of a benchmark item."""
    return decontamination.decontaminate(docs, read_table(spark, data_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The words of each source in proportion to its weight."""
    return mixing.mixed_documents(docs)


def deal_shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Every document's shard and place in it, shards being nearly equal in bytes."""
    return sharding.shard_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_text),
    ("source mix", mix_to_weights),
    ("sharding", deal_shards),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the ``documents`` table."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
