"""Finds secrets in every version of every file, scanning each content only once.

Texts are addressed by their SHA-256.  A ledger in a shared folder records which
content was scanned by which version of which rule.  A run hashes all texts, scans
only the (content, rule version) pairs that the ledger lacks, appends them, and joins
the findings back to every row with that content.  Raising a rule's version scans
everything again with that rule alone.

Null texts count as empty.  Rows without a doc_id are left out, since nothing could
name them.  Repeated rows each get the findings of their content.  Positions are
characters (code points) from the start of the whole text, ends exclusive.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import materialize, scratch_path
from ..sources.tables import read_table
from .words import pieces


@dataclass(frozen=True)
class Rule:
    """``pattern``'s matches count if group ``group`` has at least ``least`` characters."""

    kind: str
    version: int
    pattern: str
    group: int
    least: int


RULES = (
    Rule("assign", 1, r"(?i:(password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 2, 6),
    Rule("access", 1, r"AKIA[A-Z0-9]{16,}", 0, 20),
    Rule("hex", 1, r"[0-9a-f]{24,}", 0, 24),
)

LEDGER_SCHEMA = "blob binary, kind string, version int, spans array<struct<start:long,end:long>>"


def find_spans(rule: Rule, text: str) -> list[tuple[int, int]]:
    return [m.span() for m in re.finditer(rule.pattern, text, re.ASCII) if m.end(rule.group) - m.start(rule.group) >= rule.least]


def _read_ledger(spark: SparkSession, ledger: str) -> DataFrame:
    try:
        return spark.read.schema(LEDGER_SCHEMA).parquet(ledger)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], LEDGER_SCHEMA)


def scan_versions(versions: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Per row with a doc_id: doc_id, ``blob`` (its content's SHA-256) and ``spans`` of (start, end, kind), sorted.

    ``ledger`` is a folder that all executors reach; it is created on first use and only appended to.
    """
    spark = versions.sparkSession
    by_kind = {r.kind: r for r in rules}
    address = F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256))
    versions = versions.where("doc_id is not null").select("doc_id", "text")
    paths = materialize(versions.select("doc_id", address.alias("blob")), "paths")
    wanted = F.array(*[F.struct(F.lit(r.kind).alias("kind"), F.lit(r.version).alias("version")) for r in rules])
    unseen = (paths.groupBy("blob").agg(F.min("doc_id").alias("doc_id")).select("blob", "doc_id", F.inline(wanted))
              .join(_read_ledger(spark, ledger).select("blob", "kind", "version"), ["blob", "kind", "version"], "left_anti")
              .groupBy("blob", "doc_id").agg(F.collect_set("kind").alias("kinds")))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for b in batches for p in pieces(b, "text")):
            rows = []
            for blob, text, kinds in zip(part.column("blob").to_pylist(), part.column("text").to_pylist(), part.column("kinds").to_pylist()):
                rows += [(blob, kind, by_kind[kind].version, [{"start": s, "end": e} for s, e in find_spans(by_kind[kind], text or "")])
                         for kind in kinds]
            blobs, kinds, numbers, spans = zip(*rows)
            yield pa.RecordBatch.from_arrays([
                pa.array(blobs, pa.binary()), pa.array(kinds, pa.string()), pa.array(numbers, pa.int32()),
                pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))], ["blob", "kind", "version", "spans"])

    # The small side is the one held in memory; texts are streamed past it.
    texts = versions.join(unseen.hint("shuffle_hash"), "doc_id").where(address == F.col("blob")).select("blob", "text", "kinds")
    texts.mapInArrow(scan, LEDGER_SCHEMA).write.mode("append").parquet(ledger)

    order = F.array(*[F.lit(r.kind) for r in rules])
    current = F.array_contains(wanted, F.struct("kind", "version"))
    found = (_read_ledger(spark, ledger).where(current & (F.size("spans") > 0)).select("blob", "kind", F.inline("spans"))
             .groupBy("blob").agg(F.array_sort(F.collect_set(F.struct("start", F.array_position(order, F.col("kind")).alias("rank"), "end", "kind"))).alias("spans")))
    none = F.expr("cast(array() as array<struct<start:bigint,rank:bigint,end:bigint,kind:string>>)")
    return paths.join(found, "blob", "left").select("doc_id", "blob", F.coalesce("spans", none).alias("spans"))


def span_text(spans: Column) -> Column:
    """Writes spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secrets_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, digest and list of the secrets in every document, with a ledger of its own."""
    found = scan_versions(read_table(spark, data_dir, "documents"), scratch_path(spark, "secret-ledger"))
    counts = [F.expr(f"size(filter(spans, s -> s.kind = '{r.kind}'))").cast("long").alias(f"n_{r.kind}") for r in RULES]
    text = span_text(F.col("spans"))
    return found.select("doc_id", *counts, F.sha2(text, 256).alias("base_sha256"), text.alias("spans"))
