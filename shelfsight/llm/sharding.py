"""Divides documents into shards of nearly equal bytes, keeping equal texts together.

The groups of equal texts are numbers to partition, by Karmarkar and Karp's
differencing: the two partial partitions with the largest spread are combined
again and again, the fullest subset of one with the emptiest of the other.

A corpus has more groups than one task should hold.  Tasks first difference hashed
chunks of groups into bundles, level by level, until a bounded number of bundles is
left to be differenced at once.  One chunk stays unbundled, so that small groups
remain to even out the end.

Null texts count as empty, so they share a shard with empty texts.  Repeated rows
are equal texts.  A group larger than an even share gets a shard mostly to itself.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import materialize
from ..sources.tables import read_table
from .numbering import with_offsets

SHARDS = 16
CHUNK = 1024
#: Bundles that are differenced at once in the end.
TOP = 4096


def _members(tree: object) -> Iterator[int]:
    stack = [tree]
    while stack:
        node = stack.pop()
        if isinstance(node, tuple):
            stack.extend(node)
        elif node is not None:
            yield node


def difference(sizes: list[int], ways: int) -> list[int]:
    """Assigns each size to one of ``ways`` subsets with nearly equal sums."""
    empty = [(0, None)] * (ways - 1)
    # A partial partition: its subsets from full to empty, each a sum and a tree of members.
    heap = [(-size, i, [(size, i), *empty]) for i, size in enumerate(sizes)]
    heapq.heapify(heap)
    count = len(heap)
    while len(heap) > 1:
        full, other = heapq.heappop(heap)[2], heapq.heappop(heap)[2]
        joined = sorted(((a + b, (x, y) if x is not None and y is not None else y if x is None else x)
                         for (a, x), (b, y) in zip(full, reversed(other))), key=lambda subset: -subset[0])
        count += 1
        heapq.heappush(heap, (joined[-1][0] - joined[0][0], count, joined))
    out = [0] * len(sizes)
    for way, (_, tree) in enumerate(heap[0][2] if heap else []):
        for member in _members(tree):
            out[member] = way
    return out


def _bundler(ways: int):
    def bundle(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values(["size", "id"], ascending=False)
        return part.assign(parent=part["chunk"] * ways + difference(part["size"].tolist(), ways))[["id", "size", "parent"]]
    return bundle


def assign_groups(groups: DataFrame, shards: int = SHARDS, chunk: int = CHUNK, top: int = TOP) -> DataFrame:
    """Maps every ``id`` of (id, size) to its ``shard``."""
    levels, fine, items, count = [], None, groups, groups.count()
    while count > top:
        chunks = math.ceil(count / chunk)
        ways = max(shards, math.ceil(top / 2 / chunks))
        dealt = items.withColumn("chunk", F.pmod(F.xxhash64("id"), F.lit(chunks)))
        if fine is None:
            fine = dealt.where("chunk = 0").select("id", "size")
            dealt = dealt.where("chunk > 0")
        kind = items.schema["id"].dataType.simpleString()
        level = materialize(dealt.groupBy("chunk").applyInPandas(_bundler(ways), f"id {kind}, size long, parent long"), "bundles")
        levels.append(level)
        items = level.groupBy("parent").agg(F.sum("size").alias("size")).withColumnRenamed("parent", "id")
        count = items.count()

    spark = groups.sparkSession
    bundles = [(0, *row) for row in items.select("id", "size").orderBy("id").collect()]
    singles = [(1, *row) for row in fine.orderBy("id").collect()] if fine is not None else []
    rows = bundles + singles
    placed = list(zip(rows, difference([size for _, _, size in rows], shards)))

    def table(kind: int, id_type: str) -> DataFrame:
        return spark.createDataFrame([(bytes(i) if isinstance(i, bytearray) else i, shard) for (k, i, _), shard in placed if k == kind],
                                     f"id {id_type}, shard int")

    out = table(0, items.schema["id"].dataType.simpleString())
    for level in reversed(levels):
        out = level.join(out.withColumnRenamed("id", "parent"), "parent").select("id", "shard")
    return out if fine is None else out.unionAll(table(1, groups.schema["id"].dataType.simpleString()))


def shard_documents(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Per document: doc_id, size in bytes plus one, text_crc32, shard, and slot, its place in the shard from 0."""
    text = F.coalesce("text", F.lit(""))
    rows = materialize(docs.select(
        F.col("doc_id").cast("long"), (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.unhex(F.sha2(text, 256)).alias("id")), "sizes")
    groups = materialize(rows.groupBy("id").agg(F.sum("size").alias("size")), "groups")
    placed = materialize(rows.join(assign_groups(groups, shards), "id").drop("id"), "placed")
    return with_offsets(placed, "shard", "doc_id", F.lit(1), "slot")


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Puts all documents into 16 shards of nearly equal bytes."""
    placed = shard_documents(read_table(spark, data_dir, "documents"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
