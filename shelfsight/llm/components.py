"""Connected components of a large graph by alternating star contractions.

Each round rewires edges towards the smallest neighbour with grouped minima and
one join, and is written to the shared folder, so lineage stays short and a lost
executor costs at most one round.  Labels and edges never pass through the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Maps every ``a`` or ``b`` of ``edges`` that isn't the smallest of its component to that ``root``.

    Returns (node, root).  Self-loops, repeated edges and nulls are ignored.
    """
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges, before = materialize(edges, "edges"), None
    while True:
        state = edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()
        if state == before or not state[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
        # Every larger neighbour of a node moves to the node's smallest neighbour.
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        # Stored, so that the join has a shuffle of its own and can split a node with very many neighbours.
        least = materialize(both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("root")), "least")
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b"))
        # Then a node and its smaller neighbours all move to the smallest of them.
        large = materialize(large.distinct(), "edges")
        least = materialize(large.groupBy("a").agg(F.min("b").alias("root")), "least")
        small = large.join(least, "a").where("b <> root").select(F.col("b").alias("a"), F.col("root").alias("b"))
        edges = materialize(small.unionAll(least.select("a", F.col("root").alias("b"))).distinct(), "edges")
