"""Exact inner-product search by exhaustive term-at-a-time accumulation.

Vectors are sparse rows of integer weights by term (dimension).  For each term,
every query that has it adds its weight times the term's column of candidates to a
dense score array; no bound or index skips a candidate.  Queries and candidates are
dealt into blocks, each pair of blocks is scored in one task, and the best ``k`` of
every block are merged per query.  Scores are kept for a bounded tile at a time.

Vectors that are null or hold null, NaN or infinite components take no part; shorter
vectors count as zero in the dimensions they lack.  Ties go to the smaller id, and equal
vectors are separate candidates.  Sums are 64-bit integers.  Rows without an id take no part.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import materialize
from ..sources.tables import read_table

TOP = 5
QUERY_STRIDE = 50
SCALE = 256
#: Most vectors in a block, and candidates scored at a time.
BLOCK = 65_536
TILE = 4_096
TASKS = 64


def _dense(vectors: pd.Series, width: int) -> np.ndarray:
    out = np.zeros((len(vectors), width), np.int64)
    for i, v in enumerate(vectors):
        out[i, : len(v)] = v
    return out


def accumulate(queries: np.ndarray, postings: np.ndarray) -> np.ndarray:
    """Scores of all candidates for all queries; ``postings`` has a row of candidate weights for each term."""
    scores = np.zeros((len(queries), postings.shape[1]), np.int64)
    for term, weights in enumerate(postings):
        having = np.flatnonzero(queries[:, term])
        if len(having) and weights.any():
            scores[having] += queries[having, term, None] * weights
    return scores


def best_of_block(queries: pd.DataFrame, candidates: pd.DataFrame, top: int) -> pd.DataFrame:
    """The ``top`` candidates of a block for each query, by score and then by id."""
    candidates = candidates.sort_values("vec_id")
    ids, width = candidates["vec_id"].to_numpy(), int(max(map(len, [*queries["weights"], *candidates["weights"]]), default=0))
    postings = np.ascontiguousarray(_dense(candidates["weights"], width).T)
    found = []
    for q in range(0, len(queries), 256):
        part = queries.iloc[q: q + 256]
        rows = _dense(part["weights"], width)
        for c in range(0, len(ids), TILE):
            scores, tile = accumulate(rows, postings[:, c: c + TILE]), ids[c: c + TILE]
            # One more than asked for, since the query itself may be among them.
            place = max(0, len(tile) - top - 1)
            least = np.partition(scores, place, axis=1)[:, place]
            for query, row, low in zip(part["vec_id"], scores, least):
                at = np.flatnonzero(row >= low)
                at = at[tile[at] != query]
                at = at[np.argsort(-row[at], kind="stable")[:top]]
                found += zip([query] * len(at), tile[at].tolist(), row[at].tolist())
    return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])


def top_candidates(queries: DataFrame, candidates: DataFrame, top: int = TOP, tasks: int = TASKS) -> DataFrame:
    """Per query: query_id, rank from 1, vec_id and score, from (vec_id, weights) rows of integers."""
    n_queries, n_candidates = queries.count(), candidates.count()
    size = min(BLOCK, max(TILE // 4, math.ceil(n_candidates / tasks)))
    q_blocks, c_blocks = max(1, math.ceil(n_queries / BLOCK)), max(1, math.ceil(n_candidates / size))
    bucket = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = queries.select("vec_id", "weights", bucket(q_blocks).cast("int").alias("q"), every(c_blocks).alias("c"))
    right = candidates.select("vec_id", "weights", every(q_blocks).alias("q"), bucket(c_blocks).cast("int").alias("c"))
    found = left.groupBy("q", "c").cogroup(right.groupBy("q", "c")).applyInPandas(
        lambda a, b: best_of_block(a, b, top), "query_id long, vec_id long, score long")
    best = F.slice(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("low"), "vec_id", "score"))), 1, top)
    merged = found.groupBy("query_id").agg(best.alias("best")).select("query_id", F.posexplode("best").alias("place", "hit"))
    return merged.select("query_id", (F.col("place") + 1).alias("rank"), "hit.vec_id", "hit.score")


def integer_weights(vectors: DataFrame, scale: int = SCALE, keep: Sequence[Column] = ()) -> DataFrame:
    """(vec_id, weights) with floor(scale * component), and the columns ``keep``, without unusable vectors."""
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    usable = F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & ~F.exists("embedding", bad)
    return vectors.where(usable).select(F.col("vec_id").cast("long"), F.transform(
        "embedding", lambda x: F.floor(x.cast("double") * scale)).alias("weights"), *keep)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five highest-scoring other vectors for every vector whose id is divisible by 50."""
    vectors = materialize(integer_weights(read_table(spark, data_dir, "embeddings")), "weights")
    return top_candidates(vectors.where(F.col("vec_id") % QUERY_STRIDE == 0), vectors)
