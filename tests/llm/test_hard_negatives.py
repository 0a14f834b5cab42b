import numpy as np
import pytest

from shelfsight.llm import hard_negatives
from shelfsight.llm.hard_negatives import mine_hard_negatives, packed_scores

SCHEMA = "vec_id long, embedding array<float>, label int, anchor string"


@pytest.mark.parametrize("largest", [1, 150, 10**5, 2**31 - 1])
def test_packed_scores_equal_plain_products(largest):
    rng = np.random.default_rng(1)
    for n in (0, 1, 7, 2500):
        anchors, rows = (rng.integers(-largest, largest + 1, (m, 9)) for m in (5, n))
        expected = [[sum(int(x) * int(y) for x, y in zip(a, r)) for r in rows] for a in anchors]
        got = packed_scores(anchors, rows)
        assert got.shape == (5, n)
        assert all((int(g) - e) % 2**64 == 0 for row, wanted in zip(got, expected) for g, e in zip(row, wanted))


def brute_force(vectors):
    usable = {i: ([int(np.floor(256 * np.float64(np.float32(x)))) for x in v], y) for i, v, y in vectors
              if v is not None and y is not None and all(x is not None and np.isfinite(x) for x in v)}
    dot = lambda a, b: sum(x * y for x, y in zip(a, b))
    out = set()
    for a, (v, y) in usable.items():
        if a % 10:
            continue
        scored = sorted((-dot(v, w), i, z) for i, (w, z) in usable.items())
        for p, i, _ in [s for s in scored if s[2] == y and s[1] != a][:5]:
            fits = [(n, j) for n, j, z in scored if z != y and 30 * -p <= 100 * -n <= 90 * -p][:10]
            out |= {(a, i, rank, j, -p, -n) for rank, (n, j) in enumerate(fits, 1)}
    return out


@pytest.mark.parametrize("block_bytes", [16 << 20, 2000])
def test_negatives_match_sorting_all_scores(spark, block_bytes, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK_BYTES", block_bytes)
    rng = np.random.default_rng(3)
    vectors = rng.normal(0.1, 0.3, (240, 6)).astype("float32").tolist()
    vectors[60:100] = [vectors[0]] * 40  # ties
    vectors[20], vectors[30], vectors[40], vectors[50], vectors[7] = None, [], [0.5], [float("inf")] * 6, [None, 0.1]
    rows = [(i, v, None if i % 17 == 5 else int(rng.integers(3))) for i, v in enumerate(vectors)]
    df = spark.createDataFrame([(*r, "other") for r in rows], SCHEMA).repartition(3)
    got = mine_hard_negatives(df, "vec_id % 10 = 0").collect()
    expected = brute_force(rows)
    assert len(got) == len(expected) > 200 and {tuple(r) for r in got} == expected
    assert got[0].__fields__ == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]


def test_repeated_rows_and_empty_tables(spark):
    rows = [(0, [1.0, 0.0], 1, ""), (0, [1.0, 0.0], 1, ""), (3, [0.9, 0.0], 1, ""), (4, [0.5, 0.0], 2, ""), (4, [0.5, 0.0], 2, ""), (None, [1.0], 1, "")]
    df = spark.createDataFrame(rows, SCHEMA)
    got = sorted(map(tuple, mine_hard_negatives(df).collect()))
    assert got == sorted(2 * [(0, 3, rank, 4, 256 * 230, 256 * 128) for rank in (1, 2)])
    assert mine_hard_negatives(df.limit(0)).count() == 0
