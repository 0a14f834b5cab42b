"""Boosted trees split on single levels of large catalogues and on numeric thresholds."""

import pytest

from shelfsight.operators.boosting import predict_boosted

SCHEMA = "size double, item int, label double, rows double, is_test boolean"


def test_trees_find_one_level_of_a_large_catalogue(spark):
    # Made-up rows: only item 7 and sizes above 2 differ from the rest; item 20,000 has no indicator.
    rows = [(float(i % 4), i, 100.0 * (i == 7) + 10.0 * (i % 4 > 2), 2.0, i % 5 == 0) for i in range(20_001)]
    rows.append((3.0, 7, 110.0, 50.0, True))
    out = predict_boosted(spark.createDataFrame(rows, SCHEMA), ["size"], {"item": 20_000}, trees=1, depth=2).collect()
    assert len(out) == len(rows)
    got = {(r["item"], r["size"]): r["prediction"] for r in out}
    assert got[7, 3.0] == pytest.approx(110.0)
    assert got[1, 1.0] == pytest.approx(0.0) and got[3, 3.0] == pytest.approx(10.0)


def test_trees_without_training_rows_predict_nothing(spark):
    out = predict_boosted(spark.createDataFrame([(1.0, 0, 5.0, 1.0, True)], SCHEMA), ["size"], {"item": 1}, trees=2, depth=2)
    assert out.first()["prediction"] is None
