import csv
import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfsight import jobs
from shelfsight.operators import regression
from shelfsight.operators.encoding import Levels, fit_moments, level_table
from shelfsight.plans.cleaning import SalesCleaning
from shelfsight.plans.modelling import (RevenueModelling, load_state, revenue_by, save_state, score_raw, top_k,
                                        with_features)
from shelfsight.schema import CATEGORICAL_COLUMNS, DENSE_FEATURES
from shelfsight.sources.tables import read_raw


@pytest.fixture(scope="module")
def modelling(spark, small_dir):
    return RevenueModelling(SalesCleaning(read_raw(spark, small_dir)))


@pytest.mark.parametrize("baseline_rows", [True, False])
def test_coefficients_are_the_minimum_norm_solution(spark, baseline_rows):
    rng = np.random.default_rng(7)
    items = rng.integers(0 if baseline_rows else 1, 12, 300)
    # The group follows from the item, and x2 repeats x1, so many solutions fit equally well.
    rows = [(f"i{i:02}", f"g{i % 3}", float(x), 2 * float(x), float(3 * x + i % 5 + e))
            for i, x, e in zip(items, rng.normal(size=300), rng.normal(scale=0.1, size=300))]
    df = spark.createDataFrame(rows, "item string, grp string, x1 double, x2 double, y double")
    learned = df.unionByName(df.limit(1).withColumn("item", F.lit("i00")))
    levels = Levels.from_table(level_table(learned, ["grp", "item"]), ["grp", "item"])
    model = regression.fit(df, ["x1", "x2"], levels, "y")
    pairs = levels.non_baseline()
    X = np.array([[r[2], r[3], *(float(r[1 if c == "grp" else 0] == lv) for c, lv in pairs)] for r in rows])
    y = np.array([r[4] for r in rows])
    want, *_ = np.linalg.lstsq(X - X.mean(0), y - y.mean(), rcond=None)
    of_item = {r["item"]: r["coefficient"] for r in model.items.collect()}
    got = [*model.dense.values(), *(model.levels["grp"][lv] if c == "grp" else of_item[lv] for c, lv in pairs)]
    assert np.allclose(got, want, atol=1e-8)
    assert math.isclose(model.intercept, y.mean() - X.mean(0) @ want, abs_tol=1e-8)


def test_twenty_thousand_items_fit_and_score(spark):
    rows = spark.range(60_000).select(
        F.concat(F.lit("i"), F.col("id") % 20_000).alias("item"), F.concat(F.lit("g"), F.col("id") % 7).alias("grp"), (F.col("id") % 11).cast("double").alias("x"))
    rows = rows.withColumn("y", 2 * F.col("x") + F.length("item") + F.when(F.col("grp") == "g3", 5).otherwise(0))
    levels = Levels.from_table(level_table(rows, ["grp", "item"]), ["grp", "item"])
    scored = regression.fit(rows, ["x"], levels, "y").score(rows, "p")
    assert "by_column" not in levels.__dict__ and levels.width == 20_005
    assert scored.agg(F.max(F.abs(F.col("p") - F.col("y")))).first()[0] < 1e-6


def test_trees_use_the_features_of_the_linear_model(modelling):
    from shelfsight.plans.evaluation import tree_features
    assert tree_features(modelling).first()["features"].size == len(DENSE_FEATURES) + modelling.levels.width


def test_predictions_match_numpy_least_squares(modelling):
    rows = (with_features(modelling.scored, modelling.levels)
            .select("features", "total_spent", "is_test", "predicted_total").toPandas())
    X = np.array(rows["features"].tolist())
    y = rows["total_spent"].to_numpy()
    train = ~rows["is_test"].to_numpy()
    mx, my = X[train].mean(0), y[train].mean()
    beta, *_ = np.linalg.lstsq(X[train] - mx, y[train] - my, rcond=None)
    want = my + (X - mx) @ beta
    assert np.allclose(rows["predicted_total"].to_numpy(), want, atol=1e-6 * max(1.0, np.abs(y).max()))


def test_metric_cases(spark):
    scored = spark.createDataFrame([(1.0, 1.0), (2.0, 2.0), (3.0, 4.0)], "y double, p double")
    r = regression.fit_summary(scored, "y", "p").first()
    assert math.isclose(r["mse"], 1 / 3)
    assert math.isclose(r["rmse"], math.sqrt(1 / 3))
    assert math.isclose(r["r2"], 0.5)
    constant = spark.createDataFrame([(2.0, 2.0), (2.0, 2.0)], "y double, p double")
    assert regression.fit_summary(constant, "y", "p").first()["r2"] == 1.0
    off = spark.createDataFrame([(2.0, 1.0), (2.0, 2.0)], "y double, p double")
    assert regression.fit_summary(off, "y", "p").first()["r2"] == 0.0


def test_standardisation_uses_population_deviation(spark):
    df = spark.createDataFrame([(1.0, 4.0), (2.0, 4.0), (3.0, 4.0)], "price_per_unit double, quantity double")
    m = fit_moments(df, ["price_per_unit", "quantity"])
    z = [r[0] for r in df.select(m.z("price_per_unit")).collect()]
    assert np.allclose(z, [-1.224745, 0.0, 1.224745], atol=1e-6)
    assert [r[0] for r in df.select(m.z("quantity")).collect()] == [0.0, 0.0, 0.0]


def test_baseline_is_first_by_code_point(spark):
    df = spark.createDataFrame([("Item_1_A",), ("Item_2_A",), ("Item_10_A",)], "item string")
    table = level_table(df, ["item"])
    levels = Levels.from_table(table, ["item"])
    assert levels.baseline("item") == "Item_10_A"
    assert levels.indicators() == ["item_Item_1_A", "item_Item_2_A"]


def test_split_is_stable_and_near_thirty_percent(spark, small_dir):
    split = jobs.train_test_split(spark, small_dir)
    one = sorted(split.collect())
    again = sorted(split.repartition(5).collect())
    assert one == again
    share = sum(r["is_test"] for r in one) / len(one)
    assert 0.25 < share < 0.35
    by_id = {}
    for r in one:
        assert by_id.setdefault(r["transaction_id"], r["is_test"]) == r["is_test"]


def test_decoding_recovers_the_item(spark, small_dir):
    decoded = jobs.decode_one_hot(spark, small_dir).collect()
    clean = jobs.clean_sales(spark, small_dir).select("transaction_id", "item").collect()
    assert sorted((r[0], r[1]) for r in decoded) == sorted((r[0], r[1]) for r in clean)


def test_saved_model_scores_like_the_fitted_one(spark, modelling, scratch):
    path = save_state(modelling.frozen, os.path.join(scratch, "model"))
    state = load_state(spark.newSession(), path)
    again = SalesCleaning(modelling.cleaning.raw, statistics=state.cleaning).clean
    again = again.withColumns({"price_z": state.moments.z("price_per_unit"),
                               "quantity_z": state.moments.z("quantity")})
    got = sorted(r[0] for r in state.model.score(again).select("predicted_total").collect())
    want = sorted(r[0] for r in modelling.scored.select("predicted_total").collect())
    assert np.allclose(got, want, rtol=1e-9, atol=1e-9)


def test_frozen_scoring_never_refits(spark, modelling, small_dir):
    arrivals = read_raw(spark, small_dir, "txn_arrivals")
    scored = score_raw(arrivals, modelling.frozen)
    assert scored.columns == ["transaction_id", "item", "loaded_at", "predicted_total"]
    assert scored.where(F.col("predicted_total").isNull()).count() == 0


def test_top_k_breaks_ties_by_item(spark):
    revenue = spark.createDataFrame([("a", 1.0), ("b", 3.0), ("c", 3.0)], "item string, predicted_revenue double")
    assert [(r["rank"], r["item"]) for r in top_k(revenue, 2).collect()] == [(1, "b"), (2, "c")]
    by_name = revenue.orderBy("item").limit(2).collect()
    assert [r["item"] for r in by_name] == ["a", "b"]


def test_cross_validation_has_five_folds_and_their_mean(spark, small_dir):
    rows = {r["fold"]: r for r in jobs.cross_validate(spark, small_dir).collect()}
    assert sorted(rows) == [-1, 0, 1, 2, 3, 4]
    assert rows[-1]["n_validation"] == sum(rows[f]["n_validation"] for f in range(5))
    assert math.isclose(rows[-1]["rmse"], sum(rows[f]["rmse"] for f in range(5)) / 5)


def test_revenue_per_item_sums_scored_rows(modelling):
    revenue = {r["item"]: r["predicted_revenue"] for r in revenue_by(modelling.scored, ["item"]).collect()}
    total = modelling.scored.agg(F.sum("predicted_total")).first()[0]
    assert math.isclose(sum(revenue.values()), total, rel_tol=1e-9)


def test_literal_decoding_reads_like_a_row_argmax(spark, modelling):
    from shelfsight.plans.modelling import decode_items, preprocess
    pre = preprocess(modelling.clean, modelling.levels, modelling.moments)
    literal = decode_items(pre, modelling.levels, literal=True)
    first = next(n for n in modelling.levels.indicators() if n.startswith("item_"))
    baseline = modelling.levels.baseline("item")
    rows = literal.join(modelling.clean.select("transaction_id", "item").distinct(), "transaction_id").collect()
    for r in rows:
        if r["item"] == baseline:
            assert r["decoded_item"] == first
        else:
            assert r["decoded_item"] == "item_" + r["item"]


def test_outlier_actions(spark):
    from shelfsight.operators import outliers
    df = spark.createDataFrame([("a", float(v)) for v in [1, 2, 3, 4, 100]], "g string, v double")
    bounds = outliers.exact_bounds(df, "v", "g")
    flagged = outliers.apply_outlier_action(df, bounds, "v", "g", "flag")
    assert [r["is_outlier"] for r in flagged.orderBy("v").collect()] == [False, False, False, False, True]
    clipped = sorted(r["v"] for r in outliers.apply_outlier_action(df, bounds, "v", "g", "clip").collect())
    assert clipped[-1] == 7.0 and clipped[:4] == [1.0, 2.0, 3.0, 4.0]
    assert outliers.apply_outlier_action(df, bounds, "v", "g", "drop").count() == 4
    with pytest.raises(ValueError):
        outliers.apply_outlier_action(df, bounds, "v", "g", "remove")


def test_exact_quantiles_match_numpy_when_one_group_dominates(spark):
    from shelfsight.operators import outliers
    rng = np.random.default_rng(3)
    hot = rng.integers(0, 5000, 20000).astype(float)
    rows = [("hot", float(v)) for v in hot] + [("cold", 1.0), ("cold", 2.0), ("one", 7.0)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(6)
    got = {r["g"]: r for r in outliers.exact_quantiles(df, "v", "g", [0.25, 0.5, 0.75]).collect()}
    for g, values in (("hot", hot), ("cold", np.array([1.0, 2.0])), ("one", np.array([7.0]))):
        want = np.percentile(values, [25, 50, 75])
        assert np.allclose([got[g]["q0"], got[g]["q1"], got[g]["q2"]], want)
        assert got[g]["rows"] == len(values)


def test_wide_export_and_features_hold_each_rows_levels(spark, scratch):
    from shelfsight.operators.encoding import fit_levels
    from shelfsight.plans.modelling import publish_wide
    from .helpers import raw_frame
    # Made up: 6,000 items, and names with commas, quotes and line breaks.
    rows = [(f"T00_{i:07}", "CUST_A1", ["a, b", 'c "d"', "e"][i % 3], f"Item_{i}_A", float(i % 7), 2.0, 5.0, "Cash\nCard" if i % 2 else "Gift", "Online", "2024-01-02", "True")
            for i in range(6000)]
    m = RevenueModelling(SalesCleaning(raw_frame(spark, rows)))
    publish_wide(m.clean, m.levels, m.moments, f"{scratch}/wide")
    names = m.levels.indicators()
    assert len(names) == 2 + 5999 + 1
    wide = spark.read.options(header="true", escape='"', multiLine="true", maxColumns="10000").csv(f"{scratch}/wide").select("transaction_id", F.array(*[F.col(f"`{n}`") for n in names]).alias("flags"))
    flags = {r["transaction_id"]: [n for n, f in zip(names, r["flags"]) if f == "true"] for r in wide.where("transaction_id like '%7'").collect()}
    vectors = {r["transaction_id"]: [n for n, f in zip(names, r["features"][6:]) if f] for r in with_features(m.model_rows, m.levels).where("transaction_id like '%7'").collect()}
    expected = {t: [f"{c}_{v}" for c, v in (("category", g), ("item", i), ("payment_method", p)) if f"{c}_{v}" in set(names)]
                for t, _, g, i, _, _, _, p, *_ in rows if t.endswith("7")}
    assert flags == vectors == expected and len(flags) == 600


def test_predicted_revenue_job_matches_the_per_item_report(spark, small_dir):
    a = {r["item"]: r["predicted_revenue"] for r in jobs.predict_product_revenue(spark, small_dir).collect()}
    b = {r["item"]: r["predicted_revenue"] for r in jobs.predicted_revenue_by_item(spark, small_dir).collect()}
    assert set(a) == set(b)
    assert all(math.isclose(a[k], b[k], rel_tol=1e-9, abs_tol=1e-6) for k in a)


def test_trees_go_through_equal_rows_once(modelling):
    from shelfsight.plans.evaluation import tree_features
    rows = tree_features(modelling).withColumn("p", F.lit(50.0))
    assert rows.select(*CATEGORICAL_COLUMNS, *DENSE_FEATURES, "is_test").distinct().count() == rows.count()
    got = regression.fit_summary(rows, "label", "p", "rows", "spread").first()
    want = regression.fit_summary(modelling.clean.withColumn("p", F.lit(50.0)), "total_spent", "p").first()
    assert got["n"] == want["n"] and np.allclose(got[1:], want[1:])
