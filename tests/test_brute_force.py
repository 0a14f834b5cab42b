"""Jobs without reference SQL, checked against brute-force recomputations on small tables."""

import csv
import math

import numpy as np
import pandas as pd
import pytest

from shelfsight import jobs
from shelfsight.functions.hashing import fold_of
from shelfsight.plans.cleaning import SalesCleaning
from shelfsight.plans.modelling import RevenueModelling, with_features
from shelfsight.schema import CSV_HEADER_NAMES
from shelfsight.sources.tables import read_lines, read_raw

from .helpers import as_bag


def _lstsq_predict(X_train, y_train, X):
    mx, my = X_train.mean(0), y_train.mean()
    beta, *_ = np.linalg.lstsq(X_train - mx, y_train - my, rcond=None)
    return my + (X - mx) @ beta


@pytest.fixture(scope="module")
def frame(spark, small_dir):
    """Clean rows with features, split flag, fold and numpy least-squares predictions."""
    from pyspark.sql import functions as F
    m = RevenueModelling(SalesCleaning(read_raw(spark, small_dir)))
    pdf = (with_features(m.model_rows, m.levels)
           .withColumn("fold", fold_of(F.col("transaction_id")))
           .select("transaction_id", "item", "category", "total_spent", "is_test", "fold", "features")
           .toPandas())
    X = np.array(pdf["features"].tolist())
    y = pdf["total_spent"].to_numpy()
    train = ~pdf["is_test"].to_numpy()
    pdf["pred"] = _lstsq_predict(X[train], y[train], X)
    return pdf, X, y


def _close(a, b, tol=1e-6):
    return math.isclose(a, b, rel_tol=tol, abs_tol=tol)


def test_holdout_and_training_metrics(spark, small_dir, frame):
    pdf, X, y = frame
    test = pdf[pdf["is_test"]]
    err = test["total_spent"] - test["pred"]
    mse = float((err ** 2).mean())
    r2 = 1 - float((err ** 2).sum()) / float(((test["total_spent"] - test["total_spent"].mean()) ** 2).sum())
    got = jobs.holdout_metrics(spark, small_dir).first()
    assert got["n_test"] == len(test)
    assert _close(got["mse"], mse) and _close(got["rmse"], math.sqrt(mse)) and _close(got["r2"], r2)
    train = pdf[~pdf["is_test"]]
    terr = train["total_spent"] - train["pred"]
    fit = jobs.fit_linear_regression(spark, small_dir).first()
    assert fit["n_train"] == len(train) and fit["n_features"] == X.shape[1]
    assert _close(fit["train_mse"], float((terr ** 2).mean()))


def test_revenue_reports(spark, small_dir, frame):
    pdf, _, _ = frame
    by_item = pdf.groupby("item")["pred"].agg(["count", "sum"])
    got = {r["item"]: (r["rows"], r["predicted_revenue"]) for r in
           jobs.predicted_revenue_by_item(spark, small_dir).collect()}
    assert set(got) == set(by_item.index)
    for item, row in by_item.iterrows():
        assert got[item][0] == row["count"] and _close(got[item][1], row["sum"], 1e-6)
    ranked = sorted(by_item["sum"].items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8")))[:10]
    top = jobs.top_products(spark, small_dir).collect()
    assert [r["item"] for r in top] == [k for k, _ in ranked]
    assert [r["rank"] for r in top] == list(range(1, len(ranked) + 1))
    first = jobs.first_items_by_name(spark, small_dir).collect()
    assert [r["item"] for r in first] == sorted(by_item.index, key=lambda s: s.encode("utf-8"))[:10]


def test_category_reports(spark, small_dir, frame):
    pdf, _, _ = frame
    per_cat = pdf.groupby("category").agg(rows=("pred", "size"), actual=("total_spent", "sum"),
                                          predicted=("pred", "sum"))
    got = {r["category"]: r for r in jobs.predicted_vs_actual(spark, small_dir).collect()}
    for cat, row in per_cat.iterrows():
        assert got[cat]["rows"] == row["rows"]
        assert _close(got[cat]["actual"], row["actual"]) and _close(got[cat]["predicted"], row["predicted"], 1e-6)
    per_pair = pdf.groupby(["category", "item"])["pred"].sum().reset_index()
    want = []
    for cat, g in per_pair.groupby("category"):
        order = sorted(g.itertuples(index=False), key=lambda r: (-r.pred, r.item.encode("utf-8")))[:3]
        want += [(cat, i + 1, r.item) for i, r in enumerate(order)]
    got_top = sorted((r["category"], r["rank"], r["item"]) for r in
                     jobs.top_products_by_category(spark, small_dir).collect())
    assert got_top == sorted(want)


def test_cross_validation_fold_by_fold(spark, small_dir, frame):
    pdf, X, y = frame
    train = ~pdf["is_test"].to_numpy()
    folds = pdf["fold"].to_numpy()
    got = {r["fold"]: r for r in jobs.cross_validate(spark, small_dir).collect()}
    rmses = []
    for f in range(5):
        fit_rows = train & (folds != f)
        val = train & (folds == f)
        pred = _lstsq_predict(X[fit_rows], y[fit_rows], X[val])
        rmse = math.sqrt(float(((y[val] - pred) ** 2).mean()))
        rmses.append(rmse)
        assert got[f]["n_validation"] == int(val.sum())
        assert _close(got[f]["rmse"], rmse, 1e-6)
    assert _close(got[-1]["rmse"], sum(rmses) / 5, 1e-6)


def test_landed_lines_match_a_csv_module_parse(spark, small_dir):
    lines = read_lines(spark, small_dir).toPandas()
    want = []
    for source, group in lines.groupby("source_file"):
        group = group.sort_values("line_no")
        header = [h.strip() for h in next(csv.reader([group.iloc[0]["line"]]))]
        for _, r in group.iloc[1:].iterrows():
            if r["line"] == "":
                continue
            fields = next(csv.reader([r["line"]]))
            if len(fields) != len(header):
                continue
            values = {}
            for name, col in CSV_HEADER_NAMES.items():
                v = fields[header.index(name)] if name in header else None
                if v is not None and v.strip() in ("", "NA", "N/A", "n/a", "null", "NaN", "None", "#N/A"):
                    v = None
                if col in ("price_per_unit", "quantity", "total_spent") and v is not None:
                    try:
                        v = float(v.strip())
                    except ValueError:
                        v = None
                values[col] = v
            want.append((source, int(r["line_no"]), *[values[c] for c in CSV_HEADER_NAMES.values()]))
    got = [tuple(r) for r in jobs.ingest_landing_csv(spark, small_dir).collect()]
    assert as_bag(got) == as_bag(want)


def test_approximate_quartiles_are_within_one_percent_of_rank(spark, small_dir):
    clean = jobs.clean_sales(spark, small_dir).select("category", "total_spent").toPandas()
    for r in jobs.outlier_bounds_approx(spark, small_dir).collect():
        values = np.sort(clean.loc[clean["category"] == r["category"], "total_spent"].to_numpy())
        n = len(values)
        assert r["rows"] == n
        for q, p in ((r["q1"], 0.25), (r["q3"], 0.75)):
            ranks = np.nonzero(values == q)[0]
            assert len(ranks) and np.min(np.abs(ranks - p * n)) <= 0.01 * n + 1
        assert _close(r["lower"], r["q1"] - 1.5 * (r["q3"] - r["q1"]))


def test_published_zone_reads_back_the_clean_table(spark, small_dir):
    back = jobs.publish_zones(spark, small_dir).collect()
    clean = jobs.clean_sales(spark, small_dir).collect()
    assert as_bag(back) == as_bag(clean)
    rescan = jobs.rescan_transformed(spark, small_dir).collect()
    assert all(len(r["transaction_date"]) == 10 for r in rescan)


def test_boosted_trees_generalise(spark, small_dir):
    r = jobs.fit_boosted_trees(spark, small_dir).first()
    assert r["n_test"] > 0 and r["r2"] > 0.5
