"""Whole runs from CSV exports, refreshes after deliveries, monitoring and refinement of the model."""

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfsight import jobs
from shelfsight.functions.hashing import fold_of
from shelfsight.plans import evaluation
from shelfsight.plans.cleaning import SalesCleaning
from shelfsight.plans.modelling import RevenueModelling, add_model_columns, with_features
from shelfsight.schema import CATEGORICAL_COLUMNS
from shelfsight.sources.tables import read_raw

CSV = {"header": "true", "quote": '"', "escape": '"', "nullValue": "", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def revenue(rows):
    return {r["item"]: r["predicted_revenue"] for r in rows.collect()}


def close(a, b):
    return set(a) == set(b) and all(math.isclose(a[k], b[k], rel_tol=1e-7, abs_tol=1e-5) for k in a)


@pytest.fixture(scope="module")
def expected(spark, small_dir):
    return revenue(jobs.predict_product_revenue(spark, small_dir))


def solve(X, y):
    beta, *_ = np.linalg.lstsq(X - X.mean(0), y - y.mean(), rcond=None)
    return lambda Z: y.mean() + (Z - X.mean(0)) @ beta


def met(rows, fitted):
    return np.logical_and.reduce([rows[c].isin(set(fitted[c])) for c in CATEGORICAL_COLUMNS])


@pytest.fixture(scope="module")
def table(spark, small_dir):
    m = RevenueModelling(SalesCleaning(read_raw(spark, small_dir)))
    rows = with_features(m.model_rows, m.levels).withColumn("fold", fold_of(F.col("transaction_id"))).select(
        *CATEGORICAL_COLUMNS, "total_spent", "is_test", "fold", "features", F.year("transaction_date").alias("year"), F.month("transaction_date").alias("month")).toPandas()
    return m, rows


def test_refinement_matches_least_squares(table):
    m, rows = table
    report, chosen = evaluation.refine(m)
    got = {r["feature_set"]: r for r in report.collect()}
    base, y, train = np.array(rows["features"].tolist()), rows["total_spent"].to_numpy(), ~rows["is_test"].to_numpy()
    errors = {}
    for name, X in (("base", base), ("calendar", np.column_stack([base, rows["year"] - 2023, rows["month"]]))):
        test = ~train & met(rows, rows[train])
        off = y[test] - solve(X[train], y[train])(X[test])
        folds = []
        for f in range(5):
            fit = train & (rows["fold"] != f).to_numpy()
            held = train & (rows["fold"] == f).to_numpy() & met(rows, rows[fit])
            folds.append(np.sqrt(np.mean((y[held] - solve(X[fit], y[fit])(X[held])) ** 2)))
        errors[name] = np.mean(folds)
        assert got[name]["n_features"] == X.shape[1]
        wanted = [errors[name], np.mean(off ** 2), 1 - np.sum(off ** 2) / np.sum((y[test] - y[test].mean()) ** 2)]
        assert np.allclose([got[name]["cv_rmse"], got[name]["test_mse"], got[name]["test_r2"]], wanted, rtol=1e-6)
    best = "calendar" if errors["calendar"] < errors["base"] else "base"
    assert [n for n, r in got.items() if r["chosen"]] == [best] and chosen.calendar == (best == "calendar")


def test_monitoring_matches_least_squares(spark, small_dir, scratch, table):
    m, rows = table
    got = {r["month"]: r for r in jobs.monitor_saved_model(spark, small_dir, scratch).collect()}
    train = ~rows["is_test"].to_numpy()
    X, y = np.array(rows["features"].tolist()), rows["total_spent"].to_numpy()
    predict = solve(X[train], y[train])
    test = ~train & met(rows, rows[train])
    holdout = np.sqrt(np.mean((y[test] - predict(X[test])) ** 2))
    stated = read_raw(spark, small_dir, "txn_arrivals").where("total_spent is not null")
    arrived = SalesCleaning(stated, statistics=m.cleaning.statistics).clean_with_landing
    new = with_features(add_model_columns(arrived, m.moments), m.levels).withColumn("month", F.trunc("loaded_at", "month")).toPandas()
    new["unseen"], new["p"] = ~met(new, rows[train]), predict(np.array(new["features"].tolist()))
    assert len(got) == new["month"].nunique()
    for month, part in new.groupby("month"):
        r, known = got[month], part[~part["unseen"]]
        assert (r["rows"], r["unseen_rows"]) == (len(part), part["unseen"].sum()) and math.isclose(r["holdout_rmse"], holdout, rel_tol=1e-6)
        off = known["p"] - known["total_spent"]
        wanted = [known["total_spent"].sum(), known["p"].sum(), off.mean(), np.sqrt((off ** 2).mean())]
        assert np.allclose([r["actual"], r["predicted"], r["bias"], r["rmse"]], wanted, rtol=1e-6, atol=1e-6) if len(known) else r["actual"] is None
