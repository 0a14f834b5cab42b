"""Model evaluation beyond the holdout: k-fold cross-validation and boosted trees."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.hashing import FOLDS, fold_of
from ..operators import boosting, regression
from ..schema import DENSE_FEATURES
from ..session import materialize
from .cleaning import SalesCleaning
from .modelling import LABEL, FrozenState, RevenueModelling, add_model_columns, known_values, mark_unknown


def predict_left_out(m: RevenueModelling, folds: int = FOLDS) -> DataFrame:
    """Training rows with their hash-assigned ``fold`` and the ``prediction`` of a model fitted on the other folds.

    One pass sums the rows by fold and categorical values; the model for fold f
    is fitted on the sums of the others.
    """
    rows = m.training_rows.withColumn("fold", fold_of(F.col("transaction_id"), folds=folds).cast("int"))
    models, items = regression.fit_leaving_out(rows, m.dense, m.levels, LABEL, "fold", folds)
    columns, rows = rows.columns, rows.join(items, ["fold", regression.ITEM], "left")
    prediction = regression.without_items_by(models, F.col("fold")) + F.coalesce("coefficient", F.lit(0.0))
    return rows.select(*columns, prediction.alias("prediction"))


def cross_validate(m: RevenueModelling, folds: int = FOLDS) -> DataFrame:
    """RMSE per fold of the training rows, plus their mean (fold -1)."""
    rows, err = predict_left_out(m, folds), F.col(LABEL) - F.col("prediction")
    per_fold = rows.groupBy("fold").agg(F.count(F.lit(1)).cast("bigint").alias("n_validation"),
                                        F.sqrt(F.avg(err * err)).alias("rmse"))
    overall = per_fold.agg(F.lit(-1).alias("fold"), F.sum("n_validation").cast("bigint").alias("n_validation"),
                           F.avg("rmse").alias("rmse"))
    return per_fold.select(F.col("fold").cast("int").alias("fold"), "n_validation", "rmse") \
        .unionByName(overall.select(F.col("fold").cast("int").alias("fold"), "n_validation", "rmse"))


def refine(base: RevenueModelling) -> tuple[DataFrame, RevenueModelling]:
    """Compares the model with one that also has the sale's year and month, and picks the one that cross-validates better.

    The report has a row for each.  Errors leave out rows with a categorical value that the model predicting them never met.
    """
    models = {"base": base, "calendar": base.with_calendar()}
    fold = fold_of(F.col("transaction_id")).cast("int")
    known = materialize(known_values(base.training_rows, fold), "known-values")
    rows, err = [], F.col(LABEL) - F.col("prediction")
    for name, m in models.items():
        met = mark_unknown(predict_left_out(m), known, F.col("fold")).where(~F.col("unknown"))
        cv_rmse = met.groupBy("fold").agg(F.sqrt(F.avg(err * err)).alias("rmse")).agg(F.avg("rmse")).first()[0]
        tested = mark_unknown(m.scored.where("is_test"), known).where(~F.col("unknown"))
        test = regression.fit_summary(tested, LABEL, "predicted_total").first()
        rows.append((name, len(m.dense) + m.levels.width, cv_rmse, test["mse"], test["r2"]))
    (_, _, plain, *_), (_, _, dated, *_) = rows
    chosen = "calendar" if dated is not None and plain is not None and dated < plain else "base"
    report = base.spark.createDataFrame([(*r, r[0] == chosen) for r in rows],
                                        "feature_set string, n_features int, cv_rmse double, test_mse double, test_r2 double, chosen boolean")
    return report, models[chosen]


def monitor(arrivals: DataFrame, state: FrozenState, known: DataFrame, holdout_rmse: float | None) -> DataFrame:
    """Per month of landing: what arriving sales brought in beside what the saved model predicts for them.

    Sales without a stated amount are left out.  Rows with a categorical value unknown to the model are counted
    but not compared.  ``holdout_rmse`` is the model's error when it was fitted.
    """
    stated = arrivals.where(F.col("total_spent").isNotNull() & ~F.isnan("total_spent"))
    rows = add_model_columns(SalesCleaning(stated, statistics=state.cleaning).clean_with_landing, state.moments)
    rows = mark_unknown(state.model.score(rows), known)
    of_known = lambda value: F.when(~F.col("unknown"), value)
    err = F.col("predicted_total") - F.col(LABEL)
    return rows.groupBy(F.trunc(F.to_date("loaded_at"), "month").alias("month")).agg(
        F.count("*").alias("rows"), F.count_if("unknown").alias("unseen_rows"), F.sum(of_known(F.col(LABEL))).alias("actual"),
        F.sum(of_known(F.col("predicted_total"))).alias("predicted"), F.avg(of_known(err)).alias("bias"),
        F.sqrt(F.avg(of_known(err * err))).alias("rmse"), F.lit(holdout_rmse).cast("double").alias("holdout_rmse"))


def tree_features(m: RevenueModelling) -> DataFrame:
    """The linear model's features as one sparse vector, dense columns, then indicators, once for all rows that share them.

    ``rows`` counts those rows, ``label`` is their mean label and ``spread`` the sum of squares around it.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler

    columns = [c for c in m.levels.columns if m.levels.counts.get(c, 0) > 1]
    # Indexed from the last level to the first, so that the level dropped is the baseline.
    stages = [StringIndexer(inputCol=c, outputCol=f"{c}_ix", stringOrderType="alphabetDesc") for c in columns]
    if columns:
        stages.append(OneHotEncoder(inputCols=[f"{c}_ix" for c in columns], outputCols=[f"{c}_oh" for c in columns]))
    stages.append(VectorAssembler(inputCols=DENSE_FEATURES + [f"{c}_oh" for c in columns], outputCol="features"))
    dense = [F.col(c).cast("double").alias(c) for c in DENSE_FEATURES]
    rows = m.model_rows.select(*columns, *dense, F.col(LABEL).alias("label"), "is_test").groupBy(*columns, *DENSE_FEATURES, "is_test").agg(
        F.count("*").cast("double").alias("rows"), F.avg("label").alias("label"), (F.var_pop("label") * F.count("*")).alias("spread"))
    rows = materialize(rows, "tree-rows")
    return Pipeline(stages=stages).fit(rows).transform(rows)


def fit_boosted_trees(m: RevenueModelling, max_iter: int = 20, max_depth: int = 5) -> DataFrame:
    """Gradient-boosted regression trees on the linear model's features and split.

    Rows with equal features always share a leaf, and squared error follows from their number and mean label,
    so splits are judged by all rows without going through them one by one.  Returns one row of holdout metrics for the trees.
    """
    # The last index of a column is its baseline, which has no indicator.
    baselines = {f"{c}_ix": m.levels.counts[c] - 1 for c in m.levels.columns if m.levels.counts.get(c, 0) > 1}
    rows = tree_features(m).select(*DENSE_FEATURES, *baselines, "label", "rows", "spread", "is_test")
    scored = boosting.predict_boosted(rows, DENSE_FEATURES, baselines, max_iter, max_depth).where("is_test")
    metrics = regression.fit_summary(scored, "label", "prediction", "rows", "spread")
    return metrics.select(F.lit("gbt").alias("model"), F.col("n").alias("n_test"), "mse", "rmse", "r2")
