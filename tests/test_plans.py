"""Physical-plan checks: built-in expressions only, no window or shuffle join over fact rows."""

import re

import pytest
from pyspark.sql import functions as F

from shelfsight import jobs, session
from shelfsight.functions.hashing import fold_of
from shelfsight.functions.parsing import parse_date
from shelfsight.plans import evaluation
from shelfsight.plans.cleaning import SalesCleaning
from shelfsight.plans.modelling import RevenueModelling, known_values
from shelfsight.sources.tables import read_raw

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
    jobs.clean_sales, jobs.validation_flags, jobs.violation_summary, jobs.latest_transaction_version,
    jobs.duplicate_transaction_ids, jobs.quality_by_load_day, jobs.item_sales_summary,
    jobs.imputation_summary, jobs.mode_ambiguity_report, jobs.seasonal_forecast,
], ids=lambda j: j.__name__)
def test_fact_jobs_use_no_python_and_no_window(spark, small_dir, job):
    plan = plan_of(job(spark, small_dir))
    assert not any(node in plan for node in PYTHON_NODES)
    assert "Window" not in plan


def test_cleaning_broadcasts_its_statistics(spark, small_dir):
    plan = plan_of(SalesCleaning(read_raw(spark, small_dir)).clean)
    assert plan.count("BroadcastHashJoin") == 3
    assert "SortMergeJoin" not in plan


def test_choosing_versions_and_modes_is_partially_aggregated(spark, small_dir):
    assert "partial_max" in plan_of(jobs.latest_transaction_version(spark, small_dir))
    job = SalesCleaning(read_raw(spark, small_dir))
    from shelfsight.operators.imputation import group_mode
    assert "partial_count" in plan_of(group_mode(job.dated, ["category", "price_per_unit"], "item"))


def test_scoring_never_shuffles_rows(spark, small_dir):
    m = RevenueModelling(SalesCleaning(read_raw(spark, small_dir)))
    plan = plan_of(m.scored)
    assert plan.count("BroadcastHashJoin") == 1 and "SortMergeJoin" not in plan and "hashpartitioning" not in plan
    assert not any(node in plan for node in PYTHON_NODES)


def test_customers_are_counted_without_repeating_sales_for_each_grouping(spark, small_dir):
    plan = plan_of(jobs.dashboard_sales_cube(spark, small_dir))
    assert "Expand" in plan and not any("Expand" in line and "customer_id" in line for line in plan.splitlines())


def test_newest_transactions_are_found_once_for_basket_sizes(spark, small_dir):
    assert all("/newest-" in f or "modes-" in f or "means-" in f for f in jobs.basket_size_by_channel(spark, small_dir).inputFiles())


@pytest.mark.parametrize("job", [jobs.revenue_restatements, jobs.quality_by_load_day, jobs.latest_transaction_version], ids=lambda j: j.__name__)
def test_rows_are_exchanged_before_they_are_grouped(spark, small_dir, job):
    plan = plan_of(job(spark, small_dir))
    assert plan.rfind("Aggregate") < plan.rfind("hashpartitioning")


@pytest.mark.parametrize("job", [jobs.revenue_restatements, jobs.quality_by_load_day, jobs.latest_transaction_version], ids=lambda j: j.__name__)
def test_larger_tables_are_exchanged_in_more_partitions(spark, small_dir, monkeypatch, job):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 100)
    partitions = [int(n) for n in re.findall(r"hashpartitioning\(.*, (\d+)\)", plan_of(job(spark, small_dir)))]
    assert max(partitions) >= read_raw(spark, small_dir).where("transaction_id is not null").count() / 100


def test_rows_are_dealt_out_evenly_before_they_are_widened(spark, small_dir, monkeypatch):
    monkeypatch.setattr(session, "VALUES_PER_TASK", 10_000)
    rows = jobs.feature_label_projection(spark, small_dir)
    values = [r["values"] for r in rows.groupBy(F.spark_partition_id()).agg(F.sum(F.size("features")).alias("values")).collect()]
    assert len(values) > 8 and max(values) < 12_000


def test_known_values_come_from_different_rows(spark, small_dir):
    m = RevenueModelling(SalesCleaning(read_raw(spark, small_dir)))
    plan = plan_of(known_values(m.training_rows, fold_of(F.col("transaction_id"))))
    assert plan.rfind("Aggregate") > plan.rfind("Generate")


def test_predictions_for_left_out_rows_do_not_repeat_the_model_for_each_fold(spark, small_dir):
    m = RevenueModelling(SalesCleaning(read_raw(spark, small_dir)))
    assert "CASE WHEN (fold" not in plan_of(evaluation.predict_left_out(m))


def test_sale_dates_are_parsed_without_a_formatter(spark, small_dir):
    assert "gettimestamp" not in plan_of(jobs.validation_flags(spark, small_dir)).lower()
    dates = spark.createDataFrame([("2024-2-9",), ("2024-02-30",), ("2024-13-01",), ("0000-01-01",), (" 2024-02-09",), ("2024-02-09T00",)], "text string")
    valid = dates.select(parse_date("text").alias("date")).select(F.date_format("date", "yyyy-MM-dd")).collect()
    assert [r[0] is not None for r in valid] == [True, False, False, True, False, False] and valid[0][0] == "2024-02-09"
