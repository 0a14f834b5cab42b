import datetime as dt

from pyspark.sql import functions as F

from shelfsight.plans.cleaning import SalesCleaning
from shelfsight.schema import CLEAN_COLUMNS

from .helpers import as_bag, raw_frame

# Made-up raw rows for the test: thirteen rows that together exercise every cleaning rule.
CASE = [
    ("TXN_0000001", "CUST_01", "Food", "Item_1_FOOD", 5.0, 2.0, 10.0, "Cash", "Online", "2024-01-05", "True"),
    ("TXN_0000002", "CUST_02", "Food", "Item_2_FOOD", 5.0, 1.0, 5.0, "Card", "In-store", "2024-1-6", "False"),
    ("TXN_0000003", "CUST_03", "Food", None, 5.0, 4.0, 15.0, "Cash", "Online", "2024-01-07", None),
    ("txn-4", "CUST_4", "Food", "junk", 5.0, None, 15.0, "Cash", "Phone", "2024-01-08", None),
    ("TXN_0000005", "CUST_05", "Food", "Item_3_FOOD", 20.0, 2.0, None, "Card", "Online", "2024-01-09", None),
    ("TXN_0000006", "CUST_06", "Food", "Item_3_FOOD", None, 1.0, 6.0, "Card", "Online", "2024-01-10", None),
    ("TXN_0000007", "CUST_07", "Food", None, None, None, 20.0, "Cash", "Online", "2024-01-11", "False"),
    ("TXN_0000008", "CUST_08", "Food", "Item_2_FOOD", 5.0, 1.0, 5.0, "Cash", "Online", "2024-02-30", "False"),
    ("TXN_0000009", "CUST_09", "Tools", "Item_1_TOOL", 10001.0, -1.0, -10001.0, "Cash", "Online", "2024-01-12", "False"),
    ("TXN_0000010", "CUST_10", "Tools", "Item_2_TOOL", 10000.0, None, None, "Cash", "Online", "2024-01-13", "True"),
    ("TXN_0000011", "CUST_11", None, "Item_2_TOOL", 7.0, 1.0, 7.0, "Cash", None, "2024-01-14", "False"),
    ("TXN_0000012", "CUST_12", "Tools", "bad", 3.0, 0.0, 0.0, "Card", "Online", "2024-01-15", "False"),
    ("TXN_0000013", None, "Tools", "bad", None, 1.0, 3.0, "Card", "Online", "2024-01-16", "False"),
]


def d(s):
    return dt.date.fromisoformat(s)


EXPECTED = [
    ("TXN_0000001", "CUST_01", "Food", "Item_1_FOOD", 5.0, 2.0, 10.0, "Cash", "Online", d("2024-01-05"), True, True, True, True),
    ("TXN_0000002", "CUST_02", "Food", "Item_2_FOOD", 5.0, 1.0, 5.0, "Card", "In-store", d("2024-01-06"), False, True, True, True),
    ("TXN_0000003", "CUST_03", "Food", "Item_1_FOOD", 5.0, 4.0, 15.0, "Cash", "Online", d("2024-01-07"), True, True, True, False),
    ("txn-4", "CUST_4", "Food", "Item_1_FOOD", 5.0, 3.0, 15.0, "Cash", "Phone", d("2024-01-08"), False, False, False, False),
    ("TXN_0000005", "CUST_05", "Food", "Item_3_FOOD", 20.0, 2.0, 40.0, "Card", "Online", d("2024-01-09"), False, True, True, True),
    ("TXN_0000006", "CUST_06", "Food", "Item_3_FOOD", 8.0, 1.0, 6.0, "Card", "Online", d("2024-01-10"), False, True, True, True),
    ("TXN_0000007", "CUST_07", "Food", "Item_3_FOOD", 8.0, 2.5, 20.0, "Cash", "Online", d("2024-01-11"), False, True, True, False),
    ("TXN_0000009", "CUST_09", "Tools", "Item_1_TOOL", 10001.0, -1.0, -10001.0, "Cash", "Online", d("2024-01-12"), False, True, True, True),
    ("TXN_0000012", "CUST_12", "Tools", "bad", 3.0, 0.0, 0.0, "Card", "Online", d("2024-01-15"), False, True, True, False),
]


def test_worked_case(spark):
    job = SalesCleaning(raw_frame(spark, CASE))
    rows = job.clean.collect()
    assert job.clean.columns == CLEAN_COLUMNS
    assert as_bag(rows) == as_bag(EXPECTED)


def test_invalid_date_dropped_before_statistics(spark):
    job = SalesCleaning(raw_frame(spark, CASE))
    assert job.dated.count() == 12
    # Row 8's price 5 would otherwise count towards the Food mean.
    means = {r["category"]: r["category_mean_price"] for r in job.category_means.collect()}
    assert means["Food"] == 8.0


def test_repeats_are_kept(spark):
    job = SalesCleaning(raw_frame(spark, CASE[:2] * 3))
    assert job.clean.count() == 6


def test_lookup_keeps_row_count(spark):
    job = SalesCleaning(raw_frame(spark, CASE))
    assert job.with_mode.count() == job.dated.count()
    assert job.filled.count() == job.dated.count()


def test_result_independent_of_partitioning(spark):
    raw = raw_frame(spark, CASE)
    one = SalesCleaning(raw.coalesce(1)).clean.collect()
    many = SalesCleaning(raw.repartition(7, F.col("transaction_id"))).clean.collect()
    assert as_bag(one) == as_bag(many)
