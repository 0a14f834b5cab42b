import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F
from shelfsight.schema import RAW_COLUMNS
from shelfsight.sources import manifest

from .helpers import raw_frame

HEADER_A = ("Transaction ID,Customer ID,Category,Item,Price Per Unit,Quantity,Total Spent,"
            "Payment Method,Location,Transaction Date,Discount Applied")
HEADER_B = ("Item,Category,Transaction ID,Customer ID,Transaction Date,Price Per Unit,Quantity,"
            "Total Spent,Payment Method,Location,Discount Applied,Store Note")

# Made-up export lines for the test.
LINES = [
    ("a.csv", 1, HEADER_A),
    ("a.csv", 2, 'TAB_0000001,CUST_01,"Home, Kitchen & Dining",Item_1_HKD, 5 ,2,10,Cash,Online,2024-01-05,True'),
    ("a.csv", 3, ""),
    ("a.csv", 4, 'TAB_0000002,CUST_02,Food,"Say ""hi""",N/A,NA,  ,Card,In-store,2024-1-6,null'),
    ("a.csv", 5, "TAB_0000003,CUST_03,Food,Item_2_FOOD,5,1"),
    ("a.csv", 6, "TAB_0000004,CUST_04,Food,Item_2_FOOD,5,1,5,Cash,Online,2024-01-07,False,extra"),
    ("a.csv", 7, "TAB_0000005, CUST_05 ,Food,#N/A,abc,-5,10.9375,Cash,Online,unknown, None "),
    ("b.csv", 1, HEADER_B),
    ("b.csv", 2, "Item_3_FOOD,Food,TBB_0000001,CUST_09,2024-02-01,2.5,4,10,Cash,Online,false,note, with comma"),
    ("b.csv", 3, 'Item_3_FOOD,Food,TBB_0000002,CUST_09,2024-02-01,2.5,4,10,Cash,Online,false,"note, quoted"'),
]


@pytest.fixture()
def lines(spark):
    return spark.createDataFrame(LINES, "source_file string, line_no bigint, line string")


def _row(tid, total, loaded, source="raw/a.csv"):
    return (tid, "CUST_01", "Food", "Item_1_FOOD", 5.0, 1.0, total, "Cash", "Online", "2024-01-05", "True",
            loaded, source)


def test_ingest_resumes_without_loading_a_file_twice(spark, scratch):
    t = [dt.datetime(2024, 1, d) for d in range(1, 6)]
    rows = raw_frame(spark, [_row("T1", 1.0, t[0], "f1"), _row("T2", 2.0, t[0], "f1"),
                             _row("T3", 3.0, t[1], "f2"), _row("T4", 4.0, t[2], "f3")])
    # Made-up landing log: f2 lands twice, f9 has no rows.
    man = spark.createDataFrame(
        [(0, "f1", t[0], 2, 10, "landed"), (1, "f2", t[1], 1, 10, "landed"), (2, "f3", t[2], 1, 10, "landed"),
         (3, "f2", t[3], 1, 10, "relanded"), (4, "f9", t[4], 5, 10, "landed")],
        "landing_id bigint, source_file string, landed_at timestamp, declared_rows bigint, byte_size bigint, "
        "status string")
    table, ledger = os.path.join(scratch, "raw"), os.path.join(scratch, "ledger")
    assert manifest.ingest_round(spark, man, rows, table, ledger, max_files=1) == 1
    result = manifest.ingest_all(spark, man, rows, table, ledger, max_files=1)
    got = sorted((r["source_file"], r["first_landed_at"], r["rows_loaded"]) for r in result.collect())
    assert got == [("f1", t[0], 2), ("f2", t[1], 1), ("f3", t[2], 1)]
    assert spark.read.parquet(table).count() == 4
    assert manifest.ingest_round(spark, man, rows, table, ledger) == 0


def test_manifest_reconciliation_statuses(spark):
    t = dt.datetime(2024, 1, 1)
    man = spark.createDataFrame(
        [(0, "f1", t, 2, 1, "landed"), (1, "f2", t, None, 1, "landed"), (2, "f3", t, 1, 1, "landed"),
         (3, "f3", t + dt.timedelta(days=1), 3, 1, "relanded")],
        "landing_id bigint, source_file string, landed_at timestamp, declared_rows bigint, byte_size bigint, "
        "status string")
    rows = raw_frame(spark, [_row("T1", 1.0, t, "f1"), _row("T2", 1.0, t, "f1"), _row("T3", 1.0, t, "f3")])
    got = {r["source_file"]: (r["landings"], r["declared_rows"], r["actual_rows"], r["status"])
           for r in manifest.reconcile(man, [rows], None).collect()}
    assert got == {"f1": (1, 2, 2, "match"), "f2": (1, None, 0, "undeclared"), "f3": (2, 3, 1, "mismatch")}


def test_raw_columns_are_unchanged_by_reading(spark, small_dir):
    from shelfsight.sources.tables import read_raw
    assert read_raw(spark, small_dir).columns == RAW_COLUMNS
    assert dict(read_raw(spark, small_dir).dtypes)["loaded_at"] == "timestamp"
    assert read_raw(spark, small_dir).where(F.col("loaded_at").isNull()).count() == 0


def test_not_a_number_is_not_missing(spark):
    from shelfsight.operators.imputation import drop_rows_with_nulls
    df = spark.createDataFrame([(float("nan"), "a"), (None, "b"), (1.0, None), (2.0, "c")], "x double, y string")
    assert [r["y"] for r in drop_rows_with_nulls(df, ["x", "y"]).collect()] == ["a", "c"]


def test_each_landed_file_is_written_by_one_task(spark, scratch):
    landed = dt.datetime(2024, 1, 1)
    files = spark.createDataFrame([(i, f"{i}.csv", landed) for i in range(3)], "landing_id int, source_file string, landed_at timestamp")
    rows = raw_frame(spark, [(None,) * 11]).drop("source_file").crossJoin(
        spark.range(600, numPartitions=6).select(F.concat(F.col("id") % 3, F.lit(".csv")).alias("source_file")))
    ledger = manifest.ingest_all(spark, files, rows, f"{scratch}/raw", f"{scratch}/ledger").collect()
    assert [r["rows_loaded"] for r in ledger] == [200] * 3
    assert len(glob.glob(f"{scratch}/raw/*/part-*")) == 3
