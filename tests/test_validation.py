import math

from pyspark.sql import functions as F

from shelfsight.functions import rules
from shelfsight.functions.parsing import parse_boolean, parse_date
from shelfsight.operators import imputation
from shelfsight.operators.validation import split_quarantine, violation_counts

from .helpers import raw_frame


def _values(spark, values, dtype, expr):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_pattern_matches_whole_value_and_null_fails(spark):
    got = _values(spark, ["abc", "xab", None], "string", lambda c: rules.full_match(c, "ab.*"))
    assert got == [True, False, False]


def test_item_pattern(spark):
    values = ["Item_12_GRD", "Item_١٢_GRD", "Item_12_grd", "Item 12 GRD", "Item__GRD",
              "Item_12_GRD\n", "Item_12_GRD\n\n", "Item_12_GRD ", None]
    got = _values(spark, values, "string", rules.valid_item)
    assert got == [True, True, False, False, False, True, False, False, False]


def test_price_bounds_are_inclusive_and_null_or_nan_pass(spark):
    values = [0.0, 10000.0, -0.5, 10000.5, None, float("nan")]
    got = _values(spark, values, "double", lambda c: rules.outside_range(c, 0.0, 10000.0))
    assert got == [False, False, True, True, False, False]


def test_dates(spark):
    values = ["2024-01-05", "2024-1-6", "2024-02-30", "2024-01-05 10:00:00", "05/01/2024", "", "unknown", None]
    got = _values(spark, values, "string", parse_date)
    assert [str(v) if v else None for v in got] == ["2024-01-05", "2024-01-06", None, None, None, None, None, None]


def test_discount_words(spark):
    values = ["True", "false", "TRUE", "yes", "1", "N", "Yes ", None]
    assert _values(spark, values, "string", parse_boolean) == [True, False, True, None, None, None, None, None]
    flagged = _values(spark, values, "string", lambda c: F.coalesce(~rules.is_boolean_word(c), F.lit(False)))
    assert flagged == [False, False, False, True, True, True, True, False]


def test_quantity_from_zero_price_is_null(spark):
    df = spark.createDataFrame([(10.0, 0.0, None)], "t double, p double, q double")
    got = df.select(imputation.derive_quantity(F.col("q"), F.col("t"), F.col("p"))).first()[0]
    assert got is None


def test_discount_inference_is_false_when_an_operand_is_missing(spark):
    df = spark.createDataFrame([(None, 15.0, 5.0, 4.0), (None, 15.0, 5.0, None), (True, 20.0, 5.0, 4.0)],
                               "d boolean, t double, p double, q double")
    got = [r[0] for r in df.select(imputation.fill_discount(F.col("d"), F.col("t"), F.col("p"), F.col("q"))).collect()]
    assert got == [True, False, True]


def test_violation_counts_and_quarantine_agree(spark):
    # Made-up raw rows: one clean, one broken twice over, one all null.
    rows = [
        ("TXN_0000001", "CUST_01", "Food", "Item_1_FOOD", 5.0, 2.0, 10.0, "Cash", "Online", "2024-01-05", "True"),
        ("txn-4", "CUST_4", "Food", "junk", -5.0, -1.0, 15.0, "Cash", "Phone", "2024-02-30", "yes"),
        ("txn-4", "CUST_4", "Food", "junk", -5.0, -1.0, 15.0, "Cash", "Phone", "2024-02-30", "yes"),
        (None, None, None, None, None, None, None, None, None, None, None),
    ]
    raw = raw_frame(spark, rows)
    counts = {r["rule"]: r["violations"] for r in violation_counts(raw).collect()}
    assert counts == {"customer_id_format": 3, "date_parse": 3, "discount_boolean": 2, "item_format": 3,
                      "location_allowed": 3, "price_range": 2, "quantity_range": 2, "transaction_id_format": 3}
    bad, good = split_quarantine(raw)
    assert good.count() == 1 and bad.count() == 3
    lists = [r["violations"] for r in bad.collect()]
    assert all(v == sorted(v) and v for v in lists)
    assert math.isclose(sum(len(v) for v in lists), sum(counts.values()))
