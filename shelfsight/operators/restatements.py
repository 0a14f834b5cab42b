"""How reported revenue of past months changes as late sales and corrections land."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.parsing import parse_date
from .validation import PARSED_SELECT_SQL
from .versions import KEY, NEWEST, newest_per_key


def revenue_restatements(raw: DataFrame) -> DataFrame:
    """Per sale month and landing month in which its revenue moved: what entered, what left, and the revenue after.

    A transaction counts with its newest version landed so far.  Versions are first reduced to
    one for each landing month, so the history of an ID that is sent again without end has one row a month.
    A version without a total or a real date takes its transaction out of the revenue.
    """
    landed = raw.where(F.col(KEY).isNotNull()).withColumn("_version", F.struct(KEY, F.trunc("loaded_at", "month").alias("landing_month")))
    sale_month, amount = F.trunc(parse_date("transaction_date"), "month"), F.col("total_spent")
    counts = sale_month.isNotNull() & amount.isNotNull()
    states = newest_per_key(landed, NEWEST, "_version").select(
        KEY, F.col("_version.landing_month").alias("landing_month"),
        F.when(counts, F.struct(sale_month.alias("sale_month"), amount.alias("amount"))).alias("new"))
    history = Window.partitionBy(KEY).orderBy("landing_month")
    moved = states.select("landing_month", "new", F.lag("new").over(history).alias("old"),
                          (F.row_number().over(history) == 1).alias("first")).where(~F.col("new").eqNullSafe(F.col("old")))

    def move(state: str, kind: Column, sign: int) -> Column:
        return F.when(F.col(state).isNotNull(), F.struct(
            F.col(f"{state}.sale_month").alias("sale_month"), F.col(f"{state}.amount").alias("amount"), kind.alias("kind"), F.lit(sign).alias("sign")))

    entry = F.when(F.col("first"), "first").otherwise("in")
    moves = moved.select("landing_month", F.inline(F.array_compact(F.array(move("new", entry, 1), move("old", F.lit("out"), -1)))))
    by_kind = [F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("amount"))), F.lit(0.0)).alias(name)
               for kind, name in (("first", "first_landed"), ("in", "corrected_in"), ("out", "corrected_out"))]
    monthly = moves.groupBy("sale_month", "landing_month").agg(*by_kind, F.sum("sign").alias("_rows"))
    so_far = Window.partitionBy("sale_month").orderBy("landing_month")
    revenue = F.sum(F.col("first_landed") + F.col("corrected_in") - F.col("corrected_out")).over(so_far)
    return monthly.withColumn("revenue", F.when(F.sum("_rows").over(so_far) > 0, revenue).otherwise(0.0)).drop("_rows")


# Reference SQL (DuckDB dialect) over store_txn and txn_arrivals; revenue is summed anew for each month.
REVENUE_RESTATEMENTS_SQL = """
WITH sent AS (SELECT * FROM store_txn UNION ALL SELECT * FROM txn_arrivals),
newest AS (SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (
    PARTITION BY transaction_id, date_trunc('month', loaded_at)
    ORDER BY loaded_at DESC, source_file DESC, total_spent DESC NULLS LAST, customer_id DESC NULLS LAST,
             category DESC NULLS LAST, item DESC NULLS LAST, price_per_unit DESC NULLS LAST, quantity DESC NULLS LAST,
             payment_method DESC NULLS LAST, location DESC NULLS LAST, transaction_date DESC NULLS LAST,
             discount_applied DESC NULLS LAST) AS rn
  FROM sent WHERE transaction_id IS NOT NULL) WHERE rn = 1),
parsed AS (""" + PARSED_SELECT_SQL.replace("__SOURCE__", "newest") + """),
states AS (SELECT transaction_id, CAST(date_trunc('month', loaded_at) AS DATE) AS landed,
                  CASE WHEN total_spent IS NOT NULL THEN CAST(date_trunc('month', transaction_date) AS DATE) END AS sold,
                  CASE WHEN transaction_date IS NOT NULL THEN total_spent END AS amount FROM parsed),
steps AS (SELECT *, lag(sold) OVER w AS old_sold, lag(amount) OVER w AS old_amount,
                 row_number() OVER w AS n, lead(landed) OVER w AS until
          FROM states WINDOW w AS (PARTITION BY transaction_id ORDER BY landed)),
changed AS (SELECT * FROM steps WHERE sold IS DISTINCT FROM old_sold OR amount IS DISTINCT FROM old_amount),
moves AS (SELECT sold AS sale_month, landed, CASE WHEN n = 1 THEN amount ELSE 0 END AS first_in,
                 CASE WHEN n > 1 THEN amount ELSE 0 END AS later_in, 0 AS gone FROM changed WHERE sold IS NOT NULL
          UNION ALL SELECT old_sold, landed, 0, 0, old_amount FROM changed WHERE old_sold IS NOT NULL),
months AS (SELECT sale_month, landed, sum(first_in) AS first_landed, sum(later_in) AS corrected_in, sum(gone) AS corrected_out
           FROM moves GROUP BY ALL)
SELECT sale_month, m.landed AS landing_month, first_landed, corrected_in, corrected_out, coalesce(sum(amount), 0) AS revenue
FROM months m LEFT JOIN steps s ON s.sold = sale_month AND s.landed <= m.landed AND (until IS NULL OR until > m.landed)
GROUP BY ALL
"""
