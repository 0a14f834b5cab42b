"""Analyses of the clean table: calendar fields, unit price paid, monthly and item summaries."""

from __future__ import annotations

from functools import reduce
from itertools import combinations
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize
from .cleaning import CLEANING_STAGES_SQL


def calendar_features(clean: DataFrame) -> DataFrame:
    """Year, quarter, month and ISO weekday (Monday 1) of each sale date."""
    d = F.col("transaction_date")
    return clean.select("transaction_id", d, F.year(d).alias("year"), F.quarter(d).alias("quarter"),
                        F.month(d).alias("month"), (F.weekday(d) + 1).alias("iso_weekday"))


def unit_price_paid(clean: DataFrame) -> DataFrame:
    """Amount paid per unit (null for a zero quantity); it contains the label, so never a feature."""
    return clean.select("transaction_id", "price_per_unit", "quantity", "total_spent",
                        F.try_divide("total_spent", "quantity").alias("paid_per_unit"))


def monthly_category_revenue(clean: DataFrame) -> DataFrame:
    """Rows, units, revenue and discounted rows per category and sale month."""
    return clean.groupBy("category", F.trunc("transaction_date", "month").alias("month")).agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"), F.sum("quantity").alias("units"),
        F.sum("total_spent").alias("revenue"),
        F.count_if(F.col("discount_applied")).cast("bigint").alias("discounted_rows"))


def basket_size_by_channel(clean: DataFrame) -> DataFrame:
    """Transactions and their mean units and amount per location and sale month, from one row per transaction."""
    return clean.groupBy("location", F.trunc("transaction_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("transactions"), F.avg("quantity").alias("units_per_transaction"),
        F.avg("total_spent").alias("amount_per_transaction"))


def item_sales_summary(clean: DataFrame) -> DataFrame:
    """Per item: rows, units, revenue, mean price, discount share, distinct customers.

    Customers are counted by first aggregating per (item, customer) -- a
    partially combined aggregate -- and then counting those groups, so a
    hot item or the shared walk-in card never gathers its rows in one task.
    """
    per_customer = clean.groupBy("item", "customer_id").agg(
        F.count(F.lit(1)).alias("_rows"), F.sum("quantity").alias("_units"),
        F.sum("total_spent").alias("_revenue"), F.sum("price_per_unit").alias("_price"),
        F.count_if(F.col("discount_applied")).alias("_disc"))
    return per_customer.groupBy("item").agg(
        F.sum("_rows").cast("bigint").alias("rows"), F.sum("_units").alias("units"),
        F.sum("_revenue").alias("revenue"), (F.sum("_price") / F.sum("_rows")).alias("avg_price"),
        (F.sum("_disc") / F.sum("_rows")).alias("discount_share"),
        F.count(F.lit(1)).cast("bigint").alias("customers"))


# The shared walk-in card used for anonymous purchases.
WALK_IN_CUSTOMER = "CUST_WALKIN"


def discount_effect(clean: DataFrame) -> DataFrame:
    """Per item sold at a discount: units and money per discounted sale beside undiscounted sales like it.

    Sales are alike if item, sale month and location are.  One aggregate sums both kinds for each such cell;
    a cell's undiscounted means then count once for each of its discounted sales.
    """
    sums = {"units": F.col("quantity"), "amount": F.col("total_spent"), "full": F.col("price_per_unit") * F.col("quantity"), "rows": F.lit(1)}
    cells = clean.groupBy("item", F.trunc("transaction_date", "month"), "location").agg(*[
        F.coalesce(F.sum(F.when(F.col("discount_applied") == discounted, value)), F.lit(0)).alias(f"{kind}_{name}")
        for kind, discounted in (("cut", True), ("usual", False)) for name, value in sums.items()]).where("cut_rows > 0")
    comparable = F.col("usual_rows") > 0

    def mean(total: Column) -> Column:
        return F.try_divide(F.sum(F.when(comparable, total)), F.sum(F.when(comparable, F.col("cut_rows"))))

    def usual(name: str) -> Column:
        return F.col("cut_rows") * F.try_divide(f"usual_{name}", "usual_rows")

    return cells.groupBy("item").agg(
        F.sum("cut_rows").alias("discounted_rows"), F.coalesce(F.sum(F.when(comparable, F.col("cut_rows"))), F.lit(0)).alias("comparable_rows"),
        mean(F.col("cut_units")).alias("units"), mean(usual("units")).alias("expected_units"),
        mean(F.col("cut_amount")).alias("amount"), mean(usual("amount")).alias("expected_amount"),
        mean(F.col("cut_full")).alias("full_amount"))


def store_revenue_summary(clean: DataFrame) -> DataFrame:
    """Per store (the two characters after 'T' in a well-formed transaction ID).

    rows, units, revenue, the average ticket (revenue per row) and the share
    of rows paid with the walk-in card.  Rows whose transaction ID is not
    well formed carry no store code and are left out.
    """
    stores = clean.where(F.col("valid_transaction_id")).select(
        F.substring("transaction_id", 2, 2).alias("store_code"), "quantity", "total_spent",
        (F.col("customer_id") == F.lit(WALK_IN_CUSTOMER)).alias("_walk_in"))
    return stores.groupBy("store_code").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"), F.sum("quantity").alias("units"),
        F.sum("total_spent").alias("revenue"), F.avg("total_spent").alias("avg_ticket"),
        (F.count_if(F.col("_walk_in")) / F.count(F.lit(1))).alias("walk_in_share"))


def payment_mix_by_month(clean: DataFrame) -> DataFrame:
    """Per sale month and payment method: rows, revenue and their shares of the month.

    The month totals come from a window over the already aggregated
    (month, method) table, which holds a handful of rows per month.
    """
    per_method = clean.groupBy(F.trunc("transaction_date", "month").alias("month"), "payment_method").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"), F.sum("total_spent").alias("revenue"))
    month = Window.partitionBy("month")
    return per_method.select(
        "month", "payment_method", "rows", "revenue",
        (F.col("rows") / F.sum("rows").over(month)).alias("row_share"),
        (F.col("revenue") / F.sum("revenue").over(month)).alias("revenue_share"))


def customer_repeat_rate(clean: DataFrame) -> DataFrame:
    """Share of identified customers who bought in more than one sale month.

    Identified means a well-formed customer ID other than the walk-in card.
    Two partially combined aggregates: distinct (customer, month) pairs, then
    months per customer; one row out.
    """
    known = clean.where(F.col("valid_customer_id") & (F.col("customer_id") != F.lit(WALK_IN_CUSTOMER)))
    months = known.groupBy("customer_id", F.trunc("transaction_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("_rows"))
    per_customer = months.groupBy("customer_id").agg(F.count(F.lit(1)).alias("_months"))
    return per_customer.agg(
        F.count(F.lit(1)).cast("bigint").alias("customers"),
        F.count_if(F.col("_months") > 1).cast("bigint").alias("repeat_customers"),
    ).withColumn("repeat_rate", F.col("repeat_customers") / F.col("customers"))


def sales_cube(clean: DataFrame) -> DataFrame:
    """Sales by month, category, location and payment method with every subtotal; null means all values.

    Rows are first summed per customer within the finest groups, which are stored.  Sums of the
    sixteen groupings follow from the finest groups.  For exact customer counts, each customer's
    finest groups are gathered once and give the groups of every grouping that the customer is in.
    """
    dimensions = ["month", "category", "location", "payment_method"]
    per_customer = materialize(clean.withColumn("month", F.trunc("transaction_date", "month")).groupBy(
        *dimensions, "customer_id").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("quantity").alias("units"),
        F.sum("total_spent").alias("revenue"), F.count_if("discount_applied").alias("discounted_rows")), "customer-sales")
    sums = ["rows", "units", "revenue", "discounted_rows"]
    finest = per_customer.groupBy(*dimensions).agg(*[F.sum(c).alias(c) for c in sums])
    totals = finest.cube(*dimensions).agg(*[F.sum(c).alias(c) for c in sums])
    groups = per_customer.groupBy("customer_id").agg(F.collect_list(F.struct(*dimensions)).alias("groups"))

    def merged(kept: tuple[str, ...]) -> Column:
        return F.array_distinct(F.transform("groups", lambda g: F.struct(*[
            (g[d] if d in kept else F.lit(None).cast("date" if d == "month" else "string")).alias(d) for d in dimensions])))

    choices = [kept for n in range(len(dimensions) + 1) for kept in combinations(dimensions, n)]
    customers = groups.select(F.explode(F.array(*map(merged, choices))).alias("of")).select(F.inline("of")).groupBy(
        *dimensions).agg(F.count(F.lit(1)).alias("customers"))
    same = reduce(and_, [totals[d].eqNullSafe(customers[d]) for d in dimensions])
    return totals.join(customers, same).select(*[totals[c] for c in dimensions + sums], "customers")


def items_bought_together(clean: DataFrame) -> DataFrame:
    """Pairs of items that the same identified customers bought, with the lift over chance.

    The walk-in card is shared and left out.  Customers with the same set of items are
    counted once with their number, and a set is never longer than the catalogue.
    """
    bought = clean.where(F.col("valid_customer_id") & (F.col("customer_id") != WALK_IN_CUSTOMER)).groupBy(
        "customer_id").agg(F.array_sort(F.collect_set("item")).alias("items"))
    sets = materialize(bought.groupBy("items").agg(F.count(F.lit(1)).alias("n")), "item-sets")
    buyers = materialize(sets.select(F.explode("items").alias("item"), "n").groupBy("item").agg(
        F.sum("n").alias("n")), "item-buyers")
    first = sets.select("n", "items", F.posexplode("items").alias("at", "item_a"))
    pairs = first.select("n", "item_a", F.explode(F.slice("items", F.col("at") + 2, F.size("items"))).alias("item_b"))
    both = pairs.groupBy("item_a", "item_b").agg(F.sum("n").alias("customers_both"))
    total = sets.agg(F.sum("n").alias("_customers"))
    return (both.join(buyers.select(F.col("item").alias("item_a"), F.col("n").alias("customers_a")), "item_a")
            .join(buyers.select(F.col("item").alias("item_b"), F.col("n").alias("customers_b")), "item_b")
            .join(F.broadcast(total))  # one row
            .select("item_a", "item_b", "customers_a", "customers_b", "customers_both",
                    (F.col("customers_both") * F.col("_customers")
                     / (F.col("customers_a") * F.col("customers_b"))).alias("lift")))


# Reference SQL (DuckDB dialect) over a raw view named store_txn.
CALENDAR_FEATURES_SQL = CLEANING_STAGES_SQL + """
SELECT transaction_id, transaction_date, CAST(year(transaction_date) AS INTEGER) AS year,
       CAST(quarter(transaction_date) AS INTEGER) AS quarter,
       CAST(month(transaction_date) AS INTEGER) AS month,
       CAST(isodow(transaction_date) AS INTEGER) AS iso_weekday
FROM clean
"""

UNIT_PRICE_PAID_SQL = CLEANING_STAGES_SQL + """
SELECT transaction_id, price_per_unit, quantity, total_spent,
       CASE WHEN quantity = 0 THEN NULL ELSE total_spent / quantity END AS paid_per_unit
FROM clean
"""

MONTHLY_CATEGORY_REVENUE_SQL = CLEANING_STAGES_SQL + """
SELECT category, CAST(date_trunc('month', transaction_date) AS DATE) AS month,
       CAST(count(*) AS BIGINT) AS rows, sum(quantity) AS units, sum(total_spent) AS revenue,
       CAST(count(*) FILTER (WHERE discount_applied) AS BIGINT) AS discounted_rows
FROM clean GROUP BY 1, 2
"""

ITEM_SALES_SUMMARY_SQL = CLEANING_STAGES_SQL + """
SELECT item, CAST(count(*) AS BIGINT) AS rows, sum(quantity) AS units, sum(total_spent) AS revenue,
       avg(price_per_unit) AS avg_price,
       count(*) FILTER (WHERE discount_applied) / count(*) AS discount_share,
       CAST(count(DISTINCT customer_id) AS BIGINT) AS customers
FROM clean GROUP BY item
"""

DISCOUNT_EFFECT_SQL = CLEANING_STAGES_SQL + """
, sales AS (SELECT *, date_trunc('month', transaction_date) AS month FROM clean),
usual AS (SELECT item, month, location, avg(quantity) AS units, avg(total_spent) AS amount
          FROM sales WHERE NOT discount_applied GROUP BY ALL)
SELECT s.item, count(*) AS discounted_rows, count(u.item) AS comparable_rows,
       avg(quantity) FILTER (u.item IS NOT NULL) AS units, avg(u.units) AS expected_units,
       avg(total_spent) FILTER (u.item IS NOT NULL) AS amount, avg(u.amount) AS expected_amount,
       avg(price_per_unit * quantity) FILTER (u.item IS NOT NULL) AS full_amount
FROM sales s LEFT JOIN usual u ON s.item = u.item AND s.month = u.month AND s.location = u.location
WHERE discount_applied GROUP BY s.item
"""

STORE_REVENUE_SQL = CLEANING_STAGES_SQL + """
SELECT substr(transaction_id, 2, 2) AS store_code, CAST(count(*) AS BIGINT) AS rows,
       sum(quantity) AS units, sum(total_spent) AS revenue, avg(total_spent) AS avg_ticket,
       count(*) FILTER (WHERE customer_id = 'CUST_WALKIN') / count(*) AS walk_in_share
FROM clean WHERE valid_transaction_id GROUP BY 1
"""

PAYMENT_MIX_SQL = CLEANING_STAGES_SQL + """
, m AS (SELECT CAST(date_trunc('month', transaction_date) AS DATE) AS month, payment_method,
               count(*) AS rows, sum(total_spent) AS revenue FROM clean GROUP BY 1, 2)
SELECT month, payment_method, CAST(rows AS BIGINT) AS rows, revenue,
       rows / sum(rows) OVER (PARTITION BY month) AS row_share,
       revenue / sum(revenue) OVER (PARTITION BY month) AS revenue_share
FROM m
"""

CUSTOMER_REPEAT_SQL = CLEANING_STAGES_SQL + """
, c AS (SELECT customer_id, count(DISTINCT date_trunc('month', transaction_date)) AS months
        FROM clean WHERE valid_customer_id AND customer_id <> 'CUST_WALKIN' GROUP BY customer_id)
SELECT CAST(count(*) AS BIGINT) AS customers,
       CAST(count(*) FILTER (WHERE months > 1) AS BIGINT) AS repeat_customers,
       count(*) FILTER (WHERE months > 1) / count(*) AS repeat_rate
FROM c
"""

SALES_CUBE_SQL = CLEANING_STAGES_SQL + """
SELECT CAST(date_trunc('month', transaction_date) AS DATE) AS month, category, location, payment_method,
       CAST(count(*) AS BIGINT) AS rows, sum(quantity) AS units, sum(total_spent) AS revenue,
       CAST(count(*) FILTER (WHERE discount_applied) AS BIGINT) AS discounted_rows,
       CAST(count(DISTINCT customer_id) AS BIGINT) AS customers
FROM clean GROUP BY CUBE (1, 2, 3, 4) HAVING count(*) > 0
"""

ITEMS_BOUGHT_TOGETHER_SQL = CLEANING_STAGES_SQL + """
, b AS (SELECT DISTINCT customer_id AS c, item FROM clean
        WHERE valid_customer_id AND customer_id <> 'CUST_WALKIN'),
buyers AS (SELECT item, count(*) AS n FROM b GROUP BY item),
pairs AS (SELECT x.item AS item_a, y.item AS item_b, count(*) AS n
          FROM b x JOIN b y ON x.c = y.c AND x.item < y.item GROUP BY 1, 2)
SELECT item_a, item_b, a.n AS customers_a, z.n AS customers_b, pairs.n AS customers_both,
       pairs.n * (SELECT count(DISTINCT c) FROM b) / (a.n * z.n) AS lift
FROM pairs JOIN buyers a ON a.item = item_a JOIN buyers z ON z.item = item_b
"""
