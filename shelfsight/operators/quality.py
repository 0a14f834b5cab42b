"""Data-quality trends: invalid shares, late landings, repeats, discount consistency."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import rules
from ..functions.parsing import parse_boolean, parse_date
from ..schema import RAW_COLUMNS
from ..session import exchanged

# A row is late when its sale date lies more than this many days before its landing day.
LATE_AFTER_DAYS = 30


def landing_day(ts: str = "loaded_at") -> F.Column:
    """Calendar day of a landing timestamp in the session time zone (UTC for these jobs)."""
    return F.to_date(F.col(ts))


def quality_by(raw: DataFrame, key: str) -> DataFrame:
    """rows, invalid_rows (breaking any rule) and invalid_share per value of ``key``."""
    return (raw.groupBy(key)
            .agg(F.count(F.lit(1)).cast("bigint").alias("rows"),
                 F.count_if(rules.breaks_any()).cast("bigint").alias("invalid_rows"))
            .withColumn("invalid_share", F.col("invalid_rows") / F.col("rows")))


def quality_by_load_day(raw: DataFrame) -> DataFrame:
    """Per landing day: volume, invalid rows, late rows and repeated copies.

    Repeats are counted by first collapsing identical rows (all 13 columns,
    landing time included, so copies share a day) with their multiplicity.
    Rows are exchanged before that, since few are copies and no task could hold all of its own.
    """
    sale_date = parse_date("transaction_date")
    day = landing_day()
    flagged = raw.select(
        *RAW_COLUMNS,
        rules.breaks_any().alias("_invalid"),
        F.coalesce(F.datediff(day, sale_date) > LATE_AFTER_DAYS, F.lit(False)).alias("_late"),
    )
    groups = exchanged(flagged, raw.count(), *RAW_COLUMNS).groupBy(*RAW_COLUMNS, "_invalid", "_late").agg(F.count(F.lit(1)).alias("_copies"))
    return (groups.groupBy(landing_day().alias("load_day"))
            .agg(F.sum("_copies").cast("bigint").alias("rows"),
                 F.sum(F.when(F.col("_invalid"), F.col("_copies")).otherwise(0)).cast("bigint").alias("invalid_rows"),
                 F.sum(F.when(F.col("_late"), F.col("_copies")).otherwise(0)).cast("bigint").alias("late_rows"),
                 F.sum(F.col("_copies") - 1).cast("bigint").alias("repeated_rows")))


def late_arrivals(raw: DataFrame) -> DataFrame:
    """Per sale month: rows, late rows, the longest delay and the late share."""
    sale_date = parse_date("transaction_date")
    dated = raw.select(sale_date.alias("sale_date"), landing_day().alias("load_day")).where(
        F.col("sale_date").isNotNull())
    delay = F.datediff("load_day", "sale_date")
    return (dated.groupBy(F.trunc("sale_date", "month").alias("month"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("rows"),
                 F.count_if(delay > LATE_AFTER_DAYS).cast("bigint").alias("late_rows"),
                 F.max(delay).cast("int").alias("max_delay_days"))
            .withColumn("late_share", F.col("late_rows") / F.col("rows")))


def discount_consistency(raw: DataFrame) -> DataFrame:
    """Stated discount flag against the amounts: rows per (stated, implied) pair."""
    stated = parse_boolean("discount_applied")
    rows = raw.select(stated.alias("stated"), "price_per_unit", "quantity", "total_spent").where(
        F.col("stated").isNotNull() & F.col("price_per_unit").isNotNull()
        & F.col("quantity").isNotNull() & F.col("total_spent").isNotNull())
    implied = F.col("total_spent") < F.col("price_per_unit") * F.col("quantity")
    return rows.groupBy("stated", implied.alias("implied")).agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"))


def mode_ambiguity(dated: DataFrame) -> DataFrame:
    """(category, price) groups of valid items that carry several different items."""
    rows = dated.where(F.col("valid_item") & F.col("category").isNotNull()
                       & F.col("price_per_unit").isNotNull())
    counts = rows.groupBy("category", "price_per_unit", "item").agg(F.count(F.lit(1)).alias("_n"))
    top = F.min(F.struct(F.negative("_n").alias("neg"), F.col("item").alias("item")))
    groups = counts.groupBy("category", "price_per_unit").agg(
        F.count(F.lit(1)).cast("bigint").alias("items"),
        F.sum("_n").cast("bigint").alias("rows"),
        top.alias("_top"))
    return groups.where(F.col("items") >= 2).select(
        "category", "price_per_unit", "items", "rows",
        F.col("_top.item").alias("top_item"),
        (F.negative(F.col("_top.neg")) / F.col("rows")).alias("top_share"))


def _quality_sql() -> str:
    from .validation import DATE_PARSE_SQL, DISCOUNT_PARSE_SQL, RULE_SQL
    any_rule = " OR ".join(f"({p})" for p in RULE_SQL.values())
    return f"""WITH flagged AS (
  SELECT *, ({any_rule}) AS invalid, {DATE_PARSE_SQL} AS sale_date, {DISCOUNT_PARSE_SQL} AS stated
  FROM store_txn
)
"""


# Reference SQL (DuckDB dialect): each raw row with an any-rule flag and its parsed date and discount.
FLAGGED_ROWS_SQL = _quality_sql()

# Reference SQL: invalid share per raw category.
QUALITY_BY_CATEGORY_SQL = FLAGGED_ROWS_SQL + """
SELECT category, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE invalid) AS BIGINT) AS invalid_rows,
       count(*) FILTER (WHERE invalid) / count(*) AS invalid_share
FROM flagged GROUP BY category
"""

# Reference SQL: per landing day volume, invalid, late and repeated rows.
QUALITY_BY_LOAD_DAY_SQL = FLAGGED_ROWS_SQL + """
, copies AS (
  SELECT *, row_number() OVER (PARTITION BY transaction_id, customer_id, category, item, price_per_unit,
         quantity, total_spent, payment_method, location, transaction_date, discount_applied, loaded_at,
         source_file) AS copy_no
  FROM flagged)
SELECT CAST(loaded_at AS DATE) AS load_day, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE invalid) AS BIGINT) AS invalid_rows,
       CAST(count(*) FILTER (WHERE date_diff('day', sale_date, CAST(loaded_at AS DATE)) > 30) AS BIGINT) AS late_rows,
       CAST(count(*) FILTER (WHERE copy_no > 1) AS BIGINT) AS repeated_rows
FROM copies GROUP BY 1
"""

# Reference SQL: late landings per sale month.
LATE_ARRIVALS_SQL = FLAGGED_ROWS_SQL + """
SELECT CAST(date_trunc('month', sale_date) AS DATE) AS month, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE date_diff('day', sale_date, CAST(loaded_at AS DATE)) > 30) AS BIGINT) AS late_rows,
       CAST(max(date_diff('day', sale_date, CAST(loaded_at AS DATE))) AS INTEGER) AS max_delay_days,
       count(*) FILTER (WHERE date_diff('day', sale_date, CAST(loaded_at AS DATE)) > 30) / count(*) AS late_share
FROM flagged WHERE sale_date IS NOT NULL GROUP BY 1
"""

# Reference SQL: stated discount flags against the implied one.
DISCOUNT_CONSISTENCY_SQL = FLAGGED_ROWS_SQL + """
SELECT stated, total_spent < price_per_unit * quantity AS implied, CAST(count(*) AS BIGINT) AS rows
FROM flagged
WHERE stated IS NOT NULL AND price_per_unit IS NOT NULL AND quantity IS NOT NULL AND total_spent IS NOT NULL
GROUP BY 1, 2
"""
