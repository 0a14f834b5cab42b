"""Parsing, flagging and rule checks on raw transactions.

Validation reports rows; it never removes them.  The only rows a later step
drops for validity are those whose sale date does not parse.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import rules
from ..functions.parsing import parse_boolean, parse_date
from ..schema import BUSINESS_COLUMNS, LANDING_COLUMNS, RAW_COLUMNS


def parse_and_flag(raw: DataFrame, keep_landing: bool = True,
                   extra: list[str] | None = None) -> DataFrame:
    """Type the date and discount, and add the three well-formedness flags.

    One output row per input row.  Other columns pass through unchanged;
    ``extra`` columns are carried after the landing columns.
    """
    typed = [
        parse_date("transaction_date").alias("transaction_date")
        if c == "transaction_date"
        else parse_boolean("discount_applied").alias("discount_applied")
        if c == "discount_applied"
        else F.col(c)
        for c in BUSINESS_COLUMNS
    ]
    flags = [
        rules.valid_transaction_id(F.col("transaction_id")).alias("valid_transaction_id"),
        rules.valid_customer_id(F.col("customer_id")).alias("valid_customer_id"),
        rules.valid_item(F.col("item")).alias("valid_item"),
    ]
    landing = [F.col(c) for c in LANDING_COLUMNS] if keep_landing else []
    return raw.select(*typed, *flags, *landing, *[F.col(c) for c in (extra or [])])


def failing_rows(raw: DataFrame, rule_name: str) -> DataFrame:
    """The raw rows that break one rule, all columns unchanged, repeats kept."""
    return raw.where(rules.rule(rule_name))


def with_violations(raw: DataFrame, column: str = "violations") -> DataFrame:
    """Adds the sorted list of broken rule names to every raw row."""
    return raw.withColumn(column, rules.violations())


def violation_counts(raw: DataFrame) -> DataFrame:
    """One row per rule: how many raw rows break it, in a single pass.

    All eight counts come from one aggregate (partial counts per task, one
    row to merge), then the wide row is unpivoted to one row per rule.
    """
    counts = raw.agg(*[
        F.count_if(rules.rule(name)).cast("bigint").alias(name) for name in rules.RULE_NAMES
    ])
    long = counts.unpivot([], rules.RULE_NAMES, "rule", "violations")
    return long.select(
        "rule",
        F.col("violations").cast("bigint").alias("violations"),
        (F.col("violations") > 0).alias("has_violations"),
    )


def split_quarantine(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(quarantined rows with their violations, rows breaking no rule)."""
    marked = with_violations(raw)
    bad = marked.where(F.size("violations") > 0)
    good = marked.where(F.size("violations") == 0).select(*raw.columns)
    return bad, good


# Reference SQL of the rule checks over a raw view named store_txn (DuckDB dialect).
# Each rule is a boolean expression over raw columns, true when the row breaks it.
RULE_SQL = {
    "customer_id_format": "NOT coalesce(regexp_full_match(customer_id, 'CUST_[A-Z0-9]{2,}\\n?'), false)",
    "date_parse": "(CASE WHEN regexp_full_match(transaction_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') "
                  "THEN try_cast(concat(split_part(transaction_date, '-', 1), '-', "
                  "lpad(split_part(transaction_date, '-', 2), 2, '0'), '-', "
                  "lpad(split_part(transaction_date, '-', 3), 2, '0')) AS DATE) END) IS NULL",
    "discount_boolean": "coalesce(lower(discount_applied) NOT IN ('true', 'false'), false)",
    "item_format": "NOT coalesce(regexp_full_match(item, 'Item_\\p{Nd}+_[A-Z]+\\n?'), false)",
    "location_allowed": "NOT coalesce(location IN ('Online', 'In-store'), false)",
    "price_range": "coalesce((price_per_unit < 0 OR price_per_unit > 10000) AND NOT isnan(price_per_unit), false)",
    "quantity_range": "coalesce(quantity < 0 AND NOT isnan(quantity), false)",
    "transaction_id_format": "NOT coalesce(regexp_full_match(transaction_id, 'T[A-Z0-9]{2}_[A-Z0-9]{7}\\n?'), false)",
}

_RAW_LIST = ", ".join(RAW_COLUMNS)

# Reference SQL: the raw rows breaking one rule (replace __PREDICATE__ with its RULE_SQL).
FAILING_ROWS_SQL = "SELECT " + _RAW_LIST + " FROM store_txn WHERE __PREDICATE__"

# Reference SQL: per-rule violation counts over store_txn.
VIOLATION_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS rule, CAST(count(*) FILTER (WHERE {pred}) AS BIGINT) AS violations, "
    f"count(*) FILTER (WHERE {pred}) > 0 AS has_violations FROM store_txn"
    for name, pred in RULE_SQL.items()
)

# Reference SQL expressions of the parsed sale date and discount flag.
DATE_PARSE_SQL = (
    "CASE WHEN regexp_full_match(transaction_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') "
    "THEN try_cast(concat(split_part(transaction_date, '-', 1), '-', "
    "lpad(split_part(transaction_date, '-', 2), 2, '0'), '-', "
    "lpad(split_part(transaction_date, '-', 3), 2, '0')) AS DATE) END")
DISCOUNT_PARSE_SQL = "CASE lower(discount_applied) WHEN 'true' THEN true WHEN 'false' THEN false END"

# Reference SQL of the parse step: typed date and discount plus the three flags.
PARSED_SELECT_SQL = (
    "SELECT transaction_id, customer_id, category, item, price_per_unit, quantity, total_spent, "
    "payment_method, location, " + DATE_PARSE_SQL + " AS transaction_date, "
    + DISCOUNT_PARSE_SQL + " AS discount_applied, "
    "NOT (" + RULE_SQL["transaction_id_format"] + ") AS valid_transaction_id, "
    "NOT (" + RULE_SQL["customer_id_format"] + ") AS valid_customer_id, "
    "NOT (" + RULE_SQL["item_format"] + ") AS valid_item, "
    "loaded_at, source_file FROM __SOURCE__"
)

# Reference SQL: validation_flags over store_txn.
VALIDATION_FLAGS_SQL = PARSED_SELECT_SQL.replace("__SOURCE__", "store_txn")

# Reference SQL: raw rows breaking any rule, with the sorted list of rule names.
QUARANTINE_SQL = (
    "SELECT * FROM (SELECT " + _RAW_LIST + ", list_filter([" + ", ".join(
        f"CASE WHEN {RULE_SQL[n]} THEN '{n}' END" for n in sorted(RULE_SQL)
    ) + "], lambda x: x IS NOT NULL) AS violations FROM store_txn) WHERE len(violations) > 0"
)

# Reference SQL: raw rows breaking each single rule.
BAD_TRANSACTION_ID_SQL = FAILING_ROWS_SQL.replace("__PREDICATE__", RULE_SQL["transaction_id_format"])
BAD_CUSTOMER_ID_SQL = FAILING_ROWS_SQL.replace("__PREDICATE__", RULE_SQL["customer_id_format"])
BAD_ITEM_SQL = FAILING_ROWS_SQL.replace("__PREDICATE__", RULE_SQL["item_format"])
BAD_PRICE_SQL = FAILING_ROWS_SQL.replace("__PREDICATE__", RULE_SQL["price_range"])
BAD_QUANTITY_SQL = FAILING_ROWS_SQL.replace("__PREDICATE__", RULE_SQL["quantity_range"])
BAD_LOCATION_SQL = FAILING_ROWS_SQL.replace("__PREDICATE__", RULE_SQL["location_allowed"])
BAD_DATE_SQL = FAILING_ROWS_SQL.replace("__PREDICATE__", RULE_SQL["date_parse"])
BAD_DISCOUNT_SQL = FAILING_ROWS_SQL.replace("__PREDICATE__", RULE_SQL["discount_boolean"])

# Reference SQL: every raw row parsed and flagged, with its sorted rule violations.
VALIDATED_ROWS_SQL = (
    PARSED_SELECT_SQL.replace(
        "loaded_at, source_file FROM __SOURCE__",
        "loaded_at, source_file, list_filter([" + ", ".join(
            f"CASE WHEN {RULE_SQL[n]} THEN '{n}' END" for n in sorted(RULE_SQL)
        ) + "], lambda x: x IS NOT NULL) AS violations FROM store_txn"))
