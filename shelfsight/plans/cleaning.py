"""Raw transactions -> clean transformed table.

The steps run in this order, and the order matters:

1. drop rows whose sale date does not parse (before any statistic);
2. flag transaction ID, customer ID and item from the raw values;
3. rows with a malformed or missing item take the most frequent item of
   their (category, unit price) group, even when that is null;
4. a missing discount flag is inferred from total < price x quantity;
5. a missing price takes its category's mean price (a null category
   erases the price);
6. a missing quantity is total / price;
7. a missing total is price x quantity;
8. items still missing take the (category, price) mode recomputed now,
   which sees the imputed prices;
9. rows still holding a null are dropped.

The three statistics (item modes before and after imputation, category
means) are each aggregated once and written to the scratch area, so every
later use sees the same values and a small table is broadcast by size.
They are also the frozen state used to clean new arrivals without refitting.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators import imputation as imp
from ..operators.validation import parse_and_flag
from ..schema import CLEAN_COLUMNS, PARSED_COLUMNS
from ..session import materialize

GROUP_KEYS = ["category", "price_per_unit"]


@dataclass(frozen=True)
class CleaningStatistics:
    """Statistics learned by the cleaning job, reusable to clean new rows."""

    item_modes: DataFrame       # category, price_per_unit, mode_item (step 3)
    category_means: DataFrame   # category, category_mean_price (step 5)
    refill_modes: DataFrame     # category, price_per_unit, refill_item (step 8)


def _keep(df: DataFrame, columns: list[str]) -> DataFrame:
    return df.select(*columns)


def drop_invalid_dates(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("transaction_date").isNotNull())


def with_item_mode(dated: DataFrame, item_modes: DataFrame) -> DataFrame:
    """Each row with the item mode of its (category, price) group attached."""
    return _keep(imp.attach_lookup(dated, item_modes, GROUP_KEYS), dated.columns + ["mode_item"])


def repair_items(with_mode: DataFrame) -> DataFrame:
    """Malformed or missing items become the group mode; the flag is kept as is."""
    columns = [c for c in with_mode.columns if c != "mode_item"]
    return with_mode.withColumn(
        "item", imp.replace_where_invalid(F.col("item"), F.col("valid_item"), F.col("mode_item"))
    ).select(*columns)


def infer_discounts(df: DataFrame) -> DataFrame:
    return df.withColumn("discount_applied", imp.fill_discount(
        F.col("discount_applied"), F.col("total_spent"), F.col("price_per_unit"), F.col("quantity")))


def fill_prices(df: DataFrame, category_means: DataFrame) -> DataFrame:
    joined = imp.attach_lookup(df, category_means, ["category"])
    return _keep(joined.withColumn("price_per_unit", imp.fill_from_group_mean(
        F.col("price_per_unit"), F.col("category"), F.col("category_mean_price"))), df.columns)


def derive_quantities(df: DataFrame) -> DataFrame:
    return df.withColumn("quantity", imp.derive_quantity(
        F.col("quantity"), F.col("total_spent"), F.col("price_per_unit")))


def derive_totals(df: DataFrame) -> DataFrame:
    return df.withColumn("total_spent", imp.derive_total(
        F.col("total_spent"), F.col("price_per_unit"), F.col("quantity")))


def refill_items(df: DataFrame, refill_modes: DataFrame) -> DataFrame:
    joined = imp.attach_lookup(df, refill_modes, GROUP_KEYS)
    return _keep(joined.withColumn("item", F.coalesce(F.col("item"), F.col("refill_item"))), df.columns)


def drop_incomplete(df: DataFrame) -> DataFrame:
    return imp.drop_rows_with_nulls(df, CLEAN_COLUMNS).select(*CLEAN_COLUMNS)


class SalesCleaning:
    """The cleaning job over one raw table, with every intermediate stage exposed.

    Stages are built lazily; asking for a later stage materialises the
    statistics it depends on (small aggregates only, never the fact rows).
    Columns named in ``carried`` pass through every stage up to ``filled`` unchanged.
    """

    def __init__(self, raw: DataFrame, statistics: CleaningStatistics | None = None, carried: list[str] | None = None):
        self.raw = raw
        self._carried = carried or []
        self._frozen = statistics

    @cached_property
    def parsed(self) -> DataFrame:
        return parse_and_flag(self.raw, extra=self._carried).select(*PARSED_COLUMNS, *self._carried)

    @cached_property
    def dated(self) -> DataFrame:
        """Parsed rows with a valid date."""
        return drop_invalid_dates(self.parsed)

    @cached_property
    def item_counts(self) -> DataFrame:
        """Dated rows counted by category, price, item and item validity.

        All statistics follow from these counts, because no step but the ones
        repeated on them changes those columns.  So learning them takes one pass
        over the raw rows, and writes none of them.
        """
        return materialize(self.dated.groupBy(*GROUP_KEYS, "item", "valid_item").agg(
            F.count(F.lit(1)).alias("rows")), "item-counts")

    @cached_property
    def item_modes(self) -> DataFrame:
        if self._frozen is not None:
            return self._frozen.item_modes
        return materialize(imp.group_mode(self.item_counts, GROUP_KEYS, "item", "mode_item", "rows"), "item-modes")

    @cached_property
    def with_mode(self) -> DataFrame:
        return with_item_mode(self.dated, self.item_modes)

    @cached_property
    def repaired(self) -> DataFrame:
        return repair_items(self.with_mode)

    @cached_property
    def discounted(self) -> DataFrame:
        return infer_discounts(self.repaired)

    @cached_property
    def category_means(self) -> DataFrame:
        if self._frozen is not None:
            return self._frozen.category_means
        return materialize(
            imp.group_mean(self.item_counts, "category", "price_per_unit", "category_mean_price", "rows"),
            "category-means")

    @cached_property
    def priced(self) -> DataFrame:
        return fill_prices(self.discounted, self.category_means)

    @cached_property
    def with_quantity(self) -> DataFrame:
        return derive_quantities(self.priced)

    @cached_property
    def with_total(self) -> DataFrame:
        return derive_totals(self.with_quantity)

    @cached_property
    def refill_modes(self) -> DataFrame:
        if self._frozen is not None:
            return self._frozen.refill_modes
        repaired = repair_items(with_item_mode(self.item_counts, self.item_modes))
        return materialize(imp.group_mode(
            fill_prices(repaired, self.category_means), GROUP_KEYS, "item", "refill_item", "rows"), "refill-modes")

    @cached_property
    def filled(self) -> DataFrame:
        return refill_items(self.with_total, self.refill_modes)

    @cached_property
    def clean(self) -> DataFrame:
        return drop_incomplete(self.filled)

    @cached_property
    def clean_with_landing(self) -> DataFrame:
        """The clean rows with loaded_at and source_file still attached."""
        return imp.drop_rows_with_nulls(self.filled, CLEAN_COLUMNS).select(*PARSED_COLUMNS)

    @property
    def statistics(self) -> CleaningStatistics:
        return CleaningStatistics(self.item_modes, self.category_means, self.refill_modes)


def clean_sales(raw: DataFrame) -> DataFrame:
    """The clean transformed table of a raw transaction table."""
    return SalesCleaning(raw).clean


# Cleaning steps reported by the imputation audit, in pipeline order.
AUDIT_STEPS = ["drop_invalid_date", "repair_item", "infer_discount", "fill_price",
               "derive_quantity", "derive_total", "fill_item", "drop_incomplete"]


def imputation_audit(job: SalesCleaning) -> DataFrame:
    """How many rows each cleaning step removed or filled (one row per step).

    The steps are re-run on the dated rows with the job's own (already
    materialised) statistics and with each column's incoming value carried
    alongside, so every count comes from one pass over the dated rows plus
    one count of unparseable dates.
    """
    stats = job.statistics
    dated = job.dated.withColumns({
        "_price_in": F.col("price_per_unit"), "_quantity_in": F.col("quantity"),
        "_total_in": F.col("total_spent"), "_discount_in": F.col("discount_applied")})
    repaired = repair_items(with_item_mode(dated, stats.item_modes)).withColumn(
        "_item_repaired", F.col("item"))
    filled = refill_items(derive_totals(derive_quantities(fill_prices(
        infer_discounts(repaired), stats.category_means))), stats.refill_modes)
    counts = filled.agg(
        F.count_if(~F.col("valid_item") & F.col("_item_repaired").isNotNull()).alias("repair_item"),
        F.count_if(F.col("_discount_in").isNull()).alias("infer_discount"),
        F.count_if(F.col("_price_in").isNull() & F.col("price_per_unit").isNotNull()).alias("fill_price"),
        F.count_if(F.col("_quantity_in").isNull() & F.col("quantity").isNotNull()).alias("derive_quantity"),
        F.count_if(F.col("_total_in").isNull() & F.col("total_spent").isNotNull()).alias("derive_total"),
        F.count_if(F.col("_item_repaired").isNull() & F.col("item").isNotNull()).alias("fill_item"),
        F.count_if(imp.any_null(CLEAN_COLUMNS)).alias("drop_incomplete"))
    dropped = job.parsed.agg(F.count_if(F.col("transaction_date").isNull()).alias("drop_invalid_date"))
    long = dropped.unpivot([], ["drop_invalid_date"], "step", "rows_affected").unionByName(
        counts.unpivot([], AUDIT_STEPS[1:], "step", "rows_affected"))
    return long.select("step", F.col("rows_affected").cast("bigint").alias("rows_affected"))


def raw_to_clean_by_category(job: SalesCleaning) -> DataFrame:
    """Per raw category (null its own row): rows in, dropped per reason, rows out."""
    bad_date = job.parsed.where(F.col("transaction_date").isNull()).select(
        "category", F.lit("date").alias("_outcome"))
    rest = job.filled.select(
        "category", F.when(imp.any_null(CLEAN_COLUMNS), F.lit("incomplete")).otherwise(F.lit("clean"))
        .alias("_outcome"))
    outcomes = bad_date.unionByName(rest)
    return outcomes.groupBy("category").agg(
        F.count(F.lit(1)).cast("bigint").alias("raw_rows"),
        F.count_if(F.col("_outcome") == "date").cast("bigint").alias("dropped_invalid_date"),
        F.count_if(F.col("_outcome") == "incomplete").cast("bigint").alias("dropped_incomplete"),
        F.count_if(F.col("_outcome") == "clean").cast("bigint").alias("clean_rows"))


# --- reference SQL (DuckDB dialect) over a raw view named store_txn ----------------------
# Each stage of the cleaning job as a CTE; the named queries below select from them.

def _stage_select(replace: dict[str, str], prefix: str = "", columns: list[str] = PARSED_COLUMNS) -> str:
    return ", ".join(f"{replace[c]} AS {c}" if c in replace else f"{prefix}{c}" for c in columns)


def _mode_ctes(source: str, counts: str, modes: str, name: str) -> str:
    return (
        f"{counts} AS (SELECT category, price_per_unit, item, count(*) AS n FROM {source} "
        f"WHERE category IS NOT NULL AND price_per_unit IS NOT NULL "
        f"GROUP BY category, price_per_unit, item),\n"
        f"{modes} AS (SELECT category, price_per_unit, CASE WHEN item IS NOT NULL THEN item END AS {name} "
        f"FROM (SELECT *, row_number() OVER (PARTITION BY category, price_per_unit "
        f"ORDER BY item IS NULL, n DESC, item) AS rn FROM {counts}) WHERE rn = 1)"
    )


def _stages_sql() -> str:
    from ..operators.validation import PARSED_SELECT_SQL
    not_null = " AND ".join(f"{c} IS NOT NULL" for c in CLEAN_COLUMNS)
    return "WITH\n" + ",\n".join([
        "parsed AS (" + PARSED_SELECT_SQL.replace("__SOURCE__", "store_txn") + ")",
        "dated AS (SELECT * FROM parsed WHERE transaction_date IS NOT NULL)",
        _mode_ctes("dated", "mode_counts", "item_modes", "mode_item"),
        "with_mode AS (SELECT d.*, m.mode_item FROM dated d LEFT JOIN item_modes m "
        "ON d.category = m.category AND d.price_per_unit = m.price_per_unit)",
        "repaired AS (SELECT " + _stage_select(
            {"item": "CASE WHEN valid_item THEN item ELSE mode_item END"}) + " FROM with_mode)",
        "discounted AS (SELECT " + _stage_select(
            {"discount_applied": "coalesce(discount_applied, coalesce(total_spent < price_per_unit * quantity, false))"})
        + " FROM repaired)",
        "category_means AS (SELECT category, avg(price_per_unit) AS category_mean_price FROM discounted "
        "WHERE category IS NOT NULL GROUP BY category)",
        "priced AS (SELECT " + _stage_select(
            {"price_per_unit": "CASE WHEN d.category IS NULL THEN NULL "
                               "ELSE coalesce(d.price_per_unit, c.category_mean_price) END",
             "category": "d.category"}, "d.")
        + " FROM discounted d LEFT JOIN category_means c ON d.category = c.category)",
        "with_quantity AS (SELECT " + _stage_select(
            {"quantity": "coalesce(quantity, CASE WHEN price_per_unit = 0 THEN NULL "
                         "ELSE total_spent / price_per_unit END)"}) + " FROM priced)",
        "with_total AS (SELECT " + _stage_select(
            {"total_spent": "coalesce(total_spent, price_per_unit * quantity)"}) + " FROM with_quantity)",
        _mode_ctes("with_total", "refill_counts", "refill_modes", "refill_item"),
        "filled AS (SELECT " + _stage_select(
            {"item": "coalesce(t.item, r.refill_item)", "category": "t.category",
             "price_per_unit": "t.price_per_unit"}, "t.")
        + " FROM with_total t LEFT JOIN refill_modes r "
          "ON t.category = r.category AND t.price_per_unit = r.price_per_unit)",
        "clean AS (SELECT " + ", ".join(CLEAN_COLUMNS) + " FROM filled WHERE " + not_null + ")",
    ]) + "\n"


CLEANING_STAGES_SQL = _stages_sql()

_P = ", ".join(PARSED_COLUMNS)
_C = ", ".join(CLEAN_COLUMNS)

# Reference SQL: the clean transformed table.
CLEAN_SALES_SQL = CLEANING_STAGES_SQL + f"SELECT {_C} FROM clean"
# Reference SQL: parsed rows with a parseable sale date.
DATED_ROWS_SQL = CLEANING_STAGES_SQL + f"SELECT {_P} FROM dated"
# Reference SQL: item mode per (category, price) of the dated rows.
ITEM_MODES_SQL = CLEANING_STAGES_SQL + "SELECT category, price_per_unit, mode_item FROM item_modes"
# Reference SQL: dated rows with their group's item mode.
WITH_MODE_SQL = CLEANING_STAGES_SQL + f"SELECT {_P}, mode_item FROM with_mode"
# Reference SQL: items repaired by the group mode.
REPAIRED_SQL = CLEANING_STAGES_SQL + f"SELECT {_P} FROM repaired"
# Reference SQL: rows whose item was invalid on input, with the repaired item.
REPAIR_AUDIT_SQL = (CLEANING_STAGES_SQL + "SELECT transaction_id, category, price_per_unit, item "
                    "FROM repaired WHERE NOT valid_item")
# Reference SQL: discount flags inferred.
DISCOUNTED_SQL = CLEANING_STAGES_SQL + f"SELECT {_P} FROM discounted"
# Reference SQL: prices filled with category means.
PRICED_SQL = CLEANING_STAGES_SQL + f"SELECT {_P} FROM priced"
# Reference SQL: quantities derived.
WITH_QUANTITY_SQL = CLEANING_STAGES_SQL + f"SELECT {_P} FROM with_quantity"
# Reference SQL: totals derived.
WITH_TOTAL_SQL = CLEANING_STAGES_SQL + f"SELECT {_P} FROM with_total"
# Reference SQL: remaining null items filled from recomputed modes.
FILLED_SQL = CLEANING_STAGES_SQL + f"SELECT {_P} FROM filled"

# Reference SQL: nulls per clean column before and after the final drop.
NULL_COUNTS_SQL = CLEANING_STAGES_SQL + " UNION ALL ".join(
    f"SELECT '{stage}' AS stage, '{c}' AS column_name, "
    f"CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS null_count FROM {src}"
    for stage, src in (("before_drop", "filled"), ("after_drop", "clean")) for c in CLEAN_COLUMNS)

# Reference SQL: rows removed or filled per cleaning step.
IMPUTATION_SUMMARY_SQL = CLEANING_STAGES_SQL + " UNION ALL ".join([
    "SELECT 'drop_invalid_date' AS step, CAST((SELECT count(*) FROM parsed) - (SELECT count(*) FROM dated) "
    "AS BIGINT) AS rows_affected",
    "SELECT 'repair_item', CAST(count(*) AS BIGINT) FROM repaired WHERE NOT valid_item AND item IS NOT NULL",
    "SELECT 'infer_discount', CAST(count(*) AS BIGINT) FROM repaired WHERE discount_applied IS NULL",
    "SELECT 'fill_price', CAST(count(*) AS BIGINT) FROM discounted d LEFT JOIN category_means c "
    "ON d.category = c.category WHERE d.price_per_unit IS NULL AND d.category IS NOT NULL "
    "AND c.category_mean_price IS NOT NULL",
    "SELECT 'derive_quantity', CAST(count(*) AS BIGINT) FROM priced WHERE quantity IS NULL "
    "AND total_spent IS NOT NULL AND price_per_unit IS NOT NULL AND price_per_unit <> 0",
    "SELECT 'derive_total', CAST(count(*) AS BIGINT) FROM with_quantity WHERE total_spent IS NULL "
    "AND price_per_unit IS NOT NULL AND quantity IS NOT NULL",
    "SELECT 'fill_item', CAST(count(*) AS BIGINT) FROM with_total t JOIN refill_modes r "
    "ON t.category = r.category AND t.price_per_unit = r.price_per_unit "
    "WHERE t.item IS NULL AND r.refill_item IS NOT NULL",
    "SELECT 'drop_incomplete', CAST((SELECT count(*) FROM filled) - (SELECT count(*) FROM clean) AS BIGINT)",
])

# Reference SQL: per raw category, rows in, dropped per reason, rows out.
RAW_CLEAN_RECONCILIATION_SQL = CLEANING_STAGES_SQL + """
SELECT p.category, CAST(p.raw_rows AS BIGINT) AS raw_rows,
       CAST(p.bad_date AS BIGINT) AS dropped_invalid_date,
       CAST(p.raw_rows - p.bad_date - coalesce(c.n, 0) AS BIGINT) AS dropped_incomplete,
       CAST(coalesce(c.n, 0) AS BIGINT) AS clean_rows
FROM (SELECT category, count(*) AS raw_rows,
             count(*) FILTER (WHERE transaction_date IS NULL) AS bad_date
      FROM parsed GROUP BY category) p
LEFT JOIN (SELECT category, count(*) AS n FROM clean GROUP BY category) c
  ON p.category IS NOT DISTINCT FROM c.category
"""

# Reference SQL: sample variance of the amount paid over the clean table.
TARGET_VARIANCE_SQL = (CLEANING_STAGES_SQL + "SELECT CAST(count(*) AS BIGINT) AS n, "
                       "CASE WHEN count(*) < 2 THEN NULL ELSE var_samp(total_spent) END AS target_variance FROM clean")

# Reference SQL: groups of valid items with several different items.
MODE_AMBIGUITY_SQL = CLEANING_STAGES_SQL + """
, g AS (SELECT category, price_per_unit, item, count(*) AS n FROM dated
        WHERE valid_item AND category IS NOT NULL AND price_per_unit IS NOT NULL
        GROUP BY category, price_per_unit, item),
r AS (SELECT *, row_number() OVER (PARTITION BY category, price_per_unit ORDER BY n DESC, item) AS rn,
             count(*) OVER (PARTITION BY category, price_per_unit) AS items,
             sum(n) OVER (PARTITION BY category, price_per_unit) AS rows FROM g)
SELECT category, price_per_unit, CAST(items AS BIGINT) AS items, CAST(rows AS BIGINT) AS rows,
       item AS top_item, n / rows AS top_share
FROM r WHERE rn = 1 AND items >= 2
"""
