"""Clean table -> model-ready table -> revenue model -> predicted revenue per item.

The model is ordinary least squares of the amount paid on standardised price
and quantity, the discount flag, the three validity flags and one indicator
per non-baseline level of category, item, payment method and location.  It
is fitted on a seeded, hash-based 70/30 split (the same row always falls on
the same side, however the data is partitioned), then every clean row is
scored.  "Predicted revenue" of an item is the sum of its rows' fitted values.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.hashing import is_test_row
from ..operators import regression
from ..operators.encoding import Levels, Moments, fit_levels, fit_moments
from ..schema import CATEGORICAL_COLUMNS, DENSE_FEATURES, FLAG_COLUMNS
from ..session import materialize
from ..sources import zones
from .cleaning import CleaningStatistics, SalesCleaning

SCALED_COLUMNS = ["price_per_unit", "quantity"]
LABEL = "total_spent"

PREPROCESSED_COLUMNS = [
    "transaction_id", "customer_id", "transaction_date", "total_spent", "discount_applied",
    *FLAG_COLUMNS, "price_z", "quantity_z", "active_levels",
]


CALENDAR_COLUMNS = ["sale_year", "sale_month"]


def with_calendar(clean: DataFrame) -> DataFrame:
    return clean.withColumns({"sale_year": F.year("transaction_date").cast("double"), "sale_month": F.month("transaction_date").cast("double")})


def add_model_columns(clean: DataFrame, moments: Moments) -> DataFrame:
    """Clean rows plus the standardised columns the model reads: those of the sale date only if ``moments`` has them."""
    columns = {"price_z": moments.z("price_per_unit"), "quantity_z": moments.z("quantity")}
    if set(CALENDAR_COLUMNS) <= set(moments.mean):
        clean = with_calendar(clean)
        columns |= {f"{c}_z": moments.z(c) for c in CALENDAR_COLUMNS}
    return clean.withColumns(columns)


def preprocess(clean: DataFrame, levels: Levels, moments: Moments) -> DataFrame:
    """The model-ready table: z-scores and the sorted list of active indicators."""
    return add_model_columns(clean, moments).withColumn(
        "active_levels", levels.active_levels()).select(*PREPROCESSED_COLUMNS)


def publish_wide(clean: DataFrame, levels: Levels, moments: Moments, path: str) -> str:
    """Write the model-ready table as headed CSV with one true or false column per indicator.

    Lines are put together as text, so the plan does not grow with the catalogue.  Each row takes six bytes per indicator before compression.
    """
    keep = [c for c in PREPROCESSED_COLUMNS if c != "active_levels"]
    base = add_model_columns(clean, moments).select(*keep, *levels.columns)
    if not levels.width:
        return zones.publish_csv(base.select(*keep), path)
    text = lambda flag, n: F.repeat(F.lit(",true" if flag else ",false"), n if isinstance(n, Column) else F.lit(n))
    rows = levels.indicator_row(base, "flags", text, F.concat)
    header = ",".join(map(zones.quoted, [*keep, *levels.indicators()]))
    return zones.publish_lines(rows.select(F.concat(zones.csv_text(keep), "flags").alias("line")), header, path)


def with_features(rows: DataFrame, levels: Levels) -> DataFrame:
    """Adds ``features``, an array<double>: dense features, then indicators in feature order."""
    dense = F.array(*[F.col(c).cast("double") for c in DENSE_FEATURES])
    if not levels.width:
        return rows.withColumn("features", dense)
    numbers = lambda flag, n: F.array_repeat(F.lit(float(flag)), n)
    return levels.indicator_row(rows, "features", numbers, F.concat).withColumn("features", F.concat(dense, "features"))


def decode_items(preprocessed: DataFrame, levels: Levels, literal: bool = False) -> DataFrame:
    """Each row's item from its item indicators: transaction_id, decoded_item.

    By default a row with no item indicator set is the baseline item, and
    the 'item_' prefix is stripped, so the result equals the clean item.
    With ``literal`` the result is the name of the first largest indicator
    column, the way a row-wise argmax over the indicator columns reads it:
    an all-zero row falls to the first indicator and names keep the prefix.
    """
    item_flags = F.filter("active_levels", lambda x: x.startswith("item_"))
    first_flag = F.try_element_at(item_flags, F.lit(1))
    if literal:
        first_indicator = next((n for n in levels.indicators() if n.startswith("item_")), None)
        decoded = F.coalesce(first_flag, F.lit(first_indicator))
    else:
        decoded = F.coalesce(F.regexp_replace(first_flag, "^item_", ""), F.lit(levels.baseline("item")))
    return preprocessed.select("transaction_id", decoded.alias("decoded_item"))


@dataclass(frozen=True)
class FrozenState:
    """Everything needed to clean, encode and score new rows without refitting."""

    cleaning: CleaningStatistics
    level_table: DataFrame
    levels: Levels
    moments: Moments
    model: regression.LinearModel


class RevenueModelling:
    """Preprocessing and the revenue regression on top of a cleaning job."""

    def __init__(self, cleaning: SalesCleaning, clean: DataFrame | None = None, calendar: bool = False):
        """``clean`` overrides the cleaning job's table (e.g. the same rows read from a zone).

        With ``calendar``, the year and month of the sale are two more features.
        """
        self.cleaning = cleaning
        self._given_clean = clean
        self.calendar = calendar
        self.dense = DENSE_FEATURES + [f"{c}_z" for c in CALENDAR_COLUMNS if calendar]

    def with_calendar(self) -> RevenueModelling:
        """The same rows and levels, with the features of the sale date."""
        other = RevenueModelling(self.cleaning, calendar=True)
        other.clean, other._levels = self.clean, self._levels
        return other

    @property
    def spark(self) -> SparkSession:
        return self.cleaning.raw.sparkSession

    @cached_property
    def clean(self) -> DataFrame:
        """The clean table, written once: levels, moments, the fit and scoring all read it."""
        source = self._given_clean if self._given_clean is not None else self.cleaning.clean
        return materialize(source, "clean-rows")

    @cached_property
    def _levels(self) -> tuple[DataFrame, Levels]:
        return fit_levels(self.clean, CATEGORICAL_COLUMNS)

    @property
    def level_table(self) -> DataFrame:
        return self._levels[0]

    @property
    def levels(self) -> Levels:
        return self._levels[1]

    @cached_property
    def moments(self) -> Moments:
        return fit_moments(with_calendar(self.clean), SCALED_COLUMNS + CALENDAR_COLUMNS) if self.calendar else fit_moments(self.clean, SCALED_COLUMNS)

    @cached_property
    def model_rows(self) -> DataFrame:
        """Clean rows with model columns and the split flag."""
        return add_model_columns(self.clean, self.moments).withColumn(
            "is_test", is_test_row(F.col("transaction_id")))

    @cached_property
    def training_rows(self) -> DataFrame:
        return self.model_rows.where(~F.col("is_test"))

    @cached_property
    def model(self) -> regression.LinearModel:
        return regression.fit(self.training_rows, self.dense, self.levels, LABEL)

    @cached_property
    def scored(self) -> DataFrame:
        """Every clean row with its fitted value as predicted_total."""
        return self.model.score(self.model_rows)

    @property
    def frozen(self) -> FrozenState:
        return FrozenState(self.cleaning.statistics, self.level_table, self.levels, self.moments,
                           self.model)


def score_raw(raw: DataFrame, state: FrozenState) -> DataFrame:
    """Clean and score raw rows with frozen statistics: transaction_id, item, loaded_at, predicted_total.

    No statistic is recomputed from ``raw``: item modes, category means,
    levels, moments and coefficients all come from ``state``.  Rows that
    still hold a null (or whose date does not parse) are left out.
    """
    cleaning = SalesCleaning(raw, statistics=state.cleaning)
    rows = cleaning.clean_with_landing
    scored = state.model.score(add_model_columns(rows, state.moments))
    return scored.select("transaction_id", "item", "loaded_at", "predicted_total")


def known_values(training: DataFrame, part: Column | None = None) -> DataFrame:
    """The categorical values of the rows a model is fitted on: column_name, level and the different ``parts`` of the rows that have it."""
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("level")) for c in CATEGORICAL_COLUMNS]))
    part = F.lit(0) if part is None else part
    # Rows are reduced to their different values first, so that a row's part is found once and sets are made from few rows.
    different = training.select(part.alias("part"), *CATEGORICAL_COLUMNS).distinct()
    return different.select("part", pairs.alias("pair")).groupBy("pair.column_name", "pair.level").agg(F.collect_set("part").alias("parts"))


def mark_unknown(rows: DataFrame, known: DataFrame, left_out: Column | None = None) -> DataFrame:
    """Adds ``unknown``: whether a row has a categorical value that the model never met, so that its prediction is arbitrary.

    ``left_out`` is the part of the training rows that a row's own model was fitted without.
    """
    columns, unknown = rows.columns, F.lit(False)
    for c in CATEGORICAL_COLUMNS:
        parts = F.col(f"_{c}_parts")
        rows = rows.join(known.where(F.col("column_name") == c).select(F.col("level").alias(c), F.col("parts").alias(f"_{c}_parts")), c, "left")
        met = F.size(parts) if left_out is None else F.size(parts) - F.array_contains(parts, left_out).cast("int")
        unknown = unknown | F.coalesce(met == 0, F.lit(True))
    return rows.select(*columns, unknown.alias("unknown"))


def revenue_by(scored: DataFrame, keys: list[str]) -> DataFrame:
    """rows and predicted_revenue (sum of predicted_total) per group."""
    return scored.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"), F.sum("predicted_total").alias("predicted_revenue"))


def top_k(revenue: DataFrame, k: int = 10) -> DataFrame:
    """The k items with the largest predicted revenue, ties by item; rank 1..k."""
    best = revenue.orderBy(F.desc("predicted_revenue"), F.asc("item")).limit(k)
    order = Window.orderBy(F.desc("predicted_revenue"), F.asc("item"))
    return best.select(F.row_number().over(order).cast("int").alias("rank"), "item",
                       "predicted_revenue")


def top_k_per_group(revenue: DataFrame, group: str, k: int = 3) -> DataFrame:
    """Per group, the k items with the largest predicted revenue, ties by item."""
    order = Window.partitionBy(group).orderBy(F.desc("predicted_revenue"), F.asc("item"))
    ranked = revenue.withColumn("rank", F.row_number().over(order).cast("int"))
    return ranked.where(F.col("rank") <= k).select(group, "rank", "item", "predicted_revenue")


def save_state(state: FrozenState, path: str) -> str:
    """Write the frozen state as Parquet tables under ``path`` (replacing any there)."""
    spark = state.level_table.sparkSession
    root = path.rstrip("/")
    state.cleaning.item_modes.write.mode("overwrite").parquet(f"{root}/item_modes")
    state.cleaning.category_means.write.mode("overwrite").parquet(f"{root}/category_means")
    state.cleaning.refill_modes.write.mode("overwrite").parquet(f"{root}/refill_modes")
    state.level_table.write.mode("overwrite").parquet(f"{root}/levels")
    spark.createDataFrame(state.moments.rows(),
                          "column_name string, mean double, std_pop double, scale double") \
        .write.mode("overwrite").parquet(f"{root}/moments")
    state.model.to_frame(spark).write.mode("overwrite").parquet(f"{root}/coefficients")
    return root


def load_state(spark: SparkSession, path: str) -> FrozenState:
    """Read a frozen state written by :func:`save_state`; nothing is refitted."""
    root = path.rstrip("/")
    cleaning = CleaningStatistics(
        spark.read.parquet(f"{root}/item_modes"),
        spark.read.parquet(f"{root}/category_means"),
        spark.read.parquet(f"{root}/refill_modes"))
    level_table = spark.read.parquet(f"{root}/levels")
    levels = Levels.from_table(level_table, CATEGORICAL_COLUMNS)
    rows = spark.read.parquet(f"{root}/moments").collect()
    moments = Moments({r["column_name"]: r["mean"] for r in rows},
                      {r["column_name"]: r["std_pop"] for r in rows})
    model = regression.LinearModel.from_frame(spark.read.parquet(f"{root}/coefficients"))
    return FrozenState(cleaning, level_table, levels, moments, model)


# --- reference SQL (DuckDB dialect) over a raw view named store_txn ----------------------

def _encoding_sql() -> str:
    from .cleaning import CLEANING_STAGES_SQL
    levels = " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, CAST({c} AS VARCHAR) AS level, count(*) AS rows FROM clean GROUP BY {c}"
        for c in CATEGORICAL_COLUMNS)
    return CLEANING_STAGES_SQL + f""", level_counts AS ({levels}),
levels AS (SELECT column_name, level, CAST(row_number() OVER (PARTITION BY column_name ORDER BY level) - 1
                  AS INTEGER) AS level_index, rows FROM level_counts),
moments AS (SELECT avg(price_per_unit) AS mp, stddev_pop(price_per_unit) AS sp,
                   avg(quantity) AS mq, stddev_pop(quantity) AS sq FROM clean),
model_rows AS (
  SELECT c.*, (price_per_unit - m.mp) / CASE WHEN m.sp = 0 THEN 1 ELSE m.sp END AS price_z,
         (quantity - m.mq) / CASE WHEN m.sq = 0 THEN 1 ELSE m.sq END AS quantity_z,
         list_sort(list_filter([{", ".join(
             f"CASE WHEN {c} <> (SELECT level FROM levels WHERE column_name = '{c}' AND level_index = 0) "
             f"THEN '{c}_' || {c} END" for c in CATEGORICAL_COLUMNS)}], lambda x: x IS NOT NULL)) AS active_levels
  FROM clean c, moments m)
"""


ENCODING_STAGES_SQL = _encoding_sql()

# Reference SQL: indicator levels of the four categorical columns.
LEVELS_SQL = ENCODING_STAGES_SQL + """
SELECT column_name, level, level_index, level_index = 0 AS is_baseline,
       CASE WHEN level_index > 0 THEN column_name || '_' || level END AS indicator,
       CAST(rows AS BIGINT) AS rows
FROM levels
"""

# Reference SQL: standardisation moments of price and quantity.
STANDARDIZE_SQL = ENCODING_STAGES_SQL + """
SELECT 'price_per_unit' AS column_name, mp AS mean, sp AS std_pop,
       CASE WHEN sp = 0 THEN 1 ELSE sp END AS scale FROM moments
UNION ALL
SELECT 'quantity', mq, sq, CASE WHEN sq = 0 THEN 1 ELSE sq END FROM moments
"""

# Reference SQL: seeded, hash-based 30% holdout flag per clean row.
TRAIN_TEST_SPLIT_SQL = ENCODING_STAGES_SQL + """
SELECT transaction_id,
       ('0x' || substr(md5('42:' || transaction_id), 1, 8))::UBIGINT < 0.3 * 4294967296 AS is_test
FROM clean
"""

# Reference SQL: the model-ready table.
PREPROCESS_SQL = ENCODING_STAGES_SQL + """
SELECT transaction_id, customer_id, transaction_date, total_spent, discount_applied,
       valid_transaction_id, valid_customer_id, valid_item, price_z, quantity_z, active_levels
FROM model_rows
"""

# Reference SQL: each row's item decoded from its item indicators.
DECODE_ONE_HOT_SQL = ENCODING_STAGES_SQL + """
SELECT transaction_id,
       coalesce(substr(list_filter(active_levels, lambda x: starts_with(x, 'item_'))[1], 6),
                (SELECT level FROM levels WHERE column_name = 'item' AND level_index = 0)) AS decoded_item
FROM model_rows
"""
