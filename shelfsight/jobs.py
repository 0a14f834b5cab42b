"""Named jobs: each takes a session and the folder holding the landed tables.

Every job reads the landed Parquet tables (``store_txn``, ``txn_arrivals``,
``landing_lines``, ``file_manifest``) from ``data_dir`` and returns a
DataFrame; fact rows are never collected.  Jobs that keep something (published tables,
quarantine, streams, saved models, merged tables) also take ``root``, the folder to keep it under.
Called again with the same root, they replace what they published or resume where they stopped.
Without a root they write into a fresh folder under the session's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .functions.hashing import is_test_row
from .operators import forecast, outliers, profiling, quality, regression, restatements, spellings, validation, versions
from .operators.encoding import level_table
from .plans import cleaning as cleaning_plan
from .plans import evaluation, repair_accuracy, reports, runs
from .plans.cleaning import SalesCleaning
from .plans.modelling import (
    LABEL, RevenueModelling, add_model_columns, decode_items, load_state, preprocess, publish_wide, revenue_by, save_state, score_raw,
    top_k, top_k_per_group, with_features,
)
from .schema import CLEAN_COLUMNS, CLEAN_SCHEMA, DENSE_FEATURES, RAW_COLUMNS, RESCAN_SCHEMA
from .session import materialize, scratch_path
from .sources import csv_export, landing, manifest, zones
from .sources.keyed_table import KeyedTable
from .sources.outputs import Outputs
from .sources.tables import read_lines, read_manifest, read_raw
from .streaming import jobs as streams


def _raw(spark: SparkSession, data_dir: str, table: str = "store_txn") -> DataFrame:
    return read_raw(spark, data_dir, table)


def _cleaning(spark: SparkSession, data_dir: str, table: str = "store_txn") -> SalesCleaning:
    return SalesCleaning(_raw(spark, data_dir, table))


def _modelling(spark: SparkSession, data_dir: str) -> RevenueModelling:
    return RevenueModelling(_cleaning(spark, data_dir))


# --- validation of raw rows ------------------------------------------------------------

def validation_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows with typed date and discount and the three well-formedness flags."""
    return validation.parse_and_flag(_raw(spark, data_dir))


def validate_transaction_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows whose transaction ID is missing or malformed."""
    return validation.failing_rows(_raw(spark, data_dir), "transaction_id_format")


def validate_customer_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows whose customer ID is missing or malformed."""
    return validation.failing_rows(_raw(spark, data_dir), "customer_id_format")


def validate_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows whose item is missing or not of the catalogue form."""
    return validation.failing_rows(_raw(spark, data_dir), "item_format")


def validate_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows whose unit price lies outside 0..10,000."""
    return validation.failing_rows(_raw(spark, data_dir), "price_range")


def validate_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows with a negative quantity."""
    return validation.failing_rows(_raw(spark, data_dir), "quantity_range")


def validate_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows whose location is missing or not one of the two channels."""
    return validation.failing_rows(_raw(spark, data_dir), "location_allowed")


def validate_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows whose sale date is missing or not a valid year-month-day."""
    return validation.failing_rows(_raw(spark, data_dir), "date_parse")


def validate_discount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows whose discount flag is present but not a boolean word."""
    return validation.failing_rows(_raw(spark, data_dir), "discount_boolean")


def violation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows breaking each validation rule, one row per rule."""
    return validation.violation_counts(_raw(spark, data_dir))


def quarantine_invalid_rows(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Raw rows breaking any rule, each with its sorted rule list, published as ``quarantine``; the others as ``passed``."""
    out = Outputs(spark, root)
    bad, good = validation.split_quarantine(_raw(spark, data_dir))
    bad.write.parquet(out.new(zones.QUARANTINE))
    good.write.parquet(out.new("passed"))
    out.publish()
    return spark.read.parquet(out.path(zones.QUARANTINE))


def duplicate_transaction_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transaction IDs delivered more than once, with rows and distinct versions."""
    return versions.repeated_ids(_raw(spark, data_dir))


def latest_transaction_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest record per transaction ID, with the number of records carrying it."""
    return versions.latest_versions(_raw(spark, data_dir))


def _transactions(spark: SparkSession, data_dir: str, root: str | None) -> KeyedTable:
    """The stored transaction table, made from store_txn if there is none yet."""
    table = KeyedTable(spark, f"{root or scratch_path(spark, 'merged')}/transactions")
    if not table.exists():
        table.initialize(_raw(spark, data_dir))
    return table


def upsert_clean_transactions(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """txn_arrivals merged into the stored transaction table, newest version per transaction ID.

    The merge is idempotent: merging the same drop again leaves the table unchanged.
    """
    table = _transactions(spark, data_dir, root)
    table.merge(_raw(spark, data_dir, "txn_arrivals"))
    return table.read()


# --- profiling and data quality ---------------------------------------------------------

def missing_values_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw columns with nulls: count and percentage, largest first."""
    return profiling.missing_values_report(_raw(spark, data_dir))


def schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw table profile: type and present values per column, and the row count."""
    return profiling.schema_profile(_raw(spark, data_dir))


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first five raw rows by landing time."""
    return profiling.preview(_raw(spark, data_dir), 5)


def quality_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of raw rows breaking any rule, per raw category."""
    return quality.quality_by(_raw(spark, data_dir), "category")


def quality_by_load_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landing day: rows, invalid rows, late rows and repeated copies."""
    return quality.quality_by_load_day(_raw(spark, data_dir))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sale month: how many rows landed late and how late."""
    return quality.late_arrivals(_raw(spark, data_dir))


def discount_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stated discount flags against paying less than price x quantity."""
    return quality.discount_consistency(_raw(spark, data_dir))


def mode_ambiguity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """(category, price) groups whose valid rows carry several different items."""
    return quality.mode_ambiguity(_cleaning(spark, data_dir).dated)


# --- cleaning stages --------------------------------------------------------------------

def clean_sales(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Raw transactions -> clean transformed table (parse, flag, repair, impute, drop).

    Publishes it as ``transformed``, with the violating raw rows and the missing-values report of the result.
    """
    out = Outputs(spark, root)
    runs.run_clean(_raw(spark, data_dir), out)
    out.publish()
    return runs.read_clean(out)


def drop_invalid_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed rows whose sale date parses."""
    return _cleaning(spark, data_dir).dated


def group_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most frequent item per (category, unit price) over the dated rows."""
    return _cleaning(spark, data_dir).item_modes


def mode_lookup_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dated rows with their group's most frequent item attached."""
    return _cleaning(spark, data_dir).with_mode


def repair_invalid_by_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Malformed or missing items replaced by their group's most frequent item."""
    return _cleaning(spark, data_dir).repaired


def repair_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose item was invalid on input, with the item the repair gave them."""
    return _cleaning(spark, data_dir).repaired.where(~F.col("valid_item")).select(
        "transaction_id", "category", "price_per_unit", "item")


def infer_discount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing discount flags inferred from the amounts."""
    return _cleaning(spark, data_dir).discounted


def fill_group_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing unit prices filled with their category's mean price."""
    return _cleaning(spark, data_dir).priced


def derive_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing quantities derived as total / price."""
    return _cleaning(spark, data_dir).with_quantity


def derive_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing totals derived as price x quantity."""
    return _cleaning(spark, data_dir).with_total


def fill_null_by_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items still missing filled from freshly computed (category, price) modes."""
    return _cleaning(spark, data_dir).filled


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows without any missing value after imputation: the clean table."""
    return _cleaning(spark, data_dir).clean


def imputation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows removed or filled by each cleaning step."""
    return cleaning_plan.imputation_audit(_cleaning(spark, data_dir))


def imputation_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often hidden values come back right from the cleaning job, per column."""
    return repair_accuracy.repair_accuracy(_raw(spark, data_dir))


def harmonize_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows in which each customer, category, item, payment method and location has one spelling."""
    return spellings.harmonize_spellings(_raw(spark, data_dir))


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls per clean column just before and just after the final drop."""
    job = _cleaning(spark, data_dir)
    before = profiling.null_counts(job.filled, CLEAN_COLUMNS, "before_drop")
    after = profiling.null_counts(job.clean, CLEAN_COLUMNS, "after_drop")
    return before.unionByName(after)


def raw_clean_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw category: rows in, dropped for a bad date or missing values, rows out."""
    return cleaning_plan.raw_to_clean_by_category(_cleaning(spark, data_dir))


def target_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample variance of the amount paid over the clean table."""
    clean = _cleaning(spark, data_dir).clean
    return clean.agg(F.count(F.lit(1)).cast("bigint").alias("n"),
                     F.var_samp(LABEL).alias("target_variance"))


# --- analysis of the clean table --------------------------------------------------------

def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year, quarter, month and ISO weekday of each clean row's sale date."""
    return reports.calendar_features(_cleaning(spark, data_dir).clean)


def derive_unit_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price actually paid per unit (total / quantity), an analysis column only."""
    return reports.unit_price_paid(_cleaning(spark, data_dir).clean)


def handle_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Amounts paid beyond 1.5 interquartile ranges of their category's quartiles, flagged."""
    clean = _cleaning(spark, data_dir).clean
    bounds = outliers.exact_bounds(clean, LABEL, "category")
    flagged = outliers.apply_outlier_action(clean, bounds, LABEL, "category", "flag")
    return flagged.select("transaction_id", "category", "total_spent", "lower", "upper", "is_outlier")


def outlier_bounds_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category: approximate quartiles and outlier fences of the amount paid."""
    clean = _cleaning(spark, data_dir).clean
    return outliers.approx_bounds(clean, LABEL, "category").select(
        "category", "rows", "q1", "q3", "lower", "upper")


def monthly_category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units and revenue per category and sale month."""
    return reports.monthly_category_revenue(_cleaning(spark, data_dir).clean)


def item_sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per item: rows, units, revenue, mean price, discount share, distinct customers."""
    return reports.item_sales_summary(_cleaning(spark, data_dir).clean)


def store_revenue_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per store code: rows, units, revenue, average ticket and walk-in share."""
    return reports.store_revenue_summary(_cleaning(spark, data_dir).clean)


def payment_mix_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sale month and payment method: rows, revenue and their shares of the month."""
    return reports.payment_mix_by_month(_cleaning(spark, data_dir).clean)


def basket_size_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units and amount per transaction by location and month; re-sent transactions count once."""
    newest = versions.latest_versions(_raw(spark, data_dir)).where(F.col("transaction_id").isNotNull())
    # Stored, because cleaning reads it more than once.
    return reports.basket_size_by_channel(SalesCleaning(materialize(newest.select(*RAW_COLUMNS), "newest")).clean)


def customer_repeat_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of identified customers who bought in more than one sale month."""
    return reports.customer_repeat_rate(_cleaning(spark, data_dir).clean)


def seasonal_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next twelve months of revenue per item: linear trend plus calendar-month effects."""
    return forecast.seasonal_forecast(_cleaning(spark, data_dir).clean, "item")


def seasonal_forecast_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next twelve months of revenue per category: linear trend plus calendar-month effects."""
    return forecast.seasonal_forecast(_cleaning(spark, data_dir).clean, "category")


def backtest_seasonal_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well each item's last twelve months would have been forecast from the months before."""
    return forecast.backtest(_cleaning(spark, data_dir).clean, "item")


def dashboard_sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales by month, category, location and payment method, with every subtotal."""
    return reports.sales_cube(_cleaning(spark, data_dir).clean)


def discount_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units and money per discounted sale beside undiscounted sales of the same item, month and location."""
    return reports.discount_effect(_cleaning(spark, data_dir).clean)


def revenue_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """What late sales and corrections changed in each sale month's revenue, by landing month."""
    return restatements.revenue_restatements(_raw(spark, data_dir).unionByName(_raw(spark, data_dir, "txn_arrivals")))


def items_bought_by_same_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of items bought by the same identified customers, for cross-selling."""
    return reports.items_bought_together(_cleaning(spark, data_dir).clean)


# --- features and model -----------------------------------------------------------------

def preprocess_sales(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Clean table -> model-ready table: z-scored price/quantity and active indicator levels.

    Reads the written transformed table with its declared schema and
    publishes ``preprocessed``, with one boolean column per indicator.
    """
    out = Outputs(spark, root)
    m = runs.run_preprocess(runs.run_clean(_raw(spark, data_dir), out), out)
    out.publish()
    return preprocess(m.clean, m.levels, m.moments)


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indicator levels of category, item, payment method and location."""
    return level_table(_cleaning(spark, data_dir).clean)


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, population deviation and scale of unit price and quantity."""
    m = _modelling(spark, data_dir)
    return spark.createDataFrame(m.moments.rows(),
                                 "column_name string, mean double, std_pop double, scale double")


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded, partition-independent 30% holdout flag per clean row."""
    clean = _cleaning(spark, data_dir).clean
    return clean.select("transaction_id", is_test_row(F.col("transaction_id")).alias("is_test"))


def feature_label_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each clean row's label and numeric feature vector."""
    m = _modelling(spark, data_dir)
    return with_features(m.model_rows, m.levels).select("transaction_id", F.col(LABEL).alias("label"), "features")


def fit_linear_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares fit on the training rows: size, width and training error."""
    m = _modelling(spark, data_dir)
    n_features = len(DENSE_FEATURES) + m.levels.width
    fit = regression.fit_summary(m.scored.where(~F.col("is_test")), LABEL, "predicted_total")
    return fit.select(F.col("n").alias("n_train"), F.lit(n_features).cast("int").alias("n_features"),
                      F.col("mse").alias("train_mse"), F.col("r2").alias("train_r2"))


def predict_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted amount paid for the test rows."""
    m = _modelling(spark, data_dir)
    return m.scored.where(F.col("is_test")).select(
        "transaction_id", "item", F.col(LABEL).alias("actual"), F.col("predicted_total").alias("prediction"))


def holdout_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """MSE, RMSE and R squared of the fitted regression on the test rows."""
    m = _modelling(spark, data_dir)
    fit = regression.fit_summary(m.scored.where(F.col("is_test")), LABEL, "predicted_total")
    return fit.select(F.col("n").alias("n_test"), "mse", "rmse", "r2")


def score_all_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every clean row scored with the fitted regression."""
    return _modelling(spark, data_dir).scored.select(
        "transaction_id", "item", "category", "total_spent", "predicted_total")


def decode_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each row's item recovered from its item indicators."""
    m = _modelling(spark, data_dir)
    return decode_items(preprocess(m.clean, m.levels, m.moments), m.levels)


def predict_product_revenue(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Predicted revenue per item: the sum of its rows' fitted values.

    Publishes it with the holdout metrics and the frozen model, which scoring jobs with the same root load.
    """
    out = Outputs(spark, root)
    revenue = runs.run_model(_modelling(spark, data_dir), out)
    out.publish()
    return revenue


def predicted_revenue_by_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and predicted revenue per item over all scored rows."""
    return revenue_by(_modelling(spark, data_dir).scored, ["item"]).select(
        "item", F.col("rows").cast("bigint").alias("rows"), "predicted_revenue")


def first_items_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first ten items of the predicted revenue table in item-name order."""
    revenue = revenue_by(_modelling(spark, data_dir).scored, ["item"])
    return revenue.orderBy("item").limit(10).select("item", "predicted_revenue")


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten items with the highest predicted revenue, ranked 1..10."""
    return top_k(revenue_by(_modelling(spark, data_dir).scored, ["item"]), 10)


def top_products_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category, the three items with the highest predicted revenue."""
    revenue = revenue_by(_modelling(spark, data_dir).scored, ["category", "item"])
    return top_k_per_group(revenue, "category", 3)


def predicted_vs_actual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category: actual and predicted sums and their difference."""
    scored = _modelling(spark, data_dir).scored
    return scored.groupBy("category").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"), F.sum(LABEL).alias("actual"),
        F.sum("predicted_total").alias("predicted")).withColumn(
        "residual", F.col("actual") - F.col("predicted"))


def cross_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-fold cross-validated RMSE of the regression over the training rows."""
    return evaluation.cross_validate(_modelling(spark, data_dir))


def fit_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gradient-boosted trees on the same features and split: holdout metrics."""
    return evaluation.fit_boosted_trees(_modelling(spark, data_dir))


def model_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the fitted model and statistics, reload in a new session, score the clean rows."""
    m = _modelling(spark, data_dir)
    path = save_state(m.frozen, scratch_path(spark, "model"))
    fresh = spark.newSession()
    state = load_state(fresh, path)
    clean = SalesCleaning(read_raw(fresh, data_dir), statistics=state.cleaning).clean
    scored = state.model.score(add_model_columns(clean, state.moments))
    return scored.select("transaction_id", "item", "predicted_total")


def score_arrivals_batch(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Score txn_arrivals as one batch with the saved model; a root without one gets it from store_txn first."""
    state = runs.saved_model(_raw(spark, data_dir), Outputs(spark, root))
    return score_raw(_raw(spark, data_dir, "txn_arrivals"), state)


def monitor_saved_model(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Per landing month of txn_arrivals: actual revenue beside the saved model's, to decide when to refit."""
    out = Outputs(spark, root)
    state = runs.saved_model(_raw(spark, data_dir), out, metrics=True)
    fitted = spark.read.parquet(out.path("holdout_metrics")).first()
    return evaluation.monitor(_raw(spark, data_dir, "txn_arrivals"), state, spark.read.parquet(out.path("known_values")), fitted["rmse_of_known"])


def refine_model(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Whether the sale's year and month improve the regression; the better model is published for scoring."""
    out = Outputs(spark, root)
    report, chosen = evaluation.refine(_modelling(spark, data_dir))
    runs.run_model(chosen, out)
    out.publish()
    return report


def refresh_product_revenue(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Merge txn_arrivals into the stored transactions, rebuild all tables, and show how each product's revenue and rank moved."""
    out = Outputs(spark, root)
    table = KeyedTable(spark, f"{out.root}/newest-transactions", order=versions.NEWEST)
    if not table.exists():
        table.initialize(_raw(spark, data_dir))
    return runs.refresh(_raw(spark, data_dir, "txn_arrivals"), table, out)


def run_from_csv_exports(spark: SparkSession, exports: str, root: str | None = None) -> DataFrame:
    """The whole run from a folder of headed CSV files: clean table, model-ready table, model and revenue per item, which is returned."""
    rows = csv_export.read_csv_exports(spark, exports).withColumns(
        {"loaded_at": F.lit(None).cast("timestamp"), "source_file": F.lit(None).cast("string")})
    return runs.run_all(rows, Outputs(spark, root))


# --- landed files, zones and manifest ---------------------------------------------------

def ingest_landing_csv(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Typed rows of the landed CSV exports, published as ``raw``; malformed lines as ``malformed_lines``."""
    out = Outputs(spark, root)
    rows, bad = landing.typed_rows(read_lines(spark, data_dir))
    bad.write.parquet(out.new("malformed_lines"))
    rows.write.parquet(out.new(zones.RAW))
    out.publish()
    return spark.read.parquet(out.path(zones.RAW))


def landing_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed CSV export: header fields, data, empty, malformed and good lines."""
    return landing.file_report(read_lines(spark, data_dir))


def clean_landed_exports(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The cleaning job run on the typed rows of the landed CSV exports."""
    out = Outputs(spark, root)
    rows, bad = landing.typed_rows(read_lines(spark, data_dir))
    bad.write.parquet(out.new("malformed_lines"))
    raw = rows.select(*[F.col(c) for c in RAW_COLUMNS[:11]],
                      F.lit(None).cast("timestamp").alias("loaded_at"), "source_file")
    zones.publish_csv(SalesCleaning(raw).clean, out.new(zones.TRANSFORMED))
    out.publish()
    return runs.read_clean(out)


def publish_zones(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Publish the clean and model-ready tables as CSV and read the clean one back."""
    out, m = Outputs(spark, root), _modelling(spark, data_dir)
    zones.publish_csv(m.clean, out.new(zones.TRANSFORMED))
    publish_wide(m.clean, m.levels, m.moments, out.new(zones.PREPROCESSED))
    out.publish()
    return runs.read_clean(out)


def rescan_transformed(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The published clean table read back with a declared schema, dates as text; it is published first if the root has none."""
    out = Outputs(spark, root)
    if out.find(zones.TRANSFORMED) is None:
        zones.publish_csv(_cleaning(spark, data_dir).clean, out.new(zones.TRANSFORMED))
        out.publish()
    return zones.read_csv(spark, out.path(zones.TRANSFORMED), RESCAN_SCHEMA)


def manifest_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declared against received rows per landed file."""
    return manifest.reconcile(read_manifest(spark, data_dir),
                              [_raw(spark, data_dir), _raw(spark, data_dir, "txn_arrivals")],
                              read_lines(spark, data_dir))


def incremental_file_ingest(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Load each landed export file once, in landing order, recording what was loaded; later calls skip it."""
    rows = _raw(spark, data_dir).unionByName(_raw(spark, data_dir, "txn_arrivals"))
    root = root or scratch_path(spark, "ingest")
    return manifest.ingest_all(spark, read_manifest(spark, data_dir), rows,
                               f"{root}/raw", f"{root}/ledger")


# --- streams ----------------------------------------------------------------------------

def stream_validate_raw(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """store_txn as a stream, parsed, flagged and appended to the validated raw table."""
    root = f"{root or scratch_path(spark, 'stream')}/validated"
    return streams.validate_to_table(spark, (data_dir, "store_txn.parquet"), f"{root}/table",
                                     f"{root}/checkpoint")


def stream_daily_revenue(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Running revenue per sale day from store_txn read as a stream."""
    root = f"{root or scratch_path(spark, 'stream')}/daily-revenue"
    return streams.daily_revenue(spark, (data_dir, "store_txn.parquet"), f"{root}/table",
                                 f"{root}/checkpoint")


def stream_upsert_arrivals(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """txn_arrivals streamed as upserts onto the transaction table."""
    table = _transactions(spark, data_dir, root)
    return streams.upsert_stream(spark, (data_dir, "txn_arrivals.parquet"), table, f"{table.path}-checkpoint")


def score_stream(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """txn_arrivals scored as a stream with the saved model; later calls score only what has landed since."""
    out = Outputs(spark, root)
    state = runs.saved_model(_raw(spark, data_dir), out)
    return streams.score_to_table(spark, (data_dir, "txn_arrivals.parquet"), state, f"{out.root}/scored/table", f"{out.root}/scored/checkpoint")
