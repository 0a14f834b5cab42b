"""How far the cleaning job's repairs can be trusted: hides known values, cleans, and compares."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.hashing import SPLIT_SEED, md5_prefix_value
from ..functions.parsing import parse_boolean
from ..functions.rules import valid_item
from ..session import materialize
from .cleaning import SalesCleaning

HIDDEN_COLUMNS = ["item", "price_per_unit", "quantity", "total_spent", "discount_applied"]
_NUMBERS = HIDDEN_COLUMNS[1:4]
#: Numbers this close, relative to the true one, count as equal.
TOLERANCE = 1e-9


def _hidden_value(text: dict[str, Column], suffix: str) -> dict[str, Column]:
    """The value of the row's hidden column, as text or as a number."""
    def pick(values: dict[str, Column]) -> Column:
        return F.coalesce(*[F.when(F.col("_hidden") == c, v) for c, v in values.items()])
    return {f"_text_{suffix}": pick(text), f"_number_{suffix}": pick({c: F.col(c) for c in _NUMBERS})}


def repair_accuracy(raw: DataFrame) -> DataFrame:
    """Per repaired column: known values hidden, refilled, refilled exactly, and the mean error of refilled numbers.

    Every row loses a different one of its five values in each of five cleaning runs, so each value is hidden once.
    Rows without a transaction ID lose none but take part in the cleaning statistics.
    The rows are stored once with their group, which all five runs read.
    """
    group = md5_prefix_value(f"{SPLIT_SEED}:hide:", F.col("transaction_id")) % len(HIDDEN_COLUMNS)
    grouped = materialize(raw.withColumn("_group", F.when(F.col("transaction_id").isNotNull(), group)), "grouped")

    def cleaned(run: int) -> DataFrame:
        names = [F.when(F.col("_group") == (i - run) % len(HIDDEN_COLUMNS), c) for i, c in enumerate(HIDDEN_COLUMNS)]
        rows = grouped.withColumn("_hidden", F.coalesce(*names))
        known = {"item": F.when(valid_item(F.col("item")), F.col("item")), "discount_applied": parse_boolean("discount_applied").cast("string")}
        rows = rows.withColumns(_hidden_value(known, "was")).withColumns(
            {c: F.when(~F.col("_hidden").eqNullSafe(c), F.col(c)) for c in HIDDEN_COLUMNS})
        filled = SalesCleaning(rows, carried=["_hidden", "_text_was", "_number_was"]).filled
        now = {"item": F.col("item"), "discount_applied": F.col("discount_applied").cast("string")}
        return filled.where("_text_was is not null or _number_was is not null").withColumns(_hidden_value(now, "now")).select(
            "_hidden", "_text_was", "_text_now", "_number_was", "_number_now")

    error = F.abs(F.col("_number_now") - F.col("_number_was"))
    equal = (F.col("_text_now") == F.col("_text_was")) | (error <= TOLERANCE * F.abs("_number_was"))
    found = reduce(DataFrame.unionAll, map(cleaned, range(len(HIDDEN_COLUMNS)))).groupBy(F.col("_hidden").alias("column_name")).agg(
        F.count(F.lit(1)).alias("hidden"), F.count(F.coalesce("_text_now", F.col("_number_now").cast("string"))).alias("refilled"),
        F.count_if(equal).alias("exact"), F.avg(error).alias("mean_abs_error"))
    names = raw.sparkSession.createDataFrame([(c,) for c in HIDDEN_COLUMNS], "column_name string")
    return names.join(found, "column_name", "left").fillna(0, ["hidden", "refilled", "exact"])
