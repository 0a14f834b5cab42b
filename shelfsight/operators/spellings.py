"""One spelling for each customer, category, item, payment method and location."""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ..functions import rules
from ..session import materialize

#: Columns whose values are respelled, in the order in which changes are listed.
SPELLED_COLUMNS = ["category", "customer_id", "item", "location", "payment_method"]
_IGNORED = re.compile(r"[\s_-]+")


@F.pandas_udf(StringType())
def _folded(values: pd.Series) -> pd.Series:
    return values.map(lambda v: _IGNORED.sub("", unicodedata.normalize("NFC", v).lower()))


def preferred_spellings(raw: DataFrame) -> DataFrame:
    """Values that another spelling replaces: column_name, value, spelling.

    Spellings are the same apart from letter case, white space, '-', '_' and how accents are composed.
    A well-formed one is preferred, then the most frequent, then the smallest by code point.
    Only distinct values are folded and compared.
    """
    value = F.col("value")
    malformed = (F.when(F.col("column_name") == "customer_id", ~rules.valid_customer_id(value))
                 .when(F.col("column_name") == "item", ~rules.valid_item(value))
                 .when(F.col("column_name") == "location", rules.not_allowed(value, rules.ALLOWED_LOCATIONS)).otherwise(False))
    counts = (raw.select(F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in SPELLED_COLUMNS])))
              .where("value is not null").groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows")))
    folded = materialize(counts.withColumns({"folded": _folded("value"), "malformed": malformed}).where("folded <> ''"), "spellings")
    best = folded.groupBy("column_name", "folded").agg(
        F.min(F.struct("malformed", -F.col("rows"), "value")).alias("best")).select("column_name", "folded", F.col("best.value").alias("spelling"))
    return folded.join(best, ["column_name", "folded"]).where("value <> spelling").select("column_name", "value", "spelling")


def harmonize_spellings(raw: DataFrame) -> DataFrame:
    """The raw rows with one spelling for each thing, and ``respelled``, the names of the columns that changed.

    Nulls, and values of nothing but ignored characters, stay.  Values already spelled as preferred find no
    match in the joins, so a very common value makes no hot key there beyond its own rows.
    """
    spellings, out = materialize(preferred_spellings(raw), "respellings"), raw
    for column in SPELLED_COLUMNS:
        own = spellings.where(F.col("column_name") == column).select(F.col("value").alias(column), F.col("spelling").alias(f"_{column}"))
        out = out.join(own, column, "left")
    changed = F.array_compact(F.array(*[F.when(F.col(f"_{c}").isNotNull(), F.lit(c)) for c in SPELLED_COLUMNS]))
    return out.select(*[F.coalesce(f"_{c}", c).alias(c) if c in SPELLED_COLUMNS else c for c in raw.columns], changed.alias("respelled"))


def _spelling_ctes(column: str, malformed: str) -> str:
    return rf"""{column}_folded AS (
  SELECT {column} AS value, count(*) AS n, {malformed} AS malformed,
         regexp_replace(lower(nfc_normalize({column})), '[\s\x0B\x1C-\x1F\x{{85}}\p{{Z}}_-]', '', 'g') AS folded
  FROM store_txn WHERE {column} IS NOT NULL GROUP BY {column}),
{column}_map AS (SELECT value, first_value(value) OVER (PARTITION BY folded ORDER BY malformed, n DESC, value) AS spelling
                 FROM {column}_folded WHERE folded <> '')"""


_MALFORMED_SQL = {
    "category": "false", "payment_method": "false", "location": "location NOT IN ('Online', 'In-store')",
    "customer_id": r"NOT regexp_full_match(customer_id, 'CUST_[A-Z0-9]{2,}\n?')",
    "item": r"NOT regexp_full_match(item, 'Item_\p{Nd}+_[A-Z]+\n?')",
}


def _respelled(column: str) -> str:
    return f"coalesce({column}_map.spelling, t.{column})"


# Reference SQL (DuckDB dialect): the raw table with harmonised spellings.
HARMONIZE_SPELLINGS_SQL = (
    "WITH " + ",\n".join(_spelling_ctes(c, _MALFORMED_SQL[c]) for c in SPELLED_COLUMNS)
    + "\nSELECT t.transaction_id, " + ", ".join(map(_respelled, ["customer_id", "category", "item"]))
    + ", t.price_per_unit, t.quantity, t.total_spent, " + ", ".join(map(_respelled, ["payment_method", "location"]))
    + ", t.transaction_date, t.discount_applied, t.loaded_at, t.source_file, list_filter(["
    + ", ".join(f"CASE WHEN {_respelled(c)} <> t.{c} THEN '{c}' END" for c in SPELLED_COLUMNS)
    + "], lambda x: x IS NOT NULL) AS respelled\nFROM store_txn t"
    + "".join(f"\nLEFT JOIN {c}_map ON {c}_map.value = t.{c}" for c in SPELLED_COLUMNS))
