"""Column names and schemas of the raw, parsed and clean transaction tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The eleven business columns of a transaction, in export order.
BUSINESS_COLUMNS = [
    "transaction_id", "customer_id", "category", "item", "price_per_unit", "quantity",
    "total_spent", "payment_method", "location", "transaction_date", "discount_applied",
]

# Landing metadata carried by the landed tables.
LANDING_COLUMNS = ["loaded_at", "source_file"]

RAW_COLUMNS = BUSINESS_COLUMNS + LANDING_COLUMNS

NUMERIC_COLUMNS = ["price_per_unit", "quantity", "total_spent"]

FLAG_COLUMNS = ["valid_transaction_id", "valid_customer_id", "valid_item"]

# The clean (transformed) table: business columns typed, plus the three flags.
CLEAN_COLUMNS = BUSINESS_COLUMNS + FLAG_COLUMNS

# Parsed rows keep the landing metadata after the flags.
PARSED_COLUMNS = CLEAN_COLUMNS + LANDING_COLUMNS

# The four categorical columns the model encodes, in feature order.
CATEGORICAL_COLUMNS = ["category", "item", "payment_method", "location"]

# Dense model features, in feature order (booleans enter as 0/1).
DENSE_FEATURES = ["price_z", "quantity_z", "discount_applied"] + FLAG_COLUMNS

_STRING = T.StringType()
_DOUBLE = T.DoubleType()

RAW_SCHEMA = T.StructType([
    T.StructField("transaction_id", _STRING),
    T.StructField("customer_id", _STRING),
    T.StructField("category", _STRING),
    T.StructField("item", _STRING),
    T.StructField("price_per_unit", _DOUBLE),
    T.StructField("quantity", _DOUBLE),
    T.StructField("total_spent", _DOUBLE),
    T.StructField("payment_method", _STRING),
    T.StructField("location", _STRING),
    T.StructField("transaction_date", _STRING),
    T.StructField("discount_applied", _STRING),
    T.StructField("loaded_at", T.TimestampType()),
    T.StructField("source_file", _STRING),
])

CLEAN_SCHEMA = T.StructType([
    T.StructField("transaction_id", _STRING),
    T.StructField("customer_id", _STRING),
    T.StructField("category", _STRING),
    T.StructField("item", _STRING),
    T.StructField("price_per_unit", _DOUBLE),
    T.StructField("quantity", _DOUBLE),
    T.StructField("total_spent", _DOUBLE),
    T.StructField("payment_method", _STRING),
    T.StructField("location", _STRING),
    T.StructField("transaction_date", T.DateType()),
    T.StructField("discount_applied", T.BooleanType()),
    T.StructField("valid_transaction_id", T.BooleanType()),
    T.StructField("valid_customer_id", T.BooleanType()),
    T.StructField("valid_item", T.BooleanType()),
])

# The clean table as re-read for modelling: the date comes back as text.
RESCAN_SCHEMA = T.StructType([
    T.StructField(f.name, _STRING if f.name == "transaction_date" else f.dataType)
    for f in CLEAN_SCHEMA.fields
])

# Export header names of the landed CSV files, mapped to column names.
CSV_HEADER_NAMES = {
    "Transaction ID": "transaction_id",
    "Customer ID": "customer_id",
    "Category": "category",
    "Item": "item",
    "Price Per Unit": "price_per_unit",
    "Quantity": "quantity",
    "Total Spent": "total_spent",
    "Payment Method": "payment_method",
    "Location": "location",
    "Transaction Date": "transaction_date",
    "Discount Applied": "discount_applied",
}
