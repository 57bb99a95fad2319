"""Fixed schema of the sales-line tables and the rules the cleaner applies.

Everything here is plain data: column names in table order, Spark types,
length limits and the text values that count as a blank cell.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The twelve sales columns a landed file may supply, in staging/core order.
KNOWN_COLUMNS = (
    "invoice",
    "stockcode",
    "description",
    "quantity",
    "invoicedate",
    "price",
    "customer_id",
    "country",
    "desc_low",
    "category",
    "margin",
    "profit",
)

# A file that lacks any of these cannot be loaded.
REQUIRED_COLUMNS = ("quantity", "invoicedate", "price", "margin", "profit")

# Text columns whose blank cells are labelled rather than left NULL.
TEXT_COLUMNS = (
    "invoice",
    "stockcode",
    "description",
    "customer_id",
    "country",
    "desc_low",
    "category",
)

# Cell texts read as "no value" (the usual CSV null markers), matched exactly.
NULL_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Longest text, in characters, the tables accept per column.
MAX_LENGTH = {
    "invoice": 50,
    "stockcode": 50,
    "customer_id": 50,
    "country": 100,
    "category": 100,
    "line_item_id": 100,
}

PRICE_TYPE = T.DecimalType(10, 2)
MARGIN_TYPE = T.DecimalType(10, 4)
PROFIT_TYPE = T.DecimalType(10, 2)

MEASURE_TYPES = {"price": PRICE_TYPE, "margin": MARGIN_TYPE, "profit": PROFIT_TYPE}

SALES_FIELDS = [
    T.StructField("invoice", T.StringType()),
    T.StructField("stockcode", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("invoicedate", T.TimestampType()),
    T.StructField("price", PRICE_TYPE),
    T.StructField("customer_id", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("desc_low", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("margin", MARGIN_TYPE),
    T.StructField("profit", PROFIT_TYPE),
]

SALES_COLUMNS = [f.name for f in SALES_FIELDS]

# Staging: cleaned rows of one load, duplicates kept, with their origin.
STAGING_SCHEMA = T.StructType(
    SALES_FIELDS
    + [
        T.StructField("source_file", T.StringType()),
        T.StructField("source_row", T.LongType()),
    ]
)
STAGING_COLUMNS = [f.name for f in STAGING_SCHEMA.fields]

# Core: one row per line_item_id, insert-only.
CORE_SCHEMA = T.StructType([T.StructField("line_item_id", T.StringType())] + SALES_FIELDS)
CORE_COLUMNS = [f.name for f in CORE_SCHEMA.fields]

# Table names inside a warehouse folder.
CORE_TABLE = "warehouse_lines"
STAGING_TABLE = "staged_lines"
QUARANTINE_TABLE = "quarantined_records"
REJECTED_TABLE = "rejected_files"

# Reasons a record or file is refused.
REASON_BAD_DATE = "bad_date"
REASON_OVERFLOW = "overflow"
REASON_TOO_LONG = "too_long"
REASON_EXTRA_FIELD = "extra_field"
REASON_MISSING_COLUMN = "missing_column"
REASON_DUPLICATE_COLUMN = "duplicate_column"
