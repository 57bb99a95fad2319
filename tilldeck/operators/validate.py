"""Cleaning and validation of landed records.

A file is loaded whole or not at all: one bad record (a date no format
reads, a number too large for its column, text longer than its column, a
stray non-empty extra field) or a bad header (a required column missing,
a known column repeated) rejects the file, and the reasons are kept.
Type checks must see the raw text, because the cleaning defaults (0 for
junk numbers, NULL for blank dates) would otherwise hide them.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tilldeck.functions.cells import (
    coerce_measure,
    coerce_quantity,
    date_fields,
    date_from_parts,
    date_parts,
    fill_string,
    is_null_token,
    quantity_overflow,
)
from tilldeck.functions.keys import line_item_id
from tilldeck.schema import (
    MAX_LENGTH,
    MEASURE_TYPES,
    REASON_BAD_DATE,
    REASON_EXTRA_FIELD,
    REASON_OVERFLOW,
    REASON_TOO_LONG,
    SALES_COLUMNS,
    STAGING_SCHEMA,
    TEXT_COLUMNS,
)

ROW_KEY = ["file_path", "record_no"]


def with_typed_cells(records: DataFrame, null_label: str = "Unknown") -> DataFrame:
    """Add the typed value and the check flags of every cell.

    Adds t_<text column> (labelled text), t_quantity/q_overflow,
    t_invoicedate/date_valid and t_price, t_margin, t_profit with
    m_overflow (any of the three overflowed).
    """
    # What a later step reads more than once gets a projection of its own, and so is computed once.
    records = records.select("*", date_fields(F.col("invoicedate")).alias("_date_fields"))
    records = records.select("*", date_parts(F.col("invoicedate"), F.col("_date_fields")).alias("_date_parts"))
    typed = records.select(
        "*",
        *[fill_string(F.col(c), F.array_contains("columns", c), null_label).alias(f"t_{c}") for c in TEXT_COLUMNS],
        coerce_quantity(F.col("quantity"))[0].alias("t_quantity"),
        date_from_parts(F.col("_date_parts")).alias("t_invoicedate"),
        *[coerce_measure(F.col(name), dtype)[0].alias(f"t_{name}") for name, dtype in MEASURE_TYPES.items()],
    )
    date = F.col("invoicedate")
    return typed.drop("_date_fields", "_date_parts").select(
        "*",
        quantity_overflow(F.col("quantity"), F.col("t_quantity")).alias("q_overflow"),
        reduce(or_, [F.col(f"t_{name}").isNull() for name in MEASURE_TYPES]).alias("m_overflow"),
        F.when(date.isNull(), F.lit(None).cast("boolean")).otherwise(is_null_token(date) | F.col("t_invoicedate").isNotNull()).alias("date_valid"),
    )


def with_reasons(typed: DataFrame) -> DataFrame:
    """Add `reasons`: the array of rules the record breaks (empty when clean)."""
    too_long = F.lit(False)
    for name, limit in MAX_LENGTH.items():
        value = line_item_id("t_invoice", "t_stockcode") if name == "line_item_id" else F.col(f"t_{name}")
        too_long = too_long | F.coalesce(F.char_length(value) > limit, F.lit(False))
    reasons = F.array(
        F.when(F.col("date_valid") == F.lit(False), F.lit(REASON_BAD_DATE)),
        F.when(F.coalesce(F.col("q_overflow"), F.lit(False)) | F.col("m_overflow"), F.lit(REASON_OVERFLOW)),
        F.when(too_long, F.lit(REASON_TOO_LONG)),
        F.when(F.col("extra_field"), F.lit(REASON_EXTRA_FIELD)),
    )
    return typed.withColumn("reasons", F.filter(reasons, lambda r: r.isNotNull()))


def checked_records(records: DataFrame, null_label: str = "Unknown") -> DataFrame:
    """Records with typed cells and rejection reasons."""
    return with_reasons(with_typed_cells(records, null_label))


def for_staging(checked: DataFrame) -> DataFrame:
    """The columns of checked records that `clean_rows` and `quarantine_records` read; clean records go without their text."""
    typed = [name for name in checked.columns if name.startswith("t_")]
    text = F.when(F.size("reasons") > 0, F.col("record_text"))
    return checked.select(*ROW_KEY, "source_file", *typed, "reasons", text.alias("record_text"))


def enforce_types(checked: DataFrame) -> DataFrame:
    """One row per record and rule it breaks: file_path, record_no, reason."""
    return checked.select(*ROW_KEY, F.explode("reasons").alias("reason"))


def quarantine_records(checked: DataFrame) -> DataFrame:
    """The bad records themselves, once per reason, with their exact text."""
    return checked.select(*ROW_KEY, F.explode("reasons").alias("reason"), "record_text")


def clean_rows(checked: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed staging rows (the staging schema) of the given checked records, with their columns `keep`."""
    cols = []
    for field in STAGING_SCHEMA.fields:
        name = field.name
        if name in TEXT_COLUMNS:
            cols.append(F.col(f"t_{name}").alias(name))
        elif name == "quantity":
            cols.append(F.coalesce(F.col("t_quantity"), F.lit(0)).alias(name))
        elif name in SALES_COLUMNS:
            cols.append(F.col(f"t_{name}").cast(field.dataType).alias(name))
        elif name == "source_row":
            cols.append(F.col("record_no").cast("bigint").alias(name))
        else:
            cols.append(F.col(name))
    return checked.select(*cols, *keep)
