"""Column expressions that turn raw CSV cell text into typed values.

All of them are built-in Spark expressions (regular expressions, `try_cast`,
`try_make_timestamp`), so they run inside whole-stage code generation and
never fail a task on bad input: bad input becomes a NULL plus a flag that
the validator turns into a rejection reason.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tilldeck.schema import NULL_TOKENS

# ISO date, optional time after a space or 'T', optional 'Z' or +HH:MM zone.
ISO_DATE = r"^(\d{4})-(\d{2})-(\d{2})(?:[ T](\d{1,2}):(\d{2})(?::(\d{2}))?)?(Z|[+-]\d{2}:\d{2})?\z"
# Month-first date, optional time.
MONTH_FIRST_DATE = r"^(\d{1,2})/(\d{1,2})/(\d{4})(?: (\d{1,2}):(\d{2})(?::(\d{2}))?)?\z"
# A decimal number: sign, digits with at most one point anywhere among them, optional exponent.
NUMBER = r"^[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?\z"
# The same without exponent and with a digit before the point.
PLAIN_NUMBER = r"^[+-]?\d+(?:\.\d*)?\z"
INFINITY = r"^[+-]?(?:inf|infinity)\z"


def is_null_token(cell: Column) -> Column:
    """True when the cell text is exactly one of the blank markers."""
    return cell.isin(*NULL_TOKENS)


def _int_part(parts: Column, idx: int, default: int | None = None) -> Column:
    value = F.nullif(F.get(parts, idx), F.lit("")).try_cast("int")
    return F.coalesce(value, F.lit(default)) if default is not None else value


def date_fields(cell: Column) -> Column:
    """Year, month, day, hour, minute, second and zone joined by ',', from a single regex pass.

    Parts not written are empty. Text of neither accepted form comes back
    as it is, which no accepted form does.
    """
    text = F.trim(cell)
    return F.when(text.contains("/"), F.regexp_replace(text, MONTH_FIRST_DATE, "$3,$1,$2,$4,$5,$6,")).otherwise(
        F.regexp_replace(text, ISO_DATE, "$1,$2,$3,$4,$5,$6,$7")
    )


def date_parts(cell: Column, fields: Column) -> Column:
    """The seven `date_fields` of the cell as an array; NULL when it has neither accepted form."""
    return F.when(fields != F.trim(cell), F.split(fields, ",", -1))


def date_from_parts(parts: Column) -> Column:
    """The instant that `date_parts` name; NULL when there is none."""
    zone = F.get(parts, 6)
    second = _int_part(parts, 5, 0)
    return F.try_make_timestamp(
        _int_part(parts, 0),
        _int_part(parts, 1),
        _int_part(parts, 2),
        _int_part(parts, 3, 0),
        _int_part(parts, 4, 0),
        # 60 is refused, though timestamps accept it.
        F.when(second < 60, second),
        F.when(zone.isin("", "Z"), F.lit("UTC")).otherwise(zone),
    )


def parse_invoice_date(cell: Column) -> tuple[Column, Column]:
    """Parse invoice-date text into a UTC instant.

    Returns (timestamp, valid). A NULL cell gives (NULL, NULL); a blank
    marker gives (NULL, true); text that is not an accepted form, or names
    an impossible date or time, gives (NULL, false). Accepted forms are
    YYYY-MM-DD with an optional time (after a space or 'T') and optional
    'Z' or +HH:MM zone, and month-first M/D/YYYY with an optional time.
    Times without a zone are UTC; offsets convert. The result does not
    depend on the session time zone. Over many rows take `date_fields`,
    `date_parts` and `date_from_parts` in three projections, so that each
    runs once per row rather than once per part of the date.
    """
    parsed = date_from_parts(date_parts(cell, date_fields(cell)))
    return parsed, F.when(cell.isNull(), F.lit(None).cast("boolean")).otherwise(is_null_token(cell) | parsed.isNotNull())


def coerce_quantity(cell: Column) -> tuple[Column, Column]:
    """Whole units from quantity text; returns (quantity, overflow).

    Numbers truncate toward zero; blanks and junk give 0; a value outside
    the INT range or an infinity gives (NULL, true). A NULL cell gives
    (NULL, NULL) so the caller decides its default.
    """
    text = F.trim(cell)
    # Without an exponent the integer digits are the truncated value, exactly.
    # Other numbers are truncated as decimals: a cast to INT would go through a double.
    exact = text.try_cast(T.DecimalType(38, 27))
    whole = F.when(
        text.rlike(PLAIN_NUMBER),
        F.regexp_extract(text, r"^([+-]?\d+)", 1).try_cast("int"),
    ).otherwise(F.when(exact < 0, F.ceil(exact)).otherwise(F.floor(exact)).try_cast("int"))
    quantity = (
        F.when(cell.isNull(), F.lit(None).cast("int"))
        # Most quantities are plain integers.
        .when(text.rlike(NUMBER), F.coalesce(text.try_cast("int"), whole))
        .when(F.lower(text).rlike(INFINITY), F.lit(None).cast("int"))
        .otherwise(F.lit(0))
    )
    return quantity, quantity_overflow(cell, quantity)


def quantity_overflow(cell: Column, quantity: Column) -> Column:
    """Whether a cell's number was too large for the quantity taken from it; NULL for a NULL cell."""
    return F.when(cell.isNull(), F.lit(None).cast("boolean")).otherwise(quantity.isNull())


def coerce_measure(cell: Column, dtype: T.DecimalType) -> tuple[Column, Column]:
    """Fixed-scale decimal from measure text; returns (value, overflow).

    The written value is rounded half away from zero to the type's scale.
    NULL cells, blanks and junk give 0; too many integer digits or an
    infinity gives (NULL, true).
    """
    text = F.trim(cell)
    zero = F.lit(0).cast(dtype)
    value = (
        F.when(cell.isNull(), zero)
        .when(text.rlike(NUMBER), text.try_cast(dtype))
        .when(F.lower(text).rlike(INFINITY), F.lit(None).cast(dtype))
        .otherwise(zero)
    )
    return value, value.isNull()


def fill_string(cell: Column, present: Column, label: str = "Unknown") -> Column:
    """Label a blank or missing cell; keep other text exactly as written.

    `present` says whether the file's header has the column at all: a
    column the file lacks stays NULL on every row.
    """
    return F.when(~present, F.lit(None).cast("string")).when(cell.isNull() | is_null_token(cell), F.lit(label)).otherwise(cell)
