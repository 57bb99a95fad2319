"""The business key of a sales line."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def line_item_id(invoice: Column | str = "invoice", stockcode: Column | str = "stockcode") -> Column:
    """invoice + '_' + stockcode, a NULL part counting as empty.

    Plain concatenation: ('A_1', 'B') and ('A', '1_B') give the same key,
    as the tables have always keyed lines this way.
    """
    inv = F.col(invoice) if isinstance(invoice, str) else invoice
    stock = F.col(stockcode) if isinstance(stockcode, str) else stockcode
    return F.concat(F.coalesce(inv, F.lit("")), F.lit("_"), F.coalesce(stock, F.lit("")))


def unix_day(ts: Column | str) -> Column:
    """UTC calendar day of an instant, whatever the session time zone."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(col) / F.lit(86_400_000_000)).cast("int"))
