"""Display text for the dashboard's headline figures."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def currency(value: Column) -> Column:
    """'$' then the amount with thousands commas and 2 decimals: '$-1,234.50'."""
    return F.when(value.isNull(), F.lit(None)).otherwise(F.concat(F.lit("$"), F.format_number(value, 2)))


def thousands(value: Column) -> Column:
    """Whole number with thousands commas: '14,743'."""
    return F.when(value.isNull(), F.lit(None)).otherwise(F.format_number(value, 0))


def percent(fraction: Column) -> Column:
    """Fraction as a percentage with 2 decimals, half to even and without thousands commas: '5.04%'."""
    scaled = F.bround(fraction.cast("decimal(38,18)") * F.lit(100), 2)
    return F.when(fraction.isNull(), F.lit(None)).otherwise(F.concat(scaled.cast("decimal(38,2)").cast("string"), F.lit("%")))
