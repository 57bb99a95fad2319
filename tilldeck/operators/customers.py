"""Scores of customers by what they buy."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tilldeck.functions.keys import unix_day
from tilldeck.operators.reports import REVENUE_TYPE, is_known, sale_value

SCORES = 5
MEASURES = {"recency": F.unix_date, "frequency": F.col, "monetary": F.col}
VALUES = {"recency": "last_day", "frequency": "invoices", "monetary": "total_sale"}


def customer_totals(core: DataFrame) -> DataFrame:
    """customer, last_day, invoices and total_sale of everyone with a dated purchase.

    '21304.0' and '21304' are one customer. Returns lower total_sale and count for nothing else.
    """
    customer = F.regexp_replace("customer_id", r"\.0\z", "")
    lines = core.where("invoicedate is not null").select(customer.alias("customer"), "invoice", "invoicedate", "quantity", sale_value().alias("sale"))
    lines = lines.where(is_known(F.col("customer")) & (F.col("customer") != ""))
    bought = lambda name: F.when(F.col("quantity") > 0, F.col(name))
    # First one row per invoice, so that distinct invoices are counted on few rows.
    invoices = lines.groupBy("customer", "invoice").agg(
        F.max(bought("invoicedate")).alias("last"), F.sum("sale").cast(REVENUE_TYPE).alias("sale")
    )
    return invoices.groupBy("customer").agg(
        unix_day(F.max("last")).alias("last_day"),
        F.count(F.when(F.col("last").isNotNull(), F.col("invoice"))).alias("invoices"),
        F.sum("sale").cast(REVENUE_TYPE).alias("total_sale"),
    ).where("last_day is not null")


def score_limits(customers: DataFrame) -> dict[str, list]:
    """For each measure the scores given, with the least value of each, lowest first.

    A score depends on how many customers have a smaller value. Values are
    counted in buckets that hold values within a thousandth of each other: a
    running sum over the buckets, whose number does not grow with the table,
    and one inside each bucket give the exact number without sorting all
    customers in one task.
    """
    value = lambda name: MEASURES[name](VALUES[name]).cast(REVENUE_TYPE)
    measures = F.explode(F.array(*[F.struct(F.lit(name).alias("measure"), value(name).alias("value")) for name in MEASURES]))
    values = customers.select(measures.alias("row")).groupBy("row.measure", "row.value").agg(F.count("*").alias("n"))
    size = F.col("value").cast("double")
    values = values.withColumn("bucket", F.floor(F.signum(size) * F.log1p(F.abs(size)) * 1000))
    buckets = values.groupBy("measure", "bucket").agg(F.sum("n").alias("in_bucket"))
    earlier = lambda window: window.rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("in_bucket").over(earlier(Window.partitionBy("measure").orderBy("bucket"))), F.lit(0))
    buckets = buckets.select("measure", "bucket", before.alias("before"), F.sum("in_bucket").over(Window.partitionBy("measure")).alias("customers"))
    inside = F.coalesce(F.sum("n").over(earlier(Window.partitionBy("measure", "bucket").orderBy("value"))), F.lit(0))
    ranked = values.withColumn("inside", inside).join(buckets, ["measure", "bucket"])
    score = F.expr(f"cast(1 + {SCORES} * (before + inside) div customers as int)")
    limits: dict[str, list] = {name: [] for name in MEASURES}
    for row in ranked.groupBy("measure", score.alias("score")).agg(F.min("value").alias("least")).orderBy("score").collect():
        limits[row.measure].append((row.score, row.least))
    return limits


def customer_segments(core: DataFrame) -> DataFrame:
    """Customers with scores from 1 to 5 for how recently, how often and for how much they buy.

    A score says how many fifths of all customers do worse; equal values get
    equal scores. Core is read twice: for the limits of the scores, at most
    fifteen values, and for the result.
    """
    customers = customer_totals(core)
    limits = score_limits(customers)

    def score(name: str) -> Column:
        found = F.lit(1)
        for given, least in limits[name]:
            found = F.when(MEASURES[name](VALUES[name]) >= F.lit(least), given).otherwise(found)
        return found.cast("int").alias(name)

    return customers.select("*", *[score(name) for name in MEASURES])
