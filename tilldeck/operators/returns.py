"""Matching returned goods to the purchases they came from."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tilldeck.operators.reports import dealt_by, is_known


def match_returns(core: DataFrame) -> DataFrame:
    """Which purchases each return takes its units from: return_id, purchase_id, units, overpaid.

    A customer's returns of a product take the oldest units bought before them
    that no earlier return took. `overpaid` is what was refunded above the price
    paid. Units without a purchase have a row with NULL purchase_id and overpaid.
    Undated lines and lines without a customer or product don't count.

    All units that a customer bought of a product are laid out on one line, in
    order of purchase; returns take them from the start. Purchases and returns
    then are stretches of this line, and a sort of their ends finds which ones
    overlap. No purchase is joined with a return, and lines are shuffled once.
    """
    product = ["customer", "stockcode"]
    named = lambda name: is_known(F.col(name)) & (F.col(name) != "")
    lines = core.where(F.col("invoicedate").isNotNull() & (F.col("quantity") != 0)).select(
        F.regexp_replace("customer_id", r"\.0\z", "").alias("customer"), "stockcode", "invoicedate",
        "line_item_id", F.col("quantity").cast("bigint").alias("quantity"), "price",
    ).where(named("customer") & named("stockcode"))
    lines = dealt_by(lines, core, *product)

    is_return = F.col("quantity") < 0
    by_time = Window.partitionBy(*product).orderBy("invoicedate", is_return, "line_item_id")
    so_far = by_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    lines = lines.select(
        "*",
        F.sum(F.greatest("quantity", F.lit(0))).over(so_far).alias("bought"),
        F.sum(F.greatest(-F.col("quantity"), F.lit(0))).over(so_far).alias("returned"),
    )
    # Units returned beyond all that was bought until then never find a purchase.
    unmatched = F.greatest(F.max(F.col("returned") - F.col("bought")).over(so_far), F.lit(0))
    lines = lines.withColumn("taken", F.col("returned") - unmatched)
    lines = lines.withColumn("took", F.col("taken") - F.lag("taken", 1, 0).over(by_time))

    line = F.struct("line_item_id", "price")
    ends = lines.select(
        *product, "line_item_id",
        F.when(is_return, F.col("taken")).otherwise(F.col("bought")).alias("end"),
        F.when(~is_return, line).alias("purchase"),
        F.when(is_return & (F.col("took") > 0), line).alias("return"),
        F.when(is_return, -F.col("quantity") - F.col("took")).otherwise(0).alias("without_purchase"),
    )
    # Backwards, the last purchase and return met are those that a stretch belongs to.
    backwards = Window.partitionBy(*product).orderBy(F.desc("end"), "line_item_id")
    met = backwards.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    stretches = ends.select(
        "line_item_id", "without_purchase",
        (F.col("end") - F.lead("end", 1, 0).over(backwards)).alias("units"),
        F.last("purchase", ignorenulls=True).over(met).alias("purchase"),
        F.last("return", ignorenulls=True).over(met).alias("return"),
    )
    overpaid = (F.col("units") * (F.col("return.price") - F.col("purchase.price"))).cast("decimal(22,2)")
    row = lambda return_id, purchase_id, units, overpaid: F.struct(
        return_id.alias("return_id"), purchase_id.alias("purchase_id"), units.alias("units"), overpaid.alias("overpaid")
    )
    matched = F.when(
        (F.col("units") > 0) & F.col("return").isNotNull(),
        row(F.col("return.line_item_id"), F.col("purchase.line_item_id"), F.col("units"), overpaid),
    )
    alone = F.when(
        F.col("without_purchase") > 0,
        row(F.col("line_item_id"), F.lit(None).cast("string"), F.col("without_purchase"), F.lit(None).cast("decimal(22,2)")),
    )
    return stretches.select(F.explode(F.array_compact(F.array(matched, alone))).alias("row")).select("row.*")
