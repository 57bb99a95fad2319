"""The dashboard's figures, as DataFrame functions over the core table.

Every report is a pruned scan plus one partial/final aggregate; only the
row listing sorts the whole table. Sums stay exact decimals:
quantity x price is DECIMAL(21,2) per line and DECIMAL(31,2) summed;
profit sums to DECIMAL(20,2).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tilldeck.functions.display import currency, percent, thousands
from tilldeck.functions.keys import unix_day

REVENUE_TYPE = T.DecimalType(31, 2)
PROFIT_SUM_TYPE = T.DecimalType(20, 2)
LINE_SALE_TYPE = T.DecimalType(21, 2)

#: Core lines that one task sorts or sums, where a report keeps many of them in memory.
LINES_PER_TASK = 250_000


def sale_value() -> Column:
    """quantity x price, exact, per line."""
    return (F.col("quantity") * F.col("price")).cast(LINE_SALE_TYPE)


def line_revenue(core: DataFrame) -> DataFrame:
    """line_item_id and its total_sale."""
    return core.select("line_item_id", sale_value().alias("total_sale"))


def filter_described(core: DataFrame) -> DataFrame:
    """Lines with a description (labels like 'Unknown' count as one)."""
    return core.where(F.col("description").isNotNull())


def filter_classified(core: DataFrame) -> DataFrame:
    """Lines with a category other than exactly 'unclassified' (case-sensitive)."""
    return core.where(F.col("category").isNotNull() & (F.col("category") != F.lit("unclassified")))


def _zero_sum(expr: Column, dtype: T.DataType) -> Column:
    return F.coalesce(F.sum(expr), F.lit(0)).cast(dtype)


def total_revenue(core: DataFrame) -> DataFrame:
    return core.agg(_zero_sum(sale_value(), REVENUE_TYPE).alias("total_revenue"))


def total_profit(core: DataFrame) -> DataFrame:
    return core.agg(_zero_sum(F.col("profit"), PROFIT_SUM_TYPE).alias("total_profit"))


def total_orders(core: DataFrame) -> DataFrame:
    """Exact count of distinct non-NULL invoices."""
    return core.agg(F.count_distinct("invoice").cast("bigint").alias("total_orders"))


def approx_total_orders(core: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of the distinct invoices (relative error `rsd`)."""
    return core.agg(F.approx_count_distinct("invoice", rsd).cast("double").alias("approx_orders"))


def mean_margin() -> Column:
    """Unweighted mean margin: the exact decimal sum over the line count, as a double."""
    return (F.sum("margin").cast("double") / F.count("margin")).alias("avg_margin")


def avg_margin(core: DataFrame) -> DataFrame:
    """Unweighted mean margin per line; NULL on an empty table."""
    return core.agg(mean_margin())


def kpi_summary(core: DataFrame) -> DataFrame:
    """total_revenue, total_profit, total_orders, avg_margin in one aggregate."""
    return core.agg(
        _zero_sum(sale_value(), REVENUE_TYPE).alias("total_revenue"),
        _zero_sum(F.col("profit"), PROFIT_SUM_TYPE).alias("total_profit"),
        F.count_distinct("invoice").cast("bigint").alias("total_orders"),
        mean_margin(),
    )


def format_metrics(kpis: DataFrame) -> DataFrame:
    """Display text of the KPI row: '$-1,234.50', '14,743', '5.04%'."""
    return kpis.select(
        currency(F.col("total_revenue")).alias("revenue_text"),
        currency(F.col("total_profit")).alias("profit_text"),
        thousands(F.col("total_orders")).alias("orders_text"),
        percent(F.col("avg_margin")).alias("margin_text"),
    )


def daily_sales(core: DataFrame) -> DataFrame:
    """Revenue and profit per UTC day; undated lines are left out."""
    return (
        core.where(F.col("invoicedate").isNotNull())
        .groupBy(unix_day("invoicedate").alias("day"))
        .agg(
            F.sum(sale_value()).cast(REVENUE_TYPE).alias("total_sale"),
            F.sum("profit").cast(PROFIT_SUM_TYPE).alias("profit"),
        )
    )


def gap_fill_days(daily: DataFrame, measures: dict[str, T.DataType]) -> DataFrame:
    """Add a zero row for every missing day between the first and last day.

    The calendar is one `sequence` exploded from the min/max row; its size
    is the number of days spanned, not the number of sales lines.
    """
    calendar = daily.agg(F.min("day").alias("lo"), F.max("day").alias("hi")).where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("day")
    )
    filled = calendar.join(daily, "day", "left")
    return filled.select(
        "day", *[F.coalesce(F.col(m), F.lit(0).cast(t)).cast(t).alias(m) for m, t in measures.items()]
    )


def daily_sales_gap_filled(core: DataFrame) -> DataFrame:
    """daily_sales with every day from first to last, empty days 0."""
    return gap_fill_days(daily_sales(core), {"total_sale": REVENUE_TYPE, "profit": PROFIT_SUM_TYPE})


def undated_sales(core: DataFrame) -> DataFrame:
    """Count and totals of the lines without an invoice date."""
    return core.where(F.col("invoicedate").isNull()).agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        _zero_sum(sale_value(), REVENUE_TYPE).alias("total_sale"),
        _zero_sum(F.col("profit"), PROFIT_SUM_TYPE).alias("profit"),
    )


def top_k(df: DataFrame, key: str, measure: Column, name: str, dtype: T.DataType, k: int = 10) -> DataFrame:
    """The k groups of `key` with the largest measure; ties by key (binary order).

    Planned as a partial/final aggregate then TakeOrderedAndProject: only k
    rows per task reach the final sort. rank counts from 1.
    """
    return best_k(df.where(F.col(key).isNotNull()).groupBy(key).agg(F.sum(measure).cast(dtype).alias(name)), key, name, k)


def best_k(grouped: DataFrame, key: str, name: str, k: int) -> DataFrame:
    """The k rows with the largest `name`, ranked from 1; ties by key (binary order)."""
    best = grouped.orderBy(F.desc(name), F.asc(key)).limit(k)
    # A window over at most k rows: the single partition it needs is tiny.
    rank = F.row_number().over(_order_window(F.desc(name), F.asc(key)))
    return best.select(rank.cast("int").alias("rank"), key, name)


def _order_window(*order: Column):
    return Window.orderBy(*order)


def top_products(core: DataFrame, k: int = 10) -> DataFrame:
    return top_k(filter_described(core), "description", F.col("quantity"), "total_quantity", T.LongType(), k)


def top_countries(core: DataFrame, k: int = 10) -> DataFrame:
    return top_k(core, "country", F.col("profit"), "total_profit", PROFIT_SUM_TYPE, k)


def top_categories(core: DataFrame, k: int = 10) -> DataFrame:
    return top_k(filter_classified(core), "category", sale_value(), "total_revenue", REVENUE_TYPE, k)


def number_rows(rows: DataFrame) -> DataFrame:
    """Number sales lines from 1: undated ones first, then newest first, then by key.

    Lines are numbered inside buckets: one per hour, so that a day with most of
    the lines is spread over many tasks. Undated lines, and lines at midnight
    (often only their day is known), have one bucket per start of the key. A
    small table of bucket sizes says how many lines come before each bucket.
    """
    undated = F.col("invoicedate").isNull()
    by_key = undated | (F.unix_micros("invoicedate") % 86_400_000_000 == 0)
    rows = rows.withColumn("_hour", F.when(undated, F.lit(1 << 40)).otherwise(F.floor(F.unix_seconds("invoicedate") / 3600))).withColumn(
        "_start", F.when(by_key, F.substring("line_item_id", 1, 5)).otherwise("")
    )
    before = Window.orderBy(F.desc("_hour"), "_start").rowsBetween(Window.unboundedPreceding, -1)
    sizes = rows.groupBy("_hour", "_start").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select("_hour", "_start", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    in_bucket = Window.partitionBy("_hour", "_start").orderBy(F.desc_nulls_first("invoicedate"), F.asc("line_item_id"))
    return (
        rows.withColumn("_place", F.row_number().over(in_bucket))
        .join(offsets, ["_hour", "_start"])
        .withColumn("position", (F.col("_before") + F.col("_place")).cast("bigint"))
        .drop("_hour", "_start", "_place", "_before")
        .orderBy("position")
    )


def sales_newest_first(spark: SparkSession, core: DataFrame, n: int | None = None) -> DataFrame:
    """All lines with total_sale, newest first, undated first, then by key.

    With `n`, only the first n positions (a top-n plan, no full sort).
    """
    rows = core.select("*", sale_value().alias("total_sale"))
    order = [F.desc_nulls_first("invoicedate"), F.asc("line_item_id")]
    if n is not None:
        best = rows.orderBy(*order).limit(n)
        return best.select("*", F.row_number().over(_order_window(*order)).cast("bigint").alias("position"))
    return number_rows(rows)


def daily_delta(added: DataFrame) -> DataFrame:
    """Per UTC day: lines added, their revenue and profit."""
    return (
        added.where(F.col("invoicedate").isNotNull())
        .groupBy(unix_day("invoicedate").alias("day"))
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("added_lines"),
            F.sum(sale_value()).cast(REVENUE_TYPE).alias("total_sale"),
            F.sum("profit").cast(PROFIT_SUM_TYPE).alias("profit"),
        )
    )


def dealt_by(lines: DataFrame, core: DataFrame, *keys: str) -> DataFrame:
    """Some columns of core's lines, with equal keys in one task; the number of tasks grows with core, not their size."""
    # Parquet files say how many lines they hold, so that counting reads no data.
    return lines.repartition(max(8, -(-core.count() // LINES_PER_TASK)), *keys)


def kpi_cube(core: DataFrame) -> DataFrame:
    """The headline figures for every choice of month, country and category, each set to a value or left open.

    by_<filter> tells a filter set to NULL from an open one. Lines are first
    summed per invoice, so that the eight ways to choose filters work on fewer
    rows, and distinct invoices are counted exactly.
    """
    filters = ["month", "country", "category"]
    month = F.trunc(unix_day("invoicedate"), "month").alias("month")
    lines = core.select(month, "country", "category", "invoice", sale_value().alias("sale"), "profit", "margin")
    invoices = dealt_by(lines, core, *filters, "invoice").groupBy(*filters, "invoice").agg(
        F.sum("sale").alias("sale"), F.sum("profit").alias("profit"), F.sum("margin").alias("margin"), F.count("margin").alias("n")
    )
    cube = invoices.cube(*filters).agg(
        *[(F.grouping(name) == 0).alias(f"by_{name}") for name in filters],
        _zero_sum(F.col("sale"), REVENUE_TYPE).alias("total_revenue"),
        _zero_sum(F.col("profit"), PROFIT_SUM_TYPE).alias("total_profit"),
        F.count_distinct("invoice").cast("bigint").alias("total_orders"),
        (F.sum("margin").cast("double") / F.sum("n")).alias("avg_margin"),
    )
    return cube.select(*[f"by_{name}" for name in filters], *filters, "total_revenue", "total_profit", "total_orders", "avg_margin")


def is_known(text: Column) -> Column:
    """False for NULL and the labels of blank cells."""
    return text.isNotNull() & ~text.isin("Unknown", "nan")


def bought_together(core: DataFrame, k: int = 10, block_products: int = 200) -> DataFrame:
    """For every stock code the k others on most of its invoices: stockcode, rank, partner, invoices.

    Returns and lines without invoice or stock code don't count. An invoice
    with many products is dealt to blocks of about `block_products`, and each
    pair of blocks is joined on its own, so that no task gets all pairs of a
    long invoice. A pair is counted once and then seen from both sides.
    """
    sold = core.where((F.col("quantity") > 0) & is_known(F.col("invoice")) & is_known(F.col("stockcode")))
    items = sold.select("invoice", "stockcode").distinct()
    blocks = F.ceil(F.count("*") / block_products).alias("blocks")
    dealt = items.join(items.groupBy("invoice").agg(F.count("*").alias("n"), blocks).where("n > 1"), "invoice")
    dealt = dealt.select("invoice", "stockcode", F.pmod(F.xxhash64("stockcode"), F.col("blocks")).alias("own"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other"))
    ones = dealt.select("invoice", F.col("own").alias("a"), F.col("other").alias("b"), F.col("stockcode").alias("one"))
    others = dealt.select("invoice", F.col("other").alias("a"), F.col("own").alias("b"), F.col("stockcode").alias("partner"))
    pairs = ones.join(others, ["invoice", "a", "b"]).where("one < partner").groupBy("one", "partner").agg(F.count("*").alias("invoices"))
    sides = F.explode(F.array(F.struct(F.col("one").alias("stockcode"), "partner"), F.struct(F.col("partner").alias("stockcode"), F.col("one").alias("partner"))))
    both = pairs.select(sides.alias("pair"), "invoices").select("pair.*", "invoices")
    rank = F.row_number().over(Window.partitionBy("stockcode").orderBy(F.desc("invoices"), "partner"))
    return both.withColumn("rank", rank).where(F.col("rank") <= k).select("stockcode", "rank", "partner", "invoices")


def customer_retention(core: DataFrame) -> DataFrame:
    """How many customers first seen in a month (cohort) buy again months later, and for how much.

    '21304.0' and '21304' are one customer. Returns, undated lines and lines
    without a customer don't count.
    """
    customer = F.regexp_replace("customer_id", r"\.0\z", "")
    known = is_known(F.col("customer_id")) & (F.col("customer_id") != "")
    lines = core.where((F.col("quantity") > 0) & F.col("invoicedate").isNotNull() & known)
    months = lines.groupBy(customer.alias("customer"), F.trunc(unix_day("invoicedate"), "month").alias("month")).agg(F.sum(sale_value()).alias("sale"))
    cohort = F.min("month").over(Window.partitionBy("customer")).alias("cohort")
    later = (F.year("month") - F.year("cohort")) * 12 + F.month("month") - F.month("cohort")
    return months.select("*", cohort).groupBy("cohort", later.cast("int").alias("months_later")).agg(
        F.count("*").alias("customers"), F.sum("sale").cast(REVENUE_TYPE).alias("total_sale")
    )
