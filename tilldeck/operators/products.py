"""What products will sell, and which category they belong to."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tilldeck.functions.keys import unix_day
from tilldeck.operators.reports import REVENUE_TYPE, is_known, sale_value

PERIOD_DAYS = 28
#: Periods that make up about a year.
YEAR = 13


def expected_units(totals: dict[int, int], now: int) -> float:
    """Units all products together should sell in the period after period `now` (periods count back from 0).

    The last period's units, moved half of the way that sales went at this time last year.
    """
    before, after = totals.get(now + YEAR, 0), totals.get(now + YEAR - 1, 0)
    season = min(max(after / before, 0.25), 4.0) ** 0.5 if before and after else 1.0
    return totals.get(now, 0) * season


def demand_forecast(core: DataFrame) -> DataFrame:
    """Units per stock code: sold in the last four weeks, their forecast from earlier sales, and the coming four weeks.

    A product gets its share of a year's units of what all products should
    sell. Single products sell too unevenly for trends of their own. Only
    units of the last 14 periods reach Spark's driver, summed by day. Returns,
    undated lines and lines without a stock code don't count.
    """
    lines = core.where((F.col("quantity") > 0) & F.col("invoicedate").isNotNull() & is_known(F.col("stockcode")))
    lines = lines.select("stockcode", F.unix_date(unix_day("invoicedate")).alias("day"), F.col("quantity").cast("bigint").alias("units"))
    days = lines.groupBy("day").agg(F.sum("units").alias("units")).orderBy(F.desc("day")).limit((YEAR + 2) * PERIOD_DAYS).collect()
    last = days[0].day if days else 0
    totals: dict[int, int] = {}
    for row in days:
        period = (last - row.day) // PERIOD_DAYS
        totals[period] = totals.get(period, 0) + row.units

    period = F.floor((F.lit(last) - F.col("day")) / PERIOD_DAYS)
    units = lambda first, end: F.coalesce(F.sum(F.when((period >= first) & (period < end), F.col("units"))), F.lit(0))

    def share(first: int) -> Column:
        """The expected units of a product in the period after `first`."""
        year = sum(totals.get(i, 0) for i in range(first, first + YEAR))
        return units(first, first + YEAR) * F.lit(expected_units(totals, first) / year if year else 0.0)

    return lines.groupBy("stockcode").agg(units(0, 1).alias("sold"), share(1).alias("forecast"), share(0).alias("coming"))


#: Added to the number of products with a word in a category, so that a word never seen there doesn't rule it out.
UNSEEN = 0.1


def fill_categories(core: DataFrame) -> DataFrame:
    """Per stock code: its known category, the one its descriptions suggest, and the sales of its lines without one.

    Suggestions come from the words of other products' descriptions (naive
    Bayes): a product is taken out of all counts before it is judged, so its
    own category plays no part. Without a word in common with others, a product
    gets the category that most others have; without a description, none.
    """
    category = F.lower(F.trim("category"))
    category = F.when(~category.isin("", "unknown", "nan", "unclassified"), category)
    lines = core.where("stockcode is not null").select("stockcode", "description", category.alias("category"), sale_value().alias("sale"))
    votes = lines.groupBy("stockcode", "category").agg(F.count("*").alias("n"), F.sum("sale").alias("sale"))
    named = F.col("category").isNotNull()
    codes = votes.groupBy("stockcode").agg(
        F.min_by("category", F.when(named, F.struct(-F.col("n"), "category"))).alias("known"),
        F.coalesce(F.sum(F.when(~named, F.col("sale"))), F.lit(0)).cast(REVENUE_TYPE).alias("missing_sale"),
    )
    described = lines.where(is_known(F.col("description"))).select("stockcode", F.lower(F.upper("description")).alias("description")).distinct()
    word = F.explode(F.array_distinct(F.split("description", r"[^\p{L}\p{N}]+")))
    words = described.select("stockcode", word.alias("word")).where("word != ''").distinct().join(codes.select("stockcode", "known"), "stockcode")

    sizes = codes.where("known is not null").groupBy(F.col("known").alias("learned")).agg(F.count("*").alias("products"))
    seen = words.where("known is not null").groupBy("word", F.col("known").alias("learned")).agg(F.count("*").alias("n"))
    others = lambda name: F.col(name) - F.when(F.col("known") == F.col("learned"), 1).otherwise(0)
    # Categories without a word in common have no row here: each word counts by how far it lifts a category.
    lifts = words.join(seen, "word").withColumn("n", others("n")).where("n > 0").groupBy("stockcode", "known", "learned").agg(
        F.sum(F.log((F.col("n") + UNSEEN) / UNSEEN)).alias("lift")
    )
    n_words = words.groupBy("stockcode").agg(F.count("*").alias("words"))
    scored = lifts.join(sizes, "learned").join(n_words, "stockcode").withColumn("products", others("products"))
    score = F.log("products") + F.col("lift") - F.col("words") * F.log(F.col("products") + 2 * UNSEEN)
    learned = scored.groupBy("stockcode").agg(F.min_by("learned", F.struct(-F.round(score, 9), "learned")).alias("learned"))

    # The most common category of the others is one of the two most common of all.
    common = sizes.orderBy(F.desc("products"), "learned").limit(2).collect()
    rest = F.lit(None).cast("string")
    if common:
        # A product of the most common category leaves one less there.
        left = [(1 - common[0].products, common[0].learned)] + [(-row.products, row.learned) for row in common[1:]]
        fewer, instead = min(left)
        rest = F.when(F.col("known") == common[0].learned, F.lit(instead if fewer else None)).otherwise(F.lit(common[0].learned))
    has_text = described.select("stockcode").distinct().withColumn("described", F.lit(True))
    return codes.join(learned, "stockcode", "left").join(has_text, "stockcode", "left").select(
        "stockcode", "known", F.when(F.col("described"), F.coalesce("learned", rest)).alias("learned"), "missing_sale"
    )
