"""Forecasts, suggested categories, the streamed ranking and the parts of core that a load reads."""

from __future__ import annotations

import math
import os
from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tilldeck.operators import dedup, products
from tilldeck.plans import dashboard
from tilldeck.plans.load import promote
from tilldeck.schema import CORE_COLUMNS, CORE_SCHEMA
from tilldeck.sources.tables import Warehouse
from tilldeck.streaming import metrics

END = datetime(2025, 6, 30, 12, tzinfo=timezone.utc)


def core_rows(spark, rows):
    """Core lines made up for the test; columns not named are NULL or zero."""
    blank = dict.fromkeys(CORE_COLUMNS) | {"quantity": 1, "price": Decimal(2), "margin": Decimal(0), "profit": Decimal(0)}
    filled = [blank | {"line_item_id": f"k{i}"} | row for i, row in enumerate(rows)]
    return spark.createDataFrame([tuple(row[c] for c in CORE_COLUMNS) for row in filled], CORE_SCHEMA)


def test_forecast_uses_only_earlier_sales(spark):
    def forecast(last_period):
        rows = [{"stockcode": code, "quantity": units, "invoicedate": END - timedelta(days=28 * period)}
                for period in range(1, 14) for code, units in (("A", 30), ("B", 10))]
        rows += [{"stockcode": code, "quantity": last_period, "invoicedate": END} for code in ("A", "new")]
        rows += [{"stockcode": "A", "quantity": -500, "invoicedate": END}, {"stockcode": "A", "quantity": 900}]
        rows += [{"stockcode": name, "quantity": 900, "invoicedate": END} for name in ("Unknown", "nan", None)]
        return {r.stockcode: r for r in products.demand_forecast(core_rows(spark, rows)).collect()}

    few, many = forecast(5), forecast(5000)
    assert {code: few[code].sold for code in few} == {"A": 5, "B": 0, "new": 5}
    assert math.isclose(few["A"].forecast, 30) and math.isclose(few["B"].forecast, 10) and few["new"].forecast == 0
    assert all(few[code].forecast == many[code].forecast for code in few)
    assert many["new"].coming > few["new"].coming > 0
    assert products.demand_forecast(core_rows(spark, [])).count() == 0


def test_forecast_beats_repeating_the_last_period(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    rows = dashboard.demand_forecast(spark, folder).collect()
    core = dashboard.core_scan(spark, folder).where("quantity > 0 and invoicedate is not null and stockcode not in ('Unknown', 'nan')")
    day = F.floor(F.unix_seconds("invoicedate") / 86_400)
    last = core.agg(F.max(day)).first()[0]
    before = core.where((day > last - 56) & (day <= last - 28)).groupBy("stockcode").agg(F.sum("quantity").alias("n"))
    before = {r.stockcode: r.n for r in before.collect()}
    assert sum(abs(r.forecast - r.sold) for r in rows) < sum(abs(before.get(r.stockcode, 0) - r.sold) for r in rows)
    assert 0.5 < sum(r.forecast for r in rows) / sum(r.sold for r in rows) < 2


def suggested(rows):
    """Plain version of the suggestions: {stockcode: (known, learned)}."""
    votes, words, described = defaultdict(Counter), defaultdict(set), set()
    for row in rows:
        code, category = row["stockcode"], (row.get("category") or "").strip(" ").lower()
        votes[code][None if category in ("", "unknown", "nan", "unclassified") else category] += 1
        if row.get("description") not in (None, "Unknown", "nan"):
            described.add(code)
            words[code] |= set("".join(c if c.isalnum() else " " for c in row["description"].lower()).split())
    known = {code: min(((-n, c) for c, n in own.items() if c), default=(0, None))[1] for code, own in votes.items()}
    result = {}
    for code in votes:
        others = {other: c for other, c in known.items() if c and other != code}
        sizes, scores = Counter(others.values()), {}
        for category, size in sizes.items():
            counts = [sum(word in words[other] for other, c in others.items() if c == category) for word in words[code]]
            if any(counts):
                scores[category] = math.log(size) + sum(math.log((n + products.UNSEEN) / products.UNSEEN / (size + 2 * products.UNSEEN)) for n in counts)
        ranked = {c: round(s, 9) for c, s in scores.items()} or sizes
        learned = min(ranked, key=lambda c: (-ranked[c], c)) if ranked and code in described else None
        result[code] = known[code], learned
    return result


CATALOGUE = [
    {"stockcode": "1", "description": "RED Tea Pot", "category": " Kitchen "},
    {"stockcode": "1", "description": "RED TEA POT", "category": "garden"},
    {"stockcode": "1", "description": "red tea pot", "category": "kitchen"},
    {"stockcode": "2", "description": "blue tea cup", "category": "kitchen"},
    {"stockcode": "3", "description": "garden rake", "category": "garden"},
    {"stockcode": "4", "description": "tea towel, red", "category": "Unclassified", "quantity": -3},
    {"stockcode": "5", "description": "rake", "category": None},
    {"stockcode": "6", "description": "Unknown", "category": "toys"},
    {"stockcode": "7", "description": "ÉTUI", "category": "nan"},
    {"stockcode": "8", "description": "", "category": "Unknown"},
    {"stockcode": None, "description": "tea", "category": "toys"},
]


@pytest.mark.parametrize("changed", [{}, {"3": "toys"}, {"1": "toys", "2": None}, dict.fromkeys("12", "") | {"6": None}, dict.fromkeys("1236")])
def test_categories_match_plain_version(spark, changed):
    rows = [row | ({"category": changed[row["stockcode"]]} if row["stockcode"] in changed else {}) for row in CATALOGUE]
    found = products.fill_categories(core_rows(spark, rows)).collect()
    assert {r.stockcode: (r.known, r.learned) for r in found} == suggested([row for row in rows if row["stockcode"]])
    assert {r.stockcode: r.missing_sale for r in found}["4"] == Decimal(-6)


def test_categories_of_held_out_products(spark, data_root):
    rows = [r for r in dashboard.fill_categories(spark, os.path.join(data_root, "sf0.01")).collect() if r.known]
    assert len(rows) >= 500 and sum(r.known == r.learned for r in rows) >= 0.85 * len(rows)


def test_streamed_ranking_survives_restart(spark, workdir):
    path = f"{workdir}/core"

    def run():
        metrics.start_top_products(spark, path, f"{workdir}/ranking", f"{workdir}/state", k=2, available_now=True).awaitTermination()
        return [tuple(r) for r in metrics.read_latest(spark, f"{workdir}/ranking").orderBy("rank").collect()]

    add = lambda *rows: core_rows(spark, [{"description": d, "quantity": n} for d, n in rows]).write.mode("append").parquet(path)
    add(("cup", 5), ("pot", 4), ("jar", 4), (None, 99))
    assert run() == [(1, "cup", 5), (2, "jar", 4)]
    add(("cup", -3), ("pot", 1))
    assert run() == [(1, "pot", 5), (2, "jar", 4)]
    os.makedirs(f"{workdir}/ranking/batch_id=99")  # a result still being written
    assert run() == [(1, "pot", 5), (2, "jar", 4)]


def rows_read(df):
    """Rows that the scan of a query without shuffles hands on."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().collectLeaves().head().metrics().apply("numOutputRows").value()


def test_small_batch_reads_few_keys_of_core(spark, workdir):
    wh = Warehouse(spark, workdir).create()
    ids = lambda low, high: spark.range(low, high).select(F.format_string("%07d", "id").alias("invoice"))
    line = lambda df: df.select("*", *[F.lit(None).cast(f.dataType).alias(f.name) for f in wh.staging().schema if f.name != "invoice"])
    staged = lambda low, high: line(ids(low, high)).withColumn("source_file", F.lit("a.csv")).withColumn("source_row", F.col("invoice").cast("long"))
    wh.append_staging(staged(0, 200_000))
    assert promote(spark, workdir).rows_inserted == 200_000
    batch = dedup.with_line_item_id(staged(150_000, 150_100).unionByName(staged(300_000, 300_050)))
    ranges = dedup.key_ranges(batch, most=8)
    assert len(ranges) <= 8 and all(any(low <= r.line_item_id <= high for low, high in ranges) for r in batch.collect())
    # The range across the gap between old and new keys reads up to core's end.
    assert rows_read(dedup.within_ranges(wh.core(), ranges).select("line_item_id")) < 100_000
    recent = dedup.key_ranges(batch.where("line_item_id < '03'"), most=8)
    assert 100 <= rows_read(dedup.within_ranges(wh.core(), recent).select("line_item_id")) <= 40_000
    wh.append_staging(batch)
    assert promote(spark, workdir).rows_inserted == 50
    assert wh.core().count() == wh.core().select("line_item_id").distinct().count() == 200_050
    assert promote(spark, workdir).rows_inserted == 0
