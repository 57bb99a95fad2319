"""Cell-level cleaning rules on small made-up inputs, odd values included."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from pyspark.sql import functions as F
from pyspark.sql import types as T

from tilldeck.functions.cells import ISO_DATE, MONTH_FIRST_DATE, NUMBER, coerce_measure, coerce_quantity, fill_string, parse_invoice_date
from tilldeck.operators.validate import with_typed_cells
from tilldeck.schema import KNOWN_COLUMNS
from tilldeck.functions.keys import line_item_id
from tilldeck.operators import reports


def _one(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "c string")
    return [tuple(r) for r in df.select(*fn(F.col("c"))).collect()]


def test_quantity(spark):
    values = ["-3.9", "1e3", " 5 ", "1d", "1,200", "3000000000", "inf", "-Infinity", "0.", "NA", "", None, "2.99999999999999999999999"]
    got = _one(spark, values, coerce_quantity)
    assert got == [(-3, False), (1000, False), (5, False), (0, False), (0, False), (None, True), (None, True),
                   (None, True), (0, False), (0, False), (0, False), (None, None), (2, False)]


def test_measures(spark):
    values = ["2.675", "-0.005", "99999999.995", "inf", "oops", "£2.50", "1.2.3", "1.5e2", None, "NaN"]
    got = _one(spark, values, lambda c: coerce_measure(c, T.DecimalType(10, 2)))
    assert got == [(Decimal("2.68"), False), (Decimal("-0.01"), False), (None, True), (None, True),
                   (Decimal("0.00"), False), (Decimal("0.00"), False), (Decimal("0.00"), False),
                   (Decimal("150.00"), False), (Decimal("0.00"), False), (Decimal("0.00"), False)]
    margin = _one(spark, ["1234567.5", "999999.99994"], lambda c: coerce_measure(c, T.DecimalType(10, 4)))
    assert margin == [(None, True), (Decimal("999999.9999"), False)]


def test_dates(spark):
    values = ["2009-12-01T23:30:00-05:00", "13/1/2009 7:45", "2025-02-30", "3/1/2024 9:00", "2024-03-01 09:00",
              " 2024-03-01Z ", "NA", "", "31/31/2025", "2024-03-01 24:00", None]
    got = _one(spark, values, parse_invoice_date)
    assert got == [
        (datetime(2009, 12, 2, 4, 30), True),
        (None, False),
        (None, False),
        (datetime(2024, 3, 1, 9, 0), True),
        (datetime(2024, 3, 1, 9, 0), True),
        (datetime(2024, 3, 1, 0, 0), True),
        (None, True),
        (None, True),
        (None, False),
        (None, False),
        (None, None),
    ]


def test_dates_ignore_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        ts = _one(spark, ["2024-03-01 09:00"], lambda c: (F.unix_micros(parse_invoice_date(c)[0]),))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert ts == [(int(datetime(2024, 3, 1, 9, 0).replace(tzinfo=__import__("datetime").timezone.utc).timestamp() * 1e6),)]


def test_fill_strings(spark):
    df = spark.createDataFrame([("nan ",), ("NULL",), (None,), (" France",)], "c string")
    got = [r[0] for r in df.select(fill_string(F.col("c"), F.lit(True))).collect()]
    assert got == ["nan ", "Unknown", "Unknown", " France"]
    absent = [r[0] for r in df.select(fill_string(F.col("c"), F.lit(False))).collect()]
    assert absent == [None, None, None, None]
    nan_label = [r[0] for r in df.select(fill_string(F.col("c"), F.lit(True), "nan")).collect()]
    assert nan_label == ["nan ", "nan", "nan", " France"]


def test_keys_collide_by_design(spark):
    df = spark.createDataFrame([("A_1", "B"), ("A", "1_B"), (None, "B"), ("A", None)], "invoice string, stockcode string")
    assert [r[0] for r in df.select(line_item_id()).collect()] == ["A_1_B", "A_1_B", "_B", "A_"]


def test_top_k_ties_and_limit(spark):
    # Made-up products with equal quantities: the first ten by name are kept.
    rows = [(f"k{i}", f"P{i:02d}", 5) for i in range(12)]
    df = spark.createDataFrame(rows, "line_item_id string, description string, quantity int")
    got = [(r.rank, r.description) for r in reports.top_products(df).collect()]
    assert got == [(i + 1, f"P{i:02d}") for i in range(10)]
    assert reports.top_products(df, k=3).count() == 3


def _random_number_texts(n: int, seed: int = 7) -> list[str]:
    import random

    rnd = random.Random(seed)
    out = []
    for _ in range(n):
        sign = rnd.choice(["", "-", "+"])
        whole = str(rnd.randint(0, 10 ** rnd.randint(0, 12)))
        frac = rnd.choice(["", ".", "." + str(rnd.randint(0, 10 ** rnd.randint(1, 6))).zfill(rnd.randint(1, 6))])
        exp = rnd.choice(["", "", "", f"e{rnd.randint(-5, 12)}", f"E+{rnd.randint(0, 3)}"])
        pad = rnd.choice(["", " ", "  "])
        out.append(pad + sign + whole + frac + exp + pad)
    return out


def test_numbers_match_exact_decimal_rules(spark):
    """Quantities truncate and measures round half away from zero, exactly as decimal arithmetic says."""
    from decimal import ROUND_HALF_UP, Decimal as D

    texts = _random_number_texts(2000)
    df = spark.createDataFrame([(t,) for t in texts], "c string")
    q, q_over = coerce_quantity(F.col("c"))
    p, p_over = coerce_measure(F.col("c"), T.DecimalType(10, 2))
    m, m_over = coerce_measure(F.col("c"), T.DecimalType(10, 4))
    rows = df.select("c", q, q_over, p, p_over, m, m_over).collect()
    for text, qv, qo, pv, po, mv, mo in rows:
        exact = D(text.strip(" "))
        whole = int(exact)
        assert (qv, qo) == ((whole, False) if -2**31 <= whole < 2**31 else (None, True)), text
        for value, over, scale, digits in ((pv, po, 2, 8), (mv, mo, 4, 6)):
            rounded = exact.quantize(D(1).scaleb(-scale), rounding=ROUND_HALF_UP)
            if abs(rounded) >= D(10) ** digits:
                assert (value, over) == (None, True), text
            else:
                assert (value, over) == (rounded, False), text


def test_reports_ignore_partitioning(spark, data_root):
    import os

    from tilldeck.plans import dashboard

    folder = os.path.join(data_root, "sf0.01")
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    for parts in ("1", "7"):
        spark.conf.set("spark.sql.shuffle.partitions", parts)
        results.append(
            (
                dashboard.kpi_summary(spark, folder).collect(),
                dashboard.top_products(spark, folder).collect(),
                sorted(dashboard.daily_sales(spark, folder).collect()),
                [r.line_item_id for r in dashboard.sales_newest_first(spark, folder).orderBy("position").collect()],
            )
        )
    spark.conf.set("spark.sql.shuffle.partitions", previous)
    assert results[0] == results[1]


def test_cells_are_matched_once_per_record(spark):
    cell = {name: F.col("id").cast("string") for name in KNOWN_COLUMNS}
    cell["invoicedate"] = F.concat(F.lit("2/"), cell["invoicedate"], F.lit("/2024 4:05"))
    records = spark.range(3, 4).select(F.array(*map(F.lit, KNOWN_COLUMNS)).alias("columns"), *[text.alias(name) for name, text in cell.items()])
    typed = with_typed_cells(records).select("t_invoicedate", "date_valid", "t_price", "m_overflow")
    plan = typed._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count(MONTH_FIRST_DATE) == plan.count(ISO_DATE) == 1
    # Once for each of price, margin and profit.
    assert plan.count(NUMBER) == 3
    assert typed.select(F.unix_seconds("t_invoicedate"), "t_price", "m_overflow").first() == (1706933100, 3, False)
