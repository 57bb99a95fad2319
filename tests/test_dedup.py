"""Key rules on small made-up staging and core rows."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from tilldeck.operators import dedup
from tilldeck.schema import CORE_SCHEMA, STAGING_SCHEMA


def _staged(spark, rows):
    full = [
        (inv, stock, "D", qty, datetime(2024, 1, 1), Decimal("1.00"), "c", "X", "d", "k", Decimal("0.1000"),
         Decimal("0.10"), src, row)
        for inv, stock, qty, src, row in rows
    ]
    return spark.createDataFrame(full, STAGING_SCHEMA)


def _core(spark, rows):
    full = [
        (key, inv, stock, "D", qty, datetime(2024, 1, 1), Decimal("1.00"), "c", "X", "d", "k", Decimal("0.1000"),
         Decimal("0.10"))
        for key, inv, stock, qty in rows
    ]
    return spark.createDataFrame(full, CORE_SCHEMA)


def test_first_row_wins_and_repeats_are_dropped(spark):
    staged = _staged(spark, [("1", "A", 5, "b.csv", 1), ("1", "A", 7, "a.csv", 9), ("1", "A", 7, "a.csv", 9),
                             ("2", None, 1, "a.csv", 1)])
    first = {r.line_item_id: r.quantity for r in dedup.dedup_first_wins(staged).collect()}
    assert first == {"1_A": 7, "2_": 1}


def test_insert_if_absent_never_touches_core(spark):
    staged = _staged(spark, [("1", "A", 5, "a.csv", 1), ("2", "B", 3, "a.csv", 2)])
    core = _core(spark, [("1_A", "1", "A", 99)])
    added = dedup.insert_if_absent(dedup.dedup_first_wins(staged), core, 10).collect()
    assert [(r.line_item_id, r.quantity) for r in added] == [("2_B", 3)]


def test_collisions_count_null_and_empty_apart(spark):
    staged = _staged(spark, [(None, "B", 1, "a.csv", 1), ("", "B", 1, "a.csv", 2), ("A_1", "B", 1, "a.csv", 3)])
    core = _core(spark, [("A_1_B", "A", "1_B", 1)])
    got = {r.line_item_id: r.pairs for r in dedup.key_collisions(staged, core).collect()}
    assert got == {"_B": 2, "A_1_B": 2}


def test_skipped_conflicts_reasons(spark):
    staged = _staged(spark, [("1", "A", 5, "a.csv", 1), ("1", "A", 6, "a.csv", 2), ("1", "A", 6, "a.csv", 2),
                             ("2", "B", 3, "a.csv", 3)])
    core = _core(spark, [("2_B", "2", "B", 3)])
    got = sorted((r.source_row, r.reason, r.differs) for r in dedup.skipped_conflicts(staged, core).collect())
    assert got == [(2, "later_in_batch", True), (2, "later_in_batch", True), (3, "in_core", False)]


def test_duplicate_keys_found(spark):
    core = _core(spark, [("1_A", "1", "A", 1), ("1_A", "1", "A", 2), ("2_B", "2", "B", 1)])
    assert [(r.line_item_id, r.copies) for r in dedup.duplicate_keys(core).collect()] == [("1_A", 2)]


def test_large_batches_are_read_once(spark, workdir):
    """A batch too large to broadcast is scanned once, and its first rows are found without a sort-based aggregation."""
    _staged(spark, [("1", "A", 5, "a.csv", 2), ("1", "A", 7, "a.csv", 1)]).write.parquet(f"{workdir}/staged")
    _core(spark, [("2_B", "2", "B", 9)]).write.parquet(f"{workdir}/core")
    staged, core = spark.read.parquet(f"{workdir}/staged"), spark.read.parquet(f"{workdir}/core")
    added = dedup.insert_if_absent(dedup.dedup_first_wins(staged), core)
    plan = added._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("FileScan") == 2 and "SortAggregate" not in plan
    assert [r.quantity for r in added.collect()] == [7]


def test_known_keys_spare_a_second_deduplication(spark):
    staged = _staged(spark, [("1", "A", 5, "a.csv", 1), ("2", "B", 3, "a.csv", 2), ("2", "B", 4, "a.csv", 3)])
    core = _core(spark, [("1_A", "1", "A", 99)])
    added = dedup.insert_if_absent(dedup.dedup_first_wins(staged), core, 3, dedup.with_line_item_id(staged))
    assert [(r.line_item_id, r.quantity) for r in added.collect()] == [("2_B", 3)]
    assert added._jdf.queryExecution().optimizedPlan().toString().count("Window [") == 1
