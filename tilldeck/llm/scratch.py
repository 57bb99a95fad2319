"""Intermediate tables in the cluster's shared checkpoint folder.

Writing a step's result and reading it back cuts its lineage: when an executor
is lost, later steps reread the table instead of redoing the work. A fresh
folder is taken for every table and nothing is ever deleted here.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tilldeck.session import scratch_dir


def new_folder(spark: SparkSession, purpose: str) -> str:
    """A new path below `spark.checkpoint.dir`; a single-process session without that setting gets a temporary one."""
    context = spark.sparkContext
    named = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not named and context.master.partition("[")[0] == "local":
        context.setCheckpointDir(tempfile.mkdtemp(prefix="tilldeck-"))
    return scratch_dir(spark, purpose)


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """Write `df` as a scratch table and return the table."""
    path = new_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def spare_name(df: DataFrame, wanted: str) -> str:
    """`wanted`, with underscores added until no column of `df` has that name."""
    taken = {name.lower() for name in df.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted


def join_few(large: DataFrame, few: DataFrame, on: str | list[str], how: str = "inner", limit: int = 500_000) -> DataFrame:
    """Join `large` with a saved table of narrow rows, without moving `large` if the table has at most `limit` rows.

    A longer table is joined by shuffling both sides.
    """
    return large.join(F.broadcast(few) if few.count() <= limit else few, on, how)
