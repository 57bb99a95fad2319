"""Corpus reports over a folder of Parquet tables, one function of (spark, folder) each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tilldeck.llm import (
    decontaminate, language, licenses, metric_search, mixing, near_duplicates, quality, secret_scan, sharding, vector_codes, warc,
)
from tilldeck.llm.scratch import new_folder


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document lies in benchmark passages, and a digest of the items found.

    Documents without words have no hits. The digest covers the ids of the
    items, sorted as text and joined by commas; without items, the empty text.
    """
    found = decontaminate.with_hits(
        table(spark, folder, "documents").select("doc_id", "text"), table(spark, folder, "benchmark")
    )
    hits = F.col("hits")
    return found.select(
        "doc_id",
        hits["n_words"].alias("n_words"),
        hits["n_hit"].alias("n_hit"),
        F.size(hits["items"]).cast("bigint").alias("n_items"),
        F.sha2(F.array_join(hits["items"], ","), 256).alias("items_sha256"),
        decontaminate.is_contaminated(hits).alias("contaminated"),
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of the quality rules for every document."""
    return quality.quality_report(table(spark, folder, "documents"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group of near duplicates of every document, and the one that is kept."""
    return near_duplicates.near_duplicate_report(table(spark, folder, "documents"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document, for 24 shards of near-equal bytes.

    `grown_shard` is NULL: shards are cut anew when their number changes.
    """
    placed = sharding.assign_shards(table(spark, folder, "documents"), 24)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the training mix takes of every document."""
    return mixing.mix_report(table(spark, folder, "documents"))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document.

    Profiles are learnt from three quarters of the documents, chosen by the
    checksum of their ids; `held_out` marks the others.
    """
    docs = table(spark, folder, "documents").select("doc_id", "text", "lang")
    docs = docs.withColumn("held_out", F.crc32(F.col("doc_id").cast("string")) % 4 == 2)
    profiles = language.learn_profiles(docs.where("not held_out"))
    guessed = language.with_language(docs.drop("lang"), profiles)
    return guessed.select("doc_id", "held_out", F.col("guess.lang").alias("lang_pred"), F.col("guess.score").alias("score"))


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives in the scratch folder and report what is read back."""
    path = new_folder(spark, "archives")
    warc.write_archives(table(spark, folder, "pages"), path)
    return warc.page_records(warc.read_archives(spark, path))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Number, places and a digest of the secrets in every document."""
    found = secret_scan.with_secrets(table(spark, folder, "documents").select("doc_id", "text"))
    places = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("bigint")
    return found.select(
        "doc_id",
        count("assign").alias("n_assign"),
        count("access").alias("n_access"),
        count("hex").alias("n_hex"),
        F.sha2(places(F.filter("secrets", lambda s: s["kind"] != "novel")), 256).alias("base_sha256"),
        places(F.col("secrets")).alias("spans"),
    )


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licenses whose notices occur in each document."""
    found = licenses.with_licenses(table(spark, folder, "documents").select("doc_id", "text"))
    return found.select("doc_id", F.size("licenses").alias("n_licenses"), "licenses")


def compressed_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Code of every vector, its error, and the errors of its label."""
    return vector_codes.compress(table(spark, folder, "embeddings"))


def best_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    found = metric_search.top_matches(table(spark, folder, "embeddings"), lambda one: one % 50 == 0, 5, 256)
    return found.select("query_id", "rank", "vec_id", "score")
