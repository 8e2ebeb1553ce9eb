"""Prepare the documents table for training, in five stages.

Documents in no known language go, one of each group of near-duplicates stays,
documents with benchmark passages go, personal data is masked, and the sources
are mixed to their target shares. Each stage reads all that the one before
kept, and its result is written before the next one starts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwise.llm import decontamination, language, mixing, personal_data, simhash
from meterwise.llm.columns import unused_name
from meterwise.sources.scratch import Scratch

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without a letter or a language: null, empty and symbol-only texts."""
    profiles = language.learn_profiles(docs)
    return docs.where(language.language_of(F.col("text"), profiles).lang != language.UNKNOWN)


def _row_key(docs: DataFrame) -> Column:
    """Tells rows apart also where ids are missing or repeat."""
    return F.xxhash64(docs.doc_id, docs.text)


def _keyed(docs: DataFrame) -> DataFrame:
    return docs.select(_row_key(docs).alias("doc_id"), "text")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one row of each group of near-duplicates, that with the smallest id.

    Rows without id come after all others. Rows that share an id are judged by
    their texts like any others.
    """
    scratch = Scratch(spark, "groups")
    groups = simhash.near_duplicates(_keyed(docs), shingle_words=3, max_bits=3)
    groups = groups.groupBy(F.col("doc_id").alias("key"), F.col("component_id").alias("group")).agg(F.count("*").alias("copies"))
    ids = docs.select("doc_id", _row_key(docs).alias("key")).distinct()
    members = scratch.save(ids.join(groups, "key"))
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "key")
    first = members.groupBy("group").agg(F.min(order).alias("first"), F.count("*").alias("size")).where("size > 1")
    # Most documents stay, so the table is joined with the few that go.
    gone = scratch.save(members.join(first, "group").where("key != first.key").select(F.col("key").alias("other_key")))
    kept = docs.join(gone, _row_key(docs) == gone.other_key, "left_anti")
    repeated = members.where("copies > 1").select(F.col("key").alias("other_key")).distinct()
    if repeated.isEmpty():
        return kept
    once = kept.join(repeated, _row_key(kept) == repeated.other_key, "left_semi").dropDuplicates(["doc_id", "text"])
    return kept.join(repeated, _row_key(kept) == repeated.other_key, "left_anti").unionByName(once)


def drop_benchmark_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that contain a passage of the benchmark."""
    items = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    found = decontamination.find_items(_keyed(docs), items, window_words=10).where(F.size("hits") > 0)
    found = Scratch(spark, "benchmark").save(found.select(F.col("doc_id").alias("found_key")).distinct())
    return docs.join(found, _row_key(docs) == found.found_key, "left_anti")


def mask_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data by its kind, such as ``<email>``."""
    spans = personal_data.personal_spans(F.col("text"), personal_data.learn_finder(docs))
    found = unused_name("spans", docs)
    masked = docs.withColumn(found, spans).withColumn("text", personal_data.without_spans(F.col("text"), F.col(found)))
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def mix_to_shares(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents until the sources have their shares, in random order."""
    return mixing.mix_sources(docs, *mixing.damped_weights(docs))


STAGES: list[tuple[str, Stage]] = [
    ("language identification", keep_known_languages),
    ("near-duplicate removal", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_documents),
    ("personal data masking", mask_personal_data),
    ("source mixing", mix_to_shares),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    scratch = Scratch(spark, "pipeline")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = scratch.save(stage(spark, docs, tables_dir))
    return docs
