"""The corpus operators applied to whole tables, with production settings.

Every job takes the session and the folder that holds the tables.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwise.llm import (
    alignment,
    decontamination,
    language,
    licenses,
    mixing,
    personal_data,
    simhash,
    substring_dedup,
    token_counting,
    token_files,
    topk_search,
    url_filter,
    whitening,
)
from meterwise.session import scratch_dir

#: Blocked top-level domain and section, with the sections of them that stay allowed.
URL_RULES = [
    url_filter.Rule("net", "/", False),
    url_filter.Rule("example.net", "/en/", True),
    url_filter.Rule("example.com", "/de/", False),
    url_filter.Rule("org", "/fr/", True),
]

def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents repeated or left out until sources have their target shares, in random order."""
    docs = _table(spark, tables_dir, "documents")
    return mixing.mix_sources(docs, *mixing.damped_weights(docs))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from four fifths of them; the rest is held out to measure accuracy."""
    docs = _table(spark, tables_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    profiles = language.learn_profiles(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language.language_of(F.col("text"), profiles).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate group of every document, from fingerprints at most three bits apart."""
    return simhash.near_duplicates(_table(spark, tables_dir, "documents"), shingle_words=3, max_bits=3)


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every crawled page by rules for its address and its aliases."""
    return url_filter.judge_pages(_table(spark, tables_dir, "pages"), URL_RULES)


def kept_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document, how many repeat a smaller document's passages, and a digest of the others."""
    docs = _table(spark, tables_dir, "documents")
    trimmed = substring_dedup.trim_repeats(docs, window_words=13).select(
        "doc_id", "text_key", F.col("n_removed").alias("removed"), F.sha2("text", 256).alias("digest")
    )
    spaced = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    whole = docs.select(F.col("doc_id").alias("doc"), F.xxhash64("text").alias("text_key"), spaced.alias("spaced")).select(
        "doc", "text_key", F.sha2("spaced", 256).alias("whole_digest"), _spaced_count(F.col("spaced")).alias("n_words")
    )
    same = F.col("doc").eqNullSafe(F.col("doc_id")) & (whole.text_key == trimmed.text_key)
    return whole.join(trimmed, same, "left").select(
        F.col("doc").alias("doc_id"),
        "n_words",
        F.coalesce("removed", F.lit(0)).cast("long").alias("n_removed"),
        F.coalesce("digest", "whole_digest").alias("kept_sha256"),
    )


def _spaced_count(spaced: Column) -> Column:
    blanks = F.length(spaced) - F.length(F.replace(spaced, F.lit(" "), F.lit("")))
    return F.when(spaced == "", 0).otherwise(blanks + 1).cast("long")


def benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document that stand in a passage of the benchmark, and the items concerned."""
    found = decontamination.find_items(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"), window_words=10)
    return found.select(
        "doc_id",
        "n_words",
        F.size("hits").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"),
    )


#: Phrases that mark a license by themselves.
LICENSE_PHRASES = [
    licenses.Template("cc-by", "cc by", exact=True),
    licenses.Template("gpl", "general public license", exact=True),
    licenses.Template("reserved", "all rights reserved", exact=True),
]


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License phrases and notices in every document."""
    found = licenses.find_licenses(_table(spark, tables_dir, "documents"), [*LICENSE_PHRASES, *licenses.NOTICES])
    labels = F.array(*(F.lit(t.label) for t in [*LICENSE_PHRASES, *licenses.NOTICES]))
    phrases = F.filter("places", lambda p: p.template < len(LICENSE_PHRASES))

    def labels_of(places: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda p: labels[p.template]))), ",")

    starts = F.transform(phrases, lambda p: p.start.cast("long"))
    return found.select(
        "doc_id",
        "n_words",
        F.size(phrases).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        labels_of(phrases).alias("base_labels"),
        labels_of(F.col("places")).alias("labels"),
        F.coalesce(F.array_max(F.transform("places", lambda p: p.share)), F.lit(0.0)).alias("score"),
    )


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty best matches of every twentieth vector among all others, by inner product in steps of 1/64."""
    vectors = _table(spark, tables_dir, "embeddings")
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * 64))
    return topk_search.top_k(vectors.where(finite).select("vec_id", scaled.alias("vector")), F.col("vec_id") % 20 == 0, k=20)


def token_counts(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Words and tokens of every document; the vocabulary is read from ``tokenizer_dir`` or TOKENIZER_DIR."""
    model_file = _tokenizer_file(tokenizer_dir, "piece_bpe_32k.model")
    return token_counting.count_tokens(_table(spark, tables_dir, "documents"), token_counting.ranked_pieces(model_file))


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts and places of what the patterns find, and all places."""
    docs = _table(spark, tables_dir, "documents")
    finder = personal_data.learn_finder(docs)
    found = docs.select("doc_id", personal_data.personal_spans(F.col("text"), finder).alias("all"))
    found = found.withColumn("fixed", F.filter("all", lambda s: s.fixed))

    def listed(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start.cast("string"), s.end.cast("string"))), ",")

    def counted(kind: str) -> Column:
        return F.size(F.filter("fixed", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    counts = [counted(kind) for kind in personal_data.KINDS]
    return found.select("doc_id", *counts, F.sha2(listed("fixed"), 256).alias("base_sha256"), listed("all").alias("spans"))


#: Steps in which components of vectors are counted before whitening, and what keeps the counts positive.
VECTOR_STEP, VECTOR_OFFSET = 1 / 1024, 100_000
#: Larger counts stand at this limit, which leaves room for the offset in a long.
_LARGEST_COUNT = 1 << 61


def whitened_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vector on the first eight principal axes of all vectors, scaled to variance one."""
    vectors = _table(spark, tables_dir, "embeddings")
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))

    def counted(x: Column) -> Column:
        steps = F.floor(x.cast("double") / VECTOR_STEP)
        return F.greatest(F.least(steps, F.lit(_LARGEST_COUNT)), F.lit(-_LARGEST_COUNT)) + VECTOR_OFFSET

    whitened = whitening.whiten(vectors.where(finite).select("vec_id", F.transform("embedding", counted).alias("vector")), components=8)
    return whitened.withColumn("deviation", F.expr("try_cast(deviation as bigint)"))


def _tokenizer_file(tokenizer_dir: str | None, name: str) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


#: Stands after each document in token files.
END_ID = 1


def token_index(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents to token files and list from them where each document starts, its length and a checksum."""
    path = scratch_dir(spark, "token-files")
    token_files.write_tokens(_table(spark, tables_dir, "documents"), _tokenizer_file(tokenizer_dir, "word_bpe_49k.json"), path, END_ID)
    n_tokens = F.size("ids").cast("long").alias("n_tokens")
    return token_files.read_tokens(spark, path).select("doc_id", "start", n_tokens, token_files.ids_crc32("ids").alias("ids_crc32"))


def token_alignment(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of two vocabularies correspond in every document, and how common the links are in all of them."""
    files = [_tokenizer_file(tokenizer_dir, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    aligned = alignment.align_tokens(_table(spark, tables_dir, "documents"), *files)
    return alignment.score_links(aligned.withColumn("groups_sha256", digest).drop("groups"))
