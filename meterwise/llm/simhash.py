"""Near-duplicate documents by SimHash fingerprints and pigeonhole blocks."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterwise.llm.text import spaced_words, utf8
from meterwise.operators.components import connected_components
from meterwise.sources.scratch import Scratch

_BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8)) & 1
_BYTE_OFFSETS = np.arange(8) * 256


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """The 64-bit SimHash of a text's word shingles, as a signed integer.

    A bit is set if it is set in more than half of the shingles' hashes. A text
    shorter than a shingle counts as one; a text without words has fingerprint 0.
    """
    words = spaced_words(text.lower()) if text else []
    if not words:
        return 0
    starts = max(1, len(words) - shingle_words + 1)
    columns = [words[i : i + starts] for i in range(min(shingle_words, len(words)))]
    hashed = xxhash.xxh64_intdigest
    hashes = np.array([hashed(b" ".join(s), 42) for s in zip(*columns, strict=True)], dtype="<u8")
    # Count how often each value of each of the eight bytes occurs, then the bits in those values.
    values = np.bincount((hashes.view(np.uint8).reshape(-1, 8) + _BYTE_OFFSETS).ravel(), minlength=2048)
    ones = (values.reshape(8, 256) @ _BITS_OF_BYTE).ravel()
    return int(np.packbits(2 * ones > starts, bitorder="little").view("<i8")[0])


def _print_batches(batches: Iterator[pa.RecordBatch], shingle_words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = [fingerprint(t, shingle_words) for t in utf8(batch.column(1))]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints, pa.int64())], ["doc_id", "bits"])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id, bits`` for every document."""
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        partial(_print_batches, shingle_words=shingle_words), "doc_id long, bits long"
    )


def block_masks(blocks: int, max_bits: int) -> list[int]:
    """Masks that leave out ``max_bits`` of ``blocks`` equal parts of 64 bits, in every way.

    Fingerprints that differ in at most ``max_bits`` bits agree under at least
    one mask, as the differing bits lie in at most that many parts.
    """
    cuts = [64 * i // blocks for i in range(blocks + 1)]
    parts = [(1 << high) - (1 << low) for low, high in zip(cuts, cuts[1:], strict=False)]
    masks = [(1 << 64) - 1 - sum(left_out) for left_out in combinations(parts, max_bits)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def _keyed(prints: DataFrame, masks: list[int]) -> DataFrame:
    keys = F.transform(F.lit(masks).cast("array<bigint>"), lambda m: F.col("bits").bitwiseAND(m))
    return prints.select("bits", F.posexplode(keys).alias("mask", "key"))


def _close_pairs(keyed: DataFrame, max_bits: int) -> DataFrame:
    other = keyed.withColumnRenamed("bits", "other")
    near = F.bit_count(F.col("bits").bitwiseXOR(F.col("other"))) <= max_bits
    return keyed.join(other, ["mask", "key"]).where((F.col("bits") < F.col("other")) & near).select("bits", "other")


def close_fingerprints(prints: DataFrame, max_bits: int = 3, crowded: int = 512) -> DataFrame:
    """All pairs ``bits, other`` of distinct fingerprints at most ``max_bits`` apart.

    ``prints`` has distinct ``bits``. Sixty-four bits are cut into
    ``max_bits + 3`` blocks, so candidates agree in three blocks, about 32 bits.
    Where more than ``crowded`` fingerprints agree in such blocks, all of them
    are compared again under finer blocks of four bits, which at most
    ``16 ** max_bits`` fingerprints can share. No pair is lost, and the work for
    a fingerprint stays bounded however many others resemble it.
    """
    scratch = Scratch(prints.sparkSession, "blocks")
    keyed = _keyed(prints, block_masks(max_bits + 3, max_bits))
    full = scratch.save(keyed.groupBy("mask", "key").agg(F.count("*").alias("n")).where(F.col("n") > crowded).drop("n"))
    if full.isEmpty():
        return _close_pairs(keyed, max_bits)
    members = scratch.save(keyed.join(full, ["mask", "key"], "left_semi").select("bits").distinct())
    fine = _close_pairs(_keyed(members, block_masks(16, max_bits)), max_bits)
    return _close_pairs(keyed.join(full, ["mask", "key"], "left_anti"), max_bits).unionByName(fine)


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """Group documents whose fingerprints differ in at most ``max_bits`` bits, transitively.

    Returns one row per row of ``docs``: ``doc_id``, ``fingerprint`` (16 hex
    digits) and ``component_id``, the smallest ``doc_id`` of the group. Texts
    that are null or hold no words have fingerprint zero and are linked like any
    other. A row without ``doc_id`` links others but is never the smallest; a
    group of such rows alone has no ``component_id``. Other columns are ignored.

    Copies and equal fingerprints fold into one row before any comparison, so
    their number does not matter.
    """
    scratch = Scratch(docs.sparkSession, "near-duplicates")
    prints = scratch.save(fingerprints(docs, shingle_words))
    classes = scratch.save(prints.groupBy("bits").agg(F.min("doc_id").alias("first_id")))
    groups = connected_components(close_fingerprints(classes.select("bits"), max_bits))
    labelled = classes.join(groups.withColumnRenamed("node", "bits"), "bits", "left").withColumn(
        "component", F.coalesce("component", "bits")
    )
    labelled = scratch.save(labelled)
    first = labelled.groupBy("component").agg(F.min("first_id").alias("component_id"))
    members = scratch.save(labelled.join(first, "component").select("bits", "component_id"))
    return prints.join(members, "bits").select(
        "doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id"
    )
