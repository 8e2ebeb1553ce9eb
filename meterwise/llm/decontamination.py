"""Find benchmark passages in documents by a prefix-filtered join on rare shingles."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterwise.llm.text import plain_words, run_hashes, utf8, word_hashes
from meterwise.sources.scratch import Scratch

#: Words in a shingle, at most; a shorter window is a single shingle.
SHINGLE_WORDS = 5
#: Shingles are marked in a table of so many bits, at least and at most 16 MB, whatever the size of the benchmark.
_BITS = 1 << 22, 1 << 27
#: Documents that a task looks at together.
_TOGETHER = 512

_WINDOWS = "item_id string, window string, length int, shingles array<long>"
_PROPOSED = "doc_id long, text_key long, n_words long, proposed array<struct<prefix:long,start:int,window:string>>"


class Shape(NamedTuple):
    """Where a window's rarest shingle stands in it, and the window's length in words."""

    at: int
    length: int

    @property
    def shingle_words(self) -> int:
        return min(SHINGLE_WORDS, self.length)


def _shingles(hashes: np.ndarray, size: int) -> np.ndarray:
    # The seed keeps shingles of different sizes apart.
    return run_hashes(hashes, size, seed=20 + size)


def _window_batches(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """All runs of ``size`` words of each item; a shorter item with words is one window."""
    for batch in batches:
        for item_id, text in zip(batch.column(0).to_pylist(), utf8(batch.column(1)), strict=True):
            if words := plain_words(text):
                length = min(size, len(words))
                own = min(SHINGLE_WORDS, length)
                shingles = _shingles(word_hashes(words), own)
                windows = {b" ".join(words[s : s + length]): shingles[s : s + length - own + 1] for s in range(len(words) - length + 1)}
                columns = [[item_id] * len(windows), [w.decode("utf-8", "replace") for w in windows], [length] * len(windows), list(windows.values())]
                types = pa.string(), pa.string(), pa.int32(), pa.list_(pa.int64())
                arrays = [pa.array(c, t) for c, t in zip(columns, types, strict=True)]
                yield pa.RecordBatch.from_arrays(arrays, ["item_id", "window", "length", "shingles"])


def bit_table(keys: DataFrame) -> np.ndarray:
    """A Bloom filter of the only column of ``keys``, two bits for each, put together by Spark."""
    size = min(_BITS[1], max(_BITS[0], 1 << (64 * keys.count()).bit_length()))
    key = F.col(keys.columns[0])
    places = keys.select(F.explode(F.array(*(k.bitwiseAND(size - 1) + 1 for k in (key, F.shiftright(key, 32))))).alias("place"))
    parts = places.groupBy(F.bitmap_bucket_number("place").alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits"))
    table = np.zeros(size // 8, np.uint8)
    for row in parts.collect():
        first = (row.part - 1) * len(row.bits)
        table[first : first + len(row.bits)] = np.frombuffer(row.bits, np.uint8)
    return table


def _is_marked(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    last = 8 * len(table) - 1
    first, second = keys & last, (keys >> 32) & last
    return (table[first >> 3] >> (first & 7).astype(np.uint8) & table[second >> 3] >> (second & 7).astype(np.uint8) & 1).astype(bool)


def _joined(texts: list[list[bytes]]) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """All words in one list, how many each text has, and for each word where its text ends."""
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    return [word for words in texts for word in words], sizes, np.repeat(np.cumsum(sizes), sizes)


def _count_batches(batches: Iterator[pa.RecordBatch], table: np.ndarray, sizes: list[int]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for batch in (whole.slice(i, _TOGETHER) for i in range(0, whole.num_rows, _TOGETHER)):
            words, _, ends = _joined([plain_words(t) for t in utf8(batch.column(0))])
            hashes = word_hashes(words)
            for size in sizes:
                shingles = _shingles(hashes, size)
                inside = np.arange(len(shingles)) + size <= ends[: len(shingles)]
                found, counts = np.unique(shingles[inside & _is_marked(table, shingles)], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(counts, pa.int64())], ["shingle", "n"])


def _propose_batches(batches: Iterator[pa.RecordBatch], table: np.ndarray, shapes: list[Shape], codes: list[int]) -> Iterator[pa.RecordBatch]:
    kind = pa.struct([("prefix", pa.int64()), ("start", pa.int32()), ("window", pa.string())])
    for whole in batches:
        for batch in (whole.slice(i, _TOGETHER) for i in range(0, whole.num_rows, _TOGETHER)):
            words, sizes, ends = _joined([plain_words(t) for t in utf8(batch.column(2))])
            hashes = word_hashes(words)
            shingles = {size: _shingles(hashes, size) for size in {s.shingle_words for s in shapes}}
            starts, prefixes, lengths = [np.empty(0, np.int64)], [np.empty(0, np.int64)], [np.empty(0, np.int64)]
            for shape, code in zip(shapes, codes, strict=True):
                keys = shingles[shape.shingle_words][shape.at :] ^ code
                inside = np.arange(len(keys)) + shape.length <= ends[: len(keys)]
                found = np.flatnonzero(inside & _is_marked(table, keys))
                starts.append(found)
                prefixes.append(keys[found])
                lengths.append(np.full(len(found), shape.length))
            start, prefix, length = map(np.concatenate, (starts, prefixes, lengths))
            order = np.argsort(start, kind="stable")
            start, prefix, length = start[order], prefix[order], length[order]
            windows = [b" ".join(words[s : s + n]).decode("utf-8", "replace") for s, n in zip(start.tolist(), length.tolist(), strict=True)]
            first = np.append(0, np.cumsum(sizes))
            own = start - first[np.searchsorted(first, start, side="right") - 1]
            proposed = pa.StructArray.from_arrays([pa.array(prefix), pa.array(own, pa.int32()), pa.array(windows, pa.string())], fields=list(kind))
            lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(start, first), pa.int32()), proposed)
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(sizes), lists], ["doc_id", "text_key", "n_words", "proposed"])


def _code(at: Column | int, length: Column | int, window_words: int) -> Column | int:
    """A number for each shape, which makes the same shingle another prefix at another place."""
    return at * (window_words + 1) + length


def rarest_shingles(windows: DataFrame, docs: DataFrame, window_words: int) -> DataFrame:
    """``window, at, length, prefix`` for the windows whose shingles all occur in the documents, by their rarest one."""
    sizes = [r.size for r in windows.select(F.least("length", F.lit(SHINGLE_WORDS)).alias("size")).distinct().collect()]
    shingles = windows.select(F.explode("shingles").alias("shingle")).distinct()
    counted = docs.select("text").mapInArrow(partial(_count_batches, table=bit_table(shingles), sizes=sizes), "shingle long, n long")
    frequency = counted.groupBy("shingle").agg(F.sum("n").alias("n"))
    placed = windows.select("window", "length", F.posexplode("shingles").alias("at", "shingle")).join(frequency, "shingle")
    rarest = placed.groupBy("window", "length").agg(F.min(F.struct("n", "at", "shingle")).alias("rarest"), F.count("*").alias("known"))
    at = F.col("rarest.at")
    whole = rarest.where(F.col("known") == F.greatest(F.col("length") - SHINGLE_WORDS, F.lit(0)) + 1)
    return whole.select("window", at.alias("at"), "length", F.col("rarest.shingle").bitwiseXOR(_code(at, F.col("length"), window_words)).alias("prefix"))


def find_items(docs: DataFrame, items: DataFrame, window_words: int = 10) -> DataFrame:
    """Mark in every document the words that a benchmark item's windows cover.

    ``items`` has ``item_id, text``. Returns one row per row of ``docs``:
    ``doc_id``, ``n_words``, ``hits`` (positions of covered words, from 0) and
    ``items`` (the ids of items with a window in the document, as sorted text).
    Null and empty texts have no words. An item without words or id matches
    nothing; items with equal text are all reported.

    A document that contains a window contains each of its shingles, so the one
    that is rarest in all documents is the only prefix that the join needs. Its
    place in the window fixes where the window must start, and the window's
    length where it must end. What stands there is compared with the window
    word for word. Windows with a shingle that no document has are left out.

    Both tables may be of any size. Tasks learn the prefixes from a bit table of
    at most 16 MB; those it lets through by mistake find no partner in the join.
    """
    scratch = Scratch(docs.sparkSession, "benchmark-items")
    texts = items.where("item_id is not null and text is not null").select(F.col("item_id").cast("string"), "text")
    pairs = scratch.save(texts.mapInArrow(partial(_window_batches, size=window_words), _WINDOWS).distinct())
    # Windows of one passage mostly have the same items. Such sets are told apart by their sizes and two hashes.
    same = F.xxhash64(F.count("*"), F.bit_xor(F.xxhash64("item_id"))), F.bit_xor(F.xxhash64(F.lit("items"), F.col("item_id")))
    windows = scratch.save(pairs.groupBy("window", "length", "shingles").agg(F.struct(*(h.alias(n) for h, n in zip(same, "ab", strict=True))).alias("owners")))
    prefixes = scratch.save(rarest_shingles(windows, docs, window_words))
    shapes = sorted(Shape(r["at"], r["length"]) for r in prefixes.select("at", "length").distinct().collect())
    codes = [_code(*shape, window_words) for shape in shapes]

    rows = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), "text")
    propose = partial(_propose_batches, table=bit_table(prefixes.select("prefix")), shapes=shapes, codes=codes)
    looked_at = scratch.save(rows.mapInArrow(propose, _PROPOSED))
    proposed = looked_at.select("doc_id", "text_key", F.explode("proposed").alias("p")).select("doc_id", "text_key", "p.*")
    known = prefixes.join(windows.select("window", "length", "owners"), ["window", "length"])
    places = proposed.join(known, ["prefix", "window"])
    covered = F.sequence("start", F.col("start") + F.col("length") - 1)
    found = scratch.save(
        places.groupBy("doc_id", "text_key").agg(
            F.array_sort(F.array_distinct(F.flatten(F.collect_set(covered)))).alias("hits"), F.collect_set("owners").alias("owners")
        )
    )
    sets = windows.groupBy("owners").agg(F.min("window").alias("window"))
    members = sets.join(pairs.select("window", "item_id"), "window").select("owners", "item_id")
    named = found.select("doc_id", "text_key", F.explode("owners").alias("owners")).join(members, "owners")
    named = named.groupBy("doc_id", "text_key").agg(F.array_sort(F.collect_set("item_id")).alias("items"))

    none = F.array().cast("array<int>"), F.array().cast("array<string>")
    whole = _with_findings(_with_findings(looked_at.select("doc_id", "text_key", "n_words"), found, "hits"), named, "items")
    return whole.select("doc_id", "n_words", F.coalesce("hits", none[0]).alias("hits"), F.coalesce("items", none[1]).alias("items"))


def _with_findings(rows: DataFrame, found: DataFrame, column: str) -> DataFrame:
    other = found.select(F.col("doc_id").alias("other_id"), F.col("text_key").alias("other_key"), column)
    same = F.col("doc_id").eqNullSafe(F.col("other_id")) & (F.col("text_key") == F.col("other_key"))
    return rows.join(other, same, "left").drop("other_id", "other_key")
