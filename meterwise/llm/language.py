"""Language identification by rank-order n-gram profiles."""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: What texts without any letter are called.
UNKNOWN = "und"
_SPACE = 32
_CODE_BITS = 21


@cache
def _letters() -> np.ndarray:
    """For every code point, itself if it is a letter, else a blank."""
    return np.array([c if chr(c).isalpha() else _SPACE for c in range(sys.maxunicode + 1)], dtype=np.int64)


def ngram_counts(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct runs of one to three letters in a text, as sorted numbers, with their counts.

    Letters are lower-cased. Whatever stands between words counts as one blank,
    which may begin or end a run but not stand inside or alone.
    """
    codes = _letters()[np.frombuffer(f" {(text or '').lower()} ".encode("utf-32-le", "replace"), dtype="<u4")]
    blank = codes == _SPACE
    codes = codes[~(blank & np.append(False, blank[:-1]))]
    inside = codes != _SPACE
    if not inside.any():
        return np.empty(0, np.int64), np.empty(0, np.int64)
    twos = (codes[:-1] << _CODE_BITS) | codes[1:]
    threes = (twos[:-1] << _CODE_BITS) | codes[2:]
    return np.unique(np.concatenate([codes[inside], twos, threes[inside[1:-1]]]), return_counts=True)


def most_frequent(grams: np.ndarray, counts: np.ndarray, size: int) -> np.ndarray:
    """The ``size`` most frequent n-grams, most frequent first, ties to the smaller number."""
    return grams[np.argsort(-counts, kind="stable")[:size]]


class Profiles:
    """The most frequent n-grams of each language, and the distance of a text to them."""

    def __init__(self, ranked: dict[str, list[int]], size: int):
        self.languages = sorted(ranked)
        self.size = size
        self.grams = np.unique(np.array([g for one in ranked.values() for g in one], dtype=np.int64))
        # An n-gram that a language's profile lacks is out of place by the profile's size.
        self.ranks = np.full((len(self.grams), len(ranked)), size, dtype=np.int32)
        for column, language in enumerate(self.languages):
            at = np.searchsorted(self.grams, np.array(ranked[language], dtype=np.int64))
            self.ranks[at, column] = np.arange(len(at))

    def closest(self, text: str | None) -> tuple[str, float]:
        """The language with the least out-of-place distance, and one minus its share of the largest distance."""
        top = most_frequent(*ngram_counts(text), self.size)
        if not len(top) or not self.languages:
            return UNKNOWN, 0.0
        at = np.minimum(np.searchsorted(self.grams, top), len(self.grams) - 1)
        ranks = np.where((self.grams[at] == top)[:, None], self.ranks[at], self.size)
        apart = np.where(ranks == self.size, self.size, np.abs(ranks - np.arange(len(top))[:, None])).sum(axis=0)
        best = int(apart.argmin())
        return self.languages[best], float(1 - apart[best] / (self.size * len(top)))


def learn_profiles(labelled: DataFrame, size: int = 400, sample_docs: int = 2000) -> Profiles:
    """Profiles from ``doc_id, text, lang``; rows without text or language teach nothing.

    The fit reads about ``sample_docs`` documents of each language, chosen by a
    hash of id and text; that bounds the driver's and the tasks' work. N-grams are
    counted by Spark, and only the profiles come to the driver.
    """
    labelled = labelled.where("lang is not null and text is not null").select("doc_id", "text", "lang")
    present = {r.lang: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not present:
        return Profiles({}, size)
    chances = F.create_map(*(F.lit(x) for lang, n in present.items() for x in (lang, sample_docs / n)))
    drawn = F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 11) * F.lit(2.0**-53) < F.element_at(chances, F.col("lang"))
    counts = labelled.where(drawn).mapInArrow(_count_batches, "lang string, gram long, n long")
    totals = counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    best = totals.withColumn("place", place).where(F.col("place") <= size).collect()
    ranked: dict[str, list[int]] = {lang: [] for lang in present}
    for row in sorted(best, key=lambda r: r.place):
        ranked[row.lang].append(row.gram)
    return Profiles(ranked, size)


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts: dict[str, list[str]] = {}
        for text, lang in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True):
            texts.setdefault(lang, []).append(text)
        for lang, own in texts.items():
            grams, n = ngram_counts(" ".join(own))
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(grams)), pa.array(grams), pa.array(n)], ["lang", "gram", "n"])


def language_of(text: Column, profiles: Profiles) -> Column:
    """``struct<lang, score>`` of whole texts; the score lies between 0 and 1.

    A text without letters, empty or null, is ``und`` with score 0, as is every
    text if there are no profiles. A tie goes to the alphabetically first language.
    """

    @F.arrow_udf("lang string, score double")
    def closest(texts: pa.Array) -> pa.Array:
        found = [profiles.closest(t.as_py()) for t in texts]
        return pa.StructArray.from_arrays(
            [pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())], ["lang", "score"]
        )

    return closest(text)
