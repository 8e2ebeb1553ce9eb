"""Passages repeated across documents, found by difference-cover anchors."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterwise.llm.text import run_hashes, spaced_words, utf8, word_hashes
from meterwise.sources.scratch import Scratch

#: Any two residues modulo the period are moved onto this cover by one common shift.
PERIOD = 7
COVER = (0, 1, 3)
#: Documents that a task compares with each other before it sends anything on.
_TOGETHER = 2048

_ANCHORS = "anchor long, id long, own long"
_WINDOWS = "high long, low int, own long, id long, text_key long, starts array<int>"


def anchor_positions(words: int, size: int) -> np.ndarray:
    """Where runs of ``size`` words start whose position lies on the cover."""
    starts = np.arange(max(0, words - size + 1))
    return starts[np.isin(starts % PERIOD, COVER)]


def _anchor_batches(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, _TOGETHER):
            part = batch.slice(at, _TOGETHER)
            ids = part.column(0).to_numpy()
            found = []
            for text in utf8(part.column(1)):
                hashes = run_hashes(word_hashes(spaced_words(text)), size, seed=1)
                found.append(np.unique(hashes[anchor_positions(len(hashes) + size - 1, size)]))
            anchors = np.concatenate(found)
            if not len(anchors):
                continue
            owners = np.repeat(ids, [len(f) for f in found])
            order = np.lexsort((owners, anchors))
            own, by = anchors[order], owners[order]
            starts = np.flatnonzero(np.append(True, own[1:] != own[:-1]))
            ends = np.append(starts[1:], len(own)) - 1
            first, shared = np.zeros(len(own), bool), np.zeros(len(own), bool)
            first[order[starts]] = True
            shared[order] = np.repeat(by[starts] != by[ends], np.diff(np.append(starts, len(own))))
            # One row for each anchor tells the other tasks about it. An anchor that several documents share here
            # is settled for each of them. Rows stay in document order, in which they compress best.
            yield _anchor_rows(anchors[first], owners[first], pa.nulls(len(starts), pa.int64()))
            yield _anchor_rows(anchors[shared], owners[shared], pa.array(owners[shared]))


def _anchor_rows(anchors: np.ndarray, owners: np.ndarray, own: pa.Array) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(anchors), pa.array(owners), own], ["anchor", "id", "own"])


def _window_batches(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    size = window - PERIOD + 1
    for batch in batches:
        for at in range(0, batch.num_rows, _TOGETHER):
            part = batch.slice(at, _TOGETHER)
            ids, keys = part.column(0).to_numpy(), part.column(1).to_numpy()
            found = []
            for row, (text, anchors) in enumerate(zip(utf8(part.column(2)), part.column(3), strict=True)):
                hashes = word_hashes(spaced_words(text))
                places = anchor_positions(len(hashes), size)
                places = places[np.isin(run_hashes(hashes, size, seed=1)[places], anchors.values.to_numpy())]
                starts = np.unique(places[:, None] - np.arange(PERIOD))
                starts = starts[(starts >= 0) & (starts <= len(hashes) - window)]
                both = [run_hashes(hashes, window, seed)[starts] for seed in (2, 3)] if len(starts) else [starts, starts]
                found.append(np.stack([*both, starts, np.full(len(starts), row)]))
            high, low, starts, rows = np.concatenate(found, axis=1)
            # Ninety-six bits tell windows apart; the rest of the second hash is not sent.
            low = low.astype(np.int32)
            order = np.lexsort((ids[rows], low, high))
            new = (high[order][1:] != high[order][:-1]) | (low[order][1:] != low[order][:-1])
            group = np.cumsum(np.append(True, new)[: len(order)]) - 1
            smallest = ids[rows[order]][np.append(True, new)[: len(order)]]
            known = np.zeros(len(order), bool)
            known[order] = smallest[group] < ids[rows[order]]
            yield from _window_rows(high, low, starts, rows, known, ids, keys)


def _window_rows(high, low, starts, rows, known, ids, keys) -> Iterator[pa.RecordBatch]:
    names = ["high", "low", "own", "id", "text_key", "starts"]
    open_rows = rows[~known]
    lists = pa.ListArray.from_arrays(pa.array(np.arange(len(open_rows) + 1), pa.int32()), pa.array(starts[~known], pa.int32()))
    ends = [pa.array(ids[open_rows]), pa.array(keys[open_rows]), lists]
    yield pa.RecordBatch.from_arrays([pa.array(high[~known]), pa.array(low[~known]), pa.nulls(len(open_rows), pa.int64()), *ends], names)
    # A smaller document is in this very batch: one row for all such windows of a document.
    owners, counts = np.unique(rows[known], return_counts=True)
    lists = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(counts)), pa.int32()), pa.array(starts[known], pa.int32()))
    none = [pa.nulls(len(owners), kind) for kind in (pa.int64(), pa.int32())]
    yield pa.RecordBatch.from_arrays([*none, pa.array(keys[owners]), pa.array(ids[owners]), pa.array(keys[owners]), lists], names)


def _trim_batches(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        total, removed, kept = [], [], []
        for text, starts in zip(utf8(batch.column(2)), batch.column(3), strict=True):
            words = spaced_words(text)
            gone = np.zeros(len(words) + 1, np.int64)
            starts = np.unique(starts.values.to_numpy())
            gone[starts] += 1
            gone[starts + window] -= 1
            keep = np.cumsum(gone[:-1]) == 0
            total.append(len(words))
            removed.append(int((~keep).sum()))
            kept.append(b" ".join(w for w, k in zip(words, keep, strict=True) if k))
        columns = [pa.array(total, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())]
        yield pa.RecordBatch.from_arrays([*batch.columns[:2], *columns], ["id", "text_key", "n_words", "n_removed", "text"])


def shared_anchors(texts: DataFrame, window_words: int) -> DataFrame:
    """``mark, anchors``: for each of the texts, given as ``mark, text``, the anchors that another one has too.

    Marks tell texts apart even where ids are missing or repeat, so that none
    gets the anchors of others.
    """
    rows = texts.select(F.col("mark").alias("id"), "text")
    anchors = rows.mapInArrow(partial(_anchor_batches, size=window_words - PERIOD + 1), _ANCHORS)
    same = Window.partitionBy("anchor", "own")
    shared = anchors.select("anchor", "id", "own", F.min("id").over(same).alias("low"), F.max("id").over(same).alias("high"))
    shared = shared.where("own is not null or low < high")
    return shared.groupBy(F.col("id").alias("mark")).agg(F.collect_set("anchor").alias("anchors"))


def trim_repeats(docs: DataFrame, window_words: int = 13) -> DataFrame:
    """Take out passages that a document with a smaller ``doc_id`` has too.

    A word goes if it lies in a run of ``window_words`` words that also stands in
    a smaller document; runs are judged on the texts as given. Returns only the
    documents that lose words: ``doc_id``, ``text_key`` (``xxhash64`` of the text
    as given), ``n_words``, ``n_removed`` and ``text``, the words kept, with one
    blank between them. Rows that share id and text are returned once.

    A null ``doc_id`` counts as larger than any id. Texts that are null or shorter
    than a window lose nothing, and rows with one id do not affect each other.

    Two equal passages of ``window_words`` words hold an equal shorter run, an
    anchor, at the same distance from their start, and at positions that both lie
    on a difference cover modulo seven. So three of seven positions are hashed,
    not all. Anchors that two documents share are then extended: every window
    around them is hashed and goes, unless its document is the smallest with it.
    Tasks first settle what their own documents share, so that a passage found
    in very many documents reaches the shuffle once for each batch.
    """
    if window_words < PERIOD:
        raise ValueError(f"window_words must be at least {PERIOD}")
    scratch = Scratch(docs.sparkSession, "repeats")
    none = F.lit((1 << 63) - 1)
    rows = docs.select(
        F.coalesce(F.col("doc_id").cast("long"), none).alias("id"),
        F.xxhash64("text").alias("text_key"),
        "text",
        F.xxhash64("doc_id", "text").alias("mark"),
    )

    marks = shared_anchors(rows.select("mark", "text"), window_words)
    marks_path = scratch.write(marks)
    touched = scratch.save(rows.join(scratch.read(marks_path, marks), "mark").select("id", "text_key", "text", "anchors"))
    scratch.remove(marks_path)

    windows = touched.mapInArrow(partial(_window_batches, window=window_words), _WINDOWS)
    same = Window.partitionBy("high", "low", "own")
    judged = windows.select("own", "id", "text_key", "starts", F.min("id").over(same).alias("smallest"))
    repeats = judged.where("own is not null or smallest < id").groupBy("id", "text_key").agg(
        F.flatten(F.collect_list("starts")).alias("starts")
    )
    texts = touched.select("id", "text_key", "text").join(scratch.save(repeats), ["id", "text_key"])
    trimmed = texts.dropDuplicates(["id", "text_key"]).select("id", "text_key", "text", "starts").mapInArrow(
        partial(_trim_batches, window=window_words), "id long, text_key long, n_words long, n_removed long, text string"
    )
    return trimmed.select(F.nullif("id", none).alias("doc_id"), "text_key", "n_words", "n_removed", "text")
