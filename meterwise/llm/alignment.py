"""Alignment of the tokens of two tokenizers over the same texts.

Tokens of both sides that overlap, directly or through others, form a group; its
ends are the places where tokens of both sides end. Groups are found by pointer
jumping: every token points to the overlapping token that reaches farthest right,
and following twice as many pointers in each step takes all tokens of a group to
its last one.

Both tokenizers start afresh at a space behind a word, so texts are cut there and
each distinct word is encoded once for many texts.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterwise.llm.text import WordResults
from meterwise.sources.scratch import Scratch

#: A space that does not stand alone before a word.
_SPACE_RUN = re.compile(r" (?:\s|\Z)")
_WORD_BREAK = re.compile(r"(?<=\S) (?= *[^ ])")
_TEXTS = 512
#: A pair of ids is one number, the second side's id in these lower bits.
_ID_BITS = 20
_ALIGNED = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, block long, pairs array<long>, times array<long>"


def group_ends(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number the groups of tokens that end at these places; both sides cover the same bytes."""
    count = len(ends_a)
    # The token of the other side that covers a token's last byte reaches farthest of those it overlaps.
    # Where both end together the second side's token is the last and points to itself.
    to_b = np.searchsorted(ends_b, ends_a)
    to_a = np.searchsorted(ends_a, ends_b)
    own = count + np.arange(len(ends_b))
    points = np.concatenate([count + to_b, np.where(ends_a[to_a] > ends_b, to_a, own)])
    while not np.array_equal(farther := points[points], points):
        points = farther
    number = np.cumsum(points[count:] == own) - 1
    groups = number[points - count]
    return groups[:count], groups[count:]


def linked_pairs(groups_a: np.ndarray, ids_a: np.ndarray, groups_b: np.ndarray, ids_b: np.ndarray) -> tuple[np.ndarray, ...]:
    """Groups, id pairs and numbers of links; ids that repeat within a group are paired once and counted."""
    (keys_a, times_a), (keys_b, times_b) = (
        np.unique(groups << _ID_BITS | ids, return_counts=True) for groups, ids in ((groups_a, ids_a), (groups_b, ids_b))
    )
    own_a, own_b = keys_a >> _ID_BITS, keys_b >> _ID_BITS
    first, last = np.searchsorted(own_b, own_a), np.searchsorted(own_b, own_a, side="right")
    partners = last - first
    left = np.repeat(np.arange(len(keys_a)), partners)
    right = np.arange(len(left)) - np.repeat(np.cumsum(partners) - partners, partners) + first[left]
    low = (1 << _ID_BITS) - 1
    return own_a[left], (keys_a[left] & low) << _ID_BITS | (keys_b[right] & low), times_a[left] * times_b[right]


def words_behind_spaces(text: str | None) -> list[str]:
    """Cut ``text`` where both tokenizers start afresh; each part follows a space, which it leaves out."""
    if not text:
        return []
    return _WORD_BREAK.split(text) if text[0].isspace() or _SPACE_RUN.search(text) else text.split(" ")


class Side(NamedTuple):
    """One tokenizer: finds the ids of words that stand behind a space; each id stands for some bytes."""

    encode: Callable[[list[str]], Iterable[list[int]]]
    pieces: list[bytes]

    def spelt(self, ids: list[int]) -> bytes:
        return b"".join([self.pieces[i] for i in ids])


def byte_level_side(vocabulary: str) -> Side:
    """A byte-level vocabulary of the tokenizers library; special tokens' names in a text are plain text."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(vocabulary)
    tokenizer.encode_special_tokens = True
    # Such vocabularies write printable bytes as themselves and the others as the next free characters.
    kept = [b for b in range(256) if chr(b).isprintable() and b not in (0x20, 0xA0)]
    others = [b for b in range(256) if b not in kept]
    byte_of = {chr(b): b for b in kept} | {chr(256 + i): b for i, b in enumerate(others)}
    tokens = [tokenizer.id_to_token(i) for i in range(tokenizer.get_vocab_size())]

    def encode(words: list[str]) -> Iterable[list[int]]:
        return (e.ids for e in tokenizer.encode_batch_fast([" " + w for w in words], add_special_tokens=False))

    return Side(encode, [bytes(byte_of[c] for c in t) for t in tokens])


def piece_side(model: bytes) -> Side:
    """A sentencepiece model, which puts the space before a text itself."""
    from sentencepiece import SentencePieceProcessor

    tokenizer = SentencePieceProcessor(model_proto=model)
    ids = range(tokenizer.get_piece_size())
    pieces = [tokenizer.id_to_piece(i) for i in ids]
    spelt = [bytes([int(p[3:-1], 16)]) if tokenizer.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(ids, pieces, strict=True)]
    return Side(lambda words: tokenizer.encode(words, num_threads=1), spelt)


class Aligner:
    """Aligns the tokens of texts, all those of a batch at once.

    Ids of the second side are numbered on after those of the first.
    """

    def __init__(self, a: Side, b: Side):
        self.a, self.b, self.first_b = a, b, len(a.pieces)
        self.words = WordResults(self._encode)
        self.sizes = np.array([len(p) for p in a.pieces + b.pieces])
        # Each id as text with what follows it: a comma, or the end of its side of the group.
        self.texts = np.array([f"{i}{end}" for side, last in ((a, "|"), (b, ";")) for i in range(len(side.pieces)) for end in (",", last)], dtype=object)

    def _encode(self, words: list[str]) -> Iterator[bytes]:
        """All ids of each word, or -1 if a tokenizer does not give it back as it was."""
        for word, a, b in zip(words, self.a.encode(words), self.b.encode(words), strict=True):
            same = self.a.spelt(a) == self.b.spelt(b) == b" " + word.encode("utf-8", "replace")
            yield array("i", [*a, *(self.first_b + i for i in b)] if same else [-1]).tobytes()

    def align(self, texts: list[str | None]) -> list[pa.Array]:
        """The columns of the aligned texts from ``n_a`` to ``groups``, then ``pairs`` and ``times``."""
        words, count = [words_behind_spaces(t) for t in texts], len(texts)
        known = self.words.of(words)
        rows = [np.frombuffer(b"".join(map(known.__getitem__, own)), np.int32) for own in words]
        rows = [row[:0] if -1 in row else row for row in rows]
        sizes = np.array([len(row) for row in rows])
        ids, text_of = np.concatenate(rows).astype(np.int64), np.repeat(np.arange(count), sizes)
        is_b = ids >= self.first_b
        a, b = ids[~is_b], ids[is_b]
        # The texts follow each other as one: each ends in a place where tokens of both sides end.
        groups_a, groups_b = group_ends(np.cumsum(self.sizes[a]), np.cumsum(self.sizes[b]))
        text_of_group = np.zeros(groups_b[-1] + 1 if len(b) else 0, np.int64)
        text_of_group[groups_a] = text_of[~is_b]
        groups, pairs, times = linked_pairs(groups_a, a, groups_b, b - self.first_b)
        links = np.bincount(text_of_group[groups], times, count)
        keys, places = np.unique(text_of_group[groups] << 2 * _ID_BITS | pairs, return_inverse=True)
        offsets = pa.array(np.searchsorted(keys >> 2 * _ID_BITS, np.arange(count + 1)), pa.int32())
        lists = [keys & ((1 << 2 * _ID_BITS) - 1), np.bincount(places, times, len(keys)).astype(np.int64)]
        written, stops = self._written(groups_a, a, groups_b, b), np.cumsum(sizes).tolist()
        counts = [np.bincount(owner, minlength=count) for owner in (text_of[~is_b], text_of[is_b], text_of_group)]
        return [
            *(pa.array(column.astype(np.int64)) for column in (*counts, links)),
            pa.array(["".join(written[stop - size : stop])[:-1] for size, stop in zip(sizes.tolist(), stops, strict=True)], pa.string()),
            *(pa.ListArray.from_arrays(offsets, pa.array(values)) for values in lists),
        ]

    def _written(self, groups_a: np.ndarray, a: np.ndarray, groups_b: np.ndarray, b: np.ndarray) -> list[str]:
        """The ids as text, group by group, each group's A side first."""
        texts = np.empty(len(a) + len(b), dtype=object)
        places_a = np.arange(len(a)) + np.searchsorted(groups_b, groups_a)
        places_b = np.arange(len(b)) + np.searchsorted(groups_a, groups_b, side="right")
        for places, groups, ids in ((places_a, groups_a, a), (places_b, groups_b, b)):
            texts[places] = self.texts[2 * ids + (np.diff(groups, append=-1) != 0)]
        return texts.tolist()


@lru_cache(maxsize=1)
def _aligner(vocabulary: str, pieces: bytes) -> Aligner:
    """Kept by a Python worker for its later tasks, with the words that it knows."""
    # Spark runs one task for each core already.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Aligner(byte_level_side(vocabulary), piece_side(pieces))


def align_tokens(docs: DataFrame, vocabulary_file: str, piece_file: str) -> DataFrame:
    """Align the tokens of every text of ``docs`` under two vocabularies.

    Side A is a byte-level vocabulary of the tokenizers library, side B a
    sentencepiece model of pieces; both see the text behind a space. Returns for
    each row ``doc_id``, the numbers of tokens ``n_a`` and ``n_b``, of groups and
    of links (pairs of an A and a B token in one group), and ``groups``, such as
    ``a1,a2|b1;a3|b2,b3``. A text that is null or empty, or that a tokenizer does
    not give back byte by byte, has no tokens. ``pairs`` and ``times`` are its
    distinct linked id pairs and how often each occurs; ``block`` numbers texts
    that were aligned together (see ``score_links``).
    """
    with open(vocabulary_file, encoding="utf-8") as text, open(piece_file, "rb") as model:
        vocabulary, pieces = text.read(), model.read()

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(vocabulary, pieces)
        block = TaskContext.get().partitionId() << 32
        for whole in batches:
            for batch in (whole.slice(at, _TEXTS) for at in range(0, whole.num_rows, _TEXTS)):
                *counts, pairs, times = aligner.align(batch.column(1).to_pylist())
                columns = [batch.column(0), *counts, pa.array([block] * len(batch), pa.int64()), pairs, times]
                yield pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in _ALIGNED.split(", ")])
                block += 1

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(align, _ALIGNED)


def score_links(aligned: DataFrame) -> DataFrame:
    """Rate the links of aligned texts by how common their id pairs are in all of them.

    ``aligned`` is what ``align_tokens`` returns, perhaps with columns added or
    dropped. A pair's count is the number of rows that have it linked. Adds
    ``n_best``, the links whose pair has the highest count of all pairs of its A
    id, ties included, and ``count_sum``, the counts of all links together; drops
    ``block, pairs`` and ``times``.

    The counts go to the texts by block: each block asks once for each of its
    pairs, so a pair that all texts share is sent some hundred times less often
    than it occurs.
    """
    scratch = Scratch(aligned.sparkSession, "token-links")
    texts = scratch.save(aligned)
    first = F.shiftright("pair", _ID_BITS)
    counts = texts.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("count"))
    best = F.col("count") == F.max("count").over(Window.partitionBy(first))
    counts = scratch.save(counts.select("pair", "count", best.alias("best")))
    answers = texts.select(F.col("block").alias("asking"), F.explode("pairs").alias("pair")).distinct().join(counts, "pair")
    kept = [f for f in texts.schema if f.name not in ("block", "pairs", "times")]

    def score(rows: pa.Table, asked: pa.Table) -> pa.Table:
        lists = rows.column("pairs").combine_chunks()
        times, sizes = rows.column("times").combine_chunks().flatten().to_numpy(), lists.value_lengths().to_numpy()
        asked = asked.sort_by("pair")
        places = np.searchsorted(asked.column("pair").to_numpy(), lists.flatten().to_numpy())
        owner = np.repeat(np.arange(len(rows)), sizes)
        found = rows.select([f.name for f in kept])
        for name, column in (("n_best", "best"), ("count_sum", "count")):
            values = asked.column(column).to_numpy().astype(np.int64)[places] * times
            totals = np.zeros(len(rows), np.int64)
            np.add.at(totals, owner, values)
            found = found.append_column(name, pa.array(totals))
        return found

    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept), "n_best long", "count_sum long"])
    return texts.groupBy("block").cogroup(answers.groupBy("asking")).applyInArrow(score, schema)
