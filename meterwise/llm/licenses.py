"""License notices in documents, proposed by votes on diagonals and verified word by word."""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterwise.llm.text import plain_words, run_hashes, utf8, word_hashes


class Template(NamedTuple):
    """A known text, its label, whether only all of its words in a row count, and a word that no change may touch."""

    label: str
    text: str
    exact: bool = False
    name: str = ""


#: Opening and core sentences of common public licenses, as their texts have them.
NOTICES = [
    Template("mit", "Released under the MIT License", name="mit"),
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction",
    ),
    Template("apache-2.0", "Licensed under the Apache License, Version 2.0", name="apache"),
    Template(
        "apache-2.0",
        "you may not use this file except in compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0",
    ),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met",
    ),
    Template(
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation",
    ),
    Template("mpl-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0", name="mozilla"),
]

#: Consecutive words that one vote stands for, at most.
GRAM_WORDS = 3
#: Template runs up to this number, some 100 MB, are sent to every executor; more are joined by shuffling.
_BROADCAST_RUNS = 2_000_000
#: Hashes of template runs are marked in a table of so many bits, at least and at most, which tells other runs apart.
_BITS = 1 << 22, 1 << 27
_GRAMS = "doc_id long, text_key long, n_words long, near struct<at:array<int>,word:array<long>>, at int, gram long"


def _least_equal(length: int, share: float) -> int:
    return math.ceil(length * share - 1e-9)


def _gram_size(template: Template, length: int, share: float) -> int:
    """A run this long stays whole however the allowed number of changed words is spread."""
    equal = length if template.exact else _least_equal(length, share)
    return min(GRAM_WORDS, -(-equal // (length - equal + 1)))


def _votes(template: Template, share: float) -> list[tuple[int, int]]:
    """``(hash, place)`` of the runs that propose a template; short runs only where they hold its name."""
    words = plain_words(template.text.encode())
    if not words:
        return []
    size, name = _gram_size(template, len(words), share), template.name.encode()
    grams = enumerate(_grams(words, size))
    return [(int(g), at) for at, g in grams if size == GRAM_WORDS or template.exact or not name or name in words[at : at + size]]


def _marked_bits(grams: list[int]) -> np.ndarray:
    size = min(_BITS[1], max(_BITS[0], 1 << (64 * len(grams)).bit_length()))
    marked = np.zeros(size, bool)
    marked[np.array(grams, np.int64) & (size - 1)] = True
    return np.packbits(marked, bitorder="little")


def _is_marked(bits: np.ndarray, grams: np.ndarray) -> np.ndarray:
    place = grams & (8 * len(bits) - 1)
    return (bits[place >> 3] >> (place & 7).astype(np.uint8) & 1).astype(bool)


def _grams(words: list[bytes], size: int) -> np.ndarray:
    # The seed keeps runs of different sizes apart.
    return run_hashes(word_hashes(words), size, seed=10 + size)


def find_licenses(docs: DataFrame, templates: list[Template], share: float = 0.8) -> DataFrame:
    """Find the templates in every document, word for word or with small changes.

    Short runs of words of a document are joined with those of the templates by
    hash. A match votes for the diagonal on which document and template line up,
    and any vote proposes a place there. The words around it are then compared
    with the template in order: the place counts if ``share`` of the template's
    words are in it, its name among them, and it is at most as much longer. Of
    places that overlap, the one with most equal words stays. An ``exact``
    template needs all of its words in a row.

    Returns one row per row of ``docs``: ``doc_id``, ``n_words`` and ``places``, an
    array of ``template`` (its index), ``start``, ``end`` (words from 0, end
    exclusive) and ``share``, sorted by template and start. Null or empty texts
    have no words and no places. Rows that share id and text get equal results.

    Votes are counted per document and diagonal, so a document is the largest
    group. Of its words, only the hashes of those near a match are sent, and
    documents without any matching run send a single row.
    """
    known = [(gram, number, at) for number, template in enumerate(templates) for gram, at in _votes(template, share)]
    words = [word_hashes(plain_words(t.text.encode())).view(np.int64).tolist() for t in templates]
    sizes = sorted({_gram_size(t, len(w), share) for t, w in zip(templates, words, strict=True) if w})
    bits = _marked_bits([gram for gram, _, _ in known])
    changeable = _marked_bits([gram for gram, number, _ in known if not templates[number].exact])
    reach = max((int(len(w) / share) + 1 for w, t in zip(words, templates, strict=True) if not t.exact), default=0)

    def gram_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "text_key", "n_words", "near", "at", "gram"]
        for whole in batches:
            for part in (whole.slice(i, 512) for i in range(0, whole.num_rows, 512)):
                counts, near, rows, places, grams = [], [], [], [], []
                for row, text in enumerate(utf8(part.column(2))):
                    hashes = word_hashes(plain_words(text))
                    close = np.zeros(len(hashes) + 1, np.int64)
                    for size in sizes:
                        runs = run_hashes(hashes, size, seed=10 + size)
                        at = np.flatnonzero(_is_marked(bits, runs))
                        centres = at[_is_marked(changeable, runs[at])]
                        np.add.at(close, np.maximum(centres - reach, 0), 1)
                        np.add.at(close, np.minimum(centres + reach, len(hashes)), -1)
                        rows.append(np.full(len(at), row))
                        places.append(at)
                        grams.append(runs[at])
                    at = np.flatnonzero(np.cumsum(close[:-1]) > 0) if reach else []
                    counts.append(len(hashes))
                    near.append({"at": at, "word": hashes[at].view(np.int64)} if len(at) else None)
                none = part.num_rows
                near = pa.array(near, pa.struct([("at", pa.list_(pa.int32())), ("word", pa.list_(pa.int64()))]))
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:2], pa.array(counts, pa.int64()), near, pa.nulls(none, pa.int32()), pa.nulls(none, pa.int64())], names
                )
                if rows and (found := pa.array(np.concatenate(rows))):
                    ids = [c.take(found) for c in part.columns[:2]]
                    empty = [pa.nulls(len(found), pa.int64()), pa.nulls(len(found), near.type)]
                    at = pa.array(np.concatenate(places), pa.int32())
                    yield pa.RecordBatch.from_arrays([*ids, *empty, at, pa.array(np.concatenate(grams))], names)

    @F.arrow_udf("array<struct<template:int,start:int,end:int,share:double>>")
    def verified(diagonals: pa.Array, near: pa.Array) -> pa.Array:
        pairs = zip(diagonals, near, strict=True)
        return pa.array([_places(d.as_py() or [], n.as_py(), words, templates, share) for d, n in pairs], _PLACES)

    rows = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), "text")
    votes = docs.sparkSession.createDataFrame(known, "gram long, template int, template_at int")
    votes = F.broadcast(votes) if len(known) <= _BROADCAST_RUNS else votes
    matches = rows.mapInArrow(gram_batches, _GRAMS).join(votes, "gram", "left").where("template is not null or n_words is not null")
    diagonals = matches.groupBy("doc_id", "text_key", "template", (F.col("at") - F.col("template_at")).alias("diagonal")).agg(
        F.countDistinct("template_at").alias("votes"),
        F.max("n_words").alias("n_words"),
        F.count("n_words").alias("rows"),
        F.max("near").alias("near"),
    )
    # The row that carries a document's word count has no template and adds a null here, which the list leaves out.
    found = F.when(F.col("template").isNotNull(), F.struct("template", "diagonal", "votes"))
    whole = diagonals.groupBy("doc_id", "text_key").agg(
        F.max("n_words").alias("n_words"),
        F.max("rows").cast("int").alias("rows"),
        F.max("near").alias("near"),
        F.collect_list(found).alias("diagonals"),
    )
    judged = whole.select("doc_id", "n_words", verified("diagonals", "near").alias("places"), "rows")
    return judged.withColumn("rows", F.explode(F.array_repeat(F.lit(0), F.col("rows")))).drop("rows")


_PLACES = pa.list_(pa.struct([("template", pa.int32()), ("start", pa.int32()), ("end", pa.int32()), ("share", pa.float64())]))


def _most_equal(words: list[int | None], template: list[int]) -> tuple[int, int]:
    """How many of the template's words stand in ``words`` in order, and how many words it takes to reach that."""
    masks: dict[int, int] = {}
    for i, word in enumerate(template):
        masks[word] = masks.get(word, 0) | 1 << i
    # Each zero bit stands for one more equal word; a whole row of the comparison is one addition.
    full = row = (1 << len(template)) - 1
    best = end = 0
    for i, word in enumerate(words):
        if both := row & masks.get(word, 0):
            row = (row + both | row - both) & full
            equal = len(template) - row.bit_count()
            if equal > best:
                best, end = equal, i + 1
    return best, end


def _best_stretch(words: list[int | None], template: list[int], longest: int) -> tuple[int, int, int]:
    """Most equal words in any stretch of at most ``longest`` words, and the shortest such stretch's start and end."""
    equal, end = _most_equal(words, template)
    start = end - _most_equal(words[:end][::-1], template[::-1])[1]
    if end - start <= longest:
        return equal, start, end
    stretches = ((*_most_equal(words[s : s + longest], template), s) for s in range(len(words)) if words[s] in template)
    equal, size, start = max(stretches, key=lambda x: (x[0], -x[1], -x[2]))
    return equal, start, start + size


def _places(diagonals: list[dict], near: dict | None, words: list[list[int]], templates: list[Template], share: float) -> list[dict]:
    """The places of a document that the diagonals propose and its words confirm."""
    own = dict(zip(near["at"], near["word"], strict=True)) if near else {}
    names = [int(word_hashes([t.name.encode()]).view(np.int64)[0]) if t.name else None for t in templates] if own else []
    found = []
    for d in diagonals:
        number, first = d["template"], d["diagonal"]
        length = len(words[number])
        if templates[number].exact:
            if d["votes"] == length - min(GRAM_WORDS, length) + 1:
                found.append((number, length, first, first + length))
            continue
        longest = int(length / share)
        low = max(0, first - (longest - length))
        around = [own.get(i) for i in range(low, first + longest)]
        equal, start, end = _best_stretch(around, words[number], longest)
        if equal >= _least_equal(length, share) and (names[number] is None or names[number] in around[start:end]):
            found.append((number, equal, low + start, low + end))
    kept: list[tuple[int, int, int, int]] = []
    last: dict[int, list[tuple[int, int]]] = {}
    for number, equal, start, end in sorted(set(found), key=lambda p: (p[0], -p[1], p[3] - p[2], p[2])):
        taken = last.setdefault(number, [])
        if templates[number].exact or all(end <= s or start >= e for s, e in taken):
            taken.append((start, end))
            kept.append((number, equal, start, end))
    return [
        {"template": number, "start": start, "end": end, "share": equal / len(words[number])}
        for number, equal, start, end in sorted(kept, key=lambda p: (p[0], p[2]))
    ]
