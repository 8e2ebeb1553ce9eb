"""Exact top-k search by inner product over an impact-ordered index."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_FOUND = "query_id long, vec_id long, score long"
#: Values that share a posting segment: the index orders impacts this coarsely.
_STEP = 8
#: Queries that go through the index together, and how often they try to prove that they may stop.
_TOGETHER = 64
_TRIALS = 6


class ImpactIndex:
    """Posting segments of integer vectors: who has a value of about this size in this dimension."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        segments = []
        for d, column in enumerate(vectors.T):
            levels = column // _STEP
            order = np.argsort(levels, kind="stable")
            cuts = np.flatnonzero(np.diff(levels[order])) + 1
            own = [(int(np.abs(column[rows]).max()), rows, column[rows]) for rows in np.split(order, cuts)]
            own.sort(key=lambda s: -s[0])
            # With each segment goes the largest value left in the dimension once it is done.
            after = [s[0] for s in own[1:]] + [0]
            segments += [(d, largest, rest, rows, values) for (largest, rows, values), rest in zip(own, after, strict=True)]
        self.dimensions = np.array([s[0] for s in segments])
        self.largest = np.array([s[1] for s in segments])
        self.postings = [s[2:] for s in segments]

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each query its id, and the ids and exact scores of its ``k`` best vectors, ties to the smaller id.

        A vector with the query's own id is left out. Segments are added to the
        scores of all queries from the largest possible impact down, some at a
        time. ``left`` holds the largest values still to come, which bound what any
        score can gain. Once few vectors can still reach the k-th best exact score
        seen, only those are scored exactly; if that never happens, all segments
        are added.
        """
        order = np.argsort(-np.abs(queries).max(axis=0)[self.dimensions] * self.largest, kind="stable")
        left = np.abs(self.vectors).max(axis=0)
        scores = np.zeros((len(self.ids), len(queries)))
        others = self.ids[:, None] != query_ids
        few = max(4 * k, len(scores) // 16)
        for trial, segments in enumerate(np.array_split(order, _TRIALS), 1):
            values = np.zeros(self.vectors.shape)
            for segment in segments:
                d = self.dimensions[segment]
                left[d], rows, own = self.postings[segment]
                values[rows, d] = own
            scores += values @ queries.T.astype(float)
            if trial > _TRIALS // 2:
                possible = self._possible(scores, others, queries, np.abs(queries) @ left, k)
                if possible.sum(axis=0).max() <= few:
                    break
        for column, query_id in enumerate(query_ids.tolist()):
            rows = np.flatnonzero(possible[:, column])
            exact = self.vectors[rows] @ queries[column]
            best = np.lexsort((self.ids[rows], -exact))[:k]
            yield query_id, self.ids[rows][best], exact[best]

    def _possible(self, scores: np.ndarray, others: np.ndarray, queries: np.ndarray, gain: np.ndarray, k: int) -> np.ndarray:
        """Which vectors can still be among the ``k`` best of each query if scores gain or lose up to ``gain``."""
        if len(scores) <= k + 1:
            return others
        seen = np.where(others, scores, -np.inf)
        leaders = np.argpartition(seen, len(seen) - k, axis=0)[len(seen) - k :]
        exact = np.einsum("kqd,qd->kq", self.vectors[leaders], queries)
        # Another vector with the query's id is no result and proves nothing.
        reached = np.where(np.take_along_axis(others, leaders, 0), exact, -(1 << 62)).min(axis=0)
        return others & (scores + gain + 0.5 >= reached)


def _matrix(table: pa.Table) -> np.ndarray:
    column = table.column("vector").combine_chunks()
    return column.flatten().to_numpy().reshape(len(column), -1)


def top_k(vectors: DataFrame, is_query: Column, k: int = 20, block_rows: int = 16384, block_queries: int = 8192) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query, exactly.

    ``vectors`` has ``vec_id`` and ``vector`` (whole numbers). Rows for which
    ``is_query`` holds are searched for among all other rows. Returns
    ``query_id, rank`` (from 1)``, vec_id, score``, ties to the smaller
    ``vec_id``; fewer than ``k`` rows where there are fewer vectors. A row without
    id, with a null or empty vector or with a null component takes no part, and
    vectors of different lengths are not compared. Rows that share a ``vec_id``
    are never each other's results, and of query rows that share one only that with
    the shortest and then smallest vector asks.

    Vectors are dealt to blocks by a hash of their id, queries likewise, and each
    pair of blocks is searched by one task with an index of its own. Only the
    ``k`` best of each pair go on to be ranked.
    """
    whole = F.col("vec_id").isNotNull() & (F.size("vector") > 0) & ~F.exists("vector", lambda x: x.isNull())
    rows = vectors.where(whole).select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<bigint>"), F.size("vector").alias("length"), is_query.alias("asks")
    )
    counts = rows.agg(F.count("*").alias("n"), F.count_if("asks").alias("queries")).first()
    row_blocks, query_blocks = 1 + counts.n // block_rows, 1 + counts.queries // block_queries

    def dealt(own: str, own_blocks: int, other: str, other_blocks: int) -> list[Column]:
        every = F.explode(F.sequence(F.lit(0), F.lit(other_blocks - 1))).alias(other)
        return [F.pmod(F.xxhash64("vec_id"), F.lit(own_blocks)).cast("int").alias(own), every]

    indexed = rows.select("vec_id", "vector", "length", *dealt("rows_", row_blocks, "queries_", query_blocks))
    once = rows.where("asks").groupBy("vec_id").agg(F.min(F.struct("length", "vector")).alias("own")).select("vec_id", "own.*")
    asked = once.select("vec_id", "vector", "length", *dealt("queries_", query_blocks, "rows_", row_blocks))

    def search_block(block: pa.Table, queries: pa.Table) -> pa.Table:
        columns: list[list[np.ndarray]] = [[np.empty(0, np.int64)] for _ in range(3)]
        if len(block) and len(queries):
            index = ImpactIndex(block.column("vec_id").to_numpy(), _matrix(block))
            query_ids, asked = queries.column("vec_id").to_numpy(), _matrix(queries)
            for at in range(0, len(asked), _TOGETHER):
                for query_id, ids, scores in index.search(query_ids[at : at + _TOGETHER], asked[at : at + _TOGETHER], k):
                    for column, values in zip(columns, (np.full(len(ids), query_id), ids, scores), strict=True):
                        column.append(values)
        return pa.table([pa.array(np.concatenate(c)) for c in columns], ["query_id", "vec_id", "score"])

    keys = ["length", "rows_", "queries_"]
    found = indexed.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInArrow(search_block, _FOUND)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
