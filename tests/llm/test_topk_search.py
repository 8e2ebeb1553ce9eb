import random

import pytest
from pyspark.sql import functions as F

from meterwise.llm import topk_search


def plain_top(rows, k):
    usable = [(i, v) for i, v in rows if i is not None and v and None not in v]
    for query, own in usable:
        if query % 5 == 0:
            others = [(-sum(a * b for a, b in zip(own, v, strict=True)), i) for i, v in usable if i != query and len(v) == len(own)]
            for rank, (score, i) in enumerate(sorted(others)[:k], 1):
                yield query, rank, i, -score


@pytest.mark.parametrize("block", [(16384, 512), (40, 7)], ids=["one block", "many blocks"])
def test_results_equal_a_full_comparison(spark, block):
    rng = random.Random(6)
    rows = [(i, [rng.randint(-30, 30) for _ in range(8)]) for i in range(200)]
    rows += [(i, rows[0][1]) for i in range(200, 240)] + [(240 + i, [0] * 8) for i in range(30)]
    rows += [(300, None), (305, []), (310, [1, None] * 4), (None, [5] * 8), (315, [1, 2]), (320, [3, 4]), (325, [7])]
    table = spark.createDataFrame(rows, "vec_id long, vector array<long>").withColumn("length", F.lit("clash"))
    found = topk_search.top_k(table, F.col("vec_id") % 5 == 0, 6, *block).collect()
    assert sorted(map(tuple, found)) == sorted(plain_top(rows, 6))


def test_no_vectors(spark):
    none = spark.createDataFrame([], "vec_id long, vector array<long>")
    assert topk_search.top_k(none, F.col("vec_id") % 5 == 0).count() == 0


def test_a_repeated_query_row_asks_once(spark):
    rows = [(5, [1, 2]), (5, [1, 2]), (6, [3, 1]), (7, [1, 1])]
    found = topk_search.top_k(spark.createDataFrame(rows, "vec_id long, vector array<long>"), F.col("vec_id") == 5, 2).collect()
    assert sorted(map(tuple, found)) == [(5, 1, 6, 5), (5, 2, 7, 3)]
