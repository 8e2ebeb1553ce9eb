import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from meterwise.llm import mixing

SCHEMA = "doc_id long, text string, source string, place int, copy string"


def test_sources_reach_their_shares(spark):
    rows = [(i, "x" * 10, "big" if i % 3 else ("small" if i % 2 else None), 1, "c") for i in range(30_000)]
    docs = spark.createDataFrame(rows, SCHEMA)
    mixed = mixing.mix_sources(docs, {"big": 0.2, "small": 0.5, "absent": 3.0}, other=0.3)
    assert mixed.columns == docs.columns
    counts = Counter(r.source for r in mixed.collect())
    assert {k: pytest.approx(v / 30_000, abs=0.02) for k, v in counts.items()} == {"big": 0.2, "small": 0.5, None: 0.3}
    again = mixing.mix_sources(docs.repartition(7), {"big": 0.2, "small": 0.5}, other=0.3)
    assert Counter(map(tuple, again.collect())) == Counter(map(tuple, mixed.collect()))


@pytest.mark.parametrize("mean", [0.3, 2.0, 40.0])
def test_draws_follow_the_poisson_distribution(spark, mean):
    n = 20_000
    drawn = [r[0] for r in spark.range(n).select(mixing._draws([7.0, mean], F.lit(1), F.xxhash64("id"))).collect()]
    assert sum(drawn) / n == pytest.approx(mean, abs=5 * math.sqrt(mean / n))
    spread = sum((d - mean) ** 2 for d in drawn) / n
    assert spread == pytest.approx(mean, rel=0.08)


def test_rows_are_shuffled(spark):
    docs = spark.createDataFrame([(i, "text", "s", 0, "") for i in range(2000)], SCHEMA)
    order = [r.doc_id for r in mixing.mix_sources(docs, {}, other=1.0).collect()]
    rising = sum(a < b for a, b in zip(order, order[1:], strict=False)) / len(order)
    assert 0.4 < rising < 0.6


def test_odd_tables(spark):
    docs = spark.createDataFrame([(None, None, None, None, None), (1, "", "a", 0, ""), (1, "b" * 90_000, "a", 0, "")], SCHEMA)
    assert mixing.mix_sources(docs, {"a": 0.0}).count() == 0
    assert mixing.mix_sources(docs.limit(0), {"a": 1.0}).count() == 0
    with pytest.raises(ValueError):
        mixing.mix_sources(docs, {"a": -1.0})


def test_every_source_gets_a_damped_target(spark):
    sizes = {"a": 9000, "b": 900, "c": 90, None: 10}
    docs = spark.createDataFrame([(i, "x" * 10, source, 0, "") for source, n in sizes.items() for i in range(n)], SCHEMA)
    weights, other = mixing.damped_weights(docs, most_sources=2)
    assert weights == {"a": pytest.approx(300), "b": pytest.approx(math.sqrt(9000))}
    assert other == pytest.approx(30 + 10)
    counts = Counter(r.source for r in mixing.mix_sources(docs, *mixing.damped_weights(docs)).collect())
    assert counts["a"] / counts["b"] == pytest.approx(math.sqrt(10), rel=0.1)
    assert mixing.damped_weights(docs.limit(0)) == ({}, 0.0)
