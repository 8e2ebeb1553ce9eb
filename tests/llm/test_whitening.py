import random
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from meterwise.llm import whitening


def table(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, vector array<long>").repartition(3).withColumn("place", F.lit("clash"))


def plain(vectors):
    """Covariance from exact fractions, and each vector's squared distance from the mean times n squared."""
    n = len(vectors)
    means = [Fraction(sum(column), n) for column in zip(*vectors, strict=True)]
    centred = [[x - m for x, m in zip(v, means, strict=True)] for v in vectors]
    columns = list(zip(*centred, strict=True))
    covariance = [[float(sum(a * b for a, b in zip(one, other, strict=True)) / n) for other in columns] for one in columns]
    return np.array(covariance), np.array(centred, dtype=float), [int(sum(c * c for c in row) * n * n) for row in centred]


@pytest.mark.parametrize("scale", [1, 10**9, 10**17], ids=["small", "large", "beyond 64 bits when squared"])
def test_equals_exact_covariances(spark, scale):
    rng = random.Random(3)
    vectors = [[rng.randint(-9, 9) * scale + 7, rng.randint(-5, 5) * scale, rng.randint(-2, 2) * scale - 10**6] for _ in range(80)]
    vectors += [vectors[0]] * 40
    covariance, centred, deviations = plain(vectors)
    rows = [(i % 90, v) for i, v in enumerate(vectors)]
    odd = [(500, None), (501, []), (502, [1, None, 3]), (503, [1, 2])]
    found = whitening.whiten(table(spark, rows + odd), components=2).collect()
    assert len(found) == 2 * len(vectors)
    assert {r.n for r in found} == {len(vectors)}
    exact = [int(r.deviation) for r in found if r.component == 1 and r.deviation is not None]
    assert sorted(exact) == sorted(d for d in deviations if d < 10**38)
    variances, axes = np.linalg.eigh(covariance)
    for component, place in ((1, 2), (2, 1)):
        own = [r for r in found if r.component == component]
        expected = np.abs(centred @ axes[:, place] / np.sqrt(variances[place]))
        assert np.allclose(sorted(abs(r.whitened) for r in own), sorted(expected), atol=1e-6)
        assert own[0].explained == pytest.approx(variances[place] / np.trace(covariance))
        assert own[0].identity_error < 1e-9


def test_axes_without_variance_have_no_value(spark):
    rows = [(i, [i, 2 * i, 5]) for i in range(10)] + [(None, [3, 6, 5])]
    found = whitening.whiten(table(spark, rows)).collect()
    assert len(found) == 33
    assert all((r.whitened is None) == (r.component > 1) for r in found)
    assert found[0].identity_error < 1e-9


def test_equal_vectors_and_no_vectors(spark):
    found = whitening.whiten(table(spark, [(1, [4, 4]), (2, [4, 4])])).collect()
    assert len(found) == 4
    assert all(r.whitened is None and r.explained is None and r.deviation == 0 and r.identity_error is None for r in found)
    assert whitening.whiten(table(spark, [(1, None)])).collect() == []
    assert whitening.whiten(table(spark, [])).count() == 0
