"""Mix document sources to target weights by Poisson replication."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterwise.llm.columns import unused_name

#: Larger mean rates are drawn as a sum of draws with a mean of at most this.
_LARGEST_MEAN = 16.0


def _steps(mean: float) -> list[float]:
    """P(X <= k) for k = 0, 1, ... of a Poisson variable, up to where doubles reach one."""
    term, total, steps, k = math.exp(-mean), 0.0, [], 0
    while total + term > total or k < mean:
        total += term
        steps.append(min(total, 1.0))
        k += 1
        term *= mean / k
    return steps


def _draws(means: list[float], group: Column, key: Column) -> Column:
    """A Poisson number with the mean of its group that depends only on ``key``."""
    parts = [math.ceil(mean / _LARGEST_MEAN) for mean in means]
    steps = [_steps(mean / n) if n else [] for mean, n in zip(means, parts, strict=True)]
    own_steps = F.array(*(F.lit(s).cast("array<double>") for s in steps))[group]

    def inverted(part: Column) -> Column:
        unit = F.shiftrightunsigned(F.xxhash64(key, part), 11) * F.lit(2.0**-53)
        return F.size(F.filter(own_steps, lambda p: p <= unit))

    own_parts = F.lit(parts).cast("array<int>")[group]
    drawn = F.aggregate(F.sequence(F.lit(1), own_parts), F.lit(0), lambda total, part: total + inverted(part))
    return F.when(own_parts == 0, 0).otherwise(drawn)


def damped_weights(docs: DataFrame, power: float = 0.5, most_sources: int = 256) -> tuple[dict[str, float], float]:
    """A target for every source: its number of characters to a power below one, so that large sources shrink.

    Returns the weights of the ``most_sources`` largest sources, which bounds what
    reaches the driver, and the joint weight of all others and of rows without source.
    """
    sizes = docs.groupBy("source").agg(F.coalesce(F.sum(F.length("text")), F.lit(0)).alias("size"))
    sizes = sizes.select("source", F.pow("size", F.lit(power)).alias("weight"))
    weights = dict(sizes.where("source is not null").orderBy(F.desc("weight"), "source").limit(most_sources).collect())
    other = sizes.where(F.col("source").isNull() | ~F.col("source").isin(list(weights))).agg(F.sum("weight")).first()[0]
    return weights, other or 0.0


def mix_sources(
    docs: DataFrame,
    weights: dict[str, float],
    other: float = 0.0,
    total_chars: int | None = None,
    seed: int = 0,
) -> DataFrame:
    """Repeat or leave out documents so that sources reach their target shares, in random order.

    ``weights`` names sources and their shares of the characters in the result;
    ``other`` is the joint share of all sources it does not name, those without a
    name included. Shares are scaled to sum to one over the groups that have
    text. The result has about ``total_chars`` characters, or as many as ``docs``.

    A source's mean rate is its target over its present size. Each document is
    repeated as often as a Poisson draw with that mean says; the draw depends on
    the seed and the row's ``doc_id`` and ``text`` alone, so a repeated task
    makes the same choice. Equal rows draw alike. Rows with null or empty text
    follow their source's rate. Returns the columns of ``docs``, all rows dealt
    to partitions and ordered inside them by a hash, which is a global shuffle.

    Sizes are summed per named source, so what reaches the driver is bounded by
    ``weights``, and no source is ever gathered in one place.
    """
    if min([*weights.values(), other]) < 0:
        raise ValueError("weights must not be negative")
    names = sorted(weights)
    group = F.coalesce(F.array_position(F.lit(names).cast("array<string>"), F.col("source")), F.lit(0)).cast("int")
    sizes = {r[0]: r[1] or 0 for r in docs.groupBy(group.alias("g")).agg(F.sum(F.length("text"))).collect()}
    targets = {g: w for g, w in enumerate([other, *(weights[n] for n in names)]) if sizes.get(g)}
    share = sum(targets.values())
    wanted = sum(sizes.values()) if total_chars is None else total_chars
    means = {g: wanted * w / share / sizes[g] if share else 0.0 for g, w in targets.items()}

    key = F.xxhash64(F.lit(seed), "doc_id", "text")
    times = _draws([means.get(g, 0.0) for g in range(len(names) + 1)], group, key)
    place, copy = unused_name("place", docs), unused_name("copy", docs)
    return (
        docs.withColumn(place, key)
        .select("*", F.posexplode(F.array_repeat(F.lit(0), times)).alias(copy, f"{copy}_"))
        .withColumn(place, F.xxhash64(place, copy))
        .repartition(place)
        .sortWithinPartitions(place)
        .select(*docs.columns)
    )
