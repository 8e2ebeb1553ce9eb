"""Global ranks and positions without a single-partition window.

``rank() over (order by v desc)`` with no partition moves every row into one
task. Here the value range is cut into buckets at approximate quantiles; each
bucket is ranked on its own and shifted by the number of rows in the buckets
before it. The result is exact for any cut points: equal values always share a
bucket, and the per-bucket offsets are exact counts.

Ranks are computed over the distinct values (with their multiplicities) rather
than over rows, so a single value held by a third of all rows collapses to one
row before anything is sorted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_ACCURACY = 10000


def _bucket_count(df: DataFrame, buckets: int | None) -> int:
    # As many buckets as the session shuffles into, so ranking parallelism
    # follows the cluster size; the offsets table has one row per bucket.
    if buckets:
        return buckets
    return max(8, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")))


def _bucket_of(value: Column, bounds: Column, descending: bool) -> Column:
    # Number of cut points on the "better" side of the value. Monotone in the
    # value, and a function of the value only, so ties share a bucket.
    if descending:
        return F.size(F.filter(bounds, lambda b: b > value))
    return F.size(F.filter(bounds, lambda b: b < value))


def _cut_points(df: DataFrame, value: str, buckets: int) -> DataFrame:
    qs = [i / buckets for i in range(1, buckets)]
    return df.agg(F.percentile_approx(F.col(value), qs, _ACCURACY).alias("_bounds"))


def _offsets(per_bucket: DataFrame) -> DataFrame:
    # One row per bucket, so this one-partition running sum is small.
    w = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    return per_bucket.withColumn("_offset", F.coalesce(F.sum("_bn").over(w), F.lit(0)))


def competition_rank(
    df: DataFrame,
    value: str,
    rank_col: str = "rank",
    descending: bool = True,
    buckets: int | None = None,
) -> DataFrame:
    """Add ``rank_col`` = 1 + number of rows with a strictly better ``value``.

    Ties share a rank and gaps follow (SQL ``rank()``). Rows with a null value
    get a null rank.
    """
    counts = df.where(F.col(value).isNotNull()).groupBy(value).agg(F.count(F.lit(1)).alias("_n"))
    bounds = _cut_points(counts, value, _bucket_count(df, buckets))
    bucketed = counts.crossJoin(F.broadcast(bounds)).select(
        value, "_n", _bucket_of(F.col(value), F.col("_bounds"), descending).alias("_bucket")
    )
    order = F.col(value).desc() if descending else F.col(value).asc()
    w = Window.partitionBy("_bucket").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    within = bucketed.withColumn("_before", F.coalesce(F.sum("_n").over(w), F.lit(0)))
    offsets = _offsets(bucketed.groupBy("_bucket").agg(F.sum("_n").alias("_bn")))
    ranks = within.join(F.broadcast(offsets.select("_bucket", "_offset")), "_bucket").select(
        value, (F.lit(1) + F.col("_offset") + F.col("_before")).cast("bigint").alias(rank_col)
    )
    return df.join(ranks, value, "left")


def row_position(
    df: DataFrame,
    lead_value: Column,
    order: list[Column],
    position_col: str = "position",
    buckets: int | None = None,
) -> DataFrame:
    """Add a 1-based position in a total order, like a global ``row_number()``.

    ``lead_value`` is a numeric expression that sorts ascending exactly like
    the first key(s) of ``order``; it decides the buckets. ``order`` is the full
    order and must end in a unique key so positions are deterministic.
    """
    keyed = df.withColumn("_lead", lead_value)
    bounds = _cut_points(keyed, "_lead", _bucket_count(df, buckets))
    bucketed = keyed.crossJoin(F.broadcast(bounds)).withColumn(
        "_bucket", _bucket_of(F.col("_lead"), F.col("_bounds"), False)
    ).drop("_bounds")
    w = Window.partitionBy("_bucket").orderBy(*order)
    within = bucketed.withColumn("_pos_in_bucket", F.row_number().over(w))
    offsets = _offsets(bucketed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_bn")))
    return (
        within.join(F.broadcast(offsets.select("_bucket", "_offset")), "_bucket")
        .withColumn(position_col, (F.col("_offset") + F.col("_pos_in_bucket")).cast("bigint"))
        .drop("_lead", "_bucket", "_pos_in_bucket", "_offset")
    )
