from pyspark.sql import functions as F

from meterwise.functions.readings import canonical_readings
from meterwise.functions.rules import is_month
from meterwise.plans import consumption as P
from meterwise.sources.tables import Tables


def test_approx_distinct_within_five_percent(spark, sf_dir):
    t = Tables(spark, sf_dir)
    exact = (
        t.meter_reading.where(F.col("billing_month").rlike(r"^2025-(0[1-9]|1[0-2])$"))
        .join(t.service_connection, "connection_id")
        .groupBy("area_id")
        .agg(F.countDistinct("consumer_id").alias("exact"))
    )
    got = P.approx_distinct_consumers(spark, sf_dir).join(exact, "area_id", "full_outer").collect()
    assert got
    for r in got:
        assert r.exact is not None and r.consumers_estimate is not None
        assert abs(r.consumers_estimate - r.exact) <= 0.05 * r.exact


def test_quantiles_rank_error(spark, sf_dir):
    t = Tables(spark, sf_dir)
    r = (
        canonical_readings(t.meter_reading)
        .where(is_month("billing_month") & (F.col("units") > 0))
        .join(t.service_connection.select("connection_id", "connection_type"), "connection_id")
        .select("connection_type", "billing_month", F.col("units").cast("double").alias("u"))
    )
    q = P.consumption_quantiles(spark, sf_dir)
    j = r.join(q, ["connection_type", "billing_month"])
    shares = j.groupBy("connection_type", "billing_month", "readings").agg(
        *[F.avg((F.col("u") <= F.col(c)).cast("double")).alias(c) for c in ["p50", "p90", "p99"]],
        *[F.avg((F.col("u") < F.col(c)).cast("double")).alias(c + "_below") for c in ["p50", "p90", "p99"]],
        F.count(F.lit(1)).alias("n"),
    )
    for row in shares.collect():
        assert row.n == row.readings
        for c, target in [("p50", 0.5), ("p90", 0.9), ("p99", 0.99)]:
            # Share at or below the value must be within q +/- 0.01, allowing
            # for ties at the value itself (the share jumps over them).
            assert getattr(row, c) >= target - 0.01 - 1e-9
            assert getattr(row, c + "_below") <= target + 0.01 + 1e-9
