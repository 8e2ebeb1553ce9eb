"""Analytical jobs: premises, forecasts, risk, satisfaction, anomalies, exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwise.functions.readings import canonical_readings, last_per_connection_month, with_units
from meterwise.operators import analytics as A
from meterwise.operators import consumption as C
from meterwise.operators.ranking import row_position
from meterwise.plans.consumption import POWER_LOSS_TOTAL_SQL
from meterwise.session import checkpoint_root
from meterwise.sources.snapshots import write_snapshot
from meterwise.sources.tables import Tables


def address_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consumers linked by shared normalised addresses (transitively): premises and possible duplicate accounts."""
    t = Tables(spark, tables_dir)
    return A.address_groups(t.consumer, t.service_connection)


def consumption_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast of each connection's December 2025 units from its readings up to November."""
    t = Tables(spark, tables_dir)
    return A.consumption_forecast(canonical_readings(t.meter_reading))


def late_payment_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Risk score in [0, 1] that a bill of 2025-07..2025-11 is paid late or not at all."""
    t = Tables(spark, tables_dir)
    return A.late_payment_risk(t.bill, t.service_connection)


def ticket_satisfaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability that the consumer reports satisfaction, for tickets opened from 2025 on."""
    t = Tables(spark, tables_dir)
    return A.ticket_satisfaction(t.support_ticket, t.ticket_reply)


def reading_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connections whose readings suggest theft, a faulty meter or tampering, with the flags raised."""
    t = Tables(spark, tables_dir)
    newest = with_units(last_per_connection_month(t.meter_reading))
    return A.reading_anomalies(newest, t.service_connection, t.area_monthly_supply)


def _loss_with_rank(loss: DataFrame) -> DataFrame:
    # Position by loss (largest first), ties by area_id.
    return row_position(
        loss,
        -F.col("power_loss"),
        [F.col("power_loss").desc(), F.col("area_id").asc()],
        "rank_by_loss",
    )


def analytics_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-area supplied, consumed and lost units with each area's position by loss."""
    t = Tables(spark, tables_dir)
    loss = C.power_loss_total(
        t.area_monthly_supply, t.distribution_area, t.service_connection, canonical_readings(t.meter_reading)
    )
    return _loss_with_rank(loss).select(
        "area_id", "zone", "city", "units_supplied", "units_consumed", "power_loss", "rank_by_loss"
    )


ANALYTICS_EXPORT_SQL = f"""
WITH t AS ({POWER_LOSS_TOTAL_SQL})
SELECT *, row_number() OVER (ORDER BY power_loss DESC, area_id ASC) AS rank_by_loss FROM t
"""


def run_analytics_export(spark: SparkSession, tables_dir: str, out_dir: str, run_id: str = "analytics") -> str:
    """Publish per-area loss (exact decimals) and the top five zones as JSON.

    Both documents come from one read: the per-connection usage and the
    supply totals are checkpointed once and both documents derive from that
    copy, so a table changing mid-job cannot make them disagree.
    """
    checkpoint_root(spark)  # make sure the checkpoints below have a shared folder
    t = Tables(spark, tables_dir)
    r = canonical_readings(t.meter_reading)
    usage = C.per_connection_usage(r).join(
        t.service_connection.select("connection_id", "area_id"), "connection_id"
    ).checkpoint()
    area = t.distribution_area.select("area_id", "zone", "city").checkpoint()
    supplied = t.area_monthly_supply.groupBy("area_id").agg(F.sum("units_supplied").alias("_sup")).checkpoint()
    consumed = usage.groupBy("area_id").agg(F.sum("units").alias("_con"))
    sup = F.coalesce(F.col("_sup"), F.lit(0)).cast("decimal(18,3)")
    con = F.coalesce(F.col("_con"), F.lit(0)).cast("decimal(18,3)")
    loss = (
        area.join(supplied, "area_id", "left")
        .join(consumed, "area_id", "left")
        .select(
            "area_id",
            "zone",
            "city",
            sup.alias("units_supplied"),
            con.alias("units_consumed"),
            (sup - con).cast("decimal(18,3)").alias("power_loss"),
        )
    )
    top = (
        usage.join(area, "area_id")
        .groupBy("zone")
        .agg(F.sum("units").cast("decimal(18,3)").alias("total_units"))
        .orderBy(F.col("total_units").desc(), F.col("zone").asc())
        .limit(5)
    )
    return write_snapshot(
        spark,
        {"area_loss": _loss_with_rank(loss).coalesce(1), "top_zones": top.coalesce(1)},
        out_dir,
        run_id,
        formats={"area_loss": "json", "top_zones": "json"},
        protect=(tables_dir,),
    )
