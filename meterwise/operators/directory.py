"""Lists and lookups over grids, areas, consumers, connections and tariffs.

These are projections, filters and joins; Catalyst pushes every filter into
the Parquet scan and prunes columns, and the planner broadcasts the fixed
tables (grids, areas, slabs) from their file size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterwise.functions.rules import ACTIVE, PAID, date_text
from meterwise.schema import UNITS_SUM


def grid_list(grid: DataFrame) -> DataFrame:
    return grid.select("grid_id", "grid_name", "location").orderBy("grid_id")


def area_grid(area: DataFrame, grid: DataFrame) -> DataFrame:
    """Areas with the name of their grid (areas of an unknown grid drop out)."""
    return area.join(grid.select("grid_id", "grid_name"), "grid_id").select(
        "area_id", "zone", "city", "poc", "grid_name"
    )


def active_connections(connection: DataFrame, status: str = ACTIVE) -> DataFrame:
    """Connections whose status is exactly ``status`` (case and blanks matter)."""
    return connection.where(F.col("status") == status).select(
        "connection_id",
        "consumer_id",
        "area_id",
        "connection_type",
        "load_assign",
        date_text("installation_date").alias("install_date"),
        "status",
    )


def age_between(consumer: DataFrame, lo: int, hi: int) -> DataFrame:
    """Consumers with lo <= age <= hi; a null age never matches."""
    return consumer.where(F.col("age").between(lo, hi)).select(
        "consumer_id", "full_name", "permanent_address", "age"
    )


def consumer_directory(consumer: DataFrame) -> DataFrame:
    return consumer.select(
        "consumer_id", "full_name", F.col("permanent_address").alias("address"), "age"
    )


def consumer_connections(connection: DataFrame, consumer_id: int) -> DataFrame:
    """One consumer's connections, whatever their status."""
    return connection.where(F.col("consumer_id") == consumer_id).select(
        "connection_id",
        "address",
        "connection_type",
        F.col("load_assign").alias("load"),
        date_text("installation_date").alias("install_date"),
        "status",
    )


def consumer_profile(
    consumer: DataFrame, connection: DataFrame, area: DataFrame, grid: DataFrame
) -> DataFrame:
    """Each connection with its consumer, area and grid (all inner joins)."""
    return (
        connection.select(
            "connection_id",
            "consumer_id",
            "area_id",
            "connection_type",
            "load_assign",
            F.col("status").alias("connection_status"),
        )
        .join(consumer.select("consumer_id", "full_name", "permanent_address", "age"), "consumer_id")
        .join(area.select("area_id", "grid_id", "zone", "city"), "area_id")
        .join(grid.select("grid_id", "grid_name"), "grid_id")
        .select(
            "consumer_id",
            "full_name",
            "permanent_address",
            "age",
            "connection_id",
            "connection_type",
            "load_assign",
            "connection_status",
            "zone",
            "city",
            "grid_name",
        )
    )


def active_without_reading(connection: DataFrame, meter_reading: DataFrame) -> DataFrame:
    """Active connections with no reading row of any kind (anti join)."""
    return (
        connection.where(F.col("status") == ACTIVE)
        .join(meter_reading.select("connection_id"), "connection_id", "left_anti")
        .select("connection_id", "consumer_id", "connection_type", "status")
    )


def admin_stats(
    grid: DataFrame,
    area: DataFrame,
    consumer: DataFrame,
    connection: DataFrame,
    supply: DataFrame,
) -> DataFrame:
    """One-row dashboard counts; each count is its own one-row aggregate."""
    conn = connection.agg(
        F.count(F.when(F.col("status") == ACTIVE, 1)).alias("active_connections"),
        F.count(F.lit(1)).alias("all_connections"),
    )
    return (
        grid.agg(F.count(F.lit(1)).alias("total_grids"))
        .crossJoin(area.agg(F.count(F.lit(1)).alias("total_areas")))
        .crossJoin(consumer.agg(F.count(F.lit(1)).alias("total_consumers")))
        .crossJoin(conn)
        .crossJoin(
            supply.agg(
                F.coalesce(F.sum("units_supplied"), F.lit(0))
                .cast(UNITS_SUM)
                .alias("total_units_supplied")
            )
        )
        .select(
            F.col("total_grids").cast("bigint"),
            F.col("total_areas").cast("bigint"),
            F.col("total_consumers").cast("bigint"),
            F.col("active_connections").cast("bigint"),
            F.col("all_connections").cast("bigint"),
            "total_units_supplied",
        )
    )


def consumers_with_open_bill(consumer: DataFrame, bill: DataFrame) -> DataFrame:
    """Consumers having at least one bill whose status is not exactly 'Paid'."""
    open_ = bill.where(F.col("payment_status") != PAID).select("consumer_id")
    return consumer.join(open_, "consumer_id", "left_semi").select(
        "consumer_id", "full_name", "permanent_address"
    )


def grids_in_both_cities(area: DataFrame, grid: DataFrame, city_a: str, city_b: str) -> DataFrame:
    """Grids feeding at least one area in each of two cities (case-insensitive)."""
    a, b = city_a.lower(), city_b.lower()
    city = F.lower(F.col("city"))
    both = (
        area.where(city.isin(a, b))
        .groupBy("grid_id")
        .agg(
            F.max(F.when(city == a, 1).otherwise(0)).alias("_a"),
            F.max(F.when(city == b, 1).otherwise(0)).alias("_b"),
        )
        .where((F.col("_a") == 1) & (F.col("_b") == 1))
        .select("grid_id")
    )
    return grid.join(both, "grid_id", "left_semi").select("grid_id", "grid_name")


def tariff_lookup(slab: DataFrame, category: str, units: float) -> DataFrame:
    """The current slab for a category whose range holds ``units`` (both ends)."""
    u = F.lit(units).cast("decimal(14,3)")
    return (
        slab.where(
            (F.lower(F.col("consumer_category")) == category.lower())
            & F.col("effective_to").isNull()
            & (F.col("unit_from") <= u)
            & (u <= F.col("unit_to"))
        )
        .orderBy("unit_from", "slab_id")
        .limit(1)
        .select("slab_id", "consumer_category", "unit_from", "unit_to", "rate_per_unit", "fixed_charge")
    )
