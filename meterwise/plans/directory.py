"""Directory jobs: grids, areas, consumers, connections and tariff lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterwise.operators import directory as D
from meterwise.sources.tables import Tables

# Account of the municipal street-lighting board, the largest single consumer.
STREET_LIGHTING_ACCOUNT = 1000000


def grid_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All grids with name and location."""
    return D.grid_list(Tables(spark, tables_dir).power_grid)


GRID_LIST_SQL = "SELECT grid_id, grid_name, location FROM power_grid ORDER BY grid_id"


def area_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Areas with the name of the grid feeding them."""
    t = Tables(spark, tables_dir)
    return D.area_grid(t.distribution_area, t.power_grid)


AREA_GRID_SQL = """
SELECT a.area_id, a.zone, a.city, a.poc, g.grid_name
FROM distribution_area a JOIN power_grid g ON a.grid_id = g.grid_id
"""


def active_connections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connections whose status is exactly Active."""
    return D.active_connections(Tables(spark, tables_dir).service_connection)


ACTIVE_CONNECTIONS_SQL = """
SELECT connection_id, consumer_id, area_id, connection_type, load_assign,
       strftime(installation_date, '%Y-%m-%d') AS install_date, status
FROM service_connection WHERE status = 'Active'
"""


def age_between(spark: SparkSession, tables_dir: str, lo: int = 18, hi: int = 25) -> DataFrame:
    """Consumers aged 18 to 25."""
    return D.age_between(Tables(spark, tables_dir).consumer, lo, hi)


AGE_BETWEEN_SQL = """
SELECT consumer_id, full_name, permanent_address, age FROM consumer WHERE age BETWEEN 18 AND 25
"""


def consumer_directory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All consumers with their address."""
    return D.consumer_directory(Tables(spark, tables_dir).consumer)


CONSUMER_DIRECTORY_SQL = """
SELECT consumer_id, full_name, permanent_address AS address, age FROM consumer
"""


def consumer_connections(
    spark: SparkSession, tables_dir: str, consumer_id: int = STREET_LIGHTING_ACCOUNT
) -> DataFrame:
    """The street-lighting account's connections."""
    return D.consumer_connections(Tables(spark, tables_dir).service_connection, consumer_id)


CONSUMER_CONNECTIONS_SQL = """
SELECT connection_id, address, connection_type, load_assign AS load,
       strftime(installation_date, '%Y-%m-%d') AS install_date, status
FROM service_connection WHERE consumer_id = 1000000
"""


def consumer_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each connection with its consumer, area and grid."""
    t = Tables(spark, tables_dir)
    return D.consumer_profile(t.consumer, t.service_connection, t.distribution_area, t.power_grid)


CONSUMER_PROFILE_SQL = """
SELECT p.consumer_id, p.full_name, p.permanent_address, p.age, c.connection_id,
       c.connection_type, c.load_assign, c.status AS connection_status, a.zone, a.city, g.grid_name
FROM consumer p JOIN service_connection c ON c.consumer_id = p.consumer_id
JOIN distribution_area a ON a.area_id = c.area_id JOIN power_grid g ON g.grid_id = a.grid_id
"""


def active_without_reading(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active connections that never sent a reading."""
    t = Tables(spark, tables_dir)
    return D.active_without_reading(t.service_connection, t.meter_reading)


ACTIVE_WITHOUT_READING_SQL = """
SELECT connection_id, consumer_id, connection_type, status FROM service_connection c
WHERE status = 'Active'
  AND NOT EXISTS (SELECT 1 FROM meter_reading r WHERE r.connection_id = c.connection_id)
"""


def admin_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-row dashboard counts and total supplied units."""
    t = Tables(spark, tables_dir)
    return D.admin_stats(
        t.power_grid, t.distribution_area, t.consumer, t.service_connection, t.area_monthly_supply
    )


ADMIN_STATS_SQL = """
SELECT (SELECT COUNT(*) FROM power_grid) AS total_grids,
       (SELECT COUNT(*) FROM distribution_area) AS total_areas,
       (SELECT COUNT(*) FROM consumer) AS total_consumers,
       (SELECT COUNT(*) FROM service_connection WHERE status = 'Active') AS active_connections,
       (SELECT COUNT(*) FROM service_connection) AS all_connections,
       (SELECT CAST(COALESCE(SUM(units_supplied), 0) AS DECIMAL(18,3))
          FROM area_monthly_supply) AS total_units_supplied
"""


def consumers_with_open_bill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consumers with at least one bill not marked Paid."""
    t = Tables(spark, tables_dir)
    return D.consumers_with_open_bill(t.consumer, t.bill)


CONSUMERS_WITH_OPEN_BILL_SQL = """
SELECT consumer_id, full_name, permanent_address FROM consumer p
WHERE EXISTS (SELECT 1 FROM bill b WHERE b.consumer_id = p.consumer_id
              AND b.payment_status <> 'Paid')
"""


def grids_in_both_cities(
    spark: SparkSession,
    tables_dir: str,
    city_a: str = "aizemtor",
    city_b: str = "rinfeta falls",
) -> DataFrame:
    """Grids feeding areas in both of two cities."""
    t = Tables(spark, tables_dir)
    return D.grids_in_both_cities(t.distribution_area, t.power_grid, city_a, city_b)


GRIDS_IN_BOTH_CITIES_SQL = """
SELECT grid_id, grid_name FROM power_grid WHERE grid_id IN (
  SELECT grid_id FROM distribution_area WHERE lower(city) = 'aizemtor'
  INTERSECT
  SELECT grid_id FROM distribution_area WHERE lower(city) = 'rinfeta falls')
"""


def tariff_lookup(
    spark: SparkSession, tables_dir: str, category: str = "domestic", units: float = 300
) -> DataFrame:
    """The current domestic slab for 300 units."""
    return D.tariff_lookup(Tables(spark, tables_dir).tariff_slab, category, units)


TARIFF_LOOKUP_SQL = """
SELECT slab_id, consumer_category, unit_from, unit_to, rate_per_unit, fixed_charge
FROM tariff_slab
WHERE lower(consumer_category) = 'domestic' AND effective_to IS NULL
  AND unit_from <= 300 AND 300 <= unit_to
ORDER BY unit_from, slab_id LIMIT 1
"""
