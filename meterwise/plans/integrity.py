"""Integrity jobs: key, check and reference audits, and cascading deletes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwise.operators import deletion as D
from meterwise.operators import integrity as I
from meterwise.plans.directory import STREET_LIGHTING_ACCOUNT
from meterwise.schema import SCHEMAS
from meterwise.sources.snapshots import write_snapshot
from meterwise.sources.tables import Tables


def _all(spark: SparkSession, tables_dir: str, published: str | None = None) -> dict[str, DataFrame]:
    t = Tables(spark, tables_dir, published)
    return {name: t[name] for name in SCHEMAS}


def dup_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(connection, month) pairs stored on more than one reading row."""
    return I.dup_keys(Tables(spark, tables_dir).meter_reading)


DUP_KEYS_SQL = """
SELECT connection_id, billing_month, COUNT(*) AS row_count, COUNT(DISTINCT reading_id) AS id_count
FROM meter_reading GROUP BY connection_id, billing_month HAVING COUNT(*) > 1
"""


def check_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings breaking value rules, with the rules broken."""
    return I.check_violations(Tables(spark, tables_dir).meter_reading)


CHECK_VIOLATIONS_SQL = """
WITH d AS (SELECT DISTINCT * FROM meter_reading),
v AS (
  SELECT reading_id, list_filter([
    CASE WHEN previous_reading < 0 THEN 'negative_previous' END,
    CASE WHEN current_reading < previous_reading THEN 'current_below_previous' END,
    CASE WHEN units_consumed < 0 THEN 'negative_units' END,
    CASE WHEN NOT regexp_full_match(billing_month, '[0-9]{4}-(0[1-9]|1[0-2])(-Base)?') THEN 'bad_month' END
  ], lambda x: x IS NOT NULL) AS violated FROM d
)
SELECT reading_id, violated FROM v WHERE len(violated) > 0
"""


def ci_dups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names that collide when case is ignored."""
    t = Tables(spark, tables_dir)
    return I.ci_dups(t.power_grid, t.distribution_area, t.service_connection)


CI_DUPS_SQL = """
SELECT 'power_grid' AS table_name, lower(grid_name) AS key_text, list_sort(list(grid_id)) AS ids
FROM power_grid GROUP BY 2 HAVING COUNT(*) >= 2
UNION ALL
SELECT 'distribution_area', lower(city) || '|' || lower(zone), list_sort(list(area_id))
FROM distribution_area GROUP BY 2 HAVING COUNT(*) >= 2
UNION ALL
SELECT 'service_connection', CAST(area_id AS VARCHAR) || '|' || lower(address), list_sort(list(connection_id))
FROM service_connection GROUP BY 2 HAVING COUNT(*) >= 2
"""


def fk_orphans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose reference points at no parent row."""
    return I.fk_orphans(_all(spark, tables_dir))


def _orphan_sql(child: str, col: str, parent: str) -> str:
    from meterwise.schema import PRIMARY_KEYS

    pk, cpk = PRIMARY_KEYS[parent], PRIMARY_KEYS[child]
    return (
        f"SELECT DISTINCT '{child}' AS child_table, '{col}' AS child_column, c.{cpk} AS row_id, "
        f"c.{col} AS missing_id FROM {child} c WHERE c.{col} IS NOT NULL "
        f"AND NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.{pk} = c.{col})"
    )


FK_ORPHANS_SQL = "\nUNION\n".join(_orphan_sql(c, k, p) for c, k, p in I.REFERENCES)


def restricted_parents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tariff slabs that bills still refer to."""
    t = Tables(spark, tables_dir)
    return I.restricted_parents(t.tariff_slab, t.bill)


RESTRICTED_PARENTS_SQL = """
SELECT s.slab_id, COUNT(*) AS referencing_bills
FROM tariff_slab s JOIN bill b ON b.slab_id = s.slab_id GROUP BY s.slab_id
"""


def integrity_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every violation of every key, check and reference rule."""
    return I.integrity_audit(_all(spark, tables_dir))


def _audit_sql_parts() -> list[str]:
    from meterwise.schema import PRIMARY_KEYS as PK

    def dup_key(t: str) -> str:
        k = PK[t]
        return (
            f"SELECT '{t}', {k}, 'dup_key' FROM {t} WHERE {k} IN "
            f"(SELECT {k} FROM {t} GROUP BY {k} HAVING COUNT(*) > 1)"
        )

    def orphan(t: str, col: str, parent: str, rule: str) -> str:
        return (
            f"SELECT '{t}', {PK[t]}, '{rule}' FROM {t} c WHERE c.{col} IS NOT NULL AND NOT EXISTS "
            f"(SELECT 1 FROM {parent} p WHERE p.{PK[parent]} = c.{col})"
        )

    def pair(t: str, a: str, b: str, rule: str) -> str:
        return (
            f"SELECT '{t}', {PK[t]}, '{rule}' FROM {t} WHERE {a} IS NOT NULL AND {b} IS NOT NULL AND "
            f"({a}, {b}) IN (SELECT ({a}, {b}) FROM {t} WHERE {a} IS NOT NULL AND {b} IS NOT NULL "
            f"GROUP BY {a}, {b} HAVING COUNT(*) > 1)"
        )

    def check(t: str, cond: str, rule: str) -> str:
        return f"SELECT '{t}', {PK[t]}, '{rule}' FROM {t} WHERE {cond}"

    tables = [
        "power_grid", "distribution_area", "consumer", "service_connection", "tariff_slab",
        "area_monthly_supply", "meter_reading", "bill", "support_ticket", "ticket_reply",
    ]
    return [dup_key(t) for t in tables] + [
        orphan("distribution_area", "grid_id", "power_grid", "orphan_grid"),
        check("consumer", "age < 18", "age_under_18"),
        orphan("service_connection", "consumer_id", "consumer", "orphan_consumer"),
        orphan("service_connection", "area_id", "distribution_area", "orphan_area"),
        orphan("area_monthly_supply", "area_id", "distribution_area", "orphan_area"),
        pair("area_monthly_supply", "area_id", "supply_month", "dup_area_month"),
        check("area_monthly_supply", "units_supplied < 0", "negative_supply"),
        orphan("meter_reading", "connection_id", "service_connection", "orphan_connection"),
        pair("meter_reading", "connection_id", "billing_month", "dup_connection_month"),
        check("meter_reading", "previous_reading < 0", "negative_previous"),
        check("meter_reading", "current_reading < previous_reading", "current_below_previous"),
        check("meter_reading", "units_consumed < 0", "negative_units"),
        check("tariff_slab", "unit_from < 0 OR unit_to < unit_from", "bad_range"),
        check("tariff_slab", "rate_per_unit < 0 OR fixed_charge < 0", "negative_rate"),
        orphan("bill", "consumer_id", "consumer", "orphan_consumer"),
        orphan("bill", "connection_id", "service_connection", "orphan_connection"),
        orphan("bill", "slab_id", "tariff_slab", "orphan_slab"),
        pair("bill", "connection_id", "billing_month", "dup_connection_month"),
        check("bill", "amount < 0", "negative_amount"),
        check("bill", "due_date < generated_on", "due_before_generated"),
        orphan("support_ticket", "consumer_id", "consumer", "orphan_consumer"),
        check("support_ticket", "length(subject) > 200", "long_subject"),
        orphan("ticket_reply", "ticket_id", "support_ticket", "orphan_ticket"),
        check("ticket_reply", "sender_role NOT IN ('consumer', 'admin')", "bad_role"),
    ]


# Each rule as its own statement; the union of their hits is the report.
INTEGRITY_AUDIT_SQL = (
    "SELECT DISTINCT col0 AS table_name, col1 AS row_id, col2 AS rule FROM (\n"
    + "\nUNION ALL\n".join(_audit_sql_parts())
    + "\n) AS hits(col0, col1, col2)"
)


def run_integrity_audit(spark: SparkSession, tables_dir: str, out_dir: str, run_id: str = "audit") -> str:
    """Write the violation report as a table; nothing fails, the report is the result."""
    report = integrity_audit(spark, tables_dir)
    return write_snapshot(
        spark, {"integrity_report": report}, out_dir, run_id, partition_by={"integrity_report": ["table_name"]},
        protect=(tables_dir,),
    )


CASCADE_GRIDS = [2]
CASCADE_CONSUMERS = [STREET_LIGHTING_ACCOUNT]


def cascade_delete(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What deleting grid 2 and the street-lighting account removes or clears."""
    _, log = I.cascade_delete(_all(spark, tables_dir), CASCADE_GRIDS, CASCADE_CONSUMERS)
    return log


CASCADE_DELETE_SQL = """
WITH g AS (SELECT grid_id FROM power_grid WHERE grid_id = 2),
p AS (SELECT consumer_id FROM consumer WHERE consumer_id = 1000000),
a AS (SELECT area_id FROM distribution_area WHERE grid_id IN (SELECT grid_id FROM g)),
c AS (SELECT connection_id FROM service_connection
      WHERE area_id IN (SELECT area_id FROM a) OR consumer_id IN (SELECT consumer_id FROM p)),
t AS (SELECT ticket_id FROM support_ticket WHERE consumer_id IN (SELECT consumer_id FROM p))
SELECT DISTINCT * FROM (
  SELECT 'power_grid' AS table_name, grid_id AS row_id, 'delete' AS action FROM g
  UNION ALL SELECT 'distribution_area', area_id, 'delete' FROM a
  UNION ALL SELECT 'area_monthly_supply', supply_id, 'delete' FROM area_monthly_supply
    WHERE area_id IN (SELECT area_id FROM a)
  UNION ALL SELECT 'consumer', consumer_id, 'delete' FROM p
  UNION ALL SELECT 'service_connection', connection_id, 'delete' FROM c
  UNION ALL SELECT 'support_ticket', ticket_id, 'delete' FROM t
  UNION ALL SELECT 'ticket_reply', reply_id, 'delete' FROM ticket_reply WHERE ticket_id IN (SELECT ticket_id FROM t)
  UNION ALL SELECT 'ticket_status_change', change_id, 'delete' FROM ticket_status_change
    WHERE ticket_id IN (SELECT ticket_id FROM t)
  UNION ALL SELECT 'meter_reading', reading_id, 'delete' FROM meter_reading
    WHERE connection_id IN (SELECT connection_id FROM c)
  UNION ALL SELECT 'bill', bill_id, 'null_connection' FROM bill WHERE connection_id IN (SELECT connection_id FROM c)
  UNION ALL SELECT 'bill', bill_id, 'null_consumer' FROM bill WHERE consumer_id IN (SELECT consumer_id FROM p)
)
"""


def run_cascade_delete(spark: SparkSession, tables_dir: str, out_dir: str, run_id: str = "cascade") -> str:
    """Publish every affected table and the action log as one commit."""
    t = Tables(spark, tables_dir, out_dir)
    new, log = I.cascade_delete({name: t[name] for name in SCHEMAS}, CASCADE_GRIDS, CASCADE_CONSUMERS)
    return write_snapshot(spark, {**new, "cascade_log": log}, out_dir, run_id, protect=(tables_dir,), based_on=t.version)


def deletion_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What deleting each grid, area, consumer, connection, ticket or tariff slab would remove, clear or be refused for."""
    t = Tables(spark, tables_dir)
    return D.deletion_impact({name: t[name] for name in D.TABLES})


DELETION_IMPACT_SQL = """
WITH root AS (
  SELECT 'power_grid' AS table_name, grid_id AS row_id FROM power_grid UNION ALL SELECT 'distribution_area', area_id FROM distribution_area
  UNION ALL SELECT 'consumer', consumer_id FROM consumer UNION ALL SELECT 'service_connection', connection_id FROM service_connection
  UNION ALL SELECT 'support_ticket', ticket_id FROM support_ticket UNION ALL SELECT 'tariff_slab', slab_id FROM tariff_slab
),
area AS (SELECT 'distribution_area' AS t, area_id AS r, area_id FROM distribution_area
  UNION ALL SELECT 'power_grid', grid_id, area_id FROM distribution_area),
conn AS (SELECT 'service_connection' AS t, connection_id AS r, connection_id FROM service_connection
  UNION ALL SELECT 'consumer', consumer_id, connection_id FROM service_connection
  UNION ALL SELECT a.t, a.r, c.connection_id FROM area a JOIN service_connection c ON c.area_id = a.area_id),
ticket AS (SELECT 'support_ticket' AS t, ticket_id AS r, ticket_id FROM support_ticket
  UNION ALL SELECT 'consumer', consumer_id, ticket_id FROM support_ticket),
gone AS (
  SELECT t, r, 1 AS n FROM area WHERE t <> 'distribution_area' UNION ALL SELECT t, r, 1 FROM conn WHERE t <> 'service_connection'
  UNION ALL SELECT t, r, 1 FROM ticket WHERE t <> 'support_ticket'
  UNION ALL SELECT a.t, a.r, 1 FROM area a JOIN area_monthly_supply s ON s.area_id = a.area_id
  UNION ALL SELECT c.t, c.r, 1 FROM conn c JOIN (SELECT DISTINCT reading_id, connection_id FROM meter_reading) m ON m.connection_id = c.connection_id
  UNION ALL SELECT k.t, k.r, 1 FROM ticket k JOIN ticket_reply p ON p.ticket_id = k.ticket_id
  UNION ALL SELECT k.t, k.r, 1 FROM ticket k JOIN ticket_status_change p ON p.ticket_id = k.ticket_id
),
lost AS (
  SELECT c.t, c.r, b.bill_id FROM conn c JOIN bill b ON b.connection_id = c.connection_id
  UNION SELECT 'consumer', consumer_id, bill_id FROM bill
),
g AS (SELECT t, r, SUM(n) AS n FROM gone GROUP BY t, r),
l AS (SELECT t, r, COUNT(*) AS n, SUM(CASE WHEN payment_status <> 'Paid' THEN amount ELSE 0 END) AS owed FROM lost JOIN bill USING (bill_id) GROUP BY t, r)
SELECT table_name, row_id, table_name = 'tariff_slab' AND row_id IN (SELECT slab_id FROM bill) AS refused,
  CAST(COALESCE(g.n, 0) AS BIGINT) AS deleted_rows, CAST(COALESCE(l.n, 0) AS BIGINT) AS cleared_bills,
  CAST(COALESCE(l.owed, 0) AS DECIMAL(18,2)) AS unpaid_amount
FROM root LEFT JOIN g ON g.t = table_name AND g.r = row_id LEFT JOIN l ON l.t = table_name AND l.r = row_id
"""


def run_row_deletion(spark: SparkSession, tables_dir: str, out_dir: str, chosen: DataFrame, run_id: str = "deletion") -> str:
    """Delete ``chosen`` rows (``table_name, row_id``) of any tables with what depends on them; publish the tables and the log together."""
    t = Tables(spark, tables_dir, out_dir)
    changed, log = D.delete_rows({name: t[name] for name in D.TABLES}, chosen)
    return write_snapshot(spark, {**changed, "deletion_log": log}, out_dir, run_id, protect=(tables_dir,), based_on=t.version)


def deactivate_connections(
    spark: SparkSession, tables_dir: str, consumer_id: int = STREET_LIGHTING_ACCOUNT
) -> DataFrame:
    """Connections after deactivating the street-lighting account's active ones."""
    conn = Tables(spark, tables_dir).service_connection
    chosen = conn.where(F.col("consumer_id") == consumer_id)
    return I.deactivate(conn, chosen).select("connection_id", "status")


DEACTIVATE_CONNECTIONS_SQL = """
SELECT connection_id, CASE WHEN consumer_id = 1000000 AND status = 'Active' THEN 'Inactive'
                           ELSE status END AS status
FROM service_connection
"""


def run_deactivate_connections(
    spark: SparkSession, tables_dir: str, out_dir: str, consumer_id: int = STREET_LIGHTING_ACCOUNT,
    run_id: str = "deactivate",
) -> str:
    """Publish the deactivated connection table as a new snapshot."""
    t = Tables(spark, tables_dir, out_dir)
    conn = t.service_connection
    new = I.deactivate(conn, conn.where(F.col("consumer_id") == consumer_id))
    return write_snapshot(spark, {"service_connection": new}, out_dir, run_id, protect=(tables_dir,), based_on=t.version)


def clean_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows that loading under all rules rejects, and bill references that it clears."""
    _, log = I.clean_load(_all(spark, tables_dir))
    return log.drop("rules")


CLEAN_LOAD_SQL = """
WITH a AS (SELECT * FROM distribution_area WHERE grid_id IS NULL OR grid_id IN (SELECT grid_id FROM power_grid)),
c AS (SELECT * FROM consumer WHERE age IS NULL OR age >= 18),
s AS (SELECT * FROM tariff_slab
      WHERE NOT COALESCE(unit_from < 0 OR unit_to < unit_from OR rate_per_unit < 0 OR fixed_charge < 0, FALSE)),
n AS (SELECT * FROM service_connection WHERE (consumer_id IS NULL OR consumer_id IN (SELECT consumer_id FROM c))
      AND (area_id IS NULL OR area_id IN (SELECT area_id FROM a))),
u AS (SELECT * FROM area_monthly_supply WHERE area_id IN (SELECT area_id FROM a) AND NOT units_supplied < 0
      QUALIFY row_number() OVER (PARTITION BY area_id, supply_month ORDER BY recorded_at DESC, supply_id DESC) = 1),
r AS (SELECT * FROM (SELECT DISTINCT * FROM meter_reading) WHERE connection_id IN (SELECT connection_id FROM n)
      AND NOT COALESCE(previous_reading < 0 OR current_reading < previous_reading OR units_consumed < 0, FALSE)
      QUALIFY row_number() OVER (PARTITION BY connection_id, billing_month ORDER BY reading_id) = 1),
b0 AS (SELECT bill_id, billing_month, consumer_id, connection_id,
        CASE WHEN connection_id IN (SELECT connection_id FROM n) THEN connection_id END AS kept_connection
      FROM bill WHERE slab_id IN (SELECT slab_id FROM s) AND NOT COALESCE(amount < 0 OR due_date < generated_on, FALSE)),
b AS (SELECT * FROM b0 QUALIFY kept_connection IS NULL
      OR row_number() OVER (PARTITION BY kept_connection, billing_month ORDER BY bill_id) = 1),
t AS (SELECT * FROM support_ticket WHERE consumer_id IN (SELECT consumer_id FROM c) AND NOT length(subject) > 200),
p AS (SELECT * FROM ticket_reply WHERE ticket_id IN (SELECT ticket_id FROM t) AND sender_role IN ('consumer', 'admin'))
SELECT DISTINCT * FROM (
  SELECT 'distribution_area' AS table_name, area_id AS row_id, 'reject' AS action FROM distribution_area
    WHERE area_id NOT IN (SELECT area_id FROM a)
  UNION ALL SELECT 'consumer', consumer_id, 'reject' FROM consumer WHERE consumer_id NOT IN (SELECT consumer_id FROM c)
  UNION ALL SELECT 'tariff_slab', slab_id, 'reject' FROM tariff_slab WHERE slab_id NOT IN (SELECT slab_id FROM s)
  UNION ALL SELECT 'service_connection', connection_id, 'reject' FROM service_connection
    WHERE connection_id NOT IN (SELECT connection_id FROM n)
  UNION ALL SELECT 'area_monthly_supply', supply_id, 'reject' FROM area_monthly_supply
    WHERE supply_id NOT IN (SELECT supply_id FROM u)
  UNION ALL SELECT 'meter_reading', reading_id, 'reject' FROM meter_reading WHERE reading_id NOT IN (SELECT reading_id FROM r)
  UNION ALL SELECT 'bill', bill_id, 'reject' FROM bill WHERE bill_id NOT IN (SELECT bill_id FROM b)
  UNION ALL SELECT 'bill', bill_id, 'clear_connection' FROM b WHERE connection_id IS NOT NULL AND kept_connection IS NULL
  UNION ALL SELECT 'bill', bill_id, 'clear_consumer' FROM b
    WHERE consumer_id IS NOT NULL AND consumer_id NOT IN (SELECT consumer_id FROM c)
  UNION ALL SELECT 'support_ticket', ticket_id, 'reject' FROM support_ticket WHERE ticket_id NOT IN (SELECT ticket_id FROM t)
  UNION ALL SELECT 'ticket_reply', reply_id, 'reject' FROM ticket_reply WHERE reply_id NOT IN (SELECT reply_id FROM p)
)
"""


def run_clean_load(spark: SparkSession, tables_dir: str, out_dir: str, run_id: str = "clean-load") -> str:
    """Publish the tables that satisfy every rule, and the rejected rows with the rules they broke."""
    t = Tables(spark, tables_dir, out_dir)
    kept, log = I.clean_load({name: t[name] for name in SCHEMAS})
    return write_snapshot(spark, {**kept, "load_quarantine": log}, out_dir, run_id, protect=(tables_dir,), based_on=t.version)
