"""Consumption and loss jobs: each reads the tables under ``tables_dir``.

The SQL constants beside each job state the same result in plain SQL over the
raw tables (registered as views under their table names); the test suite
runs them on DuckDB and compares.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from meterwise.functions.readings import canonical_readings
from meterwise.functions.rules import wall_clock_literal
from meterwise.operators import consumption as C
from meterwise.operators import restatement as L
from meterwise.sources.snapshots import newest, write_snapshot
from meterwise.sources.tables import Tables

# The canonical readings R as a SQL common table expression.
CANONICAL_READINGS_SQL = """
r AS (
  SELECT reading_id, connection_id, billing_month, previous_reading, current_reading,
         units_consumed, captured_at, current_reading - previous_reading AS units
  FROM (
    SELECT *, row_number() OVER (PARTITION BY connection_id, billing_month ORDER BY reading_id) AS rn
    FROM meter_reading
  ) WHERE rn = 1
)"""


def area_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units and number of readings per (zone, city)."""
    t = Tables(spark, tables_dir)
    return C.area_usage(canonical_readings(t.meter_reading), t.service_connection, t.distribution_area)


AREA_USAGE_SQL = f"""
WITH {CANONICAL_READINGS_SQL}
SELECT a.zone, a.city, CAST(SUM(r.units) AS DECIMAL(18,3)) AS total_units,
       CAST(COUNT(*) AS BIGINT) AS total_readings
FROM r JOIN service_connection c ON r.connection_id = c.connection_id
       JOIN distribution_area a ON c.area_id = a.area_id
GROUP BY a.zone, a.city
"""


def high_usage_areas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(zone, city) groups consuming more than the average group."""
    t = Tables(spark, tables_dir)
    return C.high_usage_areas(
        canonical_readings(t.meter_reading), t.service_connection, t.distribution_area
    )


HIGH_USAGE_AREAS_SQL = f"""
WITH {CANONICAL_READINGS_SQL},
g AS (
  SELECT a.zone, a.city, SUM(r.units) AS total_units
  FROM r JOIN service_connection c ON r.connection_id = c.connection_id
         JOIN distribution_area a ON c.area_id = a.area_id
  GROUP BY a.zone, a.city
)
SELECT zone, city, CAST(total_units AS DECIMAL(18,3)) AS total_units
FROM g WHERE total_units > (SELECT AVG(total_units) FROM g)
"""


def top_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five zone names with the highest consumption."""
    t = Tables(spark, tables_dir)
    return C.top_zones(canonical_readings(t.meter_reading), t.service_connection, t.distribution_area)


TOP_ZONES_SQL = f"""
WITH {CANONICAL_READINGS_SQL}
SELECT a.zone, CAST(SUM(r.units) AS DOUBLE) AS total_units
FROM r JOIN service_connection c ON r.connection_id = c.connection_id
       JOIN distribution_area a ON c.area_id = a.area_id
GROUP BY a.zone ORDER BY total_units DESC, a.zone ASC LIMIT 5
"""


def power_loss_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Energy lost per area and month: supplied minus metered, with a percentage."""
    t = Tables(spark, tables_dir)
    return C.power_loss_monthly(
        t.area_monthly_supply,
        t.distribution_area,
        t.service_connection,
        canonical_readings(t.meter_reading),
    )


POWER_LOSS_MONTHLY_SQL = f"""
WITH {CANONICAL_READINGS_SQL},
cons AS (
  SELECT c.area_id, r.billing_month, SUM(r.units) AS consumed
  FROM r JOIN service_connection c ON r.connection_id = c.connection_id
  GROUP BY c.area_id, r.billing_month
),
rows_ AS (
  SELECT a.zone, a.city, s.supply_month, s.units_supplied, COALESCE(cons.consumed, 0) AS consumed
  FROM area_monthly_supply s JOIN distribution_area a ON s.area_id = a.area_id
  LEFT JOIN cons ON cons.area_id = s.area_id AND cons.billing_month = s.supply_month
),
g AS (
  SELECT zone, city, supply_month, units_supplied, SUM(consumed) AS units_consumed
  FROM rows_ GROUP BY zone, city, supply_month, units_supplied
)
SELECT zone, city, supply_month,
       CAST(units_supplied AS DECIMAL(18,3)) AS units_supplied,
       CAST(units_consumed AS DECIMAL(18,3)) AS units_consumed,
       CAST(units_supplied - units_consumed AS DECIMAL(18,3)) AS power_loss,
       CASE WHEN units_supplied <> 0 THEN CAST(ROUND(
         CAST(units_supplied - units_consumed AS DOUBLE) * 100 / CAST(units_supplied AS DOUBLE), 2)
         AS DECIMAL(18,2)) END AS loss_percentage
FROM g
"""


def power_loss_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Supplied, consumed and lost units per area over all months."""
    t = Tables(spark, tables_dir)
    return C.power_loss_total(
        t.area_monthly_supply,
        t.distribution_area,
        t.service_connection,
        canonical_readings(t.meter_reading),
    )


POWER_LOSS_TOTAL_SQL = f"""
WITH {CANONICAL_READINGS_SQL},
sup AS (SELECT area_id, SUM(units_supplied) AS s FROM area_monthly_supply GROUP BY area_id),
con AS (
  SELECT c.area_id, SUM(r.units) AS u
  FROM r JOIN service_connection c ON r.connection_id = c.connection_id GROUP BY c.area_id
)
SELECT a.area_id, a.zone, a.city,
       CAST(COALESCE(sup.s, 0) AS DOUBLE) AS units_supplied,
       CAST(COALESCE(con.u, 0) AS DOUBLE) AS units_consumed,
       CAST(COALESCE(sup.s, 0) - COALESCE(con.u, 0) AS DOUBLE) AS power_loss
FROM distribution_area a LEFT JOIN sup ON sup.area_id = a.area_id
LEFT JOIN con ON con.area_id = a.area_id
"""


def chart_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-area supply, consumption and share of all consumption, for charts."""
    return C.chart_series(power_loss_total(spark, tables_dir))


CHART_SERIES_SQL = f"""
WITH t AS ({POWER_LOSS_TOTAL_SQL})
SELECT area_id, zone, units_supplied, units_consumed,
       CASE WHEN SUM(units_consumed) OVER () <> 0
            THEN units_consumed / SUM(units_consumed) OVER () END AS consumed_share
FROM t
"""


def area_month_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per area and month of 2023-2025: supply, consumption, loss, billed and collected."""
    t = Tables(spark, tables_dir)
    return C.area_month_scorecard(
        t.distribution_area,
        t.area_monthly_supply,
        t.service_connection,
        canonical_readings(t.meter_reading),
        t.bill,
    )


AREA_MONTH_SCORECARD_SQL = f"""
WITH {CANONICAL_READINGS_SQL},
months AS (
  SELECT strftime(d, '%Y-%m') AS month
  FROM range(DATE '2023-01-01', DATE '2026-01-01', INTERVAL 1 MONTH) t(d)
),
sup AS (
  SELECT area_id, supply_month, units_supplied FROM (
    SELECT *, row_number() OVER (PARTITION BY area_id, supply_month
                                 ORDER BY recorded_at DESC, supply_id DESC) AS rn
    FROM area_monthly_supply) WHERE rn = 1
),
con AS (
  SELECT c.area_id, r.billing_month, SUM(r.units) AS consumed
  FROM r JOIN service_connection c ON r.connection_id = c.connection_id
  GROUP BY c.area_id, r.billing_month
),
bil AS (
  SELECT c.area_id, b.billing_month, SUM(b.amount) AS billed,
         SUM(CASE WHEN b.payment_status = 'Paid' THEN b.amount END) AS collected
  FROM bill b JOIN service_connection c ON b.connection_id = c.connection_id
  GROUP BY c.area_id, b.billing_month
)
SELECT a.area_id, m.month,
       CAST(sup.units_supplied AS DECIMAL(18,3)) AS supplied,
       CAST(COALESCE(con.consumed, 0) AS DECIMAL(18,3)) AS consumed,
       CAST(sup.units_supplied - COALESCE(con.consumed, 0) AS DECIMAL(18,3)) AS loss,
       CAST(COALESCE(bil.billed, 0) AS DECIMAL(18,2)) AS billed,
       CAST(COALESCE(bil.collected, 0) AS DECIMAL(18,2)) AS collected
FROM distribution_area a CROSS JOIN months m
LEFT JOIN sup ON sup.area_id = a.area_id AND sup.supply_month = m.month
LEFT JOIN con ON con.area_id = a.area_id AND con.billing_month = m.month
LEFT JOIN bil ON bil.area_id = a.area_id AND bil.billing_month = m.month
"""


def consumption_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consumers ranked by total units, ties sharing a rank."""
    t = Tables(spark, tables_dir)
    return C.consumption_rank(canonical_readings(t.meter_reading), t.service_connection, t.consumer)


CONSUMPTION_RANK_SQL = f"""
WITH {CANONICAL_READINGS_SQL},
tot AS (
  SELECT p.consumer_id, p.full_name, SUM(r.units) AS total_units
  FROM consumer p JOIN service_connection c ON c.consumer_id = p.consumer_id
  JOIN r ON r.connection_id = c.connection_id
  GROUP BY p.consumer_id, p.full_name
)
SELECT consumer_id, full_name, CAST(total_units AS DECIMAL(18,3)) AS total_units,
       CAST(rank() OVER (ORDER BY total_units DESC) AS BIGINT) AS consumption_rank
FROM tot
"""


def month_over_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each reading's change in units against the connection's previous reading."""
    t = Tables(spark, tables_dir)
    return C.month_over_month(canonical_readings(t.meter_reading))


MONTH_OVER_MONTH_SQL = f"""
WITH {CANONICAL_READINGS_SQL}
SELECT reading_id, connection_id, billing_month, CAST(units AS DECIMAL(14,3)) AS units,
  CAST(lag(units) OVER w AS DECIMAL(14,3)) AS prev_month_units,
  CAST(units - lag(units) OVER w AS DECIMAL(15,3)) AS change_in_units
FROM r WINDOW w AS (PARTITION BY connection_id ORDER BY billing_month COLLATE "C")
"""


def latest_reading(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each connection's reading with the greatest month text."""
    t = Tables(spark, tables_dir)
    return C.latest_reading(canonical_readings(t.meter_reading))


LATEST_READING_SQL = f"""
WITH {CANONICAL_READINGS_SQL}
SELECT reading_id, connection_id, billing_month, current_reading,
       CAST(units AS DECIMAL(14,3)) AS units
FROM (SELECT *, row_number() OVER (PARTITION BY connection_id
                                   ORDER BY billing_month COLLATE "C" DESC) AS k FROM r)
WHERE k = 1
"""


def last_reading_or_default(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every connection's newest reading by id, or defaults when it has none."""
    t = Tables(spark, tables_dir)
    return C.last_reading_or_default(t.service_connection, t.meter_reading)


LAST_READING_OR_DEFAULT_SQL = """
WITH last AS (
  SELECT connection_id, current_reading, billing_month FROM (
    SELECT *, row_number() OVER (PARTITION BY connection_id ORDER BY reading_id DESC) AS k
    FROM meter_reading) WHERE k = 1
)
SELECT c.connection_id, COALESCE(l.current_reading, CAST(0 AS DECIMAL(14,3))) AS last_current,
       COALESCE(l.billing_month, 'None') AS last_month
FROM service_connection c LEFT JOIN last l ON l.connection_id = c.connection_id
"""


def reading_consumer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Canonical readings with their connection's consumer."""
    t = Tables(spark, tables_dir)
    return C.reading_consumer(canonical_readings(t.meter_reading), t.service_connection, t.consumer)


READING_CONSUMER_SQL = f"""
WITH {CANONICAL_READINGS_SQL}
SELECT r.reading_id, r.connection_id, c.consumer_id, p.full_name, r.billing_month,
       r.previous_reading, r.current_reading, CAST(r.units AS DECIMAL(14,3)) AS units
FROM r JOIN service_connection c ON r.connection_id = c.connection_id
       JOIN consumer p ON p.consumer_id = c.consumer_id
"""


def consumption_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of units per connection type and month."""
    t = Tables(spark, tables_dir)
    return C.consumption_quantiles(canonical_readings(t.meter_reading), t.service_connection)


def approx_distinct_consumers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct consumers with a 2025 reading, per area."""
    t = Tables(spark, tables_dir)
    return C.approx_distinct_consumers(t.meter_reading, t.service_connection)


def supply_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Supply per area and month, keeping the latest recorded figure."""
    t = Tables(spark, tables_dir)
    return C.latest_supply(t.area_monthly_supply)


def run_supply_upsert(spark: SparkSession, tables_dir: str, out_dir: str, run_id: str = "supply") -> str:
    """Publish the supply table with one row per area and month."""
    t = Tables(spark, tables_dir, out_dir)
    merged = C.latest_supply(t.area_monthly_supply)
    return write_snapshot(spark, {"area_monthly_supply": merged}, out_dir, run_id, protect=(tables_dir,), based_on=t.version)


SUPPLY_UPSERT_SQL = """
SELECT area_id, supply_month, supply_id, units_supplied, recorded_at FROM (
  SELECT *, row_number() OVER (PARTITION BY area_id, supply_month
                               ORDER BY recorded_at DESC, supply_id DESC) AS k
  FROM area_monthly_supply) WHERE k = 1
"""


def area_loss_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loss percentage per area and month and its change from the previous month."""
    t = Tables(spark, tables_dir)
    return C.area_loss_trend(
        t.area_monthly_supply, t.distribution_area, t.service_connection, canonical_readings(t.meter_reading)
    )


AREA_LOSS_TREND_SQL = f"""
WITH {CANONICAL_READINGS_SQL},
sup AS (
  SELECT area_id, supply_month AS month, units_supplied FROM (
    SELECT *, row_number() OVER (PARTITION BY area_id, supply_month
                                 ORDER BY recorded_at DESC, supply_id DESC) AS k
    FROM area_monthly_supply) WHERE k = 1
),
con AS (
  SELECT c.area_id, r.billing_month AS month, SUM(r.units) AS consumed
  FROM r JOIN service_connection c ON r.connection_id = c.connection_id GROUP BY 1, 2
),
x AS (
  SELECT sup.area_id, sup.month, CAST(sup.units_supplied AS DECIMAL(18,3)) AS units_supplied,
    CAST(COALESCE(con.consumed, 0) AS DECIMAL(18,3)) AS units_consumed,
    CASE WHEN sup.units_supplied <> 0 THEN CAST(ROUND(
      CAST(sup.units_supplied - COALESCE(con.consumed, 0) AS DOUBLE) * 100 / CAST(sup.units_supplied AS DOUBLE), 2)
      AS DECIMAL(18,2)) END AS loss_percentage
  FROM sup JOIN distribution_area a ON a.area_id = sup.area_id
  LEFT JOIN con ON con.area_id = sup.area_id AND con.month = sup.month
)
SELECT x.*, CAST(x.loss_percentage - before_.loss_percentage AS DECIMAL(18,2)) AS change_in_loss_percentage
FROM x LEFT JOIN x AS before_ ON before_.area_id = x.area_id
  AND before_.month = strftime(CAST(x.month || '-01' AS DATE) - INTERVAL 1 MONTH, '%Y-%m')
"""


def reading_capture_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days between the end of a billing month and the capture of its reading, per area and month."""
    t = Tables(spark, tables_dir)
    return C.reading_capture_delay(canonical_readings(t.meter_reading), t.service_connection)


READING_CAPTURE_DELAY_SQL = f"""
WITH {CANONICAL_READINGS_SQL},
x AS (
  SELECT c.area_id, r.billing_month,
    date_diff('day', last_day(CAST(r.billing_month || '-01' AS DATE)), CAST(r.captured_at AS DATE)) AS d
  FROM r JOIN service_connection c ON c.connection_id = r.connection_id
  WHERE regexp_full_match(r.billing_month, '[0-9]{{4}}-(0[1-9]|1[0-2])')
)
SELECT area_id, billing_month, COUNT(*) AS readings, AVG(d) AS avg_delay_days, MAX(d) AS max_delay_days,
  COUNT(CASE WHEN d > 20 THEN 1 END) AS late_readings,
  COUNT(CASE WHEN d > 20 THEN 1 END) / COUNT(*) AS late_share
FROM x GROUP BY area_id, billing_month
"""


def connection_load_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Declared load of every connection against the power its busiest month needs."""
    t = Tables(spark, tables_dir)
    return C.connection_load_audit(t.service_connection, t.meter_reading)


CONNECTION_LOAD_AUDIT_SQL = r"""
WITH k AS (
  SELECT *, row_number() OVER (PARTITION BY connection_id, billing_month ORDER BY reading_id DESC) AS n
  FROM meter_reading WHERE regexp_full_match(billing_month, '[0-9]{4}-(0[1-9]|1[0-2])') AND billing_month <= '2026-01'
),
m AS (
  SELECT *, CAST(left(billing_month, 4) AS INT) * 12 + CAST(right(billing_month, 2) AS INT) AS number FROM k WHERE n = 1
),
u AS (
  SELECT connection_id, billing_month, CAST(current_reading - previous_reading AS DOUBLE)
    / COALESCE(number - lag(number) OVER (PARTITION BY connection_id ORDER BY number), 1) AS units FROM m
),
p AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY connection_id ORDER BY units DESC, billing_month) AS n FROM u)
  WHERE n = 1
),
c AS (
  SELECT connection_id, TRY_CAST(nullif(regexp_extract(lower(load_assign), '^\s*([0-9]+(\.[0-9]+)?)\s*kw\s*$', 1), '') AS DOUBLE)
    AS declared_kw FROM service_connection
)
SELECT c.connection_id, declared_kw, p.units AS peak_units, p.billing_month AS peak_month,
  p.units / nullif(declared_kw * 744, 0) AS load_ratio, p.units / nullif(declared_kw * 744, 0) > 1 AS under_declared
FROM c LEFT JOIN p ON p.connection_id = c.connection_id
"""


def tamper_watchlist(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connections whose corrected readings show signs of tampering, with the signs counted."""
    t = Tables(spark, tables_dir)
    return C.tamper_watchlist(t.service_connection, t.meter_reading)


TAMPER_WATCHLIST_SQL = """
WITH k AS (
  SELECT *, row_number() OVER (PARTITION BY connection_id, billing_month ORDER BY reading_id DESC) AS n,
    CAST(left(billing_month, 4) AS INT) * 12 + CAST(right(billing_month, 2) AS INT) AS number
  FROM meter_reading WHERE regexp_full_match(billing_month, '[0-9]{4}-(0[1-9]|1[0-2])') AND billing_month <= '2026-01'
),
m AS (
  SELECT *, lag(current_reading) OVER w AS ended, CAST(current_reading - previous_reading AS DOUBLE) / COALESCE(number - lag(number) OVER w, 1) AS monthly
  FROM k WHERE n = 1 WINDOW w AS (PARTITION BY connection_id ORDER BY number)
),
u AS (
  SELECT *, CASE WHEN count(*) OVER six = 6 THEN avg(monthly) OVER six END AS usual
  FROM m WINDOW six AS (PARTITION BY connection_id ORDER BY number ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING)
),
s AS (
  SELECT *, current_reading < previous_reading AS backward, COALESCE(abs(previous_reading - ended) > 300, false) AS broken,
    COALESCE(monthly >= 0 AND monthly < usual * 0.1, false) AS dropped FROM u
)
SELECT s.connection_id, c.area_id, count(*) FILTER (backward) AS backward, count(*) FILTER (broken) AS broken,
  count(*) FILTER (dropped) AS drops, max(billing_month) AS last_month
FROM s JOIN service_connection c ON c.connection_id = s.connection_id WHERE backward OR broken OR dropped GROUP BY ALL
"""


PUBLISHED_AT = dt.datetime(2025, 12, 1)
PUBLISHED_MONTHS = ("2023-01", "2025-10")


def loss_restatement(spark: SparkSession, tables_dir: str, published_at=PUBLISHED_AT) -> DataFrame:
    """Areas and months whose supply or consumption changed since the figures known at ``published_at``."""
    t = Tables(spark, tables_dir)
    known = wall_clock_literal(published_at)
    return L.loss_restatement(t.distribution_area, t.area_monthly_supply, t.service_connection, t.meter_reading, known, PUBLISHED_MONTHS)


LOSS_RESTATEMENT_SQL = """
WITH v AS (SELECT unnest([TIMESTAMP '2025-12-01', TIMESTAMP '9999-01-01']) AS known),
r AS (
  SELECT known, connection_id, billing_month AS month, arg_max(current_reading - previous_reading, reading_id) AS units
  FROM v JOIN meter_reading ON captured_at < known GROUP BY ALL
),
u AS (SELECT known, area_id, month, sum(units) AS consumed FROM r JOIN service_connection USING (connection_id) GROUP BY ALL),
s AS (
  SELECT known, area_id, supply_month AS month, arg_max(units_supplied, (recorded_at, supply_id)) AS supplied
  FROM v JOIN area_monthly_supply ON recorded_at < known GROUP BY ALL
),
f AS (
  SELECT known, area_id, month, supplied, COALESCE(consumed, 0) AS consumed FROM v CROSS JOIN (SELECT DISTINCT area_id FROM distribution_area)
  CROSS JOIN (SELECT DISTINCT month FROM u UNION SELECT month FROM s) LEFT JOIN s USING (known, area_id, month) LEFT JOIN u USING (known, area_id, month)
)
SELECT a.area_id, a.month, CAST(a.supplied AS DECIMAL(18,3)) AS supplied_before, CAST(b.supplied AS DECIMAL(18,3)) AS supplied_after,
  CAST(a.consumed AS DECIMAL(18,3)) AS consumed_before, CAST(b.consumed AS DECIMAL(18,3)) AS consumed_after,
  CAST((b.supplied - b.consumed) - (a.supplied - a.consumed) AS DECIMAL(18,3)) AS loss_change
FROM f a JOIN f b ON b.area_id = a.area_id AND b.month = a.month AND b.known > a.known
WHERE a.month BETWEEN '2023-01' AND '2025-10' AND (a.supplied IS DISTINCT FROM b.supplied OR a.consumed <> b.consumed)
"""


def run_loss_restatement(spark: SparkSession, tables_dir: str, out_dir: str, run_id: str = "losses") -> str:
    """Bring the published supply and consumption of each area and month up to date, with a list of what changed.

    The first run publishes all figures; later ones add only the differences that new,
    corrected and deleted readings make.
    """
    t = Tables(spark, tables_dir, out_dir)
    before = [newest(spark, out_dir, name, schema) for name, schema in (("loss_figure", L.FIGURES_SCHEMA), ("counted_reading", L.COUNTED_SCHEMA))]
    if any(table is None for table in before):
        before = [spark.createDataFrame([], schema) for schema in (L.FIGURES_SCHEMA, L.COUNTED_SCHEMA)]
    figures, counted, changes = L.restate(*before, t.distribution_area, t.area_monthly_supply, t.service_connection, t.meter_reading)
    frames = {"loss_figure": figures, "counted_reading": counted, "loss_restatement": changes}
    return write_snapshot(spark, frames, out_dir, run_id, protect=(tables_dir,), based_on=t.version)
