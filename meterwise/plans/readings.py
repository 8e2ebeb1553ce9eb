"""Reading intake jobs: admission, continuity, onboarding and deletion."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwise.functions.readings import canonical_readings
from meterwise.functions.rules import wall_clock_literal
from meterwise.operators import continuity as K
from meterwise.operators.uploads import admit_uploads
from meterwise.plans.consumption import CANONICAL_READINGS_SQL
from meterwise.sources.snapshots import newest, write_snapshot
from meterwise.sources.tables import Tables

INTAKE_AS_OF = dt.date(2026, 1, 20)


def continuity_accept(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each reading accepted or rejected against the connection's last accepted reading."""
    return K.continuity_accept(Tables(spark, tables_dir).meter_reading)


# A row-by-row walk over each connection's readings in reading_id order.
CONTINUITY_ACCEPT_SQL = """
WITH RECURSIVE d AS (SELECT DISTINCT * FROM meter_reading WHERE billing_month NOT LIKE '%-Base'),
n AS (SELECT *, row_number() OVER (PARTITION BY connection_id ORDER BY reading_id) AS k FROM d),
walk(connection_id, k, last, reading_id, reason) AS (
  SELECT DISTINCT connection_id, 0, CAST(NULL AS DECIMAL(14,3)), CAST(NULL AS BIGINT), CAST(NULL AS VARCHAR)
  FROM n
  UNION ALL
  SELECT n.connection_id, n.k,
    CASE WHEN (w.last IS NULL OR n.previous_reading = w.last)
              AND n.current_reading >= n.previous_reading THEN n.current_reading ELSE w.last END,
    n.reading_id,
    CASE WHEN w.last IS NOT NULL AND n.previous_reading <> w.last THEN 'gap'
         WHEN n.current_reading < n.previous_reading THEN 'decrease' END
  FROM walk w JOIN n ON n.connection_id = w.connection_id AND n.k = w.k + 1
)
SELECT n.reading_id, n.connection_id, w.reason IS NULL AS accepted, w.reason,
  CASE WHEN w.reason IS NULL THEN CAST(n.current_reading - n.previous_reading AS DECIMAL(14,3)) END AS units
FROM walk w JOIN n ON n.connection_id = w.connection_id AND n.k = w.k
"""


def continuity_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Breaks in stored readings: gaps in the chain and meters running backwards."""
    return K.continuity_gaps(canonical_readings(Tables(spark, tables_dir).meter_reading))


CONTINUITY_GAPS_SQL = f"""
WITH {CANONICAL_READINGS_SQL},
m AS (
  SELECT *, lag(current_reading) OVER (PARTITION BY connection_id ORDER BY billing_month) AS prior_current
  FROM r WHERE regexp_full_match(billing_month, '[0-9]{{4}}-(0[1-9]|1[0-2])')
)
SELECT reading_id, connection_id, billing_month, 'gap' AS problem, previous_reading, prior_current,
       current_reading
FROM m WHERE prior_current IS NOT NULL AND previous_reading <> prior_current
UNION ALL
SELECT reading_id, connection_id, billing_month, 'decrease', previous_reading, prior_current, current_reading
FROM m WHERE current_reading < previous_reading
"""


def reading_admission(spark: SparkSession, tables_dir: str, as_of=INTAKE_AS_OF) -> DataFrame:
    """Readings screened for month, connection and duplicate rules."""
    t = Tables(spark, tables_dir)
    return K.reading_admission(t.meter_reading, t.service_connection, as_of)


# Stateless admission reasons of each distinct reading (before continuity).
SCREENED_READINGS_SQL = """
d AS (SELECT DISTINCT * FROM meter_reading),
s AS (
  SELECT d.*,
    CASE WHEN NOT regexp_full_match(d.billing_month, '[0-9]{4}-(0[1-9]|1[0-2])') THEN 'bad_month'
         WHEN d.billing_month > '2026-01' THEN 'future_month'
         WHEN c.connection_id IS NULL THEN 'unknown_connection'
         WHEN c.status <> 'Active' THEN 'inactive_connection' END AS pre
  FROM d LEFT JOIN service_connection c ON c.connection_id = d.connection_id
)"""

READING_ADMISSION_SQL = f"""
WITH {SCREENED_READINGS_SQL},
x AS (
  SELECT *, CASE WHEN billing_month LIKE '%-Base' THEN 'baseline'
                 WHEN pre IS NOT NULL THEN pre
                 WHEN row_number() OVER (PARTITION BY connection_id, billing_month, pre IS NULL
                                         ORDER BY reading_id) > 1 THEN 'duplicate_month' END AS reason
  FROM s
)
SELECT reading_id, connection_id, billing_month, reason IS NULL AS admitted, reason FROM x
"""


def reading_intake(spark: SparkSession, tables_dir: str, as_of=INTAKE_AS_OF) -> DataFrame:
    """Readings admitted and checked for continuity, with the reason of each rejection."""
    t = Tables(spark, tables_dir)
    return K.reading_intake(t.meter_reading, t.service_connection, as_of)


READING_INTAKE_SQL = f"""
WITH RECURSIVE {SCREENED_READINGS_SQL},
n AS (SELECT *, row_number() OVER (PARTITION BY connection_id ORDER BY reading_id) AS k
      FROM s WHERE billing_month NOT LIKE '%-Base'),
walk(connection_id, k, last, months, reason) AS (
  SELECT DISTINCT connection_id, 0, CAST(NULL AS DECIMAL(14,3)), CAST([] AS VARCHAR[]),
         CAST(NULL AS VARCHAR)
  FROM n
  UNION ALL
  SELECT n.connection_id, n.k,
    CASE WHEN x.reason IS NULL THEN n.current_reading ELSE w.last END,
    CASE WHEN x.reason IS NULL THEN list_append(w.months, n.billing_month) ELSE w.months END,
    x.reason
  FROM walk w JOIN n ON n.connection_id = w.connection_id AND n.k = w.k + 1,
  LATERAL (SELECT CASE
      WHEN n.pre IS NOT NULL THEN n.pre
      WHEN w.last IS NOT NULL AND n.previous_reading <> w.last THEN 'gap'
      WHEN n.current_reading < n.previous_reading THEN 'decrease'
      WHEN n.previous_reading < 0 THEN 'negative'
      WHEN list_contains(w.months, n.billing_month) THEN 'duplicate_month' END AS reason) x
)
SELECT n.reading_id, n.connection_id, n.billing_month, n.previous_reading, n.current_reading,
  CASE WHEN w.reason IS NULL THEN CAST(n.current_reading - n.previous_reading AS DECIMAL(14,3)) END AS units,
  n.captured_at, w.reason IS NULL AS accepted, w.reason
FROM walk w JOIN n ON n.connection_id = w.connection_id AND n.k = w.k
"""


ACCEPTED_SCHEMA = (
    "reading_id bigint, connection_id bigint, previous_reading decimal(14,3), current_reading decimal(14,3), "
    "units decimal(14,3), captured_at timestamp_ntz, billing_month string"
)
QUARANTINE_SCHEMA = (
    "reading_id bigint, connection_id bigint, billing_month string, previous_reading decimal(14,3), "
    "current_reading decimal(14,3), captured_at timestamp_ntz, reason string"
)


def run_reading_intake(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str,
    as_of=INTAKE_AS_OF,
    run_id: str | None = None,
) -> str:
    """Admit readings that no earlier run has judged; publish all accepted and quarantined ones together.

    New readings go on from each connection's last accepted one, so the stored
    history is not judged again, and a run without new readings adds nothing.
    """
    t = Tables(spark, tables_dir, out_dir)
    accepted = newest(spark, out_dir, "accepted_reading", ACCEPTED_SCHEMA)
    rejected = newest(spark, out_dir, "reading_quarantine", QUARANTINE_SCHEMA)
    if accepted is None or rejected is None:
        accepted = spark.createDataFrame([], ACCEPTED_SCHEMA)
        rejected = spark.createDataFrame([], QUARANTINE_SCHEMA)
    judged = accepted.select("reading_id").unionByName(rejected.select("reading_id"))
    feed = t.meter_reading.join(judged, "reading_id", "left_anti")
    decided = K.admit_new_readings(feed, K.accepted_state(accepted), t.service_connection, as_of)
    return write_snapshot(
        spark,
        {
            "accepted_reading": accepted.unionByName(decided.where("accepted").select(*accepted.columns)),
            "reading_quarantine": rejected.unionByName(decided.where("not accepted").select(*rejected.columns)),
        },
        out_dir,
        run_id or f"intake-{as_of}",
        partition_by={"accepted_reading": ["billing_month"]},
        protect=(tables_dir,),
        based_on=t.version,
    )


FEED_START = dt.datetime(2025, 12, 1)


def new_reading_intake(spark: SparkSession, tables_dir: str, as_of=INTAKE_AS_OF, feed_start=FEED_START) -> DataFrame:
    """Readings captured since ``feed_start``, admitted against what the accepted ones before them left."""
    t = Tables(spark, tables_dir)
    is_new = F.col("captured_at") >= wall_clock_literal(feed_start)
    stored = K.reading_intake(t.meter_reading.where(~is_new), t.service_connection, as_of).where("accepted")
    decided = K.admit_new_readings(t.meter_reading.where(is_new), K.accepted_state(stored), t.service_connection, as_of)
    return decided.select("reading_id", "connection_id", "billing_month", "last_reading", "accepted", "reason", "units")


# The same walk over all readings: judging the stored ones first gives the same state as judging them together,
# if ids follow capture order; the order below makes sure of it.
NEW_READING_INTAKE_SQL = """
WITH RECURSIVE d AS (SELECT DISTINCT * FROM meter_reading WHERE billing_month NOT LIKE '%-Base'),
s AS (
  SELECT d.*, d.captured_at >= TIMESTAMP '2025-12-01' AS is_new,
    CASE WHEN NOT regexp_full_match(d.billing_month, '[0-9]{4}-(0[1-9]|1[0-2])') THEN 'bad_month'
         WHEN d.billing_month > '2026-01' THEN 'future_month'
         WHEN c.connection_id IS NULL THEN 'unknown_connection'
         WHEN c.status <> 'Active' THEN 'inactive_connection' END AS pre
  FROM d LEFT JOIN service_connection c ON c.connection_id = d.connection_id
),
n AS (SELECT *, row_number() OVER (PARTITION BY connection_id ORDER BY is_new, reading_id) AS k FROM s),
walk(connection_id, k, before_, last, months, reason) AS (
  SELECT DISTINCT connection_id, 0, CAST(NULL AS DECIMAL(14,3)), CAST(NULL AS DECIMAL(14,3)), CAST([] AS VARCHAR[]),
         CAST(NULL AS VARCHAR)
  FROM n
  UNION ALL
  SELECT n.connection_id, n.k, w.last,
    CASE WHEN x.reason IS NULL THEN n.current_reading ELSE w.last END,
    CASE WHEN x.reason IS NULL THEN list_append(w.months, n.billing_month) ELSE w.months END,
    x.reason
  FROM walk w JOIN n ON n.connection_id = w.connection_id AND n.k = w.k + 1,
  LATERAL (SELECT CASE
      WHEN n.pre IS NOT NULL THEN n.pre
      WHEN w.last IS NOT NULL AND n.previous_reading <> w.last THEN 'gap'
      WHEN n.current_reading < n.previous_reading THEN 'decrease'
      WHEN n.previous_reading < 0 THEN 'negative'
      WHEN list_contains(w.months, n.billing_month) THEN 'duplicate_month' END AS reason) x
)
SELECT n.reading_id, n.connection_id, n.billing_month, w.before_ AS last_reading, w.reason IS NULL AS accepted, w.reason,
  CASE WHEN w.reason IS NULL THEN CAST(n.current_reading - n.previous_reading AS DECIMAL(14,3)) END AS units
FROM walk w JOIN n ON n.connection_id = w.connection_id AND n.k = w.k WHERE n.is_new
"""


REJECTED_UPLOAD_SCHEMA = (
    "file string, reading_id bigint, connection_id bigint, billing_month string, "
    "previous_reading decimal(14,3), current_reading decimal(14,3), reason string"
)


def _uploads(t: Tables, is_new: Column) -> DataFrame:
    """New readings in files as field offices upload them: one for each day and area."""
    areas = t.service_connection.select("connection_id", "area_id")
    area = F.coalesce(F.lpad(F.col("area_id").cast("string"), 12, "0"), F.lit("unknown"))
    file = F.concat_ws("/", F.date_format("captured_at", "yyyy-MM-dd"), area)
    return t.meter_reading.where(is_new).join(areas, "connection_id", "left").withColumn("file", file).drop("area_id")


def bulk_reading_upload(spark: SparkSession, tables_dir: str, as_of=INTAKE_AS_OF, feed_start=FEED_START) -> DataFrame:
    """Files of readings uploaded since ``feed_start``, each admitted or rejected as a whole."""
    t = Tables(spark, tables_dir)
    is_new = F.col("captured_at") >= wall_clock_literal(feed_start)
    stored = K.reading_intake(t.meter_reading.where(~is_new), t.service_connection, as_of).where("accepted")
    return admit_uploads(_uploads(t, is_new), K.accepted_state(stored), t.service_connection, as_of)


def run_bulk_reading_upload(
    spark: SparkSession, tables_dir: str, out_dir: str, as_of=INTAKE_AS_OF, run_id: str | None = None
) -> str:
    """Admit files with readings that no earlier run has judged; publish all accepted readings and rejected files together.

    A rejected file comes back as a new upload, with new reading ids.
    """
    t = Tables(spark, tables_dir, out_dir)
    accepted = newest(spark, out_dir, "accepted_reading", ACCEPTED_SCHEMA)
    rejected = newest(spark, out_dir, "rejected_upload", REJECTED_UPLOAD_SCHEMA)
    if accepted is None or rejected is None:
        accepted = spark.createDataFrame([], ACCEPTED_SCHEMA)
        rejected = spark.createDataFrame([], REJECTED_UPLOAD_SCHEMA)
    known = accepted.select("reading_id").unionByName(rejected.select("reading_id"))
    feed = _uploads(t, F.lit(True)).join(known, "reading_id", "left_anti")
    judged = admit_uploads(feed, K.accepted_state(accepted), t.service_connection, as_of)
    added = judged.where("accepted").join(feed.select("reading_id", "captured_at").distinct(), "reading_id")
    added = added.withColumn("units", (F.col("current_reading") - F.col("previous_reading")).cast("decimal(14,3)"))
    return write_snapshot(
        spark,
        {
            "accepted_reading": accepted.unionByName(added.select(*accepted.columns)),
            "rejected_upload": rejected.unionByName(judged.where("not accepted").drop("accepted")),
        },
        out_dir,
        run_id or f"uploads-{as_of}",
        partition_by={"accepted_reading": ["billing_month"]},
        protect=(tables_dir,),
        based_on=t.version,
    )


def connection_onboarding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Baseline zero readings for connections that have none."""
    t = Tables(spark, tables_dir)
    return K.baseline_readings(t.service_connection, t.meter_reading)


CONNECTION_ONBOARDING_SQL = """
SELECT connection_id, strftime(installation_date, '%Y-%m') || '-Base' AS billing_month,
  CAST(0 AS DECIMAL(14,3)) AS previous_reading, CAST(0 AS DECIMAL(14,3)) AS current_reading,
  CAST(0 AS DECIMAL(14,3)) AS units_consumed
FROM service_connection c
WHERE NOT EXISTS (SELECT 1 FROM meter_reading r WHERE r.connection_id = c.connection_id)
"""


def run_connection_onboarding(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str,
    captured_at: dt.datetime,
    run_id: str = "onboarding",
) -> str:
    """Append the baseline rows to the reading table with fresh reading ids.

    New ids continue after the largest existing id in connection order: the
    offset is a one-row aggregate, the order a global row number computed
    bucket by bucket.
    """
    from meterwise.operators.ranking import row_position

    t = Tables(spark, tables_dir, out_dir)
    base = K.baseline_readings(t.service_connection, t.meter_reading)
    top = t.meter_reading.agg(F.coalesce(F.max("reading_id"), F.lit(0)).alias("_top"))
    numbered = row_position(base, F.col("connection_id").cast("double"), [F.col("connection_id")], "_pos")
    new_rows = numbered.crossJoin(F.broadcast(top)).select(
        (F.col("_top") + F.col("_pos")).alias("reading_id"),
        "connection_id",
        "billing_month",
        "previous_reading",
        "current_reading",
        "units_consumed",
        wall_clock_literal(captured_at).alias("captured_at"),
    )
    readings = t.meter_reading.unionByName(new_rows)
    return write_snapshot(spark, {"meter_reading": readings}, out_dir, run_id, protect=(tables_dir,), based_on=t.version)


DELETION_MONTH = "2023-01"


def reading_deletion(spark: SparkSession, tables_dir: str, month: str = DELETION_MONTH) -> DataFrame:
    """Readings of 2023-01 and their bills, as deleted."""
    t = Tables(spark, tables_dir)
    _, _, log = K.delete_readings(
        t.meter_reading, t.bill, K.readings_of_month(t.meter_reading, month)
    )
    return log


READING_DELETION_SQL = """
SELECT DISTINCT 'meter_reading' AS table_name, reading_id AS row_id FROM meter_reading
WHERE billing_month = '2023-01'
UNION ALL
SELECT 'bill', b.bill_id FROM bill b
WHERE EXISTS (SELECT 1 FROM meter_reading r WHERE r.billing_month = '2023-01'
              AND r.connection_id = b.connection_id AND r.billing_month = b.billing_month)
"""


def run_reading_deletion(
    spark: SparkSession, tables_dir: str, out_dir: str, month: str = DELETION_MONTH, run_id: str | None = None
) -> str:
    """Publish readings and bills without the deleted month, and the deletion log."""
    t = Tables(spark, tables_dir, out_dir)
    readings, bills, log = K.delete_readings(
        t.meter_reading, t.bill, K.readings_of_month(t.meter_reading, month)
    )
    return write_snapshot(
        spark,
        {"meter_reading": readings, "bill": bills, "deletion_log": log},
        out_dir,
        run_id or f"delete-{month}",
        protect=(tables_dir,),
        based_on=t.version,
    )
