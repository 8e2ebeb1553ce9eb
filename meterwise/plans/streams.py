"""Streaming jobs run over a tables folder.

Each job reads its event table as a stream (the Parquet file of the table is
the stream's only file here; in production the same code reads a landing
folder or a message bus), runs until the available input is processed
(``availableNow``), and returns the result the sink holds at that point.
Sinks and checkpoints go to a fresh folder under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwise.plans.billing import TELESCOPIC_BILL_SQL
from meterwise.plans.readings import CONTINUITY_ACCEPT_SQL
from meterwise.plans.tickets import TICKET_STATUS_REBUILD_SQL
from meterwise.session import scratch_dir
from meterwise.sources.tables import Tables, table_path
from meterwise.streaming import overdue as O
from meterwise.streaming import streams as S


def _table_glob(tables_dir: str, name: str) -> str:
    # A file stream source lists a folder or a glob; the bracket makes the
    # single table file a one-file glob.
    path = table_path(tables_dir, name)
    return path[:-1] + "[" + path[-1] + "]"


def stream_billing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bills of the reading stream, once per connection and month."""
    t = Tables(spark, tables_dir)
    run = scratch_dir(spark, "stream-billing")
    readings = S.stream_table(spark, _table_glob(tables_dir, "meter_reading"), "meter_reading")
    S.start_billing(readings, t.service_connection, t.tariff_slab, run, f"{run}/checkpoint").awaitTermination()
    return S.read_bills(spark, run).select(
        "reading_id", "connection_id", "billing_month", "units", "slab_id", "amount", "unbilled_units",
        "due_date", "reason",
    )


STREAM_BILLING_SQL = f"""
WITH tb AS ({TELESCOPIC_BILL_SQL})
SELECT tb.reading_id, tb.connection_id, tb.billing_month, tb.units, tb.slab_id, tb.amount, tb.unbilled_units,
  CASE WHEN regexp_full_match(tb.billing_month, '[0-9]{{4}}-(0[1-9]|1[0-2])')
       THEN CAST(CAST(tb.billing_month || '-01' AS DATE) + INTERVAL 1 MONTH + INTERVAL 14 DAY AS DATE) END
    AS due_date,
  tb.reason
FROM tb
"""


def stream_continuity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Continuity decisions of the reading stream with per-connection state."""
    run = scratch_dir(spark, "stream-continuity")
    readings = S.stream_table(spark, _table_glob(tables_dir, "meter_reading"), "meter_reading")
    S.start_continuity(readings, run, f"{run}/checkpoint").awaitTermination()
    return S.read_continuity(spark, run)


STREAM_CONTINUITY_SQL = CONTINUITY_ACCEPT_SQL


def stream_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payments applied from the event stream, first payment per bill."""
    t = Tables(spark, tables_dir)
    run = scratch_dir(spark, "stream-payments")
    events = S.stream_table(spark, _table_glob(tables_dir, "bill_event"), "bill_event")
    S.start_payments(events, run, f"{run}/checkpoint").awaitTermination()
    S.write_payment_rejects(spark, run, t.bill_event, t.bill)
    return S.applied_payments(spark, run, t.bill)


STREAM_PAYMENTS_SQL = """
WITH ev AS (SELECT DISTINCT * FROM bill_event WHERE event_type = 'pay'),
first_ AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY bill_id ORDER BY event_at, event_id) AS k
                 FROM ev) WHERE k = 1
)
SELECT f.bill_id, f.event_id, f.event_at AS paid_on, f.payment_method
FROM first_ f JOIN bill b ON b.bill_id = f.bill_id WHERE b.payment_status <> 'Paid'
"""


def stream_ticket_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ticket status kept current from the reply and status-change streams."""
    t = Tables(spark, tables_dir)
    run = scratch_dir(spark, "stream-tickets")
    replies = S.stream_table(spark, _table_glob(tables_dir, "ticket_reply"), "ticket_reply")
    changes = S.stream_table(spark, _table_glob(tables_dir, "ticket_status_change"), "ticket_status_change")
    S.start_ticket_status(replies, changes, run, f"{run}/checkpoint").awaitTermination()
    return S.current_ticket_status(spark, run, t.support_ticket)


STREAM_TICKET_STATUS_SQL = TICKET_STATUS_REBUILD_SQL


def stream_area_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly units per area maintained from the reading stream."""
    t = Tables(spark, tables_dir)
    run = scratch_dir(spark, "stream-area-usage")
    readings = S.stream_table(spark, _table_glob(tables_dir, "meter_reading"), "meter_reading")
    S.start_area_usage(readings, t.service_connection, run, f"{run}/checkpoint").awaitTermination()
    return S.current_area_usage(spark, run).select(
        "area_id", "billing_month", "total_units", F.col("readings").cast("bigint")
    )


STREAM_AREA_USAGE_SQL = """
WITH r AS (
  SELECT *, current_reading - previous_reading AS units FROM (
    SELECT *, row_number() OVER (PARTITION BY connection_id, billing_month ORDER BY reading_id) AS rn
    FROM meter_reading) WHERE rn = 1
)
SELECT c.area_id, r.billing_month, CAST(SUM(r.units) AS DECIMAL(18,3)) AS total_units,
       CAST(COUNT(*) AS BIGINT) AS readings
FROM r JOIN service_connection c ON c.connection_id = r.connection_id
WHERE regexp_full_match(r.billing_month, '[0-9]{4}-(0[1-9]|1[0-2])')
GROUP BY c.area_id, r.billing_month
"""


LEDGER_TIME = dt.datetime(2026, 1, 12)
OVERDUE_UNTIL = dt.datetime(2026, 3, 1)
#: How late a bill event may arrive.
EVENT_DELAY = dt.timedelta(days=2)


def stream_overdue(spark: SparkSession, tables_dir: str, start=LEDGER_TIME, until=OVERDUE_UNTIL) -> DataFrame:
    """Each time that a bill turned overdue as its due date passed unpaid, and when it was settled."""
    run = scratch_dir(spark, "stream-overdue")
    # The tables end with their last event; one more tick lets time go on to the end of the span.
    spark.sql(f"select timestamp_ntz '{until + EVENT_DELAY}' as at").write.parquet(f"{run}/ticks")
    ticks = spark.readStream.schema("at timestamp_ntz").parquet(f"{run}/ticks")
    bills, events = (S.stream_table(spark, _table_glob(tables_dir, name), name) for name in ("bill", "bill_event"))
    rows = O.overdue_stream(bills, events, ticks, start, until, f"{EVENT_DELAY.days} days")
    O.start_overdue(rows, run, f"{run}/checkpoint").awaitTermination()
    return O.overdue_bills(spark, run)


# Every event gives the bill a status; a bill turns overdue at the start, at the midnight
# after its due date or with an event, whenever it is then unpaid. An overdue bill stays
# so until it is paid, so of the turns between two payments only the first counts.
STREAM_OVERDUE_SQL = """
WITH b AS (SELECT bill_id, payment_status, greatest(CAST(due_date + 1 AS TIMESTAMP), TIMESTAMP '2026-01-12') AS due FROM bill),
ev AS (
  SELECT DISTINCT bill_id, event_id, event_at AS at_, event_type <> 'admin_unpaid' AS pays FROM bill_event
  WHERE event_type IN ('pay', 'admin_paid', 'admin_unpaid') AND event_at >= '2026-01-12' AND event_at < '2026-03-01'
),
s AS (
  SELECT bill_id, at_, event_id, CASE WHEN pays THEN 'Paid' ELSE 'Unpaid' END AS status, due FROM ev JOIN b USING (bill_id)
  UNION ALL SELECT bill_id, TIMESTAMP '2026-01-12', -1, payment_status, due FROM b
),
n AS (
  SELECT *, lead(at_) OVER w AS next_, count(*) FILTER (status = 'Paid') OVER w AS round_,
    max(CASE WHEN event_id = -1 AND status = 'Overdue' THEN 1 ELSE 0 END) OVER (PARTITION BY bill_id) AS stored_overdue
  FROM s WINDOW w AS (PARTITION BY bill_id ORDER BY at_, event_id)
),
t AS (
  SELECT bill_id, round_, min(greatest(at_, due)) AS overdue_at FROM n
  WHERE status = 'Unpaid' AND greatest(at_, due) < '2026-03-01' AND (next_ IS NULL OR due <= next_)
    AND NOT (round_ = 0 AND stored_overdue = 1)
  GROUP BY bill_id, round_
)
SELECT t.bill_id, t.overdue_at, min(n.at_) AS settled_at
FROM t LEFT JOIN n ON n.bill_id = t.bill_id AND n.status = 'Paid' AND n.round_ = t.round_ + 1 GROUP BY t.bill_id, t.overdue_at
"""
