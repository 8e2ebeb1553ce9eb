"""Bill ledger jobs: reports, the overdue rule, payments and invoice export.

Functions named after a job return its result as a DataFrame; ``run_*``
functions also publish the changed tables as a new snapshot under an output
folder (see ``meterwise.sources.snapshots``), never over their input.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from meterwise.functions.readings import canonical_readings
from meterwise.operators import bills as B
from meterwise.plans.consumption import CANONICAL_READINGS_SQL
from meterwise.plans.directory import STREET_LIGHTING_ACCOUNT
from meterwise.sources.snapshots import write_snapshot
from meterwise.sources.tables import Tables

# Date the bill ledger is evaluated at by default.
LEDGER_AS_OF = dt.date(2026, 1, 20)

# The ledger after the overdue rule, as SQL.
OVERDUE_BILL_SQL = """
bill_o AS (
  SELECT * REPLACE (CASE WHEN payment_status = 'Unpaid' AND due_date < DATE '2026-01-20'
                         THEN 'Overdue' ELSE payment_status END AS payment_status)
  FROM bill
)"""


def overdue_sweep(spark: SparkSession, tables_dir: str, as_of=LEDGER_AS_OF) -> DataFrame:
    """Each bill's status after the overdue rule."""
    return B.overdue_sweep(Tables(spark, tables_dir).bill, as_of)


OVERDUE_SWEEP_SQL = f"WITH {OVERDUE_BILL_SQL} SELECT bill_id, payment_status FROM bill_o"


def run_overdue_sweep(
    spark: SparkSession, tables_dir: str, out_dir: str, as_of=LEDGER_AS_OF, run_id: str | None = None
) -> str:
    """Publish the ledger after the overdue rule as a new snapshot."""
    t = Tables(spark, tables_dir, out_dir)
    bill = B.with_overdue(t.bill, as_of)
    return write_snapshot(
        spark, {"bill": bill}, out_dir, run_id or f"overdue-{as_of}", protect=(tables_dir,), based_on=t.version
    )


def bill_list(spark: SparkSession, tables_dir: str, as_of=LEDGER_AS_OF) -> DataFrame:
    """All bills with defaults for missing references and due dates as text, newest due first."""
    return B.bill_list(Tables(spark, tables_dir).bill, as_of)


BILL_LIST_SQL = f"""
WITH {OVERDUE_BILL_SQL}
SELECT bill_id, COALESCE(consumer_id, 0) AS consumer_id, COALESCE(connection_id, 0) AS connection_id,
       billing_month AS month, units_consumed AS units, amount, payment_status AS status,
       strftime(due_date, '%Y-%m-%d') AS due_date
FROM bill_o ORDER BY bill_o.due_date DESC, bill_id DESC
"""


def consumer_bills(
    spark: SparkSession,
    tables_dir: str,
    consumer_id: int = STREET_LIGHTING_ACCOUNT,
    as_of=LEDGER_AS_OF,
) -> DataFrame:
    """One consumer's bills after the overdue rule."""
    return B.consumer_bills(Tables(spark, tables_dir).bill, consumer_id, as_of)


CONSUMER_BILLS_SQL = f"""
WITH {OVERDUE_BILL_SQL}
SELECT bill_id, connection_id, billing_month AS month, units_consumed AS units, amount,
       payment_status AS status, strftime(due_date, '%Y-%m-%d') AS due_date
FROM bill_o WHERE consumer_id = 1000000
"""


def open_bills(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bills still owed (status exactly Unpaid or Overdue)."""
    return B.open_bills(Tables(spark, tables_dir).bill)


OPEN_BILLS_SQL = """
SELECT bill_id, consumer_id, billing_month, amount, payment_status,
       strftime(due_date, '%Y-%m-%d') AS due_date
FROM bill WHERE payment_status IN ('Unpaid', 'Overdue')
"""


def bill_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Faceted bill search by id texts and status, sorted by amount."""
    return B.bill_search(
        Tables(spark, tables_dir).bill,
        bill_like="7",
        conn_like="50",
        status="Overdue",
        month="",
        sort="amount",
        descending=True,
    )


BILL_SEARCH_SQL = """
SELECT bill_id, COALESCE(connection_id, 0) AS connection_id, billing_month, payment_status, amount
FROM bill
WHERE contains(CAST(bill_id AS VARCHAR), '7')
  AND contains(COALESCE(CAST(connection_id AS VARCHAR), ''), '50')
  AND payment_status = 'Overdue'
ORDER BY amount DESC, bill_id DESC
"""


def bill_tariff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bills with the consumer's name and their slab's rate and fixed charge."""
    t = Tables(spark, tables_dir)
    return B.bill_tariff(t.bill, t.consumer, t.tariff_slab)


BILL_TARIFF_SQL = """
SELECT b.bill_id, p.full_name, b.billing_month, b.units_consumed, b.amount, b.payment_status,
       s.consumer_category, s.rate_per_unit, s.fixed_charge, strftime(b.due_date, '%Y-%m-%d') AS due_date
FROM bill b JOIN consumer p ON p.consumer_id = b.consumer_id JOIN tariff_slab s ON s.slab_id = b.slab_id
"""


def bills_above_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bills above the average bill amount, with the consumer's name."""
    t = Tables(spark, tables_dir)
    return B.bills_above_average(t.bill, t.consumer)


BILLS_ABOVE_AVERAGE_SQL = """
WITH a AS (SELECT AVG(amount) AS v FROM bill)
SELECT b.bill_id, p.full_name, b.billing_month, b.amount,
       CAST(ROUND((SELECT v FROM a), 2) AS DECIMAL(18,2)) AS avg_bill_amount
FROM bill b JOIN consumer p ON p.consumer_id = b.consumer_id
WHERE b.amount > (SELECT v FROM a)
"""


def consumer_bill_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every consumer with its number of bills and billed total."""
    t = Tables(spark, tables_dir)
    return B.consumer_bill_totals(t.consumer, t.bill)


CONSUMER_BILL_TOTALS_SQL = """
SELECT p.consumer_id, p.full_name, p.permanent_address, CAST(COUNT(b.bill_id) AS BIGINT) AS total_bills,
       CAST(COALESCE(SUM(b.amount), 0) AS DECIMAL(18,2)) AS total_billed_amount
FROM consumer p LEFT JOIN bill b ON b.consumer_id = p.consumer_id
GROUP BY p.consumer_id, p.full_name, p.permanent_address
"""


def consumer_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per consumer: active meters, pending bills and amount due."""
    t = Tables(spark, tables_dir)
    return B.consumer_stats(t.consumer, t.service_connection, t.bill)


CONSUMER_STATS_SQL = """
SELECT p.consumer_id,
  (SELECT COUNT(*) FROM service_connection c WHERE c.consumer_id = p.consumer_id
     AND c.status = 'Active') AS meters,
  (SELECT COUNT(*) FROM bill b WHERE b.consumer_id = p.consumer_id
     AND b.payment_status <> 'Paid') AS pending_bills,
  (SELECT CAST(COALESCE(SUM(amount), 0) AS DECIMAL(18,2)) FROM bill b
     WHERE b.consumer_id = p.consumer_id AND b.payment_status <> 'Paid') AS total_due
FROM consumer p
"""


def consumer_arrears(spark: SparkSession, tables_dir: str, as_of=LEDGER_AS_OF) -> DataFrame:
    """Consumers with overdue bills: how many, how much, since when."""
    return B.consumer_arrears(Tables(spark, tables_dir).bill, as_of)


CONSUMER_ARREARS_SQL = f"""
WITH {OVERDUE_BILL_SQL}
SELECT consumer_id, COUNT(*) AS overdue_bills, CAST(SUM(amount) AS DECIMAL(18,2)) AS overdue_amount,
       MIN(due_date) AS oldest_due
FROM bill_o WHERE consumer_id IS NOT NULL AND payment_status = 'Overdue'
GROUP BY consumer_id
"""


def recent_bills(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three newest bills of each consumer."""
    return B.recent_bills(Tables(spark, tables_dir).bill)


RECENT_BILLS_SQL = """
SELECT consumer_id, bill_id, billing_month, amount, payment_status, recency FROM (
  SELECT *, row_number() OVER (PARTITION BY consumer_id ORDER BY bill_id DESC) AS recency
  FROM bill WHERE consumer_id IS NOT NULL) WHERE recency <= 3
"""


def status_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Display badge, payable flag and default load of each bill."""
    t = Tables(spark, tables_dir)
    return B.status_labels(t.bill, t.service_connection)


STATUS_LABELS_SQL = """
SELECT b.bill_id,
  CASE WHEN b.payment_status = 'Paid' THEN 'blue' WHEN b.payment_status = 'Overdue' THEN 'red'
       ELSE 'gray' END AS badge,
  COALESCE(b.payment_status <> 'Paid', TRUE) AS payable,
  CASE WHEN c.connection_id IS NULL THEN NULL
       WHEN c.connection_type = 'Domestic' THEN '2kW' ELSE '5kW' END AS default_load
FROM bill b LEFT JOIN service_connection c ON c.connection_id = b.connection_id
"""


def collection_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per billing month: bills, billed and paid amounts, collection rate, late payments."""
    return B.collection_by_month(Tables(spark, tables_dir).bill)


COLLECTION_BY_MONTH_SQL = """
SELECT billing_month, COUNT(*) AS bills, CAST(SUM(amount) AS DECIMAL(18,2)) AS billed,
  CAST(COALESCE(SUM(CASE WHEN payment_status = 'Paid' THEN amount END), 0) AS DECIMAL(18,2)) AS paid,
  CASE WHEN SUM(amount) <> 0 THEN
    CAST(COALESCE(SUM(CASE WHEN payment_status = 'Paid' THEN amount END), 0) AS DOUBLE)
    / CAST(SUM(amount) AS DOUBLE) END AS collection_rate,
  COUNT(CASE WHEN payment_status = 'Paid' AND CAST(paid_on AS DATE) > due_date THEN 1 END) AS paid_late
FROM bill GROUP BY billing_month
"""


def bill_reading_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bills whose units differ from the canonical reading of the same connection and month."""
    t = Tables(spark, tables_dir)
    return B.bill_reading_mismatch(t.bill, canonical_readings(t.meter_reading))


BILL_READING_MISMATCH_SQL = f"""
WITH {CANONICAL_READINGS_SQL}
SELECT b.bill_id, b.connection_id, b.billing_month, b.units_consumed AS bill_units,
       CAST(r.units AS DECIMAL(14,3)) AS reading_units,
       CAST(b.units_consumed - r.units AS DECIMAL(15,3)) AS difference
FROM bill b JOIN r ON r.connection_id = b.connection_id AND r.billing_month = b.billing_month
WHERE b.units_consumed <> r.units
"""


def due_date_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each bill's due date recomputed as the 15th of the month after its billing month."""
    return B.due_date_backfill(Tables(spark, tables_dir).bill).select("bill_id", "due_date")


DUE_DATE_BACKFILL_SQL = """
SELECT bill_id, CASE WHEN regexp_full_match(billing_month, '[0-9]{4}-(0[1-9]|1[0-2])')
  THEN CAST(CAST(billing_month || '-01' AS DATE) + INTERVAL 1 MONTH + INTERVAL 14 DAY AS DATE)
  ELSE due_date END AS due_date
FROM bill
"""


def run_due_date_backfill(spark: SparkSession, tables_dir: str, out_dir: str, run_id: str = "due-backfill") -> str:
    """Publish the ledger with recomputed due dates as a new snapshot."""
    t = Tables(spark, tables_dir, out_dir)
    bill = B.due_date_backfill(t.bill)
    return write_snapshot(spark, {"bill": bill}, out_dir, run_id, protect=(tables_dir,), based_on=t.version)


BULK_PAID_MONTHS = ["2025-10", "2025-11"]
BULK_PAID_AT = dt.datetime(2026, 1, 20, 0, 0, 0)


def bulk_mark_paid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ledger with every bill of 2025-10 and 2025-11 settled at one time."""
    return B.bulk_mark_paid(Tables(spark, tables_dir).bill, BULK_PAID_MONTHS, BULK_PAID_AT).select(
        "bill_id", "payment_status", "paid_on"
    )


BULK_MARK_PAID_SQL = """
SELECT bill_id,
  CASE WHEN billing_month IN ('2025-10', '2025-11') THEN 'Paid' ELSE payment_status END AS payment_status,
  CASE WHEN billing_month IN ('2025-10', '2025-11') THEN TIMESTAMP '2026-01-20 00:00:00'
       ELSE paid_on END AS paid_on
FROM bill
"""


def run_bulk_mark_paid(spark: SparkSession, tables_dir: str, out_dir: str, run_id: str = "bulk-paid") -> str:
    """Publish the bulk settlement as a new ledger snapshot."""
    t = Tables(spark, tables_dir, out_dir)
    bill = B.bulk_mark_paid(t.bill, BULK_PAID_MONTHS, BULK_PAID_AT)
    return write_snapshot(spark, {"bill": bill}, out_dir, run_id, protect=(tables_dir,), based_on=t.version)


def payment_posting(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ledger after posting the first payment event of each bill."""
    t = Tables(spark, tables_dir)
    ledger, _ = B.post_payments(t.bill, t.bill_event)
    return ledger.select("bill_id", "payment_status", "paid_on", "payment_method")


# Payments: first 'pay' event per bill by (event_at, event_id).
PAYMENT_POSTING_SQL = """
WITH ev AS (SELECT DISTINCT * FROM bill_event WHERE event_type = 'pay'),
first_ AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY bill_id ORDER BY event_at, event_id) AS k
                 FROM ev) WHERE k = 1
)
SELECT b.bill_id,
  CASE WHEN f.event_id IS NOT NULL AND b.payment_status <> 'Paid' THEN 'Paid' ELSE b.payment_status END
    AS payment_status,
  CASE WHEN f.event_id IS NOT NULL AND b.payment_status <> 'Paid' THEN f.event_at ELSE b.paid_on END
    AS paid_on,
  CASE WHEN f.event_id IS NOT NULL AND b.payment_status <> 'Paid' THEN f.payment_method
       ELSE b.payment_method END AS payment_method
FROM bill b LEFT JOIN first_ f ON f.bill_id = b.bill_id
"""


def run_payment_posting(spark: SparkSession, tables_dir: str, out_dir: str, run_id: str = "payments") -> str:
    """Publish the posted ledger and the rejected payment events together."""
    t = Tables(spark, tables_dir, out_dir)
    ledger, rejects = B.post_payments(t.bill, t.bill_event)
    return write_snapshot(
        spark, {"bill": ledger, "payment_rejects": rejects}, out_dir, run_id, protect=(tables_dir,), based_on=t.version
    )


def admin_status_update(spark: SparkSession, tables_dir: str, as_of=LEDGER_AS_OF) -> DataFrame:
    """The ledger after the desk's last status setting per bill and the overdue rule."""
    t = Tables(spark, tables_dir)
    ledger, _ = B.admin_status_update(t.bill, t.bill_event, as_of)
    return ledger.select("bill_id", "payment_status", "paid_on", "payment_method")


ADMIN_STATUS_UPDATE_SQL = """
WITH ev AS (SELECT DISTINCT * FROM bill_event WHERE event_type IN ('admin_paid', 'admin_unpaid')),
last_ AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY bill_id ORDER BY event_at DESC, event_id DESC)
                 AS k FROM ev) WHERE k = 1
)
SELECT b.bill_id,
  CASE WHEN l.event_type = 'admin_paid' THEN 'Paid'
       WHEN l.event_type = 'admin_unpaid' THEN
         CASE WHEN b.due_date < DATE '2026-01-20' THEN 'Overdue' ELSE 'Unpaid' END
       ELSE b.payment_status END AS payment_status,
  CASE WHEN l.event_type = 'admin_paid' THEN l.event_at
       WHEN l.event_type = 'admin_unpaid' THEN NULL ELSE b.paid_on END AS paid_on,
  CASE WHEN l.event_type = 'admin_paid' THEN l.payment_method
       WHEN l.event_type = 'admin_unpaid' THEN NULL ELSE b.payment_method END AS payment_method
FROM bill b LEFT JOIN last_ l ON l.bill_id = b.bill_id
"""


def run_admin_status_update(
    spark: SparkSession, tables_dir: str, out_dir: str, as_of=LEDGER_AS_OF, run_id: str = "desk-status"
) -> str:
    """Publish the ledger after desk settings and the rejected settings together."""
    t = Tables(spark, tables_dir, out_dir)
    ledger, rejects = B.admin_status_update(t.bill, t.bill_event, as_of)
    return write_snapshot(
        spark, {"bill": ledger, "status_rejects": rejects}, out_dir, run_id, protect=(tables_dir,), based_on=t.version
    )


def invoice_export(spark: SparkSession, tables_dir: str, as_of=LEDGER_AS_OF) -> DataFrame:
    """One flat invoice row per bill with consumer, location, grid, tariff and meter details."""
    t = Tables(spark, tables_dir)
    return B.invoices(
        t.bill,
        t.consumer,
        t.service_connection,
        t.distribution_area,
        t.power_grid,
        t.tariff_slab,
        canonical_readings(t.meter_reading),
        as_of,
    )


INVOICE_EXPORT_SQL = f"""
WITH {CANONICAL_READINGS_SQL}, {OVERDUE_BILL_SQL}
SELECT b.bill_id, b.billing_month, b.units_consumed, b.amount, b.payment_status,
  strftime(b.generated_on, '%Y-%m-%d') AS generated_on, strftime(b.due_date, '%Y-%m-%d') AS due_date,
  strftime(b.paid_on, '%Y-%m-%d %H:%M:%S') AS paid_on, b.payment_method,
  COALESCE(p.consumer_id, 0) AS consumer_id, COALESCE(p.full_name, 'Deleted Consumer') AS consumer_name,
  COALESCE(p.permanent_address, 'N/A') AS permanent_address,
  COALESCE(c.connection_id, 0) AS connection_id, COALESCE(c.address, 'Deleted Location') AS connection_address,
  COALESCE(c.connection_type, 'N/A') AS connection_type, COALESCE(c.load_assign, 'N/A') AS load_assign,
  COALESCE(a.zone, 'N/A') AS zone, COALESCE(a.city, 'N/A') AS city, COALESCE(g.grid_name, 'N/A') AS grid_name,
  s.rate_per_unit, s.fixed_charge, r.previous_reading, r.current_reading
FROM bill_o b JOIN tariff_slab s ON s.slab_id = b.slab_id
LEFT JOIN consumer p ON p.consumer_id = b.consumer_id
LEFT JOIN service_connection c ON c.connection_id = b.connection_id
LEFT JOIN distribution_area a ON a.area_id = c.area_id
LEFT JOIN power_grid g ON g.grid_id = a.grid_id
LEFT JOIN r ON r.connection_id = b.connection_id AND r.billing_month = b.billing_month
"""


def run_invoice_export(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str,
    as_of=LEDGER_AS_OF,
    run_id: str | None = None,
    max_rows_per_file: int = 1_000_000,
) -> str:
    """Write invoices as CSV with a header, one folder per billing month.

    Rows are sorted by month inside each task, so a task keeps one CSV writer
    open at a time however many months it holds; ``max_rows_per_file`` bounds
    file sizes for a very large month.
    """
    inv = invoice_export(spark, tables_dir, as_of).sortWithinPartitions("billing_month")
    return write_snapshot(
        spark,
        {"invoices": inv},
        out_dir,
        run_id or f"invoices-{as_of}",
        partition_by={"invoices": ["billing_month"]},
        formats={"invoices": "csv"},
        options={"invoices": {"maxRecordsPerFile": str(max_rows_per_file)}},
        protect=(tables_dir,),
    )



def arrears_aging(spark: SparkSession, tables_dir: str, as_of=LEDGER_AS_OF) -> DataFrame:
    """Overdue amounts per consumer by days past due."""
    return B.arrears_aging(Tables(spark, tables_dir).bill, as_of)


ARREARS_AGING_SQL = f"""
WITH {OVERDUE_BILL_SQL},
o AS (SELECT *, date_diff('day', due_date, DATE '2026-01-20') AS days FROM bill_o
      WHERE consumer_id IS NOT NULL AND payment_status = 'Overdue')
SELECT consumer_id,
  CAST(COALESCE(SUM(CASE WHEN days BETWEEN 0 AND 30 THEN amount END), 0) AS DECIMAL(18,2)) AS due_0_30,
  CAST(COALESCE(SUM(CASE WHEN days BETWEEN 31 AND 60 THEN amount END), 0) AS DECIMAL(18,2)) AS due_31_60,
  CAST(COALESCE(SUM(CASE WHEN days BETWEEN 61 AND 90 THEN amount END), 0) AS DECIMAL(18,2)) AS due_61_90,
  CAST(COALESCE(SUM(CASE WHEN days >= 91 THEN amount END), 0) AS DECIMAL(18,2)) AS due_90_plus,
  CAST(SUM(amount) AS DECIMAL(18,2)) AS total_overdue, COUNT(*) AS overdue_bills
FROM o GROUP BY consumer_id
"""


def slab_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bills, units and amount per tariff slab and billing month."""
    t = Tables(spark, tables_dir)
    return B.slab_revenue(t.bill, t.tariff_slab)


SLAB_REVENUE_SQL = """
SELECT b.slab_id, s.consumer_category, b.billing_month, COUNT(*) AS bills,
  CAST(SUM(b.units_consumed) AS DECIMAL(18,3)) AS units, CAST(SUM(b.amount) AS DECIMAL(18,2)) AS amount
FROM bill b JOIN tariff_slab s ON s.slab_id = b.slab_id
GROUP BY b.slab_id, s.consumer_category, b.billing_month
"""


def area_collection_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Billed amounts not yet collected and the share of bills paid late, per area and month."""
    t = Tables(spark, tables_dir)
    return B.area_collection_gap(t.bill, t.service_connection, t.distribution_area)


AREA_COLLECTION_GAP_SQL = """
SELECT a.area_id, b.billing_month, COUNT(*) AS bills, CAST(SUM(b.amount) AS DECIMAL(18,2)) AS billed,
  CAST(COALESCE(SUM(b.amount) FILTER (b.payment_status = 'Paid'), 0) AS DECIMAL(18,2)) AS collected,
  CAST(SUM(b.amount) - COALESCE(SUM(b.amount) FILTER (b.payment_status = 'Paid'), 0) AS DECIMAL(18,2)) AS gap,
  COUNT(*) FILTER (b.payment_status = 'Paid' AND CAST(b.paid_on AS DATE) > b.due_date) AS paid_late,
  COUNT(*) FILTER (b.payment_status = 'Paid' AND CAST(b.paid_on AS DATE) > b.due_date) / COUNT(*) AS late_share
FROM bill b JOIN service_connection c ON c.connection_id = b.connection_id
JOIN distribution_area a ON a.area_id = c.area_id GROUP BY 1, 2
"""


def account_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every consumer's charges and payments in order of time, with the running balance."""
    return B.account_history(Tables(spark, tables_dir).bill)


ACCOUNT_HISTORY_SQL = """
WITH e AS (
  SELECT consumer_id, bill_id, 'charge' AS entry, CAST(generated_on AS TIMESTAMP) AS entry_at, amount FROM bill
  UNION ALL SELECT consumer_id, bill_id, 'payment', COALESCE(paid_on, CAST(generated_on AS TIMESTAMP)), -amount FROM bill WHERE payment_status = 'Paid'
)
SELECT consumer_id, row_number() OVER w AS entry_no, bill_id, entry, entry_at, CAST(amount AS DECIMAL(18,2)) AS amount,
  CAST(sum(amount) OVER w AS DECIMAL(18,2)) AS balance
FROM e WHERE consumer_id IS NOT NULL
WINDOW w AS (PARTITION BY consumer_id ORDER BY entry_at, entry, bill_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""
