"""Billing jobs: stepped and flat tariffs, and the billing run over new readings."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwise.functions.readings import canonical_readings
from meterwise.operators import billing as G
from meterwise.operators import bills as B
from meterwise.operators import continuity as K
from meterwise.operators.changes import insert_if_absent
from meterwise.operators.ranking import row_position
from meterwise.plans.consumption import CANONICAL_READINGS_SQL
from meterwise.plans.readings import ACCEPTED_SCHEMA, READING_INTAKE_SQL
from meterwise.schema import SCHEMAS
from meterwise.sources.scratch import Scratch
from meterwise.sources.snapshots import newest, write_snapshot
from meterwise.sources.tables import Tables, load

BILLING_AS_OF = dt.date(2026, 1, 20)


def telescopic_bill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stepped-tariff charge of every canonical reading: amount, last slab reached, unbilled units."""
    t = Tables(spark, tables_dir)
    return G.telescopic_bill(canonical_readings(t.meter_reading), t.service_connection, t.tariff_slab)


# Closed form of the stepped tariff: a slab is reached when the units exceed
# the summed widths of the slabs before it; it then takes
# min(width, units - widths before).
STEPPED_CHARGE_SQL = """
s AS (
  SELECT lower(consumer_category) AS cat, slab_id, unit_from, unit_to, rate_per_unit, fixed_charge,
    COALESCE(SUM(unit_to - unit_from) OVER (PARTITION BY lower(consumer_category)
      ORDER BY unit_from, slab_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before_,
    row_number() OVER (PARTITION BY lower(consumer_category) ORDER BY unit_from, slab_id) AS ord
  FROM tariff_slab
),
hit AS (
  SELECT rb.reading_id, s.ord, s.slab_id, s.fixed_charge, s.rate_per_unit,
         LEAST(s.unit_to - s.unit_from, rb.units - s.before_) AS q
  FROM rb JOIN s ON s.cat = lower(rb.connection_type) AND rb.units > s.before_
),
charge AS (
  SELECT reading_id, SUM(q * rate_per_unit) AS charge, MAX(fixed_charge) AS fixed,
         arg_max(slab_id, ord) AS last_slab, SUM(q) AS used
  FROM hit GROUP BY reading_id
)"""

TELESCOPIC_BILL_SQL = f"""
WITH {CANONICAL_READINGS_SQL},
rb AS (
  SELECT r.*, c.connection_type FROM r JOIN service_connection c ON c.connection_id = r.connection_id
  WHERE NOT (r.units = 0 AND r.current_reading = 0)
), {STEPPED_CHARGE_SQL}
SELECT rb.reading_id, rb.connection_id, rb.billing_month, CAST(rb.units AS DECIMAL(18,3)) AS units,
  charge.last_slab AS slab_id,
  CAST(ROUND(charge.charge + charge.fixed, 2) AS DECIMAL(18,2)) AS amount,
  CAST(rb.units - charge.used AS DECIMAL(18,3)) AS unbilled_units,
  CASE WHEN charge.reading_id IS NULL THEN 'no_slab' END AS reason
FROM rb LEFT JOIN charge ON charge.reading_id = rb.reading_id
"""


def flat_bill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flat charge of every canonical reading from the current slab whose range holds its units."""
    t = Tables(spark, tables_dir)
    return G.flat_bill(canonical_readings(t.meter_reading), t.service_connection, t.tariff_slab)


FLAT_BILL_SQL = f"""
WITH {CANONICAL_READINGS_SQL},
rb AS (
  SELECT r.*, c.connection_type FROM r JOIN service_connection c ON c.connection_id = r.connection_id
  WHERE NOT (r.units = 0 AND r.current_reading = 0)
),
cand AS (
  SELECT * FROM (
    SELECT rb.reading_id, s.slab_id, s.rate_per_unit, s.fixed_charge,
      row_number() OVER (PARTITION BY rb.reading_id ORDER BY s.unit_from, s.slab_id) AS k
    FROM rb JOIN tariff_slab s ON lower(s.consumer_category) = lower(rb.connection_type)
      AND s.effective_to IS NULL AND s.unit_from <= rb.units AND rb.units <= s.unit_to) WHERE k = 1
)
SELECT rb.reading_id, rb.connection_id, rb.billing_month, CAST(rb.units AS DECIMAL(18,3)) AS units,
  cand.slab_id, cand.rate_per_unit, cand.fixed_charge,
  CAST(ROUND(rb.units * cand.rate_per_unit + cand.fixed_charge, 2) AS DECIMAL(18,2)) AS amount,
  CASE WHEN cand.slab_id IS NULL THEN 'no_slab' END AS reason
FROM rb LEFT JOIN cand ON cand.reading_id = rb.reading_id
"""


def _accepted(t: Tables, as_of) -> DataFrame:
    decided = K.reading_intake(t.meter_reading, t.service_connection, as_of)
    return decided.where("accepted").select(
        "reading_id", "connection_id", "billing_month", "previous_reading", "current_reading", "units"
    )


def billing_run(spark: SparkSession, tables_dir: str, as_of=BILLING_AS_OF) -> DataFrame:
    """Bills for readings accepted at intake, for months the ledger lacks, with due date and status."""
    t = Tables(spark, tables_dir)
    return G.billing_run(_accepted(t, as_of), t.service_connection, t.tariff_slab, t.bill, as_of)


BILLING_RUN_SQL = f"""
WITH intake AS ({READING_INTAKE_SQL}),
rb AS (
  SELECT i.reading_id, i.connection_id, i.billing_month, i.units, c.consumer_id, c.connection_type
  FROM intake i LEFT JOIN service_connection c ON c.connection_id = i.connection_id
  WHERE i.accepted AND NOT (i.units = 0 AND i.current_reading = 0)
), {STEPPED_CHARGE_SQL},
x AS (
  SELECT rb.*, charge.last_slab, charge.charge, charge.fixed, charge.used,
    CASE WHEN EXISTS (SELECT 1 FROM bill b WHERE b.connection_id = rb.connection_id
                      AND b.billing_month = rb.billing_month) THEN 'already_billed'
         WHEN charge.reading_id IS NULL THEN 'no_slab' END AS reason,
    CAST(CAST(rb.billing_month || '-01' AS DATE) + INTERVAL 1 MONTH + INTERVAL 14 DAY AS DATE) AS due
  FROM rb LEFT JOIN charge ON charge.reading_id = rb.reading_id
)
SELECT connection_id, billing_month, consumer_id,
  CASE WHEN reason IS NULL THEN last_slab END AS slab_id,
  CAST(units AS DECIMAL(18,3)) AS units_consumed,
  CASE WHEN reason IS NULL THEN CAST(ROUND(charge + fixed, 2) AS DECIMAL(18,2)) END AS amount,
  CASE WHEN reason IS NULL THEN CAST(units - used AS DECIMAL(18,3)) END AS unbilled_units,
  CASE WHEN reason IS NULL THEN CASE WHEN due < DATE '2026-01-20' THEN 'Overdue' ELSE 'Unpaid' END END
    AS payment_status,
  CASE WHEN reason IS NULL THEN DATE '2026-01-20' END AS generated_on,
  CASE WHEN reason IS NULL THEN due END AS due_date,
  reason
FROM x
"""


def numbered_bills(new: DataFrame, taken: DataFrame) -> DataFrame:
    """New bills as ledger rows, in (connection_id, billing_month) order, with ids after the largest ``bill_id`` of ``taken``."""
    top = taken.agg(F.coalesce(F.max("bill_id"), F.lit(0)).alias("_top"))
    lead = F.col("connection_id").cast("double")
    numbered = row_position(new, lead, [F.col("connection_id"), F.col("billing_month")], "_pos")
    return numbered.crossJoin(F.broadcast(top)).select(
        (F.col("_top") + F.col("_pos")).alias("bill_id"),
        "consumer_id",
        "connection_id",
        "slab_id",
        "billing_month",
        F.col("units_consumed").cast("decimal(14,3)").alias("units_consumed"),
        F.col("amount").cast("decimal(14,2)").alias("amount"),
        "payment_status",
        "generated_on",
        "due_date",
        F.lit(None).cast("timestamp_ntz").alias("paid_on"),
        F.lit(None).cast("string").alias("payment_method"),
    )


def run_billing(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str,
    as_of=BILLING_AS_OF,
    run_id: str | None = None,
) -> str:
    """Append new bills with fresh ids and publish them with the readings.

    Bill ids continue after the largest id of the ledger, numbered in
    (connection_id, billing_month) order. Months that the newest published
    ledger has are not billed again, so a rerun adds no bill. Accepted readings,
    the new ledger and the rejected readings are one commit.
    """
    t = Tables(spark, tables_dir, out_dir)
    accepted = newest(spark, out_dir, "accepted_reading", ACCEPTED_SCHEMA)
    if accepted is None:
        accepted = K.reading_intake(t.meter_reading, t.service_connection, as_of).where("accepted")
        accepted = accepted.select(*spark.createDataFrame([], ACCEPTED_SCHEMA).columns)
    # Four outputs are made from the result; a written table keeps them from each starting again at the readings.
    result = Scratch(spark, "billing").save(G.billing_run(accepted, t.service_connection, t.tariff_slab, t.bill, as_of))
    new = result.where(F.col("reason").isNull())
    new_bills = numbered_bills(new, t.bill)
    ledger, clashes = insert_if_absent(t.bill, new_bills, ["connection_id", "billing_month"])
    return write_snapshot(
        spark,
        {
            "bill": ledger,
            "bill_clashes": clashes,
            "accepted_reading": accepted,
            "billing_rejects": result.where(F.col("reason").isNotNull()),
        },
        out_dir,
        run_id or f"billing-{as_of}",
        partition_by={"accepted_reading": ["billing_month"]},
        protect=(tables_dir,),
        based_on=t.version,
    )


def _corrections(t: Tables, as_of) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Judged corrections, the ledger without the bills that they replace, and the bills made anew."""
    judged = K.correct_readings(canonical_readings(t.meter_reading), t.bill, K.correction_feed(t.meter_reading))
    judged = Scratch(t.spark, "corrections").save(judged)
    corrected = judged.where("accepted").withColumn("current_reading", F.col("new_current_reading"))
    ledger = t.bill.join(corrected.select("connection_id", "billing_month"), ["connection_id", "billing_month"], "left_anti")
    bills = G.billing_run(corrected, t.service_connection, t.tariff_slab, ledger, as_of)
    return judged, ledger.select(*t.bill.columns), bills


def reading_correction(spark: SparkSession, tables_dir: str, as_of=BILLING_AS_OF) -> DataFrame:
    """Corrected readings, whether they may replace the stored one, the bill that goes and the new charge."""
    judged, _, bills = _corrections(Tables(spark, tables_dir), as_of)
    charges = bills.select("connection_id", "billing_month", F.col("slab_id").alias("new_slab_id"), F.col("amount").alias("new_amount"))
    return judged.drop("captured_at").join(charges, ["connection_id", "billing_month"], "left")


def run_reading_correction(spark: SparkSession, tables_dir: str, out_dir: str, as_of=BILLING_AS_OF, run_id: str | None = None) -> str:
    """Publish the readings with accepted corrections in place, and the ledger with those months billed anew.

    The stored reading keeps its id; the other entries of the month go with it, so
    a rerun finds nothing left to correct.
    """
    t = Tables(spark, tables_dir, out_dir)
    judged, ledger, bills = _corrections(t, as_of)
    corrected = judged.where("accepted")
    rows = corrected.withColumns({"current_reading": F.col("new_current_reading"), "units_consumed": F.col("units")})
    others = t.meter_reading.join(corrected.select("connection_id", "billing_month"), ["connection_id", "billing_month"], "left_anti")
    # Ids go on after those of the whole ledger, also of the bills that go.
    new_bills = numbered_bills(bills.where("reason is null"), t.bill)
    return write_snapshot(
        spark,
        {
            "meter_reading": others.select(*t.meter_reading.columns).unionByName(rows.select(*t.meter_reading.columns)),
            "bill": ledger.unionByName(new_bills),
            "correction_rejects": judged.where("not accepted"),
        },
        out_dir,
        run_id or f"corrections-{as_of}",
        protect=(tables_dir,),
        based_on=t.version,
    )


REVISION_MONTH = "2025-06"


def tariff_revision_impact(spark: SparkSession, tables_dir: str, month: str = REVISION_MONTH) -> DataFrame:
    """One month of readings billed under the expired and the current tariff, per category."""
    t = Tables(spark, tables_dir)
    return G.tariff_revision_impact(
        canonical_readings(t.meter_reading), t.service_connection, t.tariff_slab, month
    )


def _versioned_charge_sql(version_filter: str, name: str) -> str:
    return f"""
{name}_s AS (
  SELECT lower(consumer_category) AS cat, slab_id, unit_from, unit_to, rate_per_unit, fixed_charge,
    COALESCE(SUM(unit_to - unit_from) OVER (PARTITION BY lower(consumer_category)
      ORDER BY unit_from, slab_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before_
  FROM tariff_slab WHERE {version_filter}
),
{name} AS (
  SELECT rb.reading_id, ROUND(SUM(LEAST(s.unit_to - s.unit_from, rb.units - s.before_) * s.rate_per_unit)
                             + MAX(s.fixed_charge), 2) AS amount
  FROM rb JOIN {name}_s s ON s.cat = rb.cat AND rb.units > s.before_
  GROUP BY rb.reading_id
)"""


TARIFF_REVISION_IMPACT_SQL = f"""
WITH {CANONICAL_READINGS_SQL},
rb AS (
  SELECT r.reading_id, r.units, lower(c.connection_type) AS cat
  FROM r JOIN service_connection c ON c.connection_id = r.connection_id
  WHERE r.billing_month = '2025-06' AND NOT (r.units = 0 AND r.current_reading = 0)
),{_versioned_charge_sql("effective_to IS NOT NULL", "old_v")},{_versioned_charge_sql("effective_to IS NULL", "new_v")}
SELECT rb.cat AS consumer_category, COUNT(*) AS readings, CAST(SUM(rb.units) AS DECIMAL(18,3)) AS units,
  CAST(SUM(old_v.amount) AS DECIMAL(18,2)) AS amount_expired,
  CAST(SUM(new_v.amount) AS DECIMAL(18,2)) AS amount_current,
  CAST(COALESCE(SUM(new_v.amount), 0) - COALESCE(SUM(old_v.amount), 0) AS DECIMAL(18,2)) AS change
FROM rb LEFT JOIN old_v ON old_v.reading_id = rb.reading_id LEFT JOIN new_v ON new_v.reading_id = rb.reading_id
GROUP BY rb.cat
"""


def bill_amount_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bills whose amount or slab differs from the tariff in force when they were generated."""
    t = Tables(spark, tables_dir)
    return G.bill_amount_audit(t.bill, t.tariff_slab)


BILL_AMOUNT_AUDIT_SQL = """
WITH b AS (
  SELECT bill.*, lower(s.consumer_category) AS category FROM bill LEFT JOIN tariff_slab s ON s.slab_id = bill.slab_id
),
s AS (
  SELECT b.bill_id, b.units_consumed AS units, s.slab_id, s.unit_from, s.rate_per_unit, s.fixed_charge,
    s.unit_to - s.unit_from AS width,
    COALESCE(SUM(s.unit_to - s.unit_from) OVER (PARTITION BY b.bill_id ORDER BY s.unit_from, s.slab_id
      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before_
  FROM b JOIN tariff_slab s ON lower(s.consumer_category) = b.category
    AND s.effective_from <= b.generated_on AND (s.effective_to IS NULL OR b.generated_on <= s.effective_to)
),
e AS (
  SELECT bill_id, arg_max(slab_id, (unit_from, slab_id)) AS expected_slab_id,
    CAST(ROUND(SUM(LEAST(width, units - before_) * rate_per_unit) + MAX(fixed_charge), 2) AS DECIMAL(18,2)) AS expected_amount
  FROM s WHERE units > before_ GROUP BY bill_id
)
SELECT b.bill_id, b.slab_id, e.expected_slab_id, CAST(b.amount AS DECIMAL(18,2)) AS amount, e.expected_amount,
  CAST(b.amount - e.expected_amount AS DECIMAL(18,2)) AS difference
FROM b LEFT JOIN e ON e.bill_id = b.bill_id
WHERE e.bill_id IS NULL OR b.amount <> e.expected_amount OR b.slab_id <> e.expected_slab_id
"""


CLOSE_AS_OF = dt.date(2026, 3, 1)


def _closed(t: Tables, opening: DataFrame, billed_as_of, as_of) -> tuple[DataFrame, DataFrame]:
    """The ledger after new bills, events and the overdue rule, and the rejected events."""
    result = G.billing_run(_accepted(t, billed_as_of), t.service_connection, t.tariff_slab, t.bill, billed_as_of)
    # Numbering reads the new bills several times; a written table keeps it from judging the readings each time.
    new = Scratch(t.spark, "month-close").save(result.where("reason is null"))
    # An event may name a bill that does not exist; no new bill may take its id.
    taken = t.bill.select("bill_id").unionByName(t.bill_event.select("bill_id"))
    return B.apply_bill_events(t.bill.unionByName(numbered_bills(new, taken)), t.bill_event, as_of, opening)


def month_close(spark: SparkSession, tables_dir: str, billed_as_of=BILLING_AS_OF, as_of=CLOSE_AS_OF) -> DataFrame:
    """Every consumer's account after the month's new bills, payments, desk settings and the overdue rule."""
    t = Tables(spark, tables_dir)
    return B.account_statements(t.bill, _closed(t, t.bill, billed_as_of, as_of)[0])


def run_month_close(
    spark: SparkSession, tables_dir: str, out_dir: str, billed_as_of=BILLING_AS_OF, as_of=CLOSE_AS_OF, run_id: str | None = None
) -> str:
    """Publish the closed ledger, every consumer's statement and the rejected events together.

    Statements and rejects start from the ledger that the run's first attempt found, so
    closing the month again publishes the same ones.
    """
    t, run_id = Tables(spark, tables_dir, out_dir), run_id or f"close-{as_of}"
    opening = newest(spark, out_dir, "bill", SCHEMAS["bill"], before_run=run_id)
    opening = load(spark, tables_dir, "bill") if opening is None else opening
    ledger, rejects = _closed(t, opening, billed_as_of, as_of)
    ledger = Scratch(spark, "month-close").save(ledger)
    return write_snapshot(
        spark,
        {"bill": ledger, "account_statement": B.account_statements(opening, ledger), "event_rejects": rejects},
        out_dir,
        run_id,
        protect=(tables_dir,),
        based_on=t.version,
    )


MONTH_CLOSE_SQL = f"""
WITH ev AS (SELECT DISTINCT * FROM bill_event WHERE event_type IN ('pay', 'admin_paid', 'admin_unpaid')),
last_ AS (SELECT bill_id, arg_max(event_type, (event_at, event_id)) AS kind FROM ev GROUP BY bill_id),
ledger AS (
  SELECT b.consumer_id, b.amount, b.due_date, b.payment_status AS first_, CASE WHEN l.kind = 'admin_unpaid' THEN 'Unpaid'
    WHEN l.kind IS NOT NULL THEN 'Paid' ELSE b.payment_status END AS status
  FROM bill b LEFT JOIN last_ l ON l.bill_id = b.bill_id
  UNION ALL
  SELECT consumer_id, amount, due_date, NULL, payment_status FROM ({BILLING_RUN_SQL}) WHERE reason IS NULL
),
f AS (SELECT *, CASE WHEN status = 'Unpaid' AND due_date < DATE '2026-03-01' THEN 'Overdue' ELSE status END AS last_ FROM ledger)
SELECT consumer_id,
  CAST(COALESCE(SUM(amount) FILTER (first_ <> 'Paid'), 0) AS DECIMAL(18,2)) AS opening_due,
  CAST(COALESCE(SUM(amount) FILTER (first_ IS NULL), 0) AS DECIMAL(18,2)) AS new_charges,
  CAST(COALESCE(SUM(amount) FILTER (first_ <> 'Paid' AND last_ = 'Paid'), 0) AS DECIMAL(18,2)) AS settled,
  CAST(COALESCE(SUM(amount) FILTER (first_ = 'Paid' AND last_ <> 'Paid'), 0) AS DECIMAL(18,2)) AS reopened,
  CAST(COALESCE(SUM(amount) FILTER (last_ <> 'Paid'), 0) AS DECIMAL(18,2)) AS closing_due,
  CAST(COALESCE(SUM(amount) FILTER (last_ = 'Overdue'), 0) AS DECIMAL(18,2)) AS overdue_due
FROM f WHERE consumer_id IS NOT NULL GROUP BY consumer_id
"""


def invoice_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every bill itemised by tariff step, fixed charge and adjustment, adding up to the billed amount."""
    t = Tables(spark, tables_dir)
    return G.invoice_lines(t.bill, t.tariff_slab)


INVOICE_LINES_SQL = """
WITH b AS (SELECT bill.*, lower(s.consumer_category) AS category FROM bill LEFT JOIN tariff_slab s ON s.slab_id = bill.slab_id),
s AS (
  SELECT b.bill_id, b.units_consumed AS units, s.slab_id, s.unit_from, s.rate_per_unit, s.fixed_charge, s.unit_to - s.unit_from AS width,
    COALESCE(SUM(s.unit_to - s.unit_from) OVER (PARTITION BY b.bill_id ORDER BY s.unit_from, s.slab_id
      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before_
  FROM b JOIN tariff_slab s ON lower(s.consumer_category) = b.category
    AND s.effective_from <= b.generated_on AND (s.effective_to IS NULL OR b.generated_on <= s.effective_to)
),
reached AS (SELECT *, LEAST(width, units - before_) AS taken FROM s WHERE units > before_),
l AS (
  SELECT bill_id, 1 AS kind, unit_from, 'energy' AS line, slab_id, taken AS units, rate_per_unit, ROUND(taken * rate_per_unit, 2) AS amount
  FROM reached WHERE taken > 0
  UNION ALL SELECT bill_id, 2, NULL, 'fixed', NULL, NULL, NULL, MAX(fixed_charge) FROM reached GROUP BY bill_id
),
a AS (
  SELECT * FROM l UNION ALL
  SELECT b.bill_id, 3, NULL, 'adjustment', NULL, NULL, NULL, b.amount - COALESCE(t.total, 0) FROM bill b
  LEFT JOIN (SELECT bill_id, SUM(amount) AS total FROM l GROUP BY bill_id) t ON t.bill_id = b.bill_id WHERE b.amount <> COALESCE(t.total, 0)
)
SELECT bill_id, row_number() OVER (PARTITION BY bill_id ORDER BY kind, unit_from, slab_id) AS line_no, line, slab_id,
  CAST(units AS DECIMAL(14,3)) AS units, rate_per_unit, CAST(amount AS DECIMAL(18,2)) AS amount
FROM a
"""
