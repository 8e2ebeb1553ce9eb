"""Admission and continuity of cumulative meter readings.

A cumulative meter must continue where its last accepted reading stopped:
a new reading is accepted only if its previous value equals the current value
of the connection's last *accepted* reading. Because a rejected row never
becomes the comparison point, a plain ``lag`` is wrong; the decision is a
fold over the connection's rows in reading_id order.

The fold walks each connection's rows in order and keeps only its last accepted
value and accepted months, so its time grows with the number of rows and its
memory does not. It can start from the state that earlier readings left, which
is how new readings are admitted without judging the stored history again.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterwise.functions.readings import distinct_readings
from meterwise.functions.rules import ACTIVE, BASELINE_SUFFIX, is_baseline, is_month
from meterwise.schema import UNITS

READING_FIELDS = [
    "reading_id",
    "connection_id",
    "billing_month",
    "previous_reading",
    "current_reading",
    "units_consumed",
    "captured_at",
]


def accepted_state(accepted: DataFrame) -> DataFrame:
    """What the next readings of each connection are judged against.

    ``accepted`` holds accepted readings. Returns ``connection_id``, ``last``
    (the current value of the newest one) and ``months``.
    """
    return accepted.groupBy("connection_id").agg(
        F.max_by("current_reading", "reading_id").alias("last"), F.collect_set("billing_month").alias("months")
    )


def _walk(batches: Iterator[pa.RecordBatch], check_negative: bool, check_duplicate_month: bool) -> Iterator[pa.RecordBatch]:
    """Judge rows sorted by connection and reading; rows without reading_id carry a connection's state."""
    connection = seen = last = object()
    months: set[str] = set()
    for batch in batches:
        columns = [batch.column(n).to_pylist() for n in ("connection_id", "reading_id", "billing_month", "_from", "_to", "_pre", "_months")]
        keep, reasons, lasts = [], [], []
        for own, reading, month, start, end, reason, known in zip(*columns, strict=True):
            if own != connection:
                connection, seen, last, months = own, None, None, set()
            if reading is None:
                last, months = end, set(known)
            keep.append(reading is not None and reading != seen)
            lasts.append(last)
            if keep[-1]:
                seen = reading
                if reason is None:
                    if last is not None and start != last:
                        reason = "gap"
                    elif end < start:
                        reason = "decrease"
                    elif check_negative and start < 0:
                        reason = "negative"
                    elif check_duplicate_month and month in months:
                        reason = "duplicate_month"
                    else:
                        last = end
                        months.add(month)
            reasons.append(reason)
        judged = batch.select([n for n in READING_FIELDS if n in batch.schema.names])
        judged = judged.append_column("reason", pa.array(reasons, pa.string())).append_column("_last", pa.array(lasts, pa.int64()))
        yield judged.filter(pa.array(keep, pa.bool_()))


def continuity_fold(
    rows: DataFrame, check_negative: bool = False, check_duplicate_month: bool = False, state: DataFrame | None = None
) -> DataFrame:
    """Decide every distinct row of ``rows`` in reading_id order.

    ``rows`` carries the reading columns, of which ``units_consumed`` and
    ``captured_at`` may be left out, plus ``pre_reason``: a reason found
    before continuity (bad month, unknown connection, ...). Rows with a
    pre_reason are rejected and never become predecessors. Continuity reasons,
    first failing wins: 'gap', 'decrease', then optionally 'negative' and
    'duplicate_month'. ``state`` (see ``accepted_state``) is what earlier
    readings left. Returns the rows with ``reason``, ``accepted`` and
    ``last_reading``, the last accepted value before the row.

    Rows are sorted by connection and id in one shuffle, where copies lie next
    to each other and drop out.
    """
    fields = [c for c in READING_FIELDS if c in rows.columns]
    # Readings have an empty list, not null: Arrow's writer passes over a batch's last null lists again for every row.
    walked = rows.select(*fields, F.col("pre_reason").alias("_pre"), F.array().cast("array<string>").alias("_months"))
    if state is not None:
        before = state.select("connection_id", F.col("last").alias("current_reading"), F.col("months").alias("_months"))
        walked = walked.unionByName(before, allowMissingColumns=True)
    ordered = walked.repartition("connection_id").sortWithinPartitions("connection_id", F.asc_nulls_first("reading_id"))
    # Python gets values as whole thousandths, which compare faster than decimals.
    whole = [(F.col(c) * 1000).cast("bigint").alias(n) for c, n in (("previous_reading", "_from"), ("current_reading", "_to"))]
    ordered = ordered.select("*", *whole)
    types = dict(walked.dtypes)
    schema = ", ".join([*(f"{c} {types[c]}" for c in fields), "reason string", "_last bigint"])
    judged = ordered.mapInArrow(
        partial(_walk, check_negative=check_negative, check_duplicate_month=check_duplicate_month), schema
    )
    last = (F.col("_last") / F.lit(1000).cast("decimal(4,0)")).cast(UNITS)
    return judged.select(*fields, "reason", F.col("reason").isNull().alias("accepted"), last.alias("last_reading"))


def continuity_accept(meter_reading: DataFrame) -> DataFrame:
    """Accept/reject each distinct non-baseline reading against the last accepted one."""
    rows = meter_reading.where(~is_baseline("billing_month"))
    decided = continuity_fold(rows.withColumn("pre_reason", F.lit(None).cast("string")))
    return decided.select(
        "reading_id",
        "connection_id",
        "accepted",
        "reason",
        F.when(F.col("accepted"), F.col("current_reading") - F.col("previous_reading"))
        .cast(UNITS)
        .alias("units"),
    )


def continuity_gaps(readings: DataFrame) -> DataFrame:
    """Breaks in stored canonical readings ordered by month: 'gap' and 'decrease'.

    A row with both problems appears twice.
    """
    r = readings.where(is_month("billing_month"))
    w = Window.partitionBy("connection_id").orderBy("billing_month")
    prior = F.lag("current_reading").over(w)
    flagged = r.withColumn("prior_current", prior).withColumn(
        "_p",
        F.array_compact(
            F.array(
                F.when(
                    F.col("prior_current").isNotNull()
                    & (F.col("previous_reading") != F.col("prior_current")),
                    F.lit("gap"),
                ),
                F.when(F.col("current_reading") < F.col("previous_reading"), F.lit("decrease")),
            )
        ),
    )
    return flagged.select(
        "reading_id",
        "connection_id",
        "billing_month",
        F.explode("_p").alias("problem"),
        "previous_reading",
        "prior_current",
        "current_reading",
    )


def future_month(month: Column, last_open_month: str) -> Column:
    return month > F.lit(last_open_month)


def screen_readings(rows: DataFrame, connection: DataFrame, last_open_month: str) -> DataFrame:
    """Stateless admission reasons, first failing wins."""
    conn = connection.select("connection_id", F.col("status").alias("_status"), F.lit(True).alias("_known"))
    m = F.col("billing_month")
    reason = (
        F.when(~is_month(m), F.lit("bad_month"))
        .when(future_month(m, last_open_month), F.lit("future_month"))
        .when(F.col("_known").isNull(), F.lit("unknown_connection"))
        .when(F.coalesce(F.col("_status") != ACTIVE, F.lit(True)), F.lit("inactive_connection"))
    )
    return rows.join(conn, "connection_id", "left").withColumn("pre_reason", reason).drop(
        "_status", "_known"
    )


def open_month(as_of: dt.date | str) -> str:
    """The latest month a reading may be for at ``as_of`` ('yyyy-MM')."""
    if isinstance(as_of, str):
        as_of = dt.date.fromisoformat(as_of)
    return as_of.strftime("%Y-%m")


def reading_admission(
    meter_reading: DataFrame, connection: DataFrame, as_of: dt.date | str
) -> DataFrame:
    """Screen readings for month, connection and duplicate rules.

    A passing reading is a 'duplicate_month' when a lower id of the same
    connection and month also passed: the lowest passing id per key is an
    aggregate joined back, so a month with many resubmissions is reduced
    map-side rather than sorted in one task.
    """
    rows = distinct_readings(meter_reading)
    screened = screen_readings(rows, connection, open_month(as_of))
    passing = F.col("pre_reason").isNull() & ~is_baseline("billing_month")
    first_ok = (
        screened.where(passing)
        .groupBy("connection_id", "billing_month")
        .agg(F.min("reading_id").alias("_first_ok"))
    )
    reason = (
        F.when(is_baseline("billing_month"), F.lit("baseline"))
        .when(F.col("pre_reason").isNotNull(), F.col("pre_reason"))
        .when(F.col("reading_id") > F.col("_first_ok"), F.lit("duplicate_month"))
    )
    return (
        screened.join(first_ok, ["connection_id", "billing_month"], "left")
        .select("reading_id", "connection_id", "billing_month", reason.alias("reason"))
        .select(
            "reading_id",
            "connection_id",
            "billing_month",
            F.col("reason").isNull().alias("admitted"),
            "reason",
        )
    )


def reading_intake(
    meter_reading: DataFrame, connection: DataFrame, as_of: dt.date | str
) -> DataFrame:
    """Admission plus continuity in one pass per connection.

    Baseline rows are dropped. Reasons, first failing wins: bad_month,
    future_month, unknown_connection, inactive_connection, gap, decrease,
    negative, duplicate_month.
    """
    rows = meter_reading.where(~is_baseline("billing_month"))
    screened = screen_readings(rows, connection, open_month(as_of))
    decided = continuity_fold(screened, check_negative=True, check_duplicate_month=True)
    return decided.select(
        "reading_id",
        "connection_id",
        "billing_month",
        "previous_reading",
        "current_reading",
        F.when(F.col("accepted"), F.col("current_reading") - F.col("previous_reading"))
        .cast(UNITS)
        .alias("units"),
        "captured_at",
        "accepted",
        "reason",
    )


def admit_new_readings(feed: DataFrame, state: DataFrame, connection: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Judge newly arrived readings by the intake rules, going on from what each connection's accepted ones left."""
    screened = screen_readings(feed.where(~is_baseline("billing_month")), connection, open_month(as_of))
    return continuity_fold(screened, check_negative=True, check_duplicate_month=True, state=state).withColumn(
        "units", F.when(F.col("accepted"), F.col("current_reading") - F.col("previous_reading")).cast(UNITS)
    )


def baseline_readings(connection: DataFrame, meter_reading: DataFrame) -> DataFrame:
    """Zero baseline reading ('yyyy-MM-Base' of the install month) for each
    connection without any reading."""
    zero = F.lit(0).cast(UNITS)
    return connection.join(
        meter_reading.select("connection_id"), "connection_id", "left_anti"
    ).select(
        "connection_id",
        F.concat(F.date_format("installation_date", "yyyy-MM"), F.lit(BASELINE_SUFFIX)).alias(
            "billing_month"
        ),
        zero.alias("previous_reading"),
        zero.alias("current_reading"),
        zero.alias("units_consumed"),
    )


def readings_of_month(meter_reading: DataFrame, month: str) -> DataFrame:
    return meter_reading.where(F.col("billing_month") == month)


def delete_readings(
    meter_reading: DataFrame, bill: DataFrame, doomed: DataFrame
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Remove readings (rows of ``doomed``) and the bills of the same connection
    and month. Returns (remaining readings, remaining bills, deletion log)."""
    ids = doomed.select("reading_id").distinct()
    keys = doomed.select("connection_id", "billing_month").distinct()
    gone_bills = bill.where(F.col("connection_id").isNotNull()).join(
        keys, ["connection_id", "billing_month"], "left_semi"
    )
    log = ids.select(F.lit("meter_reading").alias("table_name"), F.col("reading_id").alias("row_id")).unionByName(
        gone_bills.select(F.lit("bill").alias("table_name"), F.col("bill_id").alias("row_id"))
    )
    readings_left = meter_reading.join(ids, "reading_id", "left_anti")
    bills_left = bill.join(gone_bills.select("bill_id"), "bill_id", "left_anti")
    return readings_left, bills_left, log


def correction_feed(meter_reading: DataFrame) -> DataFrame:
    """Corrected resubmissions found in the reading table.

    A resubmission is a later row (higher id) for a (connection, month) whose
    current value differs from the first row's; the latest one per key wins.
    Both choices are per-key aggregates joined back, so a heavily resubmitted
    month is reduced map-side.
    """
    d = distinct_readings(meter_reading)
    firsts = d.groupBy("connection_id", "billing_month").agg(
        F.min(F.struct("reading_id", "current_reading")).alias("_f")
    )
    later = d.join(firsts, ["connection_id", "billing_month"]).where(
        (F.col("reading_id") > F.col("_f.reading_id")) & (F.col("current_reading") != F.col("_f.current_reading"))
    )
    return (
        later.groupBy("connection_id", "billing_month")
        .agg(F.max(F.struct("reading_id", *[c for c in READING_FIELDS if c != "reading_id"])).alias("_l"))
        .select(*[F.col(f"_l.{c}").alias(c) for c in READING_FIELDS])
    )


def correct_readings(
    readings: DataFrame,
    bill: DataFrame,
    feed: DataFrame,
) -> DataFrame:
    """Judge corrections against the stored canonical readings.

    A correction replaces the stored reading of its (connection, month) only
    when that reading is the connection's newest well-formed month (a newer
    reading would otherwise no longer continue from it), the corrected
    previous value equals the stored previous value (it still continues from
    the reading before), and the meter does not run backwards. Reasons:
    'no_stored_reading', 'not_latest', 'gap', 'decrease'. The stored id is
    kept; the bill of the same connection and month is the one to drop.
    """
    months = readings.where(is_month("billing_month"))
    newest = months.groupBy("connection_id").agg(F.max("billing_month").alias("_newest"))
    stored = readings.select(
        "connection_id",
        "billing_month",
        F.col("reading_id").alias("stored_reading_id"),
        F.col("previous_reading").alias("_stored_prev"),
        F.col("current_reading").alias("old_current_reading"),
    )
    bills = bill.where(F.col("connection_id").isNotNull()).groupBy("connection_id", "billing_month").agg(
        F.min("bill_id").alias("dropped_bill_id")
    )
    j = (
        feed.select(
            "connection_id",
            "billing_month",
            F.col("reading_id").alias("correction_id"),
            "previous_reading",
            F.col("current_reading").alias("new_current_reading"),
            "captured_at",
        )
        .join(stored, ["connection_id", "billing_month"], "left")
        .join(newest, "connection_id", "left")
        .join(bills, ["connection_id", "billing_month"], "left")
    )
    reason = (
        F.when(F.col("stored_reading_id").isNull(), F.lit("no_stored_reading"))
        .when(F.col("billing_month") != F.col("_newest"), F.lit("not_latest"))
        .when(F.col("previous_reading") != F.col("_stored_prev"), F.lit("gap"))
        .when(F.col("new_current_reading") < F.col("previous_reading"), F.lit("decrease"))
    )
    ok = reason.isNull()
    return j.select(
        F.col("stored_reading_id").alias("reading_id"),
        "correction_id",
        "connection_id",
        "billing_month",
        "previous_reading",
        "old_current_reading",
        "new_current_reading",
        "captured_at",
        F.when(ok, F.col("new_current_reading") - F.col("previous_reading")).cast(UNITS).alias("units"),
        ok.alias("accepted"),
        reason.alias("reason"),
        F.when(ok, F.col("dropped_bill_id")).alias("dropped_bill_id"),
    )
