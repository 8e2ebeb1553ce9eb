"""Bills that turn overdue as time passes, from streams of bills and bill events.

Nothing arrives when a due date passes, so the stream keeps a clock: the newest time
that rows carry, less what they may be late. By then all earlier events are there.
Each micro-batch keeps its rows beside the results, moves the clock, and works out the
bills for which something happened or a due date passed since, applying their events
in the order of their own times however they arrived. No Python runs per bill.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meterwise.functions.rules import OVERDUE, PAID, UNPAID
from meterwise.streaming.streams import SUMMARY, read_batches, rows_before, write_batch

TURNED_SCHEMA = "bill_id bigint, overdue_us bigint, settled_us bigint"
#: Stored bills have ``due_us``, the midnight that ends their due date; events have none; ticks have only times.
_SEEN = "bill_id bigint, event_id bigint, status string, due_us bigint, at_us bigint, clock_us bigint"
_ORIGIN = "timestamp_ntz '1970-01-01 00:00:00'"


def _micros(wall_clock: Column) -> Column:
    """Microseconds from 1970 on the wall clock, which no session time zone can move."""
    return F.timestamp_diff("MICROSECOND", F.expr(_ORIGIN), wall_clock.cast("timestamp_ntz"))


def overdue_stream(bills: DataFrame, events: DataFrame, ticks: DataFrame, start: dt.datetime, until: dt.datetime, delay: str) -> DataFrame:
    """What ``start_overdue`` needs to find each bill that turns overdue between ``start`` and ``until``.

    ``bills`` is the ledger as it stood at ``start``. ``ticks`` has one column ``at``:
    times that have come, which let time pass while no event arrives. Events later
    than ``delay`` are lost.
    """
    first, last = (F.lit(t.isoformat(sep=" ")).cast("timestamp_ntz") for t in (start, until))
    midnight = F.date_add("due_date", 1).cast("timestamp_ntz")
    none = {name: F.lit(None).cast(kind).alias(name) for name, kind in (c.split() for c in _SEEN.split(", "))}
    # A bill that is due later cannot turn.
    stored = bills.where(F.col("bill_id").isNotNull() & (midnight < last)).select(
        "bill_id", none["event_id"], F.col("payment_status").alias("status"), _micros(F.greatest(midnight, first)).alias("due_us"), first.alias("at")
    )
    applied = events.where((F.col("event_at") >= first) & (F.col("event_at") < last) & F.col("event_type").isin("pay", "admin_paid", "admin_unpaid"))
    status = F.when(F.col("event_type") == "admin_unpaid", UNPAID).otherwise(PAID).alias("status")
    changes = applied.select("bill_id", "event_id", status, none["due_us"], F.col("event_at").alias("at"))
    times = ticks.select(none["bill_id"], none["event_id"], none["status"], none["due_us"], "at")
    rows = stored.unionByName(changes).unionByName(times)
    clock = _micros(F.col("at") - F.expr(f"interval '{delay}'"))
    return rows.select("bill_id", "event_id", "status", "due_us", _micros(F.col("at")).alias("at_us"), clock.alias("clock_us"))


def _turns(seen: DataFrame, before: int | None, now: int | None, batch_id: int) -> DataFrame:
    """Bills that turned overdue or were settled after ``before`` and up to ``now``, and those of bills new in the batch."""
    rows = seen.where(F.col("bill_id").isNotNull() & (F.col("at_us") <= F.lit(now)))
    is_new = F.col("batch_id") == batch_id
    if before is not None:
        moved = rows.where(is_new | (F.col("at_us") > before) | F.col("due_us").between(before + 1, now))
        rows = rows.join(moved.select("bill_id").distinct(), "bill_id", "left_semi")
    # The stored bill comes first, then its events. Copies of a row change nothing below.
    in_order = Window.partitionBy("bill_id").orderBy("at_us", F.col("due_us").asc_nulls_last(), "event_id")
    is_paid = F.col("status") == PAID
    steps = rows.select(
        "bill_id",
        "at_us",
        "status",
        (is_paid & F.col("due_us").isNull()).alias("settles"),
        F.first("due_us").over(in_order).alias("due"),
        F.first("status").over(in_order).alias("stored"),
        F.first(is_new).over(in_order).alias("is_new"),
        F.count(F.when(is_paid, 1)).over(in_order).alias("payments"),
        F.lead("at_us").over(in_order).alias("next_us"),
    )
    # An unpaid bill turns at once or when its due date passes, if no event comes before that.
    turn = F.greatest("at_us", "due")
    stays = F.col("next_us").isNull() | (F.col("due") <= F.col("next_us"))
    was_overdue = (F.col("payments") == 0) & F.col("stored").eqNullSafe(OVERDUE)
    turns = F.col("due").isNotNull() & (F.col("status") == UNPAID) & (turn <= F.lit(now)) & stays & ~was_overdue
    steps = steps.withColumn("turn", F.when(turns, turn)).where("turn is not null or settles")
    # It stays overdue until it is paid, so only the first turn between two payments counts.
    between = steps.groupBy("bill_id", "payments").agg(
        F.min("turn").alias("overdue_us"), F.min(F.when(F.col("settles"), F.col("at_us"))).alias("paid_us"), F.first("is_new").alias("is_new")
    )
    settled = F.lead("paid_us").over(Window.partitionBy("bill_id").orderBy("payments"))
    found = between.withColumn("settled_us", settled).where("overdue_us is not null")
    if before is not None:
        found = found.where(F.col("is_new") | (F.coalesce("settled_us", "overdue_us") > before))
    return found.select("bill_id", "overdue_us", "settled_us")


def start_overdue(rows: DataFrame, out_dir: str, checkpoint_dir: str, available_now: bool = True, summary_every: int = 50) -> StreamingQuery:
    """Write the bills that turn overdue as their time comes, one folder per micro-batch.

    ``rows`` comes from ``overdue_stream``. What has arrived is kept in ``<out>/seen``;
    every ``summary_every`` batches it is written together, and older folders are not
    read again.
    """
    seen_dir, schema = f"{out_dir}/seen", f"{_SEEN}, batch_id bigint, attempt string"

    def clock(seen: DataFrame) -> int | None:
        return seen.agg(F.max("clock_us")).first()[0]

    def turn_bills(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        before = clock(rows_before(spark, seen_dir, schema, batch_id)) if batch_id else None
        in_time = F.lit(True) if before is None else F.col("due_us").isNotNull() | F.col("bill_id").isNull() | (F.col("at_us") > before)
        write_batch(batch.where(in_time), seen_dir, batch_id)
        seen = rows_before(spark, seen_dir, schema, batch_id + 1)
        write_batch(_turns(seen, before, clock(seen), batch_id), f"{out_dir}/turned", batch_id)
        if batch_id % summary_every == summary_every - 1:
            write_batch(seen.drop("batch_id", "attempt").distinct(), f"{seen_dir}{SUMMARY}", batch_id)

    w = rows.writeStream.foreachBatch(turn_bills).option("checkpointLocation", checkpoint_dir)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def overdue_bills(spark: SparkSession, out_dir: str) -> DataFrame:
    """Each time a bill turned overdue, and when it was settled if it has been."""
    rows = read_batches(spark, f"{out_dir}/turned", TURNED_SCHEMA)
    turned = rows.groupBy("bill_id", "overdue_us").agg(F.max("settled_us").alias("settled_us"))

    def wall_clock(micros: str) -> Column:
        return F.timestamp_add("MICROSECOND", F.col(micros), F.expr(_ORIGIN))

    return turned.select("bill_id", wall_clock("overdue_us").alias("overdue_at"), wall_clock("settled_us").alias("settled_at"))
