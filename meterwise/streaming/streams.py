"""Structured Streaming forms of billing, continuity, payments, tickets and usage.

Three patterns cover the streams here:

* **A key ledger inside foreachBatch** (billing, area usage): each
  micro-batch is a static DataFrame; the first reading of each
  (connection, month) is picked with ordinary batch operators and checked
  against the keys recorded by earlier batches, kept in a table partitioned
  by month so a batch reads only the months it touches. Outputs go to a new
  folder per batch id and attempt; readers take one attempt per batch, so a
  replayed batch is neither lost nor counted twice, and no file is ever
  replaced. No Python runs per key.
* **Update-mode aggregations in the state store** (payments, ticket status)
  where a later event may still change a result: the per-key aggregate lives
  in Spark's state store and each micro-batch writes the changed keys to
  ``<out>/batch_id=<n>/attempt=<a>``; the current result is the newest row
  per key (``latest_per_key``).
* **A state table inside foreachBatch** (continuity): each decision depends on
  the connection's last accepted reading. A micro-batch is judged by the batch
  operator, starting from what earlier batches left of each connection, and
  records the connections that it changed.

Checkpoints hold source offsets and Spark's own state, and state tables tell which
batch wrote a row, so a restarted query resumes where it stopped with its state intact.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meterwise.functions.readings import with_units
from meterwise.functions.rules import due_next_15th, is_baseline, is_month, is_month_or_baseline
from meterwise.operators import billing as G
from meterwise.operators import tickets as T
from meterwise.operators.continuity import continuity_fold
from meterwise.schema import SCHEMAS, UNITS
from meterwise.sources.snapshots import new_attempt

READING_DDL = (
    "reading_id bigint, connection_id bigint, billing_month string, previous_reading decimal(14,3), "
    "current_reading decimal(14,3), units_consumed decimal(14,3), captured_at timestamp_ntz"
)


def stream_table(spark: SparkSession, path: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming read of Parquet files of ``table`` under ``path`` (folder or glob)."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def write_batch(df: DataFrame, table_dir: str, batch_id: int, partition_by: list[str] | None = None) -> None:
    """Write one micro-batch's rows to a new folder ``batch_id=<n>/attempt=<a>``.

    A replayed batch writes another attempt instead of replacing files, and
    readers take one attempt per batch (``read_batches``).
    """
    w = df.write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(f"{table_dir}/batch_id={batch_id}/attempt={new_attempt()}")


def batch_writer(table_dir: str, transform: Callable[[DataFrame], DataFrame] | None = None):
    """foreachBatch function writing each micro-batch with ``write_batch``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(transform(batch) if transform else batch, table_dir, batch_id)

    return write


def read_batches(spark: SparkSession, table_dir: str, schema: str | None = None) -> DataFrame:
    """All micro-batch rows under ``table_dir``, one attempt (the newest) per batch."""
    reader = spark.read
    if schema:
        reader = reader.schema(schema + ", batch_id bigint, attempt string")
    df = reader.parquet(table_dir)
    chosen = df.select("batch_id", "attempt").distinct().groupBy("batch_id").agg(F.max("attempt").alias("attempt"))
    # One row for each batch. A shuffle would bring all rows of a batch to one task.
    return df.join(F.broadcast(chosen), ["batch_id", "attempt"]).drop("attempt")


def latest_per_key(spark: SparkSession, table_dir: str, keys: list[str], schema: str | None = None) -> DataFrame:
    """The newest written row of every key across all micro-batch folders."""
    df = read_batches(spark, table_dir, schema)
    w = Window.partitionBy(*keys).orderBy(F.col("batch_id").desc())
    return df.withColumn("_k", F.row_number().over(w)).where("_k = 1").drop("_k", "batch_id")


# -- first reading per (connection, month) ------------------------------------

KEY_SCHEMA = "connection_id bigint, billing_month string, month_folder string, batch_id bigint, attempt string"


def _month_folder() -> Column:
    # Malformed month texts share one folder, so their number does not depend on what is typed in.
    return F.when(is_month_or_baseline("billing_month"), F.col("billing_month")).otherwise("other").alias("month_folder")


def _folders_of(batch: DataFrame) -> list[str]:
    # The months of one micro-batch, at most those of the calendar: only their part of the key table is read.
    return [r[0] for r in batch.select(_month_folder()).distinct().collect()]


def new_first_readings(batch: DataFrame, keys_dir: str, batch_id: int) -> DataFrame:
    """Readings of a micro-batch that are the first of their (connection, month).

    Within the batch the lowest reading_id per key wins (a window inside one
    hash partitioning); keys already recorded by an earlier batch are removed
    with an anti join against the key table, read only for the months the
    batch touches. Readings arrive in id order, so the first time a key is
    seen it carries the lowest id. A replayed batch ignores its own earlier
    output (only batch ids below its own count).
    """
    w = Window.partitionBy("connection_id", "billing_month").orderBy("reading_id")
    first = batch.withColumn("_k", F.row_number().over(w)).where("_k = 1").drop("_k")
    spark = batch.sparkSession
    if batch_id > 0:
        seen = recorded_keys(spark, keys_dir, batch_id, F.col("month_folder").isin(_folders_of(first)))
        first = first.join(seen.select("connection_id", "billing_month"), ["connection_id", "billing_month"], "left_anti")
    return first


def recorded_keys(spark: SparkSession, keys_dir: str, batch_id: int, months: Column) -> DataFrame:
    """Keys of the chosen months from batches before ``batch_id``."""
    return rows_before(spark, keys_dir, KEY_SCHEMA, batch_id).where(months)


def rows_before(spark: SparkSession, table_dir: str, schema: str, batch_id: int) -> DataFrame:
    """Rows that batches before ``batch_id`` wrote: the newest summary, and the batches after it."""
    # Batches run one after another, so every earlier batch has written its (possibly empty) folder by now.
    rows = spark.read.schema(schema).parquet(table_dir).where(F.col("batch_id") < batch_id)
    summed_up = _newest_before(spark, f"{table_dir}{SUMMARY}", batch_id)
    if summed_up is None:
        return rows
    summary = spark.read.schema(schema).parquet(f"{table_dir}{SUMMARY}").where(F.col("batch_id") == summed_up)
    return rows.where(F.col("batch_id") > summed_up).unionByName(summary)


#: Where the rows of all batches up to one are written together.
SUMMARY = "-summary"


def _newest_before(spark: SparkSession, table_dir: str, batch_id: int) -> int | None:
    """The newest batch before ``batch_id`` with a folder under ``table_dir``."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(table_dir)
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.exists(folder):
        return None
    # A folder without attempt was never completed; Spark marks complete ones.
    found = files.globStatus(spark._jvm.org.apache.hadoop.fs.Path(f"{table_dir}/batch_id=*/attempt=*/_SUCCESS")) or []
    ids = [int(f.getPath().getParent().getParent().getName().partition("=")[2]) for f in found]
    return max((i for i in ids if i < batch_id), default=None)


def record_keys(first: DataFrame, keys_dir: str, batch_id: int, spread: int = 4) -> None:
    """Record the batch's new keys, partitioned by month inside the batch's folder.

    Keys are clustered by month before writing (each month over ``spread``
    tasks), so a batch writes a few files per month rather than one per
    month per task. A replayed batch adds another attempt; repeated keys are
    harmless to the anti join that reads them.
    """
    write_batch(
        first.select("connection_id", "billing_month", _month_folder()).repartition(
            F.col("month_folder"), F.pmod(F.xxhash64("connection_id"), F.lit(spread))
        ),
        keys_dir,
        batch_id,
        partition_by=["month_folder"],
    )


# -- billing -------------------------------------------------------------------

BILL_SCHEMA = (
    "reading_id bigint, connection_id bigint, billing_month string, units decimal(18,3), slab_id bigint, "
    "amount decimal(18,2), unbilled_units decimal(18,3), due_date date, reason string"
)


def charge_first_readings(first: DataFrame, connection: DataFrame, arrays: DataFrame) -> DataFrame:
    """Stepped-tariff bills of first readings (baseline rows and unknown connections skipped)."""
    r = G.billable(with_units(first)).join(connection.select("connection_id", "connection_type"), "connection_id")
    fold = G.telescopic_charge(F.col("units"), F.col("_slabs"))
    j = r.join(arrays, F.lower(F.col("connection_type")) == F.col("_category"), "left").withColumn("_f", fold)
    reached = F.col("_f.slab_id").isNotNull()
    return j.select(
        "reading_id",
        "connection_id",
        "billing_month",
        F.col("units").cast("decimal(18,3)").alias("units"),
        F.col("_f.slab_id").alias("slab_id"),
        F.when(reached, F.round(F.col("_f.charge") + F.col("_f.max_fixed"), 2).cast("decimal(18,2)")).alias(
            "amount"
        ),
        F.when(reached, F.col("_f.remaining").cast("decimal(18,3)")).alias("unbilled_units"),
        F.when(is_month("billing_month"), due_next_15th("billing_month")).alias("due_date"),
        F.when(~reached, F.lit("no_slab")).alias("reason"),
    )


def _first_open_month(spark: SparkSession, clock_dir: str, batch_id: int, open_months: int) -> str:
    """The oldest month that still takes readings, counted back from the newest capture time of earlier batches."""
    if batch_id == 0:
        return ""
    times = spark.read.schema("captured_at timestamp_ntz, batch_id bigint, attempt string").parquet(clock_dir).where(F.col("batch_id") < batch_id)
    first = F.date_format(F.add_months(F.to_date(F.max("captured_at")), -open_months), "yyyy-MM")
    return times.agg(first).first()[0] or ""


def start_billing(
    readings: DataFrame,
    connection: DataFrame,
    slab: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    open_months: int | None = None,
    summary_every: int = 50,
) -> StreamingQuery:
    """Bill readings as they arrive: once per (connection, month), never twice.

    Each micro-batch writes its bills under ``<out>/bills/batch_id=<n>``; the
    keys seen so far live in ``<out>/keys``, partitioned by month.
    Connection and slab tables are static inputs.

    With ``open_months``, a month closes so long after it: its keys leave the state,
    and readings that still come for it, or whose month is malformed, are written to
    ``<out>/late`` instead of being billed. Time is the newest capture time of earlier
    batches, so a batch's own order does not matter. Every ``summary_every`` batches
    the keys of open months are written together, and older ones are not read again.
    """
    arrays = G.slab_arrays(slab)

    def bill_open_months(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        first_open = _first_open_month(spark, f"{out_dir}/clock", batch_id, open_months)
        is_open = is_month_or_baseline("billing_month") & (F.col("billing_month") >= first_open)
        write_batch(batch.where(~is_open), f"{out_dir}/late", batch_id)
        bill_batch(batch.where(is_open), batch_id)
        write_batch(batch.agg(F.max("captured_at").alias("captured_at")), f"{out_dir}/clock", batch_id)
        if batch_id % summary_every == summary_every - 1:
            keys = recorded_keys(spark, f"{out_dir}/keys", batch_id + 1, F.col("month_folder") >= first_open)
            keys = keys.select("connection_id", "billing_month", "month_folder").distinct().repartition("month_folder")
            write_batch(keys, f"{out_dir}/keys{SUMMARY}", batch_id, partition_by=["month_folder"])

    def bill_batch(batch: DataFrame, batch_id: int) -> None:
        first = new_first_readings(batch, f"{out_dir}/keys", batch_id).persist()
        write_batch(charge_first_readings(first, connection, arrays), f"{out_dir}/bills", batch_id)
        record_keys(first, f"{out_dir}/keys", batch_id)
        first.unpersist()

    w = readings.writeStream.foreachBatch(bill_open_months if open_months else bill_batch).option("checkpointLocation", checkpoint_dir)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def read_bills(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_batches(spark, f"{out_dir}/bills", BILL_SCHEMA).drop("batch_id")


# -- continuity ----------------------------------------------------------------

#: Reason of a reading that arrived after a higher id of its connection was decided.
LATE = "late"
CONTINUITY_OUT = "reading_id bigint, connection_id bigint, accepted boolean, reason string, units decimal(14,3)"


#: What the readings decided so far leave of each connection: the last accepted value and the highest id.
CONTINUITY_STATE = "connection_id bigint, last decimal(14,3), max_id bigint"


def continuity_stream(readings: DataFrame, state: DataFrame) -> DataFrame:
    """Accept/reject each arriving reading against the connection's state.

    ``state`` has one row per connection (see ``CONTINUITY_STATE``). Besides the
    decision, each row has ``last``, the last accepted value after it.
    """
    rows = readings.where(~is_baseline("billing_month")).drop("units_consumed", "captured_at")
    # Readings come in id order. A lower id is a copy or came too late to be judged; see read_continuity.
    late = F.col("reading_id") <= F.coalesce("max_id", F.lit(-1))
    marked = rows.join(state.select("connection_id", "max_id"), "connection_id", "left").withColumn("pre_reason", F.when(late, LATE))
    touched = state.join(rows.select("connection_id"), "connection_id", "left_semi")
    decided = continuity_fold(marked, state=touched.withColumn("months", F.array().cast("array<string>")))
    units = F.when(F.col("accepted"), F.col("current_reading") - F.col("previous_reading")).cast(UNITS)
    last = F.when(F.col("accepted"), F.col("current_reading")).otherwise(F.col("last_reading"))
    return decided.select("reading_id", "connection_id", "accepted", "reason", units.alias("units"), last.alias("last"))


def _newest_state(rows: DataFrame) -> DataFrame:
    """Each connection's state after its highest decided id."""
    return rows.groupBy("connection_id").agg(F.max_by("last", "max_id").alias("last"), F.max("max_id").alias("max_id"))


def start_continuity(
    readings: DataFrame, out_dir: str, checkpoint_dir: str, available_now: bool = True, summary_every: int = 50
) -> StreamingQuery:
    """Write accepted and rejected readings to separate tables per micro-batch.

    The state of the connections that a batch decides on goes to ``<out>/state``.
    Every ``summary_every`` batches the state of all connections is written
    together, and older folders are not read again.
    """
    state_dir, schema = f"{out_dir}/state", f"{CONTINUITY_STATE}, batch_id bigint, attempt string"

    def judge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # With a limit of 0 the planner knows that there is no state to join.
        before = rows_before(spark, state_dir, schema, batch_id) if batch_id else spark.createDataFrame([], schema).limit(0)
        decided = continuity_stream(batch, _newest_state(before)).persist()
        write_batch(decided.where("accepted").drop("last"), f"{out_dir}/accepted", batch_id)
        write_batch(decided.where("not accepted").drop("last"), f"{out_dir}/rejected", batch_id)
        judged = decided.where(~F.col("reason").eqNullSafe(LATE)).withColumnRenamed("reading_id", "max_id")
        write_batch(_newest_state(judged), state_dir, batch_id)
        decided.unpersist()
        if batch_id % summary_every == summary_every - 1:
            write_batch(_newest_state(rows_before(spark, state_dir, schema, batch_id + 1)), f"{state_dir}{SUMMARY}", batch_id)

    w = readings.writeStream.foreachBatch(judge).option("checkpointLocation", checkpoint_dir)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def read_continuity(spark: SparkSession, out_dir: str) -> DataFrame:
    """One decision per reading: rows marked late whose reading was decided before are copies."""
    accepted, rejected = (read_batches(spark, f"{out_dir}/{name}", CONTINUITY_OUT).drop("batch_id") for name in ("accepted", "rejected"))
    decided = accepted.unionByName(rejected.where(F.col("reason") != LATE))
    late = rejected.where(F.col("reason") == LATE).distinct().join(decided.select("reading_id"), "reading_id", "left_anti")
    return decided.unionByName(late)


# -- payments ------------------------------------------------------------------


def payment_winners(events: DataFrame) -> DataFrame:
    """Running first payment per bill: min of (event_at, event_id) over 'pay' events.

    A copy delivered twice cannot change a minimum, so repeats need no state.
    """
    pay = events.where(F.col("event_type") == "pay")
    return pay.groupBy("bill_id").agg(
        F.min(F.struct("event_at", "event_id", "payment_method")).alias("_w")
    ).select(
        "bill_id",
        F.col("_w.event_id").alias("event_id"),
        F.col("_w.event_at").alias("paid_on"),
        F.col("_w.payment_method").alias("payment_method"),
    )


def start_payments(events: DataFrame, out_dir: str, checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    w = (
        payment_winners(events)
        .writeStream.outputMode("update")
        .foreachBatch(batch_writer(f"{out_dir}/winners"))
        .option("checkpointLocation", checkpoint_dir)
    )
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def applied_payments(spark: SparkSession, out_dir: str, bill: DataFrame) -> DataFrame:
    """Current winners that apply: the bill exists and is not exactly 'Paid'."""
    winners = latest_per_key(spark, f"{out_dir}/winners", ["bill_id"])
    payable = bill.where(F.col("payment_status") != "Paid").select("bill_id")
    return winners.join(payable, "bill_id", "left_semi").select("bill_id", "event_id", "paid_on", "payment_method")


def payment_rejects(spark: SparkSession, out_dir: str, events: DataFrame, bill: DataFrame) -> DataFrame:
    """Events that were not applied, with reason: unknown_bill, already_paid, repeat."""
    winners = latest_per_key(spark, f"{out_dir}/winners", ["bill_id"]).select(
        "bill_id", F.col("event_id").alias("_win")
    )
    status = bill.select("bill_id", F.col("payment_status").alias("_status"))
    pay = events.where(F.col("event_type") == "pay").dropDuplicates(["event_id"])
    j = pay.join(winners, "bill_id", "left").join(status, "bill_id", "left")
    reason = (
        F.when(F.col("event_id") != F.col("_win"), F.lit("repeat"))
        .when(F.col("_status").isNull(), F.lit("unknown_bill"))
        .when(F.col("_status") == "Paid", F.lit("already_paid"))
    )
    return j.withColumn("reason", reason).where(F.col("reason").isNotNull()).drop("_win", "_status")


def write_payment_rejects(spark: SparkSession, out_dir: str, events: DataFrame, bill: DataFrame) -> DataFrame:
    """Write the rejects of all events so far as a table under ``out_dir`` and return it.

    A later event with an earlier time can displace a payment, so rejects are
    settled when they are written, not when an event arrives.
    """
    path = f"{out_dir}/rejects/attempt={new_attempt()}"
    payment_rejects(spark, out_dir, events, bill).write.parquet(path)
    return spark.read.parquet(path)


# -- tickets -------------------------------------------------------------------


def start_ticket_status(
    replies: DataFrame, changes: DataFrame, out_dir: str, checkpoint_dir: str, available_now: bool = True
) -> StreamingQuery:
    """Per-ticket status aggregates, order independent, kept in the state store."""
    agg = T.status_aggregates(T.ticket_events(replies, changes))
    w = (
        agg.writeStream.outputMode("update")
        .foreachBatch(batch_writer(f"{out_dir}/status"))
        .option("checkpointLocation", checkpoint_dir)
    )
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def current_ticket_status(spark: SparkSession, out_dir: str, ticket: DataFrame) -> DataFrame:
    agg = latest_per_key(spark, f"{out_dir}/status", ["ticket_id"])
    return T.status_for_tickets(ticket, T.finish_status(agg))


# -- area usage ----------------------------------------------------------------

USAGE_SCHEMA = "area_id bigint, billing_month string, units decimal(18,3), readings bigint"


def start_area_usage(
    readings: DataFrame, connection: DataFrame, out_dir: str, checkpoint_dir: str, available_now: bool = True
) -> StreamingQuery:
    """Monthly units per area from the first reading of each (connection, month).

    Each micro-batch adds the contribution of its new first readings to
    ``<out>/usage/batch_id=<n>`` (a row per area and month, so one small
    file per batch); a late reading lands in
    its own billing month. Totals are the sum of the contributions, so every
    reading counts once however late it arrives, and a replayed batch
    adds another attempt, of which readers take one.
    """

    def add_batch(batch: DataFrame, batch_id: int) -> None:
        valid = batch.where(is_month("billing_month"))
        first = new_first_readings(valid, f"{out_dir}/keys", batch_id).persist()
        usage = (
            with_units(first)
            .join(connection.select("connection_id", "area_id"), "connection_id")
            .groupBy("area_id", "billing_month")
            .agg(F.sum("units").cast("decimal(18,3)").alias("units"), F.count(F.lit(1)).alias("readings"))
            .repartition(1)
        )
        write_batch(usage, f"{out_dir}/usage", batch_id)
        record_keys(first, f"{out_dir}/keys", batch_id)
        first.unpersist()

    w = readings.writeStream.foreachBatch(add_batch).option("checkpointLocation", checkpoint_dir)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def current_area_usage(spark: SparkSession, out_dir: str) -> DataFrame:
    return (
        read_batches(spark, f"{out_dir}/usage", USAGE_SCHEMA)
        .groupBy("area_id", "billing_month")
        .agg(F.sum("units").cast("decimal(18,3)").alias("total_units"), F.sum("readings").cast("bigint").alias("readings"))
    )
