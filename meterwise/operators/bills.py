"""The bill ledger: overdue rule, lists, search, payments and invoices.

The ledger is the largest table, and one municipal account can hold a tenth of
it. Operators therefore aggregate before they join (partial aggregation
absorbs the hot account), select per-key winners with aggregates or window
group limits rather than whole-group sorts, and leave the choice between a
broadcast and a sort-merge join to adaptive execution, which measures the
actual sizes and splits skewed partitions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterwise.functions.rules import (
    OVERDUE,
    PAID,
    UNPAID,
    as_date,
    date_text,
    due_next_15th,
    is_month,
    overdue_status,
    second_text,
    wall_clock_literal,
)
from meterwise.schema import MONEY_SUM, UNITS


def with_overdue(bill: DataFrame, as_of: dt.date | str) -> DataFrame:
    """The ledger after the overdue rule (exactly 'Unpaid' and past due)."""
    return bill.withColumn("payment_status", overdue_status("payment_status", "due_date", as_of))


def overdue_sweep(bill: DataFrame, as_of: dt.date | str) -> DataFrame:
    return with_overdue(bill, as_of).select("bill_id", "payment_status")


def bill_list(bill: DataFrame, as_of: dt.date | str) -> DataFrame:
    """All bills with 0 for a missing consumer or connection, newest due first."""
    return (
        with_overdue(bill, as_of)
        .select(
            "bill_id",
            F.coalesce("consumer_id", F.lit(0)).alias("consumer_id"),
            F.coalesce("connection_id", F.lit(0)).alias("connection_id"),
            F.col("billing_month").alias("month"),
            F.col("units_consumed").alias("units"),
            "amount",
            F.col("payment_status").alias("status"),
            "due_date",
        )
        .orderBy(F.col("due_date").desc(), F.col("bill_id").desc())
        .withColumn("due_date", date_text("due_date"))
    )


def consumer_bills(bill: DataFrame, consumer_id: int, as_of: dt.date | str) -> DataFrame:
    return with_overdue(bill.where(F.col("consumer_id") == consumer_id), as_of).select(
        "bill_id",
        "connection_id",
        F.col("billing_month").alias("month"),
        F.col("units_consumed").alias("units"),
        "amount",
        F.col("payment_status").alias("status"),
        date_text("due_date").alias("due_date"),
    )


def open_bills(bill: DataFrame) -> DataFrame:
    """Bills whose status is exactly 'Unpaid' or 'Overdue'."""
    return bill.where(F.col("payment_status").isin(UNPAID, OVERDUE)).select(
        "bill_id",
        "consumer_id",
        "billing_month",
        "amount",
        "payment_status",
        date_text("due_date").alias("due_date"),
    )


def _contains_facet(id_col: str, facet: str):
    if facet == "":
        return F.lit(True)
    text = F.coalesce(F.col(id_col).cast("string"), F.lit(""))
    return text.contains(facet)


def bill_search(
    bill: DataFrame,
    bill_like: str = "",
    conn_like: str = "",
    status: str = "",
    month: str = "",
    sort: str = "amount",
    descending: bool = True,
) -> DataFrame:
    """Faceted search: id texts contain the facets, status and month are equal.

    An empty facet matches everything. Sorted by ``sort`` then bill_id, in the
    same direction.
    """
    cond = _contains_facet("bill_id", bill_like) & _contains_facet("connection_id", conn_like)
    if status:
        cond = cond & (F.col("payment_status") == status)
    if month:
        cond = cond & (F.col("billing_month") == month)
    key = F.col(sort).desc() if descending else F.col(sort).asc()
    tie = F.col("bill_id").desc() if descending else F.col("bill_id").asc()
    return (
        bill.where(cond)
        .select(
            "bill_id",
            F.coalesce("connection_id", F.lit(0)).alias("connection_id"),
            "billing_month",
            "payment_status",
            "amount",
        )
        .orderBy(key, tie)
    )


def bill_tariff(bill: DataFrame, consumer: DataFrame, slab: DataFrame) -> DataFrame:
    """Bills with consumer name and slab rate (inner joins)."""
    return (
        bill.join(consumer.select("consumer_id", "full_name"), "consumer_id")
        .join(slab.select("slab_id", "consumer_category", "rate_per_unit", "fixed_charge"), "slab_id")
        .select(
            "bill_id",
            "full_name",
            "billing_month",
            "units_consumed",
            "amount",
            "payment_status",
            "consumer_category",
            "rate_per_unit",
            "fixed_charge",
            date_text("due_date").alias("due_date"),
        )
    )


def bills_above_average(bill: DataFrame, consumer: DataFrame) -> DataFrame:
    """Bills above the (unrounded) average amount, with the consumer's name."""
    avg = bill.agg(F.avg("amount").alias("_avg"))
    return (
        bill.crossJoin(F.broadcast(avg))
        .where(F.col("amount") > F.col("_avg"))
        .join(consumer.select("consumer_id", "full_name"), "consumer_id")
        .select(
            "bill_id",
            "full_name",
            "billing_month",
            "amount",
            F.round("_avg", 2).cast("decimal(18,2)").alias("avg_bill_amount"),
        )
    )


def consumer_bill_totals(consumer: DataFrame, bill: DataFrame) -> DataFrame:
    """Every consumer with its number of bills and billed total (0 if none)."""
    per = bill.groupBy("consumer_id").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("amount").alias("_sum")
    )
    return consumer.join(per, "consumer_id", "left").select(
        "consumer_id",
        "full_name",
        "permanent_address",
        F.coalesce("_n", F.lit(0)).cast("bigint").alias("total_bills"),
        F.coalesce("_sum", F.lit(0)).cast(MONEY_SUM).alias("total_billed_amount"),
    )


def consumer_stats(consumer: DataFrame, connection: DataFrame, bill: DataFrame) -> DataFrame:
    """Per consumer: Active meters, bills not exactly 'Paid' and their total."""
    meters = (
        connection.where(F.col("status") == "Active")
        .groupBy("consumer_id")
        .agg(F.count(F.lit(1)).alias("_m"))
    )
    pending = (
        bill.where(F.col("payment_status") != PAID)
        .groupBy("consumer_id")
        .agg(F.count(F.lit(1)).alias("_p"), F.sum("amount").alias("_due"))
    )
    return (
        consumer.select("consumer_id")
        .join(meters, "consumer_id", "left")
        .join(pending, "consumer_id", "left")
        .select(
            "consumer_id",
            F.coalesce("_m", F.lit(0)).cast("bigint").alias("meters"),
            F.coalesce("_p", F.lit(0)).cast("bigint").alias("pending_bills"),
            F.coalesce("_due", F.lit(0)).cast(MONEY_SUM).alias("total_due"),
        )
    )


def consumer_arrears(bill: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Consumers with overdue bills: how many, how much, oldest due date."""
    return (
        with_overdue(bill, as_of)
        .where(F.col("consumer_id").isNotNull() & (F.col("payment_status") == OVERDUE))
        .groupBy("consumer_id")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("overdue_bills"),
            F.sum("amount").cast(MONEY_SUM).alias("overdue_amount"),
            F.min("due_date").alias("oldest_due"),
        )
    )


def recent_bills(bill: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` highest bill_ids of each consumer.

    ``row_number() <= n`` lets Spark insert a partial per-key limit before the
    shuffle (window group limit), so a consumer with millions of bills sends
    at most ``n`` rows per map task, not its whole history.
    """
    w = Window.partitionBy("consumer_id").orderBy(F.col("bill_id").desc())
    return (
        bill.where(F.col("consumer_id").isNotNull())
        .withColumn("recency", F.row_number().over(w))
        .where(F.col("recency") <= n)
        .select(
            "consumer_id",
            "bill_id",
            "billing_month",
            "amount",
            "payment_status",
            F.col("recency").cast("bigint"),
        )
    )


def status_labels(bill: DataFrame, connection: DataFrame) -> DataFrame:
    """Badge colour, payable flag and default load of each bill."""
    status = F.col("payment_status")
    badge = (
        F.when(status == PAID, "blue").when(status == OVERDUE, "red").otherwise("gray")
    )
    payable = F.coalesce(status != PAID, F.lit(True))
    conn = connection.select(
        "connection_id",
        F.when(F.col("connection_type") == "Domestic", "2kW").otherwise("5kW").alias("default_load"),
    )
    return bill.select("bill_id", "payment_status", "connection_id").join(
        conn, "connection_id", "left"
    ).select("bill_id", badge.alias("badge"), payable.alias("payable"), "default_load")


def collection_by_month(bill: DataFrame) -> DataFrame:
    """Per billing month: bills, billed, paid, collection rate, paid late."""
    paid = F.col("payment_status") == PAID
    late = paid & (F.to_date("paid_on") > F.col("due_date"))
    g = bill.groupBy("billing_month").agg(
        F.count(F.lit(1)).alias("bills"),
        F.sum("amount").alias("_billed"),
        F.coalesce(F.sum(F.when(paid, F.col("amount"))), F.lit(0)).alias("_paid"),
        F.count(F.when(late, 1)).alias("paid_late"),
    )
    billed = F.col("_billed").cast(MONEY_SUM)
    paid_sum = F.col("_paid").cast(MONEY_SUM)
    return g.select(
        "billing_month",
        F.col("bills").cast("bigint"),
        billed.alias("billed"),
        paid_sum.alias("paid"),
        F.when(billed != 0, paid_sum.cast("double") / billed.cast("double")).alias(
            "collection_rate"
        ),
        F.col("paid_late").cast("bigint"),
    )


def bill_reading_mismatch(bill: DataFrame, readings: DataFrame) -> DataFrame:
    """Bills whose units differ from the canonical reading of the same month."""
    r = readings.select(
        "connection_id", "billing_month", F.col("units").alias("reading_units")
    )
    return (
        bill.where(F.col("connection_id").isNotNull())
        .select("bill_id", "connection_id", "billing_month", F.col("units_consumed").alias("bill_units"))
        .join(r, ["connection_id", "billing_month"])
        .where(F.col("bill_units") != F.col("reading_units"))
        .select(
            "bill_id",
            "connection_id",
            "billing_month",
            "bill_units",
            F.col("reading_units").cast(UNITS),
            (F.col("bill_units") - F.col("reading_units")).cast("decimal(15,3)").alias("difference"),
        )
    )


def due_date_backfill(bill: DataFrame) -> DataFrame:
    """Due date = 15th of the next month for well-formed months, else as stored."""
    return bill.withColumn(
        "due_date",
        F.when(is_month("billing_month"), due_next_15th("billing_month")).otherwise(F.col("due_date")),
    )


def bulk_mark_paid(bill: DataFrame, months: list[str], paid_at: dt.datetime) -> DataFrame:
    """Bills of the chosen months become Paid at ``paid_at``; others unchanged."""
    chosen = F.col("billing_month").isin(*months)
    return bill.withColumn(
        "payment_status", F.when(chosen, F.lit(PAID)).otherwise(F.col("payment_status"))
    ).withColumn("paid_on", F.when(chosen, wall_clock_literal(paid_at)).otherwise(F.col("paid_on")))


def distinct_events(bill_event: DataFrame, event_types: list[str]) -> DataFrame:
    """Events of the given types, copies delivered twice counted once.

    Deduplication is an aggregate on (bill_id, event_id), so copies collapse
    map-side, even when one bill receives a flood of repeated events.
    """
    return bill_event.where(F.col("event_type").isin(*event_types)).dropDuplicates(["bill_id", "event_id"])


def post_payments(bill: DataFrame, bill_event: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply the first 'pay' event per bill; return (ledger, rejected events).

    The first event by (event_at, event_id) is the payment: a per-bill minimum
    that combines map-side. It applies when the bill exists and is not
    exactly 'Paid'; otherwise it is rejected as 'unknown_bill' or
    'already_paid'. Every later event of the bill is a 'repeat'. Posting the
    same feed again changes nothing more and gives the same rejects, as the
    payment that stands on a bill is not rejected.
    """
    ev = distinct_events(bill_event, ["pay"])
    first = ev.groupBy("bill_id").agg(
        F.min(F.struct("event_at", "event_id", "payment_method")).alias("_w")
    ).select(
        "bill_id",
        F.col("_w.event_id").alias("_win_id"),
        F.col("_w.event_at").alias("_paid_on"),
        F.col("_w.payment_method").alias("_method"),
    )
    status = bill.select(
        "bill_id",
        F.col("payment_status").alias("_status"),
        F.struct("paid_on", F.col("payment_method").alias("method")).alias("_stands"),
    )
    posted = F.col("_stands").eqNullSafe(F.struct(F.col("_paid_on").alias("paid_on"), F.col("_method").alias("method")))
    judged = first.join(status, "bill_id", "left").withColumn(
        "_first_reason",
        F.when(F.col("_status").isNull(), "unknown_bill").when((F.col("_status") == PAID) & ~posted, "already_paid"),
    )
    applied = judged.where(F.col("_first_reason").isNull()).select("bill_id", "_paid_on", "_method")
    hit = F.col("_paid_on").isNotNull()
    ledger = (
        bill.join(applied, "bill_id", "left")
        .withColumn("payment_status", F.when(hit, F.lit(PAID)).otherwise(F.col("payment_status")))
        .withColumn("paid_on", F.when(hit, F.col("_paid_on")).otherwise(F.col("paid_on")))
        .withColumn("payment_method", F.when(hit, F.col("_method")).otherwise(F.col("payment_method")))
        .drop("_paid_on", "_method")
    )
    rejects = (
        ev.join(judged.select("bill_id", "_win_id", "_first_reason"), "bill_id")
        .withColumn(
            "reason",
            F.when(F.col("event_id") != F.col("_win_id"), F.lit("repeat")).otherwise(F.col("_first_reason")),
        )
        .where(F.col("reason").isNotNull())
        .select("event_id", "bill_id", "event_type", "payment_method", "event_at", "reason")
    )
    return ledger, rejects


def admin_status_update(
    bill: DataFrame, bill_event: DataFrame, as_of: dt.date | str
) -> tuple[DataFrame, DataFrame]:
    """Apply the last desk setting per bill; return (ledger, rejected events).

    'admin_paid' marks the bill Paid with the event's time and method.
    'admin_unpaid' clears payment and then applies the overdue rule.
    """
    ev = distinct_events(bill_event, ["admin_paid", "admin_unpaid"])
    last = ev.groupBy("bill_id").agg(
        F.max_by(
            F.struct("event_type", "payment_method", "event_at"), F.struct("event_at", "event_id")
        ).alias("_e")
    )
    known = bill.select("bill_id")
    rejects = ev.join(known, "bill_id", "left_anti").withColumn("reason", F.lit("unknown_bill"))
    kind = F.col("_e.event_type")
    paid = kind == "admin_paid"
    unpaid = kind == "admin_unpaid"
    reverted = F.when(F.col("due_date") < as_date(as_of), F.lit(OVERDUE)).otherwise(F.lit(UNPAID))
    ledger = (
        bill.join(last, "bill_id", "left")
        .withColumn(
            "payment_status",
            F.when(paid, F.lit(PAID)).when(unpaid, reverted).otherwise(F.col("payment_status")),
        )
        .withColumn(
            "paid_on",
            F.when(paid, F.col("_e.event_at"))
            .when(unpaid, F.lit(None).cast("timestamp_ntz"))
            .otherwise(F.col("paid_on")),
        )
        .withColumn(
            "payment_method",
            F.when(paid, F.col("_e.payment_method"))
            .when(unpaid, F.lit(None).cast("string"))
            .otherwise(F.col("payment_method")),
        )
        .drop("_e")
    )
    return ledger, rejects


def invoices(
    bill: DataFrame,
    consumer: DataFrame,
    connection: DataFrame,
    area: DataFrame,
    grid: DataFrame,
    slab: DataFrame,
    readings: DataFrame,
    as_of: dt.date | str,
) -> DataFrame:
    """One flat invoice row per bill whose slab exists, after the overdue rule."""
    na = F.lit("N/A")
    conn = connection.select(
        F.col("connection_id").alias("_conn_id"),
        F.col("area_id"),
        F.col("address").alias("_conn_address"),
        F.col("connection_type").alias("_type"),
        F.col("load_assign").alias("_load"),
    )
    cons = consumer.select(
        F.col("consumer_id").alias("_cons_id"),
        F.col("full_name").alias("_name"),
        F.col("permanent_address").alias("_perm"),
    )
    loc = area.select("area_id", "grid_id", F.col("zone").alias("_zone"), F.col("city").alias("_city")).join(
        grid.select("grid_id", F.col("grid_name").alias("_grid")), "grid_id", "left"
    )
    rd = readings.select(
        F.col("connection_id").alias("_r_conn"),
        F.col("billing_month").alias("_r_month"),
        "previous_reading",
        "current_reading",
    )
    b = with_overdue(bill, as_of)
    return (
        b.join(slab.select("slab_id", "rate_per_unit", "fixed_charge"), "slab_id")
        .join(cons, F.col("consumer_id") == F.col("_cons_id"), "left")
        .join(conn, F.col("connection_id") == F.col("_conn_id"), "left")
        .join(loc, "area_id", "left")
        .join(
            rd,
            (F.col("connection_id") == F.col("_r_conn")) & (F.col("billing_month") == F.col("_r_month")),
            "left",
        )
        .select(
            "bill_id",
            "billing_month",
            "units_consumed",
            "amount",
            "payment_status",
            date_text("generated_on").alias("generated_on"),
            date_text("due_date").alias("due_date"),
            second_text("paid_on").alias("paid_on"),
            "payment_method",
            F.coalesce("_cons_id", F.lit(0)).alias("consumer_id"),
            F.coalesce("_name", F.lit("Deleted Consumer")).alias("consumer_name"),
            F.coalesce("_perm", na).alias("permanent_address"),
            F.coalesce("_conn_id", F.lit(0)).alias("connection_id"),
            F.coalesce("_conn_address", F.lit("Deleted Location")).alias("connection_address"),
            F.coalesce("_type", na).alias("connection_type"),
            F.coalesce("_load", na).alias("load_assign"),
            F.coalesce("_zone", na).alias("zone"),
            F.coalesce("_city", na).alias("city"),
            F.coalesce("_grid", na).alias("grid_name"),
            "rate_per_unit",
            "fixed_charge",
            "previous_reading",
            "current_reading",
        )
    )


# Days-past-due buckets of the collections desk, as (label, first day, last day).
AGING_BUCKETS = [("0-30", 0, 30), ("31-60", 31, 60), ("61-90", 61, 90), ("90+", 91, None)]


def arrears_aging(bill: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Overdue amounts per consumer split by days past due at ``as_of``.

    One row per consumer with overdue bills (after the overdue rule): the
    amount in each bucket and the total; bills of deleted consumers (null
    consumer_id) are left out.
    """
    overdue = with_overdue(bill, as_of).where(
        F.col("consumer_id").isNotNull() & (F.col("payment_status") == OVERDUE)
    )
    days = F.datediff(as_date(as_of), F.col("due_date"))
    aggs = []
    for label, lo, hi in AGING_BUCKETS:
        cond = days >= lo if hi is None else days.between(lo, hi)
        aggs.append(
            F.coalesce(F.sum(F.when(cond, F.col("amount"))), F.lit(0)).cast(MONEY_SUM).alias(
                "due_" + label.replace("-", "_").replace("+", "_plus")
            )
        )
    return overdue.groupBy("consumer_id").agg(
        *aggs, F.sum("amount").cast(MONEY_SUM).alias("total_overdue"), F.count(F.lit(1)).alias("overdue_bills")
    )


def slab_revenue(bill: DataFrame, slab: DataFrame) -> DataFrame:
    """Bills, units and amount per tariff slab and billing month."""
    per = bill.groupBy("slab_id", "billing_month").agg(
        F.count(F.lit(1)).alias("bills"),
        F.sum("units_consumed").cast("decimal(18,3)").alias("units"),
        F.sum("amount").cast(MONEY_SUM).alias("amount"),
    )
    return per.join(slab.select("slab_id", "consumer_category"), "slab_id").select(
        "slab_id", "consumer_category", "billing_month", "bills", "units", "amount"
    )


def area_collection_gap(bill: DataFrame, connection: DataFrame, area: DataFrame) -> DataFrame:
    """Per area and billing month: billed, collected, the gap between them and bills paid late.

    Bills are summed per connection and month first, so the ledger's rows are not
    joined one by one. Bills without a known connection and area are left out.
    """
    paid = F.col("payment_status") == PAID
    late = paid & (F.to_date("paid_on") > F.col("due_date"))
    sums = [
        F.count("*").alias("bills"),
        F.sum("amount").alias("billed"),
        F.sum(F.when(paid, F.col("amount")).otherwise(0)).alias("collected"),
        F.count_if(late).alias("paid_late"),
    ]
    per_connection = bill.where("connection_id is not null").groupBy("connection_id", "billing_month").agg(*sums)
    placed = per_connection.join(connection.select("connection_id", "area_id"), "connection_id").join(area.select("area_id"), "area_id")
    total = placed.groupBy("area_id", "billing_month").agg(*(F.sum(c).alias(c) for c in ("bills", "billed", "collected", "paid_late")))
    money = "decimal(18,2)"
    return total.select(
        "area_id",
        "billing_month",
        "bills",
        F.col("billed").cast(money).alias("billed"),
        F.col("collected").cast(money).alias("collected"),
        (F.col("billed") - F.col("collected")).cast(money).alias("gap"),
        "paid_late",
        (F.col("paid_late") / F.col("bills")).alias("late_share"),
    )


def apply_bill_events(
    bill: DataFrame, bill_event: DataFrame, as_of: dt.date | str, opening: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Apply payments and desk settings in their order, then the overdue rule; return (ledger, rejected events).

    Each event counts once. A payment or 'admin_paid' makes its bill Paid,
    'admin_unpaid' makes it Unpaid. A payment of a bill that is Paid at that
    moment is rejected as 'already_paid', an event without a bill as
    'unknown_bill'. The last event that took effect gives ``paid_on`` and
    ``payment_method``. Applying the same events again changes nothing; with
    ``opening``, the ledger before they were first applied, it also gives the same
    rejects.
    """
    after = F.when(F.col("event_type").isin("pay", "admin_paid"), PAID).when(F.col("event_type") == "admin_unpaid", UNPAID)
    events = distinct_events(bill_event, ["pay", "admin_paid", "admin_unpaid"]).withColumn("_after", after)
    before = F.lag("_after").over(Window.partitionBy("bill_id").orderBy("event_at", "event_id"))
    # The order of events is settled before the ledger joins, so only bills with events are sorted.
    judged = events.withColumn("_before", before).join(
        (bill if opening is None else opening).select("bill_id", F.col("payment_status").alias("_stored")), "bill_id", "left"
    )
    paid_before = F.coalesce("_before", "_stored") == PAID
    reason = F.when(F.col("_stored").isNull(), "unknown_bill").when((F.col("event_type") == "pay") & paid_before, "already_paid")
    judged = judged.withColumn("reason", reason)
    effect = F.struct("_after", "event_at", "payment_method")
    last = judged.where("reason is null").groupBy("bill_id").agg(F.max_by(effect, F.struct("event_at", "event_id")).alias("_e"))
    hit, paid = F.col("_e").isNotNull(), F.col("_e._after") == PAID
    applied = bill.join(last, "bill_id", "left").withColumns(
        {
            "payment_status": F.coalesce("_e._after", "payment_status"),
            "paid_on": F.when(hit, F.when(paid, F.col("_e.event_at"))).otherwise(F.col("paid_on")),
            "payment_method": F.when(hit, F.when(paid, F.col("_e.payment_method"))).otherwise(F.col("payment_method")),
        }
    )
    return with_overdue(applied.select(*bill.columns), as_of), judged.where("reason is not null").select(*bill_event.columns, "reason")


def account_statements(opening: DataFrame, closing: DataFrame) -> DataFrame:
    """What every consumer owed at first, was charged, settled, and owes at last.

    ``closing`` holds the bills of ``opening`` in their last state and new ones.
    A bill is owed unless it is exactly Paid.
    """
    first = opening.select("bill_id", (F.col("payment_status") == PAID).alias("_paid_first"))
    bills = closing.where("consumer_id is not null").join(first, "bill_id", "left")
    was_paid, is_paid = F.col("_paid_first"), F.col("payment_status") == PAID

    def total(condition: Column, name: str) -> Column:
        return F.sum(F.when(condition, F.col("amount")).otherwise(0)).cast("decimal(18,2)").alias(name)

    return bills.groupBy("consumer_id").agg(
        total(~was_paid, "opening_due"),
        total(was_paid.isNull(), "new_charges"),
        total(~was_paid & is_paid, "settled"),
        total(was_paid & ~is_paid, "reopened"),
        total(~is_paid, "closing_due"),
        total(F.col("payment_status") == OVERDUE, "overdue_due"),
    )


def account_history(bill: DataFrame) -> DataFrame:
    """Every consumer's charges and payments in order of time, with the running balance.

    A bill is charged at the start of the day that it was generated, and a Paid bill
    also gives a payment. One account can hold a tenth of the ledger, so entries are
    numbered and summed month by month, and each month goes on from the sums of the
    months before it.
    """
    charged = F.col("generated_on").cast("timestamp_ntz")
    owed = F.col("amount").cast("decimal(18,2)")
    charge = F.struct(F.lit("charge").alias("entry"), charged.alias("entry_at"), owed.alias("amount"))
    payment = F.struct(F.lit("payment").alias("entry"), F.coalesce("paid_on", charged).alias("entry_at"), (-owed).cast("decimal(18,2)").alias("amount"))
    entries = F.when(F.col("payment_status") == PAID, F.array(charge, payment)).otherwise(F.array(charge))
    rows = bill.where("consumer_id is not null").select("consumer_id", "bill_id", F.inline(entries)).withColumn("month", F.trunc("entry_at", "month"))
    months = rows.groupBy("consumer_id", "month").agg(F.count("*").alias("entries"), F.sum("amount").alias("total"))
    earlier = Window.partitionBy("consumer_id").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    opening = months.select("consumer_id", "month", F.sum("entries").over(earlier).alias("entries"), F.sum("total").over(earlier).alias("total"))
    within = Window.partitionBy("consumer_id", "month").orderBy("entry_at", "entry", "bill_id").rowsBetween(Window.unboundedPreceding, 0)
    numbered = rows.withColumns({"number": F.count("*").over(within), "sum": F.sum("amount").over(within)}).join(opening, ["consumer_id", "month"])
    return numbered.select(
        "consumer_id",
        (F.col("number") + F.coalesce("entries", F.lit(0))).alias("entry_no"),
        "bill_id",
        "entry",
        "entry_at",
        "amount",
        (F.col("sum") + F.coalesce("total", F.lit(0))).cast("decimal(18,2)").alias("balance"),
    )
