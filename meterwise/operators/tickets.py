"""Help-desk tickets: threads, the queue, intake and the status machine."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterwise.functions.rules import minute_text, seconds_between, short_stamp, wall_clock_seconds
from meterwise.operators.ranking import row_position

OPEN = "Open"
IN_PROGRESS = "In Progress"
MAX_SUBJECT = 200


def ticket_thread(ticket: DataFrame, reply: DataFrame) -> DataFrame:
    """Every reply of an existing ticket with subject, short stamp and position."""
    w = Window.partitionBy("ticket_id").orderBy("sent_at", "reply_id")
    return reply.join(ticket.select("ticket_id", "subject"), "ticket_id").select(
        "ticket_id",
        "reply_id",
        "subject",
        "sender_role",
        "message",
        short_stamp("sent_at").alias("sent_label"),
        F.row_number().over(w).cast("bigint").alias("position"),
    )


def ticket_list(ticket: DataFrame, consumer_id: int) -> DataFrame:
    return (
        ticket.where(F.col("consumer_id") == consumer_id)
        .orderBy(F.col("created_at").desc(), F.col("ticket_id").desc())
        .select(
            "ticket_id", "subject", "status", "is_satisfied", minute_text("created_at").alias("created_at")
        )
    )


def _priority():
    s = F.col("status")
    return F.when(s == OPEN, 1).when(s == IN_PROGRESS, 2).otherwise(3)


def ticket_queue(ticket: DataFrame, consumer: DataFrame) -> DataFrame:
    """All tickets, Open first, then In Progress, then the rest; newest first.

    The queue position is a global row number computed bucket by bucket, so
    no single task sorts the whole ticket table.
    """
    t = ticket.join(
        consumer.select(F.col("consumer_id").alias("_cid"), F.col("full_name").alias("_name")),
        F.col("consumer_id") == F.col("_cid"),
        "left",
    ).withColumn("_prio", _priority())
    # Sorts ascending exactly like (priority asc, created_at desc): a priority
    # step (1e12 s) exceeds any span of timestamps.
    lead = F.col("_prio").cast("double") * F.lit(1e12) - wall_clock_seconds("created_at").cast("double")
    order = [F.col("_prio").asc(), F.col("created_at").desc(), F.col("ticket_id").desc()]
    positioned = row_position(t, lead, order, "queue_position")
    return positioned.select(
        "ticket_id",
        "subject",
        "status",
        "is_satisfied",
        minute_text("created_at").alias("created_at"),
        F.coalesce("_cid", F.lit(0)).alias("consumer_id"),
        F.coalesce("_name", F.lit("Deleted User")).alias("consumer_name"),
        "queue_position",
    )


def ticket_events(reply: DataFrame, change: DataFrame) -> DataFrame:
    """Replies (consumer/admin only) and status changes on one time line.

    ``key`` orders events: time, then replies before changes, then id.
    """
    r = reply.where(F.col("sender_role").isin("consumer", "admin")).select(
        "ticket_id",
        F.struct(F.col("sent_at").alias("t"), F.lit(0).alias("kind"), F.col("reply_id").alias("id")).alias(
            "key"
        ),
        F.col("sender_role").alias("role"),
        F.lit(None).cast("string").alias("new_status"),
        F.lit(None).cast("boolean").alias("is_satisfied"),
    )
    c = change.select(
        "ticket_id",
        F.struct(F.col("changed_at").alias("t"), F.lit(1).alias("kind"), F.col("change_id").alias("id")).alias(
            "key"
        ),
        F.lit("change").alias("role"),
        "new_status",
        "is_satisfied",
    )
    return r.unionByName(c)


def status_aggregates(events: DataFrame) -> DataFrame:
    """Per-ticket aggregates from which the status machine's result follows.

    A consumer reply always leaves 'Open' and a status change sets its value,
    so the last of these "deciding" events fixes the status; an admin reply
    after it turns exactly 'Open' into 'In Progress' and changes nothing else.
    Satisfaction is the last non-null value set by a status change. All of
    these are order-independent aggregates (max / max_by over the event key),
    so they combine map-side and work as streaming state.
    """
    deciding = F.col("role").isin("consumer", "change")
    decided_status = F.when(F.col("role") == "consumer", F.lit(OPEN)).otherwise(F.col("new_status"))
    return events.groupBy("ticket_id").agg(
        F.max_by(F.when(deciding, decided_status), F.when(deciding, F.col("key"))).alias("_st"),
        F.max(F.when(deciding, F.col("key"))).alias("_st_key"),
        F.max(F.when(F.col("role") == "admin", F.col("key"))).alias("_admin_key"),
        F.max_by(
            F.col("is_satisfied"),
            F.when((F.col("role") == "change") & F.col("is_satisfied").isNotNull(), F.col("key")),
        ).alias("is_satisfied"),
    )


def finish_status(agg: DataFrame) -> DataFrame:
    """Status from the aggregates; with no deciding event the start 'Open' decides."""
    base = F.when(F.col("_st_key").isNull(), F.lit(OPEN)).otherwise(F.col("_st"))
    admin_after = F.col("_admin_key").isNotNull() & (
        F.col("_st_key").isNull() | (F.col("_admin_key") > F.col("_st_key"))
    )
    status = F.when((base == OPEN) & admin_after, F.lit(IN_PROGRESS)).otherwise(base)
    return agg.select("ticket_id", status.alias("status"), "is_satisfied")


def fold_ticket_status(events: DataFrame) -> DataFrame:
    return finish_status(status_aggregates(events))


def status_for_tickets(ticket: DataFrame, folded: DataFrame) -> DataFrame:
    """One row per ticket; tickets without events keep the start status 'Open'."""
    return ticket.select("ticket_id").join(folded, "ticket_id", "left").select(
        "ticket_id",
        F.coalesce(F.col("status"), F.lit(OPEN)).alias("status"),
        "is_satisfied",
    )


def ticket_status_rebuild(ticket: DataFrame, reply: DataFrame, change: DataFrame) -> DataFrame:
    """Every ticket's status and satisfaction rebuilt from its events."""
    return status_for_tickets(ticket, fold_ticket_status(ticket_events(reply, change)))


def ticket_intake(submissions: DataFrame, consumer: DataFrame) -> DataFrame:
    """Accept or reject submitted requests (ticket fields plus first message)."""
    known = consumer.select("consumer_id", F.lit(True).alias("_known"))
    reason = F.when(F.col("_known").isNull(), F.lit("unknown_consumer")).when(
        F.length("subject") > MAX_SUBJECT, F.lit("long_subject")
    )
    j = submissions.join(known, "consumer_id", "left").withColumn("reason", reason)
    ok = F.col("reason").isNull()
    return j.select(
        "ticket_id",
        "consumer_id",
        "subject",
        F.when(ok, F.lit(OPEN)).alias("status"),
        F.when(ok, F.col("message")).alias("first_message"),
        ok.alias("accepted"),
        "reason",
    )


def ticket_response_times(ticket: DataFrame, reply: DataFrame, sla_minutes: int = 24 * 60) -> DataFrame:
    """Per ticket: replies, minutes to the first admin reply and whether the SLA was missed.

    A ticket without an admin reply counts as having missed the SLA.
    """
    per = reply.groupBy("ticket_id").agg(
        F.count(F.when(F.col("sender_role").isin("consumer", "admin"), 1)).alias("replies"),
        F.min(F.when(F.col("sender_role") == "admin", F.col("sent_at"))).alias("_first_admin"),
    )
    minutes = seconds_between("created_at", "_first_admin") / 60.0
    return ticket.select("ticket_id", "status", "created_at").join(per, "ticket_id", "left").select(
        "ticket_id",
        "status",
        F.coalesce(F.col("replies"), F.lit(0)).cast("bigint").alias("replies"),
        minutes.alias("first_response_minutes"),
        F.coalesce(minutes > F.lit(sla_minutes), F.lit(True)).alias("sla_missed"),
    )
