"""Help-desk jobs: threads, queue, lists, intake and status rebuild."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterwise.operators import tickets as T
from meterwise.operators.ranking import row_position
from meterwise.plans.directory import STREET_LIGHTING_ACCOUNT
from meterwise.sources.snapshots import write_snapshot
from meterwise.sources.tables import Tables


def ticket_thread(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every ticket's messages in order with a short time stamp."""
    t = Tables(spark, tables_dir)
    return T.ticket_thread(t.support_ticket, t.ticket_reply)


TICKET_THREAD_SQL = """
SELECT r.ticket_id, r.reply_id, t.subject, r.sender_role, r.message,
  strftime(r.sent_at, '%b %d, %H:%M') AS sent_label,
  row_number() OVER (PARTITION BY r.ticket_id ORDER BY r.sent_at, r.reply_id) AS position
FROM ticket_reply r JOIN support_ticket t ON t.ticket_id = r.ticket_id
"""


def ticket_list(
    spark: SparkSession, tables_dir: str, consumer_id: int = STREET_LIGHTING_ACCOUNT
) -> DataFrame:
    """The street-lighting account's tickets, newest first."""
    return T.ticket_list(Tables(spark, tables_dir).support_ticket, consumer_id)


TICKET_LIST_SQL = """
SELECT ticket_id, subject, status, is_satisfied, strftime(created_at, '%Y-%m-%d %H:%M') AS created_at
FROM support_ticket WHERE consumer_id = 1000000
"""


def ticket_queue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All tickets in desk order: Open, then In Progress, then the rest, newest first."""
    t = Tables(spark, tables_dir)
    return T.ticket_queue(t.support_ticket, t.consumer)


TICKET_QUEUE_SQL = """
SELECT t.ticket_id, t.subject, t.status, t.is_satisfied, strftime(t.created_at, '%Y-%m-%d %H:%M') AS created_at,
  COALESCE(p.consumer_id, 0) AS consumer_id, COALESCE(p.full_name, 'Deleted User') AS consumer_name,
  row_number() OVER (ORDER BY CASE WHEN t.status = 'Open' THEN 1 WHEN t.status = 'In Progress' THEN 2 ELSE 3 END,
                     t.created_at DESC, t.ticket_id DESC) AS queue_position
FROM support_ticket t LEFT JOIN consumer p ON p.consumer_id = t.consumer_id
"""


def ticket_status_rebuild(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every ticket's status and satisfaction rebuilt from its events."""
    t = Tables(spark, tables_dir)
    return T.ticket_status_rebuild(t.support_ticket, t.ticket_reply, t.ticket_status_change)


# The status machine walked event by event for every ticket.
TICKET_STATUS_REBUILD_SQL = """
WITH RECURSIVE ev AS (
  SELECT ticket_id, sent_at AS t, 0 AS kind, reply_id AS id, sender_role AS role,
         CAST(NULL AS VARCHAR) AS new_status, CAST(NULL AS BOOLEAN) AS sat
  FROM ticket_reply WHERE sender_role IN ('consumer', 'admin')
  UNION ALL
  SELECT ticket_id, changed_at, 1, change_id, 'change', new_status, is_satisfied FROM ticket_status_change
),
n AS (
  SELECT *, row_number() OVER (PARTITION BY ticket_id ORDER BY t, kind, id) AS k FROM ev
  WHERE ticket_id IN (SELECT ticket_id FROM support_ticket)
),
walk(ticket_id, k, status, sat) AS (
  SELECT ticket_id, 0, 'Open', CAST(NULL AS BOOLEAN) FROM support_ticket
  UNION ALL
  SELECT w.ticket_id, n.k,
    CASE WHEN n.role = 'admin' THEN CASE WHEN w.status = 'Open' THEN 'In Progress' ELSE w.status END
         WHEN n.role = 'consumer' THEN 'Open'
         ELSE n.new_status END,
    CASE WHEN n.role = 'change' AND n.sat IS NOT NULL THEN n.sat ELSE w.sat END
  FROM walk w JOIN n ON n.ticket_id = w.ticket_id AND n.k = w.k + 1
)
SELECT ticket_id, status, sat AS is_satisfied FROM (
  SELECT *, row_number() OVER (PARTITION BY ticket_id ORDER BY k DESC) AS last_ FROM walk)
WHERE last_ = 1
"""


def run_ticket_status_rebuild(spark: SparkSession, tables_dir: str, out_dir: str, run_id: str = "ticket-status") -> str:
    """Publish the ticket table with rebuilt status and satisfaction."""
    t = Tables(spark, tables_dir, out_dir)
    rebuilt = T.ticket_status_rebuild(t.support_ticket, t.ticket_reply, t.ticket_status_change)
    tickets = t.support_ticket.drop("status", "is_satisfied").join(rebuilt, "ticket_id")
    return write_snapshot(spark, {"support_ticket": tickets}, out_dir, run_id, protect=(tables_dir,), based_on=t.version)


def run_ticket_intake(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str,
    submissions: DataFrame,
    run_id: str = "ticket-intake",
) -> str:
    """Accept or reject submitted requests; publish tickets, first replies and rejects together.

    ``submissions`` holds (ticket_id, consumer_id, subject, created_at,
    message): the requests as submitted, each with its first message.
    """
    from pyspark.sql import functions as F

    t = Tables(spark, tables_dir, out_dir)
    decided = T.ticket_intake(submissions, t.consumer).join(
        submissions.select("ticket_id", "created_at"), "ticket_id"
    )
    # Tickets that an earlier run has published are not added again.
    ok = decided.where("accepted").join(t.support_ticket.select("ticket_id"), "ticket_id", "left_anti")
    tickets = ok.select(
        "ticket_id", "consumer_id", "subject", "status", F.lit(None).cast("boolean").alias("is_satisfied"), "created_at"
    )
    top = t.ticket_reply.agg(F.coalesce(F.max("reply_id"), F.lit(0)).alias("top"))
    numbered = row_position(ok, F.col("ticket_id").cast("double"), [F.col("ticket_id")], "position")
    first_replies = numbered.crossJoin(F.broadcast(top)).select(
        (F.col("top") + F.col("position")).alias("reply_id"),
        "ticket_id",
        F.lit("consumer").alias("sender_role"),
        F.col("first_message").alias("message"),
        F.col("created_at").alias("sent_at"),
    )
    return write_snapshot(
        spark,
        {
            "support_ticket": t.support_ticket.unionByName(tickets),
            "ticket_reply": t.ticket_reply.unionByName(first_replies),
            "ticket_rejects": decided.where(~F.col("accepted")),
        },
        out_dir,
        run_id,
        protect=(tables_dir,),
        based_on=t.version,
    )


def ticket_response_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minutes to the first admin reply of every ticket and whether the 24-hour SLA was missed."""
    t = Tables(spark, tables_dir)
    return T.ticket_response_times(t.support_ticket, t.ticket_reply)


TICKET_RESPONSE_TIMES_SQL = """
WITH per AS (
  SELECT ticket_id, COUNT(CASE WHEN sender_role IN ('consumer', 'admin') THEN 1 END) AS replies,
         MIN(CASE WHEN sender_role = 'admin' THEN sent_at END) AS first_admin
  FROM ticket_reply GROUP BY ticket_id
)
SELECT t.ticket_id, t.status, COALESCE(p.replies, 0) AS replies,
  (epoch(p.first_admin) - epoch(t.created_at)) / 60.0 AS first_response_minutes,
  COALESCE((epoch(p.first_admin) - epoch(t.created_at)) / 60.0 > 1440, TRUE) AS sla_missed
FROM support_ticket t LEFT JOIN per p ON p.ticket_id = t.ticket_id
"""
