"""Uploaded files of meter readings that are admitted all or nothing.

One reading that breaks a rule rejects its whole file, as one bad row aborts an
insert. Whether a reading continues from the last accepted one then depends on
earlier files, and these on readings of other connections. The files are settled in
rounds: each round judges all readings as if the files that failed before were not
there, until the same files fail again. A file's verdict is right once those of the
earlier files that share connections with it are, so the rounds end with what
judging one file after the other gives.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterwise.functions.rules import is_baseline
from meterwise.operators.continuity import open_month, screen_readings
from meterwise.sources.scratch import Scratch

_JUDGED = "file string, reading_id bigint, reason string"


def _walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Judge rows sorted by connection, file and reading; a row without file carries what earlier readings left."""
    connection = file = object()
    last, months, kept = None, set(), False
    own_last, own_months = None, set()
    for batch in batches:
        columns = [batch.column(n).to_pylist() for n in ("connection_id", "file", "billing_month", "start", "stop", "pre_reason", "months", "failed")]
        reasons = []
        for own, own_file, month, start, stop, reason, known, failed in zip(*columns, strict=True):
            if own != connection:
                connection, file, last, months, kept = own, None, None, set(), False
            if own_file is None:
                last, months = stop, set(known)
                reasons.append(None)
                continue
            if own_file != file:
                # What a file has read counts for later files only if it was admitted.
                if kept:
                    last, months = own_last, months | own_months
                file, own_last, own_months, kept = own_file, last, set(), not failed
            if reason is None:
                if own_last is not None and start != own_last:
                    reason = "gap"
                elif stop < start:
                    reason = "decrease"
                elif start < 0:
                    reason = "negative"
                elif month in months or month in own_months:
                    reason = "duplicate_month"
                else:
                    own_last = stop
                    own_months.add(month)
            reasons.append(reason)
        judged = [batch.column("file"), batch.column("reading_id"), pa.array(reasons, pa.string())]
        yield pa.RecordBatch.from_arrays(judged, ["file", "reading_id", "reason"]).filter(pc.is_valid(judged[0]))


def admit_uploads(feed: DataFrame, state: DataFrame, connection: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Accept or reject whole files of new readings.

    ``feed`` holds readings with ``file``, a name that sorts in the order of upload;
    within a file, readings count in the order of their ids, copies once. ``state``
    is what the readings accepted before left (see ``continuity.accepted_state``).
    Baseline rows are left out. The rules are those of reading intake. Returns each
    reading with ``accepted``, the same for its whole file, and ``reason``: its own
    fault, 'file_rejected' if only others of its file have one, or null.
    """
    scratch = Scratch(feed.sparkSession, "uploads")
    named = feed.where(~is_baseline("billing_month")).withColumn("file", F.coalesce("file", F.lit("")))
    rows = scratch.save(screen_readings(named.dropDuplicates(["reading_id"]), connection, open_month(as_of)))
    whole = [(F.col(c) * 1000).cast("bigint").alias(n) for c, n in (("previous_reading", "start"), ("current_reading", "stop"))]
    steps = rows.select("connection_id", "file", "reading_id", "billing_month", *whole, "pre_reason", F.lit(None).cast("array<string>").alias("months"))
    before = state.join(rows.select("connection_id"), "connection_id", "left_semi")
    before = before.select("connection_id", (F.col("last") * 1000).cast("bigint").alias("stop"), "months")
    steps = scratch.save(steps.unionByName(before, allowMissingColumns=True))

    failed, known = rows.where("pre_reason is not null").select("file").distinct(), None
    failed = scratch.save(failed)
    while (now := _signature(failed)) != known:
        known = now
        marked = steps.join(failed.withColumn("failed", F.lit(True)), "file", "left").withColumn("failed", F.coalesce("failed", F.lit(False)))
        order = ["connection_id", F.asc_nulls_first("file"), "reading_id"]
        judged = scratch.save(marked.repartition("connection_id").sortWithinPartitions(*order).mapInArrow(_walk, _JUDGED))
        failed = scratch.save(judged.where("reason is not null").select("file").distinct())
    verdict = judged.drop("file").join(rows.drop("pre_reason"), "reading_id").join(failed.withColumn("failed", F.lit(True)), "file", "left")
    return verdict.select(
        "file",
        "reading_id",
        "connection_id",
        "billing_month",
        "previous_reading",
        "current_reading",
        F.col("failed").isNull().alias("accepted"),
        F.coalesce("reason", F.when(F.col("failed"), "file_rejected")).alias("reason"),
    )


def _signature(files: DataFrame) -> tuple:
    """Row count and an order-free checksum, to see whether a round changed anything."""
    return tuple(files.agg(F.count("*"), F.sum(F.xxhash64("file").cast("decimal(20,0)"))).first())
