"""The canonical view of meter readings used by every consumption report.

Raw readings arrive as typed in: rows loaded twice, corrected resubmissions of
the same month under a new id, and a typed ``units_consumed`` that is often 0.
Reports therefore work on R:

* identical repeated rows count once;
* per (connection_id, billing_month) only the row with the lowest reading_id;
* units = current_reading - previous_reading (the typed value is ignored).

The choice is an aggregate with one ``min_by`` per column. It combines map-side,
so each map task sends at most one row per key, however often a month was
resubmitted. A report that uses two columns reads and shuffles only those, and
its filters on month or connection reach the scan. The result stays partitioned
by (connection, month), and a connection holds at most one row per month text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterwise.schema import SCHEMAS, UNITS

READING_COLUMNS = [f.name for f in SCHEMAS["meter_reading"].fields]


def first_per_connection_month(readings: DataFrame) -> DataFrame:
    """Keep, per (connection_id, billing_month), the row with the lowest reading_id.

    Identical copies share a reading_id, so they collapse here too.
    """
    keys = ["connection_id", "billing_month"]
    cols = [c for c in READING_COLUMNS if c in readings.columns]
    rest = [c for c in cols if c not in [*keys, "reading_id"]]
    first = [F.min_by(c, "reading_id").alias(c) for c in rest]
    return readings.groupBy(*keys).agg(F.min("reading_id").alias("reading_id"), *first).select(*cols)


def last_per_connection_month(readings: DataFrame) -> DataFrame:
    """Keep, per (connection_id, billing_month), the row with the highest reading_id: the newest correction."""
    keys = ["connection_id", "billing_month"]
    rest = [c for c in readings.columns if c not in [*keys, "reading_id"]]
    last = [F.max_by(c, "reading_id").alias(c) for c in rest]
    return readings.groupBy(*keys).agg(F.max("reading_id").alias("reading_id"), *last).select(*readings.columns)


def with_units(readings: DataFrame, name: str = "units") -> DataFrame:
    """units = current - previous, kept at the stored (14,3) scale."""
    return readings.withColumn(
        name, (F.col("current_reading") - F.col("previous_reading")).cast(UNITS)
    )


def canonical_readings(meter_reading: DataFrame) -> DataFrame:
    """R: one reading per (connection, month), lowest id wins, units recomputed."""
    return with_units(first_per_connection_month(meter_reading))


def distinct_readings(meter_reading: DataFrame) -> DataFrame:
    """Identical repeated rows once (rows equal in reading_id are copies).

    An aggregate on (connection_id, reading_id): copies collapse map-side
    before anything is shuffled.
    """
    return meter_reading.dropDuplicates(["connection_id", "reading_id"])
