"""Stepped-tariff (telescopic) and flat-rate billing of meter readings.

Tariff slabs are a small, fixed table. They are collapsed into one sorted
array per lower-cased category. The planner sees how small they are and
broadcasts them, so billing does not shuffle the readings: every reading is charged by a fold over
its category's array, an ``aggregate`` expression that runs inside generated
code. The same expressions work unchanged on a stream.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterwise.functions.rules import (
    OVERDUE,
    UNPAID,
    as_date,
    due_next_15th,
)
from meterwise.schema import UNITS_SUM

# Accumulators of the fold: wide enough for any sum of slab charges.
_CHARGE = "decimal(28,7)"
_REMAIN = "decimal(18,3)"
MONEY_OUT = "decimal(18,2)"


def slab_arrays(slab: DataFrame, current_only: bool = False) -> DataFrame:
    """One row per lower-cased category: its slabs sorted by (unit_from, slab_id)."""
    s = slab.where(F.col("effective_to").isNull()) if current_only else slab
    arr = F.array_sort(
        F.collect_list(
            F.struct("unit_from", "slab_id", "unit_to", "rate_per_unit", "fixed_charge")
        )
    )
    return s.groupBy(F.lower("consumer_category").alias("_category")).agg(arr.alias("_slabs"))


def telescopic_charge(units: Column, slabs: Column) -> Column:
    """Fold the sorted slabs: each takes min(remaining, width) at its rate.

    Returns struct(charge, max_fixed, slab_id, remaining). A slab counts as
    reached when units remain as it is visited; only its width matters, so
    gaps between slabs are closed up and units above the last slab remain.
    """
    init = F.struct(
        units.cast(_REMAIN).alias("remaining"),
        F.lit(0).cast(_CHARGE).alias("charge"),
        F.lit(None).cast("decimal(12,2)").alias("max_fixed"),
        F.lit(None).cast("bigint").alias("slab_id"),
    )

    def step(acc: Column, s: Column) -> Column:
        live = acc["remaining"] > 0
        width = (s["unit_to"] - s["unit_from"]).cast(_REMAIN)
        q = F.least(acc["remaining"], width).cast(_REMAIN)
        return F.struct(
            F.when(live, (acc["remaining"] - q).cast(_REMAIN)).otherwise(acc["remaining"]).alias(
                "remaining"
            ),
            F.when(live, (acc["charge"] + q * s["rate_per_unit"]).cast(_CHARGE))
            .otherwise(acc["charge"])
            .alias("charge"),
            F.when(live, F.greatest(acc["max_fixed"], s["fixed_charge"]))
            .otherwise(acc["max_fixed"])
            .alias("max_fixed"),
            F.when(live, s["slab_id"]).otherwise(acc["slab_id"]).alias("slab_id"),
        )

    return F.aggregate(F.coalesce(slabs, F.array().cast(slabs_type())), init, step)


def slabs_type() -> str:
    return (
        "array<struct<unit_from:decimal(14,3),slab_id:bigint,unit_to:decimal(14,3),"
        "rate_per_unit:decimal(10,4),fixed_charge:decimal(12,2)>>"
    )


def billable(readings: DataFrame) -> DataFrame:
    """Drop baseline readings: units 0 and current 0 (the install-month zero row)."""
    return readings.where(~((F.col("units") == 0) & (F.col("current_reading") == 0)))


def charge_readings(readings: DataFrame, connection: DataFrame, slab: DataFrame) -> DataFrame:
    """Telescopic charge of each billable reading with a known connection.

    Adds slab_id, amount, unbilled_units and reason ('no_slab' when nothing is
    reached: units <= 0 or no slab of the connection's category).
    """
    r = billable(readings).join(
        connection.select("connection_id", "consumer_id", "connection_type"), "connection_id"
    )
    arrays = slab_arrays(slab)
    fold = telescopic_charge(F.col("units"), F.col("_slabs"))
    charged = (
        r.join(arrays, F.lower(F.col("connection_type")) == F.col("_category"), "left")
        .withColumn("_f", fold)
        .drop("_slabs", "_category")
    )
    reached = F.col("_f.slab_id").isNotNull()
    return charged.select(
        *[c for c in r.columns],
        F.col("_f.slab_id").alias("slab_id"),
        F.when(reached, F.round(F.col("_f.charge") + F.col("_f.max_fixed"), 2).cast(MONEY_OUT)).alias(
            "amount"
        ),
        F.when(reached, F.col("_f.remaining").cast(UNITS_SUM)).alias("unbilled_units"),
        F.when(~reached, F.lit("no_slab")).alias("reason"),
    )


def telescopic_bill(readings: DataFrame, connection: DataFrame, slab: DataFrame) -> DataFrame:
    return charge_readings(readings, connection, slab).select(
        "reading_id",
        "connection_id",
        "billing_month",
        F.col("units").cast(UNITS_SUM).alias("units"),
        "slab_id",
        "amount",
        "unbilled_units",
        "reason",
    )


def flat_bill(readings: DataFrame, connection: DataFrame, slab: DataFrame) -> DataFrame:
    """Flat charge from the one current slab whose closed range holds the units."""
    r = billable(readings).join(
        connection.select("connection_id", "connection_type"), "connection_id"
    )
    arrays = slab_arrays(slab, current_only=True)
    u = F.col("units")
    pick = F.try_element_at(
        F.filter(F.col("_slabs"), lambda s: (s["unit_from"] <= u) & (u <= s["unit_to"])), F.lit(1)
    )
    j = r.join(arrays, F.lower(F.col("connection_type")) == F.col("_category"), "left").withColumn(
        "_s", pick
    )
    hit = F.col("_s").isNotNull()
    return j.select(
        "reading_id",
        "connection_id",
        "billing_month",
        u.cast(UNITS_SUM).alias("units"),
        F.col("_s.slab_id").alias("slab_id"),
        F.col("_s.rate_per_unit").alias("rate_per_unit"),
        F.col("_s.fixed_charge").alias("fixed_charge"),
        F.round(u * F.col("_s.rate_per_unit") + F.col("_s.fixed_charge"), 2).cast(MONEY_OUT).alias(
            "amount"
        ),
        F.when(~hit, F.lit("no_slab")).alias("reason"),
    )


def bill_fields(charged: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Due date (15th of next month), status at ``as_of`` and generation date."""
    due = due_next_15th("billing_month")
    ok = F.col("reason").isNull()
    return (
        charged.withColumn("due_date", F.when(ok, due))
        .withColumn("generated_on", F.when(ok, as_date(as_of)))
        .withColumn(
            "payment_status",
            F.when(ok, F.when(F.col("due_date") < as_date(as_of), F.lit(OVERDUE)).otherwise(F.lit(UNPAID))),
        )
    )


def billing_run(
    accepted: DataFrame,
    connection: DataFrame,
    slab: DataFrame,
    bill: DataFrame,
    as_of: dt.date | str,
    tariff: str = "telescopic",
    due_policy: str = "next_15th",
    due_days: int = 15,
) -> DataFrame:
    """Bill accepted readings for months the ledger lacks.

    'already_billed' (the ledger has the connection and month) is checked
    first, then the tariff ('no_slab'). ``tariff`` is 'telescopic' (every
    slab of the category, stepped) or 'flat' (the one current slab holding
    the units). ``due_policy`` is 'next_15th' (15th of the month after the
    billing month) or 'plus_days' (``due_days`` after generation). Rejected
    rows keep the reading's keys, consumer and units with null bill fields.
    """
    r = billable(accepted).join(
        connection.select("connection_id", "consumer_id", "connection_type"), "connection_id", "left"
    )
    ledger_keys = (
        bill.where(F.col("connection_id").isNotNull())
        .select("connection_id", "billing_month")
        .distinct()
        .withColumn("_billed", F.lit(True))
    )
    r = r.join(ledger_keys, ["connection_id", "billing_month"], "left")
    units = F.col("units")
    if tariff == "telescopic":
        arrays = slab_arrays(slab)
        j = r.join(arrays, F.lower(F.col("connection_type")) == F.col("_category"), "left").withColumn(
            "_f", telescopic_charge(units, F.col("_slabs"))
        )
        slab_id = F.col("_f.slab_id")
        amount = F.round(F.col("_f.charge") + F.col("_f.max_fixed"), 2)
        unbilled = F.col("_f.remaining")
    elif tariff == "flat":
        arrays = slab_arrays(slab, current_only=True)
        pick = F.try_element_at(
            F.filter(F.col("_slabs"), lambda s: (s["unit_from"] <= units) & (units <= s["unit_to"])), F.lit(1)
        )
        j = r.join(arrays, F.lower(F.col("connection_type")) == F.col("_category"), "left").withColumn("_s", pick)
        slab_id = F.col("_s.slab_id")
        amount = F.round(units * F.col("_s.rate_per_unit") + F.col("_s.fixed_charge"), 2)
        unbilled = F.lit(0)
    else:
        raise ValueError(f"unknown tariff {tariff!r}")
    billed = F.coalesce(F.col("_billed"), F.lit(False))
    reason = F.when(billed, F.lit("already_billed")).when(slab_id.isNull(), F.lit("no_slab"))
    charged = j.select(
        "connection_id",
        "billing_month",
        "consumer_id",
        slab_id.alias("_slab"),
        units.cast(UNITS_SUM).alias("units_consumed"),
        amount.cast(MONEY_OUT).alias("_amount"),
        unbilled.cast(UNITS_SUM).alias("_unbilled"),
        reason.alias("reason"),
    )
    ok = F.col("reason").isNull()
    if due_policy == "next_15th":
        out = bill_fields(charged, as_of)
    elif due_policy == "plus_days":
        out = bill_fields(charged, as_of).withColumn(
            "due_date", F.when(ok, F.date_add(as_date(as_of), due_days))
        ).withColumn(
            "payment_status",
            F.when(ok, F.when(F.col("due_date") < as_date(as_of), F.lit(OVERDUE)).otherwise(F.lit(UNPAID))),
        )
    else:
        raise ValueError(f"unknown due policy {due_policy!r}")
    return out.select(
        "connection_id",
        "billing_month",
        "consumer_id",
        F.when(ok, F.col("_slab")).alias("slab_id"),
        "units_consumed",
        F.when(ok, F.col("_amount")).alias("amount"),
        F.when(ok, F.col("_unbilled")).alias("unbilled_units"),
        "payment_status",
        "generated_on",
        "due_date",
        "reason",
    )


def tariff_revision_impact(
    readings: DataFrame, connection: DataFrame, slab: DataFrame, month: str
) -> DataFrame:
    """Bills of one month under the expired and the current tariff versions.

    Each billable canonical reading of ``month`` is charged twice with the
    stepped tariff: once with the slabs that have an end date (the expired
    version) and once with the open-ended ones (the current version). One row
    per lower-cased category: readings, units, both totals and the change.
    Readings no version can bill count in neither total.
    """
    r = billable(readings.where(F.col("billing_month") == month)).join(
        connection.select("connection_id", F.lower("connection_type").alias("_category")), "connection_id"
    )
    old = slab_arrays(slab.where(F.col("effective_to").isNotNull())).withColumnRenamed("_slabs", "_old")
    new = slab_arrays(slab.where(F.col("effective_to").isNull())).withColumnRenamed("_slabs", "_new")
    j = r.join(old, "_category", "left").join(new, "_category", "left")

    def amount(col: str) -> Column:
        f = telescopic_charge(F.col("units"), F.col(col))
        return F.when(f["slab_id"].isNotNull(), F.round(f["charge"] + f["max_fixed"], 2))

    charged = j.select("_category", "units", amount("_old").alias("_a_old"), amount("_new").alias("_a_new"))
    return charged.groupBy(F.col("_category").alias("consumer_category")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.sum("units").cast(UNITS_SUM).alias("units"),
        F.sum("_a_old").cast(MONEY_OUT).alias("amount_expired"),
        F.sum("_a_new").cast(MONEY_OUT).alias("amount_current"),
        (F.coalesce(F.sum("_a_new"), F.lit(0)) - F.coalesce(F.sum("_a_old"), F.lit(0)))
        .cast(MONEY_OUT)
        .alias("change"),
    )


def slabs_in_force(slab: DataFrame) -> tuple[DataFrame, Column]:
    """All slabs of the category that each slab names (``_named, _all``), and those of them in force on ``generated_on``."""
    category = F.lower("consumer_category").alias("_category")
    slabs = F.struct("unit_from", "slab_id", "unit_to", "rate_per_unit", "fixed_charge", "effective_from", "effective_to")
    versions = slab.groupBy(category).agg(F.array_sort(F.collect_list(slabs)).alias("_all"))
    named = slab.select(F.col("slab_id").alias("_named"), category).join(versions, "_category")
    on = F.col("generated_on")
    in_force = F.filter("_all", lambda s: (s.effective_from <= on) & (s.effective_to.isNull() | (on <= s.effective_to)))
    plain = F.transform(in_force, lambda s: F.struct(s.unit_from, s.slab_id, s.unit_to, s.rate_per_unit, s.fixed_charge))
    return named, plain.cast(slabs_type())


def bill_amount_audit(bill: DataFrame, slab: DataFrame) -> DataFrame:
    """Bills that the stepped tariff in force at their generation would charge otherwise.

    The slab on a bill names its category. The category's slabs are filtered by
    their dates for each bill and folded like at billing, so bills are not
    shuffled. Bills without a known slab, or that reach none, have no expected
    values and are listed too.
    """
    named, in_force = slabs_in_force(slab)
    charge = telescopic_charge(F.col("units_consumed"), in_force)
    # Exploding an array of one computes the charge once, not for each of its later uses.
    charged = bill.join(named, F.col("slab_id") == F.col("_named"), "left").select("*", F.explode(F.array(charge)).alias("_f"))
    expected = F.round(F.col("_f.charge") + F.col("_f.max_fixed"), 2).cast(MONEY_OUT)
    audited = charged.select(
        "bill_id",
        "slab_id",
        F.col("_f.slab_id").alias("expected_slab_id"),
        F.col("amount").cast(MONEY_OUT).alias("amount"),
        F.when(F.col("_f.slab_id").isNotNull(), expected).alias("expected_amount"),
    )
    same = (F.col("amount") == F.col("expected_amount")) & (F.col("slab_id") == F.col("expected_slab_id"))
    return audited.where(~F.coalesce(same, F.lit(False))).withColumn(
        "difference", (F.col("amount") - F.col("expected_amount")).cast(MONEY_OUT)
    )


def invoice_lines(bill: DataFrame, slab: DataFrame) -> DataFrame:
    """Itemise every bill under the stepped tariff in force when it was generated.

    One 'energy' line for each step that takes units, a 'fixed' line with the largest
    fixed charge of the steps reached, and an 'adjustment' for what the billed amount
    differs from these, so lines always add up to it. A bill that reaches no step has
    only an adjustment. Bills are not shuffled: the steps come as one small array for
    each category, and each bill's lines are unfolded beside it.
    """
    named, in_force = slabs_in_force(slab)
    step_type = "struct<slab_id:bigint,units:decimal(14,3),rate_per_unit:decimal(10,4),fixed_charge:decimal(12,2)>"
    start = F.struct(F.col("units_consumed").cast(_REMAIN).alias("left"), F.array().cast(f"array<{step_type}>").alias("steps"))

    def take(acc: Column, s: Column) -> Column:
        units = F.least(acc["left"], (s["unit_to"] - s["unit_from"]).cast(_REMAIN))
        step = F.struct(s["slab_id"], units.alias("units"), s["rate_per_unit"], s["fixed_charge"]).cast(step_type)
        reached = acc["left"] > 0
        return F.struct(
            F.when(reached, acc["left"] - units).otherwise(acc["left"]).cast(_REMAIN).alias("left"),
            F.when(reached, F.concat(acc["steps"], F.array(step))).otherwise(acc["steps"]).alias("steps"),
        )

    none = F.array().cast(slabs_type())
    steps = F.aggregate(F.coalesce(in_force, none), start, take)["steps"]
    rows = bill.join(named, F.col("slab_id") == F.col("_named"), "left")
    # Exploding an array of one computes the steps once, not for each of their later uses.
    rows = rows.select("bill_id", F.col("amount").cast(MONEY_OUT).alias("billed"), F.explode(F.array(steps)).alias("steps"))

    line_type = "struct<line:string,slab_id:bigint,units:decimal(14,3),rate_per_unit:decimal(10,4),amount:decimal(18,2)>"

    def line(kind: str, amount: Column, step: Column | None = None) -> Column:
        values = [F.lit(None) if step is None else step[c] for c in ("slab_id", "units", "rate_per_unit")]
        return F.struct(F.lit(kind), *values, amount).cast(line_type)

    taken = F.filter("steps", lambda s: s["units"] > 0)
    energy = F.transform(taken, lambda s: line("energy", F.round(s["units"] * s["rate_per_unit"], 2), s))
    largest = F.array_max(F.transform("steps", lambda s: s["fixed_charge"]))
    fixed = F.when(F.size("steps") > 0, F.array(line("fixed", largest))).otherwise(F.array().cast(f"array<{line_type}>"))
    lines = F.concat(energy, fixed)
    rows = rows.select("bill_id", "billed", F.explode(F.array(lines)).alias("lines"))
    rest = F.col("billed") - F.aggregate("lines", F.lit(0).cast(MONEY_OUT), lambda total, x: (total + x["amount"]).cast(MONEY_OUT))
    whole = F.concat("lines", F.filter(F.array(line("adjustment", rest)), lambda x: x["amount"] != 0))
    listed = rows.select("bill_id", F.posexplode(whole).alias("at", "item"))
    return listed.select("bill_id", (F.col("at") + 1).cast("bigint").alias("line_no"), "item.*")
