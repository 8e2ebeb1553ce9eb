"""Consumption and loss reports over the canonical readings R.

Every operator takes R (see ``meterwise.functions.readings``), which holds at
most one row per connection and month. Sums are taken per connection first
(partial aggregation map-side), and only that small per-connection result
meets the connection and area tables; grouping by area or zone afterwards
moves a few rows per connection, and the partial aggregate absorbs a hot
area. Per-connection windows work on groups bounded by months of service.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterwise.functions.rules import is_month, month_start
from meterwise.operators.ranking import competition_rank
from meterwise.schema import UNITS, UNITS_SUM


def per_connection_usage(readings: DataFrame) -> DataFrame:
    """(connection_id, units, readings) summed per connection."""
    return readings.groupBy("connection_id").agg(
        F.sum("units").alias("units"), F.count(F.lit(1)).alias("readings")
    )


def usage_with_area(readings: DataFrame, connection: DataFrame, area: DataFrame) -> DataFrame:
    """Per-connection usage joined (inner) to its connection and area."""
    return (
        per_connection_usage(readings)
        .join(connection.select("connection_id", "area_id"), "connection_id")
        .join(area.select("area_id", "zone", "city"), "area_id")
    )


def area_usage(readings: DataFrame, connection: DataFrame, area: DataFrame) -> DataFrame:
    """Total units and number of readings per (zone, city) names as stored."""
    return usage_with_area(readings, connection, area).groupBy("zone", "city").agg(
        F.sum("units").cast(UNITS_SUM).alias("total_units"),
        F.sum("readings").cast("bigint").alias("total_readings"),
    )


def high_usage_areas(
    readings: DataFrame, connection: DataFrame, area: DataFrame, threshold: float | None = None
) -> DataFrame:
    """(zone, city) groups whose total exceeds ``threshold`` (strictly).

    Without a threshold, the average of the group totals is used. The average
    is a one-row aggregate joined back, never collected to the driver.
    """
    totals = area_usage(readings, connection, area).select("zone", "city", "total_units")
    if threshold is not None:
        return totals.where(F.col("total_units") > F.lit(threshold))
    avg = totals.agg(F.avg("total_units").alias("_avg"))
    return (
        totals.crossJoin(F.broadcast(avg))
        .where(F.col("total_units") > F.col("_avg"))
        .drop("_avg")
    )


def top_zones(readings: DataFrame, connection: DataFrame, area: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` zone names with the most units (cities merged), ties by zone."""
    return (
        usage_with_area(readings, connection, area)
        .groupBy("zone")
        .agg(F.sum("units").cast("double").alias("total_units"))
        .orderBy(F.col("total_units").desc(), F.col("zone").asc())
        .limit(k)
    )


def area_month_consumption(readings: DataFrame, connection: DataFrame) -> DataFrame:
    """(area_id, billing_month, consumed) summed over the area's connections."""
    return (
        readings.select("connection_id", "billing_month", "units")
        .join(connection.select("connection_id", "area_id"), "connection_id")
        .groupBy("area_id", "billing_month")
        .agg(F.sum("units").alias("consumed"))
    )


def power_loss_monthly(
    supply: DataFrame, area: DataFrame, connection: DataFrame, readings: DataFrame
) -> DataFrame:
    """Loss per supply row's (zone, city, month, supplied), with a percentage.

    Consumption is aggregated per (area, month) before it meets the supply
    rows, so the join is between two small tables.
    """
    consumed = area_month_consumption(readings, connection).select(
        F.col("area_id").alias("_area"), F.col("billing_month").alias("_month"), "consumed"
    )
    rows = (
        supply.select("area_id", "supply_month", "units_supplied")
        .join(area.select("area_id", "zone", "city"), "area_id")
        .join(
            consumed,
            (F.col("area_id") == F.col("_area")) & (F.col("supply_month") == F.col("_month")),
            "left",
        )
        .select(
            "zone",
            "city",
            "supply_month",
            "units_supplied",
            F.coalesce(F.col("consumed"), F.lit(0)).alias("consumed"),
        )
    )
    grouped = rows.groupBy("zone", "city", "supply_month", "units_supplied").agg(
        F.sum("consumed").alias("units_consumed")
    )
    # Narrow the sums before dividing: Spark sizes a decimal quotient from the
    # operand precisions, and over-wide operands leave only 6 fractional digits,
    # enough to flip a half-away-from-zero rounding at the second place.
    supplied = F.col("units_supplied").cast(UNITS_SUM)
    consumed = F.col("units_consumed").cast(UNITS_SUM)
    loss = (supplied - consumed).cast(UNITS_SUM)
    pct = F.when(supplied != 0, F.round(loss * F.lit(100) / supplied, 2))
    return grouped.select(
        "zone",
        "city",
        "supply_month",
        supplied.alias("units_supplied"),
        consumed.alias("units_consumed"),
        loss.alias("power_loss"),
        pct.cast("decimal(18,2)").alias("loss_percentage"),
    )


def power_loss_total(
    supply: DataFrame, area: DataFrame, connection: DataFrame, readings: DataFrame
) -> DataFrame:
    """Supplied, consumed and lost units per area over all months (doubles).

    Sums are exact decimals; the cast to double happens once at the end.
    """
    supplied = supply.groupBy("area_id").agg(F.sum("units_supplied").alias("_sup"))
    consumed = (
        per_connection_usage(readings)
        .join(connection.select("connection_id", "area_id"), "connection_id")
        .groupBy("area_id")
        .agg(F.sum("units").alias("_con"))
    )
    sup = F.coalesce(F.col("_sup"), F.lit(0))
    con = F.coalesce(F.col("_con"), F.lit(0))
    return (
        area.select("area_id", "zone", "city")
        .join(supplied, "area_id", "left")
        .join(consumed, "area_id", "left")
        .select(
            "area_id",
            "zone",
            "city",
            sup.cast("double").alias("units_supplied"),
            con.cast("double").alias("units_consumed"),
            (sup - con).cast("double").alias("power_loss"),
        )
    )


def chart_series(loss_total: DataFrame) -> DataFrame:
    """Per-area supplied, consumed and share of all consumption."""
    total = loss_total.agg(F.sum("units_consumed").alias("_all"))
    share = F.when(F.col("_all") != 0, F.col("units_consumed") / F.col("_all"))
    return loss_total.crossJoin(F.broadcast(total)).select(
        "area_id", "zone", "units_supplied", "units_consumed", share.alias("consumed_share")
    )


def latest_supply(supply: DataFrame) -> DataFrame:
    """Per (area_id, supply_month) the row recorded last (ties: higher supply_id)."""
    order = F.struct("recorded_at", "supply_id")
    return supply.groupBy("area_id", "supply_month").agg(
        F.max_by(F.struct("supply_id", "units_supplied", "recorded_at"), order).alias("_k")
    ).select("area_id", "supply_month", "_k.supply_id", "_k.units_supplied", "_k.recorded_at")


def month_calendar(first: str, last: str) -> F.Column:
    """Array of 'yyyy-MM' texts from ``first`` to ``last`` inclusive."""
    start = F.to_date(F.lit(first + "-01"))
    end = F.to_date(F.lit(last + "-01"))
    return F.transform(
        F.sequence(start, end, F.expr("interval 1 month")), lambda d: F.date_format(d, "yyyy-MM")
    )


def area_month_scorecard(
    area: DataFrame,
    supply: DataFrame,
    connection: DataFrame,
    readings: DataFrame,
    bill: DataFrame,
    first_month: str = "2023-01",
    last_month: str = "2025-12",
) -> DataFrame:
    """One row per area and calendar month: supply, consumption, loss, billed, collected."""
    grid = area.select("area_id", F.explode(month_calendar(first_month, last_month)).alias("month"))
    sup = latest_supply(supply).select(
        "area_id", F.col("supply_month").alias("month"), F.col("units_supplied").alias("supplied")
    )
    con = area_month_consumption(readings, connection).withColumnRenamed("billing_month", "month")
    billed = (
        bill.where(F.col("connection_id").isNotNull())
        .select("connection_id", "billing_month", "amount", "payment_status")
        .join(connection.select("connection_id", "area_id"), "connection_id")
        .groupBy("area_id", F.col("billing_month").alias("month"))
        .agg(
            F.sum("amount").alias("billed"),
            F.sum(F.when(F.col("payment_status") == "Paid", F.col("amount"))).alias("collected"),
        )
    )
    consumed = F.coalesce(F.col("consumed"), F.lit(0))
    return (
        grid.join(sup, ["area_id", "month"], "left")
        .join(con, ["area_id", "month"], "left")
        .join(billed, ["area_id", "month"], "left")
        .select(
            "area_id",
            "month",
            F.col("supplied").cast(UNITS_SUM).alias("supplied"),
            consumed.cast(UNITS_SUM).alias("consumed"),
            (F.col("supplied") - consumed).cast(UNITS_SUM).alias("loss"),
            F.coalesce(F.col("billed"), F.lit(0)).cast("decimal(18,2)").alias("billed"),
            F.coalesce(F.col("collected"), F.lit(0)).cast("decimal(18,2)").alias("collected"),
        )
    )


def consumption_rank(readings: DataFrame, connection: DataFrame, consumer: DataFrame) -> DataFrame:
    """Consumers ranked by total units over all their connections (ties share)."""
    totals = (
        per_connection_usage(readings)
        .join(connection.select("connection_id", "consumer_id"), "connection_id")
        .join(consumer.select("consumer_id", "full_name"), "consumer_id")
        .groupBy("consumer_id", "full_name")
        .agg(F.sum("units").cast(UNITS_SUM).alias("total_units"))
    )
    return competition_rank(totals, "total_units", "consumption_rank").select(
        "consumer_id", "full_name", "total_units", "consumption_rank"
    )


def month_over_month(readings: DataFrame) -> DataFrame:
    """Units against the previous reading of the connection, by month text."""
    w = Window.partitionBy("connection_id").orderBy("billing_month")
    prev = F.lag("units").over(w)
    return readings.select(
        "reading_id",
        "connection_id",
        "billing_month",
        "units",
        prev.cast(UNITS).alias("prev_month_units"),
        (F.col("units") - prev).cast("decimal(15,3)").alias("change_in_units"),
    )


def latest_reading(readings: DataFrame) -> DataFrame:
    """Per connection, the reading with the greatest month text (binary order)."""
    return readings.groupBy("connection_id").agg(
        F.max_by(
            F.struct("reading_id", "billing_month", "current_reading", "units"), "billing_month"
        ).alias("_r")
    ).select("_r.reading_id", "connection_id", "_r.billing_month", "_r.current_reading", "_r.units")


def last_reading_or_default(connection: DataFrame, meter_reading: DataFrame) -> DataFrame:
    """Per connection, current value and month of its highest-id reading, or 0/'None'."""
    last = meter_reading.groupBy("connection_id").agg(
        F.max_by(F.struct("current_reading", "billing_month"), "reading_id").alias("_r")
    )
    return connection.select("connection_id").join(last, "connection_id", "left").select(
        "connection_id",
        F.coalesce(F.col("_r.current_reading"), F.lit(0).cast(UNITS)).alias("last_current"),
        F.coalesce(F.col("_r.billing_month"), F.lit("None")).alias("last_month"),
    )


def reading_consumer(readings: DataFrame, connection: DataFrame, consumer: DataFrame) -> DataFrame:
    """Readings with their connection's consumer (inner joins)."""
    return (
        readings.join(connection.select("connection_id", "consumer_id"), "connection_id")
        .join(consumer.select("consumer_id", "full_name"), "consumer_id")
        .select(
            "reading_id",
            "connection_id",
            "consumer_id",
            "full_name",
            "billing_month",
            "previous_reading",
            "current_reading",
            "units",
        )
    )


def consumption_quantiles(
    readings: DataFrame, connection: DataFrame, accuracy: int = 10000
) -> DataFrame:
    """Approximate p50/p90/p99 of units per (connection_type, month).

    ``percentile_approx`` keeps a bounded sketch per group (relative rank error
    1/accuracy), so a huge group never has to be sorted in one task.
    """
    r = readings.where(is_month("billing_month") & (F.col("units") > 0)).join(
        connection.select("connection_id", "connection_type"), "connection_id"
    )
    q = F.percentile_approx(F.col("units").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return r.groupBy("connection_type", "billing_month").agg(
        F.count(F.lit(1)).alias("readings"), q.alias("_q")
    ).select(
        "connection_type",
        "billing_month",
        "readings",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"),
    )


def approx_distinct_consumers(
    meter_reading: DataFrame, connection: DataFrame, year: str = "2025", rsd: float = 0.01
) -> DataFrame:
    """HyperLogLog++ estimate of distinct consumers with a reading in ``year``, per area."""
    months = meter_reading.where(
        F.col("billing_month").rlike(rf"^{year}-(0[1-9]|1[0-2])\z")
    ).select("connection_id")
    return (
        months.join(connection.select("connection_id", "consumer_id", "area_id"), "connection_id")
        .groupBy("area_id")
        .agg(F.approx_count_distinct("consumer_id", rsd).cast("double").alias("consumers_estimate"))
    )


def area_loss_trend(
    supply: DataFrame, area: DataFrame, connection: DataFrame, readings: DataFrame
) -> DataFrame:
    """Per area and month: loss percentage and its change from the area's previous month.

    Supply is the latest recorded figure of each (area, month); consumption
    sums the canonical readings of the area's connections. Months without
    supply are left out; a zero supply gives a null percentage. The change is
    null where the calendar month before has no percentage.
    """
    sup = latest_supply(supply).select("area_id", F.col("supply_month").alias("month"), "units_supplied")
    con = area_month_consumption(readings, connection).withColumnRenamed("billing_month", "month")
    j = sup.join(area.select("area_id"), "area_id").join(con, ["area_id", "month"], "left")
    supplied = F.col("units_supplied").cast(UNITS_SUM)
    consumed = F.coalesce(F.col("consumed"), F.lit(0)).cast(UNITS_SUM)
    loss = (supplied - consumed).cast(UNITS_SUM)
    pct = F.when(supplied != 0, F.round(loss * F.lit(100) / supplied, 2)).cast("decimal(18,2)")
    w = Window.partitionBy("area_id").orderBy("month")
    month_before = F.date_format(F.add_months(month_start("month"), -1), "yyyy-MM")
    before = F.when(F.lag("month").over(w) == month_before, F.lag("loss_percentage").over(w))
    return (
        j.select("area_id", "month", supplied.alias("units_supplied"), consumed.alias("units_consumed"), pct.alias("loss_percentage"))
        .withColumn("change_in_loss_percentage", (F.col("loss_percentage") - before).cast("decimal(18,2)"))
    )


def reading_capture_delay(readings: DataFrame, connection: DataFrame, late_after_days: int = 20) -> DataFrame:
    """How long after its month a reading is captured, per area and month.

    Delay = days from the last day of the billing month to the capture date of
    the canonical reading. Well-formed months and known connections only.
    """
    r = readings.where(is_month("billing_month")).join(
        connection.select("connection_id", "area_id"), "connection_id"
    )
    month_end = F.last_day(F.to_date(F.concat(F.col("billing_month"), F.lit("-01"))))
    delay = F.datediff(F.to_date("captured_at"), month_end)
    return r.groupBy("area_id", "billing_month").agg(
        F.count(F.lit(1)).alias("readings"),
        F.avg(delay).alias("avg_delay_days"),
        F.max(delay).alias("max_delay_days"),
        F.count(F.when(delay > late_after_days, 1)).alias("late_readings"),
    ).withColumn("late_share", F.col("late_readings") / F.col("readings"))


#: Hours of the longest month: a load drawn all the time uses at most this many times its power.
HOURS_OF_MONTH = 744


def connection_load_audit(connection: DataFrame, meter_reading: DataFrame, last_month: str = "2026-01") -> DataFrame:
    """Compare each connection's declared load with its peak monthly units.

    The newest entry of a month stands, as corrections replace earlier ones. A
    reading after skipped months covers them too, so its units are spread over
    the months since the one before. A ratio over one means that the connection
    drew more than its declared load can deliver.
    """
    rows = meter_reading.where(is_month("billing_month") & (F.col("billing_month") <= last_month))
    units = (F.col("current_reading") - F.col("previous_reading")).cast("double")
    newest = rows.groupBy("connection_id", "billing_month").agg(F.max_by(units, "reading_id").alias("units"))
    month = F.substring("billing_month", 1, 4).cast("int") * 12 + F.substring("billing_month", 6, 2).cast("int")
    before = F.lag("month").over(Window.partitionBy("connection_id").orderBy("month"))
    spread = newest.withColumn("month", month).withColumn("monthly", F.col("units") / F.coalesce(F.col("month") - before, F.lit(1)))
    # The earliest of equal peaks wins.
    peak = spread.groupBy("connection_id").agg(
        F.max("monthly").alias("peak_units"), F.max_by("billing_month", F.struct("monthly", -F.col("month"))).alias("peak_month")
    )
    number = F.regexp_extract(F.lower("load_assign"), r"^\s*([0-9]+(\.[0-9]+)?)\s*kw\s*\z", 1)
    declared = connection.select("connection_id", F.nullif(number, F.lit("")).cast("double").alias("declared_kw"))
    ratio = F.try_divide(F.col("peak_units"), F.col("declared_kw") * HOURS_OF_MONTH)
    return declared.join(peak, "connection_id", "left").select(
        "connection_id", "declared_kw", "peak_units", "peak_month", ratio.alias("load_ratio"), (ratio > 1).alias("under_declared")
    )


#: Units by which a reading may miss the end of the one before, and the share of usual consumption that counts as a drop.
BREAK_UNITS, DROP_SHARE, USUAL_READINGS = 300, 0.1, 6


def tamper_watchlist(connection: DataFrame, meter_reading: DataFrame, last_month: str = "2026-01") -> DataFrame:
    """Connections whose readings show signs of tampering, with the readings that show each sign.

    The newest entry of a month stands, as corrections replace earlier ones. Signs are
    a meter running backwards, a reading that does not go on near the end of the one
    before, and monthly units far below the mean of the six readings before.
    """
    rows = meter_reading.where(is_month("billing_month") & (F.col("billing_month") <= last_month))
    values = F.struct(F.col("previous_reading").alias("start"), F.col("current_reading").alias("stop"))
    newest = rows.groupBy("connection_id", "billing_month").agg(F.max_by(values, "reading_id").alias("own")).select("connection_id", "billing_month", "own.*")
    month = F.substring("billing_month", 1, 4).cast("int") * 12 + F.substring("billing_month", 6, 2).cast("int")
    order = Window.partitionBy("connection_id").orderBy("month")
    before = order.rowsBetween(-USUAL_READINGS, -1)
    used = (F.col("stop") - F.col("start")).cast("double") / F.coalesce(F.col("month") - F.lag("month").over(order), F.lit(1))
    signs = newest.withColumn("month", month).withColumns({"monthly": used, "ended": F.lag("stop").over(order)})
    usual = F.when(F.count("monthly").over(before) == USUAL_READINGS, F.avg("monthly").over(before))
    signs = signs.withColumns(
        {
            "backward": F.col("stop") < F.col("start"),
            "broken": F.coalesce(F.abs(F.col("start") - F.col("ended")) > BREAK_UNITS, F.lit(False)),
            "drop": F.coalesce((F.col("monthly") >= 0) & (F.col("monthly") < usual * DROP_SHARE), F.lit(False)),
        }
    )
    listed = signs.where("backward or broken or drop").groupBy("connection_id").agg(
        F.count_if("backward").alias("backward"),
        F.count_if("broken").alias("broken"),
        F.count_if("drop").alias("drops"),
        F.max("billing_month").alias("last_month"),
    )
    return listed.join(connection.select("connection_id", "area_id"), "connection_id").select(
        "connection_id", "area_id", "backward", "broken", "drops", "last_month"
    )
