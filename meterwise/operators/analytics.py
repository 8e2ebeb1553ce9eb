"""Analytical jobs: premises grouping, forecasts, risk scores, anomaly flags.

Everything is expressed with DataFrame aggregations, joins and windows (and
Spark ML for the one fitted model), so the work is distributed the same way
as the reports: per-connection and per-consumer statistics combine map-side,
population statistics are small aggregates joined back.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterwise.functions.rules import PAID, is_month, normalise_text, seconds_between
from meterwise.operators.components import connected_components
from meterwise.operators.consumption import latest_supply


# -- premises: connected components over shared addresses ----------------------


def address_links(consumer: DataFrame, connection: DataFrame) -> DataFrame:
    """Each consumer with the smallest consumer that shares a normalised address with it.

    One link per consumer and address connects all who share it, so an address
    with very many consumers adds no pairs.
    """
    perm = consumer.select("consumer_id", normalise_text("permanent_address").alias("addr"))
    conn = connection.select("consumer_id", normalise_text("address").alias("addr"))
    known = perm.unionByName(conn).where("addr is not null and consumer_id is not null").distinct()
    first = known.groupBy("addr").agg(F.min("consumer_id").alias("first_id"), F.count("*").alias("n")).where("n > 1")
    return known.join(first, "addr").select("consumer_id", "first_id")


def address_groups(consumer: DataFrame, connection: DataFrame) -> DataFrame:
    """Consumers linked through shared normalised addresses, groups of two or more."""
    labels = connected_components(address_links(consumer, connection)).withColumnRenamed("component", "group_id")
    sizes = labels.groupBy("group_id").agg(F.count("*").alias("group_size"))
    return labels.join(sizes, "group_id").select(F.col("node").alias("consumer_id"), "group_id", "group_size")


# -- consumption forecast -----------------------------------------------------


def consumption_forecast(
    readings: DataFrame, target_month: str = "2025-12", last_training_month: str = "2025-11"
) -> DataFrame:
    """Forecast units of ``target_month`` per connection: seasonal median.

    forecast = (median of the connection's positive monthly units) x (seasonal
    factor of the target calendar month), where the factor is the median,
    over all connections, of a month's units divided by the connection's
    median. Medians resist the gaps, corrections and spikes of raw readings.
    Only well-formed months up to ``last_training_month`` are used; every
    connection id with such a reading gets a forecast.
    """
    train = readings.where(is_month("billing_month") & (F.col("billing_month") <= last_training_month)).select(
        "connection_id", "billing_month", F.col("units").cast("double").alias("u")
    )
    per_conn = train.groupBy("connection_id").agg(
        F.percentile_approx(F.when(F.col("u") > 0, F.col("u")), 0.5, 10000).alias("med"),
        F.max_by("u", "billing_month").alias("last_u"),
    )
    ratios = train.join(per_conn, "connection_id").where((F.col("u") > 0) & (F.col("med") > 0))
    season = ratios.groupBy(F.substring("billing_month", 6, 2).alias("mm")).agg(
        F.percentile_approx(F.col("u") / F.col("med"), 0.5, 10000).alias("factor")
    )
    target_factor = season.where(F.col("mm") == target_month[5:7]).select("factor")
    fc = per_conn.crossJoin(F.broadcast(target_factor.agg(F.max("factor").alias("factor"))))
    value = F.coalesce(
        F.col("med") * F.coalesce(F.col("factor"), F.lit(1.0)), F.greatest(F.col("last_u"), F.lit(0.0)), F.lit(0.0)
    )
    return fc.select("connection_id", F.greatest(value, F.lit(0.0)).alias("forecast_units"))


# -- late payment risk ----------------------------------------------------------


def late_label() -> F.Column:
    """1 = Overdue, or Paid after the due date; 0 = Paid on time; null otherwise."""
    st = F.col("payment_status")
    return (
        F.when(st == "Overdue", F.lit(1.0))
        .when(st == PAID, F.when(F.to_date("paid_on") > F.col("due_date"), 1.0).otherwise(0.0))
    )


def late_payment_risk(
    bill: DataFrame,
    connection: DataFrame,
    train_until: str = "2025-06",
    score_from: str = "2025-07",
    score_until: str = "2025-11",
    prior_weight: float = 5.0,
) -> DataFrame:
    """Risk that a bill is paid late or not at all, from the payer's history.

    Empirical-Bayes rates learned on bills up to ``train_until``: the late
    rate of the connection type is the prior, the consumer's and the
    connection's own late rates are shrunk towards it by ``prior_weight``
    pseudo-bills, and the score averages the two. The scored bills' own
    payment columns are never read.
    """
    labelled = (
        bill.where(F.col("billing_month") <= train_until)
        .withColumn("late", late_label())
        .where(F.col("late").isNotNull())
        .join(connection.select("connection_id", "connection_type"), "connection_id", "left")
    )
    type_rate = labelled.groupBy("connection_type").agg(F.avg("late").alias("type_rate"))
    overall = labelled.agg(F.avg("late").alias("all_rate"))
    by_conn = labelled.groupBy("connection_id").agg(F.sum("late").alias("c_late"), F.count(F.lit(1)).alias("c_n"))
    by_cons = labelled.groupBy("consumer_id").agg(F.sum("late").alias("p_late"), F.count(F.lit(1)).alias("p_n"))
    scored = bill.where(F.col("billing_month").between(score_from, score_until)).select(
        "bill_id", "consumer_id", "connection_id"
    )
    j = (
        scored.join(connection.select("connection_id", "connection_type"), "connection_id", "left")
        .join(type_rate, "connection_type", "left")
        .crossJoin(F.broadcast(overall))
        .join(by_conn, "connection_id", "left")
        .join(by_cons, "consumer_id", "left")
    )
    prior = F.coalesce(F.col("type_rate"), F.col("all_rate"), F.lit(0.0))
    w = F.lit(prior_weight)

    def shrunk(late: str, n: str) -> F.Column:
        return (F.coalesce(F.col(late), F.lit(0.0)) + w * prior) / (F.coalesce(F.col(n), F.lit(0)) + w)

    risk = (shrunk("c_late", "c_n") + shrunk("p_late", "p_n")) / 2
    return j.select("bill_id", F.least(F.greatest(risk, F.lit(0.0)), F.lit(1.0)).alias("risk"))


# -- ticket satisfaction ----------------------------------------------------------


def ticket_features(ticket: DataFrame, reply: DataFrame) -> DataFrame:
    """Per-ticket thread features: counts, response time, span, message length."""
    per = reply.groupBy("ticket_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(F.col("sender_role") == "admin", 1)).alias("na"),
        F.count(F.when(F.col("sender_role") == "consumer", 1)).alias("nc"),
        F.min(F.when(F.col("sender_role") == "admin", F.col("sent_at"))).alias("first_admin_at"),
        F.min("sent_at").alias("first_at"),
        F.max("sent_at").alias("last_at"),
        F.avg(F.length("message")).alias("avg_len"),
    )
    t = ticket.select("ticket_id", "subject", "created_at", "is_satisfied").join(per, "ticket_id", "left")

    def minutes(a: str, b: str) -> F.Column:
        return seconds_between(b, a) / 60.0

    return t.select(
        "ticket_id",
        "subject",
        "created_at",
        "is_satisfied",
        F.log1p(F.coalesce("n", F.lit(0))).alias("f_n"),
        F.log1p(F.coalesce("na", F.lit(0))).alias("f_na"),
        F.log1p(F.coalesce("nc", F.lit(0))).alias("f_nc"),
        F.col("first_admin_at").isNull().cast("double").alias("f_no_admin"),
        F.log1p(F.greatest(F.coalesce(minutes("first_admin_at", "created_at"), F.lit(0.0)), F.lit(0.0))).alias(
            "f_response"
        ),
        F.log1p(F.greatest(F.coalesce(minutes("last_at", "first_at"), F.lit(0.0)), F.lit(0.0))).alias("f_span"),
        F.log1p(F.coalesce("avg_len", F.lit(0.0))).alias("f_len"),
    )


# Admin replies and how fast the first one came carry the signal; the other
# thread features add noise when few tickets are labelled.
FEATURES = ["f_na", "f_no_admin", "f_response"]


def ticket_satisfaction(
    ticket: DataFrame,
    reply: DataFrame,
    split: str = "2025-01-01",
    features: list[str] | None = None,
    reg: float = 0.1,
) -> DataFrame:
    """P(satisfied) for tickets created on or after ``split``.

    A regularised logistic regression (Spark ML) on thread features, fitted
    on labelled tickets created before ``split``. Status and label of the
    scored tickets are not used.
    """
    feats = ticket_features(ticket, reply)
    cut = F.to_timestamp(F.lit(split)).cast("timestamp_ntz")
    train = feats.where((F.col("created_at") < cut) & F.col("is_satisfied").isNotNull()).withColumn(
        "label", F.col("is_satisfied").cast("double")
    )
    pipe = Pipeline(
        stages=[
            VectorAssembler(inputCols=features or FEATURES, outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
            LogisticRegression(maxIter=50, regParam=reg, elasticNetParam=0.0),
        ]
    )
    model = pipe.fit(train)
    scored = feats.where(F.col("created_at") >= cut)
    return model.transform(scored).select(
        "ticket_id", vector_to_array("probability")[1].alias("p_satisfied")
    )


# -- reading anomalies --------------------------------------------------------------


def reading_anomalies(
    readings: DataFrame,
    connection: DataFrame,
    supply: DataFrame,
    spike_factor: float = 5.0,
    drop_factor: float = 0.2,
    min_history: int = 6,
) -> DataFrame:
    """Connections whose pattern suggests theft, a faulty meter or tampering.

    Flags per connection (well-formed months only):
    * ``meter_backwards``: a reading whose current value is below its previous;
    * ``broken_chain``: a previous value that differs from the prior month's current;
    * ``spike``: a month above ``spike_factor`` x the connection's median;
    * ``sudden_drop``: the last three months average below ``drop_factor`` x the
      median of the months before them, while the connection stays Active;
    * ``zero_while_active``: three or more zero months in a row on an Active connection;
    * ``lossy_area``: the connection's area loses over 20% of its supply over
      the period (theft shows up as loss).
    score = number of flags. Living in a lossy area is no sign by itself, so only
    connections with another flag appear. ``readings`` should hold the newest
    entry of each month, so that a corrected typing error raises no flag.
    """
    r = readings.where(is_month("billing_month")).select(
        "connection_id", "billing_month", "previous_reading", "current_reading", F.col("units").cast("double").alias("u")
    )
    w = Window.partitionBy("connection_id").orderBy("billing_month")
    desc = Window.partitionBy("connection_id").orderBy(F.col("billing_month").desc())
    r = (
        r.withColumn("_prior", F.lag("current_reading").over(w))
        .withColumn("_recent", F.row_number().over(desc))
        .withColumn("_zero", (F.col("u") == 0).cast("int"))
        .withColumn("_run_id", F.sum(1 - F.col("_zero")).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    )
    zero_runs = r.where(F.col("_zero") == 1).groupBy("connection_id", "_run_id").agg(
        F.count(F.lit(1)).alias("_len")
    ).groupBy("connection_id").agg(F.max("_len").alias("max_zero_run"))
    per = r.groupBy("connection_id").agg(
        F.count(F.lit(1)).alias("months"),
        F.sum((F.col("current_reading") < F.col("previous_reading")).cast("int")).alias("backwards"),
        F.sum((F.col("_prior").isNotNull() & (F.col("previous_reading") != F.col("_prior"))).cast("int")).alias(
            "breaks"
        ),
        F.percentile_approx(F.when(F.col("u") > 0, F.col("u")), 0.5, 10000).alias("med"),
        F.max("u").alias("max_u"),
        F.avg(F.when(F.col("_recent") <= 3, F.col("u"))).alias("recent_avg"),
        F.percentile_approx(F.when((F.col("_recent") > 3) & (F.col("u") > 0), F.col("u")), 0.5, 10000).alias(
            "earlier_med"
        ),
    )
    area_loss = (
        r.join(connection.select("connection_id", "area_id"), "connection_id")
        .groupBy("area_id")
        .agg(F.sum("u").alias("_con"))
        .join(latest_supply(supply).groupBy("area_id").agg(F.sum("units_supplied").cast("double").alias("_sup")), "area_id")
        .select("area_id", F.when(F.col("_sup") > 0, (F.col("_sup") - F.col("_con")) / F.col("_sup")).alias("area_loss"))
    )
    conn = connection.select("connection_id", "area_id", (F.col("status") == "Active").alias("_active"))
    j = per.join(conn, "connection_id").join(zero_runs, "connection_id", "left").join(area_loss, "area_id", "left")
    flags = F.filter(
        F.array(
            F.when(F.col("backwards") > 0, F.lit("meter_backwards")),
            F.when(F.col("breaks") > 0, F.lit("broken_chain")),
            F.when(F.col("max_u") > F.lit(spike_factor) * F.col("med"), F.lit("spike")),
            F.when(
                F.col("_active")
                & (F.col("months") >= min_history)
                & (F.col("recent_avg") < F.lit(drop_factor) * F.col("earlier_med")),
                F.lit("sudden_drop"),
            ),
            F.when(F.col("_active") & (F.coalesce(F.col("max_zero_run"), F.lit(0)) >= 3), F.lit("zero_while_active")),
            F.when(F.col("area_loss") > 0.2, F.lit("lossy_area")),
        ),
        lambda x: x.isNotNull(),
    )
    return (
        j.select("connection_id", "area_id", flags.alias("flags"), "months", "med", "recent_avg")
        .withColumn("score", F.size("flags").cast("bigint"))
        .where((F.col("score") > 1) | ((F.col("score") == 1) & ~F.array_contains("flags", "lossy_area")))
        .select(
            "connection_id",
            "area_id",
            "score",
            "flags",
            "months",
            F.col("med").alias("median_units"),
            F.col("recent_avg").alias("recent_avg_units"),
        )
    )
