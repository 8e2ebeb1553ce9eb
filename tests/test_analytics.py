import datetime as dt
from decimal import Decimal

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from meterwise.operators import analytics as A
from meterwise.plans import analytics as P
from meterwise.plans import billing
from meterwise.schema import SCHEMAS
from meterwise.sources.tables import Tables
from tests.compare import assert_same, duck


def _auc(score, y):
    r = pd.Series(score).rank().values
    y = np.asarray(y)
    n1, n0 = (y == 1).sum(), (y == 0).sum()
    return (r[y == 1].sum() - n1 * (n1 + 1) / 2) / (n1 * n0)


def _components_brute_force(edges):
    # Union-find over consumer ids sharing an address.
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_addr = {}
    for cid, addr in edges:
        find(cid)
        by_addr.setdefault(addr, []).append(cid)
    for ids in by_addr.values():
        for other in ids[1:]:
            a, b = find(ids[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for cid in parent:
        groups.setdefault(find(cid), []).append(cid)
    out = {}
    for members in groups.values():
        if len(members) >= 2:
            for m in members:
                out[m] = (min(members), len(members))
    return out


def test_address_groups_match_union_find(spark):
    # Made-up consumers: a chain 1-2-3 through two addresses, case and blank
    # variants, a pair via a connection address, and loners.
    consumer = spark.createDataFrame(
        [
            (1, "A", "12 Main Road", None),
            (2, "B", "12  MAIN road ", None),
            (3, "C", "7 Side Lane", None),
            (4, "D", "99 Hill", None),
            (5, "E", "5 Lake View", None),
            (6, "F", "1 Far Away", None),
        ],
        SCHEMAS["consumer"],
    )
    d = dt.date(2024, 1, 1)
    connection = spark.createDataFrame(
        [
            (10, 2, 1, "7 side lane", "Domestic", None, d, "Active"),
            (11, 4, 1, "5 LAKE VIEW", "Domestic", None, d, "Active"),
            (12, 6, 1, "1 Far Away Annex", "Domestic", None, d, "Active"),
            (13, 7, 1, "99 hill", "Domestic", None, d, "Active"),
        ],
        SCHEMAS["service_connection"],
    )
    got = {r.consumer_id: (r.group_id, r.group_size) for r in A.address_groups(consumer, connection).collect()}
    edges = [(r.consumer_id, " ".join(r.permanent_address.lower().split())) for r in consumer.collect()]
    edges += [(r.consumer_id, r.address.lower()) for r in connection.collect()]
    assert got == _components_brute_force(edges)
    assert got[3] == (1, 3) and got[7] == (4, 3) and 6 not in got


def test_address_groups_on_tables(spark, sf_dir):
    t = Tables(spark, sf_dir)
    got = {r.consumer_id: (r.group_id, r.group_size) for r in P.address_groups(spark, sf_dir).collect()}
    edges = [(r.consumer_id, " ".join(r.permanent_address.lower().split())) for r in t.consumer.collect()]
    edges += [(r.consumer_id, " ".join(r.address.lower().split())) for r in t.service_connection.collect()]
    assert got == _components_brute_force(edges)


def test_forecast_beats_naive(spark, sf_dir):
    fc = P.consumption_forecast(spark, sf_dir).toPandas()
    assert (fc.forecast_units >= 0).all()
    r = duck(sf_dir).execute(
        """
        WITH r AS (SELECT *, current_reading - previous_reading AS units FROM (
          SELECT *, row_number() OVER (PARTITION BY connection_id, billing_month ORDER BY reading_id) AS rn
          FROM meter_reading) WHERE rn = 1),
        tr AS (SELECT * FROM r WHERE regexp_full_match(billing_month, '[0-9]{4}-(0[1-9]|1[0-2])')
               AND billing_month <= '2025-11')
        SELECT t.connection_id, arg_max(t.units, t.billing_month) AS naive, any_value(a.units) AS actual
        FROM tr t JOIN r a ON a.connection_id = t.connection_id AND a.billing_month = '2025-12'
        GROUP BY 1 HAVING COUNT(*) >= 6
        """
    ).df()
    m = r.merge(fc, on="connection_id")
    actual = m.actual.astype(float)
    assert np.mean(np.abs(actual - m.forecast_units)) <= 0.9 * np.mean(np.abs(actual - m.naive.astype(float)))


def test_late_payment_risk_auc(spark, sf_dir):
    risk = P.late_payment_risk(spark, sf_dir).toPandas()
    assert risk.risk.between(0, 1).all()
    lab = duck(sf_dir).execute(
        """
        SELECT bill_id, CASE WHEN payment_status = 'Overdue' THEN 1
          WHEN payment_status = 'Paid' AND CAST(paid_on AS DATE) > due_date THEN 1
          WHEN payment_status = 'Paid' THEN 0 END AS late
        FROM bill WHERE billing_month BETWEEN '2025-07' AND '2025-11'
        """
    ).df().dropna()
    m = lab.merge(risk, on="bill_id")
    assert _auc(m.risk, m.late) >= 0.65


def test_ticket_satisfaction_auc(spark, sf_dir):
    t = Tables(spark, sf_dir)
    out = P.ticket_satisfaction(spark, sf_dir).toPandas()
    assert out.p_satisfied.between(0, 1).all()
    lab = (
        t.support_ticket.where("created_at >= '2025-01-01' AND is_satisfied IS NOT NULL")
        .select("ticket_id", F.col("is_satisfied").cast("int").alias("y"))
        .toPandas()
    )
    m = lab.merge(out, on="ticket_id")
    assert _auc(m.p_satisfied, m.y) >= 0.60


def test_reading_anomalies_flags_backwards_meter(spark):
    # Made-up readings: connection 1 runs backwards in its last month.
    rows = []
    cur = Decimal(0)
    for i, month in enumerate(["2025-0%d" % m for m in range(1, 8)]):
        prev, cur = cur, cur + Decimal(100)
        rows.append((i + 1, 1, month, prev, cur, cur - prev, dt.datetime(2025, 1, 1)))
    rows.append((99, 1, "2025-08", cur, cur - Decimal(50), Decimal(-50), dt.datetime(2025, 1, 1)))
    r = spark.createDataFrame(rows, SCHEMAS["meter_reading"]).withColumn(
        "units", F.col("current_reading") - F.col("previous_reading")
    )
    conn = spark.createDataFrame(
        [(1, 1, 1, "x", "Domestic", None, dt.date(2024, 1, 1), "Active")], SCHEMAS["service_connection"]
    )
    supply = spark.createDataFrame([], SCHEMAS["area_monthly_supply"])
    out = A.reading_anomalies(r, conn, supply).collect()
    assert len(out) == 1 and "meter_backwards" in out[0].flags


def test_analytics_export_rank(spark, sf_dir):
    assert_same(P.analytics_export(spark, sf_dir), duck(sf_dir), P.ANALYTICS_EXPORT_SQL)


def test_reading_correction_rules(spark, sf_dir):
    out = billing.reading_correction(spark, sf_dir)
    bad = out.where(
        (F.col("accepted") & F.col("reason").isNotNull()) | (~F.col("accepted") & F.col("reason").isNull())
    ).count()
    assert bad == 0
    assert out.where("accepted").where(F.col("units") < 0).count() == 0


def _corrections_brute_force(pdf):
    # Plain pandas restatement: copies once, first row per (connection, month),
    # latest later row with another current value, judged against the newest month.
    d = pdf.drop_duplicates("reading_id")
    ok_month = d.billing_month.str.fullmatch(r"[0-9]{4}-(0[1-9]|1[0-2])")
    first = d.sort_values("reading_id").groupby(["connection_id", "billing_month"]).head(1)
    newest = first[ok_month.reindex(first.index).fillna(False)].groupby("connection_id").billing_month.max()
    out = {}
    for (conn, month), grp in d.sort_values("reading_id").groupby(["connection_id", "billing_month"]):
        f = grp.iloc[0]
        later = grp[(grp.reading_id > f.reading_id) & (grp.current_reading != f.current_reading)]
        if later.empty:
            continue
        c = later.iloc[-1]
        if month != newest.get(conn):
            reason = "not_latest"
        elif c.previous_reading != f.previous_reading:
            reason = "gap"
        elif c.current_reading < c.previous_reading:
            reason = "decrease"
        else:
            reason = None
        out[int(f.reading_id)] = (int(c.reading_id), reason)
    return out


def test_reading_correction_matches_brute_force(spark, sf_dir):
    pdf = Tables(spark, sf_dir).meter_reading.toPandas()
    got = {r.reading_id: (r.correction_id, r.reason) for r in billing.reading_correction(spark, sf_dir).collect()}
    assert got == _corrections_brute_force(pdf)


def test_reading_anomalies_each_flag(spark):
    # Made-up monthly histories, one per flag.
    def history(conn, units, start=0):
        rows, cur = [], Decimal(start)
        for i, u in enumerate(units):
            prev, cur = cur, cur + Decimal(u)
            rows.append((conn * 100 + i, conn, f"2025-{i + 1:02d}", prev, cur, Decimal(u), dt.datetime(2025, 1, 1)))
        return rows

    rows = (
        history(1, [100] * 9)  # normal
        + history(2, [100, 100, 100, 100, 100, 100, 900, 100, 100])  # spike
        + history(3, [100, 100, 100, 100, 100, 100, 5, 5, 5])  # sudden drop
        + history(4, [100, 100, 100, 0, 0, 0, 100, 100, 100])  # zero run while active
    )
    rows.append((599, 5, "2025-01", Decimal(0), Decimal(100), Decimal(100), dt.datetime(2025, 1, 1)))
    rows.append((598, 5, "2025-02", Decimal(150), Decimal(200), Decimal(50), dt.datetime(2025, 1, 1)))  # broken chain
    r = spark.createDataFrame(rows, SCHEMAS["meter_reading"]).withColumn(
        "units", F.col("current_reading") - F.col("previous_reading")
    )
    conn = spark.createDataFrame(
        [(c, 1, 1 if c != 6 else 2, "x", "Domestic", None, dt.date(2024, 1, 1), "Active") for c in range(1, 7)],
        SCHEMAS["service_connection"],
    )
    supply = spark.createDataFrame([], SCHEMAS["area_monthly_supply"])
    got = {r.connection_id: set(r.flags) for r in A.reading_anomalies(r, conn, supply).collect()}
    assert 1 not in got
    assert "spike" in got[2]
    assert "sudden_drop" in got[3]
    assert "zero_while_active" in got[4]
    assert "broken_chain" in got[5]
