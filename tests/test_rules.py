"""Hand cases and randomized properties of the billing, continuity and status rules.

All rows are made up for the tests.
"""

import datetime as dt
import random
from decimal import Decimal as D

from pyspark.sql import functions as F

from meterwise.functions.rules import is_month
from meterwise.operators import billing as G
from meterwise.operators import bills as B
from meterwise.operators import continuity as K
from meterwise.operators import tickets as T
from meterwise.schema import SCHEMAS

TS = dt.datetime(2026, 1, 1)
DAY = dt.date(2024, 1, 1)


def _readings(spark, rows):
    return spark.createDataFrame(
        [(rid, conn, month, D(prev), D(cur), D(cur) - D(prev), TS) for rid, conn, month, prev, cur in rows],
        SCHEMAS["meter_reading"],
    )


def test_continuity_hand_cases(spark):
    rows = [
        (10, 3, "2024-02", 55, 80),
        (11, 3, "2024-03", 80, 80),  # continues, nothing used: accepted
        (12, 3, "2024-04", 81, 95),  # does not continue from 80: gap
        (13, 3, "2024-05", 80, 79),  # continues but runs backwards: decrease
        (14, 3, "2024-06", 80, 120),  # continues from the last accepted one
    ]
    got = {r.reading_id: (r.accepted, r.reason, r.units) for r in K.continuity_accept(_readings(spark, rows)).collect()}
    assert got == {
        10: (True, None, D(25)),
        11: (True, None, D(0)),
        12: (False, "gap", None),
        13: (False, "decrease", None),
        14: (True, None, D(40)),
    }


def test_long_history_of_one_connection(spark):
    rows = spark.range(100_000).selectExpr(
        "id AS reading_id", "5L AS connection_id", "'2024-01' AS billing_month", "CAST(id AS DECIMAL(14,3)) AS previous_reading",
        "CAST(id + 1 AS DECIMAL(14,3)) AS current_reading", "CAST(1 AS DECIMAL(14,3)) AS units_consumed",
        "TIMESTAMP_NTZ '2024-02-01 00:00:00' AS captured_at",
    )
    assert K.continuity_accept(rows).where("accepted").count() == 100_000


def test_month_texts_end_where_they_end(spark):
    months = spark.createDataFrame([("2025-03",), ("2025-03\n",), ("2025-13",), ("2025-3",)], "m string")
    assert [r[0] for r in months.select(is_month("m")).collect()] == [True, False, False, False]


def _loop_continuity(rows):
    out, last = {}, None
    for rid, _, _, prev, cur in sorted(rows):
        if last is not None and prev != last:
            out[rid] = "gap"
        elif cur < prev:
            out[rid] = "decrease"
        else:
            out[rid] = None
            last = cur
    return out


def test_continuity_fold_equals_loop_on_random_chains(spark):
    rnd = random.Random(11)
    rows, rid = [], 0
    for conn in range(40):
        cur = rnd.randint(0, 50)
        for _ in range(rnd.randint(1, 25)):
            rid += rnd.randint(1, 3)
            r = rnd.random()
            prev = cur if r < 0.6 else rnd.choice([cur, cur + 5, max(cur - 7, 0), rnd.randint(0, 400)])
            new = prev + rnd.randint(-20, 60)
            rows.append((rid, conn, "2025-01", prev, new))
            if r < 0.6 and new >= prev:
                cur = new
    got = {r.reading_id: r.reason for r in K.continuity_accept(_readings(spark, rows)).collect()}
    want = {}
    for conn in range(40):
        want.update(_loop_continuity([x for x in rows if x[1] == conn]))
    assert got == want


def _slabs(spark, rows):
    return spark.createDataFrame(
        [(sid, cat, D(a), D(b), D(rate), D(fix), DAY, None) for sid, cat, a, b, rate, fix in rows],
        SCHEMAS["tariff_slab"],
    )


def _loop_charge(units, slabs):
    remaining, charge, fixed, last = D(units), D(0), None, None
    for sid, _, a, b, rate, fix in sorted(slabs, key=lambda s: (D(s[2]), s[0])):
        if remaining <= 0:
            break
        q = min(remaining, D(b) - D(a))
        charge += q * D(rate)
        fixed = D(fix) if fixed is None else max(fixed, D(fix))
        last = sid
        remaining -= q
    if last is None:
        return None, None, None
    return last, (charge + fixed).quantize(D("0.01"), rounding="ROUND_HALF_UP"), remaining


def _charge(spark, slab_rows, cases):
    conn = spark.createDataFrame(
        [(i, 1, 1, "x", cat, None, DAY, "Active") for i, (cat, _) in enumerate(cases)], SCHEMAS["service_connection"]
    )
    readings = _readings(spark, [(i, i, "2025-01", 1, 1 + u) for i, (_, u) in enumerate(cases)]).withColumn(
        "units", F.col("current_reading") - F.col("previous_reading")
    )
    return {
        r.reading_id: (r.slab_id, r.amount, r.unbilled_units, r.reason)
        for r in G.telescopic_bill(readings, conn, _slabs(spark, slab_rows)).collect()
    }


def test_stepped_and_flat_hand_cases(spark):
    capped = [
        (1, "Domestic", 0, 80, "1.25", 12),
        (2, "Domestic", 80, 230, "2.4", 7),
        (3, "Commercial", 0, 5000, "3.1", 40),
    ]
    used = [("Domestic", 80), ("Domestic", 81), ("Domestic", 300), ("Commercial", 1234), ("domestic", 0), ("Agricultural", 10)]
    got = _charge(spark, capped, used)
    assert got[0][:2] == (1, D("112.00"))
    assert got[1][:2] == (2, D("114.40"))  # the larger fixed charge of both slabs counts
    assert got[2][:3] == (2, D("472.00"), D("70.000"))
    assert got[3][:2] == (3, D("3865.40"))
    assert got[4] == (None, None, None, "no_slab")
    assert got[5] == (None, None, None, "no_slab")


def test_stepped_fold_equals_loop_on_random_slabs(spark):
    rnd = random.Random(5)
    slabs, edge, sid = [], 0, 1
    for _ in range(6):
        width = rnd.choice([0, 50, 100, 250])
        slabs.append((sid, "Domestic", edge, edge + width, str(rnd.choice([2, 3.75, 5, 8.1])), rnd.randint(0, 120)))
        edge += width + rnd.choice([0, 0, 10])
        sid += 1
    cases = [("Domestic", rnd.randint(1, 900)) for _ in range(200)]
    got = _charge(spark, slabs, cases)
    for i, (_, u) in enumerate(cases):
        last, amount, remaining = _loop_charge(u, slabs)
        assert got[i][:3] == (last, amount, remaining), (u, got[i])


def test_overdue_rule_cases(spark):
    rows = [
        (1, 1, 1, 1, "2024-09", D(1), D(1), "Unpaid", dt.date(2024, 9, 30), dt.date(2024, 10, 15), None, None),
        (2, 1, 1, 1, "2024-10", D(1), D(1), "Unpaid", dt.date(2024, 10, 30), dt.date(2024, 11, 30), None, None),
        (3, 1, 1, 1, "2024-09", D(1), D(1), " Unpaid", dt.date(2024, 9, 30), dt.date(2024, 10, 15), None, None),
        (4, 1, 1, 1, "2024-09", D(1), D(1), "Overdue", dt.date(2024, 9, 30), dt.date(2024, 12, 15), None, None),
    ]
    bill = spark.createDataFrame(rows, SCHEMAS["bill"])
    got = {r.bill_id: r.payment_status for r in B.overdue_sweep(bill, dt.date(2024, 10, 31)).collect()}
    assert got == {1: "Overdue", 2: "Unpaid", 3: " Unpaid", 4: "Overdue"}
    again = {r.bill_id: r.payment_status for r in B.overdue_sweep(B.with_overdue(bill, "2024-10-31"), "2024-10-31").collect()}
    assert again == got


def test_ticket_status_machine_cases(spark):
    t0 = dt.datetime(2025, 3, 1, 10, 0)
    ticket = spark.createDataFrame(
        [(i, 1, "s", "Open", None, t0) for i in (1, 2, 3, 4)], SCHEMAS["support_ticket"]
    )
    m = dt.timedelta(minutes=1)
    replies = spark.createDataFrame(
        [
            (10, 1, "consumer", "hi", t0),
            (11, 1, "admin", "on it", t0 + m),  # Open + admin -> In Progress
            (20, 2, "admin", "done", t0 + 3 * m),  # Resolved + admin stays Resolved
            (30, 3, "consumer", "still broken", t0 + 3 * m),  # Resolved + consumer -> Open
            (40, 4, "system", "auto", t0 + m),  # ignored role
        ],
        SCHEMAS["ticket_reply"],
    )
    changes = spark.createDataFrame(
        [
            (1, 2, "Resolved", True, "admin", t0 + 2 * m),
            (2, 3, "Resolved", False, "admin", t0 + 2 * m),
        ],
        SCHEMAS["ticket_status_change"],
    )
    got = {r.ticket_id: (r.status, r.is_satisfied) for r in T.ticket_status_rebuild(ticket, replies, changes).collect()}
    assert got == {1: ("In Progress", None), 2: ("Resolved", True), 3: ("Open", False), 4: ("Open", None)}


def test_ticket_intake_rules(spark):
    consumer = spark.createDataFrame([(1, "A", "addr", 30)], SCHEMAS["consumer"])
    # Made-up help-desk submissions: one valid, one from an unknown consumer,
    # one with an over-long subject.
    subs = spark.createDataFrame(
        [
            (10, 1, "No supply since morning", TS, "Power is out"),
            (11, 2, "Bill query", TS, "Why so high?"),
            (12, 1, "x" * 201, TS, "Long"),
        ],
        "ticket_id long, consumer_id long, subject string, created_at timestamp_ntz, message string",
    )
    got = {r.ticket_id: (r.status, r.first_message, r.accepted, r.reason) for r in T.ticket_intake(subs, consumer).collect()}
    assert got == {
        10: ("Open", "Power is out", True, None),
        11: (None, None, False, "unknown_consumer"),
        12: (None, None, False, "long_subject"),
    }


def test_canonical_readings_with_a_hot_key(spark):
    from meterwise.functions.readings import canonical_readings, distinct_readings

    rnd = random.Random(3)
    rows = []
    for rid in range(1, 3001):
        if rnd.random() < 0.33:
            conn, month = 1, "2025-01"  # one (connection, month) holds a third of the rows
        else:
            conn, month = rnd.randint(2, 60), f"2025-{rnd.randint(1, 12):02d}"
        prev = rnd.randint(0, 500)
        rows.append((rid, conn, month, prev, prev + rnd.randint(0, 90)))
    rows += rnd.sample(rows, 300)  # identical copies
    df = _readings(spark, rows)
    got = {r.reading_id: r.units for r in canonical_readings(df).collect()}
    first = {}
    for rid, conn, month, prev, cur in rows:
        k = (conn, month)
        if k not in first or rid < first[k][0]:
            first[k] = (rid, D(cur) - D(prev))
    assert got == dict(first.values())
    assert distinct_readings(df).count() == len({r[0] for r in rows})
