import datetime as dt
from decimal import Decimal

from meterwise.operators import billing as G
from meterwise.operators.changes import insert_if_absent, upsert
from meterwise.schema import SCHEMAS


def test_insert_if_absent(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b")], "k long, v string")
    new = spark.createDataFrame([(2, "x"), (3, "c"), (3, "d"), (None, "n"), (None, "m")], "k long, v string")
    merged, rejected = insert_if_absent(target, new, ["k"], order=["v"])
    assert sorted(map(tuple, merged.collect()), key=str) == sorted([(1, "a"), (2, "b"), (3, "c"), (None, "n"), (None, "m")], key=str)
    assert sorted((r.k, r.v, r.reason) for r in rejected.collect()) == [
        (2, "x", "key_exists"),
        (3, "d", "duplicate_in_feed"),
    ]


def test_upsert(spark):
    target = spark.createDataFrame([(1, "a", 10), (2, "b", 20)], "k long, v string, w long")
    feed = spark.createDataFrame([(2, "B"), (3, "C")], "k long, v string")
    got = sorted(map(tuple, upsert(target, feed, ["k"]).collect()))
    assert got == [(1, "a", 10), (2, "B", 20), (3, "C", None)]
    got = sorted(map(tuple, upsert(target, feed, ["k"], insert=False).collect()))
    assert got == [(1, "a", 10), (2, "B", 20)]


def _slabs(spark):
    d = dt.date(2024, 4, 1)
    # Made-up tariff: two stepped domestic slabs up to 230 units.
    return spark.createDataFrame(
        [
            (1, "Domestic", Decimal(0), Decimal(80), Decimal("1.25"), Decimal(12), d, None),
            (2, "Domestic", Decimal(80), Decimal(230), Decimal("2.4"), Decimal(20), d, None),
        ],
        SCHEMAS["tariff_slab"],
    )


def test_billing_run_tariffs_and_due_policies(spark):
    conn = spark.createDataFrame(
        [(17, 64, 9, "x", "Domestic", None, dt.date(2024, 1, 1), "Active")], SCHEMAS["service_connection"]
    )
    acc = spark.createDataFrame(
        [(1, 17, "2026-02", Decimal(0), Decimal(95), Decimal(95))],
        "reading_id long, connection_id long, billing_month string, previous_reading decimal(14,3), "
        "current_reading decimal(14,3), units decimal(14,3)",
    )
    bill = spark.createDataFrame([], SCHEMAS["bill"])
    tele = G.billing_run(acc, conn, _slabs(spark), bill, "2026-01-20").first()
    flat = G.billing_run(acc, conn, _slabs(spark), bill, "2026-01-20", tariff="flat").first()
    plus = G.billing_run(acc, conn, _slabs(spark), bill, "2026-01-20", due_policy="plus_days").first()
    # 80 x 1.25 + 15 x 2.4 + the larger fixed charge; flat: 95 x 2.4 + 20.
    assert tele.amount == Decimal("156.00") and tele.slab_id == 2
    assert flat.amount == Decimal("248.00") and flat.slab_id == 2
    assert tele.due_date == dt.date(2026, 3, 15) and plus.due_date == dt.date(2026, 2, 4)
