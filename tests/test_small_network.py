"""Reports on a small made-up network, with results worked out by hand."""

import datetime as dt
from decimal import Decimal as D

import pytest

from meterwise.plans import billing, consumption
from meterwise.schema import SCHEMAS
from meterwise.sources.tables import Tables

READ_AT = dt.datetime(2024, 8, 2, 9, 30)
INSTALLED = dt.date(2024, 4, 17)
IN_FORCE = dt.date(2022, 7, 1)

# Per connection: month and cumulative value, beginning with what the meter showed before the first month.
METERS = {
    41: (0, [("2024-05", 40), ("2024-06", 130), ("2024-07", 130)]),
    42: (12, [("2024-05", 512), ("2024-06", 1812)]),
    43: (0, [("2024-05", 50), ("2024-07", 260)]),
    44: (0, [("2024-05", 77)]),
}
SUPPLY = [(71, "2024-05", 600), (71, "2024-06", 1450), (71, "2024-07", 20), (72, "2024-05", 55), (72, "2024-07", 230), (81, "2024-05", 70)]


def meter_readings():
    rows = [(1, 41, "2024-04-Base", D(0), D(0), D(0), READ_AT)]
    for connection, (value, months) in METERS.items():
        for month, current in months:
            rows.append((len(rows) + 1, connection, month, D(value), D(current), D(current - value), READ_AT))
            value = current
    return rows


@pytest.fixture(scope="module")
def network(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("network")
    rows = {
        "power_grid": [(7, "River Station", "Harborton"), (8, "Hill Station", "Stonefield")],
        "distribution_area": [(71, 7, "Docks", "Harborton", None), (72, 7, "Old Town", "Harborton", None), (81, 8, "Quarry", "Stonefield", None)],
        "consumer": [(301, "Ferry Club", "Quay 3", 51), (302, "Cannery", "Quay 9", None), (303, "I. Mason", "Well Lane 2", 34)],
        "service_connection": [
            (41, 301, 71, "Quay 3", "Domestic", None, INSTALLED, "Active"),
            (42, 302, 71, "Quay 9", "Commercial", None, INSTALLED, "Active"),
            (43, 303, 72, "Well Lane 2", "Domestic", None, INSTALLED, "Active"),
            (44, 301, 81, "Pit 1", "Agricultural", None, INSTALLED, "Active"),
        ],
        "tariff_slab": [
            (21, "Domestic", D(0), D(50), D(2), D(10), IN_FORCE, None),
            (22, "Domestic", D(50), D(200), D("3.5"), D(25), IN_FORCE, None),
            (23, "Commercial", D(0), D(1000), D("5.25"), D(60), IN_FORCE, None),
        ],
        "meter_reading": meter_readings(),
        "area_monthly_supply": [(n, area, month, D(units), READ_AT) for n, (area, month, units) in enumerate(SUPPLY)],
    }
    for name, schema in SCHEMAS.items():
        spark.createDataFrame(rows.get(name, []), schema).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_stepped_bills(spark, network):
    bills = {(r.connection_id, r.billing_month): (r.amount, r.slab_id, r.unbilled_units) for r in billing.telescopic_bill(spark, network).collect()}
    assert bills == {
        (41, "2024-05"): (D("90.00"), 21, D(0)),  # 40 x 2 + 10
        (41, "2024-06"): (D("265.00"), 22, D(0)),  # 50 x 2 + 40 x 3.5 + 25
        (41, "2024-07"): (None, None, None),  # nothing used
        (42, "2024-05"): (D("2685.00"), 23, D(0)),  # 500 x 5.25 + 60
        (42, "2024-06"): (D("5310.00"), 23, D(300)),  # 1000 x 5.25 + 60, the rest is above the last slab
        (43, "2024-05"): (D("110.00"), 21, D(0)),  # the first slab holds exactly 50
        (43, "2024-07"): (D("650.00"), 22, D(10)),  # 50 x 2 + 150 x 3.5 + 25
        (44, "2024-05"): (None, None, None),  # no such tariff
    }


def test_area_usage_counts_baseline_rows(spark, network):
    usage = {r.zone: (r.total_units, r.total_readings) for r in consumption.area_usage(spark, network).collect()}
    assert usage == {"Docks": (D(1930), 6), "Old Town": (D(260), 2), "Quarry": (D(77), 1)}


def test_losses(spark, network):
    total = {r.zone: (r.units_supplied, r.units_consumed, r.power_loss) for r in consumption.power_loss_total(spark, network).collect()}
    assert total == {"Docks": (2070, 1930, 140), "Old Town": (285, 260, 25), "Quarry": (70, 77, -7)}
    monthly = {(r.zone, r.supply_month): r.loss_percentage for r in consumption.power_loss_monthly(spark, network).collect()}
    assert monthly[("Docks", "2024-05")] == D("10.00")
    assert monthly[("Docks", "2024-06")] == D("4.14")
    assert monthly[("Old Town", "2024-07")] == D("8.70")


def test_loss_changes_need_the_month_before(spark, network):
    change = {(r.area_id, r.month): r.change_in_loss_percentage for r in consumption.area_loss_trend(spark, network).collect()}
    assert change[(71, "2024-06")] == D("-5.86")
    assert change[(72, "2024-07")] is None


def test_rank_and_latest_reading(spark, network):
    ranks = {r.consumer_id: r.consumption_rank for r in consumption.consumption_rank(spark, network).collect()}
    assert ranks == {302: 1, 303: 2, 301: 3}
    latest = {r.connection_id: r.current_reading for r in consumption.latest_reading(spark, network).collect()}
    assert latest == {41: D(130), 42: D(1812), 43: D(260), 44: D(77)}


def test_month_over_month_counts_the_baseline_row(spark, network):
    rows = consumption.month_over_month(spark, network).where("connection_id = 41").collect()
    assert {r.billing_month: (r.units, r.change_in_units) for r in rows} == {
        "2024-04-Base": (D(0), None),
        "2024-05": (D(40), D(40)),
        "2024-06": (D(90), D(50)),
        "2024-07": (D(0), D(-90)),
    }


def test_busiest_month_against_declared_load(spark, network):
    peaks = {r.connection_id: (r.peak_units, r.peak_month) for r in consumption.connection_load_audit(spark, network).collect()}
    # The last reading of 43 covers two months.
    assert peaks == {41: (90, "2024-06"), 42: (1300, "2024-06"), 43: (105, "2024-07"), 44: (77, "2024-05")}


def test_correction_replaces_reading_and_bill(spark, network, tmp_path):
    # 42 was first read as 1812 in June; the corrected entry says 1412. A correction of May comes too late.
    for name, schema in SCHEMAS.items():
        table = spark.read.schema(schema).parquet(f"{network}/{name}.parquet")
        if name == "meter_reading":
            new = [
                (90, 42, "2024-06", D(512), D(1412), D(900), READ_AT),
                (91, 41, "2024-05", D(0), D(45), D(45), READ_AT),
            ]
            table = table.unionByName(spark.createDataFrame(new, schema))
        if name == "bill":
            issued = (5, 302, 42, 23, "2024-06", D(1300), D(5310), "Paid", IN_FORCE, IN_FORCE, None, None)
            table = spark.createDataFrame([issued], schema)
        table.write.parquet(f"{tmp_path}/tables/{name}.parquet")
    tables, out = f"{tmp_path}/tables", f"{tmp_path}/out"
    for _ in range(2):
        billing.run_reading_correction(spark, tables, out, dt.date(2024, 7, 5))
        now = Tables(spark, tables, out)
        june = now.meter_reading.where("connection_id = 42 and billing_month = '2024-06'").collect()
        assert [(r.previous_reading, r.current_reading, r.units_consumed) for r in june] == [(512, 1412, 900)]
        # 900 x 5.25 + 60
        assert [(r.bill_id, r.amount, r.payment_status, r.due_date) for r in now.bill.collect()] == [
            (6, D("4785.00"), "Unpaid", dt.date(2024, 7, 15))
        ]
        assert now.meter_reading.where("connection_id = 41 and billing_month = '2024-05'").count() == 2
