"""Jobs that publish to one folder keep each other's changes."""

import pytest

from meterwise.operators import bills as B
from meterwise.plans import billing, bills, consumption, readings
from meterwise.sources.snapshots import latest_commit, read_snapshot, write_snapshot
from meterwise.sources.tables import Tables


def test_jobs_build_on_each_other_and_reruns_add_nothing(spark, data_root, tmp_path):
    tables, out = f"{data_root}/sf0.001", str(tmp_path)
    first = Tables(spark, tables).bill

    def statuses():
        return {r.bill_id: r.payment_status for r in Tables(spark, tables, out).bill.collect()}

    readings.run_reading_intake(spark, tables, out)
    billing.run_billing(spark, tables, out)
    billed = statuses()
    new = set(billed) - {r.bill_id for r in first.collect()}
    assert len(new) == billing.billing_run(spark, tables).where("reason is null").count() > 0

    bills.run_payment_posting(spark, tables, out)
    posted = statuses()
    assert posted.keys() == billed.keys()
    paid = {b for b, s in posted.items() if s == "Paid"}
    assert paid > {b for b, s in billed.items() if s == "Paid"}

    bills.run_overdue_sweep(spark, tables, out)
    swept = statuses()
    assert {b for b, s in swept.items() if s == "Paid"} == paid
    assert swept == {r.bill_id: r.payment_status for r in B.with_overdue(Tables(spark, tables, out).bill, bills.LEDGER_AS_OF).collect()}

    accepted = readings.newest(spark, out, "accepted_reading", readings.ACCEPTED_SCHEMA).count()
    for job in (readings.run_reading_intake, billing.run_billing, bills.run_payment_posting, bills.run_overdue_sweep):
        job(spark, tables, out)
    assert statuses() == swept
    assert readings.newest(spark, out, "accepted_reading", readings.ACCEPTED_SCHEMA).count() == accepted


def test_supply_table_keeps_one_row_per_area_and_month(spark, data_root, tmp_path):
    tables, out = f"{data_root}/sf0.001", str(tmp_path)
    consumption.run_supply_upsert(spark, tables, out)
    merged = Tables(spark, tables, out).area_monthly_supply
    assert merged.count() == merged.select("area_id", "supply_month").distinct().count()
    assert merged.exceptAll(Tables(spark, tables).area_monthly_supply.select(*merged.columns)).count() == 0


def test_feeding_readings_in_pieces_equals_one_run(spark, data_root):
    tables = Tables(spark, f"{data_root}/sf0.001")
    whole = readings.K.reading_intake(tables.meter_reading, tables.service_connection, readings.INTAKE_AS_OF)
    cuts = [r[0] for r in tables.meter_reading.selectExpr("percentile(reading_id, array(0.3, 0.6, 1.0))").collect()][0]
    accepted, low, decided = spark.createDataFrame([], readings.ACCEPTED_SCHEMA), -1, []
    for high in cuts:
        feed = tables.meter_reading.where(f"reading_id > {low} and reading_id <= {high}")
        state = readings.K.accepted_state(accepted)
        piece = readings.K.admit_new_readings(feed, state, tables.service_connection, readings.INTAKE_AS_OF).cache()
        accepted = accepted.unionByName(piece.where("accepted").select(*accepted.columns))
        decided += [(r.reading_id, r.accepted, r.reason, r.units) for r in piece.collect()]
        low = high
    spark.catalog.clearCache()
    assert sorted(decided) == sorted((r.reading_id, r.accepted, r.reason, r.units) for r in whole.collect())


def test_closing_a_month_twice_publishes_the_same(spark, data_root, tmp_path):
    tables, out = f"{data_root}/sf0.001", str(tmp_path)
    states = []
    for _ in range(2):
        billing.run_month_close(spark, tables, out)
        states.append([sorted(map(repr, read_snapshot(spark, out, name).collect())) for name in ("bill", "account_statement", "event_rejects")])
    assert states[0] == states[1]
    ids = {r.bill_id for r in read_snapshot(spark, out, "bill").collect()}
    assert len(ids) == len(states[0][0]) > Tables(spark, tables).bill.count()
    assert sorted(map(repr, billing.month_close(spark, tables).collect())) == states[0][1]


def test_posting_payments_again_gives_the_same_rejects(spark, data_root, tmp_path):
    tables, out = f"{data_root}/sf0.001", str(tmp_path)
    rejects = []
    for _ in range(2):
        bills.run_payment_posting(spark, tables, out)
        rejects.append(sorted(map(repr, read_snapshot(spark, out, "payment_rejects").collect())))
    assert rejects[0] == rejects[1]


def test_a_job_stops_if_another_has_published_since_it_read(spark, data_root, tmp_path):
    tables, out = f"{data_root}/sf0.001", str(tmp_path)
    t = Tables(spark, tables, out)
    bills.run_overdue_sweep(spark, tables, out)
    with pytest.raises(RuntimeError, match="another job has published"):
        write_snapshot(spark, {"bill": t.bill}, out, "late", based_on=t.version)
    assert latest_commit(spark, out)[0].startswith("overdue")
    now = Tables(spark, tables, out)
    write_snapshot(spark, {"bill": now.bill}, out, "next", based_on=now.version)
    assert latest_commit(spark, out)[0] == "next"
