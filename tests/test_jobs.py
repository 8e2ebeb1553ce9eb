import datetime as dt
import os
import shutil
import tempfile
from decimal import Decimal

from pyspark.sql import functions as F

from meterwise.operators import bills as B
from meterwise.operators import continuity as K
from meterwise.operators import integrity as I
from meterwise.plans import billing, bills, integrity, readings
from meterwise.plans import streams as jobs_of_streams
from meterwise.schema import SCHEMAS
from meterwise.sources.snapshots import read_snapshot, write_snapshot
from meterwise.sources.tables import Tables
from meterwise.streaming import streams as S
from tests.compare import assert_same, duck


def _rows(df, key):
    return sorted(tuple(r) for r in df.orderBy(key).collect())


def test_snapshot_needs_commit_and_is_rerunnable(spark):
    out = tempfile.mkdtemp(prefix="snap-")
    df = spark.range(5).withColumnRenamed("id", "k")
    write_snapshot(spark, {"t": df}, out, "r1")
    write_snapshot(spark, {"t": df.where("k < 3")}, out, "r2")
    write_snapshot(spark, {"t": df.where("k < 3")}, out, "r2")
    assert read_snapshot(spark, out, "t").count() == 3
    # A version folder without a commit record is not visible.
    df.write.parquet(os.path.join(out, "t", "run_id=r9", "attempt=x"))
    assert read_snapshot(spark, out, "t").count() == 3


def test_snapshot_refuses_to_write_into_input(spark, sf_dir):
    df = spark.range(1)
    try:
        write_snapshot(spark, {"t": df}, os.path.join(sf_dir, "x"), "r", protect=(sf_dir,))
    except ValueError:
        return
    raise AssertionError("write into the input folder was not refused")


def test_payment_posting_job_and_repost(spark, sf_dir):
    out = tempfile.mkdtemp(prefix="pay-")
    bills.run_payment_posting(spark, sf_dir, out)
    ledger = read_snapshot(spark, out, "bill")
    expected = bills.payment_posting(spark, sf_dir)
    assert _rows(ledger.select(*expected.columns), "bill_id") == _rows(expected, "bill_id")
    t = Tables(spark, sf_dir)
    again, _ = B.post_payments(ledger, t.bill_event)
    assert _rows(again.select(*expected.columns), "bill_id") == _rows(expected, "bill_id")
    rejects = read_snapshot(spark, out, "payment_rejects")
    assert set(r.reason for r in rejects.select("reason").distinct().collect()) <= {
        "unknown_bill",
        "already_paid",
        "repeat",
    }


def test_billing_run_rerun_adds_no_bill_twice(spark, sf_dir):
    out = tempfile.mkdtemp(prefix="billing-")
    billing.run_billing(spark, sf_dir, out, run_id="b1")
    first = read_snapshot(spark, out, "bill").count()
    billing.run_billing(spark, sf_dir, out, run_id="b1")
    second = read_snapshot(spark, out, "bill")
    assert first == second.count()
    assert second.select("bill_id").distinct().count() == second.count()
    t = Tables(spark, sf_dir)
    new = billing.billing_run(spark, sf_dir).where("reason IS NULL").count()
    assert second.count() == t.bill.count() + new


def test_cascade_delete_leaves_no_dangling_reference(spark, sf_dir):
    out = tempfile.mkdtemp(prefix="cascade-")
    integrity.run_cascade_delete(spark, sf_dir, out)
    t = Tables(spark, sf_dir)
    before = {name: t[name] for name in SCHEMAS}
    changed = {
        "power_grid", "distribution_area", "area_monthly_supply", "consumer", "service_connection",
        "support_ticket", "ticket_reply", "ticket_status_change", "meter_reading", "bill",
    }
    after = {name: read_snapshot(spark, out, name) if name in changed else before[name] for name in SCHEMAS}
    orphans_before = I.fk_orphans(before).where("child_table <> 'bill_event'")
    orphans_after = I.fk_orphans(after).where("child_table <> 'bill_event'")
    # Deleting may only remove orphans (rows of deleted parents), never add any.
    assert orphans_after.subtract(orphans_before).count() == 0
    assert after["bill"].count() == before["bill"].count()
    assert after["bill"].where("consumer_id = 1000000").count() == 0


def test_reading_intake_job_partitions_and_reruns(spark, sf_dir):
    out = tempfile.mkdtemp(prefix="intake-")
    readings.run_reading_intake(spark, sf_dir, out, run_id="i1")
    accepted = read_snapshot(spark, out, "accepted_reading")
    quarantine = read_snapshot(spark, out, "reading_quarantine")
    decided = readings.reading_intake(spark, sf_dir)
    assert accepted.count() == decided.where("accepted").count()
    assert quarantine.count() == decided.where("NOT accepted").count()
    run = os.path.join(out, "accepted_reading", "run_id=i1")
    (attempt,) = os.listdir(run)
    assert any(p.startswith("billing_month=") for p in os.listdir(os.path.join(run, attempt)))
    # A rerun adds an attempt instead of replacing files, and readers see one.
    readings.run_reading_intake(spark, sf_dir, out, run_id="i1")
    assert len(os.listdir(run)) == 2
    assert read_snapshot(spark, out, "accepted_reading").count() == accepted.count()


def _split_by_id(spark, sf_dir, parts, landing):
    t = Tables(spark, sf_dir)
    bounds = t.meter_reading.approxQuantile("reading_id", [i / parts for i in range(1, parts)], 0.0)
    edges = [None, *bounds, None]
    paths = []
    for i in range(parts):
        cond = F.lit(True)
        if edges[i] is not None:
            cond = cond & (F.col("reading_id") > edges[i])
        if edges[i + 1] is not None:
            cond = cond & (F.col("reading_id") <= edges[i + 1])
        p = os.path.join(landing, f"part-{i}")
        t.meter_reading.where(cond).coalesce(1).write.parquet(p)
        paths.append(p)
    return paths


def test_continuity_stream_restarts_with_state(spark, sf_dir):
    base = tempfile.mkdtemp(prefix="stream-")
    staged = os.path.join(base, "staged")
    landing = os.path.join(base, "landing")
    os.makedirs(landing)
    parts = _split_by_id(spark, sf_dir, 3, staged)
    out, ckpt = os.path.join(base, "out"), os.path.join(base, "ckpt")
    for i, p in enumerate(parts):
        # Files arrive one at a time; each run resumes from the checkpoint.
        src = [f for f in os.listdir(p) if f.endswith(".parquet")][0]
        os.link(os.path.join(p, src), os.path.join(landing, f"readings-{i}.parquet"))
        stream = S.stream_table(spark, landing, "meter_reading", max_files_per_trigger=1)
        S.start_continuity(stream, out, ckpt).awaitTermination()
    got = S.read_continuity(spark, out)
    want = K.continuity_accept(Tables(spark, sf_dir).meter_reading)
    assert _rows(got, "reading_id") == _rows(want.select(*got.columns), "reading_id")


def test_billing_stream_restart_no_double_bill(spark, sf_dir):
    base = tempfile.mkdtemp(prefix="stream-")
    landing = os.path.join(base, "landing")
    os.makedirs(landing)
    parts = _split_by_id(spark, sf_dir, 2, os.path.join(base, "staged"))
    t = Tables(spark, sf_dir)
    out, ckpt = os.path.join(base, "out"), os.path.join(base, "ckpt")
    for i, p in enumerate(parts):
        src = [f for f in os.listdir(p) if f.endswith(".parquet")][0]
        os.link(os.path.join(p, src), os.path.join(landing, f"readings-{i}.parquet"))
        stream = S.stream_table(spark, landing, "meter_reading", max_files_per_trigger=1)
        S.start_billing(stream, t.service_connection, t.tariff_slab, out, ckpt).awaitTermination()
    got = S.read_bills(spark, out)
    assert got.count() == got.select("connection_id", "billing_month").distinct().count()
    want = billing.telescopic_bill(spark, sf_dir)
    assert got.count() == want.count()


def _land(df, landing, name):
    """Put rows into a landing folder as one new file."""
    staged = tempfile.mkdtemp(prefix="staged-")
    df.coalesce(1).write.parquet(f"{staged}/part")
    (source,) = [f for f in os.listdir(f"{staged}/part") if f.endswith(".parquet")]
    os.link(f"{staged}/part/{source}", f"{landing}/{name}.parquet")


def test_late_and_repeated_readings_of_a_stream(spark):
    # Made-up readings of one meter; the third file brings a lower id and a copy.
    at = dt.datetime(2025, 1, 31)
    files = [[(5, "2025-01", 0, 10)], [(8, "2025-03", 10, 30)], [(6, "2025-02", 10, 20), (8, "2025-03", 10, 30)]]
    base = tempfile.mkdtemp(prefix="late-")
    os.makedirs(f"{base}/landing")
    for i, rows in enumerate(files):
        readings = [(r, 1, m, Decimal(a), Decimal(b), Decimal(b - a), at) for r, m, a, b in rows]
        _land(spark.createDataFrame(readings, SCHEMAS["meter_reading"]), f"{base}/landing", i)
        stream = S.stream_table(spark, f"{base}/landing", "meter_reading", max_files_per_trigger=1)
        S.start_continuity(stream, f"{base}/out", f"{base}/state").awaitTermination()
    found = S.read_continuity(spark, f"{base}/out").select("reading_id", "accepted", "reason")
    assert _rows(found, "reading_id") == [(5, True, None), (6, False, "late"), (8, True, None)]


def test_continuity_state_is_summed_up_over_batches(spark):
    # Made-up readings of three meters, one file each month; the second meter's first reading runs backwards.
    at = dt.datetime(2025, 1, 31)
    months = [
        [(1, 1, 0, 10), (2, 2, 9, 5), (3, 3, 0, 7)],
        [(4, 1, 10, 12), (5, 2, 5, 8)],
        [(6, 1, 10, 15), (7, 2, 8, 9)],
        [(8, 1, 12, 12), (9, 2, 8, 10), (10, 3, 7, 8)],
        [(11, 1, 12, 13), (12, 2, 9, 10), (13, 3, 7, 9)],
    ]
    base = tempfile.mkdtemp(prefix="summed-")
    os.makedirs(f"{base}/landing")
    for i, rows in enumerate(months):
        readings = [(r, c, f"2025-0{i + 1}", Decimal(a), Decimal(b), Decimal(0), at) for r, c, a, b in rows]
        _land(spark.createDataFrame(readings, SCHEMAS["meter_reading"]), f"{base}/landing", i)
        stream = S.stream_table(spark, f"{base}/landing", "meter_reading", max_files_per_trigger=1)
        S.start_continuity(stream, f"{base}/out", f"{base}/checkpoint", summary_every=2).awaitTermination()
    assert sorted(os.listdir(f"{base}/out/state-summary")) == ["batch_id=1", "batch_id=3"]
    got = S.read_continuity(spark, f"{base}/out")
    want = K.continuity_accept(spark.read.schema(SCHEMAS["meter_reading"]).parquet(f"{base}/landing"))
    assert _rows(got, "reading_id") == _rows(want.select(*got.columns), "reading_id")
    assert [r.reading_id for r in got.where("reason is not null").orderBy("reading_id").collect()] == [2, 6, 9, 13]


def test_continuity_stream_calls_python_by_batches_of_rows(spark, sf_dir):
    state = spark.createDataFrame([], S.CONTINUITY_STATE)
    plan = S.continuity_stream(Tables(spark, sf_dir).meter_reading, state)._jdf.queryExecution().executedPlan().toString()
    assert "MapInArrow" in plan and "FlatMapGroups" not in plan
    # Null lists take Arrow's writer time that grows with the square of a batch's rows.
    assert "_months" in plan and "null AS _months" not in plan


def test_payment_ticket_and_usage_streams_restart_with_state(spark, data_root):
    tables = f"{data_root}/sf0.001"
    t = Tables(spark, tables)
    base = tempfile.mkdtemp(prefix="restart-")
    names = ("bill_event", "ticket_reply", "ticket_status_change", "meter_reading")
    for name in names:
        os.makedirs(f"{base}/{name}")
    for half in (0, 1):
        for name in names:
            key = t[name].columns[0]
            (middle,) = t[name].approxQuantile(key, [0.5], 0.0)
            _land(t[name].where(F.col(key) > middle if half else F.col(key) <= middle), f"{base}/{name}", half)
        streams = {name: S.stream_table(spark, f"{base}/{name}", name) for name in names}
        S.start_payments(streams["bill_event"], f"{base}/pay", f"{base}/pay-state").awaitTermination()
        S.start_ticket_status(
            streams["ticket_reply"], streams["ticket_status_change"], f"{base}/tickets", f"{base}/tickets-state"
        ).awaitTermination()
        S.start_area_usage(streams["meter_reading"], t.service_connection, f"{base}/usage", f"{base}/usage-state").awaitTermination()
    con = duck(tables)
    assert_same(S.applied_payments(spark, f"{base}/pay", t.bill), con, jobs_of_streams.STREAM_PAYMENTS_SQL)
    assert_same(S.current_ticket_status(spark, f"{base}/tickets", t.support_ticket), con, jobs_of_streams.STREAM_TICKET_STATUS_SQL)
    assert_same(S.current_area_usage(spark, f"{base}/usage"), con, jobs_of_streams.STREAM_AREA_USAGE_SQL)


def test_audit_sees_files_written_by_others(spark, data_root, tmp_path):
    grids = f"{tmp_path}/power_grid.parquet"
    for name in SCHEMAS:
        if name != "power_grid":
            os.symlink(f"{data_root}/sf0.001/{name}.parquet", f"{tmp_path}/{name}.parquet")
    os.makedirs(grids)
    shutil.copyfile(f"{data_root}/sf0.001/power_grid.parquet", f"{grids}/a.parquet")
    repeated = "table_name = 'power_grid' and rule = 'dup_key'"
    assert integrity.integrity_audit(spark, str(tmp_path)).where(repeated).count() == 0
    shutil.copyfile(f"{grids}/a.parquet", f"{grids}/b.parquet")
    found = integrity.integrity_audit(spark, str(tmp_path)).where(repeated).count()
    assert found == Tables(spark, f"{data_root}/sf0.001").power_grid.count()
    assert spark.sparkContext._jsc.sc().getPersistentRDDs().size() == 0
