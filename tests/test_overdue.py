"""Overdue bills as time passes, against a plain walk through time."""

import datetime as dt
import random

import pytest

from meterwise.plans import streams
from meterwise.schema import SCHEMAS
from meterwise.streaming import overdue
from tests.compare import assert_same, duck

START, UNTIL = dt.datetime(2026, 1, 12), dt.datetime(2026, 3, 1)


def plain_turns(bills, events):
    found = []
    for bill_id, status, due_date in bills:
        due = max(dt.datetime.combine(due_date + dt.timedelta(days=1), dt.time()), START)
        steps = sorted({(at, i, kind) for i, b, kind, at in events if b == bill_id and START <= at < UNTIL})
        # At one instant the due date passes before any event happens.
        for at, event_id, kind in sorted([*steps, (due, -1, "midnight")]):
            turn = None
            if kind in ("pay", "admin_paid"):
                if status == "Overdue" and found and found[-1][0] == bill_id and found[-1][2] is None:
                    found[-1] = (*found[-1][:2], at)
                status = "Paid"
            elif kind == "admin_unpaid" and status != "Overdue":
                status, turn = "Unpaid", at if at >= due else None
            elif kind == "midnight" and status == "Unpaid":
                turn = due
            if turn is not None and turn < UNTIL:
                status = "Overdue"
                found.append((bill_id, turn, None))
    return sorted(found, key=str)


def test_bills_turn_as_time_passes_and_restarts_lose_nothing(spark, tmp_path):
    rng = random.Random(11)
    bills = [(i, rng.choice(["Unpaid", "Paid", "Overdue", " Unpaid"]), dt.date(2026, 1, 1) + dt.timedelta(days=rng.randrange(70))) for i in range(60)]
    kinds = ["pay", "admin_paid", "admin_unpaid", "admin_unpaid", "note"]
    times = sorted(START + dt.timedelta(hours=6 * rng.randrange(-8, 4 * 50)) for _ in range(300))
    events = [(i, rng.randrange(65), rng.choice(kinds), at) for i, at in enumerate(times)]
    events += events[:40]
    paths = {name: f"{tmp_path}/{name}" for name in ("bill", "bill_event", "ticks")}
    ledger = spark.createDataFrame([(i, s, d) for i, s, d in bills], "bill_id bigint, payment_status string, due_date date")
    ledger.write.parquet(paths["bill"])

    def arrive(rows, now):
        rng.shuffle(rows)
        columns = "event_id bigint, bill_id bigint, event_type string, event_at timestamp_ntz"
        spark.createDataFrame(rows, columns).repartition(3).write.mode("append").parquet(paths["bill_event"])
        spark.createDataFrame([(now,)], "at timestamp_ntz").write.mode("append").parquet(paths["ticks"])
        readers = [spark.readStream.schema(SCHEMAS[n] if n in SCHEMAS else "at timestamp_ntz").parquet(p) for n, p in paths.items()]
        turned = overdue.overdue_stream(*readers, START, UNTIL, "1 hour")
        overdue.start_overdue(turned, f"{tmp_path}/out", f"{tmp_path}/checkpoint").awaitTermination()
        return sorted(map(tuple, overdue.overdue_bills(spark, f"{tmp_path}/out").collect()), key=str)

    middle = dt.datetime(2026, 2, 4, 3)
    early = [e for e in events if e[3] < middle]
    half = arrive(early, middle + dt.timedelta(hours=1))
    assert half == [t for t in plain_turns(bills, early) if t[1] <= middle]
    whole = arrive([e for e in events if e[3] >= middle], UNTIL + dt.timedelta(minutes=59))
    assert whole == plain_turns(bills, events)


def test_many_batches_with_summaries_and_late_copies(spark, tmp_path):
    # Bill 3 arrives after its first event, and each event comes once more in the next batch.
    bills = [(1, "Unpaid", dt.date(2026, 1, 14)), (2, "Paid", dt.date(2026, 1, 1)), (3, "Unpaid", dt.date(2026, 1, 15))]
    days = [dt.datetime(2026, 1, d, 12) for d in (13, 15, 17, 19)]
    events = [(1, 3, "admin_paid", days[0]), (2, 2, "admin_unpaid", days[1]), (3, 1, "pay", days[2]), (4, 3, "admin_unpaid", days[3])]
    paths = {name: f"{tmp_path}/{name}" for name in ("bill", "bill_event", "ticks")}
    for n, day in enumerate(days):
        arrived = bills[:2] if n == 0 else bills[2:] if n == 1 else []
        spark.createDataFrame(arrived, "bill_id long, payment_status string, due_date date").write.mode("append").parquet(paths["bill"])
        columns = "event_id long, bill_id long, event_type string, event_at timestamp_ntz"
        spark.createDataFrame(events[max(0, n - 1) : n + 1], columns).write.mode("append").parquet(paths["bill_event"])
        spark.createDataFrame([(day + dt.timedelta(hours=1),)], "at timestamp_ntz").write.mode("append").parquet(paths["ticks"])
        readers = [spark.readStream.schema(SCHEMAS[t] if t in SCHEMAS else "at timestamp_ntz").parquet(p) for t, p in paths.items()]
        rows = overdue.overdue_stream(*readers, START, UNTIL, "1 hour")
        overdue.start_overdue(rows, f"{tmp_path}/out", f"{tmp_path}/checkpoint", summary_every=2).awaitTermination()
        found = sorted(map(tuple, overdue.overdue_bills(spark, f"{tmp_path}/out").collect()), key=str)
        assert found == [t for t in plain_turns(bills[: 2 if n == 0 else 3], events[: n + 1]) if t[1] <= day]
    written = spark.read.parquet(f"{tmp_path}/out/turned").collect()
    assert len({(r.bill_id, r.overdue_us, r.settled_us) for r in written}) == len(written) == 4


def test_no_python_runs_for_each_bill(spark, sf_dir):
    readers = [spark.readStream.schema(SCHEMAS[t]).parquet(f"{sf_dir}/{t}.parque[t]") for t in ("bill", "bill_event")]
    ticks = readers[1].selectExpr("event_at as at")
    plan = overdue.overdue_stream(*readers, ticks, START, UNTIL, "1 hour")._jdf.queryExecution().analyzed().toString()
    assert "Union" in plan and "TransformWithState" not in plan and "Python" not in plan


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_overdue_bills_equal_sql(spark, data_root, tables):
    folder = f"{data_root}/{tables}"
    assert_same(streams.stream_overdue(spark, folder), duck(folder), streams.STREAM_OVERDUE_SQL)
