"""Files of readings admitted all or nothing, against a plain loop over the files."""

import datetime as dt
import random
from decimal import Decimal

from meterwise.operators.continuity import accepted_state
from meterwise.operators.uploads import admit_uploads
from meterwise.plans import readings
from meterwise.sources.snapshots import read_snapshot

AS_OF = dt.date(2026, 1, 20)
CAPTURED = dt.datetime(2026, 1, 1)


def plain_loop(rows, active, last):
    """One transaction for each file: the first fault of any reading undoes all of it."""
    last, months, verdict = dict(last), {}, {}
    for file in sorted({r[0] for r in rows}):
        new_last, new_months, clean = dict(last), {c: set(m) for c, m in months.items()}, True
        for _, _, connection, month, start, stop in sorted({r for r in rows if r[0] == file}):
            seen = new_months.setdefault(connection, set())
            clean &= connection in active and new_last.get(connection, start) == start and 0 <= start <= stop and month not in seen
            new_last[connection] = stop
            seen.add(month)
        verdict[file] = clean
        if clean:
            last, months = new_last, new_months
    return verdict


def test_equals_a_loop_over_the_files(spark):
    rng = random.Random(21)
    rows, values = [], {c: 100 * c for c in range(60)}
    for file in range(65):
        faulty, after = rng.random() < 0.2, dict(values)
        for i in range(4 * file, 4 * file + 4):
            connection = rng.randrange(60) if rng.random() < 0.98 else 60
            start = after.get(connection, 0) + (faulty and i % 4 == 2)
            after[connection] = start + rng.randrange(50)
            rows.append((f"file {file:03d}", i, connection, f"{2000 + i // 12}-{1 + i % 12:02d}", start, after[connection]))
        # Mostly the next files know that a faulty one was not admitted.
        values = values if faulty and rng.random() < 0.8 else after
    first = {c: 100 * c for c in range(60)}
    expected = plain_loop(rows, set(range(60)), first)
    assert 3 < sum(expected.values()) < len(expected) - 3
    feed = [(f, i, c, m, Decimal(a), Decimal(b), Decimal(b - a), CAPTURED) for f, i, c, m, a, b in rows + rows[:20]]
    feed = spark.createDataFrame(feed, "file string, reading_id long, connection_id long, billing_month string, previous_reading decimal(14,3), current_reading decimal(14,3), units_consumed decimal(14,3), captured_at timestamp_ntz")
    connection = spark.createDataFrame([(c, "Active") for c in range(60)], "connection_id long, status string")
    before = [(i, c, "1999-01", Decimal(v)) for i, (c, v) in enumerate(first.items())]
    state = accepted_state(spark.createDataFrame(before, "reading_id long, connection_id long, billing_month string, current_reading decimal(14,3)"))
    found = admit_uploads(feed.repartition(5), state, connection, AS_OF).collect()
    assert sorted(r.reading_id for r in found) == list(range(260))
    assert {(r.file, r.accepted) for r in found} == set(expected.items())
    assert all((r.reason is None) == r.accepted for r in found)
    assert {r.file for r in found if r.reason not in (None, "file_rejected")} == {f for f, ok in expected.items() if not ok}


def test_publishing_uploads_again_adds_nothing(spark, data_root, tmp_path):
    tables, out, states = f"{data_root}/sf0.001", str(tmp_path), []
    for _ in range(2):
        readings.run_bulk_reading_upload(spark, tables, out)
        states.append([sorted(map(repr, read_snapshot(spark, out, name).collect())) for name in ("accepted_reading", "rejected_upload")])
    assert states[0] == states[1] and all(states[0])
