import random
import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from meterwise.__main__ import _jobs
from meterwise.operators.ranking import competition_rank, row_position
from meterwise.sources.scratch import Scratch

PYTHON_NODES = re.compile(r"ArrowEvalPython|BatchEvalPython|FlatMapGroupsInPandas|MapInPandas|MapInArrow|PythonUDF")
# Meter continuity is a walk through each connection's readings, in Arrow batches; all else stays in the JVM.
WALKS = {"continuity_accept", "reading_intake", "new_reading_intake", "billing_run", "month_close"}
# Uploaded files are judged by the same walk, in tables written on the way.
WRITTEN_WALKS = {"bulk_reading_upload"}
BATCH_JOBS = sorted(n for n in _jobs(False) if not n.startswith("stream_"))


def plan_of(spark, data_root, name):
    return _jobs(False)[name](spark, f"{data_root}/sf0.001")._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_only_continuity_leaves_the_jvm(spark, data_root, name, monkeypatch):
    plans, write = [], Scratch.write

    def noted(self, df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return write(self, df)

    # Tables that a job writes on its way are part of its work.
    monkeypatch.setattr(Scratch, "write", noted)
    last = plan_of(spark, data_root, name)
    assert bool(PYTHON_NODES.search("\n".join([*plans, last]))) == (name in WALKS | WRITTEN_WALKS)
    assert name in WALKS or not PYTHON_NODES.search(last)


@pytest.mark.parametrize("name", ["area_usage", "tariff_revision_impact", "bill_reading_mismatch"])
def test_reading_view_reads_what_a_report_needs(spark, data_root, name):
    plan = plan_of(spark, data_root, name)
    (scan,) = [line for line in plan.splitlines() if "FileScan" in line and "meter_reading" in line]
    assert "captured_at" not in scan and "units_consumed" not in scan
    if name == "tariff_revision_impact":
        assert "EqualTo(billing_month,2025-06)" in scan
    # Readings are dealt out by connection and month once.
    assert len(re.findall(r"Exchange hashpartitioning\(connection_id#\d+L?, billing_month#\d+", plan)) <= (2 if "bill" in name else 1)


def _tied_values(spark, n=3000, seed=7):
    rnd = random.Random(seed)
    # Made-up values: a heavy hitter holding a third of the rows, many ties, nulls.
    rows = []
    for i in range(n):
        r = rnd.random()
        v = 42.0 if r < 0.33 else (None if r < 0.36 else float(rnd.randint(0, 300)))
        rows.append((i, v))
    return spark.createDataFrame(rows, "id long, v double")


def test_competition_rank_equals_rank(spark):
    df = _tied_values(spark)
    got = competition_rank(df, "v", "r", buckets=8)
    want = (
        df.where("v IS NOT NULL")
        .withColumn("w", F.rank().over(Window.orderBy(F.col("v").desc())))
        .select("id", "w")
    )
    joined = got.join(want, "id", "left")
    assert joined.where("v IS NOT NULL AND r <> w").count() == 0
    assert joined.where("v IS NULL AND r IS NOT NULL").count() == 0


def test_row_position_equals_row_number(spark):
    df = _tied_values(spark).where("v IS NOT NULL")
    order = [F.col("v").asc(), F.col("id").desc()]
    got = row_position(df, F.col("v"), order, "p", buckets=8)
    want = df.withColumn("w", F.row_number().over(Window.orderBy(*order)))
    assert got.join(want, "id").where("p <> w").count() == 0
    assert got.count() == df.count()


def test_rank_has_no_full_single_partition_sort(spark):
    df = _tied_values(spark)
    plan = competition_rank(df, "v", "r")._jdf.queryExecution().executedPlan().toString()
    # The only single-partition steps are one-row aggregates and the per-bucket
    # offsets (at most one row per bucket); values are ranked inside buckets.
    assert "Window [rank()" not in plan
