import datetime as dt
import inspect
import os
import tempfile

import pytest

from meterwise.__main__ import _jobs
from meterwise.sources.snapshots import COMMIT_SCHEMA, read_snapshot

PUBLISH_JOBS = sorted(_jobs(True))


@pytest.mark.parametrize("name", PUBLISH_JOBS)
def test_publish_job_commits_readable_tables(spark, data_root, name):
    job = _jobs(True)[name]
    tables = os.path.join(data_root, "sf0.001")
    out = tempfile.mkdtemp(prefix=f"{name}-")
    kwargs = {}
    if "captured_at" in inspect.signature(job).parameters:
        kwargs["captured_at"] = dt.datetime(2026, 1, 20)
    job(spark, tables, out, **kwargs)
    commits = spark.read.schema(COMMIT_SCHEMA).json(os.path.join(out, "_commits")).collect()
    assert len(commits) == 1
    fmt = {"invoices": "csv", "area_loss": "json", "top_zones": "json"}
    for table in commits[0]["tables"].split(","):
        df = read_snapshot(spark, out, table, fmt=fmt.get(table, "parquet"))
        assert df.count() >= 0 and df.columns
