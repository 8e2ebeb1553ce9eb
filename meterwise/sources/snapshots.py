"""Copy-on-write table snapshots with an all-or-nothing commit.

Jobs that change tables never write over their input, and never delete
anything. Each run writes every changed table to a fresh folder
``<out>/<table>/run_id=<run>/attempt=<attempt>`` and only then appends one
record to ``<out>/_commits`` naming the run and its attempt. Readers take the
newest commit, so a run that stops halfway is invisible, and tables changed
together (readings with their bills, deletions with nulled references)
appear together.

Running again with the same run id writes a new attempt and a new commit;
readers then see the new attempt, so a restart after a failure is
idempotent without removing the earlier files.

Bills and readings are kept in one folder for each month. A run writes only the
months in which a row differs from the newest version; its commit names the
folders of all months, those of earlier runs among them.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

COMMITS = "_commits"
#: For tables that do not build on published ones.
ANY_COMMIT = ("", "")
COMMIT_SCHEMA = "run_id string, attempt string, tables string, committed_at string, months map<string,map<string,string>>"
#: Tables with a folder for each month, and the column that names it. Texts that are no month share one folder.
MONTHLY = {"bill": "billing_month", "meter_reading": "billing_month"}
_NO_MONTH = "other"


def new_attempt() -> str:
    """A sortable, unique attempt id: UTC time then a random suffix."""
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


def _same_or_inside(path: str, other: str) -> bool:
    a, b = path.rstrip("/"), other.rstrip("/")
    return a == b or a.startswith(b + "/")


def table_version_path(out_dir: str, table: str, run_id: str, attempt: str) -> str:
    return f"{out_dir.rstrip('/')}/{table}/run_id={run_id}/attempt={attempt}"


def _with_month(df: DataFrame, column: str) -> DataFrame:
    month = F.col(column)
    return df.withColumn("month", F.when(month.rlike(r"^[0-9]{4}-[0-9]{2}\z"), month).otherwise(_NO_MONTH))


def month_digests(df: DataFrame, column: str) -> dict[str, tuple]:
    """For each month the number of its rows and a sum over their hashes, which any changed row changes."""
    cells = [F.col(c) for c in sorted(df.columns)]
    # A hash skips nulls, so it also takes in where they stand.
    row = F.xxhash64(*cells, *(c.isNull() for c in cells)).cast("decimal(20,0)")
    months = _with_month(df.withColumn("row_hash", row), column).groupBy("month").agg(F.count("*").alias("rows"), F.sum("row_hash").alias("digest"))
    return {r.month: (r.rows, r.digest) for r in months.collect()}


def _write_months(df: DataFrame, out_dir: str, table: str, path: str) -> dict[str, str]:
    """Write the months of ``df`` that differ from the newest version; returns the folder of every month, under ``out_dir``."""
    spark, column = df.sparkSession, MONTHLY[table]
    before = _newest_commit(spark, out_dir, table)
    folders = (before.months or {}).get(table, {}) if before else {}
    new = month_digests(df, column)
    old = month_digests(spark.read.schema(df.schema).parquet(*_folders(out_dir, table, before)), column) if folders else {}
    changed = [month for month in new if new[month] != old.get(month)]
    if changed or not new:
        rows = _with_month(df, column)
        # The table's own column lets the filter reach the scan.
        rows = rows.where(F.col("month" if _NO_MONTH in changed else column).isin(changed))
        # Rebalancing gives a month few files, and a large month several.
        rows = rows.hint("rebalance", "month").write.mode("errorifexists")
        rows.partitionBy("month").parquet(path) if changed else df.limit(0).write.mode("errorifexists").parquet(path)
    own = path.removeprefix(f"{out_dir.rstrip('/')}/")
    return {month: f"{own}/month={month}" if month in changed else folders[month] for month in new}


def write_snapshot(
    spark: SparkSession,
    frames: dict[str, DataFrame],
    out_dir: str,
    run_id: str,
    partition_by: dict[str, list[str]] | None = None,
    formats: dict[str, str] | None = None,
    options: dict[str, dict[str, str]] | None = None,
    protect: tuple[str, ...] = (),
    based_on: tuple[str, str] | None = ANY_COMMIT,
) -> str:
    """Write all ``frames`` as one attempt of ``run_id`` and commit it.

    Returns the attempt id. ``protect`` lists input folders that must never
    be written to. Every write goes to a folder that did not exist before.
    ``based_on`` is the newest commit when the job read its tables (None if there
    was none). If another job has committed since, this one stops without a commit,
    as its tables would undo the other's changes.
    """
    for p in protect:
        if _same_or_inside(out_dir, p) or _same_or_inside(p, out_dir):
            raise ValueError(f"output {out_dir} overlaps input {p}")
    partition_by = partition_by or {}
    formats = formats or {}
    options = options or {}
    attempt = new_attempt()
    months = {}
    for name, df in frames.items():
        if name in MONTHLY and name not in {*partition_by, *formats, *options}:
            months[name] = _write_months(df, out_dir, name, table_version_path(out_dir, name, run_id, attempt))
            continue
        w = df.write.mode("errorifexists")
        if partition_by.get(name):
            w = w.partitionBy(*partition_by[name])
        fmt = formats.get(name, "parquet")
        if fmt == "csv":
            w = w.option("header", True)
        for k, v in options.get(name, {}).items():
            w = w.option(k, v)
        w.format(fmt).save(table_version_path(out_dir, name, run_id, attempt))
    if based_on != ANY_COMMIT and latest_commit(spark, out_dir) != based_on:
        raise RuntimeError(f"another job has published to {out_dir} since {run_id} read its tables; run it again")
    commit = spark.createDataFrame(
        [(run_id, attempt, ",".join(sorted(frames)), dt.datetime.now(dt.timezone.utc).isoformat(), months)],
        COMMIT_SCHEMA,
    )
    commit.coalesce(1).write.mode("append").json(f"{out_dir.rstrip('/')}/{COMMITS}")
    return attempt


def latest_commit(spark: SparkSession, out_dir: str) -> tuple[str, str] | None:
    """(run_id, attempt) of the newest commit."""
    found = _newest_commit(spark, out_dir)
    return (found.run_id, found.attempt) if found else None


def _newest_commit(spark: SparkSession, out_dir: str, table: str | None = None, before_run: str | None = None) -> Row | None:
    """The newest commit, optionally one that wrote ``table`` or came before any of ``before_run``."""
    path = f"{out_dir.rstrip('/')}/{COMMITS}"
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    if not where.getFileSystem(spark._jsc.hadoopConfiguration()).exists(where):
        return None
    commits = spark.read.schema(COMMIT_SCHEMA).json(path)
    if before_run is not None:
        first = commits.where(F.col("run_id") == before_run).agg(F.min("committed_at")).first()[0]
        commits = commits.where(F.col("committed_at") < first) if first else commits
    if table is not None:
        commits = commits.where(F.array_contains(F.split("tables", ","), table))
    return commits.orderBy(F.col("committed_at").desc(), F.col("attempt").desc()).first()


def _folders(out_dir: str, table: str, commit: Row) -> list[str]:
    """Where a commit's version of a table lies."""
    months = (commit.months or {}).get(table)
    if months:
        return [f"{out_dir.rstrip('/')}/{folder}" for folder in months.values()]
    return [table_version_path(out_dir, table, commit.run_id, commit.attempt)]


def read_snapshot(spark: SparkSession, out_dir: str, table: str, fmt: str = "parquet") -> DataFrame:
    """The newest committed version of ``table`` under ``out_dir``."""
    found = _newest_commit(spark, out_dir, table)
    if found is None:
        raise FileNotFoundError(f"no committed run of {table} under {out_dir}")
    reader = spark.read.format(fmt)
    if fmt == "csv":
        reader = reader.option("header", True)
    return reader.load(_folders(out_dir, table, found))


def newest(
    spark: SparkSession, out_dir: str, table: str, schema: StructType | str, before_run: str | None = None
) -> DataFrame | None:
    """The newest committed version of ``table`` with its declared schema, or None if no run has written it.

    With ``before_run``, the version that the run of this id found when it was first made.
    """
    found = _newest_commit(spark, out_dir, table, before_run)
    return spark.read.schema(schema).parquet(*_folders(out_dir, table, found)) if found else None
