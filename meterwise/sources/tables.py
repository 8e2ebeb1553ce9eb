"""Reading the utility tables.

Each table is one Parquet dataset named after the table inside a tables
directory (``<dir>/<name>.parquet``). Reads always use the declared schema of
``meterwise.schema`` so filters and projections push down into the scan and
schema drift fails fast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterwise.schema import SCHEMAS
from meterwise.sources.snapshots import latest_commit, newest


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table with its declared schema."""
    if name not in SCHEMAS:
        raise KeyError(f"unknown table {name!r}; known: {sorted(SCHEMAS)}")
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


class Tables:
    """Lazy accessor: ``Tables(spark, dir).meter_reading`` reads on first use.

    Reading is lazy in Spark anyway; the accessor only keeps one DataFrame per
    table so a job that uses a table twice shares one logical scan (Spark can
    then reuse the exchange when both uses shuffle the same way).

    ``published`` names a folder of committed snapshots. A table that a job has
    published there is read in its newest version, so that jobs which publish to
    one folder build on each other's changes.
    """

    def __init__(self, spark: SparkSession, tables_dir: str, published: str | None = None):
        self.spark = spark
        self.tables_dir = tables_dir
        self.published = published
        #: The newest commit when the tables were opened, for jobs that publish changes to them.
        self.version = latest_commit(spark, published) if published else None
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            newer = newest(self.spark, self.published, name, SCHEMAS[name]) if self.published else None
            self._cache[name] = load(self.spark, self.tables_dir, name) if newer is None else newer
        return self._cache[name]

    def __getitem__(self, name: str) -> DataFrame:
        return self.__getattr__(name)
