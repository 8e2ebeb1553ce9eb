"""Intermediate tables in the cluster's shared folder.

A written table cuts lineage: when an executor is lost, later steps read the
table again instead of repeating the work that led to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterwise.session import scratch_dir


#: Lets Spark delete the shuffle files of a query once it has ended.
_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Scratch:
    """Tables of one run of one operator, under a folder of its own."""

    def __init__(self, spark: SparkSession, purpose: str):
        self.spark = spark
        self.root = scratch_dir(spark, purpose)
        self.count = 0

    def save(self, df: DataFrame) -> DataFrame:
        """Write ``df`` and return it as read from the new table."""
        return self.spark.read.schema(df.schema).parquet(self.write(df))

    def write(self, df: DataFrame) -> str:
        """Write ``df`` and return its path. Its shuffle files go at once, as later steps read the table."""
        self.count += 1
        path = f"{self.root}/{self.count}"
        before = self.spark.conf.get(_CLEANUP, "false")
        self.spark.conf.set(_CLEANUP, "true")
        try:
            df.write.parquet(path)
        finally:
            self.spark.conf.set(_CLEANUP, before)
        return path

    def read(self, path: str, like: DataFrame) -> DataFrame:
        return self.spark.read.schema(like.schema).parquet(path)

    def remove(self, path: str) -> None:
        """Delete a table that this object wrote and nothing reads any more."""
        if path.rpartition("/")[0] != self.root:
            raise ValueError(f"{path} is not one of this run's tables")
        where = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        where.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(where, True)
