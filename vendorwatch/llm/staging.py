"""Durable intermediate tables of one run, in the session's shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from vendorwatch.settings import work_dir
from vendorwatch.sources.sinks import stage


class Stages:
    """Writes intermediate results under a folder of its own and reads them back.

    A result read back has no lineage: a lost executor costs a re-read. Results
    that nothing reads any more can be dropped before the run ends.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.root = work_dir(spark, job, uuid.uuid4().hex)
        self._made: list[tuple[DataFrame, str]] = []

    def write(self, df: DataFrame) -> DataFrame:
        path = f"{self.root}/{len(self._made)}"
        self._made.append((stage(df, path), path))
        return self._made[-1][0]

    def drop(self, *tables: DataFrame) -> None:
        """Remove tables that this object wrote."""
        hadoop = self.spark.sparkContext._jvm.org.apache.hadoop.fs
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        for path in [p for df, p in self._made if any(df is t for t in tables)]:
            at = hadoop.Path(path)
            at.getFileSystem(conf).delete(at, True)
