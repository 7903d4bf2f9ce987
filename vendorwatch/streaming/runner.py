"""Plumbing shared by the streaming jobs: sources, batch-keyed state, runs.

Every streaming job is a ``foreachBatch`` sink over a file stream. Exactly-once
output rests on two facts: the file source replays a batch that was not
committed with the same ``batch_id`` and the same files, and every write a
batch makes goes to a folder named after its ``batch_id``, replaced as a
whole. A batch that dies halfway and runs again therefore overwrites its own
partial output instead of adding to it, and a restart resumes from the
checkpoint's last committed batch.

Folder layout under a job's ``out_dir``::

    checkpoint/             the query's offsets and commits
    <store>/batch_id=<n>/   per-batch state or output, one folder per batch
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BatchFunction = Callable[[DataFrame, int], None]


def table_glob(tables_dir: str, name: str) -> str:
    """A path naming exactly ``<tables_dir>/<name>.parquet`` as a glob.

    The file source needs a folder or a glob; a glob also lets a table stored
    as a single file be streamed.
    """
    return os.path.join(tables_dir, f"{name}.parque[t]")


def read_stream(
    spark: SparkSession, path: str, schema: T.StructType, max_files: int | None = None
) -> DataFrame:
    """A stream of the Parquet files at ``path`` (folder or glob), oldest first.

    ``max_files`` bounds the files taken per batch, so a large backlog is
    worked off in several batches of bounded size instead of one.
    """
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def run_until_caught_up(stream: DataFrame, on_batch: BatchFunction, out_dir: str, name: str) -> None:
    """Process everything available now in micro-batches, then stop.

    The checkpoint lives in ``<out_dir>/checkpoint``; running again with the
    same ``out_dir`` resumes after the last committed batch.
    """
    query = (
        stream.writeStream.queryName(name)
        .foreachBatch(on_batch)
        .option("checkpointLocation", os.path.join(out_dir, "checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def start_continuous(
    stream: DataFrame, on_batch: BatchFunction, out_dir: str, name: str, interval: str = "1 minute"
):
    """Start the same job as a long-running query polling every ``interval``.

    Returns the ``StreamingQuery``; the caller owns its lifetime.
    """
    return (
        stream.writeStream.queryName(name)
        .foreachBatch(on_batch)
        .option("checkpointLocation", os.path.join(out_dir, "checkpoint"))
        .trigger(processingTime=interval)
        .start()
    )


class BatchStore:
    """A Parquet table partitioned by ``batch_id``; each batch owns one partition.

    ``write`` replaces the batch's partition, so replaying a batch is
    harmless. ``upto``/``before`` read the partitions of a batch range, which
    Spark prunes from the folder names without opening other batches' files.
    """

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType):
        self.spark = spark
        self.root = root
        self.schema = schema

    def path(self, batch_id: int) -> str:
        return os.path.join(self.root, f"batch_id={batch_id}")

    def write(self, df: DataFrame, batch_id: int) -> None:
        df.select(*self.schema.fieldNames()).write.mode("overwrite").parquet(self.path(batch_id))

    def _all(self) -> DataFrame:
        full = T.StructType([*self.schema.fields, T.StructField("batch_id", T.LongType())])
        try:
            return self.spark.read.schema(full).parquet(self.root)
        except AnalysisException:
            return self.spark.createDataFrame([], full)

    def upto(self, batch_id: int) -> DataFrame:
        """Rows of batches ``0..batch_id``."""
        return self._all().where(F.col("batch_id") <= batch_id).drop("batch_id")

    def before(self, batch_id: int) -> DataFrame:
        """Rows of batches before ``batch_id``."""
        return self._all().where(F.col("batch_id") < batch_id).drop("batch_id")

    def batch(self, batch_id: int) -> DataFrame:
        return self._all().where(F.col("batch_id") == batch_id).drop("batch_id")

    def everything(self) -> DataFrame:
        return self._all().drop("batch_id")


def completed(spark: SparkSession, path: str) -> bool:
    """Whether a write to ``path`` ended: Spark leaves the marker ``_SUCCESS`` last.

    Part files alone may be those of a write that stopped halfway.
    """
    marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS")
    return marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(marker)


def write_once(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` unless a completed copy is there; return the copy.

    Used to fix a stream's static inputs at its first start, so a restart
    sees exactly what the first run saw.
    """
    spark = df.sparkSession
    if not completed(spark, path):
        df.write.mode("overwrite").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def latest_version(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """The newest complete version of a table kept as ``<root>/batch_id=<n>``
    full copies, as named by ``<root>/_latest``; empty before the first one."""
    try:
        latest = spark.read.parquet(os.path.join(root, "_latest")).first()
    except AnalysisException:
        latest = None
    if latest is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(os.path.join(root, f"batch_id={latest['batch_id']}"))


def publish_version(df: DataFrame, root: str, batch_id: int) -> None:
    """Write ``df`` as version ``batch_id`` under ``root`` and point ``_latest`` at it."""
    spark = df.sparkSession
    df.write.mode("overwrite").parquet(os.path.join(root, f"batch_id={batch_id}"))
    spark.createDataFrame([(batch_id,)], "batch_id long").coalesce(1).write.mode("overwrite").parquet(
        os.path.join(root, "_latest")
    )


def previous_version(spark: SparkSession, root: str, batch_id: int, schema: T.StructType) -> DataFrame:
    """Version ``batch_id - 1`` (the state this batch starts from); empty for batch 0."""
    if batch_id == 0:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(os.path.join(root, f"batch_id={batch_id - 1}"))
