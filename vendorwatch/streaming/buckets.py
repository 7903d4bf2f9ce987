"""A table kept current by a stream, of which a batch rewrites only a part.

Rows are dealt into buckets by a hash of their key. A batch reads and writes
the buckets that its keys fall into and leaves the others alone, so its cost
follows the batch, not all that has arrived before. Layout under ``root``::

    rows/batch_id=<n>/bucket=<b>/   the buckets that batch n wrote
    index/batch_id=<n>/             for every bucket, the batch that wrote it last

The index is written last. A batch that stops halfway and runs again starts
from the index of the batch before it and replaces its own files.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vendorwatch.streaming.runner import latest_version, previous_version, publish_version

INDEX = T.StructType([T.StructField("bucket", T.IntegerType()), T.StructField("batch", T.LongType())])


class BucketTable:
    """Rows of ``schema``, in ``buckets`` parts by ``key``; a part should fit into one task."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, key: str, buckets: int):
        self.spark, self.schema, self.key, self.buckets = spark, schema, key, buckets
        self._rows, self._index = os.path.join(root, "rows"), os.path.join(root, "index")
        self._own: set[str] = set()  # what this object has written

    def _bucketed(self, df: DataFrame) -> DataFrame:
        return df.withColumn("bucket", F.pmod(F.xxhash64(self.key), F.lit(self.buckets)).cast("int"))

    def _path(self, bucket: int, batch: int) -> str:
        return os.path.join(self._rows, f"batch_id={batch}", f"bucket={bucket}")

    def _read(self, index: dict[int, int]) -> DataFrame:
        if not index:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*[self._path(*entry) for entry in index.items()])

    def update(self, batch: DataFrame, batch_id: int, merge) -> None:
        """Replace the buckets that hold a key of ``batch`` by ``merge(their rows, batch)``."""
        before = dict(map(tuple, previous_version(self.spark, self._index, batch_id, INDEX).collect()))
        touched = {r.bucket for r in self._bucketed(batch).select("bucket").distinct().collect()}
        merged = merge(self._read({b: n for b, n in before.items() if b in touched}), batch)
        rows = self._bucketed(merged.select(*self.schema.fieldNames())).repartition("bucket")
        rows.write.mode("overwrite").partitionBy("bucket").parquet(os.path.join(self._rows, f"batch_id={batch_id}"))
        after = before | {b: batch_id for b in touched}
        publish_version(self.spark.createDataFrame(list(after.items()), INDEX).coalesce(1), self._index, batch_id)
        self._own |= {self._path(b, batch_id) for b in touched}
        self._drop_replaced({self._path(*entry) for index in (before, after) for entry in index.items()})

    def _drop_replaced(self, needed: set[str]) -> None:
        """Delete buckets that this object wrote and that neither this batch nor its replay reads."""
        hadoop = self.spark.sparkContext._jvm.org.apache.hadoop.fs
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        for path in self._own - needed:
            at = hadoop.Path(path)
            at.getFileSystem(conf).delete(at, True)
        self._own &= needed

    def current(self) -> DataFrame:
        return self._read(dict(map(tuple, latest_version(self.spark, self._index, INDEX).collect())))
