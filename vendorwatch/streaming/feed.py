"""The second system's feed, kept as one current row per inspection while its files arrive."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vendorwatch.schemas import INSPECTION_FEED
from vendorwatch.streaming.buckets import BucketTable
from vendorwatch.streaming.runner import run_until_caught_up

KEY = "inspection_number"
DELIVERY = ["feed_seq", "file_name", "delivered_at"]  # how a row came; a change in these makes no new version
CONTENT = [f.name for f in INSPECTION_FEED.fields if f.name not in DELIVERY]
CURRENT = T.StructType(
    [
        T.StructField(KEY, T.LongType()),
        *[f for f in INSPECTION_FEED.fields if f.name != KEY],
        T.StructField("first_result", T.StringType()),
        T.StructField("versions", T.LongType()),
    ]
)
STRETCH = 1_000_000  # feed numbers counted together


def merge_deliveries(current: DataFrame, batch: DataFrame, stretch: int = STRETCH) -> DataFrame:
    """The current rows after ``batch``, whose rows all come later than those behind ``current``.

    Deliveries of an inspection are first summed up by stretches of the feed:
    the first and last row, and how often the content changed between them.
    The stored row is a stretch before all others. Joining stretches adds a
    change wherever one starts differently from how the last one ended, so
    an inspection sent any number of times never meets in one task.
    """
    content, row = F.struct(*CONTENT), F.struct(*INSPECTION_FEED.fieldNames())
    rows = batch.select(KEY, "feed_seq", F.floor(F.col("feed_seq") / stretch).alias("stretch"), content.alias("content"), row.alias("row"))
    earlier = F.lag("content").over(Window.partitionBy(KEY, "stretch").orderBy("feed_seq"))
    rows = rows.withColumn("change", (earlier.isNotNull() & ~earlier.eqNullSafe(F.col("content"))).cast("long"))
    arrived = rows.groupBy(KEY, "stretch").agg(
        F.min_by("content", "feed_seq").alias("first"), F.max_by("row", "feed_seq").alias("last"), F.sum("change").alias("changes")
    )
    arrived = arrived.withColumn("first_result", F.struct("first.result"))
    stored = current.select(
        KEY,
        F.lit(None).cast("long").alias("stretch"),
        content.alias("first"),
        row.alias("last"),
        (F.col("versions") - 1).alias("changes"),
        F.struct(F.col("first_result").alias("result")).alias("first_result"),
    )
    in_order = Window.partitionBy(KEY).orderBy(F.col("stretch").asc_nulls_first())
    joined = arrived.unionByName(stored).withColumns(
        {"before": F.lag("last").over(in_order), "place": F.row_number().over(in_order)}
    )
    ended = F.struct(*[F.col(f"before.{c}").alias(c) for c in CONTENT])
    differs = (F.col("before").isNotNull() & ~ended.eqNullSafe(F.col("first"))).cast("long")
    merged = joined.groupBy(KEY).agg(
        F.max_by("last", "place").alias("last"),
        F.min_by("first_result", "place").alias("first_result"),
        (F.sum(F.col("changes") + differs) + 1).alias("versions"),
    )
    return merged.select("last.*", F.col("first_result.result").alias("first_result"), "versions").select(*CURRENT.fieldNames())


def inspection_feed_stream(stream: DataFrame, out_dir: str, buckets: int = 64) -> DataFrame:
    """Keep each inspection's latest delivery, its first result and its number of versions.

    The rows arrive in ascending ``feed_seq``; how they are cut into files
    and batches makes no difference. ``buckets`` is the number of parts of
    the result table; it must stay the same for one ``out_dir``.
    """
    table = BucketTable(stream.sparkSession, os.path.join(out_dir, "result"), CURRENT, KEY, buckets)
    run_until_caught_up(stream, lambda batch, n: table.update(batch, n, merge_deliveries), out_dir, "inspection_feed")
    return table.current()
