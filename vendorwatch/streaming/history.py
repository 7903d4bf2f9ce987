"""Streaming audit views over history rows as they arrive.

Arriving history rows are enriched once and kept in a ``BatchStore``. The
per-item judgement and the per-vendor last activity are maintained
incrementally: a batch can only change the result of keys whose
de-duplication groups it touches, so each batch recomputes exactly those
keys, from all stored rows of every group that reaches them, and merges the
fresh rows into the previous version of the result. Results are kept as
full versions (``<out_dir>/result/batch_id=<n>``) so a replayed batch starts
from the same previous version and rewrites its own.

The six audit lists are rewritten from all stored rows after every batch;
the monthly vendor results are built from per-batch partial counts, with
rows that arrive too late set aside.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vendorwatch.functions import month_of, strip_whitespace
from vendorwatch.operators import EXEMPT, union_by_name
from vendorwatch.plans import activity as V
from vendorwatch.plans import audit as A
from vendorwatch.schemas import AUDIT_COLUMNS, DEDUP_COLUMNS, ENRICHED_COLUMNS, INSPECTION_HISTORY
from vendorwatch.settings import AUDIT, AuditSettings
from vendorwatch.sources.sinks import read_report_set, stage, write_report_set
from vendorwatch.streaming.runner import (
    BatchStore,
    latest_version,
    previous_version,
    publish_version,
    run_until_caught_up,
    write_once,
)

GROUP = A.GROUP_ID


def _timeline_rows(batch: DataFrame, families: DataFrame, s: AuditSettings) -> DataFrame:
    """The batch as stored timeline rows: enriched inspections with their
    branch and group, and exemption rows, each alone in its group."""
    history = batch.select("src_seq", *AUDIT_COLUMNS)
    inspected = A.with_group_id(A.enrich_inspections(history, families, s), s).select(*DEDUP_COLUMNS, GROUP)
    exempt = A.exempt_rows(history, s).withColumn(GROUP, F.xxhash64(F.lit(EXEMPT), F.col("src_seq")))
    return union_by_name(inspected, exempt.select(*DEDUP_COLUMNS, GROUP))


def _timeline_schema(spark: SparkSession, families: DataFrame, s: AuditSettings) -> T.StructType:
    return _timeline_rows(spark.createDataFrame([], INSPECTION_HISTORY), families, s).schema


def _stored_timeline(stored: DataFrame, s: AuditSettings) -> DataFrame:
    """The activity timeline of a set of stored rows whose groups are complete."""
    inspected = stored.where(F.col("branch") != EXEMPT).select(*ENRICHED_COLUMNS)
    exempt = stored.where(F.col("branch") == EXEMPT).select(*DEDUP_COLUMNS)
    return union_by_name(A.dedup_inspections(inspected, s).select(*DEDUP_COLUMNS), exempt)


def _merge(previous: DataFrame, keys: DataFrame, fresh: DataFrame, key: str) -> DataFrame:
    """The previous result with the recomputed keys replaced by ``fresh``."""
    return previous.join(keys, key, "left_anti").unionByName(fresh.join(keys, key, "left_semi"))


def _history_store(spark: SparkSession, out_dir: str, families: DataFrame, s: AuditSettings) -> BatchStore:
    return BatchStore(spark, os.path.join(out_dir, "arrived"), _timeline_schema(spark, families, s))


# ---------------------------------------------------------------- item judgement


def item_status_stream(
    stream: DataFrame, families: DataFrame, out_dir: str, s: AuditSettings = AUDIT
) -> DataFrame:
    """Keep the per-item judgement current as history rows arrive.

    Returns the newest version of the result after catching up; it equals
    the batch judgement over every row that has arrived.
    """
    spark = stream.sparkSession
    families = write_once(families, os.path.join(out_dir, "static", "families"))
    arrived = _history_store(spark, out_dir, families, s)
    root = os.path.join(out_dir, "result")
    schema = T.StructType([T.StructField("item_key", T.StringType()), T.StructField("judge", T.StringType())])

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        arrived.write(_timeline_rows(batch, families, s), batch_id)
        inspected = arrived.upto(batch_id).where(F.col("branch") != EXEMPT)
        touched = arrived.batch(batch_id).where(F.col("branch") != EXEMPT).select(GROUP).distinct()
        keys, scope = A.rows_for_keys(inspected, touched, "item_key")
        deduped = A.dedup_inspections(scope.select(*ENRICHED_COLUMNS), s)
        fresh = A.item_status(deduped, s)
        merged = _merge(previous_version(spark, root, batch_id, schema), keys, fresh, "item_key")
        publish_version(merged.select(*schema.fieldNames()), root, batch_id)

    run_until_caught_up(stream, on_batch, out_dir, "item_status")
    return latest_version(spark, root, schema)


# ---------------------------------------------------------------- vendor activity


def vendor_last_seen_stream(
    stream: DataFrame, families: DataFrame, out_dir: str, s: AuditSettings = AUDIT
) -> DataFrame:
    """Keep each vendor's record count, latest date and idle days current.

    Exemption rows count for their vendor as they arrive; inspections count
    after de-duplication, so a late copy of a stored inspection can move a
    vendor's count down as well as up. The result does not depend on the
    order or batching of arrivals.
    """
    spark = stream.sparkSession
    families = write_once(families, os.path.join(out_dir, "static", "families"))
    arrived = _history_store(spark, out_dir, families, s)
    root = os.path.join(out_dir, "result")
    schema = V.vendor_last_activity(spark.createDataFrame([], arrived.schema), s).schema

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        arrived.write(_timeline_rows(batch, families, s), batch_id)
        if batch_id == 0:  # nothing came before, so every vendor is new and every group is here
            publish_version(V.vendor_last_activity(_stored_timeline(arrived.batch(0), s), s), root, batch_id)
            return
        touched = arrived.batch(batch_id).select(GROUP).distinct()
        keys, scope = A.rows_for_keys(arrived.upto(batch_id), touched, "vendor")
        fresh = V.vendor_last_activity(_stored_timeline(scope, s), s)
        merged = _merge(previous_version(spark, root, batch_id, schema), keys, fresh, "vendor")
        publish_version(merged.select(*schema.fieldNames()), root, batch_id)

    run_until_caught_up(stream, on_batch, out_dir, "vendor_last_seen")
    return latest_version(spark, root, schema)


# ---------------------------------------------------------------- audit lists


def audit_status_stream(
    stream: DataFrame, families: DataFrame, out_dir: str, s: AuditSettings = AUDIT
) -> DataFrame:
    """Rewrite the six inspection-priority lists after every batch.

    The lists are built from every stored row (de-duplicated once per batch)
    and written as one set under ``<out_dir>/reports``; the batch's timeline is
    staged in ``<out_dir>/timeline`` so the six lists share one
    de-duplication. Returns the lists as
    (report, key) rows after catching up.
    """
    spark = stream.sparkSession
    families = write_once(families, os.path.join(out_dir, "static", "families"))
    arrived = _history_store(spark, out_dir, families, s)
    reports_dir = os.path.join(out_dir, "reports")

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        arrived.write(_timeline_rows(batch, families, s), batch_id)
        timeline = stage(_stored_timeline(arrived.upto(batch_id), s), os.path.join(out_dir, "timeline"))
        write_report_set(A.audit_reports(timeline, s), reports_dir)

    run_until_caught_up(stream, on_batch, out_dir, "audit_status")
    nothing = A.audit_reports(spark.createDataFrame([], arrived.schema).select(*DEDUP_COLUMNS), s)
    return A.report_keys(read_report_set(spark, reports_dir, A.REPORT_NAMES) or nothing)


# ---------------------------------------------------------------- monthly results


LATE_DAYS = 30  # a row this many days older than the newest earlier row is late


def counted_rows(history: DataFrame) -> DataFrame:
    """Rows the monthly results count: passed or failed, dated, with a vendor
    (white space trimmed)."""
    return history.select(
        "src_seq",
        strip_whitespace("vendor").alias("vendor"),
        "inspection_date",
        "results",
    ).where(F.col("results").isin("A", "R") & F.col("inspection_date").isNotNull() & F.col("vendor").isNotNull())


def prefix_max_before(df: DataFrame, order: str, value: str, out: str, bucket_size: int) -> DataFrame:
    """Add ``out``: the greatest ``value`` over rows with a smaller ``order``.

    ``order`` is a unique whole number. Rows are cut into buckets of
    ``bucket_size`` consecutive numbers; each bucket takes a running maximum
    locally, and a table of one maximum per bucket carries the maximum of all
    earlier buckets in. A row's bucket depends on its number alone, so both
    sides of the join always agree on it.
    """
    cut = df.withColumn("_bucket", F.floor(F.col(order) / bucket_size))
    earlier = Window.partitionBy("_bucket").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    local = cut.withColumn("_local", F.max(value).over(earlier))
    per_bucket = cut.groupBy("_bucket").agg(F.max(value).alias("_bmax"))
    carried = per_bucket.select(
        "_bucket",
        F.max("_bmax").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)).alias("_carry"),
    )
    return (
        local.join(carried, "_bucket")
        .withColumn(out, F.greatest("_local", "_carry"))
        .drop("_bucket", "_local", "_carry")
    )


def vendor_monthly_results_stream(
    stream: DataFrame, out_dir: str, late_days: int = LATE_DAYS, bucket_size: int = 100_000
) -> DataFrame:
    """Monthly inspections and rejects per vendor from history rows that
    arrive in ascending ``src_seq``, setting late rows aside.

    A counted row is late when it is dated more than ``late_days`` before
    the newest counted row with a smaller ``src_seq``. Each batch finds that
    newest date from the maxima of earlier batches (one row per batch) and
    a prefix maximum within the batch, writes its late rows to
    ``<out_dir>/late`` and its partial counts to ``<out_dir>/partials``; the
    result sums the partials, so it does not depend on batch sizes.
    """
    spark = stream.sparkSession
    maxima = BatchStore(spark, os.path.join(out_dir, "maxima"), T.StructType([T.StructField("latest", T.DateType())]))
    late_schema = counted_rows(spark.createDataFrame([], INSPECTION_HISTORY)).schema
    late_store = BatchStore(spark, os.path.join(out_dir, "late"), late_schema)
    partial_schema = T.StructType(
        [
            T.StructField("vendor", T.StringType()),
            T.StructField("month", T.DateType()),
            T.StructField("inspections", T.LongType()),
            T.StructField("rejects", T.LongType()),
        ]
    )
    partials = BatchStore(spark, os.path.join(out_dir, "partials"), partial_schema)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        rows = counted_rows(batch)
        before = maxima.before(batch_id).agg(F.max("latest")).scalar()
        ordered = prefix_max_before(rows, "src_seq", "inspection_date", "_within", bucket_size)
        prior = F.greatest(F.col("_within"), before)
        flagged = ordered.withColumn(
            "_late", F.coalesce(F.col("inspection_date") < F.date_sub(prior, late_days), F.lit(False))
        )
        late_store.write(flagged.where("_late"), batch_id)
        partials.write(
            flagged.where(~F.col("_late"))
            .groupBy("vendor", month_of("inspection_date").alias("month"))
            .agg(
                F.count(F.lit(1)).alias("inspections"),
                F.count(F.when(F.col("results") == "R", 1)).alias("rejects"),
            ),
            batch_id,
        )
        maxima.write(rows.agg(F.max("inspection_date").alias("latest")), batch_id)

    run_until_caught_up(stream, on_batch, out_dir, "vendor_monthly_results")
    return (
        partials.everything()
        .groupBy("vendor", "month")
        .agg(F.sum("inspections").cast("long").alias("inspections"), F.sum("rejects").cast("long").alias("rejects"))
    )
