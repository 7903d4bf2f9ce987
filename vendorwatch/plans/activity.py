"""Vendor and item activity over the timeline: positions, gaps, idle periods,
latest records, pass streaks.

Per-vendor questions that need every row in order (``vendor_gap_days``) use
``positions_within``, which splits a hot vendor over many tasks; questions
about the newest row or counts use aggregates, which combine map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vendorwatch.functions import days_since
from vendorwatch.operators import month_chunk, positions_within, recency_order, recency_sort_key, top_n
from vendorwatch.plans.audit import newest_per_pair
from vendorwatch.settings import AUDIT, AuditSettings


def last_five_per_item(deduped: DataFrame, s: AuditSettings = AUDIT) -> DataFrame:
    """The newest ``last_n`` inspections of every item key with their position."""
    return top_n(deduped, ["item_key"], recency_order(), s.last_n).select(
        "item_key", F.col("position").cast("int"), "src_seq", "inspection_date", "results", "reject_code"
    )


def vendor_gap_days(timeline: DataFrame, s: AuditSettings = AUDIT) -> DataFrame:
    """Every timeline row of a known vendor with its position in the vendor's
    recency order and the days to the next newer record (to ``as_of`` for the
    newest)."""
    t = timeline.where(F.col("vendor").isNotNull()).select(
        "src_seq", "vendor", "inspection_date", "branch", "id"
    )
    ranked = positions_within(t, "vendor", recency_order(), month_chunk(newest_first=True), ["inspection_date"])
    gap = F.when(F.col("position") == 1, days_since("inspection_date", s.as_of)).otherwise(
        F.datediff(F.col("prev_inspection_date"), F.col("inspection_date"))
    )
    return ranked.select("src_seq", "vendor", "position", gap.cast("int").alias("gap_days"))


def vendor_last_activity(timeline: DataFrame, s: AuditSettings = AUDIT) -> DataFrame:
    """Per known vendor: record count, latest date and days idle at ``as_of``."""
    return (
        timeline.where(F.col("vendor").isNotNull())
        .groupBy("vendor")
        .agg(F.count(F.lit(1)).alias("rows"), F.max("inspection_date").alias("latest_date"))
        .withColumn("days_idle", days_since("latest_date", s.as_of))
    )


def vendor_idle_periods(timeline: DataFrame, s: AuditSettings = AUDIT) -> DataFrame:
    """Every stretch of more than ``gap_days`` without a record, per vendor, up
    to ``as_of``.

    Works on distinct (vendor, date) pairs, so a vendor's window holds at most
    one row per calendar day whatever its row count.
    """
    days = (
        timeline.where(F.col("vendor").isNotNull() & F.col("inspection_date").isNotNull())
        .select("vendor", "inspection_date")
        .distinct()
    )
    w = Window.partitionBy("vendor").orderBy("inspection_date")
    with_next = days.select(
        "vendor",
        F.col("inspection_date").alias("idle_from"),
        F.coalesce(F.lead("inspection_date").over(w), F.lit(s.as_of)).alias("idle_to"),
    )
    return (
        with_next.withColumn("idle_days", F.datediff("idle_to", "idle_from"))
        .where(F.col("idle_days") > s.gap_days)
        .select("vendor", "idle_from", "idle_to", "idle_days")
    )


def latest_per_vendor_item(timeline: DataFrame, s: AuditSettings = AUDIT) -> DataFrame:
    """Per exact (vendor, item): row count and the newest record with its age."""
    return newest_per_pair(timeline).select(
        "vendor",
        "item_number",
        "rows",
        F.col("n.id").alias("id"),
        F.col("n.inspection_date").alias("inspection_date"),
        F.col("n.results").alias("results"),
        F.col("n.branch").alias("branch"),
        days_since("n.inspection_date", s.as_of).alias("days_since"),
    )


def current_pass_streak(deduped: DataFrame) -> DataFrame:
    """Per item key: rows, and how many of its newest rows come before the first reject.

    The newest reject of each key is found with an aggregate, then every row
    is compared with it, so a key with many rows is never ordered in one task.
    """
    key = F.struct(*[f.alias(f"k{i}") for i, f in enumerate(recency_sort_key())])
    first_reject = (
        deduped.where(F.col("results") == "R")
        .groupBy("item_key")
        .agg(F.min(key).alias("_first_r"))
    )
    return (
        deduped.select("item_key", key.alias("_k"), "results")
        .join(first_reject, "item_key", "left")
        .groupBy("item_key")
        .agg(
            F.count(F.when(F.col("_first_r").isNull() | (F.col("_k") < F.col("_first_r")), 1))
            .cast("int")
            .alias("streak"),
            F.count(F.lit(1)).alias("rows"),
        )
    )
