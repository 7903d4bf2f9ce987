"""Approximate summaries: distinct items, gap percentiles, heavy vendors.

Percentiles use Greenwald-Khanna sketches, which keep a bounded buffer per
group and merge map-side, so a vendor with a third of all rows costs one small
sketch per task. Distinct items are counted exactly: most groups hold only a
few, which take less room than a sketch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vendorwatch.functions import month_of

# Percentile sketch accuracy: rank error at most 1/accuracy of the group size.
PERCENTILE_ACCURACY = 1000


def approx_distinct_items(deduped: DataFrame) -> DataFrame:
    """Distinct items per known vendor and calendar month."""
    return (
        deduped.where(F.col("vendor").isNotNull() & F.col("inspection_date").isNotNull())
        .select("vendor", month_of("inspection_date").alias("month"), "item_number")
        .distinct()
        .groupBy("vendor", "month")
        .agg(F.count("item_number").alias("items"))
    )


def approx_gap_percentiles(gaps: DataFrame, accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Per vendor: number of gaps between consecutive records, and their
    approximate median and 90th percentile."""
    g = gaps.where((F.col("position") > 1) & F.col("gap_days").isNotNull())
    q = F.percentile_approx("gap_days", [0.5, 0.9], accuracy)
    return (
        g.groupBy("vendor")
        .agg(F.count(F.lit(1)).alias("gaps"), q.alias("_q"))
        .select("vendor", "gaps", F.col("_q")[0].cast("int").alias("p50"), F.col("_q")[1].cast("int").alias("p90"))
    )


def heavy_vendors(history: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Vendors holding at least ``min_share`` of all stored rows (null-vendor
    rows count toward the total only).

    Per-vendor counts are exact and combine map-side; the total is a scalar
    subquery, so the share needs no join.
    """
    total = history.select(F.count(F.lit(1)).alias("n")).scalar()
    return (
        history.where(F.col("vendor").isNotNull())
        .groupBy("vendor")
        .agg(F.count(F.lit(1)).alias("_rows"))
        .select("vendor", (F.col("_rows") / total).cast("double").alias("share"))
        .where(F.col("share") >= min_share)
    )
