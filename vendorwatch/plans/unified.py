"""The inspections of both systems in one table, and when each supplier's quality changed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vendorwatch.functions import normalize_defect_code, normalize_key, pad_item
from vendorwatch.functions.expressions import NULL_ITEM_TOKEN
from vendorwatch.plans.lots import current_feed
from vendorwatch.settings import INGEST


def _inspection(system: str, record: str, code: str, item: str, date: str, passed: Column, defect: str) -> list[Column]:
    return [
        F.lit(system).alias("system"),
        F.col(record).alias("record"),
        F.col(code).alias("vendor_code"),
        pad_item(normalize_key(item, NULL_ITEM_TOKEN), INGEST.item_width).alias("item_number"),
        F.col(date).alias("inspection_date"),
        F.when(passed, "A").otherwise("R").alias("results"),
        F.when(~passed, normalize_defect_code(defect)).alias("reject_code"),
    ]


def unified_inspections(deduped: DataFrame, feed: DataFrame, groups: DataFrame) -> DataFrame:
    """One row per passed or failed inspection of either system, with common suppliers, items and defect labels.

    ``groups`` gives each vendor code's supplier group; a code without one stands for itself.
    Re-inspections in the feed are left out, as the ingest leaves them out of the history.
    """
    judged = current_feed(feed).where(F.col("result").isin("PASS", "FAIL") & ~F.col("re_inspection").eqNullSafe("Yes"))
    stored = _inspection("history", "src_seq", "vendor_code", "item_number", "inspection_date", F.col("results") == "A", "reject_code")
    second = _inspection("feed", "inspection_number", "supplier_number", "part_number", "date", F.col("result") == "PASS", "defect_code")
    both = deduped.select(*stored).unionByName(judged.select(*second))
    return both.join(groups.select("vendor_code", "group_code"), "vendor_code", "left").select(
        "system",
        "record",
        F.coalesce("group_code", "vendor_code").alias("supplier"),
        "item_number",
        "inspection_date",
        "results",
        "reject_code",
    )


def supplier_quality_shifts(unified: DataFrame) -> DataFrame:
    """The date that best parts each supplier's inspections into two periods of different reject rates.

    That is where the rejects so far depart most from an even spread over all
    inspections. Rows are counted by day first, so a supplier of any size
    brings one row a day to the window.
    """
    days = unified.where("supplier is not null and inspection_date is not null").groupBy("supplier", "inspection_date").agg(
        F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("results") == "R", 1)).alias("r")
    )
    all_days = Window.partitionBy("supplier")
    earlier = all_days.orderBy("inspection_date").rowsBetween(Window.unboundedPreceding, -1)
    sums = days.select(
        "supplier",
        F.col("inspection_date").alias("shift_date"),
        F.sum("n").over(earlier).alias("inspections_before"),
        F.sum("r").over(earlier).alias("rejects_before"),
        F.sum("n").over(all_days).alias("inspections"),
        F.sum("r").over(all_days).alias("rejects"),
    )

    def product(a: str, b: str) -> Column:  # exact for any number of rows that a table can hold
        return F.col(a).cast("decimal(19,0)") * F.col(b).cast("decimal(19,0)")

    departure = F.abs(product("rejects_before", "inspections") - product("rejects", "inspections_before"))
    most = Window.partitionBy("supplier").orderBy(F.col("departure").desc_nulls_last(), "shift_date")
    best = sums.withColumn("departure", departure).withColumn("rank", F.row_number().over(most))
    return best.where("rank = 1 and departure > 0").select(
        "supplier",
        "shift_date",
        "inspections_before",
        "rejects_before",
        (F.col("inspections") - F.col("inspections_before")).alias("inspections_after"),
        (F.col("rejects") - F.col("rejects_before")).alias("rejects_after"),
        (F.col("rejects_before") / F.col("inspections_before")).alias("rate_before"),
        ((F.col("rejects") - F.col("rejects_before")) / (F.col("inspections") - F.col("inspections_before"))).alias("rate_after"),
    )
