"""Lots that failed, followed through their re-inspections in the second system's feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vendorwatch.operators import chain_heads, keep_first, largest_first
from vendorwatch.sources.sinks import stage


def current_feed(feed: DataFrame) -> DataFrame:
    """Each inspection's latest delivery."""
    return keep_first(feed, ["inspection_number"], largest_first("feed_seq"))


def failed_lot_outcomes(feed: DataFrame, scratch: str) -> DataFrame:
    """One row per failed first inspection: how often it was repeated, and with which final result.

    An inspection repeats the one that ``repeats_number`` names. The final
    one is the latest by date among the first and all that lead back to it,
    also over several steps; a missing date counts as earliest, and the
    greater number decides between equal dates.
    """
    columns = ["inspection_number", "supplier_number", "part_number", "lot_number"]
    rows = stage(
        current_feed(feed).select(*columns, "repeats_number", "re_inspection", "date", "result"), f"{scratch}/current"
    )
    number = F.col("inspection_number")
    known = rows.select(number.alias("repeats_number"))
    repeats = rows.select(number.alias("node"), "repeats_number").join(known, "repeats_number", "left_semi")
    repeats = repeats.withColumnRenamed("repeats_number", "parent")
    led_back = chain_heads(repeats, scratch).withColumnRenamed("node", "inspection_number")

    inspection = F.struct("date", number.alias("number"), "result").alias("inspection")
    failed = ~F.col("re_inspection").eqNullSafe("Yes") & (F.col("result") == "FAIL")
    firsts = rows.where(failed).join(repeats.select(F.col("node").alias("inspection_number")), "inspection_number", "left_anti")
    firsts = firsts.select(number.alias("head"), F.struct(*columns, "date").alias("first"), inspection)
    later = rows.join(led_back, "inspection_number").select("head", inspection)
    lots = firsts.unionByName(later, allowMissingColumns=True).groupBy("head").agg(
        F.max("first").alias("first"), (F.count(F.lit(1)) - 1).alias("repeats"), F.max("inspection").alias("final")
    )
    return lots.where("first is not null").select(
        *[f"first.{c}" for c in columns],
        "repeats",
        F.col("final.number").alias("final_number"),
        F.col("final.result").alias("final_result"),
        F.datediff("final.date", "first.date").alias("days_open"),
    )
