"""Summary reports over de-duplicated inspections, the history and defect reports.

All are grouped aggregates (partial aggregation before the shuffle), plus
membership joins against distinct keys for the combined priority list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vendorwatch.functions import (
    concat_strict,
    month_of,
    normalize_disposition,
    normalize_key,
    starts_with,
    strip_whitespace,
)
from vendorwatch.functions.expressions import NULL_MATERIAL_TOKEN
from vendorwatch.operators import flag_membership, largest_first
from vendorwatch.plans.audit import OFFLINE_KEYS, dedup_sort_key, with_branch
from vendorwatch.settings import AUDIT, AuditSettings


def _count(name: str, cond=None):
    return (F.count(F.lit(1)) if cond is None else F.count(F.when(cond, 1))).alias(name)


def vendor_scorecard(deduped: DataFrame, s: AuditSettings = AUDIT) -> DataFrame:
    """Per known vendor: inspections, passes, rejects, functional rejects,
    distinct items, first and latest date, and reject rate."""
    return (
        deduped.where(F.col("vendor").isNotNull())
        .groupBy("vendor")
        .agg(
            _count("inspections"),
            _count("passes", F.col("results") == "A"),
            _count("rejects", F.col("results") == "R"),
            _count("functional", F.col("reject_code") == s.reject_code),
            F.count_distinct("item_number").alias("items"),
            F.min("inspection_date").alias("first_date"),
            F.max("inspection_date").alias("latest_date"),
        )
        .withColumn("reject_rate", F.col("rejects") / F.col("inspections"))
    )


def vendor_monthly_results(deduped: DataFrame) -> DataFrame:
    """Per known vendor and calendar month: inspections, rejects, reject rate."""
    return (
        deduped.where(F.col("vendor").isNotNull() & F.col("inspection_date").isNotNull())
        .groupBy("vendor", month_of("inspection_date").alias("month"))
        .agg(_count("inspections"), _count("rejects", F.col("results") == "R"))
        .withColumn("reject_rate", F.col("rejects") / F.col("inspections"))
    )


def reject_code_counts(deduped: DataFrame) -> DataFrame:
    """Rejected inspections per known vendor and exact reject code (null its own group)."""
    return (
        deduped.where((F.col("results") == "R") & F.col("vendor").isNotNull())
        .groupBy("vendor", "reject_code")
        .agg(_count("rejects"))
    )


def inspector_monthly_load(deduped: DataFrame) -> DataFrame:
    """Inspections and rejects per inspector (null its own group) and month."""
    return (
        deduped.where(F.col("inspection_date").isNotNull())
        .groupBy("inspector", month_of("inspection_date").alias("month"))
        .agg(_count("inspections"), _count("rejects", F.col("results") == "R"))
    )


def ncmr_backlog(ncmr: DataFrame) -> DataFrame:
    """Defect reports per stored phase and normalised disposition."""
    return (
        ncmr.groupBy("current_phase", normalize_disposition("disposition_type").alias("disposition_type"))
        .agg(_count("reports"), F.count_distinct("ncmr_number").alias("numbers"))
    )


def defect_label_counts(clean: DataFrame) -> DataFrame:
    """Live defect reports per normalised defect label (null its own group)."""
    return clean.groupBy("defect_code").agg(_count("reports"), F.count_distinct("ncmr_number").alias("numbers"))


def unmapped_items(enriched: DataFrame) -> DataFrame:
    """Inspected vendor items without a product family, with their row count."""
    return (
        enriched.where(F.col("product_family").isNull())
        .groupBy("vendor", "item_number")
        .agg(_count("rows"))
    )


def family_conflicts(mapping: DataFrame) -> DataFrame:
    """Materials whose sheet rows carry more than one family (null counting as
    one), with the family the last row gives them."""
    norm = mapping.select(
        "src_seq",
        normalize_key("material_number", NULL_MATERIAL_TOKEN).alias("material_number"),
        normalize_key("product_family").alias("product_family"),
    )
    kept = F.min(F.struct(*[f for f in largest_first("src_seq")], F.col("product_family").alias("f")))
    return (
        norm.groupBy("material_number")
        .agg(
            (
                F.count_distinct("product_family")
                + F.max(F.when(F.col("product_family").isNull(), 1).otherwise(0))
            ).alias("families"),
            kept["f"].alias("kept_family"),
        )
        .where(F.col("families") > 1)
        .select("material_number", F.col("families").cast("long"), "kept_family")
    )


def item_spelling_variants(history: DataFrame, s: AuditSettings = AUDIT) -> DataFrame:
    """Normalised items stored under more than one raw spelling."""
    rows = history.where(
        F.col("results").isin(*s.inspected, *s.exempt) & F.col("item_number").isNotNull()
    )
    return (
        rows.groupBy(normalize_key("item_number").alias("item_number"))
        .agg(F.count_distinct(F.col("item_number")).alias("spellings"), _count("rows"))
        .where(F.col("spellings") > 1)
    )


def history_duplicate_ids(history: DataFrame, s: AuditSettings = AUDIT) -> DataFrame:
    """Online inspection numbers stored more than once, with their date spread."""
    return (
        history.where(F.col("id").isNotNull() & starts_with("path", s.online_prefix))
        .groupBy("id")
        .agg(
            _count("rows"),
            F.count_distinct("inspection_date").alias("dates"),
            F.min("inspection_date").alias("first_date"),
            F.max("inspection_date").alias("last_date"),
        )
        .where(F.col("rows") > 1)
    )


def offline_duplicate_groups(enriched: DataFrame, s: AuditSettings = AUDIT) -> DataFrame:
    """Offline inspections entered more than once: group size, distinct ids and
    the row the de-duplication keeps, all from one aggregation."""
    offline = with_branch(enriched, s).where(F.col("branch") == 1)
    kept = F.min(F.struct(*[f.alias(f"k{i}") for i, f in enumerate(dedup_sort_key())], F.col("src_seq").alias("v")))
    return (
        offline.groupBy(*OFFLINE_KEYS)
        .agg(_count("rows"), F.count_distinct("id").alias("ids"), kept["v"].alias("kept_src_seq"))
        .where(F.col("rows") > 1)
    )


def priority_list(deduped: DataFrame, reports: dict[str, DataFrame]) -> DataFrame:
    """One row per known (vendor, item) of the de-duplicated inspections, with
    its item judgement and a flag for each audit list it appears on."""
    pairs = (
        deduped.where(F.col("vendor").isNotNull())
        .select("vendor", "item_number")
        .distinct()
        .withColumn("item_key", concat_strict("item_number", "vendor"))
    )
    judged = pairs.join(reports["items"].select("item_key", "judge"), "item_key", "left")
    flagged = flag_membership(judged, reports["rek_key"], ["item_key"], "functional_reject")
    flagged = flag_membership(flagged, reports["overdue"], ["vendor"], "vendor_overdue")
    flagged = flag_membership(flagged, reports["unNewItem"], ["vendor", "item_number"], "established")
    flagged = flag_membership(flagged, reports["overdue_6month"], ["vendor", "item_number"], "stale")
    return flagged.select(
        "vendor", "item_number", "item_key", "judge", "functional_reject", "vendor_overdue", "established", "stale"
    )


def reinspection_summary(status: DataFrame) -> DataFrame:
    """Export rows flagged as re-inspections, which the ingest leaves out:
    per supplier name and export result, rows, distinct inspection numbers
    and the first and last date."""
    return (
        status.where(F.col("re_inspection") == "Yes")
        .groupBy("supplier_name", "result")
        .agg(
            _count("rows"),
            F.count_distinct("inspection_number").alias("inspections"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        )
    )


def lot_age_at_inspection(history: DataFrame) -> DataFrame:
    """Per vendor (white space trimmed): passed or failed rows with both a
    manufacture and an inspection date, the mean and greatest days from
    manufacture to inspection, and rows inspected before their manufacture
    month began (a data-entry error)."""
    rows = history.where(
        F.col("results").isin("A", "R")
        & F.col("manufacture_date").isNotNull()
        & F.col("inspection_date").isNotNull()
    ).select(strip_whitespace("vendor").alias("vendor"), F.datediff("inspection_date", "manufacture_date").alias("age"))
    return (
        rows.where(F.col("vendor").isNotNull())
        .groupBy("vendor")
        .agg(
            _count("rows"),
            F.avg("age").alias("mean_age_days"),
            F.max("age").alias("max_age_days"),
            _count("inspected_before_manufacture", F.col("age") < 0),
        )
    )
