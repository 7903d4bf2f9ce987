"""The audit: from the stored inspection history to inspection-priority lists.

Flow::

    product_family → prepare_product_family ─┐
    history (A, R) → enrich_inspections ─────┴→ dedup_inspections ─┬→ item_status, functional_rejects
                                                                   ├→ family_status
                                                                   └→ established_items
    history (G, W) ─────────────────────────→ activity_timeline ──┬→ vendor_overdue
                                                                   └→ stale_items

Every function is DataFrame → DataFrame and lazy; ``audit_reports`` builds all
six lists from one timeline so the de-duplication runs once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vendorwatch.functions import (
    concat_key,
    concat_strict,
    days_since,
    normalize_key,
    starts_with,
    strip_whitespace,
)
from vendorwatch.functions.expressions import (
    NULL_FAMILY_TOKEN,
    NULL_ITEM_TOKEN,
    NULL_MATERIAL_TOKEN,
    NULL_VENDOR_TOKEN,
)
from vendorwatch.operators import (
    EXEMPT,
    OFFLINE,
    ONLINE,
    filter_lookback,
    join_lookup,
    keep_first,
    largest_first,
    recency_order,
    recency_sort_key,
    smallest_first,
    top_n,
    union_by_name,
    winners,
)
from vendorwatch.schemas import AUDIT_COLUMNS, DEDUP_COLUMNS, ENRICHED_COLUMNS
from vendorwatch.settings import AUDIT, AuditSettings

# Columns that identify one offline inspection entered more than once.
OFFLINE_KEYS = ["lot_number", "vendor", "item_number", "inspector", "inspection_date"]

# Names of the six audit lists, in the order they are reported.
REPORT_NAMES = ["items", "product_family", "rek_key", "overdue", "unNewItem", "overdue_6month"]


def prepare_product_family(mapping: DataFrame) -> DataFrame:
    """Normalise the material-to-family sheet; the last row per material wins.

    Material numbers are upper-cased and stripped (null becomes ``NAN``);
    families likewise, null staying null.
    """
    norm = mapping.select(
        "src_seq",
        normalize_key("material_number", NULL_MATERIAL_TOKEN).alias("material_number"),
        normalize_key("product_family").alias("product_family"),
    )
    return keep_first(norm, ["material_number"], largest_first("src_seq")).select(
        "material_number", "product_family"
    )


def enrich_inspections(history: DataFrame, families: DataFrame, s: AuditSettings = AUDIT) -> DataFrame:
    """Passed and failed rows with normalised item and vendor, their family and keys.

    ``families`` is ``prepare_product_family``'s output (one row per material),
    so the lookup never multiplies rows.
    """
    h = history.where(F.col("results").isin(*s.inspected)).select(
        "src_seq",
        *[
            normalize_key("item_number", NULL_ITEM_TOKEN).alias(c)
            if c == "item_number"
            else strip_whitespace("vendor").alias(c)
            if c == "vendor"
            else F.col(c)
            for c in AUDIT_COLUMNS
        ],
    )
    fam = families.select(F.col("material_number").alias("_material"), "product_family")
    return join_lookup(h, fam, "item_number", "_material").select(
        *ENRICHED_COLUMNS[:-3],
        "product_family",
        concat_key(("item_number", NULL_ITEM_TOKEN), ("vendor", NULL_VENDOR_TOKEN)).alias("item_key"),
        concat_key(("product_family", NULL_FAMILY_TOKEN), ("vendor", NULL_VENDOR_TOKEN)).alias(
            "product_family_key"
        ),
    )


def with_branch(enriched: DataFrame, s: AuditSettings = AUDIT) -> DataFrame:
    """Tag rows online (path starts with the online prefix) or offline (all else)."""
    return enriched.withColumn(
        "branch", F.when(starts_with("path", s.online_prefix), F.lit(ONLINE)).otherwise(F.lit(OFFLINE))
    )


def dedup_group_columns() -> list[Column]:
    """The de-duplication group of a branched row: the inspection number for
    online rows, the five offline keys for offline rows (others null)."""
    on, off = F.col("branch") == ONLINE, F.col("branch") == OFFLINE
    return [
        F.col("branch").alias("g_branch"),
        F.when(on, F.col("id")).alias("g_id"),
        *[F.when(off, F.col(k)).alias(f"g_{k}") for k in OFFLINE_KEYS],
    ]


DEDUP_GROUP = ["g_branch", "g_id", *[f"g_{k}" for k in OFFLINE_KEYS]]


def dedup_sort_key() -> list[Column]:
    """Which row of a group survives: online the earliest date, offline the
    smallest id, null beating every value; remaining ties the largest src_seq."""
    on, off = F.col("branch") == ONLINE, F.col("branch") == OFFLINE
    return [
        *[F.when(on, f) for f in smallest_first("inspection_date")],
        *[F.when(off, f) for f in smallest_first("id")],
        -F.col("src_seq"),
    ]


GROUP_ID = "_group"


def with_group_id(enriched: DataFrame, s: AuditSettings = AUDIT) -> DataFrame:
    """Branched rows with ``_group``: a hash of their de-duplication group.

    Two groups that share a hash are only ever treated as one when choosing
    which keys to recompute, which can widen that work but never changes a
    result: the de-duplication itself runs on the exact group columns.
    """
    return with_branch(enriched, s).withColumn(GROUP_ID, F.xxhash64(*dedup_group_columns()))


def rows_for_keys(rows: DataFrame, touched: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """(keys whose result new rows can change, every row of every group reaching them).

    ``rows`` carry ``_group``; ``touched`` holds the groups of the new rows.
    A key can only change if one of its rows shares a group with a new row,
    and its de-duplicated rows come only from groups holding one of its
    rows, so recomputing those keys from those groups alone is exact.
    """
    keys = rows.join(touched, GROUP_ID, "left_semi").select(key).where(F.col(key).isNotNull()).distinct()
    groups = rows.join(keys, key, "left_semi").select(GROUP_ID).distinct()
    return keys, rows.join(groups, GROUP_ID, "left_semi")


def dedup_inspections(enriched: DataFrame, s: AuditSettings = AUDIT) -> DataFrame:
    """One online row per inspection number and one offline row per offline key.

    Both branches are de-duplicated in one aggregation keyed by the branch and
    its group; branches never replace each other. Idempotent.
    """
    grouped = with_branch(enriched, s).select("*", *dedup_group_columns())
    return keep_first(grouped, DEDUP_GROUP, dedup_sort_key()).select(*DEDUP_COLUMNS)


def exempt_rows(history: DataFrame, s: AuditSettings = AUDIT) -> DataFrame:
    """History rows exempt from inspection, taken as stored (no cleaning)."""
    return history.where(F.col("results").isin(*s.exempt)).select(
        "src_seq",
        *AUDIT_COLUMNS,
        F.lit(None).cast("string").alias("product_family"),
        F.lit(None).cast("string").alias("item_key"),
        F.lit(None).cast("string").alias("product_family_key"),
        F.lit(EXEMPT).alias("branch"),
    )


def activity_timeline(deduped: DataFrame, history: DataFrame, s: AuditSettings = AUDIT) -> DataFrame:
    """De-duplicated inspections plus the raw exemption rows (branch 2)."""
    return union_by_name(deduped.select(*DEDUP_COLUMNS), exempt_rows(history, s))


def last_n_per_key(deduped: DataFrame, key: str, n: int) -> DataFrame:
    """The ``n`` newest rows of every key, with ``position`` 1..n."""
    return top_n(deduped, [key], recency_order(), n)


def judge_last_n(last_n: DataFrame, key: str, n: int) -> DataFrame:
    """Judge per key from its newest ``n`` rows: all passed → 'N', some passed →
    'Y', none passed → no row."""
    passes = last_n.groupBy(key).agg(F.count(F.when(F.col("results") == "A", 1)).alias("_passes"))
    return passes.where(F.col("_passes") > 0).select(
        key, F.when(F.col("_passes") >= n, F.lit("N")).otherwise(F.lit("Y")).alias("judge")
    )


def item_status(deduped: DataFrame, s: AuditSettings = AUDIT) -> DataFrame:
    """Per vendor item: 'N' when its five newest inspections all passed, else 'Y'."""
    return judge_last_n(last_n_per_key(deduped, "item_key", s.last_n), "item_key", s.last_n)


def family_status(deduped: DataFrame, s: AuditSettings = AUDIT) -> DataFrame:
    """Per vendor product family: the same judgement as ``item_status``."""
    key = "product_family_key"
    return judge_last_n(last_n_per_key(deduped, key, s.last_n), key, s.last_n)


def functional_rejects_from(last_n: DataFrame, s: AuditSettings = AUDIT) -> DataFrame:
    rows = last_n.where(F.col("reject_code") == s.reject_code)
    if s.excluded_item_keys:
        rows = rows.where(~F.col("item_key").isin(*s.excluded_item_keys))
    return rows.select("item_key").distinct()


def functional_rejects(deduped: DataFrame, s: AuditSettings = AUDIT) -> DataFrame:
    """Vendor items with the reject code among their newest inspections."""
    return functional_rejects_from(last_n_per_key(deduped, "item_key", s.last_n), s)


def vendor_overdue(timeline: DataFrame, s: AuditSettings = AUDIT) -> DataFrame:
    """Vendors idle longer than the gap now, or with fewer than ``last_n - 1``
    records since their newest such gap.

    Only positions below ``last_n`` can qualify, so each vendor contributes at
    most ``last_n - 1`` rows (a partial top-n before the shuffle) however many
    records it has.
    """
    t = timeline.where(F.col("vendor").isNotNull())
    head = top_n(t, ["vendor"], recency_order(), s.last_n - 1)
    w = Window.partitionBy("vendor").orderBy("position")
    gap = F.when(F.col("position") == 1, days_since("inspection_date", s.as_of)).otherwise(
        F.datediff(F.lag("inspection_date").over(w), F.col("inspection_date"))
    )
    head = head.withColumn("gap", gap)
    hit = F.min(
        F.when(
            F.col("gap") > s.gap_days,
            F.struct("position", F.col("gap").alias("time_diff"), F.col("inspection_date").alias("gap_date")),
        )
    )
    return (
        head.groupBy("vendor")
        .agg(hit.alias("hit"), F.max(F.when(F.col("position") == 1, F.col("inspection_date"))).alias("latest"))
        .where(F.col("hit").isNotNull())
        .select(
            "vendor",
            F.col("hit.time_diff").cast("int").alias("time_diff"),
            F.col("hit.gap_date").alias("gap_date"),
            F.col("latest").alias("latest_date"),
            F.col("hit.position").cast("int").alias("position"),
        )
    )


def recent_counts(deduped: DataFrame, s: AuditSettings = AUDIT) -> DataFrame:
    """Inspections per (vendor, item) within the lookback, null vendors dropped."""
    recent = filter_lookback(deduped, "inspection_date", s.as_of, s.lookback_days)
    return (
        recent.where(F.col("vendor").isNotNull())
        .groupBy("vendor", "item_number")
        .agg(F.count(F.lit(1)).alias("size"))
    )


def established_items(deduped: DataFrame, s: AuditSettings = AUDIT) -> DataFrame:
    """Vendor items inspected at least ``last_n`` times in the lookback: not new."""
    return (
        recent_counts(deduped, s)
        .where(F.col("size") >= s.last_n)
        .select("vendor", "item_number", "size", concat_strict("item_number", "vendor").alias("new_item"))
    )


def new_items(deduped: DataFrame, s: AuditSettings = AUDIT) -> DataFrame:
    """Vendor items inspected fewer than ``last_n`` times in the lookback."""
    return recent_counts(deduped, s).where(F.col("size") < s.last_n)


def newest_per_pair(timeline: DataFrame) -> DataFrame:
    """Per exact (vendor, item_number), both non-null: row count and its newest row."""
    t = timeline.where(F.col("vendor").isNotNull() & F.col("item_number").isNotNull())
    newest = F.min(
        F.struct(
            *[f.alias(f"k{i}") for i, f in enumerate(recency_sort_key())],
            "id",
            "inspection_date",
            "results",
            "branch",
        )
    )
    return t.groupBy("vendor", "item_number").agg(F.count(F.lit(1)).alias("rows"), newest.alias("n"))


def stale_items(timeline: DataFrame, s: AuditSettings = AUDIT) -> DataFrame:
    """Vendor items whose newest record is more than ``stale_days`` old."""
    newest = newest_per_pair(timeline)
    days = days_since("n.inspection_date", s.as_of)
    return (
        newest.select(
            F.col("n.id").alias("id"),
            "vendor",
            "item_number",
            F.col("n.inspection_date").alias("inspection_date"),
            days.alias("days_difference"),
        )
        .withColumn("overdue", F.coalesce(F.col("days_difference") > s.stale_days, F.lit(False)))
        .where(F.col("overdue"))
        .withColumn("key", concat_strict("item_number", "vendor"))
    )


def last_items(timeline: DataFrame, s: AuditSettings = AUDIT) -> DataFrame:
    """Result and reject code of the newest inspections of every item."""
    newest = last_n_per_key(timeline.where(F.col("branch") < EXEMPT), "item_key", s.last_n)
    return newest.select("item_key", "results", "reject_code")


def audit_reports(
    timeline: DataFrame, s: AuditSettings = AUDIT, newest: DataFrame | None = None
) -> dict[str, DataFrame]:
    """The six inspection-priority lists, all from one timeline.

    ``newest`` is ``last_items``'s result, if a caller has it stored; two lists use it.
    """
    deduped = timeline.where(F.col("branch") < EXEMPT)
    newest = last_items(timeline, s) if newest is None else newest
    return {
        "items": judge_last_n(newest, "item_key", s.last_n),
        "product_family": family_status(deduped, s),
        "rek_key": functional_rejects_from(newest, s),
        "overdue": vendor_overdue(timeline, s),
        "unNewItem": established_items(deduped, s),
        "overdue_6month": stale_items(timeline, s),
    }


# The column of each list that identifies its rows in the combined output.
REPORT_KEYS = {
    "items": "item_key",
    "product_family": "product_family_key",
    "rek_key": "item_key",
    "overdue": "vendor",
    "unNewItem": "new_item",
    "overdue_6month": "key",
}


def report_keys(reports: dict[str, DataFrame]) -> DataFrame:
    """All lists as (report, key) rows."""
    parts = [
        reports[name].select(F.lit(name).alias("report"), F.col(REPORT_KEYS[name]).alias("key"))
        for name in REPORT_NAMES
    ]
    return union_by_name(*parts)


def dedup_dropped_rows(enriched: DataFrame, s: AuditSettings = AUDIT) -> DataFrame:
    """Every enriched row the de-duplication drops, with the ``src_seq`` of the
    row kept in its group.

    Winners come from the same map-side-combined aggregate as
    ``dedup_inspections``; rows meet their winner in a null-safe join on the
    group, which adaptive execution splits if one group is very large.
    """
    grouped = with_branch(enriched, s).select("src_seq", "branch", "id", "inspection_date", *dedup_group_columns())
    kept = winners(grouped, DEDUP_GROUP, dedup_sort_key(), "src_seq")
    kept = kept.select(*[F.col(k).alias(f"w_{k}") for k in DEDUP_GROUP], "kept_src_seq")
    cond = None
    for k in DEDUP_GROUP:
        c = grouped[k].eqNullSafe(kept[f"w_{k}"])
        cond = c if cond is None else cond & c
    return (
        grouped.join(kept, cond, "inner")
        .where(F.col("src_seq") != F.col("kept_src_seq"))
        .select("src_seq", "branch", "id", "inspection_date", "kept_src_seq")
    )
