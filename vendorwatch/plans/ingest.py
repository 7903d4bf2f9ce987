"""The ingest: from the online export, defect reports and the offline list to
canonical inspections that are new to the stored history.

Step order matters: the incremental filter, exact-duplicate removal, the
defect-report join and the already-loaded check touch online rows only; the
offline list is appended afterwards, and trimming, padding, masking and both
exclusion rules apply to every row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vendorwatch.functions import (
    concat_strict,
    map_result,
    mask_when,
    month_start_date,
    normalize_defect_code,
    normalize_disposition,
    not_in,
    not_matching,
    pad_item,
    remove_literal,
    strip_whitespace,
)
from vendorwatch.operators import (
    anti_join,
    distinct_rows,
    filter_in_list,
    filter_incremental,
    join_null_safe,
    positions_within,
    union_by_name,
)
from vendorwatch.schemas import CANONICAL_COLUMNS, CANONICAL_FIELDS, STATUS_COLUMNS
from vendorwatch.settings import INGEST, IngestSettings

NCMR_COLUMNS = ["ncmr_number", "description", "defect_code", "disposition_type", "current_phase", "comments"]


def clean_ncmr(ncmr: DataFrame, s: IngestSettings = INGEST) -> DataFrame:
    """Live defect reports with normalised disposition, defect label and comment.

    The comment joins number, disposition and label with commas and is null
    when any of them is null.
    """
    live = filter_in_list(ncmr, "current_phase", s.live_phases)
    return live.select(
        "ncmr_number",
        "description",
        normalize_defect_code("defect_code").alias("defect_code"),
        normalize_disposition("disposition_type").alias("disposition_type"),
        "current_phase",
    ).withColumn("comments", concat_strict("ncmr_number", "disposition_type", "defect_code", sep=","))


def eligible_export(status: DataFrame, s: IngestSettings = INGEST) -> DataFrame:
    """Export rows past the incremental filter, exact copies counted once."""
    return distinct_rows(filter_incremental(status, s.start, s.mark).select(*STATUS_COLUMNS))


def online_canonical(status: DataFrame, clean: DataFrame, s: IngestSettings = INGEST) -> DataFrame:
    """Eligible export rows joined to their live defect reports, as canonical rows.

    The join matches null report numbers to each other and keeps unmatched
    rows once; a number carried by several reports multiplies the row.
    """
    joined = join_null_safe(eligible_export(status, s), clean.select(*NCMR_COLUMNS), "ncmr_number", "left")
    values = {
        "id": F.col("inspection_number"),
        "po_number": F.col("po_number"),
        "lot_number": F.col("lot_number"),
        "vendor_code": F.col("supplier_number"),
        "vendor": F.col("supplier_name"),
        "division": remove_literal("division", s.division_prefix),
        "inspection_date": F.col("date"),
        "inspector": F.col("inspector_name"),
        "manufacture_date": month_start_date("manufacturing_year", "manufacturing_month"),
        "item_number": F.col("part_number"),
        "qty_ea": F.col("total_quantity_received"),
        "results": map_result("result"),
        "reject_code": F.col("defect_code"),
        "reject_description": F.col("description"),
        "comments": F.col("comments"),
        "path": F.lit(s.online_path),
        "shipping_destination": F.col("shipping_destination"),
        "current_phase": F.col("current_phase"),
    }
    return joined.select(
        *[(values.get(name, F.lit(None))).cast(t).alias(name) for name, t in CANONICAL_FIELDS]
    )


def loaded_ids(history: DataFrame, s: IngestSettings = INGEST) -> DataFrame:
    """Distinct inspection numbers stored with the exact online path since the start date."""
    return (
        history.where(
            (F.col("path") == s.online_path)
            & (F.col("inspection_date") >= F.lit(s.start))
            & F.col("id").isNotNull()
        )
        .select("id")
        .distinct()
    )


def clean_canonical(rows: DataFrame, s: IngestSettings = INGEST) -> DataFrame:
    """Cleaning applied to every ingested row: trim and pad items, trim purchase
    orders, drop reject codes of passed rows, and apply both exclusion rules."""
    return (
        rows.withColumn("item_number", pad_item(strip_whitespace("item_number"), s.item_width))
        .withColumn("po_number", strip_whitespace("po_number"))
        .withColumn("reject_code", mask_when(F.col("results") == "A", "reject_code"))
        .where(not_in("id", s.excluded_ids) & not_matching("inspector", s.excluded_inspectors))
    )


def new_inspections(
    online: DataFrame, loaded: DataFrame, offline: DataFrame, s: IngestSettings = INGEST
) -> DataFrame:
    """New online rows (not yet stored) plus the offline list, cleaned, in the
    23 canonical columns."""
    fresh = anti_join(online, loaded.select("id"), "id")
    offline_rows = offline.drop(*s.extras)
    both = union_by_name(fresh, offline_rows)
    return clean_canonical(both.select(*CANONICAL_COLUMNS), s).select(
        *[F.col(n).cast(t) for n, t in CANONICAL_FIELDS]
    )


def next_high_water_mark(new_rows: DataFrame, s: IngestSettings = INGEST) -> DataFrame:
    """The mark for the next run: the largest online number loaded now, else the old mark."""
    online = new_rows.where(F.col("path") == s.online_path)
    return online.agg(
        F.coalesce(F.max("id"), F.lit(s.mark)).cast("long").alias("mark"),
        F.count(F.lit(1)).alias("online_rows"),
    )


def ncmr_fanout(status: DataFrame, clean: DataFrame, s: IngestSettings = INGEST) -> DataFrame:
    """Report numbers carried by several live reports and by eligible export rows,
    with how many joined rows they produce. Both sides are counted per number
    before the (null-safe) join, so nothing fans out while counting."""
    exports = eligible_export(status, s).groupBy("ncmr_number").agg(F.count(F.lit(1)).alias("export_rows"))
    reports = (
        clean.groupBy("ncmr_number").agg(F.count(F.lit(1)).alias("reports")).where(F.col("reports") > 1)
    )
    return join_null_safe(reports, exports, "ncmr_number", "inner").select(
        "ncmr_number", "reports", "export_rows", (F.col("reports") * F.col("export_rows")).alias("output_rows")
    )


# Outcomes of an export row, in the order they are tested.
RECONCILIATION_OUTCOMES = [
    "re_inspection",
    "before_start",
    "at_or_below_mark",
    "duplicate",
    "already_loaded",
    "excluded_id",
    "excluded_inspector",
    "new",
]


def ingest_reconciliation(status: DataFrame, loaded: DataFrame, s: IngestSettings = INGEST) -> DataFrame:
    """Count every export row under the first outcome that applies to it.

    Rows past the first three tests are grouped by all 16 columns: of ``k``
    equal rows, ``k - 1`` are duplicates and one goes on to the remaining
    tests, so the later tests run on distinct rows only.
    """
    early = (
        F.when(F.col("re_inspection") == "Yes", F.lit("re_inspection"))
        .when(F.col("date").isNull() | (F.col("date") < F.lit(s.start)), F.lit("before_start"))
        .when(
            F.col("inspection_number").isNull() | (F.col("inspection_number") <= s.mark),
            F.lit("at_or_below_mark"),
        )
    )
    tagged = status.select(*STATUS_COLUMNS, early.alias("outcome"))
    early_counts = tagged.where(F.col("outcome").isNotNull()).groupBy("outcome").agg(
        F.count(F.lit(1)).alias("rows")
    )
    copies = tagged.where(F.col("outcome").isNull()).groupBy(*STATUS_COLUMNS).agg(F.count(F.lit(1)).alias("k"))
    ids = loaded.select(F.col("id").alias("inspection_number")).withColumn("_loaded", F.lit(True))
    late = copies.join(ids, "inspection_number", "left").select(
        "k",
        F.when(F.col("_loaded"), F.lit("already_loaded"))
        .when(~not_in("inspection_number", s.excluded_ids), F.lit("excluded_id"))
        .when(~not_matching("inspector_name", s.excluded_inspectors), F.lit("excluded_inspector"))
        .otherwise(F.lit("new"))
        .alias("outcome"),
    )
    late_counts = late.groupBy("outcome").agg(F.count(F.lit(1)).alias("rows"))
    dup_counts = copies.agg(F.coalesce(F.sum(F.col("k") - 1), F.lit(0)).alias("rows")).select(
        F.lit("duplicate").alias("outcome"), "rows"
    )
    counted = union_by_name(early_counts, dup_counts, late_counts).groupBy("outcome").agg(
        F.sum("rows").alias("rows")
    )
    spark = status.sparkSession
    outcomes = spark.createDataFrame([(o,) for o in RECONCILIATION_OUTCOMES], "outcome string")
    return outcomes.join(counted, "outcome", "left").select(
        "outcome", F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows")
    )


# Validation rules of an export row, in the order they are reported.
VALIDATION_RULES = ["no_date", "unmapped_result", "bad_manufacture_month", "no_part"]


def validation_reasons(status: DataFrame) -> DataFrame:
    """Every export row with ``reasons``: the names of the rules it breaks."""
    broken = [
        F.when(F.col("date").isNull(), F.lit("no_date")),
        F.when(~F.coalesce(F.col("result").isin("PASS", "FAIL"), F.lit(False)), F.lit("unmapped_result")),
        F.when(
            F.col("manufacturing_year").isNull()
            | ~F.coalesce(F.col("manufacturing_month").between(1, 12), F.lit(False)),
            F.lit("bad_manufacture_month"),
        ),
        F.when(
            F.col("part_number").isNull() | (F.length(strip_whitespace("part_number")) == 0), F.lit("no_part")
        ),
    ]
    reasons = F.filter(F.array(*broken), lambda x: x.isNotNull())
    return status.select(*STATUS_COLUMNS, reasons.alias("reasons"))


def status_validation(status: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(quarantined rows with their reasons, clean rows)."""
    checked = validation_reasons(status)
    bad = checked.where(F.size("reasons") > 0)
    good = checked.where(F.size("reasons") == 0).drop("reasons")
    return bad, good


def result_mismatches(status: DataFrame, history: DataFrame, online_prefix: str = "QIM") -> DataFrame:
    """Inspection numbers whose exported result disagrees with the stored online result.

    Both sides are reduced to distinct (number, result) pairs before the join,
    so repeated rows never multiply.
    """
    exported = status.select(F.col("inspection_number").alias("id"), F.col("result").alias("export_result")).distinct()
    stored = (
        history.where(F.coalesce(F.col("path").startswith(online_prefix), F.lit(False)))
        .select("id", F.col("results").alias("stored_results"))
        .distinct()
    )
    return (
        exported.join(stored, "id", "inner")
        .where(~map_result("export_result").eqNullSafe(F.col("stored_results")))
        .select("id", "export_result", "stored_results")
    )


def ncmr_orphans(ncmr: DataFrame, status: DataFrame) -> DataFrame:
    """Report numbers that no export row refers to, with their report count."""
    referenced = status.select("ncmr_number").where(F.col("ncmr_number").isNotNull()).distinct()
    counts = ncmr.where(F.col("ncmr_number").isNotNull()).groupBy("ncmr_number").agg(
        F.count(F.lit(1)).alias("reports")
    )
    return anti_join(counts, referenced, "ncmr_number")


# The order in which new rows are appended to the stored history.
APPEND_ORDER = [
    "id", "inspection_date", "item_number", "vendor", "inspector", "lot_number", "results", "reject_code", "path",
]


def number_after(rows: DataFrame, history: DataFrame, order: list[str] = APPEND_ORDER) -> DataFrame:
    """Give ``rows`` new ``src_seq`` values after every stored one.

    Rows are numbered 1, 2, ... in ``order``, then by their other columns
    (nulls first), and offset by the largest stored ``src_seq``. ``order``
    starts with ``id``, whose ranges split the numbering over many tasks.
    Rows equal in every ordering column are interchangeable, so their
    relative numbering does not change the result.
    """
    rest = [c for c in rows.columns if c not in order]
    sort = [F.col(c).asc_nulls_first() for c in [*order, *rest]]
    top = history.select(F.coalesce(F.max("src_seq"), F.lit(0)).alias("m")).scalar()
    id_range = F.coalesce(F.floor(F.col("id") / 10_000), F.lit(-(1 << 62)))
    numbered = positions_within(rows.withColumn("_all", F.lit(0)), "_all", sort, id_range, position="_pos")
    return numbered.select((top + F.col("_pos")).cast("long").alias("src_seq"), *rows.columns)
