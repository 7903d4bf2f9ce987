"""Runnable jobs: each reads the tables it needs from a folder and returns a DataFrame.

Every function takes ``(spark, tables_dir)`` plus optional settings, reads
``<tables_dir>/<table>.parquet`` with explicit schemas, and returns the lazy
result. Jobs that must leave durable output (report sets, quarantines,
appended history) write it under the session's checkpoint folder, or under
``out_dir`` when given, and return the written result read back.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from pyspark.sql import functions as F

from vendorwatch.plans import activity as V
from vendorwatch.plans import audit as A
from vendorwatch.plans import reports as R
from vendorwatch.plans import ingest as G
from vendorwatch.plans import approx as X
from vendorwatch.plans import identity as I
from vendorwatch.plans import lots as L
from vendorwatch.plans import risk as K
from vendorwatch.plans import trend as T
from vendorwatch.plans import unified as U
from vendorwatch.schemas import AUDIT_COLUMNS, CANONICAL_COLUMNS, STATUS_COLUMNS, TABLE_SCHEMAS
from vendorwatch.settings import AUDIT, INGEST, AuditSettings, IngestSettings, run_key, work_dir
from vendorwatch.sources import tables as src
from vendorwatch.sources.workbooks import parse_status_rows, read_workbook_rows
from vendorwatch.sources.sinks import stage, write_report_set, write_table
from vendorwatch.operators import profile_columns
from vendorwatch.streaming import feed as SF
from vendorwatch.streaming import history as SH
from vendorwatch.streaming import ingest as SI
from vendorwatch.streaming import runner as ST


# ---------------------------------------------------------------- audit inputs


def _families(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.prepare_product_family(src.read_product_family(spark, tables_dir))


def _enriched(spark: SparkSession, tables_dir: str, s: AuditSettings) -> DataFrame:
    return A.enrich_inspections(src.read_audit_columns(spark, tables_dir), _families(spark, tables_dir), s)


def _deduped(spark: SparkSession, tables_dir: str, s: AuditSettings) -> DataFrame:
    return A.dedup_inspections(_enriched(spark, tables_dir, s), s)


def _timeline(spark: SparkSession, tables_dir: str, s: AuditSettings) -> DataFrame:
    return A.activity_timeline(_deduped(spark, tables_dir, s), src.read_audit_columns(spark, tables_dir), s)


# ---------------------------------------------------------------- audit queries


def prepare_product_family(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalised material-to-family mapping, one family per material."""
    return _families(spark, tables_dir)


def enrich_inspections(spark: SparkSession, tables_dir: str, s: AuditSettings = AUDIT) -> DataFrame:
    """Passed and failed history rows with normalised keys and product family."""
    return _enriched(spark, tables_dir, s)


def dedup_inspections(spark: SparkSession, tables_dir: str, s: AuditSettings = AUDIT) -> DataFrame:
    """Enriched inspections de-duplicated per channel, with their branch."""
    return _deduped(spark, tables_dir, s)


def activity_timeline(spark: SparkSession, tables_dir: str, s: AuditSettings = AUDIT) -> DataFrame:
    """De-duplicated inspections plus raw exemption rows."""
    return _timeline(spark, tables_dir, s)


def item_status(spark: SparkSession, tables_dir: str, s: AuditSettings = AUDIT) -> DataFrame:
    """Judgement per vendor item from its newest inspections."""
    return A.item_status(_deduped(spark, tables_dir, s), s)


def family_status(spark: SparkSession, tables_dir: str, s: AuditSettings = AUDIT) -> DataFrame:
    """Judgement per vendor product family from its newest inspections."""
    return A.family_status(_deduped(spark, tables_dir, s), s)


def functional_rejects(spark: SparkSession, tables_dir: str, s: AuditSettings = AUDIT) -> DataFrame:
    """Vendor items with a functional reject among their newest inspections."""
    return A.functional_rejects(_deduped(spark, tables_dir, s), s)


def vendor_overdue(spark: SparkSession, tables_dir: str, s: AuditSettings = AUDIT) -> DataFrame:
    """Vendors idle too long, or with too few records since their newest long gap."""
    return A.vendor_overdue(_timeline(spark, tables_dir, s), s)


def established_items(spark: SparkSession, tables_dir: str, s: AuditSettings = AUDIT) -> DataFrame:
    """Vendor items with enough recent inspections to count as established."""
    return A.established_items(_deduped(spark, tables_dir, s), s)


def new_items(spark: SparkSession, tables_dir: str, s: AuditSettings = AUDIT) -> DataFrame:
    """Vendor items with too few recent inspections: the new ones."""
    return A.new_items(_deduped(spark, tables_dir, s), s)


def stale_items(spark: SparkSession, tables_dir: str, s: AuditSettings = AUDIT) -> DataFrame:
    """Vendor items whose newest record is older than the stale limit."""
    return A.stale_items(_timeline(spark, tables_dir, s), s)


def history_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count, type and non-null count of every stored history column."""
    return profile_columns(src.read_history(spark, tables_dir))


def read_audit_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The history's input order and twelve audit columns, read with an explicit schema."""
    return src.read_audit_columns(spark, tables_dir)


def audit_status(
    spark: SparkSession,
    tables_dir: str,
    s: AuditSettings = AUDIT,
    out_dir: str | None = None,
    history: DataFrame | None = None,
) -> DataFrame:
    """The audit job: profile the input, build the six lists, write them, and
    return them as (report, key) rows.

    The timeline and the items' newest rows are staged once in ``out_dir``, so the
    six list writes reuse them instead of re-running the de-duplication, and a
    lost executor re-reads them instead of recomputing the lineage. The lists are
    written as one set under ``<out_dir>/reports`` (see ``read_report_set``),
    the input profile to ``<out_dir>/profile``. ``history`` replaces the
    stored history as input, for example by the table that a load has left.
    """
    out_dir = out_dir or work_dir(spark, "audit_status", run_key(tables_dir, s))
    if history is None:
        history = src.read_audit_columns(spark, tables_dir)
    write_table(profile_columns(history), os.path.join(out_dir, "profile"))
    timeline = A.activity_timeline(
        A.dedup_inspections(A.enrich_inspections(history, _families(spark, tables_dir), s), s), history, s
    )
    timeline = stage(timeline, os.path.join(out_dir, "timeline"))
    newest = stage(A.last_items(timeline, s), os.path.join(out_dir, "last_items"))
    return A.report_keys(write_report_set(A.audit_reports(timeline, s, newest), os.path.join(out_dir, "reports")))


def dedup_dropped_rows(
    spark: SparkSession, tables_dir: str, s: AuditSettings = AUDIT, out_dir: str | None = None
) -> DataFrame:
    """Rows the de-duplication drops, each with the row kept in its place,
    written apart (``out_dir``) for review and returned as written."""
    out = out_dir or work_dir(spark, "dedup_dropped_rows", run_key(tables_dir, s))
    write_table(A.dedup_dropped_rows(_enriched(spark, tables_dir, s), s), out)
    return spark.read.parquet(out)


# ---------------------------------------------------------------- activity


def last_five_per_item(spark: SparkSession, tables_dir: str, s: AuditSettings = AUDIT) -> DataFrame:
    """The newest inspections of every vendor item with their position."""
    return V.last_five_per_item(_deduped(spark, tables_dir, s), s)


def vendor_gap_days(spark: SparkSession, tables_dir: str, s: AuditSettings = AUDIT) -> DataFrame:
    """Position and days to the next newer record for every vendor timeline row."""
    return V.vendor_gap_days(_timeline(spark, tables_dir, s), s)


def current_pass_streak(spark: SparkSession, tables_dir: str, s: AuditSettings = AUDIT) -> DataFrame:
    """Each vendor item's current run of passed inspections."""
    return V.current_pass_streak(_deduped(spark, tables_dir, s))


def vendor_last_activity(spark: SparkSession, tables_dir: str, s: AuditSettings = AUDIT) -> DataFrame:
    """Each vendor's latest record and days idle, exemptions included."""
    return V.vendor_last_activity(_timeline(spark, tables_dir, s), s)


def vendor_idle_periods(spark: SparkSession, tables_dir: str, s: AuditSettings = AUDIT) -> DataFrame:
    """Every long stretch without records, per vendor."""
    return V.vendor_idle_periods(_timeline(spark, tables_dir, s), s)


def latest_per_vendor_item(spark: SparkSession, tables_dir: str, s: AuditSettings = AUDIT) -> DataFrame:
    """The newest record of every vendor item with its age."""
    return V.latest_per_vendor_item(_timeline(spark, tables_dir, s), s)


# ---------------------------------------------------------------- the audit over time


def audit_trend(spark: SparkSession, tables_dir: str, s: AuditSettings = AUDIT) -> DataFrame:
    """The lengths of the six inspection-priority lists at every quarter's end.

    The timeline feeds five windows, so it is staged once under the job's folder.
    """
    scratch = work_dir(spark, "audit_trend", run_key(tables_dir, s))
    dated = src.read_audit_columns(spark, tables_dir).where(F.col("inspection_date").isNotNull())
    deduped = A.dedup_inspections(A.enrich_inspections(dated, _families(spark, tables_dir), s), s)
    return T.audit_trend(stage(A.activity_timeline(deduped, dated, s), os.path.join(scratch, "timeline")), s)


def judge_backtest(spark: SparkSession, tables_dir: str, s: AuditSettings = AUDIT) -> DataFrame:
    """How often items failed an inspection, by what they had been judged before it."""
    return T.judge_backtest(_deduped(spark, tables_dir, s), s)


def failed_lot_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The final result of every failed lot after its re-inspections."""
    return L.failed_lot_outcomes(
        src.read_feed(spark, tables_dir), work_dir(spark, "failed_lot_outcomes", run_key(tables_dir))
    )


# ---------------------------------------------------------------- reports


def vendor_scorecard(spark: SparkSession, tables_dir: str, s: AuditSettings = AUDIT) -> DataFrame:
    """Per vendor totals of de-duplicated inspections."""
    return R.vendor_scorecard(_deduped(spark, tables_dir, s), s)


def vendor_monthly_results(spark: SparkSession, tables_dir: str, s: AuditSettings = AUDIT) -> DataFrame:
    """Monthly inspections, rejects and reject rate per vendor."""
    return R.vendor_monthly_results(_deduped(spark, tables_dir, s))


def reject_code_counts(spark: SparkSession, tables_dir: str, s: AuditSettings = AUDIT) -> DataFrame:
    """Rejected inspections per vendor and reject code."""
    return R.reject_code_counts(_deduped(spark, tables_dir, s))


def inspector_monthly_load(spark: SparkSession, tables_dir: str, s: AuditSettings = AUDIT) -> DataFrame:
    """Monthly inspections and rejects per inspector."""
    return R.inspector_monthly_load(_deduped(spark, tables_dir, s))


def ncmr_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Defect reports per workflow phase and normalised disposition."""
    return R.ncmr_backlog(src.read_ncmr(spark, tables_dir))


def defect_label_counts(spark: SparkSession, tables_dir: str, s: IngestSettings = INGEST) -> DataFrame:
    """Live defect reports per normalised defect label."""
    return R.defect_label_counts(G.clean_ncmr(src.read_ncmr(spark, tables_dir), s))


def unmapped_items(spark: SparkSession, tables_dir: str, s: AuditSettings = AUDIT) -> DataFrame:
    """Inspected vendor items without a product family."""
    return R.unmapped_items(_enriched(spark, tables_dir, s))


def family_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Materials mapped to more than one family, with the family that wins."""
    return R.family_conflicts(src.read_product_family(spark, tables_dir))


def item_spelling_variants(spark: SparkSession, tables_dir: str, s: AuditSettings = AUDIT) -> DataFrame:
    """Items stored under several raw spellings of one normalised item."""
    return R.item_spelling_variants(src.read_audit_columns(spark, tables_dir), s)


def history_duplicate_ids(spark: SparkSession, tables_dir: str, s: AuditSettings = AUDIT) -> DataFrame:
    """Online inspection numbers stored more than once."""
    return R.history_duplicate_ids(src.read_audit_columns(spark, tables_dir), s)


def offline_duplicate_groups(spark: SparkSession, tables_dir: str, s: AuditSettings = AUDIT) -> DataFrame:
    """Offline inspections entered more than once and the entry kept."""
    return R.offline_duplicate_groups(_enriched(spark, tables_dir, s), s)


def priority_list(spark: SparkSession, tables_dir: str, s: AuditSettings = AUDIT) -> DataFrame:
    """One inspection-priority row per vendor item with a flag per audit list.

    The timeline feeds the item list and five other lists, so it is staged
    once under the job's folder and read back by each.
    """
    scratch = work_dir(spark, "priority_list", run_key(tables_dir, s))
    timeline = stage(_timeline(spark, tables_dir, s), os.path.join(scratch, "timeline"))
    deduped = timeline.where(F.col("branch") < 2)
    return R.priority_list(deduped, A.audit_reports(timeline, s))


# ---------------------------------------------------------------- ingest


def clean_ncmr(spark: SparkSession, tables_dir: str, s: IngestSettings = INGEST) -> DataFrame:
    """Live defect reports with normalised disposition, defect label and comment."""
    return G.clean_ncmr(src.read_ncmr(spark, tables_dir), s)


def loaded_ids(spark: SparkSession, tables_dir: str, s: IngestSettings = INGEST) -> DataFrame:
    """Inspection numbers already stored from the online system since the start date."""
    return G.loaded_ids(src.read_history(spark, tables_dir), s)


def online_canonical(
    spark: SparkSession, tables_dir: str, s: IngestSettings = INGEST, status: DataFrame | None = None
) -> DataFrame:
    """Eligible export rows joined to their live defect reports, as canonical rows."""
    if status is None:
        status = src.read_status(spark, tables_dir)
    return G.online_canonical(status, clean_ncmr(spark, tables_dir, s), s)


def _new_rows(
    spark: SparkSession,
    tables_dir: str,
    s: IngestSettings,
    history: DataFrame | None = None,
    status: DataFrame | None = None,
) -> DataFrame:
    return G.new_inspections(
        online_canonical(spark, tables_dir, s, status),
        loaded_ids(spark, tables_dir, s) if history is None else G.loaded_ids(history, s),
        src.read_offline(spark, tables_dir),
        s,
    )


def new_inspections(
    spark: SparkSession, tables_dir: str, s: IngestSettings = INGEST, out_dir: str | None = None
) -> DataFrame:
    """The ingest job: new online inspections plus the offline list, cleaned into
    the canonical columns, written as a table (replacing the previous output)
    and returned as written."""
    out = out_dir or work_dir(spark, "new_inspections", run_key(tables_dir, s))
    write_table(_new_rows(spark, tables_dir, s), out)
    return spark.read.parquet(out)


def next_high_water_mark(spark: SparkSession, tables_dir: str, s: IngestSettings = INGEST) -> DataFrame:
    """The inspection-number mark for the next ingest run."""
    return G.next_high_water_mark(_new_rows(spark, tables_dir, s), s)


def ncmr_fanout(spark: SparkSession, tables_dir: str, s: IngestSettings = INGEST) -> DataFrame:
    """Report numbers that multiply export rows because several live reports carry them."""
    return G.ncmr_fanout(src.read_status(spark, tables_dir), clean_ncmr(spark, tables_dir, s), s)


def ingest_reconciliation(spark: SparkSession, tables_dir: str, s: IngestSettings = INGEST) -> DataFrame:
    """Why each export row was or was not loaded, counted per outcome."""
    return G.ingest_reconciliation(src.read_status(spark, tables_dir), loaded_ids(spark, tables_dir, s), s)


def status_validation(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Quarantine export rows that cannot become complete canonical inspections.

    Quarantined rows go to ``<out_dir>/quarantine`` and clean ones to
    ``<out_dir>/clean``; the quarantine is returned as written.
    """
    out = out_dir or work_dir(spark, "status_validation", run_key(tables_dir))
    bad, good = G.status_validation(src.read_status(spark, tables_dir))
    write_table(bad, os.path.join(out, "quarantine"))
    write_table(good, os.path.join(out, "clean"))
    return spark.read.parquet(os.path.join(out, "quarantine"))


def result_mismatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inspection numbers whose exported result disagrees with the stored one."""
    return G.result_mismatches(src.read_status(spark, tables_dir), src.read_audit_columns(spark, tables_dir))


def ncmr_orphans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Defect report numbers no export row refers to."""
    return G.ncmr_orphans(src.read_ncmr(spark, tables_dir), src.read_status(spark, tables_dir))


EXPORTS = (src.read_status, src.read_ncmr, src.read_offline)  # what an ingest run reads


def _contents(table: DataFrame) -> tuple[int, int]:
    """Row count and order-independent checksum of a table."""
    checksum = F.sum(F.xxhash64(*table.columns).cast("decimal(38,0)"))
    return tuple(table.agg(F.count(F.lit(1)), checksum).first())


def load_new_inspections(
    spark: SparkSession,
    tables_dir: str,
    s: IngestSettings = INGEST,
    target: str | None = None,
    load_id: str | None = None,
) -> DataFrame:
    """Append the ingest result to the stored history and return the history after it.

    The stored history is a Parquet table partitioned by ``load_id``; the
    first run seeds it with the given history as ``load_id=base``. Each load
    (re)writes only its own partition, numbering its rows after the largest
    ``src_seq`` of all other partitions, so rerunning a stopped or finished
    load with the same inputs replaces its rows instead of adding them twice.
    ``load_id`` follows from the contents of the three exports by default, so
    a later export is a load of its own. Online inspections that any other
    load has stored are not loaded again.
    """
    target = target or work_dir(spark, "history", run_key(tables_dir))
    load_id = load_id or run_key(s, *(_contents(read(spark, tables_dir)) for read in EXPORTS))
    base = os.path.join(target, "load_id=base")
    if not ST.completed(spark, base):
        write_table(src.read_history(spark, tables_dir), base)
    stored = spark.read.parquet(target)
    others = stored.where(F.col("load_id") != load_id).drop("load_id")
    numbered = G.number_after(_new_rows(spark, tables_dir, s, others).select(*CANONICAL_COLUMNS), others)
    write_table(numbered, os.path.join(target, f"load_id={load_id}"))
    return spark.read.parquet(target).drop("load_id").select("src_seq", *CANONICAL_COLUMNS)


def refresh_audit(
    spark: SparkSession, tables_dir: str, a: AuditSettings = AUDIT, s: IngestSettings = INGEST, target: str | None = None
) -> DataFrame:
    """The periodic run: load the new inspections, then audit the table that was loaded.

    Running it again with the same inputs adds nothing and gives the same lists.
    """
    loaded = load_new_inspections(spark, tables_dir, s, target).select("src_seq", *AUDIT_COLUMNS)
    out_dir = work_dir(spark, "refresh_audit", run_key(tables_dir, a, s, target))
    return audit_status(spark, tables_dir, a, out_dir, loaded)


# Columns of enriched inspections that neither de-duplication nor the judgement of an item depends on.
NOT_JUDGED = ["po_number", "vendor_code", "division", "reject_code", "product_family", "product_family_key"]


def judge_changes(
    spark: SparkSession, tables_dir: str, a: AuditSettings = AUDIT, s: IngestSettings = INGEST
) -> DataFrame:
    """Vendor items whose judgement changes when the new inspections are loaded.

    The new rows are numbered as the load numbers them. Only items sharing a
    de-duplication group with a new row can change, so both judgements are
    computed for those items alone, from every row of the groups reaching them.
    The new rows, these items and their rows are staged under the job's
    folder, so neither judgement repeats the work of the other. Columns that
    no judgement looks at are left behind before that.
    """
    history = src.read_audit_columns(spark, tables_dir)
    families = _families(spark, tables_dir)
    scratch = work_dir(spark, "judge_changes", run_key(tables_dir, a, s))
    added = G.number_after(_new_rows(spark, tables_dir, s).select(*CANONICAL_COLUMNS), history)
    added = stage(added.select(*history.columns), os.path.join(scratch, "added"))
    stored = A.with_group_id(A.enrich_inspections(history, families, a), a).withColumn("_new", F.lit(False))
    fresh = A.with_group_id(A.enrich_inspections(added, families, a), a)
    fresh = fresh.withColumn("_new", F.lit(True))
    rows = stored.unionByName(fresh).drop(*NOT_JUDGED)
    touched = fresh.select(A.GROUP_ID).distinct()
    keys, scope = A.rows_for_keys(rows, touched, "item_key")
    keys, scope = stage(keys, os.path.join(scratch, "keys")), stage(scope, os.path.join(scratch, "scope"))
    scope = scope.withColumns({c: F.lit(None).cast(stored.schema[c].dataType) for c in NOT_JUDGED})
    enriched_cols = [c for c in stored.columns if c not in ("branch", A.GROUP_ID, "_new")]
    before = A.item_status(A.dedup_inspections(scope.where(~F.col("_new")).select(*enriched_cols), a), a)
    after = A.item_status(A.dedup_inspections(scope.select(*enriched_cols), a), a)
    b = before.join(keys, "item_key", "left_semi").withColumnRenamed("judge", "judge_before")
    f = after.join(keys, "item_key", "left_semi").withColumnRenamed("judge", "judge_after")
    return (
        b.join(f, "item_key", "full")
        .where(~F.col("judge_before").eqNullSafe(F.col("judge_after")))
        .select("item_key", "judge_before", "judge_after")
    )


# ---------------------------------------------------------------- workbooks


def parse_status_workbooks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed export rows from the raw rows of inspection-status workbooks."""
    return parse_status_rows(src.read_sheet_rows(spark, tables_dir))


def ingest_workbooks(
    spark: SparkSession,
    tables_dir: str,
    s: IngestSettings = INGEST,
    out_dir: str | None = None,
    workbooks: str | None = None,
) -> DataFrame:
    """The ingest from inspection-status workbooks, which take the place of the online export.

    The workbooks are the ``.xlsx`` files under the folder ``workbooks``, or
    else the stored raw rows of such files. The new canonical inspections are
    written as a table, replacing the previous output, and returned as written.
    """
    out = out_dir or work_dir(spark, "ingest_workbooks", run_key(tables_dir, s, workbooks))
    raw = read_workbook_rows(spark, workbooks) if workbooks else src.read_sheet_rows(spark, tables_dir)
    status = parse_status_rows(raw).select(*STATUS_COLUMNS)
    write_table(_new_rows(spark, tables_dir, s, status=status), out)
    return spark.read.parquet(out)


# ---------------------------------------------------------------- approximate summaries


def approx_distinct_items(spark: SparkSession, tables_dir: str, s: AuditSettings = AUDIT) -> DataFrame:
    """Estimated distinct items inspected per vendor and month."""
    return X.approx_distinct_items(_deduped(spark, tables_dir, s))


def approx_gap_percentiles(spark: SparkSession, tables_dir: str, s: AuditSettings = AUDIT) -> DataFrame:
    """Approximate median and 90th percentile of the days between a vendor's records."""
    return X.approx_gap_percentiles(V.vendor_gap_days(_timeline(spark, tables_dir, s), s))


def approx_heavy_vendors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vendors holding a large share of all stored history rows."""
    return X.heavy_vendors(src.read_table(spark, tables_dir, "inspection_history", columns=["vendor"]))


# ---------------------------------------------------------------- supplier identities


def vendor_identity_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vendor codes grouped with every code and name they share rows with."""
    scratch = work_dir(spark, "vendor_identity_groups", run_key(tables_dir))
    history = src.read_table(spark, tables_dir, "inspection_history", columns=["vendor_code", "vendor"])
    return I.vendor_identity_groups(history, scratch)


def vendor_identity_groups_by_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vendor codes of both inspection systems grouped by the names they carry, spellings counting as one."""
    scratch = work_dir(spark, "vendor_identity_groups_by_name", run_key(tables_dir))
    history = src.read_table(spark, tables_dir, "inspection_history", columns=["vendor_code", "vendor"])
    return I.vendor_identity_groups_by_name(history, src.read_feed(spark, tables_dir), scratch)


def unified_inspections(
    spark: SparkSession, tables_dir: str, s: AuditSettings = AUDIT, out_dir: str | None = None
) -> DataFrame:
    """The inspections of both systems in one table, written (replacing the previous one) and returned as written."""
    out = out_dir or work_dir(spark, "unified_inspections", run_key(tables_dir, s))
    groups = vendor_identity_groups_by_name(spark, tables_dir)
    write_table(U.unified_inspections(_deduped(spark, tables_dir, s), src.read_feed(spark, tables_dir), groups), out)
    return spark.read.parquet(out)


def supplier_quality_shifts(spark: SparkSession, tables_dir: str, s: AuditSettings = AUDIT) -> DataFrame:
    """When each supplier's reject rate changed most, over both systems."""
    return U.supplier_quality_shifts(unified_inspections(spark, tables_dir, s))


# ---------------------------------------------------------------- streaming
#
# Each streaming job reads its arriving table as a file stream (a folder of
# Parquet files, or the table itself by default), works off everything
# available, and returns its output read back. State and checkpoint live in
# ``out_dir`` (by default a folder under the shared checkpoint root named
# after the inputs), so calling the job again resumes where it stopped.


def _stream_of(spark: SparkSession, tables_dir: str, name: str, source: str | None, max_files: int | None):
    return ST.read_stream(spark, source or ST.table_glob(tables_dir, name), TABLE_SCHEMAS[name], max_files)


def stream_status_validation(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, source: str | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Quarantine bad export rows as they arrive."""
    out = out_dir or work_dir(spark, "stream_status_validation", run_key(tables_dir, source))
    stream = _stream_of(spark, tables_dir, "inspection_status", source, max_files)
    return SI.status_validation_stream(stream, out)


def stream_new_inspections(
    spark: SparkSession, tables_dir: str, s: IngestSettings = INGEST, out_dir: str | None = None,
    source: str | None = None, max_files: int | None = None,
) -> DataFrame:
    """The ingest over arriving export rows, appending canonical inspections."""
    out = out_dir or work_dir(spark, "stream_new_inspections", run_key(tables_dir, source, s))
    stream = _stream_of(spark, tables_dir, "inspection_status", source, max_files)
    return SI.new_inspections_stream(
        stream, src.read_ncmr(spark, tables_dir), src.read_history(spark, tables_dir),
        src.read_offline(spark, tables_dir), out, s,
    )


def stream_parse_workbooks(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, source: str | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Parse workbook rows as they arrive, in any order."""
    out = out_dir or work_dir(spark, "stream_parse_workbooks", run_key(tables_dir, source))
    return SI.parse_workbooks_stream(_stream_of(spark, tables_dir, "sheet_rows", source, max_files), out)


def stream_item_status(
    spark: SparkSession, tables_dir: str, s: AuditSettings = AUDIT, out_dir: str | None = None,
    source: str | None = None, max_files: int | None = None,
) -> DataFrame:
    """The per-item judgement kept current as history rows arrive."""
    out = out_dir or work_dir(spark, "stream_item_status", run_key(tables_dir, source, s))
    stream = _stream_of(spark, tables_dir, "inspection_history", source, max_files)
    return SH.item_status_stream(stream, _families(spark, tables_dir), out, s)


def stream_vendor_last_seen(
    spark: SparkSession, tables_dir: str, s: AuditSettings = AUDIT, out_dir: str | None = None,
    source: str | None = None, max_files: int | None = None,
) -> DataFrame:
    """Each vendor's latest record and idle days kept current as history rows arrive."""
    out = out_dir or work_dir(spark, "stream_vendor_last_seen", run_key(tables_dir, source, s))
    stream = _stream_of(spark, tables_dir, "inspection_history", source, max_files)
    return SH.vendor_last_seen_stream(stream, _families(spark, tables_dir), out, s)


def stream_audit_status(
    spark: SparkSession, tables_dir: str, s: AuditSettings = AUDIT, out_dir: str | None = None,
    source: str | None = None, max_files: int | None = None,
) -> DataFrame:
    """The six inspection-priority lists rewritten as history rows arrive."""
    out = out_dir or work_dir(spark, "stream_audit_status", run_key(tables_dir, source, s))
    stream = _stream_of(spark, tables_dir, "inspection_history", source, max_files)
    return SH.audit_status_stream(stream, _families(spark, tables_dir), out, s)


def stream_vendor_monthly_results(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, source: str | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Monthly inspections and rejects per vendor from arriving history rows,
    late rows written apart to ``<out_dir>/late``."""
    out = out_dir or work_dir(spark, "stream_vendor_monthly_results", run_key(tables_dir, source))
    stream = _stream_of(spark, tables_dir, "inspection_history", source, max_files)
    return SH.vendor_monthly_results_stream(stream, out)


def stream_inspection_feed(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, source: str | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """One current row per inspection of the second system, as its export files land."""
    out = out_dir or work_dir(spark, "stream_inspection_feed", run_key(tables_dir, source))
    return SF.inspection_feed_stream(_stream_of(spark, tables_dir, "inspection_feed", source, max_files), out)


# ---------------------------------------------------------------- reject risk


def reject_risk_scores(
    spark: SparkSession, tables_dir: str, s: AuditSettings = AUDIT, r: K.RiskSettings = K.RISK
) -> DataFrame:
    """Per vendor item, the learnt probability that its next inspection is
    rejected, highest risk first; the model's held-out AUC is in the column
    ``held_out_auc``."""
    scratch = work_dir(spark, "reject_risk_scores", run_key(tables_dir, s, r))
    deduped = stage(_deduped(spark, tables_dir, s).select(*K.RISK_COLUMNS), os.path.join(scratch, "deduped"))
    scores, auc = K.reject_risk_scores(deduped, s.as_of, scratch, r)
    return scores.withColumn("held_out_auc", F.lit(auc)).orderBy(F.col("risk").desc(), "item_key")


# ---------------------------------------------------------------- further reports


def reinspection_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Re-inspection export rows per supplier and result."""
    return R.reinspection_summary(src.read_status(spark, tables_dir))


def lot_age_at_inspection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days from manufacture to inspection per vendor."""
    return R.lot_age_at_inspection(src.read_history(spark, tables_dir))
