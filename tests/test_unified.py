"""Inspections of both systems in one table, and the dates at which suppliers changed."""

from __future__ import annotations

import duckdb
import pytest

from table_rows import rows_of_spark, tables
from vendorwatch import jobs
from vendorwatch.plans import sql_statement
from vendorwatch.plans.unified import supplier_quality_shifts

LABELS = ["Functional", "Dimensional", "Foreign Particulate", "Packaging/Labeling", "Visual"]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_unified_rows_follow_from_both_systems(spark, folder, scratch_dir):
    d = tables(folder)
    got = jobs.unified_inspections(spark, d, out_dir=scratch_dir)
    groups = {r.vendor_code: r.group_code for r in jobs.vendor_identity_groups_by_name(spark, d).collect()}
    con = duckdb.connect()
    for name in ("inspection_history", "product_family", "inspection_feed"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{d}/{name}.parquet')")
    stored = con.sql(f"SELECT src_seq, vendor_code, item_number, inspection_date, results = 'A', reject_code FROM ({sql_statement('dedup_inspections')})")
    feed = con.sql(
        "SELECT inspection_number, supplier_number, part_number, date, result = 'PASS', defect_code FROM (FROM inspection_feed "
        "QUALIFY row_number() OVER (PARTITION BY inspection_number ORDER BY feed_seq DESC) = 1) "
        "WHERE result IN ('PASS', 'FAIL') AND re_inspection IS DISTINCT FROM 'Yes'"
    )

    def label(text):
        for word in LABELS:
            if text is not None:
                text = "\n".join(word.removeprefix("Packaging/") if word in line else line for line in text.split("\n"))
        return text

    expected = []
    for system, rows in (("history", stored.fetchall()), ("feed", feed.fetchall())):
        for record, code, item, date, passed, defect in rows:
            item = "NONE" if item is None else item.upper().strip()
            item = item.zfill(5) if item.isascii() and item.isdigit() else item
            expected.append((system, record, groups.get(code, code), item, date, "A" if passed else "R", None if passed else label(defect)))
    assert rows_of_spark(got) == sorted(expected, key=repr)


def test_shifts_equal_a_search_over_all_dates(spark):
    rows = [r for r in jobs.unified_inspections(spark, tables("odd")).collect() if r.supplier and r.inspection_date]
    by_supplier: dict = {}
    for r in rows:
        by_supplier.setdefault(r.supplier, []).append((r.inspection_date, r.results == "R"))
    expected = {}
    for supplier, seen in by_supplier.items():
        total, rejects = len(seen), sum(bad for _, bad in seen)
        counts: dict = {}
        for date, bad in seen:
            n, r = counts.get(date, (0, 0))
            counts[date] = n + 1, r + bad
        best, n, r = None, 0, 0
        for date in sorted(counts):
            departure = abs(r * total - rejects * n)
            if n and departure > (best[0] if best else 0):
                best = departure, date, n, r, total - n, rejects - r
            n, r = n + counts[date][0], r + counts[date][1]
        if best:
            expected[supplier] = best[1:]
    shifts = jobs.supplier_quality_shifts(spark, tables("odd")).collect()
    assert {s.supplier: tuple(s)[1:6] for s in shifts} == expected and expected
    assert all(s.rate_before == s.rejects_before / s.inspections_before != s.rate_after for s in shifts)


def test_even_suppliers_have_no_shift(spark):
    rows = [("a", "2024-01-01", "R"), ("a", "2024-01-02", "R"), ("b", "2024-01-01", "R"), ("b", "2024-01-01", "A"), (None, "2024-01-01", "A")]
    df = spark.createDataFrame(rows, "supplier string, inspection_date string, results string")
    assert supplier_quality_shifts(df).count() == 0
