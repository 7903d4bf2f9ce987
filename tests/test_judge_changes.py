"""Judgement changes from loading new inspections, computed for the touched
items only, equal a full before-and-after judgement of every item."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from table_rows import rows_of_spark, tables
from vendorwatch import jobs
from vendorwatch.plans import audit as A
from vendorwatch.plans import ingest as G
from vendorwatch.schemas import CANONICAL_COLUMNS
from vendorwatch.sources import tables as src


def _full_recompute(spark, d):
    history = src.read_audit_columns(spark, d)
    families = jobs._families(spark, d)
    order = ["id", "inspection_date", "item_number", "vendor", "inspector", "lot_number"]
    added = G.number_after(jobs._new_rows(spark, d, jobs.INGEST).select(*CANONICAL_COLUMNS), history, order)
    after_history = history.unionByName(added.select(*history.columns))
    before = A.item_status(A.dedup_inspections(A.enrich_inspections(history, families)))
    after = A.item_status(A.dedup_inspections(A.enrich_inspections(after_history, families)))
    b = before.withColumnRenamed("judge", "judge_before")
    f = after.withColumnRenamed("judge", "judge_after")
    return (
        b.join(f, "item_key", "full")
        .where(~F.col("judge_before").eqNullSafe(F.col("judge_after")))
        .select("item_key", "judge_before", "judge_after")
    )


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_judge_changes_equal_full_recompute(spark, folder):
    d = tables(folder)
    got = jobs.judge_changes(spark, d)
    expected = _full_recompute(spark, d)
    assert got.columns == expected.columns
    assert rows_of_spark(got) == rows_of_spark(expected)
    assert expected.count() > 0


def test_only_columns_that_are_judged_are_kept(spark, monkeypatch):
    kept = {}

    def stage(df, path):
        kept[path.rsplit("/", 1)[-1]] = set(df.columns)
        return df

    monkeypatch.setattr(jobs, "stage", stage)
    jobs.judge_changes(spark, tables("sf0.001"))
    assert "item_key" in kept["scope"] and not kept["scope"] & {"po_number", "reject_code", "product_family"}
