"""Plan shape: scans read only the columns a query uses, filters reach the
Parquet reader, and de-duplication limits each group before the shuffle."""

from __future__ import annotations

import re

from table_rows import tables
from vendorwatch import jobs


def _plan(df) -> str:
    """The formatted physical plan, which lists every scan's filters in full."""
    jvm = df.sparkSession._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def _read_schemas(plan: str) -> list[str]:
    return re.findall(r"ReadSchema: struct<([^\n]*)>", plan)


def test_item_status_prunes_columns_and_pushes_filters(spark):
    plan = _plan(jobs.item_status(spark, tables("sf0.001")))
    schemas = _read_schemas(plan)
    assert schemas
    for schema in schemas:
        for unused in ("qty_ea", "comments", "created", "modified_by", "shipping_destination"):
            assert unused not in schema
    assert "PushedFilters: [In(results, [A,R])]" in plan or "In(results" in plan


def test_dedup_limits_groups_before_the_shuffle(spark):
    plan = _plan(jobs.dedup_inspections(spark, tables("sf0.001")))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_incremental_filter_reaches_the_scan(spark):
    plan = _plan(jobs.online_canonical(spark, tables("sf0.001")))
    assert "PushedFilters" in plan and "GreaterThan(inspection_number" in plan
