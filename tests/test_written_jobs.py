"""Jobs that write their output: the audit writes exactly the six lists, the
history profile counts what is stored, and loading new inspections is an
exact, repeatable append."""

from __future__ import annotations

import os

import duckdb
import pytest
from pyspark.sql import functions as F

from table_rows import rows_of_spark, tables
from vendorwatch import jobs
from vendorwatch.sources.sinks import read_report_set, write_report_set


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_audit_status_is_the_six_lists(spark, folder, scratch_dir):
    d = tables(folder)
    got = jobs.audit_status(spark, d, out_dir=scratch_dir)
    lists = [
        ("items", jobs.item_status(spark, d), "item_key"),
        ("product_family", jobs.family_status(spark, d), "product_family_key"),
        ("rek_key", jobs.functional_rejects(spark, d), "item_key"),
        ("overdue", jobs.vendor_overdue(spark, d), "vendor"),
        ("unNewItem", jobs.established_items(spark, d), "new_item"),
        ("overdue_6month", jobs.stale_items(spark, d), "key"),
    ]
    expected = []
    written = read_report_set(spark, os.path.join(scratch_dir, "reports"), [name for name, _, _ in lists])
    for name, df, key in lists:
        expected += [(name, r[0]) for r in df.select(key).collect()]
        assert rows_of_spark(written[name]) == rows_of_spark(df)
    assert got.columns == ["report", "key"]
    assert rows_of_spark(got) == sorted(expected, key=repr)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_history_profile_counts_every_column(spark, folder):
    d = tables(folder)
    path = os.path.join(d, "inspection_history.parquet")
    con = duckdb.connect()
    total = con.sql(f"SELECT count(*) FROM read_parquet('{path}')").fetchall()[0][0]
    columns = [r[0] for r in con.sql(f"DESCRIBE SELECT * FROM read_parquet('{path}')").fetchall()]
    got = {r["column_name"]: r for r in jobs.history_profile(spark, d).collect()}
    assert list(got) == columns
    for c in columns:
        non_null = con.sql(f'SELECT count("{c}") FROM read_parquet(\'{path}\')').fetchall()[0][0]
        assert got[c]["non_null"] == non_null
        assert got[c]["rows"] == total


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_load_new_inspections_appends_once(spark, folder, scratch_dir):
    d = tables(folder)
    target = os.path.join(scratch_dir, "history")
    history = spark.read.parquet(os.path.join(d, "inspection_history.parquet"))
    new_rows = jobs.new_inspections(spark, d, out_dir=os.path.join(scratch_dir, "new"))
    first = jobs.load_new_inspections(spark, d, target=target, load_id="run1")
    first_rows = rows_of_spark(first)
    # A rerun of the same load replaces its own partition and leaves the seed alone.
    seed_files = sorted(os.listdir(os.path.join(target, "load_id=base")))
    first = jobs.load_new_inspections(spark, d, target=target, load_id="run1")
    assert sorted(os.listdir(os.path.join(target, "load_id=base"))) == seed_files
    assert rows_of_spark(first) == first_rows
    assert first.count() == history.count() + new_rows.count()
    top = history.agg(F.max("src_seq")).first()[0]
    stored = first.where(F.col("src_seq") <= top)
    assert rows_of_spark(stored) == rows_of_spark(history.select(*first.columns))
    added = first.where(F.col("src_seq") > top)
    assert sorted(r[0] for r in added.select("src_seq").collect()) == list(range(top + 1, top + 1 + new_rows.count()))
    assert rows_of_spark(added.drop("src_seq")) == rows_of_spark(new_rows.select(*first.columns[1:]))


def test_later_export_keeps_earlier_loads_and_the_audit_sees_both(spark, scratch_dir):
    d = tables("sf0.001")
    target = os.path.join(scratch_dir, "history")
    first = jobs.load_new_inspections(spark, d, target=target)
    online = first.where("path = 'QIM'").count()
    # The same export under another name brings no online inspection a second time.
    again = jobs.load_new_inspections(spark, d, target=target, load_id="later")
    assert again.where("path = 'QIM'").count() == online
    once = rows_of_spark(jobs.refresh_audit(spark, d, target=os.path.join(scratch_dir, "fresh")))
    assert rows_of_spark(jobs.refresh_audit(spark, d, target=os.path.join(scratch_dir, "fresh"))) == once


def test_half_written_table_is_written_again(spark, scratch_dir):
    from vendorwatch.streaming.runner import write_once

    rows = spark.range(5)
    for name in ("temporary", "parts"):
        path = os.path.join(scratch_dir, name)
        if name == "temporary":
            os.makedirs(os.path.join(path, "_temporary"))
        else:
            rows.where("id < 2").write.parquet(path)
            os.remove(os.path.join(path, "_SUCCESS"))
        assert write_once(rows, path).count() == 5


def test_readers_see_whole_sets_only(spark, scratch_dir):
    names = ["a", "b", "c"]

    def values():
        return {name: df.first()[0] for name, df in read_report_set(spark, scratch_dir, names).items()}

    def reports(value, stops=False):
        made = {name: spark.range(1).selectExpr(f"{value} v") for name in names}
        if stops:  # the second report can't be written
            made["b"] = spark.range(1).selectExpr("raise_error('stopped') v")
        return made

    assert values() == {}
    for value in (1, 2, 3):
        with pytest.raises(Exception, match="stopped"):
            write_report_set(reports(99, stops=True), scratch_dir)
        assert set(values().values()) == ({value - 1} if value > 1 else set())
        write_report_set(reports(value), scratch_dir)
        assert values() == dict.fromkeys(names, value)


def test_new_rows_are_numbered_in_the_order_of_loading(spark):
    from vendorwatch.plans.ingest import APPEND_ORDER, number_after

    # Made-up rows that tie in id; the purchase order comes after all named columns.
    rows = [(7, "1", "2024-02-01", "b"), (7, "2", "2024-01-01", "c"), (None, "9", "2025-01-01", "a"), (7, "0", "2024-02-01", "c")]
    df = spark.createDataFrame(rows, "id long, po_number string, inspection_date string, item_number string")
    df = df.withColumns({c: F.lit(None).cast("string") for c in APPEND_ORDER if c not in df.columns})
    got = number_after(df, spark.createDataFrame([(40,)], "src_seq long"))
    assert {r.src_seq: r.po_number for r in got.collect()} == {41: "9", 42: "2", 43: "1", 44: "0"}
