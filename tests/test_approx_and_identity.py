"""Sketch-based summaries stay within their error bounds of the exact
figures, and supplier identities match a brute-force union-find."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from table_rows import tables
from vendorwatch import jobs


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_approx_distinct_items_within_bounds(spark, folder):
    d = tables(folder)
    approx = jobs.approx_distinct_items(spark, d)
    deduped = jobs.dedup_inspections(spark, d)
    exact = (
        deduped.where(F.col("vendor").isNotNull() & F.col("inspection_date").isNotNull())
        .groupBy("vendor", F.trunc("inspection_date", "month").alias("month"))
        .agg(F.count_distinct("item_number").alias("exact"))
    )
    assert approx.columns == ["vendor", "month", "items"]
    rows = exact.join(approx, ["vendor", "month"], "full").collect()
    assert rows and all(r["exact"] is not None and r["items"] is not None for r in rows)
    errors = [abs(r["items"] - r["exact"]) / max(r["exact"], 1) for r in rows]
    assert max(errors) <= 0.10
    assert sum(errors) / len(errors) <= 0.03


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_approx_gap_percentiles_rank_error(spark, folder):
    d = tables(folder)
    got = {r["vendor"]: r for r in jobs.approx_gap_percentiles(spark, d).collect()}
    gaps = (
        jobs.vendor_gap_days(spark, d)
        .where((F.col("position") > 1) & F.col("gap_days").isNotNull())
        .groupBy("vendor")
        .agg(F.sort_array(F.collect_list("gap_days")).alias("g"))
        .collect()
    )
    assert set(got) == {r["vendor"] for r in gaps}
    for r in gaps:
        values = r["g"]
        n = len(values)
        row = got[r["vendor"]]
        assert row["gaps"] == n
        slack = max(1.0, 0.01 * n)
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == row[col]]
            assert ranks and min(abs(k - target) for k in ranks) <= slack


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_heavy_vendors_cover_every_large_share(spark, folder):
    d = tables(folder)
    history = spark.read.parquet(f"{d}/inspection_history.parquet")
    total = history.count()
    exact = {
        r["vendor"]: r["n"] / total
        for r in history.where(F.col("vendor").isNotNull()).groupBy("vendor").agg(F.count("*").alias("n")).collect()
    }
    got = {r["vendor"]: r["share"] for r in jobs.approx_heavy_vendors(spark, d).collect()}
    assert {v for v, s in exact.items() if s >= 0.01} <= set(got)
    for v, share in got.items():
        assert exact[v] >= 0.005
        assert abs(share - exact[v]) <= 0.10 * exact[v]


def _union_find_groups(edges):
    parent: dict = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for code, name in edges:
        a, b = find(("c", code)), find(("n", name))
        if a != b:
            parent[a] = b
    members: dict = {}
    for code, name in edges:
        root = find(("c", code))
        members.setdefault(root, set()).update({("c", code), ("n", name)})
    out = {}
    for nodes in members.values():
        codes = sorted((n[1] for n in nodes if n[0] == "c"), key=lambda c: c.encode())
        names = [n for n in nodes if n[0] == "n"]
        for c in codes:
            out[c] = (codes[0], len(codes), len(names))
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_identity_groups_match_union_find(spark, folder):
    d = tables(folder)
    ws = "".join(chr(c) for c in range(0x110000) if chr(c).isspace())
    edges = {
        (r["vendor_code"], r["vendor"].strip(ws))
        for r in spark.read.parquet(f"{d}/inspection_history.parquet")
        .where(F.col("vendor_code").isNotNull() & F.col("vendor").isNotNull())
        .select("vendor_code", "vendor")
        .collect()
    }
    expected = _union_find_groups(edges)
    df = jobs.vendor_identity_groups(spark, d)
    assert df.columns == ["vendor_code", "group_code", "codes", "names"]
    got = {r["vendor_code"]: (r["group_code"], r["codes"], r["names"]) for r in df.collect()}
    assert got == expected


def test_identity_groups_join_chains(spark, scratch_dir):
    # Made-up codes and names: A-x-B-y-C form one chain, D stands alone.
    rows = [("C", "y"), ("B", "y"), ("B", " x "), ("A", "x"), ("D", "z"), ("D", None), (None, "z")]
    from vendorwatch.plans.identity import vendor_identity_groups

    history = spark.createDataFrame(rows, "vendor_code string, vendor string")
    got = {r[0]: tuple(r[1:]) for r in vendor_identity_groups(history, scratch_dir).collect()}
    assert got == {"A": ("A", 3, 2), "B": ("A", 3, 2), "C": ("A", 3, 2), "D": ("D", 1, 1)}
