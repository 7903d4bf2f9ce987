"""Chains followed to their heads, connected groups, and joins on missing keys, against plain Python."""

from __future__ import annotations

import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from table_rows import tables
from test_approx_and_identity import _union_find_groups
from vendorwatch import jobs
from vendorwatch.operators import chain_heads, connected_components, join_null_safe
from vendorwatch.plans.lots import failed_lot_outcomes
from vendorwatch.schemas import INSPECTION_FEED


def test_chains_end_at_their_heads_in_few_rounds(spark, scratch_dir):
    chain = [(i, i - 1) for i in range(1, 700)]  # 699 links to head 0
    branches = [(1000 + i, 1000 + i // 3) for i in range(1, 200)]  # a tree under 1000
    circle = [(2000, 2001), (2001, 2002), (2002, 2000), (2003, 2001), (2004, 2003), (2010, 2010)]
    rows = chain + branches + circle
    random.Random(1).shuffle(rows)
    got = {r.node: r.head for r in chain_heads(spark.createDataFrame(rows, "node long, parent long"), scratch_dir).collect()}
    assert got == {i: 0 for i, _ in chain} | {i: 1000 for i, _ in branches}
    assert sum(name.startswith("step_") for name in os.listdir(scratch_dir)) <= 12


def test_components_equal_union_find(spark, scratch_dir):
    rng = random.Random(2)
    edges = [(f"a{i}", f"a{i + 1}") for i in range(300)] + [("hub", f"leaf{i}") for i in range(200)] + [("alone", "alone")]
    edges += [(f"r{rng.randrange(150)}", f"r{rng.randrange(150)}") for _ in range(90)]
    parent = {n: n for e in edges for n in e}

    def find(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in edges:
        parent[find(a)] = find(b)
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a string, b string"), scratch_dir).collect()}
    assert set(got) == set(parent)
    assert len({(got[n], find(n)) for n in got}) == len(set(got.values())) == len({find(n) for n in got})
    assert connected_components(spark.createDataFrame([], "a string, b string"), scratch_dir).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_groups_by_name_match_union_find(spark, folder):
    import regex

    d = tables(folder)

    def key(name):
        return regex.sub(r"[\s\p{P}]+", "", name.upper()) or name.strip()

    pairs = [tuple(r) for r in spark.read.parquet(f"{d}/inspection_history.parquet").select("vendor_code", "vendor").distinct().collect()]
    pairs += [tuple(r) for r in spark.read.parquet(f"{d}/inspection_feed.parquet").select("supplier_number", "supplier_name").distinct().collect()]
    expected = _union_find_groups({(code, key(name)) for code, name in pairs if code is not None and name is not None})
    got = {r[0]: tuple(r[1:]) for r in jobs.vendor_identity_groups_by_name(spark, d).collect()}
    assert got == expected
    # Codes that exact names put together stay together.
    merged = {}
    for r in jobs.vendor_identity_groups(spark, d).collect():
        assert merged.setdefault(r.group_code, got[r.vendor_code][0]) == got[r.vendor_code][0]


def test_spellings_without_letters_stay_apart(spark, scratch_dir):
    from vendorwatch.plans.identity import supplier_groups, plain_name

    # Made-up names: two spellings of one, and two of punctuation alone.
    rows = [("1", "A. C-Me　GmbH"), ("2", "acme gmbh "), ("3", " -- "), ("4", "--"), ("5", "---"), ("6", " ")]
    links = spark.createDataFrame(rows, "vendor_code string, vendor string").select("vendor_code", plain_name("vendor").alias("name"))
    got = {r.vendor_code: r.group_code for r in supplier_groups(links, scratch_dir).collect()}
    assert got == {"1": "1", "2": "1", "3": "3", "4": "3", "5": "5", "6": "6"}


def test_rows_without_a_key_meet_each_other_once_and_are_spread(spark):
    left = [(i, None if i % 4 else i % 12) for i in range(4000)]
    right = [(None, "x"), (None, "y"), (0, "z"), (0, "z"), (99, "w")]
    a, b = spark.createDataFrame(left, "i int, k int"), spark.createDataFrame(right, "k int, v string")
    for how in ("left", "inner"):
        expected = Counter()
        for i, k in left:
            found = [v for r, v in right if r == k] or ([None] if how == "left" else [])
            expected.update((i, k, v) for v in found)
        assert Counter(map(tuple, join_null_safe(a, b, "k", how).collect())) == expected
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # it would join the small partitions
    try:
        sizes = join_null_safe(a, b.hint("merge"), "k").where("k is null").groupBy(F.spark_partition_id().alias("p")).count().collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert len(sizes) == 8 and max(r["count"] for r in sizes) < 0.5 * sum(r["count"] for r in sizes)


def test_failed_lots_end_with_their_latest_repeat(spark, scratch_dir):
    # Made-up inspections: (number, repeats, date, result).
    rows = [
        (1, None, "2024-01-01", "FAIL"), (2, 1, "2024-01-05", "FAIL"), (3, 2, "2024-01-05", "PASS"), (4, 1, None, "PASS"),
        (5, None, None, "FAIL"), (6, 5, None, "PENDING"),
        (7, 8, "2024-02-01", "FAIL"), (8, 7, "2024-02-02", "FAIL"), (9, 8, "2024-02-03", "FAIL"),  # a circle, and one led into it
        (10, 999, "2024-03-01", "FAIL"), (11, None, "2024-03-01", "PASS"), (12, 11, "2024-03-02", "FAIL"),
    ]
    feed = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "feed_seq long, inspection_number long, repeats_number long, day string, result string")
    missing = {f.name: F.lit(None).cast(f.dataType) for f in INSPECTION_FEED.fields if f.name not in [*feed.columns, "date"]}
    got = failed_lot_outcomes(feed.withColumn("date", F.to_date("day")).withColumns(missing), scratch_dir)
    columns = ["inspection_number", "repeats", "final_number", "final_result", "days_open"]
    assert sorted(map(tuple, got.select(*columns).collect())) == [(1, 3, 3, "PASS", 4), (5, 1, 6, "PENDING", None), (10, 0, 10, "FAIL", 0)]
