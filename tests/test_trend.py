"""The audit over time: one pass gives what the audit gives at each date, also for busy items."""

from __future__ import annotations

import dataclasses
import datetime as dt
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from table_rows import tables
from vendorwatch import jobs
from vendorwatch.operators import next_sums_within
from vendorwatch.settings import AUDIT


@pytest.mark.parametrize("as_of", [dt.date(2020, 6, 30), dt.date(2026, 12, 31)])
def test_trend_has_the_lengths_of_the_audit_at_that_date(spark, as_of, scratch_dir):
    d = tables("odd")
    history = spark.read.parquet(f"{d}/inspection_history.parquet").where(F.col("inspection_date") <= F.lit(as_of))
    lists = jobs.audit_status(spark, d, dataclasses.replace(AUDIT, as_of=as_of), scratch_dir, history)
    lengths = Counter(r.report for r in lists.collect())
    trend = Counter()
    for r in jobs.audit_trend(spark, d).where(F.col("as_of") == F.lit(as_of)).collect():
        trend[r.report] += r.entries
    assert trend == lengths and len(trend) == 6


def test_trend_de_duplicates_once(spark):
    plan = jobs.audit_trend(spark, tables("sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Window ") <= 24


@pytest.mark.parametrize("n", [1, 5])
def test_next_sums_reach_across_chunks(spark, n):
    rng = random.Random(n)
    rows = [(k, i, rng.randrange(9)) for k, size in {"busy": 500, "quiet": 7, "single": 1, None: 30}.items() for i in range(size)]
    df = spark.createDataFrame(rows, "k string, i int, v int")
    # Chunks of very different sizes: one row, a few rows, hundreds.
    chunk = F.when(F.col("i") < 12, F.col("i")).when(F.col("i") < 40, 12 + F.floor(F.col("i") / 3)).otherwise(99)
    got = next_sums_within(df, "k", [F.col("i").asc()], chunk, {"total": F.col("v")}, n)
    values = {(k, i): v for k, i, v in rows}
    assert got.columns == ["k", "i", "v", "total"]
    for r in got.collect():
        assert r.total == sum(values.get((r.k, r.i + j), 0) for j in range(1, n + 1))


def test_backtest_counts_every_inspection(spark):
    d = tables("odd")
    total = jobs.judge_backtest(spark, d).agg(F.sum("inspections")).first()[0]
    assert total == jobs.dedup_inspections(spark, d).count()
