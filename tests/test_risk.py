"""Reject-risk features equal a brute-force replay of each item's history,
and the model separates items that reject from items that pass."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from table_rows import tables
from vendorwatch import jobs
from vendorwatch.operators import month_chunk, positions_within, running_sums_within
from vendorwatch.plans import risk as K


def test_running_sums_within_matches_replay(spark):
    rng = random.Random(5)
    rows = [(i, rng.choice(["a", "b", "c", None]), rng.randint(0, 30), rng.choice([0, 1, None])) for i in range(400)]
    df = spark.createDataFrame(rows, "seq long, k string, t int, v int")
    got = running_sums_within(df, "k", [F.col("t"), F.col("seq")], F.floor(F.col("t") / 3), {"before": F.coalesce(F.col("v"), F.lit(0))})
    got = {r["seq"]: (r["position"], r["before"]) for r in got.collect()}
    expected = {}
    for key in {r[1] for r in rows}:
        total = 0
        members = sorted((r for r in rows if r[1] == key), key=lambda r: (r[2], r[0]))
        for pos, r in enumerate(members, 1):
            expected[r[0]] = (pos, total)
            total += r[3] or 0
    assert got == expected


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_item_features_match_replay(spark, folder):
    deduped = jobs.dedup_inspections(spark, tables(folder))
    got = {r["src_seq"]: r for r in K.item_history_features(deduped).collect()}
    rows = [r for r in deduped.collect() if r["inspection_date"] is not None]
    by_item: dict = {}
    for r in rows:
        by_item.setdefault(r["item_key"], []).append(r)
    assert len(got) == len(rows)
    for members in by_item.values():
        members.sort(key=lambda r: (r["inspection_date"], r["src_seq"]))
        for i, r in enumerate(members):
            g = got[r["src_seq"]]
            earlier = members[:i]
            rejects = sum(e["results"] == "R" for e in earlier)
            assert g["prior_inspections"] == i
            assert g["prior_reject_rate"] == pytest.approx((rejects + 0.2) / (i + 2))
            assert g["previous_rejected"] == (1.0 if earlier and earlier[-1]["results"] == "R" else 0.0)
            days = (r["inspection_date"] - earlier[-1]["inspection_date"]).days if earlier else 3650
            assert g["days_since_previous"] == days
            assert g["rejects_last_five"] == sum(e["results"] == "R" for e in earlier[-5:])
            assert g["label"] == (1.0 if r["results"] == "R" else 0.0)


def test_model_ranks_rejecting_items_first(spark, scratch_dir):
    # Made-up inspections: items of vendor V1 reject 60% of the time, items
    # of vendor V2 5%; the later period is held out.
    rng = random.Random(9)
    rows, seq = [], 0
    for vendor, rate in (("V1", 0.6), ("V2", 0.05)):
        for item in range(30):
            for k in range(20):
                seq += 1
                day = dt.date(2020, 1, 1) + dt.timedelta(days=k * 90 + item)
                rows.append((seq, f"{vendor}-{item}", vendor, "F", day, "R" if rng.random() < rate else "A"))
    deduped = spark.createDataFrame(
        rows, "src_seq long, item_key string, vendor string, product_family_key string, inspection_date date, results string"
    )
    scores, auc = K.reject_risk_scores(
        deduped, dt.date(2027, 1, 1), scratch_dir, K.RiskSettings(cutoff=dt.date(2023, 6, 1))
    )
    assert auc > 0.7
    ranked = [r["vendor"] for r in scores.orderBy(F.col("risk").desc()).collect()]
    assert ranked[:30].count("V1") >= 25
    assert scores.count() == 60


def test_reject_risk_scores_job_covers_every_dated_item(spark):
    d = tables("sf0.001")
    df = jobs.reject_risk_scores(spark, d)
    deduped = jobs.dedup_inspections(spark, d).where(F.col("inspection_date").isNotNull())
    assert df.select("item_key").distinct().count() == df.count() == deduped.select("item_key").distinct().count()
    risks = [r["risk"] for r in df.collect()]
    assert all(0.0 <= x <= 1.0 for x in risks)
    assert risks == sorted(risks, reverse=True)


def test_training_rates_leave_out_the_row_itself(spark):
    # Made-up examples: one vendor with three rows, one with one row.
    rows = [("V1", "F", 1.0, "R"), ("V1", "F", 0.0, "A"), ("V1", "G", 0.0, "A"), ("V2", "G", 1.0, "R")]
    train = spark.createDataFrame(rows, "vendor string, product_family_key string, label double, results string")
    got = K.with_group_rates(train, train, K.RISK, leave_one_out=True).collect()
    base, w = 0.5, 10 * K.RISK.prior_weight
    for r in got:
        same = [x for x in rows if x[0] == r["vendor"]]
        rejects = sum(x[2] for x in same) - r["label"]
        assert r["vendor_reject_rate"] == pytest.approx((rejects + base * w) / (len(same) - 1 + w))


def test_chunked_operators_equal_plain_windows_over_many_chunks(spark, scratch_dir):
    # All columns are kept and written out, so that no side of a join can be pruned to a plan of its own.
    timeline = jobs.activity_timeline(spark, tables("sf0.1")).where("vendor is not null and inspection_date is not null")
    order = [F.col("inspection_date").asc(), F.col("src_seq").asc()]
    w = Window.partitionBy("vendor").orderBy(*order)
    before = F.coalesce(F.sum("id").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    timeline.withColumn("place", F.row_number().over(w)).withColumn("before", before).write.parquet(scratch_dir + "/plain")
    sums = running_sums_within(timeline, "vendor", order, month_chunk(), {"before": F.col("id")}, position="place")
    sums.write.parquet(scratch_dir + "/sums")
    places = positions_within(timeline, "vendor", order, month_chunk(), position="place")
    places.write.parquet(scratch_dir + "/places")
    plain = spark.read.parquet(scratch_dir + "/plain")
    for name in ("sums", "places"):
        got = spark.read.parquet(scratch_dir + "/" + name)
        assert got.count() == plain.count() > 100_000
        assert got.exceptAll(plain.select(got.columns)).isEmpty()


def test_every_dated_inspection_is_an_example(spark):
    deduped = jobs.dedup_inspections(spark, tables("sf0.1"))
    assert K.item_history_features(deduped).count() == deduped.where("inspection_date is not null").count()


def test_features_do_not_depend_on_how_an_item_is_cut(spark, monkeypatch):
    # Made-up inspections of two items; parts of six rows have borders within both.
    day = dt.date(2024, 1, 1)
    rows = [(i, f"item{i % 2}", "v", "f", day + dt.timedelta(days=i * i % 97), "R" if i % 3 else "A") for i in range(60)]
    deduped = spark.createDataFrame(
        rows, "src_seq long, item_key string, vendor string, product_family_key string, inspection_date date, results string"
    )
    whole = sorted(K.item_history_features(deduped).collect())
    monkeypatch.setattr(K, "PART", 6)
    cut = K.item_history_features(deduped)
    assert sorted(cut.collect()) == whole and len(whole) == 60
    assert cut._jdf.queryExecution().optimizedPlan().toString().count("Join ") == 1  # rows meet their item's sums only, not one another
