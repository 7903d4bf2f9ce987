"""Streaming jobs end where their batch counterparts end, however the rows
are cut into arriving files, and a restart resumes without losing or
repeating rows.

Arriving files are written to a landing folder with increasing modification
times; each run works off what is there, and the next run, given the same
output folder, resumes after the last committed batch.
"""

from __future__ import annotations

import os
import random
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from table_rows import rows_of_duckdb, rows_of_spark, tables
from vendorwatch import jobs
from vendorwatch.plans import audit as A
from vendorwatch.plans import sql_statement


class Landing:
    """A folder that receives a table's rows as a sequence of Parquet files."""

    def __init__(self):
        self.dir = tempfile.mkdtemp(prefix="vw-landing-")
        self.count = 0

    def add(self, table: pa.Table) -> None:
        path = os.path.join(self.dir, f"part-{self.count:04d}.parquet")
        pq.write_table(table, path)
        os.utime(path, (1_000_000 + self.count, 1_000_000 + self.count))
        self.count += 1


def _pieces(table: pa.Table, n: int) -> list[pa.Table]:
    size = -(-table.num_rows // n)
    return [table.slice(i * size, size) for i in range(n) if i * size < table.num_rows]


def _history(folder: str) -> pa.Table:
    t = pq.read_table(os.path.join(tables(folder), "inspection_history.parquet"))
    return t.sort_by("src_seq")


def _run_in_two_parts(run, pieces, split_at):
    """Run over the first pieces, then add the rest and run again (a restart)."""
    landing = Landing()
    out = tempfile.mkdtemp(prefix="vw-stream-out-")
    for p in pieces[:split_at]:
        landing.add(p)
    run(landing.dir, out)
    for p in pieces[split_at:]:
        landing.add(p)
    return run(landing.dir, out)


def _same(a, b):
    assert a.columns == b.columns
    assert rows_of_spark(a) == rows_of_spark(b)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_item_status_stream_equals_batch(spark, folder):
    d = tables(folder)
    pieces = _pieces(_history(folder), 5)

    def run(source, out):
        return jobs.stream_item_status(spark, d, out_dir=out, source=source, max_files=2)

    _same(_run_in_two_parts(run, pieces, 2), jobs.item_status(spark, d))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_vendor_last_seen_stream_any_order(spark, folder):
    d = tables(folder)
    rows = _history(folder)
    order = list(range(rows.num_rows))
    random.Random(7).shuffle(order)
    pieces = _pieces(rows.take(order), 4)

    def run(source, out):
        return jobs.stream_vendor_last_seen(spark, d, out_dir=out, source=source, max_files=1)

    _same(_run_in_two_parts(run, pieces, 1), jobs.vendor_last_activity(spark, d))


@pytest.mark.parametrize("folder", ["odd"])
def test_audit_status_stream_equals_batch(spark, folder, scratch_dir):
    d = tables(folder)
    pieces = _pieces(_history(folder), 3)

    def run(source, out):
        return jobs.stream_audit_status(spark, d, out_dir=out, source=source, max_files=1)

    _same(_run_in_two_parts(run, pieces, 1), jobs.audit_status(spark, d, out_dir=scratch_dir))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_vendor_monthly_results_stream_independent_of_batches(spark, folder):
    d = tables(folder)
    cols, expected = rows_of_duckdb(sql_statement("stream_vendor_monthly_results"), d)
    pieces = _pieces(_history(folder), 6)

    def run(source, out):
        return jobs.stream_vendor_monthly_results(spark, d, out_dir=out, source=source, max_files=2)

    got = _run_in_two_parts(run, pieces, 3)
    assert got.columns == cols
    assert rows_of_spark(got) == expected


def test_prefix_max_before_matches_running_maximum(spark):
    from vendorwatch.streaming.history import prefix_max_before

    rng = random.Random(3)
    data = [(i * 3 + rng.randint(0, 2), rng.choice([None, rng.randint(0, 100)])) for i in range(500)]
    df = spark.createDataFrame(data, "o long, v int")
    got = {r["o"]: r["m"] for r in prefix_max_before(df, "o", "v", "m", 7).collect()}
    best, expected = None, {}
    for o, v in sorted(data):
        expected[o] = best
        if v is not None:
            best = v if best is None else max(best, v)
    assert got == expected


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_new_inspections_stream_counts_copies_once(spark, folder, scratch_dir):
    d = tables(folder)
    status = pq.read_table(os.path.join(d, "inspection_status.parquet"))
    pieces = _pieces(status, 3)
    pieces.append(status.slice(0, min(25, status.num_rows)))  # copies of rows already arrived

    def run(source, out):
        return jobs.stream_new_inspections(spark, d, out_dir=out, source=source, max_files=1)

    _same(_run_in_two_parts(run, pieces, 2), jobs.new_inspections(spark, d, out_dir=scratch_dir))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_status_validation_stream_keeps_repeats(spark, folder, scratch_dir):
    d = tables(folder)
    status = pq.read_table(os.path.join(d, "inspection_status.parquet"))
    pieces = _pieces(status, 3)

    def run(source, out):
        return jobs.stream_status_validation(spark, d, out_dir=out, source=source, max_files=1)

    _same(_run_in_two_parts(run, pieces, 1), jobs.status_validation(spark, d, out_dir=scratch_dir))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_parse_workbooks_stream_rows_in_any_order(spark, folder):
    d = tables(folder)
    rows = pq.read_table(os.path.join(d, "sheet_rows.parquet"))
    order = list(range(rows.num_rows))
    random.Random(11).shuffle(order)
    # Headers last, so every data row waits for its header.
    headers = [i for i in order if rows["row_number"][i].as_py() == 6]
    order = [i for i in order if rows["row_number"][i].as_py() != 6] + headers
    shuffled = rows.take(order)
    pieces = _pieces(shuffled, 4) + [shuffled.slice(0, min(10, shuffled.num_rows))]

    def run(source, out):
        return jobs.stream_parse_workbooks(spark, d, out_dir=out, source=source, max_files=1)

    _same(_run_in_two_parts(run, pieces, 2), jobs.parse_status_workbooks(spark, d))


class _Crash(RuntimeError):
    pass


def _crash_once(monkeypatch, module, name, after_calls):
    """Make ``module.name`` raise on its ``after_calls``-th call, once: a job
    stopped halfway through a batch, after part of the batch's writes."""
    original = getattr(module, name)
    calls = {"n": 0}

    def wrapped(*args, **kwargs):
        calls["n"] += 1
        if calls["n"] == after_calls:
            raise _Crash("stopped for the test")
        return original(*args, **kwargs)

    monkeypatch.setattr(module, name, wrapped)
    return original


@pytest.mark.parametrize("folder", ["odd"])
def test_new_inspections_stream_survives_a_stop_mid_batch(spark, folder, scratch_dir, monkeypatch):
    from vendorwatch.streaming import ingest as SI

    d = tables(folder)
    status = pq.read_table(os.path.join(d, "inspection_status.parquet"))
    landing = Landing()
    for p in _pieces(status, 3) + [status.slice(0, 25)]:
        landing.add(p)
    out = tempfile.mkdtemp(prefix="vw-stream-out-")
    # The first call finds the output schema; the third, in the second batch,
    # stops it after recording its rows as seen and before writing its output.
    _crash_once(monkeypatch, SI.G, "new_inspections", 3)
    with pytest.raises(Exception):
        jobs.stream_new_inspections(spark, d, out_dir=out, source=landing.dir, max_files=1)
    monkeypatch.undo()
    got = jobs.stream_new_inspections(spark, d, out_dir=out, source=landing.dir, max_files=1)
    _same(got, jobs.new_inspections(spark, d, out_dir=scratch_dir))


@pytest.mark.parametrize("folder", ["odd"])
def test_item_status_stream_survives_a_stop_mid_batch(spark, folder, monkeypatch):
    from vendorwatch.streaming import history as SH

    d = tables(folder)
    landing = Landing()
    for p in _pieces(_history(folder), 4):
        landing.add(p)
    out = tempfile.mkdtemp(prefix="vw-stream-out-")
    # The third batch stops after storing its rows, before publishing the new judgement.
    _crash_once(monkeypatch, SH, "publish_version", 3)
    with pytest.raises(Exception):
        jobs.stream_item_status(spark, d, out_dir=out, source=landing.dir, max_files=1)
    monkeypatch.undo()
    got = jobs.stream_item_status(spark, d, out_dir=out, source=landing.dir, max_files=1)
    _same(got, jobs.item_status(spark, d))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_feed_stream_keeps_the_latest_delivery_however_it_is_cut(spark, folder):
    d = tables(folder)
    feed = pq.read_table(os.path.join(d, "inspection_feed.parquet")).sort_by("feed_seq")
    _, expected = rows_of_duckdb(sql_statement("stream_inspection_feed"), d)
    for parts, max_files in ((1, None), (7, 2)):

        def run(source, out):
            return jobs.stream_inspection_feed(spark, d, out_dir=out, source=source, max_files=max_files)

        assert rows_of_spark(_run_in_two_parts(run, _pieces(feed, parts), parts // 2 or 1)) == expected


def test_feed_batch_rewrites_only_the_buckets_it_touches(spark, scratch_dir):
    feed = pq.read_table(os.path.join(tables("sf0.001"), "inspection_feed.parquet")).sort_by("feed_seq")
    landing = Landing()
    landing.add(feed.slice(0, feed.num_rows - 1))
    jobs.stream_inspection_feed(spark, "", out_dir=scratch_dir, source=landing.dir)
    landing.add(feed.slice(feed.num_rows - 1))
    jobs.stream_inspection_feed(spark, "", out_dir=scratch_dir, source=landing.dir)
    written = [len([b for b in os.listdir(os.path.join(scratch_dir, "result", "rows", f"batch_id={n}")) if b.startswith("bucket=")]) for n in (0, 1)]
    assert written == [64, 1]


def test_feed_deliveries_of_one_inspection_are_counted_in_stretches(spark):
    from vendorwatch.schemas import INSPECTION_FEED
    from vendorwatch.streaming.feed import CURRENT, merge_deliveries

    rng = random.Random(4)
    results = [rng.choice(["PASS", "FAIL", None]) for _ in range(300)]
    blank = dict.fromkeys(INSPECTION_FEED.fieldNames())
    rows = [tuple((blank | {"feed_seq": i, "inspection_number": 1, "result": r}).values()) for i, r in enumerate(results)]
    current = spark.createDataFrame([], CURRENT)
    for part in (rows[:110], rows[110:]):
        current = merge_deliveries(current, spark.createDataFrame(part, INSPECTION_FEED), stretch=20)
    got = current.first()
    changes = sum(a != b for a, b in zip(results, results[1:]))
    assert (got.feed_seq, got.result, got.first_result, got.versions) == (299, results[-1], results[0], 1 + changes)


def test_the_first_batch_does_not_look_for_touched_vendors(spark, scratch_dir, monkeypatch):
    d = tables("sf0.001")
    monkeypatch.setattr(A, "rows_for_keys", lambda *_: pytest.fail("every vendor is new"))
    got = jobs.stream_vendor_last_seen(spark, d, out_dir=scratch_dir)
    assert rows_of_spark(got) == rows_of_spark(jobs.vendor_last_activity(spark, d))
