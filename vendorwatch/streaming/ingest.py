"""Streaming ingest: export rows and workbook rows processed as they arrive.

Each job keeps what it has seen in a ``BatchStore`` (one partition per
batch) so that a later batch can recognise copies of rows that arrived
earlier, and writes its output per batch, so replays replace instead of add.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vendorwatch.plans import ingest as G
from vendorwatch.schemas import INSPECTION_STATUS, PARSED_STATUS, SHEET_ROWS
from vendorwatch.settings import INGEST, IngestSettings
from vendorwatch.sources.workbooks import HEADER_ROW, parse_status_rows
from vendorwatch.streaming.runner import BatchStore, run_until_caught_up, write_once

ROW_KEY = ["file_name", "row_number"]


def _schema_of(spark: SparkSession, df_fn, *inputs) -> object:
    """The output schema of a DataFrame function, found by applying it to empty inputs."""
    empties = [spark.createDataFrame([], schema) for schema in inputs]
    return df_fn(*empties).schema


# ---------------------------------------------------------------- validation


def status_validation_stream(stream: DataFrame, out_dir: str) -> DataFrame:
    """Quarantine arriving export rows that cannot become canonical inspections.

    Every batch's bad rows, with their reasons, are written to
    ``<out_dir>/quarantine/batch_id=<n>``; each arriving row is checked on
    its own, so copies are quarantined once per arrival. Returns the whole
    quarantine after catching up.
    """
    spark = stream.sparkSession
    schema = _schema_of(spark, lambda s: G.status_validation(s)[0], INSPECTION_STATUS)
    quarantine = BatchStore(spark, os.path.join(out_dir, "quarantine"), schema)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        bad, _ = G.status_validation(batch)
        quarantine.write(bad, batch_id)

    run_until_caught_up(stream, on_batch, out_dir, "status_validation")
    return quarantine.everything()


# ---------------------------------------------------------------- new inspections


def new_inspections_stream(
    stream: DataFrame,
    ncmr: DataFrame,
    history: DataFrame,
    offline: DataFrame,
    out_dir: str,
    s: IngestSettings = INGEST,
) -> DataFrame:
    """The ingest over arriving export rows, appending canonical inspections.

    The live defect reports and the already-loaded inspection numbers are
    fixed at the first start (``<out_dir>/static``), so restarts and later
    batches judge rows against the same state. An eligible export row that
    equals one from an earlier batch is dropped (copies count once, as in
    the batch ingest); only earlier rows sharing an inspection number with
    the batch reach the comparison's shuffle; the store itself is only
    scanned. The offline list is appended once, with batch 0.
    Output: ``<out_dir>/rows/batch_id=<n>``.
    """
    spark = stream.sparkSession
    static = os.path.join(out_dir, "static")
    clean = write_once(G.clean_ncmr(ncmr, s), os.path.join(static, "clean_ncmr"))
    loaded = write_once(G.loaded_ids(history, s), os.path.join(static, "loaded_ids"))
    offline = write_once(offline, os.path.join(static, "offline"))

    eligible_schema = _schema_of(spark, lambda r: G.eligible_export(r, s), INSPECTION_STATUS)
    seen = BatchStore(spark, os.path.join(out_dir, "eligible"), eligible_schema)
    rows_schema = G.new_inspections(
        G.online_canonical(spark.createDataFrame([], INSPECTION_STATUS), clean, s), loaded, offline, s
    ).schema
    rows = BatchStore(spark, os.path.join(out_dir, "rows"), rows_schema)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        eligible = G.eligible_export(batch, s)
        numbers = eligible.select("inspection_number").distinct()
        earlier = seen.before(batch_id).join(numbers, "inspection_number", "left_semi")
        fresh = eligible.subtract(earlier)
        seen.write(fresh, batch_id)
        online = G.online_canonical(seen.batch(batch_id), clean, s)
        offline_rows = offline if batch_id == 0 else offline.where(F.lit(False))
        rows.write(G.new_inspections(online, loaded, offline_rows, s), batch_id)

    run_until_caught_up(stream, on_batch, out_dir, "new_inspections")
    return rows.everything()


# ---------------------------------------------------------------- workbooks


def parse_workbooks_stream(stream: DataFrame, out_dir: str, header_row: int = HEADER_ROW) -> DataFrame:
    """Parse workbook rows as they arrive, whatever order a file's rows come in.

    A data row is parsed once its file's header row has arrived: rows seen
    before the header wait in ``<out_dir>/seen`` and are parsed by the batch
    that brings the header. Copies of an already seen (file, row) are
    dropped. Output: ``<out_dir>/rows/batch_id=<n>``.
    """
    spark = stream.sparkSession
    seen = BatchStore(spark, os.path.join(out_dir, "seen"), SHEET_ROWS)
    rows = BatchStore(spark, os.path.join(out_dir, "rows"), PARSED_STATUS)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        files = batch.select("file_name").distinct()
        earlier = seen.before(batch_id).join(files, "file_name", "left_semi")
        fresh = batch.dropDuplicates(ROW_KEY).join(earlier.select(*ROW_KEY), ROW_KEY, "left_anti")
        seen.write(fresh, batch_id)
        now = seen.batch(batch_id)
        headers = seen.upto(batch_id).where(F.col("row_number") == header_row)
        new_headers = now.where(F.col("row_number") == header_row).select("file_name")
        data_now = now.where(F.col("row_number") > header_row).join(
            headers.select("file_name"), "file_name", "left_semi"
        )
        data_held = (
            seen.before(batch_id).where(F.col("row_number") > header_row).join(new_headers, "file_name", "left_semi")
        )
        ready = data_now.unionByName(data_held)
        needed = headers.join(ready.select("file_name").distinct(), "file_name", "left_semi")
        rows.write(parse_status_rows(ready.unionByName(needed), header_row), batch_id)

    run_until_caught_up(stream, on_batch, out_dir, "parse_workbooks")
    return rows.everything()
