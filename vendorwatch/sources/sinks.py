"""Table sinks: a single result table and a named set of report tables.

Each write replaces the previous output of the same name; a set is replaced
as a whole. Writes go through Spark's file committer, so a failed or retried
task never leaves partial files in the final location.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession


def write_table(df: DataFrame, path: str, fmt: str = "parquet") -> str:
    """Write ``df`` to ``path``, replacing what was there. ``fmt`` is parquet or csv."""
    w = df.write.mode("overwrite")
    if fmt == "csv":
        w.option("header", True).csv(path)
    else:
        w.format(fmt).save(path)
    return path


def _sets(spark: SparkSession, root: str):
    """The file system under ``root``, the folder of its commit markers, and the newest commit (0: none)."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    folder = hadoop.Path(root, "_commits")
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [status.getPath().getName() for status in files.listStatus(folder)] if files.exists(folder) else []
    return files, folder, max((int(name) for name in names if name.isdigit()), default=0)


def _set_path(root: str, commit: int, name: str) -> str:
    return os.path.join(root, f"set={commit % 2}", name)


def write_report_set(reports: Mapping[str, DataFrame], root: str) -> dict[str, DataFrame]:
    """Write named reports as one set that replaces the previous one, and return them as written.

    Sets take turns in two folders under ``root``. A set counts once its
    marker file is there, which is created in one step after the last
    report. Until then, and after a stop halfway, ``read_report_set`` gives
    the whole previous set. Its files stay until the set after the next
    replaces them, so readers can finish.
    """
    spark = next(iter(reports.values())).sparkSession
    files, folder, newest = _sets(spark, root)
    for name, df in reports.items():
        write_table(df, _set_path(root, newest + 1, name))
    files.mkdirs(folder)
    files.createNewFile(folder.suffix(f"/{newest + 1}"))
    return read_report_set(spark, root, reports)


def read_report_set(spark: SparkSession, root: str, names: Iterable[str]) -> dict[str, DataFrame]:
    """The reports of the newest complete set under ``root``; none before the first."""
    _, _, newest = _sets(spark, root)
    return {name: spark.read.parquet(_set_path(root, newest, name)) for name in names} if newest else {}


def stage(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` as Parquet and return it read back.

    Cuts the lineage at a shared, durable point: later stages that reuse the
    result read it instead of recomputing it, and a lost executor costs a
    re-read rather than a re-run of everything before. Unlike an eager RDD
    checkpoint, the plan runs once and the copy is columnar.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
