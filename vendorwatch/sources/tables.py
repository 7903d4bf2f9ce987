"""Read the stored and exported tables with explicit schemas.

A table lives at ``<tables_dir>/<name>.parquet`` (a file or a directory of
part files). Reading with the declared schema avoids an inference pass over
the data and pins types; Catalyst then prunes columns and pushes filters
into the Parquet scan for whatever the job actually uses.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from vendorwatch.schemas import AUDIT_COLUMNS, TABLE_SCHEMAS


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(
    spark: SparkSession,
    tables_dir: str,
    name: str,
    schema: T.StructType | None = None,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Read one table with its declared schema (or ``schema``), optionally projected."""
    df = spark.read.schema(schema or TABLE_SCHEMAS[name]).parquet(table_path(tables_dir, name))
    return df.select(*columns) if columns else df


def read_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "inspection_history")


def read_audit_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The history's input order plus the twelve columns the audit consumes."""
    return read_table(spark, tables_dir, "inspection_history", columns=["src_seq", *AUDIT_COLUMNS])


def read_product_family(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "product_family")


def read_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "inspection_status")


def read_ncmr(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "ncmr")


def read_offline(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "offline_inspections")


def read_sheet_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "sheet_rows")


def read_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "inspection_feed")
