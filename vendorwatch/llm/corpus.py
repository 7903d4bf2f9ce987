"""The stored corpus tables, read with explicit schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vendorwatch.sources.tables import read_table

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality long, toxic long",
    "benchmark": "item_id long, text string",
    "conversations": "conv_id long, turn long, role string, text string",
}


def read_corpus(spark: SparkSession, tables_dir: str, name: str, *columns: str) -> DataFrame:
    """The table ``name``, with only ``columns`` if any are given."""
    return read_table(spark, tables_dir, name, SCHEMAS[name], columns)
