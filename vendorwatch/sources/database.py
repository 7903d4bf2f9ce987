"""Read the stored inspection history from a relational database.

The history table can live in a database instead of Parquet. The read is a
partitioned JDBC scan: ``num_partitions`` tasks each fetch one range of a
numeric column, so the table is pulled in parallel rather than through one
connection. Only the input order and the twelve audit columns are selected,
and filters placed on the result are pushed into each range query.

URL, table and credentials come from the caller; nothing here names a site.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vendorwatch.schemas import AUDIT_COLUMNS, INSPECTION_HISTORY


def read_history_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    properties: Mapping[str, str],
    lower_bound: int,
    upper_bound: int,
    num_partitions: int,
    partition_column: str = "src_seq",
    columns: Mapping[str, str] | None = None,
) -> DataFrame:
    """The history's input order and audit columns from a database table.

    ``columns`` maps this library's column names to the table's when they
    differ. ``num_partitions`` connections read ranges of ``partition_column``
    at the same time. Bounds only spread the ranges; rows outside them are still read
    by the first and last task. Values are cast to the stored history types.
    """
    names = {c: c for c in ["src_seq", *AUDIT_COLUMNS]}
    names.update(columns or {})
    df = spark.read.jdbc(
        url,
        table,
        column=names.get(partition_column, partition_column),
        lowerBound=lower_bound,
        upperBound=upper_bound,
        numPartitions=num_partitions,
        properties=dict(properties),
    )
    types = {f.name: f.dataType for f in INSPECTION_HISTORY.fields}
    return df.select(*[F.col(names[c]).cast(types[c]).alias(c) for c in ["src_seq", *AUDIT_COLUMNS]])
