"""Relational operators: filters, joins, distinct rows, union, profile.

Thin, named wrappers over DataFrame methods that fix the null semantics the
jobs depend on (which filters keep nulls, which joins match null to null).
All are lazy and leave physical choices to Catalyst and adaptive execution:
joins carry no broadcast hint, so a side is broadcast only when its measured
size is under ``spark.sql.autoBroadcastJoinThreshold``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def filter_in_list(df: DataFrame, column: str, values: Iterable) -> DataFrame:
    """Keep rows whose value is in ``values``; null is dropped."""
    return df.where(F.col(column).isin(*list(values)))


def filter_incremental(
    df: DataFrame,
    start: dt.date,
    mark: int,
    flag: str = "re_inspection",
    date: str = "date",
    number: str = "inspection_number",
) -> DataFrame:
    """Keep rows that are not flagged 'Yes' (null flag kept), dated on or after
    ``start`` and numbered strictly above ``mark`` (null date or number dropped)."""
    return df.where(
        ~F.col(flag).eqNullSafe("Yes") & (F.col(date) >= F.lit(start)) & (F.col(number) > F.lit(mark))
    )


def filter_lookback(df: DataFrame, column: str, as_of: dt.date, days: int) -> DataFrame:
    """Keep rows dated strictly later than ``as_of - days``; null dates dropped."""
    return df.where(F.col(column) > F.date_sub(F.lit(as_of), days))


NULL_SHARES = 64  # parts that the rows without a key are dealt into


def join_null_safe(left: DataFrame, right: DataFrame, key: str, how: str = "left", shares: int = NULL_SHARES) -> DataFrame:
    """Join on one column where null matches null; the right side's key is dropped.

    Most rows of ``left`` may have no key. A hash of their other columns deals
    them into ``shares`` parts, and each part meets its own copy of the right
    side's rows without a key. So a shuffle spreads them over as many tasks,
    and every pair still arises once. A left join keeps unmatched rows once.
    """
    part = F.when(F.col(key).isNull(), F.pmod(F.xxhash64(*left.columns), F.lit(shares))).otherwise(0)
    parts = F.when(F.col(key).isNull(), F.sequence(F.lit(0), F.lit(shares - 1))).otherwise(F.array(F.lit(0)))
    dealt = left.withColumn("_part", part.cast("int"))
    copies = right.withColumn("_rpart", F.explode(parts)).withColumnRenamed(key, "_rkey")
    same = F.col(key).eqNullSafe(F.col("_rkey")) & (F.col("_part") == F.col("_rpart"))
    return dealt.join(copies, same, how).drop("_part", "_rpart", "_rkey")


def join_lookup(left: DataFrame, right: DataFrame, left_key: str, right_key: str) -> DataFrame:
    """Many-to-one left lookup on differently named keys; unmatched rows stay."""
    return left.join(right, left[left_key] == right[right_key], "left").drop(right[right_key])


def anti_join(left: DataFrame, keys: DataFrame, column: str) -> DataFrame:
    """Drop rows whose ``column`` appears in the one-column DataFrame ``keys``."""
    return left.join(keys, on=column, how="left_anti")


def distinct_rows(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per distinct combination of ``columns`` (all by default); nulls equal."""
    return df.dropDuplicates(list(columns)) if columns else df.distinct()


def union_by_name(*frames: DataFrame) -> DataFrame:
    """Bag union aligned by column name; columns missing on one side become null."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def profile_columns(df: DataFrame) -> DataFrame:
    """One row per column: name, Spark SQL type name, non-null count and row count.

    A single aggregation pass computes every count; the result is unpivoted.
    """
    fields = df.schema.fields
    counts = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count(F.col(f"`{f.name}`")).alias(f"_c{i}") for i, f in enumerate(fields)],
    )
    stacked = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(f.name).alias("column_name"),
                    F.lit(f.dataType.simpleString()).alias("data_type"),
                    F.col(f"_c{i}").alias("non_null"),
                    F.lit(i).alias("ordinal"),
                )
                for i, f in enumerate(fields)
            ]
        )
    )
    return counts.select(stacked.alias("p"), F.col("_rows").alias("rows")).select(
        "p.column_name", "p.data_type", "p.non_null", "rows"
    )


def flag_membership(df: DataFrame, members: DataFrame, keys: Sequence[str], flag: str) -> DataFrame:
    """Add a boolean ``flag``: whether the row's ``keys`` occur in ``members``.

    ``members`` is reduced to distinct keys first, so the join never fans out.
    """
    m = members.select(*keys).distinct().withColumn(flag, F.lit(True))
    return df.join(m, on=list(keys), how="left").withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))
