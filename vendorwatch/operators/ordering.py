"""Ordering-based operators: recency order, keep-one-per-group, top-n, positions.

The stored tables have no row order, so every rule that picks a row names a
complete ordering ending in the unique ``src_seq``. Operators are written so a
single hot key (one vendor, or one group of copies holding a large share of
all rows) never lands whole in one task:

* ``keep_first`` keeps ``row_number() = 1``; Spark limits each group map-side
  before the shuffle (one row per group per map task crosses it).
* ``top_n`` uses a ``row_number() <= n`` filter, which Spark plans as a
  partial ``WindowGroupLimit`` before the shuffle and a final one after it.
* ``positions_within`` numbers every row of a group by splitting the sorted
  group into chunks and adding per-chunk offsets; ``running_sums_within``
  carries sums over earlier rows the same way, and ``next_sums_within`` sums
  over the next few. A row's chunk is a plain function of the row, so however
  often Spark evaluates it, it is the same.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Branch codes carried by de-duplicated inspections and the timeline.
ONLINE, OFFLINE, EXEMPT = 0, 1, 2


def recency_order(
    date: str = "inspection_date",
    branch: str = "branch",
    id_col: str = "id",
    seq: str = "src_seq",
) -> list[Column]:
    """Newest first: date descending (nulls last), branch ascending, then the
    inspection number descending (nulls last) for inspected rows only, then
    input order. Exempt rows (branch 2) fall back to input order."""
    return [
        F.col(date).desc_nulls_last(),
        F.col(branch).asc(),
        F.when(F.col(branch) < EXEMPT, F.col(id_col)).desc_nulls_last(),
        F.col(seq).asc(),
    ]


def recency_sort_key(
    date: str = "inspection_date",
    branch: str = "branch",
    id_col: str = "id",
    seq: str = "src_seq",
) -> list[Column]:
    """``recency_order`` as ascending sort-key fields, for ``min(struct(...))``
    aggregates that pick the newest row of a group."""
    d, b = F.col(date), F.col(branch)
    i = F.when(b < EXEMPT, F.col(id_col))
    return [
        F.when(d.isNull(), F.lit(1)).otherwise(F.lit(0)),
        -F.unix_date(d),
        b,
        F.when(i.isNull(), F.lit(1)).otherwise(F.lit(0)),
        -i,
        F.col(seq),
    ]


def smallest_first(c: str | Column) -> list[Column]:
    """Sort-key fields that order a value ascending with null before every value."""
    c = F.col(c) if isinstance(c, str) else c
    return [F.when(c.isNull(), F.lit(0)).otherwise(F.lit(1)), c]


def largest_first(c: str | Column) -> list[Column]:
    """Sort-key fields that order a numeric value descending, nulls last."""
    c = F.col(c) if isinstance(c, str) else c
    return [F.when(c.isNull(), F.lit(1)).otherwise(F.lit(0)), -c]


def month_chunk(date: str = "inspection_date", newest_first: bool = False) -> Column:
    """A row's month as a chunk number that rises in date order (or falls in
    time with ``newest_first``); rows without a date come last."""
    month = F.year(date) * 12 + F.month(date)
    return F.coalesce(-month if newest_first else month, F.lit(1 << 30))


def keep_first(df: DataFrame, keys: Sequence[str], sort_key: Sequence[Column]) -> DataFrame:
    """One row per group of ``keys`` (nulls grouped together): the row with the
    smallest ``sort_key`` tuple. The sort key must end in a unique column so
    the winner is determined.

    Written as ``row_number() = 1``, which Spark plans with a partial
    ``WindowGroupLimit`` before the shuffle: each map task forwards only its
    best row per group, so a group of millions of copies sends one candidate
    per task through the shuffle, and no row is packed into a struct.
    """
    w = Window.partitionBy(*keys).orderBy(*sort_key)
    return df.withColumn("_keep_rank", F.row_number().over(w)).where(F.col("_keep_rank") == 1).drop("_keep_rank")


def winners(df: DataFrame, keys: Sequence[str], sort_key: Sequence[Column], value: str) -> DataFrame:
    """Per group of ``keys``: the ``value`` of the row ``keep_first`` keeps, as ``kept_<value>``."""
    packed = F.struct(*[f.alias(f"k{i}") for i, f in enumerate(sort_key)], F.col(value).alias("v"))
    return df.groupBy(*keys).agg(F.min(packed)["v"].alias(f"kept_{value}"))


def top_n(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int, position: str = "position"
) -> DataFrame:
    """The first ``n`` rows of every group in ``order`` with their 1-based position.

    Exactly ``min(n, group size)`` rows per group even on ties, as long as
    ``order`` ends in a unique column.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(position, F.row_number().over(w)).where(F.col(position) <= n)


def positions_within(
    df: DataFrame,
    key: str,
    order: Sequence[Column],
    chunk: Column,
    previous: Sequence[str] = (),
    position: str = "position",
) -> DataFrame:
    """Number every row within its ``key`` group in ``order`` (1-based) and add,
    for each column in ``previous``, ``prev_<col>``: its value on the row one
    position earlier (null at position 1).

    ``chunk`` is a value of the row alone that never falls along ``order``. It
    cuts a hot key into contiguous chunks spread over many tasks. Each chunk
    is numbered locally; a small per-chunk summary (row count and last row)
    supplies the offset and the previous row across chunk borders.
    ``order`` must end in a unique column.
    """
    w_local = Window.partitionBy(key, "_chunk").orderBy(*order)
    chunked = df.withColumn("_chunk", chunk)
    local = chunked.withColumn("_local", F.row_number().over(w_local))
    for c in previous:
        local = local.withColumn(f"_lag_{c}", F.lag(c).over(w_local))

    summary = local.groupBy(key, "_chunk").agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.max_by(F.col(c), F.col("_local")).alias(f"_last_{c}") for c in previous],
    )
    w_chunks = Window.partitionBy(key).orderBy("_chunk")
    summary = summary.select(
        key,
        "_chunk",
        F.coalesce(
            F.sum("_n").over(w_chunks.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
        *[F.lag(f"_last_{c}").over(w_chunks).alias(f"_carry_{c}") for c in previous],
    )
    summary = summary.withColumnRenamed(key, "_skey").withColumnRenamed("_chunk", "_schunk")
    on = local[key].eqNullSafe(summary["_skey"]) & (local["_chunk"] == summary["_schunk"])
    out = local.join(summary, on, "inner").drop("_skey", "_schunk").withColumn(
        position, (F.col("_offset") + F.col("_local")).cast("int")
    )
    for c in previous:
        out = out.withColumn(
            f"prev_{c}",
            F.when(F.col("_local") == 1, F.col(f"_carry_{c}")).otherwise(F.col(f"_lag_{c}")),
        )
    drop = ["_chunk", "_local", "_offset"]
    drop += [f"_lag_{c}" for c in previous] + [f"_carry_{c}" for c in previous]
    return out.drop(*drop)


def running_sums_within(
    df: DataFrame,
    key: str,
    order: Sequence[Column],
    chunk: Column,
    sums: Mapping[str, Column],
    position: str = "position",
) -> DataFrame:
    """Add ``position`` (1-based, in ``order`` within ``key``) and, for each
    ``name: expr`` in ``sums``, ``name``: the sum of ``expr`` over the
    group's strictly earlier rows (0 at position 1).

    Like ``positions_within``, ``chunk`` splits a hot key into contiguous
    chunks; each chunk sums locally and a per-chunk total carries the sums of
    all earlier chunks of the key. A null key is a group of its own. ``order`` must end in a
    unique column.
    """
    w_local = Window.partitionBy(key, "_chunk").orderBy(*order)
    before = w_local.rowsBetween(Window.unboundedPreceding, -1)
    chunked = df.withColumn("_chunk", chunk)
    for name, expr in sums.items():
        chunked = chunked.withColumn(f"_v_{name}", expr)
    local = chunked.withColumn("_local", F.row_number().over(w_local))
    for name in sums:
        local = local.withColumn(f"_l_{name}", F.coalesce(F.sum(f"_v_{name}").over(before), F.lit(0)))

    totals = local.groupBy(key, "_chunk").agg(
        F.count(F.lit(1)).alias("_n"), *[F.sum(f"_v_{name}").alias(f"_t_{name}") for name in sums]
    )
    w_chunks = Window.partitionBy(key).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(
        key,
        "_chunk",
        F.coalesce(F.sum("_n").over(w_chunks), F.lit(0)).alias("_offset"),
        *[F.coalesce(F.sum(f"_t_{name}").over(w_chunks), F.lit(0)).alias(f"_c_{name}") for name in sums],
    )
    totals = totals.withColumnRenamed(key, "_skey").withColumnRenamed("_chunk", "_schunk")
    on = local[key].eqNullSafe(totals["_skey"]) & (local["_chunk"] == totals["_schunk"])
    out = local.join(totals, on, "inner").drop("_skey", "_schunk").withColumn(
        position, (F.col("_offset") + F.col("_local")).cast("int")
    )
    for name in sums:
        out = out.withColumn(name, F.col(f"_c_{name}") + F.col(f"_l_{name}"))
    drop = ["_chunk", "_local", "_offset"]
    drop += [f"_{p}_{name}" for name in sums for p in ("v", "l", "c")]
    return out.drop(*drop)


def next_sums_within(
    df: DataFrame, key: str, order: Sequence[Column], chunk: Column, sums: Mapping[str, Column], n: int
) -> DataFrame:
    """Add, for each ``name: expr`` in ``sums``, the sum of ``expr`` over the
    next ``n`` rows of the ``key`` group in ``order`` (0 for its last row).

    ``chunk`` splits a hot key into contiguous chunks. Rows with ``n``
    followers in their chunk get their sums there. The others need rows of
    later chunks, at most the first ``n`` of each; these few rows of every
    chunk meet in a second window. ``order`` must end in a unique column.
    """
    own = Window.partitionBy(key, "_chunk").orderBy(*order)
    following = own.rowsBetween(1, n)
    rows = df.withColumns({"_chunk": chunk, **{f"_v_{name}": expr for name, expr in sums.items()}})
    rows = rows.withColumns(
        {
            "_place": F.row_number().over(own),
            "_after": F.count(F.lit(1)).over(following),
            **{name: F.sum(f"_v_{name}").over(following) for name in sums},
        }
    )
    inner = (F.col("_after") == n) & (F.col("_place") > n)
    border = Window.partitionBy(key, "_inner").orderBy(*order).rowsBetween(1, n)
    rows = rows.withColumn("_inner", F.when(inner, F.col("_chunk")))
    for name in sums:
        across = F.when(F.col("_after") == n, F.col(name)).otherwise(F.sum(f"_v_{name}").over(border))
        rows = rows.withColumn(name, F.coalesce(across, F.lit(0)))
    return rows.drop("_chunk", "_place", "_after", "_inner", *[f"_v_{name}" for name in sums])
