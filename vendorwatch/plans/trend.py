"""The audit over time: its lists at the end of every quarter, and how its judgement held.

A replay at many dates does not repeat the audit. De-duplication keeps the
earliest copy of an inspection, so what is kept never changes as time goes
on; a row only comes to be seen on its date and is pushed out of the newest
ones by later rows. Each row therefore has one span of quarters in which it
counts for a list. Summing where spans begin and end gives every list's
length at every quarter's end from a single pass.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vendorwatch.operators import EXEMPT, month_chunk, next_sums_within, recency_order, top_n, union_by_name
from vendorwatch.settings import AUDIT, AuditSettings


class Quarters:
    """``count`` consecutive quarters from the one that ends on ``first``, numbered from 0."""

    def __init__(self, first: dt.date = dt.date(2018, 3, 31), count: int = 36):
        self.first, self.count = first, count

    def seeing(self, date: str | Column) -> Column:
        """The first quarter whose end is not before ``date``; ``count`` if there is none, or no date."""
        since = F.year(date) * 4 + F.quarter(date) - (self.first.year * 4 + (self.first.month + 2) // 3)
        return F.greatest(F.lit(0), F.least(since, F.lit(self.count)))  # least passes over nulls

    def end(self, quarter: str) -> Column:
        return F.last_day(F.add_months(F.lit(self.first), F.col(quarter) * 3))


def _newest(timeline: DataFrame, key: str, n: int, q: Quarters) -> DataFrame:
    """The rows that are among the ``n`` newest of their ``key`` at some quarter's end.

    ``seen`` is the first such quarter, ``gone`` the first after them. Only
    the ``n`` newest rows of a quarter can be, so a key of any size brings few rows to the last window.
    """
    rows = top_n(timeline.withColumn("seen", q.seeing("inspection_date")), [key, "seen"], recency_order(), n)
    newer = Window.partitionBy(key).orderBy(*recency_order())
    return rows.withColumns(
        {"gone": q.seeing(F.lag("inspection_date", n).over(newer)), "newer": F.lag("inspection_date").over(newer)}
    )


def _list_lengths(
    report: str, spans: DataFrame, keys: Sequence[str], q: Quarters, at_least: int = 1, judged: int | None = None
) -> DataFrame:
    """(report, judge, quarter, until, entries): how many keys are listed, from one change to the next.

    A key is listed while ``at_least`` of its ``spans`` (seen, gone) are open. With
    ``judged``, its judge is 'N' from that many open spans on, and 'Y' below.
    """
    ends = F.array(
        F.struct(F.col("seen").alias("quarter"), F.lit(1).alias("change")),
        F.struct(F.col("gone").alias("quarter"), F.lit(-1).alias("change")),
    )
    changes = spans.where("seen < gone").select(*keys, F.inline(ends)).groupBy(*keys, "quarter").agg(F.sum("change").alias("change"))
    in_time = Window.partitionBy(*keys).orderBy("quarter")
    levels = changes.select(
        "quarter",
        F.coalesce(F.lead("quarter").over(in_time), F.lit(q.count)).alias("until"),
        F.sum("change").over(in_time).alias("open"),
    ).where((F.col("open") >= at_least) & (F.col("quarter") < F.col("until")))
    judge = F.when(F.col("open") >= judged, "N").otherwise("Y") if judged else F.lit(None).cast("string")
    return levels.groupBy(F.lit(report).alias("report"), judge.alias("judge"), "quarter", "until").agg(F.count(F.lit(1)).alias("entries"))


def audit_trend(timeline: DataFrame, s: AuditSettings = AUDIT, q: Quarters | None = None) -> DataFrame:
    """The lengths of the six inspection-priority lists at every quarter's end.

    ``timeline`` is the activity timeline of all dated history rows.
    """
    q = q or Quarters()
    inspected = timeline.where(F.col("branch") < EXEMPT)
    items = _newest(inspected, "item_key", s.last_n, q)
    families = _newest(inspected, "product_family_key", s.last_n, q)
    passed = F.col("results") == "A"

    # Overdue: idle since a vendor's newest row, or a long gap behind one of the newest rows.
    recent = _newest(timeline.where("vendor is not null"), "vendor", s.last_n - 1, q)
    idle = F.struct(q.seeing(F.date_add("inspection_date", s.gap_days + 1)).alias("seen"), q.seeing("newer").alias("gone"))
    long_gap = F.datediff("newer", "inspection_date") > s.gap_days
    resumed = F.when(long_gap, F.struct(q.seeing("newer").alias("seen"), F.col("gone")))
    overdue = recent.select("vendor", F.explode(F.array(idle, resumed)).alias("span")).select("vendor", "span.*")

    pair = ["vendor", "item_number"]
    counted = inspected.where("vendor is not null").select(
        *pair, q.seeing("inspection_date").alias("seen"), q.seeing(F.date_add("inspection_date", s.lookback_days)).alias("gone")
    )
    newest = timeline.dropna(subset=pair).groupBy(*pair, q.seeing("inspection_date").alias("quarter")).agg(F.max("inspection_date").alias("date"))
    following = F.lead("quarter").over(Window.partitionBy(*pair).orderBy("quarter"))
    stale = newest.select(
        *pair, q.seeing(F.date_add("date", s.stale_days + 1)).alias("seen"), F.coalesce(following, F.lit(q.count)).alias("gone")
    )
    functional = items.where(F.col("reject_code") == s.reject_code)
    if s.excluded_item_keys:
        functional = functional.where(~F.col("item_key").isin(*s.excluded_item_keys))
    lengths = union_by_name(
        _list_lengths("items", items.where(passed), ["item_key"], q, judged=s.last_n),
        _list_lengths("product_family", families.where(passed), ["product_family_key"], q, judged=s.last_n),
        _list_lengths("rek_key", functional, ["item_key"], q),
        _list_lengths("overdue", overdue, ["vendor"], q),
        _list_lengths("unNewItem", counted, pair, q, at_least=s.last_n),
        _list_lengths("overdue_6month", stale, pair, q),
    )
    each = lengths.withColumn("quarter", F.explode(F.sequence("quarter", F.col("until") - 1)))
    totals = each.groupBy("quarter", "report", "judge").agg(F.sum("entries").alias("entries"))
    return totals.select(q.end("quarter").alias("as_of"), "report", "judge", "entries")


def judge_backtest(deduped: DataFrame, s: AuditSettings = AUDIT) -> DataFrame:
    """How inspections turned out, by year and by what the item was judged before them.

    The judgement before an inspection follows from the ``last_n`` next older ones of the item.
    """
    rows = deduped.select("item_key", "inspection_date", "branch", "id", "src_seq", "results")
    passes = {"passes": F.when(F.col("results") == "A", 1).otherwise(0)}
    rows = next_sums_within(rows, "item_key", recency_order(), month_chunk(newest_first=True), passes, s.last_n)
    judge = F.when(F.col("passes") >= s.last_n, "N").when(F.col("passes") > 0, "Y")
    counts = rows.groupBy(F.year("inspection_date").alias("year"), judge.alias("judge_before")).agg(
        F.count(F.lit(1)).alias("inspections"), F.count(F.when(F.col("results") == "R", 1)).alias("rejects")
    )
    return counts.withColumn("reject_rate", F.col("rejects") / F.col("inspections"))
