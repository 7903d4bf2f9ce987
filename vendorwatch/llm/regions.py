"""Join the members of overlapping regions into groups, through pivots instead of all pairs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vendorwatch.llm.components import connected_components
from vendorwatch.llm.staging import Stages

PIVOTS = 8  # members of a region that become pivots in the second round; 16 times as many in each later one
ROUNDING = 1e-12  # two distances that are equal as fractions may differ by this much


def shared_regions(members: DataFrame, within: float, stages: Stages) -> DataFrame:
    """Of (region, node, n), the regions that hold at least two nodes that may link, with their first ``pivot``.

    Sets of ``n`` elements link only with sets of about that size, so a member
    without another of about its size is left out of the region.
    Near copies share many regions, and most of those hold the same nodes. A
    region is therefore named by its nodes, so that equal ones become one.
    The pivot is the member that shares most regions with most others: the
    likeliest centre of a group of near copies.
    """
    here = Window.partitionBy("region")
    lo, hi = F.min("node").over(here), F.max("node").over(here)
    total = F.sum(F.shiftright(F.xxhash64("node"), 24)).over(here)  # 40 bits of each, so that the sum stays a long
    by_size = here.orderBy("n")
    least = 1 - within - ROUNDING
    like_last, like_next = F.lag("n").over(by_size) >= least * F.col("n"), F.col("n") >= least * F.lead("n").over(by_size)
    members = members.withColumns({"like_last": like_last, "like_next": like_next}).where("like_last or like_next")
    named = members.select("node", lo.alias("lo"), hi.alias("hi"), total.alias("total")).where("lo < hi")
    kept = stages.write(named.select(F.xxhash64("lo", "hi", "total").alias("region"), "node").distinct())
    kept = kept.withColumn("size", F.count("*").over(here))
    central = kept.groupBy("node").agg(F.sum("size").alias("weight"))
    pivots = (
        kept.join(central, "node")
        .groupBy("region")
        .agg(F.max(F.struct("weight", F.xxhash64("node"), "node"))["node"].alias("pivot"))
    )
    return stages.write(kept.select("region", "node").join(pivots, "region"))


def link_within_regions(
    members: DataFrame,
    marks: DataFrame,
    may_link: Callable[[str, str], F.Column],
    measure: Callable[[DataFrame], DataFrame],
    within: float,
    stages: Stages,
) -> DataFrame:
    """(node, component) for every node with a link to another member of one of its regions.

    ``members`` holds (region, node, pivot) and ``marks`` a (node, mark) for
    each node. ``measure`` adds the distance ``apart`` to the pairs (node,
    pivot) whose marks pass ``may_link``; others are surely too far apart. Two
    nodes link when they are at most ``within`` apart in a metric space.

    First every member is compared with its region's pivot. Members of one
    group need no comparison with one another. While a region holds several
    groups, members outside its largest one become pivots and are compared
    with the other groups. Pairs whose distances to the first pivot differ by
    more than ``within`` are skipped. The number of new
    pivots grows from round to round, so few rounds remain in any case.
    """
    pivot_marks = marks.toDF("pivot", "own_mark")
    pairs = members.where("node <> pivot").select("node", "pivot").distinct().join(marks, "node").join(pivot_marks, "pivot")
    first = stages.write(measure(pairs.where(may_link("mark", "own_mark")).select("node", "pivot")))
    limit = within + ROUNDING
    links = first.where(F.col("apart") <= limit).select(F.col("pivot").alias("a"), F.col("node").alias("b"))
    groups = connected_components(links, stages)
    left = members.join(first, ["node", "pivot"], "left").select(
        "region", "node", F.when(F.col("node") == F.col("pivot"), 0.0).otherwise(F.col("apart")).alias("apart")
    )
    done = members.select("region", F.col("pivot").alias("node")).distinct()
    pivots = PIVOTS
    while True:
        grouped = (
            left.select("region", "node", "apart")
            .join(groups, "node", "left")
            .withColumn("component", F.coalesce("component", "node"))
        )
        sizes = grouped.groupBy("region", "component").agg(F.count("*").alias("n"))
        main = sizes.groupBy("region").agg(
            F.max(F.struct("n", "component"))["component"].alias("main"), F.count("*").alias("groups")
        )
        before, left = left, stages.write(grouped.join(main.where("groups > 1").drop("groups"), "region"))
        stages.drop(before)
        place = F.row_number().over(Window.partitionBy("region").orderBy(F.xxhash64("node"), "node"))
        new = stages.write(
            left.where("component <> main")
            .join(done, ["region", "node"], "left_anti")
            .withColumn("place", place)
            .where(F.col("place") <= pivots)
            .select("region", F.col("node").alias("pivot"), F.col("apart").alias("pivot_apart"), F.col("component").alias("own"))
        )
        if new.isEmpty():
            return groups
        # Where a distance was not measured, the pair stays. Marks are compared while joining, so other pairs are never made.
        x, y = left.join(marks, "node"), new.join(pivot_marks, "pivot").withColumnRenamed("region", "place")
        alike = F.coalesce(F.abs(F.col("apart") - F.col("pivot_apart")) <= limit, F.lit(True))
        pairs = x.join(y, (F.col("region") == F.col("place")) & (F.col("component") != F.col("own")) & alike & may_link("mark", "own_mark"))
        pairs = pairs.select(F.least("node", "pivot").alias("node"), F.greatest("node", "pivot").alias("pivot")).distinct()
        found = stages.write(measure(pairs).where(F.col("apart") <= limit).select(F.col("node").alias("a"), F.col("pivot").alias("b")))
        done = done.unionByName(new.select("region", F.col("pivot").alias("node")))
        pivots *= 16
        if not found.isEmpty():
            links = links.unionByName(found)
            groups = connected_components(links, stages)


def link_all(
    members: DataFrame, may_link: Callable[[str, str], F.Column], measure: Callable[[DataFrame], DataFrame], within: float, stages: Stages
) -> DataFrame:
    """(node, component) of nodes with a link to another member of one of their regions. No link between components is left out.

    ``members`` holds (region, node, mark). Pairs whose marks pass ``may_link``
    and that ``measure`` finds at most ``within`` apart are linked.

    First every member is compared with one member of its region, the same in
    all regions that a group of near copies shares. That joins most groups,
    whose members then need no comparison with one another. Then every other
    pair of a region whose components differ is compared.
    """

    def linked(pairs: DataFrame) -> DataFrame:
        near = measure(stages.write(pairs.distinct())).where(F.col("apart") <= within + ROUNDING)
        return stages.write(near.select(F.col("node").alias("a"), F.col("pivot").alias("b")))

    drawn = F.min(F.struct(F.xxhash64("node"), "node", "mark")).over(Window.partitionBy("region"))
    centred = members.select("node", "mark", drawn.alias("drawn")).select("node", "mark", F.col("drawn.node").alias("pivot"), F.col("drawn.mark").alias("own"))
    links = linked(centred.where("node <> pivot").where(may_link("mark", "own")).select("node", "pivot"))
    groups = connected_components(links, stages)

    grouped = stages.write(members.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node")))
    sizes = grouped.groupBy("region", "component").agg(F.count("*").alias("n"))
    main = sizes.groupBy("region").agg(F.max(F.struct("n", "component"))["component"].alias("main"), F.count("*").alias("groups"))
    # Two members of a region's largest component need no comparison, so one of each pair is outside it.
    outside = grouped.join(main.where("groups > 1"), "region").where("component <> main")
    outside = outside.select("region", F.col("node").alias("pivot"), F.col("mark").alias("own"), F.col("component").alias("other"))
    rest = grouped.join(outside, (grouped["region"] == outside["region"]) & (F.col("component") != F.col("other")) & may_link("mark", "own"))
    more = linked(rest.select(F.least("node", "pivot").alias("node"), F.greatest("node", "pivot").alias("pivot")))
    return groups if more.isEmpty() else connected_components(links.unionByName(more), stages)
