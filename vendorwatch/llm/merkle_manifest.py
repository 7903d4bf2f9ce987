"""Merkle manifest of a dataset: one digest that vouches for every document, and a proof for each.

Documents are the leaves. Those of one source follow each other by
``doc_id``; runs of ``FANOUT`` neighbours are hashed together, level by
level, down to one digest a source, and the sources' digests likewise down to
the root. Whoever knows the root can check a single document with the digests
beside its path.

A leaf's place in its source is found without sorting the documents. Each
source keeps a compressed bitmap of its ids: words of 64 bits, of which only
those with a bit set exist. A directory of bit counts lies over the words,
each level covering ``CHILDREN`` entries of the one below. A place is what the
directory counts before the id's word, plus the bits before the id in its
word. Nodes are then grouped by place into arrays with a slot for each
neighbour, so no group grows with the data.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vendorwatch.llm.staging import Stages

FANOUT_BITS = 4  # 16 neighbours are hashed together
FANOUT = 1 << FANOUT_BITS
WORD_BITS = 6  # ids of one bitmap word: 64
CHILDREN_BITS = 10  # entries of the directory under one entry: 1,024

CONTENT = ("doc_id", "source", "lang", "n_chars", "text")


def _sha256(*parts: Column) -> Column:
    return F.sha2(F.concat(*parts), 256)


def leaf_digest(*values: Column | str) -> Column:
    """The digest of a row: each value preceded by its length in bytes, nulls told apart from all values."""
    texts = [(F.col(v) if isinstance(v, str) else v).cast("string") for v in values]
    return _sha256(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts))


def _joined(left: DataFrame, right: DataFrame, *keys: str) -> DataFrame:
    """Inner join on ``keys``, where null equals null; the keys of ``right`` are dropped."""
    renamed = right.withColumnsRenamed({k: f"_of_{k}" for k in keys})
    same = reduce(lambda a, b: a & b, (F.col(k).eqNullSafe(F.col(f"_of_{k}")) for k in keys))
    return left.join(renamed, same).drop(*(f"_of_{k}" for k in keys))


# ---------------------------------------------------------------- places


def _bit() -> Column:
    return F.coalesce(F.col("doc_id").bitwiseAND(F.lit((1 << WORD_BITS) - 1)), F.lit(0)).cast("int")


def _shifted(value: int, places: Column) -> Column:
    return F.call_function("shiftleft", F.lit(value).cast("long"), places)


def _bitmap_words(leaves: DataFrame) -> DataFrame:
    """(source, word, bits, again, n): each source's bitmap, with ids that several rows hold listed in ``again``."""
    ids = leaves.groupBy("source", "doc_id").agg(F.count(F.lit(1)).alias("n"))
    ids = ids.select("source", F.shiftright("doc_id", WORD_BITS).alias("word"), _bit().alias("bit"), "n")
    return ids.groupBy("source", "word").agg(
        F.bit_or(_shifted(1, F.col("bit"))).alias("bits"),
        F.collect_list(F.when(F.col("n") > 1, F.struct("bit", (F.col("n") - 1).alias("more")))).alias("again"),
        F.sum("n").alias("n"),
    )


def _with_directory(words: DataFrame, stages: Stages) -> DataFrame:
    """``words`` with ``before``, the leaves of the source under earlier words, and ``width``, those under all words.

    Every level counts within one parent entry only, so a source of any size is spread over many tasks.
    """
    low, high = words.agg(F.min("word"), F.max("word")).first()
    above = F.shiftright("entry", CHILDREN_BITS)
    levels = [words.withColumnRenamed("word", "entry")]
    while low is not None and (high - low) >> CHILDREN_BITS:
        low, high = low >> CHILDREN_BITS, high >> CHILDREN_BITS
        levels.append(stages.write(levels[-1].groupBy("source", above.alias("entry")).agg(F.sum("n").alias("n"))))
    siblings = Window.partitionBy("source", "above")
    earlier = siblings.orderBy(F.col("entry").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("n").over(earlier), F.lit(0))
    top = levels.pop().withColumn("above", F.lit(0))
    counted = top.withColumns({"before": before, "width": F.sum("n").over(siblings)})
    for level in reversed(levels):
        parents = counted.select("source", F.col("entry").alias("above"), F.col("before").alias("start"), "width")
        within = level.withColumn("above", above).withColumn("before", before)
        counted = _joined(within, parents, "source", "above").withColumn("before", F.col("start") + F.col("before"))
    return counted.withColumnRenamed("entry", "word")


def _placed(leaves: DataFrame, stages: Stages) -> DataFrame:
    """``leaves`` with ``at``, their place within their source from 0, and ``width``, the source's number of leaves.

    Rows that share a ``doc_id`` follow each other by their digests.
    """
    words = stages.write(_bitmap_words(leaves))
    places = _with_directory(words, stages).select("source", "word", "bits", "again", "before", "width")
    ranked = _joined(leaves.withColumn("word", F.shiftright("doc_id", WORD_BITS)), places, "source", "word")
    earlier = F.bit_count(F.col("bits").bitwiseAND(F.bitwise_not(_shifted(-1, _bit()))))
    more = F.aggregate("again", F.lit(0).cast("long"), lambda n, x: n + F.when(x.bit < _bit(), x.more).otherwise(0))
    ranked = ranked.withColumn("at", F.col("before") + earlier + more)
    if words.where("size(again) > 0").limit(1).count():
        repeated = F.exists("again", lambda x: x.bit == _bit())
        copy = F.row_number().over(Window.partitionBy("source", "doc_id").orderBy("digest")) - 1
        ranked = ranked.where(~repeated).unionByName(ranked.where(repeated).withColumn("at", F.col("at") + copy))
    return ranked.select(*leaves.columns, "at", "width")


# ---------------------------------------------------------------- levels


def _runs(nodes: DataFrame, *carried: str) -> DataFrame:
    """Nodes (source, at, width, digest) grouped into runs of neighbours, each with its own digest.

    ``width`` is the number of nodes that the source has on this level, ``n`` its number of runs. A single leaf keeps its digest.
    """
    slot = F.struct(F.col("at").bitwiseAND(F.lit(FANOUT - 1)).alias("slot"), "digest", *carried)
    runs = nodes.groupBy("source", F.shiftright("at", FANOUT_BITS).alias("at")).agg(
        F.first("width").alias("width"), F.array_sort(F.collect_list(slot)).alias("slots")
    )
    together = F.sha2(F.array_join("slots.digest", ""), 256)
    return runs.withColumns(
        {
            "digest": F.when(F.col("width") > 1, together).otherwise(F.col("slots")[0]["digest"]),
            "n": F.shiftright(F.col("width") + FANOUT - 1, FANOUT_BITS),
        }
    )


def _tree(leaves: DataFrame, stages: Stages, *carried: str) -> tuple[list[DataFrame], DataFrame]:
    """(the runs of every level, lowest first; each source's last digest as (source, digest))."""
    levels = [stages.write(_runs(leaves, *carried))]
    while levels[-1].where("n > 1").limit(1).count():
        nodes = levels[-1].where("n > 1").select("source", "at", F.col("n").alias("width"), "digest")
        levels.append(stages.write(_runs(nodes)))
    return levels, reduce(DataFrame.unionByName, [runs.where("n = 1").select("source", "digest") for runs in levels])


def _members(runs: DataFrame, *columns: str) -> DataFrame:
    """Every node of ``runs`` as ``node``, with its place ``at`` and its ``path``: its neighbours, then the run's path."""
    nodes = runs.select("source", "at", "width", "slots", "path", *columns, F.posexplode("slots").alias("i", "node"))
    before = F.array_join(F.slice("slots.digest", F.lit(1), F.col("i")), "")
    after = F.array_join(F.slice("slots.digest", F.col("i") + 2, F.lit(FANOUT)), "")
    beside = F.array(F.struct(before.alias("before"), after.alias("after")))
    return nodes.select(
        "source",
        (F.shiftleft("at", FANOUT_BITS) + F.col("i")).alias("at"),
        "node",
        F.when(F.col("width") > 1, F.concat(beside, "path")).otherwise(F.col("path")).alias("path"),
        *columns,
    )


def _with_paths(levels: list[DataFrame], above: DataFrame, *columns: str) -> DataFrame:
    """The nodes of the lowest level with all that lies beside their way to the root.

    ``above`` has that path, and ``columns``, for each source's last digest.
    """
    nodes = None
    for runs in reversed(levels):
        pathed = _joined(runs.where("n = 1"), above, "source")
        if nodes is not None:
            pathed = pathed.unionByName(_joined(runs.where("n > 1"), nodes.drop("node"), "source", "at"))
        nodes = _members(pathed, *columns)
    return nodes


def _numbered(tops: DataFrame, stages: Stages) -> DataFrame:
    """``tops`` with ``at``, each source's place by name from 0, null first."""
    by_name = F.col("source").asc_nulls_first()
    # Written at once: from then on a row's range is a stored value, which a lost task can't change.
    ranges = stages.write(tops.repartitionByRange(by_name).withColumn("range", F.spark_partition_id()))
    sizes = ranges.groupBy("range").agg(F.count(F.lit(1)).alias("size"))
    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select("range", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("before"))
    place = F.row_number().over(Window.partitionBy("range").orderBy(by_name)) - 1
    return ranges.withColumn("place", place).join(sizes, "range").select("source", "digest", (F.col("before") + F.col("place")).alias("at"))


def merkle_manifest(documents: DataFrame, *carried: str) -> DataFrame:
    """(doc_id, source, leaf, subroot, root, path, carried columns) of every row of ``documents``.

    ``path`` holds, from the leaf to the root, the digests before and after
    the row's own on each level: see ``root_from`` and ``path_digest``. Null
    ids and sources come first in their order. Rows with the same ``doc_id``
    in a source are a leaf each, in the order of their digests. Without rows
    the manifest is empty. Columns that are not named are ignored.
    """
    stages = Stages(documents.sparkSession, "merkle_manifest")
    more = F.struct(F.lit(0).alias("none"), *carried).alias("more")
    leaves = stages.write(documents.select("doc_id", "source", leaf_digest(*CONTENT).alias("digest"), more))
    levels, tops = _tree(_placed(leaves, stages), stages, "doc_id", "more")

    # The sources' digests are the leaves of one more tree.
    tops = stages.write(_numbered(tops, stages))
    one = F.lit(None).cast("string").alias("source")
    nodes = tops.select(one, "at", F.lit(tops.count()).alias("width"), "digest", F.col("source").alias("name"))
    upper, root = _tree(nodes, stages, "name")
    nothing = F.array().cast("array<struct<before: string, after: string>>").alias("path")
    sources = _with_paths(upper, root.select("source", F.col("digest").alias("root"), nothing), "root")
    sources = sources.select(F.col("node.name").alias("source"), F.col("node.digest").alias("subroot"), "root", "path")
    rows = _with_paths(levels, stages.write(sources), "subroot", "root")
    return rows.select(
        "node.doc_id", "source", F.col("node.digest").alias("leaf"), "subroot", "root", "path", *(F.col("node.more")[c].alias(c) for c in carried)
    )


# ---------------------------------------------------------------- proofs


def root_from(leaf: Column | str, path: Column | str = "path") -> Column:
    """The root that follows from a leaf and the digests beside its path; equal to ``root`` if the row is unaltered."""
    leaf = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(path, leaf, lambda digest, level: _sha256(level.before, digest, level.after))


def path_digest(path: Column | str = "path") -> Column:
    """One digest of all digests beside a path, from the leaf to the root."""
    return F.sha2(F.array_join(F.transform(path, lambda level: F.concat(level.before, level.after)), ""), 256)
