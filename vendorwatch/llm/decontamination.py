r"""Benchmark decontamination: documents that hold passages of evaluation items.

1. **Windows.** The window size follows an item's length (``SIZES``), so that it
   fits into the item twice, less one word. Documents are cut into windows one
   after another, items at every word. So a document that holds an item has at
   least one window that is exactly a window of the item. Items of 15 words get
   smaller windows, because they are still similar enough with an outer word changed.
2. **Fingerprints.** A window's SimHash takes each bit from most of its words.
   Fingerprints at most 3 bits apart agree in at least one of four blocks of 16
   bits, so joining on the blocks finds every pair within that radius.
3. **Verification.** The document's words where the item would lie are compared
   with the item: the sum of the smaller over the sum of the greater counts of
   their five-word sequences must reach the asked similarity.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vendorwatch.llm.corpus import read_corpus
from vendorwatch.llm.staging import Stages

SIZES = {16: 8, 7: 4, 3: 2, 1: 1}  # words of an item from which windows have so many words
RADIUS = 3
BLOCKS = 4 << 16  # four places of 16 bits
BROADCAST_ROWS = 500_000  # rows of a few numbers (some 40 MB at most) up to which a table is sent to every task

WORDS = r"filter(split(lower(coalesce(text, '')), '[\\x20\\x09-\\x0D]+'), w -> w <> '')"


def _windows(size: int, step: int) -> Column:
    """The windows of ``size`` values of the array ``hashes`` that begin at every ``step``-th one."""
    cut = f"named_struct('size', {size}, 'start', i * {step}, 'window', slice(hashes, i * {step} + 1, {size}))"
    every = f"transform(sequence(0, (size(hashes) - {size}) div {step}), i -> {cut})"
    return F.expr(f"if(size(hashes) < {size}, array(), {every})")


def _fingerprint(windows: DataFrame, sizes: list[int]) -> DataFrame:
    """Replaces ``window`` by ``mark``: each bit is that of most of the window's hashes.

    The ones in each bit's column are counted for all 64 bits at once: ``c0``
    holds the counts' lowest binary digits, ``c1`` the next, and so on.
    """
    others = [c for c in windows.columns if c != "window"]
    digits = [f"c{k}" for k in range(max(sizes).bit_length())]
    df = windows.select("*", *(F.lit(0).cast("long").alias(c) for c in digits))
    for i in range(max(sizes)):
        carry: Column = F.coalesce(F.get("window", F.lit(i)), F.lit(0))
        new = []
        for c in digits:
            new.append(F.col(c).bitwiseXOR(carry).alias(c))
            carry = F.col(c).bitwiseAND(carry)
        df = df.select(*others, "window", *new)
    mark = F.lit(None).cast("long")
    for size in sizes:  # more than half: the top digit, or the next one with any lower one
        top = size.bit_length() - 1
        most, lower = F.col(digits[top]), F.lit(0).cast("long")
        for c in digits[: max(top - 1, 0)]:
            lower = lower.bitwiseOR(F.col(c))
        if top:
            most = most.bitwiseOR(F.col(digits[top - 1]).bitwiseAND(lower))
        mark = F.when(F.col("size") == size, most).otherwise(mark)
    # Exploding one value keeps later filters from being moved in front, where all these steps would be written out in full.
    return df.select(*others, F.explode(F.array(mark)).alias("mark"))


def _blocks() -> list[Column]:
    """The four blocks of a fingerprint, each with its place, as numbers below ``BLOCKS``."""
    return [F.shiftrightunsigned("mark", 16 * b).bitwiseAND(F.lit(65535)) + 65536 * b for b in range(4)]


def _known_blocks(marked: DataFrame) -> Column:
    """A bitmap of the blocks of all items, as an array of 64-bit numbers: 32 KB, however many items there are."""
    words = np.zeros(BLOCKS, np.uint8)
    words[[r[0] for r in marked.select("block").distinct().collect()]] = 1
    numbers = np.packbits(words, bitorder="little").view(np.int64)
    return F.split(F.lit(",".join(map(str, numbers))), ",").cast("array<long>")


def _similarity() -> Column:
    """Of word arrays ``part`` and ``item``: the weighted Jaccard similarity of their five-word sequences."""
    runs = "if(size({0}) <= 5, array(array_join({0}, ' ')), transform(sequence(1, size({0}) - 4), i -> array_join(slice({0}, i, 5), ' ')))"
    return F.expr(
        f"""transform(array(named_struct('x', {runs.format('part')}, 'y', {runs.format('item')})), s ->
            transform(array(aggregate(array_distinct(s.x), 0, (a, d) -> a + least(
                size(s.x) - size(array_remove(s.x, d)), size(s.y) - size(array_remove(s.y, d))))), both ->
                    both / (size(s.x) + size(s.y) - both))[0])[0]"""
    )


def contaminated(documents: DataFrame, benchmark: DataFrame, least: float = 0.8) -> DataFrame:
    """(doc_id, item_id, start, similarity): the best place, in words, of every item found in a document.

    Only documents that hold an item have rows. Null, empty and wordless texts
    and items match nothing, nor do rows without an id. Rows that repeat an id
    count as one; of equally good places the first is given. Further columns
    are ignored.
    """
    items = benchmark.where("item_id is not null").select("item_id", F.expr(WORDS).alias("item")).where("size(item) > 0")
    fits = "case {} end".format(" ".join(f"when size(item) >= {least} then {size}" for least, size in SIZES.items()))
    items = items.withColumn("size", F.expr(fits)).distinct()
    sizes = sorted(r["size"] for r in items.select("size").distinct().collect())
    if not sizes:
        return documents.sparkSession.createDataFrame([], "doc_id long, item_id long, start int, similarity double")
    own = items.select("item_id", "size", F.transform("item", lambda w: F.xxhash64(w)).alias("hashes"))
    own = [own.where(F.col("size") == n).select("item_id", F.inline(_windows(n, step=1))) for n in sizes]
    own = _fingerprint(reduce(DataFrame.unionByName, own), sizes).select(
        "item_id", F.col("size").alias("item_size"), F.col("start").alias("offset"), F.col("mark").alias("item_mark"),
        F.explode(F.array(*_blocks())).alias("block"),
    )
    stages = Stages(documents.sparkSession, "contaminated")
    own = stages.write(own)
    known = _known_blocks(own)
    if own.count() <= BROADCAST_ROWS:
        own = F.broadcast(own)

    def shared(block: Column) -> Column:
        return F.call_function("getbit", F.get(known, F.shiftright(block, 6)), block.bitwiseAND(F.lit(63)).cast("int")) == 1

    texts = documents.where("doc_id is not null").select("doc_id", "text")
    hashed = texts.select("doc_id", F.expr(f"transform({WORDS}, w -> xxhash64(w))").alias("hashes"))
    marked = _fingerprint(hashed.select("doc_id", F.inline(F.concat(*(_windows(n, step=n) for n in sizes)))), sizes)
    # Most windows share no block with any item; they are dropped before the others get a row for each block.
    near = (
        marked.where(reduce(Column.__or__, map(shared, _blocks())))
        .select("doc_id", "size", "start", "mark", F.explode(F.array(*_blocks())).alias("block"))
        .join(own, "block")
        .where((F.col("size") == F.col("item_size")) & (F.bit_count(F.col("mark").bitwiseXOR(F.col("item_mark"))) <= RADIUS))
        .select("doc_id", "item_id", (F.col("start") - F.col("offset")).alias("start"))
    )
    places = stages.write(near.distinct())
    if places.count() <= BROADCAST_ROWS:  # then no text has to be shuffled
        places = F.broadcast(places)
    places = texts.join(places, "doc_id").join(items.select("item_id", "item"), "item_id")
    part = F.slice(F.expr(WORDS), F.greatest("start", F.lit(0)) + 1, F.size("item") + F.least("start", F.lit(0)))
    return (
        places.where("size(item) + least(start, 0) > 0")
        .select("doc_id", "item_id", "start", "item", F.explode(F.array(part)).alias("part"))  # as above, worked out once
        # Each word that the part lacks breaks a sequence of its own, but for four at the end.
        .where(F.size(F.array_except("item", "part")) <= (1 - least) * (F.size("item") - 4) + 4)
        .withColumn("similarity", _similarity())
        .where(F.col("similarity") >= least)
        .groupBy("doc_id", "item_id")
        .agg(F.max(F.struct("similarity", -F.col("start"), "start")).alias("best"))
        .select("doc_id", "item_id", F.greatest("best.start", F.lit(0)).alias("start"), "best.similarity")
    )


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which stored documents hold which benchmark items."""
    return contaminated(read_corpus(spark, tables_dir, "documents", "doc_id", "text"), read_corpus(spark, tables_dir, "benchmark"))


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``documents`` without those that hold a benchmark item."""
    found = contaminated(documents, benchmark).select("doc_id").distinct()
    return documents.join(found, "doc_id", "left_anti").select(documents.columns)
