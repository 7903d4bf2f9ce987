"""N-gram Jaccard join: groups of documents whose word sequences are nearly the same.

A document is the set of its distinct word sequences (shingles). Two documents
link when the Jaccard distance of their sets is at most ``1 - percent/100``.
The join is exact and works in the metric space of sets:

1. Documents with equal sets become one class.
2. **Regions.** Whole sets of unrelated texts all lie at a distance near 1
   from one another, so a whole document as first pivot would separate nothing.
   The first pivots are therefore single shingles, and a set is the nearer to
   one the rarer it is: a set's own region is that of its rarest shingle. By
   the triangle inequality through the empty set, a linked set lacks at most a
   share of ``1 - percent/100`` of a set's shingles. So a set is replicated
   into the regions of that many further shingles, in order of rarity, and
   linked sets always meet. Passages that many texts share are common and come
   last, so they bring no unrelated texts together.
3. **Joining a region.** One member is its pivot document; every other member
   is compared with it. Members within the threshold are linked through it and
   need no comparison with one another. Those outside become pivots in turn.
   A pair is skipped when its distances to the first pivot differ by more
   than the threshold, or when short outlines of the two sets already do. This goes on until no region holds two groups that
   could still link.

A region of near copies thus costs a few comparisons per member, not one per
pair. Comparisons use 64-bit hashes of the shingles.

Rarity comes from a table of counters of fixed size, over all texts. Shingles
may share a counter: that can only make regions larger, since linked sets meet
under any common order.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vendorwatch.llm.corpus import read_corpus
from vendorwatch.llm.regions import link_within_regions, shared_regions
from vendorwatch.llm.staging import Stages
from vendorwatch.llm.text_hashes import mix, sequence_hashes, slices, text_bytes, word_hashes

COUNTER_BITS = 24  # 16 MB of counters, whatever the size of the corpus
PART = 1 << 16  # counters that travel together
OUTLINE_BITS = 1024

# The count that each one-byte code stands for: exact up to 15, then in steps of 9 % up to some 10^10.
_COUNTS = np.concatenate([np.arange(16), 16 * 2 ** (np.arange(240) / 8)])


def _sets(batch: pa.RecordBatch, words: int) -> Iterator[tuple[int, np.ndarray]]:
    """Row number and sorted distinct shingles of every text of the batch."""
    hashes, first = sequence_hashes(*word_hashes(*text_bytes(batch.column("text"))), words)
    for i in range(batch.num_rows):
        own = hashes[first[i] : first[i + 1]]
        own.sort()
        yield i, own[np.append(True, own[1:] != own[:-1])] if len(own) else own


def _rarity(documents: DataFrame, words: int, stages: Stages) -> np.ndarray:
    """For each of the ``2**COUNTER_BITS`` shares of all hashes, how many texts' shingles fall into it, as codes.

    Every task counts its own texts; the counts are then added up share by share.
    """
    size = 1 << COUNTER_BITS

    def rows(counters: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
        for part, own in counters.items():
            codes = (np.searchsorted(_COUNTS, own, side="right") - 1).astype(np.uint8)
            yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([codes.tobytes()])], names=["part", "codes"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = np.zeros(size, np.uint32)
        for batch in (s for b in batches for s in slices(b, "text")):
            held = [own >> np.uint64(64 - COUNTER_BITS) for _, own in _sets(batch, words)]
            shares, n = np.unique(np.concatenate(held), return_counts=True)
            counters[shares.astype(np.int64)] += n.astype(np.uint32)
        yield from rows({part: own for part, own in enumerate(counters.reshape(-1, PART)) if own.any()})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, codes in zip(batch.column("part").to_pylist(), batch.column("codes"), strict=True):
                own = counters.setdefault(part, np.zeros(PART))
                own += _COUNTS[np.frombuffer(codes.as_buffer(), np.uint8)]
        yield from rows(counters)

    schema = "part int, codes binary"
    added = stages.write(documents.select("text").mapInArrow(count, schema).repartition("part").mapInArrow(add, schema))
    codes = np.zeros((size // PART, PART), np.uint8)
    for row in added.toLocalIterator():
        codes[row["part"]] = np.frombuffer(row["codes"], np.uint8)
    return codes.reshape(-1)


def _regions(own: np.ndarray, rarity: np.ndarray, percent: int) -> np.ndarray:
    """Keys of the regions that a set belongs to: its rarest shingles, without those that no other set has."""
    n = len(own)
    if 100 * n < percent * (n + 1):  # so small a set links with equal ones only
        return own[:0]
    replicas = n + -percent * n // 100  # what a linked set may lack
    ranks = rarity[own >> np.uint64(64 - COUNTER_BITS)].astype(np.uint64) << np.uint64(56) | mix(own) >> np.uint64(8)
    nearest = np.partition(ranks, replicas)[: replicas + 1]
    return nearest[nearest >= np.uint64(2 << 56)]


def _hashed(documents: DataFrame, words: int, percent: int, stages: Stages) -> DataFrame:
    """Per document its set size, a 128-bit hash of its set, an outline of it, and its regions.

    The outline has a bit for each of 1,024 shares of all hashes: whether the set has an odd number there.
    """
    rarity = documents.sparkSession.sparkContext.broadcast(_rarity(documents, words, stages))
    schema = pa.schema(
        [("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("set_a", pa.int64()), ("set_b", pa.int64()),
         ("outline", pa.list_(pa.int64())), ("regions", pa.list_(pa.int64()))]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (s for b in batches for s in slices(b, "text")):
            n, a, b, outlines, regions = [], [], [], [], []
            for _, own in _sets(batch, words):
                n.append(len(own))
                a.append(mix(own).sum(dtype=np.uint64))
                b.append(mix(own ^ np.uint64(0x5851F42D4C957F2D)).sum(dtype=np.uint64))
                shares = (own % np.uint64(OUTLINE_BITS)).astype(np.int64)
                outlines.append(np.packbits(np.bincount(shares, minlength=OUTLINE_BITS) & 1).view(np.int64))
                regions.append(_regions(own, rarity.value, percent))
            ends = np.cumsum([0, *map(len, regions)])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n, pa.int64()), pa.array(np.array(a, np.uint64).view(np.int64)),
                 pa.array(np.array(b, np.uint64).view(np.int64)),
                 pa.array(outlines, pa.list_(pa.int64())),
                 pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(regions).view(np.int64)))],
                schema=schema,
            )

    return documents.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_shingles long, set_a long, set_b long, outline array<long>, regions array<long>"
    )


def _shingle_sets(documents: DataFrame, words: int) -> DataFrame:
    """(node, shingles): the sorted hashes as bytes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (s for b in batches for s in slices(b, "text")):
            sets = [own.tobytes() for _, own in _sets(batch, words)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sets, pa.binary())], names=["node", "shingles"]
            )

    return documents.select("doc_id", "text").mapInArrow(run, "node long, shingles binary")


def _may_link(within: float) -> Callable[[str, str], F.Column]:
    """Whether two marks (n, outline) differ by no more than those of linked sets.

    Every shingle that only one of two sets holds changes one bit, so sets
    differ in at least as many shingles as their outlines in bits.
    """

    def check(mark: str, other: str) -> F.Column:
        x, y = F.col(mark), F.col(other)
        most = F.floor(within * (x["n"] + y["n"]) / (2 - within) + 1e-6)
        changed = [F.bit_count(x["outline"][i].bitwiseXOR(y["outline"][i])) for i in range(OUTLINE_BITS // 64)]
        return (F.abs(x["n"] - y["n"]) <= most) & (sum(changed[1:], changed[0]) <= most)

    return check


def _distances(near: DataFrame, documents: DataFrame, words: int, stages: Stages) -> DataFrame:
    """Adds ``apart`` to pairs (node, pivot): the Jaccard distance of their sets, which are made for these documents only."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            apart = []
            for x, y in zip(batch.column("x"), batch.column("y"), strict=True):
                a, b = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
                a, b = (a, b) if len(a) <= len(b) else (b, a)
                at = np.searchsorted(b, a)
                same = int((b[np.minimum(at, len(b) - 1)] == a).sum()) if len(b) else 0
                union = len(a) + len(b) - same
                apart.append((union - same) / union if union else 0.0)
            yield pa.RecordBatch.from_arrays(
                [batch.column("node"), batch.column("pivot"), pa.array(apart, pa.float64())],
                names=["node", "pivot", "apart"],
            )

    # Written tables are known to be small or not, so few documents are looked up without shuffling all texts.
    nodes = stages.write(near.select(F.explode(F.array("node", "pivot")).alias("doc_id")).distinct())
    sets = stages.write(_shingle_sets(documents.join(nodes, "doc_id", "left_semi"), words).dropDuplicates(["node"]))
    pivots = near.select("pivot").distinct().join(sets.select(F.col("node").alias("pivot"), F.col("shingles").alias("y")), "pivot")
    both = near.join(sets.select("node", F.col("shingles").alias("x")), "node").join(pivots, "pivot")
    return both.select("node", "pivot", "x", "y").mapInArrow(run, "node long, pivot long, apart double")


def ngram_groups(documents: DataFrame, words: int = 3, percent: int = 90) -> DataFrame:
    """Per document: ``doc_id``, ``n_shingles`` and ``component_id``.

    ``component_id`` is the smallest ``doc_id`` reachable over links, the
    document's own included. Texts are lower-cased in A-Z; a text of fewer than
    ``words`` words is one shingle of them all. Null and wordless texts have
    the empty set and link with nothing. Rows that repeat a ``doc_id`` count as
    one document; a null ``doc_id`` stays alone with a null component. Further
    columns of ``documents`` are ignored; an empty table gives an empty result.
    """
    stages = Stages(documents.sparkSession, "ngram_groups")
    hashed = stages.write(_hashed(documents, words, percent, stages))
    classes = (
        hashed.where("n_shingles > 0 and doc_id is not null")
        .groupBy("set_a", "set_b")
        .agg(F.min("doc_id").alias("node"), F.max("doc_id").alias("last"))
    )
    classes = stages.write(classes)
    inside = (
        hashed.withColumnRenamed("doc_id", "node")
        .join(classes.select("set_a", "set_b", "node"), ["set_a", "set_b", "node"], "left_semi")
        .select("node", F.col("n_shingles").alias("n"), F.explode("regions").alias("region"))
    )
    within = (100 - percent) / 100
    members = shared_regions(inside, within, stages)
    nodes = members.select(F.col("node").alias("doc_id")).distinct()
    marks = hashed.join(nodes, "doc_id", "left_semi").select(
        F.col("doc_id").alias("node"), F.struct(F.col("n_shingles").alias("n"), "outline").alias("mark")
    )
    marks = stages.write(marks.dropDuplicates(["node"]))

    def measure(pairs: DataFrame) -> DataFrame:
        return _distances(stages.write(pairs), documents, words, stages)

    groups = link_within_regions(members, marks, _may_link(within), measure, within, stages)
    of_class = classes.join(groups, "node", "left").select(
        "set_a", "set_b", F.coalesce("component", "node").alias("component_id")
    )
    result = hashed.select("doc_id", "n_shingles", "set_a", "set_b").join(of_class, ["set_a", "set_b"], "left")
    alone = F.when(F.col("n_shingles") == 0, F.col("doc_id")).when(F.col("doc_id").isNotNull(), F.col("component_id"))
    result = stages.write(result.select("doc_id", "n_shingles", alone.alias("component_id")))
    stages.drop(hashed, members, marks)
    return result


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of stored documents that share 90 % of their three-word sequences."""
    return ngram_groups(read_corpus(spark, tables_dir, "documents", "doc_id", "text"))


def keep_one_of_each(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The documents without near copies: of each group only the one with the smallest ``doc_id`` stays."""
    groups = ngram_groups(documents, words, percent).where("component_id < doc_id")
    return documents.join(groups.select("doc_id").distinct(), "doc_id", "left_anti").select(documents.columns)
