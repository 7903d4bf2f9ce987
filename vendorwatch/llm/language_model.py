r"""Language-model scores from a two-word model in a compact trie.

The model gives a word ``w`` after ``v`` the probability
``(c(v w) + WEIGHT p(w)) / (c(v) + WEIGHT)``, where ``p(w)`` is the add-one
estimate of single words. Its counts cover all training documents.

Model and texts are dealt out together by the later word ``w``: each shard
builds its part of the trie and scores the word pairs of all documents that
fall to it. ``c(v)`` is not needed there, because the denominators of a text
depend on single words only and are added where those words are. Very frequent
words are split further by the word before; their totals are known beforehand.
No task holds more than a shard, and shards do not grow with the corpus.

A trie part has two levels: words, and for each word the words before it, in
order. Pointers from the first level to the second rise steadily and are stored
in the Elias-Fano manner, two bits an entry. Probabilities are quantised to one
byte. The parts are flat arrays, so a stored part can be memory-mapped.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vendorwatch.llm.corpus import read_corpus
from vendorwatch.llm.staging import Stages
from vendorwatch.llm.text_hashes import mix, slices, text_bytes, word_hashes

SHARD = 3_000_000  # tokens that one task scores, about
LOOKED_UP = 1 << 19  # pairs that are looked up at a time
WEIGHT = 8.0  # how many observations the single-word estimate counts for
END = np.uint64(0x0123456789ABCDEF)  # stands for the end of a text, and for what precedes its first word
NO_ID = -(1 << 63)  # stands for a null document number while packed
PACKED = ("word", "before", "doc", "n", "row", "ids", "held")
SUMS = ("n_tokens", "n_known", "base_score", "score")
SUMMED = "part long, row binary, ids binary, held binary, sums binary"


@dataclass
class Trie:
    """Words before each word, with log10 of the smoothed count of the pair."""

    pointers: np.ndarray  # bits: for each word as many ones as it has children, then a zero
    before: np.ndarray  # uint32: the children's hashes, in order within a word
    codes: np.ndarray  # uint8: each child's place in ``levels``
    levels: np.ndarray  # float32: the 256 quantised values

    @classmethod
    def build(cls, children: np.ndarray, before: np.ndarray, values: np.ndarray) -> Trie:
        """``children``: how many each word has; the other two are in order of word, then child."""
        ends = np.cumsum(children) + np.arange(len(children))
        bits = np.ones(int(children.sum()) + len(children), np.uint8)
        bits[ends] = 0
        lo, hi = (float(values.min()), float(values.max())) if len(values) else (0.0, 0.0)
        levels = np.linspace(lo, hi, 256, dtype=np.float32)
        codes = np.rint((values - lo) * (255 / (hi - lo) if hi > lo else 0)).astype(np.uint8)
        return cls(np.packbits(bits), before.astype(np.uint32), codes, levels)

    def to_bytes(self) -> bytes:
        sizes = np.array([len(self.pointers), len(self.before)], np.int64)
        return b"".join(a.tobytes() for a in (sizes, self.levels, self.before, self.codes, self.pointers))

    @classmethod
    def from_buffer(cls, data: bytes | memoryview) -> Trie:
        """A trie over a buffer, such as a memory-mapped file, without copying it."""
        pointers, n = np.frombuffer(data, np.int64, 2)
        at = 16 + 1024
        return cls(
            np.frombuffer(data, np.uint8, pointers, at + 5 * n), np.frombuffer(data, np.uint32, n, at),
            np.frombuffer(data, np.uint8, n, at + 4 * n), np.frombuffer(data, np.float32, 256, 16),
        )

    @cached_property
    def children(self) -> np.ndarray:
        """Where each word's children begin. Ones before a word's zero are children, zeros are not."""
        ends = np.flatnonzero(np.unpackbits(self.pointers) == 0)
        return np.append(0, ends - np.arange(len(ends)))

    def find(self, word: np.ndarray, before: np.ndarray) -> np.ndarray:
        """The value of each pair (place of the word, hash of the word before), or nan."""
        lo, stop = self.children[word], self.children[word + 1]
        hi = stop.copy()
        while (open_ := lo < hi).any():  # the first child not below the one sought, within the word's own
            middle = (lo + hi) // 2
            below = open_ & (self.before[np.minimum(middle, len(self.before) - 1)] < before)
            lo = np.where(below, middle + 1, lo)
            hi = np.where(open_ & ~below, middle, hi)
        out = np.full(len(word), np.nan)
        hit = lo < stop
        hit[hit] = self.before[lo[hit]] == before[hit]
        out[hit] = self.levels[self.codes[lo[hit]]]
        return out


def _tokens(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words and text ends of a batch, and where each text begins."""
    words, first = word_hashes(*text_bytes(batch.column("text")))
    return np.insert(words, first[1:], END), first + np.arange(len(first))


def _count_words(documents: DataFrame) -> DataFrame:
    """(word, n) over all training documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (s for b in batches for s in slices(b, "text", 1 << 23)):
            word, n = np.unique(_tokens(batch)[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(n, pa.int64())], names=["word", "n"])

    counts = documents.where("not held_out").select("text").mapInArrow(run, "word long, n long")
    return counts.groupBy("word").agg(F.sum("n").alias("n"))


def _deal_out(documents: DataFrame, shards: int, hot: np.ndarray, parts: np.ndarray) -> DataFrame:
    """Word pairs of all documents, packed by shard. ``parts``: in how many each of the ``hot`` words is split."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 36
        for batch in (s for b in batches for s in slices(b, "text", 1 << 22)):
            word, first = _tokens(batch)
            before = np.append(END, word[:-1])
            doc = np.repeat(np.arange(batch.num_rows, dtype=np.uint64), np.diff(first))
            _, at, n = np.unique(mix(word + mix(before + mix(doc))), return_index=True, return_counts=True)
            word, before, doc = word[at], (before[at] >> np.uint64(32)).astype(np.uint32), doc[at].astype(np.uint32)
            place = np.minimum(np.searchsorted(hot, word), max(len(hot) - 1, 0))
            split = np.zeros(len(word), np.uint64)
            if len(hot):
                split = np.where(hot[place] == word, before % parts[place], 0).astype(np.uint64)
            shard = (mix(word + mix(split)) % np.uint64(shards)).astype(np.int32)
            order = np.lexsort((word, shard))
            cuts = np.flatnonzero(np.diff(shard[order], prepend=-1))
            ids = pc.fill_null(batch.column("doc_id"), NO_ID).to_numpy()
            held = batch.column("held_out").to_numpy(zero_copy_only=False).astype(bool)
            for part in np.split(order, cuts[1:]):
                docs, own = np.unique(doc[part], return_inverse=True)
                arrays = (word[part], before[part], own.astype(np.uint32), n[part].astype(np.uint32),
                          row + docs.astype(np.int64), ids[docs], held[docs])
                cells = [pa.array([a.tobytes()], pa.binary()) for a in arrays]
                at = [pa.array([shard[part[0]]], pa.int32()), pa.array([row], pa.int64())]
                yield pa.RecordBatch.from_arrays([*at, *cells], names=["shard", "part", *PACKED])
            row += batch.num_rows

    return documents.mapInArrow(run, f"shard int, part long, {', '.join(f'{c} binary' for c in PACKED)}")


def _score_shard(table: pa.Table, hot: np.ndarray, totals: np.ndarray, everything: float) -> pa.Table:
    """Build the shard's trie from its training pairs and sum up each document's share of the scores.

    The sums leave as they came, packed by the part of the corpus that their documents are from.
    """

    def column(name: str, kind: type) -> np.ndarray:
        return np.frombuffer(b"".join(table.column(name).to_pylist()), kind)

    docs = [len(x) // 8 for x in table.column("row").to_pylist()]
    pairs = [len(x) // 4 for x in table.column("doc").to_pylist()]
    held, parts = column("held", np.bool_), table.select(["part", "row", "ids", "held"])

    # Every pair's values are brought into order one after another, so that few of them exist twice.
    word, before = column("word", np.uint64), column("before", np.uint32)
    order = np.lexsort((before, word)).astype(np.int32)
    word, before, n = word[order], before[order], column("n", np.uint32)[order]
    doc = column("doc", np.uint32) + np.repeat(np.cumsum([0, *docs[:-1]], dtype=np.uint32), pairs)
    doc = doc[order]
    del table, order

    new_word = np.append(True, word[1:] != word[:-1])
    first = np.flatnonzero(new_word | np.append(True, before[1:] != before[:-1]))
    starts = np.flatnonzero(new_word)
    words = word[starts]
    del word
    place = (np.cumsum(new_word, dtype=np.int32) - 1).astype(np.int32)
    train = np.where(held[doc], np.uint32(0), n)
    seen = np.add.reduceat(train, starts, dtype=np.int64)
    if len(hot):
        at = np.minimum(np.searchsorted(hot, words), len(hot) - 1)
        seen = np.where(hot[at] == words, totals[at], seen)
    single = WEIGHT * (seen + 1) / everything

    together = np.add.reduceat(train, first, dtype=np.int64)
    kept, together = first[together > 0], together[together > 0]
    trie = Trie.build(np.bincount(place[kept], minlength=len(starts)), before[kept], np.log10(together + single[place[kept]]))
    del train, first, together, kept

    sums = np.zeros((len(SUMS), len(held)))
    for lo in range(0, len(n), LOOKED_UP):
        part = slice(lo, lo + LOOKED_UP)
        at, times, own = place[part], n[part].astype(np.float64), doc[part]
        found = trie.find(at, before[part])
        value = np.where(np.isnan(found), np.log10(single[at]), found) - np.log10(seen[at] + WEIGHT)
        for k, each in enumerate((1, seen[at] > 0, np.log10(seen[at] + 1), value)):
            sums[k] += np.bincount(own, times * each, len(held))
    packed = [own.tobytes() for own in np.split(sums, np.cumsum(docs)[:-1], axis=1)]
    return parts.append_column("sums", pa.array(packed, pa.binary()))


def _add_up(table: pa.Table) -> pa.Table:
    """One row for each document of a part of the corpus, from what all shards say about it."""
    row, ids, held = (
        np.frombuffer(b"".join(table.column(name).to_pylist()), kind)
        for name, kind in (("row", np.int64), ("ids", np.int64), ("held", np.bool_))
    )
    sums = np.concatenate([np.frombuffer(x, np.float64).reshape(len(SUMS), -1) for x in table.column("sums").to_pylist()], axis=1)
    _, first, doc = np.unique(row, return_index=True, return_inverse=True)
    whole = {name: np.bincount(doc, own) for name, own in zip(SUMS, sums, strict=True)}
    return pa.table({"doc_id": ids[first], "held_out": held[first]} | whole)


def score_texts(documents: DataFrame, shard_tokens: int = SHARD) -> DataFrame:
    """Per row of ``documents`` its scores under a model of the rows that are not ``held_out``.

    Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens that the
    training texts hold), ``train_tokens``, ``base_score`` (single words) and
    ``score`` (the model), both sums of log10 probabilities. A null text is
    empty: its only token is its end. Repeated rows are scored each; further
    columns are ignored. Without training rows all words are unknown.
    """
    stages = Stages(documents.sparkSession, "score_texts")
    documents = documents.select("doc_id", "text", F.coalesce("held_out", F.lit(False)).alias("held_out"))
    counts = stages.write(_count_words(documents))
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    everything = float(total + distinct + 1)
    # At most eight words a shard can be this frequent.
    frequent = counts.where(F.col("n") * 8 >= shard_tokens).collect()
    order = np.argsort(np.array([r["word"] for r in frequent], np.int64).view(np.uint64))
    hot = np.array([r["word"] for r in frequent], np.int64).view(np.uint64)[order]
    totals = np.array([r["n"] for r in frequent], np.int64)[order]

    dealt = _deal_out(documents, 1 + total // shard_tokens, hot, (1 + 8 * totals // shard_tokens).astype(np.uint32))
    parts = dealt.groupBy("shard").applyInArrow(lambda table: _score_shard(table, hot, totals, everything), SUMMED)
    whole = parts.groupBy("part").applyInArrow(
        _add_up, f"doc_id long, held_out boolean, {', '.join(f'{name} double' for name in SUMS)}"
    )
    return whole.select(
        F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), "held_out", F.col("n_tokens").cast("long"),
        F.col("n_known").cast("long"), F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base_score") - F.col("n_tokens") * float(np.log10(everything))).alias("base_score"), "score",
    )


def document_scores(spark: SparkSession, tables_dir: str, fold: int = 2, folds: int = 7) -> DataFrame:
    """Scores of all stored documents, learned from those outside one fold of the document numbers."""
    fold_of = F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds
    documents = read_corpus(spark, tables_dir, "documents", "doc_id", "text")
    return score_texts(documents.withColumn("held_out", fold_of == fold))
