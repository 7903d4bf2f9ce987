"""Quality classifier: a small convolutional network over the bytes of whole texts, in numpy.

Learned filters of ``WIDTH`` bytes slide over a text. The text is covered by
chunks that overlap by ``WIDTH - 1`` bytes, so each filter position lies in
one chunk. A chunk keeps each filter's strongest answer; a text is described
by the mean, the greatest and the smallest of these over its chunks, and by
its length. A logistic layer turns that into one probability.

The network is fitted on a bounded sample of labelled texts; scoring runs on
every text, in parallel. Nothing but the text enters a score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vendorwatch.llm.corpus import read_corpus
from vendorwatch.llm.text_hashes import slices, text_bytes

WIDTH = 4  # bytes that a filter sees
CHUNK = 512  # filter positions pooled together
SAMPLE = 2000  # labelled texts the network is fitted on, at most


@dataclass
class Network:
    """Weights: per filter byte a row for each byte value, the filters' offsets, and the output layer."""

    filters: np.ndarray  # (WIDTH, 256, n)
    offset: np.ndarray  # (n,)
    out: np.ndarray  # (3 n + 1,)
    bias: float

    def scores(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """The probability of good quality of every text; an empty text gets that of a blank one."""
        n = np.diff(offsets)
        begins = offsets[:-1] + WIDTH * np.arange(len(n))
        padded = np.zeros(len(data) + WIDTH * len(n) + WIDTH, np.int32)
        padded[np.arange(len(data)) + np.repeat(WIDTH * np.arange(len(n)), n)] = data
        pairs = padded[:-1] * 256 + padded[1:]
        first, second = (
            (self.filters[k][:, None, :] + self.filters[k + 1][None, :, :]).reshape(65536, -1) for k in (0, 2)
        )
        chunks = -(-(n + 1) // CHUNK)
        of = np.repeat(np.arange(len(n)), chunks)
        within = np.arange(len(of)) - np.repeat(np.cumsum(chunks) - chunks, chunks)
        lo = begins[of] + CHUNK * within
        hi = np.minimum(lo + CHUNK, begins[of] + n[of] + 1)
        pooled = np.empty((len(of), first.shape[1]), np.float32)
        step = 256  # chunks answered at a time
        for i in range(0, len(of), step):
            a, b = lo[i : i + step], hi[i : i + step]
            answer = first[pairs[a[0] : b[-1]]]
            answer += second[pairs[a[0] + 2 : b[-1] + 2]]
            ends = np.stack([a, b], 1).ravel() - a[0]
            pooled[i : i + step] = np.maximum.reduceat(answer, ends[:-1], axis=0)[::2]
        pooled = np.maximum(pooled + self.offset, 0)
        at = np.cumsum(chunks) - chunks
        described = _describe(pooled, at, chunks, n)
        return 1 / (1 + np.exp(-(described @ self.out + self.bias)))


def _describe(pooled: np.ndarray, at: np.ndarray, chunks: np.ndarray, n: np.ndarray) -> np.ndarray:
    mean = np.add.reduceat(pooled, at, axis=0) / chunks[:, None]
    most, least = np.maximum.reduceat(pooled, at, axis=0), np.minimum.reduceat(pooled, at, axis=0)
    return np.concatenate([mean, most, least, np.log1p(n)[:, None] / 10], axis=1)


def fit_network(
    texts: list[bytes], good: np.ndarray, filters: int = 12, steps: int = 800, rate: float = 0.01, seed: int = 7
) -> Network:
    """Fit by stochastic gradient descent with Adam steps on the log loss."""
    rng = np.random.default_rng(seed)
    weights = [
        rng.normal(0, 0.3, (WIDTH, 256, filters)).astype(np.float32),
        np.zeros(filters, np.float32),
        np.zeros(3 * filters + 1, np.float32),
        np.zeros(1, np.float32),
    ]
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    done = 0
    while len(texts) and done < steps:
        order = rng.permutation(len(texts))
        for batch in np.array_split(order, max(1, len(order) // 32)):
            done += 1
            for w, g, m, v in zip(weights, _gradient(weights, [texts[i] for i in batch], good[batch]), first, second, strict=True):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                w -= rate * (m / (1 - 0.9**done)) / (np.sqrt(v / (1 - 0.999**done)) + 1e-8)
    return Network(weights[0], weights[1], weights[2], float(weights[3][0]))


def _gradient(weights: list[np.ndarray], texts: list[bytes], good: np.ndarray) -> list[np.ndarray]:
    table, offset, out, bias = weights
    n = np.array([len(t) for t in texts])
    chunks = -(-(n + 1) // CHUNK)
    at = np.cumsum(chunks) - chunks
    data = np.zeros((chunks.sum(), CHUNK + WIDTH - 1), np.uint8)
    used = np.zeros((chunks.sum(), CHUNK), bool)
    for t, a, k in zip(texts, at, chunks, strict=True):
        line = np.zeros(k * CHUNK + WIDTH - 1, np.uint8)
        line[: len(t)] = np.frombuffer(t, np.uint8)
        data[a : a + k] = np.lib.stride_tricks.sliding_window_view(line, CHUNK + WIDTH - 1)[::CHUNK]
        used[a : a + k].reshape(-1)[: len(t) + 1] = True
    answer = sum(table[k][data[:, k : k + CHUNK]] for k in range(WIDTH))
    answer[~used] = -np.inf
    place = answer.argmax(axis=1)
    raw = np.take_along_axis(answer, place[:, None, :], 1)[:, 0] + offset
    pooled = np.maximum(raw, 0)
    described = _describe(pooled, at, chunks, n)
    error = (1 / (1 + np.exp(-(described @ out + bias[0]))) - good) / len(texts)
    back = error[:, None] * out[None, :-1]
    f, of = len(offset), np.repeat(np.arange(len(n)), chunks)
    most, least = described[:, f : 2 * f], described[:, 2 * f : 3 * f]
    flow = back[of, :f] / chunks[of, None]
    flow += back[of, f : 2 * f] * (pooled == most[of]) + back[of, 2 * f :] * (pooled == least[of])
    flow *= raw > 0
    change = np.zeros_like(table)
    rows, column = np.arange(len(of))[:, None], np.arange(f)[None, :]
    for k in range(WIDTH):
        np.add.at(change[k], (data[rows, place + k], column), flow)
    return [change, flow.sum(0), (error[:, None] * described).sum(0), np.array([error.sum()])]


def _remainder(divisor: int) -> F.Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % divisor


def fit_on_labels(documents: DataFrame, labels: DataFrame, sample: int = SAMPLE, fold: int = 1, folds: int = 3) -> Network:
    """Fit on at most ``sample`` labelled texts, chosen by a hash of their ``doc_id``, none of them from ``fold``."""
    chosen = (
        labels.where("quality in (0, 1) and doc_id is not null")
        .where(_remainder(folds) != fold)
        .select("doc_id", "quality")
        .dropDuplicates(["doc_id"])
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(sample)
    )
    rows = documents.select("doc_id", "text").join(chosen, "doc_id").orderBy("doc_id").limit(sample).collect()
    return fit_network([(r.text or "").encode() for r in rows], np.array([r.quality for r in rows], np.float32))


def score_quality(documents: DataFrame, network: Network) -> DataFrame:
    """(doc_id, score) for every row of ``documents``; a null text counts as an empty one, further columns are ignored."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (s for b in batches for s in slices(b, "text", 1 << 18)):
            scores = network.scores(*text_bytes(batch.column("text"))).astype(np.float64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores)], names=["doc_id", "score"])

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, score double")


def document_quality(spark: SparkSession, tables_dir: str, fold: int = 1, folds: int = 3) -> DataFrame:
    """Quality scores of all stored documents, learned from the labels outside one held-out fold."""
    documents = read_corpus(spark, tables_dir, "documents", "doc_id", "text")
    network = fit_on_labels(documents, read_corpus(spark, tables_dir, "labels"), fold=fold, folds=folds)
    held_out = F.coalesce(_remainder(folds) == fold, F.lit(False))
    return score_quality(documents, network).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def keep_good(documents: DataFrame, labels: DataFrame, least: float = 0.5) -> DataFrame:
    """The documents that score at least ``least``, with all their columns."""
    network = fit_on_labels(documents, labels)
    scores = score_quality(documents, network)
    rejected = scores.where(F.col("score") < least).select("doc_id").distinct()
    return documents.join(rejected, "doc_id", "left_anti").select(documents.columns)
