"""Language identification for texts in one or several languages.

Every language has a table of log probabilities of short byte sequences
within words, counted over all texts known to be in it. The words of a text
are seen as drawn from a mixture of languages. Expectation-maximisation
estimates the languages' shares; the set starts with the best single
language and takes in another one only while the likelihood rises by more
than a penalty, so stray words do not count as a language.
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

WIDTH = 4  # bytes of a sequence
BITS = 16  # sequences are counted in 2 ** BITS places
UNITS = 1 << 14  # a text of more words is taken as that many runs of consecutive words
STEP = 1 << 18  # sequences looked up at a time
UNKNOWN = "und"

# Letters as they are, all other ASCII bytes as zero. Bytes of characters beyond ASCII count as letters.
_LETTERS = np.arange(256, dtype=np.uint8)
_LETTERS[:128][[not chr(b).isalpha() for b in range(128)]] = 0


def _framed(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The letters of all texts in one row, a zero before, between and after texts."""
    return np.append(np.insert(_LETTERS[data], offsets, 0), np.zeros(WIDTH, np.uint8))


def _sequences(framed: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(places, table places) of all sequences, in steps. A sequence ends with its word."""
    for lo in range(0, len(framed) - WIDTH, STEP):
        part = framed[lo : lo + STEP + WIDTH - 1].astype(np.uint32)
        n = min(STEP, len(framed) - WIDTH - lo)
        at = np.flatnonzero(part[:n] | part[1 : n + 1])
        code, inside = part[at], np.ones(len(at), bool)
        for k in range(1, WIDTH):
            following = part[at + k] * inside
            code = code * np.uint32(0x01000193) + following
            inside = following > 0
        yield at + lo, (code * np.uint32(0x9E3779B1)) >> np.uint32(32 - BITS)


@dataclass
class Languages:
    """The languages' names, and a row of log probabilities for each table place."""

    names: list[str]
    table: np.ndarray  # (2 ** BITS, languages)

    def units(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Log likelihoods of every unit under every language, and each text's first unit."""
        framed = _framed(data, offsets)
        begins = np.flatnonzero((framed[:-1] == 0) & (framed[1:] > 0))
        first = np.searchsorted(begins, offsets + np.arange(len(offsets)))
        words = np.diff(first)
        step = np.repeat(-(-words // UNITS), words)
        kept = (np.arange(len(begins)) - np.repeat(first[:-1], words)) % np.maximum(step, 1) == 0
        begins, first = begins[kept], np.concatenate([[0], np.cumsum(kept)])[first]
        scores = np.zeros((len(begins), len(self.names)), np.float32)
        for at, code in _sequences(framed):
            if not len(at):
                continue
            lo, hi = np.searchsorted(begins, [at[0], at[-1] + 1])
            starts = np.searchsorted(at, begins[lo:hi])
            if lo == hi or starts[0] > 0:  # the step begins within a unit
                starts, lo = np.concatenate([[0], starts]), lo - 1
            scores[lo:hi] += np.add.reduceat(self.table[code], starts, axis=0)
        return scores, first


def shares_of(scores: np.ndarray, first: np.ndarray, penalty: float, rounds: int = 15) -> np.ndarray:
    """Each text's share of every language, from its units' log likelihoods. Every text has a unit.

    A further language must raise the log likelihood by ``penalty`` times the logarithm of the number of units.
    """
    n = np.diff(first)
    likely = np.exp(scores - scores.max(axis=1, keepdims=True))
    shares = np.zeros((len(n), scores.shape[1]), np.float32)
    shares[np.arange(len(n)), np.add.reduceat(scores, first[:-1], axis=0).argmax(axis=1)] = 1
    texts = np.arange(len(n))  # those that may take in another language
    while len(texts) and (shares[texts] == 0).any():
        size = n[texts]
        of = np.repeat(np.arange(len(texts)), size)
        own = np.arange(len(of)) + np.repeat(first[texts] - (np.cumsum(size) - size), size)
        p, at = likely[own], np.cumsum(size) - size

        def mixed(mixture: np.ndarray) -> np.ndarray:
            return np.maximum(np.einsum("ij,ij->i", p, mixture[of]), 1e-30)

        now = shares[texts]
        before = mixed(now)
        pull = np.add.reduceat(p / before[:, None], at, axis=0)
        pull[now > 0] = -1
        trial = now * np.float32(0.8)
        trial[np.arange(len(texts)), pull.argmax(axis=1)] += np.float32(0.2)
        for _ in range(rounds):
            trial *= np.add.reduceat(p / mixed(trial)[:, None], at, axis=0) / size[:, None]
        gain = np.add.reduceat(np.log(mixed(trial)) - np.log(before), at)
        better = gain > penalty * np.log(size + 1)
        shares[texts[better]] = trial[better]
        texts = texts[better & (now == 0).sum(axis=1).astype(bool)]
    return shares / shares.sum(axis=1, keepdims=True)


def fit_languages(known: DataFrame, languages: int = 100, smoothing: float = 0.1) -> Languages:
    """Count the sequences of all rows of ``known`` (text, lang); rows without a language are left out.

    The ``languages`` most frequent values of ``lang`` are learned, which
    bounds the table that every task holds.
    """
    known = known.where("lang is not null").select("text", "lang")
    frequent = known.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(languages).collect()
    names = sorted(r.lang for r in frequent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in (s for b in batches for s in slices(b, "text")):
            for lang in batch.column("lang").unique().to_pylist():
                own = batch.filter(pa.compute.equal(batch.column("lang"), lang))
                total = counts.setdefault(lang, np.zeros(1 << BITS, np.int64))
                for _, code in _sequences(_framed(*text_bytes(own.column("text")))):
                    total += np.bincount(code, minlength=1 << BITS)
        for lang, total in counts.items():
            place = np.flatnonzero(total)
            columns = [pa.array([lang] * len(place), pa.string()), pa.array(place, pa.int32()), pa.array(total[place])]
            yield pa.RecordBatch.from_arrays(columns, names=["lang", "place", "n"])

    counted = known.where(F.col("lang").isin(names)).mapInArrow(run, "lang string, place int, n long")
    found = counted.groupBy("lang", "place").agg(F.sum("n").alias("n")).toArrow()
    table = np.full((1 << BITS, len(names)), smoothing)
    column = np.searchsorted(names, found.column("lang").to_pylist()) if names else []
    table[found.column("place").to_numpy(), column] += found.column("n").to_numpy()
    return Languages(names, (np.log(table / table.sum(axis=0)) / WIDTH).astype(np.float32))


FOUND = "doc_id long, lang_pred string, score double, languages array<struct<lang: string, share: double>>"


def language_mixtures(documents: DataFrame, model: Languages, penalty: float = 2.0) -> DataFrame:
    """The languages of every text of ``documents`` (doc_id, text), with their shares, the largest first.

    ``lang_pred`` is the language with the largest share. ``score`` is that
    share, or for a text in one language the probability of that language
    against all others. Texts without a letter, null and empty ones included,
    and all texts if no language is known, are ``und`` with a score of 0. One
    row per input row; further columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, limit = np.array(model.names, object), max(1 << 14, (1 << 22) // max(1, len(model.names)))
        for batch in (s for b in batches for s in slices(b, "text", limit)):
            rows: list[tuple] = [(UNKNOWN, 0.0, [])] * batch.num_rows
            scores, first = model.units(*text_bytes(batch.column("text")))
            lettered = np.flatnonzero(np.diff(first) > 0) if len(names) else []
            if len(lettered):
                bounds = np.append(first[lettered], first[-1])
                shares = shares_of(scores, bounds, penalty)
                total = np.add.reduceat(scores.astype(np.float64), bounds[:-1], axis=0)
                chance = np.exp(total - total.max(axis=1, keepdims=True))
                chance /= chance.sum(axis=1, keepdims=True)
                for text, share, sure in zip(lettered, shares.astype(np.float64), chance, strict=True):
                    order = [j for j in np.argsort(-share, kind="stable") if share[j] > 0]
                    score = share[order[0]] if len(order) > 1 else sure[order[0]]
                    rows[text] = names[order[0]], score, [{"lang": names[j], "share": share[j]} for j in order]
            lang, score, found = zip(*rows)
            kinds = [pa.string(), pa.float64(), pa.list_(pa.struct([("lang", pa.string()), ("share", pa.float64())]))]
            columns = [pa.array(c, t) for c, t in zip((lang, score, found), kinds)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], names=["doc_id", "lang_pred", "score", "languages"])

    lettered = F.when(F.col("text").rlike(r"\p{L}"), F.lower("text"))
    return documents.select("doc_id", lettered.alias("text")).mapInArrow(run, FOUND)


def document_languages(spark: SparkSession, tables_dir: str, fold: int = 1, folds: int = 3) -> DataFrame:
    """The language of every stored document, learned from those outside one held-out fold."""
    documents = read_corpus(spark, tables_dir, "documents", "doc_id", "text", "lang")
    remainder = F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds
    held_out = F.coalesce(remainder == fold, F.lit(False))
    model = fit_languages(documents.where(~held_out).select(F.lower("text").alias("text"), "lang"))
    found = language_mixtures(documents, model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "languages")
