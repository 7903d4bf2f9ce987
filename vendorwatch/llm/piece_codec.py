"""SentencePiece encoding by a streaming Viterbi search, and exact decoding.

The search keeps one backpointer for each position: the last piece of the best
encoding up to there. For a model of probabilities that is the likeliest one. A
model of merges leaves no choice: a piece can only follow another one if the
merges, applied to both together, keep them apart, and exactly one path to each
position satisfies this. The ids are those of the model's own encoder.

Only a window of positions is kept: a new position can be reached from at most
the longest piece's length back, so once all paths that reach these last
positions run through one common boundary, everything before it is final and its
ids are committed. Memory therefore stays bounded for a word of any length.

No piece holds a word's end and the next word's beginning, so all paths meet
between words, and the ids of a word that was seen before are reused.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from vendorwatch.llm.corpus import read_corpus
from vendorwatch.llm.text_hashes import slices, text_bytes

SPACE = "▁"  # how pieces write a space
_SWAP = str.maketrans({" ": SPACE, SPACE: " "})  # a literal mark becomes a character that no piece has
WORDS_KEPT = 600_000  # words whose ids a task remembers
PAIRS_KEPT = 1_000_000  # pairs of pieces of which a task remembers whether merges keep them apart


@dataclass(frozen=True)
class Pieces:
    """A piece vocabulary: ids and scores of ordinary pieces, and the id of each single byte."""

    scores: dict[str, tuple[int, float]]
    bytes_from: int
    texts: tuple[bytes, ...]  # what each id stands for
    merges: bool  # scores order the merges of neighbouring pieces; otherwise they are log probabilities

    @property
    def longest(self) -> int:
        return max(map(len, self.scores))


def load_pieces(model_file: str) -> Pieces:
    """Read a SentencePiece model with byte fallback. Scores that are all whole numbers are the ranks of merges."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    ids = range(model.get_piece_size())
    normal = [i for i in ids if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    scores = {model.id_to_piece(i): (i, model.get_score(i)) for i in normal}
    first = next(i for i in ids if model.is_byte(i))
    texts = [bytes([i - first]) if model.is_byte(i) else model.id_to_piece(i).replace(SPACE, " ").encode() for i in ids]
    return Pieces(scores, first, tuple(texts), all(float(s).is_integer() for _, s in scores.values()))


class Encoder:
    """Encodes texts with one vocabulary and remembers the words it has met."""

    def __init__(self, pieces: Pieces):
        self.pieces = pieces
        self.longest = pieces.longest
        self.nodes = {p[:k]: -1 for p in pieces.scores for k in range(1, len(p))}  # -1: only the beginning of a piece
        self.nodes |= {p: i for p, (i, _) in pieces.scores.items()}
        self.unknown = min(s for _, s in pieces.scores.values()) - 10
        crossing = any(SPACE in p.lstrip(SPACE) for p in pieces.scores)
        self.words = re.compile("(?s).+" if crossing else f"{SPACE}*[^{SPACE}]+|{SPACE}+")
        self.known = Words(self)
        self.follows = {-1: True}

    def merged(self, text: str) -> list[str]:
        """The pieces that merges leave of a short ``text``: the best pair first, the leftmost of equal ones."""
        scores, parts = self.pieces.scores, list(text)
        while True:
            pairs = [(scores[a + b][1], -k) for k, (a, b) in enumerate(pairwise(parts)) if a + b in scores]
            if not pairs:
                return parts
            k = -max(pairs)[1]
            parts[k : k + 2] = [parts[k] + parts[k + 1]]

    def _may_follow(self, left: int, piece: int) -> bool:
        """Whether merges keep two pieces apart. Characters without a piece (-1) are never merged, nor is a word's start."""
        key = left << 32 | piece
        if (answer := self.follows.get(key)) is None:
            if len(self.follows) >= PAIRS_KEPT:
                self.follows = {-1: True}
            parts = [self.pieces.texts[x].decode().replace(" ", SPACE) for x in (left, piece) if x >= 0]
            answer = self.follows[key] = self.merged("".join(parts)) == parts
        return answer

    def search(self, text: str) -> Iterator[int]:
        """Ids of the best pieces of ``text``, given out as soon as they are final."""
        scores, nodes, merges, n = self.pieces.scores, self.nodes, self.pieces.merges, len(text)
        best: dict[int, tuple[float, int, int]] = {0: (0.0, 0, -1)}  # position: score, previous position, id
        final = 0
        for i in range(n):
            score, _, left = best[i]
            for j in range(i + 1, min(n, i + self.longest) + 1):
                part = text[i:j]
                piece = nodes.get(part, -1 if j == i + 1 else None)
                if piece is None:
                    break
                if piece < 0 and j > i + 1:
                    continue
                total = score + (scores[part][1] if piece >= 0 else self.unknown)
                if (j not in best and self._may_follow(left, piece)) if merges else (j not in best or total > best[j][0]):
                    best[j] = (total, i, piece)
            if i + 1 - final >= 4 * self.longest:
                # Where do the paths to all positions that a later piece can start from meet?
                ends = {k for k in best if k > i}
                while len(ends) > 1:
                    ends = (ends - {max(ends)}) | {best[max(ends)][1]}
                if (meet := ends.pop()) > final:
                    yield from self._path({k: best[k][1:] for k in best}, text, final, meet)
                    base = best[meet][0]
                    best = {k: (s - base, p, x) for k, (s, p, x) in best.items() if k >= meet}
                    final = meet
        yield from self._path({k: best[k][1:] for k in best}, text, final, n)

    def _short(self, word: str) -> list[int]:
        """What ``search`` finds, for a word that fits its window and a model of merges.

        Only one path leads to the word's end, so long pieces are tried first and the rest is left out.
        """
        nodes, follows, n = self.nodes, self.follows, len(word)
        best, tries, i, left = {}, [], 0, -1
        while i < n:
            tries.append((i, i + 1, left, nodes.get(word[i], -1)))
            for j in range(i + 2, n + 1):
                piece = nodes.get(word[i:j])
                if piece is None:
                    break
                if piece >= 0:
                    tries.append((i, j, left, piece))
            while True:
                i, j, left, piece = tries.pop()
                if j not in best and (follows.get(left << 32 | piece) or self._may_follow(left, piece)):
                    break
            best[j] = (i, piece)
            i, left = j, piece
        return self._path(best, word, 0, n)

    def _path(self, best: dict[int, tuple[int, int]], text: str, lo: int, hi: int) -> list[int]:
        ids: list[int] = []
        while hi > lo:
            back, piece = best[hi]
            if piece >= 0:
                ids.append(piece)
            else:
                own = text[back:hi].translate(_SWAP).encode("utf-8", "surrogatepass")
                ids += [self.pieces.bytes_from + b for b in reversed(own)]
            hi = back
        return ids[::-1]

    def encode(self, text: str) -> bytes:
        """The ids of ``text`` as 32-bit integers. A space is put before the text; an empty text has no ids."""
        if not text:
            return b""
        text = " " + text
        text = text.translate(_SWAP) if SPACE in text else text.replace(" ", SPACE)
        return b"".join(map(self.known.__getitem__, self.words.findall(text)))


class Words(dict[str, bytes]):
    """The ids of each word. A new word is encoded when it is asked for."""

    def __init__(self, encoder: Encoder):
        self.encoder = encoder
        self.window = 4 * encoder.longest if encoder.pieces.merges else 0

    def __missing__(self, word: str) -> bytes:
        short = len(word) <= self.window
        ids = array("i", self.encoder._short(word) if short else self.encoder.search(word)).tobytes()
        if len(word) <= 64:
            if len(self) >= WORDS_KEPT:
                self.clear()
            self[word] = ids
        return ids


class Decoder:
    """Turns ids back into the bytes of their text, many texts at once."""

    def __init__(self, pieces: Pieces):
        self.length = np.array([len(t) for t in pieces.texts])
        self.begin = np.cumsum(self.length) - self.length
        self.data = np.frombuffer(b"".join(pieces.texts), np.uint8)

    def decode(self, ids: np.ndarray) -> bytes:
        n = self.length[ids]
        at = np.repeat(self.begin[ids] - (np.cumsum(n) - n), n) + np.arange(n.sum())
        return self.data[at].tobytes()[1:]


_encoders: dict[int, Encoder] = {}  # one per vocabulary, kept while a Python worker lives


def encode_texts(documents: DataFrame, pieces: Pieces) -> DataFrame:
    """Adds ``ids`` (array of int) to ``documents``; a null or empty text has no ids. An ``ids`` column is replaced."""
    shared = documents.sparkSession.sparkContext.broadcast(pieces)  # a vocabulary, whatever the size of the corpus
    documents = documents.drop("ids")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = shared.value
        encoder = _encoders.setdefault(hash(vocabulary.texts), Encoder(vocabulary))
        for batch in (s for b in batches for s in slices(b, "text")):
            found = [encoder.encode(t or "") for t in batch.column("text").to_pylist()]
            ends = np.cumsum([0, *map(len, found)]) // 4
            ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(found), np.int32)))
            yield pa.RecordBatch.from_arrays([*batch.columns, ids], names=[*batch.schema.names, "ids"])

    return documents.mapInArrow(run, T.StructType([*documents.schema.fields, T.StructField("ids", T.ArrayType(T.IntegerType()))]))


def decode_texts(encoded: DataFrame, pieces: Pieces) -> DataFrame:
    """(doc_id, ids, text): the text that each row's ``ids`` stand for; null ids stand for an empty text."""
    shared = encoded.sparkSession.sparkContext.broadcast(pieces)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = Decoder(shared.value)
        for batch in batches:
            for row in range(0, batch.num_rows, 200):
                part = batch.slice(row, 200)
                texts = [decoder.decode(x.values.to_numpy()) if x.is_valid and len(x.values) else b"" for x in part.column("ids")]
                text = pa.array(texts, pa.binary()).cast(pa.string())
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("ids"), text], names=["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids array<int>, text string")


def default_model() -> str:
    """The piece model in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_pieces(spark: SparkSession, tables_dir: str, model_file: str | None = None) -> DataFrame:
    """Piece ids of every stored document, and the text decoded from them."""
    pieces = load_pieces(model_file or default_model())
    return decode_texts(encode_texts(read_corpus(spark, tables_dir, "documents", "doc_id", "text"), pieces), pieces)
