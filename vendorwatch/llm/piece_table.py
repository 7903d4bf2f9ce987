"""Fill-in-the-middle texts: documents as piece tables, cut in two places and rearranged.

A document becomes a list of descriptors (buffer, start, end) over buffers
that never change: its text and the three marks. Cutting splits a descriptor,
an arrangement permutes the list, and the inverse permutation brings the text
back. Digests and texts are read off the descriptors, so nothing is copied
before the result is written.

Texts are cut between units: runs of the letters A-Z and a-z, and every other
character by itself. Places and form follow from a hash of ``doc_id`` alone,
so every run gives the same result however the rows are spread.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from vendorwatch.llm.corpus import read_corpus
from vendorwatch.llm.text_hashes import slices, text_bytes

MARKS = (b"<P>", b"<S>", b"<M>")  # stand before prefix, suffix and middle

# Each form as a permutation of: prefix, middle, suffix, then the three marks.
ARRANGEMENTS = {"psm": (3, 0, 4, 2, 5, 1), "spm": (4, 2, 3, 0, 5, 1)}

_LETTER = np.zeros(256, bool)
_LETTER[65:91] = _LETTER[97:123] = True


class PieceTable:
    """A text as descriptors (buffer, start, end) over unchanging buffers."""

    def __init__(self, buffers: Sequence[bytes | memoryview], pieces: Sequence[tuple[int, int, int]]):
        self.buffers = [memoryview(b) for b in buffers]
        self.pieces = list(pieces)

    @classmethod
    def of(cls, *buffers: bytes | memoryview) -> PieceTable:
        return cls(buffers, [(i, 0, len(b)) for i, b in enumerate(buffers)])

    def cut(self, piece: int, *at: int) -> PieceTable:
        """Split one descriptor at ascending places in its buffer; empty parts stay in the list."""
        buffer, start, end = self.pieces[piece]
        ends = [start, *at, end]
        parts = [(buffer, a, b) for a, b in zip(ends, ends[1:])]
        return PieceTable(self.buffers, [*self.pieces[:piece], *parts, *self.pieces[piece + 1 :]])

    def arranged(self, order: Sequence[int]) -> PieceTable:
        return PieceTable(self.buffers, [self.pieces[i] for i in order])

    def restored(self, order: Sequence[int]) -> PieceTable:
        """Undo ``arranged(order)``."""
        return self.arranged(np.argsort(order))

    def views(self) -> Iterator[memoryview]:
        return (self.buffers[buffer][start:end] for buffer, start, end in self.pieces)

    def text(self) -> bytes:
        return b"".join(self.views())

    def sha256(self) -> str:
        digest = hashlib.sha256()
        for view in self.views():
            digest.update(view)
        return digest.hexdigest()


def restore(output: bytes, form: str) -> PieceTable:
    """The text that ``form`` arranged into ``output``, as descriptors over ``output``."""
    table = PieceTable.of(output)
    if form not in ARRANGEMENTS:
        return table
    order = ARRANGEMENTS[form]
    places, at = [], 0
    for i in order:
        if i >= 3:  # a mark; the text itself holds none
            at = output.index(MARKS[i - 3], at)
            places += [at, at + 3]
            at += 3
    whole = table.cut(0, *places[1:]).restored(order)
    return PieceTable(whole.buffers, whole.pieces[:3])


def _unit_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where a unit begins, over the UTF-8 bytes of all texts."""
    letter = _LETTER[data]
    starts = (data & 0xC0) != 0x80
    starts[1:] &= ~(letter[1:] & letter[:-1])
    own = offsets[:-1][np.diff(offsets) > 0]
    starts[own] = True
    return np.flatnonzero(starts)


def _numbers(doc_id: int | None, seed: int) -> list[int]:
    named = f"{seed}:{'' if doc_id is None else doc_id}"
    digest = hashlib.sha256(named.encode()).digest()
    return [int.from_bytes(digest[i : i + 4]) for i in (0, 4, 8, 12)]


def _arrange(batch: pa.RecordBatch, seed: int, rearranged: int, suffix_first: int) -> pa.RecordBatch:
    data, offsets = text_bytes(batch.column("text"))
    starts = _unit_starts(data, offsets)
    first = np.searchsorted(starts, offsets)
    ends = np.append(starts, len(data))
    chars = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    buffer = memoryview(np.ascontiguousarray(data))
    rows = []
    for i, doc_id in enumerate(batch.column("doc_id").to_pylist()):
        begin, end, n = int(offsets[i]), int(offsets[i + 1]), int(first[i + 1] - first[i])
        text = buffer[begin:end]
        one, two, three, four = _numbers(doc_id, seed)
        found = bytes(text)
        if not n or three % 100 >= rearranged or any(m in found for m in MARKS):
            rows.append((doc_id, n, "plain", None, None, PieceTable.of(text)))
            continue
        cuts = [int(min(ends[first[i] + k], end)) for k in sorted((one % (n + 1), two % (n + 1)))]
        form = "spm" if four % 100 < suffix_first else "psm"
        table = PieceTable.of(text, *MARKS).cut(0, *(c - begin for c in cuts)).arranged(ARRANGEMENTS[form])
        prefix, middle = chars[cuts[0]] - chars[begin], chars[cuts[1]] - chars[cuts[0]]
        rows.append((doc_id, n, form, int(prefix), int(middle), table))
    doc_id, n, form, prefix, middle, tables = zip(*rows)
    return pa.RecordBatch.from_arrays(
        [
            *[pa.array(c, pa.int64()) for c in (doc_id, n)],
            pa.array(form, pa.string()),
            *[pa.array(c, pa.int64()) for c in (prefix, middle)],
            pa.array([t.text() for t in tables], pa.binary()).view(pa.string()),
            pa.array([t.sha256() for t in tables], pa.string()),
        ],
        names=["doc_id", "n", "form", "prefix_chars", "middle_chars", "output", "output_sha256"],
    )


ARRANGED = (
    "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string, output_sha256 string"
)


def fill_in_middle(documents: DataFrame, seed: int = 1, rearranged: int = 90, suffix_first: int = 20) -> DataFrame:
    """Every text of ``documents`` (doc_id, text) cut in three and rearranged for fill-in-the-middle training.

    ``rearranged`` percent of the texts are cut, ``suffix_first`` percent of
    those into the form ``spm`` and the others into ``psm``. Empty texts, and
    texts that hold a mark themselves, stay ``plain``. One row per input row:
    repeated rows give equal rows, a null text counts as an empty one, a null
    ``doc_id`` is hashed as an empty one, and further columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (s for b in batches for s in slices(b, "text")):
            yield _arrange(batch, seed, rearranged, suffix_first)

    return documents.select("doc_id", "text").mapInArrow(run, ARRANGED)


def restored_texts(arranged: DataFrame) -> DataFrame:
    """``arranged`` with ``text``, rebuilt from the columns ``output`` and ``form`` alone, and its digest.

    ``arranged`` has the columns that ``fill_in_middle`` returns; of these, ``output`` is left out.
    """
    kept = [c for c in arranged.columns if c != "output"]
    schema = arranged.select(*kept).schema.add("text", "string").add("text_sha256", "string")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (s for b in batches for s in slices(b, "output")):
            outputs = batch.column("output").view(pa.binary()).to_pylist()
            tables = [restore(o, f) for o, f in zip(outputs, batch.column("form").to_pylist())]
            texts = pa.array([t.text() for t in tables], pa.binary()).view(pa.string())
            columns = [*[batch.column(c) for c in kept], texts, pa.array([t.sha256() for t in tables], pa.string())]
            yield pa.RecordBatch.from_arrays(columns, names=schema.fieldNames())

    return arranged.mapInArrow(run, schema)


def document_fill_in_middle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How every stored document is cut, with the digests of its output and of the text rebuilt from it."""
    arranged = fill_in_middle(read_corpus(spark, tables_dir, "documents", "doc_id", "text"))
    return restored_texts(arranged).selectExpr(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256", "text_sha256 restored_sha256"
    )
