"""Texts cut for fill-in-the-middle training, against plain string operations."""

from __future__ import annotations

import hashlib
import random
import re

from vendorwatch.llm.piece_table import PieceTable, fill_in_middle, restored_texts

SCHEMA = "doc_id long, text string, form string, output long"  # the last two clash with columns of the result


def _expected(doc_id, text):
    text = text or ""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    n = len(units)
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return n, "plain", None, None, text
    if h[3] % 100 < 20:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_cut_texts_equal_plain_string_work_and_come_back(spark):
    rng = random.Random(5)
    texts = ["".join(rng.choices("abYZ  \n<PSM>é漢\U0001f600́", k=rng.randint(1, 60))) for _ in range(400)]
    texts += [None, "", "a", "é", "<P>", "x<S>y", "<P", "P>", "word " * 200_000]
    rows = [(i, t, "x", 1) for i, t in enumerate(texts)] + [(3, texts[3], "x", 1), (None, "no number", "x", 1), (-5, "below zero", "x", 1)]
    arranged = fill_in_middle(spark.createDataFrame(rows, SCHEMA))
    key = str
    got = [(r.doc_id, r.n, r.form, r.prefix_chars, r.middle_chars, r.output) for r in arranged.collect()]
    assert sorted(got, key=key) == sorted([(i, *_expected(i, t)) for i, t, _, _ in rows], key=key)
    assert {r[2] for r in got} == {"plain", "psm", "spm"}
    back = restored_texts(arranged).collect()
    assert sorted([(r.doc_id, r.text) for r in back], key=key) == sorted([(i, t or "") for i, t, _, _ in rows], key=key)
    outputs = {r[0]: r[5] for r in got}
    for r in back:
        assert r.text_sha256 == hashlib.sha256(r.text.encode()).hexdigest()
        assert r.output_sha256 == hashlib.sha256(outputs[r.doc_id].encode()).hexdigest()
    assert restored_texts(fill_in_middle(spark.createDataFrame([], SCHEMA))).count() == 0


def test_an_arrangement_is_undone_by_its_inverse():
    table = PieceTable.of(b"abcdef", b"|").cut(0, 1, 1, 4)
    order = [4, 2, 0, 3, 1]
    assert table.arranged(order).text() == b"|bcdaef"
    assert table.arranged(order).restored(order).text() == table.text() == b"abcdef|"
