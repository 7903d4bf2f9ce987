"""Manifests and proofs against a plain recursive tree."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from vendorwatch.llm.merkle_manifest import leaf_digest, merkle_manifest, path_digest, root_from

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, digest string, at long"


def _sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _leaf(row):
    return _sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]))


def _tree(digests):
    """(last digest, what lies before and after each leaf's way to it)"""
    paths, at = [[] for _ in digests], list(range(len(digests)))
    while len(digests) > 1:
        for path, i in zip(paths, at):
            start = i // 16 * 16
            path.append(("".join(digests[start:i]), "".join(digests[i + 1 : start + 16])))
        digests = [_sha(*digests[i : i + 16]) for i in range(0, len(digests), 16)]
        at = [i // 16 for i in at]
    return digests[0], paths


def _expected(rows):
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    members = {s: sorted((r for r in rows if r[1] == s), key=lambda r: (r[0] is not None, r[0] or 0, _leaf(r))) for s in sources}
    trees = {s: _tree([_leaf(r) for r in members[s]]) for s in sources}
    root, upper = _tree([trees[s][0] for s in sources])
    for s, above in zip(sources, upper):
        for row, path in zip(members[s], trees[s][1]):
            yield row[0], s, _leaf(row), trees[s][0], root, _sha(*(a + b for a, b in path + above))


def _row(rng, doc_id, source):
    text = rng.choice([None, "", "Some Text é\U0001f600", "x" * rng.randint(1, 40)])
    return doc_id, source, rng.choice([None, "en"]), rng.choice([None, 3]), text, "other", 7


def _cases():
    rng = random.Random(7)
    sizes = {None: 3, "": 1, "a": 300, "b": 16, "é": 17, "z": 257, **{f"s{i}": 1 for i in range(20)}}
    near = [_row(rng, i, s) for s, n in sizes.items() for i in rng.sample(range(-500, 3000), n)]
    far = [_row(rng, rng.randrange(-(1 << 63), 1 << 63), rng.choice("ab")) for _ in range(150)]
    edges = [_row(rng, i, "a") for i in (-(1 << 63), (1 << 63) - 1, -1, 0, 63, 64)]
    repeated = [_row(rng, rng.choice([None, 5, 6, 69]), "a") for _ in range(60)]
    return {"several sources": near, "ids far apart": far + edges, "repeated rows": [*repeated, *repeated[:9], *near[:40]], "one row": near[:1]}


@pytest.mark.parametrize("name", list(_cases()))
def test_manifest_equals_a_plain_tree(spark, name):
    rows = _cases()[name]
    documents = spark.createDataFrame(rows, SCHEMA)
    # Every third text is altered for the test.
    altered = F.when(F.col("doc_id") % 3 == 0, F.concat("text", F.lit("!"))).otherwise(F.col("text"))
    documents = documents.withColumn("received", leaf_digest("doc_id", "source", "lang", "n_chars", altered))
    manifest = merkle_manifest(documents, "received")
    got = manifest.select("doc_id", "source", "leaf", "subroot", "root", path_digest(), root_from("leaf"), root_from("received"), "received").collect()
    assert sorted([tuple(r)[:6] for r in got], key=str) == sorted(_expected(rows), key=str)
    for r in got:
        assert r[6] == r.root
        assert (r[7] == r.root) == (r.received == r.leaf)


def test_no_rows_give_an_empty_manifest(spark):
    assert merkle_manifest(spark.createDataFrame([], SCHEMA)).count() == 0
