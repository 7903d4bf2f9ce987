"""Spans in texts with many matches, against Python's own search and plain comparison."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from vendorwatch.llm.spans import CHUNK, apart_from, matches


def test_matches_and_their_contexts_equal_a_plain_search(spark):
    rng = random.Random(5)
    texts = ["".join(rng.choices("é\U0001f600 ab1234567", k=n)) for n in (0, 1, 50, 2000, 9000)]
    texts += ["7 " * (CHUNK * 3 + k) for k in range(-1, 2)] + ["7" * 10, " "]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in rows.select("doc_id", matches("text", "[0-9]{1,3}", 2, 6).alias("spans")).collect():
        text = texts[r.doc_id]
        expected = [(m.start(), 2, m.end(), m[0], text[max(m.start() - 6, 0) : m.start()]) for m in re.finditer("[0-9]{1,3}", text)]
        assert [tuple(s) for s in r.spans] == expected


def test_spans_apart_from_others_equal_plain_comparison(spark):
    rng = random.Random(7)
    texts = ["".join(rng.choices("ab12 ", k=n)) for n in (0, 3, 40, 400, 3000)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = rows.select("doc_id", F.concat(matches("text", "a+1", 0), matches("text", "1[a-b]2?", 1)).alias("others"), matches("text", "[a-b]+", 2).alias("spans"))
    left = 0
    for r in rows.withColumn("apart", apart_from("spans", "others", 2)).collect():
        expected = [s for s in r.spans if not any(o.start < s.end and s.start < o.end for o in r.others)]
        assert r.apart == expected
        left += len(expected)
    assert left > 100
