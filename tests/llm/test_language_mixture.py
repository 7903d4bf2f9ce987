"""Languages of made-up texts: held-out accuracy, mixed texts and their shares, and odd rows."""

from __future__ import annotations

import random

import pytest

from vendorwatch.llm.language_mixture import fit_languages, language_mixtures

# Made-up languages: each strings together syllables of its own, and some that others use as well.
SYLLABLES = {"xa": "ka mo ti ru be sha", "xb": "lé vi ñor be ti dun", "xc": "ши бо ка ту ле be", "xd": "gro ffen ti stu mo ax"}
SCHEMA = "doc_id long, text string, lang string, score string"


def _words(rng, lang, n):
    return " ".join("".join(rng.choices(SYLLABLES[lang].split(), k=rng.randint(1, 4))) for _ in range(n))


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [(i, _words(rng, lang, rng.randint(5, 80)), lang, "") for i, lang in enumerate(list(SYLLABLES) * 60)]
    rows += [(900, None, "xa", ""), (901, "no language", None, ""), (902, "", "xb", "")]
    return fit_languages(spark.createDataFrame(rows, SCHEMA))


def test_languages_of_unseen_texts_are_found(spark, model):
    rng = random.Random(2)
    rows = [(i, _words(rng, lang, rng.randint(4, 300)).upper(), lang, "") for i, lang in enumerate(list(SYLLABLES) * 50)]
    got = {r.doc_id: r for r in language_mixtures(spark.createDataFrame(rows, SCHEMA), model).collect()}
    assert sum(got[i].lang_pred == lang for i, _, lang, _ in rows) >= 0.98 * len(rows)
    assert sum(len(r.languages) == 1 for r in got.values()) >= 0.95 * len(rows)
    assert all(0 <= r.score <= 1 for r in got.values())


def test_mixed_texts_get_their_shares(spark, model):
    rng = random.Random(3)
    rows = [(i, f"{_words(rng, 'xa', 140)}\n{_words(rng, 'xd', 60)}", None, "") for i in range(20)]
    rows.append((20, " ".join(_words(rng, lang, 6000) for lang in ("xc", "xb", "xc")), None, ""))  # more words than units
    got = {r.doc_id: r for r in language_mixtures(spark.createDataFrame(rows, SCHEMA), model).collect()}
    for i in range(20):
        assert [x.lang for x in got[i].languages] == ["xa", "xd"]
        assert got[i].score == pytest.approx(0.7, abs=0.12)
    assert [x.lang for x in got[20].languages] == ["xc", "xb"]
    assert got[20].score == pytest.approx(2 / 3, abs=0.05)


def test_odd_rows_have_a_defined_result(spark, model):
    rows = [(1, None, None, ""), (2, "", None, ""), (3, "12 — € 3", None, ""), (None, "kamo tiru", None, ""), (5, "kamo", None, ""), (5, "kamo", None, "")]
    documents = spark.createDataFrame(rows, SCHEMA)
    got = [(r.doc_id, r.lang_pred) for r in language_mixtures(documents, model).collect()]
    assert got == [(1, "und"), (2, "und"), (3, "und"), (None, "xa"), (5, "xa"), (5, "xa")]
    assert language_mixtures(documents.where("false"), model).count() == 0
    nothing = fit_languages(documents.where("false"))
    assert {r.lang_pred for r in language_mixtures(documents, nothing).collect()} == {"und"}
