r"""Personal data: exact forms, and further spans judged by weak supervision.

E-mail addresses, IP addresses, card numbers and phone numbers of a fixed form
are always found. Other numbers and spelled-out addresses ("name at host
dot org") are candidates. Several labelers vote on each: its form, a gazetteer
of words that announce personal data, its context, and its length. Expectation
maximisation estimates how reliable each labeler is, without any labels, from
how often each pattern of votes occurs. A final classifier joins this with
what candidates of the same shape were mostly taken for.

There are at most 2^4 vote patterns and 2^8 shapes, so the estimates need only
a small table of counts, however large the corpus.
"""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vendorwatch.llm.corpus import read_corpus
from vendorwatch.llm.spans import apart_from, count_of, matches, printed
from vendorwatch.llm.staging import Stages

KINDS = ("email", "ip", "card", "phone", "number", "address")
# Possessive forms of plain patterns: a long run of letters or digits is read once.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
CARD = r"[0-9](?:[\x20-]?+[0-9]){13,}+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
NUMBER = r"(?<![0-9A-Za-z])\(?[0-9]++(?![A-Za-z])(?:[()\x20./-]{1,2}[0-9]++(?![A-Za-z]))*+"
GROUPS = r"^\(?[0-9]{2,5}(?:[)\x20./-]{1,2}[0-9]{2,5})+$"  # what a number of 4 to 6 digits must look like
FORMS = (
    r"^\(?[0-9]{3}\)?[\x20.-]{1,2}[0-9]{3}[\x20.-][0-9]{4}$|^[0-9]{3}-[0-9]{2}-[0-9]{4}$|"
    r"^[2-9][0-9]{2}[2-9][0-9]{6}$|^\(?0[1-9](?:[()\x20./-]{0,2}[0-9]){6,10}$"
)
SPELLED = (
    r"(?i)(?<![a-z0-9._-])[a-z0-9._-]{2,}+\x20?[(\[\x20]at[)\]\x20]\x20?"
    r"[a-z0-9-]{2,}+\x20?[(\[\x20]dot[)\]\x20]\x20?[a-z]{2,}+\b"
)
ANNOUNCES = (
    r"(?i)\b(tel|phone|mobile|call|fax|card|account|iban|ssn|passport|contact|mail|write|born|"
    r"tel[eé]fono|t[eé]l[eé]phone|telefon|handy|konto|cuenta|compte)\b"
)
BEFORE = 32  # characters before a candidate that count as its context
SURE = 0.9  # probability from which a candidate is personal data


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]+", "")


def _passes_luhn(found: Column) -> Column:
    return F.call_function("luhn_check", _digits(found))


def _base(text: str) -> Column:
    def at_most_255(part: Column) -> Column:
        return (F.length(F.ltrim(part, F.lit("0"))) <= 3) & (F.right(part, F.lit(3)).cast("int") <= 255)

    return F.concat(
        matches(text, EMAIL, 0),
        F.filter(
            matches(text, IP, 1),
            lambda s: F.forall(F.split(s["found"], r"\."), at_most_255),
        ),
        F.filter(
            matches(text, CARD, 2), lambda s: F.length(_digits(s["found"])).between(14, 19) & _passes_luhn(s["found"])
        ),
        F.filter(matches(text, PHONE, 3), lambda s: F.length(_digits(s["found"])).between(10, 15)),
    )


def _numbers(text: str) -> Column:
    """Numbers of 7 digits or more in groups of any length, and shorter ones in several groups."""
    return F.filter(
        matches(text, NUMBER, 4, BEFORE),
        lambda s: (F.length(_digits(s["found"])) >= 7)
        | (F.length(_digits(s["found"])).between(4, 6) & s["found"].rlike(GROUPS)),
    )


def _votes(span: Column, before: Column) -> Column:
    """One bit for each labeler that takes the candidate for personal data."""
    found, address = span["found"], span["kind"] == 5
    labelers = (
        address | found.rlike(FORMS),
        before.rlike(ANNOUNCES),
        before.rlike(r"[:#(]\x20?$"),
        address | F.length(_digits(found)).between(9, 16),
    )
    return sum((F.when(x, 1 << i).otherwise(0) for i, x in enumerate(labelers)), F.lit(0))


def estimate(counts: dict[int, float], labelers: int = 4, rounds: int = 50) -> dict[int, float]:
    """The probability that a pattern of votes means personal data, by expectation maximisation.

    Labelers are taken to err independently. They start out as right in 8 of 10 cases.
    """
    share, hit, false = 0.3, [0.8] * labelers, [0.2] * labelers
    belief: dict[int, float] = {}
    for _ in range(rounds):
        for votes in counts:
            yes, no = share, 1 - share
            for i in range(labelers):
                yes *= hit[i] if votes >> i & 1 else 1 - hit[i]
                no *= false[i] if votes >> i & 1 else 1 - false[i]
            belief[votes] = yes / (yes + no)
        all_yes = sum(n * belief[v] for v, n in counts.items())
        all_no = sum(counts.values()) - all_yes
        share = (all_yes + 1) / (all_yes + all_no + 2)
        for i in range(labelers):
            hit[i] = (sum(n * belief[v] for v, n in counts.items() if v >> i & 1) + 4) / (all_yes + 5)
            false[i] = (sum(n * (1 - belief[v]) for v, n in counts.items() if v >> i & 1) + 1) / (all_no + 5)
    return belief


def classify(counts: dict[tuple[int, int], int]) -> list[int]:
    """Which (votes, shape) pairs, as ``votes * 256 + shape``, are personal data."""
    by_votes: dict[int, float] = defaultdict(float)
    for (votes, _), n in counts.items():
        by_votes[votes] += n
    belief = estimate(by_votes)
    yes, no = defaultdict(lambda: 1.0), defaultdict(lambda: 1.0)
    for (votes, shape), n in counts.items():
        yes[shape] += n * belief[votes]
        no[shape] += n * (1 - belief[votes])
    odds = {v: math.log(max(b, 1e-12) / max(1 - b, 1e-12)) for v, b in belief.items()}
    least = math.log(SURE / (1 - SURE))
    return [v * 256 + s for v, s in counts if odds[v] + math.log(yes[s] / no[s]) / 2 >= least]


def find_personal_data(documents: DataFrame) -> DataFrame:
    """(doc_id, base, spans) per row of ``documents``: exact forms, and these with the candidates judged personal.

    A null or empty text has no spans; further columns are ignored.
    """
    stages = Stages(documents.sparkSession, "find_personal_data")
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    spans = texts.select(
        "doc_id", _base("text").alias("base"),
        F.concat(_numbers("text"), matches("text", SPELLED, 5, BEFORE)).alias("others"),
    )

    def judged(s: Column) -> Column:
        shape = F.regexp_replace(F.regexp_replace(s["found"], "[0-9]", "9"), "[A-Za-z]+", "a")
        code = _votes(s, s["before"]) * 256 + F.pmod(F.xxhash64(shape), F.lit(256))
        span = F.struct(*(s[field].alias(field) for field in ("start", "kind", "end", "found")))
        return F.struct(code.cast("int").alias("code"), span.alias("span"))

    found = stages.write(
        spans.select("doc_id", "base", apart_from("others", "base", 4).alias("others")).select(
            "doc_id", "base", F.transform("others", judged).alias("others")
        )
    )
    counts = found.select(F.explode("others.code").alias("code")).groupBy("code").count().collect()
    personal = classify({(r["code"] // 256, r["code"] % 256): r["count"] for r in counts})
    added = F.transform(F.filter("others", lambda c: c["code"].isin(personal)), lambda c: c["span"])
    return found.select("doc_id", "base", F.concat("base", added).alias("spans"))


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every stored document."""
    found = find_personal_data(read_corpus(spark, tables_dir, "documents", "doc_id", "text"))
    return found.select(
        "doc_id", *(count_of("base", k).alias(f"n_{KINDS[k]}") for k in range(4)),
        F.sha2(printed("base", KINDS), 256).alias("base_sha256"), printed("spans", KINDS).alias("spans"),
    )
