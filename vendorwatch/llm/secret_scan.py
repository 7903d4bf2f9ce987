r"""Secret scan: known credential forms, and strings that pass a battery of randomness tests.

Candidates of the battery are unbroken runs of 20 or more letters, digits and
``+/_=-``. Each run's encoding is inferred from its characters (hexadecimal,
capitals or small letters with digits, letters with digits, base64). Five tests
tell how far it is from random draws of that alphabet: chi-squared uniformity of
its characters, the number of runs of letters and digits, the correlation of
neighbouring characters, how often its letters change their case, and the share
of digits where there are any.

Ordinary strings look random now and then, the shorter the more often. Runs
without digits are taken for words. The p-value of a run is the share of the
words in its length class that are at least as close to random, or of all words
up to that length where these are fewer (a class may hold hardly any words). In each class the
most random runs are reported, as many as keep the false ones expected among
them at no more than ``false_share``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vendorwatch.llm.corpus import read_corpus
from vendorwatch.llm.spans import apart_from, count_of, matches, printed
from vendorwatch.llm.staging import Stages

KINDS = ("assign", "access", "hex", "random")
ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}+"
LIMIT = 9.0  # sum of the squared test statistics, in standard deviations, from which a run is surely not random
SLACK = 0.05  # share of a run that may be regular, such as the header of a key
STEPS = 4  # by which the sum is counted, per unit
LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"


def _departure(found: str) -> str:
    """SQL for how far the string expression ``found`` is from random: the sum of its squared test statistics."""
    return f"""transform(array(named_struct(
            's', {found}, 'letters', regexp_replace({found}, '[0-9]', ''),
            'k', case when {found} rlike '^[0-9a-f]+$' then 16D when {found} rlike '^([0-9A-Z]+|[0-9a-z]+)$' then 36D
                when {found} rlike '^[0-9A-Za-z]+$' then 62D else 64D end,
            'v', transform(filter(split({found}, ''), x -> x <> ''), x -> cast(ascii(x) as double)))), t ->
        transform(array(named_struct(
            'n', cast(length(t.s) as double), 'k', t.k, 'v', t.v,
            'squares', aggregate(filter(split('{LETTERS}', ''), x -> x <> ''), 0D, (a, x) -> a + pow(length(t.s) - length(replace(t.s, x, '')), 2)),
            'digits', cast(length(t.s) - length(t.letters) as double),
            'turns', regexp_count(t.s, '[0-9](?=[^0-9])|[^0-9](?=[0-9])'),
            'pairs', greatest(length(t.letters) - 1D, 0D),
            'same', if(t.k = 62, 0.5D, 0.465D),
            'cases', regexp_count(t.letters, '[a-z](?=[^a-z])|[A-Z](?=[^A-Z])|[^A-Za-z](?=[A-Za-z])'),
            'mean', aggregate(t.v, 0D, (a, x) -> a + x) / size(t.v))), s ->
        transform(array(named_struct(
            'turns', 2 * s.digits * (s.n - s.digits) / s.n,
            'spread', aggregate(s.v, 0D, (a, x) -> a + pow(x - s.mean, 2)),
            'along', aggregate(sequence(1, size(s.v) - 1), 0D, (a, i) -> a + (get(s.v, i) - s.mean) * (get(s.v, i - 1) - s.mean)))), z ->
                if(z.spread = 0, 1e9D,
                    pow(greatest((s.squares * s.k / s.n - s.n - (s.k - 1) - {SLACK} * s.n) / sqrt(2 * (s.k - 1)), 0D), 2)
                    + pow(greatest(abs(s.turns - z.turns) - {SLACK} * s.n, 0D) / greatest(z.turns / sqrt(s.n), 1D), 2)
                    + pow(greatest(abs(z.along) / z.spread - {SLACK}, 0D), 2) * s.n
                    + if(s.digits = 0, 0D, pow(greatest(abs(s.digits - s.n * 10 / s.k) - {SLACK} * s.n, 0D), 2) / (s.n * 10 / s.k * (1 - 10 / s.k)))
                    + if(s.k < 62, 0D, pow(greatest(s.pairs * (1 - s.same) - s.cases - {SLACK} * s.n, 0D), 2)
                        / greatest(s.pairs * s.same * (1 - s.same), 0.5D)))
        )[0])[0])[0]"""


def _share(counts: list[tuple[int, int, int, int]], apart: int, least: int, most: int) -> float:
    """The share of words in the length classes ``least`` to ``most`` that depart from random by at most ``apart``."""
    words = [row for row in counts if least <= row[0] <= most]
    return sum(row[2] for row in words if row[1] <= apart) / max(sum(row[2] for row in words), 1)


def least_random(counts: list[tuple[int, int, int, int]], false_share: float) -> dict[int, int]:
    """For each length class the greatest departure to report, from (class, departure, words, others)."""
    limits = {}
    for size in sorted({row[0] for row in counts}):
        own = sorted(row[1:] for row in counts if row[0] == size)
        others, passed = sum(row[2] for row in own), 0
        for apart, _, n in own:
            passed += n
            chance = min(_share(counts, apart, least, size) for least in (0, size))
            if apart <= LIMIT * STEPS and chance * others <= false_share * passed:
                limits[size] = apart
    return limits


def find_secrets(documents: DataFrame, false_share: float = 0.05) -> DataFrame:
    """(doc_id, base, spans) per row of ``documents``: spans of known forms, and these with the random strings.

    A null or empty text has no spans; further columns are ignored.
    """
    stages = Stages(documents.sparkSession, "find_secrets")
    known = F.concat(
        F.filter(matches("text", ASSIGN, 0), lambda s: F.length(F.regexp_extract(s["found"], ASSIGN, 1)) >= 6),
        matches("text", "AKIA[A-Z0-9]{16,}", 1),
        matches("text", "[0-9a-f]{24,}", 2),
    )
    apart = f"cast(ceil({STEPS} * least({_departure('s.found')}, {LIMIT} + 1)) as int)"
    size = "cast(floor(2 * log2(least(length(s.found), 4096))) as int)"  # length classes: fewer than 25
    flagged = f"transform(runs, s -> named_struct('size', {size}, 'digits', s.found rlike '[0-9]', 'apart', {apart}, 'span', s))"
    found = stages.write(
        documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
        .select("doc_id", known.alias("base"), matches("text", CANDIDATE, 3).alias("runs"))
        .select("doc_id", "base", apart_from("runs", "base", 3).alias("runs"))
        .select("doc_id", "base", F.expr(flagged).alias("runs"))
    )
    counts = (
        found.select(F.explode("runs").alias("r"))
        .groupBy("r.size", "r.apart")
        .agg(F.expr("count_if(not r.digits)").alias("words"), F.expr("count_if(r.digits)").alias("others"))
    )
    limits = least_random([tuple(r) for r in counts.collect()], false_share)
    limit = F.create_map(*(F.lit(x) for pair in limits.items() for x in pair)) if limits else F.lit(None).cast("map<int,int>")
    secret = F.filter("runs", lambda r: r["digits"] & F.coalesce(r["apart"] <= F.try_element_at(limit, r["size"]), F.lit(False)))
    return found.select("doc_id", "base", F.concat("base", F.transform(secret, lambda r: r["span"])).alias("spans"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials and random strings in every stored document."""
    found = find_secrets(read_corpus(spark, tables_dir, "documents", "doc_id", "text"))
    return found.select(
        "doc_id", *(count_of("base", k).alias(f"n_{KINDS[k]}") for k in range(3)),
        F.sha2(printed("base", KINDS), 256).alias("base_sha256"), printed("spans", KINDS).alias("spans"),
    )
