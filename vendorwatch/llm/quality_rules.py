r"""Quality rules as a ledger of failure bits.

Every rule is evaluated once per document. The ledger stores the measurements
and one bit per failed rule. A policy is a named version that says which rules
count; applying it, or asking what each rule costs, only needs bit operations
on the ledger, never the texts again.

Words are runs of characters other than the ASCII spaces (0x20, 0x09 to 0x0D).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vendorwatch.llm.corpus import read_corpus

SPACES = r"[\x20\x09-\x0D]"
#: Each rule says when a text fails it. A rule keeps its place, and so its bit, for good.
RULES = {
    "few_words": "n_words < 50",
    "repeated_words": "100 * n_repeat_words > 50 * n_words",
    "symbols": "5 * n_symbols > n_words",
    "capitals": "2 * n_capitals > word_chars",
    "repeated_lines": "2 * n_dup_lines > n_lines",
    "long_words": "word_chars > 20 * n_words",
}
#: Versions of the policy. Earlier ones stay, so that a corpus can be rebuilt.
POLICIES = {
    "base": ("few_words", "repeated_words"),
    "2": ("few_words", "repeated_words", "symbols", "capitals", "repeated_lines", "long_words"),
}

# Places of the three-word runs that occur twice or more, from the sorted (hash, place) pairs ``s``.
_TWICE = "sort_array(transform(filter(s, (x, i) -> x.h <=> get(s, i - 1).h or x.h <=> get(s, i + 1).h), x -> x.i))"
# How many words those runs cover together.
_COVERED = (
    "aggregate(p, named_struct('n', 0L, 'last', -3), (a, i) -> "
    "named_struct('n', a.n + least(3, i - a.last), 'last', i), a -> a.n)"
)
# ``transform(array(x), v -> ...)[0]`` names a value, so that it is computed once.
_REPEATED = f"""transform(array(runs), r -> if(size(array_distinct(r)) = size(r), 0L,
    transform(array(sort_array(transform(r, (h, i) -> named_struct('h', h, 'i', i)))), s ->
        transform(array({_TWICE}), p -> {_COVERED})[0])[0]))[0]"""


def mask(policy: str) -> int:
    """The bits of the rules that ``policy`` counts."""
    return sum(1 << i for i, rule in enumerate(RULES) if rule in POLICIES[policy])


def quality_ledger(documents: DataFrame) -> DataFrame:
    """Per row of ``documents``: ``doc_id``, the measurements, and ``failures``, a bit per failed rule.

    A null text has no words. Repeated rows are measured each; further columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    runs = (
        "transform(array(words), w -> if(size(w) < 3, array(), transform(sequence(0, size(w) - 3), "
        "i -> xxhash64(get(w, i), get(w, i + 1), get(w, i + 2)))))[0]"
    )
    measured = (
        documents.select("doc_id", text.alias("text"))
        .select(
            "doc_id",
            F.filter(F.split("text", f"{SPACES}+"), lambda w: w != "").alias("words"),
            F.length(F.regexp_replace("text", f"{SPACES}+", "")).cast("long").alias("word_chars"),
            (F.length("text") - F.length(F.translate("text", "#*$%&|<>", ""))).cast("long").alias("n_symbols"),
            F.length(F.regexp_replace("text", "[^A-Z]+", "")).cast("long").alias("n_capitals"),
            F.filter(F.split("text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
        )
        .select(
            "doc_id", F.size("words").cast("long").alias("n_words"), "word_chars", "n_symbols", "n_capitals",
            F.size("lines").cast("long").alias("n_lines"),
            (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
            F.expr(runs).alias("runs"),
        )
        .withColumn("n_repeat_words", F.expr(_REPEATED))
        .drop("runs")
    )
    bits = [f"if({fails}, {1 << i}L, 0L)" for i, fails in enumerate(RULES.values())]
    return measured.withColumn("failures", F.expr(" | ".join(bits)))


def apply_policy(ledger: DataFrame, policy: str, column: str = "kept") -> DataFrame:
    """Adds whether a document passes all rules of ``policy``."""
    return ledger.withColumn(column, F.col("failures").bitwiseAND(F.lit(mask(policy))) == 0)


def ablation(ledger: DataFrame, policy: str) -> DataFrame:
    """Per rule of ``policy``: documents that fail it, and those that it alone rejects."""
    failed = ledger.select(F.col("failures").bitwiseAND(F.lit(mask(policy))).alias("bits")).groupBy("bits").count()
    rows = []
    for i, rule in enumerate(RULES):
        if rule in POLICIES[policy]:
            hit = F.col("bits").bitwiseAND(F.lit(1 << i)) != 0
            fails = F.coalesce(F.sum(F.when(hit, F.col("count"))), F.lit(0))
            alone = F.coalesce(F.sum(F.when(F.col("bits") == 1 << i, F.col("count"))), F.lit(0))
            rows.append(F.struct(F.lit(rule).alias("rule"), fails.alias("n_failed"), alone.alias("n_only_this")))
    return failed.agg(F.array(*rows).alias("rules")).select(F.inline("rules"))


def document_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measurements and verdicts of all stored documents under the base and the current policy."""
    ledger = quality_ledger(read_corpus(spark, tables_dir, "documents", "doc_id", "text"))
    return apply_policy(apply_policy(ledger, "base", "base_kept"), "2").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~F.col("base_kept")).alias("base_failed"), "kept", "failures",
    )
