"""Reject risk: which vendor items are likely to fail their next inspection.

Every de-duplicated, dated inspection becomes one training example whose
features describe only what was known before it: the item's earlier
inspections (count, rejects, smoothed reject rate, result and age of the
previous one, rejects among the last five) and the reject rates of its vendor
and product family over the training period. The label is whether the
inspection was rejected.

A logistic regression (Spark ML, trained by distributed gradient steps over
all examples) is fitted on inspections dated before a cut-off and checked on
the later ones. Each item's next inspection is then scored from the features
its full history gives, which ranks items for inspection priority beside the
rule-based lists.

Running counts per item are computed with ``running_sums_within``, which
splits a very busy item into range-partitioned chunks, so no item's history
has to fit in one task.
"""

from __future__ import annotations

import datetime as dt
import os
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vendorwatch.operators import month_chunk, running_sums_within, top_n
from vendorwatch.sources.sinks import stage

# Columns fed to the model, in order.
FEATURES = [
    "prior_inspections",
    "prior_reject_rate",
    "previous_rejected",
    "days_since_previous",
    "rejects_last_five",
    "vendor_reject_rate",
    "family_reject_rate",
]

RECENT = 5  # earlier inspections counted by rejects_last_five
PART = 10_000  # inspections of one item that are looked through together
# What examples and scores are made from.
RISK_COLUMNS = ["src_seq", "item_key", "vendor", "product_family_key", "inspection_date", "results"]


@dataclass(frozen=True)
class RiskSettings:
    """Parameters of the reject-risk model."""

    cutoff: dt.date = dt.date(2025, 1, 1)  # train before, evaluate on and after
    reg_param: float = 0.01  # L2 penalty of the logistic regression
    max_iter: int = 100
    prior_weight: float = 2.0  # pseudo-inspections in every smoothed reject rate
    no_previous_days: int = 3650  # days_since_previous of a first inspection


RISK = RiskSettings()


def _rejected() -> F.Column:
    return F.when(F.col("results") == "R", F.lit(1)).otherwise(F.lit(0))


def _smoothed(rejects: F.Column, total: F.Column, base: F.Column, weight: float) -> F.Column:
    return (rejects + base * F.lit(weight)) / (total + F.lit(weight))


def base_rate(examples: DataFrame) -> F.Column:
    """The overall reject rate of ``examples`` as a scalar subquery."""
    return examples.agg(F.avg(_rejected())).scalar()


def item_history_features(deduped: DataFrame, s: RiskSettings = RISK) -> DataFrame:
    """One row per dated inspection with the item features known before it.

    ``prior_reject_rate`` is smoothed towards 0.1 so items with few
    inspections are not judged from one or two of them.
    """
    dated = deduped.where(F.col("inspection_date").isNotNull()).select(*RISK_COLUMNS)
    order = [F.col("inspection_date").asc(), F.col("src_seq").asc()]
    counted = running_sums_within(
        dated, "item_key", order, month_chunk(), {"prior_rejects": _rejected()}, position="position"
    )
    # An item's rows are cut into parts; each part also gets the last rows of the one before.
    part = F.floor((F.col("position") - 1) / PART)
    last = (F.col("position") - 1) % PART >= PART - RECENT
    parts = counted.withColumn("_part", F.explode(F.when(last, F.array(part, part + 1)).otherwise(F.array(part))))
    w = Window.partitionBy("item_key", "_part").orderBy("position")
    return (
        parts.withColumns(
            {
                "previous_date": F.lag("inspection_date").over(w),
                "previous_results": F.lag("results").over(w),
                "rejects_before_window": F.lag("prior_rejects", RECENT).over(w),
            }
        )
        .where(F.col("_part") == part)
        .select(
            "src_seq",
            "item_key",
            "vendor",
            "product_family_key",
            "inspection_date",
            "results",
            _rejected().cast("double").alias("label"),
            (F.col("position") - 1).cast("double").alias("prior_inspections"),
            _smoothed(F.col("prior_rejects"), F.col("position") - 1, F.lit(0.1), s.prior_weight).alias(
                "prior_reject_rate"
            ),
            F.coalesce((F.col("previous_results") == "R").cast("double"), F.lit(0.0)).alias("previous_rejected"),
            F.coalesce(
                F.datediff("inspection_date", "previous_date"), F.lit(s.no_previous_days)
            ).cast("double").alias("days_since_previous"),
            (F.col("prior_rejects") - F.coalesce(F.col("rejects_before_window"), F.lit(0)))
            .cast("double")
            .alias("rejects_last_five"),
        )
    )


def with_group_rates(
    examples: DataFrame, train: DataFrame, s: RiskSettings = RISK, leave_one_out: bool = False
) -> DataFrame:
    """Attach vendor and family reject rates learnt from ``train``, smoothed
    towards the overall rate (unseen vendors and families get that rate).

    With ``leave_one_out`` the examples are ``train`` itself and each
    example's own label is taken out of its group's counts, so a training
    row never sees its own outcome through the rate.
    """
    base = base_rate(train)
    weight = F.lit(10 * s.prior_weight)
    out = examples
    for key, name in (("vendor", "vendor_reject_rate"), ("product_family_key", "family_reject_rate")):
        counts = train.groupBy(key).agg(F.sum(_rejected()).alias("_r"), F.count(F.lit(1)).alias("_n"))
        out = out.join(counts, key, "left")
        rejects, total = F.coalesce(F.col("_r"), F.lit(0)), F.coalesce(F.col("_n"), F.lit(0))
        if leave_one_out:
            # A row without a vendor or family is in no group's counts.
            rejects = rejects - F.when(F.col("_n").isNotNull(), F.col("label")).otherwise(0)
            total = total - F.when(F.col("_n").isNotNull(), 1).otherwise(0)
        out = out.withColumn(name, (rejects + base * weight) / (total + weight)).drop("_r", "_n")
    return out


def fit(train: DataFrame, s: RiskSettings = RISK) -> PipelineModel:
    """Fit the feature assembly and logistic regression on labelled examples."""
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=FEATURES, outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label", regParam=s.reg_param, maxIter=s.max_iter),
        ]
    )
    return pipeline.fit(train)


def held_out_auc(model: PipelineModel, test: DataFrame) -> float:
    """Area under the ROC curve of ``model`` on ``test``."""
    scored = model.transform(test)
    return BinaryClassificationEvaluator(labelCol="label", metricName="areaUnderROC").evaluate(scored)


def split_examples(history: DataFrame, s: RiskSettings = RISK) -> tuple[DataFrame, DataFrame]:
    """(training examples dated before the cut-off, examples on or after it),
    both with group rates learnt from the training period only."""
    train = history.where(F.col("inspection_date") < F.lit(s.cutoff))
    test = history.where(F.col("inspection_date") >= F.lit(s.cutoff))
    return with_group_rates(train, train, s, leave_one_out=True), with_group_rates(test, train, s)


def next_inspection_features(deduped: DataFrame, as_of: dt.date, s: RiskSettings = RISK) -> DataFrame:
    """Per item, the features of an inspection held on ``as_of`` after all
    of its dated inspections: the state its full history leaves."""
    dated = deduped.where(F.col("inspection_date").isNotNull())
    newest = F.max_by(
        F.struct("inspection_date", "results", "vendor", "product_family_key"),
        F.struct("inspection_date", "src_seq"),
    )
    per_item = dated.groupBy("item_key").agg(
        F.count(F.lit(1)).alias("inspections"),
        F.sum(_rejected()).alias("rejects"),
        newest.alias("last"),
    )
    newest_first = [F.col("inspection_date").desc(), F.col("src_seq").desc()]
    recent = (
        top_n(dated.select("item_key", "inspection_date", "src_seq", _rejected().alias("r")), ["item_key"], newest_first, RECENT)
        .groupBy("item_key")
        .agg(F.sum("r").alias("rejects_last_five"))
    )
    return per_item.join(recent, "item_key").select(
        "item_key",
        F.col("last.vendor").alias("vendor"),
        F.col("last.product_family_key").alias("product_family_key"),
        "inspections",
        "rejects",
        F.col("last.inspection_date").alias("last_inspection"),
        F.col("inspections").cast("double").alias("prior_inspections"),
        _smoothed(F.col("rejects"), F.col("inspections"), F.lit(0.1), s.prior_weight).alias("prior_reject_rate"),
        (F.col("last.results") == "R").cast("double").alias("previous_rejected"),
        F.datediff(F.lit(as_of), F.col("last.inspection_date")).cast("double").alias("days_since_previous"),
        F.col("rejects_last_five").cast("double"),
    )


def reject_risk_scores(
    deduped: DataFrame, as_of: dt.date, scratch: str, s: RiskSettings = RISK
) -> tuple[DataFrame, float]:
    """(per-item risk of rejecting the next inspection, held-out AUC).

    The examples are built once and staged under ``scratch``; the model is evaluated on
    the held-out later period, then refitted on every example so the scores
    use all of the history.
    """
    history = stage(item_history_features(deduped, s), os.path.join(scratch, "examples"))
    train, test = split_examples(history, s)
    auc = held_out_auc(fit(train, s), test)
    model = fit(with_group_rates(history, history, s, leave_one_out=True), s)
    upcoming = with_group_rates(next_inspection_features(deduped, as_of, s), history, s)
    scored = model.transform(upcoming)
    return (
        scored.select(
            "item_key",
            "vendor",
            "inspections",
            "rejects",
            "last_inspection",
            vector_to_array("probability")[1].alias("risk"),
        ),
        auc,
    )
