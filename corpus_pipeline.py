"""Prepare the stored documents for training: filter, de-duplicate, decontaminate and encode them.

Each stage takes (spark, docs, tables_dir) and returns documents. Its result is
written before the next stage reads it, so a failure costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vendorwatch.llm.corpus import read_corpus
from vendorwatch.llm.decontamination import drop_contaminated
from vendorwatch.llm.line_dedup import drop_repeated_lines
from vendorwatch.llm.ngram_join import keep_one_of_each
from vendorwatch.llm.piece_codec import default_model, encode_texts, load_pieces
from vendorwatch.llm.quality_network import keep_good
from vendorwatch.llm.staging import Stages


def good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop what the quality network rejects."""
    return keep_good(docs, read_corpus(spark, tables_dir, "labels"))


def fresh_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take out lines that stay in another document, and documents of nothing else."""
    return drop_repeated_lines(docs).withColumn("n_chars", F.length("text").cast("long"))


def distinct_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return keep_one_of_each(docs)


def clean_of_benchmarks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return drop_contaminated(docs, read_corpus(spark, tables_dir, "benchmark"))


def encoded(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Add each text's piece ids."""
    return encode_texts(docs, load_pieces(default_model()))


STAGES = [
    ("quality classifier", good_documents),
    ("line dedup", fresh_lines),
    ("n-gram jaccard join", distinct_documents),
    ("benchmark decontamination", clean_of_benchmarks),
    ("sentencepiece encoding", encoded),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents that remain after all stages, with their piece ids."""
    stages = Stages(spark, "corpus_pipeline")
    docs = read_corpus(spark, tables_dir, "documents")
    for _, stage in STAGES:
        docs = stages.write(stage(spark, docs, tables_dir))
    return docs
