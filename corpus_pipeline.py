"""The corpus pipeline: from raw documents to packed training sequences.

Stages run in the order of STAGES.  Each takes (spark, docs, sf_dir) and returns
the documents it keeps, in the columns of ``documents``; the last returns the
place of each document in the training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revlens.llm import fuzzy_passages, near_duplicates, packing, quality_classifier, quality_rules
from revlens.llm.common import materialise, read_corpus_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier, trained on the labelled ones, does not reject."""
    weights = quality_classifier.train_quality_weights(docs, read_corpus_table(spark, sf_dir, "labels"))
    return quality_classifier.drop_low_quality(docs, weights)


def keep_unrepetitive(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the repetition rules."""
    return quality_rules.drop_repetitive(docs)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs, settings=near_duplicates.Matching(min_percent=80))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the passages that an earlier one holds."""
    return fuzzy_passages.remove_repeated_passages(docs).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of each document's words in the training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("quality_rules", keep_unrepetitive),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents, each stage's result being written and read again by the next."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = materialise(stage(spark, docs, sf_dir), name)
    return STAGES[-1][1](spark, docs, sf_dir)
