"""Prepare training documents: five stages from raw documents to sampled segmentations.

Each stage gets the documents that its predecessor kept, reread from the table
that was written for them, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bookwright.llm.decontamination import clean_documents
from bookwright.llm.personal_data import without_personal_data
from bookwright.llm.quality import good_documents
from bookwright.llm.segmentation import sampled_segmentations
from bookwright.llm.similarity import one_of_each_component
from bookwright.llm.tables import corpus_table, stored


def keep_good_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return good_documents(docs)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return one_of_each_component(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return clean_documents(docs, corpus_table(spark, base_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Replace personal data in the texts."""
    return without_personal_data(docs)


def segment(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Draw segmentations of each text for training."""
    return sampled_segmentations(docs)


STAGES = [
    ("quality rules", keep_good_documents),
    ("near duplicates", keep_one_of_similar),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data", mask_personal_data),
    ("segmentation", segment),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """The result of all stages over the documents of a folder."""
    docs = corpus_table(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, base_dir), name.replace(" ", "-"))
    return docs
