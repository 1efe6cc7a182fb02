"""From raw documents to packed training sequences, in five stages.

Each stage takes the session, the documents that the stage before it left and the folder of input tables. ``run`` stores the
result of each stage in the shared folder, so a later stage never repeats an earlier one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from fleetwise.llm.mixing import in_training_order, tempered_weights
from fleetwise.llm.near_dedup import keep_one_of_each
from fleetwise.llm.packing import pack_documents
from fleetwise.llm.personal_data import mask_personal_data
from fleetwise.llm.quality_rules import keep_good_documents, trusted_documents
from fleetwise.session import store_for_run


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return keep_good_documents(docs, trusted_documents(spark, sf_dir))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return keep_one_of_each(docs)


def personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask personal data in the texts."""
    return mask_personal_data(docs)


def mixture(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Interleave the sources by the square root of their sizes."""
    return in_training_order(docs, tempered_weights(docs))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into sequences of 1,024 token ids, numbered in training order."""
    return pack_documents(docs, order="training_place")


STAGES = [
    ("quality", quality),
    ("near_duplicates", near_duplicates),
    ("personal_data", personal_data),
    ("mixture", mixture),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Take all documents through every stage; one row per packed piece."""
    docs = spark.read.parquet(os.path.join(sf_dir, "documents.parquet"))
    for name, stage in STAGES:
        docs = store_for_run(stage(spark, docs, sf_dir), f"pipeline-{name}")
    return docs
