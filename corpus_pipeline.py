"""From raw documents to packed training sequences.

Each stage takes what the one before kept, written as Parquet and read again, and all but the last return the
columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimlens.llm import decontaminate, exact_dedup, language_id, near_dedup, packing
from claimlens.llm.common import let_workers_import, new_folder, table


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose language is recognised."""
    let_workers_import(spark)
    found = language_id.identify(docs, language_id.train(docs))
    return found.where("accepted").select(*docs.columns)


def one_of_each_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each text."""
    return exact_dedup.drop_duplicates(docs)


def one_of_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group that shares four fifths of its 5-word shingles."""
    let_workers_import(spark)
    return near_dedup.drop_similar(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that don't repeat the benchmark."""
    return decontaminate.drop_contaminated(docs, table(spark, folder, "benchmark"))


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Where each document stands in the training sequences."""
    let_workers_import(spark)
    return packing.pack_documents(docs)


STAGES = [
    ("language", known_language),
    ("exact duplicates", one_of_each_text),
    ("near duplicates", one_of_similar),
    ("benchmark", without_benchmark),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = table(spark, sf_dir, "documents")
    folder = new_folder(spark, "pipeline")
    for at, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{at}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
