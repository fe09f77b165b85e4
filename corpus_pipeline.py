"""The corpus pipeline: from raw documents to encoded training text.

Every stage takes the documents that the one before has kept and writes what it keeps as Parquet.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from edgetally.llm import decontaminate, exact_dedup, jaccard, language_id, piece_lattice
from edgetally.llm.texts import read_documents
from edgetally.session import scratch_dir


def identify_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents in no recognisable language."""
    return language_id.keep_identified(docs, language_id.fit(docs))


def drop_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one of all documents with the same text."""
    return exact_dedup.drop_exact_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one of all documents that share most of their 5-word shingles."""
    return jaccard.keep_one_of_each(docs)


def drop_benchmark(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that contain an item of the benchmark."""
    return decontaminate.drop_leaks(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """SentencePiece ids of what is left."""
    return piece_lattice.encode(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("language", identify_language),
    ("exact copies", drop_copies),
    ("near copies", drop_near_copies),
    ("benchmark", drop_benchmark),
    ("encoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; what each one keeps is written to the shared folder."""
    docs, folder = read_documents(spark, tables_dir), scratch_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
