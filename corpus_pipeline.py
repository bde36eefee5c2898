"""Turn raw documents into packed training sequences.

Each stage gets all that the one before kept: low-quality texts go first, then one
document of each group of near-copies stays, then benchmark passages are cut out,
and what remains is packed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.llm.decontamination import remove_passages
from marketlens.llm.encoding import tokenizer_path
from marketlens.llm.packing import pack_documents
from marketlens.llm.quality import drop_low_quality
from marketlens.llm.similar_texts import drop_similar_texts
from marketlens.llm.storage import materialize


def keep_good_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that a classifier learned from the labelled ones rejects."""
    return drop_low_quality(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group that shares most of its word 5-grams."""
    return drop_similar_texts(docs)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut benchmark passages out of the texts."""
    return remove_passages(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode the texts and place them in training sequences."""
    return pack_documents(docs, tokenizer_path("byte_bpe_50k.json"))


STAGES = [
    ("quality classifier", keep_good_texts),
    ("n-gram Jaccard join", keep_one_of_similar),
    ("benchmark decontamination", remove_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder, each reading what the one before wrote."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), "corpus")
    return docs
