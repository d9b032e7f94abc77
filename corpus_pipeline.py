"""From raw documents to training files: five stages, each written before the next one reads it.

``STAGES`` lists them in order.  A stage takes the session, the documents that its
predecessor kept and the data folder, and returns the documents it keeps; the last
one returns what it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lapsewatch.llm import decontaminate, mixing, quality, simhash, token_files
from lapsewatch.llm.store import materialise, shared_path


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are junk or toxic."""
    return quality.good_documents(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return simhash.first_of_each_group(docs, shingle_words=3)


def keep_unseen(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold ten consecutive words of a benchmark item."""
    return decontaminate.clean_documents(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"), window=10)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or thin out documents until their sources have the shares 1, 2, 3 in turn."""
    return mixing.mixed_documents(docs, mixing.repeating_weights(docs, [1, 2, 3]))


def write_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Write token id files and return each document's place and checksum in them."""
    path = shared_path(spark, "training-tokens")
    token_files.write_token_files(docs, path)
    return token_files.read_token_files(spark, path)


STAGES = [
    ("quality", keep_good),
    ("near duplicates", keep_one_of_each),
    ("decontamination", keep_unseen),
    ("mixing", mix),
    ("token files", write_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
