"""Turn a document table into padded training batches.

``STAGES`` run in order, each on what the one before kept: drop low quality,
keep one document of every group of near copies, drop documents with benchmark
passages, blank out credentials, and pack the rest into batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from inspectlake.llm import byte_network, decontaminate, packing, secret_scan, similar_texts, token_files
from inspectlake.llm.jobs import read_table, tokenizer_path
from inspectlake.workspace import run_dir


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality network, trained on the labelled ones, rejects."""
    net = byte_network.train_quality(docs, read_table(spark, sf_dir, "labels"))
    return byte_network.keep_good(docs, net)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the least id of every group of near copies."""
    copies = similar_texts.similar_groups(docs).where("component_id <> doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which benchmark passages make up a twentieth or more."""
    found = decontaminate.contamination(docs, read_table(spark, sf_dir, "benchmark")).where("contaminated")
    return docs.join(found, "doc_id", "left_anti").select(docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials by a mark; every document stays."""
    return secret_scan.redact(docs, secret_scan.train_on(docs))


def pack_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Give every document a place in a padded batch."""
    return packing.pack(token_files.token_counts(docs, tokenizer_path()))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_contaminated),
    ("secret scan", redact_secrets),
    ("packing", pack_batches),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a data folder; each result is stored before the next stage reads it."""
    folder = run_dir(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for place, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{place}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
