"""The operators of this subpackage applied to the tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inspectlake.llm import (
    byte_network,
    byte_pairs,
    cascade,
    decontaminate,
    packing,
    periodic_runs,
    quotes,
    ranked_search,
    secret_scan,
    similar_texts,
    suffixes,
    token_files,
    warc,
)
from inspectlake.workspace import run_dir


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def decontamination_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents contain benchmark passages, and how much of them."""
    documents = read_table(spark, data_dir, "documents")
    return decontaminate.contamination(documents, read_table(spark, data_dir, "benchmark")).drop("items")


def quality_rules_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    return cascade.apply_rules(read_table(spark, data_dir, "documents"))


def secret_scan_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials found in every document."""
    documents = read_table(spark, data_dir, "documents")
    return secret_scan.digest_spans(secret_scan.scan(documents, secret_scan.train_on(documents)))


def tokenizer_path() -> str:
    """The tokenizer that all token ids and token counts come from."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def token_files_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token ids, then read the files back."""
    return token_files.tokenize_to_files(read_table(spark, data_dir, "documents"), tokenizer_path())


def packing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """A batch and slot for every document, padded to optimal length buckets."""
    return packing.pack(token_files.token_counts(read_table(spark, data_dir, "documents"), tokenizer_path()))


def conversations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All conversations in reply order, without what their messages quote."""
    return quotes.build_conversations(read_table(spark, data_dir, "conversations"))


def archives_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as web archives, then read every record back and check its payload."""
    warc.register(spark)
    folder = run_dir(spark, "archives")
    warc.write_archives(read_table(spark, data_dir, "pages"), folder)
    return warc.page_records(spark.read.format("warc").option("payload", "check").load(folder))


def quality_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, from a network trained on the labelled ones."""
    documents = read_table(spark, data_dir, "documents")
    net = byte_network.train_quality(documents, read_table(spark, data_dir, "labels"))
    return byte_network.score_quality(documents, net)


def similar_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies that every document belongs to: four-word shingles, 85% alike."""
    return similar_texts.similar_groups(read_table(spark, data_dir, "documents"), size=4, percent=85)


def repeated_strings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without its 100-byte strings that occur earlier in the corpus."""
    cleaned = suffixes.remove_copies(read_table(spark, data_dir, "documents"), length=100)
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, span: total + span["to"] - span["from"])
    return cleaned.select(
        "doc_id",
        "n_bytes",
        removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def byte_pairs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of every document, and the document back from them, as digests."""
    vocabulary = byte_pairs.Vocabulary(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    encoded = byte_pairs.encode(read_table(spark, data_dir, "documents"), vocabulary)
    return byte_pairs.decode(encoded, vocabulary).select(
        "doc_id", "n_tokens", F.sha2("packed", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def ranked_search_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    return ranked_search.search(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def describe_runs(documents: DataFrame) -> DataFrame:
    """Every document's longest run of repeating words, and digests of all runs and of the text without them."""
    runs = F.col("runs")
    longest = F.array_max(F.transform(runs, lambda r: F.struct(r["length"], -r["start"], -r["period"])))
    listed = F.transform(runs, lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    found = periodic_runs.collapse(documents).withColumn("longest", longest)
    start, length, period = -F.col("longest.col2"), F.col("longest.length"), -F.col("longest.col3")
    return found.select(
        "doc_id",
        F.size(runs).cast("long").alias("n_runs"),
        start.alias("start"),
        length.alias("length"),
        period.alias("period"),
        F.floor(1000 * length / period).alias("exponent_milli"),
        F.sha2(F.array_join(listed, ""), 256).alias("runs_sha256"),
        F.sha2("text", 256).alias("collapsed_sha256"),
    )
