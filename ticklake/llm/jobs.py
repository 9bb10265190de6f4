"""The corpus operators over a folder of tables: ``documents``, ``benchmark``, ``pages``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import table_path
from . import class_model, decontamination, exact_dedup, languages, main_text, packing, pivot_clusters, quality, repeated_text, secrets, sharding, simhash

SHARDS = 16
SEQUENCE = 2048


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, table))


def word_tokenizer() -> str:
    """The tokenizer file for packing, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def shards(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document goes among 16 shards, and among 17."""
    return sharding.shard_manifest(read(spark, folder, "documents"), SHARDS)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's probability of poor quality and whether it is rejected."""
    return quality.quality_scores(read(spark, folder, "documents")).drop("row")


def language_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's probability under a class language model of the corpus."""
    return class_model.score_documents(read(spark, folder, "documents"))


def repeats_removed(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages of 100 bytes that occur earlier."""
    return repeated_text.remove_repeats(read(spark, folder, "documents"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Each document with the one that stays of its group of equal texts."""
    return exact_dedup.exact_duplicates(read(spark, folder, "documents")).drop("row")


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds passwords, keys and tokens."""
    return secrets.secret_report(read(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold passages of the benchmark, with the places."""
    return decontamination.contaminated(read(spark, folder, "documents"), read(spark, folder, "benchmark")).drop("row")


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's fingerprint and group of near duplicates."""
    return simhash.near_duplicates(read(spark, folder, "documents")).drop("kept", "row")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The place of each document's tokens in sequences of 2048."""
    return packing.pack_documents(read(spark, folder, "documents"), word_tokenizer(), SEQUENCE)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each web page."""
    return main_text.extract_main_text(read(spark, folder, "pages"))


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Each vector's cluster among eight, with how tight the clusters are."""
    return pivot_clusters.centroid_clusters(read(spark, folder, "embeddings"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's language by its letters; a quarter of the labels is held out for testing."""
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 4 == 2
    found = languages.identify_languages(read(spark, folder, "documents"), ~held_out)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted", "nats")
