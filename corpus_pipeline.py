"""From raw documents to packed training sequences.

Poor documents go first, then exact copies, near copies and documents that hold
benchmark passages; the rest is tokenised and packed. Every stage works on all that
the stage before kept.

    import corpus_pipeline
    corpus_pipeline.run(spark, "/data/corpus")
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ticklake.llm import jobs
from ticklake.llm.common import stored
from ticklake.llm.decontamination import drop_contaminated
from ticklake.llm.exact_dedup import drop_exact_duplicates
from ticklake.llm.packing import pack_documents
from ticklake.llm.quality import drop_poor
from ticklake.llm.simhash import drop_near_duplicates


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop what the quality classifier rejects."""
    return drop_poor(docs)


def keep_distinct(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return drop_exact_duplicates(docs)


def keep_dissimilar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def keep_unseen(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold benchmark passages."""
    return drop_contaminated(docs, jobs.read(spark, folder, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place all tokens in sequences of 2048."""
    return pack_documents(docs, jobs.word_tokenizer(), jobs.SEQUENCE)


STAGES = [
    ("quality classifier", keep_good),
    ("exact dedup", keep_distinct),
    ("SimHash near-dedup", keep_dissimilar),
    ("benchmark decontamination", keep_unseen),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``; each result is stored and read again."""
    docs = jobs.read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
