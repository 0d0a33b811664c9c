"""Turn raw documents into packed training sequences, stage by stage.

Each stage takes ``(spark, docs, folder)`` and returns the documents it keeps;
its result is stored before the next stage reads it. ``folder`` holds the
``labels`` that the quality stage learns from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scrubjay.llm import jobs, packing, personal, quality, simhash, substrings
from scrubjay.session import materialize


def reject_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Only documents that pass the quality rules."""
    return quality.keep_good(docs, jobs.quality_weights(spark, docs, folder))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return simhash.keep_one_each(docs)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without passages that an earlier one holds."""
    return substrings.remove_repeats(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    return personal.mask_personal(docs, personal.train_tagger(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token pieces of all documents with their places in training sequences."""
    pieces = materialize(packing.token_pieces(docs, jobs.vocabulary(jobs.WORD_VOCABULARY)), "pieces")
    return packing.pack(pieces, ["doc_id", "piece", "ids_crc32"])


STAGES = [
    ("quality rules", reject_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", remove_repeated_passages),
    ("personal data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages on the folder's ``documents``."""
    docs = jobs.read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
