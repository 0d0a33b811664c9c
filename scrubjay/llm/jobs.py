"""One job per operator: each reads tables of a folder and returns its full result.

Every job is ``job(spark, folder)``. The folder holds ``documents``,
``embeddings``, ``pages``, ``labels`` and ``benchmark`` as Parquet. Jobs that tokenize read
vocabulary files from the folder in the environment variable ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scrubjay.functions.expressions import nan_to_null
from scrubjay.llm import byte_bpe, html_text, neighbours, packing, personal, phrases, quality, resampling, sharding, simhash, substrings, toxicity
from scrubjay.session import materialize

WORD_VOCABULARY = "word_bpe_49k.json"
BYTE_RANKS = "byte_bpe_multi_50k.tiktoken"
QUERY_STEP = 50
MODERATED_KINDS = ["insult", "threat", "hate"]


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each tokenized document goes in sequences of 4,096 tokens."""
    pieces = packing.token_pieces(read(spark, folder, "documents"), vocabulary(WORD_VOCABULARY), with_ids=False)
    return packing.pack(materialize(pieces, "pieces"), ["doc_id", "piece", "ids_crc32"])


def quality_weights(spark: SparkSession, docs: DataFrame, folder: str) -> list[float]:
    """N-gram weights of ``docs`` against the documents that the folder's labels call good."""
    return quality.ngram_weights(docs, quality.trusted_ids(read(spark, folder, "labels")))


def judge_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts, score and verdict of every document."""
    docs = read(spark, folder, "documents")
    return quality.quality_report(docs, quality_weights(spark, docs, folder))


def find_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document: counts by kind, a digest of the patterns' spans, and all spans."""
    docs = read(spark, folder, "documents")
    found = personal.find_personal(docs, personal.train_tagger(docs))
    counts = [F.regexp_count("base", F.lit(kind + ":")).cast("long").alias(f"n_{kind}") for kind in personal.KINDS]
    return found.select("doc_id", *counts, F.sha2("base", 256).alias("base_sha256"), "spans")


def extract_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page and its length."""
    found = html_text.extract_text(read(spark, folder, "pages"))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without passages that an earlier document holds, and what was removed."""
    cleaned = substrings.remove_repeats(read(spark, folder, "documents"), repeats="removed")
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda acc, r: acc + r["end"] - r["start"])
    return cleaned.select("doc_id", "text", F.coalesce(removed, F.lit(0)).alias("removed_chars"), "removed")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth embedding."""
    return neighbours.nearest(read(spark, folder, "embeddings"), F.col("id") % QUERY_STEP == 0)


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document, with row counts of shards one apart at most."""
    placed = sharding.assign_shards(read(spark, folder, "documents"))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"),
    )


def flag_toxic(spark: SparkSession, folder: str) -> DataFrame:
    """Probabilities of low quality and, given that, of toxicity for every document, and the verdict."""
    docs = read(spark, folder, "documents")
    labels = read(spark, folder, "labels").select("doc_id", (1 - F.col("quality")).alias("low_quality"), "toxic")
    # The sample is drawn before the texts are read for it.
    sampled = labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(toxicity.TRAINING_DOCUMENTS)
    chain = toxicity.train_chain(docs.select("doc_id", "text").join(F.broadcast(sampled), "doc_id"), ["low_quality", "toxic"])
    scored = toxicity.score_toxicity(docs, chain, ["p_low_quality", "p_toxic"])
    return scored.withColumn("toxic", F.coalesce(F.col("p_toxic") >= 0.5, F.lit(False)))


def link_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash of every document and the smallest id reachable through close fingerprints."""
    return simhash.near_duplicates(read(spark, folder, "documents")).select("doc_id", _hex("fingerprint"), "component_id")


def _hex(name: str) -> Column:
    return F.lower(F.lpad(F.hex(name), 16, "0")).alias(name)


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of every document's byte-level BPE ids and of the bytes they decode to."""
    ranks = vocabulary(BYTE_RANKS)
    encoded = byte_bpe.encode(read(spark, folder, "documents"), ranks).withColumn("decoded", byte_bpe.decode("ids", ranks))
    return encoded.select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def sample_like_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """Weight, score and place of every document in a sample that resembles the ``benchmark`` texts."""
    docs = read(spark, folder, "documents")
    target = resampling.feature_counts(read(spark, folder, "benchmark"))
    gains = resampling.bucket_gains(resampling.feature_counts(docs), target)
    return resampling.importance_sample(docs, gains).select("doc_id", "n_features", "weight", "score", "rank")


def mine_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest word collocations of each language of ``documents``."""
    return phrases.collocations(read(spark, folder, "documents"))


def estimate_moderation(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each text of ``moderated_texts`` holds an insult, a threat or hate, learned from the judged ones.

    A kind that nobody judged is null.
    """
    # Writers hide words behind capitals and a 0 for an o.
    texts = read(spark, folder, "moderated_texts").withColumn("plain", F.translate(F.lower("body"), "0", "o"))
    judged = texts.agg(*[F.count(kind).alias(kind) for kind in MODERATED_KINDS]).first()
    kinds = [kind for kind in MODERATED_KINDS if judged[kind]]
    chain = toxicity.train_chain(texts, kinds, "plain") if kinds else None
    scored = toxicity.score_toxicity(texts, chain, kinds or MODERATED_KINDS, "text_id", "plain")
    return scored.select("text_id", *[nan_to_null(k).alias(k) if k in scored.columns else F.lit(None).cast("double").alias(k) for k in MODERATED_KINDS])
