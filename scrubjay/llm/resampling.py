"""Importance resampling: draw the documents that look most like a target text collection.

Every run of one to three consecutive words is a feature, hashed into a fixed
number of buckets. A bucket's gain is the log ratio of its share in the target
texts to its share in all documents. A document's weight is the sum of its
features' gains; Gumbel noise derived from its id turns the highest scores into
a weighted sample without replacement, the same one in every run.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scrubjay.llm.frames import pick, unpack, with_picked
from scrubjay.operators.ordered import position_in_group
from scrubjay.session import materialize

BUCKETS = 10_000
#: Documents with fewer words are scored, never drawn.
LEAST_WORDS = 20
#: Share of the documents with enough words that is drawn, in percent.
DRAWN_PERCENT = 5
SEED = 42

# Letters and digits stay, A-Z in lower case; other ASCII bytes separate words. Bytes of longer UTF-8 characters stay.
_LOWERED = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()


def buckets(text: bytes | None) -> tuple[int, np.ndarray]:
    """The number of words of a UTF-8 text, and the bucket of each of its features.

    A CRC carries on where another one ended, so longer runs of words are
    hashed from shorter ones without joining them.
    """
    words = (text or b"").translate(_LOWERED).split()
    following = [b" " + word for word in words[1:]]
    single = list(map(crc32, words))
    double = list(map(crc32, following, single))
    triple = list(map(crc32, following[1:], double))
    hashes = single + double + triple
    return len(words), np.fromiter(hashes, np.int64, len(hashes)) % BUCKETS


def feature_counts(texts: DataFrame, text: str = "text") -> Counter[int]:
    """How many features of all texts fall into each bucket.

    Each task counts its own texts; Spark adds the counts up, and at most
    ``BUCKETS`` numbers reach the driver. Null and empty texts have no features.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[int] = Counter()
        for batch in batches:
            for value in batch["text"].to_pylist():
                counts.update(buckets(value)[1].tolist())
        yield pa.RecordBatch.from_pydict({"bucket": pa.array(counts.keys(), pa.int64()), "n": pa.array(counts.values(), pa.int64())})

    encoded = pick(texts, text=text).select(F.col("text").cast("binary").alias("text"))
    counted = encoded.mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    return Counter({row.bucket: row.n for row in counted.collect()})


def bucket_gains(documents: Counter[int], target: Counter[int]) -> list[int]:
    """Thousandths of the log ratio of each bucket's smoothed shares, rounded down."""
    documents_total, target_total = float(documents.total() + BUCKETS), float(target.total() + BUCKETS)
    return [math.floor(1000 * math.log((target[b] + 1) * documents_total / ((documents[b] + 1) * target_total))) for b in range(BUCKETS)]


def _noise(id: Column) -> Column:
    """Gumbel noise in thousandths, from a digest of the id (null: empty text)."""
    digest = F.sha2(F.concat(F.lit(f"{SEED}:"), F.coalesce(id.cast("string"), F.lit(""))), 256)
    drawn = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + 0.5) / 2.0**32
    return F.floor(-1000 * F.log(-F.log(drawn)))


def _scored(docs: DataFrame, gains: list[int]) -> DataFrame:
    """``docs`` (``id``, ``text`` and others) with ``n_words``, ``n_features``, ``weight`` and ``score`` for the text."""
    table = np.array(gains, np.int64)

    @F.pandas_udf("n_words long, n_features long, weight long")
    def weigh(texts: pd.Series) -> pd.DataFrame:
        found = [(words, len(own), int(table[own].sum())) for words, own in map(buckets, texts)]
        return pd.DataFrame(found, columns=["n_words", "n_features", "weight"])

    docs = docs.withColumn("measured", weigh(F.col("text").cast("binary"))).drop("text")
    docs = docs.select(*[c for c in docs.columns if c != "measured"], "measured.*")
    return docs.withColumn("score", F.col("weight") + _noise(F.col("id")))


def importance_sample(docs: DataFrame, gains: list[int], id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its id, ``n_words``, ``n_features``, ``weight``, ``score`` and ``rank``.

    ``rank`` counts the drawn documents from 1, best score first and equal
    scores by smaller id; it is null for the others. A null or empty text has
    no features and weight 0. Repeated rows are documents of their own, and an
    empty table gives an empty result. Other columns are ignored.
    """
    scored = materialize(_scored(pick(docs, id=id, text=text), gains), "scored")
    long_enough = F.col("n_words") >= LEAST_WORDS
    quota = DRAWN_PERCENT * scored.where(long_enough).count() // 100
    place = F.struct(-F.col("score"), "id", "n_features", "weight")
    ranked = position_in_group(scored.where(long_enough).withColumn("place", place), [], "place", "rank").drop("place")
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= quota, F.col("rank")).cast("long"))
    others = scored.where(~long_enough).withColumn("rank", F.lit(None).cast("long"))
    return ranked.unionByName(others).withColumnRenamed("id", id)


def draw_documents(docs: DataFrame, gains: list[int], id: str = "doc_id", text: str = "text") -> DataFrame:
    """The drawn rows of ``docs`` with all their columns unchanged.

    Only scores are sorted; texts stay where they are and are scored once more
    against the last drawn place. Rows that repeat that id and score all stay.
    """
    last = importance_sample(docs, gains, id, text).where("rank is not null").orderBy(F.desc("rank")).select("score", F.col(id).alias("id")).first()
    if last is None:
        return docs.limit(0)
    scored = _scored(with_picked(docs, id=id, text=text), gains)
    ties = (F.col("score") == last.score) & (F.col("id").isNull() | F.coalesce(F.col("id") <= F.lit(last.id), F.lit(False)))
    return unpack(scored.where((F.col("n_words") >= LEAST_WORDS) & ((F.col("score") > last.score) | ties)), docs.columns)
