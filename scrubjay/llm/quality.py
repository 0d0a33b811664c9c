"""Rule-based and statistical quality filtering with built-in functions only.

A document is scored by importance weights: its hashed word unigrams and
bigrams are compared under two multinomials, one counted on trusted documents
and one on the whole raw corpus. The mean log-likelihood ratio per n-gram does
not depend on the length of a text. It is compared with the scores of trusted
documents that were not counted, so the threshold fits a corpus of any size, and
the same text always gets the same verdict from the same corpus.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scrubjay.llm.frames import pick, unpack, with_picked

BUCKETS = 16384
#: Labelled documents that the trusted multinomial is counted on, at most.
TRUSTED_DOCUMENTS = 20000
#: Counts added to each bucket.
SMOOTHING = 20
#: One in so many trusted documents is not counted but scored, to set the threshold.
HELD_OUT = 5
#: Share of these that score below the threshold.
BELOW_THRESHOLD = 0.005
MIN_WORDS = 50
SYMBOLS = r"[#*$%&|<>]"


def _words(text: Column) -> Column:
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), "")


def _neighbours(values: str, combine) -> Column:
    """``combine`` of each element with the one after it."""
    rest = F.greatest(F.size(values) - 1, F.lit(0))
    return F.zip_with(F.slice(values, F.lit(1), rest), F.slice(values, F.lit(2), rest), combine)


def _with_ngrams(docs: DataFrame) -> DataFrame:
    """Add ``hashes`` of the words, ``pairs`` of each two neighbouring words, and ``grams``, both together."""
    docs = docs.withColumn("hashes", F.transform("words", lambda w: F.xxhash64(w))).drop("words")
    docs = docs.withColumn("pairs", _neighbours("hashes", lambda a, b: F.xxhash64(a, b)))
    return docs.withColumn("grams", F.concat("hashes", "pairs")).drop("hashes")


def _bucket(gram: Column | str) -> Column:
    return F.pmod(gram, F.lit(BUCKETS)).cast("int")


def trusted_ids(labels: DataFrame, id: str = "doc_id", quality: str = "quality", most: int = TRUSTED_DOCUMENTS) -> DataFrame:
    """Ids of at most ``most`` documents labelled good (1), picked by a hash of their id."""
    good = pick(labels, id=id, quality=quality).where("quality = 1 and id is not null").select("id").distinct()
    return good.orderBy(F.xxhash64("id"), "id").limit(most)


def ngram_weights(docs: DataFrame, trusted: DataFrame, id: str = "doc_id", text: str = "text") -> list[float]:
    """Log ratio of each bucket's share in the trusted documents to its share in all documents, less the threshold.

    So a document is good if its mean weight is 0 or more. ``SMOOTHING`` is added to the counts of a bucket and to those expected there,
    so rare n-grams weigh little. The result has ``BUCKETS`` numbers, whatever
    the corpus size; without trusted documents all are 0.
    """
    held_out = F.pmod(F.xxhash64("id", F.lit("held out")), F.lit(HELD_OUT)) == 0
    marked = pick(docs, id=id, text=text).join(F.broadcast(trusted.withColumn("counted", ~held_out)), "id", "left")
    grams = _with_ngrams(marked.select("counted", _words(F.col("text")).alias("words")))
    buckets = grams.select("counted", F.explode_outer("grams").alias("gram")).where("gram is not null").groupBy(_bucket("gram").alias("bucket"))
    counts = buckets.agg(F.count("*").alias("raw"), F.count_if("counted").alias("good")).collect()
    share = sum(row.good for row in counts) / max(1, sum(row.raw for row in counts))
    weights = [0.0] * BUCKETS
    for row in counts if share else []:
        weights[row.bucket] = math.log((row.good + SMOOTHING) / (share * row.raw + SMOOTHING))
    scores = grams.where(~F.col("counted")).select(_mean_weight(weights).alias("score"))
    held, lowest = scores.agg(F.count("score"), F.percentile_approx("score", BELOW_THRESHOLD, 10000)).first()
    # The fewer documents are held out, the less they say how low a good one can score.
    threshold = lowest - abs(lowest) / math.sqrt(held) if held else 0.0
    # A little lower, as weights are rounded before use.
    return [w - threshold + 1e-4 for w in weights] if share else weights


def _mean_weight(weights: list[float]) -> Column:
    """The mean weight of a row's ``grams``; 0 without any."""
    table = F.split(F.lit(",".join(f"{w:.5f}" for w in weights)), ",").cast("array<double>")
    total = F.aggregate("grams", F.lit(0.0), lambda acc, g: acc + F.get(table, _bucket(g)))
    return F.when(F.size("grams") > 0, total / F.size("grams")).otherwise(0.0)


def _measured(docs: DataFrame, weights: list[float]) -> DataFrame:
    """Counts, score and verdicts of each row's ``text``; every other column stays."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    docs = docs.withColumn("words", _words(F.col("text")))
    docs = docs.withColumns({
        "n_words": F.size("words").cast("long"),
        "word_chars": F.length(F.array_join("words", "")).cast("long"),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOLS)).cast("long"),
        "lines": lines,
    })
    docs = docs.withColumn("n_dup_lines", (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long")).drop("lines")
    docs = _with_ngrams(docs)
    docs = docs.withColumn("score", _mean_weight(weights)).drop("grams")

    # Two neighbouring pairs of words make a window of three. Its place replaces the low bits of its hash, so
    # sorting plain numbers brings equal windows together with their places.
    docs = docs.withColumn("low", F.expr("shiftleft(1L, length(bin(n_words))) - 1"))
    windows = F.transform(
        _neighbours("pairs", lambda a, b: F.xxhash64(a, b)),
        lambda h, i: h.bitwiseOR(F.col("low")).bitwiseXOR(F.col("low")).bitwiseOR(i.cast("long")),
    )
    docs = docs.withColumn("windows", F.sort_array(windows)).drop("pairs")
    again = _neighbours("windows", lambda a, b: F.when(
        a.bitwiseOR(F.col("low")) == b.bitwiseOR(F.col("low")),
        F.array(a.bitwiseAND(F.col("low")), b.bitwiseAND(F.col("low"))),
    ))
    docs = docs.withColumn("again", F.array_distinct(F.flatten(F.array_compact(again)))).drop("windows", "low")
    covered = F.flatten(F.transform("again", lambda i: F.array(i, i + 1, i + 2)))
    docs = docs.withColumn("n_repeat_words", F.size(F.array_distinct(covered)).cast("long")).drop("again")

    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    # The row number, never negative, keeps Spark from copying these expressions into a filter on the verdict.
    docs = docs.withColumn("base_failed", failed & (F.monotonically_increasing_id() >= 0))
    return docs.withColumn("kept", ~F.col("base_failed") & (F.col("score") >= 0))


MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "score", "base_failed", "kept"]


def quality_report(docs: DataFrame, weights: list[float], id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its id, counts, score and verdict.

    A null or empty text has no words and fails. Repeated rows each get their
    own equal result, an empty table gives an empty one, and other columns are
    ignored.
    """
    return _measured(pick(docs, **{id: id, "text": text}), weights).select(id, *MEASURES)


def keep_good(docs: DataFrame, weights: list[float], text: str = "text") -> DataFrame:
    """The rows of ``docs`` that pass, with all their columns unchanged."""
    return unpack(_measured(with_picked(docs, text=text), weights).where("kept"), docs.columns)
