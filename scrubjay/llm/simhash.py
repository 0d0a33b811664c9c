"""Near-duplicate documents by SimHash, found through Golay-code keys.

A 64-bit fingerprint is cut into three segments. When two fingerprints differ
in at most two bits, some segment is equal in both while the next one (in
cyclic order) differs in at most one bit. So each fingerprint gets keys made of
one exact segment and the codeword indices near the next one: in the perfect
(23, 12) Golay code, two words one bit apart always share the index of a
codeword within distance three or four. Equal keys give candidates and the bit
distance confirms them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scrubjay.llm.components import connected
from scrubjay.llm.frames import pick
from scrubjay.session import materialize

SHINGLE_WORDS = 3
MAX_BITS = 2
SEED = 42
#: Keys shared by more fingerprints than this are linked without comparing pairs.
CROWDED = 32
#: Width and lowest bit of the three segments.
SEGMENTS = ((22, 42), (21, 21), (21, 0))
#: Generator polynomial of the (23, 12) Golay code, x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
GENERATOR = 0b110001110101


def fingerprint(text: str | None, shingle: int = SHINGLE_WORDS) -> int:
    """SimHash of the word shingles of ``text``, repeats counted; 0 without words."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    last = max(1, len(words) - shingle + 1)
    stops = ends[len(ends) - last:].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(line[a:b], SEED) for a, b in zip(starts, stops)), np.uint64, last)
    ones = np.zeros(64, np.int64)
    for block in range(0, last, 65536):
        part = hashes[block:block + 65536].astype(">u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > last).tobytes(), "big")


def with_fingerprints(docs: DataFrame, id: str = "doc_id", text: str = "text", shingle: int = SHINGLE_WORDS) -> DataFrame:
    """``id``, ``text_hash`` and ``fingerprint`` (the 64 bits as a signed long) of every row."""

    @F.pandas_udf("long")
    def prints(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle) for t in texts], np.uint64).view(np.int64))

    return pick(docs, id=id, text=text).select("id", F.xxhash64("text").alias("text_hash"), prints("text").alias("fingerprint"))


@lru_cache(maxsize=1)
def _golay() -> tuple[np.ndarray, np.ndarray]:
    """Remainders of the 4,096 data words, and for each syndrome the error patterns
    to codewords worth a key: the nearest one, and at distance three also those at four."""
    remainders = np.arange(4096, dtype=np.int64) << 11
    for bit in range(22, 10, -1):
        high = (remainders >> bit) & 1
        remainders ^= high * (GENERATOR << (bit - 11))
    errors: list[list[int]] = [[] for _ in range(2048)]
    for weight in range(5):
        for bits in combinations(range(23), weight):
            pattern = sum(1 << b for b in bits)
            syndrome = int(remainders[pattern >> 11]) ^ (pattern & 2047)
            if weight < 4 or errors[syndrome] and errors[syndrome][0].bit_count() == 3:
                errors[syndrome].append(pattern)
    table = np.full((2048, 6), -1, np.int64)
    for syndrome, patterns in enumerate(errors):
        table[syndrome, :len(patterns)] = patterns
    return remainders, table


def golay_keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of each fingerprint (unsigned), as the row number and the key of each."""
    remainders, table = _golay()
    parts = [(prints >> np.uint64(low)).astype(np.int64) & ((1 << width) - 1) for width, low in SEGMENTS]
    rows, keys = [], []
    for k in range(3):
        exact, near = parts[k], parts[(k + 1) % 3]
        errors = table[remainders[near >> 11] ^ (near & 2047)]
        found, column = np.nonzero(errors >= 0)
        index = (near[found] ^ errors[found, column]) >> 11
        rows.append(found)
        keys.append((k << 34) | (exact[found] << 12) | index)
    return np.concatenate(rows), np.concatenate(keys)


def _keyed(prints: DataFrame) -> DataFrame:
    def keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            values = batch["fingerprint"].to_numpy(np.int64)
            rows, key = golay_keys(values.view(np.uint64))
            yield pd.DataFrame({"key": key, "fingerprint": values[rows]})

    return prints.select("fingerprint").mapInPandas(keys, "key long, fingerprint long")


def similar_prints(prints: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` between distinct fingerprints that join all within two bits of each other.

    Every returned link is within two bits, and any two fingerprints within two
    bits are connected through returned links. Keys that more than ``CROWDED``
    fingerprints share are not paired up: their fingerprints each name the 65
    values within one bit and link to the least fingerprint naming the same
    value, which finds exactly the neighbours within two bits in linear space.
    """
    keyed = materialize(_keyed(prints), "simhash-keys")
    sizes = keyed.groupBy("key").agg(F.count("*").alias("members")).where("members > 1")
    shared = materialize(keyed.join(sizes, "key"), "simhash-shared")

    few = shared.where(F.col("members") <= CROWDED)
    pairs = few.select("key", F.col("fingerprint").alias("a")).join(few.select("key", F.col("fingerprint").alias("b")), "key")
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= MAX_BITS
    pairs = pairs.where((F.col("a") < F.col("b")) & near).select("a", "b").distinct()

    many = shared.where(F.col("members") > CROWDED).select("fingerprint").distinct()
    flips = F.array(F.lit(0).cast("long"), *[F.lit(v).cast("long") for v in (1 << np.arange(64, dtype=np.uint64)).view(np.int64).tolist()])
    named = many.select("fingerprint", F.explode(flips).alias("flip"))
    named = named.select("fingerprint", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("middle"))
    least = named.groupBy("middle").agg(F.min("fingerprint").alias("a"), F.count("*").alias("n")).where("n > 1")
    starred = named.join(least, "middle").where("a < fingerprint").select("a", F.col("fingerprint").alias("b")).distinct()
    return pairs.union(starred)


def _grouped(prints: DataFrame) -> DataFrame:
    """Each distinct fingerprint with its least id, its first document and ``root``, the least fingerprint of its group."""
    document = F.struct("id", "text_hash")
    distinct = prints.groupBy("fingerprint").agg(F.min("id").alias("least"), F.min(document).alias("first"))
    roots = connected(similar_prints(distinct))
    classes = distinct.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    return classes.withColumn("root", F.coalesce("root", "fingerprint"))


def near_duplicates(docs: DataFrame, id: str = "doc_id", text: str = "text", shingle: int = SHINGLE_WORDS) -> DataFrame:
    """One row per document: its id, ``fingerprint`` (long) and ``component_id``.

    ``component_id`` is the smallest id reachable through fingerprints that
    differ in at most two bits. Texts without words, null ones included, have
    fingerprint 0 and link like any other. Repeated rows share a component, an
    empty table gives an empty one, and other columns are ignored.
    """
    prints = materialize(with_fingerprints(docs, id, text, shingle), "simhash-prints")
    classes = _grouped(prints)
    owners = classes.groupBy("root").agg(F.min("least").alias("component_id"))
    classes = classes.join(owners, "root").select("fingerprint", "component_id")
    return prints.join(classes, "fingerprint").select(F.col("id").alias(id), "fingerprint", "component_id")


def keep_one_each(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` with one document of each near-duplicate group, all columns unchanged.

    The document with the smallest id stays; a null id counts as the smallest,
    and of different texts under one id the one with the least hash comes
    first. Documents of different groups never compete, even under one id.
    """
    groups = _grouped(materialize(with_fingerprints(docs, id, text), "simhash-prints"))
    kept = groups.groupBy("root").agg(F.min("first").alias("first")).select(F.col("first.id").alias("kept_id"), F.col("first.text_hash").alias("kept_hash"))
    slots = [f"slot{i}" for i in range(len(docs.columns))]
    at, body = slots[docs.columns.index(id)], slots[docs.columns.index(text)]
    rows = docs.toDF(*slots).withColumn("text_hash", F.xxhash64(body))
    rows = rows.join(kept, F.col(at).eqNullSafe(F.col("kept_id")) & (F.col("text_hash") == F.col("kept_hash")), "left_semi")
    return rows.dropDuplicates([at, "text_hash"]).drop("text_hash").toDF(*docs.columns)
