"""Document fingerprints: the least hashes of a text's word shingles.

A fingerprint is a sorted array of at most ``SIZE`` hashes. Two of them tell
how alike their texts are and how much of one lies in the other, one alone how
many distinct shingles its text has, and the fingerprint of several texts
together is made from theirs without reading the texts again.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scrubjay.operators.common import first_rows

#: Hashes kept; estimates err by about 1 / sqrt(SIZE) at most.
SIZE = 128
SHINGLE_WORDS = 5
#: Hashes lie below this.
HASH_RANGE = 2**63

# Large odd multipliers of the golden ratio and of a common 64-bit mixer.
_STEP, _MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9)


def least_hashes(text: str | None) -> np.ndarray:
    """The ``SIZE`` least distinct shingle hashes of the lower-cased text, in order.

    A text with fewer than ``SHINGLE_WORDS`` words is one shingle; a null,
    empty or blank one has none.
    """
    words = (text or "").lower().split()
    if not words:
        return np.empty(0, np.int64)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    width = min(SHINGLE_WORDS, len(words))
    shingles = np.zeros(len(words) - width + 1, np.uint64)
    for i in range(width):
        shingles = shingles * _STEP + hashes[i:i + len(shingles)]
    shingles = (shingles ^ (shingles >> np.uint64(32))) * _MIX
    shingles = (shingles ^ (shingles >> np.uint64(29))) >> np.uint64(1)
    return np.unique(shingles)[:SIZE].astype(np.int64)


def fingerprint(text: Column | str) -> Column:
    """The fingerprint of each text. Equal texts have equal fingerprints."""

    @F.pandas_udf("array<long>")
    def sketched(texts: pd.Series) -> pd.Series:
        return pd.Series([least_hashes(text) for text in texts], dtype=object)

    return sketched(text)


def merged(a: Column | str, b: Column | str) -> Column:
    """The fingerprint of two texts' shingles together."""
    return F.slice(F.array_sort(F.array_union(a, b)), 1, SIZE)


def merge_all(prints: DataFrame, fingerprint: str, by: Sequence[str] = ()) -> DataFrame:
    """One fingerprint per group of rows: all the group's shingles together.

    Repeated hashes are dropped first, and of the others each task sends on the least ones only.
    A group whose texts have no shingles is absent; without ``by`` there is always one row.
    """
    hashes = prints.select(*by, F.explode(fingerprint).alias("hash")).distinct()
    least = first_rows(hashes, SIZE, by, ["hash"])
    return least.groupBy(*by).agg(F.array_sort(F.collect_list("hash")).alias(fingerprint))


def resemblance(a: Column | str, b: Column | str) -> Column:
    """Estimated share of two texts' distinct shingles that both have; 1 if neither has any."""
    both = F.size(F.array_intersect(merged(a, b), F.array_intersect(a, b)))
    return F.when(F.size(merged(a, b)) == 0, 1.0).otherwise(both / F.size(merged(a, b)))


def containment(a: Column | str, b: Column | str) -> Column:
    """Estimated share of the distinct shingles of ``a`` that ``b`` has; 1 if ``a`` has none."""

    def reach(hashes):
        return F.when(F.size(hashes) == SIZE, F.array_max(hashes)).otherwise(F.lit(HASH_RANGE - 1))

    compared = F.filter(a, lambda hash: hash <= F.least(reach(a), reach(b)))
    return F.when(F.size(a) == 0, 1.0).when(F.size(compared) == 0, 0.0).otherwise(F.size(F.array_intersect(compared, b)) / F.size(compared))


def distinct_shingles(a: Column | str) -> Column:
    """Estimated number of distinct shingles; exact below ``SIZE``."""
    return F.when(F.size(a) < SIZE, F.size(a).cast("double")).otherwise((SIZE - 1) / (F.array_max(a) / float(HASH_RANGE)))


def as_text(a: Column | str) -> Column:
    """A fingerprint as text, 16 hexadecimal digits per hash."""
    return F.array_join(F.transform(a, lambda hash: F.lpad(F.hex(hash), 16, "0")), "")
