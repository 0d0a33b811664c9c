"""A table of bits that tells tasks which hashes matter, of one size whatever their number.

Every listed hash is recognised. Of the others few are taken for listed ones as
long as the table is mostly empty, so it saves work but never decides a result.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 26


def empty_table() -> np.ndarray:
    return np.zeros(2**BITS // 64, np.uint64)


def table_of(hashes: DataFrame, name: str) -> np.ndarray:
    """The table that lists the 64-bit hashes in column ``name``; tasks set the bits, the driver joins them."""
    place = F.shiftrightunsigned(name, 64 - BITS)
    bit = F.expr("shiftleft(1L, cast(place & 63 as int))")
    rows = hashes.select(place.alias("place")).groupBy(F.shiftright("place", 6).alias("slot")).agg(F.bit_or(bit).alias("bits")).toArrow()
    table = empty_table()
    table[rows["slot"].to_numpy()] = rows["bits"].to_numpy().view(np.uint64)
    return table


def listed(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each hash may be listed."""
    place = hashes >> np.uint64(64 - BITS)
    return (table[place >> np.uint64(6)] >> (place & np.uint64(63))) & np.uint64(1) == 1
