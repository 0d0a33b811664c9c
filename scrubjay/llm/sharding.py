"""Assigning rows to shards on a consistent-hash ring with bounded loads."""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scrubjay.llm.frames import number_in_group, pick
from scrubjay.session import materialize

SHARDS = 40
#: Places of each shard on the ring.
VIRTUAL_NODES = 64


def ring(shards: int = SHARDS, nodes: int = VIRTUAL_NODES) -> tuple[np.ndarray, np.ndarray]:
    """Positions on the ring, ascending, and the shard at each."""
    places = sorted((xxhash.xxh64_intdigest(f"shard {s} node {v}") >> 1, s) for s in range(shards) for v in range(nodes))
    return np.array([p for p, _ in places], np.int64), np.array([s for _, s in places], np.int64)


def fill_shards(arcs: dict[int, int], owners: np.ndarray, shards: int = SHARDS) -> list[tuple[int, int, int, int]]:
    """Ranges of each arc's rows by shard: (arc, first rank, shard, first slot).

    Every shard takes the mean number of rows, the first ones one more where
    the mean is no whole number. Rows that reach a full shard move on to the
    next place clockwise. The work depends on the size of the ring only.
    """
    total = sum(arcs.values())
    room = [total // shards + (s < total % shards) for s in range(shards)]
    size, used = len(owners), [0] * shards
    moving = [(arc, arc, 0, count) for arc, count in sorted(arcs.items())]
    plan = []
    while moving:
        onward = []
        for place, arc, first, count in moving:
            shard = int(owners[place])
            taken = min(count, room[shard] - used[shard])
            if taken:
                plan.append((arc, first, shard, used[shard]))
                used[shard] += taken
            if taken < count:
                onward.append(((place + 1) % size, arc, first + taken, count - taken))
        moving = onward
    return sorted(plan)


def assign_shards(docs: DataFrame, id: str = "doc_id", text: str = "text", shards: int = SHARDS) -> DataFrame:
    """``id``, ``size`` (UTF-8 bytes plus 16), ``text_crc32``, ``shard`` and ``slot`` of every row.

    A row's id decides its place on the ring, and it goes to the first shard
    clockwise with room. Row counts of shards differ by one at most, and slots
    run from 0 without gaps in each. A null text counts as empty; a null id is
    hashed like any other; repeated rows each take a slot; an empty table gives
    an empty one.
    """
    places, owners = ring(shards)

    @F.pandas_udf("long")
    def arc(hash: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(places, hash.to_numpy(np.int64) & (2**63 - 1)) % len(places))

    body = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    rows = pick(docs, id=id, text=text).select(
        "id", (F.octet_length(body) + F.lit(16)).cast("long").alias("size"), F.crc32(body).alias("text_crc32"),
        arc(F.xxhash64("id")).alias("arc"),
    )
    rows = materialize(rows, "sharding")
    counts = {row["arc"]: row["count"] for row in rows.groupBy("arc").count().collect()}
    plan = np.array(fill_shards(counts, owners, shards), np.int64).reshape(-1, 4).T
    starts = (plan[0] << 48) + plan[1]

    @F.pandas_udf("shard int, slot long")
    def placed(arc: pd.Series, rank: pd.Series) -> pd.DataFrame:
        at = np.searchsorted(starts, (arc.to_numpy(np.int64) << 48) + rank.to_numpy(np.int64), "right") - 1
        return pd.DataFrame({"shard": plan[2][at].astype(np.int32), "slot": plan[3][at] + rank.to_numpy(np.int64) - plan[1][at]})

    ranked = number_in_group(rows, "arc", counts, ["id", "text_crc32"]).withColumn("at", placed("arc", "rank"))
    return ranked.select(F.col("id").alias(id), "size", "text_crc32", "at.shard", "at.slot")
