"""Approximate nearest neighbours with a forest of random-projection trees."""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scrubjay.llm.frames import pick
from scrubjay.session import materialize

TREES = 6
#: Vectors that the trees' splits are fitted on, at most. Every vector is indexed.
SAMPLE = 20_000
#: Vectors in a leaf, about, as long as the sample leaves ``LEAF_SAMPLE`` of its own to each.
LEAF_ROWS, LEAF_SAMPLE = 1000, 8
#: Leaves that each query searches in all trees together, as a share of one tree's leaves, and the least number.
#: Vectors without clusters need this many for nine in ten true neighbours; clustered ones far fewer.
SEARCHED, LEAST_LEAVES = 1.25, 12
#: Vectors and queries that one task compares at a time; larger leaves are compared block by block.
BLOCK_ROWS = 20_000
#: Cosines that agree to this many decimals are ties, as rounding alone sets them apart.
DECIMALS = 13


class Forest:
    """Trees that halve a sample of unit vectors by random directions.

    Node ``i`` of a tree has the children ``2i + 1`` and ``2i + 2``; all trees
    have the same depth.
    """

    def __init__(self, sample: np.ndarray, leaves: int, trees: int = TREES, seed: int = 3):
        random = np.random.default_rng(seed)
        self.depth = max(0, int(np.ceil(np.log2(max(1, min(leaves, len(sample) / LEAF_SAMPLE))))))
        inner = 2**self.depth - 1
        self.directions = np.zeros((trees, inner, sample.shape[1]), np.float32)
        self.middles = np.zeros((trees, inner), np.float32)
        for tree in range(trees):
            members = {0: np.arange(len(sample))}
            for node in range(inner):
                own = members.pop(node)
                # The line between two of the node's vectors follows their spread.
                a, b = sample[random.choice(own, 2)] if len(own) else np.zeros((2, sample.shape[1]))
                direction = a - b if np.any(a != b) else random.standard_normal(sample.shape[1])
                places = sample[own] @ direction
                middle = np.median(places) if len(own) else 0.0
                self.directions[tree, node], self.middles[tree, node] = direction, middle
                members[2 * node + 1], members[2 * node + 2] = own[places <= middle], own[places > middle]

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector in every tree, numbered over all trees."""
        out = []
        for tree, (directions, middles) in enumerate(zip(self.directions, self.middles)):
            node = np.zeros(len(vectors), np.int64)
            for _ in range(self.depth):
                side = np.einsum("ij,ij->i", vectors, directions[node]) > middles[node]
                node = 2 * node + 1 + side
            out.append(tree * 2**self.depth + node - (2**self.depth - 1))
        return np.stack(out, axis=1)

    def search(self, vector: np.ndarray, most: int) -> list[int]:
        """The ``most`` leaves nearest to ``vector``, taken from all trees through one priority queue."""
        margins = self.directions @ vector - self.middles
        queue = [(0.0, tree, 0) for tree in range(len(self.directions))]
        found, inner = [], 2**self.depth - 1
        while queue and len(found) < most:
            far, tree, node = heapq.heappop(queue)
            while node < inner:
                margin = float(margins[tree, node])
                near = 2 * node + 1 + (margin > 0)
                heapq.heappush(queue, (max(far, abs(margin)), tree, 4 * node + 3 - near))
                node = near
            found.append(tree * (inner + 1) + node - inner)
        return found


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _best(queries: pd.DataFrame, rows: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` rows nearest to each query by exact cosine, ties to smaller ids."""
    a, b = (np.stack(x["vector"]).astype(np.float64) for x in (queries, rows))
    norms, lengths, ids = np.sqrt((b * b).sum(axis=1)), np.sqrt((a * a).sum(axis=1)), rows["id"].to_numpy()
    units, twins, out = (b / norms[:, None]).T, queries["twin"].to_numpy(), []
    block = max(1, 4_000_000 // len(b))
    for first in range(0, len(a), block):
        part = a[first:first + block] / lengths[first:first + block, None]
        rough = part @ units
        last = np.partition(rough, -min(k, len(b)), axis=1)[:, -min(k, len(b))]
        asked, at = np.nonzero(rough >= last[:, None] - 10.0**-DECIMALS * 2)
        exact = np.empty(len(at))
        for start in range(0, len(at), 50_000):
            q, r = asked[start:start + 50_000] + first, at[start:start + 50_000]
            # Summed number by number, so that equal vectors get equal scores.
            exact[start:start + 50_000] = (b[r] * a[q]).sum(axis=1) / (norms[r] * lengths[q])
        near = np.rint(exact * 10.0**DECIMALS).astype(np.int64)
        order = np.lexsort((ids[at], -near, asked))
        turn = np.arange(len(order)) - np.searchsorted(asked, asked[order])
        best = order[turn < k]
        out.append(pd.DataFrame({"twin": twins[asked[best] + first], "vec": ids[at[best]], "near": near[best], "score": exact[best]}))
    return pd.concat(out)


def nearest(vectors: DataFrame, queries: Column, k: int = 5, id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` nearest other vectors of every query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    ``queries`` is a condition on the column ``id``. Nearness is the cosine in
    double precision; ties go to the smaller id. Vectors that are null, zero or
    hold null or non-finite numbers take no part. Of equal vectors only the
    ``k + 1`` smallest ids can be among a result, so no others are searched,
    and equal queries are searched once. Repeated rows count once, an empty
    table gives an empty one, and other columns are ignored.
    """
    usable = pick(vectors, id=id, vector=vector).where(_usable(F.col("vector")) & F.col("id").isNotNull())
    usable = usable.withColumn("twin", F.xxhash64("vector"))
    place = F.row_number().over(Window.partitionBy("twin").orderBy("id"))
    rows = materialize(usable.distinct().withColumn("place", place).where(F.col("place") <= k + 1), "vectors")
    asked = materialize(usable.where(queries).select("id", "twin").distinct(), "queries")
    sample = rows.where("place = 1").orderBy(F.xxhash64("id")).limit(SAMPLE).select("vector").toPandas()["vector"]
    if sample.empty:
        return usable.select(F.col("id").alias("query_id"), F.lit(0).alias("rank"), F.col("id").alias("vec_id"), F.lit(0.0).alias("score")).limit(0)
    forest = vectors.sparkSession.sparkContext.broadcast(Forest(_unit(np.stack(sample)), rows.count() / LEAF_ROWS))
    searched = max(LEAST_LEAVES, int(SEARCHED * 2**forest.value.depth))

    def filed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            leaves = forest.value.leaves(_unit(np.stack(batch["vector"]))) if len(batch) else []
            yield batch[["id", "vector"]].assign(leaf=list(leaves))

    def routed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            units = _unit(np.stack(batch["vector"])) if len(batch) else []
            yield batch[["twin", "vector"]].assign(leaf=[forest.value.search(v, searched) for v in units])

    kinds = {f.name: f.dataType.simpleString() for f in rows.schema}
    indexed = rows.mapInPandas(filed, f"id {kinds['id']}, vector {kinds['vector']}, leaf array<long>")
    indexed = indexed.select("id", "vector", F.explode("leaf").alias("leaf"))
    heads = rows.where("place = 1").join(asked.select("twin").distinct(), "twin")
    looked = heads.mapInPandas(routed, f"twin long, vector {kinds['vector']}, leaf array<long>")
    looked = materialize(looked, "searched-leaves").select("twin", "vector", F.explode("leaf").alias("leaf"))
    # One row per leaf of the forest, which the sample bounds.
    row_blocks, query_blocks = (
        side.groupBy("leaf").agg(F.ceil(F.count("*") / BLOCK_ROWS).alias(name)) for side, name in ((indexed, "row_blocks"), (looked, "query_blocks"))
    )
    cuts = F.broadcast(materialize(row_blocks.join(query_blocks, "leaf"), "leaf-blocks"))
    indexed = indexed.join(cuts, "leaf").select(
        "id", "vector", "leaf", F.pmod(F.xxhash64("id"), "row_blocks").alias("row_block"), F.explode(F.expr("sequence(0, query_blocks - 1)")).alias("query_block"))
    looked = looked.join(cuts, "leaf").select(
        "twin", "vector", "leaf", F.pmod(F.xxhash64("twin"), "query_blocks").alias("query_block"), F.explode(F.expr("sequence(0, row_blocks - 1)")).alias("row_block"))

    def scored(wanted: pd.DataFrame, stored: pd.DataFrame) -> pd.DataFrame:
        if wanted.empty or stored.empty:
            return pd.DataFrame({"twin": [], "vec": [], "near": [], "score": []})
        return _best(wanted, stored, k + 1)

    block = ["leaf", "row_block", "query_block"]
    pairs = looked.groupBy(*block).cogroup(indexed.groupBy(*block))
    found = pairs.applyInPandas(scored, f"twin long, vec {kinds['id']}, near long, score double")
    best = Window.partitionBy("twin").orderBy(F.desc("near"), "vec")
    found = found.dropDuplicates(["twin", "vec"]).withColumn("place", F.row_number().over(best)).where(F.col("place") <= k + 1)
    ranked = asked.join(found, "twin").where("id != vec")
    ranked = ranked.withColumn("rank", F.row_number().over(Window.partitionBy("id").orderBy("place"))).where(F.col("rank") <= k)
    return ranked.select(F.col("id").alias("query_id"), "rank", F.col("vec").alias("vec_id"), "score")
