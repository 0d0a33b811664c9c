"""Byte-level BPE encoding of texts cut into overlapping chunks, and decoding.

A long text becomes chunks that overlap. Each chunk is pre-tokenised on its
own; where the pre-token boundaries of two neighbours agree in their overlap,
the text is cut for good, and the pieces between cuts are encoded in parallel.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scrubjay.llm.frames import pick
from scrubjay.session import materialize

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters between the starts of two chunks, and those a chunk shares with the next.
STRIDE, OVERLAP = 32_768, 512


@lru_cache(maxsize=1)
def _encoding(ranks: bytes):
    import tiktoken

    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("byte-bpe", pat_str=PATTERN, mergeable_ranks=table, special_tokens={})


def boundaries(chunk: str) -> np.ndarray:
    """Ends of pre-tokens in ``chunk`` behind which the text can be cut.

    An end counts if a character other than white space stands before it, so
    that what follows cannot change the match, and the chunk goes on behind it.
    """
    ends = [m.end() for m in regex.finditer(PATTERN, chunk)]
    return np.array([e for e in ends if e < len(chunk) and not chunk[e - 1].isspace()], np.int64)


def cut_texts(texts: DataFrame) -> DataFrame:
    """Pieces ``row``, ``piece``, ``text`` of each text (``row``, ``text``), cut only at true pre-token boundaries.

    The first chunk starts at a true boundary. Where its boundaries and those
    of the next chunk meet in the overlap, both go on alike, so the next
    chunk's are true from there on, and so forth. Chunks that never meet, as
    inside one very long word, end this chain: the rest of the text stays whole.
    """
    at = F.explode(F.sequence(F.lit(0), F.floor((F.length("text") - 1) / STRIDE).cast("int")))
    chunks = texts.select("row", "text", at.alias("chunk"))
    chunk = F.substring(F.col("text"), F.col("chunk") * STRIDE + 1, F.lit(STRIDE + OVERLAP))
    chunks = chunks.select("row", "chunk", chunk.alias("text")).repartition("row", "chunk")

    @F.pandas_udf("head array<int>, tail array<int>")
    def edges(chunk: pd.Series) -> pd.DataFrame:
        ends = [boundaries(text) for text in chunk]
        return pd.DataFrame({"head": [e[e < OVERLAP] for e in ends], "tail": [e[e >= STRIDE] - STRIDE for e in ends]})

    edged = materialize(chunks.select("row", "chunk", edges("text").alias("edge")), "bpe-edges")
    heads = edged.select("row", "chunk", F.col("edge.head").alias("head"))
    tails = edged.select("row", (F.col("chunk") + 1).alias("chunk"), F.col("edge.tail").alias("tail"))
    met = heads.join(tails, ["row", "chunk"])
    cut = (F.col("chunk") * STRIDE + F.array_min(F.array_intersect("head", "tail"))).alias("cut")
    cuts = met.groupBy("row").agg(F.sort_array(F.collect_list(F.struct("chunk", cut))).alias("met"))
    broken = F.array_position(F.transform("met", lambda m: m["cut"].isNull()), True)
    cuts = cuts.select("row", F.transform("met", lambda m: m["cut"]).alias("cuts"), broken.alias("broken"))
    cuts = cuts.select("row", F.when(F.col("broken") > 0, F.slice("cuts", F.lit(1), F.col("broken").cast("int") - 1)).otherwise(F.col("cuts")).alias("cuts"))

    whole = texts.join(cuts, "row", "left")
    starts = F.concat(F.array(F.lit(0)), F.coalesce("cuts", F.array().cast("array<int>")))
    pieces = whole.select("row", "text", starts.alias("starts")).select("row", "text", "starts", F.posexplode("starts").alias("piece", "start"))
    stop = F.coalesce(F.get("starts", F.col("piece") + 1), F.length("text"))
    return pieces.select("row", "piece", F.substring(F.col("text"), F.col("start") + 1, stop - F.col("start")).alias("text"))


def encode(docs: DataFrame, ranks_file: str, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``id`` and ``ids``, the tokens of each text as little-endian 32-bit integers.

    A null or empty text has no tokens. Repeated rows are encoded each, an
    empty table gives an empty one, and other columns are ignored.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(Path(ranks_file).read_bytes())

    @F.pandas_udf("binary")
    def encoded(texts: pd.Series) -> pd.Series:
        encoding = _encoding(ranks.value)
        return pd.Series([np.array(encoding.encode_ordinary(t), "<u4").tobytes() for t in texts])

    picked = pick(docs, id=id, text=text).withColumn("text", F.coalesce("text", F.lit("")))
    short = picked.where(F.length("text") <= STRIDE).select("id", encoded("text").alias("ids"))
    long = picked.where(F.length("text") > STRIDE).withColumn("row", F.monotonically_increasing_id())
    long = materialize(long, "bpe-long")  # keeps the row numbers
    pieces = cut_texts(long.select("row", "text")).repartition("row", "piece")
    pieces = pieces.select("row", "piece", encoded("text").alias("ids"))
    parts = pieces.groupBy("row").agg(F.sort_array(F.collect_list(F.struct("piece", "ids"))).alias("parts"))
    joined = F.aggregate("parts", F.lit(b""), lambda acc, part: F.concat(acc, part["ids"]))
    long = long.select("id", "row").join(parts, "row").select("id", joined.alias("ids"))
    return short.union(long).withColumnRenamed("id", id)


def decode(ids: Column | str, ranks_file: str) -> Column:
    """The bytes that little-endian 32-bit token ids stand for; null for null."""
    ranks = SparkSession.active().sparkContext.broadcast(Path(ranks_file).read_bytes())

    @F.pandas_udf("binary")
    def decoded(column: pd.Series) -> pd.Series:
        encoding = _encoding(ranks.value)
        return pd.Series([None if v is None else encoding.decode_bytes(np.frombuffer(v, "<u4").tolist()) for v in column])

    return decoded(ids)
