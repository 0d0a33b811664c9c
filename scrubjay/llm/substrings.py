"""Removing passages that repeat across documents, by sliding spans of sentences and clauses."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scrubjay.llm.bit_table import listed, table_of
from scrubjay.llm.frames import pick, unpack, with_picked
from scrubjay.session import materialize

#: A span is the shortest run of whole sentences and clauses with this many words or more.
SPAN_WORDS = 20
#: Sentences are cut behind the word with the least hash of every run of this many words.
CLAUSE_WORDS = 6

_SENTENCE_END = re.compile(r"[.!?](?!\S)|\n")
_IS_SPACE = np.array([chr(i).isspace() for i in range(0x3002)])


def _clause_ends(text: str, starts: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Where clauses end: for each, the number of words up to there.

    A clause ends behind a word ending in ``.``, ``!`` or ``?``, before a line
    break and behind the word with the least hash of any ``CLAUSE_WORDS``
    consecutive ones. So no clause is longer than that, and equal passages are
    cut alike but for their first and last few words, whatever surrounds them.
    """
    cut = np.zeros(len(starts) + 1, bool)
    runs = np.lib.stride_tricks.sliding_window_view(hashes, CLAUSE_WORDS)
    cut[runs.argmin(axis=1) + np.arange(1, len(runs) + 1)] = True
    cut[np.searchsorted(starts, [m.start() for m in _SENTENCE_END.finditer(text)], "right")] = True
    cut[0], cut[-1] = False, True
    return np.flatnonzero(cut)


def spans(text: str | None) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash, start and end of every span of ``text``, and whether it came before in this text.

    A place that overlaps the span's first one does not count as a repeat of it.
    """
    words = (text or "").lower().split()
    if len(words) < SPAN_WORDS:
        return np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, bool)
    space = _IS_SPACE[np.minimum(np.frombuffer(text.encode("utf-32-le"), np.uint32), len(_IS_SPACE) - 1)]
    edges = np.flatnonzero(np.diff(space, prepend=True, append=True))
    starts, stops = edges[::2], edges[1::2]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    ends = _clause_ends(text, starts, hashes)
    first = np.concatenate([[0], ends[:-1]])
    last = np.searchsorted(ends, first + SPAN_WORDS)
    first = first[last < len(ends)]
    last = ends[last[:len(first)]]
    line, seen = memoryview(hashes).cast("B"), {}
    places = list(zip(first.tolist(), last.tolist()))
    keys = [xxhash.xxh64_intdigest(line[8 * a:8 * b]) for a, b in places]
    again = [seen.setdefault(key, b) <= a for key, (a, b) in zip(keys, places)]
    return np.array(keys, np.uint64), starts[first], stops[last - 1], np.array(again, bool)


def repeated_spans(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``id``, ``text_hash`` and ``repeats``: the merged character ranges of each text to remove.

    The document with the smallest id keeps a span, at its first place there;
    every other place of it is a repeat. A null id counts as the smallest, and
    of different texts under one id the one with the least hash comes first.
    Documents without repeats are absent.
    """
    picked = pick(docs, id=id, text=text).select("id", F.xxhash64("text").alias("text_hash"), F.monotonically_increasing_id().alias("row"), "text")

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.unique(spans(text)[0]) for text in batch["text"].to_pylist()]
            rows = np.repeat(batch["row"].to_numpy(), [len(f) for f in found])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found).view(np.int64)), pa.array(rows)], ["span", "row"])

    # Most spans stand in one row only. Places are looked up for the others, which a small table lists.
    counted = picked.select("row", "text").mapInArrow(hashed, "span long, row long")
    counted = counted.groupBy("span").agg(F.min("row").alias("low"), F.max("row").alias("high")).where("low < high")
    table = docs.sparkSession.sparkContext.broadcast(table_of(counted, "span"))

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text in batch["text"].to_pylist():
                span, start, end, again = spans(text)
                wanted = again | listed(table.value, span)
                found.append((span[wanted], start[wanted], end[wanted], again[wanted]))
            keys = batch.select(["id", "text_hash"]).take(pa.array(np.repeat(np.arange(len(found)), [len(f[0]) for f in found])))
            span, start, end, again = map(np.concatenate, zip(*found))
            places = [pa.array(v) for v in (span.view(np.int64), start.astype(np.int32), end.astype(np.int32), again)]
            yield pa.RecordBatch.from_arrays([*keys.columns, *places], [*keys.schema.names, "span", "start", "end", "again"])

    kind = picked.schema["id"].dataType.simpleString()
    schema = f"id {kind}, text_hash long, span long, start int, end int, again boolean"
    shared = materialize(picked.drop("row").mapInArrow(placed, schema), "shared-spans")
    document = F.struct("id", "text_hash")
    owners = shared.groupBy("span").agg(F.min(document).alias("owner"))
    later = shared.join(owners, "span").where(document != F.col("owner")).drop("owner")
    repeats = later.where("not again").union(shared.where("again").select(later.columns))
    ranges = repeats.groupBy("id", "text_hash").agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("ranges"))

    @F.pandas_udf("array<struct<start: int, end: int>>")
    def merged(column: pd.Series) -> pd.Series:
        out = []
        for ranges in column:
            kept: list[dict] = []
            for r in ranges:
                if kept and r["start"] <= kept[-1]["end"] + 1:
                    kept[-1]["end"] = max(kept[-1]["end"], r["end"])
                else:
                    kept.append({"start": r["start"], "end": r["end"]})
            out.append(kept)
        return pd.Series(out)

    return ranges.select(F.col("id").alias(id), "text_hash", merged("ranges").alias("repeats"))


def _cut(text: str | None, repeats) -> str | None:
    if repeats is None or text is None:
        return text
    kept, at = [], 0
    for r in repeats:
        kept.append(text[at:r["start"]])
        at = r["end"]
    return "".join([*kept, text[at:]]).strip()


def remove_repeats(docs: DataFrame, id: str = "doc_id", text: str = "text", repeats: str | None = None) -> DataFrame:
    """``docs`` with repeated spans taken out of the text; other columns and all rows stay.

    A text that consists of repeats becomes empty, a null text stays null, and
    texts without repeats are returned as they are. Rows that repeat an id and
    text are one document and keep the same text. ``repeats`` names a column to
    add with the removed character ranges of the old text (null: none).
    """
    removed = repeated_spans(docs, id, text).select(F.col(id).alias("of"), F.col("text_hash").alias("with"), "repeats")

    @F.pandas_udf("string")
    def cut(texts: pd.Series, repeats: pd.Series) -> pd.Series:
        return pd.Series([_cut(t, r) for t, r in zip(texts, repeats)], dtype=object)

    rows = with_picked(docs, id=id, text=text)
    rows = rows.join(removed, F.col("id").eqNullSafe(F.col("of")) & (F.xxhash64("text") == F.col("with")), "left")
    rows = rows.withColumn("text", F.when(F.col("repeats").isNull(), F.col("text")).otherwise(cut("text", "repeats")))
    if repeats is None:
        return unpack(rows, docs.columns, **{text: F.col("text")})
    return unpack(rows.withColumn("row", F.struct("row.*", F.col("repeats").alias(f"slot{len(docs.columns)}"))), [*docs.columns, repeats], **{text: F.col("text")})
