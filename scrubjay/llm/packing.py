"""Packing documents of tokens into as few fixed-length sequences as possible."""

from __future__ import annotations

import json
import os
import re
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scrubjay.llm.frames import number_in_group, pick

CAPACITY = 4096
END_ID = 1
#: Words whose ids a worker remembers; beyond it, it starts anew.
REMEMBERED_WORDS = 300_000
#: Longer words seldom come again and are forgotten with their texts.
REMEMBERED_LENGTH = 11
#: Characters of texts that are split into words at a time, about. Each new word is encoded once for all of them.
CHARACTERS = 4_000_000
#: A run of Latin letters, then a run of ASCII punctuation without the apostrophe: one pre-token each.
_PLAIN = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]*)([!-&(-/:-@\[-`{-~]*)")


class WordEncoder:
    """Token ids of texts, each distinct run between blanks encoded once.

    Tokens never cross a blank, so a text's ids are those of its runs.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        # Plain parts are normalized and lone pre-tokens already; without those steps they take half the time.
        parts = json.loads(definition)
        parts["normalizer"] = None
        parts["pre_tokenizer"]["pretokenizers"][0] = {"type": "WhitespaceSplit"}
        self.parts = Tokenizer.from_str(json.dumps(parts))
        self.parts.encode_special_tokens = True
        vocabulary = self.tokenizer.get_vocab()
        self.last = np.zeros(max(vocabulary.values()) + 1, bool)
        self.last[[id for token, id in vocabulary.items() if token.endswith("</w>")]] = True
        self.known = {"": b""}

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text as little-endian 32-bit integers; none for null."""
        if len(self.known) > REMEMBERED_WORDS:
            self.known = {"": b""}
        split = [(t or "").replace("\n", " ").replace("\t", " ").replace("\r", " ").split(" ") for t in texts]
        new = set().union(*split) - self.known.keys()
        self._learn(new)
        encoded = [b"".join(map(self.known.__getitem__, words)) for words in split]
        for word in new:
            if len(word) > REMEMBERED_LENGTH:
                del self.known[word]
        return encoded

    def _learn(self, words: set[str]) -> None:
        plain = {w: (m[1].lower(), m[2]) for w in words if (m := _PLAIN.fullmatch(w))}
        single = list({part for parts in plain.values() for part in parts} - self.known.keys())
        for at in range(0, len(single), 50_000):  # one text; a token that ends a word also ends its ids
            block = single[at:at + 50_000]
            ids = np.array(self.parts.encode_batch_fast([" ".join(block)], add_special_tokens=False)[0].ids, "<u4")
            ends = (4 * (np.flatnonzero(self.last[ids]) + 1)).tolist()
            data = ids.tobytes()
            self.known.update(zip(block, (data[a:b] for a, b in zip([0, *ends], ends)), strict=True))
        self.known.update((w, self.known[a] + self.known[b]) for w, (a, b) in plain.items())
        other = list(words - plain.keys())
        for word, found in zip(other, self.tokenizer.encode_batch_fast(other, add_special_tokens=False)):
            self.known[word] = np.array(found.ids, "<u4").tobytes()


@lru_cache(maxsize=1)
def _encoder(definition: str) -> WordEncoder:
    return WordEncoder(definition)


def token_pieces(docs: DataFrame, tokenizer_file: str, id: str = "doc_id", text: str = "text",
                 capacity: int = CAPACITY, with_ids: bool = True) -> DataFrame:
    """The tokens of each document and an end mark, cut into pieces of at most ``capacity``.

    One row per piece: ``id``, ``piece`` (from 0), ``start`` (tokens of the
    document before it), ``length``, ``ids_crc32`` (checksum of the ids as
    little-endian 32-bit integers) and, on request, ``ids``. A null or empty
    text is one piece holding the end mark alone. Repeated rows are separate
    documents and other columns are ignored.
    """
    definition = docs.sparkSession.sparkContext.broadcast(Path(tokenizer_file).read_text("utf-8"))
    end = np.array([END_ID], "<u4").tobytes()

    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = _encoder(definition.value)
        for batch in batches:
            for _, part in batch.groupby(batch["text"].str.len().fillna(0).cumsum() // CHARACTERS):
                out = []
                for key, data in zip(part["id"], encoder.encode(part["text"].tolist())):
                    data += end
                    for k, at in enumerate(range(0, len(data), 4 * capacity)):
                        piece = data[at:at + 4 * capacity]
                        ids = np.frombuffer(piece, "<i4") if with_ids else None
                        out.append((key, k, at // 4, len(piece) // 4, zlib.crc32(piece), ids))
                found = pd.DataFrame(out, columns=["id", "piece", "start", "length", "ids_crc32", "ids"])
                yield found if with_ids else found.drop(columns="ids")

    picked = pick(docs, id=id, text=text)
    kind = picked.schema["id"].dataType.simpleString()
    schema = f"id {kind}, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids
    return picked.mapInPandas(pieces, schema).withColumnRenamed("id", id)


class _Gaps:
    """Ranges of sequences by the room left in them."""

    def __init__(self):
        self.rooms: list[int] = []
        self.ranges: dict[int, list[tuple[int, int]]] = {}

    def add(self, room: int, first: int, count: int) -> None:
        if room > 0 and count > 0:
            if room not in self.ranges:
                insort(self.rooms, room)
                self.ranges[room] = []
            self.ranges[room].append((first, count))

    def take(self, least: int, most: int) -> tuple[int, int, int] | None:
        """Up to ``most`` sequences with the smallest room of ``least`` or more: room, first, count."""
        at = bisect_left(self.rooms, least)
        if at == len(self.rooms):
            return None
        room = self.rooms[at]
        first, count = self.ranges[room].pop()
        if not self.ranges[room]:
            del self.ranges[room], self.rooms[at]
        self.add(room, first + most, count - most)
        return room, first, min(count, most)


def plan_sequences(sizes: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, int, int, int, int]]:
    """Where the pieces of each length go: (length, first rank, first sequence, offset, pieces a sequence).

    Pieces of one length are interchangeable, so whole ranges of them are
    placed at once and the plan depends on the number of pieces of each length
    only. At most two pieces above a third of the capacity fit together: each
    such piece, largest first, is matched with the largest other one that fits.
    The smaller pieces follow, largest first, each into the tightest gap that
    holds it, or into new sequences when no gap does.
    """
    plan: list[tuple[int, int, int, int, int]] = []
    done = dict.fromkeys(sizes, 0)
    left, gaps, used = dict(sizes), _Gaps(), 0

    def place(length: int, count: int, sequence: int, offset: int, each: int = 1) -> None:
        plan.append((length, done[length], sequence, offset, each))
        done[length] += count
        left[length] -= count

    large = sorted(length for length in sizes if 3 * length > capacity)
    for length in reversed(large):
        partners = [p for p in large[:bisect_left(large, capacity - length + 1)] if p <= length]
        while left[length]:
            while partners and not left[partners[-1]]:
                partners.pop()
            if not partners:
                count = left[length]
                place(length, count, used, 0)
                gaps.add(capacity - length, used, count)
            else:
                other = partners[-1]
                count = left[length] // 2 if other == length else min(left[length], left[other])
                if not count:  # a single one is left and pairs with the next smaller length
                    partners.pop()
                    continue
                place(length, count, used, 0)
                place(other, count, used, length)
                gaps.add(capacity - length - other, used, count)
            used += count

    for length in sorted((length for length in sizes if 3 * length <= capacity), reverse=True):
        while left[length]:
            if found := gaps.take(length, left[length]):
                room, first, count = found
                place(length, count, first, capacity - room)
                gaps.add(room - length, first, count)
            else:
                each = min(capacity // length, left[length])
                count = left[length] // each
                place(length, count * each, used, 0, each)
                gaps.add(capacity - each * length, used, count)
                used += count
    return plan


def pack(pieces: DataFrame, order: list[str], capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length`` of 1 to ``capacity``.

    ``order`` names columns that tell the rows apart. Only the number of
    pieces of each length, at most ``capacity`` numbers, reaches Spark's
    driver. ``pieces`` is read three times, so store it first.
    """
    sizes = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}
    plan = sorted(plan_sequences(sizes, capacity))
    columns = np.array(plan, np.int64).reshape(-1, 5).T
    starts = (columns[0] << 48) + columns[1]

    @F.pandas_udf("sequence_id long, offset long")
    def placed(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        at = np.searchsorted(starts, (length.to_numpy(np.int64) << 48) + rank.to_numpy(np.int64), "right") - 1
        turn, within = np.divmod(rank.to_numpy(np.int64) - columns[1][at], columns[4][at])
        return pd.DataFrame({"sequence_id": columns[2][at] + turn, "offset": columns[3][at] + within * length.to_numpy(np.int64)})

    ranked = number_in_group(pieces, "length", sizes, order)
    return ranked.withColumn("at", placed("length", "rank")).select(*pieces.columns, "at.sequence_id", "at.offset")
