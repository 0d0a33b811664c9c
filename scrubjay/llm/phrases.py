"""Collocations: phrases that occur more often than their parts suggest.

Every run of words is hashed from prefix polynomials, as Rabin and Karp do: one
running sum over the bytes of a block of texts gives the fingerprint of each
word, a second one over the words that of each run. Only fingerprints and
counts are shuffled to find the frequent ones, one phrase length after another:
a phrase is counted only where both of its shorter halves are frequent. Then
each task keeps a pointer to the first occurrence of every frequent fingerprint
in a block, compares the others with the text there, and spells each phrase
once. Counts are added up by text, so equal fingerprints of different phrases
change nothing.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scrubjay.llm.bit_table import empty_table, listed, table_of
from scrubjay.llm.frames import pick
from scrubjay.operators.common import first_rows
from scrubjay.session import materialize

LONGEST = 5
LEAST_COUNT = 100
#: A phrase is dropped when a longer one that holds it occurs this often, in percent of its count.
COVERED_PERCENT = 100
TOP = 2000
UNKNOWN_LANGUAGE = "und"

#: Bytes of text hashed at once, more only where a piece of text is longer. A task needs about a hundred times as much memory.
BLOCK = 2**19
#: Bytes of text taken out of a batch at once, more only where one text is longer.
SLICE = 8 * BLOCK

_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)
_BREAKS, _SPACES = np.zeros(256, bool), np.zeros(256, bool)
_BREAKS[list(b".,;:!?\n\v\f\r")] = True
_SPACES[list(b" \t")] = True

# Odd numbers have an inverse modulo 2**64, which moves the hash of any stretch to the same place.
_BYTE_BASE, _WORD_BASE = 0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93
_MIX = np.uint64(0xBF58476D1CE4E5B9)
_BYTE_VALUES = np.random.default_rng(1).integers(1, 2**63, 256, np.uint64)


def _powers(base: int, count: int) -> np.ndarray:
    powers = np.full(count, base, np.uint64)
    powers[:1] = 1
    return np.multiply.accumulate(powers)


class _Polynomial:
    """Hashes of stretches of a sequence, each from two places of one running sum."""

    def __init__(self, base: int):
        self.base, self.inverse = base, pow(base, -1, 2**64)
        self.up = self.down = np.empty(0, np.uint64)

    def stretches(self, values: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        if len(self.up) < len(values):
            self.up, self.down = _powers(self.base, len(values)), _powers(self.inverse, len(values))
        sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * self.up[:len(values)], out=sums[1:])
        return _mixed((sums[stops] - sums[starts]) * self.down[starts])


def _mixed(hashes: np.ndarray) -> np.ndarray:
    hashes = (hashes ^ (hashes >> np.uint64(32))) * _MIX
    return hashes ^ (hashes >> np.uint64(29))


@dataclass
class _Block:
    """The words of a stretch of text: where they are, the piece and language of each, and their hashes."""

    data: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    piece: np.ndarray
    language: np.ndarray
    hashes: np.ndarray


def _blocks(batch: pa.RecordBatch, bytes_: _Polynomial) -> Iterator[_Block]:
    """The words of a batch of ``text`` (UTF-8) and ``language`` hashes, some texts or a part of one at a time.

    Blocks end where a piece of text ends, so no phrase is cut.
    """
    part = np.cumsum(pc.binary_length(batch["text"]).to_numpy(zero_copy_only=False), dtype=np.int64) // SLICE
    _, first, rows = np.unique(part, return_index=True, return_counts=True)
    for start, count in zip(first.tolist(), rows.tolist()):
        yield from _slice_blocks(batch.slice(start, count), bytes_)


def _slice_blocks(batch: pa.RecordBatch, bytes_: _Polynomial) -> Iterator[_Block]:
    texts = batch["text"].to_pylist()
    ends = np.cumsum([len(text) + 1 for text in texts])
    languages = batch["language"].to_numpy(zero_copy_only=False).view(np.uint64)
    whole = np.frombuffer(b"\n".join([*texts, b""]), np.uint8)
    at = 0
    while at < len(whole):
        size = BLOCK
        while not len(cuts := np.flatnonzero(_BREAKS[whole[at:at + size]])):
            size *= 2
        data = _LOWER[whole[at:at + cuts[-1] + 1]]
        breaks = _BREAKS[data]
        # The last byte is a break, so every word has an end.
        edges = np.flatnonzero(np.diff(~(breaks | _SPACES[data]), prepend=False))
        starts, stops = edges[::2], edges[1::2]
        piece = np.searchsorted(np.flatnonzero(breaks), starts)
        language = languages[np.searchsorted(ends, at + starts, "right")]
        yield _Block(data, starts, stops, piece, language, bytes_.stretches(_BYTE_VALUES[data], starts, stops))
        at += len(data)


def _runs(block: _Block, size: int, words: _Polynomial) -> tuple[np.ndarray, np.ndarray]:
    """First word and fingerprint of every run of ``size`` words inside one piece; languages have their own."""
    first = np.arange(max(0, len(block.starts) - size + 1))
    first = first[block.piece[first] == block.piece[first + size - 1]]
    return first, _mixed(words.stretches(block.hashes, first, first + size) ^ block.language[first])


def _counted(parts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The different values of all parts and how often each occurs; empties ``parts`` to save memory."""
    values = np.concatenate([np.empty(0, np.uint64), *parts])
    parts.clear()
    values.sort()
    first = np.flatnonzero(np.concatenate([values[:1] == values[:1], values[1:] != values[:-1]]))
    return values[first], np.diff(first, append=len(values))


def _candidates(block: _Block, size: int, words: _Polynomial, table: np.ndarray) -> np.ndarray:
    """Fingerprints of the runs of ``size`` words whose first and last ``size - 1`` words are frequent."""
    first, fingerprints = _runs(block, size, words)
    if size > 1 and len(first):
        shorter, known = _runs(block, size - 1, words)
        frequent = np.zeros(len(block.starts) + 1, bool)
        frequent[shorter[listed(table, known)]] = True
        fingerprints = fingerprints[frequent[first] & frequent[first + 1]]
    return fingerprints


def _frequent_table(texts: DataFrame, least: int) -> np.ndarray:
    """A bit table that lists the fingerprint of every frequent phrase, and of few others."""
    table = empty_table()
    for size in range(1, LONGEST + 1):
        shared = texts.sparkSession.sparkContext.broadcast(table)

        def count(batches: Iterator[pa.RecordBatch], size: int = size, shared=shared) -> Iterator[pa.RecordBatch]:
            bytes_, words = _Polynomial(_BYTE_BASE), _Polynomial(_WORD_BASE)
            for batch in batches:
                found = [_candidates(block, size, words, shared.value) for block in _blocks(batch, bytes_)]
                runs, n = _counted(found)
                yield pa.RecordBatch.from_arrays([pa.array(runs.view(np.int64)), pa.array(n.astype(np.int64))], ["run", "n"])

        frequent = texts.mapInArrow(count, "run long, n long").groupBy("run").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
        table = table | table_of(frequent, "run")
        shared.unpersist()
    return table


def _word_numbers(block: _Block) -> np.ndarray:
    """A number for each word of the block; equal numbers mean equal text, not just equal hashes."""
    _, first, number = np.unique(block.hashes, return_index=True, return_inverse=True)
    length, twin = block.stops - block.starts, first[number]
    same = length == length[twin]
    inside = np.arange(length.sum()) - np.repeat(np.cumsum(length) - length, length)
    word = np.repeat(np.arange(len(length)), length)
    checked = same[word]
    word, inside = word[checked], inside[checked]
    same[word[block.data[block.starts[word] + inside] != block.data[block.starts[twin[word]] + inside]]] = False
    return np.where(same, number, len(number) + np.arange(len(number)))


def _spelled(block: _Block, words: _Polynomial, table: np.ndarray) -> Iterator[tuple[int, int, bytes, int]]:
    """Language, size, text and count of the block's frequent phrases."""
    numbers, text = _word_numbers(block), block.data.tobytes()
    starts, stops, language = block.starts.tolist(), block.stops.tolist(), block.language.tolist()
    for size in range(1, LONGEST + 1):
        first, fingerprints = _runs(block, size, words)
        known = listed(table, fingerprints)
        first, fingerprints = first[known], fingerprints[known]
        _, pointer, group = np.unique(fingerprints, return_index=True, return_inverse=True)
        twin = first[pointer][group]
        same = block.language[first] == block.language[twin]
        for i in range(size):
            same &= numbers[first + i] == numbers[twin + i]
        counts = np.bincount(group[same], minlength=len(pointer))
        # An occurrence that differs from the one pointed at is spelled by itself.
        for word, n in zip([*first[pointer].tolist(), *first[~same].tolist()], [*counts.tolist(), *[1] * int((~same).sum())]):
            parts = [text[starts[i]:stops[i]] for i in range(word, word + size)]
            yield language[word], size, b" ".join(parts), n


def count_phrases(docs: DataFrame, lang: str = "lang", text: str = "text", least: int = LEAST_COUNT) -> DataFrame:
    """``lang``, ``size``, ``phrase`` and ``n`` of every phrase of up to ``LONGEST`` words found ``least`` times or more.

    The row with size 0 holds the number of all words of a language. Texts are
    lower-cased (A-Z only) and split into pieces at punctuation and line breaks;
    phrases do not reach over these. Null texts are empty, a null language is
    ``und``, repeated rows count each time, and other columns are ignored.
    """
    picked = pick(docs, lang=lang, text=text).select(
        F.coalesce("lang", F.lit(UNKNOWN_LANGUAGE)).alias("lang"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    hashed = picked.select("text", F.xxhash64("lang").alias("language"))
    shared = docs.sparkSession.sparkContext.broadcast(_frequent_table(hashed, least))

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bytes_, words = _Polynomial(_BYTE_BASE), _Polynomial(_WORD_BASE)
        for batch in batches:
            names = {xxhash.xxh64_intdigest(name.encode(), 42): name for name in set(batch["lang"].to_pylist())}
            found: Counter[tuple[int, int, bytes]] = Counter()
            for block in _blocks(batch, bytes_):
                for code, n in zip(*np.unique(block.language, return_counts=True)):
                    found[int(code), 0, b""] += int(n)
                for code, size, phrase, n in _spelled(block, words, shared.value):
                    found[code, size, phrase] += n
            codes, sizes, phrases = zip(*found) if found else [()] * 3
            yield pa.RecordBatch.from_arrays([
                pa.array([names[code] for code in codes], pa.string()), pa.array(sizes, pa.int32()),
                pa.array(phrases, pa.binary()).cast(pa.string()), pa.array(found.values(), pa.int64())], ["lang", "size", "phrase", "n"])

    spelled = picked.withColumn("language", F.xxhash64("lang")).mapInArrow(spell, "lang string, size int, phrase string, n long")
    return spelled.groupBy("lang", "size", "phrase").agg(F.sum("n").alias("n")).where((F.col("size") == 0) | (F.col("n") >= least))


def collocations(docs: DataFrame, lang: str = "lang", text: str = "text", least: int = LEAST_COUNT, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of two words or more of each language, best score first.

    A phrase with count ``a`` is cut in two parts with counts ``l`` and ``r``;
    of ``n`` words, its score is ``1000 * a * n / (l * r)`` rounded down, at the
    cut where that is lowest (the earliest of equal ones). Phrases that hardly
    occur outside a longer one are left out. Columns: ``lang``, ``rank``,
    ``phrase``, ``a``, ``l``, ``r``, ``n``, ``score``. Odd rows count as in
    ``count_phrases``; an empty table gives an empty result.
    """
    counted = materialize(count_phrases(docs, lang, text, least), "phrases")
    totals = counted.where("size = 0").select("lang", F.col("n").alias("total"))
    words = F.split("phrase", " ")
    phrases = counted.where("size > 1").select("lang", "phrase", "size", F.col("n").alias("a"), words.alias("words"))

    def part(start, length):
        return F.array_join(F.slice("words", start, length), " ")

    size = F.col("size")
    held = phrases.where("size > 2").select("lang", "a", F.explode(F.array(part(F.lit(1), size - 1), part(F.lit(2), size - 1))).alias("phrase"))
    held = held.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    kept = phrases.join(held, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("longer") < COVERED_PERCENT * F.col("a"), F.lit(True)))

    cuts = kept.withColumn("k", F.explode(F.sequence(F.lit(1), size - 1)))
    cuts = cuts.select("lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("left"), part(F.col("k") + 1, size - F.col("k")).alias("right"))
    parts = counted.where("size > 0")
    cuts = cuts.join(parts.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")), ["lang", "left"])
    cuts = cuts.join(parts.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")), ["lang", "right"]).join(totals, "lang")
    exact = {name: f"cast({name} as decimal(18, 0))" for name in ("l", "r", "total")}
    cuts = cuts.withColumn("score", F.expr(f"(cast(1000 * a as decimal(18, 0)) * {exact['total']}) div ({exact['l']} * {exact['r']})"))
    best = cuts.groupBy("lang", "phrase", "a", F.col("total").alias("n")).agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    best = best.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
    ranked = first_rows(best, top, ["lang"], [F.desc("score"), F.desc("a"), "phrase"], "rank")
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
