"""Importance resampling, fingerprints and collocations against plain Python.

All texts below are made up for these tests.
"""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from scrubjay.llm import fingerprints, phrases, resampling
from scrubjay.llm.bit_table import empty_table

LOWER = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})
ODD = [None, "", " \t\n", "...", "É É é", "Ab\tab  aB.ab", "x" * 30_000, "one", "a b c d e f g h " * 3000]


def talk(seed: int, words: int, vocabulary: int = 12) -> str:
    draw = random.Random(seed)
    return "".join(f"W{draw.randrange(vocabulary)}" + draw.choice([" ", " ", " ", "  ", "\t", ". ", "\n"]) for _ in range(words))


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    texts = [talk(i, 20 + 9 * i) for i in range(40)] + ODD
    rows = [(i, text, [None, "en", "de"][i % 3]) for i, text in enumerate(texts)]
    return [*rows, rows[4], rows[4], (None, talk(50, 30), "en")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, lang string")


@pytest.fixture(scope="module")
def clashing(docs):
    """The same documents with extra columns named like the operators' own and like picked ones in capitals."""
    extra = {name: F.lit("extra") for name in ("row", "id", "language", "score", "place", "phrase", "n", "a.b")}
    return docs.withColumns(extra).toDF(*docs.columns, *extra).select("*", F.lit("other").alias("rank"))


def features(text: str | None) -> tuple[int, list[int]]:
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
    runs = [" ".join(words[i:i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
    return len(words), [crc32(run.encode()) % resampling.BUCKETS for run in runs]


def test_resampling_matches_plain_python(spark, docs, clashing, rows, monkeypatch):
    monkeypatch.setattr(resampling, "DRAWN_PERCENT", 30)
    target = ["W1 W2 W3 w1 w2. É", "W7 W7 W7", None]
    counts = resampling.feature_counts(docs)
    wanted = resampling.feature_counts(spark.createDataFrame([(t,) for t in target], "text string"))
    assert counts == Counter(b for _, text, _ in rows for b in features(text)[1])
    assert wanted == Counter(b for text in target for b in features(text)[1])
    gains = resampling.bucket_gains(counts, wanted)

    expected = []
    for id, text, _ in rows:
        words, own = features(text)
        digest = hashlib.sha256(f"42:{'' if id is None else id}".encode()).hexdigest()
        noise = math.floor(-1000 * math.log(-math.log((int(digest[:8], 16) + 0.5) / 2**32)))
        weight = sum(gains[b] for b in own)
        expected.append([id, words, len(own), weight, weight + noise, None])
    enough = sorted((r for r in expected if r[1] >= 20), key=lambda r: (-r[4], -1 if r[0] is None else r[0]))
    for place, row in enumerate(enough[:30 * len(enough) // 100]):
        row[5] = place + 1
    for table in (docs, clashing):
        found = resampling.importance_sample(table, gains).collect()
        assert Counter(map(tuple, found)) == Counter(map(tuple, expected))
    drawn = resampling.draw_documents(clashing, gains)
    assert drawn.columns == clashing.columns
    assert {r.doc_id for r in drawn.collect()} == {r[0] for r in expected if r[5]}


def test_resampling_prefers_what_the_target_holds(spark, monkeypatch):
    monkeypatch.setattr(resampling, "DRAWN_PERCENT", 50)
    docs = spark.createDataFrame([(i, talk(i, 200) if i % 2 else talk(i, 200).replace("W", "V")) for i in range(200)], "doc_id long, text string")
    target = resampling.feature_counts(docs.limit(0).unionByName(spark.createDataFrame([(0, talk(999, 2000))], docs.schema)))
    drawn = resampling.draw_documents(docs, resampling.bucket_gains(resampling.feature_counts(docs), target)).collect()
    assert len(drawn) == 100 and all(r.doc_id % 2 for r in drawn)


def test_fingerprints_estimate_likeness_and_size(spark):
    words = [f"w{i}" for i in range(6000)]
    texts = {"whole": words, "half": words[:3000], "shifted": words[2000:5000], "other": [w + "x" for w in words], "short": words[:60]}
    table = spark.createDataFrame([(k, " ".join(v)) for k, v in texts.items()], "name string, text string")
    prints = table.select("name", fingerprints.fingerprint("text").alias("own"))
    pairs = prints.toDF("a", "one").join(prints.toDF("b", "two"), F.lit(True)).select(
        "a", "b", fingerprints.resemblance("one", "two").alias("alike"), fingerprints.containment("one", "two").alias("within"))
    sets = {k: {tuple(v[i:i + 5]) for i in range(len(v) - 4)} for k, v in texts.items()}
    for r in pairs.collect():
        a, b = sets[r.a], sets[r.b]
        assert abs(r.alike - len(a & b) / len(a | b)) < 0.15
        if r.a != "short":
            assert abs(r.within - len(a & b) / len(a)) < 0.15
    sizes = {r[0]: r[1] for r in prints.select("name", fingerprints.distinct_shingles("own")).collect()}
    assert sizes["short"] == 56 and abs(sizes["whole"] / 5996 - 1) < 0.3


def test_fingerprints_merge_as_if_texts_were_one(spark, docs, clashing):
    prints = clashing.select("lang", "text", fingerprints.fingerprint("text").alias("own"))
    by_lang = fingerprints.merge_all(prints, "own", ["lang"]).collect()
    everything = fingerprints.merge_all(prints, "own").first().own
    rows = prints.collect()
    for lang, merged in [*map(tuple, by_lang), ("all", everything)]:
        hashes = {h for r in rows if lang in ("all", r.lang) for h in r.own}
        assert merged == sorted(hashes)[:fingerprints.SIZE]
    assert {len(r.own) for r in rows if not (r.text or "").strip()} == {0}
    by_text = {}
    assert all(by_text.setdefault(r.text, r.own) == r.own for r in rows)
    empty = spark.createDataFrame([([], [], [1])], "a array<long>, b array<long>, c array<long>")
    likeness = empty.select(fingerprints.resemblance("a", "b"), fingerprints.resemblance("a", "c"), fingerprints.containment("a", "c"), fingerprints.containment("c", "a"))
    assert tuple(likeness.first()) == (1.0, 0.0, 1.0, 0.0)


def mined(rows: list[tuple], least: int) -> list[tuple]:
    """Every collocation by counting all runs of words in dictionaries."""
    counts: dict[str, Counter] = {}
    for _, text, lang in rows:
        own = counts.setdefault(lang or "und", Counter())
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            own[()] += len(words)
            own.update(tuple(words[i:i + n]) for n in range(1, 6) for i in range(len(words) - n + 1))
    out = []
    for lang, own in counts.items():
        frequent = {p: a for p, a in own.items() if a >= least and len(p) > 1}
        inner = {(p[i:j], a) for p, a in frequent.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p)}
        ranked = []
        for p, a in frequent.items():
            if (p, a) not in inner:
                score, k = min((1000 * a * own[()] // (own[p[:k]] * own[p[k:]]), k) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), own[p[:k]], own[p[k:]], own[()]))
        out += [(lang, i + 1, p.decode(), -a, l, r, n, -s) for i, (s, a, p, l, r, n) in enumerate(sorted(ranked)[:phrases.TOP])]
    return sorted(out)


def test_collocations_match_plain_python(docs, clashing, rows):
    expected = mined(rows, 8)
    assert len(expected) > 100
    for table in (docs, clashing):
        assert sorted(map(tuple, phrases.collocations(table, least=8).collect())) == expected


@pytest.mark.parametrize("block", [1, 64, 4096])
def test_block_size_changes_no_fingerprint(rows, block, monkeypatch):
    import pyarrow as pa

    batch = pa.RecordBatch.from_pydict({"text": [(t or "").encode() for _, t, _ in rows], "language": pa.array([1] * len(rows), pa.int64())})

    def runs():
        bytes_, words = phrases._Polynomial(phrases._BYTE_BASE), phrases._Polynomial(phrases._WORD_BASE)
        return np.sort(np.concatenate([phrases._runs(b, 3, words)[1] for b in phrases._blocks(batch, bytes_)]))

    whole = runs()
    monkeypatch.setattr(phrases, "BLOCK", block)
    assert np.array_equal(runs(), whole)


def test_memory_does_not_grow_with_the_batch():
    import tracemalloc

    import pyarrow as pa

    texts = [(talk(3, 2000) + "\n").encode() * 100] * 40
    batch = pa.RecordBatch.from_pydict({"text": texts, "language": pa.array([1] * len(texts), pa.int64())})
    tracemalloc.start()
    words = sum(len(block.starts) for block in phrases._blocks(batch, phrases._Polynomial(phrases._BYTE_BASE)))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert words == 40 * 100 * 2000
    assert peak < 2 * batch.nbytes


def test_equal_fingerprints_of_different_phrases_are_told_apart(rows, monkeypatch):
    import pyarrow as pa

    few = [r for r in rows if r[1] and len(r[1]) < 2000]
    batch = pa.RecordBatch.from_pydict({"text": [t.encode() for _, t, _ in few], "language": pa.array([1] * len(few), pa.int64())})
    # With three different hashes in all, nearly every fingerprint stands for several phrases.
    monkeypatch.setattr(phrases, "_mixed", lambda hashes: hashes % np.uint64(3))
    table = ~empty_table()
    bytes_, words = phrases._Polynomial(phrases._BYTE_BASE), phrases._Polynomial(phrases._WORD_BASE)
    found = Counter()
    for block in phrases._blocks(batch, bytes_):
        for _, _, phrase, n in phrases._spelled(block, words, table):
            found[phrase.decode()] += n
    expected = Counter()
    for _, text, _ in few:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text.translate(LOWER)):
            own = re.findall(r"[^\x20\x09]+", piece)
            expected.update(" ".join(own[i:i + n]) for n in range(1, 6) for i in range(len(own) - n + 1))
    assert +found == expected


def test_empty_tables_give_empty_results(docs):
    none = docs.limit(0)
    assert resampling.importance_sample(none, [0] * resampling.BUCKETS).collect() == []
    assert resampling.draw_documents(none, [0] * resampling.BUCKETS).collect() == []
    assert phrases.collocations(none).collect() == []
    prints = none.select("lang", fingerprints.fingerprint("text").alias("own"))
    assert fingerprints.merge_all(prints, "own", ["lang"]).collect() == []
    assert fingerprints.merge_all(prints, "own").first().own == []
