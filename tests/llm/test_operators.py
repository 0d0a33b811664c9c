"""The language-model data operators against brute force, exact round trips and held-out accuracy.

All texts, pages and personal data below are made up for these tests.
"""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from scrubjay.llm import byte_bpe, html_text, neighbours, packing, personal, quality, sharding, simhash, substrings, toxicity

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
WORD_FILE, RANK_FILE = os.path.join(TOKENIZERS, "word_bpe_49k.json"), os.path.join(TOKENIZERS, "byte_bpe_multi_50k.tiktoken")
COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed: int, words: int) -> str:
    pick = random.Random(seed)
    made = ["".join(pick.choices("abdeiklmnorstu", k=pick.randint(2, 8))) for _ in range(words)]
    return " ".join(w + "." * (i % 9 == 8) for i, w in enumerate(made))


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Ordinary texts and odd ones: null, empty, blank, repeated, very long, one endless word."""
    plain = [prose(i, 60 + i) for i in range(30)]
    return [*plain, None, "", " \n\t", plain[0], plain[0] + " more", "x" * 40_000, prose(99, 9000), "a b a b a b\na b", "É 'S don't  \n\n x"]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "en", None, len(t or "")) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[3]], COLUMNS)


@pytest.fixture(scope="module")
def clashing(docs):
    """The same documents with extra columns named like the operators' own and like picked ones in capitals."""
    extra = {n: F.lit("extra") for n in ("row", "id", "fingerprint", "length", "ids", "a.b", "words", "rank")}
    flat = docs.withColumns(extra)
    return flat.select("*", F.lit("other").alias("spans")).toDF(*flat.columns, "TEXT")


def test_packing_fills_sequences_without_gaps(spark, docs, texts):
    from tokenizers import Tokenizer

    pieces = packing.token_pieces(docs, WORD_FILE, capacity=64).persist()
    rows = packing.pack(pieces, ["doc_id", "piece"], capacity=64).collect()
    slots: dict[int, list] = {}
    for r in rows:
        slots.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in slots.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 64
    tokenizer = Tokenizer.from_file(WORD_FILE)
    for i, text in enumerate(texts):
        own = sorted({(r.piece, r.start, tuple(r.ids)) for r in rows if r.doc_id == i})
        assert [id for _, _, ids in own for id in ids] == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def test_packing_plan_is_close_to_the_least_number():
    sizes = {int(n): int(c) for n, c in zip(*np.unique(np.random.default_rng(1).integers(1, 101, 4000), return_counts=True))}
    used: dict[int, int] = {}
    for length, _, sequence, offset, each in (plan := packing.plan_sequences(sizes, 100)):
        used[sequence] = max(used.get(sequence, 0), offset + each * length)
    assert max(used.values()) <= 100 and {p[0] for p in plan} == set(sizes)
    rows = sum(n * c for n, c in sizes.items())
    assert rows / 100 <= max(p[2] for p in plan) + 1 <= 1.05 * rows / 100 + 1


def test_quality_counts_match_plain_python(docs, texts):
    found = {r.doc_id: r for r in quality.quality_report(docs, [0.0] * quality.BUCKETS).collect()}
    for i, text in enumerate(texts):
        words = re.findall("[^\x20\x09-\x0d]+", text or "")
        windows = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
        counts = Counter(windows)
        covered = {k + j for k, w in enumerate(windows) if counts[w] > 1 for j in range(3)}
        lines = [line for line in (text or "").split("\n") if line.strip(" \t\r\v\f")]
        r = found[i]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(covered))
        assert r.base_failed == (len(words) < 50 or 2 * len(covered) > len(words)) and r.kept == (not r.base_failed)


def test_quality_rejects_what_trusted_documents_lack(spark):
    good = [(i, prose(i % 7, 80), 1) for i in range(20)]
    junk = [(100 + i, " ".join(w + "$$$" for w in prose(i % 7, 80).split()), 0) for i in range(20)]
    docs = spark.createDataFrame(good + junk, "doc_id long, text string, quality int")
    weights = quality.ngram_weights(docs, quality.trusted_ids(docs))
    assert {r.doc_id for r in quality.keep_good(docs, weights).collect()} == set(range(20))


def test_near_duplicates_match_brute_force(spark, docs, texts):
    rows = simhash.near_duplicates(docs).collect()
    prints = {r.doc_id: r.fingerprint & (2**64 - 1) for r in rows}
    assert len(rows) == len(texts) + 1 and prints[30] == prints[31] == 0
    root = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 2:
                    root[a] = root[b] = min(root[a], root[b])
    assert {r.doc_id: r.component_id for r in rows} == root


def test_one_document_of_each_group_stays_under_null_and_equal_ids(spark):
    rows = [(None if i < 5 else 7, prose(i, 80)) for i in range(10)]
    copies = [(None, rows[0][1]), (3, rows[1][1]), (7, rows[5][1]), (8, rows[6][1])]
    kept = simhash.keep_one_each(spark.createDataFrame(rows + copies, "doc_id long, text string")).collect()
    assert Counter(map(tuple, kept)) == Counter(rows)


def test_golay_keys_find_every_pair_within_two_bits(spark, monkeypatch):
    draw = random.Random(4)
    base = [draw.getrandbits(64) for _ in range(400)]
    near = [v ^ (1 << draw.randrange(64)) ^ (1 << draw.randrange(64)) for v in base]
    first, second = (simhash.golay_keys(np.array(v, np.uint64)) for v in (base, near))
    keys = [{*k[r == i]} for r, k in (first, second) for i in range(400)]
    assert all(keys[i] & keys[400 + i] for i in range(400))
    monkeypatch.setattr(simhash, "CROWDED", 1)  # every shared key takes the way of crowded ones
    table = spark.createDataFrame([(int(v),) for v in np.array(base + near, np.uint64).view(np.int64)], "fingerprint long").distinct()
    linked = {v & (2**64 - 1) for r in simhash.similar_prints(table).collect() for v in (r.a, r.b)}
    assert linked == {v for a, b in zip(base, near) if a != b for v in (a, b)}


def test_repeated_passages_go_from_later_documents_only(spark):
    passage = prose(500, 70)
    rows = [(1, prose(1, 80)), (2, f"{prose(2, 40)}. {passage} {prose(3, 40)}"), (3, f"{prose(4, 40)}. {passage} {prose(5, 30)}"), (4, None), (5, "")]
    found = {r.doc_id: r.text for r in substrings.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    middle = " ".join(passage.split()[20:50])
    assert {k: found[k] for k in (1, 2, 4, 5)} == {k: t for k, t in rows if k != 3}
    assert middle in rows[2][1] and middle not in found[3] and found[3].startswith(prose(4, 30))


def test_short_passages_are_found_in_any_surroundings(spark):
    rows, passages = [], []
    for i in range(0, 400, 2):
        # One sentence each: words without full stops.
        passages.append(prose(1000 + i, 51).replace(".", ""))
        rows += [(i + k, f"{prose(2000 + i + k, 30 + i % 7)} {passages[-1]} {prose(3000 + i + k, 25)}") for k in (0, 1)]
    found = {r.doc_id: r.text for r in substrings.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for i, passage in enumerate(passages):
        middle = " ".join(passage.split()[11:40])
        assert found[2 * i] == rows[2 * i][1] and middle not in found[2 * i + 1]
        assert len(found[2 * i + 1].split()) <= len(rows[2 * i + 1][1].split()) - 20
        assert found[2 * i + 1].startswith(prose(2001 + 2 * i, 30 + 2 * i % 7)) and found[2 * i + 1].endswith(prose(3001 + 2 * i, 25))


@pytest.mark.parametrize("ids", [(None, None), (None, 7), (7, 7)])
def test_passages_repeat_across_null_and_equal_ids(spark, ids):
    passage = prose(500, 70)
    rows = [(i, f"{prose(k, 40)}. {passage} {prose(10 + k, 30)}") for k, i in enumerate(ids)]
    left = [r.text for r in substrings.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()]
    middle = " ".join(passage.split()[11:58])
    assert sum(middle in text for text in left) == 1
    assert sum(len(text.split()) for text in left) <= 2 * 70 + 70 + 22


def test_runs_of_one_word_keep_their_first_span(spark):
    docs = spark.createDataFrame([(1, f"{prose(1, 30)} {'la ' * 500}")], "doc_id long, text string")
    left = substrings.remove_repeats(docs).first().text
    assert left.startswith(prose(1, 30)) and 20 <= left.split().count("la") <= 50


def test_personal_data_patterns_and_tagger(spark):
    def line(seed: int) -> str:
        draw, word = random.Random(seed), prose(seed, 4).replace(".", "").split()
        ip = ".".join(str(draw.randrange(256)) for _ in range(4))
        return (f"{prose(seed, 12)} {word[0]}{draw.randrange(99)}@{word[1]}.example.com and {ip} or "
                f"+1 ({draw.randrange(200, 999)}) 555-{draw.randrange(1000, 9999)} {prose(seed + 1, 9)}")

    lines = [line(i) for i in range(200)]
    docs = spark.createDataFrame(list(enumerate([*lines, None, "", "no data"])), "doc_id long, text string")
    tagger = personal.train_tagger(docs)
    assert all(len(personal.pattern_spans(t)) == 3 for t in lines)
    held_out = [line(1000 + i) for i in range(50)]
    spans = personal.tagged_spans(held_out, tagger)
    hits = sum(len(set(personal.pattern_spans(t)) & set(s)) for t, s in zip(held_out, spans))
    assert hits >= 120  # of 150
    masked = {r.doc_id: r.text for r in personal.mask_personal(docs, tagger).collect()}
    assert "<email>" in masked[0] and "@" not in masked[0] and (masked[200], masked[201], masked[202]) == (None, "", "no data")
    assert personal.pattern_spans("4111 1111 1111 1111, 4111 1111 1111 1112 and 1.2.3.256") == [(0, "card", 19)]


def test_tagger_gradients_match_differences():
    from scrubjay.llm.tagger import Tagger

    draw = np.random.default_rng(2)
    model = Tagger(3, hidden=3)
    model.weights = {k: w.astype(np.float64) for k, w in model.weights.items()}
    chars, tags = draw.integers(0, 5, (2, 4)), draw.integers(0, 3, (2, 4))

    def loss() -> float:
        scores, move, total = model._scores(chars).astype(np.float64), model.weights["move"], 0.0
        for s, t in zip(scores, tags):
            value = lambda path: sum(s[i, p] for i, p in enumerate(path)) + sum(move[a, b] for a, b in zip(path, path[1:]))
            total += np.log(sum(np.exp(value(p)) for p in np.ndindex(3, 3, 3, 3))) - value(t)
        return total / len(tags)

    slopes = model._gradients(chars, tags)
    for name, weights in model.weights.items():
        at = np.unravel_index(np.abs(slopes[name]).argmax(), weights.shape)
        weights[at] += 1e-3
        up = loss()
        weights[at] -= 2e-3
        down = loss()
        weights[at] += 1e-3
        assert slopes[name][at] == pytest.approx((up - down) / 2e-3, rel=0.02, abs=1e-3)


def test_main_text_of_pages():
    page = """<html><head><title>T</title><script>"</p>"</script></head><body><ul class="menu"><li><a href=/>Home</a></ul>
        <article><h1>A &amp; B</h1><p>One  two<br>three <b>four</b>.<p>Five.</article>
        <div id=comments><p>I read this and liked it a lot, thank you very much for it</div><footer>&copy; us</footer>"""
    assert html_text.main_text(page) == "A & B\nOne two three four.\nFive."
    assert html_text.main_text(None) == html_text.main_text("") == html_text.main_text("<nav>x</nav>") == ""


@pytest.mark.parametrize("start", [
    '<html class="no-comments"><body class="has-sidebar widget">', '<body><div class="with-sidebar no-comments">',
    "<body><svg class=icon /><button/>", "<body><canvas><select><object>", "<body><button><p><button>Menu</button>",
    "<body><svg><title/><svg></svg>Menu</svg>",
])
def test_articles_stay_on_pages_with_odd_openings(start):
    page = f"{start}<main><article><p>{prose(1, 60)}</p></article></main><svg></svg><footer><button>Go</button> us</footer>"
    assert html_text.main_text(page) == prose(1, 60)


LINE = prose(2, 30)


@pytest.mark.parametrize("page, text", [
    (f"<body><form action=x><nav><a href=/>Home</a></nav><div><h1>Title</h1><p>{LINE}</div><footer>us</footer></form>", f"Title\n{LINE}"),
    (f'<article class="post category-social-media"><p>{LINE}</article>', LINE),
    ("<body><h1>Hello</h1><p>A short text.</p></body>", "Hello\nA short text."),
    (f"<p>{LINE} where <math><mi>x</mi><mo>=</mo><mn>2</mn></math> holds", f"{LINE} where x=2 holds"),
    (f"<article><header><h1>Title</h1><p>By us</p></header><p>{LINE}</article>", f"Title\n{LINE}"),
    (f"<article><p>{LINE}</article><form><h3>Join</h3><p>{LINE}</form>", LINE),
    (f'<article><p>{LINE}</article><article class="comment"><p>{LINE}</article>', LINE),
])
def test_articles_are_told_from_what_surrounds_them(page, text):
    assert html_text.main_text(page) == text


def test_pages_of_many_blocks_keep_every_paragraph():
    lines = [prose(i, 12 + i % 20) for i in range(16_000)]
    page = "<nav>menu</nav>" + "".join(f"<div><p>{line}</p><a href=x>more</a></div>" for line in lines)
    assert html_text.main_text(f"<main>{page}</main>").split("\n")[::2] == lines


def test_minimum_cut_matches_trying_all_labels():
    draw = random.Random(8)
    for _ in range(30):
        scores = [draw.uniform(-3, 3) for _ in range(7)]
        edges = [(i, j, draw.uniform(0, 2)) for i in range(7) for j in range(i) if draw.random() < 0.5]
        cost = lambda cut: sum(abs(s) for s, c in zip(scores, cut) if (s > 0) != c) + sum(w for a, b, w in edges if cut[a] != cut[b])
        best = min(cost([bool(n >> i & 1) for i in range(7)]) for n in range(128))
        assert cost(html_text.minimum_cut(scores, edges)) == pytest.approx(best)


def test_nearest_vectors(spark):
    draw = np.random.default_rng(6).standard_normal((600, 16)).astype(np.float32)
    draw[7] = draw[3]
    rows = [(i, v.tolist()) for i, v in enumerate(draw)] + [(600, None), (650, [0.0] * 16), (700, [float("nan")] * 16)]
    found = neighbours.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), F.col("id") % 10 == 0).collect()
    unit = draw.astype(float) / np.linalg.norm(draw.astype(float), axis=1, keepdims=True)
    hits = 0
    for q in range(0, 600, 10):
        own = sorted((r for r in found if r.query_id == q), key=lambda r: r["rank"])
        near = unit @ unit[q]
        near[q] = -9
        assert [r["rank"] for r in own] == [1, 2, 3, 4, 5] and all(r.score == pytest.approx(near[r.vec_id], abs=1e-12) for r in own)
        hits += len({r.vec_id for r in own} & set(np.argsort(-near, kind="stable")[:5]))
    assert hits >= 0.9 * 300 and {r.query_id for r in found} == set(range(0, 600, 10))


def test_ties_between_vectors_go_to_smaller_ids(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", 7)
    rows = [(i, [i * x for x in (0.3, -1.7, 0.9)]) for i in range(1, 41)]
    found = neighbours.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("id").isin(3, 20)).collect()
    assert {(r.query_id, r["rank"], r.vec_id) for r in found} == {
        (q, i + 1, vec) for q, near in ((3, [1, 2, 4, 5, 6]), (20, [1, 2, 3, 4, 5])) for i, vec in enumerate(near)}


def test_shards_are_balanced_and_mostly_stay(spark, docs):
    rows = sharding.assign_shards(docs, shards=7).collect()
    slots: dict[int, set] = {}
    for r in rows:
        slots.setdefault(r.shard, set()).add(r.slot)
    assert len(rows) == docs.count() and all(s == set(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1


def test_byte_bpe_equals_whole_text_encoding(docs, texts):
    found = byte_bpe.encode(docs, RANK_FILE).withColumn("bytes", byte_bpe.decode("ids", RANK_FILE)).collect()
    with open(RANK_FILE, "rb") as ranks:
        encoding = byte_bpe._encoding(ranks.read())
    assert len(found) == len(texts) + 1
    for r in found:
        text = texts[r.doc_id] or ""
        assert np.frombuffer(r.ids, "<u4").tolist() == encoding.encode_ordinary(text) and bytes(r.bytes) == text.encode()


def test_toxicity_chain_on_held_out_documents(spark):
    rude = lambda i: prose(i, 40) + (" blockhead" if i % 3 == 0 else "") + (" nitwits" if i % 6 == 0 else "")
    rows = [(i, rude(i), int(i % 3 == 0), int(i % 6 == 0)) for i in range(360)]
    table = spark.createDataFrame(rows, "doc_id long, text string, rude int, severe int")
    chain = toxicity.train_chain(table.where("doc_id < 240"), ["rude", "severe"])
    found = toxicity.score_toxicity(table.where("doc_id >= 240"), chain, ["rude", "severe"]).collect()
    right = sum(((r.rude >= 0.5) == (r.doc_id % 3 == 0)) + ((r.severe >= 0.5) == (r.doc_id % 6 == 0)) for r in found)
    assert right >= 0.95 * 240


def operators(docs):
    """Every operator on documents, as a table with a row for each document or piece."""
    return {
        "packing": packing.pack(packing.token_pieces(docs, WORD_FILE), ["doc_id", "piece"]),
        "quality": quality.quality_report(docs, [0.0] * quality.BUCKETS),
        "simhash": simhash.near_duplicates(docs),
        "one each": simhash.keep_one_each(docs),
        "repeats": substrings.remove_repeats(docs),
        "personal": personal.find_personal(docs, personal.train_tagger(docs)),
        "shards": sharding.assign_shards(docs),
        "bpe": byte_bpe.encode(docs, RANK_FILE),
        "toxicity": toxicity.score_toxicity(docs, None, ["toxic"]),
    }


def test_clashing_columns_change_nothing(docs, clashing):
    plain, extra = operators(docs), operators(clashing)
    assert {k: t.count() for k, t in plain.items()} == {k: t.count() for k, t in extra.items()}
    assert extra["repeats"].columns == extra["one each"].columns == clashing.columns


def test_empty_tables(spark, docs):
    assert all(t.count() == 0 for t in operators(docs.limit(0)).values())
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert html_text.extract_text(pages).count() == 0
    assert neighbours.nearest(spark.createDataFrame([], "vec_id long, embedding array<float>"), F.lit(True)).count() == 0


def test_pipeline_keeps_columns_and_clean_documents(spark, docs, tmp_path):
    labels = spark.createDataFrame([(i, 1, 0) for i in range(10)], "doc_id long, quality int, toxic int")
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    for name, stage in corpus_pipeline.STAGES:
        before, docs = docs, stage(spark, docs, str(tmp_path))
        if name != "packing":
            assert docs.columns == before.columns
    assert {r.doc_id for r in docs.collect()} >= set(range(1, 30))
