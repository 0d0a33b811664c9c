"""Personal data in texts: strict patterns, and a character tagger for what they miss.

The tagger learns from the patterns' own matches in a sample of the texts and
from rewritten copies of them (other digits, other separators, no plus sign).
Its windows overlap; each character takes the tag of the window it lies most
central in, so a span may run across windows.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scrubjay.llm.frames import pick, unpack, with_picked
from scrubjay.llm.tagger import Tagger, char_classes

KINDS = ("email", "ip", "card", "phone")
WINDOW = 48
#: Labelled windows that the tagger is trained on, at most.
TRAINING_WINDOWS = 3000
#: Without one of these characters a text holds no personal data of these kinds.
SIGNS = "[0-9@]"

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
#: What a span found by the tagger must look like as a whole.
_FORMS = {
    "email": re.compile(r"[^\s@]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"), "ip": _IP, "card": re.compile(r"[0-9](?:[ .-]?[0-9])+"),
    "phone": re.compile(r"[+(]?[0-9][ ().0-9/-]+[0-9]"),
}


def _digits(text: str) -> list[int]:
    return [int(c) for c in text if "0" <= c <= "9"]


def _valid(kind: str, text: str) -> bool:
    if kind == "ip":
        return all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in text.split("."))
    if kind == "phone":
        return 9 <= len(_digits(text)) <= 15
    if kind == "card":
        digits = _digits(text)[::-1]
        return 12 <= len(digits) <= 19 and (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10 == 0
    return True


def pattern_spans(text: str) -> list[tuple[int, str, int]]:
    """Start, kind and end of every match of the patterns, by start and then kind."""
    found, stop = [], 0
    for mark in re.finditer("@", text):
        start = at = mark.start()
        while start > stop and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and at >= stop and (domain := _DOMAIN.match(text, at + 1)):
            stop = domain.end()
            found.append((start, "email", stop))
    for kind, pattern in (("ip", _IP), ("card", _CARD), ("phone", _PHONE)):
        found += [(m.start(), kind, m.end()) for m in pattern.finditer(text) if _valid(kind, m.group())]
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[1])))


def _rewritten(text: str, spans: list[tuple[int, str, int]], random: np.random.Generator) -> tuple[str, list[tuple[int, str, int]]]:
    """The text with new digits in its spans, and phones and cards written in other ways."""
    out, at, moved = [], 0, []
    for start, kind, end in spans:
        if start < at:
            continue
        body = re.sub("[0-9]", lambda _: str(random.integers(10)), text[start:end])
        if kind == "phone":
            body = body[int(random.integers(2)):].replace(" ", " -./"[random.integers(4)])
        out += [text[at:start], body]
        first = sum(map(len, out)) - len(body)
        moved.append((first, kind, first + len(body)))
        at = end
    return "".join([*out, text[at:]]), moved


def _labelled(text: str, spans: list[tuple[int, str, int]], middle: int) -> tuple[np.ndarray, np.ndarray]:
    """Character classes and tags of the window around ``middle``."""
    tags = np.zeros(len(text), np.int8)
    for start, kind, end in reversed(spans):
        tags[start:end] = 2 + 2 * KINDS.index(kind)
        tags[start] -= 1
    first = max(0, middle - WINDOW // 2)
    fill = lambda x: np.pad(x[first:first + WINDOW], (0, max(0, WINDOW - len(x[first:first + WINDOW]))))
    return fill(char_classes(text)), fill(tags)


def train_tagger(docs: DataFrame, text: str = "text", most: int = TRAINING_WINDOWS) -> Tagger | None:
    """A tagger trained on at most ``most`` snippets around digits and at-signs; none without any."""

    def snippets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"text": [
                body[max(0, m.start() - WINDOW):m.start() + 2 * WINDOW] for body in batch["text"] for m in re.finditer(r"[0-9@]\S*", body)
            ]}, dtype=object)

    rows = pick(docs, text=text).where(F.col("text").rlike(SIGNS)).mapInPandas(snippets, "text string").distinct()
    rows = rows.orderBy(F.xxhash64("text"), "text").limit(most).toPandas()["text"]
    if rows.empty:
        return None
    random, examples = np.random.default_rng(5), []
    for body in rows:
        spans = pattern_spans(body)
        for version, marks in ((body, spans), _rewritten(body, spans, random)):
            examples.append(_labelled(version, marks, min(len(version), WINDOW) + int(random.integers(-16, 17))))
    chars, tags = (np.stack(x) for x in zip(*examples))
    return Tagger(1 + 2 * len(KINDS)).fit(chars, tags)


def tagged_spans(texts: list[str], tagger: Tagger) -> list[list[tuple[int, str, int]]]:
    """Spans that the tagger finds in each text and that have the form of their kind.

    Windows start every half window. Those near no digit or at-sign hold no
    span and are skipped.
    """
    half, windows, places = WINDOW // 2, [], []
    for k, text in enumerate(texts):
        chars = char_classes(text)
        near = np.unique(np.flatnonzero((chars == 1) | (chars == 5)) // half)
        starts = np.unique(np.concatenate([near - 2, near - 1, near, near + 1])) if len(near) else near
        padded = np.pad(chars, (WINDOW, 2 * WINDOW))
        for start in starts[(starts >= -1) & (starts * half < len(text))]:
            windows.append(padded[WINDOW + start * half:2 * WINDOW + start * half])
            places.append((k, start * half))
    found: list[list[tuple[int, str, int]]] = [[] for _ in texts]
    tags: dict[int, np.ndarray] = {}
    for at in range(0, len(windows), 4096):
        best = tagger.tag(np.stack(windows[at:at + 4096]))
        for (k, start), row in zip(places[at:at + 4096], best):
            whole = tags.setdefault(k, np.zeros(len(texts[k]) + 2 * WINDOW, np.int8))
            middle = WINDOW // 4
            whole[WINDOW + start + middle:WINDOW + start + middle + half] = row[middle:middle + half]
    for k, whole in tags.items():
        whole, text = whole[WINDOW:WINDOW + len(texts[k])], texts[k]
        kinds = (whole + 1) // 2
        edges = np.flatnonzero((np.diff(kinds, prepend=0) != 0) | (whole % 2 == 1))
        for start, end in zip(edges, [*edges[1:], len(text)]):
            if kind := kinds[start]:
                name = KINDS[kind - 1]
                body = text[start:end]
                whole_word = not text[start - 1:start].isalnum() and not text[end:end + 1].isalnum()
                if whole_word and _FORMS[name].fullmatch(body) and _valid(name, body):
                    found[k].append((int(start), name, int(end)))
    return found


def _search(texts: pd.Series, tagger: Tagger | None) -> Iterator[tuple[list, list]]:
    """Spans of the patterns, and those and the tagger's, of each text; none for null."""
    bodies = [t or "" for t in texts]
    more = tagged_spans(bodies, tagger) if tagger else [[] for _ in bodies]
    for known, added in zip(map(pattern_spans, bodies), more):
        free = [a for a in added if not any(a[0] < k[2] and k[0] < a[2] for k in known)]
        yield known, sorted(known + free, key=lambda s: (s[0], KINDS.index(s[1])))


def find_personal(docs: DataFrame, tagger: Tagger | None, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``id``, ``base`` (spans of the patterns) and ``spans`` (those and the tagger's) of every row.

    Spans are written ``kind:start:end`` in characters, end exclusive, by
    start and then kind, joined by commas. A null or empty text has none.
    """

    @F.pandas_udf("base string, spans string")
    def found(texts: pd.Series) -> pd.DataFrame:
        listed = [[",".join(f"{kind}:{start}:{end}" for start, kind, end in spans) for spans in both] for both in _search(texts, tagger)]
        return pd.DataFrame(listed, columns=["base", "spans"])

    # Texts without any sign of personal data are not sent to Python.
    signed = F.when(F.col("text").rlike(SIGNS), F.col("text"))
    rows = pick(docs, id=id, text=text).withColumn("found", found(signed))
    return rows.select(F.col("id").alias(id), "found.base", "found.spans")


def _masked(text: str, spans: list[tuple[int, str, int]]) -> str:
    parts, at = [], 0
    for start, kind, end in spans:
        if start >= at:
            parts += [text[at:start], f"<{kind}>"]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def mask_personal(docs: DataFrame, tagger: Tagger | None, text: str = "text") -> DataFrame:
    """``docs`` with each span replaced by its kind in angle brackets; all else stays."""

    @F.pandas_udf("string")
    def changed(texts: pd.Series) -> pd.Series:
        return pd.Series([_masked(t, spans) if spans else None for t, (_, spans) in zip(texts, _search(texts, tagger))], dtype=object)

    signed = F.when(F.col("text").rlike(SIGNS), F.col("text"))
    rows = with_picked(docs, text=text).withColumn("text", F.coalesce(changed(signed), F.col("text")))
    return unpack(rows, docs.columns, **{text: F.col("text")})
