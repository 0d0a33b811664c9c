"""Toxicity categories by a chain of linear classifiers.

Each category has a logistic model over words and word beginnings that also
sees the probabilities of the categories before it. While training, these come
from models that did not see the document (out-of-fold), so a later model
learns how reliable the earlier ones are on new texts.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scrubjay.llm.frames import pick

#: Labelled documents that the chain is trained on, at most.
TRAINING_DOCUMENTS = 6000
FOLDS = 4
#: Features of one model, and the number of documents each must occur in.
FEATURES, LEAST_DOCUMENTS = 300, 4
PREFIX = 4
#: Words without weight that a worker remembers before it starts anew.
PLAIN_WORDS = 600_000


def _hashes(word: str) -> list[int]:
    """Hash of a word without punctuation and, for longer words, of its first letters."""
    word = word.strip(".,;:!?\"'()[]*#$%&|<>")
    parts = [word, word[:PREFIX] + "-"][:1 + (len(word) > PREFIX)] if word else []
    return [xxhash.xxh32_intdigest(p.encode("utf-8", "replace")) for p in parts]


def features(text: str | None) -> np.ndarray:
    """Hashes of the distinct words of a text and of their first letters, ascending."""
    found = {h for w in set((text or "").lower().split()) for h in _hashes(w)}
    return np.array(sorted(found), np.int64)


class Linear:
    """Logistic regression on the features that separate the labels best, and on earlier probabilities."""

    def __init__(self, documents: list[np.ndarray], earlier: np.ndarray, labels: np.ndarray):
        found, counts = np.unique(np.concatenate([*documents, np.array([], np.int64)]), return_counts=True)
        positive = [d for d, label in zip(documents, labels) if label]
        hits = np.zeros(len(found))
        for d in positive:
            hits[np.searchsorted(found, d)] += 1
        share = labels.mean()
        # How far a feature's share of positives lies from the share in all documents, in standard deviations.
        worth = np.abs(hits - share * counts) / np.sqrt(counts * max(share * (1 - share), 1e-9))
        worth[counts < LEAST_DOCUMENTS] = 0
        best = np.argsort(-worth, kind="stable")[:FEATURES]
        self.words = np.sort(found[best[worth[best] > 0]])
        x = self._table(documents, earlier)
        self.weights = np.zeros(x.shape[1])
        ridge = np.full(x.shape[1], 1.0)
        ridge[0] = 1e-3
        for _ in range(12):
            p = 1 / (1 + np.exp(-np.clip(x @ self.weights, -30, 30)))
            slope = x.T @ (p - labels) + ridge * self.weights
            bend = (x * (p * (1 - p))[:, None]).T @ x + np.diag(ridge)
            self.weights -= np.linalg.solve(bend, slope)

    def _table(self, documents: list[np.ndarray], earlier: np.ndarray) -> np.ndarray:
        words = np.stack([np.isin(self.words, d, assume_unique=True) for d in documents]) if documents else np.zeros((0, len(self.words)))
        return np.hstack([np.ones((len(documents), 1)), earlier, words]).astype(np.float64)

    def predict(self, documents: list[np.ndarray], earlier: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self._table(documents, earlier) @ self.weights, -30, 30)))


class Chain:
    """One ``Linear`` model for each column of ``labels``, in order.

    A document without a label (NaN) for one category still counts for the others.
    """

    def __init__(self, documents: list[np.ndarray], labels: np.ndarray, folds: np.ndarray):
        self.models: list[Linear] = []
        self.plain: set[str] = set()
        earlier = np.zeros((len(documents), 0))
        for target in labels.T:
            known = np.flatnonzero(~np.isnan(target))
            self.models.append(Linear([documents[i] for i in known], earlier[known], target[known]))
            unseen = np.zeros(len(documents))
            for fold in np.unique(folds):
                out, rest = np.flatnonzero(folds == fold), known[folds[known] != fold]
                model = Linear([documents[i] for i in rest], earlier[rest], target[rest]) if len(rest) else self.models[-1]
                unseen[out] = model.predict([documents[i] for i in out], earlier[out])
            earlier = np.column_stack([earlier, unseen])

    def read(self, texts: list[str | None]) -> list[np.ndarray]:
        """The features of each text that some model uses.

        Most words bear on no model; they are remembered and skipped at once.
        """
        used = {int(h) for m in self.models for h in m.words}
        if len(self.plain) > PLAIN_WORDS:
            self.plain = set()
        out = []
        for text in texts:
            found: set[int] = set()
            for word in set((text or "").lower().split()) - self.plain:
                if hits := used.intersection(_hashes(word)):
                    found |= hits
                else:
                    self.plain.add(word)
            out.append(np.array(sorted(found), np.int64))
        return out

    def predict(self, documents: list[np.ndarray]) -> np.ndarray:
        """Probabilities of all categories, one row for each document's features."""
        earlier = np.zeros((len(documents), 0))
        for model in self.models:
            earlier = np.column_stack([earlier, model.predict(documents, earlier)])
        return earlier


def train_chain(labelled: DataFrame, categories: Sequence[str], text: str = "text", most: int = TRAINING_DOCUMENTS) -> Chain | None:
    """A chain trained on at most ``most`` rows, picked by a hash of their text.

    ``categories`` names columns of 0 and 1 in the order of the chain; rows
    with a null text or with nulls only are left out. None without any row;
    every category needs a label in some row.
    """
    names = {f"label{i}": c for i, c in enumerate(categories)}
    rows = pick(labelled, text=text, **names).dropna(subset=["text"]).dropna("all", subset=list(names))
    rows = rows.withColumn("key", F.xxhash64("text"))
    rows = rows.orderBy("key").limit(most)

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.drop(columns="text").assign(words=[features(t) for t in batch["text"]])

    schema = ", ".join(f"{n} double" for n in names) + ", key long, words array<long>"
    found = rows.select(*[F.col(n).cast("double").alias(n) for n in names], "key", "text").mapInPandas(hashed, schema).toPandas()
    if found.empty:
        return None
    # Copies share a text and so a fold.
    return Chain(list(found["words"]), found[list(names)].to_numpy(), found["key"].to_numpy() % FOLDS)


def score_toxicity(docs: DataFrame, chain: Chain | None, categories: Sequence[str], id: str = "doc_id", text: str = "text") -> DataFrame:
    """``id`` and the probability of each category for every row.

    A null or empty text is scored as one without words; without a chain all
    probabilities are null. Repeated rows get equal results, an empty table
    gives an empty one, and other columns are ignored.
    """
    model = docs.sparkSession.sparkContext.broadcast(chain)
    kinds = ", ".join(f"p{i} double" for i in range(len(categories)))

    @F.pandas_udf(kinds)
    def scored(texts: pd.Series) -> pd.DataFrame:
        if model.value is None:
            return pd.DataFrame(np.full((len(texts), len(categories)), np.nan), columns=[f"p{i}" for i in range(len(categories))])
        parts = [model.value.predict(model.value.read(texts[at:at + 200])) for at in range(0, len(texts), 200)]
        return pd.DataFrame(np.concatenate(parts), columns=[f"p{i}" for i in range(len(categories))])

    rows = pick(docs, id=id, text=text).withColumn("found", scored("text"))
    return rows.select(F.col("id").alias(id), *[F.col(f"found.p{i}").alias(c) for i, c in enumerate(categories)])
