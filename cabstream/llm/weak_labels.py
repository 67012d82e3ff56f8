"""A quality classifier without hand-made labels.

Simple heuristics vote on each document: bad, good, or no opinion. How often each
is right is estimated from their agreement alone, by expectation-maximisation
over the counts of all vote patterns. The resulting probabilities are the labels
from which a linear scorer over hashed words and word shapes learns.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabstream.llm.stored import extended_schema
from cabstream.llm.words import WordHasher, text_chunks

#: For each heuristic: the value from which it votes bad, and that up to which it votes good; or the reverse for few words.
VOTERS = {
    "few_words": (-5, -80),
    "symbols_per_word": (0.5, 0.05),
    "duplicate_line_share": (0.3, 0.0),
    "repeated_neighbours": (0.2, 0.02),
    "capital_share": (0.5, 0.15),
    "pipes_per_word": (0.2, 0.01),
}
#: Most documents that the scorer is trained on.
SAMPLE = 8000
SIZE = 1 << 18
FALSE_ALARM = 0.002
_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&<>!~^_=|"))
_CAPITALS = np.isin(np.arange(256), range(65, 91))
_LETTERS = _CAPITALS | np.isin(np.arange(256), range(97, 123))
#: Letters, capitals and digits become one sign each, so that words of one make look alike.
_SHAPES = bytes(48 if 48 <= b <= 57 else 65 if 65 <= b <= 90 else 97 if 97 <= b <= 122 or b > 127 else b for b in range(256))


def _counted(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many of the flags are set between neighbouring offsets."""
    return np.diff(np.concatenate([[0], np.cumsum(flags)])[offsets])


class Reader:
    """Turns texts into votes and hashed features."""

    def __init__(self):
        self.words, self.shapes, self.lines = WordHasher(), WordHasher(fold=_SHAPES), WordHasher(separators=b"\n")

    def __call__(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For runs of texts: votes (1 bad, 0 good, -1 none), the document of each feature, and the feature."""
        for _, data, offsets in text_chunks(texts):
            n = len(offsets) - 1
            starts, ends, words = self.words(data)
            _, _, shapes = self.shapes(data)
            document = np.searchsorted(offsets, starts, "right") - 1
            count = np.maximum(np.bincount(document, minlength=n), 1)
            again = np.zeros(len(words), bool)
            again[1:] = (words[1:] == words[:-1]) & (document[1:] == document[:-1])
            line_starts, _, lines = self.lines(data)
            of_line = np.searchsorted(offsets, line_starts, "right") - 1
            distinct = np.bincount(np.unique(np.stack([of_line.astype(np.uint64), lines], axis=1), axis=0)[:, 0].astype(np.int64), minlength=n)
            n_lines = np.bincount(of_line, minlength=n)
            measures = np.stack([
                -np.bincount(document, minlength=n).astype(float),
                _counted(_SYMBOLS[data], offsets) / count,
                (n_lines - distinct) / np.maximum(n_lines, 1),
                np.bincount(document, again, n) / count,
                _counted(_CAPITALS[data], offsets) / np.maximum(_counted(_LETTERS[data], offsets), 1),
                _counted(data == ord("|"), offsets) / count], axis=1)
            bad, good = np.array(list(VOTERS.values())).T
            votes = np.where(measures >= bad, 1, np.where(measures <= good, 0, -1))
            slots = np.concatenate([words, shapes + np.uint64(1), again[again].astype(np.uint64)]) % np.uint64(SIZE)
            yield votes, np.concatenate([document, document, document[again]]), slots.astype(np.int64)


@dataclass
class LabelModel:
    """Share of bad documents, and for good and bad ones the chance of each vote (good, bad, none) of each heuristic."""

    bad: float
    chances: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Probability that a document with these votes is bad."""
        each = np.log(self.chances)[:, np.arange(votes.shape[1]), votes].sum(axis=2)
        odds = each[1] - each[0] + np.log(self.bad / (1 - self.bad))
        return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


def estimate(votes: np.ndarray, counts: np.ndarray, steps: int = 100) -> LabelModel:
    """Expectation-maximisation over vote patterns and how many documents have each.

    Each heuristic knows one kind of fault and stays silent on others, so a bad vote weighs more than several good
    ones: every document with one starts out as bad, and good documents get one with at most chance ``FALSE_ALARM``.
    A little is added to each count, so no chance is ever zero.
    """
    posterior = np.where((votes == 1).any(axis=1), 0.9, 0.01)
    kinds = np.stack([votes == 0, votes == 1, votes == -1], axis=2).astype(float)
    model = None
    for _ in range(steps):
        weights = np.stack([1 - posterior, posterior]) * counts
        seen = np.einsum("cp,pvk->cvk", weights, kinds) + 1
        chances = seen / seen.sum(axis=2, keepdims=True)
        chances[0, :, 1] = np.minimum(chances[0, :, 1], FALSE_ALARM)
        model = LabelModel(float(np.clip((weights[1].sum() + 1) / (counts.sum() + 2), 1e-4, 1 - 1e-4)), chances)
        posterior = model.posterior(votes)
    return model


@dataclass
class Scorer:
    weights: np.ndarray
    bias: float

    def bad(self, documents: np.ndarray, slots: np.ndarray, n: int) -> np.ndarray:
        """Probability of being bad, from the mean weight of a document's features."""
        size = np.sqrt(np.maximum(np.bincount(documents, minlength=n), 1))
        return 1 / (1 + np.exp(-np.clip(self.bias + np.bincount(documents, self.weights[slots], n) / size, -30, 30)))


def fit_scorer(documents: np.ndarray, slots: np.ndarray, labels: np.ndarray, steps: int = 60) -> Scorer:
    """Logistic regression on uncertain labels, by adaptive gradient steps."""
    n, scorer = len(labels), Scorer(np.zeros(SIZE), 0.0)
    size = np.sqrt(np.maximum(np.bincount(documents, minlength=n), 1))
    squares, square = np.full(SIZE, 1e-4), 1e-4
    for _ in range(steps):
        miss = labels - scorer.bad(documents, slots, n)
        slope = np.bincount(slots, (miss / size)[documents], SIZE) - 0.01 * scorer.weights
        squares += slope**2
        square += miss.sum() ** 2
        scorer.weights += 0.3 * slope / np.sqrt(squares)
        scorer.bias += 0.3 * miss.sum() / np.sqrt(square)
    return scorer


def count_votes(docs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """All vote patterns of the corpus, at most 3 to the number of heuristics, and their counts."""
    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = Reader()
        for batch in batches:
            for votes, _, _ in reader(batch.column(0)):
                found, counts = np.unique(votes, axis=0, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found.tolist(), pa.list_(pa.int32())), pa.array(counts, pa.int64())], ["votes", "n"])

    rows = docs.select("text").mapInArrow(vote, "votes array<int>, n bigint").groupBy("votes").agg(F.sum("n")).collect()
    rows.sort()
    return np.array([r[0] for r in rows], int).reshape(-1, len(VOTERS)), np.array([r[1] for r in rows], float)


def train(docs: DataFrame, sample: int = SAMPLE) -> tuple[LabelModel, Scorer]:
    """Estimate the heuristics' accuracies on all of ``docs`` (doc_id, text), then fit the scorer.

    The scorer learns from at most ``sample`` documents, drawn by a hash of their
    id, which come to the driver whole. Without documents it finds none bad.
    """
    votes, counts = count_votes(docs)
    some = docs.select("doc_id", "text").where(F.col("text").isNotNull() & F.col("doc_id").isNotNull())
    chosen = some.select(F.col("doc_id").alias("chosen")).distinct().orderBy(F.xxhash64("chosen"), "chosen").limit(sample)
    texts = some.join(F.broadcast(chosen), F.col("doc_id") == F.col("chosen")).select("doc_id", "text").toArrow().sort_by("doc_id")
    if not len(votes):
        return LabelModel(0.01, np.full((2, len(VOTERS), 3), 1 / 3)), Scorer(np.zeros(SIZE), -5.0)
    model = estimate(votes, counts)
    documents, slots, labels, n = [], [], [], 0
    for found, document, slot in Reader()(texts.column("text").combine_chunks()):
        documents.append(document + n)
        slots.append(slot)
        labels.append(model.posterior(found))
        n += len(found)
    if not n:
        return model, Scorer(np.zeros(SIZE), -5.0)
    return model, fit_scorer(np.concatenate(documents), np.concatenate(slots), np.concatenate(labels))


def score_quality(docs: DataFrame, scorer: Scorer) -> DataFrame:
    """Add quality, the probability from 0 to 1 that a text is good, to all columns of ``docs``, which needs text.

    Null and empty texts get the score of a text without any features.
    """
    handle = docs.sparkSession.sparkContext.broadcast(scorer)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = Reader()
        for batch in batches:
            found = [1 - handle.value.bad(document, slots, len(votes)) for votes, document, slots in reader(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.concatenate(found) if found else [], pa.float64())],
                                             [*batch.schema.names, "quality"])

    docs = docs.drop("quality")
    return docs.mapInArrow(score, extended_schema(docs, "quality double"))
