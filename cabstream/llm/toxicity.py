"""Find toxic words in context and score documents by them.

A linear-chain conditional random field tags words as toxic or not. It is
trained on words whose labels follow from labelled documents: a word is toxic
there if the document is, and if the word or one of its beginnings is many times
more common in toxic documents. Each word's probability comes from a
forward-backward pass over the whole text; a document's score follows from their
sum. Words without evidence all look alike, so the pass crosses a run of them in
one step, by a power of one matrix, and sums their probabilities in closed form.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabstream.llm.stored import extended_schema
from cabstream.llm.words import WordHasher, mix, text_chunks

PREFIXES = (4, 5, 6, 7)
#: Bounds of the training sample: documents of each label.
TOXIC_SAMPLE, CLEAN_SAMPLE = 3000, 6000
#: A word or beginning is evidence if so many toxic documents, and such a share of them, have it, and if it is so many
#: times as common there. The share keeps out the rare words of a document with many near copies.
LEAST_TOXIC, LEAST_SHARE, EVIDENCE, STRONG = 5, 0.01, 3.0, 10.0
_SLOTS = 1 << 20


def _hasher() -> WordHasher:
    """Words are runs of letters, digits and non-ASCII characters.

    Capitals count as small letters. Those of Latin-1, Greek and Cyrillic differ
    from small ones by 32 in their second byte, as ASCII letters do in their only one.
    """
    keep = (string.ascii_letters + string.digits).encode()
    fold = bytes(b + 32 if 65 <= b <= 90 or 128 <= b <= 158 else b for b in range(256))
    return WordHasher(bytes(b for b in range(128) if b not in keep), fold)


@dataclass
class Evidence:
    """Hashes of words and beginnings that tell toxic documents, found by way of a small table."""

    hashes: np.ndarray
    slots: np.ndarray = field(init=False)

    def __post_init__(self) -> None:
        self.slots = np.zeros(_SLOTS, bool)
        self.slots[(self.hashes % np.uint64(_SLOTS)).astype(np.int64)] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Words (rows of ``hashes``) that have evidence, and which; a word may have several."""
        found = []
        for column in hashes.T:
            word = np.flatnonzero(self.slots[(column & np.uint64(_SLOTS - 1)).astype(np.int32)])
            at = np.minimum(np.searchsorted(self.hashes, column[word]), max(0, len(self.hashes) - 1))
            real = self.hashes[at] == column[word] if len(self.hashes) else np.zeros(0, bool)
            found.append((word[real], at[real]))
        word, which = (np.concatenate(x) for x in zip(*found, strict=True))
        return word, which


def _nodes(words: np.ndarray, documents: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where a text's chain is looked at word by word: those with evidence, the first and the last.

    ``words`` are places of words with evidence; ``documents`` is the document of every word, ascending. Returns the
    places, each one's document, and how many other words lie between it and the one before in its document.
    """
    edge = np.flatnonzero(documents[1:] != documents[:-1])
    ends = np.array([0, len(documents) - 1] if len(documents) else [], np.int64)
    places = np.unique(np.concatenate([words, edge, edge + 1, ends]))
    chain = documents[places]
    gaps = np.diff(places, prepend=-1) - 1
    gaps[np.flatnonzero(np.diff(chain, prepend=-1))] = 0
    return places, chain, gaps


@dataclass
class Marginals:
    """Chances that words are toxic: of each node, their sum over the plain words before it, and the transitions expected."""

    toxic: np.ndarray
    plain: np.ndarray
    pairs: np.ndarray
    likely: tuple[np.ndarray, np.ndarray]


def marginals(emission: np.ndarray, chain: np.ndarray, gaps: np.ndarray, plain: float, transition: np.ndarray) -> Marginals:
    """Forward-backward over many chains at once.

    ``emission`` is each node's log odds of being toxic and ``plain`` that of the words in the ``gaps`` before nodes;
    ``transition`` holds the 2 x 2 log weights of neighbouring states. Chains of like length go together. ``likely``
    lists plain words that are more likely toxic than not, by node and distance back from it.
    """
    n, weights = len(emission), np.exp(transition)
    toxic = 1 / (1 + np.exp(-np.clip(np.append(emission, plain), -30, 30)))
    psi, alone = np.stack([1 - toxic[:n], toxic[:n]], axis=1), np.array([1 - toxic[n], toxic[n]])
    # One plain word's step has two eigenvalues; relative to the larger, k steps are lasting + fading * ratio ** k.
    values, vectors = np.linalg.eig(weights * alone)
    first, second = np.argsort(-np.abs(values))
    inverse, ratio = np.linalg.inv(vectors), float(values[second] / values[first])
    lasting, fading = np.outer(vectors[:, first], inverse[first]), np.outer(vectors[:, second], inverse[second])
    power = ratio ** gaps.astype(float)
    steps_in = (lasting + fading * power[:, None, None]) @ weights

    forward, backward = psi.copy(), np.ones((n, 2))
    starts = np.flatnonzero(np.diff(chain, prepend=-1)) if n else np.zeros(0, int)
    lengths = np.diff(np.append(starts, n))
    order = np.argsort(-lengths, kind="stable")
    longest = lengths[order]
    for t in range(1, int(lengths.max(initial=0))):
        here = starts[order[:np.searchsorted(-longest, -t, "left")]] + t
        step = np.einsum("ia,iab->ib", forward[here - 1], steps_in[here]) * psi[here]
        forward[here] = step / step.sum(axis=1, keepdims=True)
    for t in range(int(lengths.max(initial=0)) - 1, 0, -1):
        here = starts[order[:np.searchsorted(-longest, -t, "left")]] + t
        step = np.einsum("iab,ib->ia", steps_in[here], psi[here] * backward[here])
        backward[here - 1] = step / step.sum(axis=1, keepdims=True)
    both = forward * backward

    later = np.setdiff1d(np.arange(n), starts)
    k, power = gaps[later].astype(float)[:, None], power[later, None]
    into = psi[later] * backward[later]
    ahead = into @ weights.T
    before = [forward[later - 1] @ m for m in (lasting, fading)]
    after = [ahead @ m.T for m in (lasting, fading)]
    reached = before[0] + before[1] * power
    total = (reached * ahead).sum(axis=1, keepdims=True)
    series = (1 - power) / (1 - ratio)
    inside = (k * before[0] * after[0] + series * before[0] * after[1] + ratio * series * before[1] * after[0] + k * power * before[1] * after[1]) / total

    def crossed(a: np.ndarray, b: np.ndarray, times: np.ndarray) -> np.ndarray:
        return (a * times / total).T @ b

    plain_pairs = (crossed(before[0], after[0], k) + crossed(before[0], after[1], series) + crossed(before[1], after[0], series)
                   + crossed(before[1], after[1], k * ratio ** np.maximum(k - 1, 0)))
    pairs = plain_pairs * (weights * alone / values[first]) + crossed(reached, into, np.ones_like(k)) * weights

    def chance(which: np.ndarray, back: np.ndarray) -> np.ndarray:
        """That the word ``back`` places before a node is toxic."""
        left = before[0][which, 1] + before[1][which, 1] * ratio ** (k[which, 0] - back + 1)
        return left * (after[0][which, 1] + after[1][which, 1] * ratio ** (back - 1)) / total[which, 0]

    wide = np.flatnonzero(k[:, 0] > 0)
    size = k[wide, 0]
    near = np.max([chance(wide, np.clip(b, 1, size)) for b in (1, 2, size - 1, size)], axis=0) if len(wide) else size
    wide = wide[near >= 0.5]
    size = k[wide, 0].astype(int)
    which = np.repeat(wide, size)
    back = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size) + 1
    found = chance(which, back.astype(float)) >= 0.5
    sums = np.zeros(n)
    sums[later] = inside[:, 1]
    return Marginals(both[:, 1] / both.sum(axis=1), sums, pairs, (later[which[found]], back[found]))


@dataclass
class ToxicityModel:
    evidence: Evidence
    weights: np.ndarray
    bias: float
    transition: np.ndarray
    score: np.ndarray

    def weigh(self, word: np.ndarray, which: np.ndarray, documents: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        """For each of ``n`` documents, the sum of all its words' chances to be toxic; and the words more likely toxic than not.

        ``word`` and ``which`` are the words with evidence and the evidence they have.
        """
        places, chain, gaps = _nodes(np.unique(word), documents)
        emission = self.bias + np.bincount(np.searchsorted(places, word), self.weights[which], len(places))
        found = marginals(emission, chain, gaps, self.bias, self.transition)
        node, back = found.likely
        likely = np.concatenate([places[found.toxic >= 0.5], places[node] - back])
        return np.bincount(chain, found.toxic + found.plain, n), np.sort(likely)

    def scores(self, sums: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Probability that a document with this sum over toxic words, and this many words, is toxic."""
        return 1 / (1 + np.exp(-np.clip(_inputs(sums, words) @ self.score, -30, 30)))


def _inputs(sums: np.ndarray, words: np.ndarray) -> np.ndarray:
    return np.stack([np.ones(len(sums)), np.log1p(sums), np.minimum(sums, 3.0), np.log1p(words)], axis=1)


def _hashed(texts: pa.Array, prefixes: tuple[int, ...] = (), rows: int = 500) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashes of the words, and each word's text, for a few whole texts at a time."""
    hasher = _hasher()
    for first in range(0, len(texts), rows):
        for row, data, offsets in text_chunks(texts.slice(first, rows)):
            starts, _, hashes = hasher(data, prefixes)
            yield hashes, (np.searchsorted(offsets, starts, "right") - 1 + row + first).astype(np.int32)


def _families(texts: pa.Array, toxic: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Number documents so that near copies mostly share a number; the label of each number; and the documents' words.

    Copies share the least hash of their word pairs as often as they share pairs.
    Counted this way, the rare words of one much-copied document stay rare.
    """
    least, words = np.full(len(toxic), np.iinfo(np.uint64).max), np.zeros(len(toxic))
    for hashes, documents in _hashed(texts):
        same = documents[1:] == documents[:-1]
        np.minimum.at(least, documents[1:][same], mix(hashes[:-1] * np.uint64(3) + hashes[1:])[same])
        words += np.bincount(documents, minlength=len(toxic))
    keys = np.stack([least, toxic.astype(np.uint64)], axis=1)
    found, family = np.unique(keys, axis=0, return_inverse=True)
    return family.ravel().astype(np.int32), found[:, 1].astype(bool), words


def _distinct(hashes: np.ndarray, documents: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each pair of a hash and a document once, ordered by hash."""
    order = np.lexsort((documents, hashes))
    hashes, documents = hashes[order], documents[order]
    once = np.ones(len(order), bool)
    once[1:] = (hashes[1:] != hashes[:-1]) | (documents[1:] != documents[:-1])
    return hashes[once], documents[once]


def _rates(texts: pa.Array, family: np.ndarray, toxic: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Words and beginnings found in enough toxic documents, and how many times as common they are there.

    Beginnings of each length, and whole words, never share a hash, so the texts
    are read once for each, which keeps few hashes in memory.
    """
    evidence, ratios = [], []
    for prefixes in (*((n,) for n in PREFIXES), ()):
        pairs = [_distinct(hashes[:, 0] if prefixes else hashes, family[documents]) for hashes, documents in _hashed(texts, prefixes)]
        value, document = _distinct(*(np.concatenate(x) for x in zip(*pairs, strict=True)))
        del pairs
        first = np.flatnonzero(np.append(True, value[1:] != value[:-1])[:len(value)])
        in_toxic = np.add.reduceat(toxic[document].astype(np.int64), first) if len(first) else first
        in_clean = np.diff(np.append(first, len(value))) - in_toxic
        ratio = ((in_toxic + 0.5) / (toxic.sum() + 1)) / ((in_clean + 0.5) / ((~toxic).sum() + 1))
        enough = (in_toxic >= max(LEAST_TOXIC, LEAST_SHARE * toxic.sum())) & (ratio >= EVIDENCE)
        evidence.append(value[first[enough]])
        ratios.append(ratio[enough])
    evidence, ratios = np.concatenate(evidence), np.concatenate(ratios)
    order = np.argsort(evidence)
    return evidence[order], ratios[order]


def _found(texts: pa.Array, evidence: Evidence) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words with evidence, which they have, and the text of every word."""
    found, documents, before = [], [], 0
    for hashes, document in _hashed(texts, PREFIXES):
        word, which = evidence.find(hashes)
        found.append((word + before, which))
        documents.append(document)
        before += len(document)
    return *(np.concatenate(x) for x in zip(*found, strict=True)), np.concatenate(documents)


def fit(texts: pa.Array, toxic: np.ndarray, share: float, steps: int = 150) -> ToxicityModel:
    """Train on texts with labels; ``share`` is the share of toxic documents outside the sample."""
    if toxic.all() or not toxic.any():
        odds = np.log(max(share, 1e-6) / max(1 - share, 1e-6))
        return ToxicityModel(Evidence(np.zeros(0, np.uint64)), np.zeros(0), -30.0, np.zeros((2, 2)), np.array([odds, 0, 0, 0]))
    family, of_toxic, words = _families(texts, toxic)
    known, ratio = _rates(texts, family, of_toxic)
    evidence = Evidence(known)
    word, which, documents = _found(texts, evidence)
    places, chain, gaps = _nodes(np.unique(word), documents)
    at = np.searchsorted(places, word)
    labels = np.zeros(len(places))
    labels[at[toxic[documents[word]] & (ratio[which] >= STRONG)]] = 1

    odds = (labels.sum() + 1) / (len(documents) + 2)
    weights, bias, transition = np.zeros(len(known)), float(np.log(odds / (1 - odds))), np.zeros((2, 2))
    pairs, joined = np.zeros((2, 2)), np.flatnonzero(chain[1:] == chain[:-1]) + 1
    left, right, wide = labels[joined - 1].astype(int), labels[joined].astype(int), gaps[joined] > 0
    np.add.at(pairs, (left, np.where(wide, 0, right)), 1)
    np.add.at(pairs, (0, right[wide]), 1)
    pairs[0, 0] += (gaps[joined][wide] - 1).sum()
    squares = [np.full(len(known), 1e-6), 1e-6, np.full((2, 2), 1e-6)]
    for _ in range(steps):
        found = marginals(bias + np.bincount(at, weights[which], len(places)), chain, gaps, bias, transition)
        miss = labels - found.toxic
        slopes = [np.bincount(which, miss[at], len(known)) - 0.1 * weights, miss.sum() - found.plain.sum() - 0.1 * bias,
                  pairs - found.pairs - 0.1 * transition]
        squares = [s + g * g for s, g in zip(squares, slopes, strict=True)]
        weights, bias, transition = (x + 0.5 * g / np.sqrt(s) for x, g, s in zip((weights, bias, transition), slopes, squares, strict=True))
    model = ToxicityModel(evidence, weights, float(bias), transition, np.zeros(4))
    sums, _ = model.weigh(word, which, documents, len(toxic))
    inputs = _inputs(sums, words)
    importance = np.where(toxic, share / toxic.mean(), (1 - share) / (1 - toxic.mean()))
    for _ in range(30):
        p = model.scores(np.expm1(inputs[:, 1]), np.expm1(inputs[:, 3]))
        slope = inputs.T @ (importance * (toxic - p)) - 0.1 * model.score
        bend = (inputs * (importance * p * (1 - p))[:, None]).T @ inputs + 0.1 * np.eye(4)
        model.score = model.score + np.linalg.solve(bend, slope)
    return model


def train(docs: DataFrame, labels: DataFrame, toxic_sample: int = TOXIC_SAMPLE, clean_sample: int = CLEAN_SAMPLE) -> ToxicityModel:
    """Train on a bounded sample of the labelled documents, drawn by a hash of their id.

    ``labels`` needs doc_id and toxic (0 or 1; other rows are passed over). At most
    ``toxic_sample`` and ``clean_sample`` documents come to the driver, whole.
    """
    rows = labels.where("toxic in (0, 1) and doc_id is not null").select("doc_id", "toxic")
    sample = [rows.where(F.col("toxic") == kind).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
              for kind, most in ((1, toxic_sample), (0, clean_sample))]
    chosen = F.broadcast(sample[0].union(sample[1]).distinct().withColumnRenamed("doc_id", "chosen"))
    table = (docs.select("doc_id", "text").join(chosen, F.col("doc_id") == F.col("chosen"))
             .where(F.col("text").isNotNull()).select("doc_id", "text", "toxic").toArrow().sort_by("doc_id"))
    share = rows.agg(F.avg("toxic")).first()[0] or 0.0
    return fit(table.column("text").combine_chunks(), table.column("toxic").to_numpy().astype(bool), float(share))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add toxicity (0 to 1) and toxic_spans to all columns of ``docs``, which needs text.

    A span is the start and end, in characters, of a word that is more likely
    toxic than not. Null and empty texts have no spans and the score of a text
    without toxic words.
    """
    handle = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, model = _hasher(), handle.value
        for batch in batches:
            scores, spans = [], []
            for _, data, offsets in text_chunks(batch.column("text")):
                starts, ends, hashes = hasher(data, PREFIXES)
                documents = np.searchsorted(offsets, starts, "right") - 1
                n = len(offsets) - 1
                sums, likely = model.weigh(*model.evidence.find(hashes), documents, n)
                scores.append(model.scores(sums, np.bincount(documents, minlength=n)))
                place = np.cumsum((data & 0xC0) != 0x80)
                rows = [[] for _ in range(n)]
                for i in likely:
                    before = place[offsets[documents[i]]]
                    rows[documents[i]].append({"start": int(place[starts[i]] - before), "end": int(place[ends[i]] - before)})
                spans += rows
            kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(np.concatenate(scores) if scores else [], pa.float64()), pa.array(spans, kind)],
                [*batch.schema.names, "toxicity", "toxic_spans"])

    clash = {"toxicity", "toxic_spans"} & set(docs.columns)
    docs = docs.drop(*clash)
    return docs.mapInArrow(score, extended_schema(docs, "toxicity double, toxic_spans array<struct<start:int,end:int>>"))
