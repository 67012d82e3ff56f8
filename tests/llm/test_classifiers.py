"""Toxicity and quality models on texts made up for the test."""

import itertools
import random

import numpy as np
import pytest

from cabstream.llm import toxicity, weak_labels
from cabstream.llm.toxicity import _nodes, marginals, score_toxicity


def test_marginals_equal_those_of_all_labellings():
    """Three texts of 1, 6 and 9 words; those without evidence all have the same odds."""
    rng = np.random.default_rng(8)
    documents = np.repeat([0, 1, 2], [1, 6, 9])
    for scale in (1, 3):
        plain, transition, word = scale * rng.normal(), scale * rng.normal(size=(2, 2)), np.array([2, 11, 12])
        odds = np.full(16, plain)
        odds[word] += scale * rng.normal(size=3)
        expected, pairs = np.zeros(16), np.zeros((2, 2))
        for c in range(3):
            places, total, seen, moves = np.flatnonzero(documents == c), 0.0, np.zeros(16), np.zeros((2, 2))
            for states in itertools.product((0, 1), repeat=len(places)):
                steps = list(itertools.pairwise(states))
                weight = np.exp(sum(odds[p] for p, s in zip(places, states, strict=True) if s) + sum(transition[s] for s in steps))
                total += weight
                seen[places] += weight * np.array(states)
                for s in steps:
                    moves[s] += weight
            expected += seen / total
            pairs += moves / total
        places, chain, gaps = _nodes(word, documents)
        found = marginals(odds[places], chain, gaps, plain, transition)
        assert found.toxic == pytest.approx(expected[places]) and found.pairs == pytest.approx(pairs)
        sums = np.bincount(chain, found.toxic + found.plain)
        assert sums == pytest.approx(np.bincount(documents, expected))
        between = np.setdiff1d(np.arange(16), places)
        assert sorted(places[found.likely[0]] - found.likely[1]) == between[expected[between] >= 0.5].tolist()


def insults(n=900):
    """Clean texts, and toxic ones that hold one of two invented insults."""
    rng, rows = random.Random(9), []
    vocabulary = ["".join(rng.choices("abcdefghijklmnop", k=rng.randrange(3, 9))) for _ in range(400)]
    for i in range(n):
        text, toxic = rng.choices(vocabulary, k=rng.randrange(5, 80)), i % 6 == 0
        if toxic:
            text[rng.randrange(len(text))] = rng.choice(["Grobzzle,", "snarfwit"])
        rows.append((i, " ".join(text), toxic))
    return rows


def test_toxic_words_are_found_in_documents_kept_from_training(spark, documents):
    rows = insults()
    docs = documents(*((i, t) for i, t, _ in rows))
    labels = spark.createDataFrame([(i, int(t)) for i, _, t in rows if i % 5], "doc_id bigint, toxic int")
    found = {r.doc_id: r for r in score_toxicity(docs, toxicity.train(docs, labels)).collect()}
    held = [(found[i], text, toxic) for i, text, toxic in rows if i % 5 == 0]
    assert np.mean([(r.toxicity >= 0.5) == toxic for r, _, toxic in held]) >= 0.98
    marked = {r.text[s.start:s.end].lower() for r, _, toxic in held if toxic for s in r.toxic_spans}
    assert marked == {"grobzzle", "snarfwit"}


def test_toxicity_of_odd_rows(spark, documents):
    docs = documents((1, None), (1, None), (None, ""), (2, "é 🙂 \x00"), (3, "x" * 300_000)).withColumnRenamed("lang", "toxicity")
    none = spark.createDataFrame([(1, None), (None, 1), (2, 7)], "doc_id bigint, toxic int")
    found = score_toxicity(docs, toxicity.train(docs, none)).collect()
    assert len(found) == 5 and all(0 <= r.toxicity < 0.5 and r.toxic_spans == [] for r in found)
    assert score_toxicity(docs.where("false"), toxicity.train(docs.where("false"), none)).count() == 0


def test_label_model_finds_accuracies_from_agreement():
    rng = np.random.default_rng(10)
    bad = rng.random(20_000) < 0.2
    chance = np.array([0.9, 0.7, 0.5])
    votes = np.where(bad[:, None], np.where(rng.random((20_000, 3)) < chance, 1, -1), np.where(rng.random((20_000, 3)) < 0.8, 0, -1))
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = weak_labels.estimate(patterns, counts.astype(float))
    assert model.bad == pytest.approx(0.2, abs=0.02)
    assert model.chances[1, :, 1] == pytest.approx(chance, abs=0.03)


def test_quality_scorer_tells_junk_from_prose(documents):
    rng = random.Random(11)
    vocabulary = ["".join(rng.choices("abcdefghijklmnop", k=rng.randrange(2, 9))) for _ in range(500)]
    good = [" ".join(rng.choices(vocabulary, k=200)) + "." for _ in range(400)]
    junk = [" ".join(rng.choices(["$$$", "BUY", "|", "###", "NOW"], k=60)) for _ in range(60)]
    docs = documents(*enumerate(good + junk), (9000, None), (9001, ""), (9000, None))
    _, scorer = weak_labels.train(docs)
    found = weak_labels.score_quality(docs, scorer).collect()
    assert len(found) == 463
    right = [(r.quality >= 0.5) == (r.doc_id < 400) for r in found if r.doc_id < 9000]
    assert np.mean(right) >= 0.98
    assert all(0 <= r.quality <= 1 for r in found)


def test_quality_without_documents(documents):
    none = documents((1, "x")).where("false")
    _, scorer = weak_labels.train(none)
    assert weak_labels.score_quality(none, scorer).count() == 0
    assert weak_labels.score_quality(documents((1, "x")), scorer).first().quality > 0.5
