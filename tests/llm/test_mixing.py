"""What a mix takes of each source comes near its target."""

import re
from collections import Counter

import numpy as np
import pytest

from cabstream.llm import mixing
from cabstream.llm.mixing import deal, in_turns, mix_sources, plan_mix, share_out


def corpus():
    rows = [(i, "word " * (i % 37), "en", ("books", "news", "web")[min(2, i % 9)]) for i in range(900)]
    rows += [(2000 + i, "a b c", "en", None) for i in range(30)]
    return [*rows, (3000, None, None, "web"), (3001, " \n", None, "empty"), (3002, "long " * 20_000, "en", "web"), (5, "word " * 5, "en", "web")]


def words(text):
    return len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


def test_taken_words_come_near_targets(documents):
    rows = corpus()
    plan = plan_mix(documents(*rows), in_turns).collect()
    assert len(plan) == len(rows)
    sizes, taken, targets = Counter(), Counter(), {}
    for r in plan:
        took = sum(t.words for t in r.takes or [])
        assert r.size == words(r.doc.text) and took <= 2 * r.size
        sizes[r.doc.source] += r.size
        taken[r.doc.source] += took
        targets[r.doc.source] = r.target
    assert sum(targets.values()) == pytest.approx(1.5 * sum(sizes.values()))
    for source, target in targets.items():
        assert target <= 2 * sizes[source] + 1e-6
        assert abs(taken[source] - target) <= 1
    assert {r.doc.source: r.source_size for r in plan} == dict(sizes)


def test_reruns_agree_and_rows_hold_the_taken_words(documents):
    rows = corpus()
    mixed = [Counter(map(tuple, mix_sources(documents(*rows).repartition(n), in_turns).collect())) for n in (2, 7)]
    assert mixed[0] == mixed[1]
    planned = sum(t.words for r in plan_mix(documents(*rows), in_turns).collect() for t in r.takes or [])
    assert sum(n * words(r[1]) for r, n in mixed[0].items()) == planned


def test_large_shards_are_written_in_parts(documents, monkeypatch):
    rows = corpus()
    whole = Counter(map(tuple, mix_sources(documents(*rows), in_turns, shards=4).collect()))
    monkeypatch.setattr(mixing, "PART", 2000)
    parts = mix_sources(documents(*rows), in_turns, shards=4)
    assert parts.rdd.getNumPartitions() > 4 and Counter(map(tuple, parts.collect())) == whole


def test_full_sources_pass_their_share_on():
    found = share_out({"a": 10, "b": 1000, "c": 1000}, {"a": 3, "b": 1, "c": 2}, 3015)
    assert found == pytest.approx({"a": 20, "b": 2995 / 3, "c": 2995 * 2 / 3})
    assert share_out({"a": 10, "b": 90}, {"a": 1, "b": 0.1}, 150) == pytest.approx({"a": 20, "b": 130})


def test_blocks_are_dealt_whole_and_evenly():
    quotas = np.array([1000, 37, 0, 5])
    shards = deal(quotas, 16, np.random.default_rng(1))
    assert (shards.sum(axis=0) == quotas).all() and np.ptp(shards.sum(axis=1)) <= 1


def test_no_documents(documents):
    assert mix_sources(documents((1, "x", "en", "web")).where("false"), in_turns).count() == 0
    assert mix_sources(documents((1, None, None, None)), in_turns).count() == 0
