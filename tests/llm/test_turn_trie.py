"""The tree of conversations against one built turn by turn in plain dictionaries."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from cabstream.llm.turn_trie import turn_trie

FIGURES = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")


def expected(conversations):
    members, ends = {}, {}
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(conv)
        ends.setdefault(tuple(turns), []).append(conv)
    out = {}
    for path in sorted(members, key=len, reverse=True):
        below = [out[p] for p in members if len(p) == len(path) + 1 and p[:-1] == path]
        saved = (len(members[path]) - 1) * len(path[-1][1].encode()) if path else 0
        ids = ",".join(map(str, sorted(ends.get(path, []))))
        out[path] = (min(members[path]), len(path), min(members[path[:-1]]) if path else None, len(members[path]), len(below),
                     sum(b[5] for b in below) or 1, saved + sum(b[6] for b in below), hashlib.sha256(ids.encode()).hexdigest())
    return sorted(out.values(), key=repr)


def table(spark, conversations):
    rows = [(c, i, role, text) for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    return spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string").repartition(5)


def found(nodes):
    return sorted((tuple(r[f] for f in FIGURES) for r in nodes.collect()), key=repr)


@pytest.fixture(scope="module")
def conversations():
    """Made-up chats of few different turns; a third are copies of one, one is long, and two have no turns."""
    rng = random.Random(2)
    turns = [(role, text) for role in ("user", "system") for text in ("", "a", "é", "long text")]
    chats = {i: [rng.choice(turns[:3] if d < 2 else turns) for d in range(rng.randrange(1, 6))] for i in range(90)}
    chats |= {i: chats[7] for i in range(100, 9000, 211)}
    return chats | {-3: chats[7][:1], 20_000: [*chats[7], *turns * 20], 30_000: [], 30_001: []}


@pytest.mark.parametrize("cells", [1, 60, 1 << 21])
def test_nodes_equal_a_plain_tree_for_any_blocks(spark, conversations, cells):
    everyone = spark.createDataFrame([(c,) for c in conversations], "conv_id bigint")
    assert found(turn_trie(table(spark, conversations), everyone, cells)) == expected(conversations)


def test_nulls_repeated_turns_and_clashing_names(spark):
    rows = [(1, None, None, "x"), (1, 0, "user", None), (2, 5, "", "x"), (2, 6, "user", ""), (2, 6, "user", ""), (None, 1, "user", "lost")]
    turns = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string").withColumns(
        {n: F.lit(1) for n in ("path", "sizes", "n", "key", "high", "depth")})
    user, empty = ("user", ""), ("", "x")
    assert found(turn_trie(turns)) == expected({1: [empty, user], 2: [empty, user, user]})
    assert turn_trie(turns.where("false")).count() == 0


def test_very_long_texts_count_whole(spark):
    chats = {1: [("user", "é" * 400_000)], 2: [("user", "é" * 400_000)]}
    assert found(turn_trie(table(spark, chats))) == expected(chats)
