"""Near-duplicate groups against all pairs compared one by one."""

import random
import re

from cabstream.llm.components import connected_components
from cabstream.llm.near_duplicates import band_count, drop_near_duplicates, least_matches, near_duplicate_groups


def shingles(text, words):
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not found:
        return frozenset()
    return frozenset(tuple(found[i:i + words]) for i in range(max(1, len(found) - words + 1)))


def brute_force(rows, words, percent):
    """The smallest id reachable from each row, from every pair."""
    sets = [(i, shingles(t, words)) for i, t in rows]
    parent = list(range(len(sets)))

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a in range(len(sets)):
        for b in range(a):
            x, y = sets[a][1], sets[b][1]
            if x and y and 100 * len(x & y) >= percent * len(x | y):
                parent[root(a)] = root(b)
    least = {}
    for i in range(len(sets)):
        least[root(i)] = min(least.get(root(i), sets[i][0]), sets[i][0])
    return {sets[i][0]: (len(sets[i][1]), least[root(i)]) for i in range(len(sets))}


def drifting_copies(seed=5):
    """Groups of texts that change a word at a time, so that ends of a chain no longer match."""
    rng, rows = random.Random(seed), []
    for _ in range(12):
        text = [f"w{rng.randrange(500)}" for _ in range(rng.choice([3, 30, 80, 200]))]
        for _ in range(rng.choice([1, 2, 10, 40])):
            text = list(text)
            for _ in range(rng.choice([0, 1, 3])):
                text[rng.randrange(len(text))] = f"W{rng.randrange(500)}"
            rows.append(" ".join(text))
    rng.shuffle(rows)
    return list(enumerate(rows))


ODD = [(1000, None), (1001, ""), (1002, " \n\t"), (1003, "one"), (1004, "ONE"), (1005, "one two"), (1006, " "),
       (1007, "a b c"), (1008, "a b c"), (1009, "\x00 x y z"), (1010, "É b c"), (1011, "é b c"), (1012, "a a a a a a"), (1013, "a a a")]


def test_groups_equal_those_of_all_pairs(documents):
    rows = drifting_copies() + ODD
    for words, percent in ((3, 85), (5, 80)):
        found = near_duplicate_groups(documents(*rows), words, percent).collect()
        assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == brute_force(rows, words, percent)
        assert len(found) == len(rows)


def test_one_document_of_each_group_stays(documents):
    rows = drifting_copies() + ODD
    kept = drop_near_duplicates(documents(*rows), 3, 85).collect()
    groups = brute_force(rows, 3, 85)
    assert sorted(r.doc_id for r in kept) == sorted(i for i, (_, least) in groups.items() if i == least)


def test_repeated_rows_null_ids_and_clashing_columns(documents):
    text = "one two three four five six"
    docs = documents((1, text), (1, text), (None, text), (None, "seven eight nine ten eleven"), (2, None), (2, None))
    docs = docs.withColumnRenamed("source", "set_id").withColumnRenamed("lang", "component_id")
    kept = drop_near_duplicates(docs).collect()
    assert sorted((r.doc_id or 0, r.text or "") for r in kept) == [(0, "seven eight nine ten eleven"), (1, text), (2, ""), (2, "")]
    assert kept[0].asDict().keys() == {"doc_id", "text", "set_id", "component_id"}


def test_no_documents(documents):
    empty = documents((1, "x")).where("false")
    assert near_duplicate_groups(empty).count() == 0
    assert drop_near_duplicates(empty).count() == 0


def test_components_of_a_long_path_and_a_hub(spark):
    path = [(i, i + 1) for i in range(1, 60)]
    hub = [(500, i) for i in range(100, 400)]
    found = connected_components(spark.createDataFrame(path + hub + [(7, 7)], "a bigint, b bigint")).collect()
    assert {r.node: r.component for r in found} == {**dict.fromkeys(range(1, 61), 1), **dict.fromkeys([500, *range(100, 400)], 100)}
    assert len(found) == 361


def test_bounds_follow_the_threshold():
    assert band_count(100) == 1
    assert (1 - 0.85**5) ** band_count(85) <= 1e-5 < (1 - 0.85**5) ** (band_count(85) - 1)
    assert least_matches(25, 80) < least_matches(25, 95) <= 25
