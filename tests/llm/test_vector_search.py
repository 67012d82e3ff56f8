"""Top matches against every inner product."""

import math
import random

from cabstream.llm.vector_search import top_matches


def brute_force(rows, every=50, k=5):
    usable = [(i, [math.floor(256 * x) for x in v]) for i, v in rows
              if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    found = []
    for at, (query, wanted) in enumerate(usable):
        if query % every == 0:
            scores = [(-sum(a * b for a, b in zip(wanted, v, strict=True)), i) for other, (i, v) in enumerate(usable)
                      if other != at and len(v) == len(wanted)]
            found += [(query, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(found)


def vectors(spark, rows):
    return spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")


def test_matches_equal_those_of_all_rows(spark):
    rng = random.Random(2)
    rows = [(i, [rng.choice([0.5, -0.25, rng.gauss(0, 1)]) for _ in range(24)]) for i in range(700)]
    rows = [(i, [float(f"{x:.3f}") for x in v]) for i, v in rows]
    rows += [(900 + i, list(rows[i][1])) for i in range(50)]
    # Halves and quarters are exact as single floats; the others are compared as read back.
    stored = vectors(spark, rows)
    again = [(r.vec_id, list(r.embedding)) for r in stored.collect()]
    assert sorted(map(tuple, top_matches(stored).collect())) == brute_force(again)


def test_odd_rows(spark):
    rows = [(0, [1.0, 2.0]), (50, None), (100, [1.0, None]), (150, [float("nan"), 1.0]), (200, [math.inf, 1.0]), (1, [1.0, 2.0]),
            (2, [1.0, 2.0]), (None, [5.0, 5.0]), (250, [1.0]), (3, [-1.0, 0.0])]
    assert sorted(map(tuple, top_matches(vectors(spark, rows)).collect())) == brute_force(rows)


def test_no_vectors(spark):
    assert top_matches(vectors(spark, [(0, [1.0])]).where("false")).count() == 0


def test_very_large_components(spark):
    rows = [(0, [3e6, 1.0]), (1, [3e6, 2.0]), (2, [3e6, 2.5]), (3, [-3e6, 9.0])]
    assert sorted(map(tuple, top_matches(vectors(spark, rows)).collect())) == brute_force(rows)
