"""Results of the registered jobs over whole tables, against plain recounts in Python."""

import hashlib
import string
from collections import defaultdict

import numpy as np
import pytest

from cabstream.llm import jobs

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def test_kept_lines(spark, folder):
    docs = {r.doc_id: (r.text or "").split("\n") for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    holders = defaultdict(set)
    for doc, lines in docs.items():
        for line in lines:
            holders[line.strip(" \t\n\x0b\f\r").translate(LOWER)].add(doc)
    gone = {k: max(h) for k, h in holders.items() if len(k) >= 40 and len(h) >= 5}
    expected = set()
    for doc, lines in docs.items():
        kept = [x for x in lines if gone.get(x.strip(" \t\n\x0b\f\r").translate(LOWER), doc) == doc]
        expected.add((doc, len(lines), len(lines) - len(kept), hashlib.sha256("\n".join(kept).encode()).hexdigest()))
    found = jobs.kept_lines(spark, folder).collect()
    assert set(map(tuple, found)) == expected and len(found) == len(docs) and any(r.n_dropped for r in found)


def test_whitened_vectors(spark, folder):
    table = {r.vec_id: r.embedding for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect()}
    table = {i: v for i, v in table.items() if v and all(x is not None and np.isfinite(x) for x in v)}
    steps = np.floor(64 * np.array(list(table.values()), float)).astype(np.int64) + 1_000_000
    n, sums = len(steps), steps.sum(axis=0)
    centred = steps - sums / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    strongest = np.argsort(-values)[:32]
    expected = centred @ axes[:, strongest] / np.sqrt(values[strongest])
    rows = jobs.whitened_vectors(spark, folder).collect()
    assert len(rows) == 32 * n and {r.n for r in rows} == {n} and max(r.identity_error for r in rows) <= 1e-4
    found = {(r.vec_id, r.component): r for r in rows}
    got = np.array([[found[i, k + 1].whitened for k in range(32)] for i in table])
    got *= np.sign((got * expected).sum(axis=0))
    assert np.allclose(got, expected, atol=1e-6)
    assert [found[i, 1].deviation for i in table] == ((n * steps - sums) ** 2).sum(axis=1).tolist()
    assert np.allclose([found[next(iter(table)), k + 1].explained for k in range(32)], values[strongest] / values.sum())
