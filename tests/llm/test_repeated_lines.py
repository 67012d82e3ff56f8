"""Repeated lines against a plain recount of every line's documents."""

import random
import string
from collections import defaultdict

from pyspark.sql import functions as F

from cabstream.llm import repeated_lines
from cabstream.llm.repeated_lines import drop_repeated_lines, keep_bitmaps

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def key(line):
    return line.strip(" \t\n\x0b\f\r").translate(LOWER)


def expected(rows):
    holders = defaultdict(set)
    for doc, text in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(doc)
    out = []
    for doc, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 40 or len(holders[key(x)]) < 5 or doc == max(holders[key(x)])]
        out.append((doc, None if text is None else "\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(out, key=repr)


def texts():
    """Made-up texts from few lines: near the length limit, in other case, padded, or with capitals beyond A-Z."""
    rng = random.Random(3)
    base = ["x" * 39, "Y" * 40, "y" * 40, f"\t {'É' * 40} \r", "É" * 40, "é" * 40, "", " ", "🙂" * 40,
            *(f"line {i} " + "word " * 9 for i in range(30)), "common " * 8]
    return [(i, "\n".join(rng.choice([*base, base[-1]]) for _ in range(rng.randrange(12)))) for i in range(150)]


def found(docs):
    return sorted(((r.doc_id, r.text, r.n_lines, r.n_dropped) for r in drop_repeated_lines(docs).collect()), key=repr)


def test_lines_equal_a_plain_recount(documents):
    rows = [(1000, None), (1001, ""), (1002, "\n"), (1003, "y" * 40 + "\n" + "Y" * 40), *texts()]
    assert found(documents(*rows)) == expected(rows)


def test_rare_lines_take_the_sorted_path_and_give_the_same(documents, monkeypatch):
    monkeypatch.setattr(repeated_lines, "COMMON", 2)
    rows = texts()
    assert found(documents(*rows)) == expected(rows)


def test_repeated_rows_are_one_document_and_texts_with_one_id_stay_apart(documents):
    line = "the same long line in each of a few documents"
    four = [(i, line) for i in range(4)]
    assert all(r.n_dropped == 0 for r in drop_repeated_lines(documents(*four, (3, line))).collect())
    rows = {(r.doc_id, r.text) for r in drop_repeated_lines(documents(*four, (0, f"short\n{line}"), (4, line), (None, line))).collect()}
    assert rows == {(0, ""), (0, "short"), (1, ""), (2, ""), (3, ""), (4, line), (None, line)}


def test_a_long_text_keeps_all_but_shared_lines(documents):
    shared = "a passage that several documents have in common"
    long = "\n".join(f"{i} " + "own words " * 5 if i % 3 else shared for i in range(60_000))
    rows = [(i, shared) for i in range(1, 6)] + [(0, long)]
    by_id = {r.doc_id: r for r in drop_repeated_lines(documents(*rows)).collect()}
    assert (by_id[0].n_lines, by_id[0].n_dropped) == (60_000, 20_000)
    assert by_id[0].text == "\n".join(x for x in long.split("\n") if x != shared)


def test_bitmaps_are_runs_and_names_may_clash(documents):
    line = "the same long line in each of a few documents"
    rows = documents(*((i, f"a\nb\n{line}\nc") for i in range(5)))
    assert {tuple((run.start, run.length) for run in r.keep[:1]) for r in keep_bitmaps(rows).collect()} == {((0, 2),)}
    names = ("line", "words", "version", "high", "low", "keep", "of", "n_dropped", "doc", "nth")
    out = drop_repeated_lines(rows.withColumns({n: F.lit(1) for n in names}))
    assert {(r.text, r.nth, r.n_dropped) for r in out.collect()} == {("a\nb\nc", 1, 1), (f"a\nb\n{line}\nc", 1, 0)}
    assert drop_repeated_lines(rows.where("false")).count() == 0
