"""Quality measures against plain counting, and thresholds that follow each group."""

import random
import re
from collections import Counter

from cabstream.llm.quality_rules import judge_quality


def measures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    counts = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(3)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def noise():
    rng = random.Random(6)
    parts = ["a", "b", "c", "word", "\n", "\r\n", "#", "|x", " ", "\t", "é", "🙂", "\x0b", "\x00", " ", " "]
    return ["".join(rng.choice(parts) + rng.choice(["", " "]) for _ in range(rng.randrange(150))) for _ in range(400)]


def test_measures_equal_plain_counts(documents):
    texts = [None, "", "\n\n", "a b c a b c", "a a a a", "x\nx\n x\nx", *noise()]
    found = judge_quality(documents(*((i, t, "en", None) for i, t in enumerate(texts)))).collect()
    assert len(found) == len(texts)
    for r in found:
        n_words, *_, repeated = expected = measures(texts[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected, texts[r.doc_id]
        assert r.base_failed == (n_words < 50 or 100 * repeated > 50 * n_words)
        assert not (r.kept and r.base_failed)


def prose(seed, symbol=""):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randrange(3, 8))) + symbol for _ in range(120))


def test_thresholds_follow_language_and_source(documents):
    rows = [(i, prose(i), "en", "web") for i in range(60)] + [(100 + i, prose(i, "#"), "en", "code") for i in range(60)]
    rows += [(200, prose(1, "#"), "en", "web"), (201, prose(1, "#"), None, None), (202, prose(2), "en", "code")]
    found = {r.doc_id: r for r in judge_quality(documents(*rows)).collect()}
    assert found[200].failed == ["symbols_per_word"] and not found[200].kept
    assert all(r.kept for i, r in found.items() if i not in (200, 202))


def test_few_symbols_and_short_words_stand_out_in_clean_text(documents):
    some_symbols = " ".join(w + "#" * (i % 6 == 0) for i, w in enumerate(prose(1).split()))
    short_words = " ".join(w[:3] for w in prose(2).split())
    rows = [*((i, prose(i), "en", "web") for i in range(60)), (100, some_symbols, "en", "web"), (101, short_words, "en", "web")]
    found = {r.doc_id: r.failed for r in judge_quality(documents(*rows)).collect() if r.failed}
    assert found == {100: ["symbols_per_word"], 101: ["word_length"]}


def test_no_documents_and_extra_columns(documents):
    docs = documents((1, prose(3), "en", "web"), (1, prose(3), "en", "web"))
    assert judge_quality(docs.where("false")).count() == 0
    clash = docs.selectExpr("*", "1 as words", "2 as windows", "3 as n_words", "4 as of_lang", "5 as lines")
    assert [r.kept for r in judge_quality(clash).collect()] == [True, True]
