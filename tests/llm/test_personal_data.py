"""Strict spans against plain regular expressions; all personal data here is made up for the test."""

import random
import re

from cabstream.llm import personal_data
from cabstream.llm.personal_data import _LOOSE, KINDS, Detector, find_personal_data, fit_detector, luhn, redacted, strict_spans

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_spans(text):
    """Each kind's leftmost matches that pass its check."""
    spans = []
    for kind, pattern in PLAIN.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            good = {"email": True, "ip": kind == "ip" and all(int(p) <= 255 for p in m[0].split(".")),
                    "card": 12 <= len(digits) <= 19 and luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]
            if good:
                spans.append((m.start(), KINDS.index(kind), m.end()))
    return sorted(spans)


def test_strict_spans_equal_plain_matching_on_noise():
    rng = random.Random(3)
    parts = ["@", ".", "-", " ", "+", "a", "Z", "_", "%", "1", "25", "4111 1111 1111 1111", "a.b@c.de", "@x.y", "10.0.0.1", "256.1.1.1", "(", ")",
             "+49 30 1234567", "é", "\n", "--", "..", "0001.2.3.4", "4111-1111-1111-1111"]
    for _ in range(20_000):
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(1, 14)))
        assert strict_spans(text) == plain_spans(text), text


def sample():
    rng, texts = random.Random(1), []
    for i in range(600):
        key = "".join(rng.choice("abcdefghijkABCDEFGH0123456789") for _ in range(32))
        texts.append(f"Write to user{i}@mail{i % 7}.example or call +1 202 555 {1000 + i}. api_key = \"{key}\" on 10.1.{i % 255}.7, "
                     f"order 1234 5678 {1000 + i} of aaaaaaaaaaaaaaaaaaaaaaaaaaaa.")
    return texts


def test_trees_add_secrets_and_keep_strict_spans(documents):
    detector = fit_detector(sample())
    text = 'The server had secret_key = "q8ZkT0bLw93mXcV5nR7yUa2Hs4Df6Gj1" and a.b@c.example in it.'
    found = find_personal_data(documents((1, text), (2, None), (3, "")), detector).orderBy("doc_id").collect()
    kinds = [(s.kind, s.strict) for s in found[0].personal_data]
    assert ("email", True) in kinds and ("secret", False) in kinds
    assert found[1].personal_data == found[2].personal_data == []
    assert redacted(text, detector) == 'The server had secret_key = "<secret>" and <email> in it.'


def test_trees_reject_valid_forms_where_they_are_no_personal_data():
    """The phone numbers, paths and digests are made up for the test."""
    detector = fit_detector(sample())
    for text in ("\n".join(f"202 555 {1000 + i} 303 444 {2000 + i}" for i in range(9)),
                 "See https://www.example.com/archive/2024/05/17/a-long-story-about-7-towns for more.",
                 "Fixed in commit 7f5790b897549d620aedfc0705a565f96e3741e8 today."):
        assert redacted(text, detector) == text
    assert redacted("You can call 202 555 1234 or write to jo [at] mail.example today.", detector) == "You can call <phone> or write to <email> today."


def prose():
    """The sample with words around it, from which training takes names and paths."""
    rng = random.Random(4)
    words = "the report shows that several people asked about harbour traffic and weather in spring because ferries were late".split()
    return [f"{' '.join(rng.sample(words, 12))}. {text} {' '.join(rng.sample(words, 12))}." for text in sample()]


def test_ordinary_text_stays():
    """None of these kinds of text is in the training sample; the keys are made up for the test."""
    detector = fit_detector(prose())
    for text in ("It lies in /usr/local/lib/python3/site-packages/numpy/core on most machines.", "Call internationalization_of_names_2024_final_v2 first.",
                 "The steps are 100 200 3000 400 in turn.", "Use sklearn.linear_model.LogisticRegression2 or torch/nn/modules/conv2d_transpose.py here.",
                 "for i in range(1000, 2000, 3000): total += prices[i] * 250", "id,width,height\n1,640,480\n2,1280,1024\n3,1920,1080",
                 "Scores were 12 14 220 315 and 1024 2048 4096 8192 points."):
        assert redacted(text, detector) == text
    key = "q8ZkT0bLw93mXcV5nR7yUa2Hs4Df6Gj1"
    assert redacted(f'You can call 202 555 1234. api_key = "{key}"', detector) == 'You can call <phone>. api_key = "<secret>"'


def test_extra_columns_may_have_any_name(documents):
    docs = documents((1, "a@b.cd"), (2, "x 1")).withColumnRenamed("lang", "chosen")
    assert {r.chosen for r in find_personal_data(docs, personal_data.train(docs)).collect()} == {None}


def test_long_secrets_are_redacted_whole():
    """The keys are made up for the test."""
    detector, rng = fit_detector(sample()), random.Random(5)
    for size in (200, 201, 1700, 50_000):
        key = "".join(rng.choices("abcdefghijkABCDEFGH0123456789+/", k=size))
        assert redacted(f'It had private_key = "{key}" in it.', detector) == 'It had private_key = "<secret>" in it.'


def test_overlapping_spans_are_redacted_once():
    never = Detector(None, [2.0] * len(KINDS))
    assert redacted("at +4111 1111 1111 1111 now", never).count("<") == 1


def test_training_takes_repeated_rows_and_no_rows(documents):
    assert personal_data.train(documents((1, "a@b.cd"), (1, "a@b.cd"), (None, "1"))).added("x", []) == []
    assert personal_data.train(documents((1, "x")).where("false")).trees is None


def test_long_runs_take_linear_time():
    for run in ("a" * 300_000, "1" * 300_000, "1." * 150_000, "+1 " * 100_000, "a.b" * 100_000 + "@"):
        strict_spans(run)
    for run in ("a" * 300_000 + "é", "a1/" * 100_000 + "é"):
        assert not _LOOSE["secret"].search(run)
