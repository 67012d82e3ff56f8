"""Find and redact personal data and secrets.

Strict patterns find well-formed e-mail addresses, IP addresses, card numbers
and phone numbers, which always count. Looser patterns propose more spans, which
may overlap: disguised or unusual forms, and secret keys. Boosted trees, given a
span's form and surroundings, decide on those that pass their kind's check. The
trees learn from spans whose nature is plain: personal data in its own place, also
disguised, against the same forms where they mean something else, such as columns of
numbers, web addresses, order numbers and digests, and against names, paths and lists
of numbers made of the texts' own words.
"""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabstream.llm.boosting import BoostedTrees, fit_trees
from cabstream.llm.stored import extended_schema

KINDS = ("email", "ip", "card", "phone", "secret")
STRICT = KINDS[:4]
#: Most documents that the trees are trained on.
SAMPLE = 4000
#: Share of right spans that a threshold must reach on documents kept from training, and the fewest spans to tell.
PRECISION, LEAST_SPANS = 0.98, 5

_HINT = re.compile(r"[0-9@]")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]+")

#: Loose forms. Each begins at the edge of a word. All have a bounded length but secrets, which are whole runs of one class.
_LOOSE = {
    "email": re.compile(r"(?<![\w.%+-])[\w.%+-]{1,64} ?(?:@|[\[(]at[\])]) ?[\w-]{1,63}(?: ?(?:\.|[\[(]dot[\])]) ?[\w-]{1,63}){1,5}"),
    "ip": re.compile(r"(?<![\w.])[0-9]{1,3}(?:\[?\.\]?[0-9]{1,3}){3}(?![\w.]*[0-9])"),
    "card": re.compile(r"(?<![\w.])[0-9]{4}(?:[ ._-]{0,2}[0-9]{2,6}){2,4}(?![0-9])"),
    "phone": re.compile(r"(?<![\w.+-])(?:\+?[0-9]{1,3}[ .-]?)?\(?[0-9]{2,4}\)?[ .-][0-9]{3,4}[ .-][0-9]{3,4}(?![\w.-]*[0-9])"),
    "secret": re.compile(r"(?<![\w/+=-])[A-Za-z0-9_/+=-]{20,}+(?![\w/+=-])"),
}
_CUES = {
    "email": re.compile(r"mail|contact|write|@", re.I),
    "ip": re.compile(r"\bip\b|host|server|address", re.I),
    "card": re.compile(r"card|visa|credit|pay", re.I),
    "phone": re.compile(r"phone|tel|call|fax|mobile", re.I),
    "secret": re.compile(r"token|key|secret|passw|credential", re.I),
}
_ASSIGNED = re.compile(r"(?:token|key|secret|password|credential)s?[\"']?\s*[:=]\s*[\"']?$", re.I)

_OTHER = re.compile(r"(?:order|invoice|isbn|serial|part|version|release|commit|digest|checksum|sha-?[0-9]*|md5|hash|=)(?: (?:no\.?|number|id))?\s?[:#]?\s?$", re.I)
_RUN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_VOWELS = frozenset("aeiouAEIOU")
_WORD = re.compile(r"[A-Za-z]{2,14}")
_IN_URL = re.compile(r"://\S*$")
_NUMERIC = "0123456789 \t\r\n()+.,;|-"
#: Digits right before and after a span from which on it is part of a column or table of numbers.
COLUMN = 30

Span = tuple[int, int, int]


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number fits."""
    doubled = (2 * int(d) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def _small(part: str) -> bool:
    part = part.lstrip("0")
    return len(part) <= 3 and int(part or 0) <= 255


def valid(kind: str, found: str) -> bool:
    """Whether a span passes its kind's check: parts of an IP address, digits and check digit of a card, digits of a phone."""
    if kind == "ip":
        return all(map(_small, re.findall(r"[0-9]+", found)))
    if kind in ("card", "phone"):
        digits = _NOT_DIGIT.sub("", found)
        return 12 <= len(digits) <= 19 and luhn(digits) if kind == "card" else 9 <= len(digits) <= 15
    if kind == "secret":
        return _entropy(found) >= 3 and any(c.isdigit() for c in found) and any(c.isalpha() for c in found)
    return True


def strict_spans(text: str) -> list[Span]:
    """Well-formed personal data as (start, number of the kind, end), in that order.

    Each kind is searched from left to right without overlaps; a match that fails its check is passed over.
    """
    spans, last = [], 0
    for m in _DOMAIN.finditer(text):
        start = m.start()
        while start > last and text[start - 1] in _LOCAL:
            start -= 1
        if start < m.start():
            spans.append((start, 0, m.end()))
            last = m.end()
    for number, (kind, pattern) in enumerate((("ip", _IP), ("card", _CARD), ("phone", _PHONE)), 1):
        spans += [(m.start(), number, m.end()) for m in pattern.finditer(text) if valid(kind, m[0])]
    return sorted(spans)


def proposals(text: str) -> Iterator[Span]:
    """Every span with a loose form of some kind; spans of different kinds may overlap."""
    for number, kind in enumerate(KINDS):
        for m in _LOOSE[kind].finditer(text):
            yield m.start(), number, m.end()


def _entropy(found: str) -> float:
    return -sum(n / len(found) * math.log2(n / len(found)) for n in Counter(found).values())


def _wording(found: str) -> tuple[float, float, float]:
    """How much a span looks like words: letters in each run of one case, the longest run, and the share of vowels."""
    runs, letters = [len(r) for r in _RUN.findall(found)], sum(c.isalpha() for c in found)
    return letters / max(1, len(runs)), max(runs, default=0), sum(c in _VOWELS for c in found) / max(1, letters)


def _digits_around(text: str, span: Span) -> int:
    """How many digits stand next to a span with no word between, up to 60 characters away."""
    before, after = text[max(0, span[0] - 60):span[0]], text[span[2]:span[2] + 60]
    near = before[len(before.rstrip(_NUMERIC)):] + after[:len(after) - len(after.lstrip(_NUMERIC))]
    return sum(c.isdigit() for c in near)


def features(text: str, span: Span) -> list[float]:
    """A span's form and context as numbers."""
    start, number, end = span
    found, before = text[start:end], text[max(0, start - 40):start]
    groups = [len(g) for g in re.findall(r"[0-9]+", found)] or [0]
    digits = sum(groups)
    return [number, end - start, digits, digits / len(found), len(groups), groups[0], groups[-1], max(groups),
            sum(c.isupper() for c in found) / len(found), sum(not c.isalnum() for c in found), _entropy(found),
            *_wording(found), found[0] in "+(", before[-1:] in ("\"", "'", ":", "="),
            bool(_CUES[KINDS[number]].search(before)), bool(_ASSIGNED.search(before)), bool(_OTHER.search(before)),
            bool(_IN_URL.search(text[max(0, start - 200):start])), _digits_around(text, span)]


def _label(text: str, span: Span, strict: set[Span]) -> int | None:
    """1 for plain personal data, 0 for valid forms whose place rules it out, None for what the trees are to decide."""
    kind, found, before = KINDS[span[1]], text[span[0]:span[2]], text[max(0, span[0] - 200):span[0]]
    if not valid(kind, found):
        return None
    if span in strict or kind == "secret" and _ASSIGNED.search(before[-40:]):
        return 1
    return 0 if _OTHER.search(before[-40:]) or _IN_URL.search(before) or _digits_around(text, span) >= COLUMN else None


def _variants(text: str, span: Span) -> Iterator[tuple[str, Span, int]]:
    """Plain personal data again, disguised or beside more of it, and its form in places that rule personal data out.

    Both have the same forms, so that the place decides. Yields text, span and label.
    """
    start, number, end = span
    kind, found, before, after = KINDS[number], text[start:end], text[max(0, start - 200):start], text[end:end + 60]
    loose = {"email": found.replace("@", " [at] "), "ip": found.replace(".", "[.]"), "phone": found.lstrip("+")}.get(kind, found)
    places = [(before, loose, after, 1), ("https://www.example.com/item/", loose.replace(" ", "-"), "/view", 0)]
    if kind == "secret":
        places += [(before, found * 8, after, 1), ("https://api.example.com/v1?token=", found, after, 1)]
    else:
        places += [(before, found, f" {found}{after}", 1), (f"{before}{found} ", found, after, 1)]
    national = re.sub(r"^\+?[0-9]{1,3}[ .-]", "", found)
    if kind == "phone" and valid(kind, national):
        places.append((before, national, after, 1))
    if kind in ("card", "phone"):
        places += [(f"{loose} " * left, loose, f" {loose}" * (5 - left), 0) for left in (0, 2, 5)]
    places += [(f"{before}{word} ", loose, after, 0) for word in (("commit", "sha256:") if kind == "secret" else ("order no.", "version"))]
    for left, form, right, label in places:
        yield left + form + right, (len(left), number, len(left) + len(form)), label


def _ordinary(text: str, rng: random.Random) -> Iterator[tuple[str, Span, int]]:
    """Names, paths and lists of numbers as people write them, from a text's own words: valid forms, but no personal data."""
    words = _WORD.findall(text)
    if len(words) < 8:
        return
    some, number = rng.sample(words, 6), rng.choice((1, 3, 8, 64, 2024, 10_000))
    small = [w.lower() for w in some]
    numbers = [str(rng.choice((rng.randrange(10, 6000), 100 * rng.randrange(1, 60)))) for _ in range(rng.randrange(5, 11))]
    forms = (f"/{'/'.join(small)}{number}", f"{'/'.join(small[:3])}{number}/{'-'.join(small[3:])}", f"{'_'.join(small[:4])}_{number}",
             f"{'-'.join(small)}-v{number}", "".join(w.capitalize() for w in some[:4]) + str(number), " ".join(numbers))
    for form in forms:
        where = f"{some[4]} {form} {some[5]}"
        for span in proposals(where):
            if valid(KINDS[span[1]], where[span[0]:span[2]]):
                yield where, span, 0


@dataclass
class Detector:
    trees: BoostedTrees | None
    thresholds: list[float]

    def added(self, text: str, strict: list[Span]) -> list[Span]:
        """Proposals that the trees accept, best first, none overlapping a strict or better one."""
        known = set(strict)
        spans = [s for s in proposals(text) if s not in known and valid(KINDS[s[1]], text[s[0]:s[2]])]
        if not spans or self.trees is None:
            return []
        scores = self.trees.probability(np.array([features(text, s) for s in spans], float))
        taken, new = list(strict), []
        for i in np.argsort(-scores, kind="stable"):
            start, number, end = spans[i]
            if scores[i] >= self.thresholds[number] and all(end <= a or b <= start for a, _, b in taken):
                taken.append(spans[i])
                new.append(spans[i])
        return new


def fit_detector(texts: list[str]) -> Detector:
    """Train on two thirds of the texts and set each kind's threshold on the rest.

    A kind without enough plain cases gets no threshold, so nothing is added to it.
    """
    rows, labels, kinds, held = [], [], [], []
    rng = random.Random(len(texts))
    for i, text in enumerate(texts):
        for where, case, answer in _ordinary(text, rng):
            rows.append(features(where, case))
            labels.append(answer)
            kinds.append(case[1])
            held.append(i % 3 == 0)
        strict = set(strict_spans(text))
        for span in sorted({*proposals(text), *strict}):
            label = _label(text, span, strict)
            if label is None:
                continue
            for where, case, answer in [(text, span, label), *(_variants(text, span) if label else ())]:
                rows.append(features(where, case))
                labels.append(answer)
                kinds.append(case[1])
                held.append(i % 3 == 0)
    labels, kinds, held = np.array(labels), np.array(kinds), np.array(held, bool)
    never = [math.inf] * len(KINDS)
    if not len(labels) or not held.any() or held.all() or not labels[~held].any():
        return Detector(None, never)
    rows = np.array(rows, float)
    trees = fit_trees(rows[~held], labels[~held])
    scores, thresholds = trees.probability(rows), never
    for number in range(len(KINDS)):
        here = held & (kinds == number)
        order = np.argsort(-scores[here], kind="stable")
        right, s = labels[here][order].cumsum(), scores[here][order]
        good = (right >= PRECISION * np.arange(1, len(right) + 1)) & (right >= LEAST_SPANS)
        if good.any():
            thresholds[number] = max(0.5, float(s[np.flatnonzero(good)[-1]]))
    return Detector(trees, thresholds)


def train(docs: DataFrame, sample: int = SAMPLE) -> Detector:
    """Train on at most ``sample`` documents that have a digit or an @, drawn by a hash of their id; they come to the driver whole."""
    some = docs.select("doc_id", "text").where(F.col("text").rlike("[0-9@]") & F.col("doc_id").isNotNull())
    chosen = some.select(F.col("doc_id").alias("chosen")).distinct().orderBy(F.xxhash64("chosen"), "chosen").limit(sample)
    rows = some.join(F.broadcast(chosen), F.col("doc_id") == F.col("chosen")).select("doc_id", "text").toArrow()
    return fit_detector(rows.sort_by("doc_id").column("text").to_pylist())


def find_personal_data(docs: DataFrame, detector: Detector) -> DataFrame:
    """Add personal_data to all columns of ``docs``, which needs text: spans by start, then kind.

    A span has kind, start, end (in characters, end exclusive) and strict, which
    tells those that the strict patterns find. A null text has none.
    """
    handle = docs.sparkSession.sparkContext.broadcast(detector)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("strict", pa.bool_())]))
        for batch in batches:
            out = []
            for text in batch.column("text"):
                text = text.as_py() or ""
                strict = strict_spans(text) if _HINT.search(text) else []
                known = set(strict)
                out.append([{"kind": KINDS[k], "start": a, "end": b, "strict": (a, k, b) in known}
                            for a, k, b in sorted(strict + handle.value.added(text, strict))])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(out, kind)], [*batch.schema.names, "personal_data"])

    docs = docs.drop("personal_data")
    return docs.mapInArrow(find, extended_schema(docs, "personal_data array<struct<kind:string,start:int,end:int,strict:boolean>>"))


def redact(docs: DataFrame, detector: Detector) -> DataFrame:
    """Replace all personal data in text by its kind in angle brackets; overlapping spans become one."""
    handle = docs.sparkSession.sparkContext.broadcast(detector)

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([None if t is None else redacted(t, handle.value) for t in batch.column("text").to_pylist()], pa.string())
            yield batch.set_column(batch.schema.get_field_index("text"), "text", texts)

    return docs.mapInArrow(replace, docs.schema)


def redacted(text: str, detector: Detector) -> str:
    strict = strict_spans(text) if _HINT.search(text) else []
    out, at = [], 0
    for start, number, end in sorted(strict + detector.added(text, strict)):
        if start >= at:
            out += [text[at:start], f"<{KINDS[number]}>"]
        at = max(at, end)
    return "".join([*out, text[at:]])
