"""Judge URLs by rules that are found through their rarest word.

A rule names a host, with all its subdomains, and the start of a path, in which
``*`` stands for anything; it may also name words that a host has anywhere. Every rule is filed under that one of its words which
is rarest among the URLs at hand. A URL looks up its own words, and only the
rules filed there are tried as regular expressions.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabstream.llm.stored import extended_schema

_TOKEN = re.compile(r"[a-z0-9]+")
ALLOW, BLOCK = "allow", "block"


@dataclass(frozen=True)
class UrlRule:
    """``host`` may be empty (any host), or words between two ``*``, which then stand as whole words anywhere in a host.

    ``path`` is the start of a path. ``*`` in it matches anything, and ``^`` the end of a path segment, with or
    without a file's ending.
    """

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path

    def expression(self) -> str:
        """A regular expression over host and path, written one after the other."""
        if len(self.host) > 2 and self.host[0] == self.host[-1] == "*":
            host = rf"(?:[^/]*[^a-z0-9/])?{re.escape(self.host[1:-1])}(?:[^a-z0-9/][^/]*)?(?![^/])"
        else:
            host = rf"(?:[^/]*\.)?{re.escape(self.host)}" if self.host else r"[^/]*"
        return host + "".join({"*": ".*", "^": r"(?:\.[A-Za-z0-9]+)?(?:/|\Z)"}.get(c, re.escape(c)) for c in self.path)

    def words(self) -> set[str]:
        """Words that every matching URL has as whole words."""
        found = set(_TOKEN.findall(self.host.lower()))
        path = self.path.lower()
        for m in _TOKEN.finditer(path):
            if m.start() and path[m.start() - 1] != "*" and m.end() < len(path) and path[m.end()] != "*":
                found.add(m[0])
        return found


#: Pages that hold no text of their own, by a segment of their path: adverts, shops, logins, gambling.
UNWANTED_PATHS = ("ads", "adserver", "banner", "cart", "casino", "checkout", "login", "poker", "porn", "signup")
#: Sites of that kind, by whole words of their host. Words that good sites use too count only with a second one.
UNWANTED_HOSTS = (
    "ads", "adserver", "adult-cams", "adult-dating", "adult-video", "adult-videos", "adult-x", "adult-xxx", "bets", "betting", "casino", "casinos",
    "cheap-pills", "gambling", "link-farm", "poker", "porn", "spam-farm", "viagra", "xxx")
UNWANTED = (*(UrlRule(BLOCK, "", f"*/{segment}^") for segment in UNWANTED_PATHS),
            *(UrlRule(BLOCK, f"*{words}*", "") for words in UNWANTED_HOSTS))


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host, A-Z in lower case, and path of a URL; both empty for a null or a text without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.expr("substring({0}, instr({0}, '://') + 3)".format("url"))).otherwise(F.lit(""))
    rest = F.coalesce(rest, F.lit(""))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


class RuleIndex:
    """Rules filed under their rarest word."""

    def __init__(self, rules: Iterable[UrlRule], counts: dict[str, int]):
        self.filed: dict[str, list[tuple[UrlRule, re.Pattern]]] = defaultdict(list)
        for rule in rules:
            words = rule.words()
            word = min(words, key=lambda w: (counts.get(w, 0), w)) if words else ""
            self.filed[word].append((rule, re.compile(rule.expression(), re.DOTALL)))

    def matches(self, address: str) -> list[UrlRule]:
        """Rules that fit ``address``, a host followed by a path."""
        words = {"", *_TOKEN.findall(address.lower())}
        return [rule for word in words & self.filed.keys() for rule, expression in self.filed[word] if expression.match(address)]


def word_counts(addresses: DataFrame, words: set[str]) -> dict[str, int]:
    """In how many of ``addresses`` (address) each of the rules' words occurs."""
    wanted = addresses.sparkSession.createDataFrame([(w,) for w in sorted(words)], "word string")
    found = addresses.select(F.explode(F.array_distinct(F.regexp_extract_all(F.lower("address"), F.lit("[a-z0-9]+"), F.lit(0)))).alias("word"))
    return dict(found.join(F.broadcast(wanted), "word").groupBy("word").count().collect())


def judge_urls(pages: DataFrame, rules: Iterable[UrlRule], unwanted: Iterable[UrlRule] = UNWANTED) -> DataFrame:
    """Add host, path, rule, pattern and verdict to (page_id, url).

    ``rules`` are a list of decisions, of which the longest that fits wins. A URL
    that none fits is blocked if one of the ``unwanted`` patterns fits, which
    pattern then names, and allowed otherwise; so are URLs without a host. Both
    lists are held by every task.
    """
    rules, unwanted = tuple(rules), tuple(unwanted)
    host, path = host_and_path(F.col("url"))
    split = pages.select("page_id", "url").select("page_id", host.alias("host"), path.alias("path"))
    words = set().union(*(r.words() for r in (*rules, *unwanted)))
    counts = word_counts(split.select(F.concat("host", "path").alias("address")), words) if words else {}

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        listed, patterns = RuleIndex(rules, counts), RuleIndex(unwanted, counts)
        for batch in batches:
            out = []
            for host, path in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True):
                best = max(listed.matches(host + path), key=lambda r: (len(r.name), len(r.host), r.name), default=None)
                if best:
                    out.append((best.name, None, best.verdict))
                else:
                    pattern = min((r.name for r in patterns.matches(host + path)), default=None)
                    out.append((None, pattern, BLOCK if pattern else ALLOW))
            yield pa.RecordBatch.from_arrays([*batch.columns, *(pa.array([o[i] for o in out], pa.string()) for i in range(3))],
                                             [*batch.schema.names, "rule", "pattern", "verdict"])

    return split.mapInArrow(judge, extended_schema(split, "rule string, pattern string, verdict string"))
