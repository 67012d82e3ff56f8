"""The rule index against trying every rule on every URL."""

import random

from cabstream.llm.url_rules import ALLOW, BLOCK, RuleIndex, UrlRule, judge_urls

RULES = (UrlRule(ALLOW, "com"), UrlRule(BLOCK, "example.com", "/en/"), UrlRule(ALLOW, "www.example.com", "/en/"), UrlRule(BLOCK, "net", "/es/"))


def judged(spark, urls, **more):
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string")
    return [(r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, RULES, **more).orderBy("page_id").collect()]


def test_hosts_paths_and_longest_rule(spark):
    found = judged(spark, ["HTTP://WWW.Example.com/en/a?b=/c", "http://example.com/en/", "https://a.example.com/EN/#x", "x://notexample.com/en/",
                           "http://a.net/es/1", "http://net/es", "no scheme.com/", None, "", "http://É.net", "a://b://c/d", "http://example.com:80/en/"])
    assert found == [
        ("www.example.com", "/en/a", "www.example.com/en/", "allow"), ("example.com", "/en/", "example.com/en/", "block"),
        ("a.example.com", "/EN/", "com/", "allow"), ("notexample.com", "/en/", "com/", "allow"), ("a.net", "/es/1", "net/es/", "block"),
        ("net", "/es", None, "allow"), ("", "", None, "allow"), ("", "", None, "allow"), ("", "", None, "allow"), ("É.net", "", None, "allow"),
        ("b:", "//c/d", None, "allow"), ("example.com:80", "/en/", None, "allow")]


def test_unwanted_patterns_only_decide_where_no_rule_fits(spark):
    assert [v for *_, v in judged(spark, ["http://a.org/x/casino/1", "http://a.com/x/casino/1", "http://a.org/casinos/"])] == ["block", "allow", "allow"]


def test_unwanted_patterns_match_hosts_and_last_segments(spark):
    unwanted = ["http://blog.adult-x.example.org/en/1", "http://casino.org", "http://my-casino.org:80/?a", "http://a.org/login", "http://a.org/b/cart.html?x=1"]
    wanted = ["http://adult-education.org/", "http://casinova.org/", "http://a.org/casino-history", "http://a.org/logins", "http://a.org/x-cart"]
    assert [v for *_, v in judged(spark, unwanted + wanted)] == ["block"] * 5 + ["allow"] * 5


def test_index_finds_what_trying_all_rules_finds():
    rng = random.Random(4)
    parts = ["a", "b", "news", "shop", "x1", "de", "org"]
    rules = [UrlRule(BLOCK, rng.choice(["", "org", "a.org", "x1.de", "*news*", "*a.b*"]),
                     "/" + "/".join(rng.choice([*parts, "*", "ne*", "shop^"]) for _ in range(rng.randrange(4)))) for _ in range(200)]
    counts = {p: rng.randrange(9) for p in parts}
    index = RuleIndex(rules, counts)
    alone = [RuleIndex([r], {}).filed.popitem()[1][0] for r in rules]
    for _ in range(2000):
        address = ".".join(rng.choices(parts, k=2)) + "/" + "/".join(rng.choices(parts, k=rng.randrange(5))) + rng.choice(["", "/"])
        assert sorted(r.name for r in index.matches(address)) == sorted(r.name for r, e in alone if e.match(address))


def test_no_pages_and_no_rules(spark):
    pages = spark.createDataFrame([(1, "http://a.com/")], "page_id bigint, url string")
    assert judge_urls(pages.where("false"), RULES).count() == 0
    assert [r.verdict for r in judge_urls(pages, (), ()).collect()] == ["allow"]
