"""Verdicts equal those of trying every rule on every URL."""

from __future__ import annotations

import itertools
import random
import re

from pyspark.sql import functions as F

from tessera.llm.url_rules import SITE_RULES, USUAL_PATTERNS, compiled, filed, judged_urls, page_verdicts, rule_table


def fits(rule: str, host: str, path: str) -> bool:
    if rule[0] in "^*":
        return re.search(re.escape(rule).replace(r"\^", r"(?:^|\Z|[^A-Za-z0-9])").replace(r"\*", ".*"), host + path, re.S) is not None
    site, _, start = rule.partition("/")
    return (host == site or host.endswith("." + site)) and path.startswith("/" + start)


def plain_verdict(url: str | None, rules: dict[str, str]) -> tuple:
    found = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (found[1].translate({k: k + 32 for k in range(65, 91)}), found[2]) if found else ("", "")
    best = {}
    for site in (True, False):
        best[site] = max((r for r in rules if (r[0] not in "^*") == site and fits(r, host, path)), key=lambda r: (len(r), r), default=None)
    return host, path, best[True], rules.get(best[True]) or rules.get(best[False], "allow"), best[False]


def test_random_urls_match_trying_every_rule(spark):
    rng = random.Random(2)
    hosts = [".".join(p) for n in (1, 2, 3) for p in itertools.product(["org", "a-b", "Example", "spam", ""], repeat=n)]
    ends = ["", "/", "/en/1", "/en/12?x=/es/", "/EN/1", "/es/#top", "/es//ads", "/fr/é/ads/x", "\n/de/", "?en/1"]
    urls = [f"{rng.choice(['http://', 'HTTPS://', '', 'x', 'a://b://'])}{rng.choice(hosts)}{rng.choice(ends)}" for _ in range(3000)]
    urls += [None, "", "://", "http://"]
    rules = SITE_RULES | USUAL_PATTERNS | {"*d": "block", "^*s/": "low", "a-b.org/": "block", "*/e*/1": "high", "b/": "odd", "^a-b^": "x", "example/en/1": "allow"}
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = judged_urls(pages, rule_table(spark, rules)).collect()
    assert len(found) == len(urls)
    for r in found:
        assert tuple(r)[1:] == plain_verdict(urls[r.page_id], rules), urls[r.page_id]


def test_rules_are_filed_under_their_rarest_whole_word(spark):
    addresses = spark.createDataFrame([("www.example.org/en/1",), ("example.org/es/1",), ("example.net/en/",)], "address string")
    index = filed(compiled(rule_table(spark, dict.fromkeys(["example.org/en/1", "org/", "*x", "^example^*^es^", "b.example.org/"], "block"))), addresses)
    assert {r.rule: r.word for r in index.collect()} == {"example.org/en/1": "en", "org/": "org", "*x": "", "^example^*^es^": "es", "b.example.org/": "b"}


def test_tables_and_odd_rows(spark, sf01):
    found = page_verdicts(spark, sf01).collect()
    urls = {r.page_id: r.url for r in spark.read.parquet(f"{sf01}/pages.parquet").collect()}
    assert len(found) == len(urls) and len({r.rule for r in found}) == 6
    assert all(tuple(r)[1:] == plain_verdict(urls[r.page_id], SITE_RULES | USUAL_PATTERNS) for r in found)
    pages = spark.createDataFrame([(None, None, "a"), (1, "http://org/", None), (1, "http://org/", None), (2, "http://x/" + "org/" * 50_000, "a")], "page_id long, url string, rule string")
    rules = spark.createDataFrame([("org/", "block"), ("org/", "block"), (None, "block"), ("", "block"), ("^org^", None)], "rule string, verdict string")
    assert sorted((r.page_id or 0, r.rule, r.verdict) for r in judged_urls(pages, rules).collect() if r.rule) == [(1, "org/", "block")] * 2
    assert judged_urls(pages, rules.limit(0)).where(F.col("verdict") == "allow").count() == 4
    assert judged_urls(pages.limit(0), rules).count() == 0
