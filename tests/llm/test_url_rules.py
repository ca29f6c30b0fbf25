import random
import re

from pyspark.sql import functions as F

from ledgerflow.llm.url_rules import HOST_RULES, judge_addresses, rule_table

# Made-up addresses, odd ones among them.
URLS = [
    None, "", "example.com/en/1", "http://example.com", "http://example.com/en/5?x=1", "HTTP://WWW.Example.COM/en/",
    "https://www.example.com/EN/", "https://wwwexample.com/en/", "https://a.b.example.com/en/#top", "x://y.net/es/1",
    "x://net/fr/", "x://y.net/frau", "x://", "x:///com/", "x://h?a://com/", "x://com:80/", "x://best-casino.org/a",
    "x://casinos.org/a", "x://y.org/free/xxx", "x://y.com/xxx/", "x://über.com/ü/", "x://link.farm.org/", "x://a\nb.com/\n",
    "x://h.org/" + "a/" * 20_000,
]


def fitted(url):
    """Host, path and the winning rule of a host."""
    found = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = found.groups() if found else ("", "")
    host = re.sub("[A-Z]", lambda m: m.group().lower(), host)
    fits = []
    for verdict, rule in HOST_RULES:
        domain, start = rule.split("/", 1)
        if (host == domain or host.endswith("." + domain)) and path.startswith("/" + start):
            fits.append((len(rule), rule, verdict))
    return host, path, *(max(fits)[1:] if fits else (None, None))


def pages(spark, urls):
    rows = [(i, u, "x", "y") for i, u in enumerate(urls)]
    return spark.createDataFrame(rows, "page_id long, url string, host string, word string")


def test_host_rules_equal_plain_search(spark):
    rng = random.Random(3)
    urls = URLS + ["https://%s%s/%s/%d" % (rng.choice(["", "www.", "m.a."]), rng.choice(["example.com", "x.net", "net", "o.org"]),
                                           rng.choice(["en", "es", "fr", "de", "enx"]), i) for i in range(500)]
    for r in judge_addresses(pages(spark, urls), rule_table(spark)).collect():
        host, path, rule, verdict = fitted(urls[r.page_id])
        assert (r.host, r.path, r.rule) == (host, path, rule), urls[r.page_id]
        assert r.verdict == verdict or rule is None


def test_words_and_wildcards(spark):
    got = {r.page_id: (r.verdict, r.pattern) for r in judge_addresses(pages(spark, URLS), rule_table(spark)).collect()}
    at = lambda url: got[URLS.index(url)]
    assert at("x://best-casino.org/a") == ("block", "^casino^") and at("x://casinos.org/a") == ("allow", None)
    assert at("x://y.org/free/xxx") == ("block", "^xxx^") and at("x://y.com/xxx/") == ("allow", None)
    assert at("x://link.farm.org/") == ("block", "^link^farm^") and at(None) == ("allow", None)
    rules = [("block", "*ree/x*x"), ("block", "o.org/*/b"), ("allow", "o.org/a/"), ("block", "o.org/a(1)"), ("block", ""), ("block", None)]
    urls = ["x://y.org/free/xyx", "x://o.org/a/b", "x://o.org/a/c", "x://o.org/a(1)2", "x://o.org/a1"]
    found = judge_addresses(pages(spark, urls), spark.createDataFrame(rules, "verdict string, rule string")).collect()
    assert [(r.rule or r.pattern, r.verdict) for r in sorted(found)] == [
        ("*ree/x*x", "block"), ("o.org/*/b", "block"), ("o.org/a/", "allow"), ("o.org/a(1)", "block"), (None, "allow")]


def test_repeated_rows_and_empty_tables(spark):
    some, rules = pages(spark, URLS), rule_table(spark)
    assert judge_addresses(some.unionByName(some), rules).count() == 2 * len(URLS)
    assert judge_addresses(some.limit(0), rules).count() == 0
    assert judge_addresses(some, rules.limit(0)).where("verdict = 'allow'").count() == len(URLS)
    nameless = some.withColumn("page_id", F.lit(None).cast("long"))
    assert judge_addresses(nameless, rules).count() == len(URLS)
