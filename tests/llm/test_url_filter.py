"""All addresses are made up."""

import math
import random
from collections import Counter

from spendlens.llm.url_filter import ORDER, judge_urls

RULES = [("good.example/", "allow"), ("good.example/ads/", "block"), ("spam.example/", "block")]
SCHEMA = "page_id long, url string, host string"


def verdicts(spark, urls, rules=RULES):
    df = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], SCHEMA)
    return [r for r in sorted(judge_urls(df, rules).collect(), key=lambda r: r.page_id)]


def test_rules_hosts_and_paths(spark):
    urls = ["http://GOOD.example/A?x=/b", "https://www.good.example/ads/1#t", "ftp://notgood.example/", "http://good.example", "http://good.example?x=/", None, "no address", "", "a://b://c/d", "http://spam.example:80/"]
    out = verdicts(spark, urls)
    assert [(r.host, r.path, r.rule) for r in out] == [
        ("good.example", "/A", "good.example/"),
        ("www.good.example", "/ads/1", "good.example/ads/"),
        ("notgood.example", "/", None),
        ("good.example", "", None),
        ("good.example", "", None),
        ("", "", None),
        ("", "", None),
        ("", "", None),
        ("b:", "//c/d", None),
        ("spam.example:80", "/", None),
    ]
    assert [r.verdict for r in out[:2]] == ["allow", "block"]
    assert {r.verdict for r in out} <= {"allow", "block"}


def test_unknown_addresses_follow_their_likes(spark):
    rng = random.Random(1)
    good = lambda host: f"https://{host}/articles/{rng.choice(['science', 'history', 'nature'])}/{rng.randint(1, 9999)}"
    spam = lambda host: f"http://{host}/win-cash/{rng.choice(['casino', 'bonus', 'prize'])}?id={rng.randint(1, 9999)}"
    urls = [good("good.example") for _ in range(200)] + [spam("spam.example") for _ in range(200)]
    urls += [good("other.example") for _ in range(100)] + [spam("other.example") for _ in range(100)]
    out = verdicts(spark, urls)
    assert all(r.rule is None for r in out[400:])
    assert sum(r.verdict == "allow" for r in out[400:500]) >= 95 and sum(r.verdict == "block" for r in out[500:]) >= 95


def test_scores_follow_from_exact_counts_however_varied_the_addresses(spark):
    rng = random.Random(4)
    name = lambda: "".join(rng.choice("abcdefghijklmnopqrstuvwxyz-_") for _ in range(30))
    urls = [f"http://{host}.example/{name()}" for host in ("good", "spam") for _ in range(3000)]
    counts = {True: Counter(), False: Counter()}
    parts = lambda url: [[("\0" * ORDER + url)[i + ORDER - k : i + ORDER] for k in range(ORDER + 1)] for i in range(len(url))]
    for url in urls:
        for c, contexts in zip(url, parts(url)):
            counts["good" in url[:12]].update([*contexts, *((x, c) for x in contexts)])

    def log_p(url, n):
        total = 0
        for c, contexts in zip(url, parts(url)):
            p = 1 / 256
            for x in contexts:
                p = (n[x, c] + 3 * p) / (n[x] + 3)
            total += math.log(p)
        return total / len(url)

    out = verdicts(spark, urls)
    assert all(abs(out[i].score - log_p(urls[i], counts[True]) + log_p(urls[i], counts[False])) < 1e-9 for i in range(0, 6000, 50))


def test_nothing_to_learn_from_and_empty_table(spark):
    assert [r.verdict for r in verdicts(spark, ["http://a.example/", None], [])] == ["allow", "allow"]
    assert verdicts(spark, []) == []
