"""URL rules against a plain search through all of them; URLs and rules are made up for the tests."""

import random

from adledger.llm import url_filter


def plain(rules, url, default):
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        rest = rest[: min([len(rest)] + [rest.index(c) for c in "?#" if c in rest])]
        host, slash, path = rest.partition("/")
        host, path = "".join(c.lower() if c.isascii() else c for c in host), slash + path
    fits = []
    for text, verdict in rules:
        rule_host, slash, rule_path = text.partition("/")
        if (host == rule_host or host.endswith("." + rule_host)) and path.startswith(slash + rule_path):
            fits.append((len(text), len(rule_host), verdict == "block", text, verdict))
    _, _, _, rule, verdict = max(fits, default=(0, 0, 0, None, default))
    return host, path, rule, verdict


def test_rules_match_a_plain_search(spark):
    rng = random.Random(3)

    def some(parts, most):
        return [rng.choice(parts) for _ in range(rng.randint(0, most))]

    rules = {(".".join(some("ab", 2) + ["com"]) + rng.choice(["", "/"]) + "/".join(some(["x", "xy", ""], 3)), rng.choice(["allow", "block"])) for _ in range(60)}
    urls = ["http://" + ".".join(some(["a", "b", "A", "é"], 3) + ["com"]) + rng.choice(["", "/", "?q=/x", "#x/"]) + "/".join(some(["x", "xy", "", "x?y"], 4)) for _ in range(3000)]
    urls += [None, "", "a.com/x", "://", "http://", "http://A.COM", "http://a.com\n/x", "http://b://a.com/x", "x://a..com/x", "http://a.com/" + "x/" * 50_000]
    pages = spark.createDataFrame([(i, u, "kept", "old") for i, u in enumerate(urls)], "page_id long, url string, other string, rule string")
    for chosen in (rules, []):
        got = url_filter.judge_urls(pages.repartition(3), chosen, "block").collect()
        assert {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in got} == {i: plain(chosen, u, "block") for i, u in enumerate(urls)}
    assert all(r.other == "kept" for r in got) and url_filter.judge_urls(pages.limit(0), rules).collect() == []
