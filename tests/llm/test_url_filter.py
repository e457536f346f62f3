import itertools
import random
import re

import pytest

from mfpulse.llm.url_filter import SITE_RULES, judge_addresses, likeliest_words, segment_labels


def expected_parts(url):
    rest = url.partition("://")[2] if url and "://" in url else ""
    host = re.split("[/?#]", rest)[0]
    path = re.split("[?#]", rest[len(host):])[0]
    fits = [(len(rule), rule, verdict) for verdict, rule in SITE_RULES
            for site, slash, start in [rule.partition("/")]
            if ("." + host.lower()).endswith("." + site) and path.startswith(slash + start)]
    return host.lower(), path, *(max(fits)[1:] if fits else (None, None))


def test_hosts_paths_and_rules(spark):
    urls = [None, "", "no address", "http://", "http://Example.COM/en/1?a#b", "https://www.example.com/en/x",
            "http://m.www.example.com/en/", "http://notexample.com/en/", "http://a.net/es/1", "http://a.net/es",
            "http://a.net?u=/es/", "http://net/fr/#x", "http://b.org/en/", "x://com", "http://com/", "a://b.com/x://c.net/es/",
            "http://a.com\n/x", "http://" + "a" * 5000 + ".org/"]
    rows = [(i % 12, u, "<p>some words</p>", "clash") for i, u in enumerate(urls * 2)]
    found = judge_addresses(spark.createDataFrame(rows, "page_id long, url string, html string, host string")).collect()
    assert len(found) == len(rows)
    got = {(r.page_id, r.host, r.path, r.rule) for r in found}
    assert got == {(i, *expected_parts(u)[:3]) for i, u, *_ in rows}
    assert all(r.verdict == dict((b, a) for a, b in SITE_RULES)[r.rule] for r in found if r.rule)
    assert {r.verdict for r in found} == {"allow", "block"}


def test_segments_are_the_likeliest_of_all_cuts(spark):
    words = {"card": 40, "car": 90, "dealer": 20, "deal": 60, "er": 5, "a": 30, "dealers": 3}
    total = sum(words.values())
    labels = ["cardealer", "carddealers", "acardeal", "xyzcar", "zz", "dealerscar"]

    def likelihood(cut):
        product = 1.0
        for word in cut:
            product *= (words.get(word) or 10.0 ** -len(word)) / (total + 1)
        return product

    table = spark.createDataFrame(list(words.items()), "word string, n long")
    found = {r.label: r.words for r in segment_labels(spark.createDataFrame([(x,) for x in labels], "label string"), table).collect()}
    for label in labels:
        cuts = []
        for size in range(len(label)):
            for at in itertools.combinations(range(1, len(label)), size):
                edges = [0, *at, len(label)]
                cuts.append([label[a:b] for a, b in zip(edges, edges[1:])])
        assert likelihood(found[label]) == pytest.approx(max(map(likelihood, cuts)))
    assert found["cardealer"] == ["car", "dealer"]
    assert likeliest_words("", {}, 1) == []


def test_judges_unseen_hosts_by_their_words(spark):
    """Made-up hosts join two words of one kind; the rules decide those under com and net only."""
    rng = random.Random(2)
    good, bad = ["garden", "recipe", "museum", "science", "history"], ["casino", "poker", "jackpot", "betting", "slots"]
    rules = [("allow", "com/"), ("block", "net/")]
    rows, text = [], " ".join(good + bad)
    for i in range(400):
        kind, known = rng.choice([(good, "com"), (bad, "net")]), rng.random() < 0.5
        host = "".join(rng.sample(kind[0], 2))
        rows.append((i, f"http://{host}.{kind[1] if known else 'org'}/page/{i}", f"<b>{text}</b>", kind[1]))
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, kind string")
    wanted = {r[0]: "allow" if r[3] == "com" else "block" for r in rows}
    unseen = [r for r in judge_addresses(pages, rules).collect() if r.rule is None]
    assert len(unseen) > 150
    assert sum(r.verdict == wanted[r.page_id] for r in unseen) / len(unseen) > 0.97


def test_empty_table(spark):
    assert judge_addresses(spark.createDataFrame([], "page_id long, url string, html string")).collect() == []
