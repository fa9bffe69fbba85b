"""Licence notices and URL rules against plain scans of each row."""

import random
import re
from collections import Counter

import pytest

from corpus import frame, odd_rows
from stowline.llm import queries
from stowline.llm.licenses import NOTICES, PHRASES, scan_licences
from stowline.llm.url_rules import RULES, host_and_path, judge_urls


def plain_words(text):
    low = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)


def plain_phrases(text):
    words = plain_words(text)
    found = [(i, label) for label, phrase in PHRASES for i in range(len(words)) if words[i:i + len(phrase.split())] == phrase.split()]
    places = [i for i, _ in found]
    return len(words), len(found), min(places, default=None), max(places, default=None), ",".join(sorted({x for _, x in found}))


def test_phrases_equal_a_plain_scan(spark):
    rng = random.Random(2)
    pieces = ["MIT License", "the mit", "license,", "apache-license.", "General Public License", "general public", "GNU", "word", "É", "license"]
    rows = odd_rows() + [(400 + i, " ".join(rng.choice(pieces) for _ in range(rng.randrange(12)))) for i in range(60)]
    rows += rows[-5:]
    got = scan_licences(frame(spark, rows)).collect()
    want = Counter((i, *plain_phrases(t)) for i, t in rows)
    assert Counter((r.doc_id, r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) for r in got) == want
    assert all(0 <= r.score <= 1 and set(r.base_labels.split(",")) <= {*r.labels.split(","), ""} for r in got)


def test_notices_are_found_with_words_put_in_and_left_out(spark):
    label, notice = next(n for n in NOTICES if n[0] == "bsd")
    words = notice.split()
    changed = words[:6] + ["really"] + words[6:12] + words[13:]
    rows = [(1, "Some words. " + notice.upper()), (2, " ".join(changed)), (3, " ".join(words[:7])), (4, " ".join(sorted(words))), (5, None)]
    got = {r.doc_id: r for r in scan_licences(frame(spark, rows)).collect()}
    assert [got[i].labels for i in range(1, 6)] == [label, label, "", "", ""]
    assert got[1].score == 1.0 > got[2].score > 0.7 and got[1].n_base == 0


def test_notices_of_your_own_and_longer_runs(spark):
    rng = random.Random(6)
    notice = " ".join(rng.choice("any copy of this work may be used for free by all who name its author".split()) for _ in range(150))
    own = spark.createDataFrame([("own", notice), ("short", "a b")], "label string, text string")
    rows = [(1, "Preface. " + notice.title() + " The end."), (2, " ".join(sorted(notice.split()))), (3, "the MIT License"), (4, None)]
    got = {r.doc_id: (r.labels, r.n_base) for r in scan_licences(frame(spark, rows), own, run=4).collect()}
    assert got == {1: ("own", 0), 2: ("", 0), 3: ("mit", 1), 4: ("", 0)}


def test_no_documents_no_findings(spark):
    assert scan_licences(frame(spark, odd_rows()).limit(0)).count() == 0


def plain_verdict(url, rules, default="allow"):
    after = (url or "").partition("://")[2]
    host = re.match(r"[^/?#]*", after)[0]
    path = re.match(r"[^?#]*", after[len(host):])[0]
    host = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in host)
    fits = [(len(h + p), len(h), h + p, v) for v, h, p in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
    _, _, rule, verdict = max(fits, default=(0, 0, None, default))
    return host, path, rule, verdict


URLS = ["http://www.Example.com/en/a?b#c", "https://example.com/en", "http://a.www.example.com/en/x", "ftp://notexample.com/en/", "x", None, "", "://", "http://com/",
        "http://net/es/1", "http://a.net/ES/", "http://b.net/fr/2", "http://b.network/fr/2", "http://c.com?q=/", "http://c.com#/", "http://.com/", "http://a..com/x", "http://é.com/É"]


def judged(spark, urls, rules):
    pages = spark.createDataFrame([(i, u, "r", "v") for i, u in enumerate(urls)], "page_id long, url string, rule string, verdict string")
    got = judge_urls(pages, spark.createDataFrame(rules, "verdict string, host string, start string")).collect()
    assert len(got) == len(urls)
    return {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in got}


def test_verdicts_of_the_standard_rules(spark):
    assert judged(spark, URLS * 2, RULES) == {i: plain_verdict(u, RULES) for i, u in enumerate(URLS * 2)}


def test_verdicts_of_deeply_nested_rules(spark):
    rng = random.Random(4)
    host = lambda: ".".join(rng.choice("abc") for _ in range(rng.randint(1, 4)))
    path = lambda: "/" + "".join(rng.choice("x/y") for _ in range(rng.randrange(4)))
    rules = sorted({(h, p): (rng.choice(["allow", "block"]), h, p) for h, p in ((host(), path()) for _ in range(60))}.values())
    urls = [f"http://{host()}{path()}" for _ in range(400)]
    assert judged(spark, urls, rules) == {i: plain_verdict(u, rules) for i, u in enumerate(urls)}
    assert judged(spark, urls[:9], [("block", "a", "/")]) == {i: plain_verdict(u, [("block", "a", "/")]) for i, u in enumerate(urls[:9])}


def test_columns_keep_their_values_and_any_column_can_be_split(spark):
    pages = spark.createDataFrame([(1, "http://com/", "p", "q")], "page_id long, url string, _host string, best string")
    rules = spark.createDataFrame(RULES, "verdict string, host string, start string")
    assert judge_urls(pages, rules).select("_host", "best", "host").first() == ("p", "q", "com")
    link = spark.createDataFrame([("x", "http://A.b/c")], "url string, link string")
    assert link.select(*host_and_path(link["link"])).first() == ("a.b", "/c")


def test_no_pages_no_verdicts(spark):
    assert judged(spark, [], RULES) == {}


@pytest.mark.parametrize("tables", ["odd", "sf0.001"])
def test_queries_equal_plain_scans(spark, data_root, tables):
    folder = f"{data_root}/{tables}"
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()
    got = queries.licence_notices(spark, folder).collect()
    assert Counter((r.doc_id, r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) for r in got) == Counter((i, *plain_phrases(t)) for i, t in docs)
    assert all(0 <= r.score <= 1 and set(r.base_labels.split(",")) <= {*r.labels.split(","), ""} for r in got)
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url").collect()
    assert Counter(map(tuple, queries.url_verdicts(spark, folder).collect())) == Counter((i, *plain_verdict(u, RULES)) for i, u in pages)
