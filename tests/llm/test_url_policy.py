"""URL rules, and blocks carried over redirects and canonical links."""

from parcelwise.llm import url_policy
from parcelwise.llm.queries import URL_RULES


def verdicts(spark, rows, redirects=None):
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    return {r["page_id"]: r for r in url_policy.judge_urls(pages, URL_RULES, redirects).collect()}


def test_longest_rule_decides(spark):
    rows = [
        (1, "http://a.example.com/en/1?x#y", ""), (2, "https://WWW.Example.com/en/", None), (3, "http://example.com/fr", ""),
        (4, "x://b.net/es/1", ""), (5, "http://b.net/es", ""), (6, None, "x"), (7, "nonsense", ""), (8, "http://h.org?q=/net/es/", ""),
        (9, "http://notexample.com/en/1", ""), (9, "http://notexample.com/en/1", ""),
    ]
    found = verdicts(spark, rows)
    assert {k: (r["host"], r["path"], r["rule"], r["verdict"]) for k, r in found.items()} == {
        1: ("a.example.com", "/en/1", "example.com/en/", "block"), 2: ("www.example.com", "/en/", "www.example.com/en/", "allow"),
        3: ("example.com", "/fr", "com/", "allow"), 4: ("b.net", "/es/1", "net/es/", "block"), 5: ("b.net", "/es", None, "allow"),
        6: ("", "", None, "allow"), 7: ("", "", None, "allow"), 8: ("h.org", "", None, "allow"), 9: ("notexample.com", "/en/1", "com/", "allow"),
    }


def test_blocks_reach_aliases_unless_one_is_allowed(spark):
    canonical = '<head><link href="{}" rel=canonical></head>'
    rows = [
        (1, "http://b.net/es/1", ""),
        (2, "http://c.org/copy", canonical.format("http://b.net/es/1?utm_source=feed")),
        (3, "https://d.org/old", '<meta http-equiv="refresh" content="0; url=http://c.org/copy/">'),
        (4, "http://e.org/free", ""),
        (5, "http://f.org/a", canonical.format("https://g.com/x")), (6, "http://g.com/x", ""),
        (7, "http://b.net/fr/2", canonical.format("//g.com/x")),
        (8, "http://d.org/old#part", ""),
    ]
    found = verdicts(spark, rows)
    assert {k: r["verdict"] for k, r in found.items()} == {
        1: "block", 2: "block", 3: "block", 4: "allow", 5: "allow", 6: "allow", 7: "block", 8: "block"
    }
    log = spark.createDataFrame([("http://e.org/free", "http://c.org/copy"), (None, "http://x.org/")], "source string, target string")
    assert verdicts(spark, rows, log)[4]["verdict"] == "block"
    assert verdicts(spark, rows[:0]) == {}


def test_a_redirect_counts_beside_a_canonical_link(spark):
    both = '<link rel="canonical" href="{}"><meta http-equiv="refresh" content="0; url={}">'
    rows = [
        (1, "http://b.net/es/1", ""), (2, "http://c.org/own", both.format("http://c.org/own", "http://b.net/es/1")),
        (3, "http://d.org/own", both.format("http://b.net/es/1", "http://d.org/own")), (4, "http://e.org/own", both.format("/own", "/own")),
    ]
    assert {k: r["verdict"] for k, r in verdicts(spark, rows).items()} == {1: "block", 2: "block", 3: "block", 4: "allow"}
