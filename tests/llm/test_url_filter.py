from pyspark.sql import functions as F

from meterwise.llm import url_filter

RULES = [
    url_filter.Rule("bad.example", "/", False),
    url_filter.Rule("bad.example", "/good/", True),
    url_filter.Rule("fine.example", "/", True),
]


def judged(spark, rows, links=None):
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("host", F.lit(0))
    links = links and spark.createDataFrame(links, "url string, target string")
    return {r.page_id: r for r in url_filter.judge_pages(pages, RULES, links).collect()}


def test_longest_rule_wins_on_hosts_and_subdomains(spark):
    rows = [
        (1, "http://BAD.example/x?y#z", None),
        (2, "http://a.bad.example/good/1", None),
        (3, "http://notbad.example/", None),
        (4, "bad.example/", None),
        (5, None, None),
        (6, "http://bad.example", None),
        (7, "x://u?v://bad.example/", None),
    ]
    found = judged(spark, rows)
    assert [(r.host, r.path, r.rule, r.verdict) for _, r in sorted(found.items())] == [
        ("bad.example", "/x", "bad.example/", "block"),
        ("a.bad.example", "/good/1", "bad.example/good/", "allow"),
        ("notbad.example", "/", None, "allow"),
        ("", "", None, "allow"),
        ("", "", None, "allow"),
        ("bad.example", "", None, "allow"),
        ("u", "", None, "allow"),
    ]


def test_blocks_reach_aliases_and_an_allowed_alias_comes_first(spark):
    rows = [
        (1, "http://www.one.example/a.html?q", '<link href="http://two.example/b" rel=canonical>'),
        (2, "https://two.example/b/", """<meta http-equiv="refresh" content="0; url='http://bad.example/c'">"""),
        (3, "http://three.example/", "<LINK REL='canonical' HREF='/d'>"),
        (4, "http://three.example/d", None),
        (5, "http://m.one.example/a#part", None),
        (6, "http://mixed.example/1", None),
        (7, "http://bad.example/2", None),
    ]
    links = None
    found = {i: r.verdict for i, r in judged(spark, rows, links).items()}
    assert found == {1: "block", 2: "block", 3: "allow", 4: "allow", 5: "block", 6: "allow", 7: "block"}
    links = [("http://mixed.example/1", "http://bad.example/2"), ("http://fine.example/3", "http://mixed.example/1"), (None, "http://x.example/")]
    found = judged(spark, rows, links)
    assert (found[6].verdict, found[7].verdict) == ("allow", "block")


def test_repeated_rows_and_no_pages(spark):
    pages = spark.createDataFrame([(1, "http://bad.example/", "")] * 3 + [(None, "http://a.example/", "")], "page_id long, url string, html string")
    assert sorted(r.verdict for r in url_filter.judge_pages(pages, RULES).collect()) == ["allow", "block", "block", "block"]
    assert url_filter.judge_pages(pages.limit(0), RULES).count() == 0


def test_relative_targets_are_resolved_against_the_page(spark):
    page = "https://a.example/x/y.html?n=1"
    wanted = {
        "z.html": "https://a.example/x/z.html",
        "../z?u=http://b.example/": "https://a.example/z?u=http://b.example/",
        "./": "https://a.example/x/",
        "/z": "https://a.example/z",
        "//b.example/z": "https://b.example/z",
        "?n=2&amp;m=3": "https://a.example/x/y.html?n=2&m=3",
        "http://b.example/../z": "http://b.example/../z",
    }
    rows = [(page, f'<link rel="canonical" href="{target}">') for target in wanted]
    found = url_filter.page_links(spark.createDataFrame(rows, "url string, html string")).collect()
    assert sorted(r.target for r in found) == sorted(wanted.values())
    assert judged(spark, [(1, "http://a.example", '<link rel="canonical" href="//bad.example/x">')])[1].verdict == "block"


def test_pages_named_in_the_query_are_not_aliases(spark):
    to_blocked = '<meta http-equiv="refresh" content="0; url=http://bad.example/c">'
    rows = [
        (1, "http://a.example/view?id=1", to_blocked),
        (2, "http://a.example/view?id=2", None),
        (3, "http://a.example/view?utm_source=x&id=1", None),
        (4, "http://a.example/view", None),
    ]
    assert {i: r.verdict for i, r in judged(spark, rows).items()} == {1: "block", 2: "allow", 3: "block", 4: "allow"}


def test_a_short_first_label_is_dropped_only_from_longer_names(spark):
    hosts = spark.createDataFrame([(h,) for h in ("www.a.example", "m.a.example", "m.example", "www.com")], "host string")
    found = hosts.select("host", url_filter.address_of(F.col("host"), F.lit("/x"), F.lit("")).alias("address")).collect()
    assert dict(found) == {"www.a.example": "a.example/x", "m.a.example": "a.example/x", "m.example": "m.example/x", "www.com": "www.com/x"}
