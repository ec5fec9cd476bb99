from docfacts.llm import urls

PAGES = "page_id bigint, url string, html string, host string"


def verdicts(spark, rows):
    pages = spark.createDataFrame([(i, u, h, "extra") for i, (u, h) in enumerate(rows)], PAGES)
    return [(r.host, r.path, r.rule, r.verdict) for r in urls.judge(pages, urls.RULES).orderBy("page_id").collect()]


def test_longest_rule_wins_and_covers_subdomains(spark):
    got = verdicts(spark, [
        ("http://a.NET/x?y", None), ("https://www.example.net/en/1#top", ""), ("http://example.net/fr/", None),
        ("http://notexample.com/de/1", None), ("x://example.com/de/", None), ("http://a.org/fr", None),
        ("http://net", None), (None, None), ("no address", None), ("http://org/fr/?://b.net/", None)])
    assert got == [
        ("a.net", "/x", "net/", "block"), ("www.example.net", "/en/1", "example.net/en/", "allow"),
        ("example.net", "/fr/", "net/", "block"), ("notexample.com", "/de/1", None, "allow"),
        ("example.com", "/de/", "example.com/de/", "block"), ("a.org", "/fr", None, "allow"),
        ("net", "", None, "allow"), ("", "", None, "allow"), ("", "", None, "allow"), ("org", "/fr/", "org/fr/", "allow")]


def test_links_carry_blocks_to_aliases(spark):
    canonical = '<link rel="canonical" href="{}">'.format
    refresh = '<meta http-equiv="refresh" content="0; url={}">'.format
    got = verdicts(spark, [
        ("http://a.com/1", refresh("http://b.com/2")), ("http://b.com/2", canonical("https://c.net/x")),
        ("https://a.com/1?utm_source=feed#top", None), ("http://d.com/", None),
        ("http://e.com/q", canonical("http://f.net/")), ("http://org/fr/e", canonical("http://e.com/q")),
        ("http://g.com/a/b", canonical("c")), ("http://g.com/a/c", canonical("//h.net/x"))])
    assert [v[3] for v in got] == ["block", "block", "block", "allow", "allow", "allow", "block", "block"]


def test_empty_and_repeated_pages(spark):
    assert verdicts(spark, []) == []
    assert len(verdicts(spark, [("http://a.net/", None)] * 3)) == 3
