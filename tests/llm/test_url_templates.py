"""URL verdicts: rules, and templates learned from the URLs that rules decide."""

from pricelens.llm.jobs import URL_RULES
from pricelens.llm.url_templates import Rule, judge_urls


def judged(spark, urls, rules):
    pages = spark.createDataFrame([(i, u, "x", "y") for i, u in enumerate(urls)], "page_id long, url string, host string, template string")
    rows = judge_urls(pages.repartition(3), rules).collect()
    assert len(rows) == len(urls)
    return [r for r in sorted(rows, key=lambda r: r.page_id)]


def test_hosts_paths_and_the_longest_rule(spark):
    want = {
        "http://Example.ORG/es/1": ("example.org", "/es/1", "example.org/es/", "block"),
        "https://a.example.org/en/17?x=/es/": ("a.example.org", "/en/17", "example.org/en/1", "block"),
        "https://a.example.org/en/2#top": ("a.example.org", "/en/2", "org/", "allow"),
        "https://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "http://x.com/fr/É": ("x.com", "/fr/É", "com/fr/", "allow"),
        "http://x.com/de/": ("x.com", "/de/", "com/de/", "block"),
        "http://x.com/fr": ("x.com", "/fr", None, "allow"),
        "http://ÀB.org": ("Àb.org", "", None, "allow"),
        "http://b.org?q=http://c.org/": ("b.org", "", None, "allow"),
        "a://b://c.org/": ("b:", "//c.org/", None, "allow"),
        "mailto:x@b.org/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = judged(spark, list(want) * 2, URL_RULES)
    assert [(r.host, r.path, r.rule, r.verdict) for r in rows] == list(want.values()) * 2


def test_a_template_learns_from_its_labelled_pages(spark):
    rules = [Rule("shop.net", f"/promo/{i}", "block") for i in range(1, 9)] + [Rule("shop.net", "/news/", "allow")]
    urls = [f"http://shop.net/promo/{i}" for i in range(1000)] + [f"http://shop.net/news/{i}" for i in range(1000)]
    urls += [f"http://shop.net/help/{i}" for i in range(300)] + ["http://other.net/promo/0"]
    rows = judged(spark, urls, rules)
    unruled = {r.path: (r.template, r.verdict) for r in rows if r.rule is None and r.host == "shop.net"}
    assert unruled["/promo/0"] == ("/promo/*", "block") and unruled["/promo/93"][1] == "block"
    assert unruled["/help/5"] == ("/help/*", "allow")
    assert rows[-1].verdict == "allow"


def test_a_rare_blocked_section_does_not_decide_on_its_neighbours(spark):
    urls = [f"http://big.com/de/{i}" for i in range(60)] + [f"http://big.com/fr/{i}" for i in range(5000)]
    urls += [f"http://big.com/s{i % 20}/{i}" for i in range(400)]
    rows = judged(spark, urls, URL_RULES)
    assert {(r.template, r.verdict) for r in rows[:60]} == {("/de/*", "block")}
    assert {(r.template, r.verdict) for r in rows[5060:]} == {("/*/*", "allow")}


def test_templates_recover_the_verdicts_of_hosts_whose_rules_are_hidden(spark):
    hosts = [f"shop{i}.net" for i in range(40)]
    sections = {"promo": "block", "news": "allow", "help": "allow"}
    rules = [Rule(host, f"/{section}/", verdict) for host in hosts for section, verdict in sections.items()]
    urls = [f"http://{host}/{section}/{i}" for i in range(4) for host in hosts for section in sections]
    urls += [f"http://shop0.net/promo/{i}" for i in range(2000)]  # one host has most of the pages
    known = judged(spark, urls, rules)
    found = judged(spark, urls, rules[: 3 * 30])
    hidden = [(a.verdict, b.verdict) for a, b in zip(known, found) if b.rule is None]
    assert len(hidden) == 10 * 12 and all(a == b for a, b in hidden)


def test_one_large_host_does_not_decide_for_all(spark):
    urls = [f"http://big.com/sale/{i}" for i in range(3000)] + [f"http://big.com/news/{i}" for i in range(3000)]
    urls += [f"http://small{i}.net/sale/{i}" for i in range(300)]
    rows = judged(spark, urls, [Rule("big.com", "/sale/", "block"), Rule("big.com", "/news/", "allow")])
    assert {r.verdict for r in rows[6000:]} == {"allow"}


def test_templates_are_as_deep_as_the_rules(spark):
    rules = [Rule("a.net", f"/1/2/3/4/5/{name}/{i}", verdict) for name, verdict in (("x", "block"), ("y", "allow")) for i in range(1, 9)]
    rows = judged(spark, [f"http://a.net/1/2/3/4/5/{name}/{i}" for name in "xy" for i in range(500)], rules)
    assert rows[0].rule is None and rows[500].rule is None
    assert (rows[0].verdict, rows[500].verdict) == ("block", "allow")


def test_no_pages(spark):
    assert judge_urls(spark.createDataFrame([], "page_id long, url string"), URL_RULES).count() == 0
