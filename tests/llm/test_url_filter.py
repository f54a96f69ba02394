from vatio.llm import url_filter

CASES = {
    "http://WWW.Example.com/en/1?x": ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
    "https://shop.example.com/en/1": ("shop.example.com", "/en/1", "example.com/en/", "block"),
    "https://shop.example.com/En/1": ("shop.example.com", "/En/1", "com/", "allow"),
    "https://badexample.com/en/": ("badexample.com", "/en/", "com/", "allow"),
    "http://a.net/fr/#top": ("a.net", "/fr/", "net/fr/", "block"),
    "http://a.com": ("a.com", "", None, None),
    "http://a.net?q=/es/": ("a.net", "", None, None),
    "x://b.org/a://c.com/": ("b.org", "/a://c.com/", None, None),
    "no scheme": ("", "", None, None),
    None: ("", "", None, None),
}


def test_hosts_paths_and_rules(spark):
    urls = list(CASES) * 2
    pages = spark.createDataFrame([(i, u, "h", "v") for i, u in enumerate(urls)], "page_id long, url string, host string, verdict string")
    rows = url_filter.judge_urls(pages).collect()
    assert len(rows) == len(urls)
    for r in rows:
        host, path, rule, verdict = CASES[urls[r["page_id"]]]
        assert (r["host"], r["path"], r["rule"]) == (host, path, rule)
        assert r["verdict"] == (verdict or "allow")


def test_blocked_templates_reach_unlisted_urls(spark):
    """Made-up hosts: most articles of one section are listed as blocked, and
    the unlisted rest of the section goes with them; other sections stay."""
    rules = tuple(url_filter.Rule("block", f"spam.org/ads/{k}") for k in range(1, 10)) + (url_filter.Rule("allow", "spam.org/news/1"),)
    urls = [f"http://spam.org/ads/{n}" for n in range(3_000)] + [f"http://spam.org/news/item-{n}/x" for n in range(500)]
    urls += [f"http://spam.org/news/{n}" for n in range(500)] + [f"http://other.org/ads/{n}" for n in range(100)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    verdicts = {urls[r["page_id"]]: r["verdict"] for r in url_filter.judge_urls(pages, rules).collect()}
    assert verdicts["http://spam.org/ads/0"] == "block"
    assert {verdicts[u] for u in urls if "/ads/" not in u or "other" in u} == {"allow"}


def test_listed_folders_leave_unlisted_ones_alone(spark):
    """A made-up host with two blocked folders and any number of others."""
    for others in (40, 60):
        urls = [f"http://a.net/{folder}/item-{n}" for folder in ("es", "fr") for n in range(60)]
        urls += [f"http://a.net/{chr(0x4E00 + k)}/item-{n}" for k in range(others) for n in range(5)]
        pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
        blocked = {urls[r["page_id"]] for r in url_filter.judge_urls(pages).where("verdict = 'block'").collect()}
        assert blocked == set(urls[:120])


def test_branches_are_compared_on_labelled_urls(spark):
    """Made-up folders: neither has enough listed pages alone, and one is listed in part."""
    rules = (url_filter.Rule("block", "spam.org/ads/1"), url_filter.Rule("block", "spam.org/promo/"))
    urls = [f"http://spam.org/ads/{n}" for n in [*range(100, 160), *range(200, 240)]] + [f"http://spam.org/promo/{n}" for n in range(60)]
    urls += [f"http://spam.org/news/{n}" for n in range(100)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    blocked = {urls[r["page_id"]] for r in url_filter.judge_urls(pages, rules).where("verdict = 'block'").collect()}
    assert blocked == set(urls[:160])


def test_empty_table(spark):
    assert url_filter.judge_urls(spark.createDataFrame([], "page_id long, url string")).count() == 0
