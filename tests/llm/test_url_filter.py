from urllib.parse import urlsplit

from eventide.llm import url_filter as U

RULES = [("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/")]


def test_rules_and_parts(spark):
    cases = {  # url: host, path, rule
        None: ("", "", None), "": ("", "", None), "example.net/en/": ("", "", None),
        "http://A.Example.NET/en/1?x#y": ("a.example.net", "/en/1", "example.net/en/"),
        "http://example.net/EN/": ("example.net", "/EN/", "net/"), "x://net": ("net", "", None), "x://net/": ("net", "/", "net/"),
        "http://badexample.com/de/": ("badexample.com", "/de/", None), "http://w.example.com/de/a#b": ("w.example.com", "/de/a", "example.com/de/"),
        "h://é.org/fr/": ("é.org", "/fr/", "org/fr/"), "a://b.org?u=://x/": ("b.org", "", None), "://": ("", "", None), "a://b#/c": ("b", "", None),
    }
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(cases)] + [(0, None)], "page_id long, url string").withColumn("host", U.F.lit(1))
    got = U.judged_urls(pages, RULES).collect()
    assert len(got) == len(cases) + 1
    for r in got:
        assert (r["host"], r["path"], r["rule"]) == list(cases.values())[r["page_id"]]
        assert r["verdict"] == (dict((b, a) for a, b in RULES)[r["rule"]] if r["rule"] else "allow")
    assert U.judged_urls(pages.limit(0), RULES).count() == 0


def test_models_tell_unseen_hosts_apart(spark):
    """Made-up hosts: shops under rules, and the same kinds of names without one."""
    good, bad = ["library", "museum", "school", "garden", "archive"], ["cheap-pills", "casino-win", "hot-loans", "free-pills", "win-loans"]
    rows = [f"http://{a}-{b}{chr(97 + i % 26)}{chr(97 + i // 26)}.{tld}/fr/page/{i}" for i in range(60) for names, tld in ((good, "org"), (bad, "net"), (good, "info"), (bad, "info")) for a in names for b in names]
    pages = spark.createDataFrame(list(enumerate(rows)), "page_id long, url string")
    found = [r for r in U.judged_urls(pages, RULES).collect() if r["rule"] is None]
    right = [(r["verdict"] == "block") == any(b in urlsplit("http://" + r["host"]).netloc for b in bad) for r in found]
    assert len(right) == 3000 and sum(right) > 0.95 * len(right)


def test_numbered_pages_of_few_hosts_suffice(spark):
    """Made-up hosts: two under rules and two without one, with many numbered pages each."""
    hosts = ["library.org", "casino-win.net", "library.info", "casino-win.info"]
    pages = spark.createDataFrame([(4 * i + k, f"http://{h}/fr/{i * 37}") for i in range(600) for k, h in enumerate(hosts)], "page_id long, url string")
    found = [r for r in U.judged_urls(pages, RULES).collect() if r["rule"] is None]
    right = [(r["verdict"] == "block") == (r["host"] == "casino-win.info") for r in found]
    assert len(right) == 1200 and sum(right) > 0.95 * len(right)


def test_a_hosts_other_pages_are_judged_by_its_name(spark):
    """Made-up hosts: a rule rejects the German pages of all of them; only some names look unlike those of accepted hosts."""
    towns = [a + b for a in ("ash", "oak", "elm", "bir", "haz") for b in ("ford", "ham", "ton", "wick", "bury", "ley")]
    good = [f"http://{t}.org/fr/{i}" for t in towns for i in range(8)] + [f"http://{t}.example.com/{lang}/{i}" for t in towns[::3] for lang in ("de", "en") for i in range(8)]
    bad = [f"http://{t}.example.com/{lang}/{i}" for t in ("casino-win", "casino-luck", "zip-casino-win") for lang in ("de", "en") for i in range(8)]
    pages = spark.createDataFrame(list(enumerate(good + bad)), "page_id long, url string")
    found = [r for r in U.judged_urls(pages, RULES).collect() if r["rule"] is None]
    right = [(r["verdict"] == "block") == ("casino" in r["host"]) for r in found]
    assert len(right) == 104 and sum(right) > 0.9 * len(right)


def test_no_table_of_urls_is_sent_to_all_tasks(spark):
    pages = spark.createDataFrame([(i, f"http://a{i}.info/{i}") for i in range(20)], "page_id long, url string")
    judged = U.judged_urls(pages, RULES)
    assert len(judged.collect()) == 20
    assert "Broadcast" not in judged._jdf.queryExecution().executedPlan().toString()
