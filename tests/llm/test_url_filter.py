import itertools
import math

from storelens.llm.url_filter import best_cut, judge_pages, judge_urls


def test_best_cut_equals_all_cuts():
    words = {"free": 5, "casino": 4, "bonus": 4, "on": 9, "us": 9, "cas": 1, "in": 9, "o": 2, "e": 1}
    total = sum(words.values())
    for name in ["freecasinobonus", "bonus", "xonx", "inonus", ""]:
        known = [(i, j, math.log(words[name[i:j]] / total)) for i in range(len(name)) for j in range(i + 1, len(name) + 1) if name[i:j] in words]
        score = lambda cut: sum(next((p for i, j, p in known if (i, j) == c), -20.0 if c[1] - c[0] == 1 else -math.inf) for c in cut)
        places = range(1, len(name))
        cuts = [list(itertools.pairwise([0, *inner, len(name)])) for n in range(len(name)) for inner in itertools.combinations(places, n)]
        assert math.isclose(score(best_cut(len(name), known, -20.0)), max(map(score, cuts), default=0))


def test_rules_model_and_odd_urls(spark):
    urls = [
        "http://A.Example.com/en/1?x", "https://www.example.com/en/2", "http://x.com/de/", "http://x.com", "ftp://b.net/es/3#t", "http://net/fr/", "http://bnet/fr/x",
        None, "no scheme", "http://", "http://h?q=/a", *[f"http://cheappills{i % 7}.net/es/{i}" for i in range(40)],
        *[f"http://daily-news.site{i % 5}.com/de/{i}" for i in range(40)], "http://cheappills.org/es/9", "http://daily.news.org/de/5",
        "http://" + "x" * 5000 + ".org/", "http://ünï.org/é",
    ]
    pages = spark.createDataFrame([(k, u, "z", 0) for k, u in enumerate(urls)], "page_id long, url string, host string, shape int")
    counts = spark.createDataFrame([(w, -3.0) for w in ("cheap", "pills", "daily", "news", "site")], "word string, logp double")
    rows = {urls[r.page_id]: r for r in judge_urls(pages, counts).collect()}
    assert len(rows) == len(set(urls))
    expected = {
        urls[0]: ("a.example.com", "/en/1", "example.com/en/", "block"), urls[1]: ("www.example.com", "/en/2", "www.example.com/en/", "allow"),
        urls[2]: ("x.com", "/de/", "com/", "allow"), urls[4]: ("b.net", "/es/3", "net/es/", "block"), urls[5]: ("net", "/fr/", "net/fr/", "block"),
        "http://cheappills.org/es/9": ("cheappills.org", "/es/9", None, "block"), "http://daily.news.org/de/5": ("daily.news.org", "/de/5", None, "allow"),
    }
    for url, row in expected.items():
        assert (rows[url].host, rows[url].path, rows[url].rule, rows[url].verdict) == row
    assert {(rows[u].host, rows[u].path, rows[u].rule) for u in (None, "no scheme", "http://")} == {("", "", None)}
    assert (rows["http://x.com"].rule, rows["http://bnet/fr/x"].rule, rows["http://h?q=/a"].host) == (None, None, "h")
    assert judge_urls(pages.limit(0), counts).collect() == []


def test_pages(spark, sf_small):
    rows = judge_pages(spark, sf_small).collect()
    assert len(rows) == 50 and {r.verdict for r in rows} == {"allow", "block"}
