from cardsentry.llm import host_reputation as U
from cardsentry.llm import html_text as P


def test_rules_and_url_parts(spark):
    cases = [("http://a.example.net/en/1?x#y", "a.example.net", "/en/1", "example.net/en/", "allow"),
             ("HTTPS://WWW.Example.COM/de/", "www.example.com", "/de/", "example.com/de/", "block"),
             ("http://notexample.com/de/1", "notexample.com", "/de/1", None, "allow"),
             ("http://b.net", "b.net", "", None, "allow"), ("http://b.net/EN/", "b.net", "/EN/", "net/", "block"),
             ("x://y.org/fr/a://z", "y.org", "/fr/a://z", "org/fr/", "allow"), ("no scheme", "", "", None, "allow"),
             (None, "", "", None, "allow"), ("http://q.org?a/fr/", "q.org", "", None, "allow")]
    pages = spark.createDataFrame([(i, c[0]) for i, c in enumerate(cases)], "page_id long, url string")
    none = spark.createDataFrame([], "page_id long, bad boolean")
    rows = U.judge_urls(pages, none).orderBy("page_id").collect()
    assert [(r.host, r.path, r.rule, r.verdict) for r in rows] == [c[1:] for c in cases]
    assert U.judge_urls(pages.limit(0), none).count() == 0


def test_bad_hosts_are_blocked_and_few_pages_prove_little(spark):
    hosts = [("bad.example.com", 40, 40), ("once.good.com", 1, 1), *[(f"h{i}.good.com", 0, 30) for i in range(20)]]
    rows = {r.host: r for r in U.host_posteriors(spark.createDataFrame(hosts, "host string, bad long, n long")).collect()}
    assert rows["bad.example.com"].bound > U.MAX_BAD_SHARE > rows["once.good.com"].bound
    assert rows["h1.good.com"].rate < rows["once.good.com"].rate < rows["bad.example.com"].rate


ARTICLE = ("<html><head><title>T</title><style>p{}</style></head><body><header>Site</header><nav><ul><li>Menu</ul></nav>"
           "<div class='ad'>Buy</div><article><h1>Head &amp; <i>line</i></h1><p><b>One\n two<br>three<p>Four &lt;5<form>f</form>"
           "<script>var t='</p>';</script><ul><li>a<li>b</ul><section id=comments><p>Nice</p></section></article>"
           "<aside>Side</aside><footer>&copy;</footer>")


def test_marked_article():
    assert P.page_lines(ARTICLE) == (["Head & line", "One two three", "Four <5", "a", "b"], True)
    assert P.page_lines(None) == ([], False)
    assert P.page_lines("<article><p>cut &am") == (["cut &am"], True)


def brute_common(a, b):
    table = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i, x in enumerate(a):
        for j, y in enumerate(b):
            table[i + 1][j + 1] = table[i][j] + 1 if x == y else max(table[i][j + 1], table[i + 1][j])
    return table[-1][-1]


def test_shared_lines_are_a_longest_common_subsequence():
    import random
    rng = random.Random(1)
    for _ in range(200):
        a, b = ([rng.randrange(6) for _ in range(rng.randrange(15))] for _ in range(2))
        common = [a[i] for i in P.shared_lines(a, b)]
        rest = iter(b)
        assert len(common) == brute_common(a, b) and all(x in rest for x in common)


def test_unmarked_pages_lose_what_they_share_with_their_neighbour(spark):
    def page(*own):
        return "".join(f"<div>{x}</div>" for x in ("Home", "About us", *own, "All the best"))
    rows = [(0, "http://h.com/a/1", page("First", "text")), (1, "http://h.com/a/2", page("Second")),
            (2, "http://h.com/a/2?copy", page("Second")), (3, "http://other.com/", page("Alone")),
            (4, None, None), (5, "http://h.com/b", ARTICLE), (5, "http://h.com/b", ARTICLE)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = sorted((r.page_id, r.text) for r in P.main_text_report(pages).collect())
    article = "Head & line\nOne two three\nFour <5\na\nb"
    assert got == [(0, "First\ntext"), (1, "Second"), (2, "Second"), (3, "Home\nAbout us\nAlone\nAll the best"), (4, ""),
                   (5, article), (5, article)]
    assert P.main_text_report(pages.limit(0)).count() == 0


def test_lines_around_a_marked_article_are_compared_with_the_neighbour_too(spark):
    def page(own, article):
        return f"<div>Home</div><div>{own}</div><article><p>Same start<p>{article}</article><div>All the best</div>"
    rows = [(0, "http://h.com/a/1", page("A summary", "One")), (1, "http://h.com/a/2", page("Another", "Two"))]
    got = {r.page_id: r.text for r in P.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {0: "A summary\nSame start\nOne", 1: "Another\nSame start\nTwo"}
