"""Page and vector operators on small rows. All pages and addresses are made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventfold.llm.html_text import extract_text, main_text
from eventfold.llm.nearest import nearest_neighbours
from eventfold.llm.url_rules import UrlRule, filter_urls

PAGE = """<html><head><title>No</title><style>p{}</style></head><body><header><h1>Site</h1></header><nav><a href=/>Home</a></nav>
<div id="cookie-notice">We use cookies</div><div class="ad">Buy</div><div class="wrap"><div class="post-content"><h2>A &amp; B</h2>
<p>First,  with <b>bold<br>text</p><ul><li>one<li>two</ul><form>Mail</form><p>Second paragraph, with commas, and more.</div>
<div class="sidebar"><p>Popular, today, here</p></div><section class="comments"><p>I, think, so, too</p></section></div><footer>(c)</footer>"""


def test_main_text_leaves_out_what_surrounds_it():
    assert main_text(PAGE) == "A & B\nFirst, with bold text\none\ntwo\nSecond paragraph, with commas, and more."


def test_short_sections_without_an_article_element_are_kept():
    long, short = [f"Long section {i} " + "word " * 60 for i in range(5)], [f"Short section {i} " + "word " * 60 for i in range(2)]
    sections = ["".join(f"<p>{p}</p>" for p in s) for s in (long, short)]
    expected = "\n".join(p.strip() for p in long + short)
    menu = "<div><a href=/a>One</a> <a href=/b>Two</a></div>"
    assert main_text(f"<body>{menu}<div><div>{sections[0]}</div><div>{sections[1]}</div></div>{menu}") == expected
    assert main_text(f"<body>{menu}<section><div>{sections[0]}</div></section><section><div>{sections[1]}</div></section>{menu}") == expected
    assert main_text(f"<body><div>{sections[0]}</div><div>{short[0]}<br>{short[1]}</div>{menu}").split() == expected.split()


@pytest.mark.parametrize("frame", ["<article>{}</article>", "<div>{}</div>", "<div class='page has-sidebar'><div>{}</div></div>"])
def test_names_alone_neither_keep_nor_drop_a_part(frame):
    text = "<p>" + "A long paragraph, with commas, that is clearly the text. " * 5 + "</p>"
    expected = main_text(f"<body>{frame.format(text)}")
    assert expected.startswith("A long paragraph")
    for name in ("main-menu", "entry-footer", "post-navigation", "content-sidebar", "footer-content", "mainMenu", "comments", "post-ad"):
        assert main_text(f"<body>{frame.format(text + f'<div class={name}><p>Not, the, text</p></div>')}") == expected, name
    links = "<div class=related-posts><a href=/1>One more</a> <a href=/2>Another</a></div>"
    assert main_text(f"<body>{frame.format(text + links)}") == expected
    price = main_text(f"<body>{frame.format(text + '<div class=share-price><p>It rose to 7.</p></div>')}")
    assert price == expected + "\nIt rose to 7."


def test_loose_and_short_text_beside_the_best_container_is_kept():
    text = "<div>" + "<p>Some sentences, and more of them, make up the text. They go on.</p>" * 4 + "</div>"
    found = main_text(f"<body>Loose <i>words</i> first{text}<div>Short remark at the end.</div><div><a href=/>Home</a></div>Last words<footer>x</footer>")
    assert found.splitlines()[0] == "Loose words first" and found.splitlines()[-2:] == ["Short remark at the end.", "Last words"]
    assert len(found.splitlines()) == 7
    advert = "<div class=ad>" + "An advert, longer than the text. " * 20 + "</div>"
    assert main_text(f"<body>{advert}<article><p>Is.</p></article><div class=cookie-notice><p>We, use, cookies</p></div>") == "Is."


def test_odd_pages_have_defined_texts(spark):
    pages = {None: "", "": "", "plain": "plain", "<p>a<p>b": "a\nb", "<script>x</script>": "", "<<<": "<<<", "<div>" * 30_000 + "deep": "deep",
             "<p>" + "long " * 50_000: ("long " * 50_000).strip()}
    table = spark.createDataFrame([(i, h, "old") for i, h in enumerate(pages)], "page_id long, html string, text string")
    found = {r.page_id: r.text for r in extract_text(table).collect()}
    assert [found[i] for i in range(len(pages))] == list(pages.values())
    assert extract_text(table.limit(0)).count() == 0


def test_the_longest_fitting_rule_decides(spark):
    rules = [UrlRule("allow", "org/"), UrlRule("block", "example.org/en/1"), UrlRule("block", "example.org/*/private/"), UrlRule("block", "de/")]
    expected = {
        "http://www.Example.ORG/en/12?q#f": ("www.example.org", "/en/12", "example.org/en/1", "block"),
        "https://example.org/en/2": ("example.org", "/en/2", "org/", "allow"),
        "https://badexample.org/en/1": ("badexample.org", "/en/1", "org/", "allow"),
        "https://a.example.org/x/y/private/z": ("a.example.org", "/x/y/private/z", "example.org/*/private/", "block"),
        "http://site.org?x=/": ("site.org", "", None, "allow"),
        "http://x.com/http://y.de/": ("x.com", "/http://y.de/", None, "allow"),
        "no address": ("", "", None, "allow"), None: ("", "", None, "allow")}
    pages = spark.createDataFrame([(u, "old") for u in expected], "url string, rule string")
    assert {r.url: (r.host, r.path, r.rule, r.verdict) for r in filter_urls(pages, rules).collect()} == expected
    assert {r.verdict for r in filter_urls(pages, [], "block").collect()} == {"block"}
    assert filter_urls(pages.limit(0), rules).count() == 0


def test_neighbours_are_found_and_scored_exactly(spark):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(900, 16)) * rng.uniform(0.5, 2, (900, 1))
    vectors[100:200] = vectors[100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [None] * 16), (904, [float("inf")] * 16), (905, [1.0, 2.0]), (906, [])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").repartition(5)
    found = {}
    for r in nearest_neighbours(table, F.col("vec_id") % 20 == 0).collect():
        found.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    assert sorted(found) == list(range(0, 900, 20))
    hits = 0
    for query, near in found.items():
        near.sort()
        scores = (vectors * vectors[query]).sum(axis=1)
        assert [n[0] for n in near] == list(range(1, 21)) and query not in [n[1] for n in near]
        assert np.allclose([n[2] for n in near], scores[[n[1] for n in near]], rtol=1e-12)
        assert [(-n[2], n[1]) for n in near] == sorted((-n[2], n[1]) for n in near)
        order = [i for i in np.lexsort((np.arange(900), -scores)) if i != query][:20]
        hits += len({n[1] for n in near} & set(order))
    assert hits >= 0.9 * 20 * len(found)


def test_few_or_no_vectors_give_what_there_is(spark):
    few = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.5, 0.5]), (2, [-1.0, 0.0])], "vec_id long, embedding array<float>")
    assert [(r.vec_id, r.score) for r in nearest_neighbours(few, F.col("vec_id") == 0).orderBy("rank").collect()] == [(1, 0.5), (2, -1.0)]
    assert nearest_neighbours(few.limit(0), F.lit(True)).count() == 0
