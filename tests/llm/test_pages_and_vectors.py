"""Page text and vector links on small made-up rows."""

from __future__ import annotations

import math
import time

import numpy as np
import pytest

from playerpulse.llm import cells, vector_links
from playerpulse.llm.components import components
from playerpulse.llm.main_text import _best_region, learn_weights, main_text, main_text_column

PAGE = """<!DOCTYPE html><html><head><title>No</title><script>var t="</p>";</script></head><body>
<nav><ul><li><a href="/a">Home</a></li><li><a href="/b">News</a></li></ul></nav><!-- <p>no</p> -->
<div class="cookie-notice">We use cookies <p>ok</div><article><h1>Caf&eacute; &amp; more</h1>
<p>First   <b>par</b>agraph<br>goes on.<p>Second one &lt;here&gt;.<div id="ad-1"><div>Buy</div> now</div>
<form><p>Mail</p></form><p>Third.</p><section class='comments'><article><p>Nice!</p></article></section></article>
<aside>Other</aside><footer>&copy; us</footer></body></html>"""


def test_main_text():
    assert main_text(PAGE) == "Café & more\nFirst paragraph goes on.\nSecond one <here>.\nThird."


@pytest.mark.parametrize("page", [None, "", "   ", "<p></p>", "<nav>a", "<script>x", "<!-- open", "<", "<a href='x"])
def test_pages_without_text(page):
    assert main_text(page).strip("<") in ("", "a href='x")


def test_weights_from_labelled_pages(spark):
    pages = spark.createDataFrame([(1, PAGE), (2, None), (3, ""), (4, PAGE)], "page_id long, html string")
    weights = learn_weights(pages)
    assert weights[""] > 0 > weights["p"] > weights["li"]
    found = {r["page_id"]: r["text"] for r in pages.withColumn("text", main_text_column("html", weights)).collect()}
    assert found == {1: main_text(PAGE), 2: "", 3: "", 4: main_text(PAGE)}
    assert learn_weights(pages.where("false"))[""] > 0


RICH = """<h1>Short title</h1><p><a href="/x">Linked</a> opening.</p><div><div><p>Some words <a href="/y">here</a> and there.</p></div></div>
<ul><li><a href="/1">One</a></li><li>Two</li></ul><table><tr><th>Year</th><td>1999</td></tr></table><p>The <a href="/z">end</a>.</p>"""
RICH_TEXT = "Short title\nLinked opening.\nSome words here and there.\nOne\nTwo\nYear\n1999\nThe end."


def test_articles_with_links_lists_tables_and_nested_parts(spark):
    links = "".join(f'<li><a href="/{i}">Menu {i}</a></li>' for i in range(20))
    page = "<html><body><nav><ul>{0}</ul></nav><div class='ad'><a>Buy</a></div><article><h1>Title {1}</h1><p>Plain text.</p></article><footer><ul>{0}</ul></footer></body></html>"
    pages = spark.createDataFrame([(page.format(links, i),) for i in range(60)], "html string")
    weights = learn_weights(pages)
    assert min(weights[name] for name in ("a", "li", "ul", "div")) >= -1
    assert main_text(f"<body><nav><ul>{links}</ul></nav><article>{RICH}</article><footer>{links}</footer></body>", weights) == RICH_TEXT


@pytest.mark.parametrize(
    "wrapper",
    [
        '<div class="content-sidebar-wrap"><article>{}</article><div class="sidebar">Other</div></div>',
        '<div class="page has-sidebar"><main>{}</main></div>',
        '<form action="/"><nav>Menu</nav><div>{}</div></form>',
        '<div class="page has-sidebar"><div>{}</div><div class="share">Tell</div></div>',
        '<article><form><div class="social-text">{}</div></form></article>',
        '<p>Skip</p><div class="widget">{0}</div><div class="widget"><p>A b</p>{0}</div>',
    ],
)
def test_marked_wrappers_do_not_hide_the_text(wrapper):
    long = RICH.replace("The <a", "More words. " * 50 + "The <a")
    assert RICH_TEXT.replace("The end", "More words. " * 50 + "The end") in main_text(f"<body>{wrapper.format(long)}</body>")


def test_titles_in_headers_of_articles():
    for header in ('<div class="article-header"><h1>Title</h1></div>', "<header><h1>Title</h1></header>"):
        page = f"<body><header>Site</header><article>{header}<p>Some text.</p><div class='share'>Tell</div></article></body>"
        assert main_text(page) == "Title\nSome text."
    assert main_text("<div class='article-header'><h1>Title</h1></div><p>Some text and more.</p>") == "Title\nSome text and more."


def test_components_of_paths_and_stars(spark):
    edges = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (200, 201), (201, 200)]
    found = dict(map(tuple, components(spark.createDataFrame(edges, "a long, b long")).collect()))
    expected = {i: 1 for i in range(1, 41)} | {i: 100 for i in range(100, 160)} | {200: 200, 201: 200}
    assert found == expected
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


@pytest.mark.parametrize("similarity", [0.95, 0.8])
@pytest.mark.parametrize("rows", [10, 10**4, 3 * 10**6, 25 * 10**6, 10**8, 10**10])
def test_pairs_at_the_limit_are_found_in_tables_of_any_size(rows, similarity):
    search = vector_links.calibrate(similarity, rows)
    rng = np.random.default_rng(4)
    one, other = rng.standard_normal((2, 6000, 32))
    one /= np.linalg.norm(one, axis=1, keepdims=True)
    other -= (one * other).sum(axis=1, keepdims=True) * one
    other /= np.linalg.norm(other, axis=1, keepdims=True)
    signs, along = vector_links._places(np.vstack([one, similarity * one + (1 - similarity**2) ** 0.5 * other]), search)
    met = (signs[:6000] == signs[6000:]) & (np.abs(along[:6000] - along[6000:]) <= vector_links.WINDOW)
    assert (met.sum(axis=1) >= search.collisions).mean() >= 0.992


@pytest.mark.parametrize("limit", [vector_links.CELL_LIMIT, 64])
def test_vector_links_match_brute_force(spark, monkeypatch, limit):
    """Crowded cells, which the lower limit makes, are split without counting a
    link twice."""
    monkeypatch.setattr(vector_links, "CELL_LIMIT", limit)
    monkeypatch.setattr(vector_links, "SAMPLE", 4)
    monkeypatch.setattr(cells, "SAMPLE", 4)
    rng = np.random.default_rng(1)
    far = rng.standard_normal((300, 16))
    near = np.repeat(rng.standard_normal((3, 16)), 100, axis=0) + 0.1 * rng.standard_normal((300, 16))
    vectors = np.vstack([far, near, near[:20], 2 * near[20:30]]).astype(np.float32)
    odd = [None, [], [0.0] * 16, [float("nan")] + [1.0] * 15, [None] + [1.0] * 15, [float("inf")] * 16, [1.0] * 3]
    data = [(i, v.tolist(), 1) for i, v in enumerate(vectors)] + [(1000 + i, v, 0) for i, v in enumerate(odd)]
    table = spark.createDataFrame(data, "vec_id long, embedding array<float>, node int")
    found = {r["vec_id"]: r for r in vector_links.near_duplicate_vectors(table).collect()}
    assert len(found) == len(data)
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    n_links = linked.sum(axis=1) - 1
    off = [i for i in range(len(vectors)) if found[i]["n_links"] != n_links[i]]
    assert len(off) <= 0.1 * len(vectors) and all(found[i]["n_links"] <= n_links[i] for i in off)
    component = np.arange(len(vectors))
    for _ in range(10):
        component = np.array([component[row].min() for row in linked])
    assert [found[i]["component_id"] for i in range(len(vectors))] == component.tolist()
    assert all(found[1000 + i]["n_links"] == 0 and found[1000 + i]["kept"] for i in range(len(odd)))
    assert vector_links.near_duplicate_vectors(table.where("vec_id >= 1000 and vec_id < 1006")).count() == 6
    assert vector_links.near_duplicate_vectors(table.where("false")).count() == 0


def test_vectors_of_every_length_are_compared(spark):
    rows = [(1, [1.0, 0.0, 0.0]), (2, [1.0, 0.01, 0.0]), (3, [0.0, 1.0, 0.0]), (4, [2.0, 0.02]), (5, [1.0, 0.0])]
    found = vector_links.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    assert sorted((r["vec_id"], r["n_links"], r["component_id"]) for r in found.collect()) == [(1, 1, 1), (2, 1, 1), (3, 0, 3), (4, 1, 4), (5, 1, 4)]


@pytest.mark.parametrize("rows", [10, 10**5, 10**7, 10**10])
def test_two_collisions_are_asked_for_at_any_size(rows):
    search = vector_links.calibrate(0.95, rows)
    near = (1 - math.acos(0.95) / math.pi) ** search.signs * math.erf(vector_links.WINDOW / math.sqrt(0.1) / math.sqrt(2))
    assert search.collisions >= 2 and vector_links.missed(search.orders, near, search.collisions) <= 0.005


def test_best_region_against_all_regions():
    rng = np.random.default_rng(8)
    weights = {"": 1.0, "p": -0.5, "nav": -4.0}
    for _ in range(300):
        tokens = [(rng.choice(["", "", "p", "nav", "div"]), "word " * rng.integers(1, 5), False, False) for _ in range(rng.integers(0, 15))]
        worth = lambda part: sum(len(t[1].split()) if not t[0] else weights.get(t[0], -0.1) for t in part)
        best = max((worth(tokens[a:b]) for a in range(len(tokens)) for b in range(a, len(tokens) + 1)), default=0)
        score, region = _best_region(tokens, weights)
        assert score == pytest.approx(best) and worth(region) == pytest.approx(best)


def test_many_unclosed_elements_and_very_long_pages():
    start = time.process_time()
    assert main_text("<article>" + "<div><i></b>" * 30_000 + "<p>Text</p></article>") == "Text"
    assert len(main_text("<p>" + "long text " * 300_000)) == 2_999_999
    assert time.process_time() - start < 10
