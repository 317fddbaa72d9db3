"""Main text of web pages: exact probabilities, held-out layouts, and odd pages."""

from __future__ import annotations

import itertools

import numpy as np
import pytest

from aevigil.llm.main_text import MainTextModel, Trees, extract_main_text, main_texts, pass_messages, sigmoid
from aevigil.llm.page_layouts import labelled_pages
from aevigil.llm.page_trees import PageParser


@pytest.fixture(scope="module")
def model():
    return MainTextModel.fit(labelled_pages())


def test_messages_give_the_probabilities_of_all_labellings():
    parents = np.array([0, 0, 0, 1, 1, 4, 6, 6])
    levels = [np.array(x) for x in ([0, 6], [1, 2, 7], [3, 4], [5])]
    rng = np.random.default_rng(3)
    own, pair = rng.normal(size=8), rng.normal(size=(2, 2))
    total, main = 0.0, np.zeros(8)
    for labels in itertools.product((0, 1), repeat=8):
        y = np.array(labels)
        weight = np.exp(own @ y + sum(pair[y[parents[i]], y[i]] for i in range(8) if parents[i] != i))
        total, main = total + weight, main + weight * y
    found = sigmoid(pass_messages(own, pair, Trees(parents, levels, np.zeros((8, 4), int)))[0])
    assert np.allclose(found, main / total)


def test_held_out_layouts(model):
    parser = PageParser()
    for html in labelled_pages(300, seed=99):
        parser.add_page(html)
    chosen = model.odds(parser, Trees.of(parser)) > 0
    right = [chosen[block] == bool(parser.labels[block]) for block, _, _ in parser.texts]
    assert np.mean(right) > 0.98


# Pages made up for the tests, with the text expected of each.
PAGES = [
    (None, ""),
    ("", ""),
    ("<nav><a href='/'>Home</a></nav>", ""),
    (
        "<html><body><header><a href='/'>Site</a></header><div class='cookie-notice'><p>We use cookies on this site.</p></div>"
        "<article><h1>A &amp; B</h1><p>One\n <b>two</b>&nbsp;three<p>F<i>ou</i>r<br>five</p><script>var x='<p>no</p>';</script>"
        "<div class='advert'>Buy now</div><ul><li>Six<li>Seven</ul><form><label>Name</label><input></form></article>"
        "<section id='comments'><div class='comment'><p>Great article, thanks a lot for it.</p></div></section>"
        "<aside class='sidebar'><p>Other things that you may like to read here.</p></aside><footer>&copy; Site</footer></body></html>",
        "A & B One two three Four five Six Seven",
    ),
    ("<article><p>Never closed <b>at all &lt;", "Never closed at all <"),
    ("<article>" + "<div>" * 3000 + "Deep text", "Deep text"),
    ("<main><p>" + "long text " * 100_000 + "</p></main><footer>end</footer>", ("long text " * 100_000).strip()),
]


def test_made_up_pages(spark, model):
    rows = [(i, html, "kept", "x") for i, (html, _) in enumerate(PAGES)]
    pages = spark.createDataFrame(rows, "k long, html string, _text string, text string").repartition(3)
    found = extract_main_text(pages, "html", ["k", "_text"], model).collect()
    assert {r.k: r.text for r in found} == {i: text for i, (_, text) in enumerate(PAGES)}
    assert {r["_text"] for r in found} == {"kept"} and len(found) == len(PAGES)
    assert extract_main_text(pages.limit(0), "html", ["k"], model).collect() == []


def test_batches_do_not_matter(model):
    pages = labelled_pages(40, seed=5)
    assert main_texts(model, pages) == [main_texts(model, [p])[0] for p in pages]
