"""Main text of pages: known layouts, odd markup, and the page model against an enumeration of all its states."""

from itertools import product

import numpy as np
import pytest

from shelfgraph.llm import main_text
from shelfgraph.llm.main_text import BOTH, LABEL, MAIN, Forest, PageTree, TreeModel

ARTICLE = ("<h1>Old mills</h1><p>Most mills stand by a brook, but some were driven by the wind.</p>"
           "<p>Few of them still turn &amp; grind&nbsp;flour.</p>")
TEXT = "Old mills\nMost mills stand by a brook, but some were driven by the wind.\nFew of them still turn & grind flour."


@pytest.fixture(scope="module")
def model():
    return TreeModel(main_text.varied_pages(main_text.labelled_pages()))


@pytest.mark.parametrize("page", [
    "<html><body><nav><ul><li><a href='/'>Home</a></li></ul></nav><article>{}</article><footer>&copy; Mills and more.</footer></body></html>",
    "<body><div class='ad'>New boots for wet days.</div><article>{}<script>var p = '<p>';</script></article>"
    "<section class='comments'><p>My family had a mill too, and I remember the noise at night.</p></section>",
    "<aside><p>Sign up for our letter.</p></aside><main>{}</main><form><p>What do you think about this page?</p><input></form>",
    "<div class='cookie-banner'><p>We store a few bytes.</p></div><article>{}<!-- </article> --></article><style>p {{ top: 0 }}</style>",
])
def test_layouts(model, page):
    assert model.main_texts([page.format(ARTICLE)]) == [TEXT]


def test_unclosed_and_broken_markup(model):
    page = "<nav><a href='/'>Home</a></nav><article><h1>Old\n mills</h1><p><b>One<br>two.<p>Three</i> mills stand by</div> <a href=x>the</a> brook."
    assert model.main_texts([page]) == ["Old mills\nOne two.\nThree mills stand by the brook."]
    assert model.main_texts([None, "", "<", "<!-- never ends", "<p></p>"])[:2] == ["", ""]
    deep = "<div>" * 3000 + ARTICLE
    assert len(PageTree(deep).parents) == 3000 + 1 + 3 * 2
    assert len(model.main_texts([deep, page])) == 2


def test_each_page_is_learnt_from_the_others():
    """Most blocks of a page are told apart by a model that never saw the page."""
    pages = main_text.labelled_pages()
    right = total = 0
    for i, page in enumerate(pages):
        found = set(TreeModel(main_text.varied_pages(pages[:i] + pages[i + 1 :], copies=4)).main_texts([page])[0].split("\n"))
        tree = PageTree(page)
        blocks = [(text, label == MAIN) for text, label in zip(tree.texts, tree.labels, strict=True) if text]
        right += sum((text in found) == is_main for text, is_main in blocks)
        total += len(blocks)
    assert right / total > 0.8


def test_messages_give_exact_probabilities():
    pages = [PageTree("<div class=a><p>One two.</p><ul><li>x</li></ul></div>"), PageTree("<p>Three</p>four")]
    known = {f: i for i, f in enumerate(sorted({f for p in pages for node in p.features for f in node}))}
    chance = np.random.default_rng(2)
    weights, steps = chance.normal(size=(len(known), 3)), chance.normal(size=(3, 3))
    forest = Forest(pages, known)
    found = np.empty((len(forest.order), 3))
    found[forest.order] = np.exp(forest.marginals(weights, steps)[0])
    start = 0
    for page in pages:
        n = len(page.parents)
        total = np.zeros((n, 3))
        for states in product(range(3), repeat=n):
            if any(text and s == BOTH for text, s in zip(page.texts, states, strict=True)):
                continue
            score = sum(weights[known[f], s] for s, own in zip(states, page.features, strict=True) for f in own)
            score += sum(steps[states[page.parents[i]], states[i]] for i in range(1, n))
            total[np.arange(n), states] += np.exp(score)
        assert np.allclose(found[start : start + n], total / total.sum(axis=1, keepdims=True), atol=1e-9)
        start += n


def test_rows(spark, model):
    page = f"<article>{ARTICLE}</article>"
    pages = spark.createDataFrame([(1, "u", page, "x"), (1, "u", page, "x"), (2, None, None, None), (None, "v", "", "y")],
                                  "page_id long, url string, html string, text string")
    found = main_text.main_texts(pages, model)
    assert found.columns == ["page_id", "url", "text", "n_chars"]
    assert [tuple(r) for r in found.collect()] == [(1, "u", TEXT, len(TEXT))] * 2 + [(2, None, "", 0), (None, "v", "", 0)]
    assert main_text.main_texts(pages.limit(0), model).count() == 0
    assert LABEL not in TEXT
