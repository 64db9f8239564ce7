"""Main text of ordinary and odd pages; all pages are made up for the tests."""

from __future__ import annotations

from itertools import product

import numpy as np
import pytest

from shoplens.llm import page_text

SHORT = "The old bridge was closed for repairs in May. Nobody knew how long the work would take, and the town waited."
LONG = SHORT + " Later that year the council met again, and a new plan was drawn up. It cost more, but people liked it."
MENU = "<ul><li><a href=1>Home</a></li><li><a href=2>News</a></li><li><a href=3>About us</a></li></ul>"
ARTICLE = f"<h1>Bridge closed</h1><p>{LONG}</p><p>{SHORT}</p>"
SAID = f"Bridge closed {LONG} {SHORT}"

PAGES = {
    "plain blocks": (f"<body><div>{MENU}</div><div><div>{LONG}</div><div>{SHORT}</div><div>{LONG}</div></div><div>&copy; 2021 Site</div>", f"{LONG} {SHORT} {LONG}"),
    "table": (f"<body><table><tr><td>{MENU}</td><td>{ARTICLE}</td></tr><tr><td colspan=2>&copy; 2020</td></tr></table>", SAID),
    "state of the page": (f"<body class='has-sidebar menu-closed'><div id=main>{ARTICLE}</div></body>", SAID),
    "one paragraph": (f"<p>{SHORT}</p>", SHORT),
    "no markup": (LONG, LONG),
    "text in body": (f"<html><head><title>x</title></head><body>{SHORT}</body></html>", SHORT),
    "links in the article": (f"<body><nav>{MENU}</nav><article>{ARTICLE}<p><a>See the full report</a></p><ul><li><a>Plan of the bridge</a></li><li><a>Cost</a></li>"
                             f"</ul><p>{SHORT}</p></article><footer>Terms</footer>", f"{SAID} See the full report Plan of the bridge Cost {SHORT}"),
    "only a menu": (f"<body><nav>{MENU}</nav><footer>Terms</footer></body>", ""),
}


@pytest.mark.parametrize("name", PAGES)
def test_ordinary_pages(name):
    html, said = PAGES[name]
    assert page_text.main_text(page_text.train(), html) == said


def test_odd_rows(spark):
    schema = "page_id long, url string, html string, text int, n_chars string"
    long = f"<article>{'<p>' + LONG + '</p>'}" * 3_000
    rows = [(1, None, None, 1, "x"), (2, "u", "", None, None), (3, "u", long, 1, "x"), (3, "u", long, 1, "x"), (None, None, f"<p>{SHORT}", None, None)]
    got = page_text.extract_text(spark.createDataFrame(rows, schema)).collect()
    assert sorted((r.page_id or 0, r.n_chars) for r in got) == [(0, len(SHORT)), (1, 0), (2, 0), *[(3, 3_000 * (len(LONG) + 1) - 1)] * 2]
    assert page_text.extract_text(spark.createDataFrame([], schema)).collect() == []


def test_marginals_equal_enumeration():
    model = page_text.train()
    elements = page_text.parse(f"<div class=menu><a>x</a></div><div><p>{SHORT}</p><ul><li>one<li>two, three.</ul></div>").elements
    own = [sum(model.weights.get(k, 0) * v for k, v in page_text.features(e).items()) for e in elements]
    total, good = 0.0, np.zeros(len(elements))
    for labels in product((0, 1), repeat=len(elements)):
        weight = np.exp(np.dot(own, labels) + sum(model.pairs[2 * labels[e.parent] + labels[i]] for i, e in enumerate(elements) if i))
        total += weight
        good += weight * np.array(labels)
    assert page_text.marginals(model, elements)[0] == pytest.approx(good / total)
