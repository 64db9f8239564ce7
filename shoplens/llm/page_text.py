"""Main text of web pages from a tree-structured model of their elements."""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from dataclasses import dataclass, field
from functools import cache
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from shoplens.llm.common import map_text, strings, table
from shoplens.llm.page_layouts import BARE, LAYOUTS

BLOCKS = frozenset("html body article main section div p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table thead tbody tfoot tr td th caption "
                   "blockquote pre figure figcaption nav header footer aside form fieldset details summary address hr center dialog menu".split())
#: Elements whose content is never text of the page.
SILENT = frozenset("script style template noscript title svg math iframe object textarea select button canvas audio video".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements within which an end tag closes nothing outside.
SCOPES = frozenset("script style template noscript title iframe object textarea select foreignobject".split())
#: Elements that an opening tag closes if they are innermost.
CLOSES = {"li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "tr": {"tr", "td", "th", "p"}, "td": {"td", "th", "p"},
          "th": {"td", "th", "p"}, **{tag: {"p"} for tag in BLOCKS - {"li", "dt", "dd", "tr", "td", "th"}}}
#: Parts of class names, ids and roles, by what they tell of an element.
CUES = {
    "text": "article content post entry story main text body".split(),
    "links": "nav navigation menu breadcrumb breadcrumbs toc pagination pager tags related recent popular".split(),
    "frame": "header footer sidebar side aside widget copyright contentinfo complementary masthead toolbar".split(),
    "advert": "ad ads advert advertisement advertising promo promotion sponsor sponsored banner".split(),
    "notice": "cookie cookies consent notice alert warning popup modal overlay gdpr".split(),
    "reader": "comment comments reply replies respond discussion disqus reviews".split(),
    "action": "share sharing social subscribe newsletter signup login search form".split(),
}
CUE_OF = {word: cue for cue, words in CUES.items() for word in words}
WORDS = re.compile(r"[a-z]+")


@dataclass
class Open:
    """An open tag, its element (-1 where nothing is shown), and the place of the innermost open block up to it."""

    tag: str
    element: int
    block: int


@dataclass
class Element:
    tag: str
    parent: int
    cues: set[str] = field(default_factory=set)
    mark: str = ""
    size: int = 0
    linked: int = 0
    stops: int = 0
    share: float = 0.0


class PageParser(HTMLParser):
    """Reads a page into its block elements and the runs of text in them, in page order.

    ``text`` holds (element, characters); inline markup adds to the run of its block. Hidden and silent
    elements are no part of the page, but end where shown ones would, also without an end tag.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.elements = [Element("page", -1)]
        self.text: list[tuple[int, list[str]]] = []
        self.open = [Open("page", 0, 0)]
        self.counts: list[Counter[str]] = [Counter()]  # open tags of each scope
        self.links = 0
        self.new_run = True

    def push(self, tag: str, element: int = -1) -> None:
        if tag in SCOPES:
            self.counts.append(Counter())
        self.counts[-1][tag] += 1
        self.open.append(Open(tag, element, len(self.open) if tag in BLOCKS or tag in SCOPES or tag == "button" else self.open[-1].block))

    def pop(self) -> Open:
        last = self.open.pop()
        self.counts[-1][last.tag] -= 1
        if last.tag in SCOPES:
            self.counts.pop()
        self.new_run |= last.element >= 0
        return last

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            while self.open[at := self.open[-1].block].tag in CLOSES[tag]:
                while len(self.open) > at:
                    self.pop()
        named = dict(attrs)
        silent = tag in SILENT or (tag not in VOID and ("hidden" in named or "display:none" in (named.get("style") or "").replace(" ", "")))
        if self.open[-1].element < 0:
            if tag not in VOID and (silent or tag in BLOCKS or tag in SCOPES or self.counts[-1][tag]):
                self.push(tag)
        elif silent:
            self.push(tag)
        elif tag == "br":
            self.handle_data(" ")
        elif tag == "a":
            self.links += 1
        elif tag in BLOCKS:
            self.new_run, self.links = True, 0
            if tag in VOID:
                return
            # The names of a whole page tell of its state, such as a closed menu.
            told = () if tag in ("html", "body") else ("class", "id", "role")
            names = WORDS.findall(" ".join(named.get(x) or "" for x in told).lower())
            self.elements.append(Element(tag, self.open[-1].element, {CUE_OF[x] for x in names if x in CUE_OF},
                                         "keep" if "keep" in named else "drop" if "drop" in named else ""))
            self.push(tag, len(self.elements) - 1)

    def handle_endtag(self, tag: str) -> None:
        if self.open[-1].element >= 0:
            if tag == "a":
                self.links = max(0, self.links - 1)
            self.new_run |= tag in BLOCKS
        if self.counts[-1][tag]:
            while self.pop().tag != tag:
                pass

    def handle_data(self, data: str) -> None:
        at = self.open[-1].element
        if at < 0:
            return
        if self.new_run or not self.text:
            self.text.append((at, []))
            self.new_run = False
        self.text[-1][1].append(data)
        element = self.elements[at]
        size = len(data) if not data.isspace() else 0
        element.size += size
        element.linked += size * (self.links > 0)
        element.stops += data.count(". ") + data.count(", ") + data.endswith(".")


def parse(html: str) -> PageParser:
    page = PageParser()
    page.feed(html)
    page.close()
    total = sum(element.size for element in page.elements) or 1
    for element in page.elements:
        element.share = element.size / total
    return page


def features(element: Element) -> dict[str, float]:
    size = math.log1p(element.size)
    return {"any": 1.0, f"tag {element.tag}": 1.0, **{f"cue {cue}": 1.0 for cue in element.cues}, "size": size / 5,
            "links": element.linked / (element.size or 1), "stops": min(element.stops, 20) / (5 + size), "bare": float(not element.size),
            "share": element.share}


@dataclass(frozen=True)
class Model:
    """``weights`` speak for an element being main text; ``pairs`` are log potentials of (parent, child), each 0 or 1."""

    weights: dict[str, float]
    pairs: tuple[float, float, float, float]


def marginals(model: Model, elements: list[Element]) -> tuple[list[float], list[list[float]]]:
    """Each element's probability of being main text, and the joint ones of its parent and it.

    Sum-product messages go from the last element up to the root and then down again; children come
    after their parents in ``elements``.
    """
    p00, p01, p10, p11 = map(math.exp, model.pairs)
    own = [math.exp(max(-30.0, min(30.0, sum(model.weights.get(k, 0.0) * v for k, v in features(e).items())))) for e in elements]
    below, up = own[:], [1.0] * len(elements)  # odds of 1 against 0
    for at in range(len(elements) - 1, 0, -1):
        odds = below[at]
        up[at] = (p10 + p11 * odds) / (p00 + p01 * odds)
        parent = elements[at].parent
        below[parent] = min(1e150, max(1e-150, below[parent] * up[at]))
    full, joint = below[:], [[0.0] * 4 for _ in elements]
    for at in range(1, len(elements)):
        rest = full[elements[at].parent] / up[at]
        joint[at] = [p00, p01 * below[at], p10 * rest, p11 * rest * below[at]]
        total = sum(joint[at])
        joint[at] = [x / total for x in joint[at]]
        full[at] = min(1e150, max(1e-150, below[at] * (p01 + p11 * rest) / (p00 + p10 * rest)))
    return [x / (1 + x) for x in full], joint


def _labels(elements: list[Element]) -> list[int]:
    labels = []
    for element in elements:
        above = labels[element.parent] if labels else 0
        labels.append({"keep": 1, "drop": 0}.get(element.mark, above))
    return labels


def _filled(layout: str, rng: random.Random) -> str:
    def words(low: int, high: int) -> str:
        found = ["".join(rng.choices("aeiounrstlmdk", k=rng.randint(2, 10))) for _ in range(rng.randint(low, high))]
        return " ".join(w + rng.choice(("", "", "", "", "", ",", ".")) for w in found)

    sizes = {"l": (30, 160), "m": (6, 30), "t": (3, 12), "s": (1, 4)}
    return re.sub(r"\{(\w)\}", lambda m: "12 May 2021" if m[1] == "d" else words(*sizes[m[1]]) + "." * (m[1] in "lm"), layout)


@cache
def train(fillings: int = 6, rounds: int = 300) -> Model:
    """Fit the model to the labelled layouts, each filled several times, by gradient steps on the likelihood."""
    rng = random.Random(3)
    pages = []
    for layout in LAYOUTS * fillings:
        pages.append(parse(_filled(layout, rng)).elements)
        pages[-1][0].mark = "keep" if layout in BARE else ""
    names = sorted({name for page in pages for element in page for name in features(element)})
    column = {name: at for at, name in enumerate(names)}
    x, first, second = (np.zeros(len(names) + 4) for _ in range(3))
    for turn in range(1, rounds + 1):
        model = Model(dict(zip(names, x.tolist())), tuple(x[-4:].tolist()))
        gradient = -0.003 * x
        for page in pages:
            labels = _labels(page)
            good, joint = marginals(model, page)
            for at, element in enumerate(page):
                for name, value in features(element).items():
                    gradient[column[name]] += value * (labels[at] - good[at]) / len(pages)
                if at:
                    gradient[-4:] -= np.array(joint[at]) / len(pages)
                    gradient[len(names) + 2 * labels[element.parent] + labels[at]] += 1 / len(pages)
        first, second = 0.9 * first + 0.1 * gradient, 0.99 * second + 0.01 * gradient**2
        x = x + 0.15 * (first / (1 - 0.9**turn)) / (np.sqrt(second / (1 - 0.99**turn)) + 1e-8)
    return Model(dict(zip(names, x.tolist())), tuple(x[-4:].tolist()))


def main_text(model: Model, html: str) -> str:
    """The text of the elements that are more likely main text than not, with single spaces."""
    page = parse(html)
    good, _ = marginals(model, page.elements)
    runs = (" ".join("".join(parts).split()) for at, parts in page.text if good[at] > 0.5)
    return " ".join(filter(None, runs))


def extract_text(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars (code points) of each row of ``pages`` (page_id, url, html).

    A null or empty page, or one without main text, has an empty text. Repeated rows are read each; an
    empty table gives no rows.
    """
    model = train()

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = [main_text(model, x) for x in strings(batch.column("html"))]
        return pa.RecordBatch.from_pydict({"page_id": batch.column("page_id"), "url": batch.column("url"), "text": pa.array(texts, pa.string()),
                                           "n_chars": pa.array(map(len, texts), pa.int64())})

    return map_text(pages.select("page_id", "url", "html"), run,
                    f"page_id {pages.schema['page_id'].dataType.simpleString()}, url string, text string, n_chars long", column="html")


def extract_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    return extract_text(table(spark, folder, "pages"))
