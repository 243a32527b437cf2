"""Main text of web pages, chosen by boosted trees over the page's elements.

The page is parsed into its block elements.  Trees judge every element with
text by the density of its subtree, its attribute tokens and those around it,
depth, position and siblings.  A decoder then labels the tree as a whole: a
subtree is kept, dropped or, at a price, divided among its children, so no
element contradicts the choice made for the element around it.
"""

from __future__ import annotations

import math
import random
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retcast.llm.forests import boosted_trees, tree_values

INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark meter q rp rt "
             "ruby s samp small span strike strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
UNREAD = set("script style noscript template head title svg math iframe object canvas select textarea button".split())
# An element of the first kind ends open elements of the second kind inside the nearest holder.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
        "th": {"td", "th"}}
HOLDERS = {"ul", "ol", "dl", "table", "body"}

NOISE = re.compile(r"(^|[^a-z])(ad|ads|advert\w*|aside|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|"
                   r"form|gdpr|header|masthead|menu|modal|nav\w*|newsletter|notice|popup|promo\w*|recommend\w*|related|"
                   r"replies|reply|share|sharing|sidebar|signup|social|sponsor\w*|subscribe|tags|toolbar|widget)"
                   r"([^a-z]|$)")
CONTENT = re.compile(r"(^|[^a-z])(article\w*|body-text|content|entry|main|post|story|text)([^a-z]|$)")

# Cost of dividing a subtree instead of keeping or dropping it as a whole.
DIVIDE = 1.0
TRAINING_PAGES = 500


@dataclass
class Element:
    parent: int
    tag: str
    depth: int
    noise: bool  # by its own name
    content: int
    marked: int  # training pages say 1 (main text) or 0; -1 elsewhere
    place: int = 0
    children: list[int] = field(default_factory=list)
    chars: int = 0
    link_chars: int = 0
    blocks: int = 0
    stops: int = 0


class PageParser(HTMLParser):
    """Block elements of a page and the texts directly inside them.

    Only training pages are ``labelled``; elsewhere ``data-main`` means nothing.
    """

    def __init__(self, labelled: bool = False):
        super().__init__(convert_charrefs=True)
        self.labelled = labelled
        self.elements = [Element(-1, "page", 0, 0, 0, -1)]
        self.open = [0]
        self.texts: list[tuple[int, str]] = []
        self.parts: list[str] = []
        self.links = self.unread = self.link_chars = 0

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            element = self.elements[self.open[-1]]
            element.chars += len(text)
            element.link_chars += min(self.link_chars, len(text))
            element.blocks += 1
            element.stops += len(re.findall(r"[.!?,;:](?:\s|$)", text))
            self.texts.append((self.open[-1], text))
        self.parts, self.link_chars = [], 0

    def close_down_to(self, at: int) -> None:
        self.end_block()
        del self.open[at:]

    def handle_starttag(self, tag, attrs):
        if tag in UNREAD:
            self.unread += 1
            return
        if self.unread and tag != "body":
            return
        self.unread = 0
        if tag in INLINE:
            self.links += tag == "a"
            if tag == "br":
                self.parts.append(" ")
            return
        self.end_block()
        tags = [self.elements[i].tag for i in self.open]
        if "p" in tags:
            self.close_down_to(tags.index("p"))
        elif tag in ENDS:
            for at in range(len(tags) - 1, 0, -1):
                if tags[at] in HOLDERS:
                    break
                if tags[at] in ENDS[tag]:
                    self.close_down_to(at)
        if tag in VOID:
            return
        values = {k: (v or "") for k, v in attrs}
        above = self.elements[self.open[-1]]
        # The header of an article holds its headline, not the site's.
        kind = "" if tag == "header" and above.content else tag
        words = f"{kind} {values.get('class', '')} {values.get('id', '')} {values.get('role', '')}".lower()
        hidden = "hidden" in values or re.search(r"display\s*:\s*none", values.get("style", "")) is not None
        marked = int(values.get("data-main", above.marked)) if self.labelled else -1
        self.elements.append(Element(
            self.open[-1], tag, above.depth + 1, hidden or NOISE.search(words) is not None,
            above.content + (CONTENT.search(words) is not None), marked, len(above.children)))
        above.children.append(len(self.elements) - 1)
        self.open.append(len(self.elements) - 1)

    def handle_endtag(self, tag):
        if tag in UNREAD:
            self.unread = max(0, self.unread - 1)
        elif tag == "a":
            self.links = max(0, self.links - 1)
        elif tag not in INLINE and not self.unread:
            for at in range(len(self.open) - 1, 0, -1):
                if self.elements[self.open[at]].tag == tag:
                    self.close_down_to(at)
                    break

    def handle_data(self, data):
        if not self.unread:
            self.parts.append(data)
            if self.links:
                self.link_chars += len(data.strip())


def parse_page(html: str, labelled: bool = False) -> PageParser:
    parser = PageParser(labelled)
    parser.feed(html)
    parser.close()
    parser.end_block()
    return parser


def noise_around(elements: list[Element], chars: np.ndarray) -> list[int]:
    """How many elements from the page down to each one are named like menus, comments or other noise.

    The frame of a page may have such a name too (``<body class="no-sidebar">``,
    a form around everything).  So no name counts on ``html``, ``body`` and
    ``main``, nor on an element with most of the page's text and its headline.
    """
    headlines = np.array([e.tag in ("h1", "main") for e in elements], int)
    for i in range(len(elements) - 1, 0, -1):
        headlines[elements[i].parent] += headlines[i]
    noise = [0] * len(elements)
    for i, e in enumerate(elements[1:], 1):
        frame = e.tag in ("html", "body", "main") or (headlines[i] > 0 and 2 * chars[i] > chars[0])
        noise[i] = noise[e.parent] + (e.noise and not frame)
    return noise


def element_features(page: PageParser) -> np.ndarray:
    """One row of features per element."""
    elements = page.elements
    n = len(elements)
    total = np.array([[e.chars, e.link_chars, e.blocks, e.stops, 1] for e in elements], float)
    for i in range(n - 1, 0, -1):  # children follow their parent
        total[elements[i].parent] += total[i]
    noise = noise_around(elements, total[:, 0])
    rows = []
    for i, e in enumerate(elements):
        above = elements[max(0, e.parent)]
        chars, links, blocks, stops, size = total[i]
        around = total[max(0, e.parent)]
        rows.append([
            math.log1p(chars), links / max(1, chars), chars / max(1, blocks), chars / size, stops / max(1, blocks),
            math.log1p(around[0]), around[1] / max(1, around[0]), around[0] / around[4],
            e.depth, i / n, len(above.children), e.place,
            sum(elements[c].tag == e.tag for c in above.children[:50]) / max(1, min(50, len(above.children))),
            noise[i], e.content, e.tag in ("p", "blockquote", "pre"), e.tag in ("li", "dd", "dt"),
            e.tag in ("h1", "h2", "h3", "h4", "h5", "h6")])
    return np.array(rows, float)


def decode(page: PageParser, odds: np.ndarray) -> np.ndarray:
    """Which elements' own texts are kept; ``odds`` are log odds of main text."""
    elements = page.elements
    own = np.where([e.blocks > 0 for e in elements], np.clip(odds, -4, 4), 0.0)
    # Gain over dropping everything: keep is the sum, divided the best of the parts.
    keep, divided = own.copy(), np.maximum(own, 0.0)
    for i in range(len(elements) - 1, 0, -1):
        keep[elements[i].parent] += keep[i]
        divided[elements[i].parent] += max(0.0, keep[i], divided[i] - DIVIDE * bool(elements[i].children))
    kept = np.zeros(len(elements), bool)
    state = [None] * len(elements)  # True and False hold for the whole subtree, None is open
    for i, e in enumerate(elements):
        if i and state[e.parent] is not None:
            state[i] = state[e.parent]
        elif divided[i] - DIVIDE * bool(e.children) <= max(0.0, keep[i]) or not e.children:
            state[i] = bool(keep[i] > 0)
        kept[i] = own[i] > 0 if state[i] is None else state[i]
    return kept


def training_page(rng: random.Random) -> str:
    """A made-up page whose ``data-main`` attributes say what its main text is."""
    def words(low: int, high: int) -> str:
        text = " ".join("".join(rng.choice("aeioulnrst") for _ in range(rng.randint(2, 9)))
                        for _ in range(rng.randint(low, high)))
        return text.capitalize() + rng.choice([".", ".", ".", ""])

    def links(n: int) -> str:
        return "<ul>" + "".join(f'<li><a href="/">{words(1, 3)}</a></li>' for _ in range(n)) + "</ul>"

    def noise(*names: str) -> str:
        name = rng.choice(names)
        start, end = (f"<{name}", f"</{name}>") if name in ("nav", "header", "footer", "aside", "form") else (
            f'<div {rng.choice(["class", "id"])}="{name}"', "</div>")
        inside = rng.choice([lambda: words(1, 15), lambda: words(10, 60), lambda: links(rng.randint(2, 9)),
                             lambda: "".join(f"<p>{words(2, 50)}</p>" for _ in range(rng.randint(1, 5)))])()
        return f'{start} data-main="0">{inside}{end}'

    def paragraph() -> str:
        kind = rng.random()
        text = words(1, 6) if rng.random() < 0.2 else words(5, 90)
        if kind < 0.65:
            return f"<p>{text}</p>"
        if kind < 0.8:
            return f"<p><b>{text}<br>"
        if kind < 0.9:
            return "<ul>" + "".join(f"<li>{words(2, 15)}</li>" for _ in range(rng.randint(2, 5))) + "</ul>"
        return rng.choice([f"<h2>{words(1, 6)}</h2>", f"<blockquote>{text}</blockquote>", f"<div>{text}</div>"])

    inner = [paragraph() for _ in range(rng.choice([0, 1, 1, 2, 3, 5, 8, 12]))]
    if rng.random() < 0.4:
        inner.insert(rng.randint(0, len(inner)), noise("ad", "share", "related", "newsletter", "promo", "form", "aside"))
    tag, attribute = rng.choice([("article", ""), ("article", ""), ("main", ""), ("div", 'class="content"'),
                                 ("div", 'id="main"'), ("div", 'class="post-body entry"'), ("div", 'class="story"')])
    main = f'<{tag} {attribute} data-main="1"><h1>{words(1, 12)}</h1>{"".join(inner)}</{tag}>'
    before = [noise("nav", "menu", "navbar"), noise("header", "masthead"), noise("cookie-notice", "consent"), noise("ad", "banner")]
    after = [noise("sidebar", "aside", "widget"), noise("comments", "comment-list", "replies"), noise("related", "recommended"),
             noise("footer", "site-footer")]
    page = "".join(x for x in before if rng.random() < 0.6) + main + "".join(x for x in after if rng.random() < 0.6)
    return f"<html><body>{page if rng.random() < 0.6 else f'<div>{page}</div>'}</body></html>"


def fit_element_trees(spark: SparkSession, n_pages: int = TRAINING_PAGES, seed: int = 11) -> list:
    """Boosted trees fitted on the elements of ``n_pages`` made-up pages."""
    rng = random.Random(seed)
    rows = []
    for _ in range(n_pages):
        page = parse_page(training_page(rng), labelled=True)
        rows += [(float(e.marked), x.tolist()) for e, x in zip(page.elements, element_features(page))
                 if e.blocks and e.marked >= 0]
    train = spark.createDataFrame(rows, "label double, x array<double>").coalesce(2).select(
        "label", array_to_vector("x").alias("features")).cache()
    model = GBTClassifier(maxIter=15, maxDepth=4, stepSize=0.3, seed=3).fit(train)
    train.unpersist()
    return boosted_trees(model)


def main_texts(pages: list[str], trees: list) -> list[str]:
    """Main text of each page: kept blocks in page order, an empty line between them."""
    parsed = [parse_page(html) for html in pages]
    features = [element_features(p) for p in parsed]
    rows = np.concatenate(features) if features else np.zeros((0, 1))
    odds = 2 * sum(weight * tree_values(tree, rows) for weight, tree in trees)
    texts, first = [], 0
    for page in parsed:
        kept = decode(page, odds[first:first + len(page.elements)])
        first += len(page.elements)
        texts.append("\n\n".join(text for element, text in page.texts if kept[element]))
    return texts


def extract_pages(pages: DataFrame, html: str = "html", trees: list | None = None) -> DataFrame:
    """``pages`` with ``text``, the main text, in place of ``html``.

    A column named ``text`` in ``pages`` is replaced.  Null, empty and unread
    pages have an empty text; repeated rows stay.
    """
    trees = trees or fit_element_trees(pages.sparkSession)
    passed = [c for c in pages.columns if c not in (html, "text")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 128):
                part = batch.slice(first, 128)
                texts = main_texts([v or "" for v in part.column(len(passed)).to_pylist()], trees)
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], pa.array(texts, pa.string())], [*passed, "text"])

    return pages.select(*passed, html).mapInArrow(
        run, T.StructType([*(pages.schema[c] for c in passed), T.StructField("text", T.StringType())]))
