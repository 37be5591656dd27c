"""Extract the main text of web pages from flat text blocks.

A page is cut into text blocks at every tag that ends a line of text. Each block is
described by its word count and link density, those of the blocks before and
after it, and the kind of page part it lies in. A decision tree, trained on the
small labelled table ``LABELLED``, says which blocks belong to the article.

Some pages stand as a whole inside an element with a boilerplate name, such as a
form or ``class="has-sidebar"``. Where such names leave nothing, or less than an
article element inside them holds, the outer ones are taken for wrappers.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from fraudlens.sources.tables import read_table

#: Elements whose content is never text for readers.
HIDDEN = {"script", "style", "template", "noscript", "svg", "title", "iframe", "object", "canvas",
          "textarea", "select", "math", "button"}
#: Those of them that end at once when they have no end tag; the others then hide the rest of the page, as in browsers.
ENDS_AT_ONCE = {"svg", "math", "object", "canvas", "select", "button"}
#: Elements inside a line of text; every other tag ends a block.
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i",
          "img", "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup",
          "time", "tt", "u", "var", "wbr"}
#: Elements that hold no text: those without an end tag, and the head. What a head may
#: hold is hidden by itself; any other text ends it, even without an end tag.
VOID = {"area", "base", "br", "col", "embed", "head", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
#: Elements that an opening tag of the same kind closes.
_PARAGRAPH = {"p", "li", "dt", "dd", "tr", "td", "th", "option"}

#: Words in a tag's name, class, id or role that tell the part of the page.
BOILERPLATE = re.compile(
    r"(?<![a-z])(?:nav|navigation|navbar|menu|breadcrumbs?|header|masthead|banner|footer|foot|aside|sidebar|side|ads?|"
    r"adverts?|advertisement|promo|promotion|sponsor(?:ed)?|cookies?|consent|notice|alert|popup|modal|newsletter|"
    r"subscribe|subscription|form|search|login|signup|social|share|sharing|related|recommended|comments?|replies|"
    r"respond|discussion|disqus|widget|toolbar|pagination|pager|copyright|legal|complementary|contentinfo)(?![a-z])")
ARTICLE = re.compile(r"(?<![a-z])(?:article|main|content|post|entry|story)(?![a-z])")
OUTSIDE, IN_ARTICLE, IN_BOILERPLATE = 0, 1, 2
#: Elements of running text; their ids are anchors made from their words and say nothing about the part of the page.
ANCHORED = {"h1", "h2", "h3", "h4", "h5", "h6", "p", "blockquote", "pre", "figure", "table", "ul", "ol", "dl", "li", "dt", "dd"}
#: Boilerplate elements that never wrap a whole page; each counts as ``FIXED`` layers.
NEVER_WRAPPERS = {"nav", "footer", "aside", "header", "menu", "search"}
FIXED = 1 << 20

_TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^<>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?][^>]*>", re.DOTALL)
_NAMED = re.compile(r"(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)

#: Labelled blocks, invented for training. Each line is one page; each block is
#: (words, words in links, page part, 1 if it belongs to the article).
LABELLED = [
    [(6, 6, 2, 0), (9, 9, 2, 0), (8, 0, 1, 1), (64, 2, 1, 1), (1, 0, 1, 1), (120, 0, 1, 1), (12, 0, 2, 0)],
    [(4, 4, 2, 0), (14, 0, 2, 0), (5, 0, 1, 1), (2, 0, 1, 1), (2, 0, 1, 1), (9, 1, 2, 0)],
    [(1, 1, 2, 0), (1, 1, 2, 0), (1, 1, 2, 0), (7, 0, 1, 1), (300, 12, 1, 1), (40, 0, 2, 0), (25, 0, 2, 0)],
    [(3, 3, 0, 0), (2, 2, 0, 0), (11, 0, 0, 1), (45, 1, 0, 1), (80, 0, 0, 1), (38, 3, 0, 1), (3, 3, 0, 0), (4, 2, 0, 0)],
    [(5, 5, 0, 0), (60, 0, 0, 1), (18, 0, 0, 1), (55, 4, 0, 1), (6, 6, 0, 0), (2, 2, 0, 0), (5, 0, 0, 0)],
    [(30, 0, 2, 0), (150, 0, 2, 0), (10, 0, 1, 1), (3, 3, 1, 1), (75, 0, 1, 1), (1, 1, 2, 0), (90, 0, 2, 0)],
    [(8, 8, 2, 0), (400, 0, 1, 1), (22, 22, 2, 0), (1, 0, 1, 1), (70, 5, 2, 0)],
    [(2, 2, 0, 0), (4, 4, 0, 0), (90, 2, 0, 1), (25, 0, 0, 1), (110, 9, 0, 1), (3, 3, 0, 0), (7, 7, 0, 0)],
    [(50, 0, 1, 1)],
    [(9, 0, 2, 0), (3, 0, 1, 1), (1, 0, 1, 1)],
    [(8, 0, 0, 1), (60, 0, 0, 1), (35, 1, 0, 1)],
    [(4, 4, 0, 0), (12, 0, 0, 1), (40, 12, 0, 1), (70, 28, 0, 1), (30, 10, 0, 1), (20, 5, 0, 1), (9, 8, 0, 0), (25, 22, 0, 0)],
    [(12, 12, 0, 0), (50, 20, 0, 1), (16, 6, 0, 1), (90, 35, 0, 1), (30, 27, 0, 0), (40, 38, 0, 0)],
    [(7, 0, 1, 1), (80, 3, 1, 1), (9, 9, 1, 1), (40, 0, 1, 1)],
    [(60, 0, 1, 1), (25, 25, 1, 1), (12, 0, 1, 1)],
    [(5, 5, 0, 0), (75, 0, 0, 1), (12, 12, 0, 0), (40, 0, 0, 1)],
]


def blocks(html: str) -> list[tuple[str, int, int, int, int, bool]]:
    """The page's text blocks in order: (text, words, words in links, layers, part, in an article element).

    Character references are decoded after the markup is gone, and white space
    inside a block becomes one space. ``layers`` counts the open elements with a
    boilerplate name; the part is what the block lies in apart from those. An
    article element counts only inside the innermost layer.
    """
    out: list[tuple[str, int, int, int, int, bool]] = []
    texts: list[str] = []
    linked, links = 0, False
    open_tags: list[tuple[str, tuple[int, int, bool]]] = []
    nowhere = part = (0, OUTSIDE, False)

    def close_block() -> None:
        nonlocal linked
        text = " ".join(unescape("".join(texts)).split())
        if text:
            words = text.count(" ") + 1
            out.append((text, words, min(linked, words), *part))
        texts.clear()
        linked = 0

    def add(piece: str) -> None:
        nonlocal linked
        texts.append(piece)
        if links:
            linked += len(piece.split())

    at, length = 0, len(html)
    while at < length:
        tag = _TAG.search(html, at)
        add(html[at:tag.start() if tag else length])
        if not tag:
            break
        at, name = tag.end(), (tag[2] or "").lower()
        if not name:
            continue
        if name == "br":
            add(" ")
        elif name not in INLINE:
            close_block()
        if tag[1]:
            depth = next((i for i in range(len(open_tags) - 1, -1, -1) if open_tags[i][0] == name), None)
            if depth is not None:
                del open_tags[depth:]
        elif name in HIDDEN:
            if name in ("svg", "math") and tag[3].endswith("/"):
                continue
            end = re.compile(rf"</{re.escape(name)}\s*>", re.IGNORECASE).search(html, at)
            at = end.end() if end else at if name in ENDS_AT_ONCE else length
            continue
        elif name not in VOID and not tag[3].endswith("/"):
            if name in _PARAGRAPH:  # an earlier one that was never closed ends here, with what is open in it
                last = len(open_tags) - 1
                while last >= 0 and open_tags[last][0] in INLINE:
                    last -= 1
                if last >= 0 and open_tags[last][0] == name:
                    del open_tags[last:]
            named = _NAMED.findall(tag[3]) if tag[3] else []
            given = " ".join("".join(m[1:]) for m in named if m[0].lower() != "id" or name not in ANCHORED).lower()
            names = f"{name} {given}"
            layers, kind, element = open_tags[-1][1] if open_tags else nowhere
            if name not in ("body", "html", "article", "main") and BOILERPLATE.search(names):
                layers, element = layers + (FIXED if name in NEVER_WRAPPERS else 1), False
            elif ARTICLE.search(names):
                kind = IN_ARTICLE
                element = element or name == "main" or name == "article" and not BOILERPLATE.search(given)
            open_tags.append((name, (layers, kind, element)))
        part = open_tags[-1][1] if open_tags else nowhere
        links = any(t[0] == "a" for t in open_tags)
    close_block()
    return out


def features(rows: list[tuple[int, int, int]]) -> np.ndarray:
    """Per block (words, words in links, part): own and neighbours' word count and link density, and part."""
    table = np.array(rows, float).reshape(-1, 3)
    own = np.column_stack([table[:, 0], table[:, 1] / np.maximum(table[:, 0], 1)])
    edge = np.zeros((1, 2))
    return np.column_stack([own, np.vstack([edge, own[:-1]]), np.vstack([own[1:], edge]),
                            table[:, 2] == IN_ARTICLE, table[:, 2] == IN_BOILERPLATE])


def grow(x: np.ndarray, y: np.ndarray, depth: int = 6) -> tuple:
    """A decision tree by Gini impurity: (share of ones,) or (feature, threshold, below, above)."""
    share = float(y.mean())
    if depth == 0 or share in (0.0, 1.0):
        return (share,)
    best = (share * (1 - share) * len(y) - 1e-9, None, None)
    for f in range(x.shape[1]):
        values = np.unique(x[:, f])
        for t in (values[1:] + values[:-1]) / 2:
            sides = y[x[:, f] <= t], y[x[:, f] > t]
            impurity = sum(s.mean() * (1 - s.mean()) * len(s) for s in sides)
            if impurity < best[0]:
                best = (impurity, f, t)
    if best[1] is None:
        return (share,)
    low = x[:, best[1]] <= best[2]
    return best[1], float(best[2]), grow(x[low], y[low], depth - 1), grow(x[~low], y[~low], depth - 1)


def classify(tree: tuple, x: np.ndarray) -> np.ndarray:
    """The tree's share of ones for each row."""
    if len(tree) == 1:
        return np.full(len(x), tree[0])
    low = x[:, tree[0]] <= tree[1]
    out = np.empty(len(x))
    out[low], out[~low] = classify(tree[2], x[low]), classify(tree[3], x[~low])
    return out


def trained_tree() -> tuple:
    """The tree that the labelled table gives."""
    x = np.vstack([features([b[:3] for b in page]) for page in LABELLED])
    return grow(x, np.array([b[3] for page in LABELLED for b in page], float))


def article(html: str | None, tree: tuple) -> str:
    """The page's article: its blocks joined by an empty line; empty if there is none."""
    found = blocks(html or "")
    best: list[str] = []
    size = 0
    for wrappers in sorted({b[3] for b in found if b[3] < FIXED}):
        if size and sum(b[1] for b in found if b[3] == wrappers and b[5]) <= size:
            continue
        rows = [(b[1], b[2], IN_BOILERPLATE if b[3] > wrappers else b[4]) for b in found]
        kept = [b for b, share in zip(found, classify(tree, features(rows))) if share >= 0.5]
        best, size = [b[0] for b in kept], sum(b[1] for b in kept)
    return "\n\n".join(best)


def extracted(pages: DataFrame) -> DataFrame:
    """One row per page: page_id, url, text and n_chars (its code points).

    Null and empty pages have an empty text. Pages are handled one by one, so
    repeated rows give repeated results; other columns are ignored.
    """
    tree = trained_tree()

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [article(html.as_py(), tree) for html in batch.column(2)]
            yield pa.record_batch(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string()),
                 pa.array(map(len, texts), pa.int64())], ["page_id", "url", "text", "n_chars"])

    return pages.select("page_id", "url", "html").mapInArrow(
        extract, "page_id long, url string, text string, n_chars long")


def main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return extracted(read_table(spark, data_dir, "pages"))
