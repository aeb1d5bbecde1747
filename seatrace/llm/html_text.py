"""Main text of web pages from flat text blocks and a decision tree.

A page is cut into a flat list of text blocks.  A block is described by its own
and its neighbours' word counts and link densities, and by the kind of element
that holds it.  A small decision tree, trained on the labelled pages in
``labelled_pages.html``, says which blocks belong to the article.

The whole page is read, however long or broken: unclosed elements end with the
page, and a tag that never closes is dropped.  Null and empty pages, and pages
without article blocks, give an empty text.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: Markup: comments, declarations and tags.  Quoted attribute values may hold ">".
_MARKUP = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*+(?:>|\Z)"
                     r"|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>\"']|\"[^\"]*+\"|'[^']*+')*+)(?:>|\Z|(?=[\"'])[^>]*+(?:>|\Z))", re.S)
#: Elements whose content is no text of the page.
_SKIPPED = {"script", "style", "noscript", "template", "textarea", "title", "svg", "iframe", "select", "button"}
#: Elements that stay inside the block around them.
_INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em",
           "font", "i", "img", "ins", "kbd", "label", "mark", "q", "rp", "rt", "ruby", "s", "samp", "small",
           "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
#: Elements that never hold anything.
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: Elements that hold an article, and those that hold what surrounds it.
_ARTICLE = {"article", "main"}
_AROUND = {"nav", "header", "footer", "aside", "form", "menu", "dialog"}
#: Words in class, id and role attributes that name what surrounds an article.  Those
#: of the second group also name parts of articles.
_AROUND_NAMES = re.compile(
    r"(?:^|[\s_-])(?:(ads?|advert\w*|sponsor\w*|promo\w*|nav\w*|menu|breadcrumbs?|footer|sidebar|"
    r"comments?|replies|disqus|cookies?|consent|popup|modal|newsletter|subscribe|login|complementary|contentinfo)|"
    r"(banner|header|notice|share|social|related|search))(?=$|[\s_-])", re.I)
_NAMED = re.compile(r"(?<![\w-])(class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
#: Elements whose id is an anchor for links: always, and inside an article.
_HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_ANCHORS = _HEADINGS | {"section", "p", "li", "dt", "figure", "table"}

FEATURES = ("words", "links", "words_before", "links_before", "words_after", "links_after",
            "in_article", "in_surroundings", "named")


def _name_of_surroundings(name: str, attributes: str, in_article: bool) -> int:
    """2 if an element is named like surroundings, 1 if the name also fits parts of articles, else 0."""
    if name in ("html", "body"):
        return 0
    anchor = name in (_ANCHORS if in_article else _HEADINGS)
    return max((2 if word[1] else 1 for m in _NAMED.finditer(attributes) if not (anchor and m[1].lower() == "id")
                for word in _AROUND_NAMES.finditer(m[2].strip("\"'"))), default=0)


def blocks(page: str) -> list[tuple[str, float, int, int, int]]:
    """``(text, share of linked words, kind of element, name, label)`` of each text block.

    The kind is 1 in an article, -1 in its surroundings, else 0; the innermost
    such element counts.  The name is that of ``_name_of_surroundings``, the
    highest of all elements around the block up to its article.  Elements that
    hold the page's title or article and more than half of its words are
    wrappers, whose names describe the layout; they do not count.  The label is
    the value of a ``data-main`` attribute.
    """
    out: list[tuple[str, float, int, tuple[int, ...], int, int]] = []
    text: list[str] = []
    linked: list[str] = []
    # Name, kind, numbers of the named elements around, the first of them that counts, label.
    open_elements: list[tuple[str, int, tuple[int, ...], int, int]] = [("", 0, (), 0, 0)]
    names: list[int] = []
    sizes: list[int] = []
    titled: set[int] = set()
    in_link = False

    def close_block() -> None:
        words = html.unescape("".join(text)).split()
        if words:
            n_linked = len(html.unescape(" ".join(linked)).split())
            out.append((" ".join(words), min(1.0, n_linked / len(words)), *open_elements[-1][1:]))
            for number in open_elements[-1][2]:
                sizes[number] += len(words)
        text.clear()
        linked.clear()

    position, skip_to = 0, None
    for tag in _MARKUP.finditer(page):
        if tag.start() < position:
            continue
        piece = page[position:tag.start()]
        if piece:
            text.append(piece)
            if in_link:
                linked.append(piece)
        position = tag.end()
        name = (tag[2] or "").lower()
        if not name:
            continue
        if name in _SKIPPED:
            if not tag[1] and not tag[3].endswith("/"):
                skip_to = re.compile(rf"</{re.escape(name)}\s*>", re.I).search(page, position)
                position = skip_to.end() if skip_to else len(page)
            continue
        if name == "a":
            in_link = not tag[1]
        if name in _INLINE:
            if name == "br":
                text.append(" ")
            continue
        close_block()
        if tag[1]:
            for depth in range(len(open_elements) - 1, 0, -1):
                if open_elements[depth][0] == name:
                    del open_elements[depth:]
                    break
        elif name not in _VOID and not tag[3].endswith("/"):
            if name == "p" and open_elements[-1][0] == "p":
                open_elements.pop()
            _, kind, around, since, label = open_elements[-1]
            if name in _ARTICLE or name == "h1":
                titled.update(around)
            if name in _ARTICLE:
                kind, since = 1, len(names)
            elif name in _AROUND:
                kind = -1
            elif named := _name_of_surroundings(name, tag[3], kind == 1):
                around += (len(names),)
                names.append(named)
                sizes.append(0)
            if "data-main" in tag[3]:
                label = int('data-main="1"' in tag[3])
            open_elements.append((name, kind, around, since, label))
    if position < len(page):
        text.append(page[position:])
    close_block()
    half = sum(text.count(" ") + 1 for text, *_ in out) / 2
    for number in titled:
        if sizes[number] > half:
            names[number] = 0
    return [(text, links, kind, max((names[k] for k in around if k >= since), default=0), label)
            for text, links, kind, around, since, label in out]


def features(page_blocks: list[tuple[str, float, int, int, int]]) -> np.ndarray:
    """One row per block with the columns of ``FEATURES``; neighbours past the ends are empty."""
    own = np.zeros((len(page_blocks) + 2, 2))
    own[1:-1] = [(text.count(" ") + 1, links) for text, links, *_ in page_blocks]
    kind, named = np.array([block[2:4] for block in page_blocks]).T
    around = (kind == -1) | ((kind == 0) & (named > 0))
    return np.column_stack([own[1:-1], own[:-2], own[2:], kind == 1, around, named]).astype(float)


def train_tree(x: np.ndarray, y: np.ndarray, depth: int = 6) -> list[tuple[int, float, int, int, int]]:
    """A decision tree by Gini impurity: nodes ``(feature, limit, left, right, answer)``.

    A row goes left if its feature is at most the limit; leaves have feature -1.
    """
    nodes: list[tuple[int, float, int, int, int]] = []

    def impurity(labels: np.ndarray) -> float:
        return 2 * len(labels) * labels.mean() * (1 - labels.mean()) if len(labels) else 0.0

    def grow(rows: np.ndarray, level: int) -> int:
        at, labels = len(nodes), y[rows]
        nodes.append((-1, 0.0, 0, 0, int(labels.mean() >= 0.5)))
        best = (impurity(labels) - 1e-9, -1, 0.0)
        for f in range(x.shape[1]) if level < depth else ():
            values = np.unique(x[rows, f])
            for limit in (values[:-1] + values[1:]) / 2:
                left = x[rows, f] <= limit
                best = min(best, (impurity(labels[left]) + impurity(labels[~left]), f, limit))
        _, f, limit = best
        if f >= 0:
            left = x[rows, f] <= limit
            nodes[at] = (f, limit, grow(rows[left], level + 1), grow(rows[~left], level + 1), nodes[at][4])
        return at

    grow(np.arange(len(y)), 0)
    return nodes


def classify(tree: list[tuple[int, float, int, int, int]], x: np.ndarray) -> np.ndarray:
    """The tree's answer for every row."""
    feature, limit, left, right, answer = (np.array(column) for column in zip(*tree))
    node = np.zeros(len(x), int)
    while (inner := feature[node] >= 0).any():
        rows = np.flatnonzero(inner)
        at = node[rows]
        node[rows] = np.where(x[rows, feature[at]] <= limit[at], left[at], right[at])
    return answer[node].astype(bool)


def labelled_blocks() -> tuple[np.ndarray, np.ndarray]:
    """Features and labels of the blocks in the pages that come with the library."""
    pages = (Path(__file__).parent / "labelled_pages.html").read_text("utf-8").split("<!-- next page -->")
    found = [blocks(page) for page in pages]
    return np.concatenate([features(b) for b in found]), np.array([label for b in found for *_, label in b])


def main_text(page: str, tree: list[tuple[int, float, int, int, int]]) -> str:
    """The article of one page, one block per line."""
    found = blocks(page)
    if not found:
        return ""
    return "\n".join(b[0] for b, keep in zip(found, classify(tree, features(found))) if keep)


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, main ``text`` and its length ``n_chars`` of every page."""
    tree = train_tree(*labelled_blocks())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page or "", tree) for page in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string()),
                 pa.array([len(t) for t in texts], pa.int64())], ["page_id", "url", "text", "n_chars"])

    id_type = pages.schema["page_id"].dataType.simpleString()
    return (pages.select("page_id", "url", "html")
            .mapInArrow(run, f"page_id {id_type}, url string, text string, n_chars long"))
