"""Main text of web pages by tag-path ratios.

Every block of text has a tag path, its elements from the root down. For each
path the amount of text outside links and its punctuation are added up; running
text has much of both. The sums are smoothed by passing them on to all prefixes
of the path, so that headings and short paragraphs share in their neighbours'
weight. From the root, the search follows the child that holds at least
``SHARE`` of the weight, down to an article or main element, which is kept whole.
On pages without one, branches beside the way down stay if they hold a heading or
running text, and paths that are mostly links are dropped. Elements whose tag, role, class
or id names them as furniture (menus, footers, adverts, forms, comments) do not count,
unless they hold the article: a page's largest article with more text than all that
is not furniture.

Null and empty pages have empty text. Pages are independent of each other, so
repeated rows and further columns change nothing. Markup may be broken or cut off.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

SHARE = 0.6
MOST_LINKED = 0.7
_TOKENS = re.compile(r"""<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|title|svg|iframe)\b.*?(?:</\1\s*>|\Z)"""
                     r"""|<[!?][^>]*>?|<(/?)([a-zA-Z][\w:-]*)((?:"[^"]*"|'[^']*'|[^'">])*)>?|[^<]+|<""", re.S | re.I)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
_WORD_ENDS = re.compile(r"[_-]+|(?<=[a-z])(?=[A-Z])")
_FURNITURE = set(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie "
    "cookies disqus footer header masthead menu modal nav navbar navigation newsletter notice pagination popup promo related "
    "search share sharing sidebar social sponsored subscribe toolbar widget".split())
_HEADERS = {"header", "masthead"}       # an article may have its own
# Words after the one that tells what an element is for, and words before a mere state.
_CONTAINERS = set("area articles bar block bottom box button buttons container content form inner items left links list panel "
                  "posts right section signup slot stories top unit wrap wrapper".split())
_STATES = {"has", "is", "no", "with", "without"}
_FURNITURE_TAGS = {"nav", "footer", "aside", "form", "head", "button", "select", "dialog", "menu"}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
_BLOCKS = {"html", "body", "address", "article", "blockquote", "caption", "center", "dd", "details", "div", "dl", "dt",
           "fieldset", "figcaption", "figure", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hgroup", "li", "main",
           "ol", "p", "pre", "section", "summary", "table", "tbody", "td", "tfoot", "th", "thead", "tr",
           "ul"} | _FURNITURE_TAGS
_MARKED = {"article", "main"}
_HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_SECTIONS = {"html", "body", "article", "center", "div", "main", "section", "table", "tbody", "td", "tr"}
_CLOSES_ITSELF = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
                  "th": {"td", "th"}}
_PUNCTUATION = re.compile(r"[.,;:!?、。，]")


def names_furniture(name: str, in_article: bool) -> bool:
    """Whether a class, id or role says that its element is furniture: ``share-buttons``
    and ``main-nav`` do, ``with-sidebar`` and ``search-results`` do not."""
    words = [w.lower() for w in _WORD_ENDS.split(name) if w]
    while len(words) > 1 and words[-1] in _CONTAINERS:
        words.pop()
    return bool(words) and words[0] not in _STATES and words[-1] in _FURNITURE and not (in_article and words[-1] in _HEADERS)


class _Element:
    __slots__ = ("tag", "number", "furniture")

    def __init__(self, tag: str, number: int, furniture: bool):
        self.tag, self.number, self.furniture = tag, number, furniture


def _blocks(page: str) -> list[tuple[tuple, str, int]]:
    """The page's text blocks outside furniture: tag path, text, characters in links."""
    found = list(_all_blocks(page))
    plain = sum(len(text) - linked for path, text, linked in found if not any(e.furniture for e in path))
    articles: dict[_Element, int] = defaultdict(int)
    for path, text, linked in found:
        for element in path:
            if element.tag in _MARKED:
                articles[element] += len(text) - linked
    largest = max(articles, key=articles.__getitem__, default=None)
    if largest is not None and articles[largest] > plain:
        around = next(path[:path.index(largest) + 1] for path, _, _ in found if largest in path)
        for element in around:
            element.furniture = False
    return [(tuple((e.tag, e.number) for e in path), text, linked) for path, text, linked in found
            if not any(e.furniture for e in path)]


def _all_blocks(page: str) -> Iterator[tuple[tuple[_Element, ...], str, int]]:
    stack: list[_Element] = []
    parts, linked, in_link, number = [], 0, False, 0

    def block():
        nonlocal parts, linked
        text = " ".join(html.unescape("".join(parts)).split())
        found = (tuple(stack), text, min(linked, len(text)))
        parts, linked = [], 0
        return found if text else None

    for token in _TOKENS.finditer(page):
        tag = (token[3] or "").lower()
        if not tag:
            if token[0][0] != "<" or token[0] == "<":
                parts.append(token[0])
                linked += len(token[0]) * in_link
        elif tag == "a":
            in_link = not token[2]
        elif tag == "br":
            parts.append(" ")
        elif tag in _BLOCKS or tag == "hr":
            if found := block():
                yield found
            if token[2]:
                at = next((i for i in range(len(stack) - 1, -1, -1) if stack[i].tag == tag), None)
                if at is not None:
                    del stack[at:]
            elif tag not in _VOID:
                ends = _CLOSES_ITSELF.get(tag, ())
                while stack and (stack[-1].tag == "p" or stack[-1].tag in ends):
                    stack.pop()
                number += 1
                names = " ".join(n.strip("\"'") for n in _NAMES.findall(token[4] or "")).split()
                in_article = any(e.tag == "article" for e in stack)
                furniture = (tag in _FURNITURE_TAGS or tag == "header" and not in_article
                             or tag not in ("html", "body", "main", "article") and any(names_furniture(n, in_article) for n in names))
                stack.append(_Element(tag, number if tag in _SECTIONS else 0, furniture))
    if found := block():
        yield found


def main_text(page: str | None) -> str:
    """The article's blocks in page order, joined by empty lines."""
    # An element's own text is a child of it, like the elements inside.
    blocks = [(path + (("", 0),), text, linked) for path, text, linked in _blocks(page or "")]
    weight: dict[tuple, float] = defaultdict(float)
    size: dict[tuple, list[int]] = defaultdict(lambda: [0, 0])
    running = set()
    for path, text, linked in blocks:
        marks = len(_PUNCTUATION.findall(text)) * (linked < len(text))
        own = (len(text) - linked) + 10 * marks + 0.01
        for depth in range(len(path) + 1):
            weight[path[:depth]] += own
            if marks or path[-2:-1] and path[-2][0] in _HEADINGS:
                running.add(path[:depth])
        size[path][0] += len(text)
        size[path][1] += linked
    children = defaultdict(list)
    for path in weight:
        if path:
            children[path[:-1]].append(path)
    top: tuple = ()
    kept = set()
    while children[top]:
        best = max(children[top], key=weight.__getitem__)
        if best[-1][0] not in _SECTIONS or weight[best] < SHARE * weight[top]:
            break
        kept.update(c for c in children[top] if c != best and c in running)
        top = best
        if top[-1][0] in _MARKED:
            kept.clear()
            break
    kept.add(top)
    whole = bool(top) and top[-1][0] in _MARKED
    return "\n\n".join(text for path, text, _ in blocks if any(path[:depth] in kept for depth in range(len(path) + 1))
                       and (whole or size[path][1] <= MOST_LINKED * size[path][0]))


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = pa.array([main_text(page.as_py()) for page in batch["html"]], pa.string())
        yield pa.RecordBatch.from_arrays([*batch.columns[:-1], texts], names=[*batch.schema.names[:-1], "text"])


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and the main ``text`` of every page."""
    return pages.select("page_id", "url", "html").mapInArrow(_extract, "page_id long, url string, text string")
