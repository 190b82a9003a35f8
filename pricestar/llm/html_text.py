"""Main text of web pages by the distribution of text over their blocks.

Markup is stripped so that every block element is a line. Text that is no article text by its element or class
(menus, forms, adverts, comments and the like), and lines of nothing but links, count as empty lines. Sums over a sliding window of lines
surge where an article begins and dive to zero where it ends. Runs between a surge and its dive that lie in the same
element are parts of one text. Of these texts, those are kept that are not much shorter than the page's longest.
"""

from __future__ import annotations

import html
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, functions as F

#: Lines in the sliding window.
WINDOW = 3

#: A text is kept if it has this share of the characters of the page's longest text.
LEAST_SHARE = 0.2

#: Characters in an <article> or <main> element count so many times.
ARTICLE_WEIGHT = 3

_RAW = "script|style|noscript|template|textarea|title|iframe|svg|math|select|object"
_TOKEN = regex.compile(
    rf"<!--.*?(?:-->|\Z)|<({_RAW})\b[^>]*>.*?(?:</\1\s*>|\Z)|<[!?][^>]*>|<(/?)([a-z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)(?:>|\Z)",
    regex.IGNORECASE | regex.DOTALL,
)
_INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that give a text its form; their lines belong to the element around them.
_FORM = _INLINE | frozenset("html body section p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd pre blockquote figure figcaption center table caption thead tbody tfoot tr td th".split())
_OTHER = frozenset("nav header footer aside form button menu dialog".split())
_OTHER_CLASS = regex.compile(
    r"(?:^|[\s_\"'=-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notice|popup|modal|newsletter|subscribe|nav\w*|menu\w*|breadcrumbs?|sidebar|"
    r"side|footer|header|masthead|share|sharing|social|related|recommended|comments?|replies|reply|respond|disqus|widget|login|search|pagination|pager|toolbar|legal|copyright)(?:$|[\s_\"'-])",
    regex.IGNORECASE,
)
#: Classes of an element that say what is around or in it, not what it is, such as `has-sidebar`.
_LAYOUT_CLASS = regex.compile(r"(?<![^\s])(?:has|no|with|without)[_-]\S+", regex.IGNORECASE)
#: Classes for the state of something in the element, if it has others, such as `layout header-fixed`.
_STATE_CLASS = regex.compile(r"(?<![^\s])\S+[_-](?:active|collapsed|disabled|enabled|fixed|open|static|sticky|visible)(?![^\s])", regex.IGNORECASE)
_ROLE = regex.compile(r"\b(class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", regex.IGNORECASE)
_OTHER_ROLE = frozenset("navigation banner contentinfo complementary search form dialog alert menu menubar".split())


def _named_other(names: str) -> bool:
    """Whether a class or id tells that an element is no article text."""
    names = _LAYOUT_CLASS.sub("", names)
    return bool(_OTHER_CLASS.search(_STATE_CLASS.sub("", names).strip() or names))


def _is_other(tag: str, attributes: str) -> bool:
    if tag in _OTHER:
        return True
    if tag in ("html", "body", "main", "article") or not attributes:
        return False
    return any(
        value.strip("\"'").lower() in _OTHER_ROLE if name.lower() == "role" else _named_other(value.strip("\"'")) for name, value in _ROLE.findall(attributes)
    )


def lines(page: str) -> tuple[list[str], list[bool], list[bool], list[int], list[int]]:
    """The page's lines in order, whether each can be article text, whether it is in an article element, and its container.

    Containers are numbered; elements with equal start tags in one container are one. The last list has the container
    around each, which has a smaller number; 0 is the page.
    """
    texts, useful, inside, container = [], [], [], []
    around, numbers = [0], {}
    open_tags: list[str] = []
    within = [0]  # the container of the page and of each open element
    other_at = article_at = None  # depth of the outermost element that is no article text, or that is the article
    parts: list[str] = []
    linked = plain = 0
    links = 0

    def end_line() -> None:
        nonlocal parts, linked, plain
        text = " ".join(html.unescape("".join(parts)).split())
        if text or other_at is not None:
            texts.append(text)
            useful.append(bool(text) and other_at is None and (plain > 0 or article_at is not None))
            inside.append(article_at is not None)
            container.append(within[-1])
        parts, linked, plain = [], 0, 0

    at = 0
    for token in _TOKEN.finditer(page):
        if token.start() > at:
            piece = page[at : token.start()]
            parts.append(piece)
            if not piece.isspace():
                linked, plain = linked + (links > 0), plain + (links == 0)
        at = token.end()
        tag = (token[3] or "").lower()
        if not tag:
            continue
        if tag not in _INLINE:
            end_line()
        if token[2]:
            if tag in open_tags:
                while open_tags.pop() != tag:
                    pass
                del within[len(open_tags) + 1 :]
                if other_at is not None and len(open_tags) < other_at:
                    if parts:
                        end_line()
                    other_at = None
                if article_at is not None and len(open_tags) < article_at:
                    article_at = None
        elif tag not in _VOID and not token[4].endswith("/"):
            open_tags.append(tag)
            if other_at is None and _is_other(tag, token[4]):
                if parts:
                    end_line()
                other_at = len(open_tags)
            if article_at is None and other_at is None and tag in ("article", "main"):
                article_at = len(open_tags)
                start_tag = (within[-1], tag)
            else:
                start_tag = (within[-1], tag, token[4])
            if tag in _FORM or (article_at or len(open_tags)) < len(open_tags):
                within.append(within[-1])
            else:
                within.append(numbers.setdefault(start_tag, len(around)))
                if within[-1] == len(around):
                    around.append(start_tag[0])
        links = open_tags.count("a") if tag == "a" else links
    parts.append(page[at:])
    plain += not page[at:].isspace() and at < len(page)
    end_line()
    return texts, useful, inside, container, around


def _texts(part: np.ndarray, inside: list[bool], container: list[int], around: list[int]) -> np.ndarray:
    """Numbers the text of each line, given the lines' parts in order: parts are joined if their ends share a container."""
    text = np.zeros(len(part), np.int64)
    seen: dict[tuple[bool, int], int] = {}
    for k in range(len(part)):
        here = (inside[k], container[k])
        if k and part[k] == part[k - 1]:
            text[k] = text[k - 1]
        elif here in seen:
            text[k] = seen[here]
        else:
            text[k] = k
            if k and inside[k] == inside[k - 1]:
                outer, inner = sorted((container[k - 1], container[k]))
                while inner > outer:
                    inner = around[inner]
                if inner == outer > 0:
                    text[k] = text[k - 1]
        if k + 1 == len(part) or part[k + 1] != part[k]:
            seen[here] = text[k]
    return text


def main_text(page: str | None) -> str:
    """The article's text: blocks in page order, joined by one space. Empty for null and for pages without one."""
    if not page:
        return ""
    texts, useful, inside, container, around = lines(page)
    length = np.array([len(text) if use else 0 for text, use in zip(texts, useful, strict=True)], np.int64)
    if not length.any():
        return ""
    total = np.concatenate([[0], np.cumsum(length)])
    places = np.arange(len(length))
    window = total[np.minimum(places + WINDOW, len(length))] - total[places]
    high = np.concatenate([[False], window > 0, [False]])
    surges = high[1:] & ~high[:-1]
    filled = np.flatnonzero(length)
    marked = np.array(inside)[filled]
    # An article element's lines are a part of their own, also without a gap around them.
    part = np.cumsum(surges)[filled] + np.cumsum(np.diff(marked, prepend=marked[:1]))
    text = _texts(part, marked.tolist(), [container[k] for k in filled], around)
    mass = np.bincount(text, length[filled] * np.where(marked, ARTICLE_WEIGHT, 1))
    return " ".join(texts[k] for k in filled[mass[text] >= LEAST_SHARE * mass.max()])


def extract(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) of every page; repeated rows stay repeated."""

    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(page.as_py()) for page in batch.column("html")], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), texts], ["page_id", "url", "text"])

    rows = pages.select("page_id", "url", "html")
    kind = rows.schema["page_id"].dataType.simpleString()
    return rows.mapInArrow(extracted, f"page_id {kind}, url string, text string").withColumn("n_chars", F.length("text").cast("long"))
