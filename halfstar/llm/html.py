"""Main text of web pages by tag-path ratios.

All text nodes with the same path of tags from the root (`html/body/article/p`) play
the same part in a page. Paths that carry long, punctuated text are content; menus,
buttons and captions have many short nodes. The ratios are smoothed along the page,
so a short paragraph between long ones is kept, and fused into one score, which a
path of links loses. Where a page marks articles, the scores decide whether these hold
its content, as an article does, or little of it, as teasers do.
"""

from __future__ import annotations

import html
import re
from collections import Counter, defaultdict
from dataclasses import dataclass, field
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from halfstar.llm.tables import map_batches

THRESHOLD = 0.1  # of the page's mean fused score, weighted by text length

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?(?:\]\]>|\Z)|<[!?][^>]*>?"
    r"|<(/?)([a-zA-Z][^\s/>]*+)((?>[^>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+'|[^\s>]*+))*+)(?:>|\Z)", re.S)
_ATTRIBUTE = re.compile(r"([^\s=/]++)(?:\s*+=\s*+(?:\"([^\"]*+)\"|'([^']*+)'|([^\s>]*+)))?+")
_RAW = {"script", "style", "textarea", "title", "noscript", "template", "iframe", "xmp"}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta",
         "source", "track", "wbr"}
_INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em",
           "font", "i", "ins", "kbd", "mark", "q", "rp", "rt", "ruby", "s", "samp", "small",
           "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "label"}
_CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
           "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
# Elements, and words in class, id or role, whose content is never the article's own.
_ASIDE = {"nav", "footer", "aside", "form", "button", "select", "svg", "canvas", "object",
          "dialog", "menu", "head", "audio", "video", "math"} | _RAW
_ASIDE_WORDS = {
    "ad", "ads", "advert", "adverts", "advertisement", "advertising", "banner", "breadcrumb",
    "breadcrumbs", "comment", "comments", "complementary", "consent", "contentinfo", "cookie",
    "cookies", "disqus", "footer", "login", "masthead", "menu", "modal", "nav", "navbar",
    "navigation", "newsletter", "notice", "pagination", "popup", "promo", "promotion", "related",
    "replies", "search", "share", "sharing", "sidebar", "signup", "social", "sponsor",
    "sponsored", "subscribe", "toolbar", "widget"}
# First parts of class names that say what a page has, not what an element is.
_ABOUT_PAGE = {"has", "no", "with", "without", "not", "hide", "show"}
_ARTICLE = {"article", "main"}
_NEVER_ASIDE = _ARTICLE | {"html", "body"}


@dataclass
class Block:
    """The text between two block boundaries of a page; path numbers its path of tags."""

    path: int
    in_article: bool
    linked: int = 0
    parts: list[str] = field(default_factory=list)

    @cached_property
    def text(self) -> str:
        return " ".join(html.unescape("".join(self.parts)).split())


class _Open(NamedTuple):
    """An open element: what it or one around it is, and its path without inline tags."""

    tag: str
    aside: bool
    article: bool
    linked: bool
    path: int


def _is_aside(tag: str, attributes: str, in_article: bool) -> bool:
    if tag in _NEVER_ASIDE:
        return False
    if tag in _ASIDE or tag == "header" and not in_article:
        return True
    if not attributes:
        return False
    found = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in _ATTRIBUTE.finditer(attributes)}
    if found.get("aria-hidden") == "true" or "hidden" in found:
        return True
    if "display:none" in found.get("style", "").replace(" ", ""):
        return True
    for name in " ".join(found.get(k, "") for k in ("class", "id", "role")).split():
        words = re.split(r"[^a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", name).lower())
        if words[0] not in _ABOUT_PAGE and not _ASIDE_WORDS.isdisjoint(words):
            return True
    return False


def read_blocks(page: str) -> list[Block]:
    """The blocks of a page in order, without those in menus, adverts and the like."""
    blocks: list[Block] = []
    outside = _Open("", False, False, False, 0)
    stack = [outside]
    count: Counter[str] = Counter()  # open elements by tag
    paths: dict[tuple[int, str], int] = {}
    current: Block | None = None
    at = 0

    def add(text: str) -> None:
        nonlocal current
        top = stack[-1]
        if top.aside or not text:
            return
        if current is None:
            if text.isspace():
                return
            current = Block(top.path, top.article)
            blocks.append(current)
        current.parts.append(text)
        if top.linked:
            current.linked += len(text)

    def close(depth: int) -> None:
        count.subtract(e.tag for e in stack[depth:])
        del stack[depth:]

    while found := _TOKEN.search(page, at):
        add(page[at:found.start()])
        at = found.end()
        if found[2] is None:
            continue
        tag = found[2].lower()
        if tag not in _INLINE and tag != "br" and tag != "wbr":
            current = None
        if tag == "br":
            add(" ")
        elif found[1]:
            if count[tag]:
                close(next(i for i in range(len(stack) - 1, -1, -1) if stack[i].tag == tag))
        elif tag not in _VOID:
            closes = _CLOSES.get(tag, set())
            if tag not in _INLINE:  # a new block ends an open paragraph and its inline tags
                closes = closes | {"p"}
            if any(count[t] for t in closes):
                for i in range(len(stack) - 1, 0, -1):
                    if stack[i].tag in closes:
                        close(i)
                        break
                    if stack[i].tag not in _INLINE and stack[i].tag not in {"td", "th"}:
                        break
            if tag in _RAW:
                end = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(page, at)
                at = end.end() if end else len(page)
                continue
            top = stack[-1]
            article = top.article or tag in _ARTICLE
            path = top.path if tag in _INLINE else paths.setdefault((top.path, tag), len(paths) + 1)
            stack.append(_Open(tag, top.aside or _is_aside(tag, found[3], article), article, top.linked or tag == "a", path))
            count[tag] += 1
    add(page[at:])
    return [b for b in blocks if b.text]


def content_scores(blocks: list[Block]) -> np.ndarray:
    """Each block's fused tag-path ratio, smoothed over its neighbours in the page."""
    size: dict[int, list[int]] = defaultdict(lambda: [0, 0, 0, 0])
    for block in blocks:
        text, total = block.text, size[block.path]
        total[0] += max(0, len(text) - block.linked)
        total[1] += sum(text.count(c) for c in ".,;:!?")
        total[2] += 1
        total[3] += len(text)
    ratio = np.array([[size[b.path][k] / size[b.path][2] for k in (0, 1)] for b in blocks])
    padded = np.pad(ratio, ((1, 1), (0, 0)), mode="edge")
    smooth = (padded[:-2] + 2 * padded[1:-1] + padded[2:]) / 4
    unlinked = np.array([size[b.path][0] / size[b.path][3] for b in blocks])
    return smooth[:, 0] * (1 + smooth[:, 1]) * unlinked


def main_text(page: str | None) -> str:
    """The page's article: its blocks in page order, joined by an empty line.

    If the marked articles hold most of the page's content, they are the main text, with
    their short lists, cells and headings. Otherwise a block's fused score, weighted by
    what its side of the mark holds of the content, must reach the threshold.
    """
    blocks = read_blocks(page or "")
    if not blocks:
        return ""
    score = content_scores(blocks)
    length = np.array([len(b.text) for b in blocks])
    content = score * length
    least = THRESHOLD * float(content.sum() / length.sum())
    marked = np.array([b.in_article for b in blocks])
    share = content[marked].sum() / content.sum() if content.any() else 0
    keep = marked if share > 0.5 else score * np.where(marked, share, 1 - share) >= least
    return "\n\n".join(b.text for b, k in zip(blocks, keep) if k)


def extract_pages(pages: DataFrame) -> DataFrame:
    """Main text of every page: page_id, url, text and its length in code points.

    A null or empty page, and one without content, has an empty text. Repeated rows
    give repeated results; other columns are not read.
    """
    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = [main_text(page.as_py()) for page in batch["html"]]
        return pa.RecordBatch.from_arrays(
            [batch["page_id"], batch["url"], pa.array(texts, pa.string()),
             pa.array(map(len, texts), pa.int64())], ["page_id", "url", "text", "n_chars"])

    return map_batches(pages.select("page_id", "url", "html"), work,
                       "page_id long, url string, text string, n_chars long")
