"""Extract the main text of web pages by line-block distribution.

Markup is stripped to a sequence of text blocks. Over it slides a window that
sums the text of neighbouring blocks. Where the sum surges, running text
begins; where it dives to nothing, the text ends. What lies between is kept.
Parts that the page itself marks as menus, notices, comments and the like
count as blocks without text, and so do links, so the sum dives around them.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

#: Blocks in a window, and characters that make a surge.
WINDOW_BLOCKS = 3
SURGE_CHARACTERS = 80

#: Elements whose content is never text of the page.
RAW = {"script", "style", "template", "noscript", "svg", "textarea", "title", "iframe", "object"}
#: Elements that hold no part of an article.
APART = {"nav", "footer", "aside", "form", "head", "button", "select", "dialog", "menu"}
#: Words that mark such parts if the name of a class, id or role holds no others than these and the plain ones below.
APART_WORDS = {
    "ad", "ads", "advert", "advertisement", "adverts", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "complementary",
    "consent", "contentinfo", "cookie", "cookies", "disqus", "footer", "gdpr", "menu", "modal", "nav", "navbar", "navigation",
    "newsletter", "notice", "popup", "promo", "related", "replies", "reply", "share", "sharing", "sidebar", "signup", "social",
    "sponsor", "sponsored", "subscribe", "toolbar", "widget",
}
PLAIN_WORDS = {
    "area", "article", "bar", "block", "bottom", "box", "container", "content", "entry", "form", "global", "header", "inner", "item", "items",
    "left", "link", "links", "list", "main", "outer", "page", "panel", "post", "posts", "primary", "right", "secondary", "section", "site",
    "story", "thread", "top", "unit", "wrap", "wrapper",
}
#: Elements inside a block of text; all others end it.
INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "mark", "q", "s", "samp",
    "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr", "img",
}
VOID = {"br", "hr", "img", "input", "link", "meta", "wbr", "source", "area", "base", "col", "embed", "param", "track"}

_TAG = re.compile(r"<(?:!--|[!?]|(/?)([a-zA-Z][^\s/>]*)((?:[^\"'>]++|\"[^\"]*+\"|'[^']*+')*+)>)")
_MARKS = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)


def _marked_apart(attributes: str) -> bool:
    """Whether a name says that the element is such a part ("site-footer"), not just that it has one ("has-sidebar")."""
    for name in " ".join("".join(m) for m in _MARKS.findall(attributes)).split():
        words = {word.lower() for word in re.findall(r"[A-Z]?[a-z]+|[A-Z]+", name) if len(word) > 1}
        if words & APART_WORDS and words <= APART_WORDS | PLAIN_WORDS:
            return True
    return False


def text_blocks(page: str) -> list[tuple[str, int, bool]]:
    """The blocks of a page in order: text, its characters outside links, and whether an article element holds it.

    Parts that are no article leave a window of empty blocks.
    """
    lower = page.lower()
    last_end: dict[str, int] = {}
    blocks: list[tuple[str, int, bool]] = []
    text: list[str] = []
    linked = at = articles = depth = 0
    link = False
    apart = ""  # the element that is being left out, `depth` of which are open

    def end_block() -> None:
        nonlocal linked
        own = " ".join(html.unescape("".join(text)).split())
        if own:
            blocks.append((own, max(0, len(own) - linked), articles > 0))
        text.clear()
        linked = 0

    def gap() -> None:
        end_block()
        blocks.extend([("", 0, False)] * WINDOW_BLOCKS)

    def closes_later(name: str, start: int) -> bool:
        if name not in last_end:
            last_end[name] = lower.rfind("</" + name)
        return last_end[name] > start

    while at < len(page):
        tag = _TAG.search(page, at)
        between = page[at : tag.start() if tag else len(page)]
        if not apart and between:
            text.append(between)
            linked += len(between) if link else 0
        if not tag:
            break
        at = tag.end()
        if tag[2] is None:  # a comment or declaration
            mark = "-->" if tag[0] == "<!--" else ">"
            found = page.find(mark, at)
            at = found + len(mark) if found >= 0 else len(page)
            continue
        name, closing = tag[2].lower(), bool(tag[1])
        if name in RAW and not closing:
            found = lower.find("</" + name, at)
            at = found if found >= 0 else len(page)
            continue
        if apart:
            if name == apart:
                depth += -1 if closing else 1
                apart = apart if depth else ""
            continue
        if name == "a":
            link = not closing
        if name in ("article", "main"):
            gap()
            articles = max(0, articles - 1) if closing else articles + 1
            if closing:
                continue
        if not closing and name not in VOID and name not in ("html", "body"):
            if (name in APART or (name == "header" and not articles) or _marked_apart(tag[3])) and closes_later(name, at):
                if name in ("article", "main"):
                    articles -= 1
                gap()
                apart, depth = name, 1
                continue
        if name not in INLINE:
            end_block()
    end_block()
    return blocks


def main_text(page: str | None) -> str:
    """The running text of a page, its blocks joined by one space; empty if there is none.

    Where the page has an article element, all running text inside it is kept, however short its parts.
    """
    blocks = text_blocks(page or "")
    in_article = any(inside for _, _, inside in blocks)
    if in_article:
        blocks = [block if block[2] else ("", 0, False) for block in blocks]
    sizes = [plain for _, plain, _ in blocks]
    sums = [sum(sizes[k : k + WINDOW_BLOCKS]) for k in range(len(sizes))]
    parts, start = [], None
    for k in range(len(sums) + 1):
        if k < len(sums) and sums[k]:
            start = k if start is None else start
        elif start is not None:
            parts.append((max(sums[start:k]), start, k + WINDOW_BLOCKS))
            start = None
    surges = [part for part in parts if in_article or part[0] >= SURGE_CHARACTERS] or sorted(parts)[-1:]
    used = sorted({k for _, a, b in surges for k in range(a, min(b, len(blocks))) if blocks[k][0]})
    return " ".join(blocks[k][0] for k in used)


@F.arrow_udf(StringType())
def _main_text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for pages in batches:
        yield pa.array([main_text(page.as_py()) for page in pages], pa.string())


def with_main_text(pages: DataFrame, into: str = "text") -> DataFrame:
    """Add the main text of the column `html`; it replaces a column of that name.

    A null page has an empty text. Rows are handled one by one, so repeated
    rows get equal texts and an empty table stays empty.
    """
    return pages.withColumn(into, _main_text.asNondeterministic()(F.col("html").cast("string")))
