"""The main text of web pages.

A page is read as words and tags. A word scores above zero, a tag below, by how
much more often each stands inside than outside the content of pages whose
content is known: those with exactly one `article` or `main` element. The run
of blocks with the highest total, found in one pass, is the page's content.

The run is then made whole: it takes in all of the `article` or `main` element
that it lies in, or else the blocks beside its own. Menus, forms, notices,
reader comments and the like, known by element, role or class, and links, score
nothing and are left out wherever they stand. A role or class does not count on an
element around the page's content, where it only describes the layout.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flatbed.llm.frames import map_slices

#: Pages looked at, at most, to weigh words and tags.
LABELLED_PAGES = 500

TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|<(/?)([a-zA-Z][^\s/>]*)([^>]*)>|<[!?/][^>]*>""",
    re.S,
)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)

#: Elements whose content is text up to their end tag, never markup.
RAW = {"script", "style", "title", "textarea", "iframe", "noembed", "noframes", "xmp"}

#: Elements that are no part of an article.
ASIDE = {
    "head", "nav", "footer", "aside", "form", "noscript", "template", "button", "select", "dialog", "menu", "svg",
    "canvas", "object", "audio", "video", "script", "style", "title", "textarea", "iframe", "noembed", "noframes", "xmp",
}

#: Words in a class, id or role that mark an element as no part of an article.
ASIDE_NAMES = {
    "ad", "ads", "advert", "adverts", "advertisement", "advertising", "sponsor", "sponsored", "promo", "promotion",
    "nav", "navbar", "navigation", "menu", "breadcrumb", "breadcrumbs", "pagination", "toc",
    "footer", "sidebar", "aside", "complementary", "contentinfo", "banner", "masthead", "topbar",
    "notice", "notices", "cookie", "cookies", "consent", "gdpr", "alert", "popup", "modal", "overlay", "disclaimer",
    "comment", "comments", "commentlist", "respond", "replies", "disqus",
    "share", "sharing", "social", "related", "recommended", "newsletter", "subscribe", "signup", "login", "search", "widget",
}

#: Those of them that mark what readers wrote.
COMMENT_NAMES = {"comment", "comments", "commentlist", "respond", "replies", "disqus"}

#: Words that may stand beside them in one class, id or role, as in `site-footer`; with any other, as in `has-sidebar`, it marks nothing.
BESIDE_NAMES = {
    "site", "page", "main", "global", "mobile", "primary", "secondary", "left", "right", "top", "bottom", "area", "bar", "block",
    "body", "box", "button", "buttons", "container", "form", "inner", "item", "items", "link", "links", "list", "post", "posts",
    "section", "text", "wrap", "wrapper",
}

#: Elements that start and end a block of text.
BLOCKS = {
    "address", "article", "aside", "blockquote", "body", "center", "dd", "details", "dialog", "dir", "div", "dl", "dt",
    "fieldset", "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "head", "header", "hgroup",
    "hr", "html", "legend", "li", "main", "menu", "nav", "ol", "optgroup", "option", "p", "pre", "section", "summary",
    "table", "tbody", "td", "tfoot", "th", "thead", "tr", "ul",
}

#: Elements that hold others and are always closed.
HOLDERS = (BLOCKS | ASIDE) - {"p", "li", "dd", "dt", "hr", "option", "optgroup", "td", "th", "tr", "tbody", "thead", "tfoot"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
CONTENT = {"article", "main"}


@dataclass
class Block:
    """A block of text: its parts, the tags before it, the elements around it, and whether it may be content."""

    inside: tuple[int, ...]
    wanted: bool
    tags: list[str] = field(default_factory=list)
    parts: list[str] = field(default_factory=list)
    linked: int = 0

    def text(self) -> str:
        return " ".join("".join(self.parts).split())


def _aside_names(attributes: str, within: bool) -> set[str]:
    """The words by which an element's classes, id and role mark it as no part of an article."""
    found: set[str] = set()
    for groups in NAMES.findall(attributes):
        for name in "".join(groups).lower().split():
            words = {w for w in re.split(r"[^a-z]+", name) if len(w) > 1} - BESIDE_NAMES
            if words <= ASIDE_NAMES or words == {"header"} and not within:
                found |= words
    return found


def _leave_out(blocks: list[Block], names: list[str], marked: dict[int, set[str]]) -> None:
    """Marks the blocks in `marked` elements as unwanted, but for elements around the page's content.

    Content is `main`, and the longest `article` unless more words stand outside
    all marked elements. Without either, the longest marked element counts as
    content if it holds over twice the words that would be left without it.
    """
    comments = {n for n, own in marked.items() if own & COMMENT_NAMES}
    counts = [max(0, len(b.text().split()) - b.linked) if b.wanted else 0 for b in blocks]
    if not any(c for b, c in zip(blocks, counts, strict=True) if comments.isdisjoint(b.inside)):
        comments = set()
    words: Counter[int] = Counter()
    for block, count in zip(blocks, counts, strict=True):
        if count and comments.isdisjoint(block.inside):
            words.update(dict.fromkeys(block.inside, count))

    def rest() -> int:
        return sum(c for b, c in zip(blocks, counts, strict=True) if unwanted.isdisjoint(b.inside))

    unwanted = set(marked)
    content = {n for n in words if names[n] == "main"}
    longest = max((n for n in words if names[n] == "article"), key=lambda n: (words[n], -n), default=None)
    if longest is not None and words[longest] > rest():
        content.add(longest)
    for block in blocks if content else ():
        for k, n in enumerate(block.inside):
            if n in content:
                unwanted.difference_update(block.inside[:k])
    while longest is None and not content and unwanted:
        largest = max(unwanted, key=lambda n: (words[n], -n))
        if words[largest] <= 2 * rest():
            break
        unwanted.remove(largest)
    for block in blocks:
        block.wanted = block.wanted and unwanted.isdisjoint(block.inside)


def read_blocks(page: str) -> tuple[list[Block], list[str]]:
    """Blocks of a page in order, and the name of every element around them by number."""
    names: list[str] = []
    around: list[tuple[int, str, bool]] = []
    marked: dict[int, set[str]] = {}
    now = Block((), True)
    blocks = [now]
    at, links = 0, 0

    def begin() -> None:
        nonlocal now
        now = Block(tuple(n for n, _, _ in around), not around or around[-1][2], now.tags if not now.parts else [])
        if blocks[-1].parts:
            blocks.append(now)
        else:
            blocks[-1] = now

    for found in TAG.finditer(page):
        if found.start() < at:
            continue
        if at < found.start():
            text = html.unescape(page[at : found.start()])
            now.parts.append(text)
            now.linked += len(text.split()) if links else 0
        at = found.end()
        name = (found[2] or found[5] or "").lower()
        if not name:
            continue
        ends, attributes = found[1] or found[4], found[3] or found[6] or ""
        if name == "br":
            now.parts.append(" ")
        elif name == "a":
            links = 0 if ends else 1
        if ends:
            if name in HOLDERS and any(n == name for _, n, _ in around):
                while around.pop()[1] != name:
                    pass
                links = 0
            if name in BLOCKS or name in ASIDE:
                begin()
            continue
        if name in HOLDERS and name not in VOID:
            within = any(n in CONTENT for _, n, _ in around)
            wanted = not around or around[-1][2]
            aside = name in ASIDE or name == "header" and not within
            if attributes and not aside and name not in {"body", "html", *CONTENT} and (own := _aside_names(attributes, within)):
                marked[len(names)] = own
            around.append((len(names), name, wanted and not aside))
            names.append(name)
        if name in BLOCKS or name in ASIDE:
            begin()
        now.tags.append(name)
        if name in RAW:
            close = re.compile(rf"</{name}(?=[\s/>])", re.I).search(page, at)
            at = close.start() if close else len(page)
            if not close:
                break
    if at < len(page):
        now.parts.append(html.unescape(page[at:]))
    blocks = [b for b in blocks if b.parts]
    if marked:
        _leave_out(blocks, names, marked)
    return blocks, names


@dataclass
class Weights:
    """What a word adds, and what each tag takes away."""

    word: float = 1.0
    tags: dict[str, float] = field(default_factory=dict)
    tag: float = 1.0

    def of(self, block: Block, text: str) -> float:
        cost = sum(self.tags.get(t, self.tag) for t in block.tags)
        return self.word * max(0, text.count(" ") + 1 - block.linked) * block.wanted - cost


def learn(pages: DataFrame, most: int = LABELLED_PAGES) -> Weights:
    """Weights from the first `most` pages, where their content is known; the plain ones if none is."""
    counts: Counter[tuple[str, bool]] = Counter()
    for (page,) in pages.select("html").head(most):
        blocks, names = read_blocks(page or "")
        content = {k for k, n in enumerate(names) if n in CONTENT}
        if len(content) != 1:
            continue
        for block in blocks:
            inside = not content.isdisjoint(block.inside)
            counts["", inside] += len(block.text().split())
            counts.update((t, inside) for t in block.tags)
    if not counts:
        return Weights()
    odds = lambda tag: math.log((counts[tag, False] + 1) / (counts[tag, True] + 1))
    tags = {t: max(0.01, odds(t)) for t, _ in list(counts) if t and t not in CONTENT}
    return Weights(max(0.5, -odds("")), tags)


def main_text(page: str, weights: Weights) -> str:
    """The content of one page: its blocks in order, one to a line."""
    blocks, names = read_blocks(page)
    texts = [b.text() for b in blocks]
    blocks = [b for b, t in zip(blocks, texts, strict=True) if t]
    texts = [t for t in texts if t]
    best, total, start, region = 0.0, 0.0, 0, None
    for k, (block, text) in enumerate(zip(blocks, texts, strict=True)):
        if total <= 0:
            total, start = 0.0, k
        # Tags ahead of the first block stand before the run, not in it.
        total += weights.of(block, text) if k > start else weights.of(Block((), block.wanted, linked=block.linked), text)
        if total > best:
            best, region = total, (start, k + 1)
    if region is None:
        return ""
    chosen = [b for b in blocks[slice(*region)] if b.wanted]
    shared = [n for n in chosen[0].inside if all(n in b.inside for b in chosen)]
    whole = [n for n in shared if names[n] in CONTENT]
    kept = []
    for k, (block, text) in enumerate(zip(blocks, texts, strict=True)):
        beside = bool(shared) and block.inside == tuple(shared) and block.linked <= text.count(" ")
        if block.wanted and (region[0] <= k < region[1] or (whole[0] in block.inside if whole else beside)):
            kept.append(text)
    return "\n".join(kept)


def extract(pages: DataFrame, weights: Weights) -> DataFrame:
    """For each row: page_id, url and `text`, the main text; null or empty pages give an empty one."""

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = [main_text(page or "", weights) for page in batch.column("html").to_pylist()]
        return pa.record_batch([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], names=["page_id", "url", "text"])

    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html")
    return map_slices(rows, "html", run, "page_id long, url string, text string")
