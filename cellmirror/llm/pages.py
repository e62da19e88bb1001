"""Main text of web pages, from the containers that the pages of a host agree on."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Collection, Iterator
from html import unescape
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellmirror.llm.common import saved

TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)(?:>|\Z)|[^<]+|<", re.S)
OPEN_TAG = re.compile(r"</?[a-zA-Z]")
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
CLASS = re.compile(r"""\bclass\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
SPACE = re.compile(r"\s+")
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# their content is text up to the end tag, whatever it holds
RAW = frozenset("script style noscript textarea title iframe template".split())
NO_TEXT = frozenset("head button select svg".split()) | RAW
# what surrounds an article, unless it holds the article itself
AROUND = frozenset("nav header footer aside menu".split())
FORMS = frozenset(["form", "dialog"])
PROSE = frozenset("p h1 h2 h3 h4 h5 h6".split())
# any other element, and any text, ends an open head
IN_HEAD = frozenset("base link meta noscript script style template title".split())
INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike "
    "strong sub sup time tt u var wbr".split()
)
# an element of the same set ends an open one
CLOSES = {name: group for group in (frozenset(["li"]), frozenset(["dt", "dd"]), frozenset(["tr"]), frozenset(["td", "th"])) for name in group}
# whole parts of class names, ids and roles that mark what surrounds an article
NOISE = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments complementary consent cookie cookies "
    "disqus footer header masthead menu nav navbar navigation newsletter notice notices pager pagination popup promo promoted "
    "related respond share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
HEADS = frozenset(["header", "masthead"])
ARTICLE = frozenset(["article", "main"])
# hold pieces of an article, however much of its text they have
PARTS = frozenset("h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table caption thead tbody tfoot tr td th blockquote pre figure figcaption".split())
NEARLY_ALL = 0.9
# elements nested deeper than this count as part of the one at this depth
DEPTH = 200
# never left out for their names
KEPT = ARTICLE | frozenset("html body h1 h2 h3 h4 h5 h6".split())


class Block(NamedTuple):
    """A piece of text: the path of its container, how many of its characters are links, and if it is in an article and a headline."""

    container: str
    text: str
    linked: int
    declared: bool
    headline: bool


class Element(NamedTuple):
    """An open element.

    ``path`` names its innermost container, itself or one around it; ``final``
    says that no element in it is one.  ``out`` elements have no text.
    ``inside`` has the regions around it.
    """

    tag: str
    path: str = ""
    depth: int = 0
    final: bool = False
    out: bool = False
    inside: tuple[int, ...] = ()
    in_article: bool = False
    declared: bool = False
    headline: bool = False


ROOT = Element("")


def text_blocks(html: str | None) -> list[Block]:
    """The text blocks of a page's article in order.

    A path names a container by the tags and classes from the root, with digits
    taken out.  Lists, tables and headings are parts of an article, not
    containers.  Menus, headers, footers, sidebars, notices, adverts,
    forms, scripts, styles and comments are left out.  An article's own header
    stays, and so does any element that holds the page's longest article or,
    without an article elsewhere, most of the page's text.  Broken markup is
    read as a browser would: a block element ends an open paragraph, the body
    ends an open head, and a tag that the end of the page cuts off is dropped.
    """
    blocks: list[tuple[Block, tuple[int, ...], bool]] = []
    # articles and what may surround one, by number (likely: named so in part, as in "with-sidebar")
    regions: list[str] = []
    stack: list[Element] = []
    opened: Counter[str] = Counter()
    text: list[str] = []
    linked = 0

    def flush() -> None:
        nonlocal linked
        words = SPACE.sub(" ", unescape("".join(text))).strip()
        if words:
            top = stack[-1] if stack else ROOT
            around = next((e.tag for e in reversed(stack) if e.tag not in INLINE), "")
            blocks.append((Block(top.path, words, min(linked, len(words)), top.declared, top.headline), top.inside, around in PROSE))
        text.clear()
        linked = 0

    def close(at: int) -> None:
        if any(e.tag not in INLINE for e in stack[at:]):
            flush()
        opened.subtract(e.tag for e in stack[at:])
        del stack[at:]

    html, at = html or "", 0
    while match := TOKEN.match(html, at):
        at = match.end()
        tag = (match[2] or "").lower()
        if stack and stack[-1].tag == "head" and not match[1] and (tag not in IN_HEAD if tag else match[0][0] != "<" and match[0].strip()):
            close(len(stack) - 1)
        if match[0] == "<" and OPEN_TAG.match(html, match.start()):
            # a tag with an open quote: skip to its likely end
            at = html.find(">", at) + 1
            if not at:
                break
        elif not tag:
            if html[match.start()] != "<" or match[0] == "<":
                if not (stack and stack[-1].out):
                    text.append(match[0])
                    linked += len(match[0].strip()) if opened["a"] else 0
        elif not match[0].endswith(">"):
            break
        elif match[1]:
            if opened[tag]:
                close(next(i for i in range(len(stack) - 1, -1, -1) if stack[i].tag == tag))
        elif tag in VOID:
            if tag == "br":
                text.append(" ")
            elif tag not in INLINE:
                flush()
        else:
            if tag not in INLINE:
                ended = CLOSES.get(tag, frozenset())
                for i in range(len(stack) - 1, -1, -1):
                    if stack[i].tag == "p" or stack[i].tag in ended:
                        close(i)
                        break
                    if stack[i].tag not in INLINE:
                        break
                flush()
            words = " ".join(m[1] or m[2] or m[3] or "" for m in NAMES.finditer(match[3])).lower()
            marks = NOISE.intersection(re.split(r"[^a-z]+", words))
            above = stack[-1] if stack else ROOT
            if above.in_article:
                marks -= HEADS
            kind = None
            if tag in ARTICLE and not marks:
                kind = "article"
            elif tag in AROUND and not (tag in HEADS and above.in_article):
                kind = "around"
            elif tag in FORMS:
                kind = "form"
            elif tag not in KEPT and marks:
                kind = "named" if NOISE.intersection(words.split()) else "likely"
            inside = above.inside
            if kind and len(inside) < DEPTH:
                regions.append(kind)
                inside = (*inside, len(regions) - 1)
            path, depth, final = above.path, above.depth + 1, above.final or tag in PARTS or above.depth >= DEPTH
            if tag not in INLINE and tag != "p" and not final:
                found = CLASS.search(match[3])
                classes = sorted(re.sub(r"\d+", "", (found[1] or found[2] or found[3] or "").lower()).split()) if found else []
                path = ".".join([f"{path}/{tag}", *classes])
            if tag in RAW:
                end = re.compile(rf"</{tag}\s*>", re.I).search(html, at)
                at = end.end() if end else len(html)
            else:
                out = above.out or tag in NO_TEXT or (tag in INLINE and bool(marks))
                article, declared = above.in_article or kind == "article", above.declared or tag in ARTICLE
                stack.append(Element(tag, path, depth, final, out, inside, article, declared, above.headline or tag == "h1"))
                opened[tag] += 1
    flush()
    return _without_named(blocks, regions)


def _without_named(blocks: list[tuple[Block, tuple[int, ...], bool]], regions: list[str]) -> list[Block]:
    """Drop the blocks in what surrounds an article, unless that holds the article or, if none is elsewhere, most text."""

    def measure() -> tuple[Counter[int], dict[int, tuple[int, ...]], int]:
        lengths: Counter[int] = Counter()
        around: dict[int, tuple[int, ...]] = {}
        for block, inside, _ in blocks:
            for i, region in enumerate(inside):
                lengths[region] += len(block.text)
                around.setdefault(region, inside[:i])
        return lengths, around, sum(len(block.text) for block, _, _ in blocks)

    lengths, around, whole = measure()
    articles = [r for r in around if regions[r] == "article" and 2 * lengths[r] > whole]
    holders = set(around[max(articles, key=lengths.__getitem__)]) if articles else set()
    blocks = [x for x in blocks if all(regions[i] != "around" or i in holders for i in x[1])]
    lengths, around, whole = measure()
    articles = [r for r in around if regions[r] == "article"]
    kept = set(around[max(articles, key=lengths.__getitem__)]) if articles else set()
    if all(any(regions[i] != "article" for i in around[r]) for r in articles):
        prose = {i for _, inside, is_prose in blocks if is_prose for i in inside}
        kept |= {r for r in around if regions[r] in ("named", "likely") and lengths[r] > whole * (0.5 if regions[r] == "likely" else NEARLY_ALL)}
        kept |= {r for r in around if regions[r] == "form" and r in prose and lengths[r] > whole * NEARLY_ALL}
    return [block for block, inside, _ in blocks if all(regions[i] == "article" or i in kept | holders for i in inside)]


def container_scores(blocks: list[Block]) -> list[tuple[str, int, float, float]]:
    """A page's containers with a hash of their text, their share of the page's text, and the share of links in it."""
    found: dict[str, list[Block]] = {}
    for block in blocks:
        found.setdefault(block.container, []).append(block)
    whole = sum(len(block.text) for block in blocks)
    scores = []
    for path, parts in found.items():
        size, linked = sum(len(b.text) for b in parts), sum(b.linked for b in parts)
        scores.append((path, xxhash.xxh3_64_intdigest("\n".join(b.text for b in parts)) >> 1, size / whole, linked / size))
    return scores


def main_text(html: str | None, lost: Collection[str]) -> str:
    """The text of a page's article, without the containers that its host has voted out.

    If they are all that the page has, they stay.  Text outside all
    ``article`` and ``main`` elements is dropped if these hold nearly all of
    the page, headlines included.
    """
    blocks = text_blocks(html)
    blocks = [block for block in blocks if block.container not in lost] or blocks
    declared = [block for block in blocks if block.declared]
    headlines = lambda part: sum(block.headline for block in part)
    size = lambda part: sum(len(block.text) for block in part)
    if declared and headlines(declared) == headlines(blocks) and size(declared) >= NEARLY_ALL * size(blocks):
        blocks = declared
    return "\n".join(block.text for block in blocks)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Extract the article of every page: ``page_id, url, text, n_chars``.

    Every page scores its containers, named by tags and classes, and the pages
    of a host decide together which of them belong to articles.  One that
    holds less than half of its pages' text on average is out if most of that
    text is links, or if it repeats on different pages.  The others win and
    are extracted, however many there are.  Blocks are joined by a line break.
    Null and empty pages have an empty text.  Pages without a host vote
    together.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[^/]*//([^/?#]*)", 1)), F.lit(""))
    pages = pages.select("page_id", "url", "html", host.alias("host"))
    names = ["host", "page", "path", "text", "share", "linked"]

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for host, html in zip(batch["host"].to_pylist(), batch["html"], strict=True):
                scores = container_scores(text_blocks(html.as_py()))
                page = hash(tuple(s[1] for s in scores))
                rows += [(host, page, *score) for score in scores]
            if rows:
                yield pa.record_batch([pa.array(x) for x in zip(*rows, strict=True)], names)

    votes = pages.select("host", "html").mapInArrow(vote, "host string, page long, path string, text long, share double, linked double")
    counts = F.approx_count_distinct("page").alias("pages"), F.approx_count_distinct("text").alias("texts")
    votes = votes.groupBy("host", "path").agg(*counts, F.avg("share").alias("share"), F.avg("linked").alias("linked"))
    out = votes.where("share < 0.5 AND (linked > 0.5 OR (pages >= 4 AND 2 * texts <= pages))")
    lost = saved(out.groupBy("host").agg(F.collect_list("path").alias("lost")), "lost_containers")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(h.as_py(), p.as_py() or ()) for h, p in zip(batch["html"], batch["lost"], strict=True)]
            yield pa.record_batch([batch["page_id"], batch["url"], pa.array(texts, pa.string())], ["page_id", "url", "text"])

    page_id = pages.schema["page_id"].dataType.simpleString()
    found = pages.join(lost, "host", "left").select("page_id", "url", "html", "lost")
    found = found.mapInArrow(extract, f"page_id {page_id}, url string, text string")
    return found.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
