"""The main text of web pages, by the text that lies along each tag path.

A page becomes blocks of text, each under its path of tags from the root. Per path, the mean text
length and the mean punctuation of a block are aggregated, smoothed over the paths below the same
parent, and multiplied. Paths above a share of the page's best value are content, and so are all else in
the smallest element that holds them and the headings right before it, except page furniture: menus, footers, adverts, comments and the like.
An element that is furniture by its name but wraps the page's body is not left out.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftlens.llm.frames import text_udf

# Comments, elements whose content isn't text, and tags; quoted attribute values may hold '>'.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|textarea|title|iframe|svg|annotation|select|object|canvas)\b[^>]*+(?<!/)>.*?(?:</\1\b[^>]*+>|\Z)"
    r"|<[!?][^>]*+(?:>|\Z)"
    r"""|<(/?)([a-zA-Z][a-zA-Z0-9:-]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)(?:>|\Z|["'][^>]*+>?)""",
    re.DOTALL | re.IGNORECASE,
)
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark nobr q rp rt ruby s samp small source "
    "span strike strong sub sup time tt u var wbr "
    # Formulas
    "math semantics mrow mi mn mo ms mtext mspace mfrac msqrt mroot mstyle merror mpadded mphantom mfenced menclose maction "
    "msub msup msubsup munder mover munderover mmultiscripts mprescripts mtable mtr mtd".split()
)
VOID = frozenset("area base col embed hr img input link meta param source track wbr br".split())
# Elements that end an open paragraph, and those that end an open element of their own kind.
ENDS_ITSELF = frozenset("p li dt dd option tr td th thead tbody tfoot".split())
FURNITURE_TAGS = frozenset("nav footer aside form button dialog menu head fieldset".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements of running text. Their names are anchors or styles and say nothing of page furniture.
TEXT_TAGS = HEADINGS | frozenset("p li dt dd tr td th blockquote pre figcaption caption".split())
FURNITURE_NAMES = re.compile(
    r"(?<![a-z])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|gdpr|notice|alert|popup|modal|overlay|newsletter|subscribe|signup"
    r"|side-?bar\w*|widgets?|related|recommend\w*|trending|nav\w*|menus?|breadcrumbs?|pagination|pager|toolbar|masthead|footer|site-?header|page-?header"
    r"|comments?|commentlist|replies|respond|disqus|share|sharing|social|login|search)(?![a-z])"
)
COMMENT_NAMES = re.compile(r"(?<![a-z])(?:comments?|commentlist|replies|respond|disqus)(?![a-z])")
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
PUNCTUATION = re.compile(r"[.,;:!?…。，、！？]")
CONTENT_SHARE = 0.1


class Block(NamedTuple):
    """A run of text and the elements it lies in, each as (number in the page, tag)."""

    path: tuple[tuple[int, str], ...]
    text: str


def text_blocks(page: str) -> list[Block]:
    """The blocks of a page in order, without those inside page furniture."""
    blocks: list[Block] = []
    path: list[tuple[int, str]] = []
    furniture: dict[int, bool] = {}  # elements that look like page furniture, and whether they are readers' comments
    bodies: list[tuple[tuple[int, str], ...]] = []  # paths of main and article elements
    parts: list[str] = []
    count = at = 0

    def close_block() -> None:
        if parts:
            text = " ".join(html.unescape("".join(parts)).split())
            if text:
                blocks.append(Block(tuple(path), text))
            parts.clear()

    def leave(depth: int) -> None:
        close_block()
        del path[depth:]

    for tag in MARKUP.finditer(page):
        if tag.start() > at:
            parts.append(page[at:tag.start()])
        at = tag.end()
        name = (tag[3] or "").lower()
        if not name:
            continue
        if name in INLINE:
            if name == "br":
                parts.append(" ")
            continue
        if tag[2]:
            depth = next((i for i in range(len(path) - 1, -1, -1) if path[i][1] == name), None)
            if depth is not None:
                leave(depth)
            else:
                close_block()
            continue
        close_block()
        if name in VOID:
            continue
        if path and path[-1][1] in ENDS_ITSELF and (path[-1][1] == name or path[-1][1] == "p"):
            leave(len(path) - 1)
        count += 1
        path.append((count, name))
        if _is_furniture(name, tag[4], path):
            furniture[count] = _is_named(COMMENT_NAMES, tag[4])
        elif name == "main" or name == "article" and not _is_named(FURNITURE_NAMES, tag[4]):
            bodies.append(tuple(path))
    parts.append(page[at:].removesuffix("</").removesuffix("<"))
    close_block()
    return _without_furniture(blocks, furniture, bodies)


def _without_furniture(blocks: list[Block], furniture: dict[int, bool], bodies: list[tuple[tuple[int, str], ...]]) -> list[Block]:
    """The blocks outside furniture. What wraps the page's body counts as furniture no longer.

    That is an element with the main element, with most of the text, or with an article longer than all text outside furniture.
    Readers' comments may outweigh the body, so they count only if there is no other text.
    """
    def inside(path: tuple[tuple[int, str], ...]) -> list[int]:
        return [number for number, _ in path if number in furniture]

    furniture = dict(furniture)
    while furniture and not any(not inside(path) for path in bodies):
        held: dict[int, int] = defaultdict(int)  # text in each outermost piece of furniture; 0 is the text outside
        for block in blocks:
            held[next(iter(inside(block.path)), 0)] += len(block.text)
        with_main = {inside(path)[0] for path in bodies if path[-1][1] == "main"}
        with_article = {inside(path)[0] for path in bodies}
        wrappers = [
            number for number, length in held.items() if number and (not furniture[number] or not held[0]) and (
                number in with_main or 2 * length > sum(held.values()) or number in with_article and length > held[0])
        ]
        if not wrappers:
            break
        for number in wrappers:
            del furniture[number]
    return [b for b in blocks if not inside(b.path)]


def _is_furniture(name: str, attributes: str, path: list[tuple[int, str]]) -> bool:
    if name in FURNITURE_TAGS:
        return True
    if name in ("html", "body", "main", "article") or name in TEXT_TAGS:
        return False
    if name == "header":  # an article's own header holds its title
        return not any(tag in ("article", "main") for _, tag in path)
    return _is_named(FURNITURE_NAMES, attributes)


def _is_named(names: re.Pattern[str], attributes: str | None) -> bool:
    return any(names.search(" ".join(found).lower()) for found in NAMES.findall(attributes or ""))


def content_blocks(blocks: list[Block]) -> list[Block]:
    """The blocks that the ratios of their tag paths mark as content, the others in the same element, and its title."""
    length: dict[tuple[str, ...], list[int]] = defaultdict(list)
    marks: dict[tuple[str, ...], list[int]] = defaultdict(list)
    tags = [tuple(tag for _, tag in b.path) for b in blocks]
    for block, path in zip(blocks, tags):
        length[path].append(len(block.text))
        marks[path].append(len(PUNCTUATION.findall(block.text)))
    siblings: dict[tuple[str, ...], list[tuple[str, ...]]] = defaultdict(list)
    for path in length:
        siblings[path[:-1]].append(path)

    def ratio(values: dict[tuple[str, ...], list[int]], path: tuple[str, ...]) -> float:
        own = sum(values[path]) / len(values[path])
        near = [v for other in siblings[path[:-1]] for v in values[other]]
        return (own + sum(near) / len(near)) / 2

    fused = {path: ratio(length, path) * (1 + ratio(marks, path)) for path in length}
    most = max(fused.values(), default=0.0)
    chosen = [b for b, path in zip(blocks, tags) if fused[path] >= CONTENT_SHARE * most]
    if not chosen:
        return []
    around = _common_element([b.path[:-1] for b in chosen]) or _common_element([b.path for b in chosen])
    kept = [b for b in blocks if b.path[:len(around)] == around] if around else chosen
    first = next(i for i, b in enumerate(blocks) if b is kept[0])
    title = first
    while title and _is_title(blocks[title - 1], kept[0]):
        title -= 1
    return blocks[title:first] + kept


def _common_element(paths: list[tuple[tuple[int, str], ...]]) -> tuple[tuple[int, str], ...]:
    """Path of the smallest element on all paths; empty if that is the whole page."""
    common = paths[0]
    for path in paths:
        while common != path[:len(common)]:
            common = common[:-1]
    return common if common and common[-1][1] not in ("html", "body") else ()


def _is_title(block: Block, content: Block) -> bool:
    """Whether a block is a heading beside the content or beside an element around it."""
    return bool(block.path) and block.path[-1][1] in HEADINGS and block.path[:-1] == content.path[:len(block.path) - 1]


def extract_text(page: str | None) -> str:
    """Main text of a page: its content blocks, one per line. Empty for null and for pages without text."""
    return "\n".join(b.text for b in content_blocks(text_blocks(page or "")))


def main_text(page: Column) -> Column:
    """Main text of every whole page."""

    @text_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for pages in batches:
            yield pd.Series([extract_text(p) for p in pages], dtype=object)

    return extract(page)


def extract_pages(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars of every page. Repeated rows stay; other columns are ignored."""
    return pages.select("page_id", "url", main_text(F.col("html")).alias("text")).withColumn("n_chars", F.length("text").cast("long"))
