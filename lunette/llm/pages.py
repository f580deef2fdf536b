"""Main text of web pages, chosen by the text that their tag paths carry.

A page is cut into blocks (headings, paragraphs, list items, cells), each with
the path of elements from the root down to it. Blocks with the same path share
their figures: text and punctuation per block, and the part of the text that is
links. These are fused into one ratio per path; a path also takes part of the
ratio of paths near it in the tree, so that a short heading or closing line
stays with the paragraphs around it. Paths above a share of the best one are the
main text, and all of their blocks are returned.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame

#: A comment, a declaration, a tag with its attributes, or a tag cut off by the end of the page.
MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*(?=>|\Z)|[^>]*)(?:>|\Z)""",
                    re.S)
ATTRIBUTE = re.compile(r"""(class|id|role|hidden|aria-hidden|style)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?(?=[\s/]|\Z)""", re.I)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is never text of the page; it ends at their closing tag, whatever is in between.
OPAQUE = frozenset("script style noscript template textarea title iframe object svg math select button audio video canvas".split())
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike "
                   "strong sub sup time tt u var ruby rb rt rp".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Elements that hold text of their own; the others hold blocks.
LEAVES = HEADINGS | frozenset("p li dt dd td th pre blockquote figcaption caption address summary".split())
#: An open element of the first kind ends where one of the second kind starts.
CLOSED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"},
             "tr": {"tr"}, "option": {"option"}}
#: Elements that an implied end does not reach beyond.
SCOPES = frozenset("ul ol dl table article main section div body aside nav header footer form".split())
ARTICLES = frozenset(("article", "main"))
ASIDE_ELEMENTS = frozenset("nav footer aside dialog menu head".split())
ASIDE_ROLES = frozenset("navigation banner contentinfo complementary search dialog alert alertdialog menu menubar toolbar".split())
#: Words that name parts beside the main text in class names and ids.
ASIDE_NAMES = frozenset("""ad ads adv advert adverts advertisement advertising adsense sponsor sponsored promo promotion banner
    sidebar aside rail menu nav navbar navigation breadcrumb breadcrumbs pagination pager footer masthead toolbar topbar
    cookie cookies consent gdpr notice notification alert popup modal overlay newsletter subscribe subscription signup login
    comment comments commentlist disqus respond replies reply discussion kommentar kommentare commentaire commentaires
    comentario comentarios share sharing social related recommended recommendations teaser teasers widget copyright
    legal disclaimer skip""".split())
ARTICLE_NAMES = frozenset(("article", "post", "entry", "story", "content"))
HIDDEN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)
PUNCTUATION = re.compile(r"[.,;:!?…。，、！？]")
NAME_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

#: How much of its ratio a path passes on over one step up or down the tree, and the share of the best ratio that counts.
PASSED_ON, KEPT_SHARE = 0.4, 0.25
MOSTLY_LINKS = 0.6
#: Elements nested deeper than this belong to the last one above them, as in browsers.
DEEPEST = 512


def stands_aside(tag: str, attributes: str, in_article: bool) -> bool:
    """True for elements whose name, role, class or id says that they lie beside the main text, or that are hidden."""
    if tag in ASIDE_ELEMENTS or tag == "header" and not in_article:
        return True
    if not attributes or tag in ("html", "body", "main"):
        return False
    for name, value in ATTRIBUTE.findall(attributes):
        name, value = name.lower(), value.strip("\"'")
        if name == "hidden" or name == "aria-hidden" and value.lower() == "true" or name == "style" and HIDDEN.search(value):
            return True
        if name == "role" and value.lower() in ASIDE_ROLES:
            return True
        if name in ("class", "id"):
            for label in value.split():
                words = [word.lower() for word in NAME_WORDS.findall(label)]
                # "has-sidebar" or "no-comments" describe what else is on the page.
                if words and words[0] not in ("has", "no", "with", "without") and not ASIDE_NAMES.isdisjoint(words):
                    return True
                if "header" in words and not in_article and ARTICLE_NAMES.isdisjoint(words):
                    return True
    return False


@dataclass
class Block:
    """One block of text: ``path`` names its elements, ``holders`` are the numbers of those that hold blocks."""

    path: tuple[str, ...]
    holders: tuple[int, ...]
    in_article: bool
    in_form: bool
    pieces: list[str] = field(default_factory=list)
    linked: int = 0


@dataclass
class Element:
    tag: str
    number: int
    aside: bool
    in_article: bool
    in_form: bool


def page_blocks(page: str) -> list[tuple[Block, str]]:
    """The blocks of a page that do not stand aside, with their text, in page order.

    Missing and misplaced end tags are taken as browsers take them: a new
    paragraph ends an open one, an end tag closes what was left open inside it,
    and one that fits nothing is ignored.
    """
    stack = [Element("", 0, False, False, False)]
    blocks: list[Block] = []
    current: Block | None = None
    links = number = at = 0

    def add(text: str) -> None:
        nonlocal current
        top = stack[-1]
        if top.aside or not text:
            return
        if current is None:
            holders = tuple(e.number for e in stack if e.tag not in LEAVES)
            current = Block(tuple(e.tag for e in stack[1:]), holders, top.in_article, top.in_form)
            blocks.append(current)
        current.pieces.append(text)
        if links:
            current.linked += len(text.strip())

    while True:
        mark = MARKUP.search(page, at)
        add(html.unescape(page[at:mark.start() if mark else len(page)]))
        if mark is None:
            break
        at = mark.end()
        closing, tag, attributes = mark.group(1), (mark.group(2) or "").lower(), mark.group(3)
        if not tag:
            continue
        if tag in OPAQUE and not closing:
            end = re.compile(rf"</{tag}(?=[\s/>])[^>]*>?", re.I).search(page, at)
            at = end.end() if end else len(page)
        elif tag == "a":
            links = 0 if closing else 1
        elif tag in INLINE and not (attributes and not closing and stands_aside(tag, attributes, True)):
            continue
        elif tag in VOID:
            add(" ")
        elif closing:
            places = [i for i, e in enumerate(stack) if e.tag == tag]
            if places and not (tag in LEAVES and any(e.tag in SCOPES for e in stack[places[-1] + 1:])):
                del stack[places[-1]:]
                current = None
        elif tag in INLINE:
            # A hidden or advertising piece of a line: its own text goes, the line stays one block.
            end = re.compile(rf"</{tag}\s*>", re.I).search(page, at)
            at = end.end() if end else at
        else:
            current, links = None, 0
            ends = CLOSED_BY
            for i in range(len(stack) - 1, 0, -1):
                open_tag = stack[i].tag
                if open_tag == "p" or open_tag in HEADINGS and tag in HEADINGS or tag in ends.get(open_tag, ()):
                    del stack[i:]
                    break
                if open_tag in SCOPES:
                    break
            top = stack[-1]
            if len(stack) > DEEPEST:
                continue
            number += 1
            stack.append(Element(tag, number, top.aside or stands_aside(tag, attributes, top.in_article),
                                 top.in_article or tag in ARTICLES, top.in_form or tag == "form"))
    found = [(block, " ".join("".join(block.pieces).split())) for block in blocks]
    found = [(block, text) for block, text in found if text]
    inside = sum(len(text) for block, text in found if block.in_form)
    if 2 * inside < sum(len(text) for _, text in found):
        # A form around most of the page is only its frame.
        found = [(block, text) for block, text in found if not block.in_form]
    return found


@dataclass
class PathFigures:
    """What the blocks of one path carry together."""

    tag: str
    holders: tuple[int, ...]
    in_article: bool
    on_page_level: bool
    blocks: int = 0
    chars: int = 0
    marks: int = 0
    linked: int = 0

    @property
    def link_share(self) -> float:
        return self.linked / max(self.chars, 1)

    @property
    def ratio(self) -> float:
        """Text per block, raised by punctuation and lowered by links; inside an article it weighs more."""
        fused = self.chars / self.blocks * (1 + self.marks / self.blocks) * max(1 - self.link_share, 0)
        return fused * (10 if self.in_article else 1)


def steps_between(path: PathFigures, strong: PathFigures) -> int:
    """Steps from a path's holder to a strong one's.

    Parts of the same article count as one place, as does all that lies inside
    the strong path's holder, unless that is the whole page. A page's title may
    have a holder of its own.
    """
    if path.in_article and strong.in_article:
        return 0
    shared = sum(1 for x, y in zip(path.holders, strong.holders, strict=False) if x == y)
    up, down = len(strong.holders) - shared, len(path.holders) - shared
    if path.tag == "h1" or up == 0 and not strong.on_page_level:
        return up
    return up + down


def main_text(page: str | None) -> str:
    """The page's main text, one line per block; empty where there is none."""
    blocks = page_blocks(page or "")
    figures: dict[tuple, PathFigures] = {}
    for block, text in blocks:
        path = figures.setdefault((block.path, block.holders), PathFigures(
            block.path[-1] if block.path else "", block.holders, block.in_article,
            all(tag in LEAVES or tag in ("html", "body") for tag in block.path)))
        path.blocks += 1
        path.chars += len(text)
        path.marks += len(PUNCTUATION.findall(text))
        path.linked += min(block.linked, len(text))
    ratios = {key: path.ratio for key, path in figures.items()}
    floor = KEPT_SHARE * max(ratios.values(), default=0.0)
    strong = [figures[key] for key, ratio in ratios.items() if ratio >= floor > 0]
    kept = {key for key, path in figures.items() if ratios[key] >= floor or path.link_share < MOSTLY_LINKS and any(
        PASSED_ON ** steps_between(path, other) >= KEPT_SHARE for other in strong)}
    return "\n".join(text for block, text in blocks if (block.path, block.holders) in kept)


def extract_main_text(pages: DataFrame, page: str) -> DataFrame:
    """Replace the column ``page`` by ``main_text``; a column of that name in the input is replaced too.

    Null and empty pages, and pages without text, give an empty text. Whole pages
    of any length are read, and repeated rows are each treated alone.
    """
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(value) for value in batch.column(page).to_pylist()], pa.string())
            yield pa.record_batch({**{name: batch.column(name) for name in kept}, "main_text": texts})

    kept = [c for c in pages.columns if c not in (page, "main_text")]
    columns = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in pages.select(*kept).schema.fields)
    return pages.select(page, *kept).mapInArrow(extract, f"{columns}main_text string")
