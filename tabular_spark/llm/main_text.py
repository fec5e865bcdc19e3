"""Main text of web pages by tag-path ratios.

Text is grouped by the path of tags that leads to it. Paths that hold much text and punctuation for each place they
occur are content; navigation and notices have many places with little in them. The ratios of both are fused, smoothed
along the page and compared with their spread, and the element around the content that is found gives the main text.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabular_spark.llm.rows import field
from tabular_spark.sources.tables import read_table

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "mark",
          "q", "s", "samp", "small", "span", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
HEADINGS = {f"h{level}": level for level in range(1, 7)}
# A new element of the first kind ends an open one of the second.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
        "option": {"option"}}
# Elements that can't be inside a paragraph or hold more than one.
GROUPS = {"html", "body", "main", "article", "section", "div", "table", "tbody", "tr", "td", "center", "form"}
# Never main text, whatever is in them.
SKIPPED = {"nav", "aside", "footer", "button", "select", "label", "legend", "datalist", "dialog", "menu", "svg", "iframe", "object", "head"}
SKIPPED_ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "form", "dialog", "alert", "menu"}
# Words in class names and ids that tell of such elements, unless most of the page has them.
TELLING = re.compile(
    r"(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notices?|popup|modal|newsletter|subscri\w+|sidebar|menu|nav|"
    r"navbar|navigation|breadcrumbs?|footer|masthead|(?P<comments>comments?|commentlist|disqus|repl(?:y|ies)|respond)|share|sharing|"
    r"social|related|recommended|login|signup|search|pagination|toolbar|widget)\Z")
# A name with one of these describes the page around such an element: "no-sidebar", "comments-open".
STATES = {"has", "no", "with", "without", "open", "closed"}

ATTRIBUTES = r"""(?:[^>"']++|"[^"]*+"|'[^']*+')*+"""
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?P<raw>script|style|noscript|template|textarea|title|xmp)\b" + ATTRIBUTES + r">.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>" + ATTRIBUTES + r")>|<[!?/][^>]*(?:>|\Z)|<[a-z][^>]*(?:>|\Z)",
    re.IGNORECASE | re.DOTALL)
ATTRIBUTE = re.compile(r"""([^\s=/"'>]+)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""")


@dataclass
class Element:
    tag: str
    parent: Element | None
    skipped: bool
    path: int  # the number of its tag path on the page
    words: frozenset[str] = frozenset()  # telling words in its names and those around it
    marked: bool = False  # is or is in an <article> or <main> whose own names have no telling word
    linked: bool = False  # is or is in a link
    level: int = 7  # of the outermost heading that it is or is in, 1 to 6


@dataclass
class Piece:
    """Text between two tags; ``breaks`` if a block begins with it."""

    text: str
    element: Element
    breaks: bool


def _is_boilerplate(tag: str, values: dict[str, str], opened: Counter[str]) -> bool:
    if tag in SKIPPED or tag == "header" and not opened["article"] + opened["main"]:
        return True
    if tag in {"html", "body", "main"}:
        return False
    return (values.get("role", "").lower() in SKIPPED_ROLES or values.get("aria-hidden") == "true"
            or "display:none" in values.get("style", "").replace(" ", "").lower())


def _telling_words(tag: str, values: dict[str, str]) -> set[str]:
    """The telling words in an element's names; all about comments count as one.

    Names of an article often end in its topic, so only their first words count. Forms tell by their tag: some sites wrap
    the whole page in one.
    """
    found = {"form"} if tag == "form" else {"sponsored"} if "sponsored" in values.get("rel", "").lower() else set()
    for name in f"{values.get('class', '')} {values.get('id', '')}".split() if tag not in {"html", "body", "main"} else []:
        words = re.sub(r"([a-z])([A-Z])", r"\1-\2", name).lower().replace("_", "-").split("-")
        if not STATES & set(words):
            matches = map(TELLING.match, words[:1] if tag == "article" else words)
            found |= {"comments" if m["comments"] else m[0] for m in matches if m}
    return found


def _close(element: Element, tags: set[str], until: set[str], opened: Counter[str]) -> Element:
    """The parent of the nearest open element with one of ``tags``, or ``element`` if there is none below ``until``.

    ``opened`` counts the open elements by tag, so that most end tags without a start cost no search.
    """
    if not any(opened[tag] for tag in tags):
        return element
    at: Element | None = element
    while at and at.parent:
        if at.tag in tags:
            while element is not at.parent:
                opened[element.tag] -= 1
                element = element.parent
            return element
        if at.tag in until:
            break
        at = at.parent
    return element


def parse(page: str) -> list[Piece]:
    """The texts of a page in order, each with its element; markup, scripts, styles, menus, notices and comments are left out.

    Tags may be missing or in the wrong order, and the page may end anywhere.
    """
    current = Element("", None, False, 0)
    opened: Counter[str] = Counter()
    paths: dict[tuple[int, str], int] = {}
    pieces: list[Piece] = []
    breaks, start = True, 0

    def add(text: str) -> None:
        nonlocal breaks, current
        if current.tag == "head" and text.strip():
            current = _close(current, {"head"}, set(), opened)
        if text and not current.skipped:
            pieces.append(Piece(html.unescape(text), current, breaks))
            breaks = False

    for found in MARKUP.finditer(page):
        add(page[start:found.start()])
        start = found.end()
        tag = (found["tag"] or "").lower()
        if not tag:
            continue
        breaks |= tag not in INLINE
        if found["end"]:
            current = _close(current, {tag}, set() if tag in GROUPS | {"head"} else GROUPS, opened)
        elif tag in VOID or tag in {"html", "body"} and opened[tag] and not found["attributes"].strip():
            continue
        else:
            if current.tag == "head":  # its end tag may be left out
                current = _close(current, {"head"}, set(), opened)
            if tag not in INLINE:
                current = _close(current, {"p"}, GROUPS, opened)
            if tag in ENDS:
                current = _close(current, ENDS[tag], {"ul", "ol", "dl", "table", "select"}, opened)
            path = paths.setdefault((current.path, tag), len(paths) + 1)
            if current.skipped:
                current = Element(tag, current, True, path)
            else:
                values = {name.lower(): a or b or c for name, a, b, c in ATTRIBUTE.findall(found["attributes"])}
                words = _telling_words(tag, values) if values or tag == "form" else set()
                current = Element(tag, current, _is_boilerplate(tag, values, opened), path, current.words | words,
                                  current.marked or tag in {"article", "main"} and not words,
                                  current.linked or tag == "a", min(current.level, HEADINGS.get(tag, 7)))
            opened[tag] += 1
    add(page[start:])
    return _without_notices(pieces)


def _without_notices(pieces: list[Piece]) -> list[Piece]:
    """Leaves out the pieces with telling words around them.

    A word around more than half of the text outside links tells nothing on this page and is ignored. Comments and notices
    can be longer than the article, so only text in <article> and <main> counts in this if no heading elsewhere is of a higher
    level, or all but comments, or else all.
    """
    texts = [p for p in pieces if p.text.strip() and not p.element.linked]
    uncommented = [p for p in texts if "comments" not in p.element.words]
    marked = [p for p in uncommented if p.element.marked]
    if marked and min(p.element.level for p in marked) > min(p.element.level for p in uncommented):
        marked = []
    texts = marked or uncommented or texts
    lengths: Counter[str] = Counter()
    for piece in texts:
        lengths.update(dict.fromkeys(piece.element.words, len(piece.text)))
    half = sum(len(p.text) for p in texts) / 2
    ignored = {word for word, length in lengths.items() if length > half}
    kept, breaks = [], False
    for piece in pieces:
        breaks |= piece.breaks
        if piece.element.words <= ignored:
            piece.breaks, breaks = breaks, False
            kept.append(piece)
    return kept


def path_scores(pieces: list[Piece], reach: int = 2) -> tuple[np.ndarray, np.ndarray]:
    """For every piece, the fused ratio of its tag path, as it is and smoothed over ``reach`` neighbours on each side.

    Text outside links and punctuation are summed for each path and divided by the number of its pieces.
    """
    paths = {path: i for i, path in enumerate(dict.fromkeys(p.element.path for p in pieces))}
    at = np.array([paths[p.element.path] for p in pieces])
    linked = np.array([p.element.linked for p in pieces])
    length = np.where(linked, 0, [len(p.text) for p in pieces])
    marks = np.array([sum(p.text.count(c) for c in ".,;:!?。，、") for p in pieces])
    count = np.bincount(at)
    fused = np.bincount(at, length) / count * (1 + np.bincount(at, marks) / count)
    weights = np.exp(-np.arange(-reach, reach + 1) ** 2 / (2.0 * max(reach, 1) ** 2 / 4))
    padded = np.pad(fused[at], reach, mode="edge")
    return fused[at], np.convolve(padded, weights / weights.sum(), mode="valid")


def _is_content(pieces: list[Piece]) -> np.ndarray:
    """Which pieces the main text must hold.

    These are the pieces whose path scores reach the spread of all scores, and all headings. <article> and <main> belong to it
    whole; next to them a piece needs a high path of its own, not only neighbours with one, and headings count only if they
    are of a higher level than any inside.
    """
    own, smoothed = path_scores(pieces)
    least = min(smoothed.std(), smoothed.max())
    marked = np.array([p.element.marked for p in pieces])
    levels = np.array([p.element.level for p in pieces])
    if marked.any():
        return marked | (own >= least) | (levels < levels[marked].min())
    return (own >= least) | (smoothed >= least) | (levels < 7)


def _without_link_lists(pieces: list[Piece]) -> list[Piece]:
    """Leaves out blocks of nothing but links where two or more follow each other: their tag paths hold no text of their own.

    A link alone between paragraphs stays, and so do headings that are links.
    """
    own, _ = path_scores(pieces)
    starts = [i for i, p in enumerate(pieces) if p.breaks or i == 0]
    blocks = [range(a, b) for a, b in zip(starts, starts[1:] + [len(pieces)]) if any(pieces[i].text.strip() for i in range(a, b))]
    bare = [all(own[i] == 0 and pieces[i].element.level == 7 for i in block if pieces[i].text.strip()) for block in blocks]
    left_out = {i for n, block in enumerate(blocks) if bare[n] and any(bare[max(n - 1, 0):n] + bare[n + 1:n + 2]) for i in block}
    return pieces if all(bare) else [p for i, p in enumerate(pieces) if i not in left_out]


def _container(pieces: list[Piece]) -> Element:
    """The lowest group of elements that holds all of ``pieces``, or the <article> or <main> around it."""
    def chain(element: Element | None) -> list[Element]:
        found = []
        while element:
            found.append(element)
            element = element.parent
        return found[::-1]

    # Pieces are in page order, so what holds the first and the last holds all.
    top = None
    for first, last in zip(chain(pieces[0].element), chain(pieces[-1].element)):
        if first is not last or top and first.tag not in GROUPS:
            break
        top = first
        if top.tag in {"article", "main"}:
            break
    return top


def main_text(page: str | None) -> str:
    """Main text of a page: character references decoded, white space in a block made one space, blocks joined by one.

    Null, an empty page and one with no text outside menus and the like give an empty string.
    """
    pieces = parse(page or "")
    worded = [p for p in pieces if p.text.strip()]
    if not worded:
        return ""
    top = _container([p for p, is_content in zip(worded, _is_content(worded)) if is_content])
    inside: dict[int, bool] = {}

    def within(element: Element) -> bool:
        chain, at = [], element
        while at and id(at) not in inside and at is not top:
            chain.append(id(at))
            at = at.parent
        answer = at is top or at is not None and inside[id(at)]
        inside.update(dict.fromkeys(chain, answer))
        return answer

    inner = _without_link_lists([p for p in pieces if within(p.element)])
    return " ".join("".join((" " if p.breaks else "") + p.text for p in inner).split())


def extract_main_text(page: Column) -> Column:
    """``main_text`` of a column of whole pages."""
    @F.pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        return pages.map(main_text)

    return extract(page)


def page_texts(spark: SparkSession, tables_root: str) -> DataFrame:
    """The main text of every page, without menus, notices, comments and markup."""
    pages = read_table(spark, tables_root, "pages")
    texts = pages.select("page_id", "url", extract_main_text(field("html")).alias("text"))
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))
