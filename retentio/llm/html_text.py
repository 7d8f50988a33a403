"""Main text of web pages by scoring the document tree.

Every paragraph passes points for its length and its commas to its container and half of
them to the next one up; a container's points are reduced by the share of its text that is
links. The best container is kept together with its headings and any sibling that scores
well, or the whole ``article`` or ``main`` element that holds it. Menus, footers and scripts are
left out before scoring. So are hidden elements, headers, sidebars, notices, adverts, forms and
reader comments, which are known by their names; but a name can also describe a layout, so an
element that holds an article or most of the text is scored like any other. Inside an article a
name must consist of such words alone, as other names there speak of its subject.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Elements whose content is raw text up to their end tag, never page text.
RAW = ("script", "style", "textarea", "title", "xmp", "iframe", "noembed", "noframes")
#: Elements left out with everything inside.
DROPPED = {"head", "nav", "footer", "aside", "button", "select", "noscript", "template", "svg", "object",
           "dialog", "menu", "canvas", "audio", "video", "datalist", *RAW}
#: Words in a class, id or role that mark page furniture.
FURNITURE = {"ad", "ads", "advert", "adverts", "advertisement", "advertising", "banner", "sponsor", "sponsored",
             "promo", "promotion", "sidebar", "aside", "menu", "nav", "navbar", "navigation", "breadcrumb",
             "breadcrumbs", "footer", "cookie", "cookies", "consent", "gdpr", "notice", "alert", "popup", "modal",
             "overlay", "newsletter", "subscribe", "subscription", "comment", "comments", "disqus", "respond",
             "replies", "share", "sharing", "social", "related", "recommended", "pagination", "pager", "widget",
             "toolbar", "masthead", "login", "signup", "search", "complementary", "contentinfo"}
#: Words that say nothing by themselves beside those.
COMPANIONS = {"bar", "block", "box", "button", "buttons", "container", "form", "icons", "inner", "item", "items", "link",
              "links", "list", "panel", "posts", "section", "slot", "unit", "wrapper"}
#: Elements that begin and end a block of text.
BLOCKS = {"address", "article", "blockquote", "body", "caption", "center", "dd", "details", "div", "dl", "dt",
          "fieldset", "figcaption", "figure", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hgroup", "hr", "html",
          "legend", "li", "main", "ol", "p", "pre", "section", "summary", "table", "tbody", "td", "tfoot", "th",
          "thead", "tr", "ul"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6", "header", "hgroup"}
#: Elements that a new element of the key's kind closes, up to the nearest container named last.
CLOSES = {"li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
          "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"})}
VOID = {"hr", "br", "img", "input", "meta", "link", "area", "base", "col", "embed", "source", "track", "wbr"}

#: One attribute, as browsers read it: only a quote right after the equals sign opens a quoted value.
ATTRIBUTE = r"""[^\s/>][^\s/>=]*+(?:\s*+=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>"'][^\s>]*+))?+"""
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)"
    rf"|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<attributes>(?:[\s/]++|{ATTRIBUTE})*+)(?:>|\Z)", re.S)
ATTRIBUTE_PARTS = re.compile(r"""([^\s/>][^\s/>=]*+)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|([^\s>"'][^\s>]*+)))?+""")
RAW_END = {tag: re.compile(rf"</{tag}[\s/>]", re.I) for tag in RAW}
INVISIBLE = re.compile(r"display\s*:\s*none", re.I)
WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class _Element:
    __slots__ = ("tag", "parent", "depth", "dropped", "named", "article", "holds_article", "points", "chars", "link_chars")

    def __init__(self, tag: str, parent: _Element | None, dropped: bool, named: bool = False):
        self.tag, self.parent, self.dropped, self.named = tag, parent, dropped, named
        self.depth = parent.depth + 1 if parent else 0
        #: The innermost article around it, or None.
        self.article: _Element | None = self if tag in ("article", "main") else parent and parent.article
        self.holds_article = False
        self.points = 0.0
        self.chars = self.link_chars = 0

    def within(self) -> Iterator[_Element]:
        element: _Element | None = self
        while element:
            yield element
            element = element.parent


def _names_furniture(name: str, in_article: bool) -> bool:
    """Whether one name of an element marks page furniture."""
    words = {word.lower() for word in WORD.findall(name)}
    if in_article:
        return bool(words & FURNITURE) and words <= FURNITURE | COMPANIONS
    return bool(words & (FURNITURE | {"header"}))


def _judge(element: _Element, tag: str, attributes: str) -> tuple[bool, bool]:
    """Whether a new element inside ``element`` is dropped, and whether its name marks furniture."""
    if element.dropped or tag in DROPPED:
        return True, False
    in_article = element.article is not None
    if tag == "header":
        return False, not in_article
    if tag in ("html", "body", "article", "main") or in_article and tag in HEADINGS:
        return False, False
    if tag == "form" or not attributes:
        return False, tag == "form"
    values = {name.lower(): a or b or c for name, a, b, c in reversed(ATTRIBUTE_PARTS.findall(attributes))}
    hidden = ("hidden" in values or values.get("aria-hidden", "").lower() == "true"
              or INVISIBLE.search(values.get("style", "")) is not None)
    names = " ".join(unescape(values.get(name, "")) for name in ("class", "id", "role")).split()
    return False, hidden and not in_article or any(_names_furniture(name, in_article) for name in names)


def _blocks(html: str) -> tuple[list[_Element], list[tuple[_Element, str, int]]]:
    """The page's elements, each after those around it, and its blocks of text in order: their
    element, text and characters inside links."""
    here = _Element("", None, False)
    elements = [here]
    # How many elements of a kind are open, so that nobody looks for one where there is none.
    n_open: Counter[str] = Counter()
    blocks: list[tuple[_Element, str, int]] = []
    pieces: list[str] = []
    linked: list[str] = []
    in_link = False

    def flush() -> None:
        if pieces:
            text = " ".join(unescape("".join(pieces)).split())
            if text and not here.dropped:
                blocks.append((here, text, min(len(text), len(" ".join(unescape("".join(linked)).split())))))
            pieces.clear()
            linked.clear()

    def leave(element: _Element) -> None:
        """Close ``element`` and all inside it."""
        nonlocal here
        while here is not element.parent:
            n_open[here.tag] -= 1
            here = here.parent

    at = 0
    while at < len(html):
        found = MARKUP.search(html, at)
        text = html[at:found.start()] if found else html[at:]
        if text and not here.dropped:
            pieces.append(text)
            if in_link:
                linked.append(text)
        if not found:
            break
        at = found.end()
        tag = (found["tag"] or "").lower()
        if not tag:
            continue
        if tag == "a":
            in_link = not found["end"]
        elif tag == "br":
            pieces.append(" ")
        if tag in VOID and tag != "hr" or tag not in BLOCKS and tag not in DROPPED and not found["attributes"]:
            continue
        if found["end"]:
            target = next(e for e in here.within() if e.tag == tag) if n_open[tag] else None
            if target and target.parent:
                flush()
                leave(target)
                in_link = False
            continue
        dropped, named = _judge(here, tag, found["attributes"])
        if tag not in BLOCKS and not dropped and not named:
            continue
        if tag in BLOCKS or tag in DROPPED and tag not in RAW:
            flush()
            in_link = False
            closed, limit = CLOSES.get(tag, ({"p"}, {"td", "th", "table", "button"}))
            for element in here.within() if n_open["p"] or any(n_open[t] for t in closed) else ():
                if element.tag in limit or not element.parent:
                    break
                if element.tag in closed or element.tag == "p":
                    leave(element)
                    dropped, named = _judge(here, tag, found["attributes"])
                    break
        if tag in RAW:
            end = RAW_END[tag].search(html, at)
            close = html.find(">", end.start()) if end else -1
            at = close + 1 if close >= 0 else len(html)
        elif tag != "hr" and not found["attributes"].endswith("/") or tag in BLOCKS - {"hr"}:
            if tag not in BLOCKS and not here.dropped:
                flush()
            if tag in ("article", "main") and not dropped:
                for above in here.within():
                    if above.holds_article:
                        break
                    above.holds_article = True
            here = _Element(tag, here, dropped, named)
            elements.append(here)
            n_open[tag] += 1
    flush()
    return elements, blocks


def _measure(elements: list[_Element], blocks: list[tuple[_Element, str, int]]) -> None:
    """Give all elements their points and lengths, as ``blocks`` have them."""
    for element in elements:
        element.points, element.chars, element.link_chars = 0.0, 0, 0
    for element, text, link_chars in blocks:
        points = 0.0 if element.tag in HEADINGS else 1 + text.count(",") + min(len(text) / 100, 3.0)
        container = element.parent if element.tag in ("p", "pre", "li", "blockquote") and element.parent else element
        container.points += points
        if container.parent:
            container.parent.points += points / 2
        element.chars += len(text)
        element.link_chars += link_chars
    for element in reversed(elements[1:]):
        element.parent.chars += element.chars
        element.parent.link_chars += element.link_chars


def _score(element: _Element) -> float:
    return element.points * (1 - element.link_chars / max(element.chars, 1))


def _inside(elements: list[_Element], marked: set[_Element]) -> set[_Element]:
    """The ``marked`` elements and all inside them."""
    found: set[_Element] = set()
    for element in elements:
        if element in marked or element.parent in found:
            found.add(element)
    return found


def _without_furniture(elements: list[_Element], blocks: list[tuple[_Element, str, int]]) -> list[tuple[_Element, str, int]]:
    """The blocks outside elements whose name marks furniture.

    Elements around an article do not count as furniture. Nor do those with most of the text of
    their article or page, if nothing outside them scores a fifth of what they hold.
    """
    named = {e for e in elements if e.named and not e.holds_article}
    if not named:
        return blocks
    _measure(elements, blocks)
    large = {e for e in named if 2 * e.chars > (e.article or elements[0]).chars}

    def outside(furniture: set[_Element]) -> list[tuple[_Element, str, int]]:
        left_out = _inside(elements, furniture)
        return [b for b in blocks if b[0] not in left_out]

    def highest(left: list[tuple[_Element, str, int]]) -> float:
        _measure(elements, left)
        return max(map(_score, elements))

    rest = outside(named)
    if large:
        wider = outside(named - large)
        if highest(rest) < highest(wider) / 5:
            return wider
    return rest


def main_text(html: str | None) -> str:
    """The main text of a page: its blocks in page order, separated by an empty line."""
    elements, blocks = _blocks(html or "")
    blocks = _without_furniture(elements, blocks)
    if not blocks:
        return ""
    _measure(elements, blocks)
    best = max((e for e in elements if e.chars), key=lambda e: (_score(e), e.depth))
    if best.article:
        kept = {best.article}
    else:
        enough = max(10.0, _score(best) / 5)
        kept = {e for e in elements if e is best or e.chars and e.parent is best.parent and e.parent and (
            e.tag in HEADINGS or _score(e) >= enough
            or e.tag == "p" and e.chars > 80 and e.link_chars < e.chars / 4)}
    # Beside the best container, names are to be trusted: reader comments can be articles too.
    around = set(best.within())
    kept = _inside(elements, kept) - _inside(elements, {e for e in elements if e.named and e not in around})
    return "\n\n".join(text for element, text, _ in blocks if element in kept)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Main text of every page: ``page_id``, ``url``, ``text`` and ``n_chars`` (its code points).

    The whole page is read. Null or empty pages, and pages without text of their own, give
    an empty text. Repeated rows give repeated results, other columns are ignored, and an
    empty table gives an empty result.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html.as_py()) for html in batch.column(2)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                ["page_id", "url", "text", "n_chars"])

    columns = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"))
    return columns.mapInArrow(extract, "page_id long, url string, text string, n_chars long")
