"""Main text of web pages by tree scoring.

Every paragraph passes points for its length and commas to its ancestors, the
nearest getting most. An element's points are discounted by the share of its
text that lies in links. The best container is kept, with all siblings that
aren't mainly links. What names itself page furniture (menus, footers,
adverts, comments, ...) is taken out first.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
UNSEEN = frozenset("script style noscript template head title iframe object svg canvas math audio video".split())
FURNITURE = UNSEEN | frozenset("nav footer aside button select textarea dialog menu".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark nobr q rp rt ruby s samp "
    "small span strike strong sub sup time tt u var wbr".split()
)
# An opening tag ends an open element of these kinds.
ENDS = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
    "th": {"td", "th"}, "option": {"option"}, "tbody": {"tr", "td", "th", "thead", "tbody"},
}
PARAGRAPH_ENDS = {"p"}
# No implied end reaches beyond these.
SCOPES = frozenset("table ul ol dl div article section main body html td th blockquote aside form".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
HEADING_ENDS = PARAGRAPH_ENDS | HEADINGS
FURNITURE_NAMES = frozenset(
    "ad ads adv advert adverts advertisement advertising adsense banner breadcrumb breadcrumbs comment comments consent "
    "cookie cookies copyright discussion disqus footer gdpr header login masthead menu modal nav navbar navigation "
    "newsletter notice notices pager pagination popup promo promoted promotion recommended related replies reply respond "
    "search share sharing sidebar signup skyscraper social sponsor sponsored subscribe subscription toolbar widget".split()
)
# Words that go with those in the names of furniture and say nothing about a passage's subject.
LAYOUT_WORDS = frozenset(
    "area article articles author bar block body bottom box button buttons card cards col column container content count "
    "entry facebook feed footer form google group head heading holder icon icons inline inner item items left line link links "
    "list main media meta more network news outer page panel policy post posts primary reader readers right row section site "
    "slot stories story text this thread title top twitter unit user users view wrap wrapper".split()
)
FURNITURE_ROLES = frozenset("navigation banner contentinfo complementary search dialog alert alertdialog menu menubar form".split())
# Readers' words can outweigh the article, so their length says nothing.
DISCUSSION_NAMES = frozenset("comment comments discussion disqus replies reply respond".split())
# has-sidebar, content-with-sidebar: what stands beside or in the element, not what it is
LAYOUT = re.compile(r"(?<![A-Za-z])(?:has|without|with|no)[-_A-Z]\S*")
HIDDEN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)
NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Any markup: a comment, a tag, or what browsers take for a comment.
MARKUP = re.compile(r"<(?:(?P<comment>!--)|(?P<slash>/?)(?P<tag>[a-zA-Z][^\s/>]*+)|[!?/])")
COMMENT_END = re.compile(r"--!?>")
# The possessive parts keep a tag that never ends from being read again and again.
ATTRIBUTE = re.compile(r"""[\s/]*+(?P<name>[^\s/>][^\s/>=]*+)(?:\s*+=\s*+(?P<value>"[^"]*+"|'[^']*+'|[^\s>]*+))?+""")
QUOTED = re.compile(r"""(["']).*\1""", re.S)
# What these hold is no markup.
RAW_TEXT = {tag: re.compile(rf"</{tag}(?=[\s/>])", re.I) for tag in ("script", "style", "textarea", "title", "iframe", "noembed", "noframes", "xmp")}


class Element:
    __slots__ = ("tag", "parent", "parts", "named", "inside", "points", "chars", "linked")

    def __init__(self, tag: str, parent: Element | None, named: str = "", inside: bool = False):
        self.tag, self.parent, self.named = tag, parent, named
        self.inside = inside  # in the part that the page marks as its main one
        self.parts: list = []  # texts and elements in page order
        self.points, self.chars, self.linked = 0.0, 0, 0

    def elements(self) -> list[Element]:
        return [p for p in self.parts if isinstance(p, Element)]


def tags_and_text(html: str) -> Iterator[tuple[str, str, dict]]:
    """("text", data, {}), ("start", tag, attributes) and ("end", tag, {}) in page order, in linear time.

    As in browsers, declarations and what else starts with ``<!`` or ``<?`` are
    comments, and a comment or tag that never ends takes the rest of the page.
    """
    at, end = 0, len(html)
    while at < end:
        found = MARKUP.search(html, at)
        begin = found.start() if found else end
        if begin > at:
            yield "text", unescape(html[at:begin]), {}
        if not found:
            return
        tag = (found["tag"] or "").lower()
        at = found.end()
        if found["comment"]:
            close = COMMENT_END.search(html, at - 2)  # <!--> is a whole comment
            at = close.end() if close else end
        elif not tag:
            at = html.find(">", begin) + 1 or end
        else:
            attrs = {}
            while attr := ATTRIBUTE.match(html, at):
                value = attr["value"] or ""
                attrs.setdefault(attr["name"].lower(), unescape(value[1:-1] if QUOTED.fullmatch(value) else value))
                at = attr.end()
            at = html.find(">", at) + 1
            if not at:
                return
            yield "end" if found["slash"] else "start", tag, attrs
            if tag in RAW_TEXT and not found["slash"]:
                close = RAW_TEXT[tag].search(html, at)
                at = close.start() if close else end


class TreeBuilder:
    """Builds the element tree of a page, closing what authors leave open."""

    def __init__(self):
        self.root = self.at = Element("html", None)
        self.open: Counter = Counter()  # elements around the current place, by tag

    def feed(self, html: str) -> None:
        for kind, value, attrs in tags_and_text(html):
            if kind == "text":
                self.at.parts.append(value)
            elif kind == "start":
                self.start(value, attrs)
            else:
                self.end(value)

    def _close(self, node: Element) -> None:
        """Go on beside ``node``, which ends here with all elements in it."""
        while self.at is not node.parent:
            self.open[self.at.tag] -= 1
            self.at = self.at.parent

    def start(self, tag: str, attrs: dict) -> None:
        if tag in VOID:
            self.at.parts.append(" " if tag in INLINE else Element(tag, self.at))
            return
        if tag in ("html", "body"):
            return
        ends = ENDS.get(tag, HEADING_ENDS if tag in HEADINGS else PARAGRAPH_ENDS)
        if tag not in INLINE and any(self.open[t] for t in ends):
            node = self.at
            while node.parent and node.tag not in ends and node.tag not in SCOPES:
                node = node.parent
            if node.parent and node.tag in ends:
                self._close(node)
                if tag == "tr" and self.at.tag == "tr":
                    self._close(self.at)
        inside = self.at.inside or (self.at.tag in ("article", "main") and not self.at.named)
        self.at.parts.append(child := Element(tag, self.at, _furniture_kind(tag, attrs, inside), inside))
        self.at = child
        self.open[tag] += 1

    def end(self, tag: str) -> None:
        if not self.open[tag]:
            return
        node = self.at
        while node.tag != tag:
            if tag in INLINE and node.tag in SCOPES:
                return
            node = node.parent
        self._close(node)


def _furniture_kind(tag: str, attrs: dict, inside: bool) -> str:
    """What the attributes make of an element: "hidden", "discussion", other "furniture", perhaps "topic", or nothing of these.

    Inside the main part a name may also tell what a passage is about, such as
    ``related-work`` or ``search-trees``. So there, a name with words that furniture
    doesn't have makes a "topic", which goes only if it holds no prose.
    """
    if "hidden" in attrs or attrs.get("aria-hidden") == "true" or HIDDEN.search(attrs.get("style", "")):
        return "hidden"
    names = LAYOUT.sub("", f"{attrs.get('class', '')} {attrs.get('id', '')}").split()
    kinds = set()
    for name in names if tag not in HEADINGS else ():
        parts = {part.lower() for part in NAME_PART.findall(name)}
        if parts & FURNITURE_NAMES:
            sure = not inside or all(len(part) < 2 or part in FURNITURE_NAMES or part in LAYOUT_WORDS for part in parts)
            kinds.add("topic" if not sure else "discussion" if parts & DISCUSSION_NAMES else "furniture")
    if attrs.get("role", "").lower() in FURNITURE_ROLES:
        kinds.add("furniture")
    return next((kind for kind in ("discussion", "furniture", "topic") if kind in kinds), "")


def _walk(root: Element) -> list[Element]:
    """All elements, parents before children."""
    order = [root]
    for node in order:
        order.extend(node.elements())
    return order


def _is_page_header(node: Element) -> bool:
    return node.tag == "header" and node.parent.tag not in ("article", "main")


def _text_holders(order: list[Element]) -> set[Element]:
    """Forms and elements named as furniture that hold most of the page's text outside links and discussions."""
    counted, chars = {order[0]}, dict.fromkeys(order, 0)
    for node in order[1:]:
        if node.parent in counted and node.tag not in FURNITURE | {"a"} and node.named not in ("hidden", "discussion"):
            if not _is_page_header(node):
                counted.add(node)
    for node in reversed(order):
        if node in counted:
            chars[node] += sum(len(" ".join(p.split())) for p in node.parts if isinstance(p, str))
            if node.parent:
                chars[node.parent] += chars[node]
    return {node for node in counted if (node.named or node.tag == "form") and 2 * chars[node] > chars[order[0]]}


def _prose_topics(order: list[Element]) -> set[Element]:
    """Elements named as a topic, or by their own heading, that hold a paragraph and aren't mainly links."""
    if not any(node.inside and node.named for node in order):
        return set()
    chars, linked, paragraphs = (dict.fromkeys(order, 0) for _ in range(3))
    for node in reversed(order):
        chars[node] += sum(len(" ".join(p.split())) for p in node.parts if isinstance(p, str))
        linked[node] = chars[node] if node.tag == "a" else linked[node]
        paragraphs[node] += node.tag == "p"
        if node.parent:
            for count in (chars, linked, paragraphs):
                count[node.parent] += count[node]
    return {
        node for node in order
        if node.inside and (node.named == "topic" or _is_discussion_chapter(node)) and paragraphs[node] and 2 * linked[node] <= chars[node]
    }


def _is_discussion_chapter(node: Element) -> bool:
    """Whether this is the chapter of that name that papers have, not what readers wrote."""
    if node.named != "discussion" or node.tag != "section":
        return False
    heading = next((part for part in node.elements() if part.tag in HEADINGS), None)
    return heading is not None and [p.strip(" \n.:0123456789").lower() for p in heading.parts if isinstance(p, str)] == ["discussion"]


def _prune(root: Element) -> None:
    """Take out page furniture.

    A form, or an element only named so, stays if it holds the page's heading or
    main part. On pages that mark no main part, it also stays if it holds most of the text.
    """
    order = _walk(root)
    main_parts = {
        node for node in order if (node.tag == "main" and node.named != "hidden") or (node.tag == "article" and not node.named)
    }
    wraps = set(main_parts or _text_holders(order)) | _prose_topics(order)
    for node in reversed(order):
        if node in wraps or node.tag == "h1":
            wraps.add(node.parent)

    def stays(node: Element) -> bool:
        optional = node.named or node.tag == "form"
        return node.tag not in FURNITURE and not _is_page_header(node) and (not optional or node in wraps)

    for node in order:
        node.parts = [part for part in node.parts if isinstance(part, str) or stays(part)]


def _blocks(node: Element, out: list[str], line: list[str]) -> None:
    """Append the text blocks below ``node``; ``line`` collects the one that is open."""
    stack = [iter(node.parts)]
    owners = [node]
    while stack:
        part = next(stack[-1], None)
        if isinstance(part, str):
            line.append(part)
            continue
        owner = owners.pop() if part is None else part
        if owner.tag not in INLINE:
            if text := " ".join("".join(line).split()):
                out.append(text)
            line.clear()
        if part is None:
            stack.pop()
        else:
            stack.append(iter(part.parts))
            owners.append(part)


def _score(order: list[Element]) -> None:
    """Measure text and links, and pass each paragraph's points on to its ancestors."""
    for node in reversed(order):
        texts = [" ".join(p.split()) for p in node.parts if isinstance(p, str)]
        node.chars += sum(map(len, texts))
        if node.tag == "a":
            node.linked = node.chars
        # inline text counts for the block around it
        commas = sum(t.count(",") for t in texts) + node.points
        if node.parent:
            node.parent.chars += node.chars
            node.parent.linked += node.linked
            if node.tag in INLINE:
                node.parent.points, node.points = node.parent.points + commas, 0.0
                continue
        node.points = commas
    direct = {node: node.points for node in order}
    for node in order:
        node.points = 0.0
    for node in order:
        own = node.chars - sum(c.chars for c in node.elements() if c.tag not in INLINE)
        if node.tag in INLINE or own <= 0:
            continue
        points = (1 + direct[node] + min(own / 100, 5)) * (1 - node.linked / node.chars)
        ancestor, part = node.parent or node, 1.0
        while ancestor and part > 0.001:
            ancestor.points += points * part
            ancestor, part = ancestor.parent, part / 2


def main_text(html: str | None) -> str:
    """The article of a page as plain text, one line per block; empty if there is none."""
    builder = TreeBuilder()
    builder.feed(html or "")
    _prune(builder.root)
    order = _walk(builder.root)
    _score(order)
    value = {node: node.points * (1 - node.linked / node.chars) for node in order if node.chars and node.tag not in INLINE}
    if not value:
        return ""
    best = max(value, key=value.get)  # the first of equals, so the outermost
    # a part of an article stands for the whole
    node = best
    while node := node.parent:
        if node.tag in ("article", "main"):
            best = node
    whole = Element("div", None)
    whole.parts = [best]
    if best.parent and best.tag not in ("article", "main"):
        whole.parts = [
            part for part in best.parent.parts
            if isinstance(part, str) or part is best or _is_prose(part) or value.get(part, 0) >= 2
        ]
    out: list[str] = []
    _blocks(whole, out, [])
    return "\n".join(out)


def _is_prose(node: Element) -> bool:
    """Whether the text isn't mainly links; paragraphs may have more of them than lists and lines."""
    paragraphs = any(part.tag == "p" and part.chars for part in _walk(node))
    return node.linked <= node.chars / (2 if paragraphs else 4)


def extract_text(pages: DataFrame) -> DataFrame:
    """``pages`` with a column ``text``: the main text of ``html``, empty for NULL and for pages without any.

    Character references are decoded and white space inside a block becomes one
    space. All other columns stay; a column named ``text`` is replaced.
    """

    @F.arrow_udf("string")
    def extract(html: pa.Array) -> pa.Array:
        return pa.array([main_text(t.as_py()) for t in html], pa.string())

    return pages.withColumn("text", extract(F.col("html").cast("string")))
