"""Parse HTML into a tree of block elements whose leaves are blocks of visible text."""

import re
from collections import defaultdict
from dataclasses import dataclass
from enum import Enum, auto
from html.parser import HTMLParser

# Block tags start a new text block, void tags have no content, and hidden tags hold no page text.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p "
    "pre search section summary table tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HIDDEN_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object script select style svg template textarea "
    "title video".split()
)
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Keywords in tags, roles, classes and ids that identify page sections.
_BOILERPLATE_WORDS = frozenset(
    "ad adbox ads adsbygoogle adslot adunit adv advert advertisement advertising adverts "
    "alert alertdialog aside banner breadcrumb breadcrumbs colophon comment commentlist "
    "comments complementary consent contentinfo cookie cookiebar cookies copyright crumbs cta "
    "dialog disclaimer discussion disqus foot footer form gdpr legal login mainmenu mainnav "
    "masthead menu menubar menus modal nav navbar navigation newsletter notice notices "
    "overlay pager pagination paywall popular popup promo promos promotion rail recommended "
    "related replies reply respond responses search share sharing side sidebar sidenav signup "
    "social sponsor sponsored subnav subscribe tags toolbar topbar topnav trending widget "
    "widgets".split()
)
_HEADER_WORDS = frozenset({"header"})
_CONTENT_WORDS = frozenset("article content entry main post story".split())
# Class names that describe a layout or a topic, not the element itself.
_MODIFIER = re.compile(r"(?<!\S)(?:has|with|no|tag|category)[-_]\S*")
_NAME_WORD = re.compile(r"[A-Z]+(?![a-z])|[A-Za-z][a-z]*")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_OVERLONG_REFERENCE = re.compile(r"&#\d{100,};?")


class MarkupHint(Enum):
    """An element's role as inferred from its markup. `FURNITURE` marks boilerplate."""

    NONE = auto()
    CONTENT = auto()
    MAIN = auto()
    ARTICLE = auto()
    HEADER = auto()
    FURNITURE = auto()


@dataclass(slots=True)
class Node:
    """An element, or a text block if `tag` is empty. `linked` is the link density of `text`."""

    parent: int
    depth: int
    tag: str = ""
    classes: str = ""
    cue: MarkupHint = MarkupHint.NONE
    text: str = ""
    linked: float = 0.0


@dataclass(slots=True)
class Page:
    """A parsed page: its nodes in document order, starting with the root, and its title."""

    nodes: list[Node]
    title: str


def parse_page(html: str) -> Page:
    """Parse `html` into a tree, tolerating malformed markup. A truncated final tag is dropped."""
    builder = _TreeBuilder()
    builder.feed(_OVERLONG_REFERENCE.sub("�", html.removeprefix("﻿")))
    if not re.match(r"<[A-Za-z/!?]", builder.rawdata):
        builder.close()
    builder.end_block()
    return Page(builder.nodes, " ".join(builder.title.split()))


@dataclass(slots=True)
class _OpenElement:
    tag: str
    node: int
    # Stack indices of the nearest block tag and the nearest block or hidden tag. Caching them
    # avoids a search per tag, so parsing stays linear regardless of nesting depth.
    block: int
    scope: int
    in_link: bool = False
    in_code: bool = False
    unseen: bool = False


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.nodes = [Node(parent=-1, depth=0, tag="html")]
        self.title = ""
        self._open = [_OpenElement("", node=0, block=0, scope=0)]
        self._places = defaultdict(list)
        self._parts, self._linked = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        is_block = tag in _BLOCK_TAGS
        if is_block:
            self._end_implied(tag)
        if tag in ("br", "hr"):
            self.handle_data(" ")
        if tag in _VOID_TAGS:
            return
        index = len(self._open)
        attributes = {name: value or "" for name, value in attrs}
        parent = self._open[-1]
        hidden = "hidden" in attributes or _HIDDEN_STYLE.search(
            attributes.get("style", "")
        )
        element = _OpenElement(
            tag,
            parent.node,
            block=index if is_block else parent.block,
            scope=index if is_block or tag in _HIDDEN_TAGS else parent.scope,
            in_link=parent.in_link or (tag == "a" and "href" in attributes),
            in_code=parent.in_code or tag in ("pre", "code"),
            unseen=parent.unseen
            or tag in _HIDDEN_TAGS
            or bool(hidden and tag != "body"),
        )
        hint = (
            MarkupHint.NONE if element.in_code else _classify_element(tag, attributes)
        )
        if (is_block or hint is MarkupHint.FURNITURE) and not element.unseen:
            self.end_block()
            self._add_node(tag=tag, classes=attributes.get("class", ""), cue=hint)
            element.node = len(self.nodes) - 1
        self._open.append(element)
        self._places[tag].append(index)

    def handle_endtag(self, tag: str) -> None:
        if open_indices := self._places.get(tag):
            index = open_indices[-1]
            matched = self._open[index]
            if tag in _BLOCK_TAGS or matched.unseen or self._open[-1].block < index:
                self._close_from(index)
            elif tag == "a" and matched.in_link:
                # Closing a link inside a nested block leaves the block open.
                for element in self._open[index:]:
                    element.in_link = False
        elif tag in _BLOCK_TAGS or tag == "br":
            self.handle_data(" ")

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        if not element.unseen:
            self._parts.append(data)
            self._linked += len(" ".join(data.split())) if element.in_link else 0
        elif element.tag == "title" and not self.title:
            self.title = data

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse `<![...>` as a comment, as browsers do; the base class may raise on it."""
        return self.parse_bogus_comment(i, report)

    def end_block(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            self._add_node(text=text, linked=self._linked / len(text))
        self._parts, self._linked = [], 0

    def _add_node(self, **fields) -> None:
        parent = self._open[-1].node
        self.nodes.append(Node(parent, self.nodes[parent].depth + 1, **fields))

    def _end_implied(self, tag: str) -> None:
        tags_to_close = ("p", *_IMPLIED_END_TAGS.get(tag, ()))
        while self._open[self._open[-1].scope].tag in tags_to_close:
            self._close_from(self._open[-1].scope)

    def _close_from(self, index: int) -> None:
        if self._open[-1].node != self._open[index - 1].node:
            self.end_block()
        while len(self._open) > index:
            self._places[self._open.pop().tag].pop()


def _classify_element(tag: str, attributes: dict[str, str]) -> MarkupHint:
    if tag in ("html", "body"):
        return MarkupHint.NONE
    words, role = {tag}, attributes.get("role")
    if attributes:
        # Ignore heading ids, which usually just repeat the heading text.
        keys = ("class", "role") if tag[1:].isdigit() else ("class", "role", "id")
        names = _MODIFIER.sub("", " ".join(attributes.get(key, "") for key in keys))
        words.update(map(str.lower, _NAME_WORD.findall(names)))
    if "main" in (tag, role):
        return MarkupHint.MAIN
    if words & _BOILERPLATE_WORDS:
        return MarkupHint.FURNITURE
    if "article" in (tag, role) or attributes.get("itemprop") == "articleBody":
        return MarkupHint.ARTICLE
    if words & _HEADER_WORDS:
        return MarkupHint.HEADER
    return MarkupHint.CONTENT if words & _CONTENT_WORDS else MarkupHint.NONE
