"""Parse HTML pages into trees of block elements with text leaves, handling malformed markup as a browser would."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable
from html.parser import HTMLParser

import pandas as pd

# In training pages, this attribute labels an element's text as main text ("1") or boilerplate ("0").
LABEL_ATTRIBUTE = "data-main-text"

# HTML block elements, grouped by the node kind used in feature extraction.
BLOCK_KINDS = {
    "box": "div section center details hgroup fieldset address summary",
    "paragraph": "p pre blockquote",
    "headline": "h1",
    "heading": "h2 h3 h4 h5 h6",
    "list": "ul ol dl table thead tbody tfoot tr figure",
    "item": "li dt dd td th caption figcaption",
    "article": "article main",
    "header": "header",
    "furniture": "nav aside footer form menu dialog",
}
# Elements with non-prose content, void elements, and form controls.
IGNORED_TAGS = frozenset(
    "script style title template noscript svg iframe object canvas select textarea button".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
FORM_CONTROL_TAGS = frozenset("input select textarea button".split())
# Open elements that each start tag implicitly closes, in addition to an open paragraph.
IMPLIED_END_TAGS = {
    "li": {"li"},
    **dict.fromkeys(("dt", "dd"), {"dt", "dd"}),
    **dict.fromkeys(("td", "th"), {"td", "th"}),
    "tr": {"td", "th", "tr"},
}
# Keywords in a class, id or role that usually indicate main content or boilerplate.
CONTENT_WORDS = "article body content entry main post prose story text".split()
BOILERPLATE_WORDS = """
    ad ads advert advertisement alert author banner breadcrumb breadcrumbs byline comment comments complementary
    consent contentinfo cookie cookies copyright discussion foot footer gdpr legal login masthead menu meta modal
    nav navbar navigation newsletter notice pager pagination popup promo recommended related replies reply search
    share side sidebar signup social sponsor sponsored subscribe tags toolbar topbar widget
""".split()

NODE_COLUMNS = [
    "page",
    "parent",
    "depth",
    "kind",
    "content",
    "furniture",
    "controls",
    "label",
    "text",
    "link_chars",
]

_BLOCK_KIND_BY_TAG = {
    tag: kind for kind, tags in BLOCK_KINDS.items() for tag in tags.split()
}
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_MARKUP_START = re.compile(r"<[A-Za-z/!?]")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_DEPTH, _CONTROLS, _LABEL = map(NODE_COLUMNS.index, ("depth", "controls", "label"))


def parse_pages(pages: Iterable[str]) -> pd.DataFrame:
    """Parse pages into one row per node, in pre-order so each subtree is contiguous. A root is its own ``parent``.

    ``content`` and ``furniture`` flag elements whose attributes contain content and boilerplate keywords,
    respectively. A node of kind ``text`` holds the ``text`` between two block tags or line breaks, with
    character references decoded and whitespace collapsed.
    """
    nodes: list[list] = []
    for page_idx, html in enumerate(pages):
        parser = _BlockParser(nodes, page_idx)
        parser.feed(html)
        parser.close()
    return pd.DataFrame(nodes, columns=NODE_COLUMNS)


class _BlockParser(HTMLParser):
    """HTML parser that appends the nodes of one page to a shared list."""

    def __init__(self, nodes: list[list], page_idx: int):
        super().__init__()
        self.nodes, self.page = nodes, page_idx
        # One stack entry per open element: (tag, index of the parent node for its text, whether its text is ignored).
        self.stack = [("", len(nodes), False)]
        self.open = Counter()
        self.pieces = []
        self.link_chars = 0
        self.link_level = 0
        nodes.append([page_idx, len(nodes), 0, "box", False, False, 0, False, "", 0])

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        attributes = {name: value or "" for name, value in attrs}
        kind = _BLOCK_KIND_BY_TAG.get(tag, "box" if "-" in tag else None)
        if kind:
            while self.stack[-1][0] == "p" or self.stack[-1][0] in IMPLIED_END_TAGS.get(
                tag, ()
            ):
                self._pop()
        _, node, ignored = self.stack[-1]
        self.nodes[node][_CONTROLS] += tag in FORM_CONTROL_TAGS
        hidden = "hidden" in attributes or bool(
            _HIDDEN_STYLE.search(attributes.get("style", ""))
        )
        ignored = ignored or hidden or tag in IGNORED_TAGS
        if not ignored and (kind or tag in ("br", "hr")):
            self._end_text()
        if tag in VOID_TAGS:
            return
        if ignored or kind:
            self.stack.append(
                (
                    tag,
                    node if ignored else self._add_element(node, kind, attributes),
                    ignored,
                )
            )
            self.open[tag] += 1
        elif tag == "a" and "href" in attributes:
            self.link_level = len(self.stack)

    def handle_endtag(self, tag: str) -> None:
        if self.open[tag]:
            while self._pop() != tag:
                pass
        elif tag == "a":
            self.link_level = 0
        elif tag == "p":
            self._end_text()

    def handle_data(self, data: str) -> None:
        if not self.stack[-1][2]:
            self.pieces.append(data)
            self.link_chars += len(data) if self.link_level else 0

    def close(self) -> None:
        # Skip a truncated trailing tag or comment, which would otherwise be emitted as text.
        if not _MARKUP_START.match(self.rawdata):
            super().close()
        while self.stack:
            self._pop()

    def _pop(self) -> str:
        if not self.stack[-1][2]:
            self._end_text()
        tag = self.stack.pop()[0]
        self.open[tag] -= 1
        if self.link_level > len(self.stack):
            self.link_level = 0
        return tag

    def _add_element(self, parent: int, kind: str, attributes: dict[str, str]) -> int:
        parent_row = self.nodes[parent]
        keyword_flags = [False, False]
        label = self.nodes[parent][_LABEL]
        if attributes:
            attribute_text = " ".join(
                attributes.get(name, "") for name in ("class", "id", "role")
            )
            words = set(map(str.lower, _NAME_WORD.findall(attribute_text)))
            keyword_flags = [
                not words.isdisjoint(keywords)
                for keywords in (CONTENT_WORDS, BOILERPLATE_WORDS)
            ]
            label = (
                attributes[LABEL_ATTRIBUTE] == "1"
                if LABEL_ATTRIBUTE in attributes
                else label
            )
        self.nodes.append(
            [
                self.page,
                parent,
                parent_row[_DEPTH] + 1,
                kind,
                *keyword_flags,
                0,
                label,
                "",
                0,
            ]
        )
        return len(self.nodes) - 1

    def _end_text(self) -> None:
        if self.pieces and (text := " ".join("".join(self.pieces).split())):
            parent = self.stack[-1][1]
            depth = self.nodes[parent][_DEPTH] + 1
            label = self.nodes[parent][_LABEL]
            link_chars = min(self.link_chars, len(text))
            self.nodes.append(
                [
                    self.page,
                    parent,
                    depth,
                    "text",
                    False,
                    False,
                    0,
                    label,
                    text,
                    link_chars,
                ]
            )
        self.pieces, self.link_chars = [], 0
