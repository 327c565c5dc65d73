"""Parse HTML into trees of block elements with text blocks as leaves. Tolerates malformed markup."""

import re
from collections import Counter
from collections.abc import Iterable
from html import unescape

import numpy as np

from fundflow.llm.arrays import lengths_to_offsets

# Tags that start a new text block, grouped by their typical role.
_TAGS_BY_KIND = {
    "box": "div section center address details summary hgroup figure figcaption",
    "article": "article",
    "main": "main",
    "header": "header",
    "paragraph": "p pre blockquote",
    "headline": "h1",
    "heading": "h2 h3 h4 h5 h6",
    "list": "ul ol li dl dt dd",
    "table": "table caption thead tbody tfoot tr td th",
    "furniture": "nav aside footer form fieldset menu dialog",
    "control": "button select option label template svg object audio video canvas",
}
NODE_KINDS = ("text", *_TAGS_BY_KIND)
_TEXT = NODE_KINDS.index("text")
_BOX = NODE_KINDS.index("box")
_KIND_BY_TAG = {
    tag: NODE_KINDS.index(kind)
    for kind, tags in _TAGS_BY_KIND.items()
    for tag in tags.split()
}

# Void elements and document-level elements, which are never pushed onto the open-element stack.
_NEVER_OPENED_TAGS = frozenset(
    "area base col embed img input link meta param source track wbr html head body".split()
)
# Elements with an optional end tag, mapped to the start tags that implicitly close them.
_IMPLICITLY_CLOSED_BY = {
    "p": _KIND_BY_TAG.keys() - _TAGS_BY_KIND["control"].split(),
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
    "option": {"option"},
}
_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
        | (script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)
        | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)
        | [!?][^>]*+(?:>|\Z))""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)

UNNAMED, NAMED_CONTENT, NAMED_FURNITURE = range(3)
_ATTRIBUTE = re.compile(r"""([^\s=]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
# Keywords commonly found in an element's class, id or role attribute.
_CONTENT_WORDS = frozenset("article body content entry main post story text".split())
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert adverts advertisement alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies copyright dialog discussion foot footer gdpr
    login masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo
    recommended related replies reply responses search share side sidebar signup social sponsor
    sponsored subscribe tags toolbar topbar widget""".split()
)


def _classify_attributes(attributes: str) -> int:
    """Classify an element by its attributes. Hidden elements count as boilerplate."""
    values = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes)
    }
    names = " ".join(
        values.get(name, "") for name in ("class", "id", "role", "itemprop")
    )
    words = {word.lower() for word in _NAME_WORD.findall(names)}
    is_hidden = "hidden" in values or "display:none" in values.get("style", "").replace(
        " ", ""
    )
    if is_hidden or words & _BOILERPLATE_WORDS:
        return NAMED_FURNITURE
    if words & _CONTENT_WORDS:
        return NAMED_CONTENT
    return NAMED_FURNITURE if "header" in words else UNNAMED


class _PageParser:
    """Parse a page into (parent, depth, kind, attribute class, text, link length) node tuples."""

    def __init__(self, nodes: list[tuple], attr_class_cache: dict[str, int]):
        self._nodes = nodes
        self._namings = attr_class_cache
        # Open-element stack of (tag, index of its own or enclosing node, that node's tag).
        self._open = [("", len(nodes), "")]
        self._n_open = Counter()
        self._parts, self._linked = [], 0
        nodes.append((len(nodes), 0, _BOX, UNNAMED, "", 0))

    def parse(self, html: str) -> None:
        tokens = _MARKUP.split(html)
        for index in range(0, len(tokens), 5):
            if text := tokens[index]:
                self._parts.append(unescape(text))
                self._linked += len(text) if self._n_open["a"] else 0
            _, slash, tag, attributes = tokens[index + 1 : index + 5] or [None] * 4
            if slash:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
        self._end_block()

    def _add(
        self, kind: int, attr_class: int = UNNAMED, text: str = "", linked: int = 0
    ) -> int:
        parent = self._open[-1][1]
        self._nodes.append(
            (parent, self._nodes[parent][1] + 1, kind, attr_class, text, linked)
        )
        return len(self._nodes) - 1

    def _end_block(self) -> None:
        if self._parts:
            if text := " ".join("".join(self._parts).split()):
                self._add(_TEXT, text=text, linked=min(self._linked, len(text)))
            self._parts, self._linked = [], 0

    def _start(self, tag: str, attributes: str) -> None:
        if tag in ("br", "hr"):
            self._parts.append(" ")
            return
        if tag in _NEVER_OPENED_TAGS or (tag == "svg" and attributes.endswith("/")):
            return
        if (attr_class := self._namings.get(attributes)) is None:
            attr_class = self._namings[attributes] = _classify_attributes(attributes)
        if tag in _KIND_BY_TAG or attr_class == NAMED_FURNITURE:
            self._end_block()
            while tag in _IMPLICITLY_CLOSED_BY.get(self._open[-1][2], ()):
                self._end(self._open[-1][2])
            self._open.append(
                (tag, self._add(_KIND_BY_TAG.get(tag, _BOX), attr_class), tag)
            )
        else:
            self._open.append((tag, *self._open[-1][1:]))
        self._n_open[tag] += 1

    def _end(self, tag: str) -> None:
        if tag in _KIND_BY_TAG or tag == self._open[-1][2]:
            self._end_block()
        open_count = self._n_open[tag]
        while open_count and self._n_open[tag] == open_count:
            if self._open[-1][1] != self._open[-2][1]:
                self._end_block()
            self._n_open[self._open.pop()[0]] -= 1


class DomForest:
    """DOM nodes of multiple pages, stored as arrays in page order. Each root is its own parent.

    Scripts, styles, titles and comments are dropped. Inline markup is flattened, character
    references are decoded, and whitespace within a block is collapsed to single spaces.
    """

    def __init__(self, pages: Iterable[str | None]):
        nodes, attr_class_cache = [], {}
        for html in pages:
            _PageParser(nodes, attr_class_cache).parse(html or "")
        parent, depth, kind, attr_class, self.texts, linked = zip(*nodes)
        self.parent = np.array(parent)
        depth = np.array(depth)
        self.kind = np.array(kind)
        self.naming = np.array(attr_class)
        self.linked = np.array(linked)
        self.length = np.array([len(text) for text in self.texts])
        self.page = np.cumsum(depth == 0) - 1
        depth_order = np.argsort(depth, kind="stable")
        self.roots, *self.levels = np.split(
            depth_order, lengths_to_offsets(np.bincount(depth))[1:-1]
        )

    def is_kind(self, *kinds: str) -> np.ndarray:
        return np.isin(self.kind, [NODE_KINDS.index(kind) for kind in kinds])

    def sum_below(self, values: np.ndarray) -> np.ndarray:
        """Return the sum of ``values`` over each node's subtree, including the node itself."""
        sums = values.astype(float)
        for level in reversed(self.levels):
            np.add.at(sums, self.parent[level], sums[level])
        return sums

    def within(self, mask: np.ndarray) -> np.ndarray:
        """Return whether ``mask`` is set for each node or any of its ancestors."""
        is_within = mask.copy()
        for level in self.levels:
            is_within[level] |= is_within[self.parent[level]]
        return is_within
