"""A lenient parser that reduces HTML to a tree of block elements and text nodes."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape

# Tag names and words in `class`, `id` and `role` that hint at an element's purpose.
HINT_WORDS = {
    "article": "article story post entry articlebody",
    "content": "main content body text prose copy",
    "header": "header masthead topbar banner logo brand branding",
    "footer": "footer foot colophon copyright legal contentinfo",
    "menu": "nav navbar navigation menu breadcrumb breadcrumbs crumbs pager pagination skip tags",
    "sidebar": "aside sidebar side rail widget complementary related recommended popular trending",
    "advert": "ad ads advert adverts advertisement advertising adslot sponsor sponsored promo",
    "notice": "notice cookie cookies consent gdpr alert dialog modal popup overlay paywall",
    "comment": "comment comments reply replies respond responses discussion thread feedback",
    "byline": "byline author meta dateline share sharing social",
    "form": "form button label fieldset legend search login signup subscribe newsletter",
    "hidden": "hidden",
}
HINT_BITS = {kind: 1 << i for i, kind in enumerate(HINT_WORDS)}
CONTENT_HINTS = HINT_BITS["article"] | HINT_BITS["content"]
_HINT_BIT_BY_WORD = {
    word: HINT_BITS[kind]
    for kind, words in HINT_WORDS.items()
    for word in words.split()
}

_BLOCK_TAGS = frozenset(
    "address article aside blockquote body button caption center dd details dialog div dl dt "
    "fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup label legend li main "
    "menu nav ol p pre search section summary table td th tr ul".split()
)
# Elements whose content is never rendered as page text.
_SKIPPED_TAG_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?![\w-])[^>]*+>?", re.IGNORECASE)
    for tag in "script style title textarea select noscript template iframe svg canvas video "
    "audio object".split()
}
# Elements that have no content and no end tag.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HEADING_TAGS = frozenset(f"h{level}" for level in range(1, 7))
# Elements that a start tag implicitly closes if their own end tag is missing.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

_MARKUP = re.compile(
    r"""<!(?=--).*?(?:-->|\Z)
      | <[!?][^>]*+>?
      | <(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass
class Node:
    """A block element, or a text node that has `text` set and inherits its parent's `tag`.

    Nodes reference each other by index in document order; `end` is the index after the last
    descendant. `noise` and `content` point to the nearest ancestor-or-self with a boilerplate or
    content hint, respectively. `is_main` is a training label read from the `data-main` attribute;
    it is never used as a feature.
    """

    tag: str
    parent: int = 0
    depth: int = 0
    style: str = ""
    hints: int = 0
    hints_above: int = 0
    noise: int = 0
    content: int = 0
    is_main: bool = False
    end: int = 0
    text: str = ""
    link_chars: int = 0
    inline_tags: int = 0


class _TreeBuilder:
    def __init__(self) -> None:
        self.nodes = [Node("")]
        self._open = [0]
        self._open_tags = Counter()
        self._pieces: list[str] = []
        self._in_link = False
        self._link_chars = 0
        self._inline_tags = 0
        self._hiding_tag, self._hiding_depth = "", 0

    def add_text(self, text: str) -> None:
        if self._hiding_depth:
            return
        self._pieces.append(unescape(text))
        if self._in_link:
            self._link_chars += len(self._pieces[-1].strip())

    def add_inline(self, tag: str, is_end_tag: bool, raw_attrs: str) -> None:
        self._inline_tags += not is_end_tag
        if self._hiding_depth:
            if tag == self._hiding_tag:
                self._hiding_depth += -1 if is_end_tag else 1
        elif not is_end_tag and _hides_content(tag, raw_attrs):
            self._hiding_tag, self._hiding_depth = tag, 1
        if tag == "a":
            self._in_link = not is_end_tag
        elif tag == "br":
            self._pieces.append(" ")
        elif tag == "hr":
            self._end_run()

    def open_block(self, tag: str, raw_attrs: str) -> None:
        self._end_run()
        to_close = _IMPLIED_END_TAGS.get(tag, ())
        while (
            (top := self.nodes[self._open[-1]].tag) == "p"
            or top in _HEADING_TAGS
            or top in to_close
        ):
            self._close_top()
        node = self._add_child(tag)
        index = len(self.nodes) - 1
        node.hints = _HINT_BIT_BY_WORD.get(tag, 0) if tag != "body" else 0
        if raw_attrs or "-" in tag:
            _read_attributes(node, raw_attrs)
        if node.hints & ~CONTENT_HINTS:
            node.noise = index
        elif node.hints:
            node.content = index
        self._open.append(index)
        self._open_tags[tag] += 1

    def close_block(self, tag: str) -> None:
        self._end_run()
        if self._open_tags[tag]:
            while self._close_top() != tag:
                pass

    def finish(self) -> list[Node]:
        self._end_run()
        while self._open:
            self._close_top()
        return self.nodes

    def _add_child(self, tag: str | None) -> Node:
        parent = self.nodes[self._open[-1]]
        node = Node(tag or parent.tag, self._open[-1], parent.depth + 1)
        node.hints_above, node.is_main = (
            parent.hints_above | parent.hints,
            parent.is_main,
        )
        node.noise, node.content = parent.noise, parent.content
        self.nodes.append(node)
        node.end = len(self.nodes)
        return node

    def _close_top(self) -> str:
        node = self.nodes[self._open.pop()]
        node.end = len(self.nodes)
        self._open_tags[node.tag] -= 1
        # Reset inline state so an unclosed link or hidden span does not extend to the page's end.
        self._in_link, self._hiding_depth = False, 0
        return node.tag

    def _end_run(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            text_node = self._add_child(None)
            text_node.text, text_node.inline_tags = text, self._inline_tags
            text_node.link_chars = min(self._link_chars, len(text))
        self._pieces, self._link_chars, self._inline_tags = [], 0, 0


def _values(raw_attrs: str) -> dict[str, str]:
    return {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(raw_attrs)
    }


def _is_invisible(attrs: dict[str, str]) -> bool:
    return "hidden" in attrs or bool(_HIDING_STYLE.search(attrs.get("style", "")))


def _hides_content(tag: str, raw_attrs: str) -> bool:
    has_content = tag not in _VOID_TAGS and not raw_attrs.endswith("/")
    return has_content and bool(raw_attrs) and _is_invisible(_values(raw_attrs))


def _read_attributes(node: Node, raw_attrs: str) -> None:
    attrs = _values(raw_attrs)
    node.style = attrs.get("class", "")
    names = " ".join(
        attrs.get(name, "") for name in ("class", "id", "role", "itemprop")
    )
    for word in _NAME_WORD.findall(f"{names} {node.tag}" if "-" in node.tag else names):
        node.hints |= _HINT_BIT_BY_WORD.get(word.lower(), 0)
    if _is_invisible(attrs) or attrs.get("aria-hidden") == "true":
        node.hints |= HINT_BITS["hidden"]
    if "data-main" in attrs:
        node.is_main = attrs["data-main"] != "0"


def parse(html: str) -> tuple[list[Node], str]:
    """Return the nodes in document order (root first) and the page title. Never raises."""
    builder, title, position = _TreeBuilder(), "", 0
    while match := _MARKUP.search(html, position):
        if match.start() > position:
            builder.add_text(html[position : match.start()])
        position = match.end()
        slash, tag, raw_attrs = match.groups()
        if not tag:
            continue
        tag = tag.lower()
        if tag in _BLOCK_TAGS or "-" in tag:
            if slash:
                builder.close_block(tag)
            else:
                builder.open_block(tag, raw_attrs)
        elif (
            tag in _SKIPPED_TAG_END_PATTERNS
            and not slash
            and not raw_attrs.endswith("/")
        ):
            end_match = _SKIPPED_TAG_END_PATTERNS[tag].search(html, position)
            if tag == "title" and end_match and not title:
                title = " ".join(unescape(html[position : end_match.start()]).split())
            position = end_match.end() if end_match else len(html)
        elif tag != "html":
            builder.add_inline(tag, bool(slash), raw_attrs)
    builder.add_text(html[position:])
    return builder.finish(), title
