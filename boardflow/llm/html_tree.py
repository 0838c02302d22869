"""Parse possibly malformed HTML into elements and text blocks, in linear time and without recursion."""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass
from html import unescape

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Block-level tags, which delimit text blocks.
BLOCK_TAGS = HEADINGS | frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure
    footer form header hgroup hr legend li main menu nav ol p pre section summary
    table tbody td tfoot th thead tr ul""".split()
)
_PAGE_TAGS = frozenset("html head body".split())
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# End patterns for raw text elements, whose content is skipped because it is neither markup nor readable text.
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE)
    for tag in "iframe noembed noframes noscript script style textarea title".split()
}
# Open elements that each start tag implicitly closes, in addition to `<p>`.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
      | <(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?
      | <[!?/][^>]*+>?""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_LONG_NUMBER = re.compile(r"(?<=&#)[0-9]{9,}")


class Element:
    """An HTML element. `block` and `article` are its closest block-level and `<article>` ancestors, including itself."""

    def __init__(self, tag: str, attributes: str = "", parent: Element | None = None):
        self.tag = tag
        self.attributes = {
            name.lower(): value.strip("\"'")
            for name, value in _ATTRIBUTE.findall(attributes)
        }
        self.parent = parent
        self.block = parent.block if parent and tag not in BLOCK_TAGS else self
        self.in_link = (tag == "a" and "href" in self.attributes) or bool(
            parent and parent.in_link
        )
        self.in_code = tag in ("code", "pre") or bool(parent and parent.in_code)
        self.article = self if tag == "article" else parent and parent.article


@dataclass
class Page:
    """A parsed page: elements in document order (root first) and text blocks as lists of (element, text) runs."""

    elements: list[Element]
    blocks: list[list[tuple[Element, str]]]


def parse_page(html: str) -> Page:
    """Parse HTML into a `Page`. Unclosed elements are closed with their parent, and unmatched end tags are ignored."""
    builder, position = _PageBuilder(), 0
    while markup := _MARKUP.search(html, position):
        builder.text(html[position : markup.start()])
        position = markup.end()
        tag = (markup["tag"] or "").lower()
        if not tag or tag in _PAGE_TAGS:
            continue
        if markup["end"]:
            builder.end(tag)
        elif tag not in _RAW_TEXT_END_PATTERNS:
            builder.start(tag, markup["attributes"])
        elif not markup["attributes"].endswith("/"):
            position = _RAW_TEXT_END_PATTERNS[tag].search(html, position).start()
    builder.text(html[position:])
    return builder.page


class _PageBuilder:
    def __init__(self) -> None:
        self._open = [Element("body")]
        self._depths_by_tag: dict[str, list[int]] = defaultdict(list)
        self._in_block = False
        self.page = Page([*self._open], [])

    def text(self, text: str) -> None:
        if not self._in_block and text.strip():
            self.page.blocks.append([])
            self._in_block = True
        if text and self._in_block:
            self.page.blocks[-1].append((self._open[-1], _decode_references(text)))

    def start(self, tag: str, attributes: str) -> None:
        if tag in BLOCK_TAGS:
            while (
                open_tag := self._open[-1].block.tag
            ) == "p" or open_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self.end(open_tag)
        elif tag == "a":
            self.end("a")
        if tag in BLOCK_TAGS or tag == "br":
            self._in_block = False
        if tag not in _VOID_TAGS and not (
            attributes == "/" or attributes.endswith((" /", '"/', "'/"))
        ):
            self._depths_by_tag[tag].append(len(self._open))
            self._open.append(Element(tag, attributes, self._open[-1]))
            self.page.elements.append(self._open[-1])

    def end(self, tag: str) -> None:
        if not (depths := self._depths_by_tag[tag]):
            return
        depth = depths[-1]
        if tag in BLOCK_TAGS:
            self._in_block = False
        elif self._open[depth].block is not self._open[-1].block:
            return
        while len(self._open) > depth:
            self._depths_by_tag[self._open.pop().tag].pop()


def _decode_references(text: str) -> str:
    """Decode HTML character references.

    Long numeric references are truncated to stay within Python's integer parsing limit. Eight significant digits
    are enough to identify an out-of-range code point.
    """
    if "&#" in text:
        text = _LONG_NUMBER.sub(lambda match: match[0].lstrip("0")[:8] or "0", text)
    return unescape(text)
