"""Extract links, the title and the body from possibly malformed HTML.

Comments, scripts and styles are skipped. An unclosed element ends with its parent or the page,
an unmatched end tag is ignored, and a tag truncated by the end of the input is dropped.
"""

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape
from html.entities import html5

# The HTML elements that have no content and no end tag.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
PAGE_CONTENT = "struct<hrefs: array<string>, title: string, fragments: array<string>>"

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+"""
_MARKUP = re.compile(
    rf"""<(?:
        !--.*?(?:-->|\Z)
      | (script|style)(?=[\s/>]){_ATTRIBUTES}.*?(?:</\1\s*>|\Z)
      | (/?)([a-z][^\s/>]*+)({_ATTRIBUTES})>
      | [a-z].*
      | [!?/][^>]*>?
      | \Z
    )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)
_SELF_CLOSING = re.compile(r"""(?:^|[\s"'])/\Z""")
_LONG_NUMERIC_REFERENCE = re.compile(r"&#([0-9]{8,})")
_NAMED_REFERENCE = re.compile(r"&([A-Za-z0-9]+[;=]?)")


@dataclass(frozen=True)
class Selector:
    """Matches elements by lower-case tag name and attribute substring. An omitted field matches anything."""

    tag: str | None = None
    attribute: str | None = None
    contains: str = ""

    def matches(self, tag: str, attributes: str) -> bool:
        if self.tag not in (None, tag) or not (
            self.contains in attributes or "&" in attributes
        ):
            return False
        value = (
            attribute_value(attributes, self.attribute)
            if self.attribute
            else self.contains
        )
        return value is not None and self.contains in value


@dataclass(frozen=True)
class Selectors:
    """A site's selectors for most-read list items, the article headline and the article body."""

    link_items: Selector = Selector("li", "data-entityid", "most-popular-read")
    title: Selector = Selector(None, "id", "main-heading")
    body: Selector = Selector(None, "class", "RichTextContainer")


@dataclass(slots=True)
class _Element:
    """A parsed element: its start tag, text node range, first ``a`` descendant, and whether it contains a ``p``."""

    tag: str
    attributes: str
    start: int
    end: int | None = None
    anchor: "_Element | None" = None
    has_paragraph: bool = False


def parse_page(html: str | None, selectors: Selectors) -> dict:
    """Extract the ``hrefs`` of the link items' first anchors, the first ``title``, and the body ``fragments``.

    A fragment is the full text of a body element that contains a paragraph, so nested matches duplicate text.
    """
    if html is None:
        return {"hrefs": [], "title": None, "fragments": None}
    text_nodes, elements = _parse_elements(html)

    def select(selector: Selector) -> list[_Element]:
        return [
            element
            for element in elements
            if selector.matches(element.tag, element.attributes)
        ]

    def get_text(element: _Element) -> str:
        return "".join(map(decode_text, text_nodes[element.start : element.end]))

    hrefs = (
        attribute_value(item.anchor.attributes, "href")
        for item in select(selectors.link_items)
        if item.anchor
    )
    return {
        "hrefs": [href.strip() for href in hrefs if href is not None],
        "title": next(map(get_text, select(selectors.title)), None),
        "fragments": [
            get_text(element)
            for element in select(selectors.body)
            if element.has_paragraph
        ],
    }


def attribute_value(attributes: str, name: str) -> str | None:
    """Return the decoded value of the first attribute with the given lower-case name."""
    values = (
        "".join(value)
        for attr_name, *value in _ATTRIBUTE.findall(attributes)
        if attr_name.lower() == name
    )
    return next(map(_decode_attribute_value, values), None)


def decode_text(text: str) -> str:
    """Decode character references. Numeric references outside the Unicode range become U+FFFD, however long."""
    if "&" not in text:
        return text
    return unescape(
        _LONG_NUMERIC_REFERENCE.sub(
            lambda match: f"&#0{match[1].lstrip('0')[:8]}", text
        )
    )


def split_markup(html: str) -> tuple[list[str], Iterator[tuple[str | None, ...]]]:
    """Return the text nodes and a (closing slash, tag name, attributes) tuple between each, all None for non-tags."""
    parts = _MARKUP.split(html)
    return parts[::5], zip(parts[2::5], parts[3::5], parts[4::5])


def is_empty_element(tag: str, attributes: str) -> bool:
    return tag in VOID_TAGS or (
        attributes.endswith("/") and _SELF_CLOSING.search(attributes) is not None
    )


def _decode_attribute_value(value: str) -> str:
    """Decode character references in an attribute value, as a browser does.

    A named reference without ``;`` is left as is if a letter, digit or ``=`` follows, as in ``?a=1&region=uk``.
    """
    return decode_text(
        _NAMED_REFERENCE.sub(
            lambda match: match[0] if match[1] in html5 else f"&amp;{match[1]}", value
        )
    )


def _parse_elements(html: str) -> tuple[list[str], list[_Element]]:
    """Parse HTML into its text nodes and its elements, in document order."""
    text_nodes, tags = split_markup(html)
    elements = []
    open_elements = [_Element("", "", 0)]
    open_tag_counts = Counter()

    def close_innermost(end: int) -> str:
        element = open_elements.pop()
        element.end = end
        open_tag_counts[element.tag] -= 1
        parent = open_elements[-1]
        parent.anchor = parent.anchor or (
            element if element.tag == "a" else element.anchor
        )
        parent.has_paragraph |= element.tag == "p" or element.has_paragraph
        return element.tag

    for position, (is_end_tag, name, attributes) in enumerate(tags, start=1):
        if name is None:
            continue
        tag = name.lower()
        if is_end_tag:
            still_open = open_tag_counts[tag] > 0
            while still_open:
                still_open = close_innermost(position) != tag
            continue
        elements.append(_Element(tag, attributes, position))
        open_elements.append(elements[-1])
        open_tag_counts[tag] += 1
        if is_empty_element(tag, attributes):
            close_innermost(position)
    while len(open_elements) > 1:
        close_innermost(len(text_nodes))
    return text_nodes, elements
