from dataclasses import dataclass, field
from html.parser import HTMLParser

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from paperloom.functions.html import VOID_TAGS, Selector, Selectors, parse_page

TAG_SELECTORS = Selectors(Selector("li"), Selector("h1"), Selector("div"))
# Synthetic HTML fragments, concatenated to generate malformed pages.
TAGS = [
    "<li>",
    "</li>",
    "<H1>",
    "</h1>",
    "<div>",
    '<div title="a>b">',
    "</DIV >",
    "<div/>",
    "<p>",
    "</p>",
    "<b>",
]
ANCHORS = [
    '<a href=" /1 ">',
    "<a HREF=/2>",
    "<a href='?a&amp;b'>",
    "<a>",
    "<a href>",
    '<a title="href=x">',
    "</a>",
]
TEXTS = ["x", " y\n", "&lt;p&gt;", "&#233;", "1 < 2"]
NON_TEXT_MARKUP = [
    "<br>",
    "</br>",
    "<!-- <h1>no</h1> -->",
    "<script>'</p><h1>'</script>",
    "<!DOCTYPE html>",
]


@dataclass
class Node:
    tag: str
    attributes: dict
    children: list = field(default_factory=list)

    def all(self, tag: str) -> list["Node"]:
        nodes = [child for child in self.children if isinstance(child, Node)]
        return [
            match
            for node in nodes
            for match in [node] * (node.tag == tag) + node.all(tag)
        ]

    def text(self) -> str:
        return "".join(
            child if isinstance(child, str) else child.text() for child in self.children
        )


class ReferenceTreeParser(HTMLParser):
    """Build a full document tree with the standard library parser, as a reference for the single-pass parser."""

    def __init__(self, html: str):
        super().__init__()
        self.path = [Node("", {})]
        self.feed(html)
        self.close()

    def handle_starttag(self, tag, attrs):
        self.path[-1].children.append(Node(tag, dict(attrs)))
        if tag not in VOID_TAGS:
            self.path.append(self.path[-1].children[-1])

    def handle_endtag(self, tag):
        depths = [depth for depth, node in enumerate(self.path) if node.tag == tag]
        del self.path[max(depths, default=len(self.path)) :]

    def handle_data(self, data):
        if self.path[-1].tag != "script":
            self.path[-1].children.append(data)


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(TAGS + ANCHORS + TEXTS + NON_TEXT_MARKUP), max_size=40
    ).map("".join)
)
def test_parse_page_matches_reference_parser(html):
    root = ReferenceTreeParser(html).path[0]
    anchors = [item.all("a")[0].attributes for item in root.all("li") if item.all("a")]
    assert parse_page(html, TAG_SELECTORS) == {
        "hrefs": [
            (anchor["href"] or "").strip() for anchor in anchors if "href" in anchor
        ],
        "title": next((title.text() for title in root.all("h1")), None),
        "fragments": [div.text() for div in root.all("div") if div.all("p")],
    }


def test_default_selectors_extract_links_title_and_fragments():
    html = """
        <li data-entityid="most-popular-read-1"><a href=" /news/1 ">One</a><a href="/second">x</a></li>
        <li data-entityid="most-popular-read-2">no anchor</li>
        <li data-entityid="most-popular-watched-1" title="most-popular-read"><a href="/video">Video</a></li>
        <h1 ID="main&#45;heading">Cats &amp; dogs</h1>
        <div class="a-RichTextContainer b"><p>First <b>part</b>.</p></div>
        <div class="RichTextContainer">no paragraph</div>
        <div class="richtextcontainer"><p>Wrong case.</p></div>
        <section class=RichTextContainer><p>Second.
    """.strip()
    expected = {
        "hrefs": ["/news/1"],
        "title": "Cats & dogs",
        "fragments": ["First part.", "Second."],
    }
    assert parse_page(html, Selectors()) == expected


@pytest.mark.parametrize(
    "ending",
    ["<", "</", "</h", "<a", '<a href="x>y', "<!-- open", "<script>open", "<![ x"],
)
def test_truncated_markup_is_dropped(ending):
    assert parse_page(f"<h1>kept{ending}", TAG_SELECTORS)["title"] == "kept"


def test_deep_nesting_and_unmatched_end_tags_parse_in_linear_time():
    assert (
        parse_page("<h1>" + "<b>" * 50_000 + "</i>" * 50_000 + "deep", TAG_SELECTORS)[
            "title"
        ]
        == "deep"
    )


def test_oversized_character_reference_is_replaced():
    oversized_ref, padded_ref = f"&#{'9' * 5000};", f"&#{'0' * 5000}65;"
    content = parse_page(
        f'<h1>{oversized_ref}{padded_ref}</h1><li><a href="{oversized_ref}">',
        TAG_SELECTORS,
    )
    assert content["title"] == "�A" and content["hrefs"] == ["�"]


def test_query_parameter_named_like_html_entity_is_preserved():
    content = parse_page(
        '<li><a href="?id=1&region=uk&copy=2&amp;x=&eacute;&reg">', TAG_SELECTORS
    )
    assert content["hrefs"] == ["?id=1&region=uk&copy=2&x=é®"]
