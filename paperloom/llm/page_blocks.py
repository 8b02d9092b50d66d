"""Parse a possibly malformed HTML page into text blocks annotated with markup metadata."""

import re
import zlib
from collections import Counter
from dataclasses import dataclass
from enum import IntEnum
from functools import lru_cache
from typing import NamedTuple

from paperloom.functions.html import (
    attribute_value,
    decode_text,
    is_empty_element,
    split_markup,
)

HEADLINE_PROXIMITY = 2**31 - 1

# Tags that start a new block, never display prose, or contain boilerplate, respectively.
_BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p pre section summary table tbody td
    tfoot th thead tr ul""".split()
)
_IGNORED_TAGS = frozenset(
    "audio button canvas iframe noscript object select svg template textarea title video".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
# Keywords in a class, id or role attribute that indicate boilerplate or article content, respectively.
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies footer masthead menu modal nav navbar navigation newsletter notice pagination popup
    promo related replies reply share sidebar social sponsor sponsored subscribe toolbar widget""".split()
)
_ARTICLE_WORDS = frozenset("article content entry post story".split())
# Maps a start tag to the open elements it implicitly closes, since their end tags are optional.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    **dict.fromkeys(["dt", "dd"], {"dt", "dd"}),
    **dict.fromkeys(["td", "th"], {"td", "th"}),
    "tr": {"td", "th", "tr"},
}
# Matches words in names like "user-comments2" or "userComments", but not letters in generated names like "c3ad9f".
_NAME_WORD = re.compile(
    r"(?:(?<![^\W_])(?:[A-Z]?[a-z]++|[A-Z]++)|[A-Z][a-z]{2,}+)(?![0-9]+[A-Za-z])"
)
_STATE_CLASS = re.compile(r"(?<!\S)(?:has|with|no|tag|category)[-_]\S*")
_RELEVANT_ATTRIBUTES = re.compile(r"(?:class|id|role|style)\s*=|hidden", re.IGNORECASE)
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


class BlockRole(IntEnum):
    """A block's role based on markup. ``FURNITURE`` is boilerplate; ``INSET`` is a small container in the article."""

    FURNITURE, UNDECLARED, INSET, ARTICLE = range(4)


class Block(NamedTuple):
    """A text block. ``slot`` hashes its DOM path (tags and classes), and ``container`` is its parent element's index.

    ``kinship`` is the number of ancestors shared with the headline, or ``HEADLINE_PROXIMITY`` for the headline itself.
    """

    text: str
    slot: int
    container: int
    role: BlockRole
    kinship: int


class _ElementType(IntEnum):
    NONE, MUTE, FURNITURE, SUSPECT, HEADER, MAIN, ARTICLE = range(7)


@dataclass(slots=True, eq=False)
class _Box:
    """A block-level element. Once it is closed, its counts include all descendants."""

    number: int
    parent: "_Box | None"
    tag: str
    mark: _ElementType
    slot: int
    is_styled: bool = False
    n_prose: int = 0
    has_h1: bool = False
    has_main: bool = False
    is_furniture: bool = False
    is_inset: bool = False
    main: "_Box | None" = None
    article: "_Box | None" = None
    kinship: int = 0


class _Outline:
    """A parsed page: its ``title``, its ``boxes`` in document order, and its ``texts`` as ``(text, box, is_link)``."""

    def __init__(self, html: str):
        self.title = ""
        self.boxes = [_Box(0, None, "", _ElementType.NONE, 0)]
        self.texts: list[tuple[str, _Box, bool]] = []
        self._box = self.boxes[0]
        self._open = []
        self._depth = Counter()
        self._pending = []
        self._n_linked = 0
        self._n_mute = 0
        self._n_links = 0
        fragments, tags = split_markup(html)
        self._add(fragments[0])
        for (is_end, name, attributes), fragment in zip(tags, fragments[1:]):
            if is_end:
                self._end(name.lower())
            elif name:
                self._start(name.lower(), attributes)
            if fragment and not self._n_mute:
                self._add(fragment)
            elif self._depth["title"] and not self.title:
                self.title = " ".join(decode_text(fragment).split())
        self._flush()
        while self._open:
            self._pop()

    def _add(self, fragment: str) -> None:
        self._pending.append(decode_text(fragment))
        if self._n_links:
            self._n_linked += len(self._pending[-1].strip())

    def _flush(self) -> None:
        if self._pending and (text := " ".join("".join(self._pending).split())):
            is_link = self._n_linked > 0 and self._n_linked >= 0.8 * sum(
                map(str.isalnum, text)
            )
            self.texts.append((text, self._box, is_link))
            self._box.n_prose += 0 if is_link else len(text)
        self._pending, self._n_linked = [], 0

    def _start(self, tag: str, attributes: str) -> None:
        if is_block := tag in _BLOCK_TAGS:
            self._flush()
            while self._box.tag == "p" or self._box.tag in _IMPLIED_END_TAGS.get(
                tag, ()
            ):
                self._end(self._box.tag)
        elif tag == "br":
            self._pending.append(" ")
        if not is_empty_element(tag, attributes):
            element_type, classes = _classify_element(
                tag, attributes if _RELEVANT_ATTRIBUTES.search(attributes) else ""
            )
            # Syntax-highlighted code in <pre> has spans named "comment" that are content and must be kept.
            is_ignored = element_type == _ElementType.MUTE or (
                element_type == _ElementType.SUSPECT
                and not (is_block or self._depth["pre"])
            )
            is_link = tag == "a" and "href" in attributes.lower()
            self._open.append((tag, is_ignored, is_link))
            self._depth[tag] += 1
            self._n_mute += is_ignored
            self._n_links += is_link
            if is_block:
                path_hash = zlib.crc32(f"{tag} {classes}".encode(), self._box.slot) >> 1
                self._box = _Box(
                    len(self.boxes),
                    self._box,
                    tag,
                    element_type,
                    path_hash,
                    is_styled=tag == "div" or bool(classes),
                )
                self._box.has_h1, self._box.has_main = (
                    tag == "h1",
                    element_type == _ElementType.MAIN,
                )
                self.boxes.append(self._box)

    def _end(self, tag: str) -> None:
        if self._depth[tag]:
            while self._pop() != tag:
                pass
        elif tag in _BLOCK_TAGS:
            self._flush()

    def _pop(self) -> str:
        tag, is_ignored, is_link = self._open.pop()
        self._depth[tag] -= 1
        self._n_mute -= is_ignored
        self._n_links -= is_link
        if tag in _BLOCK_TAGS:
            self._flush()
            closed, self._box = self._box, self._box.parent
            self._box.n_prose += closed.n_prose
            self._box.has_h1 |= closed.has_h1
            self._box.has_main |= closed.has_main
        return tag


def page_blocks(html: str | None) -> list[Block]:
    """Return the visible blocks in document order, with character references decoded and whitespace collapsed."""
    outline = _Outline(html or "")
    _propagate_element_types(outline.boxes)
    candidates = [
        box for _, box, is_link in outline.texts if not box.is_furniture and not is_link
    ]
    articles = {box.article for box in candidates if box.article}
    headline = _find_headline(outline, within=articles)
    titled_articles = {
        box for box in articles if box.has_h1 or (headline and box is headline.article)
    }
    content_roots = (
        titled_articles or articles or {box.main for box in candidates if box.main}
    )
    _compute_headline_proximity(outline.boxes, headline)

    def classify_block(box: _Box, is_link: bool) -> BlockRole:
        if box.article in content_roots and not box.is_furniture:
            return BlockRole.INSET if box.is_inset else BlockRole.ARTICLE
        is_boilerplate = (
            box.is_furniture
            or is_link
            or (content_roots and box.main not in content_roots)
        )
        return (
            BlockRole.FURNITURE
            if is_boilerplate and box is not headline
            else BlockRole.UNDECLARED
        )

    return [
        Block(
            text,
            box.slot,
            (box.parent or box).number,
            classify_block(box, is_link),
            box.kinship,
        )
        for text, box, is_link in outline.texts
    ]


def _find_headline(outline: _Outline, within: set[_Box]) -> _Box | None:
    """Find the heading matching the page title, falling back to an ``h1``. Articles in ``within`` take priority."""

    def score_title_match(text: str) -> int:
        return (
            len(text)
            if text in outline.title and 3 * len(text) > len(outline.title)
            else 0
        )

    headings = (
        (text, box)
        for text, box, _ in outline.texts
        if box.tag in ("h1", "h2", "h3") and not box.is_furniture
    )
    candidates = (
        (text, box)
        for text, box in headings
        if box.tag == "h1" or score_title_match(text)
    )
    scores = {
        box: (box.article in within, score_title_match(text))
        for text, box in candidates
    }
    return max(scores, key=scores.get, default=None)


@lru_cache(maxsize=4096)
def _classify_element(tag: str, attributes: str) -> tuple[_ElementType, str]:
    """Return the element type inferred from a start tag, and its class names reduced to alphabetic tokens."""
    classes, element_id, role, style = (
        attribute_value(attributes, key) or ""
        for key in ("class", "id", "role", "style")
    )
    words = {
        word.lower()
        for word in _NAME_WORD.findall(
            _STATE_CLASS.sub("", f"{classes} {element_id} {role}")
        )
    }
    if tag in ("html", "body"):
        element_type, classes = _ElementType.NONE, ""
    elif (
        tag in _IGNORED_TAGS
        or _INVISIBLE.search(style)
        or attribute_value(attributes, "hidden") is not None
    ):
        element_type = _ElementType.MUTE
    elif tag in _BOILERPLATE_TAGS:
        element_type = _ElementType.FURNITURE
    elif "main" in (tag, role):
        element_type = _ElementType.MAIN
    elif tag == "form" or words & _BOILERPLATE_WORDS:
        element_type = _ElementType.SUSPECT
    elif (tag == "header" or "header" in words) and not words & _ARTICLE_WORDS:
        element_type = _ElementType.HEADER
    else:
        element_type = (
            _ElementType.ARTICLE if "article" in (tag, role) else _ElementType.NONE
        )
    return element_type, " ".join(re.findall("[A-Za-z]+", classes))


def _propagate_element_types(boxes: list[_Box]) -> None:
    for box in boxes[1:]:
        parent = box.parent
        box.main = parent.main or (box if box.mark == _ElementType.MAIN else None)
        box.article = parent.article or (
            box if box.mark == _ElementType.ARTICLE else None
        )
        # Some sites wrap the whole page in a form, or in an element named after its sidebar.
        wraps_page = box.has_main or (box.has_h1 and 4 * box.n_prose > boxes[0].n_prose)
        box.is_furniture = (
            parent.is_furniture
            or box.mark == _ElementType.FURNITURE
            or (box.mark == _ElementType.SUSPECT and not wraps_page)
            or (box.mark == _ElementType.HEADER and not (box.article or box.main))
            # By HTML convention, a nested <article> is a reader comment.
            or (
                box.mark == _ElementType.ARTICLE
                and box.article is not box
                and box.article.has_h1
                and not box.has_h1
            )
        )
        is_minor = (
            box.article is not None
            and not box.has_h1
            and 2 * box.n_prose < box.article.n_prose
        )
        box.is_inset = parent.is_inset or (box.is_styled and is_minor)


def _compute_headline_proximity(boxes: list[_Box], headline: _Box | None) -> None:
    ancestors, box = set(), headline
    while box:
        ancestors.add(box)
        box = box.parent
    for box in boxes[1:]:
        box.kinship = (
            HEADLINE_PROXIMITY
            if box is headline
            else box.parent.kinship + (box in ancestors)
        )
