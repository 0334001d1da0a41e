"""Strip the markup from a web page, leaving one line per block of text.

Elements whose tag, role, class or id clearly marks them as boilerplate are removed along with
their text. A form, or a container that only looks like boilerplate, may still wrap the article, so
its lines are kept and flagged as suspected boilerplate. Each line records its enclosing containers,
because the markup between two blocks becomes blank lines in the line-block distribution.
"""

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape
from typing import NamedTuple


def _names(names: str) -> frozenset[str]:
    return frozenset(names.split())


# Tag names grouped by their role in a page.
_TEXT_BLOCK_TAGS = _names(
    "p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd blockquote pre hr figure figcaption address details"
    " summary caption thead tbody tfoot tr th hgroup"
)
_CONTAINER_TAGS = _names("html body main article section div center table td")
_BOILERPLATE_BLOCK_TAGS = _names("nav header footer aside form menu dialog fieldset")
_BOILERPLATE_TAGS = _BOILERPLATE_BLOCK_TAGS - {"form"} | _names(
    "button select label noscript template iframe object svg canvas audio video"
)
_BLOCK_TAGS = _TEXT_BLOCK_TAGS | _CONTAINER_TAGS | _BOILERPLATE_BLOCK_TAGS
_VOID_TAGS = _names(
    "area base br col embed hr img input link meta param source track wbr"
)
_HEADING_TAGS = _names("h1 h2 h3 h4 h5 h6")
_SIBLING_CLOSED_TAGS = _names("a li dt dd td th tr")

# Class, id or role keywords for clutter (never content) and for the boilerplate around content.
_CLUTTER_WORDS = _names(
    "ad ads adv advert adverts advertisement advertising sponsor sponsored promo cookie cookies"
    " consent gdpr popup modal dialog newsletter subscribe signup breadcrumb breadcrumbs pagination"
    " pager copyright contentinfo related recommended comment comments reply replies disqus"
)
_BOILERPLATE_WORDS = _CLUTTER_WORDS | _names(
    "banner nav navbar navigation menu toolbar topbar search header masthead footer foot side"
    " sidebar aside complementary widget notice alert share sharing social tags"
)

# Words that only qualify a boilerplate keyword, and layout modifiers that cancel the match.
_QUALIFIER_WORDS = _names(
    "left right top bottom upper lower main primary secondary site page global mobile sticky inline"
    " inner outer wrap wrapper container area section block box bar panel column col slot unit"
    " list item items link links button buttons icons form body text title user reader"
    " post posts entry article articles stories"
)
_LAYOUT_WORDS = _names("has with without no")

# Class or id keywords that indicate an article or part of one.
_ARTICLE_WORDS = _names(
    "article post story entry content lead lede intro standfirst summary abstract"
)

# Page layout containers, whose adjacent children are not necessarily related.
_LAYOUT_TAGS = _names("html body table")

# Boilerplate sections that may contain their own articles, which are not the main content.
_SECONDARY_CONTENT_WORDS = _names(
    "aside footer nav complementary related recommended comment comments"
)

_MARKUP_RE = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (script|style|title|textarea)(?=[\s/>]).*?(?:</\1\s*>|\Z)
           | (/?)([a-z][^\s/>]*+)((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)(?:>|\Z)
           | [!?/][^>]*+(?:>|\Z) )""",
    re.VERBOSE | re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE_RE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_WORD_RE = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_RE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_OVERLONG_CHAR_REF_RE = re.compile(r"&#[0-9]{100,};?")


@dataclass(eq=False)
class Place:
    """A container path from the document root, shared by siblings with the same tag and class."""

    parent: "Place | None" = None
    depth: int = 0
    children: dict[tuple, "Place"] = field(default_factory=dict)

    def child(self, *key: str) -> "Place":
        """Get or create the child path for a container's tag and class or id."""
        if key not in self.children:
            self.children[key] = Place(self, self.depth + 1)
        return self.children[key]

    def distance(self, other: "Place", max_distance: int) -> int:
        """Count the container boundaries between this path and `other`, up to `max_distance`."""
        left, right, steps = self, other, 0
        while left is not right and steps < max_distance:
            left, right = (
                (left.parent, right)
                if left.depth > right.depth
                else (left, right.parent)
            )
            steps += 1
        return steps


@dataclass(eq=False)
class Container:
    """A container element. `named` is true if it or an ancestor has an article-like class or id."""

    parent: "Container | None" = None
    layout: bool = True
    named: bool = False

    def child(self, tag: str, word_sets: list[set[str]]) -> "Container":
        """Create a container nested in this one."""
        if tag in _LAYOUT_TAGS:
            return Container(self, True, self.named)
        has_article_hint = any(
            words & _ARTICLE_WORDS and not words & _BOILERPLATE_WORDS
            for words in word_sets
        )
        return Container(self, False, self.named or has_article_hint)


@dataclass(eq=False)
class Doubt:
    """A marker for a suspected boilerplate element, linked to its nearest suspected ancestor."""

    parent: "Doubt | None"


class Element(NamedTuple):
    """An open element and the parsing context inside it.

    `container` distinguishes siblings that share a `place`. `bare` is true directly inside a
    container, as opposed to inside a text block such as a paragraph. `declared` is true inside
    markup that explicitly declares the main content.
    """

    tag: str
    place: Place
    container: Container
    bare: bool = True
    furniture: bool = False
    doubt: Doubt | None = None
    side_story: bool = False
    declared: bool = False
    in_article: bool = False
    in_section_header: bool = False
    in_code: bool = False
    in_link: bool = False
    heading: bool = False


class Line(NamedTuple):
    """A block's text, its link density, and the element in which it ends."""

    text: str
    link_share: float
    element: Element


def parse_page_lines(html: str) -> list[Line]:
    """Parse a page into lines in document order. Accepts any input and runs in linear time."""
    parser = _LineParser()
    parts = _MARKUP_RE.split(html)
    parser.text(parts[0])
    for closing, tag, attributes, text in zip(
        *(parts[offset::5] for offset in range(2, 6))
    ):
        if tag and closing:
            parser.close(tag.lower())
        elif tag:
            parser.open(tag.lower(), attributes)
        if text:
            parser.text(text)
    parser.end_line()
    return parser.lines


class _LineParser:
    """Tracks the stack of open elements, tolerating unclosed tags and unmatched closing tags."""

    def __init__(self):
        self.lines: list[Line] = []
        self._stack = [Element("", Place(), Container())]
        self._open_tags = Counter()
        self._pending: list[tuple[str, Element]] = []
        self._after_break = False

    def text(self, text: str) -> None:
        if not self._stack[-1].furniture:
            if "&" in text:
                text = unescape(
                    _OVERLONG_CHAR_REF_RE.sub("\N{REPLACEMENT CHARACTER}", text)
                )
            self._pending.append((text, self._stack[-1]))
            self._after_break = self._after_break and text.isspace()

    def open(self, tag: str, attributes: str) -> None:
        if tag == "br":
            if self._after_break:
                self.end_line()
            self.text(" ")
            self._after_break = True
        if tag in _BLOCK_TAGS:
            self.close("p")
        if tag in _SIBLING_CLOSED_TAGS and self._stack[-1].tag == tag:
            self.close(tag)
        if tag not in _VOID_TAGS and not (tag == "svg" and attributes.endswith("/")):
            self._stack.append(_build_child_element(self._stack[-1], tag, attributes))
            self._open_tags[tag] += 1

    def close(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_line()
        remaining = self._open_tags[tag] - 1
        while 0 <= remaining < self._open_tags[tag]:
            self._open_tags[self._stack.pop().tag] -= 1

    def end_line(self) -> None:
        if not self._pending:
            return
        raw = "".join(text for text, _ in self._pending)
        if text := " ".join(raw.split()):
            link_chars = sum(
                len(part.strip()) for part, element in self._pending if element.in_link
            )
            self.lines.append(Line(text, link_chars / len(text), self._pending[-1][1]))
        self._pending.clear()


def _build_child_element(parent: Element, tag: str, attribute_text: str) -> Element:
    """Derive an element's parsing context from its parent, tag and attributes."""
    attributes = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE_RE.findall(attribute_text)
    }
    word_sets = _extract_attribute_words(parent, tag, attributes)
    hints = [
        words
        for words in word_sets
        if words & _BOILERPLATE_WORDS and not words & _LAYOUT_WORDS
    ]
    # A marker has only boilerplate words and qualifiers: 'related-posts', but not 'related-work'.
    markers = set().union(
        *(words for words in hints if words - _BOILERPLATE_WORDS <= _QUALIFIER_WORDS)
    )
    is_secondary = (
        parent.side_story
        or tag in _SECONDARY_CONTENT_WORDS
        or not markers.isdisjoint(_SECONDARY_CONTENT_WORDS)
    )
    is_article = tag == "article" or attributes.get("itemprop") == "articleBody"
    is_content = (
        is_article or "main" in (tag, attributes.get("role"))
    ) and not is_secondary

    is_container = tag in _CONTAINER_TAGS and not parent.in_article
    container = (
        parent.container.child(tag, word_sets) if is_container else parent.container
    )
    may_wrap_article = (is_container or tag == "form") and markers.isdisjoint(
        _CLUTTER_WORDS
    )
    in_content = parent.declared or container.named
    is_suspect = may_wrap_article and (
        tag == "form" or markers or hints and not in_content
    )
    is_boilerplate = tag in _BOILERPLATE_TAGS or bool(markers) and not may_wrap_article

    opens_section = (
        (tag == "header" or "header" in markers) and in_content and not parent.furniture
    )
    in_section_header = opens_section or parent.in_section_header and not is_boilerplate
    is_title = (
        in_section_header and tag in _HEADING_TAGS or tag == "h1" and parent.in_article
    )
    is_exempt = is_content or is_title and not is_secondary

    class_or_id = attributes.get("class") or attributes.get("id", "")
    in_boilerplate = (
        parent.furniture or is_boilerplate or opens_section
    ) and not is_exempt
    suspect_scope = (
        Doubt(parent.doubt) if is_suspect and not opens_section else parent.doubt
    )
    return Element(
        tag,
        place=parent.place.child(tag, class_or_id) if is_container else parent.place,
        container=container,
        bare=is_container or parent.bare and tag not in _TEXT_BLOCK_TAGS,
        furniture=in_boilerplate or _is_hidden(attributes),
        doubt=None if is_content else suspect_scope,
        side_story=is_secondary,
        declared=parent.declared or is_content,
        in_article=parent.in_article or is_article,
        in_section_header=in_section_header,
        in_code=parent.in_code or tag in ("pre", "code"),
        in_link="href" in attributes or parent.in_link and tag != "p",
        heading=parent.heading or tag in _HEADING_TAGS,
    )


def _extract_attribute_words(
    parent: Element, tag: str, attributes: dict[str, str]
) -> list[set[str]]:
    """Return a set of words for each class, role and id that describes an element's purpose.

    Classes inside code are ignored because they describe syntax. So is the id of a heading or an
    article section where it describes the topic.
    """
    if not attributes or parent.in_code or tag in ("html", "body"):
        return []
    element_id = attributes.get("id", "")
    id_is_topic = tag in _HEADING_TAGS or tag == "section" and parent.in_article
    if id_is_topic and element_id.lower() not in _SECONDARY_CONTENT_WORDS:
        element_id = ""
    names = f"{attributes.get('class', '')} {attributes.get('role', '')} {element_id}".split()
    return [{word.lower() for word in _WORD_RE.findall(name)} for name in names]


def _is_hidden(attributes: dict[str, str]) -> bool:
    return bool(attributes) and (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or bool(_HIDDEN_STYLE_RE.search(attributes.get("style", "")))
    )
