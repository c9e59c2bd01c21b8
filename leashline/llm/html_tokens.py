"""Tokenise HTML into a flat sequence of tags and text runs, each labelled with its page zone.

Scripts, styles and hidden elements produce no tokens. An element identified as boilerplate by its
tag, role, class or id is collapsed to a single tag, regardless of its contents.
"""

import html
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from typing import NamedTuple

# Zones: inside the main article, outside it, or on a page with no article markup.
ARTICLE = "article"
OUTSIDE = "outside"
UNMARKED = "unmarked"
# Token kinds other than tag names: plain text, link text and boilerplate.
WORDS, LINK_WORDS, FURNITURE = "#words", "#link", "#furniture"

_RAW_TEXT_TAGS = frozenset(
    "script style title textarea noscript iframe noembed noframes".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INVISIBLE_TAGS = frozenset(
    "template svg canvas object audio video select datalist".split()
)
_BOILERPLATE_TAGS = frozenset("nav menu aside footer form button dialog".split())
_BLOCK_TAGS = frozenset(
    """address article aside blockquote body br caption center dd details dialog div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p pre section summary table tbody td
    tfoot th thead tr ul""".split()
)
# Links inside these tags count as body text; elsewhere they may be menu items.
_PROSE_TAGS = frozenset("p h1 h2 h3 h4 h5 h6".split())
_LANDMARK_TAGS = ("article", "main")
# Maps a start tag to the open elements it implicitly closes, where end tags are optional.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "a": {"a"},
}

# Keywords in a role, class or id that indicate boilerplate, and modifiers that cancel a match (e.g. "has-sidebar").
_BOILERPLATE_NAMES = frozenset(
    """ad ads adsense advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment commentlist
    comments complementary consent contentinfo cookie cookies copyright dialog disclaimer footer gdpr masthead menu
    menubar modal nav navbar navigation newsletter notice pager pagination popup promo recommended related replies
    reply respond share sharing sidebar signup social sponsor sponsored subscribe toolbar topbar""".split()
)
_NAME_MODIFIERS = frozenset("category has no tag with without".split())

_MARKUP_PATTERN = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?"""
    r"""|!--(?:-?>|.*?(?:--!?>|\Z))|[!?/][^>]*+>?)""",
    re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_RAW_TEXT_END_PATTERNS = {
    name: re.compile(rf"</{name}(?=[\s/>])[^>]*>?|\Z", re.IGNORECASE)
    for name in _RAW_TEXT_TAGS
}
_LONG_CHARREF_PATTERN = re.compile(r"&#([0-9]{9,})")


class Token(NamedTuple):
    """A text run of `count` words, or a tag. For tags, `count` is 1 and `text` is None at a block boundary."""

    zone: str
    kind: str
    count: int
    text: str | None


@dataclass(slots=True, eq=False)
class _Element:
    name: str
    parent: "_Element | None"
    hidden: bool = False
    furniture: bool = False
    in_prose: bool = False
    in_link: bool = False
    in_landmark: bool = False
    in_furniture: bool = False
    has_title: bool = False
    words: int = 0
    zone: str = UNMARKED


class ParsedPage:
    """A leniently parsed HTML page. Unmatched end tags are ignored and unclosed elements close with their parent."""

    def __init__(self, source: str):
        self._elements = [_Element("", None)]
        self._events = list(self._scan(source))
        self._mark_zones()

    def tokens(self) -> list[Token]:
        tokens = []
        for element, text, count in self._events:
            if not element.in_furniture:
                tokens.append(_make_token(element, element.zone, text, count))
            elif text is None and not element.parent.in_furniture:
                tokens.append(
                    _make_token(element, element.zone, text, count)._replace(
                        kind=FURNITURE
                    )
                )
        return tokens

    def unmarked_tokens(self) -> list[Token]:
        """Return the tokens as if the page had no article or boilerplate markup."""
        return [
            _make_token(element, UNMARKED, text, count)
            for element, text, count in self._events
        ]

    def _scan(self, source: str) -> Iterator[tuple[_Element, str | None, int]]:
        """Yield `(element, None, 1)` for each visible tag and `(enclosing element, text, word count)` for each text run."""
        current = self._elements[0]
        open_counts = {}
        position = 0
        while position < len(source):
            markup = _MARKUP_PATTERN.search(source, position)
            text = source[position : markup.start() if markup else None]
            if text and not current.hidden:
                text = _unescape_html(text)
                count = len(text.split())
                current.words += count
                yield current, text, count
            position = markup.end() if markup else len(source)
            if not (markup and markup[2]):
                continue

            is_end = markup[1]
            name = markup[2].lower()
            attributes = markup[3]
            if name in _RAW_TEXT_TAGS and not is_end:
                position = _RAW_TEXT_END_PATTERNS[name].search(source, position).end()
                continue
            if is_end:
                tag_to_close = name if open_counts.get(name) else None
            elif open_counts.get("p") and name in _BLOCK_TAGS and name != "br":
                tag_to_close = "p"
            else:
                tag_to_close = (
                    current.name
                    if current.name in _IMPLIED_END_TAGS.get(name, ())
                    else None
                )
            is_unmatched = is_end and not tag_to_close
            while tag_to_close:
                closed, current = current, current.parent
                open_counts[closed.name] -= 1
                tag_to_close = None if closed.name == tag_to_close else tag_to_close
                if not closed.hidden:
                    yield closed, None, 1
            if not is_end or is_unmatched and name in ("p", "br"):
                element = self._open(name, attributes, current)
                if not element.hidden:
                    yield element, None, 1
                if not (
                    is_end
                    or name in _VOID_TAGS
                    or attributes.endswith("/")
                    and name not in _BLOCK_TAGS
                    and name != "a"
                ):
                    current, open_counts[name] = element, open_counts.get(name, 0) + 1

    def _open(self, name: str, attributes: str, parent: _Element) -> _Element:
        hidden, has_boilerplate_name = (
            _classify_attributes(attributes) if attributes else (False, False)
        )
        is_page_header = name == "header" and not parent.in_landmark
        element = _Element(
            name,
            parent,
            hidden=parent.hidden or hidden or name in _INVISIBLE_TAGS,
            furniture=is_page_header
            or name in _BOILERPLATE_TAGS
            or has_boilerplate_name
            and name not in ("html", "body"),
            in_prose=parent.in_prose or name in _PROSE_TAGS,
            in_link=parent.in_link or name == "a" and not parent.in_prose,
            in_landmark=parent.in_landmark or name in _LANDMARK_TAGS,
            has_title=name == "h1",
        )
        self._elements.append(element)
        return element

    def _mark_zones(self) -> None:
        """Assign zones. Parents precede their children, so a reverse pass propagates up and a forward pass down."""
        root, *elements = self._elements
        content_ancestors = set()
        page_words = sum(element.words for element in self._elements)
        for element in reversed(elements):
            is_main_content = element.has_title and (
                element.name == "article" or 2 * element.words > page_words
            )
            # Avoid false positives: a layout wrapper named "sidebar-left", a form around the whole page, an unclosed menu.
            if (
                element in content_ancestors
                or element.name == "main"
                or is_main_content
                and element.name != "header"
            ):
                element.furniture = False
                content_ancestors.add(element.parent)
            if not element.furniture:
                element.parent.words += element.words
                element.parent.has_title |= element.has_title
        for element in elements:
            element.in_furniture = element.furniture or element.parent.in_furniture

        landmarks = [
            element
            for element in elements
            if element.name in _LANDMARK_TAGS and not element.in_furniture
        ]
        # Prefer an <article> over its enclosing <main>, unless it holds only a small fraction of the words.
        main_landmark = max(
            landmarks,
            key=lambda landmark: landmark.words
            * (3 if landmark.name == "article" else 1),
            default=None,
        )
        root.zone = OUTSIDE if main_landmark else UNMARKED
        for element in elements:
            element.zone = ARTICLE if element is main_landmark else element.parent.zone


def blocks(tokens: Iterable[Token]) -> Iterator[tuple[int, int, str]]:
    """Yield the token range and whitespace-normalised text of each non-empty block."""
    start, texts = 0, []
    for end, text in enumerate([*(token.text for token in tokens), None]):
        if text is not None:
            texts.append(text)
            continue
        if texts and (words := "".join(texts).split()):
            yield start, end, " ".join(words)
        start, texts = end + 1, []


def tokens_to_text(tokens: Iterable[Token]) -> str:
    return "\n".join(text for _, _, text in blocks(tokens))


def _make_token(element: _Element, zone: str, text: str | None, count: int) -> Token:
    if text is not None:
        return Token(zone, LINK_WORDS if element.in_link else WORDS, count, text)
    if element.name in _BLOCK_TAGS:
        return Token(zone, element.name, 1, None)
    return Token(zone, "a" if element.name == "a" else "span", 1, "")


def _unescape_html(text: str) -> str:
    """Decode character references. Long numeric ones are truncated, as Python rejects integers with thousands of digits."""
    if "&" not in text:
        return text
    return html.unescape(
        _LONG_CHARREF_PATTERN.sub(lambda match: "&#0" + match[1].lstrip("0")[:8], text)
    )


@lru_cache(maxsize=1024)
def _classify_attributes(attributes: str) -> tuple[bool, bool]:
    """Return whether the attributes hide the element and whether they mark it as boilerplate."""
    values = {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    hidden = "hidden" in values or bool(
        _HIDDEN_STYLE_PATTERN.search(values.get("style", ""))
    )
    for name in " ".join(
        values.get(key, "") for key in ("role", "class", "id")
    ).split():
        parts = {part.lower() for part in _NAME_PART_PATTERN.findall(name)}
        is_page_header = "header" in parts and parts <= {
            "header",
            "site",
            "page",
            "top",
            "global",
        }
        if is_page_header or parts & _BOILERPLATE_NAMES and not parts & _NAME_MODIFIERS:
            return hidden, True
    return hidden, False
