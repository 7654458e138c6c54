"""Parse HTML into a tree of block elements and text blocks, repairing malformed markup."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser
from typing import NamedTuple

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
TEXT_TAGS = HEADING_TAGS | frozenset(
    "p li dt dd pre blockquote figcaption caption".split()
)
_BLOCK_TAGS = TEXT_TAGS | frozenset(
    "address article aside center details dialog div dl fieldset figure footer form header hgroup"
    " main menu nav ol section summary table td th tr ul".split()
)
_IGNORED_TAGS = frozenset(
    "audio button canvas iframe label noscript object script select style svg template textarea"
    " title video".split()
)
_VOID_TAGS = frozenset(
    "area base col embed img input link meta param source track wbr".split()
)

# Open elements that each start tag implicitly closes. Any block tag also closes an open <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"tr", "td", "th"},
    **dict.fromkeys(HEADING_TAGS, HEADING_TAGS),
}

# Boilerplate is detected by tag, or by a keyword in the class, id or role attribute.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments"
    " complementary consent contentinfo cookie cookies copyright footer login masthead menu modal"
    " nav navbar navigation newsletter notice pagination popup promo related replies share sidebar"
    " signup social sponsor sponsored subscribe widget".split()
)
HEADER, FURNITURE = "header", "furniture"

# Nesting depth is capped, as in browsers. Deeper text is attached to the deepest retained ancestor.
_MAX_DEPTH = 128


class Block(NamedTuple):
    """A text block with its position in the page and its number of link text characters."""

    place: int
    text: str
    link_chars: int


@dataclass(slots=True)
class Element:
    """A block-level element.

    Consecutive paragraphs with the same label are merged, so articles of any length can be aligned.
    ``role`` is ``HEADER``, ``FURNITURE`` (boilerplate) or empty. Only elements with the same
    ``label`` can match.
    """

    tag: str
    role: str
    label: str
    children: list["Element"] = field(default_factory=list)
    blocks: list[Block] = field(default_factory=list)
    nodes: int = 1
    chars: int = 0


def _build_element(
    tag: str, attrs: list[tuple[str, str | None]], in_article: bool = False
) -> Element:
    # By HTML convention, a nested <article> is a user comment.
    is_boilerplate = tag in _BOILERPLATE_TAGS or tag == "article" and in_article
    role = FURNITURE if is_boilerplate else HEADER if tag == "header" else ""
    name = ""
    if attrs:
        attr_values = {key: value or "" for key, value in attrs}
        names = f"{attr_values.get('class', '')} {attr_values.get('id', '')} {attr_values.get('role', '')}"
        filtered_names = re.sub(r"\b(has|with|no)[-_]\S*", "", names)
        words = {
            word.lower() for word in re.findall("[A-Z]?[a-z]+|[A-Z]+", filtered_names)
        }
        is_hidden = "hidden" in attr_values or "display:none" in attr_values.get(
            "style", ""
        ).replace(" ", "")
        if is_hidden or words & _BOILERPLATE_KEYWORDS:
            role = FURNITURE
        elif "header" in words:
            role = role or HEADER
        name = re.sub(r"\d+", "", names.split()[0]) if words else ""
    return Element(tag, role, f"{tag} {role} {name}".rstrip())


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.open = [Element("body", "", "body")]
        self._open_tags: Counter[str] = Counter()
        self._too_deep: Counter[str] = Counter()
        self._unread_from: int | None = None
        self._pieces: list[str] = []
        self._place = self._link_chars = 0
        self._in_link = self._after_break = False

    def handle_data(self, data: str) -> None:
        if self._unread_from is None:
            self._pieces.append(data)
            self._link_chars += len(data.strip()) if self._in_link else 0
            self._after_break = self._after_break and data.isspace()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
            while self.open[-1].tag == "p" or self.open[
                -1
            ].tag in _IMPLIED_END_TAGS.get(tag, ()):
                self.close_element()
            self._open_element(
                _build_element(tag, attrs, in_article=self._open_tags["article"] > 0)
            )
        elif tag == "hr" or tag == "br" and self._after_break:
            self.end_block()
        elif tag == "br":
            self._pieces.append(" ")
            self._after_break = True
        elif self._is_unread(tag, attrs):
            if self._unread_from is None:
                self._unread_from = len(self.open)
            self._open_element(Element(tag, FURNITURE, tag))
        elif tag == "a":
            self._in_link = True

    def _is_unread(self, tag: str, attrs: list[tuple[str, str | None]]) -> bool:
        """Return whether an inline element is ignored, or shares a tag with an open ignored one."""
        if tag in _IGNORED_TAGS or self._open_tags[tag]:
            return True
        if tag in _VOID_TAGS or tag in ("html", "head", "body"):
            return False
        return (
            any(name != "href" for name, _ in attrs)
            and _build_element(tag, attrs).role == FURNITURE
        )

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
        if tag == "a" or tag in _BLOCK_TAGS:
            self._in_link = False
        if self._too_deep[tag]:
            self._too_deep[tag] -= 1
        elif self._open_tags[tag]:
            while self.close_element().tag != tag:
                pass

    def _open_element(self, element: Element) -> None:
        if len(self.open) < _MAX_DEPTH or self._unread_from is not None:
            self.open.append(element)
            self._open_tags[element.tag] += 1
        else:
            self._too_deep[element.tag] += 1

    def end_block(self) -> None:
        if self._pieces and self._unread_from is None:
            if text := " ".join("".join(self._pieces).split()):
                self._place += 1
                self.open[-1].blocks.append(Block(self._place, text, self._link_chars))
                self.open[-1].chars += len(text)
            self._pieces, self._link_chars, self._after_break = [], 0, False

    def close_element(self) -> Element:
        self.end_block()
        element = self.open.pop()
        self._open_tags[element.tag] -= 1
        if self._unread_from is not None:
            if self._unread_from == len(self.open):
                self._unread_from = None
            return element
        self._too_deep.clear()
        parent = self.open[-1]
        parent.chars += element.chars
        previous = parent.children[-1] if parent.children else None
        matches_previous = (
            previous and previous.label == element.label and element.tag in TEXT_TAGS
        )
        if matches_previous and not previous.children and not element.children:
            previous.blocks += element.blocks
        else:
            parent.children.append(element)
            parent.nodes += element.nodes
        return element


def parse(html: str) -> Element:
    """Parse a page into an element tree. One ``<br>`` becomes a space; two in a row end a block."""
    # Sanitise input that makes HTMLParser raise: unknown marked sections and oversized numeric
    # character references.
    html = re.sub(r"<!\[(?!CDATA\[)", "<! [", html)
    html = re.sub(r"&#\d{12,}", "&#0", html)
    builder = _TreeBuilder()
    builder.feed(html)
    # An unterminated tag is not text, and close() would rescan for its end at every "<".
    if not re.match("<[A-Za-z!/?]", builder.rawdata):
        builder.close()
    while len(builder.open) > 1:
        builder.close_element()
    builder.end_block()
    return builder.open[0]
