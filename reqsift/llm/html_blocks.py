"""Parse HTML into a flat list of text blocks and their enclosing elements.

The parser runs in linear time and tolerates malformed markup.
"""

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

from reqsift.llm import markup_hints
from reqsift.llm.markup_hints import HINT_FLAGS
from reqsift.llm.words import UNSPACED_LETTERS

NO_HEADING = 7

# HTML tags, grouped by how their content is handled.
_HEADING_RANKS = {f"h{rank}": rank for rank in range(1, NO_HEADING)}
PARAGRAPH_TAGS = frozenset("p pre blockquote".split())
ITEM_TAGS = frozenset("li dt dd td th caption figcaption summary".split())
SECTION_TAGS = frozenset(
    "html body div section article main form nav aside footer td li".split()
)
_GROUPING_TAGS = frozenset(
    "ul ol dl table thead tbody tfoot tr figure hgroup header details".split()
)
_OTHER_BLOCK_TAGS = frozenset("menu dialog address center fieldset legend hr".split())
_BLOCK_TAGS = (
    _HEADING_RANKS.keys()
    | PARAGRAPH_TAGS
    | ITEM_TAGS
    | SECTION_TAGS
    | _GROUPING_TAGS
    | _OTHER_BLOCK_TAGS
)
_IGNORED_TAGS = frozenset(
    "template svg select button object canvas video audio datalist".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_FORM_FIELD_TAGS = frozenset("input select textarea button".split())
_RAW_TEXT_TAGS = "script style title textarea noscript iframe noframes noembed".split()
_SIBLING_CLOSED_TAGS = frozenset("li dt dd td th tr a".split())

_MARKUP = re.compile(
    r"<!--(?:-?>|.*?(?:-->|\Z))"
    r"|<(/?)([A-Za-z][^\s/>]*+)((?:[^>=]++|=\s*+\"[^\"]*+\"|=\s*+'[^']*+'|=)*+)(?:>|\Z)"
    r"|<[!?/][^>]*+(?:>|\Z)",
    re.DOTALL,
)
_RAW_TEXT_END = {
    tag: re.compile(rf"</{tag}\b[^>]*+(?:>|\Z)|\Z", re.I) for tag in _RAW_TEXT_TAGS
}
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S++))?""")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)
_OVERLONG_CHAR_REF = re.compile(r"&#0*([0-9]{1,8})[0-9]*")
# Approximate a word as two characters in scripts written without spaces.
_UNSPACED_WORD = re.compile(f"[{UNSPACED_LETTERS}]{{2}}")


class Block(NamedTuple):
    """Text between block-level tags, with its link density (fraction of characters in links).

    ``tag`` is the block element's tag. ``element`` is the index of the innermost enclosing element.
    """

    text: str
    words: int
    link_density: float
    links: int
    tag: str
    heading_rank: int
    element: int


@dataclass
class Element:
    """An HTML element spanning ``blocks[first:end]``. ``fields`` is its form field count.

    Within a page, elements with the same tag and first CSS class share a ``style`` ID.
    """

    tag: str
    parent: int
    style: int
    hints: int
    first: int
    end: int = 0
    fields: int = 0


class Page(NamedTuple):
    """Blocks and elements in document order. Element 0 is the root."""

    blocks: list[Block]
    elements: list[Element]
    title: str


class _OpenTag(NamedTuple):
    """Parser state for an open tag, including state inherited from its ancestors."""

    tag: str = ""
    own_id: str = ""
    element: int = 0
    block_element: int = 0
    heading_rank: int = NO_HEADING
    link: int = 0
    is_hidden: bool = False


def _tokenize_html(html: str) -> Iterator[tuple[str, str, bool, str]]:
    """Yield (preceding text, tag name, is closing tag, attributes) tuples in document order.

    A raw text element is emitted as a single token, with its content in place of the attributes.
    """
    pos = 0
    while match := _MARKUP.search(html, pos):
        text = html[pos : match.start()]
        tag = (match[2] or "").lower()
        pos = match.end()
        markup = match[3]
        if tag in _RAW_TEXT_END and not match[1] and not markup.endswith("/"):
            end_match = _RAW_TEXT_END[tag].search(html, pos)
            markup = html[pos : end_match.start()]
            pos = end_match.end()
        yield text, tag, bool(match[1]), markup
    yield html[pos:], "hr", False, ""


def _decoded(text: str) -> str:
    return unescape(_OVERLONG_CHAR_REF.sub(r"&#\1", text)) if "&" in text else text


def _is_navigation_link(parent: _OpenTag, attrs: dict[str, str]) -> bool:
    """Return whether an anchor is a link, rather than a fragment target or heading permalink."""
    if "href" not in attrs:
        return not attrs.keys() & {"name", "id"}
    return parent.heading_rank == NO_HEADING or not attrs["href"].startswith("#")


def _get_hint_flags(tag: str, attrs: dict[str, str]) -> int:
    hints = (
        markup_hints.flags_for_name(tag)
        if "-" in tag
        else markup_hints.flags_for_role(tag)
    )
    if attrs:
        hints |= markup_hints.flags_for_role(attrs.get("role", ""))
        hints |= markup_hints.flags_for_name(
            f"{attrs.get('class', '')} {attrs.get('itemprop', '')}"
        )
        hints |= HINT_FLAGS["aside"] * (attrs.get("aria-hidden") == "true")
    return hints


class _PageParser:
    """Accumulates blocks and elements while tracking the stack of open tags."""

    def __init__(self):
        self.blocks = []
        self.elements = [Element("html", 0, 0, 0, 0)]
        self.pieces = []
        self.stack = [_OpenTag()]
        self.fields = 0
        self._open_tags = Counter()
        self._styles = {None: 0}
        self._links = 0

    def end_block(self) -> None:
        if text := " ".join("".join(piece for piece, _ in self.pieces).split()):
            non_blank = [
                (piece, context)
                for piece, context in self.pieces
                if not piece.isspace()
            ]
            link_chars = sum(
                len("".join(piece.split()))
                for piece, context in non_blank
                if context.link
            )
            element_ids, (_, context) = {
                context.element for _, context in non_blank
            }, non_blank[0]
            n_spaces = text.count(" ")
            block = Block(
                text,
                words=n_spaces
                + 1
                + (0 if text.isascii() else len(_UNSPACED_WORD.findall(text))),
                link_density=link_chars / (len(text) - n_spaces),
                links=len({context.link for _, context in non_blank if context.link}),
                tag=self.elements[context.block_element].tag,
                heading_rank=context.heading_rank,
                element=(
                    context.element if len(element_ids) == 1 else context.block_element
                ),
            )
            self.blocks.append(block)
        self.pieces = []

    def open(self, tag: str, markup: str) -> None:
        if is_block := tag in _BLOCK_TAGS:
            self.close("p")
        parent = self.stack[-1]
        if tag in _SIBLING_CLOSED_TAGS and tag in (
            self.elements[parent.block_element].tag,
            parent.tag,
        ):
            self.close(tag)
            parent = self.stack[-1]
        attr_pairs = (
            _ATTRIBUTE.findall(markup) if markup and tag not in ("html", "body") else ()
        )
        attrs = {name.lower(): value.strip("\"'") for name, value in attr_pairs}
        hints = _get_hint_flags(tag, attrs)
        element = parent.element
        link = parent.link
        if is_block or hints:
            style_key = tag, *attrs.get("class", "").split(maxsplit=1)[:1]
            element = len(self.elements)
            style = self._styles.setdefault(style_key, len(self._styles))
            first_block = len(self.blocks)
            fields = -self.fields
            self.elements.append(
                Element(tag, parent.element, style, hints, first_block, fields=fields)
            )
        if tag == "a":
            self._links += 1
            link = self._links * _is_navigation_link(parent, attrs)
        is_hidden = (
            parent.is_hidden
            or (tag in _IGNORED_TAGS and not markup.endswith("/"))
            or "hidden" in attrs
            or ("style" in attrs and bool(_HIDDEN_STYLE.search(attrs["style"])))
            # Drop inline ads here, since they don't form a separate block to classify.
            or (not is_block and bool(hints & HINT_FLAGS["advert"]))
        )
        block_element = element if is_block else parent.block_element
        rank = _HEADING_RANKS.get(tag, parent.heading_rank)
        html_id = attrs.get("id", "")
        self.stack.append(
            _OpenTag(tag, html_id, element, block_element, rank, link, is_hidden)
        )
        self._open_tags[tag] += 1

    def close(self, tag: str) -> None:
        """Close the innermost open element with this tag, if any, and its open descendants."""
        while self._open_tags[tag] and self.close_innermost() != tag:
            pass

    def close_innermost(self) -> str:
        closed = self.stack.pop()
        self._open_tags[closed.tag] -= 1
        if not self.stack or closed.element != self.stack[-1].element:
            element = self.elements[closed.element]
            element.end, element.fields = len(self.blocks), element.fields + self.fields
            if element.end > element.first and closed.tag not in _HEADING_RANKS:
                first_block = self.blocks[element.first]
                heading = (
                    first_block.text if first_block.heading_rank < NO_HEADING else ""
                )
                if closed.own_id or heading:
                    element.hints |= markup_hints.flags_for_id_and_heading(
                        closed.own_id, heading
                    )
        return closed.tag


def flatten(html: str) -> Page:
    """Parse a page into visible text blocks, decoding entities and collapsing whitespace.

    A single ``<br>`` is treated as a space; two in a row end the block.
    """
    parser = _PageParser()
    after_break = False
    title = ""
    for text, tag, is_closing, markup in _tokenize_html(html):
        if text and not parser.stack[-1].is_hidden:
            parser.pieces.append((_decoded(text), parser.stack[-1]))
            after_break &= text.isspace()
        if parser.pieces and (tag in _BLOCK_TAGS or (tag == "br" and after_break)):
            parser.end_block()
        parser.fields += tag in _FORM_FIELD_TAGS and not is_closing
        if tag == "br":
            parser.pieces.append((" ", parser.stack[-1]))
            after_break = True
        elif is_closing:
            parser.close(tag)
        elif tag == "title":
            title = title or " ".join(_decoded(markup).split())
        elif tag and tag not in _VOID_TAGS and tag not in _RAW_TEXT_END:
            parser.open(tag, markup)
    while parser.stack:
        parser.close_innermost()
    return Page(parser.blocks, parser.elements, title)
