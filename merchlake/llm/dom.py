"""Parse an HTML page into a tree of block elements and their text.

Inline markup is flattened, and missing end tags are inferred as in a browser.
"""

import re
from collections import defaultdict
from dataclasses import dataclass, field
from html.parser import HTMLParser
from typing import NamedTuple

from merchlake.llm.markup import infer_role, split_identifiers

# HTML tags grouped by layout and parsing behaviour.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = HEADING_TAGS | frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form header hgroup hr legend li main menu nav ol p pre section summary table td th tr ul".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
SKIPPED_TAGS = frozenset(
    "button canvas iframe noscript object script select style svg template textarea title".split()
)
IMPLIED_TAGS = frozenset("html head body tbody thead tfoot".split())

# Start tag -> (tags it implicitly closes, scope boundaries). An element stays open if a boundary is open inside it.
AUTO_CLOSE_RULES = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr"}, {"table"}),
}


@dataclass(eq=False, slots=True)
class Element:
    """A block element. ``names`` holds its class, id and role tokens, and ``role`` is inferred from its markup."""

    tag: str
    names: tuple[str, ...] = ()
    role: str = ""
    children: "list[Element]" = field(default_factory=list)


class TextBlock(NamedTuple):
    """A run of text directly inside an element. ``prose`` is the number of characters outside links."""

    element: Element
    text: str
    prose: int


class _OpenElement(NamedTuple):
    tag: str
    element: Element
    unread: bool
    block_depth: int


def parse_page(html: str) -> tuple[Element, list[TextBlock]]:
    """Return the page body and its text blocks in document order, with entities decoded and whitespace collapsed."""
    parser = _PageParser()
    # Browsers treat marked sections as comments, whereas the standard library parser rejects unknown ones.
    parser.feed(html.replace("<![", "<!-["))
    # Flush the remaining input unless it is a tag or comment truncated at the end of the page.
    if not re.match(r"<[A-Za-z/!?]", parser.rawdata):
        parser.close()
    parser.end_block()
    return parser.body, parser.blocks


class _PageParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.body, self.blocks = Element("body"), []
        self._open = [_OpenElement("body", self.body, False, 0)]
        self._depths = defaultdict(list)
        self._parts, self._linked = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
            self._close_implied(tag)
        if tag == "br":
            self._parts.append(" ")
        if tag in VOID_TAGS or tag in IMPLIED_TAGS:
            return
        attributes = {name: value or "" for name, value in attrs}
        depth, (_, element, is_skipped, block_depth) = len(self._open), self._open[-1]
        is_skipped = is_skipped or tag in SKIPPED_TAGS or _is_hidden(attributes)
        if tag in BLOCK_TAGS and not is_skipped:
            element.children.append(_build_element(tag, attributes))
            element = element.children[-1]
        self._open.append(
            _OpenElement(
                tag, element, is_skipped, depth if tag in BLOCK_TAGS else block_depth
            )
        )
        self._depths[tag].append(depth)

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
        # An inline element closes with its enclosing block, and its end tag cannot close a block.
        depths = self._depths[tag]
        if depths and (
            tag in BLOCK_TAGS
            or tag in SKIPPED_TAGS
            or depths[-1] > self._open[-1].block_depth
        ):
            while self._pop() != tag:
                pass

    def handle_data(self, data: str) -> None:
        if not self._open[-1].unread:
            self._parts.append(data)
            if self._depths["a"]:
                self._linked += len(data)

    def end_block(self) -> None:
        if self._parts and not self._open[-1].unread:
            if text := " ".join("".join(self._parts).split()):
                self.blocks.append(
                    TextBlock(
                        self._open[-1].element, text, max(len(text) - self._linked, 0)
                    )
                )
            self._parts, self._linked = [], 0

    def _pop(self) -> str:
        if self._open[-1].tag in BLOCK_TAGS:
            self.end_block()
        tag = self._open.pop().tag
        self._depths[tag].pop()
        return tag

    def _close_implied(self, tag: str) -> None:
        if self._depths["p"] and self._innermost(SKIPPED_TAGS | {"p"}) == "p":
            self.handle_endtag("p")
        if tag in AUTO_CLOSE_RULES:
            closable_tags, boundary_tags = AUTO_CLOSE_RULES[tag]
            if (
                innermost_tag := self._innermost(closable_tags | boundary_tags)
            ) in closable_tags:
                self.handle_endtag(innermost_tag)

    def _innermost(self, tags: frozenset[str] | set[str]) -> str | None:
        return max(
            filter(self._depths.get, tags),
            key=lambda tag: self._depths[tag][-1],
            default=None,
        )


def _build_element(tag: str, attributes: dict[str, str]) -> Element:
    # A heading's identifiers repeat its text and do not indicate its role.
    if tag in HEADING_TAGS:
        return Element(tag)
    identifiers = [attributes.get(name, "") for name in ("class", "id", "role")]
    return Element(
        tag,
        split_identifiers(" ".join(identifiers)) if attributes else (),
        infer_role(tag, *identifiers),
    )


def _is_hidden(attributes: dict[str, str]) -> bool:
    return (
        "hidden" in attributes
        or "display:none" in attributes.get("style", "").replace(" ", "").lower()
    )
