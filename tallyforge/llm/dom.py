"""A lenient, linear-time HTML parser that extracts block elements and text blocks."""

import html
import re
from collections import Counter
from dataclasses import dataclass, field
from hashlib import blake2b
from typing import NamedTuple

MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
    |<(?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s>]).*?(?:</(?P=raw)\b[^>]*+>?|\Z)
    |<(?P<slash>/?)(?P<tag>[a-z][^\s/>]*+)(?P<rest>(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)>?
    |<[!?/][^>]*+>?""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
ATTRIBUTE = re.compile(
    r"""([^\s=/"']++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
NAME_CODE = re.compile(r"[A-Za-z][A-Za-z0-9]*")
HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

# HTML tags grouped by layout behaviour.
TEXT_TAGS = frozenset(
    "p h1 h2 h3 h4 h5 h6 li dt dd pre blockquote figcaption caption".split()
)
BLOCK_TAGS = TEXT_TAGS | frozenset(
    "address article aside center details dialog div dl fieldset figure footer form header hgroup "
    "main menu nav ol section summary table td th tr ul".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
FRAME_TAGS = frozenset("html head body".split())
SKIPPED_TAGS = frozenset("audio button canvas object select svg template video".split())
# Open elements that each start tag implicitly closes. Any block tag also closes an open <p>.
IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}


@dataclass
class Element:
    """A block element. `node` is a hash of its DOM path, shared by pages with the same template.

    `names` holds all tokens from its class, id and role; `labels` groups tokens by class and role.
    """

    tag: str
    names: tuple[str, ...]
    parent: int
    node: int
    labels: tuple[tuple[str, ...], ...] = ()
    children: dict[str, int] = field(default_factory=dict)


class Block(NamedTuple):
    """A run of text between block boundaries, with whitespace collapsed."""

    element: int
    text: str
    link_chars: int


class Page(NamedTuple):
    """A parsed page: elements in document order, with the body at index 0, and their text blocks."""

    elements: list[Element]
    blocks: list[Block]

    def totals(self, values: dict[int, float]) -> list[float]:
        """Return the sum of `values` over each element's subtree."""
        totals = [values.get(index, 0) for index in range(len(self.elements))]
        for index in range(len(totals) - 1, 0, -1):
            totals[self.elements[index].parent] += totals[index]
        return totals

    def block_key(self, block: Block) -> int:
        """Return a hash of the block's DOM path and text."""
        return digest(f"{self.elements[block.element].node} {block.text}")

    def branches(self, roots: set[int]) -> set[int]:
        """Return the indices of `roots` and all their descendants."""
        subtree_indices = set(roots)
        for index, element in enumerate(self.elements):
            if element.parent in subtree_indices:
                subtree_indices.add(index)
        return subtree_indices


class _OpenElement(NamedTuple):
    tag: str
    element: int
    hidden: bool


def parse_page(source: str, excluded_names: frozenset[str] = frozenset()) -> Page:
    """Parse an HTML page, skipping scripts, styles, controls, comments and hidden elements.

    Inline elements with any of `excluded_names` in their class, id or role are also skipped.
    """
    parser, position = _PageParser(excluded_names), 0
    for markup in MARKUP.finditer(source):
        parser.text(source[position : markup.start()])
        position = markup.end()
        tag = (markup["tag"] or "").lower()
        if tag and tag not in FRAME_TAGS:
            if markup["slash"]:
                parser.close(tag)
            else:
                parser.open(tag, markup["rest"])
    parser.text(source[position:])
    parser.end_block()
    return parser.page


def digest(text: str) -> int:
    return int.from_bytes(blake2b(text.encode(), digest_size=8).digest(), signed=True)


class _PageParser:
    def __init__(self, excluded_names: frozenset[str]) -> None:
        self.page = Page([Element("body", (), -1, 0)], [])
        self._unread_names = excluded_names
        self._stack = [_OpenElement("body", 0, False)]
        self._open = Counter()
        self._parts, self._link_chars = [], 0

    def text(self, raw: str) -> None:
        if raw and not self._stack[-1].hidden:
            self._parts.append(_unescape(raw))
            if self._open["a"]:
                self._link_chars += len(self._parts[-1].strip())

    def open(self, tag: str, attributes: str) -> None:
        if tag == "hr":
            self.end_block()
        elif tag == "br":
            self.text(" ")
        if tag in VOID_TAGS or (tag in SKIPPED_TAGS and attributes.endswith("/")):
            return
        names, labels, hidden = (
            _parse_attributes(attributes) if attributes else ((), (), False)
        )
        if tag in BLOCK_TAGS:
            self.end_block()
            while (current_tag := self._current().tag) in (
                "p",
                *IMPLIED_END_TAGS.get(tag, ()),
            ):
                self.close(current_tag)
            element_idx = self._add_element(tag, names, labels)
        else:
            if tag == "a":
                self.close(tag)
            element_idx = self._stack[-1].element
            hidden = (
                hidden
                or tag in SKIPPED_TAGS
                or not self._unread_names.isdisjoint(names)
            )
        self._stack.append(
            _OpenElement(tag, element_idx, hidden or self._stack[-1].hidden)
        )
        self._open[tag] += 1

    def close(self, tag: str) -> None:
        """Close the innermost open `tag`. An inline end tag never closes a block element."""
        is_block = tag in BLOCK_TAGS
        if is_block:
            self.end_block()
        while self._open[tag] and (is_block or self._stack[-1].tag not in BLOCK_TAGS):
            closed_tag = self._stack.pop().tag
            self._open[closed_tag] -= 1
            if closed_tag == tag:
                break

    def end_block(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            link_chars = min(self._link_chars, len(text))
            self.page.blocks.append(Block(self._stack[-1].element, text, link_chars))
        self._parts, self._link_chars = [], 0

    def _current(self) -> Element:
        return self.page.elements[self._stack[-1].element]

    def _add_element(self, tag: str, names: tuple[str, ...], labels: tuple) -> int:
        """Append a block element and return its index.

        Sibling text elements with the same tag and names share a path hash, while sibling
        containers are distinguished by their order.
        """
        parent = self._current()
        selector = ".".join((tag, *names))
        parent.children[selector] = parent.children.get(selector, 0) + 1
        path_hash = digest(
            f"{parent.node}/{selector}/{tag in TEXT_TAGS or parent.children[selector]}"
        )
        self.page.elements.append(
            Element(tag, names, self._stack[-1].element, path_hash, labels)
        )
        return len(self.page.elements) - 1


def _parse_attributes(attributes: str) -> tuple[tuple[str, ...], tuple, bool]:
    """Parse an attribute string into the element's `names`, `labels` and hidden flag."""
    values = {
        name.lower(): "".join(value) for name, *value in ATTRIBUTE.findall(attributes)
    }
    classes, element_id, role = (
        values.get(name, "") for name in ("class", "id", "role")
    )
    parts = NAME_PART.findall(f"{classes} {element_id} {role}") + NAME_CODE.findall(
        classes
    )
    label_tokens = (NAME_PART.findall(label) for label in f"{classes} {role}".split())
    labels = tuple(tuple(map(str.lower, tokens)) for tokens in label_tokens if tokens)
    names = tuple(sorted({part.lower() for part in parts}))
    hidden = "hidden" in values or values.get("aria-hidden") == "true"
    return names, labels, hidden or bool(HIDING_STYLE.search(values.get("style", "")))


def _unescape(raw: str) -> str:
    """Decode character references, guarding against Python's digit limit for parsing integers."""
    return html.unescape(re.sub(r"&#\d{100,};?", "�", raw) if "&#" in raw else raw)
