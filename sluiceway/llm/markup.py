"""Parse an HTML page into block elements, text blocks and tokens for template detection."""

import html
import re
from functools import lru_cache
from typing import NamedTuple

from xxhash import xxh3_64_intdigest

# Containers that group blocks, boilerplate around the main content, and other block elements.
_CONTAINER_TAGS = frozenset("article body center div main section td".split())
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form head header menu nav object select svg template "
    "video".split()
)
_BLOCK_TAGS = frozenset(
    "address blockquote caption dd details dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 "
    "hgroup hr html li ol p pre summary table tbody tfoot th thead tr ul".split()
)
# Open elements that each start tag implicitly closes, in addition to <p> and <head>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Keywords in a class, id or role attribute that indicate boilerplate.
_BOILERPLATE_PATTERN = re.compile(
    r"(?<![a-z])(?<!has[-_])(?<!with[-_])(?<!no[-_])"
    r"(?:ad|advert[a-z]*|banner|breadcrumb|comment|complementary|consent|contentinfo|cookie|footer"
    r"|masthead|menu|modal|nav|navbar|navigation|newsletter|notice|popup|promo|related|share"
    r"|sidebar|social|sponsor[a-z]*|subscribe)s?(?![a-z])"
)
_MARKUP_PATTERN = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)
    |(script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)
    |(/?[a-z](?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)(?:>|\Z)
    |[!?][^>]*+>?)""",
    re.VERBOSE | re.DOTALL | re.IGNORECASE | re.ASCII,
)
_LONG_CHARREF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")

# The two lowest bits of a token encode its type.
START, END, TEXT = range(3)
KIND_BITS, _HASH_BITS = 3, (1 << 63) - 4


class Element(NamedTuple):
    """A block element. ``role`` is its start-tag token, a hash of its path from the root.

    ``parent``, ``container`` and ``article`` are indices into ``Page.elements``. The last two refer
    to the nearest ancestor-or-self of that type; ``article`` is 0 if there is none.
    ``is_furniture`` flags boilerplate.
    """

    name: str
    role: int
    parent: int
    container: int
    article: int
    is_furniture: bool


class Block(NamedTuple):
    """The text between two block tags. ``n_prose`` is the number of non-link characters."""

    element: int
    token: int
    text: str
    n_prose: int


class Page:
    """An incrementally built page. Every element gets an end token, so tokens nest properly."""

    def __init__(self):
        self.elements = [Element("", START, 0, 0, 0, False)]
        self.blocks: list[Block] = []
        self.tokens: list[int] = []
        self._path = [0]
        self._n_open = {}
        self._is_marked = [False]

    def add_text(self, text: str, n_link_chars: int) -> None:
        if text := " ".join(text.split()):
            idx = self._path[-1]
            token = (
                xxh3_64_intdigest(text.encode(), self.elements[idx].role) & _HASH_BITS
                | TEXT
            )
            self.blocks.append(
                Block(idx, token, text, max(0, len(text) - n_link_chars))
            )
            self.tokens.append(token)

    def open(self, name: str, label: bytes, is_boilerplate: bool) -> None:
        while self.elements[self._path[-1]].name in (
            "p",
            "head",
            *_IMPLIED_END_TAGS.get(name, ()),
        ):
            self._close_innermost()
        parent = self.elements[self._path[-1]]
        idx = len(self.elements)
        if name == "header" and parent.article:
            is_boilerplate = False
        element = Element(
            name,
            xxh3_64_intdigest(label, parent.role) & _HASH_BITS,
            self._path[-1],
            idx if name in _CONTAINER_TAGS else parent.container,
            idx if name in ("article", "main") else parent.article,
            name != "main" and (is_boilerplate or parent.is_furniture),
        )
        self.elements.append(element)
        self._is_marked.append(is_boilerplate)
        self.tokens.append(element.role)
        self._path.append(idx)
        self._n_open[name] = self._n_open.get(name, 0) + 1

    def is_open(self, name: str) -> bool:
        return self._n_open.get(name, 0) > 0

    def close(self, name: str) -> None:
        """Close the innermost open element named ``name`` and all its open descendants."""
        while self._close_innermost() != name:
            pass

    def close_all(self) -> None:
        while len(self._path) > 1:
            self._close_innermost()

    def release_wrappers(self) -> None:
        """Clear the boilerplate flag on forms and containers that wrap the main content.

        A wrapper contains the title and most of the non-link text. Some sites put each page in a
        single form, or name a wrapper after its sidebar.
        """
        elements = self.elements
        title_idx = {
            block.element
            for block in self.blocks
            if elements[block.element].name == "h1"
        }
        if not title_idx or not all(elements[idx].is_furniture for idx in title_idx):
            return
        text_lengths = [0] * len(elements)
        for block in self.blocks:
            text_lengths[block.element] += block.n_prose * (
                block.element not in title_idx
            )
        for idx in reversed(range(1, len(elements))):
            text_lengths[elements[idx].parent] += text_lengths[idx]
            if idx in title_idx:
                title_idx.add(elements[idx].parent)
        for idx, element in enumerate(elements):
            can_wrap = element.name == "form" or element.name in _CONTAINER_TAGS
            is_wrapper = (
                can_wrap
                and idx in title_idx
                and 2 * text_lengths[idx] > text_lengths[0]
            )
            keep_flag = (
                self._is_marked[idx]
                and not is_wrapper
                or elements[element.parent].is_furniture
            )
            elements[idx] = element._replace(
                is_furniture=element.is_furniture and keep_flag
            )

    def _close_innermost(self) -> str:
        element = self.elements[self._path.pop()]
        self._n_open[element.name] -= 1
        self.tokens.append(element.role | END)
        return element.name


class PageParser:
    """A lenient HTML parser that tolerates unclosed, unmatched and truncated tags.

    Inline tags and line breaks do not split a block. Scripts, styles and comments are skipped.
    """

    def __init__(self):
        self._read_tag = lru_cache(1 << 12)(_read_tag)

    def read(self, source: str) -> Page:
        page = Page()
        text_buffer = []
        n_link_chars = 0
        in_link = False
        parts = [*_MARKUP_PATTERN.split(source), None, None]
        for text, tag in zip(parts[::3], parts[2::3]):
            if text:
                text_buffer.append(_unescape(text) if "&" in text else text)
                n_link_chars += in_link and len(text_buffer[-1])
            if tag is None:
                continue
            name, is_end_tag, label, is_boilerplate = self._read_tag(tag)
            if name == "a":
                in_link = not is_end_tag
            elif name == "br":
                text_buffer.append(" ")
            elif label and (page.is_open(name) or not is_end_tag):
                if text_buffer:
                    page.add_text("".join(text_buffer), n_link_chars)
                    text_buffer, n_link_chars = [], 0
                if is_end_tag:
                    page.close(name)
                    in_link = False
                elif name != "hr" and not (name == "svg" and tag.endswith("/")):
                    page.open(name, label, is_boilerplate)
        page.add_text("".join(text_buffer), n_link_chars)
        page.close_all()
        page.release_wrappers()
        return page


def _unescape(text: str) -> str:
    """Unescape HTML entities, truncating overlong decimal character references.

    Python refuses to parse integers with thousands of digits, and eight significant digits already
    exceed the maximum code point.
    """
    return html.unescape(_LONG_CHARREF_PATTERN.sub(r"&#\1", text))


def _read_tag(tag: str) -> tuple[str, bool, bytes, bool]:
    """Return ``(name, is_end_tag, label, is_boilerplate)``. Non-block tags get an empty label."""
    is_end_tag = tag[0] == "/"
    name, *rest = tag.lower().split(None, 1)
    name = name.strip("/")
    if not (
        name in _BLOCK_TAGS or name in _CONTAINER_TAGS or name in _BOILERPLATE_TAGS
    ):
        return name, is_end_tag, b"", False
    if name in ("html", "body"):
        # Classes on these tags describe the whole page and often mention its sidebars and menus.
        return name, is_end_tag, name.encode(), False
    attrs = {
        key: value.strip("\"'")
        for key, value in _ATTRIBUTE_PATTERN.findall("".join(rest))
    }
    attr_text = " ".join(attrs.get(key, "") for key in ("class", "id", "role"))
    hidden = "hidden" in attrs or "display:none" in attrs.get("style", "").replace(
        " ", ""
    )
    is_boilerplate = (
        name in _BOILERPLATE_TAGS
        or hidden
        or bool(_BOILERPLATE_PATTERN.search(attr_text))
    )
    # Strip long numbers (instance ids, e.g. post-1234) but keep short ones (layout, e.g. col-8).
    selector = re.sub(r"\d{3,}", "", "".join(attr_text.split()[:1]))
    return name, is_end_tag, f"{name} {selector}".encode(), is_boilerplate
