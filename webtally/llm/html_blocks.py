"""Parse a page into blocks of visible text, each with its enclosing element. Any string is accepted as HTML."""

from __future__ import annotations

import re
import zlib
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache
from html.parser import HTMLParser
from operator import attrgetter

# HTML tag categories.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
CONTAINER_TAGS = frozenset("article body center div main section td".split())
PROSE_TAGS = HEADING_TAGS | frozenset(
    "address blockquote caption dd details dl dt figcaption figure hgroup li ol p pre summary table tbody tfoot th"
    " thead tr ul".split()
)
BOILERPLATE_TAGS = frozenset(
    "aside dialog fieldset footer form header menu nav search".split()
)
NON_CONTENT_TAGS = frozenset(
    "audio button canvas datalist iframe label noembed noframes noscript object script select style svg template"
    " textarea title video".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
BLOCK_TAGS = CONTAINER_TAGS | PROSE_TAGS | BOILERPLATE_TAGS
# Maps each start tag to the open elements it implicitly closes.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
IMPLIED_END_TAGS["tr"] = {"td", "th", "tr"}

# ARIA roles, and keywords in class names and ids, that indicate boilerplate.
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search".split()
)
BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies"
    " copyright disclaimer footer header masthead menu nav navbar navigation newsletter notice pager pagination popup"
    " promo related replies reply share sharing sidebar social sponsor sponsored subscribe widget".split()
)
# A class name with one of these words describes the layout or topic, e.g. `has-sidebar` or `tag-cookies`.
MODIFIER_WORDS = frozenset("category has no tag with without".split())
ARTICLE_WORDS = frozenset("article entry post story".split())

_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_SCALAR_FIELDS = attrgetter(
    "tag", "slot", "is_unseen", "in_main", "is_styled", "first_block", "end_block"
)
_REFERENCE_FIELDS = attrgetter("parent", "furniture", "container", "article")


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element. `parent` is its enclosing block element; `slot` hashes its tag and class path from the root."""

    tag: str
    parent: Element | None = None
    slot: int = 0
    is_unseen: bool = False
    # The nearest boilerplate element, nearest container and outermost article. Each may be the element itself.
    furniture: Element | None = None
    container: Element | None = None
    article: Element | None = None
    in_main: bool = False
    # Whether a CSS class distinguishes it from the plain text of its container.
    is_styled: bool = False
    # Half-open index range of the blocks it contains.
    first_block: int = 0
    end_block: int = 0


@dataclass(slots=True)
class Block:
    text: str
    n_words: int
    link_share: float
    element: Element


def parse_text_blocks(html: str) -> list[Block]:
    """Return text blocks in page order, decoding character references and skipping scripts, styles and hidden text."""
    parser = _BlockParser()
    # In some Python versions, HTMLParser raises on marked sections, which browsers treat as comments.
    parser.feed(html.replace("<![", "<!-["))
    parser.close()
    return parser.blocks


def flatten_markup(blocks: list[Block]) -> tuple[list, list]:
    """Serialize a page's blocks to plain values, omitting text. Elements reference each other by id to avoid nesting."""
    element_ids: dict[Element | None, int] = {None: 0}
    for block in blocks:
        element = block.element
        while element not in element_ids:
            element_ids[element] = len(element_ids)
            element = element.parent
    elements = [
        (
            _SCALAR_FIELDS(element),
            [element_ids[ref] for ref in _REFERENCE_FIELDS(element)],
        )
        for element in element_ids
        if element
    ]
    return elements, [
        (block.n_words, block.link_share, element_ids[block.element])
        for block in blocks
    ]


def restored_blocks(markup: tuple[list, list]) -> list[Block]:
    """Deserialize the output of `flatten_markup` into blocks with empty text."""
    flat_elements, flat_blocks = markup
    elements = [None]
    for (tag, slot, is_hidden, *rest), _ in flat_elements:
        elements.append(Element(tag, None, slot, is_hidden, None, None, None, *rest))
    for element, (_, ref_ids) in zip(elements[1:], flat_elements):
        element.parent, element.furniture, element.container, element.article = (
            elements[ref_id] for ref_id in ref_ids
        )
    return [
        Block("", n_words, link_share, elements[element_id])
        for n_words, link_share, element_id in flat_blocks
    ]


class _BlockParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.blocks: list[Block] = []
        root = Element("body")
        root.container = root
        self._open, self._open_tags = [root], Counter()
        self._text: list[str] = []
        self._link_chars, self._in_link = 0, False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS or tag in ("br", "hr"):
            self._end_block()
        if tag in VOID_TAGS or tag in ("html", "head", "body"):
            return
        if tag in BLOCK_TAGS and not self._open[-1].is_unseen:
            if self._open_tags["p"]:
                self._close("p")
            while self._open[-1].tag in IMPLIED_END_TAGS.get(tag, ()):
                self._close(self._open[-1].tag)
        self._in_link |= tag == "a" and any(name == "href" for name, _ in attrs)
        self._open.append(self._element(tag, dict(attrs)))
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self._end_block()
        if self._open_tags[tag]:
            self._close(tag)

    def handle_data(self, data: str) -> None:
        if not self._open[-1].is_unseen:
            self._text.append(data)
            self._link_chars += len("".join(data.split())) if self._in_link else 0

    def close(self) -> None:
        super().close()
        self._end_block()
        for element in self._open:
            element.end_block = len(self.blocks)

    def _element(self, tag: str, attributes: dict[str, str | None]) -> Element:
        enclosing = self._open[-1]
        parent = self._innermost_block()
        classes = attributes.get("class") or ""
        role = attributes.get("role")
        in_content = parent.in_main or parent.article is not None
        is_boilerplate = role in BOILERPLATE_ROLES or _has_boilerplate_name(
            f"{classes} {attributes.get('id') or ''}", in_content
        )
        is_hidden = (
            enclosing.is_unseen or tag in NON_CONTENT_TAGS or _is_hidden(attributes)
        )
        if tag not in BLOCK_TAGS:
            return Element(
                tag,
                parent,
                is_unseen=is_hidden or (is_boilerplate and not self._open_tags["code"]),
            )

        is_main = tag == "main" or role == "main"
        is_article = tag == "article" or role == "article"
        # A heading's id is usually a slug of its text, so it is not a boilerplate signal.
        is_boilerplate &= not (tag in HEADING_TAGS and not classes)
        is_boilerplate |= tag in BOILERPLATE_TAGS and not (
            tag == "header" and in_content
        )
        # Treat a nested article as a comment on the outer one.
        is_boilerplate |= is_article and parent.article is not None
        element = Element(
            tag,
            parent,
            slot=zlib.crc32(
                f"/{tag}.{classes}".encode().translate(None, b"0123456789"), parent.slot
            ),
            is_unseen=is_hidden,
            in_main=is_main or parent.in_main,
            is_styled=tag not in CONTAINER_TAGS and (bool(classes) or parent.is_styled),
            first_block=len(self.blocks),
        )
        element.furniture = (
            None if is_main else element if is_boilerplate else parent.furniture
        )
        element.container = element if tag in CONTAINER_TAGS else parent.container
        element.article = parent.article or (element if is_article else None)
        return element

    def _innermost_block(self) -> Element:
        return (
            self._open[-1]
            if self._open[-1].tag in BLOCK_TAGS
            else self._open[-1].parent
        )

    def _close(self, tag: str) -> None:
        """Close the innermost open `tag` and any unclosed elements inside it."""
        while True:
            if self._open[-1].tag in BLOCK_TAGS:
                self._end_block()
            element = self._open.pop()
            element.end_block = len(self.blocks)
            self._open_tags[element.tag] -= 1
            self._in_link &= element.tag != "a"
            if element.tag == tag:
                return

    def _end_block(self) -> None:
        if words := "".join(self._text).split():
            link_share = self._link_chars and self._link_chars / sum(map(len, words))
            self.blocks.append(
                Block(" ".join(words), len(words), link_share, self._innermost_block())
            )
        self._text.clear()
        self._link_chars = 0


@lru_cache(maxsize=4096)
def _has_boilerplate_name(names: str, in_content: bool) -> bool:
    for name in names.split():
        words = {word.lower() for word in _NAME_WORD_PATTERN.findall(name)}
        if in_content or words & ARTICLE_WORDS:
            words.discard("header")
        if words & BOILERPLATE_WORDS and not words & MODIFIER_WORDS:
            return True
    return False


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    return "hidden" in attributes or bool(
        _HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "")
    )
