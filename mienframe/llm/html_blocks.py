"""Parse HTML pages into blocks of visible text."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Sequence
from functools import lru_cache
from html.parser import HTMLParser
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from mienframe.functions.expressions import ColumnOrName
from mienframe.llm.texts import map_texts

BLOCKS_SCHEMA = """array<struct<text: string, words: int, link_density: double, heading: int, region: int,
    fenced: int>>"""

# Groups of HTML elements.
_INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr q rp rt ruby s "
    "samp small span strike strong sub sup time tt u var wbr".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_SKIPPED_TAGS = frozenset(
    "audio button canvas datalist iframe label noscript object script select style svg template "
    "textarea title video".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_IMPLICITLY_CLOSED_TAGS = frozenset("a dd dt li td th tr".split())

# Keywords in a tag, role, class or id that indicate main content or boilerplate.
_CONTENT_KEYWORDS = frozenset("article main content entry post story".split())
_SECONDARY_CONTENT_KEYWORDS = frozenset(
    "comment comments replies related recommended".split()
)
_BOILERPLATE_KEYWORDS = _SECONDARY_CONTENT_KEYWORDS | frozenset(
    "nav aside header footer form menu dialog navigation complementary contentinfo banner masthead "
    "navbar breadcrumb breadcrumbs pagination sidebar widget share social ad ads advert "
    "advertisement sponsor sponsored promo notice alert cookie cookies consent newsletter "
    "subscribe popup modal copyright".split()
)
# Descendants of an element with one of these exact names are boilerplate, even if they are marked
# as content. "form" is excluded because some sites wrap the whole page in a form.
_BOILERPLATE_CONTAINERS = _BOILERPLATE_KEYWORDS - {"form"}
# A class with one of these words describes the layout, as in "has-sidebar".
_QUALIFIERS = frozenset("has with no open closed tag category".split())


def _get_element_names(tag: str, attributes: dict[str, str | None]) -> list[str]:
    """Return an element's tag, classes, id and role, ignoring uninformative html/body attributes."""
    attribute_values = (
        [] if tag in ("html", "body") else map(attributes.get, ("class", "id", "role"))
    )
    return " ".join([tag, *filter(None, attribute_values)]).split()


@lru_cache(maxsize=4096)
def _tokenize_name(name: str) -> frozenset[str]:
    tokens = frozenset(
        token.lower() for token in re.findall("[A-Z]?[a-z]+|[A-Z]+", name)
    )
    return tokens if tokens.isdisjoint(_QUALIFIERS) else frozenset()


class _ElementContext(NamedTuple):
    """Properties that text inherits from its enclosing element and that element's ancestors."""

    tag: str = ""
    region: int = 0
    fenced: bool = False
    heading: bool = False
    link: bool = False
    unread: bool = False

    def enter(self, tag: str, attributes: dict[str, str | None]) -> _ElementContext:
        names = _get_element_names(tag, attributes)
        tokens = frozenset().union(*map(_tokenize_name, names))
        style = (attributes.get("style") or "").replace(" ", "")
        return _ElementContext(
            tag,
            (
                -1
                if tokens & _BOILERPLATE_KEYWORDS
                else 1 if tokens & _CONTENT_KEYWORDS else self.region
            ),
            self.fenced
            or bool(
                _BOILERPLATE_CONTAINERS.intersection(names)
                or tokens & _SECONDARY_CONTENT_KEYWORDS
            ),
            self.heading or tag in _HEADING_TAGS,
            self.link or (tag == "a" and "href" in attributes),
            self.unread
            or tag in _SKIPPED_TAGS
            or "hidden" in attributes
            or "display:none" in style,
        )


class _BlockParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.blocks = []
        self._open = [_ElementContext()]
        self._n_open = Counter()
        self._pieces = []
        self._link_chars = 0
        self._first = None

    def handle_starttag(self, tag, attrs):
        current_tag = self._open[-1].tag
        if (current_tag == tag and tag in _IMPLICITLY_CLOSED_TAGS) or (
            current_tag == "p" and _is_block_boundary(tag)
        ):
            self.handle_endtag(current_tag)
        self._pass(tag)
        if tag not in _VOID_TAGS:
            self._open.append(self._open[-1].enter(tag, dict(attrs)))
            self._n_open[tag] += 1

    def handle_endtag(self, tag):
        if open_count := self._n_open[tag]:
            while self._n_open[tag] == open_count:
                self._n_open[self._open.pop().tag] -= 1
        self._pass(tag)

    def handle_data(self, data):
        context = self._open[-1]
        if not context.unread:
            self._pieces.append(data)
            if not self._first and not data.isspace():
                self._first = context
            if context.link:
                self._link_chars += sum(map(len, data.split()))

    def parse_marked_section(self, i, report=1):
        """Treat ``<![`` as a comment, as browsers do; the base class may raise instead."""
        return self.parse_bogus_comment(i, report)

    def close(self):
        super().close()
        self._end_block()

    def _pass(self, tag: str) -> None:
        if self._open[-1].unread:
            return
        if tag == "br":
            self._pieces.append(" ")
        elif _is_block_boundary(tag):
            self._end_block()

    def _end_block(self) -> None:
        if self._first and (words := "".join(self._pieces).split()):
            text, context = " ".join(words), self._first
            link_density = self._link_chars / (len(text) - len(words) + 1)
            block = (
                text,
                len(words),
                link_density,
                int(context.heading),
                context.region,
                int(context.fenced),
            )
            self.blocks.append(block)
        self._pieces, self._link_chars, self._first = [], 0, None


def _is_block_boundary(tag: str) -> bool:
    """Return whether the tag separates two text blocks."""
    return not (tag in _INLINE_TAGS or tag in _SKIPPED_TAGS or tag == "br")


def _parse_blocks(html: str) -> list[tuple]:
    parser = _BlockParser()
    parser.feed(html.removeprefix("\N{BYTE ORDER MARK}"))
    parser.close()
    return parser.blocks


def extract_text_blocks(html: ColumnOrName) -> Column:
    """Extract a page's text blocks in document order, as a ``BLOCKS_SCHEMA`` column.

    Entities are decoded and whitespace is collapsed. ``link_density`` is the fraction of characters
    inside links. ``region`` is 1 if the nearest marked ancestor is content, -1 if it is boilerplate
    such as a menu, and 0 otherwise. Scripts, styles, form controls and hidden elements are skipped.
    Malformed HTML is tolerated: an end tag closes any elements left open inside it, and unmatched
    end tags are ignored. A null page has no blocks.
    """
    arrow_type = to_arrow_type(DataType.fromDDL(BLOCKS_SCHEMA))

    def parse_batch(pages: Sequence[str]) -> pa.Array:
        return pa.array(map(_parse_blocks, pages), arrow_type)

    return map_texts(parse_batch, BLOCKS_SCHEMA, html)
