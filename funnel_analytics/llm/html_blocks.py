"""Parse possibly malformed HTML into leaf blocks of visible text in linear time."""

from __future__ import annotations

import html
import re
import zlib
from collections import Counter, defaultdict
from typing import NamedTuple

# Zone assigned to a block by the page's markup: unmarked, article or boilerplate (`FURNITURE`).
UNMARKED, ARTICLE, FURNITURE = range(3)
# Parser-internal zones: a candidate article that may be a teaser, and text that is never rendered.
_DOUBTFUL, _UNSEEN = 3, 4
# Strength of the evidence, from an element and its ancestors, that it is not the main article.
_NO_DOUBT, _SOME_DOUBT, _RULED_OUT = range(3)
PATH_LENGTH = 4

# Tag names grouped by how their text is handled. As in a browser, any other tag is inline.
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = _HEADING_TAGS | frozenset(
    "address article aside blockquote body br caption center dd details dialog dir div dl dt "
    "fieldset figcaption figure footer form head header hgroup hr html legend li main menu nav ol "
    "optgroup option p pre search section summary table tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_CONTENT_TAGS = (
    "iframe noembed noframes noscript script style textarea title".split()
)
_EMBEDDED_TAGS = frozenset("audio canvas datalist object svg template video".split())
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer label menu nav search select".split()
)
_LANDMARK_TAGS = _BOILERPLATE_TAGS | {"article", "form", "header", "main", "section"}
# Start tags that implicitly close the innermost block if it has one of the listed tags.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "option": {"option"},
}
# Keywords in a class, id or role that indicate boilerplate, and exact names that mark the article.
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies footer masthead menu modal nav navbar "
    "navigation newsletter notice pagination popup promo related replies share sidebar social "
    "sponsor sponsored subscribe".split()
)
_ARTICLE_NAMES = frozenset(
    "article article-body articlebody entry-content main main-content post-body "
    "post-content".split()
)
# Modifier classes like "has-sidebar" describe a state or topic rather than the element's role.
_MODIFIER_PREFIXES = ("category-", "has-", "no-", "tag-", "with-")

_MARKUP_PATTERN = re.compile(
    r"""<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?"""
    r"|<!--(?:-?>|.*?(?:-->|\Z))|<[!?/][^>]*+>?",
    re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_CLOSING_TAG_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*+>?|\Z", re.IGNORECASE)
    for tag in _NON_CONTENT_TAGS
}
# Matches the trailing slash in <svg/>, but not in <script src=/folder/>.
_SELF_CLOSING_PATTERN = re.compile(r"""[\s"']?/""")
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#0*+(?:[0-9]{8,}+;?)|(?<=&#)0+(?=[0-9])")


class Block(NamedTuple):
    """A text block with its zone, hashed tag path (innermost first), depth and link density."""

    text: str
    zone: int
    path: tuple[int, ...]
    depth: int
    link_share: float


class _Element(NamedTuple):
    tag: str
    zone: int
    doubt: int
    path: tuple[int, ...]
    block_at: int
    # Buffered text fragments and link text length of the block to resume when this element closes.
    interrupted: tuple[list[str], int] | None


def extract_leaf_blocks(page_html: str) -> list[Block]:
    """Return text blocks in document order, with entities decoded and whitespace collapsed.

    Inline boilerplate, such as a button, is emitted as a separate block before the surrounding
    sentence, which stays intact.
    """
    parser, position = _BlockParser(), 0
    while markup := _MARKUP_PATTERN.search(page_html, position):
        if markup.start() > position:
            parser.text(page_html[position : markup.start()])
        position = markup.end()
        closing_slash, tag, attributes = markup.groups()
        if not tag:
            continue
        tag = tag.lower()
        if closing_slash:
            parser.close(tag)
        elif tag not in _BLOCK_TAGS and _SELF_CLOSING_PATTERN.fullmatch(
            attributes[-2:]
        ):
            continue
        elif tag in _CLOSING_TAG_PATTERNS:
            position = _CLOSING_TAG_PATTERNS[tag].search(page_html, position).end()
        else:
            parser.open(tag, attributes)
    parser.text(page_html[position:])
    return parser.finish()


class _BlockParser:
    """Parser that tracks the stack of open elements and buffers the current block's text."""

    def __init__(self) -> None:
        self._blocks: list[Block] = []
        self._stack = [_Element("", UNMARKED, _NO_DOUBT, (0,) * PATH_LENGTH, 0, None)]
        self._open_at: defaultdict[str, list[int]] = defaultdict(list)
        self._pieces: list[str] = []
        self._linked = 0
        self._n_articles = 0

    def text(self, raw_text: str) -> None:
        self._pieces.append(_decode_entities(raw_text))
        if self._open_at["a"]:
            self._linked += len(self._pieces[-1])

    def open(self, tag: str, attributes: str) -> None:
        is_block = tag in _BLOCK_TAGS
        if is_block:
            self._end_block()
        if tag in _VOID_TAGS:
            return
        while is_block and self._innermost_block() in (
            "p",
            *_IMPLIED_END_TAGS.get(tag, ()),
        ):
            self._pop_to(self._stack[-1].block_at)
        parent = self._stack[-1]
        in_heading = tag in _HEADING_TAGS or self._innermost_block() in _HEADING_TAGS
        zone, doubt_level = _classify_zone(
            tag, _extract_element_names(attributes, in_heading), parent
        )
        self._n_articles += tag == "article" and zone in (ARTICLE, _DOUBTFUL)

        path = parent.path
        block_index = parent.block_at
        saved_buffer = None
        if is_block or zone != parent.zone or tag in _EMBEDDED_TAGS:
            if not is_block and zone in (FURNITURE, _UNSEEN):
                saved_buffer, self._pieces, self._linked = (
                    (self._pieces, self._linked),
                    [],
                    0,
                )
            self._end_block()
            # The zone already encodes a landmark's semantics, so normalize it to "div" in the path.
            path_tag = "div" if tag in _LANDMARK_TAGS else tag
            path = (zlib.crc32(path_tag.encode()), *path[:-1])
            block_index = len(self._stack)
        self._open_at[tag].append(len(self._stack))
        self._stack.append(
            _Element(tag, zone, doubt_level, path, block_index, saved_buffer)
        )

    def close(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
        if self._open_at[tag]:
            index = self._open_at[tag].pop()
            # Closing an inline formatting tag does not close the blocks opened inside it.
            if self._stack[index].block_at in (index, self._stack[-1].block_at):
                self._pop_to(index)

    def finish(self) -> list[Block]:
        """Close any open elements and return all blocks.

        A candidate article is accepted if the page has at most one article and the candidate has
        more text than the article and unmarked zones combined. Otherwise it is boilerplate.
        """
        self._pop_to(1)
        self._end_block()
        zone_lengths: Counter[int] = Counter()
        for block in self._blocks:
            zone_lengths[block.zone] += len(block.text)
        is_majority = (
            zone_lengths[_DOUBTFUL] > zone_lengths[ARTICLE] + zone_lengths[UNMARKED]
        )
        zone = ARTICLE if is_majority and self._n_articles <= 1 else FURNITURE
        return [
            b._replace(zone=zone) if b.zone == _DOUBTFUL else b for b in self._blocks
        ]

    def _end_block(self) -> None:
        if not self._pieces:
            return
        raw_text = "".join(self._pieces)
        element = self._stack[-1]
        if element.zone != _UNSEEN and (text := " ".join(raw_text.split())):
            link_density = self._linked / len(raw_text)
            self._blocks.append(
                Block(text, element.zone, element.path, element.block_at, link_density)
            )
        self._pieces, self._linked = [], 0

    def _innermost_block(self) -> str:
        return self._stack[self._stack[-1].block_at].tag

    def _pop_to(self, depth: int) -> None:
        for index in reversed(range(depth, len(self._stack))):
            if self._stack[index].block_at == index:
                self._end_block()
            element = self._stack.pop()
            if self._open_at[element.tag][-1:] == [index]:
                self._open_at[element.tag].pop()
            if element.interrupted:
                self._pieces, self._linked = element.interrupted


def _classify_zone(tag: str, names: list[str], parent: _Element) -> tuple[int, int]:
    """Return an element's `(zone, doubt_level)` based on its tag, names and ancestors.

    The exact name "sidebar" rules out a nested article. Compound names such as "sidebar-right" or
    "comments-open" only make it a candidate, since they may describe the layout. A form does
    neither, because some forms wrap the entire page.
    """
    if tag in _EMBEDDED_TAGS or parent.zone == _UNSEEN:
        return _UNSEEN, _RULED_OUT
    if tag == "main":
        return ARTICLE, _NO_DOUBT
    if tag in ("html", "body") or not (names or tag in _LANDMARK_TAGS):
        return parent.zone, parent.doubt
    if (
        tag in _BOILERPLATE_TAGS
        or "hidden" in names
        or not _BOILERPLATE_WORDS.isdisjoint(names)
    ):
        return FURNITURE, _RULED_OUT
    outside_article = parent.zone not in (ARTICLE, _DOUBTFUL)
    if outside_article and "header" in (tag, *names):
        return FURNITURE, _RULED_OUT
    has_boilerplate_hint = any(
        (outside_article and name.endswith("header"))
        or not _BOILERPLATE_WORDS.isdisjoint(name.split("-"))
        for name in names
    )
    doubt_level = max(parent.doubt, _SOME_DOUBT if has_boilerplate_hint else _NO_DOUBT)
    if tag == "article" or not _ARTICLE_NAMES.isdisjoint(names):
        return (ARTICLE, _DOUBTFUL, FURNITURE)[doubt_level], doubt_level
    return (
        FURNITURE if has_boilerplate_hint or tag == "form" else parent.zone
    ), doubt_level


def _extract_element_names(attributes: str, in_heading: bool) -> list[str]:
    """Return an element's class, id, itemprop and role names, plus "hidden" if it is not displayed.

    In headings, multi-word ids like "related-work" are skipped as they are just slugs of the text.
    """
    names = []
    for key, *values in _ATTRIBUTE_PATTERN.findall(attributes.lower()):
        value = "".join(values).replace("_", "-")
        if key == "id" and in_heading and "-" in value:
            continue
        if key in ("class", "id", "itemprop", "role"):
            names += value.split()
        elif key == "hidden" or (
            key == "style" and "display:none" in value.replace(" ", "")
        ):
            names.append("hidden")
    return [name for name in names if not name.startswith(_MODIFIER_PREFIXES)]


def _decode_entities(raw_text: str) -> str:
    # Python rejects integer strings with thousands of digits, so shorten overlong references first.
    if "&#" in raw_text:
        raw_text = _OVERLONG_CHARREF_PATTERN.sub(
            lambda match: "�" if match[0][0] == "&" else "", raw_text
        )
    return html.unescape(raw_text)
