"""Extract an HTML page's leaf blocks (the text between block-level tags) with their ancestors."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache
from html.parser import HTMLParser

# HTML tag categories. Any element that is not inline starts and ends a block.
INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q s samp"
    " small span strike strong sub sup time tt u var wbr".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
HIDDEN_TAGS = frozenset(
    "button iframe noscript script select style svg template textarea title".split()
)
LANDMARK_TAGS = frozenset(
    "article aside dialog footer form header main menu nav".split()
)
STRUCTURAL_TAGS = frozenset("blockquote dl figure ol pre section table ul".split())
# The open elements that each start tag implicitly closes.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Keywords that commonly identify page regions in class, id and role attributes.
REGION_KEYWORDS = {
    "menu": "breadcrumb menu menubar nav navbar navigation pager pagination toolbar",
    "header": "brand header logo masthead topbar",
    "footer": "colophon contentinfo copyright foot footer legal",
    "sidebar": "aside complementary popular rail recommended related side sidebar teaser widget",
    "notice": "alert consent cookie dialog disclaimer gdpr modal notice overlay popup",
    "advert": "ad adsbygoogle adv advert advertisement advertising banner promo sponsor sponsored",
    "form": "form login newsletter search signup subscribe",
    "comment": "comment commentlist discussion disqus feedback replies reply respond response",
    "extra": "author byline meta share sharing social tag",
    "content": "article articlebody body content entry main post prose story text",
}
# Classes with these prefixes describe an element's features or topic, not its page region.
MODIFIER_PREFIXES = ("category-", "has-", "no-", "tag-", "with-")
_REGION_BY_KEYWORD = {
    keyword: region
    for region, keywords in REGION_KEYWORDS.items()
    for keyword in keywords.split()
}
_OVERLONG_CHAR_REF = re.compile("&#[0-9]{100,};?")


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element, with its own and inherited ``marks`` and its ``nearest`` page region."""

    tag: str
    parent: Element | None
    container: Element | None
    depth: int
    marks: frozenset[str]
    nearest: frozenset[str]

    @property
    def block(self) -> Element:
        return self.container if self.tag in INLINE_TAGS else self


@dataclass(slots=True)
class Block:
    """A text block. ``element`` is the innermost element that contains all of its text."""

    text: str
    link_chars: int
    element: Element


def _match_regions(name: str) -> set[str]:
    words = (word.lower() for word in re.findall("[A-Z]?[a-z]+|[A-Z]+", name))
    regions = {
        _REGION_BY_KEYWORD.get(word) or _REGION_BY_KEYWORD.get(word.removesuffix("s"))
        for word in words
    }
    # Other regions take precedence over "content", so comment-body is classified as a comment.
    return regions - {None, "content"} or regions - {None}


@lru_cache(maxsize=4096)
def _parse_region_markers(value: str) -> frozenset[str]:
    names = (name for name in value.split() if not name.startswith(MODIFIER_PREFIXES))
    regions = set().union(*map(_match_regions, names))
    # An article may also have an author class, which does not make it a byline.
    if "content" in regions:
        regions.discard("extra")
    return frozenset(f".{region}" for region in regions - {"content"} or regions)


class _BlockParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.blocks: list[Block] = []
        self._current = Element("html", None, None, 0, frozenset(), frozenset())
        self._open: Counter[str] = Counter()
        self._unshown = 0
        self._pieces: list[str] = []
        self._link_chars = 0
        self._holder: Element | None = None

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE_TAGS and tag not in HIDDEN_TAGS and not self._unshown:
            self.end_block()
            while (
                open_tag := self._current.block.tag
            ) == "p" or open_tag in IMPLIED_END_TAGS.get(tag, ()):
                self._close(open_tag)
        if tag in VOID_TAGS:
            return
        regions = frozenset({tag} & LANDMARK_TAGS)
        for name, value in attrs:
            if name in ("class", "id", "role") and value:
                regions |= _parse_region_markers(value)
            elif (
                name == "hidden"
                or name == "style"
                and re.search("display: ?none", value or "")
            ):
                regions |= {"hidden"}
        parent = self._current
        markers = parent.marks | regions if regions else parent.marks
        markers = markers | {tag} if tag in STRUCTURAL_TAGS else markers
        nearest_regions = regions or parent.nearest
        self._current = Element(
            tag, parent, parent.block, parent.depth + 1, markers, nearest_regions
        )
        self._open[tag] += 1
        self._unshown += tag in HIDDEN_TAGS

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE_TAGS and not self._unshown:
            self.end_block()
        if self._open[tag]:
            self._close(tag)

    def _close(self, tag: str) -> None:
        closed_tag = None
        while closed_tag != tag:
            closed_tag, self._current = self._current.tag, self._current.parent
            self._open[closed_tag] -= 1
            self._unshown -= closed_tag in HIDDEN_TAGS

    def handle_data(self, data: str) -> None:
        if self._unshown:
            return
        self._pieces.append(data)
        if self._open["a"]:
            self._link_chars += len(data.strip())
        if not data.isspace() and (
            not self._holder or self._current.depth < self._holder.depth
        ):
            self._holder = self._current

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![...`` as a comment, like a browser; the base class raises on unknown ones."""
        return self.parse_bogus_comment(i, report)

    def end_block(self) -> None:
        if self._holder and (text := " ".join("".join(self._pieces).split())):
            self.blocks.append(Block(text, self._link_chars, self._holder))
        self._pieces, self._link_chars, self._holder = [], 0, None


def extract_text_blocks(html: str) -> list[Block]:
    """Return visible text blocks in page order, with entities decoded and whitespace collapsed.

    Missing end tags are inferred, unmatched ones are ignored, and a truncated last tag is dropped.
    """
    parser = _BlockParser()
    parser.feed(_OVERLONG_CHAR_REF.sub("�", html) + "\n")
    parser.end_block()
    return parser.blocks
