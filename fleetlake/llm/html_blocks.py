"""Parse a web page into leaf blocks: the text between block-level tags, along with its ancestor context."""

import re
from collections import Counter
from html import unescape
from typing import NamedTuple

# Unterminated markup extends to the end of the page, as in a browser. Python's built-in parser instead rescans
# from every such tag, which takes hours on a large malformed page.
_MARKUP_PATTERN = re.compile(
    r"""<!(?=--) .*? (?: --> | \Z )
      | <(?P<raw> script | style | textarea | title ) (?=[\s/>]) .*? (?: </(?P=raw) [^>]*+ >? | \Z )
      | <(?P<closing>/)? (?P<tag> [a-z] [^\s/>]*+ ) (?P<attributes> (?: =\s*+"[^"]*+" | =\s*+'[^']*+' | [^>] )*+ ) >?
      | <[!?/] [^>]*+ >?""",
    re.VERBOSE | re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)

# HTML elements, grouped by how they affect text extraction.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HIDDEN_TAGS = frozenset(
    "audio button canvas iframe noscript object select svg template video".split()
)
_BLOCK_TAGS = frozenset(
    """address article aside blockquote body br caption center dd details dialog div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav ol p pre section summary table
    tbody td tfoot th thead tr ul""".split()
)
_CONTAINER_TAGS = frozenset(
    "article aside body div footer form header main nav section td".split()
)
_MAX_ANCESTORS = 5

# Maps a start tag to the open elements it implicitly closes, since their end tags are optional.
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLICITLY_CLOSED_BY |= {"tr": {"td", "th", "tr"}, "body": {"head"}}

CONTENT = "content"

# Tag names and class, id and role keywords that commonly identify a page part. The first matching part is used.
PART_KEYWORDS = {
    "comments": "comment comments commentlist discussion disqus replies reply respond responses".split(),
    "advert": "ad ads adsense advert advertisement advertising banner promo promotion sponsor sponsored".split(),
    "notice": "alert consent cookie cookies dialog disclaimer gdpr modal notice overlay paywall popup".split(),
    "form": "form login newsletter search signup subscribe".split(),
    "sidebar": """aside complementary popular rail recommended related share sharing side sidebar social tags
        widget""".split(),
    "menu": "nav breadcrumb breadcrumbs crumbs menu navbar navigation pager pagination toolbar".split(),
    "footer": "footer colophon contentinfo copyright foot legal".split(),
    "header": "header logo masthead topbar".split(),
    CONTENT: "article main body content entry post story text".split(),
}
_PART_TAGS = frozenset("article aside dialog footer form header main menu nav".split())
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Python rejects integer strings with thousands of digits. Eight digits already exceed the maximum code point.
_LONG_CHAR_REF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


class Element(NamedTuple):
    """An open element's inherited context: all enclosing `tags` and `parts`, the nearest `part` and block, and the
    ids of the nearest few `containers`, innermost first."""

    tag: str = ""
    tags: frozenset[str] = frozenset()
    parts: frozenset[str] = frozenset()
    part: str = ""
    block_tag: str = ""
    block_depth: int = 0
    containers: tuple[int, ...] = (0,)
    unseen: bool = False


class Block(NamedTuple):
    """A leaf block's normalized text, its number of link characters, and the element it starts in."""

    text: str
    link_chars: int
    element: Element


def _classify_page_part(tag: str, attributes: dict[str, str]) -> str:
    if tag in ("html", "body") or not (attributes or tag in _PART_TAGS):
        return ""
    names = " ".join(filter(None, map(attributes.get, ("class", "id", "role"))))
    words = {word.lower() for word in _NAME_WORD_PATTERN.findall(names)} | (
        {tag} & _PART_TAGS
    )
    return (
        next(
            (
                part
                for part, keywords in PART_KEYWORDS.items()
                if not words.isdisjoint(keywords)
            ),
            "",
        )
        if words
        else ""
    )


class _BlockParser:
    """Tracks open elements in constant time per tag, handling common malformed markup as a browser would."""

    def __init__(self):
        self.blocks: list[Block] = []
        self._stack = [Element()]
        self._open = Counter()
        self._containers = 0
        self._runs: list[tuple[str, Element]] = []

    def open_tag(self, tag: str, attributes: dict[str, str]) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
            while tag != "br" and self._stack[-1].block_tag in {
                "p",
                *_IMPLICITLY_CLOSED_BY.get(tag, ()),
            }:
                self._close_from(self._stack[-1].block_depth)
        if tag in _VOID_TAGS:
            return
        parent = self._stack[-1]
        part = _classify_page_part(tag, attributes) if tag in _BLOCK_TAGS else ""
        self._containers += tag in _CONTAINER_TAGS
        hidden = "hidden" in attributes or bool(
            _HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
        )
        element = Element(
            tag=tag,
            tags=(
                parent.tags | {tag} if tag in _BLOCK_TAGS or tag == "a" else parent.tags
            ),
            parts=parent.parts | {part} if part else parent.parts,
            part=part or parent.part,
            block_tag=tag if tag in _BLOCK_TAGS else parent.block_tag,
            block_depth=len(self._stack) if tag in _BLOCK_TAGS else parent.block_depth,
            containers=(
                (self._containers, *parent.containers[:_MAX_ANCESTORS])
                if tag in _CONTAINER_TAGS
                else parent.containers
            ),
            unseen=parent.unseen
            or tag in _HIDDEN_TAGS
            or (hidden and tag not in ("html", "body")),
        )
        self._stack.append(element)
        self._open[tag] += 1

    def close_tag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
        if self._open[tag]:
            innermost_first = reversed(range(len(self._stack)))
            self._close_from(
                next(
                    depth for depth in innermost_first if self._stack[depth].tag == tag
                )
            )

    def add_text(self, text: str) -> None:
        if text and not self._stack[-1].unseen:
            self._runs.append(
                (unescape(_LONG_CHAR_REF_PATTERN.sub(r"&#\1", text)), self._stack[-1])
            )

    def _close_from(self, depth: int) -> None:
        self._open.subtract(element.tag for element in self._stack[depth:])
        del self._stack[depth:]

    def end_block(self) -> None:
        if self._runs and (
            text := " ".join("".join(run for run, _ in self._runs).split())
        ):
            link_chars = sum(
                len(run.strip()) for run, element in self._runs if "a" in element.tags
            )
            self.blocks.append(
                Block(text, min(link_chars, len(text)), self._runs[0][1])
            )
        self._runs.clear()


def extract_leaf_blocks(html: str) -> list[Block]:
    """Return the visible, non-empty blocks in document order, with entities decoded and whitespace collapsed."""
    parser, position = _BlockParser(), 0
    for match in _MARKUP_PATTERN.finditer(html):
        parser.add_text(html[position : match.start()])
        position = match.end()
        tag = (match["tag"] or "").lower()
        if tag and not match["closing"]:
            parser.open_tag(
                tag,
                {
                    name.lower(): value
                    for name, value in _ATTRIBUTE_PATTERN.findall(match["attributes"])
                },
            )
        if match["closing"] or (
            tag in _HIDDEN_TAGS and match["attributes"].endswith("/")
        ):
            parser.close_tag(tag)
    parser.add_text(html[position:])
    parser.end_block()
    return parser.blocks
