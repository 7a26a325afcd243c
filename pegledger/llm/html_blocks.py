"""Parse a web page into leaf text blocks, each with its path of ancestor elements.

Real-world pages contain unclosed tags and unmatched end tags. The parser implements only the HTML
rules that determine block boundaries, and runs in linear time on any input.
"""

import re
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache
from html import unescape
from typing import NamedTuple
from zlib import crc32

# Semantic roles of page sections, and the tags, classes, ids and ARIA roles that indicate them.
ROLE_WORDS = {
    "content": "article main content post entry story prose",
    "menu": "nav navigation navbar menu breadcrumb breadcrumbs pagination pager toolbar tabs skip",
    "header": "header masthead topbar logo",
    "footer": "footer foot contentinfo colophon copyright legal",
    "sidebar": "aside sidebar side complementary widget rail",
    "related": "related recommended popular trending teaser share sharing social tags",
    "byline": "byline meta dateline",
    "notice": "notice cookie cookies consent gdpr alert dialog modal popup overlay paywall",
    "advert": "ad ads advert adverts advertisement banner sponsor sponsored promo promotion",
    "form": "form button label select textarea search newsletter subscribe signup login",
    "comment": "comment comments reply replies respond discussion",
    "hidden": "hidden",
}
TAGS = """body main article section div header footer nav aside form p h1 h2 h3 h4 h5 h6 ul ol li dl
    dt dd table tr td th blockquote pre figure figcaption""".split()
# Elements whose content is never rendered as text.
IGNORED_TAGS = "script style title noscript template iframe svg".split()
INLINE_TAGS = frozenset(IGNORED_TAGS) | frozenset(
    """a abbr acronym b bdi bdo big cite code data del dfn em font i img input ins kbd link mark
    meta nobr picture q rp rt ruby s samp small source span strike strong sub sup time tt u var
    wbr""".split()
)
EMPTY_TAGS = frozenset("area base br col embed head hr html param track".split())
# Open elements that each start tag implicitly closes. Any block element also closes a paragraph.
IMPLIED_END_TAGS = {
    "li": ("p", "li"),
    "dt": ("p", "dt", "dd"),
    "dd": ("p", "dt", "dd"),
    "td": ("p", "td", "th"),
    "th": ("p", "td", "th"),
    "tr": ("p", "td", "th", "tr"),
    "option": ("option",),
}

# Each element is encoded as a bitmask of its roles, its tag, and hashes of any other names it has.
ROLE_BITS = {role: 1 << index for index, role in enumerate(ROLE_WORDS)}
NAME_BITS = 64
_ALL_ROLES = sum(ROLE_BITS.values())
BOILERPLATE_ROLES = _ALL_ROLES - ROLE_BITS["content"]
_WORD_ROLES = {
    w: ROLE_BITS[role] for role, words in ROLE_WORDS.items() for w in words.split()
}
_TAG_BITS = {tag: 1 << index for index, tag in enumerate(TAGS, len(ROLE_BITS))}
_HASH_BITS_OFFSET = len(ROLE_BITS) + len(TAGS)

_MARKUP_PATTERN = re.compile(
    rf"""<(?:
        !--.*?(?:-->|\Z)
      | ({"|".join(IGNORED_TAGS)})(?=[\s>])(?![^<>]*/>).*?(?:</\1\s*>|\Z)
      | [!?][^>]*+>?
      | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
    )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_HIDDEN_ATTRIBUTE_PATTERN = re.compile(
    r"hidden=|aria-hidden=.?true|style=.*display\s*:\s*none", re.IGNORECASE
)
# References far outside the Unicode range, which may exceed Python's digit limit for int parsing.
_OVERSIZED_CHAR_REF_PATTERN = re.compile(r"&#\d{100,}")
_NAME_TOKEN_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
# Class names that describe a state or a topic rather than the element's purpose.
_MODIFIER_CLASS_PATTERN = re.compile(
    r"(?<![\w-])(?:has|no|not|with|without|tag|category)[-_]\S*"
)


@dataclass(slots=True, eq=False, repr=False)
class Element:
    """A block-level element. `path` is the union of its own and its ancestors' `names` bitmasks."""

    tag: str = ""
    parent: "Element | None" = None
    depth: int = 0
    names: int = 0
    path: int = 0
    # Role bits of the nearest ancestor-or-self that has a role.
    roles: int = 0
    # Nearest ancestor-or-self with a boilerplate (non-content) role.
    fence: "Element | None" = None
    # Number of non-link characters in this element's blocks and those of its direct children.
    prose: int = 0


class Block(NamedTuple):
    """A contiguous span of text between block-level tags."""

    text: str
    element: Element
    link_chars: int
    # Depth of the lowest common ancestor of this block and the previous one.
    fork: int


def extract_blocks(html: str | None) -> list[Block]:
    """Return a page's blocks in document order, with entities decoded and whitespace collapsed."""
    parser = _BlockParser()
    html = html or ""
    offset = 0
    for match in _MARKUP_PATTERN.finditer(html):
        if match.start() > offset:
            parser.add_text(html[offset : match.start()])
        offset = match.end()
        _, is_end_tag, tag, attributes = match.groups()
        if is_end_tag:
            parser.close(tag.lower())
        elif tag:
            parser.open(tag.lower(), attributes)
    parser.add_text(html[offset:])
    parser.end_block()
    return parser.blocks


class _BlockParser:
    def __init__(self):
        self.blocks: list[Block] = []
        self._element = Element(parent=Element())
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._link_depth: int | None = None
        self._link_chars = self._fork = 0

    def add_text(self, raw: str) -> None:
        text = (
            unescape(_OVERSIZED_CHAR_REF_PATTERN.sub("&#65533", raw))
            if "&" in raw
            else raw
        )
        self._pieces.append(text)
        if self._link_depth is not None:
            self._link_chars += len(text.strip())

    def open(self, tag: str, attributes: str) -> None:
        if tag in INLINE_TAGS:
            if tag == "a":
                self._link_depth = self._element.depth
            return
        self.end_block()
        if tag in EMPTY_TAGS:
            return
        while self._element.tag in IMPLIED_END_TAGS.get(tag, ("p",)):
            self._leave()
        parent = self._element
        name_bits = _element_feature_bits(tag, attributes)
        roles = name_bits & _ALL_ROLES or parent.roles
        self._element = Element(
            tag, parent, parent.depth + 1, name_bits, parent.path | name_bits, roles
        )
        self._element.fence = (
            self._element if name_bits & BOILERPLATE_ROLES else parent.fence
        )
        self._open_tags[tag] += 1

    def close(self, tag: str) -> None:
        if tag == "a":
            self._link_depth = None
        elif self._open_tags[tag] or tag == "p":
            self.end_block()
            while self._open_tags[tag] and self._leave() != tag:
                pass

    def end_block(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            element = self._element
            link_chars = min(self._link_chars, len(text))
            self.blocks.append(Block(text, element, link_chars, self._fork))
            element.prose += len(text) - link_chars
            element.parent.prose += len(text) - link_chars
            self._fork = element.depth
        self._pieces, self._link_chars = [], 0

    def _leave(self) -> str:
        closed_element, self._element = self._element, self._element.parent
        self._open_tags[closed_element.tag] -= 1
        self._fork = min(self._fork, self._element.depth)
        if self._link_depth == closed_element.depth:
            self._link_depth = None
        return closed_element.tag


@lru_cache(maxsize=4096)
def _element_feature_bits(tag: str, attributes: str) -> int:
    """Return an element's bitmask. Attributes of `body` describe the whole page and are ignored."""
    tokens = []
    for name, value in _ATTRIBUTE_PATTERN.findall(attributes) if tag != "body" else ():
        if name.lower() in ("class", "id", "role"):
            tokens += _NAME_TOKEN_PATTERN.findall(
                _MODIFIER_CLASS_PATTERN.sub("", value)
            )
        elif _HIDDEN_ATTRIBUTE_PATTERN.match(f"{name}={value}"):
            tokens.append("hidden")
    bits = _TAG_BITS.get(tag, 0) | _WORD_ROLES.get(tag, 0) or _hash_bit(tag)
    for token in map(str.lower, tokens):
        bits |= _WORD_ROLES.get(token) or _hash_bit(token)
    return bits


def _hash_bit(token: str) -> int:
    return 1 << _HASH_BITS_OFFSET + crc32(token.encode()) % (
        NAME_BITS - _HASH_BITS_OFFSET
    )
