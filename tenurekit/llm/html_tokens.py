"""Parse HTML into a tree of block elements and text blocks for alignment with wrappers."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape

from xxhash import xxh3_64_intdigest

TEXT = "#text"

# Tags grouped by their role in HTML.
INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr picture q ruby s samp small source "
    "span strike strong sub sup time tt u var wbr".split()
)
VOID_INLINE_TAGS = frozenset("img source wbr".split())
NON_CONTENT_TAGS = frozenset(
    "area base body col embed head hr html input link meta param track".split()
)
NON_RENDERED_TAG_PATTERN = "script|style|title|textarea|noscript|template|svg|iframe"
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "option": {"option"},
    "tr": {"tr"},
}
IMPLICITLY_CLOSED_BY |= {"td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}}
SEMANTIC_TAGS = HEADINGS | {"article", "main"}

# Words in a class, id or role that cause even inline text to be dropped from its block.
SUPPRESSED_NAMES = frozenset(
    "ad ads adsbygoogle advert advertisement adverts hidden sponsored".split()
)

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP = re.compile(
    rf"""<(?: !--.*?(?:-->|\Z)
            | (?P<unseen>{NON_RENDERED_TAG_PATTERN})(?=[\s>]){_ATTRIBUTES}(?<!/)>.*?(?:</(?P=unseen)[^>]*+>|\Z)
            | (?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>{_ATTRIBUTES})(?:>|\Z)
            | [!?][^>]*+(?:>|\Z) )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_NAMING_ATTRIBUTE_HINT = re.compile("class|id|role|style", re.IGNORECASE)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Python refuses to parse integers with thousands of digits. Eight digits are enough to exceed the Unicode range.
_DECIMAL_REFERENCE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Modifier classes that describe an element's topic or neighbours rather than the element itself.
_MODIFIER_NAME = re.compile(
    r"(?<![\w-])(?:category|has|no|tag|topic|with)[-_][\w-]*", re.IGNORECASE
)


def text_digest(text: str) -> int:
    """Return a 63-bit hash of the text."""
    return xxh3_64_intdigest(text.encode(errors="replace")) >> 1


def combine_digests(digest: int, next_digest: int) -> int:
    """Combine two digests into an order-sensitive 63-bit hash."""
    return (
        (digest ^ digest >> 29) * 0x2545F4914F6CDD1D + next_digest
    ) & 0x7FFFFFFFFFFFFFFF


@dataclass(slots=True)
class Token:
    """A parse tree node: either an element with the words from its class, id and role, or a text block.

    `chars` (character count), `linked` (characters inside links), `digest` and `holds` (the `SEMANTIC_TAGS` present)
    are aggregated over the whole subtree.
    """

    tag: str
    names: tuple[str, ...] = ()
    children: list[Token] = field(default_factory=list)
    text: str = ""
    chars: int = 0
    linked: int = 0
    digest: int = 0
    holds: frozenset[str] = frozenset()

    def adopt(self, child: Token) -> None:
        """Append a fully parsed child and update the subtree aggregates."""
        self.children.append(child)
        self.chars, self.linked = self.chars + child.chars, self.linked + child.linked
        self.digest = combine_digests(self.digest, child.digest)
        if child.holds:
            self.holds |= child.holds

    @property
    def label(self) -> str:
        """The key that must match for tokens to align. A `div` without names is keyed by its first child's tag."""
        if self.names:
            return ".".join((self.tag, *self.names))
        return f"div>{self.children[0].tag}" if self.tag == "div" else self.tag


def parse_html(html: str) -> Token:
    """Parse HTML into a tree of elements with visible text, inferring missing end tags and ignoring unmatched ones."""
    builder, position = _PageBuilder(), 0
    for markup in _MARKUP.finditer(html):
        if markup.start() > position:
            builder.add_text(html[position : markup.start()])
        position = markup.end()
        if markup["end"]:
            builder.end(markup["tag"].lower())
        elif markup["tag"]:
            builder.start(markup["tag"].lower(), markup["attributes"])
    builder.add_text(html[position:])
    return builder.finish()


@lru_cache(maxsize=1024)
def _extract_names(attributes: str) -> tuple[str, ...]:
    """Extract the distinct lowercase words from class, id and role attributes, plus "hidden" for hidden elements.

    Digits are dropped so that numbered ids still match across pages that share a template.
    """
    names = []
    for attr_name, attr_value in _ATTRIBUTE.findall(attributes):
        if attr_name.lower() in ("class", "id", "role"):
            names += _NAME_WORD.findall(_MODIFIER_NAME.sub("", attr_value))
        elif (
            attr_name.lower() == "hidden"
            or attr_name.lower() == "style"
            and _HIDDEN_STYLE.search(attr_value)
        ):
            names.append("hidden")
    return tuple(dict.fromkeys(name.lower() for name in names))


def _has_suppressed_name(attributes: str) -> bool:
    return bool(
        _NAMING_ATTRIBUTE_HINT.search(attributes)
    ) and not SUPPRESSED_NAMES.isdisjoint(_extract_names(attributes))


class _PageBuilder:
    """Incremental token tree builder with no nesting depth limit.

    Text in a suppressed inline element is skipped until that element or its enclosing block is closed.
    """

    def __init__(self) -> None:
        self._open = [Token("body")]
        self._pieces: list[str] = []
        self._linked, self._in_link = 0, False
        self._n_open: Counter[str] = Counter()
        self._muted: list[tuple[str, int]] = []

    def add_text(self, raw_text: str) -> None:
        if self._muted:
            return
        self._pieces.append(unescape(_DECIMAL_REFERENCE.sub(r"&#\1", raw_text)))
        if self._in_link:
            self._linked += len(self._pieces[-1].strip())

    def start(self, tag: str, attributes: str) -> None:
        if tag in INLINE_TAGS:
            self._in_link |= tag == "a"
            if (
                self._muted[0][0] == tag
                if self._muted
                else _has_suppressed_name(attributes)
            ):
                self._muted.append((tag, len(self._open)))
            if tag in VOID_INLINE_TAGS:
                self.end(tag)
        elif tag == "br":
            self._pieces.append(" ")
        else:
            self._end_block()
            while self._open[-1].tag == "p" or tag in IMPLICITLY_CLOSED_BY.get(
                self._open[-1].tag, ()
            ):
                self._close_to(len(self._open) - 1)
            if tag not in NON_CONTENT_TAGS:
                self._open.append(
                    Token(tag, _extract_names(attributes), holds=SEMANTIC_TAGS & {tag})
                )
                self._n_open[tag] += 1

    def end(self, tag: str) -> None:
        if tag in INLINE_TAGS:
            self._in_link &= tag != "a"
            if self._muted and self._muted[0][0] == tag:
                self._muted.pop()
            return
        self._end_block()
        if self._n_open[tag]:
            self._close_to(
                next(
                    depth
                    for depth in reversed(range(len(self._open)))
                    if self._open[depth].tag == tag
                )
            )

    def finish(self) -> Token:
        self._end_block()
        self._close_to(1)
        return self._open[0]

    def _end_block(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            self._open[-1].adopt(
                Token(
                    TEXT,
                    (),
                    [],
                    text,
                    len(text),
                    min(self._linked, len(text)),
                    text_digest(text),
                )
            )
        self._pieces, self._linked, self._in_link = [], 0, False

    def _close_to(self, depth: int) -> None:
        while len(self._open) > depth:
            if (element := self._open.pop()).children:
                self._open[-1].adopt(element)
            self._n_open[element.tag] -= 1
        if self._muted and self._muted[0][1] > depth:
            self._muted = []
