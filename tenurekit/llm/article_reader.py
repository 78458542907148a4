"""Extract a page's article text blocks by matching the page against its wrapper.

The wrapper separates template text from content slots, estimates each slot's typical text length, and identifies
repeated records such as reader comments. The page's own tags and class names provide additional signals.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from tenurekit.llm.html_tokens import (
    HEADINGS,
    SUPPRESSED_NAMES,
    SEMANTIC_TAGS,
    TEXT,
    Token,
)
from tenurekit.llm.wrappers import Term

MAX_LINK_DENSITY = 0.7
DOMINANT_SHARE = 0.6
MAX_BYLINE_CHARS = 60

# Tags and class, id or role keywords that mark an element as boilerplate.
BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header label menu nav select".split()
)
BOILERPLATE_NAMES = SUPPRESSED_NAMES | frozenset(
    "breadcrumb breadcrumbs comment comments complementary contentinfo footer header masthead nav navbar newsletter "
    "pagination popup promo replies sidebar subscribe widget".split()
)
# These are also ordinary words. On content elements they mark boilerplate only if all other names are layout keywords.
AMBIGUOUS_NAMES = frozenset(
    "alert banner consent cookie cookies menu modal navigation notice related reply share social sponsor".split()
)
LAYOUT_NAMES = frozenset(
    "articles bar block bottom box buttons container content inline links list page post posts section site stories "
    "top wrapper".split()
)
# Elements that hold body text, as opposed to layout regions.
PROSE_TAGS = HEADINGS | {"p", "blockquote", "pre", "ul", "ol", "dl", "table", "figure"}


@dataclass(slots=True, eq=False)
class _ContentNode:
    """A token and its matching wrapper term. After `settle`, `parts` excludes boilerplate and template nodes.

    `weight` is the non-link text length expected by the wrapper, counting each repeated record once. `in_records` is
    the portion of that weight contributed by repeated records.
    """

    token: Token
    term: Term | None
    in_article: bool = False
    outer_prose: str | None = None
    is_fixed: bool = False
    parts: list[_ContentNode] = field(default_factory=list)
    holds: frozenset[str] = frozenset()
    weight: float = 0.0
    in_records: float = 0.0
    opens_with_byline: bool = False

    @property
    def is_region(self) -> bool:
        return self.token.tag != TEXT and self.token.tag not in PROSE_TAGS

    @property
    def is_record(self) -> bool:
        return (
            self.is_region
            and self.token.tag != "section"
            and not self.outer_prose
            and self._repeats
        )

    @property
    def is_discussion(self) -> bool:
        """Whether this is a record starting with a short line such as a byline, or a region that is mostly records."""
        is_comment = self.is_record and self.opens_with_byline and len(self.parts) > 1
        return (
            is_comment
            or self.is_region
            and self.in_records > DOMINANT_SHARE * self.weight
        )

    @property
    def _repeats(self) -> bool:
        return bool(self.term and self.term.repeats)

    def open(self) -> list[_ContentNode]:
        """Match child tokens to wrapper terms and add the candidate content nodes to `parts`."""
        tokens = self.token.children
        for token, term in zip(
            tokens,
            self.term.match_children(tokens) if self.term else [None] * len(tokens),
        ):
            prose_tag = self.outer_prose or (
                token.tag if token.tag in PROSE_TAGS else None
            )
            is_fixed = self.is_fixed or bool(term and term.is_template)
            child = _ContentNode(
                token,
                term,
                self.in_article or token.tag == "article",
                prose_tag,
                is_fixed,
            )
            if not (child._is_template() or child._is_link_list()):
                self.parts.append(child)
        return self.parts

    def _is_template(self) -> bool:
        """Return whether this node is template text to drop.

        Recurring subheadings are kept. So are table cells and body text in an <article>, unless they are mostly links.
        """
        if (
            not self.is_fixed
            or self.outer_prose in HEADINGS
            and (self.in_article or self.outer_prose != "h1")
        ):
            return False
        is_cell = self.outer_prose == "table" != self.token.tag
        may_recur = (
            is_cell
            or self.in_article
            and (self.outer_prose or self.token.tag in ("article", "section"))
        )
        return not may_recur or self.token.linked > MAX_LINK_DENSITY * self.token.chars

    def _is_link_list(self) -> bool:
        token, stats = self.token, self.term or self.token
        if (
            token.tag != TEXT
            or self.outer_prose == "h1"
            or self.in_article
            and self.outer_prose
        ):
            return False
        return (
            token.linked > MAX_LINK_DENSITY * token.chars
            and stats.linked > MAX_LINK_DENSITY * stats.chars
        )

    def settle(self) -> None:
        """Prune the child nodes and aggregate their weights and tags. Must be called on the children first."""
        if self.token.tag == TEXT:
            stats = self.term or self.token
            self.weight = (
                0
                if self.is_fixed
                else (stats.chars - stats.linked) / (self.term.seen if self.term else 1)
            )
            self.opens_with_byline = (
                self.weight <= MAX_BYLINE_CHARS and self.outer_prose not in HEADINGS
            )
            return
        self.parts = children = [
            child for child in self.parts if child.parts or child.token.tag == TEXT
        ]
        while (
            children
            and children[-1].is_fixed
            and children[-1].token.tag in HEADINGS - {"h1"}
        ):
            children.pop()
        self.holds, seen_labels = SEMANTIC_TAGS & {self.token.tag}, set()
        self.opens_with_byline = bool(children) and children[0].opens_with_byline
        for child in children:
            self.holds |= child.holds
            if not child.is_record:
                self.weight, self.in_records = (
                    self.weight + child.weight,
                    self.in_records + child.in_records,
                )
            elif child.term.label not in seen_labels:
                seen_labels.add(child.term.label)
                self.weight, self.in_records = (
                    self.weight + child.weight,
                    self.in_records + child.weight,
                )


def read_article(page: Token, wrapper: Term | None) -> list[str]:
    """Return the article's text blocks in document order."""
    nodes = [_ContentNode(page, wrapper)]
    for node in nodes:
        if node.token.children:
            node.parts = [
                child
                for child in node.open()
                if not _is_boilerplate(child.token, node, page.chars)
            ]
            nodes += node.parts
    for node in reversed(nodes):
        node.settle()
    stack = _find_article_nodes(nodes[0])[::-1]
    blocks = []
    while stack:
        if (node := stack.pop()).token.tag == TEXT:
            blocks.append(node.token.text)
        stack += reversed(node.parts)
    return blocks


def _is_boilerplate(token: Token, parent: _ContentNode, page_chars: int) -> bool:
    """Detect boilerplate, exempting article headers and forms or misnamed elements that wrap most of the page."""
    if not token.names and token.tag not in BOILERPLATE_TAGS:
        return False
    names = set(token.names)
    if token.tag in HEADINGS and parent.in_article:
        return "hidden" in names
    markers = BOILERPLATE_NAMES & names | BOILERPLATE_TAGS & {token.tag}
    if (
        token.tag not in PROSE_TAGS | {"article", "main", "section"}
        or names <= AMBIGUOUS_NAMES | LAYOUT_NAMES
    ):
        markers |= AMBIGUOUS_NAMES & names
    if (
        not markers
        or markers == {"header"}
        and (parent.in_article or parent.token.tag == "main")
        and token.holds
    ):
        return False
    is_large = 2 * token.chars > page_chars
    may_wrap = token.tag == "form" or token.tag not in BOILERPLATE_TAGS
    return not (
        may_wrap
        and (
            "main" in token.holds
            or "h1" in token.holds
            and (is_large or "article" in token.holds)
        )
    )


def _find_article_nodes(region: _ContentNode) -> list[_ContentNode]:
    """Descend to the <article> element, or to the smallest region containing both the title and the main text."""
    header_nodes: list[_ContentNode] = []
    while region.parts and region.token.tag != "article":
        nodes = region.parts
        title = max(
            (node for node in nodes if "h1" in node.holds),
            key=lambda node: node.weight,
            default=None,
        )
        body = max(
            nodes,
            key=lambda node: (node is title or not node.is_discussion, node.weight),
        )
        selected = _find_declared_article(region) or _find_main_region(region, title)
        if selected is None:
            end = nodes.index(body) + 1
            has_body = body.weight > MAX_BYLINE_CHARS and body.token.tag not in HEADINGS
            return (
                header_nodes
                + nodes[:end]
                + [
                    node
                    for node in nodes[end:]
                    if not (has_body and node.is_discussion)
                ]
            )
        if title and "h1" not in selected.holds:
            header_nodes += nodes[nodes.index(title) : nodes.index(selected)]
        region = selected
    return [*header_nodes, region]


def _find_declared_article(region: _ContentNode) -> _ContentNode | None:
    candidates = [
        node for node in region.parts if not node.holds.isdisjoint(("article", "main"))
    ]
    best = max(
        candidates, key=lambda node: ("h1" in node.holds, node.weight), default=None
    )
    is_plausible = best and (
        best.holds & {"h1", "main"}
        or best.weight >= (1 - DOMINANT_SHARE) * region.weight
    )
    return best if is_plausible else None


def _find_main_region(
    region: _ContentNode, title: _ContentNode | None
) -> _ContentNode | None:
    """Return the child region containing the title, unless it is only a short introduction.

    If there is no title, or at the top level of the page, fall back to the region with the dominant share of the text.
    """
    largest = max(
        (node for node in region.parts if node.is_region),
        key=lambda node: node.weight,
        default=None,
    )
    direct_text_weight = sum(
        node.weight for node in region.parts if not node.is_region and node is not title
    )
    is_main = region.token.tag == "main"
    if title and title.is_region and title.weight > MAX_BYLINE_CHARS:
        if title.weight >= (1 if is_main else DOMINANT_SHARE) * max(
            largest.weight, direct_text_weight
        ):
            return title
    if largest is None or is_main and len(region.parts) > 1:
        return None
    if title and (
        region.token.tag != "body"
        or not title.is_region
        and (direct_text_weight or largest.token.tag == "section")
    ):
        return None
    return largest if largest.weight >= DOMINANT_SHARE * region.weight else None
