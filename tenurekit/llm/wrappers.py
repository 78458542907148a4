"""Wrapper induction: infer union-free regular expressions over a site's token streams by aligning pages incrementally.

Each page starts as a wrapper that matches only itself. Aligning two wrappers generalises the first at each mismatch.
A text mismatch produces a slot. A tag mismatch produces a repeated group if the tag restarts a span that was just
matched; otherwise, terms present on only one side become optional.

Alignment is anchored on *landmarks*: content and labels that recur at the same path on many of a site's pages. Landmark
content aligns only with itself, and non-landmark labels are reduced to their bare tag. All traversals are iterative, so
page depth is not bounded by the recursion limit.
"""

from __future__ import annotations

import json
import math
import re
from bisect import bisect_left
from collections import Counter, defaultdict, deque
from collections.abc import Container, Iterator, Sequence
from dataclasses import dataclass, field
from functools import lru_cache, reduce
from itertools import groupby
from operator import attrgetter

from tenurekit.llm.html_tokens import TEXT, Token, combine_digests, text_digest

GROUP, GAP, ANCHOR = "#group", "#gap", "="
SIZE_RATIO = 8
WITNESSES = 3

_TAG = re.compile(r"[^.>]*")
_get_term_stats = attrgetter(
    "optional", "seen", "chars", "linked", "constant", "witnesses", "repeats"
)


@dataclass(slots=True)
class Term:
    """A wrapper node (element, text, anchor or repeated group) with statistics from the aligned pages.

    `constant` is the content digest if the content never varied, or None for a slot. `witnesses` holds fingerprints
    of up to `WITNESSES` pages with distinct content that contained this constant.
    """

    label: str
    children: list[Term] = field(default_factory=list)
    optional: bool = False
    seen: int = 1
    chars: int = 0
    linked: int = 0
    constant: int | None = None
    witnesses: Sequence[int] = ()
    repeats: bool = False
    places: LabelIndex | None = field(default=None, compare=False)

    @property
    def members(self) -> list[Term]:
        """The terms that a token can match at this position."""
        return self.children if self.label == GROUP else [self]

    @property
    def is_template(self) -> bool:
        return (
            self.label[0] == ANCHOR
            or self.constant is not None
            and len(self.witnesses) >= WITNESSES
        )

    def all_terms(self) -> list[Term]:
        """Return this term and its descendants in breadth-first order."""
        terms = [self]
        for term in terms:
            terms += term.children
        return terms

    def size(self) -> int:
        return len(self.all_terms())

    def match_children(self, tokens: Sequence[Token]) -> list[Term | None]:
        """Run `match` on a finalised wrapper. The index is cached, so per-page cost does not grow with site size."""
        self.places = self.places or LabelIndex(self.children)
        return match(self.children, tokens, self.places)

    def expression(self) -> str:
        """Render the wrapper as a human-readable regular expression."""
        rendered: dict[int, str] = {}
        for term in reversed(self.all_terms()):
            rendered[id(term)] = term._spelt_around(
                "".join(rendered.pop(id(child)) for child in term.children)
            )
        return rendered[id(self)]

    def _spelt_around(self, inner: str) -> str:
        if self.label == GAP:
            return GAP
        if self.label == GROUP:
            return f"({inner}){'*' if self.optional else '+'}"
        is_text = self.label == TEXT or self.label[0] == ANCHOR
        pattern = (
            f"<{self.label}>{inner}</>"
            if not is_text
            else "#slot" if self.constant is None else "#fixed"
        )
        return f"({pattern})?" if self.optional else pattern


def to_json(wrapper: Term) -> str:
    """Serialise the wrapper as a flat JSON list of terms in breadth-first order."""
    rows = [
        (term.label, len(term.children), *_get_term_stats(term))
        for term in wrapper.all_terms()
    ]
    return json.dumps(rows, separators=(",", ":"))


def from_json(text: str) -> Term:
    rows, offset = json.loads(text), 1
    terms = [Term(label, [], *stats) for label, _, *stats in rows]
    for term, row in zip(terms, rows):
        term.children, offset = terms[offset : offset + row[1]], offset + row[1]
    return terms[0]


def build_page_wrapper(page: Token) -> Term:
    """Build a single page's wrapper. Pages are fingerprinted by their longest text block, so duplicates count once."""
    tokens, offset = [page], 1
    for token in tokens:
        tokens += token.children
    fingerprints = (max(tokens, key=lambda token: len(token.text)).digest >> 24,)
    terms = [
        Term(
            token.label,
            [],
            False,
            1,
            token.chars,
            token.linked,
            token.digest,
            fingerprints,
        )
        for token in tokens
    ]
    for term, token in zip(terms, tokens):
        term.children, offset = terms[
            offset : offset + len(token.children)
        ], offset + len(token.children)
    return terms[0]


@lru_cache(maxsize=4096)
def _parse_label(label: str) -> tuple[str, int, int]:
    """Return (bare tag, tag digest, label digest) for a label."""
    tag = _TAG.match(label)[0]
    return tag, text_digest(tag), text_digest(label)


def _walk_with_path_hashes(page: Term) -> Iterator[tuple[Term, int, int]]:
    """Yield each term with hashes of its ancestors' tags and labels. Text with no siblings counts as its parent."""
    stack = [(page, 0, 0)]
    while stack:
        parent, tag_path, label_path = stack.pop()
        _, tag_hash, label_hash = _parse_label(parent.label)
        tag_path = combine_digests(tag_path, tag_hash)
        label_path = combine_digests(label_path, label_hash)
        for term in parent.children:
            if term.label != TEXT or len(parent.children) > 1:
                yield term, tag_path, label_path
                stack.append((term, tag_path, label_path))


def landmark_candidates(page: Term) -> set[tuple[int, int]]:
    """Return a page's landmark candidates as (parent path hash, candidate hash) pairs.

    Parents are keyed by both tag path and label path, so a section's template is evaluated against its own pages.
    """
    candidates = set()
    for term, tag_path, label_path in _walk_with_path_hashes(page):
        tag, _, label_hash = _parse_label(term.label)
        for digest in (
            (term.constant,) if tag == term.label else (term.constant, label_hash)
        ):
            candidates.update(
                (
                    (tag_path, candidate := combine_digests(tag_path, digest)),
                    (label_path, candidate),
                )
            )
    return candidates


def anchor_landmarks(page: Term, landmarks: Container[int]) -> Term:
    """Convert a page's landmark content to anchors, and reduce non-landmark labels to their bare tags."""
    for term, tag_path, _ in _walk_with_path_hashes(page):
        tag, _, label_hash = _parse_label(term.label)
        if combine_digests(tag_path, term.constant) in landmarks:
            term.label, term.children = f"{ANCHOR}{term.constant:x}", []
        elif combine_digests(tag_path, label_hash) not in landmarks:
            term.label = tag
    return page


def generalise(wrapper: Term, sample: Term) -> Term:
    """Generalise `wrapper` in place to also cover `sample`, and return it. `sample` is mutated and cannot be reused."""
    pending: deque[tuple[Term, Term]] = deque()
    _merge_terms(wrapper, sample, pending)
    while pending:
        target, source = pending.popleft()
        target.children = _Alignment(pending).of(target.children, source.children)
    return wrapper


def _merge_terms(target: Term, source: Term, pending: deque[tuple[Term, Term]]) -> Term:
    """Merge the statistics of a term with the same label into `target`, and queue their children for alignment."""
    target.optional |= source.optional
    target.seen, target.chars, target.linked = (
        target.seen + source.seen,
        target.chars + source.chars,
        target.linked + source.linked,
    )
    if target.constant != source.constant:
        target.constant, target.witnesses = None, ()
    elif target.constant is not None and len(target.witnesses) < WITNESSES:
        target.witnesses = sorted({*target.witnesses, *source.witnesses})[:WITNESSES]
    if target.children or source.children:
        pending.append((target, source))
    return target


class WrapperInducer:
    """Incrementally merges any number of samples into one wrapper without discarding terms.

    Merging into a wrapper more than `SIZE_RATIO` times a sample's size is deferred until later samples have reached
    a comparable combined size. This avoids scanning all accumulated terms for each page when pages share little.
    """

    def __init__(self) -> None:
        self._waiting: list[tuple[int, Term]] = []

    def add(self, sample: Term) -> None:
        size = sample.size()
        while self._waiting and self._waiting[-1][0] <= SIZE_RATIO * size:
            sample = generalise(self._waiting.pop()[1], sample)
            size = sample.size()
        self._waiting.append((size, sample))

    def finish(self) -> Term:
        """Return the merged wrapper for all samples. The inducer cannot be reused afterwards."""
        return reduce(generalise, (wrapper for _, wrapper in self._waiting))


def without_one_offs(wrapper: Term) -> Term:
    """In a fully merged wrapper, replace each run of non-template labels seen only once under their parent with a gap.

    These terms add no information beyond their source page, and their number can grow with every page of a site.
    """

    def collapse_singletons(
        terms: list[Term], label_counts: Counter[str]
    ) -> list[Term]:
        runs = groupby(
            terms, lambda term: label_counts[term.label] == 1 and not term.is_template
        )
        return [
            term
            for is_singleton, run in runs
            for term in ([Term(GAP, optional=True)] if is_singleton else run)
        ]

    stack = [wrapper]
    while stack:
        parent, counts = stack.pop(), Counter()
        for member in (member for term in parent.children for member in term.members):
            counts[member.label] += member.seen
        parent.children = collapse_singletons(parent.children, counts)
        for term in parent.children:
            if term.label == GROUP:
                term.children = collapse_singletons(term.children, counts)
            stack += term.members
    return wrapper


def match(
    terms: Sequence[Term], tokens: Sequence[Token], index: LabelIndex | None = None
) -> list[Term | None]:
    """Map each token to the next matching term, falling back to the closest preceding match, or None.

    Tokens are matched by content anchor first, then by label, then by bare tag. An unmatched token advances the
    position to the next gap, if there is one, skipping the terms before it.
    """
    index = index or LabelIndex(terms)
    position = 0
    matched = []
    for token in tokens:
        anchor = index.nearest(f"{ANCHOR}{token.digest:x}", position)
        if (
            entry := anchor
            or index.nearest(token.label, position)
            or index.nearest(token.tag, position)
        ):
            match_position, term = entry
            position = match_position if term.repeats else match_position + 1
        else:
            term = None
            position = max(position, (index.nearest(GAP, position) or [0])[0])
        matched.append(term)
    return matched


class LabelIndex:
    """An inverted index from label to (position, term) entries. Terms can be appended or removed from the end."""

    def __init__(self, terms: Sequence[Term]) -> None:
        self._of: dict[str, list[tuple[int, Term]]] = defaultdict(list)
        for position, term in enumerate(terms):
            self.add(position, term)

    def add(self, position: int, term: Term) -> None:
        for member in term.members:
            self._of[member.label].append((position, member))

    def remove_last(self, term: Term) -> None:
        for member in term.members:
            self._of[member.label].pop()

    def nearest(self, label: str, start: float) -> tuple[int, Term] | None:
        """Return the label's first entry at or after `start`, falling back to its last entry, or None if absent."""
        entries = self._of.get(label)
        return (
            entries[min(bisect_left(entries, (start,)), len(entries) - 1)]
            if entries
            else None
        )

    def aligning(self, term: Term, start: float) -> list[int]:
        """Return the `nearest` position of each label that `term` can match."""
        return [
            entry[0]
            for member in term.members
            if (entry := self.nearest(member.label, start))
        ]

    def distance(self, term: Term, start: int) -> float:
        """Return the number of terms to skip from `start` to reach one that aligns with `term`."""
        return min(
            (pos - start for pos in self.aligning(term, start) if pos >= start),
            default=math.inf,
        )


class _Alignment:
    """Aligns and merges two sequences of sibling terms."""

    def __init__(self, pending: deque[tuple[Term, Term]]) -> None:
        self._pending = pending
        self._merged = []
        self._places = LabelIndex(())

    def of(self, left: list[Term], right: list[Term]) -> list[Term]:
        """Merge both sequences. On a mismatch, advance the side that reaches the other's current term sooner."""
        labels = [term.label for term in left]
        if GROUP not in labels and labels == [term.label for term in right]:
            return [
                _merge_terms(left_term, right_term, self._pending)
                for left_term, right_term in zip(left, right)
            ]
        left_index = LabelIndex(left)
        right_index = LabelIndex(right)
        i = 0
        j = 0
        while i < len(left) and j < len(right):
            left_term, right_term = left[i], right[j]
            if not (distance := left_index.distance(right_term, i)):
                if GROUP in (left_term.label, right_term.label):
                    left_term.optional = right_term.optional = (
                        left_term.optional or right_term.optional
                    )
                    self._append(left_term)
                    self._repeat_from(len(self._merged) - 1, right_term)
                else:
                    self._append(_merge_terms(left_term, right_term, self._pending))
                i, j = i + 1, j + 1
            elif (
                self._continues(left_term)
                or not self._continues(right_term)
                and distance <= right_index.distance(left_term, j)
            ):
                self._add_surplus(left_term)
                i += 1
            else:
                self._add_surplus(right_term)
                j += 1
        for term in left[i:] + right[j:]:
            self._add_surplus(term)
        return self._merged

    def _last_aligning(self, term: Term) -> int | None:
        return max(self._places.aligning(term, math.inf), default=None)

    def _continues(self, term: Term) -> bool:
        """Return whether `term` is another repetition of the preceding group."""
        return (
            self._last_aligning(term) == len(self._merged) - 1
            and self._merged[-1].label == GROUP
        )

    def _append(self, term: Term) -> None:
        """Append a term, merging repetitions on either side of a group into that group."""
        merged, start = self._merged, len(self._merged)
        if self._continues(term):
            start -= 1
        elif term.label == GROUP:
            labels = {member.label for member in term.members}
            while start and merged[start - 1].label in labels:
                start -= 1
        if start < len(merged):
            self._repeat_from(start, term)
        else:
            self._places.add(start, term)
            merged.append(term)

    def _add_surplus(self, term: Term) -> None:
        """Add an unmatched term as a repetition of the span since its label last occurred, or else as optional."""
        term.optional = True
        if (start := self._last_aligning(term)) is None:
            self._append(term)
        else:
            self._repeat_from(start, term)

    def _repeat_from(self, start: int, new_term: Term) -> None:
        """Collapse the terms from `start` onwards, `new_term` and any directly preceding repetitions into one group."""
        merged, index = self._merged, self._places
        if merged[start].label != GROUP:
            labels = {
                member.label
                for term in (*merged[start:], new_term)
                for member in term.members
            }
            while start and any(
                member.label in labels for member in merged[start - 1].members
            ):
                start -= 1
        group = (
            merged[start]
            if merged[start].label == GROUP
            else Term(GROUP, optional=True)
        )
        span = [term for term in merged[start:] if term is not group]
        for term in span:
            index.remove_last(term)
        merged[start:] = [group]
        for term in (*span, new_term):
            group.optional &= term.optional
            for member in term.members:
                if (entry := index.nearest(member.label, start)) and entry[0] == start:
                    member = _merge_terms(entry[1], member, self._pending)
                else:
                    group.children.append(member)
                    index.add(start, member)
                member.optional = member.repeats = True
        # In a group with multiple members, each is optional so that they can match in any order.
        group.children[0].optional = len(group.children) > 1
