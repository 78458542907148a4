"""Detect and redact credentials using known patterns and sliding-window entropy.

A long unbroken string is a candidate. Within it, each run of a character class is scored by the Shannon entropy
of a sliding window. One high-entropy window flags the whole candidate, unless it matches the allow-list.
All logic is built from row-level column expressions, so there is no shuffle and no Python UDF.
"""

from __future__ import annotations

import math
import operator
import re
import string
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_join,
    array_prepend,
    array_repeat,
    coalesce,
    col,
    concat,
    exists,
    explode,
    get,
    greatest,
    least,
    length,
    lit,
    log,
    log2,
    position,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from tenurekit.llm.columns import bind_once, running, text_or_empty

ENTROPY_KIND = "entropy"
REDACTION_MARKER = "[REDACTED]"


@dataclass(frozen=True)
class SecretPattern:
    """A regex for a known secret type. The full match is reported if `group` has at least `min_length` characters."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


@dataclass(frozen=True)
class CharacterClass:
    """A key alphabet and the entropy threshold, in bits per character, at which a window is considered random."""

    alphabet: str
    min_bits: float


SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    SecretPattern("access", "AKIA[A-Z0-9]{12,}"),
    SecretPattern("hex", "[0-9a-f]{32,}"),
)

# About 95% of random 20-character windows reach these entropy thresholds.
CHARACTER_CLASSES = (
    CharacterClass(string.hexdigits, 3.0),
    CharacterClass(string.digits + string.ascii_lowercase, 3.5),
    CharacterClass(string.digits + string.ascii_uppercase, 3.5),
    CharacterClass(string.digits + string.ascii_letters + "+/_-", 3.8),
)

MIN_KEY_LENGTH = 16

# A long run of letters with a consonant cluster unlikely in real words, not counting consonants that often cluster.
_UNPRONOUNCEABLE = (
    rf"(?<![a-z])(?=[a-z]{{{MIN_KEY_LENGTH}}})[a-z]*?"
    r"(?:(?:(?!pf)[bdfgjkmpqvwxz][chlnrst]*+){3}|(?:q|(?<!i)j)[b-df-hj-np-tv-xz])"
)

# High-entropy false positives: UUIDs, numbers, placeholders, sequential characters, and names or paths made of words.
ALLOW_LIST = (
    r"(?i)^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}$",
    r"^[A-Z]{0,2}[0-9+/_-]+$",
    r"(?i)example|placeholder|changeme|dummy",
    r"(?i)abcdefgh|12345678",
    rf"^(?!.*?(?:{_UNPRONOUNCEABLE}|{_UNPRONOUNCEABLE.upper()}))"
    r"(?:(?:[a-z]++|[A-Z]++|[0-9]++)[0-9]{0,2}+(?:[+/_-]++|$)|[A-Za-z][a-z]{2,}+|[+/_-])++$",
)

# A word in an identifier is either capitalised, or single-case and not directly preceded by a letter or digit.
_IDENTIFIER_WORD = r"[A-Z][a-z]{3,}+|(?<![A-Za-z0-9])(?:[a-z]{4,}+|[A-Z]{4,}+)(?![0-9]*+[a-z]|[0-9]++[A-Z])"
_NON_WORD = rf"(?i)^[^aeiouy]+$|^.{{{MIN_KEY_LENGTH}}}|(?:[bdfgjkmpqvwxz][chlnrst]*+){{3}}|[jq][^aeiou]"


@dataclass(frozen=True)
class SecretRules:
    """Secret detection settings. `allow_list` suppresses only entropy findings, never known-pattern matches.

    A run of at least `min_length` characters that is shorter than `window` is scored as a single window.
    Code identifiers are also allowed: at least `name_share` of their alphanumeric characters must form words, and the
    rest (acronyms, prefixes and versions) must total at most `name_rest` characters, too few to contain a key.
    """

    shapes: Sequence[SecretPattern] = SECRET_PATTERNS
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES
    window: int = 20
    allow_list: Sequence[str] = ALLOW_LIST
    min_length: int = MIN_KEY_LENGTH
    name_share: float = 0.5
    name_rest: int = 12


def find_secrets(docs: DataFrame, rules: SecretRules = SecretRules()) -> DataFrame:
    """Return `spans` of (kind, start, end) for each (doc_id, text) row, sorted by start and then by pattern order.

    Offsets are in code points and the end is exclusive. Entropy findings inside a known-pattern match are dropped.
    Texts are scanned in full; null or empty text has no spans. Null and duplicate ids are passed through. Other columns
    are not read, and empty input returns no rows.
    """
    # A generator stops the optimizer from inlining the scan into every expression that reads the spans.
    return docs.select(
        "doc_id", explode(array(secret_spans(text_or_empty(), rules))).alias("spans")
    )


def redact_secrets(
    docs: DataFrame, rules: SecretRules = SecretRules(), marker: str = REDACTION_MARKER
) -> DataFrame:
    """Replace each secret in `text` with `marker`, merging overlapping spans. All rows and nulls are preserved."""
    text = col("text")

    def redact(spans: Column) -> Column:
        return when(
            F.size(spans) > 0, array_join(_split_around_spans(text, spans), marker)
        ).otherwise(text)

    return docs.withColumn(
        "text", bind_once(secret_spans(text_or_empty(), rules), redact)
    )


def secret_spans(text: Column, rules: SecretRules = SecretRules()) -> Column:
    """Build the `spans` expression described in `find_secrets` for a non-null text column."""
    kinds = lit(
        [*(secret_pattern.kind for secret_pattern in rules.shapes), ENTROPY_KIND]
    )
    matches_by_kind = [
        *(
            _match_secret_pattern(text, secret_pattern)
            for secret_pattern in rules.shapes
        ),
        _find_high_entropy_matches(text, rules),
    ]
    sorted_spans = sort_array(
        concat(
            *[
                _to_spans(matches, kind_no)
                for kind_no, matches in enumerate(matches_by_kind)
            ]
        )
    )

    def deduplicate_spans(spans: Column) -> Column:
        def should_keep(span: Column, prev_max_end: Column) -> Column:
            return (span["kind_no"] < len(rules.shapes)) | (
                span["end"] > coalesce(prev_max_end, lit(0))
            )

        max_ends = running(spans["end"], greatest)
        return bind_once(
            max_ends,
            lambda ends: F.filter(
                spans, lambda span, i: should_keep(span, get(ends, i - 1))
            ),
        )

    def label_span(span: Column) -> Column:
        return struct(
            kinds[span["kind_no"]].alias("kind"),
            span["start"].alias("start"),
            span["end"].alias("end"),
        )

    return transform(bind_once(sorted_spans, deduplicate_spans), label_span)


def max_window_entropy(run: Column, alphabet: str, window: int | Column) -> Column:
    """Return the maximum sliding-window entropy, in bits per character, of a run of at least `window` characters.

    A window's entropy is log2(window) - mass / window, where mass is the sum of c log2 c over its character counts.
    Each step changes only the counts of the outgoing and incoming characters, so mass is updated incrementally.
    """

    def mass(count: Column) -> Column:
        return count * log2(greatest(count, lit(1)))

    def build_state(counts: Column, total_mass: Column, min_mass: Column) -> Column:
        return struct(
            counts.alias("counts"), total_mass.alias("mass"), min_mass.alias("least")
        )

    def compute_min_mass(codes: Column) -> Column:
        def advance_window(acc: Column, i: Column) -> Column:
            counts = acc["counts"]
            incoming = codes[i]
            outgoing = get(codes, i - window)
            gain = mass(counts[incoming] + 1) - mass(counts[incoming])
            loss = coalesce(
                mass(counts[outgoing]) - mass(counts[outgoing] - 1), lit(0.0)
            )
            total_mass = acc["mass"] + gain - loss
            updated_counts = transform(
                counts,
                lambda n, code: when(code == incoming, n + 1)
                .when(code == outgoing, n - 1)
                .otherwise(n),
            )
            min_mass = least(acc["least"], when(i >= window - 1, total_mass))
            return when(incoming == outgoing, acc).otherwise(
                build_state(updated_counts, total_mass, min_mass)
            )

        initial_state = build_state(
            array_repeat(lit(0), len(alphabet)), lit(0.0), lit(math.inf)
        )
        return aggregate(
            sequence(lit(0), F.size(codes) - 1), initial_state, advance_window
        )["least"]

    char_codes = transform(
        split(run, ""), lambda character: position(character, lit(alphabet)) - 1
    )
    return log2(lit(window)) - bind_once(char_codes, compute_min_mass) / window


def _find_matches(text: Column, pattern: str) -> Column:
    """Return leftmost non-overlapping matches as (found, end). End offsets are cumulative match and gap lengths."""

    def add_end_offsets(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, F.size(matches))
        ends = running(
            zip_with(gaps, matches, lambda gap, match: length(gap) + length(match)),
            operator.add,
        )
        with_offsets = zip_with(
            matches,
            ends,
            lambda match, end: struct(match.alias("found"), end.alias("end")),
        )
        return when(F.size(matches) > 0, with_offsets).otherwise(array())

    return bind_once(regexp_extract_all(text, lit(pattern), 0), add_end_offsets)


def _to_spans(matches: Column, kind_no: int) -> Column:
    def to_span(match: Column) -> Column:
        start = match["end"] - length(match["found"])
        return struct(
            start.alias("start"),
            lit(kind_no).alias("kind_no"),
            match["end"].alias("end"),
        )

    return transform(matches, to_span)


def _match_secret_pattern(text: Column, secret_pattern: SecretPattern) -> Column:
    def meets_min_length(match: Column) -> Column:
        return (
            length(
                regexp_extract(
                    match["found"], secret_pattern.pattern, secret_pattern.group
                )
            )
            >= secret_pattern.min_length
        )

    return F.filter(_find_matches(text, secret_pattern.pattern), meets_min_length)


def _build_run_pattern(alphabet: str, min_length: int) -> str:
    return f"[{re.escape(''.join(sorted(set(alphabet))))}]{{{min_length},}}"


def _is_identifier(candidate: Column, rules: SecretRules) -> Column:
    words = F.filter(
        regexp_extract_all(candidate, lit(_IDENTIFIER_WORD), 0),
        lambda word: ~word.rlike(_NON_WORD),
    )
    alnum_count = regexp_count(candidate, lit("[A-Za-z0-9]"))
    return length(array_join(words, "")) >= greatest(
        rules.name_share * alnum_count, alnum_count - rules.name_rest
    )


def _find_high_entropy_matches(text: Column, rules: SecretRules) -> Column:
    min_run_length = min(rules.min_length, rules.window)

    def is_high_entropy(run: Column, char_class: CharacterClass) -> Column:
        """Check the entropy threshold, scaled down for short windows as n characters have at most log2(n) bits each."""
        window = least(length(run), lit(rules.window))
        min_bits = char_class.min_bits * log(float(rules.window), window)
        return (
            bind_once(
                window, lambda size: max_window_entropy(run, char_class.alphabet, size)
            )
            >= min_bits
        )

    def has_high_entropy_run(candidate: Column, char_class: CharacterClass) -> Column:
        runs = regexp_extract_all(
            candidate, lit(_build_run_pattern(char_class.alphabet, min_run_length)), 0
        )
        return exists(runs, lambda run: is_high_entropy(run, char_class))

    def is_secret(match: Column) -> Column:
        allowed = reduce(
            operator.or_,
            [
                *map(match["found"].rlike, rules.allow_list),
                _is_identifier(match["found"], rules),
            ],
        )
        return ~allowed & reduce(
            operator.or_,
            [
                has_high_entropy_run(match["found"], char_class)
                for char_class in rules.classes
            ],
        )

    candidate_pattern = (
        _build_run_pattern(
            "".join(char_class.alphabet for char_class in rules.classes), min_run_length
        )
        + "={0,2}"
    )
    return F.filter(_find_matches(text, candidate_pattern), is_secret)


def _split_around_spans(text: Column, spans: Column) -> Column:
    """Return the segments before, between and after sorted spans. Indexing a character array keeps this linear-time."""
    starts = array_prepend(running(spans["end"], greatest), 0)
    ends = array_append(spans["start"], length(text))

    def extract_segments(characters: Column) -> Column:
        def get_segment(start: Column, end: Column) -> Column:
            segment = array_join(
                transform(sequence(start, end - 1), lambda i: characters[i]), ""
            )
            return when(start < end, segment).when(start == end, "")

        return array_compact(zip_with(starts, ends, get_segment))

    return bind_once(split(text, ""), extract_segments)
