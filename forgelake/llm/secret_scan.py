"""Detect credentials in text using regex patterns and Shannon entropy.

The scan is a single per-row expression of built-in functions, so it needs no shuffle.
"""

import math
import re
import string
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_repeat,
    coalesce,
    concat,
    get,
    instr,
    least,
    length,
    lit,
    log2,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zeroifnull,
    zip_with,
)

from forgelake.llm.frames import let


class SecretPattern(NamedTuple):
    """Rule that flags matches of ``regex`` whose capture ``group`` has at least ``min_length`` characters."""

    kind: str
    regex: str
    group: int = 0
    min_length: int = 0


class CharacterClass(NamedTuple):
    """Rule that flags runs of ``alphabet`` where any ``window`` has at least ``min_bits`` of entropy per character."""

    kind: str
    alphabet: str
    window: int
    min_bits: float


_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)"""

PATTERNS = (
    SecretPattern("assign", _ASSIGNMENT_PATTERN, group=2, min_length=6),
    SecretPattern("access", "AKIA[A-Z0-9]{16,}"),
    SecretPattern("hex", "[0-9a-f]{24,}"),
)

# Each threshold is about two standard deviations below the mean entropy of a random window.
CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", string.hexdigits, 20, 3.0),
    CharacterClass("entropy_upper", string.ascii_uppercase + string.digits, 20, 3.5),
    CharacterClass("entropy_lower", string.ascii_lowercase + string.digits, 20, 3.5),
    CharacterClass(
        "entropy_mixed", string.ascii_letters + string.digits + "+/_-", 24, 4.0
    ),
)

# Known false positives: high-entropy strings that are not secrets.
ALLOW_LIST = {
    "number": r"^[0-9]+$",
    "letters of one case": r"^(?:[A-Z]?[a-z_/+-]+|[A-Z_/+-]+)$",
    "identifier or path": r"^(?:[A-Z]?[a-z]{2,}+|As|At|By|Id|In|Is|Of|On|To|[0-9]++(?![A-Za-z])|[_/+-])++$",
    "UUID": r"^\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}$",
    "integrity hash": r"^sha(?:256|384|512)-",
    "placeholder": r"(?i:example|placeholder|changeme)",
    "listed alphabet": r"(?i:abcdefgh|01234567)",
}

# Fixed-point scale for entropy sums, so that incremental updates do not accumulate rounding error.
_UNITS_PER_BIT = 1 << 32


def scan_secrets(
    documents: DataFrame,
    patterns: Sequence[SecretPattern] = PATTERNS,
    char_classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow: Sequence[str] = tuple(ALLOW_LIST.values()),
) -> DataFrame:
    """Add ``secrets``: the ``kind``, ``start`` and exclusive ``end``, in code points, of each finding in ``text``.

    Each pattern reports its leftmost non-overlapping matches. Each character class reports its maximal high-entropy
    runs, unless an ``allow`` regex matches within the run; pattern matches are never suppressed. Findings of
    different kinds may overlap. They are sorted by start, then by kind in the order the rules are listed.

    A null or empty text yields an empty array. Rows are scanned independently and all are kept, even duplicates.
    """
    text = coalesce("text", lit(""))

    def find_pattern_spans(pattern: SecretPattern) -> Column:
        def is_long_enough(match: Column) -> Column:
            return (
                length(regexp_extract(match, pattern.regex, pattern.group))
                >= pattern.min_length
            )

        return _find_match_spans(text, pattern.regex, is_long_enough)

    def find_entropy_spans(rule: CharacterClass) -> Column:
        def is_secret(run: Column) -> Column:
            is_allowed = (
                run.rlike("|".join(f"(?:{regex})" for regex in allow))
                if allow
                else lit(False)
            )
            return ~is_allowed & (
                peak_entropy(run, rule.alphabet, rule.window) >= rule.min_bits
            )

        return _find_match_spans(
            text,
            f"[{_to_character_ranges(rule.alphabet)}]{{{rule.window},}}",
            is_secret,
        )

    def tag_spans(rule_index: int, spans: Column) -> Column:
        return transform(spans, lambda span: array(span[0], lit(rule_index), span[1]))

    spans_by_rule = [
        *map(find_pattern_spans, patterns),
        *map(find_entropy_spans, char_classes),
    ]
    kinds = lit([rule.kind for rule in (*patterns, *char_classes)])
    sorted_spans = sort_array(
        concat(*(tag_spans(i, spans) for i, spans in enumerate(spans_by_rule)))
    )
    secrets = transform(
        sorted_spans,
        lambda span: struct(
            kinds[span[1]].alias("kind"), span[0].alias("start"), span[2].alias("end")
        ),
    )
    return documents.withColumn("secrets", secrets)


def peak_entropy(text: Column, alphabet: str, window: int) -> Column:
    """Return the maximum Shannon entropy, in bits per character, of any ``window`` of a string over ``alphabet``.

    With n(c) the count of character c in the window, the entropy is log2(window) - sum(n log2 n) / window. Sliding the
    window changes two counts, and so only two terms of the sum. Returns null for strings shorter than the window.
    """
    terms = [
        round(count * math.log2(count or 1) * _UNITS_PER_BIT)
        for count in range(window + 1)
    ]
    deltas = array(
        *(lit(terms[count + 1] - terms[count]).cast("long") for count in range(window))
    )

    def make_state(counts: Column, total: Column, min_total: Column) -> Column:
        return struct(
            counts.alias("counts"), total.alias("total"), min_total.alias("lowest")
        )

    def find_min_total(codes: Column) -> Column:
        def slide(acc: Column, step: Column) -> Column:
            counts = acc["counts"]
            incoming = step[0]
            outgoing = step[1]
            added = get(deltas, get(counts, incoming))
            removed = get(deltas, get(counts, outgoing) - 1)
            total = acc["total"] + when(incoming == outgoing, 0).otherwise(
                added - zeroifnull(removed)
            )
            new_counts = transform(
                counts,
                lambda count, code: count
                + (code == incoming).cast("int")
                - (code == outgoing).cast("int"),
            )
            return make_state(
                new_counts,
                total,
                when(outgoing < 0, total).otherwise(least(total, acc["lowest"])),
            )

        steps = transform(
            codes,
            lambda code, i: array(code, coalesce(get(codes, i - window), lit(-1))),
        )
        zero = lit(0).cast("long")
        return aggregate(
            steps, make_state(array_repeat(lit(0), len(alphabet)), zero, zero), slide
        )["lowest"]

    chars = regexp_extract_all(text, lit("(?s)."), 0)
    min_total = let(
        transform(chars, lambda char: instr(lit(alphabet), char) - 1), find_min_total
    )
    return when(
        length(text) >= window, (terms[window] - min_total) / (window * _UNITS_PER_BIT)
    )


def _find_match_spans(
    text: Column, regex: str, predicate: Callable[[Column], Column]
) -> Column:
    """Return the start and end of each match that satisfies ``predicate``, derived from match and gap lengths."""

    def compute_spans(matches: Column) -> Column:
        lengths = zip_with(
            split(text, regex), matches, lambda gap, match: length(gap) + length(match)
        )
        spans = zip_with(
            matches,
            _prefix_sums(lengths),
            lambda match, end: when(
                match.isNotNull() & predicate(match), array(end - length(match), end)
            ),
        )
        return when(size(matches) > 0, array_compact(spans)).otherwise(array())

    return let(regexp_extract_all(text, lit(regex), 0), compute_spans)


def _prefix_sums(values: Column) -> Column:
    """Compute prefix sums with a Hillis-Steele scan, since appending to an array would take quadratic time."""

    def add_shifted(totals: Column, exponent: Column) -> Column:
        stride = F.pow(2, exponent).cast("int")
        return transform(
            totals, lambda total, i: total + zeroifnull(get(totals, i - stride))
        )

    def scan(initial: Column) -> Column:
        return aggregate(
            sequence(lit(0), log2(size(initial)).cast("int")), initial, add_shifted
        )

    return let(values, scan)


def _to_character_ranges(alphabet: str) -> str:
    """Convert an alphabet to regex character ranges. Java matches a few ranges much faster than many characters."""
    code_points = set(map(ord, alphabet))
    starts, ends = (
        sorted(point for point in code_points if point + step not in code_points)
        for step in (-1, 1)
    )
    return "".join(
        f"{re.escape(chr(start))}-{re.escape(chr(end))}"
        for start, end in zip(starts, ends, strict=True)
    )
