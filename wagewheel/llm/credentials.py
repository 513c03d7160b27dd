"""Detect and redact secrets and their associated credential parts.

A username, host or high-entropy token is harmless on its own and far too common to report.
It is reported only if a complementary part is nearby in the same scope. All processing is
row-level and uses built-in functions, so a scan needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from wagewheel.functions.json_text import let
from wagewheel.functions.literals import sql_literal
from wagewheel.llm.documents import DOC_ID, TEXT
from wagewheel.llm.expressions import prefix_sums, extract_spans
from wagewheel.operators.columns import with_column_evaluated_once

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"


@dataclass(frozen=True)
class Detector:
    """A regex detector for one kind of credential part. Matches are leftmost and do not overlap.

    Attributes:
        group: The capture group containing the part. It must end where the match ends.
        least: The minimum part length in characters; shorter matches are dropped.
        is_weak: Whether the part is reported only when linked to a complementary one.
        hints: Prefilter substrings. Every match contains one, so texts with none are skipped.
    """

    kind: str
    role: str
    pattern: str
    group: int = 0
    least: int = 1
    is_weak: bool = False
    hints: tuple[str, ...] = ()


def _assignment_detector(
    kind: str, role: str, key_pattern: str, value_pattern: str, min_length: int
) -> Detector:
    pattern = rf"""(?i)({key_pattern})["']?\x20*[:=]\x20*["']?({value_pattern})"""
    return Detector(kind, role, pattern, group=2, least=min_length, hints=(":", "="))


def _weak_assignment_detector(
    kind: str, role: str, key_pattern: str, min_length: int
) -> Detector:
    detector = _assignment_detector(
        kind, role, f"(?<![a-z])(?:{key_pattern})", _UNQUOTED, min_length
    )
    return replace(detector, is_weak=True)


_UNQUOTED = r"""[^\s"',;]+"""
# 32 or more base64 characters, including an uppercase letter, a lowercase letter and a digit.
_HIGH_ENTROPY_TOKEN = (
    r"(?<![A-Za-z0-9+/])(?=[A-Za-z0-9+/]{32})(?=[A-Z0-9+/]*+[a-z])(?=[a-z0-9+/]*+[A-Z])"
    r"(?=[A-Za-z+/]*+[0-9])[A-Za-z0-9+/]++={0,2}"
)
_URL = r"\b[a-z][a-z0-9+]{1,15}://" + _UNQUOTED

BASE_DETECTORS = (
    _assignment_detector(
        "assign",
        SECRET,
        "password|passwd|secret|token|api_?key",
        "[A-Za-z0-9+/_.=-]+",
        6,
    ),
    Detector("access", IDENTIFIER, "AKIA[A-Z0-9]+", least=20, hints=("AKIA",)),
    Detector("hex", SECRET, "[0-9a-f]{24,}"),
)
STANDARD_DETECTORS = (
    *BASE_DETECTORS,
    _weak_assignment_detector(
        "account", IDENTIFIER, "user_?name|user|uid|login|(?:client|app|key)_?id", 2
    ),
    _weak_assignment_detector(
        "passphrase", SECRET, "pass(?:word|wd|phrase)?|pwd|key", 4
    ),
    _weak_assignment_detector("host", ENDPOINT, "host(?:name)?|server|endpoint", 3),
    Detector(
        "random", SECRET, _HIGH_ENTROPY_TOKEN, is_weak=True, hints=tuple("0123456789")
    ),
    Detector("url", ENDPOINT, _URL, is_weak=True, hints=("://",)),
)

# A blank line, a [section] header or a --- separator starts a new scope.
_SCOPE_BREAK = Detector("scope", "scope", r"\n(?=[\x20\t\r]*+\n|\[[^\]\n]*+\]|---)")


def scan_secrets(
    docs: DataFrame,
    detectors: Sequence[Detector] = STANDARD_DETECTORS,
    reach: int = 200,
) -> DataFrame:
    """Return `doc_id` and its `findings`, sorted by start offset and then by detector order.

    A finding has `kind`, `role`, `start` and `end` (zero-based code point offsets, end exclusive),
    and `is_linked`. A secret is linked to an identifier or endpoint, and vice versa, if they
    share a scope, do not overlap, and are at most `reach` characters apart. Weak parts are
    reported only if they are linked and no part of another kind has the same span.

    `match_start` is the offset of the full match. For an assignment it points to the key, while
    `start` points to the value. Only the value is linked and redacted.
    """
    texts = docs.selectExpr(f"{DOC_ID} AS doc_id", f"{TEXT} AS text")
    return _with_findings(texts, detectors, reach).select("doc_id", "findings")


def redact_secrets(
    docs: DataFrame,
    detectors: Sequence[Detector] = STANDARD_DETECTORS,
    reach: int = 200,
    placeholder: str = "[REDACTED]",
) -> DataFrame:
    """Replace each contiguous span covered by findings with a single placeholder.

    All rows and columns are preserved. Text without findings, including null text, is unchanged.
    If there is an integer `n_chars` column, it is recomputed for redacted rows.
    """
    # Positional names avoid collisions with temporary columns. A struct would too, but Catalyst
    # loses track of its fields when it prunes them through a chain of generators.
    aliases = [f"column_{index}" for index in range(len(docs.columns))]
    texts = docs.selectExpr("*", TEXT).toDF(*aliases, "text")
    findings_df = _with_findings(texts, detectors, reach)
    redacted_text = (
        f"array_join({_unredacted_segments_expr()}, {sql_literal(placeholder)})"
    )
    redacted_df = with_column_evaluated_once(
        findings_df, "redacted", f"IF(size(findings) > 0, {redacted_text}, NULL)"
    )

    def build_output_expr(alias: str, name: str, data_type: str) -> str:
        if name.lower() == "text":
            return f"coalesce(redacted, {alias})"
        if name.lower() == "n_chars" and data_type in ("int", "bigint"):
            return f"coalesce(length(redacted), {alias})"
        return alias

    output_exprs = [
        build_output_expr(alias, *field) for alias, field in zip(aliases, docs.dtypes)
    ]
    return redacted_df.selectExpr(*output_exprs).toDF(*docs.columns)


def _with_findings(
    texts: DataFrame, detectors: Sequence[Detector], reach: int
) -> DataFrame:
    if not detectors or reach < 0:
        raise ValueError("a scan needs a detector and a reach that is not negative")
    matches = ", ".join(
        _detector_matches_expr(detector, rank)
        for rank, detector in enumerate(detectors)
    )
    df = with_column_evaluated_once(texts, "matches", f"concat({matches})")
    with_breaks = (
        f"sort_array(concat(matches, {_detector_matches_expr(_SCOPE_BREAK, -1)}))"
    )
    df = with_column_evaluated_once(
        df, "parts", f"IF(size(matches) > 1, {with_breaks}, matches)"
    )

    finding = (
        "struct(part.kind AS kind, part.role AS role, part.start AS start, part.end AS end, "
        "is_linked AS is_linked, part.match_start AS match_start)"
    )
    is_duplicate = (
        f"exists(slice(parts, greatest(i - {len(detectors)}, 0) + 1, least(i, {len(detectors)})), "
        "other -> other.start = part.start AND other.end = part.end)"
    )
    should_report = (
        f"part.rank >= 0 AND (NOT part.is_weak OR is_linked AND NOT {is_duplicate})"
    )
    finding_or_null = let("part", "parts[i]", f"IF({should_report}, {finding}, NULL)")
    findings = f"array_compact(transform({_linked_flags_expr(reach)}, (is_linked, i) -> {finding_or_null}))"
    return with_column_evaluated_once(
        df, "findings", f"IF(size(parts) = 0, array(), {findings})"
    )


def _detector_matches_expr(detector: Detector, rank: int) -> str:
    """Extract a detector's matches, deriving offsets from cumulative gap and match lengths."""
    pattern = sql_literal(detector.pattern)
    gaps = f"slice(split(text, {pattern}), 1, size(found))"
    ends = prefix_sums(
        f"zip_with({gaps}, found, (gap, hit) -> length(gap) + length(hit))"
    )
    values = (
        f"regexp_extract_all(text, {pattern}, {detector.group})"
        if detector.group
        else "found"
    )
    lengths_lambda = (
        "(hit, value) -> struct(length(hit) AS hit, length(value) AS value)"
    )
    lengths = f"zip_with(found, {values}, {lengths_lambda})"
    part = (
        f"struct(stop - chars.value AS start, {rank} AS rank, stop AS end, "
        f"{sql_literal(detector.kind)} AS kind, {sql_literal(detector.role)} AS role, "
        f"{detector.is_weak} AS is_weak, stop - chars.hit AS match_start)"
    )
    candidates = f"zip_with({ends}, {lengths}, (stop, chars) -> {part})"
    valid_parts = (
        f"filter({candidates}, part -> part.end - part.start >= {detector.least})"
    )
    matches = let(
        "found",
        f"regexp_extract_all(text, {pattern}, 0)",
        f"IF(size(found) = 0, array(), {valid_parts})",
    )
    may_match = " OR ".join(
        f"contains(text, {sql_literal(hint)})" for hint in detector.hints
    )
    return f"IF({may_match or 'true'}, {matches}, array())"


def _linked_flags_expr(reach: int) -> str:
    """Flag each of the sorted `parts` that an interval join links to a complementary part."""
    join_condition = (
        "scopes[near.i] = scopes[j] AND parts[near.i].end <= parts[j].start "
        "AND least(parts[near.i].rank, parts[j].rank) >= 0 "
        f"AND (parts[near.i].role = '{SECRET}') <> (parts[j].role = '{SECRET}')"
    )
    matched_indices = let(
        "partners",
        f"filter(sequence(near.i + 1, near.last), j -> {join_condition})",
        "IF(size(partners) > 0, array_append(partners, near.i), partners)",
    )
    linked_indices = let(
        "scopes",
        prefix_sums("transform(parts, part -> IF(part.rank < 0, 1, 0))"),
        f"array_distinct(flatten(transform({_link_ranges_expr(reach)}, near -> {matched_indices})))",
    )
    unlinked_indices = "array_except(sequence(0, size(parts) - 1), linked)"
    indexed_flags = (
        "concat(transform(linked, i -> struct(i AS i, true AS flag)), "
        f"transform({unlinked_indices}, i -> struct(i AS i, false AS flag)))"
    )
    return let("linked", linked_indices, f"sort_array({indexed_flags}).flag")


def _link_ranges_expr(reach: int) -> str:
    """Pair each part `i` with the `last` later part starting within `reach` of its end, if any.

    A sweep line over the start offsets and reach limits avoids comparing all pairs.
    """

    def build_events(offset: str, is_limit: int) -> str:
        return f"transform(parts, (part, i) -> struct({offset} AS at, {is_limit} AS is_limit, i AS i))"

    sorted_events = f"sort_array(concat({build_events('part.start', 0)}, {build_events(f'part.end + {reach}', 1)}))"
    start_counts = prefix_sums("transform(events, event -> 1 - event.is_limit)")
    range_lambda = (
        "(event, n) -> struct(event.i AS i, event.is_limit * (n - 1) AS last)"
    )
    ranges = f"filter(zip_with(events, {start_counts}, {range_lambda}), near -> near.last > near.i)"
    return let("events", sorted_events, ranges)


def _unredacted_segments_expr() -> str:
    """Extract the segments of `text` before, between and after the spans covered by `findings`.

    With starts and ends sorted independently, each gap runs from the n-th end to the next start.
    """
    gap_ends = "array_append(findings.start, length(text))"
    gap_starts = "array_prepend(sort_array(findings.end), 0)"
    gaps = f"zip_with({gap_starts}, {gap_ends}, (at, stop) -> struct(at AS start, stop AS end))"
    valid_gaps = (
        f"filter({gaps}, (gap, i) -> gap.start < gap.end OR i IN (0, size(findings)))"
    )
    return extract_spans("text", valid_gaps)
