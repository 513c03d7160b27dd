"""SQL expression builders for array columns."""

from __future__ import annotations

from wagewheel.functions.json_text import let


def prefix_sums(array_expr: str) -> str:
    """Build SQL that computes the inclusive prefix sums of an integer array in log(n) passes."""
    step_lambda = "(total, i) -> total + coalesce(get(sums, i - shiftleft(1, pass)), 0)"
    passes_expr = "sequence(0, CAST(log2(greatest(size(addends), 1)) AS INT))"
    scan_expr = f"aggregate({passes_expr}, addends, (sums, pass) -> transform(sums, {step_lambda}))"
    return let("addends", array_expr, scan_expr)


def extract_spans(text: str, spans: str) -> str:
    """Build SQL that extracts each span's text, given zero-based `start`/`end` code point offsets.

    On a string, `substring` rescans from the beginning for every span. Fixed-width UTF-32 allows
    direct indexing. A byte order mark is prepended so the decoder does not strip one that is
    part of the text.
    """
    slice_expr = "substring(wide, 4 * span.start + 1, 4 * (span.end - span.start))"
    substrings_expr = f"transform({spans}, span -> decode(concat(X'0000FEFF', {slice_expr}), 'UTF-32'))"
    return let("wide", f"encode({text}, 'UTF-32')", substrings_expr)
