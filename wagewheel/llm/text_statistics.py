"""SQL expressions for statistics over a non-null `text` column.

Words are split on ASCII whitespace, and lines on line feeds. The statistics refer to them as
`words` and `lines`, which `bind_text_splits` binds so that several statistics can share one
split. Everything is computed per row, so no shuffle is needed.
"""

from __future__ import annotations

import re

from wagewheel.functions.json_text import let

_WHITE_SPACE = r"\x20\x09-\x0D"
_SPLIT_EXPRESSIONS = {
    "words": rf"regexp_extract_all(text, r'[^{_WHITE_SPACE}]+', 0)",
    "lines": rf"filter(split(text, '\n'), line -> line RLIKE r'[^{_WHITE_SPACE}]')",
}


def bind_text_splits(sql: str) -> str:
    """Bind `words` and `lines` if the expression uses them, so each split is evaluated once."""
    for name, split_expr in _SPLIT_EXPRESSIONS.items():
        if re.search(rf"\b{name}\b", sql):
            sql = let(name, split_expr, sql)
    return sql


def count_chars(char_class: str) -> str:
    """Build an expression that counts the code points matching a regex character class."""
    return f"length(regexp_replace(text, r'[^{char_class}]++', ''))"


def _repeat_words_expr() -> str:
    """Build an expression that counts the words covered by a repeated word trigram.

    Trigrams are sorted as integer keys (hash in the upper bits, position in the lower) to make
    duplicates adjacent. Only those that share a hash with a neighbour are compared as strings.
    """
    key = "shiftleft(CAST(hash(words[at], words[at + 1], third) AS BIGINT), 32) | at"
    keys = f"sort_array(transform(slice(words, 3, size(words)), (third, at) -> {key}))"
    candidates = (
        "filter(keys, (key, i) -> shiftright(key ^ get(keys, i - 1), 32) <=> 0 "
        "OR shiftright(key ^ get(keys, i + 1), 32) <=> 0)"
    )
    position = f"CAST(key & {2**31 - 1} AS INT)"
    trigram = f"concat_ws(' ', words[{position}], words[{position} + 1], words[{position} + 2])"
    window = f"struct(shiftright(key, 32), {trigram} AS gram, {position} AS at)"
    sorted_windows = let(
        "keys", keys, f"sort_array(transform({candidates}, key -> {window}))"
    )
    repeated = (
        "filter(sorted, (window, i) -> "
        "window.gram <=> get(sorted, i - 1).gram OR window.gram <=> get(sorted, i + 1).gram)"
    )
    covered = (
        f"flatten(transform({repeated}, window -> sequence(window.at, window.at + 2)))"
    )
    return let("sorted", sorted_windows, f"size(array_distinct({covered}))")


BASE_STATISTICS = {
    "n_words": "size(words)",
    "word_chars": "length(concat_ws('', words))",
    "n_symbols": count_chars("#*$%&|<>"),
    # Non-blank lines that duplicate an earlier line.
    "n_dup_lines": "size(lines) - size(array_distinct(lines))",
    # Words covered by a trigram that occurs more than once in the text.
    "n_repeat_words": _repeat_words_expr(),
}
STATISTICS = BASE_STATISTICS | {
    "n_lines": "size(lines)",
    "n_capitals": count_chars(r"\p{Lu}"),
    "n_digits": count_chars("0-9"),
}
