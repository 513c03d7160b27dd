"""Format conversations for fine-tuning, with a per-segment loss mask."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from wagewheel.functions.literals import sql_literal
from wagewheel.llm.documents import TEXT
from wagewheel.llm.expressions import prefix_sums, extract_spans
from wagewheel.operators.grouping import summarise
from wagewheel.operators.ordered import with_window_columns
from wagewheel.sources.scratch import Materialized


@dataclass(frozen=True)
class ChatTemplate:
    """Turn delimiters, valid turn order and loss masking for a chat format.

    A turn is rendered as `turn_start`, role, `role_end`, text, `turn_end`. Turn order is
    validated by a finite-state machine whose state is the previous turn's role.

    Attributes:
        reserved: Additional control strings that must be escaped in text.
        opening: The roles allowed in the first turn.
        transitions: The roles allowed next, keyed by state.
        accepting: The states in which a conversation may end.
        trained: The roles whose text contributes to the loss.
        train_turn_end: Whether the end marker of those turns also contributes to the loss.
    """

    turn_start: str = "<turn>"
    role_end: str = "\n"
    turn_end: str = "</turn>"
    reserved: tuple[str, ...] = ("###", "<|")
    opening: tuple[str, ...] = ("system", "user")
    transitions: Mapping[str, tuple[str, ...]] = field(
        default_factory=lambda: {
            "system": ("user",),
            "user": ("assistant",),
            "assistant": ("user", "tool"),
            "tool": ("assistant", "tool"),
        }
    )
    accepting: tuple[str, ...] = ("assistant",)
    trained: tuple[str, ...] = ("assistant",)
    train_turn_end: bool = False

    def __post_init__(self) -> None:
        if any(len(control) < 2 or "\\" in control for control in self.controls):
            raise ValueError(
                "a control string needs two characters or more, and no backslash"
            )
        if re.fullmatch(r"[\w.*+%-]?", self.role_end[:1], re.ASCII):
            raise ValueError(
                "role_end must begin with a character that no encoded role has"
            )
        if any(
            self.turn_end.startswith(self.turn_end[n:])
            for n in range(1, len(self.turn_end))
        ):
            raise ValueError("turn_end must not end as it begins")

    @property
    def controls(self) -> tuple[str, ...]:
        return self.turn_start, self.turn_end, *self.reserved

    def escaped(self, text: str) -> str:
        """Build SQL to double backslashes and add one after a control string's first character."""
        pattern = sql_literal(f"(?s)(?={'|'.join(map(_regex_quote, self.controls))}).")
        return rf"regexp_replace(replace({text}, '\\', '\\\\'), {pattern}, '$0\\\\')"

    def unescaped(self, text: str) -> str:
        return rf"regexp_replace({text}, '(?s)\\\\(.)', '$1')"


STANDARD_TEMPLATE = ChatTemplate()
CHATML = ChatTemplate(
    "<|im_start|>", "\n", "<|im_end|>", reserved=("<|",), train_turn_end=True
)


def chat_segments(
    turns: DataFrame, template: ChatTemplate = STANDARD_TEMPLATE
) -> DataFrame:
    """Explode each (`conv_id`, `turn`, `role`, `text`) row into a header, text and end marker.

    Returns `conv_id`, `segment` (zero-based index), `text`, `loss`, and the turn's `error`:
    `unknown_role`, `bad_opening`, `bad_transition`, `bad_ending` or null. After an error the
    state machine continues from the observed role, and the turn is still formatted normally.

    Null roles and texts are treated as empty, and rows with a null `conv_id` form one
    conversation. Null `turn` values sort last, ties are broken by role and text, and duplicate
    rows are kept. To handle skew, a very large conversation is spread across many tasks.
    """
    normalized_df = turns.selectExpr(
        "struct(conv_id) AS conversation",
        "turn IS NULL AS is_unnumbered",
        "turn",
        "make_valid_utf8(coalesce(role, '')) AS role",
        f"{TEXT} AS text",
    )
    windowed_df = with_window_columns(
        Materialized(normalized_df, turns.count()),
        ["conversation"],
        ["is_unnumbered", "turn", "role", "text"],
        running={"position": "1"},
        previous={"state": "role"},
        following={"next_role": "role"},
    )
    start = sql_literal(template.turn_start)
    role_end = sql_literal(template.role_end)
    is_trained = _is_one_of("role", template.trained)
    segments = [
        (f"concat({start}, url_encode(role), {role_end})", "false"),
        (template.escaped("text"), is_trained),
        (sql_literal(template.turn_end), f"{template.train_turn_end} AND {is_trained}"),
    ]
    structs = ", ".join(
        f"struct({len(segments)} * (position - 1) + {index} AS segment, "
        f"{text} AS text, {loss} AS loss)"
        for index, (text, loss) in enumerate(segments)
    )
    return windowed_df.selectExpr(
        "conversation.conv_id",
        f"inline(array({structs}))",
        f"{_transition_error_expr(template)} AS error",
    )


def format_conversations(
    turns: DataFrame, template: ChatTemplate = STANDARD_TEMPLATE
) -> DataFrame:
    """Build one training example per conversation from its `chat_segments`.

    Returns `conv_id`, the formatted `text`, its `loss_spans` (zero-based code point offsets, end
    exclusive) and the first `error`, which is null if the turn order is valid. Each example must
    fit in a single value; use `chat_segments` for conversations that are too long.
    """
    grouped_df = summarise(
        chat_segments(turns, template),
        ["conv_id"],
        segments="sort_array(collect_list(struct(segment, text, loss, error)))",
    )
    ends = prefix_sums("transform(segments, segment -> length(segment.text))")
    span = "IF(segment.loss, struct(stop - length(segment.text) AS start, stop AS end), NULL)"
    return grouped_df.selectExpr(
        "conv_id",
        "array_join(segments.text, '') AS text",
        f"array_compact(zip_with(segments, {ends}, (segment, stop) -> {span})) AS loss_spans",
        "get(array_compact(segments.error), 0) AS error",
    )


def parse_conversations(
    examples: DataFrame, template: ChatTemplate = STANDARD_TEMPLATE
) -> DataFrame:
    """Parse formatted examples, adding their `turns` and unescaped `loss_text` as columns."""
    start, role_end, end = map(
        _regex_quote, (template.turn_start, template.role_end, template.turn_end)
    )
    turn_pattern = sql_literal(f"(?s){start}(.*?){role_end}(.*?){end}")
    roles, bodies = (
        f"regexp_extract_all(text, {turn_pattern}, {group})" for group in (1, 2)
    )
    decoded = f"struct(url_decode(role) AS role, {template.unescaped('body')} AS text)"
    loss_text = f"array_join({extract_spans('text', 'loss_spans')}, '')"
    return examples.selectExpr(
        "*",
        f"zip_with({roles}, {bodies}, (role, body) -> {decoded}) AS turns",
        f"{template.unescaped(loss_text)} AS loss_text",
    )


def _transition_error_expr(template: ChatTemplate) -> str:
    """Build the validation error code for `role` given `state`, which is null on the first turn."""
    is_allowed = " OR ".join(
        f"state = {sql_literal(state)} AND {_is_one_of('role', roles)}"
        for state, roles in template.transitions.items()
    )
    known_roles = set(template.opening).union(
        template.transitions, *template.transitions.values()
    )
    return f"""CASE
        WHEN NOT {_is_one_of("role", sorted(known_roles))} THEN 'unknown_role'
        WHEN state IS NULL AND NOT {_is_one_of("role", template.opening)} THEN 'bad_opening'
        WHEN state IS NOT NULL AND NOT ({is_allowed or "false"}) THEN 'bad_transition'
        WHEN next_role IS NULL AND NOT {_is_one_of("role", template.accepting)} THEN 'bad_ending'
    END"""


def _is_one_of(column: str, values: Iterable[str]) -> str:
    return (
        f"{column} IN ({literals})"
        if (literals := ", ".join(map(sql_literal, values)))
        else "false"
    )


def _regex_quote(text: str) -> str:
    return rf"\Q{text}\E"
