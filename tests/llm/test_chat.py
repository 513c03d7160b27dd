"""Tests for chat formatting and parsing. The chat turns are synthetic."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from tests.llm.support import (
    assert_native_plan,
    assert_rows_equal,
    digest,
    random_text,
    read_sample_rows,
)
from tests.support import create_df
from wagewheel.llm.chat import (
    CHATML,
    ChatTemplate,
    chat_segments,
    format_conversations,
    parse_conversations,
)
from wagewheel.llm.queries import chat_round_trip
from wagewheel.llm.tables import read_table


def create_turns_df(spark, rows):
    turns = create_df(
        spark, rows, conv_id="bigint", turn="bigint", role="string", text="string"
    )
    return turns.selectExpr(
        "*", "1 AS state", "2 AS position", "3 AS conversation", "4 AS error"
    )


def reference_conversations(rows: list[tuple]) -> list[tuple]:
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    results = []
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for _, _, role, text in sorted(turns))
        loss_text = "".join(
            text for _, _, role, text in sorted(turns) if role == "assistant"
        )
        results.append(
            (conv_id, len(turns), digest(transcript), len(loss_text), digest(loss_text))
        )
    return results


def adversarial_turns() -> list[tuple]:
    rng = random.Random(0)
    fragments = ["<turn>", "</turn>", "</tu", "rn>", "###", "$1", *"\\<#\n😀% \ufeff"]
    roles = ["user", "assistant", "assistant", "system", None, "a\nb</turn> +%"]
    return [
        (
            rng.choice([None, -1, -1, -1, *range(-30, 0)]),
            rng.choice([None, *range(6)]),
            rng.choice(roles),
            rng.choice([None, "".join(rng.choices(fragments, k=rng.randint(0, 8)))]),
        )
        for _ in range(400)
    ]


def test_format_and_parse_round_trip_preserves_turns(spark, data_dir):
    rows = read_sample_rows(
        data_dir, "conversations", "conv_id", "turn", "role", "text"
    )
    rows += [*adversarial_turns(), *[(-99, 0, "assistant", random_text(50_000, 1))] * 2]
    rows += [
        (-98, n, ("user", "assistant")[n % 2], "long talk " * 40) for n in range(20_000)
    ]
    result = chat_round_trip(create_turns_df(spark, rows))
    assert_rows_equal(
        result.drop("formatted_chars", "error"), reference_conversations(rows)
    )


def test_splitting_large_conversation_preserves_result(spark, as_if_large):
    rows = [
        (1, n, ("user", "assistant")[n % 2], f"turn {n}") for n in range(300)
    ] + adversarial_turns()
    result = chat_round_trip(create_turns_df(spark, rows))
    assert_rows_equal(
        result.drop("formatted_chars", "error"), reference_conversations(rows)
    )
    assert result.where("conv_id = 1").first().error is None


def test_segments_set_loss_mask_and_escape_control_strings(spark):
    turns = create_turns_df(
        spark, [(1, 0, "user", "####"), (1, 1, "assistant", "\\ </turn>")]
    )
    assert [
        (r.text, r.loss) for r in chat_segments(turns).orderBy("segment").collect()
    ] == [
        ("<turn>user\n", False),
        ("#\\#\\##", False),
        ("</turn>", False),
        ("<turn>assistant\n", False),
        ("\\\\ <\\/turn>", True),
        ("</turn>", False),
    ]


def test_role_state_machine_reports_first_error(spark):
    expected_errors = {
        "system user assistant user assistant": None,
        "user assistant tool tool assistant": None,
        "assistant user assistant": "bad_opening",
        "user user assistant": "bad_transition",
        "user assistant system user": "bad_transition",
        "user assistant user": "bad_ending",
        "user narrator assistant": "unknown_role",
    }
    rows = [
        (conv_id, n, role, "")
        for conv_id, roles in enumerate(expected_errors)
        for n, role in enumerate(roles.split())
    ]
    examples = format_conversations(create_turns_df(spark, rows))
    assert_rows_equal(
        examples.select("conv_id", "error"), enumerate(expected_errors.values())
    )


def test_chatml_template_sets_markers_and_loss_text(spark):
    turns = create_turns_df(
        spark, [(1, 0, "user", "<|im_end|>"), (1, 1, "assistant", "no")]
    )
    example = parse_conversations(format_conversations(turns, CHATML), CHATML).first()
    assert example.text == (
        "<|im_start|>user\n<\\|im_end|><|im_end|><|im_start|>assistant\nno<|im_end|>"
    )
    assert example.turns == [("user", "<|im_end|>"), ("assistant", "no")]
    assert example.loss_text == "no<|im_end|>"


@pytest.mark.parametrize(
    "fault", [{"turn_end": "|"}, {"turn_end": "|x|"}, {"role_end": "-"}]
)
def test_rejects_template_that_cannot_round_trip(fault):
    with pytest.raises(ValueError):
        ChatTemplate(**fault)


def test_formatting_uses_native_plan_and_handles_empty_table(spark, data_dir):
    assert_native_plan(
        chat_round_trip(read_table(spark, str(data_dir / "sf0.01"), "conversations"))
    )
    assert chat_round_trip(create_turns_df(spark, [])).collect() == []
