from __future__ import annotations

import os
import random
from collections import Counter, defaultdict
from math import ceil
from zlib import crc32

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import (
    assert_rows_equal,
    write_corpus,
    create_documents_df,
    edge_case_documents,
    random_text,
    read_sample_rows,
)
from tests.support import create_df
from wagewheel.llm.linear_grouping import plan_layouts, find_best_layouts
from wagewheel.llm.packing import assemble_sequences, pack_pieces
from wagewheel.llm.queries import packing_plan
from wagewheel.llm.tokens import tokenize_into_pieces


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def reference_pieces(
    rows: list[tuple], tokenizer_path: str, max_tokens: int
) -> list[tuple]:
    tokenizer = Tokenizer.from_file(tokenizer_path)
    pieces = []
    for doc_id, text in rows:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for start in range(0, len(token_ids), max_tokens):
            piece = token_ids[start : start + max_tokens]
            pieces.append(
                (doc_id, start // max_tokens, start, len(piece), piece.tobytes())
            )
    return pieces


def sequence_lengths(packed_rows: list) -> list[int]:
    """Return each sequence's token count, asserting that its pieces have no gaps or overlaps."""
    lengths = defaultdict(int)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == lengths[row.sequence_id]
        lengths[row.sequence_id] += row.length
    return list(lengths.values())


@given(
    histogram=st.dictionaries(
        st.integers(1, 60), st.sampled_from([1, 2, 7, 300, 10**11])
    ),
    groups=st.integers(1, 40),
)
@settings(deadline=None, max_examples=150, database=None)
def test_plan_assigns_every_piece_exactly_once(histogram, groups):
    assigned_counts = Counter()
    for layout in plan_layouts(histogram, 60, groups=groups, small_share=0.1):
        assert layout.room == 60 - sum(layout.lengths) >= 0 and layout.sequences > 0
        for length in layout.lengths:
            assigned_counts[length] += layout.sequences
    assert assigned_counts == histogram


def test_plan_is_optimal_on_best_fit_worst_case():
    layouts = plan_layouts(
        {51: 600, 27: 600, 26: 600, 23: 1200}, 100, groups=5, small_share=0.1
    )
    assert sum(layout.sequences for layout in layouts) == 900


@pytest.mark.parametrize(
    ("histogram", "groups", "fewest"),
    [
        pytest.param(
            {51: 600, 27: 600, 26: 600, 23: 1200}, 5, 900, id="best fit misleads"
        ),
        pytest.param({70: 500, 30: 500}, 1, 500, id="rounding misleads"),
    ],
)
def test_best_layouts_use_fewest_sequences_regardless_of_share_order(
    histogram, groups, fewest
):
    for shares in ((0.5, 0.1), (0.1, 0.5)):
        layouts = find_best_layouts(histogram, 100, groups=groups, small_shares=shares)
        assert sum(layout.sequences for layout in layouts) == fewest


def test_packs_sample_and_edge_case_documents_losslessly_with_little_padding(
    spark, data_dir, tmp_path
):
    rows = (
        read_sample_rows(data_dir, "documents", "doc_id", "text")
        + edge_case_documents()
    )
    rows += [(2000 + n, "a " * n) for n in (2046, 2047, 2048, 4095)] + [(-2, "!")]
    rows += [
        (-1, "ΟΔΟΣ It 's e\u0301 \u0301x<|endoftext|>y <|END\x85oftext|>\x1cz\xa0z")
    ]
    plan = packing_plan(spark, write_corpus(tmp_path, rows))
    expected_pieces = reference_pieces(rows, tokenizer_file("word_bpe_49k.json"), 2048)
    assert_rows_equal(
        plan.drop("sequence_id", "offset"),
        [(*p[:4], crc32(p[4])) for p in expected_pieces],
    )
    lengths = sequence_lengths(plan.collect())
    assert max(lengths) <= 2048 and len(lengths) <= 1.005 * ceil(sum(lengths) / 2048)


def test_word_and_stem_caching_preserves_token_ids(spark):
    rng = random.Random(0)
    fragments = [
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
        "'S",
        "'ll",
        *"aAzİÉßΣ中😀7  \n.,!#'-\u0301\xa0",
    ]
    rows = [(n, "".join(rng.choices(fragments, k=n % 40))) for n in range(3000)]
    tokenizer_path = tokenizer_file("word_bpe_49k.json")
    pieces = tokenize_into_pieces(
        create_documents_df(spark, rows), tokenizer_path, 2048, end_id=0
    )
    assert_rows_equal(pieces, reference_pieces(rows, tokenizer_path, 2048))


def test_assembled_sequences_match_whitespace_preserving_tokenizer(spark):
    rows = [(n, f" {random_text(n, n)}\n\n") for n in range(40)]
    tokenizer_path = tokenizer_file("byte_bpe_50k.json")
    packed = pack_pieces(
        tokenize_into_pieces(
            create_documents_df(spark, rows), tokenizer_path, 64, end_id=0
        ),
        64,
    )
    actual = [
        (doc_id, row.ids[4 * start : 4 * end])
        for row in assemble_sequences(packed).collect()
        for doc_id, start, end in zip(row.doc_ids, row.offsets, [*row.offsets[1:], 64])
    ]
    assert sorted(actual) == sorted(
        (piece[0], piece[4]) for piece in reference_pieces(rows, tokenizer_path, 64)
    )


def test_equal_length_pieces_do_not_overlap_and_preserve_columns(spark):
    pieces = spark.range(3000).selectExpr(
        "id DIV 2 AS doc_id",
        "0 AS piece",
        "3 AS length",
        "'kept' AS rank",
        "-1 AS offset",
    )
    packed_rows = pack_pieces(pieces, 10).collect()
    assert sequence_lengths(packed_rows) == [9] * 1000 and {
        row.rank for row in packed_rows
    } == {"kept"}


def test_rejects_piece_longer_than_sequence(spark):
    with pytest.raises(ValueError, match="1 to 10"):
        pack_pieces(
            create_df(spark, [(1, 0, 11)], doc_id="int", piece="int", length="int"), 10
        )


def test_empty_table_returns_no_rows(spark, tmp_path):
    assert packing_plan(spark, write_corpus(tmp_path)).collect() == []
