"""Pack document pieces into as few training sequences as possible without splitting them."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagewheel.llm.documents import row_as_struct
from wagewheel.llm.linear_grouping import Layout, find_best_layouts
from wagewheel.llm.tables import create_literal_df
from wagewheel.operators.grouping import summarise
from wagewheel.sources.scratch import materialize
from wagewheel.tuning import get_parallelism

_SLOT_SCHEMA = "length long, first_rank long, end_rank long, copies long, first_sequence long, start long"


def pack_pieces(
    pieces: DataFrame,
    capacity: int = 2048,
    *,
    groups: int = 512,
    small_shares: Sequence[float] = (1 / 3, 1 / 16),
) -> DataFrame:
    """Add `sequence_id` and `offset` to pieces with `doc_id`, `piece` and `length` columns.

    Sequences are numbered from 0, filled from offset 0 without gaps, and hold at most
    `capacity` tokens. Packing is planned globally from the length histogram; see
    `find_best_layouts` for `groups` and `small_shares`. Every row is assigned, including
    duplicates. Existing `sequence_id` and `offset` columns are overwritten and all others are
    preserved. Raises ValueError if any length is outside 1 to `capacity`.
    """
    spark = pieces.sparkSession
    pieces = pieces.drop("sequence_id", "offset")
    num_salts = 4 * get_parallelism(spark)
    salted = materialize(
        pieces.select(
            row_as_struct(pieces).alias("row"),
            F.expr("coalesce(CAST(length AS BIGINT), 0) AS length"),
            F.expr(f"pmod(xxhash64(doc_id, piece), {num_salts}) AS salt"),
        )
    ).rows
    bucket_counts = summarise(salted, ["length", "salt"], pieces="count(*)")
    histogram = dict(summarise(salted, ["length"], pieces="count(*)").collect())
    layouts = find_best_layouts(
        histogram, capacity, groups=groups, small_shares=small_shares
    )
    # Safe to broadcast: a plan has only a few layouts per length, regardless of the row count.
    slots = create_literal_df(spark, _iter_slots(layouts), _SLOT_SCHEMA)

    # Pieces of equal length are interchangeable, so rank them per salt bucket and add an offset.
    rank_offsets = bucket_counts.selectExpr(
        "length",
        "salt",
        "sum(pieces) OVER (PARTITION BY length ORDER BY salt) - pieces AS before",
    )
    row_number_expr = (
        "row_number() OVER (PARTITION BY length, salt ORDER BY row.doc_id, row.piece)"
    )
    return (
        salted.selectExpr("*", f"{row_number_expr} AS number")
        .join(rank_offsets, ["length", "salt"])
        .selectExpr("row", "length", "before + number - 1 AS rank")
        .join(F.broadcast(slots), "length")
        .where("rank >= first_rank AND rank < end_rank")
        .selectExpr(
            "row.*",
            "first_sequence + (rank - first_rank) DIV copies AS sequence_id",
            "start + (rank - first_rank) % copies * length AS offset",
        )
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with concatenated `ids` and per-piece `doc_ids` and `offsets`."""
    pieces_expr = "sort_array(collect_list(struct(offset, doc_id, ids)))"
    return summarise(packed, ["sequence_id"], pieces=pieces_expr).selectExpr(
        "sequence_id",
        "aggregate(pieces.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
        "pieces.doc_id AS doc_ids",
        "pieces.offset AS offsets",
    )


def _iter_slots(layouts: list[Layout]) -> Iterator[tuple[int, ...]]:
    """Yield one row per layout and length, mapping a range of ranks to sequences and offsets."""
    next_rank: Counter = Counter()
    first_sequence = 0
    for layout in layouts:
        offset = 0
        for length, copies in Counter(layout.lengths).items():
            end_rank = next_rank[length] + copies * layout.sequences
            yield length, next_rank[length], end_rank, copies, first_sequence, offset
            next_rank[length] = end_rank
            offset += copies * length
        first_sequence += layout.sequences
