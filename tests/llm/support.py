"""Helpers for building and checking small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Iterable
from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

# Intermediate column names that could collide with input columns.
CLASHING_NAMES = (
    "row text_hash rank block digest fingerprint features score parts findings counts n_words "
    "length ids salt listed_id normal row_id is_first a.b"
).split()


def random_words(count: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    letters = "abdeéghiklmnoprstuß"
    return ["".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(count)]


def random_text(word_count: int, seed: int) -> str:
    return " ".join(random_words(word_count, seed))


def edge_case_documents() -> list[tuple]:
    """Return null, empty and very long texts, duplicate rows, a duplicate ID and a null ID."""
    duplicate_row = (904, random_text(80, 904))
    return [
        (900, None),
        (901, ""),
        (902, " \t\n\x0b\x0c\r"),
        (903, random_text(60_000, 903)),
        duplicate_row,
        duplicate_row,
        (905, random_text(70, 905)),
        (905, random_text(70, 906)),
        (None, random_text(70, 907)),
        (-(2**63), "😀 İ \x00\u2028 É"),
    ]


def table(columns: dict[str, pa.DataType], rows: Iterable[tuple]) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(columns, row)) for row in rows], pa.schema(columns)
    )


def documents_table(rows: Iterable[tuple]) -> pa.Table:
    docs = table({"doc_id": pa.int64(), "text": pa.string()}, rows)
    for name in CLASHING_NAMES:
        docs = docs.append_column(name, pa.array([name] * len(docs), pa.string()))
    return docs


def create_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(documents_table(rows))


def write_corpus(
    corpus_dir: Path, docs: Iterable[tuple] = (), **extra_tables: pa.Table
) -> str:
    for name, arrow_table in {
        "documents": documents_table(docs),
        **extra_tables,
    }.items():
        pq.write_table(arrow_table, corpus_dir / f"{name}.parquet")
    return str(corpus_dir)


def read_sample_rows(data_dir: Path, table_name: str, *columns: str) -> list[tuple]:
    arrow_table = pq.read_table(
        data_dir / "sf0.01" / f"{table_name}.parquet", columns=list(columns)
    )
    return [tuple(row.values()) for row in arrow_table.to_pylist()]


def digest(value: str | bytes) -> str:
    return sha256(value.encode() if isinstance(value, str) else value).hexdigest()


def assert_rows_equal(actual: DataFrame, expected: Iterable[tuple]) -> None:
    actual_counts = Counter(map(tuple, actual.collect()))
    expected_counts = Counter(expected)
    extra, missing = (
        str(list(rows)[:3])[:600]
        for rows in (actual_counts - expected_counts, expected_counts - actual_counts)
    )
    assert (extra, missing) == ("[]", "[]")


def assert_native_plan(df: DataFrame) -> None:
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert [
        node for node in ("Python", "Pandas", "Arrow", "ExistingRDD") if node in plan
    ] == []
