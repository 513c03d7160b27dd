"""Helpers for reading and creating text corpus tables."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from wagewheel.operators.spreading import repartition_if_needed


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, repartitioning across all cores if it is a single small file."""
    return repartition_if_needed(read_table(spark, data_dir, "documents"), "doc_id")


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame inlined in the query plan, so reading it needs no Python worker."""
    columns = StructType.fromDDL(schema).names
    records = F.lit(json.dumps([dict(zip(columns, row, strict=True)) for row in rows]))
    one_row = spark.range(0, 1, numPartitions=1)
    return one_row.select(
        F.inline(F.from_json(records, ArrayType(StructType.fromDDL(schema))))
    )
