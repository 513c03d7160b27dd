"""From raw documents to packed training sequences, in five stages.

Each stage is written as Parquet and read again by the next, so a lost executor costs only its
own tasks. Run it with `spark-submit corpus_pipeline.py TABLES DESTINATION`.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from wagewheel.llm.credentials import redact_secrets
from wagewheel.llm.decontamination import drop_contaminated
from wagewheel.llm.packing import pack_pieces
from wagewheel.llm.queries import SEQUENCE_TOKENS, checksummed_pieces, training_labels
from wagewheel.llm.ranking import drop_low_quality
from wagewheel.llm.simhash import drop_near_duplicates
from wagewheel.llm.tables import read_documents, read_table
from wagewheel.session import build_session
from wagewheel.sources.scratch import materialize, scratch_scope


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents using a classifier trained on the `labels` table."""
    return drop_low_quality(docs, training_labels(spark, sf_dir))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates with SimHash, keeping the document with the lowest ID per group."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word-level 10-gram with any item in the `benchmark` table."""
    return drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark"), window_words=10
    )


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and their associated credential parts without dropping any documents."""
    return redact_secrets(docs)


def pack_for_training(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return every document chunk with its token IDs and position in a packed sequence."""
    return pack_pieces(checksummed_pieces(docs), SEQUENCE_TOKENS)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", keep_uncontaminated),
    ("secret_scans", mask_secrets),
    ("best_fit_packing", pack_for_training),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, deleting each stage's output once the next is written."""
    docs = read_documents(spark, sf_dir)
    checkpoint = None
    for _, stage in STAGES:
        with scratch_scope(spark):
            previous, checkpoint = checkpoint, materialize(
                stage(spark, docs, sf_dir), lasting=True
            )
        if previous is not None:
            previous.release()
        docs = checkpoint.rows
    return docs


if __name__ == "__main__":
    parser = ArgumentParser(description=__doc__)
    parser.add_argument("tables", help="folder with documents, labels and benchmark")
    parser.add_argument("destination", help="new folder for the packed pieces")
    arguments = parser.parse_args()
    run(build_session("corpus pipeline"), arguments.tables).write.parquet(
        arguments.destination
    )
