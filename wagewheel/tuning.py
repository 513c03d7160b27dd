"""Size thresholds for choosing physical execution strategies. None of them affects results.

Each is a Spark config, so it can be passed to `spark-submit` or set on the session.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Limit:
    setting: str
    default: int

    def get(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.setting, str(self.default)))


# Skew threshold: a key with at most this many rows is never split across tasks.
HOT_KEY_ROWS = Limit("spark.wagewheel.hotKeyRows", 100_000)
# A feed run with more pages than this is traversed in blocks.
MAX_TRAVERSAL_LINKS = Limit("spark.wagewheel.walkLinks", 16_384)
# A table under this size is joined with a batch directly, without prefiltering.
SMALL_TABLE_BYTES = Limit("spark.wagewheel.smallTableBytes", 1024**3)
# Maximum number of ids, key hashes or blocks of 64 packed ids to broadcast to avoid a shuffle.
BROADCAST_KEYS = Limit("spark.wagewheel.broadcastKeys", 2_000_000)


def get_parallelism(spark: SparkSession) -> int:
    """Return the number of tasks this session uses for a large stage."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)
