"""Size thresholds for choosing between small-input and distributed execution plans.

Each is read from the session config, so it can be tuned with ``--conf``. None affects results.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class ConfigLimit:
    key: str
    default: int

    def get(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Maximum measured size of the broadcast side of a join.
BROADCAST_BYTES = ConfigLimit("spark.keepset.broadcastBytes", 64 * 1024 * 1024)

# Maximum number of workload lines to match during the table scan instead of with a join.
MAX_BITMAP_LINES = ConfigLimit("spark.keepset.bitmapLines", 8192)

# Number of vectors per block in a tiled distance computation.
BLOCK_ROWS = ConfigLimit("spark.keepset.blockRows", 4096)

# Maximum number of rows to collect on one node, e.g. a top-k list, candidate set or draft plan.
MAX_COLLECT_ROWS = ConfigLimit("spark.keepset.gatherRows", 100_000)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count, which also serves as the user's hint of data size."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def overridden(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Override a Spark config for jobs run inside the ``with`` block and restore it on exit."""
    previous_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, previous_value)
