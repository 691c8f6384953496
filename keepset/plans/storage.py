"""Checkpoint and materialize intermediate results so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from keepset.settings import overridden


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session without that setting gets a temporary folder instead.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="keepset-"))
    return configured_dir or sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Compute the rows once, write them to the checkpoint directory and truncate their lineage."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_with(rows: DataFrame, *aggregates: str) -> tuple[DataFrame, list]:
    """Run :func:`checkpoint` and evaluate SQL aggregates over the rows in the same pass.

    The values are exact even when tasks are retried, since they come from the final stage.
    """
    observation = Observation()
    sql_by_name = {f"figure_{i}": sql for i, sql in enumerate(aggregates)}
    metrics = (expr(sql).alias(name) for name, sql in sql_by_name.items())
    checkpointed = checkpoint(rows.observe(observation, *metrics))
    values = observation.get
    return checkpointed, [values[name] for name in sql_by_name]


def materialize(rows: DataFrame, prefix: str, *partition_by: str) -> DataFrame:
    """Write the rows as Parquet under the checkpoint directory and read them back.

    Unlike a checkpoint, the copy is compressed and supports column pruning.
    """
    path = new_scratch_path(rows.sparkSession, prefix)
    rows.write.parquet(path, partitionBy=list(partition_by) or None)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_with_count(
    rows: DataFrame, count_sql: str, prefix: str, *partition_by: str
) -> tuple[DataFrame, int]:
    """Run :func:`materialize` and evaluate ``count_sql`` over the rows in the same pass."""
    observation = Observation()
    materialized = materialize(
        rows.observe(observation, expr(count_sql).alias("n")), prefix, *partition_by
    )
    return materialized, observation.get["n"]


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Have Spark delete each query's shuffle files when it ends, not at garbage collection."""
    return overridden(
        spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for repeated scans and unpersist it on exit.

    A DataFrame that the caller has already persisted is left unchanged.
    """
    level = rows.storageLevel
    if level.useMemory or level.useDisk:
        yield rows
        return
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def ensure_min_partitions(rows: DataFrame) -> DataFrame:
    """Repartition to one partition per core if there are too few; otherwise return the input."""
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(n_cores)
        if 2 * rows.rdd.getNumPartitions() <= n_cores
        else rows
    )
