"""Incrementally update the evaluation summary as selection rows land in the results folder."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from keepset.operators.evaluation import grade
from keepset.plans.storage import checkpoint
from keepset.sources.keyed_table import KeyedTable
from keepset.sources.results import filter_selection_rows
from keepset.streaming.base import StreamJob


class StreamingEvaluationJob(StreamJob):
    """Maintains ``file, rows, imp_mean, diversity, imp_rprime`` using the cosine metric.

    A file's metrics are derived from a few running sums held in Spark's streaming state. Each
    batch upserts metrics only for the files that it affects.
    """

    def __init__(self, spark: SparkSession, folder: str, features: Sequence[str]):
        super().__init__(spark, folder)
        self._features = features
        self._summary = KeyedTable(spark, f"{folder}/summary", ["file"])

    def prepare(self, stream: DataFrame) -> DataFrame:
        metrics_df = grade(
            filter_selection_rows(stream, self._features),
            "file_name",
            self._features,
            "cosine",
        )
        return metrics_df.withColumnRenamed("file_name", "file").drop("n_incomplete")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        # Spark commits its state only if the batch is consumed, so materialize it even on a replay
        # whose metrics are already stored.
        self._summary.upsert(checkpoint(batch), batch_id)

    def result(self) -> DataFrame | None:
        return self._summary.read()
