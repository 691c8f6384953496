"""Ingest a streaming query log into a validated, deduplicated workload table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from keepset.operators.workload import find_invalid_lines, filter_valid_lines
from keepset.sources.keyed_table import KeyedTable
from keepset.sources.sinks import write_table
from keepset.streaming.base import StreamJob


def _merge_deliveries(rows: DataFrame) -> DataFrame:
    return rows.groupBy("q_id", "conds").agg(
        expr("min(first_logged_at) AS first_logged_at"),
        expr("sum(n_deliveries) AS n_deliveries"),
    )


class QueryIngestJob(StreamJob):
    """Maintains ``q_id, conds, first_logged_at, n_deliveries`` for each distinct valid line.

    Invalid lines are quarantined with their rejection reasons, in one folder per batch.
    """

    def __init__(self, spark: SparkSession, folder: str, columns: Sequence[str]):
        super().__init__(spark, folder)
        self._columns = columns
        self._workload = KeyedTable(
            spark, f"{folder}/workload", ["q_id", "conds"], _merge_deliveries
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        quarantine_path = f"{self.folder}/quarantine/batch={batch_id}"
        write_table(find_invalid_lines(batch, self._columns), quarantine_path)
        deliveries_df = filter_valid_lines(batch, self._columns).selectExpr(
            "q_id", "conds", "logged_at AS first_logged_at", "1L AS n_deliveries"
        )
        self._workload.upsert(_merge_deliveries(deliveries_df), batch_id)

    def result(self) -> DataFrame | None:
        return self._workload.read()
