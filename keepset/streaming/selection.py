"""Incrementally update the Method 1 selection as queries arrive or rows change."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, expr, lit

from keepset.jobs.scored_table import ScoredTable
from keepset.operators.popularity import compute_popularity_delta, with_popularity
from keepset.operators.selection import popularity_order
from keepset.operators.workload import filter_valid_lines
from keepset.plans.joins import adaptive_join
from keepset.plans.ranking import ranked_top_rows, top_rows
from keepset.plans.storage import checkpoint, checkpoint_with
from keepset.schema import validate_budget, query_columns
from keepset.sources.keyed_table import KeyedTable
from keepset.streaming.base import StreamJob

_RESERVE_FACTOR = 4


class _PublishingJob(StreamJob):
    """Atomically publishes the selection as ``rank, row_id, pop`` after each batch."""

    def __init__(self, spark: SparkSession, folder: str, budget: int):
        super().__init__(spark, folder)
        validate_budget(budget)
        self._budget = budget
        self._selection = KeyedTable(
            spark, f"{folder}/selection", ["rank"], DataFrame.distinct
        )

    def _publish(self, scored_df: DataFrame, batch_id: int) -> None:
        selected_df = ranked_top_rows(
            scored_df.select("row_id", "pop"), popularity_order(), self._budget
        )
        self._selection.replace(selected_df.select("rank", "row_id", "pop"), batch_id)

    def result(self) -> DataFrame | None:
        return self._selection.read()


def _sum_popularity(rows: DataFrame) -> DataFrame:
    return rows.groupBy("row_id").agg(expr("sum(pop) AS pop"))


class TopPopularJob(_PublishingJob):
    """Maintains the selection from a static table over all queries received so far.

    Batches are matched incrementally. Stored lines are loaded only for query ids that reappear in
    the batch, and the popularity delta from the new lines is computed in one scan. Lines are stored
    sorted by ``q_id``, so data skipping prunes those outside a batch's id range. A batch that
    contains only redelivered lines does not scan the table.
    """

    def __init__(self, table: DataFrame, folder: str, budget: int):
        super().__init__(table.sparkSession, folder, budget)
        self._table = table
        self._columns = query_columns(table)
        line_key = ["q_id", "conds"]
        self._lines = KeyedTable(
            self.spark, f"{folder}/lines", line_key, DataFrame.distinct
        )
        self._pops = KeyedTable(
            self.spark, f"{folder}/popularity", ["row_id"], _sum_popularity
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        incoming_df = (
            filter_valid_lines(batch, self._columns).select("q_id", "conds").distinct()
        )
        incoming_df, (min_id, max_id) = checkpoint_with(
            incoming_df, "min(q_id)", "max(q_id)"
        )
        stored_df = self._lines.read_unmerged(before=batch_id)
        if stored_df is None:
            new_df = incoming_df
            delta_df = with_popularity(self._table, new_df, self._columns).select(
                "row_id", "pop"
            )
        else:
            in_range_df = stored_df.filter(
                col("q_id").between(lit(min_id), lit(max_id))
            )
            existing_df = checkpoint(
                adaptive_join(
                    in_range_df, incoming_df.select("q_id"), ["q_id"], "left_semi"
                )
            )
            new_df, (n_new,) = checkpoint_with(
                incoming_df.subtract(existing_df), "count(*)"
            )
            if n_new == 0:
                return
            delta_df = compute_popularity_delta(
                self._table, existing_df, existing_df.union(new_df)
            ).filter("pop > 0")
        self._lines.upsert(new_df.sortWithinPartitions("q_id"), batch_id)
        self._pops.upsert(delta_df, batch_id)
        self._publish(self._pops.read(), batch_id)


class CdcSelectionJob(_PublishingJob):
    """Maintains the selection for a static workload as rows are inserted, updated and deleted.

    Alongside the full scored table, the job stores a *reserve*: a buffer of the top-ranked rows, up
    to a few times the budget. Each batch updates the reserve from its changed rows. The full table
    is re-ranked only when the reserve shrinks below the budget, so the selection is always exact.
    """

    def __init__(self, table: DataFrame, workload: DataFrame, folder: str, budget: int):
        super().__init__(table.sparkSession, folder, budget)
        self._table = table
        self._scored = ScoredTable(self.spark, f"{folder}/table", workload)
        self._reserve = KeyedTable(self.spark, f"{folder}/reserve", ["row_id"])

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self._scored.initialize(self._table)
        self._scored.merge(batch)
        reserve_df = self._reserve.read(before=batch_id)
        candidates_df = (
            self._updated(reserve_df, batch) if reserve_df is not None else None
        )
        if candidates_df is None:
            candidates_df = self._scored.rows().select("row_id", "pop")
        reserve_size = _RESERVE_FACTOR * self._budget
        self._reserve.replace(
            top_rows(candidates_df, popularity_order(), reserve_size), batch_id
        )
        self._publish(self._reserve.read(), batch_id)

    def _updated(self, reserve_df: DataFrame, batch: DataFrame) -> DataFrame | None:
        """Return all rows that now rank at or above the reserve's previous last row.

        Returns None if the reserve is empty or fewer rows than the budget qualify.
        """
        cutoff = reserve_df.orderBy("pop", desc("row_id")).first()
        if cutoff is None:
            return None
        changed_ids_df = batch.select("row_id").distinct()
        pop, row_id = col("pop"), col("row_id")
        meets_cutoff = (pop > cutoff["pop"]) | (
            (pop == cutoff["pop"]) & (row_id <= cutoff.row_id)
        )
        changed_df = (
            self._scored.changed_rows(changed_ids_df)
            .filter(meets_cutoff)
            .select("row_id", "pop")
        )
        updated_df = reserve_df.join(changed_ids_df, "row_id", "left_anti").unionByName(
            changed_df
        )
        updated_df, (n_rows,) = checkpoint_with(updated_df, "count(*)")
        return updated_df if n_rows >= self._budget else None
