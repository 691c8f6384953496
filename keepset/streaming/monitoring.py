"""Monitor live queries: the hit rate of the selected rows, and the most frequent clauses."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, expr

from keepset.functions.clauses import parse_typed_clauses
from keepset.functions.periods import utc_day, utc_hour
from keepset.operators.answers import with_answered_flag
from keepset.operators.workload import filter_valid_lines
from keepset.plans.ranking import top_per_group
from keepset.plans.storage import checkpoint, ensure_min_partitions
from keepset.schema import query_columns
from keepset.sources.keyed_table import KeyedTable
from keepset.streaming.base import StreamJob


def _filter_timestamped_lines(batch: DataFrame, columns: Sequence[str]) -> DataFrame:
    return filter_valid_lines(batch.filter("issued_at IS NOT NULL"), columns)


def _merge_answered_flags(rows: DataFrame) -> DataFrame:
    return rows.groupBy("hour", "q_id").agg(expr("any(answered) AS answered"))


class HitRateJob(StreamJob):
    """Maintains ``hour_start, n_queries, n_answered, hit_rate`` per UTC hour of ``issued_at``.

    Each batch recomputes only the range of hours that it spans, which also accounts for late data.
    """

    def __init__(self, kept: DataFrame, folder: str):
        super().__init__(kept.sparkSession, folder)
        self._kept = checkpoint(kept)
        query_key = ["hour", "q_id"]
        self._queries = KeyedTable(
            self.spark, f"{folder}/queries", query_key, _merge_answered_flags
        )
        self._hours = KeyedTable(self.spark, f"{folder}/hours", ["hour_start"])

    def process(self, batch: DataFrame, batch_id: int) -> None:
        hour_expr = f"unix_seconds({utc_hour('issued_at')}) AS hour"
        timestamped_df = _filter_timestamped_lines(batch, query_columns(self._kept))
        lines_df = checkpoint(timestamped_df.selectExpr(hour_expr, "q_id", "conds"))
        self._queries.upsert(
            _merge_answered_flags(with_answered_flag(lines_df, self._kept)), batch_id
        )

        min_hour, max_hour = lines_df.selectExpr("min(hour)", "max(hour)").collect()[0]
        hourly_metrics_df = (
            self._queries.read()
            .filter(col("hour").between(min_hour, max_hour))
            .groupBy(expr("timestamp_seconds(hour) AS hour_start"))
            .agg(
                expr("count(*) AS n_queries"), expr("count_if(answered) AS n_answered")
            )
            .selectExpr("*", "n_answered / n_queries AS hit_rate")
        )
        self._hours.upsert(hourly_metrics_df, batch_id)

    def result(self) -> DataFrame | None:
        return self._hours.read()


class ClauseDemandJob(StreamJob):
    """Maintains the top clauses by query count: ``window_start, rank, attr, value, n_queries``.

    A sliding window of ``days`` days starts at every UTC midnight. Clause usage is stored per day
    rather than per window, and only the windows that a batch may have affected are re-ranked.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        columns: Sequence[str],
        days: int = 7,
        top_n: int = 10,
    ):
        super().__init__(spark, folder)
        self._columns = columns
        self._reach = days - 1
        self._top = top_n
        usage_key = ["day", "attr", "value", "q_id"]
        self._uses = KeyedTable(spark, f"{folder}/uses", usage_key, DataFrame.distinct)
        self._ranking = KeyedTable(spark, f"{folder}/ranking", ["window_start", "rank"])

    def process(self, batch: DataFrame, batch_id: int) -> None:
        day_expr = f"unix_date({utc_day('issued_at')})"
        lines_df = ensure_min_partitions(
            _filter_timestamped_lines(batch, self._columns)
        )
        usage_df = lines_df.selectExpr(
            f"{day_expr} AS day", f"inline({parse_typed_clauses('conds')})", "q_id"
        )
        self._uses.upsert(usage_df.distinct(), batch_id)

        day_range = batch.selectExpr(f"min({day_expr})", f"max({day_expr})").collect()[
            0
        ]
        min_day, max_day = (day or 0 for day in day_range)
        self._ranking.upsert(
            self._rank_windows(min_day - self._reach, max_day), batch_id
        )

    def _rank_windows(self, first_start: int, last_start: int) -> DataFrame:
        usage_df = self._uses.read().filter(
            f"day BETWEEN {first_start} AND {last_start + self._reach}"
        )
        # Count a query once per clause and window: each occurrence counts only in the windows that
        # contain it but not the previous occurrence from the same query.
        previous_day_expr = (
            "lag(day) OVER (PARTITION BY attr, value, q_id ORDER BY day)"
        )
        counts_df = (
            usage_df.selectExpr(
                "*", f"greatest({previous_day_expr} + 1, day - {self._reach}) AS since"
            )
            .groupBy("attr", "value", "since", "day")
            .count()
            .selectExpr("*", "explode(sequence(since, day)) AS start")
            .filter(f"start BETWEEN {first_start} AND {last_start}")
            .groupBy(
                expr("date_from_unix_date(start) AS window_start"), "attr", "value"
            )
            .agg(expr("sum(count) AS n_queries"))
        )
        sort_order = [desc("n_queries"), "attr", "value"]
        ranked_df = top_per_group(counts_df, ["window_start"], sort_order, self._top)
        return ranked_df.select("window_start", "rank", "attr", "value", "n_queries")

    def result(self) -> DataFrame | None:
        return self._ranking.read()
