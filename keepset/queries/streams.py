"""Run streaming jobs on all available input. Reuse the same ``output`` to resume a job."""

from pyspark.sql import DataFrame, SparkSession

from keepset.operators.selection import select_popular
from keepset.plans.storage import new_scratch_path
from keepset.queries import BUDGET
from keepset.sources.catalog import FEATURES, QUERY_COLUMNS, Catalog
from keepset.streaming.evaluation import StreamingEvaluationJob
from keepset.streaming.ingest import QueryIngestJob
from keepset.streaming.monitoring import ClauseDemandJob, HitRateJob
from keepset.streaming.selection import CdcSelectionJob, TopPopularJob


def stream_query_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest the query log stream and return the validated, deduplicated workload."""
    job = QueryIngestJob(
        spark, output or new_scratch_path(spark, "ingest"), QUERY_COLUMNS
    )
    return job.catch_up(Catalog(spark, data_dir).read_stream("query_log"))


def stream_top_popular(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the Method 1 selection for all queries received so far."""
    catalog = Catalog(spark, data_dir)
    job = TopPopularJob(
        catalog.table(), output or new_scratch_path(spark, "top-popular"), BUDGET
    )
    return job.catch_up(catalog.read_stream("query_log"))


def stream_hit_rate(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the hourly fraction of streamed queries answered by the static Method 1 selection."""
    catalog = Catalog(spark, data_dir)
    selected_df = select_popular(catalog.scored_table(), BUDGET)
    job = HitRateJob(selected_df, output or new_scratch_path(spark, "hit-rate"))
    return job.catch_up(catalog.read_stream("query_log"))


def stream_clause_demand(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the ten most queried attribute-value pairs per seven-day sliding window."""
    job = ClauseDemandJob(
        spark, output or new_scratch_path(spark, "clause-demand"), QUERY_COLUMNS
    )
    return job.catch_up(Catalog(spark, data_dir).read_stream("query_log"))


def stream_selection_under_changes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the Method 1 selection after applying all CDC inserts, updates and deletes so far."""
    catalog = Catalog(spark, data_dir)
    output_path = output or new_scratch_path(spark, "changing-selection")
    job = CdcSelectionJob(
        catalog.table(), catalog.read("workload"), output_path, BUDGET
    )
    return job.catch_up(catalog.read_stream("row_changes"))


def stream_evaluate_selections(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Evaluate each selection file by cosine distance, using all rows received so far."""
    job = StreamingEvaluationJob(
        spark, output or new_scratch_path(spark, "live-evaluation"), FEATURES
    )
    return job.catch_up(Catalog(spark, data_dir).read_stream("selection_rows"))
