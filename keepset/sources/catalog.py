"""Catalog of the standard data directory: named Parquet tables with explicit schemas."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from keepset.operators.features import normalize_table
from keepset.operators.popularity import score, with_popularity
from keepset.operators.workload import filter_valid_lines
from keepset.schema import generate_feature_names
from keepset.sources.results import filter_selection_rows
from keepset.sources.tables import normalize_workload

FEATURES = generate_feature_names(6)
QUERY_COLUMNS = ["row_id", *FEATURES]
WIDE_FEATURES = generate_feature_names(32, first=0)
EMBEDDING_DIM = 64

_FEATURES_DDL = ", ".join(f"{name} double" for name in FEATURES)
SCHEMAS = {
    "feature_rows": f"row_id bigint, {_FEATURES_DDL}",
    "workload": "q_id bigint, conds string",
    "query_log": "q_id bigint, conds string, app string, issued_at timestamp, logged_at timestamp",
    "table_lines": "file_name string, line_no bigint, line_text string",
    "wide_rows": f"row_id bigint, {', '.join(f'{name} int' for name in WIDE_FEATURES)}",
    "wide_workload": "query_id bigint, conditions string",
    "selection_rows": f"file_name string, row_id bigint, {_FEATURES_DDL}, pop bigint, importance double",
    "row_changes": f"change_id bigint, row_id bigint, op string, {_FEATURES_DDL}, changed_at timestamp",
    "run_log": "line_text string",
    "run_requests": (
        "request_id bigint, method_no int, threshold int, distance string, standardize boolean"
    ),
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}

# Process a backlog in micro-batches of about this size, so an interruption loses little work.
_BYTES_PER_BATCH = 32 * 1024**3


@dataclass(frozen=True)
class Catalog:
    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder.rstrip('/')}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    def read_stream(self, name: str) -> DataFrame:
        """Read the table as a file stream. The glob braces also allow a single-file path."""
        reader = self.spark.readStream.schema(SCHEMAS[name])
        reader = reader.option("maxBytesPerTrigger", _BYTES_PER_BATCH)
        return reader.parquet(self.path("{" + name + "}"))

    def table(self) -> DataFrame:
        """Return the normalized feature table to select from."""
        return normalize_table(self.read("feature_rows"))

    def workload_lines(self) -> DataFrame:
        """Return the valid lines of the static workload."""
        return filter_valid_lines(self.read("workload"), QUERY_COLUMNS)

    def log_lines(self) -> DataFrame:
        """Return the valid lines of the query log."""
        return filter_valid_lines(self.read("query_log"), QUERY_COLUMNS)

    def scored_table(self) -> DataFrame:
        """Return the feature table with popularity computed from the static workload."""
        return score(self.table(), self.read("workload"))

    def log_scored_table(self) -> DataFrame:
        """Return the feature table with popularity computed from the full query log."""
        return with_popularity(self.table(), self.log_lines(), QUERY_COLUMNS)

    def scored_wide_table(self) -> DataFrame:
        """Return the 32-feature table with popularity computed from ``wide_workload``."""
        return score(
            normalize_table(self.read("wide_rows")),
            normalize_workload(self.read("wide_workload")),
        )

    def selections(self) -> DataFrame:
        """Return the rows of the stored selection files."""
        return filter_selection_rows(self.read("selection_rows"), FEATURES)
