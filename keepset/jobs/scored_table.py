"""A persisted table with popularity scores, maintained incrementally from CDC events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from keepset.functions.text import finite_or_null, quoted
from keepset.operators.popularity import score
from keepset.plans.joins import adaptive_join
from keepset.sources.keyed_table import KeyedTable

# CDC metadata columns. All other columns of a change, except row_id, hold the new feature values.
_CHANGE_COLUMNS = ("change_id", "changed_at", "op")


def _get_latest_records(rows: DataFrame) -> DataFrame:
    """Return the row with the highest ``_change`` per id. Initial rows have null and rank last."""
    value_cols = [
        quoted(name) for name in rows.columns if name not in ("row_id", "_change")
    ]
    latest = rows.groupBy("row_id").agg(
        F.max(struct("_change", *value_cols)).alias("_latest")
    )
    return latest.select("row_id", "_latest.*").select(*map(quoted, rows.columns))


class ScoredTable:
    """A scored table that tolerates out-of-order changes.

    Each row stores the change that produced it, and deleted rows are kept as tombstones. A late or
    duplicate change therefore cannot overwrite a newer one or restore a deleted row.
    """

    def __init__(self, spark: SparkSession, path: str, workload: DataFrame):
        self._workload = workload
        self._stored = KeyedTable(spark, path, ["row_id"], _get_latest_records)

    def initialize(self, table: DataFrame) -> None:
        """Score and store the initial snapshot. Does nothing if already initialized."""
        if self._stored.latest_version() < 0:
            null_change = "CAST(NULL AS STRUCT<changed_at: TIMESTAMP, change_id: BIGINT, op: STRING>)"
            scored = score(table, self._workload).selectExpr(
                "*", f"{null_change} AS _change"
            )
            self._stored.upsert(scored, version=0)

    def merge(self, changes: DataFrame) -> None:
        """Upsert ``change_id, row_id, op, changed_at`` plus features, rescoring only those rows."""
        feature_cols = [
            quoted(c) for c in changes.columns if c not in ("row_id", *_CHANGE_COLUMNS)
        ]
        latest = _get_latest_records(
            changes.selectExpr(
                "row_id",
                *(
                    f"{finite_or_null(f'double({col})')} AS {col}"
                    for col in feature_cols
                ),
                "struct(changed_at, change_id, op) AS _change",
            )
        )
        self._stored.upsert(
            score(latest, self._workload), self._stored.latest_version() + 1
        )

    def rows(self) -> DataFrame:
        """Return the current rows with ``pop`` and a ``changed`` flag for rows from a change."""
        return _drop_tombstones(self._stored.read())

    def changed_rows(self, ids: DataFrame) -> DataFrame:
        """Like :meth:`rows`, for the given ids that have changed. Skips the initial snapshot."""
        changes = self._stored.read_unmerged(since=1).filter(
            "_change.change_id IS NOT NULL"
        )
        return _drop_tombstones(
            _get_latest_records(adaptive_join(changes, ids, ["row_id"], "left_semi"))
        )


def _drop_tombstones(rows: DataFrame) -> DataFrame:
    active_rows = rows.filter("_change IS NULL OR _change.op != 'delete'")
    return active_rows.selectExpr("*", "_change IS NOT NULL AS changed").drop("_change")
