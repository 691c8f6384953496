"""Point-in-time popularity: each query is matched against the table as of the time it ran.

Each row is a series of versions with validity intervals (SCD Type 2). A version's hit count is the
difference between the cumulative counts at the end and start of its interval, which avoids
shuffling individual hits.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from keepset.functions.text import finite_or_null, quoted
from keepset.operators.alternatives import repeated_lines, build_signed_terms
from keepset.operators.matching import match, with_condition
from keepset.operators.timeline import count_prior_events
from keepset.plans.joins import adaptive_join
from keepset.plans.ranking import with_rank
from keepset.plans.storage import (
    checkpoint,
    ensure_min_partitions,
    materialize_with_count,
)
from keepset.schema import feature_columns, query_columns
from keepset.settings import overridden

# Timestamps are in microseconds. These sentinels mark an unbounded interval start and end.
_ALWAYS = f"{-(2**63)}L"
_FOREVER = f"{2**63 - 1}L"


def popularity_over_time(
    table: DataFrame, changes: DataFrame, query_lines: DataFrame
) -> DataFrame:
    """Return ``row_id, pop, present`` for all rows in the table or changes, including deleted ones.

    A query's timestamp is the earliest ``issued_at`` of its valid ``query_lines``; queries without
    one are ignored. Each query sees a row's latest change at or before that time, ordered by
    ``changed_at`` and ``change_id``. ``present`` is whether the row exists after all changes.
    """
    events, n_events, long_queries = _build_timestamped_terms(
        query_lines, query_columns(table)
    )
    versions, n_boundaries = _materialize_versions(row_versions(table, changes))
    existing = versions.filter("_span.exists")
    deleted = versions.filter("NOT _span.exists OR _span.exists IS NULL")
    counts = count_prior_events(
        _get_version_boundaries(existing),
        events,
        n_events + n_boundaries,
        carried=["_latest"],
    )
    return _sum_popularity_by_row(
        deleted.selectExpr(
            "row_id", f"_span.exists AND _span.until = {_FOREVER} AS present"
        ),
        counts.withColumnRenamed("_latest", "present"),
        _count_long_queries(
            ensure_min_partitions(existing.drop("_change")), long_queries
        ),
    )


def _materialize_versions(versions: DataFrame) -> tuple[DataFrame, int]:
    """Materialize the versions and count the finite interval boundaries of non-deleted ones.

    The output is partitioned by ``_change``, so versions that start or end with a change can be
    read separately.
    """
    boundary_checks = [f"NOT _span.since <=> {_ALWAYS}", f"_span.until != {_FOREVER}"]
    flagged = versions.withColumn("_change", expr(" OR ".join(boundary_checks)))
    count_sql = " + ".join(
        f"count_if(_span.exists AND {check})" for check in boundary_checks
    )
    # Allowing more concurrent writers than output partitions lets tasks skip the sort on write.
    with overridden(
        versions.sparkSession, "spark.sql.maxConcurrentOutputFileWriters", "3"
    ):
        return materialize_with_count(flagged, count_sql, "row-versions", "_change")


def _get_version_boundaries(versions: DataFrame) -> DataFrame:
    """Return a row for each version's start, if bounded (``_weight`` -1), and end (``_weight`` 1)."""
    versions = versions.withColumn("_latest", expr(f"_span.until = {_FOREVER}"))
    boundaries_sql = f"stack(2, _span.since, -1, nullif(_span.until, {_FOREVER}), 1) AS (_now, _weight)"
    changed = ensure_min_partitions(versions.filter("_change")).selectExpr(
        "*", boundaries_sql
    )
    unchanged = ensure_min_partitions(versions.filter("NOT _change"))
    return (
        changed.filter(f"NOT _now <=> {_ALWAYS}")
        .unionByName(unchanged.selectExpr("*", "bigint(NULL) AS _now", "1 AS _weight"))
        .drop("_span", "_change")
    )


def _build_timestamped_terms(
    query_lines: DataFrame, columns: Sequence[str]
) -> tuple[DataFrame, int, DataFrame]:
    """Return signed terms (``time, sign, condition``), their count, and timestamped long queries."""
    query_lines = query_lines.selectExpr(
        "q_id", "conds", "unix_micros(issued_at) AS time"
    )
    repeated = checkpoint(repeated_lines(query_lines))
    query_times = repeated.groupBy("q_id").agg(expr("min(time) AS time")).dropna()
    timestamped = checkpoint(
        adaptive_join(repeated.select("q_id", "conds"), query_times, ["q_id"])
    )
    multi_line = checkpoint(build_signed_terms(timestamped, columns, ["time"]).several)

    # Get single-line queries by subtracting multi-line ones from all lines, to avoid joining the log.
    all_lines = query_lines.selectExpr("time", "conds", "1L AS sign")
    single_line = all_lines.union(repeated.selectExpr("time", "conds", "-1L")).filter(
        "time IS NOT NULL"
    )
    terms = (
        with_condition(single_line, columns)
        .drop("conds")
        .unionByName(multi_line.dropna().drop("q_id"))
    )
    return *materialize_with_count(terms, "count(*)", "dated-terms"), multi_line.filter(
        "sign IS NULL"
    )


def row_versions(table: DataFrame, changes: DataFrame) -> DataFrame:
    """Return every version of every row, with a ``_span`` struct of ``since, until, exists``.

    Each version ends where the row's next change begins. That change is found through a global
    ranking, so a row's changes never have to be collected into one group.
    """
    feature_cols = [quoted(name) for name in feature_columns(table)]
    change_records = changes.selectExpr(
        "row_id",
        *(f"{finite_or_null(f'double({col})')} AS {col}" for col in feature_cols),
        "struct(unix_micros(changed_at) AS since, change_id, op != 'delete' AS exists) AS _change",
    )
    ranked = with_rank(change_records.distinct(), ["row_id", "_change"], "_rank")
    next_changes = ranked.selectExpr(
        "row_id", "_rank - 1 AS _rank", "_change.since AS _until"
    )
    first_changes = change_records.groupBy("row_id").agg(
        expr("min(_change.since) AS _until")
    )

    def with_span(df: DataFrame, since: str, exists: str) -> DataFrame:
        span = f"{since} AS since, coalesce(_until, {_FOREVER}) AS until, {exists} AS exists"
        return df.selectExpr("row_id", *feature_cols, f"struct({span}) AS _span")

    initial_versions = with_span(
        adaptive_join(table, first_changes, ["row_id"], "left"), _ALWAYS, "true"
    )
    later_versions = ranked.join(next_changes, ["row_id", "_rank"], "left")
    return initial_versions.unionByName(
        with_span(later_versions, "_change.since", "_change.exists")
    )


def _count_long_queries(versions: DataFrame, long_queries: DataFrame) -> DataFrame:
    """Enumerate the hits of the rare queries with too many alternatives for signed terms."""
    hits = match(
        versions, long_queries.selectExpr("struct(q_id, time) AS _query", "condition")
    )
    hits_in_span = hits.filter(
        "_query.time >= _span.since AND _query.time < _span.until"
    )
    return (
        hits_in_span.select("row_id", "_query")
        .distinct()
        .selectExpr("row_id", "1L AS pop")
    )


def _sum_popularity_by_row(df: DataFrame, *count_dfs: DataFrame) -> DataFrame:
    for count_df in count_dfs:
        df = df.unionByName(count_df, allowMissingColumns=True)
    return df.groupBy("row_id").agg(
        expr("coalesce(sum(pop), 0) AS pop"), expr("any(present) AS present")
    )
