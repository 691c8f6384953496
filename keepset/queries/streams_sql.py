"""DuckDB reference queries for the final results of the :mod:`keepset.queries.streams` jobs."""

from keepset.queries.common_sql import (
    COSINE_DISTANCE,
    ISSUED_AT_UTC,
    KEPT_CTE,
    LOG_SCORED_CTES,
    MERGED_SCORED_CTES,
    SCORED_CTES,
    STORED_SELECTIONS_CTE,
    graded,
    parse_workload_ctes,
    scored,
)

STORED_WORKLOAD = f"""
WITH {parse_workload_ctes("query_log")}
SELECT q_id, coalesce(conds, '') AS conds,
    make_timestamp(epoch_us(min(logged_at))) AS first_logged_at, count(*) AS n_deliveries
FROM lines GROUP BY ALL
"""

MOST_POPULAR_IN_LOG = (
    f"WITH {LOG_SCORED_CTES}, {KEPT_CTE} SELECT rank, row_id, pop FROM kept"
)

MOST_POPULAR_AFTER_CHANGES = (
    f"WITH {MERGED_SCORED_CTES}, {KEPT_CTE} SELECT rank, row_id, pop FROM kept"
)

HOURLY_HIT_RATE = f"""
WITH standing AS MATERIALIZED (WITH {SCORED_CTES}, {KEPT_CTE} SELECT * EXCLUDE (vector, pop) FROM kept),
{scored("standing", "query_log")}
SELECT date_trunc('hour', {ISSUED_AT_UTC}) AS hour_start, count(DISTINCT q_id) AS n_queries,
    count(DISTINCT q_id) FILTER (line IN (SELECT line FROM hits)) AS n_answered,
    n_answered / n_queries AS hit_rate
FROM lines WHERE issued_at IS NOT NULL GROUP BY hour_start
"""

SLIDING_CLAUSE_DEMAND = f"""
WITH {parse_workload_ctes("query_log")},
counts AS (
    SELECT {ISSUED_AT_UTC}::DATE - back::INT AS window_start, attr, value,
        count(DISTINCT q_id) AS n_queries
    FROM lines JOIN clauses USING (line), range(7) days(back)
    WHERE issued_at IS NOT NULL GROUP BY ALL)
SELECT window_start, (row_number() OVER by_demand)::INT AS rank, attr, value, n_queries
FROM counts
WINDOW by_demand AS (PARTITION BY window_start ORDER BY n_queries DESC, attr, value)
QUALIFY rank <= 10
"""

STREAMING_EVALUATION = f"""
WITH {STORED_SELECTIONS_CTE} SELECT * RENAME (file_name AS file) FROM ({graded("stored", "file_name", COSINE_DISTANCE)})
"""
