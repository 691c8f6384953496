"""DuckDB reference queries for :mod:`keepset.queries.popularity`."""

from keepset.queries.common_sql import (
    FEATURE_COLUMNS_SQL,
    LOG_SCORED_CTES,
    MERGED_SCORED_CTES,
    SCORED_CTES,
    WIDE_SCORED_CTES,
    clean_features_sql,
    match_workload_ctes,
    parse_workload_ctes,
)

SINGLE_QUERY_MATCHES = (
    "SELECT row_id, 0::BIGINT AS q_id FROM feature_rows WHERE col_1 = 10 AND col_3 = 11"
)

WORKLOAD_HITS = f"WITH {SCORED_CTES} SELECT row_id, q_id, count(*) AS n_lines FROM hits GROUP BY ALL"

ROW_POPULARITY = f"WITH {SCORED_CTES} SELECT row_id, pop FROM scored"

WIDE_ROW_POPULARITY = f"WITH {WIDE_SCORED_CTES} SELECT row_id, pop FROM scored"

LOG_POPULARITY = f"WITH {LOG_SCORED_CTES} SELECT row_id, pop FROM scored"

QUERY_MATCH_COUNTS = f"""
WITH {LOG_SCORED_CTES}
SELECT q_id, count(DISTINCT row_id) AS n_answers
FROM (SELECT DISTINCT q_id FROM lines) LEFT JOIN hits USING (q_id) GROUP BY q_id
"""

POPULARITY_HISTOGRAM = f"""
WITH {SCORED_CTES}
SELECT pop, count(*) AS n_rows,
    (sum(count(*)) OVER (ORDER BY pop DESC))::BIGINT AS budget,
    sum(sum(pop)) OVER (ORDER BY pop DESC) / nullif(sum(sum(pop)) OVER (), 0) AS hit_share
FROM scored GROUP BY pop
"""

MERGED_TABLE = f"WITH {MERGED_SCORED_CTES} SELECT row_id, {FEATURE_COLUMNS_SQL}, pop, changed FROM scored"

POPULARITY_OVER_TIME = f"""
WITH states AS (FROM feature_rows UNION BY NAME FROM row_changes),
tbl AS MATERIALIZED (
    SELECT *, row_number() OVER () AS serial, op IS DISTINCT FROM 'delete' AS alive,
        lead(changed_at) OVER (
            PARTITION BY row_id ORDER BY changed_at NULLS FIRST, change_id) AS replaced_at
    FROM ({clean_features_sql("states")})),
{parse_workload_ctes("query_log")},
{match_workload_ctes(key="serial")},
times AS (SELECT q_id, min(issued_at) AS ran_at FROM lines GROUP BY ALL HAVING ran_at IS NOT NULL),
pops AS (
    SELECT row_id, count(DISTINCT q_id) AS n
    FROM hits JOIN times USING (q_id) JOIN tbl USING (serial)
    WHERE alive AND coalesce(changed_at <= ran_at, true) AND coalesce(ran_at < replaced_at, true)
    GROUP BY ALL)
SELECT row_id, coalesce(n, 0) AS pop, alive AS present
FROM tbl LEFT JOIN pops USING (row_id) WHERE replaced_at IS NULL
"""
