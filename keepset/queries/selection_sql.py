"""DuckDB reference queries for the selection job and :mod:`keepset.queries.selection`."""

from keepset.queries.common_sql import (
    BY_IMPORTANCE,
    BY_POPULARITY,
    FEATURE_COLUMNS_SQL,
    ISSUED_AT_UTC,
    LOG_SCORED_CTES,
    SCORED_CTES,
    SMOOTHED_COSINE_DISTANCE,
    WIDE_SCORED_CTES,
    clean_features_sql,
    match_workload_ctes,
    parse_workload_ctes,
    rank_sql,
    standardize_sql,
    importance_sql,
)

RANKING_CTES = f"""{SCORED_CTES},
z_scores AS MATERIALIZED ({standardize_sql("scored")}),
popular AS ({rank_sql("scored", BY_POPULARITY)}),
euclidean AS ({rank_sql(f"({importance_sql('scored')})", BY_IMPORTANCE)}),
cosine AS ({rank_sql(f"({importance_sql('scored', SMOOTHED_COSINE_DISTANCE)})", BY_IMPORTANCE)}),
z_euclidean AS ({rank_sql(f"({importance_sql('z_scores')})", BY_IMPORTANCE)}),
z_cosine AS ({rank_sql(f"({importance_sql('z_scores', SMOOTHED_COSINE_DISTANCE)})", BY_IMPORTANCE)})"""

REQUEST_OUTCOMES = f"""
WITH {RANKING_CTES},
rankings AS (
    SELECT 'popular' AS ranking, rank, row_id, pop FROM popular
    UNION ALL SELECT 'euclidean', rank, row_id, pop FROM euclidean
    UNION ALL SELECT 'cosine', rank, row_id, pop FROM cosine
    UNION ALL SELECT 'z_euclidean', rank, row_id, pop FROM z_euclidean
    UNION ALL SELECT 'z_cosine', rank, row_id, pop FROM z_cosine),
requests AS (
    SELECT request_id, threshold, coalesce(distance, 'euclidean') AS metric, CASE
        WHEN threshold IS NULL OR threshold < 0 THEN NULL
        WHEN method_no = 1 THEN 'popular'
        WHEN method_no = 2 AND metric IN ('euclidean', 'cosine')
            THEN if(standardize, 'z_', '') || metric
    END AS wanted
    FROM run_requests)
SELECT request_id, if(wanted IS NULL, 'rejected', 'done') AS status,
    if(wanted IS NULL, NULL, count(row_id)) AS n_rows,
    if(wanted IS NULL, NULL, coalesce(sum(pop), 0))::BIGINT AS sum_pop,
    if(wanted IS NULL, NULL, coalesce(list(row_id ORDER BY rank) FILTER (rank > 0), [])) AS row_ids
FROM requests LEFT JOIN rankings ON wanted = ranking AND rank <= threshold
GROUP BY request_id, wanted
"""

_MOST_IMPORTANT = f"""
SELECT rank, row_id, pop, importance
FROM ({rank_sql(f"({importance_sql('scored')})", BY_IMPORTANCE)}) WHERE rank <= 500
"""

WIDE_MOST_IMPORTANT = f"WITH {WIDE_SCORED_CTES} {_MOST_IMPORTANT}"

MOST_IMPORTANT_IN_LOG = f"WITH {LOG_SCORED_CTES} {_MOST_IMPORTANT}"

MOST_POPULAR_VECTORS = f"""
WITH {SCORED_CTES},
representatives AS (
    SELECT first(row_id ORDER BY {BY_POPULARITY}) AS row_id, max(pop) AS pop, count(*) AS n_copies
    FROM scored GROUP BY {FEATURE_COLUMNS_SQL})
SELECT rank, row_id, pop, n_copies
FROM ({rank_sql("representatives", BY_POPULARITY)}) WHERE rank <= 500
"""

KEPT_AND_ARCHIVED = f"""
WITH {SCORED_CTES}
SELECT row_id, pop, rank::BIGINT AS rank, rank <= (count(*) OVER () + 9) // 10 AS kept
FROM ({rank_sql("scored", BY_POPULARITY)})
"""


def _segment_ranking_ctes(segment_expr: str) -> str:
    return f"""{LOG_SCORED_CTES},
    segments AS (
        SELECT {segment_expr} AS segment, count(DISTINCT q_id) AS n_queries
        FROM lines WHERE segment IS NOT NULL GROUP BY ALL),
    counts AS (
        SELECT {segment_expr} AS segment, row_id, count(DISTINCT q_id) AS n FROM hits GROUP BY ALL),
    ranks AS MATERIALIZED (
        SELECT segment, row_id, coalesce(n, 0) AS pop,
            (row_number() OVER (PARTITION BY segment ORDER BY {BY_POPULARITY}))::INT AS rank
        FROM (SELECT segment, row_id FROM segments, tbl)
        LEFT JOIN counts USING (segment, row_id))"""


MOST_POPULAR_PER_APP = f"""
WITH {_segment_ranking_ctes("app")}
SELECT segment AS app, rank, row_id, pop FROM ranks WHERE rank <= 100
"""

WEEKLY_DRIFT = f"""
WITH {_segment_ranking_ctes(f"date_trunc('week', {ISSUED_AT_UTC})::DATE")},
roles AS (
    SELECT *, rank <= 500 AS own,
        lag(rank <= 500) OVER (PARTITION BY row_id ORDER BY segment) AS carried
    FROM ranks)
SELECT segment AS week_start, n_queries,
    (sum(pop) FILTER (own))::BIGINT AS own_hits,
    (sum(pop) FILTER (carried))::BIGINT AS carried_hits,
    CASE WHEN count(carried) > 0
        THEN count(*) FILTER (own AND carried) / count(*) FILTER (own OR carried) END AS jaccard
FROM roles JOIN segments USING (segment) GROUP BY segment, n_queries
"""

POOLED_PICKS = f"""
WITH tbl AS MATERIALIZED (
    SELECT row_number() OVER () AS serial, * EXCLUDE (pop) FROM ({clean_features_sql("selection_rows")})),
{parse_workload_ctes("query_log")},
{match_workload_ctes(key="serial, row_id")},
pools AS (SELECT row_id, count(DISTINCT q_id) AS n FROM hits GROUP BY ALL)
SELECT file_name, row_id, coalesce(n, 0) AS pop,
    row_number() OVER (ORDER BY pop DESC, row_id NULLS LAST, file_name) <= 500 AS selected
FROM tbl LEFT JOIN pools USING (row_id)
"""
