"""DuckDB reference queries for :mod:`keepset.queries.evaluation`."""

from keepset.queries.common_sql import (
    COSINE_DISTANCE,
    EUCLIDEAN_DISTANCE,
    KEPT_CTE,
    SCORED_CTES,
    STORED_SELECTIONS_CTE,
    VECTORS_CTE,
    clean_features_sql,
    graded,
    number,
)
from keepset.queries.selection_sql import RANKING_CTES
from keepset.queries.uploads_sql import HEADER_CTES
from keepset.sources.catalog import FEATURES

_FILE_METRIC_COLUMNS = """split_part(file_name, '_', 1) AS method, file_name AS file,
    "rows", imp_mean, diversity, imp_rprime"""

EUCLIDEAN_EVALUATION = f"""
WITH {STORED_SELECTIONS_CTE},
id_sets AS (SELECT file_name, list_distinct(list(row_id)) AS ids FROM stored GROUP BY ALL),
baseline AS (SELECT ids AS base FROM id_sets WHERE file_name = 'method1_baseline_T500.csv')
SELECT {_FILE_METRIC_COLUMNS}, CASE WHEN base IS NOT NULL THEN
    len(list_intersect(ids, base)) / greatest(len(list_distinct(ids || base)), 1) END AS jaccard
FROM ({graded("stored", "file_name", EUCLIDEAN_DISTANCE)})
JOIN id_sets USING (file_name) LEFT JOIN baseline ON true
"""

COSINE_EVALUATION = f"""
WITH {STORED_SELECTIONS_CTE}
SELECT {_FILE_METRIC_COLUMNS}, NULL::DOUBLE AS jaccard FROM ({graded("stored", "file_name", COSINE_DISTANCE)})
"""

_PARSED_COLUMNS = ", ".join(
    number(f"fields[list_position(header, '{name}')]") + f" AS {name}"
    for name in [*FEATURES, "pop"]
)

UPLOAD_EVALUATION = f"""
WITH {HEADER_CTES},
files AS (
    SELECT DISTINCT file_name, CASE
        WHEN file_name NOT LIKE '%.csv' OR file_name LIKE '%/%' OR file_name ILIKE '%timing%'
            THEN 'skipped_name'
        WHEN list_has_all(header, {FEATURES}) THEN 'graded'
        ELSE 'missing_features' END AS status
    FROM table_lines LEFT JOIN headers USING (file_name)),
cells AS (
    SELECT file_name, {_PARSED_COLUMNS}
    FROM filled JOIN headers USING (file_name) JOIN files USING (file_name)
    WHERE NOT is_header AND status = 'graded'),
picks AS ({clean_features_sql("cells")}),
grades AS ({graded("picks", "file_name", EUCLIDEAN_DISTANCE)})
SELECT file_name AS file, status, grades.* EXCLUDE (file_name)
FROM files LEFT JOIN grades USING (file_name) WHERE status != 'graded' OR "rows" > 0
UNION ALL
SELECT file_name, status, 0, 1, 0, 0
FROM files ANTI JOIN grades USING (file_name) WHERE status = 'graded'
"""


def _method_picks_ctes(budgets: list[int]) -> str:
    return f"""{RANKING_CTES},
    picks AS MATERIALIZED (
        FROM (
            SELECT 'method1' AS method, rank, row_id, pop, vector FROM popular
            UNION ALL SELECT 'method2', rank, row_id, pop, vector FROM euclidean)
        JOIN (SELECT unnest({budgets}) AS budget) ON rank <= budget),
    shared AS (
        SELECT budget, count(*) FILTER (n = 2) / count(*) AS overlap
        FROM (SELECT budget, row_id, count(*) AS n FROM picks GROUP BY ALL) GROUP BY ALL),
    grades AS (FROM ({graded("picks", "method, budget", EUCLIDEAN_DISTANCE)}) JOIN shared USING (budget))"""


METHOD_EVALUATION = f"""
WITH {_method_picks_ctes([500])}
SELECT method, "rows", imp_mean, diversity, imp_rprime,
    if(method = 'method1', 1, overlap) AS jaccard
FROM grades
"""

BUDGET_CURVE = f"""
WITH {_method_picks_ctes([10, 50, 100, 500, 1000])}
SELECT method, budget, imp_mean, diversity, imp_rprime, overlap AS jaccard FROM grades
"""

TABLE_COSINE_EVALUATION = f"""
WITH {SCORED_CTES}, whole AS (SELECT *, 1 AS part FROM scored)
SELECT * EXCLUDE (part) FROM ({graded("whole", "part", COSINE_DISTANCE)})
"""

LABEL_DIVERSITY = f"""
WITH {VECTORS_CTE}
SELECT label, n_vectors, e.diversity AS euclidean, c.diversity AS cosine
FROM (SELECT label, count(vector) AS n_vectors FROM vectors GROUP BY ALL)
JOIN ({graded("vectors", "label", EUCLIDEAN_DISTANCE)}) e USING (label)
JOIN ({graded("vectors", "label", COSINE_DISTANCE)}) c USING (label)
"""

QUERY_RECALL = f"""
WITH {SCORED_CTES}, {KEPT_CTE}
SELECT q_id, count(DISTINCT hits.row_id) AS n_answers, count(DISTINCT kept.row_id) AS n_kept,
    n_kept / nullif(n_answers, 0) AS recall
FROM (SELECT DISTINCT q_id FROM lines)
LEFT JOIN hits USING (q_id) LEFT JOIN kept ON hits.row_id = kept.row_id GROUP BY q_id
"""

NEAREST_PICK_SUMMARY = f"""
WITH {SCORED_CTES}, {KEPT_CTE},
members AS (
    SELECT unnest(min({{compared: round({EUCLIDEAN_DISTANCE}, 6), row_id: b.row_id, distance: {EUCLIDEAN_DISTANCE}}}))
    FROM tbl a, kept b WHERE a.vector IS NOT NULL AND b.vector IS NOT NULL GROUP BY a.row_id)
SELECT row_id, count(distance) AS n_rows,
    avg(distance) AS mean_distance, max(distance) AS max_distance
FROM kept LEFT JOIN members USING (row_id) WHERE vector IS NOT NULL GROUP BY row_id
"""
