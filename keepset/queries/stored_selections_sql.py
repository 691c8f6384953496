"""DuckDB reference queries for :mod:`keepset.queries.stored_selections`."""

from keepset.queries.common_sql import (
    EUCLIDEAN_DISTANCE,
    SCORED_CTES,
    STORED_SELECTIONS_CTE,
    clean_features_sql,
)
from keepset.sources.catalog import FEATURES

_FEATURES_DIFFER = " OR ".join(
    f"s.{name} IS DISTINCT FROM t.{name}" for name in FEATURES
)

FILE_AUDIT = f"""
WITH {STORED_SELECTIONS_CTE}
SELECT file_name, count(*) AS n_rows,
    count(*) - count(s.row_id) AS n_null_ids,
    count(s.row_id) - count(DISTINCT s.row_id) AS n_repeats,
    count(s.row_id) - count(t.row_id) AS n_unknown,
    count(t.row_id) FILTER ({_FEATURES_DIFFER}) AS n_different
FROM stored s LEFT JOIN ({clean_features_sql("feature_rows")}) t ON s.row_id = t.row_id GROUP BY file_name
"""

FILE_COVERAGE = f"""
WITH {SCORED_CTES}, {STORED_SELECTIONS_CTE},
listed AS (SELECT DISTINCT file_name, row_id FROM stored),
found AS (
    SELECT file_name, count(pop) AS n_found, avg(pop) AS mean_pop
    FROM listed LEFT JOIN scored USING (row_id) GROUP BY ALL),
covered AS (
    SELECT file_name, count(DISTINCT q_id) AS n_covered
    FROM listed LEFT JOIN hits USING (row_id) GROUP BY ALL)
SELECT *, n_covered / (SELECT nullif(count(DISTINCT q_id), 0) FROM lines) AS coverage
FROM found JOIN covered USING (file_name)
"""

SIMILAR_FILES = f"""
WITH {STORED_SELECTIONS_CTE},
members AS (
    SELECT *, count(*) OVER (PARTITION BY file_name) AS size
    FROM (SELECT DISTINCT file_name, row_id FROM stored WHERE row_id IS NOT NULL))
SELECT a.file_name AS file_a, b.file_name AS file_b, count(*) AS n_shared,
    a.size + b.size - n_shared AS n_either, n_shared / n_either AS jaccard
FROM members a JOIN members b ON a.row_id = b.row_id AND a.file_name < b.file_name
GROUP BY file_a, file_b, a.size, b.size HAVING jaccard >= 0.5
"""

CLOSE_PICKS = f"""
WITH {STORED_SELECTIONS_CTE}
SELECT file_name, a.row_id AS row_id_a, b.row_id AS row_id_b, min({EUCLIDEAN_DISTANCE}) AS distance
FROM stored a JOIN stored b USING (file_name) WHERE a.row_id < b.row_id
GROUP BY ALL HAVING round(distance, 6) <= 1
"""
