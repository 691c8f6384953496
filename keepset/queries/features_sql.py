"""DuckDB reference queries for :mod:`keepset.queries.features`."""

from keepset.queries.common_sql import (
    FEATURE_COLUMNS_SQL,
    NONZERO_EUCLIDEAN_DISTANCE,
    SMOOTHED_COSINE_DISTANCE,
    VECTORS_CTE,
    clean_features_sql,
    standardize_sql,
    importance_sql,
)
from keepset.sources.catalog import FEATURES

_TABLE_CTE = f"tbl AS MATERIALIZED (SELECT *, 1 AS pop FROM ({clean_features_sql('feature_rows')}))"

FEATURE_STATS = f"""
WITH {_TABLE_CTE}
SELECT feature, count(value) AS n_values, count(row_id) - count(value) AS n_missing,
    coalesce(avg(value), 0) AS mean, coalesce(nullif(stddev_samp(value), 0), 1) AS deviation
FROM (SELECT unnest({FEATURES}) AS feature)
LEFT JOIN (SELECT row_id, unnest({FEATURES}) AS feature, unnest([{FEATURE_COLUMNS_SQL}]) AS value FROM tbl)
USING (feature) GROUP BY feature
"""

Z_SCORES = f"WITH {_TABLE_CTE} SELECT row_id, {FEATURE_COLUMNS_SQL} FROM ({standardize_sql('tbl')})"

EUCLIDEAN_DISSIMILARITY = f"""
WITH {VECTORS_CTE}
SELECT a.vec_id, count({NONZERO_EUCLIDEAN_DISTANCE}) AS n_others, avg({NONZERO_EUCLIDEAN_DISTANCE}) AS dissimilarity
FROM vectors a, vectors b GROUP BY ALL
"""

COSINE_DISSIMILARITY = f"""
WITH {_TABLE_CTE} SELECT row_id, dissimilarity FROM ({importance_sql("tbl", SMOOTHED_COSINE_DISTANCE)})
"""
