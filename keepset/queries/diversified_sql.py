"""DuckDB reference queries for the greedy selections in :mod:`keepset.queries.diversified`."""

from keepset.queries.common_sql import BY_POPULARITY, SCORED_CTES, standardize_sql

_CANDIDATES_CTE = "candidates AS MATERIALIZED (FROM scored WHERE vector IS NOT NULL)"
_STANDARDIZED_CANDIDATES_CTE = (
    f"candidates AS MATERIALIZED ({standardize_sql('scored')} WHERE vector IS NOT NULL)"
)
_CENTROID = "[x / rank FOR x IN total]"
_NORM_PRODUCT = f"sqrt(list_dot_product(vector, vector) * list_dot_product({_CENTROID}, {_CENTROID}))"


def _centroid_picks_sql(candidates_cte: str, distance: str) -> str:
    return f"""
WITH RECURSIVE {SCORED_CTES}, {candidates_cte},
picks AS (
    (SELECT 1 AS rank, row_id, pop, NULL::DOUBLE AS gain, [row_id] AS ids, vector AS total
    FROM candidates ORDER BY {BY_POPULARITY} LIMIT 1)
    UNION ALL
    (SELECT rank + 1, c.row_id, c.pop,
        c.pop * ({distance}) AS next_gain,
        list_append(ids, c.row_id), [pair[1] + pair[2] FOR pair IN list_zip(total, vector)]
    FROM picks, candidates c
    WHERE rank < 50 AND NOT list_contains(ids, c.row_id)
    ORDER BY round(next_gain, 6) DESC, c.row_id LIMIT 1))
SELECT rank, row_id, pop, gain FROM picks
"""


CENTROID_PICKS = _centroid_picks_sql(
    _CANDIDATES_CTE, f"list_distance(vector, {_CENTROID})"
)

CENTROID_PICKS_BY_COSINE = _centroid_picks_sql(
    _STANDARDIZED_CANDIDATES_CTE,
    f"1 - list_dot_product(vector, {_CENTROID}) / ({_NORM_PRODUCT} + 1e-8)",
)

SET_SCORE_PICKS = f"""
WITH RECURSIVE {SCORED_CTES}, {_CANDIDATES_CTE},
picks AS (
    (SELECT 1 AS rank, row_id, pop, [row_id] AS ids, [vector] AS members, pop AS pops,
        0::DOUBLE AS distances, 0::DOUBLE AS imp_rprime
    FROM candidates ORDER BY {BY_POPULARITY} LIMIT 1)
    UNION ALL
    (SELECT *, next_pops / size * next_distances / (size * (size - 1) / 2) AS score
    FROM (
        SELECT rank + 1 AS size, c.row_id, c.pop, list_append(ids, c.row_id),
            list_append(members, vector), pops + c.pop AS next_pops,
            distances + list_sum([list_distance(m, vector) FOR m IN members]) AS next_distances
        FROM picks, candidates c
        WHERE rank < 50 AND NOT list_contains(ids, c.row_id))
    ORDER BY round(score, 6) DESC, row_id LIMIT 1))
SELECT rank, row_id, pop, imp_rprime FROM picks
"""

COVERAGE_PICKS = f"""
WITH RECURSIVE {SCORED_CTES},
answers AS MATERIALIZED (SELECT DISTINCT row_id, q_id FROM hits),
picks AS (
    SELECT 0 AS rank, NULL::BIGINT AS row_id, NULL::BIGINT AS gain, []::BIGINT[] AS covered
    UNION ALL
    SELECT rank + 1, best.row_id, len(added), covered || added
    FROM picks, (
        SELECT row_id, list(q_id) AS added
        FROM answers WHERE q_id NOT IN (SELECT unnest(covered) FROM picks)
        GROUP BY row_id ORDER BY count(*) DESC, row_id LIMIT 1) best
    WHERE rank < 50)
SELECT rank, row_id, gain, len(covered) AS n_covered FROM picks WHERE rank > 0
"""
