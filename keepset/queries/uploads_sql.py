"""DuckDB reference queries for :mod:`keepset.queries.uploads`."""

from keepset.queries.common_sql import (
    NONZERO_EUCLIDEAN_DISTANCE,
    parse_integer_sql,
    match_workload_ctes,
    number,
    parse_workload_ctes,
    trim_sql,
)
from keepset.sources.catalog import FEATURES

HEADER_CTES = f"""
filled AS (
    SELECT *, line_no = min(line_no) OVER (PARTITION BY file_name) AS is_header,
        [{trim_sql("f")} FOR f IN string_split(line_text, ',')] AS fields
    FROM table_lines WHERE {trim_sql("line_text")} != ''),
headers AS (
    SELECT file_name, [lower(f) FOR f IN fields] AS header,
        [h FOR h, i IN header IF h != 'row_id' AND list_position(header, h) = i] AS names
    FROM filled WHERE is_header)"""

_UPLOADED_CTES = f"""{HEADER_CTES},
uploaded AS MATERIALIZED (
    SELECT file_name, line_no, {parse_integer_sql("fields[list_position(header, 'row_id')]")} AS row_id,
        names, [{number("t")} FOR t IN [fields[list_position(header, n)] FOR n IN names]] AS cells
    FROM filled JOIN headers USING (file_name)
    WHERE NOT is_header AND (row_id IS NOT NULL OR NOT list_contains(header, 'row_id')))"""

_SCORED_CTES = f"""{_UPLOADED_CTES},
tbl AS MATERIALIZED (
    SELECT *, coalesce('id ' || row_id, 'line ' || line_no) AS pool,
        {", ".join(f"cells[list_position(names, '{name}')] AS {name}" for name in FEATURES)}
    FROM uploaded),
{parse_workload_ctes("workload")},
{match_workload_ctes(key="file_name, line_no, pool")},
pools AS (SELECT file_name, pool, count(DISTINCT q_id) AS n FROM hits GROUP BY ALL),
pooled AS (SELECT *, coalesce(n, 0) AS pop FROM tbl LEFT JOIN pools USING (file_name, pool))"""

TYPED_ROWS = f"WITH {_UPLOADED_CTES} FROM uploaded"

MOST_POPULAR_PER_FILE = f"""
WITH {_SCORED_CTES}
SELECT file_name,
    (row_number() OVER (PARTITION BY file_name ORDER BY pop DESC, line_no))::INT AS rank,
    line_no, row_id, pop
FROM pooled QUALIFY rank <= 25
"""

MOST_IMPORTANT_PER_FILE = f"""
WITH {_SCORED_CTES},
z_cells AS (
    SELECT file_name, line_no, place,
        (x - avg(x) OVER feature) / coalesce(nullif(stddev_samp(x) OVER feature, 0), 1) AS z
    FROM (SELECT *, unnest(cells) AS x, generate_subscripts(cells, 1) AS place FROM uploaded)
    WINDOW feature AS (PARTITION BY file_name, place)),
complete AS MATERIALIZED (
    SELECT file_name, line_no, list(z ORDER BY place) AS vector
    FROM z_cells GROUP BY ALL HAVING count(z) = count(*)),
means AS (
    SELECT file_name, a.line_no, avg({NONZERO_EUCLIDEAN_DISTANCE}) AS mean
    FROM complete a JOIN complete b USING (file_name) GROUP BY ALL)
SELECT file_name,
    (row_number() OVER (
        PARTITION BY file_name
        ORDER BY round(pop * mean, 6) DESC NULLS LAST, line_no))::INT AS rank,
    line_no, row_id, pop, pop * mean AS importance
FROM pooled LEFT JOIN means USING (file_name, line_no) QUALIFY rank <= 25
"""
