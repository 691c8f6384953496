"""DuckDB reference queries for :mod:`keepset.queries.runtimes`."""

from keepset.queries.common_sql import (
    EUCLIDEAN_DISTANCE,
    STORED_SELECTIONS_CTE,
    graded,
    parse_integer_sql,
    number,
    trim_sql,
)

_RUNS_CTE = f"""
runs AS (
    SELECT fields[1] AS method, [{number("t")} FOR t IN fields[4:]] AS times, times[5] AS t_total,
        1000 * try_cast(regexp_extract(fields[2], 'R_([0-9]+)k', 1) AS DOUBLE) AS size,
        {parse_integer_sql("fields[3]")} AS budget
    FROM (SELECT [{trim_sql("f")} FOR f IN string_split(line_text, ',')] AS fields FROM run_log)
    WHERE len(fields) = 8 AND {parse_integer_sql("fields[3]")} IS NOT NULL AND list_count(times) = 5)"""

RUNTIME_SERIES = f'WITH {_RUNS_CTE} SELECT method, size AS "rows", t_total FROM runs'

RUNTIME_SUMMARY = f"""
WITH {_RUNS_CTE}
SELECT method, size AS "rows", count(*) AS n_runs,
    median(t_total) AS median_total, max(t_total) AS max_total,
    avg(times[1]) AS mean_read, avg(times[2]) AS mean_popularity,
    avg(times[3]) AS mean_compute, avg(times[4]) AS mean_write
FROM runs WHERE size IS NOT NULL GROUP BY ALL
"""

SCALING_FIT = f"""
WITH {_RUNS_CTE}
SELECT method, count(*) AS n_runs,
    if(count(DISTINCT size) > 1, exp(regr_intercept(ln(t_total), ln(size))), NULL) AS factor,
    if(count(DISTINCT size) > 1, regr_slope(ln(t_total), ln(size)), NULL) AS exponent,
    factor * pow(1e8, exponent) AS predicted_seconds
FROM runs WHERE size > 0 AND t_total > 0 GROUP BY method
"""

RUNTIME_AND_QUALITY = f"""
WITH {_RUNS_CTE}, {STORED_SELECTIONS_CTE},
quality AS (
    SELECT split_part(file_name, '_', 1) AS method,
        1000 * try_cast(regexp_extract(file_name, '_R([0-9]+)k_T[0-9]+', 1) AS DOUBLE) AS "rows",
        try_cast(regexp_extract(file_name, '_R[0-9]+k_T([0-9]+)', 1) AS BIGINT) AS budget,
        count(*) AS files, median(diversity) AS median_diversity,
        median(imp_rprime) AS median_imp_rprime
    FROM ({graded("stored", "file_name", EUCLIDEAN_DISTANCE)}) GROUP BY ALL),
timings AS (
    SELECT method, size AS "rows", budget, count(*) AS lines, median(t_total) AS median_total
    FROM runs WHERE size IS NOT NULL GROUP BY ALL)
SELECT method, "rows", budget, coalesce(files, 0) AS n_files, median_diversity, median_imp_rprime,
    coalesce(lines, 0) AS n_runs, median_total
FROM quality FULL JOIN timings USING (method, "rows", budget) WHERE budget IS NOT NULL
"""
