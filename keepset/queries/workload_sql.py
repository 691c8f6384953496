"""DuckDB reference queries for :mod:`keepset.queries.workload`."""

from keepset.queries.common_sql import (
    FEATURE_COLUMNS_SQL,
    clean_features_sql,
    parse_workload_ctes,
)

_PARSED_LOG_CTES = parse_workload_ctes("query_log")

INVALID_LINES = f"""
WITH {_PARSED_LOG_CTES},
faults AS (
    SELECT line, clause_no, if(value IS NULL, 'bad_value', 'unknown_attribute') AS reason
    FROM written WHERE value IS NULL OR NOT known
    QUALIFY row_number() OVER (PARTITION BY line ORDER BY clause_no) = 1)
SELECT q_id, conds, reason, clause_no FROM raw JOIN faults USING (line) WHERE q_id IS NOT NULL
UNION ALL
SELECT q_id, conds, 'missing_id', NULL FROM raw WHERE q_id IS NULL
"""

CLAUSE_TABLE = f"""
WITH {_PARSED_LOG_CTES}
SELECT DISTINCT q_id, coalesce(conds, '') AS conds, coalesce(clause_no, 0) AS clause_no,
    attr, value_text, value
FROM raw LEFT JOIN written USING (line) WHERE q_id IS NOT NULL
"""

COMPACT_WORKLOAD = f"""
WITH {_PARSED_LOG_CTES},
meanings AS (
    SELECT line, list((attr, value) ORDER BY attr, value) AS meaning,
        count(*)::INT AS n, count(DISTINCT attr) < count(*) AS clash
    FROM (SELECT DISTINCT * FROM clauses) GROUP BY line)
SELECT min(coalesce(conds, '')) AS conds, coalesce(n, 0) AS n_clauses,
    coalesce(clash, false) AS contradictory,
    count(*) AS n_lines, count(DISTINCT q_id) AS n_queries
FROM lines LEFT JOIN meanings USING (line) GROUP BY meaning, n, clash
"""

COLUMN_SET_DEMAND = f"""
WITH {_PARSED_LOG_CTES},
sets AS (SELECT line, string_agg(DISTINCT attr, ',' ORDER BY attr) AS attrs FROM clauses GROUP BY 1)
SELECT coalesce(attrs, '') AS column_set, count(DISTINCT q_id) AS n_queries,
    n_queries / (SELECT count(DISTINCT q_id) FROM lines) AS share
FROM lines LEFT JOIN sets USING (line) GROUP BY 1
"""

VALUE_DEMAND_AND_SUPPLY = f"""
WITH {_PARSED_LOG_CTES},
supply AS (
    SELECT attr, value, count(*) AS n
    FROM (UNPIVOT ({clean_features_sql("feature_rows")}) ON {FEATURE_COLUMNS_SQL} INTO NAME attr VALUE value) GROUP BY ALL),
demand AS (
    SELECT attr, value, count(DISTINCT q_id) AS n
    FROM clauses JOIN lines USING (line) WHERE attr != 'row_id' GROUP BY ALL)
SELECT attr, value, coalesce(supply.n, 0) AS n_rows, coalesce(demand.n, 0) AS n_queries
FROM supply FULL JOIN demand USING (attr, value)
"""
