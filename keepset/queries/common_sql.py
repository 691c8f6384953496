"""Common table expressions for the DuckDB reference queries that tests compare results against.

The reference queries implement the definitions by brute force, enumerating every hit and every
pair, so they share none of the optimizations under test. They are only suitable for small tables.
"""

from collections.abc import Sequence

from keepset.sources.catalog import FEATURES, QUERY_COLUMNS, WIDE_FEATURES

FEATURE_COLUMNS_SQL = ", ".join(FEATURES)


def trim_sql(text: str) -> str:
    return rf"regexp_replace({text}, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')"


def cell(value: str) -> str:
    return f"CASE WHEN isfinite({value}) THEN if({value} = 0, 0, {value}) END"


def number(text: str) -> str:
    is_numeric = rf"regexp_full_match({text}, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')"
    return f"CASE WHEN {is_numeric} THEN {cell(f'try_cast({text} AS DOUBLE)')} END"


def parse_integer_sql(text: str) -> str:
    return f"CASE WHEN regexp_full_match({text}, '[+-]?[0-9]+') THEN try_cast({text} AS BIGINT) END"


def clean_features_sql(source: str, features: Sequence[str] = FEATURES) -> str:
    """Build a SELECT that nulls non-finite features and adds a ``vector`` for complete rows."""
    cleaned_columns = ", ".join(
        f"{cell(f'{name}::DOUBLE')} AS {name}" for name in features
    )
    vector = f"[{', '.join(features)}]"
    return f"""
        SELECT *, CASE WHEN list_count({vector}) = {len(features)} THEN {vector} END AS vector
        FROM (SELECT * REPLACE ({cleaned_columns}) FROM {source})"""


def parse_workload_ctes(source: str, columns: Sequence[str] = QUERY_COLUMNS) -> str:
    """Build the CTEs that parse and validate a workload.

    ``raw`` and ``written`` hold all lines and their clauses; ``lines`` and ``clauses`` hold only
    the valid lines and their clauses.
    """
    return f"""
    raw AS MATERIALIZED (SELECT row_number() OVER () AS line, * FROM {source}),
    tokens AS (
        SELECT line, unnest(parts) AS token, generate_subscripts(parts, 1)::INT AS clause_no
        FROM (
            SELECT line, [t FOR t IN string_split(conds, ';') IF contains(t, '=')] AS parts
            FROM raw)),
    written AS MATERIALIZED (
        SELECT line, clause_no,
            {trim_sql("split_part(token, '=', 1)")} AS attr,
            {trim_sql("token[strpos(token, '=') + 1:]")} AS value_text,
            {number("value_text")} AS value,
            lower(attr) IN {tuple(columns)} AS known
        FROM tokens),
    lines AS MATERIALIZED (
        SELECT * FROM raw
        WHERE q_id IS NOT NULL
            AND line NOT IN (SELECT line FROM written WHERE value IS NULL OR NOT known)),
    clauses AS (
        SELECT line, lower(attr) AS attr, value FROM written SEMI JOIN lines USING (line))"""


def match_workload_ctes(
    columns: Sequence[str] = QUERY_COLUMNS, key: str = "row_id"
) -> str:
    """Build the CTEs that match ``tbl`` to the parsed workload, giving ``hits`` and ``scored``."""
    return f"""
    table_cells AS (
        SELECT {key},
            unnest({list(columns)}) AS attr,
            unnest([{", ".join(f"{name}::DOUBLE" for name in columns)}]) AS value
        FROM tbl),
    texts AS (SELECT DISTINCT conds, attr, value FROM clauses JOIN lines USING (line)),
    satisfied AS (
        SELECT {key}, conds
        FROM table_cells
        JOIN (SELECT *, count(*) OVER (PARTITION BY conds) AS n FROM texts) USING (attr, value)
        GROUP BY {key}, conds, n HAVING count(*) = n),
    hits AS (
        SELECT {key}, lines.* FROM satisfied JOIN lines USING (conds)
        UNION ALL
        SELECT {key}, lines.* FROM tbl, lines WHERE line NOT IN (SELECT line FROM clauses)),
    scored AS MATERIALIZED (
        SELECT tbl.*, coalesce(n, 0) AS pop
        FROM tbl
        LEFT JOIN (SELECT {key}, count(DISTINCT q_id) AS n FROM hits GROUP BY ALL) USING ({key}))"""


EUCLIDEAN_DISTANCE = "list_distance(a.vector, b.vector)"
_DOT_PRODUCT = "list_dot_product(a.vector, b.vector)"
_NORM_PRODUCT = "sqrt(list_dot_product(a.vector, a.vector)) * sqrt(list_dot_product(b.vector, b.vector))"
COSINE_DISTANCE = f"1 - coalesce({_DOT_PRODUCT} / nullif({_NORM_PRODUCT}, 0), 0)"
NONZERO_EUCLIDEAN_DISTANCE = f"nullif({EUCLIDEAN_DISTANCE}, 0)"
SMOOTHED_COSINE_DISTANCE = f"1 - {_DOT_PRODUCT} / ({_NORM_PRODUCT} + 1e-8)"

BY_POPULARITY = "pop DESC, row_id"
BY_IMPORTANCE = "round(importance, 6) DESC NULLS LAST, row_id"


def importance_sql(source: str, distance: str = NONZERO_EUCLIDEAN_DISTANCE) -> str:
    """Build a SELECT that adds ``dissimilarity`` and ``importance`` to each scored row."""
    return f"""
        SELECT *, pop * dissimilarity AS importance
        FROM {source} LEFT JOIN (
            SELECT a.row_id, avg({distance}) AS dissimilarity
            FROM {source} a, {source} b
            WHERE a.vector IS NOT NULL AND b.vector IS NOT NULL
            GROUP BY ALL) USING (row_id)"""


def standardize_sql(source: str) -> str:
    """Build a SELECT that replaces each feature with its z-score."""
    z_score_columns = ", ".join(
        f"({c} - avg({c}) OVER ()) / coalesce(nullif(stddev_samp({c}) OVER (), 0), 1) AS {c}"
        for c in FEATURES
    )
    return clean_features_sql(
        f"(SELECT * EXCLUDE (vector) REPLACE ({z_score_columns}) FROM {source})"
    )


def rank_sql(source: str, order_by: str) -> str:
    return f"SELECT *, (row_number() OVER (ORDER BY {order_by}))::INT AS rank FROM {source}"


def graded(source: str, key: str, distance: str) -> str:
    """Build a SELECT that computes ``rows, imp_mean, diversity, imp_rprime`` grouped by ``key``."""
    return f"""
        WITH complete AS MATERIALIZED (
            SELECT row_number() OVER () AS serial, * FROM {source} WHERE vector IS NOT NULL)
        SELECT {key}, "rows", imp_mean, coalesce(mean, 0) AS diversity,
            imp_mean * diversity AS imp_rprime
        FROM (
            SELECT {key}, count(*) AS "rows", coalesce(avg(pop), 1) AS imp_mean
            FROM {source} GROUP BY ALL)
        LEFT JOIN (
            SELECT {key}, avg({distance}) AS mean
            FROM complete a JOIN complete b USING ({key})
            WHERE a.serial < b.serial GROUP BY ALL) USING ({key})"""


def scored(table: str, workload: str, features: Sequence[str] = FEATURES) -> str:
    """Build the CTEs that clean the table as ``tbl``, parse the workload and compute ``scored``."""
    columns = ["row_id", *features]
    return f"""tbl AS MATERIALIZED ({clean_features_sql(table, features)}),
    {parse_workload_ctes(workload, columns)},
    {match_workload_ctes(columns)}"""


SCORED_CTES = scored("feature_rows", "workload")
LOG_SCORED_CTES = scored("feature_rows", "query_log")
WIDE_SCORED_CTES = scored(
    "wide_rows",
    "(SELECT query_id AS q_id, conditions AS conds FROM wide_workload)",
    WIDE_FEATURES,
)
MERGED_SCORED_CTES = scored(
    f"""(
        SELECT *, false AS changed FROM feature_rows ANTI JOIN row_changes USING (row_id)
        UNION ALL
        SELECT row_id, {FEATURE_COLUMNS_SQL}, true FROM row_changes
        QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY changed_at DESC, change_id DESC) = 1
            AND op != 'delete')""",
    "workload",
)
KEPT_CTE = f"kept AS MATERIALIZED (FROM ({rank_sql('scored', BY_POPULARITY)}) WHERE rank <= 500)"

STORED_SELECTIONS_CTE = f"""stored AS MATERIALIZED (
    {clean_features_sql("selection_rows")}
    WHERE file_name LIKE '%.csv' AND file_name NOT LIKE '%/%' AND file_name NOT ILIKE '%timing%')"""

VECTORS_CTE = """vectors AS MATERIALIZED (
    SELECT vec_id, label, NULL::BIGINT AS pop,
        CASE WHEN len(embedding) = 64 AND len([x FOR x IN embedding IF isfinite(x)]) = 64
            THEN embedding::DOUBLE[] END AS vector
    FROM embeddings)"""

ISSUED_AT_UTC = "make_timestamp(epoch_us(issued_at))"
