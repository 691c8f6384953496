"""Per-query match results: which rows match each query in the workload, and how many."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from keepset.functions.text import as_double, quoted
from keepset.operators.alternatives import (
    match_long_queries,
    mark_repeated_ids,
    assign_long_query_bits,
    build_signed_terms,
)
from keepset.operators.matching import match, assign_condition_ids, with_condition
from keepset.plans.joins import adaptive_join
from keepset.plans.storage import checkpoint, checkpoint_with
from keepset.schema import query_columns

# For queries with up to this many conditions, each condition's row stores the others inline.
_MAX_INLINE_ALTERNATIVES = 16


def hits(table: DataFrame, lines: DataFrame) -> DataFrame:
    """Return ``row_id, q_id, n_lines`` per matching row and query, with the matching line count.

    Each match evaluates its query's other conditions inline, and only the first satisfied one emits
    the total. The table is therefore scanned once and no matches are shuffled. Only queries with
    too many texts to inline need a second scan, whose matches are aggregated in a shuffle.
    """
    columns = query_columns(table)
    conditions = _with_alternatives(lines, columns)
    conditions, (n_pooled,) = checkpoint_with(conditions, "count_if(_pooled)")

    condition_fields = {name: f"_part.condition.{quoted(name)}" for name in columns}
    predicate_sql = " AND ".join(
        f"({field} IS NULL OR {field} <=> {as_double(name)})"
        for name, field in condition_fields.items()
    )
    total_sql = f"aggregate(_beyond, _lines, (_total, _part) -> _total + if({predicate_sql}, _part._lines, 0))"
    n_lines_sql = f"explode(if(exists(_before, _part -> {predicate_sql}), NULL, array({total_sql}))) AS n_lines"
    inline_matches = match(table, conditions.filter("NOT _pooled")).selectExpr(
        "row_id", "q_id", n_lines_sql
    )
    if not n_pooled:
        return inline_matches
    pooled_matches = match(table, conditions.filter("_pooled")).groupBy(
        "row_id", "q_id"
    )
    return inline_matches.unionByName(
        pooled_matches.agg(expr("sum(_lines) AS n_lines"))
    )


def _with_alternatives(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each text's ``condition`` and line count (``_lines``) with its query's alternatives.

    ``_before`` holds the preceding alternatives and ``_beyond`` the following ones.
    """
    text_counts = lines.groupBy("q_id", "conds").agg(expr("count(*) AS _lines"))
    # A ``crowded`` query's conditions are never collected into one array: each is its own group.
    queries = (
        with_condition(mark_repeated_ids(text_counts), columns)
        .groupBy("q_id", "crowded", expr("if(crowded, conds, NULL)"))
        .agg(expr("collect_list(struct(condition, _lines)) AS parts"))
    )
    pooled_sql = f"crowded OR size(parts) > {_MAX_INLINE_ALTERNATIVES} AS _pooled"
    return queries.selectExpr(
        "q_id", "parts", pooled_sql, "posexplode(parts) AS (at, own)"
    ).selectExpr(
        "q_id",
        "own.*",
        "_pooled",
        "slice(parts, 1, if(_pooled, 0, at)) AS _before",
        "slice(parts, at + 2, if(_pooled, 0, size(parts))) AS _beyond",
    )


def count_query_matches(
    table: DataFrame, lines: DataFrame, subsets: Mapping[str, str] | None = None
) -> DataFrame:
    """Return ``q_id, n_answers`` for every query, counting each matching row once.

    ``subsets`` maps additional count columns to SQL predicates that select the rows to count.
    Counts are computed once per distinct condition, however many texts express it.
    """
    subsets = {"n_answers": "true", **(subsets or {})}
    columns = query_columns(table)
    table = table.selectExpr(
        "*", *(f"{predicate} AS _{name}" for name, predicate in subsets.items())
    )
    count_exprs = [expr(f"count_if(_{name}) AS {name}") for name in subsets]

    terms = build_signed_terms(lines, columns)
    multi_line_terms = checkpoint(terms.several)
    signed_terms = multi_line_terms.filter("sign IS NOT NULL")
    single_line_terms = with_condition(terms.single_texts.select("conds"), columns)
    numbered_terms, conditions = assign_condition_ids(
        single_line_terms.unionByName(signed_terms, allowMissingColumns=True)
    )
    condition_counts = match(table, conditions).groupBy("_number").agg(*count_exprs)
    term_counts = checkpoint(
        adaptive_join(numbered_terms, condition_counts, ["_number"])
    )

    partial_counts = (
        term_counts.filter("conds IS NULL")
        .selectExpr("q_id", *(f"sign * {name} AS {name}" for name in subsets))
        .unionByName(terms.several_ids, allowMissingColumns=True)
    )
    if (long_queries := assign_long_query_bits(multi_line_terms)) is not None:
        row_key = ["row_id", *(f"_{name}" for name in subsets)]
        by_bitmask = match_long_queries(table, long_queries, row_key).groupBy(
            "_word", "_bits"
        )
        bit_positions = long_queries.drop("condition").distinct()
        long_query_counts = adaptive_join(
            by_bitmask.agg(*count_exprs), bit_positions, ["_word"]
        ).filter("getbit(_bits, _bit) = 1")
        partial_counts = partial_counts.unionByName(
            long_query_counts.select("q_id", *subsets)
        )
    multi_line_counts = partial_counts.groupBy("q_id").agg(
        *(expr(f"sum({name}) AS {name}") for name in subsets)
    )

    text_counts = term_counts.filter("conds IS NOT NULL").select("conds", *subsets)
    single_line_queries = adaptive_join(
        lines.select("q_id", "conds"), terms.several_ids, ["q_id"], "left_anti"
    )
    single_line_counts = adaptive_join(
        single_line_queries, text_counts, ["conds"], "left"
    ).select("q_id", *subsets)
    return single_line_counts.unionByName(multi_line_counts).fillna(
        dict.fromkeys(subsets, 0)
    )


def compute_query_recall(
    table: DataFrame, lines: DataFrame, selection: DataFrame
) -> DataFrame:
    """Return ``q_id, n_answers, n_kept, recall``: the fraction of each query's matches selected."""
    flagged = adaptive_join(
        table, selection.selectExpr("row_id", "true AS _kept"), ["row_id"], "left"
    )
    counts = count_query_matches(flagged, lines, {"n_kept": "_kept IS NOT NULL"})
    return counts.selectExpr("*", "try_divide(n_kept, n_answers) AS recall")


def count_covered_queries(
    rows: DataFrame, key: str, lines: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return ``key, n_covered``: distinct queries matched per group, omitting groups with none."""
    matches = match(rows, with_condition(lines, columns).select("q_id", "condition"))
    return matches.groupBy(key).agg(expr("count(DISTINCT q_id) AS n_covered"))


def with_answered_flag(lines: DataFrame, table: DataFrame) -> DataFrame:
    """Add ``answered`` to each line: whether at least one row of the table matches it."""
    conditions = with_condition(lines.select("conds").distinct(), query_columns(table))
    answered = (
        match(table, conditions).selectExpr("conds", "true AS answered").distinct()
    )
    return adaptive_join(lines, answered, ["conds"], "left").fillna({"answered": False})
