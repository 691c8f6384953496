"""Count each query once per row, even when several of its lines match that row.

Enumerating and deduplicating (row, query) pairs scales with rows times queries. Instead, each query
is rewritten by inclusion-exclusion, ``A or B = A + B - (A and B)``, into signed conditions that can
be summed directly, and merged across queries before they are joined to the table.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from keepset.functions.text import quoted
from keepset.operators.matching import constrained_columns_sql, match, with_condition
from keepset.plans.joins import adaptive_join
from keepset.plans.storage import checkpoint, materialize

# Queries that could expand to more terms than this are left unexpanded.
_MAX_TERMS = 4096


class Terms(NamedTuple):
    """A workload, split so that each part can be counted in the cheapest way.

    Attributes:
        single_texts: ``keys, conds, sign`` of single-line queries, by far the most common kind.
            The sign is the number of queries with that text.
        single: ``keys, sign, condition`` of the satisfiable texts in ``single_texts``.
        several: ``keys, q_id, condition, sign`` of multi-line queries. The signs of the terms a row
            satisfies sum to 1 if it matches the query, and to 0 otherwise. A *long* query, one with
            too many terms, keeps its original conditions with a null sign; see
            :func:`match_long_queries`.
        several_ids: ``keys, q_id`` of multi-line queries, including those with no satisfiable line.
        several_texts: Distinct ``keys, q_id, conds`` of multi-line queries.
    """

    single_texts: DataFrame
    single: DataFrame
    several: DataFrame
    several_ids: DataFrame
    several_texts: DataFrame

    def stored(self) -> "Terms":
        """Return a copy with ``single`` and ``several`` materialized for reuse."""
        single = materialize(self.single, "single-terms")
        several = materialize(self.several, "several-terms")
        return self._replace(single=single, several=several)


def mark_repeated_ids(lines: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Flag multi-line queries as ``repeated``, and those with hundreds of texts as ``crowded``."""
    query_key = [*keys, "q_id"]
    flagged = adaptive_join(
        lines, _find_repeated_ids(lines, query_key), query_key, "left"
    )
    return flagged.fillna({"repeated": False, "crowded": False})


def repeated_lines(lines: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return the lines of multi-line queries, flagged ``crowded`` if there are hundreds of texts."""
    query_key = [*keys, "q_id"]
    return adaptive_join(
        lines,
        _find_repeated_ids(lines, query_key).drop("repeated"),
        query_key,
        rare=True,
    )


def _find_repeated_ids(lines: DataFrame, query_key: Sequence[str]) -> DataFrame:
    # Each distinct text sets one of 64 bits. It takes about 300 texts to set them all.
    all_bits_set = "bit_or(shiftleft(1L, pmod(hash(conds), 64))) = -1"
    return (
        lines.groupBy(*query_key)
        .agg(expr("count(*) > 1 AS repeated"), expr(f"{all_bits_set} AS crowded"))
        .filter("repeated")
    )


def build_signed_terms(
    lines: DataFrame, columns: Sequence[str], keys: Sequence[str] = ()
) -> Terms:
    """Split valid lines into :class:`Terms`. A query is identified by ``keys`` and ``q_id``."""
    query_key = [*keys, "q_id"]
    # String keys are shuffled as hashes. A query that collides and looks repeated still counts once.
    string_columns = {name for name, dtype in lines.dtypes if dtype == "string"}
    compact_keys = {
        f"_key_{i}": F.hash(key) if key in string_columns else col(key)
        for i, key in enumerate(keys)
    }
    repeated = repeated_lines(
        lines.select(*query_key, "conds").withColumns(compact_keys), list(compact_keys)
    )
    multi_line_texts = checkpoint(
        repeated.groupBy(*query_key, "conds", "crowded").count()
    )

    # Subtract the multi-line counts from the totals to avoid joining the query log a second time.
    single_texts = (
        lines.selectExpr(*keys, "conds", "1L AS count")
        .unionByName(multi_line_texts.selectExpr(*keys, "conds", "-count AS count"))
        .groupBy(*keys, "conds")
        .agg(expr("sum(count) AS sign"))
        .filter("sign > 0")
    )

    # A ``crowded`` query's conditions are never collected into one array: each is its own group.
    alternatives = (
        with_condition(multi_line_texts, columns)
        .groupBy(*query_key, "crowded", expr("if(crowded, xxhash64(condition), 0)"))
        .agg(expr("collect_set(struct(condition, 1 AS sign)) AS choices"))
    )
    shapes_sql = f"transform(choices, choice -> {constrained_columns_sql('choice.condition', columns)})"
    # Conditions with the same shape (set of constrained columns) are mutually exclusive, so a term
    # includes at most one per shape.
    max_terms_sql = """aggregate(
        array_distinct(shapes), 1D,
        (product, shape) -> product * (1 + size(shapes) - size(array_remove(shapes, shape))))"""
    terms_sql = f"""CASE
        WHEN crowded OR {max_terms_sql} > {_MAX_TERMS}
        THEN transform(choices, choice -> struct(choice.condition, int(NULL) AS sign))
        ELSE {_inclusion_exclusion("choices", columns)}
    END"""
    with_shapes = alternatives.selectExpr("*", f"{shapes_sql} AS shapes")
    return Terms(
        single_texts=single_texts,
        single=with_condition(single_texts, columns).drop("conds"),
        several=with_shapes.selectExpr(*query_key, f"inline({terms_sql})"),
        several_ids=multi_line_texts.select(*query_key).distinct(),
        several_texts=multi_line_texts.select(*query_key, "conds"),
    )


def assign_long_query_bits(
    multi_line_terms: DataFrame, keys: Sequence[str] = ()
) -> DataFrame | None:
    """Return the long queries' conditions with a unique bitmap slot (``_word``, ``_bit``) per query.

    Returns None if there are no long queries, which is the common case.
    """
    query_key = [*keys, "q_id"]
    conditions = multi_line_terms.filter("sign IS NULL").select(*query_key, "condition")
    if conditions.isEmpty():
        return None
    sorted_queries = (
        conditions.select(*query_key).distinct().sortWithinPartitions(*query_key)
    )
    numbered_queries = sorted_queries.selectExpr(
        "*", "monotonically_increasing_id() AS number"
    )
    bit_positions = numbered_queries.selectExpr(
        *query_key, "number DIV 64 AS _word", "int(number % 64) AS _bit"
    )
    return adaptive_join(conditions, bit_positions, query_key)


def match_long_queries(
    table: DataFrame,
    long_queries: DataFrame,
    row_key: Sequence[str],
    keys: Sequence[str] = (),
) -> DataFrame:
    """Return ``row_key, keys, _word, _bits``, with a bit set for each long query the row matches.

    The bitmasks deduplicate the matches of 64 queries at a time.
    """
    masks = long_queries.groupBy(*keys, "_word", "condition").agg(
        expr("bit_or(shiftleft(1L, _bit)) AS _bits")
    )
    by_row = match(table, masks).groupBy(*row_key, *keys, "_word")
    return by_row.agg(expr("bit_or(_bits) AS _bits"))


def _inclusion_exclusion(choices_sql: str, columns: Sequence[str]) -> str:
    """Build SQL that adds each alternative and subtracts its overlap with every earlier term."""
    field_pairs = [
        (f"term.condition.{c}", f"choice.condition.{c}", c)
        for c in map(quoted, columns)
    ]
    compatible_sql = " AND ".join(
        f"coalesce({a} = {b}, true)" for a, b, _ in field_pairs
    )
    conjunction_sql = ", ".join(
        f"coalesce({a}, {b}) AS {name}" for a, b, name in field_pairs
    )
    overlaps_sql = f"""transform(
        filter(terms, term -> {compatible_sql}),
        term -> struct(struct({conjunction_sql}) AS condition, -term.sign AS sign))"""
    return f"""aggregate(
        {choices_sql},
        slice({choices_sql}, 1, 0),
        (terms, choice) -> concat(terms, array(choice), {overlaps_sql}))"""
