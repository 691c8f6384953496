"""Popularity for tables with duplicate ids: rows with the same key form a *pool* and share hits.

A query line must be satisfied by a single row; values from different rows are never combined.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, expr

from keepset.functions.text import quoted
from keepset.operators.alternatives import Terms, build_signed_terms
from keepset.operators.matching import match, assign_condition_ids, with_condition
from keepset.operators.popularity import bitmap_matcher, with_popularity
from keepset.operators.workload import filter_valid_lines
from keepset.plans.joins import adaptive_join
from keepset.plans.ranking import with_rank
from keepset.plans.storage import checkpoint, materialize
from keepset.schema import query_columns

# Above these condition counts, a query's or pool's hits are enumerated instead of its condition
# pairs.
_PAIRED_PER_QUERY = 32
_PAIRED_PER_POOL = 256


def has_null_or_duplicate_ids(table: DataFrame) -> bool:
    """Return whether any ``row_id`` is null or duplicated. Only the ids are shuffled."""
    return (
        not table.groupBy("row_id")
        .count()
        .filter("count > 1 OR row_id IS NULL")
        .isEmpty()
    )


def score_pooled(
    table: DataFrame, workload: DataFrame, labels: Sequence[str] = ()
) -> DataFrame:
    """Add the ``pop`` of each ``row_id`` for a raw workload. Null ids get 0.

    ``labels`` lists the non-feature columns. The added ``_number`` column is a unique row number,
    ordered by id (nulls last) and then by the labels.
    """
    columns = query_columns(table.drop(*labels))
    order = [asc_nulls_last("row_id"), *map(quoted, [*labels, *columns[1:]])]
    numbered = with_rank(table, order, "_number")
    pooled = with_pooled_popularity(
        numbered, filter_valid_lines(workload, columns), columns, ["row_id"]
    )
    return materialize(
        pooled.withColumn("pop", expr("if(row_id IS NULL, 0, pop)")), "pooled"
    )


def with_pooled_popularity(
    rows: DataFrame, lines: DataFrame, columns: Sequence[str], pool_keys: Sequence[str]
) -> DataFrame:
    """Add ``pop``, pooled by ``pool_keys``. Rows with a null key are scored individually."""
    input_cols = [quoted(name) for name in dict.fromkeys([*pool_keys, *columns])]
    keyed_rows = rows.dropna(subset=list(pool_keys))
    distinct_rows = checkpoint(keyed_rows.select(*input_cols).distinct())
    multi_row_pools = (
        distinct_rows.groupBy(*pool_keys).count().filter("count > 1").select(*pool_keys)
    )
    variants = adaptive_join(distinct_rows, multi_row_pools, pool_keys, "left_semi")
    output_cols = [quoted(name) for name in rows.columns]
    if bitmap_matcher(lines, columns):
        hits = match(
            variants, with_condition(lines, columns).select("q_id", "condition")
        )
        pooled = hits.groupBy(*pool_keys).agg(expr("count(DISTINCT q_id) AS _pooled"))
        joined = adaptive_join(
            with_popularity(rows, lines, columns), pooled, pool_keys, "left"
        )
        return joined.selectExpr(*output_cols, "coalesce(_pooled, pop) AS pop")

    has_null_key = " OR ".join(f"{quoted(name)} IS NULL" for name in pool_keys)
    unpooled = rows.filter(has_null_key).unionByName(
        distinct_rows, allowMissingColumns=True
    )
    terms = build_signed_terms(lines, columns).stored()
    scored = materialize(with_popularity(unpooled, lines, columns, terms), "unpooled")
    mixed_pops = _count_mixed_pools(
        checkpoint(variants), lines, columns, pool_keys, terms
    )
    row_pops = scored.filter(f"NOT ({has_null_key})").select(*pool_keys, "pop")
    pooled = (
        row_pops.unionByName(mixed_pops)
        .groupBy(*pool_keys)
        .agg(expr("max(pop) AS pop"))
    )
    return (
        adaptive_join(keyed_rows, pooled, pool_keys)
        .select(*output_cols, "pop")
        .unionByName(scored.filter(has_null_key))
    )


def _count_mixed_pools(
    variants: DataFrame,
    lines: DataFrame,
    columns: Sequence[str],
    pool_keys: Sequence[str],
    terms: Terms | None = None,
) -> DataFrame:
    """Compute ``pop`` for pools where no single row satisfies all of the pool's matched conditions.

    Every other pool has the popularity of its best row. Summing a pool's matched signed terms
    counts each query once, unless the query is *torn*: its matched lines are split across rows,
    with no single row satisfying all of them. Only potentially torn queries are therefore
    enumerated, to correct their counts.
    """
    single_terms, multi_terms, conditions = _assign_term_condition_ids(
        terms or build_signed_terms(lines, columns), columns
    )
    hash_inputs = ", ".join(f"{col} IS NULL, {col}" for col in map(quoted, columns))
    matches = match(variants, conditions).selectExpr(
        *pool_keys, f"xxhash64({hash_inputs}) _key", "_number"
    )
    matches = materialize(matches, "matches")
    mixed_matches = materialize(
        adaptive_join(matches, _find_mixed_pools(matches, pool_keys), pool_keys),
        "satisfied",
    )
    owner_key = expr("if(any(_key = _best), NULL, min(_key)) AS _key")
    pool_conditions = materialize(
        mixed_matches.groupBy(*pool_keys, "small", "_number").agg(owner_key),
        "mixed-pools",
    )

    torn_queries = _torn_queries(
        pool_conditions.filter("small"),
        mixed_matches,
        multi_terms.filter("short AND line"),
        pool_keys,
    )
    join_keys = [*pool_keys, "_number"]
    hit_parts = [
        adaptive_join(torn_queries, multi_terms.filter("short"), ["q_id"]).join(
            pool_conditions, join_keys, "left_semi"
        ),
        adaptive_join(
            pool_conditions.filter("small"),
            multi_terms.filter("NOT short"),
            ["_number"],
        ),
        adaptive_join(pool_conditions.filter("NOT small"), multi_terms, ["_number"]),
    ]
    hit_keys = [*pool_keys, "q_id", "weight"]
    hits = reduce(
        DataFrame.union, (part.select(*hit_keys, "sign") for part in hit_parts)
    )
    corrections = hits.groupBy(*hit_keys).agg(expr("weight * (1 - sum(sign)) AS pop"))

    signs = single_terms.union(multi_terms.selectExpr("_number", "sign * weight"))
    totals = signs.groupBy("_number").agg(expr("sum(sign) AS pop"))
    counts = adaptive_join(pool_conditions, totals, ["_number"]).select(
        *pool_keys, "pop"
    )
    return (
        counts.union(corrections.select(*pool_keys, "pop"))
        .groupBy(*pool_keys)
        .agg(expr("sum(pop) AS pop"))
    )


def _find_mixed_pools(matches: DataFrame, pool_keys: Sequence[str]) -> DataFrame:
    """Return the pools that satisfy more conditions than their ``_best`` row.

    ``small`` flags the pools with few enough conditions to enumerate them in pairs.
    """
    counts_by_row = matches.groupBy(*pool_keys, "_key").count()
    best_rows = counts_by_row.groupBy(*pool_keys).agg(
        expr("max(count) most"), expr("max_by(_key, count) _best")
    )
    counts_by_pool = (
        matches.select(*pool_keys, "_number").distinct().groupBy(*pool_keys).count()
    )
    mixed_pools = counts_by_pool.join(best_rows, list(pool_keys)).filter("count > most")
    return mixed_pools.selectExpr(
        *pool_keys, "_best", f"count <= {_PAIRED_PER_POOL} AS small"
    )


def _assign_term_condition_ids(
    terms: Terms, columns: Sequence[str]
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return single-line query terms, multi-line query terms, and the conditions with their ids.

    Queries with identical lines are deduplicated, with their count in ``weight``. On each
    multi-line term, ``line`` flags whether it is one of the query's lines, and ``short`` whether
    the query has few enough lines to enumerate them in pairs.
    """
    texts = terms.several_texts.selectExpr("*", "0L AS sign", "true AS line")
    texts = with_condition(texts, columns).unionByName(
        terms.single, allowMissingColumns=True
    )
    all_terms = texts.drop("conds").unionByName(terms.several, allowMissingColumns=True)
    all_terms, conditions = assign_condition_ids(all_terms)
    agg_exprs = [
        "sum(sign) AS sign",
        "count(line) > 0 AS line",
        "any(sign IS NULL) AS long",
    ]
    all_terms = checkpoint(
        all_terms.groupBy("q_id", "_number").agg(*map(expr, agg_exprs))
    )

    multi_terms = all_terms.filter("q_id IS NOT NULL")
    fingerprint = (
        "struct(bit_xor(xxhash64(0, _number)), bit_xor(xxhash64(1, _number))) AS kind"
    )
    is_short = f"count(*) <= {_PAIRED_PER_QUERY} AND NOT any(long) AS short"
    queries = (
        multi_terms.filter("line")
        .groupBy("q_id")
        .agg(expr(fingerprint), expr(is_short))
    )
    by_fingerprint = queries.groupBy("kind", "short")
    unique_queries = by_fingerprint.agg(
        expr("min(q_id) AS q_id"), expr("count(*) AS weight")
    ).drop("kind")
    multi_terms = adaptive_join(multi_terms, unique_queries, ["q_id"])
    return (
        all_terms.filter("q_id IS NULL").select("_number", "sign"),
        checkpoint(multi_terms),
        conditions,
    )


def _torn_queries(
    wanted: DataFrame, matches: DataFrame, lines: DataFrame, pool_keys: Sequence[str]
) -> DataFrame:
    """Return the pool keys and ``q_id`` of all torn queries, possibly with a few false positives.

    ``wanted`` has one row per pool and matched condition. If the best row fails a condition,
    ``_key`` identifies another row that satisfies it. A torn query has a line with such a
    condition, plus another line that the identified row fails.
    """
    row_key = [*pool_keys, "_key"]
    wanted = wanted.select(*row_key, "_number")
    assigned = wanted.filter("_key IS NOT NULL")
    unmatched = (
        assigned.select(*row_key).distinct().join(wanted.drop("_key"), list(pool_keys))
    )
    unmatched = unmatched.join(matches, [*row_key, "_number"], "left_anti")
    pairs = assigned.join(
        unmatched.withColumnRenamed("_number", "other"), row_key
    ).selectExpr(
        *pool_keys, "least(_number, other) AS low", "greatest(_number, other) AS high"
    )
    low, high = (
        lines.selectExpr("q_id", f"_number AS {name}") for name in ("low", "high")
    )
    candidates = adaptive_join(
        pairs, low.join(high, "q_id").filter("low < high"), ["low", "high"], rare=True
    )
    return checkpoint(candidates.select(*pool_keys, "q_id").distinct())
