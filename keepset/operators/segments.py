"""Compute one selection per query log segment, such as a calling application or a week."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from keepset.functions.periods import utc_week
from keepset.operators.alternatives import Terms, build_signed_terms
from keepset.operators.matching import with_condition
from keepset.operators.popularity import popularity_by_slot
from keepset.operators.selection import popularity_order
from keepset.plans.joins import adaptive_join
from keepset.plans.ranking import ranked_top_rows, top_per_group
from keepset.plans.storage import checkpoint_with, materialize
from keepset.schema import validate_budget, query_columns


def select_per_segment(
    table: DataFrame, lines: DataFrame, segment_col: str, budget: int
) -> DataFrame:
    """Apply Method 1 per non-null segment, returning ``segment_col`` and ``rank, row_id, pop``.

    All segments are scored in one pass over the table. Rows with ``pop`` 0 fill any unused budget.
    """
    validate_budget(budget)
    lines = lines.filter(f"{segment_col} IS NOT NULL").select(
        segment_col, "q_id", "conds"
    )
    columns = query_columns(table)
    terms = build_signed_terms(lines, columns, [segment_col])

    # The texts cover all segments, even those with no satisfiable line, which saves a log scan.
    texts = materialize(terms.single_texts, "segment-texts")
    terms = terms._replace(
        single_texts=texts, single=with_condition(texts, columns).drop("conds")
    )
    segments = (
        texts.select(segment_col)
        .union(terms.several_texts.select(segment_col))
        .distinct()
    )

    slots, pops = _score_segments(table, terms, segment_col, segments)
    picks = _most_popular_by_slot(pops, budget)
    return picks.join(slots, "slot").select(segment_col, "rank", "row_id", "pop")


def with_week(lines: DataFrame) -> DataFrame:
    """Return ``week_start, q_id, conds`` for the lines with a non-null ``issued_at``."""
    dated_lines = lines.filter("issued_at IS NOT NULL")
    return dated_lines.selectExpr(
        f"{utc_week('issued_at')} AS week_start", "q_id", "conds"
    )


def compute_weekly_drift(table: DataFrame, lines: DataFrame, budget: int) -> DataFrame:
    """Measure selection drift, returning ``week_start, n_queries, own_hits, carried_hits, jaccard``.

    ``own_hits`` sums a week's popularity over its own Method 1 selection, and ``carried_hits``
    over the selection of the previous week that had queries. ``jaccard`` is the Jaccard
    similarity of the two selections.
    """
    validate_budget(budget)
    lines = with_week(lines)
    query_counts = lines.groupBy("week_start").agg(
        expr("count(DISTINCT q_id) AS n_queries")
    )
    terms = build_signed_terms(lines, query_columns(table), ["week_start"])
    weeks, pops = _score_segments(table, terms, "week_start", query_counts)

    picks = _most_popular_by_slot(pops, budget)
    membership = (
        picks.selectExpr(
            "row_id", "stack(2, slot, true, slot + 1, false) AS (slot, own)"
        )
        .groupBy("row_id", "slot")
        .agg(expr("any(own) AS own"), expr("any(NOT own) AS carried"))
    )
    weekly_metrics = (
        adaptive_join(pops, membership, ["row_id"])
        .selectExpr("*", "get(pops, int(slot - first_slot)) AS pop")
        .filter("pop IS NOT NULL")
        .groupBy("slot")
        .agg(
            expr("sum(if(own, pop, 0)) AS own_hits"),
            expr("sum(if(carried, pop, NULL)) AS carried_hits"),
            expr("if(slot = 0, NULL, count_if(own AND carried) / count(*)) AS jaccard"),
        )
    )
    return weeks.join(weekly_metrics, "slot", "left").selectExpr(
        "week_start",
        "n_queries",
        "coalesce(own_hits, 0) AS own_hits",
        "carried_hits",
        "jaccard",
    )


def _score_segments(
    table: DataFrame, terms: Terms, segment_col: str, segments: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the segments with a zero-based ``slot`` in sort order, and the popularity by slot."""
    segments, (n_segments,) = checkpoint_with(segments, "count(*)")
    ranked = ranked_top_rows(segments, [segment_col], n_segments)
    slots = ranked.selectExpr("*", "rank - 1L AS slot").drop("rank")
    slot_lookup = slots.select(segment_col, "slot")
    single_terms, multi_terms = (
        adaptive_join(part, slot_lookup, [segment_col])
        for part in (terms.single, terms.several)
    )
    slot_terms = terms._replace(
        single=single_terms.drop(segment_col), several=multi_terms.drop(segment_col)
    )
    return slots, materialize(
        popularity_by_slot(table, slot_terms, n_segments), "segment-popularity"
    )


def _most_popular_by_slot(pops: DataFrame, budget: int) -> DataFrame:
    """Return each slot's top rows as ``slot, rank, row_id, pop``, without a full sort per slot.

    Rows are hashed into more buckets than the budget. The bucket maxima come from distinct rows,
    so the ``budget``-th largest is a lower bound on the ``pop`` of every selected row. Any number
    of rows may tie at that bound. If every bucket reaches it, an extra scan finds the minimum
    tied id per bucket, which bounds the selected ids in the same way.
    """
    scores = pops.selectExpr("*", "posexplode(pops) AS (offset, pop)").selectExpr(
        "first_slot + offset AS slot", "row_id", "pop"
    )
    n_buckets = 2 * budget + 1
    bucket = expr(f"pmod(hash(row_id), {n_buckets})")
    bucket_maxima = scores.groupBy("slot", bucket).agg(expr("max(pop) AS top"))
    ranked_maxima = top_per_group(bucket_maxima, ["slot"], [desc("top")], n_buckets)
    lower_bounds = ranked_maxima.groupBy("slot").agg(
        expr(f"max(if(rank = {budget}, top, NULL)) AS floor"),
        expr("min(top) AS lowest_top"),
    )
    lower_bounds, (n_tied_slots,) = checkpoint_with(
        lower_bounds, "count_if(lowest_top = floor)"
    )
    candidates = adaptive_join(
        scores, lower_bounds.select("slot", "floor"), ["slot"], "left"
    )
    candidates = candidates.filter("pop >= coalesce(floor, 0)")

    if n_tied_slots:
        tied = candidates.filter("pop = floor AND row_id IS NOT NULL")
        min_ids = tied.groupBy("slot", bucket).agg(expr("min(row_id) AS last_id"))
        cutoff_ids = top_per_group(min_ids, ["slot"], ["last_id"], budget).filter(
            f"rank = {budget}"
        )
        candidates = adaptive_join(
            candidates, cutoff_ids.select("slot", "last_id"), ["slot"], "left"
        )
        candidates = candidates.filter(
            "last_id IS NULL OR pop > floor OR row_id <= last_id"
        )
    return top_per_group(
        candidates.drop("floor", "last_id"), ["slot"], popularity_order(), budget
    )
