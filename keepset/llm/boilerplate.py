"""Per-site line deduplication: drop lines that appear on too many pages of the same host."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    lit,
    lower,
    posexplode_outer,
    regexp_replace,
    sequence,
    split,
    struct,
    transform,
    try_parse_url,
    when,
    xxhash64,
)

from keepset.llm.corpus import unique_column_name
from keepset.plans.joins import adaptive_join
from keepset.plans.storage import materialize


def extract_host(url: Column | str) -> Column:
    """Return the lowercase host of a URL without a leading ``www.``, or null if it has none."""
    return regexp_replace(lower(try_parse_url(url, lit("HOST"))), r"^www\.", "")


def drop_boilerplate_lines(
    documents: DataFrame,
    host: Column | str = "source",
    max_ratio: float = 0.02,
    min_pages: int = 3,
) -> DataFrame:
    """Remove from ``text`` every line that appears on more than ``max_ratio`` of its host's pages.

    The line must also appear on at least ``min_pages`` pages, so that small sites are not emptied.
    Text is split on line feeds, and lines are compared by hash after trimming ASCII whitespace. A
    page counts once per line, and blank lines are always kept. Adds or overwrites ``n_lines`` and
    ``n_dropped_lines``; all other columns pass through.

    Each row is one page and is returned even if it is a duplicate, has a null ``doc_id`` or loses
    all its lines. Null text stays null. Pages with a null host form one site. Lines exactly at
    ``max_ratio`` are kept. Runtime is linear in text length, and only line hashes are shuffled.
    """
    if not 0 <= max_ratio <= 1:
        raise ValueError(f"max_ratio must lie between 0 and 1, not {max_ratio}")
    page_col, dropped_col, lines_col = (
        unique_column_name(documents, name) for name in ("page", "dropped", "lines")
    )
    page_key = struct(col("doc_id"), xxhash64(host, "text").alias("content"))
    pages = documents.withColumn(page_col, page_key)

    line_hashes = transform(split("text", "\n"), _hash_line)
    hashed = pages.select(
        page_col, xxhash64(host).alias("site"), line_hashes.alias("hashes")
    )
    frequent_lines = _find_frequent_lines(hashed, max_ratio, min_pages)
    exploded = hashed.select(
        page_col, "site", posexplode_outer("hashes").alias("number", "line")
    )
    matches = adaptive_join(exploded, frequent_lines, ["site", "line"], "left_semi")
    lines_to_drop = matches.groupBy(page_col).agg(
        collect_set("number").alias(dropped_col)
    )

    joined = adaptive_join(pages, lines_to_drop, [page_col], "left").withColumn(
        lines_col, split("text", "\n")
    )
    kept_indices = array_except(
        sequence(lit(0), array_size(lines_col) - 1), dropped_col
    )
    cleaned_text = array_join(
        transform(kept_indices, lambda i: col(lines_col)[i]), "\n"
    )
    output_cols = {
        "text": when(col(dropped_col).isNull(), col("text")).otherwise(cleaned_text),
        "n_lines": coalesce(array_size(lines_col), lit(0)).cast("long"),
        "n_dropped_lines": coalesce(array_size(dropped_col), lit(0)).cast("long"),
    }
    return joined.withColumns(output_cols).drop(page_col, dropped_col, lines_col)


def _hash_line(line: Column) -> Column:
    trimmed = btrim(line, lit(" \t\v\f\r"))
    return when(trimmed != "", xxhash64(trimmed))


def _find_frequent_lines(
    pages: DataFrame, max_ratio: float, min_pages: int
) -> DataFrame:
    """Return the ``site`` and ``line`` hashes of boilerplate. Both counts aggregate map-side."""
    lines = pages.select("site", explode(array_distinct("hashes")).alias("line"))
    line_counts = (
        lines.dropna().groupBy("site", "line").agg(count("*").alias("n_pages"))
    )
    repeated_lines = materialize(
        line_counts.filter(col("n_pages") >= min_pages), "repeated-lines"
    )
    site_totals = pages.groupBy("site").agg(count("*").alias("site_pages"))
    line_stats = adaptive_join(
        repeated_lines, site_totals.filter(col("site_pages") >= min_pages), ["site"]
    )
    return line_stats.filter(col("n_pages") / col("site_pages") > max_ratio).select(
        "site", "line"
    )
