"""Threshold-based text quality rules, compiled into a single projection of built-in functions."""

import csv
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    flatten,
    get,
    length,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from keepset.llm.corpus import let, unique_column_name

# The most common function words in English, German, French and Spanish.
STOP_WORDS = """
    the of and to a in is that it for on with as was be by this are at from or have not
    der die das und den von zu mit sich für des auf ist im nicht dem ein eine als
    de la le et les en un du une est que pour dans qui au par sur pas avec
    el y los se del las por con para una no su es al lo
""".split()

# Maps each ratio to its (numerator, denominator) counts.
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbol_ratio": ("n_symbols", "n_words"),
    "capital_ratio": ("n_capitals", "word_chars"),
    "letterless_word_ratio": ("n_letterless_words", "n_words"),
    "stop_word_ratio": ("n_stop_words", "n_words"),
    "repeat_word_ratio": ("n_repeat_words", "n_words"),
    "dup_line_ratio": ("n_dup_lines", "n_lines"),
    "bullet_line_ratio": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_ratio": ("n_ellipsis_lines", "n_lines"),
}


@dataclass(frozen=True)
class QualityRule:
    """A rule that passes when its signal (a count or a ratio) is within the inclusive bounds."""

    name: str
    signal: str
    at_least: float | None = None
    at_most: float | None = None


DEFAULT_RULES = (
    QualityRule("too_short", "n_words", at_least=50),
    QualityRule("repeated_phrases", "repeat_word_ratio", at_most=0.5),
    QualityRule("odd_word_length", "mean_word_length", at_least=3, at_most=12),
    QualityRule("many_symbols", "symbol_ratio", at_most=0.1),
    QualityRule("shouting", "capital_ratio", at_most=0.4),
    QualityRule("few_real_words", "letterless_word_ratio", at_most=0.3),
    QualityRule("few_stop_words", "stop_word_ratio", at_least=0.02),
    QualityRule("repeated_lines", "dup_line_ratio", at_most=0.5),
    QualityRule("only_bullets", "bullet_line_ratio", at_most=0.9),
    QualityRule("cut_off_lines", "ellipsis_line_ratio", at_most=0.5),
)


def read_rules(path: str) -> list[QualityRule]:
    """Read rules from a CSV file of ``name,signal,at_least,at_most``. Blank means unbounded."""
    with open(path, newline="", encoding="utf-8") as file:
        header, *rows = [row for row in csv.reader(file) if row] or [[]]
    if header != ["name", "signal", "at_least", "at_most"] or any(
        len(row) != 4 for row in rows
    ):
        raise ValueError(
            f"{path} must have the four columns name,signal,at_least,at_most"
        )
    return [
        QualityRule(
            name, signal, *(float(bound) if bound.strip() else None for bound in bounds)
        )
        for name, signal, *bounds in rows
    ]


def evaluate_quality(
    documents: DataFrame,
    rules: Sequence[QualityRule] = DEFAULT_RULES,
    stop_words: Iterable[str] = STOP_WORDS,
) -> DataFrame:
    """Add each text's counts and ratios, its ``failed_rules`` in rule order, and a ``kept`` flag.

    Words are split on ASCII whitespace and lines on line feeds; blank lines are ignored.
    ``n_repeat_words`` counts the words covered by trigrams that occur more than once in the text.
    Pass lowercase ``stop_words`` for languages other than the default four.

    Each row is evaluated independently, without a shuffle, so null ids and duplicate rows need no
    special handling. A null text is treated as empty, and a ratio with a zero denominator is 0.
    Runtime is O(n log n) in the text length, which is not capped. Other columns pass through, but
    output columns overwrite existing columns of the same name.
    """
    stop_words = list(stop_words)
    text = coalesce(col("text").cast("string"), lit(""))
    tokenized = struct(
        regexp_extract_all(text, lit(r"\S+"), 0).alias("words"),
        F.filter(split(text, "\n"), lambda line: line.rlike(r"\S")).alias("lines"),
    )
    counts = let(
        tokenized,
        lambda parts: _compute_text_counts(
            text, parts["words"], parts["lines"], stop_words
        ),
    )
    count_names = documents.select(counts).schema[0].dataType.names
    temp_col = unique_column_name(documents, "quality")
    evaluated_df = documents.withColumn(
        temp_col, let(counts, lambda row: _evaluate_rules(row, count_names, rules))
    )
    fields = evaluated_df.schema[temp_col].dataType.names
    return evaluated_df.withColumns(
        {field: col(temp_col)[field] for field in fields}
    ).drop(temp_col)


def _compute_text_counts(
    text: Column, words: Column, lines: Column, stop_words: list[str]
) -> Column:
    def count_matches(pattern: str) -> Column:
        return regexp_count(text, lit(pattern))

    def count_matching_lines(pattern: str) -> Column:
        return size(F.filter(lines, lambda line: line.rlike(pattern)))

    distinct_lines = array_distinct(transform(lines, lambda line: xxhash64(line)))
    counts = {
        "n_words": size(words),
        "word_chars": length(concat_ws("", words)),
        "n_symbols": count_matches(r"[#*$%&|<>]"),
        "n_capitals": count_matches(r"\p{Lu}"),
        "n_letterless_words": count_matches(r"(?<!\S)[^\s\p{L}]++(?!\S)"),
        "n_stop_words": size(
            F.filter(words, lambda word: lower(word).isin(stop_words))
        ),
        "n_repeat_words": when(size(words) > 3, _count_repeated_words(words)).otherwise(
            0
        ),
        "n_lines": size(lines),
        "n_dup_lines": size(lines) - size(distinct_lines),
        "n_bullet_lines": count_matching_lines(r"^\s*+[-*•‣◦·]\s"),
        "n_ellipsis_lines": count_matching_lines(r"(?:\.\.\.|…)\s*+\z"),
    }
    return _build_struct({name: count.cast("long") for name, count in counts.items()})


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated trigrams. Sorting by hash makes duplicates adjacent."""

    def count_covered_words(sorted_trigrams: Column) -> Column:
        def is_repeated(trigram: Column, i: Column) -> Column:
            previous = get(sorted_trigrams, i - 1)
            following = get(sorted_trigrams, i + 1)
            return (trigram["key"] == previous["key"]) | (
                trigram["key"] == following["key"]
            )

        positions = transform(
            F.filter(sorted_trigrams, is_repeated), lambda t: sequence(t.at, t.at + 2)
        )
        return size(array_distinct(flatten(positions)))

    def count_from_hashes(hashes: Column) -> Column:
        sorted_trigrams = sort_array(
            transform(hashes, lambda key, i: _build_struct({"key": key, "at": i}))
        )
        all_distinct = size(array_distinct(hashes)) == size(hashes)
        return when(all_distinct, 0).otherwise(
            let(sorted_trigrams, count_covered_words)
        )

    trigram_ends = F.slice(words, 3, size(words) - 2)
    return let(
        transform(trigram_ends, lambda word, i: xxhash64(words[i], words[i + 1], word)),
        count_from_hashes,
    )


def _evaluate_rules(
    counts: Column, count_names: Sequence[str], rules: Sequence[QualityRule]
) -> Column:
    signals = {name: counts[name] for name in count_names}
    for name, (numerator, denominator) in RATIOS.items():
        signals[name] = coalesce(
            try_divide(counts[numerator], counts[denominator]), lit(0.0)
        )
    violations = array(
        *(when(_violates_rule(rule, signals), rule.name) for rule in rules)
    )
    failed_rules = array_compact(violations.cast("array<string>"))
    return _build_struct(
        signals | {"failed_rules": failed_rules, "kept": size(failed_rules) == 0}
    )


def _violates_rule(rule: QualityRule, signals: Mapping[str, Column]) -> Column:
    if rule.signal not in signals:
        raise ValueError(f"rule {rule.name!r} must test one of {', '.join(signals)}")
    value = signals[rule.signal]
    return (value < lit(rule.at_least)) | (value > lit(rule.at_most))


def _build_struct(fields: Mapping[str, Column]) -> Column:
    return struct(*(value.alias(name) for name, value in fields.items()))
