"""SQL expressions that parse and validate workload conditions such as ``col_2=4;col_6=-1.25``.

Most lines are *simple*: they contain only lowercase names and short decimal numbers. A single regex
detects these, and they take a fast path that skips per-clause trimming and validation.
"""

import re
from collections.abc import Sequence

from keepset.functions.text import string_literal, to_number, trim_whitespace

_SIMPLE_NAME_PATTERN = "[a-z0-9_]+"
_SIMPLE_VALUE_PATTERN = "-?[0-9]{1,20}(?:[.][0-9]{1,20})?"


def _is_simple_condition(conds: str, name_pattern: str) -> str:
    return f"concat({conds}, ';.') RLIKE '^(?:(?:{name_pattern})={_SIMPLE_VALUE_PATTERN};){{1,32}}[.]$'"


def _split_tokens(conds: str) -> str:
    return f"split(coalesce({conds}, ''), ';')"


def parse_raw_clauses(conds: str) -> str:
    """Parse into ``array<struct<attr, value_text>>`` in order, dropping tokens without ``=``."""
    attr = trim_whitespace("substring_index(token, '=', 1)")
    value_text = trim_whitespace("substring(token, instr(token, '=') + 1)")
    return f"""transform(
        filter({_split_tokens(conds)}, token -> contains(token, '=')),
        token -> struct({attr} AS attr, {value_text} AS value_text))"""


def parse_typed_clauses(conds: str) -> str:
    """Parse into ``array<struct<attr, value>>`` with lowercase attributes. Bad values are null."""
    return f"""CASE
        WHEN {_is_simple_condition(conds, _SIMPLE_NAME_PATTERN)} THEN transform({_split_tokens(conds)}, token -> struct(
            substring_index(token, '=', 1) AS attr,
            double(substring_index(token, '=', -1)) + 0D AS value))
        ELSE transform({parse_raw_clauses(conds)}, clause -> struct(
            lower(clause.attr) AS attr,
            {to_number("clause.value_text")} AS value))
    END"""


def canonicalize_clauses(conds: str) -> str:
    """Deduplicate and sort the typed clauses so that equivalent lines compare equal."""
    return f"sort_array(array_distinct({parse_typed_clauses(conds)}))"


def find_clause_errors(conds: str, columns: Sequence[str]) -> str:
    """Return ``array<struct<reason, clause_no>>`` for clauses that are invalid for ``columns``."""
    known_attrs = ", ".join(string_literal(name.lower()) for name in columns)
    reason = f"""CASE
        WHEN clause.value IS NULL THEN 'bad_value'
        WHEN clause.attr NOT IN ({known_attrs}) THEN 'unknown_attribute'
    END"""
    validation_results = f"""transform(
        {parse_typed_clauses(conds)}, (clause, i) -> struct({reason} AS reason, i + 1 AS clause_no))"""
    return f"filter({validation_results}, verdict -> verdict.reason IS NOT NULL)"


def is_valid_condition(conds: str, columns: Sequence[str]) -> str:
    """Check whether every clause references one of ``columns`` and has a numeric value."""
    names = [name.lower() for name in columns]
    name_pattern = "|".join(
        name for name in names if re.fullmatch(_SIMPLE_NAME_PATTERN, name)
    )
    return f"({_is_simple_condition(conds, name_pattern)} OR size({find_clause_errors(conds, columns)}) = 0)"


def has_ignored_token(conds: str) -> str:
    """Check whether any non-blank token lacks ``=``, such as ``col_1>5``."""
    return f"""exists(
        {_split_tokens(conds)}, token -> NOT contains(token, '=') AND {trim_whitespace("token")} != '')"""


def is_contradictory(clauses: str) -> str:
    """Check whether a :func:`canonicalize_clauses` result has multiple values for an attribute."""
    return f"(size(array_distinct({clauses}.attr)) < size({clauses}))"
