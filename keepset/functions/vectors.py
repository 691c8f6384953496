"""SQL expressions for vector operations on a row's feature columns.

Sums are expanded term by term to keep them inside whole-stage code generation.
"""

from collections.abc import Iterable, Sequence

from keepset.functions.text import double_literal, quoted, string_literal


def total(terms: Iterable[str]) -> str:
    return "(" + (" + ".join(terms) or "0D") + ")"


def is_complete(features: Sequence[str]) -> str:
    """Check whether all features are non-null."""
    return (
        "("
        + (" AND ".join(f"{quoted(name)} IS NOT NULL" for name in features) or "true")
        + ")"
    )


def as_vector(features: Sequence[str]) -> str:
    return f"CAST(array({', '.join(map(quoted, features))}) AS ARRAY<DOUBLE>)"


def extract_named_values(names: str, values: str, columns: Sequence[str]) -> list[str]:
    """Extract each of ``columns`` from parallel arrays of lowercase names and values."""
    return [
        f"get({values}, int(array_position({names}, {string_literal(name.lower())})) - 1)"
        f" AS {quoted(name)}"
        for name in columns
    ]


def l2_norm(features: Sequence[str]) -> str:
    return f"sqrt({total(f'{column} * {column}' for column in map(quoted, features))})"


def dot(features: Sequence[str], point: Sequence[float]) -> str:
    """Return the dot product of the row's features with a constant point."""
    pairs = zip(features, point, strict=True)
    return total(f"{quoted(name)} * {double_literal(value)}" for name, value in pairs)


def squared_distance(left: Iterable[str], right: Iterable[str]) -> str:
    """Return the squared Euclidean distance between two lists of expressions."""
    return total(f"pow({a} - {b}, 2)" for a, b in zip(left, right, strict=True))


def squared_distance_to(features: Sequence[str], point: Sequence[float]) -> str:
    """Return the squared Euclidean distance from the row's features to a constant point."""
    return squared_distance(map(quoted, features), map(double_literal, point))


def valid_vector_or_null(array: str, dim: int) -> str:
    """Cast the array to doubles if it has exactly ``dim`` elements, all finite; otherwise null."""
    return f"""CASE
        WHEN size({array}) = {dim} AND forall({array}, x -> abs(double(x)) < double('inf'))
        THEN transform({array}, x -> double(x) + 0D)
    END"""
