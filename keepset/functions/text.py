"""SQL expressions for quoting identifiers and parsing values from raw text."""

# Characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Decimal notation only: a plain cast would also accept "NaN", "1d" and hexadecimal floats.
NUMBER_PATTERN = "^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$"
INTEGER_PATTERN = "^[+-]?[0-9]+$"


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def string_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def double_literal(value: float) -> str:
    return f"double('{float(value)!r}')"


def as_double(name: str) -> str:
    """Cast a column of any type to double, returning null for non-numeric values."""
    return f"try_cast({quoted(name)} AS DOUBLE)"


def trim_whitespace(text: str) -> str:
    return f"btrim({text}, '{WHITE_SPACE}')"


def split_csv_fields(line: str) -> str:
    """Split a line on every comma and trim the fields. Lines of visible ASCII skip the trim."""
    return f"""CASE
        WHEN {line} RLIKE '[^!-~]' THEN transform(split({line}, ','), field -> {trim_whitespace("field")})
        ELSE split({line}, ',')
    END"""


def finite_or_null(value: str) -> str:
    """Replace NaN and infinities with null, and normalize -0.0 to 0.0."""
    return f"if(abs({value}) < double('inf'), {value} + 0D, NULL)"


def to_number(text: str) -> str:
    """Parse already trimmed text as a finite double, returning null if it is invalid."""
    return f"if({text} RLIKE '{NUMBER_PATTERN}', {finite_or_null(f'try_cast({text} AS DOUBLE)')}, NULL)"


def to_integer(text: str) -> str:
    """Parse already trimmed text as a 64-bit integer, returning null if it is invalid."""
    return f"if({text} RLIKE '{INTEGER_PATTERN}', try_cast({text} AS BIGINT), NULL)"
