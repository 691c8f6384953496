"""SQL expressions that truncate to the UTC hour, day or week, regardless of session time zone."""

_HOUR_MICROS = 3_600_000_000
_DAY_MICROS = 24 * _HOUR_MICROS


def _floor_micros(timestamp: str, interval_micros: int) -> str:
    return f"(unix_micros({timestamp}) - pmod(unix_micros({timestamp}), {interval_micros}))"


def utc_hour(timestamp: str) -> str:
    """Truncate a timestamp to the start of its UTC hour."""
    return f"timestamp_micros({_floor_micros(timestamp, _HOUR_MICROS)})"


def utc_day(timestamp: str) -> str:
    return f"date_from_unix_date(int({_floor_micros(timestamp, _DAY_MICROS)} DIV {_DAY_MICROS}))"


def utc_week(timestamp: str) -> str:
    """Return the date of the Monday that starts the timestamp's UTC week."""
    return f"trunc({utc_day(timestamp)}, 'week')"
