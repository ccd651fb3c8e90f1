"""UTC date arithmetic on epoch values, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import call_function, col, date_from_unix_date, lit, pmod

MINUTE_MS = 60_000
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS


def round_down(value: Column | str, unit: int) -> Column:
    """Round ``value`` down to a multiple of ``unit``. Also handles negative (pre-1970) values."""
    value = col(value) if isinstance(value, str) else value
    return value - pmod(value, lit(unit))


def floor_div(value: Column | str, unit: int) -> Column:
    """Floor-divide ``value`` by ``unit`` without casting to double."""
    return call_function("div", round_down(value, unit), lit(unit))


def utc_day(epoch_ms: Column | str) -> Column:
    return date_from_unix_date(floor_div(epoch_ms, DAY_MS).cast("int"))
