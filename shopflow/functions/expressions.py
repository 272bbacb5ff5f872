"""Column expressions.

Every time conversion here is independent of the session time zone: epochs
are added to the zone-less timestamp 1970-01-01 00:00:00, which gives the UTC
wall clock, and ``convert_timezone`` moves that wall clock into the shop's
zone. Nothing reads the current clock.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopflow.schema import BEHAVIORS

# Characters treated as surrounding white space in codes: space, tab, CR, LF.
ASCII_WS = " \t\r\n"

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _epoch_ntz() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def strip_ascii_ws(c: str | Column) -> Column:
    """Strip leading and trailing space, tab, CR and LF (nothing else)."""
    return F.btrim(_col(c), F.lit(ASCII_WS))


def ascii_lower(c: str | Column) -> Column:
    """Lower-case ASCII letters only; other characters are left as they are."""
    return F.translate(_col(c), _UPPER, _LOWER)


def normalize_behavior(c: str | Column) -> Column:
    """Behaviour code with surrounding ASCII white space removed, ASCII lower-cased."""
    return ascii_lower(strip_ascii_ws(c))


def epoch_seconds_to_local(c: str | Column, tz: str, fixed_offset: int | None = None) -> Column:
    """Unix seconds -> shop-local wall-clock ``timestamp_ntz`` in zone ``tz``.

    ``fixed_offset`` (seconds east of UTC) may be given when every value
    converted lies where the zone has that one offset
    (:meth:`ShopRules.fixed_offset_seconds`); the conversion is then one
    addition instead of a zone-rule lookup per row.
    """
    if fixed_offset is not None:
        return F.timestamp_add("SECOND", _col(c) + F.lit(fixed_offset), _epoch_ntz())
    utc_wall = F.timestamp_add("SECOND", _col(c), _epoch_ntz())
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), utc_wall)


def instant_to_utc_wall(c: str | Column) -> Column:
    """A zoned ``timestamp`` instant -> its UTC wall clock as ``timestamp_ntz``."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(_col(c)), _epoch_ntz())


def instant_to_local(c: str | Column, tz: str, fixed_offset: int | None = None) -> Column:
    """A zoned ``timestamp`` instant -> wall clock in ``tz`` as ``timestamp_ntz``.

    ``fixed_offset`` as for :func:`epoch_seconds_to_local`.
    """
    if fixed_offset is not None:
        return F.timestamp_add("SECOND", F.lit(fixed_offset), instant_to_utc_wall(c))
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), instant_to_utc_wall(c))


def ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """Unrounded double fraction, NULL when the denominator is 0 or NULL."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))


def add_calendar_columns(df: DataFrame, ts: str = "ts") -> DataFrame:
    """Add ``event_date``, ``week_start`` (Monday), ``weekday`` (Monday 1) and ``hour``."""
    event_date = F.to_date(F.col(ts))
    return df.withColumns(
        {
            "event_date": event_date,
            "week_start": F.trunc(event_date, "week"),
            "weekday": (F.weekday(event_date) + F.lit(1)).cast("int"),
            "hour": F.hour(F.col(ts)).cast("int"),
        }
    )


def behavior_flags(df: DataFrame, behavior: str = "behavior") -> DataFrame:
    """Add 0/1 integer columns ``is_pv``, ``is_fav``, ``is_cart``, ``is_buy``."""
    return df.withColumns(
        {f"is_{b}": (F.col(behavior) == F.lit(b)).cast("int") for b in BEHAVIORS}
    )
