"""Canonical schemas, behaviour codes and the shop's cleaning rules."""

from __future__ import annotations

import datetime as _dt
import functools
from dataclasses import dataclass
from zoneinfo import ZoneInfo

from pyspark.sql import types as T

# Canonical behaviour codes: click, favourite, add to cart, purchase.
BEHAVIORS = ("pv", "fav", "cart", "buy")

# Columns that identify one event; rows agreeing on all of them are copies.
EVENT_KEY = ("user_id", "item_id", "category_id", "behavior", "ts")

# Columns of the canonical behaviour table.
CANONICAL_COLUMNS = EVENT_KEY + ("amount",)

AMOUNT_TYPE = T.DecimalType(18, 2)

BEHAVIOR_LOG_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("item_id", T.LongType()),
        T.StructField("category_id", T.LongType()),
        T.StructField("behavior", T.StringType()),
        T.StructField("ts", T.LongType()),
        T.StructField("amount", AMOUNT_TYPE),
        T.StructField("received_at", T.TimestampType()),
    ]
)

BATCH_MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("landing_id", T.LongType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("declared_lines", T.LongType()),
    ]
)

BEHAVIOR_LINES_SCHEMA = T.StructType(
    [
        T.StructField("landing_id", T.LongType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

PARTNER_EVENTS_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("member_id", T.LongType()),
        T.StructField("sku_id", T.LongType()),
        T.StructField("category_id", T.LongType()),
        T.StructField("action", T.StringType()),
        T.StructField("occurred_at", T.TimestampType()),
        T.StructField("sent_at", T.TimestampType()),
        T.StructField("attrs", T.StringType()),
    ]
)

BEHAVIOR_CODES_SCHEMA = T.StructType(
    [
        T.StructField("code", T.StringType()),
        T.StructField("behavior", T.StringType()),
        T.StructField("description", T.StringType()),
    ]
)

TABLE_SCHEMAS = {
    "behavior_log": BEHAVIOR_LOG_SCHEMA,
    "batch_manifest": BATCH_MANIFEST_SCHEMA,
    "behavior_lines": BEHAVIOR_LINES_SCHEMA,
    "partner_events": PARTNER_EVENTS_SCHEMA,
    "behavior_codes": BEHAVIOR_CODES_SCHEMA,
}

CANONICAL_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("item_id", T.LongType()),
        T.StructField("category_id", T.LongType()),
        T.StructField("behavior", T.StringType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("amount", AMOUNT_TYPE),
    ]
)


@dataclass(frozen=True)
class ShopRules:
    """Where and when events count.

    ``start`` and ``end`` are shop-local dates bounding the valid event window,
    half-open ``[start, end)``; ``tz`` is the shop's time zone, in which every
    calendar column (date, hour, weekday, week) is taken.
    """

    start: str = "2025-03-03"
    end: str = "2025-04-14"
    tz: str = "Asia/Shanghai"

    def epoch_bounds(self) -> tuple[int, int]:
        """The window as Unix seconds, half-open."""
        return local_date_to_epoch(self.start, self.tz), local_date_to_epoch(self.end, self.tz)

    def fixed_offset_seconds(self) -> int | None:
        """The zone's UTC offset in seconds if it is the same all through the window, else None.

        Checked hour by hour from a day before the window to a day after, so
        a daylight-saving or other change inside the window gives None. Rows
        inside the window can then be moved to local time by adding a
        constant instead of looking up zone rules per row.
        """
        lo, hi = self.epoch_bounds()
        return _constant_offset(self.tz, lo - 86400, hi + 86400)

    def narrowed(self, start: str | None = None, end: str | None = None) -> "ShopRules":
        """These rules restricted to ``[start, end)`` as well (dates as yyyy-MM-dd)."""
        new_start = max(self.start, start) if start else self.start
        new_end = min(self.end, end) if end else self.end
        if new_end < new_start:
            new_end = new_start
        return ShopRules(new_start, new_end, self.tz)


@functools.lru_cache(maxsize=64)
def _constant_offset(tz: str, lo: int, hi: int) -> int | None:
    zone = ZoneInfo(tz)
    offsets = set()
    for t in range(lo, hi + 1, 3600):
        offsets.add(int(_dt.datetime.fromtimestamp(t, tz=zone).utcoffset().total_seconds()))
        if len(offsets) > 1:
            return None
    return offsets.pop() if offsets else None


DEFAULT_RULES = ShopRules()


def local_date_to_epoch(day: str, tz: str) -> int:
    """Unix seconds of local midnight starting ``day`` (yyyy-MM-dd) in ``tz``."""
    d = _dt.date.fromisoformat(day)
    local = _dt.datetime(d.year, d.month, d.day, tzinfo=ZoneInfo(tz))
    return int(local.timestamp())
