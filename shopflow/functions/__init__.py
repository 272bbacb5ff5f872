"""Column expressions shared by every operator (all JVM-side, codegen-friendly)."""

from shopflow.functions.expressions import (
    add_calendar_columns,
    ascii_lower,
    behavior_flags,
    epoch_seconds_to_local,
    instant_to_local,
    instant_to_utc_wall,
    normalize_behavior,
    ratio,
    strip_ascii_ws,
)

__all__ = [
    "add_calendar_columns",
    "ascii_lower",
    "behavior_flags",
    "epoch_seconds_to_local",
    "instant_to_local",
    "instant_to_utc_wall",
    "normalize_behavior",
    "ratio",
    "strip_ascii_ws",
]
