"""Column expressions shared by the operators. All are built-in Spark functions,
so they run inside whole-stage code generation."""

from soundfield.functions.calendar import (
    as_of_literal, epoch_ms, iso_week, iso_year, ts_from_epoch_ms, utc_date, utc_hour,
    utc_hour_start,
)
from soundfield.functions.geo import grid_cell, locality_key, locality_part
from soundfield.functions.numeric import parse_decimal_text, parse_flag, parse_integer_text

__all__ = [
    "as_of_literal", "epoch_ms", "grid_cell", "iso_week", "iso_year", "locality_key",
    "locality_part", "parse_decimal_text", "parse_flag", "parse_integer_text",
    "ts_from_epoch_ms", "utc_date", "utc_hour", "utc_hour_start",
]
