"""Reading numbers and flags out of untrusted text without Python UDFs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional point (or a
# leading point), optional exponent. 'nan', 'inf', hex and suffixes such as
# '12d' are not numbers here, although Java's parser would accept some of them.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
INTEGER_TEXT = r"^[+-]?[0-9]+$"


def parse_decimal_text(text: Column, trim: bool = True) -> Column:
    """Double value of text that reads fully as a decimal number, else null."""
    t = F.trim(text) if trim else text
    return F.when(t.rlike(DECIMAL_TEXT), t.try_cast("double"))


def parse_integer_text(text: Column, trim: bool = True) -> Column:
    """Long value of text that is a whole number (no point, no exponent), else null."""
    t = F.trim(text) if trim else text
    return F.when(t.rlike(INTEGER_TEXT), t.try_cast("bigint"))


def parse_flag(text: Column) -> Column:
    """True/false from a JSON boolean or the text 'true'/'false' in any case, else null."""
    low = F.lower(text)
    return F.when(low == "true", F.lit(True)).when(low == "false", F.lit(False))
