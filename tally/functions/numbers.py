"""Strict parsing of numbers held as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number: optional sign, digits with an optional point (or a point and digits),
# optional exponent; blanks around it are allowed.
DECIMAL_PATTERN = r"\A\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*\z"
# NaN spelled in any case, blanks allowed.
NAN_PATTERN = r"\A\s*(?i:nan)\s*\z"


def is_decimal(text: Column) -> Column:
    """True when ``text`` is a decimal number; NULL text gives false."""
    return F.coalesce(text.rlike(DECIMAL_PATTERN), F.lit(False))


def is_nan_text(text: Column) -> Column:
    """True when ``text`` spells NaN."""
    return F.coalesce(text.rlike(NAN_PATTERN), F.lit(False))


def parse_decimal(text: Column) -> Column:
    """``text`` as a double when it is a decimal number, else NULL (never raises)."""
    return F.when(is_decimal(text), F.trim(text).try_cast("double"))


def parse_reading(text: Column) -> Column:
    """A decimal number or NaN as a double, else NULL."""
    return F.when(is_nan_text(text), F.lit(float("nan"))).otherwise(parse_decimal(text))
