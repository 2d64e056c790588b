"""Lenient number parsing: bad text becomes null instead of failing the job."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from parcelwise.functions.text import strip_space

# An optionally signed decimal: digits with an optional fraction (or a bare fraction),
# then an optional exponent. Rejects nan, inf, hex floats, type suffixes and separators,
# all of which a plain cast would accept in one engine or the other.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_decimal(c: Column | str) -> Column:
    """Trimmed decimal text to DOUBLE; anything else (empty, ``N/A``, ``nan``, ``$5``) is null."""
    text = strip_space(_col(c))
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def parse_currency(c: Column | str) -> Column:
    """Remove every ``$`` and ``,``, then parse as :func:`parse_decimal`."""
    return parse_decimal(F.translate(_col(c), "$,", ""))


def parse_integral(c: Column | str) -> Column:
    """Decimal text with an integral value (``2021``, ``2021.0``) to BIGINT, else null."""
    value = parse_decimal(c)
    return F.when(value == F.floor(value), value.try_cast("bigint"))
