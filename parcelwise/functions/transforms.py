"""Numeric transforms and null flags used by the models and reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def log1p_clipped(c: Column | str) -> Column:
    """``ln(1 + max(x, 0))``; a null stays null (``greatest`` would turn it into 0)."""
    x = _col(c)
    return F.log1p(F.when(x < 0, F.lit(0.0)).otherwise(x.cast("double")))


def back_transform(c: Column | str) -> Column:
    """Undo a ``log1p`` label: ``exp(x) - 1``, with no bias correction."""
    return F.expm1(_col(c))


def missing_flag(c: Column | str, blank: bool = False) -> Column:
    """1 when the value is null (or, with ``blank``, the empty string), else 0."""
    x = _col(c)
    cond = x.isNull() | (x == "") if blank else x.isNull()
    return F.when(cond, 1).otherwise(0)
