"""Column names that can't clash with those of the caller's table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def free_names(df: DataFrame, *wanted: str) -> list[str]:
    """``wanted``, each with as many underscores in front as it takes to be new in ``df``; letter case doesn't count."""
    taken, names = {name.lower() for name in df.columns}, []
    for name in wanted:
        while name.lower() in taken:
            name = f"_{name}"
        names.append(name)
    return names


def columns_but(df: DataFrame, *replaced: str) -> list[Column]:
    """The columns of ``df`` except ``replaced``, in whatever letter case these are."""
    return [F.col("`" + name.replace("`", "``") + "`") for name in df.columns if name.lower() not in replaced]
