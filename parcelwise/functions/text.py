"""Text keys and header names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Unicode white space (the White_Space property): ASCII controls 9-13, NEL (U+0085) and
# every separator (Zs, Zl, Zp), which covers the no-break space. The same pattern is valid
# in Java regular expressions (Spark) and RE2 (DuckDB).
UNICODE_SPACE_CLASS = r"[\s\x{0B}\x{85}\p{Z}]"
EDGE_SPACE_PATTERN = rf"^{UNICODE_SPACE_CLASS}+|{UNICODE_SPACE_CLASS}+$"


def strip_space(c: Column | str) -> Column:
    """Remove Unicode white space from both ends; null stays null."""
    c = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(c, EDGE_SPACE_PATTERN, "")


def normalize_key(c: Column | str, missing: str | None = None) -> Column:
    """Join key for neighbourhood names: strip Unicode white space, then upper-case.

    A null stays null and a blank name becomes the empty string. ``missing`` replaces a
    null with a fixed text for callers that want a sentinel instead of ``NULL``.
    """
    out = F.upper(strip_space(c))
    if missing is not None:
        out = F.coalesce(out, F.lit(missing))
    return out


def normalize_headers(df: DataFrame) -> DataFrame:
    """Lower-case and strip each column name, then turn every space into ``_``."""
    return df.toDF(*[name.strip().lower().replace(" ", "_") for name in df.columns])


def rename_columns(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Rename source columns to canonical names; names absent from ``df`` are ignored."""
    present = {old: new for old, new in mapping.items() if old in df.columns}
    return df.withColumnsRenamed(present) if present else df
