"""Surrogate keys: distinct ids 1..n without collecting or sorting the table.

Rows are numbered by their place in the input: files in name order, then the row's
index inside its file. Only one count per file is aggregated and joined back, so the
table itself is never shuffled, and ids do not depend on how the scan is split across
tasks or on retries after a lost executor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelwise.operators.joins import BROADCAST_MAX_BYTES
from parcelwise.sources.raw import SOURCE_FILE_COL, SOURCE_ROW_COL

# Bytes of an offset row besides its file's path.
OFFSET_BYTES = 32


def add_surrogate_key(df: DataFrame, name: str) -> DataFrame:
    """Add ``name`` = 1..n from the ``_src_file`` / ``_src_row`` position columns, then drop them.

    The per-file offsets are broadcast if the paths of the input files are small enough.
    """
    counts = df.groupBy(SOURCE_FILE_COL).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy(SOURCE_FILE_COL).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        SOURCE_FILE_COL, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")
    )
    if sum(len(path) + OFFSET_BYTES for path in df.inputFiles()) <= BROADCAST_MAX_BYTES:
        offsets = F.broadcast(offsets)
    numbered = df.join(offsets, SOURCE_FILE_COL, "inner")
    key = (F.col("_offset") + F.col(SOURCE_ROW_COL) + 1).cast("bigint").alias(name)
    rest = [c for c in df.columns if c not in (SOURCE_FILE_COL, SOURCE_ROW_COL)]
    return numbered.select(key, *rest)
