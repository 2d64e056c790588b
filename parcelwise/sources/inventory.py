"""What arrived: the raw files behind the permit records, and a preview of one of them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def raw_file_inventory(records: DataFrame, file_col: str = "source_file") -> DataFrame:
    """One row per source file: its rows and its 1-based rank in name order.

    Raises ``FileNotFoundError`` when there are no records at all.
    """
    if records.isEmpty():
        raise FileNotFoundError("no raw files: the input has no records")
    counts = records.groupBy(file_col).agg(F.count(F.lit(1)).cast("bigint").alias("n_rows"))
    rank = F.row_number().over(Window.orderBy(F.col(file_col).asc())).cast("int")
    return counts.select(file_col, "n_rows", rank.alias("file_rank"))


def raw_file_preview(records: DataFrame, file_name: str | None = None, n: int = 5,
                     file_col: str = "source_file") -> DataFrame:
    """Up to ``n`` unchanged records of one source file (default: the first by name).

    Raises ``FileNotFoundError`` when no record comes from that file.
    """
    if file_name is None:
        file_name = records.agg(F.min(file_col)).first()[0]
        if file_name is None:
            raise FileNotFoundError("no raw files: the input has no records")
    shown = records.filter(F.col(file_col) == F.lit(file_name)).limit(n)
    if shown.isEmpty():
        raise FileNotFoundError(f"no records from file {file_name!r}")
    return shown


# DuckDB statement computing the inventory from the raw permit table.
RAW_FILE_INVENTORY_SQL = """
SELECT source_file, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(row_number() OVER (ORDER BY source_file) AS INTEGER) AS file_rank
FROM permit_records GROUP BY source_file
"""
