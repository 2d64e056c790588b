"""Tables kept current batch by batch, as plain partitioned Parquet.

Each batch is written to a partition of its own, so a batch that comes again replaces itself.
The partitions of the current table that it touches are then made anew from the rows that
all batches have for them. Whatever breaks off on the way, applying the same batch again restores it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from parcelwise.sources.storage import path_exists

PART = StructField("part", IntegerType())
BATCH = StructField("batch", StringType())


def _overwrite(df: DataFrame, folder: str, by: str) -> None:
    """Replace only the partitions that ``df`` has rows for."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(by).parquet(folder)


def apply_batch(
    spark: SparkSession, path: str, rows: DataFrame, batch: str, part: Column, combined: Callable[[DataFrame], DataFrame]
) -> None:
    """Bring the table at ``path`` up to date with ``rows``.

    ``batch`` names them, so they count once however often they are applied. ``part`` deals
    them to partitions by something that rows which belong together share. ``combined`` turns
    the rows of all batches into the current ones and keeps the column ``part``.
    """
    rows = rows.withColumns({"part": part.cast("int"), "batch": F.lit(batch)})
    # Sorted, so that readers skip the parts of a batch that they don't need.
    _overwrite(rows.sortWithinPartitions("part"), f"{path}/batches", "batch")
    schema = StructType([*rows.schema.fields[:-2], PART, BATCH])
    stored = spark.read.schema(schema).parquet(f"{path}/batches")
    touched = [row["part"] for row in stored.filter(F.col("batch") == batch).select("part").distinct().collect()]
    if not touched:
        return
    stored = stored.filter(F.col("part").isin(touched)).drop("batch")
    # Large partitions are written by several tasks.
    _overwrite(combined(stored).hint("rebalance", "part"), f"{path}/current", "part")


def read_current(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The current rows; none before the first batch."""
    if not path_exists(spark, f"{path}/current"):
        return spark.createDataFrame([], schema)
    return spark.read.schema(StructType([*schema.fields, PART])).parquet(f"{path}/current").drop("part")
