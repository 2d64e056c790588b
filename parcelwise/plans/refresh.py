"""Incremental refresh of the stored mart as monthly permit files land.

The store keeps the additive monthly figures of each source file, so a file changes only the
months it has records for. A refresh that broke off can be repeated, and no file counts twice.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from parcelwise import schemas
from parcelwise.lineage import checkpointed
from parcelwise.operators.cleaning import clean_permit_columns
from parcelwise.operators.marts import (
    MONTH_KEYS, finish_monthly, monthly_parts, neighbourhood_monthly, properties_by_neighbourhood,
)
from parcelwise.sources.storage import path_exists
from parcelwise.sources.upserts import apply_batch, read_current

PARTS_SCHEMA = StructType([
    StructField("neighborhood", StringType()), StructField("year", LongType()), StructField("month_number", LongType()),
    StructField("permits_count", LongType()), StructField("total_construction_value", DoubleType()),
    StructField("valued_count", LongType()), StructField("value_sum", DoubleType()),
])


def _month() -> Column:
    return F.coalesce(F.col("year") * 100 + F.col("month_number"), F.lit(-1))


def add_to_months(spark: SparkSession, permits: DataFrame, batch: str, store: str) -> None:
    """Add typed ``permits`` to the months they belong to; a ``batch`` counts once."""
    _add_parts(spark, monthly_parts(permits), batch, store)


def _add_parts(spark: SparkSession, parts: DataFrame, batch: str, store: str) -> None:
    sums = [F.sum(c).alias(c) for c in PARTS_SCHEMA.fieldNames() if c not in MONTH_KEYS]
    apply_batch(spark, store, parts, batch, _month(), lambda rows: rows.groupBy(*MONTH_KEYS, "part").agg(*sums))


def monthly_figures(spark: SparkSession, store: str) -> DataFrame:
    return finish_monthly(read_current(spark, store, PARTS_SCHEMA))


def applied_files(spark: SparkSession, store: str) -> list[str]:
    """Source files applied so far, in name order."""
    folder = f"{store}/applied"
    if not path_exists(spark, folder):
        return []
    return sorted(row[0] for row in spark.read.schema("source_file string").parquet(folder).collect())


def refresh_mart(spark: SparkSession, landing: str, store: str, properties: DataFrame) -> DataFrame:
    """Apply the permit files that landed since the last refresh, one at a time in name order.

    A source file is applied once, however often and wherever it lands. A late record
    updates its own old month. Property figures come from ``properties`` (all assessment
    rows). Returns the mart as of now.

    The records of all waiting files are summed up by file and month in one go, so what is
    done for one file after the other grows with the months and not with the records.
    """
    records = spark.read.schema(schemas.RAW_PERMITS).parquet(landing)
    done = set(applied_files(spark, store))
    waiting = defaultdict(list)  # the Parquet files that hold each source file
    for row in records.select("source_file", "_metadata.file_path").distinct().collect():
        if row["source_file"] not in done:
            waiting[row["source_file"]].append(row["file_path"])
    if waiting:
        new = spark.read.schema(schemas.RAW_PERMITS).parquet(*sorted(set().union(*waiting.values())))
        typed = clean_permit_columns(new.filter(F.col("source_file").isin(sorted(waiting))), keep=("source_file",))
        parts = checkpointed(monthly_parts(typed, ["source_file", *MONTH_KEYS]), compact=True)
    for source_file in sorted(waiting):
        _add_parts(spark, parts.filter(F.col("source_file") == source_file).drop("source_file"), source_file, store)
        spark.range(1, numPartitions=1).select(F.lit(source_file).alias("source_file")).write.mode("append").parquet(f"{store}/applied")
    return neighbourhood_monthly(monthly_figures(spark, store), properties_by_neighbourhood(properties))
