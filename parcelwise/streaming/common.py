"""Shared stream plumbing."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from parcelwise.sources.storage import is_file


def read_arrivals(spark: SparkSession, source: str, schema: StructType,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files under ``source`` (a folder, or a single file) with a declared schema.

    A single file is streamed from its folder with a name filter, since the file source
    watches folders.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_file(spark, source):
        folder, name = source.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(source)


def run(writer, available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Start a stream: catch up on what has arrived and stop (default), or run on a timer."""
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    query = writer.start()
    if available_now:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    return query


def batch_name(checkpoint: str, batch_id: int) -> str:
    """Names a micro-batch the same after every restart, and apart from those of other streams."""
    return f"{hashlib.md5(checkpoint.encode()).hexdigest()}-{batch_id}"


EPOCH = "TIMESTAMP_NTZ '1970-01-01'"


def to_micros(at: Column) -> Column:
    """Microseconds since 1970 of a time without zone, whatever the session's zone."""
    return F.timestamp_diff("MICROSECOND", F.expr(EPOCH), at)


def from_micros(micros: Column) -> Column:
    return F.timestamp_add("MICROSECOND", micros, F.expr(EPOCH))
