"""Arriving permit records appended to the typed permits table, exactly once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from parcelwise import schemas
from parcelwise.operators.cleaning import clean_permit_columns
from parcelwise.streaming.common import read_arrivals, run

# The streamed table keeps the natural key in place of the batch table's surrogate id.
STREAMED_PERMITS = StructType(
    [schemas.RAW_PERMITS["permit_number"], schemas.RAW_PERMITS["received_at"],
     *[f for f in schemas.PERMITS.fields if f.name != "permit_id"]]
)


def ingest_permits(spark: SparkSession, source: str, table: str, checkpoint: str,
                   max_files_per_trigger: int | None = None, available_now: bool = True) -> DataFrame:
    """Clean each arriving batch and append it to the Parquet table at ``table``.

    Spark's file sink commits each batch's files in its own log together with the
    checkpoint, so a restart neither loses nor repeats a batch, and readers of ``table``
    only see committed files. Returns the table as it stands after the catch-up run.
    """
    arrivals = read_arrivals(spark, source, schemas.RAW_PERMITS, max_files_per_trigger)
    typed = clean_permit_columns(arrivals, keep=("permit_number", "received_at"))
    writer = (
        typed.writeStream.format("parquet").outputMode("append")
        .option("checkpointLocation", checkpoint).option("path", table)
    )
    run(writer, available_now)
    return spark.read.schema(STREAMED_PERMITS).parquet(table)
