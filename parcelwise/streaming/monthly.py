"""The monthly permit aggregate kept current as records arrive.

Each micro-batch adds its figures to the months it has records for, however old. It is
stored under its own number, so a batch replayed after a restart replaces itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parcelwise import schemas
from parcelwise.operators.cleaning import clean_permit_columns
from parcelwise.plans.refresh import add_to_months, monthly_figures
from parcelwise.streaming.common import batch_name, read_arrivals, run


def stream_monthly(spark: SparkSession, source: str, store: str, checkpoint: str,
                   max_files_per_trigger: int | None = None, available_now: bool = True) -> DataFrame:
    """Keep the monthly aggregate at ``store`` current and return it."""
    arrivals = read_arrivals(spark, source, schemas.RAW_PERMITS, max_files_per_trigger)

    def apply(batch: DataFrame, batch_id: int) -> None:
        add_to_months(batch.sparkSession, clean_permit_columns(batch), batch_name(checkpoint, batch_id), store)

    run(arrivals.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint), available_now)
    return monthly_figures(spark, store)
