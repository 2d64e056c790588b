"""Intermediate tables kept as compressed Parquet in the shared storage folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from parcelwise.config import run_folder


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once and read back, so later steps don't depend on the executors that made it.

    Parquet takes far less room than a checkpoint where columns repeat, readers fetch only
    the columns they need, and Spark knows the table's size when it plans a join.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
