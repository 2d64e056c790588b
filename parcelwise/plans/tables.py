"""The typed tables and the mart, built lazily from a folder of raw tables.

Jobs and entry points share these builders. Nothing here runs a Spark action; each
call returns a plan that Catalyst can prune and fuse with what reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parcelwise.operators import cleaning, marts
from parcelwise.sources.raw import read_raw_table


def permit_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw_table(spark, data_dir, "permit_records")


def permit_status_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw_table(spark, data_dir, "permit_status_records")


def assessment_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw_table(spark, data_dir, "assessment_records")


def profile_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw_table(spark, data_dir, "neighbourhood_profiles")


def permits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed permits with ``permit_id``."""
    return cleaning.clean_permits(read_raw_table(spark, data_dir, "permit_records", with_position=True))


def permit_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed permit columns without the id, for aggregates that do not need it."""
    return cleaning.clean_permit_columns(permit_records(spark, data_dir))


def properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed properties with ``property_id``."""
    return cleaning.clean_properties(read_raw_table(spark, data_dir, "assessment_records", with_position=True))


def property_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed property columns without the id."""
    return cleaning.clean_property_columns(assessment_records(spark, data_dir))


def profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_profiles(profile_records(spark, data_dir))


def mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """The neighbourhood-by-month mart."""
    return marts.neighbourhood_monthly(
        marts.permits_monthly(permit_rows(spark, data_dir)),
        marts.properties_by_neighbourhood(property_rows(spark, data_dir)),
    )


def rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.neighbourhood_rollup(mart(spark, data_dir))


def property_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.property_features(
        properties(spark, data_dir), marts.neighbourhood_permit_features(mart(spark, data_dir))
    )
