"""Declared schemas of the raw records and of the typed tables."""

from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


RAW_PERMITS = _schema(
    ("permit_number", StringType()),
    ("permit_date", StringType()),
    ("year", StringType()),
    ("month_number", StringType()),
    ("job_category", StringType()),
    ("work_type", StringType()),
    ("construction_value", StringType()),
    ("address", StringType()),
    ("neighbourhood", StringType()),
    ("latitude", DoubleType()),
    ("longitude", DoubleType()),
    ("received_at", TimestampNTZType()),
    ("source_file", StringType()),
)

RAW_STATUS_MESSAGES = _schema(
    ("permit_number", StringType()),
    ("address", StringType()),
    ("status", StringType()),
    ("status_date", StringType()),
    ("received_at", TimestampNTZType()),
)

RAW_ASSESSMENTS = _schema(
    ("account_number", LongType()),
    ("house_number", StringType()),
    ("street_name", StringType()),
    ("neighbourhood_id", LongType()),
    ("neighbourhood", StringType()),
    ("assessed_value", StringType()),
    ("tax_class", StringType()),
    ("garage", StringType()),
    ("ward", StringType()),
    ("latitude", DoubleType()),
    ("longitude", DoubleType()),
    ("point_location", StringType()),
    ("received_at", TimestampNTZType()),
)

RAW_PROFILES = _schema(
    ("neighbourhood", StringType()),
    ("population", LongType()),
    ("median_income", DoubleType()),
    ("unemployment_rate", DoubleType()),
    ("percent_immigrant", DoubleType()),
    ("percent_seniors", DoubleType()),
    ("last_updated", StringType()),
)

PERMITS = _schema(
    ("permit_id", LongType()),
    ("issued_date", TimestampNTZType()),
    ("year", LongType()),
    ("month_number", LongType()),
    ("job_category", StringType()),
    ("work_type", StringType()),
    ("project_value", DoubleType()),
    ("raw_address", StringType()),
    ("neighborhood", StringType()),
    ("latitude", DoubleType()),
    ("longitude", DoubleType()),
)

PROPERTIES = _schema(
    ("property_id", LongType()),
    ("account_number", LongType()),
    ("house_number", StringType()),
    ("street_name", StringType()),
    ("neighborhood_id", LongType()),
    ("neighborhood", StringType()),
    ("assessed_value", DoubleType()),
    ("tax_class", StringType()),
    ("garage", StringType()),
    ("ward", StringType()),
    ("latitude", DoubleType()),
    ("longitude", DoubleType()),
    ("point_location", StringType()),
)

NEIGHBORHOOD_PROFILES = _schema(
    ("neighborhood", StringType()),
    ("population", LongType()),
    ("median_income", DoubleType()),
    ("unemployment_rate", DoubleType()),
    ("percent_immigrant", DoubleType()),
    ("percent_seniors", DoubleType()),
    ("last_updated", StringType()),
)

# Typed tables the catalog holds, by table name.
TABLES = {
    "permits": PERMITS,
    "properties": PROPERTIES,
    "neighborhood_profiles": NEIGHBORHOOD_PROFILES,
}

__all__ = [
    "BooleanType",
    "IntegerType",
    "NEIGHBORHOOD_PROFILES",
    "PERMITS",
    "PROPERTIES",
    "RAW_ASSESSMENTS",
    "RAW_PERMITS",
    "RAW_PROFILES",
    "RAW_STATUS_MESSAGES",
    "TABLES",
]
