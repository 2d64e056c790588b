"""Raw records to typed rows.

Each cleaner is a single projection of built-in expressions, so Catalyst fuses it with
the scan and prunes columns that later steps do not read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelwise.functions.dates import ISSUE_DATE_PATTERN as DATE_SQL_PATTERN
from parcelwise.functions.dates import parse_issue_date
from parcelwise.functions.numbers import DECIMAL_PATTERN as DECIMAL_SQL_PATTERN
from parcelwise.functions.numbers import parse_currency, parse_decimal, parse_integral
from parcelwise.functions.text import normalize_headers, normalize_key, rename_columns, strip_space
from parcelwise.operators.ids import add_surrogate_key
from parcelwise.sources.raw import SOURCE_FILE_COL, SOURCE_ROW_COL

# Source names of permit columns mapped to the typed table's names.
PERMIT_RENAMES = {
    "permit_date": "issued_date",
    "construction_value": "project_value",
    "address": "raw_address",
    "neighbourhood": "neighborhood",
}
# Source names of assessment columns mapped to the typed table's names.
PROPERTY_RENAMES = {
    "neighbourhood_id": "neighborhood_id",
    "neighbourhood": "neighborhood",
}

PERMIT_COLUMNS = [
    "issued_date", "year", "month_number", "job_category", "work_type", "project_value",
    "raw_address", "neighborhood", "latitude", "longitude",
]
PROPERTY_COLUMNS = [
    "account_number", "house_number", "street_name", "neighborhood_id", "neighborhood",
    "assessed_value", "tax_class", "garage", "ward", "latitude", "longitude", "point_location",
]
PROFILE_COLUMNS = [
    "neighborhood", "population", "median_income", "unemployment_rate", "percent_immigrant",
    "percent_seniors", "last_updated",
]


def _carry(df: DataFrame, keep: list[str]) -> list[str]:
    return [c for c in keep if c in df.columns]


def clean_permit_columns(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed permit columns from raw records (no id); ``keep`` carries extra raw columns along."""
    df = rename_columns(normalize_headers(raw), PERMIT_RENAMES)
    typed = [
        parse_issue_date("issued_date").alias("issued_date"),
        parse_integral("year").alias("year"),
        parse_integral("month_number").alias("month_number"),
        F.col("job_category"),
        F.col("work_type"),
        parse_currency("project_value").alias("project_value"),
        F.col("raw_address"),
        normalize_key("neighborhood").alias("neighborhood"),
        F.col("latitude").cast("double").alias("latitude"),
        F.col("longitude").cast("double").alias("longitude"),
    ]
    extra = _carry(df, [SOURCE_FILE_COL, SOURCE_ROW_COL])
    return df.select(*[F.col(c) for c in keep if c in df.columns], *typed, *[F.col(c) for c in extra])


def clean_permits(raw: DataFrame) -> DataFrame:
    """The typed ``permits`` rows: one per raw row, repeated rows kept, with ``permit_id``."""
    typed = clean_permit_columns(raw)
    if SOURCE_FILE_COL in typed.columns:
        return add_surrogate_key(typed, "permit_id")
    return typed


def clean_property_columns(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed property columns from raw assessment records (no id)."""
    df = rename_columns(normalize_headers(raw), PROPERTY_RENAMES)
    typed = [
        F.col("account_number").cast("bigint").alias("account_number"),
        F.col("house_number"),
        F.col("street_name"),
        F.col("neighborhood_id").cast("bigint").alias("neighborhood_id"),
        normalize_key("neighborhood").alias("neighborhood"),
        parse_decimal("assessed_value").alias("assessed_value"),
        F.col("tax_class"),
        F.col("garage"),
        F.col("ward"),
        F.col("latitude").cast("double").alias("latitude"),
        F.col("longitude").cast("double").alias("longitude"),
        F.col("point_location"),
    ]
    extra = _carry(df, [SOURCE_FILE_COL, SOURCE_ROW_COL])
    return df.select(*[F.col(c) for c in keep if c in df.columns], *typed, *[F.col(c) for c in extra])


def clean_properties(raw: DataFrame) -> DataFrame:
    """The typed ``properties`` rows: one per raw row, with ``property_id``."""
    typed = clean_property_columns(raw)
    if SOURCE_FILE_COL in typed.columns:
        return add_surrogate_key(typed, "property_id")
    return typed


def clean_profiles(raw: DataFrame) -> DataFrame:
    """Neighbourhood profiles with names normalized to the permit and property join key."""
    df = rename_columns(normalize_headers(raw), {"neighbourhood": "neighborhood"})
    return df.select(
        normalize_key("neighborhood").alias("neighborhood"),
        F.col("population").cast("bigint").alias("population"),
        *[F.col(c).cast("double").alias(c) for c in
          ("median_income", "unemployment_rate", "percent_immigrant", "percent_seniors")],
        F.col("last_updated"),
    )


def duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Key values that occur more than once (null included)."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1)


def require_unique(df: DataFrame, key: str, what: str) -> DataFrame:
    """Return ``df`` unchanged, raising ``ValueError`` if ``key`` repeats."""
    dups = duplicate_keys(df, key).limit(5).collect()
    if dups:
        names = ", ".join(repr(r[key]) for r in dups)
        raise ValueError(f"{what}: {key} is not unique ({names})")
    return df


def blank_after_strip(c: str) -> F.Column:
    return strip_space(c) == ""


# DuckDB statements over the raw tables that compute the same typed rows; the tests
# compare the Spark cleaners with them. Ids follow file row order, as add_surrogate_key does.
_SPACE = r"[\s\x{0B}\x{85}\p{Z}]"
_EDGE = f"^{_SPACE}+|{_SPACE}+$"


def _strip_sql(expr: str) -> str:
    return f"regexp_replace({expr}, '{_EDGE}', '', 'g')"


def _decimal_sql(expr: str) -> str:
    t = _strip_sql(expr)
    return (f"CASE WHEN regexp_matches({t}, '{DECIMAL_SQL_PATTERN}') "
            f"THEN try_cast({t} AS DOUBLE) END")


def _integral_sql(expr: str) -> str:
    d = _decimal_sql(expr)
    return f"CASE WHEN {d} = floor({d}) THEN try_cast({d} AS BIGINT) END"


def issue_date_sql(expr: str) -> str:
    t = _strip_sql(expr)

    def g(i: int) -> str:
        return f"nullif(regexp_extract({t}, '{DATE_SQL_PATTERN}', {i}), '')"

    parts = ", ".join([
        f"CAST({g(1)} AS INTEGER)",
        f"CAST(coalesce({g(2)}, {g(7)}) AS INTEGER)",
        f"CAST(coalesce({g(3)}, {g(8)}) AS INTEGER)",
        f"coalesce(CAST({g(4)} AS INTEGER), 0)",
        f"coalesce(CAST({g(5)} AS INTEGER), 0)",
        f"coalesce(CAST({g(6)} AS INTEGER), 0)",
    ])
    return (f"CASE WHEN regexp_matches({t}, '{DATE_SQL_PATTERN}') "
            f"THEN CAST(try(make_timestamp({parts})) AS TIMESTAMP) END")


def _key_sql(expr: str) -> str:
    return f"upper({_strip_sql(expr)})"



PERMITS_SQL = f"""
SELECT
  CAST(row_number() OVER () AS BIGINT) AS permit_id,
  {issue_date_sql("permit_date")} AS issued_date,
  {_integral_sql("year")} AS year,
  {_integral_sql("month_number")} AS month_number,
  job_category,
  work_type,
  {_decimal_sql("replace(replace(construction_value, '$', ''), ',', '')")} AS project_value,
  address AS raw_address,
  {_key_sql("neighbourhood")} AS neighborhood,
  latitude,
  longitude
FROM permit_records
"""

PROPERTIES_SQL = f"""
SELECT
  CAST(row_number() OVER () AS BIGINT) AS property_id,
  account_number,
  house_number,
  street_name,
  neighbourhood_id AS neighborhood_id,
  {_key_sql("neighbourhood")} AS neighborhood,
  {_decimal_sql("assessed_value")} AS assessed_value,
  tax_class,
  garage,
  ward,
  latitude,
  longitude,
  point_location
FROM assessment_records
"""

NEIGHBORHOOD_PROFILES_SQL = f"""
SELECT
  {_key_sql("neighbourhood")} AS neighborhood,
  population, median_income, unemployment_rate, percent_immigrant, percent_seniors, last_updated
FROM neighbourhood_profiles
"""
