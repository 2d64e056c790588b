"""The neighbourhood-by-month mart and the per-neighbourhood summaries built from it.

Every aggregate here is a ``groupBy().agg()`` of built-in functions, so Spark combines
rows map-side before the shuffle and a neighbourhood that holds a large share of the
rows never lands whole in one task. The per-neighbourhood tables are small (one row per
name) and are joined to row-level tables by broadcast after a size check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelwise.operators.cleaning import NEIGHBORHOOD_PROFILES_SQL, PERMITS_SQL, PROPERTIES_SQL
from parcelwise.operators.joins import broadcast_if_small

MONTH_KEYS = ["neighborhood", "year", "month_number"]


def monthly_parts(permits: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Additive monthly permit figures: counts and sums that can be merged later.

    ``valued_count`` and ``value_sum`` count and sum the non-null ``project_value``;
    the monthly mean is ``value_sum / valued_count``.
    """
    keys = keys or MONTH_KEYS
    return permits.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("permits_count"),
        F.sum(F.coalesce(F.col("project_value"), F.lit(0.0))).alias("total_construction_value"),
        F.count("project_value").alias("valued_count"),
        F.sum("project_value").alias("value_sum"),
    )


def finish_monthly(parts: DataFrame) -> DataFrame:
    """Monthly rows from additive parts: the mean of non-null values, null when none."""
    return parts.select(
        *MONTH_KEYS,
        F.col("permits_count").cast("bigint").alias("permits_count"),
        F.col("total_construction_value").cast("double").alias("total_construction_value"),
        F.try_divide(F.col("value_sum"), F.col("valued_count")).cast("double").alias("avg_construction_value"),
    )


def permits_monthly(permits: DataFrame) -> DataFrame:
    """Per neighbourhood, year and month: permit count, value total (null as 0), mean value.

    Null keys form groups of their own; year and month are the source columns, so a
    permit with a bad date still counts. Months without permits have no row.
    """
    return permits.groupBy(*MONTH_KEYS).agg(
        F.count(F.lit(1)).alias("permits_count"),
        F.sum(F.coalesce(F.col("project_value"), F.lit(0.0))).alias("total_construction_value"),
        F.avg("project_value").alias("avg_construction_value"),
    )


def properties_by_neighbourhood(properties: DataFrame) -> DataFrame:
    """Per neighbourhood: all rows (valued or not) and the mean of non-null assessed values."""
    return properties.groupBy("neighborhood").agg(
        F.count(F.lit(1)).alias("n_properties"),
        F.avg("assessed_value").alias("avg_assessed_value"),
    )


def neighbourhood_monthly(monthly: DataFrame, by_neighbourhood: DataFrame) -> DataFrame:
    """The mart: monthly permit rows with their neighbourhood's property figures.

    A left join on the exact normalized name; a null name matches nothing and rows
    without a match get null property figures. Names with properties but no permits
    have no row.
    """
    figures = by_neighbourhood.select("neighborhood", "n_properties", "avg_assessed_value")
    return monthly.join(figures, "neighborhood", "left").select(
        *MONTH_KEYS, "permits_count", "total_construction_value", "avg_construction_value",
        "n_properties", "avg_assessed_value",
    )


def neighbourhood_rollup(mart: DataFrame) -> DataFrame:
    """One row per non-null neighbourhood summarizing its observed mart months.

    Means are over observed months only. ``avg_permit_size`` is the unweighted mean of the
    monthly means, and ``avg_value_missing_rate`` the share of months with no valued permit.
    """
    return mart.filter(F.col("neighborhood").isNotNull()).groupBy("neighborhood").agg(
        F.count(F.lit(1)).alias("months_observed"),
        F.sum("permits_count").cast("bigint").alias("total_permits"),
        F.avg("permits_count").alias("avg_monthly_permits"),
        F.sum("total_construction_value").alias("total_construction_value"),
        F.avg("total_construction_value").alias("avg_monthly_construction_value"),
        F.avg("avg_construction_value").alias("avg_permit_size"),
        F.max("n_properties").alias("n_properties"),
        F.max("avg_assessed_value").alias("avg_assessed_value"),
        F.avg(F.col("avg_construction_value").isNull().cast("double")).alias("avg_value_missing_rate"),
    )


def neighbourhood_permit_features(mart: DataFrame) -> DataFrame:
    """Permit activity features per neighbourhood for the value model; null is a group."""
    return mart.groupBy("neighborhood").agg(
        F.sum("permits_count").cast("bigint").alias("permits_total"),
        F.avg("permits_count").alias("permits_avg_monthly"),
        F.sum(F.coalesce(F.col("total_construction_value"), F.lit(0.0))).alias("permits_total_value"),
        F.avg("avg_construction_value").alias("permits_avg_value"),
        F.avg(F.col("avg_construction_value").isNull().cast("double")).alias("permits_value_missing_rate"),
    )


PERMIT_FEATURE_COLUMNS = [
    "permits_total", "permits_avg_monthly", "permits_total_value", "permits_avg_value",
    "permits_value_missing_rate",
]


def property_features(properties: DataFrame, features: DataFrame) -> DataFrame:
    """Each property row joined to its neighbourhood's permit features (left join, null matches nothing)."""
    return properties.select(
        "property_id", "account_number", "neighborhood", "neighborhood_id", "ward", "tax_class",
        "garage", "latitude", "longitude", "assessed_value",
    ).join(features.select("neighborhood", *PERMIT_FEATURE_COLUMNS), "neighborhood", "left").select(
        "property_id", "account_number", "neighborhood", "neighborhood_id", "ward", "tax_class",
        "garage", "latitude", "longitude", "assessed_value", *PERMIT_FEATURE_COLUMNS,
    )


def development_overview(permits: DataFrame) -> DataFrame:
    """City-wide figures per year and month: permits, value, active neighbourhoods, mean value.

    Rolled up from the per-neighbourhood monthly parts, so the distinct count of active
    names needs no separate shuffle of permit rows. ``avg_permit_value`` divides the value
    total by the number of permits that declared a value.
    """
    parts = monthly_parts(permits)
    return parts.groupBy("year", "month_number").agg(
        F.sum("permits_count").cast("bigint").alias("permits"),
        F.sum("total_construction_value").alias("construction_value"),
        F.count("neighborhood").cast("bigint").alias("active_neighborhoods"),
        F.try_divide(F.sum("total_construction_value"), F.sum("valued_count")).alias("avg_permit_value"),
    )


# DuckDB statements computing the same relations from the raw tables.
PERMITS_MONTHLY_SQL = f"""
WITH p AS ({PERMITS_SQL})
SELECT neighborhood, year, month_number,
       CAST(count(*) AS BIGINT) AS permits_count,
       CAST(sum(coalesce(project_value, 0)) AS DOUBLE) AS total_construction_value,
       avg(project_value) AS avg_construction_value
FROM p GROUP BY neighborhood, year, month_number
"""

PROPERTIES_BY_NEIGHBOURHOOD_SQL = f"""
WITH r AS ({PROPERTIES_SQL})
SELECT neighborhood, CAST(count(*) AS BIGINT) AS n_properties, avg(assessed_value) AS avg_assessed_value
FROM r GROUP BY neighborhood
"""

NEIGHBOURHOOD_MONTHLY_SQL = f"""
WITH pm AS ({PERMITS_MONTHLY_SQL}), pb AS ({PROPERTIES_BY_NEIGHBOURHOOD_SQL})
SELECT pm.neighborhood, pm.year, pm.month_number, pm.permits_count, pm.total_construction_value,
       pm.avg_construction_value, pb.n_properties, pb.avg_assessed_value
FROM pm LEFT JOIN pb ON pm.neighborhood = pb.neighborhood
"""

NEIGHBOURHOOD_ROLLUP_SQL = f"""
WITH m AS ({NEIGHBOURHOOD_MONTHLY_SQL})
SELECT neighborhood,
       CAST(count(*) AS BIGINT) AS months_observed,
       CAST(sum(permits_count) AS BIGINT) AS total_permits,
       avg(permits_count) AS avg_monthly_permits,
       sum(total_construction_value) AS total_construction_value,
       avg(total_construction_value) AS avg_monthly_construction_value,
       avg(avg_construction_value) AS avg_permit_size,
       max(n_properties) AS n_properties,
       max(avg_assessed_value) AS avg_assessed_value,
       avg(CASE WHEN avg_construction_value IS NULL THEN 1.0 ELSE 0.0 END) AS avg_value_missing_rate
FROM m WHERE neighborhood IS NOT NULL GROUP BY neighborhood
"""

NEIGHBOURHOOD_PERMIT_FEATURES_SQL = f"""
WITH m AS ({NEIGHBOURHOOD_MONTHLY_SQL})
SELECT neighborhood,
       CAST(sum(permits_count) AS BIGINT) AS permits_total,
       avg(permits_count) AS permits_avg_monthly,
       sum(coalesce(total_construction_value, 0)) AS permits_total_value,
       avg(avg_construction_value) AS permits_avg_value,
       avg(CASE WHEN avg_construction_value IS NULL THEN 1.0 ELSE 0.0 END) AS permits_value_missing_rate
FROM m GROUP BY neighborhood
"""

PROPERTY_FEATURES_SQL = f"""
WITH r AS ({PROPERTIES_SQL}), f AS ({NEIGHBOURHOOD_PERMIT_FEATURES_SQL})
SELECT r.property_id, r.account_number, r.neighborhood, r.neighborhood_id, r.ward, r.tax_class,
       r.garage, r.latitude, r.longitude, r.assessed_value,
       f.permits_total, f.permits_avg_monthly, f.permits_total_value, f.permits_avg_value,
       f.permits_value_missing_rate
FROM r LEFT JOIN f ON r.neighborhood = f.neighborhood
"""

DEVELOPMENT_OVERVIEW_SQL = f"""
WITH p AS ({PERMITS_SQL})
SELECT year, month_number,
       CAST(count(*) AS BIGINT) AS permits,
       CAST(sum(coalesce(project_value, 0)) AS DOUBLE) AS construction_value,
       CAST(count(DISTINCT neighborhood) AS BIGINT) AS active_neighborhoods,
       CASE WHEN count(project_value) > 0
            THEN sum(coalesce(project_value, 0)) / count(project_value) END AS avg_permit_value
FROM p GROUP BY year, month_number
"""


def permits_by_category(permits: DataFrame) -> DataFrame:
    """Per year, month, job category and work type: permit count, value total and mean value."""
    keys = ["year", "month_number", "job_category", "work_type"]
    return permits.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("permits_count"),
        F.sum(F.coalesce(F.col("project_value"), F.lit(0.0))).alias("total_construction_value"),
        F.avg("project_value").alias("avg_construction_value"),
    )


def neighbourhood_profile_mart(rollup: DataFrame, profiles: DataFrame) -> DataFrame:
    """Each neighbourhood's rollup with its census profile and permits per 1,000 residents.

    A left join on the normalized name: rollup rows without a profile keep null profile
    columns. The rate is null when the population is null or 0.
    """
    prof = broadcast_if_small(profiles.select(
        "neighborhood", "population", "median_income", "unemployment_rate", "percent_immigrant", "percent_seniors"))
    joined = rollup.select("neighborhood", "months_observed", "total_permits", "total_construction_value",
                           "n_properties", "avg_assessed_value").join(prof, "neighborhood", "left")
    rate = F.when(F.col("population") > 0, F.col("total_permits") * F.lit(1000.0) / F.col("population"))
    return joined.withColumn("permits_per_1000_residents", rate)


PERMITS_BY_CATEGORY_SQL = f"""
WITH p AS ({PERMITS_SQL})
SELECT year, month_number, job_category, work_type,
       CAST(count(*) AS BIGINT) AS permits_count,
       CAST(sum(coalesce(project_value, 0)) AS DOUBLE) AS total_construction_value,
       avg(project_value) AS avg_construction_value
FROM p GROUP BY year, month_number, job_category, work_type
"""


NEIGHBOURHOOD_PROFILE_MART_SQL = f"""
WITH r AS ({NEIGHBOURHOOD_ROLLUP_SQL}), f AS ({NEIGHBORHOOD_PROFILES_SQL})
SELECT r.neighborhood, r.months_observed, r.total_permits, r.total_construction_value, r.n_properties,
       r.avg_assessed_value, f.population, f.median_income, f.unemployment_rate, f.percent_immigrant,
       f.percent_seniors,
       CASE WHEN f.population > 0 THEN r.total_permits * 1000.0 / f.population END AS permits_per_1000_residents
FROM r LEFT JOIN f ON r.neighborhood = f.neighborhood
"""
