"""Monthly summaries of permit records that are stored once and merged for any range of months.

A summary holds exact counts and two sketches, one of the distinct permits and one of the
construction values. Sketches merge without the records, so late records only add another
summary of their month, and a question about years reads a few kilobytes a month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelwise.operators.cleaning import PERMITS_SQL

# Distinct counts are off by 0.8% in the typical case, ranks of values by well under 1%.
DISTINCT_LOG_BUCKETS = 14
QUANTILE_SIZE = 1000


def monthly_summaries(records: DataFrame) -> DataFrame:
    """One mergeable summary per month of arrival; ``records`` has ``received_at``, ``permit_number`` and ``project_value``."""
    return records.groupBy(F.trunc(F.to_date("received_at"), "month").alias("month_start")).agg(
        F.count("*").alias("n_records"), F.hll_sketch_agg("permit_number", F.lit(DISTINCT_LOG_BUCKETS)).alias("permits"),
        F.count("project_value").alias("n_values"), F.kll_sketch_agg_double("project_value", F.lit(QUANTILE_SIZE)).alias("project_values"),
    )


def _merged() -> dict[str, F.Column]:
    return {
        "n_records": F.sum("n_records"), "permits": F.hll_union_agg("permits"), "n_values": F.sum("n_values"),
        "project_values": F.kll_merge_agg_double("project_values", F.lit(QUANTILE_SIZE)),
    }


def range_statistics(summaries: DataFrame) -> DataFrame:
    """Records, distinct permits and the median value for every range of months, from summaries alone.

    A month may have several summaries, from loads at different times. Each range extends the
    one that ends a month earlier by one merge.
    """
    months = summaries.groupBy("month_start").agg(*[merged.alias(name) for name, merged in _merged().items()])
    starts = months.select(F.col("month_start").alias("from_month"))
    ranges = months.withColumnRenamed("month_start", "to_month").join(starts, F.col("from_month") <= F.col("to_month"))
    so_far = Window.partitionBy("from_month").orderBy("to_month").rowsBetween(Window.unboundedPreceding, 0)
    merged = ranges.select("from_month", "to_month", *[column.over(so_far).alias(name) for name, column in _merged().items()])
    return merged.select(
        "from_month", "to_month", "n_records", F.hll_sketch_estimate("permits").alias("n_permits"), "n_values",
        F.when(F.col("n_values") > 0, F.kll_sketch_get_quantile_double("project_values", F.lit(0.5))).alias("median_value"),
    )


# A DuckDB statement with the exact counts, and the least and greatest value that may stand for the median.
PERMIT_RANGE_BOUNDS_SQL = f"""
WITH records AS (
    SELECT date_trunc('month', received_at) AS month_start, permit_number, project_value
    FROM ({PERMITS_SQL.replace("CAST(row_number() OVER () AS BIGINT) AS permit_id,", "permit_number, received_at,")})
),
months AS (SELECT DISTINCT month_start FROM records),
ranges AS (
    SELECT CAST(a.month_start AS DATE) AS from_month, CAST(b.month_start AS DATE) AS to_month
    FROM months a JOIN months b ON a.month_start <= b.month_start
),
sorted AS (
    SELECT from_month, to_month, count(*) AS n_records, count(DISTINCT permit_number) AS n_permits, count(project_value) AS n_values,
           list_sort(list(project_value) FILTER (project_value IS NOT NULL)) AS l
    FROM ranges JOIN records ON month_start BETWEEN from_month AND to_month GROUP BY ALL
)
SELECT from_month, to_month, n_records, n_permits, n_values,
       l[greatest(1, (n_values + 1) // 2 - greatest(1, n_values * 2 // 100))] AS least_median,
       l[least(n_values, (n_values + 1) // 2 + greatest(1, n_values * 2 // 100))] AS greatest_median
FROM sorted
"""
