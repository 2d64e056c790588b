"""Approximate statistics for dashboards: medians, distinct counts and quantiles.

Each one is a mergeable sketch aggregated map-side, so a neighbourhood holding a large
share of the rows costs one sketch per task, not a task of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelwise.operators.joins import broadcast_if_small

# Relative rank error 1/10,000 for medians and quantiles: well inside a 0.5% rank window.
QUANTILE_ACCURACY = 10_000
# Relative standard deviation of the distinct-count sketch (1%; 5% is five deviations).
DISTINCT_RSD = 0.01
# Groups whose sketch estimate is below this are recounted exactly.
EXACT_DISTINCT_BELOW = 2_000
DEFAULT_QUANTILES = [0.01, 0.1, 0.25, 0.5, 0.75, 0.9, 0.99]


def approx_median_by(df: DataFrame, key: str, value: str) -> DataFrame:
    """Per ``key`` (null a group): exact count of values and an approximate median."""
    return df.filter(F.col(value).isNotNull()).groupBy(key).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_values"),
        F.percentile_approx(value, 0.5, QUANTILE_ACCURACY).alias("median_value"),
    )


def approx_distinct_by(df: DataFrame, key: str, item: str) -> DataFrame:
    """Per ``key``: exact row count and the number of distinct ``item`` values.

    A HyperLogLog++ sketch estimates each group; groups whose estimate is small are
    recounted exactly from their (deduplicated) items, which touches only those groups'
    rows. Large groups keep the estimate.
    """
    sketched = df.groupBy(key).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_records"),
        F.approx_count_distinct(item, DISTINCT_RSD).alias("_estimate"),
    )
    small = broadcast_if_small(sketched.filter(F.col("_estimate") < EXACT_DISTINCT_BELOW).select(F.col(key).alias("_k")))
    in_small = df.join(small, df[key].eqNullSafe(small["_k"]), "left_semi")
    exact = (
        in_small.select(key, item).filter(F.col(item).isNotNull()).distinct()
        .groupBy(key).agg(F.count(F.lit(1)).alias("_exact"))
        .withColumnRenamed(key, "_ek")
    )
    joined = sketched.join(exact, sketched[key].eqNullSafe(exact["_ek"]), "left")
    return joined.select(
        key, "n_records",
        F.coalesce(F.col("_exact"), F.when(F.col("_estimate") < EXACT_DISTINCT_BELOW, F.lit(0)),
                   F.col("_estimate")).cast("bigint").alias("n_accounts"),
    )


def approx_quantiles(df: DataFrame, value: str, quantiles: list[float] | None = None) -> DataFrame:
    """One row per quantile ``p``: the non-null count ``n`` and an approximate ``value``.

    No rows when there are no values. The values do not decrease with ``p``.
    """
    quantiles = quantiles or DEFAULT_QUANTILES
    stats = df.agg(
        F.count(value).cast("bigint").alias("n"),
        F.percentile_approx(value, quantiles, QUANTILE_ACCURACY).alias("qs"),
    )
    ps = F.array(*[F.lit(float(p)) for p in quantiles])
    return stats.filter(F.col("n") > 0).select(
        F.inline(F.arrays_zip(ps.alias("p"), F.col("qs").alias("value"))), "n"
    ).select(F.col("p").cast("double").alias("p"), "n", F.col("value").cast("double").alias("value"))
