"""How permits develop over time: monthly trends per neighbourhood, and how late records arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelwise.functions.dates import month_start
from parcelwise.operators.cleaning import PERMITS_SQL
from parcelwise.operators.marts import PERMITS_MONTHLY_SQL


def neighbourhood_permit_trends(monthly: DataFrame) -> DataFrame:
    """A gapless monthly series per neighbourhood with trailing twelve-month totals and growth.

    ``monthly`` is the monthly permit aggregate. Rows without a name or a valid month are
    left out. Every series runs from the first to the last month of all rows, with zeros
    where there were no permits. Totals are null in the first eleven months, and growth
    compares them with those of a year earlier.
    """
    rows = monthly.withColumn("month_start", month_start("year", "month_number").cast("date")).filter(
        F.col("neighborhood").isNotNull() & F.col("month_start").isNotNull()
    )
    first, last = rows.agg(F.min("month_start"), F.max("month_start")).first()
    months = F.explode(F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"), F.expr("interval 1 month")))
    series = rows.select("neighborhood").distinct().withColumn("month_start", months)
    by_name = Window.partitionBy("neighborhood").orderBy("month_start")
    year = by_name.rowsBetween(-11, 0)
    full = F.count(F.lit(1)).over(year) == 12
    figures = rows.groupBy("neighborhood", "month_start").agg(
        F.sum("permits_count").alias("permits_count"), F.sum("total_construction_value").alias("total_construction_value")
    )
    totals = series.join(figures, ["neighborhood", "month_start"], "left").fillna(
        0, ["permits_count", "total_construction_value"]
    ).withColumns({
        "permits_12m": F.when(full, F.sum("permits_count").over(year)),
        "value_12m": F.when(full, F.sum("total_construction_value").over(year)),
    })
    growth = F.try_divide(F.col("permits_12m"), F.lag("permits_12m", 12).over(by_name)) - 1
    return totals.withColumn("permits_growth", growth)


NEIGHBOURHOOD_PERMIT_TRENDS_SQL = f"""
WITH monthly AS ({PERMITS_MONTHLY_SQL}),
used AS (
    SELECT neighborhood, make_date(year, month_number, 1) AS month_start, permits_count, total_construction_value
    FROM monthly WHERE neighborhood IS NOT NULL AND year BETWEEN 1 AND 9999 AND month_number BETWEEN 1 AND 12
),
series AS (
    SELECT n.neighborhood, CAST(m.month_start AS DATE) AS month_start
    FROM (SELECT DISTINCT neighborhood FROM used) n,
         (SELECT unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH)) AS month_start FROM used) m
),
filled AS (
    SELECT s.neighborhood, s.month_start, coalesce(u.permits_count, 0) AS permits_count,
           coalesce(u.total_construction_value, 0) AS total_construction_value
    FROM series s LEFT JOIN used u USING (neighborhood, month_start)
),
totals AS (
    SELECT *, CASE WHEN count(*) OVER w = 12 THEN sum(permits_count) OVER w END AS permits_12m,
           CASE WHEN count(*) OVER w = 12 THEN sum(total_construction_value) OVER w END AS value_12m
    FROM filled WINDOW w AS (PARTITION BY neighborhood ORDER BY month_start ROWS BETWEEN 11 PRECEDING AND CURRENT ROW)
)
SELECT neighborhood, month_start, CAST(permits_count AS BIGINT) AS permits_count, total_construction_value,
       CAST(permits_12m AS BIGINT) AS permits_12m, value_12m,
       permits_12m / nullif(lag(permits_12m, 12) OVER (PARTITION BY neighborhood ORDER BY month_start), 0) - 1 AS permits_growth
FROM totals
"""


def permit_lead_time(permits: DataFrame) -> DataFrame:
    """Days from issue to arrival per source file: count, range, mean and percentiles.

    ``permits`` has ``source_file``, ``issued_date`` and ``received_at``. Undated rows are
    only counted. A percentile is the least lead that at least so many percent of the
    file's dated rows do not exceed; it is read from the counts of each lead, so a large
    file is never gathered in one task.
    """
    lead = F.date_diff(F.to_date("received_at"), F.to_date("issued_date"))
    counts = permits.select("source_file", lead.alias("lead")).groupBy("source_file", "lead").agg(F.count("*").alias("n"))
    by_file = Window.partitionBy("source_file")
    counts = counts.withColumns({
        "upto": F.sum(F.when(F.col("lead").isNotNull(), F.col("n"))).over(by_file.orderBy(F.col("lead").asc_nulls_first())),
        "dated": F.sum(F.when(F.col("lead").isNotNull(), F.col("n"))).over(by_file),
    })
    percentile = lambda p: F.min(F.when(100 * F.col("upto") >= p * F.col("dated"), F.col("lead"))).alias(f"p{p}_days")
    return counts.groupBy("source_file").agg(
        F.sum("n").alias("n_rows"),
        F.coalesce(F.sum(F.when(F.col("lead").isNull(), F.col("n"))), F.lit(0)).alias("n_undated"),
        F.min("lead").alias("min_days"),
        F.try_divide(F.sum(F.col("lead") * F.col("n")), F.max("dated")).alias("mean_days"),
        percentile(50), percentile(90), percentile(99), F.max("lead").alias("max_days"),
    )


_LEADS_SQL = PERMITS_SQL.replace("CAST(row_number() OVER () AS BIGINT) AS permit_id,", "source_file, received_at,")
PERMIT_LEAD_TIME_SQL = f"""
WITH leads AS (
    SELECT source_file, date_diff('day', CAST(issued_date AS DATE), CAST(received_at AS DATE)) AS lead FROM ({_LEADS_SQL})
),
sorted AS (
    SELECT source_file, count(*) AS n_rows, count(*) - count(lead) AS n_undated, min(lead) AS min_days, avg(lead) AS mean_days,
           max(lead) AS max_days, list_sort(list(lead) FILTER (lead IS NOT NULL)) AS l
    FROM leads GROUP BY source_file
)
SELECT source_file, n_rows, n_undated, CAST(min_days AS INT) AS min_days, mean_days,
       CAST(l[(len(l) * 50 + 99) // 100] AS INT) AS p50_days, CAST(l[(len(l) * 90 + 99) // 100] AS INT) AS p90_days,
       CAST(l[(len(l) * 99 + 99) // 100] AS INT) AS p99_days, CAST(max_days AS INT) AS max_days
FROM sorted
"""
