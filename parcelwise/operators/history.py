"""What was known when: joins to the version of a record that was current at a given time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelwise.operators.cleaning import PROPERTIES_SQL
from parcelwise.operators.locations import CURRENT_PERMITS_BY_NUMBER_SQL, account_address, address_sql, normalize_address
from parcelwise.operators.versions import LATEST_ASSESSMENT_VERSIONS_SQL


def join_as_of(left: DataFrame, right: DataFrame, on: list[str], left_at: str, right_at: str) -> DataFrame:
    """Each row of ``left`` with the last row of ``right`` that has the same key and is not later.

    Both tables are reduced to one row per key and time first, so a key that repeats a
    time millions of times costs no more than one that doesn't. The two are then laid on one
    timeline, where each moment asked for takes over the last change before it. Of rows of
    ``right`` with equal key and time, the one with the greatest other columns, compared in
    their order, counts. Rows of ``left`` without an earlier one, or without a time or key, stay
    with nulls. The result has all columns of ``left`` and those of ``right`` but key and time.
    """
    carried = [c for c in right.columns if c not in (*on, right_at)]
    changes = right.groupBy(*on, F.col(right_at).alias("_at")).agg(F.max(F.struct(*carried)).alias("_row"))
    moments = left.select(*on, F.col(left_at).alias("_at")).filter("_at is not null").distinct().withColumn("_asked", F.lit(True))
    timeline = changes.withColumn("_asked", F.lit(False)).unionByName(moments, allowMissingColumns=True)
    so_far = Window.partitionBy(*on).orderBy("_at", "_asked").rowsBetween(Window.unboundedPreceding, 0)
    known = timeline.withColumn("_row", F.last("_row", ignorenulls=True).over(so_far)).filter("_asked").drop("_asked")
    return left.withColumn("_at", F.col(left_at)).join(known, [*on, "_at"], "left").select(
        *[left[c] for c in left.columns], *[F.col("_row")[c].alias(c) for c in carried]
    )


def permit_assessment_as_of(permits: DataFrame, accounts: DataFrame, assessments: DataFrame) -> DataFrame:
    """Each permit with the assessment of its property that was current on the issue date.

    ``permits`` and ``accounts`` hold current versions and belong together by address;
    ``assessments`` holds every record of each account. An assessment that arrives during the
    issue day counts. If the current assessment has no value, no older value takes its place.
    """
    placed = accounts.select("account_number", account_address().alias("address"))
    pairs = permits.select(
        "permit_number", normalize_address(F.col("raw_address")).alias("address"), "issued_date", "project_value",
        F.to_date("issued_date").alias("issue_day"),
    ).filter("address <> ''").join(placed, "address")
    records = assessments.select(
        "account_number", F.to_date("received_at").alias("day"), F.col("received_at").alias("assessed_at"), "assessed_value"
    )
    return join_as_of(pairs, records, ["account_number"], "issue_day", "day").select(
        "permit_number", "account_number", "issued_date", "project_value", "assessed_at", "assessed_value"
    )


def property_stock_history(assessments: DataFrame) -> DataFrame:
    """Properties and their mean assessed value per neighbourhood, as known at the end of each month.

    ``assessments`` holds every record of each account. Only an account's last record of a month
    can be valid at a month's end, so an account keeps at most one row a month, which counts
    from its month until the next one begins. Months without arrivals are included.
    """
    month = F.trunc(F.to_date("received_at"), "month").alias("month_start")
    last_month = assessments.agg(F.max(month)).first()[0]
    by_month = assessments.groupBy("account_number", month).agg(
        F.max(F.struct("received_at", "neighborhood", "assessed_value")).alias("valid")
    )
    replaced = F.lead("month_start").over(Window.partitionBy("account_number").orderBy("month_start"))
    until = F.coalesce(F.add_months(replaced, -1), F.lit(last_month).cast("date"))
    months = F.explode(F.sequence("month_start", "until", F.expr("interval 1 month"))).alias("month_start")
    return by_month.withColumn("until", until).select(months, "valid.neighborhood", "valid.assessed_value").groupBy(
        "month_start", "neighborhood"
    ).agg(F.count("*").alias("n_properties"), F.avg("assessed_value").alias("avg_assessed_value"))


# DuckDB statements computing the same relations from the raw tables.
_ASSESSMENTS_SQL = PROPERTIES_SQL.replace("CAST(row_number() OVER () AS BIGINT) AS property_id,", "received_at,")
_ACCOUNTS_SQL = _ASSESSMENTS_SQL.replace("FROM assessment_records", f"FROM ({LATEST_ASSESSMENT_VERSIONS_SQL}) latest")

PERMIT_ASSESSMENT_AS_OF_SQL = f"""
WITH permits AS (
    SELECT permit_number, {address_sql("raw_address")} AS address, issued_date, project_value FROM ({CURRENT_PERMITS_BY_NUMBER_SQL})
),
accounts AS (
    SELECT account_number, CASE WHEN {address_sql("house_number")} <> '' AND {address_sql("street_name")} <> ''
                                THEN {address_sql("house_number || ' ' || street_name")} END AS address
    FROM ({_ACCOUNTS_SQL})
)
SELECT p.permit_number, a.account_number, p.issued_date, p.project_value, r.received_at AS assessed_at, r.assessed_value
FROM permits p JOIN accounts a ON p.address = a.address AND p.address <> ''
LEFT JOIN ({_ASSESSMENTS_SQL}) r ON r.account_number = a.account_number AND CAST(r.received_at AS DATE) <= CAST(p.issued_date AS DATE)
QUALIFY row_number() OVER (PARTITION BY p.permit_number, a.account_number ORDER BY r.received_at DESC NULLS LAST) = 1
"""

PROPERTY_STOCK_HISTORY_SQL = f"""
WITH records AS (SELECT DISTINCT received_at, account_number, neighborhood, assessed_value FROM ({_ASSESSMENTS_SQL})),
versions AS (
    SELECT *, lead(received_at) OVER (PARTITION BY account_number ORDER BY received_at) AS replaced_at FROM records
),
months AS (
    SELECT unnest(generate_series(date_trunc('month', min(received_at)), max(received_at), INTERVAL 1 MONTH)) AS month_start FROM records
)
SELECT CAST(m.month_start AS DATE) AS month_start, v.neighborhood, count(*) AS n_properties, avg(v.assessed_value) AS avg_assessed_value
FROM months m JOIN versions v
  ON v.received_at < m.month_start + INTERVAL 1 MONTH AND (v.replaced_at IS NULL OR v.replaced_at >= m.month_start + INTERVAL 1 MONTH)
GROUP BY ALL
"""
