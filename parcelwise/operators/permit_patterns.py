"""Kinds of work that go together at an address, and how long permits stay open."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelwise.functions.dates import parse_issue_date
from parcelwise.functions.text import strip_space
from parcelwise.lineage import checkpointed
from parcelwise.operators.cleaning import issue_date_sql
from parcelwise.operators.locations import CURRENT_PERMITS_BY_NUMBER_SQL, normalize_address

# A set of work types must occur at this many addresses, and at this share of them.
MIN_ADDRESSES = 2
MIN_SHARE = 1 / 100_000


def work_type_combinations(permits: DataFrame, min_addresses: int = MIN_ADDRESSES, min_share: float = MIN_SHARE) -> DataFrame:
    """Sets of two or more work types found together at addresses, with support and lift.

    ``permits`` has one row per permit. Lift compares how often the types occur together with
    how often they would if they were independent. Rows without a work type or an address
    don't count.
    """
    address = normalize_address(F.col("raw_address")).alias("address")
    by_address = permits.select(address, "work_type").filter("address <> '' and work_type is not null").groupBy("address")
    baskets = checkpointed(by_address.agg(F.collect_set("work_type").alias("items")))
    n = baskets.count()
    least = max(min_addresses, min_share * n)
    sets = FPGrowth(minSupport=min(1.0, max(0.0, least - 0.5) / max(n, 1))).fit(baskets).freqItemsets
    sets = checkpointed(sets.filter(F.col("freq") >= least).select(F.array_sort("items").alias("work_types"), F.col("freq").alias("n_addresses")))
    single = sets.filter(F.size("work_types") == 1).select(F.col("work_types")[0].alias("work_type"), (F.col("n_addresses") / n).alias("share"))
    expected = sets.filter(F.size("work_types") > 1).withColumn("work_type", F.explode("work_types")).join(single, "work_type")
    support = F.col("n_addresses") / n
    return expected.groupBy("work_types", "n_addresses").agg(F.product("share").alias("expected")).select(
        "work_types", "n_addresses", support.alias("support"), (support / F.col("expected")).alias("lift")
    )


def permit_completion_times(permits: DataFrame, messages: DataFrame) -> DataFrame:
    """Share of permits still open after so many days, per job category.

    ``permits`` has one typed row per permit, ``messages`` are raw. The last message that
    a permit was completed or cancelled ends it. Cancelled permits, and those without an end
    until the newest message, count as open up to then and are left out of the share after it.
    """
    status = F.upper(strip_space("status"))
    ends = messages.filter(status.isin("COMPLETED", "CANCELLED")).groupBy("permit_number").agg(
        F.max(F.struct("received_at", status.alias("status"), "status_date")).alias("end")
    )
    newest = messages.agg(F.max("received_at")).first()[0]
    until = F.coalesce(parse_issue_date(F.col("end.status_date")), F.col("end.received_at"), F.lit(newest).cast("timestamp_ntz"))
    days = F.date_diff(F.to_date(until), F.to_date("issued_date")).alias("days")
    completed = (F.col("end.status") == "COMPLETED").cast("long")
    by_days = permits.join(ends, "permit_number", "left").select("job_category", days, completed.alias("completed")).filter("days >= 0").groupBy(
        "job_category", "days"
    ).agg(F.count("*").alias("n"), F.coalesce(F.sum("completed"), F.lit(0)).alias("n_completed"))
    category = Window.partitionBy("job_category")
    at_risk = by_days.withColumn("n_at_risk", F.sum("n").over(category.orderBy(F.desc("days"))))
    still_open = F.product(1 - F.col("n_completed") / F.col("n_at_risk")).over(category.orderBy("days"))
    return at_risk.filter("n_completed > 0").select("job_category", "days", "n_at_risk", "n_completed", still_open.alias("share_open"))


PERMIT_COMPLETION_TIMES_SQL = f"""
WITH ends AS (
    SELECT DISTINCT permit_number, upper(trim(status)) AS status, {issue_date_sql("status_date")} AS end_date, received_at
    FROM permit_status_records WHERE upper(trim(status)) IN ('COMPLETED', 'CANCELLED')
    QUALIFY received_at = max(received_at) OVER (PARTITION BY permit_number)
),
durations AS (
    SELECT job_category, coalesce(e.status = 'COMPLETED', false) AS completed, date_diff('day', CAST(issued_date AS DATE),
           CAST(coalesce(e.end_date, e.received_at, (SELECT max(received_at) FROM permit_status_records)) AS DATE)) AS days
    FROM ({CURRENT_PERMITS_BY_NUMBER_SQL}) p LEFT JOIN ends e USING (permit_number) WHERE issued_date IS NOT NULL
),
by_days AS (
    SELECT job_category, days, count(*) AS n, count(*) FILTER (completed) AS n_completed FROM durations WHERE days >= 0 GROUP BY ALL
),
at_risk AS (
    SELECT *, sum(n) OVER (PARTITION BY job_category ORDER BY days DESC) AS n_at_risk FROM by_days
)
SELECT a.job_category, CAST(a.days AS INT) AS days, CAST(a.n_at_risk AS BIGINT) AS n_at_risk, a.n_completed,
       (SELECT product(1 - b.n_completed / b.n_at_risk) FROM at_risk b
        WHERE b.job_category IS NOT DISTINCT FROM a.job_category AND b.days <= a.days) AS share_open
FROM at_risk a WHERE a.n_completed > 0
"""
