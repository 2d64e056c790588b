"""Data-quality profiles: counts, ranges, missingness, top lists, parse failures, duplicates.

Each profile is one aggregate over the table (a single pass), or a grouped aggregate
whose result is small enough to order and cut on one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelwise.functions.dates import parse_issue_date
from parcelwise.functions.numbers import parse_currency, parse_decimal, parse_integral
from parcelwise.functions.text import normalize_key, strip_space
from parcelwise.operators.cleaning import NEIGHBORHOOD_PROFILES_SQL, PERMITS_SQL, PROPERTIES_SQL


def row_count(df: DataFrame) -> DataFrame:
    """One row, ``n_rows``."""
    return df.agg(F.count(F.lit(1)).cast("bigint").alias("n_rows"))


def date_range(permits: DataFrame, col: str = "issued_date") -> DataFrame:
    """Least and greatest non-null issue date."""
    return permits.agg(F.min(col).alias("min_date"), F.max(col).alias("max_date"))


def value_range(properties: DataFrame, col: str = "assessed_value") -> DataFrame:
    """Least, greatest and mean non-null value, with no outlier filter."""
    return properties.agg(
        F.min(col).alias("min_value"), F.max(col).alias("max_value"), F.avg(col).alias("avg_value")
    )


def _flag_sum(cond: Column) -> Column:
    # sum() of a 0/1 flag stays null on an empty table, as a SQL profile does.
    return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")


def permit_missingness(permits: DataFrame) -> DataFrame:
    """Permits missing a date, a value or a neighbourhood (null or empty), and all rows."""
    nb = F.col("neighborhood")
    return permits.agg(
        _flag_sum(F.col("issued_date").isNull()).alias("missing_date"),
        _flag_sum(F.col("project_value").isNull()).alias("missing_value"),
        _flag_sum(nb.isNull() | (nb == "")).alias("missing_neighborhood"),
        F.count(F.lit(1)).cast("bigint").alias("total"),
    )


def property_missingness(properties: DataFrame) -> DataFrame:
    """Properties missing a value, a neighbourhood (null or empty) or a latitude, and all rows."""
    nb = F.col("neighborhood")
    return properties.agg(
        _flag_sum(F.col("assessed_value").isNull()).alias("missing_assessed_value"),
        _flag_sum(nb.isNull() | (nb == "")).alias("missing_neighborhood"),
        _flag_sum(F.col("latitude").isNull()).alias("missing_latitude"),
        F.count(F.lit(1)).cast("bigint").alias("total"),
    )


def _ranked(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_by_permit_count(permits: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` neighbourhoods with the most permit rows; ties by name, null last."""
    counts = permits.groupBy("neighborhood").agg(F.count(F.lit(1)).cast("bigint").alias("n"))
    order = [F.col("n").desc(), F.col("neighborhood").asc_nulls_last()]
    return _ranked(counts, order, k).select("rank", "neighborhood", "n")


def top_by_assessed_value(properties: DataFrame, k: int = 10, min_rows: int = 200) -> DataFrame:
    """The ``k`` neighbourhoods with the highest mean value among those with ``min_rows`` valued rows."""
    groups = (
        properties.filter(F.col("assessed_value").isNotNull())
        .groupBy("neighborhood")
        .agg(F.count(F.lit(1)).cast("bigint").alias("n_props"), F.avg("assessed_value").alias("avg_assessed_value"))
        .filter(F.col("n_props") >= min_rows)
    )
    order = [F.col("avg_assessed_value").desc(), F.col("neighborhood").asc_nulls_last()]
    return _ranked(groups, order, k).select("rank", "neighborhood", "n_props", "avg_assessed_value")


def null_profile(df: DataFrame, top: int | None = None, only_nonzero: bool = False) -> DataFrame:
    """Null count per column, largest first (ties by name), in one aggregate pass."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).cast("bigint").alias(c) for c in df.columns])
    long = counts.unpivot([], df.columns, "column_name", "null_count")
    if only_nonzero:
        long = long.filter(F.col("null_count") > 0)
    long = long.orderBy(F.col("null_count").desc(), F.col("column_name").asc())
    return long.limit(top) if top is not None else long


def any_null(cols: list[str]) -> Column:
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.col(c).isNull()
    return cond


def rows_with_nulls(df: DataFrame, key: str, cols: list[str], n: int = 10) -> DataFrame:
    """The first ``n`` rows by ``key`` with a null in ``cols``, with the total count of such rows."""
    flagged = df.filter(any_null(cols))
    total = flagged.agg(F.count(F.lit(1)).cast("bigint").alias("n_rows_with_nulls"))
    first = flagged.orderBy(F.col(key).asc_nulls_last()).limit(n)
    return first.withColumn("n_rows_with_nulls", total.scalar())


def require_no_nulls(df: DataFrame, cols: list[str]) -> DataFrame:
    """Return ``df`` unchanged; raise ``ValueError`` if any of ``cols`` holds a null."""
    if not df.filter(any_null(cols)).isEmpty():
        raise ValueError(f"null values remain in {cols}")
    return df


# Raw permit fields checked by the parse-failure report, with their parsers.
PERMIT_PARSED_FIELDS = {
    "permit_date": parse_issue_date,
    "year": parse_integral,
    "month_number": parse_integral,
    "construction_value": parse_currency,
}


def _present(c: str) -> Column:
    return F.col(c).isNotNull() & (strip_space(c) != "")


def permit_parse_failures(raw: DataFrame) -> DataFrame:
    """One row per raw permit field that was present but did not parse (a quarantine report).

    A month that parses to a number outside 1..12 also counts. Narrow: each row expands
    to its failed fields with no shuffle.
    """
    checks = []
    for field, parser in PERMIT_PARSED_FIELDS.items():
        failed = _present(field) & parser(field).isNull()
        if field == "month_number":
            failed = failed | ~parser(field).between(1, 12)
        checks.append(
            F.when(F.coalesce(failed, F.lit(False)),
                   F.struct(F.lit(field).alias("field"), F.col(field).alias("raw_value")))
        )
    failures = F.filter(F.array(*checks), lambda x: x.isNotNull())
    return raw.select("permit_number", "received_at", "source_file", F.explode(failures).alias("f")).select(
        "permit_number", "received_at", "source_file", "f.field", "f.raw_value"
    )


def property_parse_failures(raw: DataFrame) -> DataFrame:
    """Raw assessed values that were present but did not parse (``$`` and commas included)."""
    failed = _present("assessed_value") & parse_decimal("assessed_value").isNull()
    return raw.filter(failed).select(
        "account_number", "received_at", F.col("assessed_value").alias("raw_value")
    )


def duplicate_profile(raw: DataFrame, table_name: str, key: str, version_col: str = "received_at") -> DataFrame:
    """Rows, keys, exact repeats and revised keys of one raw table.

    Rows that share the key and ``version_col`` are copies of each other, so distinct rows
    are distinct ``(key, version)`` pairs. Two grouped aggregates, both combined map-side,
    so a key or a group of copies holding a large share of the rows stays cheap.
    """
    versions = raw.groupBy(key, version_col).agg(F.count(F.lit(1)).alias("copies"))
    per_key = versions.groupBy(key).agg(
        F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("n_versions")
    )
    return per_key.agg(
        F.lit(table_name).alias("table_name"),
        F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).cast("bigint").alias("n_keys"),
        F.coalesce(F.sum(F.col("rows") - F.col("n_versions")), F.lit(0)).cast("bigint").alias("n_exact_repeats"),
        F.count_if(F.col("n_versions") > 1).cast("bigint").alias("n_revised_keys"),
    )


def duplicate_record_report(permit_records: DataFrame, assessment_records: DataFrame) -> DataFrame:
    """The duplicate profile of both raw tables, one row each."""
    return duplicate_profile(permit_records, "permit_records", "permit_number").unionByName(
        duplicate_profile(assessment_records, "assessment_records", "account_number")
    )


def orphan_neighbourhoods(permit_records: DataFrame, assessment_records: DataFrame,
                          profiles: DataFrame) -> DataFrame:
    """Normalized names missing from the profiles, or profiled but used by neither table.

    The three name lists are tagged, unioned and grouped once; no outer join is needed.
    """
    def names(df: DataFrame, source: str) -> DataFrame:
        nb = normalize_key("neighbourhood")
        return (
            df.select(nb.alias("neighborhood"))
            .filter(F.col("neighborhood").isNotNull() & (F.col("neighborhood") != ""))
            .groupBy("neighborhood").agg(F.count(F.lit(1)).alias("n"))
            .withColumn("source", F.lit(source))
        )

    tagged = names(permit_records, "permits").unionByName(names(assessment_records, "properties")).unionByName(
        names(profiles, "profiles")
    )
    src = F.col("source")
    grouped = tagged.groupBy("neighborhood").agg(
        F.max(src == "permits").alias("in_permits"),
        F.max(src == "properties").alias("in_properties"),
        F.max(src == "profiles").alias("in_profiles"),
        F.coalesce(F.sum(F.when(src == "permits", F.col("n"))), F.lit(0)).cast("bigint").alias("n_permit_rows"),
        F.coalesce(F.sum(F.when(src == "properties", F.col("n"))), F.lit(0)).cast("bigint").alias("n_property_rows"),
    )
    return grouped.filter(F.col("in_profiles") != (F.col("in_permits") | F.col("in_properties")))


# DuckDB statements computing the same profiles from the raw tables.
PERMIT_ROW_COUNT_SQL = f"WITH p AS ({PERMITS_SQL}) SELECT CAST(count(*) AS BIGINT) AS n_rows FROM p"
PROPERTY_ROW_COUNT_SQL = f"WITH r AS ({PROPERTIES_SQL}) SELECT CAST(count(*) AS BIGINT) AS n_rows FROM r"
PERMIT_DATE_RANGE_SQL = f"WITH p AS ({PERMITS_SQL}) SELECT min(issued_date) AS min_date, max(issued_date) AS max_date FROM p"
PROPERTY_VALUE_RANGE_SQL = f"""WITH r AS ({PROPERTIES_SQL})
SELECT min(assessed_value) AS min_value, max(assessed_value) AS max_value, avg(assessed_value) AS avg_value FROM r"""
PERMIT_MISSINGNESS_SQL = f"""WITH p AS ({PERMITS_SQL})
SELECT CAST(sum(CASE WHEN issued_date IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS missing_date,
       CAST(sum(CASE WHEN project_value IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS missing_value,
       CAST(sum(CASE WHEN neighborhood IS NULL OR neighborhood = '' THEN 1 ELSE 0 END) AS BIGINT) AS missing_neighborhood,
       CAST(count(*) AS BIGINT) AS total
FROM p"""
PROPERTY_MISSINGNESS_SQL = f"""WITH r AS ({PROPERTIES_SQL})
SELECT CAST(sum(CASE WHEN assessed_value IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS missing_assessed_value,
       CAST(sum(CASE WHEN neighborhood IS NULL OR neighborhood = '' THEN 1 ELSE 0 END) AS BIGINT) AS missing_neighborhood,
       CAST(sum(CASE WHEN latitude IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS missing_latitude,
       CAST(count(*) AS BIGINT) AS total
FROM r"""
TOP_NEIGHBOURHOODS_BY_PERMITS_SQL = f"""WITH p AS ({PERMITS_SQL}),
g AS (SELECT neighborhood, CAST(count(*) AS BIGINT) AS n FROM p GROUP BY neighborhood)
SELECT CAST(row_number() OVER (ORDER BY n DESC, neighborhood ASC NULLS LAST) AS INTEGER) AS rank, neighborhood, n
FROM g ORDER BY n DESC, neighborhood ASC NULLS LAST LIMIT 10"""
TOP_NEIGHBOURHOODS_BY_VALUE_SQL = f"""WITH r AS ({PROPERTIES_SQL}),
g AS (SELECT neighborhood, CAST(count(*) AS BIGINT) AS n_props, avg(assessed_value) AS avg_assessed_value
      FROM r WHERE assessed_value IS NOT NULL GROUP BY neighborhood HAVING count(*) >= 200)
SELECT CAST(row_number() OVER (ORDER BY avg_assessed_value DESC, neighborhood ASC NULLS LAST) AS INTEGER) AS rank,
       neighborhood, n_props, avg_assessed_value
FROM g ORDER BY avg_assessed_value DESC, neighborhood ASC NULLS LAST LIMIT 10"""
DUPLICATE_RECORD_REPORT_SQL = """
SELECT 'permit_records' AS table_name, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(DISTINCT permit_number) AS BIGINT) AS n_keys,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM permit_records)) AS BIGINT) AS n_exact_repeats,
       CAST((SELECT count(*) FROM (SELECT permit_number FROM permit_records GROUP BY permit_number
              HAVING count(DISTINCT received_at) > 1)) AS BIGINT) AS n_revised_keys
FROM permit_records
UNION ALL
SELECT 'assessment_records', CAST(count(*) AS BIGINT), CAST(count(DISTINCT account_number) AS BIGINT),
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM assessment_records)) AS BIGINT),
       CAST((SELECT count(*) FROM (SELECT account_number FROM assessment_records GROUP BY account_number
              HAVING count(DISTINCT received_at) > 1)) AS BIGINT)
FROM assessment_records
"""
ORPHAN_NEIGHBOURHOODS_SQL = f"""
WITH p AS (SELECT neighborhood, count(*) AS n FROM ({PERMITS_SQL}) GROUP BY neighborhood),
     r AS (SELECT neighborhood, count(*) AS n FROM ({PROPERTIES_SQL}) GROUP BY neighborhood),
     f AS (SELECT DISTINCT neighborhood FROM ({NEIGHBORHOOD_PROFILES_SQL})),
     names AS (SELECT neighborhood FROM p UNION SELECT neighborhood FROM r UNION SELECT neighborhood FROM f),
     t AS (
       SELECT n.neighborhood,
              p.neighborhood IS NOT NULL AS in_permits,
              r.neighborhood IS NOT NULL AS in_properties,
              f.neighborhood IS NOT NULL AS in_profiles,
              CAST(coalesce(p.n, 0) AS BIGINT) AS n_permit_rows,
              CAST(coalesce(r.n, 0) AS BIGINT) AS n_property_rows
       FROM names n
       LEFT JOIN p ON p.neighborhood = n.neighborhood
       LEFT JOIN r ON r.neighborhood = n.neighborhood
       LEFT JOIN f ON f.neighborhood = n.neighborhood
       WHERE n.neighborhood IS NOT NULL AND n.neighborhood <> '')
SELECT * FROM t WHERE in_profiles <> (in_permits OR in_properties)
"""
