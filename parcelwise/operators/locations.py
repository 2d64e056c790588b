"""Permits at and around each assessed property, by address and by distance."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelwise.functions.text import UNICODE_SPACE_CLASS, strip_space
from parcelwise.operators.cleaning import PERMITS_SQL, PROPERTIES_SQL
from parcelwise.operators.versions import LATEST_ASSESSMENT_VERSIONS_SQL, LATEST_PERMIT_VERSIONS_SQL

EARTH_RADIUS_M = 6_371_000
NEARBY_M = 500
# Places are moved to the centre of a cube with this side. Both ends of a distance move by at
# most half the cube's diagonal, so no distance changes by more than 50 metres.
CELL_M = 28
# Cells along the side of a tile, which is wider than the greatest distance that counts.
TILE_CELLS = 20


def normalize_address(address: Column) -> Column:
    """Upper case, with one space between words and none at the ends."""
    return F.upper(F.regexp_replace(strip_space(address), f"{UNICODE_SPACE_CLASS}+", " "))


def account_address() -> Column:
    """An assessment's address from house number and street; null if one is missing or blank."""
    blank = (strip_space("house_number") == "") | (strip_space("street_name") == "")
    return F.when(~blank, normalize_address(F.concat_ws(" ", "house_number", "street_name")))


def property_permit_history(properties: DataFrame, permits: DataFrame) -> DataFrame:
    """Permits declared at each property's address, in all and since its assessment.

    ``properties`` has one row per account with ``received_at``; ``permits`` has one row per
    permit. Null and blank addresses match nothing. Permits are counted per address and issue
    time before the join, so an address with many permits and many accounts stays small.
    """
    by_time = permits.select(normalize_address(F.col("raw_address")).alias("address"), "issued_date", "project_value").filter(
        "address <> ''"
    ).groupBy("address", "issued_date").agg(F.count("*").alias("n"), F.sum("project_value").alias("value"))
    by_address = by_time.groupBy("address").agg(
        F.sum("n").alias("n_permits"), F.sum("value").alias("value"), F.max("issued_date").alias("last_issued_date"),
        F.collect_list(F.struct("issued_date", "n")).alias("issued"),
    )
    since = F.aggregate(
        F.filter("issued", lambda day: day["issued_date"] > F.col("received_at")), F.lit(0).cast("long"), lambda n, day: n + day["n"]
    )
    return properties.withColumn("address", account_address()).join(by_address, "address", "left").select(
        "account_number", "address", "assessed_value", F.coalesce("n_permits", F.lit(0)).alias("n_permits"),
        F.coalesce("value", F.lit(0.0)).alias("total_permit_value"), "last_issued_date",
        F.coalesce(since, F.lit(0)).alias("n_permits_since"),
    )


def _with_cell(places: DataFrame) -> DataFrame:
    """Add ``cell``, the cube of space around each place; null without a location."""
    lat, lon = F.radians("latitude"), F.radians("longitude")
    axes = {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}
    cell = F.struct(*[F.round(axis * EARTH_RADIUS_M / CELL_M).cast("int").alias(name) for name, axis in axes.items()])
    return places.withColumn("cell", F.when(F.col("latitude").isNotNull() & F.col("longitude").isNotNull(), cell))


def nearby_permit_activity(properties: DataFrame, permits: DataFrame, distance_m: int = NEARBY_M) -> DataFrame:
    """Number and value of the permits within ``distance_m`` of each property, to 50 metres.

    Both sides are summed up by cell first. The join then pairs cells of neighbouring tiles,
    and how many there are depends on the area covered, not on the rows or on a crowded place.
    Properties without a location get nulls, permits without one count nowhere. Every cell is
    sent to 27 tiles, which Spark doesn't foresee when it judges whether a side is small enough
    to broadcast, so the join is always a shuffled one.
    """
    if distance_m > CELL_M * (TILE_CELLS - 1):
        raise ValueError("a tile must be wider than the distance")
    tile = lambda axis: F.floor(F.col(f"cell.{axis}") / TILE_CELLS).cast("int")
    placed = _with_cell(properties.select("account_number", "latitude", "longitude"))
    declared = _with_cell(permits).filter("cell is not null").groupBy("cell").agg(
        F.count("*").alias("n"), F.sum("project_value").alias("value")
    ).select(F.col("cell").alias("other"), "n", "value", *[tile(axis).alias(axis) for axis in "xyz"])
    around = placed.filter("cell is not null").select("cell").distinct()
    for axis in "xyz":
        around = around.withColumn(axis, F.explode(F.array(*[tile(axis) + step for step in (-1, 0, 1)])))
    steps = [F.col(f"cell.{axis}") - F.col(f"other.{axis}") for axis in "xyz"]
    apart = sum(step * step for step in steps)
    nearby = around.join(declared.hint("merge"), ["x", "y", "z"]).filter(apart * CELL_M**2 <= distance_m**2).groupBy("cell").agg(
        F.sum("n").alias("n"), F.sum("value").alias("value")
    )
    known = F.col("cell").isNotNull()
    return placed.join(nearby, "cell", "left").select(
        "account_number", "latitude", "longitude",
        F.when(known, F.coalesce("n", F.lit(0))).alias("n_permits_nearby"),
        F.when(known, F.coalesce("value", F.lit(0.0))).alias("nearby_permit_value"),
    )


# DuckDB statements computing the same relations from the raw tables.
_CURRENT_PERMITS_SQL = PERMITS_SQL.replace("FROM permit_records", f"FROM ({LATEST_PERMIT_VERSIONS_SQL}) latest")
CURRENT_PERMITS_BY_NUMBER_SQL = _CURRENT_PERMITS_SQL.replace("CAST(row_number() OVER () AS BIGINT) AS permit_id,", "permit_number,")
CURRENT_PROPERTIES_SQL = PROPERTIES_SQL.replace(
    "CAST(row_number() OVER () AS BIGINT) AS property_id,", "received_at,"
).replace("FROM assessment_records", f"FROM ({LATEST_ASSESSMENT_VERSIONS_SQL}) latest")


def address_sql(expr: str) -> str:
    return f"upper(trim(regexp_replace({expr}, '{UNICODE_SPACE_CLASS}+', ' ', 'g')))"


PROPERTY_PERMIT_HISTORY_SQL = f"""
WITH permits AS (SELECT {address_sql("raw_address")} AS address, issued_date, project_value FROM ({_CURRENT_PERMITS_SQL})),
accounts AS (
    SELECT account_number, assessed_value, received_at,
           CASE WHEN {address_sql("house_number")} <> '' AND {address_sql("street_name")} <> ''
                THEN {address_sql("house_number || ' ' || street_name")} END AS address
    FROM ({CURRENT_PROPERTIES_SQL})
)
SELECT a.account_number, a.address, any_value(a.assessed_value) AS assessed_value, count(p.address) AS n_permits,
       coalesce(sum(p.project_value), 0) AS total_permit_value, max(p.issued_date) AS last_issued_date,
       count(*) FILTER (p.issued_date > a.received_at) AS n_permits_since
FROM accounts a LEFT JOIN permits p ON a.address = p.address AND p.address <> ''
GROUP BY a.account_number, a.address
"""


def _nearby_count_sql(distance_m: int) -> str:
    return f"""count(*) FILTER (2 * {EARTH_RADIUS_M} * asin(sqrt(
        sin(radians(p.latitude - a.latitude) / 2) ** 2
        + cos(radians(a.latitude)) * cos(radians(p.latitude)) * sin(radians(p.longitude - a.longitude) / 2) ** 2
    )) <= {distance_m})"""


# The least and greatest count of permits that the allowed error of 50 metres leaves.
NEARBY_PERMIT_BOUNDS_SQL = f"""
SELECT a.account_number, {_nearby_count_sql(NEARBY_M - 50)} AS least, {_nearby_count_sql(NEARBY_M + 50)} AS greatest
FROM ({CURRENT_PROPERTIES_SQL}) a, ({_CURRENT_PERMITS_SQL}) p
WHERE a.latitude IS NOT NULL AND a.longitude IS NOT NULL
GROUP BY a.account_number
"""
