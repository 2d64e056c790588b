"""Comparable properties: the nearest valued properties of the same tax class, and the value they suggest."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelwise.lineage import checkpointed
from parcelwise.operators.joins import BROADCAST_MAX_BYTES, broadcast_if_small
from parcelwise.operators.locations import CURRENT_PROPERTIES_SQL, EARTH_RADIUS_M
from parcelwise.operators.valuation import VALUE_BOUNDS, filter_value_range

COMPARABLES = 10
# The search starts within this distance and reaches further in each round, for the places left.
FIRST_REACH_M = 16
REACH_GROWTH = 4
# Width of a cell in reaches: wider ones are touched by fewer places, but hold more candidates to compare.
CELL_REACHES = 4
# The most cells that a place's reach can touch.
CELLS_AROUND = 4
PLACE = ["tax_class", "latitude", "longitude"]


def distance_m(lat: Column, lon: Column, other_lat: Column, other_lon: Column) -> Column:
    """Great-circle distance in metres."""
    half = lambda a, b: F.pow(F.sin(F.radians(b - a) / 2), 2)
    share = half(lat, other_lat) + F.cos(F.radians(lat)) * F.cos(F.radians(other_lat)) * half(lon, other_lon)
    return 2 * EARTH_RADIUS_M * F.asin(F.sqrt(F.least(share, F.lit(1.0))))


def _on_globe(places: DataFrame) -> DataFrame:
    """Turn latitudes beyond a pole and longitudes of more than half a turn into the usual ones for the same point."""
    turned = F.pmod(F.col("latitude") + 90, F.lit(360.0))
    beyond = F.abs("latitude") > 90
    over = beyond & (turned > 180)
    longitude = F.col("longitude") + F.when(over, 180).otherwise(0)
    return places.withColumns({
        "latitude": F.when(over, 270 - turned).when(beyond, turned - 90).otherwise(F.col("latitude")),
        "longitude": F.when(F.abs(longitude) > 180, F.pmod(longitude + 180, F.lit(360.0)) - 180).otherwise(longitude),
    })


def _cells_in_band(band: Column, reach: float) -> Column:
    """How many cells a band of latitude is cut into, each at least ``CELL_REACHES`` times as wide as ``reach`` (in radians).

    Where a place's reach can touch a pole, all longitudes are one cell.
    """
    highest = F.least(F.greatest(F.abs(band), F.abs(band + 1)) * CELL_REACHES * reach + reach, F.lit(math.pi / 2))
    across = math.sin(min(reach, math.pi / 2))
    cells = F.floor(2 * math.pi / CELL_REACHES / F.asin(across / F.cos(highest)))
    return F.when(F.cos(highest) > across, F.greatest(cells, F.lit(1))).otherwise(1)


def _within_reach(places: DataFrame, candidates: DataFrame, reach: float, keep: int) -> DataFrame:
    """The ``keep`` nearest ``candidates`` within ``reach`` metres of each place, as a sorted array ``nearest``.

    The globe is cut into bands of latitude and these into cells. A place looks into every cell
    that its reach touches, and candidates too far north, south, east or west are left out
    before any distance is computed.
    """
    angle = reach / EARTH_RADIUS_M
    lat = F.radians("latitude")
    band = lambda at: F.floor(at / (CELL_REACHES * angle))
    turn = F.col("longitude") / 360 * F.col("cells")
    margin = 1 / CELL_REACHES
    looking = places.withColumn("band", F.explode(F.sequence(band(lat - angle), band(lat + angle)))).withColumn(
        "cells", _cells_in_band(F.col("band"), angle)
    )
    touched = F.when(F.col("cells") > 1, F.sequence(F.floor(turn - margin), F.floor(turn + margin))).otherwise(F.array(F.lit(0).cast("long")))
    looking = looking.withColumn("cell", F.explode(touched)).withColumn("cell", F.pmod("cell", "cells"))
    there = candidates.withColumn("band", band(lat)).withColumn("cells", _cells_in_band(F.col("band"), angle)).select(
        "tax_class", F.col("latitude").alias("other_lat"), F.col("longitude").alias("other_lon"), "account_number", "assessed_value",
        "band", F.pmod(F.floor(turn), F.col("cells")).alias("cell"),
    )
    apart = distance_m(F.col("latitude"), F.col("longitude"), F.col("other_lat"), F.col("other_lon"))
    turns = F.abs(F.col("longitude") - F.col("other_lon")) / 360 * F.col("cells")
    beside = (F.col("cells") == 1) | (turns <= margin) | (turns >= F.col("cells") - margin)
    level = F.abs(F.col("latitude") - F.col("other_lat")) <= math.degrees(angle)
    order = Window.partitionBy("home").orderBy("distance", "account_number")
    # A candidate just within reach could fall outside the cells by rounding, hence the small margin.
    near = looking.join(there, ["tax_class", "band", "cell"]).filter(level & beside & (apart < 0.999 * reach)).withColumn(
        "distance", apart
    ).withColumn("place", F.row_number().over(order)).filter(F.col("place") <= keep)
    return near.groupBy("home").agg(
        F.first("wanted").alias("wanted"),
        F.sort_array(F.collect_list(F.struct("distance", "account_number", "assessed_value"))).alias("nearest"),
    )


def nearest_candidates(places: DataFrame, candidates: DataFrame, keep: int) -> DataFrame:
    """The ``keep`` nearest ``candidates`` of every place, or all of its class if there are fewer, by the place's ``home``.

    Places that found too few look ``REACH_GROWTH`` times as far in the next round. Fewer than
    ``keep`` of the candidates among them lie within any one reach, so wide searches are few,
    however crowded the town, and are sent to the candidates rather than the other way round.
    """
    totals = candidates.groupBy("tax_class").agg(F.least(F.count("*"), F.lit(keep)).alias("wanted"))
    open_places = places.join(broadcast_if_small(totals), "tax_class")
    found, reach = [], FIRST_REACH_M
    while True:
        open_places = broadcast_if_small(open_places, BROADCAST_MAX_BYTES // CELLS_AROUND)
        if open_places.isEmpty() and found:
            return reduce(DataFrame.unionByName, found)
        near = _within_reach(open_places, candidates, reach, keep)
        found.append(checkpointed(near.filter(F.size("nearest") >= F.col("wanted")).drop("wanted")))
        open_places = open_places.join(found[-1].select("home"), "home", "left_anti")
        reach *= REACH_GROWTH


def comparable_properties(properties: DataFrame, n: int = COMPARABLES) -> DataFrame:
    """One row per account with its ``n`` nearest comparables and the median of their values.

    ``properties`` has each ``account_number`` once. Comparables have the same tax class, a
    location and a usable value; ties go to the smaller account number. An account without a
    location or tax class has none. No account is its own comparable: one more than ``n`` is
    searched, and the account itself is left out.

    Accounts at one place share one search under the least of their numbers, their ``home``.
    Of the candidates at one place only the first ``n + 1`` can matter, so towers with
    thousands of accounts stay small.
    """
    finite = lambda name: F.col(name).isNotNull() & (F.abs(name) < math.inf)  # NaN counts as greater than any number
    located = F.coalesce(finite("latitude") & finite("longitude") & F.col("tax_class").isNotNull(), F.lit(False))
    # Accounts without a place are each on their own, or all of them would make one group.
    together = Window.partitionBy(*PLACE, F.when(~located, F.col("account_number")))
    usable = (F.col("assessed_value") > VALUE_BOUNDS[0]) & (F.col("assessed_value") < VALUE_BOUNDS[1])
    accounts = checkpointed(
        _on_globe(properties.select("account_number", "assessed_value", *PLACE))
        .withColumn("nth", F.row_number().over(together.orderBy(F.coalesce(usable, F.lit(False)).desc(), "account_number")))
        .withColumn("home", F.when(located, F.min("account_number").over(together)))
    )
    places = accounts.filter(F.col("home") == F.col("account_number")).select("home", *PLACE)
    candidates = filter_value_range(accounts.filter(F.col("home").isNotNull() & (F.col("nth") <= n + 1)))
    nearest = nearest_candidates(places, candidates, n + 1)
    others = F.slice(F.filter("nearest", lambda other: other["account_number"] != F.col("account_number")), 1, n)
    values = F.sort_array(F.col("others.assessed_value"))
    size = F.size("others")
    middle = (F.get(values, F.floor((size - 1) / 2).cast("int")) + F.get(values, F.floor(size / 2).cast("int"))) / 2
    known = accounts.select("account_number", "assessed_value", "home").join(nearest, "home", "left").withColumn("others", others)
    return known.select(
        "account_number", "assessed_value",
        F.coalesce(F.col("others.account_number"), F.array().cast("array<bigint>")).alias("comparables"),
        F.array_max(F.col("others.distance")).alias("farthest_m"),
        F.when(size > 0, middle).alias("median_value"),
    ).withColumn("value_ratio", F.col("assessed_value") / F.col("median_value"))


# The same relation in DuckDB, by comparing all accounts of a tax class.
COMPARABLE_PROPERTIES_SQL = f"""
WITH accounts AS (SELECT account_number, assessed_value, tax_class, latitude, longitude FROM ({CURRENT_PROPERTIES_SQL})),
pairs AS (
    SELECT a.account_number, o.account_number AS other, o.assessed_value AS value,
           2 * {EARTH_RADIUS_M} * asin(sqrt(least(1, sin(radians(o.latitude - a.latitude) / 2) ** 2
               + cos(radians(a.latitude)) * cos(radians(o.latitude)) * sin(radians(o.longitude - a.longitude) / 2) ** 2))) AS distance
    FROM accounts a JOIN accounts o ON a.tax_class = o.tax_class AND a.account_number <> o.account_number
    WHERE isfinite(a.latitude) AND isfinite(a.longitude) AND isfinite(o.latitude) AND isfinite(o.longitude)
      AND o.assessed_value > {VALUE_BOUNDS[0]} AND o.assessed_value < {VALUE_BOUNDS[1]}
),
nearest AS (
    SELECT *, row_number() OVER (PARTITION BY account_number ORDER BY distance, other) AS place
    FROM pairs QUALIFY place <= {COMPARABLES}
),
found AS (
    SELECT account_number, list(other ORDER BY place) AS comparables, max(distance) AS farthest_m, median(value) AS median_value
    FROM nearest GROUP BY account_number
)
SELECT account_number, assessed_value, coalesce(comparables, []) AS comparables, farthest_m, median_value,
       assessed_value / median_value AS value_ratio
FROM accounts LEFT JOIN found USING (account_number)
"""
