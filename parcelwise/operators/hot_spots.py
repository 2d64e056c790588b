"""Construction hot spots: density clusters of permits, of any shape and across neighbourhood borders."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelwise.lineage import checkpointed
from parcelwise.operators.components import connected_components
from parcelwise.operators.locations import EARTH_RADIUS_M

NEAR_M = 100
MIN_PERMITS = 10
CELL = ["x", "y", "z"]
# Places near each other are at most this many cells apart along each axis.
CELLS_APART = 2


def distance_m(latitude: Column, longitude: Column, other_latitude: Column, other_longitude: Column) -> Column:
    """Great-circle distance between two places."""
    half = lambda a, b: F.sin(F.radians(b - a) / 2) ** 2
    chord = half(latitude, other_latitude) + F.cos(F.radians(latitude)) * F.cos(F.radians(other_latitude)) * half(longitude, other_longitude)
    return 2 * EARTH_RADIUS_M * F.asin(F.sqrt(F.least(chord, F.lit(1.0))))


def _apart_m() -> Column:
    """Distance between the two places of a pair."""
    return distance_m(*[F.col(c) for c in ("latitude", "longitude", "other_latitude", "other_longitude")])


def _positions(latitude: str = "latitude", longitude: str = "longitude") -> list[Column]:
    """Position in space along three axes, in metres, so that poles and date line need no care."""
    lat, lon = F.radians(latitude), F.radians(longitude)
    return [axis * EARTH_RADIUS_M for axis in (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))]


def _around(rows: DataFrame, others: DataFrame) -> DataFrame:
    """Pairs of ``rows`` and ``others`` in cells close enough for places near each other; the latter's columns start with other_.

    Both sides are dealt to tiles twice as wide as the distance in cells, two of which along each axis hold all around a cell.
    """
    width = 2 * CELLS_APART
    for axis in CELL:
        first = F.floor((F.col(axis) - CELLS_APART) / width)
        rows = rows.withColumn(f"tile_{axis}", F.explode(F.array(first, first + 1)))
    others = others.select(
        *[F.col(c).alias(f"other_{c}") for c in others.columns], *[F.floor(F.col(axis) / width).alias(f"tile_{axis}") for axis in CELL]
    )
    tile = [f"tile_{axis}" for axis in CELL]
    pairs = rows.join(others.hint("merge"), tile).drop(*tile)
    for axis in CELL:
        pairs = pairs.filter(F.abs(F.col(axis) - F.col(f"other_{axis}")) <= CELLS_APART)
    return pairs


def _links_across(cores: DataFrame, cells: DataFrame, near_m: float, reach: float) -> DataFrame:
    """``src`` and ``dst``: hot spots that ``cells`` pairs up and whose cores come near each other there.

    Only cores within reach of the box around the other cell's cores are compared.
    """
    def facing(side: str, other: str) -> DataFrame:
        beyond = [
            F.greatest(F.col(f"{other}box")[f"low_{axis}"] - at, at - F.col(f"{other}box")[f"high_{axis}"], F.lit(0.0))
            for axis, at in zip(CELL, _positions())
        ]
        own = cores.select(*[F.col(axis).alias(f"{side}{axis}") for axis in CELL], "latitude", "longitude")
        return cells.join(own, [f"{side}{axis}" for axis in CELL]).filter(sum(gap * gap for gap in beyond) <= reach**2).select(
            "place", "other_place", "spot", "other_spot", F.col("latitude").alias(f"{side}latitude"), F.col("longitude").alias(f"{side}longitude")
        )

    pair = ["place", "other_place", "spot", "other_spot"]
    near = facing("", "other_").join(facing("other_", ""), pair).filter(_apart_m() <= near_m)
    return near.select(F.col("spot").alias("src"), F.col("other_spot").alias("dst")).distinct()


def construction_hot_spots(permits: DataFrame, near_m: float = NEAR_M, min_permits: int = MIN_PERMITS) -> DataFrame:
    """Which hot spot each located permit is part of, if any.

    A permit with ``min_permits`` permits within ``near_m`` metres, itself included, is a core,
    and cores near each other belong to one hot spot, named by its least permit number. Other
    permits near a core join the least such hot spot. ``permits`` has one row per permit;
    those without a finite location, or at 0, 0, are left out.

    Space is cut into cells so small that all places in one are near each other. A cell with
    ``min_permits`` permits therefore holds cores of one hot spot only, and nothing in it is
    counted. Only places in thinner cells, which are few in each, look at the places around
    them. Cells are linked by one core each; the cores of two cells are compared only where
    their hot spots are still apart. So crowded areas cost no more than their places.
    """
    finite = lambda angle: ~F.isnan(angle) & (F.abs(angle) < float("inf"))
    located = permits.select("permit_number", "latitude", "longitude").filter(
        finite("latitude") & finite("longitude") & ((F.col("latitude") != 0) | (F.col("longitude") != 0))
    )
    # The straight line between places near each other, and the side of a cube with that diagonal; margins are for rounding.
    reach = 2 * EARTH_RADIUS_M * math.sin(min(near_m / EARTH_RADIUS_M, math.pi) / 2) * 1.000001
    side = reach / math.sqrt(3) * 0.999998
    places = located.groupBy("latitude", "longitude").agg(F.min("permit_number").alias("place"), F.count("*").alias("n"))
    places = checkpointed(places.withColumns({name: F.floor(at / side) for name, at in zip(CELL, _positions())}), compact=True)
    places = places.join(places.groupBy(*CELL).agg(F.sum("n").alias("in_cell")), CELL)

    columns = [*CELL, "latitude", "longitude", "place"]
    thin = places.filter(F.col("in_cell") < min_permits).select(*columns)
    counted = _around(thin, places.select(*columns, "n")).filter(_apart_m() <= near_m).groupBy("place").agg(F.sum("other_n").alias("n_near"))
    places = checkpointed(places.join(counted, "place", "left").select(
        *columns, (F.coalesce("n_near", "in_cell") >= min_permits).alias("is_core")
    ), compact=True)

    cores = places.filter("is_core")
    bounds = [f(at).alias(f"{name}_{axis}") for axis, at in zip(CELL, _positions()) for name, f in (("low", F.min), ("high", F.max))]
    cells = checkpointed(cores.groupBy(*CELL).agg(F.min(F.struct("place", "latitude", "longitude")).alias("first"), *bounds).select(
        *CELL, "first.*", F.struct(*[f"{name}_{axis}" for axis in CELL for name in ("low", "high")]).alias("box")
    ), compact=True)
    pairs = checkpointed(_around(cells, cells).filter("place < other_place").withColumn("is_near", _apart_m() <= near_m).drop(
        "latitude", "longitude", "other_latitude", "other_longitude"
    ), compact=True)
    spots = connected_components(pairs.filter("is_near").select(F.col("place").alias("src"), F.col("other_place").alias("dst")))
    spot_of = checkpointed(cells.select("place").join(spots.withColumnRenamed("node", "place"), "place", "left").select(
        "place", F.coalesce("component", "place").alias("spot")
    ), compact=True)
    apart = pairs.filter("not is_near").join(spot_of, "place").join(
        spot_of.select(F.col("place").alias("other_place"), F.col("spot").alias("other_spot")), "other_place"
    ).filter("spot <> other_spot")
    joined = connected_components(_links_across(cores, checkpointed(apart, compact=True), near_m, reach))
    named = cells.join(spot_of, "place").join(joined.withColumnRenamed("node", "spot"), "spot", "left").select(
        *CELL, F.coalesce("component", "spot").alias("hot_spot")
    )

    cores = cores.join(named, CELL)
    reached = _around(places.filter("not is_core").select(*columns), cores.select(*columns, "hot_spot")).filter(_apart_m() <= near_m)
    found = cores.select("latitude", "longitude", "is_core", "hot_spot").unionByName(
        reached.groupBy("latitude", "longitude").agg(F.min("other_hot_spot").alias("hot_spot")).withColumn("is_core", F.lit(False))
    )
    return located.join(found, ["latitude", "longitude"], "left").select(
        "permit_number", "latitude", "longitude", F.coalesce("is_core", F.lit(False)).alias("is_core"), "hot_spot"
    )
