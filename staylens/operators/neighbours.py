"""Each listing's price beside those of the nearest similar listings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

EARTH_KM = 6371.0
# Sides of the search cells: 2 m, doubled up to 66 km, and one that holds the whole earth.
FINEST_KM, LEVELS = 0.002, 16
WHOLE_EARTH_KM = 1e6
SIMILAR = ["city", "room_type", "accommodates"]


def great_circle_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Distance of two places in degrees on a sphere, by the haversine formula."""
    lat1, lon1, lat2, lon2 = (F.radians(c) for c in (lat1, lon1, lat2, lon2))
    half = (F.pow(F.sin((lat2 - lat1) / 2), F.lit(2))
            + F.cos(lat1) * F.cos(lat2) * F.pow(F.sin((lon2 - lon1) / 2), F.lit(2)))
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(half, F.lit(1.0))))


def _cell(side: Column) -> list[Column]:
    return [F.floor(F.col(axis) / side).alias(f"{axis}_cell") for axis in "xyz"]


def _farthest_km() -> Column:
    """How far the farthest corner of the box from ``x_min`` to ``x_max`` (and so on) can be."""
    return F.sqrt(sum(F.pow(F.greatest(F.col(axis) - F.col(f"{axis}_min"),
                                       F.col(f"{axis}_max") - F.col(axis)), F.lit(2)) for axis in "xyz"))


def nearby_price_comparison(places: DataFrame, k: int = 10) -> DataFrame:
    """Compare each listing's nightly price with the mean of its ``k`` nearest similar listings.

    ``places`` holds cleaned listings with ``latitude`` and ``longitude``; rows without either are
    left out. Similar listings share city, room type and number of guests. Ties in distance go to
    the smaller ``listing_id`` as text. A listing without a similar one has no row.
    """
    nearest = Window.partitionBy("city", "own_id").orderBy("km", "listing_id")
    mean = F.avg(F.col("nightly_price").cast("double"))
    return (pairs_within_reach(places, k)
            .withColumn("place", F.row_number().over(nearest)).filter(F.col("place") <= k)
            .groupBy("city", F.col("own_id").alias("listing_id"), F.col("own_price").alias("nightly_price"))
            .agg(F.count(F.lit(1)).cast("int").alias("neighbours"), F.max("km").alias("reach_km"),
                 mean.alias("neighbour_price"))
            .withColumn("price_ratio", F.when(F.col("neighbour_price") != 0, F.col("nightly_price").cast(
                "double") / F.col("neighbour_price"))))


def pairs_within_reach(places: DataFrame, k: int) -> DataFrame:
    """Pairs of similar listings among which are the ``k`` nearest of each listing (``own_id``).

    Exact without comparing all pairs: places are points in space, cut into cubes of many sizes. The
    smallest cube that holds a listing and ``k`` others tells how far its ``k`` nearest can be, at
    most: as far as the farthest corner of the box around the cube's listings. Only cells within
    that reach are searched, and only pairs within it are ranked. These are a few dozen for each
    listing of an evenly crowded area. Of the listings at one and the same spot only the first
    ``k + 1`` can be neighbours of anyone.
    """
    lat, lon = F.radians("latitude"), F.radians("longitude")
    points = (places.filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
              .select(*SIMILAR, "listing_id", "nightly_price", "latitude", "longitude",
                      (EARTH_KM * F.cos(lat) * F.cos(lon)).alias("x"),
                      (EARTH_KM * F.cos(lat) * F.sin(lon)).alias("y"),
                      (EARTH_KM * F.sin(lat)).alias("z")))
    sides = F.array(*[F.lit(FINEST_KM * 2**i) for i in range(LEVELS)], F.lit(WHOLE_EARTH_KM))
    sized = points.withColumn("side", F.explode(sides))

    # Cubes whose diagonal is the search cell's side: k others inside are near enough.
    cube = [*SIMILAR, "side", "x_cell", "y_cell", "z_cell"]
    cubes = sized.select("*", *_cell(F.col("side") / 3**0.5 / 1.001))
    full = (cubes.groupBy(*cube)
            .agg(F.count(F.lit(1)).alias("held"), *[f(axis).alias(f"{axis}_{name}") for axis in "xyz"
                                                    for f, name in ((F.min, "min"), (F.max, "max"))])
            .filter(F.col("held") > k).drop("held"))
    smallest = (cubes.join(full, cube).groupBy(*SIMILAR, "listing_id")
                .agg(F.min(F.struct("side", _farthest_km().alias("reach"))).alias("found")))
    # A little is added for rounding.
    searching = points.join(smallest, [*SIMILAR, "listing_id"], "left").withColumns({
        "side": F.coalesce("found.side", F.lit(WHOLE_EARTH_KM)),
        "reach": F.coalesce("found.reach", F.lit(2 * EARTH_KM)) * 1.0001 + 1e-6})

    around = searching
    for axis in "xyz":
        first, last = (F.floor((F.col(axis) + sign * F.col("reach")) / F.col("side")) for sign in (-1, 1))
        around = around.withColumn(f"{axis}_cell", F.explode(F.sequence(first, last)))
    # Along the earth's surface the way is longer than through it.
    along = 2 * EARTH_KM * F.asin(F.least(F.col("reach") / (2 * EARTH_KM), F.lit(1.0)))
    around = around.select(*cube, F.col("listing_id").alias("own_id"),
                           F.col("nightly_price").alias("own_price"), F.col("latitude").alias("own_latitude"),
                           F.col("longitude").alias("own_longitude"), along.alias("reach"))
    spot = Window.partitionBy(*SIMILAR, "latitude", "longitude").orderBy("listing_id")
    others = (points.withColumn("place", F.row_number().over(spot)).filter(F.col("place") <= k + 1)
              .withColumn("side", F.explode(sides))
              .select(*SIMILAR, "side", "listing_id", "nightly_price", "latitude", "longitude",
                      *_cell(F.col("side"))))
    km = great_circle_km(F.col("own_latitude"), F.col("own_longitude"), F.col("latitude"),
                         F.col("longitude"))
    return (around.join(others, cube).filter(F.col("own_id") != F.col("listing_id"))
            .withColumn("km", km).filter(F.col("km") <= F.col("reach"))
            .select("city", "own_id", "own_price", "listing_id", "nightly_price", "km"))
