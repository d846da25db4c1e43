"""What a listing could cost, and which listings of a city are alike in price and size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LOG_UNITS = 1000


# ---- suggested prices ------------------------------------------------------------------------

def price_seasons(calendar: DataFrame, pull: float = 10) -> DataFrame:
    """``city``, ``month`` (1 to 12) and ``season``: how far log prices lie above the year's mean.

    Each listing is compared with itself, so a month in which dear homes are listed isn't dear for
    that alone. ``pull`` listings without any season are added to every month.
    """
    monthly = (calendar.filter(F.col("price") > 0)
               .groupBy("city", "listing_id", F.month("date").alias("month"))
               .agg(F.avg(F.log(F.col("price").cast("double"))).alias("log_price")))
    own = monthly.groupBy("city", "listing_id").agg(
        F.avg("log_price").alias("mean"), F.collect_list(F.struct("month", "log_price")).alias("months"))
    return (own.select("city", "mean", F.inline("months"))
            .groupBy("city", "month").agg((F.sum(F.col("log_price") - F.col("mean"))
                                           / (F.count(F.lit(1)) + pull)).alias("season")))


def price_suggestion(listings: DataFrame, calendar: DataFrame, pull: float = 4) -> DataFrame:
    """A nightly price per listing and calendar month, learned from the city's other listings.

    ``listings`` holds cleaned listings; one with a null or zero price gets suggestions and teaches
    nothing. The price is the city's mean, times what homes of the same room type and number of
    guests cost beyond it, times what the neighbourhood adds to that, times the season. Means are
    geometric. Small groups are drawn towards their city, as if ``pull`` listings without any
    difference belonged to them. The only priced listing of a city gets no suggestion itself.
    """
    cell = ["city", "room_type", "accommodates", "neighbourhood_cleansed"]
    rows = listings.select(*cell, "listing_id", "nightly_price", F.when(
        F.col("nightly_price") > 0, F.log(F.col("nightly_price").cast("double"))).alias("log_price"))

    # Sums of log prices and numbers of priced listings, by cell and by what cells have in common.
    city, kind, area = (Window.partitionBy(*cell[:1]), Window.partitionBy(*cell[:3]),
                        Window.partitionBy(cell[0], cell[3]))
    sums = (rows.groupBy(*cell).agg(F.coalesce(F.sum("log_price"), F.lit(0.0)).alias("cell_sum"),
                                    F.count("log_price").alias("cell_n"))
            .withColumns({f"{name}_{part}": F.sum(f"cell_{part}").over(window)
                          for name, window in (("city", city), ("kind", kind), ("area", area))
                          for part in ("sum", "n")})
            # What the kinds of an area's listings explain: a part of its own, and one for each
            # unit of the city's mean.
            .withColumn("weight", F.col("cell_n") / (F.col("kind_n") + pull))
            .withColumns({f"explained_{part}": F.sum(F.col("weight") * F.col(f"kind_{part}")).over(area)
                          for part in ("sum", "n")}))
    sums = sums.select(*[F.col(c).alias(f"of_{c}") if c in cell else c for c in sums.columns])
    both = rows.join(sums, [F.col(c).eqNullSafe(F.col(f"of_{c}")) for c in cell])

    # Every mean leaves the listing's own price out, also where it would enter through another one.
    c = {name: F.col(name) for name in both.columns}
    own, one = F.coalesce("log_price", F.lit(0.0)), F.col("log_price").isNotNull().cast("int")
    mean = F.col("mean")
    beyond_city = ((c["kind_sum"] - own - (c["kind_n"] - one) * mean) / (c["kind_n"] - one + pull))
    own_kind = c["weight"] * (c["kind_sum"] - c["kind_n"] * mean)
    explained = (c["explained_sum"] - c["explained_n"] * mean - own_kind
                 + (c["cell_n"] - one) * F.col("beyond_city"))
    beyond_kind = ((c["area_sum"] - own - (c["area_n"] - one) * mean - explained)
                   / (c["area_n"] - one + pull))
    level = (both.filter(c["city_n"] > one)
             .withColumn("mean", (c["city_sum"] - own) / (c["city_n"] - one))
             .withColumn("beyond_city", beyond_city)
             .withColumn("level", mean + F.col("beyond_city") + beyond_kind))
    months = level.withColumn("month", F.explode(F.sequence(F.lit(1), F.lit(12))))
    price = F.exp(F.col("level") + F.coalesce("season", F.lit(0.0)))
    return months.join(price_seasons(calendar), ["city", "month"], "left").select(
        "city", "listing_id", "month", "nightly_price", F.round(price, 2).alias("suggested_price"))


# ---- clusters of price and size ----------------------------------------------------------------

def _nearest(centres: Column) -> Column:
    """``cost`` (squared distance) and ``id`` of the centre nearest to ``x``, ``y``."""
    return F.array_min(F.transform(centres, lambda c: F.struct(
        (F.pow(F.col("x") - c["x"], F.lit(2)) + F.pow(F.col("y") - c["y"], F.lit(2))).alias("cost"),
        c["id"].alias("id"))))


def cluster_points(listings: DataFrame) -> DataFrame:
    """Prices and sizes that occur in each city, with the number ``n`` of listings that have them.

    ``x`` and ``y`` are logarithms in whole thousandths, so sums don't depend on their order.
    """
    units = [F.round(LOG_UNITS * F.log1p(F.col(c).cast("double"))).cast("bigint").alias(axis)
             for c, axis in (("nightly_price", "x"), ("accommodates", "y"))]
    return (listings.filter(F.col("nightly_price").isNotNull() & F.col("accommodates").isNotNull())
            .groupBy("city", "nightly_price", "accommodates").agg(F.count(F.lit(1)).alias("n"))
            .select("*", *units))


def first_centres(points: DataFrame, k: int) -> DataFrame:
    """``city`` and ``k`` ``centres`` at evenly spaced price ranks, of middle size."""
    ranks = F.array(*[F.lit((i + 0.5) / k) for i in range(k)])
    return (points.groupBy("city").agg(F.percentile("x", ranks, F.col("n")).alias("xs"),
                                       F.percentile("y", F.lit(0.5), F.col("n")).alias("y"))
            .select("city", F.transform("xs", lambda x, i: F.struct(
                i.alias("id"), x.alias("x"), F.col("y").alias("y"))).alias("centres")))


def refined_centres(points: DataFrame, centres: DataFrame) -> DataFrame:
    """``city``, ``centres`` moved to the mean of their points, and the ``cost`` before the move.

    Centres without points stay where they are.
    """
    near = points.join(centres, "city").withColumn("near", _nearest(F.col("centres")))
    means = near.groupBy("city", F.col("near.id").alias("id")).agg(
        (F.sum(F.col("n") * F.col("x")) / F.sum("n")).alias("mean_x"),
        (F.sum(F.col("n") * F.col("y")) / F.sum("n")).alias("mean_y"),
        F.sum(F.col("n") * F.col("near.cost")).alias("cost"))
    return (centres.select("city", F.inline("centres")).join(means, ["city", "id"], "left")
            .groupBy("city").agg(
                F.array_sort(F.collect_list(F.struct(
                    "id", F.coalesce("mean_x", "x").alias("x"),
                    F.coalesce("mean_y", "y").alias("y")))).alias("centres"),
                F.sum("cost").alias("cost")))


def price_band_clusters(listings: DataFrame, points: DataFrame, k: int = 5,
                        rounds: int = 50) -> DataFrame:
    """Each listing's cluster among up to ``k`` of its city, numbered from the cheapest.

    ``points`` are the listings' :func:`cluster_points`, best stored, since every round reads them.
    Clusters are refined for all cities at once until no centre moves, or for ``rounds`` rounds.
    ``typical_price`` and ``typical_guests`` describe the cluster's centre. Listings without a
    price or a number of guests have no row.
    """
    spark = points.sparkSession
    centres = first_centres(points, k)
    schema, known = centres.schema, None
    for _ in range(rounds):
        # k small rows for each city; starting afresh from them keeps every round's plan short.
        found = sorted(refined_centres(points, centres).select("city", "centres").collect())
        centres = spark.createDataFrame(found, schema)
        if found == known:
            break
        known = found
    placed = points.join(centres, "city").select(
        "city", "nightly_price", "accommodates", "centres", _nearest(F.col("centres"))["id"].alias("id"))
    used = placed.groupBy("city").agg(F.collect_set("id").alias("ids"), F.first("centres").alias("all"))
    # Centres that hold listings, cheapest first.
    order = used.select("city", F.posexplode(F.array_sort(F.transform(
        F.filter("all", lambda c: F.array_contains("ids", c["id"])),
        lambda c: F.struct(c["x"].alias("x"), c["y"].alias("y"), c["id"].alias("id"))))).alias("place", "c")
    ).select("city", F.col("c.id").alias("id"), (F.col("place") + 1).alias("cluster"),
             *[F.round(F.expm1(F.col(f"c.{axis}") / LOG_UNITS), 2).alias(name)
               for axis, name in (("x", "typical_price"), ("y", "typical_guests"))])
    named = placed.drop("centres").join(order, ["city", "id"]).drop("id")
    return listings.select("city", "listing_id", "nightly_price", "accommodates").join(
        named, ["city", "nightly_price", "accommodates"]).select(
        "city", "listing_id", "nightly_price", "accommodates", "cluster", "typical_price",
        "typical_guests")
