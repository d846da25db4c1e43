"""What guests write about, where they go next, and which homes they have in common."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylens.operators.reports import without_cancellation_notices


def distinctive_review_words(reviews: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` words that set each city's reviews apart from those of all other cities.

    ``reviews`` holds ``city`` and ``comments``. Markup tags count as blanks, letters as lower
    case; a word is a run of letters and counts once per review. Words rank by their share of the
    city's reviews minus their share of all others', equal ones by code points.

    Tasks keep their first ``k`` words of each city before the final ranking, so a city's words
    never meet in one place.
    """
    text = F.lower(F.regexp_replace("comments", "<[^>]*>", " "))
    words = F.array_distinct(F.regexp_extract_all(text, F.lit(r"(\p{L}+)"), F.lit(1)))
    counts = (reviews.select("city", F.explode(words).alias("word"))
              .groupBy("city", "word").agg(F.count(F.lit(1)).alias("reviews_with_word")))
    # One row for each city.
    cities = reviews.groupBy("city").agg(F.count(F.lit(1)).alias("reviews")).withColumn(
        "other_reviews", F.sum("reviews").over(Window.partitionBy(F.lit(0))) - F.col("reviews"))
    # One row for each city that uses the word.
    elsewhere = (F.sum("reviews_with_word").over(Window.partitionBy("word"))
                 - F.col("reviews_with_word"))
    shares = counts.withColumn("elsewhere", elsewhere).join(cities, "city").select(
        "city", "word", "reviews_with_word",
        (F.col("reviews_with_word") / F.col("reviews")).alias("city_share"),
        F.when(F.col("other_reviews") > 0, F.col("elsewhere") / F.col("other_reviews"))
        .otherwise(0.0).alias("other_share"))
    order = Window.partitionBy("city").orderBy(F.desc(F.col("city_share") - F.col("other_share")), "word")
    return (shares.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("city", "rank", "word", "reviews_with_word", "city_share", "other_share"))


def guest_travel_flows(reviews: DataFrame) -> DataFrame:
    """Trips of reviewers from city to city, how soon they follow, and each flow's share.

    A visit is a reviewer, city and date. It leads to every visit of the reviewer's next later
    date with one; visits of one day don't lead to each other.
    """
    visits = without_cancellation_notices(reviews).select("reviewer_id", "city", "date").distinct()
    # A reviewer's days are numbered; cities are joined day by day, never all with all.
    by_date = Window.partitionBy("reviewer_id").orderBy("date")
    days = visits.withColumn("day", F.dense_rank().over(by_date))
    later = days.select("reviewer_id", (F.col("day") - 1).alias("day"), F.col("city").alias("to_city"),
                        F.col("date").alias("next_date"))
    flows = (days.withColumnRenamed("city", "from_city").join(later, ["reviewer_id", "day"])
             .groupBy("from_city", "to_city")
             .agg(F.count(F.lit(1)).alias("trips"), F.count_distinct("reviewer_id").alias("guests"),
                  F.avg(F.date_diff("next_date", "date")).alias("average_days")))
    return flows.withColumn("share", F.col("trips") / F.sum("trips").over(Window.partitionBy("from_city")))


def guests_also_stayed(reviews: DataFrame, k: int = 10, busy_stays: int = 500) -> DataFrame:
    """The ``k`` listings that share most guests with each listing.

    A guest is a reviewer, whatever the number of their reviews. ``similarity`` is the number of
    shared guests divided by that of the guests of either listing; it decides between equal numbers
    of shared guests, then the other listing's city and id do.

    Listings of one guest are paired unless there are more than ``busy_stays``. Such busy guests are
    handled by the set of them that a listing has. Whatever the listing, those of one set rank by
    their number of guests unless other guests link them too, and then they are paired already. So
    the first ``k`` of each set, and one more in place of the listing itself, are all that can count.

    Two listings meet once, not once from either side, and bring their numbers of guests along.
    """
    key, other_key = ["city", "listing_id"], ["other_city", "other_listing_id"]
    stays = without_cancellation_notices(reviews).select("reviewer_id", *key).distinct()
    busy = (stays.groupBy("reviewer_id").agg(F.count(F.lit(1)).alias("stays"))
            .filter(F.col("stays") > busy_stays).select("reviewer_id", F.lit(True).alias("is_busy")))
    stays = stays.join(busy, "reviewer_id", "left")
    sizes = stays.groupBy(*key).agg(
        F.count(F.lit(1)).alias("guests"),
        F.sort_array(F.collect_set(F.when(F.col("is_busy"), F.col("reviewer_id")))).alias("busy"))
    others = sizes.toDF(*other_key, "other_guests", "other_busy")
    ordered = F.struct(*key) < F.struct(*other_key)
    common_busy = F.size(F.array_intersect("busy", "other_busy")).alias("common_busy")

    few = stays.filter(F.col("is_busy").isNull()).drop("is_busy").join(sizes, key).select(
        "reviewer_id", *sizes.columns)
    paired = (few.join(few.toDF("reviewer_id", *others.columns), "reviewer_id").filter(ordered)
              .select(*key, "guests", *other_key, "other_guests", common_busy, F.lit(1).alias("shared"),
                      F.lit(True).alias("there"), F.lit(True).alias("back")))

    in_set = Window.partitionBy("other_busy").orderBy("other_guests", *other_key)
    first = (others.filter(F.size("other_busy") > 0)
             .withColumn("place", F.row_number().over(in_set)).filter(F.col("place") <= k + 1))
    sets = first.filter(F.col("place") == 1).select(F.col("other_busy").alias("busy"))
    near_set = Window.partitionBy("busy").orderBy(F.desc("common"), "other_guests", *other_key)
    near = (sets.select("busy", F.explode("busy").alias("guest"))
            .join(first.select(*others.columns, F.explode("other_busy").alias("guest")), "guest")
            .groupBy("busy", *others.columns).agg(F.count(F.lit(1)).alias("common"))
            .withColumn("place", F.row_number().over(near_set)).filter(F.col("place") <= k + 1))
    found = sizes.join(near, "busy").select(*sizes.columns, *others.columns)
    # Those after the other in order are turned round; ``there`` and ``back`` tell who looks for whom.
    turned = found.filter(F.struct(*key) > F.struct(*other_key)).toDF(*others.columns, *sizes.columns)
    by_set = [rows.select(*key, "guests", *other_key, "other_guests", common_busy, F.lit(0).alias("shared"),
                          F.lit(there).alias("there"), F.lit(not there).alias("back"))
              for rows, there in ((found.filter(ordered), True), (turned, False))]

    pair = [*key, "guests", *other_key, "other_guests", "common_busy"]
    links = (paired.unionByName(by_set[0]).unionByName(by_set[1]).groupBy(*pair)
             .agg(F.sum("shared").alias("shared"), F.max("there").alias("there"), F.max("back").alias("back"))
             .withColumn("shared_guests", F.col("shared") + F.col("common_busy"))
             .withColumn("similarity", F.col("shared_guests") / (
                 F.col("guests") + F.col("other_guests") - F.col("shared_guests"))))

    def side(own: list[str], other: list[str]) -> Column:
        return F.struct(*[F.col(c).alias(name) for c, name in zip([*own, *other], [*key, *other_key])])

    links = links.select("shared_guests", "similarity", F.inline(F.array_compact(F.array(
        F.when(F.col("there"), side(key, other_key)), F.when(F.col("back"), side(other_key, key))))))
    order = Window.partitionBy(*key).orderBy(F.desc("shared_guests"), F.desc("similarity"), *other_key)
    return (links.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select(*key, "rank", *other_key, "shared_guests", "similarity"))
