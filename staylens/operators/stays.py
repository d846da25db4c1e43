"""Stays that guests can book: the cheapest one per listing and month, and plans over two homes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylens.functions.values import month_start

LISTING_KEY = ["city", "listing_id"]


def _free_nights(calendar: DataFrame, listings: DataFrame, guests: int) -> DataFrame:
    """Free calendar days of the listings that take ``guests``."""
    fitting = listings.filter(F.col("accommodates") >= guests).select(*LISTING_KEY)
    return calendar.filter(F.col("available") == 1).join(fitting, LISTING_KEY, "left_semi")


def cheapest_stays(calendar: DataFrame, listings: DataFrame, nights: int = 7,
                   guests: int = 2) -> DataFrame:
    """Each listing's cheapest bookable stay of ``nights`` nights per month of arrival.

    All nights must be free, and the arrival day's limits must allow the length. Of equally cheap
    stays the earliest counts. Sums slide over each listing's free days in one pass: days are
    ordered by number, so a gap in the dates leaves the window short of nights.
    """
    ahead = (Window.partitionBy(*LISTING_KEY).orderBy(F.unix_date("date"))
             .rangeBetween(0, nights - 1))
    stays = (_free_nights(calendar, listings, guests)
             .withColumns({"free": F.count(F.lit(1)).over(ahead), "total": F.sum("price").over(ahead)})
             .filter((F.col("free") == nights)
                     & F.lit(nights).between(F.col("minimum_nights"), F.col("maximum_nights"))))
    return (stays.groupBy(*LISTING_KEY, month_start("date").alias("month_start"))
            .agg(F.min(F.struct("total", "date")).alias("best"))
            .select(*LISTING_KEY, "month_start", F.col("best.date").alias("check_in"),
                    F.date_add("best.date", nights).alias("check_out"),
                    F.col("best.total").cast("decimal(22,2)").alias("total_price")))


def split_stays(calendar: DataFrame, listings: DataFrame, nights: int = 14,
                guests: int = 2) -> DataFrame:
    """The cheapest way to stay ``nights`` nights in each city per arrival day, in one home or two.

    A plan is one bookable stay, or two in different listings, the second starting on the day the
    first ends. Of equally cheap plans one home goes first, then the later move, then the smaller
    listing ids as text.

    Only the two cheapest stays per city, day and length can be part of a best plan: the second
    one where the cheapest is the other half's home already. So stays are ranked before any are
    combined, and what is combined doesn't grow with the number of listings. Stays are found once:
    each is sent to the day and length at which it can meet another half.
    """
    by_day = Window.partitionBy(*LISTING_KEY).orderBy(F.unix_date("date"))
    cents = (F.col("price") * 100).cast("bigint")
    days = (_free_nights(calendar, listings, guests)
            .withColumn("paid", F.sum(cents).over(by_day.rowsBetween(Window.unboundedPreceding, 0)))
            .withColumn("before", F.col("paid") - cents)
            .withColumn("nights", F.collect_list(F.struct("date", "paid"))  # ``nights`` at most
                        .over(by_day.rangeBetween(0, nights - 1))))
    # The i-th free day from here on is i days away, unless a night between isn't free.
    stays = (days.select("*", F.posexplode("nights").alias("i", "last"))
             .filter((F.date_diff("last.date", "date") == F.col("i"))
                     & (F.col("i") + 1).between(F.col("minimum_nights"), F.col("maximum_nights")))
             .select("city", F.col("date").alias("start"), (F.col("i") + 1).alias("length"),
                     (F.col("last.paid") - F.col("before")).alias("price"), "listing_id"))
    order = Window.partitionBy("city", "start", "length").orderBy("price", "listing_id")
    best = stays.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= 2)

    # A plan's halves agree on the arrival and on the day between them; one home has only a first half.
    def half(arrival: Column, move: Column, is_first: bool) -> Column:
        return F.struct(arrival.alias("arrival"), move.alias("move_date"), F.lit(is_first).alias("is_first"))

    end = F.date_add("start", F.col("length"))
    halves = best.select("city", "listing_id", "price", F.inline(F.array_compact(F.array(
        half(F.col("start"), end, True),
        F.when(F.col("length") < nights, half(F.date_sub(end, nights), F.col("start"), False))))))
    home = F.struct("price", "listing_id")
    met = (halves.groupBy("city", "arrival", "move_date")  # two of each at most
           .agg(F.collect_list(F.when(F.col("is_first"), home)).alias("firsts"),
                F.collect_list(F.when(~F.col("is_first"), home)).alias("seconds"))
           .withColumn("one", F.date_diff("move_date", "arrival") == nights)
           .select("city", "arrival", "move_date", "one", "seconds", F.explode("firsts").alias("a"))
           .select("city", "arrival", "move_date", "one", "a", F.explode_outer("seconds").alias("b"))
           .filter(F.col("one") | (F.col("a.listing_id") != F.col("b.listing_id"))))
    # The smallest struct wins; a later move has a smaller negative day number.
    plan = F.struct((F.col("a.price") + F.coalesce("b.price", F.lit(0))).alias("total"),
                    F.when(F.col("one"), 1).otherwise(2).alias("homes"),
                    F.when(~F.col("one"), -F.unix_date("move_date")).alias("sooner"),
                    F.col("a.listing_id").alias("first"), F.col("b.listing_id").alias("second"),
                    F.when(~F.col("one"), F.col("move_date")).alias("move_date"))
    return (met.groupBy("city", "arrival").agg(F.min(plan).alias("best"))
            .select("city", "arrival", "best.homes", F.col("best.first").alias("first_listing"),
                    "best.move_date", F.col("best.second").alias("second_listing"),
                    (F.col("best.total").cast("decimal(20,0)") / 100).cast("decimal(22,2)").alias("total_price")))
