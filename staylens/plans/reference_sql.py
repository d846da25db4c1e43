"""Reference SQL (DuckDB dialect) for the jobs whose answer SQL can state exactly.

Each constant is one query over views named after the raw tables (``listing_rows``,
``calendar_rows``, ``review_rows``). They are written independently of the Spark
jobs, often by a different method (window functions and ``DISTINCT`` where the
jobs use hash aggregates, a plain range join where the jobs use running totals),
and the tests compare each job with its SQL.
"""

from __future__ import annotations

# Shared building blocks (common table expressions).

_PARSED = r"""
lrows AS (
  SELECT *, regexp_extract(source_path, '^/?([^/]+)/', 1) AS city,
         TRY_CAST(regexp_extract(source_path, '([0-9]{4}-[0-9]{2}-[0-9]{2})/[^/]*$', 1) AS DATE) AS scrape,
         replace(replace(price, '$', ''), ',', '') AS price_text
  FROM listing_rows),
crows AS (
  SELECT *, regexp_extract(source_path, '^/?([^/]+)/', 1) AS city,
         TRY_CAST(regexp_extract(source_path, '([0-9]{4}-[0-9]{2}-[0-9]{2})/[^/]*$', 1) AS DATE) AS scrape,
         CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(date AS DATE) END AS day,
         replace(replace(price, '$', ''), ',', '') AS price_text,
         replace(replace(adjusted_price, '$', ''), ',', '') AS adjusted_text
  FROM calendar_rows),
rrows AS (
  SELECT *, regexp_extract(source_path, '^/?([^/]+)/', 1) AS city,
         CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(date AS DATE) END AS day
  FROM review_rows)"""

def _money(text: str) -> str:
    return f"TRY_CAST({text} AS DECIMAL(12,2))"


_CLEAN_LISTINGS = f"""
lvalid AS (
  SELECT CAST(id AS VARCHAR) AS listing_id, name AS listing_name, listing_url, property_type,
         room_type, accommodates, {_money('price_text')} AS nightly_price, amenities,
         review_scores_rating AS rating, neighbourhood_cleansed, city, scrape
  FROM lrows
  WHERE id IS NOT NULL AND name IS NOT NULL AND listing_url IS NOT NULL
    AND property_type IS NOT NULL AND room_type IS NOT NULL AND accommodates IS NOT NULL
    AND price IS NOT NULL AND amenities IS NOT NULL AND review_scores_rating IS NOT NULL
    AND neighbourhood_cleansed IS NOT NULL AND {_money('price_text')} IS NOT NULL),
llatest AS (
  SELECT DISTINCT listing_id, listing_name, listing_url, property_type, room_type, accommodates,
         nightly_price, amenities, rating, neighbourhood_cleansed, city
  FROM (SELECT *, max(scrape) OVER (PARTITION BY city, listing_id) AS newest FROM lvalid)
  WHERE scrape = newest),
clean_listings AS (
  SELECT * EXCLUDE (n) FROM (
    SELECT *, count(*) OVER (PARTITION BY city, listing_id) AS n FROM llatest)
  WHERE n = 1)"""

_CLEAN_CALENDAR = f"""
cvalid AS (
  SELECT CAST(listing_id AS VARCHAR) AS listing_id, day AS date,
         CASE available WHEN 't' THEN 1 WHEN 'f' THEN 0 END AS available,
         {_money('price_text')} AS price, {_money('adjusted_text')} AS adjusted_price,
         minimum_nights, maximum_nights, city, scrape
  FROM crows
  WHERE listing_id IS NOT NULL AND date IS NOT NULL AND available IS NOT NULL
    AND price IS NOT NULL AND adjusted_price IS NOT NULL AND minimum_nights IS NOT NULL
    AND maximum_nights IS NOT NULL AND day IS NOT NULL
    AND {_money('price_text')} IS NOT NULL AND {_money('adjusted_text')} IS NOT NULL),
clatest AS (
  SELECT DISTINCT listing_id, date, available, price, adjusted_price, minimum_nights,
         maximum_nights, city
  FROM (SELECT *, max(scrape) OVER (PARTITION BY city, listing_id, date) AS newest FROM cvalid)
  WHERE scrape = newest),
clean_calendar AS (
  SELECT listing_id || '-' || strftime(date, '%Y-%m-%d') AS calendar_id, listing_id, date,
         available, price, adjusted_price, minimum_nights, maximum_nights, city
  FROM (SELECT *, count(*) OVER (PARTITION BY city, listing_id, date) AS n FROM clatest)
  WHERE n = 1)"""

_CLEAN_REVIEWS = """
clean_reviews AS (
  SELECT CAST(listing_id AS VARCHAR) AS listing_id, day AS date, city
  FROM rrows WHERE listing_id IS NOT NULL AND day IS NOT NULL)"""

_CLEAN_REVIEWS_DETAILED = """
rdistinct AS (
  SELECT DISTINCT CAST(listing_id AS VARCHAR) || '-' || CAST(id AS VARCHAR) AS review_key,
         CAST(listing_id AS VARCHAR) AS listing_id, day AS date,
         CAST(reviewer_id AS VARCHAR) AS reviewer_id, reviewer_name, comments, city
  FROM rrows
  WHERE listing_id IS NOT NULL AND id IS NOT NULL AND day IS NOT NULL
    AND reviewer_id IS NOT NULL AND reviewer_name IS NOT NULL AND comments IS NOT NULL),
clean_reviews_detailed AS (
  SELECT * EXCLUDE (n) FROM (
    SELECT *, count(*) OVER (PARTITION BY review_key) AS n FROM rdistinct) WHERE n = 1)"""

# Per-day facts from the latest scrape holding each day, then runs by the
# "start marker and running sum" method.
_DAYS = f"""
dall AS (
  SELECT city, scrape, CAST(listing_id AS VARCHAR) AS listing_id, day AS date, available,
         minimum_nights, maximum_nights, {_money('price_text')} AS price,
         max(scrape) OVER (PARTITION BY city, listing_id, day) AS newest
  FROM crows WHERE listing_id IS NOT NULL AND day IS NOT NULL),
days AS (
  SELECT city, listing_id, date,
         bool_or(coalesce(available = 't', false)) AS free,
         bool_or(available IS NOT NULL) AS flag_known,
         max(minimum_nights) AS minimum_nights, max(maximum_nights) AS maximum_nights,
         max(price) AS price
  FROM dall WHERE scrape = newest GROUP BY city, listing_id, date)"""

_RUNS = """
marked AS (
  SELECT *, CASE WHEN lag(date) OVER w = date - 1 THEN 0 ELSE 1 END AS is_start
  FROM days WHERE free
  WINDOW w AS (PARTITION BY city, listing_id ORDER BY date)),
grouped AS (
  SELECT *, sum(is_start) OVER (PARTITION BY city, listing_id ORDER BY date
                                ROWS UNBOUNDED PRECEDING) AS grp
  FROM marked),
runs AS (
  SELECT city, listing_id, min(date) AS start_date, max(date) AS end_date,
         arg_max_null(minimum_nights, date) AS last_min, sum(price) AS price_total,
         count(price) AS priced_days
  FROM grouped GROUP BY city, listing_id, grp),
free_days AS (
  SELECT d.*, r.start_date AS run_start, r.end_date AS run_end
  FROM grouped d JOIN runs r
    ON d.city = r.city AND d.listing_id = r.listing_id
   AND d.date BETWEEN r.start_date AND r.end_date),
min_stay AS (
  SELECT * FROM runs
  WHERE end_date > start_date AND date_diff('day', start_date, end_date) >= last_min)"""


def _months(start: str, end: str) -> str:
    return (f"list_transform(generate_series(date_trunc('month', {start}), "
            f"date_trunc('month', {end}), INTERVAL 1 MONTH), lambda m: CAST(month(m) AS INTEGER))")


def _season(month: str) -> str:
    return (f"CASE WHEN {month} IN (12, 1, 2) THEN 'Winter' WHEN {month} IN (3, 4, 5) THEN 'Spring' "
            f"WHEN {month} IN (6, 7, 8) THEN 'Summer' ELSE 'Fall' END")


def _with(*parts: str) -> str:
    return "WITH " + ",".join((_PARSED,) + parts)


# ---- cleaned tables ------------------------------------------------------------------

CLEAN_LISTINGS_SQL = _with(_CLEAN_LISTINGS) + "\nSELECT * FROM clean_listings"

CLEAN_CALENDAR_SQL = _with(_CLEAN_CALENDAR) + "\nSELECT * FROM clean_calendar"

CLEAN_REVIEWS_SQL = _with(_CLEAN_REVIEWS) + "\nSELECT * FROM clean_reviews"

CLEAN_REVIEWS_DETAILED_SQL = _with(_CLEAN_REVIEWS_DETAILED) + "\nSELECT * FROM clean_reviews_detailed"

REJECTED_ROWS_SQL = _with() + f"""
SELECT * FROM (
  SELECT 'listings' AS kind, source_path, city, id AS listing_id, CAST(NULL AS VARCHAR) AS raw_date,
         CASE WHEN id IS NULL OR name IS NULL OR listing_url IS NULL OR property_type IS NULL
                OR room_type IS NULL OR accommodates IS NULL OR price IS NULL OR amenities IS NULL
                OR review_scores_rating IS NULL OR neighbourhood_cleansed IS NULL THEN 'missing_value'
              WHEN {_money('price_text')} IS NULL THEN 'bad_price' END AS reason
  FROM lrows
  UNION ALL
  SELECT 'calendar', source_path, city, listing_id, date,
         CASE WHEN listing_id IS NULL OR date IS NULL OR available IS NULL OR price IS NULL
                OR adjusted_price IS NULL OR minimum_nights IS NULL OR maximum_nights IS NULL
              THEN 'missing_value'
              WHEN day IS NULL THEN 'bad_date'
              WHEN {_money('price_text')} IS NULL OR {_money('adjusted_text')} IS NULL THEN 'bad_price'
         END
  FROM crows
  UNION ALL
  SELECT 'reviews', source_path, city, listing_id, date,
         CASE WHEN listing_id IS NULL OR date IS NULL THEN 'missing_value'
              WHEN day IS NULL THEN 'bad_date' END
  FROM rrows)
WHERE reason IS NOT NULL"""

CALENDAR_KEYS_HELD_TWICE_SQL = _with(f"""
kvalid AS (
  SELECT city, scrape, CAST(listing_id AS VARCHAR) AS listing_id, day, date, available, price,
         adjusted_price, minimum_nights, maximum_nights
  FROM crows
  WHERE listing_id IS NOT NULL AND date IS NOT NULL AND available IS NOT NULL
    AND price IS NOT NULL AND adjusted_price IS NOT NULL AND minimum_nights IS NOT NULL
    AND maximum_nights IS NOT NULL AND day IS NOT NULL
    AND {_money('price_text')} IS NOT NULL AND {_money('adjusted_text')} IS NOT NULL)""") + """
SELECT city, listing_id, day AS date, count(*) AS row_count, count(DISTINCT scrape) AS scrape_count,
       count(DISTINCT (available, price, adjusted_price, minimum_nights, maximum_nights)) AS versions
FROM kvalid GROUP BY city, listing_id, day HAVING count(*) >= 2"""

# ---- runs ----------------------------------------------------------------------------

AVAILABILITY_RUNS_SQL = _with(_DAYS, _RUNS) + f"""
SELECT listing_id, city, start_date, end_date, {_months('start_date', 'end_date')} AS months
FROM runs"""

MIN_STAY_RUNS_SQL = _with(_DAYS, _RUNS) + """
SELECT listing_id, city, start_date, end_date, CAST(month(start_date) AS INTEGER) AS start_month,
       CAST(quarter(start_date) AS INTEGER) AS start_quarter
FROM min_stay"""

# A plain range join of runs with every known-flag day of their city.
RUN_MARKET_PRICE_SQL = _with(_DAYS, _RUNS) + """
SELECT r.listing_id, r.city, r.start_date, r.end_date,
       CAST(month(r.start_date) AS INTEGER) AS start_month,
       CAST(quarter(r.start_date) AS INTEGER) AS start_quarter,
       avg(CAST(d.price AS DOUBLE)) AS average_price
FROM min_stay r LEFT JOIN days d
  ON d.city = r.city AND d.flag_known AND d.date BETWEEN r.start_date AND r.end_date
GROUP BY ALL"""

RUN_OWN_PRICE_SQL = _with(_DAYS, _RUNS) + """
SELECT r.listing_id, r.city, r.start_date, r.end_date, avg(CAST(d.price AS DOUBLE)) AS average_price
FROM min_stay r LEFT JOIN days d
  ON d.city = r.city AND d.listing_id = r.listing_id AND d.date BETWEEN r.start_date AND r.end_date
GROUP BY ALL"""

_CHECK_IN = """
check_in AS (
  SELECT *, date_diff('day', date, run_end) + 1 AS room FROM free_days
  WHERE minimum_nights IS NOT NULL AND date_diff('day', date, run_end) + 1 >= minimum_nights)"""

BOOKABLE_WINDOWS_SQL = _with(_DAYS, _RUNS, _CHECK_IN) + f"""
SELECT listing_id, city, min(date) AS start_date, run_end AS end_date,
       {_months('min(date)', 'run_end')} AS months
FROM check_in GROUP BY city, listing_id, run_end"""

NEXT_BOOKABLE_WINDOW_SQL = _with(_DAYS, _RUNS, _CHECK_IN) + """
SELECT listing_id, city, min(date) AS start_date, arg_min(run_end, date) AS end_date,
       CAST(date_diff('day', min(date), arg_min(run_end, date)) + 1 AS INTEGER) AS nights
FROM check_in WHERE date >= DATE '2026-07-01' GROUP BY city, listing_id"""

STAY_OPTIONS_SQL = _with(_DAYS, _RUNS, _CHECK_IN) + """
SELECT listing_id, city, date, minimum_nights AS min_stay,
       CAST(CASE WHEN maximum_nights IS NULL THEN room ELSE least(room, maximum_nights) END AS INTEGER)
         AS max_stay
FROM check_in"""

RUNS_SPLIT_BY_MONTH_SQL = _with(_DAYS, _RUNS) + f"""
SELECT listing_id, city, CAST(ms AS DATE) AS month_start, CAST(month(ms) AS INTEGER) AS month,
       {_season('month(ms)')} AS season,
       greatest(start_date, CAST(ms AS DATE)) AS start_date,
       least(end_date, last_day(CAST(ms AS DATE))) AS end_date
FROM (SELECT *, unnest(generate_series(date_trunc('month', start_date),
                                       date_trunc('month', end_date), INTERVAL 1 MONTH)) AS ms
      FROM runs)"""

FREE_DAYS_BY_MONTH_SQL = _with(_DAYS) + f"""
SELECT listing_id, city, CAST(date_trunc('month', date) AS DATE) AS month_start,
       CAST(month(date) AS INTEGER) AS month, {_season('month(date)')} AS season,
       min(date) AS start_date, max(date) AS end_date
FROM days WHERE free GROUP BY ALL"""

FREE_DAYS_EXPANDED_SQL = _with(_DAYS, _RUNS) + """
SELECT listing_id, city, date, run_start, run_end,
       CAST(date_diff('day', run_start, date) + 1 AS INTEGER) AS day_in_run
FROM free_days"""

LONGEST_FREE_RUN_SQL = _with(_DAYS, _RUNS) + """
SELECT listing_id, city, count(*) AS run_count,
       CAST(sum(date_diff('day', start_date, end_date) + 1) AS BIGINT) AS free_days,
       CAST(max(date_diff('day', start_date, end_date) + 1) AS INTEGER) AS longest_days,
       min(start_date) FILTER (WHERE date_diff('day', start_date, end_date) + 1 = longest)
         AS longest_start
FROM (SELECT *, max(date_diff('day', start_date, end_date) + 1)
                  OVER (PARTITION BY city, listing_id) AS longest FROM runs)
GROUP BY city, listing_id"""

RUN_LENGTH_HISTOGRAM_SQL = _with(_DAYS, _RUNS) + """
SELECT city, CAST(date_diff('day', start_date, end_date) + 1 AS INTEGER) AS length_days,
       count(*) AS runs, count(DISTINCT listing_id) AS listings
FROM runs GROUP BY ALL"""

SEASONAL_FREE_DAYS_SQL = _with(_DAYS) + f"""
SELECT listing_id, city,
       CAST(year(date) + CASE WHEN month(date) = 12 THEN 1 ELSE 0 END AS INTEGER) AS season_year,
       {_season('month(date)')} AS season, count(*) AS free_days
FROM days WHERE free GROUP BY ALL"""

# ---- availability questions -----------------------------------------------------------

# 2026-07-01 03:00 UTC is still 30 June in Los Angeles, so the days are 1 and 2 July.
_NEXT_DAYS = """
SELECT c.listing_id, c.city, true AS is_available,
       {'listing_name': l.listing_name, 'listing_url': l.listing_url,
        'property_type': l.property_type, 'room_type': l.room_type,
        'accommodates': l.accommodates, 'nightly_price': l.nightly_price,
        'amenities': l.amenities, 'rating': l.rating,
        'neighbourhood_cleansed': l.neighbourhood_cleansed} AS listing_details
FROM (SELECT city, listing_id FROM clean_calendar
      WHERE date BETWEEN CAST(timezone('America/Los_Angeles', TIMESTAMPTZ '2026-07-01 03:00:00+00') AS DATE) + 1
                     AND CAST(timezone('America/Los_Angeles', TIMESTAMPTZ '2026-07-01 03:00:00+00') AS DATE) + {n}
      GROUP BY city, listing_id HAVING sum(available) = {n}) c
JOIN clean_listings l ON l.city = c.city AND l.listing_id = c.listing_id"""

AVAILABLE_NEXT_TWO_DAYS_SQL = _with(_CLEAN_CALENDAR, _CLEAN_LISTINGS) + _NEXT_DAYS.replace("{n}", "2")

AVAILABLE_NEXT_SEVEN_DAYS_SQL = _with(_CLEAN_CALENDAR, _CLEAN_LISTINGS) + _NEXT_DAYS.replace("{n}", "7")

_SEASONAL_ENTRIES = """
entries AS (
  SELECT r.listing_id, r.city, r.start_date, r.end_date, m.pos, m.month
  FROM runs r
  JOIN clean_listings l ON l.city = r.city AND l.listing_id = r.listing_id
                       AND l.room_type = 'Entire home/apt'
  CROSS JOIN LATERAL (
    SELECT generate_subscripts(r.months, 1) AS pos, unnest(r.months) AS month) m
  WHERE m.month IN (12, 1, 2, 3, 4, 5))"""

_RUN_MONTHS = f"""
runs_m AS (SELECT *, {_months('start_date', 'end_date')} AS months FROM runs)"""

WINTER_SPRING_ENTRIES_SQL = _with(_DAYS, _RUNS, _CLEAN_LISTINGS, _RUN_MONTHS,
                                  _SEASONAL_ENTRIES.replace("FROM runs r", "FROM runs_m r")) + """
SELECT listing_id, city,
       list({'month': month, 'start_date': start_date, 'end_date': end_date}
            ORDER BY start_date, pos) AS availability
FROM entries GROUP BY city, listing_id"""

WINTER_SPRING_ENTRY_COUNTS_SQL = _with(_DAYS, _RUNS, _CLEAN_LISTINGS, _RUN_MONTHS,
                                       _SEASONAL_ENTRIES.replace("FROM runs r", "FROM runs_m r")) + """
SELECT city, month, count(DISTINCT listing_id) AS listings, count(*) AS entries
FROM entries GROUP BY city, month"""

FREE_DAYS_AHEAD_SQL = _with(_CLEAN_CALENDAR) + """
SELECT listing_id, city,
       CAST(count(*) FILTER (WHERE available = 1 AND date BETWEEN DATE '2026-07-01' AND DATE '2026-07-01' + 29) AS INTEGER) AS free_30,
       CAST(count(*) FILTER (WHERE available = 1 AND date BETWEEN DATE '2026-07-01' AND DATE '2026-07-01' + 59) AS INTEGER) AS free_60,
       CAST(count(*) FILTER (WHERE available = 1 AND date BETWEEN DATE '2026-07-01' AND DATE '2026-07-01' + 89) AS INTEGER) AS free_90,
       CAST(count(*) FILTER (WHERE available = 1 AND date BETWEEN DATE '2026-07-01' AND DATE '2026-07-01' + 364) AS INTEGER) AS free_365
FROM clean_calendar GROUP BY city, listing_id"""

NEXT_TWO_DAYS_FREE_FLAGS_SQL = _with(_CLEAN_CALENDAR) + """
SELECT c.*, coalesce(n1.available = 1 AND n2.available = 1, false) AS available_next_days
FROM clean_calendar c
LEFT JOIN clean_calendar n1 ON n1.city = c.city AND n1.listing_id = c.listing_id AND n1.date = c.date + 1
LEFT JOIN clean_calendar n2 ON n2.city = c.city AND n2.listing_id = c.listing_id AND n2.date = c.date + 2"""

# ---- calendar reports ------------------------------------------------------------------

CITY_OCCUPANCY_BY_MONTH_SQL = _with(_CLEAN_CALENDAR) + """
SELECT city, CAST(date_trunc('month', date) AS DATE) AS month_start, count(*) AS days,
       count(*) FILTER (WHERE available = 0) AS booked_days,
       count(*) FILTER (WHERE available = 1) AS free_days,
       count(*) FILTER (WHERE available IS NULL) AS unknown_days,
       CASE WHEN count(available) > 0
            THEN count(*) FILTER (WHERE available = 0) / count(available) END AS occupancy
FROM clean_calendar GROUP BY ALL"""

CITY_DAILY_PRICE_SQL = _with(_CLEAN_CALENDAR) + """
SELECT city, date, count(*) AS listing_days, CAST(sum(price) AS DECIMAL(22,2)) AS total_price,
       CAST(sum(price) AS DOUBLE) / count(*) AS average_price
FROM clean_calendar GROUP BY ALL"""

WEEKEND_PRICE_PREMIUM_SQL = _with(_CLEAN_CALENDAR) + """
SELECT city, weekend_price, weekday_price, weekend_price / weekday_price - 1 AS premium
FROM (SELECT city,
             avg(CAST(price AS DOUBLE)) FILTER (WHERE dayofweek(date) IN (5, 6)) AS weekend_price,
             avg(CAST(price AS DOUBLE)) FILTER (WHERE dayofweek(date) NOT IN (5, 6)) AS weekday_price
      FROM clean_calendar GROUP BY city)"""

MINIMUM_NIGHTS_PROFILE_SQL = _with(_CLEAN_CALENDAR) + """
SELECT city, minimum_nights, count(*) AS days, count(*) FILTER (WHERE available = 1) AS free_days,
       count(DISTINCT listing_id) AS listings
FROM clean_calendar GROUP BY ALL"""

FREE_ROW_NULL_COUNTS_SQL = """
SELECT column_name, null_count, row_count FROM (
  SELECT count(*) AS row_count,
         count(*) - count(source_path) AS source_path, count(*) - count(listing_id) AS listing_id,
         count(*) - count(date) AS date, count(*) - count(available) AS available,
         count(*) - count(price) AS price, count(*) - count(adjusted_price) AS adjusted_price,
         count(*) - count(minimum_nights) AS minimum_nights,
         count(*) - count(maximum_nights) AS maximum_nights
  FROM calendar_rows WHERE available = 't')
UNPIVOT (null_count FOR column_name IN (source_path, listing_id, date, available, price,
                                        adjusted_price, minimum_nights, maximum_nights))"""

NEIGHBOURHOOD_AVAILABILITY_SQL = _with(_CLEAN_CALENDAR, _CLEAN_LISTINGS) + """
SELECT l.city, l.neighbourhood_cleansed, CAST(date_trunc('month', c.date) AS DATE) AS month_start,
       count(*) AS days, count(*) FILTER (WHERE c.available = 1) AS free_days,
       count(*) FILTER (WHERE c.available = 1) / count(*) AS free_share
FROM clean_calendar c JOIN clean_listings l ON l.city = c.city AND l.listing_id = c.listing_id
GROUP BY ALL"""

ORPHAN_CALENDAR_LISTINGS_SQL = _with(_CLEAN_CALENDAR, _CLEAN_LISTINGS) + """
SELECT listing_id, city, count(*) AS days, count(*) FILTER (WHERE available = 1) AS free_days
FROM clean_calendar c
WHERE NOT EXISTS (SELECT 1 FROM clean_listings l WHERE l.city = c.city AND l.listing_id = c.listing_id)
GROUP BY ALL"""

LISTED_VS_CALENDAR_PRICE_SQL = _with(_CLEAN_CALENDAR, _CLEAN_LISTINGS) + """
SELECT l.listing_id, l.city, l.nightly_price, count(*) AS calendar_days,
       avg(CAST(c.price AS DOUBLE)) AS calendar_average,
       CASE WHEN l.nightly_price <> 0
            THEN avg(CAST(c.price AS DOUBLE)) / CAST(l.nightly_price AS DOUBLE) END AS ratio
FROM clean_listings l JOIN clean_calendar c ON l.city = c.city AND l.listing_id = c.listing_id
GROUP BY l.listing_id, l.city, l.nightly_price"""

# ---- listing reports --------------------------------------------------------------------

NEIGHBOURHOOD_SUMMARY_SQL = _with(_CLEAN_LISTINGS) + """
SELECT city, neighbourhood_cleansed, count(*) AS listings,
       avg(CAST(nightly_price AS DOUBLE)) AS average_price, avg(rating) AS average_rating,
       avg(CASE WHEN room_type = 'Entire home/apt' THEN 1.0 ELSE 0.0 END) AS entire_home_share
FROM clean_listings GROUP BY ALL"""

ROOM_TYPE_MIX_SQL = _with(_CLEAN_LISTINGS) + """
SELECT city, room_type, listings, listings / sum(listings) OVER (PARTITION BY city) AS share
FROM (SELECT city, room_type, count(*) AS listings FROM clean_listings GROUP BY city, room_type)"""

PRICE_BAND_COUNTS_SQL = _with(_CLEAN_LISTINGS) + """
SELECT city, CAST(floor(nightly_price / 50) * 50 AS INTEGER) AS band_low, count(*) AS listings
FROM clean_listings GROUP BY ALL"""

AMENITY_COUNTS_SQL = _with(_CLEAN_LISTINGS) + """
SELECT a.city, a.amenity, count(DISTINCT a.listing_id) AS listings,
       count(DISTINCT a.listing_id) / max(t.n) AS share
FROM (SELECT city, listing_id,
             unnest(TRY_CAST(json(amenities) AS VARCHAR[])) AS amenity
      FROM clean_listings WHERE json_valid(amenities) AND json_type(amenities) = 'ARRAY') a
JOIN (SELECT city, count(*) AS n FROM clean_listings GROUP BY city) t ON t.city = a.city
WHERE a.amenity IS NOT NULL
GROUP BY a.city, a.amenity"""

LISTINGS_WITH_PETS_ALLOWED_SQL = _with(_CLEAN_LISTINGS) + """
SELECT listing_id, city, listing_name, room_type, nightly_price
FROM clean_listings
WHERE json_valid(amenities) AND json_type(amenities) = 'ARRAY'
  AND list_contains(TRY_CAST(json(amenities) AS VARCHAR[]), 'Pets allowed')"""

CITY_SUMMARY_SQL = _with(_CLEAN_LISTINGS, _CLEAN_CALENDAR, _CLEAN_REVIEWS) + """
SELECT c.city, coalesce(l.listings, 0) AS listings, l.average_price,
       coalesce(k.calendar_days, 0) AS calendar_days, coalesce(k.free_days, 0) AS free_days,
       CASE WHEN k.booked + k.free_days > 0 THEN k.booked / (k.booked + k.free_days) END AS occupancy,
       coalesce(r.reviews, 0) AS reviews
FROM (SELECT city FROM lrows UNION SELECT city FROM crows UNION SELECT city FROM rrows) c
LEFT JOIN (SELECT city, count(*) AS listings, avg(CAST(nightly_price AS DOUBLE)) AS average_price
           FROM clean_listings GROUP BY city) l ON l.city = c.city
LEFT JOIN (SELECT city, count(*) AS calendar_days,
                  count(*) FILTER (WHERE available = 1) AS free_days,
                  count(*) FILTER (WHERE available = 0) AS booked
           FROM clean_calendar GROUP BY city) k ON k.city = c.city
LEFT JOIN (SELECT city, count(*) AS reviews FROM clean_reviews GROUP BY city) r ON r.city = c.city"""

# ---- review reports ----------------------------------------------------------------------

DECEMBER_REVIEW_COUNTS_SQL = _with(_CLEAN_REVIEWS) + """
SELECT city, CAST(year(date) AS INTEGER) AS year, 12 AS month, count(*) AS review_count
FROM clean_reviews WHERE month(date) = 12 GROUP BY ALL"""

REVIEW_COUNTS_BY_MONTH_SQL = _with(_CLEAN_REVIEWS) + """
SELECT city, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       count(*) AS review_count
FROM clean_reviews GROUP BY ALL"""

REVIEW_YEAR_OVER_YEAR_SQL = _with(_CLEAN_REVIEWS) + """
, yearly AS (SELECT city, year(date) AS year, count(*) AS n FROM clean_reviews GROUP BY ALL),
spine AS (SELECT city, unnest(range(min(year), max(year) + 1)) AS year FROM yearly GROUP BY city)
SELECT s.city, CAST(s.year AS INTEGER) AS year, coalesce(y.n, 0) AS review_count,
       coalesce(p.n, CASE WHEN p2.year IS NOT NULL THEN 0 END) AS previous_count,
       coalesce(y.n, 0) - coalesce(p.n, CASE WHEN p2.year IS NOT NULL THEN 0 END) AS change
FROM spine s
LEFT JOIN yearly y ON y.city = s.city AND y.year = s.year
LEFT JOIN yearly p ON p.city = s.city AND p.year = s.year - 1
LEFT JOIN spine p2 ON p2.city = s.city AND p2.year = s.year - 1"""

LISTING_REVIEW_SUMMARY_SQL = _with(_CLEAN_REVIEWS) + """
SELECT listing_id, city, count(*) AS review_count, min(date) AS first_review, max(date) AS last_review,
       CAST(count(DISTINCT year(date)) AS INTEGER) AS active_years
FROM clean_reviews GROUP BY ALL"""

TOP_TEN_REVIEWED_LISTINGS_SQL = _with(_CLEAN_REVIEWS) + """
SELECT city, CAST(rank AS INTEGER) AS rank, listing_id, review_count FROM (
  SELECT city, listing_id, count(*) AS review_count,
         row_number() OVER (PARTITION BY city ORDER BY count(*) DESC, listing_id) AS rank
  FROM clean_reviews GROUP BY city, listing_id)
WHERE rank <= 10"""

ORPHAN_REVIEWS_SQL = _with(_CLEAN_REVIEWS, _CLEAN_LISTINGS) + """
SELECT city, count(*) AS orphan_reviews, count(DISTINCT listing_id) AS orphan_listings
FROM clean_reviews r
WHERE NOT EXISTS (SELECT 1 FROM clean_listings l WHERE l.city = r.city AND l.listing_id = r.listing_id)
GROUP BY city"""

REVIEWER_ACTIVITY_SQL = _with(_CLEAN_REVIEWS_DETAILED) + """
SELECT reviewer_id, count(*) AS reviews, count(DISTINCT (city, listing_id)) AS listings,
       count(DISTINCT city) AS cities, min(date) AS first_review, max(date) AS last_review
FROM clean_reviews_detailed GROUP BY reviewer_id"""

REPEAT_GUESTS_SQL = _with(_CLEAN_REVIEWS_DETAILED) + """
SELECT reviewer_id, city, listing_id, count(*) AS reviews, min(date) AS first_review,
       max(date) AS last_review
FROM clean_reviews_detailed GROUP BY ALL HAVING count(*) >= 2"""

CANCELLATION_NOTICES_SQL = _with(_CLEAN_REVIEWS_DETAILED) + r"""
SELECT city, CAST(year(date) AS INTEGER) AS year, count(*) AS reviews,
       count(*) FILTER (WHERE regexp_full_match(trim(comments),
         '\[system notice\] Stay cancelled by the host [0-9]+ days ahead of check-in\.')) AS notices,
       count(*) FILTER (WHERE regexp_full_match(trim(comments),
         '\[system notice\] Stay cancelled by the host [0-9]+ days ahead of check-in\.'))
         / count(*) AS notice_share
FROM clean_reviews_detailed GROUP BY ALL"""


# ---- history across scrapes -----------------------------------------------------------

_LISTING_SNAPSHOTS = """
lsnap AS (
  SELECT * EXCLUDE (n) FROM (
    SELECT *, count(*) OVER (PARTITION BY city, listing_id, scrape) AS n
    FROM (SELECT DISTINCT * FROM lvalid))
  WHERE n = 1),
city_scrapes AS (
  SELECT city, scrape, lag(scrape) OVER (PARTITION BY city ORDER BY scrape) AS prev_scrape
  FROM (SELECT DISTINCT city, scrape FROM lrows WHERE scrape IS NOT NULL))"""

LISTING_VERSION_HISTORY_SQL = _with(_CLEAN_LISTINGS, _LISTING_SNAPSHOTS) + """
, marked AS (
  SELECT *, CASE WHEN lag(scrape) OVER w IS NULL
                   OR lag(nightly_price) OVER w IS DISTINCT FROM nightly_price
                   OR lag(rating) OVER w IS DISTINCT FROM rating
                   OR lag(room_type) OVER w IS DISTINCT FROM room_type THEN 1 ELSE 0 END AS starts
  FROM lsnap WINDOW w AS (PARTITION BY city, listing_id ORDER BY scrape)),
versions AS (
  SELECT *, sum(starts) OVER (PARTITION BY city, listing_id ORDER BY scrape
                              ROWS UNBOUNDED PRECEDING) AS v FROM marked)
SELECT listing_id, city, valid_from,
       lead(valid_from) OVER (PARTITION BY city, listing_id ORDER BY valid_from) AS valid_to,
       nightly_price, rating, room_type,
       lead(valid_from) OVER (PARTITION BY city, listing_id ORDER BY valid_from) IS NULL AS is_current
FROM (SELECT city, listing_id, v, min(scrape) AS valid_from, any_value(nightly_price) AS nightly_price,
             any_value(rating) AS rating, any_value(room_type) AS room_type
      FROM versions GROUP BY city, listing_id, v)"""

LISTING_PRICE_CHANGES_SQL = _with(_CLEAN_LISTINGS, _LISTING_SNAPSHOTS) + """
SELECT n.listing_id, n.city, o.scrape AS old_scrape, n.scrape AS new_scrape,
       o.nightly_price AS old_price, n.nightly_price AS new_price,
       CAST(n.nightly_price - o.nightly_price AS DECIMAL(13,2)) AS change
FROM lsnap n
JOIN city_scrapes c ON c.city = n.city AND c.scrape = n.scrape
JOIN lsnap o ON o.city = n.city AND o.listing_id = n.listing_id AND o.scrape = c.prev_scrape
WHERE o.nightly_price <> n.nightly_price"""

CALENDAR_FLIPS_BETWEEN_SCRAPES_SQL = _with(_CLEAN_CALENDAR) + """
, csnap AS (
  SELECT * EXCLUDE (n) FROM (
    SELECT *, count(*) OVER (PARTITION BY city, listing_id, date, scrape) AS n
    FROM (SELECT DISTINCT * FROM cvalid))
  WHERE n = 1),
cscrapes AS (
  SELECT city, scrape, lag(scrape) OVER (PARTITION BY city ORDER BY scrape) AS prev_scrape
  FROM (SELECT DISTINCT city, scrape FROM crows WHERE scrape IS NOT NULL))
SELECT n.city, n.scrape AS new_scrape, CAST(date_trunc('month', n.date) AS DATE) AS month_start,
       count(*) AS compared_days,
       count(*) FILTER (WHERE o.available = 1 AND n.available = 0) AS newly_booked,
       count(*) FILTER (WHERE o.available = 0 AND n.available = 1) AS newly_free
FROM csnap n
JOIN cscrapes c ON c.city = n.city AND c.scrape = n.scrape
JOIN csnap o ON o.city = n.city AND o.listing_id = n.listing_id AND o.date = n.date
            AND o.scrape = c.prev_scrape
GROUP BY ALL"""

# ---- raw file checks --------------------------------------------------------------------

RAW_FILE_INVENTORY_SQL = """
SELECT source_path, split_part(source_path, '/', 1) AS city,
       TRY_CAST(regexp_extract(source_path, '([0-9]{4}-[0-9]{2}-[0-9]{2})/[^/]*$', 1) AS DATE) AS scrape_date,
       split_part(regexp_extract(source_path, '[^/]*$', 0), '.', 1) AS kind, count(*) AS rows
FROM (SELECT source_path FROM listing_rows UNION ALL SELECT source_path FROM calendar_rows
      UNION ALL SELECT source_path FROM review_rows)
GROUP BY source_path"""

CALENDAR_FILE_COVERAGE_SQL = _with() + """
SELECT source_path, listing_id, present_days, 365 - present_days AS missing_days, outside_days,
       repeated_rows
FROM (
  SELECT source_path, CAST(listing_id AS VARCHAR) AS listing_id,
         CAST(count(DISTINCT day) FILTER (WHERE day >= scrape AND day < scrape + 365) AS INTEGER) AS present_days,
         CAST(count(DISTINCT day) FILTER (WHERE NOT (day >= scrape AND day < scrape + 365)) AS INTEGER) AS outside_days,
         count(*) - count(DISTINCT day) AS repeated_rows
  FROM crows WHERE listing_id IS NOT NULL AND day IS NOT NULL
  GROUP BY source_path, listing_id)
WHERE present_days <> 365 OR outside_days <> 0 OR repeated_rows <> 0"""

# ---- advice for guests and hosts ------------------------------------------------------------

# Bookable stays of {k} nights by matching each arrival day with its nights.
_STAYS = """
fitting AS (
  SELECT c.* FROM clean_calendar c JOIN clean_listings l USING (city, listing_id)
  WHERE l.accommodates >= 2 AND c.available = 1),
stays AS (
  SELECT d.city, d.listing_id, d.date AS start, k, sum(n.price) AS price
  FROM fitting d CROSS JOIN (SELECT CAST(unnest({k}) AS INTEGER) AS k)
  JOIN fitting n ON n.city = d.city AND n.listing_id = d.listing_id
                AND n.date >= d.date AND n.date < d.date + k
  WHERE k BETWEEN d.minimum_nights AND d.maximum_nights
  GROUP BY d.city, d.listing_id, d.date, k HAVING count(*) = k)"""

CHEAPEST_WEEKS_SQL = _with(_CLEAN_CALENDAR, _CLEAN_LISTINGS, _STAYS.replace("{k}", "[7]")) + """
SELECT city, listing_id, CAST(date_trunc('month', start) AS DATE) AS month_start, start AS check_in,
       start + 7 AS check_out, price AS total_price
FROM stays
QUALIFY row_number() OVER (PARTITION BY city, listing_id, month_start ORDER BY price, start) = 1"""

CHEAPEST_FORTNIGHT_PLANS_SQL = _with(_CLEAN_CALENDAR, _CLEAN_LISTINGS,
                                     _STAYS.replace("{k}", "range(1, 15)")) + """
SELECT city, arrival, homes, first_listing, move_date, second_listing, total_price FROM (
  SELECT city, start AS arrival, 1 AS homes, listing_id AS first_listing,
         CAST(NULL AS DATE) AS move_date, CAST(NULL AS VARCHAR) AS second_listing, price AS total_price
  FROM stays WHERE k = 14
  UNION ALL
  SELECT a.city, a.start, 2, a.listing_id, b.start, b.listing_id, a.price + b.price
  FROM stays a JOIN stays b ON b.city = a.city AND b.start = a.start + a.k AND a.k + b.k = 14
                           AND b.listing_id <> a.listing_id)
QUALIFY row_number() OVER (PARTITION BY city, arrival
                           ORDER BY total_price, homes, move_date DESC, first_listing, second_listing) = 1"""

# Columns of the raw rows behind the cleaned listings.
_LISTING_ORIGINS = """
origins AS (
  SELECT l.*, o.latitude, o.longitude, o.host_id
  FROM clean_listings l JOIN (
    SELECT r.city, CAST(r.id AS VARCHAR) AS listing_id, max(r.latitude) AS latitude,
           max(r.longitude) AS longitude, max(r.host_id) AS host_id
    FROM lrows r JOIN (SELECT city, listing_id, max(scrape) AS scrape FROM lvalid GROUP BY ALL) v
      ON v.city = r.city AND v.listing_id = CAST(r.id AS VARCHAR) AND v.scrape = r.scrape
    GROUP BY ALL) o USING (city, listing_id))"""

TEN_NEAREST_PRICES_SQL = _with(_CLEAN_LISTINGS, _LISTING_ORIGINS) + """
SELECT city, listing_id, nightly_price, CAST(count(*) AS INTEGER) AS neighbours, max(km) AS reach_km,
       avg(other_price) AS neighbour_price,
       CASE WHEN avg(other_price) <> 0 THEN CAST(nightly_price AS DOUBLE) / avg(other_price) END AS price_ratio
FROM (
  SELECT a.city, a.listing_id, a.nightly_price, CAST(b.nightly_price AS DOUBLE) AS other_price,
         b.listing_id AS other_id, 2 * 6371 * asin(sqrt(
           pow(sin(radians(b.latitude - a.latitude) / 2), 2) + cos(radians(a.latitude))
           * cos(radians(b.latitude)) * pow(sin(radians(b.longitude - a.longitude) / 2), 2))) AS km
  FROM origins a JOIN origins b ON b.city = a.city AND b.room_type = a.room_type
    AND b.accommodates = a.accommodates AND b.listing_id <> a.listing_id
  WHERE a.latitude + a.longitude + b.latitude + b.longitude IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY a.city, a.listing_id ORDER BY km, other_id) <= 10)
GROUP BY city, listing_id, nightly_price"""

HOST_MARKET_SHARES_SQL = _with(_CLEAN_CALENDAR, _CLEAN_LISTINGS, _LISTING_ORIGINS) + """
SELECT city, CAST(host_id AS VARCHAR) AS host_id, count(DISTINCT listing_id) AS listings,
       count(c.date) AS booked_nights, coalesce(sum(c.price), 0) AS revenue,
       CASE WHEN sum(sum(c.price)) OVER (PARTITION BY city) > 0 THEN coalesce(sum(c.price), 0)
            / CAST(sum(sum(c.price)) OVER (PARTITION BY city) AS DOUBLE) END AS revenue_share
FROM origins LEFT JOIN (SELECT * FROM clean_calendar WHERE available = 0) c USING (city, listing_id)
WHERE host_id IS NOT NULL GROUP BY city, host_id"""

DISTINCTIVE_REVIEW_WORDS_SQL = _with(_CLEAN_REVIEWS_DETAILED) + r"""
, words AS (
  SELECT DISTINCT city, review_key, unnest(regexp_extract_all(
    lower(regexp_replace(comments, '<[^>]*>', ' ', 'g')), '\p{L}+')) AS word
  FROM clean_reviews_detailed),
sizes AS (SELECT city, count(*) AS n FROM clean_reviews_detailed GROUP BY city),
pairs AS (SELECT city, word, count(*) AS held FROM words GROUP BY city, word),
shares AS (
  SELECT p.city, p.word, p.held, p.held / any_value(s.n) AS city_share, coalesce(
    (SELECT sum(held) FROM pairs o WHERE o.word = p.word AND o.city <> p.city)
    / (SELECT sum(n) FROM sizes o WHERE o.city <> p.city), 0) AS other_share
  FROM pairs p JOIN sizes s USING (city) GROUP BY p.city, p.word, p.held)
SELECT city, CAST(row_number() OVER (PARTITION BY city ORDER BY city_share - other_share DESC, word)
                  AS INTEGER) AS rank, word, held AS reviews_with_word, city_share, other_share
FROM shares QUALIFY rank <= 20"""

GUEST_TRIPS_BETWEEN_CITIES_SQL = _with(_CLEAN_REVIEWS_DETAILED) + r"""
, visits AS (
  SELECT DISTINCT reviewer_id, city, date FROM clean_reviews_detailed
  WHERE NOT regexp_full_match(trim(comments),
    '\[system notice\] Stay cancelled by the host [0-9]+ days ahead of check-in\.'))
SELECT a.city AS from_city, b.city AS to_city, count(*) AS trips,
       count(DISTINCT a.reviewer_id) AS guests, avg(b.date - a.date) AS average_days,
       count(*) / sum(count(*)) OVER (PARTITION BY a.city) AS share
FROM visits a JOIN visits b ON b.reviewer_id = a.reviewer_id AND b.date = (
  SELECT min(date) FROM visits n WHERE n.reviewer_id = a.reviewer_id AND n.date > a.date)
GROUP BY a.city, b.city"""

_GUEST_REVIEWS = r"""
guest_reviews AS (
  SELECT * FROM clean_reviews_detailed WHERE NOT regexp_full_match(trim(comments),
    '\[system notice\] Stay cancelled by the host [0-9]+ days ahead of check-in\.'))"""

LISTINGS_WITH_SHARED_GUESTS_SQL = _with(_CLEAN_REVIEWS_DETAILED, _GUEST_REVIEWS) + """
, stays AS (SELECT DISTINCT city, listing_id, reviewer_id FROM guest_reviews),
sizes AS (SELECT city, listing_id, count(*) AS n FROM stays GROUP BY ALL),
pairs AS (
  SELECT a.city, a.listing_id, b.city AS other_city, b.listing_id AS other_listing_id,
         count(*) AS shared_guests
  FROM stays a JOIN stays b ON b.reviewer_id = a.reviewer_id
    AND (b.city, b.listing_id) <> (a.city, a.listing_id)
  GROUP BY ALL)
SELECT p.city, p.listing_id, CAST(row_number() OVER (
         PARTITION BY p.city, p.listing_id
         ORDER BY shared_guests DESC, a.n + b.n - shared_guests, other_city, other_listing_id) AS INTEGER) AS rank,
       other_city, other_listing_id, shared_guests, shared_guests / (a.n + b.n - shared_guests) AS similarity
FROM pairs p JOIN sizes a ON a.city = p.city AND a.listing_id = p.listing_id
JOIN sizes b ON b.city = p.other_city AND b.listing_id = p.other_listing_id
QUALIFY rank <= 10"""

AMENITY_PRICE_EFFECTS_SQL = _with(_CLEAN_LISTINGS) + """
, named AS (
  SELECT city, room_type, accommodates, listing_id, CAST(nightly_price AS DOUBLE) AS price,
         TRY_CAST(json(amenities) AS VARCHAR[]) AS names
  FROM clean_listings WHERE json_valid(amenities) AND json_type(amenities) = 'ARRAY'),
compared AS (
  SELECT h.city, h.amenity, h.listing_id, h.price, avg(o.price) AS counterpart
  FROM (SELECT *, unnest(list_distinct(names)) AS amenity FROM named) h
  JOIN named o ON o.city = h.city AND o.room_type = h.room_type AND o.accommodates = h.accommodates
    AND NOT list_contains(o.names, h.amenity)
  GROUP BY ALL)
SELECT city, amenity, count(*) AS listings, avg(price) AS price_with, avg(counterpart) AS price_without,
       CASE WHEN avg(counterpart) <> 0 THEN avg(price) / avg(counterpart) END AS price_ratio
FROM compared GROUP BY city, amenity"""

INCOME_FROM_REVIEWS_SQL = _with(_CLEAN_LISTINGS, _CLEAN_CALENDAR, _CLEAN_REVIEWS_DETAILED,
                                _GUEST_REVIEWS) + """
, counted AS (
  SELECT l.city, l.listing_id, l.nightly_price,
         (SELECT count(*) FROM guest_reviews r
          WHERE r.city = l.city AND r.listing_id = l.listing_id AND r.date < s.latest
            AND s.latest - r.date <= 365) AS reviews,
         greatest(3, coalesce((SELECT min(minimum_nights) FROM clean_calendar c
                               WHERE c.city = l.city AND c.listing_id = l.listing_id), 3)) AS stay_nights
  FROM clean_listings l LEFT JOIN (SELECT city, max(scrape) AS latest FROM lrows GROUP BY city) s
    ON s.city = l.city)
SELECT city, listing_id, reviews, stay_nights, least(365, reviews * 2 * stay_nights) AS rented_nights,
       least(365, reviews * 2 * stay_nights) * nightly_price AS income
FROM counted"""

# ---- loads and exports --------------------------------------------------------------------

INGEST_SUMMARY_SQL = _with(_CLEAN_LISTINGS, _CLEAN_CALENDAR, _CLEAN_REVIEWS) + """
SELECT r.city, r.kind, r.rows_read, coalesce(s.rows_stored, 0) AS rows_stored
FROM (SELECT city, 'listings' AS kind, count(*) AS rows_read FROM lrows GROUP BY city
      UNION ALL SELECT city, 'calendar', count(*) FROM crows GROUP BY city
      UNION ALL SELECT city, 'reviews', count(*) FROM rrows GROUP BY city) r
LEFT JOIN (SELECT city, 'listings' AS kind, count(*) AS rows_stored FROM clean_listings GROUP BY city
           UNION ALL SELECT city, 'calendar', count(*) FROM clean_calendar GROUP BY city
           UNION ALL SELECT city, 'reviews', count(*) FROM clean_reviews GROUP BY city) s
  ON s.city = r.city AND s.kind = r.kind"""


def all_sql() -> dict[str, str]:
    """Reference SQL by job name."""
    return {
        "clean_listings": CLEAN_LISTINGS_SQL,
        "clean_calendar": CLEAN_CALENDAR_SQL,
        "clean_reviews": CLEAN_REVIEWS_SQL,
        "clean_reviews_detailed": CLEAN_REVIEWS_DETAILED_SQL,
        "reject_rows": REJECTED_ROWS_SQL,
        "calendar_key_check": CALENDAR_KEYS_HELD_TWICE_SQL,
        "availability_runs": AVAILABILITY_RUNS_SQL,
        "min_stay_runs": MIN_STAY_RUNS_SQL,
        "run_market_price": RUN_MARKET_PRICE_SQL,
        "run_own_price": RUN_OWN_PRICE_SQL,
        "bookable_windows": BOOKABLE_WINDOWS_SQL,
        "next_bookable_window": NEXT_BOOKABLE_WINDOW_SQL,
        "stay_options": STAY_OPTIONS_SQL,
        "runs_by_month": RUNS_SPLIT_BY_MONTH_SQL,
        "runs_by_month_merged": FREE_DAYS_BY_MONTH_SQL,
        "free_days_expanded": FREE_DAYS_EXPANDED_SQL,
        "longest_free_run": LONGEST_FREE_RUN_SQL,
        "run_length_histogram": RUN_LENGTH_HISTOGRAM_SQL,
        "seasonal_free_days": SEASONAL_FREE_DAYS_SQL,
        "available_next_days": AVAILABLE_NEXT_TWO_DAYS_SQL,
        "available_next_week": AVAILABLE_NEXT_SEVEN_DAYS_SQL,
        "seasonal_availability": WINTER_SPRING_ENTRIES_SQL,
        "seasonal_availability_counts": WINTER_SPRING_ENTRY_COUNTS_SQL,
        "availability_horizon_counts": FREE_DAYS_AHEAD_SQL,
        "lookahead_flags": NEXT_TWO_DAYS_FREE_FLAGS_SQL,
        "city_occupancy_by_month": CITY_OCCUPANCY_BY_MONTH_SQL,
        "city_daily_price": CITY_DAILY_PRICE_SQL,
        "weekend_price_premium": WEEKEND_PRICE_PREMIUM_SQL,
        "minimum_nights_profile": MINIMUM_NIGHTS_PROFILE_SQL,
        "null_profile": FREE_ROW_NULL_COUNTS_SQL,
        "neighbourhood_availability": NEIGHBOURHOOD_AVAILABILITY_SQL,
        "orphan_calendar_listings": ORPHAN_CALENDAR_LISTINGS_SQL,
        "listed_vs_calendar_price": LISTED_VS_CALENDAR_PRICE_SQL,
        "neighbourhood_summary": NEIGHBOURHOOD_SUMMARY_SQL,
        "room_type_mix": ROOM_TYPE_MIX_SQL,
        "price_band_counts": PRICE_BAND_COUNTS_SQL,
        "amenity_counts": AMENITY_COUNTS_SQL,
        "listings_with_amenity": LISTINGS_WITH_PETS_ALLOWED_SQL,
        "city_summary": CITY_SUMMARY_SQL,
        "monthly_review_counts": DECEMBER_REVIEW_COUNTS_SQL,
        "review_counts_by_month": REVIEW_COUNTS_BY_MONTH_SQL,
        "review_year_over_year": REVIEW_YEAR_OVER_YEAR_SQL,
        "listing_review_summary": LISTING_REVIEW_SUMMARY_SQL,
        "top_reviewed_listings": TOP_TEN_REVIEWED_LISTINGS_SQL,
        "orphan_reviews": ORPHAN_REVIEWS_SQL,
        "reviewer_activity": REVIEWER_ACTIVITY_SQL,
        "repeat_guests": REPEAT_GUESTS_SQL,
        "cancellation_notices": CANCELLATION_NOTICES_SQL,
        "listing_versions": LISTING_VERSION_HISTORY_SQL,
        "listing_price_changes": LISTING_PRICE_CHANGES_SQL,
        "bookings_between_scrapes": CALENDAR_FLIPS_BETWEEN_SCRAPES_SQL,
        "file_inventory": RAW_FILE_INVENTORY_SQL,
        "calendar_coverage": CALENDAR_FILE_COVERAGE_SQL,
        "cheapest_stays": CHEAPEST_WEEKS_SQL,
        "split_stays": CHEAPEST_FORTNIGHT_PLANS_SQL,
        "nearby_price_comparison": TEN_NEAREST_PRICES_SQL,
        "host_market_share": HOST_MARKET_SHARES_SQL,
        "distinctive_review_words": DISTINCTIVE_REVIEW_WORDS_SQL,
        "guest_travel_flows": GUEST_TRIPS_BETWEEN_CITIES_SQL,
        "guests_also_stayed": LISTINGS_WITH_SHARED_GUESTS_SQL,
        "amenity_price_effect": AMENITY_PRICE_EFFECTS_SQL,
        "review_based_income": INCOME_FROM_REVIEWS_SQL,
        "ingest_cities": INGEST_SUMMARY_SQL,
        "export_city_json": CLEAN_LISTINGS_SQL,
        "export_runs_csv": RUN_MARKET_PRICE_SQL,
    }
