"""Features of each user's order history and reviews.

All of them are one group by user (partial aggregation first), except the
recent-order statistics, which rank orders with a window limit of at most four
rows per user, and the place histograms, which expand each user's counts over
the blocks of the place vocabulary. The `..._columns` functions return the
aggregates alone, so that a table with many features groups the orders once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripseq.functions.dates import date_parts
from tripseq.functions.stats import TIME_STATS, summary_stats
from tripseq.functions.vectors import sparse_vector
from tripseq.operators.cross import apply_label_codes, fit_label_codes
from tripseq.operators.recent import _stats_sql

USER = "userid"
OTIME = "orderTime"
OTYPE = "orderType"
OID = "orderid"
PREMIUM = 1
# Places that are expanded from one row at a time.
VOCABULARY_BLOCK = 10_000


def _premium() -> Column:
    return F.col(OTYPE) == PREMIUM


def type_mix_columns() -> list[Column]:
    count, premium = F.count(F.lit(1)), F.count(F.when(_premium(), F.lit(1)))
    return [count.alias("order_count"), premium.alias("premium_count"), (count - premium).alias("plain_count"),
            (premium / count).alias("premium_share"), ((count - premium) / count).alias("plain_share")]


def order_type_mix(orders: DataFrame) -> DataFrame:
    """Order count, premium and plain counts, and their shares."""
    return orders.groupBy(USER).agg(*type_mix_columns())


PLACES = ("city", "country", "continent")


def place_count_columns() -> list[Column]:
    return [F.count(p).alias(f"{p}_count") for p in PLACES]


def order_place_counts(orders: DataFrame) -> DataFrame:
    """Non-null counts (not distinct counts) of city, country and continent."""
    return orders.groupBy(USER).agg(*place_count_columns())


def premium_place_count_columns() -> list[Column]:
    return [F.sum(F.when(_premium(), F.col(p).isNotNull().cast("long"))).alias(f"{p}_count") for p in PLACES]


def premium_place_counts(orders: DataFrame) -> DataFrame:
    """Non-null place counts over premium orders; NULL for a user without premium orders."""
    return orders.groupBy(USER).agg(*premium_place_count_columns())


def place_histogram(orders: DataFrame, place: str) -> DataFrame:
    """Orders per (user, place) for every place of the table's vocabulary, 0 when absent.

    Each user's non-null counts are gathered into a map (bounded by the user's
    orders). The vocabulary is cut into blocks of about VOCABULARY_BLOCK places,
    one array each, and a user's row is expanded block by block, so neither
    many places nor many users have to fit into one row or task.
    """
    per_place = (orders.where(F.col(place).isNotNull()).groupBy(USER, place)
                 .agg(F.count(F.lit(1)).alias("_n")))
    maps = per_place.groupBy(USER).agg(F.map_from_entries(F.collect_list(F.struct(place, "_n"))).alias("_m"))
    places = orders.where(F.col(place).isNotNull()).select(place).distinct()
    blocks = places.select(F.ceil(F.count(F.lit(1)) / VOCABULARY_BLOCK)).scalar()
    vocabulary = (places.groupBy(F.pmod(F.xxhash64(place), blocks).alias("_block"))
                  .agg(F.collect_list(place).alias("_places")))
    users = orders.select(USER).distinct().join(maps, USER, "left")
    # Without any place there is no block either; a null row count of blocks expands to nothing.
    numbers = F.when(blocks > 0, F.sequence(F.lit(0).cast("long"), blocks - 1))
    counts = users.select(USER, "_m", F.explode(numbers).alias("_block")).join(vocabulary, "_block")
    return (counts.select(USER, F.explode("_places").alias(place), "_m")
            .select(USER, place, F.coalesce(F.try_element_at("_m", F.col(place)), F.lit(0))
                    .cast("long").alias("orders")))


def place_vectors(orders: DataFrame, place: str) -> DataFrame:
    """place_histogram as one sparse vector per user, in a column named after the place.

    Entry i counts the orders at the i-th place of the sorted vocabulary. Only
    places that a user has are stored, so the vocabulary may have any size.
    """
    codes = fit_label_codes(orders, place)
    per_place = orders.groupBy(USER, place).agg(F.count(F.lit(1)).alias("_n"))
    entry = F.when(F.col(place).isNotNull(), F.struct(place, "_n"))
    entries = (apply_label_codes(per_place, codes, place).groupBy(USER)
               .agg(F.array_sort(F.collect_list(entry)).alias("_e")))
    return entries.select(USER, sparse_vector(codes.count(), F.col("_e")[place], F.col("_e._n"), place))


def order_country_histogram(orders: DataFrame) -> DataFrame:
    return place_histogram(orders, "country")


def order_continent_histogram(orders: DataFrame) -> DataFrame:
    return place_histogram(orders, "continent")


def order_time_columns(types=(0, 1)) -> list[Column]:
    return [stat for t in types
            for stat in summary_stats(F.when(F.col(OTYPE) == t, F.col(OTIME)), f"type{t}_time", TIME_STATS)]


def order_time_stats_by_type(orders: DataFrame, types=(0, 1)) -> DataFrame:
    """Statistics of order times for each order type separately."""
    return orders.groupBy(USER).agg(*order_time_columns(types))


def _order_key() -> Column:
    return F.when(F.col(OTIME).isNotNull(), F.struct(OTIME, OID, OTYPE))


def _order_columns(order: Column, edge: str) -> list[Column]:
    return [order.getField(field).alias(f"{edge}_{name}") for field, name in ((OID, "id"), (OTIME, "time"), (OTYPE, "type"))]


def last_order_columns() -> list[Column]:
    return _order_columns(F.max(_order_key()), "last")


def first_order_columns() -> list[Column]:
    return _order_columns(F.min(_order_key()), "first")


def last_order(orders: DataFrame) -> DataFrame:
    """Id, time and type of the latest order (highest time, then highest id)."""
    return orders.groupBy(USER).agg(*last_order_columns())


def first_order(orders: DataFrame) -> DataFrame:
    """Id, time and type of the earliest order (lowest time, then lowest id)."""
    return orders.groupBy(USER).agg(*first_order_columns())


def recent_order_stats(orders: DataFrame, windows=(2, 3, 4)) -> DataFrame:
    """Time statistics, order count and premium count over the user's w latest orders."""
    sel = F.col(OTIME).isNotNull()
    win = Window.partitionBy(USER).orderBy(sel.desc(), F.col(OTIME).desc(), F.col(OID).desc())
    ranked = (orders.select(USER, OID, OTIME, OTYPE, sel.alias("_sel"))
              .withColumn("_rn", F.row_number().over(win)).where(F.col("_rn") <= max(windows)))
    aggs = []
    for w in windows:
        inw = F.col("_sel") & (F.col("_rn") <= w)
        aggs += summary_stats(F.when(inw, F.col(OTIME)), f"last{w}_time", TIME_STATS)
        aggs.append(F.count(F.when(inw, F.lit(1))).alias(f"last{w}_count"))
        aggs.append(F.count(F.when(inw & _premium(), F.lit(1))).alias(f"last{w}_premium"))
    return ranked.groupBy(USER).agg(*aggs)


def last_order_date_parts(orders: DataFrame) -> DataFrame:
    """UTC year, month and day of the latest order."""
    agg = orders.groupBy(USER).agg(F.max(OTIME).alias("_t"))
    return agg.select(USER, *date_parts(F.col("_t")))


def premium_date_columns() -> list[Column]:
    t = F.when(_premium(), F.col(OTIME))
    return date_parts(F.max(t), "last_") + date_parts(F.min(t), "first_")


def premium_order_date_parts(orders: DataFrame) -> DataFrame:
    """UTC year, month and day of the latest and of the earliest premium order."""
    return orders.groupBy(USER).agg(*premium_date_columns())


def comment_rating_totals(reviews: DataFrame) -> DataFrame:
    """Sum (0 when all NULL) and count of non-null ratings per reviewing user."""
    return reviews.groupBy(USER).agg(F.coalesce(F.sum("rating"), F.lit(0.0)).alias("rating_sum"),
                                     F.count("rating").alias("rating_count"))


def comment_without_order(reviews: DataFrame, orders: DataFrame) -> DataFrame:
    """Flag reviewing users that have no order at all, matching on user id only.

    Both inputs are reduced to (user, source) and grouped once, so the check is
    a single aggregation instead of a distinct plus an anti join.
    """
    tagged = (reviews.select(USER, F.lit(True).alias("_r"), F.lit(False).alias("_o"))
              .unionByName(orders.select(USER, F.lit(False).alias("_r"), F.lit(True).alias("_o"))))
    agg = tagged.groupBy(USER).agg(F.max("_r").alias("_r"), F.max("_o").alias("_o"))
    return agg.where(F.col("_r")).select(USER, (~F.col("_o")).alias("no_order"))


ORDER_TYPE_MIX_SQL = """
SELECT userid, count(*) AS order_count, count(CASE WHEN orderType = 1 THEN 1 END) AS premium_count,
       count(*) - count(CASE WHEN orderType = 1 THEN 1 END) AS plain_count,
       count(CASE WHEN orderType = 1 THEN 1 END) / count(*) AS premium_share,
       (count(*) - count(CASE WHEN orderType = 1 THEN 1 END)) / count(*) AS plain_share
FROM order_log GROUP BY userid
"""

ORDER_PLACE_COUNTS_SQL = """
SELECT userid, count(city) AS city_count, count(country) AS country_count, count(continent) AS continent_count
FROM order_log GROUP BY userid
"""

PREMIUM_PLACE_COUNTS_SQL = """
SELECT userid,
  CAST(sum(CASE WHEN orderType = 1 THEN CAST(city IS NOT NULL AS INTEGER) END) AS BIGINT) AS city_count,
  CAST(sum(CASE WHEN orderType = 1 THEN CAST(country IS NOT NULL AS INTEGER) END) AS BIGINT) AS country_count,
  CAST(sum(CASE WHEN orderType = 1 THEN CAST(continent IS NOT NULL AS INTEGER) END) AS BIGINT) AS continent_count
FROM order_log GROUP BY userid
"""


def _histogram_sql(place: str) -> str:
    return f"""
WITH u AS (SELECT DISTINCT userid FROM order_log),
p AS (SELECT DISTINCT {place} FROM order_log WHERE {place} IS NOT NULL),
c AS (SELECT userid, {place}, count(*) AS n FROM order_log WHERE {place} IS NOT NULL GROUP BY ALL)
SELECT u.userid, p.{place}, coalesce(c.n, 0) AS orders
FROM u CROSS JOIN p LEFT JOIN c ON c.userid = u.userid AND c.{place} = p.{place}
"""


ORDER_COUNTRY_HISTOGRAM_SQL = _histogram_sql("country")
ORDER_CONTINENT_HISTOGRAM_SQL = _histogram_sql("continent")

ORDER_TIME_STATS_BY_TYPE_SQL = f"""
SELECT userid,
  {_stats_sql('CASE WHEN orderType = 0 THEN CAST(orderTime AS DOUBLE) END', 'type0_time', TIME_STATS)},
  {_stats_sql('CASE WHEN orderType = 1 THEN CAST(orderTime AS DOUBLE) END', 'type1_time', TIME_STATS)}
FROM order_log GROUP BY userid
"""

LAST_ORDER_SQL = """
WITH o AS (SELECT userid, orderid, orderTime, orderType,
                  row_number() OVER (PARTITION BY userid ORDER BY orderTime DESC, orderid DESC) AS rn
           FROM order_log WHERE orderTime IS NOT NULL)
SELECT u.userid, o.orderid AS last_id, o.orderTime AS last_time, o.orderType AS last_type
FROM (SELECT DISTINCT userid FROM order_log) u LEFT JOIN o ON o.userid = u.userid AND o.rn = 1
"""

FIRST_ORDER_SQL = """
WITH o AS (SELECT userid, orderid, orderTime, orderType,
                  row_number() OVER (PARTITION BY userid ORDER BY orderTime ASC, orderid ASC) AS rn
           FROM order_log WHERE orderTime IS NOT NULL)
SELECT u.userid, o.orderid AS first_id, o.orderTime AS first_time, o.orderType AS first_type
FROM (SELECT DISTINCT userid FROM order_log) u LEFT JOIN o ON o.userid = u.userid AND o.rn = 1
"""

RECENT_ORDER_STATS_SQL = """
WITH o AS (SELECT userid, orderTime, orderType,
                  row_number() OVER (PARTITION BY userid ORDER BY orderTime DESC, orderid DESC) AS rn
           FROM order_log WHERE orderTime IS NOT NULL)
SELECT u.userid, """ + ", ".join(
    _stats_sql(f"CASE WHEN rn <= {w} THEN CAST(orderTime AS DOUBLE) END", f"last{w}_time", TIME_STATS)
    + f", count(CASE WHEN rn <= {w} THEN 1 END) AS last{w}_count"
    + f", count(CASE WHEN rn <= {w} AND orderType = 1 THEN 1 END) AS last{w}_premium"
    for w in (2, 3, 4)) + """
FROM (SELECT DISTINCT userid FROM order_log) u LEFT JOIN o USING (userid) GROUP BY u.userid
"""

LAST_ORDER_DATE_PARTS_SQL = """
WITH m AS (SELECT userid, CAST(to_timestamp(max(orderTime)) AS DATE) AS d FROM order_log GROUP BY userid)
SELECT userid, CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month,
       CAST(day(d) AS INTEGER) AS day FROM m
"""

PREMIUM_ORDER_DATE_PARTS_SQL = """
WITH m AS (SELECT userid,
                  CAST(to_timestamp(max(CASE WHEN orderType = 1 THEN orderTime END)) AS DATE) AS l,
                  CAST(to_timestamp(min(CASE WHEN orderType = 1 THEN orderTime END)) AS DATE) AS f
           FROM order_log GROUP BY userid)
SELECT userid, CAST(year(l) AS INTEGER) AS last_year, CAST(month(l) AS INTEGER) AS last_month,
       CAST(day(l) AS INTEGER) AS last_day, CAST(year(f) AS INTEGER) AS first_year,
       CAST(month(f) AS INTEGER) AS first_month, CAST(day(f) AS INTEGER) AS first_day FROM m
"""

COMMENT_RATING_TOTALS_SQL = """
SELECT userid, coalesce(sum(rating), 0.0) AS rating_sum, count(rating) AS rating_count
FROM user_reviews GROUP BY userid
"""

COMMENT_WITHOUT_ORDER_SQL = """
SELECT r.userid, NOT EXISTS (SELECT 1 FROM order_log o WHERE o.userid = r.userid) AS no_order
FROM (SELECT DISTINCT userid FROM user_reviews) r
"""
