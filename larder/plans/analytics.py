"""Operational analytics over orders, menus and deliveries.

Reports for kitchens, courier operations and finance that read the same order states and
delivery records as the warehouse model. Every report is aggregated map-side first
(partial aggregation), so a restaurant or courier holding a large share of rows costs one
partial row per task in the shuffle, not its raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.functions.keys import version_key
from larder.functions.money import rounded_mean, to_money
from larder.functions.timefmt import minutes_between, month_start, parse_ts, to_second
from larder.operators.asof import asof_join
from larder.operators.latest import first_by_key, latest_by_key
from larder.operators.scd2 import scd2_intervals
from larder.plans import model as m
from larder.plans.cdm import ledger_from_sources
from larder.plans.sql_common import (LEDGER_BASE_CTE, ORDER_STATES_CTE, ORDER_SUM_EXPR,
                                     RESTAURANTS_CTE, TS_REGEX)
from larder.sources.tables import load_sources


def latest_deliveries(delivery_feed: DataFrame) -> DataFrame:
    """One record per delivery id: its latest pull."""
    return latest_by_key(delivery_feed, ["delivery_id"], ["pulled_at"])


def closed_states(order_docs: DataFrame) -> DataFrame:
    return m.order_states(order_docs).where(F.col("final_status") == m.CLOSED)


def _year_month(ts: str):
    return [F.year(ts).alias("year"), F.month(ts).alias("month")]


# --------------------------------------------------------------------------- couriers

def courier_rating_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per courier and month of the order, how many deliveries got each rating 1-5."""
    d = (latest_deliveries(load_sources(spark, base_dir).delivery_feed)
         .withColumn("ots", parse_ts("order_ts"))
         .where(F.col("rate").between(1, 5) & F.col("ots").isNotNull()))
    counts = [F.sum(F.when(F.col("rate") == k, 1).otherwise(0)).cast("bigint").alias(f"r{k}") for k in range(1, 6)]
    g = d.groupBy("courier_id", *_year_month("ots")).agg(
        *counts, F.count(F.lit(1)).alias("total"), F.sum(F.col("rate").cast("bigint")).alias("rate_sum"))
    return g.select("courier_id", "year", "month", "r1", "r2", "r3", "r4", "r5", "total",
                    rounded_mean(F.col("rate_sum"), F.col("total")).alias("mean_rate"))


def courier_monthly_ranking(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top ten couriers of each month by total reward in the monthly ledger."""
    ledger = ledger_from_sources(load_sources(spark, base_dir), "month")
    w = Window.partitionBy("settlement_year", "settlement_month").orderBy(
        F.col("courier_reward_sum").desc(), F.col("courier_id").asc())
    return (ledger.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= 10)
            .select("settlement_year", "settlement_month", "rank", "courier_id", "courier_name",
                    "courier_reward_sum", "orders_count"))


def courier_delivery_times(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per courier and month of the order: deliveries, mean and longest minutes from order
    to doorstep, and how many took over an hour."""
    d = (latest_deliveries(load_sources(spark, base_dir).delivery_feed)
         .withColumn("ots", parse_ts("order_ts")).withColumn("dts", parse_ts("delivery_ts"))
         .where(F.col("ots").isNotNull() & F.col("dts").isNotNull())
         .withColumn("minutes", minutes_between(F.col("ots"), F.col("dts"))))
    return d.groupBy("courier_id", *_year_month("ots")).agg(
        F.count(F.lit(1)).alias("deliveries"), F.avg("minutes").alias("avg_minutes"),
        F.max("minutes").alias("max_minutes"),
        F.sum(F.when(F.col("minutes") > 60, 1).otherwise(0)).cast("bigint").alias("over_60"))


def _closed_deliveries(src) -> DataFrame:
    """Latest record per delivery whose order's state is CLOSED, with the order state."""
    states = closed_states(src.order_docs).select(
        F.col("order_key").alias("order_id"), "restaurant_id", "order_items", "date_text")
    return latest_deliveries(src.delivery_feed).join(states, "order_id", "inner")


def cross_month_deliveries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deliveries made in a later month than their order (booked to the order's month)."""
    d = _closed_deliveries(load_sources(spark, base_dir))
    d = (d.withColumn("order_month", month_start(parse_ts("date_text")))
         .withColumn("delivery_month", month_start(parse_ts("delivery_ts"))))
    return (d.where(F.col("delivery_month") > F.col("order_month"))
            .select("delivery_id", "order_id", "courier_id", "order_month", "delivery_month"))


def delivery_sum_mismatch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deliveries whose API order sum differs from the sum of the order's items."""
    d = _closed_deliveries(load_sources(spark, base_dir)).withColumn(
        "order_sum", to_money(m.order_sum(F.col("order_items"))))
    return (d.where(F.col("sum").isNull() | (F.col("sum") != F.col("order_sum")))
            .select("delivery_id", "order_id", F.col("sum").alias("api_sum"), "order_sum",
                    (F.col("sum") - F.col("order_sum")).cast("decimal(15,2)").alias("difference")))


# --------------------------------------------------------------------------- orders

def hourly_order_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """CLOSED orders per restaurant and hour of day, with each hour's share."""
    s = closed_states(load_sources(spark, base_dir).order_docs)
    g = s.groupBy("restaurant_id", F.hour(parse_ts("date_text")).alias("hour")).agg(
        F.count(F.lit(1)).alias("orders"))
    total = F.sum("orders").over(Window.partitionBy("restaurant_id"))
    return g.withColumn("share", F.col("orders").cast("double") / total)


def restaurant_repeat_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per restaurant and month: distinct customers, those ordering twice or more, orders."""
    s = closed_states(load_sources(spark, base_dir).order_docs).withColumn("ts", parse_ts("date_text"))
    per_user = s.groupBy("restaurant_id", *_year_month("ts"), "user_id").agg(F.count(F.lit(1)).alias("n"))
    return per_user.groupBy("restaurant_id", "year", "month").agg(
        F.count("user_id").alias("customers"),
        F.sum(F.when(F.col("user_id").isNotNull() & (F.col("n") >= 2), 1).otherwise(0)).cast("bigint")
        .alias("repeat_customers"),
        F.sum("n").cast("bigint").alias("orders"))


def order_status_timeline(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each order's lifecycle: first OPEN version, first finished version, versions seen."""
    v = m.order_versions(load_sources(spark, base_dir).order_docs)
    finished = F.col("final_status").isin(*m.FINISHED)
    g = v.groupBy(F.col("order_key").alias("order_id")).agg(
        F.min(F.when(F.col("final_status") == "OPEN", F.col("update_ts"))).alias("opened_at"),
        F.min(F.when(finished, F.col("update_ts"))).alias("finished_at"),
        F.max_by(F.struct("final_status", "date_text"), "update_ts").alias("state"),
        F.count_distinct("update_ts").cast("int").alias("versions"))
    start = to_second(parse_ts(F.col("state.date_text")))
    minutes = F.floor((F.unix_seconds(F.col("finished_at").cast("timestamp"))
                       - F.unix_seconds(start.cast("timestamp"))) / 60).cast("bigint")
    return g.select("order_id", "opened_at", "finished_at", F.col("state.final_status").alias("final_status"),
                    "versions", minutes.alias("minutes_to_finish"))


def restaurant_monthly_status_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders per restaurant and month by final status, with the cancellation rate."""
    s = m.order_states(load_sources(spark, base_dir).order_docs).withColumn("ts", parse_ts("date_text"))

    def n(status):
        return F.sum(F.when(F.col("final_status") == status, 1).otherwise(0)).cast("bigint").alias(status.lower())

    g = s.groupBy("restaurant_id", *_year_month("ts")).agg(n("CLOSED"), n("CANCELLED"), n("OPEN"))
    done = F.col("closed") + F.col("cancelled")
    return g.withColumn("cancel_rate", F.when(done > 0, F.col("cancelled").cast("double") / done))


def user_order_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per customer: CLOSED orders, total spent, first and last order date."""
    s = (closed_states(load_sources(spark, base_dir).order_docs)
         .withColumn("day", F.to_date(parse_ts("date_text")))
         .withColumn("osum", m.order_sum(F.col("order_items"))))
    return s.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("osum").cast("decimal(18,2)").alias("total_spent"),
        F.min("day").alias("first_order_date"), F.max("day").alias("last_order_date"))


def user_cohort_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """Of the users whose first CLOSED order fell in a month, how many order k months later."""
    s = closed_states(load_sources(spark, base_dir).order_docs).where(F.col("user_id").isNotNull())
    active = s.select("user_id", month_start(parse_ts("date_text")).alias("month")).distinct()
    cohorts = active.withColumn("cohort_month", F.min("month").over(Window.partitionBy("user_id")))
    since = F.months_between("month", "cohort_month").cast("int")
    g = cohorts.groupBy("cohort_month", since.alias("months_since")).agg(F.count(F.lit(1)).alias("active_users"))
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_users"))).over(Window.partitionBy("cohort_month"))
    return g.withColumn("cohort_size", size)


def top_products_by_restaurant_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five best-selling products per restaurant and month by quantity."""
    s = closed_states(load_sources(spark, base_dir).order_docs)
    items = (s.select("restaurant_id", *_year_month(parse_ts("date_text")), F.explode("order_items").alias("i"))
             .where(F.col("i.quantity").isNotNull() & F.col("i.id").isNotNull()))
    q = items.groupBy("restaurant_id", "year", "month", F.col("i.id").alias("product_id")).agg(
        F.sum(F.col("i.quantity").cast("bigint")).alias("quantity"))
    w = Window.partitionBy("restaurant_id", "year", "month").orderBy(F.col("quantity").desc(), F.col("product_id").asc())
    return (q.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= 5)
            .select("restaurant_id", "year", "month", "rank", "product_id", "quantity"))


# --------------------------------------------------------------------------- menus

def menu_price_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every change of a product's menu price between consecutive listing versions."""
    listings = m.menu_listings(load_sources(spark, base_dir).restaurant_docs)
    w = Window.partitionBy("restaurant_id", "product_id").orderBy("active_from")
    x = (listings.withColumn("old_price", F.lag("product_price").over(w))
         .withColumn("n", F.row_number().over(w)))
    return (x.where((F.col("n") > 1) & ~F.col("old_price").eqNullSafe(F.col("product_price")))
            .select("restaurant_id", "product_id", F.col("active_from").alias("changed_at"), "old_price",
                    F.col("product_price").alias("new_price")))


def order_price_vs_menu(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order lines charged a different price from the menu valid at the order time."""
    src = load_sources(spark, base_dir)
    s = closed_states(src.order_docs).withColumn("ots", parse_ts("date_text"))
    items = s.select(F.col("order_key").alias("order_id"), "restaurant_id", "ots",
                     F.explode("order_items").alias("i")).select(
        "order_id", "restaurant_id", "ots", F.col("i.id").alias("product_id"), F.col("i.price").alias("charged_price"))
    versions = m.dm_restaurants(src.restaurant_docs).select(
        F.col("restaurant_id").alias("__rid"), F.col("active_from").alias("version_from"),
        F.col("active_to").alias("__to"))
    resolved = asof_join(items, versions, [("restaurant_id", "__rid")], "ots", "earliest",
                         active_from="version_from", active_to="__to")
    menu = m.menu_listings(src.restaurant_docs).select(
        F.col("restaurant_id").alias("__mrid"), F.col("active_from").alias("__mfrom"),
        F.col("product_id").alias("__mpid"), F.col("product_price").alias("menu_price"))
    j = resolved.join(menu, (resolved["restaurant_id"] == menu["__mrid"]) & (resolved["version_from"] == menu["__mfrom"])
                      & (resolved["product_id"] == menu["__mpid"]), "inner")
    return (j.where(~F.col("charged_price").eqNullSafe(F.col("menu_price")))
            .select("order_id", "product_id", "charged_price", "menu_price").distinct())


def order_restaurant_as_of(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each finished order joined to the restaurant version valid at its last update,
    falling back to the earliest version for orders older than every version."""
    src = load_sources(spark, base_dir)
    s = (m.order_states(src.order_docs).where(F.col("final_status").isin(*m.FINISHED))
         .join(src.restaurant_docs.select(F.col("_id").alias("restaurant_id")), "restaurant_id", "left_semi"))
    r = m.resolve_restaurant_version(s, m.dm_restaurants(src.restaurant_docs), "earliest")
    return r.select("order_key", "restaurant_id", F.col("restaurant_active_from").alias("active_from"),
                    "restaurant_name")


# Instant of the default menu snapshot: about the middle of the restaurants' history.
DEFAULT_MENU_INSTANT = "2023-01-01 00:00:00"


def restaurant_menu_as_of(spark: SparkSession, base_dir: str, at: str = DEFAULT_MENU_INSTANT) -> DataFrame:
    """The menu every restaurant offered at instant ``at``: the items of the restaurant
    version valid then (``active_from <= at < active_to``), with their names and prices.

    Unlike the product dimension, which keeps a dropped product open, this lists only what
    the valid version's menu holds. Restaurants whose first version is later than ``at``
    did not exist yet and are absent. The version window and the per-menu de-duplication
    both partition by restaurant, so the plan shuffles once.
    """
    t = F.lit(at).cast("timestamp")
    versions = scd2_intervals(m.restaurant_versions(load_sources(spark, base_dir).restaurant_docs), ["restaurant_id"])
    valid = versions.where((F.col("active_from") <= t) & (t < F.col("active_to")))
    items = valid.select("restaurant_id", "restaurant_name", F.col("active_from").alias("menu_active_from"),
                         F.posexplode("menu").alias("pos", "item"))
    listed = items.select("restaurant_id", "restaurant_name", "menu_active_from", "pos",
                          F.col("item._id").alias("product_id"), F.col("item.name").alias("product_name"),
                          F.col("item.price").alias("product_price"))
    return first_by_key(listed, ["restaurant_id", "product_id"], [F.col("pos").asc()]).drop("pos")


def assign_surrogate_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """A stable surrogate id per restaurant version, computed from the version alone."""
    v = m.dm_restaurants(load_sources(spark, base_dir).restaurant_docs)
    return v.select("restaurant_id", "active_from", version_key("restaurant_id", "active_from").alias("id"))


# ---------------------------------------------------------------- the same results in DuckDB SQL, for tests

_LATEST_DELIVERIES = """
latest_deliveries AS (
  SELECT * FROM delivery_feed QUALIFY row_number() OVER (PARTITION BY delivery_id ORDER BY pulled_at DESC) = 1
)"""

def _parse_sql(c: str) -> str:
    """SQL for strictly parsing a text timestamp column, null when malformed."""
    return "(CASE WHEN regexp_full_match(" + c + ", '" + TS_REGEX + "') THEN TRY_CAST(" + c + " AS TIMESTAMP) END)"

COURIER_RATING_DISTRIBUTION_SQL = "WITH " + _LATEST_DELIVERIES + """,
d AS (SELECT courier_id, rate, """ + _parse_sql("order_ts") + """ AS ots FROM latest_deliveries)
SELECT courier_id, CAST(year(ots) AS INTEGER) AS year, CAST(month(ots) AS INTEGER) AS month,
       CAST(count(*) FILTER (WHERE rate = 1) AS BIGINT) AS r1, CAST(count(*) FILTER (WHERE rate = 2) AS BIGINT) AS r2,
       CAST(count(*) FILTER (WHERE rate = 3) AS BIGINT) AS r3, CAST(count(*) FILTER (WHERE rate = 4) AS BIGINT) AS r4,
       CAST(count(*) FILTER (WHERE rate = 5) AS BIGINT) AS r5, CAST(count(*) AS BIGINT) AS total,
       CAST(CAST((sum(rate) * 200 + count(*)) // (2 * count(*)) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(3,2)) AS mean_rate
FROM d WHERE rate BETWEEN 1 AND 5 AND ots IS NOT NULL
GROUP BY courier_id, year(ots), month(ots)
"""

COURIER_MONTHLY_RANKING_SQL = "WITH " + LEDGER_BASE_CTE + """,
t AS (
  SELECT courier_id, year(order_ts) AS y, month(order_ts) AS m, count(*) AS n, sum(order_sum) AS total,
         sum(rate) AS rs, sum(tip_sum) AS tips
  FROM fct_order_delivery GROUP BY ALL
),
l AS (
  SELECT t.courier_id, c.courier_name, CAST(y AS SMALLINT) AS settlement_year, CAST(m AS SMALLINT) AS settlement_month,
         CAST(n AS BIGINT) AS orders_count,
         CAST(greatest(total * CASE WHEN rs * 10 >= n * 49 THEN 0.10 WHEN rs * 2 >= n * 9 THEN 0.08
                                    WHEN rs >= n * 4 THEN 0.07 ELSE 0.05 END,
                       CASE WHEN rs * 10 >= n * 49 THEN 200 WHEN rs * 2 >= n * 9 THEN 175
                            WHEN rs >= n * 4 THEN 150 ELSE 100 END) + tips * 0.95 AS DECIMAL(14,2)) AS courier_reward_sum
  FROM t JOIN dm_couriers c USING (courier_id)
)
SELECT settlement_year, settlement_month,
       CAST(row_number() OVER (PARTITION BY settlement_year, settlement_month
                               ORDER BY courier_reward_sum DESC, courier_id) AS INTEGER) AS rank,
       courier_id, courier_name, courier_reward_sum, orders_count
FROM l QUALIFY rank <= 10
"""

COURIER_DELIVERY_TIMES_SQL = "WITH " + _LATEST_DELIVERIES + """,
d AS (SELECT courier_id, """ + _parse_sql("order_ts") + " AS ots, " + _parse_sql("delivery_ts") + """ AS dts
      FROM latest_deliveries),
x AS (SELECT courier_id, ots, (epoch_us(dts) - epoch_us(ots)) / 60000000.0 AS minutes FROM d
      WHERE ots IS NOT NULL AND dts IS NOT NULL)
SELECT courier_id, CAST(year(ots) AS INTEGER) AS year, CAST(month(ots) AS INTEGER) AS month,
       CAST(count(*) AS BIGINT) AS deliveries, avg(minutes) AS avg_minutes, max(minutes) AS max_minutes,
       CAST(count(*) FILTER (WHERE minutes > 60) AS BIGINT) AS over_60
FROM x GROUP BY courier_id, year(ots), month(ots)
"""

_CLOSED_DELIVERIES = "WITH " + ORDER_STATES_CTE + "," + _LATEST_DELIVERIES + """,
cd AS (
  SELECT d.*, s.date_text, s.order_items, s.restaurant_id
  FROM latest_deliveries d JOIN order_states s ON s.order_key = d.order_id
  WHERE s.final_status = 'CLOSED'
)"""

CROSS_MONTH_DELIVERIES_SQL = _CLOSED_DELIVERIES + """
SELECT delivery_id, order_id, courier_id,
       CAST(date_trunc('month', CAST(date_text AS TIMESTAMP)) AS DATE) AS order_month,
       CAST(date_trunc('month', """ + _parse_sql("delivery_ts") + """) AS DATE) AS delivery_month
FROM cd WHERE delivery_month > order_month
"""

DELIVERY_SUM_MISMATCH_SQL = _CLOSED_DELIVERIES + """,
x AS (SELECT delivery_id, order_id, sum AS api_sum, """ + ORDER_SUM_EXPR + """ AS order_sum FROM cd)
SELECT delivery_id, order_id, api_sum, order_sum, CAST(api_sum - order_sum AS DECIMAL(15,2)) AS difference
FROM x WHERE api_sum IS NULL OR api_sum <> order_sum
"""

HOURLY_ORDER_PROFILE_SQL = "WITH " + ORDER_STATES_CTE + """,
g AS (SELECT restaurant_id, CAST(hour(CAST(date_text AS TIMESTAMP)) AS INTEGER) AS hour, CAST(count(*) AS BIGINT) AS orders
      FROM order_states WHERE final_status = 'CLOSED' GROUP BY ALL)
SELECT restaurant_id, hour, orders, orders / sum(orders) OVER (PARTITION BY restaurant_id) AS share FROM g
"""

RESTAURANT_REPEAT_CUSTOMERS_SQL = "WITH " + ORDER_STATES_CTE + """,
c AS (SELECT restaurant_id, year(CAST(date_text AS TIMESTAMP)) AS y, month(CAST(date_text AS TIMESTAMP)) AS m,
             user_id FROM order_states WHERE final_status = 'CLOSED')
SELECT restaurant_id, CAST(y AS INTEGER) AS year, CAST(m AS INTEGER) AS month,
       CAST(count(DISTINCT user_id) AS BIGINT) AS customers,
       CAST((SELECT count(*) FROM (SELECT c2.user_id FROM c c2
             WHERE c2.restaurant_id = c.restaurant_id AND c2.y = c.y AND c2.m = c.m AND c2.user_id IS NOT NULL
             GROUP BY c2.user_id HAVING count(*) >= 2)) AS BIGINT) AS repeat_customers,
       CAST(count(*) AS BIGINT) AS orders
FROM c GROUP BY restaurant_id, y, m
"""

ORDER_STATUS_TIMELINE_SQL = """
WITH v AS (SELECT _id, CAST(update_ts AS TIMESTAMP) AS u, final_status, date FROM order_docs),
state AS (SELECT _id, final_status, date FROM v QUALIFY row_number() OVER (PARTITION BY _id ORDER BY u DESC) = 1),
agg AS (SELECT _id, min(u) FILTER (WHERE final_status = 'OPEN') AS opened_at,
               min(u) FILTER (WHERE final_status IN ('CLOSED', 'CANCELLED')) AS finished_at,
               CAST(count(DISTINCT u) AS INTEGER) AS versions
        FROM v GROUP BY _id)
SELECT a._id AS order_id, a.opened_at, a.finished_at, s.final_status, a.versions,
       CAST(floor((epoch(a.finished_at) - epoch(date_trunc('second', CAST(s.date AS TIMESTAMP)))) / 60) AS BIGINT)
         AS minutes_to_finish
FROM agg a JOIN state s USING (_id)
"""

RESTAURANT_MONTHLY_STATUS_MIX_SQL = "WITH " + ORDER_STATES_CTE + """,
g AS (SELECT restaurant_id, CAST(year(CAST(date_text AS TIMESTAMP)) AS INTEGER) AS year,
             CAST(month(CAST(date_text AS TIMESTAMP)) AS INTEGER) AS month,
             CAST(count(*) FILTER (WHERE final_status = 'CLOSED') AS BIGINT) AS closed,
             CAST(count(*) FILTER (WHERE final_status = 'CANCELLED') AS BIGINT) AS cancelled,
             CAST(count(*) FILTER (WHERE final_status = 'OPEN') AS BIGINT) AS open
      FROM order_states GROUP BY ALL)
SELECT *, CASE WHEN closed + cancelled > 0 THEN cancelled / (closed + cancelled) END AS cancel_rate FROM g
"""

USER_ORDER_SUMMARY_SQL = "WITH " + ORDER_STATES_CTE + """
SELECT user_id, CAST(count(*) AS BIGINT) AS orders, CAST(sum(""" + ORDER_SUM_EXPR + """) AS DECIMAL(18,2)) AS total_spent,
       min(CAST(CAST(date_text AS TIMESTAMP) AS DATE)) AS first_order_date,
       max(CAST(CAST(date_text AS TIMESTAMP) AS DATE)) AS last_order_date
FROM order_states WHERE final_status = 'CLOSED' GROUP BY user_id
"""

USER_COHORT_RETENTION_SQL = "WITH " + ORDER_STATES_CTE + """,
um AS (SELECT DISTINCT user_id, CAST(date_trunc('month', CAST(date_text AS TIMESTAMP)) AS DATE) AS month
       FROM order_states WHERE final_status = 'CLOSED' AND user_id IS NOT NULL),
c AS (SELECT user_id, min(month) AS cohort_month FROM um GROUP BY user_id)
SELECT c.cohort_month, CAST(datediff('month', c.cohort_month, um.month) AS INTEGER) AS months_since,
       CAST(count(*) AS BIGINT) AS active_users,
       CAST((SELECT count(*) FROM c c2 WHERE c2.cohort_month = c.cohort_month) AS BIGINT) AS cohort_size
FROM um JOIN c USING (user_id) GROUP BY c.cohort_month, months_since
"""

TOP_PRODUCTS_BY_RESTAURANT_MONTH_SQL = "WITH " + ORDER_STATES_CTE + """,
i AS (SELECT restaurant_id, year(CAST(date_text AS TIMESTAMP)) AS y, month(CAST(date_text AS TIMESTAMP)) AS m,
             unnest(order_items) AS it FROM order_states WHERE final_status = 'CLOSED'),
q AS (SELECT restaurant_id, CAST(y AS INTEGER) AS year, CAST(m AS INTEGER) AS month, it.id AS product_id,
             CAST(sum(it.quantity) AS BIGINT) AS quantity
      FROM i WHERE it.quantity IS NOT NULL AND it.id IS NOT NULL GROUP BY ALL)
SELECT restaurant_id, year, month,
       CAST(row_number() OVER (PARTITION BY restaurant_id, year, month ORDER BY quantity DESC, product_id) AS INTEGER) AS rank,
       product_id, quantity
FROM q QUALIFY rank <= 5
"""

_LISTINGS = RESTAURANTS_CTE + """,
listings AS (
  SELECT restaurant_id, active_from, item._id AS product_id, item.price AS product_price
  FROM (SELECT restaurant_id, active_from, unnest(menu) AS item, unnest(generate_series(1, len(menu))) AS pos
        FROM rest_versions)
  QUALIFY row_number() OVER (PARTITION BY restaurant_id, active_from, item._id ORDER BY pos) = 1
)"""

MENU_PRICE_CHANGES_SQL = "WITH " + _LISTINGS + """,
x AS (SELECT restaurant_id, product_id, active_from AS changed_at,
             lag(product_price) OVER (PARTITION BY restaurant_id, product_id ORDER BY active_from) AS old_price,
             product_price AS new_price,
             row_number() OVER (PARTITION BY restaurant_id, product_id ORDER BY active_from) AS n
      FROM listings)
SELECT restaurant_id, product_id, changed_at, old_price, new_price FROM x
WHERE n > 1 AND old_price IS DISTINCT FROM new_price
"""

ORDER_PRICE_VS_MENU_SQL = "WITH " + ORDER_STATES_CTE + "," + _LISTINGS + """,
items AS (SELECT order_key AS order_id, restaurant_id, CAST(date_text AS TIMESTAMP) AS ots, unnest(order_items) AS it
          FROM order_states WHERE final_status = 'CLOSED'),
pick AS (
  SELECT i.order_id, i.restaurant_id, i.it.id AS product_id, i.it.price AS charged_price,
         coalesce((SELECT max(r.active_from) FROM rest_versions r WHERE r.restaurant_id = i.restaurant_id AND r.active_from <= i.ots),
                  (SELECT min(r.active_from) FROM rest_versions r WHERE r.restaurant_id = i.restaurant_id)) AS version_from
  FROM items i
)
SELECT DISTINCT p.order_id, p.product_id, p.charged_price, l.product_price AS menu_price
FROM pick p JOIN listings l ON l.restaurant_id = p.restaurant_id AND l.active_from = p.version_from
                           AND l.product_id = p.product_id
WHERE p.charged_price IS DISTINCT FROM l.product_price
"""

ORDER_RESTAURANT_AS_OF_SQL = "WITH " + ORDER_STATES_CTE + "," + RESTAURANTS_CTE + """,
o AS (SELECT * FROM order_states WHERE final_status IN ('CLOSED', 'CANCELLED')
        AND restaurant_id IN (SELECT _id FROM restaurant_docs)),
pick AS (
  SELECT o.order_key, o.restaurant_id,
         coalesce((SELECT max(r.active_from) FROM dm_restaurants r WHERE r.restaurant_id = o.restaurant_id AND r.active_from <= o.update_ts),
                  (SELECT min(r.active_from) FROM dm_restaurants r WHERE r.restaurant_id = o.restaurant_id)) AS active_from
  FROM o
)
SELECT p.order_key, p.restaurant_id, p.active_from, r.restaurant_name
FROM pick p JOIN dm_restaurants r ON r.restaurant_id = p.restaurant_id AND r.active_from = p.active_from
"""

RESTAURANT_MENU_AS_OF_SQL = "WITH " + RESTAURANTS_CTE + """,
valid AS (
  SELECT restaurant_id, active_from FROM dm_restaurants
  WHERE active_from <= TIMESTAMP '""" + DEFAULT_MENU_INSTANT + """' AND TIMESTAMP '""" + DEFAULT_MENU_INSTANT + """' < active_to
),
items AS (
  SELECT v.restaurant_id, v.restaurant_name, v.active_from AS menu_active_from, unnest(v.menu) AS item,
         unnest(generate_series(1, len(v.menu))) AS pos
  FROM rest_versions v JOIN valid USING (restaurant_id, active_from)
)
SELECT restaurant_id, restaurant_name, menu_active_from, item._id AS product_id, item.name AS product_name,
       item.price AS product_price
FROM items
QUALIFY row_number() OVER (PARTITION BY restaurant_id, item._id ORDER BY pos) = 1
"""
