"""Dimension and fact jobs of the detail layer, built from the raw sources in one pass."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from larder.plans import model as m
from larder.plans.sql_common import (COURIERS_CTE, DELIVERIES_CTE, LOADED_CTE,
                                     ORDER_DELIVERY_CTE, ORDER_STATES_CTE, ORDER_VERSIONS_CTE,
                                     PRODUCT_SALES_CTE, PRODUCTS_CTE, RESTAURANTS_CTE)
from larder.sources.tables import load_sources


def _loaded(src):
    return m.loaded_orders(m.order_states(src.order_docs), src.user_docs, src.restaurant_docs)


def users_dimension(spark: SparkSession, base_dir: str) -> DataFrame:
    """User dimension: one row per order-system user with the latest name and login."""
    return m.dm_users(load_sources(spark, base_dir).user_docs)


def restaurants_dimension(spark: SparkSession, base_dir: str) -> DataFrame:
    """Restaurant dimension with every document version as a validity interval."""
    return m.dm_restaurants(load_sources(spark, base_dir).restaurant_docs)


def products_dimension(spark: SparkSession, base_dir: str) -> DataFrame:
    """Product dimension with history, each version tied to a restaurant version."""
    return m.dm_products(load_sources(spark, base_dir).restaurant_docs)


def timestamps_dimension(spark: SparkSession, base_dir: str) -> DataFrame:
    """Calendar parts of every finished order's time."""
    return m.dm_timestamps(m.order_states(load_sources(spark, base_dir).order_docs))


def orders_dimension(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order dimension: loaded orders with user, restaurant version and status."""
    src = load_sources(spark, base_dir)
    return m.dm_orders(_loaded(src), m.dm_restaurants(src.restaurant_docs))


def couriers_dimension(spark: SparkSession, base_dir: str) -> DataFrame:
    """Courier dimension: latest pulled name per courier."""
    return m.dm_couriers(load_sources(spark, base_dir).courier_feed)


def deliveries_dimension(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delivery dimension: one valid delivery per loaded order, with a known courier."""
    src = load_sources(spark, base_dir)
    return m.dm_deliveries(src.delivery_feed, _loaded(src), src.courier_feed)


def order_delivery_fact(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delivery fact: one row per delivered CLOSED order with its recomputed sum."""
    src = load_sources(spark, base_dir)
    loaded = _loaded(src)
    return m.fct_order_delivery(loaded, m.order_deliveries(src.delivery_feed, src.courier_feed))


def product_sales_fact(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales fact: one row per CLOSED order and product with its bonus amounts."""
    src = load_sources(spark, base_dir)
    return m.fct_product_sales(_loaded(src), src.restaurant_docs, src.bonus_outbox)


def product_sales_first_line(spark: SparkSession, base_dir: str) -> DataFrame:
    """The sales fact reduced to one product line per order (earliest product version)."""
    src = load_sources(spark, base_dir)
    loaded = _loaded(src)
    sales = m.product_sales_with_orders(loaded, src.restaurant_docs, src.bonus_outbox)
    return m.fct_product_sales_first_line(sales, m.dm_products(src.restaurant_docs))


# ---------------------------------------------------------------- the same results in DuckDB SQL, for tests

USERS_DIMENSION_SQL = """
SELECT _id AS user_id, name AS user_name, login AS user_login FROM user_docs
QUALIFY row_number() OVER (PARTITION BY _id ORDER BY CAST(update_ts AS TIMESTAMP) DESC) = 1
"""

RESTAURANTS_DIMENSION_SQL = "WITH " + RESTAURANTS_CTE + " SELECT * FROM dm_restaurants"

PRODUCTS_DIMENSION_SQL = "WITH " + PRODUCTS_CTE + " SELECT * FROM dm_products"

TIMESTAMPS_DIMENSION_SQL = "WITH " + ORDER_STATES_CTE + """
SELECT order_key AS order_id, order_ts AS ts, CAST(year(order_ts) AS SMALLINT) AS year,
       CAST(month(order_ts) AS SMALLINT) AS month, CAST(day(order_ts) AS SMALLINT) AS day,
       strftime(order_ts, '%H:%M:%S') AS time, CAST(order_ts AS DATE) AS date
FROM order_states WHERE final_status IN ('CLOSED', 'CANCELLED')
"""

ORDERS_DIMENSION_SQL = "WITH " + LOADED_CTE + "," + RESTAURANTS_CTE + "," + ORDER_VERSIONS_CTE + """
SELECT order_key, user_id, restaurant_id, restaurant_active_from, final_status AS order_status FROM order_versions
"""

COURIERS_DIMENSION_SQL = "WITH " + COURIERS_CTE + " SELECT * FROM dm_couriers"

DELIVERIES_DIMENSION_SQL = "WITH " + LOADED_CTE + "," + DELIVERIES_CTE + " SELECT * FROM dm_deliveries"

ORDER_DELIVERY_FACT_SQL = ("WITH " + LOADED_CTE + "," + DELIVERIES_CTE + "," + ORDER_DELIVERY_CTE
                           + " SELECT * FROM fct_order_delivery")

PRODUCT_SALES_FACT_SQL = "WITH " + LOADED_CTE + "," + PRODUCT_SALES_CTE + " SELECT * FROM fct_product_sales"

PRODUCT_SALES_FIRST_LINE_SQL = "WITH " + LOADED_CTE + "," + PRODUCT_SALES_CTE + "," + PRODUCTS_CTE + """,
resolved AS (
  SELECT f.*, p.active_from AS product_from
  FROM fct_product_sales f JOIN loaded o ON o.order_key = f.order_key
  JOIN dm_products p ON p.product_id = f.product_id AND p.restaurant_id = o.restaurant_id
   AND ((p.active_from <= o.update_ts AND o.update_ts < p.active_to)
        OR (p.active_to = TIMESTAMP '2099-12-31 00:00:00' AND NOT EXISTS (
              SELECT 1 FROM dm_products p2
              WHERE p2.product_id = p.product_id AND p2.restaurant_id = p.restaurant_id
                AND p2.active_from <= o.update_ts AND o.update_ts < p2.active_to)))
)
SELECT order_key, product_id, count, price, total_sum, bonus_payment, bonus_grant FROM resolved
QUALIFY row_number() OVER (PARTITION BY order_key ORDER BY product_from, product_id) = 1
"""
