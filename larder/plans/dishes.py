"""How dishes sell: which ones are ordered together, and what a change of price does to them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.timefmt import parse_ts
from larder.plans.analytics import MENU_PRICE_CHANGES_SQL, closed_states, menu_price_changes
from larder.plans.sql_common import ORDER_STATES_CTE
from larder.sources.tables import load_sources


def pairs_in_orders(closed: DataFrame) -> DataFrame:
    """Pairs of products that share an order of a restaurant, with their lift over chance.

    An order holds each product once. Pairs arise within single orders only and are counted
    before the shuffle, so a restaurant of any size sends one row per pair and task.
    """
    orders = closed.where("restaurant_id is not null").select(
        "restaurant_id", F.array_distinct(F.filter(F.transform("order_items", lambda i: i["id"]), lambda i: i.isNotNull())).alias("products"))
    orders = orders.where(F.size("products") > 0)
    single = orders.select("restaurant_id", F.explode("products").alias("product")).groupBy("restaurant_id", "product").agg(F.count(F.lit(1)).alias("orders"))
    total = orders.groupBy("restaurant_id").agg(F.count(F.lit(1)).alias("orders_all"))
    pairs = (orders.select("restaurant_id", "products", F.explode("products").alias("product_a"))
             .select("restaurant_id", "product_a", F.explode(F.filter("products", lambda p: p > F.col("product_a"))).alias("product_b"))
             .groupBy("restaurant_id", "product_a", "product_b").agg(F.count(F.lit(1)).alias("orders_together")))
    lift = F.col("orders_together").cast("double") * F.col("orders_all") / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return (pairs.join(single.toDF("restaurant_id", "product_a", "orders_a"), ["restaurant_id", "product_a"])
            .join(single.toDF("restaurant_id", "product_b", "orders_b"), ["restaurant_id", "product_b"])
            .join(total, "restaurant_id")
            .select("restaurant_id", "product_a", "product_b", "orders_together", "orders_a", "orders_b", lift.alias("lift")))


def dishes_bought_together(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each restaurant, the dishes that customers order together and how much more often than by chance."""
    return pairs_in_orders(closed_states(load_sources(spark, base_dir).order_docs))


def price_effect(changes: DataFrame, closed: DataFrame, days: int = 28) -> DataFrame:
    """Sales of a dish and of the whole menu in the ``days`` before and after each of its price changes.

    Sales meet only the changes of their own restaurant and period: both sides carry the number of
    their period of ``days``, and a change looks at its own period and the two beside it.
    """
    def period(time: Column) -> Column:
        return F.floor(F.unix_date(F.to_date(time)) / days)

    window = F.expr(f"interval {days} days")
    changes = changes.where("old_price is not null and new_price is not null")
    instants = (changes.select("restaurant_id", "changed_at").distinct()
                .withColumn("period", F.explode(F.array(*(period(F.col("changed_at")) + i for i in (-1, 0, 1))))))
    sold = (closed.select("restaurant_id", parse_ts("date_text").alias("ordered_at"), F.explode("order_items").alias("i")).where("i.quantity is not null")
            .select("restaurant_id", "ordered_at", F.col("i.id").alias("product_id"), F.col("i.quantity").alias("quantity"))
            .withColumn("period", period(F.col("ordered_at"))))
    near = sold.join(instants, ["restaurant_id", "period"]).where(
        (F.col("ordered_at") >= F.col("changed_at") - window) & (F.col("ordered_at") < F.col("changed_at") + window))

    def total(after: bool, of: str) -> Column:
        side = F.col("ordered_at") >= F.col("changed_at")
        return F.coalesce(F.sum(F.when(side if after else ~side, F.col("quantity"))), F.lit(0)).alias(of)

    dishes = near.groupBy("restaurant_id", "changed_at", "product_id").agg(total(False, "sold_before"), total(True, "sold_after"))
    menus = dishes.groupBy("restaurant_id", "changed_at").agg(F.sum("sold_before").alias("menu_before"), F.sum("sold_after").alias("menu_after"))
    counts = ["sold_before", "sold_after", "menu_before", "menu_after"]
    rows = (changes.join(dishes, ["restaurant_id", "changed_at", "product_id"], "left").join(menus, ["restaurant_id", "changed_at"], "left")
            .na.fill(0, counts))
    share = F.try_divide(F.try_divide("sold_after", "menu_after"), F.try_divide("sold_before", "menu_before")) - 1
    return rows.select("restaurant_id", "product_id", "changed_at", "old_price", "new_price", *counts, share.alias("share_change"))


def menu_price_effect(spark: SparkSession, base_dir: str, days: int = 28) -> DataFrame:
    """For each change of a dish's menu price, how its sales moved against the rest of the restaurant's menu."""
    return price_effect(menu_price_changes(spark, base_dir), closed_states(load_sources(spark, base_dir).order_docs), days)


# ---------------------------------------------------------------- the same results in DuckDB SQL, for tests

DISHES_BOUGHT_TOGETHER_SQL = "WITH " + ORDER_STATES_CTE + """,
b AS (SELECT DISTINCT restaurant_id, order_key, i.id AS product
      FROM (SELECT restaurant_id, order_key, unnest(order_items) AS i FROM order_states WHERE final_status = 'CLOSED' AND restaurant_id IS NOT NULL)
      WHERE i.id IS NOT NULL),
n AS (SELECT restaurant_id, count(DISTINCT order_key) AS n FROM b GROUP BY ALL),
s AS (SELECT restaurant_id, product, count(*) AS c FROM b GROUP BY ALL),
p AS (SELECT x.restaurant_id, x.product AS product_a, y.product AS product_b, count(*) AS c
      FROM b x JOIN b y ON x.order_key = y.order_key AND x.product < y.product GROUP BY ALL)
SELECT p.restaurant_id, product_a, product_b, CAST(p.c AS BIGINT) AS orders_together, CAST(sa.c AS BIGINT) AS orders_a,
       CAST(sb.c AS BIGINT) AS orders_b, CAST(p.c AS DOUBLE) * n / (CAST(sa.c AS DOUBLE) * sb.c) AS lift
FROM p JOIN s sa ON sa.restaurant_id = p.restaurant_id AND sa.product = product_a
JOIN s sb ON sb.restaurant_id = p.restaurant_id AND sb.product = product_b JOIN n ON n.restaurant_id = p.restaurant_id
"""

MENU_PRICE_EFFECT_SQL = "WITH c AS (" + MENU_PRICE_CHANGES_SQL + ")," + ORDER_STATES_CTE + """,
i AS (SELECT restaurant_id, CAST(date_text AS TIMESTAMP) AS t, i.id AS product_id, i.quantity AS q
      FROM (SELECT restaurant_id, date_text, unnest(order_items) AS i FROM order_states WHERE final_status = 'CLOSED')),
x AS (
  SELECT c.restaurant_id, c.product_id, c.changed_at, c.old_price, c.new_price,
         CAST(coalesce(sum(q) FILTER (WHERE t < changed_at AND i.product_id = c.product_id), 0) AS BIGINT) AS sold_before,
         CAST(coalesce(sum(q) FILTER (WHERE t >= changed_at AND i.product_id = c.product_id), 0) AS BIGINT) AS sold_after,
         CAST(coalesce(sum(q) FILTER (WHERE t < changed_at), 0) AS BIGINT) AS menu_before,
         CAST(coalesce(sum(q) FILTER (WHERE t >= changed_at), 0) AS BIGINT) AS menu_after
  FROM c LEFT JOIN i ON i.restaurant_id = c.restaurant_id AND t >= changed_at - INTERVAL 28 DAY AND t < changed_at + INTERVAL 28 DAY
  WHERE old_price IS NOT NULL AND new_price IS NOT NULL GROUP BY ALL
)
SELECT *, CASE WHEN sold_before > 0 AND menu_before > 0 AND menu_after > 0
          THEN (sold_after / menu_after) / (sold_before / menu_before) - 1 END AS share_change FROM x
"""
