"""Data-quality checks: row rules, unique keys, references, duplicate content, reconciliation.

Parquet tables enforce no constraints, so each rule is a job that returns the offending
rows. Every check is one pass of filters, anti-joins or aggregations; none collects the
data to the driver. The warehouse load runs them before writing the marts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.functions.money import PROCESSING_FEE_RATE, to_money
from larder.functions.payloads import is_malformed, parse_payload
from larder.functions.timefmt import format_ts, parse_ts
from larder.operators.latest import latest_by_key
from larder.plans import model as m
from larder.plans.cdm import settlement_from_sources
from larder.plans.warehouse import append_test_log
from larder.plans.sql_common import LOADED_CTE, PRODUCT_SALES_CTE
from larder.sources.tables import Sources, load_sources

def _rule(df: DataFrame, source: str, obj: str, item, cond, rule: str) -> DataFrame:
    item_col = F.lit(None).cast("string") if item is None else F.col(item)
    return df.where(cond).select(F.lit(source).alias("source"), F.col(obj).alias("object_id"),
                                 item_col.alias("item_id"), F.lit(rule).alias("rule"))


def row_constraint_violations(src: Sources) -> DataFrame:
    """Not-null and range rules on the latest source documents and delivery records."""
    users = latest_by_key(src.user_docs.withColumn("__t", parse_ts("update_ts")), ["_id"], ["__t"])
    rest = latest_by_key(src.restaurant_docs.withColumn("__t", parse_ts("update_ts")), ["_id"], ["__t"])
    orders = latest_by_key(src.order_docs.withColumn("__t", parse_ts("update_ts")), ["_id"], ["__t"])
    deliveries = latest_by_key(src.delivery_feed, ["delivery_id"], ["pulled_at"])
    menu = rest.select("_id", F.explode("menu").alias("i")).select(
        "_id", F.col("i._id").alias("item_id"), F.col("i.price").alias("price"))
    items = orders.select("_id", F.explode("order_items").alias("i")).select(
        "_id", F.col("i.id").alias("item_id"), F.col("i.price").alias("price"), F.col("i.quantity").alias("quantity"))
    parts = [
        _rule(users, "users", "_id", None, F.col("name").isNull(), "user_name_null"),
        _rule(menu, "restaurants", "_id", "item_id", F.col("price").isNull(), "menu_price_null"),
        _rule(menu, "restaurants", "_id", "item_id", F.col("price") < 0, "menu_price_negative"),
        _rule(items, "orders", "_id", "item_id", F.col("price").isNull(), "item_price_null"),
        _rule(items, "orders", "_id", "item_id", F.col("price") < 0, "item_price_negative"),
        _rule(items, "orders", "_id", "item_id", F.col("quantity").isNull() | (F.col("quantity") < 1),
              "item_quantity_bad"),
        _rule(deliveries, "deliveries", "delivery_id", None,
              F.col("rate").isNull() | ~F.col("rate").between(1, 5), "rate_bad"),
        _rule(deliveries, "deliveries", "delivery_id", None, F.col("tip_sum") < 0, "tip_negative"),
        _rule(deliveries, "deliveries", "delivery_id", None, F.col("sum") < 0, "sum_negative"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_row_constraints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows of the latest documents and deliveries that break not-null and range rules."""
    return row_constraint_violations(load_sources(spark, base_dir))


def duplicate_keys(src: Sources) -> DataFrame:
    """Natural-key values occurring in more than one row of each source."""
    def keyed(df, name, parts):
        return df.select(F.lit(name).alias("table_name"), F.concat_ws("|", *parts).alias("key_value"))

    ts = format_ts(F.col("pulled_at"), with_fraction=True)
    keys = [
        keyed(src.bonus_outbox, "bonus_outbox", [F.col("id").cast("string")]),
        keyed(src.bonus_users, "bonus_users", [F.col("id").cast("string")]),
        keyed(src.order_docs, "order_docs", [F.col("_id"), F.col("update_ts")]),
        keyed(src.user_docs, "user_docs", [F.col("_id"), F.col("update_ts")]),
        keyed(src.restaurant_docs, "restaurant_docs", [F.col("_id"), F.col("update_ts")]),
        keyed(src.courier_feed, "courier_feed", [F.col("_id"), ts]),
        keyed(src.delivery_feed, "delivery_feed", [F.col("delivery_id")]),
    ]
    allk = keys[0]
    for k in keys[1:]:
        allk = allk.unionByName(k)
    return (allk.groupBy("table_name", "key_value").agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


def check_unique_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Key values that occur more than once in each source under its natural key."""
    return duplicate_keys(load_sources(spark, base_dir))


def orphan_references(src: Sources) -> DataFrame:
    """References between sources that point to nothing (null references are not checked)."""
    users = src.user_docs.select(F.col("_id").alias("v")).distinct()
    rests = src.restaurant_docs.select(F.col("_id").alias("v")).distinct()
    orders = src.order_docs.select(F.col("_id").alias("v")).distinct()
    couriers = src.courier_feed.select(F.col("_id").alias("v")).distinct()

    def orphans(child, relation, child_id, value, parent):
        c = child.select(F.lit(relation).alias("relation"), F.col(child_id).cast("string").alias("child_id"),
                         F.col(value).alias("v")).where(F.col("v").isNotNull())
        return c.join(parent, "v", "left_anti").select("relation", "child_id", F.col("v").alias("missing_value"))

    od = src.order_docs
    items = od.select("_id", F.col("restaurant.id").alias("restaurant_id"),
                      F.explode("order_items").alias("i")).select("_id", "restaurant_id", F.col("i.id").alias("item_id"))
    menu = m.menu_listings(src.restaurant_docs).select("restaurant_id", F.col("product_id").alias("item_id")).distinct()
    item_orphans = (items.where(F.col("item_id").isNotNull())
                    .join(menu, ["restaurant_id", "item_id"], "left_anti")
                    .select(F.lit("order_item").alias("relation"), F.col("_id").alias("child_id"),
                            F.col("item_id").alias("missing_value")))
    parts = [
        orphans(od.select("_id", F.col("user.id").alias("uid")), "order_user", "_id", "uid", users),
        orphans(od.select("_id", F.col("restaurant.id").alias("rid")), "order_restaurant", "_id", "rid", rests),
        item_orphans,
        orphans(src.delivery_feed, "delivery_order", "delivery_id", "order_id", orders),
        orphans(src.delivery_feed, "delivery_courier", "delivery_id", "courier_id", couriers),
        orphans(src.bonus_users, "account_user", "id", "order_user_id", users),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def check_foreign_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """References between sources that point to nothing."""
    return orphan_references(load_sources(spark, base_dir))


def repeated_content(df: DataFrame, table_name: str, content: list[str]) -> DataFrame:
    """Rows whose content repeats that of a smaller id: (table_name, id, original_id).

    Contents are compared by their SHA-256, so no payload text is shuffled. They are first
    reduced to their smallest id and count (a partial aggregation, so a content repeated by a
    third of all rows costs one row per task); only repeated ones are joined back to their rows.
    """
    rows = df.select(F.col("id").cast("bigint").alias("id"), F.sha2(F.to_json(F.struct(*content)), 256).alias("digest"))
    firsts = rows.groupBy("digest").agg(F.min("id").alias("original_id"), F.count(F.lit(1)).alias("copies")).where("copies > 1")
    return rows.join(firsts, "digest").where("id > original_id").select(F.lit(table_name).alias("table_name"), "id", "original_id")


def check_duplicate_content(spark: SparkSession, base_dir: str) -> DataFrame:
    """Replayed outbox events and duplicated ranks: content repeated under another id."""
    src = load_sources(spark, base_dir)
    return (repeated_content(src.bonus_outbox, "bonus_outbox", ["event_type", "event_value"])
            .unionByName(repeated_content(src.bonus_ranks, "bonus_ranks",
                                          ["name", "bonus_percent", "min_payment_threshold"])))


# --------------------------------------------------------------------------- reconciliation

def settlement_expected(src: Sources) -> DataFrame:
    """The daily settlement computed a second way, for reconciliation.

    It shares no step of the model: order states and bonus events are picked by ``max_by``, order
    lines and bonus lines are stacked and summed together instead of joined, and restaurant
    versions come from the documents by a range condition. An order's restaurant and times stay
    with its lines, so the order documents are read and shuffled once.
    """
    items = F.transform("order_items", lambda i: F.struct(i["id"].alias("id"), i["price"].alias("price"), i["quantity"].alias("quantity")))
    state = F.max_by(F.struct("final_status", "date", items.alias("order_items"), F.col("user.id").alias("user_id"),
                              F.col("restaurant.id").alias("restaurant_id")), parse_ts("update_ts"))
    orders = (src.order_docs.groupBy(F.col("_id").alias("order_key"))
              .agg(state.alias("s"), F.max(parse_ts("update_ts")).alias("changed")).select("order_key", "changed", "s.*")
              .where("final_status = 'CLOSED'")
              .join(src.user_docs.select(F.col("_id").alias("user_id")), "user_id", "left_semi"))
    menus = src.restaurant_docs.select(F.col("_id").alias("restaurant_id"), F.explode("menu._id").alias("product_id"))
    sold = (orders.select("order_key", "restaurant_id", "changed", F.to_date(parse_ts("date")).alias("settlement_date"), F.explode("order_items").alias("i"))
            .where("i.price is not null and i.quantity is not null")
            .select("order_key", "restaurant_id", "changed", "settlement_date", F.col("i.id").alias("product_id"), (F.col("i.quantity") * F.col("i.price")).alias("value"))
            .join(menus, ["restaurant_id", "product_id"], "left_semi"))
    events = (src.bonus_outbox.where("event_type = 'bonus_transaction'")
              .select("id", "event_ts", parse_payload("event_value", "bonus_transaction").alias("p"))
              .where(~is_malformed(F.col("p")) & F.col("p.order_id").isNotNull())
              .groupBy(F.col("p.order_id").alias("order_key"))
              .agg(F.max_by("p.product_payments", F.struct("event_ts", "id")).alias("lines")))
    bonus = events.select("order_key", F.explode("lines").alias("l")).select(
        "order_key", "l.product_id", "l.bonus_payment", "l.bonus_grant", F.lit(True).alias("in_event"))
    about = F.max("about").alias("about")
    both = (sold.select("order_key", "product_id", "value", F.lit(True).alias("in_order"), F.struct("restaurant_id", "changed", "settlement_date").alias("about"))
            .unionByName(bonus, allowMissingColumns=True).groupBy("order_key", "product_id")
            .agg(F.sum("value").alias("value"), F.sum("bonus_payment").alias("paid"), F.sum("bonus_grant").alias("granted"),
                 F.max("in_order").alias("in_order"), F.max("in_event").alias("in_event"), about)
            .where("in_order and in_event").groupBy("order_key")
            .agg(F.sum("value").alias("value"), F.sum("paid").alias("paid"), F.sum("granted").alias("granted"), about)
            .select("value", "paid", "granted", "about.*"))
    history = Window.partitionBy("rid")
    versions = (src.restaurant_docs.select(F.col("_id").alias("rid"), F.col("name").alias("restaurant_name"), parse_ts("update_ts").alias("since"))
                .dropDuplicates(["rid", "since"])
                .withColumns({"until": F.lead("since").over(history.orderBy("since")), "earliest": F.min("since").over(history)}))
    valid = F.when(F.col("changed") < F.col("earliest"), F.col("until").isNull()).otherwise(
        (F.col("since") <= F.col("changed")) & (F.col("until").isNull() | (F.col("changed") < F.col("until"))))
    g = (both.join(versions, (F.col("restaurant_id") == F.col("rid")) & valid)
         .groupBy("restaurant_id", "settlement_date")
         .agg(F.count(F.lit(1)).alias("orders_count"), F.sum("value").alias("t"), F.sum("paid").alias("p"),
              F.sum("granted").alias("g"), F.max_by("restaurant_name", "since").alias("restaurant_name")))
    return g.select("restaurant_id", "restaurant_name", "settlement_date",
                    F.col("orders_count").cast("bigint").alias("orders_count"),
                    F.col("t").cast("decimal(14,2)").alias("orders_total_sum"),
                    F.col("p").cast("decimal(14,2)").alias("orders_bonus_payment_sum"),
                    F.col("g").cast("decimal(14,2)").alias("orders_bonus_granted_sum"),
                    (F.col("t") * F.lit(PROCESSING_FEE_RATE)).cast("decimal(14,2)").alias("order_processing_fee"),
                    (F.col("t") - F.col("t") * F.lit(PROCESSING_FEE_RATE) - F.col("p"))
                    .cast("decimal(14,2)").alias("restaurant_reward_sum"))


def unmatched_rows(actual: DataFrame, expected: DataFrame) -> DataFrame:
    """Rows present on only one side, comparing every column (nulls equal), with multiplicity."""
    cols = actual.columns
    a = actual.groupBy(*cols).agg(F.count(F.lit(1)).alias("__na"))
    e = expected.select(*cols).groupBy(*cols).agg(F.count(F.lit(1)).alias("__ne"))
    cond = [a[c].eqNullSafe(e[c]) for c in cols]
    j = a.join(e, cond, "full_outer")
    diff = F.abs(F.coalesce(F.col("__na"), F.lit(0)) - F.coalesce(F.col("__ne"), F.lit(0)))
    return j.select(diff.alias("unmatched")).where(F.col("unmatched") > 0)


def reconcile(actual: DataFrame, expected: DataFrame, test_name: str) -> DataFrame:
    """One result row: test name, run time, pass/fail and the count of unmatched rows."""
    n = unmatched_rows(actual, expected).agg(F.coalesce(F.sum("unmatched"), F.lit(0)).cast("bigint").alias("n"))
    return n.select(F.lit(test_name).alias("test_name"), F.localtimestamp().alias("test_date_time"),
                    (F.col("n") == 0).alias("test_result"), F.col("n").alias("unmatched_rows"))


def reconcile_settlement(spark: SparkSession, base_dir: str) -> DataFrame:
    """Compare the daily settlement with an independently computed one and log the result."""
    src = load_sources(spark, base_dir)
    result = reconcile(settlement_from_sources(src, "day"), settlement_expected(src), "settlement_report")
    return append_test_log(spark, result)


def bonus_settlement_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """CLOSED loaded orders whose latest bonus event pays or grants for a product the
    settlement never saw, with the event's and the settled bonus totals.

    An event line settles only when its (order, product) is a priced line of the order
    whose product is on the restaurant's menu; the rest drops out of the sales fact, so
    the restaurant settlement under-reports those bonuses. Bonus amounts are summed per
    (order, product) as in the fact, then per order; a missing amount counts as zero.
    Both sides are already partitioned by order, so the per-order sums need no shuffle
    of their own.
    """
    src = load_sources(spark, base_dir)
    closed = (m.loaded_orders(m.order_states(src.order_docs), src.user_docs, src.restaurant_docs)
              .where(F.col("final_status") == m.CLOSED))
    event = (m.bonus_lines(m.latest_bonus_events(src.bonus_outbox))
             .groupBy(F.col("order_id").alias("order_key"), "product_id")
             .agg(to_money(F.sum("bonus_payment")).alias("paid"), to_money(F.sum("bonus_grant")).alias("granted")))
    sold = (m.order_lines(closed, src.restaurant_docs).select("order_key", "product_id").distinct()
            .withColumn("settled", F.lit(True)))
    lines = event.join(sold, ["order_key", "product_id"], "left")

    def total(c, settled_only=False):
        v = F.when(F.col("settled"), F.col(c)) if settled_only else F.col(c)
        return to_money(F.coalesce(F.sum(v), F.lit(0)))

    per_order = lines.groupBy("order_key").agg(
        F.count(F.lit(1)).cast("bigint").alias("event_products"),
        F.count("settled").cast("bigint").alias("settled_products"),
        total("paid").alias("outbox_bonus_payment"), total("paid", True).alias("settled_bonus_payment"),
        total("granted").alias("outbox_bonus_grant"), total("granted", True).alias("settled_bonus_grant"))
    gaps = per_order.where(F.col("event_products") > F.col("settled_products"))
    orders = closed.select("order_key", "restaurant_id", F.to_date("order_ts").alias("settlement_date"))
    return gaps.join(orders, "order_key").select(
        "order_key", "restaurant_id", "settlement_date", "event_products", "settled_products",
        "outbox_bonus_payment", "settled_bonus_payment",
        to_money(F.col("outbox_bonus_payment") - F.col("settled_bonus_payment")).alias("unsettled_bonus_payment"),
        "outbox_bonus_grant", "settled_bonus_grant",
        to_money(F.col("outbox_bonus_grant") - F.col("settled_bonus_grant")).alias("unsettled_bonus_grant"))


# ---------------------------------------------------------------- the same results in DuckDB SQL, for tests

CHECK_ROW_CONSTRAINTS_SQL = """
WITH u AS (SELECT * FROM user_docs QUALIFY row_number() OVER (PARTITION BY _id ORDER BY CAST(update_ts AS TIMESTAMP) DESC) = 1),
r AS (SELECT _id, unnest(menu) AS i FROM (SELECT * FROM restaurant_docs
      QUALIFY row_number() OVER (PARTITION BY _id ORDER BY CAST(update_ts AS TIMESTAMP) DESC) = 1)),
o AS (SELECT _id, unnest(order_items) AS i FROM (SELECT * FROM order_docs
      QUALIFY row_number() OVER (PARTITION BY _id ORDER BY CAST(update_ts AS TIMESTAMP) DESC) = 1)),
d AS (SELECT * FROM delivery_feed QUALIFY row_number() OVER (PARTITION BY delivery_id ORDER BY pulled_at DESC) = 1)
SELECT 'users' AS source, _id AS object_id, CAST(NULL AS VARCHAR) AS item_id, 'user_name_null' AS rule FROM u WHERE name IS NULL
UNION ALL SELECT 'restaurants', _id, i._id, 'menu_price_null' FROM r WHERE i.price IS NULL
UNION ALL SELECT 'restaurants', _id, i._id, 'menu_price_negative' FROM r WHERE i.price < 0
UNION ALL SELECT 'orders', _id, i.id, 'item_price_null' FROM o WHERE i.price IS NULL
UNION ALL SELECT 'orders', _id, i.id, 'item_price_negative' FROM o WHERE i.price < 0
UNION ALL SELECT 'orders', _id, i.id, 'item_quantity_bad' FROM o WHERE i.quantity IS NULL OR i.quantity < 1
UNION ALL SELECT 'deliveries', delivery_id, NULL, 'rate_bad' FROM d WHERE rate IS NULL OR rate NOT BETWEEN 1 AND 5
UNION ALL SELECT 'deliveries', delivery_id, NULL, 'tip_negative' FROM d WHERE tip_sum < 0
UNION ALL SELECT 'deliveries', delivery_id, NULL, 'sum_negative' FROM d WHERE sum < 0
"""

CHECK_UNIQUE_KEYS_SQL = """
WITH k AS (
  SELECT 'bonus_outbox' AS table_name, CAST(id AS VARCHAR) AS key_value FROM bonus_outbox
  UNION ALL SELECT 'bonus_users', CAST(id AS VARCHAR) FROM bonus_users
  UNION ALL SELECT 'order_docs', _id || '|' || update_ts FROM order_docs
  UNION ALL SELECT 'user_docs', _id || '|' || update_ts FROM user_docs
  UNION ALL SELECT 'restaurant_docs', _id || '|' || update_ts FROM restaurant_docs
  UNION ALL SELECT 'courier_feed', _id || '|' || CASE WHEN microsecond(pulled_at) % 1000000 = 0
      THEN strftime(pulled_at, '%Y-%m-%d %H:%M:%S') ELSE strftime(pulled_at, '%Y-%m-%d %H:%M:%S.%f') END FROM courier_feed
  UNION ALL SELECT 'delivery_feed', delivery_id FROM delivery_feed
)
SELECT table_name, key_value, CAST(count(*) AS BIGINT) AS copies FROM k GROUP BY ALL HAVING count(*) > 1
"""

CHECK_FOREIGN_KEYS_SQL = """
WITH menu AS (SELECT DISTINCT _id AS restaurant_id, unnest(menu)._id AS item_id FROM restaurant_docs),
items AS (SELECT _id, restaurant.id AS restaurant_id, unnest(order_items).id AS item_id FROM order_docs)
SELECT DISTINCT * FROM (
  SELECT 'order_user' AS relation, _id AS child_id, "user".id AS missing_value FROM order_docs
   WHERE "user".id IS NOT NULL AND "user".id NOT IN (SELECT _id FROM user_docs)
  UNION ALL SELECT 'order_restaurant', _id, restaurant.id FROM order_docs
   WHERE restaurant.id IS NOT NULL AND restaurant.id NOT IN (SELECT _id FROM restaurant_docs)
  UNION ALL SELECT 'order_item', _id, item_id FROM items i
   WHERE item_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM menu m WHERE m.restaurant_id = i.restaurant_id AND m.item_id = i.item_id)
  UNION ALL SELECT 'delivery_order', delivery_id, order_id FROM delivery_feed
   WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT _id FROM order_docs)
  UNION ALL SELECT 'delivery_courier', delivery_id, courier_id FROM delivery_feed
   WHERE courier_id IS NOT NULL AND courier_id NOT IN (SELECT _id FROM courier_feed)
  UNION ALL SELECT 'account_user', CAST(id AS VARCHAR), order_user_id FROM bonus_users
   WHERE order_user_id IS NOT NULL AND order_user_id NOT IN (SELECT _id FROM user_docs)
)
"""

CHECK_DUPLICATE_CONTENT_SQL = """
SELECT 'bonus_outbox' AS table_name, CAST(id AS BIGINT) AS id,
       CAST(min(id) OVER (PARTITION BY event_type, event_value) AS BIGINT) AS original_id
FROM bonus_outbox QUALIFY id > original_id
UNION ALL
SELECT 'bonus_ranks', CAST(id AS BIGINT), CAST(min(id) OVER (PARTITION BY name, bonus_percent, min_payment_threshold) AS BIGINT) AS o
FROM bonus_ranks QUALIFY id > o
"""

BONUS_SETTLEMENT_GAPS_SQL = "WITH " + LOADED_CTE + "," + PRODUCT_SALES_CTE + """,
lines AS (
  SELECT b.order_key, b.bonus_payment, b.bonus_grant, s.order_key IS NOT NULL AS settled
  FROM bonus_sums b LEFT JOIN line_sales s ON s.order_key = b.order_key AND s.product_id = b.product_id
),
per_order AS (
  SELECT order_key, CAST(count(*) AS BIGINT) AS event_products,
         CAST(count(*) FILTER (WHERE settled) AS BIGINT) AS settled_products,
         CAST(coalesce(sum(bonus_payment), 0) AS DECIMAL(14,2)) AS outbox_bonus_payment,
         CAST(coalesce(sum(bonus_payment) FILTER (WHERE settled), 0) AS DECIMAL(14,2)) AS settled_bonus_payment,
         CAST(coalesce(sum(bonus_grant), 0) AS DECIMAL(14,2)) AS outbox_bonus_grant,
         CAST(coalesce(sum(bonus_grant) FILTER (WHERE settled), 0) AS DECIMAL(14,2)) AS settled_bonus_grant
  FROM lines GROUP BY order_key
)
SELECT p.order_key, o.restaurant_id, CAST(o.order_ts AS DATE) AS settlement_date, p.event_products, p.settled_products,
       p.outbox_bonus_payment, p.settled_bonus_payment,
       CAST(p.outbox_bonus_payment - p.settled_bonus_payment AS DECIMAL(14,2)) AS unsettled_bonus_payment,
       p.outbox_bonus_grant, p.settled_bonus_grant,
       CAST(p.outbox_bonus_grant - p.settled_bonus_grant AS DECIMAL(14,2)) AS unsettled_bonus_grant
FROM per_order p JOIN loaded o ON o.order_key = p.order_key AND o.final_status = 'CLOSED'
WHERE p.event_products > p.settled_products
"""
