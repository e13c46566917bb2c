"""The warehouse model as pure DataFrame functions: source rows in, layer tables out.

Dimensions (users, restaurants, products, timestamps, orders, couriers, deliveries), the two
facts (product sales, order deliveries) and the two payout marts (restaurant settlement,
courier ledger). Each function takes DataFrames and returns a DataFrame; only the callers
read or write tables, so the same functions serve full loads, incremental refreshes and
streaming micro-batches.

Business rules, in the order the model applies them:

* An order's *state* is its version with the greatest ``update_ts``.
* An order is *loaded* when its state is CLOSED or CANCELLED and both its user and its
  restaurant exist in the order system's documents.
* A delivery record is *valid* when its rating is 1-5 and its ``delivery_ts`` parses; per
  loaded order the valid record with the greatest (``delivery_ts``, ``delivery_id``) whose
  courier is known is the order's delivery.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.functions.money import (COURIER_TIERS, COURIER_TIP_SHARE, PROCESSING_FEE_RATE,
                                    dec, rating_tier, rounded_mean, tier_minimum, tier_percent,
                                    to_money)
from larder.functions.payloads import as_bigint, is_malformed, parse_payload
from larder.functions.timefmt import parse_ts, to_second
from larder.operators.asof import asof_join
from larder.operators.latest import first_by_key, latest_by_key
from larder.operators.scd2 import scd2_intervals

FINISHED = ("CLOSED", "CANCELLED")
CLOSED = "CLOSED"


# --------------------------------------------------------------------------- orders

def priced_items(items: str) -> Column:
    """Order items with their product id, price and quantity alone.

    Their names, which menus hold too, would make up much of what every later shuffle moves.
    """
    return F.transform(items, lambda i: F.when(i.isNotNull(), F.struct(i["id"].alias("id"), i["price"].alias("price"), i["quantity"].alias("quantity"))))


def order_versions(order_docs: DataFrame) -> DataFrame:
    """Order document versions with parsed times, flattened references and priced items."""
    return order_docs.select(
        F.col("_id").alias("order_key"),
        F.col("date").alias("date_text"),
        parse_ts("update_ts").alias("update_ts"),
        F.col("final_status"),
        F.col("restaurant.id").alias("restaurant_id"),
        F.col("user.id").alias("user_id"),
        priced_items("order_items").alias("order_items"),
    )


def order_states(order_docs: DataFrame) -> DataFrame:
    """One row per order: the version with the greatest ``update_ts``, plus ``order_ts``
    (the order time parsed and truncated to the second)."""
    states = latest_by_key(order_versions(order_docs), ["order_key"], ["update_ts"])
    return states.withColumn("order_ts", to_second(parse_ts("date_text")))


def loaded_orders(states: DataFrame, user_docs: DataFrame, restaurant_docs: DataFrame) -> DataFrame:
    """Finished order states whose user and restaurant exist."""
    users = user_docs.select(F.col("_id").alias("user_id"))
    restaurants = restaurant_docs.select(F.col("_id").alias("restaurant_id"))
    return (states.where(F.col("final_status").isin(*FINISHED))
            .join(users, "user_id", "left_semi")
            .join(restaurants, "restaurant_id", "left_semi"))


def order_sum(items: Column) -> Column:
    """Sum of quantity x price over items with both set, exact, as ``decimal(38,2)``."""
    zero = F.lit(Decimal("0.00")).cast("decimal(38,2)")
    valid = F.filter(items, lambda x: x["price"].isNotNull() & x["quantity"].isNotNull())
    return F.aggregate(F.coalesce(valid, F.array()), zero,
                       lambda acc, x: (acc + x["quantity"] * x["price"]).cast("decimal(38,2)"))


# --------------------------------------------------------------------------- dimensions

def dm_users(user_docs: DataFrame) -> DataFrame:
    """User dimension (overwrite on change): latest name and login per user, text unchanged."""
    v = user_docs.select(F.col("_id").alias("user_id"), F.col("name").alias("user_name"),
                         F.col("login").alias("user_login"), parse_ts("update_ts").alias("update_ts"))
    return latest_by_key(v, ["user_id"], ["update_ts"]).drop("update_ts")


def restaurant_versions(restaurant_docs: DataFrame) -> DataFrame:
    """Distinct restaurant document versions with their menus.

    Partitioned by restaurant first, so the de-duplication and the per-restaurant interval
    window that follows share one shuffle.
    """
    return (restaurant_docs.select(F.col("_id").alias("restaurant_id"),
                                   F.col("name").alias("restaurant_name"),
                                   parse_ts("update_ts").alias("active_from"),
                                   F.col("menu"))
            .repartition("restaurant_id")
            .dropDuplicates(["restaurant_id", "active_from"]))


def dm_restaurants(restaurant_docs: DataFrame) -> DataFrame:
    """Restaurant dimension with full history: every version valid until the next one."""
    v = restaurant_versions(restaurant_docs).drop("menu")
    return scd2_intervals(v, ["restaurant_id"])


def menu_listings(restaurant_docs: DataFrame) -> DataFrame:
    """One row per (restaurant version, product) listed on its menu; a repeated listing
    within one menu keeps the first."""
    listed = (restaurant_versions(restaurant_docs)
              .select("restaurant_id", "active_from", F.posexplode("menu").alias("pos", "item"))
              .select("restaurant_id", "active_from", "pos",
                      F.col("item._id").alias("product_id"),
                      F.col("item.name").alias("product_name"),
                      F.col("item.price").alias("product_price")))
    return first_by_key(listed, ["restaurant_id", "active_from", "product_id"], [F.col("pos").asc()]).drop("pos")


def dm_products(restaurant_docs: DataFrame) -> DataFrame:
    """Product dimension with history: a version per restaurant version listing the product,
    valid until the next version listing it. A product dropped from the menu stays open."""
    listings = menu_listings(restaurant_docs)
    return scd2_intervals(listings, ["restaurant_id", "product_id"]).select(
        "product_id", "restaurant_id", "product_name", "product_price", "active_from", "active_to")


def dm_timestamps(states: DataFrame) -> DataFrame:
    """Calendar parts of each finished order's time."""
    ts = F.col("order_ts")
    return (states.where(F.col("final_status").isin(*FINISHED))
            .select(F.col("order_key").alias("order_id"), ts.alias("ts"),
                    F.year(ts).cast("smallint").alias("year"),
                    F.month(ts).cast("smallint").alias("month"),
                    F.dayofmonth(ts).cast("smallint").alias("day"),
                    F.date_format(ts, "HH:mm:ss").alias("time"),
                    F.to_date(ts).alias("date")))


def resolve_restaurant_version(orders: DataFrame, restaurants: DataFrame, fallback: str = "latest") -> DataFrame:
    """Attach the restaurant version valid at each order's last update.

    Adds ``restaurant_active_from`` and ``restaurant_name``. ``fallback`` decides orders
    older than every version: ``'latest'`` takes the open version, ``'earliest'`` the first.
    """
    v = restaurants.select(F.col("restaurant_id").alias("__rid"),
                           F.col("restaurant_name"),
                           F.col("active_from").alias("restaurant_active_from"),
                           F.col("active_to").alias("__to"))
    return asof_join(orders, v, [("restaurant_id", "__rid")], "update_ts", fallback,
                     active_from="restaurant_active_from", active_to="__to").drop("__rid", "__to")


def dm_orders(loaded: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Order dimension: loaded orders with user, resolved restaurant version and status."""
    return (resolve_restaurant_version(loaded, restaurants, "latest")
            .select("order_key", "user_id", "restaurant_id", "restaurant_active_from",
                    F.col("final_status").alias("order_status")))


def dm_couriers(courier_feed: DataFrame) -> DataFrame:
    """Courier dimension (overwrite on rename): the latest pulled name per courier."""
    latest = latest_by_key(courier_feed, ["_id"], ["pulled_at"])
    return latest.select(F.col("_id").alias("courier_id"), F.col("name").alias("courier_name"))


def delivery_records(delivery_feed: DataFrame) -> DataFrame:
    """Delivery feed records with ``delivery_ts`` parsed and a validity flag."""
    return (delivery_feed
            .withColumn("delivery_ts_parsed", parse_ts("delivery_ts"))
            .withColumn("is_valid", F.coalesce(F.col("rate").between(1, 5), F.lit(False)) & F.col("delivery_ts_parsed").isNotNull()))


def order_deliveries(delivery_feed: DataFrame, courier_feed: DataFrame) -> DataFrame:
    """Per order id, its latest valid delivery record with a known courier.

    Whether the order itself is loaded does not change which of its records is latest, so
    callers filter orders afterwards (a semi-join for the dimension, the inner join of the
    fact) and the order states are derived only once per plan.
    """
    recs = (delivery_records(delivery_feed).where("is_valid")
            .join(courier_feed.select(F.col("_id").alias("courier_id")), "courier_id", "left_semi"))
    one = latest_by_key(recs, ["order_id"], ["delivery_ts_parsed", "delivery_id", "pulled_at"])
    return one.select(F.col("order_id").alias("order_key"), "delivery_id", "courier_id", "address",
                      F.col("delivery_ts_parsed").alias("delivery_ts"), "rate",
                      F.coalesce(F.col("tip_sum"), F.lit(Decimal("0.00")).cast("decimal(14,2)")).alias("tip_sum"))


def dm_deliveries(delivery_feed: DataFrame, loaded: DataFrame, courier_feed: DataFrame) -> DataFrame:
    """Delivery dimension: per loaded order, its latest valid delivery with a known courier."""
    return order_deliveries(delivery_feed, courier_feed).join(loaded.select("order_key"), "order_key", "left_semi")


# --------------------------------------------------------------------------- facts

def fct_order_delivery(loaded: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Delivery fact: one row per delivered CLOSED order with its recomputed order sum.

    ``deliveries`` is :func:`order_deliveries` (or the delivery dimension): the inner join
    with CLOSED loaded orders keeps only deliveries of loaded orders.
    """
    closed = loaded.where(F.col("final_status") == CLOSED).select(
        "order_key", "restaurant_id", "order_ts", to_money(order_sum(F.col("order_items"))).alias("order_sum"))
    return closed.join(deliveries, "order_key", "inner").select(
        "order_key", "delivery_id", "courier_id", "restaurant_id", "order_ts", "rate", "order_sum", "tip_sum")


def bonus_transactions(bonus_outbox: DataFrame) -> DataFrame:
    """``bonus_transaction`` events parsed; ``malformed`` marks payloads that are not JSON."""
    p = parse_payload("event_value", "bonus_transaction")
    return (bonus_outbox.where(F.col("event_type") == "bonus_transaction")
            .select("id", "event_ts", p.alias("p"))
            .select("id", "event_ts", is_malformed(F.col("p")).alias("malformed"),
                    as_bigint(F.col("p.user_id")).alias("user_id"),
                    F.col("p.order_id").alias("order_id"),
                    F.col("p.product_payments").alias("product_payments")))


def latest_bonus_events(bonus_outbox: DataFrame, payment_fields: tuple[str, ...] = ()) -> DataFrame:
    """Per order, the valid bonus event with the greatest (event_ts, id); replays are ignored.

    With ``payment_fields`` its payments keep these fields alone, which spares the shuffle the others.
    """
    valid = bonus_transactions(bonus_outbox).where(~F.col("malformed") & F.col("order_id").isNotNull())
    if payment_fields:
        valid = valid.withColumn("product_payments", F.transform("product_payments", lambda p: F.struct(*[p[f].alias(f) for f in payment_fields])))
    return latest_by_key(valid, ["order_id"], ["event_ts", "id"])


def bonus_lines(events: DataFrame) -> DataFrame:
    """One row per product payment line of the given parsed events."""
    return (events.select("id", "user_id", "order_id", F.explode("product_payments").alias("l"))
            .select(F.col("id").alias("event_id"), "user_id", "order_id",
                    F.col("l.product_id").alias("product_id"), F.col("l.price").alias("price"),
                    as_bigint(F.col("l.quantity")).cast("int").alias("quantity"),
                    F.col("l.product_cost").alias("product_cost"),
                    F.col("l.bonus_payment").alias("bonus_payment"),
                    F.col("l.bonus_grant").alias("bonus_grant")))


def order_lines(closed: DataFrame, restaurant_docs: DataFrame) -> DataFrame:
    """Items of CLOSED orders with price and quantity whose product is on some menu
    version of the order's restaurant."""
    menu = restaurant_docs.select(F.col("_id").alias("restaurant_id"), F.explode("menu._id").alias("product_id"))
    return (closed.select("order_key", "restaurant_id", "update_ts", "order_ts", F.explode("order_items").alias("i"))
            .where(F.col("i.price").isNotNull() & F.col("i.quantity").isNotNull())
            .select("order_key", "restaurant_id", "update_ts", "order_ts", F.col("i.id").alias("product_id"),
                    F.col("i.price").alias("price"), F.col("i.quantity").alias("quantity"))
            .join(menu, ["restaurant_id", "product_id"], "left_semi"))


SALES_COLUMNS = ["order_key", "product_id", "count", "price", "total_sum", "bonus_payment", "bonus_grant"]


def product_sales_with_orders(loaded: DataFrame, restaurant_docs: DataFrame, bonus_outbox: DataFrame) -> DataFrame:
    """Sales rows plus their order's restaurant, last update and order time.

    Both sides are summed to (order, product) before the join, so a repeated line or a
    replayed event cannot fan out the totals. The order attributes depend on the order
    key alone and ride along as grouping keys, which spares consumers a second pass over the
    order states. The lines are partitioned by the keys of the join, so that it shuffles no sums.
    """
    closed = loaded.where(F.col("final_status") == CLOSED)
    sales = (order_lines(closed, restaurant_docs).repartition("order_key", "product_id")
             .groupBy("order_key", "product_id", "restaurant_id", "update_ts", "order_ts")
             .agg(F.sum("quantity").cast("int").alias("count"),
                  F.max("price").alias("price"),
                  to_money(F.sum(F.col("quantity") * F.col("price"))).alias("total_sum")))
    payments = latest_bonus_events(bonus_outbox, ("product_id", "bonus_payment", "bonus_grant"))
    bonus = (payments.select(F.col("order_id").alias("order_key"), F.explode("product_payments").alias("p")).select("order_key", "p.*")
             .groupBy("order_key", "product_id")
             .agg(to_money(F.sum("bonus_payment")).alias("bonus_payment"),
                  to_money(F.sum("bonus_grant")).alias("bonus_grant")))
    return sales.join(bonus, ["order_key", "product_id"], "inner")


def fct_product_sales(loaded: DataFrame, restaurant_docs: DataFrame, bonus_outbox: DataFrame) -> DataFrame:
    """Sales fact: per CLOSED order and product, quantity, value and the bonus amounts of
    the order's latest bonus event."""
    return product_sales_with_orders(loaded, restaurant_docs, bonus_outbox).select(*SALES_COLUMNS)


def fct_product_sales_first_line(sales: DataFrame, products: DataFrame) -> DataFrame:
    """One sales row per order: the product whose version (valid at the order's last
    update, else open) starts earliest, ties by the smaller product id.

    ``sales`` comes from :func:`product_sales_with_orders`.
    """
    probe = sales
    v = products.select(F.col("product_id").alias("__pid"), F.col("restaurant_id").alias("__rid"),
                        F.col("active_from").alias("__from"), F.col("active_to").alias("__to"))
    resolved = asof_join(probe, v, [("product_id", "__pid"), ("restaurant_id", "__rid")], "update_ts",
                         "latest", active_from="__from", active_to="__to")
    first = first_by_key(resolved, ["order_key"], [F.col("__from").asc(), F.col("product_id").asc()])
    return first.select("order_key", "product_id", "count", "price", "total_sum", "bonus_payment", "bonus_grant")


# --------------------------------------------------------------------------- marts

LEDGER_COLUMNS = ["courier_id", "courier_name", "settlement_year", "settlement_month", "orders_count",
                  "orders_total_sum", "rate_avg", "order_processing_fee", "courier_order_sum",
                  "courier_tips_sum", "courier_reward_sum"]


def courier_month_totals(facts: DataFrame, floor: str = "month", by: tuple[str, ...] = ()) -> DataFrame:
    """Per (courier, year, month of the order) and ``by``: count, order total, rating sum and tips.

    With ``floor='order'`` also sums, for every tier, ``max(order_sum x percent, minimum)``
    over the month's orders, so the per-order payout needs no second pass over the facts.
    """
    aggs = [F.count(F.lit(1)).alias("orders_count"),
            F.sum("order_sum").alias("total"),
            F.sum(F.col("rate").cast("bigint")).alias("rate_sum"),
            F.sum("tip_sum").alias("tips")]
    if floor == "order":
        for i, (_, pct, minimum) in enumerate(COURIER_TIERS):
            aggs.append(F.sum(F.greatest(F.col("order_sum") * dec(pct), dec(minimum))).alias(f"per_order_{i}"))
    elif floor != "month":
        raise ValueError("floor must be 'month' or 'order'")
    return (facts.withColumn("settlement_year", F.year("order_ts").cast("smallint"))
            .withColumn("settlement_month", F.month("order_ts").cast("smallint"))
            .groupBy("courier_id", "settlement_year", "settlement_month", *by).agg(*aggs))


def courier_ledger_from_totals(totals: DataFrame, couriers: DataFrame, floor: str = "month", by: tuple[str, ...] = ()) -> DataFrame:
    """Apply the rating tier and minimum payout to monthly totals and name the courier."""
    tier = rating_tier(F.col("rate_sum"), F.col("orders_count"))
    if floor == "month":
        payout = F.greatest(F.col("total") * tier_percent(tier), tier_minimum(tier))
    else:
        payout = F.col("per_order_0")
        for i in range(1, len(COURIER_TIERS)):
            payout = F.when(tier == i, F.col(f"per_order_{i}")).otherwise(payout)
    reward = payout + F.col("tips") * dec(COURIER_TIP_SHARE)
    out = totals.select(
        "courier_id", "settlement_year", "settlement_month", *by,
        F.col("orders_count").cast("bigint").alias("orders_count"),
        to_money(F.col("total")).alias("orders_total_sum"),
        rounded_mean(F.col("rate_sum"), F.col("orders_count")).alias("rate_avg"),
        to_money(F.col("total") * dec(PROCESSING_FEE_RATE)).alias("order_processing_fee"),
        to_money(payout).alias("courier_order_sum"),
        to_money(F.col("tips")).alias("courier_tips_sum"),
        to_money(reward).alias("courier_reward_sum"))
    return out.join(couriers, "courier_id", "inner").select(*LEDGER_COLUMNS, *by)


def courier_ledger(facts: DataFrame, couriers: DataFrame, floor: str = "month", by: tuple[str, ...] = ()) -> DataFrame:
    """Courier ledger: what each courier is owed per month of the order date.

    ``floor='month'`` applies the tier's minimum to the monthly total; ``'order'`` applies
    it to each order, with the tier from the monthly mean rating. Facts that differ in the
    ``by`` columns have ledgers of their own.
    """
    return courier_ledger_from_totals(courier_month_totals(facts, floor, by), couriers, floor, by)


SETTLEMENT_MEASURES = ["orders_count", "orders_total_sum", "orders_bonus_payment_sum",
                       "orders_bonus_granted_sum", "order_processing_fee", "restaurant_reward_sum"]


def settlement_orders(sales: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Per order with sales: restaurant, order time, resolved restaurant version and sums.

    ``sales`` comes from :func:`product_sales_with_orders`.
    """
    per_order = sales.groupBy("order_key", "restaurant_id", "update_ts", "order_ts").agg(
        F.sum("total_sum").alias("total"), F.sum("bonus_payment").alias("paid"), F.sum("bonus_grant").alias("granted"))
    return resolve_restaurant_version(per_order, restaurants, "latest").drop("update_ts")


def settlement_rollup(per_order: DataFrame, grain: list[str]) -> DataFrame:
    """Roll per-order sums up to restaurant x ``grain`` and apply the settlement formulas."""
    g = per_order.groupBy("restaurant_id", *grain).agg(
        F.count(F.lit(1)).alias("orders_count"),
        F.sum("total").alias("total"), F.sum("paid").alias("paid"), F.sum("granted").alias("granted"),
        F.max_by("restaurant_name", "restaurant_active_from").alias("restaurant_name"))
    fee = F.col("total") * dec(PROCESSING_FEE_RATE)
    return g.select(
        "restaurant_id", "restaurant_name", *grain,
        F.col("orders_count").cast("bigint").alias("orders_count"),
        to_money(F.col("total")).alias("orders_total_sum"),
        to_money(F.col("paid")).alias("orders_bonus_payment_sum"),
        to_money(F.col("granted")).alias("orders_bonus_granted_sum"),
        to_money(fee).alias("order_processing_fee"),
        to_money(F.col("total") - fee - F.col("paid")).alias("restaurant_reward_sum"))


def settlement_report(sales: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Daily restaurant settlement: what each restaurant is owed per order date."""
    per_order = settlement_orders(sales, restaurants).withColumn("settlement_date", F.to_date("order_ts"))
    return settlement_rollup(per_order, ["settlement_date"])


def settlement_monthly(sales: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Restaurant settlement per calendar month of the order date."""
    per_order = (settlement_orders(sales, restaurants)
                 .withColumn("settlement_year", F.year("order_ts").cast("smallint"))
                 .withColumn("settlement_month", F.month("order_ts").cast("smallint")))
    return settlement_rollup(per_order, ["settlement_year", "settlement_month"])
