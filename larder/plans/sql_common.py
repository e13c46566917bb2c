"""SQL fragments (DuckDB dialect) shared by the jobs' equivalent SQL statements.

Each job that can state its result in plain SQL carries a ``*_SQL`` constant beside its
code; the test suite runs that SQL in DuckDB over the same source tables (registered as
views under their own names) and compares it with the Spark job. The fragments below are
common table expressions for the business rules every such query starts from.
"""

# Accepted text form of a source timestamp, as a regular expression.
TS_REGEX = r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?"

OPEN_END_SQL = "TIMESTAMP '2099-12-31 00:00:00'"

# Latest version of each order.
ORDER_STATES_CTE = """
order_states AS (
  SELECT _id AS order_key, date AS date_text, CAST(update_ts AS TIMESTAMP) AS update_ts, final_status,
         restaurant.id AS restaurant_id, "user".id AS user_id, order_items,
         date_trunc('second', CAST(date AS TIMESTAMP)) AS order_ts
  FROM order_docs
  QUALIFY row_number() OVER (PARTITION BY _id ORDER BY CAST(update_ts AS TIMESTAMP) DESC) = 1
)"""

# Finished orders whose user and restaurant exist.
LOADED_CTE = ORDER_STATES_CTE + """,
loaded AS (
  SELECT * FROM order_states
  WHERE final_status IN ('CLOSED', 'CANCELLED')
    AND user_id IN (SELECT _id FROM user_docs)
    AND restaurant_id IN (SELECT _id FROM restaurant_docs)
)"""

# Restaurant versions and their validity intervals.
RESTAURANTS_CTE = """
rest_versions AS (
  SELECT DISTINCT ON (_id, CAST(update_ts AS TIMESTAMP))
         _id AS restaurant_id, name AS restaurant_name, CAST(update_ts AS TIMESTAMP) AS active_from, menu
  FROM restaurant_docs
),
dm_restaurants AS (
  SELECT restaurant_id, restaurant_name, active_from,
         coalesce(lead(active_from) OVER (PARTITION BY restaurant_id ORDER BY active_from),
                  """ + OPEN_END_SQL + """) AS active_to
  FROM rest_versions
)"""

# Product versions: one per restaurant version listing the product.
PRODUCTS_CTE = RESTAURANTS_CTE + """,
listings AS (
  SELECT restaurant_id, active_from, item._id AS product_id, item.name AS product_name, item.price AS product_price
  FROM (SELECT restaurant_id, active_from, unnest(menu) AS item, unnest(generate_series(1, len(menu))) AS pos
        FROM rest_versions)
  QUALIFY row_number() OVER (PARTITION BY restaurant_id, active_from, item._id ORDER BY pos) = 1
),
dm_products AS (
  SELECT product_id, restaurant_id, product_name, product_price, active_from,
         coalesce(lead(active_from) OVER (PARTITION BY restaurant_id, product_id ORDER BY active_from),
                  """ + OPEN_END_SQL + """) AS active_to
  FROM listings
)"""

# Latest pulled name per courier.
COURIERS_CTE = """
dm_couriers AS (
  SELECT _id AS courier_id, name AS courier_name FROM courier_feed
  QUALIFY row_number() OVER (PARTITION BY _id ORDER BY pulled_at DESC) = 1
)"""

# Per loaded order, its latest valid delivery with a known courier (needs ``loaded``).
DELIVERIES_CTE = r"""
dm_deliveries AS (
  SELECT order_id AS order_key, delivery_id, courier_id, address,
         TRY_CAST(delivery_ts AS TIMESTAMP) AS delivery_ts, rate,
         CAST(coalesce(tip_sum, 0) AS DECIMAL(14,2)) AS tip_sum
  FROM delivery_feed
  WHERE rate BETWEEN 1 AND 5
    AND regexp_full_match(delivery_ts, '""" + TS_REGEX + r"""')
    AND TRY_CAST(delivery_ts AS TIMESTAMP) IS NOT NULL
    AND order_id IN (SELECT order_key FROM loaded)
    AND courier_id IN (SELECT _id FROM courier_feed)
  QUALIFY row_number() OVER (PARTITION BY order_id
                             ORDER BY TRY_CAST(delivery_ts AS TIMESTAMP) DESC, delivery_id DESC, pulled_at DESC) = 1
)"""

# Sum of quantity x price over an order's items with both set (0 when none).
ORDER_SUM_EXPR = """CAST(coalesce(list_sum(list_transform(
      list_filter(order_items, lambda x: x.price IS NOT NULL AND x.quantity IS NOT NULL),
      lambda x: x.quantity * x.price)), 0) AS DECIMAL(14,2))"""

# Delivery fact (needs ``loaded`` and ``dm_deliveries``).
ORDER_DELIVERY_CTE = """
fct_order_delivery AS (
  SELECT o.order_key, d.delivery_id, d.courier_id, o.restaurant_id, o.order_ts, d.rate,
         """ + ORDER_SUM_EXPR + """ AS order_sum, d.tip_sum
  FROM loaded o JOIN dm_deliveries d ON d.order_key = o.order_key
  WHERE o.final_status = 'CLOSED'
)"""

# Everything the courier ledger reads.
LEDGER_BASE_CTE = LOADED_CTE + "," + COURIERS_CTE + "," + DELIVERIES_CTE + "," + ORDER_DELIVERY_CTE

# Latest valid bonus event per order, and its product payment lines.
BONUS_CTE = """
bonus_events AS (
  SELECT id, event_ts, json_extract_string(event_value, '$.order_id') AS order_id, event_value
  FROM bonus_outbox
  WHERE event_type = 'bonus_transaction' AND json_valid(event_value)
    AND json_extract_string(event_value, '$.order_id') IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY json_extract_string(event_value, '$.order_id')
                             ORDER BY event_ts DESC, id DESC) = 1
),
bonus_lines AS (
  SELECT order_id, json_extract_string(p, '$.product_id') AS product_id,
         CAST(json_extract_string(p, '$.bonus_payment') AS DECIMAL(14,2)) AS bonus_payment,
         CAST(json_extract_string(p, '$.bonus_grant') AS DECIMAL(14,2)) AS bonus_grant
  FROM (SELECT order_id, unnest(json_extract(event_value, '$.product_payments[*]')) AS p FROM bonus_events)
)"""

# Sales fact (needs ``loaded``).
PRODUCT_SALES_CTE = BONUS_CTE + """,
menu_products AS (
  SELECT DISTINCT restaurant_id, item._id AS product_id
  FROM (SELECT _id AS restaurant_id, unnest(menu) AS item FROM restaurant_docs)
),
order_lines AS (
  SELECT order_key, restaurant_id, item.id AS product_id, item.price AS price, item.quantity AS quantity
  FROM (SELECT order_key, restaurant_id, unnest(order_items) AS item FROM loaded WHERE final_status = 'CLOSED')
  WHERE item.price IS NOT NULL AND item.quantity IS NOT NULL
),
line_sales AS (
  SELECT order_key, product_id, CAST(sum(quantity) AS INTEGER) AS count, max(price) AS price,
         CAST(sum(quantity * price) AS DECIMAL(14,2)) AS total_sum
  FROM order_lines l
  WHERE EXISTS (SELECT 1 FROM menu_products m WHERE m.restaurant_id = l.restaurant_id AND m.product_id = l.product_id)
  GROUP BY order_key, product_id
),
bonus_sums AS (
  SELECT order_id AS order_key, product_id,
         CAST(sum(bonus_payment) AS DECIMAL(14,2)) AS bonus_payment,
         CAST(sum(bonus_grant) AS DECIMAL(14,2)) AS bonus_grant
  FROM bonus_lines GROUP BY order_id, product_id
),
fct_product_sales AS (
  SELECT s.order_key, s.product_id, s.count, s.price, s.total_sum, b.bonus_payment, b.bonus_grant
  FROM line_sales s JOIN bonus_sums b ON b.order_key = s.order_key AND b.product_id = s.product_id
)"""

# Loaded orders with the restaurant version valid at their last update, else the open one
# (needs ``loaded`` and ``dm_restaurants``).
ORDER_VERSIONS_CTE = """
order_versions AS (
  SELECT o.order_key, o.user_id, o.restaurant_id, o.order_ts, o.update_ts, o.final_status,
         r.restaurant_name, r.active_from AS restaurant_active_from
  FROM loaded o JOIN dm_restaurants r ON r.restaurant_id = o.restaurant_id
   AND ((r.active_from <= o.update_ts AND o.update_ts < r.active_to)
        OR (r.active_to = """ + OPEN_END_SQL + """
            AND o.update_ts < (SELECT min(r2.active_from) FROM dm_restaurants r2 WHERE r2.restaurant_id = o.restaurant_id)))
)"""

# Everything the restaurant settlement reads.
SETTLEMENT_BASE_CTE = (LOADED_CTE + "," + RESTAURANTS_CTE + "," + PRODUCT_SALES_CTE + "," + ORDER_VERSIONS_CTE + """,
settlement_orders AS (
  SELECT v.order_key, v.restaurant_id, v.order_ts, v.restaurant_name, v.restaurant_active_from,
         sum(f.total_sum) AS total, sum(f.bonus_payment) AS paid, sum(f.bonus_grant) AS granted
  FROM fct_product_sales f JOIN order_versions v ON v.order_key = f.order_key
  GROUP BY ALL
)""")
