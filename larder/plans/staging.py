"""Staging loads: raw source rows into the warehouse's first layer.

Each staging table holds one row per source key. Relational sources are copied with their
values unchanged; documents and API records are wrapped as an envelope of key, JSON text
and timestamp. Every load is an upsert that only lets a newer version replace an older
one, so replays, late arrivals and any split of the input into batches give the same table.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from larder.functions.timefmt import TIMESTAMP_PATTERN, format_ts, parse_ts
from larder.operators.latest import latest_by_key
from larder.operators.paging import SortedPages, keyset_page, offset_page, since_cursor, with_global_position
from larder.operators.upsert import upsert_by_key, upsert_latest
from larder.session import checkpoint_root
from larder.sources.tables import load_sources

ENVELOPE_COLUMNS = ["object_id", "object_value", "update_ts"]


# --------------------------------------------------------------------------- envelopes

def order_envelope(order_docs: DataFrame) -> DataFrame:
    """Order versions as (object_id, canonical JSON, parsed update_ts).

    The JSON has its keys in sorted order at every level, non-ASCII text unescaped and
    prices as exact decimals, so equal versions give byte-equal text.
    """
    items = F.transform("order_items", lambda i: F.struct(
        i["id"].alias("id"), i["name"].alias("name"), i["price"].alias("price"), i["quantity"].alias("quantity")))
    doc = F.struct(F.col("_id"), F.col("date"), F.col("final_status"), items.alias("order_items"),
                   F.struct(F.col("restaurant.id").alias("id")).alias("restaurant"),
                   F.col("update_ts"), F.struct(F.col("user.id").alias("id")).alias("user"))
    return order_docs.select(F.col("_id").alias("object_id"), F.to_json(doc).alias("object_value"),
                             parse_ts("update_ts").alias("update_ts"))


def restaurant_envelope(restaurant_docs: DataFrame) -> DataFrame:
    menu = F.transform("menu", lambda i: F.struct(i["_id"].alias("_id"), i["name"].alias("name"),
                                                  i["price"].alias("price")))
    doc = F.struct(F.col("_id"), menu.alias("menu"), F.col("name"), F.col("update_ts"))
    return restaurant_docs.select(F.col("_id").alias("object_id"), F.to_json(doc).alias("object_value"),
                                  parse_ts("update_ts").alias("update_ts"))


def user_envelope(user_docs: DataFrame) -> DataFrame:
    doc = F.struct(F.col("_id"), F.col("login"), F.col("name"), F.col("update_ts"))
    return user_docs.select(F.col("_id").alias("object_id"), F.to_json(doc).alias("object_value"),
                            parse_ts("update_ts").alias("update_ts"))


def courier_envelope(courier_feed: DataFrame) -> DataFrame:
    return courier_feed.select(F.col("_id").alias("object_id"),
                               F.to_json(F.struct("_id", "name")).alias("object_value"), "pulled_at")


def delivery_envelope(delivery_feed: DataFrame) -> DataFrame:
    doc = F.struct("address", "courier_id", "delivery_id", "delivery_ts", "order_id", "order_ts", "rate",
                   "sum", "tip_sum")
    return delivery_feed.select(F.col("delivery_id").alias("object_id"), F.to_json(doc).alias("object_value"),
                                parse_ts("delivery_ts").alias("delivery_ts"), "pulled_at")


# --------------------------------------------------------------------------- staging upserts

def stage_documents(target: DataFrame | None, envelopes: DataFrame) -> DataFrame:
    """Upsert document envelopes keyed by ``object_id``; an older version never wins."""
    return upsert_latest(target, envelopes.select(*ENVELOPE_COLUMNS), ["object_id"], ["update_ts"])


def stage_pulled(target: DataFrame | None, envelopes: DataFrame, columns: list[str]) -> DataFrame:
    """Upsert API envelopes keyed by ``object_id``; the latest pull wins."""
    return upsert_latest(target, envelopes.select(*columns, "pulled_at"), ["object_id"], ["pulled_at"])


def stage_by_id(target: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Upsert relational rows on ``id`` with values unchanged."""
    return upsert_by_key(target, batch, ["id"], ["id"])


def stage_bonus_ranks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Loyalty ranks copied into staging, one row per rank id."""
    return stage_by_id(None, load_sources(spark, base_dir).bonus_ranks)


def stage_bonus_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """Loyalty accounts and their order-system user, one row per account id."""
    return stage_by_id(None, load_sources(spark, base_dir).bonus_users)


def stage_bonus_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Outbox events of every type, one row per event id, payload text unchanged."""
    return stage_by_id(None, load_sources(spark, base_dir).bonus_outbox)


def stage_order_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest version of each order-system user as key, JSON and update time."""
    return stage_documents(None, user_envelope(load_sources(spark, base_dir).user_docs))


def stage_order_restaurants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest version of each restaurant with its menu as key, JSON and update time."""
    return stage_documents(None, restaurant_envelope(load_sources(spark, base_dir).restaurant_docs))


def restaurant_change_log(restaurant_docs: DataFrame) -> DataFrame:
    """Every distinct restaurant version, for rebuilding history (staging keeps only the latest)."""
    return restaurant_envelope(restaurant_docs).dropDuplicates(["object_id", "update_ts"])


def stage_order_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest version of each order as key, JSON and update time."""
    return stage_documents(None, order_envelope(load_sources(spark, base_dir).order_docs))


def stage_couriers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Couriers from the delivery API, one row per courier with the latest pulled record."""
    staged = stage_pulled(None, courier_envelope(load_sources(spark, base_dir).courier_feed),
                          ["object_id", "object_value"])
    return staged.select("object_id", "object_value")


def stage_deliveries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delivery records, one row per delivery id with the latest pulled record."""
    staged = stage_pulled(None, delivery_envelope(load_sources(spark, base_dir).delivery_feed),
                          ["object_id", "object_value", "delivery_ts"])
    return staged.select("object_id", "object_value", "delivery_ts")


def order_json_envelope(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every distinct order version wrapped as key, canonical JSON and timestamp."""
    return order_envelope(load_sources(spark, base_dir).order_docs).dropDuplicates(["object_id", "update_ts"])


# --------------------------------------------------------------------------- cursor scans

DEFAULT_DOCUMENT_CURSOR = "2022-01-01 00:00:00"


def scan_outbox_since_id(spark: SparkSession, base_dir: str, cursor: int = -1) -> DataFrame:
    """Outbox rows with id strictly greater than ``cursor`` (filter pushed to the scan)."""
    return since_cursor(load_sources(spark, base_dir).bonus_outbox, "id", cursor)


def keyset_page_outbox(spark: SparkSession, base_dir: str, cursor: int = -1, n: int = 1000) -> DataFrame:
    """The next ``n`` outbox rows after ``cursor`` by id."""
    return keyset_page(load_sources(spark, base_dir).bonus_outbox, "id", cursor, n)


def documents_since(order_docs: DataFrame, cursor: str) -> DataFrame:
    """Order versions updated strictly after ``cursor``.

    The text comparison on the stored column is pushed to the Parquet scan and prunes row
    groups; it compares whole seconds in the stored form, whatever form the cursor has, and
    is implied by the exact comparison of parsed timestamps that follows.
    """
    t = F.lit(cursor).cast("timestamp_ntz")
    second = datetime.fromisoformat(cursor).strftime("%Y-%m-%d %H:%M:%S")
    return (order_docs.where(F.col("update_ts") >= F.lit(second))
            .withColumn("ts", parse_ts("update_ts")).where(F.col("ts") > t)
            .select("_id", F.col("ts").alias("update_ts"), "final_status"))


def scan_documents_since(spark: SparkSession, base_dir: str, cursor: str = DEFAULT_DOCUMENT_CURSOR) -> DataFrame:
    """Order document versions updated strictly after a timestamp cursor."""
    return documents_since(load_sources(spark, base_dir).order_docs, cursor)


def offset_page_documents(spark: SparkSession, base_dir: str, skip: int = 0, n: int = 513) -> DataFrame:
    """One page of distinct order versions sorted by (update time, id).

    The first page is a top-n read; a later one sorts the versions into ranges and reads its own.
    """
    v = (load_sources(spark, base_dir).order_docs.dropDuplicates(["_id", "update_ts"])
         .select("_id", parse_ts("update_ts").alias("update_ts"), "final_status"))
    page = SortedPages(v, ["update_ts", "_id"]).page(skip, n) if skip else offset_page(v, ["update_ts", "_id"], 0, n)
    return page.select("position", "_id", "update_ts", "final_status")


# --------------------------------------------------------------------------- API snapshots

API_PAGE_SIZE = 50


def couriers_api_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Full snapshot of the couriers list as served in pages of 50 sorted by id.

    The list the API serves is the latest pulled record per courier; each courier's page
    is its 0-based position in id order divided by the page size.
    """
    latest = latest_by_key(load_sources(spark, base_dir).courier_feed, ["_id"], ["pulled_at"]).select("_id", "name")
    ranked = with_global_position(latest, ["_id"])
    return ranked.select("_id", "name", (F.col("position") / API_PAGE_SIZE).cast("int").alias("page"))


def deliveries_in_window(delivery_feed: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Deliveries with ``start <= delivery_ts < end``, one per delivery id (latest pull).

    The latest pull is chosen first, and its time alone decides. Half-open windows then
    partition the deliveries: adjacent slices never lose or repeat one.
    """
    ts = parse_ts("delivery_ts")
    lo = F.lit(start).cast("timestamp_ntz")
    hi = F.lit(end).cast("timestamp_ntz")
    latest = latest_by_key(delivery_feed, ["delivery_id"], ["pulled_at"]).withColumn("delivery_ts", ts)
    return latest.where((F.col("delivery_ts") >= lo) & (F.col("delivery_ts") < hi)).select("delivery_id", "order_id", "order_ts", "courier_id", "address", "delivery_ts", "rate",
                         "sum", "tip_sum")


def deliveries_time_window(spark: SparkSession, base_dir: str, start: datetime | None = None,
                           end: datetime | None = None) -> DataFrame:
    """Deliveries in ``[start, end)``; by default the 7 days before the latest delivery time."""
    feed = load_sources(spark, base_dir).delivery_feed
    if start is None or end is None:
        latest = feed.select(F.max(parse_ts("delivery_ts")).alias("t")).first()["t"]
        if latest is None:
            return deliveries_in_window(feed, datetime(1970, 1, 1), datetime(1970, 1, 1))
        end = end or latest
        start = start or latest - timedelta(days=7)
    return deliveries_in_window(feed, start, end)


# --------------------------------------------------------------------------- cursors

DEFAULT_CURSORS = {"outbox": "-1", "orders": "2022-01-01 00:00:00", "deliveries": "2022-01-01 00:00:00"}


def high_water_marks(bonus_outbox: DataFrame, order_docs: DataFrame, delivery_feed: DataFrame,
                     cursors: dict[str, str]) -> DataFrame:
    """Per staging job, the cursor after its batch (rows strictly after the old cursor).

    An empty batch keeps the old cursor. Timestamps print as ``YYYY-MM-DD HH:MM:SS``.
    """
    old_id = int(cursors["outbox"])
    outbox = bonus_outbox.where(F.col("id") > old_id).agg(
        F.max("id").alias("m"), F.count(F.lit(1)).alias("n")).select(
        F.lit("outbox").alias("job_name"),
        F.coalesce(F.col("m").cast("string"), F.lit(str(old_id))).alias("new_cursor"), F.col("n").alias("batch_rows"))

    def ts_job(name, df, col):
        old = cursors[name]
        ts = parse_ts(col)
        b = df.withColumn("__t", ts).where(F.col("__t") > F.lit(old).cast("timestamp_ntz"))
        return b.agg(F.max("__t").alias("m"), F.count(F.lit(1)).alias("n")).select(
            F.lit(name).alias("job_name"), F.coalesce(format_ts(F.col("m")), F.lit(old)).alias("new_cursor"),
            F.col("n").alias("batch_rows"))

    return (outbox.unionByName(ts_job("orders", order_docs, "update_ts"))
            .unionByName(ts_job("deliveries", delivery_feed, "delivery_ts")))


def job_high_water_marks(spark: SparkSession, base_dir: str, cursors: dict[str, str] | None = None) -> DataFrame:
    """New cursors of the outbox, order and delivery staging jobs after one batch."""
    src = load_sources(spark, base_dir)
    return high_water_marks(src.bonus_outbox, src.order_docs, src.delivery_feed, {**DEFAULT_CURSORS, **(cursors or {})})


# --------------------------------------------------------------------------- validation

DELIVERY_RULES = ["order_id_missing", "delivery_id_missing", "courier_id_missing", "delivery_ts_bad",
                  "order_ts_bad", "rate_bad", "sum_bad", "tip_bad"]


def delivery_reasons(feed: DataFrame) -> DataFrame:
    """Add ``reasons`` (failed rule names in rule order) and ``valid`` to feed records."""
    def missing(c):
        return F.col(c).isNull() | (F.trim(F.col(c)) == "")

    def bad_ts(c):
        return F.col(c).isNull() | ~F.col(c).rlike(TIMESTAMP_PATTERN) | F.col(c).try_cast("timestamp_ntz").isNull()

    checks = [missing("order_id"), missing("delivery_id"), missing("courier_id"), bad_ts("delivery_ts"),
              bad_ts("order_ts"), F.col("rate").isNull() | ~F.col("rate").between(1, 5),
              F.col("sum").isNull() | (F.col("sum") < 0), F.col("tip_sum") < 0]
    reasons = F.array_compact(F.array(*[F.when(c, F.lit(name)) for c, name in zip(checks, DELIVERY_RULES)]))
    return feed.withColumn("reasons", reasons).withColumn("valid", F.size("reasons") == 0)


def write_checked_records(feed: DataFrame, root: str) -> tuple[DataFrame, DataFrame, dict[str, int]]:
    """Write the feed split by validity in one pass over it.

    Returns the valid records, the rejected ones with their reasons (the quarantine) and how
    many of each were written.
    """
    seen = Observation("checked_records")
    checked = delivery_reasons(feed)
    checked.observe(seen, F.count_if("valid").alias("valid"), F.count_if(~F.col("valid")).alias("rejected")).write.partitionBy("valid").parquet(root)
    written = feed.sparkSession.read.schema(checked.schema).parquet(root)
    return written.where("valid").drop("reasons", "valid"), written.where(~F.col("valid")).drop("valid"), seen.get


def validate_delivery_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every delivery feed record with its validity and the reasons it fails, written for the
    loads that follow (valid) and to the quarantine (rejected)."""
    root = f"{checkpoint_root(spark)}/larder/deliveries-{uuid.uuid4().hex}"
    valid, rejected, _ = write_checked_records(load_sources(spark, base_dir).delivery_feed, root)
    fine = valid.select("delivery_id", "pulled_at", F.lit(True).alias("valid"), F.array().cast("array<string>").alias("reasons"))
    return fine.union(rejected.select("delivery_id", "pulled_at", F.lit(False), "reasons"))



# ---------------------------------------------------------------- the same results in DuckDB SQL, for tests

STAGE_BONUS_RANKS_SQL = "SELECT DISTINCT ON (id) * FROM bonus_ranks"
STAGE_BONUS_USERS_SQL = "SELECT DISTINCT ON (id) * FROM bonus_users"
STAGE_BONUS_EVENTS_SQL = "SELECT DISTINCT ON (id) * FROM bonus_outbox"
SCAN_OUTBOX_SINCE_ID_SQL = "SELECT * FROM bonus_outbox WHERE id > -1"
KEYSET_PAGE_OUTBOX_SQL = "SELECT * FROM bonus_outbox WHERE id > -1 ORDER BY id LIMIT 1000"
SCAN_DOCUMENTS_SINCE_SQL = """
SELECT _id, CAST(update_ts AS TIMESTAMP) AS update_ts, final_status FROM order_docs
WHERE CAST(update_ts AS TIMESTAMP) > TIMESTAMP '""" + DEFAULT_DOCUMENT_CURSOR + """'
"""
OFFSET_PAGE_DOCUMENTS_SQL = """
WITH v AS (SELECT DISTINCT _id, CAST(update_ts AS TIMESTAMP) AS update_ts, final_status FROM order_docs)
SELECT CAST(row_number() OVER (ORDER BY update_ts, _id) - 1 AS BIGINT) AS position, _id, update_ts, final_status
FROM v QUALIFY position < 513
"""
COURIERS_API_SNAPSHOT_SQL = """
WITH l AS (SELECT _id, name FROM courier_feed QUALIFY row_number() OVER (PARTITION BY _id ORDER BY pulled_at DESC) = 1)
SELECT _id, name, CAST((row_number() OVER (ORDER BY _id) - 1) // 50 AS INTEGER) AS page FROM l
"""
DELIVERIES_TIME_WINDOW_SQL = """
WITH f AS (SELECT *, TRY_CAST(delivery_ts AS TIMESTAMP) AS dts FROM delivery_feed),
b AS (SELECT max(dts) AS latest FROM f)
SELECT delivery_id, order_id, order_ts, courier_id, address, dts AS delivery_ts, rate, sum, tip_sum
FROM (FROM f QUALIFY row_number() OVER (PARTITION BY delivery_id ORDER BY pulled_at DESC) = 1), b
WHERE dts >= latest - INTERVAL 7 DAY AND dts < latest
"""
JOB_HIGH_WATER_MARKS_SQL = """
SELECT 'outbox' AS job_name, coalesce(CAST(max(id) AS VARCHAR), '-1') AS new_cursor, count(*) AS batch_rows
FROM bonus_outbox WHERE id > -1
UNION ALL
SELECT 'orders', coalesce(strftime(max(CAST(update_ts AS TIMESTAMP)), '%Y-%m-%d %H:%M:%S'), '2022-01-01 00:00:00'), count(*)
FROM order_docs WHERE CAST(update_ts AS TIMESTAMP) > TIMESTAMP '2022-01-01 00:00:00'
UNION ALL
SELECT 'deliveries', coalesce(strftime(max(TRY_CAST(delivery_ts AS TIMESTAMP)), '%Y-%m-%d %H:%M:%S'), '2022-01-01 00:00:00'),
       count(*)
FROM delivery_feed WHERE TRY_CAST(delivery_ts AS TIMESTAMP) > TIMESTAMP '2022-01-01 00:00:00'
"""
VALIDATE_DELIVERY_RECORDS_SQL = r"""
SELECT delivery_id, pulled_at, len(r) = 0 AS valid, r AS reasons FROM (
  SELECT delivery_id, pulled_at, list_filter([
    CASE WHEN order_id IS NULL OR trim(order_id) = '' THEN 'order_id_missing' END,
    CASE WHEN delivery_id IS NULL OR trim(delivery_id) = '' THEN 'delivery_id_missing' END,
    CASE WHEN courier_id IS NULL OR trim(courier_id) = '' THEN 'courier_id_missing' END,
    CASE WHEN delivery_ts IS NULL OR NOT regexp_full_match(delivery_ts, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?')
              OR TRY_CAST(delivery_ts AS TIMESTAMP) IS NULL THEN 'delivery_ts_bad' END,
    CASE WHEN order_ts IS NULL OR NOT regexp_full_match(order_ts, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?')
              OR TRY_CAST(order_ts AS TIMESTAMP) IS NULL THEN 'order_ts_bad' END,
    CASE WHEN rate IS NULL OR rate NOT BETWEEN 1 AND 5 THEN 'rate_bad' END,
    CASE WHEN sum IS NULL OR sum < 0 THEN 'sum_bad' END,
    CASE WHEN tip_sum < 0 THEN 'tip_bad' END], lambda x: x IS NOT NULL) AS r
  FROM delivery_feed)
"""
