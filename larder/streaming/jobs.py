"""Structured Streaming versions of the warehouse loads.

Sources are read with the file source (``readStream.parquet``) from a landing folder, so
new files are picked up as they land and progress is kept in the checkpoint. Stateful
steps use Spark's state store (streaming aggregation and ``dropDuplicates``) without a
watermark: a late record still changes the result instead of being dropped. Results leave
through :class:`BatchSink`, which makes every micro-batch write idempotent, so a
query restarted from its checkpoint neither loses nor repeats a batch.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from larder.functions.timefmt import parse_ts
from larder.operators.latest import latest_by_key
from larder.plans import model as m
from larder.plans.loyalty import transaction_lines
from larder.plans.layers import LayerStore
from larder.plans.warehouse import refresh
from larder.session import checkpoint_root
from larder.sources.tables import SOURCE_SCHEMAS, SOURCE_TABLES, Sources

class BatchSink:
    """An idempotent ``foreachBatch`` sink: a Parquet table with one partition per micro-batch.

    A batch that is run again after a failure overwrites its own partition, so the table holds
    every batch exactly once.
    """

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType):
        self.spark = spark
        self.root = root
        self.schema = T.StructType([*schema.fields, T.StructField("batch_id", T.LongType())])
        spark.createDataFrame([], self.schema).write.mode("ignore").partitionBy("batch_id").parquet(root)

    def write(self, df: DataFrame, batch_id: int) -> None:
        (df.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(self.root))

    def read(self) -> DataFrame:
        """The rows of all batches, with their ``batch_id``."""
        return self.spark.read.schema(self.schema).parquet(self.root)


def landing_stream(spark: SparkSession, landing_dir: str, table: str, files_per_batch: int | None = None,
                   folders: bool = False) -> DataFrame:
    """Stream one source table's files from ``landing_dir`` in arrival order.

    By default the landing folder holds ``<table>.parquet`` for each table (as the sources
    are exported), a single file or a folder of part files; with ``folders`` each table lands as part files in its own
    ``<table>`` subfolder, one or more files per delivery.
    """
    reader = spark.readStream.schema(SOURCE_SCHEMAS[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if folders:
        return reader.parquet(f"{landing_dir.rstrip('/')}/{table}")
    # a glob path, as a stream can't be opened on a single file by its name
    return reader.parquet(f"{landing_dir.rstrip('/')}/{{{table}.parquet}}")


def _run(query_df: DataFrame, sink, checkpoint: str, mode: str = "append") -> StreamingQuery:
    q = (query_df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
         .foreachBatch(sink).trigger(availableNow=True).start())
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
    return q


def _scratch(spark: SparkSession, job: str) -> str:
    return f"{checkpoint_root(spark)}/larder/streams/{job}-{uuid.uuid4().hex[:12]}"


# --------------------------------------------------------------------------- keyed latest state

DEDUP_DELIVERY_COLUMNS = ["delivery_id", "order_id", "courier_id", "delivery_ts", "rate", "sum", "tip_sum", "pulled_at"]


def latest_deliveries_stream(deliveries: DataFrame) -> DataFrame:
    """Per delivery id, the record with the greatest ``pulled_at`` so far (update mode)."""
    rec = F.struct(*[c for c in DEDUP_DELIVERY_COLUMNS if c != "delivery_id"])
    return deliveries.groupBy("delivery_id").agg(F.max_by(rec, "pulled_at").alias("r")).select("delivery_id", "r.*")


def dedup_deliveries(spark: SparkSession, landing_dir: str, root: str, files_per_batch: int | None = None,
                     folders: bool = False) -> DataFrame:
    """Run (or resume) the delivery dedup stream and return one row per delivery id."""
    sink = BatchSink(spark, f"{root}/out", _schema_of(spark, latest_deliveries_stream,
                                                              SOURCE_SCHEMAS["delivery_feed"]))
    _run(latest_deliveries_stream(landing_stream(spark, landing_dir, "delivery_feed", files_per_batch, folders)),
         sink.write, f"{root}/checkpoint", "update")
    return latest_by_key(sink.read(), ["delivery_id"], ["pulled_at"]).select(*DEDUP_DELIVERY_COLUMNS)


def stream_dedup_deliveries(spark: SparkSession, base_dir: str) -> DataFrame:
    """The delivery feed read as a stream, each delivery emitted once with its latest pull."""
    return dedup_deliveries(spark, base_dir, _scratch(spark, "dedup-deliveries"))


ORDER_STATE_COLUMNS = ["order_id", "update_ts", "final_status", "restaurant_id", "user_id", "items"]


def order_state_stream(orders: DataFrame) -> DataFrame:
    """Per order, the version with the greatest ``update_ts`` so far (update mode)."""
    v = orders.select(F.col("_id").alias("order_id"), parse_ts("update_ts").alias("update_ts"), "final_status",
                      F.col("restaurant.id").alias("restaurant_id"), F.col("user.id").alias("user_id"),
                      F.size(F.coalesce("order_items", F.array())).alias("items"))
    rec = F.struct("update_ts", "final_status", "restaurant_id", "user_id", "items")
    return v.groupBy("order_id").agg(F.max_by(rec, "update_ts").alias("r")).select("order_id", "r.*")


def latest_order_states(spark: SparkSession, landing_dir: str, root: str, files_per_batch: int | None = None,
                        folders: bool = False) -> DataFrame:
    sink = BatchSink(spark, f"{root}/out", _schema_of(spark, order_state_stream, SOURCE_SCHEMAS["order_docs"]))
    _run(order_state_stream(landing_stream(spark, landing_dir, "order_docs", files_per_batch, folders)),
         sink.write, f"{root}/checkpoint", "update")
    return latest_by_key(sink.read(), ["order_id"], ["update_ts"]).select(*ORDER_STATE_COLUMNS)


def stream_latest_order_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each order's current state maintained from the order change log read as a stream."""
    return latest_order_states(spark, base_dir, _scratch(spark, "order-state"))


# --------------------------------------------------------------------------- running counts

def courier_daily_stream(deliveries: DataFrame) -> DataFrame:
    """Running deliveries and tips per courier and delivery day; a delivery id counts once
    (its first-arriving record, kept in the dedup state without a watermark)."""
    once = deliveries.dropDuplicates(["delivery_id"])
    return once.groupBy("courier_id", F.to_date(parse_ts("delivery_ts")).alias("day")).agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.sum(F.coalesce(F.col("tip_sum"), F.lit(0))).cast("decimal(18,2)").alias("tips"))


def courier_daily_counts(spark: SparkSession, landing_dir: str, root: str, files_per_batch: int | None = None,
                         folders: bool = False) -> DataFrame:
    sink = BatchSink(spark, f"{root}/out", _schema_of(spark, courier_daily_stream,
                                                              SOURCE_SCHEMAS["delivery_feed"]))
    _run(courier_daily_stream(landing_stream(spark, landing_dir, "delivery_feed", files_per_batch, folders)),
         sink.write, f"{root}/checkpoint", "update")
    return latest_by_key(sink.read(), ["courier_id", "day"], ["batch_id"]).select(
        "courier_id", "day", "deliveries", "tips")


def stream_courier_daily_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running count of deliveries per courier and delivery day, fed by the delivery stream."""
    return courier_daily_counts(spark, base_dir, _scratch(spark, "courier-daily"))


# --------------------------------------------------------------------------- stateless parse

def bonus_lines_stream(spark: SparkSession, landing_dir: str, root: str, files_per_batch: int | None = None,
                       folders: bool = False) -> tuple[DataFrame, DataFrame]:
    """Parse the outbox stream into bonus lines; malformed payloads go to a quarantine sink.
    Returns (lines, quarantine) over every micro-batch."""
    outbox_schema = SOURCE_SCHEMAS["bonus_outbox"]
    empty = spark.createDataFrame([], outbox_schema)
    lines_sink = BatchSink(spark, f"{root}/lines", transaction_lines(empty).schema)
    bad_schema = T.StructType([*outbox_schema.fields, T.StructField("reason", T.StringType())])
    bad_sink = BatchSink(spark, f"{root}/quarantine", bad_schema)

    def per_batch(df: DataFrame, batch_id: int) -> None:
        parsed = m.bonus_transactions(df).select("id", "malformed")
        bad = df.join(parsed.where("malformed").select("id"), "id", "left_semi").withColumn(
            "reason", F.lit("malformed_json"))
        bad_sink.write(bad, batch_id)
        lines_sink.write(transaction_lines(df), batch_id)

    _run(landing_stream(spark, landing_dir, "bonus_outbox", files_per_batch, folders), per_batch,
         f"{root}/checkpoint")
    return lines_sink.read().drop("batch_id"), bad_sink.read().drop("batch_id")


def stream_bonus_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """The outbox parsed as a stream into bonus lines, malformed payloads quarantined."""
    lines, _ = bonus_lines_stream(spark, base_dir, _scratch(spark, "bonus-lines"))
    return lines


# --------------------------------------------------------------------------- whole warehouse

STREAMED_SOURCES = ["courier_feed", "user_docs", "restaurant_docs", "order_docs", "bonus_outbox", "delivery_feed"]


# Row encoding of the unified stream: timestamps keep all six fractional digits.
_ROW_JSON = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def tag_rows(df: DataFrame, table: str) -> DataFrame:
    """Rows of one source table as (source, JSON of the row), read back by :func:`split_sources`."""
    return df.select(F.lit(table).alias("source"), F.to_json(F.struct(*df.columns), _ROW_JSON).alias("row"))


def unified_source_stream(spark: SparkSession, landing_dir: str, files_per_batch: int | None = None,
                          folders: bool = False) -> DataFrame:
    """One stream over every source table: each row as (source, JSON of the row).

    The tables' file streams are unioned, so one trigger reads whatever landed in any of
    them and a micro-batch is a consistent slice across sources with one checkpoint.
    """
    unified = None
    for table in STREAMED_SOURCES:
        tagged = tag_rows(landing_stream(spark, landing_dir, table, files_per_batch, folders), table)
        unified = tagged if unified is None else unified.unionByName(tagged)
    return unified


def split_sources(df: DataFrame) -> Sources:
    """The per-table rows of a unified micro-batch (tables absent from it are empty)."""
    frames = {}
    for table in SOURCE_TABLES:
        rows = df.where(F.col("source") == table).select(F.from_json("row", SOURCE_SCHEMAS[table], _ROW_JSON).alias("r"))
        frames[table] = rows.select("r.*")
    return Sources(**frames)


def warehouse_streams(spark: SparkSession, landing_dir: str, store: LayerStore, root: str,
                      files_per_batch: int | None = None, folders: bool = False) -> LayerStore:
    """Keep all layer tables current from the sources' streams.

    Every micro-batch of the unified source stream is applied as one run of the warehouse: rows
    whose parent has not come are held in the change logs and loaded once it does. A run is
    idempotent, so a micro-batch executed again after a restart adds nothing.
    """
    def apply(df: DataFrame, batch_id: int) -> None:
        df.persist()
        refresh(store, split_sources(df), sources=set(STREAMED_SOURCES))
        df.unpersist()

    _run(unified_source_stream(spark, landing_dir, files_per_batch, folders), apply, f"{root}/checkpoint")
    return store


def stream_warehouse(spark: SparkSession, base_dir: str) -> DataFrame:
    """The monthly courier ledger kept current by streaming every source into the warehouse."""
    root = _scratch(spark, "warehouse")
    return warehouse_streams(spark, base_dir, LayerStore(spark, f"{root}/tables").create(), root).read("dm_courier_ledger")


def _schema_of(spark: SparkSession, transform, input_schema: T.StructType) -> T.StructType:
    return transform(spark.createDataFrame([], input_schema)).schema


# ---------------------------------------------------------------- the same results in DuckDB SQL, for tests

STREAM_DEDUP_DELIVERIES_SQL = """
SELECT delivery_id, order_id, courier_id, delivery_ts, rate, sum, tip_sum, pulled_at FROM delivery_feed
QUALIFY row_number() OVER (PARTITION BY delivery_id ORDER BY pulled_at DESC) = 1
"""

STREAM_LATEST_ORDER_STATE_SQL = """
SELECT _id AS order_id, CAST(update_ts AS TIMESTAMP) AS update_ts, final_status, restaurant.id AS restaurant_id,
       "user".id AS user_id, CAST(coalesce(len(order_items), 0) AS INTEGER) AS items
FROM order_docs QUALIFY row_number() OVER (PARTITION BY _id ORDER BY CAST(update_ts AS TIMESTAMP) DESC) = 1
"""

STREAM_COURIER_DAILY_COUNTS_SQL = r"""
WITH d AS (SELECT * FROM delivery_feed QUALIFY row_number() OVER (PARTITION BY delivery_id ORDER BY pulled_at) = 1)
SELECT courier_id,
       CAST(CASE WHEN regexp_full_match(delivery_ts, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?')
                 THEN TRY_CAST(delivery_ts AS TIMESTAMP) END AS DATE) AS day,
       CAST(count(*) AS BIGINT) AS deliveries, CAST(sum(coalesce(tip_sum, 0)) AS DECIMAL(18,2)) AS tips
FROM d GROUP BY ALL
"""
