"""The eight raw source tables, as the loads receive them.

Each source is one Parquet table ``<base_dir>/<name>.parquet``. Schemas are fixed here and
checked on read, so a drifted export fails at the scan instead of deep inside a job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MONEY = T.DecimalType(14, 2)

MENU_ITEM = T.StructType([
    T.StructField("_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("price", MONEY),
])

ORDER_ITEM = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("price", MONEY),
    T.StructField("quantity", T.IntegerType()),
])

SOURCE_SCHEMAS: dict[str, T.StructType] = {
    # loyalty database
    "bonus_ranks": T.StructType([
        T.StructField("id", T.IntegerType()),
        T.StructField("name", T.StringType()),
        T.StructField("bonus_percent", T.DecimalType(19, 5)),
        T.StructField("min_payment_threshold", T.DecimalType(19, 5)),
    ]),
    "bonus_users": T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("order_user_id", T.StringType()),
    ]),
    "bonus_outbox": T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("event_ts", T.TimestampNTZType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("event_value", T.StringType()),
    ]),
    # order system document change logs
    "user_docs": T.StructType([
        T.StructField("_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("login", T.StringType()),
        T.StructField("update_ts", T.StringType()),
    ]),
    "restaurant_docs": T.StructType([
        T.StructField("_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("menu", T.ArrayType(MENU_ITEM)),
        T.StructField("update_ts", T.StringType()),
    ]),
    "order_docs": T.StructType([
        T.StructField("_id", T.StringType()),
        T.StructField("date", T.StringType()),
        T.StructField("update_ts", T.StringType()),
        T.StructField("final_status", T.StringType()),
        T.StructField("restaurant", T.StructType([T.StructField("id", T.StringType())])),
        T.StructField("user", T.StructType([T.StructField("id", T.StringType())])),
        T.StructField("order_items", T.ArrayType(ORDER_ITEM)),
    ]),
    # delivery service REST feed, as pulled
    "courier_feed": T.StructType([
        T.StructField("_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("pulled_at", T.TimestampNTZType()),
    ]),
    "delivery_feed": T.StructType([
        T.StructField("order_id", T.StringType()),
        T.StructField("order_ts", T.StringType()),
        T.StructField("delivery_id", T.StringType()),
        T.StructField("courier_id", T.StringType()),
        T.StructField("address", T.StringType()),
        T.StructField("delivery_ts", T.StringType()),
        T.StructField("rate", T.IntegerType()),
        T.StructField("sum", MONEY),
        T.StructField("tip_sum", MONEY),
        T.StructField("pulled_at", T.TimestampNTZType()),
    ]),
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one source table with its fixed schema from :data:`SOURCE_SCHEMAS`.

    Giving the schema skips footer-based inference (no schema merge over many files); a
    file whose columns do not have these types fails at the scan.
    """
    reader = spark.read
    expected = SOURCE_SCHEMAS.get(name)
    if expected is not None:
        reader = reader.schema(expected)
    return reader.parquet(table_path(base_dir, name))


SOURCE_TABLES = tuple(SOURCE_SCHEMAS)


class Sources:
    """The raw inputs of one warehouse run, one DataFrame per source table.

    Tables are either given (``Sources(order_docs=df, ...)``) or read on first use through
    ``loader``, so a job only plans scans of the tables it touches.
    """

    def __init__(self, loader=None, **frames: DataFrame):
        unknown = set(frames) - set(SOURCE_TABLES)
        if unknown:
            raise TypeError(f"unknown source tables: {sorted(unknown)}")
        if loader is None and set(frames) != set(SOURCE_TABLES):
            raise TypeError(f"missing source tables: {sorted(set(SOURCE_TABLES) - set(frames))}")
        self._frames = dict(frames)
        self._loader = loader

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SOURCE_TABLES:
            raise AttributeError(name)
        if name not in self._frames:
            self._frames[name] = self._loader(name)
        return self._frames[name]

    def replace(self, **changes: DataFrame) -> "Sources":
        frames = {n: getattr(self, n) for n in SOURCE_TABLES}
        frames.update(changes)
        return Sources(**frames)


def load_sources(spark: SparkSession, base_dir: str) -> Sources:
    """The source tables under ``base_dir``, read lazily on first use."""
    return Sources(loader=lambda name: read_table(spark, base_dir, name))
