"""Typed parsing of the loyalty outbox's JSON payloads.

Each event type has one payload schema. Identifiers are read as text and cast, because the
outbox writes numbers sometimes bare and sometimes quoted (``"user_id": "123"``); money is
read straight into ``decimal`` so its digits stay exact. Text that is not valid JSON is
kept in a corrupt-record field, which is how malformed payloads are recognised with a
single parse.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

MONEY = T.DecimalType(14, 2)
CORRUPT_FIELD = "_corrupt"

PRODUCT_PAYMENT = T.StructType([
    T.StructField("product_id", T.StringType()),
    T.StructField("price", MONEY),
    T.StructField("quantity", T.StringType()),
    T.StructField("product_cost", MONEY),
    T.StructField("bonus_payment", MONEY),
    T.StructField("bonus_grant", MONEY),
])

PAYLOAD_SCHEMAS: dict[str, T.StructType] = {
    "bonus_transaction": T.StructType([
        T.StructField("user_id", T.StringType()),
        T.StructField("order_id", T.StringType()),
        T.StructField("order_date", T.StringType()),
        T.StructField("product_payments", T.ArrayType(PRODUCT_PAYMENT)),
        T.StructField(CORRUPT_FIELD, T.StringType()),
    ]),
    "user_balance": T.StructType([
        T.StructField("user_id", T.StringType()),
        T.StructField("balance", MONEY),
        T.StructField(CORRUPT_FIELD, T.StringType()),
    ]),
    "user_rank": T.StructType([
        T.StructField("user_id", T.StringType()),
        T.StructField("rank_id", T.StringType()),
        T.StructField("rank_name", T.StringType()),
        T.StructField("rank_award", T.DecimalType(19, 5)),
        T.StructField(CORRUPT_FIELD, T.StringType()),
    ]),
}


def parse_payload(event_value: Column | str, event_type: str) -> Column:
    """Parse a payload into the struct of its event type; malformed text sets ``_corrupt``."""
    c = F.col(event_value) if isinstance(event_value, str) else event_value
    return F.from_json(c, PAYLOAD_SCHEMAS[event_type],
                       {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT_FIELD})


def is_malformed(parsed: Column) -> Column:
    return parsed.isNull() | parsed[CORRUPT_FIELD].isNotNull()


def as_bigint(text: Column) -> Column:
    """A JSON integer read as text (bare ``123`` or quoted ``"123"``) as ``bigint``."""
    return F.trim(text).try_cast("bigint")
