"""Reading order-system collections exported as extended-JSON lines."""

import os
import tempfile
from decimal import Decimal

from larder.plans import model as m
from larder.sources.documents import read_document_export

# made-up export lines in the order system's extended-JSON form
ORDERS = [
    '{"_id": {"$oid": "61d0498b0300000000000001"}, "date": {"$date": "2022-01-01T12:31:07.250Z"}, '
    '"update_ts": {"$date": "2022-01-01T13:34:35Z"}, "final_status": "CLOSED", '
    '"restaurant": {"id": {"$oid": "6194eed1010000000000000f"}}, "user": {"id": {"$oid": "628cadea0400000000000038"}}, '
    '"order_items": [{"id": {"$oid": "6194eed102000000000249fa"}, "name": "Crispy wrap", '
    '"price": {"$numberDecimal": "799.90"}, "quantity": 2}]}',
    '',
    '{"_id": {"$oid": "61d0498b0300000000000001"}, "date": "2022-01-01 12:31:07", "update_ts": "2022-01-01 12:40:00", '
    '"final_status": "OPEN", "restaurant": {"id": "6194eed1010000000000000f"}, "user": {"id": "628cadea0400000000000038"}, '
    '"order_items": []}',
    'not a document',
]


def test_orders_export(spark):
    folder = tempfile.mkdtemp(prefix="export-", dir="/tmp")
    with open(os.path.join(folder, "orders.jsonl"), "w") as f:
        f.write("\n".join(ORDERS) + "\n")
    docs = read_document_export(spark, folder, "orders")
    rows = docs.collect()
    assert len(rows) == 3
    first = [r for r in rows if r["final_status"] == "CLOSED"][0]
    assert first["_id"] == "61d0498b0300000000000001" and first["date"] == "2022-01-01 12:31:07.250"
    assert first["update_ts"] == "2022-01-01 13:34:35" and first["restaurant"]["id"] == "6194eed1010000000000000f"
    assert first["order_items"][0]["price"] == Decimal("799.90")
    states = m.order_states(docs.where("_id IS NOT NULL")).collect()
    assert len(states) == 1 and states[0]["final_status"] == "CLOSED"
