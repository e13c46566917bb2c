"""Order-system collections exported as JSON lines (one document per line).

Exports write identifiers and times in extended JSON: ``{"$oid": "<24 hex>"}``,
``{"$date": "2022-01-01T10:00:00.000Z"}`` and ``{"$numberDecimal": "12.50"}``. The reader
unwraps them with regular expressions on the line text (object ids to their hex text, dates
to ``YYYY-MM-DD HH:MM:SS[.fff]`` text with the zone designator dropped, decimals to bare
numbers), then parses each line once with the collection's fixed schema. The lines are read
with ``spark.read.text``, so a large export is split across tasks like any text file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.sources.tables import SOURCE_SCHEMAS

# Collections of the order system and their source tables.
COLLECTIONS = {"users": "user_docs", "restaurants": "restaurant_docs", "orders": "order_docs"}

OID = r'\{\s*"\$oid"\s*:\s*"([0-9a-fA-F]{24})"\s*\}'
DATE = r'\{\s*"\$date"\s*:\s*"(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(\.\d{1,6})?(Z|[+-]\d{2}:?\d{2})?"\s*\}'
DECIMAL = r'\{\s*"\$numberDecimal"\s*:\s*"(-?\d+(\.\d+)?)"\s*\}'


def unwrap_extended_json(line):
    """Replace extended-JSON wrappers by plain JSON values in a line of text."""
    out = F.regexp_replace(line, OID, '"$1"')
    out = F.regexp_replace(out, DATE, '"$1 $2$3"')
    return F.regexp_replace(out, DECIMAL, "$1")


def read_document_export(spark: SparkSession, path: str, collection: str) -> DataFrame:
    """A JSON-lines export of ``users``, ``restaurants`` or ``orders`` as its source table.

    Lines that are not JSON documents come back with every field null; blank lines are
    skipped.
    """
    table = COLLECTIONS[collection]
    schema = SOURCE_SCHEMAS[table]
    lines = spark.read.text(path).where(F.trim("value") != "")
    doc = F.from_json(unwrap_extended_json(F.col("value")), schema)
    return lines.select(doc.alias("d")).select("d.*")
