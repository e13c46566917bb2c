"""Paged REST list endpoints as a Spark data source.

``spark.read.format("paged_api")`` reads a list endpoint that pages with ``limit`` and
``offset`` (at most ``page_size`` records per request) into a DataFrame, in parallel: input
partition *p* of *N* requests pages *p*, *p+N*, *p+2N*, ... until it receives an empty page.
With ``from`` and ``to`` options (an endpoint filtering on a half-open time range
``[from, to)``), the range is cut into one slice per partition and each slice is paged on
its own, sorted by id, so records sharing a timestamp never straddle a page edge unseen.

``spark.readStream.format("paged_api")`` follows such a time-range endpoint: ``time_field`` names the
records' time, and the stream's offset is the latest time seen. Each micro-batch reads the half-open
range from the last offset to the newest one, so a stream restarted from its checkpoint goes on where
it stopped. Records of the very latest second come once a later record exists.

Options:

* ``url`` (required), ``page_size`` (default 50), ``partitions`` (default 4),
* ``sort_field`` (default ``_id``), ``params``: JSON object of extra query parameters,
* ``headers``: JSON object of request headers (API keys and the like),
* ``from`` / ``to``: ``YYYY-MM-DD HH:MM:SS`` bounds of a time-range endpoint; without ``to`` the
  range is open and its pages are shared out among the partitions,
* ``attempts`` (default 5): tries per request; the pause after a failure doubles from one second,
* ``fetcher``: ``module:function`` taking ``(url, params, headers)`` and returning a list of
  dicts; the default performs an HTTP GET and decodes a JSON list.

The schema must be given (``.schema(...)``); fields missing from a record read as null.
"""

from __future__ import annotations

import importlib
import json
import time
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal
from urllib.parse import urlencode
from urllib.request import Request, urlopen

from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, InputPartition
from pyspark.sql.types import DataType, DecimalType, FractionalType, StructType

TS_FORMAT = "%Y-%m-%d %H:%M:%S"


def http_get_json(url: str, params: dict, headers: dict) -> list[dict]:
    """GET ``url`` with ``params`` as the query string and decode a JSON list."""
    query = urlencode({k: v for k, v in params.items() if v is not None})
    with urlopen(Request(f"{url}?{query}", headers=headers), timeout=60) as resp:
        return json.loads(resp.read().decode("utf-8"), parse_float=Decimal)


def with_retries(fetch, attempts: int, pause: float = 1.0):
    """``fetch`` that is tried again after network errors, with a pause that doubles each time."""
    def call(*args):
        for attempt in range(attempts):
            try:
                return fetch(*args)
            except OSError:
                if attempt == attempts - 1:
                    raise
                time.sleep(pause * 2 ** attempt)
    return call


def convert(value, kind: DataType):
    """A decoded JSON value as the column type needs it; numbers become exact decimals or floats."""
    if value is None:
        return None
    if isinstance(kind, DecimalType):
        return Decimal(str(value)).quantize(Decimal(1).scaleb(-kind.scale), ROUND_HALF_UP)
    return float(value) if isinstance(kind, FractionalType) else value


def _load_fetcher(spec: str | None):
    if not spec:
        return http_get_json
    module, _, func = spec.partition(":")
    return getattr(importlib.import_module(module), func)


def time_slices(start: str, end: str, n: int) -> list[tuple[str, str]]:
    """Cut ``[start, end)`` into ``n`` adjacent half-open slices of whole seconds."""
    a, b = datetime.strptime(start, TS_FORMAT), datetime.strptime(end, TS_FORMAT)
    total = int((b - a).total_seconds())
    step = max(1, -(-total // n))
    out = []
    t = a
    while t < b:
        u = min(b, t + timedelta(seconds=step))
        out.append((t.strftime(TS_FORMAT), u.strftime(TS_FORMAT)))
        t = u
    return out


class PagedApiPartition(InputPartition):
    def __init__(self, index: int, stride: int, window: tuple[str, str] | None):
        super().__init__(index)
        self.index = index
        self.stride = stride
        self.window = window


class PagedApiReader(DataSourceReader):
    def __init__(self, options: dict, schema: StructType):
        self.options = options
        self.schema = schema
        self.page_size = int(options.get("page_size", 50))
        self.n = int(options.get("partitions", 4))

    def partitions(self):
        if self.options.get("from") and self.options.get("to"):
            slices = time_slices(self.options["from"], self.options["to"], self.n)
            return [PagedApiPartition(0, 1, w) for w in slices]
        return [PagedApiPartition(i, self.n, None) for i in range(self.n)]

    def read(self, partition: PagedApiPartition):
        fetch = with_retries(_load_fetcher(self.options.get("fetcher")), int(self.options.get("attempts", 5)))
        headers = json.loads(self.options.get("headers", "{}"))
        extra = json.loads(self.options.get("params", "{}"))
        page = partition.index
        while True:
            params = dict(extra, sort_field=self.options.get("sort_field", "_id"), sort_direction="asc",
                          limit=self.page_size, offset=page * self.page_size)
            params.update(zip(("from", "to"), partition.window or (self.options.get("from"), self.options.get("to"))))
            records = fetch(self.options["url"], params, headers)
            if not records:
                return
            for r in records:
                yield tuple(convert(r.get(f.name), f.dataType) for f in self.schema.fields)
            page += partition.stride


class PagedApiStreamReader(DataSourceStreamReader):
    """Follows a time-range endpoint; its offsets are ``{"time": "YYYY-MM-DD HH:MM:SS"}``."""

    def __init__(self, options: dict, schema: StructType):
        self.options = dict(options)
        self.reader = PagedApiReader(self.options, schema)

    def initialOffset(self) -> dict:
        return {"time": self.options["from"]}

    def latestOffset(self) -> dict:
        fetch = with_retries(_load_fetcher(self.options.get("fetcher")), int(self.options.get("attempts", 5)))
        field = self.options["time_field"]
        params = dict(json.loads(self.options.get("params", "{}")), sort_field=field, sort_direction="desc", limit=1, offset=0)
        params["from"] = self.options["from"]
        newest = fetch(self.options["url"], params, json.loads(self.options.get("headers", "{}")))
        return {"time": max(self.options["from"], str(newest[0][field])[:19]) if newest else self.options["from"]}

    def partitions(self, start: dict, end: dict):
        return [PagedApiPartition(0, 1, w) for w in time_slices(start["time"], end["time"], self.reader.n)]

    def read(self, partition: PagedApiPartition):
        return self.reader.read(partition)


class PagedApiDataSource(DataSource):
    """Register with ``spark.dataSource.register(PagedApiDataSource)``."""

    @classmethod
    def name(cls) -> str:
        return "paged_api"

    def schema(self):
        raise ValueError("paged_api needs an explicit schema: spark.read.format('paged_api').schema(...)")

    def reader(self, schema: StructType) -> PagedApiReader:
        return PagedApiReader(self.options, schema)

    def streamReader(self, schema: StructType) -> PagedApiStreamReader:
        return PagedApiStreamReader(self.options, schema)
