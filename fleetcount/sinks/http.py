"""Posting counted readings to the web service's create endpoint.

Each Spark task opens one transport (an HTTP session) and sends its readings as
form-encoded POSTs; the returned statuses come back as a DataFrame, written once per
reading by the caller.  Sending is at least once (a retried task sends again), recording
is once: statuses are keyed by message and de-duplicated before they are stored.
"""

from __future__ import annotations

import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

STATUSES = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("error", T.StringType()),
])


class HttpTransport:
    """Form-encoded POSTs with the standard library; one instance per task."""

    def __init__(self, url: str, timeout: float = 10.0, headers: dict | None = None):
        self.url, self.timeout, self.headers = url, timeout, headers or {}

    def post(self, form: dict) -> int:
        body = urllib.parse.urlencode({k: v for k, v in form.items() if v is not None}).encode()
        request = urllib.request.Request(self.url, data=body, method="POST", headers={
            "Content-Type": "application/x-www-form-urlencoded", **self.headers})
        try:
            with urllib.request.urlopen(request, timeout=self.timeout) as response:
                return response.status
        except urllib.error.HTTPError as err:
            return err.code


def post_readings(counted: DataFrame, transport_factory, include_timestamp: bool = True) -> DataFrame:
    """POST each counted reading (bus_id, route, passengers and, in capture mode, timestamp)
    and return one status row per message; a transport failure is an error, not a crash."""
    fields = counted.select(
        "topic", "partition", "offset", F.col("bus_id").cast("string").alias("bus_id"),
        F.col("route").cast("string").alias("route"), F.col("volume").cast("string").alias("passengers"),
        F.date_format(F.col("timestamp"), "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").alias("timestamp"))

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        transport = transport_factory()
        for batch in batches:
            out = []
            for r in batch.itertuples(index=False):
                form = {"bus_id": r.bus_id, "route": r.route, "passengers": r.passengers}
                if include_timestamp and isinstance(r.timestamp, str):
                    form["timestamp"] = r.timestamp
                try:
                    out.append((r.topic, r.partition, r.offset, int(transport.post(form)), None))
                except OSError as err:
                    out.append((r.topic, r.partition, r.offset, None, f"{type(err).__name__}: {err}"))
            yield pd.DataFrame(out, columns=STATUSES.fieldNames())

    return fields.mapInPandas(send, STATUSES)


def record_statuses(statuses: DataFrame, path: str) -> DataFrame:
    """Keep one status per message (the first recorded) and append it to ``path``."""
    once = statuses.dropDuplicates(["topic", "partition", "offset"])
    once.write.mode("append").parquet(path)
    return once
