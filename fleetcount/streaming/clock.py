"""Event time of streams that may fall silent.

A watermark only moves when rows arrive. A stream that must also act while nothing arrives, or
when its input ends, reads *ticks* beside its rows: a folder of times, each of which moves the
clock like a row of that time would. A heartbeat job writes them in production.
"""

from __future__ import annotations

from contextlib import contextmanager
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: When no more input will ever come.
END = datetime(9999, 1, 1, tzinfo=timezone.utc)
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def tick(spark: SparkSession, folder: str, time: datetime | None = None) -> None:
    """Move the clock of the streams that read ``folder``; without a time only make the folder."""
    rows = spark.createDataFrame([(time,)] if time else [], "clock timestamp")
    rows.coalesce(1).write.mode("append").parquet(folder)


def with_event_time(rows: DataFrame, time: Column, delay: str, ticks: str | None = None) -> DataFrame:
    """``rows`` on a clock that runs ``delay`` behind the greatest ``time`` seen so far.

    The clock drives the timers of the stateful steps that follow. It drops nothing by itself: rows
    of any age reach those steps, which decide what is late. Ticks come through as rows of nulls.
    """
    timed = rows.withColumn("clock", time)
    if ticks is not None:
        timed = timed.unionByName(rows.sparkSession.readStream.schema("clock timestamp").parquet(ticks), allowMissingColumns=True)
    return timed.withWatermark("clock", delay).drop("clock")


@contextmanager
def timers_and_lists(spark: SparkSession):
    """Streams started within keep their state in RocksDB, which timers and list state need."""
    name = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(name)
    spark.conf.set(name, ROCKSDB)
    try:
        yield
    finally:
        spark.conf.set(name, before)
