"""The hourly bulletin: each route's load per hour, published once and never revised.

The stream's clock is the record time of the newest message. An hour is open until a record
comes more than the grace after its end; then a timer publishes it and its state is deleted. A
message that is late by that rule is set aside, so it can neither change a published hour nor
bring its state back.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from fleetcount.operators import messages
from fleetcount.streaming.clock import with_event_time
from fleetcount.streaming.sinks import write_epoch

HOUR_US = 3_600_000_000
#: Stands for the hour of messages that belong to none: rejects, late ones, and ticks.
NO_HOUR = -(2**62)
HELD = "bus_id int, route int, volume int, message_us long, record_us long, partition int, offset long"
HELD_COLUMNS = [field.split()[0] for field in HELD.split(", ")]
#: Python gets each entry of state with its schema as text, so an entry holds many messages, column by column.
HELD_PIECE = ", ".join("{} array<{}>".format(*field.split()) for field in HELD.split(", "))
#: What leaves the stateful step: a route's share of a published hour, or a message set aside.
OUT = f"hour_us long, {HELD}, topic string, value binary, reason string, n_messages long, n_buses long, passengers long, highest int"
OUT_COLUMNS = [field.split()[0] for field in OUT.split(", ")]


def route_shares(held: pd.DataFrame) -> pd.DataFrame:
    """Counts and sums per route; of messages with the same bus and time the earliest record counts."""
    first = held.sort_values(["record_us", "partition", "offset"]).drop_duplicates(["bus_id", "message_us"])
    volumes = first.groupby("route")["volume"]
    return pd.DataFrame({
        "n_messages": volumes.size(), "n_buses": first.groupby("route")["bus_id"].nunique(),
        "passengers": volumes.sum(), "highest": volumes.max()}).reset_index()


def outgoing(rows: pd.DataFrame) -> pd.DataFrame:
    return rows.reindex(columns=OUT_COLUMNS).astype(object)  # missing text must not look like numbers


class HourDesk(StatefulProcessor):
    """Holds one open hour of some of the buses until its timer fires."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.held = handle.getListState("held", HELD_PIECE)

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        # state can only be reached before this returns, so this can't be a generator
        aside, watermark = [], timerValues.getCurrentWatermarkInMs()
        due = int(key[0]) // 1000 + HOUR_US // 1000 + 1  # past the hour's end
        for piece in rows:
            if key[0] == NO_HOUR or due <= watermark:
                waiting = piece[piece["bus_id"].notna() | piece["reason"].notna()]
                aside.append(outgoing(waiting.astype(object).fillna({"reason": "late"})))
                continue
            if not self.held.exists():
                self.handle.registerTimer(due)
            # Spark looks at each number of a list, but takes an array of C longs as it is
            self.held.appendValue(tuple(array("l", piece[name].astype(int).tolist()) for name in HELD_COLUMNS))
        return iter([rows for rows in aside if len(rows)])

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        shares = route_shares(pd.concat([pd.DataFrame(dict(zip(HELD_COLUMNS, piece))) for piece in self.held.get()]))
        self.held.clear()
        yield outgoing(shares.assign(hour_us=int(key[0])))

    def close(self) -> None:
        pass


def bulletin_stream(records_stream: DataFrame, out_root: str, grace_minutes: int = 10, shards: int = 4, ticks: str | None = None):
    """Volume messages in; published hours, late messages and rejects out, each in a table of its own
    under ``out_root``.

    An hour's buses are held in ``shards`` parts, so the busiest hour is spread over as many
    tasks. Records should come in order of their time: one that comes so late that its hour is
    published is set aside like a late one.
    """
    parsed = messages.parse_volume_messages(records_stream, dedupe=False)
    message_us, record_us = F.unix_micros("timestamp"), F.unix_micros("record_time")
    hour_us = message_us - F.pmod(message_us, F.lit(HOUR_US))
    late = record_us > hour_us + HOUR_US + grace_minutes * 60_000_000
    reason = F.coalesce(F.col("reason"), F.when(late, "late"))
    rows = parsed.select(
        F.when(reason.isNull(), hour_us).alias("hour_us"), F.pmod(F.xxhash64(F.coalesce("bus_id", "offset")), F.lit(shards)).alias("shard"),
        "bus_id", "route", "volume", message_us.alias("message_us"), record_us.alias("record_us"), "partition", "offset", "topic",
        F.when(parsed["reason"].isNotNull(), F.col("value")).alias("value"), reason.alias("reason"), "record_time")
    timed = with_event_time(rows, F.col("record_time"), f"{grace_minutes} minutes", ticks).drop("record_time")
    keyed = timed.fillna({"hour_us": NO_HOUR, "shard": 0})
    desk = keyed.groupBy("hour_us", "shard").transformWithStateInPandas(HourDesk(), OUT, "Append", "EventTime")

    def publish(batch: DataFrame, epoch: int) -> None:
        batch = batch.persist()
        hours = batch.where("n_messages is not null").groupBy(F.timestamp_micros("hour_us").alias("hour_start"), "route").agg(
            F.sum("n_messages").alias("n_messages"), F.sum("n_buses").alias("n_buses"),
            (F.sum("passengers") / F.sum("n_messages")).alias("avg_passengers"), F.max("highest").alias("max_passengers"))
        aside = batch.where("n_messages is null")
        write_epoch(aside.where("reason = 'late'").select(
            "topic", "partition", "offset", "bus_id", "route", "volume", F.timestamp_micros("message_us").alias("timestamp"),
            F.timestamp_micros("record_us").alias("record_time")), f"{out_root}/late", epoch)
        write_epoch(aside.where("reason <> 'late'").select("topic", "partition", "offset", "value", "reason"), f"{out_root}/rejects", epoch)
        write_epoch(hours, f"{out_root}/hours", epoch)
        batch.unpersist()

    return desk.writeStream.foreachBatch(publish)


def published_hours(spark: SparkSession, out_root: str) -> DataFrame:
    return spark.read.parquet(f"{out_root}/hours").drop("epoch")


def late_messages(spark: SparkSession, out_root: str) -> DataFrame:
    """Messages that came too late to be counted, one row per record."""
    return spark.read.parquet(f"{out_root}/late").drop("epoch").dropDuplicates(messages.RECORD_KEY)
