"""Live boards: each bus's latest load, crowding alerts and camera health.

Every micro-batch leaves its own small part of the result in a folder named by its number; a
replayed one overwrites its folder. The parts combine in any order, so late rows count like
others, and the current board is one aggregation over the parts. Old parts are folded into one from
time to time, so a board that has run for years reads no more folders than a new one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetcount.operators import messages
from fleetcount.streaming.sinks import board_parts, latest_per_key, newest_per_key, write_board_part, write_epoch


# -- latest load of each bus ------------------------------------------------------------

def _latest(volumes: DataFrame) -> DataFrame:
    order = ["timestamp", "record_time", "partition", "offset"]
    newest = volumes.groupBy("bus_id").agg(F.max(F.struct(*order, "route", "passengers")).alias("newest"))
    return newest.select("bus_id", "newest.*")


def occupancy_stream(records_stream: DataFrame, out_root: str):
    """Volume messages in; each bus's newest message of the micro-batch out, rejects beside."""

    def publish(batch: DataFrame, epoch: int) -> None:
        parsed = messages.parse_volume_messages(batch, dedupe=False).persist()
        rejects = parsed.where("reason is not null").select("topic", "partition", "offset", "value", "reason")
        write_epoch(rejects, f"{out_root}/rejects", epoch)
        valid = parsed.where("reason is null").withColumnRenamed("volume", "passengers")
        write_board_part(_latest(valid), f"{out_root}/latest", epoch, _latest)
        parsed.unpersist()

    return records_stream.writeStream.foreachBatch(publish)


def live_occupancy(spark: SparkSession, out_root: str) -> DataFrame:
    return _latest(board_parts(spark, f"{out_root}/latest")).select("bus_id", "route", "passengers", "timestamp")


# -- crowding alerts ----------------------------------------------------------------------

def merge_episodes(episodes: DataFrame, keys: list[str], quiet_seconds: float) -> DataFrame:
    """Join episodes of the same ``keys`` that lie at most ``quiet_seconds`` apart."""
    quiet = int(round(quiet_seconds * 1_000_000))
    in_order = Window.partitionBy(*keys).orderBy("started_at", "ended_at")
    before = F.max("ended_at").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.when(F.unix_micros("started_at") - F.unix_micros(before) <= quiet, 0).otherwise(1)
    numbered = episodes.withColumn("apart", apart).withColumn("episode", F.sum("apart").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(*keys, "episode").agg(
        F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("routes")))).alias("routes"),
        F.sum("n_readings").alias("n_readings"), F.max("peak_passengers").alias("peak_passengers")).drop("episode")


def _by_hour_then_bus(episodes: DataFrame, quiet_seconds: float) -> DataFrame:
    """Within an hour first, which leaves few episodes of even the busiest bus to the second step."""
    hourly = merge_episodes(episodes.withColumn("hour", F.date_trunc("hour", "started_at")), ["bus_id", "hour"], quiet_seconds)
    return merge_episodes(hourly.drop("hour"), ["bus_id"], quiet_seconds)


def crowding_stream(readings_stream: DataFrame, out_root: str, limit: int = 60, quiet_seconds: float = 1800.0):
    """Readings in; the micro-batch's crowded episodes out."""
    crowded = readings_stream.where(F.col("passengers") > limit).select(
        "bus_id", F.col("timestamp").alias("started_at"), F.col("timestamp").alias("ended_at"), F.array("route").alias("routes"),
        F.lit(1).cast("long").alias("n_readings"), F.col("passengers").alias("peak_passengers"))

    def publish(batch: DataFrame, epoch: int) -> None:
        write_board_part(_by_hour_then_bus(batch, quiet_seconds), out_root, epoch,
                         lambda parts: _by_hour_then_bus(parts.drop("epoch"), quiet_seconds))

    return crowded.writeStream.foreachBatch(publish)


def crowding_alerts(spark: SparkSession, out_root: str, quiet_seconds: float = 1800.0) -> DataFrame:
    """One row per alert; one that is still going on is there already."""
    return _by_hour_then_bus(board_parts(spark, out_root).drop("epoch"), quiet_seconds)


# -- camera health ------------------------------------------------------------------------

#: Frame numbers whose counts are kept together; a state entry holds no more numbers than this.
FRAMES_PER_BLOCK = 256
BLOCK_KEY = ["bus_id", "route", "block"]


def feed_quality_stream(detections_stream: DataFrame, out_root: str):
    """Detector output in; counters of the changed blocks of frames out. The state keeps the frame
    numbers seen, so a repeat is known and a late frame stops counting as missing at any time."""
    block = F.floor(F.col("frame_no") / FRAMES_PER_BLOCK).cast("long").alias("block")
    state = detections_stream.groupBy("bus_id", "route", block).agg(
        F.count(F.lit(1)).alias("n_rows"), F.collect_set("frame_no").alias("frames"),
        F.collect_set(F.when(F.col("detections").isNull(), F.col("frame_no"))).alias("failed"),
        F.min("captured_at").alias("first_captured_at"), F.max("captured_at").alias("last_captured_at"))

    def publish(batch: DataFrame, epoch: int) -> None:
        write_board_part(batch.select(
            "bus_id", "route", "block", "n_rows", F.size("frames").alias("n_frames"), F.size("failed").alias("n_failed"),
            F.array_min("frames").alias("first_frame_no"), F.array_max("frames").alias("last_frame_no"),
            "first_captured_at", "last_captured_at"), out_root, epoch, lambda parts: newest_per_key(parts, BLOCK_KEY))

    return state.writeStream.outputMode("update").foreachBatch(publish)


def feed_quality(spark: SparkSession, out_root: str) -> DataFrame:
    blocks = latest_per_key(spark, out_root, BLOCK_KEY)
    feeds = blocks.groupBy("bus_id", "route").agg(
        F.sum("n_frames").alias("n_frames"), F.sum("n_failed").alias("n_failed"),
        (F.sum("n_rows") - F.sum("n_frames")).alias("n_repeats"),
        F.min("first_frame_no").alias("first_frame_no"), F.max("last_frame_no").alias("last_frame_no"),
        F.min("first_captured_at").alias("first_captured_at"), F.max("last_captured_at").alias("last_captured_at"))
    return feeds.select(
        "bus_id", "route", "n_frames", "n_failed", "n_repeats", "first_frame_no", "last_frame_no",
        (F.col("last_frame_no") - F.col("first_frame_no") + 1 - F.col("n_frames")).alias("missing_frames"),
        "first_captured_at", "last_captured_at")
