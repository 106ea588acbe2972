"""Data-quality checks over readings and detector output."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def suspected_replays(readings: DataFrame, window_seconds: float = 120.0) -> DataFrame:
    """Readings that repeat an earlier reading of the same bus, route and count within
    ``window_seconds``; original_id is the latest such earlier reading.

    Rows are windowed per (bus, route, passengers) and hour, so a bus that reports a third of
    all readings is still split by time.  The last ``window_seconds`` of an hour are copied
    into the next one, where they only serve as earlier readings.
    """
    width = int(round(window_seconds * 1_000_000))
    hour = max(3_600_000_000, width)
    keys = ["bus_id", "route", "passengers"]
    rows = readings.select("id", *keys, "timestamp", F.unix_micros("timestamp").alias("us"))
    own = F.floor(F.col("us") / hour)
    buckets = F.when(F.floor((F.col("us") + width) / hour) > own, F.array(own, own + 1)).otherwise(F.array(own))
    dealt = rows.select("*", F.posexplode(buckets).alias("copy", "bucket"))
    earlier = F.lag(F.struct("us", "id")).over(Window.partitionBy(*keys, "bucket").orderBy("us", "id"))
    gap = F.col("us") - F.col("orig.us")
    return dealt.withColumn("orig", earlier).where((F.col("copy") == 0) & (gap <= width)).select(
        "id", "bus_id", "timestamp", F.col("orig.id").alias("original_id"),
        (gap / F.lit(1_000_000.0)).alias("gap_seconds"))


def frame_persons(detections: DataFrame, class_id: int = 0) -> DataFrame:
    """One row per distinct frame (bus_id, route, frame_no) with captured_at and persons.

    persons counts detections of ``class_id`` (0 for an empty list, null for a failed
    frame).  It is computed before the shuffle, so the shuffle that removes repeated rows
    carries a few integers per frame instead of the detection arrays.
    """
    scored = detections.select(
        "bus_id", "route", "frame_no", "captured_at",
        F.when(F.col("detections").isNull(), F.lit(None).cast("int"))
        .otherwise(F.size(F.filter("detections", lambda d: d["class_id"] == class_id))).alias("persons"),
    )
    return scored.groupBy("bus_id", "route", "frame_no").agg(
        F.max("captured_at").alias("captured_at"), F.max("persons").alias("persons"),
        F.count(F.lit(1)).alias("copies"))


def feed_quality_report(detections: DataFrame) -> DataFrame:
    """Per camera feed (bus_id, route): frames seen, failed, scored twice and missing from the
    numbering, with the capture time covered.  Two-level aggregation: per frame, then per feed."""
    per_frame = detections.groupBy("bus_id", "route", "frame_no").agg(
        F.count(F.lit(1)).alias("copies"),
        F.max(F.col("detections").isNull().cast("int")).alias("failed"),
        F.min("captured_at").alias("first_at"), F.max("captured_at").alias("last_at"))
    per_feed = per_frame.groupBy("bus_id", "route").agg(
        F.count(F.lit(1)).alias("n_frames"),
        F.sum("failed").cast("long").alias("n_failed"),
        (F.sum("copies") - F.count(F.lit(1))).cast("long").alias("n_repeats"),
        F.min("frame_no").alias("first_frame_no"), F.max("frame_no").alias("last_frame_no"),
        F.min("first_at").alias("first_captured_at"), F.max("last_at").alias("last_captured_at"))
    return per_feed.select(
        "bus_id", "route", "n_frames", "n_failed", "n_repeats", "first_frame_no", "last_frame_no",
        (F.col("last_frame_no") - F.col("first_frame_no") + 1 - F.col("n_frames")).alias("missing_frames"),
        "first_captured_at", "last_captured_at")
