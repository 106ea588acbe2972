"""Stream jobs run over a table folder: each reads its table as a stream, processes all
that is available (one micro-batch per file), and returns the final state of its sink.

``work_root`` holds the checkpoint and outputs; pointing a later run at the same
``work_root`` resumes from the checkpoint instead of starting over.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcount import schemas
from fleetcount.functions.detectors import MarkerDetector
from fleetcount.operators import frames
from fleetcount.plans.ingest import open_store
from fleetcount.session import new_work_path, small_python_batches
from fleetcount.sources.tables import stream_table
from fleetcount.streaming import batching, boards, bulletin, clock, metrics, pipelines
from fleetcount.streaming.sinks import latest_epoch, latest_per_key, run_available


def _readings_stream(spark: SparkSession, folder: str, max_files: int | None) -> DataFrame:
    return stream_table(spark, folder, "readings", schemas.READINGS, max_files).select(*schemas.READING_COLUMNS)


def _metric(spark: SparkSession, folder: str, metric: str, work_root: str | None, max_files: int | None) -> DataFrame:
    root = work_root or new_work_path(spark, f"stream-{metric}")
    writer = metrics.metric_stream(_readings_stream(spark, folder, max_files), metric, f"{root}/snapshots")
    run_available(writer, f"{root}/checkpoint")
    return latest_epoch(spark, f"{root}/snapshots")


def stream_route_averages(spark: SparkSession, folder: str, work_root: str | None = None, max_files: int | None = None) -> DataFrame:
    return _metric(spark, folder, "route_averages", work_root, max_files)


def stream_bus_averages(spark: SparkSession, folder: str, work_root: str | None = None, max_files: int | None = None) -> DataFrame:
    return _metric(spark, folder, "bus_averages", work_root, max_files)


def stream_peak_hour(spark: SparkSession, folder: str, work_root: str | None = None, max_files: int | None = None) -> DataFrame:
    return _metric(spark, folder, "peak_hour", work_root, max_files)


def stream_daily_totals(spark: SparkSession, folder: str, work_root: str | None = None, max_files: int | None = None) -> DataFrame:
    return _metric(spark, folder, "daily_totals", work_root, max_files)


def stream_ridership_totals(spark: SparkSession, folder: str, work_root: str | None = None, max_files: int | None = None) -> DataFrame:
    return _metric(spark, folder, "ridership_totals", work_root, max_files)


def stream_top_routes(spark: SparkSession, folder: str, work_root: str | None = None, max_files: int | None = None) -> DataFrame:
    return _metric(spark, folder, "top_routes", work_root, max_files)


def stream_detection_volumes(spark: SparkSession, folder: str, work_root: str | None = None,
                             max_files: int | None = None) -> DataFrame:
    root = work_root or new_work_path(spark, "stream-detection-volumes")
    source = stream_table(spark, folder, "frame_detections", schemas.FRAME_DETECTIONS, max_files)
    run_available(pipelines.detection_volumes_stream(source, f"{root}/changes"), f"{root}/checkpoint")
    current = latest_per_key(spark, f"{root}/changes", ["bus_id", "route", "batch_no"])
    return pipelines.finished_detection_volumes(current).select(
        "bus_id", "route", "batch_no", "timestamp", "n_frames", "volume")


def stream_volumes(spark: SparkSession, folder: str, work_root: str | None = None, max_files: int | None = None,
                   detector_factory=MarkerDetector) -> DataFrame:
    root = work_root or new_work_path(spark, "stream-volumes")
    source = stream_table(spark, folder, "camera_records", schemas.RECORDS, max_files)
    with small_python_batches(spark):
        run_available(pipelines.volumes_stream(source, root, detector_factory), f"{root}/checkpoint")
    return spark.read.parquet(f"{root}/volumes").drop("epoch")


def stream_readings(spark: SparkSession, folder: str, work_root: str | None = None, max_files: int | None = None,
                    detector_factory=MarkerDetector, table_root: str | None = None) -> DataFrame:
    """Camera messages into readings; ``table_root`` selects an existing readings table
    (default: a new one under ``work_root`` adopting the folder's readings)."""
    root = work_root or new_work_path(spark, "stream-readings")
    store = open_store(spark, folder, table_root or f"{root}/readings")
    source = stream_table(spark, folder, "camera_records", schemas.RECORDS, max_files)
    with small_python_batches(spark):
        run_available(pipelines.readings_stream(source, store, f"{root}/rejects", detector_factory), f"{root}/checkpoint")
    return store.read()


def stream_readings_on_arrival(spark: SparkSession, folder: str, work_root: str | None = None, max_files: int | None = None,
                               detector_factory=MarkerDetector, table_root: str | None = None) -> DataFrame:
    """Store every camera message as a reading timed by its arrival; returns the added readings."""
    root = work_root or new_work_path(spark, "stream-arrivals")
    store = open_store(spark, folder, table_root or f"{root}/readings")
    source = stream_table(spark, folder, "camera_records", schemas.RECORDS, max_files)
    with small_python_batches(spark):
        run_available(pipelines.arrivals_stream(source, store, root, detector_factory), f"{root}/checkpoint")
    return spark.read.parquet(f"{root}/arrivals").drop("epoch")


def stream_live_occupancy(spark: SparkSession, folder: str, work_root: str | None = None, max_files: int | None = None) -> DataFrame:
    """Each bus's latest passenger count from the volume topic."""
    root = work_root or new_work_path(spark, "stream-occupancy")
    source = stream_table(spark, folder, "volume_records", schemas.RECORDS, max_files)
    run_available(boards.occupancy_stream(source, root), f"{root}/checkpoint")
    return boards.live_occupancy(spark, root)


def stream_crowding_alerts(spark: SparkSession, folder: str, work_root: str | None = None, max_files: int | None = None,
                           limit: int = 60, quiet_seconds: float = 1800.0) -> DataFrame:
    """One alert for each episode in which a bus carries more than ``limit`` passengers."""
    root = work_root or new_work_path(spark, "stream-crowding")
    source = _readings_stream(spark, folder, max_files)
    run_available(boards.crowding_stream(source, f"{root}/episodes", limit, quiet_seconds), f"{root}/checkpoint")
    return boards.crowding_alerts(spark, f"{root}/episodes", quiet_seconds)


def stream_hourly_bulletin(spark: SparkSession, folder: str, work_root: str | None = None, max_files: int | None = None,
                           grace_minutes: int = 10, shards: int = 1, input_ends: bool = True) -> DataFrame:
    """Each route's load per hour, published once.  More ``shards`` spread one hour's buses over more
    tasks, which pays from some 100,000 messages an hour.  ``input_ends`` also publishes the hours still
    open after the last record; leave it off where a later run goes on with the same ``work_root``."""
    root = work_root or new_work_path(spark, "stream-bulletin")
    source = stream_table(spark, folder, "volume_records", schemas.RECORDS, max_files)
    clock.tick(spark, f"{root}/ticks")
    with clock.timers_and_lists(spark):
        writer = bulletin.bulletin_stream(source, root, grace_minutes, shards, ticks=f"{root}/ticks")
        run_available(writer, f"{root}/checkpoint")
        if input_ends:
            clock.tick(spark, f"{root}/ticks", clock.END)
            run_available(writer, f"{root}/checkpoint")
    return bulletin.published_hours(spark, root)


def stream_feed_quality(spark: SparkSession, folder: str, work_root: str | None = None, max_files: int | None = None) -> DataFrame:
    """Frames seen, failed, repeated and missing per camera feed."""
    root = work_root or new_work_path(spark, "stream-feed-quality")
    source = stream_table(spark, folder, "frame_detections", schemas.FRAME_DETECTIONS, max_files)
    run_available(boards.feed_quality_stream(source, f"{root}/blocks"), f"{root}/checkpoint")
    return boards.feed_quality(spark, f"{root}/blocks")


def stream_archive(spark: SparkSession, folder: str, topic: str = "camera_records", work_root: str | None = None,
                   max_files: int | None = None) -> DataFrame:
    """Archive a topic as it streams in."""
    root = work_root or new_work_path(spark, "stream-archive")
    source = stream_table(spark, folder, topic, schemas.RECORDS, max_files)
    run_available(pipelines.archive_stream(source, root), f"{root}/checkpoint")
    return spark.read.parquet(f"{root}/documents").select("partition", "offset", "record_time", "doc")


def stream_ingest_submissions(spark: SparkSession, folder: str, work_root: str | None = None,
                              max_files: int | None = None) -> DataFrame:
    root = work_root or new_work_path(spark, "stream-submissions")
    store = open_store(spark, folder, f"{root}/readings")
    source = stream_table(spark, folder, "submissions", schemas.SUBMISSIONS, max_files)
    run_available(pipelines.submissions_stream(source, store, f"{root}/rejects"), f"{root}/checkpoint")
    return store.read()


def stream_volumes_to_readings(spark: SparkSession, folder: str, work_root: str | None = None,
                               max_files: int | None = None) -> DataFrame:
    root = work_root or new_work_path(spark, "stream-volume-readings")
    store = open_store(spark, folder, f"{root}/readings")
    source = stream_table(spark, folder, "volume_records", schemas.RECORDS, max_files)
    run_available(pipelines.volume_readings_stream(source, store, f"{root}/rejects"), f"{root}/checkpoint")
    return store.read()


def stream_batches(spark: SparkSession, folder: str, work_root: str | None = None, max_files: int | None = None,
                   size: int = 15, idle_timeout_seconds: float = 20.0, codec=None, input_pauses: bool = True) -> DataFrame:
    """Batch the captured-frame stream into camera messages.  A file's frames arrive when it does.

    ``input_pauses`` tells the stream that nothing more arrived for the idle timeout, which sends every
    feed's short last batch; leave it off where a later run goes on with the same ``work_root``."""
    root = work_root or new_work_path(spark, "stream-batches")
    source = stream_table(spark, folder, "camera_frames", schemas.FRAMES, max_files).select("*", "_metadata.file_modification_time")
    clock.tick(spark, f"{root}/ticks")
    timed = clock.with_event_time(source, F.col("file_modification_time"), "0 seconds", f"{root}/ticks")
    packed = frames.pack_frames(frames.crop_square(timed), codec)
    out = batching.batch_stream(packed, size, idle_timeout_seconds)
    writer = out.writeStream.format("parquet").option("path", f"{root}/messages")
    with clock.timers_and_lists(spark), small_python_batches(spark):
        run_available(writer, f"{root}/checkpoint")
        if input_pauses:
            newest = spark.read.parquet(f"{folder.rstrip('/')}/camera_frames*.parquet").agg(F.max("_metadata.file_modification_time")).first()[0]
            # the clock must move once for idle time to begin and once more for it to pass
            for step in (1, 2) if newest is not None else ():
                clock.tick(spark, f"{root}/ticks", newest + step * timedelta(seconds=idle_timeout_seconds + 1))
                run_available(writer, f"{root}/checkpoint")
    return spark.read.parquet(f"{root}/messages").where(~F.col("late")).select(
        "bus_id", "route", "batch_no", "timestamp", "n_frames", "frame_nos", "value")
