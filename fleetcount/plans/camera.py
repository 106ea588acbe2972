"""Camera-side and counting jobs: frames to messages, messages to counts and volumes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcount.functions.detectors import MarkerDetector
from fleetcount.operators import frames, messages, occupancy, previews, quality
from fleetcount.session import new_work_path, small_python_batches
from fleetcount.sinks.topics import publish
from fleetcount.sources.tables import read_table


def _camera(spark: SparkSession, folder: str) -> DataFrame:
    return messages.parse_camera_messages(read_table(spark, folder, "camera_records"))


def crop_square(spark: SparkSession, folder: str, x_offset: int = 75) -> DataFrame:
    cropped = frames.crop_square(read_table(spark, folder, "camera_frames"), x_offset)
    return cropped.select("bus_id", "route", "frame_no", "height", "width", "channels", "data", "error")


def crop_corner(spark: SparkSession, folder: str, size: int = 512) -> DataFrame:
    cropped = frames.crop_corner(read_table(spark, folder, "camera_frames"), size)
    return cropped.select("bus_id", "route", "frame_no", "height", "width", "channels", "data", "error")


def pack_frames(spark: SparkSession, folder: str, codec=None) -> DataFrame:
    packed = frames.pack_frames(frames.crop_square(read_table(spark, folder, "camera_frames")), codec)
    return packed.select("bus_id", "route", "frame_no", "payload", "encoded_bytes", "compressed_bytes", "error")


def batch_frames(spark: SparkSession, folder: str, size: int = 15) -> DataFrame:
    return frames.batch_frames(read_table(spark, folder, "camera_frames"), size)


def frames_to_batch_messages(spark: SparkSession, folder: str, size: int = 15, x_offset: int = 75,
                             codec=None, sink: str | None = None) -> DataFrame:
    """Crop, pack and batch captured frames into camera messages keyed by bus; quarantined
    frames and the messages are written beside each other under ``sink``."""
    packed = frames.pack_frames(frames.crop_square(read_table(spark, folder, "camera_frames"), x_offset), codec).persist()
    out = sink or new_work_path(spark, "camera-batches")
    with small_python_batches(spark):
        frames.quarantined(packed).write.parquet(f"{out}/quarantine")
        publish(frames.batch_messages(packed, size), f"{out}/messages", key="bus_id")
    return spark.read.parquet(f"{out}/messages").select(
        "bus_id", "route", "batch_no", "timestamp", "n_frames", "frame_nos", "value")


def frames_to_single_messages(spark: SparkSession, folder: str, size: int = 512, codec=None,
                              sink: str | None = None) -> DataFrame:
    """Webcam side: corner crop, pack and one single-frame message per good frame."""
    packed = frames.pack_frames(frames.crop_corner(read_table(spark, folder, "camera_frames"), size), codec).persist()
    out = sink or new_work_path(spark, "camera-singles")
    with small_python_batches(spark):
        frames.quarantined(packed).write.parquet(f"{out}/quarantine")
        publish(frames.single_frame_messages(packed), f"{out}/messages", key="bus_id")
    return spark.read.parquet(f"{out}/messages").select(
        "bus_id", "route", "frame_no", "timestamp", "crop_height", "crop_width", "value")


def unpack_frames(spark: SparkSession, folder: str) -> DataFrame:
    unpacked = frames.unpack_frames(_camera(spark, folder))
    return unpacked.select("partition", "offset", "frame_pos", "height", "width", "channels", "data", "error")


def frame_size_stats(spark: SparkSession, folder: str) -> DataFrame:
    parsed = messages.parse_camera_messages(read_table(spark, folder, "camera_records"), dedupe=False)
    return frames.frame_size_stats(parsed)


def export_frames(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Export every decodable frame as a PNG file under a folder per bus, plus a manifest."""
    out = root or new_work_path(spark, "frame-export")
    manifest = frames.export_frames(_camera(spark, folder), f"{out}/images")
    manifest.write.parquet(f"{out}/manifest")
    return spark.read.parquet(f"{out}/manifest")


def count_passengers(spark: SparkSession, folder: str, detector_factory=MarkerDetector) -> DataFrame:
    counted = occupancy.count_records(read_table(spark, folder, "camera_records"), detector_factory)
    return counted.select(
        "partition", "offset", "timestamp", "bus_id", "route", "volume", "error")


def detect_objects(spark: SparkSession, folder: str, detector_factory=MarkerDetector) -> DataFrame:
    """Run the detector over every decoded message frame and every captured frame's square
    crop; one row per image with its source, keys and detections."""
    decoded = frames.unpack_frames(_camera(spark, folder)).select(
        F.lit("message").alias("source"), "bus_id", F.lit(None).cast("int").alias("route"),
        F.concat_ws("/", F.col("partition").cast("string"), F.col("offset").cast("string"),
                    F.col("frame_pos").cast("string")).alias("frame_ref"),
        "height", "width", "channels", "data", "error")
    captured = frames.crop_square(read_table(spark, folder, "camera_frames")).select(
        F.lit("capture").alias("source"), "bus_id", "route", F.col("frame_no").cast("string").alias("frame_ref"),
        "height", "width", "channels", "data", "error")
    return occupancy.detect_objects(decoded.unionByName(captured), detector_factory,
                                    keys=["source", "bus_id", "route", "frame_ref"])


def anonymized_previews(spark: SparkSession, folder: str, block: int = 16) -> DataFrame:
    """Each bus's latest camera picture, blurred."""
    return previews.anonymized_previews(messages.parse_camera_messages(read_table(spark, folder, "camera_records"), dedupe=False), block)


def count_persons(spark: SparkSession, folder: str) -> DataFrame:
    return occupancy.count_persons(read_table(spark, folder, "frame_detections"))


def detections_to_volumes(spark: SparkSession, folder: str, size: int = 15) -> DataFrame:
    return occupancy.detections_to_volumes(read_table(spark, folder, "frame_detections"), size)


def feed_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    return quality.feed_quality_report(read_table(spark, folder, "frame_detections"))
