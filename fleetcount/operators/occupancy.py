"""From pixels to passenger counts: distributed inference, person counts per frame and the
batch volume (the largest per-frame person count of a camera batch).

Counting follows the camera's rule: a batch's volume is the maximum, not the sum, of its
frames' person counts, since the same riders appear in every frame.  No tracking or
de-duplication of individuals is attempted.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetcount import schemas
from fleetcount.functions import codecs
from fleetcount.functions.detectors import MarkerDetector, person_count
from fleetcount.functions.pandas_rows import PIECE_ROWS, clean, in_pieces, map_rows
from fleetcount.operators.messages import RECORD_KEY, parse_camera_messages
from fleetcount.operators.quality import frame_persons


def _boxes(boxes):
    return [{"class_id": int(b[0]), "confidence": float(b[1]), "x1": float(b[2]), "y1": float(b[3]),
             "x2": float(b[4]), "y2": float(b[5])} for b in boxes]


def detect_objects(images: DataFrame, detector_factory=MarkerDetector, keys: list[str] | None = None,
                   batch_bytes: int = 32 << 20) -> DataFrame:
    """Run a detector over decoded images (height, width, channels, data) and add
    ``detections`` (class, confidence and box per object; null when the image is missing).

    ``detector_factory`` is called once per task, so a model loads once per worker task
    rather than per frame.  It gets several images a call, up to about ``batch_bytes`` of pixels.  Images are converted to the channel order the detector declares.
    """
    keys = keys or [c for c in images.columns if c not in ("height", "width", "channels", "data", "error")]
    key_fields = [images.schema[k] for k in keys]
    schema = T.StructType(key_fields + [
        T.StructField("height", T.IntegerType()), T.StructField("width", T.IntegerType()),
        T.StructField("detections", schemas.DETECTIONS), T.StructField("error", T.StringType())])

    def decoded(row) -> tuple[dict, np.ndarray | None]:
        out = {**{k: row[k] for k in keys}, "height": None, "width": None, "detections": None}
        if clean(row.get("error")) is not None or clean(row["data"]) is None:
            return {**out, "error": clean(row.get("error")) or "no_image"}, None
        try:
            rgb = codecs.to_rgb(codecs.image_array(row["height"], row["width"], row["data"]), row["channels"])
        except codecs.FrameError as err:
            return {**out, "error": str(err)}, None
        return {**out, "height": int(row["height"]), "width": int(row["width"]), "error": None}, rgb

    def detected(rows: list[tuple[dict, np.ndarray | None]], detector) -> Iterator[dict]:
        flip = getattr(detector, "channels", "RGB") == "BGR"
        images = [rgb[:, :, ::-1] if flip else rgb for _, rgb in rows if rgb is not None]
        found = iter(detector.detect(images) if images else [])
        for out, rgb in rows:
            yield out if rgb is None else {**out, "detections": _boxes(next(found))}

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        detector, waiting, size = detector_factory(), [], 0
        for row in (row for batch in batches for row in batch.to_dict("records")):
            waiting.append(decoded(row))
            size += 0 if waiting[-1][1] is None else waiting[-1][1].nbytes
            if size >= batch_bytes or len(waiting) >= PIECE_ROWS:
                yield from in_pieces(detected(waiting, detector), schema.fieldNames())
                waiting, size = [], 0
        yield from in_pieces(detected(waiting, detector), schema.fieldNames())

    return images.mapInPandas(run, schema)


COUNTED = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("record_time", T.TimestampType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("bus_id", T.IntegerType()),
    T.StructField("route", T.IntegerType()),
    T.StructField("volume", T.IntegerType()),
    T.StructField("error", T.StringType()),
    T.StructField("volume_message", T.StringType()),
    T.StructField("rejected", T.BinaryType()),
])


def volume_message(raw: bytes, volume: int) -> str:
    """The volume message: the camera message's keys in their original order without the
    frame payloads (the privacy boundary), then ``volume``."""
    doc = json.loads(bytes(raw).decode("utf-8"))
    out = {k: v for k, v in doc.items() if k not in ("frames", "frame")}
    out.pop("volume", None)
    out["volume"] = volume
    return json.dumps(out)


def count_passengers(parsed: DataFrame, detector_factory=MarkerDetector, class_id: int = 0,
                     max_bytes: int = codecs.MAX_DECODED_BYTES, include_rejected: bool = False) -> DataFrame:
    """Per valid camera message: unpack every frame, detect, count persons per frame and take
    the largest count (0 for a message with no frames).  If any frame fails to unpack, the
    message gets error and a null volume, since a maximum over the rest could undercount.
    ``volume_message`` is the outgoing volume message text for counted messages, ``rejected`` the
    message as received for others.

    Decoding, detection and the maximum happen inside one task per message and the message
    fields ride along, so pixels are never shuffled and no join is needed afterwards.  The
    same function serves batch jobs and streams.  With ``include_rejected`` messages that
    failed validation pass through too, with their reason as error.
    """
    kept = parsed if include_rejected else parsed.where(F.col("reason").isNull())
    valid = kept.select(
        "topic", "partition", "offset", "record_time", "timestamp", "bus_id", "route", "frames", "value", "reason")
    carried = ("topic", "partition", "offset", "record_time", "timestamp", "bus_id", "route")

    def one(row, detector):
        base = {k: row[k] for k in carried}
        if clean(row["reason"]) is not None:
            yield {**base, "volume": None, "error": row["reason"], "volume_message": None, "rejected": row["value"]}
            return
        images = []
        for text in row["frames"]:
            try:
                images.append(codecs.unpack_literal(text, max_bytes=max_bytes))
            except codecs.FrameError as err:
                yield {**base, "volume": None, "error": f"frame_{len(images)}:{err}", "volume_message": None, "rejected": row["value"]}
                return
        if getattr(detector, "channels", "RGB") == "BGR":
            images = [i[:, :, ::-1] for i in images]
        counts = [person_count(b, class_id) for b in detector.detect(images)] if images else []
        volume = max(counts, default=0)
        yield {**base, "volume": volume, "error": None, "volume_message": volume_message(row["value"], volume), "rejected": None}

    return map_rows(valid, one, COUNTED, setup=detector_factory)


def count_records(records: DataFrame, detector_factory=MarkerDetector, class_id: int = 0) -> DataFrame:
    """``count_passengers`` straight from transport records: every record is parsed and
    counted where it was read, and only the small per-message results are de-duplicated
    by (topic, partition, offset).  Repeated records (a few percent) are decoded twice, but
    no frame payload ever crosses a shuffle."""
    counted = count_passengers(parse_camera_messages(records, dedupe=False), detector_factory, class_id)
    return counted.dropDuplicates(RECORD_KEY)


def count_persons(detections: DataFrame, class_id: int = 0) -> DataFrame:
    """Person boxes per distinct frame: 0 for an empty list, null for a failed frame."""
    return frame_persons(detections, class_id).select("bus_id", "route", "frame_no", "captured_at", "persons")


def detections_to_volumes(detections: DataFrame, size: int = 15, class_id: int = 0) -> DataFrame:
    """Batch volumes from per-frame detector output: group each feed's frames in ``size``
    slots (batch_no = floor(frame_no / size)) and take the largest person count.

    Repeated rows count once.  timestamp is the latest capture of the batch (failed frames
    included); n_frames counts frames with detections.  Batches without any scored frame
    are dropped.  Two hash aggregations: per frame (which removes repeats), then per batch.
    """
    per_frame = frame_persons(detections, class_id)
    batches = per_frame.groupBy("bus_id", "route", F.floor(F.col("frame_no") / size).cast("long").alias("batch_no")).agg(
        F.max("captured_at").alias("timestamp"),
        F.count("persons").cast("int").alias("n_frames"),
        F.max("persons").cast("int").alias("volume"))
    return batches.where(F.col("n_frames") > 0)
