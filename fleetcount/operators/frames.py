"""Frame table jobs: crop, pack, batch into camera messages, unpack, size statistics and
the audit export.

Frames are cropped by Spark's own functions; codecs run in Python workers (``mapInPandas``) on
small Arrow batches. Raw pixels are never shuffled: frames are cropped and compressed where they
are read, and the only shuffle (grouping a feed's capture slots in fifteens) moves compressed payloads, at most
``size`` per group.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetcount.functions import codecs
from fleetcount.functions.pandas_rows import clean, map_rows
from fleetcount.functions.timefmt import iso_micros_offset

FEED = ["bus_id", "route"]
FRAME_KEY = ["bus_id", "route", "frame_no"]

PACKED = T.StructType([
    T.StructField("bus_id", T.IntegerType()),
    T.StructField("route", T.IntegerType()),
    T.StructField("frame_no", T.LongType()),
    T.StructField("captured_at", T.TimestampType()),
    T.StructField("height", T.IntegerType()),
    T.StructField("width", T.IntegerType()),
    T.StructField("payload", T.BinaryType()),
    T.StructField("wire_text", T.StringType()),
    T.StructField("encoded_bytes", T.IntegerType()),
    T.StructField("compressed_bytes", T.IntegerType()),
    T.StructField("error", T.StringType()),
])


def drop_failed_frames(frames: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(ok, rejects): frames that were read, and those that were not (error set or no image),
    with the reason."""
    failed = F.col("error").isNotNull() | F.col("image").isNull()
    rejects = frames.where(failed).select(*FRAME_KEY, "captured_at", F.coalesce(F.col("error"), F.lit("no_image")).alias("reason"))
    return frames.where(~failed), rejects


def limit_frames(frames: DataFrame, n: int = -1) -> DataFrame:
    """The first ``n`` capture attempts of each feed, failures included (frame_no counts from
    0 per feed); a negative ``n`` keeps everything.  Apply before dropping failed frames."""
    return frames if n < 0 else frames.where(F.col("frame_no") < n)


def limit_batches(batches: DataFrame, n: int = -1) -> DataFrame:
    """The first ``n`` batches of each feed; a negative ``n`` keeps all, 0 keeps none."""
    return batches if n < 0 else batches.where(F.col("batch_no") < n)


def _crop(frames: DataFrame, region) -> DataFrame:
    """Cut ``region(height, width)``, which gives the first and last row and column (ends exclusive), out of
    each image.  Pixels stay in Spark: no Python worker holds whole images for this."""
    flat = frames.select(
        *FRAME_KEY, "captured_at", F.col("image.height").alias("h"), F.col("image.width").alias("w"),
        F.col("image.channels").alias("channels"), F.col("image.data").alias("pixels"), "error")
    h, w, pixels = F.col("h"), F.col("w"), F.col("pixels")
    top, bottom, left, right = region(h, w)
    fits = F.octet_length(pixels) == h.cast("long") * w * 3
    error = (F.when(F.col("error").isNotNull(), F.when(F.col("error") == "", "no_image").otherwise(F.col("error")))
             .when(pixels.isNull(), "no_image")
             .when(~F.coalesce(fits, F.lit(False)), "bad_pixel_buffer")
             .when((bottom <= top) | (right <= left), "empty_crop"))
    checked = flat.withColumn("error", error)
    part = lambda image, row, n: F.substring(image, (row * w + left) * 3 + 1, n * 3)
    # only texts can be joined; the casts keep every byte
    lines = lambda image: F.transform(F.sequence(top, bottom - 1), lambda row: part(image, row, right - left).cast("string"))
    # a lambda copies a whole column value at each call, so the image is handed on in an array and not copied for each line
    cut = F.transform(F.array(pixels), lambda image: F.array_join(lines(image), "").cast("binary"))[0]
    crop = F.when((left == 0) & (right == w), part(pixels, top, (bottom - top) * w)).otherwise(cut)
    good = F.col("error").isNull()
    return checked.select(
        *FRAME_KEY, "captured_at", F.when(good, bottom - top).alias("height"), F.when(good, right - left).alias("width"),
        F.when(good, F.col("channels")).alias("channels"), F.when(good, crop).alias("data"), "error")


def crop_square(frames: DataFrame, x_offset: int = 75) -> DataFrame:
    """Keep all rows and columns x_offset .. min(width, height + x_offset) - 1 (the video
    camera's square); narrow frames give a narrower crop, an empty range fails the frame."""
    return _crop(frames, lambda h, w: (F.lit(0), h, F.lit(x_offset), F.least(w, h + x_offset)))


def crop_corner(frames: DataFrame, size: int = 512) -> DataFrame:
    """Keep the bottom-left corner of at most size x size pixels (the webcam's crop); frames
    shorter than ``size`` keep all their rows."""
    return _crop(frames, lambda h, w: (F.greatest(F.lit(0), h - size), h, F.lit(0), F.least(w, F.lit(size))))


def pack_frames(cropped: DataFrame, codec=None, wire: str = "literal") -> DataFrame:
    """Encode each crop in true RGB with ``codec`` (lossless PNG by default), then compress it
    as an xz stream.  Adds payload, its wire text (a Python bytes literal, or base64 with
    ``wire="base64"``, which is about 2.6 times smaller) and both sizes; failed frames keep
    their error and get null payloads."""
    codec = codec or codecs.PngCodec()

    def one(row, _):
        base = {k: row[k] for k in ("bus_id", "route", "frame_no", "captured_at")}
        empty = {"height": None, "width": None, "payload": None, "wire_text": None, "encoded_bytes": None,
                 "compressed_bytes": None}
        if clean(row["error"]) is not None:
            yield {**base, **empty, "error": row["error"]}
            return
        try:
            h, w = int(row["height"]), int(row["width"])
            rgb = codecs.to_rgb(codecs.image_array(h, w, row["data"]), row["channels"])
            payload, encoded = codecs.pack_image(rgb, codec)
        except (codecs.FrameError, ValueError) as err:
            yield {**base, **empty, "error": f"pack_failed:{err}"}
            return
        yield {**base, "height": h, "width": w, "payload": payload, "wire_text": codecs.encode_wire(payload, wire),
               "encoded_bytes": encoded, "compressed_bytes": len(payload), "error": None}

    return map_rows(cropped, one, PACKED)


def batch_frames(frames: DataFrame, size: int = 15) -> DataFrame:
    """Group each feed's frames into consecutive batches of ``size`` capture slots
    (batch_no = floor(frame_no / size)); a failed frame still takes its slot.

    One row per batch with at least one good frame: timestamp (latest capture of the whole
    batch), n_ok, n_failed and the good frame numbers ascending.  Groups hold at most
    ``size`` rows, so no group can grow with the data.
    """
    ok = F.col("error").isNull()
    batches = frames.groupBy(*FEED, F.floor(F.col("frame_no") / size).cast("long").alias("batch_no")).agg(
        F.max("captured_at").alias("timestamp"),
        F.sum(ok.cast("int")).cast("int").alias("n_ok"),
        F.sum((~ok).cast("int")).cast("int").alias("n_failed"),
        F.array_sort(F.collect_list(F.when(ok, F.col("frame_no")))).alias("frame_nos"))
    return batches.where(F.col("n_ok") > 0)


def batch_messages(packed: DataFrame, size: int = 15) -> DataFrame:
    """Camera batch messages from packed frames: one per (feed, batch_no) with at least one
    packed frame.  value is JSON {timestamp, frames, bus_id, route} in that order, with the
    packed frames as bytes literals in frame order and the batch's latest capture time
    (failed frames included) as ISO 8601 with six fraction digits and +00:00."""
    ok = F.col("error").isNull()
    grouped = packed.groupBy(*FEED, F.floor(F.col("frame_no") / size).cast("long").alias("batch_no")).agg(
        F.max("captured_at").alias("timestamp"),
        F.array_sort(F.collect_list(F.when(ok, F.struct("frame_no", "wire_text")))).alias("slots"))
    kept = grouped.where(F.size("slots") > 0)
    value = F.to_json(F.struct(
        iso_micros_offset("timestamp").alias("timestamp"), F.col("slots.wire_text").alias("frames"),
        F.col("bus_id"), F.col("route")))
    return kept.select(*FEED, "batch_no", "timestamp", F.size("slots").cast("int").alias("n_frames"),
                       F.col("slots.frame_no").alias("frame_nos"), value.alias("value"))


def single_frame_messages(packed: DataFrame) -> DataFrame:
    """Webcam messages, one per packed frame: JSON {timestamp, frame, bus_id (as text),
    route_id} in that order."""
    good = packed.where(F.col("error").isNull())
    value = F.to_json(F.struct(
        iso_micros_offset("captured_at").alias("timestamp"), F.col("wire_text").alias("frame"),
        F.col("bus_id").cast("string").alias("bus_id"), F.col("route").alias("route_id")))
    return good.select(*FRAME_KEY, F.col("captured_at").alias("timestamp"), F.col("height").alias("crop_height"),
                       F.col("width").alias("crop_width"), value.alias("value"))


def quarantined(packed: DataFrame) -> DataFrame:
    """Frames that were not packed, with the reason."""
    return packed.where(F.col("error").isNotNull()).select(*FRAME_KEY, "captured_at", F.col("error").alias("reason"))


UNPACKED = T.StructType([
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("bus_id", T.IntegerType()),
    T.StructField("frame_pos", T.IntegerType()),
    T.StructField("height", T.IntegerType()),
    T.StructField("width", T.IntegerType()),
    T.StructField("channels", T.StringType()),
    T.StructField("data", T.BinaryType()),
    T.StructField("error", T.StringType()),
])


def message_frames(parsed: DataFrame) -> DataFrame:
    """One row per frame position of each valid camera message."""
    valid = parsed.where(F.col("reason").isNull())
    return valid.select("topic", "partition", "offset", "bus_id", F.posexplode("frames").alias("frame_pos", "frame")).withColumn(
        "frame_pos", F.col("frame_pos").cast("int"))


def unpack_frames(parsed: DataFrame, max_bytes: int = codecs.MAX_DECODED_BYTES, wire: str = "literal") -> DataFrame:
    """Decode each frame of the valid camera messages into RGB pixels; a malformed literal,
    a truncated or corrupt xz stream, an undecodable image or an output over ``max_bytes``
    sets error and leaves the pixels null."""

    def one(row, _):
        base = {k: row[k] for k in ("partition", "offset", "bus_id", "frame_pos")}
        try:
            rgb = codecs.unpack_literal(row["frame"], max_bytes=max_bytes, wire=wire)
        except codecs.FrameError as err:
            yield {**base, "height": None, "width": None, "channels": None, "data": None, "error": str(err)}
            return
        yield {**base, "height": rgb.shape[0], "width": rgb.shape[1], "channels": "RGB",
               "data": np.ascontiguousarray(rgb).tobytes(), "error": None}

    return map_rows(message_frames(parsed), one, UNPACKED)


SIZES = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("frame_pos", T.IntegerType()),
    T.StructField("compressed_bytes", T.IntegerType()),
    T.StructField("encoded_bytes", T.IntegerType()),
])


def frame_size_stats(parsed: DataFrame) -> DataFrame:
    """Per frame of each valid message: bytes the literal denotes and bytes after xz
    decompression (each null when that step fails).  Repeated records are removed on the
    resulting small rows, so ``parsed`` need not be de-duplicated."""

    def one(row, _):
        base = {k: row[k] for k in ("topic", "partition", "offset", "frame_pos")}
        try:
            payload = codecs.literal_to_bytes(row["frame"])
        except codecs.FrameError:
            yield {**base, "compressed_bytes": None, "encoded_bytes": None}
            return
        try:
            encoded = codecs.xz_size(payload)
        except codecs.FrameError:
            encoded = None
        yield {**base, "compressed_bytes": len(payload), "encoded_bytes": encoded}

    sizes = map_rows(message_frames(parsed), one, SIZES)
    return sizes.dropDuplicates(["topic", "partition", "offset", "frame_pos"]).drop("topic")


MANIFEST = T.StructType([
    T.StructField("bus_id", T.IntegerType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("frame_pos", T.IntegerType()),
    T.StructField("path", T.StringType()),
    T.StructField("height", T.IntegerType()),
    T.StructField("width", T.IntegerType()),
])


def export_frames(parsed: DataFrame, root: str, codec=None) -> DataFrame:
    """Write every decodable frame as a lossless image file under ``root/bus_id=<id>/``,
    named by partition, offset and position, and return the manifest.

    Files are written by the tasks through ``pyarrow.fs`` (local, HDFS or object stores);
    names are deterministic, so a retried task rewrites the same files.
    """
    codec = codec or codecs.PngCodec()
    root = root.rstrip("/")

    def setup():
        from pyarrow import fs
        filesystem, base = fs.FileSystem.from_uri(root if "://" in root else f"file://{root}")
        return filesystem, base

    def one(row, state):
        filesystem, base = state
        try:
            rgb = codecs.unpack_literal(row["frame"])
        except codecs.FrameError:
            return
        rel = f"bus_id={row['bus_id']}/p{row['partition']}-o{row['offset']}-f{row['frame_pos']}.{codec.extension}"
        filesystem.create_dir(f"{base}/bus_id={row['bus_id']}", recursive=True)
        with filesystem.open_output_stream(f"{base}/{rel}") as out:
            out.write(codec.encode(rgb))
        yield {"bus_id": row["bus_id"], "partition": row["partition"], "offset": row["offset"],
               "frame_pos": row["frame_pos"], "path": rel, "height": rgb.shape[0], "width": rgb.shape[1]}

    return map_rows(message_frames(parsed), one, MANIFEST, setup=setup)
