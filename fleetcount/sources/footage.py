"""Scanning a fleet's footage archive into one row per decoded frame.

Layout: ``<root>/bus_id=<id>/route=<n>/<segment files>``; one camera feed is one
(bus_id, route) folder.  Each segment's frames are counted first, and long segments are read in
ranges by several tasks; a task opens the file and reads only its own frames.  The two folder
levels become columns by partition discovery, so a filter on bus_id or route prunes whole
folders before any file is read.
"""

from __future__ import annotations

import os
import re
import shutil
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from typing import BinaryIO
from urllib.parse import quote

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetcount import schemas
from fleetcount.functions.pandas_rows import in_pieces


def open_file(path: str) -> BinaryIO:
    """A file of any storage that the workers reach, open for reading at any place."""
    from pyarrow import fs
    uri = quote(re.sub("^file:/(?=[^/])", "file:///", path), safe=":/@")
    filesystem, name = fs.FileSystem.from_uri(uri)
    return filesystem.open_input_file(name)


class SegmentDecoder:
    """A decoder's ``count(file, name)`` is the number of frames; ``frames(file, name, first, end)`` yields
    (frame_no, captured_us, image, error) for those in the range, image being (height, width,
    channels, pixel bytes) or None.

    This one decodes ``.npz`` frame segments: arrays ``frame_no``, ``captured_us`` (UTC
    microseconds), ``ok`` and ``channels`` (one entry per frame) plus one ``f<i>`` pixel array per frame that was
    read.  Loaded with ``allow_pickle=False``, so a file cannot run code."""

    glob = "*.npz"

    def count(self, file: BinaryIO, name: str = "") -> int:
        with np.load(file, allow_pickle=False) as seg:
            return len(seg["frame_no"])

    def frames(self, file: BinaryIO, name: str, first: int, end: int):
        with np.load(file, allow_pickle=False) as seg:
            numbers, times, ok = seg["frame_no"], seg["captured_us"], seg["ok"]
            channels = seg["channels"] if "channels" in seg else np.array(["BGR"] * len(numbers))
            for i in range(first, end):
                if ok[i] and f"f{i}" in seg:
                    px = seg[f"f{i}"]
                    yield int(numbers[i]), int(times[i]), (int(px.shape[0]), int(px.shape[1]), str(channels[i]), px.tobytes()), None
                else:
                    yield int(numbers[i]), int(times[i]), None, "read_failed"


def open_capture(path: str):
    import cv2
    return cv2.VideoCapture(path)


class OpenCvVideoDecoder:
    """Decodes video segments named ``<first_frame_no>_<start_us>.<ext>`` with OpenCV, one
    frame per ``1 / fps`` seconds from the start time.  Needs ``cv2`` on the workers, or another
    ``capture`` with the same methods."""

    POSITION, COUNT = 1, 7  # OpenCV's numbers of these properties

    def __init__(self, glob: str = "*.mp4", fps: float = 1.0, capture=open_capture):
        self.glob, self.fps, self.capture = glob, fps, capture

    @contextmanager
    def opened(self, file: BinaryIO, name: str):
        with tempfile.NamedTemporaryFile(suffix=os.path.splitext(name)[1]) as copy:
            shutil.copyfileobj(file, copy)
            copy.flush()
            video = self.capture(copy.name)
            try:
                yield video
            finally:
                video.release()

    def count(self, file: BinaryIO, name: str = "") -> int:
        with self.opened(file, name) as video:
            return int(video.get(self.COUNT))

    def frames(self, file: BinaryIO, name: str, first: int, end: int):
        number, start_us = (int(x) for x in os.path.basename(name).rsplit(".", 1)[0].split("_")[:2])
        with self.opened(file, name) as video:
            video.set(self.POSITION, first)
            for i in range(first, end):
                ok, frame = video.read()
                image = (frame.shape[0], frame.shape[1], "BGR", frame.tobytes()) if ok else None
                yield number + i, start_us + int(i * 1_000_000 / self.fps), image, None if ok else "read_failed"


_DECODED = T.StructType([
    T.StructField("bus_id", T.IntegerType()),
    T.StructField("route", T.IntegerType()),
    T.StructField("frame_no", T.LongType()),
    T.StructField("captured_us", T.LongType()),
    T.StructField("image", schemas.IMAGE),
    T.StructField("error", T.StringType()),
])


_RANGES = "bus_id int, route int, path string, first int, end int, error string"


def frame_ranges(spark: SparkSession, root: str, decoder, range_frames: int) -> DataFrame:
    """The frame index: every segment in ranges of at most ``range_frames`` frames."""
    files = (spark.read.format("binaryFile").option("pathGlobFilter", decoder.glob)
             .option("basePath", root).load(root))
    names = files.select(F.col("bus_id").cast("int"), F.col("route").cast("int"), "path")  # contents aren't read here

    def ranges(row) -> Iterator[tuple]:
        try:
            with open_file(row.path) as file:
                n = decoder.count(file, row.path)
        except Exception as err:  # an unreadable segment is reported, not fatal
            yield row.bus_id, row.route, row.path, 0, 0, f"unreadable_segment:{type(err).__name__}"
            return
        for first in range(0, n, range_frames):
            yield row.bus_id, row.route, row.path, first, min(n, first + range_frames), None

    def index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield from in_pieces((r for row in batch.itertuples(index=False) for r in ranges(row)), [c.split()[0] for c in _RANGES.split(", ")])

    return names.mapInPandas(index, _RANGES)


def read_frames(spark: SparkSession, root: str, decoder=None, range_frames: int = 900) -> DataFrame:
    """One row per frame of every segment under ``root``: bus_id, route, frame_no,
    captured_at, image (height, width, channels, data) and error (image null)."""
    decoder = decoder or SegmentDecoder()
    tasks = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    dealt = frame_ranges(spark, root, decoder, range_frames).repartition(tasks, "path", "first")

    def range_of_frames(row) -> Iterator[tuple]:
        if isinstance(row.error, str):
            yield row.bus_id, row.route, None, None, None, row.error
            return
        try:
            with open_file(row.path) as file:
                for frame_no, us, image, error in decoder.frames(file, row.path, int(row.first), int(row.end)):
                    img = None if image is None else {"height": image[0], "width": image[1], "channels": image[2], "data": image[3]}
                    yield row.bus_id, row.route, frame_no, us, img, error
        except Exception as err:
            yield row.bus_id, row.route, None, None, None, f"unreadable_segment:{type(err).__name__}"

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield from in_pieces((f for row in batch.itertuples(index=False) for f in range_of_frames(row)), _DECODED.fieldNames())

    decoded = dealt.mapInPandas(decode, _DECODED)
    return decoded.select("bus_id", "route", "frame_no", F.timestamp_micros("captured_us").alias("captured_at"),
                          "image", "error")
