"""Blurred previews of each bus's latest camera picture."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetcount.functions import codecs
from fleetcount.functions.pandas_rows import map_rows
from fleetcount.operators.messages import RECORD_KEY, valid_messages


#: Most message keys that are sent to every task; more are shuffled.
MOST_BROADCAST = 1_000_000


def blurred(pixels: np.ndarray, block: int) -> np.ndarray:
    """Every pixel as the mean of its ``block`` x ``block`` square, per channel, halves up."""
    sums, sizes = pixels.astype(np.int64), []
    for axis in (0, 1):
        starts = np.arange(0, pixels.shape[axis], block)
        sums = np.add.reduceat(sums, starts, axis=axis)
        sizes.append(np.diff(np.append(starts, pixels.shape[axis])))
    area = np.outer(*sizes)[:, :, None]
    mean = ((2 * sums + area) // (2 * area)).astype(np.uint8)
    return mean.repeat(sizes[0], axis=0).repeat(sizes[1], axis=1)


def last_picture(frames) -> tuple[int, np.ndarray] | None:
    """Position and pixels of the last frame that can be decoded."""
    for place in range(len(frames) - 1, -1, -1):
        try:
            pixels = codecs.unpack_literal(frames[place])
        except codecs.FrameError:
            continue
        if pixels.size:
            return place, pixels
    return None


def anonymized_previews(parsed: DataFrame, block: int = 16) -> DataFrame:
    """One row per bus: the last decodable frame of its latest message that has one, blurred.

    ``parsed`` are camera messages, repeats allowed. Each bus's newest message is found on keys alone
    and only that one is decoded; only for buses without a readable picture there, the search goes
    back through older messages, four times as many each time. Pictures are blurred in the task that
    decodes them, so no clear picture is ever stored or shuffled.
    """
    order = ["timestamp", "record_time", "partition", "offset"]
    usable = valid_messages(parsed).where("timestamp is not null").select("topic", *order, "bus_id", "frames")
    types = {f.name: f for f in usable.schema.fields}
    columns = ["bus_id", "partition", "offset", "timestamp", "frame_pos", "height", "width", "data"]

    def preview(row, _):
        picture = last_picture(row["frames"])
        if picture is not None:
            place, pixels = picture
            out = blurred(pixels, block)
            yield {**{k: row[k] for k in ("topic", *order, "bus_id")},
                   "frame_pos": place, "height": out.shape[0], "width": out.shape[1], "data": out.tobytes()}

    schema = T.StructType([types[c] for c in ("topic", *order, "bus_id")] + [
        T.StructField("frame_pos", T.IntegerType()), T.StructField("height", T.IntegerType()),
        T.StructField("width", T.IntegerType()), T.StructField("data", T.BinaryType())])
    keys = usable.select(*RECORD_KEY, *order[:2], "bus_id").dropDuplicates(RECORD_KEY).checkpoint()
    newest_first = Window.partitionBy("bus_id").orderBy(*(F.desc(c) for c in (*order, "topic")))
    found, taken = None, 1
    while True:
        tried = keys.withColumn("place", F.row_number().over(newest_first)).where(F.col("place") <= taken).drop("place").checkpoint()
        n_tried = tried.count()
        if found is not None and n_tried == 0:
            return found.select(*columns)
        chosen = tried.select(*RECORD_KEY)
        pictures = map_rows(usable.join(F.broadcast(chosen) if n_tried <= MOST_BROADCAST else chosen, RECORD_KEY, "left_semi"), preview, schema)
        newest = F.max_by(F.struct(*columns[1:]), F.struct(*order, "topic")).alias("p")
        piece = pictures.groupBy("bus_id").agg(newest).select("bus_id", "p.*").checkpoint()
        found = piece if found is None else found.unionByName(piece)
        # what was tried is done with, and so are buses that have their picture
        keys = keys.join(tried.select(*RECORD_KEY), RECORD_KEY, "left_anti").join(piece.select("bus_id"), "bus_id", "left_anti").checkpoint()
        taken *= 4
