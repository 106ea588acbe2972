"""Following buses and people over time: the load at each position of a bus, boardings between
readings, and distinct passengers from frame to frame.

A bus or feed may hold a large share of all rows, so each is cut into blocks. What a block needs
from the one before it is a bounded piece, which is handed on to it.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetcount.functions.timefmt import utc_date

BLOCK_US = 6 * 3_600_000_000


def _block(micros: Column) -> Column:
    return F.floor(micros / F.lit(BLOCK_US)).cast("long")


def load_at_positions(positions: DataFrame, readings: DataFrame, max_age_seconds: int = 900) -> DataFrame:
    """``positions`` with the load known at that moment: route, passengers and counted_at of the bus's
    latest reading at or before ``located_at``, null when it is older than ``max_age_seconds``.

    Positions may come at any times; each gives one row. Of readings with equal times the
    greatest id counts.
    """
    age = F.lit(max_age_seconds * 1_000_000)
    seen_us, asked_us = F.unix_micros("timestamp"), F.unix_micros("located_at")
    seen = readings.select(
        "bus_id", seen_us.alias("at"), F.explode(F.sequence(_block(seen_us), _block(seen_us + age))).alias("block"),
        F.struct("id", "route", "passengers", "timestamp").alias("reading"))
    asked = positions.select("bus_id", asked_us.alias("at"), _block(asked_us).alias("block"), F.struct("*").alias("position"))
    so_far = Window.partitionBy("bus_id", "block").orderBy("at", F.col("position").isNotNull(), "reading.id").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    both = seen.unionByName(asked, allowMissingColumns=True).withColumn("latest", F.last("reading", ignorenulls=True).over(so_far))
    known = both.where("position is not null").withColumn(
        "latest", F.when(F.col("at") - F.unix_micros("latest.timestamp") <= age, F.col("latest")))
    return known.select("position.*", "latest.route", "latest.passengers", F.col("latest.timestamp").alias("counted_at"))


def estimate_boardings(readings: DataFrame, break_seconds: int = 1800) -> DataFrame:
    """Per route and UTC day: readings and the least number of boardings that explains them.

    A reading's boardings are the passengers it has more than the bus's reading before it. A bus
    counts as empty before its first reading and after a break longer than ``break_seconds``.
    Readings with negative passengers are left out.
    """
    gap = F.lit(break_seconds * 1_000_000)
    at = F.unix_micros("timestamp")
    counted = readings.where("passengers >= 0").select("id", "bus_id", "route", "passengers", "timestamp", at.alias("at"), _block(at).alias("own"))
    handed_on = counted.select("*", F.explode(F.sequence("own", _block(F.col("at") + gap))).alias("block"))
    in_order = Window.partitionBy("bus_id", "block").orderBy("at", "id")
    before = F.lag(F.struct("at", "passengers")).over(in_order)
    steps = handed_on.withColumn("before", before).where("block = own")
    on_board = F.when(F.col("at") - F.col("before.at") <= gap, F.col("before.passengers")).otherwise(0)
    boardings = F.greatest(F.col("passengers") - on_board, F.lit(0))
    return steps.groupBy("route", utc_date("timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("n_readings"), F.sum(boardings).alias("boardings"))


def same_people(before: np.ndarray, now: np.ndarray, overlap: float) -> int:
    """How many boxes of a frame can at most continue one each of the frame before: the greatest
    matching between boxes whose common area is ``overlap`` of what they cover together."""
    if not len(before) or not len(now):
        return 0
    a, b = before[:, None], now[None]
    sides = np.maximum(0, np.minimum(a[..., 2:], b[..., 2:]) - np.maximum(a[..., :2], b[..., :2]))
    area = lambda boxes: (boxes[..., 2] - boxes[..., 0]) * (boxes[..., 3] - boxes[..., 1])
    common = sides.prod(axis=-1)
    linked = (common > 0) & (common >= overlap * (area(a) + area(b) - common))
    partner: dict[int, int] = {}  # boxes of now to boxes of before

    def place(box: int, tried: set[int]) -> bool:
        """Find ``box`` a partner, moving others to another one where that helps."""
        for other in np.flatnonzero(linked[box]).tolist():
            if other not in tried:
                tried.add(other)
                if other not in partner or place(partner[other], tried):
                    partner[other] = box
                    return True
        return False

    return sum(place(box, set()) for box in range(len(before)))


def unique_passengers(detections: DataFrame, class_id: int = 0, overlap: float = 0.3, block_frames: int = 4096) -> DataFrame:
    """Per feed: scored frames, person boxes, most persons in one frame, and the smallest number of
    people that explains all boxes when a person can only be followed from one frame to the next.

    Boxes with a missing or infinite corner or without area are persons of their own.
    """
    feed = ["bus_id", "route"]
    corners = ("x1", "y1", "x2", "y2")
    person = F.filter("detections", lambda d: d["class_id"] == class_id)
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    sound = lambda d: finite(d["x1"]) & finite(d["y1"]) & finite(d["x2"]) & finite(d["y2"]) & (d["x1"] < d["x2"]) & (d["y1"] < d["y2"])
    boxes = F.flatten(F.transform(F.filter(person, sound), lambda d: F.array(*(d[c].cast("double") for c in corners))))
    frames = detections.where("detections is not null").select(
        *feed, "frame_no", F.size(person).alias("persons"), boxes.alias("boxes"), F.floor(F.col("frame_no") / block_frames).alias("block")).distinct()
    # the last frame of each block goes before the first of the next
    ends = frames.groupBy(*feed, "block").agg(F.max_by("boxes", "frame_no").alias("boxes"))
    ends = ends.select(*feed, "block", F.lag("boxes").over(Window.partitionBy(*feed).orderBy("block")).alias("carried"))
    before = F.lag("boxes").over(Window.partitionBy(*feed, "block").orderBy("frame_no"))
    steps = frames.withColumn("before", before).join(ends, [*feed, "block"])

    @F.pandas_udf("int")
    def continued(before: pd.Series, now: pd.Series) -> pd.Series:
        as_boxes = lambda flat: np.zeros((0, 4)) if flat is None else np.asarray(flat, float).reshape(-1, 4)
        return pd.Series([same_people(as_boxes(a), as_boxes(b), overlap) for a, b in zip(before, now)], dtype="int32")

    linked = steps.select(*feed, "persons", continued(F.coalesce("before", "carried"), F.col("boxes")).alias("known"))
    return linked.groupBy(*feed).agg(
        F.count(F.lit(1)).alias("n_frames"), F.sum("persons").alias("person_boxes"), F.max("persons").alias("peak_persons"),
        F.sum(F.col("persons") - F.col("known")).alias("unique_persons"))
