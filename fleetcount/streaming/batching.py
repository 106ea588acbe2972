"""Batching an endless frame stream into fifteen-slot camera messages per feed.

Each feed (bus_id, route) keeps in state only its open batch: at most ``size - 1`` packed frames
(compressed) and the last batch number sent. A batch is sent as soon as all its slots have
arrived, at the end of a micro-batch that brought its last slot or a frame of a later batch, or
when the feed has been idle; a batch number is never sent twice. A frame that comes after its batch
was sent goes out alone, marked ``late``. Feeds must arrive in frame order across micro-batches;
within a micro-batch rows may be in any order.

A feed is idle when the stream's clock has moved on by the timeout since the micro-batch that
brought its last frame. The clock follows the times at which frames arrived at the source, not the
time of processing, so a slow micro-batch or a backlog can't close a batch early.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from fleetcount.functions.timefmt import iso_micros_offset

SENT = "bus_id int, route int, batch_no long, captured_us long, frame_nos array<long>, frames array<string>, late boolean"
SENT_COLUMNS = ["bus_id", "route", "batch_no", "captured_us", "frame_nos", "frames", "late"]


class FeedBatches:
    """The batches of one feed that still miss slots, and the number of the last one sent."""

    def __init__(self, size: int, last: int = -1, slots: Iterator[tuple] = ()):
        self.size, self.last = size, last
        self.sent: set[int] = set()  # since this object was made
        self.open: dict[int, dict[int, tuple[int, str | None]]] = {}
        for frame_no, captured_us, frame in slots:
            self.open.setdefault(frame_no // size, {})[frame_no] = (captured_us, frame)

    def slots(self) -> list[tuple]:
        return [(no, captured_us, frame) for batch in self.open.values() for no, (captured_us, frame) in batch.items()]

    def send(self, number: int) -> list[tuple]:
        self.sent.add(number)
        batch = self.open.pop(number)
        nos = sorted(no for no, (_, frame) in batch.items() if frame is not None)
        newest = max(captured_us for captured_us, _ in batch.values())
        return [(number, newest, nos, [batch[no][1] for no in nos], False)] if nos else []

    def add(self, frame_no: int, captured_us: int, frame: str | None) -> list[tuple]:
        """What can be sent now that this slot has arrived; ``frame`` is None where it failed."""
        number = frame_no // self.size
        if number <= self.last or number in self.sent:
            return [] if frame is None else [(number, captured_us, [frame_no], [frame], True)]
        batch = self.open.setdefault(number, {})
        batch[frame_no] = (captured_us, frame)
        return self.send(number) if len(batch) == self.size else []

    def close(self, idle: bool) -> list[tuple]:
        """The batches to which nothing more will come: all when idle, else all that end before the
        newest frame."""
        newest = max([*self.open, *self.sent], default=-1)
        done = [n for n in sorted(self.open) if idle or n < newest or (n + 1) * self.size - 1 in self.open[n]]
        out = [message for n in done for message in self.send(n)]
        self.last = max([self.last, *self.sent])
        return out


class FrameBatcher(StatefulProcessor):
    def __init__(self, size: int, idle_ms: int):
        self.size, self.idle_ms = size, idle_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.slots = handle.getListState("slots", "frame_no long, captured_us long, frame string")
        self.last = handle.getValueState("last", "batch_no long")
        self.counting = handle.getValueState("counting", "since_ms long")

    def feed(self) -> FeedBatches:
        return FeedBatches(self.size, self.last.get()[0] if self.last.exists() else -1, self.slots.get())

    def keep(self, feed: FeedBatches) -> None:
        self.last.update((feed.last,))
        if slots := feed.slots():
            self.slots.put(slots)
        else:
            self.slots.clear()

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        # rows come piece by piece; full batches go out at once, so only open ones are held
        feed = self.feed()
        for piece in rows:
            frames = piece["wire_text"].astype(object).where(piece["error"].isna(), None)
            yield from table(key, [m for slot in zip(piece["frame_no"], piece["captured_us"], frames) for m in feed.add(*slot)])
        yield from table(key, feed.close(idle=False))
        self.keep(feed)
        for timer in list(self.handle.listTimers()):
            self.handle.deleteTimer(timer)
        self.counting.clear()
        if feed.open:  # idle time counts from the end of this micro-batch, when the clock next moves
            self.handle.registerTimer(timerValues.getCurrentWatermarkInMs() + 1)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        now = timerValues.getCurrentWatermarkInMs()
        if not self.counting.exists():
            self.counting.update((now,))
            self.handle.registerTimer(now + self.idle_ms)
            return
        feed = self.feed()
        yield from table(key, feed.close(idle=True))
        self.keep(feed)
        self.counting.clear()

    def close(self) -> None:
        pass


def table(key: tuple, messages: list[tuple]) -> Iterator[pd.DataFrame]:
    if messages:
        yield pd.DataFrame([(int(key[0]), int(key[1]), *m) for m in messages], columns=SENT_COLUMNS)


def batch_stream(packed_stream: DataFrame, size: int = 15, idle_seconds: float = 30.0) -> DataFrame:
    """Camera batch messages from a stream of packed frames (see ``frames.pack_frames``) that has
    event time (see ``clock.with_event_time``).

    Output columns match ``frames.batch_messages``: bus_id, route, batch_no, timestamp,
    n_frames, frame_nos and the JSON value; ``late`` marks frames that came after their batch.
    """
    rows = packed_stream.where("bus_id is not null and route is not null").select(
        "bus_id", "route", "frame_no", F.unix_micros("captured_at").alias("captured_us"), "wire_text", "error")
    sent = rows.groupBy("bus_id", "route").transformWithStateInPandas(
        FrameBatcher(size, int(idle_seconds * 1000)), SENT, "Append", "EventTime")
    timed = sent.withColumn("timestamp", F.timestamp_micros("captured_us"))
    value = F.to_json(F.struct(iso_micros_offset("timestamp").alias("timestamp"), F.col("frames"), F.col("bus_id"), F.col("route")))
    return timed.select("bus_id", "route", "batch_no", "timestamp", F.size("frame_nos").cast("int").alias("n_frames"),
                        "frame_nos", value.alias("value"), "late")
