"""Streaming pipelines: camera messages to volumes, to readings and to the document archive;
submissions and volume messages into readings; detector output into batch volumes.

Writers into the readings table go through ``foreachBatch``. A
micro-batch is known by its stream and number, so a replay adds nothing and other streams can
load the same table. The folder of a stream's rejects names it: like the checkpoint, it belongs
to one stream. Rejects are written before the rows, so a crash in between loses none.
"""

from __future__ import annotations

import hashlib
import time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetcount import schemas
from fleetcount.functions.detectors import MarkerDetector
from fleetcount.functions.ids import assign_new_ids
from fleetcount.operators import maintenance, messages, occupancy
from fleetcount.sinks.topics import publish as publish_messages
from fleetcount.sinks.readings import ReadingsTable
from fleetcount.streaming.sinks import newest_per_key, write_board_part, write_epoch


def _highest(*ids):
    known = [i for i in ids if i is not None]
    return max(known) if known else None


def _part(stream: str, epoch: int) -> str:
    """The name of a micro-batch's write.  Every new checkpoint counts from 0, so the number alone
    does not identify a micro-batch."""
    return f"{hashlib.sha1(stream.encode()).hexdigest()[:12]}-{epoch}"


def _append_new(store: ReadingsTable, new_rows: DataFrame, part: str, max_before, last, kept: list[DataFrame]) -> None:
    """Append one micro-batch, then free what was cached for it."""
    store.add(new_rows, part, _highest(last, max_before))
    for df in kept:
        df.unpersist()


def counted_stream(records_stream: DataFrame, detector_factory=MarkerDetector,
                   dedupe_horizon: str | None = None) -> DataFrame:
    """Every camera record parsed and counted where it is read (no shuffle), rejects passing
    through with their reason; then repeated (topic, partition, offset) keys are dropped on
    these small rows, so no frame payload ever enters the de-duplication shuffle or state.

    Without a horizon the de-duplication state keeps every key seen (small, but unbounded);
    with one, e.g. "7 days", keys are forgotten once the record-time watermark passes them.
    """
    parsed = messages.parse_camera_messages(records_stream, dedupe=False)
    counted = occupancy.count_passengers(parsed, detector_factory, include_rejected=True)
    if dedupe_horizon is None:
        return counted.dropDuplicates(messages.RECORD_KEY)
    return counted.withWatermark("record_time", dedupe_horizon).dropDuplicatesWithinWatermark(messages.RECORD_KEY)


def _rejected(counted: DataFrame) -> DataFrame:
    """Messages that could not be counted, as received, with the reason."""
    return counted.where(F.col("error").isNotNull()).select(
        "partition", "offset", F.col("rejected").alias("value"), F.col("error").alias("reason"))


def volumes_stream(records_stream: DataFrame, out_root: str, detector_factory=MarkerDetector,
                   dedupe_horizon: str | None = None, topic: str | None = None, kafka_options: dict | None = None):
    """Camera messages in, volume messages (no frames) out, plus rejects with reasons.

    Stateless apart from de-duplicating record keys: late and out-of-order messages are
    counted and emitted like any other.  Volume messages go to ``out_root/volumes`` per
    epoch and, when ``topic`` is given, also to that Kafka topic keyed by bus (at least
    once: a replayed micro-batch is sent again).
    """
    counted = counted_stream(records_stream, detector_factory, dedupe_horizon)

    def publish(batch: DataFrame, epoch: int) -> None:
        batch = batch.persist()
        volumes = batch.where(F.col("error").isNull()).select(
            "partition", "offset", "timestamp", "bus_id", "route", "volume", F.col("volume_message").alias("value"))
        write_epoch(volumes, f"{out_root}/volumes", epoch)
        if topic is not None:
            publish_messages(volumes, topic, key="bus_id", fmt="kafka", options=kafka_options)
        write_epoch(_rejected(batch), f"{out_root}/rejects", epoch)
        batch.unpersist()

    return counted.writeStream.foreachBatch(publish)


def readings_stream(records_stream: DataFrame, store: ReadingsTable, rejects_root: str,
                    detector_factory=MarkerDetector):
    """Camera messages into the readings table by capture time.  Within a micro-batch the
    earliest record (record time, partition, offset) wins a key; keys stored before win
    over everything."""

    def load(batch: DataFrame, epoch: int) -> None:
        if store.has(part := _part(rejects_root, epoch)):
            return
        parsed = messages.parse_camera_messages(batch, dedupe=False)
        counted = occupancy.count_passengers(parsed, detector_factory, include_rejected=True).dropDuplicates(
            messages.RECORD_KEY).persist()
        kept = [counted]
        ok = counted.where(F.col("error").isNull() & F.col("timestamp").isNotNull())
        candidates = ok.select("bus_id", "route", F.col("volume").alias("passengers"), "timestamp",
                               "record_time", "partition", "offset", "topic")
        before = store.read(with_day=True, but=part)
        max_before = store.highest_id()
        admitted, clashes = maintenance.enforce_unique(before, candidates, ["record_time", "partition", "offset"], kept)
        untimed = counted.where(F.col("error").isNull() & F.col("timestamp").isNull()).select(
            "partition", "offset", F.col("volume_message").cast("binary").alias("value"), F.lit("no_timestamp").alias("reason"))
        rejects = _rejected(counted).unionByName(untimed).unionByName(
            clashes.select("partition", "offset", "reason"), allowMissingColumns=True)
        write_epoch(rejects, rejects_root, epoch)
        new_rows, _, last = maintenance.append_readings(before, admitted, max_before)
        _append_new(store, new_rows, part, max_before, last, kept)

    return records_stream.writeStream.foreachBatch(load)


def arrivals_stream(records_stream: DataFrame, store: ReadingsTable, out_root: str,
                    detector_factory=MarkerDetector, dedupe_horizon: str | None = None):
    """Every valid camera message as a new reading under its time of storing.

    A micro-batch's times start now and differ by as many microseconds as the new ids, which have
    no gaps. They start a little later where a bus already has a reading of such a time. The
    added readings stay under ``out_root/arrivals`` with their messages' offsets; the table takes
    them from there, so both always agree.
    """
    counted = counted_stream(records_stream, detector_factory, dedupe_horizon)

    def load(batch: DataFrame, epoch: int) -> None:
        if store.has(part := _part(out_root, epoch)):
            return
        batch = batch.persist()
        write_epoch(_rejected(batch), f"{out_root}/rejects", epoch)
        now, before = time.time_ns() // 1000, store.highest_id()
        valid = batch.where(F.col("error").isNull()).select(*messages.RECORD_KEY, "bus_id", "route", F.col("volume").alias("passengers"))
        numbered, last = assign_new_ids(valid, before, messages.RECORD_KEY)
        today = F.col("day") >= F.date_from_unix_date(F.lit(now // 86_400_000_000).cast("int"))
        recent = store.read(with_day=True, but=part).where(today).select("bus_id", "timestamp")
        while True:
            timed = numbered.withColumn("timestamp", F.timestamp_micros(F.col("id") + F.lit(now - 1 - (before or 0))))
            if timed.join(recent, ["bus_id", "timestamp"], "left_semi").isEmpty():
                break
            now += (last or 0) - (before or 0)  # a bus already has one of these times
        write_epoch(timed.select("partition", "offset", *schemas.READING_COLUMNS), f"{out_root}/arrivals", epoch)
        stored = batch.sparkSession.read.parquet(f"{out_root}/arrivals/epoch={epoch}")
        _append_new(store, stored.select(*schemas.READING_COLUMNS), part, before, last, [batch])

    return counted.writeStream.foreachBatch(load)


def archive_stream(records_stream: DataFrame, out_root: str, dedupe_horizon: str | None = None):
    """Every JSON-object message as a document without frame payloads; rejects beside."""
    documents = messages.to_documents(records_stream, dedupe=False)
    if dedupe_horizon is None:
        unique = documents.dropDuplicates(messages.RECORD_KEY)
    else:
        unique = documents.withWatermark("record_time", dedupe_horizon).dropDuplicatesWithinWatermark(messages.RECORD_KEY)

    def publish(batch: DataFrame, epoch: int) -> None:
        docs = batch.persist()
        write_epoch(docs.where(F.col("reason").isNull()).select("partition", "offset", "record_time", "doc"),
                    f"{out_root}/documents", epoch)
        write_epoch(docs.where(F.col("reason").isNotNull()).select("partition", "offset", "record_time", "value", "reason"),
                    f"{out_root}/rejects", epoch)
        docs.unpersist()

    return unique.writeStream.foreachBatch(publish)


def submissions_stream(submissions_stream: DataFrame, store: ReadingsTable, rejects_root: str,
                       time_source: str = "capture"):
    """Validate arriving submissions and append accepted, unseen readings, once per epoch."""

    def load(batch: DataFrame, epoch: int) -> None:
        if store.has(part := _part(rejects_root, epoch)):
            return
        before = store.read(with_day=True, but=part)
        max_before = store.highest_id()
        new_rows, _, rejects, last = maintenance.ingest_submissions(
            before, batch, max_before, time_source, kept := [])
        write_epoch(rejects, rejects_root, epoch)
        _append_new(store, new_rows, part, max_before, last, kept)

    return submissions_stream.writeStream.foreachBatch(load)


def volume_readings_stream(records_stream: DataFrame, store: ReadingsTable, rejects_root: str):
    """Counted volume messages into readings by capture time, once per epoch."""

    def load(batch: DataFrame, epoch: int) -> None:
        if store.has(part := _part(rejects_root, epoch)):
            return
        before = store.read(with_day=True, but=part)
        max_before = store.highest_id()
        volumes = messages.parse_volume_messages(batch)
        new_rows, _, rejects, last = maintenance.load_volumes(before, volumes, max_before, kept := [])
        write_epoch(rejects, rejects_root, epoch)
        _append_new(store, new_rows, part, max_before, last, kept)

    return records_stream.writeStream.foreachBatch(load)


def detection_volumes_stream(detections_stream: DataFrame, out_root: str, size: int = 15, class_id: int = 0):
    """Batch volumes kept current from per-frame detector output arriving in any order.

    State per batch is the set of its distinct (frame_no, persons) pairs, at most ``size``
    entries, so repeats count once and a late frame updates its batch.  Changed batches
    are written per epoch (update mode); the newest row per batch is the current value.
    Since a frame may arrive arbitrarily late, every batch stays updatable: state grows with
    the number of batches (a few hundred bytes each), so production runs should use the
    RocksDB state store provider.
    """
    scored = detections_stream.select(
        "bus_id", "route", "frame_no", "captured_at",
        F.when(F.col("detections").isNull(), F.lit(None).cast("int"))
        .otherwise(F.size(F.filter("detections", lambda d: d["class_id"] == class_id))).alias("persons"))
    state = scored.groupBy("bus_id", "route", F.floor(F.col("frame_no") / size).cast("long").alias("batch_no")).agg(
        F.max("captured_at").alias("timestamp"), F.collect_set(F.struct("frame_no", "persons")).alias("frames"))

    def publish(batch: DataFrame, epoch: int) -> None:
        scored_frames = F.filter("frames", lambda f: f["persons"].isNotNull())
        out = batch.select("bus_id", "route", "batch_no", "timestamp",
                           F.size(F.array_distinct(F.transform(scored_frames, lambda f: f["frame_no"]))).cast("int").alias("n_frames"),
                           F.array_max(F.transform(scored_frames, lambda f: f["persons"])).cast("int").alias("volume"))
        write_board_part(out, out_root, epoch, lambda parts: newest_per_key(parts, ["bus_id", "route", "batch_no"]))

    return state.writeStream.outputMode("update").foreachBatch(publish)


def finished_detection_volumes(changelog: DataFrame) -> DataFrame:
    """Current batch volumes from the changelog, dropping batches with no scored frame."""
    return changelog.where(F.col("n_frames") > 0)

