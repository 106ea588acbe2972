"""Write jobs on the readings table: validation, uniqueness, bulk create, edits and deletes,
and loading counted volume messages.  Each writes to a readings table under the shared folder
and returns the table as it is afterwards."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcount.functions.detectors import MarkerDetector
from fleetcount.functions.ids import assign_new_ids
from fleetcount.functions.timefmt import utc_date
from fleetcount.operators import frames, maintenance, messages, occupancy
from fleetcount.session import new_work_path
from fleetcount.sinks.readings import ReadingsTable
from fleetcount.sources.tables import read_readings, read_table, table_path


def open_store(spark: SparkSession, folder: str, table_root: str | None = None) -> ReadingsTable:
    """A readings table that begins with the readings of ``folder``."""
    return ReadingsTable(spark, table_root or new_work_path(spark, "readings"), table_path(folder, "readings"))


def validate_readings(spark: SparkSession, folder: str) -> DataFrame:
    checked = maintenance.validate_readings(read_table(spark, folder, "submissions"))
    return checked.select("request_id", "bus_id", "route", "passengers", "reason")


def enforce_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Valid submissions whose (bus_id, time) is new; rejects are kept in the shared folder."""
    checked = maintenance.validate_readings(read_table(spark, folder, "submissions"))
    valid = checked.where(F.col("reason").isNull()).select(
        "request_id", "received_at", "bus_id", "route", "passengers",
        maintenance.submission_time(checked).alias("timestamp"))
    admitted, rejects = maintenance.enforce_unique(read_readings(spark, folder), valid, ["request_id"])
    rejects.write.parquet(new_work_path(spark, "enforce-unique-rejects"))
    return admitted.select("request_id", "bus_id", "route", "passengers", "timestamp")


def _store_new_rows(store: ReadingsTable, new_rows: DataFrame, last_id, rejects: DataFrame, label: str) -> None:
    part = f"{label}-{uuid.uuid4().hex[:12]}"
    rejects.write.parquet(f"{store.root}/rejects/{part}")
    store.add(new_rows, part, last_id)


def ingest_submissions(spark: SparkSession, folder: str, table_root: str | None = None) -> DataFrame:
    """Bulk create from the submissions table; returns readings after the new version."""
    store = open_store(spark, folder, table_root)
    before, max_id = store.read(with_day=True), store.highest_id()
    new_rows, _, rejects, last = maintenance.ingest_submissions(before, read_table(spark, folder, "submissions"), max_id)
    _store_new_rows(store, new_rows, last, rejects, "ingest")
    return store.read()


def apply_reading_changes(spark: SparkSession, folder: str, table_root: str | None = None) -> DataFrame:
    """Apply the change queue.  Only the UTC days holding a touched reading are rewritten
    (timestamps never change, so a reading never moves between days)."""
    store = open_store(spark, folder, table_root)
    finals, outcomes = maintenance.change_effects(store.read(with_day=True), read_table(spark, folder, "reading_changes"))
    days = [r.day for r in finals.select(utc_date("timestamp").alias("day")).distinct().collect()]
    part = f"changes-{uuid.uuid4().hex[:12]}"
    outcomes.write.parquet(f"{store.root}/outcomes/{part}")
    store.edit(finals, days, part)
    return store.read()


def volumes_to_readings(spark: SparkSession, folder: str, table_root: str | None = None) -> DataFrame:
    """Load counted volume messages into readings by capture time."""
    store = open_store(spark, folder, table_root)
    before, max_id = store.read(with_day=True), store.highest_id()
    volumes = messages.parse_volume_messages(read_table(spark, folder, "volume_records"))
    new_rows, _, rejects, last = maintenance.load_volumes(before, volumes, max_id)
    _store_new_rows(store, new_rows, last, rejects, "volumes")
    return store.read()


def count_footage(spark: SparkSession, folder: str, table_root: str | None = None, detector_factory=MarkerDetector,
                  size: int = 15, first_frames: int = -1, first_batches: int = -1) -> DataFrame:
    """Count raw captured frames into readings, one for every ``size`` capture slots of a feed; returns
    the added readings.  Counting the same footage again adds none.

    ``first_frames`` and ``first_batches`` stop each feed after so many of them; negative counts all.
    Frames that can't be counted and readings that clash are kept with a reason."""
    store = open_store(spark, folder, table_root)
    label = f"footage-{uuid.uuid4().hex[:12]}"
    slots = ["bus_id", "route", "frame_no", "captured_at"]
    captured = frames.limit_frames(read_table(spark, folder, "camera_frames"), first_frames)
    found = occupancy.detect_objects(frames.crop_square(captured), detector_factory, slots)
    persons = F.size(F.filter("detections", lambda d: d["class_id"] == 0))
    found.select(*slots, F.when(F.col("error").isNull(), persons).alias("persons"), "error").write.parquet(f"{store.root}/frames/{label}")
    counted = spark.read.parquet(f"{store.root}/frames/{label}")  # the detector runs once
    counted.where("error is not null").write.parquet(f"{store.root}/rejects/{label}/frames")
    batches = counted.groupBy("bus_id", "route", F.floor(F.col("frame_no") / size).cast("long").alias("batch_no")).agg(
        F.max("captured_at").alias("timestamp"), F.max("persons").alias("passengers"))
    batches = frames.limit_batches(batches.where("passengers is not null"), first_batches)
    before, highest = store.read(with_day=True), store.highest_id()
    admitted, clashes = maintenance.enforce_unique(before, batches, ["route", "batch_no"])
    clashes.write.parquet(f"{store.root}/rejects/{label}/readings")
    numbered, last = assign_new_ids(admitted, highest, maintenance.KEY)
    added = f"{store.root}/added/{label}"
    numbered.select("bus_id", "route", "batch_no", "id", "passengers", "timestamp").write.parquet(added)
    store.add(spark.read.parquet(added), label, last)
    return spark.read.parquet(added)
