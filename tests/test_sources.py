"""Footage archives and the operational database, on small ones made for the tests."""

import os

import numpy as np
from pyspark.sql import functions as F

from fleetcount import schemas
from fleetcount.operators import messages, occupancy
from fleetcount.sources import footage
from fleetcount.sources.tables import read_readings_jdbc, read_table


def test_a_long_segment_is_read_by_several_tasks(spark, scratch):
    folder = os.path.join(scratch, "bus_id=3", "route=7")
    os.makedirs(folder)
    draw = np.random.default_rng(1)
    pixels = {f"f{i}": draw.integers(0, 255, (6, 8, 3), np.uint8) for i in range(500) if i % 50}
    np.savez(os.path.join(folder, "long one.npz"), frame_no=np.arange(500), captured_us=np.arange(500) * 1_000_000, ok=np.arange(500) % 50 > 0, **pixels)
    with open(os.path.join(folder, "cut.npz"), "wb") as file:
        file.write(b"PK not a segment")
    frames = footage.read_frames(spark, scratch, range_frames=40).withColumn("task", F.spark_partition_id()).collect()
    good = {f.frame_no: f for f in frames if f.frame_no is not None}
    assert len(frames) == 501 and len({f.task for f in good.values()}) > 1
    assert all((good[i].image.data == pixels[f"f{i}"].tobytes()) if i % 50 else good[i].error == "read_failed" for i in range(500))
    assert [f.error for f in frames if f.frame_no is None] == ["unreadable_segment:ValueError"]
    assert good[9].captured_at.timestamp() == 9 and {(f.bus_id, f.route) for f in frames} == {(3, 7)}


class Recording:
    """Stands in for a video library: frame i has the value i; frame 4 can't be read."""

    def __init__(self, path):
        with open(path, "rb") as file:
            self.length, self.at = len(file.read()), 0

    def get(self, what):
        return self.length if what == 7 else 0

    def set(self, what, value):
        self.at = value if what == 1 else self.at

    def read(self):
        self.at += 1
        return self.at != 5, np.full((2, 3, 3), self.at - 1, np.uint8)

    def release(self):
        pass


def test_videos_keep_frame_numbers_and_times(spark, scratch):
    folder = os.path.join(scratch, "bus_id=1", "route=2")
    os.makedirs(folder)
    with open(os.path.join(folder, "100_5000000.mp4"), "wb") as file:
        file.write(b"x" * 11)
    decoder = footage.OpenCvVideoDecoder(fps=2.0, capture=Recording)
    frames = {f.frame_no: f for f in footage.read_frames(spark, scratch, decoder, range_frames=3).collect()}
    assert sorted(frames) == list(range(100, 111)) and frames[104].error == "read_failed"
    assert all(frames[100 + i].image.data[0] == i for i in range(11) if i != 4)
    assert frames[106].captured_at.timestamp() == 8.0


def test_database_is_read_in_even_parts(spark):
    url = "jdbc:derby:memory:readings;create=true"  # lives in this process
    ids = [*range(1, 2001), *range(10**12, 10**12 + 1000)]
    spark.read.jdbc(url, "(select 1 as a from sysibm.sysdummy1) one", properties={"driver": "org.apache.derby.jdbc.EmbeddedDriver"}).collect()
    connection = spark._jvm.java.sql.DriverManager.getConnection(url)
    statement = connection.createStatement()
    statement.execute('create table readings (id bigint, bus_id int, route int, passengers int, "timestamp" timestamp)')
    statement.execute("create table nothing (id bigint, bus_id int, route int, passengers int, seen timestamp)")
    for at in range(0, len(ids), 500):
        rows = ", ".join(f"({i}, {i % 7}, 2, 3, timestamp('2026-03-02 08:00:00'))" for i in ids[at : at + 500])
        statement.execute(f"insert into readings values {rows}")
    connection.close()
    table = read_readings_jdbc(spark, url, "readings", 6)
    parts = [r["count"] for r in table.groupBy(F.spark_partition_id()).count().collect()]
    assert len(parts) == 6 and max(parts) < 1.1 * len(ids) / 6
    assert sorted(r.id for r in table.collect()) == ids and table.columns == schemas.READING_COLUMNS
    assert read_readings_jdbc(spark, url, "nothing", 6).count() == 0


def test_only_the_earliest_messages_are_parsed(spark, tiny, monkeypatch):
    records = read_table(spark, tiny, "volume_records").select("key", "topic", "partition", "offset", "timestamp", F.lit(b"broken").alias("value"))
    late = read_table(spark, tiny, "camera_records").withColumn("timestamp", F.col("timestamp") + F.expr("interval 1 year"))
    parsed, parse = [], messages.parse_camera_messages
    monkeypatch.setattr(messages, "parse_camera_messages", lambda rows, **how: parsed.append(rows.count()) or parse(rows, **how))
    whole = parse(late, dedupe=False).where("reason is null").dropDuplicates(messages.RECORD_KEY).orderBy("record_time", "partition", "offset")
    for rows, most in ((late, 2 * 10), (records.unionByName(late), 1000)):
        parsed.clear()
        found = messages.first_messages(rows, 3, slice_rows=8).collect()
        assert [(r.partition, r.offset) for r in found] == [(r.partition, r.offset) for r in whole.limit(3).collect()]
        assert sum(parsed) <= most
    assert messages.first_messages(late.where("false")).count() == 0 and messages.first_messages(late, 0).count() == 0
    assert messages.first_messages(records, 2).count() == 0  # none is valid


def test_repeated_records_go_without_shuffling_the_others(spark, tiny):
    records = read_table(spark, tiny, "camera_records")
    records = records.unionByName(records.limit(3))
    found = messages.distinct_records(records)
    assert sorted(map(str, found.collect())) == sorted(map(str, records.distinct().collect()))
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    top = plan.splitlines()[:4]
    assert "Union" in top[0] and not any("Aggregate" in line for line in top[:3])  # records seen once pass straight through


def test_the_detector_gets_several_images_a_call(spark):
    class Detector:
        def detect(self, images):
            return [[(0, len(images), 0, 0, *image.shape[:2])] for image in images]  # tells the size of its call

    rows = [(i, 2, 4, "RGB", bytes(24) if i % 10 else None, None) for i in range(95)]
    images = spark.createDataFrame(rows, "n int, height int, width int, channels string, data binary, error string").coalesce(1)
    found = occupancy.detect_objects(images, Detector, ["n"], batch_bytes=24 * 20).collect()
    assert [r.n for r in found] == list(range(95))
    assert all(r.error == "no_image" for r in found if r.n % 10 == 0)
    calls = [r.detections[0].confidence for r in found if r.n % 10]
    assert calls[0] == 20 and min(calls) > 1 and found[1].detections[0].y2 == 4
