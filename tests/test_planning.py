"""Planning reports against DuckDB, the forecast against plain means, live boards against plain
Python with input split, shuffled and stopped midway, and blurred previews."""

import glob
import json
import os
import tempfile
from datetime import timedelta

import numpy as np
import pytest

from fleetcount.functions import codecs
from fleetcount.functions.detectors import OnnxYoloDetector
from fleetcount.operators import messages, planning_sql, previews
from fleetcount.operators.previews import blurred
from fleetcount.plans import camera, reports, streams
from fleetcount.sources.tables import read_readings
from fleetcount.streaming import sinks
from tests.compare import assert_same_rows, duck_rows, spark_rows
from tests.test_streams import release, staged

CASES = [
    (reports.route_occupancy_bands, planning_sql.ROUTE_OCCUPANCY_BANDS),
    (reports.route_passenger_hours, planning_sql.ROUTE_PASSENGER_HOURS),
    (reports.allocate_buses, planning_sql.ALLOCATE_BUSES),
    (reports.section_occupancy, planning_sql.SECTION_OCCUPANCY),
]


@pytest.mark.parametrize("folder_name", ["sf001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, request, folder_name, job, sql):
    folder = request.getfixturevalue(folder_name)
    df = job(spark, folder)
    assert_same_rows(spark_rows(df), duck_rows(folder, sql, df.columns))


def test_forecast_is_no_worse_than_the_mean(spark, sf001):
    got = reports.forecast_route_load(spark, sf001).toPandas()
    rows = read_readings(spark, sf001).toPandas()
    rows["day"], rows["hour"] = rows["timestamp"].dt.date, rows["timestamp"].dt.hour
    first = rows["day"].max() - timedelta(days=6)
    assert sorted(set(got["day"])) == [first + timedelta(days=i) for i in range(7)]
    means = rows[rows["day"] < first].groupby(["route", "hour"])["passengers"].mean().rename("mean").reset_index()
    assert len(got) == 7 * len(means) and np.isfinite(got["expected_passengers"]).all()
    judged = rows[rows["day"] >= first].merge(means, on=["route", "hour"]).merge(got, on=["route", "day", "hour"])
    error = lambda column: (judged["passengers"] - judged[column]).abs().mean()
    assert error("expected_passengers") <= 1.05 * error("mean")


def run_in_two_parts(spark, source, scratch, job, table):
    live, pending = staged(source, scratch, [table])
    work = os.path.join(scratch, "work")
    job(spark, live, work_root=work, max_files=1)
    release(live, pending)
    return job(spark, live, work_root=work, max_files=1)


@pytest.fixture()
def often_folded(monkeypatch, scratch):
    """Folds a board's parts after every second micro-batch."""
    monkeypatch.setattr(sinks, "FOLD_EVERY", 2)
    yield
    assert glob.glob(os.path.join(scratch, "work", "*-folded", "upto=*", "_SUCCESS"))


def test_a_board_reads_few_folders(spark, scratch, monkeypatch):
    monkeypatch.setattr(sinks, "FOLD_EVERY", 3)
    root, fold = os.path.join(scratch, "board"), lambda parts: sinks.newest_per_key(parts, ["k"])
    part = lambda epoch: spark.createDataFrame([(epoch % 4, epoch), (9, epoch)], "k int, v int")
    for epoch in (0, 1, 2, 3, 4, 5, 5, 6, 7, 7):  # some are replayed
        sinks.write_board_part(part(epoch), root, epoch, fold)
        newest = {e % 4: e for e in range(epoch + 1)} | {9: epoch}
        assert {r.k: r.v for r in sinks.latest_per_key(spark, root, ["k"]).collect()} == newest
    folders = {os.path.dirname(f) for f in sinks.board_parts(spark, root).inputFiles()}
    assert {f.rsplit("/", 1)[1] for f in folders} == {"upto=6", "epoch=6", "epoch=7"}


def test_feed_quality_stream(spark, sf001, scratch, often_folded):
    got = run_in_two_parts(spark, sf001, scratch, streams.stream_feed_quality, "frame_detections")
    assert_same_rows(spark_rows(got), spark_rows(camera.feed_quality_report(spark, sf001), got.columns))


def test_crowding_alerts(spark, sf001, scratch, often_folded):
    got = run_in_two_parts(spark, sf001, scratch, streams.stream_crowding_alerts, "readings")
    want = []
    for r in read_readings(spark, sf001).where("passengers > 60").orderBy("bus_id", "timestamp").collect():
        if want and want[-1][0] == r.bus_id and r.timestamp - want[-1][2] <= timedelta(minutes=30):
            last = want[-1]
            want[-1] = (r.bus_id, last[1], r.timestamp, last[3] | {r.route}, last[4] + 1, max(last[5], r.passengers))
        else:
            want.append((r.bus_id, r.timestamp, r.timestamp, {r.route}, 1, r.passengers))
    found = [(r.bus_id, r.started_at, r.ended_at, set(r.routes), r.n_readings, r.peak_passengers) for r in got.orderBy("bus_id", "started_at").collect()]
    assert found == want and len(want) > 0


def test_live_occupancy(spark, sf001, scratch, often_folded):
    got = run_in_two_parts(spark, sf001, scratch, streams.stream_live_occupancy, "volume_records")
    latest = {}
    valid = messages.parse_volume_messages(spark.read.parquet(f"{sf001}/volume_records.parquet")).where("reason is null")
    for r in valid.collect():
        key = (r.timestamp, r.record_time, r.partition, r.offset)
        if r.bus_id not in latest or key > latest[r.bus_id][0]:
            latest[r.bus_id] = (key, (r.route, r.volume))
    assert {r.bus_id: (r.route, r.passengers) for r in got.collect()} == {b: v for b, (_, v) in latest.items()}


def test_readings_on_arrival(spark, sf001, scratch):
    got = run_in_two_parts(spark, sf001, scratch, streams.stream_readings_on_arrival, "camera_records").collect()
    counted = {(r.partition, r.offset): (r.bus_id, r.route, r.volume) for r in camera.count_passengers(spark, sf001).where("error is null").collect()}
    assert {(r.partition, r.offset): (r.bus_id, r.route, r.passengers) for r in got} == counted and len(got) == len(counted)
    old = read_readings(spark, sf001).agg({"id": "max", "timestamp": "max"}).first()
    assert len({r.id for r in got}) == len({r.timestamp for r in got}) == len(got)
    assert min(r.id for r in got) > old["max(id)"] and min(r.timestamp for r in got) > old["max(timestamp)"]
    rejects = spark.read.parquet(os.path.join(scratch, "work", "rejects")).collect()
    assert rejects and all(r.reason and r.value is not None for r in rejects)


def test_previews_are_blurred(spark, sf001, scratch, monkeypatch):
    real = previews.last_picture

    def noted(frames):
        os.close(tempfile.mkstemp(dir=scratch)[0])
        return real(frames)

    monkeypatch.setattr(previews, "last_picture", noted)
    got = {r.bus_id: r for r in camera.anonymized_previews(spark, sf001).collect()}
    assert len(got) <= len(os.listdir(scratch)) <= 2 * len(got)  # messages decoded
    parsed = messages.parse_camera_messages(spark.read.parquet(f"{sf001}/camera_records.parquet")).where("reason is null and timestamp is not null")
    latest = {}
    for r in parsed.orderBy("timestamp", "record_time", "partition", "offset").collect():
        for place, text in enumerate(r.frames):
            try:
                latest[r.bus_id] = (r.partition, r.offset, place, codecs.unpack_literal(text))
            except codecs.FrameError:
                pass
    assert set(got) == set(latest)
    for bus, (partition, offset, place, pixels) in latest.items():
        r = got[bus]
        assert (r.partition, r.offset, r.frame_pos, r.height, r.width) == (partition, offset, place, *pixels.shape[:2])
        assert bytes(r.data) == blurred(pixels, 16).tobytes()


def test_blur_takes_means_of_squares():
    pixels = np.random.default_rng(1).integers(0, 256, (20, 35, 3), dtype=np.uint8)
    out = blurred(pixels, 16)
    for y in range(0, 20, 16):
        for x in range(0, 35, 16):
            square = pixels[y:y + 16, x:x + 16].reshape(-1, 3)
            assert (out[y:y + 16, x:x + 16] == np.floor(square.mean(axis=0) + 0.5)).all()


def test_boxes_are_in_image_pixels():
    class Session:  # a made-up model that finds one person in the middle of its 640-pixel input
        def get_inputs(self):
            return [type("Input", (), {"name": "images"})]

        def run(self, _, feed):
            assert feed["images"].shape == (1, 3, 640, 640)
            return [np.array([[[320.0], [320.0], [64.0], [32.0], [0.9]]])]

    boxes = OnnxYoloDetector(session=Session()).detect([np.zeros((100, 200, 3), np.uint8)])
    assert boxes[0][0][2:] == pytest.approx((90, 45, 110, 55))


def test_archived_numbers_and_repeated_keys(spark):
    long_number = "1" * 42
    values = [f'{{"n": {long_number}, "frame": "x"}}', '{"a": 1, "a": 2}', '{"cut": ', '{"x": NaN}', "[1]", '{"t": "é"}']
    rows = [(None, bytearray(v.encode()), "t", 0, i, None) for i, v in enumerate(values)]
    records = spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset long, timestamp timestamp")
    docs = [r.doc and json.loads(r.doc) for r in messages.to_documents(records).orderBy("offset").collect()]
    assert docs == [{"n": int(long_number)}, {"a": 2}, None, None, None, {"t": "é"}]
