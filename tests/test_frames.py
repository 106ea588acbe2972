"""Frame, detection and counting jobs: DuckDB statements where SQL can say the answer,
pixel-level brute force and round trips elsewhere."""

import json

import numpy as np
import pytest

from fleetcount.functions import codecs
from fleetcount.functions.detectors import MarkerDetector, person_count
from fleetcount.operators import detections_sql
from fleetcount.plans import camera
from tests import bruteforce as bf
from tests.compare import assert_same_rows, duck_rows, spark_rows

SQL_CASES = [
    ("count_persons", camera.count_persons, detections_sql.COUNT_PERSONS),
    ("detections_to_volumes", camera.detections_to_volumes, detections_sql.DETECTIONS_TO_VOLUMES),
    ("feed_quality_report", camera.feed_quality_report, detections_sql.FEED_QUALITY_REPORT),
    ("batch_frames", camera.batch_frames, detections_sql.BATCH_FRAMES),
]


@pytest.mark.parametrize("folder_name", ["sf001", "odd"])
@pytest.mark.parametrize("name,job,sql", SQL_CASES, ids=[c[0] for c in SQL_CASES])
def test_matches_duckdb(spark, request, folder_name, name, job, sql):
    folder = request.getfixturevalue(folder_name)
    df = job(spark, folder)
    assert_same_rows(spark_rows(df), duck_rows(folder, sql, df.columns))


def _pixels(frame):
    img = frame["image"]
    return np.frombuffer(img["data"], np.uint8).reshape(img["height"], img["width"], 3)


@pytest.mark.parametrize("folder_name", ["sf001", "odd"])
def test_crops(spark, request, folder_name):
    folder = request.getfixturevalue(folder_name)
    src = {(f["bus_id"], f["route"], f["frame_no"]): f for f in bf.table(folder, "camera_frames")}
    for job, region in ((camera.crop_square, lambda h, w: (0, h, 75, min(w, h + 75))),
                        (camera.crop_corner, lambda h, w: (max(0, h - 512), h, 0, min(w, 512)))):
        rows = job(spark, folder).collect()
        assert len(rows) == len(src)
        for r in rows:
            f = src[(r.bus_id, r.route, r.frame_no)]
            if f["error"] is not None or f["image"] is None:
                assert r.error is not None and r.data is None
                continue
            h, w = f["image"]["height"], f["image"]["width"]
            r0, r1, c0, c1 = region(h, w)
            if r1 <= r0 or c1 <= c0:
                assert r.error is not None and r.data is None
                continue
            want = np.ascontiguousarray(_pixels(f)[r0:r1, c0:c1])
            assert (r.height, r.width, r.channels) == (r1 - r0, c1 - c0, f["image"]["channels"])
            assert bytes(r.data) == want.tobytes()


def test_pack_round_trip(spark, sf001):
    src = {(f["bus_id"], f["route"], f["frame_no"]): f for f in bf.table(sf001, "camera_frames")}
    for r in camera.pack_frames(spark, sf001).collect():
        if r.error is not None:
            assert r.payload is None
            continue
        f = src[(r.bus_id, r.route, r.frame_no)]
        h, w = f["image"]["height"], f["image"]["width"]
        encoded = codecs.xz_decompress(bytes(r.payload))
        assert len(encoded) == r.encoded_bytes and len(r.payload) == r.compressed_bytes
        rgb = codecs.PngCodec().decode(encoded)
        want = _pixels(f)[:, 75:min(w, h + 75)]
        want = want[:, :, ::-1] if f["image"]["channels"] == "BGR" else want
        assert (rgb == want).all()


def test_batch_messages_known_answers(spark, sf001):
    rows = camera.frames_to_batch_messages(spark, sf001).collect()
    frames = bf.table(sf001, "camera_frames")
    slots = {}
    for f in frames:
        slots.setdefault((f["bus_id"], f["route"], f["frame_no"] // 15), []).append(f)
    expect = {}
    for key, fs in slots.items():
        good = sorted(f["frame_no"] for f in fs if f["error"] is None and f["image"] is not None
                      and min(f["image"]["width"], f["image"]["height"] + 75) > 75)
        if good:
            expect[key] = (max(f["captured_at"] for f in fs), good)
    assert {(r.bus_id, r.route, r.batch_no): (r.timestamp.replace(tzinfo=None), list(r.frame_nos)) for r in rows} == {
        k: (v[0].replace(tzinfo=None), v[1]) for k, v in expect.items()}
    for r in rows:
        msg = json.loads(r.value)
        assert list(msg) == ["timestamp", "frames", "bus_id", "route"]
        assert msg["bus_id"] == r.bus_id and len(msg["frames"]) == r.n_frames
        assert msg["timestamp"].endswith("+00:00") and len(msg["timestamp"].split(".")[1]) == 6 + 6
        first = codecs.unpack_literal(msg["frames"][0])
        assert first.shape[2] == 3


@pytest.mark.parametrize("folder_name", ["sf001", "odd"])
def test_count_passengers_brute_force(spark, request, folder_name):
    folder = request.getfixturevalue(folder_name)
    got = {(r.partition, r.offset): (r.volume, r.error is None) for r in camera.count_passengers(spark, folder).collect()}
    detector, expected = MarkerDetector(), {}
    for rec in bf.distinct_records(bf.table(folder, "camera_records")):
        m = bf.parse_camera(rec)
        if m is None:
            continue
        try:
            images = [codecs.unpack_literal(f) for f in m["frames"]]
        except codecs.FrameError:
            expected[(rec["partition"], rec["offset"])] = (None, False)
            continue
        counts = [person_count(b) for b in detector.detect(images)]
        expected[(rec["partition"], rec["offset"])] = (max(counts, default=0), True)
    assert got == expected


def test_unpack_and_sizes(spark, sf001):
    unpacked = camera.unpack_frames(spark, sf001).collect()
    sizes = {(r.partition, r.offset, r.frame_pos): r for r in camera.frame_size_stats(spark, sf001).collect()}
    assert len(unpacked) == len(sizes)
    for r in unpacked:
        s = sizes[(r.partition, r.offset, r.frame_pos)]
        if r.error is None:
            assert (r.height, r.width, r.channels) == (32, 32, "RGB") and len(r.data) == 32 * 32 * 3
            assert s.encoded_bytes is not None
        else:
            assert r.data is None


def test_export_round_trip(spark, sf001, scratch):
    import os
    manifest = camera.export_frames(spark, sf001, root=scratch).collect()
    decoded = {(r.partition, r.offset, r.frame_pos): bytes(r.data) for r in camera.unpack_frames(spark, sf001).collect() if r.error is None}
    assert len(manifest) == len(decoded)
    for m in manifest[:50]:
        assert m.path.startswith(f"bus_id={m.bus_id}/")
        with open(os.path.join(scratch, "images", m.path), "rb") as fh:
            rgb = codecs.PngCodec().decode(fh.read())
        assert rgb.tobytes() == decoded[(m.partition, m.offset, m.frame_pos)]


def test_codecs_edges():
    good = codecs.bytes_to_literal(codecs.pack_image(np.zeros((4, 4, 3), np.uint8))[0])
    assert codecs.unpack_literal(good).shape == (4, 4, 3)
    truncated = codecs.bytes_to_literal(codecs.literal_to_bytes(good)[:-5])
    for bad in ("b'\\xfd7zXZ", truncated, "'abc'", "b'abc' + b''", "__import__('os')"):
        with pytest.raises(codecs.FrameError):
            codecs.unpack_literal(bad)
    big = codecs.bytes_to_literal(codecs.xz_compress(b"\0" * 1000))
    with pytest.raises(codecs.FrameError):
        codecs.unpack_literal(big, max_bytes=100)


def test_frame_limits_and_failures(spark, odd):
    from fleetcount.operators import frames as fr
    from fleetcount.sources.tables import read_table
    df = read_table(spark, odd, "camera_frames")
    ok, rejects = fr.drop_failed_frames(df)
    assert ok.count() + rejects.count() == df.count()
    assert fr.limit_frames(df, 0).count() == 0 and fr.limit_frames(df, -1).count() == df.count()
    first = fr.limit_frames(df, 5).collect()
    assert all(r.frame_no < 5 for r in first)
    batches = fr.batch_frames(df)
    assert fr.limit_batches(batches, 1).where("batch_no > 0").count() == 0
