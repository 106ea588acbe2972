"""Hand-made frames and detections around the edges: crop shapes, slot counting with failed
frames, person counts and batch maxima."""

from datetime import datetime, timedelta, timezone

import numpy as np
import pytest

from fleetcount import schemas
from fleetcount.operators import frames, occupancy

T0 = datetime(2025, 2, 15, 8, 0, tzinfo=timezone.utc)
# Collected timestamps come back naive, in the session zone (UTC).
T0_NAIVE = T0.replace(tzinfo=None)


def _frame(bus, route, no, h, w, error=None, channels="BGR"):
    img = None if error else {"height": h, "width": w, "channels": channels,
                              "data": (np.arange(h * w * 3) % 251).astype(np.uint8).tobytes()}
    return (bus, route, no, T0 + timedelta(seconds=no), img, error)


@pytest.fixture()
def shaped(spark):
    rows = [_frame(1, 1, 0, 720, 1280), _frame(1, 1, 1, 512, 512), _frame(1, 1, 2, 100, 75),
            _frame(1, 1, 3, 480, 640), _frame(1, 1, 4, 10, 10, error="frame could not be read")]
    return spark.createDataFrame(rows, schemas.FRAMES)


def test_square_crop_shapes(shaped):
    got = {r.frame_no: (r.height, r.width, r.error) for r in frames.crop_square(shaped).collect()}
    assert got[0] == (720, 720, None)
    assert got[1] == (512, 437, None)
    assert got[2][:2] == (None, None) and got[2][2] == "empty_crop"
    assert got[4] == (None, None, "frame could not be read")


def test_corner_crop_shapes(shaped):
    got = {r.frame_no: (r.height, r.width) for r in frames.crop_corner(shaped).collect()}
    assert got[0] == (512, 512)
    assert got[3] == (480, 512)
    assert got[2] == (100, 75)


def test_corner_crop_pixels(spark):
    frame = _frame(1, 1, 0, 600, 700)
    df = spark.createDataFrame([frame], schemas.FRAMES)
    r = frames.crop_corner(df).first()
    src = np.frombuffer(frame[4]["data"], np.uint8).reshape(600, 700, 3)
    assert bytes(r.data) == np.ascontiguousarray(src[88:600, 0:512]).tobytes()


@pytest.mark.parametrize("failed,sizes", [(None, [15, 15, 2]), (3, [14, 15, 2])])
def test_slots(spark, failed, sizes):
    rows = [_frame(7, 3, i, 8, 8, error="frame could not be read" if i == failed else None) for i in range(32)]
    df = spark.createDataFrame(rows, schemas.FRAMES)
    got = frames.batch_frames(df).orderBy("batch_no").collect()
    assert [r.n_ok for r in got] == sizes
    assert got[0].timestamp == T0_NAIVE + timedelta(seconds=14)
    assert [r.n_failed for r in got] == [0 if failed is None else 1, 0, 0]


def test_person_counts_and_volume(spark):
    def det(*classes):
        return [{"class_id": c, "confidence": 0.5, "x1": 0.0, "y1": 0.0, "x2": 1.0, "y2": 1.0} for c in classes]
    rows = [
        (1, 1, 0, T0, det(0, 56, 0), None),
        (1, 1, 1, T0, det(56), None),
        (1, 1, 2, T0, det(), None),
        (1, 1, 3, T0, None, "inference failed"),
        (1, 1, 3, T0, None, "inference failed"),   # a repeated row counts once
        (1, 1, 16, T0, det(), None),
        (1, 1, 20, T0 + timedelta(seconds=9), None, "inference failed"),
    ]
    df = spark.createDataFrame(rows, schemas.FRAME_DETECTIONS)
    persons = {r.frame_no: r.persons for r in occupancy.count_persons(df).collect()}
    assert persons == {0: 2, 1: 0, 2: 0, 3: None, 16: 0, 20: None}
    volumes = {r.batch_no: (r.n_frames, r.volume, r.timestamp) for r in occupancy.detections_to_volumes(df).collect()}
    assert volumes == {0: (3, 2, T0_NAIVE), 1: (1, 0, T0_NAIVE + timedelta(seconds=9))}


def test_message_objects_and_frames_lists(spark):
    from fleetcount.operators import messages

    values = ['\n\t{"bus_id": 1, "route": 2, "frames": [], "timestamp": "2026-03-02T10:00:00"}',
              '{"bus_id": 1, "route": 2, "frames": ["a", null]}', '{"bus_id": 1, "route": 2, "frames": [null]}', "[1]"]
    rows = spark.createDataFrame([(b"k", v.encode(), "t", 0, i, None) for i, v in enumerate(values)],
                                 "key binary, value binary, topic string, partition int, offset long, timestamp timestamp")
    got = {r.offset: r.reason for r in messages.parse_camera_messages(rows).collect()}
    assert got == {0: None, 1: "bad_frames", 2: "bad_frames", 3: "not_an_object"}


def test_literals_and_sizes():
    import pytest

    from fleetcount.functions import codecs

    with pytest.raises(codecs.FrameError):
        codecs.literal_to_bytes("b'ab' b'cd'")
    assert codecs.literal_to_bytes(repr(b"a'\\\"\n\x00")) == b"a'\\\"\n\x00"
    packed = codecs.xz_compress(bytes(70 << 20))
    assert codecs.xz_size(packed) == 70 << 20
    with pytest.raises(codecs.FrameError):
        codecs.xz_size(packed[:-20])
