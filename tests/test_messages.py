"""Which messages count as valid. All message texts here are made up for the tests."""

import pytest
from pyspark.sql import functions as F

from fleetcount import schemas
from fleetcount.operators import messages

TIME = '"timestamp": "2026-03-02T08:00:00.000000+00:00"'


def records(spark, values):
    """Transport records with these values, given as text or as a column."""
    if isinstance(values, list):
        rows = [(None, v if isinstance(v, (bytes, type(None))) else v.encode(), "t", 0, i, None) for i, v in enumerate(values)]
        return spark.createDataFrame(rows, schemas.RECORDS)
    return spark.range(1).select(
        F.lit(None).cast("binary").alias("key"), values.cast("binary").alias("value"), F.lit("t").alias("topic"),
        F.lit(0).alias("partition"), F.col("id").alias("offset"), F.lit(None).cast("timestamp").alias("timestamp"))


def test_one_whole_json_object_is_valid(spark):
    good = [
        f'{{{TIME}, "frames": ["a"], "bus_id": 1, "route": 2}}',
        f' \n{{{TIME}, "frames": ["a"], "bus_id": 1, "route": 2, "x": 1, "x": [2]}} \t',  # a repeated key to ignore
        f'{{{TIME}, "frames": ["a"], "bus_id": 9, "route": 2, "bus_id": 1}}',  # the last value counts
    ]
    bad = {
        good[0] + " x": "not_json", good[0] + "}": "not_json", good[0] + good[0]: "not_json", good[0] + ', "x": 1': "not_json", good[0] + ",1": "not_json", good[0] + ",1]}": "not_json",
        good[0][:-1]: "not_json", "": "not_json", "[1, 2]": "not_an_object", "null": "not_an_object", '"{}"': "not_an_object",
    }
    found = {r.offset: r for r in messages.parse_camera_messages(records(spark, good + list(bad))).collect()}
    assert [(found[i].reason, found[i].bus_id, found[i].route, found[i].frames) for i in range(3)] == [(None, 1, 2, ["a"])] * 3
    assert [found[3 + i].reason for i in range(len(bad))] == list(bad.values())
    volumes = [g.replace('"frames": ["a"]', '"volume": 5') for g in good]
    assert [r.reason for r in messages.parse_volume_messages(records(spark, volumes)).collect()] == [None] * 3
    assert [r.reason for r in messages.to_documents(records(spark, good)).collect()] == [None] * 3
    raw = records(spark, [b"\xff{}", None])
    assert sorted(r.reason for r in messages.parse_camera_messages(raw).collect()) == ["no_value", "not_utf8"]


@pytest.mark.parametrize("frames", ['"frames": ["a", "b", "%s"]', '"frame": "%s"'])
def test_very_large_messages_are_valid(spark, scratch, frames):
    head, tail = frames.split("%s")
    start, end = F.lit("{" + TIME + ', "bus_id": "1", "volume": 3, ' + head), F.lit(tail + ', "route_id": 2, "x": 1, "x": 2}')
    many = F.repeat(F.lit("payload " * 128), 80 * 1024) if "frames" in frames else F.repeat(F.lit("payload " * 128), 60 * 1024)
    filler = F.lit(', "more": "') if "frames" not in frames else F.lit('", "')
    text = F.concat(start, many, filler if "frames" in frames else F.concat(F.lit('"'), filler), F.repeat(F.lit("y" * 1024), 75 * 1024), end)
    records(spark, text).write.parquet(f"{scratch}/large")
    rows = spark.read.parquet(f"{scratch}/large")
    camera = messages.parse_camera_messages(rows, dedupe=False).select(
        "reason", "bus_id", "route", "n_frames", F.octet_length("value").alias("size"), F.octet_length(F.element_at("frames", -1)).alias("last"))
    found = camera.first()
    assert found.size > 130 << 20 and (found.reason, found.bus_id, found.route) == (None, 1, 2)
    assert found.n_frames == (4 if "frames" in frames else 1) and found.last > 50 << 20
    assert messages.parse_volume_messages(rows, dedupe=False).select("reason", "volume").first() == (None, 3)
