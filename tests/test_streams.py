"""Streams equal their batch jobs: input split into several files (one micro-batch each),
shuffled so readings and frames arrive out of order, with a stop and restart midway."""

import os
import shutil
from datetime import datetime, timedelta, timezone

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from fleetcount import schemas
from fleetcount.operators import messages
from fleetcount.plans import camera, ingest, reports, streams, topics
from fleetcount.streaming.batching import FeedBatches
from fleetcount.streaming.bulletin import late_messages
from tests.compare import assert_same_rows, spark_rows


def split_table(src_folder, dst_folder, name, parts, shuffle=True, sort_by=None):
    """Write ``name`` as ``parts`` files; returns the file paths in arrival order."""
    table = pq.read_table(os.path.join(src_folder, f"{name}.parquet"))
    if sort_by:
        table = table.sort_by([(c, "ascending") for c in sort_by])
    elif shuffle:
        import numpy as np
        table = table.take(pa.array(np.random.default_rng(7).permutation(table.num_rows)))
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(dst_folder, f"{name}-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    return paths


def staged(src, scratch, names, parts=4, sort_by=None):
    """A staging folder holding the first half of each table's files, and the rest in reserve."""
    live, reserve = os.path.join(scratch, "live"), os.path.join(scratch, "reserve")
    os.makedirs(live)
    os.makedirs(reserve)
    pending, first = [], []
    for name in names:
        for i, path in enumerate(split_table(src, reserve, name, parts, sort_by=sort_by.get(name) if sort_by else None)):
            (first if i < parts // 2 else pending).append(path)
    _copy_in_order(first, live)
    for name in ("readings",):
        if name not in names:
            shutil.copy(os.path.join(src, f"{name}.parquet"), os.path.join(live, f"{name}.parquet"))
    return live, pending


_CLOCK = [0.0]


def _copy_in_order(paths, folder):
    """Copy files so that their modification times follow the order of all copies made so
    far (a file stream takes new files oldest first)."""
    import time
    for path in paths:
        _CLOCK[0] = max(_CLOCK[0] + 1.0, time.time())
        target = shutil.copy(path, folder)
        os.utime(target, (_CLOCK[0], _CLOCK[0]))


def release(live, pending):
    _copy_in_order(pending, live)


METRICS = [
    (streams.stream_route_averages, reports.avg_passengers_per_route),
    (streams.stream_bus_averages, reports.avg_passengers_per_bus),
    (streams.stream_peak_hour, reports.peak_hour),
    (streams.stream_daily_totals, reports.daily_total_passengers),
    (streams.stream_ridership_totals, reports.ridership_totals),
    (streams.stream_top_routes, reports.top_routes),
]


@pytest.mark.parametrize("stream_job,batch_job", METRICS, ids=[m[0].__name__ for m in METRICS])
def test_metrics_restart(spark, sf001, scratch, stream_job, batch_job):
    live, pending = staged(sf001, scratch, ["readings"])
    work = os.path.join(scratch, "work")
    stream_job(spark, live, work_root=work, max_files=1)
    release(live, pending)
    got = stream_job(spark, live, work_root=work, max_files=1)
    want = batch_job(spark, sf001)
    assert_same_rows(spark_rows(got), spark_rows(want, got.columns))


def test_detection_volumes_restart(spark, odd, scratch):
    live, pending = staged(odd, scratch, ["frame_detections"])
    work = os.path.join(scratch, "work")
    streams.stream_detection_volumes(spark, live, work_root=work, max_files=1)
    release(live, pending)
    got = streams.stream_detection_volumes(spark, live, work_root=work, max_files=1)
    assert_same_rows(spark_rows(got), spark_rows(camera.detections_to_volumes(spark, odd), got.columns))


def test_volumes_and_archive_restart(spark, sf001, scratch):
    live, pending = staged(sf001, scratch, ["camera_records", "volume_records"])
    work = os.path.join(scratch, "work")
    streams.stream_volumes(spark, live, work_root=f"{work}/v", max_files=1)
    streams.stream_archive(spark, live, work_root=f"{work}/a", max_files=1)
    release(live, pending)
    vols = streams.stream_volumes(spark, live, work_root=f"{work}/v", max_files=1)
    counted = camera.count_passengers(spark, sf001)
    want = counted.where("error IS NULL").select("partition", "offset", "timestamp", "bus_id", "route", "volume")
    assert_same_rows(spark_rows(vols.select(*want.columns)), spark_rows(want))
    for r in vols.collect():
        assert '"frames"' not in r.value and r.value.endswith(f'"volume": {r.volume}}}')
    docs = streams.stream_archive(spark, live, work_root=f"{work}/a", max_files=1)
    batch_docs = topics.archive_documents(spark, sf001, table_root=f"{work}/docs")
    assert docs.count() == batch_docs.count()


def _readings_key_set(df):
    return sorted((r.bus_id, r.route, r.passengers, r.timestamp) for r in df.collect())


def test_ingest_stream_equals_batch(spark, sf001, scratch):
    live, pending = staged(sf001, scratch, ["submissions"], sort_by={"submissions": ["request_id"]})
    work = os.path.join(scratch, "work")
    streams.stream_ingest_submissions(spark, live, work_root=work, max_files=1)
    release(live, pending)
    got = streams.stream_ingest_submissions(spark, live, work_root=work, max_files=1)
    want = ingest.ingest_submissions(spark, sf001, table_root=os.path.join(scratch, "batch"))
    assert _readings_key_set(got) == _readings_key_set(want)
    assert got.select("id").distinct().count() == got.count()


def test_volume_readings_stream(spark, sf001, scratch):
    live, pending = staged(sf001, scratch, ["volume_records"], sort_by={"volume_records": ["timestamp", "partition", "offset"]})
    work = os.path.join(scratch, "work")
    streams.stream_volumes_to_readings(spark, live, work_root=work, max_files=1)
    release(live, pending)
    got = streams.stream_volumes_to_readings(spark, live, work_root=work, max_files=1)
    want = ingest.volumes_to_readings(spark, sf001, table_root=os.path.join(scratch, "batch"))
    assert got.count() == want.count() and got.select("id").distinct().count() == got.count()
    assert got.select("bus_id", "timestamp").distinct().count() == got.count()


def test_readings_stream_replay_adds_nothing(spark, sf001, scratch):
    from tests import bruteforce as bf
    live, pending = staged(sf001, scratch, ["camera_records"])
    table = os.path.join(scratch, "table")
    streams.stream_readings(spark, live, work_root=os.path.join(scratch, "run1"), max_files=1, table_root=table)
    release(live, pending)
    first = streams.stream_readings(spark, live, work_root=os.path.join(scratch, "run1"), max_files=1, table_root=table)
    n = first.count()
    assert first.select("bus_id", "timestamp").distinct().count() == n == first.select("id").distinct().count()
    counted = [r for r in camera.count_passengers(spark, sf001).collect() if r.error is None and r.timestamp is not None]
    assert n - len(bf.table(sf001, "readings")) <= len(counted)
    # Replaying every record from the start (a fresh checkpoint, same table) adds no rows.
    again = streams.stream_readings(spark, live, work_root=os.path.join(scratch, "run2"), max_files=2, table_root=table)
    assert again.count() == n


def test_stream_batches_equals_batch(spark, sf001, scratch):
    live, pending = staged(sf001, scratch, ["camera_frames"], sort_by={"camera_frames": ["frame_no", "bus_id", "route"]})
    release(live, pending)
    got = streams.stream_batches(spark, live, work_root=os.path.join(scratch, "work"), max_files=1, idle_timeout_seconds=1.0)
    want = camera.frames_to_batch_messages(spark, sf001)
    assert_same_rows(spark_rows(got), spark_rows(want, got.columns))


def test_two_streams_load_one_table(spark, sf001, scratch):
    """Each has its own checkpoint, whose micro-batches both start at 0."""
    cached = len(spark.sparkContext._jsc.getPersistentRDDs())
    halves = []
    for i, path in enumerate(split_table(sf001, scratch, "camera_records", 2)):
        folder = os.path.join(scratch, f"half{i}")
        os.makedirs(os.path.join(folder, "camera_records.parquet"))  # a table may be a folder of part files
        shutil.copy(path, os.path.join(folder, "camera_records.parquet", "part-0.parquet"))
        shutil.copy(os.path.join(sf001, "readings.parquet"), folder)
        halves.append(folder)
    table, counts = os.path.join(scratch, "table"), []
    for i, folder in enumerate(halves):
        got = streams.stream_readings(spark, folder, work_root=os.path.join(scratch, f"run{i}"), table_root=table)
        counts.append(got.count())
    assert counts[1] > counts[0] and got.select("bus_id", "timestamp").distinct().count() == counts[1]
    whole = streams.stream_readings(spark, sf001, work_root=os.path.join(scratch, "whole"))
    assert whole.count() == counts[1]
    assert len(spark.sparkContext._jsc.getPersistentRDDs()) <= cached


def test_a_feed_is_batched_slot_by_slot():
    rows = pd.DataFrame({"no": range(52), "us": range(0, 520, 10), "frame": [f"f{i}" for i in range(52)]})
    rows.loc[[3, 20], "frame"] = None  # unreadable frames keep their slots
    feed, out = FeedBatches(15), []
    for part in (rows[:37].sample(frac=1, random_state=1).sort_values("no", key=lambda n: n // 8), rows[37:]):
        for slot in part.itertuples(index=False):
            out += feed.add(*slot)
            assert len(feed.slots()) < 30  # full batches aren't held
        out += feed.close(idle=False)
        feed = FeedBatches(15, feed.last, feed.slots())  # as kept between micro-batches
    assert [m[0] for m in out] == [0, 1, 2] and not any(m[-1] for m in out)
    out += feed.close(idle=True)
    assert [n for m in out for n in m[2]] == [n for n in range(52) if n not in (3, 20)]
    assert [m[1] for m in out] == [140, 290, 440, 510]
    assert feed.close(idle=True) == [] and feed.add(51, 510, "again") == [(3, 510, [51], ["again"], True)]


def test_slow_micro_batches_close_nothing_early(spark, tiny, scratch, monkeypatch):
    """Frames that arrived together are processed minutes apart, as seen by the idle timeout."""
    live = os.path.join(scratch, "live")
    os.makedirs(live)
    arrived = 1_750_000_000
    for path in split_table(tiny, scratch, "camera_frames", 3, sort_by=["frame_no", "bus_id", "route"]):
        os.utime(shutil.copy(path, live), (arrived, arrived))
    work = os.path.join(scratch, "work")
    got = streams.stream_batches(spark, live, work_root=work, max_files=1, idle_timeout_seconds=0.001)
    assert_same_rows(spark_rows(got), spark_rows(camera.frames_to_batch_messages(spark, tiny), got.columns))
    assert spark.read.parquet(os.path.join(work, "messages")).where("late").isEmpty()


def hourly(parsed, grace="10min"):
    """The bulletin of all messages at once, in pandas."""
    parsed = parsed.assign(hour=parsed["timestamp"].dt.floor("h"))
    late = parsed["record_time"] > parsed["hour"] + pd.Timedelta("1h") + pd.Timedelta(grace)
    first = parsed[~late].sort_values(["record_time", "partition", "offset"]).drop_duplicates(["bus_id", "timestamp"])
    rows = first.groupby(["hour", "route"]).agg(n=("volume", "size"), buses=("bus_id", "nunique"), mean=("volume", "mean"), top=("volume", "max"))
    return [tuple(r) for r in rows.reset_index().itertuples(index=False)], int(late.sum())


def test_hourly_bulletin_over_micro_batches_and_a_restart(spark, tiny, scratch):
    live, pending = staged(tiny, scratch, ["volume_records"], sort_by={"volume_records": ["timestamp", "partition", "offset"]})
    work = os.path.join(scratch, "work")
    early = streams.stream_hourly_bulletin(spark, live, work, max_files=1, shards=2, input_ends=False).collect()
    release(live, pending)
    got = [tuple(r) for r in streams.stream_hourly_bulletin(spark, live, work, max_files=1, shards=2).collect()]
    parsed = messages.parse_volume_messages(spark.read.parquet(os.path.join(tiny, "volume_records.parquet"))).where("reason is null").toPandas()
    want, n_late = hourly(parsed)
    assert early and set(map(tuple, early)) < set(got)  # published hours stay as they were
    assert sorted(got) == sorted(want)
    assert late_messages(spark, work).count() == n_late > 0
    assert not spark.read.parquet(os.path.join(work, "rejects")).isEmpty()
    # nothing is kept for published hours
    state = spark.read.format("statestore").option("stateVarName", "held").load(os.path.join(work, "checkpoint"))
    assert state.isEmpty()


def test_open_hours_are_kept_in_few_pieces(spark, scratch):
    """Python reads each entry of state with its schema, so an entry holds many messages."""
    at = lambda seconds: datetime(2026, 3, 2, 8, tzinfo=timezone.utc) + timedelta(seconds=seconds)

    def record(offset, seconds, bus_id, volume, delay=1):
        text = f'{{"timestamp": "{at(seconds).isoformat()}", "bus_id": {bus_id}, "route": {bus_id % 2}, "volume": {volume}}}'
        return {"topic": "volumes", "partition": 0, "offset": offset, "timestamp": at(seconds + delay), "value": text.encode()}

    rows = [record(i, 10 * i, i % 5, i % 50) for i in range(300)]
    rows += [record(300, 10, 1, 49, delay=3000), rows[7]]  # a repeated reading with another volume, a repeated record
    live, work = os.path.join(scratch, "live"), os.path.join(scratch, "work")
    spark.createDataFrame(rows, schemas.RECORDS).write.parquet(os.path.join(live, "volume_records.parquet"))
    assert streams.stream_hourly_bulletin(spark, live, work, input_ends=False).isEmpty()
    state = spark.read.format("statestore").option("stateVarName", "held").load(os.path.join(work, "checkpoint"))
    assert 0 < state.count() < 10
    got = sorted(map(tuple, streams.stream_hourly_bulletin(spark, live, work).drop("hour_start").collect()))
    volumes = [[i % 50 for i in range(300) if i % 5 % 2 == route] for route in (0, 1)]
    assert got == [(route, len(v), 3 - route, pytest.approx(sum(v) / len(v)), max(v)) for route, v in enumerate(volumes)]
