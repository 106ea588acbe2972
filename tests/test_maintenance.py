"""Table maintenance and message parsing against row-by-row Python statements of the rules."""

import random
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from fleetcount import schemas
from fleetcount.operators import maintenance, messages
from fleetcount.plans import ingest, topics
from fleetcount.sources.tables import read_table
from tests import bruteforce as bf


def _utc(ts):
    return ts if ts.tzinfo else ts.replace(tzinfo=timezone.utc)


@pytest.mark.parametrize("folder_name", ["sf001", "odd"])
def test_validate_readings(spark, request, folder_name):
    folder = request.getfixturevalue(folder_name)
    got = {r.request_id: (r.bus_id, r.route, r.passengers, r.reason)
           for r in ingest.validate_readings(spark, folder).collect()}
    assert got == bf.validate(bf.table(folder, "submissions"))


def test_form_values(spark):
    texts = ["12", "12.0", "-1", " 012 ", "１２", "12.", "12.00 ", "12.5", "1e3", "abc", "", None, "2147483648",
             "-2147483648", "+7", "1_000", "٣"]
    df = spark.createDataFrame([(i, t, "1", "1") for i, t in enumerate(texts)], "request_id long, bus_id string, route string, passengers string")
    got = [r.bus_id for r in maintenance.validate_readings(df).orderBy("request_id").collect()]
    assert got == [bf.form_int(t) for t in texts]
    assert got[:7] == [12, 12, -1, 12, 12, 12, 12]


@pytest.mark.parametrize("folder_name", ["sf001", "odd"])
def test_ingest_submissions(spark, request, folder_name, scratch):
    folder = request.getfixturevalue(folder_name)
    readings = bf.table(folder, "readings")
    after = ingest.ingest_submissions(spark, folder, table_root=f"{scratch}/t").collect()
    expected_new = bf.ingest(readings, bf.table(folder, "submissions"))
    old_ids = {r["id"] for r in readings}
    new = [r for r in after if r.id not in old_ids]
    assert sorted((r.bus_id, r.route, r.passengers, _utc(r.timestamp)) for r in new) == sorted(
        (b, r, p, _utc(t)) for _, b, r, p, t in expected_new)
    assert len({r.id for r in after}) == len(after)
    assert min(r.id for r in new) > max(old_ids)
    assert len(after) == len(readings) + len(expected_new)
    # A second run on the same input adds nothing.
    again = ingest.ingest_submissions(spark, folder, table_root=f"{scratch}/t").count()
    assert again == len(after)


@pytest.mark.parametrize("folder_name", ["sf001", "odd"])
def test_apply_reading_changes(spark, request, folder_name, scratch):
    folder = request.getfixturevalue(folder_name)
    got = {r.id: (r.bus_id, r.route, r.passengers, _utc(r.timestamp))
           for r in ingest.apply_reading_changes(spark, folder, table_root=f"{scratch}/t").collect()}
    expected = bf.apply_changes(bf.table(folder, "readings"), bf.table(folder, "reading_changes"))
    assert got == {i: (r["bus_id"], r["route"], r["passengers"], _utc(r["timestamp"])) for i, r in expected.items()}


def test_changes_edge_cases(spark):
    t = datetime(2025, 2, 15, 8, 30, tzinfo=timezone.utc)
    readings = spark.createDataFrame([(2, 777, 101, 20, t), (3, 778, 102, 30, t), (4, 778, 102, 0, t.replace(second=1))], schemas.READINGS)
    changes = spark.createDataFrame([
        (1, t, "PATCH", 3, 777, None, None),   # clashes with id 2
        (2, t.replace(second=5), "PUT", 99, 1, 1, 1),  # unknown id
        (3, t.replace(second=6), "DELETE", 2, None, None, None),
        (4, t.replace(second=7), "PATCH", 3, 777, None, None),  # now free
        (5, t.replace(second=8), "PUT", 4, 5, None, 6),  # incomplete PUT
        (6, t.replace(second=9), "PATCH", 2, None, 9, None),  # deleted already
    ], schemas.READING_CHANGES)
    after, outcomes = maintenance.apply_reading_changes(readings, changes)
    assert sorted(tuple(r) for r in after.select("id", "bus_id", "route").collect()) == [(3, 777, 102), (4, 778, 102)]
    reasons = {r.change_id: r.reason for r in outcomes.collect()}
    assert reasons == {1: "key_clash", 2: "not_found", 3: None, 4: None, 5: "incomplete_put", 6: "not_found"}


def test_a_busy_timestamp_is_replayed_in_parts(spark):
    """Splitting a timestamp into conflict groups gives what replaying it one by one gives."""
    t, draw = datetime(2025, 2, 15, 8, 30, tzinfo=timezone.utc), random.Random(2)
    readings = spark.createDataFrame([(i, 10 * i, 1, i % 50, t) for i in range(1, 301)], schemas.READINGS)
    queue = []
    for n in range(900):
        target = draw.randint(1, 305)
        near = 10 * min(300, max(1, target + draw.choice([-1, 0, 1]))) if draw.random() < 0.4 else 10 * target + draw.randint(1, 3)
        method = draw.choice(["PUT", "PATCH", "PATCH", "DELETE"])
        fields = (None, None, None) if method == "DELETE" else (near if draw.random() < 0.8 else None, 7, n % 60)
        queue.append((n, t.replace(minute=n % 60), method, target, *fields))
    changes = spark.createDataFrame(queue, schemas.READING_CHANGES)
    whole, parts = (maintenance.change_effects(readings, changes, busy) for busy in (10**6, 10))
    for one, other in zip(whole, parts):
        assert sorted(map(str, one.collect())) == sorted(map(str, other.collect()))
    links = readings.select("timestamp", "id", "bus_id").unionByName(changes.select(F.lit(t).alias("timestamp"), "id", "bus_id"))
    groups = maintenance.conflict_groups(links).groupBy("conflict").count().collect()
    assert 10 < len(groups) < 300 and max(g["count"] for g in groups) > 3


@pytest.mark.parametrize("folder_name", ["sf001", "odd"])
def test_volumes_to_readings(spark, request, folder_name, scratch):
    folder = request.getfixturevalue(folder_name)
    readings = bf.table(folder, "readings")
    after = ingest.volumes_to_readings(spark, folder, table_root=f"{scratch}/t").collect()
    expected = bf.load_volumes(readings, bf.table(folder, "volume_records"))
    old_ids = {r["id"] for r in readings}
    new = [r for r in after if r.id not in old_ids]
    assert sorted((r.bus_id, r.route, r.passengers, _utc(r.timestamp)) for r in new) == sorted(
        (b, r, p, _utc(t)) for b, r, p, t in expected)
    assert len({r.id for r in after}) == len(after) == len(readings) + len(expected)


@pytest.mark.parametrize("folder_name", ["sf001", "odd"])
def test_parse_messages(spark, request, folder_name):
    folder = request.getfixturevalue(folder_name)
    got = {(r.partition, r.offset): (r.bus_id, r.route, r.n_frames, r.timestamp and _utc(r.timestamp), tuple(r.frames))
           for r in topics.parse_messages(spark, folder).collect()}
    expected = {}
    for rec in bf.distinct_records(bf.table(folder, "camera_records")):
        m = bf.parse_camera(rec)
        if m is not None:
            expected[(rec["partition"], rec["offset"])] = (m["bus_id"], m["route"], len(m["frames"]), m["timestamp"], tuple(m["frames"]))
    assert got == expected


def test_message_shapes(spark):
    # Made-up message values for the test, covering both shapes and the broken kinds.
    values = [
        b'{"timestamp": "2025-02-15T08:00:15.000000+00:00", "frames": ["b\'x\'"], "bus_id": 777, "route": 101}',
        b'{"timestamp": "2025-02-15T08:00:15.000000+00:00", "frame": "b\'x\'", "bus_id": "777", "route_id": 101}',
        b'{"frames": [], "bus_id": 1, "route": 2}',
        b'{oops', b'[1, 2, 3]', b'null', b'', b'\xff\xfe', b'{}',
        b'{"frames": ["a"], "bus_id": "123456789012345678901234567890123456789", "route": 1}',
        b'{"frames": ["a"], "bus_id": 1, "route": null, "route_id": 3}',
        b'{"frames": ["a"], "bus_id": 1.5, "route": 1}',
    ]
    rows = [(None, v, "camera-frames", 0, i, datetime(2025, 1, 1, tzinfo=timezone.utc)) for i, v in enumerate(values)]
    parsed = messages.parse_camera_messages(spark.createDataFrame(rows, schemas.RECORDS))
    got = {r.offset: r.reason for r in parsed.collect()}
    assert [got[i] for i in range(3)] == [None, None, None]
    assert all(got[i] is not None for i in range(3, len(values)))
    docs = {r.offset: r.reason for r in messages.to_documents(spark.createDataFrame(rows, schemas.RECORDS)).collect()}
    assert docs[8] is None and docs[4] == "not_an_object" and docs[3] == "not_json" and docs[7] == "not_utf8"


@pytest.mark.parametrize("folder_name", ["sf001", "odd"])
def test_archive_and_repeats(spark, request, folder_name, scratch):
    import json
    folder = request.getfixturevalue(folder_name)
    topics.archive_documents(spark, folder, "camera_records", scratch)
    both = topics.archive_documents(spark, folder, "volume_records", scratch)  # appended to the same table
    docs = {r.doc_id: json.loads(r.doc) for r in both.collect()}
    expected = {}
    recs = bf.distinct_records(bf.table(folder, "camera_records") + bf.table(folder, "volume_records"))
    for rec in recs:
        doc = bf._object(rec["value"])
        if doc is not None:
            expected[f'{rec["topic"]}/{rec["partition"]}/{rec["offset"]}'] = {k: v for k, v in doc.items() if k not in ("frames", "frame")}
    assert docs == expected
    groups = {}
    for rec in recs:
        groups.setdefault((rec["topic"], rec["value"]), []).append(rec)
    want = {k: (len(v), min((r["timestamp"], r["partition"], r["offset"]) for r in v)[1:]) for k, v in groups.items() if len(v) >= 2}
    got = {(r.topic, bytes(r.value)): (r.copies, (r.first_partition, r.first_offset)) for r in topics.repeated_messages(spark, folder).collect()}
    assert got == want


def test_lag_quantiles_rank_bound(spark, sf001):
    import math
    rows = topics.transport_lag_quantiles(spark, sf001).collect()
    lags = {}
    for rec in bf.distinct_records(bf.table(sf001, "camera_records") + bf.table(sf001, "volume_records")):
        doc = bf._object(rec["value"])
        when = bf._iso(doc.get("timestamp")) if doc else None
        if when is not None:
            lag = (rec["timestamp"] - when).total_seconds()
            lags.setdefault((rec["topic"], rec["partition"]), []).append(lag)
    assert {(r.topic, r.partition) for r in rows} == set(lags)
    for r in rows:
        xs = sorted(lags[(r.topic, r.partition)])
        n = len(xs)
        assert r.n_messages == n and math.isclose(r.lag_max, xs[-1], abs_tol=1e-6)
        for q, got in ((0.5, r.lag_p50), (0.95, r.lag_p95), (0.99, r.lag_p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(xs) if math.isclose(x, got, abs_tol=1e-6)]
            assert any(abs(k - target) <= 0.01 * n + 1e-9 for k in ranks), (q, got, target)


def test_delete_and_submissions(spark, sf001):
    from fleetcount.sources.tables import read_readings
    readings = read_readings(spark, sf001)
    ids = spark.createDataFrame([(1,), (2,), (10**12,)], "id long")
    assert maintenance.delete_readings(readings, ids).count() == readings.count() - 2
    counted = spark.createDataFrame(
        [(1, 2, 3, datetime(2026, 3, 2, tzinfo=timezone.utc), None), (1, 2, None, None, "frame_0:truncated_xz")],
        "bus_id int, route int, volume int, timestamp timestamp, error string")
    subs = maintenance.to_submissions(counted).collect()
    assert [(r.bus_id, r.route, r.passengers) for r in subs] == [("1", "2", "3")]


@pytest.mark.parametrize("folder_name", ["sf001", "odd"])
def test_read_messages_and_sizes(spark, request, folder_name):
    folder = request.getfixturevalue(folder_name)
    recs = bf.distinct_records(bf.table(folder, "camera_records") + bf.table(folder, "volume_records"))
    got = {r.message_id: (r.topic, r.partition, r.offset, r.value)
           for name in ("camera_records", "volume_records") for r in topics.read_messages(spark, folder, name).collect()}
    assert got == {f'{r["topic"]}/{r["partition"]}/{r["offset"]}': (r["topic"], r["partition"], r["offset"],
                                                                      r["value"].decode("utf-8", "replace")) for r in recs}
    camera = bf.distinct_records(bf.table(folder, "camera_records"))
    valid = {(r["partition"], r["offset"]): (r, bf.parse_camera(r)) for r in camera if bf.parse_camera(r) is not None}
    sizes = {(r.partition, r.offset): (r.n_frames, r.size_mb, r.avg_frame_mb) for r in topics.message_size_stats(spark, folder).collect()}
    want = {}
    for key, (rec, m) in valid.items():
        mb = len(rec["value"]) / 1048576
        want[key] = (len(m["frames"]), mb, mb / len(m["frames"]) if m["frames"] else None)
    assert sizes.keys() == want.keys()
    for key, (n, mb, avg) in want.items():
        assert sizes[key][0] == n and abs(sizes[key][1] - mb) < 1e-12
        assert (avg is None and sizes[key][2] is None) or abs(sizes[key][2] - avg) < 1e-12
    first = topics.first_messages(spark, folder, n=3).collect()
    order = sorted(valid.values(), key=lambda rm: (rm[0]["timestamp"], rm[0]["partition"], rm[0]["offset"]))[:3]
    assert [(r.partition, r.offset) for r in first] == [(rec["partition"], rec["offset"]) for rec, _ in order]
    assert topics.first_messages(spark, folder, n=0).count() == 0


def test_enforce_unique_matches_rule(spark, sf001):
    admitted = {r.request_id for r in ingest.enforce_unique(spark, sf001).collect()}
    expected = {rid for rid, *_ in bf.ingest(bf.table(sf001, "readings"), bf.table(sf001, "submissions"))}
    assert admitted == expected
