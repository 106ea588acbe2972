"""Loads at positions, boardings and distinct passengers against plain versions."""

from itertools import permutations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from fleetcount.functions import codecs
from fleetcount.functions.detectors import MarkerDetector
from fleetcount.operators import planning_sql, tracking
from fleetcount.plans import ingest, reports
from fleetcount.sources.tables import read_readings, read_table
from tests.compare import assert_same_rows, duck_rows, spark_rows


@pytest.mark.parametrize("folder_name", ["sf001", "odd"])
def test_boardings(spark, request, folder_name):
    folder = request.getfixturevalue(folder_name)
    df = reports.estimate_boardings(spark, folder)
    assert_same_rows(spark_rows(df), duck_rows(folder, planning_sql.ESTIMATE_BOARDINGS, df.columns))


def test_load_at_irregular_positions(spark, tiny):
    readings = read_readings(spark, tiny)
    rows = readings.toPandas().sort_values(["timestamp", "id"])
    draw = np.random.default_rng(4)
    picked = rows.sample(2000, random_state=1, replace=True)
    times = picked["timestamp"].to_numpy() + draw.choice([0, 1, 300, 900, 901, 90_000, -1], 2000) * np.timedelta64(1, "s")
    asked = pd.DataFrame({"bus_id": picked["bus_id"].to_numpy(), "located_at": times, "passengers_before": 1}).astype({"located_at": rows["timestamp"].dtype})
    got = tracking.load_at_positions(spark.createDataFrame(asked), readings).toPandas()
    want = pd.merge_asof(asked.sort_values("located_at"), rows.assign(counted_at=rows["timestamp"]), left_on="located_at", right_on="timestamp",
                         by="bus_id", tolerance=pd.Timedelta("15min"))
    columns = ["bus_id", "located_at", "route", "passengers", "counted_at"]
    texts = lambda table: sorted(table[columns].astype({"route": float, "passengers": float}).astype(str).agg("|".join, axis=1))
    assert texts(got) == texts(want) and got["route"].isna().any() and got["route"].notna().any()


def most_pairs(linked):
    """Every way to pair the boxes, one by one."""
    small = linked if linked.shape[0] <= linked.shape[1] else linked.T
    return max(sum(small[i, j] for i, j in enumerate(order)) for order in permutations(range(small.shape[1]), small.shape[0]))


def test_distinct_passengers(spark):
    draw, frames, rows = np.random.default_rng(6), {}, []
    for no in [n for n in range(60) if n % 7]:
        corner = draw.integers(0, 12, (draw.integers(0, 5), 2)).astype(float)
        boxes = np.hstack([corner, corner + draw.integers(4, 9, corner.shape)])
        frames[no] = boxes
        people = [(0, 0.9, *map(float, b)) for b in boxes]
        rows.append((1, 2, no, people + [(5, 0.9, 0.0, 0.0, 9.0, 9.0)] + ([(0, 0.9, 3.0, None, 4.0, 4.0)] if no % 9 == 0 else [])))
    rows += [(1, 2, 7, None), rows[3]]
    table = spark.createDataFrame(rows, "bus_id int, route int, frame_no long, detections array<struct<class_id int, confidence float, x1 float, y1 float, x2 float, y2 float>>")
    known, order = 0, sorted(frames)
    for a, b in zip(order, order[1:]):
        linked = np.zeros((len(frames[a]), len(frames[b])), int)
        for i, p in enumerate(frames[a]):
            for j, q in enumerate(frames[b]):
                w, h = min(p[2], q[2]) - max(p[0], q[0]), min(p[3], q[3]) - max(p[1], q[1])
                common = w * h if w > 0 and h > 0 else 0.0
                area = (p[2] - p[0]) * (p[3] - p[1]) + (q[2] - q[0]) * (q[3] - q[1]) - common
                linked[i, j] = common >= 0.3 * area
        known += most_pairs(linked) if linked.size else 0
    odd = sum(no % 9 == 0 for no in order)
    total = sum(map(len, frames.values())) + odd
    for block in (5, 4096):
        (row,) = tracking.unique_passengers(table, block_frames=block).collect()
        assert (row.n_frames, row.person_boxes, row.unique_persons) == (len(order), total, total - known)


def test_counting_footage_once(spark, tiny, scratch):
    added = ingest.count_footage(spark, tiny, f"{scratch}/t").collect()
    best, last = {}, {}
    for f in read_table(spark, tiny, "camera_frames").collect():
        key = (f.bus_id, f.route, f.frame_no // 15)
        last[key] = max(last.get(key, f.captured_at), f.captured_at)
        if f.error is None and f.image is not None and f.image.width > 75:
            pixels = codecs.to_rgb(codecs.image_array(f.image.height, f.image.width, f.image.data), f.image.channels)
            boxes = MarkerDetector().detect([pixels[:, 75 : 75 + f.image.height]])[0]
            best[key] = max(best.get(key, 0), sum(b[0] == 0 for b in boxes))
    stored = {(r.bus_id, r.timestamp) for r in read_readings(spark, tiny).collect()}
    want, taken = set(), set()
    for key in sorted(best):
        if (place := (key[0], last[key])) not in stored | taken:
            taken.add(place)
            want.add((*key, best[key], last[key]))
    assert {(r.bus_id, r.route, r.batch_no, r.passengers, r.timestamp) for r in added} == want
    assert min(r.id for r in added) > read_readings(spark, tiny).agg(F.max("id")).first()[0] and len({r.id for r in added}) == len(added)
    assert ingest.count_footage(spark, tiny, f"{scratch}/t").count() == 0
    assert ingest.count_footage(spark, tiny, first_batches=1).agg(F.max("batch_no")).first()[0] == 0
    assert ingest.count_footage(spark, tiny, first_frames=0).count() == 0
