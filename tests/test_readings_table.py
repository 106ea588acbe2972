"""The readings table keeps every write whole and never gives an id twice."""

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from fleetcount import schemas
from fleetcount.sinks.readings import ReadingsTable


def readings(spark, ids, passengers=1):
    return spark.createDataFrame([(i, i, 7, passengers, datetime(2025, 1, 1 + i % 3, tzinfo=timezone.utc)) for i in ids], schemas.READINGS)


def rows(table):
    return {r.id: (r.bus_id, r.passengers) for r in table.read().collect()}


@pytest.mark.parametrize("exported", [False, True])
def test_writes_and_edits(spark, scratch, exported):
    readings(spark, range(6)).write.parquet(f"{scratch}/export")
    table = ReadingsTable(spark, f"{scratch}/table", f"{scratch}/export" if exported else None)
    if not exported:
        assert table.read().isEmpty() and table.highest_id() is None
        table.add(readings(spark, range(6)), "first", 5)
    assert table.highest_id() == 5
    for _ in range(2):  # done again after a crash, a write replaces itself
        table.add(readings(spark, [6, 7]), "s-0", 7)
        assert rows(table) == {i: (i, 1) for i in range(8)} and table.has("s-0") and not table.has("s-1")
    assert {r.id for r in table.read(but="s-0").collect()} == set(range(6))
    finals = readings(spark, [2, 5, 7], 9).withColumn("deleted", F.col("id") != 2)  # all of one day but id 2
    days = [r.day for r in table.read(with_day=True).where("id in (2, 5, 7)").select("day").distinct().collect()]
    table.edit(finals, days, "edit")
    assert rows(table) == {**{i: (i, 1) for i in (0, 1, 3, 4, 6)}, 2: (2, 9)}
    table.edit(readings(spark, [2], 9).withColumn("deleted", F.lit(True)), days, "edit again")  # the day is empty now
    assert set(rows(table)) == {0, 1, 3, 4, 6} and table.highest_id() == 7
