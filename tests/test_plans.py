"""Physical plan checks: filters reach the Parquet scan, columns are pruned, reports stay in
the JVM, and counting moves no pixels through a shuffle."""

import pandas as pd
import pytest
from pyspark.sql import functions as F

from fleetcount.operators import listing, messages, occupancy, ridership
from fleetcount.plans import camera, streams, topics
from fleetcount.sources.tables import read_readings, read_table


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_list_filters_reach_the_scan(spark, sf001):
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    df = listing.bus_list_page(read_readings(spark, sf001), bus_id="12", route="7",
                               start_date="2026-03-03", start_time="08:00")
    plan = plan_of(df)
    assert "EqualTo(bus_id,12)" in plan and "EqualTo(route,7)" in plan
    assert "GreaterThanOrEqual(timestamp," in plan


def test_reports_prune_columns(spark, sf001):
    plan = plan_of(ridership.top_routes(read_readings(spark, sf001)))
    assert "ReadSchema: struct<route:int,passengers:int>" in plan
    assert "TakeOrderedAndProject" in plan


def test_listing_is_sorted_before_its_json_is_made(spark, sf001):
    plan = listing.rest_list_readings(read_readings(spark, sf001))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("AS json#") == 1
    assert plan.index("AS json#") < plan.index("Sort [")  # plan text lists the last step first


PYTHON_NODES = ("MapInPandas", "ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas", "PythonUDF")


@pytest.mark.parametrize("report", [
    ridership.avg_passengers_per_route, ridership.peak_hour, ridership.daily_total_passengers,
    ridership.top_routes, ridership.analytics_page, ridership.route_daily_totals, ridership.bus_activity,
    ridership.daily_fleet_summary, ridership.top_routes_by_day, ridership.peak_hour_by_route,
])
def test_reports_have_no_python(spark, sf001, report):
    df = report(read_readings(spark, sf001))
    df.collect()
    plan = plan_of(df)
    assert "isFinalPlan=true" in plan
    assert not any(node in plan for node in PYTHON_NODES)
    assert "*(" in plan  # whole-stage code generation


def test_counting_shuffles_no_payloads(spark, sf001):
    plan = plan_of(occupancy.count_records(read_table(spark, sf001, "camera_records")))
    # One exchange, above the decoding step: only small per-message results are shuffled
    # (plan text lists the last step first).
    assert plan.count("Exchange") == 1
    assert plan.index("Exchange") < plan.index("MapInPandas")


@pytest.mark.parametrize("job", [topics.message_size_stats, topics.transport_lag_quantiles, camera.frame_size_stats])
def test_each_message_is_parsed_once(spark, sf001, job):
    plan = job(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("parseJson") == plan.count("Relation ") > 0  # one for each table read


@pytest.mark.parametrize("job", [camera.crop_square, camera.crop_corner])
def test_crops_have_no_python(spark, sf001, job):
    assert not any(node in plan_of(job(spark, sf001)) for node in PYTHON_NODES)


def test_crops_copy_an_image_once(spark, sf001):
    """Lines are cut from a lambda's variable: a column's bytes would be copied for each line."""
    plan = camera.crop_square(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert "substring(lambda " in plan and "substring(pixels#" not in plan


class Started(Exception):
    """Ends a job where it would start its work."""


def _python_batch_bytes(spark) -> int:
    """The most that a Python worker is handed at once, of 20 MB in rows of 10,000 bytes."""
    rows = spark.range(0, 2000, 1, 1).select(F.expr("repeat('x', 10000)").alias("text"))
    sizes = rows.mapInPandas(lambda batches: (pd.DataFrame({"n": [len(b)]}) for b in batches), "n long")
    return 10000 * sizes.agg(F.max("n")).first()[0]


@pytest.mark.parametrize("module,start,job", [
    (streams, "run_available", streams.stream_batches),
    (streams, "run_available", streams.stream_readings_on_arrival),
    (streams, "run_available", streams.stream_readings),
    (streams, "run_available", streams.stream_volumes),
    (camera, "publish", camera.frames_to_single_messages),
    (camera, "publish", camera.frames_to_batch_messages),
])
def test_pictures_reach_python_in_small_batches(spark, tiny, monkeypatch, module, start, job):
    def started(*_, **__):
        raise Started(_python_batch_bytes(spark))

    monkeypatch.setattr(module, start, started)
    with pytest.raises(Started) as seen:
        job(spark, tiny)
    assert seen.value.args[0] < 5_000_000
