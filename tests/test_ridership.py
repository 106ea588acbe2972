"""Readings reports against DuckDB statements of the same questions, plus hand-made edge cases."""

from datetime import datetime, timezone

import pytest

from fleetcount.operators import listing, quality, ridership, ridership_sql
from fleetcount.plans import reports
from fleetcount.sources.tables import read_readings
from tests.compare import assert_same_rows, duck_rows, spark_rows

CASES = [
    ("avg_passengers_per_route", reports.avg_passengers_per_route, ridership_sql.AVG_PASSENGERS_PER_ROUTE),
    ("avg_passengers_per_bus", reports.avg_passengers_per_bus, ridership_sql.AVG_PASSENGERS_PER_BUS),
    ("peak_hour", reports.peak_hour, ridership_sql.PEAK_HOUR),
    ("daily_total_passengers", reports.daily_total_passengers, ridership_sql.DAILY_TOTAL_PASSENGERS),
    ("ridership_totals", reports.ridership_totals, ridership_sql.RIDERSHIP_TOTALS),
    ("top_routes", reports.top_routes, ridership_sql.TOP_ROUTES),
    ("top_buses", reports.top_buses, ridership_sql.TOP_BUSES),
    ("route_daily_totals", reports.route_daily_totals, ridership_sql.ROUTE_DAILY_TOTALS),
    ("route_hourly_profile", reports.route_hourly_profile, ridership_sql.ROUTE_HOURLY_PROFILE),
    ("peak_hour_by_route", reports.peak_hour_by_route, ridership_sql.PEAK_HOUR_BY_ROUTE),
    ("top_routes_by_day", reports.top_routes_by_day, ridership_sql.TOP_ROUTES_BY_DAY),
    ("bus_activity", reports.bus_activity, ridership_sql.BUS_ACTIVITY),
    ("multi_route_buses", reports.multi_route_buses, ridership_sql.MULTI_ROUTE_BUSES),
    ("daily_fleet_summary", reports.daily_fleet_summary, ridership_sql.DAILY_FLEET_SUMMARY),
    ("analytics_for_window", reports.analytics_for_window, ridership_sql.ANALYTICS_FOR_WINDOW),
    ("analytics_page", reports.analytics_page, ridership_sql.ANALYTICS_PAGE),
    ("suspected_replays", reports.suspected_replays, ridership_sql.SUSPECTED_REPLAYS),
    ("bus_list_page", reports.bus_list_page, ridership_sql.BUS_LIST_PAGE),
    ("rest_list_readings", reports.rest_list_readings, ridership_sql.REST_LIST_READINGS),
    ("get_readings", reports.get_readings, ridership_sql.GET_READINGS),
    ("search_readings", reports.search_readings, ridership_sql.SEARCH_READINGS_7_1),
    ("label_readings", reports.label_readings, ridership_sql.LABEL_READINGS),
    ("snapshot_readings", reports.snapshot_readings, ridership_sql.SNAPSHOT_READINGS),
    ("hourly_fleet_load", reports.hourly_fleet_load, ridership_sql.HOURLY_FLEET_LOAD),
    ("stale_buses", reports.stale_buses, ridership_sql.STALE_BUSES),
]


@pytest.mark.parametrize("folder_name", ["sf001", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb(spark, request, folder_name, name, job, sql):
    folder = request.getfixturevalue(folder_name)
    df = job(spark, folder)
    cols = df.columns
    assert_same_rows(spark_rows(df), duck_rows(folder, sql, cols))


# Hand-made readings around the edges: ties, midnight, bus 0.
EDGE = [
    (1, 777, 101, 10, "2025-02-15 08:00:00"),
    (2, 777, 101, 20, "2025-02-15 08:30:00"),
    (3, 778, 102, 30, "2025-02-15 08:30:00"),
    (4, 778, 102, 0, "2025-02-15 08:30:01"),
    (5, 779, 103, 25, "2025-02-15 17:00:00"),
    (6, 780, 104, 5, "2025-02-15 23:59:59.999999"),
    (7, 777, 105, 35, "2025-02-16 17:10:00"),
    (8, 0, 106, 5, "2025-02-16 00:00:00"),
]


@pytest.fixture()
def edge(spark):
    rows = [(i, b, r, p, datetime.fromisoformat(t).replace(tzinfo=timezone.utc)) for i, b, r, p, t in EDGE]
    from fleetcount import schemas
    return spark.createDataFrame(rows, schemas.READINGS)


def test_edge_aggregates(edge):
    assert sorted(tuple(r) for r in ridership.avg_passengers_per_route(edge).select("route", "avg_passengers").collect()) == [
        (101, 15.0), (102, 15.0), (103, 25.0), (104, 5.0), (105, 35.0), (106, 5.0)]
    assert [tuple(r) for r in ridership.peak_hour(edge).collect()] == [(8, 60)]
    days = {str(r.day): r.total_passengers for r in ridership.daily_total_passengers(edge).collect()}
    assert days == {"2025-02-15": 90, "2025-02-16": 40}
    assert [tuple(r) for r in ridership.ridership_totals(edge).collect()] == [(8, 130)]
    assert [tuple(r) for r in ridership.ridership_totals(edge.limit(0)).collect()] == [(0, None)]
    assert [r.route for r in ridership.top_routes(edge).orderBy("rank").collect()] == [105, 101, 102, 103, 104]
    assert ridership.peak_hour(edge.limit(0)).count() == 0


def test_edge_listing(edge):
    assert [r.timestamp.isoformat() for r in listing.newest_first(edge).collect()][0].startswith("2025-02-16T17:10")
    assert [r.id for r in listing.newest_first(edge).collect()] == [7, 8, 6, 5, 4, 3, 2, 1]
    assert [r.bus_id for r in listing.bus_list_page(edge, bus_id="0").collect()] == [0]
    assert listing.bus_list_page(edge, bus_id="").count() == 8
    both = listing.bus_list_page(edge, start_date="2025-02-15", start_time="08:30", end_date="2025-02-15", end_time="08:30")
    assert sorted(r.route for r in both.collect()) == [101, 102]
    assert listing.bus_list_page(edge, start_date="2025-02-30", start_time="08:00").count() == 8
    assert listing.bus_list_page(edge, start_date="2025-2-15", start_time="8:30", end_date="2025-02-15", end_time="8:30").count() == 2
    assert sorted(r.id for r in listing.search_readings(edge, "77").collect()) == [1, 2, 3, 4, 5, 7]
    assert sorted(r.id for r in listing.search_readings(edge, "77 102").collect()) == [3, 4]
    assert listing.search_readings(edge, "7a").count() == 0
    assert listing.search_readings(edge, "  ").count() == 8
    labels = dict(listing.label_readings(edge).collect())
    assert labels[6] == "Bus 780 on Route 104 at 2025-02-15 23:59:59.999999+00:00"
    assert labels[1] == "Bus 777 on Route 101 at 2025-02-15 08:00:00+00:00"
    js = dict(listing.readings_to_json(edge).select("id", "json").collect())
    assert js[6] == '{"id":6,"bus_id":780,"route":104,"passengers":5,"timestamp":"2025-02-15T23:59:59.999999Z"}'


def test_mean_rounding_half_up(spark):
    from datetime import timedelta

    from fleetcount import schemas
    t = datetime(2025, 1, 1, tzinfo=timezone.utc)
    # Route 1: mean 2166.5; route 2: mean 201 / 200 = 1.005, a tie that rounds up to 1.01.
    rows = [(1, 1, 1, 4333, t), (2, 2, 1, 0, t), (3, 3, 2, 201, t)]
    rows += [(10 + i, 10 + i, 2, 0, t + timedelta(seconds=i)) for i in range(199)]
    df = spark.createDataFrame(rows, schemas.READINGS)
    page = {(r.section, r.key): r.value for r in ridership.analytics_page(df).collect()}
    assert page[("route_average", "1")] == "2166.50"
    assert page[("route_average", "2")] == "1.01"
    assert page[("peak_hour", "0:00")] == "4534"


def test_replays_cross_bucket(spark):
    from fleetcount import schemas
    base = datetime(2025, 1, 1, 0, 1, 59, tzinfo=timezone.utc)
    from datetime import timedelta
    rows = [
        (1, 5, 7, 10, base),
        (2, 5, 7, 10, base + timedelta(seconds=90)),    # crosses a 120 s bucket edge
        (3, 5, 7, 10, base + timedelta(seconds=211)),   # 121 s after id 2: not a replay
        (4, 5, 7, 11, base + timedelta(seconds=212)),   # other count
        (5, 6, 7, 10, base + timedelta(seconds=91)),    # other bus
        (6, 5, 7, 10, base + timedelta(seconds=331)),   # exactly 120 s after id 3
    ]
    df = spark.createDataFrame(rows, schemas.READINGS)
    got = sorted((r.id, r.original_id, r.gap_seconds) for r in quality.suspected_replays(df).collect())
    assert got == [(2, 1, 90.0), (6, 3, 120.0)]
