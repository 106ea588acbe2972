"""Dashboard and reporting jobs over the readings table in ``folder``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcount.operators import listing, planning, quality, ridership, tracking
from fleetcount.session import new_work_path
from fleetcount.sinks.readings import EXPORT, ReadingsTable, highest_id
from fleetcount.sources.tables import read_readings, read_table


def avg_passengers_per_route(spark: SparkSession, folder: str) -> DataFrame:
    return ridership.avg_passengers_per_route(read_readings(spark, folder))


def avg_passengers_per_bus(spark: SparkSession, folder: str) -> DataFrame:
    return ridership.avg_passengers_per_bus(read_readings(spark, folder))


def peak_hour(spark: SparkSession, folder: str) -> DataFrame:
    return ridership.peak_hour(read_readings(spark, folder))


def daily_total_passengers(spark: SparkSession, folder: str) -> DataFrame:
    return ridership.daily_total_passengers(read_readings(spark, folder))


def ridership_totals(spark: SparkSession, folder: str) -> DataFrame:
    return ridership.ridership_totals(read_readings(spark, folder))


def top_routes(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    return ridership.top_routes(read_readings(spark, folder), k)


def top_buses(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    return ridership.top_buses(read_readings(spark, folder), k)


def route_daily_totals(spark: SparkSession, folder: str) -> DataFrame:
    return ridership.route_daily_totals(read_readings(spark, folder))


def route_hourly_profile(spark: SparkSession, folder: str) -> DataFrame:
    return ridership.route_hourly_profile(read_readings(spark, folder))


def peak_hour_by_route(spark: SparkSession, folder: str) -> DataFrame:
    return ridership.peak_hour_by_route(read_readings(spark, folder))


def top_routes_by_day(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    return ridership.top_routes_by_day(read_readings(spark, folder), k)


def bus_activity(spark: SparkSession, folder: str) -> DataFrame:
    return ridership.bus_activity(read_readings(spark, folder))


def multi_route_buses(spark: SparkSession, folder: str) -> DataFrame:
    return ridership.multi_route_buses(read_readings(spark, folder))


def daily_fleet_summary(spark: SparkSession, folder: str) -> DataFrame:
    return ridership.daily_fleet_summary(read_readings(spark, folder))


def analytics_for_window(spark: SparkSession, folder: str, start=None, end=None) -> DataFrame:
    return ridership.analytics_for_window(read_readings(spark, folder), start, end)


def hourly_fleet_load(spark: SparkSession, folder: str) -> DataFrame:
    return ridership.hourly_fleet_load(read_readings(spark, folder))


def stale_buses(spark: SparkSession, folder: str, threshold_seconds: float = 3600.0) -> DataFrame:
    return ridership.stale_buses(read_readings(spark, folder), threshold_seconds)


def route_occupancy_bands(spark: SparkSession, folder: str, seats: int = 40, crowd_limit: int = 60) -> DataFrame:
    return planning.route_occupancy_bands(read_readings(spark, folder), seats, crowd_limit)


def route_passenger_hours(spark: SparkSession, folder: str, max_hold_seconds: float = 900.0) -> DataFrame:
    return planning.route_passenger_hours(read_readings(spark, folder), max_hold_seconds)


def allocate_buses(spark: SparkSession, folder: str, fleet_size: int | None = None) -> DataFrame:
    return planning.allocate_buses(read_readings(spark, folder), fleet_size)


def forecast_route_load(spark: SparkSession, folder: str, first_day=None) -> DataFrame:
    return planning.forecast_route_load(read_readings(spark, folder), first_day)


def section_occupancy(spark: SparkSession, folder: str) -> DataFrame:
    return planning.section_occupancy(read_table(spark, folder, "frame_detections"))


def analytics_page(spark: SparkSession, folder: str) -> DataFrame:
    return ridership.analytics_page(read_readings(spark, folder))


def suspected_replays(spark: SparkSession, folder: str, window_seconds: float = 120.0) -> DataFrame:
    return quality.suspected_replays(read_readings(spark, folder), window_seconds)


def bus_list_page(spark: SparkSession, folder: str, **params) -> DataFrame:
    return listing.bus_list_page(read_readings(spark, folder), **params)


def rest_list_readings(spark: SparkSession, folder: str, export_path: str | None = None) -> DataFrame:
    """The REST list as JSON records, newest first, exported as text files in that order."""
    # Persisted so the export and the returned listing share one sort.
    records = listing.rest_list_readings(read_readings(spark, folder)).persist()
    path = export_path or new_work_path(spark, "rest-list")
    listing.export_json_records(records, path)
    return records


def get_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Detail lookups for every reading id named in the change queue."""
    ids = read_table(spark, folder, "reading_changes").select("id").distinct()
    return listing.get_readings(read_readings(spark, folder), ids)


def search_readings(spark: SparkSession, folder: str, text: str = "7 1") -> DataFrame:
    return listing.search_readings(read_readings(spark, folder), text)


def label_readings(spark: SparkSession, folder: str) -> DataFrame:
    return listing.label_readings(read_readings(spark, folder))


def snapshot_readings(spark: SparkSession, folder: str, table_root: str | None = None) -> DataFrame:
    """Copy readings into a day-partitioned analytics table; the highest issued id is stored with it."""
    readings = read_readings(spark, folder)
    table = ReadingsTable(spark, table_root or new_work_path(spark, "readings-snapshot"))
    table.add(readings, EXPORT, highest_id(readings))
    return table.read(with_day=True)


def estimate_boardings(spark: SparkSession, folder: str, break_seconds: int = 1800) -> DataFrame:
    """The least number of people who boarded on each route and day."""
    return tracking.estimate_boardings(read_readings(spark, folder), break_seconds)


def unique_passengers(spark: SparkSession, folder: str) -> DataFrame:
    """Different people seen by each camera."""
    return tracking.unique_passengers(read_table(spark, folder, "frame_detections"))
