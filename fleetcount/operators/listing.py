"""Readings lookups behind the list page, the REST API and the admin: filters, search,
detail lookups, display labels and JSON export."""

from __future__ import annotations

import re
from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetcount import schemas
from fleetcount.functions.timefmt import iso_zulu, python_str_time, utc_date

LIST_COLUMNS = ["bus_id", "route", "passengers", "timestamp"]


def newest_first(readings: DataFrame) -> DataFrame:
    """Order by timestamp descending, then id descending (a deterministic tie-break)."""
    return readings.orderBy(F.col("timestamp").desc(), F.col("id").desc())


def _given(value) -> bool:
    # Parameters arrive as text: only absent (None) or empty text is "not given"; "0" filters.
    return value is not None and str(value) != ""


def parse_bound(date_text, time_text):
    """A list-page time bound from "Y-M-D" and "H:M" text, or None when either part is missing
    or the pair is not a valid minute (e.g. 2026-02-30).  Single-digit fields are accepted."""
    if not (_given(date_text) and _given(time_text)):
        return None
    try:
        moment = datetime.strptime(f"{date_text} {time_text}", "%Y-%m-%d %H:%M")
    except ValueError:
        return None
    return moment.replace(tzinfo=timezone.utc)


def filter_by_bus(readings: DataFrame, bus_id) -> DataFrame:
    return readings.where(F.col("bus_id") == int(bus_id)) if _given(bus_id) else readings


def filter_by_route(readings: DataFrame, route) -> DataFrame:
    return readings.where(F.col("route") == int(route)) if _given(route) else readings


def filter_from(readings: DataFrame, start_date=None, start_time=None) -> DataFrame:
    bound = parse_bound(start_date, start_time)
    return readings if bound is None else readings.where(F.col("timestamp") >= F.lit(bound))


def filter_until(readings: DataFrame, end_date=None, end_time=None) -> DataFrame:
    bound = parse_bound(end_date, end_time)
    return readings if bound is None else readings.where(F.col("timestamp") <= F.lit(bound))


def bus_list_page(readings: DataFrame, bus_id=None, route=None, start_date=None, start_time=None,
                  end_date=None, end_time=None) -> DataFrame:
    """The list page: optional bus, route and minute bounds ANDed together, newest first.

    All filters are literal comparisons, so they are pushed into the Parquet scan.
    """
    kept = filter_by_bus(readings, bus_id)
    kept = filter_by_route(kept, route)
    kept = filter_from(kept, start_date, start_time)
    kept = filter_until(kept, end_date, end_time)
    return newest_first(kept).select(*LIST_COLUMNS)


def readings_to_json(readings: DataFrame) -> DataFrame:
    """(id, json): all five fields, integers as JSON numbers, time as ISO 8601 ending in Z."""
    record = F.struct(
        F.col("id"), F.col("bus_id"), F.col("route"), F.col("passengers"), iso_zulu("timestamp").alias("timestamp"))
    return readings.select("id", F.to_json(record).alias("json"), "timestamp")


def rest_list_readings(readings: DataFrame) -> DataFrame:
    """The REST list: every reading as a JSON record, newest first."""
    # Sorting goes over its input twice and shuffles it, so the JSON is made afterwards.
    return readings_to_json(newest_first(readings)).select("id", "json")


def export_json_records(listing: DataFrame, path: str) -> None:
    """Write the ordered JSON records as text files; part files follow the sort order."""
    listing.select("json").write.mode("errorifexists").text(path)


def get_readings(readings: DataFrame, ids: DataFrame) -> DataFrame:
    """Readings whose surrogate id is among ``ids.id``; unknown ids give no row.

    A left-semi join: AQE broadcasts the id list when its measured size is small and
    falls back to a shuffle join otherwise.
    """
    wanted = ids.select(F.col("id").cast("long").alias("id")).where(F.col("id").isNotNull())
    return readings.join(wanted, "id", "left_semi").select(*schemas.READING_COLUMNS)


_TERM = re.compile(r"^[0-9-]+$")


def search_readings(readings: DataFrame, text: str | None) -> DataFrame:
    """Admin search: each whitespace-separated term must occur in the decimal bus_id or route."""
    terms = (text or "").split()
    if any(not _TERM.match(term) for term in terms):
        return readings.where(F.lit(False))
    bus_text, route_text = F.col("bus_id").cast("string"), F.col("route").cast("string")
    kept = readings
    for term in terms:
        kept = kept.where(bus_text.contains(term) | route_text.contains(term))
    return kept.select(*schemas.READING_COLUMNS)


def label_readings(readings: DataFrame) -> DataFrame:
    """(id, label) with label "Bus {bus_id} on Route {route} at {UTC time}"."""
    label = F.concat(
        F.lit("Bus "), F.col("bus_id").cast("string"), F.lit(" on Route "), F.col("route").cast("string"),
        F.lit(" at "), python_str_time("timestamp"))
    return readings.select("id", label.alias("label"))


def with_day(readings: DataFrame) -> DataFrame:
    """All five columns plus ``day``, the UTC date, used to partition analytics tables."""
    return readings.select(*schemas.READING_COLUMNS, utc_date("timestamp").alias("day"))
