"""Service planning from readings: load bands, passenger-hours, buses per route and a forecast,
and which sections of a bus fill up."""

from __future__ import annotations

from datetime import date, datetime, time, timedelta, timezone
from fractions import Fraction
from heapq import heapify, heapreplace

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetcount.functions.timefmt import MICROS_PER_HOUR, utc_date, utc_hour


def route_occupancy_bands(readings: DataFrame, seats: int = 40, crowd_limit: int = 60) -> DataFrame:
    """Per route and UTC hour of day: the share of readings that are empty, seated (up to
    ``seats``), standing (up to ``crowd_limit``) and crowded."""
    load = F.col("passengers")
    share = lambda band: F.avg(F.when(band, 1.0).otherwise(0.0))
    return readings.groupBy("route", utc_hour("timestamp").alias("hour")).agg(
        F.count(F.lit(1)).alias("n_readings"),
        share(load <= 0).alias("empty_share"),
        share((load > 0) & (load <= seats)).alias("seated_share"),
        share((load > seats) & (load <= crowd_limit)).alias("standing_share"),
        share((load > 0) & (load > crowd_limit)).alias("crowded_share"))


def route_passenger_hours(readings: DataFrame, max_hold_seconds: float = 900.0) -> DataFrame:
    """Per route and UTC date: bus-hours offered, passenger-hours carried and their ratio.

    A reading holds until the bus's next one, at most ``max_hold_seconds``. Rows are windowed
    per bus and hour, so a bus with a third of all readings is still split by time; readings
    early in an hour are copied into the hour before, where they only end its last hold.
    """
    width = int(round(max_hold_seconds * 1_000_000))
    hour = max(MICROS_PER_HOUR, width)
    rows = readings.select("id", "bus_id", "route", "passengers", "timestamp", F.unix_micros("timestamp").alias("us"))
    own = F.floor(F.col("us") / hour)
    buckets = F.when(F.floor((F.col("us") - width) / hour) < own, F.array(own, own - 1)).otherwise(F.array(own))
    following = F.lead("us").over(Window.partitionBy("bus_id", "bucket").orderBy("us", "id"))
    held = rows.select("*", F.posexplode(buckets).alias("copy", "bucket")).withColumn(
        "hold", F.least(F.coalesce(following - F.col("us"), F.lit(width)), F.lit(width)) / F.lit(float(MICROS_PER_HOUR)))
    sums = held.where("copy = 0").groupBy("route", utc_date("timestamp").alias("day")).agg(
        F.sum("hold").alias("bus_hours"), F.sum(F.col("passengers") * F.col("hold")).alias("passenger_hours"))
    return sums.withColumn("avg_load", F.when(F.col("bus_hours") > 0, F.col("passenger_hours") / F.col("bus_hours")))


def allocate_buses(readings: DataFrame, fleet_size: int | None = None) -> DataFrame:
    """Per UTC hour of day and route: the passenger sum and how many of ``fleet_size`` buses
    (default: all buses seen) the route gets.

    Buses go one at a time to the route with most passengers for each bus it would then have, ties
    to the smaller route. No route ends below its whole share of the fleet, so that part is given
    at once and only the rest, fewer than there are routes, one by one. A task holds one row
    for each route.
    """
    if fleet_size is None:
        fleet_size = readings.agg(F.count_distinct("bus_id")).first()[0]

    def give(routes: pd.DataFrame) -> pd.DataFrame:
        routes = routes.sort_values("route", ignore_index=True)
        totals = [max(0, int(t)) for t in routes["total_passengers"]]
        riders = sum(totals)
        buses = [fleet_size * t // riders if riders else 0 for t in totals]
        claims = [(Fraction(-t, b + 1), i) for i, (t, b) in enumerate(zip(totals, buses)) if t]
        heapify(claims)
        for _ in range(fleet_size - sum(buses) if claims else 0):
            i = claims[0][1]
            buses[i] += 1
            heapreplace(claims, (Fraction(-totals[i], buses[i] + 1), i))
        return routes.assign(buses=buses)

    totals = readings.groupBy(utc_hour("timestamp").alias("hour"), "route").agg(
        F.sum(F.col("passengers").cast("long")).alias("total_passengers"))
    return totals.groupBy("hour").applyInPandas(give, "hour int, route int, total_passengers long, buses long")


def forecast_route_load(readings: DataFrame, first_day: date | None = None, weight: float = 20.0) -> DataFrame:
    """The mean load to expect per route and UTC hour on each of the seven days from ``first_day``
    (default: six days before the last date with readings), from earlier readings only.

    The forecast is the mean of the same weekday and hour, drawn towards the hour's mean over all
    days as if that had been seen ``weight`` times, so a weekday with few readings changes little.
    """
    if first_day is None:
        last = readings.agg(F.max(utc_date("timestamp"))).first()[0]
        first_day = (last or date(1970, 1, 8)) - timedelta(days=6)
    past = readings.where(F.col("timestamp") < F.lit(datetime.combine(first_day, time(), timezone.utc)))
    weekdays = past.groupBy("route", utc_hour("timestamp").alias("hour"), F.weekday(utc_date("timestamp")).alias("weekday")).agg(
        F.sum(F.col("passengers").cast("double")).alias("total"), F.count(F.lit(1)).alias("n"))
    # seven entries at most
    hours = weekdays.groupBy("route", "hour").agg(
        (F.sum("total") / F.sum("n")).alias("mean"),
        F.map_from_entries(F.collect_list(F.struct("weekday", F.struct("total", "n")))).alias("seen"))
    days = hours.select("*", F.explode(F.array(*(F.lit(first_day + timedelta(days=i)) for i in range(7)))).alias("day"))
    seen = F.try_element_at("seen", F.weekday("day"))
    total, n = F.coalesce(seen["total"], F.lit(0.0)), F.coalesce(seen["n"], F.lit(0))
    return days.select("route", "day", "hour", ((total + weight * F.col("mean")) / (n + weight)).alias("expected_passengers"))


SECTIONS = ["back", "middle", "front"]


def section_occupancy(detections: DataFrame, picture_height: int = 640) -> DataFrame:
    """Per bus and section (thirds of the picture from the top: back, middle, front): scored
    frames, mean and most persons, and the section's share of the bus's persons.

    Frames are reduced to three counts where they are read; repeats are removed on these.
    """
    person = lambda d: (d["class_id"] == 0) & d["y1"].isNotNull() & d["y2"].isNotNull()
    third = lambda d: F.when((d["y1"].cast("double") + d["y2"]) * 1.5 < picture_height, 0).when(
        (d["y1"].cast("double") + d["y2"]) * 1.5 < 2 * picture_height, 1).otherwise(2)
    scored = detections.where("detections is not null").select(
        "bus_id", "route", "frame_no", F.transform(F.filter("detections", person), third).alias("thirds"))
    count = lambda i: F.size(F.filter("thirds", lambda t: t == i))
    frames = scored.groupBy("bus_id", "route", "frame_no").agg(*(F.max(count(i)).alias(s) for i, s in enumerate(SECTIONS)))
    buses = frames.groupBy("bus_id").agg(
        F.count(F.lit(1)).alias("n_frames"), *(F.sum(s).alias(f"{s}_sum") for s in SECTIONS), *(F.max(s).alias(f"{s}_max") for s in SECTIONS))
    persons = sum((F.col(f"{s}_sum") for s in SECTIONS[1:]), F.col(f"{SECTIONS[0]}_sum"))
    rows = F.inline(F.array(*(F.struct(
        F.lit(s).alias("section"), (F.col(f"{s}_sum") / F.col("n_frames")).alias("avg_persons"), F.col(f"{s}_max").cast("int").alias("max_persons"),
        F.when(persons > 0, F.col(f"{s}_sum") / persons).alias("share")) for s in SECTIONS)))
    return buses.select("bus_id", "n_frames", rows).select("bus_id", "section", "n_frames", "avg_persons", "max_persons", "share")
