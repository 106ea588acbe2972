"""Ridership aggregates behind the dashboard: averages, peak hours, daily totals, top-k.

Every aggregate is a hash aggregation with map-side partial aggregation, so a hot key
(the trunk route, bus 0) is combined inside each task before the shuffle and the shuffle
carries one row per key and task.  Top-k uses ``TakeOrderedAndProject`` (a per-task
top-k merged once) instead of a global sort.  Totals sum occupancy snapshots, so one
rider counts once per reading, not once per boarding.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetcount.functions.timefmt import utc_date, utc_hour


def _total(col: str = "passengers"):
    return F.sum(F.col(col).cast("long"))


def avg_passengers_per_route(readings: DataFrame) -> DataFrame:
    """Mean passengers per reading for each route (negative and implausible counts included)."""
    return readings.groupBy("route").agg(
        F.avg("passengers").alias("avg_passengers"), F.count(F.lit(1)).alias("n_readings"))


def avg_passengers_per_bus(readings: DataFrame) -> DataFrame:
    """Mean passengers per reading for each bus over all its routes; bus 0 is a bus."""
    return readings.groupBy("bus_id").agg(
        F.avg("passengers").alias("avg_passengers"), F.count(F.lit(1)).alias("n_readings"))


def argmax_first(df: DataFrame, keys: list[str], slot: str, total: str) -> DataFrame:
    """Per ``keys`` group, the ``slot`` with the largest ``total``, ties to the smaller slot.

    ``max(struct(total, -slot))`` is an ordinary aggregate, so it combines map-side.
    """
    best = F.max(F.struct(F.col(total).alias("t"), (-F.col(slot)).alias("neg")))
    grouped = df.groupBy(*keys).agg(best.alias("best")) if keys else df.agg(best.alias("best"))
    return grouped.select(*keys, (-F.col("best.neg")).cast("int").alias(slot), F.col("best.t").alias(total))


def hourly_totals(readings: DataFrame) -> DataFrame:
    return readings.groupBy(utc_hour("timestamp").alias("hour")).agg(_total().alias("total_passengers"))


def peak_hour(readings: DataFrame) -> DataFrame:
    """The UTC hour of day (all dates together) with the greatest passenger sum; no row when empty."""
    best = argmax_first(hourly_totals(readings), [], "hour", "total_passengers")
    return best.where(F.col("hour").isNotNull())


def daily_total_passengers(readings: DataFrame) -> DataFrame:
    """Passenger sum per UTC calendar date."""
    return readings.groupBy(utc_date("timestamp").alias("day")).agg(_total().alias("total_passengers"))


def ridership_totals(readings: DataFrame) -> DataFrame:
    """One row: the number of readings and their passenger sum (null sum for an empty table)."""
    return readings.agg(F.count("timestamp").alias("n_readings"), _total().alias("total_passengers"))


def top_k(totals: DataFrame, key: str, k: int) -> DataFrame:
    """The k rows with the greatest total_passengers, ties to the smaller key, ranked 1..k."""
    if k <= 0:
        return totals.limit(0).withColumn("rank", F.lit(None).cast("int"))
    order = [F.col("total_passengers").desc(), F.col(key).asc()]
    top = totals.orderBy(*order).limit(k)
    # At most k rows reach this window.
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_routes(readings: DataFrame, k: int = 5) -> DataFrame:
    """The k routes whose readings carry the most passengers in total."""
    totals = readings.groupBy("route").agg(_total().alias("total_passengers"))
    return top_k(totals, "route", k)


def top_buses(readings: DataFrame, k: int = 10) -> DataFrame:
    """The k buses whose readings carry the most passengers in total."""
    totals = readings.groupBy("bus_id").agg(_total().alias("total_passengers"))
    return top_k(totals, "bus_id", k)


def route_daily_totals(readings: DataFrame) -> DataFrame:
    """Per route and UTC date: count, sum, mean and largest passenger count."""
    return readings.groupBy("route", utc_date("timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("n_readings"),
        _total().alias("total_passengers"),
        F.avg("passengers").alias("avg_passengers"),
        F.max("passengers").alias("max_passengers"),
    )


def route_hourly_profile(readings: DataFrame) -> DataFrame:
    """Per route and UTC hour of day over all dates: count and mean passengers."""
    return readings.groupBy("route", utc_hour("timestamp").alias("hour")).agg(
        F.count(F.lit(1)).alias("n_readings"), F.avg("passengers").alias("avg_passengers"))


def peak_hour_by_route(readings: DataFrame) -> DataFrame:
    """For each route, the UTC hour of day with the greatest passenger sum, ties to the smaller hour."""
    per_hour = readings.groupBy("route", utc_hour("timestamp").alias("hour")).agg(_total().alias("total_passengers"))
    return argmax_first(per_hour, ["route"], "hour", "total_passengers")


def top_routes_by_day(readings: DataFrame, k: int = 5) -> DataFrame:
    """For every UTC date, the k routes with the most passengers that day."""
    per_day = readings.groupBy(utc_date("timestamp").alias("day"), "route").agg(_total().alias("total_passengers"))
    w = Window.partitionBy("day").orderBy(F.col("total_passengers").desc(), F.col("route").asc())
    ranked = per_day.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= k).select("day", "route", "total_passengers", "rank")


def bus_activity(readings: DataFrame) -> DataFrame:
    """Per bus: readings, distinct routes, first and last reading time, mean and highest load."""
    return readings.groupBy("bus_id").agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.count_distinct("route").alias("n_routes"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
        F.avg("passengers").alias("avg_passengers"),
        F.max("passengers").alias("max_passengers"),
    )


def multi_route_buses(readings: DataFrame) -> DataFrame:
    """Buses seen on two or more routes, with the routes ascending and their reading count.

    Rows are first reduced to (bus, route) pairs, so the per-bus route list is bounded by
    the number of routes, not by the number of readings.
    """
    pairs = readings.groupBy("bus_id", "route").agg(F.count(F.lit(1)).alias("n"))
    per_bus = pairs.groupBy("bus_id").agg(
        F.array_sort(F.collect_list("route")).alias("routes"), F.sum("n").alias("n_readings"))
    return per_bus.where(F.size("routes") >= 2)


def daily_fleet_summary(readings: DataFrame) -> DataFrame:
    """Per UTC date: readings, distinct buses and routes, passenger sum and largest count."""
    return readings.groupBy(utc_date("timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.count_distinct("bus_id").alias("n_buses"),
        F.count_distinct("route").alias("n_routes"),
        _total().alias("total_passengers"),
        F.max("passengers").alias("max_passengers"),
    )


def analytics_for_window(readings: DataFrame, start=None, end=None) -> DataFrame:
    """Per-route count, sum and mean over readings with start <= timestamp <= end.

    Either bound may be None; the bounds are literals, so they reach the Parquet scan.
    """
    kept = readings
    if start is not None:
        kept = kept.where(F.col("timestamp") >= F.lit(start).cast("timestamp"))
    if end is not None:
        kept = kept.where(F.col("timestamp") <= F.lit(end).cast("timestamp"))
    return kept.groupBy("route").agg(
        F.count(F.lit(1)).alias("n_readings"), _total().alias("total_passengers"),
        F.avg("passengers").alias("avg_passengers"))


def _mean_two_decimals(total: str, count: str):
    """The exact mean total/count rounded half away from zero to two decimals, as text.

    Integer arithmetic (``(200|t| + n) div 2n`` hundredths) avoids binary and intermediate
    decimal rounding, so ties such as 21.665 round exactly as on paper.
    """
    t = F.col(total).cast("long")
    hundredths = F.expr(f"(abs(CAST({total} AS BIGINT)) * 200 + {count}) div ({count} * 2)")
    sign = F.when((t < 0) & (hundredths > 0), F.lit("-")).otherwise(F.lit(""))
    whole = F.expr(f"((abs(CAST({total} AS BIGINT)) * 200 + {count}) div ({count} * 2)) div 100").cast("string")
    cents = F.lpad(F.pmod(hundredths, F.lit(100)).cast("string"), 2, "0")
    return F.concat(sign, whole, F.lit("."), cents)


def analytics_page(readings: DataFrame) -> DataFrame:
    """The ridership report as one table of (section, key, value, rank) rows.

    route_average: each route's mean to two decimals; peak_hour: "H:00" and its passenger
    sum; top_route: the five busiest routes with their sums and ranks.
    """
    # Used twice; the identical aggregate's shuffle is reused by Spark within the query.
    per_route = readings.groupBy("route").agg(_total().alias("total"), F.count(F.lit(1)).alias("n"))
    averages = per_route.select(
        F.lit("route_average").alias("section"), F.col("route").cast("string").alias("key"),
        _mean_two_decimals("total", "n").alias("value"), F.lit(None).cast("int").alias("rank"))
    peak = peak_hour(readings).select(
        F.lit("peak_hour").alias("section"), F.concat(F.col("hour").cast("string"), F.lit(":00")).alias("key"),
        F.col("total_passengers").cast("string").alias("value"), F.lit(None).cast("int").alias("rank"))
    top = top_k(per_route.select("route", F.col("total").alias("total_passengers")), "route", 5).select(
        F.lit("top_route").alias("section"), F.col("route").cast("string").alias("key"),
        F.col("total_passengers").cast("string").alias("value"), F.col("rank"))
    return averages.unionByName(peak).unionByName(top)


def hourly_fleet_load(readings: DataFrame) -> DataFrame:
    """Per UTC date and hour: readings, active buses, passenger sum and mean; the fleet's
    load as a time series for capacity planning."""
    return readings.groupBy(utc_date("timestamp").alias("day"), utc_hour("timestamp").alias("hour")).agg(
        F.count(F.lit(1)).alias("n_readings"), F.count_distinct("bus_id").alias("n_buses"),
        _total().alias("total_passengers"), F.avg("passengers").alias("avg_passengers"))


def stale_buses(readings: DataFrame, threshold_seconds: float = 3600.0) -> DataFrame:
    """Buses whose latest reading lags the fleet's newest reading by at least the threshold,
    a sign of a camera or uplink outage.  The fleet-wide newest time is one aggregate value
    fetched first; then one aggregate per bus is compared with it."""
    fleet_last = readings.agg(F.max(F.unix_micros("timestamp"))).first()[0]
    if fleet_last is None:
        return readings.select("bus_id", F.col("timestamp").alias("last_seen"), F.lit(0).cast("long").alias("n_readings"),
                               F.lit(0.0).alias("lag_seconds")).limit(0)
    per_bus = readings.groupBy("bus_id").agg(F.max("timestamp").alias("last_seen"), F.count(F.lit(1)).alias("n_readings"))
    lag = (F.lit(fleet_last) - F.unix_micros("last_seen")) / F.lit(1_000_000.0)
    return per_bus.select("bus_id", "last_seen", "n_readings", lag.alias("lag_seconds")).where(
        F.col("lag_seconds") >= threshold_seconds)
