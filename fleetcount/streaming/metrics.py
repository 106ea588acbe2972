"""Live dashboard metrics kept current as readings arrive.

Each metric is a streaming aggregation over all readings ever seen, with no watermark, so
late readings are never dropped; its state is bounded by the number of routes, buses,
hours or days, not by the number of readings.  After every micro-batch the complete
aggregate (small) is written as a snapshot named by its epoch; the newest snapshot is the
current dashboard.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetcount.functions.timefmt import utc_date, utc_hour
from fleetcount.operators import ridership
from fleetcount.streaming.sinks import write_epoch


def _totals(readings: DataFrame, *keys) -> DataFrame:
    return readings.groupBy(*keys).agg(
        F.sum(F.col("passengers").cast("long")).alias("total_passengers"), F.count(F.lit(1)).alias("n_readings"))


def _averages(key: str):
    def finish(state: DataFrame) -> DataFrame:
        return state.select(key, (F.col("total_passengers") / F.col("n_readings")).alias("avg_passengers"), "n_readings")
    return finish


def _argmax_hour(state: DataFrame) -> DataFrame:
    best = ridership.argmax_first(state, [], "hour", "total_passengers")
    return best.where(F.col("hour").isNotNull())


def _top_routes(k: int):
    def finish(state: DataFrame) -> DataFrame:
        return ridership.top_k(state.select("route", "total_passengers"), "route", k)
    return finish


# metric name -> (grouping expressions, finishing step applied to the complete state)
def metric_plan(metric: str, k: int = 5):
    plans = {
        "route_averages": ([F.col("route")], _averages("route")),
        "bus_averages": ([F.col("bus_id")], _averages("bus_id")),
        "peak_hour": ([utc_hour("timestamp").alias("hour")], _argmax_hour),
        "daily_totals": ([utc_date("timestamp").alias("day")], lambda s: s.select("day", "total_passengers")),
        "ridership_totals": ([], lambda s: s.select("n_readings", "total_passengers")),
        "top_routes": ([F.col("route")], _top_routes(k)),
    }
    return plans[metric]


def metric_stream(readings_stream: DataFrame, metric: str, out_root: str, k: int = 5):
    """A DataStreamWriter that keeps ``metric`` current under ``out_root/epoch=<n>``."""
    keys, finish = metric_plan(metric, k)
    state = _totals(readings_stream, *keys)

    def publish(batch: DataFrame, epoch: int) -> None:
        write_epoch(finish(batch), out_root, epoch)

    return state.writeStream.outputMode("complete").foreachBatch(publish)
