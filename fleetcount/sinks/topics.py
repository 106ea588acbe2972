"""Publishing messages: a Kafka topic when the connector is present, otherwise a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def publish(messages: DataFrame, target: str, key: str | None = None, fmt: str = "parquet",
            options: dict | None = None) -> None:
    """Write messages (with a ``value`` column) to ``target``.

    For ``fmt="kafka"`` target is the topic and ``options`` carry ``kafka.*`` settings; the
    record key is ``key``'s value, so one bus's messages share a partition instead of all
    traffic landing on one.  For file formats every column is kept, each task writes its own
    rows, and ``key`` is not used: one busy bus must not fill one task.
    """
    if fmt == "kafka":
        out = messages.select(
            (F.col(key).cast("string") if key else F.lit(None).cast("string")).alias("key"), F.col("value").cast("string"))
        out.write.format("kafka").options(**(options or {})).option("topic", target).save()
        return
    messages.write.mode("errorifexists").format(fmt).options(**(options or {})).save(target)
