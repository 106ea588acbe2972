"""Jobs over the stored message topics (camera frames and occupancy volumes)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcount.operators import messages
from fleetcount.session import new_work_path
from fleetcount.sources.tables import read_table


def both_topics(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "camera_records").unionByName(read_table(spark, folder, "volume_records"))


def read_messages(spark: SparkSession, folder: str, topic: str = "camera_records") -> DataFrame:
    return messages.read_messages(read_table(spark, folder, topic))


def parse_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Valid camera messages; rejects with their raw value and reason go to the shared folder."""
    parsed = messages.parse_camera_messages(read_table(spark, folder, "camera_records")).persist()
    messages.rejected_messages(parsed).write.parquet(new_work_path(spark, "camera-rejects"))
    return messages.valid_messages(parsed).select(
        "partition", "offset", "timestamp", "bus_id", "route", "n_frames", "frames")


def message_size_stats(spark: SparkSession, folder: str) -> DataFrame:
    parsed = messages.parse_camera_messages(read_table(spark, folder, "camera_records"), dedupe=False)
    return messages.message_size_stats(parsed)


def first_messages(spark: SparkSession, folder: str, n: int = 1) -> DataFrame:
    return messages.first_messages(read_table(spark, folder, "camera_records"), n)


def repeated_messages(spark: SparkSession, folder: str) -> DataFrame:
    return messages.repeated_messages(both_topics(spark, folder))


def transport_lag_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return messages.transport_lag_quantiles(both_topics(spark, folder))


def archive_documents(spark: SparkSession, folder: str, topic: str = "camera_records", table_root: str | None = None) -> DataFrame:
    """Archive a topic as documents, appended to a document table; rejects kept beside it."""
    docs = messages.to_documents(read_table(spark, folder, topic)).persist()
    root = table_root or new_work_path(spark, "documents")
    docs.where(F.col("reason").isNull()).select("doc_id", "topic", "record_time", "doc").write.mode("append").partitionBy("topic").parquet(f"{root}/documents")
    docs.where(F.col("reason").isNotNull()).select("doc_id", "record_time", "value", "reason").write.mode("append").parquet(f"{root}/rejects")
    return spark.read.parquet(f"{root}/documents").select("doc_id", "record_time", "doc")
