"""Message topics as DataFrames with the transport record columns (key, value, topic,
partition, offset, timestamp), from a Kafka cluster or from stored record files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetcount import schemas

RECORD_COLUMNS = [f.name for f in schemas.RECORDS.fields]


def kafka_records(spark: SparkSession, bootstrap_servers: str, topic: str, streaming: bool = True,
                  options: dict | None = None) -> DataFrame:
    """A topic read from its earliest offset.  ``options`` carry ``kafka.*`` settings such as
    the security protocol and SASL credentials; ``minPartitions`` spreads one Kafka
    partition over several tasks when the counting step is heavier than the read."""
    reader = spark.readStream if streaming else spark.read
    reader = (reader.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic).option("startingOffsets", "earliest"))
    if not streaming:
        reader = reader.option("endingOffsets", "latest")
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return reader.load().select(*RECORD_COLUMNS)


def stored_records(spark: SparkSession, path: str, streaming: bool = False) -> DataFrame:
    """Records exported to Parquet; as a stream, each new file becomes a micro-batch."""
    if streaming:
        return spark.readStream.schema(schemas.RECORDS).parquet(path)
    return spark.read.parquet(path).select(*RECORD_COLUMNS)
