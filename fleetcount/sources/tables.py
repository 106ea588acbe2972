"""Batch and stream readers for the fleet's Parquet tables.

A table folder holds one ``<name>.parquet`` per table.  Readers return the table as
stored; column pruning and filters applied afterwards reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcount import schemas


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def read_readings(spark: SparkSession, folder: str) -> DataFrame:
    """The readings table (id, bus_id, route, passengers, timestamp)."""
    return read_table(spark, folder, "readings").select(*schemas.READING_COLUMNS)


def stream_table(spark: SparkSession, folder: str, name: str, schema=None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read ``<name>*.parquet`` of ``folder`` as a stream, be they files or folders of part
    files; new files become new micro-batches."""
    if schema is None:
        schema = read_table(spark, folder, name).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{folder.rstrip('/')}/{name}*.parquet")


def read_readings_jdbc(spark: SparkSession, url: str, table: str, partitions: int, properties: dict | None = None) -> DataFrame:
    """The readings table from an operational database, read in ``partitions`` parallel ranges of
    the surrogate id that hold about as many rows each, however uneven the ids are.

    The ranges come from the quantiles of the ids, for which only that column is read first.
    """
    given = dict(properties=properties or {})
    low, high = spark.read.jdbc(url, f"(select min(id) as low, max(id) as high from {table}) bounds", **given).first()
    if low is None or partitions < 2:
        return spark.read.jdbc(url, table, **given).toDF(*schemas.READING_COLUMNS)
    ids = spark.read.jdbc(url, f"(select id from {table}) ids", column="id", lowerBound=low, upperBound=high + 1, numPartitions=partitions, **given).toDF("id")
    shares = [i / partitions for i in range(1, partitions)]
    cuts = sorted(set(ids.agg(F.percentile_approx("id", shares, 100 * partitions)).first()[0]))
    ranges = [f"id <= {cuts[0]}", *(f"id > {a} and id <= {b}" for a, b in zip(cuts, cuts[1:])), f"id > {cuts[-1]}"]
    return spark.read.jdbc(url, table, predicates=ranges, **given).toDF(*schemas.READING_COLUMNS)
