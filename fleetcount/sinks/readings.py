"""The readings table: plain Parquet, partitioned by write and UTC day.

Every load writes its new readings into a partition of its own, ``part=<name>/day=<day>``, so writing
it again replaces it and never doubles a row. Edits rewrite only the days they touch, with
Spark's dynamic partition overwrite. Deleted readings stay as marked rows. A small table beside the
rows notes each finished write with the highest id it issued, so ids are never given twice.
One writer at a time is assumed.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from fleetcount import schemas
from fleetcount.operators.listing import with_day

_ROWS = T.StructType(schemas.READINGS.fields + [
    T.StructField("deleted", T.BooleanType()), T.StructField("part", T.StringType()), T.StructField("day", T.DateType())])
#: The partition of readings that were there before the first write.
EXPORT = "export"


class ReadingsTable:
    """Readings under ``root``. Those of ``export``, a Parquet file or folder, belong to it too; they are
    read where they lie until the first edit copies them."""

    def __init__(self, spark: SparkSession, root: str, export: str | None = None):
        self.spark, self.root, self.export = spark, root.rstrip("/"), export

    def _read(self, name: str, schema) -> DataFrame:
        try:
            return self.spark.read.schema(schema).parquet(f"{self.root}/{name}")
        except AnalysisException as err:
            if err.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], schema)

    def writes(self) -> DataFrame:
        return self._read("writes", "part string, highest_id long")

    def has(self, part: str) -> bool:
        """Whether this write is finished."""
        return not self.writes().where(F.col("part") == part).isEmpty()

    def _all(self) -> DataFrame:
        rows = self._read("rows", _ROWS)
        if self.export is None or self.has(EXPORT):
            return rows
        export = self.spark.read.schema(schemas.READINGS).parquet(self.export).select(*schemas.READING_COLUMNS)
        return with_day(export).withColumns({"deleted": F.lit(False), "part": F.lit(EXPORT)}).unionByName(rows)

    def read(self, with_day: bool = False, but: str | None = None) -> DataFrame:
        """The current readings. ``with_day`` keeps the partition column ``day``, so joins on it can prune;
        ``but`` leaves out one write, for one that is done again."""
        rows = self._all().where(~F.col("deleted"))
        rows = rows if but is None else rows.where(F.col("part") != but)
        return rows.select(*schemas.READING_COLUMNS, *(["day"] if with_day else []))

    def highest_id(self) -> int | None:
        """The highest id ever issued."""
        noted = self.writes().agg(F.max("highest_id")).first()[0]
        return noted if noted is not None or self.export is None else highest_id(self._all())

    def _note(self, part: str, highest: int | None) -> None:
        self.spark.createDataFrame([(part, highest)], "part string, highest_id long").coalesce(1).write.mode("append").parquet(f"{self.root}/writes")

    def _write(self, rows: DataFrame, *partitions: str):
        # a few files per day instead of one from every task; a large day is split
        return rows.hint("rebalance", *map(F.col, partitions)).write.mode("overwrite").partitionBy(*partitions)

    def add(self, rows: DataFrame, part: str, highest: int | None) -> None:
        """Add readings as the write ``part``."""
        new = with_day(rows.select(*schemas.READING_COLUMNS)).withColumn("deleted", F.lit(False))
        self._write(new, "day").parquet(f"{self.root}/rows/part={part}")
        self._note(part, highest)

    def edit(self, finals: DataFrame, days: list[date], part: str) -> None:
        """Give readings their final state (see ``maintenance.change_effects``); ``days`` are theirs."""
        highest = self.highest_id()
        copied = self.export is None or self.has(EXPORT)
        touched = F.col("day").isin(days) if days else F.lit(False)
        before = self._all().where(touched | F.lit(not copied) & (F.col("part") == EXPORT))
        changed = finals.select("id", F.struct("bus_id", "route", "passengers", "deleted").alias("new"))
        now = [F.coalesce(f"new.{c}", c).alias(c) for c in ("bus_id", "route", "passengers", "deleted")]
        after = before.join(changed, "id", "left").select("id", *now, "timestamp", "part", "day")
        self._write(after, "part", "day").option("partitionOverwriteMode", "dynamic").parquet(f"{self.root}/rows")
        if not copied:
            self._note(EXPORT, highest)
        self._note(part, highest)


def highest_id(readings: DataFrame) -> int | None:
    """The largest id in a readings DataFrame (a single aggregate row)."""
    return readings.agg(F.max("id")).first()[0]
