"""Idempotent per-micro-batch outputs and helpers to run a stream to completion."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter


def write_epoch(df: DataFrame, root: str, epoch: int, fmt: str = "parquet") -> None:
    """Write one micro-batch's rows to ``root/epoch=<n>``; a replayed batch overwrites its own
    folder, so each epoch lands exactly once."""
    df.write.mode("overwrite").format(fmt).save(f"{root}/epoch={epoch}")


#: Micro-batches after which the parts of a board are folded into one.
FOLD_EVERY = 32


def _numbered(spark: SparkSession, pattern: str) -> list[int]:
    """The numbers of the folders ``name=<n>`` (or files in them) that fit ``pattern``."""
    path = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path)
    return [int(f.getPath().toString().rsplit("=", 1)[1].split("/")[0]) for f in found or []]


def board_parts(spark: SparkSession, root: str, before: int | None = None) -> DataFrame:
    """The parts of a board: the last fold and what came after it, so at most ``FOLD_EVERY`` folders
    more.  ``before`` leaves out this micro-batch and later ones, and folds made up to it."""
    wanted = lambda n: before is None or n < before
    start = max(filter(wanted, _numbered(spark, f"{root}-folded/upto=*/_SUCCESS")), default=0)
    recent = [f"{root}/epoch={n}" for n in sorted(_numbered(spark, f"{root}/epoch=*")) if n >= start and wanted(n)]
    parts = spark.read.option("basePath", root).parquet(*(recent or [root])) if recent or not start else None
    if not start:
        return parts
    folded = spark.read.parquet(f"{root}-folded/upto={start}")
    return folded if parts is None else folded.unionByName(parts, allowMissingColumns=True)


def write_board_part(df: DataFrame, root: str, epoch: int, fold: Callable[[DataFrame], DataFrame]) -> None:
    """Write one micro-batch's part; now and then fold all parts so far into one with ``fold``, which
    must give the same board as the parts themselves.  A replayed micro-batch finds its fold done."""
    write_epoch(df, root, epoch)
    upto = epoch + 1
    if upto % FOLD_EVERY == 0 and not _numbered(df.sparkSession, f"{root}-folded/upto={upto}/_SUCCESS"):
        fold(board_parts(df.sparkSession, root, upto)).write.mode("overwrite").parquet(f"{root}-folded/upto={upto}")


def read_epochs(spark: SparkSession, root: str, schema=None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(root)


def latest_epoch(spark: SparkSession, root: str) -> DataFrame:
    """The rows of the newest epoch folder (for complete-mode snapshots)."""
    all_rows = spark.read.parquet(root)
    newest = all_rows.agg(F.max("epoch")).first()[0]
    return all_rows.where(F.col("epoch") == newest).drop("epoch")


def newest_per_key(changes: DataFrame, keys: list[str]) -> DataFrame:
    """For each key the row of its newest micro-batch, named by ``epoch``."""
    values = [c for c in changes.columns if c not in keys]
    newest = changes.groupBy(*keys).agg(F.max_by(F.struct(*values), "epoch").alias("v"))
    return newest.select(*keys, *[F.col(f"v.{c}").alias(c) for c in values])


def latest_per_key(spark: SparkSession, root: str, keys: list[str]) -> DataFrame:
    """Fold an update-mode changelog: for each key the row from its newest epoch."""
    return newest_per_key(board_parts(spark, root), keys).drop("epoch")


def run_available(writer: DataStreamWriter, checkpoint: str, query_name: str | None = None):
    """Process everything available now, in as many micro-batches as the source allows, then stop."""
    w = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    if query_name:
        w = w.queryName(query_name)
    query = w.start()
    query.awaitTermination()
    if query.exception():
        raise query.exception()
    return query
