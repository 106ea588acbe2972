"""Dense new surrogate ids without a global window."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def assign_new_ids(rows: DataFrame, after_id: int | None, order_cols: list[str], id_col: str = "id",
                   buckets: int | None = None) -> tuple[DataFrame, int | None]:
    """Number ``rows`` after_id+1, after_id+2, ... (distinct, dense, above every id issued).
    Returns the numbered rows and the last id issued (``after_id`` when there are none).

    ``order_cols`` must be a unique key.  Rows are spread over ``buckets`` hash buckets of
    that key (default: the shuffle partition count); one small aggregate counts each bucket,
    the counts (a list bounded by the bucket count) give every bucket its starting offset,
    and ``row_number`` inside each bucket, ordered by the key, gives the rest.  Because a
    row's bucket and position depend only on the data, recomputing after an executor loss
    reproduces the same ids, and no single task ever ranks all rows.
    """
    spark = rows.sparkSession
    n = int(buckets or spark.conf.get("spark.sql.shuffle.partitions", "200"))
    keyed = rows.withColumn("_bucket", F.pmod(F.xxhash64(*order_cols), F.lit(n)).cast("int"))
    counts = dict((r["_bucket"], r["n"]) for r in keyed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("n")).collect())
    offsets, running = [], int(after_id or 0)
    for bucket in range(n):
        offsets.append((bucket, running))
        running += counts.get(bucket, 0)
    schema = T.StructType([T.StructField("_bucket", T.IntegerType()), T.StructField("_offset", T.LongType())])
    starts = spark.createDataFrame(offsets, schema)
    within = F.row_number().over(Window.partitionBy("_bucket").orderBy(*order_cols))
    # One row per bucket: a bounded broadcast.
    numbered = keyed.join(F.broadcast(starts), "_bucket").withColumn(id_col, F.col("_offset") + within)
    last = running if running > int(after_id or 0) else after_id
    return numbered.drop("_bucket", "_offset"), last
