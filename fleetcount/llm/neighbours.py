"""Nearest neighbours of vectors through several shifted Hilbert orders."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetcount.llm.storage import stored

AXES, AXIS_BITS = 6, 7
#: Queries that one task compares with one block.
QUERIES_PER_TASK = 8192


def hilbert(cells: np.ndarray, bits: int) -> np.ndarray:
    """Places on a Hilbert curve of rows of whole coordinates below ``2 ** bits``."""
    x = cells.T.astype(np.int64).copy()
    step = 1 << (bits - 1)
    while step > 1:  # undo the turns of each level, from the coarsest
        for i in range(len(x)):
            high = (x[i] & step) > 0
            swap = np.where(high, 0, (x[0] ^ x[i]) & (step - 1))
            x[0] ^= np.where(high, step - 1, swap)
            x[i] ^= swap
        step >>= 1
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    turn, step = np.zeros_like(x[0]), 1 << (bits - 1)
    while step > 1:
        turn ^= np.where(x[-1] & step, step - 1, 0)
        step >>= 1
    x ^= turn
    place = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for row in x:
            place = place << 1 | row >> bit & 1
    return place


def curve_places(vectors: np.ndarray, curve: int) -> np.ndarray:
    """Places after the curve's own projection to a few axes and its own shift. The cells depend
    on each vector's direction only, so no statistics of the table are needed."""
    draw = np.random.default_rng(1000 + curve)
    axes = np.linalg.qr(draw.normal(size=(vectors.shape[1], min(AXES, vectors.shape[1]))))[0]
    flat = vectors @ axes / np.linalg.norm(vectors, axis=1, keepdims=True) * np.sqrt(vectors.shape[1])
    cells = (np.clip(flat / 5 + 0.5, 0, 1) * 0.9 + draw.uniform(0, 0.1, axes.shape[1])) * ((1 << AXIS_BITS) - 1)
    return hilbert(cells.astype(np.int64), AXIS_BITS)


def usable(vector: Column) -> Column:
    """Neither null, empty nor zero, and every component a finite number."""
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(fine & F.exists(vector, lambda x: x != 0), F.lit(False))


def windows(count: int, k: int, curves: int, share: float, block_rows: int) -> tuple[int, int, int]:
    """Curves to use, blocks on each, and blocks that a query looks through to either side.

    Each window is ``share`` of its curve, but at least forty times ``k`` vectors. Where the windows
    would add up to the whole table, one curve is looked through from end to end instead, so no
    table takes more work than comparing all.
    """
    share = max(share, 40 * k / max(count, 1))
    if curves * share >= 1:
        blocks = max(1, -(-count // block_rows))
        return 1, blocks, blocks
    reach = max(3, -(-int(share * count) // (2 * block_rows)))
    return curves, round((2 * reach + 1) / share), reach


def nearest(vectors: DataFrame, is_query: Column, k: int = 10, curves: int = 20, share: float = 0.045, block_rows: int = 32_768) -> DataFrame:
    """``query_id, rank, vec_id, score``: each query's ``k`` nearest rows found, itself left out.

    Takes ``vec_id`` and ``embedding``. The score is the Euclidean distance. Equal distances go to
    the smaller ``vec_id``. Rows without ``vec_id`` take no part, nor do vectors that aren't
    ``usable`` or whose length isn't the table's commonest (of two as common, the longer). A
    repeated ``vec_id`` counts once, with the vector that sorts first.

    Equal vectors are searched once. On each curve the vectors lie in blocks of neighbouring
    places; a query looks through the blocks around its own, ``share`` of the curve, and what the
    curves find is merged. More curves and a larger share find more; their product is the part of
    all distances that is computed. Many narrow windows find more than few wide ones.
    """
    rows = vectors.where(usable(F.col("embedding")) & F.col("vec_id").isNotNull()).select(F.col("vec_id").cast("long"), F.col("embedding").alias("vector"), is_query.alias("asks"))
    common = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), F.desc("n")).first()
    rows = rows.where(F.size("vector") == (common.n if common else 0))
    rows = stored(rows.groupBy("vec_id").agg(F.min("vector").alias("vector"), F.max("asks").alias("asks")))
    few = lambda ids: F.slice(F.sort_array(ids), 1, k + 1)  # a query needs no more of equal vectors
    equal = rows.groupBy("vector", F.spark_partition_id().alias("part")).agg(few(F.collect_list("vec_id")).alias("ids"), F.max("asks").alias("asks"))
    equal = equal.groupBy("vector").agg(few(F.flatten(F.collect_list("ids"))).alias("ids"), F.max("asks").alias("asks"))

    most_curves = curves

    @F.pandas_udf("array<long>")
    def places(batch: pd.Series, parting: pd.Series) -> pd.Series:
        if not len(batch):
            return pd.Series([], dtype=object)
        points, last = np.stack(batch.to_numpy()).astype(float), parting.to_numpy()
        # the last bits part vectors that share a cell
        return pd.Series(list(np.stack([curve_places(points, c) * 1024 + last for c in range(most_curves)], axis=1)))

    parting = F.pmod(F.xxhash64(F.col("ids")[0]), F.lit(1024))
    nodes = stored(equal.select(F.col("ids")[0].alias("node"), "vector", "ids", "asks", places("vector", parting).alias("places")))
    count, asked_count = nodes.agg(F.count("*"), F.count_if("asks")).first()
    curves, n_blocks, reach = windows(count, k, curves, share, block_rows)
    cuts = [i / n_blocks for i in range(1, n_blocks)]
    ends = nodes.agg(*(F.percentile_approx(F.col("places")[c], cuts, 100 * n_blocks).alias(str(c)) for c in range(curves))).first() if cuts else [[]] * curves
    ends = [np.array(e, np.int64) for e in ends] if count else []

    @F.pandas_udf("array<int>")
    def blocks(batch: pd.Series) -> pd.Series:
        return pd.Series([[int(np.searchsorted(e, p)) for e, p in zip(ends, own)] for own in batch], dtype=object)

    # a block with many queries is compared by several tasks, each with its part of them
    parts = max(1, -(-asked_count * min(n_blocks, 2 * reach + 1) // (n_blocks * QUERIES_PER_TASK)))
    placed = nodes.select("node", "vector", "asks", F.posexplode(blocks("places")).alias("curve", "block"))
    dealt = placed.select("node", "vector", "curve", "block", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"))
    # a window at an end of the curve is as wide as any other
    start = F.greatest(F.least(F.col("block") - reach, F.lit(n_blocks - 1 - 2 * reach)), F.lit(0))
    around = F.explode(F.sequence(start, F.least(start + 2 * reach, F.lit(n_blocks - 1))))
    asking = placed.where("asks").select("node", "vector", "curve", around.alias("block"), F.pmod(F.xxhash64("node"), F.lit(parts)).cast("int").alias("part"))

    def search(queries: pd.DataFrame, points: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(queries) and len(points):
            own, names = np.stack(points["vector"].to_numpy()).astype(float), points["node"].to_numpy()
            squares = (own**2).sum(axis=1)
            for at in range(0, len(queries), 256):
                part = queries.iloc[at : at + 256]
                asked = np.stack(part["vector"].to_numpy()).astype(float)
                rough = squares - 2 * asked @ own.T
                most = min(2 * k + 2, len(own))
                close = np.argpartition(rough, most - 1, axis=1)[:, :most]
                exact = np.sqrt(((own[close] - asked[:, None]) ** 2).sum(axis=2))
                best = np.lexsort((names[close], exact))[:, : k + 1]
                found = np.take_along_axis(close, best, axis=1)
                out.append(pd.DataFrame({"asker": np.repeat(part["node"].to_numpy(), found.shape[1]), "node": names[found].ravel(), "score": np.take_along_axis(exact, best, axis=1).ravel()}))
        return pd.concat(out) if out else pd.DataFrame({"asker": [], "node": [], "score": []})

    met = asking.groupBy("curve", "block", "part").cogroup(dealt.groupBy("curve", "block", "part")).applyInPandas(search, "asker long, node long, score double")
    first = Window.partitionBy("asker").orderBy("score", "node")
    merged = met.groupBy("asker", "node").agg(F.min("score").alias("score")).withColumn("place", F.row_number().over(first)).where(F.col("place") <= k + 1)
    ids = merged.join(nodes.select("node", "ids"), "node").select("asker", "score", F.explode("ids").alias("vec_id"))
    best = ids.groupBy("asker").agg(few(F.collect_list(F.struct("score", "vec_id"))).alias("best"))
    asked = rows.where("asks").select("vec_id", "vector").join(nodes.select("vector", F.col("node").alias("asker")), "vector").select(F.col("vec_id").alias("query_id"), "asker")
    others = F.slice(F.filter("best", lambda x: x["vec_id"] != F.col("query_id")), 1, k)
    return asked.join(best, "asker").select("query_id", F.posexplode(others).alias("at", "found")).select("query_id", (F.col("at") + 1).alias("rank"), "found.vec_id", "found.score")
