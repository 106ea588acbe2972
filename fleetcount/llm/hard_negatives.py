"""Hard negatives for contrastive training: vectors of another label that lie almost as close to
an anchor as its positives do.

Every vector has a one-bit code: the signs of its components after a random rotation. The code's
alignment with the vector is stored too. A few popcounts between codes and the bit planes of a
rotated anchor estimate an inner product, and the Cauchy-Schwarz inequality bounds what the
estimate leaves out. Only vectors whose interval can still matter are scored exactly.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetcount.llm.storage import stored

#: Bits of each component of a rotated anchor.
PLANES = 6
#: Anchors and vectors that one task compares; the counts of tasks follow from them.
ANCHORS_PER_TASK, ROWS_PER_TASK = 16_384, 16_384
#: Anchors that are compared with a task's vectors at once.
ANCHORS_AT_ONCE = 32


@lru_cache(maxsize=8)
def rotation(dims: int) -> np.ndarray:
    return np.linalg.qr(np.random.default_rng(dims).normal(size=(dims, dims)))[0] if dims else np.zeros((0, 0))


def bits_to_words(bits: np.ndarray) -> np.ndarray:
    """Rows of bits as rows of unsigned 64-bit integers."""
    packed = np.packbits(bits, axis=-1)
    room = np.zeros((*packed.shape[:-1], -(-packed.shape[-1] // 8) * 8), np.uint8)
    room[..., : packed.shape[-1]] = packed
    return room.view(np.uint64) if room.shape[-1] else np.zeros(room.shape, np.uint64)


def encode(vectors: np.ndarray) -> pd.DataFrame:
    """Rows of whole numbers as bytes with their one-bit codes, their lengths, and the inner products
    of codes and vectors, both as unit vectors."""
    turned = vectors @ rotation(vectors.shape[1])
    norms = np.sqrt((turned**2).sum(axis=1))
    aligned = np.abs(turned).sum(axis=1) / np.maximum(norms, 1e-300) / np.sqrt(max(1, vectors.shape[1]))
    as_bytes = lambda rows: pd.Series([row.tobytes() for row in rows], dtype=object)
    return pd.DataFrame({"vector": as_bytes(vectors), "signs": as_bytes(bits_to_words(turned > 0)), "norm": norms, "aligned": np.minimum(1, aligned)})


def matrix(rows: pd.Series, kind: type) -> np.ndarray:
    width = len(rows.iloc[0]) // 8 if len(rows) else 0
    return np.frombuffer(b"".join(rows), kind).reshape(len(rows), width)


class Block:
    """Rows of equally long vectors with their codes."""

    def __init__(self, rows: pd.DataFrame):
        self.ids, self.labels = rows["vec_id"].to_numpy(), rows["label"].to_numpy()
        self.vectors, self.signs = matrix(rows["vector"], np.int64), matrix(rows["signs"], np.uint64)
        self.norms, self.aligned = rows["norm"].to_numpy(), rows["aligned"].to_numpy()
        self.ones = np.bitwise_count(self.signs).sum(axis=1, dtype=np.int32)
        self.floats = self.vectors.astype(float)

    def bounds(self, anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Between which values each anchor's inner product with each vector surely lies."""
        dims = anchors.shape[1]
        if not dims:
            return (np.zeros((len(anchors), len(self.ids))),) * 2
        turned = anchors @ rotation(dims)
        low = turned.min(axis=1, keepdims=True)
        step = np.maximum(turned.max(axis=1, keepdims=True) - low, 1e-9) / (2**PLANES - 1)
        levels = np.rint((turned - low) / step).astype(np.int64)
        lost = np.sqrt(((low + step * levels - turned) ** 2).sum(axis=1, keepdims=True))
        counts = np.zeros((len(anchors), len(self.ids)), np.int32)
        for plane in range(PLANES):
            for mine, own in zip(bits_to_words(levels >> plane & 1).T, self.signs.T):
                counts += np.bitwise_count(own & mine[:, None]).astype(np.int32) << plane
        total = (low + step * levels).sum(axis=1, keepdims=True)
        along = (2 * (low * self.ones + step * counts) - total) / np.sqrt(dims)  # the code's own direction
        square = (turned**2).sum(axis=1, keepdims=True)
        across = np.sqrt(np.maximum(0, square - np.maximum(0, np.abs(along) - lost) ** 2))
        spread = self.aligned * lost + np.sqrt(1 - self.aligned**2) * across + 1e-9 * np.sqrt(square)
        return self.norms * (self.aligned * along - spread) - 1e-6, self.norms * (self.aligned * along + spread) + 1e-6

    def scores(self, anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Exact inner products; floating point holds whole numbers up to 2 ** 53."""
        longest = np.linalg.norm(anchors.astype(float), axis=1).max(initial=0) * self.norms[rows].max(initial=0)
        if longest < 2.0**52:
            return (anchors.astype(float) @ self.floats[rows].T).astype(np.int64)
        return anchors @ self.vectors[rows].T


def best_within(scores: np.ndarray, ids: np.ndarray, windows: list[tuple[int, int]], k: int) -> list[np.ndarray]:
    """For each window from a least to a greatest score the places of its ``k`` greatest scores;
    equal ones by id."""
    beyond = int((scores > min(high for _, high in windows)).sum()) + k
    if beyond < len(scores):
        least = np.partition(scores, len(scores) - beyond)[len(scores) - beyond]
        places = np.flatnonzero(scores >= least)
    else:
        places = np.arange(len(scores))
    places = places[np.lexsort((ids[places], -scores[places]))]
    ranked = -scores[places]
    found = []
    for low, high in windows:
        first = np.searchsorted(ranked, -high)
        top = places[first : first + k]
        found.append(top[scores[top] >= low])
    return found


def closest(asks: DataFrame, rows: DataFrame, k: int, same_label: bool) -> DataFrame:
    """``anchor_id, positive_id, vec_id, score, place`` of the ``k`` best rows for every ask.

    An ask is an anchor with its vector and label, a ``positive_id`` that tells its asks apart, and
    the least and greatest score wanted. Every block of anchors meets every block of rows of
    as many components in a task of its own, so neither side is ever whole in one place.
    """

    def search(questions: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        found = [np.zeros((4, 0), np.int64)]
        labels = questions["label"].unique() if len(rows) else []
        for label in labels if same_label else [None] * bool(len(labels)):
            block = Block(rows[rows["label"] == label] if same_label else rows)
            mine = questions[questions["label"] == label] if same_label else questions
            asked = [(anchor, own) for anchor, own in mine.groupby("anchor_id")] if len(block.ids) else []
            for at in range(0, len(asked), ANCHORS_AT_ONCE):
                group = asked[at : at + ANCHORS_AT_ONCE]
                anchors = matrix(pd.Series([own["vector"].iloc[0] for _, own in group]), np.int64)
                least, greatest = (np.array([[f(own[side])] for _, own in group]) for side, f in (("low", min), ("high", max)))
                at_least, at_most = block.bounds(anchors)
                open_pairs = (at_most >= least) & (at_least <= greatest)
                some = np.flatnonzero(open_pairs.any(axis=0))
                scores = block.scores(anchors, some)
                for (anchor, own), fits, exact in zip(group, open_pairs[:, some], scores):
                    fits &= block.ids[some] != anchor if same_label else block.labels[some] != own["label"].iloc[0]
                    ids, exact = block.ids[some[fits]], exact[fits]
                    for name, best in zip(own["positive_id"], best_within(exact, ids, list(zip(own["low"], own["high"])), k)):
                        found.append(np.stack([np.full(len(best), anchor), np.full(len(best), name), ids[best], exact[best]]))
        return pd.DataFrame(np.concatenate(found, axis=1).T, columns=["anchor_id", "positive_id", "vec_id", "score"])

    n_rows, n_anchors = rows.count(), asks.select("anchor_id").distinct().count()
    row_blocks, anchor_blocks = -(-n_rows // ROWS_PER_TASK) or 1, -(-n_anchors // ANCHORS_PER_TASK) or 1
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    part = lambda name, n: F.pmod(F.xxhash64(name), F.lit(n)).cast("int")
    dims = F.octet_length("vector").alias("dims")
    left = asks.select("*", dims, part("anchor_id", anchor_blocks).alias("asked")).select("*", every(row_blocks).alias("held"))
    right = rows.select("*", dims, part("vec_id", row_blocks).alias("held")).select("*", every(anchor_blocks).alias("asked"))
    keys = ("dims", "asked", "held")
    met = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(search, "anchor_id long, positive_id long, vec_id long, score long")
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "vec_id")
    return met.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k)


def whole_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """``vec_id, label`` and the vector in whole steps of ``1 / scale`` with its code."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(finite, F.lit(False))
    # of a repeated id, one row stands
    once = vectors.where(usable).groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(F.min(F.struct("label", "embedding")).alias("row"))

    @F.pandas_udf("vector binary, signs binary, norm double, aligned double")
    def coded(batch: pd.Series) -> pd.DataFrame:
        out = [pd.DataFrame({"vector": [], "signs": [], "norm": [], "aligned": []})]
        for _, alike in batch.groupby(batch.map(len)):
            whole = np.floor(scale * np.stack(alike.to_numpy()).astype(float))
            fits = np.linalg.norm(np.minimum(np.abs(whole), 2.0**31), axis=1) < 2.0**31
            out.append(encode(whole[fits].astype(np.int64)).set_index(alike.index[fits]))
        return pd.concat(out).reindex(batch.index)

    rows = once.select("vec_id", F.col("row.label").cast("long").alias("label"), coded("row.embedding").alias("code"))
    return rows.select("vec_id", "label", "code.*").where("vector is not null")


def mine_hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, least_percent: int = 30, most_percent: int = 90, scale: int = 256
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    Takes ``vec_id``, ``embedding`` and a whole-number ``label``; ``is_anchor`` is a condition on
    ``vec_id``. Scores are inner products of the vectors in whole steps of ``1 / scale``. An
    anchor's positives are the other rows of its label with the greatest scores. Its negatives for
    a positive are the rows of other labels that score best between ``least_percent`` and
    ``most_percent`` of that positive: close enough to teach something, not so close that the
    label is in doubt. Equal scores go by ``vec_id``. All results are exact.

    Left out are rows without id or label, with a null vector or a null or non-finite component,
    and those so long (2 to the 31st steps) that scores don't fit 64 bits. Rows that share an
    id count once. Vectors are compared with those of as many components.
    """
    rows = stored(whole_vectors(vectors, scale))
    anchors = stored(rows.where(is_anchor).select(F.col("vec_id").alias("anchor_id"), "label", "vector"))
    anything = (F.lit(-(2**63) + 1).alias("low"), F.lit(2**63 - 1).alias("high"))
    near = closest(anchors.select("*", F.lit(0).cast("long").alias("positive_id"), *anything), rows, positives, same_label=True)
    near = stored(near.select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")))
    bound = near.where("positive_score >= 0").select(
        "anchor_id",
        "positive_id",
        F.expr(f"({least_percent} * cast(positive_score as decimal(20, 0)) + 99) div 100").alias("low"),
        F.expr(f"({most_percent} * cast(positive_score as decimal(20, 0))) div 100").alias("high"),
    )
    found = closest(bound.join(anchors, "anchor_id"), rows, negatives, same_label=False)
    return found.join(near, ["anchor_id", "positive_id"]).select(
        "anchor_id", "positive_id", F.col("place").alias("rank"), F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
