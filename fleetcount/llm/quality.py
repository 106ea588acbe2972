"""Document quality from pairwise preferences (Bradley-Terry)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType

from fleetcount.llm.storage import stored

#: Kinds of bytes: other symbols, white space, line breaks, capitals, small letters, digits,
#: sentence marks, and parts of letters beyond ASCII.
KINDS = np.zeros(256, np.uint8)
for kind, signs in enumerate((b" \t", b"\n\r", bytes(range(65, 91)), bytes(range(97, 123)), b"0123456789", b".,;:'\"?()-", bytes(range(128, 256))), 1):
    KINDS[list(signs)] = kind
N_FEATURES = 64 + 2


def text_features(texts: pd.Series) -> np.ndarray:
    """A row per text: how often each kind of byte follows each other kind, and how much the
    words repeat. Whole texts are read; a null or empty text gives zeros."""
    raw = [b"" if t is None or t != t else t.encode("utf-8", "replace") for t in texts]
    out = np.zeros((len(raw), N_FEATURES), np.float32)
    for i, text in enumerate(raw):
        if not text:
            continue
        kinds = KINDS[np.frombuffer(b"\n" + text, np.uint8)]
        out[i, :64] = np.sqrt(np.bincount(kinds[:-1] * np.uint8(8) + kinds[1:], minlength=64) / len(text))
        words = text.split()
        if words:
            out[i, 64] = sum(map(bytes.__eq__, words, words[1:])) / len(words)
            out[i, 65] = len(set(words)) ** 0.5 / len(words) ** 0.5
    return out


@F.pandas_udf(ArrayType(FloatType()))
def features(texts: pd.Series) -> pd.Series:
    return pd.Series(list(text_features(texts)))


def fit_preferences(better: np.ndarray, worse: np.ndarray, pairs: int = 40_000, steps: int = 400, ridge: float = 1e-4) -> np.ndarray:
    """Weights under which the better text of a pair gets the higher score: logistic loss on the
    difference of the pair's features, by gradient descent with momentum."""
    draw = np.random.default_rng(7)
    gap = better[draw.integers(len(better), size=pairs)] - worse[draw.integers(len(worse), size=pairs)]
    weights, speed = np.zeros(gap.shape[1]), np.zeros(gap.shape[1])
    for _ in range(steps):
        wrong = 1 / (1 + np.exp(np.clip(gap @ weights, -50, 50)))
        speed = 0.9 * speed + wrong @ gap / pairs - ridge * weights
        weights += 2.0 * speed
    return weights


@dataclass
class QualityModel:
    """``weights`` of the features and the raw score at the cut between good and bad."""

    weights: np.ndarray
    cut: float

    def score(self, features: Column) -> Column:
        """0 to 1; 0.5 and more is good."""
        weights, cut = self.weights, self.cut

        @F.pandas_udf("double")
        def scored(rows: pd.Series) -> pd.Series:
            raw = np.stack(rows.to_numpy()) @ weights - cut if len(rows) else np.zeros(0)
            return pd.Series(1 / (1 + np.exp(-np.clip(raw, -500, 500))))

        return scored(features)


def fit_quality(labelled: DataFrame, max_rows: int = 20_000) -> QualityModel:
    """Learn from ``features`` and ``quality`` (1 good, 0 bad; others are left out).

    The weights come from about ``max_rows`` rows of each label at most, drawn by a hash; copies
    count once there, so a large group of them can't fill the sample. The cut is the quantile of
    the scores of all labelled rows that puts the fewest of them on the wrong side, so a few wrong
    labels don't move it. Without rows of both labels every text is good.
    """
    counts = {r["quality"]: r["count"] for r in labelled.where("quality in (0, 1)").groupBy("quality").count().collect()}
    sides = []
    for label in (1, 0):
        # drawn where the rows are, so no task sends more than its share
        share = min(1.0, max_rows / max(1, counts.get(label, 0)))
        drawn = (F.col("quality") == label) & (F.pmod(F.xxhash64("features"), F.lit(1_000_000)) < int(share * 1_000_000))
        sides.append(labelled.where(drawn).select("features").distinct().toPandas()["features"])
    if not all(map(len, sides)):
        return QualityModel(np.zeros(N_FEATURES), -1.0)
    weights = fit_preferences(*(np.unique(np.stack(s.to_numpy()), axis=0).astype(float) for s in sides))
    raw = F.aggregate(
        F.zip_with("features", F.array(*map(F.lit, weights.tolist())), lambda x, w: x.cast("double") * w), F.lit(0.0), lambda a, b: a + b
    )
    scored = stored(labelled.where("quality in (0, 1)").select("quality", raw.alias("raw")))
    return QualityModel(weights, best_cut(scored))


def best_cut(scored: DataFrame, steps: int = 1000) -> float:
    """The score between two of ``steps`` quantiles that parts ``quality`` 0 and 1 with the fewest
    errors; in the middle of a stretch where several do equally well."""
    quantiles = np.unique(scored.agg(F.percentile_approx("raw", [i / steps for i in range(steps + 1)], 100 * steps)).first()[0])
    cuts = np.concatenate([quantiles[:1], (quantiles[:-1] + quantiles[1:]) / 2])

    @F.pandas_udf("int")
    def cuts_below(raw: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(cuts, raw, side="right").astype("int32"))

    counts = np.zeros((2, len(cuts) + 1), np.int64)
    for row in scored.groupBy("quality", cuts_below("raw").alias("below")).count().collect():
        counts[int(row["quality"]), row["below"]] = row["count"]
    lost = np.cumsum(counts[1])[:-1]  # good ones below each cut
    kept = counts[0].sum() - np.cumsum(counts[0])[:-1]  # bad ones above it
    errors = lost + kept
    first = last = int(errors.argmin())
    while last + 1 < len(cuts) and errors[last + 1] == errors[first]:
        last += 1
    return float(cuts[first] + cuts[last]) / 2


def with_quality(docs: DataFrame, labels: DataFrame, learn_from: Column) -> DataFrame:
    """``docs`` as ``doc_id`` and a ``score`` of 0 to 1 per row, learned from the labelled rows
    where ``learn_from`` holds. Texts are read once; the rest works on the features."""
    rows = stored(docs.select("doc_id", features("text").alias("features")))
    labelled = rows.where(learn_from).join(labels.select("doc_id", "quality"), "doc_id").select("features", "quality")
    return rows.select("doc_id", fit_quality(stored(labelled)).score(F.col("features")).alias("score"))


def keep_good(docs: DataFrame, labels: DataFrame, learn_from: Column) -> DataFrame:
    """The rows of ``docs`` whose text scores 0.5 or more, with their columns as they are."""
    # texts don't go through the join, only their features
    rows = stored(docs.where(learn_from).select("doc_id", features("text").alias("features")))
    model = fit_quality(stored(rows.join(labels.select("doc_id", "quality"), "doc_id").select("features", "quality")))
    return docs.where(model.score(features("text")) >= 0.5)
