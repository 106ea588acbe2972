import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetcount.llm import hard_negatives


def plain_negatives(rows, is_anchor, positives, negatives):
    """All scores of all rows. ``rows``: (id, label, whole vector)."""
    out = set()
    for anchor, label, vector in (r for r in rows if is_anchor(r[0])):
        ranked = sorted(((-int(v @ vector), i, other) for i, other, v in rows if i != anchor and len(v) == len(vector)))
        for p, positive, _ in [r for r in ranked if r[2] == label][:positives]:
            fits = [r for r in ranked if r[2] != label and 30 * -p <= 100 * -r[0] <= 90 * -p][:negatives]
            out |= {(anchor, positive, k, i, -p, -s) for k, (s, i, _) in enumerate(fits, 1)}
    return out


@pytest.mark.parametrize("block", [40, 16_384])
def test_equals_comparing_everything(spark, monkeypatch, block):
    monkeypatch.setattr(hard_negatives, "ROWS_PER_TASK", block)
    monkeypatch.setattr(hard_negatives, "ANCHORS_PER_TASK", max(5, block // 8))
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(4, 19))
    rows = [(i, int(i % 9 and i % 4), (centres[i % 4] + draw.normal(size=19)).tolist()) for i in range(300)]
    rows += [(300 + i, i % 3, rows[10][2]) for i in range(30)]  # equal vectors: ties
    rows += [(400 + i, i % 2, [0.0] * 19) for i in range(11)] + [(420 + i, i % 2, [1.0, float(i)]) for i in range(12)] + [(440 + i, i % 2, []) for i in range(3)]  # other lengths
    whole = [(i, label, np.floor(256 * np.array(v)).astype(np.int64)) for i, label, v in rows]
    odd = [(None, 1, [1.0] * 19), (900, None, [1.0] * 19), (910, 1, None), (920, 1, [float("nan")] * 19), (930, 1, [float("inf")] * 19), (940, 1, [1e300] * 19), (950, 1, [None] * 19)]
    table = spark.createDataFrame(rows + odd + rows[:7], "vec_id long, label int, embedding array<double>").withColumn("score", F.lit("clash"))
    found = hard_negatives.mine_hard_negatives(table, F.col("vec_id") % 10 == 0, positives=3, negatives=6)
    got = [tuple(r) for r in found.collect()]
    assert len(got) == len(set(got)) and set(got) == plain_negatives(whole, lambda i: i % 10 == 0, 3, 6) and got


def test_bounds_hold_and_rule_rows_out():
    draw = np.random.default_rng(5)
    vectors = (256 * draw.normal(size=(3_000, 64))).astype(np.int64)
    vectors[1_000:] += vectors[0] * 8  # a far group
    block = hard_negatives.Block(hard_negatives.encode(vectors).assign(vec_id=range(3_000), label=0))
    low, high = block.bounds(vectors[:50])
    exact = vectors[:50] @ vectors.T
    assert (block.scores(vectors[:50], np.arange(3_000)) == exact).all()
    assert ((low <= exact) & (exact <= high)).all()
    assert np.corrcoef((low + high)[1, :1_000], exact[1, :1_000])[0, 1] > 0.7
    assert (high[0, 1:1_000] < np.sort(exact[0])[-10]).mean() > 0.9  # ruled out without a score


def test_no_rows(spark):
    table = spark.createDataFrame([], "vec_id long, label int, embedding array<float>")
    assert hard_negatives.mine_hard_negatives(table, F.col("vec_id") % 10 == 0).collect() == []
