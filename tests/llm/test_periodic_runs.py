import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fleetcount.llm import periodic_runs


def plain_runs(words, least_words, least_repeats):
    """Every stretch with every period, one by one."""
    out = []
    for period in range(1, len(words) // least_repeats + 1):
        start = None
        for i in range(period, len(words) + 1):
            same = i < len(words) and words[i] == words[i - period]
            if same and start is None:
                start = i - period
            if not same and start is not None:
                smaller = any(all(words[j] == words[j - p] for j in range(start + p, i)) for p in range(1, period))
                if i - start >= max(least_words, least_repeats * period) and not smaller:
                    out.append((start, i - start, period))
                start = None
    return sorted(out, key=lambda run: (run[0], run[2]))


repeated = st.tuples(st.lists(st.integers(0, 3), max_size=8), st.integers(0, 7)).map(lambda t: t[0] * t[1])


@settings(max_examples=1500, deadline=None)
@given(st.lists(repeated, max_size=5).map(lambda parts: sum(parts, [])), st.sampled_from([(6, 4), (2, 2), (4, 3), (1, 5)]))
def test_runs_equal_plain_search(words, least):
    assert periodic_runs.find_runs(words, *least) == plain_runs(words, *least)


def test_texts(spark):
    draw = random.Random(4)
    base = [f"w{draw.randrange(900)}" for _ in range(4_000)]
    texts = [None, "", " \n\t", "one", "a b a b a b a b a b c", "x x x x x x", "x y x y", " ".join(base + base[-37:] * 5 + ["end"]), "z " * 50_000]
    rows = [(i, t, "clash") for i, t in enumerate(texts)] + [(4, texts[4], "clash")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    found = docs.select("doc_id", periodic_runs.collapse_runs(F.col("text")).alias("found"))
    got = {r.doc_id: ([tuple(run) for run in r.found.runs], r.found.collapsed) for r in found.collect()}
    assert found.count() == len(rows) and found.where("false").count() == 0
    assert all(got[i] == ([], "") for i in (0, 1, 2)) and got[3] == ([], "one")
    assert got[4] == ([(0, 10, 2)], "a b c") and got[5] == ([(0, 6, 1)], "x")
    assert got[6] == ([], "x y x y")  # only ASCII white space parts words
    runs, left = got[7]
    assert (4_000 - 37, 37 * 6, 37) in runs and left.split() == base + ["end"]
    assert got[8] == ([(0, 50_000, 1)], "z")
