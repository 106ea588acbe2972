"""Near-duplicate documents by SimHash fingerprints and a self-join of binary tries.

Two fingerprints link if at most ``max_bits`` of their 64 bits differ. The bits are cut into
``max_bits + 1`` sections, and there is a trie for each section that comes first. Of two linked
fingerprints, some trie sees the differences late: after each of its sections at most
``sections passed * max_bits / (max_bits + 1)`` bits differ (a pigeonhole argument on the circle of
sections). So the first section agrees, which deals the tries out to tasks, and most node pairs
are given up early, without losing a link.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetcount.llm.components import connected_components
from fleetcount.llm.storage import stored

BITS = 64
#: Node pairs looked at together; more wait their turn, so memory stays bounded.
PAIRS = 1 << 20


def simhash(text: str | None, words: int) -> int:
    """The fingerprint of a whole text: a bit is 1 if set in over half of the shingle hashes."""
    from xxhash import xxh64_intdigest

    parts = text.encode("utf-8", "replace").lower().split() if text else []
    if not parts:
        return 0
    line, ends = b" ".join(parts), np.cumsum([len(p) + 1 for p in parts]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = max(1, len(parts) - words + 1)
    stops = ends[words - 1 :] if len(parts) >= words else ends[-1:]
    hashes = np.array([xxh64_intdigest(line[a:b], 42) for a, b in zip(starts[:last].tolist(), stops.tolist())], ">u8")
    ones = np.unpackbits(hashes.view(np.uint8)).reshape(-1, BITS).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprint(text: Column, words: int) -> Column:
    """16 hexadecimal digits for each text; a text without words gives zeros."""

    @F.pandas_udf("string")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series([f"{simhash(t if isinstance(t, str) else None, words):016x}" for t in texts], dtype=object)

    return fingerprints(text)


class Groups:
    """Which rows are known to hang together; the smallest row number names a group."""

    def __init__(self, n: int):
        self.of = np.arange(n)

    def join(self, a: np.ndarray, b: np.ndarray) -> None:
        while True:
            x, y = self.of[a], self.of[b]
            apart = x != y
            if not apart.any():
                return
            a, b, x, y = a[apart], b[apart], x[apart], y[apart]
            np.minimum.at(self.of, np.maximum(x, y), np.minimum(x, y))
            while (up := self.of[self.of]).tobytes() != self.of.tobytes():
                self.of = up


def join_tries(trie: np.ndarray, values: np.ndarray, widths: np.ndarray, max_bits: int) -> np.ndarray:
    """A group number per row. ``trie`` tells the rows' tries apart (all rows of one agree in
    their first section); rows are sorted by trie and value. ``widths``: sections of each trie."""
    n = len(values)
    groups = Groups(n)
    near = np.flatnonzero((trie[1:] == trie[:-1]) & (np.bitwise_count(values[1:] ^ values[:-1]) <= max_bits))
    groups.join(near, near + 1)
    first = np.flatnonzero(np.concatenate([[True], trie[1:] != trie[:-1]]))
    ends = np.append(first[1:], n)
    # a node is a range of rows; a pair holds two nodes of one trie, the bit to look at and the differences so far
    waiting = [(BITS - 1, first, ends, first, ends, np.zeros(len(first), np.int64))]
    while waiting:
        bit, a, a_end, b, b_end, differ = waiting.pop()
        if len(a) > PAIRS:
            half = len(a) // 2
            waiting += [(bit, *(x[:half] for x in (a, a_end, b, b_end, differ))), (bit, *(x[half:] for x in (a, a_end, b, b_end, differ)))]
            continue
        # nothing to gain where both nodes lie in one group already
        steps = np.concatenate([[0], np.cumsum(groups.of[1:] != groups.of[:-1])])
        done = (steps[a] == steps[a_end - 1]) & (steps[b] == steps[b_end - 1]) & (groups.of[a] == groups.of[b])
        single = ~done & (a_end - a == 1) & (b_end - b == 1)
        hit = single & (np.bitwise_count(values[a] ^ values[b]) <= max_bits)
        groups.join(a[hit], b[hit])
        go = ~(done | single)
        a, a_end, b, b_end, differ = (x[go] for x in (a, a_end, b, b_end, differ))
        if not len(a) or bit < 0:
            continue
        mids = []
        for low, high in ((a, a_end), (b, b_end)):
            mids.append(split(values, low, high, np.uint64(bit)))
        (am, bm), same = mids, a == b
        children = [(a, am, b, bm, differ), (am, a_end, bm, b_end, differ), (a, am, bm, b_end, differ + 1), (am, a_end, b, bm, differ + 1)]
        children[3] = tuple(x[~same] for x in children[3])
        a, a_end, b, b_end, differ = (np.concatenate(x) for x in zip(*children))
        passed = np.searchsorted(np.cumsum(widths), BITS - bit, "left") + 1  # sections begun
        budget = passed * max_bits // (max_bits + 1)
        keep = (a < a_end) & (b < b_end) & (differ <= budget)
        waiting.append((bit - 1, *(x[keep] for x in (a, a_end, b, b_end, differ))))
    return groups.of


def split(values: np.ndarray, low: np.ndarray, high: np.ndarray, bit: np.uint64) -> np.ndarray:
    """For each range of sorted values that agree above ``bit``: the first row where it is 1."""
    low, high = low.copy(), high.copy()
    while (open_ := low < high).any():
        middle = (low + high) // 2
        one = (values[np.minimum(middle, len(values) - 1)] >> bit & np.uint64(1)).astype(bool)
        high = np.where(open_ & one, middle, high)
        low = np.where(open_ & ~one, middle + 1, low)
    return low


def link_fingerprints(prints: DataFrame, max_bits: int) -> DataFrame:
    """Edges ``a, b`` between rows of distinct ``fingerprint`` and ``node``, enough to connect all
    that link: each task ties its rows to one row of their group, never every pair."""
    sections = max_bits + 1
    widths = [BITS // sections + (i < BITS % sections) for i in range(sections)]
    starts = [sum(widths[:i]) for i in range(sections)]

    def edges(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat([pd.DataFrame({"first": [], "bits": [], "node": []}, dtype="int64"), *frames], ignore_index=True)
        bits, node = rows["bits"].to_numpy(np.int64).view(np.uint64), rows["node"].to_numpy(np.int64)
        for first, at in rows.groupby("first").indices.items():
            turn = np.uint64(starts[first])
            turned = bits[at] << turn | (bits[at] >> np.uint64(BITS - starts[first]) if starts[first] else np.uint64(0))
            order = np.argsort(turned)
            turned, own = turned[order], node[at][order]
            group = join_tries(turned >> np.uint64(BITS - widths[first]), turned, np.array(widths[first:] + widths[:first]), max_bits)
            tied = group != np.arange(len(group))
            yield pd.DataFrame({"a": own[tied], "b": own[group[tied]]})

    bits = F.conv("fingerprint", 16, -10).cast("long")
    tries = F.explode(F.array(*(F.struct(F.lit(i).alias("first"), F.substring(F.lpad(F.conv("fingerprint", 16, 2), BITS, "0"), starts[i] + 1, widths[i]).alias("section")) for i in range(sections))))
    dealt = prints.select(bits.alias("bits"), "node", tries.alias("trie")).repartition("trie").select("trie.first", "bits", "node")
    return dealt.mapInPandas(edges, "a long, b long")


def near_duplicates(docs: DataFrame, words: int = 4, max_bits: int = 4) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``docs``.

    The component is the smallest ``doc_id`` reachable over links, its own included. Null, blank
    and empty texts have fingerprint zero and link like others; a row whose ``doc_id`` is null
    takes part in no link and has component null unless another row shares its fingerprint.
    """
    rows = stored(docs.select("doc_id", fingerprint(F.col("text"), words).alias("fingerprint")))
    prints = stored(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("node")).where("node is not null"))
    found = connected_components(link_fingerprints(prints, max_bits))
    named = prints.join(found, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    return rows.join(named, "fingerprint", "left").select("doc_id", "fingerprint", "component_id")


def keep_one_of_each(docs: DataFrame, words: int = 4, max_bits: int = 4) -> DataFrame:
    """``docs`` with one row of each component: the one with the smallest ``doc_id``. Of rows that
    share this ``doc_id``, one stays. Rows without a ``doc_id`` stay."""
    groups = near_duplicates(docs.where("doc_id is not null"), words, max_bits)
    heads = stored(groups.where("doc_id = component_id").groupBy("doc_id").count())
    # the heads grow with the table, so they are never broadcast
    out = docs.join(heads.where("count = 1").hint("merge"), "doc_id", "left_semi").unionByName(docs.where("doc_id is null"))
    often = heads.where("count > 1")
    if not often.isEmpty():
        out = out.unionByName(docs.join(often.hint("merge"), "doc_id", "left_semi").dropDuplicates(["doc_id"]))
    return out.select(docs.columns)
