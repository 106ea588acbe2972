"""Documents packed into training sequences with as little empty room as possible."""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetcount.llm.storage import stored
from fleetcount.llm.tokens import word_ids

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
#: Full sequences' worth of ids that one task packs; every task leaves one part-filled sequence at most or so.
SEQUENCES_PER_TASK = 4000


def cut_documents(docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int) -> DataFrame:
    """Each document's ids and ``end_id``, cut into pieces of ``capacity`` only where longer."""

    def pieces(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words, end = word_ids(tokenizer_file), np.array([end_id], "<u4").tobytes()
        for frame in frames:
            rows = []
            for doc_id, text in zip(frame["doc_id"].astype("Int64"), frame["text"]):
                ids = words.encode(text) + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            out = pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])
            yield out.astype({"doc_id": "Int64"})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(pieces, PIECES)


def best_fit(lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Longest first, each into the fullest bin that still has room."""
    bins: list[list[int]] = []
    rooms: list[tuple[int, int]] = []  # (room left, bin), sorted
    for item in np.argsort(-lengths, kind="stable"):
        size = int(lengths[item])
        at = bisect_left(rooms, (size, -1))
        if at < len(rooms):
            room, number = rooms.pop(at)
        else:
            room, number = capacity, len(bins)
            bins.append([])
        bins[number].append(int(item))
        if room > size:
            insort(rooms, (room - size, number))
    return bins


def local_search(bins: list[list[int]], lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Empty the least filled bin again and again by moves and exchanges with other underfull bins.

    A document moves to a bin with room for it; or it changes places with one shorter document,
    or with two that are shorter together, so that the other bin gets fuller. Every step raises
    the sum of squared fills, so the search ends; it stops when the least filled bin can't give
    anything more, or at the fewest bins that the total length allows.
    """
    least = -(-int(lengths.sum()) // capacity)
    fill = np.array([int(lengths[b].sum()) for b in bins], np.int64)
    alive = len(bins)
    while alive > least:
        under = np.flatnonzero((fill > 0) & (fill < capacity))
        if len(under) < 2:
            break
        victim = int(under[np.argmin(fill[under])])
        others = under[under != victim]
        owner = np.repeat(others, [len(bins[b]) for b in others])
        items = np.concatenate([bins[b] for b in others]).astype(np.int64)
        sizes, room = lengths[items], capacity - fill[owner]
        changed = False
        for item in sorted(bins[victim], key=lambda i: -lengths[i]):
            size = int(lengths[item])
            fits = others[capacity - fill[others] >= size]
            if len(fits):  # move
                target, back = int(fits[np.argmax(fill[fits])]), []
            else:
                gain = np.where((sizes < size) & (size - sizes <= room), size - sizes, 0)
                best = int(np.argmax(gain))
                target, back = int(owner[best]), [int(items[best])] if gain[best] else []
                for b in others[np.argsort(fill[others])] if not back else ():  # two for one
                    own = np.array(bins[b])
                    both = lengths[own][:, None] + lengths[own][None, :]
                    np.fill_diagonal(both, capacity + size)
                    up = np.where((both < size) & (size - both <= capacity - fill[b]), size - both, 0)
                    if up.max(initial=0) > 0:
                        x, y = np.unravel_index(np.argmax(up), up.shape)
                        target, back = int(b), [int(own[x]), int(own[y])]
                        break
                if not back:
                    continue
            bins[victim].remove(item)
            bins[target].append(item)
            for x in back:
                bins[target].remove(x)
                bins[victim].append(x)
            moved = size - int(lengths[back].sum()) if back else size
            fill[target] += moved
            fill[victim] -= moved
            changed = True
            break
        if not changed:
            break
        alive -= fill[victim] == 0
    return [b for b in bins if b]


def pack_documents(docs: DataFrame, tokenizer_file: str, end_id: int = 1, capacity: int = 4096) -> DataFrame:
    """Pack all documents into sequences of at most ``capacity`` ids.

    Returns ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``; see the columns'
    use in the README. A null or empty text is its end id alone; repeated rows are packed as often
    as they occur; other columns are not read; an empty table gives an empty result.

    Full pieces are sequences as they are. The others are dealt at random to tasks of a fixed
    share of ids each, so a task's memory does not grow with the table.
    """
    pieces = stored(cut_documents(docs, tokenizer_file, end_id, capacity))
    total = pieces.where(F.col("length") < capacity).agg(F.sum("length")).first()[0] or 0
    tasks = max(1, round(total / (SEQUENCES_PER_TASK * capacity)))
    full = F.col("length") == capacity
    numbered = pieces.withColumn("row", F.monotonically_increasing_id())
    task = F.pmod(F.xxhash64("row"), F.lit(tasks)).cast("int")

    def pack(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values("row", ignore_index=True)
        lengths = frame["length"].to_numpy(np.int64)
        bins = local_search(best_fit(lengths, capacity), lengths, capacity)
        items = np.concatenate([np.asarray(b) for b in bins])
        number = np.repeat(np.arange(len(bins)), [len(b) for b in bins])
        offsets = np.concatenate([np.cumsum(lengths[b]) - lengths[b] for b in bins])
        out = frame.iloc[items].copy()
        # even numbers here, odd ones for the full pieces
        out["sequence_id"] = 2 * (frame["task"].iloc[0] + number.astype(np.int64) * tasks)
        out["offset"] = offsets
        return out[[*columns, "sequence_id", "offset"]]

    columns = ["doc_id", "piece", "start", "length", "ids_crc32"]
    packed = numbered.where(~full).withColumn("task", task).groupBy("task").applyInPandas(pack, f"{PIECES}, sequence_id long, offset long")
    alone = numbered.where(full).select(*columns, (2 * F.col("row") + 1).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    return packed.unionByName(alone)
