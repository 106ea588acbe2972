"""Token ids in directly addressable codes: any token is read without decoding its block.

An id is cut into chunks of eight bits. Level 0 holds the lowest chunk of every id; a bitmap
marks the ids that go on, and level 1 holds the next chunk of only those, and so on. A rank
directory counts the marks before each group of 512, so the place of an id in the next level is
one lookup and one short count.

The files are Parquet; each row is one shard of consecutive documents.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetcount.llm.tokens import word_ids

GROUP = 512
#: A shard closes at the first document end after so many ids.
SHARD_IDS = 1 << 20
LEVEL = "struct<chunks:binary,goes_on:binary,ranks:binary>"
SHARDS = f"part int, shard int, shard_start long, n_ids long, doc_ids array<long>, ends array<long>, levels array<{LEVEL}>"


def encode_levels(ids: np.ndarray) -> list[dict]:
    """The levels of an array of unsigned 32-bit ids."""
    levels, rest = [], ids
    while True:
        more = rest > 0xFF
        marks = np.add.reduceat(more, np.arange(0, len(more), GROUP), dtype=np.uint32) if len(more) else more
        ranks = np.concatenate([[0], np.cumsum(marks)[:-1]]) if len(more) else marks
        levels.append({"chunks": rest.astype(np.uint8).tobytes(), "goes_on": np.packbits(more).tobytes(), "ranks": ranks.astype("<u4").tobytes()})
        rest = rest[more] >> 8
        if not len(rest):
            return levels


class Codes:
    """Reads ids of one shard at any places."""

    def __init__(self, levels):
        self.levels = [
            (np.frombuffer(x["chunks"], np.uint8), np.frombuffer(x["goes_on"], np.uint8), np.frombuffer(x["ranks"], "<u4"))
            for x in levels
        ]

    def __getitem__(self, place: int) -> int:
        """One id, by one rank lookup a level."""
        value = 0
        for depth, (chunks, goes_on, ranks) in enumerate(self.levels):
            value |= int(chunks[place]) << (8 * depth)
            if not goes_on[place >> 3] >> (7 - (place & 7)) & 1:
                break
            group = place // GROUP
            before = np.unpackbits(goes_on[group * GROUP // 8 : (place >> 3) + 1])[: place - group * GROUP]
            place = int(ranks[group]) + int(before.sum())
        return value

    def all(self) -> np.ndarray:
        """Every id in order."""
        ids, places = np.zeros(len(self.levels[0][0]), "<u4"), slice(None)
        for depth, (chunks, goes_on, _) in enumerate(self.levels):
            ids[places] |= chunks.astype("<u4") << np.uint32(8 * depth)
            on = np.flatnonzero(np.unpackbits(goes_on, count=len(chunks)))
            places = on if depth == 0 else places[on]
        return ids


def write_token_codes(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int = 0) -> None:
    """Encode every whole ``text``, append ``end_id``, and write the ids in order of ``doc_id``.

    A null text is empty and a null ``doc_id`` comes first; documents that share a ``doc_id`` are
    all kept. Other columns are not read. An empty table gives an empty folder of shards.
    """

    def shards(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words, part, shard, start = word_ids(tokenizer_file), TaskContext.get().partitionId(), 0, 0
        end = np.array([end_id], "<u4").tobytes()
        names, ends, held, size = [], [], [], 0

        def row() -> pd.DataFrame:
            levels = encode_levels(np.frombuffer(b"".join(held), "<u4"))
            return pd.DataFrame({"part": [part], "shard": [shard], "shard_start": [start], "n_ids": [size], "doc_ids": [names], "ends": [ends], "levels": [levels]})

        for frame in frames:
            for doc_id, text in zip(frame["doc_id"].astype("Int64"), frame["text"]):
                ids = words.encode(text) + end
                held.append(ids)
                size += len(ids) // 4
                names.append(None if doc_id is pd.NA else doc_id)
                ends.append(size)
                if size >= SHARD_IDS:
                    yield row()
                    shard, start = shard + 1, start + size
                    names, ends, held, size = [], [], [], 0
        if names:
            yield row()

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInPandas(shards, SHARDS).write.parquet(folder)


def read_token_codes(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document, from the files alone: ``doc_id``, ``start`` (ids of all documents
    before it), ``n_tokens`` and ``ids_crc32`` (of the ids as little-endian unsigned 32-bit)."""
    shards = spark.read.schema(SHARDS).parquet(folder)
    # one row for each writing task; the shards themselves never meet in one place
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = shards.groupBy("part").agg(F.sum("n_ids").alias("ids")).select("part", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("part_start"))

    def documents(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for part, start, names, ends, levels in zip(frame["part"], frame["shard_start"], frame["doc_ids"], frame["ends"], frame["levels"]):
                ids = Codes(levels).all()
                ends = np.asarray(ends, np.int64)
                starts = np.concatenate([[0], ends[:-1]])
                yield pd.DataFrame({
                    "part": part, "doc_id": pd.array([None if x != x else x for x in names], "Int64"), "start": start + starts, "n_tokens": ends - starts,
                    "ids_crc32": [zlib.crc32(ids[a:b]) for a, b in zip(starts, ends)],
                })

    found = shards.mapInPandas(documents, "part int, doc_id long, start long, n_tokens long, ids_crc32 long")
    return found.join(parts, "part").select("doc_id", (F.col("start") + F.col("part_start")).alias("start"), "n_tokens", "ids_crc32")
