"""Documents that hold a benchmark item, word for word or with a few edits."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Signs(dict):
    """What a character becomes: punctuation, symbols and white space of any script a space,
    invisible marks such as soft hyphens nothing, and letters, digits and accents themselves."""

    def __missing__(self, code: int) -> int | str | None:
        kind = unicodedata.category(chr(code))
        self[code] = None if kind == "Cf" else " " if kind[0] in "PSZ" or kind == "Cc" else code
        return self[code]


SIGNS = Signs()
MAX_ERROR = 0.05
#: Letters of benchmark text that are searched for in one pass over the documents.
BLOCK_LETTERS = 4_000_000


def plain(text: str | None) -> str:
    return " ".join(text.lower().translate(SIGNS).split()) if text else ""


def cut_pieces(item: str, errors: int) -> list[tuple[int, str]]:
    """``errors + 1`` pieces with their places; so many edits leave one of them untouched."""
    ends = [len(item) * i // (errors + 1) for i in range(errors + 2)]
    return [(a, item[a:b]) for a, b in zip(ends, ends[1:])]


def closest(item: str, text: str) -> int:
    """The fewest edits that turn ``item`` into any part of ``text``: Myers' bit-parallel
    recurrence, a column of the table in one integer."""
    masks: dict[str, int] = {}
    for i, sign in enumerate(item):
        masks[sign] = masks.get(sign, 0) | 1 << i
    full, top = (1 << len(item)) - 1, 1 << (len(item) - 1)
    up, down, now = full, 0, len(item)
    best = now
    for sign in text:
        same = masks.get(sign, 0)
        level = (((same & up) + up) ^ up) | same | down
        more, less = down | (~(level | up) & full), up & level
        now += bool(more & top) - bool(less & top)
        best = min(best, now)
        more, less = more << 1 & full, less << 1 & full
        up, down = less | (~((same | down) | more) & full), more & (same | down)
    return best


class Matcher:
    """Finds items of a bounded block in whole texts."""

    def __init__(self, items: list[tuple[int, str]], max_error: float):
        import ahocorasick

        # with a space at both ends, so that a short item isn't found inside a longer word
        self.items, self.pieces = [(i, f" {text} ") for i, text in items], ahocorasick.Automaton()
        self.errors = [int(len(text) * max_error) for _, text in items]
        held: dict[str, list[tuple[int, int]]] = {}
        for number, (_, text) in enumerate(self.items):
            for at, piece in cut_pieces(text, self.errors[number]):
                held.setdefault(piece, []).append((number, at + len(piece)))
        for piece, uses in held.items():
            self.pieces.add_word(piece, uses)
        self.pieces.make_automaton()

    def find(self, text: str) -> list[tuple[int, int]]:
        """Pairs of item id and fewest edits."""
        found: dict[int, int] = {}
        seen: set[tuple[int, int]] = set()
        text = f" {plain(text)} "
        for end, uses in self.pieces.iter(text):
            for number, item_end in uses:
                start = end + 1 - item_end
                if found.get(number) == 0 or (number, start) in seen:
                    continue
                seen.add((number, start))
                item, errors = self.items[number][1], self.errors[number]
                part = text[max(0, start - errors) : start + len(item) + errors]
                edits = 0 if text.startswith(item, max(0, start)) else closest(item, part)
                if edits <= min(errors, found.get(number, errors)):
                    found[number] = edits
        return [(self.items[number][0], edits) for number, edits in found.items()]


def item_blocks(benchmark: DataFrame) -> Iterator[list[tuple[int, str]]]:
    """The items in blocks of about ``BLOCK_LETTERS``. Null and blank items are left out."""
    items = benchmark.select(F.col("item_id").cast("long"), "text").where(F.length(F.trim("text")) > 0)
    letters = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = -(-letters // BLOCK_LETTERS)
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        if kept := [(r[0], p) for r in rows if (p := plain(r[1]))]:
            yield kept


def leaked_items(text: Column, items: list[tuple[int, str]], max_error: float = MAX_ERROR) -> Column:
    """Array of ``item_id`` and ``edits`` for the items of a block that ``text`` holds."""

    @F.pandas_udf("array<struct<item_id:long,edits:int>>")
    def leaks(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        matcher = Matcher(items, max_error)
        for texts in batches:
            yield pd.Series([[{"item_id": i, "edits": e} for i, e in matcher.find(t)] for t in texts], dtype=object)

    return leaks(text)


def find_leaks(docs: DataFrame, benchmark: DataFrame, max_error: float = MAX_ERROR) -> DataFrame:
    """One row for each document and item it holds: ``doc_id, item_id, edits``.

    Letter case, punctuation and white space don't count; up to ``max_error`` of an item's
    letters may differ. Clean documents, null and empty texts give no row; repeated rows give a
    row each.
    """
    out = docs.sparkSession.createDataFrame([], "doc_id long, item_id long, edits int")
    for items in item_blocks(benchmark):
        found = docs.select("doc_id", leaked_items(F.col("text"), items, max_error).alias("leaks"))
        out = out.unionByName(found.select("doc_id", F.inline("leaks")))
    return out


def drop_leaks(docs: DataFrame, benchmark: DataFrame, max_error: float = MAX_ERROR) -> DataFrame:
    """``docs`` without the rows that hold a benchmark item."""
    for items in item_blocks(benchmark):
        docs = docs.where(F.size(leaked_items(F.col("text"), items, max_error)) == 0)
    return docs
