"""Language identification by compression: text is shortest with its own language's dictionary."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: ASCII letters in lower case, other ASCII signs as spaces, parts of other letters as they are.
LETTERS_ONLY = bytes(b | 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256))
UNKNOWN = "und"
#: Bytes that are compressed at a time, so that the dictionary counts in long texts too.
BLOCK = 4096


def plain_words(text: str) -> bytes:
    """Letters only, words apart by one space."""
    return b" ".join(text.encode("utf-8", "replace").translate(LETTERS_ONLY).split())


def learn_dictionaries(docs: DataFrame, rows: int = 400, size: int = 110_000) -> dict[str, bytes]:
    """Raw dictionary content per ``lang``, from about ``rows`` distinct texts of each language, drawn
    by a hash of the text, and ``size`` bytes at most. A long text gives one piece, from anywhere in
    it, so that openings shared by many texts don't fill the dictionary. Rows without a language or
    text are left out."""
    known = docs.where(F.col("lang").isNotNull() & (F.length("text") > 0)).select("lang", "text")
    counts = {r["lang"]: r["count"] for r in known.groupBy("lang").agg(F.count_distinct(F.xxhash64("text")).alias("count")).collect()}
    if not counts:
        return {}
    share = F.create_map(*(F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, rows / n))))
    drawn = known.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000)
    each = size // rows * 4  # of one text, so that one long text doesn't fill the dictionary
    start = F.pmod(F.xxhash64("text", F.lit("start")), F.greatest(F.length("text") - each, F.lit(0)) + 1) + 1
    drawn = drawn.select("lang", F.substring("text", start.cast("int"), each).alias("text")).dropDuplicates().orderBy(F.xxhash64("text")).toPandas()
    texts = {lang: b" ".join(map(plain_words, group))[:size] for lang, group in drawn.groupby("lang")["text"]}
    return {lang: text for lang, text in sorted(texts.items()) if len(text) >= 8}


@lru_cache(maxsize=2)
def compressors(dictionaries: tuple[tuple[str, bytes], ...]) -> list:
    import zstandard

    out = []
    for _, content in dictionaries:
        own = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        own.precompute_compress(level=3)
        out.append(zstandard.ZstdCompressor(dict_data=own, write_content_size=False, write_checksum=False, write_dict_id=False))
    return out


def identify(text: Column, dictionaries: dict[str, bytes]) -> Column:
    """A struct of ``lang``, ``score`` (0 to 1) and ``margin``: by how much of its size the
    second-best dictionary is worse. Without a letter, or without dictionaries: und, 0 and 0.
    Equal sizes go to the language that comes first by name."""
    known = tuple(sorted(dictionaries.items()))

    @F.pandas_udf("lang string, score double, margin double")
    def identified(texts: pd.Series) -> pd.DataFrame:
        tools, rows = compressors(known), []
        for text in texts:
            if not known or text is None or text != text or not any(map(str.isalpha, text)):
                rows.append((UNKNOWN, 0.0, 0.0))
                continue
            words = plain_words(text)
            blocks = [words[i : i + BLOCK] for i in range(0, len(words), BLOCK)] or [b""]
            sizes = np.array([sum(len(tool.compress(b)) for b in blocks) for tool in tools], float)
            best = int(sizes.argmin())
            worse = (sizes - sizes[best]) / sizes[best]
            rows.append((known[best][0], float(1 / np.exp(-50 * worse).sum()), float(np.partition(worse, 1)[1]) if len(worse) > 1 else 1.0))
        return pd.DataFrame(rows, columns=["lang", "score", "margin"])

    return identified(text)


def keep_identified(docs: DataFrame, learn_from: Column, min_margin: float = 0.002) -> DataFrame:
    """The rows of ``docs`` whose language is clear: texts without a letter go, and those whose
    two best dictionaries differ by less than ``min_margin`` of the size."""
    found = identify(F.col("text"), learn_dictionaries(docs.where(learn_from)))
    return docs.where(found["margin"] >= min_margin)
