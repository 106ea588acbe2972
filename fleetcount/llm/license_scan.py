"""License notices in texts, found by MinHash in overlapping windows and confirmed by their word shingles.

Everything is DataFrame functions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: License and a sentence that grants it.
NOTICES = [
    ("MIT", "Released under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("GPL", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("all-rights-reserved", "All rights reserved"),
]
#: Words in a shingle; a shorter notice is one shingle of its own length.
SHINGLE = 5
#: Least probability with which a notice is retrieved, whatever stands around it.
RETRIEVED = 0.99


def words(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def shingles(words: str, size: int) -> str:
    """Hashes of ``size`` words in a row, by position. SQL over an array's name."""
    run = ", ".join(f"element_at({words}, i + {k})" for k in range(1, size + 1))
    return f"if(size({words}) < {size}, array(), transform(sequence(0, size({words}) - {size}), i -> xxhash64({run})))"


def window_shape(length: int, distinct: int, least: float) -> tuple[int, int, int]:
    """Step, window length and number of bands for notices of ``length`` words.

    Some window holds any run of words a quarter longer than the notice. A band agrees with a
    probability of the shingles in common by those in either, so the bands are as many as the
    smallest such share needs: ``least`` of the notice's ``distinct`` shingles in a full window.
    """
    spare = length // 4
    window = length + 2 * spare
    common = max(1, math.ceil(least * distinct - 1e-9))
    share = common / (distinct + window - min(length, SHINGLE) + 1 - common)
    return spare + 1, window, 1 if share >= 1 else math.ceil(math.log(1 - RETRIEVED) / math.log(1 - share))


def band_keys(hashes: str) -> str:
    """The least hash of each of ``bands`` orders. SQL over an array's name."""
    return f"transform(sequence(1, bands), b -> array_min(transform({hashes}, h -> xxhash64(h, b))))"


def scan_licenses(docs: DataFrame, notices: list[tuple[str, str]] = NOTICES, least: float = 0.8) -> DataFrame:
    """``doc_id, license, containment``: a row for each document and license whose notice it holds,
    with the largest share of the notice's shingles found in one window.

    Windows overlap and run over the whole text's words, across line breaks and sentence marks;
    their length follows the notice's. Null and empty texts give no row; rows that share a
    ``doc_id`` are reported together.
    """
    spark = docs.sparkSession
    rows = lambda structs: spark.range(1).select(F.inline(F.array(*structs)))
    texts = rows(F.struct(F.lit(n).alias("license"), F.lit(t).alias("text")) for n, t in notices)
    split = texts.select("license", words(F.col("text")).alias("words")).where("size(words) > 0")
    by_size = " ".join(f"when {k} then {shingles('words', k)}" for k in range(1, SHINGLE + 1))
    known = split.select("license", F.size("words").alias("length"), F.expr(f"array_distinct(case least(size(words), {SHINGLE}) {by_size} end)").alias("wanted")).collect()

    shapes = []
    for length in sorted({r.length for r in known}):
        own = [r.wanted for r in known if r.length == length]
        step, window, bands = (max(x) for x in zip(*(window_shape(length, len(w), least) for w in own)))
        shapes.append((length, min(length, SHINGLE), step, window, bands, sorted({h for w in own for h in w})))
    longs = lambda hashes: F.array(*map(F.lit, hashes)).cast("array<bigint>")
    shape = rows(F.struct(*(F.lit(x).alias(n) for x, n in zip(s, ("length", "size", "step", "window", "bands"))), longs(s[5]).alias("any_wanted")) for s in shapes)
    table = rows(F.struct(F.lit(r.license).alias("license"), F.lit(r.length).alias("length"), longs(r.wanted).alias("wanted")) for r in known)
    table = table.join(F.broadcast(shape.select("length", "bands")), "length").select("license", "length", "wanted", F.posexplode(F.expr(band_keys("wanted"))).alias("band", "key"))

    # a text without any notice's shingle has no window to look at
    sizes = sorted({s[1] for s in shapes})
    hashed = docs.select("doc_id", words(F.col("text")).alias("words")).select("doc_id", F.explode(F.array(*(F.struct(F.lit(k).alias("size"), F.expr(shingles("words", k)).alias("hashes")) for k in sizes))).alias("s"))
    every = {h for s in shapes for h in s[5]}
    near = hashed.select("doc_id", "s.*").where(F.exists("hashes", lambda h: h.isin(every)))
    # windows start at multiples of the step; those around a shingle of a notice are cut
    starts = """array_distinct(flatten(transform(filter(sequence(0, size(hashes) - 1), p -> array_contains(any_wanted, hashes[p])),
        p -> sequence(greatest(0, (p + size - window + step - 1) div step), p div step))))"""
    cut = f"transform({starts}, w -> slice(hashes, int(w * step) + 1, window - size + 1))"
    windows = near.join(F.broadcast(shape), "size").select("doc_id", "length", "bands", F.explode(F.expr(cut)).alias("own"))
    found = windows.select("doc_id", "length", "own", F.posexplode(F.expr(band_keys("own"))).alias("band", "key"))
    share = F.size(F.array_intersect("wanted", "own")) / F.size("wanted")
    verified = found.join(F.broadcast(table), ["length", "band", "key"]).withColumn("containment", share).where(F.col("containment") >= least)
    return verified.groupBy("doc_id", "license").agg(F.max("containment").alias("containment"))
