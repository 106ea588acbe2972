"""Corpus operators against plain versions of themselves, on small made-up rows with odd ones."""

import gzip
import math
import os
import random
import re
import zlib

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from fleetcount.llm import components, decontamination, language, license_scan, neighbours, packing, quality, simhash, token_codes, tokens, url_trust, warc
from fleetcount.llm.storage import shared_folder

WORDS = "alpha bravo cargo delta early fjord grape hotel igloo jolly kiosk lemon mango north ocean piano quilt river sugar tiger".split()
BYTES = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
LOWER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
ODD_TEXTS = [None, "", " ", "\n\n", "a", "a  b", "x\ty \n", "<|endoftext|> z", "Ünïcode é́ İ ΑΣ", "don't", "\0a b", "!!! ???", "日本語 テキスト"]


def prose(seed: int, n: int) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Odd texts, copies, near copies, a long text, repeated rows, and columns with clashing names."""
    texts = [*ODD_TEXTS, *(prose(i, 40 + i) for i in range(40)), *(prose(3, 43) for _ in range(6)), prose(5, 400), prose(5, 400) + " end", prose(9, 30_000)]
    rows = [(i, t, "en", i, "x", 1.0) for i, t in enumerate(texts)]
    rows += [rows[20], (None, "no id", None, None, None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, row long, component_id string, score double").repartition(3)


def empty(docs):
    return docs.where("false")


def ids_of(tokenizer, text, end):
    return np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, end], "<u4")


@pytest.mark.parametrize("name", [BYTES, LOWER])
def test_words_encode_like_whole_texts(name):
    words, draw = tokens.WordIds(name), random.Random(1)
    texts = [t for t in ODD_TEXTS if t] + ["".join(draw.choice(" \n\ta'sSé1.,<|>") for _ in range(25)) for _ in range(500)]
    for text in texts:
        assert words.encode(text) == words.by_library(text), text


def test_token_codes_round_trip(spark, docs):
    from tokenizers import Tokenizer

    tokenizer, folder = Tokenizer.from_file(BYTES), shared_folder(spark)
    token_codes.write_token_codes(docs, folder, BYTES, end_id=0)
    found = token_codes.read_token_codes(spark, folder).orderBy("start").collect()
    rows = sorted(docs.collect(), key=lambda r: (r.doc_id is not None, r.doc_id))
    start = 0
    for row, got in zip(rows, found, strict=True):
        ids = ids_of(tokenizer, row.text, 0)
        assert (got.doc_id, got.start, got.n_tokens, got.ids_crc32) == (row.doc_id, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    token_codes.write_token_codes(empty(docs), empty_folder := shared_folder(spark), BYTES)
    assert token_codes.read_token_codes(spark, empty_folder).count() == 0


def test_any_id_is_read_alone():
    ids = np.random.default_rng(0).choice(np.array([0, 7, 255, 256, 40_000, 70_000, 2**32 - 1], "<u4"), 3000)
    codes = token_codes.Codes(token_codes.encode_levels(ids))
    assert (codes.all() == ids).all()
    assert [codes[i] for i in range(len(ids))] == ids.tolist()


def test_packing_keeps_every_id_and_wastes_little(spark, docs):
    from tokenizers import Tokenizer

    tokenizer, capacity = Tokenizer.from_file(LOWER), 256
    out = packing.pack_documents(docs, LOWER, end_id=1, capacity=capacity).toPandas()
    pieces = []
    for row in docs.collect():
        ids = ids_of(tokenizer, row.text, 1)
        pieces += [(-1 if row.doc_id is None else row.doc_id, p, a, len(ids[a : a + capacity]), zlib.crc32(ids[a : a + capacity].tobytes())) for p, a in enumerate(range(0, len(ids), capacity))]
    columns = ["doc_id", "piece", "start", "length", "ids_crc32"]
    assert sorted(map(tuple, out[columns].fillna(-1).astype(int).to_numpy().tolist())) == sorted(pieces)
    for _, own in out.sort_values("offset").groupby("sequence_id"):
        assert own["offset"].tolist() == [0, *own["length"].cumsum()[:-1]] and own["length"].sum() <= capacity
    assert out["sequence_id"].nunique() <= math.ceil(out["length"].sum() / capacity) + 1
    assert packing.pack_documents(empty(docs), LOWER).count() == 0


def test_local_search_empties_bins():
    lengths = np.array([6, 6, 4, 4, 5, 5, 3, 3, 2, 2])  # 40 in all; packed badly below
    bins = packing.local_search([[0], [1], [2, 3], [4], [5], [6, 7], [8, 9]], lengths, 10)
    assert sorted(i for b in bins for i in b) == list(range(10)) and len(bins) <= 5
    assert all(lengths[b].sum() <= 10 for b in bins)


def test_local_search_exchanges_with_any_bin():
    # only the fullest bin has two that can change places with the 40
    bins = [[40], [80], [85], *([90] for _ in range(70)), [15, 20, 60]]
    lengths, ends = np.array([x for b in bins for x in b]), np.cumsum([len(b) for b in bins])
    packed = packing.local_search([list(range(e - len(b), e)) for b, e in zip(bins, ends)], lengths, 100)
    assert sorted(i for b in packed for i in b) == list(range(len(lengths))) and len(packed) == len(bins) - 1
    assert all(lengths[b].sum() <= 100 for b in packed)


def plain_simhash(text, n):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    grams = [" ".join(words[i : i + n]) for i in range(max(1, len(words) - n + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups_by_force(prints: dict, most: int) -> dict:
    found = {i: i for i in prints}
    while True:
        new = {i: min(found[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= most) for i in prints}
        if new == found:
            return found
        found = new


def test_near_duplicates_equal_brute_force(spark, docs):
    got = {r.doc_id: r for r in simhash.near_duplicates(docs, 4, 4).collect() if r.doc_id is not None}
    prints = {r.doc_id: plain_simhash(r.text, 4) for r in docs.collect() if r.doc_id is not None}
    assert {i: int(r.fingerprint, 16) for i, r in got.items()} == prints
    assert {i: r.component_id for i, r in got.items()} == groups_by_force(prints, 4)
    kept = simhash.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    heads = [r.doc_id for r in kept.collect()]
    assert sorted(h for h in heads if h is not None) == sorted(set(groups_by_force(prints, 4).values())) and heads.count(None) == 1
    assert simhash.near_duplicates(empty(docs)).count() == 0


@pytest.mark.parametrize("most", [2, 3, 4])
def test_tries_lose_no_link(spark, most):
    draw = random.Random(most)
    prints = {}
    for base in (draw.getrandbits(64) for _ in range(12)):
        for _ in range(12):
            value = base
            for _ in range(draw.randint(0, most + 2)):
                value ^= 1 << draw.randrange(64)
            prints[len(prints)] = value
    prints = {i: v for v, i in {v: i for i, v in reversed(prints.items())}.items()}
    rows = spark.createDataFrame([(f"{v:016x}", i) for i, v in prints.items()], "fingerprint string, node long")
    found = {r.node: r.component for r in components.connected_components(simhash.link_fingerprints(rows, most)).collect()}
    assert {i: found.get(i, i) for i in prints} == groups_by_force(prints, most)


def test_components_of_a_long_chain(spark):
    edges = spark.range(60).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert {r.component for r in components.connected_components(edges).collect()} == {0}
    assert components.connected_components(edges.where("a < 0")).count() == 0


def test_quality_learns_from_pairs(spark):
    good = [(i, prose(i, 50)) for i in range(0, 120)]
    bad = [(i, " ".join(w.upper() + "!!" for w in prose(i, 50).split())) for i in range(120, 200)]
    docs = spark.createDataFrame([*good, *bad, (500, None), (501, ""), (0, prose(0, 50))], "doc_id long, text string").withColumn("quality", F.lit("clash"))
    labels = spark.createDataFrame([(i, int(i < 120)) for i in range(200)] + [(5, None), (900, 1)], "doc_id long, quality int")
    scores = {r.doc_id: r.score for r in quality.with_quality(docs, labels, F.col("doc_id") % 3 != 1).collect()}
    assert all((scores[i] >= 0.5) == (i < 120) for i in range(200) if i % 3 == 1)
    assert 0 <= scores[500] == scores[501] <= 1
    kept = quality.keep_good(docs, labels, F.col("doc_id") % 3 != 1)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} >= set(range(120))
    assert quality.with_quality(docs.where("false"), labels, F.lit(True)).count() == 0


@pytest.mark.parametrize("wrong", [0, 1])
@pytest.mark.parametrize("share", [1, 5])
def test_the_quality_cut_withstands_wrong_labels(spark, wrong, share):
    """Good scores lie above 0, bad ones below; some labels are wrong on one side."""
    draw = np.random.default_rng(share)
    raw = np.concatenate([draw.normal(4, 1, 6_000), draw.normal(-4, 1, 2_000)])
    label = (raw > 0).astype(int)
    label[(label != wrong) & (draw.random(8_000) < share / 100)] = wrong
    cut = quality.best_cut(spark.createDataFrame(zip(label.tolist(), raw.tolist()), "quality int, raw double"))
    assert ((raw > 0) & (raw < cut)).sum() <= 12 and ((raw < 0) & (raw >= cut)).sum() <= 12


def test_copies_count_once_in_the_quality_sample(spark, monkeypatch):
    row = lambda x: [float(x)] * quality.N_FEATURES
    copied = [(row(1), 1)] * 500 + [(row(2), 1), (row(-1), 0), (row(-2), 0)]
    seen = []
    monkeypatch.setattr(quality, "fit_preferences", lambda good, bad: seen.append((len(good), len(bad))) or good[0])
    quality.fit_quality(spark.createDataFrame(copied, "features array<float>, quality int"))
    assert seen == [(2, 2)]


def test_languages_by_compression(spark):
    foreign = lambda i: " ".join(w[::-1] + "ø" for w in prose(i, 30).split())
    rows = [(i, prose(i, 30), "aa") for i in range(60)] + [(i, foreign(i), "bb") for i in range(60, 120)]
    rows += [(200, None, "aa"), (201, "", None), (202, "12 ½ Ⅷ² !", "bb"), (203, prose(1, 9000), None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    learned = language.learn_dictionaries(docs.where("doc_id % 3 <> 1"))
    found = {r.doc_id: r.f for r in docs.select("doc_id", language.identify(F.col("text"), learned).alias("f")).collect()}
    assert all(found[i].lang == ("aa" if i < 60 else "bb") for i in range(120)) and found[203].lang == "aa"
    assert [found[i].lang for i in (200, 201, 202)] == ["und"] * 3
    assert all(0 <= f.score <= 1 for f in found.values())
    assert {r.doc_id for r in language.keep_identified(docs, F.col("doc_id") % 3 != 1).collect()} == {*range(120), 203}
    assert language.keep_identified(docs.where("false"), F.lit(True)).count() == 0


def test_dictionaries_learn_from_whole_distinct_texts(spark):
    opening = "zebra " * 400
    rows = [("aa", opening + prose(i, 2000)) for i in range(40)]
    rows += [("bb", "the same copy")] * 3000 + [("bb", f"{prose(i, 5)} own") for i in range(10)]
    learned = language.learn_dictionaries(spark.createDataFrame(rows, "lang string, text string"), rows=100)
    assert learned["aa"].count(b"zebra") < len(learned["aa"].split()) / 2
    assert learned["bb"].count(b"the same copy") == 1 and learned["bb"].count(b"own") == 10


def test_leaks_with_edits_are_found(spark):
    items = [prose(100 + i, 30) for i in range(12)]
    benchmark = spark.createDataFrame([*enumerate(items), (90, None), (91, " "), (92, "cean")], "item_id long, text string")
    edited = items[2].replace("a", "4", 3)
    texts = [f"{prose(1, 50)} {items[0]} {prose(2, 20)}", items[1].upper().replace(" ", ",  "), edited, items[3][: len(items[3]) // 2], prose(3, 500), None, "", items[4] + " " + items[5]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("item_id", F.lit("clash"))
    found = {(r.doc_id, r.item_id) for r in decontamination.find_leaks(docs, benchmark).collect()}
    assert found == {(0, 0), (1, 1), (2, 2), (7, 4), (7, 5)}
    assert {r.doc_id for r in decontamination.drop_leaks(docs, benchmark).collect()} == {3, 4, 5, 6}
    assert decontamination.drop_leaks(docs, benchmark.where("false")).count() == len(texts)


def test_punctuation_of_any_script_does_not_count():
    assert decontamination.plain("“Don’t” — sto\u00adp… 12€、हिन्दी。") == decontamination.plain("\"Don't\" - stop... 12$, हिन्दी.") == "don t stop 12 हिन्दी"


def test_edits_equal_the_full_table():
    draw = random.Random(4)
    for _ in range(300):
        item, text = ("".join(draw.choice("abc") for _ in range(draw.randint(1, 12))) for _ in range(2))
        row = list(range(len(item) + 1))
        best = row[-1]
        for sign in text:
            new = [0]
            for i, own in enumerate(item):
                new.append(min(row[i] + (own != sign), row[i + 1] + 1, new[i] + 1))
            row = new
            best = min(best, row[-1])
        assert decontamination.closest(item, text) == best


def test_archives_return_every_page(spark):
    html = [None, "", "é" * 20_000, "<p>a\r\n\r\nWARC/1.1\r\n</p>", "same", "same", "same", "x" * 40_000, "x" * 40_000, "日" * 9000]
    pages = spark.createDataFrame([(i * 7 - 14, f"http://h/{i}\n" if i else None, h, "clash") for i, h in enumerate(html)], "page_id long, url string, html string, payload string")
    warc.write_warc(pages, folder := shared_folder(spark))
    got = {r.page_id: r for r in warc.payload_digests(warc.read_pages(spark, folder)).collect()}
    newest = {(h or ""): i * 7 - 14 for i, h in enumerate(html)}
    for i, text in enumerate(html):
        raw, page = (text or "").encode(), i * 7 - 14
        to = newest[text or ""]
        assert tuple(got[page]) == (page, len(raw), warc.sha1_base32(raw), "response" if to == page else "revisit", None if to == page else to)
    texts = {r.page_id: r.payload for r in warc.read_pages(spark, folder).collect()}
    assert all(texts[i * 7 - 14].decode() == (h or "") for i, h in enumerate(html) if newest[h or ""] == i * 7 - 14)
    warc.write_warc(pages.where("false"), folder := shared_folder(spark))
    assert warc.read_pages(spark, folder).count() == 0


@pytest.mark.parametrize("least", [0, 100_000])
def test_archives_keep_repeated_and_unnamed_pages(spark, least):
    long = "y" * 50_000
    rows = [(1, "http://a", long)] * 3 + [(1, "http://b", long), (1, "http://a", "other"), (None, "http://c", long), (None, None, "lone"), (None, None, "lone"), (7, None, None), (7, None, "")]
    warc.write_warc(spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3), folder := shared_folder(spark), least)
    got = warc.payload_digests(warc.read_pages(spark, folder)).collect()
    by = lambda values: sorted(values, key=repr)
    assert by((r.page_id, r.payload_bytes, r.payload_digest) for r in got) == by((i, len(h or ""), warc.sha1_base32((h or "").encode())) for i, _, h in rows)
    assert sum(r.record_type == "response" for r in got) == (len(rows) if least else 4)
    assert all(r.refers_to == (1 if r.payload_bytes == 50_000 else 7 if r.payload_bytes == 0 else None) for r in got if r.record_type == "revisit")


def test_archives_of_other_writers(spark, tmp_path):
    """Made-up records as crawlers write them: random ids, other types, plain lengths, one gzip member each."""

    def record(kind, name, block, *more):
        return "\r\n".join(["WARC/1.0", f"WARC-Type: {kind}", f"WARC-Record-ID: <urn:{name}>", *more, f"content-length: {len(block)}"]).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"

    http = b"HTTP/1.1 200 OK\r\nServer: x\r\nContent-Length: %d\r\n\r\n"
    records = [
        record("warcinfo", "i", b"software: x\r\n"), record("request", "q", b"GET / HTTP/1.1\r\n\r\n"),
        record("response", "r", http % 7 + b"a\r\n\r\n\xffb", "WARC-Target-URI: http://a:80/"), record("metadata", "m", b""),
        record("response", "s", (http % 6 + b"one")[:-3], "WARC-Segment-Number: 1"), record("resource", "t", b"plain"), record("revisit", "v", b"", "WARC-Refers-To: <urn:r>"),
        record("continuation", "s2", b"onetwo", "WARC-Segment-Origin-ID: <urn:s>", "WARC-Segment-Number: 2", f"WARC-Segment-Total-Length: {len(http % 6) + 6}"),
    ]
    (tmp_path / "a.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    pages = warc.read_pages(spark, str(tmp_path))
    assert {r.record_id: r.payload for r in pages.collect()} == {"<urn:r>": b"a\r\n\r\n\xffb", "<urn:s>": b"onetwo", "<urn:t>": b"plain", "<urn:v>": None}
    assert {r.record_type: r.payload_bytes for r in warc.payload_digests(pages.where("record_id <> '<urn:s>'")).collect()} == {"response": 7, "resource": 5, "revisit": 7}


def test_url_rules_and_link_trust(spark):
    link = lambda *hosts: "".join(f'<a class=x href="https://{h}/p">l</a>' for h in hosts)
    rows = [
        (1, "http://Good.ORG/a?b", link("friend.net")), (2, "https://bad.com/de/1", ""), (3, "https://friend.net/x", None),
        (4, "https://shady.net", link("bad.com")), (5, None, None), (6, "no scheme", "<a href='/x'>"), (7, "http://a.example.org/es/#t", ""),
        (8, "http://xexample.org/es/", ""), (9, "http://lone.net?x=/es/", ""), (9, "http://lone.net?x=/es/", ""),
    ]
    rules = [url_trust.Rule("allow", "org", "/"), url_trust.Rule("block", "example.org", "/es/"), url_trust.Rule("block", "com", "/de/")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("host", F.lit("clash"))
    got = [(r.page_id, r.host, r.path, r.rule, r.verdict) for r in url_trust.judge_urls(pages, rules).orderBy("page_id").collect()]
    assert got == [
        (1, "good.org", "/a", "org/", "allow"), (2, "bad.com", "/de/1", "com/de/", "block"), (3, "friend.net", "/x", None, "allow"),
        (4, "shady.net", "", None, "block"), (5, "", "", None, "allow"), (6, "", "", None, "allow"), (7, "a.example.org", "/es/", "example.org/es/", "block"),
        (8, "xexample.org", "/es/", "org/", "allow"), (9, "lone.net", "", None, "allow"), (9, "lone.net", "", None, "allow"),
    ]
    assert url_trust.judge_urls(pages.where("false"), rules).count() == 0


def test_license_notices(spark):
    long_notice = license_scan.NOTICES[1][1]
    texts = [f"{prose(1, 90)}.\nReleased under the MIT License.", prose(2, 200), None, "", "all RIGHTS reserved", f"{prose(3, 20)} {long_notice} {prose(4, 20)}", long_notice.replace("files", "papers"), "The MIT campus"]
    docs = spark.createDataFrame([*enumerate(texts), (0, texts[0])], "doc_id long, text string").withColumn("license", F.lit("clash"))
    got = {(r.doc_id, r.license) for r in license_scan.scan_licenses(docs).collect()}
    assert got == {(0, "MIT"), (4, "all-rights-reserved"), (5, "MIT"), (6, "MIT")}
    assert license_scan.scan_licenses(docs.where("false")).count() == 0


def test_short_license_notices_in_long_sentences(spark):
    texts = [f"{prose(i, i % n)} released under the MIT License {prose(900 + i, n - i % n)}" for n in (10, 20, 59, 300) for i in range(100)]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    assert license_scan.scan_licenses(docs).where("license = 'MIT' and containment = 1").count() == len(texts)


def test_license_notices_of_few_words_within_sentences(spark):
    texts = ["(c) 2024 Acme GmbH, all rights reserved", f"{prose(1, 70)} all rights reserved {prose(2, 70)}", "all rights", "rights reserved, all", "free"]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    notices = [*license_scan.NOTICES, ("free", "free")]
    assert {(r.doc_id, r.license) for r in license_scan.scan_licenses(docs, notices).collect()} == {(0, "all-rights-reserved"), (1, "all-rights-reserved"), (4, "free")}


def test_license_notices_wrapped_at_any_word(spark):
    wrapped = []
    for name, notice in license_scan.NOTICES:
        own = notice.split()
        wrapped += [(name, f"{prose(1, 30)} {' '.join(own[:i])}\n{' '.join(own[i:])} {prose(2, 30)}") for i in range(1, len(own))]
        wrapped.append((name, "\n".join(own)))
    docs = spark.createDataFrame([(i, t) for i, (_, t) in enumerate(wrapped)], "doc_id long, text string")
    found = {(r.doc_id, r.license) for r in license_scan.scan_licenses(docs).where("containment = 1").collect()}
    assert found == {(i, name) for i, (name, _) in enumerate(wrapped)}


def nearest_by_force(points: np.ndarray, i: int) -> list[int]:
    far = np.sqrt(((points - points[i]) ** 2).sum(axis=1))
    return [j for _, j in sorted((d, j) for j, d in enumerate(far.tolist()) if j != i)[:10]]


def test_nearest_vectors_with_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "QUERIES_PER_TASK", 7)
    draw = np.random.default_rng(3)
    points = [draw.normal(size=8).round(1).tolist() for _ in range(900)]
    points[50:90] = [points[0]] * 40
    rows = [*enumerate(points), (2000, None), (2010, [0.0] * 8), (2020, [float("nan")] * 8), (2030, [None] * 8), (2040, []), (2050, [1.0] * 7), (None, points[3])]
    rows += [(10, points[10]), (11, points[11]), (11, [99.0] * 8)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>").withColumn("score", F.lit("clash"))
    all_ = np.array(points, np.float32).astype(float)
    for block_rows in (10_000, 200):
        got = {}
        for r in neighbours.nearest(table, F.col("vec_id") % 10 == 0, 10, block_rows=block_rows).orderBy("query_id", "rank").collect():
            got.setdefault(r.query_id, []).append((r.rank, r.vec_id))
        assert got == {i: [*enumerate(nearest_by_force(all_, i), 1)] for i in range(0, 900, 10)}
    assert neighbours.nearest(table.where("vec_id >= 2000 and vec_id < 2050"), F.lit(True)).count() == 0
    assert neighbours.nearest(table.where("vec_id < 3"), F.lit(True)).count() == 6


@pytest.mark.parametrize("count", [9_000, 14_000])
def test_windows_find_nine_tenths(spark, count):
    points = np.random.default_rng(count).normal(size=(count, 32)).astype(np.float32)
    table = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "vec_id long, embedding array<float>")
    found = {(r.query_id, r.vec_id) for r in neighbours.nearest(table, F.col("vec_id") % 20 == 0).collect()}
    want = {(i, j) for i in range(0, count, 20) for j in nearest_by_force(points.astype(float), i)}
    assert len(found) == len(want) and len(found & want) >= 0.9 * len(want)


def test_windows_are_the_share_asked_for():
    for count in (0, 1, 500, 7_999, 8_500, 51_282, 10**6, 10**9):
        curves, blocks, reach = neighbours.windows(count, 10, 20, 0.045, 32_768)
        part = curves * min(1, (2 * reach + 1) / blocks)
        assert part == pytest.approx(max(0.9, min(1, 8_000 / max(count, 1))), rel=0.02) and count / blocks <= 32_768 * 1.01
