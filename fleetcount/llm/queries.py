"""The corpus operators applied to whole tables, each from ``(spark, folder of tables)``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcount.llm import decontamination, language, license_scan, neighbours, packing, personal_data, quality, simhash, token_codes, url_trust, warc
from fleetcount.llm.storage import shared_folder

URL_RULES = [
    url_trust.Rule("allow", "org", "/"),
    url_trust.Rule("block", "example.org", "/es/"),
    url_trust.Rule("block", "example.org", "/en/1"),
    url_trust.Rule("allow", "com", "/fr/"),
    url_trust.Rule("block", "com", "/de/"),
]


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer(name: str) -> str:
    """A vocabulary file of the folder in ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out() -> Column:
    """A third of the documents, from which no model learns."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by its url."""
    return url_trust.judge_urls(table(spark, folder, "pages"), URL_RULES)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document's quality."""
    scored = quality.with_quality(table(spark, folder, "documents"), table(spark, folder, "labels"), ~held_out())
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents by SimHash."""
    return simhash.near_duplicates(table(spark, folder, "documents"), words=4, max_bits=4)


def token_code_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write every document's token ids, then describe them from the files."""
    files = shared_folder(spark)
    token_codes.write_token_codes(table(spark, folder, "documents"), files, tokenizer("byte_bpe_50k.json"), end_id=0)
    return token_codes.read_token_codes(spark, files)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Identify every document's language."""
    docs = table(spark, folder, "documents")
    found = language.identify(F.col("text"), language.learn_dictionaries(docs.where(~held_out())))
    rows = docs.select("doc_id", held_out().alias("held_out"), found.alias("found"))
    return rows.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.margin")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Ten nearest neighbours of every hundredth vector id among all vectors."""
    return neighbours.nearest(table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0, k=10)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages as WARC archives, then describe them from the archives."""
    files = shared_folder(spark)
    warc.write_warc(table(spark, folder, "pages"), files, least_bytes=0)
    return warc.payload_digests(warc.read_pages(spark, files))


def licensed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Find license notices in all documents."""
    return license_scan.scan_licenses(table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Find documents that hold benchmark items."""
    return decontamination.find_leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences of 4096 tokens."""
    return packing.pack_documents(table(spark, folder, "documents"), tokenizer("word_bpe_49k.json"), end_id=1, capacity=4096)


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Find personal data in all documents: how many spans of each certain kind, a digest of where
    these lie, and all spans as ``kind:start:end``."""
    rows = table(spark, folder, "documents").select("doc_id", personal_data.find_personal_data(F.col("text")).alias("found"))
    certain = [kind.name for kind in personal_data.CERTAIN_KINDS]
    number = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return rows.select(
        "doc_id",
        *(number(kind).alias(f"n_{kind}") for kind in certain),
        F.sha2(written(F.filter("found", lambda s: s["kind"].isin(certain))), 256).alias("base_sha256"),
        written(F.col("found")).alias("spans"),
    )
