"""Camera, volume and archive messages: decoding transport records, validating both camera
message shapes, message statistics, repeats, delivery lag and the document archive.

Record values are parsed once into a VARIANT (``try_parse_json``) and read with typed
accessors, so validation stays in the JVM.  Every validator keeps bad rows with a reason
instead of failing the job.
"""

from __future__ import annotations

import json
from contextlib import contextmanager

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from fleetcount.functions.numbers import variant_has, variant_int32
from fleetcount.functions.timefmt import parse_iso_with_offset

RECORD_KEY = ["topic", "partition", "offset"]


#: Hash buckets in which repeated records are looked for; also the most rows that are broadcast.
REPEAT_BUCKETS = 1 << 22


def distinct_records(records: DataFrame) -> DataFrame:
    """One row per record.  Overlapping exports repeat a few whole rows exactly.

    Keys that occur more than once are found without the payloads.  Only records in the hash
    buckets of such keys are compared whole and shuffled; all others stay where they were read.
    The buckets bound what is broadcast: beyond some millions of repeated keys more payloads are
    shuffled, with the same result."""
    if records.isStreaming:
        return records.distinct()
    bucket = F.pmod(F.xxhash64(*RECORD_KEY), F.lit(REPEAT_BUCKETS)).alias("_bucket")
    repeated = records.groupBy(*RECORD_KEY).count().where("count > 1").select(bucket).distinct()
    placed = records.select("*", bucket)
    once = placed.join(F.broadcast(repeated), "_bucket", "left_anti").drop("_bucket")
    suspects = placed.join(F.broadcast(repeated), "_bucket", "left_semi").drop("_bucket")
    return once.unionByName(suspects.distinct())


def _text(value: str = "value") -> Column:
    return F.col(value).cast("string")


def read_messages(records: DataFrame) -> DataFrame:
    """Transport records as messages: a stable id "topic/partition/offset", the record time
    and the value as UTF-8 text (invalid byte sequences become U+FFFD)."""
    recs = distinct_records(records)
    return recs.select(
        F.concat_ws("/", "topic", F.col("partition").cast("string"), F.col("offset").cast("string")).alias("message_id"),
        "topic", "partition", "offset", F.col("timestamp").alias("record_time"),
        F.make_valid_utf8(_text()).alias("value"))


def computed_once(df: DataFrame, keep: list[str], columns: list[Column]) -> DataFrame:
    """``keep`` and ``columns``, each evaluated once per row.

    A filter on plain columns would move below them and repeat their expressions; it can't
    move below a generator.
    """
    held = df.select(*keep, F.array(F.struct(*columns)).alias("_once"))
    return held.select(*keep, F.inline_outer("_once"))


#: Texts beyond this many bytes are not parsed into one VARIANT, which holds at most 128 MiB.
LARGE_TEXT = 64 << 20
_LARGE = ("message struct<timestamp variant, bus_id variant, route variant, route_id variant, volume variant, "
          "frames array<variant>, frame variant>, closed int")
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false", "maxStringLen": str(2**31 - 1)}


@contextmanager
def _repeated_keys_allowed(spark: SparkSession):
    """Of a repeated key the last value counts.  Spark notes this setting when an expression is made."""
    name = "spark.sql.variant.allowDuplicateKeys"
    before = spark.conf.get(name)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def with_json_object(recs: DataFrame, value: str = "value", large: bool = True) -> DataFrame:
    """Add ``v``, the value parsed once into a VARIANT when it is UTF-8 text of one JSON
    object, and ``object_reason`` saying why not otherwise.

    The text is parsed as the first of two array elements, since the parser ignores whatever
    follows a complete value; the second is the text's checksum, which no text can hold itself.  A valid JSON text is an object exactly when it
    starts with "{".  The parse is its own projection, referenced by later steps, so each value
    is parsed exactly once.

    Objects too large for a VARIANT keep only the fields of camera and volume messages in ``v``;
    their frames are in ``large_frames``.  With ``large=False`` they are "not_json".
    """
    with _repeated_keys_allowed(recs.sparkSession):
        text = F.col(value).cast("string")
        field = F.concat(F.lit('{"message":'), text, F.lit(',"closed":1}'))
        is_large = F.octet_length(value) > LARGE_TEXT
        is_object = text.rlike(r"^[ \t\r\n]*\{")
        utf8 = recs.select("*", F.is_valid_utf8(text).alias("_utf8"), F.crc32(value).alias("_sum"))
        pair = F.concat(F.lit("["), text, F.lit(","), F.col("_sum").cast("string"), F.lit("]"))
        whole = utf8.select("*", F.when(F.col("_utf8") & ~is_large, F.try_parse_json(pair)).alias("_whole"))
        closed = (F.try_variant_get("_whole", "$[1]", "long") == F.col("_sum")) & F.variant_get("_whole", "$[2]", "variant").isNull()
        parsed = whole.select(*utf8.columns, F.when(closed, F.variant_get("_whole", "$[0]", "variant")).alias("_parsed"))
        parsed = parsed.select("*", F.when(F.lit(large) & F.col("_utf8") & is_large & is_object, F.from_json(field, _LARGE, _STRICT)).alias("_large"))
        message = F.when(F.col("_large.closed") == 1, F.col("_large.message"))
        fields = F.create_map(*(x for name in ("timestamp", "bus_id", "route", "route_id", "volume") for x in (F.lit(name), message[name])))
        small = F.to_variant_object(F.map_filter(fields, lambda _, field: field.isNotNull()))
        v = F.coalesce("_parsed", F.when(message.isNotNull(), small))
        frames = F.coalesce(message["frames"], F.when(message["frame"].isNotNull(), F.array(message["frame"])))
        texts = F.when(F.forall(frames, lambda f: F.schema_of_variant(f) == "STRING"),
                       F.transform(frames, lambda f: F.try_variant_get(f, "$", "string")))
        reason = (F.when(F.col(value).isNull(), F.lit("no_value"))
                  .when(~F.col("_utf8"), F.lit("not_utf8"))
                  .when(F.col("_parsed").isNull() & message.isNull(), F.lit("not_json"))
                  .when(~is_object, F.lit("not_an_object")))
        return computed_once(parsed, recs.columns, [
            F.when(reason.isNull(), v).alias("v"), texts.alias("large_frames"), reason.alias("object_reason")])


def _timestamp_field(v: Column, offset_needed: bool = True) -> tuple[Column, Column]:
    """(timestamp, bad): optional ISO 8601 text; absent or null gives null.  Text without an
    offset is UTC, or bad where an offset is needed."""
    field = F.variant_get(v, "$.timestamp", "variant")
    kind = F.schema_of_variant(field)
    given = field.isNotNull() & ~F.is_variant_null(field)
    text = F.try_variant_get(v, "$.timestamp", "string")
    parsed = parse_iso_with_offset(text)
    if not offset_needed:
        parsed = F.coalesce(parsed, parse_iso_with_offset(F.concat(text, F.lit("+00:00"))))
    ts = F.when(given & (kind == "STRING"), parsed)
    return ts, given & ts.isNull()


def parse_camera_messages(records: DataFrame, dedupe: bool = True) -> DataFrame:
    """Typed camera batches from records, in both wire shapes, with a reject reason.

    Batch shape: {timestamp, frames: [..], bus_id, route}.  Single-frame shape: {timestamp,
    frame: "..", bus_id: "digits", route_id} is read as a batch of one.  bus_id and route
    must be 32-bit integers (JSON integers or digit text); a null route is invalid and
    route_id only stands in when route is absent.  Columns: partition, offset, topic,
    record_time, timestamp, bus_id, route, n_frames, frames, value (raw bytes), reason
    (null when valid).  ``dedupe=False`` skips removing repeated records, for callers that
    reduce each message to a few values first and de-duplicate those instead of shuffling
    whole payloads.
    """
    recs = (distinct_records(records) if dedupe else records).select(
        "topic", "partition", "offset", F.col("timestamp").alias("record_time"), "value")
    parsed = with_json_object(recs)
    v = F.col("v")
    route = F.when(variant_has(v, "$.route"), variant_int32(v, "$.route")).otherwise(variant_int32(v, "$.route_id"))
    frames_kind = F.schema_of_variant(F.variant_get(v, "$.frames", "variant"))
    frame_kind = F.schema_of_variant(F.variant_get(v, "$.frame", "variant"))
    frames = (F.when(variant_has(v, "$.frames"),
                     F.when(frames_kind.isin("ARRAY<STRING>", "ARRAY<VOID>"), F.try_variant_get(v, "$.frames", "array<string>")))
              .when(frame_kind == "STRING", F.array(F.try_variant_get(v, "$.frame", "string"))))
    frames = F.coalesce("large_frames", F.when(F.forall(frames, lambda f: f.isNotNull()), frames))
    ts, bad_ts = _timestamp_field(v, offset_needed=False)
    typed = computed_once(parsed, ["topic", "partition", "offset", "record_time", "value", "object_reason"], [
        ts.alias("timestamp"), bad_ts.alias("bad_ts"), variant_int32(v, "$.bus_id").alias("bus_id"),
        route.alias("route"), frames.alias("frames")])
    reason = (F.when(F.col("object_reason").isNotNull(), F.col("object_reason"))
              .when(F.col("bus_id").isNull(), F.lit("bad_bus_id"))
              .when(F.col("route").isNull(), F.lit("bad_route"))
              .when(F.col("frames").isNull(), F.lit("bad_frames"))
              .when(F.col("bad_ts"), F.lit("bad_timestamp")))
    return typed.select(
        "partition", "offset", "topic", "record_time", "timestamp", "bus_id", "route",
        F.size("frames").cast("int").alias("n_frames"), "frames", "value", reason.alias("reason"))


def valid_messages(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNull())


def rejected_messages(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNotNull()).select("topic", "partition", "offset", "record_time", "value", "reason")


def message_size_stats(parsed: DataFrame) -> DataFrame:
    """Per valid camera message: frame count, size in MiB and MiB per frame (null for no frames).

    Repeated records are removed on these few columns, so ``parsed`` need not be
    de-duplicated and no payload is shuffled."""
    size_mb = F.octet_length("value") / F.lit(1048576.0)
    stats = valid_messages(parsed).select(
        "topic", "partition", "offset", "n_frames", size_mb.alias("size_mb"),
        F.when(F.col("n_frames") > 0, size_mb / F.col("n_frames")).alias("avg_frame_mb"))
    return stats.dropDuplicates(RECORD_KEY).drop("topic")


def first_messages(records: DataFrame, n: int = 1, slice_rows: int = 64) -> DataFrame:
    """The first n valid camera messages by record time, then partition, then offset.

    Only the earliest records are parsed: slices of growing size, found without their values,
    until they hold n valid messages."""
    order = ["timestamp", "partition", "offset"]
    place = F.struct(*order)
    keys = records.select(*RECORD_KEY, "timestamp").dropDuplicates(RECORD_KEY)
    start, taken, found = None, max(slice_rows, 2 * n), 0
    until = F.lit(False)
    while found < n:
        ahead = keys if start is None else keys.where(place > start)
        row = ahead.orderBy(*order).limit(taken).agg(F.max(place).alias("last")).first()
        if row.last is None:
            break
        end = F.struct(*(F.lit(row.last[c]).cast(keys.schema[c].dataType).alias(c) for c in order))
        early = F.col("timestamp") <= row.last["timestamp"]  # reaches the scan
        piece = records.where(early & (place <= end) & (F.lit(True) if start is None else place > start))
        found += valid_messages(parse_camera_messages(piece, dedupe=False)).select(*RECORD_KEY).distinct().count()
        start, taken, until = end, taken * 4, early & (place <= end)
    valid = valid_messages(parse_camera_messages(records.where(until), dedupe=False)).select(
        *RECORD_KEY, "record_time", "bus_id", "route", "n_frames").dropDuplicates(RECORD_KEY).drop("topic")
    return valid.orderBy("record_time", "partition", "offset").limit(max(0, n))


def parse_volume_messages(records: DataFrame, dedupe: bool = True) -> DataFrame:
    """Counted batches {timestamp, bus_id, route (or route_id), volume} with a reject reason.

    All four fields are required; integers must fit 32 bits; extra keys are ignored.
    ``dedupe=False`` leaves repeated records in.
    """
    recs = (distinct_records(records) if dedupe else records).select(
        "topic", "partition", "offset", F.col("timestamp").alias("record_time"), "value")
    parsed = with_json_object(recs)
    v = F.col("v")
    route = F.when(variant_has(v, "$.route"), variant_int32(v, "$.route")).otherwise(variant_int32(v, "$.route_id"))
    ts, _ = _timestamp_field(v)
    typed = parsed.select(
        "topic", "partition", "offset", "record_time", "value", "object_reason", ts.alias("timestamp"),
        variant_int32(v, "$.bus_id").alias("bus_id"), route.alias("route"), variant_int32(v, "$.volume").alias("volume"))
    reason = (F.when(F.col("object_reason").isNotNull(), F.col("object_reason"))
              .when(F.col("timestamp").isNull(), F.lit("bad_timestamp"))
              .when(F.col("bus_id").isNull(), F.lit("bad_bus_id"))
              .when(F.col("route").isNull(), F.lit("bad_route"))
              .when(F.col("volume").isNull(), F.lit("bad_volume")))
    return typed.select("topic", "partition", "offset", "record_time", "timestamp", "bus_id", "route", "volume",
                        "value", reason.alias("reason"))


def _no_constant(name: str):
    raise ValueError(f"{name} is not JSON")


@F.pandas_udf(StringType())
def exact_document(texts: pd.Series) -> pd.Series:
    """JSON objects without frame payloads, numbers of any length as sent; null for anything else."""

    def one(text):
        try:
            doc = json.loads(text, parse_constant=_no_constant) if isinstance(text, str) else None
            return json.dumps({k: v for k, v in doc.items() if k not in ("frames", "frame")}) if isinstance(doc, dict) else None
        except (ValueError, RecursionError):
            return None

    return texts.map(one).astype(object)


def to_documents(records: DataFrame, dedupe: bool = True) -> DataFrame:
    """Archive form of any topic: each JSON-object value becomes a document without its
    ``frames``/``frame`` payloads.  Columns: doc_id, topic, partition, offset, record_time,
    doc (JSON text, null when rejected), reason, value (of rejects only).  Repeated records
    are removed last, when the frame payloads are gone.

    Spark's parser keeps numbers of up to 38 digits; only messages with longer ones and very
    large messages are parsed in Python."""
    recs = with_json_object(records, large=False)
    fields = F.try_variant_get(F.col("v"), "$", "map<string,variant>")
    doc = F.to_json(F.map_filter(fields, lambda k, _: ~k.isin("frames", "frame")))
    text = F.col("value").cast("string")
    hard = ((F.col("object_reason") == "not_json") & text.rlike(r"^[ \t\r\n]*\{")) | (F.col("v").isNotNull() & text.rlike("[0-9.]{39}"))
    read = recs.select("*", doc.alias("doc"), F.coalesce(hard, F.lit(False)).alias("hard"), exact_document(F.when(hard, text)).alias("exact"))
    documents = read.select(
        F.concat_ws("/", "topic", F.col("partition").cast("string"), F.col("offset").cast("string")).alias("doc_id"),
        "topic", "partition", "offset", F.col("timestamp").alias("record_time"),
        F.when(F.col("hard"), F.col("exact")).otherwise(F.col("doc")).alias("doc"),
        F.when(~F.col("hard"), F.col("object_reason")).when(F.col("exact").isNull(), "not_json").alias("reason"), "value").withColumn(
        "value", F.when(F.col("reason").isNotNull(), F.col("value")))
    return documents.dropDuplicates(RECORD_KEY) if dedupe else documents


def repeated_messages(records: DataFrame) -> DataFrame:
    """Values stored under two or more (partition, offset) of a topic, with the copy count and
    the earliest copy (record time, then partition, then offset).

    Grouping by the raw value would shuffle every payload.  Instead a 96-bit fingerprint
    plus the length, computed where each record is read, finds candidate groups first
    (repeated exports removed on these small rows); only records of those groups are then
    de-duplicated and grouped by their exact bytes, so hash collisions cannot merge
    different values.
    """
    fingerprinted = records.select(
        "topic", "partition", "offset", "timestamp", "value",
        F.xxhash64("value").alias("h1"), F.crc32("value").alias("h2"), F.octet_length("value").alias("len"))
    fp = ["topic", "h1", "h2", "len"]
    keys = fingerprinted.select(*RECORD_KEY, *fp[1:]).dropDuplicates(RECORD_KEY)
    candidates = keys.groupBy(*fp).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= 2).select(*fp)
    suspects = fingerprinted.join(candidates, fp, "left_semi").distinct()
    groups = suspects.groupBy("topic", "value").agg(
        F.count(F.lit(1)).alias("copies"), F.min(F.struct("timestamp", "partition", "offset")).alias("first"))
    return groups.where(F.col("copies") >= 2).select(
        "topic", "value", "copies", F.col("first.partition").alias("first_partition"),
        F.col("first.offset").alias("first_offset"))


def transport_lag_quantiles(records: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Delivery lag (record time minus the capture time in the message, seconds) per topic
    partition: exact count and maximum, approximate p50/p95/p99.

    ``percentile_approx`` keeps a mergeable sketch per group, so no partition's lags are
    ever gathered in one place; with accuracy 10000 the rank error is at most n/10000.
    """
    recs = with_json_object(records)
    v = F.col("v")
    ts_text = F.when(F.schema_of_variant(F.variant_get(v, "$.timestamp", "variant")) == "STRING",
                     F.try_variant_get(v, "$.timestamp", "string"))
    sent = parse_iso_with_offset(ts_text)
    # Each record is reduced to its lag where it is read; repeated records are removed on
    # these small rows.
    lags = recs.select(*RECORD_KEY,
                       ((F.unix_micros("timestamp") - F.unix_micros(sent)) / F.lit(1e6)).alias("lag")).where(
        F.col("lag").isNotNull()).dropDuplicates(RECORD_KEY)
    q = F.percentile_approx("lag", [0.5, 0.95, 0.99], accuracy)
    out = lags.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("n_messages"), q.alias("q"), F.max("lag").alias("lag_max"))
    return out.select("topic", "partition", "n_messages", F.col("q")[0].alias("lag_p50"),
                      F.col("q")[1].alias("lag_p95"), F.col("q")[2].alias("lag_p99"), "lag_max")
