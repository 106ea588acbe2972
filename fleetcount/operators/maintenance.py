"""Table maintenance for readings: validating submitted forms, the (bus_id, timestamp)
uniqueness rule, appending with new ids, and queued edit/delete requests.

Plain Parquet has no UPDATE, DELETE or MERGE, so each operator returns the new table state
(and the rejects, each with a reason); ``fleetcount.sinks.readings`` persists it.
"""

from __future__ import annotations

from itertools import groupby

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetcount import schemas
from fleetcount.functions.ids import assign_new_ids
from fleetcount.functions.numbers import form_int32
from fleetcount.functions.pandas_rows import in_pieces
from fleetcount.functions.timefmt import utc_date

FIELDS = ["bus_id", "route", "passengers"]
KEY = ["bus_id", "timestamp"]


def validate_readings(submissions: DataFrame) -> DataFrame:
    """Each submission with its three fields as 32-bit integers (null when invalid) and
    reason, the first invalid field's name in the order bus_id, route, passengers."""
    typed = submissions.select(
        "*", *[form_int32(F.col(f)).alias(f"_{f}") for f in FIELDS])
    reason = F.lit(None).cast("string")
    for f in reversed(FIELDS):
        reason = F.when(F.col(f"_{f}").isNull(), F.lit(f)).otherwise(reason)
    keep = [c for c in submissions.columns if c not in FIELDS]
    return typed.select(*keep, *[F.col(f"_{f}").alias(f) for f in FIELDS], reason.alias("reason"))


def submission_time(submissions: DataFrame, time_source: str = "capture"):
    """The time a submission is stored under: capture time when sent, else arrival time.
    ``time_source="ingest"`` always uses the arrival time."""
    if time_source == "ingest":
        return F.col("received_at")
    return F.coalesce(F.col("timestamp"), F.col("received_at"))


def _persisted(df: DataFrame, kept: list[DataFrame] | None) -> DataFrame:
    """``df`` cached, and noted in ``kept`` for a caller that frees it when done."""
    if kept is not None:
        kept.append(df)
    return df.persist()


def enforce_unique(readings: DataFrame, incoming: DataFrame, order_cols: list[str],
                   kept: list[DataFrame] | None = None) -> tuple[DataFrame, DataFrame]:
    """Admit incoming rows whose (bus_id, timestamp) is new to the table and to earlier
    incoming rows (by ``order_cols``); the stored row always wins.

    Returns (admitted, rejects).  rejects has the incoming row, reason ("exists" or
    "duplicate_incoming") and the clashing key: the stored reading id or the winning
    incoming row.  The earliest row per key comes from a hash aggregate (combined map-side,
    so even a key holding a third of the rows costs one row per task before the shuffle);
    the incoming rows then meet the winners and the stored keys in two joins on the same
    key, so the incoming side is shuffled once.  The decision is persisted once and split.
    """
    incoming = _persisted(incoming, kept)
    winners = incoming.groupBy(*KEY).agg(F.min(F.struct(*[F.col(c) for c in order_cols])).alias("_winner"))
    # With a day-partitioned table the join also matches the UTC day (a function of the
    # timestamp, so the result is the same) and dynamic partition pruning then reads only
    # the days the incoming rows fall on.
    probe = KEY + (["day"] if "day" in readings.columns else [])
    stored = readings.select(*probe, F.col("id").alias("_stored_id"))
    tagged = incoming.join(winners, KEY)
    if "day" in probe:
        tagged = tagged.withColumn("day", utc_date("timestamp"))
    tagged = tagged.join(stored, probe, "left")
    is_winner = F.struct(*[F.col(c) for c in order_cols]) == F.col("_winner")
    decided = _persisted(tagged.select(
        *incoming.columns,
        F.when(F.col("_stored_id").isNotNull(), F.lit("exists"))
        .when(~is_winner, F.lit("duplicate_incoming")).alias("reason"),
        F.when(F.col("_stored_id").isNotNull(), F.concat(F.lit('{"id":'), F.col("_stored_id").cast("string"), F.lit("}")))
        .when(~is_winner, F.to_json(F.col("_winner"))).alias("clashes_with"),
    ), kept)
    admitted = decided.where(F.col("reason").isNull()).drop("reason", "clashes_with")
    rejects = decided.where(F.col("reason").isNotNull())
    return admitted, rejects


def append_readings(readings: DataFrame, admitted: DataFrame, max_issued_id: int | None) -> tuple[DataFrame, DataFrame, int | None]:
    """Give admitted rows new ids above every id issued so far.

    Returns (new_rows, table, last_issued_id)."""
    base = admitted.select(*[c for c in schemas.READING_COLUMNS if c != "id"])
    numbered, last = assign_new_ids(base, max_issued_id, KEY)
    numbered = numbered.select(*schemas.READING_COLUMNS)
    return numbered, readings.select(*schemas.READING_COLUMNS).unionByName(numbered), last


def ingest_submissions(readings: DataFrame, submissions: DataFrame, max_issued_id: int | None,
                       time_source: str = "capture", kept: list[DataFrame] | None = None
                       ) -> tuple[DataFrame, DataFrame, DataFrame, int | None]:
    """Bulk create: validate, drop existing and repeated keys, append with new ids.

    Returns (new_rows, table_after, rejects, last_issued_id).  Re-running on the same input adds nothing:
    every key it would add is then already stored.
    """
    # the fields as submitted stay with every row, so a reject can be looked into
    submitted = submissions.withColumn("submitted", F.to_json(F.struct(*FIELDS)))
    checked = _persisted(validate_readings(submitted), kept)
    bad = checked.where(F.col("reason").isNotNull()).select(
        "request_id", "received_at", F.lit(None).cast("int").alias("bus_id"), F.lit(None).cast("int").alias("route"),
        F.lit(None).cast("int").alias("passengers"), F.col("timestamp"), "submitted",
        F.concat(F.lit("invalid_"), F.col("reason")).alias("reason"), F.lit(None).cast("string").alias("clashes_with"))
    valid = checked.where(F.col("reason").isNull()).select(
        "request_id", "received_at", *FIELDS, submission_time(checked, time_source).alias("timestamp"), "submitted")
    admitted, clashes = enforce_unique(readings, valid, ["request_id"], kept)
    new_rows, table, last = append_readings(readings, admitted, max_issued_id)
    return new_rows, table, bad.unionByName(clashes.select(*bad.columns)), last


# -- queued PUT / PATCH / DELETE requests ---------------------------------------------------

_REPLAY_IN = T.StructType([
    T.StructField("kind", T.StringType()),
    T.StructField("id", T.LongType()),
    T.StructField("bus_id", T.IntegerType()),
    T.StructField("route", T.IntegerType()),
    T.StructField("passengers", T.IntegerType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("change_id", T.LongType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("method", T.StringType()),
])

_REPLAY_OUT = T.StructType([
    T.StructField("kind", T.StringType()),
    T.StructField("id", T.LongType()),
    T.StructField("bus_id", T.IntegerType()),
    T.StructField("route", T.IntegerType()),
    T.StructField("passengers", T.IntegerType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("touched", T.BooleanType()),
    T.StructField("deleted", T.BooleanType()),
    T.StructField("change_id", T.LongType()),
    T.StructField("reason", T.StringType()),
])


def _none(x):
    return None if x is None or (isinstance(x, float) and x != x) or x is pd.NaT else x


def _replay_group(rows: list[dict]) -> list[tuple]:
    """Apply one timestamp's changes in request order.  Readings that share a timestamp are
    the only ones that can clash on (bus_id, timestamp), because timestamps never change."""
    state, holder, changes, out = {}, {}, [], []
    for r in rows:
        if r["kind"] == "reading":
            state[int(r["id"])] = {"bus_id": int(r["bus_id"]), "route": int(r["route"]),
                                   "passengers": int(r["passengers"]), "timestamp": r["timestamp"],
                                   "present": True, "touched": False}
        else:
            changes.append(r)
    for rid, st in state.items():
        holder[st["bus_id"]] = rid
    changes.sort(key=lambda c: (c["requested_at"], c["change_id"]))
    for c in changes:
        rid, cid = int(c["id"]), int(c["change_id"])
        cur = state.get(rid)
        if cur is None or not cur["present"]:
            out.append(("outcome", rid, None, None, None, None, None, None, cid, "not_found"))
            continue
        method = str(c["method"]).upper()
        if method == "DELETE":
            cur["present"], cur["touched"] = False, True
            holder.pop(cur["bus_id"], None)
            out.append(("outcome", rid, None, None, None, None, None, None, cid, None))
            continue
        given = {f: _none(c[f]) for f in FIELDS}
        given = {f: (None if v is None else int(v)) for f, v in given.items()}
        if method == "PUT" and any(v is None for v in given.values()):
            out.append(("outcome", rid, None, None, None, None, None, None, cid, "incomplete_put"))
            continue
        if method not in ("PUT", "PATCH"):
            out.append(("outcome", rid, None, None, None, None, None, None, cid, "unknown_method"))
            continue
        new = {f: (cur[f] if given[f] is None else given[f]) for f in FIELDS}
        other = holder.get(new["bus_id"])
        if other is not None and other != rid:
            out.append(("outcome", rid, None, None, None, None, None, None, cid, "key_clash"))
            continue
        holder.pop(cur["bus_id"], None)
        holder[new["bus_id"]] = rid
        cur.update(new)
        cur["touched"] = True
        out.append(("outcome", rid, None, None, None, None, None, None, cid, None))
    for rid, st in state.items():
        out.append(("final", rid, st["bus_id"], st["route"], st["passengers"], st["timestamp"], st["touched"],
                    not st["present"], None, None))
    return out


def _replay_sorted(batches):
    """Replay a partition sorted by group, one group at a time, in plain Python over the rows;
    memory is bounded by the largest group."""
    rows = (row for batch in batches for row in batch.to_dict("records"))
    groups = groupby(rows, key=lambda r: (r["timestamp"], r["conflict"]))
    yield from in_pieces((out for _, group in groups for out in _replay_group(list(group))), _REPLAY_OUT.fieldNames())


def delete_readings(readings: DataFrame, ids: DataFrame) -> DataFrame:
    """Readings without the given ids (a left-anti join; unknown ids are ignored)."""
    return readings.join(ids.select(F.col("id").cast("long").alias("id")), "id", "left_anti")


def to_submissions(counted: DataFrame, time_source: str = "capture") -> DataFrame:
    """Counted camera messages as create-endpoint submissions: the three form fields as text
    and, in capture mode, the capture time; the frames never leave the counting step."""
    when = F.col("timestamp") if time_source == "capture" else F.current_timestamp()
    return counted.where(F.col("error").isNull()).select(
        F.col("bus_id").cast("string").alias("bus_id"), F.col("route").cast("string").alias("route"),
        F.col("volume").cast("string").alias("passengers"), when.alias("timestamp"))


def conflict_groups(rows: DataFrame) -> DataFrame:
    """``timestamp, id, conflict``: readings whose changes can affect each other share a number.

    ``rows`` has the timestamp, id and bus_id of readings and of their changes.  Two readings of one
    timestamp can clash when some bus is held by or proposed for both, directly or over others
    in between.  Each reading learns the smallest id that its buses know, then what that
    reading has learned, until nothing changes.  Every step is a few small aggregates and joins.
    """
    at = ["timestamp", "id"]
    links = rows.where("bus_id is not null").select(*at, "bus_id").distinct().checkpoint()
    known = rows.select(*at).distinct().withColumn("conflict", F.col("id")).checkpoint()
    while True:
        by_bus = links.join(known, at).groupBy("timestamp", "bus_id").agg(F.min("conflict").alias("least"))
        heard = links.join(by_bus, ["timestamp", "bus_id"]).groupBy(*at).agg(F.min("least").alias("least"))
        nearer = known.join(heard, at, "left").select(*at, "conflict", F.least("conflict", "least").alias("least"))
        further = known.select("timestamp", F.col("id").alias("least"), F.col("conflict").alias("jump"))
        after = nearer.join(further, ["timestamp", "least"], "left").select(
            *at, F.least("least", "jump").alias("conflict"), (F.least("least", "jump") < F.col("conflict")).alias("moved")).checkpoint()
        known = after.drop("moved")
        if after.where("moved").isEmpty():
            return known


def change_effects(readings: DataFrame, changes: DataFrame, busy: int = 100_000) -> tuple[DataFrame, DataFrame]:
    """Replay PUT/PATCH/DELETE requests one at a time in (requested_at, change_id) order.

    Returns (finals, outcomes).  finals has the final state of every reading a change
    touched (five columns plus ``deleted``); outcomes has one row per change with reason
    null when applied, else not_found, incomplete_put, key_clash or unknown_method.

    Only readings a change can touch take part in the replay: the targeted ids and the
    readings a change could collide with, i.e. those at the target's timestamp whose
    bus_id some change proposes.  The replay runs per group of changes that can interact: those
    of one timestamp, as timestamps never change, and where one timestamp has more than
    ``busy`` of them, the conflict groups within it.  So its work scales with the change queue, not
    the table, and a busy timestamp is spread over tasks.  Rows are hash-partitioned and sorted by
    group and each task replays its groups in order, so there is no per-group scheduling overhead.
    The replay output is persisted because it is read twice.
    """
    targets = readings.select("id", "timestamp")
    located = changes.join(targets, "id", "left").persist()  # as small as the queue, and used five times
    unknown = located.where(F.col("timestamp").isNull()).select(
        "change_id", "id", F.lit("not_found").alias("reason"))
    known = located.where(F.col("timestamp").isNotNull())
    proposed = known.where(F.col("bus_id").isNotNull()).select("bus_id", "timestamp").distinct()
    partners = readings.join(proposed, KEY, "left_semi")
    touched_ids = known.select("id").distinct()
    involved = readings.join(touched_ids, "id", "left_semi").unionByName(partners).dropDuplicates(["id"])
    replay_in = involved.select(
        F.lit("reading").alias("kind"), "id", "bus_id", "route", "passengers", "timestamp",
        F.lit(None).cast("long").alias("change_id"), F.lit(None).cast("timestamp").alias("requested_at"),
        F.lit(None).cast("string").alias("method"),
    ).unionByName(known.select(
        F.lit("change").alias("kind"), "id", "bus_id", "route", "passengers", "timestamp", "change_id",
        "requested_at", "method"))
    n = int(readings.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    crowded = known.groupBy("timestamp").count().where(F.col("count") > busy).select("timestamp")
    whole = F.lit(0).cast("long").alias("conflict")  # timestamps are either whole or apart
    if crowded.isEmpty():
        grouped = replay_in.select("*", whole)
    else:
        apart = replay_in.join(crowded, "timestamp", "left_semi")
        grouped = replay_in.join(crowded, "timestamp", "left_anti").select("*", whole).unionByName(
            apart.join(conflict_groups(apart), ["timestamp", "id"]))
    ordered = grouped.repartition(n, "timestamp", "conflict").sortWithinPartitions("timestamp", "conflict")
    replayed = ordered.mapInPandas(_replay_sorted, _REPLAY_OUT).persist()
    finals = replayed.where((F.col("kind") == "final") & F.col("touched")).select(*schemas.READING_COLUMNS, "deleted")
    outcomes = replayed.where(F.col("kind") == "outcome").select("change_id", "id", "reason").unionByName(unknown)
    return finals, outcomes


def with_changes(readings: DataFrame, finals: DataFrame) -> DataFrame:
    """``readings`` with the touched rows replaced by their final state (deleted ones removed)."""
    kept = readings.join(finals.select("id"), "id", "left_anti").select(*schemas.READING_COLUMNS)
    return kept.unionByName(finals.where(~F.col("deleted")).select(*schemas.READING_COLUMNS))


def apply_reading_changes(readings: DataFrame, changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The readings table after the change queue, and one outcome per change."""
    finals, outcomes = change_effects(readings, changes)
    return with_changes(readings, finals), outcomes


def volumes_to_candidates(volumes: DataFrame) -> DataFrame:
    """Valid counted volume messages as candidate readings, earliest record first per key."""
    valid = volumes.where(F.col("reason").isNull()).select(
        "bus_id", "route", F.col("volume").alias("passengers"), "timestamp",
        "record_time", "partition", "offset", "topic")
    return valid


def load_volumes(readings: DataFrame, volumes: DataFrame, max_issued_id: int | None,
                 kept: list[DataFrame] | None = None
                 ) -> tuple[DataFrame, DataFrame, DataFrame, int | None]:
    """Add counted volume messages to readings by capture time.

    A candidate is dropped when readings, or an earlier candidate (record time, partition,
    offset), already has its (bus_id, timestamp).  Returns (new_rows, table_after, rejects,
    last_issued_id).
    """
    # only the texts of rejected messages are kept
    volumes = _persisted(volumes.withColumn("value", F.when(F.col("reason").isNotNull(), F.col("value"))), kept)
    candidates = volumes_to_candidates(volumes)
    admitted, clashes = enforce_unique(readings, candidates, ["record_time", "partition", "offset"], kept)
    new_rows, table, last = append_readings(readings, admitted, max_issued_id)
    rejects = volumes.where(F.col("reason").isNotNull()).select(
        "topic", "partition", "offset", "value", "reason", F.lit(None).cast("string").alias("clashes_with")).unionByName(
        clashes.select("topic", "partition", "offset", F.lit(None).cast("binary").alias("value"), "reason", "clashes_with"))
    return new_rows, table, rejects, last
