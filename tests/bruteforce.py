"""Plain-Python statements of the table-maintenance and message rules, row by row, used as
independent checks of the Spark jobs on small tables."""

import json
import re
import unicodedata
from datetime import datetime

import pyarrow.parquet as pq

INT_MIN, INT_MAX = -2**31, 2**31 - 1


def table(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def form_int(text):
    if text is None:
        return None
    t = re.sub(r"\.0*\s*$", "", text)
    m = re.fullmatch(r"\s*([+-]?)(\d+)\s*", t)
    if not m:
        return None
    digits = "".join(str(unicodedata.decimal(c)) for c in m.group(2))
    value = int(m.group(1) + digits)
    return value if INT_MIN <= value <= INT_MAX else None


def validate(subs):
    out = {}
    for s in subs:
        vals = {f: form_int(s[f]) for f in ("bus_id", "route", "passengers")}
        reason = next((f for f in ("bus_id", "route", "passengers") if vals[f] is None), None)
        out[s["request_id"]] = (vals["bus_id"], vals["route"], vals["passengers"], reason)
    return out


def ingest(readings, subs):
    """Returns the set of (bus_id, route, passengers, timestamp) rows added, in request order."""
    keys = {(r["bus_id"], r["timestamp"]) for r in readings}
    checked = validate(subs)
    added = []
    for s in sorted(subs, key=lambda s: s["request_id"]):
        b, r, p, reason = checked[s["request_id"]]
        if reason:
            continue
        t = s["timestamp"] or s["received_at"]
        if (b, t) in keys:
            continue
        keys.add((b, t))
        added.append((s["request_id"], b, r, p, t))
    return added


def apply_changes(readings, changes):
    state = {r["id"]: dict(r) for r in readings}
    keys = {(r["bus_id"], r["timestamp"]): r["id"] for r in readings}
    for c in sorted(changes, key=lambda c: (c["requested_at"], c["change_id"])):
        cur = state.get(c["id"])
        if cur is None:
            continue
        m = c["method"].upper()
        if m == "DELETE":
            del state[c["id"]]
            del keys[(cur["bus_id"], cur["timestamp"])]
            continue
        if m == "PUT" and any(c[f] is None for f in ("bus_id", "route", "passengers")):
            continue
        new = {f: (cur[f] if c[f] is None else c[f]) for f in ("bus_id", "route", "passengers")}
        holder = keys.get((new["bus_id"], cur["timestamp"]))
        if holder is not None and holder != c["id"]:
            continue
        del keys[(cur["bus_id"], cur["timestamp"])]
        cur.update(new)
        keys[(cur["bus_id"], cur["timestamp"])] = c["id"]
    return state


def _json_int(value):
    if isinstance(value, bool):
        return None
    if isinstance(value, int):
        return value if INT_MIN <= value <= INT_MAX else None
    if isinstance(value, str) and re.fullmatch(r"[+-]?[0-9]+", value):
        v = int(value)
        return v if INT_MIN <= v <= INT_MAX else None
    return None


def _iso(text):
    if not isinstance(text, str) or not re.fullmatch(
            r"\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)", text):
        return None
    try:
        return datetime.fromisoformat(text.replace("Z", "+00:00"))
    except ValueError:
        return None


def _object(value):
    try:
        doc = json.loads(value.decode("utf-8"))
    except (UnicodeDecodeError, ValueError, AttributeError):
        return None
    return doc if isinstance(doc, dict) else None


def distinct_records(records):
    seen = {}
    for r in records:
        seen.setdefault((r["topic"], r["partition"], r["offset"]), r)
    return list(seen.values())


def parse_camera(record):
    doc = _object(record["value"])
    if doc is None:
        return None
    bus = _json_int(doc.get("bus_id"))
    route = _json_int(doc["route"]) if "route" in doc else _json_int(doc.get("route_id"))
    if "frames" in doc:
        frames = doc["frames"] if isinstance(doc["frames"], list) and all(isinstance(f, str) for f in doc["frames"]) else None
    else:
        frames = [doc["frame"]] if isinstance(doc.get("frame"), str) else None
    ts = doc.get("timestamp")
    when = _iso(ts) if ts is not None else None
    if bus is None or route is None or frames is None or (ts is not None and when is None):
        return None
    return {"timestamp": when, "bus_id": bus, "route": route, "frames": frames}


def parse_volume(record):
    doc = _object(record["value"])
    if doc is None:
        return None
    bus = _json_int(doc.get("bus_id"))
    route = _json_int(doc["route"]) if "route" in doc else _json_int(doc.get("route_id"))
    volume = _json_int(doc.get("volume"))
    when = _iso(doc.get("timestamp"))
    if None in (bus, route, volume, when):
        return None
    return {"timestamp": when, "bus_id": bus, "route": route, "volume": volume}


def load_volumes(readings, records):
    keys = {(r["bus_id"], r["timestamp"]) for r in readings}
    recs = sorted(distinct_records(records), key=lambda r: (r["timestamp"], r["partition"], r["offset"]))
    added = []
    for r in recs:
        m = parse_volume(r)
        if m is None or (m["bus_id"], m["timestamp"]) in keys:
            continue
        keys.add((m["bus_id"], m["timestamp"]))
        added.append((m["bus_id"], m["route"], m["volume"], m["timestamp"]))
    return added
