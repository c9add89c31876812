"""Plain-Python sequential models of the replay rules, used as brute-force checks."""

from __future__ import annotations

import json
import re
from datetime import datetime, timedelta, timezone

import pyarrow.parquet as pq


def replay(events):
    """events: dicts with key, pos, del, pin, ver. Returns {key: winner event} after replay in
    position order; a start row is at position -1."""
    stored = {}
    for e in sorted(events, key=lambda e: e["pos"]):
        k = e["key"]
        if e["del"]:
            stored.pop(k, None)
            continue
        cur = stored.get(k)
        if cur is None or (cur["pin"], cur["ver"], cur["pos"]) <= (e["pin"], e["ver"], e["pos"]):
            stored[k] = e
    return stored


def outcomes(events):
    """Per non-start event, what replaying it does: inserted/updated/stale/deleted/delete_noop."""
    stored = {}
    out = {}
    for e in sorted(events, key=lambda e: e["pos"]):
        k = e["key"]
        cur = stored.get(k)
        if e["pos"] < 0:
            stored[k] = e
            continue
        if e["del"]:
            out[(k, e["pos"])] = "deleted" if cur is not None else "delete_noop"
            stored.pop(k, None)
        elif cur is None:
            out[(k, e["pos"])] = "inserted"
            stored[k] = e
        elif e["ver"] >= cur["ver"]:
            out[(k, e["pos"])] = "updated"
            stored[k] = e
        else:
            out[(k, e["pos"])] = "stale"
    return out


# ---- a plain-Python reading of the change records ---------------------------------------------

AS_OF = datetime(2026, 9, 23, tzinfo=timezone.utc)
EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
ISO = re.compile(r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)?$")
DEC = re.compile(r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$")
MONEY = {"price", "unit_price", "total_amount", "amount"}
TABLES = ["customers", "products", "orders", "order_items", "payments"]


def parse_time(v):
    if v is None:
        return None
    s = str(v).strip() if not isinstance(v, bool) else "x"
    if re.match(r"^-?\d+$", s):
        return EPOCH + timedelta(microseconds=int(s))
    if ISO.match(s):
        d = datetime.fromisoformat(s.replace(" ", "T").replace("Z", "+00:00"))
        return d if d.tzinfo else d.replace(tzinfo=timezone.utc)
    return None


def _text(v):
    return None if v is None else (v if isinstance(v, str) else json.dumps(v))


def classify(path):
    """{position: (reason or None, row)} for every record of a postgres.public.* topic."""
    out = {}
    for r in pq.read_table(path).to_pylist():
        if not r["topic"].startswith("postgres.public."):
            continue
        pos = (r["topic"], r["partition"], r["offset"])
        if pos in out:
            continue
        v = r["value"]
        row = {"topic": r["topic"], "partition": r["partition"], "offset": r["offset"],
               "table_name": r["topic"].rsplit(".", 1)[1], "timestamp": r["timestamp"]}
        if v is None:
            out[pos] = ("null_value", row)
            continue
        text = v.decode("utf-8", "replace")
        row["text"] = text
        try:
            j = json.loads(text)
        except ValueError:
            j = None
        if not isinstance(j, dict):
            out[pos] = ("bad_json", row)
            continue
        op = j.get("op")
        if op not in ("c", "u", "r", "d"):
            out[pos] = ("unknown_op", row)
            continue
        img = j.get("after") if op != "d" else j.get("before")
        if not isinstance(img, dict) or img.get("id") is None:
            out[pos] = ("missing_image", row)
            continue
        bad = any(k in MONEY and x is not None and not DEC.match(_text(x).strip()) for k, x in img.items()) or any(
            k.endswith("_at") and x is not None and parse_time(x) is None for k, x in img.items())
        if bad:
            out[pos] = ("bad_value", row)
            continue
        src = j.get("source") if isinstance(j.get("source"), dict) else {}
        ts = src.get("ts_ms")
        cts = EPOCH + timedelta(milliseconds=int(ts)) if ts is not None else None
        ver = None
        if op != "d":
            vc = "created_at" if row["table_name"] == "order_items" else "updated_at"
            ver = parse_time(img.get(vc)) or cts or AS_OF
        row.update(op=op, id=int(img["id"]), version=ver, commit_ts=cts, image=img)
        out[pos] = (None, row)
    return out


def usable(path):
    return [row for reason, row in classify(path).values() if reason is None]


def extract_events(folder):
    ev = []
    for t in TABLES:
        for r in pq.read_table(f"{folder}/src_{t}.parquet").to_pylist():
            v = (r.get("updated_at") if t != "order_items" else None) or r.get("created_at") or AS_OF
            ev.append({"key": (t, r["id"]), "pos": -1, "del": False, "pin": 0, "ver": v})
    return ev


def log_events(rows):
    return [{"key": (r["table_name"], r["id"]), "pos": r["offset"], "del": r["op"] == "d", "pin": 0,
             "ver": r["version"]} for r in rows]
