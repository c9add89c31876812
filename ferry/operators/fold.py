"""Fold a log of upserts and deletes into one row per key, so that older data never wins.

The replay rule, per key:

1. A starting row (an extract row or a stored document) is an upsert at position -1.
2. Every event at or before the key's last delete (by log position) is discarded.
3. Of the remaining upserts the one with the highest (pin, version, position) wins; ``pin`` marks
   a stored row that may never be replaced (a document without a version). If none remains the key
   is absent.

Deletes order by position and upserts by version, so "take the newest event and drop it if it is
a delete" is wrong; the rule needs the last delete first. The plan is skew-proof: one key may hold
a large share of the log (a sentinel row updated over and over), so events are first folded per
(key, position bucket), where a bucket holds at most ``bucket_width`` positions, and the bucket
summaries are folded per key. A bucket summary is its last delete and its best upsert after that
delete; a summary's upsert survives exactly when it lies after the key's last delete. No task ever
holds more than one bucket of one key, whatever the skew.

The result keeps ``last_delete`` per key, so a later batch (or a snapshot written late) cannot
revive a deleted key: feeding a fold's output back in with new events (``state_events``) gives the
same answer as folding everything at once, for any split into batches and any redelivery.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ferry.spec import AS_OF, TABLES, image_columns

KEYS = ["table_name", "id"]
DEFAULT_BUCKET_WIDTH = 1 << 20
EVENT_COLS = ["_pos", "_del", "_pin", "_ver", "_payload"]
IMAGE_COLS = image_columns()


def image_struct(df: DataFrame, present: list[str]) -> Column:
    """The typed image struct (every table's columns), filled from ``present`` columns of ``df``."""
    fields = []
    for c in IMAGE_COLS:
        v = F.col(c.name).cast(c.dtype) if c.name in present else F.lit(None).cast(c.dtype)
        fields.append(v.alias(c.name))
    return F.struct(*fields)


def events(keys: list[Column], pos: Column, is_delete: Column, version: Column, payload: Column,
           pin: Column | None = None) -> list[Column]:
    """The projection that turns any frame into fold events."""
    return keys + [
        pos.cast("bigint").alias("_pos"),
        is_delete.alias("_del"),
        (pin if pin is not None else F.lit(0)).cast("int").alias("_pin"),
        version.alias("_ver"),
        payload.alias("_payload"),
    ]


def extract_events(extracts: dict[str, DataFrame], as_of=AS_OF) -> DataFrame:
    """Extract rows as upserts at position -1, versioned by their version columns, else ``as_of``."""
    out = None
    for name, df in extracts.items():
        spec = TABLES[name]
        version = F.coalesce(*[F.col(c) for c in spec.version_cols], F.lit(as_of))
        ev = df.select(
            *events(
                [F.lit(name).alias("table_name"), F.col(spec.key).cast("bigint").alias("id")],
                F.lit(-1), F.lit(False), version, image_struct(df, spec.column_names),
            )
        )
        out = ev if out is None else out.unionByName(ev)
    return out


def change_events(changes: DataFrame, payload: Column | None = None) -> DataFrame:
    """Usable change rows (``usable_changes``) as events; deletes carry no payload."""
    is_del = F.col("op") == "d"
    pl = F.col("image") if payload is None else payload
    return changes.select(
        *events([F.col("table_name"), F.col("id")], F.col("offset"), is_del, F.col("version"),
                F.when(~is_del, pl))
    )


def fold(ev: DataFrame, keys: list[str] = KEYS, bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Fold events to one row per key: ``last_delete`` and ``winner`` (pin, version, pos, payload).

    ``winner`` is null for a key whose every upsert is at or before its last delete.
    """
    win = F.struct(
        F.col("_pin").alias("pin"),
        F.col("_ver").alias("version"),
        F.col("_pos").alias("pos"),
        F.col("_payload").alias("payload"),
    )
    in_bucket = Window.partitionBy(*keys, "_bucket")
    lvl1 = (
        ev.withColumn("_bucket", F.floor(F.col("_pos") / F.lit(bucket_width)).cast("bigint"))
        .withColumn("_bdel", F.max(F.when(F.col("_del"), F.col("_pos"))).over(in_bucket))
        .groupBy(*keys, "_bucket")
        .agg(
            F.max("_bdel").alias("_bdel"),
            F.max(
                F.when(~F.col("_del") & (F.col("_bdel").isNull() | (F.col("_pos") > F.col("_bdel"))), win)
            ).alias("_best"),
        )
    )
    per_key = Window.partitionBy(*keys)
    return (
        lvl1.withColumn("_kdel", F.max("_bdel").over(per_key))
        .groupBy(*keys)
        .agg(
            F.max("_bdel").alias("last_delete"),
            F.max(
                F.when(F.col("_kdel").isNull() | (F.col("_best.pos") > F.col("_kdel")), F.col("_best"))
            ).alias("winner"),
        )
    )


def state_events(state: DataFrame, keys: list[str] = KEYS) -> DataFrame:
    """A fold's output as events again: its winner as an upsert, its last delete as a delete."""
    k = [F.col(c) for c in keys]
    ups = state.filter(F.col("winner").isNotNull()).select(
        *events(k, F.col("winner.pos"), F.lit(False), F.col("winner.version"),
                F.col("winner.payload"), F.col("winner.pin"))
    )
    dels = state.filter(F.col("last_delete").isNotNull()).select(
        *events(k, F.col("last_delete"), F.lit(True), F.lit(None).cast("timestamp"),
                F.lit(None).cast(state.schema["winner"].dataType["payload"].dataType))
    )
    return ups.unionByName(dels)


def present_rows(state: DataFrame, keys: list[str] = KEYS) -> DataFrame:
    """Keys that hold a row, with the winner's version and log position (null for a start row)."""
    return state.filter(F.col("winner").isNotNull()).select(
        *keys,
        F.col("winner.version").alias("version"),
        F.when(F.col("winner.pos") >= 0, F.col("winner.pos")).alias("offset"),
    )
