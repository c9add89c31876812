"""The fold and the outcome classifier against sequential replay, on random per-key histories.

Small bucket widths force keys to span many position buckets, which exercises the skew-proof
two-level plan exactly as a hot key does at scale.
"""

from datetime import datetime, timedelta

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ferry.operators.fold import fold, present_rows, state_events
from ferry.operators.outcomes import change_outcomes
from tests.models import outcomes, replay

T0 = datetime(2026, 9, 22)
SCHEMA = "table_name string, id bigint, _pos bigint, _del boolean, _pin int, _ver timestamp, _payload string"


@st.composite
def histories(draw):
    n_keys = draw(st.integers(1, 4))
    events = []
    positions = draw(st.lists(st.integers(0, 60), min_size=1, max_size=40, unique=True))
    for p in positions:
        k = draw(st.integers(0, n_keys - 1))
        d = draw(st.booleans()) and draw(st.booleans())
        v = None if d else T0 + timedelta(seconds=draw(st.integers(0, 5)))
        events.append({"key": k, "pos": p, "del": d, "pin": 0, "ver": v})
    for k in range(n_keys):
        if draw(st.booleans()):
            events.append({"key": k, "pos": -1, "del": False, "pin": 0,
                           "ver": T0 + timedelta(seconds=draw(st.integers(0, 5)))})
    return events


def _frame(spark, events):
    rows = [("t", e["key"], e["pos"], e["del"], e["pin"], e["ver"], f"p{e['pos']}") for e in events]
    return spark.createDataFrame(rows, SCHEMA)


def _rows(df):
    return {r["id"]: (r["version"], r["offset"]) for r in df.collect()}


def _expected(events):
    return {k: (e["ver"], e["pos"] if e["pos"] >= 0 else None) for k, e in replay(events).items()}


@settings(max_examples=25, deadline=None)
@given(histories(), st.sampled_from([2, 7, 1 << 20]))
def test_fold_matches_sequential_replay(spark, events, width):
    got = _rows(present_rows(fold(_frame(spark, events), bucket_width=width)))
    assert got == _expected(events)


@settings(max_examples=15, deadline=None)
@given(histories(), st.integers(0, 60))
def test_fold_is_the_same_for_any_batch_split(spark, events, cut):
    first = [e for e in events if e["pos"] < cut]
    second = [e for e in events if e["pos"] >= cut]
    state = fold(_frame(spark, first), bucket_width=4)
    again = fold(state_events(state).unionByName(_frame(spark, second)), bucket_width=4) if second else state
    # Redelivering the second batch changes nothing.
    again2 = fold(state_events(again).unionByName(_frame(spark, second)), bucket_width=4) if second else again
    assert _rows(present_rows(again)) == _expected(events)
    assert _rows(present_rows(again2)) == _expected(events)


@settings(max_examples=25, deadline=None)
@given(histories(), st.sampled_from([3, 1 << 20]))
def test_outcomes_match_sequential_replay(spark, events, width):
    got = {(r["id"], r["_pos"]): r["outcome"]
           for r in change_outcomes(_frame(spark, events), bucket_width=width).collect()}
    assert got == outcomes(events)


def test_unversioned_start_row_is_pinned(spark):
    rows = [("t", 1, -1, False, 1, None, "doc"), ("t", 1, 5, False, 0, T0, "new"),
            ("t", 2, -1, False, 1, None, "doc"), ("t", 2, 6, True, 0, None, None)]
    got = _rows(present_rows(fold(spark.createDataFrame(rows, SCHEMA))))
    assert got == {1: (None, None)}


def test_a_late_snapshot_row_cannot_revive_a_deleted_key(spark):
    log = spark.createDataFrame([("t", 1, 3, True, 0, None, None)], SCHEMA)
    snap = spark.createDataFrame([("t", 1, -1, False, 0, T0, "snap")], SCHEMA)
    state = fold(log)
    assert present_rows(fold(state_events(state).unionByName(snap))).count() == 0
    assert fold(state_events(state).unionByName(snap)).filter(F.col("last_delete") == 3).count() == 1
