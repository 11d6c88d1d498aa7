"""Identity resolution, sessions and table profiling rules."""

from __future__ import annotations

import random

import pytest

from pyspark.sql import functions as F

from vistara.operators import sessions
from vistara.operators.quality import duplicate_rows_report, table_describe, table_null_counts
from tests.rows import D, T, table


def tv(market, user, device, time, distinct=None):
    return {
        "market": market,
        "user_id": user,
        "device_id": device,
        "distinct_id": distinct or user or f"$device:{device}",
        "event_time": time,
    }


def screen(seq, inst, sess, time, name, user=None, arb=False, market="DE", day=None):
    return {
        "seq": seq,
        "market": market,
        "user_id": user,
        "installation_id": inst,
        "session_id": sess,
        "ingested_at": time,
        "base_date": day or time.date(),
        "screen_name": name,
        "is_arbitrage_traffic": arb,
    }


def test_first_screen_decides_and_ties_go_to_smaller_offset(spark):
    rows = [
        screen(2, "i1", "s1", T(2024, 9, 1, 10), "Search"),
        screen(3, "i1", "s1", T(2024, 9, 1, 11), "For You"),
        screen(5, "i1", "s2", T(2024, 9, 2, 10), "For You"),
        screen(4, "i1", "s2", T(2024, 9, 2, 10), "Home"),
        screen(6, "i2", "s2", T(2024, 9, 3, 9), "For You", day=D(2024, 9, 2)),
        screen(6, "i2", "s2", T(2024, 9, 3, 9), "For You", day=D(2024, 9, 2)),
        screen(7, None, "s1", T(2024, 9, 4), "For You "),
        screen(8, None, None, T(2024, 9, 4), "For You"),
    ]
    screens = table(spark, "screen_views", rows)
    got = {r["base_date"]: r["sessions"] for r in sessions.session_entry_screens(screens, "For You").collect()}
    assert got == {D(2024, 9, 2): 1, D(2024, 9, 4): 1}
    mix = {(r["base_date"], r["screen_name"]): r["sessions"] for r in sessions.session_entry_screen_mix(screens).collect()}
    assert sum(mix.values()) == 5
    summary = {(r["installation_id"], r["session_id"]): r for r in sessions.session_summary(screens).collect()}
    assert summary[("i2", "s2")]["screens"] == 1
    assert summary[("i1", "s1")]["entry_screen"] == "Search"


def test_late_views(spark):
    rows = [
        screen(1, "i", "s", T(2024, 9, 3, 1), "Home", day=D(2024, 9, 1)),
        screen(2, "i", "s", T(2024, 9, 1, 1), "Home", day=D(2024, 9, 1)),
        screen(3, "i", "s", T(2024, 9, 2, 1), "Home", day=D(2024, 9, 2)),
    ]
    got = {r["base_date"]: tuple(r)[1:] for r in sessions.late_screen_views(table(spark, "screen_views", rows)).collect()}
    assert got == {D(2024, 9, 1): (2, 1, 2), D(2024, 9, 2): (1, 0, 0)}


def test_quartiles_are_interpolated(spark):
    df = spark.createDataFrame([(1,), (2,), (3,), (4,), (None,)], "x bigint")
    r = table_describe(df, ["x"]).first()
    assert (r["count"], r["q1"], r["median"], r["q3"]) == (4, 1.75, 2.5, 3.25)
    assert abs(r["stddev"] - 1.2909944) < 1e-6
    one = table_describe(spark.createDataFrame([(7,)], "x bigint"), ["x"]).first()
    assert one["stddev"] is None


def test_null_counts_and_repeats(spark):
    df = spark.createDataFrame([("a", None), ("a", None), ("A", 1)], "s string, n bigint")
    counts = {r["column_name"]: tuple(r)[2:] for r in table_null_counts({"t": df}).collect()}
    assert counts == {"s": (3, 0, 2), "n": (3, 2, 1)}
    rep = duplicate_rows_report({"t": df}).first()
    assert (rep["rows"], rep["distinct_rows"], rep["repeated_rows"]) == (3, 2, 1)


def _components_by_union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for m, u, d in edges:
        a, b = find((m, "u", u)), find((m, "d", d))
        if a != b:
            parent[a] = b
    groups = {}
    for node in list(parent):
        groups.setdefault(find(node), []).append(node)
    out = {}
    for members in groups.values():
        users = sorted(n[2] for n in members if n[1] == "u")
        devices = [n for n in members if n[1] == "d"]
        for n in members:
            if n[1] == "u":
                out[(n[0], n[2])] = (users[0], len(users), len(devices))
    return out


def test_exact_quartiles_over_many_slices(spark):
    rng = random.Random(4)
    rows = [(rng.choice([None, 0.0, float(rng.randint(-50, 50)), rng.gauss(0, 1e6)]), None, rng.randint(0, 2)) for _ in range(3001)]
    table = spark.createDataFrame(rows, "a double, b int, c bigint")
    got = {r.column_name: r for r in table_describe(table, ["a", "b", "c"]).collect()}
    want = table.agg(F.percentile("a", [0.25, 0.5, 0.75]), F.percentile("c", [0.25, 0.5, 0.75])).first()
    assert [got["a"].q1, got["a"].median, got["a"].q3] == pytest.approx(want[0])
    assert [got["c"].q1, got["c"].median, got["c"].q3] == want[1]
    assert (got["b"]["count"], got["b"].q1, got["b"].median) == (0, None, None)
