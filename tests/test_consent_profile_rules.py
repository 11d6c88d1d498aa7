"""Consent and profile rules: latest state, history, quarantine, hashes, profile rows."""

from __future__ import annotations

import json

from vistara.operators.consent import (
    bad_consent_messages,
    consent_history,
    email_hashes,
    latest_consent,
    recent_consents,
)
from vistara.operators.profiles import audience_sizes, profile_changes, profile_changes_between, profile_duplicate_users, user_profiles
from vistara.sources.messages import parse_consent_messages
from tests.rows import D, T, table

# Every consent message and account record below is made up for the tests.
FLOOR = D(2024, 6, 30)
EXCLUDED = "%sso.example%"


def msg(seq, user="DE-1", time="2024-09-10 09:00:00.000", **fields):
    body = {"user_id": user, "ingestion_time": time, "device_platform": "ott"}
    body.update(fields)
    return {"seq": seq, "record_content": json.dumps(body)}


def _latest(spark, rows):
    parsed = parse_consent_messages(table(spark, "consent_log", rows))
    return {r["user_id"]: r for r in latest_consent(parsed, FLOOR, EXCLUDED).collect()}


def test_later_time_same_day_wins(spark):
    rows = [msg(1, amazon_audiences=True, time="2024-09-10 09:00:00.000"), msg(2, amazon_audiences=False, time="2024-09-10T10:00:00.000Z")]
    assert _latest(spark, rows)["DE-1"]["amazon_audiences"] is False


def test_late_arrival_with_older_time_does_not_win(spark):
    rows = [msg(1, amazon_audiences=False, time="2024-09-10 10:00:00"), msg(99, amazon_audiences=True, time="2024-09-10 09:00:00")]
    assert _latest(spark, rows)["DE-1"]["amazon_audiences"] is False


def test_equal_times_go_to_larger_offset(spark):
    rows = [msg(5, braze=True), msg(7, braze=False), msg(5, braze=True)]
    assert _latest(spark, rows)["DE-1"]["braze"] is False


def test_excluded_newer_message_leaves_older_in_force(spark):
    rows = [
        msg(1, amazon_audiences=True, time="2024-09-01 09:00:00"),
        msg(2, amazon_audiences=False, time="2024-09-02 09:00:00", url="https://sso.example/login"),
    ]
    r = _latest(spark, rows)["DE-1"]
    assert r["amazon_audiences"] is True and r["ingestion_date"] == D(2024, 9, 1)


def test_missing_flag_stays_null_and_is_not_filled(spark):
    rows = [msg(1, amazon_audiences=True, time="2024-09-01 09:00:00"), msg(2, time="2024-09-02 09:00:00")]
    assert _latest(spark, rows)["DE-1"]["amazon_audiences"] is None


def test_floor_padding_and_unreadable_times(spark):
    rows = [
        msg(1, user=" DE-2", time="2024-07-01 00:00:00"),
        msg(2, user="DE-3", time="2024-06-30 23:59:59"),
        msg(3, user="DE-4", time="1725955200000"),
        {"seq": 4, "record_content": '{"user_id":"DE-5","ingestion_time":"2024-09-01 10:00'},
        msg(5, user="DE-6", amazon_audiences="true"),
    ]
    got = _latest(spark, rows)
    assert set(got) == {"DE-2", "DE-6"}
    assert got["DE-6"]["amazon_audiences"] is None


def test_recent_consents_keep_ids_as_stored_and_repeats(spark):
    rows = [msg(1, user=" DE-1", time="2024-09-09 00:00:00"), msg(1, user=" DE-1", time="2024-09-09 00:00:00"), msg(2, time="2024-09-08 23:00:00")]
    parsed = parse_consent_messages(table(spark, "consent_log", rows))
    got = recent_consents(parsed, D(2024, 9, 15), 7, "ott").collect()
    assert [r["user_id"] for r in got] == [" DE-1", " DE-1"]


def test_quarantine_reasons(spark):
    rows = [
        {"seq": 1, "record_content": "not json"},
        {"seq": 2, "record_content": "[1, 2]"},
        msg(3, user="  "),
        msg(4, user=None),
        msg(5, time="1725955200000"),
        msg(6),
        msg(6),
    ]
    log = table(spark, "consent_log", rows)
    got = {r["seq"]: r["reason"] for r in bad_consent_messages(log, parse_consent_messages(log)).collect()}
    assert got == {1: "unparseable", 2: "unparseable", 3: "no_user", 4: "no_user", 5: "bad_time"}


def test_history_periods_follow_time_then_offset(spark):
    rows = [
        msg(3, time="2024-09-01 10:00:00", braze=True),
        msg(1, time="2024-09-01 10:00:00", braze=False),
        msg(2, time="2024-09-03 08:00:00"),
        msg(2, time="2024-09-03 08:00:00"),
        msg(9, user="DE-2", time="2024-09-01 00:00:00"),
    ]
    got = {r["seq"]: r for r in consent_history(parse_consent_messages(table(spark, "consent_log", rows))).collect()}
    assert len(got) == 4
    assert got[1]["valid_to"] == T(2024, 9, 1, 10)
    assert got[3]["valid_to"] == T(2024, 9, 3, 8)
    assert got[2]["valid_to"] is None and got[2]["is_current"]
    assert got[9]["is_current"]


def _records(spark, contents):
    return table(spark, "user_records", [{"record_content": c} for c in contents])


def test_email_hashes_are_read_not_computed(spark):
    contents = [
        '{"account_id":" DE-1","account":{"email_hash":"aa"}}',
        '{"account_id":"DE-1","account":{"email_hash":"bb"}}',
        '{"account_id":"DE-1","account":{"email_hash":"aa"}}',
        '{"account_id":"DE-2","account":{"email_hash":""}}',
        '{"account_id":"DE-3","account":null}',
        '{"account_id":"DE-4","account":{}}',
        '{"account_id":"DE-5"',
    ]
    got = sorted(tuple(r) for r in email_hashes(_records(spark, contents)).collect())
    assert got == [("DE-1", "aa"), ("DE-1", "bb"), ("DE-2", "")]


def _profiles(spark, factsheet, hashes_json, consent_rows):
    parsed = parse_consent_messages(table(spark, "consent_log", consent_rows))
    empty_views = spark.createDataFrame([], "user_id string, vv_last_14d bigint")
    active = spark.createDataFrame([], "user_id string, active_days_last_14d bigint")
    new = spark.createDataFrame([], "user_id string, new_user_last_14d boolean")
    return user_profiles(
        table(spark, "user_factsheet", factsheet),
        email_hashes(_records(spark, hashes_json)),
        latest_consent(parsed, FLOOR, EXCLUDED),
        active,
        new,
        empty_views,
        id_prefix="DE-",
        counting_rule="all",
    )


def test_profile_rows_per_user(spark):
    fact = [
        {"user_id": u, "take_seconds_rule": "all", "total_video_views": 1, "total_watchtime_sec": 5}
        for u in ("DE-1", "DE-1", "DE-2", "DE-3", "DE-4", "AT-5")
    ] + [{"user_id": "DE-6", "take_seconds_rule": "min30", "total_video_views": 1, "total_watchtime_sec": 5}]
    hashes = [
        '{"account_id":"DE-1","account":{"email_hash":"h1"}}',
        '{"account_id":"DE-1","account":{"email_hash":"h2"}}',
        '{"account_id":"DE-2","account":{"email_hash":""}}',
        '{"account_id":"DE-3","account":{"email_hash":"h3"}}',
        '{"account_id":"DE-4","account":{"email_hash":"h4"}}',
        '{"account_id":"AT-5","account":{"email_hash":"h5"}}',
        '{"account_id":"DE-6","account":{"email_hash":"h6"}}',
    ]
    consents = [msg(i, user=u, amazon_audiences=False, braze=False) for i, u in enumerate(["DE-1", "DE-2", "DE-4", "AT-5", "DE-6"])]
    prof = _profiles(spark, fact, hashes, consents)
    got = sorted((r["user_id"], r["email_hash"]) for r in prof.collect())
    assert got == [("DE-1", "h1"), ("DE-1", "h2"), ("DE-4", "h4")]
    dup = profile_duplicate_users(prof).collect()
    assert [(r["user_id"], r["profile_rows"], r["email_hashes"]) for r in dup] == [("DE-1", 2, 2)]
    sizes = {r["channel"]: (r["allowed"], r["refused"], r["unknown"]) for r in audience_sizes(prof).collect()}
    assert sizes["amazon_audiences"] == (0, 2, 0)
    assert sizes["google_ads_audiences"] == (0, 0, 2)


def test_profile_changes_compare_rows_as_multisets(spark):
    schema = "user_id string, email_hash string, x bigint"
    old = spark.createDataFrame([("u1", "h", 1), ("u2", "h", None), ("u3", "h", 1), ("u4", "h", 1), ("u4", "h", 1)], schema)
    new = spark.createDataFrame([("u1", "h", 2), ("u2", "h", None), ("u5", "h", 1), ("u4", "h", 1)], schema)
    got = {r["user_id"]: (r["status"], r["old_rows"], r["new_rows"]) for r in profile_changes(old, new).collect()}
    assert got == {
        "u1": ("changed", 1, 1),
        "u2": ("same", 1, 1),
        "u3": ("removed", 1, 0),
        "u4": ("changed", 2, 1),
        "u5": ("added", 0, 1),
    }


def test_builds_side_by_side_compare_like_separate_tables(spark):
    schema = "user_id string, x_old bigint, email_hash string, x_new bigint"
    wide = spark.createDataFrame([("u1", 1, "h", 2), ("u2", None, "h", None), ("u3", 1, "h", 2), ("u3", 2, "h", 1)], schema)
    got = {r["user_id"]: tuple(r)[1:] for r in profile_changes_between(wide, ["_old", "_new"]).collect()}
    assert got == {"u1": ("changed", 1, 1), "u2": ("same", 1, 1), "u3": ("same", 2, 2)}


def test_hot_user_with_a_third_of_all_messages(spark):
    # A made-up log where one user sends a third of all messages, many within one hour.
    rows = []
    for i in range(600):
        user = "DE-HOT" if i % 3 == 0 else f"DE-{i}"
        minute, second = (i // 60) % 60, i % 60
        rows.append(msg(i, user=user, time=f"2024-09-1{i % 2} 0{i % 3}:{minute:02d}:{second:02d}.000", braze=i % 2 == 0))
    parsed = parse_consent_messages(table(spark, "consent_log", rows))
    hist = [r for r in consent_history(parsed).collect() if r["user_id"] == "DE-HOT"]
    assert len(hist) == 200
    ordered = sorted(hist, key=lambda r: (r["valid_from"], r["seq"]))
    for a, b in zip(ordered, ordered[1:]):
        assert a["valid_to"] == b["valid_from"]
    assert ordered[-1]["is_current"] and sum(r["is_current"] for r in hist) == 1
    latest = {r["user_id"]: r for r in latest_consent(parsed, FLOOR, EXCLUDED).collect()}
    assert latest["DE-HOT"]["braze"] == ordered[-1]["braze"]
    assert len(latest) == 401
