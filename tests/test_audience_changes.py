"""Audience changes, show reach, ads by consent and the return forecast against plain counts over single rows."""

from __future__ import annotations

import dataclasses
import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.rows import table, view
from vistara.operators import consent, forecast
from vistara.operators.joins import bounded_broadcast
from vistara.operators.profiles import AUDIENCE_CHANNELS, audience_sizes
from vistara.plans import batch
from vistara.plans.params import DEFAULT as P
from vistara.sources.messages import parse_consent_messages
from vistara.sources.tables import read_table

SAMPLES = pytest.mark.parametrize("sample", ["sf0.01", "odd"])


def messages(spark, folder):
    return parse_consent_messages(read_table(spark, folder, "consent_log"))


def flags_on(spark, folder, day) -> dict:
    """Each user's newest message in a log that ends with ``day``."""
    log = messages(spark, folder).filter(F.col("ingestion_date") <= F.lit(day))
    return {r.user_id: r for r in consent.latest_consent(log, P.consent_floor, P.excluded_consent_url).collect()}


@SAMPLES
def test_changes_lead_from_the_old_audience_to_the_new_one(spark, data_dir, sample):
    folder = f"{data_dir}/{sample}"
    pairs = {(r.user_id, r.email_hash) for r in batch.user_profile_refresh_job(spark, folder).select("user_id", "email_hash").collect()}
    audiences = []
    for day in (P.previous_as_of, P.as_of):
        flags = flags_on(spark, folder, day)
        audiences.append({(ch, *pair) for pair in pairs for ch in AUDIENCE_CHANNELS if pair[0] in flags and flags[pair[0]][ch]})
    rows = batch.audience_sync_job(spark, folder).collect()
    changes = {a: {(r.channel, r.user_id, r.email_hash) for r in rows if r.action == a} for a in ("add", "remove")}
    assert changes == {"add": audiences[1] - audiences[0], "remove": audiences[0] - audiences[1]}
    assert len(rows) == sum(map(len, changes.values())) > 0


@SAMPLES
def test_reach_counts_each_viewer_once_per_title(spark, data_dir, sample):
    folder = f"{data_dir}/{sample}"
    titles = defaultdict(set)
    for r in batch.highlight_keys_job(spark, folder).collect():
        titles[r.key].add(r.show_title)
    viewers = defaultdict(set)
    for r in read_table(spark, folder, "video_views").filter(F.col("base_date") > F.lit(P.view_floor)).collect():
        for key in {r.media_id, r.epg_id} - {None}:
            for title in titles.get(key, ()):
                viewers[title] |= {r.user_id} - {None}
    allowed = defaultdict(set)
    for r in batch.user_profile_refresh_job(spark, folder).collect():
        for channel in AUDIENCE_CHANNELS:
            allowed[channel] |= {r.user_id} if r[channel] else set()
    want = {(t, ch): (len(users), len(users & allowed[ch])) for t, users in viewers.items() if users for ch in AUDIENCE_CHANNELS}
    rows = batch.show_audience_reach_job(spark, folder).collect()
    assert {(r.show_title, r.channel): (r.viewers, r.reachable) for r in rows} == want
    assert len(rows) == len(want) > 0


@SAMPLES
def test_ads_fall_under_the_consent_of_their_day(spark, data_dir, sample):
    folder = f"{data_dir}/{sample}"
    log = consent.usable_messages(messages(spark, folder), P.view_floor, P.excluded_consent_url).collect()
    by_user = defaultdict(list)
    for r in log:
        by_user[r.user_id].append(r)
    groups = defaultdict(list)
    for r in read_table(spark, folder, "video_views").filter(F.col("base_date") > F.lit(P.view_floor)).collect():
        earlier = [m for m in by_user.get(r.user_id, ()) if m.ingestion_date <= r.base_date]
        newest = max(earlier, key=lambda m: (m.ingestion_time, m.seq)) if earlier else None
        for channel in AUDIENCE_CHANNELS:
            flag = newest[channel] if newest else None
            groups[r.base_date, channel, {True: "allowed", False: "refused", None: "unknown"}[flag]].append(r)

    def total(rows, column):
        values = [r[column] for r in rows if r[column] is not None]
        return sum(values) if values else None

    want = {}
    for key, rows in groups.items():
        before, within = total(rows, "started_ads_preroll"), total(rows, "started_ads_midroll")
        want[key] = (len(rows), total(rows, "total_duration_sec"), None if before is None or within is None else before + within)
    rows = batch.ads_by_consent_job(spark, folder).collect()
    assert {(r.base_date, r.channel, r.consent): (r.views, r.watch_time_sec, r.ads) for r in rows} == want
    assert len(rows) == len(want)


def test_every_channel_has_a_size(spark):
    none = spark.createDataFrame([], "user_id string, " + ", ".join(f"{ch} boolean" for ch in AUDIENCE_CHANNELS))
    assert sorted(map(tuple, audience_sizes(none).collect())) == sorted((ch, 0, 0, 0) for ch in AUDIENCE_CHANNELS)


def test_history_ends_at_the_cut_off(spark):
    day = dt.date(2024, 9, 1)
    past = [view(user_id="DE-1", base_date=day - dt.timedelta(n), total_duration_sec=None) for n in (0, 3, 3, 80)]
    later = [view(user_id=u, base_date=day + dt.timedelta(n)) for u, n in (("DE-1", 1), ("DE-2", 2), (None, 1))]
    with_later, without = (table(spark, "video_views", rows) for rows in (past + later, past))
    history = forecast.viewing_history(with_later, P.view_floor, day).collect()
    assert history == forecast.viewing_history(without, P.view_floor, day).collect()
    assert [(r.user_id, r.days_since_last, r.active_days, r.views_7d, r.hours_7d) for r in history] == [("DE-1", 0, 2, 3, 0)]
    returned = forecast.with_return(forecast.viewing_history(with_later, P.view_floor, day), with_later, day, dataclasses.replace(P).as_of)
    assert [r.returned for r in returned.collect()] == [1]


def test_only_small_dimensions_are_broadcast(spark):
    rows = spark.createDataFrame([(i, "x" * 1000) for i in range(50)], "i int, text string")

    def hinted(dim):
        return "ResolvedHint" in dim._jdf.queryExecution().analyzed().toString()

    assert hinted(bounded_broadcast(rows)) and hinted(bounded_broadcast(rows.limit(0)))
    assert not hinted(bounded_broadcast(rows, max_rows=49)) and not hinted(bounded_broadcast(rows, max_bytes=50_000))
