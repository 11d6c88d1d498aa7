"""Invariants: wider windows never count less, buckets add up, and partitioning never changes results."""

from __future__ import annotations

from pyspark.sql import functions as F

from vistara.operators import sessions
from vistara.operators.catalog import highlight_keys
from vistara.operators.engagement import engagement_windows, enrich_views_with_flags
from vistara.plans import batch
from vistara.plans.params import DEFAULT
from vistara.sources.tables import read_table

METRICS = ["vv_last", "wt_last", "vv_owner_a_content", "vv_owner_b_content", "vv_comedy", "vv_fiction", "vv_vod", "vv_live", "ads", "vv_show"]


def test_wider_windows_never_count_less(spark, odd):
    rows = batch.engagement_windows_job(spark, odd).collect()
    windows = DEFAULT.windows.windows
    for r in rows:
        for m in METRICS:
            values = [r[f"{m}_{n}d"] for n in windows]
            present = [v for v in values if v is not None]
            assert present == sorted(present), (r["user_id"], m, values)
            first = next((i for i, v in enumerate(values) if v is not None), len(values))
            assert all(v is not None for v in values[first:]), (r["user_id"], m, values)


def test_entry_screen_mix_adds_up_to_sessions_per_day(spark, odd):
    screens = read_table(spark, odd, "screen_views")
    mix = sessions.session_entry_screen_mix(screens).groupBy("base_date").agg(F.sum("sessions").alias("s"))
    firsts = sessions.session_first_rows(screens).groupBy("base_date").count()
    assert sorted(tuple(r) for r in mix.collect()) == sorted(tuple(r) for r in firsts.collect())


def test_results_ignore_partitioning_and_row_order(spark, odd):
    views = read_table(spark, odd, "video_views")
    genres = read_table(spark, odd, "asset_genres")
    keys = highlight_keys(read_table(spark, odd, "assets"), DEFAULT.highlight_patterns)

    def run(v):
        enriched = enrich_views_with_flags(v, genres, keys, DEFAULT.view_floor)
        return engagement_windows(enriched, DEFAULT.as_of, DEFAULT.windows)

    a = run(views)
    b = run(views.repartition(13, "base_date").sortWithinPartitions(F.rand(5)))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_repeated_profile_builds_are_equal(spark, sf0001):
    a = batch.user_profile_refresh_job(spark, sf0001)
    b = batch.user_profile_refresh_job(spark, sf0001)
    assert a.count() > 0
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
