"""Viewing rules: trailing windows, highlight weights, NULL versus zero, genre tests."""

from __future__ import annotations

from vistara.operators.audiences import heavy_viewers
from vistara.operators.catalog import genre_lists, highlight_keys
from vistara.operators.engagement import WindowSpec, active_days, engagement_windows, enrich_views_with_flags, new_user_flags
from tests.rows import D, T, table, view

AS_OF = D(2024, 9, 15)
FLOOR = D(2024, 6, 30)
PATTERNS = ("%große show%", "%top 1% quiz%", "%sam's garage%")


def _metrics(spark, views, assets=(), genres=()):
    enriched = enrich_views_with_flags(
        table(spark, "video_views", views),
        table(spark, "asset_genres", list(genres)),
        highlight_keys(table(spark, "assets", list(assets)), PATTERNS),
        FLOOR,
    )
    rows = engagement_windows(enriched, AS_OF, WindowSpec()).collect()
    return {r["user_id"]: r for r in rows}


def test_window_includes_its_first_day_and_later_dates(spark):
    views = [view(base_date=D(2024, 8, 31)), view(base_date=D(2024, 9, 1)), view(base_date=D(2024, 9, 16))]
    r = _metrics(spark, views)["DE-1"]
    assert r["wt_last_14d"] == 20
    assert r["wt_last_30d"] == 30


def test_floor_cuts_the_long_window(spark):
    r = _metrics(spark, [view(base_date=D(2024, 6, 30)), view(base_date=D(2024, 7, 1))])["DE-1"]
    assert r["wt_last_90d"] == 10


def test_highlight_copies_weight_sums_but_not_distinct_playbacks(spark):
    assets = [
        {"asset_id": "X1", "media_id": "M1", "epg_id": None, "show_title": "Die große Show"},
        {"asset_id": "X2", "media_id": "M1", "epg_id": None, "show_title": "Die große Show"},
        {"asset_id": "X3", "media_id": None, "epg_id": "G1", "show_title": "Top 1 Prozent Quiz"},
        {"asset_id": "X4", "media_id": None, "epg_id": "G1", "show_title": "top 1% quiz"},
        {"asset_id": "X5", "media_id": None, "epg_id": "G1", "show_title": "Sam's Garage"},
    ]
    r = _metrics(spark, [view(media_id="M1", epg_id="G1")], assets)["DE-1"]
    assert r["vv_last_14d"] == 1
    assert r["wt_last_14d"] == 60
    assert r["vv_show_14d"] == 6
    assert r["vv_vod_14d"] == 6


def test_title_patterns_are_like_patterns(spark):
    assets = [
        {"asset_id": "X1", "media_id": "M1", "epg_id": "G9", "show_title": "Top 1 Prozent Quiz"},
        {"asset_id": "X2", "media_id": "M2", "epg_id": None, "show_title": "DIE GROSSE SHOW"},
        {"asset_id": "X3", "media_id": None, "epg_id": "G3", "show_title": "DIE GROßE SHOW"},
        {"asset_id": "X4", "media_id": "M4", "epg_id": None, "show_title": None},
    ]
    keys = sorted(r["key"] for r in highlight_keys(table(spark, "assets", assets), PATTERNS).collect())
    assert keys == ["G3", "M1"]


def test_no_rows_in_window_is_null_but_no_match_is_zero(spark):
    r = _metrics(spark, [view(base_date=D(2024, 8, 26), asset_id="A1")], genres=[{"asset_id": "A1", "genre_name": "News"}])[
        "DE-1"
    ]
    assert r["vv_last_14d"] is None and r["wt_last_14d"] is None and r["vv_comedy_14d"] is None
    assert r["vv_comedy_30d"] == 0
    assert r["vv_last_30d"] == 1


def test_ads_are_a_sum_of_two_sums(spark):
    both_missing = [view(started_ads_preroll=1, started_ads_midroll=None), view(started_ads_preroll=2, started_ads_midroll=None)]
    assert _metrics(spark, both_missing)["DE-1"]["ads_14d"] is None
    mixed = [view(started_ads_preroll=1, started_ads_midroll=None), view(started_ads_preroll=None, started_ads_midroll=2)]
    assert _metrics(spark, mixed)["DE-1"]["ads_14d"] == 3


def test_short_window_reality_test_is_case_sensitive(spark):
    r = _metrics(spark, [view(base_date=AS_OF)], genres=[{"asset_id": "A1", "genre_name": "Reality"}])["DE-1"]
    assert r["vv_reality_14d"] == 0
    assert r["vv_reality_30d"] == 1
    assert "vv_anime_14d" not in r.asDict() and r["vv_anime_30d"] == 0


def test_playbacks_counted_once_rows_counted_each_time(spark):
    r = _metrics(spark, [view(media_id="M7"), view(media_id="M7")])["DE-1"]
    assert r["vv_last_14d"] == 1
    assert r["vv_vod_14d"] == 2


def test_null_entitlement_feeds_sums_but_not_playbacks(spark):
    r = _metrics(spark, [view(entitlement_id=None), view(entitlement_id=None)])["DE-1"]
    assert r["vv_last_14d"] == 0
    assert r["wt_last_14d"] == 20


def test_live_excludes_on_demand_catch_up_and_missing_types(spark):
    rows = [view(livestream_type="linear"), view(livestream_type="odc"), view(livestream_type=None), view(livestream_type="event")]
    assert _metrics(spark, rows)["DE-1"]["vv_live_14d"] == 2


def test_genre_list_is_sorted_distinct_and_keeps_case(spark):
    genres = [
        {"asset_id": "A1", "genre_name": "reality"},
        {"asset_id": "A1", "genre_name": "Reality"},
        {"asset_id": "A1", "genre_name": "Reality"},
        {"asset_id": "A1", "genre_name": " Comedy"},
        {"asset_id": "A2", "genre_name": None},
    ]
    got = {r["asset_id"]: r["genre_list"] for r in genre_lists(table(spark, "asset_genres", genres)).collect()}
    assert got == {"A1": " Comedy, Reality, reality", "A2": ""}


def test_heavy_viewer_window_is_strict(spark):
    rows = [
        view(user_id="DE-1", base_date=D(2024, 9, 8), total_duration_sec=14_400),
        view(user_id="DE-2", base_date=D(2024, 9, 9), total_duration_sec=14_400),
        view(user_id="DE-3", base_date=D(2024, 9, 9), total_duration_sec=14_400, device_platform="OTT"),
        view(user_id="AT-4", base_date=D(2024, 9, 9), total_duration_sec=14_400),
        view(user_id="DE-5", base_date=D(2024, 9, 20), total_duration_sec=7_200),
        view(user_id="DE-5", base_date=D(2024, 9, 20), total_duration_sec=7_200),
    ]
    got = heavy_viewers(
        table(spark, "video_views", rows), AS_OF, days=7, platform="ott", id_prefix="DE-", min_seconds=14_400
    ).collect()
    assert sorted((r["user_id"], r["duration"]) for r in got) == [("DE-2", 14_400), ("DE-5", 14_400)]


def test_two_reference_dates_give_what_each_gives_alone(spark):
    dates = {"_old": D(2024, 9, 1), "_new": AS_OF}
    views = [view(user_id=u, entitlement_id=f"E{i}", base_date=D(2024, m, 5 + i)) for i in range(9) for u, m in (("a", 8), ("b", 9), (None, 7))]
    enriched = enrich_views_with_flags(table(spark, "video_views", views), table(spark, "asset_genres", []), highlight_keys(table(spark, "assets", []), PATTERNS), FLOOR)
    screens = table(spark, "screen_views", [{"user_id": u, "base_date": D(2024, m, d)} for u, m, d in (("a", 8, 20), ("a", 9, 2), ("a", 9, 2), ("b", 8, 19), ("c", 5, 1))])
    signups = table(spark, "account_created", [{"distinct_id": u, "created_at": T(2024, m, d)} for u, m, d in (("a", 8, 20), ("b", 9, 2), ("c", 5, 1))])
    for build in (
        lambda as_of: engagement_windows(enriched, as_of, WindowSpec()),
        lambda as_of: active_days(screens, as_of, 14),
        lambda as_of: new_user_flags(signups, as_of, 14),
    ):
        both = {r["user_id"]: r.asDict() for r in build(dates).collect()}
        for suffix, date in dates.items():
            alone = {r["user_id"]: r.asDict() for r in build(date).collect()}
            assert alone.keys() <= both.keys()
            for user, row in both.items():
                own = {c.removesuffix(suffix): v for c, v in row.items() if c.endswith(suffix)}
                expected = alone.get(user, dict.fromkeys(own))
                assert own == {c: v for c, v in expected.items() if c != "user_id"}
