"""Viewing engagement: enrichment, sign-ups, active days and trailing-window metrics.

The window metrics follow one plan for all windows: one masked sum per
window and metric, aggregated per user so that it combines map-side, and a
narrow per-(user, playback) aggregate of the latest date for the distinct
playback counts. No distinct count (and so no ``Expand``) is needed, and no
wide row per playback is ever shuffled.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vistara.functions.columns import day_floor, window_start
from vistara.operators.catalog import genre_lists, highlight_key_counts
from vistara.operators.joins import bounded_broadcast

VIEW_COLUMNS = (
    "user_id",
    "entitlement_id",
    "total_duration_sec",
    "content_owner",
    "media_id",
    "epg_id",
    "livestream_type",
    "started_ads_preroll",
    "started_ads_midroll",
    "asset_id",
    "base_date",
    "device_platform",
)

# Genre words counted per window; a view counts for every word its genre list contains.
GENRE_WORDS = ("reality", "comedy", "fiction", "anime")


@dataclass(frozen=True)
class WindowSpec:
    """Which trailing windows to compute and how.

    ``legacy_short_window`` keeps the 14-day block as the profile table has it:
    its reality test is case-sensitive and it has no anime column.
    """

    windows: tuple[int, ...] = (14, 30, 45, 60, 90)
    owners: tuple[str, ...] = ("OWNER_A", "OWNER_B")
    legacy_short_window: bool = True
    short_window: int = 14


Date = dt.date | str | None
# One reference date, or several: then every result column comes once per date, with that date's key appended to its name.
Dates = Date | Mapping[str, Date]


def _by_suffix(as_of: Dates) -> Mapping[str, Date]:
    return as_of if isinstance(as_of, Mapping) else {"": as_of}


def new_user_flags(signups: DataFrame, as_of: Dates, days: int) -> DataFrame:
    """Users with a sign-up at or after midnight ``days`` days before the reference date.

    The flag is TRUE or the user is absent (NULL when another date has the user), never FALSE.
    """
    recent = {x: F.col("created_at") >= window_start(d, days).cast("timestamp_ntz") for x, d in _by_suffix(as_of).items()}
    return (
        signups.filter(reduce(or_, recent.values()))
        .groupBy(F.col("distinct_id").alias("user_id"))
        .agg(*[F.max(F.when(inside, True)).alias(f"new_user_last_{days}d{x}") for x, inside in recent.items()])
    )


def active_days(screens: DataFrame, as_of: Dates, days: int) -> DataFrame:
    """Distinct days with any screen view per user, from ``days`` days before the reference date."""
    recent = {x: F.col("base_date") >= window_start(d, days) for x, d in _by_suffix(as_of).items()}
    return (
        screens.filter(reduce(or_, recent.values()))
        .select("user_id", "base_date")
        .distinct()
        .groupBy("user_id")
        .agg(*[F.nullif(F.count_if(inside), F.lit(0)).alias(f"active_days_last_{days}d{x}") for x, inside in recent.items()])
    )


def asset_genre_flags(asset_genres: DataFrame) -> DataFrame:
    """Genre list per asset with the genre tests done once per asset, not per view."""
    lists = genre_lists(asset_genres)
    g = F.col("genre_list")
    return lists.select(
        "asset_id",
        "genre_list",
        g.contains("reality").alias("_g_reality_exact"),
        *[F.lower(g).contains(w).alias(f"_g_{w}") for w in GENRE_WORDS],
    )


def enrich_views_with_flags(
    views: DataFrame, asset_genres: DataFrame, highlights: DataFrame, after: dt.date | str
) -> DataFrame:
    """Views after the floor with genre list, genre flags and highlight weight.

    A view matching ``m`` highlight rows on its media id and ``n`` on its
    guide id counts ``max(m,1)·max(n,1)`` times in every sum, as the
    equivalent pair of left joins would; the weight carries that without
    multiplying rows. Both dimensions are one row per asset or key and are
    broadcast after a size check.
    """
    genres = bounded_broadcast(asset_genre_flags(asset_genres))
    counts = bounded_broadcast(highlight_key_counts(highlights))
    by_media, by_epg = counts.alias("_hm"), counts.alias("_he")
    v = views.filter(F.col("base_date") > day_floor(after))
    v = v.join(genres, "asset_id", "left")
    v = v.join(by_media, v["media_id"] == F.col("_hm.key"), "left")
    v = v.join(by_epg, v["epg_id"] == F.col("_he.key"), "left")
    m = F.coalesce(F.col("_hm.copies"), F.lit(0))
    n = F.coalesce(F.col("_he.copies"), F.lit(0))
    return v.select(
        *VIEW_COLUMNS,
        "genre_list",
        (F.greatest(m, F.lit(1)) * F.greatest(n, F.lit(1))).cast("bigint").alias("highlight_weight"),
        ((m + n) > 0).alias("is_highlight"),
        "_g_reality_exact",
        *[f"_g_{w}" for w in GENRE_WORDS],
    )


def enrich_views(
    views: DataFrame, asset_genres: DataFrame, highlights: DataFrame, after: dt.date | str
) -> DataFrame:
    """Views after the floor with genre list, highlight weight and highlight flag."""
    enriched = enrich_views_with_flags(views, asset_genres, highlights, after)
    return enriched.select(*VIEW_COLUMNS, "genre_list", "highlight_weight", "is_highlight")


def _flag(cond: Column, weight: Column) -> Column:
    return F.when(cond, weight).otherwise(F.lit(0).cast("bigint"))


def view_values(enriched: DataFrame, spec: WindowSpec) -> DataFrame:
    """Per-row weighted values that the window metrics add up.

    Count-like values are the weight or 0, so a window with rows but no match
    gives 0; duration and ad values stay NULL when the source is NULL, so a
    window whose values are all NULL gives NULL.
    """
    w = F.col("highlight_weight")
    values = {
        "v_rows": F.lit(1).cast("bigint"),
        "v_dur": w * F.col("total_duration_sec"),
        "v_pre": w * F.col("started_ads_preroll"),
        "v_mid": w * F.col("started_ads_midroll"),
        "v_vod": _flag(F.col("media_id").isNotNull(), w),
        "v_live": _flag(F.col("livestream_type").isNotNull() & (F.col("livestream_type") != "odc"), w),
        "v_show": _flag(F.col("is_highlight"), w),
        "v_g_reality_exact": _flag(F.col("_g_reality_exact"), w),
    }
    for word in GENRE_WORDS:
        values[f"v_g_{word}"] = _flag(F.col(f"_g_{word}"), w)
    for i, owner in enumerate(spec.owners):
        values[f"v_owner_{i}"] = _flag(F.col("content_owner") == owner, w)
    return enriched.select("user_id", "entitlement_id", "base_date", *[e.alias(k) for k, e in values.items()])


VALUE_COLUMNS_FIXED = (
    "v_rows",
    "v_dur",
    "v_pre",
    "v_mid",
    "v_vod",
    "v_live",
    "v_show",
    "v_g_reality_exact",
    *[f"v_g_{w}" for w in GENRE_WORDS],
)


def value_columns(spec: WindowSpec) -> tuple[str, ...]:
    return VALUE_COLUMNS_FIXED + tuple(f"v_owner_{i}" for i in range(len(spec.owners)))


def daily_view_partials(values: DataFrame, spec: WindowSpec) -> DataFrame:
    """Sum the per-row values per (user, playback, day): the state kept for streams."""
    cols = value_columns(spec)
    return values.groupBy("user_id", "entitlement_id", "base_date").agg(*[F.sum(c).alias(c) for c in cols])


def _metric_names(spec: WindowSpec, n: int) -> list[tuple[str, str]]:
    """(output column, value column) pairs for window ``n``, in output order."""
    short = spec.legacy_short_window and n == spec.short_window
    out: list[tuple[str, str]] = [(f"wt_last_{n}d", "v_dur")]
    for i, owner in enumerate(spec.owners):
        out.append((f"vv_{owner.lower()}_content_{n}d", f"v_owner_{i}"))
    out.append((f"vv_reality_{n}d", "v_g_reality_exact" if short else "v_g_reality"))
    out.append((f"vv_comedy_{n}d", "v_g_comedy"))
    out.append((f"vv_fiction_{n}d", "v_g_fiction"))
    if not short:
        out.append((f"vv_anime_{n}d", "v_g_anime"))
    out.append((f"vv_vod_{n}d", "v_vod"))
    out.append((f"vv_live_{n}d", "v_live"))
    return out


def engagement_column_names(spec: WindowSpec) -> list[str]:
    names = ["user_id"]
    for n in spec.windows:
        names.append(f"vv_last_{n}d")
        names.extend(name for name, _ in _metric_names(spec, n))
        names.extend([f"ads_{n}d", f"vv_show_{n}d"])
    return names


def window_metrics(values: DataFrame, as_of: Dates, spec: WindowSpec) -> DataFrame:
    """Twelve metrics per user and trailing window from per-row or per-day values.

    ``values`` holds user_id, entitlement_id, base_date and the value columns,
    either one row per view or already summed per day. Window ``n`` holds
    base_date >= as_of - n with no upper bound. A user without rows in a
    window gets NULL for all of that window's metrics.

    Two aggregates read the values. The per-user masked sums combine map-side
    down to one row per user before their shuffle. Distinct playbacks come
    from a narrow (user, playback) aggregate of the latest date, since a
    playback is in a window exactly when its latest date is. The two per-user
    results are stacked and merged per user, which keeps the NULL user as
    its own row.
    """
    cols = value_columns(spec)
    day = F.col("base_date")
    starts = {(n, x): window_start(d, n) for x, d in _by_suffix(as_of).items() for n in spec.windows}
    sums = [
        F.sum(F.when(day >= start, F.col(c))).alias(f"{c}_{n}{x}") for (n, x), start in starts.items() for c in cols
    ]
    per_user = values.groupBy("user_id").agg(*sums).withColumn("_sums", F.lit(1))

    latest = (
        values.filter(F.col("entitlement_id").isNotNull())
        .groupBy("user_id", "entitlement_id")
        .agg(F.max("base_date").alias("_last"))
    )
    playbacks = latest.groupBy("user_id").agg(
        *[F.count_if(F.col("_last") >= start).alias(f"_ent_{n}{x}") for (n, x), start in starts.items()]
    )
    merged_cols = [f"{c}_{n}{x}" for n, x in starts for c in (*cols, "_ent")]
    merged = (
        per_user.unionByName(playbacks, allowMissingColumns=True)
        .groupBy("user_id")
        .agg(*[F.max(c).alias(c) for c in merged_cols], F.max("_sums").alias("_sums"))
        .filter(F.col("_sums").isNotNull())
    )

    out: list[Column] = [F.col("user_id")]
    for n, x in starts:
        has_rows = F.coalesce(F.col(f"v_rows_{n}{x}"), F.lit(0)) > 0
        out.append(F.when(has_rows, F.coalesce(F.col(f"_ent_{n}{x}"), F.lit(0))).alias(f"vv_last_{n}d{x}"))
        for name, c in _metric_names(spec, n):
            out.append(F.col(f"{c}_{n}{x}").alias(f"{name}{x}"))
        out.append((F.col(f"v_pre_{n}{x}") + F.col(f"v_mid_{n}{x}")).alias(f"ads_{n}d{x}"))
        out.append(F.col(f"v_show_{n}{x}").alias(f"vv_show_{n}d{x}"))
    return merged.select(*out)


def engagement_windows(
    enriched_with_flags: DataFrame, as_of: Dates, spec: WindowSpec = WindowSpec()
) -> DataFrame:
    """Per-user trailing-window metrics from ``enrich_views_with_flags`` output."""
    return window_metrics(view_values(enriched_with_flags, spec), as_of, spec)

