"""Parameters of the scheduled audience jobs.

These are business settings (dates, channels, owners, patterns), kept in one
place so a deployment changes them without touching the operators.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from vistara.operators.engagement import WindowSpec


@dataclass(frozen=True)
class AudienceParams:
    as_of: dt.date = dt.date(2024, 9, 15)
    view_floor: dt.date = dt.date(2024, 6, 30)
    consent_floor: dt.date = dt.date(2024, 6, 30)
    # Consent messages sent from this single sign-on page are ignored (SQL LIKE pattern).
    excluded_consent_url: str = "%sso.example%"
    # Lower-cased show titles that mark a highlight show (SQL LIKE patterns).
    highlight_patterns: tuple[str, ...] = (
        "%große show%",
        "%top 1% quiz%",
        "%kochduell%",
        "%inselträume%",
        "%sam's garage%",
    )
    windows: WindowSpec = field(default_factory=WindowSpec)
    id_prefix: str = "DE-"
    counting_rule: str = "all"
    new_user_days: int = 14
    active_days_window: int = 14
    heavy_viewer_days: int = 7
    heavy_viewer_platform: str = "ott"
    heavy_viewer_seconds: int = 14_400
    recent_consent_days: int = 7
    recent_consent_platform: str = "ott"
    audience_channel: str = "amazon_audiences"
    entry_screen: str = "For You"
    baseline_floor: dt.date = dt.date(2024, 3, 31)
    single_user_floor: dt.date = dt.date(2023, 12, 31)
    bucket_floor: dt.date = dt.date(2022, 12, 31)
    preview_rows: int = 10_000
    describe_columns: tuple[str, ...] = ("total_duration_sec", "started_ads_preroll", "started_ads_midroll")
    refresh_dates: tuple[dt.date, ...] = (dt.date(2024, 9, 1), dt.date(2024, 9, 8), dt.date(2024, 9, 15))
    previous_as_of: dt.date = dt.date(2024, 9, 8)
    # The return forecast knows viewing up to this day and looks for views from the next day to ``as_of``.
    forecast_cutoff: dt.date = dt.date(2024, 9, 1)
    related_assets: int = 10
    segments: int = 8
    segment_window_days: int = 30
    # Trees and depth of the forests to compare; of equally good ones the first is taken.
    forest_settings: tuple[tuple[int, int], ...] = ((20, 5), (20, 10), (100, 5), (100, 10))
    # A user whose newest consent message refuses both of these asks to be erased.
    erasure_flags: tuple[str, ...] = ("braze", "hightouch")


DEFAULT = AudienceParams()
