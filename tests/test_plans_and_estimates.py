"""Physical plans stay JVM-side and shuffle-lean; estimates stay within their error bounds."""

from __future__ import annotations

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from vistara.plans import batch

PYTHON_OR_PAIRWISE = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


BATCH_JOBS = sorted(n for n in dir(batch) if n.endswith("_job") and n != "identity_components_job")


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_no_python_rows_or_pairwise_joins(spark, sf001, name):
    text = plan_text(getattr(batch, name)(spark, sf001))
    for op in PYTHON_OR_PAIRWISE:
        assert op not in text, f"{name} plans {op}"


def test_window_metrics_avoid_expand_and_wide_playback_rows(spark, sf001):
    text = plan_text(batch.engagement_windows_job(spark, sf001))
    assert "Expand" not in text
    lines = text.splitlines()
    blocks = ["\n".join(lines[i : i + 7]) for i, line in enumerate(lines) if line.startswith("(") and "Scan parquet" in line]
    schemas = [
        next(x for x in b.splitlines() if x.startswith("ReadSchema")) for b in blocks if "video_views" in b
    ]
    assert len(schemas) == 2
    assert "ReadSchema: struct<user_id:string,entitlement_id:string,base_date:date>" in schemas
    assert "BroadcastHashJoin" in text


def test_heavy_viewer_filters_reach_the_scan(spark, sf001):
    text = plan_text(batch.heavy_viewers_job(spark, sf001))
    pushed = next(line for line in text.splitlines() if line.startswith("PushedFilters"))
    for f in ("EqualTo(device_platform,ott)", "StringStartsWith(user_id,DE-)", "GreaterThan(base_date,2024-09-08)"):
        assert f in pushed
    assert "ReadSchema: struct<user_id:string,total_duration_sec:bigint,base_date:date,device_platform:string>" in text


def test_latest_consent_is_an_aggregate_not_a_sort(spark, sf001):
    text = plan_text(batch.latest_consent_job(spark, sf001))
    assert "Window" not in text
    assert "HashAggregate" in text or "ObjectHashAggregate" in text or "SortAggregate" in text


def _within(rel: float, approx: float, exact: float) -> bool:
    return abs(approx - exact) <= rel * max(exact, 1)


def test_monthly_estimates_within_five_percent(spark, sf001):
    exact = {(r["market"], r["month"]): r for r in batch.monthly_users_resolved_job(spark, sf001).collect()}
    approx = batch.monthly_users_approx_job(spark, sf001).collect()
    assert len(approx) == len(exact)
    for r in approx:
        e = exact[(r["market"], r["month"])]
        assert _within(0.05, r["users_before"], e["users_before"])
        assert _within(0.05, r["users_after"], e["users_after"])


def test_daily_estimates_within_five_percent(spark, sf001):
    exact = {(r["market"], r["base_date"]): r["users"] for r in batch.daily_active_users_job(spark, sf001).collect()}
    approx = batch.daily_active_users_approx_job(spark, sf001).collect()
    assert len(approx) == len(exact)
    assert all(_within(0.05, r["users"], exact[(r["market"], r["base_date"])]) for r in approx)


def _rank_ok(values: list[float], v: float, p: float) -> bool:
    n = len(values)
    below = sum(1 for x in values if x < v)
    upto = sum(1 for x in values if x <= v)
    target = p * (n - 1)
    return upto > below and (below - 0.01 * n <= target <= upto - 1 + 0.01 * n)


def test_approximate_quartiles_within_one_percent_of_rank(spark, sf001):
    from vistara.sources.tables import read_table

    views = read_table(spark, sf001, "video_views")
    exact = {r["column_name"]: r for r in batch.table_describe_job(spark, sf001).collect()}
    for r in batch.table_describe_approx_job(spark, sf001).collect():
        e = exact[r["column_name"]]
        for k in ("count", "min", "max"):
            assert r[k] == e[k]
        assert abs(r["mean"] - e["mean"]) < 1e-9 and abs(r["stddev"] - e["stddev"]) < 1e-9
        values = sorted(x[0] for x in views.select(r["column_name"]).dropna().collect())
        for k, p in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
            assert _rank_ok(values, r[k], p), (r["column_name"], k)


def test_duration_percentiles_within_one_percent_of_rank(spark, sf001):
    from vistara.sources.tables import read_table

    views = read_table(spark, sf001, "video_views")
    for r in batch.watch_time_percentiles_approx_job(spark, sf001).collect():
        group = views.filter(F.col("device_platform").eqNullSafe(F.lit(r["device_platform"])))
        values = sorted(x[0] for x in group.select("total_duration_sec").dropna().collect())
        assert r["segments"] == len(values)
        for k, p in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            assert _rank_ok(values, r[k], p), (r["device_platform"], k)


def test_profile_prefix_and_dates_reach_every_fact_scan(spark, sf001):
    text = plan_text(batch.user_profile_refresh_job(spark, sf001))
    lines = text.splitlines()
    pushed = {}
    for i, line in enumerate(lines):
        if line.startswith("(") and "Scan parquet" in line:
            block = lines[i : i + 7]
            where = next(x for x in block if x.startswith("Location"))
            filters = next((x for x in block if x.startswith("PushedFilters")), "")
            pushed.setdefault(where.rsplit("/", 1)[-1].rstrip("]"), []).append(filters)
    for table, key in (("video_views.parquet", "user_id"), ("screen_views.parquet", "user_id"),
                       ("account_created.parquet", "distinct_id"), ("user_factsheet.parquet", "user_id")):
        assert pushed[table] and all(f"StringStartsWith({key},DE-)" in f for f in pushed[table]), (table, pushed[table])
    assert all("GreaterThan(base_date,2024-06-30)" in f for f in pushed["video_views.parquet"])
