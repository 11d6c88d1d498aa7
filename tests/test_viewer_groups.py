"""Related assets, audience overlaps, viewer segments, erasure and the forest search against plain counts over single rows."""

from __future__ import annotations

import json
import math
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tests.rows import table, view
from vistara.functions.columns import month_end
from vistara.operators import segments
from vistara.operators.audiences import audience_overlaps
from vistara.operators.profiles import AUDIENCE_CHANNELS
from vistara.operators.related import pairs_watched, related_assets
from vistara.plans import batch, erasure
from vistara.plans.params import DEFAULT as P
from vistara.sources.sinks import read_snapshot
from vistara.sources.tables import read_table

SAMPLES = pytest.mark.parametrize("sample", ["sf0.01", "odd"])


def test_blocks_of_a_long_list_miss_no_pair(spark):
    rows = [view(user_id=u, asset_id=f"A{a}") for u, n in (("DE-1", 11), ("DE-2", 5), ("DE-3", 1), (None, 9)) for a in range(n)]
    views = table(spark, "video_views", rows + rows[:4])
    whole, cut = (sorted(related_assets(views, 10, block).collect()) for block in (1_000, 3))
    assert whole == cut and len(whole) == 11 * 10
    assert (whole[0].related_asset_id, whole[0].common_viewers, whole[0].similarity) == ("A1", 2, 2 / 3)


def test_a_user_who_watched_everything_is_shared_out_in_small_cells(spark):
    views = table(spark, "video_views", [view(asset_id=f"A{a}") for a in range(400)])
    watched = views.select("user_id", "asset_id")
    assets = watched.select("asset_id", F.lit(1).alias("viewers"), F.substring("asset_id", 2, 9).cast("bigint").alias("asset"))
    pairs = pairs_watched(watched, assets, 5_000)
    formed = [r["count"] for r in pairs.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(formed) == 400 * 399 // 2 and max(formed) <= 2 * 5_000


@SAMPLES
def test_overlaps_of_small_audiences_are_exact(spark, data_dir, sample):
    folder = f"{data_dir}/{sample}"
    titles = defaultdict(set)
    for r in batch.highlight_keys_job(spark, folder).collect():
        titles[r.key].add(r.show_title)
    flags = {r.user_id: r for r in batch.latest_consent_job(spark, folder).collect()}
    audiences = defaultdict(set)
    views = read_table(spark, folder, "video_views").filter(F.col("base_date") > F.lit(P.view_floor))
    for r in views.withColumn("month", month_end(F.col("base_date"))).collect():
        for title in {t for key in {r.media_id, r.epg_id} - {None} for t in titles.get(key, ())}:
            for channel in AUDIENCE_CHANNELS:
                if r.user_id in flags and flags[r.user_id][channel]:
                    audiences[r.month, channel, title].add(r.user_id)
    want = {
        (*a[:2], a[2], b[2], len(audiences[a]), len(audiences[b]), len(audiences[a] & audiences[b]), len(audiences[a] | audiences[b]))
        for a, b in combinations(sorted(audiences), 2)
        if a[:2] == b[:2]
    }
    rows = batch.show_audience_overlap_job(spark, folder).collect()
    assert set(map(tuple, rows)) == want and len(rows) == len(want) > 0


def test_overlaps_of_large_audiences_are_close(spark):
    users = spark.range(300_000)
    shows = {"A": F.col("id") < 200_000, "B": F.col("id") >= 150_000}
    sketches = users.agg(*[F.theta_sketch_agg(F.when(inside, F.col("id")), 14).alias(t) for t, inside in shows.items()])
    sketches = sketches.unpivot([], list(shows), "show_title", "sketch").select(F.lit(1).alias("month"), F.lit("x").alias("channel"), "*")
    row = audience_overlaps(sketches).first()
    assert [row.audience_a, row.audience_b, row.in_either] == pytest.approx([200_000, 150_000, 300_000], rel=0.05)
    assert row.in_both == pytest.approx(50_000, abs=0.05 * 300_000)


@pytest.mark.parametrize("values, filled", [([], 0), ([5] * 9, 1), ([1, 2, 3, None, -4], 4), ([0] * 500 + list(range(1, 8)), 8), ([1, 10**9] * 50 + list(range(2, 9)), 8)])
def test_no_segment_is_empty_if_viewers_differ_enough(spark, values, filled):
    users = spark.createDataFrame([(f"DE-{i}", v, 7) for i, v in enumerate(values)], "user_id string, views bigint, same bigint")
    rows = segments.fit_segments(users, ["views", "same"], 8)[1].collect()
    assert len(rows) == len(values) and len({r.segment for r in rows}) == filled


@SAMPLES
def test_erased_users_are_gone_and_all_other_rows_stay(spark, data_dir, scratch, sample):
    folder = f"{data_dir}/{sample}"
    gone = {r.user_id for r in batch.latest_consent_job(spark, folder).collect() if r.braze is False and r.hightouch is False}
    report = {r.table_name: r for r in erasure.user_erasure_job(spark, folder, folder=scratch).collect()}

    def ids(name, row):
        if name not in erasure.USER_FIELDS:
            return [row[c] for c in erasure.USER_COLUMNS[name]]
        try:
            return [json.loads(row.record_content)[erasure.USER_FIELDS[name]]]
        except (ValueError, KeyError, TypeError):
            return [None]

    assert len(report) == 7 and report["video_views"].rows_erased > 0
    for name, counts in report.items():
        rows = read_table(spark, folder, name).collect()
        found = [ids(name, r) for r in rows]
        unreadable = [name in erasure.USER_FIELDS and own == [None] for own in found]
        kept = [r for r, own, bad in zip(rows, found, unreadable) if not bad and not any(u and u.strip(" ") in gone for u in own)]
        assert Counter(read_snapshot(spark, f"{scratch}/{name}").collect()) == Counter(kept)
        assert tuple(counts)[1:] == (len(rows), len(rows) - len(kept) - sum(unreadable), sum(unreadable), len(kept))


def test_erasing_again_erases_nothing(spark, sf0001, scratch):
    requests = spark.createDataFrame([(r.user_id,) for r in read_table(spark, sf0001, "user_factsheet").limit(20).collect()], "user_id string")
    first = erasure.erase_users(spark, sf0001, requests, f"{scratch}/first").collect()
    for name in (*erasure.USER_COLUMNS, *erasure.USER_FIELDS):
        read_snapshot(spark, f"{scratch}/first/{name}").write.parquet(f"{scratch}/left/{name}.parquet")
    again = erasure.erase_users(spark, f"{scratch}/left", requests, f"{scratch}/again").collect()
    assert sum(r.rows_erased for r in first) > 0
    assert [(r.rows_before, r.rows_erased, r.rows_unreadable) for r in again] == [(r.rows_kept, 0, 0) for r in first]
