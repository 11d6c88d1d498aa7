"""Streaming jobs over several landed files: late rows, repeats and a restart in the middle."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import functions as F

from tests.oracle import oracle_sql
from vistara.operators.catalog import highlight_keys
from vistara.operators.sessions import session_entry_screens
from vistara.plans.batch import engagement_windows_job
from vistara.plans.params import DEFAULT
from vistara.sources.tables import read_table
from vistara.streaming import jobs
from vistara.streaming.merged_tables import MergedTable


def _land_shuffled(df, folder: str, parts: int, start: int = 1) -> None:
    """Write ``df`` split by a hash of every column, so late and repeated rows spread over files."""
    bucketed = df.withColumn("_part", F.pmod(F.xxhash64(*df.columns), F.lit(parts)))
    for i in range(parts):
        bucketed.filter(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(f"{folder}/part-{start + i:03d}")


def test_entry_screens_across_batches_and_a_restart(spark, sf001, scratch):
    screens = read_table(spark, sf001, "screen_views")
    source, work = f"{scratch}/landed", f"{scratch}/work"
    first, second = screens.randomSplit([0.5, 0.5], seed=7)
    _land_shuffled(first, source, 3, start=1)
    jobs.track_session_entries(spark, f"{source}/part-*", work, max_files_per_trigger=1)
    _land_shuffled(second, source, 3, start=4)
    _land_shuffled(first.limit(200), source, 1, start=7)
    jobs.track_session_entries(spark, f"{source}/part-*", work, max_files_per_trigger=1)
    got = jobs.streamed_entry_screens(spark, work, "For You")
    want = session_entry_screens(screens, "For You")
    assert sorted(got.collect()) == sorted(want.collect())


def test_window_metrics_across_batches(spark, sf001, scratch):
    views = read_table(spark, sf001, "video_views")
    source, work = f"{scratch}/landed", f"{scratch}/work"
    _land_shuffled(views, source, 3, start=1)
    args = (
        read_table(spark, sf001, "asset_genres"),
        highlight_keys(read_table(spark, sf001, "assets"), DEFAULT.highlight_patterns),
        DEFAULT.view_floor,
        DEFAULT.windows,
    )
    jobs.track_view_partials(spark, f"{source}/part-*", work, *args, max_files_per_trigger=1)
    at_once = sorted(map(str, engagement_windows_job(spark, sf001).collect()))
    assert at_once
    streamed = jobs.streamed_window_metrics(spark, work, DEFAULT.as_of, DEFAULT.windows)
    assert sorted(map(str, streamed.collect())) == at_once


def _newest(rows):
    return rows.groupBy("k").agg(F.max_by("v", "at").alias("v"), F.max("at").alias("at"))


def _bytes(folder: str) -> int:
    return sum(p.stat().st_size for p in Path(folder).rglob("*.parquet"))


def test_small_batches_cost_little_beside_a_large_state(spark, scratch):
    state = MergedTable(scratch, "k bigint, v bigint, at bigint", _newest, fan=4)
    state.add(spark.range(200_000).selectExpr("id AS k", "xxhash64(id) AS v", "0L AS at"), 0)
    large, written, want = _bytes(scratch), [], {}
    for i in range(1, 23):
        before = _bytes(scratch)
        state.add(spark.createDataFrame([(i % 5, i, i), (300_000 + i, i, i)], state.schema), i)
        want |= {i % 5: i, 300_000 + i: i}
        written.append(_bytes(scratch) - before)
        assert len(state.segments(spark)) <= 3 * 4
    # Only the merges that the first batch takes part in are large: those of the first 4 and 16 batches.
    assert sorted(written)[-3] < large / 10 and sum(w > large / 10 for w in written) <= 2
    rows = {r.k: r.v for r in state.read(spark).filter("at > 0").collect()}
    assert rows == want and state.read(spark).count() == 200_000 + 22


def test_a_batch_that_runs_again_supersedes_its_first_attempt(spark, scratch):
    def added(rows):
        return rows.groupBy("k").agg(F.sum("v").alias("v"))

    state = MergedTable(scratch, "k bigint, v bigint", added, fan=2)
    assert state.read(spark).collect() == []
    for batch in (0, 1, 2, 3, 3, 4, 4, 5):
        state.add(spark.createDataFrame([(1, 1), (batch, 10)], state.schema), batch)
    assert {r.k: r.v for r in state.read(spark).collect()} == {0: 10, 1: 16, 2: 10, 3: 10, 4: 10, 5: 10}


def test_merging_keeps_the_current_state(spark, sf001, scratch):
    screens = read_table(spark, sf001, "screen_views")
    source, work = f"{scratch}/landed", f"{scratch}/work"
    first, second = screens.randomSplit([0.5, 0.5], seed=11)
    _land_shuffled(first, source, 5, start=1)
    jobs.track_session_entries(spark, f"{source}/part-*", work, max_files_per_trigger=1)
    _land_shuffled(second, source, 5, start=6)
    jobs.track_session_entries(spark, f"{source}/part-*", work, max_files_per_trigger=1)
    assert sorted(level for level, _ in jobs.session_state(work).segments(spark)) == [0, 0, 1]
    want = session_entry_screens(screens, "For You")
    assert sorted(jobs.streamed_entry_screens(spark, work, "For You").collect()) == sorted(want.collect())
