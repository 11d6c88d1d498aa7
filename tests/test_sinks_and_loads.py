"""Sinks: create-as, partition reloads, safe snapshot refresh and the CSV round trip."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from vistara.plans.streams import load_screen_views, load_video_views
from vistara.sources.csv import read_header_csv, write_header_csv
from vistara.sources.sinks import create_table_as, publish_snapshot, read_partition_loads, read_snapshot
from vistara.sources.tables import read_table


def test_create_table_as_refuses_an_existing_table(spark, scratch):
    df = spark.range(3)
    create_table_as(df, f"{scratch}/t")
    with pytest.raises(Exception):
        create_table_as(df, f"{scratch}/t")
    assert spark.read.parquet(f"{scratch}/t").count() == 3


def test_failed_check_keeps_the_previous_snapshot(spark, scratch):
    root = f"{scratch}/profiles"
    publish_snapshot(spark, spark.range(5), root)

    def must_be_unique(df):
        if df.count() != df.distinct().count():
            raise ValueError("repeated rows")

    with pytest.raises(ValueError):
        publish_snapshot(spark, spark.range(3).union(spark.range(3)), root, check=must_be_unique)
    assert read_snapshot(spark, root).count() == 5
    publish_snapshot(spark, spark.range(7), root, check=must_be_unique)
    assert read_snapshot(spark, root).count() == 7


def test_late_rows_join_their_day_and_a_rerun_doubles_nothing(spark, sf001, scratch):
    views = read_table(spark, sf001, "video_views")
    target = f"{scratch}/video_views"
    late = F.pmod(F.xxhash64("user_id", "entitlement_id"), F.lit(10)) == 0
    load_video_views(spark, views.filter(~late), target, "monday")
    load_video_views(spark, views.filter(late), target, "tuesday")
    again = load_video_views(spark, views.filter(late), target, "tuesday")
    assert again.exceptAll(views).count() == 0
    assert views.exceptAll(again).count() == 0


def test_screen_views_loaded_in_two_steps_equal_one_load(spark, sf001, scratch):
    screens = read_table(spark, sf001, "screen_views")
    early = F.to_date("ingested_at") <= F.lit("2024-09-08").cast("date")
    load_screen_views(spark, screens.filter(early), f"{scratch}/steps", "first")
    steps = load_screen_views(spark, screens, f"{scratch}/steps", "second")
    once = load_screen_views(spark, screens, f"{scratch}/once")
    assert steps.count() == once.count() == screens.select("seq").distinct().count()
    assert steps.exceptAll(once).count() == 0


def test_an_uncommitted_load_is_invisible(spark, sf001, scratch):
    views = read_table(spark, sf001, "video_views").limit(50)
    load_video_views(spark, views, scratch, "done")
    views.withColumn("load_id", F.lit("stopped")).write.mode("append").partitionBy("load_id", "base_date").parquet(f"{scratch}/rows")
    assert read_partition_loads(spark, scratch, views.schema).count() == 50


def test_screen_load_keeps_each_offset_once_across_reruns(spark, sf001, scratch):
    screens = read_table(spark, sf001, "screen_views")
    target = f"{scratch}/screen_views"
    load_screen_views(spark, screens, target)
    loaded = load_screen_views(spark, screens.union(screens.limit(500)), target)
    assert loaded.count() == screens.select("seq").distinct().count()
    assert loaded.groupBy("seq").count().filter("count > 1").count() == 0


def test_csv_round_trip_keeps_commas_quotes_and_nulls(spark, scratch):
    # Made-up passenger rows for the test.
    rows = [
        (1, 'Smith, Mr. "Jack"', 3.5, None),
        (2, "Plain", None, "C"),
        (3, "", 1.0, "S"),
    ]
    df = spark.createDataFrame(rows, "row_id bigint, full_name string, fare double, embarked string")
    write_header_csv(df, f"{scratch}/csv")
    back = read_header_csv(spark, f"{scratch}/csv", {"row_id": "bigint"})
    assert dict(back.dtypes) == {"row_id": "bigint", "full_name": "string", "fare": "double", "embarked": "string"}
    got = {r["row_id"]: tuple(r) for r in back.collect()}
    assert got[1] == (1, 'Smith, Mr. "Jack"', 3.5, None)
    assert got[2] == (2, "Plain", None, "C")
    assert got[3][1] in ("", None)


def test_replayed_micro_batch_does_not_double_rows(spark, scratch):
    from vistara.streaming.state_tables import batch_writer, read_batches

    write = batch_writer(f"{scratch}/changes")
    write(spark.createDataFrame([("a", 1)], "k string, v bigint"), 0)
    write(spark.createDataFrame([("b", 2), ("c", 3)], "k string, v bigint"), 1)
    write(spark.createDataFrame([("b", 2), ("c", 3)], "k string, v bigint"), 1)
    got = sorted(tuple(r) for r in read_batches(spark, f"{scratch}/changes", "k string, v bigint, batch_id bigint").collect())
    assert got == [("a", 1, 0), ("b", 2, 1), ("c", 3, 1)]


def test_profile_publish_keeps_old_version_when_check_fails(spark, data_dir, scratch):
    from vistara.plans.batch import publish_user_profiles, user_profile_refresh_job

    sample = f"{data_dir}/sf0.01"
    root = f"{scratch}/user_profiles"
    publish_user_profiles(spark, sample, root)
    current = read_snapshot(spark, root)
    built = user_profile_refresh_job(spark, sample)
    assert current.exceptAll(built).count() == 0 and built.exceptAll(current).count() == 0
    with pytest.raises(ValueError):
        publish_user_profiles(spark, sample, root, fail_on_repeated_users=True)
    assert read_snapshot(spark, root).count() == current.count()
