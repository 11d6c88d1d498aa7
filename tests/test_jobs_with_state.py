"""Jobs that keep their tables go on where they stopped, and the rules of audiences and consent changes."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from tests.rows import table
from vistara.operators.audiences import audience_check
from vistara.operators.consent import consent_change_counts, consent_history
from vistara.operators.quality import table_preview
from vistara.plans import streams
from vistara.plans.refresh import scheduled_profile_refresh_job
from vistara.sources.messages import is_json_object, parse_consent_messages
from vistara.sources.tables import read_table


def test_streams_resume_in_their_folder(spark, sf0001, scratch):
    for job in (
        streams.consent_log_ingest_job,
        streams.consent_latest_stream_job,
        streams.entry_screens_stream_job,
        streams.engagement_windows_stream_job,
    ):
        folder = f"{scratch}/{job.__name__}"
        first = job(spark, sf0001, folder=folder).collect()
        again = job(spark, sf0001, folder=folder).collect()
        assert first and sorted(map(str, first)) == sorted(map(str, again))


def test_scheduled_refresh_stores_each_screen_view_once(spark, sf001, scratch):
    runs = scheduled_profile_refresh_job(spark, sf001, folder=scratch).orderBy("run_date").collect()
    screens = read_table(spark, sf001, "screen_views")
    for i, run in enumerate(runs):
        arrived = screens.filter(F.to_date("ingested_at") <= F.lit(run.run_date)).select("seq").distinct().count()
        assert run.stored_screens == arrived == sum(r.new_screens for r in runs[: i + 1])
        assert run.total_rows >= run.distinct_users > 0
    assert scheduled_profile_refresh_job(spark, sf001, folder=scratch).orderBy("run_date").collect() == runs


def test_messages_that_say_the_same_give_one_audience_row(spark):
    viewers = spark.createDataFrame([("DE-1", 20_000)], "user_id string, duration bigint")
    consents = spark.createDataFrame([(1, "DE-1", True), (2, "DE-1", True)], "seq bigint, user_id string, braze boolean")
    profiles = spark.createDataFrame([("DE-1", True), ("DE-2", True)], "user_id string, amazon_audiences boolean")
    rows = audience_check(viewers, consents, profiles, "amazon_audiences")
    assert "event_seq" not in rows.columns and rows.count() == 1


def test_text_beside_a_json_object_makes_it_unreadable(spark):
    # Deliberately broken messages, made up for the test.
    texts = ['{"a":1}', ' {"a":1} ', '{"a":1} xx', '{"a":1},{"a":2}', '[{"a":1}]', "", "5", '{"a":', None]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    good = {r.i for r in rows.filter(is_json_object(F.col("t"))).collect()}
    assert good == {0, 1}


def test_consent_changes_count_users_per_day_and_flag(spark):
    def message(seq, user, time, **flags):
        return {"seq": seq, "record_content": json.dumps({"user_id": user, "ingestion_time": time, **flags})}

    log = table(
        spark,
        "consent_log",
        [
            message(1, "DE-1", "2024-09-01 10:00:00.000", braze=True),
            message(2, "DE-1", "2024-09-02 10:00:00.000", braze=False),
            message(3, "DE-1", "2024-09-02 10:05:00.000", braze=True),
            message(3, "DE-1", "2024-09-02 10:05:00.000", braze=True),
            message(4, "DE-2", "2024-09-02 09:00:00.000"),
            message(5, "DE-2", "2024-09-02 11:00:00.000", braze=True, hightouch=False),
        ],
    )
    rows = consent_change_counts(consent_history(parse_consent_messages(log))).collect()
    assert sorted((str(r.change_date), r.flag, r.users) for r in rows) == [("2024-09-02", "braze", 2), ("2024-09-02", "hightouch", 1)]


def test_preview_returns_stored_rows_up_to_its_limit(spark, sf0001):
    assets = read_table(spark, sf0001, "assets")
    preview = table_preview(assets, 5)
    assert preview.count() == 5 and preview.exceptAll(assets).count() == 0
