"""Every stage of the corpus pipeline on made-up rows with NULLs, repeats, long texts and extra columns."""

from __future__ import annotations

import random

import corpus_pipeline
import pytest
from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, component_id int, n_tokens string"


def words(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    """A folder with documents, labels and a benchmark made up for the tests."""
    rng = random.Random(9)
    texts = [words(rng, 60) for _ in range(40)]
    leaked = words(rng, 30)
    texts += [texts[3], f"{words(rng, 40)} {leaked} {words(rng, 40)}", words(rng, 30_000), None, "", texts[5] + "  "]
    texts += [f"{words(rng, 50)} born 1980-02-29"]
    texts += [f"{words(rng, 30)} vileword {words(rng, 30)}" for _ in range(20)]
    rows = [(i, t, "en", None if i % 9 == 0 else "web", None, "x", None, "x") for i, t in enumerate(texts)]
    rows += [rows[7], (None, words(rng, 50), None, None, None, None, None, None)]
    labels = [(i, None, int(i >= 47)) for i in range(len(texts))] + [(None, 1, 1), (3, 1, None)]
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, leaked), (None, None)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_each_stage_removes_only_what_it_should(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    stages = dict(corpus_pipeline.STAGES)

    def left(name):
        kept = stages[name](spark, docs, folder)
        assert kept.columns == docs.columns
        return sorted((r.doc_id is None, r.doc_id or 0) for r in kept.collect())

    everything = sorted((r.doc_id is None, r.doc_id or 0) for r in docs.select("doc_id").collect())
    assert left("toxicity") == [x for x in everything if x[0] or x[1] < 47]
    # 40 copies 3, 45 copies 5, 44 is as empty as 43, and 7 is there twice.
    without_copies = [x for x in everything if x[1] not in (40, 44, 45)]
    without_copies.remove((False, 7))
    assert left("near duplicates") == without_copies
    assert left("benchmark decontamination") == [x for x in everything if x[1] != 41]
    assert left("personal data") == everything


def test_own_columns_keep_their_values(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").filter("doc_id IN (1, 2, 46)").withColumn("n_replaced", F.lit("own"))
    for name in ("toxicity", "personal data"):
        rows = dict(corpus_pipeline.STAGES)[name](spark, docs, folder).collect()
        assert [(r.score, r.n_replaced) for r in rows] == [("x", "own")] * 3


def test_a_stopped_run_goes_on(spark, folder, tmp_path, monkeypatch):
    ran = []

    def stage(name, fails=False):
        def work(spark, docs, folder):
            ran.append(name)
            if fails:
                raise RuntimeError("stopped")
            return docs.filter("doc_id > 2").withColumn("text", F.lit(name))

        return name, work

    monkeypatch.setattr(corpus_pipeline, "STAGES", [stage("one"), stage("two", fails=True)])
    with pytest.raises(RuntimeError):
        corpus_pipeline.run(spark, folder, str(tmp_path))
    monkeypatch.setattr(corpus_pipeline, "STAGES", [stage("one"), stage("two")])
    assert {r.text for r in corpus_pipeline.run(spark, folder, str(tmp_path)).collect()} == {"two"}
    assert ran == ["one", "two", "two"]


def test_a_whole_run_draws_only_kept_documents(spark, folder):
    drawn = {r.doc_id for r in corpus_pipeline.run(spark, folder).select("doc_id").distinct().collect()}
    assert drawn and not drawn & {40, 41, 45, *range(47, 67)}


def test_stages_take_an_empty_table(spark, folder):
    nothing = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, nothing, folder).count() == 0
