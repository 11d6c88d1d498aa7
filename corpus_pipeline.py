"""Clean a corpus of documents for training, stage by stage.

Each stage takes the documents that the one before kept, with all their
columns, and its result is written before the next one starts. Given a folder for these
results, a run that was stopped goes on after its last finished stage. The last stage returns the training mixture.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vistara.llm import decontamination, mixing, pseudonyms, simhash, toxicity
from vistara.llm.jobs import PSEUDONYM_KEY, held_out
from vistara.llm.tables import read
from vistara.plans.workspace import run_folder
from vistara.sources.sinks import child_names, new_version_id, path_exists


def _beside(docs: DataFrame, result: str, stage: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Apply a stage that adds a column ``result``, and give the documents back with their own column of that name."""
    done = stage(docs.withColumnsRenamed({result: f"_own_{result}"}))
    return done.drop(result).withColumnsRenamed({f"_own_{result}": result}).select(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that are more likely harmless than toxic."""
    model = toxicity.learn(docs, read(spark, folder, "labels").filter(~held_out()))
    return _beside(docs, "score", lambda own: toxicity.score(own, model).filter(F.col("score") < 0.5))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id, NULL last.

    Documents are told apart by id and text, so different texts under one id
    are judged on their own, and of a repeated row one stays.
    """
    key = F.struct(F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1)).alias("id"), F.xxhash64("text").alias("text"))
    groups = simhash.near_duplicates(docs.select(key.alias("doc_id"), "text"), shingle_words=4, max_bits=4)
    rows = groups.groupBy(F.col("doc_id").alias("_key"), (F.col("doc_id") == F.col("component_id")).alias("first")).count()
    keyed = docs.withColumn("_key", key)
    once = keyed.join(rows.filter("NOT first OR count > 1").select("_key"), "_key", "left_anti")
    repeated = keyed.join(rows.filter("first AND count > 1").select("_key"), "_key", "left_semi").dropDuplicates(["_key"])
    return once.unionByName(repeated).select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no passage of a benchmark."""
    return decontamination.remove_contaminated(docs, read(spark, folder, "benchmark"))


def replace_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The same documents with pseudonyms for personal data."""
    return _beside(docs, "n_replaced", lambda own: pseudonyms.pseudonymise(own, PSEUDONYM_KEY))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One row per draw of a document for a training run."""
    return mixing.mix(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data", replace_personal_data),
    ("source mixture", mix_sources),
]


def run(spark: SparkSession, folder: str, results: str | None = None) -> DataFrame:
    """Apply all stages to ``documents`` in ``folder``, each result stored as Parquet and read back.

    Stages whose result ``results`` already holds are not run again; without it a run starts afresh. To replace
    personal data alike in both parts of a stopped run, set ``PSEUDONYM_KEY``.
    """
    docs = read(spark, folder, "documents")
    root = run_folder(spark, "pipeline", results)
    for number, (name, stage) in enumerate(STAGES, 1):
        place = f"{root}/{number}_{name.replace(' ', '_')}"
        finished = [attempt for attempt in child_names(spark, place) if path_exists(spark, f"{place}/{attempt}/_SUCCESS")]
        if not finished:
            finished = [new_version_id()]
            stage(spark, docs, folder).write.parquet(f"{place}/{finished[0]}")
        docs = spark.read.parquet(f"{place}/{max(finished)}")
    return docs
