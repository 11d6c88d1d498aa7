"""Jobs over the text tables of one folder, with the parameters used in production.

Each takes a session and the folder that holds the tables and returns one
result. Tables: ``documents`` (doc_id, text, lang, source, n_chars), ``labels``
(doc_id, quality, toxic), ``benchmark`` (item_id, text), ``embeddings`` (vec_id,
embedding) and ``conversations`` (conv_id, turn, role, text).
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vistara.llm import centroids, chat, decontamination, embeddings, language_model, mixing, pseudonyms, simhash, substrings, token_counts, toxicity
from vistara.llm.tables import read

# Whoever has the key can undo the pseudonyms. Without one of your own, each session draws a new one and forgets it.
PSEUDONYM_KEY = os.environ.get("PSEUDONYM_KEY", "").encode() or secrets.token_bytes(32)


def held_out(doc_id: str | Column = "doc_id") -> Column:
    """True for the fifth of all documents whose labels are never learned from."""
    return F.pmod(F.crc32(F.col(doc_id).cast("string")), F.lit(5)) == 0


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Vectors linked at a cosine of 0.95 or more, over the whole table."""
    return embeddings.near_duplicates(read(spark, folder, "embeddings"), min_cosine=0.95)


def dialogue_perspectives(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation rendered once per participant."""
    return chat.rotate_perspectives(read(spark, folder, "conversations"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens per document under the vocabulary in the folder that TOKENIZER_DIR names."""
    pieces = token_counts.load_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return token_counts.count_tokens(read(spark, folder, "documents").select("doc_id", "lang", "source", "text"), pieces).drop("text")


def repeated_passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts and a digest of what is left once passages of fifty words held by earlier documents are cut."""
    left = substrings.remove_repeats(read(spark, folder, "documents"), window=50)
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """The draws of a training run that sees as many tokens as the corpus has, flattened over sources."""
    return mixing.mix(read(spark, folder, "documents"))


def pseudonymised_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with personal data replaced."""
    return pseudonyms.pseudonymise(read(spark, folder, "documents"), PSEUDONYM_KEY)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score of every document, learned from the labels outside the held-out fifth."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    model = toxicity.learn(docs, read(spark, folder, "labels").filter(~held_out()))
    return toxicity.score(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold passages of benchmark items."""
    return decontamination.benchmark_overlaps(read(spark, folder, "documents"), read(spark, folder, "benchmark"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents grouped by SimHash fingerprints of four-word shingles, linked at up to four differing bits."""
    return simhash.near_duplicates(read(spark, folder, "documents"), shingle_words=4, max_bits=4)


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector's cluster out of sixteen, with the cluster's centroid as a digest of its components."""
    found = centroids.cluster_vectors(read(spark, folder, "embeddings"), k=16, rounds=3, dimensions=64, scale=64)
    return found.withColumn("centroid_sha256", F.sha2(F.array_join("centroid", ","), 256)).drop("centroid")


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """log10 probability of every document under a language model that never saw a seventh of them."""
    docs = read(spark, folder, "documents")
    unseen = F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(7)) == 2, F.lit(False))
    scored = language_model.score_documents(docs, docs.filter(~unseen))
    return scored.select("doc_id", unseen.alias("held_out"), *scored.columns[1:])
