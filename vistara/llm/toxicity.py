"""Toxicity scores for documents, with disguised words restored first."""

from __future__ import annotations

import math
import re
import unicodedata
from collections.abc import Container
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from vistara.llm.tables import map_batches, stored

# What a disguising writer may put for a letter.
STANDS_FOR = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "€": "e", "(": "c",
}
SUBSTITUTION_COST, IGNORED_COST, DROP_COST, REPEAT_COST = 1.0, 8.0, 0.5, 0.2
# Marks that stand for letters but are common punctuation before or after a word.
OPENING, CLOSING = "(", "!"
LETTERS = 27  # a to z, and 0 for anything else
DISGUISED = re.compile(r"[^\w]|[\d_]|(.)\1\1")
HAS_LETTER = re.compile(r"[^\W\d_]")
# Three or more single characters set apart, with any punctuation before the first and after the last.
SPACED = re.compile(r"(?<!\S)[^\w\s]*\S(?:\s+\S){2,}[^\w\s]*(?!\S)")
# Marks around a word: those that stand for no letter, and those that may be decoration.
EDGES = re.compile(r"^[^\w@$!|+€(]+|(?:(?![@$!|+€(])[\W_])+$")
MARKS_AROUND = re.compile(r"^[^\w@$]+|[\W_]+$")
BEGINNINGS = (3, 4, 5, 6)


def letter_code(char: str) -> int:
    """1 to 26 for a Latin letter with or without accents, else 0."""
    base = unicodedata.normalize("NFD", char.lower())[:1]
    return ord(base) - 96 if "a" <= base <= "z" else 0


LATIN = np.array([letter_code(chr(i)) for i in range(256)], np.int64)


def trigram_counts(docs: DataFrame) -> np.ndarray:
    """How often each three letters follow each other in all texts; boundaries between words count as a letter."""

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        total = np.zeros(LETTERS**3, np.int64)
        for text in batch.column("text").to_pylist():
            codes = LATIN[np.frombuffer(f" {text or ''} ".encode("latin-1", "replace"), np.uint8)]
            codes = codes[(codes > 0) | (np.roll(codes, 1) > 0)]
            total += np.bincount((codes[:-2] * LETTERS + codes[1:-1]) * LETTERS + codes[2:], minlength=len(total))
        seen = np.flatnonzero(total)
        return pa.record_batch([pa.array(seen), pa.array(total[seen])], ["trigram", "n"])

    rows = map_batches(docs.select("text"), run, "trigram long, n long").groupBy("trigram").agg(F.sum("n")).collect()
    counts = np.zeros(LETTERS**3)
    for trigram, n in rows:
        counts[trigram] = n
    return counts


class Restorer:
    """Finds the most likely plain words behind disguised ones.

    The channel may replace letters by look-alikes, repeat them or put marks
    and spaces between them. Each character of a disguised word thus offers a
    few letters or none; the Viterbi algorithm picks the path through this
    lattice that is likeliest under the channel and the letter trigrams.
    """

    def __init__(self, counts: np.ndarray):
        by_pair = counts.reshape(LETTERS, LETTERS, LETTERS)
        single = by_pair.sum(axis=(0, 1)) + 1.0
        pairs = by_pair.sum(axis=0) + 5 * single / single.sum()
        smooth = by_pair + 5 * (pairs / pairs.sum(axis=1, keepdims=True))[None]
        self.costs = (-np.log(smooth / smooth.sum(axis=2, keepdims=True))).tolist()

    def options(self, word: str) -> list[list[tuple[str, float]]]:
        """Letters that each character may stand for, with the channel's cost."""
        lattice = []
        inside = [i for i, char in enumerate(word) if char.isalnum()] or [0]
        for i, char in enumerate(word):
            if HAS_LETTER.match(char):
                run = i > 0 and word[i - 1] == char and (word[i - 2 : i - 1] == char or word[i + 1 : i + 2] == char)
                lattice.append([(char, 0.0), ("", REPEAT_COST)] if run else [(char, 0.0)])
            else:
                own = [(letter, SUBSTITUTION_COST) for letter in STANDS_FOR.get(char, "")]
                punctuation = (char == OPENING and i < inside[0]) or (char == CLOSING and i > inside[-1])
                own.append(("", IGNORED_COST if own and not punctuation else DROP_COST))
                lattice.append([*own, (" ", 0.0)] if char.isspace() else own)
        return lattice

    def restore(self, word: str) -> str:
        paths = {(0, 0): (0.0, "")}
        for options in self.options(word):
            reached: dict[tuple[int, int], tuple[float, str]] = {}
            for (first, second), (cost, text) in paths.items():
                for letter, price in options:
                    if letter:
                        code = letter_code(letter)
                        state = (second, code)
                        total = cost + price + self.costs[first][second][code]
                    else:
                        state, total = (first, second), cost + price
                    if state not in reached or total < reached[state][0]:
                        reached[state] = (total, text + letter)
            paths = reached
        return min((cost + self.costs[a][b][0], text) for (a, b), (cost, text) in paths.items())[1]

    def joined(self, apart: re.Match) -> str:
        """Characters written apart, put together where that makes likelier words; those without any letter also stay as written."""
        run = " ".join(apart.group().split())
        return self.restore(run) if HAS_LETTER.search(run) else f"{run} {self.restore(run)}"

    def words(self, text: str | None) -> set[str]:
        """Distinct lower-case words as written, with those found behind letters written apart in place of the letters."""
        return set(SPACED.sub(self.joined, (text or "").lower()).split())

    def plain(self, word: str) -> list[str]:
        """A written word without the marks around it, restored if it looks disguised.

        Marks at either end that may stand for a letter can also be mere
        decoration: where the two readings differ, both are returned.
        """
        core = EDGES.sub("", word)
        found: dict[str, None] = {}
        for reading in dict.fromkeys([core, MARKS_AROUND.sub("", core)]):
            if DISGUISED.search(reading) and HAS_LETTER.search(reading):
                found.update(dict.fromkeys(self.restore(reading).split()))
            elif reading:
                found[reading] = None
        return list(found)


class Reader:
    """Turns a text into the hashes of its words and word beginnings, or into those wanted among them."""

    def __init__(self, counts: np.ndarray, wanted: Container[int] | None = None, remembered: int = 200_000):
        self.restorer, self.wanted, self.remembered = Restorer(counts), wanted, remembered
        self.seen: dict[str, tuple[int, ...]] = {}

    def of_word(self, word: str) -> tuple[int, ...]:
        own = set()
        for plain in self.restorer.plain(word):
            own.update([plain, *(f"{plain[:n]}-" for n in BEGINNINGS if len(plain) >= n)])
        hashes = [xxhash.xxh3_64_intdigest(f) >> 1 for f in own]
        if len(self.seen) >= self.remembered:
            self.seen.clear()
        self.seen[word] = tuple(h for h in hashes if self.wanted is None or h in self.wanted)
        return self.seen[word]

    def features(self, text: str | None) -> set[int]:
        found: set[int] = set()
        for word in self.restorer.words(text):
            own = self.seen.get(word)
            own = self.of_word(word) if own is None else own
            if own:
                found.update(own)
        return found


@dataclass(frozen=True)
class ToxicityModel:
    """Letter trigram counts, a weight per feature hash, and the weight of a text without any."""

    trigrams: np.ndarray
    weights: dict[int, float]
    intercept: float

    def score(self, features: set[int]) -> float:
        total = self.intercept + sum(map(self.weights.__getitem__, features))
        return 1 / (1 + math.exp(-max(-500.0, min(500.0, total))))


def learn(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000, max_features: int = 4_000) -> ToxicityModel:
    """Learn from ``labels`` (``doc_id``, ``toxic`` 0 or 1) which words mark toxic documents.

    Letter trigrams are counted over all texts of ``docs``. The classifier, a
    logistic regression on single words and word beginnings, is fitted on at
    most ``max_rows`` labelled documents, chosen by a hash of their id, with the
    ``max_features`` features that tell the classes apart best. A document
    or text labelled both ways counts as toxic. If only one class is labelled, every text scores
    that class's share.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    trigrams = trigram_counts(docs)
    chosen = (
        labels.filter(F.col("toxic").isin(0, 1))
        .groupBy(F.col("doc_id").cast("long").alias("doc_id"))
        .agg(F.max("toxic").cast("int").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    # At most max_rows pairs of numbers: small enough for every executor.
    rows = stored(docs.join(F.broadcast(chosen), "doc_id").groupBy("text").agg(F.max("toxic").alias("toxic")), "labelled")
    shared = docs.sparkSession.sparkContext.broadcast(trigrams)
    n_toxic, n = rows.agg(F.coalesce(F.sum("toxic"), F.lit(0)), F.count(F.lit(1))).first()
    if n_toxic in (0, n):
        return ToxicityModel(trigrams, {}, math.log((n_toxic + 1) / (n - n_toxic + 1)))
    wanted = _telling_features(rows, shared, n_toxic / n, max_features)
    return ToxicityModel(trigrams, *_fit(rows, shared, wanted))


def _telling_features(rows: DataFrame, trigrams: Broadcast, share: float, most: int) -> list[int]:
    """The features whose documents are toxic most surprisingly often or seldom."""

    def run(batch: pa.RecordBatch, reader: Reader) -> pa.RecordBatch:
        found = [np.fromiter(reader.features(text), np.int64) for text in batch.column("text").to_pylist()]
        toxic = np.repeat(batch.column("toxic").to_numpy(), [len(f) for f in found])
        features, places = np.unique(np.concatenate(found), return_inverse=True)
        columns = [features, np.bincount(places, toxic).astype(np.int64), np.bincount(places)]
        return pa.record_batch([pa.array(c) for c in columns], ["feature", "n_toxic", "n"])

    counts = map_batches(rows.select("text", "toxic"), run, "feature long, n_toxic long, n long", lambda: Reader(trigrams.value))
    expected = F.col("n") * share
    surprise = (F.col("n_toxic") - expected) / F.sqrt(expected * (1 - share))
    best = (
        counts.groupBy("feature")
        .agg(F.sum("n_toxic").alias("n_toxic"), F.sum("n").alias("n"))
        .filter(F.col("n") >= 3)
        .orderBy(F.abs(surprise).desc(), "feature")
        .limit(most)
    )
    return [row.feature for row in best.collect()]


def _fit(rows: DataFrame, trigrams: Broadcast, wanted: list[int]) -> tuple[dict[int, float], float]:
    """Weights of the features and the intercept."""

    def run(batch: pa.RecordBatch, reader: Reader) -> pa.RecordBatch:
        found = [[str(f) for f in reader.features(text)] for text in batch.column("text").to_pylist()]
        return pa.record_batch([batch.column("toxic"), pa.array(found, pa.list_(pa.string()))], ["toxic", "found"])

    vocabulary = CountVectorizerModel.from_vocabulary([str(f) for f in wanted], inputCol="found", outputCol="features", minTF=1.0)
    found = map_batches(
        rows.select("text", "toxic"), run, "toxic int, found array<string>", lambda: Reader(trigrams.value, frozenset(wanted))
    )
    vectors = vocabulary.transform(stored(found, "features"))
    model = LogisticRegression(labelCol="toxic", regParam=0.0005, elasticNetParam=0.5, standardization=False, maxIter=60).fit(vectors)
    weights = model.coefficients.toArray()
    return {wanted[i]: float(weights[i]) for i in np.flatnonzero(weights)}, float(model.intercept)


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """All columns of ``docs`` and ``score``, the probability that the text is toxic.

    Whole texts are read, with disguised words restored. NULL and empty texts
    get the score of a text without telling words. A column named ``score`` is
    replaced.
    """
    docs = docs.drop("score")
    held = docs.sparkSession.sparkContext.broadcast(model)

    def run(batch: pa.RecordBatch, reader: Reader) -> pa.RecordBatch:
        scores = [held.value.score(reader.features(text)) for text in batch.column("text").to_pylist()]
        return batch.append_column("score", pa.array(scores, pa.float64()))

    schema = StructType([*docs.schema.fields, StructField("score", DoubleType())])
    return map_batches(docs, run, schema, lambda: Reader(held.value.trigrams, held.value.weights))
