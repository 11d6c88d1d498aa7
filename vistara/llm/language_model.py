"""A language model for whole documents: a recurrent network over frequent words and endings, and exact word counts.

The probability of a word has two parts. The network gives each frequent word, and each group of other words with the same ending, its
probability after the words before. Within such a group a word's share comes from its count in the
corpus, with a part set aside for words never seen. So the network stays small while the counts grow with the corpus.
"""

from __future__ import annotations

import hashlib
import math
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vistara.llm.recurrent import Network
from vistara.llm.tables import map_batches, stored, utf8

# Stands for the end of a text; no word holds a line feed.
END = b"\n"
ENDINGS = 128
LONG_WORD = 32


def text_words(text: bytes | None) -> list[bytes]:
    """The words of a text with A-Z in lower case, then its end. Very long words are cut down to a digest and their own ending."""
    words = text.lower().split() if text else []
    if words and len(max(words, key=len)) >= LONG_WORD:
        words = [w if len(w) < LONG_WORD else hashlib.sha256(w).digest()[:30] + w[-2:] for w in words]
    words.append(END)
    return words


def ending_of(word: Column) -> Column:
    return F.pmod(F.crc32(F.substring(word, -2, 2)), F.lit(ENDINGS)).cast("int")


def count_words(docs: DataFrame) -> DataFrame:
    """``word`` (binary) and ``n`` for every word in the texts, each text's end being a word too."""

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        counts: Counter[bytes] = Counter()
        for text in utf8(batch.column("text")):
            counts.update(text_words(text))
        return pa.record_batch([pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())], ["word", "n"])

    return map_batches(docs.select("text"), run, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


@dataclass
class Vocabulary:
    """What every task knows of the corpus: its common words, and sums over all others by ending.

    ``common`` lists words by falling count, after the end of text; the first ``own`` of them are symbols of
    their own to the network, all other words share a symbol with those of the same ending.
    """

    common: list[tuple[bytes, int]]
    own: int
    tokens: int
    distinct: int
    set_aside: float
    ending_tokens: np.ndarray
    ending_words: np.ndarray

    @cached_property
    def place(self) -> dict[bytes, int]:
        return {word: i for i, (word, _) in enumerate(self.common)}

    @cached_property
    def symbols(self) -> np.ndarray:
        """The network's symbol for each common word."""
        return np.array([i if i < self.own else self.own + ending(w) for i, (w, _) in enumerate(self.common)], np.int32)

    @cached_property
    def base_logs(self) -> np.ndarray:
        return np.log10(np.array([n for _, n in self.common]) + 1.0)

    @cached_property
    def share_logs(self) -> np.ndarray:
        """log10 of each common word's share in its symbol."""
        counts = np.array([float(n) for _, n in self.common])
        logs = np.log10(np.maximum(counts - self.set_aside, 0.1)) - np.log10(self.ending_tokens + 1.0)[np.maximum(self.symbols - self.own, 0)]
        logs[: self.own] = 0
        return logs

    @cached_property
    def unseen_logs(self) -> np.ndarray:
        """log10 of the share of all unseen words with an ending."""
        return np.log10(self.set_aside * self.ending_words + 1.0) - np.log10(self.ending_tokens + 1.0)

    def class_sizes(self, classes: int = 16) -> tuple[list[int], np.ndarray]:
        """Symbols per class (frequent words in classes of like weight, endings by sixteen) and the count of each symbol."""
        counts = np.array([n for _, n in self.common[: self.own]] + [0] * ENDINGS, float)
        counts[self.own :] = self.ending_tokens
        weights = counts[1 : self.own]
        bands = ((weights.cumsum() - weights) / max(weights.sum(), 1) * classes).astype(int)
        return [1, *[n for n in np.bincount(bands).tolist() if n], *[16] * (ENDINGS // 16)], counts + 1

    def encode(self, text: bytes | None) -> tuple[np.ndarray, np.ndarray, dict[bytes, int]]:
        """The network's symbols for a text, the places of its common words in the list, and how often it holds each other word."""
        words = text_words(text)
        places = np.fromiter(map(self.place.get, words, repeat(-1)), np.int32, len(words))
        symbols = self.symbols[places]
        rare = np.flatnonzero(places < 0).tolist()
        others = [words[i] for i in rare]
        symbols[rare] = [self.own + ending(w) for w in others]
        return symbols, places, Counter(others)


def ending(word: bytes) -> int:
    return zlib.crc32(word[-2:]) % ENDINGS


def read_vocabulary(counts: DataFrame, own: int = 1024, share: int = 1 << 19) -> Vocabulary:
    """Sum up a table of word counts.

    Every word that makes up at least one in ``share`` words of the corpus goes to all tasks, which are at most ``share``
    words however large the corpus is. The part set aside for unseen words follows from the words seen once and twice.
    """
    n, number = F.col("n"), F.lit(1)
    endings = counts.groupBy(ending_of(F.col("word")).alias("ending")).agg(
        F.sum(n).alias("tokens"), F.count(number).alias("words"), F.count_if(n == 1).alias("once"), F.count_if(n == 2).alias("twice")
    )
    rows = endings.collect()
    tokens, distinct = sum(r.tokens for r in rows), sum(r.words for r in rows)
    once, twice = sum(r.once for r in rows), sum(r.twice for r in rows)
    common = [(bytes(r.word), r.n) for r in counts.filter(n * share >= tokens).collect()]
    common = sorted((w for w in common if w[0] != END), key=lambda w: (-w[1], w[0]))
    end = counts.filter(F.col("word") == F.lit(END)).collect()
    common.insert(0, (END, end[0].n if end else 0))
    own = min(own, len(common))
    sums = np.zeros((2, ENDINGS))
    for r in rows:
        sums[:, r.ending] = r.tokens, r.words
    for word, count in common[:own]:
        sums[:, ending(word)] -= count, count > 0
    set_aside = min(max(once / max(once + 2 * twice, 1), 0.1), 0.9)
    return Vocabulary(common, own, tokens, distinct, set_aside, *sums)


def train(docs: DataFrame, vocabulary: Vocabulary, rounds: int = 4) -> Network:
    """Fit the network in one pass over all ``docs``.

    The texts are dealt to ``rounds``. In each, every task learns from its own share, starting from the same parameters, and the mean over
    tasks, weighted by words, starts the next. Only such means reach the driver, added up in a tree of tasks.
    """
    sizes, counts = vocabulary.class_sizes()
    network = Network(sizes)
    network.start(counts)
    known = np.stack([network.parameters, np.full_like(network.parameters, 1e-6)])
    for number in range(rounds):

        def learn(batches: Iterator[pa.RecordBatch], known: np.ndarray = known) -> Iterator[pa.RecordBatch]:
            own, seen = known.copy(), 0
            network = Network(sizes, parameters=own[0])
            for batch in batches:
                texts = [vocabulary.encode(text)[0] for text in utf8(batch.column("text"))]
                network.learn(texts, own[1])
                seen += sum(map(len, texts))
            if seen:
                yield pa.record_batch([pa.array([float(seen)]), pa.array([(own * np.float32(seen)).tobytes()], pa.binary())], ["words", "sums"])

        part = docs.filter(F.pmod(F.xxhash64("doc_id", "text"), F.lit(rounds)) == number).select("text")
        learned = part.mapInArrow(learn, "words double, sums binary").rdd.map(lambda r: (r.words, np.frombuffer(r.sums, np.float32)))
        words, sums = learned.treeAggregate((0.0, np.float32(0)), _add, _add, depth=3)
        if words:
            known = (sums / np.float32(words)).reshape(known.shape)
    return Network(sizes, parameters=known[0])


def _add(a: tuple, b: tuple) -> tuple:
    return a[0] + b[0], a[1] + b[1]


def score_documents(docs: DataFrame, training: DataFrame, own: int = 1024, share: int = 1 << 19) -> DataFrame:
    """log10 probability of every whole text under a model learned from ``training``, beside a plain word-count model.

    Returns one row per row of ``docs``: ``doc_id``, ``n_tokens`` (words and one end), ``n_known`` (those found in ``training``),
    ``train_tokens``, ``base_score`` (single words with one added to each count) and ``score``. NULL and empty texts are an end alone; a
    training table without rows leaves every word unknown. Repeated rows and ids are scored each on its own.
    ``own`` and ``share`` bound what tasks hold in memory, as in ``read_vocabulary``.
    """
    counts = stored(count_words(training), "word_counts")
    vocabulary = read_vocabulary(counts, own, share)
    network = train(training, vocabulary)
    log_total = math.log10(vocabulary.tokens + vocabulary.distinct + 1)

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = [vocabulary.encode(text) for text in utf8(batch.column("text"))]
        scores = network.score([symbols for symbols, _, _ in texts]) / math.log(10)
        known, base = [], []
        for i, (symbols, places, others) in enumerate(texts):
            common = places[places >= 0]
            known.append(len(common) - (vocabulary.common[0][1] == 0))
            base.append(vocabulary.base_logs[common].sum() - len(places) * log_total)
            # Other words count as unseen until their counts are joined.
            scores[i] += vocabulary.share_logs[common].sum() + vocabulary.unseen_logs[symbols[places < 0] - vocabulary.own].sum()
        ends = np.cumsum([0, *[len(others) for _, _, others in texts]])
        words = pa.array([w for _, _, others in texts for w in others], pa.binary())
        times = pa.array([n for _, _, others in texts for n in others.values()], pa.int32())
        columns = {
            "doc_id": batch.column("doc_id"),
            "n_tokens": pa.array([len(places) for _, places, _ in texts], pa.int64()),
            "n_known": pa.array(known, pa.int64()),
            "base_score": pa.array(base, pa.float64()),
            "score": pa.array(scores, pa.float64()),
            "rare": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays([words, times], ["word", "times"])),
        }
        return pa.record_batch(columns)

    schema = "doc_id long, n_tokens long, n_known long, base_score double, score double, rare array<struct<word: binary, times: int>>"
    scored = map_batches(docs.select(F.col("doc_id").cast("long"), "text"), run, schema)
    scored = stored(scored.withColumn("row", F.monotonically_increasing_id()), "scored_documents")

    # Words that are not common are rare enough that no key of this join holds many rows.
    unseen = F.element_at(F.lit(np.log10(vocabulary.set_aside * vocabulary.ending_words + 1).tolist()), ending_of(F.col("word")) + 1)
    times = F.col("times")
    found = (
        scored.select("row", F.inline("rare"))
        .join(counts, "word")
        .groupBy("row")
        .agg(
            F.sum(times).alias("_known"),
            F.sum(times * F.log10(F.col("n") + 1)).alias("_base"),
            F.sum(times * (F.log10(F.col("n") - vocabulary.set_aside) - unseen)).alias("_score"),
        )
    )
    joined = scored.drop("rare").join(found, "row", "left")
    return joined.select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + F.coalesce("_known", F.lit(0))).alias("n_known"),
        F.lit(vocabulary.tokens).cast("long").alias("train_tokens"),
        (F.col("base_score") + F.coalesce("_base", F.lit(0.0))).alias("base_score"),
        (F.col("score") + F.coalesce("_score", F.lit(0.0))).alias("score"),
    )
