"""Finding benchmark passages in training documents, also where some words were replaced."""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vistara.llm.tables import map_batches, utf8

# Spaced seeds: ones are the word positions that must agree, zeros are ignored.
SEEDS = ("111011", "1100010111", "10100100101001", "110000001001")
BUCKETS = 1 << 22


def words_of(text: bytes | None) -> list[bytes]:
    return text.lower().split() if text else []


class Benchmark:
    """Hashed seeds of a bounded set of benchmark items, ready to be looked up in documents."""

    def __init__(self, items: list[tuple[int, bytes | None]], min_words: int, min_match: float):
        self.min_words, self.min_match = min_words, min_match
        texts = [(item_id, words_of(text)) for item_id, text in items]
        texts = [(item_id, words) for item_id, words in texts if words]
        self.ids = [item_id for item_id, _ in texts]
        self.number = {word: i + 1 for i, word in enumerate(sorted({w for _, words in texts for w in words}))}
        self.items = [self.numbered(words) for _, words in texts]
        shortest_seed = max(map(len, SEEDS))
        whole = {len(words) for words in self.items if len(words) < shortest_seed}
        self.seeds = [np.flatnonzero(np.array(list(s)) == "1") for s in SEEDS] + [np.arange(n) for n in sorted(whole)]
        self.spans = [*map(len, SEEDS), *sorted(whole)]
        self.tables = []
        for k in range(len(self.seeds)):
            hashes = [self.hashes(words, k) for words in self.items]
            places = [(i, j) for i, own in enumerate(hashes) for j in range(len(own))]
            flat = np.concatenate([np.empty(0, np.uint64), *hashes])
            order = np.argsort(flat, kind="stable")
            filled = np.zeros(BUCKETS, bool)
            filled[flat >> np.uint64(42)] = True
            self.tables.append((filled, flat[order], np.array(places, np.int64).reshape(-1, 2)[order]))

    def numbered(self, words: list[bytes]) -> np.ndarray:
        """Words as numbers; all words that no item holds are zero."""
        return np.fromiter(map(self.number.get, words, repeat(0)), np.int64, len(words))

    def hashes(self, numbers: np.ndarray, k: int) -> np.ndarray:
        """Hash, at each start, of the words that seed ``k`` selects."""
        count = max(0, len(numbers) - self.spans[k] + 1)
        mixed = np.full(count, k + 1, np.uint64)
        for place in self.seeds[k]:
            mixed = (mixed ^ numbers[place : place + count].view(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
            mixed ^= mixed >> np.uint64(32)
        return mixed * np.uint64(0xD6E8FEB86659FD93)

    def overlaps(self, text: bytes | None) -> list[tuple[int, int, int, int, int]]:
        """Verified overlaps: item, first word in the document, first word in the item, length, equal words."""
        numbers = self.numbered(words_of(text))
        lines = set()
        for k, (filled, flat, places) in enumerate(self.tables):
            hashes = self.hashes(numbers, k)
            for at in np.flatnonzero(filled[hashes >> np.uint64(42)]).tolist():
                first, last = np.searchsorted(flat, hashes[at], "left"), np.searchsorted(flat, hashes[at], "right")
                lines.update((item, at - place) for item, place in places[first:last].tolist())
        found: dict[int, list[tuple[int, int, int, int]]] = {}
        for item, shift in lines:
            found.setdefault(item, []).extend(self.extents(numbers, self.items[item], shift))
        return [(self.ids[item], *own) for item in sorted(found) for own in self.outermost(found[item])]

    @staticmethod
    def outermost(overlaps: list[tuple[int, int, int, int]]) -> list[tuple[int, int, int, int]]:
        """Those whose words in the document do not all belong to another one; of equal stretches the one with most equal words."""
        kept, reached = [], 0
        for own in sorted(overlaps, key=lambda o: (o[0], -o[2], -o[3], o[1])):
            if own[0] + own[2] > reached:
                kept.append(own)
                reached = own[0] + own[2]
        return kept

    def extents(self, numbers: np.ndarray, item: np.ndarray, shift: int) -> list[tuple[int, int, int, int]]:
        """Stretches along one alignment that begin and end with equal words, have enough of them and lie in no longer one."""
        start, end = max(0, -shift), min(len(item), len(numbers) - shift)
        equal = numbers[start + shift : end + shift] == item[start:end]
        ends = np.flatnonzero(equal)
        if not len(ends):
            return []
        # Equal words less the share of words that must be equal, as whole numbers: a stretch fits if it does not lower this sum.
        share = Fraction(self.min_match).limit_denominator(1000)
        matches = np.arange(len(ends))
        before = matches * share.denominator - ends * share.numerator
        after = before + share.denominator - share.numerator
        # The furthest end that fits a start is the last one from which on the sum gets as high again.
        highest = np.maximum.accumulate(after[::-1])
        last = len(ends) - 1 - np.searchsorted(highest, before)
        lengths = ends[last] - ends + 1
        last = np.where(lengths >= min(self.min_words, len(item)), last, -1)
        reached = np.concatenate([[-1], np.maximum.accumulate(last)[:-1]])
        return [
            (int(start + ends[a] + shift), int(start + ends[a]), int(lengths[a]), int(last[a] - a + 1)) for a in np.flatnonzero(last > reached)
        ]


OVERLAPS = "doc_id long, item_id long, doc_word int, item_word int, n_words int, n_equal int"


def _blocks(docs: DataFrame, benchmark: DataFrame, block_bytes: int) -> Iterator[Broadcast]:
    """The benchmark's items, broadcast in blocks of about ``block_bytes`` bytes of text."""
    items = benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("binary").alias("text"))
    total = items.agg(F.sum(F.coalesce(F.length("text"), F.lit(0)) + 64)).first()[0] or 0
    n_blocks = max(1, -(-total // block_bytes))
    for block in range(n_blocks):
        own = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block)
        rows = [(item_id, None if text is None else bytes(text)) for item_id, text in own.collect()]
        yield docs.sparkSession.sparkContext.broadcast(rows)


def benchmark_overlaps(
    docs: DataFrame, benchmark: DataFrame, min_words: int = 13, min_match: float = 0.8, block_bytes: int = 8_000_000
) -> DataFrame:
    """Find passages that documents share with benchmark items, tolerating replaced words.

    A seed hashes some words of a short window and ignores the others, so it
    still hits where an ignored word was replaced. Around each hit the two
    texts are compared word by word: an overlap counts if it has at least
    ``min_words`` words (or the whole of a shorter item) and at least the share
    ``min_match`` of them equal. Case is ignored for ASCII letters.

    Returns one row per overlap that does not lie inside a longer one of the same
    document and item: where it starts in both, its length and how many words are equal. Items are shipped
    to the executors in blocks of ``block_bytes``, so a benchmark of any size is
    covered with bounded memory; each block is one more pass over the
    documents. NULL or empty texts, on either side, overlap with nothing;
    repeated items or documents are each reported.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    parts = [_overlaps_with(docs, held, min_words, min_match) for held in _blocks(docs, benchmark, block_bytes)]
    return reduce(DataFrame.union, parts)


def _overlaps_with(docs: DataFrame, held: Broadcast, min_words: int, min_match: float) -> DataFrame:
    names = [column.split()[0] for column in OVERLAPS.split(", ")]

    def run(batch: pa.RecordBatch, index: Benchmark) -> pa.RecordBatch:
        rows = [
            (doc_id, *overlap)
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), utf8(batch.column("text")), strict=True)
            for overlap in index.overlaps(text)
        ]
        columns = zip(*rows, strict=True) if rows else [()] * len(names)
        types = [pa.int64(), pa.int64(), *[pa.int32()] * 4]
        return pa.record_batch([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

    return map_batches(docs, run, OVERLAPS, lambda: Benchmark(held.value, min_words, min_match))


def remove_contaminated(
    docs: DataFrame, benchmark: DataFrame, min_words: int = 13, min_match: float = 0.8, block_bytes: int = 8_000_000
) -> DataFrame:
    """The documents without any benchmark overlap, with all their columns and without a shuffle."""
    for held in _blocks(docs, benchmark, block_bytes):
        docs = _clean_of(docs, held, min_words, min_match)
    return docs


def _clean_of(docs: DataFrame, held: Broadcast, min_words: int, min_match: float) -> DataFrame:
    def run(batch: pa.RecordBatch, index: Benchmark) -> pa.RecordBatch:
        return batch.filter(pa.array([not index.overlaps(text) for text in utf8(batch.column("text"))], pa.bool_()))

    return map_batches(docs, run, docs.schema, lambda: Benchmark(held.value, min_words, min_match))
