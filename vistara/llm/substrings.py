"""Removal of word passages that already occur in an earlier document."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vistara.llm.tables import map_batches, stored, utf8

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 2**64)
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, count: int) -> np.ndarray:
    """base^0, base^1, ... modulo 2^64; kept and grown as longer texts come."""
    if len(_powers.get(base, ())) < count:
        table = np.full(max(count, 4096) * 2, base, np.uint64)
        table[0] = 1
        _powers[base] = np.cumprod(table)
    return _powers[base][:count]


class WordWindows:
    """Hashes of word windows of any length in one text, from one pass over its words."""

    def __init__(self, words: list[bytes]):
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * _power_table(BASE, len(words)))])

    def at(self, starts: np.ndarray, length: int) -> np.ndarray:
        """Hash of the window of ``length`` words at each start; the same words give the same hash anywhere."""
        scale = _power_table(INVERSE, len(self.sums))[starts]
        mixed = (self.sums[starts + length] - self.sums[starts]) * scale
        mixed ^= mixed >> np.uint64(31)
        mixed *= np.uint64(0xBF58476D1CE4E5B9)
        return (mixed ^ (mixed >> np.uint64(29))).view(np.int64)


def anchors(hashes: np.ndarray, reach: int) -> np.ndarray:
    """Positions of the smallest hash in every run of ``reach`` successive ones, the first of equals."""
    runs = np.lib.stride_tricks.sliding_window_view(hashes, reach)
    return np.unique(np.concatenate([runs[i : i + 65536].argmin(axis=1) + np.arange(i, min(i + 65536, len(runs))) for i in range(0, len(runs), 65536)]))


def _table(columns: dict[str, list[np.ndarray]], **types: pa.DataType) -> pa.RecordBatch:
    """One batch from the arrays gathered per column; longs unless ``types`` says otherwise."""
    flat = {name: np.concatenate([np.empty(0, np.int64), *parts]) for name, parts in columns.items()}
    return pa.record_batch({name: pa.array(x, types.get(name, pa.int64())) for name, x in flat.items()})


def _anchor_windows(docs: DataFrame, window: int) -> DataFrame:
    """One row per anchor: hashes of a quarter window there and of the half windows to its right and left.

    Two equal passages of ``window`` words have equal anchors at equal places,
    so looking only at anchors (about one word in twenty) misses no repeat.
    """
    half = (window + 1) // 2
    quarter = (half + 1) // 2

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        columns = {name: [] for name in ("right", "left", "right_place", "left_place", "hash", "doc_id")}
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), utf8(batch.column("text")), strict=True):
            words = text.split() if text else []
            if doc_id is None or len(words) < window:
                continue
            windows = WordWindows(words)
            own = windows.at(np.arange(len(words) - quarter + 1), quarter)
            at = anchors(own, window - quarter + 1)
            # A half window that would pass the end of the text is moved back to fit, like the left one at its start.
            right = np.minimum(at, len(words) - half)
            left = np.maximum(at - (half - quarter), 0)
            values = windows.at(right, half), windows.at(left, half), right, left, own[at], np.full(len(at), doc_id)
            for column, part in zip(columns.values(), values, strict=True):
                column.append(part)
        return _table(columns, right_place=pa.int32(), left_place=pa.int32())

    docs = docs.select(F.col("doc_id").cast("long"), "text")
    return map_batches(docs, run, "right long, left long, right_place int, left_place int, hash long, doc_id long")


def _in_several_documents(windows: DataFrame) -> DataFrame:
    """Keep the windows whose hash occurs in at least two documents."""
    shared = (
        windows.groupBy("hash")
        .agg(F.min("doc_id").alias("_first"), F.max("doc_id").alias("_last"))
        .filter(F.col("_first") < F.col("_last"))
        .select("hash")
    )
    return windows.join(shared, "hash")


def _windows_near(texts: DataFrame, window: int) -> DataFrame:
    """Hash every full window that holds a surviving half window; ``halves`` lists their places per document."""
    half = (window + 1) // 2

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        columns = {"hash": [], "doc_id": [], "place": []}
        rows = zip(batch.column("doc_id").to_pylist(), utf8(batch.column("text")), batch.column("halves"), strict=True)
        for doc_id, text, halves in rows:
            if not halves.is_valid:
                continue
            words = text.split()
            places = halves.values.to_numpy()
            steps = np.zeros(len(words) + 1, np.int64)
            np.add.at(steps, np.maximum(places - (window - half), 0), 1)
            np.add.at(steps, places + 1, -1)
            at = np.flatnonzero(steps.cumsum()[: len(words) - window + 1])
            for column, part in zip(columns.values(), (WordWindows(words).at(at, window), np.full(len(at), doc_id), at), strict=True):
                column.append(part)
        return _table(columns, place=pa.int32())

    return map_batches(texts, run, "hash long, doc_id long, place int")


def repeated_windows(docs: DataFrame, window: int = 50) -> DataFrame:
    """``doc_id`` and ``place`` of every window of words that also starts in a document with a smaller id.

    The search doubles the length level by level. Quarter windows at anchor
    places are compared first; those found in several documents are extended
    to half windows on either side and compared again; around the survivors
    every full window is compared. A level without survivors leaves nothing to
    the next.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    alive = _in_several_documents(stored(_anchor_windows(docs, window), "anchors"))
    sides = alive.select(
        "doc_id",
        F.explode(
            F.array(
                F.struct(F.col("right").alias("hash"), F.col("right_place").alias("place")),
                F.struct(F.col("left").alias("hash"), F.col("left_place").alias("place")),
            )
        ).alias("side"),
    )
    alive = _in_several_documents(stored(sides.select("doc_id", "side.*").distinct(), "halves"))
    halves = alive.groupBy("doc_id").agg(F.collect_set("place").alias("halves"))
    full = _windows_near(docs.join(halves, "doc_id", "left"), window)
    first = full.groupBy("hash").agg(F.min("doc_id").alias("first_id"))
    return full.join(first, "hash").filter(F.col("first_id") < F.col("doc_id")).select("doc_id", "place")


def remove_repeats(docs: DataFrame, window: int = 50) -> DataFrame:
    """Cut from each document the words covered by windows that earlier documents already hold.

    A window is ``window`` successive words of one document, words being runs
    without ASCII white space. Windows are judged on the input, not on what is
    left of it. Returns ``doc_id``, ``n_words``, ``n_removed`` and ``kept``, the remaining
    words joined by single spaces. NULL, empty and short texts lose nothing;
    rows that repeat a ``doc_id`` count as one document, so they keep their
    words; rows with a NULL ``doc_id`` are returned as they are.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    starts = repeated_windows(docs, window).groupBy("doc_id").agg(F.collect_set("place").alias("starts"))

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        totals, removed, kept = [], [], []
        for text, starts in zip(utf8(batch.column("text")), batch.column("starts"), strict=True):
            words = text.split() if text else []
            totals.append(len(words))
            gone = 0
            if starts.is_valid:
                steps = np.zeros(len(words) + 1, np.int64)
                places = starts.values.to_numpy()
                places = places[places + window <= len(words)]
                steps[places] += 1
                steps[places + window] -= 1
                left = steps.cumsum()[:-1] == 0
                gone = len(words) - int(left.sum())
                words = [words[i] for i in np.flatnonzero(left).tolist()]
            removed.append(gone)
            kept.append(b" ".join(words))
        columns = [batch.column("doc_id"), pa.array(totals, pa.int64()), pa.array(removed, pa.int64())]
        return pa.record_batch([*columns, pa.array(kept, pa.binary()).cast(pa.string())], ["doc_id", "n_words", "n_removed", "kept"])

    return map_batches(docs.join(starts, "doc_id", "left"), run, "doc_id long, n_words long, n_removed long, kept string")
