"""Periodic stretches of words in a text, found exactly, and their removal."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vistara.llm.tables import map_batches, utf8

# Suffixes tested at once, which bounds the memory that a very long text takes.
TESTS = 1 << 20


def _sorted_suffixes(words: np.ndarray, least: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """Sort the suffixes that share their first ``least`` words (or a little less) with another suffix.

    Also returns one array per length 1, 2, 4, ..., with equal numbers where
    that many words are equal, and -1 behind the end. Each round doubles the
    length and sorts only what is not told apart yet, so a text without
    repeats is done after the first rounds.
    """
    n, length = len(words), 1
    open_ = np.arange(n)
    levels = [np.append(np.unique(words, return_inverse=True)[1], -1)]
    # A suffix is numbered by the place of its first equal in the order of all suffixes.
    counts = np.bincount(levels[0][:-1])
    levels[0][:-1] = (counts.cumsum() - counts)[levels[0][:-1]]
    suffixes = open_
    while len(open_):
        now = levels[-1]
        follow = now[np.minimum(open_ + length, n)]
        order = np.lexsort((follow, now[open_]))
        open_, follow = open_[order], follow[order]
        rank = now[open_]
        old = np.append(True, rank[1:] != rank[:-1])
        new = old | np.append(True, follow[1:] != follow[:-1])
        place = np.arange(len(open_))
        first_old = np.maximum.accumulate(np.where(old, place, 0))
        first_new = np.maximum.accumulate(np.where(new, place, 0))
        following = now.copy()
        following[open_] = rank + first_new - first_old
        levels.append(following)
        length *= 2
        alone = new & np.append(new[1:], True)
        open_ = open_[~alone]
        if length <= least:
            suffixes = open_
    return suffixes[np.argsort(levels[-1][suffixes])], levels


def _common_words(a: np.ndarray, b: np.ndarray, levels: list[np.ndarray]) -> np.ndarray:
    """How many first words each pair of suffixes has in common."""
    shared = np.zeros(len(a), np.int64)
    for power in range(len(levels) - 1, -1, -1):
        shared += (levels[power][a + shared] == levels[power][b + shared]) << power
    return shared


def _smaller_children(common: list[int]) -> Iterator[tuple[int, int, int, int, int]]:
    """For every interval of suffixes that share more words than their surroundings: all its parts but the largest.

    ``common`` lists the words that successive suffixes share, with 0 at the end.
    Yields depth, first and last place of the interval, and the ends of the part.
    """
    stack: list[tuple[int, int, list[int]]] = []
    for i, depth in enumerate(common, 1):
        left = i - 1
        while stack and stack[-1][0] > depth:
            inner, left, cuts = stack.pop()
            edges = [left, *cuts, i]
            parts = sorted(zip(edges, edges[1:], strict=False), key=lambda part: part[1] - part[0])
            for start, stop in parts[:-1]:
                yield inner, left, i - 1, start, stop
        if stack and stack[-1][0] == depth:
            stack[-1][2].append(i)
        elif depth:
            stack.append((depth, left, [i]))


def _squares(words: np.ndarray, least: int) -> np.ndarray:
    """``end`` and ``period`` of every stretch repeated at once (at least ``least`` words) that the next word breaks."""
    n = len(words)
    order, levels = _sorted_suffixes(words, least)
    if len(order) < 2:
        return np.empty((0, 2), np.int64)
    place = np.full(n, -1)
    place[order] = np.arange(len(order))
    padded = np.append(words, -1)
    common = _common_words(order[:-1], order[1:], levels)
    del levels

    def test(parts: list[tuple[int, int, int, int, int]]) -> np.ndarray:
        depth, first, last, start, stop = np.array(parts).T
        sizes = stop - start
        owner = np.repeat(np.arange(len(parts)), sizes)
        at = order[np.arange(sizes.sum()) - (sizes.cumsum() - sizes - start)[owner]]
        depth, first, last = depth[owner], first[owner], last[owner]
        found = []
        for other, begin in ((at + depth, at), (at - depth, at - depth)):
            inside = (other >= 0) & (other < n)
            rank = np.where(inside, place[np.where(inside, other, 0)], -1)
            ok = (rank >= first) & (rank <= last)
            begin, period = begin[ok], depth[ok]
            broken = padded[begin + period] != padded[begin + 2 * period]
            found.append(np.stack([begin + 2 * period, period], axis=1)[broken])
        return np.concatenate(found)

    found, parts, waiting = [], [], 0
    for part in _smaller_children([*common.tolist(), 0]):
        if part[0] >= least:
            parts.append(part)
            waiting += part[4] - part[3]
            if waiting >= TESTS:
                found.append(test(parts))
                parts, waiting = [], 0
    if parts:
        found.append(test(parts))
    return np.unique(np.concatenate([np.empty((0, 2), np.int64), *found]), axis=0)


def _first_word(words: np.ndarray, start: int, period: int) -> int:
    """Rotate a square to the left for as long as it stays one; returns where the last one starts."""
    step = 64
    while start:
        low = max(start - step, 0)
        differ = np.flatnonzero(words[low:start] != words[low + period : start + period])
        if len(differ):
            return low + int(differ[-1]) + 1
        start, step = low, 2 * step
    return 0


def word_runs(words: np.ndarray, min_length: int = 12) -> list[tuple[int, int, int]]:
    """``start``, ``length`` and ``period`` of all runs in a sequence of word numbers, by start and period.

    A run is a stretch that repeats with its smallest period at least twice,
    has ``min_length`` words or more and cannot be made longer on either side. The
    smallest period of a long enough run has a multiple of ``least`` words or more that fits in
    twice, so shorter repeats need no look.
    """
    least = max((min_length // 2 + 2) // 2, 1)
    runs: list[tuple[int, int, int]] = []
    ending: list[tuple[int, int]] = []
    last_end = -1
    for end, period in _squares(words, least).tolist():
        if end != last_end:
            ending, last_end = [], end
        begin = end - 2 * period
        if any(period % q == 0 and begin >= start for start, q in ending):
            continue
        start = _first_word(words, begin, period)
        shorter = (q for q in range(1, min(least, period)) if period % q == 0)
        q = next((q for q in shorter if np.array_equal(words[start : end - q], words[start + q : end])), period)
        ending.append((start, q))
        if end - start >= min_length:
            runs.append((start, end - start, q))
    return sorted(runs, key=lambda run: (run[0], run[2]))


def collapse_runs(docs: DataFrame, min_length: int = 12) -> DataFrame:
    """Find all periodic runs of words in each text and keep one period of each.

    Words are runs without ASCII white space, compared as they are and numbered from 0. Returns one row per row of
    ``docs``: ``doc_id``, ``runs`` (array of ``start``, ``length``, ``period``, by start, then period) and ``collapsed``: the words
    that no run holds after its first period, joined by single spaces. NULL,
    empty and short texts have no runs; repeated rows and NULL ids are treated like any other; further columns are left out.

    Runs come from a suffix array with the lengths of common beginnings: in
    every interval of suffixes, those outside its largest part are tested for a
    neighbour one interval depth before or behind them, which finds each square that the next word breaks.
    """

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        found, kept = [], []
        for text in utf8(batch.column("text")):
            words = text.split() if text else []
            numbers = defaultdict(count().__next__)
            runs = word_runs(np.fromiter(map(numbers.__getitem__, words), np.int64, len(words)), min_length)
            if runs:
                steps = np.zeros(len(words) + 1, np.int64)
                for start, length, period in runs:
                    steps[start + period] += 1
                    steps[start + length] -= 1
                words = [words[i] for i in np.flatnonzero(steps.cumsum()[:-1] == 0).tolist()]
            found.append([{"start": s, "length": n, "period": p} for s, n, p in runs])
            kept.append(b" ".join(words))
        item = pa.struct({"start": pa.int64(), "length": pa.int64(), "period": pa.int64()})
        columns = [batch.column("doc_id"), pa.array(found, pa.list_(item)), pa.array(kept, pa.binary()).cast(pa.string())]
        return pa.record_batch(columns, ["doc_id", "runs", "collapsed"])

    schema = "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    return map_batches(docs.select(F.col("doc_id").cast("long"), "text"), run, schema)


def run_summary(found: DataFrame) -> DataFrame:
    """One short row per row of ``collapse_runs``: the number of runs, the longest one, and digests to compare results by.

    Of equally long runs the one that starts first counts, then the one with the shorter period; without runs
    ``start``, ``length``, ``period`` and ``exponent_milli`` (length per period in thousandths, cut off) are NULL.
    """
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r.length, (-r.start).alias("before"), (-r.period).alias("shorter"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    return found.withColumn("_longest", longest).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("_longest.before")).alias("start"),
        F.col("_longest.length").alias("length"),
        (-F.col("_longest.shorter")).alias("period"),
        F.expr("_longest.length * 1000 div -_longest.shorter").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
