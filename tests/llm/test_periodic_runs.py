"""Periodic runs against a direct search over every period."""

from __future__ import annotations

import random

import numpy as np

from vistara.llm.periodic_runs import collapse_runs, run_summary, word_runs


def every_run(words: list, min_length: int) -> list[tuple[int, int, int]]:
    """All maximal stretches of at least two periods, trying the periods one after the other."""
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - start >= 2 * period:
                found.setdefault((start, end), period)
            start = max(start + 1, end - period + 1)
    return sorted(((s, e - s, p) for (s, e), p in found.items() if e - s >= min_length), key=lambda run: (run[0], run[2]))


def sequence(rng: random.Random) -> list[int]:
    """Up to 60 numbers out of few, in half the cases with a periodic ending."""
    words = [rng.randrange(rng.choice((1, 2, 3, 5))) for _ in range(rng.randint(0, 60))]
    if len(words) > 10 and rng.random() < 0.5:
        start = rng.randrange(len(words))
        period = rng.randint(1, max(1, (len(words) - start) // 2))
        words = [w if i < start else words[start + (i - start) % period] for i, w in enumerate(words)]
    return words


def test_equals_a_search_over_every_period():
    rng = random.Random(5)
    for _ in range(4000):
        words, least = sequence(rng), rng.choice((12, 12, 2, 3, 5, 6, 9, 20))
        assert word_runs(np.array(words, np.int64), least) == every_run(words, least), (words, least)


def test_long_periodic_texts():
    words = np.random.default_rng(2).integers(0, 5000, 200_000)
    for period in (1, 7, 60_000):
        periodic = np.where(np.arange(len(words)) < 70_000, words, words[70_000 + (np.arange(len(words)) - 70_000) % period])
        assert any(run[2] == period and run[1] >= 130_000 for run in word_runs(periodic))


def test_odd_rows(spark):
    # Texts made up for the test; a no-break space does not part words.
    rows = [(1, "a b " * 6 + "c", 7), (1, "a b " * 6 + "c", 7), (None, "x " * 12, 7), (2, None, 7), (3, " \t\n", 7), (4, "ä\u00a0ß " * 11, 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs int")
    got = {(r.doc_id, r.collapsed): [tuple(x) for x in r.runs] for r in collapse_runs(docs).collect()}
    assert got == {(1, "a b c"): [(0, 12, 2)], (None, "x"): [(0, 12, 1)], (2, ""): [], (3, ""): [], (4, " ".join(["ä\u00a0ß"] * 11)): []}
    summary = run_summary(collapse_runs(docs))
    assert summary.count() == len(rows)
    first = summary.filter("doc_id = 1").first()
    assert (first.n_runs, first.start, first.length, first.period, first.exponent_milli) == (1, 0, 12, 2, 6000)
    none = summary.filter("doc_id = 2").first()
    assert (none.n_runs, none.start, none.length, none.period, none.exponent_milli) == (0, None, None, None, None)
    assert run_summary(collapse_runs(docs.limit(0))).collect() == []
