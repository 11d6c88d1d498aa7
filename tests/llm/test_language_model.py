"""The recurrent language model against a plain reading of its formulas, and on texts it did not learn from."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from vistara.llm import jobs
from vistara.llm.language_model import ENDINGS, count_words, ending, read_vocabulary, score_documents
from vistara.llm.recurrent import Network


def plain_score(network: Network, text: list[int]) -> float:
    """One symbol after the other, in double precision."""
    v = {name: view.astype(float) for name, view in network.views.items()}
    h, state, before, total = network.hidden, np.zeros(network.hidden), 0, 0.0
    for symbol in text:
        driven, recalled = v["inputs"][before] @ v["gates"] + v["gate_bias"], state @ v["state"]
        keep, recall = (1 / (1 + np.exp(-(driven + recalled)[part])) for part in (slice(h), slice(h, 2 * h)))
        state = keep * state + (1 - keep) * np.tanh(driven[2 * h :] + recall * recalled[2 * h :])
        own = network.class_of[symbol]
        classes = np.exp(state @ v["classes"] + v["class_bias"])
        total += math.log(classes[own] / classes.sum())
        if own in network.shared:
            start, stop = network.starts[own : own + 2]
            inside = np.exp(v["symbols"][start:stop] @ state + v["symbol_bias"][start:stop])
            total += math.log(inside[symbol - start] / inside.sum())
        before = symbol
    return total


def patterned(rng: np.random.Generator, count: int) -> list[np.ndarray]:
    """Texts in which each symbol mostly follows from the one before; all end with 0."""
    texts = []
    for length in rng.integers(0, 90, count):
        text = [int(rng.integers(1, 12))]
        for _ in range(length):
            text.append(1 + text[-1] * 5 % 11 if rng.random() < 0.9 else int(rng.integers(1, 12)))
        texts.append(np.array([*text, 0]))
    return texts


def test_scores_whole_texts_and_learns():
    rng = np.random.default_rng(6)
    network = Network([1, 3, 4, 1, 1, 1, 1], hidden=8, inputs=5)
    seen, unseen = patterned(rng, 4000), patterned(rng, 60)
    network.start(np.bincount(np.concatenate(seen), minlength=12) + 1.0)
    before = network.score(unseen).sum()
    squares = np.full_like(network.parameters, 1e-6)
    for i in range(0, len(seen), 400):
        network.learn(seen[i : i + 400], squares, lanes=16)
    scores = network.score(unseen, lanes=7, steps=5)
    assert np.allclose(scores, [plain_score(network, text.tolist()) for text in unseen], rtol=1e-4)
    assert scores.sum() > 0.6 * before
    assert len(network.score([])) == 0


def test_counts_and_shares(spark):
    # Texts made up for the test.
    docs = spark.createDataFrame([("The cat. The dog",), ("the CAT. the " + "x" * 100,), (None,)], "text string")
    vocabulary = read_vocabulary(count_words(docs), own=3)
    assert (vocabulary.tokens, vocabulary.distinct) == (11, 5)
    assert vocabulary.common[:3] == [(b"\n", 3), (b"the", 4), (b"cat.", 2)]
    for e in range(ENDINGS):
        shares = [s for (w, _), s in zip(vocabulary.common[3:], vocabulary.share_logs[3:], strict=True) if ending(w) == e]
        assert sum(10**s for s in [*shares, vocabulary.unseen_logs[e]]) == pytest.approx(1)


def test_held_out_documents(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    rows = jobs.document_likelihoods(spark, folder).collect()
    texts = {r.doc_id: (r.text or "").encode().lower().split() + [b"\n"] for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    counts = Counter(w for r in rows if not r.held_out for w in texts[r.doc_id])
    tokens = sum(counts.values())
    assert len(rows) == len(texts)
    for r in rows:
        words = texts[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(w in counts for w in words), tokens)
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (tokens + len(counts) + 1)) for w in words))
    unseen = [r for r in rows if r.held_out]
    assert sum(r.score for r in unseen) > 0.93 * sum(r.base_score for r in unseen)


def test_joined_counts_equal_shipped_ones(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").coalesce(1)
    shipped, joined = (
        {r.doc_id: r for r in score_documents(docs, docs.filter("doc_id % 3 > 0"), own=20, share=share).collect()} for share in (1 << 19, 500)
    )
    for i, r in joined.items():
        assert r.n_known == shipped[i].n_known
        assert (r.base_score, r.score) == pytest.approx((shipped[i].base_score, shipped[i].score), rel=1e-5)


def test_odd_rows(spark):
    # Texts made up for the test.
    rows = [(1, "a b c", 1.0), (1, "a b c", 1.0), (1, "b", 1.0), (None, "a", 1.0), (2, None, 1.0), (3, " \n", 1.0), (4, "new " * 3000, 1.0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score double")
    got = score_documents(docs, docs.filter("doc_id < 4")).collect()
    assert sorted((r.doc_id or 0, r.n_tokens, r.n_known) for r in got) == [(0, 2, 2), (1, 2, 2), (1, 4, 4), (1, 4, 4), (2, 1, 1), (3, 1, 1), (4, 3001, 1)]
    assert all(math.isfinite(r.score) and r.score < 0 for r in got)
    assert len({round(r.score, 4) for r in got if r.n_tokens == 4}) == 1
    unknown = score_documents(docs, docs.filter(F.lit(False))).collect()
    assert all(r.n_known == 0 and r.base_score == 0 and math.isfinite(r.score) for r in unknown) and len(unknown) == len(rows)
    assert score_documents(docs.limit(0), docs).collect() == []
