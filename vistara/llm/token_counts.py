"""Counting the tokens of a unigram tokenizer without tokenizing every occurrence."""

from __future__ import annotations

from collections.abc import Iterable
from math import log

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StructField, StructType

from vistara.llm.tables import map_batches

WORD_START = "▁"
BYTE_SCORE = -25.0


def load_pieces(path: str) -> dict[str, float]:
    """Pieces of a SentencePiece vocabulary file with log probabilities.

    A merge-based vocabulary has ranks instead of probabilities; they are
    turned into the Zipf distribution over the ranks. Control and byte pieces
    are left out.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    plain = [i for i in range(model.vocab_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    scores = {model.id_to_piece(i): model.get_score(i) for i in plain}
    if all(score == int(score) for score in scores.values()):
        norm = log(sum(1 / (rank + 1) for rank in range(len(scores))))
        return {piece: -log(rank + 1) - norm for rank, piece in enumerate(sorted(scores, key=scores.get, reverse=True))}
    return scores


class UnigramCounter:
    """Token counts of words under a unigram model, worked out over a trie of all words at once.

    The best score of a prefix depends on the prefix alone. Walking the words
    in sorted order is a depth-first walk of their trie: each new word keeps
    the scores of the prefix it shares with the last one and only computes the rest.
    """

    def __init__(self, pieces: dict[str, float]):
        self.pieces = pieces
        self.longest = max(map(len, pieces), default=1)

    def counts(self, words: Iterable[str]) -> dict[str, int]:
        """Number of tokens of each word; the score of a word's end is its terminal count."""
        pieces, longest = self.pieces, self.longest
        scores, tokens = [0.0], [0]
        last, result = "", {}
        for word in sorted(words):
            path = WORD_START + word
            shared = 0
            for a, b in zip(last, path, strict=False):
                if a != b:
                    break
                shared += 1
            del scores[shared + 1 :], tokens[shared + 1 :]
            for end in range(shared + 1, len(path) + 1):
                n_bytes = len(path[end - 1].encode("utf-8", "surrogatepass"))
                best, count = scores[end - 1] + BYTE_SCORE * n_bytes, tokens[end - 1] + n_bytes
                for start in range(max(0, end - longest), end):
                    score = pieces.get(path[start:end])
                    if score is not None and scores[start] + score > best:
                        best, count = scores[start] + score, tokens[start] + 1
                scores.append(best)
                tokens.append(count)
            result[word] = tokens[-1]
            last = path
        return result


def count_tokens(docs: DataFrame, pieces: dict[str, float], remembered: int = 500_000) -> DataFrame:
    """All columns of ``docs`` and ``n_tokens``, the length of the best segmentation of the whole text.

    Texts are split at white space and each word starts with a word-start mark,
    as the vocabulary's pieces have it. Characters without a piece count one
    token per UTF-8 byte. Each task works out every distinct word once, with up
    to ``remembered`` results kept between batches. NULL and empty texts have no
    tokens. A column named ``n_tokens`` is replaced.
    """
    docs = docs.drop("n_tokens")
    held = docs.sparkSession.sparkContext.broadcast(pieces)

    def run(batch: pa.RecordBatch, state: tuple[UnigramCounter, dict[str, int]]) -> pa.RecordBatch:
        counter, known = state
        totals = []
        texts = batch.column("text")
        for start in range(0, len(texts), 1000):
            words = [(t or "").split() for t in texts.slice(start, 1000).to_pylist()]
            if len(known) > remembered:
                known.clear()
            known.update(counter.counts(set().union(*words).difference(known)))
            totals += [sum(map(known.__getitem__, own)) for own in words]
        return batch.append_column("n_tokens", pa.array(totals, pa.int64()))

    schema = StructType([*docs.schema.fields, StructField("n_tokens", LongType())])
    return map_batches(docs, run, schema, lambda: (UnigramCounter(held.value), {}))
