"""Near-duplicate documents by 64-bit SimHash fingerprints."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from vistara.llm.grouping import comparison_blocks, spanning_links
from vistara.llm.tables import map_batches, stored, utf8
from vistara.operators.graph import connected_components

BITS = 64
HASH_SEED = 42
SMALL_BLOCK = 6
PIVOTS = np.random.default_rng(64).integers(0, 2**63, 24, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def fingerprint(text: bytes | None, shingle_words: int = 4) -> int:
    """SimHash of a text: bit i is set if it is set in over half the hashes of the word shingles.

    ASCII capitals are lowered, words are separated by ASCII white space and
    repeated shingles count each time. A text shorter than one shingle is
    hashed whole; a text without words, or NULL, has fingerprint zero.
    """
    words = text.lower().split() if text else []
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    count = max(1, len(words) - shingle_words + 1)
    spans = list(zip(starts[:count].tolist(), ends[-count:].tolist(), strict=True))
    votes = np.zeros(BITS, np.int64)
    for at in range(0, count, 65536):
        part = spans[at : at + 65536]
        hashes = np.fromiter((xxhash.xxh64_intdigest(joined[s:e], HASH_SEED) for s, e in part), "<u8", len(part))
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > count, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """``doc_id``, of whatever type, and ``fingerprint`` (the 64 bits as a signed long) of every document."""
    own = docs.select("doc_id", "text")

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        marks = np.array([fingerprint(t, shingle_words) for t in utf8(batch.column("text"))], np.uint64)
        return pa.record_batch([batch.column("doc_id"), pa.array(marks.view(np.int64))], ["doc_id", "fingerprint"])

    return map_batches(own, run, StructType([own.schema["doc_id"], StructField("fingerprint", LongType())]))


def pivot_distances(marks: np.ndarray) -> np.ndarray:
    """Table of Hamming distances from each fingerprint to each reference fingerprint."""
    return np.bitwise_count(marks[:, None] ^ PIVOTS[None, :]).astype(np.int8)


def near_pairs(marks: np.ndarray, table: np.ndarray, left: np.ndarray, right: np.ndarray, max_bits: int) -> np.ndarray:
    """Which of the pairs (``left``, ``right``: positions in ``marks``) differ in at most ``max_bits`` bits.

    Distances to a reference differ by no more than the distance between the
    two fingerprints, so a pair whose coordinates in the pivot table differ
    more anywhere is discarded; the survivors are compared bit by bit.
    """
    alive = np.arange(len(left))
    for pivot in range(table.shape[1]):
        if len(alive) < 64:
            break
        alive = alive[np.abs(table[left[alive], pivot] - table[right[alive], pivot]) <= max_bits]
    return alive[np.bitwise_count(marks[left[alive]] ^ marks[right[alive]]) <= max_bits]


def near_matrix(marks: np.ndarray, max_bits: int) -> np.ndarray:
    """Symmetric matrix of the fingerprints that differ in at most ``max_bits`` bits, false on its diagonal.

    Rows are sorted by the first column of the pivot table, so each is met
    only with those in reach of it there.
    """
    order = np.argsort(pivot_distances(marks)[:, 0], kind="stable")
    sorted_marks = marks[order]
    table = pivot_distances(sorted_marks)
    last = np.searchsorted(table[:, 0], table[:, 0] + max_bits, side="right")
    near = np.zeros((len(marks), len(marks)), bool)
    for start in range(0, len(marks), 128):
        rows = np.arange(start, min(start + 128, len(marks)))
        end = last[rows[-1]]
        left, right = np.nonzero(rows[:, None] < np.arange(start, end)[None, :])
        left, right = left + start, right + start
        kept = near_pairs(sorted_marks, table, left, right, max_bits)
        near[order[left[kept]], order[right[kept]]] = True
    return near | near.T


def _block_masks(max_bits: int, blocks: int) -> list[int]:
    """Bit masks of every choice of ``blocks - max_bits`` blocks, one of which must agree in a near pair."""
    edges = np.linspace(0, BITS, blocks + 1).round().astype(int)
    block = [sum(1 << i for i in range(a, b)) for a, b in zip(edges[:-1], edges[1:], strict=True)]
    return [sum(chosen) for chosen in combinations(block, blocks - max_bits)]


def fingerprint_links(marks: DataFrame, max_bits: int = 4, blocks: int | None = None) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct fingerprints within ``max_bits`` of each other.

    The 64 bits are cut into ``blocks`` blocks. Two near fingerprints differ in
    at most ``max_bits`` of them and so agree in some choice of the others:
    near pairs always share one of those keys. Within a key, the pivot table
    discards pairs and the rest are verified. Each block of rows returns only
    links to the root of each local component, never all its pairs. More
    blocks make longer keys: the default suits up to some 10^9 fingerprints.
    """
    masks = [m - 2**64 if m >= 2**63 else m for m in _block_masks(max_bits, blocks or max_bits + 2)]
    keyed = marks.select("fingerprint").distinct().select(
        "fingerprint",
        F.posexplode(F.array(*[F.col("fingerprint").bitwiseAND(F.lit(m)) for m in masks])).alias("choice", "bits"),
    )
    blocks_of_rows = comparison_blocks(keyed, ["choice", "bits"], "fingerprint", ["fingerprint"])

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = batch.column("rows")
        values = rows.flatten().field(0).to_numpy(zero_copy_only=False)
        sizes = np.diff(rows.offsets.to_numpy())
        a, b = [], []
        # Most keys hold a few rows: their pairs are checked together, one distance in the array at a time.
        few = values[np.repeat(sizes <= SMALL_BLOCK, sizes)]
        owner = np.repeat(np.flatnonzero(sizes <= SMALL_BLOCK), sizes[sizes <= SMALL_BLOCK])
        table = pivot_distances(few.view(np.uint64))
        for gap in range(1, SMALL_BLOCK):
            left = np.flatnonzero(owner[:-gap] == owner[gap:])
            kept = left[near_pairs(few.view(np.uint64), table, left, left + gap, max_bits)]
            a.append(few[kept])
            b.append(few[kept + gap])
        starts = np.cumsum(sizes) - sizes
        for i in np.flatnonzero(sizes > SMALL_BLOCK):
            own = values[starts[i] : starts[i] + sizes[i]]
            nodes, roots = spanning_links(near_matrix(own.view(np.uint64), max_bits))
            a.append(own[nodes])
            b.append(own[roots])
        return pa.record_batch([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], ["a", "b"])

    return map_batches(blocks_of_rows.select("rows"), run, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4, blocks: int | None = None) -> DataFrame:
    """Group documents whose fingerprints are linked by at most ``max_bits`` differing bits, over any number of hops.

    Returns one row per document: ``doc_id``, ``fingerprint`` (16 hexadecimal
    digits) and ``component_id``, the smallest ``doc_id`` of its group. Equal
    fingerprints are linked, so all documents without words form one group.
    Documents with a NULL ``doc_id`` keep their fingerprint and the group's
    id; repeated rows are repeated in the result; other columns are ignored.
    """
    marks = stored(fingerprints(docs, shingle_words), "fingerprints")
    links = fingerprint_links(marks, max_bits, blocks)
    groups = connected_components(links)
    smallest = marks.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    labelled = smallest.join(groups, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")
    )
    ids = labelled.groupBy("component").agg(F.min("first_id").alias("component_id"))
    by_mark = labelled.join(ids, "component").select("fingerprint", "component_id")
    return marks.join(by_mark, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
