"""Mixing the sources of a corpus to target weights within a token budget."""

from __future__ import annotations

from math import log

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vistara.llm.tables import stored

STEPS = 16


def token_counts(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_tokens``, the number of runs without white space in the text."""
    return docs.withColumn("n_tokens", F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long"))


def temperature_weights(
    sources: DataFrame, budget: float | None = None, target_entropy: float = 0.95, max_repeats: float = 4.0
) -> DataFrame:
    """Add ``weight`` and ``quota`` to a table of ``source`` and ``n_tokens``.

    Weights are the token shares raised to an exponent between 1 (as they are)
    and 0 (all equal). The exponent is bisected down to where the weights'
    entropy reaches the share ``target_entropy`` of its maximum, unless some source
    would first have to be repeated more than ``max_repeats`` times to fill its
    quota of ``budget`` tokens (by default, as many as there are). Sources without tokens get weight zero.
    """
    total, n_sources = sources.agg(F.sum("n_tokens"), F.count_if(F.col("n_tokens") > 0)).first()
    total, budget = total or 0, float(total or 0) if budget is None else budget
    share = F.col("n_tokens") / F.lit(max(total, 1)).cast("double")

    def raised(exponent: float):
        return F.when(F.col("n_tokens") > 0, F.pow(share, F.lit(exponent))).otherwise(0.0)

    def goes_too_far(exponent: float) -> bool:
        power = raised(exponent)
        row = sources.agg(
            F.sum(power).alias("norm"),
            F.sum(F.when(power > 0, power * F.log(power)).otherwise(0.0)).alias("inner"),
            F.max(F.when(F.col("n_tokens") > 0, power / F.col("n_tokens"))).alias("thinnest"),
        ).first()
        entropy = log(row.norm) - row.inner / row.norm
        return entropy > target_entropy * log(n_sources) or row.thinnest / row.norm * budget > max_repeats

    low, high = 0.0, 1.0
    if n_sources > 1 and goes_too_far(0.0):
        for _ in range(STEPS):
            middle = (low + high) / 2
            low, high = (middle, high) if goes_too_far(middle) else (low, middle)
    else:
        high = 0.0
    norm = sources.agg(F.sum(raised(high))).first()[0] or 1.0
    weight = raised(high) / F.lit(norm)
    return sources.withColumn("weight", weight).withColumn("quota", weight * F.lit(budget))


def mix(
    docs: DataFrame,
    budget: float | None = None,
    target_entropy: float = 0.95,
    max_repeats: float = 4.0,
    seed: int = 0,
    block_docs: int = 20_000,
) -> DataFrame:
    """Draw documents so that each source fills its share of a token budget.

    Each source is dealt into blocks of about ``block_docs`` documents. A pass over
    a source is a keyed permutation of its blocks and of the documents in each.
    A source's quota is filled by whole passes and then the beginning of one
    more, cut off at the document that reaches the quota. Only per-block
    totals are added up in order, so a source of any size is spread over all
    tasks and texts stay where they are.

    Returns every column of ``docs`` once per draw, with ``n_tokens`` (words), ``pass_no`` (from
    0), and ``block_order`` and ``doc_order``: sorting by the last three gives the order
    of a pass. NULL is a source of its own. Documents without words count for
    nothing but come along in whole passes.
    """
    results = ["n_tokens", "pass_no", "block_order", "doc_order"]
    kept = [c for c in docs.columns if c not in results]
    counted = token_counts(docs.select(*kept))
    tokens = stored(counted.select("doc_id", F.col("source").alias("_source"), "n_tokens"), "tokens")
    sources = tokens.groupBy(F.col("_source").alias("source")).agg(
        F.sum("n_tokens").alias("n_tokens"), F.count(F.lit(1)).alias("n_docs")
    )
    weighted = temperature_weights(stored(sources, "sources"), budget, target_entropy, max_repeats)
    passes = F.floor(F.col("quota") / F.col("n_tokens") + 1e-9).cast("int")
    quotas = stored(
        weighted.filter(F.col("quota") > 0).select(
            F.col("source").alias("_of"),
            F.ceil(F.col("n_docs") / block_docs).alias("_n_blocks"),
            passes.alias("_passes"),
            (F.col("quota") - passes * F.col("n_tokens")).alias("_rest"),
        ),
        "quotas",
    )

    def order_in(pass_no, value):
        return F.xxhash64(F.lit(seed), pass_no, value)

    def in_blocks(rows: DataFrame, source: str) -> DataFrame:
        """Only rows of sources with a quota, with the block each belongs to."""
        block = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.col("_n_blocks")).alias("_block")
        return rows.join(quotas, F.col(source).eqNullSafe(F.col("_of"))).select("*", block)

    dealt = in_blocks(tokens, "_source").select("doc_id", "n_tokens", "_of", "_block", "_passes", "_rest")
    blocks = stored(dealt.groupBy("_of", "_block", "_passes", "_rest").agg(F.sum("n_tokens").alias("n_tokens")), "blocks")
    # The last pass of a source takes blocks in order until its rest of tokens is used up.
    earlier = Window.partitionBy("_of").orderBy(order_in(F.col("_passes"), F.col("_block")), "_block").rowsBetween(Window.unboundedPreceding, -1)
    last = blocks.withColumn("_left", F.col("_rest") - F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0))).filter(F.col("_left") > 0)
    last = stored(last.select("_of", "_block", "_passes", "_left", (F.col("n_tokens") > F.col("_left")).alias("_ends")), "last")
    # In the block where the rest ends, documents are taken in order too, up to the one that reaches it.
    ends = last.filter("_ends").select(F.col("_of").alias("_o"), F.col("_block").alias("_b"), "_left")
    same_block = F.col("_of").eqNullSafe(F.col("_o")) & (F.col("_block") == F.col("_b"))
    before = Window.partitionBy("_o", "_b").orderBy("_at", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    cuts = (
        dealt.join(ends, same_block)
        .withColumn("_at", order_in(F.col("_passes"), F.col("doc_id")))
        .withColumn("_before", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))
        .filter(F.col("_before") < F.col("_left"))
        .groupBy("_o", "_b")
        .agg(F.max("_at").alias("_last"))
    )
    whole = blocks.filter(F.col("_passes") > 0).select(
        "_of", "_block", F.explode(F.sequence(F.lit(0), F.col("_passes") - 1)).alias("pass_no"), F.lit(None).cast("long").alias("_last")
    )
    partial = last.join(cuts, same_block, "left").select("_of", "_block", F.col("_passes").alias("pass_no"), "_last")
    plan = stored(whole.union(partial), "draws").withColumnsRenamed({"_of": "_o", "_block": "_b"})
    drawn = in_blocks(counted, "source").join(plan, same_block).withColumns(
        {"block_order": order_in(F.col("pass_no"), F.col("_block")), "doc_order": order_in(F.col("pass_no"), F.col("doc_id"))}
    )
    return drawn.filter(F.col("_last").isNull() | (F.col("doc_order") <= F.col("_last"))).select(*kept, *results)
