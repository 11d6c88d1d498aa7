"""Training dialogues from the view of each participant."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vistara.llm.tables import map_batches, stored

RENDERED = "conv_id long, part long, speaker string, text string, n_turns int, mask array<struct<start:int,end:int>>"


def quoted(text: str) -> str:
    """The text with a backslash inside everything that looks like a part of a turn mark; taking one out of each again restores it."""
    return re.sub(r"\|(\\*)>", r"|\\\1>", re.sub(r"<(\\*)\|", r"<\\\1|", text))


def render(
    turns: list[tuple[str | None, str | None]], speaker: str, context_roles: tuple[str, ...] = ("system",), n_before: int = 0
) -> tuple[str, list[tuple[int, int]]]:
    """A dialogue with ``speaker`` as the assistant, and the spans of text to learn from.

    Others are users with their role as name. Context roles keep their role.
    The spans hold what the assistant says and the mark that ends its turn, but
    for the first ``n_before`` turns, which only give context. Marks inside a message or a
    name are quoted, so no text can pass for a turn of its own.
    """
    text, spans = "", []
    parts, length = [], 0
    for i, (role, content) in enumerate(turns):
        if role == speaker:
            head = "<|assistant|>\n"
        elif role in context_roles:
            head = f"<|{role}|>\n"
        else:
            head = f"<|user name={quoted(role)}|>\n" if role else "<|user|>\n"
        said = f"{quoted(content or '')}<|end|>"
        if role == speaker and i >= n_before:
            spans.append((length + len(head), length + len(head) + len(said)))
        parts += [head, said, "\n"]
        length += len(head) + len(said) + 1
    text = "".join(parts)
    return text, spans


def _numbered(rows: DataFrame) -> DataFrame:
    """Distinct turns with ``place``, their position in the dialogue from 0.

    All turns are sorted together, so a long dialogue spreads over many tasks. Each task counts
    within its own stretch, and the few dialogues that began in an earlier stretch go on from there.
    """
    ordered = rows.orderBy("conv_id", F.col("turn").asc_nulls_last(), "role", "text")

    def count(batch: pa.RecordBatch, last: dict[str, int | None]) -> pa.RecordBatch:
        ids = batch.column("conv_id").to_numpy()
        starts = np.flatnonzero(np.concatenate([[True], ids[1:] != ids[:-1]]))
        places = np.arange(len(ids)) - np.repeat(starts, np.diff([*starts, len(ids)]))
        if last["conv_id"] == ids[0]:
            places[: starts[1] if len(starts) > 1 else None] += last["place"] + 1
        last.update(conv_id=int(ids[-1]), place=int(places[-1]))
        return batch.append_column("place", pa.array(places, pa.int64()))

    schema = "conv_id long, turn long, role string, text string, place long"
    counted = map_batches(ordered, count, schema, lambda: {"conv_id": None, "place": None})
    counted = stored(counted.withColumn("stretch", F.spark_partition_id()), "turns")
    earlier = Window.partitionBy("conv_id").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    stretches = counted.groupBy("conv_id", "stretch").agg(F.count(F.lit(1)).alias("n"))
    # At most one dialogue goes on from one stretch to the next.
    before = stretches.withColumn("before", F.sum("n").over(earlier)).filter("before IS NOT NULL").drop("n")
    return counted.join(F.broadcast(before), ["conv_id", "stretch"], "left").select(
        "conv_id", "role", "text", (F.col("place") + F.coalesce("before", F.lit(0))).alias("place")
    )


def rotate_perspectives(
    turns: DataFrame, context_roles: tuple[str, ...] = ("system",), part_turns: int = 512, context_turns: int = 8
) -> DataFrame:
    """Render every conversation once per participant, with that one as the assistant.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Each result has the ``speaker``, the
    rendered ``text`` and ``mask``, the character spans to train on. Dialogues are
    rendered in parts of ``part_turns`` turns, so one that never ends does not
    fill a task; ``part`` counts them from 0, and a participant gets every part of the dialogue.
    Each later part starts with the latest turn of a context role and the ``context_turns``
    turns before it. These are not trained on again, and ``n_turns`` leaves them out.

    Turns are ordered by number, then role and text; turns without a number
    come last. Rows that repeat a turn exactly count once. A NULL role is an
    unnamed user and gets no view of its own, a NULL text is empty, and rows
    without ``conv_id`` are left out. Conversations of context roles alone give no rows.
    """
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), "role", "text")
    placed = _numbered(rows.filter(F.col("conv_id").isNotNull()).distinct())
    own = F.floor(F.col("place") / part_turns)
    # The last turns of a part also lead into the next one.
    near = placed.withColumn("part", F.explode(F.sequence(own, F.floor((F.col("place") + context_turns) / part_turns))))
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    settings = (
        placed.groupBy("conv_id", own.alias("part"))
        .agg(F.max(F.when(F.col("role").isin(*context_roles), F.struct("place", "role", "text"))).alias("latest"))
        .withColumn("latest", F.last("latest", ignorenulls=True).over(earlier))
        .filter(F.col("latest.place") < F.col("part") * part_turns - context_turns)
        .select("conv_id", "part", "latest.*")
    )
    parts = (
        near.unionByName(settings)
        .groupBy("conv_id", "part")
        .agg(
            F.sort_array(F.collect_list(F.struct("place", "role", "text"))).alias("turns"),
            F.count(F.when(F.col("place") >= F.col("part") * part_turns, 1)).cast("int").alias("n_turns"),
        )
        .filter("n_turns > 0")
    )
    speakers = placed.select("conv_id", F.col("role").alias("speaker")).filter(
        F.col("speaker").isNotNull() & ~F.col("speaker").isin(*context_roles)
    ).distinct()

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        speakers = batch.column("speaker").to_pylist()
        dialogues = [[(t["role"], t["text"]) for t in own] for own in batch.column("turns").to_pylist()]
        counts = batch.column("n_turns").to_pylist()
        done = [
            render(own, speaker, context_roles, len(own) - n) for own, speaker, n in zip(dialogues, speakers, counts, strict=True)
        ]
        span = pa.struct([("start", pa.int32()), ("end", pa.int32())])
        masks = [[{"start": a, "end": b} for a, b in spans] for _, spans in done]
        columns = [
            *(batch.column(c) for c in ("conv_id", "part", "speaker")),
            pa.array([text for text, _ in done], pa.string()),
            batch.column("n_turns"),
            pa.array(masks, pa.list_(span)),
        ]
        return pa.record_batch(columns, ["conv_id", "part", "speaker", "text", "n_turns", "mask"])

    return map_batches(parts.join(speakers, "conv_id").select("conv_id", "part", "speaker", "turns", "n_turns"), run, RENDERED)
