"""Chat transcripts for training, without the snapshots that a longer log repeats.

Chat services log a conversation again after every turn. A conversation whose turns are the beginning of a
longer one adds nothing. Rolling hashes of every beginning find such logs with an anti-join, and only maximal
conversations are rendered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimlens.llm.common import saved, table

#: Turn numbers in one segment. It bounds what one group holds of a conversation of any length.
SEGMENT = 256
START, END = "<|im_start|>", "<|im_end|>"


def _keyed(turns: DataFrame, segment: int) -> DataFrame:
    """Distinct turns with a 128-bit hash of number, role and text; nulls become 0 and empty."""
    said = turns.where(F.col("conv_id").isNotNull()).select(
        "conv_id",
        F.coalesce(F.col("turn"), F.lit(0)).cast("long").alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    parts = ("turn", "role", "text")
    return said.withColumns(
        {
            "segment": F.floor(F.col("turn") / segment),
            "h1": F.xxhash64(F.lit(1), *parts),
            "h2": F.xxhash64(F.lit(2), *parts),
        }
    )


def maximal_conversations(turns: DataFrame, segment: int = SEGMENT) -> DataFrame:
    """The conv_id of every conversation that no other one repeats and continues.

    Of conversations with the same turns the smallest conv_id stays. Repeated rows count once and rows
    with a null conv_id are ignored.
    The hash of a beginning is the XOR of its turns' hashes. It is summed in two levels, within
    segments and over segments, so no task needs all turns of a very long conversation.
    """
    hashes = _keyed(turns, segment).select("conv_id", "segment", "turn", "h1", "h2").distinct()
    by_turn = hashes.groupBy("conv_id", "segment", "turn").agg(*[F.bit_xor(h).alias(h) for h in ("h1", "h2")])
    steps = saved(by_turn, "turn-hashes")
    totals = steps.groupBy("conv_id", "segment").agg(*[F.bit_xor(h).alias(f"s{h}") for h in ("h1", "h2")])
    earlier = Window.partitionBy("conv_id").orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)
    before = totals.select(
        "conv_id", "segment", *[F.coalesce(F.bit_xor(f"s{h}").over(earlier), F.lit(0)).alias(f"b{h}") for h in ("h1", "h2")]
    )
    running = Window.partitionBy("conv_id", "segment").orderBy("turn")
    last = steps.groupBy("conv_id").agg(
        F.max("turn").alias("last"), *[F.bit_xor(h).alias(h) for h in ("h1", "h2")]
    )
    beginnings = (
        steps.select("conv_id", "segment", "turn", *[F.bit_xor(h).over(running).alias(h) for h in ("h1", "h2")])
        .join(before, ["conv_id", "segment"])
        .join(last.select("conv_id", "last"), "conv_id")
        .where(F.col("turn") < F.col("last"))
        .select(*[F.col(h).bitwiseXOR(F.col(f"b{h}")).alias(h) for h in ("h1", "h2")])
        .distinct()
    )
    whole = last.groupBy("h1", "h2").agg(F.min("conv_id").alias("conv_id"))
    return whole.join(beginnings, ["h1", "h2"], "left_anti").select("conv_id")


def render_chats(turns: DataFrame, segment: int = SEGMENT) -> DataFrame:
    """Render maximal conversations: conv_id, segment, n_turns, text.

    Turns are in order of their number, then role and text. A conversation is one row unless its turn numbers
    span several segments, whose texts then follow each other. Markers inside a turn's text are broken up, so that a
    text cannot pretend to be another turn.
    """
    chosen = maximal_conversations(turns, segment)
    text = F.col("text")
    for marker in (START, END):
        text = F.replace(text, F.lit(marker), F.lit(marker.replace("<|", "< |")))
    lines = _keyed(turns, segment).join(chosen, "conv_id", "left_semi").withColumn("text", text)
    ordered = F.array_sort(F.collect_set(F.struct("turn", "role", "text")))
    rendered = F.transform(
        ordered, lambda t: F.concat(F.lit(START), t["role"], F.lit("\n"), t["text"], F.lit(END + "\n"))
    )
    return lines.groupBy("conv_id", "segment").agg(
        F.size(ordered).alias("n_turns"), F.array_join(rendered, "").alias("text")
    )


def rendered_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """Training transcripts of all logged conversations."""
    return render_chats(table(spark, folder, "conversations"))
