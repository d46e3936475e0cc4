"""Training dialogues seen from every speaker's side."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"


def rotate_perspectives(turns: DataFrame, conv: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text", part_turns: int = 256) -> DataFrame:
    """For every speaker of a conversation, the dialogue with that speaker as the assistant.

    The others speak as users with their names; the role ``system`` is an
    instruction and no speaker. Returns ``conv_id``, ``speaker``, ``part``,
    ``n_turns``, ``dialogue`` and ``trained``: the spans (``start`` from 0 and
    ``length``, in characters) that are the speaker's own words and end marks.
    A loss mask covers all else. Turn marks that a text or name holds itself get
    a space inside, so that it can't forge a turn.

    Turns run by number, then role and text. A conversation is rendered in
    parts of at most ``part_turns`` turns, so that one with very many turns
    never has to fit into one task; nearly all have part 0 only. Null texts are
    empty; a null role is the speaker ``unknown``; null numbers come first; rows
    without a conversation id form one conversation. Repeated rows are repeated
    turns. A conversation without speakers has no rows.
    """
    rows = turns.select(
        F.col(conv).alias("conv_id"),
        F.col(turn).alias("turn"),
        _plain(F.coalesce(role, F.lit("unknown"))).alias("role"),
        _plain(F.coalesce(text, F.lit(""))).alias("text"),
    )
    numbered = _numbered(rows, part_turns)
    speakers = rows.where("role <> 'system'").select("conv_id", F.col("role").alias("speaker")).distinct()
    of = numbered.join(speakers, numbered["conv_id"].eqNullSafe(speakers["conv_id"])).drop(speakers["conv_id"])
    own = F.col("role") == F.col("speaker")
    head = F.when(own, F.lit("assistant")).when(F.col("role") == "system", F.lit("system")).otherwise(F.concat(F.lit("user name="), "role"))
    said = of.select(
        "conv_id", "speaker", "part", "place", own.alias("own"), F.concat(F.lit(START), head, F.lit("\n")).alias("head"), F.concat("text", F.lit(END)).alias("body")
    )
    whole = said.groupBy("conv_id", "speaker", "part").agg(F.sort_array(F.collect_list(F.struct("place", "own", "head", "body"))).alias("t"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans"))

    def step(seen, t):
        begin = seen["at"] + F.length(t["head"])
        span = F.array(F.struct(begin.alias("start"), F.length(t["body"]).alias("length")))
        spans = F.when(t["own"], F.concat(seen["spans"], span)).otherwise(seen["spans"])
        return F.struct((begin + F.length(t["body"])).alias("at"), spans.alias("spans"))

    return whole.select(
        "conv_id",
        "speaker",
        "part",
        F.size("t").alias("n_turns"),
        F.array_join(F.transform("t", lambda t: F.concat(t["head"], t["body"])), "").alias("dialogue"),
        F.aggregate("t", start, step, lambda s: s["spans"]).alias("trained"),
    )


def _plain(text: Column) -> Column:
    """A text in which turn marks are broken by a space, so that it can't start or end a turn."""
    return F.regexp_replace(text, r"<\|(im_start|im_end)\|>", "<|$1 |>")


def _numbered(rows: DataFrame, part_turns: int) -> DataFrame:
    """Turns with ``part`` and ``place``: their rank in the conversation, split into parts.

    Ranks are taken within blocks of turn numbers and raised by the sizes of
    the blocks before, so a conversation with a large share of all rows is
    ranked by many tasks.
    """
    blocked = rows.withColumn("block", F.floor(F.coalesce(F.col("turn"), F.lit(-1)) / part_turns))
    sizes = blocked.groupBy("conv_id", "block").agg(F.count("*").alias("n"))
    before = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    base = sizes.select(F.col("conv_id").alias("c"), F.col("block").alias("b"), (F.sum("n").over(before) - F.col("n")).alias("base"))
    rank = F.row_number().over(Window.partitionBy("conv_id", "block").orderBy("turn", "role", "text"))
    ranked = blocked.withColumn("rank", rank).join(base, F.col("conv_id").eqNullSafe(F.col("c")) & (F.col("block") == F.col("b")))
    place = F.col("rank") + F.col("base") - 1
    return ranked.select("conv_id", "role", "text", F.floor(place / part_turns).cast("int").alias("part"), place.alias("place"))
