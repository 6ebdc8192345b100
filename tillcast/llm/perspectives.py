"""Chat training examples from every participant's point of view.

Each speaker in turn becomes the assistant; everyone else is a named user, and
only the speaker's own words count for the loss.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Turn numbers that one rendered part covers. Longer dialogues have several parts,
#: each of which opens with the system turns of the first.
PART_TURNS = 256


def _rendered(turns: Column, speaker: Column) -> Column:
    """Head, words and end of each turn, and whether the words are trained."""

    def turn(t: Column) -> Column:
        name = F.coalesce(t["role"], F.lit("unknown"))
        own = name == speaker
        # markers inside a name or text would end the turn early, and so would a line break in a name
        plain = lambda c: F.replace(c, F.lit("<|im_"), F.lit("<| im_"))
        role = F.when(own, "assistant").when(name == "system", "system").otherwise(F.concat(F.lit("user name="), F.replace(plain(name), F.lit("\n"), F.lit(" "))))
        words = plain(F.coalesce(t["text"], F.lit("")))
        return F.struct(F.concat(F.lit("<|im_start|>"), role, F.lit("\n")).alias("head"),
                        F.concat(words, F.lit("<|im_end|>\n")).alias("words"),
                        (own & (F.length(words) > 0)).alias("trained"))

    return F.transform(turns, turn)


def _mask(rendered: Column) -> Column:
    """Character spans [start, end) of the trained words and their end marks."""
    none = F.array().cast("array<struct<start:int,end:int>>")

    def add(done: Column, turn: Column) -> Column:
        start = done["at"] + F.length(turn["head"])
        end = start + F.length(turn["words"])
        span = F.array(F.struct(start.alias("start"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(turn["trained"], F.concat(done["spans"], span)).otherwise(done["spans"]).alias("spans"))

    return F.aggregate(rendered, F.struct(F.lit(0).alias("at"), none.alias("spans")), add, lambda done: done["spans"])


def rotate_perspectives(conversations: DataFrame) -> DataFrame:
    """One row per conversation, participant and part: ``conv_id``,
    ``speaker``, ``part``, ``n_turns``, ``text`` and ``mask``.

    Everyone but ``system`` takes part; a null role speaks as ``unknown``.
    Turns go by number, then role and text, null first; repeated rows count
    once and a null text is an empty turn, which is never trained. Rows
    without conv_id belong to no dialogue, and a dialogue of system turns alone
    has no perspective.
    """
    turns = conversations.select("conv_id", "turn", "role", "text").where("conv_id is not null").distinct()
    speakers = (turns.select("conv_id", F.coalesce("role", F.lit("unknown")).alias("speaker"))
                .where("speaker <> 'system'").distinct())
    parts = (turns.groupBy("conv_id", F.coalesce(F.floor(F.col("turn") / PART_TURNS), F.lit(0)).alias("part"))
             .agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns")))
    system = parts.where("part = 0").select("conv_id", F.filter("turns", lambda t: t["role"] == "system").alias("system"))
    opened = F.when(F.col("part") > 0, F.concat(F.coalesce("system", F.slice("turns", 1, 0)), "turns")).otherwise(F.col("turns"))
    return (parts.join(system, "conv_id", "left").withColumn("turns", opened).join(speakers, "conv_id")
            .withColumn("rendered", _rendered(F.col("turns"), F.col("speaker")))
            .select("conv_id", "speaker", "part", F.size("turns").alias("n_turns"),
                    F.array_join(F.transform("rendered", lambda t: F.concat(t["head"], t["words"])), "").alias("text"),
                    _mask(F.col("rendered")).alias("mask")))
