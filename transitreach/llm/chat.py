"""Chat training examples from every participant's point of view.

A dialogue teaches one example per participant: that speaker becomes the assistant, whose turns are trained
on, and all others become named users.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Turn numbers that one example spans; a longer dialogue continues in further parts.
PART_TURNS = 64
#: Turn numbers before a further part that it repeats as context.
CONTEXT_TURNS = 16
#: The speaker whose turns are instructions: never an assistant, never trained on.
SYSTEM = "system"


def rotate_perspectives(turns: DataFrame) -> DataFrame:
    """Render dialogues `(conv_id, turn, role, text)` once per participant and part.

    Returns `(conv_id, part, perspective, messages, text, trained_spans)`. `messages` holds
    `(role, name, content, trained)` in turn order, `text` the rendered dialogue, and `trained_spans` the start and end
    characters of the assistant's contents in it. Part k has the turns from k * PART_TURNS on, so the size of an example is
    bounded however long a dialogue is. Every further part begins with the first system turn of the dialogue and the
    CONTEXT_TURNS turn numbers before the part, none of them trained on again. Exact repeats of a turn count once; turns that share a number are ordered by speaker and text.
    A null text is empty, a null role is the speaker `unknown`, and a null turn comes first. A part in which only the
    system speaks gives no example.
    """
    part = F.coalesce(F.floor(F.col("turn") / PART_TURNS), F.lit(0))
    speaker = F.coalesce("role", F.lit("unknown"))

    def said(carried: bool):
        return F.struct(
            F.col("turn"), speaker.alias("speaker"), F.coalesce("text", F.lit("")).alias("content"), F.lit(carried).alias("carried")
        )

    spoken = turns.select("conv_id", part.alias("part"), said(False).alias("said"))
    before = turns.where(F.pmod("turn", F.lit(PART_TURNS)) >= PART_TURNS - CONTEXT_TURNS).select(
        "conv_id", (part + 1).alias("part"), said(True).alias("said")
    )
    opening = (
        turns.groupBy("conv_id")
        .agg(F.min(F.when(speaker == SYSTEM, F.struct(part.alias("part"), said(True).alias("said")))).alias("first"), F.collect_set(part).alias("parts"))
        .select("conv_id", F.explode(F.filter("parts", lambda k: k > F.col("first.part"))).alias("part"), "first.said")
    )
    parts = (
        spoken.union(before)
        .union(opening)
        .distinct()
        .groupBy("conv_id", "part")
        .agg(F.sort_array(F.collect_list("said")).alias("said"))
    )
    own_turns = F.filter("said", lambda turn: ~turn["carried"])
    speakers = F.array_sort(F.array_remove(F.array_distinct(own_turns["speaker"]), SYSTEM))

    def message(said):
        own = said["speaker"] == F.col("perspective")
        role = F.when(own, "assistant").when(said["speaker"] == SYSTEM, SYSTEM).otherwise("user")
        head = F.concat(F.lit("<"), role, F.when(role == "user", F.concat(F.lit(" "), said["speaker"])).otherwise(""), F.lit(">\n"))
        return F.struct(
            role.alias("role"),
            said["speaker"].alias("name"),
            said["content"].alias("content"),
            (own & ~said["carried"]).alias("trained"),
            head.alias("head"),
        )

    def advance(state, said):
        start = state["at"] + F.char_length(said["head"])
        end = start + F.char_length(said["content"])
        span = F.when(said["trained"], F.array(F.struct(start.alias("start"), end.alias("end")))).otherwise(F.array().cast(SPANS))
        return F.struct((end + 1).alias("at"), F.concat(state["spans"], span).alias("spans"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("spans"))
    return (
        parts.select("conv_id", "part", "said", F.explode(speakers).alias("perspective"))
        .withColumn("rendered", F.transform("said", message))
        .select(
            "conv_id",
            "part",
            "perspective",
            F.transform("rendered", lambda m: m.dropFields("head")).alias("messages"),
            F.array_join(F.transform("rendered", lambda m: F.concat(m["head"], m["content"], F.lit("\n"))), "").alias("text"),
            F.aggregate("rendered", start, advance)["spans"].alias("trained_spans"),
        )
    )


SPANS = "array<struct<start:int,end:int>>"
