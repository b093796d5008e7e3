"""Chat transcripts rendered for training, once from the perspective of every participant.

In a dialogue of several speakers any of them can be the one whose lines a model should learn. For
each speaker the dialogue is rendered with that speaker as ``assistant`` and everybody else as a named
``user``; the spans to learn are the lines of the assistant. Instructions of the ``system`` stay what
they are in every rendering.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SYSTEM = "system"
OPEN, CLOSE = "<|start|>", "<|end|>"


def _unmarked(text: Column) -> Column:
    return F.replace(text, F.lit("<|"), F.lit("< |"))


def rotate_perspectives(turns: DataFrame, conversation_col: str = "conv_id", turn_col: str = "turn",
                        speaker_col: str = "role", text_col: str = "text", turns_per_part: int | None = None) -> DataFrame:
    """``conversation, perspective, part, n_turns, text, learn`` for every speaker of every conversation.

    ``text`` is the rendered dialogue and ``learn`` lists the ``start`` and ``end`` (code points, end
    exclusive) of what the model should produce. A conversation is rendered whole, as part 0, unless
    ``turns_per_part`` bounds the rows by cutting it after so many turn numbers.

    Turns are ordered by number, ties by speaker and text; turns without a number come last, in the part
    -1. A turn that is repeated exactly counts once. A NULL text is an empty line, a NULL speaker an
    unnamed user without a rendering of their own, and rows without a conversation are left out.
    Markers that occur inside a text or name are broken up so that they can't end a line, and a name stays
    on one line.
    """
    turn = F.col(turn_col)
    lines = turns.where(F.col(conversation_col).isNotNull()).select(
        F.col(conversation_col).alias("conversation"), turn.alias("turn"), F.col(speaker_col).alias("speaker"),
        F.coalesce(F.col(text_col), F.lit("")).alias("line"),
        F.when(turn.isNull(), -1).otherwise(F.floor(turn / turns_per_part) if turns_per_part else 0).cast("long").alias("part"))
    speakers = (lines.where(F.col("speaker").isNotNull() & (F.col("speaker") != SYSTEM))
                .select("conversation", F.col("speaker").alias("perspective")).distinct())
    own = F.coalesce(F.col("speaker") == F.col("perspective"), F.lit(False))
    name = (F.when(own, "assistant").when(F.col("speaker") == SYSTEM, SYSTEM)
            .when(F.col("speaker").isNull(), "user").otherwise(F.concat(F.lit("user "), F.regexp_replace(_unmarked(F.col("speaker")), r"\R", " "))))
    rendered = lines.join(speakers, "conversation").select(
        "conversation", "perspective", "part",
        F.struct(F.col("turn").isNull().alias("unnumbered"), "turn", "speaker",
                 F.concat(F.lit(OPEN), name, F.lit("\n")).alias("head"),
                 F.concat(_unmarked(F.col("line")), F.lit(CLOSE)).alias("body"),
                 own.alias("own")).alias("said"))
    once = rendered.groupBy("conversation", "perspective", "part").agg(F.sort_array(F.collect_set("said")).alias("said"))
    keys = ["conversation", "perspective", "part"]
    placed = once.select(*keys, F.size("said").alias("n_turns"), F.posexplode("said").alias("at", "said"))
    before = Window.partitionBy(*keys).orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    length = F.length("said.head") + F.length("said.body") + 1
    start = F.coalesce(F.sum(length).over(before), F.lit(0)) + F.length("said.head")
    pieces = placed.select(*keys, "n_turns", F.struct(
        "at", F.concat("said.head", "said.body", F.lit("\n")).alias("piece"), F.col("said.own").alias("own"),
        start.cast("int").alias("start"), (start + F.length("said.body")).cast("int").alias("end")).alias("p"))
    return (pieces.groupBy(*keys, "n_turns").agg(F.sort_array(F.collect_list("p")).alias("p"))
            .select(*keys, "n_turns", F.array_join("p.piece", "").alias("text"),
                    F.transform(F.filter("p", lambda p: p["own"]),
                                lambda p: F.struct(p["start"].alias("start"), p["end"].alias("end"))).alias("learn")))
