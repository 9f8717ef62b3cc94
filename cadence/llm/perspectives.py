"""Multi-party dialogues rendered once per participant.

A dialogue with several speakers teaches a model to answer as any of them: for
each speaker the same turns are rendered with that speaker as the assistant and
everyone else as a named user, and only the assistant's words are to be learned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.llm.common import numbered, read

#: Markup around a turn: start, end of the heading, end of the turn.
OPEN, HEADED, CLOSE = "<|im_start|>", "\n", "<|im_end|>\n"


def rotate_perspectives(turns: DataFrame, max_turns: int = 256, system: str = "system") -> DataFrame:
    """``conv_id, speaker, part, turns, text, learned`` for every speaker of every dialogue.

    ``turns`` has the columns ``conv_id``, ``turn``, ``role`` (who speaks) and
    ``text``. ``learned`` lists the spans ``start, end`` of ``text``, in
    characters, that the assistant says, each with its end mark.

    Turns follow ``turn``, ties by role and text, missing numbers last. System
    turns are rendered as such and have no perspective of their own; a turn
    without a role is an unnamed user's, also without one. A null text is empty.
    A row that repeats another one in all four columns is the same turn. Rows
    without ``conv_id`` form one dialogue. Dialogues of more than ``max_turns``
    turns come in parts, numbered from 0, that continue each other.
    """
    turns = turns.select("conv_id", "turn", "role", "text").distinct()
    order = ["conv_id", F.col("turn").asc_nulls_last(), F.col("role").asc_nulls_last(), "text"]
    turns = numbered(turns, "place", *order)
    firsts = turns.groupBy("conv_id").agg(F.min("place").alias("first"))
    speakers = turns.where(F.col("role") != system).select("conv_id", F.col("role").alias("speaker")).distinct()
    heads = firsts.withColumnRenamed("conv_id", "c").join(
        speakers, F.col("c").eqNullSafe(F.col("conv_id"))
    ).select("c", "first", "speaker")

    own = F.coalesce(F.col("role") == F.col("speaker"), F.lit(False))
    heading = (
        F.when(own, "assistant")
        .when(F.col("role") == system, "system")
        .otherwise(F.concat(F.lit("user"), F.coalesce(F.concat(F.lit(" name="), "role"), F.lit(""))))
    )
    head = F.concat(F.lit(OPEN), heading, F.lit(HEADED))
    body = F.concat(F.coalesce("text", F.lit("")), F.lit(CLOSE))
    said = turns.join(heads, F.col("conv_id").eqNullSafe(F.col("c"))).select(
        "conv_id",
        "speaker",
        F.floor((F.col("place") - F.col("first")) / max_turns).alias("part"),
        F.struct(
            "place",
            F.concat(head, body).alias("text"),
            F.length(head).alias("head"),
            F.length(F.concat(head, body)).alias("size"),
            own.alias("own"),
        ).alias("said"),
    )
    parts = said.groupBy("conv_id", "speaker", "part").agg(F.array_sort(F.collect_list("said")).alias("said"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))

    def extend(done, turn):
        end = done["at"] + turn["size"]
        span = F.struct((done["at"] + turn["head"]).alias("start"), end.alias("end"))
        spans = F.when(turn["own"], F.concat(done["spans"], F.array(span))).otherwise(done["spans"])
        return F.struct(end.alias("at"), spans.alias("spans"))

    return parts.select(
        "conv_id",
        "speaker",
        "part",
        F.size("said").alias("turns"),
        F.array_join("said.text", "").alias("text"),
        F.aggregate("said", start, extend, lambda done: done["spans"]).alias("learned"),
    )


def conversation_perspectives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every conversation from the view of each of its speakers."""
    return rotate_perspectives(read(spark, tables_dir, "conversations"))
