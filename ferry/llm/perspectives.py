"""Turn a conversation of several speakers into one training example for each of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Turn numbers that one part of an example covers; a longer conversation has several parts.
BLOCK = 256


def _segment(turn: Column, speaker: Column, system: str) -> Column:
    mine = turn["speaker"] == speaker
    role = (F.when(mine, F.lit("assistant")).when(turn["speaker"] == system, F.lit("system"))
            .otherwise(F.concat(F.lit("user name="), turn["speaker"])))
    return F.struct(
        F.concat(F.lit("<|start|>"), role, F.lit("\n")).alias("head"),
        F.concat(turn["text"], F.lit("<|end|>\n")).alias("body"), mine.alias("train"))


def _starts(blocks: DataFrame, system: str) -> DataFrame:
    """For every block, all speakers of the conversation and where the block starts in their dialogue.

    A dialogue is as long as one without an assistant but for the role names of the speaker's turns.
    """
    as_user = F.transform("said", lambda t: _segment(t, F.lit(None).cast("string"), system))
    length = F.aggregate(as_user, F.lit(0).cast("bigint"), lambda n, s: n + F.length(s["head"]) + F.length(s["body"]))
    earlier = Window.partitionBy("conversation", "speaker").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    sizes = blocks.select("conversation", "block", length.alias("length"))
    own = (blocks.select("conversation", "block", F.explode(F.transform("said", lambda t: t["speaker"])).alias("speaker"))
           .filter(F.col("speaker") != system).groupBy("conversation", "block", "speaker").agg(F.count("*").alias("own")))
    shorter = F.length(F.concat(F.lit("user name="), "speaker")) - len("assistant")
    return (sizes.join(own.select("conversation", "speaker").distinct(), "conversation")
            .join(own, ["conversation", "block", "speaker"], "left")
            .withColumn("size", F.col("length") - shorter * F.coalesce("own", F.lit(0)))
            .withColumn("start", F.coalesce(F.sum("size").over(earlier), F.lit(0)))
            .groupBy("conversation", "block").agg(F.collect_list(F.struct("speaker", "start")).alias("speakers")))


def _spans(segments: Column, start: Column) -> Column:
    """Character ranges of the trained bodies in the dialogue, from the segments' lengths."""
    empty = F.struct(start.alias("at"), F.expr("cast(array() as array<struct<start:bigint,end:bigint>>)").alias("spans"))

    def add(so_far: Column, s: Column) -> Column:
        start = so_far["at"] + F.length(s["head"])
        end = start + F.length(s["body"])
        span = F.array(F.struct(start.alias("start"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(s["train"], F.concat(so_far["spans"], span)).otherwise(so_far["spans"]).alias("spans"))

    return F.aggregate(segments, empty, add, lambda x: x["spans"])


def rotate_perspectives(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", speaker: str = "role",
                        text: str = "text", system: str = "system") -> DataFrame:
    """The whole dialogue once for each speaker, with that speaker as assistant.

    Columns: conversation, block, speaker, start, text, train (character ranges, end exclusive, of
    what the assistant says with its end mark), turns and trained_turns. The others appear as users
    with their names; the ``system`` speaker keeps its role and gets no example. Turns come in the
    order of turn, speaker and text.

    A block holds 256 turn numbers, so that a conversation of any length is spread over tasks. Every
    speaker has all blocks, also those without a turn of theirs; their texts in the order of block
    make up the dialogue. ``start`` and ``train`` count characters from the dialogue's beginning.

    Null speakers are called "unknown", null texts are empty, null turn numbers come first in block
    0, and rows without a conversation form one. Repeated rows count once. Marks that occur inside
    a text are broken up with a space. Other columns are ignored.
    """
    said = F.struct(F.col(turn).alias("turn"), F.coalesce(F.col(speaker), F.lit("unknown")).alias("speaker"),
                    F.replace(F.coalesce(F.col(text), F.lit("")), F.lit("<|"), F.lit("< |")).alias("text"))
    blocks = (turns.select(F.struct(F.col(conversation).alias("id")).alias("conversation"), said.alias("said"),
                           F.coalesce(F.expr(f"`{turn}` div {BLOCK}"), F.lit(0)).alias("block"))
              .groupBy("conversation", "block").agg(F.array_sort(F.collect_set("said")).alias("said")))
    return (blocks.join(_starts(blocks, system), ["conversation", "block"]).select("*", F.explode("speakers").alias("as"))
            .select("conversation", "block", "as.speaker", "as.start",
                    F.transform("said", lambda t: _segment(t, F.col("as.speaker"), system)).alias("segments"))
            .select(F.col("conversation.id").alias(conversation), "block", "speaker", "start",
                    F.array_join(F.transform("segments", lambda s: F.concat(s["head"], s["body"])), "").alias("text"),
                    _spans(F.col("segments"), F.col("start")).alias("train"), F.size("segments").alias("turns"),
                    F.size(F.filter("segments", lambda s: s["train"])).alias("trained_turns")))
