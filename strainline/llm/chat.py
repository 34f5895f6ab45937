"""Chat formatting: each dialogue once from the view of every one of its speakers.

In a speaker's view their own turns are the assistant's, the only ones to train
on; all others are users who carry their names, and system turns stay as they
are.  A dialogue of two people gives two training examples, one of five gives
five.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strainline.workspace import staged

#: Characters in one example, more than models read at once; a longer dialogue continues in further examples.
PART_CHARS = 4_000_000
SYSTEM = "system"
UNNAMED = "unknown"
START, END = "<|im_start|>", "<|im_end|>\n"
#: What a turn counts besides its text, so that many empty turns fill a part too.
TURN_CHARS = 50


def perspectives(
    turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", speaker: str = "role", text: str = "text"
) -> DataFrame:
    """Rows (conv_id, part, speaker, text, mask), one per speaker of each dialogue.

    ``mask`` covers ``text`` from start to end with runs of ``chars`` code
    points and says for each whether to ``train`` on it; the end mark of a
    trained turn is trained too.

    A dialogue is one part, 0, whatever its turn numbers.  Only one of more than
    PART_CHARS characters continues in further parts, so that it is spread over
    tasks: see :func:`long_parts`.  Turns of equal number are ordered by speaker
    and text, and repeated turns are kept.  Marks of turns that stand in a text
    are written without their bars, so that no text can open or end a turn.  A null text is empty and a null
    speaker is called ``unknown``.  A turn without a number or a dialogue id is
    a part of its own, as nothing tells where it belongs; its ``part`` is null.
    Dialogues with only system turns have no speaker and give no row.
    """
    placed = F.col(conversation).isNotNull() & F.col(turn).isNotNull()
    rows = turns.select(
        F.col(conversation).alias("conv_id"),
        F.when(~placed, F.xxhash64(turn, speaker, text)).alias("_lone"),
        F.struct(
            F.col(turn).alias("turn"),
            F.coalesce(F.col(speaker), F.lit(UNNAMED)).alias("speaker"),
            plain(F.coalesce(F.col(text), F.lit(""))).alias("text"),
        ).alias("_turn"),
    )
    sizes = rows.filter("_lone is null").groupBy("conv_id").agg(F.sum(turn_chars()).alias("chars"))
    long = staged(sizes.filter(F.col("chars") > PART_CHARS).select(F.col("conv_id").alias("_long")), "long-dialogues")
    in_long = F.col("_lone").isNull() & (F.col("conv_id") == F.col("_long"))
    parts = (
        rows.join(long, in_long, "left_anti")
        .groupBy("conv_id", "_lone")
        .agg(F.sort_array(F.collect_list("_turn")).alias("_turns"))
        .select(
            "conv_id",
            F.when(F.col("_lone").isNull(), F.lit(0)).cast("long").alias("part"),
            "_turns",
            F.array_distinct("_turns.speaker").alias("_speakers"),
        )
    )
    if not long.isEmpty():
        parts = parts.unionByName(long_parts(rows.join(long, in_long, "left_semi").select("conv_id", "_turn")))
    views = parts.select("conv_id", "part", "_turns", F.explode(F.array_remove("_speakers", SYSTEM)).alias("speaker"))
    own = lambda t: t["speaker"] == F.col("speaker")
    return views.select(
        "conv_id",
        "part",
        "speaker",
        F.array_join(
            F.transform("_turns", lambda t: F.concat(header(t["speaker"], own(t)), t["text"], F.lit(END))), ""
        ).alias("text"),
        F.flatten(
            F.transform(
                "_turns",
                lambda t: F.array(
                    run(F.length(header(t["speaker"], own(t))), F.lit(False)),
                    run(F.length(t["text"]) + len(END), own(t)),
                ),
            )
        ).alias("mask"),
    )


def turn_chars() -> Column:
    return F.length("_turn.text") + F.lit(TURN_CHARS).cast("long")


def long_parts(turns: DataFrame) -> DataFrame:
    """Rows (conv_id, part, _turns, _speakers) of dialogues, cut between turns after every PART_CHARS characters.

    Each part has all speakers of its dialogue, also those silent in it, and
    opens with the system turns of earlier parts, equal ones once.  Part numbers
    rise, and skip some after a turn that is longer than a part.

    The turns are sorted across tasks.  A turn's place is then the characters
    before it in its task, and those that earlier tasks hold of its dialogue.
    """
    ordered = (
        turns.repartitionByRange("conv_id", "_turn.turn", "_turn.speaker", F.substring("_turn.text", 1, 50))
        .sortWithinPartitions("conv_id", "_turn")
        .withColumn("_row", F.monotonically_increasing_id())
    )
    ordered = staged(ordered, "long-dialogue-turns").withColumn("_task", F.shiftright("_row", 33))
    before = lambda window: window.rowsBetween(Window.unboundedPreceding, -1)
    total = lambda chars, window: F.coalesce(F.sum(chars).over(before(window)), F.lit(0))
    tasks = ordered.groupBy("conv_id", "_task").agg(F.sum(turn_chars()).alias("_chars"))
    tasks = tasks.select("conv_id", "_task", total("_chars", Window.partitionBy("conv_id").orderBy("_task")).alias("_earlier"))
    within = total(turn_chars(), Window.partitionBy("conv_id", "_task").orderBy("_row"))
    placed = ordered.withColumn("_within", within).join(tasks, ["conv_id", "_task"])
    placed = placed.withColumn("part", F.floor((F.col("_earlier") + F.col("_within")) / PART_CHARS))

    system = placed.filter(F.col("_turn.speaker") == SYSTEM).groupBy("conv_id", "_turn.text")
    system = system.agg(F.min(F.struct("_row", "part", "_turn")).alias("_first")).groupBy("conv_id")
    system = system.agg(F.sort_array(F.collect_list("_first")).alias("_system"))
    speakers = ordered.groupBy("conv_id").agg(F.collect_set("_turn.speaker").alias("_speakers"))
    shared = staged(speakers.join(system, "conv_id", "left"), "long-dialogue-speakers")

    parts = placed.groupBy("conv_id", "part").agg(F.sort_array(F.collect_list("_turn")).alias("_turns"))
    earlier = F.filter("_system", lambda first: first["part"] < F.col("part"))
    opening = F.coalesce(F.transform(earlier, lambda first: first["_turn"]), F.array())
    return parts.join(shared, "conv_id").select("conv_id", "part", F.concat(opening, "_turns").alias("_turns"), "_speakers")


def plain(text: Column) -> Column:
    """A text in which the marks that open and end turns have lost their meaning."""
    return F.regexp_replace(text, r"<\|(im_start|im_end)\|>", "<$1>")


def header(name: Column, own: Column) -> Column:
    """The opening of a turn; characters that would end the name early become underscores."""
    named = F.concat(F.lit("user name="), F.regexp_replace(name, r"[\s<>|]", "_"))
    role = F.when(name == SYSTEM, SYSTEM).when(own, "assistant").otherwise(named)
    return F.concat(F.lit(START), role, F.lit("\n"))


def run(chars: Column, train: Column) -> Column:
    return F.struct(chars.alias("chars"), train.alias("train"))
