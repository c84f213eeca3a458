"""Formatting pairs of conversations for preference training.

Of a chosen and a rejected conversation the longest common run of first turns
is the prompt and is written once; the turns that follow are written as two
completions.  Each completion comes with its mask: the character ranges that a
model is trained on, which are the assistant's words and the end marks after
them.

Defined results: two turns are equal when role and text are, NULLs being equal
to each other and written as empty; if the conversations are the same, or one
continues the other, a completion is empty and has no ranges; an empty table
gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
TRAINED_ROLE = "assistant"


def conversations_from_turns(
    turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> DataFrame:
    """One row per conversation: its id and ``turns``, an array of (role, text)."""
    ordered = F.sort_array(
        F.collect_list(F.struct(F.col(turn_col).alias("turn"), F.col(role_col).alias("role"), F.col(text_col).alias("text")))
    )
    return turns.groupBy(id_col).agg(ordered.alias("_turns")).select(
        id_col, F.transform("_turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns")
    )


def _head(turn: Column) -> Column:
    return F.concat(F.lit(TURN_START), F.coalesce(turn["role"], F.lit("")), F.lit("\n"))


def _body(turn: Column) -> Column:
    return F.concat(F.coalesce(turn["text"], F.lit("")), F.lit(TURN_END))


def _render(turns: Column) -> Column:
    return F.array_join(F.transform(turns, lambda t: F.concat(_head(t), _body(t), F.lit("\n"))), "")


def _trained_ranges(turns: Column) -> Column:
    """[start, end) of the assistant's text and end marks in the rendered turns."""
    nothing = F.array().cast("array<struct<start:int,end:int>>")

    def add(done: Column, turn: Column) -> Column:
        start = done["length"] + F.length(_head(turn))
        end = start + F.length(_body(turn))
        found = F.when(
            turn["role"] == TRAINED_ROLE, F.array(F.struct(start.alias("start"), end.alias("end")))
        ).otherwise(nothing)
        return F.struct((end + 1).alias("length"), F.concat(done["ranges"], found).alias("ranges"))

    start = F.struct(F.lit(0).alias("length"), nothing.alias("ranges"))
    return F.aggregate(turns, start, add, lambda done: done["ranges"])


def format_preferences(pairs: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """``pairs`` has an id and two arrays of (role, text), ``chosen`` and
    ``rejected``.  Returns id, prompt_turns, prompt, both completions and the
    trained ranges of each."""
    differs = F.transform(
        F.arrays_zip(F.col("chosen").alias("c"), F.col("rejected").alias("r")),
        lambda x: ~(x["c"]["role"].eqNullSafe(x["r"]["role"]) & x["c"]["text"].eqNullSafe(x["r"]["text"]))
        | x["c"].isNull()
        | x["r"].isNull(),
    )
    first = F.array_position(differs, True).cast("int")
    common = F.when(first > 0, first - 1).otherwise(F.size("chosen"))
    split = pairs.select(F.col(id_col), "chosen", "rejected", common.alias("prompt_turns"))
    rest = lambda side: F.slice(side, F.col("prompt_turns") + 1, F.greatest(F.size(side), F.lit(1)))
    return split.select(
        id_col,
        "prompt_turns",
        _render(F.slice("chosen", F.lit(1), F.col("prompt_turns"))).alias("prompt"),
        _render(rest("chosen")).alias("chosen"),
        _trained_ranges(rest("chosen")).alias("chosen_trained"),
        _render(rest("rejected")).alias("rejected"),
        _trained_ranges(rest("rejected")).alias("rejected_trained"),
    )
