"""Formatting preference pairs: one shared prompt and two masked completions.

A pair holds a chosen and a rejected conversation. The turns both begin with
become the prompt, rendered once; what follows becomes the two completions.
Each completion comes with the spans a model is trained on: the assistant's
words and the mark that ends its turn. Roles, other turns and the prompt are
masked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A turn is written as START role newline text END newline.
START, END = "<|im_start|>", "<|im_end|>"
TURNS = "array<struct<role:string,text:string>>"


def gather_turns(df: DataFrame, *, conversation: str, turn: str, role: str, text: str) -> DataFrame:
    """(conversation, turns) with the turns in order.

    Rows repeated in all four columns count once; different rows of one turn
    number follow each other by role and text. Turns without a conversation
    belong to none and are left out. Null roles and texts become empty.
    """
    row = F.struct(F.col(turn).alias("turn"), F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"))
    turns = F.transform(F.array_sort(F.collect_set(row)), lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    return df.where(F.col(conversation).isNotNull()).groupBy(conversation).agg(turns.alias("turns"))


def rendered(turn: Column) -> Column:
    """A turn in the chat format. The format's marks inside a text are broken up, so they can't end a turn."""
    plain = turn["text"]
    for mark in (START, END):
        plain = F.replace(plain, F.lit(mark), F.lit(mark.replace("|", " | ")))
    return F.concat(F.lit(START), turn["role"], F.lit("\n"), plain, F.lit(END), F.lit("\n"))


def trained_spans(turns: Column, trained_role: str) -> Column:
    """(start, end) in code points of what the trained role says in the joined rendering of ``turns``."""
    def add(state: Column, turn: Column) -> Column:
        end = state["at"] + F.length(rendered(turn))
        span = F.struct((state["at"] + len(START) + F.length(turn["role"]) + 1).alias("start"), (end - 1).alias("end"))
        return F.struct(end.alias("at"), F.when(turn["role"] == trained_role, F.concat(state["spans"], F.array(span)))
                        .otherwise(state["spans"]).alias("spans"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))
    return F.aggregate(turns, start, add, lambda state: state["spans"])


def format_preferences(pairs: DataFrame, *, chosen: str, rejected: str, trained_role: str = "assistant") -> DataFrame:
    """Replace the two columns of turns by ``prompt``, ``prompt_turns``, two completions and their spans.

    The new columns are prompt, prompt_turns, chosen_text, chosen_spans,
    rejected_text and rejected_spans. Null conversations count as empty. If one
    conversation begins with all of the other, the shorter one's completion is
    empty; if both are equal, both are, and the pair prefers nothing.
    """
    new = ("prompt", "prompt_turns", "chosen_text", "chosen_spans", "rejected_text", "rejected_spans")
    kept = [c for c in pairs.columns if c not in (chosen, rejected, *new)]
    both = pairs.select(*kept, *(F.coalesce(F.col(c).cast(TURNS), F.array().cast(TURNS)).alias(n)
                                 for c, n in ((chosen, "_chosen"), (rejected, "_rejected"))))
    # Zipping fills the shorter conversation up with nulls, so the first difference ends the common prefix.
    equal = F.transform(F.arrays_zip("_chosen", "_rejected"), lambda t: t["_chosen"].eqNullSafe(t["_rejected"]))
    first_difference = F.array_position(equal, False)
    both = both.withColumn("prompt_turns", F.when(first_difference == 0, F.size("_chosen"))
                           .otherwise(first_difference - 1).cast("int"))
    text = lambda turns: F.array_join(F.transform(turns, rendered), "")
    rest = lambda c: F.slice(c, F.col("prompt_turns") + 1, F.size(c))
    return both.select(
        *kept, text(F.slice("_chosen", F.lit(1), F.col("prompt_turns"))).alias("prompt"), "prompt_turns",
        text(rest("_chosen")).alias("chosen_text"), trained_spans(rest("_chosen"), trained_role).alias("chosen_spans"),
        text(rest("_rejected")).alias("rejected_text"), trained_spans(rest("_rejected"), trained_role).alias("rejected_spans"))
