"""Repair the structure of conversations with the cheapest edits.

A well-formed conversation may open with a system turn and then alternates
user and assistant turns, ending with the assistant. Damaged ones miss turns,
repeat them, or have wrong roles. Each turn is kept, given another role or
deleted, and empty turns are inserted, so that the whole costs least; among
equally cheap repairs the one whose edit letters sort first is taken.

This is a shortest path over a few states (Viterbi), found from the end: the
costs still to come, one number for each state, are carried back over the
turns. A conversation may hold a large share of all turns, so it is cut into
chunks that are worked on side by side:

1. Every chunk starts from a guessed cost vector.
2. Chunks whose successor ended with another vector than they started from run
   again, until no vector differs by more than a constant added to all its
   costs. Constants don't change which edit is cheapest, and guesses are soon
   forgotten, so one or two passes are usual. Each pass settles at least one
   more chunk of a conversation.
3. The edits are read off from the front, chunk by chunk in the same way,
   starting from a guessed state.

Chunks hold one letter for each turn. Texts are not moved for any of this.
Turns that have to go in any case (blank or repeated ones) take no part.
"""

from __future__ import annotations

from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql import Window

from basketmine.session import discard, written

#: Turns in one chunk.
CHUNK = 1 << 16
KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
#: Added for a turn that stays though its text breaks off.
TRUNCATED = 3
WHITE_SPACE = " \t\n\x0b\x0c\r"

#: States: nothing yet, after the system turn, after a user turn, after an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The role that a turn must have after each state, and the state it leads to.
NEXT = {START: ("u", USER), SYSTEM: ("u", USER), USER: ("a", ASSISTANT), ASSISTANT: ("u", USER)}
ROLES = {"u": "user", "a": "assistant"}
#: The costs at the end: complete conversations need nothing, others the turns that are missing.
END = (0, 2 * COSTS[INSERT], COSTS[INSERT], 0)
#: Sorts after all turns.
LAST = (1 << 63) - 1


def _options(costs: tuple[int, ...], turn: str, state: int) -> list[tuple[str, int, int]]:
    """The edits that use up ``turn`` (its role's letter, upper case if truncated): letter, cost from here on, next state."""
    role, target = NEXT[state]
    extra = TRUNCATED if turn.isupper() else 0
    found = [(DELETE, COSTS[DELETE] + costs[state], state), (REROLE, COSTS[REROLE] + extra + costs[target], target)]
    if turn.lower() == role:
        found.append((KEEP, extra + costs[target], target))
    elif turn.lower() == "s" and state == START:
        found.append((KEEP, extra + costs[SYSTEM], SYSTEM))
    return found


def _before(costs: tuple[int, ...], turn: str) -> list[int]:
    """The costs from before ``turn`` on, given those from after it."""
    now = [min(cost for _, cost, _ in _options(costs, turn, state)) for state in range(4)]
    for _ in range(3):
        now = [min(cost, COSTS[INSERT] + now[NEXT[state][1]]) for state, cost in enumerate(now)]
    return now


@lru_cache(maxsize=None)
def step_back(costs: tuple[int, ...], turn: str) -> tuple[int, ...]:
    """Like :func:`_before`, less what all states have in common: few vectors are left then, so they are looked up."""
    now = _before(costs, turn)
    return tuple(cost - min(now) for cost in now)


@lru_cache(maxsize=None)
def edits_at(costs: tuple[int, ...], turn: str, state: int) -> tuple[str, int]:
    """The edits up to and with that of ``turn``, each with the letter of the role it leaves, and the state after them."""
    now, done = _before(costs, turn), ""
    while True:
        role, target = NEXT[state]
        options = [(edit, to) for edit, cost, to in _options(costs, turn, state) if cost == now[state]]
        if COSTS[INSERT] + now[target] == now[state]:
            options.append((INSERT, target))
        edit, to = min(options)
        done += edit + ("-" if edit == DELETE else role if to != SYSTEM else "s")
        state = to
        if edit != INSERT:
            return done, state


def carry_back(turns: str, costs: tuple[int, ...]) -> tuple[int, ...]:
    for turn in reversed(turns):
        costs = step_back(costs, turn)
    return costs


def trace(turns: str, costs: tuple[int, ...], state: int, last: bool) -> tuple[list[str], int]:
    """The edits of every turn of a chunk, those after the end (if it is the ``last``), and the state it ends in."""
    after = [costs]
    for turn in reversed(turns[1:]):
        after.append(step_back(after[-1], turn))
    edits = []
    for turn in turns:
        done, state = edits_at(after.pop(), turn, state)
        edits.append(done)
    closing = ""
    while last and END[state]:
        role, state = NEXT[state]
        closing += INSERT + role
    return [*edits, closing], state


@F.pandas_udf(T.ArrayType(T.IntegerType()))
def _carried(turns: pd.Series, costs: pd.Series) -> pd.Series:
    return pd.Series([carry_back(t, tuple(map(int, c))) for t, c in zip(turns, costs)])


@F.pandas_udf(T.IntegerType())
def _state_after(turns: pd.Series, costs: pd.Series, state: pd.Series) -> pd.Series:
    return pd.Series([trace(t, tuple(map(int, c)), int(s), False)[1] for t, c, s in zip(turns, costs, state)])


@F.pandas_udf(T.ArrayType(T.StringType()))
def _edits(turns: pd.Series, costs: pd.Series, state: pd.Series, last: pd.Series) -> pd.Series:
    return pd.Series([trace(t, tuple(map(int, c)), int(s), bool(x))[0] for t, c, s, x in zip(turns, costs, state, last)])


def _settle(chunks: DataFrame, neighbour: str, edge, guess, run) -> DataFrame:
    """Give each chunk the value ``given`` that its neighbour's ``result`` hands it, by passes over those that had another.

    ``edge`` is what chunks without a neighbour get, ``guess`` what others start from, ``run`` computes the result.
    """
    first = F.when(F.col(neighbour).isNull(), edge).otherwise(guess)
    state = written(chunks.withColumn("given", first).withColumn("result", run(F.col("given"))), "repair-pass")
    while True:
        handed = state.select("conversation", F.col("chunk").alias(neighbour), F.col("result").alias("handed"))
        due = state.join(handed, ["conversation", neighbour], "left").withColumn("handed", F.coalesce("handed", "given"))
        if due.where("handed <> given").isEmpty():
            return state.drop("result")
        result = F.when(F.col("handed") == F.col("given"), F.col("result")).otherwise(run(F.col("handed")))
        done = written(due.withColumn("result", result).withColumn("given", F.col("handed")).select(*state.columns), "repair-pass")
        discard(state)
        state = done


def _boundaries(chunks: DataFrame) -> DataFrame:
    """For chunks of conversations cut in several: the costs after each, the state before it, and whether it is the last."""
    order = Window.partitionBy("conversation").orderBy("chunk")
    places = chunks.select("conversation", "chunk", F.lead("chunk").over(order).alias("after"), F.lag("chunk").over(order).alias("before"))
    cut = written(places.where("after IS NOT NULL OR before IS NOT NULL").join(
        chunks.select("conversation", "chunk", "turns"), ["conversation", "chunk"]), "cut-conversations")
    end = F.array(*map(F.lit, END))
    back = _settle(cut, "after", end, end, lambda given: _carried("turns", given)).withColumnRenamed("given", "costs")
    done = _settle(back, "before", F.lit(START), F.lit(ASSISTANT), lambda given: _state_after("turns", "costs", given))
    return done.select("conversation", "chunk", "costs", F.col("given").alias("state"), F.col("after").isNull().alias("last"))


def repair(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text",
           chunk: int = CHUNK) -> DataFrame:
    """Every turn with its ``fault`` and ``edit``, and the inserted turns.

    Returns ``conversation``, ``at`` and ``place`` (the order of the repaired
    conversation), ``turn``, ``old_role``, ``fault`` (``blank``, ``duplicate``,
    ``truncated`` or null), ``edit`` (``K`` kept, ``R`` given another role,
    ``D`` deleted, ``I`` inserted), ``cost``, and the ``role`` and ``text`` that
    the turn ends up with (of deleted ones: had). Inserted turns have neither ``turn`` nor
    ``old_role``.

    Turns are taken by number, null first; turns of one number by role and text,
    so repeated rows follow one another, and all but the first are duplicates.
    Null roles and texts count as empty: a null or empty text is blank, a null
    or unknown role fits nowhere. Roles are told apart by their first letter.
    Rows with a null conversation form one. An empty table gives an empty
    result. Columns other than the four named are left out.
    """
    rows = turns.select(F.col(conversation).alias("conversation"), F.col(turn).cast("bigint").alias("turn"),
                        F.coalesce(F.col(role), F.lit("")).alias("role"), F.coalesce(F.col(text), F.lit("")).alias("text"),
                        # Parts equal rows, however many there are.
                        F.monotonically_increasing_id().alias("row"))
    order = [F.col(c).asc_nulls_first() for c in ("conversation", "turn", "role", "text", "row")]
    rows = written(rows.repartitionByRange(*order).sortWithinPartitions(*order).drop("row")
                   .withColumn("at", F.monotonically_increasing_id()), "turns")

    said = F.rtrim("text", F.lit(WHITE_SPACE))
    ending = F.substring(said, -1, 1)
    slim = rows.select("conversation", "at", F.substring("role", 1, 1).alias("letter"), ending.alias("ending"),
                       F.sha2(F.concat_ws("\0", "role", "text"), 256).alias("content"))
    first = slim.groupBy("conversation", "content").agg(F.min("at").alias("at")).select("at", F.lit(True).alias("first"))
    fault = F.when(F.col("ending") == "", "blank").when(F.col("first").isNull(), "duplicate").when(
        ~F.col("ending").isin(".", "!", "?"), "truncated")
    faults = written(slim.join(first, "at", "left").select("conversation", "at", "letter", fault.alias("fault")), "faults")

    letter = F.when(F.col("letter").isin("s", "u", "a"), F.col("letter")).otherwise("x")
    letter = F.when(F.col("fault") == "truncated", F.upper(letter)).otherwise(letter)
    optional = faults.where("fault IS NULL OR fault = 'truncated'")
    chunks = written(optional.groupBy("conversation", F.floor(F.col("at") / chunk).alias("chunk")).agg(
        F.array_sort(F.collect_list(F.struct("at", letter.alias("letter")))).alias("t")).select(
        "conversation", "chunk", F.col("t.at").alias("ats"), F.array_join("t.letter", "").alias("turns")), "chunks")
    known = chunks.join(_boundaries(chunks), ["conversation", "chunk"], "left")
    edits = _edits("turns", F.coalesce("costs", F.array(*map(F.lit, END))), F.coalesce("state", F.lit(START)),
                   F.coalesce("last", F.lit(True)))
    spot = F.explode(F.arrays_zip(F.concat("ats", F.array(F.lit(LAST))).alias("at"), edits.alias("edits"))).alias("e")
    pairs = F.posexplode(F.regexp_extract_all("edits", F.lit("(..)"), F.lit(1))).alias("place", "pair")
    done = written(known.select("conversation", spot).select("conversation", "e.*").select("conversation", "at", pairs).select(
        "conversation", "at", "place", F.substring("pair", 1, 1).alias("edit"), F.substring("pair", 2, 1).alias("to")), "edits")

    names = F.create_map(*(F.lit(x) for pair in ROLES.items() for x in pair))
    own = faults.select("at", "fault").join(done.where(F.col("edit") != INSERT).drop("conversation"), "at", "left")
    cost = F.create_map(*(F.lit(x) for pair in COSTS.items() for x in pair))
    edit = F.coalesce("edit", F.lit(DELETE))
    late = F.when((F.col("fault") == "truncated") & (edit != DELETE), TRUNCATED).otherwise(0)
    old = rows.join(own, "at").select(
        "conversation", "at", F.coalesce("place", F.lit(0)).alias("place"), "turn", F.col("role").alias("old_role"), "fault", edit.alias("edit"),
        (cost[edit] + late).alias("cost"), F.when(edit == REROLE, names[F.col("to")]).otherwise(F.col("role")).alias("role"), "text")
    none = F.lit(None)
    new = done.where(F.col("edit") == INSERT).select(
        "conversation", "at", "place", none.cast("bigint").alias("turn"), none.cast("string").alias("old_role"),
        none.cast("string").alias("fault"), "edit", F.lit(COSTS[INSERT]).alias("cost"), names[F.col("to")].alias("role"), F.lit("").alias("text"))
    return old.union(new)
