"""Chat transcripts with a legal order of roles.

A model's chat format allows a system turn first and then user and assistant
turns in alternation. Transcripts break that rule in many ways, and there are
several ways to mend each: join neighbouring turns, relabel a turn, or insert an
empty one. A dynamic program over the automaton of legal turns finds the
cheapest combination for the whole conversation. A long one is cut into parts:
each part's least costs from every state to every other are enough to choose the
states at its borders, and then it is repaired by itself.
"""

from __future__ import annotations

from functools import lru_cache, reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnstile.functions.numbering import number_rows, prefix_sums
from turnstile.llm.tables import join_listed, materialised

MERGE, RELABEL, INSERT = 1, 3, 2  # costs of one repair
RELABEL_UNKNOWN = 1  # a role outside the format has to be relabelled anyhow
NEVER = 1 << 60  # cost of what no repair achieves

ROLES = {"s": "system", "u": "user", "a": "assistant"}
HEADER = "<|{}|>\n"
END = "<|end|>\n"
PART_TURNS = 512  # so many turns of a conversation are repaired and rendered together

# Legal successors; "" is the start. An assistant's turn without a user's before
# it gets an empty one.
NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}
NEEDS_USER = ("", "s")


def _step(state: str, label: str) -> tuple[int, str] | None:
    """Cost and kind (new, merged, after an inserted turn) of placing ``label`` after ``state``."""
    if label in NEXT[state]:
        return 0, "n"
    if label == state:
        return MERGE, "m"
    if label == "a" and state in NEEDS_USER:
        return INSERT, "i"
    return None


def _forward(roles: str, begin: str) -> tuple[dict[str, int], list[dict[str, tuple[str, str]]]]:
    """Least cost of ending in each state after ``begin``, and for each turn and state where it came from and how."""
    best: dict[str, int] = {begin: 0}
    back: list[dict[str, tuple[str, str]]] = []
    for role in roles:
        reached: dict[str, int] = {}
        came: dict[str, tuple[str, str]] = {}
        for label in "sua":
            relabel = 0 if label == role else RELABEL_UNKNOWN if role == "x" and label != "s" else RELABEL
            for state, cost in best.items():
                if (step := _step(state, label)) and cost + relabel + step[0] < reached.get(label, NEVER):
                    reached[label] = cost + relabel + step[0]
                    came[label] = (state, step[1])
        best = reached
        back.append(came)
    return best, back


@lru_cache(100_000)
def repair_roles(roles: str, begin: str = "", end: str | None = None) -> str:
    """Two characters for each turn of ``roles`` (s, u, a, or x for others): its new role and how it is placed.

    The turns follow one in state ``begin``, and the last gets the role ``end`` if that is given.
    """
    best, back = _forward(roles, begin)
    out, state = [], end or min(best, key=best.get)
    for came in reversed(back):
        before, how = came[state]
        out.append(state + how)
        state = before
    return "".join(reversed(out))


def _repair(roles: pd.Series, begin: pd.Series, end: pd.Series) -> pd.Series:
    return pd.Series([repair_roles(r, b, e or None) for r, b, e in zip(roles, begin, end)], dtype=object)


def _costs(roles: pd.Series) -> pd.Series:
    """For each text of roles the least cost from every state (rows) to every state (columns)."""
    found = []
    for text in roles:
        ends = [_forward(text, begin)[0] for begin in NEXT]
        found.append([best.get(end, NEVER) for best in ends for end in NEXT])
    return pd.Series(found, dtype=object)


def _combined(costs: pd.Series) -> pd.Series:
    """One table of costs for each row's tables taken in turn."""
    then = lambda one, two: np.minimum((one[:, :, None] + two[None]).min(axis=1), NEVER)
    return pd.Series([reduce(then, held.reshape(-1, len(NEXT), len(NEXT))).ravel() for held in costs], dtype=object)


def _cheapest_ends(costs: pd.Series, begin: pd.Series, end: pd.Series) -> pd.Series:
    """The state after each of a row's tables on the cheapest way from ``begin`` to ``end`` (any, if empty)."""
    states, found = list(NEXT), []
    for held, first, last in zip(costs, begin, end):
        best = np.where(np.array(states) == first, 0, NEVER)
        back = []
        for table in held.reshape(-1, len(states), len(states)):
            total = best[:, None] + table
            back.append(total.argmin(axis=0))
            best = np.minimum(total.min(axis=0), NEVER)
        state, out = states.index(last) if last else int(best.argmin()), []
        for came in reversed(back):
            out.append(states[state])
            state = came[state]
        found.append("".join(reversed(out)))
    return pd.Series(found, dtype=object)


def _borders(tables: DataFrame, most: int) -> DataFrame:
    """The states in which each part (``conv``, ``at``, ``costs``) begins and ends, at the least cost of the whole.

    ``most`` is the largest number of parts. So many tables as a part has turns
    are combined to one, again and again until each conversation has one group;
    then the choice goes back down. No row grows with the conversation.
    """
    groups = tables.groupBy("conv", F.floor(F.col("at") / PART_TURNS).alias("group")).agg(
        F.sort_array(F.collect_list(F.struct("at", "costs"))).alias("held")
    )
    groups = groups.select("conv", "group", F.flatten("held.costs").alias("held"))
    if most <= PART_TURNS:
        placed = groups.withColumns({"begin": F.lit(""), "end": F.lit("")})
    else:
        combined = F.pandas_udf(_combined, "array<bigint>")
        groups = materialised(groups.withColumn("costs", combined("held")), "chat")
        outer = _borders(groups.select("conv", F.col("group").alias("at"), "costs"), -(-most // PART_TURNS))
        outer = outer.withColumnsRenamed({"conv": "outer_conv", "at": "outer_at"})
        placed = groups.join(outer, F.col("conv").eqNullSafe(F.col("outer_conv")) & (F.col("group") == F.col("outer_at")))
    ends = F.pandas_udf(_cheapest_ends, "string")("held", "begin", "end")
    placed = placed.select("conv", "group", "begin", ends.alias("ends"))
    every = F.explode(F.sequence(F.lit(0), F.length("ends") - 1)).alias("i")
    return placed.select("*", every).select(
        "conv",
        (F.col("group") * PART_TURNS + F.col("i")).alias("at"),
        F.when(F.col("i") == 0, F.col("begin")).otherwise(F.substring("ends", F.col("i"), F.lit(1))).alias("begin"),
        F.substring("ends", F.col("i") + 1, F.lit(1)).alias("end"),
    )


def _in_parts(rows: DataFrame) -> DataFrame:
    """Add each turn's ``part`` of its conversation and the number ``of`` parts, none above ``PART_TURNS`` turns."""
    sizes = materialised(rows.groupBy("conv").agg(F.count("*").alias("size")).where(F.col("size") > PART_TURNS), "chat")
    if sizes.isEmpty():
        return rows.withColumns({"part": F.lit(0).cast("long"), "of": F.lit(1).cast("long")})
    long = materialised(
        prefix_sums(sizes, ["conv"], F.col("size"), "start").select(
            F.col("conv").alias("long_conv"), "start", F.ceil(F.col("size") / PART_TURNS).alias("of")
        ),
        "chat",
    )
    same = F.col("conv").eqNullSafe(F.col("long_conv"))
    short = join_listed(rows, long, same, "left_anti").withColumns(
        {"part": F.lit(0).cast("long"), "of": F.lit(1).cast("long")}
    )
    # Texts may be long, so their beginning and a digest stand for them; equal turns may go to any part.
    order = ["conv", "turn", "role", F.substring("text", 1, 64), F.xxhash64("text"), "tie"]
    tied = join_listed(rows, long, same).withColumn("tie", F.xxhash64(F.monotonically_increasing_id()))
    cut = number_rows(tied, order, "number").withColumn(
        "part", F.floor((F.col("number") - F.col("start")) / PART_TURNS)
    )
    return short.unionByName(cut.select(*short.columns))


def _role_code(role: Column) -> Column:
    role = F.lower(F.trim(role))
    found = F.lit("x")
    for code, name in ROLES.items():
        found = F.when(role == name, code).otherwise(found)
    return found


def format_chats(
    turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> DataFrame:
    """Every conversation rendered with repaired roles, at the least total cost.

    Returns ``id_col``, ``part``, ``text`` and the numbers of ``turns`` read and of
    ``merged``, ``relabelled`` and ``inserted`` ones. A conversation is one part,
    unless it has more than ``PART_TURNS`` turns; the texts of its parts in order
    are then the conversation. No more than a part is ever gathered in one row.

    Turns go by number, then role and text; repeated rows are turns of their own
    and merge like others. Where a part ends between turns of one number and role
    whose texts begin alike, a digest orders these. Null and unknown roles are
    relabelled, null texts are empty, turns without a number come first. Rows
    without an id form one conversation. An empty table gives an empty result.
    Other columns are not read.
    """
    rows = turns.select(
        F.col(id_col).alias("conv"),
        F.col(turn_col).alias("turn"),
        _role_code(F.col(role_col)).alias("role"),
        F.coalesce(F.col(text_col), F.lit("")).alias("text"),
    )
    parts = materialised(
        _in_parts(rows)
        .groupBy("conv", "part", "of")
        .agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("said"))
        .withColumn("roles", F.array_join("said.role", "")),
        "chat",
    )
    placed = parts.where(F.col("of") == 1).withColumns({"begin": F.lit(""), "end": F.lit("")})
    most = parts.agg(F.max("of")).first()[0] or 1
    if most > 1:
        several = parts.where(F.col("of") > 1)
        costs = F.pandas_udf(_costs, "array<bigint>")("roles").alias("costs")
        borders = materialised(_borders(several.select("conv", F.col("part").alias("at"), costs), most), "chat")
        borders = borders.withColumnRenamed("conv", "border_conv")
        same = F.col("conv").eqNullSafe(F.col("border_conv")) & (F.col("part") == F.col("at"))
        placed = placed.unionByName(join_listed(several, borders, same).select(*placed.columns))
    planned = placed.select(
        "*",
        F.pandas_udf(_repair, "string")("roles", "begin", "end").alias("plan"),
        (F.col("part") == 0).alias("first"),
        (F.col("part") == F.col("of") - 1).alias("last"),
    )
    header = F.create_map(*[F.lit(x) for code, name in ROLES.items() for x in (code, HEADER.format(name))])

    def piece(said: Column, i: Column) -> Column:
        """What a turn adds to the text: the end of the turn before, its own header, and its words."""
        label, how = F.substring("plan", 2 * i + 1, 1), F.substring("plan", 2 * i + 2, 1)
        opened = F.concat(
            F.when(F.col("first") & (i == 0), "").otherwise(END),
            F.when(how == "i", HEADER.format("user") + END).otherwise(""),
            header[label],
        )
        return F.concat(F.when(how == "m", "\n").otherwise(opened), said["text"])

    steps = F.sequence(F.lit(0), F.size("said") - 1)
    how_many = lambda test: F.size(F.filter(steps, test)).cast("long")
    return planned.select(
        F.col("conv").alias(id_col),
        "part",
        F.concat(F.array_join(F.transform("said", piece), ""), F.when(F.col("last"), END).otherwise("")).alias("text"),
        F.size("said").cast("long").alias("turns"),
        how_many(lambda i: F.substring("plan", 2 * i + 2, 1) == "m").alias("merged"),
        how_many(lambda i: F.substring("plan", 2 * i + 1, 1) != F.substring("roles", i + 1, 1)).alias("relabelled"),
        how_many(lambda i: F.substring("plan", 2 * i + 2, 1) == "i").alias("inserted"),
    )
