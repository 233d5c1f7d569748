"""Training rows from pairs of a chosen and a rejected conversation.

The turns both conversations begin with become one prompt; what follows becomes
two completions, in pieces that say whether the loss counts them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Text around a turn.  The opening mark is broken up where a turn's own text holds it.
OPEN, CLOSE = "<|", "|>"
END = f"{OPEN}end{CLOSE}\n"
#: Only turns of this role are learned.
LEARNED_ROLE = "assistant"


def _header(turn: Column) -> Column:
    return F.concat(F.lit(OPEN), F.coalesce(turn.role, F.lit("unknown")), F.lit(f"{CLOSE}\n"))


def _body(turn: Column) -> Column:
    return F.concat(F.replace(F.coalesce(turn.text, F.lit("")), F.lit(OPEN), F.lit("< |")), F.lit(END))


def _pieces(turns: Column) -> Column:
    """A masked header and a body, learned if the role is, for each turn."""
    return F.flatten(F.transform(turns, lambda t: F.array(
        F.struct(_header(t).alias("text"), F.lit(False).alias("learned")),
        F.struct(_body(t).alias("text"),
                 F.coalesce(t.role == LEARNED_ROLE, F.lit(False)).alias("learned")))))


def preference_rows(chosen: DataFrame, rejected: DataFrame) -> DataFrame:
    """One row for each conversation id in either input (``conv_id, turn, role, text``).

    Returns ``conv_id, prompt, n_prompt_turns, chosen, rejected``; the last two are
    arrays of ``text, learned``.  Turns are ordered by number, those without one
    last, then by role and text; a turn delivered twice counts once.  Turns are
    common if role and text agree, nulls included.  Equal conversations leave
    empty completions, as does an id that only the other input has.  Rows without
    a conversation id are left out.  A conversation is one row, so it has to fit in
    memory; conversations of any number are spread over the tasks.
    """
    turn = F.struct(F.isnull("turn").alias("last"), "turn", "role", "text")

    def side(df: DataFrame, name: str) -> DataFrame:
        return df.where("conv_id is not null").select("conv_id", F.lit(name).alias("side"),
                                                      turn.alias("said"))

    def turns(name: str) -> Column:
        return F.array_sort(F.collect_set(F.when(F.col("side") == name, F.col("said")))).alias(name)

    both = (side(chosen, "chosen").unionByName(side(rejected, "rejected"))
            .groupBy("conv_id").agg(turns("chosen"), turns("rejected")))
    same = F.zip_with("chosen", "rejected", lambda a, b: a.isNotNull() & b.isNotNull()
                      & a.role.eqNullSafe(b.role) & a.text.eqNullSafe(b.text))
    first_other = F.array_position(same, F.lit(False)).cast("int")
    common = F.when(first_other == 0, F.size("chosen")).otherwise(first_other - 1)

    def rest(name: str) -> Column:
        return _pieces(F.slice(name, F.col("n_prompt_turns") + 1, F.size(name))).alias(name)

    prompt = F.array_join(F.transform(F.slice("chosen", F.lit(1), F.col("n_prompt_turns")),
                                      lambda t: F.concat(_header(t), _body(t))), "")
    return (both.withColumn("n_prompt_turns", common)
            .select("conv_id", prompt.alias("prompt"), "n_prompt_turns", rest("chosen"), rest("rejected")))
