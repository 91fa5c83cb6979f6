"""Formats chosen and rejected conversations for preference training.

Both conversations of a pair usually start alike. The longest common run of turns
is rendered once, as the prompt; what follows becomes two completions whose
segments say whether a model is trained on them. Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: What stands before a turn's role, between role and text, and after the text.
MARKS = ("<|im_start|>", "\n", "<|im_end|>\n")


def format_preferences(turns: DataFrame, pair: str = "pair_id", trained_role: str = "assistant",
                       marks: tuple[str, str, str] = MARKS) -> DataFrame:
    """One row per pair: the shared ``prompt``, its ``prompt_turns``, and the
    ``chosen`` and ``rejected`` completions as lists of (text, train) segments.

    ``turns`` has a row per turn: the pair, ``choice`` (``chosen`` or
    ``rejected``), ``turn``, ``role`` and ``text``. Turns are equal when role and
    text are. Only text and end mark of ``trained_role`` are trained on; headers
    and other roles are context. Null texts and roles are rendered as empty; rows
    of one turn number are ordered by role and text, repeated rows repeat the turn.
    A conversation that is missing has no turns, and equal conversations leave two
    empty completions. Rows with another ``choice`` and further columns are ignored.
    """
    before, between, after = marks
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))

    def side(choice: str) -> Column:
        own = F.array_sort(F.collect_list(F.when(F.col("choice") == choice, turn)))
        return F.transform(own, lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias(choice)

    def segments(choice: str) -> Column:
        rest = F.slice(choice, F.col("prompt_turns") + 1, F.size(choice))
        return F.flatten(F.transform(rest, lambda t: F.array(
            F.struct(F.concat(F.lit(before), t["role"], F.lit(between)).alias("text"), F.lit(False).alias("train")),
            F.struct(F.concat(t["text"], F.lit(after)).alias("text"), (t["role"] == trained_role).alias("train"))
        ))).alias(choice)

    pairs = turns.where(F.col("choice").isin("chosen", "rejected")).groupBy(pair).agg(side("chosen"), side("rejected"))
    same = F.zip_with("chosen", "rejected", lambda a, b: a.eqNullSafe(b))
    parting = F.array_position(same, F.lit(False))
    pairs = pairs.withColumn("prompt_turns", F.when(parting > 0, parting - 1).otherwise(F.size("chosen")).cast("int"))
    prompt = F.array_join(F.transform(F.slice("chosen", F.lit(1), F.col("prompt_turns")), lambda t: F.concat(
        F.lit(before), t["role"], F.lit(between), t["text"], F.lit(after))), "")
    return pairs.select(pair, "prompt_turns", prompt.alias("prompt"), segments("chosen"), segments("rejected"))
