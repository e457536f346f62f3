"""Format preference pairs: one prompt and two completions with loss masks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TRAINED_ROLE = "assistant"


def _header(turn: Column) -> Column:
    return F.concat(F.lit("<|"), F.coalesce(turn["role"], F.lit("")), F.lit("|>\n"))


def _body(turn: Column) -> Column:
    return F.concat(F.coalesce(turn["text"], F.lit("")), F.lit("<|end|>\n"))


def _segments(turns: Column) -> Column:
    """Pieces of the completion's text in order, each marked whether the loss counts it: only what the assistant says."""
    return F.flatten(F.transform(turns, lambda turn: F.array(
        F.struct(_header(turn).alias("text"), F.lit(False).alias("trained")),
        F.struct(_body(turn).alias("text"),
                 F.coalesce(turn["role"] == TRAINED_ROLE, F.lit(False)).alias("trained")))))


def format_preferences(pairs: DataFrame, chosen_column: str = "chosen", rejected_column: str = "rejected") -> DataFrame:
    """Replace two conversations by their common prompt and what differs.

    Both columns hold arrays of ``struct<role, text>`` in the order of the
    turns.  The longest run of leading turns that are equal in role and text
    becomes ``prompt``, written out once.  The remaining turns of either side
    become ``chosen_completion`` and ``rejected_completion``, arrays of
    ``struct<text, trained>`` whose texts joined give the completion.

    Equal conversations leave two empty completions.  A null conversation
    counts as one without turns, a null role or text as empty.  All other
    columns are kept, except those named like a result.
    """
    results = ["prompt", "shared_turns", "chosen_completion", "rejected_completion"]
    turns = "array<struct<role:string,text:string>>"
    chosen, rejected = (F.coalesce(F.transform(F.col(c), lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))),
                                   F.array().cast(turns)) for c in (chosen_column, rejected_column))
    kept = [c for c in pairs.columns if c not in (chosen_column, rejected_column, *results)]
    sides = pairs.select(F.struct(F.lit(0), *kept).alias("other"), chosen.alias("chosen"), rejected.alias("rejected"))
    equal = F.zip_with(F.slice("chosen", F.lit(1), F.least(F.size("chosen"), F.size("rejected"))),
                       F.slice("rejected", F.lit(1), F.least(F.size("chosen"), F.size("rejected"))),
                       lambda a, b: a.eqNullSafe(b))
    different = F.array_position(equal, F.lit(False))
    split = sides.withColumn("shared", F.when(different > 0, different - 1).otherwise(F.size(equal)).cast("int"))
    rest = lambda c: F.slice(c, F.col("shared") + 1, F.size(c))
    prompt = F.array_join(F.transform(F.slice("chosen", F.lit(1), F.col("shared")),
                                      lambda turn: F.concat(_header(turn), _body(turn))), "")
    return split.select(*[F.col("other")[c].alias(c) for c in kept], prompt.alias("prompt"),
                        F.col("shared").alias("shared_turns"), _segments(rest("chosen")).alias("chosen_completion"),
                        _segments(rest("rejected")).alias("rejected_completion"))
