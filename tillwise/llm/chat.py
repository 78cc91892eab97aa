"""Preference pairs as training text: one prompt and two masked completions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def gather_conversations(turns: DataFrame) -> DataFrame:
    """Conversations (conv_id, turns) from one row per turn (conv_id, turn, role, text).

    Turns are in order, ties by role and text, and repeated rows stay. Rows
    without conv_id belong to no conversation and are left out.
    """
    ordered = F.array_sort(F.collect_list(F.struct("turn", "role", "text")))
    return turns.where("conv_id is not null").groupBy("conv_id").agg(
        F.transform(ordered, lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns"))


def format_preferences(pairs: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """Render pairs of conversations (pair_id, chosen, rejected: arrays of role and text) for preference training.

    The longest common beginning of whole turns is the prompt, rendered once.
    What follows in either conversation is its completion: segments of text
    with ``trained`` set on what ``trained_role`` wrote, end marker included,
    so that a trainer can tokenise them one by one and mask the rest. One row
    per pair: pair_id, prompt, prompt_turns, chosen, rejected.

    Where one conversation begins with all of the other, or both are equal, a
    completion is empty. A null conversation or turn has no turns or is an
    empty user turn; a null text is empty. Other columns are ignored.
    """
    empty = F.array().cast("array<struct<role:string,text:string>>")
    clean = lambda c: F.transform(F.coalesce(c, empty), lambda t: F.struct(
        F.coalesce(t["role"], F.lit("user")).alias("role"), F.coalesce(t["text"], F.lit("")).alias("text")))
    head = lambda t: F.concat(F.lit("<|im_start|>"), t["role"], F.lit("\n"))
    body = lambda t: F.concat(t["text"], F.lit("<|im_end|>\n"))

    def completion(turns: str) -> Column:
        rest = F.slice(turns, F.col("prompt_turns") + 1, F.size(turns))
        return F.flatten(F.transform(rest, lambda t: F.array(
            F.struct(head(t).alias("text"), F.lit(False).alias("trained")),
            F.struct(body(t).alias("text"), (t["role"] == trained_role).alias("trained")))))

    same = F.transform(F.arrays_zip("chosen", "rejected"), lambda t: t["chosen"].eqNullSafe(t["rejected"]))
    differs = F.array_position(same, F.lit(False)).cast("int")
    return (
        pairs.select("pair_id", clean(F.col("chosen")).alias("chosen"), clean(F.col("rejected")).alias("rejected"))
        .withColumn("prompt_turns", F.when(differs == 0, F.size("chosen")).otherwise(differs - 1))
        .select("pair_id", F.array_join(F.transform(F.slice("chosen", F.lit(1), F.col("prompt_turns")),
                                                    lambda t: F.concat(head(t), body(t))), "").alias("prompt"),
                "prompt_turns", completion("chosen").alias("chosen"), completion("rejected").alias("rejected"))
    )
