"""Preference data: one prompt with a chosen and a rejected completion.

The two conversations of a pair begin with the same turns.  That common
beginning is rendered once, as the prompt; what follows is rendered for each
side, and marked turn by turn as to whether a model learns from it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Turn numbers that one row covers.
PIECE = 256


def render(role: Column, text: Column) -> Column:
    """A turn as text, between markers that name its role."""
    return F.concat(F.lit("<|"), F.coalesce(role, F.lit("unknown")), F.lit("|>\n"), F.coalesce(text, F.lit("")), F.lit("\n<|end|>\n"))


def format_pairs(chosen: DataFrame, rejected: DataFrame, piece: int = PIECE) -> DataFrame:
    """Format pairs of conversations as a prompt and two masked completions.

    Both sides have ``pair_id``, ``turn``, ``role`` and ``text``; other columns are
    ignored.  The prompt is the longest common beginning: all turns before the
    first at which the sides differ in role or text.  Returns pair_id, piece,
    prompt (string), and chosen and rejected, the completions as lists of text
    and trained.  That is true for the assistant's turns; the loss of all others is masked.

    A pair is one row, piece 0.  A conversation with turn numbers from ``piece`` on goes on in
    further rows, so that a very long one is never gathered whole: its prompt and
    completions are those of its rows by piece, end to end.  Rows without a turn
    come after all others, in a last row whose piece is null.  Equal rows count once.
    Turns of one number are ordered by role and text, nulls first.  A pair found on one
    side only has no prompt.  Rows without a pair_id belong to no pair and are left out.
    """
    # Turns without a number sort last.
    said = F.struct(F.col("turn").isNull().alias("unplaced"), F.col("turn").cast("long").alias("turn"), "role", "text")
    sides = [side.where("pair_id is not null").select("pair_id", F.floor(F.col("turn") / piece).alias("piece"), said.alias("said")) for side in (chosen, rejected)]
    both = sides[0].withColumn("liked", F.lit(True)).unionByName(sides[1].withColumn("liked", F.lit(False)))
    pieces = both.groupBy("pair_id", "piece").agg(
        F.array_sort(F.collect_set(F.when(F.col("liked"), F.col("said")))).alias("chosen"),
        F.array_sort(F.collect_set(F.when(~F.col("liked"), F.col("said")))).alias("rejected"),
    )
    place = lambda t: F.struct(t["unplaced"].alias("unplaced"), t["turn"].alias("turn"))
    differ = F.array_union(F.array_except("chosen", "rejected"), F.array_except("rejected", "chosen"))
    split = pieces.select(F.col("pair_id").alias("pair"), F.array_min(F.transform(differ, place)).alias("split")).groupBy("pair").agg(F.min("split").alias("split"))

    common = lambda t: F.col("split").isNull() | (place(t) < F.col("split"))
    masked = lambda t: F.struct(render(t["role"], t["text"]).alias("text"), F.coalesce(t["role"] == "assistant", F.lit(False)).alias("trained"))
    completion = lambda side: F.transform(F.filter(side, lambda t: ~common(t)), masked).alias(side)
    prompt = F.array_join(F.transform(F.filter("chosen", common), lambda t: render(t["role"], t["text"])), "")
    return pieces.join(split, F.col("pair_id") == F.col("pair")).select("pair_id", "piece", prompt.alias("prompt"), completion("chosen"), completion("rejected"))
