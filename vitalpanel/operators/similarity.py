"""Join of texts that differ by a few edits, without comparing all pairs.

Cut a text into ``edits`` + 1 pieces: ``edits`` insertions, deletions or replacements leave at least one piece whole, and
move it by at most as many places. So each text on the right is filed under its pieces, each on the left looks
up its own substrings of the right lengths and places, and only texts that share one are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _piece_start(length: Column, piece: Column, pieces: int) -> Column:
    """Where one of ``pieces`` nearly equal pieces of a text begins, from 0."""
    return F.floor(length * piece / F.lit(pieces)).cast("int")


def similar_pairs(left: DataFrame, right: DataFrame, group: str, left_id: str, right_id: str, text: str,
                  edits: int = 2) -> DataFrame:
    """Pairs ``left_id``, ``right_id`` and their ``distance``, at most ``edits``, within equal ``group``; each pair once.

    Null groups and null texts have no partner. Ids identify their rows and have different names.
    """
    pieces = edits + 1
    numbers = F.explode(F.sequence(F.lit(0), F.lit(edits)))
    length, piece = F.col("length"), F.col("piece")
    start = _piece_start(length, piece, pieces)
    width = _piece_start(length, piece + 1, pieces) - start
    filed = (right.where(F.col(text).isNotNull()).select(group, right_id, F.col(text).alias("right_text"), F.length(text).alias("length"))
             .select("*", numbers.alias("piece"))
             .select(group, right_id, "right_text", "length", "piece", F.substring("right_text", start + 1, width).alias("part")))
    own = F.length("left_text")
    looked_up = (
        left.where(F.col(text).isNotNull()).select(group, left_id, F.col(text).alias("left_text"))
        .select("*", F.explode(F.sequence(F.greatest(own - edits, F.lit(0)), own + edits)).alias("length"))
        .select("*", numbers.alias("piece"))
        .select("*", F.explode(F.sequence(F.lit(-edits), F.lit(edits))).alias("shift"))
        .where((start + F.col("shift") >= 0) & (start + F.col("shift") + width <= own))
        .select(group, left_id, "left_text", "length", "piece", F.substring("left_text", start + F.col("shift") + 1, width).alias("part"))
        .distinct())
    return (looked_up.join(filed, [group, "length", "piece", "part"])
            .select(left_id, right_id, "left_text", "right_text").distinct()
            .select(left_id, right_id, F.levenshtein("left_text", "right_text").alias("distance"))
            .where(F.col("distance") <= edits))
