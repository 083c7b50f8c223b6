"""Placing documents on shards by descending a weighted tree of regions, racks and shards.

Every shard draws an exponential waiting time from the hash of the document's id and the shard's
name, divided by the shard's weight. An inner node's draw is the earliest one below it, which follows
the exponential law of the node's summed weight. A document goes to the region with the earliest
draw, there to the rack with the earliest, and there to the shard. Each level is therefore chosen in
proportion to its weight, and adding, removing or reweighing a shard moves documents only to or from it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitalpanel.sources.staging import stage

ROWS_PER_SLOT_BLOCK = 100_000


@dataclass(frozen=True)
class Shard:
    number: int
    region: int
    rack: int
    weight: float = 1.0


def even_tree(shards: int, per_rack: int = 5, racks: int = 4) -> list[Shard]:
    """Equal shards, filled rack by rack and region by region, so a further shard changes no other's place."""
    return [Shard(i, i // (per_rack * racks), i // per_rack % racks) for i in range(shards)]


def _earliest(nodes: list[Column]) -> Column:
    return F.array_min(F.array(*nodes))


def shard_of(key: Column, tree: list[Shard]) -> Column:
    """The shard number for a key (a null key counts as a key of its own)."""
    if not tree or any(shard.weight <= 0 for shard in tree):
        raise ValueError("a tree needs shards, all of positive weight")
    name = F.coalesce(key.cast("string"), F.lit("null"))

    def leaf(shard: Shard) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(name, F.lit(shard.number)), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
        return F.struct((-F.log(uniform) / F.lit(float(shard.weight))).alias("draw"), F.lit(shard.number).alias("shard"))

    def descend(members: list[Shard], levels: list[str]) -> Column:
        if not levels:
            return _earliest([leaf(shard) for shard in members])
        groups: dict[int, list[Shard]] = {}
        for shard in members:
            groups.setdefault(getattr(shard, levels[0]), []).append(shard)
        return _earliest([descend(group, levels[1:]) for group in groups.values()])

    return descend(tree, ["region", "rack"])["shard"]


def assign_shards(docs: DataFrame, tree: list[Shard], grown: list[Shard] | None = None, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """One row per document: id, ``size`` (UTF-8 bytes and 16), ``text_crc32``, ``shard``, ``slot`` and ``grown_shard``.

    ``slot`` numbers a shard's documents from 0 without gaps, in an order that the id decides.
    ``grown_shard`` is the shard under the tree ``grown``, null without one. A null text has no bytes;
    rows that repeat an id land on the same shard, in different slots; an empty table gives no rows.
    """
    key = F.col(id_col)
    content = F.coalesce(F.col(text_col), F.lit(""))
    placed = stage(docs.select(
        key.alias("doc_id"),
        (F.octet_length(content).cast("long") + 16).alias("size"),
        F.crc32(content).alias("text_crc32"),
        shard_of(key, tree).alias("shard"),
        (shard_of(key, grown) if grown else F.lit(None).cast("int")).alias("grown_shard"),
    ), "shards")
    return number_slots(placed, max(1, placed.count() // ROWS_PER_SLOT_BLOCK))


def number_slots(placed: DataFrame, blocks: int) -> DataFrame:
    """Add ``slot``, numbering each shard in blocks of ids so that no task holds a whole shard."""
    blocked = placed.withColumn("block", F.pmod(F.xxhash64("doc_id"), F.lit(blocks)))
    before = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (blocked.groupBy("shard", "block").count()
               .select("shard", "block", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset")))
    within = Window.partitionBy("shard", "block").orderBy("doc_id", "size", "text_crc32")
    return (blocked.withColumn("place", F.row_number().over(within))
            .join(offsets, ["shard", "block"])
            .select("doc_id", "size", "text_crc32", "shard",
                    (F.col("offset") + F.col("place") - 1).alias("slot"), "grown_shard"))
