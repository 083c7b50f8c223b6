"""Near-duplicate documents by SetSketch registers.

A document's shingles draw exponential values per register; the register keeps the smallest, truncated
to exponentially spaced levels. Registers of a union are the register-wise maxima of its parts, and two
sets agree on a register about as often as their similarity. Documents that agree on a whole band of
registers are compared with one of them, the one that agrees with most others anywhere, which for copies with
edits of their own is the text they were made from: similarity is estimated from all registers by maximum
likelihood and, unless clearly too low, verified on the full shingle sets.

Two linked documents of a band are then in one of two positions. Either both are near the band's first document;
clusters of near documents that fall into several groups are compared once more, the documents outside the largest
group against all, in blocks of bounded size. Or one of them is a stranger to the first document, having met it by
chance or through a passage that many share. Of two linked sets, each holds one of any fifth of the other's shingles,
so strangers look for partners by the rarest ones of both alone, which a shared passage never provides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitalpanel.llm.components import connected_components
from vitalpanel.llm.text import mix, shingle_set, utf8_texts
from vitalpanel.sources.staging import stage

REGISTERS, BAND = 128, 4
BASE, RATE, LEVELS = 1.001, 20.0, 65_534
BLOCK = 1_000
_SEEDS = mix(np.arange(2 * REGISTERS, dtype=np.uint64)).astype(np.uint32)
_FACTORS, _OFFSETS = _SEEDS[:REGISTERS] | np.uint32(1), _SEEDS[REGISTERS:]


def sketch(shingles: np.ndarray) -> np.ndarray:
    """SetSketch registers of a set of 64-bit hashes."""
    least = np.full(REGISTERS, 0xFFFFFFFF, np.uint32)
    folded = (shingles >> np.uint64(32)).astype(np.uint32)
    for start in range(0, len(folded), 2048):
        values = folded[start:start + 2048, None] * _FACTORS
        values += _OFFSETS
        np.minimum(least, values.min(axis=0), out=least)
    waits = -np.log1p(-(least + 0.5) / 2.0**32) / RATE
    return np.clip(np.floor(1 - np.log(waits) / np.log(BASE)) + LEVELS // 4, 0, LEVELS + 1).astype(np.uint16)


def estimate_similarity(left: np.ndarray, right: np.ndarray, left_size: np.ndarray, right_size: np.ndarray) -> np.ndarray:
    """Maximum-likelihood Jaccard similarity of pairs of sets from their registers and sizes."""
    above, below = (left > right).sum(1)[:, None], (left < right).sum(1)[:, None]
    share = (left_size / (left_size + right_size))[:, None]
    grid = np.linspace(0, 1, 101)[None, :] * np.minimum(share / (1 - share), (1 - share) / share)

    def exceeds(part: np.ndarray) -> np.ndarray:
        return np.clip(-np.log1p(-part * (BASE - 1) / BASE) / np.log(BASE), 1e-9, 1)

    up, down = exceeds(share - (1 - share) * grid), exceeds(1 - share - share * grid)
    same = np.clip(1 - up - down, 1e-9, 1)
    likelihood = above * np.log(up) + below * np.log(down) + (REGISTERS - above - below) * np.log(same)
    return grid[np.arange(len(grid)), likelihood.argmax(1)]


def sketch_documents(docs: DataFrame, id_col: str, text_col: str, words: int) -> DataFrame:
    """Per document: id, a hash of its text, the number of shingles, a digest of their set and its registers."""
    schema = "doc_id long, content long, n_shingles long, set_key binary, registers array<long>"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(text, words) for text in utf8_texts(batch.column("text"))]
            keys = [s.sum().tobytes() + mix(s).sum().tobytes() for s in sets]
            registers = np.array([sketch(s) for s in sets], np.uint16).reshape(-1).view(np.int64)
            ends = np.arange(len(sets) + 1, dtype=np.int32) * (REGISTERS // BAND)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("content"), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array(keys, pa.binary()), pa.ListArray.from_arrays(pa.array(ends), pa.array(registers))],
                names=["doc_id", "content", "n_shingles", "set_key", "registers"])

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.xxhash64(text_col).alias("content"),
                       F.col(text_col).alias("text")).mapInArrow(run, schema)


def shared_bands(classes: DataFrame) -> DataFrame:
    """Each ``class`` in every band (``band``, ``value``) that it shares with others, and that band's ``first`` class."""
    bands = classes.select("class", F.posexplode("registers").alias("band", "value"))
    often = bands.groupBy("band", "value").count().where(F.col("count") > 1)
    shared = stage(bands.join(often, ["band", "value"]), "shared-bands")
    met = shared.groupBy("class").agg(F.sum("count").alias("met"))
    firsts = (shared.join(met, "class").groupBy("band", "value")
              .agg(F.max(F.struct("met", (-F.col("class")).alias("negative")))["negative"].alias("negative")))
    return shared.join(firsts, ["band", "value"]).select("band", "value", "class", (-F.col("negative")).alias("first"))


def likely_near(pairs: DataFrame, classes: DataFrame, near: float) -> DataFrame:
    """The pairs of classes (``a``, ``b``) without those whose similarity is estimated well below ``near``."""
    for side in ("a", "b"):
        pairs = pairs.join(classes.select(F.col("class").alias(side), F.col("registers").alias(f"{side}_registers"),
                                          F.col("n_shingles").alias(f"{side}_size")), side)

    def estimate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                registers = [batch.column(f"{side}_registers").flatten().to_numpy().view(np.uint16).reshape(-1, REGISTERS)
                             for side in ("a", "b")]
                sizes = [batch.column(f"{side}_size").to_numpy().astype(float) for side in ("a", "b")]
                close = estimate_similarity(*registers, *sizes) >= near - 5 * np.sqrt(near * (1 - near) / REGISTERS)
                yield batch.select(["a", "b"]).filter(pa.array(close))

    return pairs.mapInArrow(estimate, "a long, b long")


def full_sets(docs: DataFrame, wanted: DataFrame, text_col: str, words: int) -> DataFrame:
    """The shingle sets of wanted classes (``class``, ``content``), from one document of each."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(text, words).view(np.int64) for text in utf8_texts(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([batch.column("class"), pa.array(sets, pa.list_(pa.int64()))], names=["class", "shingles"])

    texts = (docs.select(F.xxhash64(text_col).alias("content"), F.col(text_col).alias("text"))
             .join(wanted, "content").dropDuplicates(["class"]))
    return texts.select("class", "text").mapInArrow(run, "class long, shingles array<long>")


def _with_similarity(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    for side in ("a", "b"):
        pairs = pairs.join(sets.select(F.col("class").alias(side), F.col("shingles").alias(f"{side}_set")), side)
    shared = F.size(F.array_intersect("a_set", "b_set"))
    return (pairs.select("a", "b", shared.alias("shared"), (F.size("a_set") + F.size("b_set")).alias("total"))
            .select("a", "b", "shared", (F.col("total") - F.col("shared")).alias("all")))


def partners(sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (``a``, ``b``) of different clusters that may be linked, of classes that ask (``asks``) and any others.

    With shingles in one order, two linked sets share one of their first ones: of those that are left when ``percent`` % of
    a set are taken away, and one more. Shingles that few clusters have come first, and those of a single one lead nowhere.
    """
    size = F.size("shingles")
    words = sets.select("class", "cluster", "asks", size.alias("size"), F.explode("shingles").alias("shingle"))
    often = words.groupBy("shingle", "cluster").agg(F.count("*").alias("n")).groupBy("shingle").agg(
        F.count("*").alias("clusters"), F.sum("n").alias("often"))
    place = F.row_number().over(Window.partitionBy("class").orderBy("clusters", "often", "shingle"))
    rare = (words.join(often, "shingle").withColumn("place", place)
            .where((100 * (F.col("place") - 1) <= (100 - percent) * F.col("size")) & (F.col("clusters") > 1)))
    rare = stage(rare.select("class", "cluster", "asks", "size", "shingle"), "rare-shingles")
    others = rare.select("shingle", F.col("class").alias("other"), F.col("cluster").alias("other_cluster"), F.col("size").alias("other_size"))
    fits = ((100 * F.col("size") >= percent * F.col("other_size")) & (100 * F.col("other_size") >= percent * F.col("size"))
            & (F.col("cluster") != F.col("other_cluster")))
    return rare.where("asks").join(others, "shingle").where(fits).select(
        F.greatest("class", "other").alias("a"), F.least("class", "other").alias("b")).distinct()


def near_pairs(docs: DataFrame, classes: DataFrame, text_col: str, words: int, percent: int) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """Compare every band with its first class, and strangers to it with classes elsewhere.

    Returns the links found (``a``, ``b``) with first classes and with others, the ``cluster`` of every class (``node``) that is
    near another, and the shingle sets of compared classes.
    """
    near = 2 * percent / 100 - 1

    def sets_of(wanted: DataFrame) -> DataFrame:
        return stage(full_sets(docs, classes.select("class", "content").join(wanted, "class"), text_col, words), "shingle-sets")

    def linked(pairs: DataFrame) -> DataFrame:
        return pairs.where(100 * F.col("shared") >= percent * F.col("all")).select("a", "b")

    bands = stage(shared_bands(classes).withColumns({"a": F.greatest("class", "first"), "b": F.least("class", "first")}), "bands")
    pairs = stage(likely_near(bands.where("a != b").select("a", "b").distinct(), classes, near), "pairs")
    sets = sets_of(pairs.select(F.col("a").alias("class")).union(pairs.select("b")).distinct())
    verified = stage(_with_similarity(pairs, sets).where(F.col("shared") >= near * F.col("all")), "verified-pairs")
    clusters = connected_components(verified.select("a", "b")).withColumnRenamed("component", "cluster")
    strangers = stage(bands.where("a != b").join(verified, ["a", "b"], "left_anti").select("band", "value", "class"), "strangers")
    around = bands.join(strangers.select("band", "value").distinct(), ["band", "value"]).select("class").distinct()
    asking = (around.join(strangers.select("class", F.lit(True).alias("asks")).distinct(), "class", "left").na.fill(False, ["asks"])
              .join(clusters.withColumnRenamed("node", "class"), "class", "left").withColumn("cluster", F.coalesce("cluster", "class")))
    sets = sets.unionByName(sets_of(around.join(sets, "class", "left_anti")))
    found = stage(likely_near(partners(sets.join(asking, "class"), percent), classes, percent / 100), "partners")
    return linked(verified), stage(linked(_with_similarity(found, sets)), "partner-links"), clusters, sets


def _split(count: Column, side: str) -> tuple[Column, Column]:
    """A class's own block among those that ``count`` classes fill, and the number of blocks."""
    blocks = F.ceil(count / BLOCK).cast("int")
    return F.pmod(F.xxhash64("class", F.lit(side)), blocks).cast("int"), blocks


def _between_groups(pairs: DataFrame, groups: DataFrame) -> DataFrame:
    """Pairs of different groups (``node``, ``component``) in place of pairs of classes; a class without links is a group."""
    for side in ("a", "b"):
        named = groups.select(F.col("node").alias(side), F.col("component").alias(f"{side}_group"))
        pairs = pairs.join(named, side, "left")
    return pairs.select(F.coalesce("a_group", "a").alias("a"), F.coalesce("b_group", "b").alias("b")).where(F.col("a") != F.col("b"))


def missing_links(clusters: DataFrame, linked: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs of groups with a link between them, in clusters of near classes that comparing with first classes left in several groups."""
    members = (clusters.withColumnRenamed("node", "class")
               .join(linked.select(F.col("node").alias("class"), F.col("component").alias("group")), "class", "left")
               .withColumn("group", F.coalesce("group", "class")))
    groups = members.groupBy("cluster", "group").count()
    largest = groups.groupBy("cluster").agg(
        F.max(F.struct("count", "group"))["group"].alias("largest"), F.sum("count").alias("members"),
        (F.sum("count") - F.max("count")).alias("outside")).where("outside > 0")
    rows = stage(members.join(largest, "cluster").join(sets, "class"), "cluster-members")
    block, blocks = _split(F.col("members"), "member")
    query, queries = _split(F.col("outside"), "query")
    own = ["cluster", "group", "shingles"]
    sides = rows.select(*own, F.lit(False).alias("asks"), block.alias("block"), F.explode(F.sequence(F.lit(0), queries - 1)).alias("query"))
    sides = sides.unionByName(rows.where(F.col("group") != F.col("largest")).select(
        *own, F.lit(True).alias("asks"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("block"), query.alias("query")))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        known, asking = rows[~rows["asks"]], rows[rows["asks"]]
        if known.empty or asking.empty:
            return pd.DataFrame({"a": [], "b": []}, dtype="int64")
        sizes = known["shingles"].map(len).to_numpy()
        values = np.concatenate(known["shingles"].to_list())
        order = np.argsort(values, kind="stable")
        values, owners = values[order], np.repeat(np.arange(len(known)), sizes)[order]
        group_of = known["group"].to_numpy()
        found = set()
        for group, shingles in zip(asking["group"], asking["shingles"]):
            low, high = np.searchsorted(values, shingles, "left"), np.searchsorted(values, shingles, "right")
            rarest = np.argsort(high - low, kind="stable")[:len(shingles) * (100 - percent) // 100 + 1]
            met = np.concatenate([owners[start:end] for start, end in zip(low[rarest], high[rarest])])
            if (group_of[met] == group).all():
                continue
            shared = np.zeros(len(known), np.int64)
            for start, end in zip(low[low < high], high[low < high]):
                shared[owners[start:end]] += 1
            linked = (100 * shared >= percent * (sizes + len(shingles) - shared)) & (group_of != group)
            found.update((group, other) for other in np.unique(group_of[linked]))
        return pd.DataFrame(sorted(found), columns=["a", "b"], dtype="int64")

    return sides.groupBy("cluster", "block", "query").applyInPandas(compare, "a long, b long")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5,
                    percent: int = 80) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    Documents are linked when their sets of ``words``-word shingles share ``percent`` % of their union or more.
    ``component_id`` is the smallest id reachable over links; ``kept`` marks the document that has it. Null, empty
    and blank texts have no shingles and are linked with nothing. Rows that repeat an id share its fate if their
    texts agree. Rows with a null id are linked but never represent a group that has an id; alone, they are kept.
    """
    sketches = stage(sketch_documents(docs, id_col, text_col, words), "sketches")
    filled = sketches.where(F.col("n_shingles") > 0)
    classes = stage(filled.groupBy("set_key").agg(
        F.min("doc_id").alias("smallest"), F.min("content").alias("content"), F.any_value("n_shingles").alias("n_shingles"),
        F.any_value("registers").alias("registers")).withColumn("class", F.monotonically_increasing_id()), "classes")
    links, others, clusters, sets = near_pairs(docs, classes, text_col, words, percent)
    linked = connected_components(links)
    merged = connected_components(missing_links(clusters, linked, sets, percent).unionByName(_between_groups(others, linked)))
    groups = (classes.select("class", "set_key", "smallest").join(linked.withColumnRenamed("node", "class"), "class", "left")
              .withColumn("group", F.coalesce("component", "class")))
    least = (groups.groupBy("group").agg(F.min("smallest").alias("smallest"))
             .join(merged.select(F.col("node").alias("group"), F.col("component").alias("whole")), "group", "left")
             .withColumn("whole", F.coalesce("whole", "group")))
    smallest = least.join(least.groupBy("whole").agg(F.min("smallest").alias("component_id")), "whole").select("group", "component_id")
    named = groups.join(smallest, "group").select("set_key", "component_id")
    return (sketches.join(named, "set_key", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))
