"""Exact nearest vectors by inner product, found by narrowing down each query's k-th best score.

Every pass scores all candidates against a batch of queries and counts, per query, how many scores fall into each
bin of an interval. The counts of all tasks are summed, the bin that holds the k-th best score becomes the next
interval, and once a bin is a single value, that score is known exactly. A last pass then keeps only scores that
reach it; equal scores go by id. Scores are never stored, and a task's memory depends on its queries and bins alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitalpanel.sources.staging import stage

SCALE = 1024
BINS = 2048
#: Queries that one pass answers; their vectors are sent to every task.
BATCH = 4096
#: Candidates scored at once.
CHUNK = 256
#: Scaled components must stay below this for a score to fit a long.
LARGEST = 2.0**26


def by_length(ids: pa.Array, vectors: pa.ListArray) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Ids and scaled whole-numbered vectors, a matrix for each length of vector."""
    lengths = pc.list_value_length(vectors).to_numpy()
    values = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(float) * SCALE)
    ids, owners = ids.to_numpy(), np.repeat(lengths, lengths)
    return {int(n): (ids[lengths == n], values[owners == n].reshape(-1, n)) for n in np.unique(lengths) if n}


def inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Exact inner products of whole-numbered vectors, by floating-point arithmetic where that is exact."""
    if np.abs(left).max(initial=0) * np.abs(right).max(initial=0) * left.shape[1] < 2.0**53:
        return (left @ right.T).astype(np.int64)
    return left.astype(np.int64) @ right.astype(np.int64).T


class Queries:
    """A batch of queries with, for each, the interval that holds its k-th best score and how many scores above it are wanted."""

    def __init__(self, rows: pa.Table, k: int) -> None:
        self.parts = by_length(rows.column("id").combine_chunks(), rows.column("vector").combine_chunks())
        self.ids = np.concatenate([ids for ids, _ in self.parts.values()])
        self.low = np.zeros(len(self.ids), np.int64)
        self.wanted = np.full(len(self.ids), k, np.int64)
        self.width = 0

    def start(self, longest: dict[int, float]) -> None:
        """Begin with an interval that no score leaves: no product exceeds that of both vectors' lengths."""
        reach = np.concatenate([np.linalg.norm(vectors, axis=1) * longest.get(size, 0.0) for size, (_, vectors) in self.parts.items()])
        self.low = -np.ceil(reach).astype(np.int64) - 1
        self.width = BINS ** max(1, int(np.ceil(np.log(2 * reach.max() + 4) / np.log(BINS)))) // BINS

    def scores(self, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[slice, np.ndarray, np.ndarray, np.ndarray]]:
        """Scores of chunks of candidates (rows) with the queries of a slice (columns); False where both are the same."""
        first = {size: start for size, start in zip(self.parts, np.cumsum([0] + [len(ids) for ids, _ in self.parts.values()]))}
        for batch in batches:
            for size, (ids, vectors) in by_length(batch.column("id"), batch.column("vector")).items():
                if size in self.parts:
                    asking, asked = self.parts[size]
                    for start in range(0, len(ids), CHUNK):
                        chosen = slice(start, start + CHUNK)
                        yield (slice(first[size], first[size] + len(asking)), ids[chosen],
                               inner_products(vectors[chosen], asked), ids[chosen, None] != asking)


def usable(table: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``id`` and ``vector`` of rows that have an id and a vector of finite components that are neither null nor too large."""
    fits: Column = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x.cast("double")) < LARGEST / SCALE))
    return table.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector")).where(
        F.col("id").isNotNull() & F.col("vector").isNotNull() & fits)


def _narrow(rows: DataFrame, queries: Queries) -> None:
    """Count the scores in every bin of the queries' intervals and move on to the bins that hold the k-th best ones."""
    spark = rows.sparkSession
    shared = spark.sparkContext.broadcast(queries)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        totals = np.zeros((len(own.ids), BINS), np.int64)
        for columns, _, scores, other in own.scores(batches):
            bins = (scores - own.low[columns]) // own.width
            inside = other & (bins >= 0) & (bins < BINS)
            cells = (np.arange(len(own.ids))[columns] * BINS + bins)[inside]
            np.add.at(totals.reshape(-1), cells, 1)
        # Bins under the one in which a task alone reaches the count wanted cannot hold the k-th best score of all.
        above = np.cumsum(totals[:, ::-1], axis=1)[:, ::-1] - totals
        place, bins = np.nonzero((totals > 0) & (above < own.wanted[:, None]))
        yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(bins), pa.array(totals[place, bins])], names=["query", "bin", "n"])

    counts = rows.mapInArrow(count, "query long, bin long, n long").groupBy("query", "bin").agg(F.sum("n").alias("n"))
    above = F.coalesce(F.sum("n").over(Window.partitionBy("query").orderBy(F.desc("bin")).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    wanted = spark.createDataFrame([(p, int(n)) for p, n in enumerate(queries.wanted)], "query long, wanted long")
    last = (counts.withColumn("above", above).join(F.broadcast(wanted), "query").where("above < wanted")
            .groupBy("query").agg(F.min_by(F.struct("bin", "above"), "bin").alias("last")).select("query", "last.*").collect())
    for row in last:
        queries.low[row.query] += row.bin * queries.width
        queries.wanted[row.query] -= row.above
    queries.width //= BINS
    shared.unpersist()


def _reaching(rows: DataFrame, queries: Queries, k: int) -> DataFrame:
    """Candidates whose score reaches the k-th best: from each task all better ones and, of equal ones, those with the smallest ids."""
    shared = rows.sparkSession.sparkContext.broadcast(queries)
    names = ["query_id", "vec_id", "score"]

    def best(found: list[np.ndarray]) -> list[np.ndarray]:
        place, ids, scores = (np.concatenate(column) for column in zip(*found))
        order = np.lexsort((ids, -scores, place))
        starts = np.searchsorted(place[order], place[order])
        return [column[order][np.arange(len(order)) - starts < k] for column in (place, ids, scores)]

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        kept, waiting = [np.empty(0, np.int64)] * 3, []
        for columns, ids, scores, other in own.scores(batches):
            row, column = np.nonzero(other & (scores >= own.low[columns]))
            waiting.append([column + columns.start, ids[row], scores[row, column]])
            if sum(len(found[0]) for found in waiting) > k * BATCH:
                kept, waiting = best([kept, *waiting]), []
        place, ids, scores = best([kept, *waiting])
        yield pa.RecordBatch.from_arrays([pa.array(own.ids[place]), pa.array(ids), pa.array(scores)], names=names)

    return rows.mapInArrow(keep, "query_id long, vec_id long, score long")


def nearest_vectors(table: DataFrame, asking: Column, k: int = 10, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` candidates with the highest score of every query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Queries are the rows for which ``asking`` holds; all rows with other ids are their candidates. The score is the inner
    product of the vectors' components, each times ``SCALE`` and rounded down. Equal scores go by the smaller id.
    Rows without an id or a vector, and vectors with a component that is null, not finite or 65,536 or more, take no part;
    vectors of different lengths are not compared. A query id that repeats is asked once, with its smallest vector; a
    repeated row is a candidate of its own. Without queries or candidates there are no rows.
    """
    rows = usable(table, id_col, vector_col)
    queries = usable(table.where(asking), id_col, vector_col).groupBy("id").agg(F.min("vector").alias("vector"))
    count = queries.count()
    batches = -(-count // (BATCH * 3 // 4))
    queries = stage(queries.withColumn("batch", F.pmod(F.xxhash64("id"), F.lit(max(batches, 1)))), "search-queries")
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + F.pow(F.floor(x.cast("double") * SCALE).cast("double"), F.lit(2.0)))
    longest = {row.size: row.norm for row in rows.groupBy(F.size("vector").alias("size")).agg(F.sqrt(F.max(square)).alias("norm")).collect()}
    found = []
    for batch in range(batches):
        chosen = queries.where(F.col("batch") == batch).drop("batch").toArrow()
        if chosen.num_rows:
            wanted = Queries(chosen, k)
            wanted.start(longest)
            while wanted.width:
                _narrow(rows, wanted)
            found.append(stage(_reaching(rows, wanted, k), "search-results"))
    if not found:
        return table.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return (reduce(DataFrame.unionByName, found).withColumn("rank", rank).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
