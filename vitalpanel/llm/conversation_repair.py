"""Repair of chat conversations whose turns are blank, repeated, cut short or spoken by the wrong side.

Conversations are worked on in pieces of bounded size. One that fits a piece is repaired at once. For longer ones,
each piece's cheapest edits between all states at its borders are found on their own, and pieces are joined in
groups until the edits of the whole are known; its turns are then rewritten in order, one piece after the other.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitalpanel.llm.edit_lattice import ASSISTANT, COMPLETE, START, SYSTEM, cheapest_edits, next_speaker
from vitalpanel.sources.staging import stage

PIECE = 64
#: Neighbouring pieces joined into one at a time.
JOINED = 32
COUNTS = ["blank", "duplicate", "truncated", "illegal"]
_SPACE = r"\x20\x09-\x0D"


def judge_turns(turns: DataFrame) -> DataFrame:
    """Every turn with its ``place`` in the conversation, its first fault and, as ``letter``, what the edit lattice takes.

    Turns go by number, nulls first, then by role and text. A null role or text counts as one space.
    """
    filled = turns.select("conv_id", "turn", *(F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text"))).repartition("conv_id")
    ordered = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    initial = F.substring("role", 1, 1)
    fault = (F.when(~F.col("text").rlike(f"[^{_SPACE}]"), "blank").when(F.col("seen") > 1, "duplicate")
             .when(~F.col("text").rlike(rf"[.!?][{_SPACE}]*\z"), "truncated"))
    letter = F.when(initial.isin("s", "u", "a"), initial).otherwise("x")
    return (filled.withColumn("seen", F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn")))
            .withColumns({"place": F.row_number().over(ordered) - 1, "fault": fault,
                          "new": ~F.coalesce(F.lag("turn").over(ordered).eqNullSafe(F.col("turn")), F.lit(False)) & F.col("turn").isNotNull(),
                          "illegal": ~F.concat(F.lag(initial).over(ordered), initial).isin("su", "ua", "au")})
            .withColumn("letter", F.when(F.col("fault") == "truncated", F.upper(letter)).when(F.col("fault").isNotNull(), "-").otherwise(letter)))


def cut_into_pieces(turns: DataFrame) -> DataFrame:
    """One row per conversation and piece, with its turns in order, their letters and counts of their faults."""
    last = F.max("place").over(Window.partitionBy("conv_id"))
    counts = [F.count_if(F.col("fault") == name).alias(name) for name in COUNTS[:3]]
    row = F.struct("place", "letter", "role", "text")
    return (judge_turns(turns).withColumns({"piece": F.floor(F.col("place") / PIECE), "pieces": F.floor(last / PIECE) + 1})
            .groupBy("conv_id", "piece", "pieces").agg(
                F.array_sort(F.collect_list(row)).alias("turns"), F.min("turn").alias("first"), F.max("turn").alias("last"),
                F.count_if("new").alias("numbers"), *counts, F.count_if("illegal").alias("illegal"))
            .withColumn("letters", F.array_join("turns.letter", "")))


class Writer:
    """Applies the edits of one conversation to its turns, which may come in several parts."""

    def __init__(self, edits: str) -> None:
        self.edits, self.state = iter(edits), START

    def _speak(self) -> str:
        self.state = next_speaker(self.state)
        return "assistant" if self.state == ASSISTANT else "user"

    def write(self, turns: Iterable[dict], is_last: bool) -> list[str]:
        """The repaired turns as ``role:text``; inserted ones have no text."""
        lines = []
        for turn in turns:
            while (edit := next(self.edits)) == "I":
                lines.append(f"{self._speak()}:")
            if edit == "K" and self.state == START and turn["role"].startswith("s"):
                self.state = SYSTEM
                lines.append(f"{turn['role']}:{turn['text']}")
            elif edit != "D":
                speaker = self._speak()
                lines.append(f"{turn['role'] if edit == 'K' else speaker}:{turn['text']}")
        if is_last:
            lines.extend(f"{self._speak()}:" for _ in self.edits)
        return lines


def write_repaired(pieces: DataFrame) -> DataFrame:
    """Adds to pieces, sorted by conversation and number, their ``repaired`` text; null where no turn is left.

    The first piece of a long conversation brings its edits along. Those of a short one are found here.
    """
    own = [c for c in pieces.columns if c not in {"turns", "letters", "cost", "audit"}]

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer = Writer("")
        for batch in batches:
            found = []
            columns = [batch.column(c).to_pylist() for c in ("letters", "cost", "audit", "turns")]
            places = zip(batch.column("own").field("piece").to_pylist(), batch.column("own").field("pieces").to_pylist())
            for (piece, pieces_), letters, cost, audit, turns in zip(places, *columns):
                if pieces_ == 1:
                    cost, audit = cheapest_edits(letters)
                if piece == 0:
                    writer = Writer(audit)
                lines = writer.write(turns, piece == pieces_ - 1)
                found.append((cost, audit, "\n".join(lines) if lines else None))
            cost, audit, text = zip(*found) if found else ([], [], [])
            yield pa.RecordBatch.from_arrays([batch.column("own"), pa.array(cost, pa.int64()), pa.array(audit, pa.string()),
                                              pa.array(text, pa.string())], names=["own", "cost", "audit", "repaired"])

    rows = pieces.select(F.struct(*own).alias("own"), "letters", "cost", "audit", F.transform(
        "turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns"))
    return rows.mapInArrow(write, f"own {rows.schema['own'].dataType.simpleString()}, cost long, audit string, repaired string").select(
        "own.*", "cost", "audit", "repaired")


def join_edits(pieces: DataFrame) -> DataFrame:
    """Cost and letters of the cheapest edits (``cost``, ``audit``) of every conversation that has several pieces."""
    schema = "conv_id long, piece long, start int, end int, cost long, audit string"

    def between_borders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for row in batch.to_pylist():
                ends = {START: COMPLETE} if row["piece"] == row["pieces"] - 1 else {state: (state,) for state in range(4)}
                for start in range(4) if row["piece"] else [START]:
                    for end, accepted in ends.items():
                        if edits := cheapest_edits(row["letters"], start, accepted):
                            found.append((row["conv_id"], row["piece"], start, end, *edits))
            yield pa.RecordBatch.from_pylist([dict(zip(names, row)) for row in found], schema=arrow)

    def join(rows: pd.DataFrame) -> pd.DataFrame:
        whole = None
        for _, piece in rows.groupby("piece"):
            edges = [(r.start, r.end, r.cost, r.audit) for r in piece.itertuples()]
            if whole is None:
                whole = {(start, end): (cost, audit) for start, end, cost, audit in edges}
                continue
            joined: dict[tuple[int, int], tuple[int, str]] = {}
            for (start, middle), (cost, audit) in whole.items():
                for begin, end, more, letters in edges:
                    if begin == middle:
                        way = (cost + more, audit + letters)
                        joined[start, end] = min(joined.get((start, end), way), way)
            whole = joined
        head = (rows["conv_id"].iat[0], rows["piece"].iat[0] // JOINED)
        return pd.DataFrame([(*head, *border, *way) for border, way in whole.items()], columns=names)

    arrow = pa.schema([("conv_id", pa.int64()), ("piece", pa.int64()), ("start", pa.int32()), ("end", pa.int32()),
                       ("cost", pa.int64()), ("audit", pa.string())])
    names = arrow.names
    edits = pieces.select("conv_id", "piece", "pieces", "letters").mapInArrow(between_borders, schema)
    most = pieces.agg(F.max("pieces")).first()[0] or 0
    while most > 1:
        edits = edits.groupBy("conv_id", F.floor(F.col("piece") / JOINED)).applyInPandas(join, schema)
        most = -(-most // JOINED)
    return edits.select("conv_id", "piece", "cost", "audit")


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Repairs conversations, given as rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    A conversation of up to ``PIECE`` turns gives one row, a longer one a row for each ``piece`` of ``pieces``, numbered from 0.
    ``repaired`` has its turns after repair as lines ``role:text``, null if none is left; the pieces' texts follow one another.
    ``gaps`` counts the missing turn numbers; ``blank``, ``duplicate`` and ``truncated`` the turns by their first fault, and
    ``illegal`` the neighbours whose roles cannot follow each other. ``cost`` and ``audit`` tell the cheapest edits. These are
    null but for the first piece. Rows with a null ``conv_id`` form one conversation. Without turns there are no rows.
    """
    pieces = stage(cut_into_pieces(turns), "conversation-pieces")
    gaps = F.coalesce(F.col("last") - F.col("first") + 1 - F.col("numbers"), F.lit(0)).alias("gaps")
    short = pieces.where("pieces = 1").withColumns({"cost": F.lit(None).cast("long"), "audit": F.lit(None).cast("string")})
    columns = ["conv_id", "piece", "pieces", gaps, *COUNTS, "cost", "audit", "repaired"]
    repaired = write_repaired(short).select(columns)
    long = pieces.where("pieces > 1")
    totals = long.groupBy("conv_id").agg(F.min("first").alias("first"), F.max("last").alias("last"),
                                         *(F.sum(c).alias(c) for c in ("numbers", *COUNTS))).withColumn("piece", F.lit(0).cast("long"))
    edits = join_edits(long).alias("edits")
    heads = totals.alias("totals").join(edits, F.col("totals.conv_id").eqNullSafe(F.col("edits.conv_id"))).select(
        "totals.*", "cost", "audit").alias("heads")
    body = long.select("conv_id", "piece", "pieces", "letters", "turns").alias("body")
    same = F.col("body.conv_id").eqNullSafe(F.col("heads.conv_id")) & (F.col("body.piece") == F.col("heads.piece"))
    told = body.join(heads, same, "left").select("body.*", "first", "last", "numbers", *COUNTS, "cost", "audit")
    ordered = told.repartition("conv_id").sortWithinPartitions("conv_id", "piece")
    return repaired.unionByName(write_repaired(ordered).select(columns))


def text_digests(repaired: DataFrame) -> DataFrame:
    """SHA-256 of every conversation's repaired text (``conv_id``, ``repaired_sha256``), pieces joined by line feeds."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        for conversation, parts in groupby(rows, itemgetter(0)):
            total, between = hashlib.sha256(), b""
            for _, text in parts:
                if text is not None:
                    total.update(between + text.encode())
                    between = b"\n"
            yield pa.RecordBatch.from_arrays([pa.array([conversation], pa.int64()), pa.array([total.hexdigest()])],
                                             names=["conv_id", "repaired_sha256"])

    ordered = repaired.repartition("conv_id").sortWithinPartitions("conv_id", "piece").select("conv_id", "repaired")
    return ordered.mapInArrow(digest, "conv_id long, repaired_sha256 string")
