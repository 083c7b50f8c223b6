"""Finding benchmark passages in training documents by winnowing.

A window is 13 consecutive words of a benchmark item (all words of a shorter item). Both sides hash
every run of 8 words and keep the smallest hash of each 6 neighbouring runs, so any 13 shared words
have at least one fingerprint in common. Fingerprints that meet give an alignment of document and
item, which is then extended word by word: only windows found in full count.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalpanel.sources.staging import stage

WINDOW = 13
GRAM = 8
#: What stands between words: ASCII characters other than letters and digits.
BETWEEN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_LAST_POSITION = (1 << 31) - 1


def item_words(text: Column) -> Column:
    """Words of a text with A-Z lower-cased: runs of digits, ASCII letters and non-ASCII characters."""
    return _split_words(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def _split_words(text: Column) -> Column:
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), BETWEEN), "")


def _joined(df: DataFrame, left: str, right: str, shift: int, out: str, combine) -> DataFrame:
    """Combine each element of array ``left`` with the one ``shift`` places on in ``right``."""
    count = F.greatest(F.lit(0), F.least(F.size(left), F.size(right) - shift))
    return df.withColumn(out, F.zip_with(F.slice(left, 1, count), F.slice(right, F.lit(1 + shift), count), combine))


def _gram_hashes(df: DataFrame, size: int) -> DataFrame:
    """Add ``grams``, the hashes of all runs of ``size`` words, built from runs of 1, 2, 4 and 8 words."""
    df = df.withColumn("run1", F.transform("words", lambda w: F.xxhash64(w))).drop("words")
    power = 1
    while power * 2 <= size:
        df = _joined(df, f"run{power}", f"run{power}", power, f"run{power * 2}", lambda x, y: F.xxhash64(x, y))
        power *= 2
    df, length = df.withColumn("grams", F.col(f"run{power}")), power
    while length < size:
        power = 1 << ((size - length).bit_length() - 1)
        df = _joined(df, "grams", f"run{power}", length, "grams", lambda x, y: F.xxhash64(x, y))
        length += power
    return df.drop(*[f"run{1 << i}" for i in range(size.bit_length())])


def fingerprints(texts: DataFrame, window: int) -> DataFrame:
    """From ``key`` and ``words``: ``key``, ``mark`` and ``position`` of the fingerprints for windows of that length.

    Full windows are winnowed; for shorter ones every run of their length is a fingerprint.
    """
    size = GRAM if window == WINDOW else window
    # The hash stands above the position, so that of equal hashes the last one is the smallest.
    marks = _gram_hashes(texts, size).select("key", F.transform("grams", lambda gram, i: F.shiftleft(
        gram.bitwiseAND(F.lit(0xFFFFFFFF)), 31).bitwiseOR(F.lit(_LAST_POSITION) - i)).alias("marks"))
    if window == WINDOW:
        marks = _joined(marks, "marks", "marks", 1, "least2", lambda x, y: F.least(x, y))
        marks = _joined(marks, "least2", "least2", 2, "least4", lambda x, y: F.least(x, y))
        marks = _joined(marks, "least4", "least4", 2, "marks", lambda x, y: F.least(x, y))
    return marks.select("key", F.explode(F.array_distinct("marks")).alias("mark")).select(
        "key", F.shiftrightunsigned("mark", 31).alias("mark"),
        (F.lit(_LAST_POSITION) - F.col("mark").bitwiseAND(F.lit(_LAST_POSITION))).cast("int").alias("position"))


def _document_key(id_col: str, text_col: str) -> Column:
    return F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("content"))


def alignments(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Candidate placements of items (``key``, ``item_id``, ``words``) in documents (``key``, ``words``).

    One row per document with ``hits``: for each placement the item's id and words and the document position
    of its first word, which is negative when the item begins before the document does.
    """
    lengths = sorted(row.length for row in items.select(
        F.least(F.size("words"), F.lit(WINDOW)).alias("length")).distinct().collect())
    found = None
    for length in lengths or [WINDOW]:
        whole = F.size("words") >= WINDOW if length == WINDOW else F.size("words") == length
        known = fingerprints(items.where(whole).select("key", "words"), length).select(
            F.col("key").alias("item"), "mark", F.col("position").alias("item_position"))
        part = (fingerprints(docs.where(F.size("words") >= length), length).join(known, "mark")
                .select("key", "item", (F.col("position") - F.col("item_position")).alias("offset")))
        found = part if found is None else found.unionByName(part)
    return (found.distinct().join(items.select(F.col("key").alias("item"), "item_id", "words"), "item")
            .groupBy("key").agg(F.collect_list(F.struct("offset", "item_id", "words")).alias("hits")))


def _full_windows(words: Column, hit: Column) -> Column:
    """Document positions where a window of the hit's item stands in full."""
    length = F.least(F.size(hit["words"]), F.lit(WINDOW))
    starts = F.filter(F.sequence(F.lit(0), F.size(hit["words"]) - length), lambda s: F.forall(
        F.sequence(s, s + length - 1), lambda i: F.get(words, hit["offset"] + i).eqNullSafe(F.get(hit["words"], i))))
    return F.transform(starts, lambda s: F.struct((hit["offset"] + s).alias("start"), length.alias("length")))


def find_contamination(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       item_id_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``n_words``, ``n_hit`` (words inside any window found), ``items`` (the
    ids found, sorted as text) and ``contaminated`` (words hit are a twentieth of all or more).

    Null and empty texts have no words and no hits; an empty benchmark hits nothing; equal rows get equal results.
    """
    items = (benchmark.select(F.col(item_id_col).cast("string").alias("item_id"), item_words(F.col(item_text_col)).alias("words"))
             .where(F.size("words") > 0).distinct().withColumn("key", F.xxhash64("item_id", "words")))
    keyed = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"),
                        _document_key(id_col, text_col).alias("key"))
    hits = stage(alignments(keyed.select("key", item_words(F.col("text")).alias("words")), items), "alignments")
    # The words are bound once, as a variable of the outer transform, and not split again for every hit.
    windows = F.transform(F.array(item_words(F.col("text"))), lambda words: F.transform("hits", lambda hit: F.struct(
        hit["item_id"].alias("item_id"), _full_windows(words, hit).alias("found"))))[0]
    positions = F.array_distinct(F.flatten(F.flatten(F.transform("windows", lambda w: F.transform(
        w["found"], lambda f: F.sequence(f["start"], f["start"] + f["length"] - 1))))))
    found_ids = F.transform(F.filter("windows", lambda w: F.size(w["found"]) > 0), lambda w: w["item_id"])
    # The hits grow with the documents, so neither side is broadcast.
    return (keyed.join(hits.hint("merge"), "key", "left")
            .select("doc_id", F.size(_split_words(F.col("text"))).cast("long").alias("n_words"),
                    F.when(F.col("hits").isNotNull(), windows).alias("windows"))
            .select("doc_id", "n_words",
                    F.coalesce(F.size(F.when(F.col("windows").isNotNull(), positions)), F.lit(0)).cast("long").alias("n_hit"),
                    F.coalesce(F.array_sort(F.array_distinct(found_ids)), F.array().cast("array<string>")).alias("items"))
            .withColumn("contaminated", (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))))
