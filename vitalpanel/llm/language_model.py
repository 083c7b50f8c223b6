"""Scoring texts with a hierarchical Pitman-Yor language model trained on part of the corpus.

Every token is drawn in the restaurant of its context, the word before it. Contexts are hashed to ``CONTEXTS``
restaurants, all of which share one parent, the unigram restaurant, over equal chances for every known word and one unknown.
Tokens are customers, words are dishes, and each table of a context is a customer of the parent.

Seating is sampled by Gibbs sweeps that take up all customers of a dish and seat them again. Dishes are spread over
tasks, and the restaurants' table totals, a small vector, are brought up to date between sweeps. The chance of a
token is averaged over several samples. Texts are read in blocks: a block asks once for each distinct pair
of word and context, so traffic follows distinct pairs rather than tokens. A word that nearly every block asks about
in many contexts is cut into pieces by context, so that no task answers for all of it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalpanel.llm.text import mix, utf8_texts, word_hashes, words
from vitalpanel.sources.staging import stage

CONTEXTS = 1 << 16
#: Chances travel as whole numbers of these parts of a power of ten, in 16 bits; the least is 10**-32.
CHANCE_STEPS = 2048
BLOCK_TOKENS = 700_000
#: Pairs that all blocks together may ask about one word, or one piece of it.
WORD_PAIRS = 1 << 19
DISCOUNT, STRENGTH = 0.75, 5.0
SWEEPS, BURN_IN, SAMPLES = 3, 2, 4
_ROOT, _KNOWN = CONTEXTS, CONTEXTS + 1
_END = np.zeros(1, np.uint64)
_BLOCK = ("block long, doc_id array<long>, held_out array<boolean>, lengths array<int>, vocabulary array<long>, tokens array<int>")
_TOTALS = "restaurant long, customers double, tables double"
_REQUEST = "part int, block long, words binary, sizes binary, contexts binary, counts binary"
_ANSWER = "block long, part int, chances binary, seen binary"


def _list(values: np.ndarray) -> pa.Array:
    """An Arrow list column of one row."""
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), pa.array(values))


def read_blocks(docs: DataFrame) -> DataFrame:
    """Documents (``doc_id``, ``text``, ``held_out``) in blocks of about ``BLOCK_TOKENS`` tokens, numbered by the block's words.

    ``vocabulary`` holds sorted word hashes.
    """
    def pack(number: int, ids: list, held: list, hashes: list) -> pa.RecordBatch:
        vocabulary, tokens = np.unique(np.concatenate(hashes), return_inverse=True)
        block = (TaskContext.get().partitionId() << 32) + number
        return pa.RecordBatch.from_arrays(
            [pa.array([block]), pa.array([ids], pa.list_(pa.int64())), pa.array([held], pa.list_(pa.bool_())),
             _list(np.array([len(h) for h in hashes], np.int32)), _list(vocabulary.view(np.int64)),
             _list(tokens.astype(np.int32))], names=["block", "doc_id", "held_out", "lengths", "vocabulary", "tokens"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, size, parts = 0, 0, ([], [], [])
        for batch in batches:
            for doc_id, held, text in zip(batch.column("doc_id").to_pylist(), batch.column("held_out").to_pylist(),
                                          utf8_texts(batch.column("text"))):
                tokens = words(text.lower()) if text else []
                for part, value in zip(parts, (doc_id, held, np.concatenate([word_hashes(tokens), _END]))):
                    part.append(value)
                size += len(tokens) + 1
                if size >= BLOCK_TOKENS:
                    yield pack(number, *parts)
                    number, size, parts = number + 1, 0, ([], [], [])
        if size:
            yield pack(number, *parts)

    return docs.mapInArrow(run, _BLOCK)


def _contexts(vocabulary: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    """Each token's context, from the word before it. A text's first context is the end of the text before."""
    return np.concatenate([[0], (vocabulary & (CONTEXTS - 1))[tokens[:-1]]])


def _find(values: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Where each value stands in a sorted table, or -1."""
    if not len(table):
        return np.full(len(values), -1)
    at = np.minimum(np.searchsorted(table, values), len(table) - 1)
    return np.where(table[at] == values, at, -1)


class FrequentWords:
    """Words that are cut into pieces by context; each piece has a hash and is asked for like a word."""

    def __init__(self, words: np.ndarray, pieces: np.ndarray):
        order = np.argsort(words)
        self.words, self.pieces = words[order], pieces[order]
        self.first = np.cumsum(self.pieces) - self.pieces
        owner = np.repeat(np.arange(len(words)), self.pieces)
        self.hashes = mix(self.words[owner] + (np.arange(len(owner)) - self.first[owner] + 1).astype(np.uint64))
        by_hash = np.argsort(self.hashes)
        self._sorted, self._owner = self.hashes[by_hash], np.append(owner[by_hash], -1)

    def owner(self, hashes: np.ndarray) -> np.ndarray:
        """The number of the word that each hash is a piece of, or -1."""
        return self._owner[_find(hashes, self._sorted)]

    def pairs(self, vocabulary: np.ndarray, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """A block's sorted vocabulary with pieces for frequent words, and each token's number there and context as one number."""
        contexts = _contexts(vocabulary, tokens)
        word = _find(vocabulary.view(np.uint64), self.words)
        cut = np.flatnonzero((word >= 0)[tokens])
        owner = word[tokens[cut]]
        piece = self.first[owner] + contexts[cut] % self.pieces[owner]
        used = np.flatnonzero(np.bincount(piece, minlength=len(self.hashes)))
        hashes, place = np.unique(np.concatenate([vocabulary.view(np.uint64)[word < 0], self.hashes[used]]), return_inverse=True)
        whole = np.cumsum(word < 0) - 1
        numbers = place[whole[tokens]]
        numbers[cut] = place[(word < 0).sum() + np.searchsorted(used, piece)]
        return hashes, numbers * CONTEXTS + contexts


def frequent_words(blocks: DataFrame, count: int) -> FrequentWords:
    """The words about which ``count`` blocks could ask for more than ``WORD_PAIRS`` pairs."""
    limit = max(1, WORD_PAIRS // max(1, count))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for vocabulary, tokens in zip(batch.column("vocabulary"), batch.column("tokens")):
                vocabulary, tokens = vocabulary.values.to_numpy(), tokens.values.to_numpy()
                pairs = np.sort(tokens * np.int64(CONTEXTS) + _contexts(vocabulary, tokens))
                sizes = np.bincount(pairs[np.diff(pairs, prepend=-1) > 0] // CONTEXTS)
                often = np.flatnonzero(sizes > limit)
                yield pa.RecordBatch.from_arrays([pa.array(vocabulary[often]), pa.array(sizes[often])], names=["word", "contexts"])

    found = [] if limit >= CONTEXTS else (blocks.select("vocabulary", "tokens").mapInArrow(run, "word long, contexts long")
                                          .groupBy("word").agg(F.max("contexts")).collect())
    words, contexts = np.array(found, np.int64).reshape(-1, 2).T
    return FrequentWords(words.astype(np.uint64), -(-contexts // limit))


def _slices(vocabulary: np.ndarray, parts: int) -> np.ndarray:
    """Where each of ``parts`` equal ranges of hashes begins in a sorted vocabulary, and its end."""
    bounds = np.array([part * 2**64 // parts for part in range(1, parts)], np.uint64)
    return np.concatenate([[0], np.searchsorted(vocabulary, bounds), [len(vocabulary)]])


def ask(blocks: DataFrame, parts: int, frequent: FrequentWords) -> DataFrame:
    """The distinct pairs of every block with their training counts, one row for each range of word hashes that it has words in."""
    shared = blocks.sparkSession.sparkContext.broadcast(frequent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                held, lengths, vocabulary, tokens = (
                    batch.column(c)[i].values.to_numpy(zero_copy_only=False) for c in ("held_out", "lengths", "vocabulary", "tokens"))
                vocabulary, pairs = shared.value.pairs(vocabulary, tokens)
                pairs, place = np.unique(pairs, return_inverse=True)
                counts = np.bincount(place, np.repeat(~held.astype(bool), lengths), len(pairs)).astype(np.int32)
                starts = _slices(vocabulary, parts)
                ends = np.searchsorted(pairs, starts * CONTEXTS)
                sizes = np.bincount(pairs // CONTEXTS, minlength=len(vocabulary)).astype(np.int32)
                contexts = (pairs % CONTEXTS).astype(np.uint16)
                asked = np.flatnonzero(np.diff(starts))
                cut = lambda values, at: [values[at[i]:at[i + 1]].tobytes() for i in asked]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(asked, pa.int32()), pa.array([batch.column("block")[i].as_py()] * len(asked), pa.int64()),
                     *[pa.array(x, pa.binary()) for x in (cut(vocabulary, starts), cut(sizes, starts), cut(contexts, ends), cut(counts, ends))]],
                    names=["part", "block", "words", "sizes", "contexts", "counts"])

    return blocks.select("block", "held_out", "lengths", "vocabulary", "tokens").mapInArrow(run, _REQUEST)


@dataclass
class Dishes:
    """Words of one range: distinct pairs of word and context with training counts, and where each request's pairs are."""

    words: np.ndarray
    word: np.ndarray
    context: np.ndarray
    count: np.ndarray
    asked_pairs: np.ndarray
    asked_words: np.ndarray

    @classmethod
    def of(cls, requests: pa.StructArray) -> Dishes:
        read = lambda name, kind: np.frombuffer(b"".join(requests.field(name).to_pylist()), kind)
        words, asked_words = np.unique(read("words", np.uint64), return_inverse=True)
        keys = np.repeat(asked_words, read("sizes", np.int32)) * CONTEXTS + read("contexts", np.uint16)
        pairs, asked_pairs = np.unique(keys, return_inverse=True)
        count = np.bincount(asked_pairs, read("counts", np.int32), len(pairs)).astype(np.int64)
        return cls(words, pairs // CONTEXTS, pairs % CONTEXTS, count, asked_pairs, asked_words)


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.StructArray]]:
    """Each range of words with the requests that all blocks made for it."""
    for batch in batches:
        for part, requests in zip(batch.column("part"), batch.column("requests")):
            yield part.as_py(), requests.values


def seat(customers: np.ndarray, pull: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Tables that each dish's customers take when seated in turn.

    ``pull`` is the weight of a new table. Beyond the first 16, customers come in parties of an eighth of those seated.
    """
    tables = np.minimum(customers, 1)
    seated, waiting = 1, np.flatnonzero(customers > 1)
    while len(waiting):
        party = max(1, seated // 8)
        weight = pull[waiting]
        tables[waiting] += rng.binomial(np.minimum(party, customers[waiting] - seated),
                                        weight / (seated - DISCOUNT * tables[waiting] + weight))
        seated += party
        waiting = waiting[customers[waiting] > seated]
    return tables


def sample_seating(dishes: Dishes, totals: np.ndarray, owner: np.ndarray, sweeps: int, seed: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """After each sweep: tables of each pair, tables of each word in the parent, and each word's chance there.

    ``totals`` holds customers and tables of all restaurants in rows; then come the known words and the frequent words' places
    in the parent. ``owner`` is the frequent word that each word is a piece of, or -1; its place changes between samplings only.
    """
    rng = np.random.default_rng(seed)
    pull = STRENGTH + DISCOUNT * totals[1]
    equal = 1 / (totals[0, _KNOWN] + 1)
    tables = np.minimum(dishes.count, 1)
    customers = np.bincount(dishes.word, tables, len(dishes.words)).astype(np.int64)
    parent = np.minimum(customers, 1)
    pieces = np.flatnonzero(owner >= 0)
    held = totals[:, _KNOWN + 1 + owner[pieces]]
    customers[pieces], parent[pieces] = held
    for _ in range(sweeps):
        chance = (customers - DISCOUNT * parent + pull[_ROOT] * equal) / (totals[0, _ROOT] + STRENGTH)
        tables = seat(dishes.count, pull[dishes.context] * chance[dishes.word], rng)
        customers = np.bincount(dishes.word, tables, len(dishes.words)).astype(np.int64)
        parent = seat(customers, np.full(len(customers), pull[_ROOT] * equal), rng)
        customers[pieces], parent[pieces] = held
        yield tables, parent, (customers - DISCOUNT * parent + pull[_ROOT] * equal) / (totals[0, _ROOT] + STRENGTH)


def restaurant_totals(requests: DataFrame, totals: np.ndarray | None, frequent: FrequentWords) -> np.ndarray:
    """Customers and tables of every restaurant after a sweep under the totals so far (None: one table for each dish).

    The frequent words' training tokens stand at the end.
    """
    shared = requests.sparkSession.sparkContext.broadcast((totals, frequent))
    size = _KNOWN + 1 + 2 * len(frequent.words)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, frequent = shared.value
        for part, asked in _parts(batches):
            dishes = Dishes.of(asked)
            owner = frequent.owner(dishes.words)
            tables = np.minimum(dishes.count, 1)
            parent = np.minimum(np.bincount(dishes.word, tables, len(dishes.words)), 1)
            if totals is not None:
                *_, (tables, parent, _) = sample_seating(dishes, totals, owner, BURN_IN, part)
            tokens = np.bincount(dishes.word, dishes.count, len(dishes.words))
            out = np.zeros((2, size))
            out[0, :CONTEXTS] = np.bincount(dishes.context, dishes.count, CONTEXTS)
            out[1, :CONTEXTS] = np.bincount(dishes.context, tables, CONTEXTS)
            out[:, _ROOT] = tables.sum(), parent[owner < 0].sum()
            out[0, _KNOWN] = (tokens[owner < 0] > 0).sum()
            pieces, places = owner >= 0, _KNOWN + 1 + owner[owner >= 0]
            np.add.at(out[0], places, np.bincount(dishes.word, tables, len(dishes.words))[pieces])
            np.add.at(out[0], places + len(frequent.words), tokens[pieces])
            used = np.flatnonzero(out[0])
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (used, *out[:, used])], names=["restaurant", "customers", "tables"])

    sums = requests.mapInArrow(run, _TOTALS).groupBy("restaurant").agg(F.sum("customers"), F.sum("tables")).collect()
    totals = np.zeros((2, size))
    for restaurant, *values in sums:
        totals[:, restaurant] = values
    places = slice(_KNOWN + 1, _KNOWN + 1 + len(frequent.words))
    customers = totals[0, places].astype(np.int64)
    totals[0, _KNOWN] += (customers > 0).sum()
    pull = (STRENGTH + DISCOUNT * totals[1, _ROOT]) / (totals[0, _KNOWN] + 1)
    totals[1, places] = seat(customers, np.full(len(customers), pull), np.random.default_rng(len(customers)))
    totals[1, _ROOT] += totals[1, places].sum()
    return totals


def answer(requests: DataFrame, totals: np.ndarray, frequent: FrequentWords) -> DataFrame:
    """For each request, the chance of its pairs in ``CHANCE_STEPS``, averaged over samples, and the training counts of its words."""
    shared = requests.sparkSession.sparkContext.broadcast((totals, frequent))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, frequent = shared.value
        for part, asked in _parts(batches):
            dishes = Dishes.of(asked)
            owner = frequent.owner(dishes.words)
            present = (totals[0, :CONTEXTS] + STRENGTH)[dishes.context]
            back_off = (STRENGTH + DISCOUNT * totals[1, :CONTEXTS])[dishes.context] / present
            mean = np.zeros(len(dishes.count))
            for i, (tables, _, chance) in enumerate(sample_seating(dishes, totals, owner, BURN_IN + SAMPLES, part)):
                if i >= BURN_IN:
                    mean += ((dishes.count - DISCOUNT * tables) / present + back_off * chance[dishes.word]) / SAMPLES
            chances = np.rint(np.minimum(-np.log10(mean) * CHANCE_STEPS, 65535)).astype(np.uint16)[dishes.asked_pairs]
            seen = np.bincount(dishes.word, dishes.count, len(dishes.words)).astype(np.int64)
            seen[owner >= 0] = totals[0, _KNOWN + 1 + len(frequent.words) + owner[owner >= 0]]
            seen = seen[dishes.asked_words]

            def cut(values: np.ndarray, like: str, width: int) -> pa.Array:
                ends = np.cumsum([0, *(len(x) // width for x in asked.field(like).to_pylist())])
                return pa.array([values[a:b].tobytes() for a, b in zip(ends, ends[1:])], pa.binary())

            yield pa.RecordBatch.from_arrays(
                [asked.field("block"), pa.array([part] * len(asked), pa.int32()), cut(chances, "contexts", 2), cut(seen, "words", 8)],
                names=["block", "part", "chances", "seen"])

    return requests.mapInArrow(run, _ANSWER)


def add_up(blocks: DataFrame, answers: DataFrame, train_tokens: int, known_words: int, frequent: FrequentWords) -> DataFrame:
    """Per document: tokens, known tokens, and the log10 scores of the smoothed unigram baseline and the model."""
    shared = blocks.sparkSession.sparkContext.broadcast(frequent)

    def run(_: tuple, block: pa.Table, answers: pa.Table) -> pa.Table:
        answers = answers.sort_by("part")
        chances = np.frombuffer(b"".join(answers.column("chances").to_pylist()), np.uint16) / -CHANCE_STEPS
        seen = np.frombuffer(b"".join(answers.column("seen").to_pylist()), np.int64)
        row = {c: block.column(c)[0].values.to_numpy(zero_copy_only=False) for c in ("lengths", "vocabulary", "tokens")}
        _, pairs = shared.value.pairs(row["vocabulary"], row["tokens"])
        words = pairs // CONTEXTS
        _, place = np.unique(pairs, return_inverse=True)
        starts = np.concatenate([[0], np.cumsum(row["lengths"])[:-1]])
        base = np.log10((seen + 0.5) / (train_tokens + 0.5 * (known_words + 1)))
        total = lambda values: np.add.reduceat(values, starts)
        return pa.table({"doc_id": block.column("doc_id")[0].values, "held_out": block.column("held_out")[0].values,
                         "n_tokens": row["lengths"].astype(np.int64), "n_known": total((seen > 0)[words].astype(np.int64)),
                         "base_score": total(base[words]), "score": total(chances[place])})

    return (blocks.groupBy("block")
            .cogroup(answers.groupBy("block")).applyInArrow(
                run, "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double"))


def score_texts(docs: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``held_out``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score``, ``score``.

    The model learns from documents for which ``held_out`` is false or null. Tokens are words with A-Z lower-cased, and one end.
    Null and empty texts consist of the end alone. Rows that repeat an id are scored, and learnt from, one by one.
    Perplexity is ``10 ** (-score / n_tokens)``.
    """
    blocks = stage(read_blocks(docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"),
                                           F.coalesce(held_out, F.lit(False)).alias("held_out"))), "token-blocks")
    count = blocks.count()
    parts = max(1, count // 2)
    frequent = frequent_words(blocks, count)
    requests = stage(ask(blocks, parts, frequent).repartition(parts, "part").groupBy("part").agg(F.array_sort(F.collect_list(
        F.struct("block", "words", "sizes", "contexts", "counts"))).alias("requests")), "word-requests")
    totals = None
    # The pieces of a frequent word learn of each other between sweeps only, so these take more of them.
    for _ in range(SWEEPS + 2 if len(frequent.words) else SWEEPS):
        totals = restaurant_totals(requests, totals, frequent)
    train_tokens, known_words = int(totals[0, :CONTEXTS].sum()), int(totals[0, _KNOWN])
    return add_up(blocks, answer(requests, totals, frequent), train_tokens, known_words, frequent).select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(train_tokens).cast("long").alias("train_tokens"), "base_score", "score")
