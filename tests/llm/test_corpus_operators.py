"""Every corpus operator on odd rows, and against brute force, an exact library or a law it must obey."""

import math
import os
import random
import re
from collections import Counter
from itertools import combinations

import pytest
import tiktoken
from pyspark.sql import functions as F

from vitalpanel.llm import (boilerplate, decontamination, language_id, language_model, near_duplicates,
                            quality_rules, queries, secret_scan, sharding, tokenization)

LABELS = [(0, 1), (1, 1), (2, 1), (7, 0), (10, 0), (None, 1)]


def labels(spark):
    return spark.createDataFrame(LABELS, "doc_id long, quality int")


def operators(spark):
    bench = spark.createDataFrame([(1, "word1 of the 1 kind word2 of the 2 kind word3 of the 3 kind"), (2, None), (3, "")], "item_id long, text string")
    trusted = labels(spark).where("quality = 1").select("doc_id")
    return {
        "encode": lambda d: tokenization.decode_tokens(tokenization.encode_texts(d, queries.bpe_ranks()), queries.bpe_ranks()),
        "score": lambda d: language_model.score_texts(d, F.col("doc_id") % 5 == 1),
        "secrets": secret_scan.find_secrets,
        "shards": lambda d: sharding.assign_shards(d, sharding.even_tree(7), sharding.even_tree(8)),
        "contamination": lambda d: decontamination.find_contamination(d, bench),
        "near": near_duplicates.near_duplicates,
        "rules": lambda d: quality_rules.judge_quality(d, trusted),
        "lines": boilerplate.remove_boilerplate,
        "languages": lambda d: language_id.identify_languages(d, language_id.train_language_model(d)),
    }


def test_languages_equal_brute_force(spark, monkeypatch):
    """Also when a text's cells fall into several blocks and its neighbours into other batches."""
    draw = random.Random(11)
    texts = [letters[0] + "".join(draw.choice(letters) for _ in range(draw.randrange(400))) for _ in range(40) for letters in ("abc d", "bcd é", "xyz ж")]
    docs = spark.createDataFrame([(text, str(i % 3)) for i, text in enumerate(texts)], "text string, lang string")
    model = language_id.train_language_model(docs)
    monkeypatch.setattr(language_id, "BLOCK_CELLS", 50)
    monkeypatch.setattr(language_id, "BATCH_CHARACTERS", 900)
    languages, chances = language_id.predict_languages(model, [*texts, None, "", "12 3"])
    for text, language, chance in zip(texts, languages, chances):
        scores = [model.log_priors[k] + sum(float(model.log_probabilities[b, k]) for b in language_id.character_buckets(text)) for k in range(3)]
        total = sum(math.exp(score - max(scores)) for score in scores)
        assert chance == pytest.approx(1 / total) and scores[model.languages.index(language)] == pytest.approx(max(scores))
    assert list(languages[-3:]) == ["und"] * 3 and not chances[-3:].any()


def test_streamed_decoding_joins_split_characters():
    tokens = [bytes([i]) for i in range(256)]
    assert list(tokenization.decode_stream(tokens, "é😀".encode(), chunk=1))[-2] == "😀"


def test_near_duplicates_equal_brute_force(spark):
    texts = [" ".join(f"w{(i * k) % 97}" for i in range(60 + j)) for k in (1, 5, 11) for j in (0, 2, 4, 30)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    sets = [{tuple(w[i:i + 2]) for i in range(len(w) - 1)} for w in map(str.split, texts)]
    group = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    got = {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(docs, words=2).collect()}
    assert [got[i] for i in range(len(texts))] == group


def test_links_that_no_first_document_shares(spark):
    """A chain in which only neighbours are linked ends up in one group."""
    words = [f"w{i}" for i in range(260)]
    docs = spark.createDataFrame([(i, " ".join(words[i * 10:i * 10 + 101])) for i in range(16)], "doc_id long, text string")
    assert {r.component_id for r in near_duplicates.near_duplicates(docs, words=2).collect()} == {0}


def test_copies_among_unrelated_texts_that_share_bands(spark):
    """Many short texts over few words agree on whole bands by chance; each still finds its copy."""
    draw = random.Random(3)
    texts = []
    for _ in range(400):
        words = draw.sample(range(120), 80)
        texts += [" ".join(f"w{w}" for w in some) for some in (words[:75], words[5:])]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(docs, words=1).collect()}
    sets = [set(text.split()) for text in texts]
    apart = [(a, b) for a, b in combinations(range(len(texts)), 2)
             if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and got[a] != got[b]]
    assert apart == []


def test_contamination_equals_brute_force(spark):
    item = [f"b{i}" for i in range(20)]
    docs = {0: ["x", *item[2:15], "y"], 1: item[:12], 2: ["q", "b3", "short", "item", "z"], 3: item * 2, 4: ["n"] * 300 + item[:13]}
    found = decontamination.find_contamination(
        spark.createDataFrame([(k, " ".join(v).upper()) for k, v in docs.items()], "doc_id long, text string"),
        spark.createDataFrame([(7, " ".join(item)), (10, "short, item")], "item_id long, text string"))
    got = {r.doc_id: (r.n_hit, r["items"], r.contaminated) for r in found.collect()}
    assert got == {0: (13, ["7"], True), 1: (0, [], False), 2: (2, ["10"], True), 3: (40, ["7"], True), 4: (13, ["7"], False)}


def test_secrets_link_weak_parts_only_near_complementary_ones(spark):
    """The credentials below are made up for this test."""
    key, access = "aB3" + "xY7z" * 9 + "Q", "AKIA" + "TESTTESTTEST"
    docs = spark.createDataFrame([(0, f"id {access} key {key} at s3.amazonaws.com"), (1, f"key {key} at s3.amazonaws.com"),
                                  (2, f"id {access}" + " far" * 500 + f" {key}"), (3, "é token: 'abcdefgh' token=short"),
                                  (4, f"key {key} and {key}"), (5, "secret=abcdefgh at s3.amazonaws.com"),
                                  (6, f"key {key}" + " far" * 500 + " s3.amazonaws.com")], "doc_id long, text string")
    got = {r.doc_id: r for r in secret_scan.find_secrets(docs).select(
        "doc_id", secret_scan.span_list(F.col("base")).alias("base"), secret_scan.span_list(F.col("linked")).alias("linked")).collect()}
    assert got[0].linked.startswith("linked_key:24:64,linked_endpoint:68:") and not got[2].linked
    assert got[1].linked == "linked_key:4:44,linked_endpoint:48:64" and got[5].linked == "linked_endpoint:19:35"
    assert not got[4].linked and not got[6].linked
    assert got[3].base == "assign:2:18"


def test_secrets_of_other_services_equal_brute_force(spark):
    """Parts of made-up credentials at random distances; a part counts when one with another role starts close enough."""
    parts = {"linked_key": ("key", ["aB3" + "xY7z" * 6, "Zz9_" * 16 + "=="]), "linked_endpoint": ("endpoint", ["db.files.windows.net", "mysql://db.example"]),
             "linked_identifier": ("identifier", ["user: ann", "client_id=77ab"]), "assign": ("key", ["password=abcdefgh"])}
    draw, texts, wanted = random.Random(2), [], []
    for _ in range(60):
        text, placed = "", []
        for kind in draw.choices(list(parts), k=4):
            text += " so" * draw.randrange(1, 200) + " "
            value = draw.choice(parts[kind][1])
            placed.append((len(text), kind, len(text) + len(value)))
            text += value
        open_nothing = {"linked_endpoint", "linked_identifier"}
        texts.append(text)
        wanted.append(",".join(f"{kind}:{start}:{end}" for start, kind, end in placed if kind != "assign" and any(
            abs(start - other) <= secret_scan.SCOPE and parts[kind][0] != parts[role][0] and not {kind, role} <= open_nothing for other, role, _ in placed)))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.linked for r in secret_scan.find_secrets(docs).select("doc_id", secret_scan.span_list(F.col("linked")).alias("linked")).collect()}
    assert [got[i] for i in range(len(texts))] == wanted and any(wanted) and not all(wanted)


def test_a_new_shard_takes_rows_only_into_itself(spark):
    docs = spark.range(5000).select(F.col("id").alias("doc_id"), F.lit("t").alias("text"))
    for count in (3, 40, 41):
        rows = sharding.assign_shards(docs, sharding.even_tree(count), sharding.even_tree(count + 1)).toPandas()
        assert set(rows.grown_shard[rows.shard != rows.grown_shard]) == {count}
        assert all(sorted(g.slot) == list(range(len(g))) for _, g in rows.groupby("shard"))
    tree = [sharding.Shard(0, 0, 0, 3.0), sharding.Shard(1, 1, 0, 1.0)]
    assert 0.7 < (sharding.assign_shards(docs, tree).toPandas().shard == 0).mean() < 0.8


def test_shared_lines_go_but_copies_stay(spark):
    own = [(i, f"a text of its own, number {i}, that is long enough\nsubscribe now", f"site{i}") for i in range(12)]
    copies = [(100 + i, "the same page\nsubscribe now", f"site{i}") for i in range(12)]
    docs = spark.createDataFrame(own + copies, "doc_id long, text string, source string")
    got = {r.doc_id: r.text for r in boilerplate.remove_boilerplate(docs).collect()}
    assert all("subscribe" not in got[i] and "own" in got[i] for i in range(12))
    assert all(got[100 + i] == copies[i][1] for i in range(12))


def test_held_out_accuracy_and_scores(spark):
    """On the documents of the smallest data folder."""
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = queries.read(spark, folder, "documents")
    languages = queries.identify_languages(spark, folder).where("held_out").join(docs, "doc_id").select((F.col("lang") == F.col("lang_pred")).cast("int"))
    assert languages.groupBy().avg().first()[0] > 0.9
    scored = language_model.score_texts(docs, queries.fold(5) == 1).toPandas()
    held = scored[scored.held_out]
    assert held.score.sum() > held.base_score.sum()
    counts = Counter(w for r in docs.where(queries.fold(5) != 1).collect() for w in [*re.findall(rb"[^\x20\x09-\x0D]+", r.text.encode().lower()), b""])
    assert set(scored.train_tokens) == {sum(counts.values())}


@pytest.mark.parametrize("piece", ["a" * 5_000, "ab" * 3_000, "=" * 3_001, "\u00e9" * 2_500, "qzjxkvbw" * 700, "thequickbrownfox" * 300])
def test_long_pieces_are_encoded_as_by_the_library(piece):
    tokens = tokenization.parse_ranks(queries.bpe_ranks())
    library = tiktoken.Encoding("library", pat_str=tokenization.SPLIT_PATTERN, special_tokens={},
                                mergeable_ranks={token: rank for rank, token in enumerate(tokens)})
    ids = list(tokenization.Transducer(tokens).stream(piece.encode()))
    assert ids == library.encode_ordinary(piece)
    assert "".join(tokenization.decode_stream(tokens, ids, chunk=7)) == piece
