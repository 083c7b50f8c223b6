"""Document quality from its text and from the company it keeps.

A logistic regression over hashed words gives each document's own evidence. A word can only count against a
document, so a short clean text is not held against its author for the words it lacks. Documents of one host, and of
one path on it, tend to be alike: the share of good documents per host is shrunk towards the corpus-wide
share, and that of each path towards its host's, the more so the fewer documents there are. How strongly is
estimated from how much hosts (or paths) differ beyond chance. A document's posterior adds to its own log
odds how far its path departs from the corpus, leaving out what the document itself told about the path.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Matrices
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalpanel.sources.staging import stage, staging_path

FEATURES = 1 << 17
LABELLED_SAMPLE = 20_000
#: Tasks over which the documents of a very large host are dealt.
PARTS = 8


def word_features(docs: DataFrame, text_col: str) -> DataFrame:
    """Replace the text by ``features``: which hashed words it has, and its share of distinct words in tenths."""
    tokens = F.filter(F.split(F.lower(F.coalesce(F.col(text_col), F.lit(""))), r"[\x20\x09-\x0D]+"), lambda w: w != "")
    variety = F.format_string("variety %d", F.floor(10 * F.size("distinct") / F.greatest(F.size("tokens"), F.lit(1))))
    hashing = HashingTF(inputCol="words", outputCol="features", numFeatures=FEATURES, binary=True)
    listed = docs.withColumn("tokens", tokens).drop(text_col).withColumn("distinct", F.array_distinct("tokens"))
    return hashing.transform(listed.withColumn("words", F.array_append("distinct", variety))).drop("tokens", "distinct", "words")


def train_classifier(docs: DataFrame, labels: DataFrame, sample: int = LABELLED_SAMPLE) -> LogisticRegressionModel | None:
    """Fit on documents (``id``, ``text``) whose ``id`` is in ``labels`` with ``good``, 0 or 1.

    At most ``sample`` labelled ids are used, chosen by their hash. Without a labelled document there is no model.
    """
    chosen = (labels.where(F.col("id").isNotNull() & F.col("good").isNotNull()).dropDuplicates(["id"])
              .orderBy(F.xxhash64("id"), "id").limit(sample))
    rows = stage(word_features(docs.join(F.broadcast(chosen), "id"), "text").select(F.col("good").cast("double"), "features"), "labelled")
    if rows.isEmpty():
        return None
    model = LogisticRegression(labelCol="good", regParam=0.0005, maxIter=40, standardization=False,
                              upperBoundsOnCoefficients=Matrices.dense(1, FEATURES, [0.0] * FEATURES)).fit(rows)
    # A fitted model holds its training summary and with it the session, which cannot always be sent to executors; a loaded one does not.
    path = staging_path(rows.sparkSession, "classifier")
    model.save(path)
    return LogisticRegressionModel.load(path)


def _shrunk(scores: DataFrame, keys: list[str], prior: str, out: str) -> DataFrame:
    """Add ``out``: the group's share of good documents without the document itself, shrunk towards ``prior``."""
    groups = scores.groupBy(*keys).agg(F.count("*").alias("size"), F.sum("chance").alias("good"), F.avg(prior).alias("centre"),
                                       F.coalesce(F.var_samp("chance"), F.lit(0.0)).alias("within"))
    share = F.col("good") / F.col("size")
    spread = groups.agg((F.sum(F.col("size") * (share - F.col("centre")) ** 2) / F.sum("size")).alias("seen"),
                        (F.sum("within") / F.sum("size")).alias("chance_part"),
                        F.avg(F.col("centre") * (1 - F.col("centre"))).alias("most"))
    strength = spread.select(F.least(F.lit(1e6), F.greatest(F.lit(1.0), F.col("most") / F.greatest(
        F.col("seen") - F.col("chance_part"), F.lit(1e-9)) - 1)).alias("strength")).first()
    weight = F.lit(strength["strength"] if strength["strength"] is not None else 1.0)
    left_out = (F.col("good") - F.col("chance") + weight * F.col(prior)) / (F.col("size") - 1 + weight)
    parts = groups.select(*keys, "size", "good", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))).alias("part"))
    dealt = scores.withColumn("part", F.pmod(F.xxhash64("id", "chance"), F.lit(PARTS)).cast("int"))
    return dealt.join(parts, [*keys, "part"]).withColumn(out, left_out).drop("size", "good", "part")


def _log_odds(share: Column) -> Column:
    bounded = F.least(F.greatest(share, F.lit(1e-6)), F.lit(1 - 1e-6))
    return F.log(bounded / (1 - bounded))


def score_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source",
                  path_col: str = "lang", label_id_col: str = "doc_id", good: Column | None = None,
                  sample: int = LABELLED_SAMPLE) -> DataFrame:
    """One row per document: ``doc_id``, ``text_score`` (from its words), ``score`` (posterior) and ``kept`` (0.5 or more).

    ``good`` is a condition over ``labels``, by default ``quality = 1``. Null and empty texts have no words and are judged by
    the regression's intercept and their path; null hosts and paths form groups of their own; equal rows get equal
    results. Labels of a single class give every text that class's chance. Without labelled documents nothing is learned:
    every text gets 0.5 and is kept. No documents give no rows.
    """
    wanted = F.col("quality") == 1 if good is None else good
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                       F.coalesce(F.col(host_col).cast("string"), F.lit("")).alias("host"),
                       F.coalesce(F.col(path_col).cast("string"), F.lit("")).alias("path"))
    model = train_classifier(rows.select("id", "text"), labels.select(F.col(label_id_col).alias("id"), wanted.cast("int").alias("good")), sample)
    judged = rows.withColumn("chance", F.lit(0.5)) if model is None else model.transform(word_features(rows, "text")).withColumn(
        "chance", vector_to_array("probability")[1])
    scores = stage(judged.select("id", "host", "path", "chance"), "text-scores")
    overall = scores.agg(F.avg("chance")).first()[0] or 0.5
    by_host = _shrunk(scores.withColumn("corpus", F.lit(overall)), ["host"], "corpus", "host_share")
    by_path = _shrunk(stage(by_host, "host-shares"), ["host", "path"], "host_share", "path_share")
    odds = _log_odds(F.col("chance")) + _log_odds(F.col("path_share")) - _log_odds(F.lit(overall))
    return (by_path.select(F.col("id").alias("doc_id"), F.col("chance").alias("text_score"), (1 / (1 + F.exp(-odds))).alias("score"))
            .withColumn("kept", F.col("score") >= 0.5))
