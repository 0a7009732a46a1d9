"""Text quality without hand-made labels: heuristics vote, a label model weighs them, a linear scorer learns.

Each heuristic labeller calls a text good or bad or abstains. How often they
agree shows how accurate each one is: expectation-maximisation estimates the
accuracies from the counts of vote patterns over all documents, and from these
how likely each pattern is to mean a good text. A logistic model on hashed words
and word shapes then learns these likelihoods, and so also judges texts on which
all labellers abstain.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .shared import computed_once, cut_lineage, text_hash

BUCKETS = 1 << 16
# Bound of the sample that the scorer learns from.
TRAIN_DOCS = 20_000


# A word right after itself.
AGAIN = r"(?<!\S)(\S++)(?=\s+\1(?!\S))"
LABELLERS = 10


def votes_on(text: Column) -> Column:
    """The labellers' votes on a text, as an array: 1 good, 0 bad, -1 abstain."""

    def vote(value: Column, bad: Callable[[Column], Column], good: Callable[[Column], Column]) -> Column:
        return computed_once(value, lambda v: F.when(bad(v), 0).when(good(v), 1).otherwise(-1))

    def labellers(seen: Column) -> Column:
        # Signs are counted in what is left of the text without its letters, which is far shorter.
        signs, words, lines = seen["signs"], F.greatest(seen["words"], F.lit(1)), seen["lines"]
        length = F.greatest(F.length(text), F.lit(1))
        count = lambda where, pattern: F.regexp_count(where, F.lit(pattern))
        return F.array(
            vote(count(signs, r"[^\p{N}\s.,;:'\"()\-]") / length, lambda v: v > 0.05, lambda v: v < 0.01),
            vote(count(text, r"\p{Lu}") / length, lambda v: v > 0.25, lambda v: v < 0.06),
            vote(1 - F.length(signs) / length, lambda v: v < 0.6, lambda v: v > 0.75),  # letters
            vote(count(signs, "[!?]{2}") / words, lambda v: v > 0.1, lambda v: v < 0.01),
            vote(count(signs, " [|>»·] ") / words, lambda v: v > 0.1, lambda v: v < 0.01),  # menus
            vote(length / words, lambda v: (v < 3) | (v > 14), lambda v: v.between(4, 9)),
            vote(1 - F.size(F.array_distinct(lines)) / F.greatest(F.size(lines), F.lit(1)), lambda v: v > 0.3, lambda v: v < 0.05),
            vote(count(text, AGAIN) / words, lambda v: v > 0.2, lambda v: v < 0.02),
            vote(seen["distinct"] / words, lambda v: v < 0.15, lambda v: v > 0.25),
            vote(seen["words"], lambda v: v == 0, lambda v: v > 50),
        )

    seen = F.struct(
        F.regexp_replace(text, r"\p{L}++", "").alias("signs"),
        F.regexp_count(text, F.lit(r"\S++")).alias("words"),
        F.size(F.array_distinct(F.split(text, " "))).alias("distinct"),
        F.filter(F.split(text, "\n"), lambda x: F.trim(x) != "").alias("lines"),
    )
    return computed_once(seen, labellers)


@dataclass
class LabelModel:
    """Chance of a good text, and for each labeller how it votes on bad and on good texts. Abstaining says nothing."""

    good: float
    votes: np.ndarray  # labeller x text (bad, good) x vote (bad, good)

    def posterior(self, patterns: np.ndarray) -> np.ndarray:
        """Chance of a good text for each row of votes."""
        logs = np.log([1 - self.good, self.good])[None, :].repeat(len(patterns), axis=0)
        for k in range(patterns.shape[1]):
            cast = patterns[:, k] >= 0
            logs[cast] += np.log(self.votes[k][:, patterns[cast, k]]).T
        return 1 / (1 + np.exp(np.clip(logs[:, 0] - logs[:, 1], -50, 50)))


def fit_label_model(patterns: np.ndarray, counts: np.ndarray, rounds: int = 100) -> LabelModel:
    """Expectation-maximisation over counted vote patterns.

    It starts from the belief that a text is bad if any labeller says so: most of
    them look for one kind of defect, and a text seldom has several.
    """
    share = np.where((patterns == 0).any(axis=1), 0.1, 0.9)
    model = LabelModel(0.5, np.full((patterns.shape[1], 2, 2), 0.5))
    for _ in range(rounds):
        weight = np.stack([counts * (1 - share), counts * share])
        votes = np.stack([[weight[:, patterns[:, k] == v].sum(axis=1) + 1 for v in (0, 1)] for k in range(patterns.shape[1])])
        votes = votes.transpose(0, 2, 1)
        model = LabelModel(float((weight[1].sum() + 1) / (weight.sum() + 2)), votes / votes.sum(axis=2, keepdims=True))
        before, share = share, model.posterior(patterns)
        if np.abs(share - before).max(initial=0) < 1e-6:
            break
    return model


def features(text: Column) -> Column:
    """Words, word shapes and repetitions. In a shape, runs of capitals, small letters and digits are one sign each."""
    shape = text
    for pattern, sign in ((r"\p{Ll}++", "a"), (r"[\p{Lo}\p{Lm}]+", "a"), (r"\p{Lu}+", "A"), (r"\p{N}+", "0")):
        shape = F.regexp_replace(shape, pattern, sign)
    shapes = F.transform(F.split(shape, r"\s+"), lambda s: F.concat(F.lit("="), s))
    return F.concat(F.split(F.lower(text), r"\s+"), shapes, F.array_repeat(F.lit("=again"), F.regexp_count(text, F.lit(AGAIN))))


def train(docs: DataFrame, max_docs: int = TRAIN_DOCS) -> tuple[LabelModel, PipelineModel | None]:
    """Fit the label model on all of ``docs`` (doc_id, text), and the scorer on at most ``max_docs`` distinct texts.

    Null counts as an empty text. Repeated rows each count for the label model. Without rows there is no scorer.
    """
    text = F.coalesce("text", F.lit(""))
    voted = cut_lineage(docs.select("doc_id", text_hash(text).alias("text_key"), votes_on(text).alias("votes")))
    counted = voted.groupBy("votes").count().collect()  # at most three to the power of the labellers
    patterns = np.array([r.votes for r in counted], np.int64).reshape(-1, LABELLERS)
    model = fit_label_model(patterns, np.array([r["count"] for r in counted], float))
    if not counted:
        return model, None
    known = docs.sparkSession.createDataFrame(
        [(r.votes, float(p)) for r, p in zip(counted, model.posterior(patterns), strict=True)], "votes array<int>, good double"
    )
    chosen = voted.groupBy("text_key").agg(F.min("doc_id").alias("doc_id"), F.first("votes").alias("votes"))
    chosen = chosen.orderBy(F.xxhash64("text_key")).limit(max_docs).join(F.broadcast(known), "votes")
    texts = docs.select("doc_id", text.alias("text"), text_hash(text).alias("text_key"))
    sample = texts.join(F.broadcast(chosen.select("doc_id", "text_key", "good")), ["doc_id", "text_key"]).limit(max_docs)
    hashing = HashingTF(inputCol="tokens", outputCol="counts", numFeatures=BUCKETS)
    even = Normalizer(inputCol="counts", outputCol="features", p=2.0)
    rows = even.transform(hashing.transform(sample.select("good", features(F.col("text")).alias("tokens"))))
    # A text that is good with chance g counts as a good one g times, and as a bad one otherwise.
    sides = F.array(F.struct(F.lit(1.0).alias("label"), F.col("good").alias("w")), F.struct(F.lit(0.0).alias("label"), (1 - F.col("good")).alias("w")))
    rows = cut_lineage(rows.select("features", F.explode(sides).alias("s")).select("features", "s.*").filter("w > 0.001"))
    linear = LogisticRegression(weightCol="w", regParam=1e-4, maxIter=30).fit(rows)
    return model, PipelineModel([hashing, even, linear])


def score(docs: DataFrame, scorer: PipelineModel | None, min_score: float = 0.5) -> DataFrame:
    """(doc_id, score, keep) for every row of ``docs`` (doc_id, text): the chance of a good text, and whether it is enough.

    Null and empty texts are scored as texts without words. Without a scorer no text is kept or has a score.
    """
    if scorer is None:
        return docs.select("doc_id", F.lit(None).cast("double").alias("score"), F.lit(False).alias("keep"))
    rows = docs.select("doc_id", features(F.coalesce("text", F.lit(""))).alias("tokens"))
    found = scorer.transform(rows).select("doc_id", vector_to_array("probability")[1].alias("score"))
    return found.withColumn("keep", F.col("score") >= min_score)
