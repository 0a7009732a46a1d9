"""Toxicity by the nearest labelled examples, with the examples as evidence.

Texts are compared by the cosine of their TF-IDF vectors over all words. A word that
is tied to toxic examples weighs up to forty times as much, since a few insults would
otherwise be lost among the words of a long text. The examples lie in an inverted index whose
blocks know the largest weight of each term. A search skips the blocks that cannot reach
the nearest examples found so far, so its result is exact. The examples vote
by similarity, and votes are calibrated to the labels' true proportions.
"""

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from . import simhash_dedup
from .shared import held_out, sample_by_class, texts_within

# Bound of the examples to learn from: documents of each class.
EXAMPLES = 2000
NEIGHBOURS = 25
BLOCK = 64
# Terms that more than this share of the examples hold are compared with all examples at once.
COMMON = 1 / 16
# Texts that are compared at once.
TOGETHER = 256
# Largest factor for a word that is tied to toxic examples.
MOST_TELLING = 40
EVIDENCE = 3
WORD = re.compile(r"\w+")


# Terms of a text and their weights, as a vector of length 1.
Vector = tuple[np.ndarray, np.ndarray]


def ranges(start: np.ndarray, n: np.ndarray) -> np.ndarray:
    """The places start, start + 1, ... of ranges with ``n`` places each, one after another."""
    return np.repeat(start - np.cumsum(n) + n, n) + np.arange(n.sum())


class Postings:
    """Examples by term, in blocks of neighbouring examples.

    A common term has a weight for every example. Any other term has a list of blocks, each
    with the largest weight of the term in it, and for each block the examples and their weights.
    """

    def __init__(self, vectors: list[Vector], n_terms: int):
        terms = np.concatenate([np.zeros(0, np.int64), *(used for used, _ in vectors)])
        rows = np.repeat(np.arange(len(vectors)), [len(used) for used, _ in vectors])
        weights = np.concatenate([np.zeros(0, np.float32), *(w for _, w in vectors)])
        self.n = len(vectors)
        common = np.flatnonzero(np.bincount(terms, minlength=n_terms) > COMMON * self.n)
        self.common = np.full(n_terms, -1, np.int32)
        self.common[common] = np.arange(len(common))
        self.every = np.zeros((len(common), self.n), np.float32)
        dense = self.common[terms] >= 0
        self.every[self.common[terms[dense]], rows[dense]] = weights[dense]
        terms, rows, weights = terms[~dense], rows[~dense], weights[~dense]
        order = np.lexsort((rows, terms))
        terms, self.rows, self.weights = terms[order], rows[order].astype(np.int32), weights[order]
        held = np.flatnonzero(np.diff(terms, prepend=-1) | np.diff(self.rows // BLOCK, prepend=-1))
        self.start = np.append(held, len(terms))
        self.block = self.rows[held] // BLOCK
        self.upper = np.maximum.reduceat(self.weights, held) if len(held) else self.weights
        self.first = np.searchsorted(terms[held], np.arange(n_terms + 1))

    def nearest(self, queries: list[Vector], k: int, without: np.ndarray | None = None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each query (examples, similarities) of the k nearest and all that tie with the last; ``without`` leaves one out of each."""
        dense = np.zeros((len(queries), len(self.every)), np.float32)
        for row, (used, weights) in zip(dense, queries, strict=True):
            at = self.common[used]
            row[at[at >= 0]] = weights[at >= 0]
        blocks = np.arange(0, self.n, BLOCK)
        for i, (near, (used, weights)) in enumerate(zip(dense @ self.every, queries, strict=True)):
            left_out = slice(0) if without is None else without[i]
            near[left_out] = 0
            rare = self.common[used] < 0
            first, n = self.first[used[rare]], self.first[used[rare] + 1] - self.first[used[rare]]
            lists, factor = ranges(first, n), np.repeat(weights[rare], n)
            # What the other terms can add in each block at most.
            added = np.bincount(self.block[lists], factor * self.upper[lists], len(blocks))
            bounds = np.maximum.reduceat(near, blocks) + added
            reached = (bounds >= self.least(near, k))[self.block[lists]]
            lists, factor = lists[reached], factor[reached]
            n = self.start[lists + 1] - self.start[lists]
            at = ranges(self.start[lists], n)
            near = near + np.bincount(self.rows[at], self.weights[at] * np.repeat(factor, n), self.n)
            near[left_out] = 0
            rows = np.flatnonzero((near > 0) & (near >= self.least(near, k)))
            rows = rows[np.lexsort((rows, -near[rows]))]
            yield rows, near[rows]

    def least(self, near: np.ndarray, k: int) -> float:
        """Similarity that the k nearest reach, less a rounding error."""
        return float(np.partition(near, -k)[-k]) - 1e-6 if self.n >= k else 0.0


@dataclass
class Index:
    terms: dict[str, int]  # words that no example holds count as one last term
    idf: np.ndarray  # weight of each term
    examples: Postings  # similar ones side by side
    toxic: np.ndarray
    ids: list[str]
    share: float  # of toxic texts among all
    slope: float = 1.0
    offset: float = 0.0

    def vector(self, text: str | None) -> Vector | None:
        """Terms of a text and their TF-IDF weights; none for a text without a word of the examples."""
        counts = Counter(self.terms.get(w, len(self.terms)) for w in WORD.findall((text or "").lower()))
        if not counts.keys() - {len(self.terms)}:
            return None
        used = np.fromiter(counts.keys(), np.int64, len(counts))
        weights = (1 + np.log(np.fromiter(counts.values(), float, len(counts)))) * self.idf[used]
        return used, (weights / np.sqrt(weights @ weights)).astype(np.float32)

    def vote(self, near: np.ndarray, similarity: np.ndarray) -> float:
        return float(similarity @ self.toxic[near] / similarity.sum()) if len(near) else 0.0

    def scores(self, texts: list[str | None]) -> Iterator[tuple[float, list[tuple[str, float, bool]]]]:
        """For each text the probability that it is toxic, and the nearest examples as (id, similarity, toxic)."""
        for start in range(0, len(texts), TOGETHER):
            vectors = [self.vector(t) for t in texts[start : start + TOGETHER]]
            found = self.examples.nearest([v for v in vectors if v is not None], NEIGHBOURS)
            for v in vectors:
                near, similarity = next(found) if v is not None else ((), ())
                if not len(near):
                    yield self.share, []
                    continue
                evidence = [(self.ids[i], float(s), bool(self.toxic[i])) for i, s in zip(near[:EVIDENCE], similarity, strict=False)]
                yield calibrated(self.vote(near, similarity), self.slope, self.offset), evidence


def calibrated(vote: float, slope: float, offset: float) -> float:
    vote = min(max(vote, 0.01), 0.99)
    return float(1 / (1 + np.exp(-(slope * np.log(vote / (1 - vote)) + offset))))


def telling(bad: np.ndarray, good: np.ndarray, n_bad: int, n_good: int) -> np.ndarray:
    """Factor for the weight of terms that stand in so many toxic and clean examples: 1, and up to MOST_TELLING if tied to toxic ones.

    It grows with the log odds ratio, measured in its standard errors, so a rare word has to be one-sided to gain much.
    """
    ratio = np.log((bad + 0.5) / (n_bad + 1)) - np.log((good + 0.5) / (n_good + 1))
    return np.minimum(1 + np.maximum(ratio / np.sqrt(1 / (bad + 0.5) + 1 / (good + 0.5)), 0) ** 2, MOST_TELLING)


def build_index(texts: list[str], toxic: np.ndarray, ids: list[str], odds: float) -> Index:
    """Weigh the terms and the examples and calibrate the votes.

    ``odds`` says how many clean texts each clean example stands for, per toxic text that a toxic example stands for.
    """
    # Near copies of an example would outvote it: one of each group is enough.
    prints = np.array([simhash_dedup.fingerprint(t) for t in texts], np.int64).view(np.uint64)
    _, copies = simhash_dedup.stars(np.zeros(len(prints)), prints, simhash_dedup.MAX_DISTANCE)
    _, first = np.unique(prints, return_index=True)
    kept = [i for i in sorted(first.tolist()) if prints[i] not in set(copies.tolist())]
    texts, toxic, ids = [texts[i] for i in kept], toxic[kept], [ids[i] for i in kept]
    sets = [set(WORD.findall(t.lower())) for t in texts]
    bad, good = (Counter(w for s, t in zip(sets, toxic, strict=True) if t == side for w in s) for side in (1, 0))
    n, n_bad = len(texts), int(toxic.sum())
    terms = sorted(bad.keys() | good.keys())
    a, b = (np.array([side[w] for w in terms] + [0], float) for side in (bad, good))
    idf = (np.log((1 + n) / (1 + a + b)) + 1) * telling(a, b, n_bad, n - n_bad)
    share = (n_bad + 0.5) / (n_bad + odds * (n - n_bad) + 1)
    index = Index({w: i for i, w in enumerate(terms)}, idf, Postings([], len(idf)), toxic, ids, float(share))
    vectors = [index.vector(t) for t in texts]
    kept = [i for i, v in enumerate(vectors) if v is not None]
    # Examples whose main terms agree stand together, so that block bounds are tight.
    main = {i: vectors[i][0][np.lexsort((vectors[i][0], -vectors[i][1]))[:4]].tolist() for i in kept}
    kept.sort(key=main.get)
    vectors = [vectors[i] for i in kept]
    index = Index(index.terms, idf, Postings(vectors, len(idf)), toxic[kept].astype(np.float32), [ids[i] for i in kept], float(share))
    votes = np.array([index.vote(*found) for found in index.examples.nearest(vectors, NEIGHBOURS, np.arange(len(vectors)))])
    index.slope, index.offset = fit_calibration(votes, index.toxic, np.where(index.toxic == 1, 1.0, odds))
    return index


def fit_calibration(votes: np.ndarray, toxic: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve from votes to the share of toxic texts, by Newton's method."""
    if not len(votes):
        return 1.0, 0.0
    votes = np.clip(votes, 0.01, 0.99)
    x = np.stack([np.log(votes / (1 - votes)), np.ones(len(votes))], axis=1)
    beta, prior = np.array([1.0, 0.0]), np.array([1.0, 0.0])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        gradient = x.T @ (weight * (toxic - p)) - (beta - prior)
        beta = beta + np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + np.eye(2), gradient)
    return max(float(beta[0]), 0.05), float(beta[1])


def fit(docs: DataFrame, labels: DataFrame, examples: int = EXAMPLES) -> Index:
    """Index at most ``examples`` toxic and as many clean texts of ``docs`` (doc_id, text), as ``labels`` (doc_id, toxic) marks them.

    Held-out documents are never among them. A document labelled both ways counts as toxic.
    """
    marked = labels.filter("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    marked = marked.filter(~held_out(F.col("doc_id")))
    total = {r.toxic: r["count"] for r in marked.groupBy("toxic").count().collect()}
    chosen = sample_by_class(marked, "toxic", examples)
    rows = docs.select("doc_id", "text").filter("text is not null").join(F.broadcast(chosen), "doc_id")
    rows = rows.select(F.col("doc_id").cast("string").alias("id"), "text", "toxic").limit(4 * examples)
    rows = texts_within(rows, "toxic").toPandas()
    rows = rows.sort_values(["id", "text"])
    n_bad, n_good = max(1, (rows.toxic == 1).sum()), max(1, (rows.toxic == 0).sum())
    odds = (total.get(0, 0) / n_good) / max(total.get(1, 0) / n_bad, 1e-9) if total.get(1) else 1.0
    return build_index(rows.text.tolist(), rows.toxic.to_numpy(), rows.id.tolist(), odds)


def toxicity_of(index: Index, docs: DataFrame, text: str = "text") -> Column:
    """Column (score double, evidence array) for a text column of ``docs``.

    Null texts, empty ones and those without a word of any example get the share of toxic texts among all.
    """
    shared = docs.sparkSession.sparkContext.broadcast(index)

    @F.pandas_udf("score double, evidence array<struct<id: string, similarity: double, toxic: boolean>>")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = list(shared.value.scores(batch.tolist()))
            evidence = [[{"id": i, "similarity": s, "toxic": t} for i, s, t in e] for _, e in found]
            yield pd.DataFrame({"score": pd.Series([s for s, _ in found], dtype=float), "evidence": pd.Series(evidence, dtype=object)})

    return scored(F.col(text))
