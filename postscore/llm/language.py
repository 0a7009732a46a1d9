"""Language of each word and document, by a linear-chain conditional random field.

Words are scored for each language by hashed features: affixes, character
n-grams, and the word itself (a lexicon). Learned transitions carry what the
neighbours say, so a short or shared word takes the language around it, while a
passage in another language keeps its own. Forward-backward gives each word a
probability for each language; a document's language is that of most of its text.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .shared import held_out, sample_by_class, texts_within

UNKNOWN = "und"
BUCKETS = 1 << 18
# Bound of the training sample: documents of each language.
TRAIN_DOCS = 250
# Mean words before training text changes its source, and words of a training sequence.
RUN_WORDS, SEQUENCE_WORDS = 20, 64
EPOCHS, RATE = 4, 0.3
# Characters and words that are worked on at once.
CHARS_AT_ONCE, WORDS_AT_ONCE = 1 << 19, 1 << 20
# No letters are assigned beyond.
CODE_POINTS = 0x40000


@dataclass
class Model:
    languages: list[str]
    weights: np.ndarray  # hashed feature x language
    transitions: np.ndarray  # language x next language, as weights


@cache
def letters() -> tuple[np.ndarray, np.ndarray]:
    """For each code point: whether it is a letter, and its lower case."""
    points = [chr(i) for i in range(CODE_POINTS)]
    lower = [p.lower() for p in points]
    return np.array([p.isalpha() for p in points]), np.array([ord(x) if len(x) == 1 else ord(p) for p, x in zip(points, lower, strict=True)], np.uint32)


def _hashed(kind: int, *values: np.ndarray) -> np.ndarray:
    h = np.full(values[0].shape, kind + 1, np.uint64)
    for v in values:
        h = (h ^ v) * np.uint64(0x9E3779B97F4A7C15)
        h ^= h >> np.uint64(29)
    return (h >> np.uint64(20)).astype(np.int64) % BUCKETS


def word_features(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Features of all words of some texts: (text of each word, affix and lexicon features, n-gram features, first n-gram).

    A word is a run of letters. Affix and lexicon features are a matrix with a
    row for each word; n-grams are a flat list, in which each word has one for
    each of its letters, from the place given last.
    """
    is_letter, lower = letters()
    codes = np.frombuffer("\n".join([*texts, ""]).encode("utf-32-le", "replace"), np.uint32)
    codes = np.minimum(codes, CODE_POINTS - 1)
    inside = is_letter[codes]
    edge = np.diff(inside.astype(np.int8), prepend=0, append=0)
    starts, ends = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
    bounds = np.cumsum([len(t) + 1 for t in texts])
    of_text = np.searchsorted(bounds, starts, "right")
    if not starts.size:
        return of_text, np.zeros((0, 5), np.int64), np.zeros(0, np.int64), starts
    chars = np.where(inside, lower[codes], 0).astype(np.uint64)
    at = np.flatnonzero(inside)
    first = np.concatenate(([0], np.cumsum(ends - starts)[:-1]))
    place = np.arange(len(at)) - np.repeat(first, ends - starts)
    powers = np.cumprod(np.full(int(place.max()) + 1, 0x100000001B3, np.uint64))
    whole = np.add.reduceat(chars[at] * powers[place], first)
    zero = np.uint64(0)
    second, third = (np.where(starts + k < ends, chars[np.minimum(starts + k, ends - 1)], zero) for k in (1, 2))
    last2, last3 = (np.where(ends - k >= starts, chars[np.maximum(ends - k, starts)], zero) for k in (2, 3))
    affixes = np.stack(
        [
            _hashed(0, whole),
            _hashed(1, chars[starts], second),
            _hashed(2, chars[starts], second, third),
            _hashed(3, chars[ends - 1], last2),
            _hashed(4, chars[ends - 1], last2, last3),
        ],
        axis=1,
    )
    # Three characters around each letter; what is no letter counts as the word's edge.
    around = np.concatenate(([zero], chars, [zero]))
    return of_text, affixes, _hashed(5, around[at], around[at + 1], around[at + 2]), first


def emissions(model: Model, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """(text of each word, score of each word for each language), in pieces that bound the memory."""
    of_text, scores, held, size, base = [], [], [], 0, 0
    for i, t in enumerate(texts):
        held.append(t)
        size += len(t)
        if size >= CHARS_AT_ONCE or i == len(texts) - 1:
            where, affixes, grams, first = word_features(held)
            if len(first):
                score = np.add.reduceat(model.weights[grams], first)
                for k in range(affixes.shape[1]):
                    score += model.weights[affixes[:, k]]
                of_text.append(where + base)
                scores.append(score)
            base, held, size = i + 1, [], 0
    if not scores:
        return np.zeros(0, np.int64), np.zeros((0, len(model.languages)), np.float32)
    return np.concatenate(of_text), np.concatenate(scores)


def posteriors(scores: np.ndarray, lengths: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Probability of each language for each word, by forward-backward over many sequences side by side.

    ``scores`` holds the words of all sequences, one after another; ``lengths`` their numbers of words.
    """
    emit = np.exp(scores - scores.max(axis=1, keepdims=True))
    move = np.exp(transitions - transitions.max()).astype(emit.dtype)
    order = np.argsort(-lengths, kind="stable")
    starts = (np.cumsum(lengths) - lengths)[order]
    sizes = lengths[order]
    active = np.searchsorted(-sizes, -np.arange(sizes[0] if len(sizes) else 0), "left")  # sequences longer than t
    forward, backward = np.empty_like(emit), np.ones_like(emit)
    for t, n in enumerate(active):
        at = starts[:n] + t
        now = emit[at] if t == 0 else (forward[at - 1] @ move) * emit[at]
        forward[at] = now / now.sum(axis=1, keepdims=True)
    for t in range(len(active) - 1, 0, -1):
        at = starts[: active[t]] + t
        now = (backward[at] * emit[at]) @ move.T
        backward[at - 1] = now / now.sum(axis=1, keepdims=True)
    both = forward * backward
    return both / both.sum(axis=1, keepdims=True)


def train(texts: list[str], labels: list[str], seed: int = 7) -> Model:
    """Fit the field on texts with one language each.

    The texts are cut into short runs of words and strung together at random,
    so that sequences switch language and the transitions can be learned. Plain
    gradient ascent on the likelihood of the words' languages, with a step size
    for each weight.
    """
    languages = sorted(set(labels))
    of_text, affixes, grams, first = word_features(texts)
    model = Model(languages, np.zeros((BUCKETS, len(languages)), np.float32), np.zeros((len(languages),) * 2, np.float32))
    if not len(first) or len(languages) < 2:
        return model
    rng = np.random.default_rng(seed)
    gold = np.searchsorted(languages, labels)[of_text]
    n_grams = np.diff(np.append(first, len(grams)))
    cut = (rng.random(len(gold)) < 1 / RUN_WORDS) | np.append(True, of_text[1:] != of_text[:-1])
    runs = np.split(np.arange(len(gold)), np.flatnonzero(cut)[1:])
    squares, move_squares = np.full_like(model.weights, 1e-6), np.full_like(model.transitions, 1e-6)
    for _ in range(EPOCHS):
        words = np.concatenate([runs[i] for i in rng.permutation(len(runs))])
        for batch in np.array_split(words, -(-len(words) // (256 * SEQUENCE_WORDS))):
            lengths = np.full(-(-len(batch) // SEQUENCE_WORDS), SEQUENCE_WORDS)
            lengths[-1] = len(batch) - lengths[:-1].sum()
            own = np.repeat(np.arange(len(batch)), n_grams[batch])
            begin = np.cumsum(n_grams[batch]) - n_grams[batch]
            used = grams[np.arange(len(own)) - begin[own] + first[batch][own]]
            score = np.add.reduceat(model.weights[used], begin) + model.weights[affixes[batch]].sum(axis=1)
            share = posteriors(score, lengths, model.transitions)
            error = np.eye(len(languages), dtype=np.float32)[gold[batch]] - share
            features = np.concatenate([used, affixes[batch].ravel()])
            rows = np.concatenate([own, np.repeat(np.arange(len(batch)), affixes.shape[1])])
            for k in range(len(languages)):
                step = np.bincount(features, error[rows, k], BUCKETS).astype(np.float32) / len(batch)
                squares[:, k] += step**2
                model.weights[:, k] += RATE * step / np.sqrt(squares[:, k])
            inner = np.flatnonzero(np.arange(1, len(batch)) % SEQUENCE_WORDS)
            seen, expected = np.zeros_like(model.transitions), share[inner].T @ share[inner + 1]
            np.add.at(seen, (gold[batch][inner], gold[batch][inner + 1]), 1)
            step = (seen - expected) / len(batch)
            move_squares += step**2
            model.transitions += RATE * step / np.sqrt(move_squares)
    return model


def fit(docs: DataFrame, per_language: int = TRAIN_DOCS) -> Model:
    """Learn from ``docs`` (doc_id, text, lang): at most ``per_language`` documents of each language, never held-out ones."""
    known = docs.filter(~held_out(F.col("doc_id")) & F.col("lang").isNotNull())
    ids = sample_by_class(known.select("doc_id", "lang"), "lang", per_language).select("doc_id").distinct()
    rows = known.join(F.broadcast(ids), "doc_id", "left_semi").filter("text is not null").select("text", "lang")
    sample = texts_within(rows, "lang").toPandas()
    sample = sample.sort_values(["lang", "text"])  # the order in which tasks end must not matter
    return train(sample.text.tolist(), sample.lang.tolist())


def predict(model: Model, texts: list[str]) -> tuple[list[str], list[float]]:
    """(language, score) of each text; the score is the share of its words in that language, as far as the model is sure."""
    found, sure = [UNKNOWN] * len(texts), [0.0] * len(texts)
    if model.languages:
        of_text, scores = emissions(model, texts)
        lengths = np.bincount(of_text, minlength=len(texts))
        share = posteriors(scores, lengths, model.transitions)
        held = np.flatnonzero(lengths)
        if held.size:
            mean = np.add.reduceat(share, (np.cumsum(lengths) - lengths)[held], dtype=np.float64) / lengths[held, None]
            for i, k, s in zip(held.tolist(), mean.argmax(axis=1).tolist(), mean.max(axis=1).tolist(), strict=True):
                found[i], sure[i] = model.languages[k], min(1.0, s)
    return found, sure


def language_of(model: Model, docs: DataFrame, text: str = "text") -> Column:
    """Column (lang string, score double) with the language of a text column of ``docs``.

    Null texts, and texts without a letter, are ``und`` with score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double")
    def identify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts, out, at = ["" if t is None else t for t in batch], [], 0
            while at < len(texts):
                end, size = at, 0
                while end < len(texts) and (end == at or size < 6 * WORDS_AT_ONCE):
                    size += len(texts[end])
                    end += 1
                out.append(pd.DataFrame(dict(zip(("lang", "score"), predict(shared.value, texts[at:end]), strict=True))))
                at = end
            yield pd.concat(out) if out else pd.DataFrame({"lang": pd.Series(dtype=str), "score": pd.Series(dtype=float)})

    return identify(F.col(text))


def keep_known_languages(docs: DataFrame, model: Model, min_score: float = 0.3) -> DataFrame:
    """The rows of ``docs`` that are mostly in a language the model knows, with all their columns as they were.

    Texts without letters go, and those where no language is likely for most
    words. Documents that mix two or three known languages stay.
    """
    rows = docs.select(F.struct("*").alias("_row"), "text")
    found = rows.select("_row", language_of(model, rows).alias("_found"))
    return found.filter((F.col("_found.lang") != UNKNOWN) & (F.col("_found.score") >= min_score)).select("_row.*")
