"""Model outputs to probabilities and labels."""

from pyspark.sql import Column
from pyspark.sql import functions as F

PENDING = -1.0
THRESHOLD = 0.85


def softmax_fake(logits: Column) -> Column:
    """Softmax probability of class 1 over two logits, in double.

    Computed as 1 / (1 + exp(z0 - z1)), which equals the max-shifted softmax and
    cannot overflow to NaN. Null logits, a length other than 2, or a NaN or null
    element give null.
    """
    # ``get`` gives null for a missing element where ``getItem`` raises under ANSI mode.
    z0, z1 = F.get(logits, 0), F.get(logits, 1)
    ok = (F.size(logits) == 2) & z0.isNotNull() & z1.isNotNull() & ~F.isnan(z0) & ~F.isnan(z1)
    prob = F.lit(1.0) / (F.lit(1.0) + F.exp(z0 - z1))
    return F.when(logits.isNotNull() & ok & ~F.isnan(prob), prob)


def sigmoid(z: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-z))


def is_valid(prob: Column) -> Column:
    """A usable score: neither null nor NaN."""
    return prob.isNotNull() & ~F.isnan(prob)


def label(prob: Column, threshold: float = THRESHOLD) -> Column:
    """'Fake' when prob > threshold, compared in double before any cast, else 'True'."""
    return F.when(prob.cast("double") > F.lit(float(threshold)), F.lit("Fake")).otherwise(F.lit("True"))


def is_pending(prob_fake: Column) -> Column:
    """A stored row waits for a score when prob_fake is null or -1.0."""
    return prob_fake.isNull() | (prob_fake.cast("double") == F.lit(PENDING))


def is_scored(prob_fake: Column) -> Column:
    """A stored row counts as scored when prob_fake is at least 0; NaN is no score."""
    return is_valid(prob_fake) & (prob_fake.cast("double") >= F.lit(0.0))


def standin_logits(text: Column) -> Column:
    """Deterministic stand-in model with no predictive meaning.

    h = first four hex digits of md5(text) as an integer; logits [0, (h - 32768) / 8192].
    """
    h = F.conv(F.substring(F.md5(text), 1, 4), 16, 10).cast("double")
    return F.array(F.lit(0.0), (h - F.lit(32768.0)) / F.lit(8192.0))
