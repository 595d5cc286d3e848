"""Toxicity scores by non-negative positive-unlabelled learning.

Only confirmed toxic examples carry a label; all other text is unlabelled, toxic or
not.  The risk of calling unlabelled text toxic is corrected by the share of toxic
text that it must hold, and that corrected risk is kept from going below zero,
which would mean overfitting.  The classifier is a logistic regression on which
words and word beginnings occur in a text.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, functions as F

from crashlens.llm.labelled_text import counted_features, held_out, sample, score_texts, texts_below
from crashlens.llm.shingles import byte_sums, span_hashes, word_spans

BUCKETS = 1 << 18
BEGINNINGS = (4, 5, 6)  # bytes
POSITIVES, UNLABELLED = 4000, 12_000  # documents to learn from, at most
LEAST_TEXTS, LEAST_SHARE = 3, 0.004  # a feature needs so many positive texts, and this share of them
CERTAIN = 0.6  # and this estimated probability that a text with it is toxic
LETTERS = np.isin(np.arange(256), [*range(65, 91), *range(97, 123), *range(128, 256)])


def text_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashed words and word beginnings, and where each row's start."""
    starts, ends, first = word_spans(data, offsets, LETTERS)
    sums = byte_sums(data)
    spans = [span_hashes(sums, starts, np.minimum(starts + n, ends)) + np.uint64(n) for n in BEGINNINGS]
    ids = np.stack([span_hashes(sums, starts, ends), *spans], axis=1) >> np.uint64(64 - 18)
    return ids.ravel().astype(np.int64), first * ids.shape[1]


def train(positive: list[np.ndarray], unlabelled: list[np.ndarray], prior: float, rounds: int = 300, rate: float = 0.1, decay: float = 1e-4) -> np.ndarray:
    """Weights of all features, and the bias last, that minimise the non-negative risk (Adam, full batches)."""
    texts = positive + unlabelled
    ids = np.concatenate([np.zeros(0, np.int32), *texts])
    row = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    n, p = len(texts), len(positive)
    held, among = np.bincount(ids[row < p], minlength=BUCKETS), np.bincount(ids, minlength=BUCKETS)
    # A few features tell toxic text; all others would only add noise to long texts.
    certain = prior * held / max(p, 1) >= CERTAIN * (among - held + 2) / max(n - p, 1)
    telling = (held >= max(LEAST_TEXTS, LEAST_SHARE * p)) & certain
    row, ids = row[telling[ids]], ids[telling[ids]]
    known, column = np.unique(ids, return_inverse=True)
    weights, moment, spread = (np.zeros(len(known) + 1) for _ in range(3))
    weights[-1] = np.log(prior / (1 - prior))
    for step in range(1, rounds + 1):
        margin = np.bincount(row, weights[column], n) + weights[-1]
        toxic = 1 / (1 + np.exp(-np.clip(margin, -30, 30)))
        # Logistic losses of calling a text clean, and their slopes.
        clean_loss = np.logaddexp(0, margin)
        corrected = clean_loss[p:].mean() - prior * clean_loss[:p].mean()
        slope = np.empty(n)
        if corrected >= 0:
            slope[:p] = prior * (toxic[:p] - 1) / p - prior * toxic[:p] / p
            slope[p:] = toxic[p:] / (n - p)
        else:  # step back from the overfitted part
            slope[:p] = prior * toxic[:p] / p
            slope[p:] = -toxic[p:] / (n - p)
        gradient = np.append(np.bincount(column, slope[row], len(known)), slope.sum())
        gradient[:-1] += decay * weights[:-1]
        moment += 0.1 * (gradient - moment)
        spread += 0.01 * (gradient**2 - spread)
        weights -= rate * (moment / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
    out = np.zeros(BUCKETS + 1)
    out[known], out[-1] = weights[:-1], weights[-1]
    return out


def toxic_probability(ids: np.ndarray, cuts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Score of each row, counting every distinct feature once."""
    row = np.repeat(np.arange(len(cuts) - 1), np.diff(cuts))
    once = np.unique(row * BUCKETS + ids)
    margin = np.bincount(once // BUCKETS, weights[once % BUCKETS], len(cuts) - 1) + weights[-1]
    return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))


def learned_weights(docs: DataFrame, labels: DataFrame) -> np.ndarray:
    """Weights learned from ``labels`` (``doc_id``, ``toxic``) and unlabelled ``docs``.

    Learns from at most ``POSITIVES`` confirmed toxic documents and ``UNLABELLED``
    others, none of them held out.  The share of toxic text is that among the
    labelled rows; labels without an id or value are void.  Without any toxic
    example, every text gets the smoothed share as its score.
    """
    labels = labels.select("doc_id", "toxic").dropna().where(~held_out(F.col("doc_id")))
    found, toxic = labels.agg(F.count("*"), F.coalesce(F.sum(F.col("toxic").cast("int")), F.lit(0))).first()
    prior = (toxic + 1) / (found + 2)
    confirmed = sample(labels.where("toxic = 1").select("doc_id").distinct(), POSITIVES).withColumn("label", F.lit(1))
    others = sample(docs.select("doc_id").dropna().distinct().where(~held_out(F.col("doc_id"))), UNLABELLED).withColumn("label", F.lit(0))
    learned = counted_features(docs, confirmed.unionByName(others), text_features)
    positive, unlabelled = ([ids for label, ids, _ in learned if label == y] for y in (1, 0))
    if positive and unlabelled:
        return train(positive, unlabelled, prior)
    return np.append(np.zeros(BUCKETS), np.log(prior / (1 - prior)))


def toxicity_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every whole text.

    NULL texts score like empty ones; repeated rows each get a row; an empty
    table gives none.
    """
    return score_texts(docs, text_features, learned_weights(docs, labels), toxic_probability)


def without_toxic(docs: DataFrame, labels: DataFrame, least: float) -> DataFrame:
    """The documents, with all their columns, that score below ``least``, each row judged by its own text."""
    return texts_below(docs, text_features, learned_weights(docs, labels), toxic_probability, least)
