"""Quality scores from supervised subword embeddings.

Every word, its beginning, its ending and every pair of neighbouring words has a
learned vector in a hashed table.  A document is the average of its vectors, and a
softmax layer turns that average into class probabilities.  Vectors and layer are
trained together by stochastic gradient descent in numpy.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, functions as F

from crashlens.llm.labelled_text import counted_features, held_out, row_sums, sample, score_texts
from crashlens.llm.shingles import byte_sums, mix, span_hashes, word_spans

BITS, DIMENSIONS = 17, 8
EDGES = (1, 3)  # bytes in a beginning or an ending
LEARNED = 6000  # labelled documents to learn from, at most
TOKENS = np.isin(np.arange(256), [32, *range(9, 14)], invert=True)


def text_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashed words, character n-grams at their edges, and word pairs; case and punctuation count.

    A pair is hashed by the difference of its words, so that every word that
    repeats at once gives the same pair.
    """
    starts, ends, first = word_spans(data, offsets, TOKENS)
    sums = byte_sums(data, fold_case=False)
    words = span_hashes(sums, starts, ends)
    grams = [words]
    for size in EDGES:
        grams.append(span_hashes(sums, starts, np.minimum(starts + size, ends)) + np.uint64(size))
        grams.append(mix(span_hashes(sums, np.maximum(ends - size, starts), ends) + np.uint64(16 + size)))
    before = np.concatenate((words[:1], words[:-1]))
    before[first[:-1][np.diff(first) > 0]] = 0
    grams.append(mix(words - before + np.uint64(99)))
    ids = np.stack(grams, axis=1) >> np.uint64(64 - BITS)
    return ids.ravel().astype(np.int64), first * ids.shape[1]


def train(texts: list[tuple[int, np.ndarray, np.ndarray]], epochs: int = 6, rate: float = 5.0, batch: int = 32, seed: int = 1) -> np.ndarray:
    """Log odds of class 1 that each bucket contributes to a text's average, and the bias last.

    ``texts`` holds label, feature ids and counts.  Only the vectors' projection
    on the softmax layer is needed for scoring.
    """
    random = np.random.default_rng(seed)
    vectors = random.uniform(-1 / DIMENSIONS, 1 / DIMENSIONS, (1 << BITS, DIMENSIONS)).astype(np.float32)
    layer, bias = np.zeros((DIMENSIONS, 2), np.float32), np.zeros(2, np.float32)
    texts = [t for t in texts if len(t[1])]
    steps, step = max(1, epochs * -(-len(texts) // batch)), 0
    for _ in range(epochs):
        order = random.permutation(len(texts))
        for at in range(0, len(texts), batch):
            picked = [texts[i] for i in order[at : at + batch]]
            pace = rate * (1 - step / steps)
            step += 1
            ids = np.concatenate([t[1] for t in picked])
            share = np.concatenate([t[2] / t[2].sum() for t in picked]).astype(np.float32)
            cuts = np.cumsum([0] + [len(t[1]) for t in picked])[:-1]
            average = np.add.reduceat(vectors[ids] * share[:, None], cuts)
            odds = average @ layer + bias
            chance = np.exp(odds - odds.max(axis=1, keepdims=True))
            chance /= chance.sum(axis=1, keepdims=True)
            chance[np.arange(len(picked)), [t[0] for t in picked]] -= 1  # slope of the cross entropy
            pull = np.repeat(chance @ layer.T, np.diff(np.append(cuts, len(ids))), axis=0) * share[:, None]
            layer -= pace * average.T @ chance / len(picked)
            bias -= pace * chance.mean(axis=0)
            np.subtract.at(vectors, ids, pace * pull)
    return np.append(vectors @ (layer[:, 1] - layer[:, 0]), bias[1] - bias[0]).astype(np.float64)


def good_probability(ids: np.ndarray, cuts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Probability of class 1 of each row, from the average over its features."""
    odds = row_sums(weights[ids], cuts) / np.maximum(np.diff(cuts), 1) + weights[-1]
    return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every whole text, learned from ``labels`` (``doc_id``, ``quality``).

    Learns from at most ``LEARNED`` labelled documents, none of them held out.
    NULL, empty and blank texts score as the bias alone tells; repeated rows each
    get a row; labels without an id or value are void.  Without labels every score
    is one half.
    """
    usable = labels.select("doc_id", F.col("quality").cast("int").alias("label")).dropna().where(~held_out(F.col("doc_id"))).distinct()
    learned = counted_features(docs, sample(usable, LEARNED), text_features)
    return score_texts(docs, text_features, train(learned), good_probability)
