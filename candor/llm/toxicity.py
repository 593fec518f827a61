"""Severity of toxic language by ordinal regression.

A cumulative-link model gives P(grade > j) = sigmoid(w x - threshold_j): all grades share the weights of
the words that a text contains, and only the thresholds differ. The expected severity is the sum of
these probabilities. Words are case-folded and split at ASCII punctuation.

The model is fitted on a bounded sample of at most about ``SAMPLE_DOCS`` distinct graded texts, drawn by hash, of
which at most ``SAMPLE_WORDS`` distinct words each count. Copies with the same grade count once. Every whole text is scored; a null or empty
text has no words and gets the severity of the thresholds alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candor.llm.word_hashes import PUNCTUATION, blocks, counted, hash_words

SAMPLE_DOCS = 12_000
SAMPLE_WORDS = 4_000
FEATURES = 2_000
MIN_DOCS = 5


class SeverityModel(NamedTuple):
    """Sorted word hashes with their weights, and one threshold for each grade above 0."""

    words: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray


def word_sets(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Per block of texts: first, last, and for each distinct word of each text its text number and hash."""
    for first, last, data, offsets in blocks(texts):
        text, h, _ = counted(hash_words(data, offsets, PUNCTUATION))
        yield first, last, text, h


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -60, 60)))


def fit_ordinal(doc: np.ndarray, feature: np.ndarray, grades: np.ndarray, n_features: int, steps: int = 400,
                penalty: float = 0.05, rate: float = 0.1) -> tuple[np.ndarray, np.ndarray]:
    """Weights and thresholds by gradient descent (Adam) on the penalised likelihood.

    ``doc`` and ``feature`` list the features present in each document. Thresholds are the first one
    plus positive gaps, which keeps them in order.
    """
    n, top = len(grades), int(grades.max(initial=0))
    if not top:
        return np.zeros(n_features), np.full(1, 20.0)
    share = np.array([(grades > j).mean() for j in range(top)]).clip(1e-4, 1 - 1e-4)
    start = -np.log(share / (1 - share))
    params = np.concatenate([np.zeros(n_features), start[:1], np.log(np.maximum(np.diff(start), 1e-2))])
    m, v = np.zeros_like(params), np.zeros_like(params)
    for step in range(1, steps + 1):
        w, gaps = params[:n_features], np.exp(params[n_features + 1:])
        thresholds = params[n_features] + np.concatenate([[0.0], np.cumsum(gaps)])
        x = np.bincount(doc, w[feature], n)
        above = np.concatenate([np.ones((n, 1)), _sigmoid(x[:, None] - thresholds), np.zeros((n, 1))], axis=1)
        slope = above * (1 - above)
        here = np.arange(n)
        chance = np.maximum(above[here, grades] - above[here, grades + 1], 1e-12)
        by_x = (slope[here, grades + 1] - slope[here, grades]) / chance
        by_threshold = np.zeros(top + 2)
        np.add.at(by_threshold, grades, slope[here, grades] / chance)
        np.add.at(by_threshold, grades + 1, -slope[here, grades + 1] / chance)
        tails = np.cumsum(by_threshold[1:-1][::-1])[::-1]
        gradient = np.concatenate([np.bincount(feature, by_x[doc], n_features) + penalty * w, tails[:1], tails[1:] * gaps]) / n
        m, v = 0.9 * m + 0.1 * gradient, 0.999 * v + 0.001 * gradient ** 2
        params = params - rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-9)
    return params[:n_features], params[n_features] + np.concatenate([[0.0], np.cumsum(np.exp(params[n_features + 1:]))])


def learn_severity(graded: DataFrame, seed: int = 5, text: str = "text", grade: str = "grade") -> SeverityModel:
    """Fit the model to graded texts (whole numbers from 0). Rows without a grade are left out."""
    rows = graded.select(F.coalesce(F.col(text), F.lit("")).alias("text"), F.col(grade).cast("int").alias("grade")).filter("grade is not null")
    n = rows.count()
    draw = F.pmod(F.xxhash64(F.lit(seed), "text"), F.lit(1 << 30)) / float(1 << 30)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, doc, h in word_sets(batch.column(0)):
                cuts = np.searchsorted(doc, np.arange(last - first + 1))
                lists = [h[a:min(b, a + SAMPLE_WORDS)].astype(np.int64) for a, b in zip(cuts, cuts[1:], strict=False)]
                yield pa.RecordBatch.from_arrays([pa.array(lists, pa.list_(pa.int64())), batch.column(1)[first:last]], ["words", "grade"])

    sample = rows.filter(draw <= min(1.0, SAMPLE_DOCS / max(n, 1))).distinct().mapInArrow(features, "words array<long>, grade int").toArrow()
    words, grades = sample["words"].combine_chunks(), sample["grade"].to_numpy().astype(np.int64)
    if not len(grades):
        return SeverityModel(np.zeros(0, np.int64), np.zeros(0), np.full(1, 20.0))
    doc = np.repeat(np.arange(len(grades)), words.value_lengths().to_numpy())
    known, feature = np.unique(words.flatten().to_numpy(), return_inverse=True)
    # Keep the words whose presence says most about being above grade 0 (squared z-score of the shares).
    present = np.bincount(feature, minlength=len(known))
    toxic = np.bincount(feature, grades[doc] > 0, len(known))
    share = (grades > 0).mean()
    z = np.where(present >= MIN_DOCS, (toxic - present * share) ** 2 / np.maximum(present * share * (1 - share), 1e-9), 0)
    chosen = np.sort(np.argsort(-z, kind="stable")[:FEATURES])
    chosen = chosen[z[chosen] > 10]
    place = np.full(len(known), -1)
    place[chosen] = np.arange(len(chosen))
    kept = place[feature] >= 0
    weights, thresholds = fit_ordinal(doc[kept], place[feature][kept], grades, len(chosen))
    return SeverityModel(known[chosen], weights, thresholds)


def severity(texts: Column, model: SeverityModel) -> Column:
    """A struct per text: expected ``severity``, most likely ``grade`` and ``toxic`` (more likely than not above 0)."""
    @F.arrow_udf("severity double, grade int, toxic boolean")
    def score(batch: pa.Array) -> pa.Array:
        x = np.zeros(len(batch))
        for first, last, doc, h in word_sets(batch):
            if len(model.words):
                at = np.minimum(np.searchsorted(model.words, h.astype(np.int64)), len(model.words) - 1)
                hit = model.words[at] == h.astype(np.int64)
                x[first:last] = np.bincount(doc[hit], model.weights[at[hit]], last - first)
        above = _sigmoid(x[:, None] - model.thresholds)
        each = -np.diff(np.concatenate([np.ones((len(x), 1)), above, np.zeros((len(x), 1))], axis=1), axis=1)
        return pa.StructArray.from_arrays([pa.array(above.sum(axis=1)), pa.array(each.argmax(axis=1).astype(np.int32)), pa.array(above[:, 0] >= 0.5)],
                                          ["severity", "grade", "toxic"])

    return score(texts)
