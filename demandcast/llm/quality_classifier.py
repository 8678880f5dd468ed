"""Document quality scores learned from preference pairs.

A Bradley-Terry model gives every document one score, so that the chance of
document *a* being preferred to *b* is ``sigmoid(score_a - score_b)``. It is
fitted by logistic loss on feature differences of pairs, each a good and a
poor labelled document. A cut is then put at the score quantile that leaves
as large a share of the labelled rows below it as carries the poor label.

Null texts count as empty, and an empty text gets the score of a text without
any words. Rows with a null label are not used for fitting. If one of the two
labels is missing, all documents get the same score, on the side of the label
that is there. Repeated rows are scored alike.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEATURES = (
    "log_words", "word_length", "capital_words", "symbol_words", "shouted_words", "repeated_neighbours",
    "distinct_words", "lone_marks", "digit_words", "ends_sentence", "any_capitals", "any_symbols", "any_repeats",
    "any_marks",
)
SYMBOLS = b"#*$%&|<>"
_KEEP_SYMBOLS = bytes(set(range(256)) - set(SYMBOLS))
_ENDS = (b".", b"!", b"?", b":", b'"')


def text_features(text: bytes | None) -> list[float]:
    """What a text looks like, as numbers in the order of ``FEATURES``."""
    words = (text or b"").split()
    n = len(words)
    if not n:
        return [0.0] * len(FEATURES)
    capitals = sum(len(w) > 2 and w.isupper() for w in words)
    symbols = sum(map(bool, (w.translate(None, _KEEP_SYMBOLS) for w in words)))
    shouted = sum(w.endswith(b"!!") for w in words)
    repeats = sum(a == b for a, b in zip(words, words[1:], strict=False))
    marks = sum(len(w) == 1 and not w.isalnum() for w in words)
    digits = sum(w.isdigit() for w in words)
    ends = sum(w.endswith(_ENDS) for w in words)
    return [
        np.log1p(n), len(text) / n / 10, capitals / n, symbols / n, shouted / n, repeats / n,
        len(set(words)) / n**0.9, marks / n, digits / n, ends / n, np.log1p(capitals), np.log1p(symbols),
        np.log1p(repeats), np.log1p(marks),
    ]


@dataclass(frozen=True)
class QualityModel:
    """Feature scaling, weights and the score at which good documents begin."""

    mean: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    cut: float

    def score(self, features: np.ndarray) -> np.ndarray:
        """Chance, from 0 to 1, that a document is preferred to one right at the cut."""
        strength = (features - self.mean) / self.spread @ self.weights
        return 1 / (1 + np.exp(np.clip(self.cut - strength, -30, 30)))


def _features(text: Column) -> Column:
    @F.pandas_udf("array<double>")
    def features(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([text_features(t) for t in texts], index=texts.index)

    return features(text.cast("binary"))


def fit_pairs(features: np.ndarray, good: np.ndarray, pairs_per_row: int = 4, seed: int = 7) -> QualityModel:
    """Fit the Bradley-Terry weights on pairs of a good and a poor row, and the cut."""
    width = features.shape[1]
    if good.all() or not good.any():  # no pair can be formed
        side = 0.0 if not len(good) else -1.0 if good[0] else 1.0
        return QualityModel(np.zeros(width), np.ones(width), np.zeros(width), side)
    mean, spread = features.mean(0), features.std(0)
    spread = np.where(spread > 1e-9, spread, 1.0)
    scaled = (features - mean) / spread
    better, worse = np.flatnonzero(good), np.flatnonzero(~good)
    rng, n = np.random.default_rng(seed), pairs_per_row * len(good)
    gap = scaled[rng.choice(better, n)] - scaled[rng.choice(worse, n)]
    weights, ridge = np.zeros(width), 1e-3
    for _ in range(25):  # Newton steps on the penalised logistic loss
        chance = 1 / (1 + np.exp(-np.clip(gap @ weights, -30, 30)))
        slope = gap.T @ (chance - 1) / n + ridge * weights
        curve = (gap * (chance * (1 - chance))[:, None]).T @ gap / n + ridge * np.eye(width)
        step = np.linalg.solve(curve, slope)
        weights = weights - step
        if np.abs(step).max() < 1e-6:
            break
    return QualityModel(mean, spread, weights, float(np.quantile(scaled @ weights, (~good).mean())))


def fit(docs: DataFrame, labels: DataFrame, key: str = "doc_id", max_rows: int = 8000) -> QualityModel:
    """Learn from labelled documents.

    ``docs`` has ``key`` and ``text``; ``labels`` has ``key`` and ``good``
    (boolean). About ``max_rows`` labelled rows are used, drawn by a hash of
    the key, so what is sent to the tasks and to the driver has that bound.
    """
    labels = labels.where(F.col(key).isNotNull() & F.col("good").isNotNull()).select(key, "good")
    share = min(1.0, max_rows / max(1, labels.count()))
    drawn = labels.where(F.pmod(F.xxhash64(key), F.lit(1 << 20)) < int(share * (1 << 20)))
    rows = (
        docs.select(key, "text")
        .join(F.broadcast(drawn), key)
        .select(key, "good", _features(F.col("text")).alias("features"))
        .toPandas()
        .sort_values([key, "good"])
    )
    features = np.array(rows["features"].tolist(), dtype=float).reshape(len(rows), len(FEATURES))
    return fit_pairs(features, rows["good"].to_numpy(dtype=bool))


def score(text: Column, model: QualityModel) -> Column:
    """Score of each text, from 0 to 1; at least 0.5 counts as good."""

    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            features = np.array([text_features(t) for t in texts]).reshape(len(texts), len(FEATURES))
            yield pd.Series(model.score(features), index=texts.index)

    return scored(text.cast("binary"))
