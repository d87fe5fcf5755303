"""Text quality by Naive Bayes support vectors.

Indicators of n-grams are scaled by the log ratio of their class counts, and a
linear model with hinge loss is fitted to them by dual coordinate descent.  The
n-grams are single bytes, byte pairs, and runs of neighbouring words written as
"same as the word before" or "different", which tell lists of repeated words
from prose whatever the words are.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimscope.llm.calibration import fit_sigmoid, sigmoid
from claimscope.llm.samples import labelled_sample
from claimscope.llm.text import word_hashes

REPEAT_RUN = 5  # neighbouring word pairs in one repetition n-gram
FEATURES = 256 + 65536 + 2 ** REPEAT_RUN


def quality_features(text: str | None) -> np.ndarray:
    """Sorted numbers of the n-grams that occur in the whole text; none for an empty one."""
    data = np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8).astype(np.int64)
    seen = np.zeros(FEATURES, bool)
    seen[data] = True
    seen[256 + data[:-1] * 256 + data[1:]] = True
    words = word_hashes(text)
    same = (words[1:] == words[:-1]).astype(np.int64)
    if len(same):
        same = np.pad(same, (0, max(0, REPEAT_RUN - len(same))))
        runs = sum(same[k:len(same) - REPEAT_RUN + 1 + k] << k for k in range(REPEAT_RUN))
        seen[256 + 65536 + runs] = True
    return np.flatnonzero(seen)


def dual_coordinate_descent(rows: list[np.ndarray], values: list[np.ndarray], sign: np.ndarray,
                            cost: float = 1.0, epochs: int = 20, seed: int = 0) -> np.ndarray:
    """Weights (the last is the offset) of the L2-regularised hinge-loss model of sparse rows."""
    w, dual = np.zeros(FEATURES + 1), np.zeros(len(rows))
    norm = [v @ v + 1 for v in values]
    order = np.random.default_rng(seed)
    for _ in range(epochs):
        moved = 0.0
        for i in order.permutation(len(rows)):
            slack = sign[i] * (w[rows[i]] @ values[i] + w[-1]) - 1
            new = min(max(dual[i] - slack / norm[i], 0.0), cost)
            step = (new - dual[i]) * sign[i]
            if step:
                w[rows[i]] += step * values[i]
                w[-1] += step
                dual[i] = new
                moved = max(moved, abs(step))
        if moved < 1e-3 * cost:
            break
    return w


@dataclass
class QualityModel:
    """Weight of each n-gram's presence, the offset, and the curve to a probability."""

    weights: np.ndarray
    offset: float
    curve: tuple[float, float]

    def margin(self, features: np.ndarray) -> float:
        return float(self.weights[features].sum() / np.sqrt(max(1, len(features))) + self.offset)


def _fit_weights(rows: list[np.ndarray], label: np.ndarray) -> QualityModel:
    counts = np.ones((2, FEATURES))
    for row, y in zip(rows, label):
        counts[int(y == 1)][row] += 1
    ratio = np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())
    values = [ratio[row] / np.sqrt(max(1, len(row))) for row in rows]
    w = dual_coordinate_descent(rows, values, np.where(label == 1, 1.0, -1.0))
    return QualityModel(w[:-1] * ratio, float(w[-1]), (1.0, 0.0))


def fit_quality_model(documents: DataFrame, labels: DataFrame, label: str = "quality",
                      max_examples: int = 16000, **columns: str) -> QualityModel:
    """Fit on at most ``max_examples`` labelled documents.

    The probability curve is fitted to the margins that two models, each fitted
    on half of the examples, give the other half.  Without any example every
    text scores one half.
    """
    def features(batches):
        for batch in batches:
            yield pd.DataFrame({"id": batch["id"], "label": batch["label"],
                                "features": [quality_features(t).astype(np.int32) for t in batch["text"]]})

    sample = labelled_sample(documents, labels, label, max_examples, **columns)
    found = sample.mapInPandas(features, f"id {dict(sample.dtypes)['id']}, label int, features array<int>")
    found = found.toArrow().to_pandas().sort_values("id", ignore_index=True)
    rows, y = [np.asarray(r, np.int64) for r in found["features"]], found["label"].to_numpy()
    if not len(rows):
        return QualityModel(np.zeros(FEATURES), 0.0, (1.0, 0.0))
    margins = np.zeros(len(rows))
    for half in (0, 1):
        fitted = _fit_weights(rows[half::2], y[half::2])
        margins[1 - half::2] = [fitted.margin(r) for r in rows[1 - half::2]]
    model = _fit_weights(rows, y)
    model.curve = fit_sigmoid(margins, y)
    return model


def with_quality(documents: DataFrame, model: QualityModel, text_col: str = "text",
                 score_col: str = "score") -> DataFrame:
    """Add the probability that a text is of good quality, from its whole text.

    A null text counts as empty, and an empty one gets the score of a text
    without n-grams.  A column already named ``score_col`` is replaced.
    """
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(sigmoid(np.array([model.margin(quality_features(t)) for t in texts]), model.curve))

    # without this, Spark runs it a second time for a filter on its result
    score = score.asNondeterministic()
    return documents.withColumn(score_col, score(F.col(text_col)))
