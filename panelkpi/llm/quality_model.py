"""A learned quality score: naive Bayes features under a support vector machine.

Every feature is an indicator (the text has this n-gram) scaled by the log ratio of how common it
is in good and in bad texts. A linear model with hinge loss is then fitted to the scaled features by
dual coordinate descent, which visits one text at a time and needs only its own features.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from panelkpi.llm.text_features import BITS, held_out, sample, sample_features, score_texts, style_features

TRAINING_ROWS = 8_000


@dataclass(frozen=True)
class QualityModel:
    """``ratio``: log-count ratio per feature; ``weight``: ratio times the fitted coefficient."""

    ratio: np.ndarray
    weight: np.ndarray
    bias: float
    slope: float
    offset: float

    def score(self, texts: pa.Array) -> np.ndarray:
        text, feature = style_features(texts)
        n = len(texts)
        length = np.sqrt(np.bincount(text, np.square(self.ratio[feature]), n)) + 1e-12
        margin = np.bincount(text, self.weight[feature], n) / length + self.bias
        return 1 / (1 + np.exp(-np.clip(self.slope * margin + self.offset, -30, 30)))


def log_count_ratio(y: np.ndarray, rows: list[np.ndarray], smooth: float = 1.0) -> np.ndarray:
    counts = [np.bincount(np.concatenate([r for r, t in zip(rows, y, strict=True) if t == side] or [np.zeros(0, np.int64)]),
                          minlength=1 << BITS) + smooth for side in (0, 1)]
    return (np.log(counts[1] / (np.sum(y == 1) + 2 * smooth)) - np.log(counts[0] / (np.sum(y == 0) + 2 * smooth))).astype(np.float32)


def dual_descent(y: np.ndarray, rows: list[np.ndarray], ratio: np.ndarray, cost: float = 1.0, rounds: int = 12) -> tuple[np.ndarray, float]:
    """Coefficients and bias of the squared-hinge model over scaled rows of unit length."""
    scaled = [ratio[r] / (np.linalg.norm(ratio[r]) + 1e-12) for r in rows]
    w, bias, alpha = np.zeros(1 << BITS), 0.0, np.zeros(len(y))
    sign, order = np.where(y == 1, 1.0, -1.0), np.random.default_rng(0)
    soft = 0.5 / cost
    for _ in range(rounds):
        for i in order.permutation(len(y)):
            r, x = rows[i], scaled[i]
            gradient = sign[i] * (w[r] @ x + bias) - 1 + soft * alpha[i]
            new = max(alpha[i] - gradient / (x @ x + 1 + soft), 0.0)
            if new != alpha[i]:
                step = (new - alpha[i]) * sign[i]
                w[r] += step * x
                bias += step
                alpha[i] = new
    return w, bias


def fit(y: np.ndarray, rows: list[np.ndarray], folds: int = 3) -> QualityModel:
    """Fit on all rows; margins of left-out folds turn the margin into a probability.

    Without both labels the score is constant: the share of good texts, or 0.5 without any rows.
    """
    if len(set(y.tolist())) < 2:
        zero, share = np.zeros(1 << BITS, np.float32), float(np.mean(y)) if len(y) else 0.5
        return QualityModel(zero, zero, 0.0, 0.0, float(np.log((share + 1e-3) / (1 - share + 1e-3))))

    def margins(at: np.ndarray, ratio: np.ndarray, w: np.ndarray, bias: float) -> list[float]:
        return [float(w[rows[i]] @ ratio[rows[i]] / (np.linalg.norm(ratio[rows[i]]) + 1e-12) + bias) for i in at]

    fold, outside = np.arange(len(y)) % folds, np.zeros(len(y))
    for k in range(folds):
        rest, own = np.flatnonzero(fold != k), np.flatnonzero(fold == k)
        ratio = log_count_ratio(y[rest], [rows[i] for i in rest])
        outside[own] = margins(own, ratio, *dual_descent(y[rest], [rows[i] for i in rest], ratio))
    slope, offset = 1.0, 0.0
    target = np.where(y == 1, (np.sum(y == 1) + 1) / (np.sum(y == 1) + 2), 1 / (np.sum(y == 0) + 2))
    for _ in range(50):  # Newton steps of a logistic fit in two unknowns
        p = 1 / (1 + np.exp(-(slope * outside + offset)))
        v, e = p * (1 - p) + 1e-9, p - target
        hessian = np.array([[v @ outside**2 + 1e-3, v @ outside], [v @ outside, v.sum() + 1e-3]])
        change = np.linalg.solve(hessian, [e @ outside + 1e-3 * slope, e.sum()])
        slope, offset = slope - np.clip(change[0], -2, 2), offset - np.clip(change[1], -2, 2)
    ratio = log_count_ratio(y, rows)
    w, bias = dual_descent(y, rows, ratio)
    return QualityModel(ratio, (w * ratio).astype(np.float32), bias, float(slope), float(offset))


def quality_scores(docs: DataFrame, labels: DataFrame, label: str = "quality", most: int = TRAINING_ROWS) -> DataFrame:
    """``(doc_id, score)``: how likely each text is good, from 0 to 1.

    Fitted on at most ``most`` labelled texts, none of them held out (see ``held_out``); rows with
    a null label or id teach nothing. A null text scores as an empty one, by the bias alone, and
    repeated rows score alike. An empty table gives an empty result.
    """
    known = labels.where(labels[label].isin(0, 1) & ~held_out(labels["doc_id"]))
    picked = sample(known.select("doc_id", labels[label].cast("int").alias("y")).distinct(), most)
    return score_texts(docs, fit(*sample_features(docs, picked, style_features)).score)
