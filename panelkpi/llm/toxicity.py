"""Toxicity from confirmed toxic texts and unlabelled ones.

Texts nobody marked are not known to be clean. The fit therefore treats them as a mixture in which
a known share, the class prior, is toxic: their average loss as clean texts, less what the toxic
share of them contributes, estimates the loss on truly clean texts. That estimate cannot be
negative for real, so where it falls below zero it no longer drives the fit, which would otherwise
learn the confirmed texts by heart.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkpi.llm.text_features import BITS, held_out, sample, sample_features, score_texts, word_features

TOXIC_ROWS, UNLABELLED_ROWS = 4_000, 8_000


@dataclass(frozen=True)
class ToxicityModel:
    weight: np.ndarray
    bias: float

    def score(self, texts: pa.Array) -> np.ndarray:
        text, feature = word_features(texts)
        return _sigmoid(np.bincount(text, self.weight[feature], len(texts)) + self.bias)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def telling_features(toxic: list[np.ndarray], other: list[np.ndarray], most: int) -> np.ndarray:
    """Features clearly more or less common among toxic texts than among the others, by z-score.

    One toxic text is discounted, as a word seen in one or two of them by chance says nothing.
    """
    a, b = (np.bincount(np.concatenate(x), minlength=1 << BITS) for x in (toxic, other))
    share = (a + b) / (len(toxic) + len(other))
    spread = np.sqrt(share * (1 - share) * (1 / len(toxic) + 1 / len(other))) + 1e-9
    z = (np.abs(a / len(toxic) - b / len(other)) - 1 / len(toxic)) / spread
    best = np.argsort(-z, kind="stable")[:most]
    return np.sort(best[z[best] >= 4]) if (z[best] >= 4).any() else np.sort(best[:16])


def fit(y: np.ndarray, rows: list[np.ndarray], prior: float, most_features: int = 256, steps: int = 1000,
        rate: float = 0.1, decay: float = 1e-5) -> ToxicityModel:
    """Fit a linear model to ``y`` (1: confirmed toxic, 0: unlabelled) by the non-negative risk.

    Without confirmed or without unlabelled texts every score is the prior.
    """
    prior = min(max(prior, 1e-3), 1 - 1e-3)
    weight = np.zeros(1 << BITS, np.float32)
    toxic, other = ([r for r, t in zip(rows, y, strict=True) if t == side] for side in (1, 0))
    if not toxic or not other:
        return ToxicityModel(weight, float(np.log(prior / (1 - prior))))
    chosen = telling_features(toxic, other, most_features)
    p, u = (np.array([np.isin(chosen, r) for r in side], np.float32) for side in (toxic, other))
    w, b = np.zeros(len(chosen), np.float32), np.float32(0)
    speed, size = np.zeros(len(w) + 1, np.float32), np.zeros(len(w) + 1, np.float32)
    for step in range(1, steps + 1):
        # logistic loss: as toxic log(1 + e^-g) has slope s - 1, as clean log(1 + e^g) has slope s
        gp, gu = p @ w + b, u @ w + b
        sp, su = _sigmoid(gp), _sigmoid(gu)
        clean_risk = np.logaddexp(0, gu).mean() - prior * np.logaddexp(0, gp).mean()
        as_toxic = prior * np.append(p.T @ (sp - 1), (sp - 1).sum()) / len(p)
        as_clean = np.append(u.T @ su, su.sum()) / len(u) - prior * np.append(p.T @ sp, sp.sum()) / len(p)
        gradient = (as_toxic + as_clean if clean_risk >= 0 else -as_clean) + decay * np.append(w, 0)
        speed, size = 0.9 * speed + 0.1 * gradient, 0.999 * size + 0.001 * gradient**2
        move = rate * (speed / (1 - 0.9**step)) / (np.sqrt(size / (1 - 0.999**step)) + 1e-8)
        w, b = (w - move[:-1]).astype(np.float32), np.float32(b - move[-1])
    weight[chosen] = w
    return ToxicityModel(weight, float(b))


def toxicity_scores(docs: DataFrame, labels: DataFrame, label: str = "toxic", most_toxic: int = TOXIC_ROWS,
                    most_other: int = UNLABELLED_ROWS) -> DataFrame:
    """``(doc_id, score)``: how likely each text is toxic, from 0 to 1.

    Learns from at most ``most_toxic`` confirmed toxic texts and ``most_other`` texts taken as
    unlabelled, none of them held out; the class prior is the toxic share of the labelled ones. A null text
    scores as an empty one and repeated rows score alike. An empty table gives an empty result.
    """
    known = labels.where(labels[label].isin(0, 1) & ~held_out(labels["doc_id"]))
    prior = known.agg(F.avg(labels[label])).first()[0] or 0.0
    toxic = sample(known.where(labels[label] == 1).select("doc_id", F.lit(1).alias("y")).distinct(), most_toxic)
    rest = docs.where(F.col("doc_id").isNotNull() & ~held_out(docs["doc_id"])).select("doc_id", F.lit(0).alias("y")).distinct()
    picked = toxic.unionByName(sample(rest, most_other))
    return score_texts(docs, fit(*sample_features(docs, picked, word_features), prior).score)
