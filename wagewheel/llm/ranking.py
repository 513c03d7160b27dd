"""A document quality classifier trained on pairwise preferences.

Under the Bradley-Terry model, the log odds that one document is preferred to another are the
difference of their logits. A logit is linear in the text features, so the weights minimise
the logistic loss on the feature differences of the preference pairs. Logits only define a
ranking, so the threshold is set at a quantile of the logits of the whole corpus.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from math import log, log1p
from operator import eq
from string import ascii_uppercase, digits, punctuation

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagewheel.llm.documents import (
    DOC_ID,
    select_document_bytes,
    map_texts,
    anti_join_documents,
)
from wagewheel.operators.grouping import summarise
from wagewheel.sources.scratch import materialize

PASS_THRESHOLD = 0.3

_PROSE_PUNCTUATION = ".,;:'\"()-"
_BYTE_CLASSES = {
    "upper_case": ascii_uppercase.encode(),
    "digits": digits.encode(),
    "line_breaks": b"\n",
    "prose_marks": _PROSE_PUNCTUATION.encode(),
    "exclamations": b"!?",
    "symbols": bytes(ord(c) for c in punctuation if c not in _PROSE_PUNCTUATION + "!?"),
}
_CLASS_OF_BYTE = np.array(
    [[c in chars for c in range(256)] for chars in _BYTE_CLASSES.values()]
)
FEATURES = (
    *_BYTE_CLASSES,
    "log_words",
    "shortness",
    "log_word_bytes",
    "repeated_words",
    "commonest_word",
    "stutter",
    "repeated_lines",
)

_PAIRS_PER_DOCUMENT = 8
_L2_PENALTY = 1e-4
# Quantiles are exact for logits quantized to 1/32 and clipped to [-100, 100].
_STEPS_PER_UNIT = 32
_MAX_LOGIT = 100


@dataclass(frozen=True)
class QualityModel:
    """Weights for `FEATURES`, and the logit threshold at the `rejected_share` quantile."""

    weights: tuple[float, ...]
    threshold: float
    rejected_share: float

    def score(self, features: DataFrame) -> DataFrame:
        """Replace `features` with a `score` in [0, 1] that is `PASS_THRESHOLD` at the threshold."""
        intercept = log(PASS_THRESHOLD / (1 - PASS_THRESHOLD)) - self.threshold
        score = F.expr(f"1 / (1 + exp(-({_logit_expr(self.weights)} + {intercept}D)))")
        return features.withColumn("score", score).drop("features")


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    *,
    rejected_share: float | None = None,
    max_pairs: int = 50_000,
) -> DataFrame:
    """Train on `labels` and return `doc_id`, `text_hash` and `score` for every document.

    `labels` has `doc_id` and `quality`, 1 for good and 0 for bad. Null labels, conflicting
    labels and labels for unknown documents are ignored. The weights are fitted on a sample of
    at most `max_pairs` pairs; the quantile is computed over all documents. If `rejected_share`
    is omitted, the quantile that best agrees with the labels is used. If either class is
    missing, no model can be fitted and all documents pass with the same score.
    """
    features = materialize(extract_text_features(docs)).rows
    doc_labels = summarise(
        labels.selectExpr(f"{DOC_ID} AS doc_id", "quality").where("quality IN (0, 1)"),
        ["doc_id"],
        is_good="bool_or(quality = 1)",
        is_bad="bool_or(quality = 0)",
    )
    examples = materialize(
        features.join(doc_labels.where("is_good <> is_bad"), "doc_id")
    )
    weights = fit_weights(
        examples.rows, sample_preference_pairs(examples.rows, max_pairs), max_pairs
    )
    model = _calibrate_threshold(weights, features, examples.rows, rejected_share)
    examples.release()
    return model.score(features)


def drop_low_quality(docs: DataFrame, labels: DataFrame, **options) -> DataFrame:
    """Drop documents that `score_quality` scores below `PASS_THRESHOLD`, keeping all columns."""
    rejected = score_quality(docs, labels, **options).where(
        f"score < {PASS_THRESHOLD}D"
    )
    return anti_join_documents(
        docs, materialize(rejected.select("doc_id", "text_hash"))
    )


def extract_text_features(docs: DataFrame) -> DataFrame:
    """Return `doc_id`, `text_hash` and `features`. The features depend only on the text."""

    def featurize_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        values = pa.array(
            map(_compute_features, batch["text"].to_pylist()), pa.list_(pa.float32())
        )
        return batch.drop_columns("text").append_column("features", values)

    schema = "doc_id long, text_hash long, features array<float>"
    return map_texts(select_document_bytes(docs), featurize_batch, schema)


def sample_preference_pairs(examples: DataFrame, max_pairs: int) -> DataFrame:
    """Sample random pairs of a good document (`winner`) and a bad one (`loser`).

    Each sampling round hashes the documents into buckets, and every bucket that contains both
    classes yields one pair.
    """
    minority_count = examples.selectExpr(
        "least(count_if(is_good), count_if(is_bad))"
    ).first()[0]
    num_buckets = max(1, min(minority_count, max_pairs // _PAIRS_PER_DOCUMENT))
    candidates = examples.selectExpr(
        "doc_id", "is_good", f"explode(sequence(1, {_PAIRS_PER_DOCUMENT})) AS draw"
    ).selectExpr("*", "xxhash64(draw, doc_id) AS lot")
    pairs = summarise(
        candidates,
        ["draw", f"pmod(lot, {num_buckets})"],
        winner="min_by(doc_id, lot) FILTER (WHERE is_good)",
        loser="min_by(doc_id, lot) FILTER (WHERE NOT is_good)",
    )
    return pairs.select("winner", "loser").dropna()


def fit_weights(
    features: DataFrame, preferences: DataFrame, max_pairs: int
) -> tuple[float, ...]:
    """Fit the model to at most `max_pairs` of the (`winner`, `loser`) pairs of document ids."""
    pairs = preferences.select("winner", "loser")
    for side in ("winner", "loser"):
        pairs = pairs.join(
            features.selectExpr(f"doc_id AS {side}", f"features AS of_{side}"), side
        )
    sample = (
        pairs.selectExpr(
            "xxhash64(winner, loser) AS lot",
            "zip_with(of_winner, of_loser, (winner, loser) -> winner - loser) AS difference",
        )
        .orderBy("lot", "difference")
        .limit(max_pairs)
        .toArrow()
    )
    if not len(sample):
        return (0.0,) * len(FEATURES)
    differences = (
        sample["difference"].combine_chunks().flatten().to_numpy().astype(float)
    )
    return tuple(_minimise_logistic_loss(differences.reshape(len(sample), -1)).tolist())


def _minimise_logistic_loss(differences: np.ndarray) -> np.ndarray:
    """Run Newton's method with step halving. The L2 penalty avoids divergence on separable data."""

    def loss(weights: np.ndarray) -> float:
        return (
            np.logaddexp(0, -differences @ weights).mean()
            + _L2_PENALTY / 2 * weights @ weights
        )

    weights = np.zeros(differences.shape[1])
    while True:
        error_probs = np.exp(-np.logaddexp(0, differences @ weights))
        gradient = _L2_PENALTY * weights - error_probs @ differences / len(error_probs)
        hessian = (
            (differences.T * (error_probs * (1 - error_probs)))
            @ differences
            / len(error_probs)
        )
        step = np.linalg.solve(hessian + _L2_PENALTY * np.eye(len(weights)), gradient)
        if step @ gradient < 1e-12:
            return weights
        while loss(weights - step) > loss(weights):
            step /= 2
        weights -= step


def _calibrate_threshold(
    weights: tuple[float, ...],
    features: DataFrame,
    examples: DataFrame,
    rejected_share: float | None,
) -> QualityModel:
    """Set the threshold at a corpus quantile, midway between the adjacent logits."""
    bin_expr = f"floor({_logit_expr(weights)} * {_STEPS_PER_UNIT}) AS step"
    binned = features.selectExpr(bin_expr, "1 AS docs", "0 AS gain").unionByName(
        examples.selectExpr(bin_expr, "0 AS docs", "IF(is_bad, 1, -1) AS gain")
    )
    histogram = summarise(
        binned, ["step"], docs="sum(docs)", gain="sum(gain)"
    ).collect()
    if not histogram or not any(weights):
        return QualityModel(weights, -1.0, 0.0)
    bins, doc_counts, gains = np.array(sorted(histogram)).T
    cdf = np.append(0, np.cumsum(doc_counts)) / doc_counts.sum()
    quantiles = np.concatenate(
        [bins[:1] - 1, (bins[:-1] + 1 + bins[1:]) / 2, bins[-1:] + 2]
    )
    if rejected_share is None:
        agreement = np.append(0, np.cumsum(gains))
        best = np.flatnonzero(agreement == agreement.max())
        cutoff_idx = best[
            np.abs(quantiles[best] - quantiles[best[[0, -1]]].mean()).argmin()
        ]
    else:
        cutoff_idx = np.searchsorted(cdf, max(rejected_share, 0), side="right") - 1
    return QualityModel(
        weights, float(quantiles[cutoff_idx]) / _STEPS_PER_UNIT, float(cdf[cutoff_idx])
    )


def _logit_expr(weights: tuple[float, ...]) -> str:
    total = " + ".join(
        f"features[{index}] * {weight}D" for index, weight in enumerate(weights)
    )
    return f"greatest(-{_MAX_LOGIT}D, least({_MAX_LOGIT}D, {total}))"


def _compute_features(text: bytes) -> list[float]:
    """Compute the values of `FEATURES`. Ratios are smoothed to reduce noise on short texts."""
    words = text.split()
    word_counts = Counter(words)
    line_counts = Counter(filter(None, text.split(b"\n")))
    class_counts = _CLASS_OF_BYTE @ np.bincount(
        np.frombuffer(text, np.uint8), minlength=256
    )
    smoothed_bytes = len(text) + 60
    smoothed_words = len(words) + 10
    return [
        *np.sqrt(class_counts / smoothed_bytes).tolist(),
        log1p(len(words)) / 10,
        10 / smoothed_words,
        log(smoothed_bytes / smoothed_words) / 3,
        (len(words) - len(word_counts)) / smoothed_words,
        (max(word_counts.values(), default=1) - 1) / smoothed_words,
        sum(map(eq, words, words[1:])) / smoothed_words,
        sum(len(line) * (count - 1) for line, count in line_counts.items())
        / smoothed_bytes,
    ]
