"""Toxicity scoring based on compression distance.

Each window of a text is compressed with a toxic and a non-toxic dictionary. A window is a hit if
the toxic dictionary saves at least a calibrated number of bytes. Logistic regression converts a
document's hits, peak hit density and length into a probability.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticketloom.functions.arrays import column_to_numpy
from ticketloom.functions.numeric import hash_fraction
from ticketloom.llm.corpus import select_text_bytes, text_hash
from ticketloom.llm.dictionaries import (
    DICTIONARY_BYTES,
    DictionaryPair,
    train_dictionary_pair,
)
from ticketloom.llm.texts import Texts, rebatch_by_bytes, lengths_to_offsets, run_starts
from ticketloom.runtime import materialize

SAMPLE_ROWS = 4_000
SAMPLE_BYTES = 8 << 20

_FOLDS = 3
_THRESHOLDS = range(1, 7)
_STRETCH_WINDOWS = 12
_RIDGE = 0.05


@dataclass(frozen=True)
class ToxicityModel:
    """Compression dictionaries, hit threshold in bytes saved, and logistic regression weights."""

    dictionaries: DictionaryPair
    min_saving: int
    weights: np.ndarray

    def assess(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return the toxicity probability and hit count of each text."""
        features, hit_counts = _build_features(
            *self.dictionaries.savings(texts), self.min_saving
        )
        return _sigmoid(features @ self.weights), hit_counts


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    sample_rows: int = SAMPLE_ROWS,
    sample_bytes: int = SAMPLE_BYTES,
    dictionary_bytes: int = DICTIONARY_BYTES,
) -> ToxicityModel:
    """Fit a model on the documents whose ``toxic`` value in ``labels`` is 0 or 1.

    Training uses a random sample of whole texts, capped at ``sample_rows`` rows and
    ``sample_bytes`` bytes per class, of which up to ``dictionary_bytes`` go into that class's
    dictionary. Null ids and labels are ignored, rows are deduplicated, and an id with conflicting
    labels is treated as toxic. If either class is missing, the model predicts a constant score
    close to the fraction of toxic examples; with no examples at all, that score is below 0.5.
    """
    sample = _sample(docs, labels, sample_rows, sample_bytes)
    texts = column_to_numpy(sample, "text")
    is_toxic = column_to_numpy(sample, "toxic") == 1

    def train_dictionaries(train_mask: np.ndarray) -> DictionaryPair:
        return train_dictionary_pair(
            texts[train_mask & is_toxic],
            texts[train_mask & ~is_toxic],
            dictionary_bytes,
        )

    if is_toxic.all() or not is_toxic.any():
        odds = (is_toxic.sum() + 0.1) / ((~is_toxic).sum() + 0.9)
        return ToxicityModel(
            train_dictionary_pair([], []), 1, np.array([np.log(odds), 0, 0, 0, 0])
        )

    # Calibrate on out-of-fold savings, since the dictionaries score unseen text in production.
    folds = np.arange(len(texts)) % _FOLDS
    holdout_savings = [
        train_dictionaries(folds != fold).savings(
            Texts.of(sample["text"].filter(folds == fold))
        )
        for fold in range(_FOLDS)
    ]
    min_saving, weights = _calibrate(
        holdout_savings, is_toxic[np.argsort(folds, kind="stable")]
    )
    return ToxicityModel(train_dictionaries(folds >= 0), min_saving, weights)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, a ``score`` from 0 to 1, ``predicted`` and ``n_toxic_windows`` per row.

    ``predicted`` is 1 for scores of at least 0.5. The score uses the full text and nothing else;
    null texts are scored as empty and have no hits. Null and duplicate ids are passed through,
    extra columns are ignored, and empty input returns no rows.
    """

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches):
            scores, hit_counts = model.assess(Texts.of(batch["text"]))
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "score": scores, "hits": hit_counts}
            )

    scored_df = select_text_bytes(docs).mapInArrow(
        score_batches, "doc_id long, score double, hits long"
    )
    return scored_df.selectExpr(
        "doc_id",
        "score",
        "CAST(score >= 0.5 AS int) AS predicted",
        "hits AS n_toxic_windows",
    )


def _sample(
    docs: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int
) -> pa.Table:
    """Draw a stratified sample using only ids and sizes, then join back to fetch the texts."""
    labels_df = labels.selectExpr(
        "CAST(doc_id AS long) AS doc_id", "CAST(toxic AS int) AS toxic"
    )
    labels_df = (
        labels_df.filter("toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    texts_df = select_text_bytes(docs, text_hash())
    key_cols = ["doc_id", "text_hash"]
    sizes_df = texts_df.select(*key_cols, F.length("text").alias("size")).distinct()
    eligible_df = materialize(
        sizes_df.filter(F.col("size") <= max_bytes).join(labels_df, "doc_id")
    )

    # Prefilter to bound the rows ranked in one task. Oversampling almost always leaves enough rows.
    n_non_toxic, n_toxic = eligible_df.selectExpr(
        "count_if(toxic = 0)", "count_if(toxic = 1)"
    ).first()
    sample_key = hash_fraction(F.struct(*key_cols), seed=0)
    class_count = F.when(F.col("toxic") == 1, n_toxic).otherwise(n_non_toxic)
    sampled_df = eligible_df.filter(sample_key * class_count <= 1.1 * max_rows + 100)
    class_window = Window.partitionBy("toxic").orderBy(sample_key)
    sampled_df = sampled_df.withColumn(
        "draw", F.row_number().over(class_window)
    ).filter(F.col("draw") <= max_rows)
    sampled_df = sampled_df.withColumn("size", F.sum("size").over(class_window)).filter(
        F.col("size") <= max_bytes
    )
    examples_df = texts_df.join(F.broadcast(sampled_df), key_cols).dropDuplicates(
        key_cols
    )
    sort_keys = [("toxic", "ascending"), ("draw", "ascending")]
    return examples_df.select("toxic", "draw", "text").toArrow().sort_by(sort_keys)


def _build_features(
    text_indices: np.ndarray, savings: np.ndarray, min_saving: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the logistic regression features and hit count of each text."""
    starts = run_starts(text_indices)
    is_hit = savings >= min_saving
    ends = np.append(starts, len(text_indices))[1:]
    cum_savings = lengths_to_offsets(savings * is_hit) / min_saving
    rolling_ends = np.minimum(
        np.arange(len(text_indices)) + _STRETCH_WINDOWS, ends[text_indices]
    )
    peak_savings = np.maximum.reduceat(
        cum_savings[rolling_ends] - cum_savings[:-1], starts
    )
    hit_counts = np.add.reduceat(is_hit, starts, dtype=np.int64)
    log_features = np.log1p(
        [
            hit_counts,
            cum_savings[ends] - cum_savings[starts],
            peak_savings,
            ends - starts,
        ]
    )
    return np.column_stack([np.ones(len(hit_counts)), *log_features]), hit_counts


def _calibrate(
    holdout_savings: Sequence[tuple], is_toxic: np.ndarray
) -> tuple[int, np.ndarray]:
    """Return the hit threshold with the lowest logistic regression loss, and its weights."""
    fits = {}
    for threshold in _THRESHOLDS:
        features = np.vstack(
            [_build_features(*fold, threshold)[0] for fold in holdout_savings]
        )
        fits[threshold] = _logistic_fit(features, is_toxic)
    best_threshold = min(fits, key=lambda threshold: fits[threshold][0])
    return best_threshold, fits[best_threshold][1]


def _logistic_fit(
    features: np.ndarray, targets: np.ndarray
) -> tuple[float, np.ndarray]:
    """Fit ridge logistic regression with damped Newton steps and return the loss and weights."""

    def loss(weights: np.ndarray) -> float:
        logits = features @ weights
        return (
            np.logaddexp(0, logits) - targets * logits
        ).sum() + _RIDGE / 2 * weights @ weights

    weights = np.zeros(features.shape[1])
    while True:
        probs = _sigmoid(features @ weights)
        gradient = features.T @ (probs - targets) + _RIDGE * weights
        hessian = features.T * (probs * (1 - probs)) @ features + _RIDGE * np.eye(
            len(weights)
        )
        step = np.linalg.solve(hessian, gradient)
        new_weights = min(
            (weights - step / 2**halvings for halvings in range(10)), key=loss
        )
        if loss(weights) - loss(new_weights) < 1e-9:
            return loss(weights), weights
        weights = new_weights


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
