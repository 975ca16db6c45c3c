"""Language identification for multilingual documents.

Each language is modelled as a distribution over byte n-grams, and each document as a sequence of
short monolingual spans. Expectation-maximisation estimates the maximum-likelihood proportions. An
additional language is accepted only if its likelihood gain exceeds a penalty (Lui, Lau and Baldwin,
2014). An extra *background* component absorbs spans that random bytes explain better than any
trained language: encoded data, keyboard noise and unknown scripts.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ticketloom.functions.arrays import column_to_numpy
from ticketloom.llm.corpus import limit_arrow_batch_size, select_text_bytes
from ticketloom.llm.mixtures import Mixtures
from ticketloom.llm.texts import (
    LETTERS_ONLY,
    Texts,
    rebatch_by_bytes,
    list_array,
    lengths_to_offsets,
    run_starts,
)

UNDETERMINED = "und"
MAX_LANGUAGES = 256

# The feature space is all byte pairs, followed by an equal number of hash buckets for byte 4-grams.
_N_BYTE_PAIRS = 1 << 16
_N_FEATURES = 2 * _N_BYTE_PAIRS
_SPAN_BYTES = 32
# Each byte appears in several overlapping n-grams, so their summed log-likelihoods are scaled down.
_OVERLAP_FACTOR = 4.0
# Probability mass each language reserves for the mean distribution and for unseen n-grams.
_SMOOTHING, _UNSEEN = 0.02, 0.02
_RESULT_SCHEMA = (
    "lang_pred string, score double, mixture array<struct<lang: string, proportion: double>>, "
    "background double"
)


@dataclass(frozen=True)
class LanguageModel:
    """Log-likelihood ratios per n-gram feature and language, relative to the mean over languages.

    The last column of ``evidence`` holds the ratios for the background component.
    """

    languages: tuple[str, ...]
    evidence: np.ndarray


@dataclass(frozen=True)
class MixtureSettings:
    """Model selection and convergence settings for fitting language mixtures.

    Each additional language must raise the log-likelihood by ``penalty * log(1 + spans)``; there is
    no other limit on their number. Fitting stops within ``tolerance`` of the best log-likelihood.
    """

    penalty: float = 2.0
    tolerance: float = 0.01

    def __post_init__(self) -> None:
        if self.penalty < 0 or self.tolerance < 1e-6:
            raise ValueError(
                "penalty must not be negative, and tolerance be 1e-6 at least"
            )


def fit_languages(docs: DataFrame) -> LanguageModel:
    """Fit a model from the n-gram counts of ``text``, grouped by ``lang``.

    Rows with a null or ``und`` label, or with no n-grams, are ignored. Rows are not deduplicated.
    If no rows remain, the model has no languages. The model takes 0.5 MB per language regardless of
    corpus size. Raises ``ValueError`` if there are more than ``MAX_LANGUAGES`` distinct labels.
    """
    labelled_df = select_text_bytes(docs, F.col("lang").cast("string")).filter(
        F.col("lang") != UNDETERMINED
    )
    labels = labelled_df.select("lang").distinct().limit(MAX_LANGUAGES + 1).collect()
    if len(labels) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    languages = sorted(row.lang for row in labels)

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(languages) * _N_FEATURES, dtype=np.int64)
        for batch in rebatch_by_bytes(batches):
            lang_offsets = (
                pc.index_in(batch["lang"], pa.array(languages)).to_numpy() * _N_FEATURES
            )
            for doc_indices, features in _span_features(Texts.of(batch["text"])):
                np.add.at(counts, (features + lang_offsets[doc_indices]).ravel(), 1)
        nonzero_indices = np.flatnonzero(counts)
        yield pa.record_batch({"cell": nonzero_indices, "n": counts[nonzero_indices]})

    partial_counts_df = labelled_df.mapInArrow(count_ngrams, "cell long, n long")
    totals = partial_counts_df.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros((len(languages), _N_FEATURES))
    counts.flat[column_to_numpy(totals, "cell")] = column_to_numpy(totals, "n")
    return _build_language_model(languages, counts)


def identify_languages(
    docs: DataFrame, model: LanguageModel, settings: MixtureSettings = MixtureSettings()
) -> DataFrame:
    """Return ``doc_id``, the dominant language ``lang_pred``, ``score`` and ``mixture`` per row.

    ``mixture`` lists the selected languages by descending proportion, with ties broken by name. The
    proportions and ``background`` sum to 1. If the text is all background, ``lang_pred`` falls back
    to the most likely trained language. ``score``, in [0, 1], is the dominant language's proportion
    times the probability that this part of the text is in that language.

    Texts are never truncated. Null texts and texts without letters get ``und`` with score 0, as do
    all texts if the model has no languages. IDs are passed through, including nulls and duplicates,
    and extra columns are ignored. Empty input returns no rows.
    """
    return _with_languages(
        docs.select("doc_id", "text"), "text", model, settings, keep_text=False
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    *,
    min_share: float = 0.5,
    languages: Sequence[str] | None = None,
    settings: MixtureSettings = MixtureSettings(),
) -> DataFrame:
    """Return the rows, unchanged, that have at least ``min_share`` of their text in ``languages``.

    By default, any mixture of the model's languages is accepted. Null texts and texts without
    letters are dropped. If the model has no languages, only those rows are dropped.
    """
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    temp_cols = [f"column{i}" for i in range(len(docs.columns))]
    text_col = temp_cols[[name.lower() for name in docs.columns].index("text")]
    predictions_df = _with_languages(
        docs.toDF(*temp_cols), text_col, model, settings, keep_text=True
    )
    target_entries = F.filter(
        "mixture", lambda x: x["lang"].isin(*(languages or model.languages))
    )
    target_share = F.aggregate(
        target_entries, F.lit(0.0), lambda acc, x: acc + x["proportion"]
    )
    return (
        predictions_df.filter(target_share >= min_share)
        .select(temp_cols)
        .toDF(*docs.columns)
    )


def _with_languages(
    df: DataFrame,
    text_col: str,
    model: LanguageModel,
    settings: MixtureSettings,
    keep_text: bool,
) -> DataFrame:
    limit_arrow_batch_size(df.sparkSession)
    languages = model.languages
    evidence_bc = df.sparkSession.sparkContext.broadcast(model.evidence)
    df = df.withColumn(text_col, F.col(text_col).cast("string")).withColumnRenamed(
        text_col, "text"
    )
    passthrough_fields = [
        field for field in df.schema if keep_text or field.name != "text"
    ]
    passthrough_cols = [field.name for field in passthrough_fields]

    def infer_mixtures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, (4 << 20) // max(len(languages), 4)):
            predictions = _identify_batch(
                batch["text"], languages, evidence_bc.value, settings
            )
            yield pa.record_batch(
                {name: batch[name] for name in passthrough_cols} | predictions
            )

    schema = StructType(passthrough_fields + StructType.fromDDL(_RESULT_SCHEMA).fields)
    return df.mapInArrow(infer_mixtures, schema).withColumnRenamed("text", text_col)


def _span_features(texts: Texts) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of spans as document indices and n-gram features, with one column per span."""
    for doc_indices, spans in texts.translated(LETTERS_ONLY).windows(
        _SPAN_BYTES + 3, _SPAN_BYTES
    ):
        span_bytes = np.ascontiguousarray(spans.T).astype(np.uint32)
        bigrams = span_bytes[:-1] << 8 | span_bytes[1:]
        fourgram_hashes = (bigrams[:-2] << 16 | bigrams[2:]) * np.uint32(
            0x9E3779B1
        ) >> 16
        yield doc_indices, np.vstack(
            [bigrams[:-2], fourgram_hashes + _N_BYTE_PAIRS]
        ).astype(np.intp)


def _build_language_model(
    languages: Sequence[str], counts: np.ndarray
) -> LanguageModel:
    """Build the model, smoothing each language towards the mean so unseen n-grams favour none.

    The background component is uniform over 4-grams and neutral on bigrams.
    """
    ((_, padding_features),) = _span_features(Texts.of(pa.array([""])))
    counts[:, np.unique(padding_features)] = 0
    has_ngrams = counts.any(axis=1)
    probs = (
        counts[has_ngrams] / counts[has_ngrams].sum(axis=1, keepdims=True)
        + _UNSEEN / _N_FEATURES
    )
    mean_probs = probs.mean(axis=0) if len(probs) else np.ones(_N_FEATURES)
    background = np.where(
        np.arange(_N_FEATURES) < _N_BYTE_PAIRS, mean_probs, 1 / _N_FEATURES
    )
    smoothed = np.vstack(
        [(1 - _SMOOTHING) * probs + _SMOOTHING * mean_probs, background]
    )
    evidence = np.log(smoothed / mean_probs) / _OVERLAP_FACTOR
    evidence[:, np.unique(padding_features)] = 0
    trained_languages = tuple(
        name for name, is_trained in zip(languages, has_ngrams) if is_trained
    )
    return LanguageModel(
        trained_languages, np.ascontiguousarray(evidence.T, dtype=np.float32)
    )


def span_likelihoods(texts: Texts, evidence: np.ndarray) -> Mixtures:
    """Compute the log-likelihood of each span under every language and the background."""
    doc_indices, span_scores = [], []
    for batch_doc_indices, features in _span_features(texts):
        doc_indices.append(batch_doc_indices)
        span_scores.append(sum(evidence.take(row, axis=0) for row in features))
    doc_indices = np.concatenate(doc_indices)
    span_scores = np.ascontiguousarray(np.vstack(span_scores).T)
    # Drop all-zero spans, which only slow convergence, but keep at least one span per document.
    keep_mask = span_scores.any(axis=0)
    keep_mask[run_starts(doc_indices)] = True
    return Mixtures(
        span_scores.compress(keep_mask, axis=1), np.bincount(doc_indices[keep_mask])
    )


def _identify_batch(
    texts: pa.Array,
    languages: Sequence[str],
    evidence: np.ndarray,
    settings: MixtureSettings,
) -> dict[str, pa.Array]:
    labels = pa.array([*languages, UNDETERMINED])
    has_letter = pc.match_substring_regex(texts, r"\pL").fill_null(False)
    is_identifiable = has_letter.to_numpy(zero_copy_only=False) & bool(languages)
    proportions = np.ones((1, len(texts)))
    dominant_lang = 0
    scores = 0.0
    if languages:
        spans = span_likelihoods(Texts.of(texts), evidence)
        proportions = spans.best(settings.penalty, settings.tolerance)
        dominant_lang, scores = _select_dominant_language(spans, proportions)
    sort_order = np.argsort(-proportions[:-1].T, axis=1, kind="stable")
    sorted_proportions = np.take_along_axis(proportions[:-1].T, sort_order, axis=1)
    in_mixture = (sorted_proportions > 0) & is_identifiable[:, None]
    field_arrays = [labels.take(sort_order[in_mixture]), sorted_proportions[in_mixture]]
    mixtures = pa.StructArray.from_arrays(field_arrays, ["lang", "proportion"])
    return {
        "lang_pred": labels.take(
            np.where(is_identifiable, dominant_lang, len(languages))
        ),
        "score": pa.array(np.where(is_identifiable, np.clip(scores, 0, 1), 0)),
        "mixture": list_array(lengths_to_offsets(in_mixture.sum(axis=1)), mixtures),
        "background": pa.array(np.where(is_identifiable, proportions[-1], 1)),
    }


def _select_dominant_language(
    spans: Mixtures, proportions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index and score of the highest-proportion trained language for each document."""
    most_likely_lang = spans.per_document(spans.log_likelihoods[:-1]).argmax(axis=0)
    dominant_lang = np.where(
        proportions[:-1].any(axis=0), proportions[:-1].argmax(axis=0), most_likely_lang
    )
    log_likelihoods = spans.per_document(
        spans.log_likelihoods * spans.responsibilities(proportions, dominant_lang)
    )
    odds = np.exp(log_likelihoods - log_likelihoods.max(axis=0))
    return (
        dominant_lang,
        (proportions * odds / odds.sum(axis=0))[
            dominant_lang, np.arange(len(dominant_lang))
        ],
    )
