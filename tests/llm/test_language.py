"""Tests for identifying document languages and their proportions by mixture inference."""

import base64
import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    SYLLABLES,
    assert_columns_preserved,
    row_multiset,
    make_documents_df,
    edge_case_rows,
    prose,
)
from tests.support import assert_same_rows
from ticketloom.llm import jobs
from ticketloom.llm.corpus import held_out, read_corpus_table
from ticketloom.llm.language import (
    fit_languages,
    identify_languages,
    filter_by_language,
    span_likelihoods,
)
from ticketloom.llm.texts import Texts

# Alphabets of synthetic languages; each overlaps with the next.
ALPHABETS = ("abcdef", "efghij", "ijklmn", "mnopqr", "qrstuv", "uvwxyz")


def make_random_text(seed, alphabet, n_words):
    rng = random.Random(f"{seed} {alphabet}")
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(n_words)
    )


def brute_force_mixture(likelihoods, penalty):
    """Fit every component subset and return the proportions with the best penalised likelihood."""
    n_components, n_spans = likelihoods.shape
    subsets = (
        s for n in range(n_components) for s in combinations(range(n_components), n + 1)
    )
    masks = np.array([np.isin(range(n_components), subset) for subset in subsets])
    proportions = masks / masks.sum(axis=1, keepdims=True)
    for _ in range(300):
        proportions *= (1 / (proportions @ likelihoods)) @ likelihoods.T / n_spans
    log_likelihoods = np.log(proportions @ likelihoods).sum(axis=1)
    return proportions[
        np.argmax(log_likelihoods - penalty * np.log1p(n_spans) * masks.sum(axis=1))
    ]


@pytest.fixture(scope="module")
def six_languages(spark):
    rows = [
        (doc_id, make_random_text("learn", alphabet, 5000))
        for doc_id, alphabet in enumerate(ALPHABETS)
    ]
    return fit_languages(make_documents_df(spark, rows, lang=ALPHABETS))


@pytest.fixture(scope="module")
def model(spark):
    labels = [*SYLLABLES] * 10
    rows = [(doc_id, prose(doc_id, 200, label)) for doc_id, label in enumerate(labels)]
    invalid_rows = [(90, prose(90)), (91, None), (None, "123")]
    return fit_languages(
        make_documents_df(
            spark, rows + invalid_rows, lang=[*labels, None, "ka", "digits"]
        )
    )


def test_predicts_language_of_held_out_documents(sample):
    labels = pq.read_table(f"{sample.data_dir}/documents.parquet").to_pandas()
    predictions = sample[jobs.language_id].merge(labels)
    holdout = predictions[predictions.held_out]
    assert len(predictions) == len(labels) and 0.15 < predictions.held_out.mean() < 0.25
    assert (holdout.lang_pred == holdout.lang).mean() > 0.98


def test_recovers_proportions_and_ignores_single_foreign_word(spark, model):
    def make_mixed_text(**bytes_by_language):
        parts = (
            prose("new", 3000, lang).encode()[:size]
            for lang, size in bytes_by_language.items()
        )
        return b" ".join(parts).decode(errors="ignore")

    rows = [
        (1, make_mixed_text(br=7000, ka=3000)),
        (2, make_mixed_text(ka=5000, жу=3000, br=2000)),
    ]
    rows.append((3, make_mixed_text(ka=9000, br=8)))
    predictions = identify_languages(make_documents_df(spark, rows), model).collect()
    assert {row.doc_id: dict(row.mixture) for row in predictions} == {
        1: pytest.approx({"br": 0.7, "ka": 0.3}, abs=0.02),
        2: pytest.approx({"ka": 0.5, "жу": 0.3, "br": 0.2}, abs=0.02),
        3: {"ka": 1},
    }
    assert all(row.lang_pred == row.mixture[0].lang for row in predictions)


def test_six_language_document_is_identified_and_passes_filter(spark, six_languages):
    docs = make_documents_df(
        spark,
        [
            (
                1,
                " ".join(
                    make_random_text("new", alphabet, 300) for alphabet in ALPHABETS
                ),
            )
        ],
    )
    (prediction,) = identify_languages(docs, six_languages).collect()
    assert dict(prediction.mixture) == pytest.approx(
        dict.fromkeys(ALPHABETS, 1 / 6), abs=0.01
    )
    assert (
        prediction.background == 0
        and filter_by_language(docs, six_languages).count() == 1
    )


def test_language_selection_matches_brute_force(six_languages):
    rng = random.Random(0)
    alphabets = [*ALPHABETS, "".join(ALPHABETS)]
    mixes = (rng.sample(alphabets, i % 7 + 1) for i in range(70))
    texts = [
        " ".join(
            make_random_text(mix, alphabet, rng.choice([1, 4, 30])) for alphabet in mix
        )
        for mix in mixes
    ]
    spans = span_likelihoods(Texts.of(pa.array(texts)), six_languages.evidence)
    likelihoods_by_doc = np.split(
        np.exp(spans.log_likelihoods), spans.starts[1:], axis=1
    )
    expected = np.column_stack(
        [
            brute_force_mixture(likelihoods, penalty=2)
            for likelihoods in likelihoods_by_doc
        ]
    )
    np.testing.assert_allclose(
        spans.best(penalty=2, tolerance=1e-4), expected, atol=1e-3
    )
    assert np.count_nonzero(expected, axis=0).max() > 4 and expected[-1].any()


def test_filter_drops_noise_and_unseen_scripts_but_keeps_corpus(spark, small_dir):
    docs = read_corpus_table(spark, small_dir)
    rng = random.Random(0)
    corpus_model = fit_languages(docs.where(~held_out()))
    language_samples = (
        docs.where("n_chars > 1000")
        .groupBy("lang")
        .agg(F.expr("left(max(text), 1000)"))
    )
    # The noise samples are synthetic.
    texts = [
        base64.b64encode(rng.randbytes(600)).decode(),
        "Сегодня утром на улице шёл сильный дождь, и мы остались дома.",
        "今天早上外面下着大雨，所以我们留在家里。",
        make_random_text(0, "bcdfghjklmnpqrstvwxz", 50),
        " ".join(text for _, text in language_samples.collect()),
    ]
    test_docs = make_documents_df(spark, list(enumerate(texts)))
    assert row_multiset(
        filter_by_language(test_docs, corpus_model), "doc_id"
    ) == row_multiset([(4,)])
    predicted_languages = {
        row.lang_pred for row in identify_languages(test_docs, corpus_model).collect()
    }
    assert predicted_languages <= set(corpus_model.languages)
    assert filter_by_language(docs, corpus_model).count() == docs.count()


def test_held_out_labels_do_not_affect_predictions(spark, small_dir, tmp_path):
    relabelled = F.when(held_out(), "xx").otherwise(F.col("lang"))
    docs = read_corpus_table(spark, small_dir).withColumn("lang", relabelled)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    actual, expected = (
        jobs.language_id(spark, data_dir) for data_dir in (str(tmp_path), small_dir)
    )
    assert_same_rows(actual.drop("mixture"), expected.drop("mixture"))


def test_handles_edge_case_rows(spark, model):
    rows = edge_case_rows()
    predictions = identify_languages(make_documents_df(spark, rows), model).collect()
    assert model.languages == tuple(sorted(SYLLABLES))
    expected = (
        (doc_id, not any(map(str.isalpha, text or ""))) for doc_id, text in rows
    )
    assert row_multiset(
        (row.doc_id, row.lang_pred == "und") for row in predictions
    ) == row_multiset(expected)
    assert all(
        0 < row.score <= 1 or (row.background, row.mixture) == (1, [])
        for row in predictions
    )
    assert {
        row.doc_id for row in predictions if row.score == 0 and row.lang_pred != "und"
    } == {9009}


def test_filter_selects_by_language_and_preserves_columns(spark, model):
    docs = make_documents_df(
        spark, [(1, prose(1)), (2, prose(2, 80, "br")), (3, "123"), (4, None)]
    )
    assert row_multiset(filter_by_language(docs, model), "doc_id") == row_multiset(
        [(1,), (2,)]
    )
    assert row_multiset(
        filter_by_language(docs, model, languages=["br"]), "doc_id"
    ) == row_multiset([(2,)])
    assert_columns_preserved(filter_by_language(docs, model), docs)


def test_handles_empty_input_and_empty_training_set(spark, model):
    assert identify_languages(make_documents_df(spark, []), model).collect() == []
    empty_model = fit_languages(make_documents_df(spark, [], lang=[]))
    docs = make_documents_df(spark, [(1, "a"), (2, "")])
    assert row_multiset(
        identify_languages(docs, empty_model), "lang_pred", "score"
    ) == {("und", 0): 2}
    assert row_multiset(
        filter_by_language(docs, empty_model), "doc_id"
    ) == row_multiset([(1,)])
