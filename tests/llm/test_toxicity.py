"""Tests for toxicity classification based on compression distance."""

import random
import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.llm.support import row_multiset, make_documents_df, edge_case_rows, prose
from tests.support import assert_same_rows, copy_tables, sample_dir
from ticketloom.llm import jobs, toxicity
from ticketloom.llm.corpus import held_out, read_corpus_table
from ticketloom.llm.dictionaries import (
    WINDOW_BYTES,
    WINDOW_STRIDE,
    make_compressor,
    train_dictionary_pair,
)
from ticketloom.llm.texts import Texts
from ticketloom.llm.toxicity import fit_toxicity, score_toxicity
from ticketloom.runtime import create_local_dataframe

# Synthetic placeholders for abusive words.
INSULTS = ("blorvax", "quegwump", "zindle")


def abusive(seed, n_words=80):
    rng = random.Random(seed)
    words = prose(seed, n_words).split()
    for i in rng.sample(range(n_words), 3):
        words[i] = rng.choice(INSULTS)
    return " ".join(words)


def make_labels_df(spark, rows):
    return create_local_dataframe(spark, rows, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def training(spark):
    rows = [
        (n, (abusive if n % 4 == 0 else prose)(n, 40 + n)) for n in range(200)
    ] + edge_case_rows()
    labels = [(n, int(n % 4 == 0)) for n in range(200)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (9001, 0),
    ]
    return make_documents_df(spark, rows), make_labels_df(spark, labels)


@pytest.fixture(scope="module")
def model(training):
    return fit_toxicity(*training)


def test_held_out_recall_and_false_positive_rate(spark):
    data_dir = sample_dir("sf0.1")
    labels = pq.read_table(f"{data_dir}/labels.parquet").to_pandas()
    holdout = (
        jobs.toxicity(spark, data_dir)
        .where("held_out")
        .toArrow()
        .to_pandas()
        .merge(labels)
    )
    assert holdout[holdout.toxic == 1].predicted.mean() > 0.88
    assert holdout[holdout.toxic == 0].predicted.mean() < 0.02


def test_classifies_unseen_texts_and_long_text_with_toxic_suffix(spark, model):
    rows = [(n, abusive(n).upper() if n % 2 else prose(n)) for n in range(1000, 1040)]
    rows.append((2001, f"{prose('long', 5000)} {abusive(1)}"))
    predictions = score_toxicity(make_documents_df(spark, rows), model).collect()
    assert all(
        row.predicted == row.doc_id % 2 == (row.score >= 0.5) for row in predictions
    )


def test_benign_word_containing_insult_has_no_compression_savings():
    ordinary_texts = [
        f"{prose(n)} unzindled {prose(-n)}".encode() for n in range(100, 160)
    ]
    dictionaries = train_dictionary_pair(
        [abusive(n).encode() for n in range(60)], ordinary_texts
    )
    _, (insult_savings, benign_savings) = dictionaries.savings(
        Texts.of(pa.array(["ka zindle ri", "ka unzindled ri"]))
    )
    assert insult_savings >= 2 and benign_savings <= 0


@pytest.mark.parametrize(("first_letter", "gap"), [(0x4E00, ""), (0x430, " ")])
def test_learns_long_insults_in_scripts_with_and_without_spaces(
    spark, first_letter, gap
):
    letters = [chr(first_letter + offset) for offset in range(32)]
    # A synthetic 15-letter insult.
    insult = "".join(letters[1::2][:15])

    def make_text(doc_id):
        rng = random.Random(doc_id)
        words = ["".join(rng.choices(letters, k=rng.randint(2, 9))) for _ in range(30)]
        return gap.join(rng.sample(words + [insult] * (doc_id % 2), 30 + doc_id % 2))

    docs = make_documents_df(
        spark, [(doc_id, make_text(doc_id)) for doc_id in range(340)]
    )
    fitted_model = fit_toxicity(
        docs, make_labels_df(spark, [(doc_id, doc_id % 2) for doc_id in range(300)])
    )
    predictions = score_toxicity(docs.where("doc_id >= 300"), fitted_model).collect()
    assert insult.encode() in fitted_model.dictionaries.toxic
    assert all(row.predicted == row.doc_id % 2 for row in predictions)


def test_dictionaries_contain_class_vocabulary_within_size_limit():
    rng = random.Random(0)
    # Synthetic vocabularies, each exclusive to one class.
    toxic_words = [
        "".join(rng.choices("abcdefghijklmnopqrstu", k=9)) for _ in range(4500)
    ]
    ordinary_words = ["".join(rng.choices("vwxz", k=9)) for _ in range(9)]
    toxic_texts = [
        " ".join(rng.sample(toxic_words, len(toxic_words))).encode() for _ in range(25)
    ]
    ordinary_texts = [
        f"{prose(n, 8000)} {' '.join(rng.sample(ordinary_words, 9))}".encode()
        for n in range(40)
    ]
    default_pair = train_dictionary_pair(toxic_texts, ordinary_texts)
    small_pair = train_dictionary_pair(toxic_texts, ordinary_texts, 1000)
    assert sum(word.encode() in default_pair.toxic for word in toxic_words) > 4100
    assert any(word.encode() in default_pair.ordinary for word in ordinary_words)
    assert 400 < len(small_pair.toxic) <= 1000 and 0 < len(small_pair.ordinary) <= 1000
    swapped_pair = train_dictionary_pair(ordinary_texts, toxic_texts, 1000)
    assert (swapped_pair.ordinary, swapped_pair.toxic) == (
        small_pair.toxic,
        small_pair.ordinary,
    )


def test_savings_match_per_window_compression(model):
    texts = [abusive(7, 300), "", "Zindle!", "é 12", prose(3, 50, "жу")]
    dictionaries = model.dictionaries
    ordinary_compressor = make_compressor(dictionaries.ordinary)
    toxic_compressor = make_compressor(dictionaries.toxic)
    expected = []
    for doc_index, text in enumerate(texts):
        normalized = re.sub(rb"[^a-z\x80-\xff]+", b"  ", f" {text} ".encode().lower())
        for start in range(0, len(normalized) + 1, WINDOW_STRIDE):
            window = (b" " + normalized)[start : start + WINDOW_BYTES].ljust(
                WINDOW_BYTES
            ) + b"\1" * 32
            expected.append(
                (
                    doc_index,
                    len(ordinary_compressor.compress(window))
                    - len(toxic_compressor.compress(window)),
                )
            )
    assert list(zip(*dictionaries.savings(Texts.of(pa.array(texts))))) == expected


def test_held_out_labels_do_not_affect_scores(spark, small_dir, tmp_path):
    flipped = F.when(held_out(), 1 - F.col("toxic")).otherwise(F.col("toxic"))
    labels = read_corpus_table(spark, small_dir, "labels").withColumn("toxic", flipped)
    labels.write.parquet(
        f"{copy_tables(small_dir, tmp_path, 'documents')}/labels.parquet"
    )
    assert_same_rows(
        jobs.toxicity(spark, str(tmp_path)), jobs.toxicity(spark, small_dir)
    )


def test_scores_edge_case_rows_as_non_toxic(spark, model):
    predictions = score_toxicity(
        make_documents_df(spark, edge_case_rows()), model
    ).collect()
    assert row_multiset(row[:1] for row in predictions) == row_multiset(
        row[:1] for row in edge_case_rows()
    )
    assert all(0 <= row.score < 0.5 for row in predictions)
    assert score_toxicity(make_documents_df(spark, []), model).collect() == []


def test_training_sample_respects_row_and_byte_limits(training):
    sample = toxicity._sample(*training, max_rows=20, max_bytes=9000).to_pandas()
    class_sizes = sample.text.map(len).groupby(sample.toxic).agg(["size", "sum"])
    assert (
        len(class_sizes) == 2
        and (class_sizes["size"] <= 20).all()
        and (class_sizes["sum"] <= 9000).all()
    )


@pytest.mark.parametrize(
    "labels, predicted", [([], 0), ([(1, 0)], 0), ([(0, 1), (4, 1)], 1)]
)
def test_scores_are_constant_with_fewer_than_two_classes(
    spark, training, labels, predicted
):
    model = fit_toxicity(training[0], make_labels_df(spark, labels))
    ((_, actual),) = row_multiset(
        score_toxicity(training[0], model), "score", "predicted"
    )
    assert actual == predicted
