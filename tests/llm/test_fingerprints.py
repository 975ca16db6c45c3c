"""Tests for weighted MinHash fingerprints.

Fingerprints must match Ioffe's consistent weighted sampling, and their collision rate must match
the generalised Jaccard similarity.
"""

import math
import re
import struct
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from tests.llm.support import (
    row_multiset,
    make_documents_df,
    replace_random_words,
    edge_case_rows,
    prose,
)
from tests.support import get_query_plan
from ticketloom.llm import jobs
from ticketloom.llm.fingerprints import (
    N_SAMPLES,
    fingerprint_terms,
    fingerprint_texts,
    gamma_quantiles,
    fingerprint_similarity,
)
from ticketloom.runtime import create_local_dataframe

GAMMA_QUANTILES = gamma_quantiles()


def spark_xxhash64(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content, seed=42)


def reference_weighted_samples(weights, n_samples):
    """Return ``(term, step)`` consistent weighted samples using the operator's random numbers."""

    def draw_sample(term, weight, sample):
        bits = spark_xxhash64(struct.pack("<Q", spark_xxhash64(term.encode()) ^ sample))
        v = ((bits >> 32) + 0.5) / 2**32
        u = ((bits >> 9) % 2**23 + 0.5) / 2**23
        r = -math.log(u * v)
        c = GAMMA_QUANTILES[bits % len(GAMMA_QUANTILES)]
        beta = -math.log(u) / r
        t = math.floor(math.log(weight) / r + beta)
        return c / (math.exp(r * (t - beta)) * math.exp(r)), term, t

    return [
        min(draw_sample(*pair, sample) for pair in weights.items())[1:]
        for sample in range(n_samples)
    ]


def assert_same_samples(fingerprints, term_weights):
    """Assert that fingerprints match at a position iff their reference ``(term, step)`` pairs do."""
    n_samples = len(fingerprints[0]) // 4
    expected = [
        reference_weighted_samples(weights, n_samples) for weights in term_weights
    ]
    for i in range(n_samples):
        hashes = [fingerprint[4 * i : 4 * i + 4] for fingerprint in fingerprints]
        expected_samples = [samples[i] for samples in expected]
        assert (
            len(set(hashes))
            == len(set(expected_samples))
            == len(set(zip(hashes, expected_samples)))
        )


def test_gamma_quantiles_match_sum_of_two_exponentials():
    samples = np.sort(np.random.default_rng(0).exponential(size=(2, 10**6)).sum(axis=0))
    empirical_cdf = np.searchsorted(samples, GAMMA_QUANTILES) / len(samples)
    np.testing.assert_allclose(
        empirical_cdf, np.linspace(0, 1, len(GAMMA_QUANTILES)), atol=0.003
    )


def test_text_fingerprints_match_reference_including_edge_cases(spark, tiny_tasks):
    counts = np.random.default_rng(0).geometric(0.3, (60, 4)) - 1
    rows = list(
        enumerate(
            " ".join(np.repeat(["Žena", "ŽENA,", "7", "жу"], doc_counts))
            for doc_counts in counts
        )
    )
    rows += [*edge_case_rows()[:-1], (99, "?!")]
    result_df = fingerprint_texts(
        make_documents_df(spark, rows), ["doc_id", "text"], n_samples=12
    )
    assert row_multiset(result_df, "doc_id", "text") == row_multiset(rows)
    texts, fingerprints = zip(
        *((row.text or "", row.fingerprint) for row in result_df.collect())
    )
    term_counts = [
        Counter(re.findall(r"[^\W_]+", text.lower()) or [text]) for text in texts
    ]
    assert_same_samples(fingerprints, term_counts)


def test_supports_extreme_custom_weights_and_ignores_invalid_entries(spark):
    scales = np.repeat([1e-9, 0.3, 1e9], 8)[:, None]
    weights = np.random.default_rng(0).lognormal(size=(24, 3)) * scales
    term_weights = [dict(zip("abc", doc_weights)) for doc_weights in weights.tolist()]
    rows = [
        (doc_id, *pair)
        for doc_id, doc_weights in enumerate(term_weights)
        for pair in doc_weights.items()
    ]
    invalid_entries = [
        ("e", 0.0),
        ("f", -1.0),
        ("g", None),
        ("h", math.nan),
        ("i", math.inf),
        (None, 1.0),
    ]
    rows += [(0, *pair) for pair in invalid_entries] + [(23, "a", 1.0), (99, "e", 0.0)]
    terms_df = create_local_dataframe(
        spark, rows, "doc_id long, term string, weight double"
    )
    *fingerprints, empty_doc_fingerprint = (
        fp for _, fp in sorted(fingerprint_terms(terms_df).collect())
    )
    assert_same_samples(fingerprints, term_weights)
    assert len(empty_doc_fingerprint) == 4 * N_SAMPLES


def test_collision_rate_matches_generalised_jaccard_similarity(spark):
    # In every case except the last, both sides have the same terms and differ only in weights.
    cases = [
        ([1, 1, 1], [3, 3, 3]),
        ([9, 1], [1, 9]),
        ([0.2, 0.05], [0.1, 0.1]),
        ([5, 1], [4, 0]),
    ]
    rows = [
        {
            "kind": case_id,
            "trial": trial,
            "side": side,
            "term": f"{trial} {i}",
            "weight": float(x),
        }
        for case_id, sides in enumerate(cases)
        for trial in range(400)
        for side, weights in enumerate(sides)
        for i, x in enumerate(weights)
    ]
    terms_df = spark.createDataFrame(pa.Table.from_pylist(rows))
    sides = fingerprint_terms(terms_df, ["kind", "trial", "side"]).groupBy(
        "kind", "trial"
    )
    pairs_df = sides.agg(
        F.min("fingerprint").alias("one"), F.max("fingerprint").alias("other")
    )
    collision_rates = dict(
        pairs_df.groupBy("kind")
        .agg(F.avg(fingerprint_similarity("one", "other")))
        .collect()
    )
    for case_id, sides in enumerate(cases):
        similarity = np.minimum(*sides).sum() / np.maximum(*sides).sum()
        assert collision_rates[case_id] == pytest.approx(similarity, abs=0.01)


def test_similarity_decreases_with_edits_and_handles_unspaced_text(spark):
    text = prose("base", 400)
    cjk_text = "".join(map(chr, range(0x4E00, 0x4F00)))
    pairs = [
        (text, text.upper()),
        (text, replace_random_words(text, 1, 20)),
        (text, replace_random_words(text, 1, 200)),
        (text, prose("other", 400, "br")),
        (cjk_text, cjk_text[:-12]),
        (None, ""),
    ]
    rows = [(pair_id, text) for pair_id, pair in enumerate(pairs) for text in pair]
    grouped = fingerprint_texts(make_documents_df(spark, rows)).groupBy("doc_id")
    scores = dict(
        grouped.agg(
            fingerprint_similarity(F.min("fingerprint"), F.max("fingerprint"))
        ).collect()
    )
    assert (
        scores[0]
        == scores[5]
        == 1
        > scores[1]
        > 0.75
        > 0.55
        > scores[2]
        > 0.15
        > scores[3]
    )
    assert scores[4] > 0.8


def test_empty_input_returns_no_rows(spark):
    assert fingerprint_texts(make_documents_df(spark, [])).collect() == []


def test_job_avoids_python_udfs_and_does_not_shuffle_text(spark, small_dir):
    result_df = jobs.fingerprints(spark, small_dir)
    plan = get_query_plan(result_df)
    shuffle_inputs = " ".join(re.findall(r"\) Exchange\n(Input.*)", plan))
    assert not re.search("Python|Pandas|Arrow", plan)
    assert "key0" in shuffle_inputs and not re.search("text|term", shuffle_inputs)
    assert (
        result_df.count()
        == spark.read.parquet(f"{small_dir}/documents.parquet").count()
    )
