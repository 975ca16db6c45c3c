"""Tests that the paragraph classifier detects unseen licence wordings and ignores other prose."""

import math
import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.llm.support import row_multiset, make_documents_df, edge_case_rows, prose
from tests.support import get_query_plan
from ticketloom.llm import jobs
from ticketloom.llm.license_notices import NOTICES
from ticketloom.llm.licenses import classify_paragraphs, fit_licenses, scan_licenses

# All of these sentences are synthetic test data.
HELD_OUT_NOTICES = {
    "This project is made available under the MIT licence.": "mit",
    "(c) 2021 Example Ltd, APACHE LICENSE 2.0": "apache",
    "You can share it under the terms of the GNU General\nPublic License v2.": "gpl",
    "The library falls under the GNU Lesser General Public License.": "lgpl",
    "Our server is covered by the GNU Affero General Public License, version 3.": "agpl",
    "// SPDX-License-Identifier: BSD-2-Clause": "bsd",
    "Photo by A. Person, CC BY-SA 4.0": "cc-by-sa",
    "Shared under a Creative Commons Attribution 4.0 License.": "cc-by",
    "Reuse is governed by CC BY-NC-ND 4.0.": "cc-by-nc",
    "Copyright 1999 Example Inc. All Rights Reserved": "proprietary",
    "She lost her driving license in a public car park.": "unknown",
    "The general said that all seats were reserved.": "unknown",
    "Er kam mit dem Zug, Version 2.0 kam mit der Post.": "unknown",
    "Apache helicopters were released for export.": "unknown",
    "Free software is a subject that the foundation published a book on.": "unknown",
}


@pytest.fixture(scope="module")
def model(spark):
    return fit_licenses(make_documents_df(spark, []))


def test_classifies_held_out_and_training_notices(spark, model):
    cases = [
        *HELD_OUT_NOTICES.items(),
        *((text, family) for family in NOTICES for text in NOTICES[family]),
    ]
    rows = [
        (n, f"{prose(n)}.\n{text}\n\n{prose(-n)}") for n, (text, _) in enumerate(cases)
    ]
    results = scan_licenses(make_documents_df(spark, rows), model).collect()
    assert {cases[row.doc_id][0]: row.family for row in results} == dict(cases)


def detect_license_families(spark, model, texts):
    results = scan_licenses(
        make_documents_df(spark, list(enumerate(texts))), model
    ).collect()
    return {list(texts)[row.doc_id]: row.families for row in results}


def test_handles_similar_wording_negation_and_dual_licensing(spark, model):
    cases = {
        "SPDX-License-Identifier: BUSL-1.1": [],
        "SPDX-License-Identifier: SSPL-1.0": [],
        "SPDX-License-Identifier: EPL-2.0": [],
        "SPDX-License-Identifier: LicenseRef-Proprietary": [],
        "SPDX-License-Identifier: GPL-2.0-only": ["gpl"],
        "Licensed under the Eclipse Public License, Version 2.0.": [],
        "This file is not licensed under the MIT License.": [],
        "The ISC License doesn't apply to the pictures.": [],
        "It is no longer under the GNU GPL but under the BSD License.": ["bsd"],
        "Dual licensed under the MIT License or Apache License, Version 2.0.": [
            "apache",
            "mit",
        ],
    }
    assert detect_license_families(spark, model, cases) == cases


def test_families_excluded_from_training_are_unknown(spark):
    excluded_families = ("mit", "isc", "mpl", "bsd", "public-domain")
    training_notices = {
        family: texts
        for family, texts in NOTICES.items()
        if family not in excluded_families
    }
    excluded_notices = [
        text for family in excluded_families for text in NOTICES[family]
    ]
    actual = detect_license_families(
        spark,
        fit_licenses(make_documents_df(spark, []), training_notices),
        excluded_notices,
    )
    assert actual == dict.fromkeys(excluded_notices, [])


def test_full_license_texts_are_not_classified_as_referenced_licenses(spark, model):
    family_by_filename = {
        "GPL-3": "gpl",
        "LGPL-2": "lgpl",
        "Apache-2.0": "apache",
        "MPL-2.0": "mpl",
    }
    paths = [Path("/usr/share/common-licenses", name) for name in family_by_filename]
    if not all(map(Path.exists, paths)):
        pytest.skip("this system ships no licence texts")
    docs = make_documents_df(spark, list(enumerate(map(Path.read_text, paths))))
    results = sorted(scan_licenses(docs, model).collect())
    assert [row.family for row in results] == list(family_by_filename.values())


def test_probabilities_and_similarities_match_reference_scorer(spark, model):
    texts = [text for text in HELD_OUT_NOTICES if "\n" not in text] + [
        "Redistribution and use in source"
    ]
    weights = dict(model.weights.collect())
    templates = dict(model.templates.collect())
    docs = make_documents_df(spark, list(enumerate(texts)))
    results = classify_paragraphs(docs, model, min_probability=0).collect()
    assert len(results) == len(texts) * len(NOTICES)
    for row in results:
        normalized = re.sub(
            r"v?\d[\d.]*", " 0 ", texts[row.doc_id].lower().replace("cence", "cense")
        )
        words, label = re.findall(r"\w+", normalized), model.classes.index(row.family)
        ngrams = {*words, *map(" ".join, zip(words, words[1:]))} & weights.keys()
        log_odds = sum(
            coefs[label] - coefs[0]
            for coefs in [model.intercepts, *map(weights.get, ngrams)]
        )
        assert row.probability == pytest.approx(
            1 / (1 + math.exp(-log_odds / model.temperature))
        )
        overlaps = [
            (sum(t[g] for g in ngrams & t.keys()), sum(t.values()))
            for t in templates[label]
        ]
        _, _, similarity = max(
            (matched >= 0.6 * total, round(matched, 6), matched / total)
            for matched, total in overlaps
        )
        assert row.similarity == pytest.approx(similarity) and row.confirmed <= (
            similarity >= 0.6
        )


def test_prediction_with_low_template_similarity_is_not_confirmed(spark, model):
    docs = make_documents_df(
        spark, [(1, "Redistribution and use in source and binary forms")]
    )
    (prediction,) = (
        classify_paragraphs(docs, model, min_probability=0)
        .where("family = 'bsd'")
        .collect()
    )
    assert 0.2 < prediction.similarity < 0.6 and not prediction.confirmed


def test_family_ties_resolve_to_earliest_notice(spark, model):
    texts = [
        "ISC License.\nMIT License.",
        "MIT License.\nISC License.",
        "MIT License, ISC License",
    ]
    results = sorted(
        scan_licenses(make_documents_df(spark, list(enumerate(texts))), model).collect()
    )
    assert [row.family for row in results] == ["isc", "mit", "isc"]


def test_handles_edge_case_rows_and_multiple_notices_in_long_text(spark, model):
    long_text = f"Released under the MIT License.\n{prose('long', 30_000)}.\nAll rights reserved."
    rows = [*edge_case_rows(), (1, long_text), (1, long_text), (None, "ISC License")]
    results = scan_licenses(make_documents_df(spark, rows), model).collect()
    assert row_multiset(row[:1] for row in results) == row_multiset(
        {row[:1] for row in rows}
    )
    notices = {
        row.doc_id: (row.families, row.n_notices) for row in results if row.families
    }
    assert notices == {1: (["mit", "proprietary"], 2), None: (["isc"], 1)}
    assert scan_licenses(make_documents_df(spark, []), model).collect() == []


def test_job_detects_license_notices_without_python_udfs(spark, small_dir):
    report = jobs.license_scan(spark, small_dir)
    assert not re.search("Python|Pandas|Arrow", get_query_plan(report))
    docs = pq.read_table(f"{small_dir}/documents.parquet").to_pandas()
    licensed_ids = docs[
        docs.text.str.contains("icensed under|MIT License|rights reserved")
    ].doc_id
    assert {row.doc_id for row in report.collect() if row.families} == set(licensed_ids)
