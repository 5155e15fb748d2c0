"""Test the license scanner on held-out notices. The texts are synthetic."""

import random

import pyarrow as pa
import pytest

from eventmill.llm import plans
from eventmill.llm.licenses import (
    LicenseModel,
    fit_license_model,
    scan_licenses,
    build_default_templates,
)
from eventmill.llm.paragraphs import NGramVocabulary, Paragraphs
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_prose,
    with_clashing_columns,
)
from tests.support.frames import table_rows

HELD_OUT_NOTICES = {
    "This project is licensed under the MIT license - see the LICENSE file.": ["MIT"],
    " * Licensed under the Apache\r\n * License, Version 2.0 (the 'License');": [
        "Apache"
    ],
    "RELEASED UNDER THE GNU GENERAL PUBLIC LICENSE V3 OR LATER": ["GPL"],
    "The code is distributed under the terms of the GNU Lesser General Public License.": [
        "LGPL"
    ],
    "Our server is released under the GNU Affero General Public License.": ["AGPL"],
    "# SPDX-License-Identifier: BSD-3-Clause": ["BSD"],
    "Photo by A. Person, licensed under CC BY 4.0": ["CC-BY"],
    "Content is licensed under CC BY-SA 4.0 unless noted.": ["CC-BY-SA"],
    "Slides licensed under CC BY-NC-ND 4.0": ["CC-BY-NC"],
    "© 2019 Example Ltd. All Rights Reserved": ["proprietary"],
    "© Example. All rights reserved. Released under the MIT License.": [
        "MIT",
        "proprietary",
    ],
}
NON_LICENSE_TEXTS = [
    "He lost his license, and the fine was released under protest.",
    "Wir kommen mit.",
    "Researchers at MIT met the general public.",
    "The Apache helicopter flew over. All seats were reserved.",
    "Licensed under the Imaginary Frog Public License, version 3.",
    "Released under the Eclipse Public License 1.0.",
]


@pytest.fixture(scope="module")
def model() -> LicenseModel:
    return LicenseModel(
        build_default_templates(), generate_prose(random.Random(1), 20_000).split("\n")
    )


def confirmed(model: LicenseModel, texts) -> list[list[str]]:
    findings_per_text = model.scan(
        pa.array([text.encode() for text in texts])
    ).to_pylist()
    return [
        sorted(finding["family"] for finding in findings if finding["confirmed"])
        for findings in findings_per_text
    ]


def test_every_template_is_recognized(model):
    for family, texts in build_default_templates().items():
        assert confirmed(model, texts) == [[family]] * len(texts)


def test_classifies_held_out_notices_by_family(model):
    assert (
        dict(zip(HELD_OUT_NOTICES, confirmed(model, HELD_OUT_NOTICES)))
        == HELD_OUT_NOTICES
    )


def test_hard_negatives_and_unsupported_licenses_are_not_confirmed(model):
    assert confirmed(model, NON_LICENSE_TEXTS) == [[]] * len(NON_LICENSE_TEXTS)


def test_license_mention_is_reported_but_not_confirmed(model):
    [[finding]] = model.scan(
        pa.array([b"I read the GNU Affero General Public text."])
    ).to_pylist()
    assert (finding["family"], finding["confirmed"]) == ("AGPL", False)


def test_sample_document_licenses_match_substring_search(spark, corpus_dir):
    phrase_by_family = {
        "Apache": "Apache License",
        "CC-BY-NC": "CC BY-NC",
        "GPL": "GNU General Public",
        "MIT": "MIT License",
        "proprietary": "All rights reserved",
    }
    expected = {
        row["doc_id"]: [
            family
            for family, phrase in phrase_by_family.items()
            if phrase in row["text"]
        ]
        for row in table_rows(corpus_dir, "documents")
    }
    assert any(expected.values())
    rows = plans.license_findings(spark, corpus_dir).collect()
    assert {row.doc_id: row.licenses for row in rows} == expected


def test_reports_span_of_notice_at_end_of_long_text(spark, model):
    notice = "Released under\nthe MIT License."
    text = f"🌱 {generate_prose(random.Random(2), 400_000)}\n{notice}\nThe end."
    [finding] = (
        scan_licenses(create_documents_df(spark, ["Été.", text]), model)
        .collect()[1]
        .findings
    )
    assert text[finding.start : finding.end] == notice


def test_fit_and_scan_handle_edge_case_and_duplicate_rows(spark):
    texts = [*EDGE_CASE_TEXTS, *["All rights reserved."] * 30]
    docs_df = with_clashing_columns(
        create_documents_df(spark, texts, [None] * len(texts)), "findings line"
    )
    rows = scan_licenses(docs_df, fit_license_model(docs_df)).collect()
    assert [row.licenses for row in rows] == [[]] * len(EDGE_CASE_TEXTS) + [
        ["proprietary"]
    ] * 30


def test_empty_input_returns_no_rows(spark):
    empty_df = create_documents_df(spark, [])
    assert scan_licenses(empty_df, fit_license_model(empty_df)).collect() == []


def test_ngrams_do_not_span_paragraphs_texts_or_unknown_words():
    vocabulary = NGramVocabulary(Paragraphs.each(["a b c"]))
    features = vocabulary.features(
        Paragraphs.of(pa.array(["A,\nb c a.\nb x c a", "", "b"]))
    )
    assert [len(features.row(i)) for i in range(3)] == [6, 3, 1]
