"""Tests for the licence classifier on notice wordings not seen in training. All notices are synthetic."""

import pytest

from tests.llm.corpus import create_documents, make_edge_case_rows, prose
from tests.support.compare import assert_same_rows
from wellspark.llm.licence_templates import templates
from wellspark.llm.licences import train_licence_model, with_licences

UNSEEN_NOTICES = {
    "This project is licensed under the MIT licence - see the LICENSE file for details.": "MIT",
    "THE CODE IS RELEASED UNDER THE APACHE LICENSE, VERSION 2.0": "Apache",
    "Foo is distributed under the terms of the GNU General Public License version 2 or later.": "GPL",
    "The library is licensed under the GNU Lesser General Public License, version 3 only.": "LGPL",
    "Photo by A. Nobody, licensed under CC BY-SA 4.0 (cropped).": "CC-BY-SA",
    "Figure licensed under CC BY 4.0 by its authors.": "CC-BY",
    "These slides are released under CC BY-NC-ND 3.0.": "CC-BY-NC-ND",
    "// SPDX-License-Identifier: BSD-3-Clause": "BSD",
    "© 2031 Example Ltd. All rights reserved.": "proprietary",
    "Licensed under the Example Public License, Version 2.0.": "unknown",
    "He moved from MIT to a job on the Apache helicopter.": "unknown",
    "Your fishing license is valid for the general public.": "unknown",
    "Er kommt mit dem Zug und mit der Bahn.": "unknown",
}


@pytest.fixture(scope="module")
def model(spark):
    licensed_texts = ["Released under the MIT License."] * 100
    return train_licence_model(
        create_documents(spark, [*map(prose, range(400)), *licensed_texts])
    )


def test_classifies_unseen_notices_by_family_or_as_unknown(spark, model):
    assert_same_rows(
        with_licences(create_documents(spark, UNSEEN_NOTICES), model).select(
            "text", "licence"
        ),
        UNSEEN_NOTICES.items(),
    )


def test_detects_every_template_in_prose_without_false_positives(spark, model):
    texts = [
        f"{prose(1000 + i)}\n{notice}\n{prose(2000 + i)}"
        for i, (_, notice) in enumerate(templates())
    ]
    rows = (
        with_licences(create_documents(spark, texts), model).orderBy("doc_id").collect()
    )
    assert [row.licence for row in rows] == [family for family, _ in templates()]
    assert all(
        [(notice.paragraph, notice.similarity) for notice in row.notices] == [(5, 1.0)]
        for row in rows
    )
    assert sum(row.notices[0].probability for row in rows) / len(rows) > 0.9


def test_ignores_prediction_without_template_match(spark, model):
    row = with_licences(
        create_documents(spark, ["Apache 2.0 Apache License"]), model
    ).first()
    assert [notice.family for notice in row.notices] == ["Apache"]
    assert (row.licences, row.licence) == ([], "unknown")


def test_detects_multiple_notices_in_wrapped_paragraphs(spark, model):
    text = "Released under\nthe MIT\nLicense.\n\nAll rights\nreserved.\n\nReleased under the MIT License."
    assert with_licences(
        create_documents(spark, [text]), model, r"\n\s*\n"
    ).first().licences == ["MIT", "proprietary"]


def test_trains_and_predicts_on_edge_case_documents(odd_documents):
    result_df = with_licences(odd_documents, train_licence_model(odd_documents))
    expected = [(row[0], "unknown", [], [], "mine") for row in make_edge_case_rows()]
    assert_same_rows(
        result_df.select("doc_id", "licence", "licences", "notices", "features"),
        expected,
    )


def test_empty_input_returns_no_rows(no_documents):
    assert (
        with_licences(no_documents, train_licence_model(no_documents)).collect() == []
    )
