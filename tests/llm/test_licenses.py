"""Tests for license detection. The notices here are synthetic test data and do not license anything."""

import re

import pytest

from basketry.llm.corpus import read_dataset
from basketry.llm.licenses import fit_license_model, scan_licenses
from basketry.llm.queries import document_licenses
from tests.llm.support import (
    DOCS_SCHEMA,
    sorted_rows,
    documents,
    make_clean_text,
    query_rows,
    with_extra_columns,
)
from tests.support import physical_plan

# None of these phrasings is one of the license templates.
UNSEEN_LICENSE_CASES = {
    "This library is licensed under the terms of the MIT license; see LICENSE.": [
        "MIT"
    ],
    '# Licensed under the Apache License,\n# Version 2.0 (the "License"); you may not use this file.': [
        "Apache"
    ],
    "Photo by A. Person, licensed under CC BY-SA 4.0.": ["CC-BY-SA"],
    "All images are available under CC BY-NC-ND 4.0 unless noted.": ["CC-BY-NC"],
    "Our data is released under CC BY 4.0, so please cite us.": ["CC-BY"],
    "The plugin is distributed under the terms of the GNU Lesser General Public License.": [
        "LGPL"
    ],
    "// SPDX-License-Identifier: GPL-3.0-or-later": ["GPL"],
    "COPYRIGHT 2020 EXAMPLE LTD, ALL RIGHTS RESERVED": ["proprietary"],
    "Released under the Frobnicate License.": [],
    "He studied at MIT and has a pilot license.": [],
    "Er kam mit dem Apache Hubschrauber.": [],
    "The general public reserved all the seats.": [],
}


@pytest.fixture(scope="module")
def model(spark, sample_dir):
    return fit_license_model(read_dataset(spark, sample_dir, "documents"))


def test_query_detects_sample_licenses_without_udfs(spark, sample_dir):
    keywords = {
        "Apache": "Apache",
        "CC-BY-NC": "BY-NC",
        "GPL": "GNU",
        "MIT": "MIT License",
        "proprietary": "rights",
    }
    rows = query_rows(sample_dir, "SELECT doc_id, text FROM documents", "documents")
    expected = [
        (
            doc_id,
            ",".join(family for family, keyword in keywords.items() if keyword in text),
        )
        for doc_id, text in rows
    ]
    result_df = document_licenses(spark, sample_dir)
    assert len({families for _, families in expected}) > len(keywords)
    assert sorted_rows(result_df.select("doc_id", "licenses")) == sorted_rows(expected)
    assert not re.search("Python|Arrow|Pandas|RDD|UDF", physical_plan(result_df))


def test_classifies_unseen_phrasings(spark, model):
    results = (
        scan_licenses(documents(spark, UNSEEN_LICENSE_CASES), model)
        .orderBy("doc_id")
        .collect()
    )
    assert (
        dict(zip(UNSEEN_LICENSE_CASES, (row.licenses for row in results), strict=True))
        == UNSEEN_LICENSE_CASES
    )


def test_paragraph_yields_one_notice_per_license_family(spark, model):
    expected = {
        "// SPDX-License-Identifier: MIT\n// SPDX-License-Identifier: Apache-2.0": [
            "Apache",
            "MIT",
        ],
        "SPDX-License-Identifier: GPL-3.0\nSPDX-License-Identifier: LGPL-3.0": [
            "GPL",
            "LGPL",
        ],
        "SPDX-License-Identifier: (MIT OR Apache-2.0) AND BSD-3-Clause": [
            "Apache",
            "BSD",
            "MIT",
        ],
        "All rights reserved. Released under the MIT License.": ["MIT", "proprietary"],
        "All rights reserved; released under the MIT License": ["MIT", "proprietary"],
        "Dual licensed under the MIT License or the GNU\nGeneral Public License.": [
            "GPL",
            "MIT",
        ],
        "Licensed under either of\n * Apache License, Version 2.0\n * MIT license\nat your option.": [
            "Apache",
            "MIT",
        ],
        "Released under the MIT License. Licensed under the MIT License.": ["MIT"],
    }
    results = (
        scan_licenses(documents(spark, expected), model)
        .orderBy("doc_id")
        .select("notices.family")
        .collect()
    )
    assert dict(zip(expected, (row.family for row in results), strict=True)) == expected


def test_notice_fragments_do_not_add_spurious_families(spark, model):
    expected = {
        "This work is licensed under a Creative Commons Attribution-\nShareAlike 4.0 International License.": [
            "CC-BY-SA"
        ],
        "The text is available under CC BY-\nNC 4.0.": ["CC-BY-NC"],
        "Distributed under the terms of the GNU\nLesser General Public License.": [
            "LGPL"
        ],
        "Distributed under the terms of the GNU Affero\nGeneral Public License.": [
            "AGPL"
        ],
        "Released under the Apache License, and written at MIT.": ["Apache"],
        "She studied under a professor at MIT and flew an Apache.": [],
    }
    results = (
        scan_licenses(documents(spark, expected), model).orderBy("doc_id").collect()
    )
    assert (
        dict(zip(expected, (row.licenses for row in results), strict=True)) == expected
    )


def test_prediction_requires_min_template_similarity(spark, model):
    docs_df = documents(spark, ["Redistribution and use in source and binary forms"])
    assert scan_licenses(docs_df, model, min_similarity=0).first().licenses == ["BSD"]
    assert scan_licenses(docs_df, model).first().licenses == []


def test_handles_edge_case_rows(spark):
    mit_notice = "Released under the MIT License."
    long_text = make_clean_text(0, 100_000)
    rows = [
        (1, None),
        (2, ""),
        (None, mit_notice),
        (3, mit_notice),
        (3, mit_notice),
        (3, "none"),
    ]
    rows += [(4, f"{mit_notice}\n{long_text}.\nAll rights reserved.")]
    docs_df = with_extra_columns(
        spark.createDataFrame(rows, DOCS_SCHEMA), "family paragraph licenses row_key"
    )
    result_df = scan_licenses(docs_df, fit_license_model(docs_df)).select(
        "doc_id", "licenses", "notices.paragraph"
    )
    expected = [
        (1, [], []),
        (2, [], []),
        (3, [], []),
        (4, ["MIT", "proprietary"], [0, 2]),
    ]
    assert sorted_rows(result_df) == sorted_rows(
        [*expected, *((doc_id, ["MIT"], [0]) for doc_id in (None, 3, 3))]
    )


def test_handles_empty_input(spark):
    empty_df = spark.createDataFrame([], DOCS_SCHEMA)
    assert scan_licenses(empty_df, fit_license_model(empty_df)).isEmpty()
