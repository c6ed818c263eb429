"""Tests for licence scanning, using fictional notices and copyright holders."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest

from sightcount.llm.licences import scan_licences, train_licence_model
from sightcount.llm.queries import document_licences
from tests.llm.corpus import connect_duckdb, prose, table, with_conflicting_columns
from tests.support import assert_same_rows, get_physical_plan, collect_sorted_rows

pytestmark = pytest.mark.concurrent

# These notices are worded differently from all of the templates.
NOTICES = {
    "Our code is offered under the MIT License, see the file COPYING.": "MIT",
    "Copyright 2019 Example Ltd. All rights reserved. Licensed under the Apache License,\n"
    ' * Version 2.0 (the "License"); you may not use this file except in compliance.': "Apache-2.0",
    "# This program is free software; you can redistribute it and/or modify it under the\n# terms"
    " of the GNU General Public License as published by the Free Software\n# Foundation; either"
    " version 2 of the License, or (at your option) any later version.": "GPL-2.0",
    "The library is published under the GNU Lesser General Public License v2.1.": "LGPL-2.1",
    "PHOTOS ARE LICENSED UNDER CC BY-NC-SA 3.0 UNLESS NOTED.": "CC-BY-NC-SA-3.0",
    "Text is shared under the Creative Commons Attribution 4.0 licence.": "CC-BY-4.0",
    "// SPDX-License-Identifier: BSD-3-Clause": "BSD-3-Clause",
    "© 2021 Beispiel GmbH. Alle Rechte vorbehalten.": "LicenseRef-Proprietary",
    "All rights reserved.\n\nReleased under the ISC License.": "ISC",
    "Licensed under the Frobnicator Community License, version 7.": None,
    "He left MIT without a driving license.": None,
    "Our table was reserved, and all went right.": None,
    "An essay compares the Apache License 2.0 with other choices.": None,
}


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    texts = [f"{prose(rng, 30)}.\n{prose(rng, 9)}." for _ in range(50)]
    return train_licence_model(
        table(spark, enumerate([*texts, None, "All rights reserved."] * 3))
    )


def test_sample_documents_match_sql_reference(spark, sample_dir):
    reference_sql = """
        SELECT doc_id, CASE
            WHEN 'Apache License' IN text THEN 'Apache-2.0'
            WHEN 'MIT License' IN text THEN 'MIT'
            WHEN 'General Public License, version 3' IN text THEN 'GPL-3.0'
            WHEN 'CC BY-NC 4.0' IN text THEN 'CC-BY-NC-4.0'
            WHEN 'All rights reserved' IN text THEN 'LicenseRef-Proprietary'
        END FROM documents
    """
    result = document_licences(spark, sample_dir)
    assert "Exchange" not in get_physical_plan(result)
    expected = connect_duckdb(sample_dir).sql(reference_sql).fetchall()
    assert_same_rows(result.select("doc_id", "licence"), expected)


def test_classifies_held_out_notices(spark, model):
    result = scan_licences(table(spark, enumerate(NOTICES)), model)
    assert dict(result.select("text", "licence").collect()) == NOTICES


def test_family_without_template_match_is_unconfirmed(model):
    [[finding]] = model.scan(
        pa.array(["Licensed under the Mozilla Public"])
    ).to_pylist()
    assert (finding["family"], finding["confirmed"]) == ("MPL", False)


def test_edge_case_rows_and_notice_at_end_of_long_text(spark, model):
    prefix = f"{prose(random.Random(2), 40)} é.\r\n" * 10_000
    notice = "Released under the MIT License."
    rows = [
        (1, None),
        (2, ""),
        (3, "\n\n"),
        (None, prefix + notice),
        (None, prefix + notice),
    ]
    result = scan_licences(
        with_conflicting_columns(table(spark, rows), "family", "findings"), model
    )
    start = len(prefix.encode())
    assert collect_sorted_rows(
        result.select("doc_id", "family", "findings.start", "findings.end")
    ) == [
        *((doc_id, "unknown", [], []) for doc_id in (1, 2, 3)),
        *[(None, "MIT", [start], [start + len(notice)])] * 2,
    ]


def test_empty_input(spark):
    empty_df = table(spark, [])
    assert scan_licences(empty_df, train_licence_model(empty_df)).collect() == []
