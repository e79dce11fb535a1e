"""Tests for licence scanning. The notices and surrounding text are synthetic."""

import pytest

from tests.llm.made_up import generate_text, uses_python_udf, table
from zonecast.llm import queries
from zonecast.llm.licence_notices import labelled_paragraphs
from zonecast.llm.licences import LicenceScanner

# Examples that are not in the classifier's training set.
HELD_OUT = {
    "Our code is released under the MIT licence, so enjoy.": "MIT",
    "// Permission is hereby granted, free of charge, to any person obtaining a copy\n// of this software and "
    "associated documentation files, to deal in the Software\n// without restriction, including the rights": "MIT",
    "Copyright 2031 Ada Example. Licensed under the Apache License 2.0": "Apache",
    "This package is distributed under the terms of the GNU General Public License version 3 or later.": "GPL",
    "It is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public "
    "License as published by the Free Software Foundation; either version 2.1.": "LGPL",
    "The server is licensed under the GNU Affero General Public License v3.0.": "AGPL",
    "# SPDX-License-Identifier: BSD-3-Clause-Clear": "BSD",
    "The browser is released under the Mozilla Public License 2.0.": "MPL",
    "Photos are licensed under CC BY 4.0 unless noted.": "CC-BY",
    "All text is available under the CC BY-SA 3.0 licence.": "CC-BY-SA",
    "The data set is licensed under CC-BY-NC-SA 4.0.": "CC-BY-NC",
    "© 2031 Example Ltd. ALL RIGHTS RESERVED": "proprietary",
    "These icons are released under CC0 1.0.": "public-domain",
    "He renewed his driving license and released the brake.": "unknown",
    "MIT released a report under the title Rights and Licenses.": "unknown",
    "The Apache web server, version 2.0, is fast.": "unknown",
    "Released under the Frobnicator License.": "unknown",
    "This work is licensed under the Widget Public License, version 3.": "unknown",
    "All seats are reserved for human rights observers.": "unknown",
}


@pytest.fixture(scope="module")
def scanner(spark):
    return LicenceScanner.fit(spark)


def test_classifies_held_out_notices_and_hard_negatives(spark, scanner):
    assert not set(HELD_OUT) & {example["text"] for example in labelled_paragraphs()}
    documents = table(
        spark,
        [
            (n, f"{generate_text(n, 40)}\n{text}\n\n{generate_text(-n, 40)}")
            for n, text in enumerate(HELD_OUT)
        ],
    )
    predictions = scanner.scan(documents).orderBy("doc_id").collect()
    assert (
        dict(zip(HELD_OUT, (row.licence for row in predictions), strict=True))
        == HELD_OUT
    )
    assert all(
        row.paragraph == 1 and 0.5 <= row.confidence <= 1
        for row in predictions
        if row.families
    )
    assert not uses_python_udf(scanner.notices(documents))


def test_prediction_is_unconfirmed_without_template_match(spark, scanner):
    [notice] = scanner.notices(
        table(spark, [(1, "Lesser General Public, GNU Lesser")])
    ).collect()
    assert (notice.family, notice.confirmed) == ("LGPL", False)


def test_handles_edge_case_rows(spark, at_scale, scanner):
    two_notices = "Released under the MIT License.\r\nAll rights reserved."
    rows = [
        (None, f"{generate_text(1, 200_000)} All rights reserved."),
        (1, two_notices),
        (1, two_notices),
        (1, "x"),
        (2, None),
        (3, ""),
    ]
    assert [
        row[:3]
        for row in scanner.scan(table(spark, rows))
        .orderBy("doc_id", "licence")
        .collect()
    ] == [
        (None, "proprietary", ["proprietary"]),
        *[(1, "MIT", ["MIT", "proprietary"])] * 2,
        *[(doc_id, "unknown", []) for doc_id in (1, 2, 3)],
    ]
    assert scanner.scan(table(spark, [])).count() == 0


def test_custom_examples_add_licence_family(spark):
    examples = [
        ("house", f"Shared on Example House terms{suffix}")
        for suffix in (".", " only.", " for staff.")
    ]
    custom_scanner = LicenceScanner.fit(
        spark,
        table(
            spark, [*examples, (None, "x"), ("y", None)], "family string, text string"
        ),
    )
    assert (
        custom_scanner.scan(
            table(spark, [(1, "These notes are shared on Example House terms")])
        )
        .first()
        .licence
        == "house"
    )


def test_detects_only_expected_licences_in_sample_data(
    spark, scanner, large_sample_dir
):
    keywords = {
        "Apache": "Apache",
        "CC-BY-NC": "BY-NC",
        "GPL": "GNU",
        "MIT": "MIT L",
        "proprietary": "rights",
    }
    documents = queries.DOCUMENTS.read(spark, large_sample_dir)
    rows = scanner.scan(documents).join(documents, "doc_id").collect()
    expected = [
        [family for family, keyword in keywords.items() if keyword in row.text]
        for row in rows
    ]
    mismatched_ids = [
        row.doc_id
        for row, families in zip(rows, expected, strict=True)
        if row.families != families
    ]
    # Allow a few mismatches: near duplicates in the sample have random words replaced, sometimes inside a notice.
    assert sum(map(bool, expected)) > 200 and len(mismatched_ids) <= 3
