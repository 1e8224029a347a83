"""Test license detection on synthetic notices that are not in the training data."""

import textwrap

import pytest

from tests.llm import corpus
from tillstar.llm import queries
from tillstar.llm.licenses import fit_licenses

NOTICES = {
    "This project is open source under the MIT licence, see the file for details": "MIT",
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"
    " and associated documentation files (the Software), to deal in the Software": "MIT",
    '// Licensed under the Apache License, Version 2.0 (the "License");': "Apache",
    "# SPDX-License-Identifier: BSD-3-Clause": "BSD",
    "You may share it under the GNU General Public License version 3 or later.": "GPL",
    "The library comes under the GNU Lesser General Public License.": "LGPL",
    "Our server code: GNU Affero General Public License": "AGPL",
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.": "MPL",
    "Photo by Ann Example, licensed under CC BY 4.0": "CC-BY",
    "Content is available under CC BY-SA 3.0 unless otherwise noted.": "CC-BY-SA",
    "LICENSED UNDER CC BY-NC-ND 4.0": "CC-BY-NC",
    "© 2031 Example Press. All Rights Reserved.": "proprietary",
}
UNLISTED_NOTICES = [
    "Licensed under the Frobnicate Public License, Version 2.0.",
    "This work is released under the Quux Research License.",
]
NON_LICENSE_TEXTS = [
    "She studied at MIT before the general public knew her work.",
    "The Apache lived under an open sky, and all of their land was free.",
    "Er kam mit dem Zug.",
    "A driving license is needed to rent a car.",
]
# Excerpts from the published license texts.
LICENSE_BODIES = {
    "BSD": "Redistribution and use in source and binary forms, with or without modification, are"
    " permitted provided that the following conditions are met:",
    "MIT": "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
    ' software and associated documentation files (the "Software"), to deal in the Software without'
    " restriction, including without limitation the rights to use, copy, modify, merge, publish,"
    " distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the"
    " Software is furnished to do so, subject to the following conditions:",
    "ISC": "Permission to use, copy, modify, and/or distribute this software for any purpose with"
    " or without fee is hereby granted, provided that the above copyright notice and this"
    " permission notice appear in all copies.",
    "LGPL": "This library is free software; you can redistribute it and/or modify it under the"
    " terms of the GNU Lesser General Public License, version 3.",
}
# The notices that occur in the sample corpus.
SAMPLE_NOTICES = {
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC",
    "This work is licensed under the GNU General Public License, version 3.": "GPL",
    "Licensed under the Apache License, Version 2.0.": "Apache",
    "Released under the MIT License.": "MIT",
    "All rights reserved.": "proprietary",
}


@pytest.fixture(scope="module")
def model(spark):
    return fit_licenses(
        corpus.with_conflicting_columns(
            corpus.documents(spark, corpus.edge_case_rows())
        )
    )


def scan_texts(spark, model, texts):
    docs = corpus.documents(spark, enumerate(texts))
    return {row.text: row for row in model.scan(docs).collect()}


def test_detects_license_families_in_unseen_notices(spark, model):
    actual = {
        text: row.licenses for text, row in scan_texts(spark, model, NOTICES).items()
    }
    assert actual == {text: [family] for text, family in NOTICES.items()}


def test_detects_notices_regardless_of_line_wrapping(spark, model):
    expected = {
        prefix
        + (eol + prefix).join(textwrap.wrap(body, width, break_long_words=False)): [
            family
        ]
        for family, body in LICENSE_BODIES.items()
        for width in (1, 20, 30, 40, 50, 60, 72, 78, 1000)
        for prefix, eol in (("", "\n"), (" * ", "\r\n"))
    }
    assert {
        text: row.licenses for text, row in scan_texts(spark, model, expected).items()
    } == expected


def test_reports_family_and_position_of_adjacent_notices(spark, model):
    bsd, mit = (textwrap.fill(LICENSE_BODIES[family], 78) for family in ("BSD", "MIT"))
    expected = {
        f"Copyright 2031 Ann Example\nAll rights reserved.\n\n{bsd}": {
            1: "proprietary",
            3: "BSD",
        },
        f"{bsd}\n{mit}": {0: "BSD", 2: "MIT"},
        "MIT License\nLicense: GPL-2.0\nLicense: Apache-2.0": {
            0: "MIT",
            1: "GPL",
            2: "Apache",
        },
        "import os\n# released under the MIT License\nimport sys": {1: "MIT"},
        "\n".join(NON_LICENSE_TEXTS): {},
    }
    actual = {
        text: {
            notice.paragraph: notice.family
            for notice in row.notices
            if notice.confirmed
        }
        for text, row in scan_texts(spark, model, expected).items()
    }
    assert actual == expected


def test_classifies_unlisted_license_as_unknown(spark, model):
    for row in scan_texts(spark, model, UNLISTED_NOTICES).values():
        assert [(notice.family, notice.confirmed) for notice in row.notices] == [
            ("unknown", False)
        ]
    assert 0.5 <= model.least_probability < 1


def test_no_false_positives_for_license_keywords_in_prose(spark, model):
    assert not [
        text
        for text, row in scan_texts(spark, model, NON_LICENSE_TEXTS).items()
        if row.licenses
    ]


def test_handles_edge_cases_conflicting_columns_and_notices_at_end_of_long_text(
    spark, model
):
    long_text = (
        "filler\n" * 50_000 + "word " * 200_000 + "Released under the MIT License.\n"
    )
    rows = [*corpus.edge_case_rows(), (7, long_text + "All rights reserved.\n" * 2)]
    result = model.scan(
        corpus.with_conflicting_columns(corpus.documents(spark, rows))
    ).collect()
    corpus.assert_columns_preserved(result)
    (licensed_row,) = [row for row in result if row.notices != [] or row.licenses != []]
    assert len(result) == len(rows)
    assert licensed_row.licenses == ["MIT", "proprietary"]
    assert [notice.paragraph for notice in licensed_row.notices] == [
        50_000,
        50_001,
        50_002,
    ]


def test_detects_licenses_in_sample_corpus(spark, sample_corpus):
    expected = {
        doc_id: sorted(
            family for notice, family in SAMPLE_NOTICES.items() if notice in text
        )
        for doc_id, text in corpus.sample_rows(sample_corpus)
    }
    result = queries.license_notices(spark, sample_corpus).collect()
    assert {row.doc_id: row.licenses for row in result} == expected
    assert sum(map(bool, expected.values())) > 10


def test_empty_input_returns_no_rows(spark):
    docs = corpus.documents(spark, [])
    assert fit_licenses(docs).scan(docs).collect() == []
