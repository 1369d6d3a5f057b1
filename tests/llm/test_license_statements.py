"""Licence statements of many kinds, in texts made up for these tests."""

from __future__ import annotations

import pytest

from shipsight.llm.license_scan import scan_licenses

LONG = "the parts of this work that were written for the first edition and later revised " * 16

STATED = {
    "License: MIT": ["MIT"],
    'name = "x"\nlicense = "Apache-2.0"\n': ["Apache-2.0"],
    '  "license": "BSD-3-Clause",': ["BSD-3-Clause"],
    "Licence: GPL-3.0-or-later": ["GPL-3.0-or-later"],
    "The MIT License (MIT)\n\nCopyright (c) 2020 X": ["MIT"],
    "BSD 2-Clause License\n\nCopyright": ["BSD-2-Clause"],
    "                                 Apache License\n                           Version 2.0, January 2004\n": ["Apache-2.0"],
    "                    GNU GENERAL PUBLIC LICENSE\n                       Version 3, 29 June 2007\n": ["GPL-3.0-only"],
    "                    GNU GENERAL PUBLIC LICENSE\n                       Version 2, June 1991\n": ["GPL-2.0-only"],
    "GNU LESSER GENERAL PUBLIC LICENSE\nVersion 2.1, February 1999\n": ["LGPL-2.1-only"],
    "GNU AFFERO GENERAL PUBLIC LICENSE\nVersion 3, 19 November 2007\n": ["AGPL-3.0-only"],
    "Mozilla Public License Version 2.0\n====": ["MPL-2.0"],
    LONG + "are released under the MIT License.": ["MIT"],
    "License: see below": [],
    "A licence to fish is issued by the council. Version 3 is due in June.": [],
    LONG: [],
}


def test_fields_titles_and_long_sentences(spark):
    docs = spark.createDataFrame(list(enumerate(STATED)), "doc_id long, text string")
    found = {r.doc_id: r.licenses for r in scan_licenses(docs).collect()}
    assert found == dict(enumerate(STATED.values()))


@pytest.mark.parametrize(
    ("text", "licenses"),
    [
        ("# " * 500_000, 0),
        ("/* " * 300_000 + "\n" + "<!-- " * 1000, 0),
        ("SPDX-License-Identifier: " + " OR ".join(f"Own-{i}" for i in range(20_000)), 20_000),
        ("(" * 500_000 + ". " * 300_000, 0),
    ],
)
def test_very_long_runs_of_marks_and_tags_end(spark, text, licenses):
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    assert len(scan_licenses(docs).first().licenses) == licenses
