from __future__ import annotations

import re
from itertools import product
from re import _parser

from sobremesa.llm import jobs
from sobremesa.llm.license_rules import LICENSE_KEYWORDS, SENTENCE_PATTERNS
from sobremesa.llm.licenses import scan_licenses
from tests.llm.corpora import documents, get_edge_case_texts
from tests.tables import rows

BSD_GRANT = "Redistribution and use in source and binary forms, with or without\n * modification, are permitted if:\n\n"
BSD_SOURCE_CLAUSE = " * 1. Redistributions of source code must retain the above copyright\n *    notice.\n"
BSD_BINARY_CLAUSE = (
    " * 2. Redistributions in binary form must reproduce the above copyright notice.\n"
)
BSD_ENDORSEMENT_CLAUSE = "3. No name may be used to endorse or promote products derived from this software without specific prior leave."
GPL = """# This program is free software; you can redistribute it and/or modify
# it under the terms of the GNU General Public Licence as published by
# the Free Software Foundation; either version 2 of the License, or
# (at your option) any later version."""
MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software.
The above copyright notice and this permission notice shall be included in all copies."""

CASES = {
    BSD_GRANT
    + BSD_SOURCE_CLAUSE
    + BSD_BINARY_CLAUSE
    + BSD_ENDORSEMENT_CLAUSE: (["BSD-3-Clause"], "permissive"),
    "Copyright (c) 2001 Nobody\nAll rights reserved.\n"
    + BSD_GRANT
    + BSD_SOURCE_CLAUSE
    + BSD_BINARY_CLAUSE: (["BSD-2-Clause"], "permissive"),
    BSD_GRANT + BSD_BINARY_CLAUSE + BSD_SOURCE_CLAUSE: ([], "none"),
    BSD_GRANT
    + BSD_SOURCE_CLAUSE
    + "Nobody is licensed to sell it. "
    + BSD_BINARY_CLAUSE: ([], "none"),
    GPL: (["GPL-2.0-or-later"], "copyleft"),
    MIT: (["MIT"], "permissive"),
    "This work is licensed under the GNU General Public License, version 3.": (
        ["GPL-3.0"],
        "copyleft",
    ),
    "Distributed under the GPL. Or so.": (["GPL"], "copyleft"),
    "You can redistribute it and/or modify it under the terms of the GNU GPL v3": (
        ["GPL-3.0"],
        "copyleft",
    ),
    "This file is subject to the terms of the MPL 2.0": (["MPL-2.0"], "copyleft"),
    "// SPDX-License-Identifier: Apache-2.0": (["Apache-2.0"], "permissive"),
    "It is subject to the terms of the Mozilla Public License, v. 2.0. Yes.": (
        ["MPL-2.0"],
        "copyleft",
    ),
    "no stop\nLicensed under CC BY-NC 4.0. Licensed under CC BY 4.0.": (
        ["CC-BY", "CC-BY-NC"],
        "restricted",
    ),
    "LICENSED!! UNDER!! CC!! BY-NC-SA!! 4.0": ([], "none"),
    "Available under a Creative Commons Attribution-ShareAlike licence": (
        ["CC-BY-SA"],
        "copyleft",
    ),
    "Released under the MIT License. " * 3: (["MIT"], "permissive"),
    "word " * 100_000 + "All rights reserved.": (["All-Rights-Reserved"], "restricted"),
    "This is not licensed under the MIT License.": ([], "none"),
    "She lost her driving license at MIT.": ([], "none"),
    "Reliable figures are available.": ([], "none"),
    "": ([], "none"),
    None: ([], "none"),
}


def test_license_detection_requires_sentences_in_order(spark):
    actual = rows(scan_licenses(documents(spark, CASES)))
    assert [row[1:3] for row in actual] == list(CASES.values())
    assert actual[1][3] == [
        "copyright",
        "rights_reserved",
        "bsd_grant",
        "bsd_source",
        "bsd_binary",
    ]
    assert actual[3][3:] == (["bsd_grant", "bsd_source", "unknown", "bsd_binary"], 1)
    assert [row[3] for row in actual[-4:]] == [["unknown"], [], [], []]


def wordings(parsed) -> set[str]:
    """Expand a parsed regex into sample strings for every alternative, with and without each optional part."""

    def expand_node(opcode, value) -> set[str]:
        match str(opcode):
            case "LITERAL":
                return {chr(value)}
            case "CATEGORY":
                return {"1"}
            case "IN":
                return set().union(*(expand_node(*member) for member in value))
            case "BRANCH":
                return set().union(*map(wordings, value[1]))
            case "MAX_REPEAT":
                return {
                    text * repeats
                    for text in wordings(value[2])
                    for repeats in (value[0], max(value[0], 1))
                }
            case "AT" | "ASSERT_NOT":
                return {""}
        raise ValueError(opcode)

    return set(map("".join, product(*(expand_node(*node) for node in parsed))))


def test_keyword_prefilter_keeps_all_pattern_variants(spark):
    texts = []
    for pattern in SENTENCE_PATTERNS.values():
        variants = sorted(
            text
            for text in wordings(_parser.parse(pattern))
            if re.search(pattern, text)
        )
        assert variants
        # Variants with the same keywords pass or fail together, so keep one per keyword combination.
        texts += {
            tuple(keyword in text for keyword in LICENSE_KEYWORDS): text
            for text in variants
        }.values()
    docs_df = documents(spark, texts)
    unfiltered = rows(scan_licenses(docs_df, cues=[""]))
    assert {name for row in unfiltered for name in row[3]} >= SENTENCE_PATTERNS.keys()
    assert rows(scan_licenses(docs_df)) == unfiltered


def test_license_scan_returns_one_row_per_edge_case_document(spark, odd_corpus):
    expected = [
        (doc_id, ["MIT"] * ("MIT License" in text))
        for doc_id, text in get_edge_case_texts().items()
    ]
    assert rows(jobs.license_scan(spark, odd_corpus), "doc_id", "licenses") == expected
