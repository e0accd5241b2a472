"""Tests for license detection, using abridged notices with fictitious copyright holders."""

import pytest

from tests.llm.support import EDGE_CASE_TEXTS, make_corpus_df, prose
from tests.support import physical_plan, collect_dicts, values
from tidemill.llm.license_rules import Rulebook
from tidemill.llm.licenses import scan_licenses

BSD_HEADER = """/* Copyright (c) 2020 Example Inc. All rights reserved.
 *
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
"""
BSD_SOURCE_CLAUSE = (
    " * 1. Redistributions of source code must retain the above copyright notice.\n"
)
BSD_BINARY_CLAUSE = (
    " * 2. Redistributions in binary form must reproduce the above copyright notice.\n"
)
BSD_ENDORSEMENT_CLAUSE = " * 3. The name may not be used to endorse or\n *    promote products derived from it.\n"
BSD_DISCLAIMER = ' * THIS SOFTWARE IS PROVIDED BY THE AUTHOR "AS IS". */'
GNU_TEMPLATE = """# You can redistribute it and/or modify it under the terms of the
# GNU {}General Public License as published by the Free Software Foundation{}."""
GNU_HEADER = (
    GNU_TEMPLATE.format("", "; either version 2 of the License, or any later version")
    + """
# This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY.
# See the GNU General Public License for more details.
# You should have received a copy of the GNU General Public License along with this program."""
)
ANY_PURPOSE_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose
with or without fee is hereby granted{}."""

NOTICES = {
    GNU_HEADER: ["GPL-2.0-or-later"],
    "SPDX-License-Identifier: GPL-2.0+ OR LGPL-2.1+": [
        "GPL-2.0-or-later",
        "LGPL-2.1-or-later",
    ],
    "SPDX-License-Identifier: GPL-3.0-or-later": ["GPL-3.0-or-later"],
    "SPDX-License-Identifier: (MIT OR Zlib) AND GPL-2.0-only": [
        "MIT",
        "Zlib",
        "GPL-2.0-only",
    ],
    "Licensed under either of Apache License, Version 2.0 or MIT license.": [
        "Apache-2.0",
        "MIT",
    ],
    "It is not licensed under the MIT License or the ISC License.": [],
    "Their lawyers compared the copyright rules of Example University and MIT.": [],
    "Distributed under the Boost Software License, Version 1.0.": ["BSL-1.0"],
    ANY_PURPOSE_GRANT.format(""): ["0BSD"],
    ANY_PURPOSE_GRANT.format(", provided that this notice appears in all copies"): [
        "ISC"
    ],
    "Permission is hereby granted, free of charge, to any person obtaining a copy of it."
    + BSD_DISCLAIMER: ["MIT-0"],
    "Permission is granted to anyone to use this software for any purpose. Mark your changes. This"
    " notice may not be removed or altered from any source distribution.": ["Zlib"],
    "This is free and unencumbered software released into the public domain.": [
        "Unlicense"
    ],
    BSD_HEADER
    + BSD_SOURCE_CLAUSE
    + BSD_BINARY_CLAUSE
    + BSD_DISCLAIMER: ["BSD-2-Clause"],
    BSD_HEADER
    + BSD_SOURCE_CLAUSE
    + BSD_BINARY_CLAUSE
    + BSD_ENDORSEMENT_CLAUSE
    + BSD_DISCLAIMER: ["BSD-3-Clause"],
    GNU_TEMPLATE.format(
        "", ", either version 3, or (at your option) any later version"
    ): ["GPL-3.0-or-later"],
    GNU_TEMPLATE.format("Lesser ", "; version 2.1"): ["LGPL-2.1-only"],
    "Permission is hereby granted, free of charge, to any person obtaining a copy of it. The above"
    " notice and this permission notice shall be included in all copies.": ["MIT"],
    "This work is licensed under the GNU General Public License, version 3.": [
        "GPL-3.0-only"
    ],
    "junk&&& LICENCED UNDER GPLv2": ["GPL-2.0-only"],
    "Licensed under CC BY-NC 4.0.": ["CC-BY-NC-4.0"],
    "Available under a Creative Commons Attribution-ShareAlike 3.0 licence.": [
        "CC-BY-SA-3.0"
    ],
    "This form is subject to the terms of the Mozilla Public License, v. 2.0.": [
        "MPL-2.0"
    ],
    "// SPDX-License-Identifier: BSD-3-Clause": ["BSD-3-Clause"],
    "© 2021 Nobody. All rights reserved.": ["LicenseRef-All-Rights-Reserved"],
    f"Released under the MIT License.\n{prose(1, 20_000)}\n"
    "Licensed under the Apache License, Version 2.0.": ["MIT", "Apache-2.0"],
    "It is not licensed under the MIT License.": [],
    "She studied at MIT and lost her driving license.": [],
    "This code is available under Apache 2.0.": ["Apache-2.0"],
    "Available under BSD-3-Clause.": ["BSD-3-Clause"],
    "This file is released\nunder MIT.": ["MIT"],
    "It is placed in the public\n * domain.": ["LicenseRef-Public-Domain"],
    "Use is subject to MPL 2.0.": ["MPL-2.0"],
    "You may modify it under the terms of EPL 2.0.": ["EPL-2.0"],
    "This is free and unencumbered software. Dedicated to the public\ndomain.": [
        "Unlicense"
    ],
}
UNMATCHED_NOTICES = {
    "The software is provided as is.": ["AsIs"],
    "Or, at your option, any later\n# version.": ["OrLater"],
    "It is released\n * under terms of our own.": ["Unknown"],
    "Tickets are available later, subject to the weather.": [],
}


@pytest.fixture(scope="module")
def scanned(spark):
    reordered_notice = (
        BSD_HEADER.replace("All rights reserved.", "")
        + BSD_BINARY_CLAUSE
        + BSD_SOURCE_CLAUSE
    )
    texts = [*NOTICES, *UNMATCHED_NOTICES, *EDGE_CASE_TEXTS, reordered_notice]
    result = scan_licenses(make_corpus_df(spark, texts))
    assert not any(node in physical_plan(result) for node in ("Python", "Exchange"))
    return {texts[row["doc_id"]]: row for row in collect_dicts(result)}


def test_detects_license_notices_and_ignores_mentions(scanned):
    assert {text: scanned[text]["licenses"] for text in NOTICES} == NOTICES


def test_complete_header_has_no_unmatched_sentences(scanned):
    assert scanned[GNU_HEADER]["unmatched_ids"] == []


def test_out_of_order_sentences_are_reported_as_unmatched(scanned):
    reordered_row = list(scanned.values())[-1]
    assert reordered_row["licenses"] == []
    assert reordered_row["unmatched_ids"] == [
        "Copyright",
        "BsdGrant",
        "BsdBinary",
        "BsdSource",
    ]


def test_reports_unmatched_sentences_only_if_license_related(scanned):
    assert {
        text: scanned[text]["unmatched_ids"] for text in UNMATCHED_NOTICES
    } == UNMATCHED_NOTICES


def test_custom_sentences_match_without_license_keywords(spark):
    rules = Rulebook({"A": "share it"}, [("Free", "A")])
    result = scan_licenses(make_corpus_df(spark, ["Hello. Share it."]), rules)
    assert values(result, "licenses", "unmatched_ids") == [(["Free"], [])]


def test_texts_without_license_sentences_return_empty_lists(scanned):
    for row in map(scanned.get, EDGE_CASE_TEXTS):
        assert row["licenses"] == row["sentence_ids"] == row["unmatched_ids"] == []


def test_custom_rules_with_duplicate_rows_and_empty_input(spark):
    rules = Rulebook(
        {"A": "share it", "B": "pay up"}, [("Paid", "A B"), ("Free", "A|B")], ["!"]
    )
    docs = make_corpus_df(
        spark, ["Share it!! Hello!! Share it!! Pay up!"] * 2, [None, None]
    )
    expected = (["Free", "Paid"], ["Unknown"])
    assert (
        values(scan_licenses(docs, rules), "licenses", "unmatched_ids")
        == [expected] * 2
    )
    assert scan_licenses(make_corpus_df(spark, []), rules).isEmpty()
