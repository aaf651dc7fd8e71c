"""Tests for license detection on realistic license notices."""

from __future__ import annotations

import pytest

from labelmill.llm import queries
from labelmill.llm.license_catalog import (
    ALL_RIGHTS_RESERVED,
    UNKNOWN_LICENSE,
    LicenseRule,
)
from labelmill.llm.licenses import scan_licenses
from tests.llm.corpora import LONG_TEXT, EDGE_CASE_ROWS, make_documents, stored

# Abridged from the public license texts; the copyright holders and added clause are fictional.
BSD = """/* Copyright (c) 2020 Someone. All rights reserved.
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
 * 1. Redistributions of source code must retain the above copyright notice.
 * 2. Redistributions in binary form must reproduce the above copyright notice.
 {}
 * THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS". */"""
ENDORSEMENT = (
    "3. Our name may not be used to endorse or promote products derived from this\n"
)
ENDORSEMENT += "software without permission."
MIT = """# Permission is hereby granted, free of charge, to any person obtaining
# a copy of this software, to deal in the Software without restriction.
# The above copyright notice and this permission notice shall be
# included in all copies or substantial portions of the Software. {}
# THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND."""
GPL = """you can redistribute it and/or modify it under the terms of the GNU {}General Public
License as published by the Free Software Foundation; either version {} of the License, or (at
your option) any later version."""

CASES = [
    (BSD.format(""), ["BSD-2-Clause"], "permissive"),
    (BSD.format(ENDORSEMENT), ["BSD-3-Clause"], "permissive"),
    (BSD.format("3. Commercial use is forbidden."), [UNKNOWN_LICENSE], "unknown"),
    (MIT.format("Have a nice day."), ["MIT"], "permissive"),
    (
        MIT.format("The Software shall be used on Sundays only."),
        [UNKNOWN_LICENSE],
        "unknown",
    ),
    (GPL.format("", 2), ["GPL-2.0-or-later"], "copyleft"),
    (GPL.format("Lesser ", 2.1), ["LGPL-2.1-or-later"], "weak_copyleft"),
    (
        "a | b\n// SPDX-License-Identifier: MIT OR Apache-2.0",
        ["MIT", "Apache-2.0"],
        "permissive",
    ),
    ("Distributed under GPLv3.", ["GPL-3.0"], "copyleft"),
    (
        "Subject to the terms of the Mozilla Public License, v. 2.0.",
        ["MPL-2.0"],
        "weak_copyleft",
    ),
    (
        "LICENCED UNDER A CREATIVE COMMONS ATTRIBUTION-NONCOMMERCIAL-SHAREALIKE 4.0 LICENCE.",
        ["CC-BY-NC-SA-4.0"],
        "non_commercial",
    ),
    ("Available under CC BY.", ["CC-BY"], "permissive"),
    (
        "This text is in the public domain.",
        ["LicenseRef-Public-Domain"],
        "public_domain",
    ),
    ("Licensed under the Frobnitz Public License.", [UNKNOWN_LICENSE], "unknown"),
    (
        f"Released under the MIT License. {LONG_TEXT}. All rights\r\nreserved.",
        ["MIT", ALL_RIGHTS_RESERVED],
        "proprietary",
    ),
    ("It is not released under the MIT License.", [], "none"),
    ("They studied at MIT, got a driving licence and read about the GPL.", [], "none"),
    *((row[1], [], "none") for row in EDGE_CASE_ROWS),
]


@pytest.fixture(scope="module")
def scanned(spark):
    docs = make_documents(spark, [(None, text) for text, _, _ in CASES])
    return scan_licenses(docs.withColumn("licenses", docs.text)).collect()


@pytest.mark.parametrize("number", range(len(CASES)))
def test_classifies_license_notice(scanned, number):
    row = scanned[number]
    assert (row.text, row.licenses, row.license_kind) == CASES[number]


def test_evidence_lists_each_license_sentence(scanned):
    evidence = scanned[4].license_sentences
    assert [entry.number for entry in evidence] == [0, 1, 2, 3]
    assert [entry.names for entry in evidence][1:] == [
        ["mit-notice"],
        ["other"],
        ["no-warranty"],
    ]
    assert evidence[2].sentence == "The Software shall be used on Sundays only."


def test_rule_requires_sentences_in_order(spark):
    sentences = {"a": "you shall share", "b": "you shall thank"}
    texts = ["You shall share. You shall thank.", "You shall thank. You shall share."]
    docs = make_documents(spark, enumerate(texts))
    rows = scan_licenses(
        docs, sentences, [LicenseRule("Own", "copyleft", "a b")]
    ).collect()
    assert [row.licenses for row in rows] == [["Own"], []]


def test_matches_custom_sentences_with_custom_cues(spark):
    docs = make_documents(
        spark, [(1, "Hallo. Dieses Werk ist GEMEINFREI."), (2, "Hallo.")]
    )
    sentences = {"frei": "werk ist gemeinfrei"}
    rules = [LicenseRule("PD", "public_domain", "frei")]
    rows = scan_licenses(docs, sentences, rules, cues=["gemeinfrei"]).collect()
    assert [row.licenses for row in rows] == [["PD"], []]


def test_empty_input(no_docs):
    assert scan_licenses(no_docs).isEmpty()


def test_query_detects_exactly_the_declared_licenses(spark, supplied_folder):
    license_by_phrase = {
        "GNU General Public License, version 3": "GPL-3.0",
        "All rights reserved": ALL_RIGHTS_RESERVED,
        "under CC BY-NC 4.0": "CC-BY-NC-4.0",
        "under the MIT License": "MIT",
        "under the Apache License, Version 2.0": "Apache-2.0",
    }
    expected = {
        doc_id: next(
            (name for phrase, name in license_by_phrase.items() if phrase in text), None
        )
        for doc_id, text in stored(supplied_folder, "documents", "doc_id", "text")
    }
    licenses_df = queries.document_licenses(spark, supplied_folder).select(
        "doc_id", "license"
    )
    assert dict(licenses_df.collect()) == expected
