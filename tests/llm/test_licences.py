from landloom.llm.licence_rules import RULES, SENTENCE_PATTERNS
from landloom.llm.licences import scan_licences
from landloom.llm.queries import document_licences
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    index_by_id,
    generate_prose,
    with_conflicting_columns,
)

# Synthetic notices based on the public licence texts.
BSD_2 = """/* Copyright (c) 2020 Example Inc. All rights reserved.
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
 * 1. Redistributions of source code must retain the above copyright notice.
 * 2. Redistributions in binary form must
 *    reproduce the above copyright notice.
"""
BSD_ENDORSEMENT_CLAUSE = """ * 3. Neither the name of the holder nor the names of its contributors may be used
 *    to endorse or promote products derived from this software without permission.
"""
MIT_GRANT = "Permission is hereby granted, free of charge, to any person obtaining a copy of it. "
MIT_NOTICE = (
    "The above notice and this permission notice shall be included in all copies. "
)
GPL = """# You can redistribute it and/or modify it under the terms of the GNU General Public
# License as published by the Free Software Foundation; either version 2 of the License, or
# (at your option) any later version."""

CASES = [
    (BSD_2, ["BSD-2-Clause"], "permissive"),
    (BSD_2 + BSD_ENDORSEMENT_CLAUSE, ["BSD-3-Clause"], "permissive"),
    (MIT_GRANT + MIT_NOTICE, ["MIT"], "permissive"),
    (MIT_NOTICE + MIT_GRANT, [], "unknown"),
    (MIT_GRANT + "This licence ends on Fridays. " + MIT_NOTICE, [], "unknown"),
    (GPL, ["GPL-2.0-or-later"], "copyleft"),
    ("Released under GPLv3", ["GPL-3.0-only"], "copyleft"),
    (
        "licenced under the GNU Lesser General Public Licence v2.1.",
        ["LGPL-2.1-only"],
        "copyleft",
    ),
    (
        "It is subject to the terms of the Mozilla Public License, v. 2.0.",
        ["MPL-2.0"],
        "copyleft",
    ),
    ("// SPDX-License-Identifier: Apache-2.0", ["Apache-2.0"], "permissive"),
    ("LICENSED UNDER CC BY-NC-SA 4.0!", ["CC-BY-NC-SA-4.0"], "restricted"),
    (
        "Licensed under a Creative Commons Attribution 3.0 License.",
        ["CC-BY-3.0"],
        "permissive",
    ),
    ("This is not licensed under the MIT License.", [], "unknown"),
    (
        "Released under MIT. All rights\nreserved.",
        ["MIT", "LicenseRef-Proprietary"],
        "proprietary",
    ),
    (
        f"{generate_prose(1, 100_000)}\nReleased under the MIT License.",
        ["MIT"],
        "permissive",
    ),
    *((text, [], "none") for text in EDGE_CASE_TEXTS),
]


def test_rules_require_complete_sentence_sequence_in_order(documents):
    docs = with_conflicting_columns(
        documents([text for text, _, _ in CASES]), "licences", "category"
    )
    results = index_by_id(scan_licences(docs))
    actual = [
        (results[doc_id].licences, results[doc_id].category)
        for doc_id in sorted(results)
    ]
    assert actual == [case[1:] for case in CASES]
    assert results[4].sentence_ids == ["mit_grant", "unknown", "mit_notice"]


def test_rules_reference_only_defined_sentence_patterns():
    assert {
        token.rstrip("?") for _, sequence in RULES for token in sequence.split()
    } <= set(SENTENCE_PATTERNS)


def test_job_detects_licence_notices_in_corpus(spark, corpus_dir, corpus):
    licence_by_notice = {
        "Released under the MIT License.": "MIT",
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "licensed under the GNU General Public License, version 3.": "GPL-3.0-only",
        "All rights reserved.": "LicenseRef-Proprietary",
    }
    results = index_by_id(document_licences(spark, corpus_dir))
    for doc_id, row in corpus.items():
        text = row["text"] or ""
        expected = {
            licence for notice, licence in licence_by_notice.items() if notice in text
        }
        assert expected <= set(results[doc_id].licences.split(","))
        assert (
            "licens" in text.lower()
            or "rights" in text.lower()
            or not results[doc_id].licences
        )


def test_duplicate_rows_and_empty_input(documents):
    duplicate_docs = documents([{"doc_id": None, "text": GPL}] * 2)
    assert [row.category for row in scan_licences(duplicate_docs).collect()] == [
        "copyleft"
    ] * 2
    assert scan_licences(documents([])).collect() == []
