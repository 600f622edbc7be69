"""Test licence detection on notices with known licences. The copyright holders are fictional."""

import textwrap
from collections import Counter

from logweir.llm import jobs, license_rules, license_scan
from tests.llm.corpus import (
    to_multiset,
    documents,
    make_edge_case_rows,
    prose,
    read_sample_rows,
    with_clashing_columns,
)
from tests.support import plan

COPYRIGHT_LINE = "Copyright (c) 2020 Made Up Inc. All rights reserved."
WARRANTY_DISCLAIMER = 'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND.'
MIT = [
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software,"
    " subject to the following conditions:",
    "The above copyright notice and this permission notice shall be included in all copies.",
    WARRANTY_DISCLAIMER,
]
BSD = [
    "Redistribution and use in source and binary forms, with or without modification, are"
    " permitted:",
    "1. Redistributions of source code must retain the above copyright notice.",
    "2. Redistributions in binary form must reproduce the above copyright notice.",
]
NON_ENDORSEMENT_CLAUSE = (
    "3. No name may be used to endorse or promote products derived from this software."
)
GPL = (
    "This program is free software; you can redistribute it and/or modify it under the terms of the"
    " GNU {}General Public License as published by the Free Software Foundation; either version {}"
    " of the License, or (at your option) any later version."
)


def format_comment(*sentences):
    return textwrap.indent(textwrap.fill(" ".join(sentences), 40), " * ")


NOTICES = {
    format_comment(COPYRIGHT_LINE, *MIT): (("MIT",), "permissive"),
    format_comment(
        *MIT[:2], "The Software shall be used for tests only.", WARRANTY_DISCLAIMER
    ): ((), "unknown"),
    format_comment(*reversed(MIT)): ((), "unknown"),
    format_comment(COPYRIGHT_LINE, *BSD, WARRANTY_DISCLAIMER): (
        ("BSD-2-Clause",),
        "permissive",
    ),
    format_comment(COPYRIGHT_LINE, *BSD, NON_ENDORSEMENT_CLAUSE, WARRANTY_DISCLAIMER): (
        ("BSD-3-Clause",),
        "permissive",
    ),
    format_comment(GPL.format("", 2)): (("GPL-2.0-or-later",), "copyleft"),
    format_comment(GPL.format("Lesser ", 2.1)): (("LGPL-2.1-or-later",), "copyleft"),
    format_comment(GPL.format("Affero ", 3)): (("AGPL-3.0-or-later",), "copyleft"),
    "RELEASED UNDER THE MIT LICENCE": (("MIT",), "permissive"),
    "Available under GPLv3": (("GPL-3.0-only",), "copyleft"),
    "It is under the GNU GPL.": (("GPL-1.0-or-later",), "copyleft"),
    "// SPDX-License-Identifier: Apache-2.0 OR MIT": (
        ("Apache-2.0", "MIT"),
        "permissive",
    ),
    "Subject to the Mozilla Public License, v. 2.0.": (("MPL-2.0",), "copyleft"),
    "Licensed under CC BY-NC-SA 4.0.": (("CC-BY-NC-SA",), "restricted"),
    "See https://creativecommons.org/licenses/by/4.0/": (("CC-BY",), "permissive"),
    "Dedicated to the public domain under CC0.": (("CC0-1.0",), "public-domain"),
    "Licensed under CC BY-NC 4.0. Code: MIT License.": (
        ("CC-BY-NC", "MIT"),
        "restricted",
    ),
    COPYRIGHT_LINE: (("All-Rights-Reserved",), "proprietary"),
    "This is not licensed under the MIT License.": ((), "unknown"),
    "They passed the test for a driving licence at MIT. Es geht mit Software.": (
        (),
        "none",
    ),
    f"{prose(1, 100_000)}\nReleased under the MIT License.": (("MIT",), "permissive"),
}


def test_classifies_known_notices_and_edge_case_rows(spark):
    docs_df = with_clashing_columns(
        documents(spark, [*enumerate(NOTICES), *make_edge_case_rows()])
    )
    expected = [
        (doc_id, *classification)
        for doc_id, classification in enumerate(NOTICES.values())
    ]
    expected += [(doc_id, (), "none") for doc_id, _ in make_edge_case_rows()]
    actual = to_multiset(
        license_scan.scan(docs_df), "doc_id", "licenses", "license_category"
    )
    assert actual == Counter(expected)


def test_scans_sample_documents_without_python_udf_or_shuffle(spark, sample_dir):
    license_by_phrase = {
        "All rights reserved": "All-Rights-Reserved",
        "Apache License": "Apache-2.0",
        "CC BY-NC": "CC-BY-NC",
        "General Public License": "GPL-3.0-only",
        "MIT License": "MIT",
    }
    expected = Counter(
        (
            doc_id,
            ",".join(
                license_id
                for phrase, license_id in license_by_phrase.items()
                if phrase in text
            ),
        )
        for doc_id, text in read_sample_rows(sample_dir, "documents", "doc_id", "text")
    )
    result_df = jobs.document_licenses(spark, sample_dir)
    assert to_multiset(result_df, "doc_id", "licenses") == expected
    assert not {"Python", "Exchange"} & set(plan(result_df).split())


def test_rules_use_only_known_sentences_and_categories():
    for rule in license_rules.RULES:
        assert rule.category in license_rules.CATEGORIES
        assert {
            name.rstrip("?") for name in rule.sentences.split()
        } <= license_rules.SENTENCE_PATTERNS.keys()


def test_handles_empty_input(spark):
    assert license_scan.scan(documents(spark, [])).isEmpty()
