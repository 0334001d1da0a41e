"""Tests for license detection, using standard notices with synthetic copyright holders and prose."""

import random
import re

import pytest
from pyspark.sql.functions import lit

from duetally.llm import license_scan
from duetally.llm.license_rules import CATEGORIES, RULES, SENTENCE_PATTERNS
from duetally.llm.license_scan import scan_licenses
from tests.llm.corpus import LONG_TEXT, EDGE_CASE_ROWS, documents, prose
from tests.support import sorted_tuples

BSD_2 = """Copyright (c) 2020, Example Inc. All rights reserved.
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
 * 1. Redistributions of source code must retain the above copyright notice, this
 *    list of conditions and the following disclaimer.
 * 2. Redistributions in binary form must reproduce the above copyright notice.
"""
ADVERTISING_CLAUSE = """ * 3. All advertising materials mentioning features or use of this software
 *    must display this acknowledgement: This product includes software developed by A. N. Other.
"""
ENDORSEMENT_CLAUSE = """ * 3. Neither the name of Example Inc. nor the names of its contributors may
 *    be used to endorse or promote products derived from this software.
"""
GNU = """# You can redistribute it under the terms of the GNU {}General Public
# License as published by the Free Software Foundation, either version {} of the
# License, or (at your option) any later version.
# See the GNU {}General Public License for more details."""

NOTICES = {
    BSD_2: ["BSD-2-Clause"],
    BSD_2 + ENDORSEMENT_CLAUSE: ["BSD-3-Clause"],
    BSD_2 + ADVERTISING_CLAUSE + ENDORSEMENT_CLAUSE: ["BSD-4-Clause"],
    f"{BSD_2} We had lunch. {ENDORSEMENT_CLAUSE}": ["BSD-2-Clause"],
    ENDORSEMENT_CLAUSE + BSD_2: ["BSD-2-Clause"],
    GNU.format("", "2", ""): ["GPL-2.0-or-later"],
    GNU.format("Lesser ", "2.1", "Lesser "): ["LGPL-2.1-or-later"],
    GNU.format("Affero ", "3", "Affero "): ["AGPL-3.0-or-later"],
    "This work is licensed under the GNU General Public License, version 3.": [
        "GPL-3.0-only"
    ],
    "Distributed as GPLv2.": ["GPL-2.0-only"],
    "// SPDX-License-Identifier: LGPL-3.0-or-later": ["LGPL-3.0-or-later"],
    "SPDX-License-Identifier: Apache-2.0": ["Apache-2.0"],
    "SPDX-License-Identifier: BSD-3-Clause": ["BSD-3-Clause"],
    'Licensed under the Apache License, Version 2.0 (the "License");': ["Apache-2.0"],
    "Available under the Apache 2.0 licence.": ["Apache-2.0"],
    "It is subject to the terms of the Mozilla Public License, v. 2.0.": ["MPL-2.0"],
    "RELEASED UNDER THE\nMIT  LICENSE": ["MIT"],
    "Permission is hereby granted, free of charge, to any person obtaining a copy of it.": [
        "MIT"
    ],
    "Licensed under CC BY-NC 4.0.": ["CC-BY-NC-4.0"],
    "Creative Commons Attribution-ShareAlike 3.0 Unported": ["CC-BY-SA-3.0"],
    "See https://creativecommons.org/licenses/by-nc-nd/4.0/": ["CC-BY-NC-ND-4.0"],
    "Copyright 2020 X. All rights reserved. It grew to 1600 cc by 1970.": [
        "all-rights-reserved"
    ],
    "The GPL is a popular topic among lawyers, and so is the MIT License.": [],
    "Images not covered by this notice\nText: CC BY-NC 4.0\nAll rights reserved": [
        "CC-BY-NC-4.0"
    ],
    "It is not covered by the MIT License but is licensed under the GNU General Public License,"
    " version 3.": ["GPL-3.0-only"],
    "SPDX-License-Identifier: Apache-2.0 OR MIT": ["Apache-2.0", "MIT"],
    "SPDX-License-Identifier: GPL-2.0+": ["GPL-2.0-or-later"],
    "# The MIT Licence": ["MIT"],
    "Photo: CC-BY": ["CC-BY"],
    "Waived under CC0 1.0.": ["CC0-1.0"],
    "This is free and unencumbered software released into the public domain.": [
        "Unlicense"
    ],
    "This text is in the public domain.": ["public-domain"],
    "All rights\nreserved.": ["all-rights-reserved"],
    "The code has the MIT License. The text is CC BY-SA 4.0.": ["MIT", "CC-BY-SA-4.0"],
    "This file is not licensed under the MIT License.": [],
    "She lost her driving licence, version 2.": [],
    "Mit Apache helicopters in version 2.0 or later.": [],
}


@pytest.fixture(scope="module")
def found(spark):
    rows = [
        (n, f"{prose(n)}\n{notice}\n{prose(-n)}") for n, notice in enumerate(NOTICES)
    ]
    return dict(
        zip(NOTICES, scan_licenses(documents(spark, rows)).orderBy("doc_id").collect())
    )


@pytest.mark.parametrize("notice", NOTICES, ids=range(len(NOTICES)))
def test_detects_licenses_in_notice(found, notice):
    assert found[notice].licenses == NOTICES[notice]


def test_detects_only_granted_licenses_in_generated_notices(spark):
    license_ids = {
        "the MIT License": "MIT",
        "the ISC licence": "ISC",
        "the 3-clause BSD license": "BSD-3-Clause",
        "the Apache License, Version 2.0": "Apache-2.0",
        "the Mozilla Public License 2.0": "MPL-2.0",
        "the GNU Free Documentation License": "GFDL",
        "GPLv3+": "GPL-3.0-or-later",
        "the GNU LGPL": "LGPL",
        "CC BY-ND": "CC-BY-ND",
        "CC0": "CC0-1.0",
    }
    clauses = {
        "it is released under {}": [0],
        "use is subject to the terms of {} or {}": [0, 1],
        "it is no longer distributed under {}, but under {}": [1],
        "it is not licensed under {} or {}": [],
        "we had lunch": [],
    }
    rng, texts, expected = random.Random(0), [], []
    for _ in range(150):
        parts = [
            (c, rng.sample(list(license_ids), 2))
            for c in rng.choices(list(clauses), k=3)
        ]
        text = rng.choice([". ", "; ", "\n"]).join(
            c.format(*names) for c, names in parts
        )
        texts.append(rng.choice([text, text.upper(), text.replace("the ", "the\n * ")]))
        expected.append(
            {license_ids[names[i]] for clause, names in parts for i in clauses[clause]}
        )
    actual = sorted_tuples(
        scan_licenses(documents(spark, enumerate(texts))), "doc_id", "licenses"
    )
    assert [
        (texts[n], licenses) for n, licenses in actual if set(licenses) != expected[n]
    ] == []


def reference_license_ids(sentence: str) -> list[str]:
    """Return clause IDs matched word by word, assuming the sentence grants every license it names."""
    remaining, clause_ids = " ".join(re.findall("[a-z0-9]+", sentence.lower())), []
    while remaining:
        attempts = (
            (clause_id, re.match(rf"(?:{pattern})\b", remaining))
            for clause_id, pattern in SENTENCE_PATTERNS.items()
        )
        clause_id, match = next(
            (attempt for attempt in attempts if attempt[1]),
            (None, re.match(r"\w+", remaining)),
        )
        clause_ids, remaining = [*clause_ids, clause_id], remaining[match.end() + 1 :]
    return [*filter(None, clause_ids)] or ["PROSE"]


def plain_licenses(sentences: list[str]) -> set[str]:
    """Detect licenses by brute force, trying every rule at every position in the list of clause IDs."""
    clause_ids = [
        clause_id
        for sentence in sentences
        for clause_id in reference_license_ids(sentence)
    ]
    matched_rules = []
    for rule in RULES:
        for start in range(len(clause_ids)):
            end = start
            for expected_id in rule.sequence.split():
                if clause_ids[end : end + 1] == [expected_id.removesuffix("?")]:
                    end += 1
                elif not expected_id.endswith("?"):
                    break
            else:
                clause_ids[start:end] = [None] * (end - start)
                matched_rules.append(rule)
    granted = {rule.license for rule in matched_rules if not rule.fallback}
    less_specific = {
        name for name in granted for other in granted if re.match(rf"{name}-\d", other)
    }
    return granted - less_specific or {rule.license for rule in matched_rules}


def test_shuffled_sentences_match_reference_implementation(spark):
    sentences = [
        "Copyright (c) 2020 Example",
        "All rights reserved",
        "Redistribution and use in source and binary forms, with or without modification, are"
        " permitted",
        "Redistributions of source code must retain the above copyright notice",
        "Redistributions in binary form must reproduce the above copyright notice",
        "All advertising materials mentioning features or use of this software must say so",
        "Our name may not be used to endorse or promote products derived from this software",
        "We had lunch",
        "It is released under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of it",
        "The software is provided 'as is'",
        "Permission is granted to anyone to use this software for any purpose",
        "The origin of this software must not be misrepresented",
        "It is licensed under the GNU General Public License",
        "It is licensed under the GNU General Public License, version 2 or any later version",
        "It is not covered by the Apache License but is available under CC BY-NC 4.0",
        "This text is in the public domain",
    ]
    rng, notices = random.Random(1), []
    for _ in range(200):
        starts = rng.choices(range(len(sentences)), k=rng.randint(1, 3))
        runs = [sentences[start : start + rng.randint(1, 7)] for start in starts]
        notices.append(
            [sentence for run in runs for sentence in run if rng.random() < 0.85]
        )
    texts = [rng.choice([". ", ".\n * ", "\n\n"]).join(notice) for notice in notices]
    actual = sorted_tuples(
        scan_licenses(documents(spark, enumerate(texts))), "doc_id", "licenses"
    )
    assert [set(licenses) for _, licenses in actual] == [*map(plain_licenses, notices)]


def test_maps_sentences_to_identifiers_in_order(found):
    assert found[BSD_2].license_sentences == [
        *["COPYRIGHT", "RIGHTS_RESERVED"],
        *["BSD_GRANT", "BSD_SOURCE", "BSD_BINARY"],
    ]


def test_most_restrictive_license_determines_category(found):
    actual = [(row.license, row.license_category) for row in list(found.values())[-5:]]
    assert actual == [
        ("all-rights-reserved", "proprietary"),
        ("CC-BY-SA-4.0", "copyleft"),
        (None, "unknown"),
        (None, "unknown"),
        (None, "none"),
    ]


def test_keyword_prefilter_does_not_change_results(spark, monkeypatch):
    non_commercial = [
        "Available under CC Attribution-NonCommercial 4.0",
        *[
            f"CC{separator}BY-NC 4.0"
            for separator in ("\n", "\xa0", "_", "  ", "\u2011")
        ],
    ]
    without_keywords = [
        "The software is provided 'as is'.",
        "This work is\nprovided as is.",
        "It is no longer available under these terms.",
        "It was never released in print.",
        *[f"Not {verb} by us." for verb in ("distributed", "covered", "placed")],
        "The origin of this software must not be misrepresented.",
        *ADVERTISING_CLAUSE.splitlines(),
        ENDORSEMENT_CLAUSE,
    ]
    docs = documents(
        spark, enumerate([*non_commercial, *without_keywords, *NOTICES, prose(0)])
    )
    rows = scan_licenses(docs).orderBy("doc_id").collect()
    assert {row.license_category for row in rows[: len(non_commercial)]} == {
        "non_commercial"
    }
    monkeypatch.setattr(license_scan, "_may_be_legal", lambda _: lit(True))
    assert scan_licenses(docs).orderBy("doc_id").collect() == rows


def test_rules_reference_only_known_sentences_and_categories():
    for rule in RULES:
        assert rule.category in CATEGORIES
        assert {
            name.removesuffix("?") for name in rule.sequence.split()
        } <= SENTENCE_PATTERNS.keys()


def test_scan_plan_has_no_python_udfs_or_shuffles(spark, tiny, capsys):
    scan_licenses(spark.read.parquet(f"{tiny}/documents.parquet")).explain()
    plan = capsys.readouterr().out
    assert [node for node in ("Python", "Arrow", "Exchange") if node in plan] == []


def test_handles_edge_case_rows(spark, odd_docs, no_docs):
    actual = sorted_tuples(
        scan_licenses(odd_docs), "license", "license_category", "licenses", "score"
    )
    assert actual == [(None, "none", [], "mine")] * len(EDGE_CASE_ROWS)
    assert scan_licenses(no_docs).collect() == []
    trailing_notice_text = f"{LONG_TEXT}\n{' ' * 100_000}Released under the MIT License"
    assert sorted_tuples(
        scan_licenses(documents(spark, [(1, trailing_notice_text)])), "license"
    ) == [("MIT",)]
