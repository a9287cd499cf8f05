from __future__ import annotations

import textwrap
from collections import Counter

import pytest

from feedlens.llm.license_notices import NOTICES
from feedlens.llm.license_scan import UNKNOWN, scan_licenses, train_license_model
from feedlens.llm.queries import read_corpus_table
from tests.llm.corpora import EDGE_CASE_ROWS, collect_multiset, generate_text, table

# Synthetic examples that are not in the classifier's training data.
UNSEEN_LICENSE_TEXTS = {
    "Copyright Example Ltd. LICENSED UNDER THE APACHE LICENSE, VERSION 2.0 (the License)": "apache",
    "This little library is released under the MIT license; have fun.": "mit",
    "Our program is licensed under the GNU General Public License version 2 or later.": "gpl",
    "The parser is licensed under the GNU Lesser General Public License, version 2.1.": "lgpl",
    "The server is licensed under the GNU Affero General Public License v3.": "agpl",
    "Photo by A. Person, licensed under CC BY-SA 3.0": "cc-by-sa",
    "Photo by A. Person, licensed under CC BY-NC 2.0": "cc-by-nc",
    "Figures are licensed under CC BY 4.0, unless noted.": "cc-by",
    "// Use of this source code is governed by a BSD-style license found in the root.": "bsd",
    "(c) 2031 Example Ltd. All Rights Reserved.": "proprietary",
    f"{generate_text(1, 300)} Released under the MIT License. {generate_text(2, 300)}": "mit",
    "My fishing license expired under the old rules.": UNKNOWN,
    "Er kommt mit seinem Hund.": UNKNOWN,
    "An Apache helicopter flew over the general public.": UNKNOWN,
    "We reserved a table and talked about human rights.": UNKNOWN,
}


@pytest.fixture(scope="module")
def model(spark):
    return train_license_model(spark)


def test_classifies_unseen_texts_and_edge_cases(spark, model):
    rows = [
        (i, f"{generate_text(i, 20)}\n{text}\nthe end")
        for i, text in enumerate(UNSEEN_LICENSE_TEXTS)
    ]
    result_df = scan_licenses(table(spark, rows + EDGE_CASE_ROWS + rows[:1]), model)
    expected = [
        *enumerate(UNSEEN_LICENSE_TEXTS.values()),
        (0, "apache"),
        *[(n, UNKNOWN) for n, _ in EDGE_CASE_ROWS],
    ]
    assert collect_multiset(result_df.select("doc_id", "license")) == Counter(expected)


def test_findings_report_paragraph_and_require_template_match_to_confirm(spark, model):
    reworded_notice = (
        "The server is licensed under the GNU Affero General Public License v3."
    )
    text = f"Intro\nAll rights reserved.\nReleased under the MIT License.\n{reworded_notice}"
    result = scan_licenses(table(spark, [(1, text)]), model, min_match=0.95).first()
    assert (result.license, result.licenses) == ("proprietary", ["mit", "proprietary"])
    actual = [
        (finding.paragraph, finding.family, finding.confirmed)
        for finding in result.findings
    ]
    assert actual == [(1, "proprietary", True), (2, "mit", True), (3, "agpl", False)]
    assert all(0.5 < finding.probability <= 1 for finding in result.findings)


def test_confirms_license_grants_with_standard_line_wrapping(spark, model):
    mit = (
        "Permission is hereby granted, free of charge, to any person obtaining a copy\n"
        'of this software and associated documentation files (the "Software"), to deal\n'
        "in the Software without restriction, including without limitation the rights\n"
        "to use, copy, modify, merge, publish, distribute, sublicense, and/or sell\n"
        "copies of the Software, and to permit persons to whom the Software is\n"
        "furnished to do so, subject to the following conditions:"
    )
    bsd = (
        "Redistribution and use in source and binary forms, with or without\n"
        "modification, are permitted provided that the following conditions\n"
        "are met:"
    )
    rows = [(1, mit), (2, bsd), (3, f"All rights reserved.\n{bsd}\n\n{mit}")]
    result_df = scan_licenses(table(spark, rows), model).select("doc_id", "licenses")
    assert dict(result_df.collect()) == {
        1: ["mit"],
        2: ["bsd"],
        3: ["bsd", "mit", "proprietary"],
    }


def test_every_notice_matches_its_family_at_any_wrap_width(spark, model):
    cases = [
        (
            line_break.join(textwrap.wrap(notice, width, break_long_words=False)),
            [family],
        )
        for family, notices in NOTICES.items()
        for notice in notices
        for width in (1, 20, 40, 72)
        for line_break in ("\n", "\r\n * ")
    ]
    texts = [text for text, _ in cases]
    result_rows = scan_licenses(table(spark, list(enumerate(texts))), model).collect()
    assert {texts[row.doc_id]: row.licenses for row in result_rows} == dict(cases)


def test_adjacent_fragments_do_not_cause_false_positives(spark, model):
    # Synthetic lines that together contain most of a notice, although no single line states it.
    rows = [
        (1, "Licensed under the Apache License, Version 2.0\nMIT"),
        (2, "All rights\n\nreserved"),
    ]
    result_df = scan_licenses(table(spark, rows), model).select("doc_id", "licenses")
    assert dict(result_df.collect()) == {1: ["apache"], 2: []}


def test_sample_corpus_licenses_match_substring_search(spark, model, sample_dir):
    markers = {
        "apache": "Apache License",
        "cc-by-nc": "CC BY-NC",
        "gpl": "GNU General Public",
        "mit": "MIT License",
        "proprietary": "All rights reserved",
    }
    docs_df = read_corpus_table(spark, sample_dir)
    expected = {
        doc.doc_id: [
            family
            for family, marker in markers.items()
            if marker in " ".join(doc.text.split())
        ]
        for doc in docs_df.collect()
    }
    assert (
        dict(scan_licenses(docs_df, model).select("doc_id", "licenses").collect())
        == expected
    )


def test_handles_empty_table_and_uses_no_python_udfs(spark, model):
    result_df = scan_licenses(table(spark, []), model)
    plan = result_df._jdf.queryExecution().analyzed().toString()
    assert not any(name in plan for name in ("Python", "Pandas", "MapInArrow"))
    assert result_df.collect() == []
