"""Tests for licence detection. The notices quote public licence texts; the copyright holders are fictional."""

from pyspark.sql import functions as F

from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text, read_table_rows
from tests.support import bag
from tillhouse.llm.licence_rules import RULES, SENTENCE_PATTERNS
from tillhouse.llm.licences import normalise, scan_licences
from tillhouse.llm.queries import licence_findings

BSD_HEADER = """ * Copyright (c) 2020 Example Ltd. All rights reserved.
 *
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
"""
BSD_SOURCE_CLAUSE = " * 1. Redistributions of source code must retain the above copyright\n *    notice and this disclaimer.\n"
BSD_BINARY_CLAUSE = (
    " * 2. Redistributions in binary form must reproduce the above copyright notice.\n"
)
BSD_ENDORSEMENT_CLAUSE = " * 3. The name of the author may not be used to endorse or\n *    promote products derived from this.\n"
MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software, to deal in the Software, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND."""
GNU_NOTICE_TEMPLATE = """# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU {}General Public License as published by
# the Free Software Foundation, either version {} of the License, or any later version."""

CASES = [
    (
        BSD_HEADER + BSD_SOURCE_CLAUSE + BSD_BINARY_CLAUSE + BSD_ENDORSEMENT_CLAUSE,
        ["BSD-3-Clause"],
        "permissive",
    ),
    (
        BSD_HEADER
        + BSD_SOURCE_CLAUSE
        + " * Our licence desk is closed.\n"
        + BSD_BINARY_CLAUSE,
        ["BSD-2-Clause"],
        "permissive",
    ),
    (BSD_BINARY_CLAUSE + BSD_SOURCE_CLAUSE, [], "unknown"),
    (MIT, ["MIT"], "permissive"),
    (GNU_NOTICE_TEMPLATE.format("", 3), ["GPL-3.0"], "copyleft"),
    (GNU_NOTICE_TEMPLATE.format("Lesser ", 2.1), ["LGPL-2.1"], "copyleft"),
    ("// SPDX-License-Identifier: MPL-2.0", ["MPL-2.0"], "copyleft"),
    ("LICENCED  UNDER the apache licence, v2.0!", ["Apache-2.0"], "permissive"),
    (
        "Text is available under the Creative Commons Attribution-ShareAlike 4.0 License.",
        ["CC-BY-SA-4.0"],
        "copyleft",
    ),
    (
        "Released under the MIT License. Images licensed under CC BY-NC 4.0.",
        ["MIT", "CC-BY-NC-4.0"],
        "restricted",
    ),
    (
        f"{generate_text(0, 30_000)}\nAll rights reserved.",
        ["All-Rights-Reserved"],
        "proprietary",
    ),
    ("This file is in the public domain.", ["Public-Domain"], "public-domain"),
    ("This is not released under the MIT License.", [], "unknown"),
    ("The student read the Apache License at MIT.", [], "unknown"),
    (generate_text(1, 200), [], "none"),
    ("Released under the GPLv3.", ["GPL-3.0"], "copyleft"),
    ("Distributed under the terms of the GNU GPL, version 2.", ["GPL-2.0"], "copyleft"),
    ("Available under Apache 2.0.", ["Apache-2.0"], "permissive"),
    ("All rights\nreserved.", ["All-Rights-Reserved"], "proprietary"),
    ("Apache runs on BSD. Er kommt mit dem Zug, und sie kommt mit.", [], "none"),
    (
        "They studied under Minsky at MIT. The town was under attack by Apache helicopters.",
        [],
        "none",
    ),
]


def test_detects_licences_from_ordered_sentences_without_udfs_or_shuffles(
    spark, capsys
):
    findings_df = scan_licences(documents(spark, [text for text, _, _ in CASES]))
    rows = sorted(findings_df.collect())
    assert [(row.licences, row.use) for row in rows] == [case[1:] for case in CASES]
    assert rows[3].sentence_ids == ["MitPermission", "MitNotice", "AsIs"]
    findings_df.explain()
    assert not {"Python", "Arrow", "Exchange"} & set(capsys.readouterr().out.split())


def test_detects_every_sentence_matching_a_pattern(spark):
    names = [rule.licence for rule in RULES if " Under" in rule.sentences] + [
        "MIT style",
        "CC Zero",
        "LGPLv3",
    ]
    sentences = [f"under the {name}" for name in names] + [
        "permission is hereby granted free of charge to any person obtaining a copy",
        "the above copyright notice and this permission notice shall be included",
        "permission to use copy modify and distribute this software for any purpose with or without fee",
        "redistribution and use in source and binary forms with or without modification are permitted",
        "redistributions of source code must retain the above copyright notice",
        "redistributions in binary form must reproduce the above copyright notice",
        "all advertising materials mentioning features or use of this software must display",
        "be used to endorse or promote products",
        "permission is granted to anyone to use this software for any purpose including commercial",
        "this is free and unencumbered software released into the public domain",
        "under creative commons attribution",
        "placed in the public domain",
        "all rights reserved",
        "may not be copied without permission",
        "distributed as is",
        "without any warranty",
        "you may obtain a copy of the terms",
        "copyright 2020",
    ]
    docs = documents(
        spark,
        [
            text.lower().replace(" ", sep)
            for text in sentences
            for sep in (" ", "  ", "_", "\n * ")
        ],
    )
    match_exprs = [
        F.when(F.col("plain").rlike(pattern), name)
        for name, pattern in SENTENCE_PATTERNS.items()
    ]
    expected = dict(
        docs.withColumn("plain", normalise(F.col("text")))
        .select("doc_id", F.coalesce(*match_exprs))
        .collect()
    )
    assert set(expected.values()) == set(SENTENCE_PATTERNS)
    actual = dict(scan_licences(docs).select("doc_id", "sentence_ids").collect())
    assert actual == {doc_id: [name] for doc_id, name in expected.items()}


def test_finds_no_licences_in_edge_case_rows_or_empty_input(odd_docs, no_docs):
    findings_df = scan_licences(odd_docs).selectExpr(
        "doc_id", "use", "size(licences)", "row"
    )
    assert bag(findings_df) == bag(
        (row[0], "none", 0, "extra") for row in EDGE_CASE_ROWS
    )
    assert scan_licences(no_docs).collect() == []


def test_licence_findings_match_substring_search(spark, sample_dir):
    notices = {
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "Released under the MIT License.": "MIT",
        "under the GNU General Public License, version 3.": "GPL-3.0",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "All rights reserved.": "All-Rights-Reserved",
    }
    actual = {
        row.doc_id: set(row.licences.split(",")) - {""}
        for row in licence_findings(spark, sample_dir).collect()
    }
    texts = {doc_id: text for doc_id, text, *_ in read_table_rows(sample_dir)}
    assert actual == {
        doc_id: {name for notice, name in notices.items() if notice in text}
        for doc_id, text in texts.items()
    }
