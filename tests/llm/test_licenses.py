"""Tests for license detection on full notices and brief mentions. Copyright holders are fictional."""

import textwrap

from fieldlake.llm import queries
from fieldlake.llm.license_rules import CATEGORIES, SENTENCES
from fieldlake.llm.licenses import scan_licenses
from tests.llm.support import (
    collect_by_id,
    documents,
    has_python_stage,
    with_clashing_columns,
)
from tests.support import collect_values

NOTICES = {
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "Released under the MIT License.": "MIT",
    "All rights reserved.": "All-Rights-Reserved",
}

BSD = [
    "Copyright (c) 2020 River Trust. All rights reserved.",
    "Redistribution and use in source and binary forms, with or without modification, are "
    "permitted provided that the following conditions are met:",
    "1. Redistributions of source code must retain the above copyright notice, this list of "
    "conditions and the following disclaimer.",
    "2. Redistributions in binary form must reproduce the above copyright notice, this list of "
    "conditions and the following disclaimer in the documentation and/or other materials provided "
    "with the distribution.",
    "3. Neither the name of River Trust Ltd. nor the names of its contributors may be used to "
    "endorse or promote products derived from this software without specific prior written "
    "permission.",
]


def as_block_comment(*sentences):
    return textwrap.indent(
        textwrap.fill(" ".join(" ".join(sentences).split()), 60), " * "
    )


def collect_licenses(spark, texts):
    result_df = scan_licenses(with_clashing_columns(documents(spark, texts)))
    return [licenses for _, licenses in collect_values(result_df, "doc_id", "licenses")]


def test_query_detects_all_notices_without_false_positives(tables, corpus):
    result_df = queries.document_licenses(tables.spark, tables.folder)
    rows_by_id = collect_by_id(result_df)
    for doc_id, text in corpus.texts.items():
        expected = [
            license_id
            for notice, license_id in NOTICES.items()
            if notice in (text or "")
        ]
        assert rows_by_id[doc_id]["licenses"] == ",".join(expected)
        assert rows_by_id[doc_id]["license"] == next(iter(expected), None)
        assert rows_by_id[doc_id]["category"] == CATEGORIES.get(
            rows_by_id[doc_id]["license"]
        )
    assert not has_python_stage(result_df)


def test_rules_require_sentences_in_order_and_within_max_gap(spark):
    texts = [
        as_block_comment(*BSD),
        as_block_comment(*BSD[:4]),
        as_block_comment(*BSD[1:3], "One remark.", *BSD[3:]),
        as_block_comment(*BSD[1:3], "One. Two. Three remarks.", *BSD[3:]),
        as_block_comment(*reversed(BSD[1:])),
    ]
    assert collect_licenses(spark, texts) == [
        ["BSD-3-Clause", "All-Rights-Reserved"],
        ["BSD-2-Clause", "All-Rights-Reserved"],
        ["BSD-3-Clause"],
        [],
        [],
    ]


def test_gap_is_measured_in_sentences_not_lines(spark):
    filler = "This remark goes on" + " and on" * 30 + "."
    texts = [
        as_block_comment(*BSD[1:3], *[filler] * count, *BSD[3:]) for count in (1, 2, 3)
    ]
    texts.append(texts[1].replace("\n", "\r\n"))
    texts.append(
        as_block_comment(f"{SENTENCES['mit-grant']}:", filler, SENTENCES["mit-notice"])
    )
    texts.append(
        "\n\n".join([*BSD[1:3], "One heading", "Another", "A third", *BSD[3:]])
    )
    bsd = ["BSD-3-Clause"]
    assert collect_licenses(spark, texts) == [bsd, bsd, [], bsd, ["MIT"], []]


def test_detects_notice_with_subject_of_any_length(spark):
    notice = (
        "Except where otherwise noted, content on this site is licensed under a Creative Commons "
        "Attribution 4.0 International license."
    )
    texts = [textwrap.fill(notice, width) for width in range(15, 135, 3)]
    texts.append("what is here and " * 50_000 + notice)
    assert collect_licenses(spark, texts) == [["CC-BY-4.0"]] * len(texts)
    assert collect_licenses(spark, [f"License: MIT\n{notice}"]) == [
        ["CC-BY-4.0", "MIT"]
    ]


def test_detects_every_known_sentence_in_wrapped_comment(spark):
    replacements = str.maketrans({"*": "This program", "[": "", "]": ""})
    texts = [
        as_block_comment("Intro.", f"{text.translate(replacements)}.", "End.")
        for text in SENTENCES.values()
    ]
    rows = collect_values(scan_licenses(documents(spark, texts)), "doc_id", "sentences")
    assert [sentences for _, sentences in rows] == [[name] for name in SENTENCES]


def test_detects_every_license_by_spdx_identifier(spark):
    spdx_ids = [
        license_id for license_id in CATEGORIES if license_id != "All-Rights-Reserved"
    ]
    texts = [f"// SPDX-License-Identifier: {spdx_id}\r\nint x;" for spdx_id in spdx_ids]
    assert collect_licenses(spark, texts) == [[spdx_id] for spdx_id in spdx_ids]


def test_ignores_mentions_and_negated_notices(spark):
    texts = [
        "She studied at MIT. The GPL 3 is a licence.",
        "This work is not licensed under the MIT License.",
        "Not all rights reserved by the crown were used.",
        "RELEASED UNDER THE MIT LICENCE",
    ]
    assert collect_licenses(spark, texts) == [[], [], [], ["MIT"]]


def test_handles_edge_case_rows(spark):
    long_text = (
        "Some words. " * 100_000
        + " " * 100_000
        + "x" * 100_000
        + "\nAll rights reserved"
    )
    rows = [
        (None, None),
        (1, ""),
        (1, "?!"),
        (2, "License: ISC"),
        (2, "License: ISC"),
        (3, long_text),
    ]
    assert collect_licenses(spark, rows) == [
        [],
        [],
        [],
        ["ISC"],
        ["ISC"],
        ["All-Rights-Reserved"],
    ]
    assert collect_licenses(spark, []) == []
