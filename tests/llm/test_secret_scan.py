"""Test secret scanning against a Python regex reference, and incremental scans via the ledger."""

import re
from dataclasses import replace

from fieldlake.llm import queries
from fieldlake.llm.secret_scan import BASE_RULES, FORMAT_RULES, scan_secrets
from tests.llm.support import (
    collect_by_id,
    documents,
    has_python_stage,
    sha256,
    with_clashing_columns,
)
from tests.support import make_df, collect_rows, collect_values

# All credentials in this file are fake test data.
HEX_SECRET = "0123456789abcdef01234567"
ACCESS_KEY = "AKIA" + "X" * 16
ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
REFERENCE_RULES = (
    ("assign", ASSIGNMENT_PATTERN, 2, 6),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
)


def plain_findings(text):
    findings = [
        (kind, *match.span())
        for kind, pattern, group, min_length in REFERENCE_RULES
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(findings, key=lambda finding: finding[1])


def spans(row):
    return [tuple(finding.values()) for finding in row["findings"]]


def test_query_matches_reference(tables, corpus):
    result_df = queries.secret_findings(tables.spark, tables.folder)
    actual = collect_by_id(result_df)
    for doc_id, text in corpus.texts.items():
        row, expected = actual[doc_id], plain_findings(text)
        expected_spans = [":".join(map(str, finding)) for finding in expected]
        assert row["base_sha256"] == sha256(",".join(expected_spans))
        assert set(expected_spans) <= set(row["spans"].split(","))
        for kind in ("assign", "access", "hex"):
            assert row[f"n_{kind}"] == sum(finding[0] == kind for finding in expected)
    assert not has_python_stage(result_df)


def test_query_appends_format_rule_scans_to_base_rule_ledger(spark, out, monkeypatch):
    docs = documents(spark, [HEX_SECRET, HEX_SECRET, "Bearer " + "X" * 20])
    docs.write.parquet(f"{out}/documents.parquet")
    monkeypatch.setattr(queries, "scratch_folder", lambda _, label: f"{out}/{label}")
    actual = collect_values(queries.secret_findings(spark, out), "doc_id", "spans")
    assert actual == [(0, "hex:0:24"), (1, "hex:0:24"), (2, "bearer:0:27")]
    rule_counts_df = spark.read.parquet(f"{out}/ledger").selectExpr(
        "size(rule_versions) AS rules"
    )
    assert (
        collect_values(rule_counts_df, "rules")
        == [len(BASE_RULES)] * 2 + [len(FORMAT_RULES)] * 2
    )


def test_offsets_are_code_points_and_rejected_matches_consume_input(spark, out):
    texts = [
        None,
        "",
        f'🐟é API_key" :  "{HEX_SECRET}" {ACCESS_KEY}0 {ACCESS_KEY[:-1]} {HEX_SECRET[1:]}',
        HEX_SECRET,
    ]
    texts += ["token: token: abcdefgh secret=abcde passwd=abcdef", "ſecret=abcdef"]
    texts.append(f"x {HEX_SECRET}" * 50_000)
    actual = collect_by_id(
        scan_secrets(with_clashing_columns(documents(spark, texts)), out, BASE_RULES)
    )
    assert [spans(actual[n]) for n in range(len(texts))] == list(
        map(plain_findings, texts)
    )
    assert spans(actual[2]) == [("assign", 3, 40), ("hex", 16, 40), ("access", 42, 63)]


def test_each_format_rule_detects_its_credential_type(spark, out):
    texts = [
        "-----BEGIN RSA PRIVATE KEY-----",
        "ghp_" + "X" * 36,
        "xoxb-" + "X" * 12,
        "sk_live_" + "X" * 24,
        "AIza" + "X" * 35,
        "eyJXXXXXXXX.eyJXXXXXXXX.XXXXXXXX",
        "Bearer " + "X" * 20,
        "https://user:made-up@example.org",
    ]
    actual = collect_by_id(scan_secrets(documents(spark, texts), out))
    assert [[kind for kind, *_ in spans(actual[n])] for n in range(len(texts))] == [
        [rule.kind] for rule in FORMAT_RULES
    ]


def test_scans_only_new_blob_and_rule_version_pairs(spark, out):
    def run_scan(rows, rules):
        history_df = make_df(spark, "path string, commit int, text string", rows)
        actual = collect_rows(
            scan_secrets(history_df, out, rules, keys=["path", "commit"])
        )
        rule_counts_df = spark.read.parquet(out).selectExpr(
            "size(rule_versions) AS rules"
        )
        spans_by_key = {(row["path"], row["commit"]): spans(row) for row in actual}
        return spans_by_key, collect_values(rule_counts_df, "rules")

    first_batch = [("a", 1, HEX_SECRET), ("copy", 1, HEX_SECRET), ("a", 2, "removed")]
    hex_spans = [("hex", 0, 24)]
    assert run_scan(first_batch, BASE_RULES) == (
        {("a", 1): hex_spans, ("copy", 1): hex_spans, ("a", 2): []},
        [3, 3],
    )
    assert run_scan(first_batch, BASE_RULES)[1] == [3, 3]

    second_batch = [("moved", 3, HEX_SECRET), ("b", 3, ACCESS_KEY)]
    access_spans = [("access", 0, 20)]
    assert run_scan(second_batch, BASE_RULES) == (
        {("moved", 3): hex_spans, ("b", 3): access_spans},
        [3, 3, 3],
    )

    stricter_rules = [*BASE_RULES[:2], replace(BASE_RULES[2], pattern="[0-9a-f]{32,}")]
    assert run_scan(second_batch, stricter_rules) == (
        {("moved", 3): [], ("b", 3): access_spans},
        [1, 1, 3, 3, 3],
    )


def test_preserves_null_and_duplicate_keys(spark, out):
    result_df = scan_secrets(
        documents(
            spark, [(None, HEX_SECRET), (1, HEX_SECRET), (1, HEX_SECRET), (1, "")]
        ),
        out,
    )
    counts_df = result_df.selectExpr("doc_id", "size(findings)")
    assert collect_values(counts_df) == [(None, 1), (1, 0), (1, 1), (1, 1)]


def test_empty_input_returns_no_rows(spark, out):
    assert scan_secrets(documents(spark, []), out).collect() == []
