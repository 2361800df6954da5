"""Test quality rules against a pure-Python reference implementation and the labels."""

from collections import Counter

import pytest

from fieldlake.llm import queries
from fieldlake.llm.quality import Threshold, evaluate_quality
from tests.llm.support import (
    collect_by_id,
    documents,
    has_python_stage,
    with_clashing_columns,
    split_words,
)
from tests.support import collect_values

COUNT_COLUMNS = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
LINES = [f"the {a}{b}ish swims in {b}{a}ater" for a in "bcdfg" for b in "lr"]
GOOD_TEXT = "\n".join(LINES + ["and so on"])


def reference_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        i + n
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def test_query_matches_reference_and_labels(tables, corpus):
    result_df = queries.quality_verdicts(tables.spark, tables.folder)
    actual = collect_by_id(result_df)
    for doc_id, text in corpus.texts.items():
        row, counts = actual[doc_id], reference_counts(text)
        assert tuple(row[name] for name in COUNT_COLUMNS) == counts
        assert row["base_failed"] == (counts[0] < 50 or 2 * counts[4] > counts[0])
        assert not (row["base_failed"] and row["kept"])
    labeled = [
        (actual[i], label["quality"])
        for i, label in corpus.labels.items()
        if i in actual
    ]
    long_enough = [(row, quality) for row, quality in labeled if row["n_words"] >= 50]
    matches = [
        row["kept"] == quality for row, quality in long_enough if quality is not None
    ]
    assert sum(matches) >= 0.98 * len(matches)
    assert not has_python_stage(result_df)
    assert "Exchange" not in result_df._jdf.queryExecution().executedPlan().toString()


def test_counts_match_reference_on_edge_cases(spark):
    texts = [
        None,
        "",
        " \n \n",
        "a a a",
        "a a a a",
        "a b c x a b c",
        "x\n\nx\r\nx\n x",
        "🐟 <é>",
    ]
    texts += ["ab c d a bc d", "one two three four. " * 50_000]
    result_df = evaluate_quality(with_clashing_columns(documents(spark, texts)))
    assert collect_values(result_df, "doc_id", *COUNT_COLUMNS) == [
        (doc_id, *reference_counts(text)) for doc_id, text in enumerate(texts)
    ]


def test_each_threshold_rejects_text_that_violates_it(spark):
    cases = {
        "words": "the end",
        "repeat_word_ratio": "the fish swims " * 20,
        "word_length": GOOD_TEXT.replace("swims", "s" * 40),
        "symbol_ratio": GOOD_TEXT.replace("swims", "swims|"),
        "capital_ratio": GOOD_TEXT.upper(),
        "digit_ratio": GOOD_TEXT.replace("swims", "123456789"),
        "stop_word_ratio": GOOD_TEXT.replace("the ", "one ")
        .replace(" in", " up")
        .replace("and", "ad"),
        "dup_line_ratio": GOOD_TEXT + "\nmenu" * 12,
        "bullet_line_ratio": "- " + GOOD_TEXT.replace("\n", "\n- "),
        "ellipsis_line_ratio": GOOD_TEXT.replace("\n", "... \n"),
    }
    result_df = evaluate_quality(documents(spark, [GOOD_TEXT, *cases.values()]))
    assert [
        row[1:] for row in collect_values(result_df, "doc_id", "failed", "kept")
    ] == [
        ([], True),
        *(([metric], False) for metric in cases),
    ]


def test_bounds_are_inclusive_and_ids_pass_through(spark):
    docs = documents(
        spark, [(None, "a"), (1, "a b"), (1, "a b"), (2, "a b c"), (3, "a b c d")]
    )
    result_df = evaluate_quality(docs, [Threshold("words", least=2, most=3)])
    assert collect_values(result_df.where("kept"), "doc_id") == [1, 1, 2]
    assert collect_values(result_df.where("NOT kept"), "doc_id") == [None, 3]


def test_unknown_metric_raises_key_error(spark):
    with pytest.raises(KeyError):
        evaluate_quality(documents(spark, []), [Threshold("beauty", least=1)])


def test_empty_input_returns_no_rows(spark):
    assert evaluate_quality(documents(spark, [])).collect() == []
