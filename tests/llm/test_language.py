"""Tests for language identification: held-out accuracy, spans and Viterbi decoding."""

import zlib
from itertools import pairwise, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fieldlake.llm import queries
from fieldlake.llm.language import identify_languages, train_language_model
from fieldlake.llm.viterbi import viterbi_decode
from tests.llm.support import collect_by_id, documents, with_clashing_columns
from tests.support import collect_values

ENGLISH = "the salmon swim up the river and the people watch them from the old bridge"
GERMAN = "die lachse schwimmen den fluss hinauf und die leute sehen von der brücke zu"
RUSSIAN = "лосось плывёт вверх по реке и люди смотрят на него со старого моста"


@pytest.fixture(scope="module")
def model(spark):
    rows = [(0, f"{ENGLISH} {ENGLISH}", "en"), (None, GERMAN, "de"), (2, RUSSIAN, "ru")]
    rows += [(3, None, "fr"), (4, "1", "es"), (5, "x", None)]
    return train_language_model(documents(spark, rows))


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.tuples(*[st.integers(-6, 0)] * 3), max_size=5),
        min_size=1,
        max_size=4,
    )
)
def test_viterbi_matches_brute_force(sequences):
    def score_path(emissions, path):
        switches = sum(left != right for left, right in pairwise(path))
        return (
            sum(scores[label] for scores, label in zip(emissions, path)) - 3 * switches
        )

    offsets = np.cumsum([0, *map(len, sequences)])
    labels = viterbi_decode(
        np.array(sum(sequences, []), "f4").reshape(-1, 3), offsets, 3
    )
    for emissions, (start, end) in zip(sequences, pairwise(offsets)):
        best_score = max(
            score_path(emissions, path)
            for path in product(range(3), repeat=len(emissions))
        )
        assert score_path(emissions, labels[start:end]) == best_score


def test_accuracy_on_held_out_documents(tables, corpus):
    predictions = collect_by_id(tables.run(queries.document_languages))
    assert {i: row["held_out"] for i, row in predictions.items()} == {
        doc_id: zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in corpus.texts
    }
    assert all(0 <= row["score"] <= 1 for row in predictions.values())
    eval_pairs = [
        (predictions[row["doc_id"]], row["lang"])
        for row in corpus.documents
        if row["text"]
    ]
    is_correct = [
        row["lang_pred"] == lang for row, lang in eval_pairs if row["held_out"] and lang
    ]
    assert sum(is_correct) >= 0.98 * len(is_correct)


def test_creates_spans_for_quotations_but_not_loanwords(spark, model):
    mixed_text = f"🐟 {ENGLISH.upper()}: «{GERMAN}» да, {ENGLISH}."
    loanword_text = ENGLISH.replace("and", "und")
    predictions = collect_by_id(
        identify_languages(documents(spark, [mixed_text, loanword_text]), model)
    )
    assert [
        (span["lang"], mixed_text[span["start"] : span["end"]])
        for span in predictions[0]["spans"]
    ] == [
        ("en", ENGLISH.upper()),
        ("de", GERMAN),
        ("ru", "да"),
        ("en", ENGLISH),
    ]
    assert predictions[0]["lang_pred"] == "en" and 0.6 < predictions[0]["score"] < 0.7
    assert (len(predictions[1]["spans"]), predictions[1]["score"]) == (1, 1)


def test_handles_edge_case_rows(spark, model):
    rows = [(None, None), (1, ""), (1, "12 ?!"), (2, "Ψάρι"), (3, "я"), (3, "я")]
    docs_df = with_clashing_columns(
        documents(spark, rows + [(4, f"{ENGLISH} {f'{GERMAN} ' * 9000}")])
    )
    assert model.languages == ["en", "de", "ru"]
    assert collect_values(
        identify_languages(docs_df, model), "doc_id", "lang_pred", "score"
    ) == [
        (None, "und", 0),
        *[(1, "und", 0)] * 2,
        (2, "en", 0),
        *[(3, "ru", 1)] * 2,
        (4, "de", pytest.approx(1, abs=0.001)),
    ]


def test_empty_training_set_and_empty_input(spark, model):
    empty_model = train_language_model(documents(spark, []))
    result_df = identify_languages(documents(spark, [ENGLISH]), empty_model)
    assert collect_values(result_df, "lang_pred") == ["und"]
    assert identify_languages(documents(spark, []), model).collect() == []
