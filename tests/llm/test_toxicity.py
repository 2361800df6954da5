"""Test toxicity scoring: held-out accuracy, term interactions and edge cases. Insults are synthetic."""

import random
import tracemalloc
from string import ascii_lowercase

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fieldlake.llm import queries
from fieldlake.llm.corpus import is_held_out, read_documents, read_labels
from fieldlake.llm.factorization import FactorizationMachine, TrainingConfig
from fieldlake.llm.toxicity import (
    Training,
    drop_toxic,
    train_toxicity_model,
    score_toxicity,
)
from tests.llm.support import collect_by_id, documents, with_clashing_columns
from tests.support import make_df, collect_values

FILLER_WORDS = "river stone water bank reed fish boat net rain dawn".split()


def make_labels_df(spark, rows):
    return make_df(spark, "doc_id long, toxic int", rows)


def test_classifies_held_out_documents_accurately(tables, corpus):
    actual = collect_by_id(tables.run(queries.toxicity_scores))
    assert actual.keys() == corpus.texts.keys()
    assert all(
        row["predicted"] == (0.3 <= row["score"] <= 1) for row in actual.values()
    )
    labeled = [
        (actual[i], label["toxic"]) for i, label in corpus.labels.items() if i in actual
    ]
    clean_predictions, toxic_predictions = (
        [
            row["predicted"]
            for row, label in labeled
            if row["held_out"] and label == target_class
        ]
        for target_class in (0, 1)
    )
    assert sum(clean_predictions) <= 0.02 * len(clean_predictions)
    assert sum(toxic_predictions) >= 0.6 * len(toxic_predictions)


def test_held_out_labels_and_extra_columns_do_not_leak_into_scores(tables, tmp_path):
    spark, folder = tables.spark, tables.folder
    flipped_label = F.when(is_held_out(), 1 - F.col("toxic")).otherwise(F.col("toxic"))
    labels_df = read_labels(spark, folder).withColumn("toxic", flipped_label)
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    docs = read_documents(spark, folder).select("doc_id", "text").repartition(3)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    tables.check(queries.toxicity_scores, queries.toxicity_scores(spark, str(tmp_path)))


@pytest.mark.parametrize("factors, least, most", [(8, 0.98, 1), (0, 0, 0.8)])
def test_learns_interactions_that_linear_model_cannot(spark, factors, least, most):
    rng = random.Random(0)
    pairs = [(rng.randrange(2), rng.randrange(2)) for _ in range(1200)]
    insults = ("filthy", "slimy")
    groups = ("trolls", "elves")
    texts = [
        " ".join([insults[i], groups[g], *rng.sample(FILLER_WORDS, 4)])
        for i, g in pairs
    ]
    labels = [int(insult == group) for insult, group in pairs]
    docs = documents(spark, texts)
    config = Training(fitting=TrainingConfig(factors=factors))
    model = train_toxicity_model(
        docs, make_labels_df(spark, enumerate(labels[:900])), config
    )
    predictions = collect_values(
        score_toxicity(docs, model, threshold=0.5), "doc_id", "predicted"
    )[900:]
    assert (
        least
        <= sum(labels[i] == predicted for i, predicted in predictions) / 300
        <= most
    )


def test_learns_interactions_of_infrequent_individually_uninformative_terms(spark):
    rng = random.Random(2)
    words = list(
        dict.fromkeys("".join(rng.choices(ascii_lowercase, k=3)) for _ in range(5000))
    )
    insults = words[:2]
    groups = words[2:42]
    filler = words[42:]
    texts, labels = [], []
    for _ in range(9000):
        insult = rng.randrange(2)
        group = rng.randrange(len(groups))
        noise_words = rng.sample(filler[:300], 12) + rng.sample(filler[300:], 3)
        texts.append(" ".join([insults[insult], groups[group], *noise_words]))
        labels.append(int(insult == group % 2))
    docs = documents(spark, texts)
    model = train_toxicity_model(docs, make_labels_df(spark, enumerate(labels[:8000])))
    predictions = collect_values(
        score_toxicity(docs, model, threshold=0.5), "doc_id", "predicted"
    )[8000:]
    assert sum(labels[i] == predicted for i, predicted in predictions) >= 980


def test_training_features_are_not_materialized_in_memory(spark, monkeypatch):
    rng = random.Random(3)
    words = sorted({"".join(rng.choices(ascii_lowercase, k=3)) for _ in range(1000)})
    docs = spark.range(4000).toDF("doc_id").withColumn("text", F.lit(" ".join(words)))
    labels_df = docs.selectExpr("doc_id", "doc_id % 2 AS toxic")
    original_fit = FactorizationMachine.fit
    memory_usage = []
    baseline_bytes = pa.total_allocated_bytes()

    def record_memory_and_fit(*args):
        memory_usage.append(
            tracemalloc.get_traced_memory()[1]
            + pa.total_allocated_bytes()
            - baseline_bytes
        )
        return original_fit(*args)

    config = Training(fitting=TrainingConfig(steps=2))
    train_toxicity_model(docs, labels_df.where("doc_id < 2"), config)
    monkeypatch.setattr(FactorizationMachine, "fit", record_memory_and_fit)
    tracemalloc.start()
    try:
        model = train_toxicity_model(docs, labels_df, config)
    finally:
        tracemalloc.stop()
    feature_bytes = 4000 * len(words) * 8
    assert len(model.terms) == len(words)
    assert memory_usage[0] < feature_bytes / 4


def test_training_and_scoring_handle_edge_case_rows(spark):
    rng = random.Random(1)
    texts = [
        " ".join(rng.sample(FILLER_WORDS, 5)) + " Dolt!" * (n % 8 == 0)
        for n in range(200)
    ]
    labels = [(n, int(n % 8 == 0)) for n in range(200)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (999, 1),
    ]
    train_docs = documents(
        spark, [*enumerate(texts), (1, None), (None, "dolt"), (2, texts[2])]
    )
    model = train_toxicity_model(
        with_clashing_columns(train_docs), make_labels_df(spark, labels)
    )

    toxic_suffix_text = "river stone " * 200_000 + "dolt " * 5000
    rows = [
        (None, None),
        (1, ""),
        (2, "you DOLTS"),
        (2, "you DOLTS"),
        (3, "river"),
        (4, toxic_suffix_text),
    ]
    docs = with_clashing_columns(documents(spark, rows))
    predictions = collect_values(
        score_toxicity(docs, model), "doc_id", "predicted", "score"
    )
    assert [predicted for _, predicted, _ in predictions] == [0, 0, 1, 1, 0, 1]
    assert predictions[0][2] == predictions[1][2]
    filtered_df = drop_toxic(docs, model)
    assert (filtered_df.columns, collect_values(filtered_df, "doc_id")) == (
        docs.columns,
        [None, 1, 3],
    )


@pytest.mark.parametrize(
    "marks, predicted", [([], 0), ([(0, 0)], 0), ([(0, 1), (1, 1)], 1)]
)
def test_predictions_are_constant_with_fewer_than_two_classes(spark, marks, predicted):
    docs = documents(spark, ["a b", "c"])
    model = train_toxicity_model(docs, make_labels_df(spark, marks))
    assert collect_values(score_toxicity(docs, model), "predicted") == [predicted] * 2


def test_empty_input_returns_no_rows(spark):
    docs = documents(spark, [])
    assert (
        score_toxicity(
            docs, train_toxicity_model(docs, make_labels_df(spark, [(0, 1)]))
        ).collect()
        == []
    )
