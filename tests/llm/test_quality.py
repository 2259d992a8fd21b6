"""Tests for quality scoring on unseen text. The junk samples are deliberately corrupted."""

import shutil
from statistics import mean

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from tests.llm.corpus import create_documents_df, prose, read_table_rows, words
from tests.support import create_df, collect_row_counts
from twinledger.llm.network import fit_network, fit_temperature
from twinledger.llm.quality import fit_quality_model, filter_by_quality
from twinledger.llm.queries import held_out, quality_scores
from twinledger.llm.random_indexing import DIMENSIONS, learn_word_vectors
from twinledger.sources.tables import read_table

LABELS_SCHEMA = "doc_id bigint, quality int"


def junk(count, seed):
    return " ".join(f"{word.upper()}!!" for word in words(count, seed))


def test_words_with_the_same_context_get_the_same_vector(spark):
    texts = [
        f"{context} {pet} eats" for context in ("the", "a") for pet in ("cat", "dog")
    ]
    texts += ["rain falls down", "lone"]
    vectors = learn_word_vectors(
        create_documents_df(spark, enumerate(texts)).coalesce(1)
    )
    cat, dog, falls, lone = vectors.pool([b"cat", b"dog", b"falls", b"lone"])[
        :, :DIMENSIONS
    ]
    assert cat @ dog == pytest.approx(1)
    assert abs(cat @ falls) < 0.5 and not lone.any()


def test_network_learns_nonlinear_decision_boundary():
    features = np.random.default_rng(1).normal(size=(3000, 2))
    labels = features[:, 0] * features[:, 1] > 0
    network = fit_network(features[:2000], labels[:2000])
    assert (
        np.mean((network.probabilities(features[2000:]) > 0.5) == labels[2000:]) > 0.95
    )


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(2)
    logits = rng.normal(0, 2, 20_000)
    labels = rng.random(20_000) < 1 / (1 + np.exp(-logits))
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.06)


def test_junk_is_dropped_despite_long_clean_prefix(spark):
    docs_df = create_documents_df(
        spark, [(n, (junk if n % 4 == 0 else prose)(50, n)) for n in range(400)]
    )
    labels = [(n, int(n % 4 > 0)) for n in range(4000)] + [
        (1, None),
        (None, 0),
        (2, 1),
        (2, 0),
    ]
    model = fit_quality_model(
        docs_df, create_df(spark, LABELS_SCHEMA, labels), max_examples=150
    )
    unseen_texts = [
        prose(60, "a"),
        junk(60, "b"),
        f"{prose(3_000, 'c')} {junk(60_000, 'd')}",
    ]
    filtered_df = filter_by_quality(
        create_documents_df(spark, enumerate(unseen_texts)), model
    )
    assert [row.doc_id for row in filtered_df.collect()] == [0]


@pytest.mark.parametrize(
    "labels", [[(8, 1)], [(1, 0), (7, 0), (8, 1), (10, 1), (6, 1)]]
)
def test_training_and_scoring_handle_edge_case_rows(spark, odd_docs, no_docs, labels):
    model = fit_quality_model(odd_docs, create_df(spark, LABELS_SCHEMA, labels))
    scores = odd_docs.select("text", model.score("text")).collect()
    assert all(0 <= score <= 1 for _, score in scores)
    assert len({score for text, score in scores if not (text or "").strip()}) == 1
    assert len(set(scores)) == len(dict(scores))
    assert 3 <= collect_row_counts(filter_by_quality(odd_docs, model)).total()
    assert filter_by_quality(no_docs, model).collect() == []


def test_model_without_labels_keeps_all_rows(spark, odd_docs, no_docs):
    model = fit_quality_model(no_docs, create_df(spark, LABELS_SCHEMA, []))
    assert collect_row_counts(filter_by_quality(odd_docs, model)) == collect_row_counts(
        odd_docs
    )


def test_held_out_documents_are_scored_without_label_leakage(
    spark, typical_dir, tmp_path
):
    scores_df = quality_scores(spark, typical_dir)
    true_labels = {
        row["doc_id"]: row["quality"] for row in read_table_rows(typical_dir, "labels")
    }
    eval_rows = [
        row for row in scores_df.collect() if row.held_out and row.doc_id in true_labels
    ]
    assert all(row.predicted == (row.score >= 0.7) for row in eval_rows)
    for label in (0, 1):
        assert (
            mean(
                row.predicted == label
                for row in eval_rows
                if true_labels[row.doc_id] == label
            )
            > 0.9
        )
    assert mean((row.score - true_labels[row.doc_id]) ** 2 for row in eval_rows) < 0.02

    shutil.copy(f"{typical_dir}/documents.parquet", tmp_path)
    flipped_label = when(held_out(), 1 - col("quality")).otherwise(col("quality"))
    labels_df = read_table(spark, typical_dir, "labels").withColumn(
        "quality", flipped_label
    )
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    assert collect_row_counts(
        quality_scores(spark, str(tmp_path))
    ) == collect_row_counts(scores_df)
