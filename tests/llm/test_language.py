"""Tests for language identification on unseen text. The toy languages are synthetic."""

import zlib
from statistics import mean

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from tests.llm.corpus import create_documents_df, read_table_rows, words
from tests.support import collect_row_counts
from twinledger.llm.language import NgramCounter, fit_language_model
from twinledger.llm.queries import document_languages, held_out
from twinledger.sources.tables import read_table

# One language uses two scripts, so a single centroid cannot represent it.
LANGUAGE_SYLLABLES = [
    ("soft", "ba do ki lu me no"),
    ("soft", "ба до ки лу ме но"),
    ("hard", "krz tsch pf ung ach ik"),
]


def generate_text(syllables, seed, count=40):
    return " ".join(words(count, seed, syllables))


def verdicts(spark, model, texts):
    return dict(
        create_documents_df(spark, enumerate(texts))
        .select("text", model.identify("text"))
        .collect()
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_text(syllables, n), lang)
        for n, (lang, syllables) in enumerate(LANGUAGE_SYLLABLES * 100)
    ]
    return fit_language_model(create_documents_df(spark, rows), sample_per_language=60)


def test_each_script_gets_its_own_centroids(spark, model):
    expected = {
        generate_text(s, f"new {n}").upper(): lang
        for n, (lang, s) in enumerate(LANGUAGE_SYLLABLES * 30)
    }
    predictions = verdicts(spark, model, expected)
    assert {
        text: prediction.lang for text, prediction in predictions.items()
    } == expected
    assert min(prediction.score for prediction in predictions.values()) > 0.72
    assert mean(prediction.rejected for prediction in predictions.values()) < 0.1


def test_unknown_languages_are_rejected(spark, model):
    unknown_syllables = ["αλ φα βη τα γα μμα", "wy xo qe jy vu ce", "жу фы цэ щя хю зё"]
    texts = [
        generate_text(syllables, seed)
        for seed, syllables in enumerate(unknown_syllables * 10)
    ]
    predictions = verdicts(spark, model, texts).values()
    assert all(
        prediction.rejected and prediction.lang in ("soft", "hard")
        for prediction in predictions
    )


def test_ngram_vector_covers_full_text_and_is_independent_of_batch():
    counter = NgramCounter()
    expected, _ = counter.counts([b"ab, cd", b""])
    _, actual, _ = counter.counts([b"x", b"1 AB  cd!", b"y"])
    assert all(map(np.array_equal, expected, actual))
    assert expected.values.sum() == 4 + 6 + 5 + 4
    base_vector, extended_vector = counter.counts(
        [b"ab " * 100_000, b"ab " * 100_000 + b"z"]
    )
    assert len(extended_vector.buckets) > len(base_vector.buckets)


def test_fits_and_predicts_on_edge_case_rows(odd_docs):
    predictions_df = odd_docs.select(
        "text", fit_language_model(odd_docs).identify("text")
    )
    for text, prediction in predictions_df.collect():
        if any(map(str.isalpha, text or "")):
            assert prediction.lang in ("en", "de") and 0 <= prediction.score <= 1
        else:
            assert prediction == ("und", 0.0, True)


@pytest.mark.parametrize("rows", [[], [(1, "123", "en"), (2, "words", None)]])
def test_predicts_undetermined_without_usable_training_data(spark, rows):
    empty_model = fit_language_model(create_documents_df(spark, rows))
    assert verdicts(spark, empty_model, ["words"]) == {"words": ("und", 0.0, True)}


def test_identifies_held_out_documents_without_label_leakage(
    spark, typical_dir, tmp_path
):
    predictions_df = document_languages(spark, typical_dir)
    languages = {
        row["doc_id"]: row["lang"] for row in read_table_rows(typical_dir, "documents")
    }
    rows = predictions_df.collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    assert (
        mean(row.lang_pred == languages[row.doc_id] for row in rows if row.held_out)
        > 0.98
    )

    masked_columns = {
        "lang": when(held_out(), "xx").otherwise(col("lang")),
        "source": lit(""),
    }
    docs = read_table(spark, typical_dir, "documents").withColumns(masked_columns)
    docs.repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    assert collect_row_counts(
        document_languages(spark, str(tmp_path))
    ) == collect_row_counts(predictions_df)
