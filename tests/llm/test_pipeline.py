"""Tests that each pipeline stage feeds the next and that an interrupted run resumes."""

from collections import Counter
from statistics import mean

import pytest

import corpus_pipeline
from tests.llm.corpus import read_table_rows
from tests.llm.test_near_duplicates import brute_force_clusters
from tests.llm.test_sharding import assert_contiguous_slots
from tests.support import collect_row_counts
from twinledger import InputError
from twinledger.sources.tables import read_table


@pytest.fixture(scope="module")
def folder(spark, typical_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("corpus")
    corpus_pipeline.run(spark, typical_dir, str(output_dir))
    return output_dir


@pytest.fixture(scope="module")
def outputs(spark, folder):
    stage_names = [name for name, _ in corpus_pipeline.STAGES]
    return {
        name: spark.read.parquet(str(folder / name)).collect() for name in stage_names
    }


def test_quality_stage_drops_junk_and_preserves_good_documents(
    spark, typical_dir, outputs
):
    assert set(outputs["quality"]) < set(
        read_table(spark, typical_dir, "documents").collect()
    )
    retained_ids = {row.doc_id for row in outputs["quality"]}
    labels = read_table_rows(typical_dir, "labels")
    assert (
        mean(row["doc_id"] in retained_ids for row in labels if row["quality"]) > 0.98
    )
    assert (
        mean(row["doc_id"] in retained_ids for row in labels if not row["quality"])
        < 0.05
    )


def test_near_dedup_keeps_one_document_per_cluster(outputs):
    expected = sorted(
        doc_id
        for doc_id, _, _, is_kept in brute_force_clusters(outputs["quality"])
        if is_kept
    )
    assert sorted(row.doc_id for row in outputs["near_dedup"]) == expected
    assert len(expected) < len(outputs["quality"])


def test_decontamination_removes_exactly_the_contaminated_documents(
    typical_dir, outputs
):
    benchmark_texts = [
        row["text"].lower() for row in read_table_rows(typical_dir, "benchmark")
    ]
    clean_rows = [
        row
        for row in outputs["near_dedup"]
        if not any(text in row.text.lower() for text in benchmark_texts)
    ]
    assert (
        sorted(outputs["decontamination"])
        == sorted(clean_rows)
        != sorted(outputs["near_dedup"])
    )


def test_mixing_preserves_word_count_and_sharding_preserves_rows(outputs):
    row_counts = Counter(outputs["mixing"])
    assert set(row_counts) < set(outputs["decontamination"]) and set(
        row_counts.values()
    ) == {1, 2, 3}
    word_counts = {
        name: sum(len(row.text.split()) for row in rows)
        for name, rows in outputs.items()
    }
    assert word_counts["mixing"] == pytest.approx(
        word_counts["decontamination"], rel=0.02
    )
    assert Counter(row[:-2] for row in outputs["sharding"]) == row_counts
    assert_contiguous_slots(outputs["sharding"])
    assert len({row.shard for row in outputs["sharding"]}) == 24


def test_restart_reruns_only_the_incomplete_stage(spark, typical_dir, folder, outputs):
    (folder / "sharding" / "_SUCCESS").unlink()
    completed_mtimes = {
        path: path.stat().st_mtime_ns for path in folder.glob("[!s]*/*.parquet")
    }
    resumed_df = corpus_pipeline.run(spark, typical_dir, str(folder))
    assert sorted(resumed_df.collect()) == sorted(outputs["sharding"])
    assert all(
        path.stat().st_mtime_ns == mtime for path, mtime in completed_mtimes.items()
    )


def test_restart_with_different_inputs_raises(spark, small_dir, folder):
    with pytest.raises(InputError, match="other input files"):
        corpus_pipeline.run(spark, small_dir, str(folder))


@pytest.mark.parametrize("corpus", ["odd_docs", "no_docs"])
def test_all_stages_handle_edge_cases_and_empty_input(
    spark, small_dir, tmp_path, request, corpus
):
    docs_df = request.getfixturevalue(corpus)
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs_df, small_dir).write.parquet(str(tmp_path / name))
        output_df = spark.read.parquet(str(tmp_path / name))
        assert name == "sharding" or output_df.dtypes == docs_df.dtypes
        input_rows, output_rows = (
            set(collect_row_counts(df.drop("shard", "slot")))
            for df in (docs_df, output_df)
        )
        assert output_rows <= input_rows and (
            output_rows or name == "quality" or not input_rows
        )
