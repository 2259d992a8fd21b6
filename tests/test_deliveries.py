"""Tests for ingesting and comparing delivered files, including outputs and rejection reasons."""

from collections import Counter

import pytest

from tests.awkward import write_rows
from tests.support import assert_matches_reference_sql, read_csv_rows
from twinledger.model import WASH_COLUMNS
from twinledger.plans.deliveries.audit import csv_file_audit
from twinledger.plans.deliveries.compare import (
    presence_per_delivery,
    value_per_delivery,
)
from twinledger.plans.deliveries.ingest import WashFileStore, csv_wash_ingest
from twinledger.sources.delivered import STATS_FILE_REQUIRED
from twinledger.sources.tables import read_table


def count_records_by_side(output_dir):
    return Counter(
        (int(row["delivery_id"]), row["side"]) for row in read_csv_rows(output_dir)
    )


def get_summary_counts_by_side(summary, prefix):
    sides = ("left", "right")
    return Counter(
        {(r.delivery_id, s): r[f"{prefix}_{s}"] or 0 for r in summary for s in sides}
    )


def assert_rejections_are_explained(summary, output_dir):
    reasons = {
        int(row["delivery_id"]): row["reason"]
        for row in read_csv_rows(output_dir / "rejected")
    }
    assert set(reasons) == {
        row.delivery_id for row in summary if row.status == "rejected"
    }
    assert reasons and all(
        "there is no" in text or "lacks" in text for text in reasons.values()
    )
    assert len(read_csv_rows(output_dir / "summary")) == len(summary)


def test_file_ingestion_is_idempotent(spark, awkward_dir, tmp_path):
    files_df = read_table(spark, awkward_dir, "export_files")
    for batch_df in (
        files_df.where("file_id < 60"),
        files_df.where("file_id > 30"),
        files_df,
    ):
        WashFileStore(spark, str(tmp_path)).load(batch_df)

    store = WashFileStore(spark, str(tmp_path))
    assert_matches_reference_sql(store.records(), csv_wash_ingest, awkward_dir)
    assert (tmp_path / "records" / "batch=0" / "side=left").is_dir()
    audit_df = csv_file_audit(spark, awkward_dir).join(
        files_df.where("dataset = 'wash'"), "file_id"
    )
    missing_columns = audit_df.select("file_id", "missing_columns").dropna().collect()
    rejected = store.rejected().select("file_id", "reason").collect()
    assert sorted(rejected) == sorted(
        (file_id, f"the header lacks {cols}") for file_id, cols in missing_columns
    )


def test_presence_outputs_match_summary(spark, awkward_dir, tmp_path):
    summary = presence_per_delivery(spark, awkward_dir, str(tmp_path)).collect()
    assert_rejections_are_explained(summary, tmp_path)
    assert count_records_by_side(tmp_path / "missing") == get_summary_counts_by_side(
        summary, "only"
    )
    assert count_records_by_side(tmp_path / "final") == get_summary_counts_by_side(
        summary, "final_only"
    )


def test_value_outputs_match_summary(spark, awkward_dir, empty_dir, tmp_path):
    summary = value_per_delivery(spark, awkward_dir, str(tmp_path)).collect()
    assert_rejections_are_explained(summary, tmp_path)
    assert count_records_by_side(tmp_path / "missing") == get_summary_counts_by_side(
        summary, "only"
    )
    compared_rows = read_csv_rows(tmp_path / "parameters" / "parameter=tk_egthdm_aft")
    assert len(compared_rows) == sum(row.compared_rows or 0 for row in summary)
    assert {"delivery_id", "comparison", "difference"} <= set(compared_rows[0])

    value_per_delivery(spark, empty_dir, str(tmp_path))
    assert not any(read_csv_rows(output_dir) for output_dir in tmp_path.rglob("*/"))


@pytest.mark.parametrize(
    ("query", "dataset", "required"),
    [
        (presence_per_delivery, "wash", WASH_COLUMNS),
        (value_per_delivery, "stats", STATS_FILE_REQUIRED),
    ],
)
def test_missing_records_preserve_source_columns(
    spark, schemas, tmp_path, query, dataset, required
):
    csv_by_side = {
        "left": f",{','.join(required)},customer,record.no\n0,1,a,b,c,d,ACME,7\n",
        "right": f"Side,customer,{','.join(required)}\nport,,2,a,b,c,d\n",
    }
    files = [
        {
            "file_id": file_id,
            "delivery_id": 1,
            "dataset": dataset,
            "side": side,
            "csv_text": text,
        }
        for file_id, (side, text) in enumerate(csv_by_side.items())
    ]
    write_rows(tmp_path, "export_files", files, schemas["export_files"])
    query(spark, str(tmp_path), str(tmp_path / "out"))

    extra_columns = ("customer", "record.no", "other_columns")
    output_rows = read_csv_rows(tmp_path / "out" / "missing")
    assert set(output_rows[0]) == {"delivery_id", "side", *required, *extra_columns}
    assert {
        row["side"]: [row[name] for name in extra_columns] for row in output_rows
    } == {
        "left": ["ACME", "7", ""],
        "right": ["", "", '{"Side":"port"}'],
    }
