"""Tests for reading extracts: input formats, column pruning and read parallelism."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.support import get_physical_plan, collect_row_counts, setting
from twinledger import InputError, Parameters, load_csv, run_presence_job, run_value_job
from twinledger.model import WASH_COLUMNS
from twinledger.plans.stats.events import consolidated_comparison
from twinledger.sources.csv_files import read_csv
from twinledger.sources.extracts import open_extracts
from twinledger.sources.tables import ensure_min_parallelism, store_table

SPLIT_SETTING = "spark.sql.files.maxPartitionBytes"


def parse_csv_reference(text, num_columns, max_record_length):
    """Parse headerless CSV text sequentially into Counters of records and malformed lines."""
    field_pattern = r'("(?:[^"]|"")*+"|(?!")[^,\n]*)'
    record_regex = re.compile(",".join([field_pattern] * num_columns) + "\n")
    records = []
    malformed = []
    offset = 0
    while offset < len(text):
        end = text.index("\n", offset) + 1
        match = (
            record_regex.match(text, offset, max(end, offset + max_record_length))
            if end > offset + 1
            else None
        )
        if match:
            unquoted = [
                f[1:-1].replace('""', '"') if f[:1] == '"' else f
                for f in match.groups()
            ]
            records.append(tuple(value or None for value in unquoted))
        elif end > offset + 1:
            malformed.append((text[offset : end - 1],))
        offset = match.end() if match else end
    return Counter(records), Counter(malformed)


@pytest.mark.parametrize(
    ("text", "records"),
    [
        (",esn,a.b\n0, 007 ,NULL\n", [{"_c0": "0", "esn": " 007 ", "a.b": "NULL"}]),
        ('\ufeffesn,note\r\n1,"a\\""b"\r\n\r\n', [{"esn": "1", "note": 'a\\"b'}]),
        (",esn,\n0,1,\n", [{"_c0": "0", "esn": "1", "_c2": None}]),
        ('\ufeff,note\r\n1,"two\nlines"\r\n', [{"_c0": "1", "note": "two\nlines"}]),
        ("\ufeff,esn\n0,1\n", [{"_c0": "0", "esn": "1"}]),
        ("esn\n", []),
        ("", []),
    ],
)
def test_read_csv_preserves_raw_string_values(spark, tmp_path, text, records):
    (tmp_path / "file.csv").write_text(text, newline="")
    df = read_csv(spark, str(tmp_path))
    assert [row.asDict() for row in df.collect()] == records


def test_read_csv_rejects_mismatched_headers(spark, tmp_path):
    (tmp_path / "a.csv").write_text(",esn,wash_date\n0,1,2021-01-01\n")
    (tmp_path / "b.csv").write_text(",wash_date,esn\n0,2021-01-01,1\n")
    with pytest.raises(InputError, match="the header of"):
        read_csv(spark, str(tmp_path)).collect()


def test_large_csv_with_single_line_records_is_split_across_partitions(spark, tmp_path):
    (tmp_path / "file.csv").write_text("esn,note\n" + '1,"a ""b"", c"\n' * 1_000)
    with setting(spark, "spark.sql.files.maxPartitionBytes", "2k"):
        df = read_csv(spark, str(tmp_path))
        assert df.rdd.getNumPartitions() > 1
        assert df.collect() == [("1", 'a "b", c')] * 1_000


@pytest.mark.parametrize(("width", "limit"), [(1, 10_000), (2, 10_000), (3, 25)])
def test_parallel_csv_parsing_matches_sequential_parsing(spark, tmp_path, width, limit):
    # Synthetic input: random text that is mostly malformed CSV.
    tokens = ["a", "b c", ",", ",", "\n", "\n", '"', ',"', '"\n', "x,y\n" * 9]
    body = "".join(random.Random(width).choices(tokens, k=2_000)) + "\n"
    (tmp_path / "file.csv").write_text(",".join("xyz"[:width]) + "\n" + body)
    with setting(spark, SPLIT_SETTING, "150"):
        output_dir = str(tmp_path / "loaded")
        result = load_csv(
            spark, str(tmp_path / "file.csv"), output_dir, max_record_bytes=limit
        )
    actual = collect_row_counts(result.records), collect_row_counts(
        result.damaged.select("raw_line")
    )
    assert actual == parse_csv_reference(body, width, limit)
    assert result.damaged.first().file_name.endswith("/file.csv")


@pytest.mark.parametrize("job", [run_presence_job, run_value_job])
def test_jobs_keep_quoted_records_and_reject_unclosed_quotes(spark, tmp_path, job):
    def run_job(notes, output_name):
        lines = [",".join([*WASH_COLUMNS, "event_date", "flight_dttm", "note"])]
        lines += [
            f"{esn},2021-01-01,a,b,c,2021-01-01,,{note}"
            for esn, note in enumerate(notes)
        ]
        csv_path = tmp_path / f"{output_name}.csv"
        csv_path.write_text("\n".join(lines))
        options = {"parameters": Parameters(("note",))} if job is run_value_job else {}
        with setting(spark, SPLIT_SETTING, "8k"):
            return job(
                spark,
                str(csv_path),
                str(csv_path),
                str(tmp_path / output_name),
                **options,
            )

    summary_df = run_job(['5" K', '"two\nlines"', "plain"] * 400, "sound")
    totals = {row.category: row.total for row in summary_df.collect()}
    assert (totals["left_rows"], totals["only_left"]) == (1_200, 0)

    with pytest.raises(InputError, match="1 lines have an unclosed quote"):
        run_job(["plain"] * 10 + ['"never closed'] + ["plain"] * 1_000, "torn")
    assert not (tmp_path / "torn").exists()


def test_large_multiline_csv_is_parsed_in_parallel(spark, tmp_path):
    (tmp_path / "file.csv").write_text("esn,note\n" + '1,"a\nb"\n2,5" K\n' * 1_000)
    with setting(spark, SPLIT_SETTING, "2k"):
        result = load_csv(spark, str(tmp_path / "file.csv"), str(tmp_path / "loaded"))
    assert collect_row_counts(result.records) == {
        ("1", "a\nb"): 1_000,
        ("2", '5" K'): 1_000,
    }
    assert (
        max(collect_row_counts(result.records.selectExpr("input_file_name()")).values())
        < 300
    )


def test_typed_tables_and_csv_open_as_parquet_backed_strings(spark, tmp_path):
    table_path = tmp_path / "table"
    csv_path = tmp_path / "file.csv"
    spark.sql("SELECT 7 AS esn, DATE '2021-01-01' AS `seen.on`").write.parquet(
        str(table_path)
    )
    csv_path.write_text("esn,seen.on\n7,2021-01-01\n")
    for df in open_extracts(spark, str(table_path), str(csv_path), ["esn"]):
        assert df.collect() == [("7", "2021-01-01")]
        assert "FileScan parquet" in get_physical_plan(df)


def test_margin_comparison_prunes_unused_columns(spark, small_dir):
    plan = get_physical_plan(consolidated_comparison(spark, small_dir))
    assert "tk_egthdm_aft" in plan
    assert "operator_name" not in plan


def test_table_is_repartitioned_only_when_parallelism_is_too_low(spark, tmp_path):
    num_cores = spark.sparkContext.defaultParallelism
    single_row_group_df = store_table(
        spark.range(50_000, numPartitions=1), str(tmp_path / "one")
    )
    with setting(spark, SPLIT_SETTING, "1k"):
        assert (
            ensure_min_parallelism(single_row_group_df)
            .groupBy(spark_partition_id())
            .count()
            .count()
            == num_cores
        )
    multi_file_df = store_table(
        spark.range(50_000, numPartitions=num_cores), str(tmp_path / "many")
    )
    assert ensure_min_parallelism(multi_file_df) is multi_file_df
