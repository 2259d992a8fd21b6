"""Read and write CSV with a header; lossless except that null and empty strings are conflated."""

from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, concat, last, lit, row_number, struct, when
from pyspark.sql.types import StructType

from twinledger.errors import InputError
from twinledger.functions.columns import as_column
from twinledger.runtime import new_scratch_folder
from twinledger.sources.csv_records import (
    DAMAGED,
    HEAD,
    OTHER_HEADER,
    RECORD,
    START,
    TAIL,
    SplitReader,
)
from twinledger.sources.tables import store_table

# RFC 4180: quotes are doubled and a backslash is an ordinary character. Spark would otherwise
# escape with backslashes and trim values on writing.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


@dataclass(frozen=True)
class LoadedCsv:
    """Valid ``records`` and malformed lines (``damaged``, with ``file_name`` and ``raw_line``)."""

    records: DataFrame
    damaged: DataFrame


def read_csv_columns(spark: SparkSession, path: str) -> list[str]:
    """Return the column names that ``load_csv`` would produce, reading only the header.

    Unnamed columns, such as an exported row index, are named ``_c<position>``. Duplicate names
    get their position appended.
    """
    return _normalize_column_names(_header(spark, path))


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """Return the records from ``load_csv``, raising ``InputError`` if any line is malformed."""
    loaded = load_csv(spark, path, new_scratch_folder(spark, "parsed-csv"))
    if malformed_row := loaded.damaged.first():
        raise InputError(
            f"{loaded.damaged.count()} lines have an unclosed quote or the wrong number of fields, "
            f"such as {malformed_row.raw_line[:200]!r} in {malformed_row.file_name}"
        )
    return loaded.records


def load_csv(
    spark: SparkSession, path: str, staging_dir: str, *, max_record_bytes: int = 2**21
) -> LoadedCsv:
    """Parse a CSV file or directory into Parquet tables in ``staging_dir``, all fields as strings.

    Files are read once, and large files are split across tasks even if they have multiline values.
    Lines are either parsed into records or reported as malformed; see ``csv_records`` for the
    rules. A file with a mismatched header raises ``InputError`` instead of being read by position.
    """
    header = _header(spark, path)
    field_names = [f"field_{position}" for position in range(len(header))]
    schema = "kind string, file string, split bigint, text binary"
    schema += "".join(f", {name} string" for name in field_names)

    def parse_and_store(
        chunks: DataFrame, table_name: str, is_whole: bool
    ) -> DataFrame:
        parse_batches = partial(_read_splits, header, max_record_bytes, is_whole)
        return store_table(
            chunks.mapInArrow(parse_batches, schema), f"{staging_dir}/{table_name}"
        )

    split_offset = col("_metadata.file_block_start")
    lines = spark.read.text(path, lineSep="\n").select(
        col("_metadata.file_path").alias("file"),
        split_offset.alias("split"),
        when(split_offset == 0, START).otherwise(HEAD).alias("kind"),
        concat("value", lit("\n")).cast("binary").alias("text"),
    )
    within_splits = parse_and_store(lines, "within_splits", is_whole=False)
    parsed = within_splits.union(
        parse_and_store(
            _stitch_split_boundaries(within_splits), "across_splits", is_whole=True
        )
    )
    if (
        header_mismatch := parsed.where(col("kind") == OTHER_HEADER)
        .select("file")
        .first()
    ):
        raise InputError(
            f"the header of {header_mismatch.file} is not {','.join(header)}"
        )
    malformed = parsed.where(col("kind") == DAMAGED).select(
        "file", col("text").cast("string")
    )
    records = parsed.where(col("kind") == RECORD).select(*field_names)
    return LoadedCsv(
        records.toDF(*_normalize_column_names(header)),
        malformed.toDF("file_name", "raw_line"),
    )


def write_csv(rows: DataFrame, path: str, *, split_by: str | None = None) -> None:
    """Write a directory of CSV files, overwriting any existing output.

    If ``split_by`` is given, partition the output by that column, one subdirectory per value.
    """
    writer = rows.write.options(**_CSV_OPTIONS, partitionOverwriteMode="static").mode(
        "overwrite"
    )
    (writer.partitionBy(split_by) if split_by else writer).csv(path)


def read_csv_output(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read ``write_csv`` output as strings or with the given schema, using one task per file."""
    reader = spark.read.options(**_CSV_OPTIONS, multiLine=True, enforceSchema=False)
    df = reader.csv(path, schema=schema)
    return df.select(*map(as_column, schema.names)) if schema else df


def _header(spark: SparkSession, path: str) -> list[str]:
    first_row = (
        spark.read.options(**_CSV_OPTIONS, multiLine=True)
        .csv(path, header=False)
        .first()
    )
    return [name or "" for name in first_row or ()]


def _normalize_column_names(header: Sequence[str]) -> list[str]:
    name_counts = Counter(name.lower() for name in header)
    return [
        name if name and name_counts[name.lower()] == 1 else f"{name or '_c'}{position}"
        for position, name in enumerate(header)
    ]


def _stitch_split_boundaries(parsed: DataFrame) -> DataFrame:
    """Group each split's tail with the heads that continue it (at most two fragments per split)."""
    fragments = parsed.where(col("kind").isin(HEAD, TAIL, START))
    is_tail = col("kind") != HEAD
    file_window = Window.partitionBy("file").orderBy("split", is_tail)
    latest_tail = last(when(is_tail, struct("split", "kind")), ignorenulls=True).over(
        file_window
    )
    position = row_number().over(file_window).alias("position")
    stitched = fragments.select("file", latest_tail.alias("opener"), position, "text")
    stitched = stitched.select("file", "opener.*", "position", "text")
    return stitched.repartition("file", "split").sortWithinPartitions(
        "file", "split", "position"
    )


def _read_splits(
    header: Sequence[str],
    max_record_bytes: int,
    is_whole: bool,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    column_names = [
        "kind",
        "file",
        "split",
        "text",
        *(f"field_{i}" for i in range(len(header))),
    ]
    for (file, split, initial_state), chunks in groupby(
        _iter_split_chunks(batches), key=itemgetter(0)
    ):
        reader = SplitReader(header, max_record_bytes, initial_state)
        for kind, text in reader.read(map(itemgetter(1), chunks), is_whole=is_whole):
            if kind == RECORD:
                fields, text = reader.fields(text).columns, None
            else:
                fields = [pa.nulls(1, pa.string())] * len(header)
            metadata = (kind, file, split, pa.scalar(text, pa.binary()))
            columns = [
                *(pa.repeat(value, len(fields[0])) for value in metadata),
                *fields,
            ]
            yield from pa.table(columns, names=column_names).to_batches()


def _iter_split_chunks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[tuple, bytes]]:
    """Yield the key and concatenated text of consecutive rows from the same split, per batch."""
    for batch in batches:
        keys = [batch[name] for name in ("file", "split", "kind")]
        run_ends = {
            end for key in keys for end in pc.run_end_encode(key).run_ends.to_pylist()
        }
        offsets = pa.array(sorted({0, *run_ends}), pa.int32())
        chunks = pc.binary_join(pa.ListArray.from_arrays(offsets, batch["text"]), b"")
        for start, chunk in zip(offsets.to_pylist(), chunks.to_pylist()):
            yield tuple(key[start].as_py() for key in keys), chunk
