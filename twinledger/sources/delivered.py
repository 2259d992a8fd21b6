"""Parse the CSV files delivered by each system from a table with one row per file."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    col,
    desc,
    explode,
    get,
    lit,
    map_filter,
    map_from_arrays,
    map_keys,
    nullif,
    posexplode,
    size,
    to_json,
    transform,
    transform_values,
    when,
)

from twinledger.functions.columns import string_array_literal
from twinledger.functions.csv_text import (
    missing_column_names,
    fields,
    parse_header_fields,
    header_line,
    record_lines,
)
from twinledger.model import MARGINS, STATS_REQUIRED, WASH_COLUMNS
from twinledger.operators.alignment import other_columns

WASH_DATASET = "wash"
STATS_DATASET = "stats"

STATS_FILE_REQUIRED = (*STATS_REQUIRED, *MARGINS)

# Extra columns beyond this limit are packed into a single overflow column in the output.
MAX_EXTRA_COLUMNS = 500
OVERFLOW_COLUMN = "other_columns"


def with_header(files: DataFrame) -> DataFrame:
    """Add each file's ``header`` names and the ``missing_columns`` that its dataset requires."""
    missing = when(
        col("dataset") == WASH_DATASET, missing_column_names("header", WASH_COLUMNS)
    )
    missing = missing.otherwise(missing_column_names("header", STATS_FILE_REQUIRED))
    return (
        files.withColumn("header", header_line("csv_text"))
        .withColumn("header", parse_header_fields(col("header")))
        .withColumn("missing_columns", missing)
    )


def parse_file_records(
    files: DataFrame, columns: Sequence[str], tags: Sequence[str]
) -> DataFrame:
    """Explode ``with_header`` output into one row per record, resolving columns by name per file.

    Empty and absent fields are null. Each row also has its file's ``tags``, its ``record_no`` and a
    ``ragged`` flag, set if its field count differs from the header's. The ``further`` map holds the
    file's extra named columns.
    """
    # A column missing from the header gets index -1, for which ``get`` returns null.
    indexes = array(
        *((array_position("header", name) - 1).cast("int") for name in columns)
    )
    extra_names = array_except("header", string_array_literal(["", *columns]))
    extra_indexes = transform(
        extra_names, lambda name: array_position("header", name) - 1
    )
    layouts = files.select(
        *tags,
        indexes.alias("indexes"),
        map_from_arrays(extra_names, extra_indexes.cast("array<int>")).alias("further"),
        size("header").alias("width"),
        "csv_text",
    )
    lines = layouts.select(
        "*", posexplode(record_lines("csv_text")).alias("line_no", "line")
    )
    value_exprs = [
        _field_at(get("indexes", i)).alias(name) for i, name in enumerate(columns)
    ]
    return lines.withColumn("fields", fields(col("line"))).select(
        *tags,
        (col("line_no") + 1).cast("bigint").alias("record_no"),
        *value_exprs,
        (size("fields") != col("width")).alias("ragged"),
        transform_values("further", lambda _, index: _field_at(index)).alias("further"),
    )


def expand_extra_columns(records: DataFrame) -> DataFrame:
    """Flatten the ``further`` map of materialized records into columns, null where absent.

    Names that would collide with another column, and the least frequent ones beyond
    ``MAX_EXTRA_COLUMNS``, are packed into a JSON object in ``other_columns``.
    """
    name_counts = (
        records.select(explode(map_keys("further")).alias("name"))
        .groupBy("name")
        .count()
    )
    extra_names = [
        row.name
        for row in name_counts.orderBy(desc("count"), "name").take(
            MAX_EXTRA_COLUMNS + 1
        )
    ]
    base_columns = other_columns(records, ["further"])
    used_names = dict.fromkeys([*base_columns, OVERFLOW_COLUMN])
    expanded_names = [
        n
        for n in extra_names[:MAX_EXTRA_COLUMNS]
        if used_names.setdefault(n.lower(), n) == n
    ]
    extra_columns = [col("further")[name].alias(name) for name in expanded_names]
    if len(expanded_names) < len(extra_names):
        overflow = map_filter("further", lambda name, _: ~name.isin(expanded_names))
        extra_columns.append(
            nullif(to_json(overflow), lit("{}")).alias(OVERFLOW_COLUMN)
        )
    return records.select(*base_columns, *extra_columns)


def _field_at(index: Column) -> Column:
    return nullif(get("fields", index), lit(""))
