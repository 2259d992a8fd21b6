"""The presence and value jobs for every delivered pair of files.

All deliveries run as one Spark job, with ``delivery_id`` added to every key.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    explode,
    lit,
    nullif,
    struct,
    when,
)

from twinledger.functions.columns import total
from twinledger.model import MARGIN_PREFIX, MARGINS, SIDES, STATS_KEY, WASH_COLUMNS
from twinledger.operators.comparison import (
    unpivot_comparisons,
    join_sides,
    values_equal,
)
from twinledger.operators.lookup import LookupTable
from twinledger.operators.presence import find_missing_rows, filter_to_shared_dates
from twinledger.operators.sides import (
    count_keys_by_side,
    on_side,
    stack_sides,
    union_all,
    unstack_sides,
)
from twinledger.plans.stats.rules import MARGIN_PARAMETERS, align_stats
from twinledger.plans.washes.rules import (
    count_missing_washes,
    classify_missing_washes,
    unresolved,
)
from twinledger.runtime import materialize, resolve_output_folder, run_concurrently
from twinledger.sources.delivered import (
    STATS_DATASET,
    STATS_FILE_REQUIRED,
    WASH_DATASET,
    parse_file_records,
    expand_extra_columns,
    with_header,
)
from twinledger.sources.reports import Report
from twinledger.sources.tables import read_table

_SCOPE = ("delivery_id",)


@dataclass(frozen=True)
class Deliveries:
    """A dataset's validated deliveries.

    ``verdicts`` has one row per delivery, with a ``reason`` if it was rejected. ``records`` holds
    the parsed records of the accepted deliveries.
    """

    verdicts: DataFrame
    records: DataFrame

    @classmethod
    def open(
        cls, files: DataFrame, dataset: str, columns: Sequence[str]
    ) -> "Deliveries":
        """Load each delivery's latest file per side; both must exist with the required columns."""
        files = with_header(files.where(col("dataset") == dataset))
        file_metadata = struct("file_id", "missing_columns")
        latest_files = files.groupBy(*_SCOPE).agg(
            *(F.max(when(on_side(side), file_metadata)).alias(side) for side in SIDES)
        )
        reason = nullif(concat_ws("; ", *map(_file_error, SIDES)), lit(""))
        validation_results = materialize(latest_files.withColumn("reason", reason))

        file_ids = explode(array("left.file_id", "right.file_id")).alias("file_id")
        accepted_ids = LookupTable(
            validation_results.where(col("reason").isNull()).select(file_ids),
            ["file_id"],
        )
        records = parse_file_records(
            accepted_ids.join(files, "left_semi"), columns, tags=[*_SCOPE, "side"]
        )
        records = materialize(records.drop("record_no", "ragged"))
        return cls(validation_results.select(*_SCOPE, "reason"), records)

    def summary(self, *counts: DataFrame) -> DataFrame:
        """Return one row per delivery with its ``status`` and counts, which are null if rejected."""
        is_accepted = F.max("reason").isNull()
        count_columns = [
            name for df in counts for name in df.columns if name not in _SCOPE
        ]
        return (
            union_all([self.verdicts, *counts])
            .groupBy(*_SCOPE)
            .agg(
                when(is_accepted, "completed").otherwise("rejected").alias("status"),
                *(when(is_accepted, total(name)).alias(name) for name in count_columns),
            )
        )

    def rejected(self) -> DataFrame:
        """Return the deliveries that failed validation, with the ``reason``."""
        return self.verdicts.dropna(subset="reason")


def presence_per_delivery(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the presence job on each delivered pair of wash files; return one summary row per pair."""
    files = read_table(spark, data_dir, "export_files")
    deliveries = Deliveries.open(files, WASH_DATASET, WASH_COLUMNS)
    classified = materialize(classify_missing_washes(deliveries.records, scope=_SCOPE))
    summary = deliveries.summary(
        count_keys_by_side(deliveries.records, _SCOPE),
        count_missing_washes(classified, _SCOPE),
    )
    tables = {
        "rejected": deliveries.rejected(),
        "missing": expand_extra_columns(classified.drop("forgiven")),
        "final": expand_extra_columns(unresolved(classified)),
    }
    return Report(summary, tables).write(
        resolve_output_folder(spark, output_dir, "presence-per-delivery")
    )


def value_per_delivery(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the value job on each delivered pair of stats files; return one summary row per pair."""
    files = read_table(spark, data_dir, "export_files")
    deliveries = Deliveries.open(files, STATS_DATASET, STATS_FILE_REQUIRED)
    left, right = align_stats(*unstack_sides(deliveries.records))
    join_keys = [*_SCOPE, *STATS_KEY]

    def compare() -> DataFrame:
        filtered_left = filter_to_shared_dates(left, right, "event_date", _SCOPE)
        return materialize(join_sides(filtered_left, right, join_keys, MARGINS, "left"))

    def find_missing() -> DataFrame:
        return materialize(find_missing_rows(stack_sides(left, right), join_keys))

    missing, compared = run_concurrently(spark, find_missing, compare)
    match_counts = [
        count_if(values_equal(name)).alias(
            f"{name.removeprefix(MARGIN_PREFIX)}_matched"
        )
        for name in MARGINS
    ]
    summary = deliveries.summary(
        count_keys_by_side(missing, _SCOPE).toDF(*_SCOPE, "only_left", "only_right"),
        compared.groupBy(*_SCOPE).agg(count("*").alias("compared_rows"), *match_counts),
    )
    tables = {
        "rejected": deliveries.rejected(),
        "missing": expand_extra_columns(missing),
        "parameters": unpivot_comparisons(compared, join_keys, MARGIN_PARAMETERS),
    }
    report = Report(summary, tables, split_by={"parameters": "parameter"})
    return report.write(resolve_output_folder(spark, output_dir, "value-per-delivery"))


def _file_error(side: str) -> Column:
    missing_columns_error = concat(
        lit(f"the {side} file lacks "), col(f"{side}.missing_columns")
    )
    return when(col(side).isNull(), f"there is no {side} file").otherwise(
        missing_columns_error
    )
