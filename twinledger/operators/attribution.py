"""Attribute row mismatches to the columns that cause them.

Rows are compared on increasingly long column prefixes. Instead of running two anti-joins per
column, a single pass filters out the keys on which both sides clearly match. This removes nearly
all keys, and the longer prefixes are evaluated only on the rows of the remaining ones.
"""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    coalesce,
    col,
    element_at,
    explode,
    greatest,
    inline,
    isnull,
    lag,
    lit,
    posexplode,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from twinledger.functions.columns import (
    as_column,
    column_name_at,
    pack_columns,
    quoted,
    total,
)
from twinledger.model import SIDES
from twinledger.operators.presence import find_missing_rows, with_missing_flag
from twinledger.operators.sides import (
    total_row_count,
    count_keys_by_side,
    side_counts,
    side_counts_over,
    side_sums,
    union_all,
    is_unmatched,
)
from twinledger.operators.skew import KeyGroups, join_materialized_key_stats, is_hot_key
from twinledger.runtime import materialize, run_concurrently


class KeyMismatches:
    """The stacked rows of all keys that exist on one side only or whose rows are not identical.

    ``values`` maps each non-key column name, in order, to the expression used to compare it.
    The input is scanned twice: to detect hot leading keys, and to compare the other keys in one
    shuffle. Hot keys need two more scans: one to count their rows and one to fetch mismatches.
    """

    def __init__(
        self, rows: DataFrame, keys: Sequence[str], values: Mapping[str, Column]
    ) -> None:
        value_cols = {f"_value_{i}": value for i, value in enumerate(values.values())}
        leading_keys = list(keys[:-1] or keys)
        groups = KeyGroups(rows, leading_keys)
        strategies = [
            (_find_mismatches_by_sort, groups.cold),
            (_find_mismatches_by_aggregation, groups.hot),
        ]
        tasks = [
            partial(strategy, df, keys, [*values.values()])
            for strategy, df in strategies
            if df
        ]
        count_dfs, mismatch_dfs = zip(*run_concurrently(rows.sparkSession, *tasks))
        mismatches_df = union_all(
            df.select(*map(quoted, rows.columns), "_missing") for df in mismatch_dfs
        )
        self._ledger = union_all(
            df.select(*leading_keys, "left_rows", "right_rows") for df in count_dfs
        )
        self._rows = rows
        self._keys = list(keys)
        self._names = [*keys, *values]
        self._columns = [*keys, *value_cols]
        self._missing = mismatches_df.where("_missing").drop("_missing")
        self._contested = (
            mismatches_df.where("NOT _missing").drop("_missing").withColumns(value_cols)
        )

    def missing(self) -> DataFrame:
        """Return the rows whose key is missing from the other side."""
        return self._missing

    def totals(self) -> DataFrame:
        """Return one row with ``left_rows`` and ``right_rows`` totals, including matched rows."""
        sums = [total(f"{side}_rows").alias(f"{side}_rows") for side in SIDES]
        return self._ledger.agg(*sums)

    def attribution(self, *, accumulating: bool = False) -> DataFrame:
        """Return one row per column, counting the rows unmatched on the prefix that ends with it.

        ``net`` is the increase over the previous column. A column is ``reported`` if it has one.

        ``accumulating`` reproduces the calculation used in previously issued reports: the baseline
        before the first column is the total row count, and a column's net is its count minus the
        counts of all earlier reported columns, so it can be negative.
        """
        # These windows process only one row per compared column.
        length_window = Window.partitionBy(col("length") >= 0).orderBy("length")
        preceding_window = length_window.rowsBetween(Window.unboundedPreceding, -1)
        is_column = col("length") > 0
        count = when(is_column | lit(accumulating), total_row_count()).otherwise(0)
        previous_count = lag(count).over(length_window)
        reported_total = zeroifnull(
            F.sum(when(col("reported"), count)).over(preceding_window)
        )
        net = count - (reported_total if accumulating else previous_count)
        return (
            self._unmatched_counts()
            .withColumn("reported", is_column & (count != previous_count))
            .withColumn("net", when(col("reported"), net).otherwise(0))
            .where(is_column)
            .select(
                col("length").alias("position"),
                column_name_at(self._names, col("length") - 1).alias("column_name"),
                *(col(f"{side}_rows").alias(f"{side}_unmatched") for side in SIDES),
                "net",
                "reported",
            )
        )

    def broken_rows(self) -> DataFrame:
        """Return the rows with no full match, and the ``breaking_column`` where matching fails.

        This is the last column of the shortest prefix that matches no row on the other side.
        """
        num_keys = len(self._keys)
        num_columns = len(self._columns)

        def attribute_key_mismatches() -> DataFrame:
            return self._blame(self._missing, self._rows, 1, num_keys)

        def attribute_value_mismatches() -> DataFrame:
            unmatched_df = find_missing_rows(self._contested, self._columns)
            return self._blame(unmatched_df, self._contested, num_keys + 1, num_columns)

        attributed_dfs = run_concurrently(
            self._rows.sparkSession,
            attribute_key_mismatches,
            attribute_value_mismatches,
        )
        return union_all(attributed_dfs).drop(*self._columns[num_keys:])

    def _unmatched_counts(self) -> DataFrame:
        """Count unmatched rows per prefix ``length``; length 0 holds the total row counts."""
        num_keys = len(self._keys)
        num_columns = len(self._columns)
        prefix_lengths = explode(sequence(lit(1), lit(num_columns)))
        covers_key = (col("length") >= num_keys).cast("int")
        missing_df = count_keys_by_side(self._missing, []).withColumn(
            "length", prefix_lengths
        )
        unmatched_dfs = [
            self.totals().withColumn("length", lit(0)),
            missing_df.withColumns(
                {f"{s}_rows": col(f"{s}_rows") * covers_key for s in SIDES}
            ),
            _find_unmatched_prefixes(
                self._contested, self._keys, self._columns[num_keys:]
            ),
        ]
        for length in range(1, num_keys):
            prefix = self._keys[:length]
            counts_df = self._ledger.groupBy(*prefix).agg(*side_sums())
            unmatched_dfs.append(
                counts_df.where(is_unmatched(prefix)).withColumn("length", lit(length))
            )
        return union_all(unmatched_dfs).groupBy("length").agg(*side_sums())

    def _blame(
        self, df: DataFrame, reference_df: DataFrame, min_length: int, max_length: int
    ) -> DataFrame:
        """Add ``breaking_column`` to rows whose shortest unmatched prefix is within the bounds."""
        df = df.withColumn("breaking_column", lit(self._names[max_length - 1]))
        for length in reversed(range(min_length, max_length)):
            earlier_column = when(col("missing"), self._names[length - 1])
            df = with_missing_flag(df, self._columns[:length], reference_df)
            df = df.withColumn(
                "breaking_column", coalesce(earlier_column, "breaking_column")
            )
        return df.drop("missing")


def leave_one_out(
    rows: DataFrame, columns: Sequence[str], ignorable: Sequence[str]
) -> DataFrame:
    """For each ignorable column, count the unmatched rows that match once it is ignored."""
    unmatched_df = count_keys_by_side(rows, list(map(quoted, columns))).where(
        is_unmatched(columns)
    )
    ignored_col = col("ignored_column")
    masked_cols = {
        name: when(ignored_col == name, "").otherwise(as_column(name))
        for name in ignorable
    }
    grouped_df = (
        unmatched_df.withColumn("ignored_column", explode(lit(list(ignorable))))
        .withColumns(masked_cols)
        .groupBy("ignored_column", *map(quoted, columns))
        .agg(*side_sums())
        .withColumn("lost", is_unmatched(columns))
    )

    def build_summary(name: str) -> Column:
        is_recovered = (ignored_col == name) & ~col("lost")
        return struct(
            lit(name).alias("ignored_column"),
            *(
                total(f"{side}_rows", is_recovered).alias(f"{side}_recovered")
                for side in SIDES
            ),
            total(total_row_count(), (ignored_col == name) & col("lost")).alias(
                "still_unmatched"
            ),
        )

    return grouped_df.agg(array(*map(build_summary, ignorable)).alias("lines")).select(
        inline("lines")
    )


def _find_mismatches_by_sort(
    rows: DataFrame, keys: Sequence[str], values: Sequence[Column]
) -> tuple[DataFrame, DataFrame]:
    """Return counts per leading key and the mismatched rows, sorting the key groups only once.

    Row equality is defined as in ``_compact_key_counts``. Each group's first row holds its counts.
    """
    key_window = Window.partitionBy(*keys)
    group_window = Window.partitionBy(*(keys[:-1] or keys)).orderBy(keys[-1])
    full_group_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    checksums_differ = F.min("_checksum").over(key_window) != F.max("_checksum").over(
        key_window
    )
    flagged_df = materialize(
        _with_checksum(rows, values)
        .withColumns(
            {
                **side_counts_over(key_window),
                "_varies": checksums_differ | F.max("_holds_null").over(key_window),
            }
        )
        .withColumns(
            {
                "_missing": is_unmatched(keys),
                "_disputed": is_unmatched(keys) | col("_varies"),
            }
        )
        .withColumns(
            {
                **side_counts_over(full_group_window),
                "_first": row_number().over(group_window) == 1,
            }
        )
        .where("_disputed OR _first")
        .drop("_checksum", "_holds_null", "_varies")
    )
    return flagged_df.where("_first"), flagged_df.where("_disputed")


def _find_mismatches_by_aggregation(
    rows: DataFrame, keys: Sequence[str], values: Sequence[Column]
) -> tuple[DataFrame, DataFrame]:
    """Return compact key counts and mismatched rows without shuffling a hot key to one task."""
    counts_df = materialize(_compact_key_counts(rows, keys, values))
    key_stats_df = counts_df.where("_listed")
    key_stats_df = key_stats_df.select(
        *keys, total_row_count().alias("_rows"), "_missing", "_disputed"
    )
    mismatches_df = join_materialized_key_stats(
        rows, key_stats_df, keys, size="_rows", where=col("_disputed")
    )
    return counts_df, materialize(mismatches_df.drop("_rows", "_disputed"))


def _with_checksum(rows: DataFrame, values: Sequence[Column]) -> DataFrame:
    has_null = greatest(lit(False), *map(isnull, values))
    return rows.withColumns({"_checksum": xxhash64(*values), "_holds_null": has_null})


def _compact_key_counts(
    rows: DataFrame, keys: Sequence[str], values: Sequence[Column]
) -> DataFrame:
    """Count rows per mismatched or hot key (``_listed``); sum the rest over the last key column.

    A key's rows are considered equal if they have no nulls and share one 64-bit checksum. Checksums
    are only compared within a key, so the probability of missing a key's difference is 2^-64 at
    any table size. Unlike the string values, checksums allow hash aggregation.
    """
    checksummed_df = _with_checksum(rows, values)
    values_differ = (F.min("_checksum") != F.max("_checksum")) | F.max("_holds_null")
    is_mismatched = is_unmatched(keys) | col("_varies")
    is_listed = is_mismatched | is_hot_key(total_row_count())
    flags = {
        "_missing": is_unmatched(keys),
        "_disputed": is_mismatched,
        "_listed": is_listed,
    }
    return (
        checksummed_df.groupBy(*keys)
        .agg(*side_counts(), values_differ.alias("_varies"))
        .withColumns({**flags, keys[-1]: when(is_listed, as_column(keys[-1]))})
        .groupBy(*keys, *flags)
        .agg(*side_sums())
    )


def _find_unmatched_prefixes(
    rows: DataFrame, keys: Sequence[str], values: Sequence[str]
) -> DataFrame:
    """Return the ``length`` and per-side row counts of each unmatched prefix longer than the key.

    Each prefix is shuffled as a running checksum, which is null from the first null value onward,
    so the cost is linear in the number of columns. Checksums are only compared within a key.
    """

    def append_checksum(checksums: Column, value: Column) -> Column:
        previous = element_at(checksums, -1)
        checksum = when(
            previous.isNotNull() & value.isNotNull(), xxhash64(previous, value)
        )
        return array_append(checksums, checksum)

    running_checksums = aggregate(
        pack_columns(values), array(lit(0)).cast("array<bigint>"), append_checksum
    )
    cells = posexplode(F.slice(running_checksums, 2, len(values))).alias(
        "_position", "_checksum"
    )
    return (
        count_keys_by_side(
            rows.select("side", *keys, cells), [*keys, "_position", "_checksum"]
        )
        .where(is_unmatched(["_checksum"]))
        .select(
            (col("_position") + len(keys) + 1).alias("length"),
            "left_rows",
            "right_rows",
        )
    )
