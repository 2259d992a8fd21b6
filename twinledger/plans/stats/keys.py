"""Uniqueness checks for the (serial, date) event key and discovery of better join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_compact,
    array_contains,
    col,
    count_if,
    desc,
    explode,
    expr,
    get,
    greatest,
    lit,
    posexplode,
    transform,
    when,
)

from twinledger.functions.columns import any_null, column_name_at, pack_columns, total
from twinledger.model import LEFT, RIGHT, SIDES, STATS_KEY
from twinledger.operators.alignment import select_with_side_suffix
from twinledger.operators.sides import (
    key_pair_count,
    total_row_count,
    count_keys_by_side,
    on_side,
    stack_sides,
    union_all,
    is_unmatched,
    unstack_sides,
)
from twinledger.operators.skew import join_key_stats
from twinledger.plans.stats.rules import read_aligned_stats
from twinledger.runtime import materialize
from twinledger.sources.tables import ensure_min_parallelism

_ONE_TO_ONE = "left_rows = 1 AND right_rows = 1"


def duplicate_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate event keys, which cause join fan-out, and whether their rows conflict.

    Keys are counted first, so only rows with duplicate keys are compared in full.
    """
    events = stack_sides(*read_aligned_stats(spark, data_dir)).where(
        ~any_null(STATS_KEY)
    )
    is_duplicate = greatest("left_rows", "right_rows") > 1
    duplicates_df = join_key_stats(
        events,
        count_keys_by_side(events, STATS_KEY),
        STATS_KEY,
        size=total_row_count(),
        where=is_duplicate,
    )
    return (
        duplicates_df.distinct()
        .groupBy(*STATS_KEY, "left_rows", "right_rows")
        .agg(*(count_if(on_side(side)).alias(f"{side}_versions") for side in SIDES))
        .withColumn("paired_rows", key_pair_count())
        .withColumn("conflicting", greatest("left_versions", "right_versions") > 1)
    )


def discover_join_key(left: DataFrame, right: DataFrame, start: str) -> DataFrame:
    """Greedily build a composite join key from column ``start`` and return each candidate's ``score``.

    A key's score is the number of its null-free values that occur exactly once on each side.
    The best candidate column is ``chosen`` as long as it improves the score; ties go to the earlier
    column. Rows already matched one-to-one are reduced to the list of column positions where they
    are equal, so each iteration shuffles only the rows that are still ambiguous.
    """
    columns = left.columns
    packed_values = pack_columns(columns).alias("values")
    ambiguous_df = ensure_min_parallelism(
        stack_sides(left.select(packed_values), right.select(packed_values))
    )
    key_positions, matched_dfs, round_results = [columns.index(start)], [], []
    while len(key_positions) < len(columns):
        ambiguous_df, matched_df = _split_by_match_uniqueness(
            ambiguous_df, key_positions
        )
        still_matches = array_contains("agreeing", key_positions[-1])
        matched_dfs = [df.where(still_matches) for df in matched_dfs] + [matched_df]
        scores_df = materialize(
            _score_candidate_keys(
                ambiguous_df, union_all(matched_dfs), key_positions, len(columns)
            )
        )

        # A column already in the key gets the current key's score and wins ties.
        in_key = col("position").isin(key_positions)
        best_position = (
            scores_df.orderBy(desc("score"), in_key.desc(), "position").first().position
        )
        round_results.append(
            scores_df.where(~in_key).select(
                lit(len(key_positions)).alias("round_no"),
                column_name_at(columns).alias("column_name"),
                "score",
                (col("position") == best_position).alias("chosen"),
            )
        )
        if best_position in key_positions:
            break
        key_positions.append(best_position)
    return union_all(round_results)


def match_key_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search for the join key with the most one-to-one matches, since dates can shift or repeat."""
    return discover_join_key(*read_aligned_stats(spark, data_dir), start="esn")


def _key_columns(key_positions: Sequence[int]) -> list[str]:
    return [f"key_{position}" for position in key_positions]


def _split_by_match_uniqueness(
    df: DataFrame, key_positions: Sequence[int]
) -> tuple[DataFrame, DataFrame]:
    """Return the ambiguously matched rows, and one-to-one match counts grouped by equal column positions."""
    keys = _key_columns(key_positions)
    df = df.withColumn(keys[-1], get("values", key_positions[-1]))
    shared_df = join_key_stats(
        df,
        count_keys_by_side(df, keys),
        keys,
        size=total_row_count(),
        where=~is_unmatched(keys),
    )
    shared_df = materialize(shared_df)

    left, right = unstack_sides(shared_df.where(_ONE_TO_ONE))
    left = select_with_side_suffix(left, keys, ["values"], LEFT)
    right = select_with_side_suffix(right, keys, ["values"], RIGHT)
    joined_df = left.join(right, keys)
    equal_positions = transform(
        "values_left", lambda x, i: when(x == get("values_right", i), i)
    )
    matched_df = materialize(
        joined_df.groupBy(array_compact(equal_positions).alias("agreeing")).count()
    )
    return shared_df.where(~expr(_ONE_TO_ONE)).select(*df.columns), matched_df


def _score_candidate_keys(
    ambiguous_df: DataFrame,
    matched_df: DataFrame,
    key_positions: Sequence[int],
    num_columns: int,
) -> DataFrame:
    keys = _key_columns(key_positions)
    cells_df = ambiguous_df.select(
        "side", *keys, posexplode("values").alias("position", "value")
    )
    new_matches_df = count_keys_by_side(
        cells_df.dropna(subset="value"), [*keys, "position", "value"]
    ).where(_ONE_TO_ONE)
    positions_df = ambiguous_df.sparkSession.range(num_columns, numPartitions=1)
    count_dfs = [
        new_matches_df.select("position", lit(1).alias("count")),
        matched_df.select(explode("agreeing").alias("position"), "count"),
        positions_df.select(col("id").cast("int").alias("position")),
    ]
    return union_all(count_dfs).groupBy("position").agg(total("count").alias("score"))
