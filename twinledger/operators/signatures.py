"""Count row pairs with matching keys by the exact set of columns in which they differ."""

from collections.abc import Sequence
from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_get,
    coalesce,
    collect_list,
    count,
    expr,
    get,
    lit,
    monotonically_increasing_id,
    posexplode,
    sort_array,
    struct,
    when,
)

from twinledger.model import LEFT, SIDES
from twinledger.operators.sides import (
    key_pair_count,
    total_row_count,
    is_on_both_sides,
    count_keys_by_side,
    on_side,
    stack_sides,
    unstack_sides,
)
from twinledger.operators.skew import SkewedKeys, join_key_stats
from twinledger.runtime import materialize

_MASK_BITS = 63


def count_signatures(
    left: DataFrame, right: DataFrame, keys: Sequence[str], num_cols: int
) -> DataFrame:
    """Count ``pairs`` of packed rows per key and difference ``mask``; see ``differs_at``.

    For a hot key, all values missing from the other side share one code, since none of them can
    match. This collapses columns that are constant or have no values in common. The encoded rows
    are deduplicated, and only the distinct ones are joined and compared as integers.
    """
    mask_words = {
        f"word_{word_index}": _mask_word(positions)
        for word_index, positions in enumerate(batched(range(num_cols), _MASK_BITS))
    }
    skewed_keys = SkewedKeys(left, right, keys)

    def count_masks(pairs: DataFrame, weight: Column) -> DataFrame:
        return (
            pairs.withColumns(mask_words)
            .groupBy(*keys, *mask_words)
            .agg(F.sum(weight).alias("pairs"))
        )

    def count_by_join(*side_dfs: DataFrame) -> DataFrame:
        left, right = _unpack_values(side_dfs, num_cols)
        return count_masks(left.join(right, list(keys)), lit(1))

    def count_by_profile(*side_dfs: DataFrame) -> DataFrame:
        profiles = _unpack_values(_count_value_profiles(*side_dfs, keys), num_cols)
        return count_masks(skewed_keys.tiled_join(*profiles), key_pair_count())

    counts = skewed_keys.combine(left, right, cold=count_by_join, hot=count_by_profile)
    return counts.select(*keys, array(*mask_words).alias("mask"), "pairs")


def differs_at(position: Column) -> Column:
    """Return whether the ``mask`` bit is set for the column at a zero-based position."""
    word = get("mask", (position / _MASK_BITS).cast("int"))
    return bit_get(word, position % _MASK_BITS) == 1


def _unpack_values(side_dfs: Sequence[DataFrame], num_cols: int) -> list[DataFrame]:
    """Unpack value arrays into columns; on arrays, the generated code is too large to compile."""
    unpacked_dfs = []
    for side, df in zip(SIDES, side_dfs):
        value_exprs = [
            f"{side}_values[{pos}] AS {side}_{pos}" for pos in range(num_cols)
        ]
        unpacked_dfs.append(df.selectExpr("*", *value_exprs).drop(f"{side}_values"))
    return unpacked_dfs


def _mask_word(positions: Sequence[int]) -> Column:
    bit_exprs = (
        f"if(left_{pos} <=> right_{pos}, 0L, {1 << bit}L)"
        for bit, pos in enumerate(positions)
    )
    return expr(" | ".join(bit_exprs))


def _count_value_profiles(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> list[DataFrame]:
    """Dictionary-encode the values and return each side's distinct code arrays with row counts."""
    stacked_df = stack_sides(*(df.toDF(*keys, "values") for df in (left, right)))
    distinct_rows = stacked_df.groupBy(*stacked_df.columns).agg(
        count("*").alias("rows")
    )
    distinct_rows = materialize(
        distinct_rows.withColumn("version", monotonically_increasing_id())
    )
    row_keys = ["side", *keys, "version", "rows"]
    value_keys = [*keys, "position", "value"]
    cells = distinct_rows.select(
        *row_keys, posexplode("values").alias("position", "value")
    )

    codes = count_keys_by_side(cells, value_keys).withColumn(
        "code", monotonically_increasing_id()
    )
    code = coalesce("code", when(on_side(LEFT), -1).otherwise(-2)).alias("code")
    profiles = (
        join_key_stats(
            cells,
            codes,
            value_keys,
            size=total_row_count(),
            where=is_on_both_sides(),
            how="left",
        )
        .groupBy(*row_keys)
        .agg(sort_array(collect_list(struct("position", code)))["code"].alias("codes"))
        .groupBy("side", *keys, "codes")
        .agg(F.sum("rows").alias("rows"))
    )
    return [
        df.toDF(*keys, f"{side}_values", f"{side}_rows")
        for side, df in zip(SIDES, unstack_sides(materialize(profiles)))
    ]
